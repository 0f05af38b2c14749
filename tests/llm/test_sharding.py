import random
from itertools import combinations_with_replacement

import pytest

from martflow.llm.sharding import Cuts, even_cuts, shard_documents, smallest_capacity


def least_capacity(sizes, shards):
    """Tries every way to cut the sizes into runs."""
    return min(max(sum(sizes[a:b]) for a, b in zip((0, *inner), (*inner, len(sizes))))
               for inner in combinations_with_replacement(range(len(sizes) + 1), shards - 1))


def test_capacity_equals_brute_force():
    rng = random.Random(3)
    for _ in range(300):
        sizes = [rng.choice([1, 2, 5, 40]) for _ in range(rng.randint(1, 9))]
        shards = rng.randint(1, 5)
        places = [sum(sizes[:k]) for k in range(len(sizes) + 1)]
        cuts = Cuts([(p, p, 1, 0) for p in places])
        best = least_capacity(sizes, shards)
        assert smallest_capacity(cuts, 0, places[-1], shards, max(sizes)) == best
        ends = [0, *even_cuts(cuts, 0, places[-1], shards, max(sizes)), places[-1]]
        assert set(ends) <= set(places) and ends == sorted(ends)
        assert max(b - a for a, b in zip(ends, ends[1:])) == best


def check(rows, found, shards):
    """Slots have no gaps, and equal texts share a shard."""
    assert sorted(r.doc_id for r in found) == sorted(i for i, _ in rows)
    for shard in range(shards):
        slots = sorted(r.slot for r in found if r.shard == shard)
        assert slots == list(range(len(slots)))
    text = dict(rows)
    homes = {}
    for r in found:
        homes.setdefault(text[r.doc_id] or "", set()).add(r.shard)
        assert r.size == len((text[r.doc_id] or "").encode()) + 1
    assert all(len(h) == 1 for h in homes.values())
    return [sum(r.size for r in found if r.shard == k) for k in range(shards)]


@pytest.mark.parametrize("seed", [1, 2])
def test_shards_are_as_even_as_the_order_allows(documents, seed):
    rng = random.Random(seed)
    texts = ["é" * rng.randint(0, 90) + str(rng.randint(0, 300)) for _ in range(400)]
    rows = [(i * 7 - 500, t) for i, t in enumerate(texts)]
    sizes = check(rows, shard_documents(documents(rows), 5).collect(), 5)
    groups = {}
    for _, t in sorted(rows):
        groups[t] = groups.get(t, 0) + len(t.encode()) + 1
    places = [0]
    for size in groups.values():
        places.append(places[-1] + size)
    assert max(sizes) == smallest_capacity(Cuts([(p, p, 1, 0) for p in places]), 0, places[-1], 5, max(groups.values()))
    assert max(sizes) - min(sizes) <= 2 * max(groups.values())


def test_a_group_above_its_share_is_alone(documents):
    rows = [(i, "the same" if i % 3 else f"text {i:06}") for i in range(600)]
    sizes = check(rows, shard_documents(documents(rows), 6).collect(), 6)
    assert max(sizes) == 400 * 9 and max(sorted(sizes)[:-1]) - min(sizes) <= 12


def test_odd_rows(documents, spark):
    rows = [(4, None), (2, ""), (9, "x" * 300_000), (5, "a")]
    found = shard_documents(documents([*rows, (None, "a")])).collect()
    check(rows, found, 16)
    assert {r.law for r in found} == {"bytes"} and {r.grown_shard for r in found} == {None}
    twice = shard_documents(documents([(1, "a"), (1, "a"), (2, "b"), (1, "c")]), 3).collect()
    assert sorted((r.doc_id, r.size) for r in twice) == [(1, 2), (1, 2), (1, 2), (2, 2)]
    assert len({(r.shard, r.slot) for r in twice}) == 4
    assert shard_documents(documents([])).count() == 0
