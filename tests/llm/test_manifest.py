import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from martflow.llm import manifest
from martflow.llm.manifest import address, nodes_in, verified_documents, with_small_letters

TYPES = "doc_id long, text string, source string, lang string, n_chars long, tree string, digest int"


def digest(text):
    return sha256(text.encode()).hexdigest()


def leaf(doc, text, source, lang, n_chars):
    values = [None if v is None else str(v) for v in (doc, source, lang, n_chars, text)]
    return digest("".join("-" if v is None else f"{len(v.encode())}:{v}" for v in values))


def climb(nodes):
    """The root over nodes, and of each the siblings on its way, level by level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for k, path in enumerate(paths):
            run = at[k] // 16 * 16
            path.append((nodes[run:at[k]], nodes[at[k] + 1:run + 16]))
            at[k] //= 16
        nodes = [digest("".join(nodes[k:k + 16])) for k in range(0, len(nodes), 16)]
    return nodes[0], paths


def expected(rows, received):
    """The whole manifest in plain Python."""
    sources = {}
    for row in sorted(rows, key=lambda r: (r[2] is not None, (r[2] or "").encode(), r[0])):
        sources.setdefault(row[2], []).append(row)
    trees = {s: climb([leaf(*r) for r in found]) for s, found in sources.items()}
    root, tops = climb([t[0] for t in trees.values()])
    out = {}
    for (source, found), top in zip(sources.items(), tops):
        for row, path in zip(found, trees[source][1]):
            node, steps = leaf(row[0], received(row), *row[2:]), path + top
            for before, after in steps:
                node = digest("".join(before) + node + "".join(after))
            proof = digest("".join("".join(b + a) for b, a in steps))
            out[row[0]] = (leaf(*row), trees[source][0], root, proof, node, node == root)
    return out


@pytest.mark.parametrize("levels", [1, 2, 3, 4])
def test_addresses_are_a_layout_of_aligned_subtrees(levels):
    places = [address(d, k, levels) for d in range(levels) for k in range(16 ** d)]
    assert sorted(places) == list(range(nodes_in(levels)))
    for k in range(16 ** (levels - 1) // 16):
        lowest = sorted(address(levels - 1, 16 * k + c, levels) for c in range(16))
        assert lowest[-1] - lowest[0] <= 15 * nodes_in(levels - levels // 2)


@pytest.mark.parametrize("height", [1, 3])
def test_equals_a_plain_tree(spark, monkeypatch, height):
    monkeypatch.setattr(manifest, "BLOCK_HEIGHT", height)
    rng = random.Random(height)
    sizes = {"hot": 700, None: 1, "": 16, "é": 17, "Z": 30, **{f"small {k}": 1 for k in range(20)}}
    sources = [s for s, n in sizes.items() for _ in range(n)]
    ids = rng.sample(range(-5000, 5000), len(sources))
    rows = [(i, rng.choice([None, "", "É Text", f"lower {i}"]), s, rng.choice(["en", None]), rng.choice([None, i])) for i, s in zip(ids, sources)]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], TYPES)
    found = verified_documents(table, F.when(F.col("doc_id") % 2 == 0, with_small_letters(F.col("text"))).otherwise(F.col("text")))
    small = lambda r: r[1] and "".join(c.lower() if c.isascii() else c for c in r[1]) if r[0] % 2 == 0 else r[1]
    got = {r[0]: tuple(r[1:]) for r in found.collect()}
    assert got == expected(rows, small) and {v[-1] for v in got.values()} == {True, False}


def test_odd_tables(spark):
    table = lambda rows: spark.createDataFrame([(*r, "x", 1) for r in rows], TYPES)
    assert verified_documents(table([]), F.col("text")).count() == 0
    one = (1, "only", None, None, None)
    (r,) = verified_documents(table([one]), F.col("text")).collect()
    assert (r.leaf, r.subroot, r.root, r.proof_sha256, r.verified) == (*[leaf(*one)] * 3, digest(""), True)
    repeated = verified_documents(table([one, one, (None, "x" * 300_000, None, None, None)]), F.col("text")).collect()
    assert [r.verified for r in repeated] == [True] * 3 and sorted(str(r.doc_id) for r in repeated) == ["1", "1", "None"]
