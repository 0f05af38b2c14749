from itertools import combinations
from random import Random

import pyarrow as pa

from martflow.llm.near_duplicates import near_duplicates, weighted_jaccard, word_rarity


def classes(df):
    return {r.doc_id: r.class_id for r in near_duplicates(df).collect()}


def edited(text, *places):
    words = text.split(" ")
    for place in places:
        words[place] = "changed"
    return " ".join(words)


def similarity(a, b):
    shingles = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in (t.lower().replace(".", "").split() for t in (a, b))]
    return len(shingles[0] & shingles[1]) / len(shingles[0] | shingles[1])


def test_copies_and_near_copies_share_a_class(documents, prose):
    base, far = prose(1, 30), edited(prose(1, 30), *range(0, 260, 12))
    near = edited(base, 40)
    assert similarity(base, near) > 0.9 and similarity(base, far) < 0.6
    rows = [(5, base), (3, near), (9, base.upper().replace(".", " !")), (4, far), (7, prose(2)), (8, None), (10, None), (11, ""), (12, "...")]
    assert classes(documents(rows)) == {5: 3, 3: 3, 9: 3, 4: 4, 7: 7, 8: 8, 10: 10, 11: 11, 12: 11}


def test_classes_equal_brute_force(documents, prose):
    texts = {}
    for group in range(25):
        base = prose(100 + group, 20)
        for copy in range(6):
            texts[len(texts)] = edited(base, *[(copy * 31 + k * 7 + group) % 180 for k in range(copy)])
    docs = documents(texts.items())
    pairs = list(combinations(texts, 2))
    exact = weighted_jaccard(pa.array([texts[i] for i, _ in pairs]), pa.array([texts[j] for _, j in pairs]), word_rarity(docs))
    root = {i: i for i in texts}

    def find(i):
        return i if root[i] == i else find(root[i])

    for (i, j), value in zip(pairs, exact):
        assert abs(value - similarity(texts[i], texts[j])) < 0.06
        if value >= 0.8:
            low, high = sorted((find(i), find(j)))
            root[high] = low
    found = classes(docs)
    assert sum(found[i] != find(i) for i in texts) <= 2  # bands miss one link in a thousand at the limit


def test_a_large_group_of_near_copies_is_one_class(documents, prose):
    base = prose(3, 40)
    rows = [(i, edited(base, i % 350)) for i in range(1500)]
    assert set(classes(documents(rows)).values()) == {0}


def test_near_copies_within_a_family_of_less_similar_texts(documents, prose):
    template, rng, family = prose(5, 18), Random(1), []
    while len(family) < 200:  # pages that differ in four slots of ten at least
        page = [rng.randrange(3) for _ in range(10)]
        if all(sum(x != y for x, y in zip(page, other)) > 3 for other in family):
            family.append(page)
    texts = {i: " ".join([template, *(prose(500 + 3 * slot + k, 1) for slot, k in enumerate(page))]) for i, page in enumerate(family)}
    texts |= {1000 + i: edited(texts[i], 60) for i in range(150, 200)}
    assert max(similarity(texts[199], texts[i]) for i in range(199)) < 0.79 and similarity(texts[199], texts[1199]) > 0.9
    found = classes(documents(texts.items()))
    assert all(found[1000 + i] == found[i] for i in range(150, 200))


def test_texts_linked_only_through_followers_of_other_leaders(documents, prose):
    base, rng = prose(6, 33), Random(2)
    other = edited(base, *range(5, 55, 10))
    leaders = [edited(base, *rng.sample(range(60, 290, 6), 3)) for _ in range(40)]
    assert similarity(base, other) > 0.82 and max(similarity(other, x) for x in leaders) < 0.78
    assert min(similarity(base, x) for x in leaders) > 0.88
    assert set(classes(documents([*enumerate(leaders), (100, base), (101, other)])).values()) == {0}


def test_large_classes_of_one_band_are_joined(documents, prose):
    base = prose(7, 33)
    other = edited(base, *range(5, 85, 10))
    texts = [edited(text, 90 + i % 200) + f" {i}" for text in (base, other) for i in range(300)]
    rows = [*enumerate(texts), (1000, edited(base, *range(5, 45, 10)))]
    assert max(similarity(texts[0], x) for x in texts[300:]) < 0.78 and min(similarity(rows[-1][1], x) for x in texts) > 0.82
    assert set(classes(documents(rows)).values()) == {0}


def test_short_long_and_no_texts(documents, prose):
    long = prose(4, 12000)
    assert classes(documents([(1, "two words"), (2, "Two, words!"), (3, long), (4, long + " end")])) == {1: 1, 2: 1, 3: 3, 4: 3}
    assert classes(documents([])) == {}
