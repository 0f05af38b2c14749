import pytest

from martflow.llm.mixing import mixing_rates

# Two invented languages with letters of their own.
A, B = "ene rin sat nes ", "ulo doh hul lod "


def table(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, tokens int")


def test_expected_totals_meet_targets(spark):
    rows = [(i, (A if i % 5 else B) * (1 + i % 7), "a" if i % 5 else "b", 0) for i in range(500)] + [(600, A * 5 + B * 5, None, 0)]
    docs = table(spark, rows)
    found = mixing_rates(docs, docs.select("doc_id", "lang"), {"a": 1, "b": 3}).collect()
    totals = {k: sum(r.rate * r.tokens * r.domains[k] for r in found) for k in "ab"}
    assert totals["b"] / totals["a"] == pytest.approx(3, rel=1e-2)
    assert sum(totals.values()) == pytest.approx(sum(r.tokens for r in found), rel=1e-2)
    assert all(r.rate >= 0 for r in found) and len(found) == 501


def test_a_target_of_zero_leaves_a_domain_out(spark):
    docs = table(spark, [(i, (A if i % 2 else B) * 9, "a" if i % 2 else "b", 0) for i in range(40)])
    found = {r.doc_id: r.rate for r in mixing_rates(docs, docs.select("doc_id", "lang"), {"a": 1}).collect()}
    assert found[0] == pytest.approx(0, abs=1e-3) and found[1] == pytest.approx(2, rel=1e-3)


def test_odd_rows_and_missing_labels(spark):
    docs = table(spark, [(1, None, "a", 0), (2, "", "b", 0), (3, A, None, 0), (4, A * 50_000, "a", 0)])
    found = {r.doc_id: (r.tokens, r.domain) for r in mixing_rates(docs, docs.select("doc_id", "lang")).collect()}
    assert found[1][0] == found[2][0] == 0 and found[4] == (200_000, "a")
    assert {(r.rate, r.domain) for r in mixing_rates(docs, docs.select("doc_id", "lang").limit(0)).collect()} == {(1.0, None)}
    none = docs.limit(0)
    assert mixing_rates(none, none.select("doc_id", "lang")).count() == 0
