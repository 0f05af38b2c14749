"""Stages of the corpus pipeline over small made-up documents."""

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def docs(spark, rows):
    return spark.createDataFrame([(i, t, lang, "web", None if t is None else len(t)) for i, t, lang in rows], COLUMNS)


def test_near_duplicates_and_repeated_rows_go(spark, prose):
    one, other = prose(1), prose(2)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs(spark, [(1, one, "en"), (1, one, "en"), (2, one + " End.", "en"), (3, other, "de"),
                                                                    (4, None, None), (4, None, None)]), "")
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3, 4] and kept.columns == ["doc_id", "text", "lang", "source", "n_chars"]


def test_mixing_keeps_rows_and_adds_rates(spark, prose):
    rows = [(k, prose(k), "en" if k % 3 else "de") for k in range(30)]
    table = docs(spark, [*rows, rows[4], rows[4]])
    mixed = corpus_pipeline.mix_languages(spark, table, "").collect()
    assert len(mixed) == 32 and all(r.rate > 0 for r in mixed)


def test_repeated_passages_are_cut_and_lengths_follow(spark, prose):
    passage = "\n".join(prose(k, 1) for k in range(8))
    table = docs(spark, [(k, f"{prose(50 + k, 2)}\n{passage}\n{prose(70 + k, 2)}", "en") for k in range(3)])
    cut = {r.doc_id: r for r in corpus_pipeline.cut_repeats(spark, table, "").collect()}
    assert passage in cut[0].text and passage not in cut[1].text and all(r.n_chars == len(r.text) for r in cut.values())
