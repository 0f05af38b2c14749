from zlib import crc32

from martflow.llm.quality import good_documents, quality_scores


def corpus(documents, prose, rows=600):
    texts = {i: prose(i, 5) if i % 4 else " | ".join(prose(i, 3).upper().split()) for i in range(rows)}
    return documents([*texts.items(), (rows, None), (rows + 1, ""), (rows + 2, "x" * 300_000)])


def labels(spark, rows=600):
    return spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(rows)] + [(rows + 5, None), (rows + 6, 1)], "doc_id long, quality int")


def test_held_out_documents_are_told_apart(spark, documents, prose):
    found = quality_scores(corpus(documents, prose), labels(spark)).collect()
    assert len(found) == 603
    for r in found:
        assert r.held_out == (crc32(str(r.doc_id).encode()) % 3 == 1)
        assert 0 <= r.score <= 1 and r.predicted == int(r.score >= 0.5)
    held = [r for r in found if r.held_out and r.doc_id < 600]
    assert sum(r.predicted == int(r.doc_id % 4 > 0) for r in held) >= 0.97 * len(held)


def test_held_out_labels_are_not_read(spark, documents, prose):
    docs, right = corpus(documents, prose, 200), labels(spark, 200)
    wrong = right.selectExpr("doc_id", "if(crc32(cast(doc_id as string)) % 3 = 1, 1 - quality, quality) as quality")
    scores = [{r.doc_id: round(r.score, 6) for r in quality_scores(docs, known).collect()} for known in (right, wrong)]
    assert scores[0] == scores[1]


def test_without_labels_or_documents(spark, documents, prose):
    none = labels(spark).limit(0)
    assert {r.score for r in quality_scores(documents([(1, prose(1)), (2, None)]), none).collect()} == {0.5}
    assert quality_scores(documents([]), labels(spark)).count() == 0
    assert good_documents(documents([(1, prose(1))]), none).count() == 1


def test_good_documents_keep_their_columns(spark, documents, prose):
    docs = corpus(documents, prose, 300)
    kept = good_documents(docs, labels(spark, 300))
    good = {r.doc_id for r in quality_scores(docs, labels(spark, 300)).collect() if r.predicted}
    assert kept.schema == docs.schema and {r.doc_id for r in kept.collect()} == good
