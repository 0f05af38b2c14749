from martflow.llm.contamination import benchmark_leaks


def leaks(spark, docs, items):
    table = spark.createDataFrame(items, "item_id long, text string")
    return {(r.doc_id, r.item_id): (r.first_word, r.similarity) for r in benchmark_leaks(docs, table).collect()}


def test_quoted_items_are_found_in_place(spark, documents, prose):
    item, other = prose(1, 4), prose(2, 6)
    docs = documents([(1, f"{prose(10)} {item} {prose(11)}"), (2, prose(12)), (3, item.upper().replace(" ", "\n")), (4, None), (5, ""),
                      (6, other[:len(other) // 2])])
    found = leaks(spark, docs, [(7, item), (8, other), (9, None), (10, "too short")])
    assert found == {(1, 7): (108, 1.0), (3, 7): (0, 1.0)}


def test_slightly_changed_items_are_found(spark, documents, prose):
    item = prose(3, 8)
    words = item.split()
    near = " ".join(words[:30] + ["other"] + words[31:])
    far = " ".join(w if k % 6 else "other" for k, w in enumerate(words))
    found = leaks(spark, documents([(1, f"{prose(4)} {near} {prose(5)}"), (2, f"{prose(4)} {far}")]), [(1, item)])
    assert set(found) == {(1, 1)} and 0.8 <= found[1, 1][1] < 1


def test_items_changed_at_one_end_are_found(spark, documents, prose):
    items = [(i, prose(100 + i, 6).split()[:50]) for i in range(200)]
    docs = documents([(i, " ".join([prose(400 + i, 1), *words[:45], prose(700 + i, 1)])) for i, words in items])
    found = leaks(spark, docs, [(i, " ".join(words)) for i, words in items])
    assert sum((i, i) in found for i, _ in items) >= 198  # fingerprints miss fewer than one in a hundred at the limit


def test_repeated_items_and_empty_tables(spark, documents, prose):
    item = prose(6, 5)
    assert set(leaks(spark, documents([(1, item)]), [(1, item), (2, item), (2, item)])) == {(1, 1), (1, 2)}
    assert leaks(spark, documents([]), [(1, item)]) == {}
    assert leaks(spark, documents([(1, item)]), []) == {}
