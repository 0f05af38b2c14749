import pyarrow as pa

from martflow.llm.line_dedup import remove_repeated_passages
from martflow.llm.words import SPACES, split_words


def folds(word):
    """Whether a long line is folded after the word."""
    return next(split_words(pa.array([word]), SPACES)).hashes[0] % 16 == 0


def cleaned(df):
    return {r.doc_id: r.text for r in remove_repeated_passages(df).collect()}


def test_a_shared_passage_stays_once_wherever_it_stands(documents, prose):
    passage = prose(1, 7)
    own = [prose(10 + i, 6) for i in range(8)]
    texts = {i: f"{own[i]}\n{passage}\n{own[i + 4]}" if i else f"{own[0]} {passage} {own[4]}" for i in range(4)}
    found = cleaned(documents(texts.items()))
    assert found[0] == texts[0]
    for i in range(1, 4):
        assert found[i].split() == f"{own[i]} {own[i + 4]}".split()


def test_first_copy_stays_whole_and_later_ones_become_empty(documents, prose):
    text = prose(2, 20)
    assert cleaned(documents([(7, text), (2, text), (9, text)])) == {2: text, 7: "", 9: ""}


def test_repeats_within_one_text(documents, prose):
    a, b = prose(3, 8), prose(4, 8)
    assert cleaned(documents([(1, f"{a}\n{b}\n{a}")]))[1].split() == f"{a} {b}".split()


def test_short_and_unique_texts_stay(documents, prose):
    rows = {1: "Licensed to all.\nBy us.", 2: "Licensed to all.\nBy us.", 3: prose(5), 4: None, 5: "", 6: " \n ", 7: "é, ß.\nñ"}
    assert cleaned(documents(rows.items())) == rows
    assert cleaned(documents([])) == {}


def test_columns_pass_through(documents, prose):
    out = remove_repeated_passages(documents([(1, prose(6))]))
    assert out.columns == ["doc_id", "text", "key", "n", "removed_words"]
    assert out.first().key == "x"


def test_a_passage_in_most_documents(documents, prose):
    passage = prose(7, 10)
    found = cleaned(documents([(i, f"{prose(1000 + i, 3)}\n{passage}") for i in range(600)]))
    assert sum(passage in text for text in found.values()) == 1


def test_passages_of_few_lines(documents, prose):
    passages = [prose(2000 + k, 4).replace(".", "").split()[:33] for k in range(80)]
    passages = ["\n".join(" ".join(p[at:at + size]) for at in range(0, 33, size)) for p, size in zip(passages, [7, 9, 11, 17] * 20)]
    rows = [(i, f"{prose(3000 + i, 2)}\n{passages[i % 80]}\n{prose(4000 + i, 2)}") for i in range(160)]
    found = cleaned(documents(rows))
    assert all(passages[i % 80] not in found[i] for i in range(80, 160))


def test_passages_whose_lines_stand_earlier_in_other_contexts(documents, prose):
    rows, copies = [], {}
    for k in range(12):
        words = [w for w in prose(5000 + k, 12).replace(".", "").split() if not folds(w)]
        a, b, c = (" ".join(words[at:at + 11]) for at in (0, 11, 22))
        for i, lines in enumerate([[a, b], [b, c], [a, b, c], [a, b, c]]):
            rows.append((100 * i + k, "\n".join([prose(6000 + 10 * k + i, 2), *lines, prose(7000 + 10 * k + i, 2)])))
        copies[300 + k] = b
    found = cleaned(documents(rows))
    assert not [i for i, line in copies.items() if line in found[i]]


def test_columns_of_any_name_pass_through(spark, prose):
    passage = "\n".join(prose(k, 1) for k in range(8))
    names = ["doc", "passages", "_doc", "_passages", "key", "line", "source", "first", "Doc_"]
    rows = [(k, f"{prose(50 + k, 2)}\n{passage}\n{prose(70 + k, 2)}", *names) for k in range(2)]
    found = remove_repeated_passages(spark.createDataFrame(rows, ["doc_id", "text", *names])).orderBy("doc_id").collect()
    assert [tuple(r[n] for n in names) for r in found] == [tuple(names)] * 2 and [r.removed_words > 0 for r in found] == [False, True]
