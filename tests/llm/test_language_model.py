import math
import re
from collections import Counter
from zlib import crc32

import numpy as np

from martflow.llm.language_model import PRIOR, Automaton, _joined, text_scores

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def held_out(i):
    return crc32(str(i).encode()) % 10 == 0


def test_word_scores_equal_plain_counts(spark, documents, prose):
    texts = {i: prose(i % 7, 3) + " É ÀB\tcd\x0be" for i in range(40)} | {50: None, 51: "", 52: " \n", 53: "word " * 30_000}
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(LOWER)) + ["end of text"] for i, t in texts.items()}
    count = Counter(w for i, ws in words.items() if not held_out(i) for w in ws)
    total, kinds = sum(count.values()), len(count)
    for r in text_scores(documents(texts.items())).collect():
        ws = words[r.doc_id]
        base = sum(math.log10((count[w] + 0.1) / (total + 0.1 * (kinds + 1))) for w in ws)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held_out(r.doc_id), len(ws), sum(count[w] > 0 for w in ws), total)
        assert math.isclose(r.base_score, base, rel_tol=1e-9) and r.score < 0
    assert text_scores(documents([])).count() == 0


def test_held_out_texts_are_likelier_than_by_words_alone(spark, documents, prose):
    phrases = [prose(k, 1) for k in range(60)]
    texts = [(i, " ".join(phrases[(i * 7 + k * k) % 60] for k in range(12))) for i in range(400)]
    found = [r for r in text_scores(documents(texts)).collect() if r.held_out]
    assert len(found) > 20 and all(r.score > 0.6 * r.base_score for r in found)


def test_probabilities_after_each_history_sum_to_one():
    def key(*words):
        found = np.array([words[0]], np.uint64)
        for w in words[1:]:
            found = _joined(found, np.array([w], np.uint64))
        return int(found[0])

    # What follows a history adds up to the history's own count.
    counts = {(1,): 50, (3,): 30, (5,): 20, (1, 3): 30, (1, 1): 20, (3, 1): 30, (5, 5): 20, (1, 3, 1): 30, (3, 1, 1): 12, (3, 1, 3): 18,
              (1, 1, 3): 20, (5, 5, 5): 20}
    keys, n = zip(*sorted((key(*g), n) for g, n in counts.items()))
    model = Automaton(np.array(keys, np.uint64), np.array(n), 100, 3)
    for history in ([], [1], [3], [5], [1, 3], [3, 1], [5, 1]):
        chances = [10 ** model.steps(np.array([*history, w], np.uint64), np.array([0, len(history) + 1]))[2][-1] for w in (1, 3, 5, 7)]
        assert math.isclose(sum(chances), 1, rel_tol=1e-9)


def test_scores_equal_a_walk_word_by_word(spark, documents, prose):
    """A plain automaton over dictionaries, which takes one word after another and falls back where an arc is missing."""
    texts = {i: prose(i % 9, 2) + " " + prose(i, 1) for i in range(60)} | {70: None, 71: "", 72: "one"}
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(LOWER)) + [None] for i, t in texts.items()}
    count = Counter(tuple(ws[k:k + size]) for i, ws in words.items() if not held_out(i) for size in (1, 2, 3) for k in range(len(ws) - size + 1))
    singles = [n for g, n in count.items() if len(g) == 1]

    def chance(history, word):
        if not history:
            return (count[word,] + 0.1) / (sum(singles) + 0.1 * (len(singles) + 1))
        prior = PRIOR[len(history) - 1]
        return (count[*history, word] + prior * chance(history[1:], word)) / (count[history] + prior)

    for r in text_scores(documents(texts.items())).collect():
        ws = words[r.doc_id]
        assert math.isclose(r.score, sum(math.log10(chance(tuple(ws[max(k - 2, 0):k]), w)) for k, w in enumerate(ws)), rel_tol=1e-9)


def test_rare_phrases_count_wherever_they_stand(documents, prose):
    rows = [(i, f"{prose(100 + i, 2)} seldom seen together") for i in range(40)]
    apart, together = ({r.doc_id: r.score for r in text_scores(documents(rows).repartition(n, "doc_id")).collect()} for n in (40, 1))
    assert all(math.isclose(apart[i], together[i], rel_tol=1e-9) for i in apart)


def test_phrases_are_not_forgotten_in_a_large_corpus(documents):
    rows = [(i, "seldom seen together") for i in range(1, 5)] + [(5, "word " * 2_000_000)]
    assert not held_out(5)
    found = {r.doc_id: r for r in text_scores(documents(rows)).collect()}
    assert found[1].score > 0.5 * found[1].base_score
