"""Log-probabilities of whole texts under a weighted backoff automaton learned from the corpus.

A state is the last words read, up to two. Its arcs are the words that the corpus
has after them; for any other word its failure arc adds a backoff weight and
forgets the oldest word. Two words settle the state, so a text's whole walk is
taken as arrays, without a loop over its words.

All words, pairs and triples of the corpus count, however rare, and are never held
in one place. Texts are dealt into chunks of some megabytes. A chunk sends its sorted
keys with its own counts to the key ranges that they fall in; a range adds up what
all chunks have and answers each with totals alone, in the order of its keys.
"""

from __future__ import annotations

from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.llm.storage import stored
from martflow.llm.words import SPACES, Words, mix, split_words

# Added to every word's count.
ADDED = 0.1
# What the shorter history weighs beside a pair's and a triple's counts, in occurrences of the longer one.
PRIOR = (4.0, 4.0)
CHUNK_BYTES = 8 << 20

END = np.uint64(0xE17D)
_CONTEXT = np.uint64(0x9E3779B97F4A7C15)
_ONE = np.uint64(1)
# Keys have 56 bits: even a trillion different ones leave 1 in 36,000 with another's count, and each bit is sent many times.
_SPARE = np.uint64(8)


def tokens(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the words with an end after each row's, and where each row begins. Keys of single words are odd."""
    bounds = words.bounds + np.arange(words.rows + 1)
    return np.insert(words.hashes, words.bounds[1:], END) >> _SPARE | _ONE, bounds


def _joined(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Key of a history with one more word, an even number."""
    return mix(context * _CONTEXT + word) >> _SPARE & ~_ONE


def _grams(token: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the pair and of the triple that end at each token; 0 where the text begins later."""
    place = np.arange(len(token)) - np.repeat(bounds[:-1], np.diff(bounds))
    two, three = np.flatnonzero(place > 0), np.flatnonzero(place > 1)
    pair, triple = np.zeros(len(token), np.uint64), np.zeros(len(token), np.uint64)
    pair[two] = _joined(token[two - 1], token[two])
    triple[three] = _joined(pair[three - 1], token[three])
    return pair, triple


class Automaton(NamedTuple):
    """Sorted keys of words, pairs and triples with their counts in the corpus.

    `total` and `kinds` are the numbers of tokens and of different words learned from.
    """

    key: np.ndarray
    n: np.ndarray
    total: int
    kinds: int

    def _count(self, key: np.ndarray) -> np.ndarray:
        if not len(self.key):
            return np.zeros(len(key), np.int64)
        # Sorted searches stay near each other in memory.
        order = np.argsort(key)
        key = key[order]
        at = np.minimum(np.searchsorted(self.key, key), len(self.key) - 1)
        found = np.empty(len(key), np.int64)
        found[order] = np.where(self.key[at] == key, self.n[at], 0)
        return found

    def steps(self, token: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Of each token: its count, its log-probability alone, and that after the words before it."""
        pair, triple = _grams(token, bounds)
        n, n_pair = self._count(token), self._count(pair)
        alone = (n + ADDED) / (self.total + ADDED * (self.kinds + 1))
        chance = alone.copy()
        for gram, count, history, prior in ((pair, n_pair, n, PRIOR[0]), (triple, self._count(triple), n_pair, PRIOR[1])):
            at = np.flatnonzero(gram)
            seen = history[at - 1] + prior
            # The failure arc's weight is prior / seen; an arc adds to it what followed the history.
            chance[at] = count[at] / seen + prior / seen * chance[at]
        return n, np.log10(alone), np.log10(chance)


def _learned_from(ids: pa.ChunkedArray) -> np.ndarray:
    """False for held-out documents, whose crc32 of the id ends in 0."""
    return np.array([crc32(str(i).encode()) % 10 != 0 for i in ids.to_pylist()], bool)


def _keys(texts: pa.ChunkedArray) -> np.ndarray:
    """Keys of all words, pairs and triples of some texts, with repeats."""
    found = [np.zeros(0, np.uint64)]
    for words in split_words(texts, SPACES):
        token, bounds = tokens(words)
        found += [token, *(gram[gram > 0] for gram in _grams(token, bounds))]
    return np.concatenate(found)


def _distinct(key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different keys in order, and how often each occurs."""
    key = np.sort(key)
    first = np.flatnonzero(np.concatenate([np.ones(min(len(key), 1), bool), key[1:] != key[:-1]]))
    return key[first], np.diff(first, append=len(key))


def _packed(values: np.ndarray) -> bytes:
    """64-bit numbers with all first bytes together, then all second ones: those that are mostly zero take no room."""
    return pa.compress(values.view(np.uint8).reshape(-1, 8).T.tobytes(), "zstd", asbytes=True)


def _unpacked(data: bytes, size: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, size * 8, "zstd"), np.uint8).reshape(8, size)
    return np.ascontiguousarray(planes.T).view(np.uint64).ravel()


def _ask(ranges: int):
    """A chunk's distinct keys in order, as one row for each key range, with their counts in what is learned from."""
    def ask(docs: pa.Table) -> pa.Table:
        learned = _learned_from(docs["doc"])
        own, n = _distinct(_keys(docs["text"].filter(pa.array(learned))))
        key, _ = _distinct(np.concatenate([own, _keys(docs["text"].filter(pa.array(~learned)))]))
        count = np.zeros(len(key), np.uint64)
        count[np.searchsorted(key, own)] = n
        place = (key >> np.uint64(24)) * np.uint64(ranges) >> np.uint64(32)
        first = np.flatnonzero(np.diff(place, prepend=place[:1] + _ONE))
        spans = list(zip(first, [*first[1:], len(key)]))
        return pa.table({
            "chunk": np.full(len(first), docs["chunk"][0].as_py()), "range": place[first].astype(np.int64),
            "size": np.array([b - a for a, b in spans], np.int64),
            "key": pa.array([_packed(np.diff(key[a:b], prepend=np.uint64(0))) for a, b in spans], pa.binary()),
            "n": pa.array([_packed(count[a:b]) for a, b in spans], pa.binary())})
    return ask


def _answer(asked: pa.Table) -> pa.Table:
    """The corpus counts of each chunk's keys; the first row also has the range's number of words and of different ones."""
    size = asked["size"].to_pylist()
    key = np.concatenate([np.cumsum(_unpacked(k, s), dtype=np.uint64) for k, s in zip(asked["key"].to_pylist(), size)])
    own = np.concatenate([_unpacked(n, s) for n, s in zip(asked["n"].to_pylist(), size)])
    distinct, which = np.unique(key, return_inverse=True)
    n = np.bincount(which, own).astype(np.uint64)
    words = n[distinct & _ONE == 1]
    rest = [0] * (len(size) - 1)
    return pa.table({
        "chunk": asked["chunk"], "range": asked["range"], "size": asked["size"],
        "n": pa.array([_packed(part) for part in np.split(n[which], np.cumsum(size)[:-1])], pa.binary()),
        "kinds": pa.array([int((words > 0).sum()), *rest], pa.int64()), "total": pa.array([int(words.sum()), *rest], pa.int64())})


def _score(total: int, kinds: int):
    def score(docs: pa.Table, answers: pa.Table) -> pa.Table:
        answers = answers.sort_by("range")
        n = np.concatenate([_unpacked(a, s) for a, s in zip(answers["n"].to_pylist(), answers["size"].to_pylist())])
        model = Automaton(_distinct(_keys(docs["text"]))[0], n.astype(np.int64), total, kinds)
        out: list[list] = [[], [], [], []]
        for words in split_words(docs["text"], SPACES):
            token, bounds = tokens(words)
            n, alone, chance = model.steps(token, bounds)
            out[0].append(np.diff(bounds))
            for column, value in zip(out[1:], ((n > 0).astype(np.int64), alone, chance)):
                column.append(np.add.reduceat(value, bounds[:-1]))
        return pa.table([docs["doc"], *[np.concatenate(c) for c in out]], ["doc", "n_tokens", "n_known", "base_score", "score"])
    return score


def text_scores(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score) of every whole text.

    Words are what stands between white space, with A-Z in lower case; an end
    follows each text and counts as a token. Null texts count as empty. Documents
    whose crc32 of the id ends in 0 are held out: the model learns nothing from
    them. Scores are log10 probabilities; `base_score` uses single words only.
    Rows with a null id are left out; rows that share an id are each learned from
    and scored.
    """
    texts = docs.filter(F.col(doc_id).isNotNull()).select(F.col(doc_id).cast("long").alias("doc"), F.col(text).cast("string").alias("text"))
    size = texts.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 1)).first()[0] or 0
    chunks = size // CHUNK_BYTES + 1
    dealt = texts.withColumn("chunk", F.pmod(F.xxhash64("doc", "text"), F.lit(chunks)))
    asked = dealt.groupBy("chunk").applyInArrow(_ask(chunks), "chunk long, range long, size long, key binary, n binary")
    answers = stored(asked.groupBy("range").applyInArrow(_answer, "chunk long, range long, size long, n binary, kinds long, total long"))
    kinds, total = answers.agg(F.coalesce(F.sum("kinds"), F.lit(0)), F.coalesce(F.sum("total"), F.lit(0))).first()
    schema = "doc long, n_tokens long, n_known long, base_score double, score double"
    scored = (dealt.groupBy("chunk").cogroup(answers.select("chunk", "range", "size", "n").groupBy("chunk"))
              .applyInArrow(_score(total, kinds), schema))
    return scored.select(F.col("doc").alias(doc_id), (F.crc32(F.col("doc").cast("string")) % 10 == 0).alias("held_out"),
                         "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")
