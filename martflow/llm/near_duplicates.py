"""Near-duplicate documents by consistent weighted sampling of TF-IDF word shingles.

A shingle is five consecutive words (lower case, punctuation ignored). Its
weight is its count in the document times the mean inverse document frequency
of its words, so an edit in a widely copied text does not outweigh what the
copies share. Improved consistent weighted sampling (Ioffe, 2010) draws samples
on which two documents agree with a probability equal to their weighted Jaccard
similarity. Bands of samples propose pairs, and the similarity of the shingles
themselves decides. Documents of a band are first compared with few leaders;
where that leaves them in several classes, those of different classes are
compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.llm.components import connected_components
from martflow.llm.storage import stored
from martflow.llm.words import mix, shingle_hashes, split_words

SIMILARITY = 0.8
BANDS, ROWS = 12, 4

# A word in fewer than one in RAREST documents weighs as much as one in RAREST.
# So at most RAREST times the mean number of distinct words per document are listed.
RAREST = 1000

_SAMPLES = BANDS * ROWS
# The random numbers of a sampler are looked up by code, and weights are rounded to levels on a
# logarithmic scale, so that sampling a shingle is one table lookup.
_CODES = 1 << 13
_LEVELS, _LEVEL_STEP = 256, 0.05
# Shingle keys: a hash, and below it the rounded rarity of the shingle's words.
_FREQUENCY_BITS, _HASH_BITS = 4, 46
# Tasks among which the documents of one band key are dealt first.
_SALTS = 64
# Rows compared at a time.
_BLOCK = 512
# Documents of a band key are compared with each other in blocks of about this many.
_GROUP = 256


# ------------------------------------------------------------ word frequencies

def document_frequencies(docs: DataFrame, text: str = "text") -> DataFrame:
    """(word, documents): in how many documents each word hash occurs."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_distinct_words(w) for w in split_words(batch.column(0))]
            if found:
                word, n = np.unique(np.concatenate(found), return_counts=True)
                yield pa.record_batch([word.view(np.int64), n], ["word", "documents"])

    partial = docs.select(F.col(text).cast("string")).mapInArrow(count, "word long, documents long")
    return partial.groupBy("word").agg(F.sum("documents").alias("documents"))


def _distinct_words(words) -> np.ndarray:
    order = np.lexsort((words.hashes, row := words.row_of_word()))
    h, r = words.hashes[order], row[order]
    new = np.ones(len(h), bool)
    new[1:] = (h[1:] != h[:-1]) | (r[1:] != r[:-1])
    return h[new]


class Rarity:
    """Inverse document frequency of words, from 1 (in all documents) to 2 (in one of RAREST or fewer)."""

    def __init__(self, word: np.ndarray, share: np.ndarray):
        order = np.argsort(word)
        self.word = np.append(word[order], np.uint64(2**64 - 1))
        self.value = np.append(1 - np.log(share[order]) / np.log(RAREST), 2).astype(np.float32)

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.word, hashes)
        return np.where(self.word[at] == hashes, self.value[at], np.float32(2))


def word_rarity(docs: DataFrame, text: str = "text") -> Rarity:
    """Collects the frequent words only; RAREST bounds their number whatever the corpus size."""
    total = docs.count()
    frequent = (document_frequencies(docs, text).filter(F.col("documents") * RAREST > total).toPandas())
    return Rarity(frequent.word.to_numpy(np.int64).view(np.uint64), frequent.documents.to_numpy(float) / max(total, 1))


# ------------------------------------------------------------ weighted shingles

def weighted_shingles(words, rarity: Rarity) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, key and weight level of each distinct shingle of each row; a level is a logarithm in steps."""
    hashes, first = shingle_hashes(words)
    sums = np.concatenate([[0], np.cumsum(rarity(words.hashes), dtype=np.float64)])
    row_end = np.repeat(words.bounds[1:], np.diff(words.bounds))[first]
    last = np.minimum(first + 5, row_end)
    mean = (sums[last] - sums[first]) / (last - first)
    steps = np.clip((mean - 1) * ((1 << _FREQUENCY_BITS) - 1) + 0.5, 0, (1 << _FREQUENCY_BITS) - 1).astype(np.uint64)
    row = words.row_of_word()[first].astype(np.uint64)
    key = (row << np.uint64(_HASH_BITS + _FREQUENCY_BITS)) | (
        hashes >> np.uint64(64 - _HASH_BITS) << np.uint64(_FREQUENCY_BITS)) | steps
    key.sort()
    new = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])) if len(key) else np.zeros(0, int)
    count = np.diff(np.append(new, len(key)))
    key = key[new]
    rare = 1 + (key & np.uint64((1 << _FREQUENCY_BITS) - 1)).astype(float) / ((1 << _FREQUENCY_BITS) - 1)
    level = np.minimum(np.log(count * rare) / _LEVEL_STEP + 0.5, _LEVELS - 1).astype(np.int64)
    mask = np.uint64((1 << (_HASH_BITS + _FREQUENCY_BITS)) - 1)
    return (key >> np.uint64(_HASH_BITS + _FREQUENCY_BITS)).astype(np.int64), key & mask, level


def _sampling_table() -> np.ndarray:
    """For each weight level and random code, the sampling rank and the step at which it is reached, packed."""
    rng = np.random.Generator(np.random.PCG64(2010))
    r, c, beta = rng.gamma(2, size=_CODES), rng.gamma(2, size=_CODES), rng.uniform(size=_CODES)
    log_weight = np.arange(_LEVELS)[:, None] * _LEVEL_STEP
    step = np.floor(log_weight / r + beta)
    rank = np.log(c) - r * (step - beta + 1)
    order = np.empty(rank.size, np.uint64)
    order[np.argsort(rank, axis=None, kind="stable")] = np.arange(rank.size, dtype=np.uint64)
    return (order << np.uint64(42)) | ((step.astype(np.int64).ravel() & 0x3FF).astype(np.uint64) << np.uint64(32))


def samples(row: np.ndarray, key: np.ndarray, level: np.ndarray, rows: int, table: np.ndarray) -> np.ndarray:
    """One 32-bit sample per row and sampler; rows without shingles have zeros."""
    out = np.zeros((rows, _SAMPLES), np.uint32)
    if not len(row):
        return out
    begins = np.flatnonzero(np.concatenate([[True], row[1:] != row[:-1]]))
    h = mix(key)
    low, base = h & np.uint64(0xFFFFFFFF), (level * _CODES)
    for k in range(_SAMPLES):
        code = ((h * np.uint64(2 * k * 0x5851F42D4C957F2D + 0x14057B7EF767814F & 2**64 - 1)) >> np.uint64(51)).astype(np.int64)
        best = np.minimum.reduceat(table[code + base] | low, begins)
        out[row[begins], k] = mix(best & np.uint64((1 << 42) - 1)).astype(np.uint32)
    return out


# ------------------------------------------------------------ candidates

def signatures(docs: DataFrame, rarity: Rarity, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc, content, bands, sample): a fingerprint of all words, band keys and the packed samples.

    `content` is null for null texts.
    """
    shared = docs.sparkSession.sparkContext.broadcast(rarity)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _sampling_table()
        for batch in batches:
            for w in split_words(batch.column(1)):
                row, key, level = weighted_shingles(w, shared.value)
                sample = samples(row, key, level, w.rows, table)
                bands = np.full((w.rows, BANDS), 7, np.uint64)
                for k in range(ROWS):
                    bands = mix(bands + sample[:, k::ROWS])
                bands = mix(bands + np.arange(BANDS, dtype=np.uint64))
                place = np.arange(len(w.hashes)) - np.repeat(w.bounds[:-1], np.diff(w.bounds))
                placed = mix(place.astype(np.uint64))
                sums = np.zeros((2, len(place) + 1), np.uint64)
                np.cumsum([mix(w.hashes + placed), mix(w.hashes ^ ~placed)], axis=1, out=sums[:, 1:])
                content = (sums[:, w.bounds[1:]] - sums[:, w.bounds[:-1]]).T
                known = batch.column(1).slice(w.first_row, w.rows).is_valid().to_numpy(zero_copy_only=False)
                yield pa.record_batch(
                    [batch.column(0).slice(w.first_row, w.rows),
                     pa.array([c.tobytes() if k else None for c, k in zip(content, known)], pa.binary()),
                     pa.ListArray.from_arrays(np.arange(0, w.rows * BANDS + 1, BANDS, dtype=np.int32), bands.view(np.int64).ravel()),
                     pa.array([s.tobytes() for s in sample.astype(np.uint16)], pa.binary())],
                    ["doc", "content", "bands", "sample"])

    return (docs.select(F.col(doc_id).cast("long"), F.col(text).cast("string"))
            .mapInArrow(sign, "doc long, content binary, bands array<long>, sample binary"))


def _leaders(least: int):
    """Within each run of equal keys, links documents to leaders whose samples agree with theirs.

    A document that agrees with no leader leads: its row has no leader, but its sample. Leaders of a key are all that is held.
    """
    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, leaders, ids = None, np.zeros((0, _SAMPLES), np.uint16), np.zeros(0, np.int64)
        for frame in batches:
            key, doc = frame["key"].to_numpy(), frame["doc"].to_numpy()
            sample = np.frombuffer(b"".join(frame["sample"]), np.uint16).reshape(len(frame), _SAMPLES)
            cuts = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
            out_doc, out_leader, out_key, lead_rows = [], [], [], []
            for begin, end in zip(cuts, np.append(cuts[1:], len(key))):
                if current != key[begin]:
                    current, leaders, ids = key[begin], leaders[:0], ids[:0]
                for at in range(begin, end, _BLOCK):
                    block, docs = sample[at:min(at + _BLOCK, end)], doc[at:min(at + _BLOCK, end)]
                    free = np.ones(len(block), bool)
                    for part in range(0, len(leaders), _BLOCK):
                        same = (block[:, None, :] == leaders[None, part:part + _BLOCK]).sum(2) >= least
                        i, j = np.nonzero(same)
                        out_doc.append(docs[i])
                        out_leader.append(ids[part + j])
                        out_key.append(np.full(len(i), current))
                        free[i] = False
                    rest = np.flatnonzero(free)
                    while len(rest):
                        lead = rest[0]
                        near = rest[(block[rest] == block[lead]).sum(1) >= least]
                        out_doc.append(docs[near[1:]])
                        out_leader.append(np.full(len(near) - 1, docs[lead]))
                        out_key.append(np.full(len(near) - 1, current))
                        leaders, ids = np.vstack([leaders, block[lead]]), np.append(ids, docs[lead])
                        lead_rows.append(at + lead)
                        rest = np.setdiff1d(rest, near, assume_unique=True)
            links = pd.DataFrame({name: np.concatenate([*found, doc[:0]])
                                  for name, found in (("doc", out_doc), ("leader", out_leader), ("key", out_key))})
            links = pd.concat([links.assign(sample=None), frame.iloc[lead_rows][["doc", "key", "sample"]].assign(leader=None)])
            yield links.astype({"leader": "Int64"})[["doc", "leader", "key", "sample"]]
    return link


def candidates(signed: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """(doc, leader, key): pairs that share a band key and most samples; documents that lead have a null leader.

    Keys are first dealt out with a salt, so a key that many documents share is
    reduced to its leaders by many tasks before one task sees them.
    """
    # Five standard deviations below the agreement that the similarity leads to expect.
    least = int(_SAMPLES * similarity - 5 * (_SAMPLES * similarity * (1 - similarity)) ** 0.5)
    keys = signed.select("doc", F.explode("bands").alias("key"))
    shared = keys.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1").select("key")
    members = (keys.join(shared, "key").groupBy("doc").agg(F.collect_list("key").alias("keys"))
               .join(signed.select("doc", "sample"), "doc").select("doc", F.explode("keys").alias("key"), "sample"))
    salted = (members.withColumn("salt", F.pmod(F.xxhash64("doc"), F.lit(_SALTS)))
              .repartition("key", "salt").sortWithinPartitions("salt", "key", "doc").select("doc", "key", "sample"))
    schema = "doc long, leader long, key long, sample binary"
    first = stored(salted.mapInPandas(_leaders(least), schema))
    rest = first.filter("leader is null").select("doc", "key", "sample").repartition("key").sortWithinPartitions("key", "doc")
    last = stored(rest.mapInPandas(_leaders(least), schema).select("doc", "leader", "key"))
    return first.filter("leader is not null").select("doc", "leader", "key").unionByName(last)


# ------------------------------------------------------------ verification

def _weights(words, rarity: Rarity) -> tuple[np.ndarray, np.ndarray]:
    row, key, level = weighted_shingles(words, rarity)
    return np.stack([words.first_row + row, key.view(np.int64)], 1), np.exp(level * _LEVEL_STEP)


def weighted_jaccard(left: pa.Array, right: pa.Array, rarity: Rarity) -> np.ndarray:
    """Weighted Jaccard similarity of the shingles of each pair of texts; 0 where neither has words."""
    sides = []
    for texts in (left, right):
        parts = [_weights(w, rarity) for w in split_words(texts)]
        sides.append((np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])))
    where, weight = np.concatenate([s[0] for s in sides]), np.concatenate([s[1] for s in sides])
    total = np.bincount(where[:, 0], weight, len(left))
    order = np.lexsort((where[:, 1], where[:, 0]))
    where, weight = where[order], weight[order]
    both = np.flatnonzero((where[1:] == where[:-1]).all(1))
    common = np.bincount(where[both, 0], np.minimum(weight[both], weight[both + 1]), len(left))
    return np.divide(common, total - common, out=np.zeros(len(left)), where=total > common)


def verified(pairs: DataFrame, docs: DataFrame, rarity: Rarity, similarity: float = SIMILARITY,
             doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The pairs (a, b, similarity) whose texts are similar enough."""
    shared = docs.sparkSession.sparkContext.broadcast(rarity)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, _BLOCK):
                part = batch.slice(at, _BLOCK)
                value = weighted_jaccard(part.column(2), part.column(3), shared.value)
                out = pa.record_batch([part.column(0), part.column(1), value], ["a", "b", "similarity"])
                yield out.filter(pa.array(value >= similarity))

    texts = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    both = (pairs.join(texts.withColumnsRenamed({"id": "doc", "text": "left"}), "doc")
            .join(texts.withColumnsRenamed({"id": "leader", "text": "right"}), "leader"))
    return both.select("doc", "leader", "left", "right").mapInArrow(compare, "a long, b long, similarity double")


def _linked(rarity, similarity: float):
    """Links that join all classes of a group that have similar texts, one fewer than it joins."""
    def link(group: pa.Table) -> pa.Table:
        # Texts of the largest class come last: among themselves they need no comparison.
        _, known, size = np.unique(group["class"].to_numpy(), return_inverse=True, return_counts=True)
        order = np.lexsort((known, size[known]))
        group, root = group.take(order), known[order]
        doc, parts = group["doc"].to_numpy(), [_weights(w, rarity.value) for w in split_words(group["text"])]
        where, weight = np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])
        row, (kinds, code) = where[:, 0], np.unique(where[:, 1], return_inverse=True)
        bounds, total = np.searchsorted(row, np.arange(len(doc) + 1)), np.bincount(row, weight, len(doc))
        of_one, out = np.zeros(len(kinds)), []
        for one in range(len(doc) - 1):
            if (root[one + 1:] == root[one]).all():
                continue
            own, later = slice(bounds[one], bounds[one + 1]), slice(bounds[one + 1], None)
            of_one[code[own]] = weight[own]
            common = np.bincount(row[later], np.minimum(of_one[code[later]], weight[later]), len(doc))
            of_one[code[own]] = 0
            value = np.divide(common, total + total[one] - common, out=np.zeros(len(doc)), where=common > 0)
            for other in np.flatnonzero((value >= similarity) & (root != root[one])):
                if root[other] != root[one]:
                    out.append((doc[one], doc[other], value[other]))
                    root[root == root[other]] = root[one]
        a, b, value = zip(*out) if out else ([], [], [])
        return pa.table([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(value, pa.float64())], ["a", "b", "similarity"])
    return link


def links_between_classes(found: DataFrame, classes: DataFrame, docs: DataFrame, rarity: Rarity, similarity: float = SIMILARITY,
                          doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Links (a, b, similarity) that join the `classes` (node, component) which links to leaders have made so far.

    Wherever documents of several classes share a band key, each is compared
    with all those of other classes. They are dealt into blocks, and every two
    blocks meet in a task, but for those that hold one and the same class.
    """
    members = stored(found.select("key", "doc").distinct().join(classes.withColumnRenamed("node", "doc"), "doc", "left")
                     .select("key", "doc", F.coalesce("component", "doc").alias("class")))
    sizes = members.groupBy("key", "class").agg(F.count("*").alias("n"))
    large = F.col("n") > _GROUP
    several = (sizes.groupBy("key").agg(F.count("*").alias("classes"), F.sum(F.when(large, 0).otherwise(F.col("n"))).alias("rest"))
               .filter("classes > 1").select("key", "rest"))
    # Large classes have blocks of their own, small ones share theirs.
    block = F.struct(large.alias("large"), F.when(large, F.col("class")).otherwise(0).alias("of"), F.pmod(
        F.xxhash64(F.when(large, F.col("doc")).otherwise(F.col("class"))), F.ceil(F.when(large, F.col("n")).otherwise(F.col("rest")) / _GROUP)).alias("part"))
    dealt = stored(members.join(sizes.join(several, "key"), ["key", "class"]).select("key", "doc", "class", block.alias("block")))
    blocks = dealt.select("key", "block").distinct()
    met = (blocks.withColumnRenamed("block", "low").join(blocks.withColumnRenamed("block", "high"), "key")
           .filter("low <= high and not (low.large and high.large and low.of = high.of)")
           .select("key", F.struct("low", "high").alias("met"), F.explode(F.array_distinct(F.array("low", "high"))).alias("block")))
    texts = docs.select(F.col(doc_id).cast("long").alias("doc"), F.col(text).cast("string").alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(rarity)
    return (dealt.join(met, ["key", "block"]).select("key", "met", "doc", "class").join(texts, "doc")
            .groupBy("key", "met").applyInArrow(_linked(shared, similarity), "a long, b long, similarity double"))


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY, doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """(doc_id, class_id, kept) for every document.

    class_id is the smallest id among the documents that chains of links reach;
    links join texts with equal words and texts whose weighted Jaccard
    similarity is at least `similarity`. `kept` marks that smallest document.
    Texts without words equal each other; null texts are alone in their classes.
    Rows with a null id are left out. Other columns of `docs` are ignored.
    """
    docs = docs.filter(F.col(doc_id).isNotNull())
    rarity = word_rarity(docs, text)
    signed = stored(signatures(docs, rarity, doc_id, text))
    copies = signed.filter("content is not null").groupBy("content").agg(F.min("doc").alias("first"))
    firsts = signed.join(copies.select(F.col("first").alias("doc")), "doc", "left_semi")
    found = candidates(firsts, similarity)
    pairs = found.filter("leader is not null").select("doc", "leader").distinct()
    links = stored(verified(pairs, docs, rarity, similarity, doc_id, text))
    led = connected_components(links.select("a", "b"))
    more = links_between_classes(found, led, docs, rarity, similarity, doc_id, text)
    classes = connected_components(led.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(more.select("a", "b")))
    of_text = copies.join(classes.withColumnRenamed("node", "first"), "first", "left").select(
        "content", F.coalesce("component", "first").alias("class_id"))
    # Stored, so that the join can split a text that very many documents have.
    return (signed.select("doc", "content").join(stored(of_text), "content", "left")
            .select(F.col("doc").alias(doc_id), F.coalesce("class_id", "doc").alias("class_id"))
            .withColumn("kept", F.col("class_id") == F.col(doc_id)))
