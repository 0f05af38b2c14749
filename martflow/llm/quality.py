"""Document quality from text statistics: random Fourier features, ridge regression, isotonic calibration.

Statistics of a text (its mix of characters, word and line shapes, repetition)
are mapped to random Fourier features, which approximate a Gaussian kernel.
Each task sums its share of the normal equations; the sums, whose size depends
on the number of features alone, are solved on the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.llm.storage import stored
from martflow.llm.words import SPACES, mix, split_words

FOURIER_FEATURES = 160
KERNEL_WIDTH = 4.0
RIDGE = 1e-3
CALIBRATION_BINS = 512

# Byte classes: control, blank, line break, lower case, upper case, digit, full stop or comma,
# exclamation or question mark, quote or bracket, bar, other symbols, beyond ASCII.
_GROUPS = [b" \t", b"\n\r", bytes(range(97, 123)), bytes(range(65, 91)), b"0123456789", b".,", b"!?", b"'\"()[]{}", b"|",
           b"#$%&*+-/:;<=>@\\^_`~", bytes(range(128, 256))]
_CLASS = np.zeros(256, np.int64)
for _number, _group in enumerate(_GROUPS, 1):
    _CLASS[list(_group)] = _number
_CLASSES = len(_GROUPS) + 1

STATISTICS = _CLASSES + 10


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of STATISTICS numbers per text; zeros for null and empty ones."""
    return np.concatenate([_statistics(w) for w in split_words(texts, SPACES)] or [np.zeros((0, STATISTICS))])


def _statistics(words) -> np.ndarray:
    rows, sizes = words.rows, np.diff(words.offsets)
    row_of_byte = np.repeat(np.arange(rows) * _CLASSES, sizes)
    classes = np.bincount(row_of_byte + _CLASS[words.data], minlength=rows * _CLASSES).reshape(rows, _CLASSES)
    count = np.diff(words.bounds)
    row = words.row_of_word()
    per_word = lambda values: np.bincount(row, values, rows) / np.maximum(count, 1)
    length = (words.ends - words.starts).astype(float)
    mean = per_word(length)
    last, first = _CLASS[words.data[words.ends - 1]], _CLASS[words.data[words.starts]]
    plain = (first == 3) | (first == 11)
    order = np.sort((row.astype(np.uint64) << np.uint64(48)) | (mix(words.hashes) >> np.uint64(16)))
    new = np.concatenate([[True], order[1:] != order[:-1]]) if len(order) else np.zeros(0, bool)
    distinct = np.bincount((order[new] >> np.uint64(48)).astype(np.int64), minlength=rows)
    lines = classes[:, 2] + 1
    return np.column_stack([
        classes / np.maximum(sizes, 1)[:, None],
        np.log1p(count), np.log1p(count / lines), mean,
        np.sqrt(np.maximum(per_word(length**2) - mean**2, 0)),
        per_word(length == 1), per_word(plain), per_word(last == 6), per_word((last == 7) | (last == 10)),
        per_word(length > 12), np.log1p(distinct) / np.log1p(np.maximum(count, 1)) * (count > 0),
    ]).astype(np.float64)


class Model(NamedTuple):
    """Standardisation, random projection, weights and calibration steps."""

    mean: np.ndarray
    scale: np.ndarray
    frequency: np.ndarray
    phase: np.ndarray
    weights: np.ndarray
    edges: np.ndarray
    levels: np.ndarray

    def features(self, statistics: np.ndarray) -> np.ndarray:
        z = np.clip((statistics - self.mean) / self.scale, -8, 8)
        waves = np.cos(z @ self.frequency + self.phase) * np.sqrt(2 / self.frequency.shape[1])
        return np.column_stack([waves, z, np.ones(len(z))])

    def margin(self, statistics: np.ndarray) -> np.ndarray:
        return self.features(statistics) @ self.weights

    def score(self, statistics: np.ndarray) -> np.ndarray:
        return np.interp(self.margin(statistics), self.edges, self.levels)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), STATISTICS)


def statistics_table(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, statistics) of every whole text."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = text_statistics(batch.column(1))
            bounds = np.arange(0, values.size + 1, STATISTICS, dtype=np.int32)
            yield pa.record_batch([batch.column(0), pa.ListArray.from_arrays(bounds, values.ravel())], ["id", "statistics"])

    return (docs.select(F.col(doc_id).cast("long"), F.col(text).cast("string"))
            .mapInArrow(measure, "id long, statistics array<double>"))


def fit(labelled: DataFrame, seed: int = 7) -> Model | None:
    """Fit (statistics, label 0 or 1) rows; None without any. Reads every row; only sums reach the driver."""
    moments = labelled.select(F.posexplode("statistics").alias("k", "v")).groupBy("k").agg(
        F.avg("v"), F.stddev_pop("v")).orderBy("k").collect()
    if not moments:
        return None
    rng = np.random.default_rng(seed)
    mean, scale = np.array([[m[1], m[2]] for m in moments]).T
    model = Model(mean, np.maximum(scale, 1e-9), rng.normal(size=(STATISTICS, FOURIER_FEATURES)) / KERNEL_WIDTH,
                  rng.uniform(0, 2 * np.pi, FOURIER_FEATURES), np.zeros(0), np.zeros(0), np.zeros(0))
    size = FOURIER_FEATURES + STATISTICS + 1
    upper = np.triu_indices(size + 1)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size + 1))
        for batch in batches:
            x = np.column_stack([model.features(_matrix(batch.column(0))), batch.column(1).to_numpy()])
            total += x.T @ x
        yield pa.record_batch([np.arange(len(upper[0])), total[upper]], ["cell", "value"])

    cells = (labelled.select("statistics", F.col("label").cast("double")).mapInArrow(sums, "cell long, value double")
             .groupBy("cell").agg(F.sum("value").alias("value")).toPandas())
    total = np.zeros((size + 1, size + 1))
    total[upper[0][cells.cell], upper[1][cells.cell]] = cells.value
    total += np.triu(total, 1).T
    rows = total[size - 1, size - 1]
    penalty = np.eye(size) * RIDGE * rows
    penalty[-1, -1] = 0
    model = model._replace(weights=np.linalg.solve(total[:size, :size] + penalty + np.eye(size) * 1e-9, total[:size, size]))
    return model._replace(**_calibration(labelled, model))


def _calibration(labelled: DataFrame, model: Model) -> dict[str, np.ndarray]:
    """Isotonic regression of the label on the margin, over a fixed number of bins of all rows."""
    def bins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            margin = np.clip(model.margin(_matrix(batch.column(0))), -0.5, 1.5)
            yield pa.record_batch([((margin + 0.5) / 2 * CALIBRATION_BINS).astype(np.int64), margin, batch.column(1)],
                                  ["bin", "margin", "label"])

    found = (labelled.select("statistics", F.col("label").cast("double"))
             .mapInArrow(bins, "bin long, margin double, label double").groupBy("bin")
             .agg(F.avg("margin").alias("margin"), F.avg("label").alias("label"), F.count("*").alias("n"))
             .orderBy("bin").toPandas())
    blocks: list[list[float]] = []
    for margin, label, n in found[["margin", "label", "n"]].itertuples(index=False):
        blocks.append([label, n, margin, margin])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            value, size, _, high = blocks.pop()
            before = blocks[-1]
            before[0] = (before[0] * before[1] + value * size) / (before[1] + size)
            before[1] += size
            before[3] = high
    return {"edges": np.array([edge for b in blocks for edge in (b[2], b[3])]),
            "levels": np.array([b[0] for b in blocks for _ in range(2)])}


def _held_out() -> Column:
    return F.crc32(F.col("id").cast("string")) % 3 == 1


def _labelled(statistics: DataFrame, labels: DataFrame, doc_id: str, label: str) -> DataFrame:
    """(statistics, label) of the documents to learn from."""
    known = (labels.select(F.col(doc_id).cast("long").alias("id"), F.col(label).cast("int").alias("label"))
             .filter(F.col("label").isin(0, 1) & ~_held_out()).distinct())
    return stored(statistics.join(known, "id").select("statistics", "label"))


def quality_scores(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                   label: str = "quality") -> DataFrame:
    """(doc_id, held_out, score, predicted) for every document.

    `labels` (doc_id, `label`) marks good documents with 1 and poor ones with 0.
    Rows whose crc32 of the id leaves 1 when divided by 3 are held out: their
    labels are never read. Null texts count as empty; null labels are skipped.
    Only the text is an input of a score. Without usable labels every score is 0.5.
    """
    statistics = stored(statistics_table(docs, doc_id, text))
    model = fit(_labelled(statistics, labels, doc_id, label))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.full(batch.num_rows, 0.5) if model is None else model.score(_matrix(batch.column(1)))
            yield pa.record_batch([batch.column(0), np.clip(values, 0, 1)], ["id", "score"])

    return statistics.mapInArrow(score, "id long, score double").select(
        F.col("id").alias(doc_id), F.coalesce(_held_out(), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def good_documents(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                   label: str = "quality") -> DataFrame:
    """The rows of `docs`, all columns, that `quality_scores` predicts to be good. Texts are read in place, not moved."""
    model = fit(_labelled(stored(statistics_table(docs, doc_id, text)), labels, doc_id, label))
    at = docs.columns.index(text)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(model.score(text_statistics(batch.column(at))) >= 0.5)) if model else batch

    return docs.mapInArrow(keep, docs.schema)
