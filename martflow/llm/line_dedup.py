"""Removal of multi-line passages that the corpus already has elsewhere.

Texts are cut into lines; long lines are folded at clause ends, so a passage
is found whether or not it stands on lines of its own. Rolling hashes over
neighbouring lines choose chunk boundaries by content alone: text added before
a passage shifts no boundary within it. A boundary together with the line
before or after it leads to the first place in the corpus that has the same
lines, whose bytes are then compared line by line in both directions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martflow.llm.storage import stored, unused
from martflow.llm.words import SPACES, mix, run_hashes, split_words

# A passage counts from this many words, in two or more lines.
PASSAGE_WORDS = 30

# Of each WINDOW neighbouring rolling hashes one is a boundary at least, and of fewer where
# their lines have the words of a passage. So every passage has a boundary. Lines that it can
# have beyond its outermost boundaries follow from it.
WINDOW = 3
_REACH = WINDOW + 2
# Where no clause ends, a line is folded after words whose hash is a multiple of this.
_FOLD = 16
# Source lines are shipped in multiples of this many, so that copies of one source ask for the same ones.
_SPAN = 8
# Rows whose texts are rewritten at a time.
_PART = 256

_CLAUSE_END = np.zeros(256, bool)
_CLAUSE_END[list(b".,;:!?|")] = True


class Lines:
    """Folded lines of consecutive rows: byte spans, hashes, word counts, and where each row's lines begin."""

    def __init__(self, words):
        n = len(words.hashes)
        begins = np.zeros(n, bool)
        if n:
            breaks = np.concatenate([[0], np.cumsum(words.data == 10)])
            begins[1:] = ((breaks[words.starts[1:]] > breaks[words.ends[:-1]])
                          | _CLAUSE_END[words.data[words.ends[:-1] - 1]] | (words.hashes[:-1] % np.uint64(_FOLD) == 0))
        begins[words.bounds[:-1][np.diff(words.bounds) > 0]] = True
        first = np.flatnonzero(begins)
        last = np.append(first[1:], n)
        self.first_row, self.data, self.offsets = words.first_row, words.data, words.offsets
        self.starts, self.ends, self.words = words.starts[first], words.ends[last - 1] if n else words.ends, last - first
        self.hashes = run_hashes(words.hashes, first, last)
        self.bounds = np.searchsorted(first, words.bounds)
        self.rows = words.rows

    def texts(self, row: int) -> list[bytes]:
        """The row's lines."""
        begin, end, offset = self.bounds[row], self.bounds[row + 1], self.offsets[row]
        text = self.data[offset:self.offsets[row + 1]].tobytes()
        return [text[a:b] for a, b in zip((self.starts[begin:end] - offset).tolist(), (self.ends[begin:end] - offset).tolist())]


def boundaries(lines: Lines, least_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, line number within the row, and rolling hash of each chunk boundary."""
    row = np.repeat(np.arange(lines.rows), np.diff(lines.bounds))
    pair = np.flatnonzero(row[1:] == row[:-1])
    rolling = mix(lines.hashes[pair] + mix(lines.hashes[pair + 1]))
    row = row[pair]
    chosen = np.zeros(len(pair), bool)
    best = np.arange(len(pair))
    sums = np.concatenate([[0], np.cumsum(lines.words)])
    for ahead in range(1, WINDOW):
        other = np.minimum(np.arange(len(pair)) + ahead, len(pair) - 1)
        lower = (row[other] == row) & (rolling[other] < rolling[best])
        # `best` is the lowest of `ahead` hashes, which cover one line more.
        last = pair + ahead
        inside = last < lines.bounds[row + 1]
        chosen[best[inside & (sums[np.minimum(last, len(lines.words) - 1) + 1] - sums[pair] >= least_words)]] = True
        best = np.where(lower, other, best)
    chosen[best] = True
    at = np.flatnonzero(chosen)
    return row[at], pair[at] - lines.bounds[row[at]], rolling[at]


def _first_in_row(row: np.ndarray, rolling: np.ndarray) -> np.ndarray:
    """True where a row has a hash for the first time."""
    order = np.lexsort((rolling, row))
    new = np.ones(len(order), bool)
    new[1:] = (row[order[1:]] != row[order[:-1]]) | (rolling[order[1:]] != rolling[order[:-1]])
    out = np.zeros(len(order), bool)
    out[order[new]] = True
    return out


_FOUND = "doc long, line int, key long, first boolean"


def _find_boundaries(least_words: int):
    """Boundaries of each document, under one key for each context in which a passage can have them.

    A passage of three lines or more goes on before or after the two lines that a
    boundary covers, so each boundary has a key with the line before and one with
    the line after. One for the two alone is added where they are a passage.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in split_words(batch.column(1), SPACES):
                lines = Lines(words)
                row, line, rolling = boundaries(lines, least_words)
                at = lines.bounds[row] + line
                before, after = np.flatnonzero(line > 0), np.flatnonzero(at + 2 < lines.bounds[row + 1])
                alone = np.flatnonzero(lines.words[at] + lines.words[at + 1] >= least_words)
                key = np.concatenate([mix(rolling[before] + mix(lines.hashes[at[before] - 1])),
                                      mix(rolling[after] ^ mix(lines.hashes[at[after] + 2])), rolling[alone]])
                of = np.concatenate([before, after, alone])
                yield pa.record_batch([batch.column(0).take(pa.array(row[of] + words.first_row)), line[of].astype(np.int32),
                                       key.view(np.int64), pa.array(_first_in_row(row[of], key))], ["doc", "line", "key", "first"])
    return find


def _cut_sources(id_at: int, text_at: int):
    """Texts of the asked-for lines of each document."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, wanted = batch.column(id_at), batch.column(batch.num_columns - 1)
            for words in split_words(batch.column(text_at), SPACES):
                lines = Lines(words)
                out = []
                for k in range(lines.rows):
                    doc, texts = docs[words.first_row + k].as_py(), lines.texts(k)
                    for span in wanted[words.first_row + k].as_py():
                        out.append((doc, span["low"], span["high"], texts[span["low"]:span["high"]]))
                    if len(out) >= _PART:
                        yield _rows(out)
                        out = []
                yield _rows(out)
    return cut


def _rows(out: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*out)) or [[]] * 4
    return pa.record_batch([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int32()), pa.array(columns[2], pa.int32()),
                            pa.array(columns[3], pa.list_(pa.binary()))], ["source", "low", "high", "lines"])


def _repeated(lines: list[bytes], passages: list[dict]) -> np.ndarray:
    """Marks the lines whose bytes equal those at a matching place in a passage's source."""
    marks = [False] * len(lines)
    for passage in passages:
        for at in passage["at"]:
            sources = passage["lines"][max(-at, 0):]
            for k, (line, source) in enumerate(zip(lines[max(at, 0):], sources), max(at, 0)):
                if line == source:
                    marks[k] = True
    return np.array(marks, bool)


def _remove(text_at: int, least_words: int):
    """Cuts repeated runs of lines out of the text column; the last column holds the passages to compare."""
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, _PART) for b in batches for at in range(0, b.num_rows, _PART)):
            texts, passages = batch.column(text_at), batch.column(batch.num_columns - 1)
            asked = np.asarray(passages.is_valid())
            changed, removed = {}, np.zeros(batch.num_rows, np.int64)
            rows = np.flatnonzero(asked)
            for words in split_words(texts.take(pa.array(rows)), SPACES):
                lines = Lines(words)
                for k in range(lines.rows):
                    row = int(rows[words.first_row + k])
                    marks = _repeated(lines.texts(k), passages[row].as_py())
                    edges = np.flatnonzero(np.diff(np.concatenate([[False], marks, [False]]))).reshape(-1, 2) + lines.bounds[k]
                    text, kept = lines.data[lines.offsets[k]:lines.offsets[k + 1]].tobytes(), []
                    at, start = 0, lines.offsets[k]
                    for first, last in edges:
                        size = int(lines.words[first:last].sum())
                        if last - first > 1 and size >= least_words:
                            kept.append(text[at:lines.starts[first] - start])
                            at = (lines.starts[last] if last < lines.bounds[k + 1] else lines.offsets[k + 1]) - start
                            removed[row] += size
                    if removed[row]:
                        changed[row] = (b"".join(kept) + text[at:]).decode()
            if changed:
                texts = pa.array([changed.get(i, t) if i in changed else t.as_py() for i, t in enumerate(texts)], texts.type)
            columns = batch.columns[:-1]
            columns[text_at] = texts
            yield pa.record_batch([*columns, pa.array(removed)], [*batch.schema.names[:-1], "removed_words"])
    return remove


def remove_repeated_passages(docs: DataFrame, least_words: int = PASSAGE_WORDS, doc_id: str = "doc_id",
                             text: str = "text") -> DataFrame:
    """All rows and columns of `docs`, repeated passages cut from `text`, and `removed_words` (long).

    A passage is a run of two or more folded lines with `least_words` words or
    more whose bytes stand earlier in the corpus, by document id and then by
    place; that first occurrence stays. Null and empty texts stay as they are,
    and a text that is all repeated becomes empty. Rows with a null id are left
    out. Ids are unique.
    """
    docs = docs.filter(F.col(doc_id).isNotNull()).drop("removed_words")
    names = docs.columns
    doc, found_passages = unused(docs, "doc"), unused(docs, "passages")
    at = {name: names.index(name) for name in (doc_id, text)}
    found = stored(docs.select(F.col(doc_id).cast("long"), F.col(text).cast("string"))
                   .mapInArrow(_find_boundaries(least_words), _FOUND), distinct_values=True)
    first = (found.groupBy("key").agg(F.min("doc").alias("source"), F.count("*").alias("n"),
                                      F.expr("min_by(line, doc) filter (where first)").alias("source_line"))
             .filter("n > 1").drop("n"))
    # Stored, so that the join below can split a boundary that very many documents share.
    first = stored(first)
    # Neighbouring boundaries lead to one source: one run of lines, shipped once. Edits between them
    # shift the lines, so a run has one or more distances at which to compare.
    copied = (found.join(first, "key").filter("doc > source or line > source_line")
              .select("doc", "source", (F.col("source_line") - F.col("line")).alias("ahead"), "source_line"))
    place = Window.partitionBy("doc", "source").orderBy("source_line")
    gap = F.coalesce(F.col("source_line") - F.lag("source_line").over(place) > 2 * _REACH, F.lit(False))
    runs = stored(copied.withColumn("gap", gap.cast("int")).withColumn("run", F.sum("gap").over(place))
                  .groupBy("doc", "source", "run")
                  .agg((F.floor(F.greatest(F.min("source_line") - _REACH, F.lit(0)) / _SPAN) * _SPAN).cast("int").alias("low"),
                       (F.ceil((F.max("source_line") + _REACH + 1) / _SPAN) * _SPAN).cast("int").alias("high"),
                       F.collect_set("ahead").alias("ahead")))
    wanted = runs.groupBy("source").agg(F.collect_set(F.struct("low", "high")).alias(found_passages))
    keyed = docs.withColumn(doc, F.col(doc_id).cast("long"))
    sources = (keyed.join(wanted.withColumnRenamed("source", doc), doc).select(*names, found_passages)
               .mapInArrow(_cut_sources(at[doc_id], at[text]), "source long, low int, high int, lines array<binary>"))
    passages = (runs.join(sources, ["source", "low", "high"]).groupBy(F.col("doc").alias(doc))
                .agg(F.collect_list(F.struct(F.transform("ahead", lambda a: F.col("low") - a).alias("at"), "lines")).alias(found_passages)))
    schema = docs.select(*names, F.lit(0).cast("long").alias("removed_words")).schema
    return (keyed.join(passages, doc, "left").select(*names, found_passages).mapInArrow(_remove(at[text], least_words), schema))
