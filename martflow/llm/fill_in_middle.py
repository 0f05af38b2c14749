"""Texts rearranged so that a model learns to fill in a missing middle.

A text is cut at two units (a run of letters, or any other character) into
prefix, middle and suffix, which are put in another order behind marks. Places
and order follow from a hash of the document's id, so they are the same on every run.

Texts travel as pieces of a bounded number of units, keyed by document and by
their place in the output. One shuffle brings a document's pieces together, and
a sort within partitions (a secondary sort) puts them in order, so that a task
reads them as a stream and holds one piece at a time. Sorted anew by their place
in the original, the pieces of the output give back the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PREFIX, MIDDLE, SUFFIX = b"<P>", b"<M>", b"<S>"
# Sections as the output has them, by form.
ORDERS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}
# Their order in the original text.
_ORIGINAL = {PREFIX: 0, MIDDLE: 1, SUFFIX: 2}

# Of 100 texts so many stay as they are, and of 100 others so many begin with the suffix.
PLAIN = 10
SUFFIX_FIRST = 20
PIECE_UNITS = 1 << 14
# Pieces are passed on when they have so many bytes together.
_PASSED_BYTES = 1 << 22

_LETTER = np.array([chr(b).isalpha() and b < 128 for b in range(256)])
_FACTS = ["n", "form", "prefix_chars", "middle_chars"]
_FACT_TYPES = "n long, form string, prefix_chars long, middle_chars long"
_PIECE = f"doc long, row long, at long, piece binary, {_FACT_TYPES}"


class Plan(NamedTuple):
    """How a text is rearranged: its number of units, the form, and code points of prefix and middle."""

    n: int
    form: str
    prefix_chars: int | None
    middle_chars: int | None


def unit_starts(data: np.ndarray) -> np.ndarray:
    """Where the units of UTF-8 bytes begin."""
    letter = _LETTER[data]
    begins = (data & 0xC0) != 0x80
    begins[1:] &= ~(letter[1:] & letter[:-1])
    return np.flatnonzero(begins)


def arrange(doc: int | None, text: bytes, seed: int) -> tuple[Plan, list[tuple[bytes, int, int]], np.ndarray]:
    """The plan for a text, its sections in output order as (mark, first unit, last unit), and where units begin."""
    data = np.frombuffer(text, np.uint8)
    edges = np.append(unit_starts(data), len(data))
    n = len(edges) - 1
    digest = sha256(f"{seed}:{doc}".encode()).hexdigest()
    one, two, three, four = (int(digest[k:k + 8], 16) for k in range(0, 32, 8))
    if not n or any(mark in text for mark in _ORIGINAL) or three % 100 >= 100 - PLAIN:
        return Plan(n, "plain", None, None), [(b"", 0, n)], edges
    form = "spm" if four % 100 < SUFFIX_FIRST else "psm"
    low, high = sorted((one % (n + 1), two % (n + 1)))
    spans = {PREFIX: (0, low), MIDDLE: (low, high), SUFFIX: (high, n)}
    chars = [int(np.count_nonzero((data[edges[a]:edges[b]] & 0xC0) != 0x80)) for a, b in (spans[PREFIX], spans[MIDDLE])]
    return Plan(n, form, *chars), [(mark, *spans[mark]) for mark in ORDERS[form]], edges


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[]] * len(schema)
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


_FACT_FIELDS = [("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64())]
_PIECES = pa.schema([("doc", pa.int64()), ("row", pa.int64()), ("at", pa.int64()), ("piece", pa.binary()), *_FACT_FIELDS])


def _cut(seed: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, size = [], 0
        for batch in batches:
            for doc, row, text in zip(*batch.columns):
                doc, row, text = doc.as_py(), row.as_py(), text.as_py()
                plan, sections, edges = arrange(doc, text, seed)
                at = 0
                for mark, first, last in sections:
                    for begin in range(first, max(last, first + 1), PIECE_UNITS):
                        piece = mark + text[edges[begin]:edges[min(begin + PIECE_UNITS, last)]]
                        out.append((doc, row, at, piece, *plan))
                        at, mark, size = at + 1, b"", size + len(piece)
                if size > _PASSED_BYTES:
                    yield _batch(out, _PIECES)
                    out, size = [], 0
        yield _batch(out, _PIECES)
    return cut


def _ordered_pieces(docs: DataFrame, seed: int, doc_id: str, text: str) -> DataFrame:
    """Pieces of the outputs: a document's are in one partition, in order."""
    body = F.coalesce(F.col(text).cast("string"), F.lit("")).cast("binary")
    rows = docs.filter(F.col(doc_id).isNotNull()).select(F.col(doc_id).cast("long"), F.monotonically_increasing_id().alias("row"), body)
    return rows.mapInArrow(_cut(seed), _PIECE).repartition("doc", "row").sortWithinPartitions("doc", "row", "at")


_TEXTS = pa.schema([("doc", pa.int64()), *_FACT_FIELDS, ("output", pa.string())])


def _join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    last, facts, pieces = None, (), []
    for batch in batches:
        out = []
        for doc, row, _, piece, *found in zip(*(c.to_pylist() for c in batch.columns)):
            if (doc, row) != last:
                if last:
                    out.append((last[0], *facts, b"".join(pieces).decode()))
                last, facts, pieces = (doc, row), found, []
            pieces.append(piece)
        yield _batch(out, _TEXTS)
    if last:
        yield _batch([(last[0], *facts, b"".join(pieces).decode())], _TEXTS)


def fill_in_middle_texts(docs: DataFrame, seed: int = 1, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n, form, prefix_chars, middle_chars, output) of every document: `output` is the text to train on.

    `n` counts units. Forms: psm is prefix, suffix, middle; spm begins with the
    suffix; a plain text is unchanged, as are empty texts and those that hold a
    mark themselves, and its lengths are null. Null texts count as empty.
    Repeated ids give a row each; rows with a null id are left out.
    """
    return (_ordered_pieces(docs, seed, doc_id, text).mapInArrow(_join, f"doc long, {_FACT_TYPES}, output string")
            .select(F.col("doc").alias(doc_id), *_FACTS, "output"))


_SECTIONS = pa.schema([("doc", pa.int64()), ("row", pa.int64()), ("section", pa.int32()), ("at", pa.int64()), ("piece", pa.binary()),
                       *_FACT_FIELDS, ("output_sha256", pa.string())])
_LAST = 3


def _digest_outputs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digests each output, and says of its pieces where in the original they belong; a last row has the digest."""
    last, facts, digest, section = None, (), sha256(), 0
    closing = lambda: (*last, _LAST, 0, b"", *facts, digest.hexdigest())
    for batch in batches:
        out = []
        for doc, row, at, piece, *found in zip(*(c.to_pylist() for c in batch.columns)):
            if (doc, row) != last:
                if last:
                    out.append(closing())
                last, facts, digest, section = (doc, row), found, sha256(), 0
            digest.update(piece)
            if facts[1] != "plain" and piece[:3] in _ORIGINAL:
                section, piece = _ORIGINAL[piece[:3]], piece[3:]
            out.append((doc, row, section, at, piece, *[None] * 5))
        yield _batch(out, _SECTIONS)
    if last:
        yield _batch([closing()], _SECTIONS)


_DIGESTS = pa.schema([("doc", pa.int64()), *_FACT_FIELDS, ("output_sha256", pa.string()), ("restored_sha256", pa.string())])


def _digest_originals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    digest = sha256()
    for batch in batches:
        out = []
        for doc, _, section, _, piece, *facts in zip(*(c.to_pylist() for c in batch.columns)):
            digest.update(piece)
            if section == _LAST:
                out.append((doc, *facts, digest.hexdigest()))
                digest = sha256()
        yield _batch(out, _DIGESTS)


def fill_in_middle_digests(docs: DataFrame, seed: int = 1, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n, form, prefix_chars, middle_chars, output_sha256, restored_sha256) of every document.

    `output_sha256` is that of the text which `fill_in_middle_texts` gives, and
    `restored_sha256` that of the text rebuilt from it: equal to the original's
    where nothing was lost. Rows are treated as there.
    """
    sections = _ordered_pieces(docs, seed, doc_id, text).mapInArrow(
        _digest_outputs, f"doc long, row long, section int, at long, piece binary, {_FACT_TYPES}, output_sha256 string")
    # A document's pieces are in one partition already.
    return (sections.sortWithinPartitions("doc", "row", "section", "at")
            .mapInArrow(_digest_originals, f"doc long, {_FACT_TYPES}, output_sha256 string, restored_sha256 string")
            .select(F.col("doc").alias(doc_id), *_FACTS, "output_sha256", "restored_sha256"))
