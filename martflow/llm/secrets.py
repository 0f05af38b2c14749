"""Credentials in texts, with what their spread over owners says about them.

A key that many owners have is an example copied from documentation; one that a
single owner has may open something. Hashes of all candidates are counted by
distinct owners over the whole corpus. Known forms of credentials are always
reported. Other key-like words are reported only where they belong to few owners.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b, sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.llm.storage import stored

# Up to this many owners a value counts as theirs; beyond, as a copied example.
FEW_OWNERS = 2

# Kinds in the order in which spans that start together are listed.
_ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
_KEYLIKE = re.compile(r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*[0-9])(?=[a-z0-9_-]*[A-Z])(?=[A-Z0-9_-]*[a-z])[A-Za-z0-9_-]{20,}")
KINDS = ("assign", "access", "hex", "keylike")


def known_spans(text: str) -> list[tuple[int, int, int, str]]:
    """(start, kind number, end, value) of assignments, access keys and long hexadecimal words, in order."""
    found = [(m.start(), 0, m.end(), m[1]) for m in _ASSIGN.finditer(text) if len(m[1]) >= 6]
    found += [(m.start(), 1, m.end(), m[0]) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end(), m[0]) for m in _HEX.finditer(text)]
    return sorted(found)


def keylike_spans(text: str, known: list[tuple[int, int, int, str]]) -> list[tuple[int, int, int, str]]:
    """Long words that mix digits, upper and lower case, outside the known spans."""
    found = [(m.start(), 3, m.end(), m[0]) for m in _KEYLIKE.finditer(text)]
    return [s for s in found if all(s[2] <= k[0] or k[2] <= s[0] for k in known)]


def describe(spans: list[tuple[int, int, int, str]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end, _ in spans)


_SPAN = pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64()), ("value", pa.binary())])
_SCHEMA = ("doc long, owner string, n_assign long, n_access long, n_hex long, base_sha256 string, "
           "found array<struct<start: long, kind: int, end: long, value: binary>>")


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for value in batch.column(2):
            text = value.as_py() or ""
            known = known_spans(text)
            spans = sorted(known + keylike_spans(text, known))
            rows.append((*(sum(s[1] == kind for s in known) for kind in range(3)), sha256(describe(known).encode()).hexdigest(),
                         [{"start": s, "kind": k, "end": e, "value": blake2b(v.encode(), digest_size=16).digest()} for s, k, e, v in spans]))
        columns = list(zip(*rows)) or [[]] * 5
        kinds = [pa.int64()] * 3 + [pa.string(), pa.list_(_SPAN)]
        yield pa.record_batch([batch.column(0), batch.column(1), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                              ["doc", "owner", "n_assign", "n_access", "n_hex", "base_sha256", "found"])


def find_secrets(docs: DataFrame, few_owners: int = FEW_OWNERS, doc_id: str = "doc_id", text: str = "text",
                 owner: str = "source") -> DataFrame:
    """(doc_id, n_assign, n_access, n_hex, base_sha256, spans, n_owned, n_copied) for every document.

    Spans are kind:start:end in code points, ordered by start and then kind.
    `base_sha256` hashes those of the known kinds; `spans` also has key-like words of
    few owners. `n_owned` and `n_copied` count the spans whose value few or many
    owners have. A document without an owner is its own. Null texts count as
    empty; rows with a null id are left out, and repeated ids give a row each. Values themselves never leave the scan.
    """
    docs = docs.filter(F.col(doc_id).isNotNull())
    scanned = stored(docs.select(F.col(doc_id).cast("long"), F.coalesce(F.col(owner).cast("string"), F.concat(F.lit("document "), F.col(doc_id))),
                                 F.col(text).cast("string")).mapInArrow(_scan, _SCHEMA)
                     .withColumn("row", F.monotonically_increasing_id()))
    spans = scanned.select("row", "owner", F.explode("found").alias("span"))
    owners = (spans.select("span.value", "owner").distinct().groupBy("value").agg(F.count("*").alias("owners")))
    judged = (spans.withColumn("value", F.col("span.value")).join(owners, "value")
              .withColumn("owned", F.col("owners") <= few_owners).filter(F.col("owned") | (F.col("span.kind") < 3)))
    kinds = F.array(*[F.lit(kind) for kind in KINDS])
    by_row = (judged.groupBy("row").agg(
        F.count_if("owned").alias("n_owned"), F.count_if(~F.col("owned")).alias("n_copied"),
        F.sort_array(F.collect_list(F.struct("span.start", "span.kind", "span.end"))).alias("listed"))
        .select("row", "n_owned", "n_copied", F.array_join(F.transform("listed", lambda s: F.concat_ws(
            ":", F.get(kinds, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",").alias("spans")))
    zero = F.lit(0).cast("long")
    return scanned.join(by_row, "row", "left").select(
        F.col("doc").alias(doc_id), "n_assign", "n_access", "n_hex", "base_sha256", F.coalesce("spans", F.lit("")).alias("spans"),
        F.coalesce("n_owned", zero).alias("n_owned"), F.coalesce("n_copied", zero).alias("n_copied"))
