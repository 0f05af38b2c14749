"""Contiguous shards of nearly equal size in which documents with equal texts stay together.

Groups of equal texts are put in order of their smallest id. The largest shard
is made as small as that order allows: a binary search over capacities, each
tried by filling shard after shard as far as it goes. Within this capacity every
cut is made where the rest is shared out most evenly.

The order itself stays distributed. The search works on spans of possible cuts,
a bounded number of them; only spans in which it needs to know more are split
further, until every place that it looked at is exact.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martflow.llm.storage import stored

SHARDS = 16
# Binary digits of the number of spans at first, and of the parts into which one is split.
_SPAN_BITS = 14
_SPLIT_BITS = 8


class Cuts:
    """Places at which the order may be cut, in spans of (first place, last place, number of places, width in bits)."""

    def __init__(self, spans: list[tuple[int, int, int, int]]):
        self.spans = sorted(spans)
        self.firsts = [s[0] for s in self.spans]
        self.lasts = [s[1] for s in self.spans]
        # Spans that were asked for a place between their first and last one.
        self.vague: set[int] = set()

    def last_until(self, place: int) -> int:
        """The last cut up to `place`; `place` itself where its span is vague."""
        k = bisect_right(self.firsts, place) - 1
        first, last, n, _ = self.spans[k]
        if place >= last:
            return last
        if n == 2:
            return first
        self.vague.add(k)
        return place

    def first_from(self, place: int) -> int:
        """The first cut from `place` on; `place` itself where its span is vague."""
        k = bisect_left(self.lasts, place)
        first, last, n, _ = self.spans[k]
        if place <= first:
            return first
        if n == 2:
            return last
        self.vague.add(k)
        return place


def _fits(cuts: Cuts, begin: int, end: int, shards: int, capacity: int) -> bool:
    for _ in range(shards):
        begin = cuts.last_until(begin + capacity)
    return begin >= end


def smallest_capacity(cuts: Cuts, begin: int, end: int, shards: int, largest: int) -> int:
    """The least size of the largest shard; no group is larger than `largest`."""
    low = -(-(end - begin) // shards)
    high = low + largest
    while low < high:
        middle = (low + high) // 2
        if _fits(cuts, begin, end, shards, middle):
            high = middle
        else:
            low = middle + 1
    return low


def even_cuts(cuts: Cuts, begin: int, end: int, shards: int, largest: int) -> list[int]:
    """Where shards end, but for the last one: none exceeds the smallest capacity, and each takes about its share of the rest."""
    capacity = smallest_capacity(cuts, begin, end, shards, largest)
    out = []
    for left in range(shards, 1, -1):
        share = begin + (end - begin) // left
        near = sorted((cuts.last_until(share), cuts.first_from(share)), key=lambda place: abs(place - share))
        full = cuts.last_until(begin + capacity)
        begin = next((p for p in near if p <= begin + capacity and _fits(cuts, p, end, left - 1, capacity)), full)
        out.append(begin)
    return out


def _run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds the rows and bytes before each row of the partition, and whether a group begins with it."""
    part, rows, size, last = TaskContext.get().partitionId(), 0, 0, None
    for batch in (b for b in batches if b.num_rows):
        first, doc = batch["first"].to_numpy(), batch["doc"].to_numpy()
        opens = np.ones(len(first), bool)
        opens[1:] = first[1:] != first[:-1]
        # A group's smallest id, repeated or not, is in one partition.
        opens[0] = first[0] == doc[0] if last is None else first[0] != last
        ends = size + np.cumsum(batch["size"].to_numpy())
        yield pa.record_batch([batch["doc"], batch["size"], batch["crc"], np.full(len(first), part, np.int32), rows + np.arange(len(first)),
                               ends - batch["size"].to_numpy(), opens], ["doc", "size", "crc", "part", "row", "begin", "opens"])
        rows, size, last = rows + len(first), int(ends[-1]), first[-1]


def _spans(places: DataFrame, bits: int) -> list[tuple[int, int, int, int]]:
    found = places.groupBy(F.shiftright("begin", bits).alias("span")).agg(F.min("begin"), F.max("begin"), F.count("*")).collect()
    return [(first, last, n, bits) for _, first, last, n in found]


def _exact_cuts(places: DataFrame, begin: int, end: int, shards: int, largest: int) -> list[int]:
    bits = max(end.bit_length() - _SPAN_BITS, 0)
    spans = [*_spans(places, bits), (end, end, 1, 0)]
    while True:
        cuts = Cuts(spans)
        found = even_cuts(cuts, begin, end, shards, largest)
        if not cuts.vague:
            return found
        # Wide spans first: their parts decide which of the narrower ones matter.
        bits = max(cuts.spans[k][3] for k in cuts.vague)
        split = {k for k in cuts.vague if cuts.spans[k][3] == bits}
        inside = places.filter(F.shiftright("begin", bits).isin([cuts.spans[k][0] >> bits for k in split]))
        spans = [s for k, s in enumerate(cuts.spans) if k not in split] + _spans(inside, max(bits - _SPLIT_BITS, 0))


def _listed(values: list[int], at: Column) -> Column:
    return F.get(F.array(*[F.lit(v).cast("long") for v in values]), at)


def shard_documents(docs: DataFrame, shards: int = SHARDS, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, size, text_crc32, law, shard, slot, grown_shard) of every document.

    A document's size is the bytes of its text and one more. Shards are numbered
    from 0, and slots within each from 0 without gaps. Documents with equal texts
    share a shard; null texts count as empty. A group with more than a fair share
    of all bytes has a shard of its own, and the rest is shared out among the
    others. With fewer groups than shards some stay empty. Repeated ids keep a
    slot each; rows with a null id are left out. `law` is always "bytes", under
    which another number of shards moves documents freely: `grown_shard` is null.
    """
    body = F.coalesce(F.col(text).cast("string"), F.lit(""))
    thin = stored(docs.filter(F.col(doc_id).isNotNull()).select(
        F.col(doc_id).cast("long").alias("doc"), (F.octet_length(body) + F.lit(1).cast("long")).alias("size"),
        F.crc32(body.cast("binary")).alias("crc"), F.unhex(F.sha2(body.cast("binary"), 256)).alias("key")))
    groups = stored(thin.groupBy("key").agg(F.min("doc").alias("first"), F.sum("size").alias("bytes"), F.count("*").alias("n")))
    end = groups.agg(F.sum("bytes")).first()[0] or 0

    # Fewer groups than shards can exceed a fair share.
    alone: list[int] = []
    begin, largest = 0, end
    for group in groups.filter(F.col("bytes") * shards > end).orderBy(F.desc("bytes"), "first").collect():
        if len(alone) == shards - 1 or group["bytes"] * (shards - len(alone)) <= end - begin:
            break
        alone.append(group["first"])
        begin += group["bytes"]
    if begin < end:
        largest = groups.filter(~F.col("first").isin(alone)).agg(F.max("bytes")).first()[0]

    copied = groups.filter("n > 1").select("key", "first")
    turn = F.coalesce(*[F.when(F.col("first") == first, F.lit(k)) for k, first in enumerate(alone)], F.lit(len(alone)))
    order = ["turn", "first", "doc"]
    rows = stored(thin.join(copied, "key", "left").withColumn("first", F.coalesce("first", "doc")).withColumn("turn", turn)
                  .select(*order, "size", "crc").repartitionByRange(*order).sortWithinPartitions(*order)
                  .mapInArrow(_run, "doc long, size long, crc long, part int, row long, begin long, opens boolean"))
    # One row per partition.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = rows.groupBy("part").agg(F.count("*").alias("n"), F.sum("size").alias("bytes")).select(
        "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("rows_before"),
        F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("bytes_before"))
    rows = (rows.join(F.broadcast(before), "part").withColumn("row", F.col("row") + F.col("rows_before"))
            .withColumn("begin", F.col("begin") + F.col("bytes_before")))

    places = rows.filter("opens").select("begin")
    own = places.filter(F.col("begin") < begin).orderBy("begin").limit(len(alone)).collect() if alone else []
    cuts = [row[0] for row in own[1:]] + ([begin] if alone else [])
    cuts += _exact_cuts(places.filter(F.col("begin") >= begin), begin, end, shards - len(alone), largest)
    edges = F.array(*[F.lit(cut).cast("long") for cut in cuts])
    rows = rows.withColumn("shard", F.size(F.filter(edges, lambda cut: cut <= F.col("begin"))))
    counts = dict(rows.groupBy("shard").count().collect())
    starts = np.concatenate([[0], np.cumsum([counts.get(k, 0) for k in range(shards)])]).tolist()
    return rows.select(F.col("doc").alias(doc_id), "size", F.col("crc").alias("text_crc32"), F.lit("bytes").alias("law"), "shard",
                       (F.col("row") - _listed(starts, F.col("shard"))).alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
