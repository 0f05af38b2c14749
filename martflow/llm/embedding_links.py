"""Near-duplicate embeddings by a pivot-permutation index.

A vector is described by its nearest reference points (pivots), in order.
Inverted lists hold the vectors near each pivot; vectors that share enough
pivots are compared by cosine in double precision. Lists are worked on in pairs
of blocks of bounded size, so no task holds a whole list.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.llm.components import connected_components
from martflow.llm.storage import stored

COSINE = 0.93

# The index is fitted on this many vectors, drawn by hash; every vector is indexed.
PIVOTS = 192
NEAREST, SHARED = 12, 3
BLOCK = 1024
_PAIRS = 1 << 16


def usable(embedding: Column) -> Column:
    """True for vectors with a direction: no null or non-finite component, and not all zero."""
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(embedding, lambda x: x != 0), F.lit(False))


def _directions(column: pd.Series) -> np.ndarray:
    vectors = np.stack(column.to_numpy()).astype(np.float64)
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.sqrt((vectors**2).sum(1, keepdims=True))


def _nearest_pivots(pivots: dict[int, np.ndarray]):
    def describe(frames):
        for frame in frames:
            frame["nearest"] = None
            for size, part in frame.groupby(frame["embedding"].map(len)):
                order = np.argsort(-(_directions(part["embedding"]) @ pivots[size].T), 1, kind="stable")[:, :NEAREST]
                frame.loc[part.index, "nearest"] = pd.Series(list(order.astype(np.int32)), index=part.index)
            yield frame
    return describe


def _forest(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """Smallest position reachable from each of `size` positions over links a-b."""
    root = np.arange(size)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _compare(cosine: float):
    """Links among the vectors of two blocks of one pivot's list: per vector how many, and one way to its group."""
    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        pivot, left, right = frame.loc[0, ["pivot", "left", "right"]]
        frame = frame.sort_values("id", ignore_index=True)
        vectors, block, copies = _directions(frame["embedding"]), frame["block"].to_numpy(), frame["copies"].to_numpy()
        nearest = np.stack(frame["nearest"].to_numpy())
        near = np.zeros((len(frame), PIVOTS), np.float32)
        np.put_along_axis(near, nearest, 1, 1)
        rows, columns = np.flatnonzero(block == left), np.flatnonzero(block == right)
        shared = near[rows] @ near[columns].T
        # Each pair is compared in the list of its first shared pivot only.
        earlier = near[rows, :pivot] @ near[columns, :pivot].T
        i, j = np.nonzero((shared >= min(SHARED, nearest.shape[1])) & (earlier == 0))
        i, j = rows[i], columns[j]
        if left == right:
            i, j = i[i < j], j[i < j]
        close = np.concatenate([np.einsum("ij,ij->i", vectors[i[k:k + _PAIRS]], vectors[j[k:k + _PAIRS]]) >= cosine
                                for k in range(0, len(i), _PAIRS)] or [np.zeros(0, bool)])
        i, j = i[close], j[close]
        links = np.bincount(i, copies[j], len(frame)) + np.bincount(j, copies[i], len(frame))
        ids = frame["id"].to_numpy()
        out = pd.DataFrame({"id": ids, "links": links.astype(np.int64), "root": ids[_forest(i, j, len(frame))]})
        return out[out["links"] > 0]
    return compare


def embedding_links(vectors: DataFrame, cosine: float = COSINE, vec_id: str = "vec_id", embedding: str = "embedding",
                    label: str = "label") -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every vector.

    Vectors link when their labels are equal, their sizes too, and their cosine
    is at least `cosine`. Null, empty and zero vectors, vectors with a null or
    non-finite component and those without a label link with nothing: they have
    0 links and are their own component. Repeated vectors are compared once and
    counted each.
    """
    table = vectors.select(F.col(vec_id).cast("long").alias("id"), F.col(label).alias("label"),
                           F.col(embedding).cast("array<double>").alias("embedding"))
    table = stored(table.withColumn("key", F.when(usable(F.col("embedding")) & F.col("label").isNotNull(), F.struct("label", "embedding"))))
    distinct = stored(table.filter("key is not null").groupBy("key").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
                      .select("id", "copies", "key.*"))
    sizes = [r[0] for r in distinct.select(F.size("embedding")).distinct().collect()]
    pivots = {}
    for size in sizes:
        drawn = distinct.filter(F.size("embedding") == size).orderBy(F.xxhash64("embedding"), "id").limit(PIVOTS).toPandas()
        pivots[size] = _directions(drawn["embedding"])
    indexed = distinct.mapInPandas(_nearest_pivots(pivots), distinct.withColumn("nearest", F.array(F.lit(0))).schema)
    lists = stored(indexed.withColumn("pivot", F.explode("nearest")).withColumn("size", F.size("embedding")))
    keys = ["label", "size", "pivot"]
    blocks = lists.groupBy(*keys).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    dealt = lists.join(blocks, keys).withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    pairs = dealt.withColumn("other", other).withColumn("left", F.least("block", "other")).withColumn("right", F.greatest("block", "other"))
    found = stored(pairs.select(*keys, "left", "right", "id", "copies", "embedding", "nearest", "block")
                   .groupBy(*keys, "left", "right").applyInPandas(_compare(cosine), "id long, links long, root long"))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    classes = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    of_vector = (distinct.select("id", "copies", F.struct("label", "embedding").alias("key"))
                 .join(links, "id", "left").join(classes.withColumnRenamed("node", "id"), "id", "left")
                 .select("key", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                         F.coalesce("component", "id").alias("component")))
    return (table.join(of_vector, "key", "left")
            .select(F.col("id").alias(vec_id), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component", "id").alias("component_id"))
            .withColumn("kept", F.col(vec_id) == F.col("component_id")))
