"""A Merkle tree over a dataset: one digest vouches for every row, and a short proof for a single one.

Rows are leaves. Each group (such as a source) has a tree, in which every
FAN_OUT neighbouring nodes have a parent; the groups' roots are the leaves of
a last tree. Trees are stored in blocks, aligned subtrees of a few levels, so
that tasks build them side by side. The roots of the blocks are the leaves of
the next tier of blocks, until each tree has one node left.

Within a block, nodes lie in van Emde Boas order: the levels are split in half,
the upper subtree comes first and the lower ones follow, each laid out the same
way. A node's place follows by arithmetic, and a path from leaf to root passes
through few neighbouring stretches whatever the size of a cache line or page.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martflow.llm.storage import stored

FAN_OUT = 16
# Levels of parents in a block: it has up to FAN_OUT ** BLOCK_HEIGHT leaves.
BLOCK_HEIGHT = 3

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def nodes_in(levels: int) -> int:
    """Number of nodes of a full subtree."""
    return (FAN_OUT ** levels - 1) // (FAN_OUT - 1)


def address(depth: int, index: int, levels: int) -> int:
    """Place of the index-th node at a depth below the root of a subtree with so many levels."""
    if levels == 1:
        return 0
    upper = levels // 2
    if depth < upper:
        return address(depth, index, upper)
    tree, within = divmod(index, FAN_OUT ** (depth - upper))
    return nodes_in(upper) + tree * nodes_in(levels - upper) + address(depth - upper, within, levels - upper)


@cache
def _children(depth: int, levels: int) -> list[tuple[int, list[int]]]:
    """Of each node at a depth: its address and those of its children."""
    return [(address(depth, k, levels), [address(depth + 1, FAN_OUT * k + c, levels) for c in range(FAN_OUT)])
            for k in range(FAN_OUT ** depth)]


def _digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def build_block(leaves: list[str], height: int) -> list[str]:
    """All nodes of a block in storage order. Places without a node are empty."""
    nodes = [""] * nodes_in(height + 1)
    for k, leaf in enumerate(leaves):
        nodes[address(height, k, height + 1)] = leaf
    for depth in range(height - 1, -1, -1):
        for parent, children in _children(depth, height + 1):
            run = "".join([nodes[c] for c in children])
            if not run:
                break
            nodes[parent] = _digest(run)
    return nodes


def siblings(nodes: list[str], height: int, leaf: int) -> list[tuple[str, str]]:
    """Digests before and after the node at each level of the path from a leaf to the block's root."""
    path = []
    for depth in range(height - 1, -1, -1):
        leaf, own = divmod(leaf, FAN_OUT)
        children = _children(depth, height + 1)[leaf][1]
        path.append(("".join([nodes[c] for c in children[:own]]), "".join([nodes[c] for c in children[own + 1:]])))
    return path


def fold(node: str, path: list[tuple[str, str]]) -> str:
    """The digest at the end of a path that begins with this node."""
    for before, after in path:
        node = _digest(before + node + after)
    return node


_MEMBER = pa.struct([("digest", pa.string()), ("doc", pa.int64()), ("received", pa.string()), ("group", pa.string())])
_BLOCK = pa.schema([("tree", pa.string()), ("block", pa.int64()), ("height", pa.int32()), ("nodes", pa.list_(pa.string())),
                    ("members", pa.list_(_MEMBER))])
_BLOCK_TYPES = ("tree string, block long, height int, nodes array<string>, "
                "members array<struct<digest: string, doc: long, received: string, group: string>>")
# Blocks that a task handles at a time.
_AT_ONCE = 16


def _few(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (b.slice(at, _AT_ONCE) for b in batches for at in range(0, b.num_rows, _AT_ONCE))


def _build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _few(batches):
        leaves = [[m["digest"] for m in members] for members in batch["members"].to_pylist()]
        nodes = [build_block(found, height) for found, height in zip(leaves, batch["height"].to_pylist())]
        yield pa.record_batch([batch["tree"], batch["block"], batch["height"], pa.array(nodes, pa.list_(pa.string())),
                               batch["members"].cast(_BLOCK.field("members").type)], schema=_BLOCK)


def _tiers(nodes: DataFrame) -> list[DataFrame]:
    """Blocks of each tier, from the leaves up. `nodes` has tree, place (from 0 without gaps), digest, doc, received, group."""
    size = FAN_OUT ** BLOCK_HEIGHT
    counts = stored(nodes.groupBy("tree").agg(F.count("*").alias("n")))
    most = counts.agg(F.max("n")).first()[0] or 0
    tiers: list[DataFrame] = []
    while not tiers or most > 1:
        height = sum((F.col("n") > FAN_OUT ** k).cast("int") for k in range(BLOCK_HEIGHT))
        member = F.struct("place", "digest", "doc", "received", "group")
        blocks = (nodes.groupBy("tree", F.floor(F.col("place") / size).alias("block"))
                  .agg(F.sort_array(F.collect_list(member)).alias("members"))
                  .join(counts, "tree").select("tree", "block", height.alias("height"),
                                               F.transform("members", lambda m: m.dropFields("place")).alias("members")))
        tiers.append(stored(blocks.mapInArrow(_build, _BLOCK_TYPES)))
        none = F.lit(None).cast("string")
        nodes = tiers[-1].select("tree", F.col("block").alias("place"), F.col("nodes")[0].alias("digest"),
                                 none.cast("long").alias("doc"), none.alias("received"), none.alias("group"))
        counts = counts.withColumn("n", F.ceil(F.col("n") / size))
        most = -(-most // size)
    return tiers


_STEP = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))
_PATHS = pa.schema([("tree", pa.string()), ("block", pa.int64()), ("subroot", pa.string()), ("path", _STEP)])


def _steps(path: list[dict]) -> list[tuple[str, str]]:
    return [(step["before"], step["after"]) for step in path]


def _descend(size: int):
    """Paths from the leaves of blocks of this size to the top, from the paths of the blocks' roots."""
    def descend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _few(batches):
            for row in batch.to_pylist():
                above, out = _steps(row["path"]), []
                for k, member in enumerate(row["members"]):
                    path = [{"before": b, "after": a} for b, a in siblings(row["nodes"], row["height"], k) + above]
                    # A leaf of the last tree is the root of a group's tree.
                    into = (row["tree"], k + row["block"] * size, row["subroot"])
                    if member["group"] is not None:
                        into = (member["group"], 0, member["digest"])
                    out.append((*into, path))
                yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*out), _PATHS)], schema=_PATHS)
    return descend


_PROOFS = pa.schema([("doc", pa.int64()), ("leaf", pa.string()), ("subroot", pa.string()), ("proof_sha256", pa.string()),
                     ("folded_root", pa.string())])


def _prove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _few(batches):
        for row in batch.to_pylist():
            above, out = _steps(row["path"]), []
            rest = "".join([before + after for before, after in above])
            for k, member in enumerate(row["members"]):
                path = siblings(row["nodes"], row["height"], k)
                proof = _digest("".join([before + after for before, after in path]) + rest)
                out.append((member["doc"], member["digest"], row["subroot"], proof, fold(member["received"], path + above)))
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*out), _PROOFS)], schema=_PROOFS)


def row_digest(values: list[Column]) -> Column:
    """SHA-256 of a row's values, each as its number of UTF-8 bytes, a colon and the value, or a hyphen for null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]).cast("binary"), 256)


def _placed(rows: DataFrame, order: list[str]) -> DataFrame:
    """Adds `place`, the number of a row within its tree, from a sort that no single task does alone."""
    order = ["tree", *order]
    # Stored before as well, since the sort reads its rows twice.
    rows = stored(stored(rows).repartitionByRange(*order).sortWithinPartitions(*order).withColumn("id", F.monotonically_increasing_id())
                  .withColumn("part", F.spark_partition_id()))
    # One row for each partition that a tree reaches into.
    reach = rows.groupBy("tree", "part").agg(F.min("id").alias("first"), F.count("*").alias("n"))
    earlier = Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    reach = reach.select("tree", "part", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"))
    return rows.join(reach, ["tree", "part"]).withColumn("place", F.col("id") + F.col("shift")).drop("id", "part", "shift")


class Manifest:
    """The stored blocks of all trees, tier by tier from the leaves to the root, and the root's digest."""

    def __init__(self, rows: DataFrame):
        """`rows` has tree, doc, digest and received, the digest of the row as someone else has it."""
        none = F.lit(None).cast("string")
        self.tiers = _tiers(_placed(rows.withColumn("group", none), ["doc", "digest", "received"]))
        tops = self.tiers[-1].select(F.lit("").alias("tree"), F.col("tree").alias("group"), F.col("nodes")[0].alias("digest"),
                                     none.cast("long").alias("doc"), none.alias("received"))
        self.last_tiers = _tiers(_placed(tops, ["group"]))
        top = self.last_tiers[-1].select(F.col("nodes")[0]).first()
        self.root = top[0] if top else None

    def proofs(self) -> DataFrame:
        """(doc, leaf, subroot, proof_sha256, folded_root) of every leaf."""
        blocks = [*self.tiers, *self.last_tiers]
        paths = blocks[-1].select("tree", "block", F.lit("").alias("subroot"),
                                  F.array().cast("array<struct<before: string, after: string>>").alias("path"))
        for tier in blocks[:0:-1]:
            paths = tier.join(paths, ["tree", "block"]).mapInArrow(
                _descend(FAN_OUT ** BLOCK_HEIGHT), "tree string, block long, subroot string, path array<struct<before: string, after: string>>")
        return blocks[0].join(paths, ["tree", "block"]).mapInArrow(
            _prove, "doc long, leaf string, subroot string, proof_sha256 string, folded_root string")


def documents_manifest(docs: DataFrame, received: Column | None = None, fields: tuple[str, ...] = FIELDS) -> Manifest:
    """The manifest of a documents table, with a tree per source.

    `fields` names the columns that count: id, source, others, and the text at
    the end. `received` is the text as someone else has it; the stored one if
    not given. Leaves ascend by id within a source. Null ids and sources come
    first, and rows with a null id have leaves as well. Repeated rows have equal
    leaves side by side.
    """
    doc, source, *others, text = (F.col(f) for f in fields)
    values = [doc, source, *others]
    digest = row_digest([*values, text])
    other = digest if received is None else F.when(received.eqNullSafe(text), F.col("digest")).otherwise(row_digest([*values, received]))
    tree = F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))
    return Manifest(docs.select(*fields, digest.alias("digest")).select(tree.alias("tree"), doc.cast("long").alias("doc"), "digest",
                                                                        other.alias("received")))


def with_small_letters(text: Column) -> Column:
    """The text with A-Z in lower case and all else as it is."""
    return F.translate(text, _CAPITALS, _CAPITALS.lower())


def verified_documents(docs: DataFrame, received: Column, fields: tuple[str, ...] = FIELDS) -> DataFrame:
    """(doc_id, leaf, subroot, root, proof_sha256, folded_root, verified) of every row: is the text received the one vouched for?

    `proof_sha256` is the digest of all siblings on the way from the leaf to the
    root. `folded_root` is what these and the received row lead to; a changed row
    leads elsewhere and is not verified.
    """
    manifest = documents_manifest(docs, received, fields)
    root = F.lit(manifest.root).cast("string")
    return manifest.proofs().select(F.col("doc").alias(fields[0]), "leaf", "subroot", root.alias("root"), "proof_sha256", "folded_root",
                                    (F.col("folded_root") == root).alias("verified"))
