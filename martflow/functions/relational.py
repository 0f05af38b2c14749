"""Relational building blocks: latest row per key, first row per group, and id normalisation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F



def latest(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
           name: str = "_latest") -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple.

    Runs as a hash aggregate with map-side partial aggregation, so a hot key
    is reduced on every task before the shuffle.
    """
    values = [c for c in df.columns if c not in keys]
    agg = df.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.struct(*order)).alias(name))
    return agg.select(*keys, *[F.col(f"{name}.{c}").alias(c) for c in values])


def flag_first(df: DataFrame, group: Sequence[str], order: Sequence[str],
               row_key: Sequence[str], flag: str, require: Column | None = None) -> DataFrame:
    """Add ``flag`` = 1 on the first row of each group by ``order``, else 0.

    The first rows are found with a ``min`` aggregate (partial on each task,
    so a group holding a large share of the rows costs no single task more
    than its own share), then joined back on ``row_key``, which must identify
    a row.
    """
    source = df if require is None else df.filter(require)
    for g in group:
        source = source.filter(F.col(g).isNotNull())
    ranked = list(order) + [k for k in row_key if k not in order]
    firsts = (source.groupBy(*group)
              .agg(F.min(F.struct(*ranked)).alias("_first"))
              .select(*[F.col(f"_first.{k}").alias(k) for k in row_key])
              .withColumn(flag, F.lit(1)))
    return (df.join(firsts, list(row_key), "left")
            .withColumn(flag, F.coalesce(F.col(flag), F.lit(0)).cast("int")))


def norm_id(text: Column) -> Column:
    """Id text compared by number: ``"07"``, ``7`` and ``"7.0"`` all become ``"7"``.

    Text that is not a whole number is kept as it is.
    """
    num = F.trim(text).try_cast("decimal(38,6)")
    whole = num.isNotNull() & (num == F.floor(num))
    return F.when(whole, num.cast("decimal(38,0)").cast("string")).otherwise(text)


def arrival_order() -> list[str]:
    """Columns that order rows of a topic by arrival."""
    return ["arrived_at", "topic_partition", "topic_offset"]


def first_copy(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row per distinct value of ``cols``: the copy that arrived first.

    Repeated deliveries of a change carry equal values at later positions.
    """
    other = [c for c in df.columns if c not in cols]
    return (df.groupBy(*cols)
            .agg(F.min_by(F.struct(*other), F.struct(*arrival_order())).alias("_copy"))
            .select(*cols, *[F.col(f"_copy.{c}").alias(c) for c in other]))


def first_arrival_desc() -> list[Column]:
    """Ordering terms that rank an earlier arrival higher, for use after ``ts`` in :func:`latest`."""
    return [-F.unix_micros("arrived_at"), -F.col("topic_partition"), -F.col("topic_offset")]
