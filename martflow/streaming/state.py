"""Keyed streaming state for the sequence flags.

``FirstOfDay`` keeps, per key, the last UTC day it has seen and flags a row
whose day is later, so each key counts once per day. Rows of a key within a
micro-batch are taken in event-time, then arrival order. A row for an
earlier day than the stored one (it arrived after a later day) is not a
first: in a stream only a later day counts. The state is one date per
key, so it grows with the number of devices, not with traffic.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

# Ship the processor's code with the query, so Python workers need no install of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_DAY_MS = 86_400_000

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class FirstOfDay(StatefulProcessor):
    """With ``back_after_days``, also sets ``is_back`` on a first row whose day is
    that many days or more after the key's previous day."""

    def __init__(self, ts_col: str = "ts", order: tuple[str, ...] = ("arrived_at", "topic_partition", "topic_offset"),
                 flag: str = "first_of_day", back_after_days: int | None = None):
        self.ts_col, self.order, self.flag = ts_col, list(order), flag
        self.back_after_days = back_after_days

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.last_day = handle.getValueState("last_day", "day long")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        # Only the best row so far of each new day is held; all others leave at once.
        last = self.last_day.get()[0] if self.last_day.exists() else None
        best = None
        for frame in rows:
            new = frame[self.ts_col] // _DAY_MS > (-1 << 62 if last is None else last)
            pool = frame[new] if best is None else pd.concat([best, frame[new]])
            pool = pool.sort_values([self.ts_col, *self.order], kind="stable")
            repeated = (pool[self.ts_col] // _DAY_MS).duplicated()
            best = pool[~repeated]
            yield self._flagged(pd.concat([frame[~new], pool[repeated]]), 0, 0)
        if best is None or best.empty:
            return
        days = (best[self.ts_col] // _DAY_MS).tolist()
        gaps = [day - before if before is not None else 0 for day, before in zip(days, [last, *days])]
        self.last_day.update((int(days[-1]),))
        yield self._flagged(best, 1, [int(self.back_after_days is not None and gap >= self.back_after_days) for gap in gaps])

    def _flagged(self, rows: pd.DataFrame, flag: int, back: int | list[int]) -> pd.DataFrame:
        out = rows.assign(**{self.flag: flag})
        return out if self.back_after_days is None else out.assign(is_back=back)

    def close(self) -> None:
        pass


def flag_first_of_day(rows: DataFrame, key, output_schema, event_time: str,
                      back_after_days: int | None = None, ts_col: str = "ts") -> DataFrame:
    """Streaming ``first_of_day`` per ``key`` (a column or a list of them); rows carry ``ts`` in ms and arrival columns.

    ``event_time`` names a watermarked timestamp column that is passed on, so
    window aggregations downstream keep their watermark.
    """
    rows.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    keys = [key] if isinstance(key, str) else list(key)
    return rows.groupBy(*keys).transformWithStateInPandas(
        statefulProcessor=FirstOfDay(ts_col=ts_col, back_after_days=back_after_days), outputStructType=output_schema,
        outputMode="Append",
        timeMode="None", eventTimeColumnName=event_time)
