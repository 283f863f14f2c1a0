"""Counts of items in sliding windows, kept up to date by keyed state.

Windows are held in stretches of neighbouring ones.  The state of a stretch is
how often every item occurred in every second that its windows reach.  From
that, an item's count goes up by n at the first window that holds a second with
n of it, and down by n after the last one; the sum of these steps is its count
in each window.  New rows change only the stretches whose windows hold their
second, and only those are returned, so no stored result is read again and a
late row corrects the windows it belongs to.

Neighbouring windows mostly hold the same count of an item.  They are returned
as one row, so one occurrence makes a few rows and not one for every window.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

STRETCH_ROWS = "stretch long, share int, item string, n long, first long, last long"
_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_COUNT_ROWS = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"


@contextmanager
def state_on_disk(spark: SparkSession, count_rows: bool = True):
    """Queries started within keep their state in RocksDB, which keyed state needs; the session's choice returns afterwards.

    Without ``count_rows`` their progress doesn't say how many rows the state has.
    Counting them takes another lookup for each row written.
    """
    chosen = {_PROVIDER: _ROCKSDB} if count_rows else {_PROVIDER: _ROCKSDB, _COUNT_ROWS: "false"}
    before = {name: spark.conf.get(name, None) for name in chosen}
    for name, value in chosen.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def counts_per_second(items: DataFrame) -> DataFrame:
    """``second``, ``item`` and ``n`` of a stream of ``second`` and ``item``, added up within every task.

    This comes before the shuffle by key, so a very frequent item is a few rows of it.
    """
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.Table.from_batches([batch]).group_by(["second", "item"]).aggregate([([], "count_all")])
            yield from found.rename_columns(["second", "item", "n"]).to_batches()

    return items.mapInArrow(add_up, "second long, item string, n long")


class WindowStretch(StatefulProcessor):
    """Counts the items of one stretch of ``span`` seconds of window starts, and one share of the items.

    Returns the whole stretch when new rows reach it.  A row says that ``item``
    occurs ``n`` times in each window that starts from ``first`` to ``last``; with
    ``top``, only windows where it is among that many most frequent (ties by item).
    """

    def __init__(self, window: int, slide: int, span: int, top: int | None = None):
        self.window, self.slide, self.span, self.top = window, slide, span, top

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.counts = handle.getValueState("counts", "items array<string>, cells binary")

    def close(self) -> None:
        pass

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        stretch, share = key
        every = pd.concat([frame[["item", "second", "n"]] for frame in rows])
        if self.counts.exists():
            items, cells = self.counts.get()
            which, second, n = np.frombuffer(cells, np.int64).reshape(3, -1)
            every = pd.concat([pd.DataFrame({"item": np.array(items, object)[which], "second": second, "n": n}), every])
        every = every.groupby(["item", "second"], as_index=False)["n"].sum()
        which, items = pd.factorize(every["item"])  # rows are in order of item and second
        second, n = every["second"].to_numpy(np.int64), every["n"].to_numpy(np.int64)
        self.counts.update((items.tolist(), np.concatenate([which, second, n]).astype(np.int64).tobytes()))

        base, slots = stretch * self.span, self.span // self.slide
        up, down = self._slots(second, base)
        step = max(1, 2_000_000 // len(items))
        for low in range(0, slots, step):
            width = min(step, slots - low)
            counts = np.zeros((len(items), width + 1), np.int64)
            np.add.at(counts, (which, np.clip(up - low, 0, width)), n)
            np.subtract.at(counts, (which, np.clip(down - low, 0, width)), n)
            counts = np.cumsum(counts, axis=1)[:, :width]
            if self.top and self.top < len(items):
                place = counts * len(items) - np.arange(len(items))[:, None]  # numbers of items are in their order
                counts[place < np.partition(place, -self.top, axis=0)[-self.top]] = 0
            row, at = np.nonzero(np.diff(counts, axis=1, prepend=0))
            until = np.append(at, width)[1:]
            until[:-1][np.diff(row) > 0] = width  # an item's last count stays to the end
            n_at = counts[row, at]
            row, at, until, n_at = (x[n_at > 0] for x in (row, at, until, n_at))
            yield pd.DataFrame({"stretch": stretch, "share": share, "item": items[row], "n": n_at,
                                "first": base + (low + at) * self.slide, "last": base + (low + until - 1) * self.slide})

    def _slots(self, second: np.ndarray, base: int) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the first window of the stretch that holds each second, and of the first one after these."""
        slots = self.span // self.slide
        return (np.clip((second - base - self.window) // self.slide + 1, 0, slots),
                np.clip((second - base) // self.slide + 1, 0, slots))


def sliding_counts(items: DataFrame, window: int, slide: int, top: int | None = None, shares: int = 4) -> DataFrame:
    """Changed stretches of windows of a stream of ``second`` (whole, since the epoch) and ``item``: see ``WindowStretch``.

    Items are dealt to ``shares`` by hash, so that one stretch keeps several tasks busy.
    """
    if window % slide:
        raise ValueError("slide must divide window")
    span = window  # a count then goes to two stretches at most
    stretches = F.sequence(F.floor((F.col("second") - window + slide) / span), F.floor(F.col("second") / span))
    dealt = counts_per_second(items).select(
        F.explode(stretches).alias("stretch"), F.pmod(F.hash("item"), F.lit(shares)).alias("share"), "item", "second", "n")
    return dealt.groupBy("stretch", "share").transformWithStateInPandas(
        WindowStretch(window, slide, span, top), STRETCH_ROWS, "Append", "None")
