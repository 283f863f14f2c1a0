"""Sessions of activity, kept up to date by keyed state however late their events arrive.

A session is a run of events with less than ``gap`` between neighbours.  Two
runs that come closer than that are one, so it is enough to keep each session's
first and last moment and its number of events, and runs can be formed within
tasks before they are sent to their key.  Keys are dealt to shares by hash, and
a share's sessions are kept and brought up to date together: a call for every
key would take far longer than the work on it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from tablework.streaming.windows import state_on_disk

_RUN = "key long, first long, last long, n long"


def joined_runs(runs: pd.DataFrame, gap: int) -> pd.DataFrame:
    """Runs ``key``, ``first``, ``last``, ``n`` with those less than ``gap`` apart made one."""
    runs = runs.sort_values(["key", "first"], ignore_index=True)
    reached = runs.groupby("key")["last"].cummax().shift(fill_value=0)
    new = (runs["key"] != runs["key"].shift()) | (runs["first"] - reached >= gap)
    number = np.cumsum(new.to_numpy())
    return runs.groupby(number).agg({"key": "first", "first": "first", "last": "max", "n": "sum"}).reset_index(drop=True)


class Sessions(StatefulProcessor):
    """Keeps the sessions of one share of the keys and returns those that new runs changed.

    A session that began otherwise, or has become part of another, is returned with ``n`` 0.
    """

    def __init__(self, gap: int):
        self.gap = gap

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.sessions = handle.getValueState("sessions", "cells binary")

    def close(self) -> None:
        pass

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        columns = ["key", "first", "last", "n"]
        new = pd.concat([frame[columns] for frame in rows])
        cells = self.sessions.get()[0] if self.sessions.exists() else b""
        old = pd.DataFrame(np.frombuffer(cells, np.int64).reshape(-1, 4), columns=columns)
        reached = old["key"].isin(new["key"])
        now = joined_runs(pd.concat([old[reached], new], ignore_index=True), self.gap)
        self.sessions.update((pd.concat([old[~reached], now]).to_numpy(np.int64).tobytes(),))
        old = old[reached]
        known = now.merge(old, how="left", on=columns, indicator=True)["_merge"] == "both"
        kept = old.merge(now[["key", "first"]], how="left", on=["key", "first"], indicator=True)["_merge"] == "both"
        yield pd.concat([now[~known.to_numpy()], old[~kept.to_numpy()].assign(n=0)])[columns].astype(np.int64)


def changed_sessions(events: DataFrame, gap_seconds: float, shares: int = 1000) -> DataFrame:
    """Sessions that each batch of a stream of ``key`` (a whole number) and ``at`` (a timestamp) changes."""
    gap = round(gap_seconds * 1_000_000)

    def runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield joined_runs(pd.DataFrame({"key": batch["key"], "first": batch["at"], "last": batch["at"], "n": 1}), gap)

    moments = events.select(F.col("key").cast("long").alias("key"), F.unix_micros("at").alias("at"))
    dealt = moments.mapInPandas(runs, _RUN).withColumn("share", F.pmod(F.hash("key"), F.lit(shares)))
    return dealt.groupBy("share").transformWithStateInPandas(Sessions(gap), _RUN, "Append", "None")


class SessionTable:
    """Stored sessions: what each micro-batch changed, and those that hold now."""

    def __init__(self, folder: str):
        self.path = f"{folder.rstrip('/')}/sessions"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")

    def current(self, spark: SparkSession) -> DataFrame:
        """``key``, ``session_start``, ``session_end`` and ``n`` of every session."""
        try:
            stored = spark.read.schema(_RUN + ", batch_id long").parquet(self.path)
        except AnalysisException:  # no batch was stored yet
            stored = spark.createDataFrame([], _RUN + ", batch_id long")
        latest = stored.groupBy("key", "first").agg(F.max_by(F.struct("last", "n"), "batch_id").alias("s")).where("s.n > 0")
        return latest.select("key", F.timestamp_micros("first").alias("session_start"),
                             F.timestamp_micros("s.last").alias("session_end"), "s.n")


def run_sessions(events: DataFrame, folder: str, checkpoint: str, gap_seconds: float = 1800, trigger: dict | None = None):
    """Start the query that keeps the sessions of a stream; returns it and the table it keeps."""
    table = SessionTable(folder)
    with state_on_disk(events.sparkSession):
        query = (
            changed_sessions(events, gap_seconds).writeStream.foreachBatch(table)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True}))
            .start()
        )
    return query, table
