"""Results per time window of a growing table, at a cost that doesn't grow with its age.

Rows that arrive soon after their time are kept in Spark's streaming state, by
window and slot (a hash, so that a busy window is many small groups).  A watermark
lets the state of old windows go.  A batch brings up to date only the groups it
touches and lists no earlier batch.

Rows that arrive later still count.  They are rare, so the few windows that they
belong to are counted again from the stored table, which by then holds every row
of them.  A row is late only if its whole window is over for `DELAY`, so all its
other rows came before, and the recount replaces what the state gave.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.streaming.runner import exists, latest_results, read_batches, run, write_batch

DELAY = _dt.timedelta(hours=2)
SLOTS = 16
GROUP = ["window_start", "slot"]


def _interval(length: _dt.timedelta) -> str:
    return f"{int(length.total_seconds())} seconds"


class LiveWindows:
    """A result per window, kept current while rows arrive.

    `prepare` turns rows of the table, streamed or stored, into rows with a
    `window_start` and the columns `arrived` and `slot_by`.  `measure` turns those
    into results by (window_start, slot) and further labels; results of different slots must
    add up, so rows that are counted once together need the same `slot_by`.
    """

    def __init__(
        self,
        root: str,
        width: _dt.timedelta,
        prepare: Callable[[DataFrame], DataFrame],
        measure: Callable[[DataFrame], DataFrame],
        delay: _dt.timedelta = DELAY,
    ):
        self.root = root.rstrip("/")
        self.width = width
        self.prepare = prepare
        self.measure = measure
        self.delay = delay

    @property
    def results(self) -> str:
        return f"{self.root}/results"

    @property
    def recounts(self) -> str:
        return f"{self.root}/recounts"

    def _in_time(self) -> Column:
        over = F.col("window_start") + F.expr(f"interval {_interval(self.width + self.delay)}")
        # A time ahead of the arrival would push the watermark past rows that are in time.
        return (F.col("arrived") <= over) & (F.col("window_start") <= F.col("arrived"))

    def start(self, stream: DataFrame, table: Callable[[SparkSession], DataFrame], trigger: dict | None = None) -> list:
        """Start both streaming queries; `table` reads the stored rows of the same table."""
        rows = self.prepare(stream)
        slot = F.pmod(F.xxhash64("slot_by"), F.lit(SLOTS)).cast("int")
        in_time = rows.where(self._in_time()).withColumn("slot", slot)
        kept = [c for c in rows.columns if c not in (*GROUP, "slot_by", "arrived")]
        state = (
            in_time.withWatermark("window_start", _interval(self.delay + 2 * self.width))
            .groupBy(*GROUP)
            .agg(F.collect_list(F.struct(*kept)).alias("rows"))
        )
        late = rows.where(~self._in_time() | F.col("arrived").isNull()).select("window_start")
        return [
            run(state, self._update, f"{self.root}/checkpoint", trigger, mode="update"),
            run(late, lambda batch, batch_id: self._recount(batch, batch_id, table), f"{self.root}/checkpoint-late", trigger),
        ]

    def _update(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*GROUP, F.explode("rows").alias("row")).select(*GROUP, "row.*")
        write_batch(self.measure(rows), self.results, batch_id)

    def _recount(self, batch: DataFrame, batch_id: int, table: Callable[[SparkSession], DataFrame]) -> None:
        windows = batch.distinct().persist()
        span = windows.agg(F.min("window_start"), F.max("window_start")).first()
        if span[0] is not None:
            rows = self.prepare(table(batch.sparkSession)).where(F.col("window_start").between(*map(F.lit, span)))
            rows = rows.join(F.broadcast(windows), "window_start", "left_semi").withColumn("slot", F.lit(-1))
            write_batch(self.measure(rows), self.recounts, batch_id)
        windows.unpersist()

    def current(self, spark: SparkSession) -> DataFrame:
        """Results of all slots of every window, as of the last batches."""
        found = latest_results(read_batches(spark, self.results), GROUP)
        if not exists(spark, self.recounts):
            return found
        again = latest_results(read_batches(spark, self.recounts), GROUP)
        return found.join(again.select("window_start").distinct(), "window_start", "left_anti").unionByName(again)
