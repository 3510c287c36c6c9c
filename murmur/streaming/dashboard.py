"""The live dashboard: feed records in, both tables stored, every panel refreshed with each batch.

Beside the tables, each batch stores the sentences that the panels' time window may
still show.  The next batch reads only those and its own lines, so a refresh costs
the same after a year as on the first day.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window as SqlWindow
from pyspark.sql import functions as F

from murmur.operators.keys import latest_by_key
from murmur.operators.search import Window, predicate
from murmur.operators.tags import tag_rows
from murmur.plans.dashboard import DEFAULT_NOW, DEFAULT_SPAN, SPANS, location_facet_of, tag_cloud_of, time_histogram_of, total_hits_of
from murmur.plans.feed import sentence_candidates
from murmur.schemas import FEED_LINE, SENTENCE_KEY
from murmur.session import scratch_path, stored, use_utc
from murmur.sources.tables import read_lines_stream
from murmur.streaming.ingest import FEED_VERSION, TableSet, store_feed_batch
from murmur.streaming.runner import exists, read_batches, run, write_batch


def panels_of(rows: DataFrame, now: _dt.datetime) -> DataFrame:
    """(panel, rank, value, hits, mean): hits, histogram, locations and tags of matching keyword rows."""
    in_time = SqlWindow.orderBy("bucket_start")  # a fixed number of buckets
    histogram = time_histogram_of(rows, now).withColumn("rank", F.row_number().over(in_time))
    tags = tag_cloud_of(rows)
    exact = F.avg(F.col("sentiment").cast("decimal(30,18)"))
    means = rows.join(F.broadcast(tags.select("tag")), "tag", "left_semi").groupBy("tag").agg(F.round(exact, 9).alias("mean"))
    parts = [
        ("hits", total_hits_of(rows), F.lit(1), F.lit(None), F.lit(None)),
        ("histogram", histogram, F.col("rank"), F.date_format("bucket_start", "yyyy-MM-dd HH:mm:ss"), F.lit(None)),
        ("locations", location_facet_of(rows), F.col("rank"), F.col("location"), F.lit(None)),
        ("tags", tags.join(means, "tag"), F.col("rank"), F.col("tag"), F.col("mean")),
    ]
    frames = [
        df.select(
            F.lit(name).alias("panel"),
            rank.cast("int").alias("rank"),
            value.cast("string").alias("value"),
            "hits",
            mean.cast("double").alias("mean"),
        )
        for name, df, rank, value, mean in parts
    ]
    found = frames[0]
    for frame in frames[1:]:
        found = found.unionByName(frame)
    return found


class LiveDashboard:
    """A dashboard under ``root`` for one search.

    Without ``now`` the window follows the clock.  It may only move forward
    between runs, as sentences that have left it are no longer at hand.
    """

    def __init__(self, root: str, now: _dt.datetime | None, field: str, mode: str, values: Sequence[str] | str | None):
        self.tables = TableSet(root)
        self.recent = f"{self.tables.root}/recent"
        self.panels = f"{self.tables.root}/panels"
        self.now = now
        self.matches = predicate(field, mode, values)

    def _panels(self, sentences: DataFrame, now: _dt.datetime) -> DataFrame:
        inside = Window.around(now, SPANS[DEFAULT_SPAN]).contains(F.col("datetime"))
        return panels_of(stored(tag_rows(sentences.where(inside)).where(self.matches)), now)

    def update(self, batch: DataFrame, batch_id: int) -> None:
        """Store a batch of feed lines and refresh the panels."""
        spark = batch.sparkSession
        now = self.now or _dt.datetime.now(_dt.timezone.utc)
        if not batch.isEmpty():
            store_feed_batch(self.tables, batch, batch_id)
        shown = sentence_candidates(batch)
        if batch_id > 0:
            # A batch that was tried twice left equal rows, which settle to one.
            before = spark.read.schema(shown.schema).parquet(f"{self.recent}/batch={batch_id - 1}/attempt=*")
            shown = shown.unionByName(before)
        shown = shown.where(F.col("datetime") >= F.lit(Window.around(now, SPANS[DEFAULT_SPAN]).start))
        path = write_batch(latest_by_key(shown, SENTENCE_KEY, FEED_VERSION), self.recent, batch_id)
        write_batch(self._panels(spark.read.schema(shown.schema).parquet(path), now), self.panels, batch_id)

    def current(self, spark: SparkSession) -> DataFrame:
        """The panels as last refreshed; those of an empty table before the first batch."""
        if not exists(spark, self.panels):
            nothing = sentence_candidates(spark.createDataFrame([], FEED_LINE))
            return self._panels(nothing, self.now or _dt.datetime.now(_dt.timezone.utc))
        refreshes = read_batches(spark, self.panels)
        last = refreshes.agg(F.max("batch")).scalar()
        return refreshes.where(F.col("batch") == last).drop("batch")


def live_dashboard(
    spark: SparkSession,
    data_dir: str,
    now: _dt.datetime | None = DEFAULT_NOW,
    field: str = "tag",
    mode: str = "all",
    values: Sequence[str] | str | None = None,
    out_dir: str | None = None,
    trigger: dict | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Take in the feed, store its sentence and keyword tables and keep all panels of one search current.

    Catches up by default; pass :data:`murmur.streaming.runner.LIVE_TRIGGER` and
    ``now=None`` to refresh every 10 seconds from then on.
    """
    use_utc(spark)
    board = LiveDashboard(out_dir or scratch_path(spark, "live_dashboard"), now, field, mode, values)
    stream = read_lines_stream(spark, data_dir, "feed_lines", FEED_LINE, max_files)
    run(stream, board.update, f"{board.tables.root}/checkpoint", trigger)
    return board.current(spark)
