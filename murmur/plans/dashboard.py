"""Dashboard panels over the keyword table.

Every panel applies one search and the time window to the current tag
rows.  The window is on ``datetime``, a key column, so it is applied before
the deduplication and reaches the Parquet scan; tag and user searches are
on key columns too.  :func:`dashboard_refresh` reads the filtered rows once
and feeds all seven panels from that one snapshot.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.functions.numbers import shortest_decimal
from murmur.operators.ranking import top_k
from murmur.operators.search import Window, bucket_width, predicate
from murmur.plans.stores import current_tags_of
from murmur.schemas import TAG_COLUMNS, TAG_KEY
from murmur.session import checkpoint_root, scratch_path, use_utc
from murmur.sources.tables import new_version, read_table

DEFAULT_NOW = _dt.datetime(2026, 3, 29, 12, 30, tzinfo=_dt.timezone.utc)
DEFAULT_GAP = _dt.timedelta(minutes=10)
DEFAULT_SPAN = "24h"
#: The time picker's choices.
SPANS = {
    "5m": _dt.timedelta(minutes=5),
    "15m": _dt.timedelta(minutes=15),
    "1h": _dt.timedelta(hours=1),
    "6h": _dt.timedelta(hours=6),
    "12h": _dt.timedelta(hours=12),
    "24h": _dt.timedelta(hours=24),
    "7d": _dt.timedelta(days=7),
    "30d": _dt.timedelta(days=30),
    "90d": _dt.timedelta(days=90),
    "1y": _dt.timedelta(days=365),
    "5y": _dt.timedelta(days=5 * 365),
}


def row_order():
    """Newest first, then the rest of the key ascending."""
    return [
        F.col("datetime").desc(),
        F.col("tag").asc(),
        F.col("userid").asc(),
        F.col("tweetid").asc(),
        F.col("sentence_line").asc(),
    ]
KEY_FIELDS = {"tag", "userid"}


def search_rows_of(
    store: DataFrame,
    now: _dt.datetime = DEFAULT_NOW,
    field: str = "tag",
    mode: str = "all",
    values: Sequence[str] | str | None = None,
    span: str = DEFAULT_SPAN,
) -> DataFrame:
    """Current tag rows in the window that match the search; ``span`` is one of ``SPANS``."""
    window = Window.around(now, SPANS[span])
    cond = predicate(field, mode, values)
    pre = store.where(window.contains(F.col("datetime")))
    if field in KEY_FIELDS:
        # A predicate on a key column can run before the deduplication.
        return current_tags_of(pre.where(cond)).select(*TAG_COLUMNS)
    return current_tags_of(pre).where(cond).select(*TAG_COLUMNS)


def _search(spark: SparkSession, data_dir: str, now, field, mode, values, span) -> DataFrame:
    use_utc(spark)
    return search_rows_of(read_table(spark, data_dir, "tag_store"), now, field, mode, values, span)


def search_tag_rows(
    spark: SparkSession,
    data_dir: str,
    now: _dt.datetime = DEFAULT_NOW,
    field: str = "tag",
    mode: str = "all",
    values: Sequence[str] | str | None = None,
    span: str = DEFAULT_SPAN,
) -> DataFrame:
    """Dashboard search: current tag rows matching a field query in the window."""
    return _search(spark, data_dir, now, field, mode, values, span)


# Panels over already-filtered rows -------------------------------------------------


def total_hits_of(rows: DataFrame) -> DataFrame:
    return rows.agg(F.count("*").alias("hits"))


def time_histogram_of(rows: DataFrame, now: _dt.datetime = DEFAULT_NOW, gap: _dt.timedelta | None = None, span: str = DEFAULT_SPAN) -> DataFrame:
    """Rows per ``[S + i*gap, S + (i+1)*gap)`` bucket up to E, empty buckets included.

    Without ``gap``, buckets are 10 minutes wide for a day and as suits any other span.
    """
    spark = rows.sparkSession
    window = Window.around(now, SPANS[span])
    gap = gap or (DEFAULT_GAP if span == DEFAULT_SPAN else bucket_width(window))
    gap_us = int(gap / _dt.timedelta(microseconds=1))
    span_us = int((window.end - window.start) / _dt.timedelta(microseconds=1))
    n_buckets = -(-span_us // gap_us)
    start_us = F.unix_micros(F.lit(window.start))
    idx = F.floor((F.unix_micros(F.col("datetime")) - start_us) / F.lit(gap_us)).cast("long")
    counts = (
        rows.where(F.col("datetime") < F.lit(window.end))
        .groupBy(idx.alias("i"))
        .agg(F.count("*").alias("hits"))
    )
    # One row per bucket: the count is set by the parameters, not the data.
    buckets = spark.range(n_buckets).withColumnRenamed("id", "i")
    return (
        buckets.join(F.broadcast(counts), "i", "left")
        .select(
            F.timestamp_micros(start_us + F.col("i") * F.lit(gap_us)).alias("bucket_start"),
            F.coalesce("hits", F.lit(0)).cast("long").alias("hits"),
        )
    )


def location_facet_of(rows: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` locations by rows, with ``other``: rows outside those ``k``."""
    counts = rows.groupBy("location").agg(F.count("*").alias("hits"))
    top = top_k(counts, [F.col("hits").desc(), F.col("location").asc()], k)
    total = rows.select(F.count("*")).scalar()
    kept = top.select(F.sum("hits")).scalar()
    return top.select("rank", "location", "hits", (total - F.coalesce(kept, F.lit(0))).cast("long").alias("other"))


def sentiment_points_of(rows: DataFrame, limit: int = 100_000) -> DataFrame:
    """Raw (time, polarity) points, newest first, at most ``limit``."""
    return rows.orderBy(*row_order()).limit(limit).select("datetime", "sentiment", *[c for c in TAG_KEY if c != "datetime"])


def tag_mean_sentiment_of(rows: DataFrame, k: int = 20, by: str = "count") -> DataFrame:
    """Per-tag polarity statistics for the ``k`` most frequent (or most positive) tags.

    The mean is averaged as a decimal, so summation order cannot change the
    rounded digits, and rounded half away from zero to 2 decimals.
    """
    exact = F.col("sentiment").cast("decimal(30,20)")
    stats = rows.groupBy("tag").agg(
        F.count("*").alias("hits"),
        F.avg(exact).alias("_mean"),
        F.min("sentiment").alias("min"),
        F.max("sentiment").alias("max"),
        F.sum(exact).cast("double").alias("sum"),
        F.stddev_samp("sentiment").alias("stddev"),
    )
    if by == "count":
        order = [F.col("hits").desc(), F.col("tag").asc()]
    elif by == "mean":
        order = [F.col("_mean").desc(), F.col("tag").asc()]
    else:
        raise ValueError(f"unknown ranking {by!r}")
    top = top_k(stats, order, k)
    return top.select(
        "rank", "tag", "hits", F.round("_mean", 2).cast("double").alias("mean"), "min", "max", "sum", "stddev"
    )


def tag_cloud_of(rows: DataFrame, k: int = 20) -> DataFrame:
    counts = rows.groupBy("tag").agg(F.count("*").alias("hits"))
    return top_k(counts, [F.col("hits").desc(), F.col("tag").asc()], k)


def recent_rows_of(rows: DataFrame, limit: int = 125, page_size: int = 25) -> DataFrame:
    """Newest ``limit`` rows, numbered from 1, in pages of ``page_size``."""
    head = top_k(rows, row_order(), limit, rank="position")
    return head.select(
        "position",
        F.floor((F.col("position") - 1) / page_size).cast("int").alias("page"),
        "datetime",
        "location",
        "sentiment",
        "tag",
        "userid",
        "tweetid",
        "sentence_line",
    )


SUMMARY_FIELDS = ("location", "sentiment", "tag", "userid")


def top_field_values_of(rows: DataFrame, k: int = 10) -> DataFrame:
    """Per shown field, its ``k`` most frequent values (as text) among ``rows``.

    Each field is ranked by its own bounded top-k, so no field's values are
    gathered in one task.
    """
    parts = []
    for field in SUMMARY_FIELDS:
        col = shortest_decimal(F.col(field)) if field == "sentiment" else F.col(field)
        counts = rows.groupBy(col.alias("value")).agg(F.count("*").alias("hits"))
        top = top_k(counts, [F.col("hits").desc(), F.col("value").asc_nulls_first()], k)
        parts.append(top.select(F.lit(field).alias("field"), "rank", "value", "hits"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Panel jobs ------------------------------------------------------------------------


def panel_total_hits(spark, data_dir, now=DEFAULT_NOW, field="tag", mode="all", values=None, span=DEFAULT_SPAN) -> DataFrame:
    """Hits panel: number of matching tag rows in the window."""
    return total_hits_of(_search(spark, data_dir, now, field, mode, values, span))


def panel_time_histogram(
    spark, data_dir, now=DEFAULT_NOW, field="tag", mode="all", values=None, span=DEFAULT_SPAN, gap=None
) -> DataFrame:
    """Histogram panel: matching rows per bucket (10 minutes by default)."""
    return time_histogram_of(_search(spark, data_dir, now, field, mode, values, span), now, gap, span)


def panel_location_facet(
    spark, data_dir, now=DEFAULT_NOW, field="tag", mode="all", values=None, span=DEFAULT_SPAN, export_to: str | None = None
) -> DataFrame:
    """Locations panel: the 10 most frequent locations; optional JSON export (up to 10,000 rows)."""
    rows = _search(spark, data_dir, now, field, mode, values, span)
    if export_to:
        location_facet_of(rows, 10_000).coalesce(1).write.json(new_version(export_to))
    return location_facet_of(rows)


def export_locations(
    spark, data_dir, now=DEFAULT_NOW, field="tag", mode="all", values=None, span=DEFAULT_SPAN, exclude: Sequence[str] = (), export_to: str | None = None
) -> DataFrame:
    """Every location of a search with its matching rows, written as JSON.

    Rows without a known location ('none' or empty) are counted under '', which
    always has a row.  Other locations in ``exclude`` are left out.
    """
    unknown = F.col("location").isin("none", "")
    rows = _search(spark, data_dir, now, field, mode, values, span).select(F.when(unknown, "").otherwise(F.col("location")).alias("location"), F.lit(1).alias("n"))
    rows = rows.unionByName(spark.range(1).select(F.lit("").alias("location"), F.lit(0).alias("n")))
    kept = rows.where((F.col("location") == "") | ~F.col("location").isin(list(exclude))) if exclude else rows
    facet = kept.groupBy("location").agg(F.sum("n").alias("hits"))
    path = new_version(export_to or scratch_path(spark, "export_locations"))
    facet.write.json(path)
    return spark.read.schema(facet.schema).json(path)


def histogram_all_spans(spark, data_dir, now=DEFAULT_NOW, field="tag", mode="all", values=None) -> DataFrame:
    """Matching rows over time for each span of the time picker, in buckets of a width that suits it; empty buckets included."""
    use_utc(spark)
    windows = {name: Window.around(now, back) for name, back in SPANS.items()}
    micros = _dt.timedelta(microseconds=1)
    epoch = _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)
    spans = spark.createDataFrame(
        [(name, (w.start - epoch) // micros, bucket_width(w) // micros, -((w.start - w.end) // bucket_width(w))) for name, w in windows.items()],
        "span string, start long, width long, buckets long",
    )
    widest = max(windows.values(), key=lambda w: w.end - w.start)
    inside = (F.col("datetime") >= F.lit(widest.start)) & (F.col("datetime") < F.lit(widest.end))
    found = current_tags_of(read_table(spark, data_dir, "tag_store").where(inside)).where(predicate(field, mode, values))
    # Rows are counted by second first, so few are repeated for the spans.
    seconds = found.groupBy(F.unix_seconds("datetime").alias("second")).agg(F.count("*").alias("n"))
    at = F.col("second") * 1_000_000
    bucket = F.floor((at - F.col("start")) / F.col("width"))
    counts = seconds.join(F.broadcast(spans), at >= F.col("start")).groupBy("span", bucket.alias("i")).agg(F.sum("n").alias("hits"))
    every = spans.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("buckets") - 1)).alias("i"))
    return every.join(counts, ["span", "i"], "left").select(
        "span", F.timestamp_micros(F.col("start") + F.col("i") * F.col("width")).alias("bucket_start"), F.coalesce("hits", F.lit(0)).cast("long").alias("hits")
    )


def panel_sentiment_points(spark, data_dir, now=DEFAULT_NOW, field="tag", mode="all", values=None, span=DEFAULT_SPAN) -> DataFrame:
    """Polarity panel: newest 100,000 (time, polarity) points."""
    return sentiment_points_of(_search(spark, data_dir, now, field, mode, values, span))


def panel_tag_mean_sentiment(
    spark, data_dir, now=DEFAULT_NOW, field="tag", mode="all", values=None, span=DEFAULT_SPAN, by="count"
) -> DataFrame:
    """Mean-polarity panel: statistics for the 20 most frequent tags."""
    return tag_mean_sentiment_of(_search(spark, data_dir, now, field, mode, values, span), by=by)


def panel_tag_cloud(spark, data_dir, now=DEFAULT_NOW, field="tag", mode="all", values=None, span=DEFAULT_SPAN, k=20) -> DataFrame:
    """Tag-cloud panel: the ``k`` most frequent tags."""
    return tag_cloud_of(_search(spark, data_dir, now, field, mode, values, span), k)


def panel_recent_rows(
    spark, data_dir, now=DEFAULT_NOW, field="tag", mode="all", values=None, span=DEFAULT_SPAN, export_to: str | None = None
) -> DataFrame:
    """Table panel: newest 125 rows in 5 pages of 25; optional JSON export."""
    table = recent_rows_of(_search(spark, data_dir, now, field, mode, values, span))
    if export_to:
        table.coalesce(1).write.json(new_version(export_to))
    return table


def panel_top_field_values(
    spark, data_dir, now=DEFAULT_NOW, field="tag", mode="all", values=None, span=DEFAULT_SPAN, all_data=False
) -> DataFrame:
    """Field summary: top values of each shown field among the table panel's rows (or all rows)."""
    rows = _search(spark, data_dir, now, field, mode, values, span)
    if not all_data:
        rows = recent_rows_of(rows)
    return top_field_values_of(rows)


PANELS = {
    "hits": lambda rows, now, span: total_hits_of(rows),
    "histogram": lambda rows, now, span: time_histogram_of(rows, now, span=span),
    "locations": lambda rows, now, span: location_facet_of(rows),
    "points": lambda rows, now, span: sentiment_points_of(rows),
    "mean_by_tag": lambda rows, now, span: tag_mean_sentiment_of(rows),
    "cloud": lambda rows, now, span: tag_cloud_of(rows),
    "table": lambda rows, now, span: recent_rows_of(rows),
}


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    now: _dt.datetime = DEFAULT_NOW,
    field: str = "tag",
    mode: str = "all",
    values: Sequence[str] | str | None = None,
    span: str = DEFAULT_SPAN,
    out_dir: str | None = None,
) -> DataFrame:
    """One refresh: all seven panels from a single filtered read.

    The matching rows are read once and checkpointed, so every panel sees
    the same snapshot; each panel is written to its own output under a new
    version of ``out_dir``.  Returns the number of rows per panel.
    """
    out = new_version(out_dir or scratch_path(spark, "dashboard_refresh"))
    checkpoint_root(spark)
    # A reliable checkpoint of the matching rows is the one snapshot every
    # panel reads, even if an executor is lost or the table grows meanwhile.
    rows = _search(spark, data_dir, now, field, mode, values, span).checkpoint(eager=True)

    def write(name: str) -> str:
        PANELS[name](rows, now, span).write.parquet(f"{out}/{name}")
        return name

    # The panels are independent jobs over the snapshot: submit them together.
    with ThreadPoolExecutor(max_workers=len(PANELS)) as pool:
        list(pool.map(write, PANELS))
    counts = [
        spark.read.parquet(f"{out}/{name}").agg(F.count("*").alias("rows")).select(F.lit(name).alias("panel"), "rows")
        for name in PANELS
    ]
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result
