"""Stored summaries of the keyword table, so that questions on months or years need not read every row.

The history counts keywords per minute, hour and day.  It is stored by day, and a
refresh counts again only the days that new writes touch.  Audiences are theta
sketches of the authors of a keyword on a day, which can be joined and intersected later.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window as SqlWindow
from pyspark.sql import functions as F

from murmur.operators.search import Window, bucket_width, predicate
from murmur.plans.dashboard import DEFAULT_NOW, SPANS
from murmur.plans.stores import current_tags_of
from murmur.session import scratch_path, stored, use_utc
from murmur.sources.tables import fresh_name, read_table, write_partitioned
from murmur.streaming.runner import exists

HISTORY_COLUMNS = ["grain", "bucket_start", "tag", "hits", "sum", "min", "max"]
DEFAULT_DAYS = (_dt.date(2026, 3, 2), _dt.date(2026, 3, 29))
#: Base-2 logarithm of a sketch's entries: estimates are within 2.4 % in 99 of 100 cases.
SKETCH_SIZE = 14


def summarise(tags: DataFrame) -> DataFrame:
    """Use and polarity of each tag, and of all together (null), per minute, hour and day; `date` is the day.

    Minutes are counted first, and the coarser grains from them.
    """
    # Decimals add up the same in any order.
    exact = F.col("sentiment").cast("decimal(30,18)")
    minutes = tags.groupBy(F.date_trunc("minute", "datetime").alias("minute"), "tag").agg(
        F.count("*").alias("hits"), F.sum(exact).alias("sum"), F.min("sentiment").alias("min"), F.max("sentiment").alias("max")
    )
    grains = F.explode(F.array(*[F.struct(F.lit(g).alias("grain"), F.date_trunc(g, "minute").alias("bucket_start")) for g in ("minute", "hour", "day")]))
    spread = minutes.select("*", grains.alias("g")).select("g.*", "tag", "hits", "sum", "min", "max")
    sums = [F.sum("hits").alias("hits"), F.round(F.sum("sum"), 9).cast("double").alias("sum"), F.min("min").alias("min"), F.max("max").alias("max")]
    every = spread.groupingSets([["grain", "bucket_start", "tag"], ["grain", "bucket_start"]], "grain", "bucket_start", "tag").agg(*sums)
    return every.withColumn("date", F.to_date("bucket_start"))


def refresh_history(store: DataFrame, root: str, since: _dt.datetime | None = None) -> None:
    """Count the days again that rows of `store` written after `since` belong to (all days without it), and store them under `root`."""
    day = F.to_date("datetime")
    if since is not None:
        touched = store.where(F.col("written_at") > F.lit(since)).select(day.alias("date")).distinct()
        store = store.withColumn("date", day).join(F.broadcast(touched), "date", "left_semi").drop("date")
    write_partitioned(summarise(current_tags_of(store)), f"{root}/part={fresh_name()}", ["date"])


def read_history(spark: SparkSession, root: str) -> DataFrame:
    """The stored history; of a day that was counted several times the last count."""
    parts = spark.read.option("basePath", root).parquet(f"{root}/part=*")
    last = parts.groupBy("date").agg(F.max("part").alias("part"))
    return parts.join(F.broadcast(last), ["date", "part"], "left_semi").select(*HISTORY_COLUMNS)


def rollup_tag_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The history of the keyword table, brought up to date: a first call counts all days, later ones those with new rows."""
    use_utc(spark)
    root = (out_dir or scratch_path(spark, "rollup_tag_history")).rstrip("/")
    store = read_table(spark, data_dir, "tag_store")
    seen = spark.read.parquet(f"{root}/seen/*").agg(F.max("written_at")).first()[0] if exists(spark, f"{root}/seen/*") else None
    # Rows written from now on are left to the next call.
    until = store.agg(F.max("written_at").alias("written_at"))
    latest = until.first()[0]
    if latest is not None and latest != seen:
        refresh_history(store.where(F.col("written_at") <= F.lit(latest)), root, seen)
        spark.createDataFrame([(latest,)], until.schema).write.parquet(f"{root}/seen/{fresh_name()}")
    if latest is None:
        return summarise(current_tags_of(store)).select(*HISTORY_COLUMNS)
    return read_history(spark, root)


def long_histogram(history: DataFrame, now: _dt.datetime = DEFAULT_NOW, span: str = "5y") -> DataFrame:
    """Rows per bucket of a span whose buckets last hours or longer, from the history alone; empty buckets included."""
    window = Window.around(now, SPANS[span])
    width = bucket_width(window)
    if width % _dt.timedelta(hours=1):
        raise ValueError(f"the buckets of {span!r} are shorter than an hour")
    seconds = int(width.total_seconds())
    start = F.unix_seconds(F.lit(window.start))
    hours = history.where((F.col("grain") == "hour") & F.col("tag").isNull())
    hours = hours.where((F.col("bucket_start") >= F.lit(window.start)) & (F.col("bucket_start") < F.lit(window.end)))
    counts = hours.groupBy(F.floor((F.unix_seconds("bucket_start") - start) / seconds).alias("id")).agg(F.sum("hits").alias("hits"))
    every = history.sparkSession.range(-((window.start - window.end) // width))
    return every.join(F.broadcast(counts), "id", "left").select(
        F.timestamp_seconds(start + F.col("id") * seconds).alias("bucket_start"), F.coalesce("hits", F.lit(0)).cast("long").alias("hits")
    )


def panels_all_spans(
    spark: SparkSession,
    data_dir: str,
    now: _dt.datetime = DEFAULT_NOW,
    field: str = "tag",
    mode: str = "all",
    values: Sequence[str] | str | None = None,
) -> DataFrame:
    """Hits, the 10 most frequent locations and the 20 most frequent tags of one search, for every span of the time picker.

    Each row is counted once, in the shortest span that holds it; the longer spans add up.
    """
    use_utc(spark)
    windows = {name: Window.around(now, back) for name, back in SPANS.items()}
    order = sorted(windows, key=lambda name: windows[name].start, reverse=True)
    widest = windows[order[-1]]
    inside = read_table(spark, data_dir, "tag_store").where(widest.contains(F.col("datetime")))
    ring = F.lit(len(order) - 1)
    for k in range(len(order) - 2, -1, -1):
        ring = F.when(F.col("datetime") >= F.lit(windows[order[k]].start), k).otherwise(ring)
    exact = F.col("sentiment").cast("decimal(30,18)")
    rows = current_tags_of(inside).where(predicate(field, mode, values)).select(ring.alias("ring"), "location", "tag", exact.alias("sentiment"))
    counts = rows.groupBy("ring", "location", "tag").agg(F.count("*").alias("hits"), F.sum("sentiment").alias("total"))
    panels = F.explode(F.array(
        F.struct(F.lit("hits").alias("panel"), F.lit(None).cast("string").alias("value")),
        F.struct(F.lit("locations").alias("panel"), F.col("location").alias("value")),
        F.struct(F.lit("tags").alias("panel"), F.col("tag").alias("value")),
    ))
    rings = counts.select("ring", panels.alias("p"), "hits", "total").groupBy("ring", "p.panel", "p.value").agg(F.sum("hits").alias("hits"), F.sum("total").alias("total"))
    names = F.array(*map(F.lit, order))
    spans = rings.select(F.explode(F.slice(names, F.col("ring") + 1, len(order))).alias("span"), "panel", "value", "hits", "total")
    nothing = spark.createDataFrame([(name, "hits", None, 0, None) for name in order], "span string, panel string, value string, hits long, total decimal(38,18)")
    sums = spans.unionByName(nothing).groupBy("span", "panel", "value").agg(F.sum("hits").alias("hits"), F.sum("total").alias("total"))
    rank = F.row_number().over(SqlWindow.partitionBy("span", "panel").orderBy(F.desc("hits"), "value"))
    most = F.when(F.col("panel") == "tags", 20).otherwise(10)
    mean = F.round((F.col("total") / F.col("hits")).cast("double"), 9)
    return sums.withColumn("rank", rank).where(F.col("rank") <= most).select(
        "span", "panel", "rank", "value", "hits", F.when(F.col("hits") > 0, mean).alias("mean")
    )


def audiences(tags: DataFrame) -> DataFrame:
    """Per tag and day: number of rows, and a sketch of the authors."""
    return tags.groupBy("tag", F.to_date("datetime").alias("date")).agg(
        F.count("*").alias("hits"), F.theta_sketch_agg("userid", SKETCH_SIZE).alias("authors")
    )


def common_authors(summary: DataFrame, first_day: _dt.date, last_day: _dt.date, tags: Sequence[str] | None = None) -> DataFrame:
    """Estimated authors in common, and in all, of each pair of `tags` (default: the 20 most used) between two days, from `audiences`."""
    days = summary.where(F.col("date").between(F.lit(first_day), F.lit(last_day)))
    if tags is None:
        top = days.groupBy("tag").agg(F.sum("hits").alias("n")).orderBy(F.desc("n"), "tag").limit(20)
        tags = [r["tag"] for r in top.collect()]
    listed = summary.sparkSession.createDataFrame([(t,) for t in sorted(set(tags))], "tag string")
    merged = days.join(F.broadcast(listed), "tag").groupBy("tag").agg(F.theta_union_agg("authors", SKETCH_SIZE).alias("authors"))
    known = listed.join(merged, "tag", "left")
    a, b = (known.select(F.col("tag").alias(f"tag_{x}"), F.col("authors").alias(x)) for x in "ab")
    # As many rows as tags are asked for.
    pairs = a.join(F.broadcast(b), F.col("tag_a") < F.col("tag_b"))
    size = lambda sketch: F.coalesce(F.theta_sketch_estimate(sketch).cast("double"), F.lit(0.0))
    either = F.when(F.col("a").isNull() | F.col("b").isNull(), size("a") + size("b")).otherwise(size(F.theta_union("a", "b", SKETCH_SIZE)))
    return pairs.select("tag_a", "tag_b", size(F.theta_intersection("a", "b")).alias("common"), either.alias("either"))


def shared_audiences(
    spark: SparkSession,
    data_dir: str,
    first_day: _dt.date = DEFAULT_DAYS[0],
    last_day: _dt.date = DEFAULT_DAYS[1],
    tags: Sequence[str] | None = None,
) -> DataFrame:
    """About how many authors any two tags have in common; the stored summary answers every period and pair."""
    use_utc(spark)
    summary = stored(audiences(current_tags_of(read_table(spark, data_dir, "tag_store"))), "audiences")
    return common_authors(summary, first_day, last_day, tags)
