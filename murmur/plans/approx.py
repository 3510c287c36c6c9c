"""Approximate summaries that stay cheap for every key at once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.operators.ranking import top_k
from murmur.plans.stores import current_sentences_of, current_tags_of
from murmur.session import use_utc
from murmur.sources.tables import read_table

# Distinct counts keep 2^14 registers: a standard error under 1%, and none to speak of below a few thousand.
REGISTERS_LOG2 = 14
# Accuracy of the quantile sketch: rank error about n / 10,000.
QUANTILE_ACCURACY = 10_000


def _distinct(column: str) -> Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, REGISTERS_LOG2)).cast("double")


def _g(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return current_tags_of(read_table(spark, data_dir, "tag_store"))


def approx_tag_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tag: estimated distinct authors (HyperLogLog) and exact rows."""
    return _g(spark, data_dir).groupBy("tag").agg(
        _distinct("userid").alias("users"),
        F.count("*").alias("hits"),
    )


def approx_hourly_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC hour: estimated distinct authors and exact sentence rows."""
    use_utc(spark)
    t = current_sentences_of(read_table(spark, data_dir, "sentence_store"))
    return t.groupBy(F.date_trunc("hour", "datetime").alias("hour")).agg(
        _distinct("user_id").alias("users"),
        F.count("*").alias("sentences"),
    )


def approx_sentiment_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tag: rows and approximate 10th, 50th and 90th percentile polarity."""
    q = F.percentile_approx("sentiment", [0.1, 0.5, 0.9], QUANTILE_ACCURACY)
    return (
        _g(spark, data_dir)
        .groupBy("tag")
        .agg(F.count("*").alias("n"), q.alias("_q"))
        .select("tag", "n", F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p90"))
    )


def approx_top_tags(spark: SparkSession, data_dir: str, k: int = 20, eps: float = 0.001) -> DataFrame:
    """The ``k`` most frequent tags from a mergeable frequent-items summary.

    Counts are within ``eps`` times the row count of the exact ones.
    """
    tracked = min(1_000_000, max(k, int(8 / eps)))
    summary = _g(spark, data_dir).agg(F.expr(f"approx_top_k(tag, {int(k)}, {tracked})").alias("top"))
    counts = summary.select(F.inline("top")).select(F.col("item").alias("tag"), F.col("count").alias("hits"))
    return top_k(counts, [F.col("hits").desc(), F.col("tag").asc()], k).select("rank", "tag", "hits")
