"""Comparing tables that two jobs wrote, row by row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compare_tables(name: str, stream: DataFrame, batch: DataFrame, post: str | None = None) -> DataFrame:
    """One row: rows of each table, and how many one has that the other lacks, repeats counted.

    Equal rows are counted on both sides at once, in one shuffle: by the column ``post``
    (default: the first), so that rows which have much in common travel side by side.
    """
    columns = batch.columns
    post = post or columns[0]
    one_side = lambda df, s, b: df.select(*columns, F.lit(s).alias("_stream"), F.lit(b).alias("_batch"))
    both = one_side(stream, 1, 0).unionByName(one_side(batch, 0, 1))
    rows = both.repartition(post).groupBy(post, *[c for c in columns if c != post]).agg(F.sum("_stream").alias("_stream"), F.sum("_batch").alias("_batch"))
    more = F.col("_stream") - F.col("_batch")
    sums = {"stream_rows": F.col("_stream"), "batch_rows": F.col("_batch")}
    sums |= {"only_stream": F.greatest(more, F.lit(0)), "only_batch": F.greatest(-more, F.lit(0))}
    total = rows.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(n) for n, c in sums.items()])
    return total.select(F.lit(name).alias("table"), *sums)
