"""Topics of documents: the nearest of a few centres of word counts.

Words are hashed to a fixed number of columns.  A text's counts, damped and
weighed by how rare each word is, form a vector, of which only the direction
counts.  The centres are fitted to all documents by k-means with the cosine as
likeness; every document then gets the centre nearest to its own whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from murmur.llm.flat import text_slices, words_of
from murmur.session import scratch_path

COLUMN_BITS = 12


def word_counts(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For each slice of the texts: number of texts, then text, column and count of all counts above 0, ordered by text."""
    for lo, hi, data, bounds in text_slices(texts):
        words = words_of(data, bounds, lower=True)
        column = (words.hashes >> np.uint64(64 - COLUMN_BITS)).astype(np.int64)
        cells, counts = np.unique(words.text_of_word() << COLUMN_BITS | column, return_counts=True)
        yield hi - lo, cells >> COLUMN_BITS, cells & ((1 << COLUMN_BITS) - 1), counts


@dataclass
class TopicModel:
    """Weight of every column, and the centres (topics by columns)."""

    rarity: np.ndarray
    centres: np.ndarray

    def topics_of(self, texts: pa.Array) -> pa.Array:
        """The nearest centre's number for each text; null for texts without words."""
        found, worded = [np.zeros(0, np.int64)], [np.zeros(0, bool)]
        for n, text, column, counts in word_counts(texts):
            value = np.log1p(counts) * self.rarity[column]
            near = np.stack([np.bincount(text, value * centre[column], n) for centre in self.centres], axis=1)
            found.append(near.argmax(axis=1))
            worded.append(np.bincount(text, minlength=n) > 0)
        return pa.array(np.concatenate(found), pa.int64(), mask=~np.concatenate(worded))


def learn_topics(docs: DataFrame, text_col: str = "text", topics: int = 16, rounds: int = 30, seed: int = 0) -> TopicModel:
    """Fit at most `topics` centres to the whole texts of all documents.

    Each text is counted once; Spark then goes over the stored counts for every
    round.  Only the centres reach the driver.
    """
    sparse, width = 0, 1 << COLUMN_BITS

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n, text, column, counts in word_counts(batch.column(0)):
                cuts = np.searchsorted(text, np.arange(n + 1)).astype(np.int32)
                lists = [pa.ListArray.from_arrays(pa.array(cuts), pa.array(v)) for v in (column.astype(np.int32), np.log1p(counts))]
                fixed = [pa.array(np.full(n, sparse, np.int8)), pa.array(np.full(n, width, np.int32))]
                vectors = pa.StructArray.from_arrays([*fixed, *lists], ["type", "size", "indices", "values"])
                yield pa.RecordBatch.from_arrays([vectors, pa.array(np.diff(cuts))], ["damped", "columns"])

    path = scratch_path(docs.sparkSession, "topics")
    parts = VectorUDT.sqlType().simpleString()
    docs.select(F.col(text_col).cast("string")).mapInArrow(read, f"damped {parts}, columns int").write.parquet(path)
    # Read as vectors, which are stored as these parts.
    texts = docs.sparkSession.read.schema(StructType().add("damped", VectorUDT()).add("columns", IntegerType())).parquet(path)
    if texts.isEmpty():
        return TopicModel(np.zeros(width), np.zeros((1, width)))
    weigher = IDF(inputCol="damped", outputCol="features").fit(texts)
    rarity = weigher.idf.toArray()
    # Words that every text has weigh nothing, and texts that have no others have no direction.
    usable = weigher.transform(texts.where(F.col("columns") > int(np.count_nonzero(rarity == 0)))).select("features")
    if usable.isEmpty():
        return TopicModel(rarity, np.zeros((1, width)))
    fitted = KMeans(k=topics, distanceMeasure="cosine", maxIter=rounds, seed=seed, solver="row").fit(usable)
    centres = np.array(fitted.clusterCenters())
    return TopicModel(rarity, centres / np.linalg.norm(centres, axis=1, keepdims=True))


def assign_topics(docs: DataFrame, model: TopicModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Document id and `topic` for every row, from its whole text; null for texts without words."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), model.topics_of(batch.column(1))], ["id", "topic"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(work, f"id {kind}, topic long").withColumnRenamed("id", id_col)
