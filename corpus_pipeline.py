"""From raw documents to token ids for training a language model.

Toxic documents go, near duplicates are reduced to one each, passages that
occurred before are cut out, sources are mixed to target shares, and what
remains is encoded.  Every stage takes what the one before it kept.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.llm.jaccard_join import near_duplicates
from murmur.llm.mixture import mix_sources
from murmur.llm.pieces import encode_documents
from murmur.llm.queries import TOXIC_SCORE, tokens_and_topics
from murmur.llm.suffix_dedup import remove_repeats
from murmur.llm.toxicity import learn_toxicity, score_toxicity
from murmur.session import stored, use_small_batches
from murmur.sources import read_table, sized_broadcast

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a classifier trained on the labels of `sf_dir` doesn't find toxic."""
    use_small_batches(spark)
    model = learn_toxicity(docs, read_table(spark, sf_dir, "labels"))
    scored = score_toxicity(docs.select("text", F.struct(*COLUMNS).alias("row")), model, id_col="row")
    return scored.where(F.col("score") < TOXIC_SCORE).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates."""
    use_small_batches(spark)
    copies = stored(near_duplicates(docs).where("component_id != doc_id").select("doc_id"))
    return docs.join(sized_broadcast(copies), "doc_id", "left_anti").select(*COLUMNS)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the passages that occurred before; a character cut in two becomes U+FFFD."""
    use_small_batches(spark)
    cut = remove_repeats(docs, carried=["lang", "source"])
    text = F.make_valid_utf8(F.col("kept").cast("string"))
    return cut.select("doc_id", text.alias("text"), "row.lang", "row.source", F.char_length(text).cast("long").alias("n_chars"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A sample as large as the documents in which rare sources, languages and topics have a larger share; some documents occur several times."""
    use_small_batches(spark)
    mixed = mix_sources(tokens_and_topics(docs), ["source", "lang", "topic"])
    taken = stored(mixed.where("copies > 0").groupBy("doc_id").agg(F.max("copies").cast("int").alias("copies")))
    return docs.join(sized_broadcast(taken), "doc_id").withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(*COLUMNS)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with the model in the folder that TOKENIZER_DIR names."""
    use_small_batches(spark)
    coded = encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeats),
    ("mixture", mix),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table `documents` of `sf_dir`."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "pipeline")
    return docs
