"""The operators of this package applied to the tables of a data folder, each to every row."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.llm.fingerprints import compare_with_edits
from murmur.llm.host_rules import apply_host_rules
from murmur.llm.html_text import extract_text, learn_main_text
from murmur.llm.jaccard_join import near_duplicates
from murmur.llm.language import id_remainder, identify_languages, learn_languages
from murmur.llm.mixture import mix_sources, word_count
from murmur.llm.neighbours import build_index, search_index, usable_vectors
from murmur.llm.pieces import encode_documents
from murmur.llm.suffix_dedup import remove_repeats
from murmur.llm.topics import assign_topics, learn_topics
from murmur.llm.toxicity import learn_toxicity, score_toxicity
from murmur.llm.warc import RECORD_ID, read_archives, write_archives
from murmur.llm.whitening import whiten
from murmur.session import scratch_path
from murmur.sources import read_table

TOXIC_SCORE = 0.7


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document for toxicity; a third of the labels is held out of training."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = id_remainder("doc_id", 3) == 1
    model = learn_toxicity(docs.where(~held_out), read_table(spark, sf_dir, "labels").where(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted")
    )


def mixed_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Weigh and sample documents so that rare sources, languages and topics count for more."""
    return mix_sources(tokens_and_topics(read_table(spark, sf_dir, "documents")), ["source", "lang", "topic"])


def tokens_and_topics(docs: DataFrame) -> DataFrame:
    """Id, source, language, number of words (`tokens`) and `topic` (null without words) of every document."""
    row = F.struct("doc_id", "source", "lang", word_count(F.col("text")).alias("tokens"))
    return assign_topics(docs.select("text", row.alias("row")), learn_topics(docs), id_col="row").select("row.*", "topic")


def host_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure every document and judge it by itself and by its source."""
    return apply_host_rules(read_table(spark, sf_dir, "documents"))


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive every page, read the archives back, and tell what became of each page."""
    path = scratch_path(spark, "archives")
    write_archives(read_table(spark, sf_dir, "pages"), path)
    page = lambda column: F.regexp_replace(column, RECORD_ID, "").cast("long")
    return (
        read_archives(spark, path)
        .where("last")
        .select(
            page("record_id").alias("page_id"),
            F.col("bytes_so_far").alias("payload_bytes"),
            F.col("digest_so_far").alias("payload_digest"),
            "record_type",
            page("refers_to").alias("refers_to"),
            "intact",
        )
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group documents that share at least 85 % of their runs of four words."""
    return near_duplicates(read_table(spark, sf_dir, "documents"), run_words=4, percent=85)


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract every page's main text."""
    pages = read_table(spark, sf_dir, "pages").withColumn("page", F.struct("page_id", "url"))
    found = extract_text(pages, learn_main_text(pages), id_col="page")
    return found.select("page.page_id", "page.url", "text", F.char_length("text").cast("long").alias("n_chars"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict every document's language; a fifth of the documents is held out of training."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = id_remainder("doc_id", 5) == 0
    found = identify_languages(docs, learn_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def edited_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint every document and an edited copy of it, and compare them."""
    return compare_with_edits(read_table(spark, sf_dir, "documents"))


def repeats_removed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove from every document what occurred before, and tell how much that was."""
    return remove_repeats(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"]).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def piece_ids(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document, decode it again, and give digests of both.

    `tokenizer_dir` holds the model and defaults to the environment variable TOKENIZER_DIR.
    """
    model_path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    coded = encode_documents(read_table(spark, sf_dir, "documents"), model_path)
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, among all."""
    vectors = usable_vectors(read_table(spark, sf_dir, "embeddings"))
    return search_index(build_index(vectors), vectors.where(F.col("id") % 20 == 0))


def whitened_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The first 16 uncorrelated components of every vector."""
    return whiten(read_table(spark, sf_dir, "embeddings"))
