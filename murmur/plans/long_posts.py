"""Long-form posts, scored by sentence without cutting after shortened words ("fig. two").

Which words are shortened is learned from the posts: a word whose period is
mostly followed by a lower-case letter rarely ends a sentence (after Kiss and
Strunk, 2006, in a simple form).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from murmur.functions.text import PUNCTUATION_ONLY, SENTENCE_BREAK, clean_text
from murmur.operators.posts import latest_delivery
from murmur.operators.sentences import score
from murmur.session import scratch_path, use_utc
from murmur.sources.tables import read_table, read_versioned, sized_broadcast, write_versioned

MIN_CUTS = 5
# The word that a piece of text ends with, less its period.
LAST_WORD = r"(?:^| )([^ ]*[^ .!?])\.$"


def text_pieces(posts: DataFrame) -> DataFrame:
    """(id, pos, piece, gap, word, next): texts cut at every possible end of a sentence.

    ``gap`` holds the spaces that were cut out after the piece, null after the last
    one; ``word`` the lower-cased word whose period is cut after, if any; and
    ``next`` the piece that follows.
    """
    text = clean_text(F.col("text"))
    cut = posts.select(
        "id",
        F.split(text, SENTENCE_BREAK, -1).alias("pieces"),
        F.regexp_extract_all(text, F.lit(f"({SENTENCE_BREAK})"), 1).alias("gaps"),
    )
    one = F.transform(
        "pieces",
        lambda p, i: F.struct(p.alias("piece"), F.get("gaps", i).alias("gap"), F.get("pieces", i + 1).alias("next")),
    )
    word = F.when(F.col("gap").isNotNull(), F.lower(F.nullif(F.regexp_extract("piece", LAST_WORD, 1), F.lit(""))))
    return cut.select("id", F.posexplode(one).alias("pos", "p")).select("id", "pos", "p.*").withColumn("word", word)


def shortened_words(pieces: DataFrame, min_cuts: int = MIN_CUTS) -> DataFrame:
    """(word, cuts, lower_next): words cut after ``min_cuts`` times or more, mostly before a lower-case letter."""
    lower_next = F.count_if(F.col("next").rlike(r"^\p{Ll}"))
    counts = pieces.where(F.col("word").isNotNull()).groupBy("word").agg(F.count("*").alias("cuts"), lower_next.alias("lower_next"))
    return counts.where((F.col("cuts") >= min_cuts) & (2 * F.col("lower_next") > F.col("cuts")))


def joined_sentences(pieces: DataFrame, shortened: DataFrame) -> DataFrame:
    """(id, sentence_line, sentence): pieces put together again after shortened words.

    After a shortened word a sentence ends only before an upper-case letter.
    Everything of one post stays where its pieces are: there is no shuffle but by ``id``.
    """
    known = sized_broadcast(shortened.select("word", F.lit(True).alias("shortened")))
    goes_on = F.col("shortened").isNotNull() & ~F.col("next").rlike(r"^\p{Lu}")
    in_post = Window.partitionBy("id").orderBy("pos")
    ends = pieces.join(known, "word", "left").withColumn("ends", F.when(goes_on, 0).otherwise(1))
    earlier = F.coalesce(F.sum("ends").over(in_post.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = F.array_sort(F.collect_list(F.struct("pos", F.concat("piece", F.coalesce("gap", F.lit(""))).alias("part"))))
    whole = (
        ends.withColumn("number", earlier)
        .groupBy("id", "number")
        .agg(F.trim(F.array_join(parts["part"], "")).alias("sentence"))
        .where(~F.col("sentence").rlike(PUNCTUATION_ONLY))
    )
    line = F.row_number().over(Window.partitionBy("id").orderBy("number")) - 1
    return whole.select("id", line.cast("int").alias("sentence_line"), "sentence")


def long_post_sentiment(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Sentences of long-form posts with their sentiment.

    The shortened words learned on the way are stored as table ``shortened_words``
    under ``out_dir``, for other jobs to read.
    """
    use_utc(spark)
    root = out_dir or scratch_path(spark, "long_post_sentiment")
    pieces = text_pieces(latest_delivery(read_table(spark, data_dir, "long_posts")))
    write_versioned({"shortened_words": shortened_words(pieces)}, root)
    sentences = joined_sentences(pieces, read_versioned(spark, root, "shortened_words"))
    lexicon, modifiers = (read_table(spark, data_dir, name) for name in ("lexicon", "modifiers"))
    return score(sentences, lexicon, modifiers, ["id", "sentence_line"])
