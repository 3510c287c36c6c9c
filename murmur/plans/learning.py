"""Learned tables: word polarity from the scored feed, and sentence boundaries.

``learn_word_polarity`` fits a word table so that the lexicon rule (mean of
the lexicon words' polarities, a preceding modifier multiplying) reproduces
the scores the feed carries:

1. a scoring word makes its sentences polar, so it is seen in neutral ones
   much less often than words are on average;
2. where it is the only such word of a sentence, the score gives its polarity
   exactly.  These sentences agree and others scatter, so a word takes the
   polarity that its sentences give most often.

Sentences whose post id is divisible by 5 are held out and only used to
report the error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.functions.text import clean_text, sentence_pieces
from murmur.operators.feed import entries, parse_lines
from murmur.operators.posts import flatten, latest_delivery
from murmur.operators.sentences import score, token_pairs
from murmur.session import scratch_path, stored, use_utc
from murmur.sources.tables import new_version, read_table, sized_broadcast

HOLDOUT_MODULUS = 5
# Share of neutral sentences, against that of all words, below which a word counts as a scoring word.
RARELY_NEUTRAL = 1 / 3


def feed_examples(lines: DataFrame) -> DataFrame:
    """(tweet_id, entry_pos, sentence, label, held_out): one row per distinct feed entry."""
    e = entries(parse_lines(lines)).select("tweet_id", "entry_pos", "sentence", F.col("sentiment").alias("label"))
    e = e.dropDuplicates(["tweet_id", "entry_pos"])
    held = (F.col("tweet_id").cast("decimal(38,0)") % HOLDOUT_MODULUS) == 0
    return e.withColumn("held_out", held)


def _factor_pairs(examples: DataFrame, modifiers: DataFrame) -> DataFrame:
    pairs = token_pairs(examples, ["tweet_id", "entry_pos"], "sentence")
    mods = sized_broadcast(modifiers.select(F.col("word").alias("prev"), F.col("factor").cast("double").alias("factor")))
    return pairs.join(mods, "prev", "left").select(
        "tweet_id", "entry_pos", "word", F.coalesce("factor", F.lit(1.0)).alias("factor")
    )


def learn_table(examples: DataFrame, modifiers: DataFrame, rarely: float = RARELY_NEUTRAL) -> DataFrame:
    """(word, polarity) fitted on the training examples.

    Words need two uses in polar sentences.  Both steps count uses, which Spark
    sums up before it shuffles them, so frequent words cost no more than others.
    """
    train = examples.where(~F.col("held_out")).select("tweet_id", "entry_pos", "sentence", "label")
    uses = _factor_pairs(train, modifiers).join(train.drop("sentence"), ["tweet_id", "entry_pos"])
    # A modifier may have scaled the score; a polarity beyond 1 can't have given it.
    value = F.round(F.col("label") / F.col("factor"), 6)
    counts = uses.groupBy("word", value.alias("value")).agg(F.count("*").alias("n")).transform(stored)
    neutral = F.sum(F.when(F.col("value") == 0, F.col("n")).otherwise(0))
    by_chance = counts.agg(neutral / F.sum("n")).scalar()
    possible = (F.col("value") != 0) & (F.abs("value") <= 1)
    most = F.max_by("value", F.when(possible, F.struct("n", -F.abs("value"), "value")))
    words = counts.groupBy("word").agg(neutral.alias("neutral"), F.sum("n").alias("n"), most.alias("polarity"))
    scoring = (F.col("neutral") < rarely * by_chance * F.col("n")) | (F.col("neutral") == 0)
    return words.where(scoring & (F.col("n") - F.col("neutral") >= 2) & F.col("polarity").isNotNull()).select("word", "polarity")


def holdout_report(examples: DataFrame, table: DataFrame, modifiers: DataFrame) -> DataFrame:
    """One row: held-out mean absolute error with the table, and of predicting the training mean."""
    held = examples.where(F.col("held_out"))
    scored = score(held.select("tweet_id", "entry_pos", "sentence", "label"), table, modifiers, ["tweet_id", "entry_pos"])
    train_mean = examples.where(~F.col("held_out")).select(F.avg("label")).scalar()
    return scored.agg(
        F.avg(F.abs(F.col("sentiment") - F.col("label"))).alias("mae"),
        F.avg(F.abs(F.col("label") - train_mean)).alias("baseline_mae"),
        F.count("*").alias("held_out"),
    )


def learn_word_polarity(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Word-polarity table learned from the feed's scored sentences, saved with its held-out report."""
    use_utc(spark)
    out = new_version(out_dir or scratch_path(spark, "learn_word_polarity"))
    modifiers = read_table(spark, data_dir, "modifiers")
    examples = feed_examples(read_table(spark, data_dir, "feed_lines")).persist()
    table = learn_table(examples, modifiers)
    table.write.parquet(f"{out}/word_polarity")
    learned = spark.read.parquet(f"{out}/word_polarity")
    holdout_report(examples, learned, modifiers).write.json(f"{out}/report")
    return learned


def score_posts_learned(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Sentences of landed posts scored with the word table learned from the feed."""
    table = learn_word_polarity(spark, data_dir, out_dir)
    modifiers = read_table(spark, data_dir, "modifiers")
    posts = flatten(latest_delivery(read_table(spark, data_dir, "statuses")))
    sentences = posts.select("tweet_id", F.posexplode(sentence_pieces(clean_text(F.col("text")))).alias("sentence_line", "sentence"))
    sentences = sentences.withColumn("sentence_line", F.col("sentence_line").cast("int"))
    return score(sentences, table, modifiers, ["tweet_id", "sentence_line"])


# Sentence boundaries -------------------------------------------------------------

ABBREVIATION = r"^[\p{L}]{1,6}(\.[\p{L}]{1,6})*\.$"


def boundary_candidates(texts: DataFrame) -> DataFrame:
    """(word, lower_next) for every word ending in '.' followed by another word.

    A period followed by a lower-case word rarely ends a sentence; words that
    are mostly followed that way, are short and mostly occur with the
    period, are abbreviations (after Kiss and Strunk, 2006, in a simple form).
    """
    words = texts.select(F.split(clean_text(F.col("text")), " +", -1).alias("w"))
    pairs = words.select(
        F.explode(F.arrays_zip(F.slice("w", 1, F.greatest(F.size("w") - 1, F.lit(0))), F.slice("w", 2, F.greatest(F.size("w") - 1, F.lit(0))))).alias("p")
    )
    return pairs.select(F.col("p.0").alias("word"), F.col("p.1").alias("next")).where(
        F.col("word").rlike(ABBREVIATION)
    )


def learn_sentence_boundaries(
    spark: SparkSession, data_dir: str, min_count: int = 3, min_lower_share: float = 0.8
) -> DataFrame:
    """Words seen before a period, with the evidence that the period is not final.

    One row per period-final word seen at least ``min_count`` times:
    occurrences, the share followed by a lower-case word, the share of the
    word's uses that carry the period, and ``abbreviation`` when the
    lower-case share reaches ``min_lower_share``.  Sentence splitting can skip
    cuts after the abbreviations (:func:`split_sentences_learned`).
    """
    use_utc(spark)
    posts = latest_delivery(read_table(spark, data_dir, "statuses")).select("text")
    cands = boundary_candidates(posts).select(
        F.lower("word").alias("abbreviation"),
        (F.col("next").rlike(r"^\p{Ll}")).alias("lower_next"),
    )
    stats = cands.groupBy("abbreviation").agg(
        F.count("*").alias("occurrences"), F.avg(F.col("lower_next").cast("double")).alias("lower_next_share")
    )
    bare = posts.select(F.explode(F.split(F.lower(clean_text(F.col("text"))), " +", -1)).alias("t")).where(
        ~F.col("t").endswith(".")
    )
    bare_counts = bare.groupBy(F.concat(F.col("t"), F.lit(".")).alias("abbreviation")).agg(F.count("*").alias("without"))
    joined = stats.join(bare_counts, "abbreviation", "left").select(
        "abbreviation",
        "occurrences",
        "lower_next_share",
        (F.col("occurrences") / (F.col("occurrences") + F.coalesce("without", F.lit(0)))).alias("period_share"),
    )
    return joined.where(F.col("occurrences") >= min_count).withColumn(
        "abbreviation_like", F.col("lower_next_share") >= min_lower_share
    )


def split_sentences_learned(posts: DataFrame, abbreviations: DataFrame) -> DataFrame:
    """Sentences of posts, not cut after a learned abbreviation (joins the cut points back)."""
    pieces = posts.select("tweet_id", F.posexplode(sentence_pieces(clean_text(F.col("text")))).alias("pos", "piece"))
    last = F.lower(F.element_at(F.split(F.col("piece"), " +", -1), -1))
    marked = pieces.join(
        sized_broadcast(
            abbreviations.where(F.col("abbreviation_like")).select(F.col("abbreviation").alias("_last"), F.lit(True).alias("_abbr"))
        ),
        last == F.col("_last"),
        "left",
    )
    # A piece starts a new sentence unless the piece before it ends in an abbreviation.
    from pyspark.sql import Window

    w = Window.partitionBy("tweet_id").orderBy("pos")
    starts = F.coalesce(F.lag(F.col("_abbr").isNull(), 1).over(w), F.lit(True)).cast("int")
    grouped = marked.withColumn("sentence_line", F.sum(starts).over(w) - 1)
    return grouped.groupBy("tweet_id", "sentence_line").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("pos", "piece"))), lambda s: s["piece"]), " ").alias(
            "sentence"
        )
    )
