"""Questions answered from loaded tables, erasure, and agreement of scores."""

from pyspark.sql import functions as F

from murmur.plans import answers, dashboard, erasure, feed, graph


def ranked(df):
    return [tuple(r) for r in df.orderBy("rank").collect()]


def test_answers_equal_those_from_stores_with_the_same_rows(spark, small_dir, tmp_path):
    found = answers.feed_to_answers(spark, small_dir, str(tmp_path / "out"))
    # The same rows as stored tables, which the single questions read.
    written = F.lit("2026-04-01 00:00:00").cast("timestamp").alias("written_at")
    feed.feed_sentences(spark, small_dir).select("*", written).write.parquet(str(tmp_path / "sentence_store.parquet"))
    feed.feed_tag_rows(spark, small_dir).select("*", written).write.parquet(str(tmp_path / "tag_store.parquet"))
    questions = {
        "active_users": graph.most_active_users,
        "user_tags": graph.top_tags_for_user,
        "tag_users": graph.top_users_for_tag,
        "tag_cloud": dashboard.panel_tag_cloud,
    }
    for question, job in questions.items():
        expected = ranked(job(spark, str(tmp_path)))
        assert expected and ranked(found.where(F.col("question") == question).drop("question")) == expected


def test_erased_user_is_gone_everywhere(spark, small_dir, tmp_path):
    out = str(tmp_path)
    once = erasure.erase_user(spark, small_dir, out_dir=out)
    user = erasure.DEFAULT_USER
    assert once.where(F.concat_ws(" ", "user_id", "reply_to", "mentions").rlike(rf"(^| ){user}( |$)")).isEmpty()
    assert erasure.read_versioned(spark, out, "vertices").where(F.col("userid") == user).isEmpty()
    again = erasure.erase_from_sentences(once, user)
    assert again.exceptAll(once).isEmpty() and once.exceptAll(again).isEmpty()


def test_longer_names_stay(spark):
    row = [("ann", "hi @bo, @bob and @bo_x @bo", "bo", "bob bo  bo")]  # made up for the test
    found = erasure.erase_from_sentences(spark.createDataFrame(row, "user_id string, sentence string, reply_to string, mentions string"), "bo")
    assert tuple(found.first()) == ("ann", "hi , @bob and @bo_x ", "", "bob ")


def test_scorer_agreement_counts_every_sentence(spark, small_dir):
    rows = feed.scorer_agreement(spark, small_dir).collect()
    assert sum(r["sentences"] for r in rows) == feed.feed_sentences(spark, small_dir).count()
    assert len({(r["feed_sign"], r["local_sign"]) for r in rows}) == len(rows)
    assert all(r["mean_abs_diff"] < 1e-12 for r in rows if r["feed_sign"] == r["local_sign"] == 0)
