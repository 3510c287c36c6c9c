"""Declared schemas of the landed inputs and the stored tables."""

from pyspark.sql import types as T

MENTION = T.StructType([T.StructField("screen_name", T.StringType())])

STATUS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField(
            "user",
            T.StructType(
                [
                    T.StructField("screen_name", T.StringType()),
                    T.StructField("location", T.StringType()),
                ]
            ),
        ),
        T.StructField("in_reply_to_screen_name", T.StringType()),
        T.StructField(
            "entities",
            T.StructType([T.StructField("user_mentions", T.ArrayType(MENTION))]),
        ),
        T.StructField("lang", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

FEED_LINE = T.StructType(
    [
        T.StructField("value", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

SENTENCE_COLUMNS = [
    "user_id",
    "tweet_id",
    "datetime",
    "sentence_line",
    "sentence",
    "sentiment",
    "location",
    "reply_to",
    "mentions",
    "retweet",
]
SENTENCE_KEY = ["user_id", "tweet_id", "datetime", "sentence_line"]

SENTENCE_STORE = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("tweet_id", T.StringType()),
        T.StructField("datetime", T.TimestampType()),
        T.StructField("sentence_line", T.IntegerType()),
        T.StructField("sentence", T.StringType()),
        T.StructField("sentiment", T.DoubleType()),
        T.StructField("location", T.StringType()),
        T.StructField("reply_to", T.StringType()),
        T.StructField("mentions", T.StringType()),
        T.StructField("retweet", T.StringType()),
        T.StructField("written_at", T.TimestampType()),
    ]
)

TAG_COLUMNS = [
    "tag",
    "datetime",
    "userid",
    "tweetid",
    "sentence_line",
    "location",
    "sentiment",
]
TAG_KEY = ["tag", "datetime", "userid", "tweetid", "sentence_line"]

TAG_STORE = T.StructType(
    [
        T.StructField("tag", T.StringType()),
        T.StructField("datetime", T.TimestampType()),
        T.StructField("userid", T.StringType()),
        T.StructField("tweetid", T.StringType()),
        T.StructField("sentence_line", T.IntegerType()),
        T.StructField("location", T.StringType()),
        T.StructField("sentiment", T.DoubleType()),
        T.StructField("written_at", T.TimestampType()),
    ]
)

VERTEX_COLUMNS = [
    "id",
    "label",
    "userid",
    "location",
    "tweetid",
    "createdtime",
    "sentenceline",
    "sentence",
    "sentiment",
    "tagword",
]
EDGE_COLUMNS = ["src", "dst", "label", "sentiment"]
