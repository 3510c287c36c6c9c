"""Column expressions shared by the jobs (all JVM-side, no Python UDFs)."""

from murmur.functions.numbers import shortest_decimal
from murmur.functions.records import (
    FIELD_SEP,
    SCORE_SEP,
    SENT_SEP,
    strip_separators,
)
from murmur.functions.text import (
    TAG_STOP_WORDS,
    ascii_only,
    clean_text,
    keyword_pieces,
    normalise_name,
    sentence_pieces,
    word_tokens,
)
from murmur.functions.time import hour_of, utc_time_text

__all__ = [
    "FIELD_SEP",
    "SCORE_SEP",
    "SENT_SEP",
    "TAG_STOP_WORDS",
    "ascii_only",
    "clean_text",
    "hour_of",
    "keyword_pieces",
    "normalise_name",
    "sentence_pieces",
    "shortest_decimal",
    "strip_separators",
    "utc_time_text",
    "word_tokens",
]
