"""Separators of the delimited feed record and helpers around them.

A record is ``id, screen name, sentences, location, time, reply-to,
mentions`` joined by FIELD_SEP with a trailing FIELD_SEP (8 fields, the
last empty).  The sentences field is ``sentence SCORE_SEP polarity``
entries joined by SENT_SEP.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# The three separators of the feed record format.
FIELD_SEP = "~|,~"
SENT_SEP = "@@^%"
SCORE_SEP = "@@^^"

FIELD_COUNT = 8


def literal_pattern(sep: str) -> str:
    """Regex that matches ``sep`` literally (Spark's split takes a regex)."""
    return re.escape(sep)


def split_literal(c: Column, sep: str) -> Column:
    return F.split(c, literal_pattern(sep), -1)


def strip_separators(c: Column) -> Column:
    """Remove the three separators, newlines and carriage returns until none is left.

    What is left around a removed separator may form another one.
    """
    pattern = "|".join(literal_pattern(s) for s in (FIELD_SEP, SENT_SEP, SCORE_SEP)) + r"|\n|\r"
    once = F.regexp_replace(c, pattern, "")
    # Each pass takes at least four characters, as line ends are gone after the first.
    passes = F.sequence(F.lit(0), F.char_length(once).cast("int"), F.lit(4))
    return F.when(once.rlike(pattern), F.aggregate(passes, once, lambda text, _: F.regexp_replace(text, pattern, ""))).otherwise(once)
