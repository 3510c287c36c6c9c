"""Text cleaning, sentence cutting, word tokens and keyword pieces.

The order the pipeline applies them in matters: clean -> cut into
sentences -> score on the original words -> lower-case -> delete
non-ASCII -> split into keyword pieces -> strip trailing punctuation ->
filter.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words dropped from keyword pieces even when long enough.
TAG_STOP_WORDS = ["this", "that", "than", "about", "from"]

# Trailing characters stripped from each keyword piece.
TAG_TRAILING_PUNCTUATION = "?:!.,;"

# A word token: a maximal run of Unicode letters, digits and apostrophes.
WORD_TOKEN = r"[\p{L}\p{N}']+"

# A sentence ends at a run of spaces that directly follows . ! or ?
SENTENCE_BREAK = r"(?<=[.!?]) +"

# A piece made only of sentence punctuation and spaces is not a sentence.
PUNCTUATION_ONLY = r"^[.!? ]*$"


def ascii_only(c: Column) -> Column:
    """Delete every non-ASCII character (``café`` -> ``caf``)."""
    return F.regexp_replace(c, r"[^\x00-\x7F]", "")


def normalise_name(c: Column) -> Column:
    """Lower-case, then delete non-ASCII; no trimming."""
    return ascii_only(F.lower(c))


def clean_text(c: Column) -> Column:
    """Newline becomes '. '; carriage return, '|' and '"' are deleted."""
    return F.translate(F.replace(c, F.lit("\n"), F.lit(". ")), '\r|"', "")


def sentence_pieces(text: Column) -> Column:
    """Array of sentences of one cleaned text, in order.

    Cuts at every run of spaces that follows '.', '!' or '?', trims spaces
    from both ends and drops pieces made only of those marks and spaces.
    """
    parts = F.split(text, SENTENCE_BREAK, -1)
    trimmed = F.transform(parts, lambda p: F.trim(p))
    return F.filter(trimmed, lambda p: ~p.rlike(PUNCTUATION_ONLY))


def word_tokens(c: Column) -> Column:
    """Word tokens of the lower-cased text; '#tag' gives 'tag'."""
    return F.regexp_extract_all(F.lower(c), F.lit(WORD_TOKEN), 0)


def keyword_pieces(sentence: Column) -> Column:
    """Distinct keyword pieces of one stored sentence.

    Splits on single spaces, strips trailing ``?:!.,;`` from each piece,
    keeps pieces longer than three characters that do not start with
    'http' and are not stop words.
    """
    pieces = F.transform(
        F.split(sentence, " ", -1),
        lambda p: F.rtrim(p, F.lit(TAG_TRAILING_PUNCTUATION)),
    )
    kept = F.filter(
        pieces,
        lambda p: (F.length(p) > 3)
        & ~p.startswith("http")
        & ~p.isin(*TAG_STOP_WORDS),
    )
    return F.array_distinct(kept)
