"""Number formatting that reads back exactly.

Feed records carry polarity as the shortest decimal that reads back to the
same double, written the way the feed prints it: ``0.0``, ``-0.5``,
``0.13333333333333333``, ``1e-05``.  That is the common "shortest
round-trip" rule: fixed notation for decimal exponents -5 < e < 16,
scientific (``1e-05``, ``1.5e+16``) otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCI = r"^(-?)(\d)\.(\d+)e([+-]\d+)$"


def _let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` (keeps the plan small)."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _layout(p: Column) -> Column:
    """Python-style layout of (sign, digits, exponent) held in struct ``p``."""
    sign, digits, e = p["sign"], p["digits"], p["e"]
    n = F.length(digits)
    scientific = F.concat(
        F.substring(digits, 1, 1),
        F.when(n > 1, F.concat(F.lit("."), digits.substr(F.lit(2), n))).otherwise(F.lit("")),
        F.lit("e"),
        F.when(e < 0, F.lit("-")).otherwise(F.lit("+")),
        F.when(F.abs(e) < 10, F.lit("0")).otherwise(F.lit("")),
        F.abs(e).cast("string"),
    )
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -e - 1), digits)
    int_len = e + 1
    int_part = F.rpad(digits.substr(F.lit(1), int_len), int_len, F.lit("0"))
    frac = F.when(n > int_len, digits.substr(int_len + 1, n)).otherwise(F.lit("0"))
    fixed = F.concat(int_part, F.lit("."), frac)
    body = F.when((e <= -5) | (e >= 16), scientific).when(e < 0, small).otherwise(fixed)
    return F.concat(sign, body)


def _split(sci: Column) -> Column:
    raw = F.concat(F.regexp_extract(sci, _SCI, 2), F.regexp_extract(sci, _SCI, 3))
    stripped = F.regexp_replace(raw, "0+$", "")
    return F.struct(
        F.regexp_extract(sci, _SCI, 1).alias("sign"),
        F.when(stripped == "", F.lit("0")).otherwise(stripped).alias("digits"),
        F.regexp_extract(sci, _SCI, 4).cast("int").alias("e"),
    )


def shortest_decimal(c: Column) -> Column:
    """Shortest decimal text of a double that reads back to the same value."""

    def pick(x: Column) -> Column:
        tries = [F.format_string(f"%.{p}e", x) for p in (14, 15, 16)]
        sci = F.coalesce(*[F.when(t.try_cast("double") == x, t) for t in tries], tries[-1])
        return _let(_split(sci), _layout)

    return (
        F.when(c.isNull(), F.lit(None).cast("string"))
        .when(F.isnan(c), F.lit("nan"))
        .when(c == float("inf"), F.lit("inf"))
        .when(c == float("-inf"), F.lit("-inf"))
        .otherwise(_let(c, pick))
    )
