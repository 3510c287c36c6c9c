"""Dashboard search: field predicates and the time window.

A search is one field (``tag``, ``location`` or ``userid``), a mode and its
values, always ANDed with the window ``[H - 24 h, H + 1 h]`` (both ends
inclusive), where H is ``now`` truncated to the hour.  Fields match as whole
values: ``location = 'uk'`` does not match ``'london, uk'``.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from murmur.operators.posts import wildcard_to_like

FIELDS = ("tag", "location", "userid")
MODES = ("all", "exists", "term", "any", "wildcard")

# Default dashboard window: 24 hours back and 1 hour ahead of the current hour.
WINDOW_BACK = _dt.timedelta(hours=24)
WINDOW_AHEAD = _dt.timedelta(hours=1)


def to_utc(t: _dt.datetime) -> _dt.datetime:
    if t.tzinfo is None:
        return t.replace(tzinfo=_dt.timezone.utc)
    return t.astimezone(_dt.timezone.utc)


@dataclass(frozen=True)
class Window:
    """The dashboard's time window, computed from ``now`` (a parameter, not the clock)."""

    start: _dt.datetime
    end: _dt.datetime

    @classmethod
    def around(cls, now: _dt.datetime, back: _dt.timedelta = WINDOW_BACK, ahead: _dt.timedelta = WINDOW_AHEAD):
        h = to_utc(now).replace(minute=0, second=0, microsecond=0)
        return cls(h - back, h + ahead)

    def contains(self, c: Column) -> Column:
        return c.between(F.lit(self.start), F.lit(self.end))


# Histogram bucket widths the dashboard offers, narrowest first.
BUCKET_PRESETS = [
    _dt.timedelta(seconds=1),
    _dt.timedelta(minutes=1),
    _dt.timedelta(minutes=5),
    _dt.timedelta(minutes=10),
    _dt.timedelta(minutes=30),
    _dt.timedelta(hours=1),
    _dt.timedelta(hours=3),
    _dt.timedelta(hours=12),
    _dt.timedelta(days=1),
    _dt.timedelta(weeks=1),
    _dt.timedelta(days=30),
    _dt.timedelta(days=365),
]


def bucket_width(window: Window, resolution: int = 100) -> _dt.timedelta:
    """The widest preset no wider than the window span / ``resolution`` (about that many buckets)."""
    target = (window.end - window.start) / resolution
    fitting = [w for w in BUCKET_PRESETS if w <= target]
    return fitting[-1] if fitting else BUCKET_PRESETS[0]


def predicate(field: str = "tag", mode: str = "all", values: Sequence[str] | str | None = None) -> Column:
    """Column predicate of one search.

    all: every row; exists: a non-null field; term: equal to the value;
    any: equal to one of the values; wildcard: '*' any run, '?' one
    character, everything else literal.
    """
    if field not in FIELDS:
        raise ValueError(f"unknown search field {field!r}")
    if isinstance(values, str):
        values = [values]
    values = list(values or [])
    c = F.col(field)
    if mode == "all":
        return F.lit(True)
    if mode == "exists":
        return c.isNotNull()
    if mode == "term":
        return c == F.lit(values[0])
    if mode == "any":
        return c.isin(values)
    if mode == "wildcard":
        return c.like(wildcard_to_like(values[0]))
    raise ValueError(f"unknown search mode {mode!r}")
