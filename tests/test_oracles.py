"""Every query with reference SQL returns exactly the rows DuckDB computes from the same tables."""

from __future__ import annotations

import importlib
import os
from pathlib import Path

import pytest

from tests.conftest import data_root, duck, rows_of_duck, rows_of_spark, same_rows

SQL_DIR = Path(__file__).resolve().parent.parent / "murmur" / "plans" / "sql"
MODULES = [
    "murmur.plans.stores",
    "murmur.plans.posts",
    "murmur.plans.feed",
    "murmur.plans.dashboard",
    "murmur.plans.graph",
    "murmur.plans.analytics",
    "murmur.plans.approx",
    "murmur.plans.network",
    "murmur.plans.history",
    "murmur.plans.people",
    "murmur.plans.erasure",
    "murmur.streaming.ingest",
    "murmur.streaming.live",
    "murmur.streaming.dashboard",
]


def job(name: str):
    for m in MODULES:
        mod = importlib.import_module(m)
        if hasattr(mod, name):
            return getattr(mod, name)
    raise LookupError(name)


CASES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_matches_reference_sql(spark, name, folder):
    data_dir = os.path.join(data_root(), folder)
    df = job(name)(spark, data_dir)
    expected = rows_of_duck(duck(data_dir), (SQL_DIR / f"{name}.sql").read_text())
    got = rows_of_spark(df)
    assert len(got) == len(expected)
    assert same_rows(got, expected), next((a, b) for a, b in zip(got, expected) if not same_rows([a], [b]))
