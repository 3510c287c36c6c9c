"""Readers and writers for landed inputs and stored tables."""

from murmur.sources.tables import (
    read_lines_stream,
    read_statuses,
    read_statuses_stream,
    read_table,
    read_versioned,
    sized_broadcast,
    write_versioned,
)

__all__ = [
    "read_lines_stream",
    "read_statuses",
    "read_statuses_stream",
    "read_table",
    "read_versioned",
    "sized_broadcast",
    "write_versioned",
]
