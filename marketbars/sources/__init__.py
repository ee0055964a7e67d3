"""Readers, writers and catalog declarations."""

from marketbars.sources.catalog import (
    read_table,
    recover_partitions,
    register_ledger,
    register_raw,
    register_refined,
    register_table,
)
from marketbars.sources.readers import read_events, read_feed, read_grid, read_quotes, read_watchlist
from marketbars.sources.sinks import write_partitioned, write_raw, write_refined

__all__ = [
    "read_events",
    "read_feed",
    "read_grid",
    "read_quotes",
    "read_table",
    "read_watchlist",
    "recover_partitions",
    "register_ledger",
    "register_raw",
    "register_refined",
    "register_table",
    "write_partitioned",
    "write_raw",
    "write_refined",
]
