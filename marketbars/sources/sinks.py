"""Partitioned Parquet writers.

`replace` overwrites only the partitions present in the data written (dynamic
partition overwrite), so a rerun for a day replaces that day and leaves the
others; `append` adds files. Rows of one partition are brought together before
writing, so it gets few files; Spark splits a large one over several tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from marketbars.session import Workspace, setting

# Upper bound on rows per output file; a very large partition is split into
# several files of this size instead of one huge file.
MAX_RECORDS_PER_FILE = 5_000_000
# Writing many small folders takes time, not bytes: tasks are merged only below this
# size, so that a small table with many days still uses every core.
LEAST_TASK_BYTES = ("spark.sql.adaptive.coalescePartitions.minPartitionSize", "32k")


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str],
    mode: str = "replace",
    gather: bool = True,
) -> None:
    """Write `df` in folders by `partition_by`.

    `gather=False` writes the rows where they are. Use it when they all belong to one
    partition (bringing those together would leave the whole output to one task), or when
    each partition's rows are together already.
    """
    if mode not in ("replace", "append"):
        raise ValueError(f"mode must be 'replace' or 'append', not {mode!r}")
    if gather:
        tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        df = df.hint("rebalance", tasks, partition_by[0])
    writer = df.write.option("maxRecordsPerFile", MAX_RECORDS_PER_FILE).partitionBy(*partition_by)
    if mode == "replace":
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    else:
        writer = writer.mode("append")
    with setting(df.sparkSession, *LEAST_TASK_BYTES):
        writer.parquet(path)


def write_raw(df: DataFrame, path: str, mode: str = "replace", gather: bool = True) -> None:
    """Raw bars as Parquet, a directory per day."""
    write_partitioned(df, path, ("day_key",), mode, gather)


def write_refined(df: DataFrame, path: str, partition_by: Sequence[str] = ("day_key",), mode: str = "replace") -> None:
    """Refined bars as Parquet, a directory per day; a rerun replaces whole days.

    With ("day_key", "symbol") there is a small directory per bar, and a rerun
    replaces only the symbols written: see `plans.storage.store_refined_bars`.
    """
    write_partitioned(df, path, partition_by, mode)


def stored(df: DataFrame, ws: Workspace, name: str) -> DataFrame:
    """Write an intermediate table to the run's folder and read it back, so that later steps don't repeat its work."""
    df.write.parquet(ws.path(name))
    return df.sparkSession.read.schema(df.schema).parquet(ws.path(name))
