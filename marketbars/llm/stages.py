"""Intermediate tables of jobs that take several passes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.session import Workspace, setting

# Spark then deletes a job's shuffle files as soon as its output is written, so a job
# of several passes needs the disk of its largest pass only.
SHUFFLE_CLEANUP = ("spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")


def stored(df: DataFrame, workspace: Workspace, name: str) -> DataFrame:
    """Write `df` to the run's shared folder and read it back.

    Later passes start from the files: they repeat none of the work, and a lost
    executor costs only its running tasks.
    """
    with setting(df.sparkSession, *SHUFFLE_CLEANUP):
        df.write.parquet(workspace.path(name))
    return df.sparkSession.read.schema(df.schema).parquet(workspace.path(name))


def most_frequent(counts: DataFrame, column: str, most: int) -> DataFrame:
    """The rows with the greatest counts (1 or more), `most` at most; rows with about equal counts stay together."""
    size = F.floor(F.log2(column) * 16)
    # A few hundred rows: sixteen sizes for each doubling of the count.
    sizes, least, total = sorted(counts.groupBy(size.alias("size")).count().collect(), reverse=True), None, 0
    for row in sizes:
        total += row["count"]
        if total > most:
            break
        least = row["size"]
    return counts.where(F.lit(False) if least is None else size >= least)
