"""External Parquet tables in the session catalog."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from marketbars.schema import LEDGER, RAW_BARS, REFINED_BARS, ddl


def register_table(
    spark: SparkSession,
    name: str,
    path: str,
    schema: T.StructType,
    partition_by: Sequence[str],
    if_not_exists: bool = True,
) -> None:
    """Declare an external Snappy Parquet table over `path`.

    Partition columns go last, as the file layout stores them.
    """
    data_cols = [f for f in schema.fields if f.name not in partition_by]
    part_cols = [schema[c] for c in partition_by]
    columns = ddl(T.StructType(data_cols + part_cols))
    exists = "IF NOT EXISTS " if if_not_exists else ""
    parts = f"PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_by)}) " if partition_by else ""
    spark.sql(
        f"CREATE TABLE {exists}{name} ({columns}) USING parquet "
        f"OPTIONS (compression 'snappy') {parts}LOCATION '{path}'"
    )


def register_raw(spark: SparkSession, name: str, path: str) -> None:
    """The raw bar table, partitioned by day; declared only if absent."""
    register_table(spark, name, path, RAW_BARS, ("day_key",), if_not_exists=True)


def register_refined(
    spark: SparkSession,
    name: str,
    path: str,
    partition_by: Sequence[str] = ("day_key", "symbol"),
    if_not_exists: bool = False,
) -> None:
    """The refined table: 12 data columns and the partition columns.

    Declaring it twice is an error unless `if_not_exists` is set.
    """
    register_table(spark, name, path, REFINED_BARS, tuple(partition_by), if_not_exists=if_not_exists)


def register_ledger(spark: SparkSession, name: str, path: str) -> None:
    register_table(spark, name, path, LEDGER, ("run_id",), if_not_exists=True)


def recover_partitions(spark: SparkSession, name: str) -> None:
    """Make partition directories written since the last call visible to queries."""
    spark.catalog.recoverPartitions(name)


def add_partitions(spark: SparkSession, name: str, column: str, values: Iterable[str]) -> None:
    """Make the named partitions visible, without listing the table's other folders."""
    specs = " ".join(f"PARTITION (`{column}` = '{value}')" for value in values)
    if specs:
        spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {specs}")


def read_table(spark: SparkSession, name: str, database: str | None = None) -> DataFrame:
    """A whole table by (database and) name, through the catalog."""
    return spark.table(f"{database}.{name}" if database else name)
