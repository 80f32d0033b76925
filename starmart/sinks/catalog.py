"""Catalog tables: typed empty tables from a spec, drops, and inserts by position.

Tables are Parquet tables of the session catalog whose files live below a location the
caller names (a database per warehouse folder), so they survive the session.  Inserts go by
column position, as ``INSERT INTO t SELECT ...`` does; an insert that replaces first
materialises the new rows, so a failure keeps the old table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.session import checkpoint_root


def create_database(spark: SparkSession, database: str, location: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")


def table_ddl(database: str, table: str, columns: dict[str, str], if_not_exists: bool) -> str:
    cols = ", ".join(f"`{c}` {t}" for c, t in columns.items())
    guard = "IF NOT EXISTS " if if_not_exists else ""
    return f"CREATE TABLE {guard}`{database}`.`{table}` ({cols}) USING parquet"


def create_tables(spark: SparkSession, database: str, tables: dict[str, dict[str, str]],
                  if_not_exists: bool = True) -> None:
    """Create every table of a profile's spec, empty and typed.  Without ``if_not_exists``
    an existing table is an error."""
    for name, columns in tables.items():
        spark.sql(table_ddl(database, name, columns, if_not_exists))


def drop_tables(spark: SparkSession, database: str, names: list[str]) -> None:
    for name in names:
        spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{name}`")


def reset_schema(spark: SparkSession, database: str, tables: dict[str, dict[str, str]]) -> None:
    """Drop the profile's tables if they exist and create them again, empty."""
    drop_tables(spark, database, list(tables))
    create_tables(spark, database, tables, if_not_exists=False)


def insert(df: DataFrame, database: str, table: str, overwrite: bool = False,
           columns: list[str] | None = None) -> None:
    """Insert the rows by position; with ``columns``, into those named columns only (the
    others take null), as an insert with a column list does."""
    target = f"`{database}`.`{table}`"
    if columns is not None:
        spark = df.sparkSession
        all_cols = spark.table(target).columns
        given = dict(zip(columns, df.columns))
        df = df.select(*[F.col(given[c]).alias(c) if c in given else F.lit(None).alias(c)
                         for c in all_cols])
    if overwrite:
        checkpoint_root(df.sparkSession)
        df = df.checkpoint(eager=True)
    df.write.insertInto(target, overwrite=overwrite)


def stored_tables(spark: SparkSession, database: str) -> list[str]:
    """Names of the database's tables (session temporary views left out)."""
    return sorted(t.name for t in spark.catalog.listTables(database) if not t.isTemporary)


def observed_tables(spark: SparkSession, database: str) -> DataFrame:
    """Tables of the database with their columns, types, positions and row counts."""
    rows = []
    for t in stored_tables(spark, database):
        count = spark.table(f"`{database}`.`{t}`").count()
        for i, c in enumerate(spark.catalog.listColumns(f"`{database}`.`{t}`")):
            rows.append((t, i + 1, c.name, c.dataType, count))
    return spark.createDataFrame(
        rows, "table_name string, position int, column_name string, data_type string, "
              "row_count bigint")
