"""Typed reads of the source tables.

A source folder holds one table per name (``<dir>/<name>.parquet`` or a
folder of CSV files). Reads select the declared columns by name and cast them,
so column order and extra columns in the files do not matter. NaN in a
floating column is read as missing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.sources.schemas import EXTRA_COLUMNS, SOURCE_SCHEMAS


def typed_column(name: str, sql_type: str) -> Column:
    """Cast a column to its declared type; NaN and non-numbers become NULL."""
    c = F.col(name)
    if sql_type == "DOUBLE":
        c = c.try_cast("double")
        return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c).alias(name)
    return c.try_cast(sql_type.lower()).alias(name)


def table_path(source_dir: str, table: str, fmt: str = "parquet") -> str:
    return f"{source_dir.rstrip('/')}/{table}.{fmt}" if fmt == "parquet" else f"{source_dir.rstrip('/')}/{table}"


def read_raw(spark: SparkSession, source_dir: str, table: str, fmt: str = "parquet") -> DataFrame:
    """Read a stored source table as it is (CSV cells all as text)."""
    path = table_path(source_dir, table, fmt)
    if fmt == "parquet":
        return spark.read.parquet(path)
    if fmt == "csv":
        return (spark.read.option("header", True).option("escape", '"')
                .option("multiLine", True).option("nanValue", "NaN").csv(path))
    raise ValueError(f"unsupported format {fmt!r}")


def load_table(spark: SparkSession, source_dir: str, table: str, columns: list[str] | None = None,
               fmt: str = "parquet") -> DataFrame:
    """Read a source table with declared types, selecting columns by name.

    ``columns`` defaults to the declared schema; any declared or known extra
    column can be requested.
    """
    declared = dict(SOURCE_SCHEMAS.get(table, []) + EXTRA_COLUMNS.get(table, []))
    wanted = columns or [n for n, _ in SOURCE_SCHEMAS[table]]
    raw = read_raw(spark, source_dir, table, fmt)
    present = set(raw.columns)
    cols = []
    for name in wanted:
        sql_type = declared.get(name)
        if name not in present:
            raise ValueError(f"column {name!r} missing from table {table!r}")
        cols.append(typed_column(name, sql_type) if sql_type else F.col(name))
    return raw.select(*cols)


def load_sources(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> dict[str, DataFrame]:
    """All six declared source tables, typed."""
    return {t: load_table(spark, source_dir, t, fmt=fmt) for t in SOURCE_SCHEMAS}
