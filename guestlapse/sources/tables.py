"""Read the raw and batch tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from guestlapse import schemas


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table as a DataFrame, read with its declared column names and types.

    A file that lacks a declared column yields nulls for it; a column stored with
    another type fails the read.  ``check_schema`` rejects both up front.
    """
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(tables_dir, name))


def check_schema(spark: SparkSession, tables_dir: str, name: str) -> None:
    """Raise ValueError when the stored file lacks a declared column or types it differently."""
    stored = {f.name: f.dataType for f in spark.read.parquet(table_path(tables_dir, name)).schema.fields}
    problems = []
    for field in schemas.TABLES[name].fields:
        if field.name not in stored:
            problems.append(f"missing column {field.name}")
        elif stored[field.name] != field.dataType:
            problems.append(f"{field.name} is {stored[field.name].simpleString()}, not {field.dataType.simpleString()}")
    if problems:
        raise ValueError(f"{name}: " + "; ".join(problems))


class Tables:
    """Lazy access to the tables of one folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in schemas.TABLES:
            raise AttributeError(name)
        return read_table(self.spark, self.tables_dir, name)
