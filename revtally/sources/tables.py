"""Parquet tables read with declared schemas."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from revtally import schemas


class SchemaMismatch(ValueError):
    """Raised when stored files do not carry the declared columns and types."""


def check_schema(found: T.StructType, declared: T.StructType, where: str) -> None:
    """Fail unless every declared column is present with the declared type."""
    have = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in have:
            problems.append(f"missing column {field.name}")
        elif have[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {have[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{where}: " + "; ".join(problems))


def check_files(spark: SparkSession, files: list[str], declared: T.StructType) -> None:
    """Fail unless each of the Parquet files has the declared columns and types."""
    def check(file: str) -> None:
        check_schema(spark.read.parquet(unquote(file)).schema, declared, file)

    with ThreadPoolExecutor(16) as pool:
        list(pool.map(check, files))


def read_parquet(spark: SparkSession, path: str, schema: T.StructType, strict: bool = False) -> DataFrame:
    """Read Parquet under a declared schema.

    With ``strict`` the schema in every file's footer is compared first, so one file of
    another schema fails the job instead of yielding null columns.
    """
    df = spark.read.schema(schema).parquet(path)
    if strict:
        check_files(spark, df.inputFiles(), schema)
    return df


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def load_table(spark: SparkSession, tables_dir: str, name: str, strict: bool = False) -> DataFrame:
    """One of the project's tables (reviews, reviewers, addons, reviewer_updates,
    report_dates) from ``tables_dir/<name>.parquet``."""
    return read_parquet(spark, table_path(tables_dir, name), schemas.TABLES[name], strict)


def load_tables(spark: SparkSession, tables_dir: str, *names: str, strict: bool = False) -> dict[str, DataFrame]:
    return {n: load_table(spark, tables_dir, n, strict) for n in names}
