"""What the operators share: reading tables, writing intermediate ones, keeping columns apart, and
returning memory when a task ends."""

from __future__ import annotations

import ctypes
import uuid

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revtally.session import checkpoint_dir


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet below the shared checkpoint folder and read back.

    Cuts the lineage in a place that outlives executors, and lets several later steps
    read only the columns they need without computing the table again.
    """
    path = f"{checkpoint_dir(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def give_memory_back() -> None:
    """Returns freed memory to the system, which allocators otherwise keep for later.

    Tasks call it when they end: their process waits for other tasks and holds what it has.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only in the GNU C library
    if trim:
        trim(0)


def packed_rows(df: DataFrame, text_col: str, **columns: Column) -> DataFrame:
    """The text, every other column in one struct ``row``, and the given columns.

    With the caller's columns inside ``row`` no name of theirs can clash with a working
    column of an operator.
    """
    others = [F.col(f"`{c}`") for c in df.columns if c != text_col]
    row = F.struct(*others) if others else F.struct(F.lit(None).cast("string").alias("_"))
    return df.select(row.alias("row"), F.col(f"`{text_col}`").cast("string").alias("text"),
                     *[c.alias(name) for name, c in columns.items()])


def unpacked_rows(df: DataFrame, like: DataFrame, text_col: str, **columns: Column) -> DataFrame:
    """The columns of ``like`` in their order, then ``columns``.

    A new column takes the place of an input column of the same name.
    """
    kept = [
        (F.col("text") if c == text_col else F.col("row").getField(c)).alias(c)
        for c in like.columns if c not in columns
    ]
    return df.select(*kept, *[c.alias(name) for name, c in columns.items()])


def content_key(df: DataFrame, seed: int) -> Column:
    """A 64-bit hash of all columns of a row (maps cannot be hashed and are left out)."""
    hashable = [F.col(f"`{f.name}`") for f in df.schema if "map<" not in f.dataType.simpleString()]
    return F.xxhash64(F.lit(seed), *hashable)
