"""Token sequences of fixed length in training order.

Texts are tokenized, joined with an end mark after each, and cut into sequences of equal
length.  A keyed Feistel permutation gives every sequence a slot in the training order:
it permutes the numbers below a power of four, and a number beyond the last sequence is
permuted again until it falls below (cycle walking).  So the order is a function of the key,
and no table of it is kept.  Range partitions write the sequences in slot order into shards
that hold the same number of sequences of the same size.  A reader finds any slot by
arithmetic and goes on from there.

Defined cases: null and empty texts are an end mark only; the last sequence of a partition is
filled up with end marks; an empty table has no sequences.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revtally.llm.tables import read_table, saved
from revtally.session import work_path

# Split pattern that goes with the byte-level rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LENGTH = 2048  # tokens of a sequence
PER_SHARD = 4096  # sequences of a shard


def permuted(index: np.ndarray, size: int, key: int, rounds: int = 6) -> np.ndarray:
    """Where each number below ``size`` goes in a permutation of them that ``key`` picks."""
    half = np.uint64(max(1, (max(size - 1, 1).bit_length() + 1) // 2))
    mask, out = (np.uint64(1) << half) - np.uint64(1), index.astype(np.uint64)
    walking = np.ones(len(out), bool)
    while walking.any():
        left, right = out[walking] >> half, out[walking] & mask
        for i in range(rounds):
            mixed = (right + np.uint64((key * 0x9E3779B97F4A7C15 + i) % (1 << 64))) * np.uint64(0xBF58476D1CE4E5B9)
            mixed = (mixed ^ mixed >> np.uint64(31)) * np.uint64(0x94D049BB133111EB)
            left, right = right, left ^ (mixed ^ mixed >> np.uint64(29)) & mask
        out[walking] = left << half | right
        walking = out >= size
    return out.astype(np.int64)


def token_sequences(docs: DataFrame, ranks_file: str, length: int = LENGTH, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """(number, doc_ids, tokens): sequences of ``length`` little-endian token ids, numbered
    from 0 in each partition, with the ids of the documents in them.

    The end mark is the id after the last rank.  Ids have 16 bits if all fit, else 32.
    """
    with open(ranks_file, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    end = max(ranks.values()) + 1
    kind = np.dtype("<u2" if end < 1 << 16 else "<u4")
    source = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        held, ids, number = np.empty(0, kind), [], 0
        for batch in batches:
            for doc, text in zip(batch["id"].to_pylist(), batch["text"].to_pylist()):
                held = np.concatenate([held, np.array(encoding.encode_ordinary(text or "") + [end], kind)])
                ids.append(doc)
                if full := len(held) // length:
                    rows = [held[i * length: (i + 1) * length].tobytes() for i in range(full)]
                    held = held[full * length:]
                    yield batch_of(number, [ids, *[[doc]] * (full - 1)], rows)
                    number, ids = number + full, [doc] if len(held) else []
        if len(held):
            yield batch_of(number, [ids], [np.concatenate([held, np.full(length - len(held), end, kind)]).tobytes()])

    def batch_of(number, ids, rows):
        return pa.RecordBatch.from_arrays(
            [pa.array(range(number, number + len(rows)), pa.int64()), pa.array(ids, pa.list_(pa.int64())), pa.array(rows, pa.binary())],
            ["number", "doc_ids", "tokens"])

    return source.mapInArrow(run, "number long, doc_ids array<long>, tokens binary")


def in_training_order(sequences: DataFrame, key: int = 0, per_shard: int = PER_SHARD) -> DataFrame:
    """(slot, shard, position, doc_ids, tokens) of the sequences, sorted by slot in range partitions."""
    # Written once, so that the numbers stay as they are whatever happens to a task later.
    stored = saved(sequences.withColumn("part", F.spark_partition_id()), "token-sequences")
    parts = stored.groupBy("part").agg(F.count("*").alias("n"))
    size = parts.agg(F.sum("n")).first()[0] or 0
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = parts.select("part", F.coalesce(before, F.lit(0)).alias("start"))

    def slots(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for index in batches:
            yield pd.Series(permuted(index.to_numpy(), size, key))

    slots.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    slot: Column = F.pandas_udf(slots, "long")(F.col("start") + F.col("number"))
    placed = stored.join(F.broadcast(starts), "part").select(slot.alias("slot"), "doc_ids", "tokens")
    shard = F.floor(F.col("slot") / per_shard).cast("int")
    return (
        placed.withColumn("shard", shard).repartitionByRange(max(1, -(-size // per_shard)), "shard").sortWithinPartitions("shard", "slot")
        .select("slot", "shard", (F.col("slot") % per_shard).cast("int").alias("position"), "doc_ids", "tokens")
    )


def write_shards(ordered: DataFrame, path: str) -> None:
    """One folder for each shard, its sequences in slot order.

    The files are compressed, as they lie beside the stored and the shuffled copy of the same tokens.
    """
    # Spark sorts by the folder's column alone, and so drops the slots' order, unless it is part of the sort.
    ordered.sortWithinPartitions("shard", "slot").write.partitionBy("shard").option("compression", "zstd").parquet(path)


def read_from_slot(spark: SparkSession, path: str, slot: int, per_shard: int = PER_SHARD) -> DataFrame:
    """The sequences from ``slot`` on; shards before it are not opened."""
    return spark.read.parquet(path).filter((F.col("shard") >= slot // per_shard) & (F.col("slot") >= slot)).orderBy("slot")


def training_order_job(spark: SparkSession, tables_dir: str, ranks_file: str | None = None) -> DataFrame:
    """The documents as token sequences in training order, written as shards below the checkpoint
    folder and read back.

    The rank file defaults to ``byte_bpe_multi_50k.tiktoken`` in the folder that TOKENIZER_DIR names.
    """
    file = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    ordered, path = in_training_order(token_sequences(read_table(spark, tables_dir, "documents"), file)), work_path(spark, "training-shards")
    write_shards(ordered, path)
    return spark.read.schema(ordered.schema).parquet(path).select(*ordered.columns)
