"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; bit i is set if it is set in over half the hashes of the text's
word shingles.  Documents are linked if their fingerprints differ in ``max_bits`` bits or
fewer, and groups are what links connect.

Links are found with an inverted index on the eight bytes of a fingerprint and their
positions.  Fingerprints that differ in at most k bits share at least 8 - k positional bytes.
Lists for single bytes would each hold 1/256 of the corpus, and tallying them would compare
nearly all pairs.  So the tally is part of the key: there is one list for every choice of
8 - k positions, and two fingerprints meet in one exactly if their tally reaches the minimum.
For two bits a list holds at most 65,536 different fingerprints whatever the corpus, because
only two bytes are free in it.  Each list is verified on the bits and reported as stars,
not as pairs.

Defined cases: null texts and texts without words have fingerprint zero and are linked like
others; a null id never becomes a group's id unless all its ids are null.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revtally.llm.components import connected_components
from revtally.llm.tables import give_memory_back, read_table, saved

SHINGLE = 3
MAX_BITS = 2
SEED = 42
# Shingles whose bits are counted at a time, so that a long text needs no more memory.
STEP = 50_000


def text_fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """Signed 64-bit SimHash of the lower-cased (A-Z) words between ASCII white space."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    total, counts = max(1, len(words) - shingle + 1), np.zeros(64, np.int64)
    for at in range(0, total, STEP):
        part = words[at: at + STEP + shingle - 1]
        parts = zip(*(part[i:] for i in range(shingle))) if len(words) > shingle else [words]
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), SEED) for s in parts], np.uint64)
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > total, bitorder="little").view(np.int64)[0])


def fingerprint(text: Column, shingle: int = SHINGLE) -> Column:
    def of_batches(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([text_fingerprint(t, shingle) for t in texts], dtype="int64")
        give_memory_back()

    of_batches.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return F.pandas_udf(of_batches, "long")(text)


def _star_edges(members: list[int], max_bits: int) -> list[tuple[int, int]]:
    """Edges that connect the members of an index list as their links do."""
    values = np.array(members, np.int64)
    values.sort()
    varying = int(np.bitwise_or.reduce(values ^ values[0]))
    bits = [1 << i for i in range(64) if varying >> i & 1]
    if len(values) <= 64:
        near = np.bitwise_count(values[:, None] ^ values) <= max_bits
        links = [np.nonzero(near)]
    else:  # look every neighbour up instead of comparing all pairs
        links = []
        for flips in (f for k in range(1, max_bits + 1) for f in combinations(bits, k)):
            other = values ^ np.array(sum(flips), np.uint64).astype(np.int64)
            at = np.searchsorted(values, other).clip(0, len(values) - 1)
            links.append((np.flatnonzero(values[at] == other), at[values[at] == other]))
    root = np.arange(len(values))
    while True:
        new = root.copy()
        for a, b in links:
            np.minimum.at(new, a, root[b])
        new = new[new]
        if (new == root).all():
            return [(int(v), int(values[r])) for v, r in zip(values, root) if values[r] != v]
        root = new


def _index_keys(value: Column, max_bits: int) -> Column:
    """One key for each choice of ``8 - max_bits`` of the eight positions."""
    keys = []
    for number, free in enumerate(combinations(range(8), max_bits)):
        fixed = reduce(lambda mask, i: mask & ~(0xFF << 8 * i), free, 0xFFFFFFFFFFFFFFFF)
        fixed = fixed - (1 << 64) if fixed >> 63 else fixed
        keys.append(F.struct(F.lit(number).alias("positions"), value.bitwiseAND(F.lit(fixed)).alias("bytes")))
    return F.explode(F.array(*keys))


def link_fingerprints(marked: DataFrame, id_col: str = "doc_id", max_bits: int = MAX_BITS) -> DataFrame:
    """(fingerprint, root, component_id) for each different value of ``marked.fingerprint``.

    ``root`` is one fingerprint of the group, ``component_id`` the smallest id of all documents
    that links connect.
    """
    nodes = saved(marked.groupBy("fingerprint").agg(F.min(F.col(f"`{id_col}`")).alias("first_id")), "fingerprints")

    def stars(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            edges = [e for members in batch["members"] for e in _star_edges(members, max_bits)]
            yield pd.DataFrame(sorted(set(edges)), columns=["u", "v"], dtype="int64")
        give_memory_back()

    edges = (
        nodes.select("fingerprint", _index_keys(F.col("fingerprint"), max_bits).alias("key"))
        .groupBy("key").agg(F.collect_list("fingerprint").alias("members")).filter(F.size("members") > 1)
        .select("members").mapInPandas(stars, "u long, v long").distinct()
    )
    roots = connected_components(edges)
    rooted = nodes.join(roots, nodes.fingerprint == roots.node, "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return rooted.join(smallest, "root").select("fingerprint", "root", "component_id")


def near_duplicate_groups(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id",
                          shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per row of ``docs``: its id, ``fingerprint`` (a long) and ``component_id``."""
    marked = saved(docs.select(F.col(f"`{id_col}`"), fingerprint(F.col(f"`{text_col}`"), shingle).alias("fingerprint")), "simhash")
    return marked.join(link_fingerprints(marked, id_col, max_bits), "fingerprint").select(f"`{id_col}`", "fingerprint", "component_id")


def keep_one_of_each_group(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id",
                           shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: the smallest id, nulls last."""
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    marked = saved(docs.select(row, F.col(f"`{id_col}`").alias("id"), F.monotonically_increasing_id().alias("place"),
                               fingerprint(F.col(f"`{text_col}`"), shingle).alias("fingerprint")), "simhash-rows")
    groups = link_fingerprints(marked.select("id", "fingerprint"), "id", max_bits)
    first = marked.select("id", "place", "fingerprint").join(groups, "fingerprint").groupBy("root").agg(
        F.min(F.struct(F.col("id").isNull(), "id", "place")).getField("place").alias("place"))
    return marked.join(first.select("place"), "place", "left_semi").select("row.*")


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its fingerprint in hexadecimal and the smallest id of its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
