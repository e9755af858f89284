"""How the words of each source differ from those of other sources in the same language.

The first pass counts, exactly, in how many documents of a language each term occurs, and keeps
the terms of at least ``MIN_DOCUMENTS``.  They are put into minimal perfect hashes, one for each
shard of a language's terms, which give every kept term a slot of its own.  A shard also stores
its terms, so a word that was not kept is told apart from the kept one in its slot.  The second
pass gets the hashes by broadcast and counts each source's occurrences in dense arrays of slots.

A broadcast holds at most ``BROADCAST_TERMS`` terms.  A larger vocabulary is broadcast in parts,
and the second pass reads the documents once for each part, so memory never grows with it.

All figures are whole numbers.  A term's share in a group is
``1 + UNIT * (count + 1) // (N + V)``, with N the group's occurrences of all V kept terms; a
divergence is ``(p - q) ** 2 // q``.

Defined cases: a null text, language or source counts as an empty one; repeated rows are
documents of their own; a source without kept terms still has its rows; no documents, no rows.
"""

from __future__ import annotations

import pickle
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revtally.llm.tables import read_table, saved

MIN_DOCUMENTS = 3
TOP_TERMS = 200
UNIT = 1_000_000_000
SHARD_TERMS = 100_000
BROADCAST_TERMS = 5_000_000
# Distinct terms, and slots of all its sources, that a task holds before it passes their counts on.
HELD_TERMS = 2_000_000
HELD_SLOTS = 20_000_000
# Counts (sources times terms) that one comparison task holds.
BLOCK_COUNTS = 200_000

# A term is a run of letters A to Z and characters beyond ASCII; only A to Z are lower-cased.
_TO_TERMS = bytes(b if b >= 128 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))


def terms_of(text: str) -> list[bytes]:
    return text.encode().translate(_TO_TERMS).split()


def term_hashes(terms: list[str]) -> np.ndarray:
    return pd.util.hash_array(np.array(terms, object), categorize=False)


class PerfectHash:
    """Gives each of n terms a slot from 0 to n - 1.

    Terms whose hash no other shares in a table twice their number settle there; the others go on
    to the next, smaller table.  A slot is the number of settled places before it.
    """

    def __init__(self, levels: list[tuple[int, np.ndarray]], terms: pa.Array):
        self.levels, self.terms = levels, terms  # terms in the order of their slots

    @classmethod
    def of(cls, terms: list[str]) -> PerfectHash:
        left, levels = term_hashes(terms), []
        while len(left):
            place = cls.place(left, len(levels), 2 * len(left))
            alone = np.bincount(place.astype(np.int64), minlength=2 * len(left)) == 1
            levels.append((len(alone), np.packbits(alone)))
            left = left[~alone[place]]
            if len(levels) > 200:
                raise ValueError("two terms have the same 64-bit hash")
        every = pa.array(terms, pa.string())
        slots, _ = cls(levels, every).slots(terms)
        return cls(levels, every.take(pa.array(np.argsort(slots))))

    @staticmethod
    def place(hashes: np.ndarray, level: int, size: int) -> np.ndarray:
        mixed = (hashes ^ np.uint64(level * 0x9E3779B97F4A7C15 % (1 << 64))) * np.uint64(0xBF58476D1CE4E5B9)
        return ((mixed ^ mixed >> np.uint64(32)) * np.uint64(0x94D049BB133111EB) >> np.uint64(16)) % np.uint64(size)

    def slots(self, terms: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Each term's slot, and whether the term stored there is the same."""
        hashes = term_hashes(terms)
        slots, open_, before = np.zeros(len(terms), np.int64), np.arange(len(terms)), 0
        for level, (size, packed) in enumerate(self.levels):
            settled = np.unpackbits(packed, count=size)
            rank = np.cumsum(settled)
            place = self.place(hashes[open_], level, size)
            hit = settled[place] == 1
            slots[open_[hit]] = before + rank[place[hit]] - 1
            open_, before = open_[~hit], before + rank[-1]
        same = pc.equal(self.terms.take(pa.array(slots)), pa.array(terms, pa.string())).to_numpy(zero_copy_only=False)
        same[open_] = False
        return slots, same


def _documents(docs: DataFrame, text_col: str, lang_col: str, source_col: str) -> DataFrame:
    return docs.select(*[F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("")).alias(name)
                         for name, c in (("text", text_col), ("lang", lang_col), ("source", source_col))])


def frequent_terms(documents: DataFrame, least: int = MIN_DOCUMENTS) -> DataFrame:
    """(lang, term) of the terms that occur in at least ``least`` documents of the language."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, Counter] = {}
        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"].to_pylist()):
                counts.setdefault(lang, Counter()).update(set(terms_of(text.as_py())))
            if sum(map(len, counts.values())) > HELD_TERMS:
                yield from passed_on(counts)
                counts = {}
        yield from passed_on(counts)

    def passed_on(counts):
        for lang, terms in counts.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(terms), pa.string()), pa.array([t.decode() for t in terms], pa.string()), pa.array(terms.values(), pa.int64())],
                ["lang", "term", "n"])

    found = documents.select("text", "lang").mapInArrow(run, "lang string, term string, n long")
    return found.groupBy("lang", "term").agg(F.sum("n").alias("n")).filter(F.col("n") >= least).select("lang", "term")


def _shard_hashes(terms: DataFrame, shards: int) -> DataFrame:
    """(shard, lang, hash): a pickled perfect hash of the terms of each shard and language."""
    def build(rows: pa.Table) -> pa.Table:
        made = PerfectHash.of(rows["term"].to_pylist())
        stored = pickle.dumps((made.levels, made.terms))
        return pa.table([rows["shard"][:1], rows["lang"][:1], pa.array([stored], pa.binary())], ["shard", "lang", "hash"])

    return terms.withColumn("shard", _shard_of(shards)).groupBy("shard", "lang").applyInArrow(build, "shard int, lang string, hash binary")


def _shard_of(shards: int):
    @F.pandas_udf("int")
    def shard(terms: pd.Series) -> pd.Series:
        return pd.Series(term_hashes(terms) % np.uint64(shards)).astype("int32")

    return shard("term")


def source_counts(documents: DataFrame, terms: DataFrame) -> DataFrame:
    """(lang, source, term, n): how often each kept term of a language occurs in each of its sources."""
    total = terms.count()
    shards = max(1, -(-total // SHARD_TERMS))
    hashes, parts = saved(_shard_hashes(terms, shards), "term-hashes"), max(1, -(-total // BROADCAST_TERMS))
    counted = [_slot_counts(documents, hashes.filter(F.col("shard") % parts == part), shards) for part in range(parts)]
    every = counted[0]
    for more in counted[1:]:
        every = every.unionByName(more)
    return every.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"))


def _slot_counts(documents: DataFrame, hashes: DataFrame, shards: int) -> DataFrame:
    shared = documents.sparkSession.sparkContext.broadcast({(r.lang, r.shard): bytes(r.hash) for r in hashes.collect()})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[tuple[str, int], PerfectHash] = {}
        dense: dict[tuple[str, str, int], np.ndarray] = {}
        for batch in batches:
            words: dict[tuple[str, str], Counter] = {}
            for text, lang, source in zip(batch["text"], batch["lang"].to_pylist(), batch["source"].to_pylist()):
                words.setdefault((lang, source), Counter()).update(terms_of(text.as_py()))
            for (lang, source), counter in words.items():
                terms = [t.decode() for t in counter]
                if not terms:
                    continue
                numbers = np.fromiter(counter.values(), np.int64, len(terms))
                shard = term_hashes(terms) % np.uint64(shards)
                for s in np.unique(shard).tolist():
                    if (lang, s) not in shared.value:
                        continue
                    if (lang, s) not in known:
                        known[lang, s] = PerfectHash(*pickle.loads(shared.value[lang, s]))
                    mine = np.flatnonzero(shard == s)
                    slots, kept = known[lang, s].slots([terms[i] for i in mine])
                    if (lang, source, s) not in dense:
                        dense[lang, source, s] = np.zeros(len(known[lang, s].terms), np.int64)
                    dense[lang, source, s][slots[kept]] += numbers[mine[kept]]
                if sum(map(len, dense.values())) > HELD_SLOTS:
                    yield from passed_on(dense, known)
                    dense = {}
        yield from passed_on(dense, known)

    def passed_on(dense, known):
        for (lang, source, s), counts in dense.items():
            used = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(used), pa.string()), pa.array([source] * len(used), pa.string()),
                 known[lang, s].terms.take(pa.array(used)), pa.array(counts[used])], ["lang", "source", "term", "n"])

    return documents.mapInArrow(run, "lang string, source string, term string, n long")


def shares(counts: np.ndarray, total: np.ndarray) -> np.ndarray:
    """``1 + UNIT * (counts + 1) // total`` for whole numbers, three digits at a time, so that it fits 64 bits."""
    whole, rest = np.divmod(counts + 1, total)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, total)
        whole = whole * 1000 + digits
    return 1 + whole


def _compared(groups: pa.Table, counts: pa.Table) -> pa.Table:
    """Divergences within one block of a language's terms.

    ``groups`` has the language's sources with N and V, ``counts`` the block's occurrences.
    Gives the part of each pair's sum that this block adds, and terms that a source overuses.
    """
    groups = groups.sort_by("source")
    sources, n = groups["source"].combine_chunks(), groups["total"].to_numpy()
    v = groups["terms"][0].as_py() if len(sources) else 0
    coded = counts["term"].combine_chunks().dictionary_encode()
    table = np.zeros((len(sources), len(coded.dictionary)), np.int64)
    table[pc.index_in(counts["source"], sources).to_numpy(), coded.indices.to_numpy()] = counts["n"].to_numpy()
    p = shares(table, (n + v)[:, None]) if table.size else table
    pairs = np.zeros((len(sources), len(sources)), np.int64)
    for other in range(len(sources) if table.size else 0):
        pairs[:, other] = ((p - p[other]) ** 2 // p[other]).sum(axis=1)
    one, two = np.nonzero(~np.eye(len(sources), dtype=bool))
    q = shares(table.sum(axis=0), n.sum() + v) if table.size else table
    group, term = np.nonzero((table > 0) & (p > q)) if table.size else (one[:0], two[:0])
    values = np.concatenate([pairs[one, two], (p[group, term] - q[term]) ** 2 // q[term] if table.size else pairs[:0, 0]])
    return pa.table(
        [pa.array([groups["lang"][0].as_py()] * len(values) if len(sources) else [], pa.string()),
         sources.take(pa.array(np.concatenate([one, group]))),
         pa.array(["pair"] * len(one) + ["term"] * len(group), pa.string()),
         pa.concat_arrays([sources.take(pa.array(two)), coded.dictionary.take(pa.array(term))]),
         pa.array(values)], ["lang", "source", "part", "item", "value"])


def source_divergence(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source",
                      least: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """(lang, source, part, item, value, rank): part ``pair`` compares a source with every other
    source of its language, part ``term`` lists the terms that it uses more than the language does."""
    documents = _documents(docs, text_col, lang_col, source_col)
    terms = saved(frequent_terms(documents, least), "frequent-terms")
    counts = saved(source_counts(documents, terms), "source-terms")
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sizes = terms.groupBy("lang").agg(F.count("*").alias("terms"))
    groups = saved(
        documents.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(sizes, "lang", "left")
        .select("lang", "source", F.coalesce("total", F.lit(0)).alias("total"), F.coalesce("terms", F.lit(0)).alias("terms")), "source-groups")
    # A block holds few enough terms for the counts of all sources of a language.
    most = groups.groupBy("lang").agg((F.count("*") * F.max("terms")).alias("cells")).agg(F.max("cells")).first()[0] or 0
    blocks = max(1, -(-most // BLOCK_COUNTS))
    block = F.pmod(F.xxhash64("term"), F.lit(blocks))
    asked = groups.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).withColumn("block", F.col("block").cast("long"))
    found = saved(asked.groupBy("lang", "block").cogroup(counts.withColumn("block", block).groupBy("lang", "block")).applyInArrow(
        _compared, "lang string, source string, part string, item string, value long"), "divergences")
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    pairs = found.filter("part = 'pair'").groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    own = found.filter("part = 'term'").withColumn("rank", rank).filter(F.col("rank") <= top_terms)
    return pairs.withColumn("rank", rank).unionByName(own)


def source_divergence_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each source's divergence from the others of its language, and the terms that set it apart."""
    found = source_divergence(read_table(spark, tables_dir, "documents"))
    return found.select("lang", "source", "part", "item", "value", "rank")
