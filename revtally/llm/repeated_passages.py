"""Removal of word passages that occur more than once in a corpus.

A window is ``window`` consecutive words.  Every word covered by a window whose words also
start anywhere else, in the same document or another, is removed.  Windows are found by
super-k-mer partitioning:

1. Each window is represented by its minimiser, the smallest hash among its runs of
   ``anchor`` words.  Consecutive windows with the same minimiser form a super-k-mer.
2. Only (minimiser, place) pairs are counted first.  A window cannot repeat if its minimiser
   does not, so the text of super-k-mers with a unique minimiser never travels.
3. The others travel as one packed string each to the bucket of their minimiser, where
   sorting finds equal windows; equality is decided on the words, not on hashes.
4. A minimiser found in many places is dealt over about the square root of that many
   buckets.  Each reports its distinct windows once, and those reports are compared.

Defined cases: null text has no words and stays null; texts shorter than a window lose
nothing; identical rows count as separate documents, so they remove each other's passages.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revtally.llm.tables import content_key, give_memory_back, packed_rows, read_table, unpacked_rows

WINDOW = 35
ANCHOR = 8
# A minimiser in more places than this is dealt over several buckets.
HOT_PLACES = 200
# Bytes of text that one vectorised step works on, unless a single document is longer.
BLOCK_BYTES = 4_000_000

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _ODD[0]
    return x ^ (x >> np.uint64(29))


def _word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each word's length, first eight and last eight bytes.

    It only picks minimisers, so words that share a hash cost time, not correctness.
    """
    padded = np.concatenate([np.zeros(8, np.uint8), data, np.zeros(8, np.uint8)])
    eight = np.ndarray(len(padded) - 7, "<u8", padded.data, strides=(1,))
    length = (ends - starts).astype(np.uint64)
    unused = np.uint64(8) * (np.uint64(8) - np.minimum(length, np.uint64(8)))
    first, last = eight[starts + 8] << unused, eight[ends] >> unused
    return _mixed(first * _ODD[1] ^ _mixed(last + length * _ODD[2]))


def _runs(values: np.ndarray, length: int, combine) -> np.ndarray:
    """``combine`` over every ``length`` consecutive values, by doubling."""
    size = 1
    while size < length:
        step = min(size, length - size)
        values = combine(values[: len(values) - step], values[step:], step)
        size += step
    return values


def _super_kmers(text: pa.Array, window: int, anchor: int) -> tuple[np.ndarray, ...]:
    """Document index, minimiser, first word, number of windows and places of each super-k-mer.

    It has two places if its minimiser occurs in it twice, as in periodic text, since then
    its own windows may be equal."""
    joined = pc.binary_join_element_wise(pc.fill_null(text, ""), "", "\n")
    offsets = np.frombuffer(joined.buffers()[1], np.int32)[joined.offset: joined.offset + len(joined) + 1]
    data = np.frombuffer(joined.buffers()[2], np.uint8)[offsets[0]: offsets[-1]]
    space = np.concatenate([[True], _SPACE[data]])
    edges = np.flatnonzero(space[1:] != space[:-1])
    starts, ends = edges[::2], edges[1::2]
    if len(starts) < window:
        return tuple(np.empty(0, np.int64) for _ in range(5))
    document = np.searchsorted(offsets[1:] - offsets[0], starts, side="right")
    hashes = _word_hashes(data, starts, ends)
    grams = _mixed(_runs(hashes, anchor, lambda a, b, step: a * _ODD[1] ** np.uint64(step) + b))
    minimisers = _runs(grams, window - anchor + 1, lambda a, b, step: np.minimum(a, b))
    inside = np.flatnonzero(document[: len(minimisers)] == document[window - 1:])
    if not len(inside):
        return tuple(np.empty(0, np.int64) for _ in range(5))
    value, place = minimisers[inside], document[inside]
    new = np.concatenate([[True], (value[1:] != value[:-1]) | (place[1:] != place[:-1])])
    begun = np.flatnonzero(new)
    within = np.arange(len(inside)) - np.repeat(begun, np.diff(np.append(begun, len(inside))))
    begun = np.flatnonzero(within % (window - anchor + 1) == 0)  # periodic text makes long runs
    first_word = np.searchsorted(starts, offsets[:-1] - offsets[0])
    count = np.diff(np.append(begun, len(inside)))
    left = np.concatenate([[False], (minimisers == grams[: len(minimisers)])[inside][:-1]])
    left[begun] = False  # elsewhere the minimiser leaves and yet stays the same: it occurs again
    places = 1 + np.maximum.reduceat(left, begun)
    return place[begun], value[begun].view(np.int64), inside[begun] - first_word[place[begun]], count, places


def _blocks(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """Slices of the batches with about ``BLOCK_BYTES`` of text each."""
    for batch in batches:
        size = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False))
        cuts = np.flatnonzero(np.diff(size // BLOCK_BYTES)) + 1
        for at, to in zip([0, *cuts], [*cuts, batch.num_rows]):
            if to > at:
                yield batch.slice(at, to - at)


def _places(window: int, anchor: int):
    def run(batches):
        for batch in _blocks(batches, "text"):
            document, value, start, count, places = _super_kmers(batch["text"], window, anchor)
            document = pa.array(document)
            yield pa.RecordBatch.from_arrays(
                [pa.array(value), batch["a"].take(document), batch["b"].take(document),
                 pa.array(start.astype(np.int32)), pa.array(count.astype(np.int32)), pa.array(places.astype(np.int32))],
                ["minimiser", "a", "b", "start", "n", "places"])
        give_memory_back()

    return run


def _packed(window: int):
    """The packed strings of the listed super-k-mers of each document."""
    names = ["minimiser", "part", "parts", "a", "b", "start", "n", "words"]

    def run(batches):
        for batch in _blocks(batches, "text"):
            out = [[] for _ in names]
            for text, a, b, places in zip(*(batch[c].to_pylist() for c in ("text", "a", "b", "places"))):
                words = text.encode().split()
                for p in places:
                    row = (p["minimiser"], (a ^ p["start"]) % p["parts"], p["parts"], a, b, p["start"], p["n"],
                           b" ".join(words[p["start"]: p["start"] + p["n"] + window - 1]))
                    for values, value in zip(out, row):
                        values.append(value)
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.string()]
            out[-1] = [w.decode() for w in out[-1]]
            yield pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(out, kinds)], names)
        give_memory_back()

    return run


def _equal_windows(ids: np.ndarray, at: np.ndarray, bucket: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Order of the windows that puts equal ones of a bucket together, and where a new one begins.

    ``ids`` are exact word numbers.  Windows are sorted by a hash; neighbours with equal hashes
    are compared word by word, and if any differ the sort is done again on the words.
    """
    hashes = _runs(_mixed(ids.astype(np.uint64) + _ODD[2]), window, lambda a, b, step: a * _ODD[0] ** np.uint64(step) + b)
    key = _mixed(hashes[at] ^ _mixed(bucket.astype(np.uint64)))
    order = np.argsort(key, kind="stable")
    same = np.flatnonzero(key[order][1:] == key[order][:-1])
    words = np.arange(window)
    new = np.ones(len(at), bool)
    for some in np.array_split(same, len(same) // 100_000 + 1):
        a, b = order[some], order[some + 1]
        equal = (bucket[a] == bucket[b]) & (ids[at[a][:, None] + words] == ids[at[b][:, None] + words]).all(axis=1)
        if not equal.all():
            order = np.lexsort([*ids[at[:, None] + words].T, bucket])
            rows = np.column_stack([bucket, ids[at[:, None] + words]])[order]
            return order, np.concatenate([[True], (rows[1:] != rows[:-1]).any(axis=1)])
        new[some + 1] = False
    return order, new


def _marked(batch: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """For the super-k-mers of whole buckets: which windows repeat, and reports of divided buckets."""
    n = batch["n"].to_numpy()
    words = pc.split_pattern(batch["words"], " ")
    ids = words.flatten().dictionary_encode().indices.to_numpy()
    first = np.concatenate([[0], np.cumsum(n + window - 1)[:-1]])
    owner = np.repeat(np.arange(len(n)), n)
    offset = np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n)
    value, part = batch["minimiser"].to_numpy(), batch["part"].to_numpy()
    bucket = np.cumsum(np.concatenate([[False], (value[1:] != value[:-1]) | (part[1:] != part[:-1])]))[owner]
    at = first[owner] + offset
    order, new = _equal_windows(ids, at, bucket, window)
    group = np.cumsum(new) - 1
    repeated = np.empty(len(owner), bool)
    repeated[order] = (np.bincount(group) > 1)[group]
    mask = np.bitwise_or.reduceat(repeated.astype(np.int64) << offset, np.cumsum(n) - n)

    # One report of each distinct window of a divided bucket; it names its place if it has only one.
    reports = order[new]
    reports = reports[batch["parts"].to_numpy()[owner[reports]] > 1]
    listed = words.flatten()
    text = [" ".join(listed.slice(at[i], window).to_pylist()) for i in reports]
    known = np.flatnonzero(mask)
    rows = pa.array(np.concatenate([known, owner[reports]]))
    bits = np.concatenate([mask[known], np.where(repeated[reports], 0, 1)])
    start = batch["start"].to_numpy()
    starts = np.concatenate([start[known], start[owner[reports]] + offset[reports]])
    return pa.RecordBatch.from_arrays(
        [batch["a"].take(rows), batch["b"].take(rows), pa.array(starts.astype(np.int32)), pa.array(bits),
         pa.array([None] * len(known) + text, pa.string())],
        ["a", "b", "start", "mask", "window"])


def _counted(window: int):
    """Marks repeated windows bucket by bucket; a bucket cut by a batch end is carried over."""
    def run(batches):
        rest = None
        for batch in batches:
            if rest is not None:
                batch = pa.Table.from_batches([rest, batch]).combine_chunks().to_batches()[0]
            value, part = batch["minimiser"].to_numpy(), batch["part"].to_numpy()
            cut = np.flatnonzero((value != value[-1]) | (part != part[-1]))
            cut = cut[-1] + 1 if len(cut) else 0
            if cut:
                yield _marked(batch.slice(0, cut), window)
            rest = batch.slice(cut)
        if rest is not None and rest.num_rows:
            yield _marked(rest, window)
        give_memory_back()

    return run


def _kept(window: int):
    def run(batches):
        for batch in _blocks(batches, "text"):
            kept, total, removed = [], [], []
            for text, places in zip(batch["text"].to_pylist(), batch["places"].to_pylist()):
                words = text.encode().split() if text is not None else []
                keep = np.ones(len(words), bool)
                for p in places or ():
                    for i in range(p["mask"].bit_length()):
                        if p["mask"] >> i & 1:
                            keep[p["start"] + i: p["start"] + i + window] = False
                kept.append(None if text is None else b" ".join(compress(words, keep.tolist())).decode())
                total.append(len(words))
                removed.append(len(words) - int(keep.sum()))
            yield pa.RecordBatch.from_arrays(
                [batch["row"], batch["text"], pa.array(kept, pa.string()), pa.array(total), pa.array(removed)],
                ["row", "text", "kept_text", "n_words", "n_removed"])
        give_memory_back()

    return run


def remove_repeated_passages(docs: DataFrame, text_col: str = "text", window: int = WINDOW, anchor: int = ANCHOR) -> DataFrame:
    """``docs`` with ``kept_text`` (the words that stay, joined by one space), ``n_words`` and
    ``n_removed``.  Words are the runs between ASCII white space, compared as they are."""
    if not anchor < window <= anchor + 62:
        raise ValueError("anchor must be smaller than window, by 62 at most")
    keyed = packed_rows(docs, text_col, a=content_key(docs, 1), b=content_key(docs, 2))
    places = keyed.select("a", "b", "text").mapInArrow(
        _places(window, anchor), "minimiser long, a long, b long, start int, n int, places int")
    shared = (
        places.groupBy("minimiser").agg(F.sum("places").alias("places")).filter("places > 1")
        .select("minimiser", F.when(F.col("places") > HOT_PLACES, F.ceil(F.sqrt("places"))).otherwise(1).alias("parts"))
    )
    listed = (
        places.drop("places").join(shared, "minimiser").groupBy("a", "b")
        .agg(F.collect_set(F.struct("minimiser", "parts", "start", "n")).alias("places"))
    )
    # ``row`` goes along unused: with equal columns both joins share one shuffle of the texts.
    marks = (
        keyed.join(listed, ["a", "b"]).select("row", "a", "b", "text", "places")
        .mapInArrow(_packed(window), "minimiser long, part long, parts long, a long, b long, start int, n int, words string")
        .repartition("minimiser", "part").sortWithinPartitions("minimiser", "part")
        .mapInArrow(_counted(window), "a long, b long, start int, mask long, window string")
    )
    # Reports of one window from several buckets: it repeats wherever it was met once.
    across = (
        marks.filter("window is not null").groupBy("window")
        .agg(F.count("*").alias("reports"), F.collect_list(F.when(F.col("mask") == 1, F.struct("a", "b", "start"))).alias("found"))
        .filter("reports > 1").select(F.explode("found").alias("f")).select("f.*", F.lit(1).cast("long").alias("mask"))
    )
    repeats = (
        marks.filter("window is null").drop("window").unionByName(across).groupBy("a", "b")
        .agg(F.collect_set(F.struct("start", "mask")).alias("places"))
    )
    schema = T.StructType([
        keyed.schema["row"], keyed.schema["text"], T.StructField("kept_text", T.StringType()),
        T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType()),
    ])
    kept = keyed.join(repeats, ["a", "b"], "left").select("row", "text", "places").mapInArrow(_kept(window), schema)
    return unpacked_rows(kept, docs, text_col, kept_text=F.col("kept_text"), n_words=F.col("n_words"), n_removed=F.col("n_removed"))


def repeated_passages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, how many lie in passages found elsewhere too, and a digest of the rest."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.coalesce("kept_text", F.lit("")), 256).alias("kept_sha256"))
