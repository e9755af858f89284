"""Removal of byte strings that occur more than once in a corpus, found on Burrows-Wheeler transforms.

A window is ``window`` consecutive bytes of one text.  Every byte covered by a window that also
starts anywhere else, in the same text or another, is removed.

1. A window belongs to its minimiser, the smallest hash among its runs of ``ANCHOR`` bytes.  Equal
   windows have equal minimisers, so only neighbouring windows whose minimiser occurs elsewhere
   travel, as one fragment of text, to the bucket of that minimiser.
2. A task joins the fragments of many buckets to blocks of about ``BLOCK_BYTES``, sorts their
   suffixes by the first ``window`` bytes and forms the Burrows-Wheeler transform.
3. Backward extension widens intervals of suffixes breadth first.  It meets the places where
   neighbouring suffixes part in order of their common prefix, 0, 1, 2 and so on, and stops at
   ``window``: suffixes that have not parted by then share a whole window.
4. A minimiser with more than ``HOT_PLACES`` places is dealt over about the square root of that
   many buckets.  Each reports a 128-bit hash of each distinct window once, and equal reports meet.

Defined cases: a null text has no bytes and keeps none; texts shorter than a window lose
nothing; repeated rows are texts of their own, so they remove each other; an empty table gives
no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revtally.llm.tables import packed_rows, read_table, saved, unpacked_rows

WINDOW = 200
ANCHOR = 48
HOT_PLACES = 1_500
# Suffix ranks have 21 bits, so a block must stay below 2 MiB; one bucket may go beyond this size.
BLOCK_BYTES = 250_000
# Bytes of text that one vectorised step works on, unless a single text is longer.
TEXT_BYTES = 250_000
END = 255  # no UTF-8 text holds this byte

_ODD = 0x9E3779B97F4A7C15


def _over_runs(values: np.ndarray, length: int, combine, size: int = 1) -> np.ndarray:
    """``combine`` over every ``length`` consecutive places, by doubling; each value stands for ``size`` of them."""
    while size < length:
        step = min(size, length - size)
        values = combine(values[: len(values) - step], values[step:], step)
        size += step
    return values


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = hashes * np.uint64(_ODD)
    return hashes ^ hashes >> np.uint64(31)


def _text_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of the batches with about ``TEXT_BYTES`` each, their bytes and where each text starts and ends."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        cuts = np.flatnonzero(np.diff(ends // TEXT_BYTES)) + 1
        for at, to in zip([0, *cuts], [*cuts, batch.num_rows]):
            if to > at:
                part = batch.slice(at, to - at)
                data = np.frombuffer("".join(t or "" for t in part["text"].to_pylist()).encode(), np.uint8)
                yield part, data, np.append(0, ends[at:to] - (ends[at - 1] if at else 0))


def fragments(data: np.ndarray, offsets: np.ndarray, window: int, anchor: int) -> tuple[np.ndarray, ...]:
    """Text number, minimiser, first window, number of windows and places of each run of windows
    with the same minimiser.  It has two places if the minimiser occurs twice in it, as in
    periodic text, since then its own windows may be equal."""
    if len(data) < window:
        return tuple(np.empty(0, np.int64) for _ in range(5))
    most = window - anchor + 1  # windows that can hold the same run of bytes
    size = min(anchor, 8)
    eight = np.ndarray(len(data) - size + 1, "<u8", np.append(data, np.zeros(8, np.uint8)).data, strides=(1,))
    grams = _mixed(eight << np.uint64(64 - 8 * size))
    grams = _mixed(_over_runs(grams, anchor, lambda a, b, step: a * np.uint64(pow(_ODD, step, 1 << 64)) + b, size))
    minimisers = _over_runs(grams, most, lambda a, b, step: np.minimum(a, b))
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    inside = np.flatnonzero(text[: len(minimisers)] == text[window - 1:])
    if not len(inside):
        return tuple(np.empty(0, np.int64) for _ in range(5))
    value, owner = minimisers[inside], text[inside]
    begun = np.flatnonzero(np.append(True, (value[1:] != value[:-1]) | (owner[1:] != owner[:-1])))
    length = np.diff(np.append(begun, len(inside)))
    if length.max() > most:  # periodic text: cut its long runs
        begun = np.flatnonzero((np.arange(len(inside)) - np.repeat(begun, length)) % most == 0)
    # The first byte run of a window leaves with the next one; if that has the same minimiser, it occurs again.
    again = np.append(False, value[:-1] == grams[inside[:-1]])
    again[begun] = False
    return (owner[begun], value[begun].view(np.int64), inside[begun] - offsets[owner[begun]],
            np.diff(np.append(begun, len(inside))), 1 + np.maximum.reduceat(again, begun))


def suffixes_in_order(data: np.ndarray, depth: int) -> np.ndarray:
    """Starts of the rotations of ``data``, sorted by their first ``depth`` bytes."""
    n, bits = len(data), np.uint64(21)
    if n >= 1 << 21:
        raise ValueError("a block of text is too large")
    index = np.arange(n, dtype=np.uint64)
    wrapped = np.append(data, data[np.arange(4) % n]).astype(np.uint64)
    key, known = sum(wrapped[i: i + n] << np.uint64(8 * (4 - i)) for i in range(5)), 5
    while True:
        order = np.sort(key << bits | index)
        key, order = order >> bits, (order & np.uint64((1 << 21) - 1)).astype(np.int64)
        if known >= depth:
            return order
        rank = np.empty(n, np.uint64)
        rank[order] = np.cumsum(np.append(False, key[1:] != key[:-1]))
        step = min(known, depth - known)
        key, known = rank << bits | np.roll(rank, -step), known + step


def parted_suffixes(data: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """For each place in ``order``, whether fewer than ``depth`` bytes are shared with the suffix before it.

    Level by level, every interval of suffixes with a common prefix is extended by each byte that
    stands before it.  Where an extended interval ends at a place not met yet, the suffixes there
    share just as many bytes as the level says, and only then is it extended further.
    """
    n = len(order)
    before = data[order - 1]
    by_byte = np.argsort(before, kind="stable").astype(np.int32)
    extended, later, earlier = np.empty(n, np.int32), np.full(n, n, np.int32), np.full(n, -1, np.int32)
    extended[by_byte] = np.arange(n, dtype=np.int32)
    same = before[by_byte[1:]] == before[by_byte[:-1]]
    later[by_byte[:-1][same]], earlier[by_byte[1:][same]] = by_byte[1:][same], by_byte[:-1][same]
    parted = np.zeros(n + 1, bool)
    parted[[0, n]] = True
    first, last = np.array([0], np.int32), np.array([n - 1], np.int32)
    for _ in range(depth):
        wide = last > first
        single = extended[first[~wide]]  # one suffix, one byte before it
        first, last = first[wide], last[wide]
        size = last - first + 1
        inside = np.arange(size.sum(), dtype=np.int32) + np.repeat(first - np.cumsum(size, dtype=np.int32) + size, size)
        ends = np.sort(extended[inside[later[inside] > np.repeat(last, size)]])
        starts = np.sort(extended[inside[earlier[inside] < np.repeat(first, size)]])
        starts, ends = np.append(starts, single), np.append(ends, single)
        new = ~parted[ends + 1]
        first, last = starts[new], ends[new]
        parted[last + 1] = True
        if not len(first):
            break
    return parted[:n]


def _marks(block: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Stretches of text covered by repeated windows, and reports of the divided buckets."""
    coded = block["fragment"].dictionary_encode()
    code, distinct = coded.indices.to_numpy(), coded.dictionary
    copies = np.bincount(code, minlength=len(distinct))
    data = np.frombuffer(bytes([END]).join([b"", *distinct.to_pylist(), b""]), np.uint8)
    length = pc.binary_length(distinct).to_numpy().astype(np.int64)
    begin = np.cumsum(length + 1) - length  # of each fragment in data
    n = length - window + 1
    owner = np.repeat(np.arange(len(n)), n)
    offset = np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n)
    order = suffixes_in_order(data, window)
    group = np.empty(len(data), np.int64)
    group[order] = np.cumsum(parted_suffixes(data, order, window))
    group = group[begin[owner] + offset]
    met = np.bincount(group, weights=copies[owner])[group]

    repeated = np.concatenate([[False], met > 1, [False]])
    edge = np.append(True, owner[1:] != owner[:-1])
    opens = np.flatnonzero(repeated[1:-1] & (edge | ~repeated[:-2]))
    closes = np.flatnonzero(repeated[1:-1] & (np.append(edge[1:], True) | ~repeated[2:]))
    runs = pd.DataFrame({"code": owner[opens], "from": offset[opens], "to": offset[closes] + window})
    rows = pd.DataFrame({"code": code, "id": block["id"].to_numpy(), "start": block["start"].to_numpy()})
    covered = rows.merge(runs, on="code")

    # One report of each distinct window of a divided bucket; it names its place if it was met once.
    divided = np.zeros(len(distinct), bool)
    divided[code[block["parts"].to_numpy() > 1]] = True
    mine = np.flatnonzero(divided[owner])
    mine = mine[np.unique(group[mine], return_index=True)[1]]
    whole = data.tobytes()
    hashes = [xxhash.xxh3_128_digest(whole[at: at + window]) for at in (begin[owner[mine]] + offset[mine]).tolist()]
    row = np.empty(len(distinct), np.int64)
    row[code] = np.arange(len(code))
    row, once = row[owner[mine]], met[mine] == 1
    start = rows["start"].to_numpy()[row] + offset[mine]
    return pa.RecordBatch.from_arrays(
        [pa.array(np.append(covered["id"], rows["id"].to_numpy()[row]).astype(np.int64)),
         pa.array(np.append(covered["start"] + covered["from"], start).astype(np.int32)),
         pa.array(np.append(covered["start"] + covered["to"], np.where(once, start + window, start)).astype(np.int32)),
         pa.array([None] * len(covered) + hashes, pa.binary())], ["id", "start", "stop", "window"])


def _marked(window: int):
    """Marks for whole buckets, as many at a time as fit a block; the last one waits for its rest."""
    def run(batches):
        rest = None
        for batch in batches:
            if rest is not None:
                batch = pa.Table.from_batches([rest, batch]).combine_chunks().to_batches()[0]
            size = np.cumsum(pc.binary_length(batch["fragment"]).to_numpy().astype(np.int64) + 1)
            value, part = batch["minimiser"].to_numpy(), batch["part"].to_numpy()
            # A divided bucket may be cut anywhere, since its windows are compared again by their reports.
            free = np.flatnonzero((value[1:] != value[:-1]) | (part[1:] != part[:-1]) | (batch["parts"].to_numpy()[1:] > 1)) + 1
            at = 0
            while len(free) and (size[-1] - (size[at - 1] if at else 0)) > BLOCK_BYTES:
                cut = free[min(np.searchsorted(size[free - 1], (size[at - 1] if at else 0) + BLOCK_BYTES), len(free) - 1)]
                if cut <= at:
                    break
                yield _marks(batch.slice(at, cut - at), window)
                at = cut
            rest = batch.slice(at)
        if rest is not None and rest.num_rows:
            yield _marks(rest, window)

    return run


def _without(text: str | None, spans: list | None) -> tuple[bytes | None, int, int, int]:
    """The bytes outside ``spans``, their number before, and how many and in how many runs went."""
    if text is None:
        return None, 0, 0, 0
    data, kept, at, runs = text.encode(), [], 0, 0
    for start, stop in sorted((s["start"], s["stop"]) for s in spans or ()):
        if start > at or not runs:
            kept.append(data[at:start])
            runs += 1
        at = max(at, stop)
    kept = b"".join([*kept, data[at:]])
    return kept, len(data), len(data) - len(kept), runs


def remove_repeated_bytes(docs: DataFrame, text_col: str = "text", window: int = WINDOW, anchor: int = ANCHOR) -> DataFrame:
    """``docs`` with ``kept`` (the bytes that stay), ``n_bytes``, ``n_removed`` and ``n_spans`` (removed runs)."""
    if not 0 < anchor < window:
        raise ValueError("anchor must be smaller than window")
    # Stored once, so that a row keeps its number whatever happens to a task later.
    rows = saved(packed_rows(docs, text_col, id=F.monotonically_increasing_id()), "numbered-texts")

    def places(batches):
        for batch, data, offsets in _text_blocks(batches):
            text, value, start, n, count = fragments(data, offsets, window, anchor)
            yield pa.RecordBatch.from_arrays(
                [pa.array(value), batch["id"].take(pa.array(text)), *(pa.array(x.astype(np.int32)) for x in (start, n, count))],
                ["minimiser", "id", "start", "n", "places"])

    def cut_out(batches):
        names = ["minimiser", "part", "parts", "id", "start", "fragment"]
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary()]
        for batch in batches:
            out = []
            for text, number, listed in zip(*(batch[c].to_pylist() for c in ("text", "id", "places"))):
                data = text.encode()
                out += [(p["minimiser"], (number * 31 + p["start"]) % p["parts"], p["parts"], number, p["start"],
                         data[p["start"]: p["start"] + p["n"] + window - 1]) for p in listed]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names)

    def removed(batches):
        for batch in batches:
            kept, *numbers = zip(*map(_without, batch["text"].to_pylist(), batch["spans"].to_pylist()))
            yield pa.RecordBatch.from_arrays(
                [batch["row"], batch["text"], pa.array(kept, pa.binary()), *(pa.array(x, pa.int64()) for x in numbers)],
                ["row", "text", "kept", "n_bytes", "n_removed", "n_spans"])

    found = rows.select("id", "text").mapInArrow(places, "minimiser long, id long, start int, n int, places int")
    shared = found.groupBy("minimiser").agg(F.sum("places").alias("places")).filter("places > 1").select(
        "minimiser", F.when(F.col("places") > HOT_PLACES, F.ceil(F.sqrt("places"))).otherwise(1).alias("parts"))
    listed = found.drop("places").join(shared, "minimiser").groupBy("id").agg(
        F.collect_list(F.struct("minimiser", "parts", "start", "n")).alias("places"))
    marks = (
        rows.join(listed, "id").select("row", "id", "text", "places")
        .mapInArrow(cut_out, "minimiser long, part long, parts long, id long, start int, fragment binary")
        .repartition("minimiser", "part").sortWithinPartitions("minimiser", "part")
        .mapInArrow(_marked(window), "id long, start int, stop int, window binary")
    )
    marks = saved(marks, "repeated-windows")
    # A window that several buckets report repeats, also where it was met once.
    place = F.when(F.col("stop") > F.col("start"), F.struct("id", "start", "stop"))
    across = marks.filter("window is not null").groupBy("window").agg(F.count("*").alias("reports"), F.collect_list(place).alias("places"))
    spans = (
        marks.filter("window is null").select("id", "start", "stop")
        .unionByName(across.filter("reports > 1").select(F.explode("places").alias("p")).select("p.*"))
        .groupBy("id").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    )
    schema = T.StructType([rows.schema["row"], rows.schema["text"], T.StructField("kept", T.BinaryType()),
                           *(T.StructField(c, T.LongType()) for c in ("n_bytes", "n_removed", "n_spans"))])
    kept = rows.join(spans, "id", "left").select("row", "text", "spans").mapInArrow(removed, schema)
    return unpacked_rows(kept, docs, text_col, **{c: F.col(c) for c in ("kept", "n_bytes", "n_removed", "n_spans")})


def repeated_bytes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its bytes, how many lie in strings of 200 bytes found elsewhere too, and a digest of the rest."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    digest = F.sha2(F.coalesce("kept", F.lit("").cast("binary")), 256)
    return remove_repeated_bytes(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", digest.alias("kept_sha256"))
