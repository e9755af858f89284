"""Repeated byte strings against brute force.  All texts are made up for the tests."""

import random
from collections import Counter

import numpy as np
import pytest

from revtally.llm import repeated_bytes
from revtally.llm.repeated_bytes import parted_suffixes, remove_repeated_bytes, suffixes_in_order

COLUMNS = "doc_id long, text string, id string, row int, kept string"


def brute_force(texts, window):
    """Per text: remaining bytes, number before, removed, removed runs."""
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i: i + window] for d in data for i in range(len(d) - window + 1))
    out = []
    for text, d in zip(texts, data):
        gone = [False] * len(d)
        for i in range(len(d) - window + 1):
            if seen[d[i: i + window]] > 1:
                gone[i: i + window] = [True] * window
        kept = None if text is None else bytes(b for b, g in zip(d, gone) if not g)
        runs = sum(g and not before for g, before in zip(gone, [False, *gone]))
        out.append((kept, len(d), sum(gone), runs))
    return out


def odd_texts():
    pick = random.Random(5)

    def prose(n):
        return "".join(pick.choices("abcdefg é日\n", k=n))

    shared, longer = prose(260), prose(900)
    return [
        None, "", "x", "a" * 700, "ab" * 300, "\x00" * 250, prose(150), shared, shared, f"{prose(90)}{shared}{prose(70)}",
        f"{shared[:230]}{prose(40)}{shared[20:]}", longer, longer[100:800] + prose(30), f"{prose(300)}{longer[500:]}{longer[:400]}",
        *[f"{prose(60)}{shared}{prose(60)}" for _ in range(12)], prose(3000),
    ]


@pytest.mark.parametrize("window,anchor,hot", [(200, 48, 1500), (200, 48, 3), (20, 6, 1500), (20, 6, 2)])
def test_removed_bytes_match_brute_force(spark, monkeypatch, window, anchor, hot):
    monkeypatch.setattr(repeated_bytes, "HOT_PLACES", hot)
    texts = odd_texts()
    docs = spark.createDataFrame([(i % 5, t, "id", i, "old") for i, t in enumerate(texts)], COLUMNS).repartition(3)
    got = remove_repeated_bytes(docs, window=window, anchor=anchor)
    assert got.columns == ["doc_id", "text", "id", "row", "kept", "n_bytes", "n_removed", "n_spans"]
    found = {r["row"]: (r.kept and bytes(r.kept) if r.kept is None else bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in got.collect()}
    assert [found[i] for i in range(len(texts))] == brute_force(texts, window)


def test_an_empty_table_gives_no_rows(spark):
    assert remove_repeated_bytes(spark.createDataFrame([], COLUMNS)).count() == 0


@pytest.mark.parametrize("depth", [5, 7, 40])
def test_suffixes_part_where_their_common_prefix_ends(depth):
    data = np.frombuffer(bytes([255]) + b"abracadabra" * 9 + b"xyzabracadaver" + bytes([255]), np.uint8)
    order = suffixes_in_order(data, depth)
    heads = [bytes(np.roll(data, -i)[:depth]) for i in order]
    assert heads == sorted(heads)
    assert parted_suffixes(data, order, depth).tolist() == [True] + [a != b for a, b in zip(heads, heads[1:])]
