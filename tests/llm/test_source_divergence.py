"""Divergence between sources against a plain computation.  All texts are made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from revtally.llm import source_divergence as module
from revtally.llm.source_divergence import PerfectHash, shares, source_divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
COLUMNS = "doc_id long, text string, lang string, source string, term string, n int"


def plain_divergence(rows, least=3, top=200):
    documents, counts = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]
        documents[lang or ""].update(set(terms))
        counts[lang or "", source or ""].update(terms)
    out = set()
    for lang in {lang for lang, _ in counts}:
        kept = [t for t, n in documents[lang].items() if n >= least]
        groups = {s: c for (of, s), c in counts.items() if of == lang}

        def share(counter):
            total = sum(counter[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (counter[t] + 1) // total for t in kept}

        p, q = {s: share(c) for s, c in groups.items()}, share(sum(groups.values(), Counter()))
        for s in groups:
            pairs = [(sum((p[s][t] - p[o][t]) ** 2 // p[o][t] for t in kept), o) for o in groups if o != s]
            terms = [((p[s][t] - q[t]) ** 2 // q[t], t) for t in kept if groups[s][t] > 0 and p[s][t] > q[t]]
            for part, found, last in (("pair", pairs, None), ("term", terms, top)):
                ranked = sorted(found, key=lambda x: (-x[0], x[1].encode()))[:last]
                out |= {(lang, s, part, item, value, rank) for rank, (value, item) in enumerate(ranked, 1)}
    return out


@pytest.mark.parametrize("limits", [{}, {"SHARD_TERMS": 20, "BROADCAST_TERMS": 60, "HELD_TERMS": 50, "HELD_SLOTS": 90, "BLOCK_COUNTS": 40}])
def test_divergence_matches_a_plain_computation(spark, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(module, name, value)
    pick = random.Random(8)
    words = ["".join(pick.choices("aBcdé日Ü", k=pick.randint(1, 4))) for _ in range(150)]
    rows = [(" ".join(pick.choices(words, k=60)) + "'s 1x_y", pick.choice(["en", "de", None]), pick.choice(["a", "b", "ö", None])) for _ in range(80)]
    rows += [(None, "en", "a"), ("", "fr", "a"), ("one two", "fr", "b"), ("123", "es", "only"), rows[0], rows[0]]
    docs = spark.createDataFrame([(i, *r, "extra", 1) for i, r in enumerate(rows)], COLUMNS).repartition(3)
    got = source_divergence(docs, top_terms=7).select("lang", "source", "part", "item", "value", "rank").collect()
    assert len(got) == len(set(got)) and set(map(tuple, got)) == plain_divergence(rows, top=7)


def test_an_empty_table_gives_no_rows(spark):
    assert source_divergence(spark.createDataFrame([], COLUMNS)).count() == 0


def test_every_term_has_a_slot_of_its_own_and_strangers_are_told_apart():
    terms = [f"term{i}" for i in range(5000)]
    made = PerfectHash.of(terms)
    slots, known = made.slots(terms)
    assert sorted(slots) == list(range(5000)) and known.all()
    assert not made.slots([f"other{i}" for i in range(5000)])[1].any()


def test_shares_of_counts_beyond_64_bits_of_their_product():
    counts, total = np.array([0, 5, 10**14, 10**15 - 1]), 10**15
    assert shares(counts, np.int64(total)).tolist() == [1 + 10**9 * (int(c) + 1) // total for c in counts]
