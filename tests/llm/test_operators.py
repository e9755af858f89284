"""The training-data operators against brute force, round trips and planted cases.

All texts are made up for the tests.
"""

import os
import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers, trainers

from revtally.llm.approximation_files import top_products
from revtally.llm.bpe import ChunkEncoder, encode_documents
from revtally.llm.language_id import FEATURES, fit_language_model, identify_languages, packed_counts, text_counts, unpacked_counts
from revtally.llm.license_scan import find_notices, scan_licenses, template_index
from revtally.llm.license_templates import TEMPLATES
from revtally.llm.mixing import mix_sources
from revtally.llm.multi_index import nearest_vectors
from revtally.llm.repeated_passages import remove_repeated_passages
from revtally.llm.simhash import keep_one_of_each_group, near_duplicate_groups, text_fingerprint
from revtally.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity, toxic_passages, toxic_spans
from revtally.llm.training_order import in_training_order, permuted, read_from_slot, token_sequences, write_shards

random.seed(7)
WORDS = ["".join(random.choices("abcdefgh", k=random.randint(1, 9))) for _ in range(400)]
DOCS = "doc_id long, text string, lang string, source string, n_chars int, start string, row int"


def prose(n):
    return " ".join(random.choices(WORDS, k=n))


SHARED = prose(40)
TEXTS = [
    None, "", "  \n", "!!! 123", "x", prose(10), prose(200), f"{prose(30)} {SHARED}\n{prose(5)}", f"{SHARED} {prose(50)}",
    "word " * 120, "a b c " * 60, *[f"{SHARED} {prose(60)}"] * 3, "É é  don't\x1cI'LL <|endoftext|> 日本語 🎉", prose(3000),
]


def table(spark, texts=TEXTS):
    """Documents with odd ids, sources and column names that operators use themselves."""
    rows = [(None if i == 4 else i, t, None, None if i % 5 == 0 else f"s{i % 2}", None, "kept", i) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[7]], DOCS)


def test_repeated_passages_match_brute_force(spark):
    for window, anchor in ((35, 8), (4, 2)):
        docs = table(spark)
        got = remove_repeated_passages(docs, window=window, anchor=anchor).collect()
        words = [(r.text or "").encode().split() for r in docs.collect()]
        seen = Counter(tuple(w[i: i + window]) for w in words for i in range(len(w) - window + 1))
        want = []
        for r, w in zip(docs.collect(), words):
            keep = [True] * len(w)
            for i in range(len(w) - window + 1):
                if seen[tuple(w[i: i + window])] > 1:
                    keep[i: i + window] = [False] * window
            text = None if r.text is None else b" ".join(x for x, k in zip(w, keep) if k).decode()
            want.append((*r, text, len(w), len(w) - sum(keep)))
        assert Counter(map(tuple, got)) == Counter(want)


def test_a_passage_in_very_many_texts_is_found_everywhere(spark):
    texts = [f"{prose(20)} {SHARED} {prose(20)}" for _ in range(700)]
    got = remove_repeated_passages(table(spark, texts)).filter("doc_id != 7 or doc_id is null").collect()
    assert all(r.n_removed >= 40 and SHARED not in r.kept_text for r in got)
    assert sum(r.n_removed for r in got) < 700 * 45


def test_near_duplicates_match_brute_force(spark):
    long = prose(500).split()
    near = [" ".join([*long[:i], "changed", *long[i + 1:]]) for i in range(0, 500, 7)]
    docs = table(spark, TEXTS + near)
    rows = docs.collect()
    prints = [text_fingerprint(r.text) for r in rows]
    group = list(range(len(rows)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if ((a ^ b) & (1 << 64) - 1).bit_count() <= 2 and group[j] < group[i]:
                    group[i], changed = group[j], True
    smallest = {g: min((r.doc_id for r, h in zip(rows, group) if h == g and r.doc_id is not None), default=None) for g in group}
    want = Counter((r.doc_id, p, smallest[g]) for r, p, g in zip(rows, prints, group))
    assert Counter(map(tuple, near_duplicate_groups(docs).collect())) == want
    kept = keep_one_of_each_group(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(group))


def test_chunks_and_words_used_again_give_the_tokenizers_ids():
    """Made-up texts of letters that change with their neighbours, marks and kinds of white space."""
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pick = random.Random(3)
    parts = ["a", "\u03a3", "word", " ", " ", "\n", "\t", "\x1c", "\x85", "\u00a0", "\u0301", "\u1100", "\u1161", "'s", "<|end", "oftext|>", "1", "!!"]
    texts = ["".join(pick.choices(parts, k=k)) for k in [0, 1, 5, 40, 3000] * 40]
    encoder = ChunkEncoder(tokenizer)
    for text, (ids, decoded) in zip(texts * 2, encoder.run(texts) + encoder.run(texts)):
        expected = tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, np.uint32).tolist() == expected
        assert decoded == tokenizer.decode(expected, skip_special_tokens=False)


def test_a_word_is_encoded_once_whatever_mark_follows_it():
    encoder = ChunkEncoder(Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))
    encoder.run(["one word, two (words)."])
    known = set(encoder.words)
    encoder.run(["one word. two word, two word!"])
    assert set(encoder.words) - known == {b".", b"!"}


def test_words_stay_whole_for_tokenizers_that_join_marks_to_them():
    tokenizer = Tokenizer(models.BPE())
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    tokenizer.train_from_iterator(["a on, on, no. no. a"] * 3, trainers.BpeTrainer(show_progress=False))
    text = "no, on. on, a no."
    assert np.frombuffer(ChunkEncoder(tokenizer).run([text])[0][0], np.uint32).tolist() == tokenizer.encode(text).ids


def test_encoding_is_the_tokenizers(spark):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(file)
    for r in encode_documents(table(spark), file).collect():
        ids = tokenizer.encode(r.text or "", add_special_tokens=False).ids
        assert (r.token_ids, r.decoded) == (ids, tokenizer.decode(ids, skip_special_tokens=False))


def test_mixing_reaches_the_weights_and_repeats_its_draws(spark):
    docs = spark.range(6000).select(
        F.col("id").alias("doc_id"), F.lit("0123456789").alias("text"),
        F.when(F.col("id") < 5000, "large").when(F.col("id") < 5900, "small").alias("source"), F.lit(9).alias("copy"))
    weights = spark.createDataFrame([("large", 1.0), ("small", 2.0), (None, 1.0), ("absent", 5.0)], "source string, weight double")
    mixed = mix_sources(docs, weights)
    share = {r.source: r["count"] / mixed.count() for r in mixed.groupBy("source").count().collect()}
    assert share["large"] == pytest.approx(0.25, abs=0.03) and share["small"] == pytest.approx(0.5, abs=0.03)
    assert share[None] == pytest.approx(0.25, abs=0.03)
    assert Counter(map(tuple, mixed.collect())) == Counter(map(tuple, mix_sources(docs, weights).collect()))
    assert mix_sources(table(spark)).columns[:-1] == table(spark).columns


def test_languages_are_told_apart_on_held_out_texts(spark):
    sounds = {"en": ["th", "ing", "ow"], "de": ["sch", "ung", "ei"], "fr": ["eau", "oi", "que"], "es": ["cion", "os", "ll"]}
    def text(lang, n):
        return " ".join("".join(random.choices(sounds[lang], k=3)) for _ in range(n))
    rows = [(i, text(lang, 30), lang) for i, lang in enumerate(sorted(sounds) * 60)]
    model = fit_language_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    tests = spark.createDataFrame([(i, text(lang, 20), lang) for i, lang in enumerate(sorted(sounds) * 10)], "doc_id long, text string, score string")
    assert identify_languages(tests, model).join(tests.select("doc_id", F.col("score").alias("lang")), "doc_id").filter("lang != lang_pred").count() == 0
    found = identify_languages(table(spark), model).collect()
    assert [r.lang_pred for r in found][:4] == ["und"] * 4 and all(0 <= r.score <= 1 for r in found)
    assert not fit_language_model(table(spark)).families


@pytest.mark.parametrize(("text", "size"), [("", 1), ("a short text", 1), ("a" * 300, 2), ("a" * 70_000, 4)])
def test_texts_travel_to_the_fit_as_small_integers(text, size):
    packed = packed_counts(text)
    assert len(packed) == size * FEATURES
    assert unpacked_counts(packed).tolist() == text_counts(text).tolist()


def test_toxic_texts_are_scored_above_others(spark):
    bad = ["vilething", "meanword", "nastyword"]  # made-up insults
    def toxic():
        words = prose(80).split()
        for i in random.sample(range(80), 5):
            words[i] = random.choice(bad)
        return " ".join(words)
    rows = [(i, toxic() if i % 4 == 0 else prose(80), int(i % 4 == 0)) for i in range(800)]
    known = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit_toxicity_model(known)
    tests = spark.createDataFrame([(i, toxic() if i % 2 else prose(80), "x") for i in range(60)], "doc_id long, text string, score string")
    scored = score_toxicity(tests, model).collect()
    assert all(r.predicted == r.doc_id % 2 for r in scored)
    assert {r.doc_id % 2 for r in toxic_spans(tests, model).collect()} == {1}
    assert {r.score for r in score_toxicity(table(spark), fit_toxicity_model(known.limit(0))).collect()} == {0.0}


def test_every_word_with_a_positive_weight_is_kept(spark):
    """Made-up words: all of one half stand in toxic texts only."""
    names = ["".join(letters) for letters in product("abcdefghijklmnop", repeat=4)][:60_000]
    texts = [" ".join(kind + n for n in names) for kind in ("x", "y")]
    known = spark.createDataFrame([(i % 2,) for i in range(60)], "toxic int").withColumn(
        "text", F.when(F.col("toxic") == 1, texts[0]).otherwise(texts[1]))
    assert set(fit_toxicity_model(known).weights) == {"x" + n for n in names}


def test_passages_are_the_maximal_ones():
    model = ToxicityModel({"bad": 2.0, "worse": 3.0}, other=-1.0)
    passages, words = toxic_passages("ok bad ok worse ok ok ok ok bad. ok", model)
    assert (passages, words) == ([(1, 4, 4.0), (8, 9, 2.0)], 10)


def vectors(spark, n, rows=()):
    numbers = np.random.default_rng(3).normal(size=(n, 16)).round(2)
    return spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(numbers)] + list(rows), "vec_id long, embedding array<double>"), numbers


ODD_VECTORS = [(900, None), (901, [float("nan")] * 16), (902, [None] * 16), (903, [1.0] * 3), (904, [float("inf")] * 16)]


def test_top_products_are_exact_with_ties(spark):
    some, numbers = vectors(spark, 200, ODD_VECTORS)
    some = some.union(some.filter("vec_id < 200").withColumn("vec_id", F.col("vec_id") + 1000))
    whole = np.floor(1024 * np.vstack([numbers, numbers])).astype(np.int64)
    ids = np.concatenate([np.arange(200), np.arange(1000, 1200)])
    want = []
    for q in (0, 50, 100):
        scores = whole @ whole[q]
        order = [i for i in np.lexsort([ids, -scores]) if ids[i] != q][:10]
        want += [(q, n + 1, int(ids[i]), int(scores[i])) for n, i in enumerate(order)]
    assert sorted(map(tuple, top_products(some, some.filter("vec_id in (0, 50, 100)")).collect())) == want


def test_nearest_vectors_recall(spark):
    some, numbers = vectors(spark, 1500, [*ODD_VECTORS, (905, [0.0] * 16)])
    got = nearest_vectors(some.filter("vec_id != 905 or embedding[0] != 0"), some.filter("vec_id % 50 = 0"), k=10).collect()
    found = Counter()
    for q in range(0, 1500, 50):
        scores = numbers @ numbers[q]
        scores[q] = -np.inf
        best = set(np.argsort(-scores)[:10].tolist())
        found[q] = len(best & {r.vec_id for r in got if r.query_id == q})
    assert sum(found.values()) >= 0.9 * 300
    assert all(r.score == pytest.approx(numbers[r.query_id] @ numbers[r.vec_id]) for r in got)


def test_notices_are_found_with_their_place(spark):
    notice = "Licensed under the Apache License,\nVersion 2.0"
    texts = [None, "", prose(50), f"{prose(20)}. {notice}. {prose(20)}", "Released under a license of the MIT kind, maybe."]
    found = scan_licenses(table(spark, texts + [prose(5)] * 3)).collect()
    assert [(r.doc_id, r.license, r.coverage, r.notice) for r in found] == [(3, "Apache-2.0", 1.0, notice)]
    assert texts[3][found[0].start: found[0].end] == notice


def licenses_in(text):
    return [name for name, *_ in find_notices(text, *template_index(TEMPLATES))]


def test_the_words_that_name_a_licence_must_match():
    assert licenses_in("Released under the MIT license.") == licenses_in("It is distributed under the MIT license.") == ["MIT"]
    assert licenses_in("It was released under the same license.") == []
    assert "MIT" not in licenses_in("Released under the BSD license.")
    assert licenses_in("Released under the Apache License, Version 2.0") == ["Apache-2.0"]
    assert "GPL-3.0" not in licenses_in("This work is licensed under the GNU Lesser General Public License, version 3.")
    assert licenses_in("Licensed under the MIT License or the Apache License, Version 2.0.") == ["MIT", "Apache-2.0"]


@pytest.mark.parametrize("text, names", [
    ("Licensed under the BSD License.", ["BSD"]),
    ("Released under the 3-Clause BSD license", ["BSD-3-Clause"]),
    ("This work is licensed under the GNU Lesser General Public License, version 3.", ["LGPL-3.0"]),
    ("This work is licensed under the GNU Affero General Public License, version 3.", ["AGPL-3.0"]),
    ("This work is licensed under the GNU General Public License, version 3.", ["GPL-3.0"]),
    ("Distributed under the GNU GPL v2", ["GPL-2.0"]),
    ("Licensed under the Apache License.", ["Apache"]),
    ("Licensed under CC BY-ND 4.0.", ["CC-BY-ND-4.0"]),
    ("Licensed under CC BY 4.0.", ["CC-BY-4.0"]),
    ("licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 3.0 Unported License", ["CC-BY-NC-SA-3.0"]),
    ("made available under the terms of the Eclipse Public License 2.0", ["EPL-2.0"]),
    ("# SPDX-License-Identifier: MIT OR Apache-2.0\n", ["MIT OR Apache-2.0"]),
    ("a licence to kill, released under the name of the author", []),
])
def test_common_licences_are_told_apart(text, names):
    assert licenses_in(text) == names


def test_the_permutation_reaches_every_slot():
    for size in (1, 2, 5, 64, 1000):
        assert sorted(permuted(np.arange(size), size, 9)) == list(range(size))
    assert list(permuted(np.arange(100), 100, 1)) != list(permuted(np.arange(100), 100, 2))


def test_shards_hold_all_tokens_and_can_be_resumed(spark, tmp_path):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    sequences = token_sequences(table(spark), file, length=64)
    write_shards(in_training_order(sequences, key=4, per_shard=16), str(tmp_path / "shards"))
    stored = read_from_slot(spark, str(tmp_path / "shards"), 0, 16).collect()
    assert [r.slot for r in stored] == list(range(len(stored))) and {len(r.tokens) for r in stored} == {128}
    rest = read_from_slot(spark, str(tmp_path / "shards"), 21, 16).collect()
    assert rest == stored[21:]
    assert Counter(bytes(r.tokens) for r in stored) == Counter(bytes(r.tokens) for r in sequences.collect())
    assert in_training_order(token_sequences(table(spark).limit(0), file)).count() == 0


def test_operators_take_empty_tables(spark):
    docs = table(spark).limit(0)
    assert remove_repeated_passages(docs).count() == near_duplicate_groups(docs).count() == mix_sources(docs).count() == 0
    assert keep_one_of_each_group(docs).count() == scan_licenses(docs).count() == 0
    some = vectors(spark, 3)[0]
    assert top_products(some.limit(0), some).count() == nearest_vectors(some.limit(0), some.limit(0)).count() == 0
