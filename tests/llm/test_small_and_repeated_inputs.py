"""Tables that are smaller than a search, or made of many copies.  All texts and vectors are made up."""

import os
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from revtally.llm.approximation_files import top_products
from revtally.llm.language_id import fit_language_model, identify_languages
from revtally.llm.multi_index import nearest_vectors
from revtally.llm.training_order import in_training_order, token_sequences, write_shards

VECTORS = "vec_id long, embedding array<double>"


@pytest.mark.parametrize("rows", [1, 2, 10, 30])
def test_small_tables_give_as_many_neighbours_as_there_are(spark, rows):
    numbers = np.random.default_rng(rows).normal(size=(rows, 8))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(numbers)], VECTORS)
    found = Counter(r.query_id for r in nearest_vectors(table, table, k=20).collect())
    assert found == ({i: min(20, rows - 1) for i in range(rows)} if rows > 1 else {})


def test_a_repeated_query_is_asked_once(spark):
    numbers = np.random.default_rng(1).normal(size=(40, 8))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(numbers)], VECTORS)
    queries = table.filter("vec_id < 3")
    for search in (top_products, nearest_vectors):
        once = search(table, queries, k=5).collect()
        assert len(once) == 15 and set(search(table, queries.union(queries), k=5).collect()) == set(once)


@pytest.mark.parametrize("copies", [1, 4000])
def test_languages_are_learnt_from_copies_of_few_texts(spark, copies):
    german, english = "der hund und die katze sind im haus", "the dog and the cat are in the house"
    rows = [(german, "de"), (english, "en")] * copies
    model = fit_language_model(spark.createDataFrame(rows, "text string, lang string"))
    found = identify_languages(spark.createDataFrame(rows[:2], "text string, known string"), model).collect()
    assert [r.lang_pred for r in found] == ["de", "en"]


def test_shard_files_hold_their_sequences_in_slot_order(spark, tmp_path):
    texts = spark.createDataFrame([(i, f"words of text {i} " * 20) for i in range(300)], "doc_id long, text string")
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    ordered = in_training_order(token_sequences(texts, file, length=64), per_shard=100)
    write_shards(ordered, str(tmp_path / "shards"))
    slots = [pq.ParquetFile(f).read(columns=["slot"])["slot"].to_pylist() for f in sorted((tmp_path / "shards").glob("shard=*/*.parquet"))]
    assert len(slots) > 2 and all(s == sorted(s) for s in slots) and sum(map(len, slots)) == ordered.count()


def test_shard_files_take_less_room_than_their_tokens(spark, tmp_path):
    words = np.random.default_rng(2).integers(0, 500, size=(200, 400))
    texts = spark.createDataFrame([(i, " ".join(f"word{w}" for w in row)) for i, row in enumerate(words.tolist())], "doc_id long, text string")
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    write_shards(in_training_order(token_sequences(texts, file, length=512), per_shard=200), str(tmp_path / "shards"))
    rows = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert {len(r.tokens) for r in rows} == {1024}
    assert sum(f.stat().st_size for f in (tmp_path / "shards").glob("shard=*/*.parquet")) < 0.8 * 1024 * len(rows)
