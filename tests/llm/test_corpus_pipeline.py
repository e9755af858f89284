"""What every stage of the corpus pipeline keeps, removes and adds, on made-up documents."""

import random

from corpus_pipeline import STAGES
from tests.llm.test_operators import TEXTS, table

RUN = dict(STAGES)
DOCUMENTS = "doc_id long, text string, lang string, source string, copy string"


def test_stages_return_documents(spark):
    docs = table(spark, TEXTS).drop("start", "row")
    columns = docs.columns
    for number, (_, stage) in enumerate(STAGES):
        docs = spark.createDataFrame(stage(spark, docs, "").collect(), stage(spark, docs, "").schema)
        assert docs.columns[: len(columns)] == columns
        assert number == len(STAGES) - 1 or docs.columns == columns
    assert docs.filter("size(token_ids) > 0").count() > 0


def _prose(seed, words=80):
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefghij", k=6)) for _ in range(words))


def _documents(spark, *rows):
    return spark.createDataFrame([(i, text, lang, source, f"own {i}") for i, (text, lang, source) in enumerate(rows)], DOCUMENTS)


def test_documents_without_a_language_go_and_missing_languages_are_filled(spark):
    german, english = "der hund und die katze sind im haus ", "the dog and the cat are in the house "
    docs = _documents(spark, (german, "de", "a"), (english, "en", "a"), (german * 2, None, "a"), ("123 !", "en", "a"), (None, "de", "a"))
    assert {r.doc_id: r.lang for r in RUN["language ID"](spark, docs, "").collect()} == {0: "de", 1: "en", 2: "de"}


def test_one_document_of_each_group_stays(spark):
    docs = _documents(spark, *[(_prose(seed), "en", "a") for seed in (1, 2, 1, 3, 1, 2)])
    assert sorted(r.doc_id for r in RUN["near-duplicates"](spark, docs, "").collect()) == [0, 1, 3]


def test_repeated_passages_leave_the_texts(spark):
    shared, own = _prose(9, 50), [_prose(seed, 60) for seed in (1, 2)]
    docs = _documents(spark, (f"{own[0]} {shared}", "en", "a"), (f"{shared} {own[1]}", "en", "a"), ("kept  as it\nis", "en", "a"))
    assert [r.text for r in RUN["repeated passages"](spark, docs, "").orderBy("doc_id").collect()] == [*own, "kept  as it\nis"]


def test_mixing_repeats_small_sources_and_changes_no_document(spark):
    docs = _documents(spark, *[(_prose(i, 20), "en", "large" if i % 10 else "small") for i in range(600)])
    given, mixed = {tuple(r) for r in docs.collect()}, RUN["source mixing"](spark, docs, "").collect()
    assert {tuple(r) for r in mixed} <= given
    assert sum(r.source == "small" for r in mixed) > 60 * 1.3
