"""From raw documents to encoded training data: the stages and the job that runs them.

Every stage takes the documents its predecessor kept and returns documents; only the last one
adds columns.  Between stages the documents are written as Parquet and read again, so a stage
that stops can start from there.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revtally.llm.bpe import encode_documents
from revtally.llm.language_id import UNDETERMINED, fit_language_model, identify_languages
from revtally.llm.mixing import mix_sources
from revtally.llm.repeated_passages import remove_repeated_passages
from revtally.llm.simhash import keep_one_of_each_group
from revtally.llm.tables import read_table, saved


def language_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without a language, those with no text or no letter in it, and gives the
    others the predicted language where theirs is missing."""
    model = fit_language_model(docs)
    if not model.families:  # no document has both a language and a letter: nothing to learn from
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    found = identify_languages(docs, model).filter(F.col("lang_pred") != UNDETERMINED)
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def near_duplicate_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each near-duplicate group."""
    return keep_one_of_each_group(docs)


def repeated_passage_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes passages that occur more than once out of the texts; other texts stay as they are."""
    kept = remove_repeated_passages(docs)
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text"))
    columns = {"text": text}
    if "n_chars" in docs.columns:
        columns["n_chars"] = F.length(text).cast(docs.schema["n_chars"].dataType)
    return kept.select(*[columns.get(c, F.col(c)).alias(c) for c in docs.columns])


def mixing_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replicates documents so that small sources weigh more, and shuffles them."""
    own = "copy of the document"  # mixing numbers the copies in a column of the name "copy"
    return mix_sources(docs.withColumnRenamed("copy", own)).drop("copy").withColumnRenamed(own, "copy").select(docs.columns)


def encoding_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Adds the token ids of each text and the text they decode to."""
    return encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language ID", language_stage),
    ("near-duplicates", near_duplicate_stage),
    ("repeated passages", repeated_passage_stage),
    ("source mixing", mixing_stage),
    ("encoding", encoding_stage),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents of ``sf_dir`` through every stage."""
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = stage(spark, docs, sf_dir)
        if number < len(STAGES) - 1:
            docs = saved(docs, f"stage-{number + 1}")
    return docs
