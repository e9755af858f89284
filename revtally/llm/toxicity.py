"""Toxic passages and document scores from labelled documents.

Every word has a weight, the log-odds of its document frequency among toxic and other
documents under a Dirichlet prior from the whole vocabulary, less a margin for chance.  All
other words share one small negative weight.  A linear-time scan finds every passage whose sum
cannot be raised by cutting or extending it.  Sums of chance passages follow an extreme-value
law: a text of n words has about K n exp(-S) passages of sum S or more.  K comes from the
documents that are not toxic, and the cut between scores from both classes.

Defined cases: null texts and texts without letters have no passage and the lowest score;
without labels of both kinds every score is 0; repeated labels of a document count as toxic
if one of them is.  Every word with a positive weight counts, and each task holds all of them in memory.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revtally.llm.tables import read_table
from revtally.operators.base import broadcast_if_small

WORD = re.compile(r"[^\W\d_]+")
# The prior counts as much as this share of the labelled words.
PRIOR_SHARE = 0.01
# Standard deviations taken off a weight, so that rare words need more evidence.
MARGIN = 2.0
# Characters that are read at a time, so that a long text needs no more memory.
STEP = 1_000_000
CHANCE_SUM = 2.0  # sums above this tell how often chance passages occur


@dataclass
class ToxicityModel:
    weights: dict[str, float] = field(default_factory=dict)
    other: float = -0.01
    chance: float = 1.0  # K
    cut: float = 1.0  # evidence at which both classes are as likely


def toxic_passages(text: str | None, model: ToxicityModel) -> tuple[list[tuple[int, int, float]], int]:
    """(first word, end, sum) of every maximal passage, and the number of words."""
    n, total, found = 0, 0.0, []  # found: [first, end, sum before, sum after, earlier passage with a lower start]
    at, text = 0, text or ""
    while at < len(text):
        to = len(text)
        if to > at + STEP and (gap := re.compile(r"[\W\d_]").search(text, at + STEP)):
            to = gap.start()
        words = WORD.findall(text[at:to].lower())
        for i, weight in enumerate(map(model.weights.get, words)):
            if weight is None:
                continue
            left = total + (n + i) * model.other
            total += weight - model.other
            new = [n + i, n + i + 1, left, total + (n + i + 1) * model.other, -1]
            while True:
                j = len(found) - 1
                while j >= 0 and found[j][2] >= new[2]:
                    j = found[j][4]
                if j < 0 or found[j][3] >= new[3]:
                    break
                new[0], new[2] = found[j][0], found[j][2]
                del found[j:]
            new[4] = j
            found.append(new)
        n, at = n + len(words), to
    return [(first, end, after - before) for first, end, before, after, _ in found], n


def evidence(passages: list[tuple[int, int, float]], words: int, model: ToxicityModel) -> float:
    """Minus the logarithm of the number of such passages that chance would bring, over all
    passages; 0 where chance explains them."""
    if not passages:
        return 0.0
    sums = np.array([s for _, _, s in passages])
    together = sums.max() + np.log(np.exp(sums - sums.max()).sum())
    return float(max(0.0, together - np.log(max(words, 1) * model.chance)))


def _evidence_column(model: ToxicityModel, text):
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([evidence(*toxic_passages(t, model), model) for t in texts], dtype="float64")

    score.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return F.pandas_udf(score, "double")(text)


def fit_toxicity_model(labelled: DataFrame, text_col: str = "text", toxic_col: str = "toxic") -> ToxicityModel:
    """Fit on every row of ``labelled`` that has a label (1 toxic, 0 not)."""
    known = labelled.select(F.col(f"`{text_col}`").alias("text"), (F.col(f"`{toxic_col}`") == 1).alias("toxic")).filter("toxic is not null")

    def word_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts: dict[str, list[int]] = {"": [0, 0]}
            for text, toxic in zip(batch["text"], batch["toxic"]):
                words = set(WORD.findall((text or "").lower()))
                counts[""][toxic] += len(words)
                for word in words:
                    counts.setdefault(word, [0, 0])[toxic] += 1
            yield pd.DataFrame([(w, a, b) for w, (a, b) in counts.items()], columns=["word", "clean", "toxic"])

    counts = known.mapInPandas(word_counts, "word string, clean long, toxic long").groupBy("word").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    total = counts.filter("word = ''").first()
    if total is None or not total.clean or not total.toxic:
        return ToxicityModel(cut=float("inf"))
    # Words seen in one or two documents can never be sure enough, so they need no weight.
    seen = F.col("clean") + F.col("toxic")
    prior, size = F.lit(PRIOR_SHARE) * seen, PRIOR_SHARE * (total.clean + total.toxic)
    toxic, clean = F.col("toxic") + prior, F.col("clean") + prior
    odds = F.log(toxic / (total.toxic + size - toxic)) - F.log(clean / (total.clean + size - clean))
    weight = odds - MARGIN * F.sqrt(1 / toxic + 1 / clean)
    rows = (
        counts.filter((F.col("word") != "") & (seen > 2)).select("word", "clean", "toxic", weight.alias("weight"))
        .filter("weight > 0").collect()
    )
    model = ToxicityModel({r.word: r.weight for r in rows})
    toxic_share = (sum(r.toxic for r in rows) + 1) / (total.toxic + 2)
    clean_share = (sum(r.clean for r in rows) + 1) / (total.clean + 2)
    model.other = min(-0.001, float(np.log((1 - toxic_share) / (1 - clean_share))))

    def chance_passages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [toxic_passages(t, model) for t in batch["text"]]
            yield pd.DataFrame({"words": [n for _, n in found], "passages": [sum(s >= CHANCE_SUM for _, _, s in p) for p, _ in found]})

    chance = known.filter("not toxic").select("text").mapInPandas(chance_passages, "words long, passages long").agg(
        F.sum("words").alias("words"), F.sum("passages").alias("passages")).first()
    model.chance = (chance.passages + 1) / ((chance.words + 1) * float(np.exp(-CHANCE_SUM)))
    steps = (
        known.select("toxic", F.least(F.floor(_evidence_column(model, F.col("text")) * 4), F.lit(400)).alias("step"))
        .groupBy("step").agg(F.count_if("toxic").alias("toxic"), F.count_if(~F.col("toxic")).alias("clean")).orderBy("step").collect()
    )
    # The cut with the fewest errors; halfway between the steps around it.
    wrong = sum(r.clean for r in steps)
    best, last = (wrong, 0.25), 0
    for r in steps:
        if r.step > 0 and wrong < best[0]:
            best = wrong, (last + r.step + 1) / 8
        wrong, last = wrong + r.toxic - r.clean, r.step
    model.cut = best[1] if best[0] <= wrong else float("inf")
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``predicted`` (1 from a score of 0.5), which replace
    columns of these names."""
    found = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                        _evidence_column(model, F.col(f"`{text_col}`")).alias("evidence"))
    score = F.lit(0.0) if model.cut == float("inf") else 1 / (1 + F.exp(model.cut - F.col("evidence")))
    kept = [F.col("row").getField(c).alias(c) for c in docs.columns if c not in ("score", "predicted")]
    return found.select(*kept, score.alias("score")).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def toxic_spans(docs: DataFrame, model: ToxicityModel, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Every significant toxic passage: id, first word, end (exclusive), sum of weights."""
    def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for i, text in enumerate(batch["text"].to_pylist()):
                passages, words = toxic_passages(text, model)
                found += [(i, *p) for p in passages if evidence([p], words, model) >= model.cut]
            rows, *columns = zip(*found) if found else [[]] * 4
            kinds = [pa.int64(), pa.int64(), pa.float64()]
            yield pa.RecordBatch.from_arrays(
                [batch["id"].take(pa.array(rows, pa.int64())), *map(pa.array, columns, kinds)],
                ["id", "first_word", "end_word", "weight"])

    source = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(spans, f"id {kind}, first_word long, end_word long, weight double").withColumnRenamed("id", id_col)


def toxicity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its toxicity.  A fifth of the documents is held out of the fit."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    docs = read_table(spark, tables_dir, "documents").select("doc_id", held_out.alias("held_out"), "text")
    labels = read_table(spark, tables_dir, "labels").filter("doc_id is not null and toxic is not null")
    labels = labels.filter(F.crc32(F.col("doc_id").cast("string")) % 5 != 0).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    model = fit_toxicity_model(docs.join(broadcast_if_small(labels), "doc_id"))
    return score_toxicity(docs, model).select("doc_id", "held_out", "score", "predicted")
