"""Language identification in two steps: the family first, then the language within it.

A linear support vector machine for each family, against all others, picks the language
family.  Within the family one for each pair of languages votes on the language.  They see
the frequencies of the character pairs and triples of the whole text.  Each machine is fitted
in a task of its own, on a sample of bounded size.

Defined cases: a null text or one without a letter gets ``und`` and score 0, and so does every
text if there is nothing to learn from; with one known language every other text gets it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revtally.llm.tables import give_memory_back, read_table, saved
from revtally.operators.base import broadcast_if_small

UNDETERMINED = "und"
# Languages by family; a language that is not listed is a family of its own.
FAMILIES = {
    "germanic": ["af", "da", "de", "en", "is", "lb", "nl", "no", "sv"],
    "romance": ["ca", "es", "fr", "gl", "it", "pt", "ro"],
    "slavic": ["be", "bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"],
    "uralic": ["et", "fi", "hu"],
    "turkic": ["az", "kk", "tr", "uz"],
    "indo-aryan": ["bn", "gu", "hi", "mr", "ne", "pa", "ur"],
}
FEATURES = 2048
# The models are fitted on at most this many different texts of each language.
SAMPLE_PER_LANGUAGE = 1000
# The machines that tell families apart see at most this many texts in all.
SAMPLE_OF_FAMILIES = 6000
# Characters that are counted at a time, so that a long text needs no more memory.
STEP = 500_000


def has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def text_counts(text: str) -> np.ndarray:
    """How often each hashed character pair or triple occurs."""
    counts = np.zeros(FEATURES)
    for at in range(0, len(text), STEP):
        piece = f" {text[at: at + STEP + 2]} ".lower()
        c = np.frombuffer(piece.encode("utf-32-le", "replace"), np.uint32)
        pairs = c[:-1] * np.uint32(0x9E3779B1) + c[1:] * np.uint32(0x85EBCA77)
        triples = pairs[:-1] * np.uint32(3) + c[2:] * np.uint32(0xC2B2AE3D)
        for grams in (pairs, triples):
            counts += np.bincount((grams ^ (grams >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(21), minlength=FEATURES)
    return counts


def relative(counts: np.ndarray) -> np.ndarray:
    """The features of a text: square roots of the relative frequencies."""
    return np.sqrt(counts / max(1.0, counts.sum()))


def packed_counts(text: str) -> bytes:
    """The counts of a text as integers of the smallest size that holds them."""
    counts = text_counts(text)
    return counts.astype(np.min_scalar_type(int(counts.max()))).tobytes()


def unpacked_counts(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed, f"u{len(packed) // FEATURES}").astype(float)


def _chance(margin):
    return 1 / (1 + np.exp(-np.clip(4 * margin, -50, 50)))


@dataclass
class LanguageModel:
    families: list[list[str]] = field(default_factory=list)
    family_weights: np.ndarray | None = None
    # (language, language, weights); a positive margin speaks for the second one
    pairs: list[tuple[str, str, np.ndarray]] = field(default_factory=list)

    def predict(self, text: str | None) -> tuple[str, float]:
        if not self.families or not has_letter(text):
            return UNDETERMINED, 0.0
        x = np.append(relative(text_counts(text)), 1.0)
        family, score = 0, 1.0
        if self.family_weights is not None:
            odds = _chance(self.family_weights @ x)
            family, score = int(odds.argmax()), float(odds.max() / odds.sum())
        languages = self.families[family]
        if len(languages) == 1:
            return languages[0], score
        votes, sure = dict.fromkeys(languages, 0.0), {}
        for a, b, weights in self.pairs:
            if a in votes:
                p = _chance(weights @ x)
                votes[b if p > 0.5 else a] += 1 + abs(p - 0.5) / len(languages) ** 2  # margins break ties
                sure[a], sure[b] = min(sure.get(a, 1), 1 - p), min(sure.get(b, 1), p)
        best = max(sorted(votes), key=votes.get)
        return best, float(score * sure[best])


def fit_linear_svm(x: np.ndarray, positive: np.ndarray, penalty: float = 20.0, epochs: int = 20) -> np.ndarray:
    """Weights of a linear support vector machine, by dual coordinate descent.

    The last column of ``x`` holds ones, so the last weight is the bias.
    """
    y = np.where(positive, 1.0, -1.0)
    diagonal = np.array([(row * row).sum() for row in x]) + 0.5 / penalty
    weights, alpha, random = np.zeros(x.shape[1]), np.zeros(len(x)), np.random.default_rng(0)
    for _ in range(epochs):
        for i in random.permutation(len(x)):
            slope = y[i] * (weights @ x[i]) - 1 + alpha[i] * 0.5 / penalty
            new = max(alpha[i] - slope / diagonal[i], 0.0)
            if new != alpha[i]:
                weights += (new - alpha[i]) * y[i] * x[i]
                alpha[i] = new
    return weights


def fit_language_model(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                       sample_per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Fit on the rows of ``labelled`` that have a language and a letter in their text."""
    known = labelled.select(F.col(f"`{text_col}`").alias("text"), F.col(f"`{lang_col}`").alias("lang")).filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    # Each language's texts with the smallest hashes, copies counted once: the same if a task runs again.
    # Only about twice as many as needed are put in order.
    digest = known.select("lang", F.xxhash64("text").alias("hash")).distinct()
    sizes = digest.groupBy("lang").agg((2_000_000 * sample_per_language / F.count("*")).alias("millionths"))
    smallest = F.pmod(F.floor(F.col("hash") / (1 << 20)), F.lit(1_000_000))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(smallest, "hash"))
    few = digest.join(broadcast_if_small(sizes), "lang").filter(smallest <= F.col("millionths"))
    sample = saved(few.select("lang", "hash", place.alias("place")).filter(F.col("place") <= sample_per_language), "language-sample")
    languages = [r.lang for r in sample.select("lang").distinct().collect()]
    if not languages:
        return LanguageModel()
    family_of = {lang: name for name, langs in FAMILIES.items() for lang in langs}
    families: dict[str, list[str]] = {}
    for lang in sorted(languages):
        families.setdefault(family_of.get(lang, lang), []).append(lang)
    model = LanguageModel(list(families.values()))
    if len(languages) == 1:
        return model

    @F.pandas_udf("binary")
    def counts(texts: pd.Series) -> pd.Series:
        return texts.map(packed_counts)

    # One machine for each family (its languages against the rest) and for each pair within one.
    machines = [(f, None) for f in families if len(families) > 1]
    machines += [pair for langs in families.values() for pair in combinations(langs, 2)]
    of_families = max(1, min(sample_per_language, SAMPLE_OF_FAMILIES // len(languages)))
    used = known.sparkSession.createDataFrame(
        [(lang, i, lang in families[a] if b is None else lang == b, of_families if b is None else sample_per_language)
         for lang in languages for i, (a, b) in enumerate(machines) if b is None or lang in (a, b)],
        "lang string, machine int, positive boolean, places int")

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        x = np.ones((len(rows), FEATURES + 1))
        for features, packed in zip(x, rows["counts"]):
            features[:-1] = relative(unpacked_counts(packed))
        weights = fit_linear_svm(x, rows["positive"].to_numpy())
        del x, features
        give_memory_back()
        return pd.DataFrame({"machine": rows["machine"][:1], "weights": [weights]})

    texts = known.withColumn("hash", F.xxhash64("text")).join(broadcast_if_small(sample), ["lang", "hash"]).dropDuplicates(["lang", "hash"])
    fitted = (
        texts.select("lang", "place", counts("text").alias("counts")).join(F.broadcast(used), "lang").filter("place <= places")
        .select("machine", "positive", "counts").groupBy("machine").applyInPandas(fit, "machine int, weights array<double>").collect()
    )
    weights = {machines[r.machine]: np.array(r.weights) for r in fitted}
    if len(families) > 1:
        model.family_weights = np.stack([weights[f, None] for f in families])
    model.pairs = [(a, b, weights[a, b]) for a, b in machines if b is not None]
    return model


def identify_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, which replace columns of these names."""
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([model.predict(t) for t in texts], columns=["lang_pred", "score"])
        give_memory_back()

    predict.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.DataFrame]}
    found = F.pandas_udf(predict, "lang_pred string, score double")(F.col(f"`{text_col}`"))
    marked = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), found.alias("found"))
    kept = [F.col("row").getField(c).alias(c) for c in docs.columns if c not in ("lang_pred", "score")]
    return marked.select(*kept, "found.lang_pred", "found.score")


def languages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: the predicted language.  A quarter of the documents is held out of the fit."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    docs = read_table(spark, tables_dir, "documents").select("doc_id", held_out.alias("held_out"), "text", "lang")
    model = fit_language_model(docs.filter(~F.col("held_out")))
    return identify_languages(docs.drop("lang"), model).select("doc_id", "held_out", "lang_pred", "score")
