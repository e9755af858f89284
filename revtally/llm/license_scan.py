"""Licence notices in documents.

Templates are indexed by winnowed fingerprints: of every few neighbouring word triples the one
with the smallest hash is kept.  Hits on nearby diagonals are one candidate, and a sequence
alignment in a band around them tells which words of the template are there and where.

Other words may differ here and there, but not the ones that tell licences apart.  Templates mark
these in braces, and each marked run must stand in the text word for word.  Templates with
marked words are indexed by the triples that touch them.

Defined cases: null texts and texts without words have no notice; of notices that claim the same
words the one with the most matching words is reported, then the first by name; a sentence that
names two licences has a notice for each.  An SPDX tag is a notice under the name it gives.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revtally.llm.license_templates import TEMPLATES
from revtally.llm.tables import read_table

WORD = re.compile(r"[a-z0-9]+(?:\.[0-9]+)*")
# A tag names its licence, or several joined by operators, in a form of its own.
_TERM = r"(?:[A-Za-z0-9]+(?:[.:-][A-Za-z0-9]+)*\+?|\([^()\n]{1,200}\))"
TAG = re.compile(rf"SPDX-License-Identifier:[ \t]*({_TERM}(?:[ \t]+(?:AND|OR|WITH)[ \t]+{_TERM})*)")
MARKED = re.compile(r"\{([^{}]*)\}")
GRAM = 3
WINNOW = 2
BAND = 6
MIN_COVERAGE = 0.8
# Characters that are read at a time; stretches overlap by more than any template is long.
STEP, OVERLAP = 1_000_000, 4_000


@dataclass(frozen=True)
class Template:
    name: str
    words: list[str]
    runs: list[tuple[int, int]]  # first word and end of each marked run
    marks: list[str]  # the marked runs, with a space around each word

    @classmethod
    def read(cls, name: str, text: str) -> Template:
        words, runs = [], []
        for i, part in enumerate(MARKED.split(text.lower())):
            found = WORD.findall(part)
            if i % 2 and found:
                runs.append((len(words), len(words) + len(found)))
            words += found
        return cls(name, words, runs, [f" {' '.join(words[first:end])} " for first, end in runs])

    def named_by(self, places: dict[int, int]) -> list[int] | None:
        """The places in the text that name the licence, from the place of each matching word;
        None if a marked run is not there word for word."""
        if not self.runs:
            return list(places.values())
        named = []
        for first, end in self.runs:
            run = [places.get(i) for i in range(first, end)]
            if run[0] is None or run != list(range(run[0], run[0] + end - first)):
                return None
            named += run
        return named


def template_index(templates: dict[str, list[str]]):
    """The templates, and the places of each kept word triple in them."""
    known = [Template.read(name, text) for name, texts in templates.items() for text in texts]
    index = defaultdict(list)
    for number, template in enumerate(known):
        grams = list(zip(*(template.words[i:] for i in range(GRAM))))
        if template.runs:
            kept = {i for first, end in template.runs for i in range(max(0, first - GRAM + 1), min(end, len(grams)))}
        else:
            hashes = [xxhash.xxh64_intdigest(" ".join(g)) for g in grams]
            kept = {min(range(i, min(i + WINNOW, len(grams))), key=lambda j: (hashes[j], -j))
                    for i in range(max(1, len(grams) - WINNOW + 1))} if grams else set()
        for i in kept:
            index[grams[i]].append((number, i))
    return known, dict(index)


def banded_alignment(template: list[str], words: list[str], diagonal: int) -> tuple[dict[int, int], int, int]:
    """(place in the text of each matching template word, first word, end) of the best local
    alignment near a diagonal."""
    # A cell has its score, matching words, first word, and the matching places on both sides as bits.
    low = max(0, diagonal - BAND)
    best, above = (0, 0, 0, 0, 0, 0), {}
    for i, wanted in enumerate(template):
        row = {}
        for j in range(max(0, i + diagonal - BAND), min(len(words), i + diagonal + BAND + 1)):
            score, same, first, ours, theirs = max(above.get(j - 1, (0, 0, j, 0, 0)), (0, 0, j, 0, 0))
            if wanted == words[j]:
                cell = (score + 2, same + 1, first, ours | 1 << i, theirs | 1 << j - low)
            else:
                cell = (score - 1, same, first, ours, theirs)
            cell = max([cell, *((c[0] - 1, *c[1:]) for c in (above.get(j), row.get(j - 1)) if c)])
            if cell[0] > 0:
                row[j] = cell
                best = max(best, (cell[0], cell[1], -cell[2], j + 1, *cell[3:]))
        above = row
    places = dict(zip(_bits(best[4]), (low + j for j in _bits(best[5]))))
    return places, -best[2], best[3]


def _bits(mask: int) -> list[int]:
    return [i for i in range(mask.bit_length()) if mask >> i & 1]


def find_notices(text: str | None, known, index) -> list[tuple[str, float, int, int, str]]:
    """(name, coverage, first character, end, text) of the notices in a text."""
    found = []
    for at in range(0, max(1, len(text or "")), STEP):
        part = (text or "")[at: at + STEP + OVERLAP].lower()
        words = WORD.findall(part)
        hits = [(i, place) for i, gram in enumerate(zip(*(words[i:] for i in range(GRAM)))) for place in index.get(gram, ())]
        if not hits:
            continue
        spans = [m.span() for m in WORD.finditer(part)]
        diagonals = defaultdict(set)
        for i, (number, j) in hits:
            diagonals[number].add(i - j)
        for number, near in diagonals.items():
            template = known[number]
            last = None
            for diagonal in sorted(near):
                if last is None or diagonal > last + BAND:
                    last = diagonal
                    if template.marks:
                        around = f" {' '.join(words[max(0, diagonal - BAND): max(0, diagonal + len(template.words) + BAND)])} "
                        if not all(mark in around for mark in template.marks):
                            continue
                    places, first, end = banded_alignment(template.words, words, diagonal)
                    coverage = len(places) / len(template.words)
                    if coverage >= MIN_COVERAGE and (named := template.named_by(places)):
                        found.append((-len(places), -coverage, template.name, at + spans[first][0], at + spans[end - 1][1],
                                      [at + spans[j][0] for j in named], [at + spans[j][0] for j in places.values()]))
    notices, claimed = [(m[1], 1.0, *m.span(), m[0]) for m in TAG.finditer(text or "")], set()
    for _, coverage, name, first, end, named, matching in sorted(found):
        if claimed.isdisjoint(named):
            claimed.update(matching)
            notices.append((name, -coverage, first, end, text[first:end]))
    return sorted(notices, key=lambda n: (n[2], n[3]))


def scan_licenses(docs: DataFrame, templates: dict[str, list[str]] = TEMPLATES, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """One row for each notice: id, ``license``, ``coverage`` (share of the template's words
    found), ``start`` and ``end`` (characters) and the ``notice`` itself."""
    source = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").cast("string").alias("text"))
    kind = source.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, index = template_index(templates)
        for batch in batches:
            notices = [(i, *notice) for i, text in enumerate(batch["text"].to_pylist()) for notice in find_notices(text, known, index)]
            rows, *columns = zip(*notices) if notices else [[]] * 6
            kinds = [pa.string(), pa.float64(), pa.int64(), pa.int64(), pa.string()]
            yield pa.RecordBatch.from_arrays(
                [batch["id"].take(pa.array(rows, pa.int64())), *map(pa.array, columns, kinds)],
                ["id", "license", "coverage", "start", "end", "notice"])

    found = source.mapInArrow(run, f"id {kind}, license string, coverage double, start long, end long, notice string")
    return found.withColumnRenamed("id", id_col)


def licenses_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every licence notice in the documents."""
    return scan_licenses(read_table(spark, tables_dir, "documents"))
