"""Reports made of a team's own sections: each has a title, column headers and an SQL statement.

A statement runs once for all report dates.  It reads the tables by their names and returns the
report date first, then one column per header.  Its row order is kept within each date, nulls give
empty cells, and dates for which it returns nothing get a table with headers only.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revtally.functions import text as X
from revtally.plans import render
from revtally.plans.sql_file import packaged_statement, read_statement, run_statement


@dataclass(frozen=True)
class SqlSection:
    title: str
    headers: tuple[str, ...]
    statement: str

    @classmethod
    def from_file(cls, spark: SparkSession, title: str, headers: Iterable[str], path: str) -> SqlSection:
        return cls(title, tuple(headers), read_statement(spark, path))


def channel_sections() -> list[SqlSection]:
    """Sections shipped with the library: reviews by channel, and who reviewed unlisted add-ons."""
    return [
        SqlSection("Channels", ("Channel", "Reviews"), packaged_statement("section_channels.sql")),
        SqlSection("Unlisted Reviews", ("Name", "Reviews"), packaged_statement("section_unlisted_reviews.sql")),
    ]


def _section_rows(spark: SparkSession, section: SqlSection, number: int, views: dict[str, DataFrame]) -> DataFrame:
    rows = run_statement(spark, section.statement, {}, views)
    if len(rows.columns) != len(section.headers) + 1:
        raise ValueError(f"section {section.title!r} must return as_of and {len(section.headers)} more columns, not {rows.columns}")
    names = [f"cell_{i}" for i in range(len(section.headers))]
    return rows.toDF("as_of", *names).select(
        F.col("as_of").cast("date").alias("as_of"),
        F.lit(number).alias("section"),
        F.monotonically_increasing_id().alias("ord"),  # rises along the statement's own order
        F.array(*[X.plain_text(F.col(c).cast("string")) for c in names]).alias("cells"),
    )


def sections_html(spark: SparkSession, sections: Sequence[SqlSection], views: dict[str, DataFrame], report_dates: DataFrame) -> DataFrame:
    """(as_of, section, html): every section of every report date, numbered from 1."""
    if not sections:
        raise ValueError("a report needs at least one section")
    rows = reduce(DataFrame.unionByName, [_section_rows(spark, s, i, views) for i, s in enumerate(sections, 1)])
    heads = [
        F.struct(
            F.lit(i).alias("section"),
            F.lit(f"<h3>{X.escaped(s.title)}</h3><table>\n{render.header_html(map(X.escaped, s.headers))}").alias("head"),
        )
        for i, s in enumerate(sections, 1)
    ]
    grid = report_dates.select("as_of", F.inline(F.array(*heads)))
    return grid.join(render.table_bodies(rows), ["as_of", "section"], "left").select(
        "as_of", "section", F.concat("head", F.coalesce("body", F.lit("")), F.lit("</table>\n")).alias("html")
    )


def documents(sections: DataFrame, title: str) -> DataFrame:
    """(as_of, html): the sections of each date in their order below a title and the week, ready for email."""
    ordered = F.array_sort(F.collect_list(F.struct("section", "html")))
    per_date = sections.groupBy("as_of").agg(F.array_join(F.transform(ordered, lambda s: s["html"]), "").alias("body"))
    return per_date.select("as_of", render.inline_styles(F.concat(render.document_head(X.escaped(title)), F.col("body"))).alias("html"))
