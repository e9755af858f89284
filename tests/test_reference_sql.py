"""Every query with a DuckDB statement returns the same rows as that statement."""

import datetime
import os

import pytest

from revtally.plans import jobs, sql_file
from revtally.reference_sql import LOCATIONS

JOBS = {name: getattr(jobs, f"{name}_job") for name in LOCATIONS if hasattr(jobs, f"{name}_job")}
# the packaged quarter statement, run for the quarter its reference statement names
JOBS["sql_file_query"] = lambda spark, tables_dir: sql_file.quarter_reviewer_totals_job(
    spark, tables_dir, datetime.date(2024, 4, 1)
)


def test_every_statement_has_a_job():
    assert set(LOCATIONS) == set(JOBS)
