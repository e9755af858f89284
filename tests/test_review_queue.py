"""The review queue on small made-up tables full of ties, shared versions and nulls."""

import datetime as dt
import os
import random
from decimal import Decimal

import pytest

from revtally import schemas
from revtally.operators.review_queue import first_reviews
from revtally.plans import jobs
from revtally.reference_sql import reference_sql

from .compare import assert_same_rows

HOUR = dt.timedelta(hours=12)
START = dt.datetime(2024, 1, 1)


@pytest.fixture(scope="module")
def tied_tables(spark, tmp_path_factory):
    """Few add-ons, versions and moments, so that nearly every rule meets a tie."""
    pick = random.Random(6)
    path = str(tmp_path_factory.mktemp("tied"))
    addon, version, channel = [1, 2, 3], ["1", "1 ", "2"], ["listed", "unlisted", "", None]
    versions = [(i, pick.choice(addon), pick.choice(version), pick.choice(channel), START + pick.randrange(40) * HOUR, None) for i in range(60)]
    actions = ["approve", " Approve", "auto_approve", "reject", "REJECT_multiple ", "disable", "comment", "request_info"]
    reviews = []
    for i in range(70):
        at = START + pick.randrange(60) * HOUR
        risk = pick.choice([None, Decimal(1), Decimal(2)])
        reviews.append((i, pick.choice([7, 8, None]), pick.choice([*addon, 4]), pick.choice([*version, None]), None, pick.choice(actions), at, at, risk, 1, None))
    reviews += reviews[:20]
    dates = [(START.date() + dt.timedelta(days=d),) for d in (0, 1, 2, 7, 8, 15, 22, 60)]
    for name, rows in (("addon_versions", versions), ("reviews", reviews), ("report_dates", dates)):
        folder = os.path.join(path, f"{name}.folder")
        spark.createDataFrame(rows, schemas.TABLES[name]).coalesce(1).write.parquet(folder)
        [part] = [f for f in os.listdir(folder) if f.endswith(".parquet")]
        os.link(os.path.join(folder, part), os.path.join(path, f"{name}.parquet"))
    return path


@pytest.mark.parametrize("name", ["review_turnaround", "review_queue_backlog", "review_worklist", "overturned_approvals"])
def test_ties_shared_versions_and_nulls(spark, tied_tables, name):
    assert assert_same_rows(getattr(jobs, f"{name}_job")(spark, tied_tables), tied_tables, reference_sql(name)) > 0


def test_a_version_without_text_waits_forever(spark):
    versions = spark.createDataFrame([(1, 5, None, None, START, None), (2, 5, "1", None, START, None)], schemas.ADDON_VERSIONS)
    reviews = spark.createDataFrame(
        [(1, None, 5, v, None, "comment", START, START, None, None, None) for v in (None, "1")], schemas.REVIEWS)
    found = {r.version_id: r.first_review_at for r in first_reviews(versions, reviews).collect()}
    assert found == {1: None, 2: START}  # a review at the very moment of the submission counts
