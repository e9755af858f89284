"""Personal messages: every review is listed in order, and a rerun replaces a date's messages."""

import datetime as dt
import os
import re
from collections import defaultdict

from revtally import schemas
from revtally.plans import jobs

from .compare import duckdb_rows

LISTED = """
SELECT d.as_of, v.reviewer_id, trim(v.email, ' ') AS recipient, r.review_id, CAST(r.reviewed_at AS DATE) AS day, r.points
FROM report_dates d
JOIN (SELECT DISTINCT ON (review_id) * FROM reviews) r
  ON r.reviewed_at >= CAST(d.as_of - 7 AS TIMESTAMP) AND r.reviewed_at < CAST(d.as_of AS TIMESTAMP)
JOIN reviewers v ON v.reviewer_id = r.reviewer_id AND trim(v.email, ' ') <> ''
ORDER BY r.reviewed_at, r.review_id
"""


def test_every_review_is_listed(spark, tables_root):
    for scale in ("odd", "sf0.001"):
        tables_dir = os.path.join(tables_root, scale)
        want = defaultdict(list)
        for as_of, reviewer, recipient, _, day, points in duckdb_rows(tables_dir, LISTED)[1]:
            want[as_of, reviewer, recipient].append((day.isoformat(), points))
        got = jobs.reviewer_digest_job(spark, tables_dir).collect()
        assert len(got) == len(want)
        for r in got:
            rows = want[r.as_of, r.reviewer_id, r.recipient]
            points = [p for _, p in rows if p is not None]
            assert (r.reviews, r.points) == (len(rows), sum(points) if points else None)
            assert re.findall(r"<tr[^>]*><td[^>]*>([^<]*)</td>", r.html) == [day for day, _ in rows]


def made_up(spark, notes):
    """Reviews of one week by reviewer 1, made up for the test; ``notes`` are (id, hour, version)."""
    reviews = [(i, 1, 5, v, None, "approve", dt.datetime(2024, 1, 3, h), dt.datetime(2024, 1, 3, h), None, None, None) for i, h, v in notes]
    reviewers = [(1, 'A & "B"', " a@example.com ", None, dt.datetime(2023, 1, 1)), (2, "No address", "  ", None, dt.datetime(2023, 1, 1))]
    return (spark.createDataFrame(reviews, schemas.REVIEWS), spark.createDataFrame(reviewers, schemas.REVIEWERS),
            spark.createDataFrame([], schemas.ADDONS))
