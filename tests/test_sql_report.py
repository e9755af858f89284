"""Reports from a team's own SQL files."""

import os

import pytest

from revtally.plans import jobs
from revtally.plans.sql_report import SqlSection
from revtally.sources import sinks


def test_statement_order_nulls_and_escaping(spark, tables_root, scratch_dir):
    # A made-up statement with equal values, a null and characters that need escaping.
    file = os.path.join(scratch_dir, "letters.sql")
    with open(file, "w", encoding="utf-8") as f:
        f.write("SELECT as_of, letter, n FROM (SELECT min(as_of) AS as_of FROM report_dates) "
                "CROSS JOIN VALUES (3, 'b'), (1, 'z & <y>'), (2, NULL), (4, 'a') AS t(n, letter) ORDER BY n")
    report = [SqlSection.from_file(spark, "R & D", ["Letter", "N"], file)]
    out = os.path.join(scratch_dir, "reports")
    found = {r.as_of: r.html for r in jobs.sql_report_job(spark, f"{tables_root}/sf0.001", report, out_dir=out).collect()}
    head = "<h3>R &amp; D</h3><table>\n<tr><th>Letter</th><th>N</th></tr>\n"
    lines = [("z &amp; &lt;y&gt;", 1), ("", 2), ("b", 3), ("a", 4)]
    first, *others = sorted(found)
    assert found[first] == head + "".join(f"<tr><td>{a}</td><td>{n}</td></tr>\n" for a, n in lines) + "</table>\n"
    assert {found[d] for d in others} == {head + "</table>\n"}
    assert {r.as_of for r in sinks.read_reports(spark, out).collect()} == set(found)


@pytest.mark.parametrize("statement", [
    "SELECT as_of, raise_error('stop') FROM report_dates", "SELECT as_of FROM report_dates", "SELECT as_of, x FROM nothing"])
def test_a_failing_section_leaves_no_report(spark, tables_root, scratch_dir, statement):
    good = SqlSection("Dates", ("Date",), "SELECT as_of, as_of FROM report_dates")
    out = os.path.join(scratch_dir, "reports")
    with pytest.raises(Exception):
        jobs.sql_report_job(spark, f"{tables_root}/sf0.001", [good, SqlSection("Bad", ("X",), statement)], out_dir=out)
    assert not os.path.exists(out)


def test_a_missing_file_fails(spark, scratch_dir):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        SqlSection.from_file(spark, "Gone", ["X"], os.path.join(scratch_dir, "gone.sql"))
