"""Risk categories and reviewer groups, the labels the report sections count by."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Risk bands: each label applies below its upper bound (exclusive), checked in order;
# scores from the last bound up are "Highest"; a missing score is "Unscored".
RISK_BANDS = (("Low", Decimal("25")), ("Medium", Decimal("75")), ("High", Decimal("150")))
TOP_CATEGORY = "Highest"
UNSCORED = "Unscored"
RISK_CATEGORIES = ("Low", "Medium", "High", "Highest", "Unscored")
SCORED_CATEGORIES = RISK_CATEGORIES[:-1]

STAFF = "Staff"
VOLUNTEERS = "Volunteers"
UNKNOWN = "Unknown"
REVIEWER_GROUPS = (STAFF, UNKNOWN, VOLUNTEERS)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def risk_category(risk="risk", bands=RISK_BANDS, top: str = TOP_CATEGORY, unscored: str = UNSCORED) -> Column:
    """Category of a DECIMAL risk score; comparisons are exact on the decimal."""
    r = _col(risk)
    expr = F.when(r.isNull(), F.lit(unscored))
    for label, upper in bands:
        expr = expr.when(r < F.lit(upper), F.lit(label))
    return expr.otherwise(F.lit(top))


def category_position(category="risk_category", categories=RISK_CATEGORIES) -> Column:
    """Display position (1-based) of a category."""
    c = _col(category)
    expr = F.when(c == F.lit(categories[0]), F.lit(1))
    for i, name in enumerate(categories[1:], start=2):
        expr = expr.when(c == F.lit(name), F.lit(i))
    return expr


def reviewer_group(is_staff="is_staff") -> Column:
    """Staff or Volunteers by the reviewer's flag; Unknown when the reviewer is null,
    unmatched (flag null after a left join) or the flag itself is null."""
    s = _col(is_staff)
    return F.when(s, F.lit(STAFF)).when(~s, F.lit(VOLUNTEERS)).otherwise(F.lit(UNKNOWN))


def staff_text(is_staff="is_staff") -> Column:
    s = _col(is_staff)
    return F.when(s, F.lit("Yes")).when(~s, F.lit("No")).otherwise(F.lit(""))
