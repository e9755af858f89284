"""Declared schemas of the input tables.

Jobs read with these schemas instead of inferring them, so a file whose columns
changed type is caught at read time rather than silently reinterpreted.
"""

from pyspark.sql import types as T

REVIEWS = T.StructType(
    [
        T.StructField("review_id", T.LongType()),
        T.StructField("reviewer_id", T.LongType()),
        T.StructField("addon_id", T.LongType()),
        T.StructField("version", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("action", T.StringType()),
        T.StructField("reviewed_at", T.TimestampNTZType()),
        T.StructField("logged_at", T.TimestampNTZType()),
        T.StructField("risk", T.DecimalType(12, 2)),
        T.StructField("points", T.LongType()),
        T.StructField("note", T.StringType()),
    ]
)

REVIEWERS = T.StructType(
    [
        T.StructField("reviewer_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("is_staff", T.BooleanType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)

ADDONS = T.StructType(
    [
        T.StructField("addon_id", T.LongType()),
        T.StructField("guid", T.StringType()),
        T.StructField("slug", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("addon_type", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)

ADDON_VERSIONS = T.StructType(
    [
        T.StructField("version_id", T.LongType()),
        T.StructField("addon_id", T.LongType()),
        T.StructField("version", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("submitted_at", T.TimestampNTZType()),
        T.StructField("file_size", T.LongType()),
    ]
)

REVIEWER_UPDATES = T.StructType(
    [
        T.StructField("update_id", T.LongType()),
        T.StructField("reviewer_id", T.LongType()),
        T.StructField("op", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("is_staff", T.BooleanType()),
        T.StructField("changed_at", T.TimestampNTZType()),
    ]
)

REPORT_DATES = T.StructType([T.StructField("as_of", T.DateType())])

TABLES = {
    "reviews": REVIEWS,
    "reviewers": REVIEWERS,
    "addons": ADDONS,
    "addon_versions": ADDON_VERSIONS,
    "reviewer_updates": REVIEWER_UPDATES,
    "report_dates": REPORT_DATES,
}

REVIEW_COLUMNS = [f.name for f in REVIEWS.fields]
REVIEWER_COLUMNS = [f.name for f in REVIEWERS.fields]
