"""Tab-separated text with a header line and double-quote quoting.

Fields holding a tab, newline or double quote are enclosed in double quotes with inner
quotes doubled; an empty field is null (so an empty string reads back as null);
text keeps its blanks and case.  Reading
uses a declared schema (nothing inferred), checks the header against it and fails
on the first line of the wrong width or a value that does not parse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

_COMMON = {
    "sep": "\t",
    "quote": '"',
    "escape": '"',
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "timestampFormat": TIMESTAMP_FORMAT,
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
}


# What an empty field is read as on the way to null.  It must differ from the empty string that a quoted
# empty field is read as, and no text holds it: the code point is never assigned to a character.
NULL_MARK = "\ufdd0null\ufdd0"


def read_tsv(spark: SparkSession, path: str, schema: T.StructType, multi_line: bool = True) -> DataFrame:
    """Typed rows from tab-separated files.

    ``multi_line`` allows quoted fields to span lines; it makes each file one split,
    so many moderate files parallelise better than one huge one.  Turn it off for
    exports known to have no line breaks inside fields, so large files are split."""
    return (
        spark.read.schema(schema)
        .options(**_COMMON)
        .option("nullValue", NULL_MARK)
        .option("mode", "FAILFAST")
        .option("enforceSchema", "false")
        .option("multiLine", "true" if multi_line else "false")
        .option("columnPruning", "false")  # a pruned read does not notice lines of the wrong width
        .csv(path)
    )


def write_tsv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write rows as tab-separated text with one header line per file."""
    df.write.mode(mode).options(**_COMMON).option("nullValue", "").option("emptyValue", '""').option("quoteAll", "false").csv(path)
