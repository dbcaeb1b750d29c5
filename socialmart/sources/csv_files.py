"""Read and write spreadsheet-compatible CSV files (RFC 4180) with a header row."""

from pyspark.sql import DataFrame, SparkSession

_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    # If unset, this defaults to NUL, which strips NUL characters from quoted fields.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Multiline CSV files are not splittable, so each file is read by a single task.
_ROWS_PER_FILE = 1_000_000


def write_csv(rows: DataFrame, path: str) -> None:
    """Write `rows` to a directory of CSV files. Nulls and empty strings become empty fields."""
    writer = rows.write.options(
        **_CSV_OPTIONS, lineSep="\n", maxRecordsPerFile=_ROWS_PER_FILE
    )
    writer.mode("overwrite").csv(path, emptyValue="")


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read CSV files with the given `schema`, treating empty fields as null.

    Fails fast if a header does not match the schema or a value cannot be parsed as its column's
    type, rather than loading values into the wrong columns.
    """
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    return reader.schema(schema).csv(path)
