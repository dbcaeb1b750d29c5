"""Read a scraper's JSON state and configuration files as the equivalent input tables."""

from pyspark.sql import DataFrame, SparkSession

from socialmart.sources.schemas import INPUT_SCHEMAS


def read_state_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read state documents as `progress_files`, using each file's modification time as its ID."""
    files = spark.read.text(path, wholetext=True)
    return files.selectExpr(
        "unix_micros(_metadata.file_modification_time) AS file_id", "value AS body"
    )


def read_target_list(spark: SparkSession, path: str, platform: str) -> DataFrame:
    """Read a JSON array of one platform's pages (`name` and `url`) as `page_targets`."""
    pages = _read_list(spark, path, "name STRING, url STRING")
    return pages.selectExpr(
        f"'{platform}' AS platform", "name AS page", "url AS page_url"
    )


def read_registry(spark: SparkSession, path: str) -> DataFrame:
    """Read a JSON array of companies (`name` and social handles) as `competitors`."""
    schema = INPUT_SCHEMAS["competitors"].replace("company", "name")
    return _read_list(spark, path, schema).withColumnRenamed("name", "company")


def _read_list(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a JSON array, failing fast so that malformed configuration is not treated as empty."""
    return spark.read.json(path, schema, multiLine=True, mode="FAILFAST")
