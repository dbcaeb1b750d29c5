"""Read input tables as streams, and run streaming queries to completion or indefinitely.

Every streaming job takes the same options. `files_per_batch` limits the micro-batch size. Without
`poll_seconds`, the job processes the available files and returns its table, and a later call with
the same `output_dir` resumes from the checkpoint. With it, the job polls for files until stopped.

Rows can arrive months late and must still be counted, so no job sets a watermark. Job state is
therefore kept in partitioned Parquet logs rather than in a state store, and each batch reads only
the partitions that its rows belong to.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from socialmart.sources.schemas import INPUT_SCHEMAS

FILES_PER_BATCH = 1000


def stream_tables(
    spark: SparkSession,
    input_dir: str,
    table_names: Iterable[str],
    files_per_batch: int,
) -> dict[str, DataFrame]:
    """Read the named input tables as streams, using their declared schemas."""

    def read_stream(name: str) -> DataFrame:
        reader = spark.readStream.schema(INPUT_SCHEMAS[name])
        # A literal path must be a directory, but a glob also matches a single-file table.
        pattern = f"{input_dir}/{{{name}.parquet}}"
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(pattern)

    return {name: read_stream(name) for name in table_names}


def run_stream(
    spark: SparkSession,
    writer: DataStreamWriter,
    table_dir: str,
    poll_seconds: int | None,
) -> None:
    """Run the stream that maintains `table_dir`, resuming from its sibling checkpoint directory."""
    if poll_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{poll_seconds} seconds")
    writer.option(
        "checkpointLocation", f"{table_dir}_checkpoint"
    ).start().awaitTermination()


def append_stream(df: DataFrame, table_dir: str, poll_seconds: int | None) -> DataFrame:
    """Append a stream to a Parquet table with exactly-once semantics, and return the table."""
    spark = df.sparkSession
    writer = df.writeStream.format("parquet").option("path", table_dir)
    run_stream(spark, writer, table_dir, poll_seconds)
    return spark.read.schema(df.schema).parquet(table_dir)
