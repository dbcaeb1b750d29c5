"""Convert the scraper's JSON state and configuration files into input tables."""

from pyspark.sql import DataFrame, SparkSession

from socialmart.operators.frames import union_all
from socialmart.sources.json_files import (
    read_registry,
    read_state_documents,
    read_target_list,
)
from socialmart.sources.schemas import PLATFORMS
from socialmart.sources.sinks import overwrite
from socialmart.workspace import scratch_folder


def load_scraper_files(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the scraper's state documents, target lists and competitor registry as input tables.

    `input_dir` contains the `state` directory and the files `facebook_pages.json`,
    `instagram_pages.json` and `competitors.json`. Returns the row count of each table.
    """
    output_dir = output_dir or scratch_folder(spark, "scraper-files")
    tables = {
        "progress_files": read_state_documents(spark, f"{input_dir}/state"),
        "page_targets": union_all(
            read_target_list(
                spark, f"{input_dir}/{platform.lower()}_pages.json", platform
            )
            for platform in PLATFORMS
        ),
        "competitors": read_registry(spark, f"{input_dir}/competitors.json"),
    }
    return union_all(
        overwrite(df, f"{output_dir}/{name}.parquet").selectExpr(
            f"'{name}' AS table_name", "count(*) AS row_count"
        )
        for name, df in tables.items()
    )
