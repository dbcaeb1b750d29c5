"""Read input tables from a directory using their declared schemas."""

from collections.abc import Collection, Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from socialmart.functions.literals import create_literal_df
from socialmart.sources.folders import Folder
from socialmart.sources.schemas import INPUT_SCHEMAS

Tables = Mapping[str, DataFrame]


class InputTables(Mapping[str, DataFrame]):
    """Input tables keyed by name, each backed by a Parquet file or directory `<name>.parquet`.

    Tables are loaded lazily, so only those a job reads need to exist. If `only` is given,
    all other tables are returned as empty DataFrames.
    """

    def __init__(
        self, spark: SparkSession, input_dir: str, only: Collection[str] | None = None
    ):
        self._spark = spark
        self._input_dir = input_dir
        self._only = only
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if self._only is not None and name not in self._only:
            return create_literal_df(self._spark, [], INPUT_SCHEMAS[name])
        if name not in self._opened:
            reader = self._spark.read.schema(INPUT_SCHEMAS[name])
            self._opened[name] = reader.parquet(f"{self._input_dir}/{name}.parquet")
        return self._opened[name]

    def __contains__(self, name: object) -> bool:
        return name in INPUT_SCHEMAS and Folder(self._spark, self._input_dir).has(
            f"{name}.parquet"
        )

    def __iter__(self) -> Iterator[str]:
        return iter(INPUT_SCHEMAS)

    def __len__(self) -> int:
        return len(INPUT_SCHEMAS)
