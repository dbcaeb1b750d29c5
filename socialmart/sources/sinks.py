"""Parquet sinks whose writes can be retried after a failure without losing or duplicating rows."""

from collections.abc import Collection, Iterable, Iterator, Sequence
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from socialmart.functions.literals import create_literal_df
from socialmart.sources.folders import Folder

_COMMITTED = "_COMMITTED"
_APPLIED_MARKER = "_APPLIED"
_LOADS_PER_MERGE = 16

_parse_schema = cache(StructType.fromDDL)


def overwrite(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at `path` with `rows` and read it back."""
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


class AppendTable:
    """A table that appends each load as a separate `load_id` partition.

    Rewriting a load overwrites only its partition, which makes appends idempotent.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema = schema

    def loads(self) -> list[int]:
        """Return the existing load IDs in ascending order."""
        return self._folder.partitions("load_id")

    def has_load(self, load_id: int) -> bool:
        """Return whether the partition for `load_id` exists."""
        return self._folder.has(f"load_id={load_id}")

    def empty(self) -> DataFrame:
        """Return an empty DataFrame with the table's schema."""
        return create_literal_df(self._spark, [], self._schema)

    def write(self, rows: DataFrame, load_id: int) -> DataFrame:
        """Write `rows` as one load, creating the table if needed, and return that load."""
        return overwrite(
            rows.to(_parse_schema(self._schema)),
            f"{self._folder.path}/load_id={load_id}",
        )

    def write_from(self, rows: DataFrame, first_load_id: int) -> DataFrame:
        """Replace loads from `first_load_id` onward and return them. `rows` must have `load_id`."""
        self.empty_from(first_load_id)
        loads_df = rows.to(_parse_schema(f"{self._schema}, load_id BIGINT"))
        loads_df.write.mode("append").partitionBy("load_id").parquet(self._folder.path)
        return self.read().filter(f"load_id >= {first_load_id}")

    def empty_from(self, first_load_id: int) -> None:
        """Truncate loads from `first_load_id` onward to discard an interrupted job's output."""
        for load_id in self.loads():
            if load_id >= first_load_id:
                self.write(self.empty(), load_id)

    def replace(self, rows: DataFrame, load_id: int) -> DataFrame:
        """Overwrite the whole table with `rows` as a single load and return it."""
        load_df = rows.to(_parse_schema(self._schema)).withColumn(
            "load_id", F.lit(load_id)
        )
        writer = load_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "static"
        )
        writer.partitionBy("load_id").parquet(self._folder.path)
        return self.read().drop("load_id")

    def clear(self) -> None:
        """Truncate the table."""
        self.replace(self.empty(), load_id=0)

    def read(self, through: int | None = None) -> DataFrame:
        """Read all loads, or those up to and including `through`, with their `load_id`."""
        schema = f"{self._schema}, load_id BIGINT"
        load_ids = self.loads()
        if not load_ids or (through is not None and through < load_ids[0]):
            return create_literal_df(self._spark, [], schema)
        df = self._spark.read.schema(schema).parquet(self._folder.path)
        return df if through is None else df.filter(f"load_id <= {through}")


class VersionedTable:
    """A small table that supports read-modify-write updates and retains every snapshot.

    Spark cannot safely overwrite Parquet files it is reading, so each update goes to a new
    `version` directory, which becomes visible only once its commit marker exists.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema = schema

    def latest_version(self) -> int | None:
        """Return the latest committed version, or None before the first commit."""
        return _latest_version(self._folder)

    def read(self) -> DataFrame:
        """Read the latest committed version."""
        if (version := self.latest_version()) is None:
            return create_literal_df(self._spark, [], self._schema)
        reader = self._spark.read.schema(self._schema)
        return reader.parquet(f"{self._folder.path}/version={version}")

    def prepare(self, rows: DataFrame, version: int) -> None:
        """Stage a version, which readers ignore until it is published."""
        _require_newer_version(self._folder, version)
        overwrite(
            rows.to(_parse_schema(self._schema)),
            f"{self._folder.path}/version={version}",
        )

    def prepare_several(self, rows: DataFrame, first_version: int) -> None:
        """Stage versions from `first_version` onward in one write, partitioned by `version`."""
        _require_newer_version(self._folder, first_version)
        writer = rows.to(
            _parse_schema(f"{self._schema}, version BIGINT")
        ).write.partitionBy("version")
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self._folder.path, "overwrite"
        )

    def publish(self, version: int) -> None:
        """Atomically commit a staged version."""
        self._folder.add_marker(f"version={version}/{_COMMITTED}")


class MergedTable:
    """A plain partitioned Parquet table that supports read-modify-write partition updates.

    New partitions are staged in a journal and marked as committed before they overwrite the old
    ones. The next read or commit completes an interrupted overwrite, so readers see each row once
    and no superseded copy is retained. `partition_by` must be a non-null integer column.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, partition_by: str):
        self.path = path
        self.partition_by = partition_by
        self._spark = spark
        self._schema = schema
        self._journal = Folder(spark, f"{path}_journal")

    def next_version(self) -> int:
        """Return the latest committed version plus one, or 1 for a new table."""
        return (_latest_version(self._journal) or 0) + 1

    def has_version(self, version: int) -> bool:
        """Return whether `version` was committed."""
        return self._journal.has(f"version={version}/{_COMMITTED}")

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the table or the given partitions. The result is valid until the next commit."""
        folders = [Folder(self._spark, self.path)] if self._finish_last_commit() else []
        return _read_partitions(
            self._spark, folders, self._schema, self.partition_by, partitions
        )

    def commit(
        self,
        rows: DataFrame,
        version: int | None = None,
        replaces: Collection[int] = (),
    ) -> None:
        """Overwrite the partitions present in `rows` and truncate any others in `replaces`."""
        version = self.next_version() if version is None else version
        _require_newer_version(self._journal, version)
        entry = Folder(self._spark, f"{self._journal.path}/version={version}")
        rows = rows.to(_parse_schema(self._schema))
        if not self._finish_last_commit():
            _write_partitions(rows, self.path, self.partition_by)
            entry.add_marker(_APPLIED_MARKER)
            entry.add_marker(_COMMITTED)
            return
        with entry.interim_subfolder(
            f"draft={len(entry.partitions('draft'))}"
        ) as staging_dir:
            _write_partitions(rows, staging_dir.path, self.partition_by)
            for partition in replaces:
                staging_dir.add_subfolder(f"{self.partition_by}={partition}")
            entry.add_marker(_COMMITTED)
            self._finish_last_commit()

    def _finish_last_commit(self) -> bool:
        """Apply the latest commit if it is still pending. Return False if there are no commits."""
        if (version := _latest_version(self._journal)) is None:
            return False
        entry = Folder(self._spark, f"{self._journal.path}/version={version}")
        if not entry.has(_APPLIED_MARKER):
            staging_dir = Folder(
                self._spark, f"{entry.path}/draft={entry.partitions('draft')[-1]}"
            )
            staged_df = _read_partitions(
                self._spark, [staging_dir], self._schema, self.partition_by
            )
            writer = staged_df.write.mode("overwrite").option(
                "partitionOverwriteMode", "dynamic"
            )
            writer.partitionBy(self.partition_by).parquet(self.path)
            nonempty_partitions = {
                file.split("/")[-2] for file in staged_df.inputFiles()
            }
            for partition in staging_dir.partitions(self.partition_by):
                if (
                    name := f"{self.partition_by}={partition}"
                ) not in nonempty_partitions:
                    overwrite(
                        staged_df.drop(self.partition_by).limit(0),
                        f"{self.path}/{name}",
                    )
            entry.add_marker(_APPLIED_MARKER)
        return True


class PartitionedLog:
    """A log that uses partition pruning so that lookups scan only the partitions they need.

    `partition_expr` is the SQL expression for a row's partition number. Load IDs are consecutive
    from 1, and rewriting a load replaces it. Every 16th load compacts the previous 15, every 256th
    the previous 255, and so on, so reads touch few directories even for long-running streams.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, partition_expr: str
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema = schema
        self._part = partition_expr

    def parts_of(self, rows: DataFrame) -> set[int]:
        """Return the distinct partition values for `rows`."""
        return {
            partition
            for (partition,) in rows.selectExpr(self._part).distinct().collect()
        }

    def write(self, rows: DataFrame, load_id: int) -> DataFrame:
        """Write `rows` as one load and read them back."""
        load_df = rows.to(_parse_schema(self._schema)).selectExpr(
            "*", f"{load_id}L AS load_id"
        )
        ids_to_compact = [
            i for i in _covering_loads(load_id - 1) if i > load_id - _load_span(load_id)
        ]
        compacted_df = load_df.union(self._read(ids_to_compact)).withColumn(
            "part", F.expr(self._part)
        )
        _write_partitions(
            compacted_df, f"{self._folder.path}/through={load_id}", "part"
        )
        return self._read([load_id]).filter(f"load_id = {load_id}").drop("load_id")

    def read(
        self, through: int | None = None, parts: Collection[int] | None = None
    ) -> DataFrame:
        """Read partitions `parts` of the loads up to and including `through`. Defaults to all."""
        if through is None:
            through = max(self._folder.partitions("through"), default=0)
        return self._read(_covering_loads(through), parts).drop("load_id")

    def _read(
        self, load_ids: Iterable[int], parts: Collection[int] | None = None
    ) -> DataFrame:
        folders = [
            Folder(self._spark, f"{self._folder.path}/through={load_id}")
            for load_id in load_ids
        ]
        schema = f"{self._schema}, load_id BIGINT"
        return _read_partitions(
            self._spark, folders, schema, "part", parts, self._folder.path
        )


def _load_span(load_id: int) -> int:
    """Return the number of loads stored in the directory for `load_id`."""
    quotient, remainder = divmod(load_id, _LOADS_PER_MERGE)
    return 1 if remainder else _LOADS_PER_MERGE * _load_span(quotient)


def _covering_loads(through: int) -> Iterator[int]:
    while through > 0:
        yield through
        through -= _load_span(through)


def _latest_version(folder: Folder) -> int | None:
    versions_desc = reversed(folder.partitions("version"))
    return next(
        (v for v in versions_desc if folder.has(f"version={v}/{_COMMITTED}")), None
    )


def _require_newer_version(folder: Folder, version: int) -> None:
    if version <= (_latest_version(folder) or 0):
        raise ValueError(f"{folder.path} is already past version {version}.")


def _write_partitions(rows: DataFrame, path: str, column: str) -> None:
    writer = rows.hint("rebalance", column).write.partitionBy(column)
    writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(path)


def _read_partitions(
    spark: SparkSession,
    folders: Sequence[Folder],
    schema: str,
    column: str,
    partitions: Collection[int] | None = None,
    base_path: str | None = None,
) -> DataFrame:
    """Read the given `partitions` of `folders` without listing files in other partitions."""
    paths = [
        f"{folder.path}/{column}={partition}"
        for folder in folders
        for partition in folder.partitions(column)
        if partitions is None or partition in partitions
    ]
    if not paths:
        return create_literal_df(spark, [], schema)
    if partitions is None:
        paths = [folder.path for folder in folders]
    reader = spark.read.schema(schema).option("basePath", base_path or folders[0].path)
    return reader.parquet(*paths).to(_parse_schema(schema))
