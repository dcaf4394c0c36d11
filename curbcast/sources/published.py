"""Atomic publishing of tables as plain files at a fixed path.

Spark writes to a staging directory, a small commit file makes the write current, and the files then move into place:

    closure/data-00000002-all-00000.csv    only the current rows, readable by any CSV, JSON or Parquet reader
    closure/_commits/00000002.json         the names and sizes of these files
    closure/_staging/, closure/_retired/   in-progress writes, and obsolete files from earlier runs

An interrupted write leaves the previous table unchanged. `read` follows the commit, so it returns the complete new
table even if the writer failed while moving files; the next write cleans up. Concurrent writers are not supported.
A writer removes only files that it wrote itself, and everything under `_retired` is safe to delete.
"""

import json
import uuid
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from curbcast.session import to_struct_type, create_small_df
from curbcast.sources.files import HadoopDirectory

# Quotes are escaped by doubling. Unless `charToEscapeQuoteEscaping` is also set, the reader uses NUL and drops it.
STANDARD_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
}
_CSV_DIALECT = {**STANDARD_CSV_OPTIONS, "lineSep": "\n"}
_WRITE_OPTIONS = {
    # Multiline CSV files are not splittable (one task per file), so cap their size.
    "csv": {
        **_CSV_DIALECT,
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "maxRecordsPerFile": "1000000",
    },
    "json": {"ignoreNullFields": "false"},
    "parquet": {},
}
_READ_OPTIONS = {
    # Null is written as an empty field and an empty string as "". Spark reads both as null unless `nullValue` is set
    # to a sentinel that never occurs in the data.
    "csv": {
        **_CSV_DIALECT,
        "nullValue": f"null-{uuid.uuid4().hex}",
        "multiLine": "true",
        "enforceSchema": "false",
        "mode": "FAILFAST",
    },
    "json": {"mode": "FAILFAST"},
    "parquet": {},
}

_COMMITS = "_commits"
_STAGING = "_staging"
_DATA_PREFIX = "data-"
_PARTITION_COLUMN = "part"
_DEFAULT_PARTITION = "all"


class MissingTableError(FileNotFoundError):
    """No table has been published at the path."""


class CorruptTableError(OSError):
    """A table's data files do not match its commit."""


class EmptyResultError(ValueError):
    """A result that is required to be non-empty has no rows and was not published."""


# Maps each partition to its files: the final `name` in the table directory, the `staged` path and the size in `bytes`.
PartitionFiles = dict[str, list[dict]]


@dataclass(frozen=True)
class Commit:
    """A table snapshot: the files of each partition, writer-supplied metadata, the schema and the file format."""

    number: int = 0
    parts: PartitionFiles = field(default_factory=dict)
    notes: dict = field(default_factory=dict)
    schema: str = ""
    file_format: str = ""

    def files(self, partitions: Collection[str] | None = None) -> list[dict]:
        names = (
            self.parts.keys() if partitions is None else self.parts.keys() & partitions
        )
        return [file for name in sorted(names) for file in self.parts[name]]

    def part_sizes(self) -> dict[str, int]:
        return {
            name: sum(file["bytes"] for file in files)
            for name, files in self.parts.items()
        }


class PublishedTable:
    """A file-based table with a declared schema, optionally split into named partitions such as months."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.folder = HadoopDirectory(spark, path)
        self.schema = to_struct_type(schema)
        self.file_format = file_format

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> "PublishedTable":
        """Open an existing table using the schema and format from its latest commit."""
        commit = cls(spark, path, StructType())._published()
        return cls(spark, path, commit.schema, commit.file_format)

    def current(self) -> Commit:
        """Return the latest commit, or an empty commit numbered 0 if there is none."""
        latest = max(
            (name for name in self.folder.children(_COMMITS) if name.endswith(".json")),
            default=None,
        )
        return (
            Commit(**json.loads(self.folder.read_text(f"{_COMMITS}/{latest}")))
            if latest
            else Commit()
        )

    def exists(self) -> bool:
        return self.current().number > 0

    def is_finished(self) -> bool:
        """Return whether the table is published, intact and non-empty."""
        try:
            commit = self._published()
            matches_declared = (commit.schema, commit.file_format) == (
                self.schema.toDDL(),
                self.file_format,
            )
            return (
                self._has_rows(commit.files())
                if matches_declared
                else not self.read().isEmpty()
            )
        except (MissingTableError, CorruptTableError):
            return False

    def locations(self, partitions: Collection[str] | None = None) -> list[str]:
        """Return the file paths of the table or the given partitions, validated against their committed sizes."""
        return [self._location(file) for file in self._published().files(partitions)]

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot. The DataFrame is valid until a later commit replaces one of its files."""
        return self._load(self.locations(partitions))

    def create_if_missing(self) -> "PublishedTable":
        if not self.exists():
            self._commit(Commit(), {})
        return self

    def replace(
        self, df: DataFrame, *, require_rows: bool = False, notes: Mapping | None = None
    ) -> None:
        """Overwrite the entire table with `df`."""
        base = self.current()
        written = self._write(
            base, df.select(self.schema.names).write, _DEFAULT_PARTITION
        )
        if require_rows and not self._has_rows(written[_DEFAULT_PARTITION]):
            raise EmptyResultError(
                f"There are no rows to publish at {self.folder.path}"
            )
        self._commit(base, written, notes)

    def put_part(self, name: str, df: DataFrame) -> None:
        """Write `df` as one partition. Reusing a name overwrites that partition, so retries are idempotent."""
        base = self.current()
        self._commit(
            base,
            base.parts | self._write(base, df.select(self.schema.names).write, name),
        )

    def replace_parts(
        self,
        names: Collection[str],
        df: DataFrame,
        partition_expr: Column,
        notes: Mapping | None = None,
    ) -> None:
        """Atomically drop the named partitions and add `df`, whose rows must not belong to a retained partition.

        `partition_expr` gives each row's partition name. A rebalance shuffle compacts each partition into a few
        files and splits large partitions across tasks.
        """
        base = self.current()
        rebalanced_df = df.select(
            *self.schema.names, partition_expr.alias(_PARTITION_COLUMN)
        ).hint("rebalance", _PARTITION_COLUMN)
        written = self._write(base, rebalanced_df.write.partitionBy(_PARTITION_COLUMN))
        retained = {name: base.parts[name] for name in base.parts.keys() - names}
        if conflicts := written.keys() & retained.keys():
            raise ValueError(
                f"Rows fall into parts that are not being replaced: {sorted(conflicts)}"
            )
        self._commit(base, retained | written, notes)

    def _published(self) -> Commit:
        commit = self.current()
        if commit.number == 0:
            raise MissingTableError(f"Nothing has been published at {self.folder.path}")
        return commit

    def _load(self, paths: list[str]) -> DataFrame:
        if not paths:
            return create_small_df(self.spark, [], self.schema)
        reader = self.spark.read.format(self.file_format).schema(self.schema)
        return reader.options(**_READ_OPTIONS[self.file_format]).load(paths)

    def _has_rows(self, files: list[dict]) -> bool:
        """Return whether the files contain any rows, skipping the read if a CSV file is larger than its header."""
        paths = [self._location(file) for file in files]
        if self.file_format == "csv" and any(
            file["bytes"] > _max_header_bytes(self.schema) for file in files
        ):
            return True
        return not self._load(paths).isEmpty()

    def _location(self, file: dict) -> str:
        for name in (file["name"], file["staged"]):
            if self.folder.size(name) == file["bytes"]:
                return self.folder / name
        raise CorruptTableError(
            f"{self.folder / file['name']} has changed since it was published"
        )

    def _write(
        self, base: Commit, writer: DataFrameWriter, single_partition: str | None = None
    ) -> PartitionFiles:
        """Write to a staging directory, either as a single partition or using the writer's partitioning."""
        staging_dir = self.folder.new_subfolder(_STAGING)
        writer.format(self.file_format).options(
            **_WRITE_OPTIONS[self.file_format]
        ).save(self.folder / staging_dir)

        def list_staged_files(folder: str, partition: str) -> list[dict]:
            staged = [
                f"{folder}/{name}"
                for name in self.folder.children(folder)
                if name.endswith(self.file_format)
            ]
            stem = f"{_DATA_PREFIX}{base.number + 1:08d}-{partition}"
            return [
                {
                    "name": f"{stem}-{index:05d}.{self.file_format}",
                    "staged": name,
                    "bytes": self.folder.size(name),
                }
                for index, name in enumerate(staged)
            ]

        if single_partition:
            return {single_partition: list_staged_files(staging_dir, single_partition)}
        prefix = f"{_PARTITION_COLUMN}="
        partitions = [
            name.removeprefix(prefix)
            for name in self.folder.children(staging_dir)
            if name.startswith(prefix)
        ]
        return {
            partition: list_staged_files(
                f"{staging_dir}/{prefix}{partition}", partition
            )
            for partition in partitions
        }

    def _commit(
        self, base: Commit, partitions: PartitionFiles, notes: Mapping | None = None
    ) -> None:
        commit = Commit(
            base.number + 1,
            partitions,
            dict(notes or {}),
            self.schema.toDDL(),
            self.file_format,
        )
        self.folder.create_text(
            _commit_name(commit.number),
            json.dumps(vars(commit), indent=1, sort_keys=True),
        )
        self._expose(commit)
        if base.number:
            self.folder.retire(_commit_name(base.number))

    def _expose(self, commit: Commit) -> None:
        """Sync the table directory with the commit. Old files are retired first so readers never see duplicates."""
        visible = {
            name for name in self.folder.children() if name.startswith(_DATA_PREFIX)
        }
        staged = {file["name"]: file["staged"] for file in commit.files()}
        for name in visible - staged.keys():
            self.folder.retire(name)
        for name in staged.keys() - visible:
            self.folder.move(staged[name], name)
        for name in self.folder.children(_STAGING):
            self.folder.retire(f"{_STAGING}/{name}")


def _commit_name(number: int) -> str:
    return f"{_COMMITS}/{number:08d}.json"


def _max_header_bytes(schema: StructType) -> int:
    """Return the size in bytes of the CSV header line with every column name quoted."""
    header = ",".join('"' + name.replace('"', '""') + '"' for name in schema.names)
    return len(f"{header}\n".encode())


def publish(
    df: DataFrame, path: str, file_format: str = "csv", *, require_rows: bool = False
) -> DataFrame:
    """Overwrite the table at `path` with `df`, preserving row order, and return the published table."""
    table = PublishedTable(df.sparkSession, path, df.schema, file_format)
    table.replace(df, require_rows=require_rows)
    return table.read()
