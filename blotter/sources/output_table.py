"""Versioned Parquet tables that stay readable if a job fails at any point.

Each write goes to a new version folder, such as `<table>/v00000001`, and is committed by a marker file.
Readers use the latest committed version, so they never see a partial write, and nothing is ever
overwritten, renamed or deleted. Concurrent writers are not supported.
"""

import json
from collections.abc import Iterable
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from blotter.sources.filesystem import Folder, escape_glob

_VERSION_PATTERN = "v" + "[0-9]" * 8
_MANIFEST_FILE = "_contents.json"
_FINISHED_MARKER = "_FINISHED"


@dataclass(frozen=True)
class Version:
    """A table snapshot produced by one write.

    `folders` maps its data folders, oldest first, to their sizes in bytes. `batch` is the writer's
    batch ID, used to detect replayed batches.
    """

    name: str
    schema: dict
    folders: dict[str, int]
    batch: int | None


class OutputTable:
    """A versioned Parquet table with atomic commits."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str | None = None
    ):
        """If `schema` is given, a table with no committed version reads as empty instead of raising an error."""
        self.spark = spark
        self.folder = Folder(spark, path)
        self._schema = schema
        self._last_number = 0

    def current(self) -> Version | None:
        """Return the latest committed version, if any."""
        names = map(_version_name, range(self._newest_number(), 0, -1))
        name = next(
            (name for name in names if self.folder.holds(f"{name}/{_FINISHED_MARKER}")),
            None,
        )
        return name and Version(
            **json.loads(self.folder.read_text(f"{name}/{_MANIFEST_FILE}"))
        )

    def last_batch(self) -> int:
        """Return the batch ID of the latest committed version, or -1 if there is none."""
        version = self.current()
        return -1 if version is None or version.batch is None else version.batch

    def read(self) -> DataFrame:
        """Read the latest committed version."""
        version = self.current()
        if version is not None:
            return self.read_folders(version, version.folders)
        if self._schema is None:
            raise FileNotFoundError(f"{self.folder.path} holds no finished table.")
        return _empty_dataframe(self.spark, self._schema)

    def read_folders(self, version: Version, folders: Iterable[str]) -> DataFrame:
        """Read the given data folders of a version."""
        schema = StructType.fromJson(version.schema)
        paths = [escape_glob(self.folder / name) for name in folders]
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else _empty_dataframe(self.spark, schema)
        )

    def replace(self, df: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Atomically replace the table's contents with `df` and read back the new version."""
        version = self.draft(df, batch_id)
        self.commit(version)
        return self.read_folders(version, version.folders)

    def draft(
        self,
        df: DataFrame,
        batch_id: int | None = None,
        partition_col: str | None = None,
    ) -> Version:
        """Write a version that is invisible to readers until committed. Its schema excludes `partition_col`."""
        name = _version_name(self._newest_number() + 1)
        partition_cols = [partition_col] if partition_col else []
        df.write.parquet(self.folder / name, partitionBy=partition_cols)
        partitions = self._parts(name) if partition_col else [name]
        return Version(
            name,
            df.drop(*partition_cols).schema.jsonValue(),
            {p: self.folder.size(p) for p in partitions},
            batch_id,
        )

    def commit(self, version: Version) -> None:
        """Commit a draft version. The marker file is empty and written last, which makes the commit atomic."""
        self.folder.write_text(
            f"{version.name}/{_MANIFEST_FILE}", json.dumps(asdict(version))
        )
        self.folder.write_text(f"{version.name}/{_FINISHED_MARKER}", "")

    def unused_folders(self) -> list[str]:
        """List superseded or uncommitted folders from older versions, for the table's owner to clean up."""
        version = self.current()
        if version is None:
            return []
        referenced_versions = {folder.partition("/")[0] for folder in version.folders}
        older_versions = [
            name
            for name in self.folder.names_descending(_VERSION_PATTERN)
            if name < version.name
        ]
        candidates = (
            path
            for name in older_versions
            for path in (self._parts(name) if name in referenced_versions else [name])
        )
        return [
            self.folder / path for path in candidates if path not in version.folders
        ]

    def _parts(self, version_name: str) -> list[str]:
        return [
            f"{version_name}/{partition}"
            for partition in self.folder.names_descending(f"{version_name}/*=*")
        ]

    def _newest_number(self) -> int:
        """Return the highest version number, listing the folder once and then probing for later versions."""
        number = self._last_number or int(
            next(self.folder.names_descending(_VERSION_PATTERN), "v0")[1:]
        )
        while self.folder.holds(_version_name(number + 1)):
            number += 1
        self._last_number = number
        return number


def _version_name(number: int) -> str:
    return f"v{number:08d}"


def _empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    columns = [lit(None).cast(field.dataType).alias(field.name) for field in fields]
    return spark.range(0).select(columns).limit(0)
