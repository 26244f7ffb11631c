"""Published tables that are replaced as a whole, so that a reader never finds one missing or half written."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


class VersionedTables:
    """A set of tables under one folder, of which readers always see one complete version.

    A version is written to a folder of its own.  Then an empty file with the version's name appears in ``current``; the
    last name there is the version to read.  Making a file is one step on every file system, so no reader sees half of
    it.  A reader that already opened an older version can finish: this object deletes only versions that it wrote itself,
    and keeps the last ``keep`` of them.
    """

    def __init__(self, spark: SparkSession, path: str, keep: int = 3):
        self.spark, self.path, self.keep = spark, path.rstrip("/"), keep
        self._written: list[str] = []

    def _fs(self, path: str):
        found = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return found.getFileSystem(self.spark._jsc.hadoopConfiguration()), found

    def current(self) -> str | None:
        """Name of the version to read, or None before the first."""
        fs, folder = self._fs(f"{self.path}/current")
        if not fs.exists(folder):
            return None
        return max((s.getPath().getName() for s in fs.listStatus(folder)), default=None)

    def publish(self, tables: dict[str, DataFrame]) -> str:
        """Writes all tables as the next version, then makes it the one to read."""
        number = int((self.current() or "0").split("-")[0]) + 1
        name = f"{number:012d}-{uuid.uuid4().hex[:8]}"
        for table, df in tables.items():
            df.write.parquet(f"{self.path}/versions/{name}/{table}")
        fs, marker = self._fs(f"{self.path}/current/{name}")
        fs.create(marker, False).close()
        self._written.append(name)
        while len(self._written) > self.keep:
            old = self._written.pop(0)
            for part in (f"{self.path}/current/{old}", f"{self.path}/versions/{old}"):
                fs, gone = self._fs(part)
                fs.delete(gone, True)
        return name

    def read(self, table: str) -> DataFrame:
        """A table of the current version; it stays the same version however often the result is used."""
        name = self.current()
        if name is None:
            raise FileNotFoundError(f"nothing was published under {self.path} yet")
        return self.spark.read.parquet(f"{self.path}/versions/{name}/{table}")
