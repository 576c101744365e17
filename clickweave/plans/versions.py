"""Tables published as numbered versions.

Each run writes its tables into a folder of its own.  Once all are there, one
small file names the folder as the current version.  A file appears whole or not
at all, so readers see all tables of the old run or all of the new one, also when
a run stops halfway.

Switches are never changed or removed: each is a new file with the next number,
and the last one counts.  Making an earlier version current again is one more
switch.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class PublishedTables:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, name: str):
        return self._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")

    def _switches(self) -> list[dict]:
        """All switches so far, in order.  There is one for each publication."""
        folder = self._path("switches")
        if not folder.getFileSystem(self._conf).exists(folder):
            return []
        rows = self.spark.read.schema("switch long, version long, folder string").json(f"{self.root}/switches")
        return [r.asDict() for r in rows.orderBy("switch").collect()]

    def _switch(self, number: int, version: int, folder: str) -> bool:
        """Store a switch; False if another run has stored that number first."""
        draft, final = self._path(f"drafts/{uuid.uuid4().hex}"), self._path(f"switches/{number:09d}.json")
        files = draft.getFileSystem(self._conf)
        files.mkdirs(final.getParent())
        stream = files.create(draft)
        stream.write(bytearray(json.dumps({"switch": number, "version": version, "folder": folder}).encode()))
        stream.close()
        # Renaming without the option to overwrite fails if the target exists.
        context = self._jvm.org.apache.hadoop.fs.FileContext.getFileContext(final.toUri(), self._conf)
        no_options = self.spark.sparkContext._gateway.new_array(self._jvm.org.apache.hadoop.fs.Options.Rename, 0)
        try:
            context.rename(draft, final, no_options)
        except Exception as error:
            if "FileAlreadyExists" not in str(error):
                raise
            files.delete(draft, False)
            return False
        return True

    def publish(self, write: Callable[[str], object]) -> int:
        """Let ``write`` store all tables in a new folder, then make them the
        current version; returns its number.  If ``write`` fails, readers stay on
        the version before, and the number is given to the next run."""
        folder = f"tables/{uuid.uuid4().hex}"
        write(f"{self.root}/{folder}")
        while True:
            switches = self._switches()
            version = max((s["version"] for s in switches), default=0) + 1
            if self._switch(len(switches) + 1, version, folder):
                return version

    def versions(self) -> dict[int, str]:
        """The folder of each published version."""
        return {s["version"]: s["folder"] for s in self._switches()}

    def current(self) -> int | None:
        """The version that readers get; None before the first publication."""
        switches = self._switches()
        return switches[-1]["version"] if switches else None

    def make_current(self, version: int) -> None:
        """Switch readers to a version published earlier."""
        folder = self.versions()[version]
        while not self._switch(len(self._switches()) + 1, version, folder):
            pass

    def folder(self, version: int | None = None) -> str:
        """Where the tables of a version lie, by default the current one.  Readers
        of several tables ask once, so that all come from the same version."""
        switches = self._switches()
        found = [s["folder"] for s in switches if version in (None, s["version"])]
        if not found:
            raise LookupError(f"version {version or 'current'} is not published under {self.root}")
        return f"{self.root}/{found[-1]}"

    def read(self, table: str, version: int | None = None) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder(version)}/{table}")


def version_report(published: PublishedTables, tables: Sequence[str]) -> DataFrame:
    """Rows of each table in each version, and whether readers get that version."""
    report, current = None, published.current()
    for version in sorted(published.versions()):
        folder = published.folder(version)
        for table in tables:
            row = published.spark.read.parquet(f"{folder}/{table}").agg(F.count(F.lit(1)).alias("row_count"))
            row = row.select(
                F.lit(version).cast("long").alias("version"),
                F.lit(table).alias("table_name"),
                "row_count",
                F.lit(version == current).alias("is_current"),
            )
            report = row if report is None else report.unionByName(row)
    return report
