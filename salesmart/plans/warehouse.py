"""Versioned Parquet warehouse with all-or-nothing publishing.

Tables live in namespaces (``raw``, ``star``, ``reports`` ...). A job writes its
tables into a fresh version folder ``<root>/<namespace>/<version>/<table>`` that
no reader looks at, and publishes them together by creating one commit record
``<root>/<namespace>/_commits/<version>.json`` (written aside, then renamed into
place). Readers resolve each table through the commit records only, so they see
either every table of a version or none of it: a job that fails or is stopped
mid-write leaves the previously published tables untouched, and rerunning it
simply writes a new version.

A commit record either replaces a table (``overwrite``) or adds files to it
(``append``); a table's current rows are those of its latest replacing version
plus every later appending version. Versions count in the order of their commits:
each commit takes the number after the highest one published, so neither a long
write nor a slow clock can hide it.
"""

from __future__ import annotations

import json
import logging
import uuid
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from salesmart.config import warehouse_root

log = logging.getLogger(__name__)

COMMITS = "_commits"

# Parsed commit records by full path. Records never change once published, so
# they are read once per process, whichever Warehouse object asks.
_RECORDS: dict[str, dict] = {}


def _new_version() -> str:
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


class _FileSystem:
    """The few Hadoop FileSystem calls the warehouse needs, on any Hadoop URI."""

    def __init__(self, spark: SparkSession, root: str):
        self._gateway, self._jvm = spark.sparkContext._gateway, spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._path(root).getFileSystem(conf)

    def _path(self, p: str):
        return self._jvm.org.apache.hadoop.fs.Path(p)

    def exists(self, p: str) -> bool:
        return bool(self._fs.exists(self._path(p)))

    def list_names(self, p: str) -> list[str]:
        if not self.exists(p):
            return []
        # One string for all names: asking for each in turn would take most of a stream's time after many commits.
        found = self._fs.listStatus(self._path(p))
        objects = self._gateway.new_array(self._jvm.java.lang.Object, len(found))
        self._jvm.java.lang.System.arraycopy(self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(found), 0, objects, 0, len(found))
        joined = str(self._jvm.org.apache.commons.lang3.StringUtils.join(objects, "\n"))
        return sorted(path.rsplit("/", 1)[-1] for path in joined.split("\n") if path)

    def write_text_atomically(self, p: str, text: str) -> None:
        target = self._path(p)
        self._fs.mkdirs(target.getParent())
        tmp = self._path(f"{target.getParent().toString()}/.{target.getName()}.{uuid.uuid4().hex}.tmp")
        out = self._fs.create(tmp, False)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()
        if not self._fs.rename(tmp, target):
            raise OSError(f"could not publish commit record {p}")

    def delete(self, p: str) -> None:
        self._fs.delete(self._path(p), True)

    def read_text(self, p: str) -> str:
        stream = self._fs.open(self._path(p))
        try:
            return str(self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()


@dataclass
class Version:
    """A version being written; invisible to readers until ``commit``."""

    warehouse: "Warehouse"
    namespace: str
    version: str
    mode: str = "overwrite"
    written: dict[str, int | None] = field(default_factory=dict)
    tag: str | None = None
    modes: dict[str, str] = field(default_factory=dict)

    def path(self, table: str) -> str:
        return f"{self.warehouse.root}/{self.namespace}/{self.version}/{table}"

    def write(self, table: str, df: DataFrame, mode: str | None = None) -> int:
        """Write one table of this version and return the number of rows written.

        ``mode`` overrides the version's mode for this table (``append`` adds the
        rows to the table, ``overwrite`` replaces it). The count is observed during
        the write itself, so the table is not scanned a second time.
        """
        if mode:
            self.modes[table] = mode
        obs = Observation(f"rows_{table}_{uuid.uuid4().hex[:6]}")
        df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(
            self.path(table)
        )
        rows = int(obs.get["rows"])
        self.written[table] = rows
        return rows

    def discard(self) -> None:
        """Remove this version's folder; it was never published, so no reader saw it."""
        self.warehouse._fs.delete(f"{self.warehouse.root}/{self.namespace}/{self.version}")

    def commit(self) -> None:
        """Publish every table written so far, all at once."""
        published = self.warehouse.commits(self.namespace)
        order = 1 + max((r.get("order", 0) for r in published), default=0)
        record = {"order": order, "version": self.version, "mode": self.mode, "tables": self.written, "tag": self.tag,
                  "modes": self.modes}
        self.warehouse._fs.write_text_atomically(
            self.warehouse._commit_path(self.namespace, self.version), json.dumps(record)
        )
        log.info("published %s/%s: %s", self.namespace, self.version, sorted(self.written))


class Warehouse:
    """Parquet tables under one root folder, published through commit records."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or warehouse_root(spark)).rstrip("/")
        self._fs = _FileSystem(spark, self.root)

    def _commit_path(self, namespace: str, version: str) -> str:
        return f"{self.root}/{namespace}/{COMMITS}/{version}.json"

    def begin(self, namespace: str, mode: str = "overwrite", tag: str | None = None) -> Version:
        """Start a new version. ``tag`` names the unit of work it publishes (such as
        a stream's micro-batch), so a replay can see that it is already published."""
        if mode not in ("overwrite", "append"):
            raise ValueError(f"unknown publish mode {mode!r}")
        return Version(self, namespace, _new_version(), mode, tag=tag)

    def published_tags(self, namespace: str) -> set[str]:
        return {r["tag"] for r in self.commits(namespace) if r.get("tag")}

    def publish(self, namespace: str, tables: dict[str, DataFrame], mode: str = "overwrite",
                tag: str | None = None) -> dict[str, int]:
        """Write all ``tables`` into one new version and publish them together."""
        version = self.begin(namespace, mode, tag)
        for name, df in tables.items():
            version.write(name, df)
        version.commit()
        return dict(version.written)

    def commits(self, namespace: str) -> list[dict]:
        """Commit records of a namespace, in the order in which they were published."""
        folder = f"{self.root}/{namespace}/{COMMITS}"
        names = [n for n in self._fs.list_names(folder) if n.endswith(".json") and not n.startswith(".")]
        records = []
        for n in names:
            path = f"{folder}/{n}"
            if path not in _RECORDS:
                _RECORDS[path] = json.loads(self._fs.read_text(path))
            records.append(_RECORDS[path])
        return sorted(records, key=lambda r: (r.get("order", 0), r["version"]))

    def table_versions(self, namespace: str, table: str) -> list[str]:
        """Folders holding the current rows of ``table``, oldest first."""
        paths: list[str] = []
        for record in self.commits(namespace):
            if table not in record["tables"]:
                continue
            path = f"{self.root}/{namespace}/{record['version']}/{table}"
            if record.get("modes", {}).get(table, record["mode"]) == "overwrite":
                paths = [path]
            else:
                paths.append(path)
        return paths

    def tables(self, namespace: str) -> list[str]:
        """Names of the published tables of a namespace, sorted."""
        names: set[str] = set()
        for record in self.commits(namespace):
            names.update(record["tables"])
        return sorted(names)

    def unused_versions(self, namespace: str) -> list[str]:
        """Version folders of a namespace that no current table reads: superseded
        versions and versions never published (failed or stopped runs).

        Listing only; removing them is left to the operator, since a reader that
        resolved an older version may still be using it.
        """
        live = {p.rsplit("/", 2)[-2] for t in self.tables(namespace) for p in self.table_versions(namespace, t)}
        folder = f"{self.root}/{namespace}"
        return [f"{folder}/{name}" for name in self._fs.list_names(folder)
                if name != COMMITS and not name.startswith(".") and name not in live]

    def has_table(self, namespace: str, table: str) -> bool:
        return bool(self.table_versions(namespace, table))

    def read(self, namespace: str, table: str) -> DataFrame:
        paths = self.table_versions(namespace, table)
        if not paths:
            raise LookupError(f"no published table {namespace}.{table} under {self.root}")
        return self.spark.read.parquet(*paths)
