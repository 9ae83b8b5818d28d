"""Report sinks: where published report tables go.

``WarehouseSink`` keeps reports as Parquet tables of the versioned warehouse,
which is the default. ``JdbcSink`` replaces tables in a database through
Spark's JDBC writer; connection URL, credentials, driver and table options
come from the caller.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from salesmart.plans.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass
class WriteStatus:
    table: str
    ok: bool
    rows: int | None = None
    error: str | None = None


class WarehouseSink:
    """Reports as tables of one warehouse namespace."""

    def __init__(self, warehouse: Warehouse, namespace: str = "reports"):
        self.warehouse = warehouse
        self.namespace = namespace
        self.spark = warehouse.spark

    def write(self, name: str, df: DataFrame) -> int:
        """Replace one report table; errors propagate."""
        return self.warehouse.publish(self.namespace, {name: df})[name]

    def write_many(self, reports: dict[str, DataFrame], parallelism: int = 8) -> list[WriteStatus]:
        """Attempt every report, carrying on after failures, and publish the ones
        written in a single commit. Reports run as concurrent Spark jobs."""
        version = self.warehouse.begin(self.namespace)

        def attempt(item: tuple[str, DataFrame]) -> WriteStatus:
            name, df = item
            try:
                rows = version.write(name, df)
                return WriteStatus(name, True, rows)
            except Exception as exc:  # a report's compute or write error
                log.error("report %s failed: %s", name, exc)
                return WriteStatus(name, False, None, _message(exc))

        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            statuses = list(pool.map(attempt, reports.items()))
        if version.written:
            version.commit()
        return statuses

    def read(self, name: str) -> DataFrame:
        return self.warehouse.read(self.namespace, name)

    def tables(self) -> list[str]:
        return self.warehouse.tables(self.namespace)


@dataclass
class JdbcSink:
    """Reports as database tables replaced through JDBC.

    ``options`` carries url, user, password, driver and any writer options such
    as ``createTableOptions``, ``batchsize`` or ``numPartitions``.
    """

    spark: SparkSession
    options: dict[str, str] = field(default_factory=dict)

    def write(self, name: str, df: DataFrame) -> int:
        df.write.format("jdbc").options(**self.options).option("dbtable", name).mode(
            "overwrite"
        ).save()
        return -1

    def write_many(self, reports: dict[str, DataFrame], parallelism: int = 1) -> list[WriteStatus]:
        statuses = []
        for name, df in reports.items():
            try:
                self.write(name, df)
                statuses.append(WriteStatus(name, True))
            except Exception as exc:  # a report's compute or write error
                log.error("report %s failed: %s", name, exc)
                statuses.append(WriteStatus(name, False, None, _message(exc)))
        return statuses

    def read(self, name: str) -> DataFrame:
        return self.spark.read.format("jdbc").options(**self.options).option("dbtable", name).load()


def _message(exc: BaseException) -> str:
    return str(exc).strip() or type(exc).__name__
