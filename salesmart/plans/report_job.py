"""Report publishing jobs.

``publish_reports`` attempts every report, carries on after a failure and
returns one status row per report; ``report_marts_build`` is the whole reporting
job over the published star and the raw table.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.lineage import reliable_checkpoint
from salesmart.functions.money import REVENUE_TYPE, money_sum
from salesmart.operators.reports import MARTS, build_reports_shared, fact_rollup, mart, raw_rollup
from salesmart.plans.star_job import read_star
from salesmart.plans.warehouse import Warehouse
from salesmart.schema import REPORT_NAMES
from salesmart.sources.sinks import WarehouseSink

log = logging.getLogger(__name__)


class ReportsFailed(RuntimeError):
    """Raised after publishing when at least one report could not be written."""


def shared_reports(tables: dict[str, DataFrame], names: list[str] | None = None) -> dict[str, DataFrame]:
    """All reports for one publishing run, computed from two shared rollups.

    The fact and the raw table are each scanned once (both at the same time),
    into small per-key totals that are checkpointed to the session's checkpoint
    folder (reliable storage, so a lost executor does not force a rescan); every
    report then reads those totals or a dimension. An error in a rollup stops the run.
    """
    with ThreadPoolExecutor(max_workers=2) as pool:
        fact_job = pool.submit(reliable_checkpoint, fact_rollup(tables["fact_sales"]))
        raw_job = pool.submit(reliable_checkpoint, raw_rollup(tables["raw"]))
        fact_totals, raw_totals = fact_job.result(), raw_job.result()
    built = build_reports_shared(tables, fact_totals, raw_totals)
    return {n: built[n] for n in (names or REPORT_NAMES)}


def report_sink(report: DataFrame, name: str, sink) -> bool:
    """Replace one report table in ``sink``; True on success, False on any error.

    Compute errors surface during the write, so they are caught here too.
    """
    try:
        sink.write(name, report)
        return True
    except Exception as exc:  # connection, type or compute error
        log.error("report %s was not written: %s", name, exc)
        return False


def publish_reports(spark: SparkSession, reports: dict[str, DataFrame], sink,
                    raise_on_failure: bool = True, parallelism: int = 8) -> DataFrame:
    """Write every report, carrying on after failures.

    Returns (report, ok, error) per report. Logs how many were written and,
    unless ``raise_on_failure`` is False, raises ``ReportsFailed`` at the end
    when any report failed; the successful ones are published either way.
    """
    statuses = sink.write_many(reports, parallelism=parallelism)
    written = sum(s.ok for s in statuses)
    log.info("reports written: %d of %d", written, len(statuses))
    status_df = spark.createDataFrame(
        [(s.table, s.ok, s.error) for s in statuses], "report string, ok boolean, error string"
    ).orderBy("report")
    if raise_on_failure and written < len(statuses):
        failed = sorted(s.table for s in statuses if not s.ok)
        raise ReportsFailed(f"{len(failed)} of {len(statuses)} reports failed: {', '.join(failed)}")
    return status_df


def report_marts_build(warehouse: Warehouse, raw: DataFrame, sink=None,
                       names: list[str] | None = None, raise_on_failure: bool = False) -> DataFrame:
    """Compute the 18 reports from the published star plus ``raw`` and publish them.

    Returns one row: reports_written and reports_total.
    """
    spark = warehouse.spark
    sink = sink or WarehouseSink(warehouse)
    tables = read_star(warehouse)
    tables["raw"] = raw
    reports = shared_reports(tables, names)
    status = publish_reports(spark, reports, sink, raise_on_failure=raise_on_failure)
    return status.agg(
        F.sum(F.col("ok").cast("bigint")).alias("reports_written"),
        F.count(F.lit(1)).alias("reports_total"),
    )


def report_row_counts(sink: WarehouseSink) -> DataFrame:
    """Each report table stored in the sink's namespace with its row count, sorted by name."""
    names = sink.tables()
    spark = sink.spark
    if not names:
        return spark.createDataFrame([], "table_name string, total_rows bigint")
    parts = [
        sink.read(n).agg(F.count(F.lit(1)).alias("total_rows")).select(
            F.lit(n).alias("table_name"), "total_rows"
        )
        for n in names
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("table_name")


def publish_marts(reports: dict[str, DataFrame], sink: WarehouseSink) -> DataFrame:
    """Replace the six mart tables in ``sink``, then count what is stored: one row
    (table_name, report, total_rows) per mart and report, 0 for an empty report."""
    publish_reports(sink.spark, {f"mart_{subject}": mart(subject, reports) for subject in MARTS}, sink)
    parts = [(f"mart_{subject}", name) for subject, names in MARTS.items() for name in names]
    expected = sink.spark.createDataFrame(parts, "table_name string, report string")
    stored = [sink.read(f"mart_{subject}").select("report") for subject in MARTS]
    counts = reduce(DataFrame.unionAll, stored).groupBy("report").agg(F.count(F.lit(1)).alias("total_rows"))
    return expected.join(counts, "report", "left").select(
        "table_name", "report", F.coalesce("total_rows", F.lit(0)).alias("total_rows")
    ).orderBy("table_name", "report")


#: Reports whose total_revenue covers every group, so that it can be added up.
WHOLE_REVENUE_REPORTS = ("revenue_by_category", "monthly_sales", "yearly_sales", "sales_city", "supplier_country")


def revenue_reconciliation(raw: DataFrame, sink: WarehouseSink) -> DataFrame:
    """What the stored reports add up to, beside the revenue of the raw table: one row per report.

    A difference is a finding, not an error: the star leaves out sales without all keys,
    and product ids with several versions count their sales more than once.
    """
    nothing = F.lit(0).cast(REVENUE_TYPE)
    stored = [sink.read(n).select(F.lit(n).alias("table_name"), F.col("total_revenue").cast(REVENUE_TYPE).alias("revenue")) for n in WHOLE_REVENUE_REPORTS]
    totals = reduce(DataFrame.unionAll, stored).groupBy("table_name").agg(money_sum("revenue").alias("revenue"))
    names = sink.spark.createDataFrame([(n,) for n in WHOLE_REVENUE_REPORTS], "table_name string")
    return names.join(totals, "table_name", "left").select(
        "table_name",
        F.coalesce("revenue", nothing).alias("report_revenue"),
        F.coalesce(raw.agg(money_sum("sale_total_price")).scalar(), nothing).alias("raw_revenue"),
    ).withColumn("difference", (F.col("report_revenue") - F.col("raw_revenue")).cast(REVENUE_TYPE))
