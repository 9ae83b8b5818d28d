"""Versioned publishing: all-or-nothing commits, failed reports, sinks, audits."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from salesmart.operators import reports, star
from salesmart.plans import report_job, star_job
from salesmart.plans.warehouse import Warehouse
from salesmart.schema import REPORT_NAMES, STAR_TABLES
from salesmart.sources.sinks import WarehouseSink
from salesmart.sources.tables import read_raw


@pytest.fixture()
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


def test_unpublished_versions_are_invisible(spark, warehouse):
    first = spark.createDataFrame([(1,), (2,)], "x int")
    warehouse.publish("ns", {"t": first})
    pending = warehouse.begin("ns")
    pending.write("t", spark.createDataFrame([(9,)], "x int"))
    assert sorted(r.x for r in warehouse.read("ns", "t").collect()) == [1, 2]
    pending.commit()
    assert [r.x for r in warehouse.read("ns", "t").collect()] == [9]


def test_append_versions_add_to_the_latest_replacement(spark, warehouse):
    warehouse.publish("ns", {"t": spark.createDataFrame([(1,)], "x int")})
    warehouse.publish("ns", {"t": spark.createDataFrame([(2,)], "x int")}, mode="append", tag="b1")
    assert sorted(r.x for r in warehouse.read("ns", "t").collect()) == [1, 2]
    assert warehouse.published_tags("ns") == {"b1"}
    warehouse.publish("ns", {"t": spark.createDataFrame([(3,)], "x int")})
    assert [r.x for r in warehouse.read("ns", "t").collect()] == [3]


def test_listing_does_not_ask_for_each_name(warehouse, tmp_path, monkeypatch):
    names = [f"{i:03}, a b.json" for i in range(300)]
    (tmp_path / "many").mkdir()
    for name in names:
        (tmp_path / "many" / name).write_text("{}")
    client, asked = warehouse._fs._fs._gateway_client, []
    send = client.send_command
    monkeypatch.setattr(client, "send_command", lambda command, *more, **named: (asked.append(command), send(command, *more, **named))[1])
    assert warehouse._fs.list_names(str(tmp_path / "many")) == names
    assert len(asked) < len(names) / 2


def test_discarded_version_leaves_nothing(spark, warehouse, tmp_path):
    pending = warehouse.begin("ns")
    pending.write("t", spark.createDataFrame([(1,)], "x int"))
    pending.discard()
    assert not warehouse.has_table("ns", "t")


def test_failing_report_does_not_block_the_others(spark, warehouse, sf0001):
    raw = read_raw(spark, sf0001)
    t = star.build_star(raw)
    t["raw"] = raw
    built = reports.build_reports(t)
    # A report whose computation fails at run time (a made-up bad expression).
    built["top_stores"] = built["top_stores"].withColumn(
        "total_revenue", F.raise_error(F.lit("made-up failure")).cast("decimal(20,2)")
    )
    sink = WarehouseSink(warehouse)
    with pytest.raises(report_job.ReportsFailed):
        report_job.publish_reports(spark, built, sink)
    status = report_job.publish_reports(spark, built, sink, raise_on_failure=False)
    rows = {r["report"]: (r["ok"], r["error"]) for r in status.collect()}
    assert len(rows) == 18
    assert rows["top_stores"][0] is False and rows["top_stores"][1]
    assert all(ok and err is None for name, (ok, err) in rows.items() if name != "top_stores")
    assert sorted(sink.tables()) == sorted(n for n in REPORT_NAMES if n != "top_stores")


def test_report_sink_returns_false_instead_of_raising(spark, warehouse, sf0001):
    raw = read_raw(spark, sf0001)
    sink = WarehouseSink(warehouse)
    assert report_job.report_sink(reports.top_stores(raw), "top_stores", sink) is True
    broken = reports.top_stores(raw).withColumn("store_name", F.raise_error(F.lit("made-up failure")))
    assert report_job.report_sink(broken, "top_stores", sink) is False
    assert sink.read("top_stores").count() == 5


def test_star_build_counts_match_the_stored_tables(spark, warehouse, sf0001):
    raw = read_raw(spark, sf0001)
    built = {r["table_name"]: r["rows"] for r in star_job.star_schema_build(raw, warehouse).collect()}
    stored = {r["table_name"]: r["rows"] for r in star_job.star_row_counts(warehouse).collect()}
    assert built == stored
    assert sorted(built) == sorted(STAR_TABLES)
    for name, df in star.build_star(raw).items():
        assert built[name] == df.count()


def test_incremental_refresh_equals_a_full_rebuild(spark, tmp_path, sf0001, sf001):
    first = read_raw(spark, sf0001)
    batch = read_raw(spark, sf001)
    warehouse = Warehouse(spark, str(tmp_path / "inc"))
    warehouse.publish("raw", {"mock_data": first})
    star_job.star_schema_build(first, warehouse)
    star_job.incremental_star_refresh(batch, warehouse)
    full = star.build_star(first.unionByName(batch))
    for name in STAR_TABLES:
        got = warehouse.read(star_job.STAR, name)
        assert got.exceptAll(full[name]).isEmpty() and full[name].exceptAll(got).isEmpty(), name


def test_unused_versions_lists_superseded_and_unpublished_folders(spark, warehouse):
    warehouse.publish("ns", {"t": spark.createDataFrame([(1,)], "x int")})
    first = warehouse.table_versions("ns", "t")[0]
    warehouse.publish("ns", {"t": spark.createDataFrame([(2,)], "x int")})
    pending = warehouse.begin("ns")
    pending.write("t", spark.createDataFrame([(3,)], "x int"))
    unused = set(warehouse.unused_versions("ns"))
    assert unused == {first.rsplit("/", 1)[0], pending.path("t").rsplit("/", 1)[0]}
    assert [r.x for r in warehouse.read("ns", "t").collect()] == [2]


def test_an_append_that_commits_after_an_overwrite_is_kept(spark, warehouse):
    slow = warehouse.begin("ns", mode="append")
    slow.write("t", spark.createDataFrame([(2,)], "x int"))
    warehouse.publish("ns", {"t": spark.createDataFrame([(1,)], "x int")})
    slow.commit()
    assert sorted(r.x for r in warehouse.read("ns", "t").collect()) == [1, 2]


class _StopsBeforeTheStar(Warehouse):
    """A warehouse that fails between a refresh's two commits."""

    def publish(self, namespace, *args, **kwargs):
        if namespace == star_job.STAR:
            raise RuntimeError("made-up stop")
        return super().publish(namespace, *args, **kwargs)


def test_refresh_run_again_after_a_stop_adds_its_batch_once(spark, tmp_path, sf0001):
    raw = read_raw(spark, sf0001)
    first, batch = raw.where("id % 3 > 0"), raw.where("id % 3 = 0")
    root = str(tmp_path / "inc")
    warehouse = Warehouse(spark, root)
    warehouse.publish("raw", {"mock_data": first})
    star_job.star_schema_build(first, warehouse)
    with pytest.raises(RuntimeError):
        star_job.incremental_star_refresh(batch, _StopsBeforeTheStar(spark, root), tag="b1")
    for _ in range(2):
        star_job.incremental_star_refresh(batch, warehouse, tag="b1")
    everything = first.unionByName(batch)
    assert warehouse.read("raw", "mock_data").count() == everything.count()
    for name, full in star.build_star(everything).items():
        assert warehouse.read(star_job.STAR, name).count() == full.count(), name


def test_marts_are_stored_with_every_row_of_their_reports(spark, warehouse, sf0001):
    raw = read_raw(spark, sf0001)
    tables = star.build_star(raw) | {"raw": raw}
    sink = WarehouseSink(warehouse, "marts")
    for _ in range(2):
        counts = report_job.publish_marts(report_job.shared_reports(tables), sink).collect()
    assert len(counts) == 18 and len(sink.tables()) == 6
    built = reports.build_reports(tables)
    assert {r["report"]: r["total_rows"] for r in counts} == {name: df.count() for name, df in built.items()}
