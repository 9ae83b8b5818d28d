"""Source helpers: JDBC slicing, table listing and configuration."""

from __future__ import annotations

from salesmart.sources.jdbc import slicing_for


def test_slicing_covers_the_bounds_and_caps_partitions():
    s = slicing_for(1, 1000, "id", 8)
    assert s.options() == {"partitionColumn": "id", "lowerBound": "1", "upperBound": "1001",
                           "numPartitions": "8"}
    assert slicing_for(5, 7, "id", 8).partitions == 3
    assert slicing_for(None, None, "id", 8) is None


def test_global_positions_number_rows_in_order_across_partitions(spark):
    from pyspark.sql import functions as F

    from salesmart.functions.ranking import global_positions

    # Made-up keys with many ties, spread over several partitions.
    df = spark.createDataFrame([(i, i % 7) for i in range(1000)], "id int, k int").repartition(5)
    got = {r["id"]: r["position"] for r in global_positions(
        df, [F.col("k").desc(), F.col("id").asc()], "id", partitions=6).collect()}
    expected = sorted(range(1000), key=lambda i: (-(i % 7), i))
    assert got == {i: p + 1 for p, i in enumerate(expected)}


def test_command_line_lists_the_table_jobs():
    from salesmart.__main__ import available_jobs

    jobs = available_jobs()
    assert {"top_products", "star_schema_build", "report_marts_build", "rfm_segments"} <= set(jobs)
    assert "publish_report" not in jobs


def test_command_line_runs_a_job(spark, sf0001, capsys):
    from salesmart.__main__ import main

    assert main(["yearly_sales", sf0001, "--show", "3"]) == 0
    assert "total_revenue" in capsys.readouterr().out
    assert main(["raw_row_count", sf0001, "--show", "0"]) == 0


def test_warehouse_location_comes_from_the_session(spark, tmp_path):
    from salesmart.config import WAREHOUSE_CONF, warehouse_root

    before = spark.conf.get(WAREHOUSE_CONF)
    try:
        spark.conf.set(WAREHOUSE_CONF, str(tmp_path / "wh") + "/")
        assert warehouse_root(spark) == str(tmp_path / "wh")
    finally:
        spark.conf.set(WAREHOUSE_CONF, before)
