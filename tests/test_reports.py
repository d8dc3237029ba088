"""Result tables in reading order."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.frames import assert_matches_sql
from tunegraph import jobs
from tunegraph.operators import reports
from tunegraph.operators.reports_sql import RESULT_REPORTS_SQL
from tunegraph.plans import store as graph_store


@pytest.mark.parametrize("which", ["odd", "sf0.01"])
def test_reports_in_reading_order(spark, data_root, which, tmp_path):
    data_dir = f"{data_root}/{which}"
    assert_matches_sql(jobs.result_reports(spark, data_dir, str(tmp_path)), data_dir, RESULT_REPORTS_SQL)
    first = reports.report_rows(spark, str(tmp_path / "reports"), top=3)
    assert_matches_sql(first, data_dir, f"SELECT * FROM ({RESULT_REPORTS_SQL}) WHERE position <= 3")
    assert "danceability" in reports.read_report(spark, str(tmp_path / "reports"), "q_artist_avg_stats").columns


def test_positions_run_on_over_the_ranges_of_a_sort(spark, tmp_path):
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        rows = spark.range(1000).select((F.col("id") * 7 % 1000).alias("n"))
        graph_store.write_sorted(rows.repartition(5), [F.desc("n")], str(tmp_path), "numbers")
    finally:
        spark.conf.set(setting, before)
    assert graph_store.read_table(spark, str(tmp_path), "numbers").select("_part").distinct().count() > 1
    found = graph_store.read_sorted(spark, str(tmp_path), "numbers")
    assert sorted(map(tuple, found.select("position", "n").collect())) == [(i + 1, 999 - i) for i in range(1000)]
    top = graph_store.read_sorted(spark, str(tmp_path), "numbers", top=400).select("position").collect()
    assert sorted(r.position for r in top) == list(range(1, 401))
    graph_store.write_sorted(rows.limit(0), [F.desc("n")], str(tmp_path), "none")
    assert graph_store.read_sorted(spark, str(tmp_path), "none").count() == 0
