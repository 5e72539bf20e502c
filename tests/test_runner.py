"""The command-line runner and the cluster sizing helper."""

from triplake.__main__ import job_names, main
from triplake.session import cluster_conf


def test_runner_lists_every_job():
    names = job_names()
    assert "avg_monthly_total_amount" in names and "lake_full_run" in names
    assert "derived_star" not in names and "source" not in names


def test_runner_prints_a_job(spark, sf0001, capsys):
    main(["avg_monthly_total_amount", sf0001])
    assert "R$ " in capsys.readouterr().out


def test_cluster_conf_sizes_partitions():
    conf = cluster_conf(100 * 1024 ** 4)
    assert int(conf["spark.sql.shuffle.partitions"]) == 100 * 1024 ** 4 // (256 * 1024 ** 2)
    assert cluster_conf(1)["spark.sql.shuffle.partitions"] == "200"
    assert conf["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_run_all_orders_results_and_raises(spark):
    import pytest

    from triplake.plans.concurrent import run_all

    assert run_all([lambda: 1, lambda: 2, lambda: 3]) == [1, 2, 3]

    def boom():
        raise ValueError("boom")

    with pytest.raises(ValueError):
        run_all([lambda: 1, boom])
    spark.sparkContext.setJobGroup("outer", "outer")
    try:
        groups = run_all([lambda: spark.sparkContext.getLocalProperty("spark.jobGroup.id")] * 2)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert groups == ["outer", "outer"]


def test_runner_writes_a_job_result(spark, sf0001, scratch):
    main(["duplicate_report", sf0001, "--out", f"{scratch}/out"])
    written = spark.read.parquet(f"{scratch}/out")
    assert sorted(r.table_name for r in written.collect()) == [
        "green_staging", "green_taxi", "yellow_staging", "yellow_taxi"]
