"""The stored jobs: a refresh that is stopped, and another k for a stored analysis."""

from __future__ import annotations

import pytest

from marketpanel.plans import pipelines
from marketpanel.plans import queries as q

from helpers import spark_rows


@pytest.mark.parametrize("stopped", ["master", "clean", "analysis"])
def test_a_stopped_refresh_leaves_no_mixed_results(spark, data_dir, tmp_path, monkeypatch, stopped):
    """Stages that only pass the number of files on show which delivery a result comes from."""
    fail_after = None

    def stage(name, source):
        def run(given, out, **options):
            value = given.files.selectExpr("count(*) as n") if name == "master" else given
            pipelines.write_table(value, f"{out}/{source}")
            if fail_after == name:
                raise KeyboardInterrupt
        return run

    monkeypatch.setattr(pipelines, "run_build_master", stage("master", "master"))
    monkeypatch.setattr(pipelines, "run_clean", stage("clean", "clean"))
    monkeypatch.setattr(pipelines, "run_analysis", stage("analysis", "correlation_page"))
    refresh = lambda name: pipelines.full_refresh(spark, f"{data_dir}/{name}", str(tmp_path / "out")).first()["n"]
    files = {name: spark.read.parquet(f"{data_dir}/{name}/price_files.parquet").count() for name in ("sf0.001", "odd")}
    assert refresh("sf0.001") == files["sf0.001"]
    fail_after = stopped
    with pytest.raises(KeyboardInterrupt):
        refresh("odd")
    fail_after = None
    assert refresh("sf0.001") == files["sf0.001"]
    assert refresh("odd") == files["odd"]


def test_another_k_changes_the_labels_only(spark, data_dir, tmp_path):
    bars = q.bars_with_source(spark, f"{data_dir}/sf0.001")
    first = spark_rows(pipelines.run_analysis(bars, str(tmp_path), k=3))
    cut = pipelines.recut(spark, str(tmp_path), 2)
    assert {r["cluster_a"] for r in cut.collect()} == {0, 1}
    assert spark_rows(cut.drop("cluster_a", "cluster_b")) == sorted(r[:6] for r in first)


def test_a_refresh_stores_the_master_table_once(spark, data_dir, tmp_path):
    master = pipelines.run_build_master(q.tables(spark, f"{data_dir}/sf0.001"), str(tmp_path / "master"))
    pipelines.run_clean(master, str(tmp_path / "clean"))
    stored = {f.name: set(spark.read.parquet(str(f)).columns) for f in (tmp_path / "clean").iterdir()}
    assert [name for name, columns in stored.items() if columns == set(master.columns)] == ["clean"]


def test_returns_read_costly_bars_once(spark, data_dir):
    bars = q.bars_with_source(spark, f"{data_dir}/sf0.001")
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    q.stored_cells(bars.mapInArrow(counted, bars.schema))
    assert seen.value == bars.count()


def test_a_brush_after_the_first_does_not_clean_again(spark, data_dir, monkeypatch):
    folder = f"{data_dir}/sf0.001"
    first, mix = spark_rows(q.brushed_close_series(spark, folder)), spark_rows(q.cluster_sector_mix(spark, folder, 2))
    sectors = q.quality.company_sector(q.bars_with_source(spark, folder))
    assert first == spark_rows(q.close_series(spark, folder, q.leaf_order(spark, folder).select("Company")))
    assert mix == spark_rows(q.clustering.cluster_sector_mix(q.flat_clusters(spark, folder, 2), sectors))
    monkeypatch.setattr(q, "bars_with_source", None)
    assert spark_rows(q.brushed_close_series(spark, folder)) == first
    assert spark_rows(q.cluster_sector_mix(spark, folder, 2)) == mix
