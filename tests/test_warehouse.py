"""The warehouse refresh, catalog and runbook reports, read back by table name."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reelhouse.config import Settings
from reelhouse.operators.silver import build_silver
from reelhouse.plans import reports, warehouse
from tests.compare import same_multiset, spark_rows


@pytest.fixture(scope="module")
def tables():
    from tests.conftest import data_dir

    return f"{data_dir()}/sf0.01"


def test_second_refresh_gives_the_same_rows(spark, tables):
    first = spark_rows(warehouse.build_warehouse(spark, tables))
    second = warehouse.build_warehouse(spark, tables)
    assert first == spark_rows(second)
    order = [(r.engagement_date, r.media_name) for r in second.collect()]
    assert order == sorted(order, key=lambda k: (k[0] is None, -(k[0].toordinal() if k[0] else 0), k[1]))


def test_catalog_registration_is_repeatable(spark, tables):
    a = {r.table_name: (r.row_count, r.column_count) for r in warehouse.register_warehouse_catalog(spark, tables).collect()}
    b = {r.table_name: (r.row_count, r.column_count) for r in warehouse.register_warehouse_catalog(spark, tables).collect()}
    assert a == b
    silver = build_silver(spark.read.parquet(f"{tables}/bronze_media_stats.parquet"), Settings().resolve(spark).clock_col())
    assert a["dim_media"] == (silver.select("media_id").distinct().count(), 5)
    assert a["dim_visitor"] == (1, 6)
    assert a["fact_media_engagement"] == (silver.select("media_id", "run_date").distinct().count(), 12)
    cols = [f.name for f in spark.table("media_warehouse.fact_media_engagement").schema.fields]
    assert cols[:2] == ["media_id", "engagement_date"] and len(cols) == 12


def test_create_database_reports_whether_it_existed(spark, tables):
    spark.sql("DROP DATABASE IF EXISTS media_warehouse CASCADE")
    assert warehouse.catalog_create_database(spark, tables).first().existed is False
    assert warehouse.catalog_create_database(spark, tables).first().existed is True


def test_runbook_counts(spark, tables):
    counts = {r.query_name: r.row_count for r in warehouse.run_runbook_checks(spark, tables).collect()}
    assert counts["dim_visitor"] == 1
    assert counts["rows_by_date"] == reports.agg_rows_by_date(spark, tables).count()
    assert counts["star_join"] == reports.join_fact_media(spark, tables).count()
    assert counts["fact_listing"] == reports.build_fact_engagement(spark, tables).count()


def test_layer_counts(spark, tables):
    counts = {r.layer: r.row_count for r in warehouse.agg_layer_counts(spark, tables).collect()}
    bronze = spark.read.parquet(f"{tables}/bronze_media_stats.parquet").count()
    assert counts["bronze"] == counts["silver"] == bronze
    assert counts["dim_visitor"] == 1
    assert counts["fact"] == reports.build_fact_engagement(spark, tables).count()


def test_silver_layer_is_written_whole(spark, tables):
    silver = warehouse.build_silver_layer(spark, tables)
    assert silver.count() == spark.read.parquet(f"{tables}/bronze_media_stats.parquet").count()
    assert silver.select("processed_at").distinct().count() == 1


def test_gold_fact_matches_lazy_fact(spark, tables):
    written = spark_rows(warehouse.build_gold_layer(spark, tables))
    assert same_multiset(written, spark_rows(reports.build_fact_engagement(spark, tables)))


def test_distinct_media_sketch_is_close(spark, tables):
    est = reports.approx_distinct_media_by_date(spark, tables)
    settings = Settings().resolve(spark)
    silver = build_silver(spark.read.parquet(f"{tables}/bronze_media_stats.parquet"), settings.clock_col())
    exact = silver.filter(F.col("run_date").isNotNull()).groupBy("run_date").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("media_id").alias("m")
    )
    rows = est.join(exact, "run_date").collect()
    assert len(rows) == exact.count()
    assert all(r.records == r.n and abs(r.approx_media - r.m) <= 0.05 * r.m for r in rows)


def test_heavy_media_respects_shares(spark, tables):
    out = {r.media_id: r.approx_rows for r in reports.approx_heavy_media(spark, tables).collect()}
    bronze = spark.read.parquet(f"{tables}/bronze_media_stats.parquet").filter("media_id IS NOT NULL")
    n = bronze.count()
    exact = {r.media_id: r["count"] for r in bronze.groupBy("media_id").count().collect()}
    assert all(exact[m] >= 0.005 * n and abs(out[m] - exact[m]) <= 0.001 * n for m in out)
    assert all(m in out for m, c in exact.items() if c >= 0.01 * n)


def test_sorted_reports_keep_their_order(spark, tables):
    rows = [r.engagement_date for r in reports.sort_rows_by_date(spark, tables).collect()]
    dated = [d for d in rows if d is not None]
    assert dated == sorted(dated) and rows[len(dated):] == [None] * (len(rows) - len(dated))
    listing = [(r.engagement_date, r.media_id) for r in reports.sort_fact_listing(spark, tables).collect()]
    key = [(d is None, -(d.toordinal() if d else 0), m is None, m or "") for d, m in listing]
    assert key == sorted(key)


def test_written_layers_have_the_declared_schemas(spark, tables):
    from reelhouse.schemas import DIM_MEDIA, DIM_VISITOR, FACT, SILVER

    warehouse.build_warehouse(spark, tables)
    db = Settings().database
    for name, schema in (("dim_media", DIM_MEDIA), ("dim_visitor", DIM_VISITOR), ("fact_media_engagement", FACT)):
        got = [(f.name, f.dataType) for f in spark.table(f"{db}.{name}").schema.fields]
        assert got == [(f.name, f.dataType) for f in schema.fields], name
    silver = warehouse.build_silver_layer(spark, tables)
    assert [(f.name, f.dataType) for f in silver.schema.fields] == [(f.name, f.dataType) for f in SILVER.fields]
