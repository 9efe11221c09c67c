"""The warehouse refresh: bronze to silver to gold, the catalog and the runbook reports."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from reelhouse.config import Settings
from reelhouse.operators import checks, gold, reports
from reelhouse.operators.silver import build_silver
from reelhouse.sources import catalog
from reelhouse.sources.bronze import scan_bronze
from reelhouse.sources.parquet import write_replace
from reelhouse.sources.tables import new_run_folder, read_table, use_utc


def _start(spark: SparkSession, settings: Settings | None = None) -> Settings:
    use_utc(spark)
    return (settings or Settings()).resolve(spark)


def bronze_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed bronze records (one row per record read from a bronze file)."""
    return read_table(spark, tables_dir, "bronze_media_stats")


def silver_of(spark: SparkSession, tables_dir: str, settings: Settings) -> DataFrame:
    return build_silver(bronze_records(spark, tables_dir), settings.clock_col())


def fact_of(spark: SparkSession, tables_dir: str, settings: Settings) -> DataFrame:
    return gold.build_fact(silver_of(spark, tables_dir, settings), settings)


def dim_media_of(spark: SparkSession, tables_dir: str, settings: Settings) -> DataFrame:
    return gold.build_dim_media(silver_of(spark, tables_dir, settings), settings)


@dataclass
class GoldPaths:
    root: str

    @property
    def dim_media(self) -> str:
        return f"{self.root}/dim_media"

    @property
    def dim_visitor(self) -> str:
        return f"{self.root}/dim_visitor"

    @property
    def fact(self) -> str:
        return f"{self.root}/fact_media_engagement"


def refresh_silver(spark: SparkSession, bronze: DataFrame, silver_path: str, settings: Settings) -> int:
    """Type bronze into silver and replace the silver layer; returns the rows written."""
    return write_replace(build_silver(bronze, settings.clock_col()), silver_path, "silver")


def refresh_silver_from_files(spark: SparkSession, bronze_root: str, silver_path: str, settings: Settings) -> int:
    """Read every bronze JSON file under a root (both layouts) and replace silver."""
    return refresh_silver(spark, scan_bronze(spark, bronze_root), silver_path, settings)


def refresh_gold(spark: SparkSession, silver: DataFrame, paths: GoldPaths, settings: Settings) -> dict[str, int]:
    """Rebuild the three gold tables from silver, each replaced in full.

    Refuses an empty silver before writing anything, so earlier gold stays.
    All audit columns share the run's one clock value.
    """
    gold.guard_non_empty(silver)
    counts = {
        "dim_media": write_replace(gold.build_dim_media(silver, settings), paths.dim_media, "dim_media"),
        "dim_visitor": write_replace(gold.build_dim_visitor(spark, settings), paths.dim_visitor, "dim_visitor"),
        "fact": write_replace(gold.build_fact(silver, settings), paths.fact, "fact"),
    }
    return counts


def refresh_warehouse(
    spark: SparkSession, bronze: DataFrame, root: str, settings: Settings
) -> dict[str, int]:
    """Silver and all of gold from bronze, registered in the catalog; returns layer counts."""
    silver_path = f"{root}/silver/media_stats"
    silver_rows = refresh_silver(spark, bronze, silver_path, settings)
    silver = spark.read.parquet(silver_path)
    paths = GoldPaths(f"{root}/gold")
    counts = refresh_gold(spark, silver, paths, settings)
    catalog.create_database(spark, settings.database, f"{root}/catalog/{settings.database}.db")
    catalog.register_gold(spark, settings.database, paths.root)
    return {"bronze": silver_rows, "silver": silver_rows, **counts}


def report_by_name(spark: SparkSession, database: str) -> DataFrame:
    """The flagship star-join report, read from the registered tables."""
    fact = spark.table(f"`{database}`.`fact_media_engagement`")
    dim = spark.table(f"`{database}`.`dim_media`")
    return reports.sort_engagement_report(reports.join_fact_media(fact, dim))


# ---- jobs over the source tables ------------------------------------------------


def build_silver_layer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type every landed bronze record into silver, write it as Parquet, return it."""
    settings = _start(spark)
    path = f"{new_run_folder(spark, 'silver')}/media_stats"
    refresh_silver(spark, bronze_records(spark, tables_dir), path, settings)
    return spark.read.parquet(path)


def build_gold_layer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild gold from silver; returns the fact as written."""
    settings = _start(spark)
    paths = GoldPaths(f"{new_run_folder(spark, 'gold')}/gold")
    refresh_gold(spark, silver_of(spark, tables_dir, settings), paths, settings)
    return spark.read.parquet(paths.fact)


def build_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh silver and gold, register the tables and answer the star-join report by name."""
    settings = _start(spark)
    refresh_warehouse(spark, bronze_records(spark, tables_dir), new_run_folder(spark, "warehouse"), settings)
    return report_by_name(spark, settings.database)


def agg_layer_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of bronze, silver and each gold table, counted while each layer is written."""
    settings = _start(spark)
    counts = refresh_warehouse(spark, bronze_records(spark, tables_dir), new_run_folder(spark, "warehouse"), settings)
    rows = [(layer, counts[layer]) for layer in ("bronze", "silver", "dim_media", "dim_visitor", "fact")]
    return spark.createDataFrame(rows, "layer string, row_count bigint")


def register_warehouse_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build gold, register the three tables by name and report their shapes."""
    db = _registered_gold(spark, tables_dir, _start(spark))
    return catalog.registered_summary(spark, db)


def catalog_create_database(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create the warehouse database when missing; an existing one and its tables stay as they are.

    Returns one row: the database name and whether it existed before the call.
    """
    settings = _start(spark)
    root = new_run_folder(spark, "catalog")
    return catalog.create_database(spark, settings.database, f"{root}/{settings.database}.db")


def build_dim_visitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The visitor dimension as the gold build over the bronze records writes it."""
    settings = _start(spark)
    paths = GoldPaths(f"{new_run_folder(spark, 'gold')}/gold")
    refresh_gold(spark, silver_of(spark, tables_dir, settings), paths, settings)
    return spark.read.parquet(paths.dim_visitor)


def run_runbook_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the five runbook queries by table name and count what each returns."""
    settings = _start(spark)
    refresh_warehouse(spark, bronze_records(spark, tables_dir), new_run_folder(spark, "warehouse"), settings)
    db = settings.database
    fact = spark.table(f"`{db}`.`fact_media_engagement`")
    dim_media = spark.table(f"`{db}`.`dim_media`")
    dim_visitor = spark.table(f"`{db}`.`dim_visitor`")
    queries = {
        "rows_by_date": reports.sort_rows_by_date(reports.rows_by_date(fact)),
        "dim_media": dim_media,
        "dim_visitor": dim_visitor,
        "fact_listing": reports.sort_fact_listing(fact),
        "star_join": reports.join_fact_media(fact, dim_media),
    }
    rows = [(name, df.count()) for name, df in queries.items()]
    return spark.createDataFrame(rows, "query_name string, row_count bigint")


def _registered_gold(spark: SparkSession, tables_dir: str, settings: Settings) -> str:
    """Write gold from the bronze records and register it; returns the database name."""
    root = new_run_folder(spark, "gold")
    paths = GoldPaths(f"{root}/gold")
    refresh_gold(spark, silver_of(spark, tables_dir, settings), paths, settings)
    catalog.create_database(spark, settings.database, f"{root}/catalog/{settings.database}.db")
    catalog.register_gold(spark, settings.database, paths.root)
    return settings.database


def report_dim_media(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The media dimension as registered."""
    db = _registered_gold(spark, tables_dir, _start(spark))
    return spark.table(f"`{db}`.`dim_media`")


def report_dim_visitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The visitor dimension as registered."""
    db = _registered_gold(spark, tables_dir, _start(spark))
    return spark.table(f"`{db}`.`dim_visitor`")


def check_default_visitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the registered visitor dimension holds exactly the default member."""
    settings = _start(spark)
    db = _registered_gold(spark, tables_dir, settings)
    return checks.default_visitor(spark.table(f"`{db}`.`dim_visitor`"), settings)
