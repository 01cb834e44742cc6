"""Full refresh: bronze to silver to gold, published in the catalog.

One Spark application runs the stages in order and stops at the first
failure, so gold is never rebuilt from a failed silver. Silver is written
and read back, so the deduplication runs once and every gold table reads
the same stored rows. The cleaning funnel is collected as metrics of the
silver write itself, with no extra pass over bronze.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession

import logging

from rxlake.functions.values import split_period
from rxlake.operators import cleaning, summaries
from rxlake.schema import GOLD_TABLES, SILVER_COLUMNS, SOURCE_LABEL
from rxlake.sources import tables
from rxlake.sources.bronze import register_bronze, scan_folders, scan_layout

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Layout:
    """Where a pipeline keeps its tables, below one root folder."""

    root: str

    @property
    def bronze(self) -> str:
        return f"{self.root}/bronze"

    @property
    def silver(self) -> str:
        return f"{self.root}/silver"

    def gold(self, name: str) -> str:
        return f"{self.root}/gold/{name}"

    @property
    def staging(self) -> str:
        return f"{self.root}/_staging"

    @property
    def checkpoints(self) -> str:
        return f"{self.root}/_checkpoints"

    @property
    def results(self) -> str:
        return f"{self.root}/query-results"

    @property
    def catalog(self) -> str:
        return f"{self.root}/catalog"


def funnel_frame(spark: SparkSession, metrics: dict) -> DataFrame:
    cols = cleaning.FUNNEL_COLUMNS
    return spark.createDataFrame([tuple(int(metrics.get(c) or 0) for c in cols)],
                                 ", ".join(f"{c} bigint" for c in cols))


def write_silver(bronze: DataFrame, path: str, source: str = SOURCE_LABEL,
                 at: _dt.datetime | None = None) -> dict:
    """Clean ``bronze`` and replace the silver table; return the funnel counts.

    The funnel is observed after the rebalance by period, in the stage that
    writes the files: Spark applies metrics of a result stage once per
    partition, so re-run tasks after a lost executor do not count twice.
    """
    obs = Observation("cleaning_funnel")
    classified = split_period(cleaning.classified_records(bronze)) \
        .hint("rebalance", "year", "month") \
        .observe(obs, *cleaning.funnel_observations())
    records = classified.drop("year", "month")
    tables.write_periods(cleaning.silver_from_classified(records, source, at), path,
                         rebalance=False)
    metrics = obs.get
    log.info("cleaning funnel: %s", ", ".join(f"{k}={metrics.get(k)}"
                                              for k in cleaning.FUNNEL_COLUMNS))
    return metrics


def silver_schema(bronze: DataFrame, source: str = SOURCE_LABEL):
    """Schema silver gets from ``bronze``, known without running anything."""
    return cleaning.bronze_to_silver(bronze.limit(0), source).schema


def build_gold(spark: SparkSession, silver: DataFrame, layout: Layout,
               database: str | None = None, at: _dt.datetime | None = None,
               names: tuple[str, ...] = GOLD_TABLES) -> dict[str, str]:
    """Write and register gold tables (all three by default) from stored silver."""
    built = {}
    for name in names:
        df = summaries.GOLD_BUILDERS[name](silver, at)
        tables.write_periods(df, layout.gold(name))
        built[name] = tables.register_partitioned(spark, name, layout.gold(name), df.schema,
                                                  database)
    return built


def full_refresh(spark: SparkSession, bronze: DataFrame, layout: Layout,
                 database: str | None = None, source: str = SOURCE_LABEL,
                 at: _dt.datetime | None = None) -> DataFrame:
    """Rebuild silver and all gold tables from all bronze; return the funnel.

    ``bronze`` is a bronze table (for example :func:`scan_layout` of the
    release directories). Every table is replaced whole, so periods that no
    longer have rows disappear, and a rerun on unchanged bronze gives the
    same rows.
    """
    if at is None:
        at = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    tables.ensure_database(spark, database, layout.catalog)
    metrics = write_silver(bronze, layout.silver, source, at)
    schema = silver_schema(bronze, source)
    tables.register_partitioned(spark, "silver", layout.silver, schema, database)
    silver = tables.read_periods(spark, layout.silver, schema)
    build_gold(spark, silver, layout, database, at)
    return funnel_frame(spark, metrics)


def clean_releases(spark: SparkSession, layout: Layout, database: str | None = None,
                   source: str = SOURCE_LABEL, at: _dt.datetime | None = None) -> DataFrame:
    """Clean every monthly release directory into silver and publish it.

    Registers bronze with its merged schema, replaces silver, registers it
    with integer period partitions and returns the stored silver rows.
    """
    tables.ensure_database(spark, database, layout.catalog)
    register_bronze(spark, layout.bronze, database=database)
    bronze = scan_layout(spark, layout.bronze)
    write_silver(bronze, layout.silver, source, at)
    schema = silver_schema(bronze, source)
    name = tables.register_partitioned(spark, "silver", layout.silver, schema, database)
    return spark.table(name).select(*SILVER_COLUMNS)


def refresh_releases(spark: SparkSession, layout: Layout, database: str | None = None,
                     source: str = SOURCE_LABEL, at: _dt.datetime | None = None) -> DataFrame:
    """Full refresh from the release directories: register bronze, rebuild
    silver and gold, register them; returns the cleaning funnel."""
    register_bronze(spark, layout.bronze, database=database)
    return full_refresh(spark, scan_layout(spark, layout.bronze), layout, database, source, at)


def take_over_folders(spark: SparkSession, root: str, layout: Layout, source: str = SOURCE_LABEL,
                      at: _dt.datetime | None = None) -> DataFrame:
    """Clean the plain release folders below ``root`` into silver, whatever the types and headers of their files.

    The folders are read as they are. Returns the stored silver rows.
    """
    bronze = scan_folders(spark, root)
    write_silver(bronze, layout.silver, source, at)
    return tables.read_periods(spark, layout.silver, silver_schema(bronze, source))
