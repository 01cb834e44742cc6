"""Writing period-partitioned tables and publishing them in the catalog.

Silver and gold are Parquet directories partitioned by integer ``year`` and
``month``. Writers cluster rows by period before writing (a rebalance that
adaptive execution splits when one period is much larger than the others),
so each period gets a few large files instead of one small file per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rxlake.schema import PERIOD
from rxlake.session import new_work_dir


def write_periods(df: DataFrame, path: str, *, dynamic: bool = False,
                  partition_by: tuple[str, ...] = PERIOD, rebalance: bool = True) -> None:
    """Write ``df`` partitioned by period.

    ``dynamic=False`` replaces the whole table; ``dynamic=True`` replaces only
    the periods present in ``df`` and leaves the others as they are.
    ``rebalance=False`` is for inputs already rebalanced by period.
    """
    if rebalance:
        df = df.hint("rebalance", *partition_by)
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic" if dynamic else "static")
        .partitionBy(*partition_by)
        .parquet(path)
    )
    # Cached file listings of this path are stale after an overwrite.
    df.sparkSession.catalog.refreshByPath(path)


def materialize(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` to ``path`` and return the stored copy.

    Cuts the lineage of an expensive input that several branches of a plan
    read (each branch then scans files instead of recomputing shuffles), and
    keeps the intermediate on shared storage, where it survives lost
    executors.
    """
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def stored_copy(df: DataFrame, name: str) -> DataFrame:
    """Store ``df`` in a fresh folder below the shared checkpoint folder and return the stored copy."""
    return materialize(df, f"{new_work_dir(df.sparkSession, name)}/{name}")


def read_periods(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a period-partitioned table; ``schema`` lets an empty table be read."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def qualified(name: str, database: str | None) -> str:
    return f"`{database}`.`{name}`" if database else f"`{name}`"


def ensure_database(spark: SparkSession, database: str | None, location: str) -> None:
    """Create the catalog database at ``location`` unless it exists."""
    if database and not spark.catalog.databaseExists(database):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")


def register_partitioned(spark: SparkSession, name: str, path: str, schema: T.StructType,
                         database: str | None = None,
                         partition_by: tuple[str, ...] = PERIOD) -> str:
    """Publish a partitioned Parquet directory as a catalog table.

    The table is (re)created with integer partition keys taken from
    ``schema`` and its partitions are discovered from the directories, so
    the catalog shows every period on storage, and none that is gone.
    """
    full = qualified(name, database)
    spark.sql(f"DROP TABLE IF EXISTS {full}")
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    parts = ", ".join(f"`{p}`" for p in partition_by)
    spark.sql(f"CREATE TABLE {full} ({cols}) USING parquet PARTITIONED BY ({parts}) "
              f"LOCATION '{path}'")
    spark.catalog.recoverPartitions(full.replace("`", ""))
    spark.catalog.refreshTable(full.replace("`", ""))
    return full


def table_partitions(spark: SparkSession, name: str) -> DataFrame:
    """Partitions of a registered table with the rows each returns."""
    return (spark.table(name).groupBy("year", "month")
            .agg(F.count(F.lit(1)).cast("long").alias("n_rows")))


def drop_periods(spark: SparkSession, table: str, periods: list[tuple]) -> None:
    """Remove periods from a registered partitioned table and its storage.

    An ``INSERT OVERWRITE`` of a static partition with no rows deletes that
    partition, which a dynamic overwrite cannot do: it only replaces periods
    that still have rows.
    """
    schema = T.StructType([f for f in spark.table(table).schema.fields if f.name not in PERIOD])
    spark.createDataFrame([], schema).createOrReplaceTempView("_no_rows")
    for year, month in periods:
        if year is None or month is None:
            # A static partition spec cannot name the NULL partition.
            continue
        spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION (year={int(year)}, "
                  f"month={int(month)}) SELECT * FROM _no_rows")
    spark.catalog.dropTempView("_no_rows")


def write_csv_result(df: DataFrame, path: str) -> DataFrame:
    """Store a result as a CSV file set with a header and read it back.

    The read uses the result's own schema, so types survive; quoting and
    escaping keep commas, quotes, non-ASCII text and trailing spaces intact.
    """
    opts = {"header": "true", "escape": '"', "encoding": "UTF-8",
            "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
            "emptyValue": '""', "nullValue": ""}
    df.write.mode("overwrite").options(**opts).csv(path)
    # An empty string is written quoted and NULL as nothing at all. On read,
    # a bare empty field is NULL; a quoted one comes back as a NUL character
    # (which the parser would otherwise also turn into NULL) and is mapped to
    # the empty string.
    read_opts = {"header": "true", "escape": '"', "encoding": "UTF-8", "multiLine": "true",
                 "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
                 "emptyValue": "\u0000", "mode": "FAILFAST"}
    back = df.sparkSession.read.schema(df.schema).options(**read_opts).csv(path)
    return back.select(*[
        F.when(F.col(f.name) == "\u0000", F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, T.StringType) else F.col(f.name) for f in df.schema.fields])


def sql_to_files(spark: SparkSession, sql: str, args: dict | None, out_dir: str) -> DataFrame:
    """Run parameterised SQL over the catalog, store the result as CSV, return it.

    ``args`` binds named parameters (``:year``) so values are never pasted
    into the SQL text. The rows returned are read back from the stored
    files with the result's schema.
    """
    return write_csv_result(spark.sql(sql, args=args or {}), out_dir)
