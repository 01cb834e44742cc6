"""Reading and writing bronze: raw record files grouped by release directory.

Two shapes carry the same rows:

* the *bronze table*: one DataFrame with the file columns ``resource_id``,
  ``batch_num``, ``file_written_at`` and the record columns in feed spelling;
* the *bronze layout* on storage: ``<root>/resource_id=<release>/`` holding
  Parquet files with ``batch_num``, ``file_written_at`` and the record columns
  the release carries. A release that lacks a column simply has no such column
  in its files; the reader merges the column sets.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rxlake.functions.names import normalise_columns, normalise_name
from rxlake.schema import BRONZE_RECORD_COLUMNS, BRONZE_TYPES, FILE_COLUMNS, RELEASE_PREFIX
from rxlake.sources.tables import qualified

FOOTERS_AT_ONCE = 16


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table, such as a bronze table or a reply log."""
    return spark.read.parquet(path)


def releases(bronze: DataFrame, prefix: str = RELEASE_PREFIX) -> DataFrame:
    """Rows of monthly release directories only (case-sensitive prefix match).

    The prefix test is pushed to the Parquet scan, and to directory pruning
    when ``resource_id`` is a partition column.
    """
    return bronze.where(F.col("resource_id").startswith(prefix))


def record_columns(df: DataFrame) -> list[str]:
    """Every column of ``df`` except the three that describe the file."""
    return [c for c in df.columns if c not in FILE_COLUMNS]


def conform_records(df: DataFrame) -> DataFrame:
    """Give bronze the full record schema: missing known columns read as NULL.

    Known record columns come first in feed order; unknown columns pass
    through after them, so an open schema keeps its extra columns. Headers are
    compared by their normalised names, so ``Year Month`` is ``YEAR_MONTH``.
    """
    def column(c: str) -> Column:
        return F.col("`" + c.replace("`", "``") + "`")

    spelled = {normalise_name(c): c for c in reversed(df.columns)}
    found = {c: c if c in df.columns else spelled.get(c.lower()) for c in BRONZE_RECORD_COLUMNS}
    known = [(column(raw) if raw else F.lit(None).cast(BRONZE_TYPES[c])).alias(c) for c, raw in found.items()]
    files = [F.col(c) for c in FILE_COLUMNS if c in df.columns]
    extra = [column(c) for c in df.columns if c not in found.values() and c not in FILE_COLUMNS]
    return df.select(*files, *known, *extra)


def write_layout(bronze: DataFrame, root: str) -> None:
    """Write bronze rows into the release layout under ``root``.

    Each release directory present in ``bronze`` is replaced whole (dynamic
    partition overwrite at release level), so a rerun with fewer files leaves
    no stale files behind; other releases are untouched. Rows are clustered by
    release and file so each task writes few files.
    """
    cols = ["batch_num", "file_written_at"] + record_columns(bronze)
    cols = [c for c in dict.fromkeys(cols) if c in bronze.columns and c != "resource_id"]
    (
        bronze.select("resource_id", *cols)
        .repartition("resource_id", "batch_num")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("resource_id")
        .parquet(root)
    )


def scan_layout(spark: SparkSession, root: str, pattern: str = RELEASE_PREFIX + "*") -> DataFrame:
    """Read the release directories matching ``pattern`` as one bronze table.

    Column sets are merged across releases (``mergeSchema``), so a column
    added by a later release reads NULL in older ones. ``resource_id`` comes
    from the directory name; non-matching directories are never listed.
    """
    return conform_records(
        spark.read.option("basePath", root)
        .option("mergeSchema", "true")
        .parquet(f"{root}/resource_id={pattern}")
    )


def _alike_files(spark: SparkSession, paths: list[str]) -> dict[str, list[str]]:
    """Files by the names and types of their columns, read from their footers."""
    groups: dict[str, list[str]] = {}
    with ThreadPoolExecutor(FOOTERS_AT_ONCE) as pool:
        for path, columns in zip(paths, pool.map(lambda path: spark.read.parquet(path).schema.json(), paths)):
            groups.setdefault(columns, []).append(path)
    return groups


def _whole(column: str, dtype: T.DataType) -> Column:
    """A period as a whole number; NULL where it is a fraction."""
    c = F.col(column)
    return F.when(c == F.floor(c), c.cast("long")) if isinstance(dtype, T.FractionalType) else c.try_cast("long")


def scan_folders(spark: SparkSession, root: str, pattern: str = RELEASE_PREFIX + "*") -> DataFrame:
    """Read plain release folders, ``<root>/<release>/batch_<n>.parquet``, as one bronze table.

    Files may spell their headers in different ways, lack columns, and differ in the types
    of their columns, even within a release: a whole-number column with a missing value may
    be stored as DOUBLE. Files with the same names and types are scanned together, so there
    are as many scans as kinds of files. A column that is whole in one kind and DOUBLE in
    another reads as DOUBLE; the period always reads as a whole number. The driver reads one
    footer for each file. Raises ``ValueError`` if two headers of a file normalise to the
    same name, and ``FileNotFoundError`` if no folder matches.
    """
    try:
        files = spark.read.format("binaryFile").load(f"{root}/{pattern}").select("path")
    except AnalysisException as error:
        raise FileNotFoundError(f"no release folder matches {root}/{pattern}") from error
    scans = []
    for paths in _alike_files(spark, [row["path"] for row in files.orderBy("path").collect()]).values():
        records = spark.read.parquet(*paths)
        normalise_columns(records)
        number = F.regexp_extract("_metadata.file_name", r"([0-9]+)\.parquet$", 1)
        kind = conform_records(records.withColumns({
            "resource_id": F.regexp_extract("_metadata.file_path", "([^/]+)/[^/]+$", 1),
            "batch_num": number.try_cast("int"),
            "file_written_at": F.col("_metadata.file_modification_time"),
        }))
        scans.append(kind.withColumn("YEAR_MONTH", _whole("YEAR_MONTH", kind.schema["YEAR_MONTH"].dataType)))
    if not scans:
        raise FileNotFoundError(f"no release folder under {root} matching {pattern} holds a file")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), scans)


def write_folders(records: DataFrame, root: str, work: str) -> list[str]:
    """Write each release's rows to its own plain folder, ``<root>/<resource_id>/``.

    Replaces the folders of the releases that ``records`` holds, each as a whole, and leaves
    all others as they are. The rows are first stored once by release below ``work``, so a
    failure before that changes nothing. Returns the releases written.
    """
    records.repartition("resource_id").write.partitionBy("resource_id").parquet(work)
    return replace_folders(records.sparkSession.read.schema(records.schema).parquet(work), root)


def replace_folders(stored: DataFrame, root: str) -> list[str]:
    """Replace the plain folder of each release that ``stored``, a stored table, holds; returns these releases."""
    releases_held = [row[0] for row in stored.select("resource_id").distinct().orderBy("resource_id").collect()]
    for release in releases_held:
        stored.where(F.col("resource_id") == release).drop("resource_id").write.mode("overwrite").parquet(f"{root}/{release}")
    return releases_held


def glob_to_like(pattern: str) -> str:
    """SQL LIKE pattern for a directory glob such as ``EPD_*``."""
    return pattern.replace("\\", "\\\\").replace("%", "\\%").replace("_", "\\_") \
        .replace("*", "%").replace("?", "_")


def register_bronze(spark: SparkSession, root: str, name: str = "bronze",
                    database: str | None = None, pattern: str = RELEASE_PREFIX + "*") -> str:
    """Publish the release layout under ``root`` as one SQL table of records.

    Column sets are merged across the matching release directories; a column
    registered earlier stays registered even when no release carries it any
    more (it reads NULL). ``<name>_files`` is the partitioned table over all
    directories with the file columns; ``<name>`` is a view of the record
    columns of matching releases only. Returns the view's qualified name.
    """
    scan = (spark.read.option("basePath", root).option("mergeSchema", "true")
            .parquet(f"{root}/resource_id={pattern}"))
    view = qualified(name, database)
    files = qualified(f"{name}_files", database)
    fields = {f.name: f for f in scan.schema.fields if f.name != "resource_id"}
    if spark.catalog.tableExists(name, database):
        for f in spark.table(files).schema.fields:
            if f.name not in fields and f.name != "resource_id":
                fields[f.name] = f
    ordered = ([fields[c] for c in BRONZE_RECORD_COLUMNS if c in fields]
               + [f for c, f in fields.items() if c not in BRONZE_RECORD_COLUMNS])
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in ordered)
    spark.sql(f"DROP VIEW IF EXISTS {view}")
    spark.sql(f"DROP TABLE IF EXISTS {files}")
    spark.sql(f"CREATE TABLE {files} ({cols}, `resource_id` string) USING parquet "
              f"PARTITIONED BY (`resource_id`) LOCATION '{root}'")
    spark.catalog.recoverPartitions(files.replace("`", ""))
    record = ", ".join(f"`{f.name}`" for f in ordered if f.name not in FILE_COLUMNS)
    spark.sql(f"CREATE VIEW {view} AS SELECT {record} FROM {files} "
              f"WHERE resource_id LIKE '{glob_to_like(pattern)}'")
    return view


def register_folders(spark: SparkSession, root: str, name: str = "bronze", database: str | None = None) -> str:
    """Publish the plain release folders ``<root>/EPD_*/`` as one table partitioned by ``resource_id``.

    Column sets are merged; a column that a release lacks reads as NULL there. All releases
    must store a column in one type, as ``write_folders`` does for rows of one table. The
    table can be registered again when folders were added. Returns its qualified name.
    """
    columns = spark.read.option("mergeSchema", "true").parquet(f"{root}/{RELEASE_PREFIX}*").schema.fields
    files = spark.read.format("binaryFile").load(f"{root}/{RELEASE_PREFIX}*")
    folders = files.select(F.regexp_replace("path", "/[^/]*$", "").alias("folder")).distinct().orderBy("folder")
    table = qualified(name, database)
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    listed = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in columns)
    spark.sql(f"CREATE TABLE {table} ({listed}, `resource_id` string) USING parquet PARTITIONED BY (`resource_id`) "
              f"LOCATION '{root}'")
    for row in folders.collect():
        release = row["folder"].rsplit("/", 1)[-1]
        spark.sql(f"ALTER TABLE {table} ADD PARTITION (resource_id = '{release}') LOCATION '{row['folder']}'")
    return table


def registered_columns(spark: SparkSession, name: str) -> DataFrame:
    """Column names and Spark SQL type names of a registered table or view."""
    fields = spark.table(name).schema.fields
    return spark.createDataFrame([(f.name, f.dataType.simpleString()) for f in fields],
                                 "column_name string, data_type string")
