"""Bronze to silver: deduplicate, fill, drop missing keys, validate, type.

The cleaning is one aggregation. Grouping bronze on all record columns both
removes duplicate copies and counts them, so the silver rows, the cleaning
funnel and the rejected records all come from the same shuffle. Each rule
runs on the distinct records in this order:

1. copies of a record equal in all record columns count once
   (NULL equals NULL, NaN equals NaN);
2. NULL or NaN ``items``, ``nic`` and ``actual_cost`` become 0;
3. rows missing ``year_month``, ``bnf_code`` or ``bnf_description`` are
   dropped (an empty string is not missing);
4. rows are kept when ``items > 0`` and ``nic`` and ``actual_cost`` are
   finite, ``>= 0`` and below 10^12.

Money becomes DECIMAL(18,6) only after validation, so a tiny negative cost
is not rounded to zero and passed.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rxlake.functions.names import normalise_columns
from rxlake.functions.values import (
    finite_below,
    is_decimal_text,
    period_month,
    period_year,
    zero_if_missing,
)
from rxlake.schema import (
    FILE_COLUMNS,
    KEY_COLUMNS,
    MEASURE_COLUMNS,
    MONEY,
    RECORD_COLUMNS,
    SOURCE_LABEL,
)
from rxlake.sources.bronze import conform_records, releases

COPIES = "_copies"
# Stored records that a task reads at once: about 1.3 million, which take 0.5 GB when grouped.
SCAN_BYTES = 32 << 20


def normalised_records(bronze: DataFrame) -> DataFrame:
    """Release rows with file columns kept and record columns lower-cased."""
    return normalise_columns(conform_records(releases(bronze)))


def record_names(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c not in FILE_COLUMNS and c != COPIES]


def _small_scans(records: DataFrame) -> DataFrame:
    """``records``, after limiting what a task of the session reads from files to ``SCAN_BYTES``."""
    spark = records.sparkSession
    if spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes() > SCAN_BYTES:
        spark.conf.set("spark.sql.files.maxPartitionBytes", SCAN_BYTES)
    return records


def distinct_records(records: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """One row per distinct record with its number of copies in ``_copies``.

    ``by`` adds grouping columns, such as ``resource_id`` to count copies
    within each release. Partial aggregation runs before the shuffle, so a
    hot practice or drug does not concentrate in one task. A task holds all
    distinct records that it reads, so it reads few enough to keep them in memory.
    """
    cols = list(by) + record_names(records)
    return _small_scans(records).groupBy(*cols).agg(F.count(F.lit(1)).alias(COPIES))


def _filled(c: str, dtype: T.DataType) -> Column:
    return zero_if_missing(c, dtype)


def _as_double(value: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return F.when(is_decimal_text(value), value.try_cast("double"))
    return value.cast("double")


def _items_ok(value: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.IntegralType):
        return value > 0
    # Text or fractional items must be a positive whole number fitting a long.
    if isinstance(dtype, T.StringType):
        # 18 digits after the point, so that rounding can't turn a value into a whole one.
        value = F.when(is_decimal_text(value), value.try_cast("decimal(38,18)"))
    return (value > 0) & (value == F.floor(value)) & (value < F.lit(2**63 - 1))


def missing_key(cols: tuple[str, ...] = KEY_COLUMNS) -> Column:
    """True when any key column is NULL."""
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond


def fate(df: DataFrame) -> Column:
    """'null_key', 'invalid' or 'ready': the first rule that removes a record.

    Validity is tested on filled copies of the measures, before any decimal
    cast: ``items`` must be positive and whole, ``nic`` and ``actual_cost``
    finite, non-negative and below 10^12.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    items = _filled("items", types["items"])
    nic = _as_double(_filled("nic", types["nic"]), types["nic"])
    cost = _as_double(_filled("actual_cost", types["actual_cost"]), types["actual_cost"])
    ok = (_items_ok(items, types["items"]) & (nic >= 0) & finite_below(nic)
          & (cost >= 0) & finite_below(cost))
    return (F.when(missing_key(), F.lit("null_key"))
            .when(~F.coalesce(ok, F.lit(False)), F.lit("invalid"))
            .otherwise(F.lit("ready")))


def classify(distinct: DataFrame) -> DataFrame:
    """Distinct records, raw values kept, with their ``_fate``."""
    return distinct.withColumn("_fate", fate(distinct))


def to_silver(ready: DataFrame, source: str = SOURCE_LABEL,
              at: _dt.datetime | None = None) -> DataFrame:
    """Fill, type, stamp and period-split valid records into silver columns."""
    types = {f.name: f.dataType for f in ready.schema.fields}
    stamp = F.current_timestamp() if at is None else F.lit(at).cast("timestamp")
    extra = [c for c in record_names(ready) if c not in RECORD_COLUMNS and c != "_fate"]
    cols = []
    for c in RECORD_COLUMNS:
        if c in ("nic", "actual_cost"):
            cols.append(_as_double(_filled(c, types[c]), types[c]).cast(MONEY).alias(c))
        elif c == "items":
            cols.append(_filled(c, types[c]).try_cast(T.DecimalType(38, 6)).cast("long").alias(c))
        else:
            cols.append(F.col(c))
    return ready.select(
        *cols,
        *extra,
        stamp.alias("silver_processed_at"),
        F.lit(source).alias("source"),
        period_year("year_month").alias("year"),
        period_month("year_month").alias("month"),
    )


def classified_records(bronze: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Distinct release records of a bronze table with copies and fate."""
    return classify(distinct_records(normalised_records(bronze), by=by))


def silver_from_classified(classified: DataFrame, source: str = SOURCE_LABEL,
                           at: _dt.datetime | None = None) -> DataFrame:
    ready = classified.where(F.col("_fate") == "ready").drop("_fate", COPIES)
    return to_silver(ready, source, at)


def bronze_to_silver(bronze: DataFrame, source: str = SOURCE_LABEL,
                     at: _dt.datetime | None = None) -> DataFrame:
    """The whole cleaning chain from a bronze table to silver rows.

    One output row per distinct valid record. Identical output rows can
    remain, for example from a NULL and a 0 ``nic`` before filling.
    """
    return silver_from_classified(classified_records(bronze), source, at)


FUNNEL_COLUMNS = ("rows_loaded", "duplicates_removed", "null_key_removed",
                  "invalid_removed", "rows_ready")


def funnel_metrics(classified: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Funnel counts from classified distinct records, per ``by`` group.

    A row counts only against the first step that removes it, so
    ``rows_loaded`` equals the sum of the other four columns.
    """
    fate_col = F.col("_fate")
    copies = F.col(COPIES)
    return classified.groupBy(*by).agg(
        F.sum(copies).cast("long").alias("rows_loaded"),
        F.sum(copies - 1).cast("long").alias("duplicates_removed"),
        F.count_if(fate_col == "null_key").cast("long").alias("null_key_removed"),
        F.count_if(fate_col == "invalid").cast("long").alias("invalid_removed"),
        F.count_if(fate_col == "ready").cast("long").alias("rows_ready"),
    )


def funnel_observations() -> list[Column]:
    """The funnel as aggregate expressions, for ``DataFrame.observe``."""
    fate_col = F.col("_fate")
    copies = F.col(COPIES)
    return [
        F.coalesce(F.sum(copies), F.lit(0)).cast("long").alias("rows_loaded"),
        F.coalesce(F.sum(copies - 1), F.lit(0)).cast("long").alias("duplicates_removed"),
        F.count_if(fate_col == "null_key").cast("long").alias("null_key_removed"),
        F.count_if(fate_col == "invalid").cast("long").alias("invalid_removed"),
        F.count_if(fate_col == "ready").cast("long").alias("rows_ready"),
    ]


def cleaning_funnel(bronze: DataFrame) -> DataFrame:
    """One row: rows loaded, rows removed by each rule, and rows ready."""
    out = funnel_metrics(classified_records(bronze))
    # An empty input still gives one row of zeros.
    return out.select(*[F.coalesce(F.col(c), F.lit(0).cast("long")).alias(c)
                        for c in FUNNEL_COLUMNS])


def cleaning_funnel_by_resource(bronze: DataFrame) -> DataFrame:
    """The cleaning funnel per release directory.

    Duplicates are copies within the same release; a record present in two
    releases is kept once in each. Releases whose rows all fail still appear.
    """
    classified = classified_records(bronze, by=("resource_id",))
    return funnel_metrics(classified, by=("resource_id",)).select("resource_id", *FUNNEL_COLUMNS)


def bronze_rejects(bronze: DataFrame) -> DataFrame:
    """Every record copy the cleaning removes, with the reason and a count.

    One 'duplicate' row per distinct record with ``n_rows`` extra copies, and
    one 'null_key' or 'invalid' row per removed distinct record. Values are
    the raw record values, before filling. Summing ``n_rows`` per reason
    gives the funnel's removal counts.
    """
    classified = classified_records(bronze)
    names = record_names(classified.drop("_fate"))
    dup = classified.where(F.col(COPIES) > 1).select(
        *names, F.lit("duplicate").alias("reason"),
        (F.col(COPIES) - 1).cast("long").alias("n_rows"))
    removed = classified.where(F.col("_fate") != "ready").select(
        *names, F.col("_fate").alias("reason"), F.lit(1).cast("long").alias("n_rows"))
    return dup.unionByName(removed)
