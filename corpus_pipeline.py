"""Prepare a table of documents for training: filter, deduplicate, mix and tokenize.

Each stage takes the session, the documents that the stage before it kept, and the folder
of tables. All but the last return documents with all their columns. A stage decides by
row numbers and stores only these, so no text is copied on the way; whatever else it stores
is removed once its decisions are made. ``run`` writes each stage's result to the shared
folder and reads it for the next.
"""

from __future__ import annotations

import os
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rxlake.llm import bpe, exact_dups, mixing, near_dups, quality
from rxlake.llm.store import settled, stored

FILE_ROWS_BITS = 36  # a row's number holds its file's number above these bits


def _numbered(docs: DataFrame) -> DataFrame:
    """Columns ``row``, a number for each row, and ``doc``, the row itself. Ids may be missing or repeated.

    A row of a Parquet file is known by the file and its place there, so nothing needs to be
    copied. Other tables are stored first. Files are numbered in a table with one short row
    for each, which is small enough to be broadcast.
    """
    try:
        place = docs.metadataColumn("_metadata")
        rows = docs.select(F.struct("*").alias("doc"), place["file_path"].alias("file"), place["row_index"].alias("place"))
    except AnalysisException:
        return _numbered(stored(docs, "documents"))
    files = rows.select("file").distinct().withColumn("number", F.row_number().over(Window.orderBy("file")).cast("long"))
    row = F.shiftleft("number", FILE_ROWS_BITS) + F.col("place")
    return rows.join(F.broadcast(stored(files, "files")), "file").select(row.alias("row"), "doc")


def _only(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The numbered documents whose ``row`` is in ``kept``.

    The sorted join keeps the plan, and its use of disk, alike for small and large inputs.
    """
    return docs.join(kept.hint("merge"), "row", "left_semi").select("doc.*")


def _first_of_each(docs: DataFrame, found: DataFrame, group: str) -> DataFrame:
    """Row of the document with the least id of each group."""
    order = F.struct(F.col("id").isNull().alias("missing"), "id", "row")
    groups = found.select(F.col("doc_id").alias("row"), F.col(group).alias("group"))
    return (docs.select("row", F.col("doc.doc_id").alias("id")).join(groups, "row").groupBy("group")
            .agg(F.min(order).alias("first")).select("first.row"))


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the base rules or the rules learned from ``labels`` reject."""
    rows = _numbered(docs)

    def good() -> DataFrame:
        rules = quality.rules_from_labels(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
        measured = quality.measure(rows.select("row", "doc.text"), "row")
        verdicts = stored(quality.judge(measured, rules).select(F.col("doc_id").alias("row"), "kept"), "verdicts")
        return verdicts.where("kept").select("row")

    return _only(rows, settled(spark, good, "good"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the least id of each group with equal texts."""
    rows = _numbered(docs)
    first = lambda: _first_of_each(rows, exact_dups.exact_duplicates(rows.select("row", "doc.text"), "row"), "keep_id")
    return _only(rows, settled(spark, first, "first-of-equal"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the least id of each group of near duplicates."""
    rows = _numbered(docs)
    first = lambda: _first_of_each(rows, near_dups.near_duplicates(rows.select("row", "doc.text"), "row"), "component_id")
    return _only(rows, settled(spark, first, "first-of-alike"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their weights, in training order.

    The last document of a source, which the mix may read in part, comes in whole if
    that is at least half of it.
    """
    rows = _numbered(docs)

    def readings() -> DataFrame:
        mixed = mixing.mix_sources(rows.select("row", "doc.doc_id", "doc.text", "doc.source"), carried=["row"])
        return (mixed.select("row", "size", F.explode("passes").alias("reading")).where("2 * reading.words >= size")
                .select("row", F.col("reading.position").alias("position")))

    return (rows.join(settled(spark, readings, "readings"), "row").repartitionByRange("position")
            .sortWithinPartitions("position", "row").select("doc.*"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, with a digest of what they decode to.

    The ids are stored before decoding, so that a task has one Python worker at a time.
    """
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    decoded = bpe.decode(stored(bpe.encode(docs, ranks), "token-ids"), ranks)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids",
                          F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("quality rules", keep_good),
    ("exact duplicates", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("source mix", mix),
    ("byte-pair encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = settled(spark, partial(stage, spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
