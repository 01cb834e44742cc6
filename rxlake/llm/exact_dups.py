"""Exact duplicates, and an extendible-hash index of the distinct texts in shared files.

The index has one record for each distinct normalised text. A directory maps leading
hash bits to buckets. It begins with one bucket and doubles: every bucket with more
records than fit is split by its next bit, until none is overfull or its bits are
used up. Files hold ranges of hashes, so a bucket's records lie together.

The groups are found before the index is laid out, by hash and text: texts whose
hashes collide count as equal only if their bytes are. Texts are grouped where they
are read before any of them moves, so a text with very many copies is no larger a
group than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxlake.llm.store import stored

BUCKET_RECORDS = 100_000


# White space other than one lone space. Most texts hold little of it.
UNEVEN_SPACE = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def normalised(text: Column) -> Column:
    """``text`` with each run of ASCII white space as one space; NULL as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), UNEVEN_SPACE, " ")


def directory(records: DataFrame, capacity: int, bits: int) -> DataFrame:
    """Map each prefix of ``bits`` bits of the column ``key`` to its bucket's ``depth`` and first prefix, ``bucket``.

    A bucket is the shortest prefix with ``capacity`` records at most. That is where
    splitting overfull buckets bit by bit ends.
    """
    cells = stored(records.groupBy(_cell(bits).alias("cell")).agg(F.count("*").alias("n")), "cells")
    start = lambda depth: F.expr(f"shiftleft(shiftright(cell, {bits} - {depth}), {bits} - {depth})")
    prefixes = cells.select("cell", "n", F.explode(F.sequence(F.lit(0), F.lit(bits))).alias("depth")).select(
        "cell", "n", "depth", start("depth").alias("bucket"))
    fitting = (prefixes.groupBy("depth", "bucket").agg(F.sum("n").alias("records"))
               .where((F.col("records") <= capacity) | (F.col("depth") == bits)))
    return (prefixes.join(fitting, ["depth", "bucket"]).groupBy("cell")
            .agg(F.min("depth").alias("depth")).select("cell", "depth", start("depth").alias("bucket")))


def _cell(bits: int) -> Column:
    """The first ``bits`` bits of the column ``key``."""
    return F.shiftrightunsigned("key", 64 - bits)


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                capacity: int = BUCKET_RECORDS) -> DataFrame:
    """Index of the distinct normalised texts, stored in the shared folder.

    Columns: ``bucket`` and ``depth`` from the directory, ``key`` (64-bit hash),
    ``text_sha256``, ``keep_id`` (least id with that text) and ``group_size``. Files
    hold ranges of buckets in order of hash.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), normalised(F.col(text_col)).alias("text"))
    # Grouping by the text too compares bytes: texts whose hashes collide stay apart.
    chained = texts.groupBy(F.xxhash64("text").alias("key"), "text").agg(
        F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    records = stored(chained.select("key", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size"),
                     "text-records")
    # Hashes spread evenly, so buckets fit at about this depth less 3.
    bits = (records.count() // capacity).bit_length() + 3
    owned = (records.withColumn("cell", _cell(bits)).join(directory(records, capacity, bits), "cell").drop("cell")
             .repartitionByRange("bucket", "key").sortWithinPartitions("bucket", "key"))
    return stored(owned, "text-index")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     capacity: int = BUCKET_RECORDS) -> DataFrame:
    """Find documents with equal texts, white space runs counting as one space.

    Returns one row for each row of ``docs``:

    - ``doc_id``
    - ``keep_id``: the least id with that text
    - ``group_size``: rows with that text
    - ``kept``: whether the row's id is ``keep_id``
    - ``text_sha256``: digest of the normalised text

    NULL texts count as empty. Rows that repeat both id and text are all kept or all
    dropped, since they are one document. A NULL id is kept only where no other row
    with an id has the text.
    """
    index = build_index(docs, id_col, text_col, capacity)
    text = normalised(F.col(text_col))
    rows = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text).alias("key"),
                       F.sha2(text, 256).alias("text_sha256"))
    return (rows.join(index.drop("bucket", "depth"), ["key", "text_sha256"])
            .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    "text_sha256"))
