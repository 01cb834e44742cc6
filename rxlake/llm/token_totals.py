"""Totals of documents and tokens, kept up to date by signed changes.

A batch holds changes of single documents: +1 for one that is new, -1 for one that is
gone, and both for one whose text, source or language changed. Only the batch's sums by
source, language and tokenizer version are stored. Totals are the sums over all batches.

Commits are idempotent. An attempt first writes its sums and then a row in the log. Totals
use the first logged attempt of each batch, so a batch that is committed again, or whose
first run died halfway, counts once. Nothing is overwritten or deleted.
"""

from __future__ import annotations

import base64
import uuid
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxlake.llm.bpe import GPT_SPLIT
from rxlake.llm.store import small_batches

KEYS = ["source", "lang", "tokenizer"]
COUNTED = "doc_id long, source string, lang string, tokenizer string, n_tokens long"
SUMS = "source string, lang string, tokenizer string, n_docs long, n_tokens long, batch string, attempt string"
LOG = "batch string, attempt string, at timestamp"


@lru_cache(maxsize=4)
def _encoding(rank_file: bytes) -> tiktoken.Encoding:
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, rank_file.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=GPT_SPLIT, mergeable_ranks=ranks, special_tokens={})


def count_tokens(docs: DataFrame, rank_path: str, tokenizer: str) -> DataFrame:
    """Tokens of each document under one version of a tokenizer.

    ``docs`` has doc_id, text, source and lang. NULL texts have no tokens.
    """
    with open(rank_path, "rb") as file:
        rank_file = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            encoding = _encoding(rank_file)
            counts = [len(encoding.encode_ordinary(text)) if text else 0 for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), batch.column(3), pa.array([tokenizer] * len(counts), pa.string()),
                 pa.array(counts, pa.int64())], names=["doc_id", *KEYS, "n_tokens"])

    return small_batches(docs).select(F.col("doc_id").cast("long"), "text", "source", "lang").mapInArrow(run, COUNTED)


def inserted(counted: DataFrame) -> DataFrame:
    return counted.withColumn("sign", F.lit(1))


def deleted(counted: DataFrame) -> DataFrame:
    return counted.withColumn("sign", F.lit(-1))


def changed(before: DataFrame, after: DataFrame) -> DataFrame:
    """Changes between two counts of the same collection.

    Equal rows cancel each other out, so repeated rows and NULLs are compared as they are.
    """
    both = inserted(after).unionByName(deleted(before))
    return both.groupBy(*before.columns).agg(F.sum("sign").cast("int").alias("sign")).where("sign <> 0")


class TokenTotals:
    """Totals stored below ``path``, a folder that all executors share."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.sums, self.log = spark, f"{path}/sums", f"{path}/log"

    def commit(self, batch: str, changes: DataFrame) -> None:
        """Add a batch of signed changes; does nothing lasting if ``batch`` is committed already."""
        attempt = uuid.uuid4().hex
        sums = changes.groupBy(*KEYS).agg(F.sum("sign").alias("n_docs"),
                                          F.sum(F.col("sign") * F.col("n_tokens")).alias("n_tokens"))
        sums.withColumns({"batch": F.lit(batch), "attempt": F.lit(attempt)}).write.mode("append").parquet(self.sums)
        self.spark.range(1).select(F.lit(batch).alias("batch"), F.lit(attempt).alias("attempt"),
                                   F.current_timestamp().alias("at")).write.mode("append").parquet(self.log)

    def totals(self) -> DataFrame:
        """Columns source, lang, tokenizer, n_docs and n_tokens; groups that are empty again are left out."""
        first = (self.spark.read.schema(LOG).parquet(self.log).groupBy("batch")
                 .agg(F.min_by("attempt", F.struct("at", "attempt")).alias("attempt")))
        return (self.spark.read.schema(SUMS).parquet(self.sums).join(first, ["batch", "attempt"])
                .groupBy(*KEYS).agg(F.sum("n_docs").alias("n_docs"), F.sum("n_tokens").alias("n_tokens"))
                .where("n_docs <> 0 or n_tokens <> 0"))
