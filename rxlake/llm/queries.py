"""Each operation of this package over the ``documents`` table in a folder.

Functions take a session and the folder, and return a table with a row for each document
unless they say otherwise. Vocabulary files are found in the folder that the environment
variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxlake.llm import (bpe, collocations, exact_dups, lattice, mixing, near_dups, packed_ids, pii, quality,
                        secret_scan, sharding, token_totals)
from rxlake.llm.store import stored
from rxlake.session import new_work_dir


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that share four fifths of their word pairs, as groups with one to keep."""
    return near_dups.near_duplicates(_documents(spark, folder), shingle=2, percent=80)


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """How much personal data each document holds, and where."""
    found = pii.find_personal_data(_documents(spark, folder))
    spans = F.col("spans")
    return found.select(
        "doc_id", *[pii.count_kind(spans, kind.name).alias(f"n_{kind.name}") for kind in pii.BASE_KINDS],
        F.sha2(pii.listed(pii.base_only(spans)), 256).alias("base_sha256"), pii.listed(spans).alias("spans"))


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with equal texts and the one of each group to keep."""
    return exact_dups.exact_duplicates(_documents(spark, folder))


def byte_pair_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every text, decode the ids, and return digests of both to compare with other tools."""
    ranks = _tokenizer("byte_bpe_multi_50k.tiktoken")
    decoded = bpe.decode(bpe.encode(_documents(spark, folder), ranks), ranks)
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def training_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the training mix takes from each document, in order of first reading."""
    mixed = mixing.mix_sources(_documents(spark, folder))
    first = F.get("passes", F.lit(0))["position"]
    return mixed.select("doc_id", "size", "source_size", "target", "taken", first.alias("first_position")).orderBy(
        F.asc_nulls_last("first_position"), "doc_id")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of each text, and whether base and learned rules keep it."""
    docs = _documents(spark, folder)
    rules = quality.rules_from_labels(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return quality.judge(quality.measure(docs), rules).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def token_totals_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Documents and tokens by source, language and version of the tokenizer, after a revision.

    All documents are counted first. The revision then strips white space from both ends of
    texts and deletes documents without any text. Only these documents are counted again. Its
    batch is committed twice, as a repeated job would do, and counts once.
    """
    docs = _documents(spark, folder).withColumn("text", F.coalesce("text", F.lit("")))
    stripped = F.btrim("text", F.lit(" \t\n\v\f\r"))
    before = docs.where((stripped != F.col("text")) | (stripped == ""))
    after = before.withColumn("text", stripped).where("text <> ''")
    totals = token_totals.TokenTotals(spark, new_work_dir(spark, "token-totals"))
    for version in ("byte_bpe_50k", "byte_bpe_multi_50k"):
        count = lambda rows: token_totals.count_tokens(rows, _tokenizer(f"{version}.tiktoken"), version)
        totals.commit(f"documents-{version}", token_totals.inserted(count(docs)))
        revision = stored(token_totals.changed(count(before), count(after)), "revision")
        for _ in range(2):
            totals.commit(f"stripped-{version}", revision)
    return totals.totals()


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of each text under a word model and a subword model."""
    return lattice.score_texts(_documents(spark, folder), _tokenizer("piece_bpe_32k.model"))


def packed_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all texts as packed token ids, read the files back and return each document's place and checksum."""
    path = new_work_dir(spark, "packed-ids")
    packed_ids.write_ids(_documents(spark, folder), _tokenizer("word_bpe_49k.json"), path)
    return packed_ids.ids_crc32(spark, path)


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of each document; shards are nearly equal in bytes and keep copies together."""
    return sharding.assign_shards(_documents(spark, folder)).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """How many secrets each document holds, and where."""
    found, spans = secret_scan.find_secrets(_documents(spark, folder)), F.col("spans")
    return found.select(
        "doc_id", *[pii.count_kind(spans, kind).alias(f"n_{kind}") for kind in secret_scan.FORMATS],
        F.sha2(pii.listed(secret_scan.known_formats(spans)), 256).alias("base_sha256"), pii.listed(spans).alias("spans"))


def top_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return collocations.collocations(_documents(spark, folder))
