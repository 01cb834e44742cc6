"""Stages of the corpus pipeline on rows with missing and repeated ids, and the whole of it."""

import os
import re

import corpus_pipeline
import plain
import pytest

from rxlake.llm.bpe import GPT_SPLIT
from rxlake.llm.store import passing, settled, stored

SCHEMA = "doc_id long, text string, source string, row int, doc string, position string, _row string"
# Made up for the tests.
GOOD = [" ".join(f"{a}{b}" for b in "the of and to in that with have be for on as at by from this which or an were".split())
        for a in ("", "x", "y", "z")]
LONG = " ".join(GOOD) + " " + " ".join(f"word{i}" for i in range(60))
MORE = ("s", 1, "d", "p", "r")


def texts(df):
    return sorted((r["doc_id"], r["text"]) if r["doc_id"] is not None else (-1, r["text"]) for r in df.collect())


@pytest.fixture
def no_labels(spark, scratch):
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    return scratch


@pytest.mark.parametrize("from_files", [False, True])
def test_only_the_copy_goes_where_ids_are_missing_or_repeated(spark, scratch, from_files):
    rows = [(None, GOOD[0]), (None, GOOD[1]), (7, GOOD[0]), (5, GOOD[2]), (5, GOOD[3]), (3, GOOD[3]), (8, GOOD[3])]
    docs = spark.createDataFrame([(*r, *MORE) for r in rows], SCHEMA)
    if from_files:
        docs.repartition(3).write.parquet(f"{scratch}/docs")
        docs = spark.read.parquet(f"{scratch}/docs")
    expected = sorted([(-1, GOOD[1]), (7, GOOD[0]), (5, GOOD[2]), (3, GOOD[3])])
    for stage in (corpus_pipeline.drop_exact_copies, corpus_pipeline.drop_near_copies):
        found = stage(spark, docs, "")
        assert found.columns == docs.columns and texts(found) == expected
        assert {tuple(r)[2:] for r in found.collect()} == {MORE}


def test_only_rejected_rows_go_where_ids_are_missing(spark, no_labels):
    docs = spark.createDataFrame([(None, LONG, *MORE), (None, "# # #", *MORE), (4, LONG, *MORE), (4, "", *MORE)], SCHEMA)
    assert texts(corpus_pipeline.keep_good(spark, docs, no_labels)) == [(-1, LONG), (4, LONG)]


def test_mix_reads_each_row_without_an_id_once(spark):
    docs = spark.createDataFrame([(None, text, *MORE) for text in GOOD], SCHEMA)
    assert texts(corpus_pipeline.mix(spark, docs, "")) == sorted((-1, text) for text in GOOD)


def test_stages_of_an_empty_table(spark, no_labels):
    docs = spark.createDataFrame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, no_labels)
        assert found.columns == docs.columns and found.collect() == []
    assert corpus_pipeline.tokenize(spark, docs, no_labels).collect() == []


def test_tokenize_matches_the_tokenizer(spark):
    rows = [(1, None), (1, ""), (None, "a b"), (2, LONG * 200), (3, "é 😀\n\n x")]
    found = corpus_pipeline.tokenize(spark, spark.createDataFrame([(*r, *MORE) for r in rows], SCHEMA), "").collect()
    own = plain.byte_pair_encoding("byte_bpe_multi_50k.tiktoken", GPT_SPLIT)
    expected = [(i, own.encode_ordinary(text or ""), plain.sha256(text or "")) for i, text in rows]
    order = lambda row: (row[0] or 0, row[1])
    assert sorted(((r["doc_id"], r["ids"], r["decoded_sha256"]) for r in found), key=order) == sorted(expected, key=order)
    assert all(r["n_tokens"] == len(r["ids"]) for r in found)


def test_run_keeps_one_of_each_good_text(spark, no_labels):
    copy = re.sub(" ", "\n", LONG)
    rows = [(1, LONG), (2, copy), (3, LONG + " end"), (4, "short"), (None, "é" + LONG[::-1]), (6, None)]
    spark.createDataFrame([(*r, *MORE) for r in rows], SCHEMA).write.parquet(f"{no_labels}/documents.parquet")
    found = {r["doc_id"]: r["decoded_sha256"] for r in corpus_pipeline.run(spark, no_labels).collect()}
    assert found == {1: plain.sha256(LONG), None: plain.sha256(rows[4][1])}


def test_passing_tables_go_and_results_stay(spark):
    files = lambda df: [re.sub("^file:", "", f) for f in df.inputFiles()]
    outside, passed = files(stored(spark.range(2), "outside")), []

    def step():
        table = stored(spark.range(5), "passing")
        passed.extend(files(table))
        return table.where("id > 2")

    def work():
        result = settled(spark, step, "step")
        assert result.count() == 2 and not any(map(os.path.exists, passed))
        passed.extend(files(result))
        return result

    assert settled(spark, work, "result").count() == 2
    with pytest.raises(ValueError), passing(spark):
        step()
        raise ValueError
    assert passed and not any(map(os.path.exists, passed)) and all(map(os.path.exists, outside))
