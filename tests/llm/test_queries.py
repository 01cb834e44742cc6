"""Queries over a folder with a small made-up table, compared with plain Python versions."""

import hashlib
from collections import Counter

import plain
import pytest

from rxlake.llm import bpe, pii, queries

# Made up for the tests; the personal data belongs to nobody.
TEXTS = [None, "", " \n", "one two", "  one two\n", "one two", "tab\tinside", " kept ", "word " * 500,
         "write to a.b@example.org or +44 20 7946 0958 from 10.0.0.1", "4111 1111 1111 1111, 300.1.1.1 and 日本 😀 1.2.3.4"]
ROWS = [(i, text, None if i % 4 == 0 else "en", f"s{i % 2}") for i, text in enumerate(TEXTS)]


@pytest.fixture()
def folder(spark, scratch):
    spark.createDataFrame(ROWS, "doc_id long, text string, lang string, source string").write.parquet(
        f"{scratch}/documents.parquet")
    return scratch


def test_token_totals_hold_the_revised_documents_once(spark, folder):
    expected = Counter()
    for version in ("byte_bpe_50k", "byte_bpe_multi_50k"):
        encoding = plain.byte_pair_encoding(f"{version}.tiktoken", bpe.GPT_SPLIT)
        for _, text, lang, source in ROWS:
            if text := (text or "").strip(" \t\n\v\f\r"):
                expected[source, lang, version, "docs"] += 1
                expected[source, lang, version, "tokens"] += len(encoding.encode_ordinary(text))
    found = Counter()
    for source, lang, version, n_docs, n_tokens in queries.token_totals_by_source(spark, folder).collect():
        found[source, lang, version, "docs"], found[source, lang, version, "tokens"] = n_docs, n_tokens
    assert found == expected


def test_personal_data_digests(spark, folder):
    found = {row["doc_id"]: row for row in queries.personal_data_spans(spark, folder).collect()}
    assert len(found) == len(ROWS)
    for i, text in enumerate(TEXTS):
        spans = plain.personal_data(text)
        listed = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in spans)
        assert found[i]["base_sha256"] == hashlib.sha256(listed.encode()).hexdigest()
        kinds = Counter(kind for _, _, kind, _ in spans)
        assert [found[i][f"n_{k.name}"] for k in pii.BASE_KINDS] == [kinds[k.name] for k in pii.BASE_KINDS]


def test_personal_data_in_a_text_with_very_many_spans(spark):
    # Astral characters between the addresses take two places in the JVM and one in a text.
    text = " ".join(f"😀 10.{i % 250}.{i // 250}.7" for i in range(3000))
    (row,) = pii.find_personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert [(s["start"], s["rank"], s["kind"], s["end"]) for s in row["spans"]] == plain.personal_data(text)
