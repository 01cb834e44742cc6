"""Each operation on small made-up rows, compared with plain Python versions."""

import os
import random
import zlib

import numpy as np
import plain
import pytest
import tiktoken
from pyspark.sql import functions as F

from rxlake.functions.components import connected_components
from rxlake.llm import bpe, exact_dups, lattice, mixing, near_dups, packed_ids, pii, quality, sharding, token_totals
from rxlake.llm.store import stored
from rxlake.llm.word_hashes import Translations, shingle_sets
from rxlake.session import new_work_dir

SCHEMA = "doc_id long, text string, lang string, source string, size long, spans string"
# Made up for the tests: words, copies with small changes, and personal data that belongs to nobody.
rng = random.Random(5)
WORDS = ["".join(rng.choices("abcdefgéß", k=rng.randint(2, 9))) for _ in range(400)]
LONG = rng.choices(WORDS, k=300)


def _edited(words, n):
    words = list(words)
    for _ in range(n):
        words[rng.randrange(len(words))] = rng.choice(WORDS)
    return " ".join(words)


TEXTS = [
    None, "", "  \n\t ", "one", "One", "one two", "a  b \n c", "a b c", " a b c", *[_edited(LONG, n) for n in range(0, 40, 2)],
    " ".join(LONG), " ".join(LONG).replace(" ", "\n"), "same words again and again here now\n" * 12, "x" * 3000,
    "Mail bob.c_d@e.example.org, a@b.c_d@e.f or call +44 (0)20 7946 0958; card 4111 1111 1111 1111 or 4111 1111 1111 1112",
    "hosts 10.0.0.1.2.3.4.5 and 300.1.1.1, 日本 😀 pay 4111-1111-1111-1111", "1" * 2000, "a." * 2000 + "@", "+" + "5 " * 300,
    "IBAN GB82 WEST 1234 5698 7654 32, born 1980-02-30 or 1980-02-28, ssn 123-45-6789", "# * $ % & | < >\n\nrow\nrow\n row",
    *[" ".join(rng.choices(WORDS, k=rng.randint(20, 200))) for _ in range(30)],
]
ROWS = [(i, text, None if i % 7 == 0 else "en", None if i % 5 == 0 else f"s{i % 4}", 1, "x") for i, text in enumerate(TEXTS)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(4)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df):
    return {row[0]: tuple(row)[1:] for row in df.collect()}


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates_match_all_pairs(docs, size):
    found = by_id(near_dups.near_duplicates(docs, shingle=size))
    expected = plain.near_duplicates([r[:2] for r in ROWS], size)
    assert found == {i: (n, group, group == i) for i, (n, group) in expected.items()}


def test_near_duplicates_join_what_the_centre_does_not(spark):
    # The least id is too far from all others, which are alike only among themselves.
    base = [f"w{i}" for i in range(200)]
    change = lambda marks: " ".join("x" + w if i in marks else w for i, w in enumerate(base))
    texts = [change(set()), *[change(set(range(0, 26)) | {100 + k}) for k in range(12)]]
    rows = list(enumerate(texts))
    found = by_id(near_dups.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), shingle=2))
    assert {i: v[1] for i, v in found.items()} == {i: g for i, (_, g) in plain.near_duplicates(rows, 2).items()}


def test_near_duplicates_of_an_original_with_a_high_id_pair_mostly_with_it(spark):
    # Made-up words. Each copy differs from the original in 8 places, and so from other copies in about 16.
    rng = random.Random(5)
    original = [f"w{i}" for i in range(400)]
    texts = []
    for i in range(600):
        words = list(original)
        for place in rng.sample(range(400), 8):
            words[place] = f"x{i}-{place}"
        texts.append(" ".join(words))
    rows = [*enumerate(texts), (len(texts), " ".join(original))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    sketches = docs.mapInArrow(near_dups._sketcher(5), near_dups.SKETCH)
    pairs = near_dups._candidates(near_dups.stored(sketches.select("doc_id", "bands", "signature"), "leads"), 80)
    assert pairs.count() < 2 * len(rows)


def test_near_duplicates_in_a_family_with_common_words(spark):
    # All documents draw on one pool of words, so buckets hold many that are not alike. The last ones come in like pairs.
    draw = random.Random(3)
    pool = [f"w{i}" for i in range(200)]
    sets = [draw.sample(pool, 140) for _ in range(700)]
    for words in [draw.sample(pool, 140) for _ in range(40)]:
        sets += [words, words[12:] + draw.sample(sorted(set(pool) - set(words)), 12)]
    rows = [(i, " ".join(words)) for i, words in enumerate(sets)]
    found = by_id(near_dups.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), shingle=1))
    expected = {i: g for i, (_, g) in plain.near_duplicates(rows, 1).items()}
    assert len(set(expected.values())) <= len(rows) - 40
    assert {i: v[1] for i, v in found.items()} == expected


def test_signatures_estimate_similarity():
    x, y = shingle_sets([" ".join(LONG).encode(), _edited(LONG, 30).encode()], 2)
    same = (near_dups.signature(x) == near_dups.signature(y)).mean()
    assert abs(same - len(np.intersect1d(x, y)) / len(np.union1d(x, y))) < 0.12


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 260)] + [(5, 5), (None, 3)]
    groups = by_id(connected_components(spark.createDataFrame(links, "a long, b long"), stored))
    assert groups == {**{i: (100,) for i in range(100, 161)}, **{i: (7,) for i in [7, *range(200, 260)]}}


def test_personal_data_matches_plain_search(docs):
    for i, spans in by_id(pii.find_personal_data(docs)).items():
        base = [(s["start"], s["rank"], s["kind"], s["end"]) for s in spans[0] if s["rank"] < 4]
        assert base == plain.personal_data(TEXTS[i])


def test_context_and_checksums_decide_on_further_kinds(spark):
    texts = ["ssn 123-45-6789", "part 123-45-6789", "born 1980-02-28", "born 1980-02-30", "posted 1980-02-28",
             "GB82 WEST 1234 5698 7654 32", "GB82 WEST 1234 5698 7654 33"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kinds = {i: [s["kind"] for s in v[0] if s["rank"] > 3] for i, v in by_id(pii.find_personal_data(df)).items()}
    assert kinds == {0: ["ssn"], 1: [], 2: ["birth_date"], 3: [], 4: [], 5: ["iban"], 6: []}


@pytest.mark.parametrize("capacity", [3, 100_000])
def test_exact_duplicates_match_grouping(docs, capacity):
    expected = plain.exact_duplicates([r[:2] for r in ROWS])
    assert by_id(exact_dups.exact_duplicates(docs, capacity=capacity)) == {
        i: (keep, n, keep == i, digest) for i, (keep, n, digest) in expected.items()}


def test_index_splits_overfull_buckets(docs):
    buckets = exact_dups.build_index(docs, capacity=3).groupBy("bucket", "depth").count().collect()
    assert len(buckets) > 8 and max(r["count"] for r in buckets) <= 6


def test_encoding_matches_the_tokenizer_and_decodes_exactly(docs):
    path = plain.tokenizer_file("byte_bpe_multi_50k.tiktoken")
    own = plain.byte_pair_encoding("byte_bpe_multi_50k.tiktoken", bpe.GPT_SPLIT)
    for i, (ids, data) in by_id(bpe.decode(bpe.encode(docs, path), path)).items():
        assert ids == own.encode_ordinary(TEXTS[i] or "") and bytes(data) == (TEXTS[i] or "").encode()


def test_mix_reaches_targets(docs):
    mixed = by_id(mixing.mix_sources(docs))
    targets, taken = plain.targets([(r[3], r[1]) for r in ROWS]), {}
    for source, size, own, target, words, passes in mixed.values():
        assert (own, round(target, 6)) == (targets[source][0], round(targets[source][1], 6))
        assert words <= 3 * size and sum(p["words"] for p in passes) == words
        assert all(0 < p["position"] <= 1 for p in passes)
        taken[source] = taken.get(source, 0) + words
    assert all(abs(taken[s] - target) <= 1 for s, (_, target) in targets.items())
    assert mixed == by_id(mixing.mix_sources(docs.repartition(2)))
    order = [r["position"] for r in mixing.training_order(mixing.mix_sources(docs)).collect()]
    assert order == sorted(order)


def test_statistics_match_plain_counts(docs):
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    assert by_id(quality.measure(docs).select("doc_id", *names)) == {i: plain.quality(t) for i, t in enumerate(TEXTS)}


def test_learned_rules_hold_on_other_documents(spark):
    def text(i):  # every third document is full of symbols
        words = random.Random(i).choices(WORDS, k=60)
        return " ".join(w + "##" if i % 3 == 0 else w for w in words)

    docs = spark.createDataFrame([(i, text(i)) for i in range(900)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 != 0)) for i in range(600)] + [(None, 0), (5, None)], "doc_id long, quality int")
    rules = quality.rules_from_labels(docs, labels)
    assert quality.describe(rules)
    kept = {r["doc_id"]: r["kept"] for r in quality.judge(quality.measure(docs), rules).collect()}
    assert sum(kept[i] == (i % 3 != 0) for i in range(600, 900)) >= 295


def test_totals_follow_changes_and_ignore_repeated_batches(spark):
    rows = [(1, "en", "a", "v1", 10), (2, "en", "a", "v1", 5), (3, None, None, "v1", 7)]
    before = spark.createDataFrame([(i, s, l, v, n) for i, l, s, v, n in rows], token_totals.COUNTED)
    after = spark.createDataFrame([(1, "a", "en", "v1", 12), (3, None, None, "v1", 7)], token_totals.COUNTED)
    totals = token_totals.TokenTotals(spark, new_work_dir(spark, "totals"))
    for _ in range(2):
        totals.commit("first", token_totals.inserted(before))
    assert {tuple(r) for r in totals.totals().collect()} == {("a", "en", "v1", 2, 15), (None, None, "v1", 1, 7)}
    for _ in range(2):
        totals.commit("second", token_totals.changed(before, after))
    totals.commit("third", token_totals.deleted(after.where("source is null")))
    assert {tuple(r) for r in totals.totals().collect()} == {("a", "en", "v1", 1, 12)}


def test_word_scores_match_plain_counts(docs, monkeypatch):
    path = plain.tokenizer_file("piece_bpe_32k.model")
    tokens, expected = plain.word_scores([r[:2] for r in ROWS])
    everything = by_id(lattice.score_texts(docs, path))
    monkeypatch.setattr(lattice, "COMMON_WORDS", 20)
    for found in (everything, by_id(lattice.score_texts(docs, path))):
        for i, (out, n, known, score) in expected.items():
            assert found[i][:4] == (out, n, known, tokens) and found[i][4] == pytest.approx(score)
            assert found[i][5] == pytest.approx(everything[i][5])


def test_lattice_adds_up_all_segmentations():
    scores = {"▁": -1.0, "▁a": -2.0, "a": -1.5, "ab": -3.0, "b": -2.5, "▁ab": -4.0}

    def total(text):
        return 1.0 if not text else sum(np.exp(scores[text[:k]]) * total(text[k:]) for k in range(1, len(text) + 1)
                                        if text[:k] in scores)

    assert lattice.log_probability("abab", scores, 3) == pytest.approx(np.log(total("▁abab")))


@pytest.mark.parametrize("bits", [1, 7, 16, 17, 32])
def test_packed_ids_unpack_anywhere(bits):
    ids = np.random.default_rng(1).integers(0, 2**bits, 1001, dtype=np.uint64).astype(np.uint32)
    packed = packed_ids.pack(ids, bits)
    assert len(packed) == (1001 * bits + 7) // 8
    assert (packed_ids.unpack(packed, bits, 0, 1001) == ids).all()
    assert (packed_ids.unpack(packed, bits, 333, 700) == ids[333:700]).all()


def test_id_files_hold_all_documents_in_order(spark, docs, monkeypatch):
    from tokenizers import Tokenizer

    path, model = new_work_dir(spark, "ids"), plain.tokenizer_file("word_bpe_49k.json")
    packed_ids.write_ids(docs, model, path)
    own, found, start = Tokenizer.from_file(model), by_id(packed_ids.read_ids(spark, path)), 0
    for i, text in enumerate(TEXTS):
        ids = own.encode(text or "", add_special_tokens=False).ids + [1]
        assert found[i] == (start, len(ids), ids)
        start += len(ids)
    assert by_id(packed_ids.read_ids(spark, path, [3, 12])) == {i: found[i] for i in (3, 12)}
    sums = by_id(packed_ids.ids_crc32(spark, path))
    assert sums[3][2] == zlib.crc32(np.array(found[3][2], "<u4").tobytes())


def test_shards_are_even_and_keep_copies_together(spark):
    rows = [(i, f"text {i} " + "x" * (i % 90)) for i in range(3000)] + [(3000 + i, f"copy {i % 100} " * 5) for i in range(600)]
    rows += [(4000 + i, "very common " * 4) for i in range(1500)] + [(9000, None), (9001, "")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    found = by_id(sharding.assign_shards(df, shards=8))
    loads, slots, homes = [0] * 8, [[] for _ in range(8)], {}
    for i, text in rows:
        size, crc, shard, slot = found[i]
        assert size == len((text or "").encode()) + 1 and crc == zlib.crc32((text or "").encode())
        loads[shard] += size
        slots[shard].append(slot)
        homes.setdefault(text or "", set()).add(shard)
    assert max(loads) - min(loads) < 0.02 * max(loads)
    assert all(sorted(s) == list(range(len(s))) for s in slots)
    assert [t for t, shards in homes.items() if len(shards) > 1] == ["very common " * 4]


def test_copies_come_together_where_little_room_is_free(spark):
    rows = [(i, f"copy {i % 400:03} " * 5) for i in range(3200)] + [(4000 + i, f"text {i:04} " * 5) for i in range(130)]
    found = by_id(sharding.assign_shards(spark.createDataFrame(rows, "doc_id long, text string"), shards=4))
    homes = {}
    for i, text in rows:
        homes.setdefault(text, set()).add(found[i][2])
    assert sum(len(shards) > 1 for shards in homes.values()) <= 20


def test_empty_tables_give_empty_results(spark, empty):
    ranks = plain.tokenizer_file("byte_bpe_multi_50k.tiktoken")
    path = new_work_dir(spark, "no-ids")
    packed_ids.write_ids(empty, plain.tokenizer_file("word_bpe_49k.json"), path)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    results = [
        near_dups.near_duplicates(empty), pii.find_personal_data(empty), exact_dups.exact_duplicates(empty),
        bpe.decode(bpe.encode(empty, ranks), ranks), mixing.mix_sources(empty),
        quality.judge(quality.measure(empty), quality.rules_from_labels(empty, labels)),
        token_totals.count_tokens(empty, ranks, "v1"), lattice.score_texts(empty, plain.tokenizer_file("piece_bpe_32k.model")),
        packed_ids.read_ids(spark, path), sharding.assign_shards(empty)]
    assert [df.count() for df in results] == [0] * 10


def test_repeated_rows_and_missing_ids_have_defined_results(spark):
    text = " ".join(LONG)
    df = spark.createDataFrame([(1, text), (1, text), (None, text), (None, "alone here"), (2, "other words")],
                               "doc_id long, text string").withColumn("source", F.lit("s"))
    rows = lambda found: sorted(map(tuple, found.collect()), key=str)
    assert rows(near_dups.near_duplicates(df).select("doc_id", "component_id", "kept")) == [
        (1, 1, True), (1, 1, True), (2, 2, True), (None, 1, False), (None, None, True)]
    assert rows(exact_dups.exact_duplicates(df).select("doc_id", "keep_id", "group_size", "kept")) == [
        (1, 1, 3, True), (1, 1, 3, True), (2, 2, 1, True), (None, 1, 3, False), (None, None, 1, True)]
    assert sharding.assign_shards(df).count() == mixing.mix_sources(df).count() == 5
    assert lattice.score_texts(df, plain.tokenizer_file("piece_bpe_32k.model")).count() == 5
    path = new_work_dir(spark, "repeated-ids")
    packed_ids.write_ids(df, plain.tokenizer_file("word_bpe_49k.json"), path)
    assert packed_ids.read_ids(spark, path).count() == 5


def test_long_runs_of_letters_match_the_library():
    path = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_multi_50k.tiktoken"
    with open(path, "rb") as file:
        codec = bpe.Codec(file.read(), bpe.GPT_SPLIT)
    library = tiktoken.Encoding("made", pat_str=bpe.GPT_SPLIT, mergeable_ranks=codec.ranks, special_tokens={})
    letters = random.Random(8)
    for alphabet in ("a", "ab", "acgt", "aeinrst", "éàab", "日本語中文字"):
        for n in (100, 299, 301, 700, 20_000 if len(alphabet) < 5 else 2_000):
            word = "".join(letters.choices(alphabet, k=n))
            assert codec.encode([word.encode()])[0].tolist() == library.encode_ordinary(word)


def test_words_are_contracted_once_whatever_marks_follow():
    path = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_multi_50k.tiktoken"
    with open(path, "rb") as file:
        codec = bpe.Codec(file.read(), bpe.GPT_SPLIT)
    library = tiktoken.Encoding("made", pat_str=bpe.GPT_SPLIT, mergeable_ranks=codec.ranks, special_tokens={})
    contract, seen = codec._contract, []
    codec._contract = lambda words, *query: seen.extend(words) or contract(words, *query)
    # Made-up words.
    texts = ["a qzxvkwj b", "a qzxvkwj, b", "a qzxvkwj.\nQzxvkwj's\n\nend", "a qzxvkwj%%%", "qzxvkwj's \n b\n"]
    encoded = [codec.encode([text.encode()]) for text in texts]
    assert [ids.tolist() for ids, _ in encoded] == [library.encode_ordinary(text) for text in texts]
    assert seen.count(b" qzxvkwj") == 1
    assert [codec.decode(*found)[0].tobytes().decode() for found in encoded] == texts


def test_a_full_memory_keeps_runs_that_several_calls_met():
    memory, learned = Translations(np.uint8, 4), []

    def translate(text: bytes) -> bytes:
        data = np.frombuffer(text, dtype=np.uint8)
        learn = lambda runs: learned.extend(runs) or [run.upper() * 2 for run in runs]
        return memory.translate(data, np.arange(len(data)), np.array([0, len(data)]), learn)[0].tobytes()

    assert [translate(text) for text in (b"ab", b"acdef", b"ag")] == [b"AABB", b"AACCDDEEFF", b"AAGG"]
    assert learned.count(b"a") == 1 and len(memory.hashes) == 2


def test_near_duplicates_with_ids_repeated_hundreds_of_times(spark):
    # Made-up texts: two that differ in one word, and one of its own.
    other = " ".join(LONG[:150] + ["changed"] + LONG[151:])
    rows = [(1, " ".join(LONG)), (2, other), (3, "one two three four five six")] * 400
    found = near_dups.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert found.groupBy("doc_id", "component_id").count().orderBy("doc_id").collect() == [
        (1, 1, 400), (2, 1, 400), (3, 3, 400)]
