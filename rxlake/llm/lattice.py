"""Likelihood of texts under a unigram model of subwords, summed over all segmentations.

The pieces come from an existing subword vocabulary. That file ranks its pieces but has no
probabilities, so these are estimated from how it segments the training documents. A
word's probability is the sum over every way to put it together from pieces, which a
forward recursion in log space adds up. A text's is the product over its words and one
end mark.

Word counts and word scores form a table with a row for each distinct word. The most
frequent words, 131,072 at most, go to every task; the others are joined by hash.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxlake.llm.store import small_batches, stored
from rxlake.llm.word_hashes import batches, find_words, hash_words

COMMON_WORDS = 1 << 17
CHUNK_BYTES = 4_000_000
PRIOR = 0.5
END = "</s>"
COUNTS = "hash long, word binary, n long, n_train long"
SCORES = "hash long, n long, n_train long, log_p double"
PARTS = "row long, doc_id long, held_out boolean, n_tokens long, n_known long, base double, score double, rare array<long>"


@lru_cache(maxsize=2)
def _vocabulary(model: bytes) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_proto=model)


def _texts(column: pa.Array) -> list[bytes]:
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def _count_words(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct words of each batch, with how often they occur in all and in training texts."""
    for batch in rows:
        texts, trains = _texts(batch.column(0)), ~batch.column(1).to_numpy(zero_copy_only=False).astype(bool)
        for part in batches([len(t) for t in texts], CHUNK_BYTES):
            joined, starts, ends, first = find_words(texts[part])
            hashes, at, order = np.unique(hash_words(joined, starts, ends), return_index=True, return_inverse=True)
            train = np.repeat(trains[part], np.diff(first))
            data = joined.tobytes()
            words = [data[a:b] for a, b in zip(starts[at].tolist(), ends[at].tolist())]
            yield pa.RecordBatch.from_arrays([
                pa.array(hashes.view(np.int64)), pa.array(words, pa.binary()),
                pa.array(np.bincount(order, minlength=len(at)).astype(np.int64)),
                pa.array(np.bincount(order, weights=train, minlength=len(at)).astype(np.int64)),
            ], names=["hash", "word", "n", "n_train"])


def word_table(docs: DataFrame) -> DataFrame:
    """Count each word over ``docs`` (text, held_out)."""
    return docs.select("text", "held_out").mapInArrow(_count_words, COUNTS).groupBy("hash", "word").agg(
        F.sum("n").alias("n"), F.sum("n_train").alias("n_train"))


def piece_scores(words: DataFrame, n_ends: int, model: bytes) -> dict[str, float]:
    """Log probability of each piece of the vocabulary and of the end mark.

    Counts pieces over the training words as the vocabulary segments them. The result
    has one entry for each piece, however large the corpus.
    """
    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(model)
        totals = np.zeros(vocabulary.get_piece_size(), dtype=np.int64)
        for batch in rows:
            ids = vocabulary.encode([w.decode("utf-8", "replace") for w in batch.column(0).to_pylist()], num_threads=1)
            lengths = [len(i) for i in ids]
            flat = np.fromiter((x for i in ids for x in i), dtype=np.int64, count=sum(lengths))
            np.add.at(totals, flat, np.repeat(batch.column(1).to_numpy(), lengths))
        found = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(totals[found])], names=["piece", "n"])

    counts = (words.where("n_train > 0").select("word", "n_train").mapInArrow(run, "piece long, n long")
              .groupBy("piece").agg(F.sum("n").alias("n")).collect())
    vocabulary = _vocabulary(model)
    totals = {vocabulary.id_to_piece(i): PRIOR for i in range(vocabulary.get_piece_size())
              if not vocabulary.is_control(i) and not vocabulary.is_unknown(i)}
    for row in counts:
        name = vocabulary.id_to_piece(row["piece"])
        totals[name] = totals.get(name, PRIOR) + row["n"]
    totals[END] = n_ends + PRIOR
    whole = math.log(sum(totals.values()))
    return {piece: math.log(n) - whole for piece, n in totals.items()}


def log_probability(word: str, scores: dict[str, float], longest: int) -> float:
    """Natural log of the sum over all segmentations of ``word``.

    A character that is no piece can also be read as its UTF-8 bytes, so every word has
    a probability above 0.
    """
    text = "▁" + word
    forward = [0.0]
    for end in range(1, len(text) + 1):
        ways = [forward[begin] + scores[piece] for begin in range(max(0, end - longest), end)
                if (piece := text[begin:end]) in scores]
        if text[end - 1] not in scores:
            ways.append(forward[end - 1] + sum(scores[f"<0x{byte:02X}>"] for byte in text[end - 1].encode()))
        best = max(ways)
        forward.append(best if len(ways) == 1 else best + math.log(sum([math.exp(way - best) for way in ways])))
    return forward[-1]


def score_words(words: DataFrame, scores: dict[str, float]) -> DataFrame:
    """Replace each word by its log10 probability."""
    longest = max(map(len, scores))

    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            logs = [log_probability(w.decode("utf-8", "replace"), scores, longest) / math.log(10)
                    for w in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), batch.column(3),
                                              pa.array(logs, pa.float64())], names=["hash", "n", "n_train", "log_p"])

    return words.select("hash", "word", "n", "n_train").mapInArrow(run, SCORES)


def score_texts(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score each text under models learned from four fifths of the documents.

    A document is held out from learning if crc32 of its id, as text, leaves 1 when
    divided by 5. Words are runs of characters other than ASCII white space, with A-Z
    lowered. Returns one row for each row of ``docs``:

    - ``doc_id``, ``held_out``
    - ``n_tokens``: words and one end mark
    - ``n_known``: tokens that occur in training
    - ``train_tokens``: tokens in training
    - ``base_score``: log10 probability under smoothed frequencies of whole words
    - ``score``: log10 probability under the subword model

    NULL and empty texts have the end mark only. A row without an id isn't held out.
    Repeated rows are scored, and counted in training, each on its own. Without
    training documents both models fall back to their priors.
    """
    with open(model_path, "rb") as file:
        model = file.read()
    held_out = F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 1, F.lit(False))
    docs = small_batches(docs).select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"), held_out.alias("held_out"))
    words = stored(word_table(docs), "words")
    n_ends = docs.where("not held_out").count()
    sums = words.agg(F.coalesce(F.sum("n_train"), F.lit(0)), F.count_if(F.col("n_train") > 0)).first()
    train_tokens, distinct = sums[0] + n_ends, sums[1] + (n_ends > 0)
    pieces = piece_scores(words, n_ends, model)
    table = stored(score_words(words, pieces), "word-scores")

    # Stored first: a limited sort that is fetched directly sends every task's rows to the driver.
    common = stored(table.orderBy(F.desc("n"), "hash").limit(COMMON_WORDS), "common-words").toPandas().sort_values("hash")
    known = docs.sparkSession.sparkContext.broadcast(
        tuple(common[c].to_numpy() for c in ("hash", "n_train", "log_p")))
    end_score, whole = pieces[END] / math.log(10), math.log10(train_tokens + 0.5 * (distinct + 1))

    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        row = TaskContext.get().partitionId() << 33
        hashes, counts, logs = known.value
        for batch in rows:
            texts = _texts(batch.column(1))
            for part in batches([len(t) for t in texts], CHUNK_BYTES):
                joined, starts, ends, first = find_words(texts[part])
                own = hash_words(joined, starts, ends).view(np.int64)
                at = np.searchsorted(hashes, own)
                hit = np.take(hashes, at, mode="clip") == own if len(hashes) else np.zeros(len(own), bool)
                at = at[hit]
                n = len(first) - 1
                text_of = np.repeat(np.arange(n), np.diff(first))
                total = lambda values: np.bincount(text_of[hit], weights=values, minlength=n)
                rare = np.concatenate([[0], np.cumsum(~hit)])[first]
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.arange(row, row + n)), batch.column(0)[part], batch.column(2)[part],
                    pa.array(np.diff(first) + 1), pa.array(total(counts[at] > 0).astype(np.int64) + (n_ends > 0)),
                    pa.array(total(np.log10(counts[at] + 0.5)) + math.log10(n_ends + 0.5)),
                    pa.array(total(logs[at]) + end_score),
                    pa.ListArray.from_arrays(pa.array(rare, pa.int32()), pa.array(own[~hit])),
                ], names=["row", "doc_id", "held_out", "n_tokens", "n_known", "base", "score", "rare"])
                row += n

    parts = stored(docs.select("doc_id", "text", "held_out").mapInArrow(run, PARTS), "parts")
    rare = parts.select("row", F.explode("rare").alias("hash")).join(table, "hash").groupBy("row").agg(
        F.count_if(F.col("n_train") > 0).alias("more_known"), F.sum(F.log10(F.col("n_train") + 0.5)).alias("more_base"),
        F.sum("log_p").alias("more_score"))
    zero = lambda name: F.coalesce(name, F.lit(0))
    return parts.drop("rare").join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + zero("more_known")).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("base") + zero("more_base") - F.col("n_tokens") * whole).alias("base_score"),
        (F.col("score") + zero("more_score")).alias("score"))
