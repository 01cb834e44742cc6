"""Token ids in files with a fixed number of bits for each id.

A file holds blocks of about 65,536 ids in order of document id. A block packs its ids
with the fewest bits that the vocabulary needs and lists its documents with their
offsets. Numpy unpacks a whole block or any range of it at once. Blocks are rows of
Parquet files, so Spark commits them as a whole and any store that Spark reaches can hold
them; the least and greatest document id of a block let a reader skip the others.
"""

from __future__ import annotations

import json
import os
import string
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rxlake.llm.store import small_batches, stored
from rxlake.llm.word_hashes import Translations, batches

BLOCK_IDS = 1 << 16
BATCH_BYTES = 2_000_000
MEMORY_WORDS = 1_000_000
WHOLE_BYTES = {8: "<u1", 16: "<u2", 32: "<u4"}  # widths that numpy packs by itself
BLOCK = ("part int, block int, first_doc long, last_doc long, start long, n_ids long, bits int, "
         "doc_ids array<long>, offsets array<long>, packed binary")


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Store each id in ``bits`` bits, lowest first."""
    if bits in WHOLE_BYTES:
        return ids.astype(WHOLE_BYTES[bits]).tobytes()
    each = np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")
    return np.packbits(each[:, :bits], bitorder="little").tobytes()


def unpack(packed: bytes, bits: int, begin: int, end: int) -> np.ndarray:
    """Ids ``begin`` to ``end`` (exclusive); reads only the bytes that hold them."""
    if bits in WHOLE_BYTES:
        return np.frombuffer(packed, dtype=WHOLE_BYTES[bits])[begin:end].astype("<u4")
    first = begin * bits // 8
    data = np.frombuffer(packed, dtype=np.uint8)[first:(end * bits + 7) // 8]
    skip = begin * bits - 8 * first
    each = np.zeros((end - begin, 32), dtype=np.uint8)
    each[:, :bits] = np.unpackbits(data, bitorder="little")[skip:skip + (end - begin) * bits].reshape(-1, bits)
    return np.packbits(each, axis=1, bitorder="little").view("<u4").ravel()


class _Words:
    """Encodes texts word by word and remembers words."""

    def __init__(self, model: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer, self.known = Tokenizer.from_str(model), Translations(np.int32, MEMORY_WORDS)
        ids = lambda text: self.tokenizer.encode(text, add_special_tokens=False).ids
        self.ignores_case = all(ids(c) == ids(c.lower()) for c in string.ascii_uppercase)
        suffix = json.loads(model)["model"].get("end_of_word_suffix")
        vocab = self.tokenizer.get_vocab(with_added_tokens=True)
        self.ends_word = np.zeros(max(vocab.values()) + 1, dtype=bool)
        self.ends_word[[i for token, i in vocab.items() if suffix and token.endswith(suffix)]] = True
        self.added = [t.content.lower().encode() for t in self.tokenizer.get_added_tokens_decoder().values()]

    def _together(self, words: list[bytes]) -> list[bytes] | None:
        """Encode words of letters as one text, which takes half the time; None if their ids can't be told apart."""
        text = self.tokenizer.encode_batch_fast([b" ".join(words).decode()], add_special_tokens=False)[0]
        ids = np.array(text.ids, dtype=np.int32)
        ends = (4 * np.flatnonzero(self.ends_word[ids]) + 4).tolist()
        packed = ids.tobytes()
        return [packed[a:b] for a, b in zip([0, *ends], ends)] if len(ends) == len(words) else None

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word as packed 32-bit integers."""
        found, signs, letters = {}, [], []
        for word in words:
            (letters if word.decode().strip().isalpha() else signs).append(word)
        for i in range(0, len(letters), 1000):
            part = letters[i:i + 1000]
            ids = self._together(part)
            if ids is None:
                signs += part
            else:
                found.update(zip(part, ids))
        for i in range(0, len(signs), 10_000):
            part = signs[i:i + 10_000]
            encodings = self.tokenizer.encode_batch_fast([word.decode() for word in part], add_special_tokens=False)
            found.update((word, array("i", e.ids).tobytes()) for word, e in zip(part, encodings))
        return [found[word] for word in words]

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        joined = b"".join(texts)
        lower = joined.lower()
        plain = not any(token in lower for token in self.added)  # else these stay as they are
        if plain and self.ignores_case:  # then fewer words differ
            joined = lower
        data = np.frombuffer(joined, dtype=np.uint8)
        bounds = np.concatenate([[0], np.cumsum([len(t) for t in texts], dtype=np.int64)])
        space = (data == 32) | (data - np.uint8(9) < 5)
        opens = np.concatenate([[True], ~space[:-1] & space[1:]])[:len(data)]  # white space goes with what follows it
        if plain:  # a sign after a letter begins a word of its own, so "end" and "end," share one
            letter = (data | 32) - np.uint8(97) < 26
            opens[1:] |= letter[:-1] & ~letter[1:] & ~space[1:] & (data[1:] < 128)
        opens[bounds[:-1][bounds[:-1] < len(data)]] = True
        return self.known.translate(data, np.flatnonzero(opens), bounds, self._encode_words)


@lru_cache(maxsize=2)
def _words(model: str) -> _Words:
    return _Words(model)


def _encode(docs: DataFrame, model: str, bits: int, end_id: int) -> DataFrame:
    """Packed ids of each text, the end id last."""
    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            texts = [x or b"" for x in batch.column(1).cast(pa.binary()).to_pylist()]
            for part in batches([len(t) for t in texts], BATCH_BYTES):
                ids, bounds = _words(model).encode(texts[part])
                packed = [pack(np.append(ids[a:b], end_id), bits) for a, b in zip(bounds, bounds[1:])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[part], pa.array(np.diff(bounds) + 1), pa.array(packed, pa.binary())],
                    names=["doc_id", "n_ids", "packed"])

    return docs.mapInArrow(run, "doc_id long, n_ids long, packed binary")


def _blocks(bits: int):
    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Join the documents of a partition, which are in order, into blocks."""
        from pyspark import TaskContext

        part, block, start = TaskContext.get().partitionId(), 0, 0
        docs, ids, held = [], [], 0

        def close() -> pa.RecordBatch:
            offsets = np.concatenate([[0], np.cumsum([len(i) for i in ids])]).tolist()
            known = [d for d in docs if d is not None]
            row = [part, block, min(known, default=None), max(known, default=None), start, held, bits, docs, offsets,
                   pack(np.concatenate(ids), bits)]
            kinds = [pa.int32(), pa.int32(), *[pa.int64()] * 4, pa.int32(), *[pa.list_(pa.int64())] * 2, pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds)],
                                              names=[column.split()[0] for column in BLOCK.split(", ")])

        for batch in rows:
            for doc, n, packed in zip(*[column.to_pylist() for column in batch.columns]):
                docs.append(doc)
                ids.append(unpack(packed, bits, 0, n))
                held += n
                if held >= BLOCK_IDS:
                    yield close()
                    block, start = block + 1, start + held
                    docs, ids, held = [], [], 0
        if docs:
            yield close()
    return run


def write_ids(docs: DataFrame, tokenizer_path: str, path: str, id_col: str = "doc_id", text_col: str = "text",
              end_id: int = 1) -> None:
    """Encode texts and write their ids to ``path``, a new folder, in ascending order of document id.

    ``tokenizer_path`` is a tokenizer file that drops white space and never joins letters
    with signs after them, so words can be encoded separately. No special tokens are added but ``end_id`` after each document. NULL and
    empty texts have that id only. Rows without an id come first. Rows that share an id
    lie side by side, in order of length and content. A document is never divided
    between blocks.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        model = file.read()
    size = Tokenizer.from_str(model).get_vocab_size(with_added_tokens=True)
    bits = max(int(size - 1).bit_length(), int(end_id).bit_length())
    texts = small_batches(docs).select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    encoded = stored(_encode(texts, model, bits, end_id), "encoded")
    order = ["doc_id", "n_ids", "packed"]
    encoded.repartitionByRange("doc_id").sortWithinPartitions(*order).mapInArrow(_blocks(bits), BLOCK).write.parquet(path)


def _with_start(blocks: DataFrame) -> DataFrame:
    """Make ``start`` count the ids of all earlier files too.

    The window runs over files, and their sums, one for each file, go to every task.
    """
    earlier = Window.partitionBy(F.lit(0)).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = blocks.groupBy("part").agg(F.sum("n_ids").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return blocks.join(F.broadcast(files), "part").withColumn("start", F.col("start") + F.col("before")).drop("before")


def read_ids(spark: SparkSession, path: str, doc_ids: list[int] | None = None, as_bytes: bool = False) -> DataFrame:
    """Read documents back: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``.

    With ``doc_ids``, only blocks that may hold one of them are read, and only these
    documents are unpacked. ``ids`` is an array of integers or, with ``as_bytes``, their
    little-endian 32-bit forms in a row.
    """
    blocks = _with_start(spark.read.schema(BLOCK).parquet(path))
    if doc_ids is not None:
        inside = F.lit(False)
        for doc in doc_ids:
            inside = inside | F.lit(doc).between(F.col("first_doc"), F.col("last_doc"))
        blocks = blocks.where(inside)
    wanted = None if doc_ids is None else set(doc_ids)

    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            for start, bits, docs, offsets, packed in zip(*[column.to_pylist() for column in batch.columns]):
                keep = [i for i, doc in enumerate(docs) if wanted is None or doc in wanted]
                ids = [unpack(packed, bits, offsets[i], offsets[i + 1]).astype(np.int32) for i in keep]
                sizes = [len(i) for i in ids]
                if as_bytes:
                    lists = pa.array([i.astype("<u4").tobytes() for i in ids], pa.binary())
                else:
                    lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()),
                                                     pa.array(np.concatenate([np.zeros(0, np.int32), *ids])))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([docs[i] for i in keep], pa.int64()), pa.array([start + offsets[i] for i in keep], pa.int64()),
                     pa.array(sizes, pa.int64()), lists], names=["doc_id", "start", "n_tokens", "ids"])

    return blocks.select("start", "bits", "doc_ids", "offsets", "packed").mapInArrow(
        run, f"doc_id long, start long, n_tokens long, ids {'binary' if as_bytes else 'array<int>'}")


def ids_crc32(spark: SparkSession, path: str) -> DataFrame:
    """Read documents back with ``ids_crc32``, the CRC-32 of their ids as little-endian 32-bit integers, in place of ids."""
    return read_ids(spark, path, as_bytes=True).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
