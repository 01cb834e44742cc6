"""Byte-level BPE encoding and decoding with recursive SQL inside each partition.

Every task runs DuckDB over its own rows. The merge table lists each pair of tokens
that forms a third one. Words become rows of (position, token). A recursive query
joins them with the merge table and contracts the leftmost pair of lowest rank in
each word, until no word has a pair left. Decoding joins tokens with their bytes and
aggregates these in order.

Both run on distinct words only. A batch is cut into words at its spaces and marks, each distinct
word is looked up in a bounded memory or contracted by the query, and the batch's ids
are put together from these. No rows are shuffled.
"""

from __future__ import annotations

import base64
import string
from collections.abc import Iterator
from functools import lru_cache

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxlake.llm.store import small_batches
from rxlake.llm.word_hashes import Translations, batches

GPT_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

MEMORY_WORDS = 500_000  # words remembered by a worker process
QUERY_WORDS = 5_000  # words contracted or joined by one query
LONG_WORD = 300  # bytes from which a word is contracted in fewer, dearer rounds
BATCH_BYTES = 1_000_000  # text encoded at a time
BATCH_TOKENS = 300_000  # ids decoded at a time

_LETTER = np.array([chr(i).isascii() and chr(i).isalpha() for i in range(256)])
_MARK = np.array([chr(i) in string.punctuation and chr(i) != "'" for i in range(256)])

# A merge is kept as one number, rank and then position, so the least of a word is its
# leftmost pair of lowest rank. A round applies the last round's merges and finds new
# ones; words without one drop out.
_CONTRACT = """
WITH RECURSIVE rounds AS (
  SELECT 0 AS round, word, place, token, NULL::BIGINT AS merge, NULL::BIGINT AS gone FROM start
  UNION ALL
  (WITH tokens AS (
     SELECT round, word, place, CASE WHEN place = merge % 4294967296 THEN merge // 4294967296 ELSE token END AS token
     FROM rounds WHERE gone IS NULL OR place <> gone),
   pairs AS (
     SELECT word, place, lead(word) OVER line AS next_word, lead(place) OVER line AS next_place,
            token * 4294967296 + lead(token) OVER line AS pair
     FROM tokens WINDOW line AS (ORDER BY place)),
   least AS (
     SELECT word, min(rank * 4294967296 + place) AS merge, arg_min(next_place, rank * 4294967296 + place) AS gone
     FROM pairs JOIN merges USING (pair) WHERE word = next_word GROUP BY word)
   SELECT round + 1, word, place, token, least.merge, least.gone FROM tokens JOIN least USING (word)))
SELECT round, place, merge // 4294967296 AS token, gone FROM rounds WHERE place = merge % 4294967296 ORDER BY round
"""

# The same for one long word, in fewer rounds: a round merges the pair of lowest rank
# wherever it stands, from left to right. Such pairs in a row share tokens, so every other
# one merges. A merged token may form a pair of still lower rank with a neighbour, which
# would be next in turn. The round ends with the first merge that does.
_CONTRACT_LONG = """
WITH RECURSIVE rounds AS (
  SELECT 0 AS round, place, token, NULL::BIGINT AS merged, NULL::BIGINT AS gone, false AS ends FROM start
  UNION ALL
  (WITH tokens AS (SELECT round, place, coalesce(merged, token) AS token FROM rounds WHERE NOT ends),
   pairs AS (
     SELECT *, row_number() OVER line AS i, lead(place) OVER line AS next_place,
            token * 4294967296 + lead(token) OVER line AS pair
     FROM tokens WINDOW line AS (ORDER BY place)),
   ranked AS (SELECT pairs.*, rank, min(rank) OVER () AS lowest FROM pairs LEFT JOIN merges USING (pair)),
   runs AS (
     SELECT *, coalesce(rank = lowest, false)
            AND (i - coalesce(max(CASE WHEN rank = lowest THEN NULL ELSE i END) OVER (ORDER BY i), 0)) % 2 = 1 AS starts
     FROM ranked WHERE lowest IS NOT NULL),
   sides AS (
     SELECT *, CASE WHEN lag(starts, 2) OVER line THEN lowest ELSE lag(token) OVER line END * 4294967296 + lowest AS before,
            lowest * 4294967296 + lead(token, 2) OVER line AS after
     FROM runs WINDOW line AS (ORDER BY i)),
   last AS (
     SELECT min(i) AS i FROM (SELECT i, lowest, unnest([before, after]) AS pair FROM sides WHERE starts)
     JOIN merges USING (pair) WHERE rank < lowest),
   chosen AS (SELECT sides.*, starts AND sides.i <= coalesce(last.i, sides.i) AS merges_here FROM sides, last)
   SELECT round + 1, place, token, CASE WHEN merges_here THEN lowest END, CASE WHEN merges_here THEN next_place END,
          coalesce(lag(merges_here) OVER (ORDER BY i), false)
   FROM chosen))
SELECT round, place, merged AS token, gone FROM rounds WHERE merged IS NOT NULL ORDER BY round
"""

_JOIN_BYTES = """
SELECT string_agg(piece, '' ORDER BY place) AS text FROM tokens JOIN vocabulary USING (token) GROUP BY word ORDER BY word
"""


def _connect() -> duckdb.DuckDBPyConnection:
    return duckdb.connect(config={"threads": 1, "memory_limit": "200MB"})


class Codec:
    """Encodes and decodes words by a rank file's text: a base64 token and its rank on each line."""

    def __init__(self, rank_file: bytes, pattern: str):
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, rank_file.splitlines())}
        self.ranks, self.pattern = ranks, regex.compile(pattern)
        self.of_byte = np.array([ranks[bytes([i])] for i in range(256)], dtype=np.int64)
        merges = [(ranks[a] << 32 | ranks[b], rank) for token, rank in ranks.items()
                  for i in range(1, len(token)) if (a := token[:i]) in ranks and (b := token[i:]) in ranks]
        self.db = _connect()
        self._load("merges", pair=[m[0] for m in merges], rank=[m[1] for m in merges])
        # Latin-1 keeps each byte as one character.
        self._load("vocabulary", token=list(ranks.values()), piece=[t.decode("latin-1") for t in ranks])
        self.opens_word = np.zeros(max(ranks.values()) + 1, dtype=bool)
        self.opens_word[[rank for token, rank in ranks.items() if token[0] == 32 or _MARK[token[0]]]] = True
        self.encoded = Translations(np.int32, MEMORY_WORDS)
        self.decoded = Translations(np.uint8, MEMORY_WORDS)

    def _load(self, name: str, **columns: list) -> None:
        rows = pa.table(columns)
        self.db.register("loading", rows)
        self.db.execute(f"CREATE TABLE {name} AS SELECT * FROM loading")
        self.db.unregister("loading")

    def _query(self, sql: str, name: str, **columns) -> pa.Table:
        self.db.register(name, pa.table(columns))
        try:
            return self.db.sql(sql).to_arrow_table()
        finally:
            self.db.unregister(name)

    def _contract(self, words: list[bytes], query: str = _CONTRACT) -> list[bytes]:
        """The tokens of each word, as packed 32-bit integers."""
        lengths = np.array([len(w) for w in words])
        token = self.of_byte[np.frombuffer(b"".join(words), dtype=np.uint8)]
        merges = self._query(query, "start", word=np.repeat(np.arange(len(words)), lengths),
                             place=np.arange(len(token)), token=token)
        rounds, place, merged, gone = (merges.column(i).to_numpy() for i in range(4))
        for part in np.split(np.arange(len(rounds)), np.flatnonzero(np.diff(rounds)) + 1):
            token[place[part]] = merged[part]
            token[gone[part]] = -1
        stays = token >= 0
        ends = np.concatenate([[0], np.cumsum(stays)])[np.cumsum(lengths)]
        packed = token[stays].astype(np.int32).tobytes()
        return [packed[4 * a:4 * b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        """The tokens of each word, which may have several pieces, as packed 32-bit integers."""
        split = [self.pattern.findall(word.decode()) for word in words]
        pieces, rest = {}, []
        for piece in set().union(*split):
            rank = self.ranks.get(piece.encode())
            if rank is None:
                rest.append(piece)
            else:
                pieces[piece] = np.int32(rank).tobytes()
        long = [piece for piece in rest if len(piece.encode()) >= LONG_WORD]
        pieces.update((piece, self._contract([piece.encode()], _CONTRACT_LONG)[0]) for piece in long)
        rest = [piece for piece in rest if piece not in pieces]
        for i in range(0, len(rest), QUERY_WORDS):
            part = rest[i:i + QUERY_WORDS]
            pieces.update(zip(part, self._contract([piece.encode() for piece in part])))
        return [b"".join(map(pieces.__getitem__, own)) for own in split]

    def _decode_words(self, words: list[bytes]) -> list[bytes]:
        found = []
        for i in range(0, len(words), QUERY_WORDS):
            part = words[i:i + QUERY_WORDS]
            lengths = [len(word) // 4 for word in part]
            joined = self._query(_JOIN_BYTES, "tokens", word=np.repeat(np.arange(len(part)), lengths),
                                 place=np.arange(sum(lengths)), token=np.frombuffer(b"".join(part), dtype=np.int32))
            found += [text.encode("latin-1") for text in joined.column(0).to_pylist()]
        return found

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in a row, and where each text's begin, plus the end."""
        data = np.frombuffer(b"".join(texts), dtype=np.uint8)
        bounds = np.concatenate([[0], np.cumsum([len(t) for t in texts], dtype=np.int64)])
        return self.encoded.translate(data, _word_starts(data, bounds), bounds, self._encode_words)

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bytes of all documents in a row, and where each one's begin, plus the end.

        Document i has the ids from bounds[i] to bounds[i + 1].
        """
        self.encoded.clear()  # a worker that decodes after encoding needs one memory at a time
        opens = self.opens_word[ids]
        opens[bounds[:-1][bounds[:-1] < len(ids)]] = True
        return self.decoded.translate(ids.astype(np.int32), np.flatnonzero(opens), bounds, self._decode_words)


def _word_starts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where words begin: at each text's first byte, at a space beside a character that isn't white space,
    at a mark after an ASCII letter, and at an ASCII letter after a single newline.

    There the split pattern begins a match too, since a space goes with what follows
    it. A byte of several that may encode white space counts as white space. An apostrophe
    is no mark, as a pattern may keep it with the letters before it.
    """
    sure_before = (data > 32) & (data < 127)
    sure_after = sure_before | (data > 127) & ~np.isin(data, [0xC2, 0xE1, 0xE2, 0xE3])
    letter = _LETTER[data]
    opens = data == 32
    opens[1:-1] &= sure_before[:-2] | sure_after[2:]
    opens[-1:] &= sure_before[-2:-1].any()
    opens[1:] |= letter[:-1] & _MARK[data[1:]]
    opens[2:] |= sure_before[:-2] & (data[1:-1] == 10) & letter[2:]
    opens[bounds[:-1][bounds[:-1] < len(data)]] = True
    return np.flatnonzero(opens)


@lru_cache(maxsize=2)
def codec(rank_file: bytes, pattern: str) -> Codec:
    """One codec for each worker process and vocabulary."""
    return Codec(rank_file, pattern)


def _read(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def encode(docs: DataFrame, rank_path: str, id_col: str = "doc_id", text_col: str = "text",
           pattern: str = GPT_SPLIT) -> DataFrame:
    """Token ids of each text: ``doc_id`` and ``ids``, an array of integers.

    ``rank_path`` is a byte-level rank file, read by the calling process. ``pattern``
    cuts a text into pieces that are encoded separately; it must keep a single space
    with what follows it, and cut between a letter and a mark other than an apostrophe, and
    between a newline and a letter. NULL and empty texts have no ids. Rows are independent, so
    NULL and repeated ids are kept. A piece takes as many rounds as it has different merges.
    """
    rank_file = _read(rank_path)

    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            texts = [x or b"" for x in batch.column(1).cast(pa.binary()).to_pylist()]
            for part in batches([len(x) for x in texts], BATCH_BYTES):
                ids, bounds = codec(rank_file, pattern).encode(texts[part])
                lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids))
                yield pa.RecordBatch.from_arrays([batch.column(0)[part], lists], ["doc_id", "ids"])

    rows = small_batches(docs).select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def decode(encoded: DataFrame, rank_path: str, pattern: str = GPT_SPLIT) -> DataFrame:
    """Bytes of each row's ``ids``: ``doc_id``, ``ids`` and ``decoded``, a binary column.

    NULL ``ids`` decode to no bytes.
    """
    rank_file = _read(rank_path)

    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            sizes = [len(x) if x.is_valid else 0 for x in batch.column(1)]
            for part in batches(sizes, BATCH_TOKENS):
                lists = batch.column(1)[part]
                own = np.concatenate([[0], np.cumsum(sizes[part], dtype=np.int64)])
                data, bounds = codec(rank_file, pattern).decode(lists.flatten().to_numpy(), own)
                texts = pa.Array.from_buffers(pa.binary(), len(lists), [None, pa.py_buffer(bounds.astype(np.int32)),
                                                                        pa.py_buffer(data)])
                yield pa.RecordBatch.from_arrays([batch.column(0)[part], lists, texts], ["doc_id", "ids", "decoded"])

    rows = small_batches(encoded).select("doc_id", "ids")
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids array<int>, decoded binary")
