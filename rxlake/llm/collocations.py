"""Phrases whose words belong together, from exact counts of word sequences.

1. Texts are cut into pieces at punctuation and line ends, and pieces into words. Each
   task stores its texts as blocks of about a million words: one small number for each
   word, and the list of distinct words with their counts.
2. Words that are frequent in the whole corpus get ids in order of frequency, so frequent
   words have small numbers in every block.
3. Adjacent words are counted block by block. The square of all pairs of numbers is cut
   into tiles. In tiles with many pairs, a pair's cell is its address in a dense array;
   all other pairs are sorted and counted. Counts of blocks are then added up.
4. Frequent pairs get ids in the same way. Two pairs that overlap in a word are a phrase
   of three words, which step 3 counts with pairs in place of words, and so on.

A block's lists are in proportion to its words, whatever the size of the corpus. A very
frequent word or pair is one row for each block.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxlake.llm.store import small_batches, stored

BLOCK_WORDS = 1_000_000
SLICE_BYTES = 4_000_000
SIDE = 256  # of a tile
HEAD_TILES = 32  # tiles on each side that may be dense

BLOCKS = "block long, lang string, n_words long, words array<string>, counts array<long>, codes binary"
PAIRS = "block long, left long, right long, n long"
SEPARATORS = b".,;:!?\n\x0b\x0c\r"
BREAK = b"\xff"  # no part of any UTF-8 text

_PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t" + SEPARATORS, b"abcdefghijklmnopqrstuvwxyz " + b"\n" * len(SEPARATORS))
_CODEC = "zstd"


def words_in_slices(text: str, size: int = SLICE_BYTES) -> Iterator[list[bytes]]:
    """Words of a text in slices, with a BREAK at the end of each piece."""
    data = text.encode().translate(_PLAIN) + b"\n"
    begin = 0
    while begin < len(data):
        end = begin + size
        if end < len(data):
            end = max(data.rfind(b" ", begin, end), data.rfind(b"\n", begin, end)) + 1
            if not end:
                later = [i for i in (data.find(b" ", begin), data.find(b"\n", begin)) if i >= 0]
                end = min(later) + 1
        yield data[begin:end].replace(b"\n", b" " + BREAK + b" ").split()
        begin = end


class _Block:
    """Words of one language as numbers. Number 0 is the break between pieces."""

    def __init__(self):
        self.numbers: dict[bytes, int] = defaultdict()
        self.numbers.default_factory = self.numbers.__len__
        self.numbers[BREAK]
        self.codes: list[np.ndarray] = []
        self.size = 0

    def add(self, words: list[bytes]) -> None:
        self.codes.append(np.fromiter(map(self.numbers.__getitem__, words), np.int32, len(words)))
        self.size += len(words)

    def row(self, block: int, lang: str) -> pa.RecordBatch:
        codes = np.concatenate(self.codes)
        counts = np.bincount(codes, minlength=len(self.numbers))[1:]
        packed = pa.compress(codes.tobytes(), _CODEC, asbytes=True)
        words = [word.decode() for word in list(self.numbers)[1:]]
        return pa.RecordBatch.from_arrays(
            [pa.array([block]), pa.array([lang]), pa.array([int(counts.sum())]), pa.array([words], pa.list_(pa.string())),
             pa.array([counts], pa.list_(pa.int64())), pa.array([len(codes).to_bytes(8, "little") + packed], pa.binary())],
            names=["block", "lang", "n_words", "words", "counts", "codes"])


def _encoder(block_words: int):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks: dict[str, _Block] = defaultdict(_Block)
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                for words in words_in_slices(text.as_py()):
                    blocks[lang].add(words)
                if blocks[lang].size >= block_words:
                    yield blocks.pop(lang).row(number, lang)
                    number += 1
        for lang in list(blocks):
            yield blocks.pop(lang).row(number, lang)
            number += 1
    return encode


def _codes(packed: bytes) -> np.ndarray:
    n = int.from_bytes(packed[:8], "little")
    return np.frombuffer(pa.decompress(packed[8:], 4 * n, _CODEC, asbytes=True), np.int32)


def count_pairs(left: np.ndarray, right: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs of numbers below ``size``, each with its count."""
    head = (left < SIDE * HEAD_TILES) & (right < SIDE * HEAD_TILES)
    tile = np.where(head, left // SIDE * HEAD_TILES + right // SIDE, HEAD_TILES * HEAD_TILES)
    held = np.bincount(tile, minlength=HEAD_TILES * HEAD_TILES + 1)
    dense = held >= SIDE * SIDE // 8
    dense[-1] = False
    found = []
    for t in np.flatnonzero(dense):
        at = tile == t
        cells = np.bincount(left[at] % SIDE * SIDE + right[at] % SIDE, minlength=SIDE * SIDE)
        used = np.flatnonzero(cells)
        found.append((t // HEAD_TILES * SIDE + used // SIDE, t % HEAD_TILES * SIDE + used % SIDE, cells[used]))
    rest = ~dense[tile]
    pairs, n = np.unique(left[rest] * size + right[rest], return_counts=True)
    found.append((pairs // max(size, 1), pairs % max(size, 1), n))
    return tuple(np.concatenate(part) for part in zip(*found))


def _units(codes: np.ndarray, known: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, np.ndarray]:
    """For each place of a block, the number of the frequent unit that begins there, or -1; and the units' ids.

    ``known`` has left, right and id of the frequent words, then of the pairs, and so on. Units
    are numbered in order of their ids, which is the order of frequency.
    """
    left, _, ids = known[0]
    order = np.argsort(ids)
    number = np.full(int(codes.max(initial=0)) + 1, -1)
    number[left[order]] = np.arange(len(order))
    units, ids = number[codes], ids[order]
    for left, right, longer in known[1:]:
        order = np.argsort(longer)
        pairs = np.searchsorted(ids, left[order]) * len(ids) + np.searchsorted(ids, right[order])
        by_pair = np.argsort(pairs)
        wanted = np.where((units[:-1] >= 0) & (units[1:] >= 0), units[:-1] * len(ids) + units[1:], -1)
        at = np.minimum(np.searchsorted(pairs, wanted, sorter=by_pair), max(len(pairs) - 1, 0))
        units = np.where(pairs[by_pair[at]] == wanted, by_pair[at], -1) if len(pairs) else np.full(len(wanted), -1)
        ids = longer[order]
    return units, ids


def _counter(levels: int):
    def count(blocks: pa.Table, known: pa.Table) -> pa.Table:
        names = ["block", "left", "right", "n"]
        if not (blocks.num_rows and known.num_rows):
            return pa.table([pa.array([], pa.int64())] * 4, names=names)
        level, left, right, ids = (known[c].to_numpy() for c in ("level", "left", "right", "id"))
        units, ids = _units(_codes(blocks["codes"][0].as_py()),
                            [(left[at], right[at], ids[at]) for at in (level == i for i in range(levels))])
        both = (units[:-1] >= 0) & (units[1:] >= 0)
        a, b, n = count_pairs(units[:-1][both], units[1:][both], len(ids))
        return pa.table([np.full(len(n), blocks["block"][0].as_py()), ids[a], ids[b], n], names=names)
    return count


def _frequent(entries: DataFrame, keys: list[str], least: int, name: str) -> tuple[DataFrame, DataFrame]:
    """Keys with a total of ``least`` or more: one row for each with its id, and their rows in the blocks.

    Ids ascend from the most frequent key.
    """
    rows = stored(entries.withColumn("a", F.sum("n").over(Window.partitionBy(*keys))).where(F.col("a") >= least),
                  f"{name}-in-blocks")
    keyed = stored(rows.groupBy(*keys).agg(F.max("a").alias("a")).orderBy(F.desc("a"), *keys)
                   .withColumn("id", F.monotonically_increasing_id()), name)
    return keyed, rows.drop("a", "n").join(keyed.select(*keys, "id"), keys)


def _score(a: str, l: Column, r: Column) -> Column:
    """floor(1000000 * a * a / (l * r)), exact while ``a`` is below 10**15."""
    wide = lambda n: n.cast("decimal(18,0)")
    return F.call_function("div", wide(F.col(a)) * wide(F.col(a)) * F.lit(1000000), wide(l) * wide(r))


def _phrases(pairs: DataFrame, units: DataFrame) -> DataFrame:
    """Text and parts of phrases: ``heads`` counts its first 1, 2, ... words, ``tails`` what follows them."""
    of = lambda side: units.select(F.col("id").alias(side), *[F.col(c).alias(f"{side}_{c}") for c in
                                                              ("lang", "words", "a", "heads", "tails")])
    return (pairs.join(of("left"), "left").join(of("right"), "right").select(
        *[c for c in pairs.columns], F.col("left_lang").alias("lang"),
        F.concat("left_words", F.slice("right_words", -1, 1)).alias("words"),
        F.concat("left_heads", F.array("left_a")).alias("heads"),
        F.concat(F.array("right_a"), "right_tails").alias("tails")))


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", *, longest: int = 3, least: int = 10,
                 top: int = 2000, percent: int = 50, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The phrases of each language whose parts occur together more often than apart.

    A phrase has 2 to ``longest`` words of one piece of text, with A-Z lowered, and occurs
    ``least`` times or more. Cut in two, its parts occur ``l`` and ``r`` times; its score is
    ``1000000 * a * a / (l * r)``, rounded down, for the cut where that is lowest, the earliest
    of equal ones. A phrase is left out if a longer one that holds it occurs at least
    ``percent`` / 100 times as often. Returns the ``top`` phrases of each language by score,
    then count, then text: ``lang``, ``rank``, ``phrase``, ``a`` (its count), ``l``, ``r``,
    ``n`` (all words of the language) and ``score``.

    NULL and empty texts have no words; a NULL language counts as ``und``. Ids aren't read, so
    repeated rows count as often as they occur. An empty table gives an empty result.
    """
    texts = small_batches(docs).select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"),
                                       F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    blocks = stored(texts.mapInArrow(_encoder(block_words), BLOCKS), "word-blocks")
    entries = blocks.select("block", "lang", F.posexplode(F.arrays_zip("words", "counts")).alias("at", "entry")).select(
        "block", "lang", F.col("entry.words").alias("word"), (F.col("at") + 1).cast("long").alias("left"),
        F.lit(0).cast("long").alias("right"), F.col("entry.counts").alias("n"))
    words, known = _frequent(entries, ["lang", "word"], least, "words")
    level = lambda rows, i: rows.select("block", F.lit(i).alias("level"), "left", "right", "id")
    known = level(known, 0)
    none = F.array().cast("array<long>")
    units = words.select("id", "lang", F.array("word").alias("words"), "a", none.alias("heads"), none.alias("tails"))
    codes = blocks.select("block", "codes")

    found = []
    for size in range(2, longest + 1):
        pairs = codes.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(_counter(size - 1), PAIRS)
        if size < longest:
            keyed, rows = _frequent(pairs, ["left", "right"], least, f"phrases-{size}")
            known = known.unionByName(level(rows, size - 1))
        else:
            keyed = stored(pairs.groupBy("left", "right").agg(F.sum("n").alias("a")).where(F.col("a") >= least)
                           .withColumn("id", F.lit(None).cast("long")), f"phrases-{size}")
        if found:
            # A phrase within one that is longer by several words is also within one that is longer by one.
            longer = keyed.select(F.explode(F.array("left", "right")).alias("id"), "a").groupBy("id").agg(
                F.max("a").alias("longer"))
            found[-1] = found[-1].join(longer, "id", "left").where(
                F.col("longer").isNull() | (100 * F.col("longer") < percent * F.col("a"))).drop("longer")
        units = stored(_phrases(keyed, units).drop("left", "right"), f"phrase-parts-{size}")
        found.append(units)

    cuts = F.transform(F.arrays_zip("heads", "tails"), lambda c, k: F.struct(
        _score("a", c["heads"], c["tails"]).alias("score"), k.alias("k"), c["heads"].alias("l"), c["tails"].alias("r")))
    scored = reduce(DataFrame.unionByName, found).withColumn("cut", F.array_min(cuts)).select(
        "lang", F.array_join("words", " ").alias("phrase"), "a", "cut.l", "cut.r", "cut.score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    totals = blocks.groupBy("lang").agg(F.sum("n_words").alias("n"))
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n",
                                            "score")
