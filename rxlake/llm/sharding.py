"""Shards of even size that keep linked documents together.

Documents with equal texts are linked. Every document begins in a shard given by its id.
Then labels spread under quotas: in each round, all copies of a text want to move to the
shard that holds most of its bytes, and a shard takes newcomers as far as its quota goes.
Documents without links fill the room that is left, large ones first, so that the small
ones even out the sizes.

Copies of a text that begin in the same shard move together. The rounds work on such
cells, of which a text has at most one for each shard, however many copies it has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxlake.llm.running import running_sum
from rxlake.llm.store import stored
from rxlake.llm.text import crc32

PATIENCE = 3


def _loads(rows: DataFrame, shards: int) -> list[int]:
    """Bytes in each shard."""
    sums = {r["shard"]: r["bytes"] for r in rows.groupBy("shard").agg(F.sum("size").alias("bytes")).collect()}
    return [sums.get(s, 0) for s in range(shards)]


def _at(values: list, place: Column | str) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), (F.col(place) if isinstance(place, str) else place) + 1)


def spread_labels(cells: DataFrame, shards: int, quota: float) -> DataFrame:
    """Move cells towards the shard with most of their text until none moves or moves bring no more together.

    ``cells`` has text, home, size and shard. No move takes a shard above ``quota`` bytes.
    Texts that don't fit anywhere could move in circles. So the rounds also end when the
    number of places, shards of each text added up, hasn't reached a new low for PATIENCE rounds.
    """
    # A shard that can take all copies comes before one that holds more of them but is full.
    copies = Window.partitionBy("text")
    by_weight = copies.orderBy(F.desc("fits"), F.desc("held"), "shard")
    places = lambda: cells.select("text", "shard").distinct().count()
    fewest, idle = places(), 0
    while idle < PATIENCE:
        room = [max(0.0, quota - load) for load in _loads(cells, shards)]
        held = cells.groupBy("text", "shard").agg(F.sum("size").alias("held"))
        held = held.withColumn("fits", F.col("held") + _at(room, "shard") >= F.sum("held").over(copies))
        wanted = held.withColumn("rank", F.row_number().over(by_weight)).where("rank = 1").select(
            "text", F.col("shard").alias("wanted"))
        movers = cells.join(wanted, "text").where("shard <> wanted").withColumn("_order", F.xxhash64("text"))
        # What can't move at all must not stand in the way of others.
        movers = movers.where(F.col("size") <= _at(room, "wanted"))
        movers = running_sum(movers, "wanted", ["_order", "text", "home"], "size", "ahead")
        moved = stored(movers.where(F.col("ahead") + F.col("size") <= _at(room, "wanted"))
                       .select("text", "home", "wanted"), "moves")
        if moved.isEmpty():
            break
        cells = stored(cells.join(moved, ["text", "home"], "left").select(
            "text", "home", "size", F.coalesce("wanted", "shard").alias("shard")), "cells")
        now = places()
        fewest, idle = min(fewest, now), 0 if now < fewest else idle + 1
    return cells


def _fill(rows: DataFrame, room: list[float]) -> DataFrame:
    """Deal documents out in random order, to each shard in proportion to its room."""
    total = rows.agg(F.sum("size")).first()[0] or 0
    scale = total / (sum(room) or 1)
    rows = running_sum(rows.withColumn("_all", F.lit(0)), "_all", ["_order", "doc_id", "size"], "size", "_ahead")
    middle = F.col("_ahead") + F.col("size") / 2
    shard, bound = F.lit(0), 0.0
    for space in room[:-1]:
        bound += space * scale
        shard = shard + (middle >= bound).cast("int")
    return rows.select("doc_id", "size", "text_crc32", "_order", shard.alias("shard"))


def assign_shards(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shards: int = 16) -> DataFrame:
    """Put documents into ``shards`` shards with nearly equal numbers of bytes.

    Returns one row for each row of ``docs``: ``doc_id``, ``size`` (the text's UTF-8
    bytes plus 1), ``text_crc32``, ``shard`` from 0, and ``slot``, the row's number in its
    shard, from 0 without gaps. NULL texts count as empty; empty texts are equal texts.
    Copies that take more than a shard's quota are divided among shards. Rows may
    share an id or have none; equal rows are interchangeable.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"),
        crc32(text).alias("text_crc32"), F.md5(text.cast("binary")).alias("text"))
    rows = stored(rows.withColumn("_order", F.xxhash64("doc_id", "text_crc32")), "sizes")
    texts = rows.groupBy("text").agg(F.count("*").alias("copies")).where("copies > 1").select("text")
    linked = stored(rows.join(texts, "text").withColumn("home", F.pmod("_order", F.lit(shards)).cast("int")), "linked")
    quota = (rows.agg(F.sum("size")).first()[0] or 0) / shards

    cells = stored(linked.groupBy("text", "home").agg(F.sum("size").alias("size"))
                   .withColumn("shard", F.col("home")), "cells")
    cells = spread_labels(cells, shards, quota)
    placed = linked.join(cells.select("text", "home", "shard"), ["text", "home"]).select(
        "doc_id", "size", "text_crc32", "_order", "shard")

    alone = rows.join(texts, "text", "left_anti")
    mean = rows.agg(F.avg("size")).first()[0] or 0
    room = [max(0.0, quota - load) for load in _loads(cells, shards)]
    large = stored(_fill(alone.where(F.col("size") >= mean), room), "large")
    room = [max(0.0, space - load) for space, load in zip(room, _loads(large, shards))]
    small = _fill(alone.where(F.col("size") < mean), room)
    everything = stored(placed.unionByName(large).unionByName(small), "shards").withColumn("_one", F.lit(1))
    numbered = running_sum(everything, "shard", ["_order", "doc_id", "size"], "_one", "slot")
    return numbered.select("doc_id", "size", "text_crc32", "shard", F.col("slot").cast("long").alias("slot"))
