"""Mix sources to target weights along a curriculum that changes over the training.

Each source has a weight and a tilt: at time t of the training, from 0 to 1, it weighs
weight * (1 + tilt * (2t - 1)). Over the whole training this adds up to its weight, which
gives the words it is to supply. Its documents stand in a fixed random order and are read
again from the first when they run out. The time at which a source's demand reaches a
document is that document's position, and sorting by position gives the training order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxlake.llm.running import running_sum
from rxlake.llm.store import stored
from rxlake.llm.text import word_count

WEIGHTS = (5.0, 2.0, 1.0)
TILTS = (-0.5, 0.25, 0.5)  # heavy sources early, light ones late
MOST_PASSES = 3


def _repeating(values: Sequence[float], place: Column) -> Column:
    return F.element_at(F.array(*[F.lit(float(v)) for v in values]), (place % len(values) + 1).cast("int"))


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, tilts: Sequence[float] = TILTS,
                   most_passes: int = MOST_PASSES) -> DataFrame:
    """Words that each source is to supply.

    ``sizes`` has ``source`` and ``size``. Sources in order of code points, NULL last,
    take ``weights`` and ``tilts`` in turn. Together they supply as many words as there
    are. No source supplies more than ``most_passes`` times its own words; what others
    must supply instead is shared by weight. Returns source, number, source_size,
    target and tilt. Windows here run over sources, not documents.
    """
    whole = Window.partitionBy(F.lit(0))
    by_name = whole.orderBy(F.col("source").isNull(), "source")
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("number", F.row_number().over(by_name) - 1)
               .withColumns({"weight": _repeating(weights, F.col("number")), "tilt": _repeating(tilts, F.col("number")),
                             "cap": F.col("source_size") * float(most_passes)}))
    # In order of cap / weight, the sources that reach their cap come first. One does if
    # its share of what the earlier ones leave is no less than its cap.
    filling = whole.orderBy(F.col("cap") / F.col("weight"), "number")
    earlier = filling.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(whole) - F.coalesce(F.sum("cap").over(earlier), F.lit(0.0))
    others = F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    sources = sources.withColumn("capped", F.col("weight") * left / others >= F.col("cap"))
    open_words = F.sum("source_size").over(whole) - F.sum(F.when(F.col("capped"), F.col("cap")).otherwise(0.0)).over(whole)
    open_weight = F.sum(F.when(~F.col("capped"), F.col("weight"))).over(whole)
    return sources.select("source", "number", "source_size", "tilt", F.when(F.col("capped"), F.col("cap")).otherwise(
        open_words * F.col("weight") / open_weight).alias("target"))


def time_of_demand(share: Column, tilt: Column) -> Column:
    """When a source has supplied ``share`` (above 0, up to 1) of its words.

    Inverts t + tilt * (t^2 - t), the integral of its weight from 0 to t.
    """
    return 2 * share / ((1 - tilt) + F.sqrt((1 - tilt) * (1 - tilt) + 4 * tilt * share))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", *,
                weights: Sequence[float] = WEIGHTS, tilts: Sequence[float] = TILTS, most_passes: int = MOST_PASSES,
                seed: int = 7, carried: Sequence[str] = ()) -> DataFrame:
    """Decide how often and when each document is read in training.

    Returns one row for each row of ``docs``:

    - ``doc_id``, ``source``
    - ``size``: words, runs of characters other than ASCII white space
    - ``source_size`` and ``target``: words that its source has and is to supply
    - ``taken``: words read from the document over all passes
    - ``passes``: array of structs (position, words), one for each reading. Only the
      last document of a source can be read in part, up to where its demand ends.
    - the columns of ``docs`` named in ``carried``, for instance to tell rows without ids apart

    A NULL source is a source of its own. NULL, empty and blank texts have no words and
    are never read. The order depends on ids, sizes and ``seed`` only, so reruns agree;
    rows that are equal in both are interchangeable.
    """
    sizes = stored(docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
                               word_count(F.col(text_col)).alias("size"), *carried), "sizes")
    sources = stored(source_targets(sizes, weights, tilts, most_passes), "sources")
    rows = sizes.join(sources.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))).drop(
        "_source").withColumn("_order", F.xxhash64("doc_id", F.lit(seed)))
    rows = running_sum(rows, "number", ["_order", "doc_id", "size"], "size", "_offset")
    demand = F.round("target").cast("long")

    def reading(turn: Column) -> Column:
        begin = turn * F.col("source_size") + F.col("_offset")
        words = F.greatest(F.lit(0), F.least(F.col("size"), demand - begin))
        share = F.least(F.lit(1.0), (begin + words / 2) / F.col("target"))
        return F.struct(F.when(words > 0, time_of_demand(share, F.col("tilt"))).alias("position"), words.alias("words"))

    passes = F.filter(F.transform(F.sequence(F.lit(0), F.lit(most_passes - 1)), reading), lambda p: p["words"] > 0)
    rows = rows.withColumn("passes", F.when(F.col("size") > 0, passes).otherwise(F.filter(passes, lambda p: F.lit(False))))
    taken = F.aggregate("passes", F.lit(0).cast("long"), lambda total, p: total + p["words"])
    return rows.select("doc_id", "source", "size", "source_size", "target", taken.alias("taken"), "passes", *carried)


def training_order(mixed: DataFrame) -> DataFrame:
    """One row for each reading of a document, range-sorted by its position."""
    return (mixed.select("doc_id", "source", F.explode("passes").alias("reading"))
            .select("doc_id", "source", "reading.*").orderBy("position", "doc_id"))
