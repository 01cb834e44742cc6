"""Near-duplicate documents by MinHash over word shingles.

1. Every text gets its set of word shingles, a fingerprint of the whole set and
   many universal hash minima. Texts with equal sets are represented by one.
2. Minima are cut into bands. Documents that agree in a band share a bucket, and
   each is paired with the bucket's centre if their signatures agree well enough. The
   centre is the document that meets most others in all its buckets, as the original of many
   edited copies does, or such a centre of another bucket that is like it. This keeps the
   number of pairs in proportion to the documents, however large a bucket of like documents is.
3. Documents too far from a centre are compared by signature with all others in the
   centre's buckets, once for all of these. Those like many others become further centres, those like few are paired
   with each of them.
4. Pairs are confirmed on their full sets.
5. Two documents may be alike although neither is alike enough to their centre. The
   confirmation keeps how each set differs from its centre's, and from these
   differences the exact similarity of any two documents around one centre follows.
   Documents that step 4 left apart are compared in blocks with the others there.
6. Connected components of the confirmed links are the groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from rxlake.functions.components import connected_components
from rxlake.llm.store import small_batches, stored
from rxlake.llm.word_hashes import U64, coefficients, mix, shingle_sets

# 40 bands of 6 minima: two sets with similarity 0.8 share no band with
# probability 5e-6, and sets with similarity 0.4 share one with probability 0.15.
BANDS, ROWS = 40, 6
SKETCH = ("doc_id long, n_shingles long, set_a long, set_b long, "
          "bands array<long>, signature binary")
CHECKED = ("centre long, member long, n_centre long, n_member long, n_common long, edits array<long>")
BLOCK = 256
SIGNATURE_BLOCK = 2048
FEW = 8


def signature(shingles: np.ndarray) -> np.ndarray:
    """Minimum of each of BANDS * ROWS universal hash functions over a non-empty set."""
    k = BANDS * ROWS
    a = (coefficients(k, 3) >> U64(32)).astype(np.uint32) | np.uint32(1)
    b = (coefficients(k, 4) >> U64(32)).astype(np.uint32)
    x = (shingles >> U64(32)).astype(np.uint32)
    least = np.full(k, 0xFFFFFFFF, dtype=np.uint32)
    for i in range(0, len(x), 512):
        np.minimum(least, (x[i:i + 512, None] * a + b).min(axis=0), out=least)
    return least


def _band_keys(least: np.ndarray) -> np.ndarray:
    c = coefficients(BANDS * ROWS, 5).reshape(BANDS, ROWS)
    return mix((least.reshape(BANDS, ROWS).astype(U64) * c).sum(axis=1, dtype=U64)).view(np.int64)


def _bytes(column: pa.Array) -> list[bytes]:
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def _sketcher(size: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, first, second, bands, signatures = [], [], [], [], []
            for s in shingle_sets(_bytes(batch.column(1)), size):
                counts.append(len(s))
                first.append(int(mix(s ^ U64(11)).sum(dtype=U64).view(np.int64)))
                second.append(int(mix(s ^ U64(12)).sum(dtype=U64).view(np.int64)))
                if len(s):
                    least = signature(s)
                    bands.append(_band_keys(least))
                    signatures.append((least >> np.uint32(8)).astype(np.uint8).tobytes())
                else:
                    bands.append(None)
                    signatures.append(None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(first, pa.int64()),
                 pa.array(second, pa.int64()), pa.array(bands, pa.list_(pa.int64())),
                 pa.array(signatures, pa.binary())],
                names=["doc_id", "n_shingles", "set_a", "set_b", "bands", "signature"])
    return sketch


@F.pandas_udf(DoubleType())
def agreement(x: pd.Series, y: pd.Series) -> pd.Series:
    """Similarity of two sets estimated from one byte of each minimum."""
    if not len(x):
        return pd.Series([], dtype="float64")
    k = BANDS * ROWS
    same = (np.frombuffer(b"".join(x), np.uint8).reshape(-1, k)
            == np.frombuffer(b"".join(y), np.uint8).reshape(-1, k)).mean(axis=1)
    return pd.Series((same - 1 / 256) / (1 - 1 / 256))


def _confirmer(size: int):
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Exact overlap of each pair, and the shingles that only one of the two has."""
        last, centre = None, None
        for batch in batches:
            centres, members = batch.column(0).to_pylist(), batch.column(1)
            texts = batch.column(2)
            rows = [[], [], [], []]
            for i, s in enumerate(shingle_sets(_bytes(batch.column(3)), size)):
                if centres[i] != last:
                    last, centre = centres[i], next(shingle_sets(_bytes(texts.slice(i, 1)), size))
                edits = np.setxor1d(centre, s, assume_unique=True)
                common = (len(centre) + len(s) - len(edits)) // 2
                for column, value in zip(rows, (len(centre), len(s), common, edits.view(np.int64))):
                    column.append(value)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), members, *[pa.array(r, pa.int64()) for r in rows[:3]],
                 pa.array(rows[3], pa.list_(pa.int64()))],
                names=["centre", "member", "n_centre", "n_member", "n_common", "edits"])
    return confirm


def _alike(common, union, percent: int):
    return 100 * common >= percent * union


def _linked(percent: int) -> Column:
    """Whether a confirmed pair is a link."""
    return _alike(F.col("n_common"), F.col("n_centre") + F.col("n_member") - F.col("n_common"), percent)


def _shared(edits: list[np.ndarray], k: int) -> np.ndarray:
    """For each of the first ``k`` arrays and each of the others, the number of common values."""
    values, places, counts = np.unique(np.concatenate(edits), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(edits)), [len(e) for e in edits])
    repeated = counts[places] > 1
    owner, places = owner[repeated], (np.cumsum(counts > 1) - 1)[places[repeated]]
    order = np.argsort(places, kind="stable")
    owner, places = owner[order], places[order]
    shared = np.zeros((k, len(edits) - k), dtype=np.int64)
    width = 4096
    for low in range(0, int(places[-1]) + 1 if len(places) else 0, width):
        i, j = np.searchsorted(places, [low, low + width])
        has = np.zeros((len(edits), width), dtype=np.float32)
        has[owner[i:j], places[i:j] - low] = 1
        shared += (has[:k] @ has[k:].T).astype(np.int64)
    return shared


def _matcher(percent: int):
    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Links between two blocks of documents around one centre, from their edits.

        Of the shingles of both documents, those of the centre that neither lacks
        and those that both add are common. With ``shared`` edits in common this is
        n_centre - missing_x - missing_y + shared.
        """
        for batch in batches:
            out_a, out_b = [], []
            for row in batch.to_pylist():
                apart, others, n = row["apart"], row["others"], row["n_centre"]
                k = len(apart)
                shared = _shared([np.array(d["edits"], dtype=np.int64) for d in apart + others], k)
                size = np.array([d["n_member"] for d in apart + others])
                lacks = np.array([n - d["n_common"] for d in apart + others])
                group = np.array([d["component"] for d in apart + others])
                common = n - lacks[:k, None] - lacks[None, k:] + shared
                union = size[:k, None] + size[None, k:] - common
                x, y = np.nonzero(_alike(common, union, percent) & (group[:k, None] != group[None, k:]))
                found = np.unique(np.stack([group[x], group[k + y]], axis=1), axis=0)
                out_a.extend(found[:, 0].tolist())
                out_b.extend(found[:, 1].tolist())
            yield pa.RecordBatch.from_arrays([pa.array(out_a, pa.int64()), pa.array(out_b, pa.int64())],
                                             names=["a", "b"])
    return match


def _agreements(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """For each row of ``x`` and each of ``y``, the number of equal bytes."""
    same = np.empty((len(x), len(y)), dtype=np.uint8)
    step = max(1, 16384 // len(y))
    x, y = np.ascontiguousarray(x.T), np.ascontiguousarray(y.T)
    for i in range(0, len(same), step):
        same[i:i + step] = (x[:, i:i + step, None] == y[:, None]).sum(axis=0, dtype=np.uint8)
    return same


def _pairer(floor: float, alike: float):
    k = BANDS * ROWS
    near, linked = (k * (share * 255 / 256 + 1 / 256) for share in (floor, alike))

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pairs that lead to every link between two blocks around one centre.

        A document with many likely links becomes a centre: links between documents
        near it that have links left follow from its pairs with them. All other likely
        links are pairs. Least ids come first, so that the same documents become centres
        in many blocks.
        """
        for batch in batches:
            centres, members = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for far, others in zip(batch.column(0), batch.column(1)):
                (a, x), (b, y) = ((block.values.field(0).to_numpy(), np.frombuffer(
                    b"".join(block.values.field(1).to_pylist()), np.uint8).reshape(-1, k)) for block in (far, others))
                order = np.argsort(a)
                a, x = a[order], x[order]
                same = _agreements(x, y)
                links = (same >= linked) & (a[:, None] != b)
                for i in np.flatnonzero(links.sum(axis=1) > FEW):
                    if links[i].sum() > FEW:
                        own = (_agreements(x[i:i + 1], x)[0] >= near) & links.any(axis=1)
                        around = (same[i] >= near) & links.any(axis=0)
                        for ids in (a[own], b[around]):
                            centres.append(np.full(len(ids), a[i]))
                            members.append(ids)
                        links[np.ix_(own, around)] = False
                i, j = np.nonzero(links)
                centres.append(np.minimum(a[i], b[j]))
                members.append(np.maximum(a[i], b[j]))
            found = np.unique(np.stack([np.concatenate(centres), np.concatenate(members)], axis=1), axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], names=["centre", "member"])
    return pair


def _blocks(rows: DataFrame, keys: list[str], n: str, size: int, document: Column, name: str) -> DataFrame:
    """Lists of about ``size`` documents with equal ``keys``, of which there are ``n``."""
    cut = F.pmod(F.xxhash64("member"), F.ceil(F.col(n) / size))
    return rows.withColumn("cut", cut).groupBy(*keys, "cut").agg(F.collect_list(document).alias(name)).drop("cut")


def _candidates(leads: DataFrame, percent: int) -> DataFrame:
    """Pairs (centre, member) that lead to all links between documents that share a bucket."""
    # Documents that are linked to each other and near a centre are both compared around
    # it. Estimates of linked documents stay within 0.15 of the threshold.
    floor, alike = percent / 100 - 0.2, percent / 100 - 0.15
    of = lambda name: leads.select(F.col("doc_id").alias(name), F.col("signature").alias(f"{name}_signature"))

    # Documents that share a bucket with others, and how many they meet in all their buckets.
    keys = leads.select(F.col("doc_id").alias("member"), F.explode("bands").alias("bucket"))
    sizes = keys.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    meetings = stored(keys.join(sizes, "bucket").groupBy("member").agg(
        F.sum("n").alias("n_met"), F.collect_list("bucket").alias("buckets")), "meetings")
    first = lambda document: F.min_by(document, F.struct(-F.col("n_met"), document))
    buckets_of = lambda docs: docs.select("member", "n_met", F.explode("buckets").alias("bucket"))
    centres = buckets_of(meetings).groupBy("bucket").agg(first("member").alias("centre"))

    def rated_pairs(docs: DataFrame, least: float) -> DataFrame:
        """Each document with each centre of its buckets, once, and whether they are near."""
        pairs = buckets_of(docs).join(centres, "bucket").where("member <> centre").select("centre", "member").distinct()
        near = agreement("centre_signature", "member_signature") >= least
        return pairs.join(of("centre"), "centre").join(of("member"), "member").select(
            "centre", "member", "member_signature", near.alias("near"))

    # The buckets of one large group of like documents can have different centres. A bucket
    # takes over the first centre that its own is like, so that most of them share one.
    met = meetings.select(F.col("member").alias("centre"), "n_met")
    leading = meetings.join(centres.select(F.col("centre").alias("member")), "member", "left_semi")
    closer = (rated_pairs(leading, percent / 100).where("near").join(met, "centre")
              .groupBy("member").agg(first("centre").alias("closer")).withColumnRenamed("member", "centre"))
    centres = stored(centres.join(closer, "centre", "left").select("bucket", F.coalesce("closer", "centre").alias("centre")),
                     "centres")
    rated = stored(rated_pairs(meetings, floor), "rated")

    sizes = rated.groupBy("centre").agg(F.count("*").alias("n"), F.count_if(~F.col("near")).alias("n_far")).where(
        "n > 1 and n_far > 0")
    rest = stored(rated.join(sizes, "centre"), "far-from-centres")
    document = F.struct("member", "member_signature")
    further = (_blocks(rest.where("not near"), ["centre"], "n_far", SIGNATURE_BLOCK, document, "far")
               .join(_blocks(rest, ["centre"], "n", SIGNATURE_BLOCK, document, "others"), "centre")
               .select("far", "others").mapInArrow(_pairer(floor, alike), "centre long, member long"))
    return rated.where("near").select("centre", "member").unionByName(further.where("centre <> member")).distinct()


def _confirmed(texts: DataFrame, pairs: DataFrame, size: int) -> DataFrame:
    """Each pair with its exact overlap, computed from the two whole texts.

    The sorted join keeps the plan, and its use of disk, alike for small and large inputs.
    """
    ids = pairs.select(F.col("centre").alias("doc_id")).unionByName(
        pairs.select(F.col("member").alias("doc_id"))).distinct()
    needed = stored(texts.join(ids.hint("merge"), "doc_id").distinct(), "pair-texts")
    text_of = lambda name: needed.select(F.col("doc_id").alias(name), F.col("text").alias(f"{name}_text"))
    return (pairs.join(text_of("member"), "member").join(text_of("centre"), "centre")
            .select("centre", "member", "centre_text", "member_text")
            .mapInArrow(_confirmer(size), CHECKED))


def _links_around_centres(near: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Links between groups of documents around one centre that their centre doesn't join.

    A document linked to its centre is in the centre's group, so only the others can be
    apart from it, and only centres with such documents are looked at. Blocks hold about
    256 documents, so no task gets a whole centre's documents.
    """
    group_of = lambda node, name: groups.select(F.col("node").alias(node), F.col("component").alias(name))
    unlinked = near.where(~_linked(percent)).select("centre", "member")
    apart = (unlinked.join(group_of("member", "component"), "member", "left").join(group_of("centre", "own"), "centre", "left")
             .select("centre", F.coalesce("own", "centre").alias("own"), F.coalesce("component", "member").alias("component"))
             .where("component <> own"))
    around = apart.groupBy("centre", "own").agg(F.count("*").alias("n_apart")).join(
        near.groupBy("centre").agg(F.count("*").alias("n")).where("n > 1"), "centre")
    component = F.when(_linked(percent), F.col("own")).otherwise(F.coalesce("component", "member"))
    of = near.join(stored(around, "around"), "centre").join(group_of("member", "component"), "member", "left")
    of = stored(of.withColumn("component", component).withColumn("apart", F.col("component") != F.col("own")), "around-centres")
    document = F.struct("component", "n_member", "n_common", "edits")

    blocks = lambda rows, n, name: _blocks(rows, ["centre", "n_centre"], n, BLOCK, document, name)
    return (blocks(of.where("apart"), "n_apart", "apart").join(blocks(of, "n", "others").drop("n_centre"), "centre")
            .select("n_centre", "apart", "others").mapInArrow(_matcher(percent), "a long, b long").distinct())


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *,
                    shingle: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose word shingle sets have a Jaccard similarity of ``percent`` / 100 or more.

    Words are runs of characters other than ASCII white space, with A-Z lowered.
    A text with fewer than ``shingle`` words counts as one shingle. Returns one
    row for each row of ``docs``:

    - ``doc_id``
    - ``n_shingles``: size of its set
    - ``component_id``: the least id that it reaches over links, its own included
    - ``kept``: whether that is its own id

    NULL, empty and blank texts have no shingles and link with nothing. Rows that
    share an id are one document. A row with a NULL id takes the group of an equal
    set, has a NULL group if there is none, and is kept only in that case. An empty
    table gives an empty result.
    """
    texts = small_batches(docs).select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    sketches = stored(texts.mapInArrow(_sketcher(shingle), SKETCH), "sketches")
    same_set = ["n_shingles", "set_a", "set_b"]
    sets = sketches.where("n_shingles > 0").groupBy(*same_set).agg(F.min("doc_id").alias("lead"))
    leads = sketches.where("n_shingles > 0").join(
        sets.select(F.col("lead").alias("doc_id")).distinct(), "doc_id").dropDuplicates(["doc_id", *same_set]).select("doc_id", "bands", "signature")

    pairs = stored(_candidates(leads, percent), "pairs")
    near = stored(_confirmed(texts, pairs, shingle), "near")
    links = near.where(_linked(percent)).select(F.col("centre").alias("a"), F.col("member").alias("b"))
    groups = connected_components(links, stored)
    further = connected_components(_links_around_centres(near, groups, percent), stored)

    groups = groups.join(further.select(F.col("node").alias("component"), F.col("component").alias("outer")),
                         "component", "left").select("node", F.coalesce("outer", "component").alias("component"))
    alone = further.join(groups, "node", "left_anti").select("node", "component")
    groups = groups.unionByName(alone).select(F.col("node").alias("lead"), "component")
    found = sets.join(groups, "lead", "left").select(*same_set, F.coalesce("component", "lead").alias("found"))
    group = F.when(F.col("n_shingles") > 0, F.col("found")).otherwise(F.col("doc_id"))
    return (sketches.select("doc_id", *same_set).join(found, same_set, "left")
            .select("doc_id", "n_shingles", group.alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))
