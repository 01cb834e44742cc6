"""The prefix tree of all conversations: which beginnings they share, and what sharing them saves.

1. Each turn becomes a code of 20 bytes, a digest of its role and text and the text's size. A
   conversation is the sequence of its codes.
2. Distinct sequences are sorted into ranges. A task reads its range in runs of up to
   200,000 sequences. It numbers the codes of a run and inserts the sequences into a ternary
   search tree, the middle one first and then the middle of each half, so that the tree is
   balanced. One pass over its nodes, from the last to the first, adds up members, leaves
   and savings.
3. Sequences with a common beginning may lie in different runs. Only beginnings of a run's
   first and last sequence can do so. The sums of these nodes are merged afterwards; there
   are a few for each run.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxlake.llm.store import small_batches, stored

CODE_BYTES = 20
RUN_PATHS = 200_000
ID_BITS = 10  # a list of ids covers 1,024 consecutive ones
NO_ENDS = hashlib.sha256().hexdigest()

NODES = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
         "saved_tokens long, ends_sha256 string, key binary, parent_key binary, size long")


def turn_code(role: Column, text: Column) -> Column:
    """20 bytes that stand for a turn; the last four are the text's size in UTF-8."""
    whole = F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)
    size = F.lpad(F.hex(F.octet_length(text)), 8, "0")
    return F.unhex(F.concat(F.substring(F.sha2(whole, 256), 1, 2 * CODE_BYTES - 8), size))


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Each conversation's id and the codes of its turns, joined."""
    text = lambda name: F.coalesce(F.col(name), F.lit(""))
    coded = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.struct("turn", F.hex(turn_code(text("role"), text("text"))).alias("code")).alias("turn"))
    paths = coded.groupBy("conv_id").agg(F.unhex(F.array_join(F.transform(
        F.sort_array(F.collect_list("turn")), lambda t: t["code"]), "")).alias("path"))
    if conversations is None:
        return paths
    everyone = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
    return everyone.join(paths, "conv_id", "left").select("conv_id", F.coalesce("path", F.lit(b"")).alias("path"))


class SearchTree:
    """A ternary search tree over sequences of numbers. Node 0 is the empty sequence."""

    def __init__(self):
        self.value, self.lower, self.equal, self.higher, self.parent, self.depth = (array("q", [0]) for _ in range(6))

    def _new(self, value: int, parent: int) -> int:
        for field, x in ((self.value, value), (self.lower, 0), (self.equal, 0), (self.higher, 0), (self.parent, parent),
                         (self.depth, self.depth[parent] + 1)):
            field.append(x)
        return len(self.value) - 1

    def insert(self, sequence: list[int]) -> int:
        """Add a sequence and return its last node. ``equal`` leads to the longer sequences."""
        at = 0
        for value in sequence:
            links, place = self.equal, at
            while node := links[place]:
                if value == self.value[node]:
                    break
                links, place = (self.lower if value < self.value[node] else self.higher), node
            else:
                node = links[place] = self._new(value, at)
            at = node
        return at

    def insert_balanced(self, sequences: list[list[int]]) -> list[int]:
        """Add sorted sequences from the middle outwards; returns the last node of each."""
        ends, todo = [0] * len(sequences), [(0, len(sequences))]
        while todo:
            low, high = todo.pop()
            if low < high:
                middle = (low + high) // 2
                ends[middle] = self.insert(sequences[middle])
                todo += [(low, middle), (middle + 1, high)]
        return ends

    def lineage(self, node: int) -> list[int]:
        """The nodes from the root to ``node``."""
        way = [node]
        while node:
            node = self.parent[node]
            way.append(node)
        return way[::-1]


def _run_nodes(paths: list[bytes], counts: list[int], least: list[int], digests: list[str]) -> pa.RecordBatch:
    """All nodes of a run of sorted distinct sequences.

    Those that other runs may have too get a ``key`` and hold only what isn't in such nodes
    below them. A node below one of them has its ``parent_key`` in place of its parent's id.
    """
    split = [[path[i:i + CODE_BYTES] for i in range(0, len(path), CODE_BYTES)] for path in paths]
    codes = sorted({code for path in split for code in path})
    number = {code: i for i, code in enumerate(codes)}
    sizes = [int.from_bytes(code[-4:], "big") for code in codes]
    tree = SearchTree()
    ends = tree.insert_balanced([[number[code] for code in path] for path in split])
    keys: dict[int, bytes] = {}
    for end in (ends[0], ends[-1]):
        key = b""
        for node in tree.lineage(end):
            key = hashlib.sha256(key + codes[tree.value[node]]).digest()[:16] if node else b"root"
            keys[node] = key

    n = len(tree.value)
    members, children, leaves, saved = (array("q", bytes(8 * n)) for _ in range(4))
    first = array("q", [2**63 - 1]) * n
    digest = [NO_ENDS] * n
    for end, count, conv, ids in zip(ends, counts, least, digests):
        members[end], first[end], digest[end] = count, conv, ids
    for node in range(n - 1, -1, -1):
        parent = tree.parent[node]
        first[parent] = min(first[parent], first[node])
        if node not in keys:
            leaves[node] += not children[node]
            saved[node] += (members[node] - 1) * sizes[tree.value[node]]
            members[parent] += members[node]
            children[parent] += 1
            leaves[parent] += leaves[node]
            saved[parent] += saved[node]
    up = [None if parent in keys else first[parent] for parent in tree.parent]
    return pa.RecordBatch.from_arrays(
        [pa.array(first), pa.array(tree.depth), pa.array(up, pa.int64()), pa.array(members), pa.array(children),
         pa.array(leaves), pa.array(saved), pa.array(digest), pa.array([keys.get(i) for i in range(n)], pa.binary()),
         pa.array([keys.get(p) if i else None for i, p in enumerate(tree.parent)], pa.binary()),
         pa.array([sizes[v] if i else 0 for i, v in enumerate(tree.value)], pa.int64())],
        names=[field.split()[0] for field in NODES.split(", ")])


def _grower(run_paths: int):
    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Nodes of each run. A sequence's ids come in lists, in order, and are digested as they come."""
        paths, counts, least, digests = [], [], [], []
        digest = hashlib.sha256()
        for batch in batches:
            for path, n, conv, ids in zip(*(column.to_pylist() for column in batch.columns)):
                if paths and path == paths[-1]:
                    digest.update(b",")
                    counts[-1] += n
                else:
                    if paths:
                        digests.append(digest.hexdigest())
                    if len(paths) >= run_paths:
                        yield _run_nodes(paths, counts, least, digests)
                        paths, counts, least, digests = [], [], [], []
                    paths.append(path)
                    counts.append(n)
                    least.append(conv)
                    digest = hashlib.sha256()
                digest.update(ids.encode())
        if paths:
            yield _run_nodes(paths, counts, least, [*digests, digest.hexdigest()])
    return grow


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Finish the nodes that runs have in common, given from the deepest to the root."""
    below: dict[bytes, list[int]] = {}
    for batch in batches:
        rows = batch.to_pylist()
        for row in rows:
            members, children, leaves, saved = below.pop(row["key"], (0, 0, 0, 0))
            row["n_convs"] += members
            row["n_children"] += children
            row["n_leaves"] += leaves
            row["n_leaves"] += not row["n_children"]
            row["saved_tokens"] += saved + (row["n_convs"] - 1) * row["size"]
            if row["parent_key"] is not None:
                parent = below.setdefault(row["parent_key"], [0, 0, 0, 0])
                for i, x in enumerate((row["n_convs"], 1, row["n_leaves"], row["saved_tokens"])):
                    parent[i] += x
        yield pa.RecordBatch.from_pylist(rows, schema=batch.schema)


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None, *, run_paths: int = RUN_PATHS) -> DataFrame:
    """One row for each distinct beginning of a conversation, the empty one included.

    ``turns`` has conv_id, turn, role and text. ``conversations`` may list further ids
    (``conv_id``), which then count as conversations without turns. Two turns are equal if
    role and text are. Returns

    - ``conv_id``: least id of the node's members, the conversations that begin with it
    - ``depth``: its number of turns
    - ``parent_conv_id``: ``conv_id`` of the node with one turn less; NULL for the empty one
    - ``n_convs``, ``n_children``: members, and nodes with one turn more
    - ``n_leaves``: nodes without children among it and those below it
    - ``saved_tokens``: bytes of text that needn't be read again if a common beginning is read once
    - ``ends_sha256``: digest of the ascending ids of the conversations that end here, with commas

    A NULL role or text counts as empty, a NULL turn comes first, and turns of one number are
    ordered by a digest. Rows without a conv_id belong to no conversation and are left out. An
    empty table gives an empty result. Codes of one conversation's turns must fit into a task's
    memory, its texts needn't.
    """
    paths = conversation_paths(small_batches(turns), conversations)
    ids = paths.groupBy("path", F.shiftright("conv_id", ID_BITS).alias("part")).agg(
        F.sort_array(F.collect_list("conv_id")).alias("ids"))
    lists = stored(ids.select("path", "part", F.size("ids").cast("long").alias("n"), F.get("ids", F.lit(0)).alias("least"),
                              F.array_join(F.col("ids").cast("array<string>"), ",").alias("ids")), "conversation-ids")
    runs = lists.repartitionByRange("path").sortWithinPartitions("path", "part").select("path", "n", "least", "ids")
    nodes = stored(runs.mapInArrow(_grower(run_paths), NODES), "prefix-nodes")

    sums = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
    ends = F.when(F.col("ends_sha256") != NO_ENDS, F.col("ends_sha256"))
    shared = (nodes.where("key is not null").groupBy("key", "parent_key", "depth", "size")
              .agg(F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in sums],
                   F.coalesce(F.max(ends), F.lit(NO_ENDS)).alias("ends_sha256")))
    merged = stored(shared.repartition(1).sortWithinPartitions(F.desc("depth")).mapInArrow(_add_up, shared.schema),
                    "shared-nodes")
    own, found = nodes.where("key is null"), ["conv_id", "depth", *sums, "ends_sha256"]
    parents = merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    under = (own.where("parent_key is not null").select("parent_key", *found)
             .unionByName(merged.select("parent_key", *found)).join(parents, "parent_key", "left"))
    result = ["conv_id", "depth", "parent_conv_id", *sums, "ends_sha256"]
    return own.where("parent_key is null").select(*result).unionByName(under.select(*result))
