"""The tree of all beginnings that conversations share, with what sharing them would save.

Conversations are dealt out in the order of their turns, so that each shard holds a range of the tree.
A shard codes its distinct turns as small numbers and builds a ternary search tree: each node has a
turn, smaller and larger turns at the same place beside it, and the turns that follow below it. The sorted
conversations go in median first, which keeps the neighbours of every place balanced.

Only nodes on the way to a shard's first or last conversation can lie in other shards, too. Their figures are
added up over the shards; what two neighbouring shards both counted is taken off (or, for savings, put back).
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cpgfill.session import checkpointed

#: Turns that one task holds, unless a single conversation has more.
TURNS_PER_SHARD = 200_000
#: Conversations with the same turns are gathered in runs of 2**RUN_BITS ids before they meet in one task.
RUN_BITS = 12
#: Bytes of a turn's digest; a path is the digests of its turns in order.
DIGEST = 16
NO_ENDS = hashlib.sha256().hexdigest()
FIGURES = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
NODE = f"conv_id long, depth long, parent_conv_id long, {', '.join(f'{name} long' for name in FIGURES)}, ends_sha256 string"
SHARD_NODE = NODE + ", shard int, node binary, parent binary, first_path binary, last_path binary, last_sizes array<int>"


class TernaryTree:
    """Nodes as parallel lists; node 0 is the root, which has no turn. A child always has a larger number than its parent."""

    def __init__(self):
        self.turn, self.less, self.more, self.below = [-1], [-1], [-1], [-1]
        self.parent, self.depth, self.size = [-1], [0], [0]
        self.members, self.first, self.ends = [0], [None], [None]

    def _new(self, parent: int, turn: int, size: int) -> int:
        for column, value in ((self.turn, turn), (self.less, -1), (self.more, -1), (self.below, -1), (self.parent, parent),
                              (self.depth, self.depth[parent] + 1), (self.size, size), (self.members, 0), (self.first, None), (self.ends, None)):
            column.append(value)
        return len(self.turn) - 1

    def child(self, parent: int, turn: int, size: int) -> int:
        """The node of `turn` after `parent`, made if there is none."""
        links, at = self.below, parent
        while links[at] >= 0:
            at = links[at]
            if turn == self.turn[at]:
                return at
            links = self.less if turn < self.turn[at] else self.more
        links[at] = self._new(parent, turn, size)
        return links[at]

    def insert(self, turns: list[int], sizes: list[int], members: int, first: int, ends: str) -> list[int]:
        """Adds `members` conversations with these turns; returns the nodes on their way."""
        way = [0]
        for turn, size in zip(turns, sizes, strict=True):
            way.append(self.child(way[-1], turn, size))
        for node in way:
            self.members[node] += members
            self.first[node] = first if self.first[node] is None else min(first, self.first[node])
        self.ends[way[-1]] = ends
        return way

    def figures(self) -> tuple[list[int], list[int], list[int]]:
        """Children, leaves and savings of each node, from the last node to the root, so that children come first."""
        n = len(self.turn)
        children, leaves, saved = [0] * n, [0] * n, [0] * n
        for node in range(n - 1, -1, -1):
            leaves[node] = leaves[node] or 1
            saved[node] += (self.members[node] - 1) * self.size[node]
            if node:
                above = self.parent[node]
                children[above] += 1
                leaves[above] += leaves[node]
                saved[above] += saved[node]
        return children, leaves, saved


def medians(n: int) -> Iterator[int]:
    """0 to n - 1, the middle of each range before its halves."""
    ranges = [(0, n)]
    for low, high in ranges:
        if low < high:
            middle = (low + high) // 2
            yield middle
            ranges += [(low, middle), (middle + 1, high)]


def turns_of(path: bytes) -> list[bytes]:
    return [path[i : i + DIGEST] for i in range(0, len(path), DIGEST)]


def prefix_ids(path: bytes) -> list[bytes]:
    """An id for each beginning of a path, the empty one first."""
    running, ids = hashlib.sha256(), []
    for turn in [b"", *turns_of(path)]:
        running.update(turn)
        ids.append(running.digest()[:DIGEST])
    return ids


def _different_paths(batches: Iterator[pa.RecordBatch]) -> list[list]:
    """[path, sizes, members, smallest conv_id, hash of all conv_ids] of each path; rows come sorted by path and id."""
    paths, running = [], None
    for batch in batches:
        for path, sizes, ids, members, first in zip(*(batch.column(c).to_pylist() for c in ("path", "sizes", "ids", "members", "first")), strict=True):
            if paths and paths[-1][0] == path:
                running.update(b"," + ids.encode())
                paths[-1][2] += members
            else:
                running = hashlib.sha256(ids.encode())
                paths.append([path, sizes, members, first, None])
            paths[-1][4] = running.hexdigest()
    return paths


def shard_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All nodes of one shard. Those that other shards may hold, too, have an id in `node`, and their children have it in `parent`."""
    paths = _different_paths(batches)
    if not paths:
        return
    codes = {turn: code for code, turn in enumerate(sorted({turn for path in paths for turn in turns_of(path[0])}))}
    tree, ways = TernaryTree(), {}
    for i in medians(len(paths)):
        path, *rest = paths[i]
        way = tree.insert([codes[turn] for turn in turns_of(path)], *rest)
        if i in (0, len(paths) - 1):
            ways[i] = way
    edge = {node: name for i, way in ways.items() for node, name in zip(way, prefix_ids(paths[i][0]), strict=True)}
    children, leaves, saved = tree.figures()
    n, shard = len(tree.turn), TaskContext.get().partitionId()
    for start in range(0, n, 1 << 14):
        nodes = range(start, min(n, start + (1 << 14)))
        own = lambda column: [column[node] for node in nodes]
        on_root = lambda value: [value if node == 0 else None for node in nodes]
        yield pa.RecordBatch.from_pydict({
            "conv_id": pa.array(own(tree.first), pa.int64()), "depth": pa.array(own(tree.depth), pa.int64()),
            "parent_conv_id": pa.array([tree.first[tree.parent[node]] if node and tree.parent[node] not in edge else None for node in nodes], pa.int64()),
            "n_convs": pa.array(own(tree.members), pa.int64()), "n_children": pa.array(own(children), pa.int64()),
            "n_leaves": pa.array(own(leaves), pa.int64()), "saved_tokens": pa.array(own(saved), pa.int64()), "ends_sha256": pa.array(own(tree.ends), pa.string()),
            "shard": pa.array([shard] * len(nodes), pa.int32()), "node": pa.array([edge.get(node) for node in nodes], pa.binary()),
            "parent": pa.array([edge.get(tree.parent[node]) for node in nodes], pa.binary()),
            "first_path": pa.array(on_root(paths[0][0]), pa.binary()), "last_path": pa.array(on_root(paths[-1][0]), pa.binary()),
            "last_sizes": pa.array(on_root(paths[-1][1]), pa.list_(pa.int32()))})


def shared_by_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Corrections for the nodes that two neighbouring shards both hold: what their sums have too much or too little."""
    for batch in batches:
        for path, sizes, following in zip(*(batch.column(c).to_pylist() for c in ("last_path", "last_sizes", "next_path")), strict=True):
            turns, others = turns_of(path), turns_of(following)
            common = next((i for i, (one, other) in enumerate(zip(turns, others)) if one != other), min(len(turns), len(others)))
            again, total = [0] * (common + 1), 0
            for depth in range(common, -1, -1):
                total += sizes[depth - 1] if depth else 0
                again[depth] = total
            yield pa.RecordBatch.from_pydict({
                "node": pa.array(prefix_ids(path)[: common + 1], pa.binary()), "depth": pa.array(range(common + 1), pa.int64()),
                "n_convs": pa.array([0] * (common + 1), pa.int64()), "n_children": pa.array([-1] * common + [0], pa.int64()),
                "n_leaves": pa.array([-1 if len(turns) == common else 0] * (common + 1), pa.int64()), "saved_tokens": pa.array(again, pa.int64())})


def prefix_tree(conversations: DataFrame, turns_per_shard: int = TURNS_PER_SHARD) -> DataFrame:
    """One row per different beginning of the conversations, the empty one (depth 0) included.

    `conversations` has conv_id and turns, an array of structs with role and text in their order. A conversation belongs to
    every beginning of its turns. Missing roles and texts count as empty, missing turns as none; rows without conv_id
    are left out. Rows that repeat an id and its turns count once; an id with different turns counts as one
    conversation for each. Other columns are ignored. An empty table gives no row.

    Returns conv_id (the smallest that belongs to the node), depth, parent_conv_id (the parent's conv_id; null at the root),
    n_convs, n_children, n_leaves (nodes without children below the node, or itself), saved_tokens (UTF-8 bytes
    of last texts that need not be processed again, over the node and all below it) and ends_sha256 (hash of the comma-joined ids of
    the conversations that end here, in ascending order).
    """
    text = lambda turn, name: F.coalesce(turn[name], F.lit(""))
    digest = lambda turn: F.substring(F.sha2(F.concat_ws(" ", F.char_length(text(turn, "role")), text(turn, "role"), text(turn, "text")), 256), 1, 2 * DIGEST)
    turns = F.coalesce("turns", F.array().cast(conversations.schema["turns"].dataType))
    coded = conversations.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long"), F.unhex(F.array_join(F.transform(turns, digest), "")).alias("path"),
        F.transform(turns, lambda turn: F.octet_length(text(turn, "text"))).alias("sizes"))
    runs = coded.groupBy("path", F.shiftright("conv_id", RUN_BITS).alias("run")).agg(F.any_value("sizes").alias("sizes"), F.array_sort(F.collect_set("conv_id")).alias("ids"))
    runs = checkpointed(runs.select("path", "run", "sizes", F.array_join("ids", ",").alias("ids"), F.size("ids").cast("long").alias("members"), F.col("ids")[0].alias("first")))
    shards = (runs.agg(F.sum(F.size("sizes"))).first()[0] or 0) // turns_per_shard + 1
    nodes = checkpointed(runs.repartitionByRange(shards, "path").sortWithinPartitions("path", "run").mapInArrow(shard_nodes, SHARD_NODE))

    edges = nodes.where(F.col("node").isNotNull())
    # One row per shard.
    following = nodes.where("depth = 0").select("last_path", "last_sizes", F.lead("first_path").over(Window.orderBy("shard")).alias("next_path"))
    corrections = following.where(F.col("next_path").isNotNull()).mapInArrow(shared_by_neighbours, f"node binary, depth long, {', '.join(f'{name} long' for name in FIGURES)}")
    merged = edges.unionByName(corrections, allowMissingColumns=True).groupBy("node", "depth").agg(
        F.min("conv_id").alias("conv_id"), F.max("parent").alias("parent"), F.max("ends_sha256").alias("ends_sha256"), *[F.sum(name).alias(name) for name in FIGURES])
    merged = checkpointed(merged)
    named = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))

    inner = nodes.where(F.col("node").isNull())
    # A beginning may have very many children, but no more in one shard than the shard holds.
    below_edge = inner.where(F.col("parent").isNotNull()).drop("parent_conv_id").join(
        edges.select("shard", F.col("node").alias("parent")).join(named, "parent"), ["shard", "parent"])
    found = inner.where(F.col("parent").isNull()).unionByName(below_edge).unionByName(merged.join(named, "parent", "left"), allowMissingColumns=True)
    return found.select("conv_id", "depth", "parent_conv_id", *FIGURES, F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256"))
