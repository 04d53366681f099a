"""Trie of conversation prefixes, built shard by shard around a small shared skeleton.

Conversations that begin alike share work when a model reads them, so every
distinct sequence of first turns is one node, with what sharing it saves.

1. Each conversation becomes a path: one digest for each of its prefixes.
2. A sample of the paths gives splitters that part the sorted conversations
   into shards of about equal size.  Equal paths are ordered by id, so that
   copies of one conversation can fill several shards.
3. A node can reach into more than one shard only if it is a prefix of a
   splitter.  The trie of these prefixes, the skeleton, goes to every task.
4. Each task walks its sorted shard once and finishes all other nodes.  For
   nodes of the skeleton it gives partial sums, which are added up at the end.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable, Iterator
from hashlib import sha256
from itertools import count
from typing import Any

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelens.llm.tables import stored

DIGEST_BYTES = 16
#: Conversations sampled for each shard.
SAMPLE = 50
#: Rows that a task hands on at a time, and ids in one list of the skeleton's endings.
ROWS = 20_000
ROOT = b""

_Batches = Iterator[pa.RecordBatch]


def _paths(batches: _Batches) -> _Batches:
    """Digests of all prefixes of each conversation, end to end, and the code points of each turn."""
    for batch in batches:
        paths, sizes = [], []
        for turns in batch.column("turns"):
            path, digest, chars = [], ROOT, []
            for turn in turns.as_py() or ():
                role, text = ((turn or {}).get(c) or "" for c in ("role", "text"))
                said = role.encode()
                digest = xxhash.xxh3_128_digest(b"%b%d %b%b" % (digest, len(said), said, text.encode()))
                path.append(digest)
                chars.append(len(text))
            paths.append(b"".join(path))
            sizes.append(chars)
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(paths, pa.binary()), pa.array(sizes, pa.list_(pa.int64()))], names=["id", "path", "chars"])


def _place(path: bytes, id_: Any) -> tuple:
    """Sort key of a conversation; a missing id comes first."""
    return path, id_ is not None, id_


def _splitters(paths: DataFrame, shards: int) -> list[tuple]:
    """Places that part the sorted conversations into ``shards`` runs with about as many turns each."""
    part = min(1.0, SAMPLE * shards / max(paths.count(), 1))
    drawn = paths.filter(F.pmod(F.xxhash64("path", "id"), F.lit(1 << 30)) < int(part * (1 << 30))).select("path", "id").collect()
    places = sorted(_place(bytes(r.path), r.id) for r in drawn)
    turns = [len(path) // DIGEST_BYTES + 1 for path, *_ in places]
    share, passed, found = sum(turns) / shards, 0, []
    for place, n in zip(places, turns, strict=True):
        if passed >= share * (len(found) + 1) and place not in found[-1:]:
            found.append(place)
        passed += n
    return found


def _to_shards(splitters: list[tuple]) -> Callable[[_Batches], _Batches]:
    def dealt(batches: _Batches) -> _Batches:
        for batch in batches:
            places = zip(batch.column("path").to_pylist(), batch.column("id").to_pylist(), strict=True)
            shard = [bisect_right(splitters, _place(*place)) for place in places]
            yield pa.RecordBatch.from_arrays([pa.array(shard, pa.int32()), *batch.columns], names=["shard", *batch.schema.names])

    return dealt


class _Node:
    """A prefix and what is known of the conversations that begin with it."""

    def __init__(self, key: bytes, depth: int, chars: int, shared: bool) -> None:
        self.key, self.depth, self.chars, self.shared = key, depth, chars, shared
        self.least, self.n, self.n_children, self.n_leaves, self.saved = None, 0, 0, 0, 0
        self.ends: list = []
        self.children: list[_Node] = []

    def count(self, least: Any, n: int) -> None:
        """Add ``n`` conversations, the smallest of which has the id ``least``."""
        self.n += n
        self.least = min((i for i in (self.least, least) if i is not None), default=None)

    def finish(self, parent: _Node | None) -> None:
        """Settle the sums that need all conversations, and pass them on."""
        self.n_leaves = self.n_leaves or 1
        self.saved += (self.n - 1) * self.chars
        if parent:
            parent.n_children += 1
            parent.n_leaves += self.n_leaves
            parent.saved += self.saved


def _columns(id_type: pa.DataType) -> pa.Schema:
    """Rows of a walk: ``node`` is set for the skeleton's nodes, ``parent`` where the parent is one of them."""
    long = pa.int64()
    return pa.schema({
        "node": pa.binary(), "parent": pa.binary(), "conv_id": id_type, "depth": long, "parent_conv_id": id_type, "n_convs": long,
        "n_children": long, "n_leaves": long, "saved_chars": long, "chars": long, "ends": pa.list_(id_type), "shard": long, "piece": long,
    }.items())


def _walk(skeleton: set[bytes]) -> Callable[[_Batches], _Batches]:
    """Function from a sorted shard to its finished nodes and its part of the skeleton's."""

    def walked(batches: _Batches) -> _Batches:
        rows, pieces, stack, schema, shard = [], count(), [_Node(ROOT, 0, 0, True)], None, 0

        def give(node: _Node, parent: _Node | None) -> None:
            """Add the row of a node; its parent is in the skeleton, finished, or missing."""
            above = parent.key if parent and parent.shared else None
            known = parent.least if parent and not parent.shared else None
            rows.append((node.key if node.shared else None, above, node.least, node.depth, known, node.n, node.n_children,
                         node.n_leaves, node.saved, node.chars, node.ends, shard, next(pieces)))

        def close() -> None:
            node, parent = stack.pop(), stack[-1] if stack else None
            if parent:
                parent.count(node.least, node.n)
            if node.shared:
                give(node, parent)
                return
            node.finish(parent)
            for child in node.children:
                give(child, node)
            node.children = []
            if parent.shared:
                give(node, parent)
            else:
                parent.children.append(node)

        def packed() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_arrays(
                [pa.array([row[k] for row in rows], field.type) for k, field in enumerate(schema)], schema=schema)
            rows.clear()
            return batch

        for batch in batches:
            schema = schema or _columns(batch.schema.field("id").type)
            for shard, id_, path, chars in zip(*(batch.column(c).to_pylist() for c in ("shard", "id", "path", "chars")), strict=True):
                keys = [path[i : i + DIGEST_BYTES] for i in range(0, len(path), DIGEST_BYTES)]
                depth = 0
                while depth < min(len(keys), len(stack) - 1) and stack[depth + 1].key == keys[depth]:
                    depth += 1
                while len(stack) > depth + 1:
                    close()
                stack += [_Node(keys[d], d + 1, chars[d], keys[d] in skeleton) for d in range(depth, len(keys))]
                stack[-1].count(id_, 1)
                if id_ is not None:
                    stack[-1].ends.append(id_)
                if stack[-1].shared and len(stack[-1].ends) >= ROWS:
                    part = _Node(stack[-1].key, stack[-1].depth, stack[-1].chars, True)
                    part.ends, stack[-1].ends = stack[-1].ends, []
                    give(part, stack[-2] if len(stack) > 1 else None)
                if len(rows) >= ROWS:
                    yield packed()
        if schema:
            while stack:
                close()
            yield packed()

    return walked


def _finished_skeleton(rows: DataFrame) -> list[tuple[_Node, _Node | None]]:
    """The skeleton's nodes with their parents, from the partial sums of all shards, deepest first."""
    sums = rows.filter("node is not null").groupBy("node", "parent", "depth", "chars").agg(
        F.min("conv_id").alias("least"), *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_chars")))
    nodes, parents = {}, {}
    for r in sums.collect():
        node = nodes[bytes(r.node)] = _Node(bytes(r.node), r.depth, r.chars, True)
        node.least, node.n, node.n_children, node.n_leaves, node.saved = r.least, r.n_convs, r.n_children, r.n_leaves, r.saved_chars
        parents[node.key] = None if r.parent is None else bytes(r.parent)
    ordered = sorted(nodes.values(), key=lambda node: -node.depth)
    for node in ordered:
        node.finish(nodes.get(parents[node.key]))
    return [(node, nodes.get(parents[node.key])) for node in ordered]


def prefix_trie(conversations: DataFrame, id_col: str = "conv_id", turns_col: str = "turns", shards: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Nodes of the trie of all conversations, and the endings of its most shared nodes.

    ``turns_col`` is an array of ``struct<role, text>``; a NULL array, role or
    text is empty.  The first table has a row for each distinct sequence of
    first turns, the empty one included: ``conv_id``, the smallest id that
    begins so, which with ``depth`` names the node; the parent's
    ``parent_conv_id``; ``n_convs``, ``n_children``, ``n_leaves``;
    ``saved_chars``, the code points that need no second reading when the node
    and all below it are read once; and ``ends``, the ids of the conversations
    that end there, in order.  Nodes of the skeleton have a ``node`` key and
    NULL as ``ends``: copies of one conversation may be too many for a row, so
    the second table lists their ids in pieces, ordered by shard and piece.

    Rows that share an id count one by one.  Conversations without an id count
    too, but name a node only if no other begins so.  Other columns are
    ignored; an empty table gives no nodes.  There are as many ``shards`` as
    the session has shuffle partitions, unless given.  The driver holds
    ``SAMPLE`` paths and every task one path for each shard, at 16 bytes a turn.
    """
    spark = conversations.sparkSession
    shards = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    given = conversations.select(F.col(id_col).alias("id"), F.col(turns_col).alias("turns"))
    kind = dict(given.dtypes)["id"]
    paths = stored(given.mapInArrow(_paths, f"id {kind}, path binary, chars array<long>"), "paths")
    splitters = _splitters(paths, shards)
    skeleton = {path[i : i + DIGEST_BYTES] for path, *_ in splitters for i in range(0, len(path), DIGEST_BYTES)}
    dealt = paths.mapInArrow(_to_shards(splitters), f"shard int, id {kind}, path binary, chars array<long>")
    walked = dealt.repartitionById(shards, F.col("shard")).sortWithinPartitions("path", "id").mapInArrow(
        _walk(skeleton), f"node binary, parent binary, conv_id {kind}, depth long, parent_conv_id {kind}, n_convs long, n_children long, "
        f"n_leaves long, saved_chars long, chars long, ends array<{kind}>, shard long, piece long")
    rows = stored(walked, "trie-nodes")

    columns = ["node", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_chars"]
    shared = spark.createDataFrame(
        [(n.key, n.least, n.depth, parent and parent.least, n.n, n.n_children, n.n_leaves, n.saved) for n, parent in _finished_skeleton(rows)],
        rows.select(columns).schema)
    above = F.broadcast(shared.select(F.col("node").alias("parent"), F.col("conv_id").alias("_above")))
    others = rows.filter("node is null").join(above, "parent", "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "_above"))
    nodes = others.select(*columns, "ends").unionByName(shared, allowMissingColumns=True)
    return nodes, rows.filter("node is not null and size(ends) > 0").select("node", "shard", "piece", "ends")


def _digests(batches: _Batches) -> _Batches:
    """SHA-256 of each node's comma-joined ids, from pieces in order."""
    node, digest, done = None, sha256(), []
    for batch in batches:
        for key, ends in zip(batch.column("node").to_pylist(), batch.column("ends").to_pylist(), strict=True):
            if key != node:
                done += [] if node is None else [(node, digest.hexdigest())]
                node, digest = key, sha256()
            else:
                digest.update(b",")
            digest.update(",".join(map(str, ends)).encode())
    done += [] if node is None else [(node, digest.hexdigest())]
    yield pa.RecordBatch.from_arrays([pa.array([d[k] for d in done], t) for k, t in enumerate((pa.binary(), pa.string()))], names=["node", "digest"])


def with_ends_digest(nodes: DataFrame, shared_ends: DataFrame) -> DataFrame:
    """The nodes with ``ends_sha256``, the digest of the comma-joined ids that end there, in place of the ids."""
    digests = shared_ends.repartition("node").sortWithinPartitions("node", "shard", "piece").mapInArrow(_digests, "node binary, digest string")
    own = F.sha2(F.array_join(F.coalesce("ends", F.array()).cast("array<string>"), ","), 256)
    return nodes.join(F.broadcast(digests), "node", "left").withColumn("ends_sha256", F.coalesce("digest", own)).drop("digest", "ends", "node")
