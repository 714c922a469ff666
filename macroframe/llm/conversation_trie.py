"""A trie of conversations: which beginnings they share, and what storing each once would save.

Different turns get numbers, so a conversation is a row of numbers.  Sorted
rows are cut into shards, and each shard becomes a ternary search tree.  Only
nodes on the first and last row's path can continue in another shard; those
are put together in the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macroframe.llm.shared import written

#: Turns of one shard, which a task holds as one tree.
SHARD_TURNS = 500_000
NO_MEMBERS = hashlib.sha256(b"").hexdigest()

NODE = "key binary, parent_key binary, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved long, ends string, size long"


class TernaryTree:
    """Rows of turn numbers as a trie whose siblings form a binary search tree.

    Lists hold one value per node.  Node 0 is the root, the empty beginning,
    and every node has a greater number than its parent.
    """

    def __init__(self):
        self.turn, self.smaller, self.larger, self.next = [-1], [-1], [-1], [-1]
        self.parent, self.depth, self.size = [-1], [0], [0]

    def insert(self, turns: list[int], sizes: list[int]) -> int:
        """The node in which ``turns`` end; ``sizes`` are their texts' bytes."""
        turn, smaller, larger, following = self.turn, self.smaller, self.larger, self.next
        node = 0
        for depth, wanted in enumerate(turns):
            links, at = following, node
            child = links[at]
            while child >= 0 and turn[child] != wanted:
                links, at = (smaller if wanted < turn[child] else larger), child
                child = links[at]
            if child < 0:
                links[at] = child = len(turn)
                turn.append(wanted)
                for empty in (smaller, larger, following):
                    empty.append(-1)
                self.parent.append(node)
                self.depth.append(depth + 1)
                self.size.append(sizes[depth])
            node = child
        return node


def medians_first(n: int) -> Iterator[int]:
    """0 to n - 1, each range's middle before the rest, which keeps search trees balanced."""
    ranges = [(0, n)]
    while ranges:
        low, high = ranges.pop()
        if low < high:
            middle = (low + high) // 2
            yield middle
            ranges += [(middle + 1, high), (low, middle)]


def shard_nodes(turns: list[list[int]], sizes: list[list[int]], conv_ids: list[int], members: list[int], ends: list[str]) -> pa.RecordBatch:
    """The nodes of one shard's sorted, different rows.

    Nodes that other shards may share have a ``key``; their children name it
    as ``parent_key``, as the smallest member isn't known yet.
    """
    tree = TernaryTree()
    end_nodes = [0] * len(turns)
    for row in medians_first(len(turns)):
        end_nodes[row] = tree.insert(turns[row], sizes[row])
    n = len(tree.turn)
    smallest, n_convs, digest = [2**63 - 1] * n, [0] * n, [None] * n
    for node, conv_id, count, end in zip(end_nodes, conv_ids, members, ends, strict=True):
        smallest[node], n_convs[node], digest[node] = conv_id, count, end
    n_children, n_leaves, saved = [0] * n, [0] * n, [0] * n
    for node in range(n - 1, -1, -1):  # children before their parents
        n_leaves[node] = n_leaves[node] or 1
        saved[node] += (n_convs[node] - 1) * tree.size[node]
        if (parent := tree.parent[node]) >= 0:
            smallest[parent] = min(smallest[parent], smallest[node])
            n_convs[parent] += n_convs[node]
            n_children[parent] += 1
            n_leaves[parent] += n_leaves[node]
            saved[parent] += saved[node]

    keys: list[bytes | None] = [None] * n
    keys[0] = b""
    for node in (end_nodes[0], end_nodes[-1]):
        path = []
        while keys[node] is None:
            path.append(node)
            node = tree.parent[node]
        for below in reversed(path):
            keys[below] = hashlib.sha256(keys[tree.parent[below]] + tree.turn[below].to_bytes(8, "little")).digest()
    parent_keys = [None, *(keys[parent] for parent in tree.parent[1:])]
    parents = [None, *(smallest[parent] if key is None else None for parent, key in zip(tree.parent[1:], parent_keys[1:], strict=True))]
    columns = [keys, parent_keys, smallest, tree.depth, parents, n_convs, n_children, n_leaves, saved, digest, tree.size]
    kinds = [pa.binary(), pa.binary(), *[pa.int64()] * 7, pa.string(), pa.int64()]
    names = [field.split()[0] for field in NODE.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(*column) for column in zip(columns, kinds, strict=True)], names)


def build_shards(batches: Iterator[pa.RecordBatch], shard_turns: int) -> Iterator[pa.RecordBatch]:
    """Nodes of sorted rows, cut into shards of ``shard_turns`` turns."""
    rows, held = [], 0
    for batch in batches:
        for row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if held + len(row[0]) > shard_turns and rows:
                yield shard_nodes(*map(list, zip(*rows, strict=True)))
                rows, held = [], 0
            rows.append(row)
            held += len(row[0])
    if rows:
        yield shard_nodes(*map(list, zip(*rows, strict=True)))


def corrections(shared: pa.Table) -> pa.Table:
    """What the sums of shards count wrongly at nodes that several of them hold.

    ``shared`` has a row per such node: in how many ``shards``, and in how many
    of them ``childless``.  Each belongs to its own and all nodes above.
    """
    rows = sorted(shared.to_pylist(), key=lambda row: -row["depth"])
    place = {row["key"]: at for at, row in enumerate(rows)}
    saved, leaves, children = (np.zeros(len(rows), dtype=np.int64) for _ in range(3))
    for at, row in enumerate(rows):
        saved[at] += (row["shards"] - 1) * row["size"]
        leaves[at] -= row["childless"]
        if (parent := place.get(row["parent_key"])) is not None:
            saved[parent] += saved[at]
            leaves[parent] += leaves[at]
            children[parent] -= row["shards"] - 1
    return pa.table({"key": pa.array([row["key"] for row in rows], pa.binary()), "more_saved": saved, "more_leaves": leaves, "more_children": children})


def numbered_turns(turns: DataFrame) -> DataFrame:
    """``turns`` as ``conv_id``, ``position``, ``turn`` (equal numbers for equal roles and texts) and ``size`` (bytes of text)."""
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    digest = F.sha2(F.encode(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), "utf-8"), 256)
    rows = turns.where("conv_id is not null").select("conv_id", "position", digest.alias("digest"), F.octet_length(text).cast("long").alias("size"))
    dictionary = written(rows.select("digest").distinct().withColumn("turn", F.monotonically_increasing_id()), "turns")
    return rows.join(dictionary, "digest").select("conv_id", "position", "turn", "size")


def member_digests(conversations: DataFrame) -> DataFrame:
    """Per ``row_key``: its smallest ``conv_id``, its members and the SHA-256 of their ids in ascending order.

    A digest needs its ids in order, so a group passes through one task, but
    as a stream: no task holds one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, first, members, digest = None, 0, 0, hashlib.sha256()
        done: list[tuple[int, int, str]] = []
        for batch in batches:
            for row_key, conv_id in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if row_key == key:
                    digest.update(b",%d" % conv_id)
                    members += 1
                    continue
                if members:
                    done.append((first, members, digest.hexdigest()))
                key, first, members, digest = row_key, conv_id, 1, hashlib.sha256(b"%d" % conv_id)
            yield pa.RecordBatch.from_pylist([dict(zip(names, row, strict=True)) for row in done], schema)
            done = []
        if members:
            yield pa.RecordBatch.from_pylist([dict(zip(names, (first, members, digest.hexdigest()), strict=True))], schema)

    names = ("conv_id", "members", "ends")
    schema = pa.schema([("conv_id", pa.int64()), ("members", pa.int64()), ("ends", pa.string())])
    in_order = conversations.select("row_key", "conv_id").repartition("row_key").sortWithinPartitions("row_key", "conv_id")
    return in_order.mapInArrow(run, "conv_id long, members long, ends string")


def conversation_trie(conversations: DataFrame, turns: DataFrame, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row per different beginning of conversations, the empty one included.

    ``conversations`` names every ``conv_id``, also those without turns; ``turns``
    has ``conv_id``, ``position``, ``role`` and ``text``.  Conversations begin
    alike as long as their roles and texts are equal, null and empty ones too.
    A node belongs to all that begin so (``n_convs``) and is named by the
    smallest of them (``conv_id``) and its ``depth`` in turns.  ``n_leaves`` and
    ``saved_tokens`` are over a node and all below: childless nodes, and the
    bytes of last turns that needn't be stored again for each member but the
    first.  ``ends_sha256`` is over the ids of members that end there.

    Rows without ``conv_id`` are left out, repeated ids are one conversation,
    and empty tables give no rows.  A conversation's turn numbers, not its
    texts, are held by one task.
    """
    per_conversation = numbered_turns(turns).groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("position", "turn", "size"))).alias("row"))
    every = conversations.where("conv_id is not null").select("conv_id").distinct()
    numbers = lambda name: F.coalesce(F.transform("row", lambda x: x[name]), F.array().cast("array<long>")).alias(f"{name}s")
    rows = every.join(per_conversation, "conv_id", "left").select("conv_id", numbers("turn"), numbers("size"))
    rows = written(rows.withColumn("row_key", F.sha2(F.array_join(F.col("turns").cast("array<string>"), ","), 256)), "conversations")

    different = rows.drop("row_key").join(member_digests(rows), "conv_id").select("turns", "sizes", "conv_id", "members", "ends")
    nodes = written(different.repartitionByRange("turns").sortWithinPartitions("turns").mapInArrow(lambda batches: build_shards(batches, shard_turns), NODE), "nodes")

    border = nodes.where("key is not null").groupBy("key").agg(
        *(F.min(name).alias(name) for name in ("parent_key", "conv_id", "depth", "size")),
        *(F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved")),
        F.min("ends").alias("ends"),
        F.count("*").alias("shards"),
        F.count_if(F.col("n_children") == 0).alias("childless"),
    )
    border = written(border, "border")
    several = border.where("shards > 1").select("key", "parent_key", "depth", "size", "shards", "childless")
    fixes = several.groupBy().applyInArrow(corrections, "key binary, more_saved long, more_leaves long, more_children long")
    more = lambda name, fix: (F.col(name) + F.coalesce(fix, F.lit(0))).alias(name)
    border = border.join(fixes, "key", "left").select(
        "key", "parent_key", "conv_id", "depth", "n_convs", more("n_children", "more_children"), more("n_leaves", "more_leaves"), more("saved", "more_saved"), "ends"
    )

    parents = border.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    inner = nodes.where("key is null")
    hanging = inner.where("parent_key is not null").drop("parent_conv_id").join(parents, "parent_key")
    result = inner.where("parent_key is null").unionByName(hanging).drop("key", "parent_key", "size")
    result = result.unionByName(border.join(parents, "parent_key", "left").drop("key", "parent_key"))
    return result.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved").alias("saved_tokens"), F.coalesce("ends", F.lit(NO_MEMBERS)).alias("ends_sha256")
    )
