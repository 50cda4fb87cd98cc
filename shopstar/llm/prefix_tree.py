"""The tree of beginnings that conversations share.

A conversation's path has one record of fixed size for each turn, so that sorted paths are in tree order and two
neighbours' longest common prefix (LCP) is where they part. Merging neighbours in descending order of LCP builds the tree
from below: components that meet at a depth become branches of one node there.

Each partition does this for its own range of paths. Nodes that may go on in the next range stay open: a partition passes
on one item for each open node of its first and last path, with the sums of everything complete below it. An item is
a path like any other, so the same merge joins the items of all partitions. Batches within a partition are chained in
this way too, and a task holds one batch and its open nodes at a time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopstar.llm.common import start, stash

#: Bytes of a turn in a path: a digest of role and text, then the number of its words.
RECORD = 20
NODE, ITEM, ENDS = 0, 1, 2
NO_ENDS = hashlib.sha256(b"").hexdigest()

_FIELDS = [("kind", pa.int32()), ("conv_id", pa.int64()), ("depth", pa.int64()), ("parent_conv_id", pa.int64()),
           ("n_convs", pa.int64()), ("n_children", pa.int64()), ("n_leaves", pa.int64()), ("saved_tokens", pa.int64()),
           ("ends", pa.string()), ("node_key", pa.binary()), ("parent_key", pa.binary()), ("ends_key", pa.binary()),
           ("path", pa.binary()), ("part", pa.int64()), ("nth", pa.int64())]
_ROWS = pa.schema(_FIELDS)
_TYPES = {pa.int32(): T.IntegerType(), pa.int64(): T.LongType(), pa.string(): T.StringType(), pa.binary(): T.BinaryType()}
_SCHEMA = T.StructType([T.StructField(name, _TYPES[kind]) for name, kind in _FIELDS])
_RESULT = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")


def common_turns(a: bytes, b: bytes) -> int:
    """Number of turns that two paths share from the start."""
    low, high = 0, min(len(a), len(b)) // RECORD
    if a[:RECORD] != b[:RECORD]:
        return 0
    while low < high:
        middle = (low + high + 1) // 2
        if a[low * RECORD:middle * RECORD] == b[low * RECORD:middle * RECORD]:
            low = middle
        else:
            high = middle - 1
    return low


class _Node:
    """What is known of the node where some conversations part or end, without what lies below its open children."""

    __slots__ = ("path", "depth", "at", "n", "conv", "kids", "leaves", "saved", "below", "ends", "sent", "carried", "open")

    def __init__(self, path: bytes, depth: int, at: int):
        self.path, self.depth, self.at = path, depth, at
        self.n, self.conv, self.kids, self.leaves, self.saved = 0, None, 0, 0, 0
        self.below: list[_Node] = []  # complete children whose rows wait for this node's smallest conversation
        self.ends: list[int] = []
        self.sent = self.carried = self.open = False  # sent: earlier ends went out as rows; carried: from a past batch

    def add(self, n: int, conv: int, kids: int, leaves: int, saved: int) -> None:
        self.n += n
        self.conv = conv if self.conv is None else min(conv, self.conv)
        self.kids += kids
        self.leaves += leaves
        self.saved += saved

    def unite(self, other: "_Node") -> None:
        """Takes in the content of the same node from further right."""
        if other.n:
            self.add(other.n, other.conv, other.kids, other.leaves, other.saved)
        self.below += other.below
        self.ends += other.ends
        self.sent, self.carried, self.open = (self.sent or other.sent, self.carried or other.carried,
                                              self.open or other.open)

    def savings(self, above: int) -> Iterator[tuple[int, int]]:
        """Depth and saved tokens of the nodes from here up to, without, depth ``above``; all have the same members."""
        saved = self.saved
        for depth in range(self.depth, above, -1):
            if self.n > 1 and depth:
                saved += (self.n - 1) * int.from_bytes(self.path[depth * RECORD - 4:depth * RECORD], "big")
            yield depth, saved

    def key(self) -> bytes:
        return hashlib.blake2b(self.path[:self.depth * RECORD], digest_size=16).digest()


class _Merge:
    """Arrow map from sorted paths, or from sorted items of partitions, to nodes, items and ends."""

    def __init__(self, closed: bool):
        self.closed = closed

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        self.part, self.nth, self.rows = TaskContext.get().partitionId(), 0, []
        held: list[_Node] = []
        for batch in batches:
            nodes = [self._item(row) for row in batch.to_pylist()]
            held = self._merge(held + nodes, False)
            yield from self._flush()
        if held and self.closed:
            self._merge(held, True)
        elif held:
            for node in held:
                self._put(ITEM, conv_id=node.conv, n_convs=node.n, n_children=node.kids, n_leaves=node.leaves,
                          saved_tokens=node.saved, path=node.path, ends_key=node.key() if node.sent else None)
        yield from self._flush()

    def _put(self, kind: int, **values) -> None:
        self.nth += 1
        self.rows.append({"kind": kind, "part": self.part, "nth": self.nth, **values})

    def _flush(self) -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_pylist(self.rows, _ROWS)
        self.rows = []

    def _item(self, row: dict) -> _Node:
        node = _Node(row["path"], len(row["path"]) // RECORD, 0)
        if self.closed:
            node.add(row["n_convs"], row["conv_id"], row["n_children"], row["n_leaves"], row["saved_tokens"])
            node.sent, node.carried = row["ends_key"] is not None, True
        else:
            node.add(1, row["conv_id"], 0, 0, 0)
            node.ends.append(row["conv_id"])
        return node

    def _merge(self, nodes: list[_Node], last: bool) -> list[_Node]:
        """Merges neighbours by descending LCP, puts out what is complete, and returns the open nodes in order."""
        if not nodes:
            return []
        for at, node in enumerate(nodes):
            node.at, node.open = at, False
        nodes[0].open = nodes[-1].open = not last
        top, parent, left_open = list(nodes), list(range(len(nodes))), []
        lcps = [common_turns(a.path, b.path) for a, b in zip(nodes, nodes[1:])]
        for i in sorted(range(len(lcps)), key=lcps.__getitem__, reverse=True):
            left, right, depth = _find(parent, i), _find(parent, i + 1), lcps[i]
            a, b = top[left], top[right]
            if a.depth == b.depth == depth:
                a.unite(b)
            elif a.depth == depth:
                self._attach(a, b, left_open)
            elif b.depth == depth:
                self._attach(b, a, left_open)
                a = b
            else:
                node = _Node(a.path, depth, a.at if not a.open else b.at)
                self._attach(node, a, left_open)
                self._attach(node, b, left_open)
                a = node
            parent[right], top[left] = left, a
        root = top[_find(parent, 0)]
        if last:
            self._finish(root)
            self._write(root, -1, None, None)
            return []
        return self._carry([*left_open, root])

    def _attach(self, node: _Node, child: _Node, left_open: list[_Node]) -> None:
        if child.open:
            node.open = True
            left_open.append(child)
            return
        if not node.n:
            node.at = child.at
        saved = child.saved
        if child.n > 1:
            for _, saved in child.savings(node.depth):
                pass
        node.add(child.n, child.conv, 1, child.leaves or 1, saved)
        node.below.append(child)
        self._finish(child)

    def _finish(self, node: _Node) -> None:
        """All members of ``node`` are known, so the rows of its children can name their parent."""
        for child in node.below:
            self._write(child, node.depth, node.conv, None)
        node.below = []

    def _write(self, node: _Node, above: int, parent: int | None, parent_key: bytes | None) -> None:
        """Rows of the nodes from ``node`` up to the one below depth ``above``."""
        ends, ends_key = NO_ENDS, None
        if node.sent:
            self._send_ends(node)
            ends, ends_key = None, node.key()
        elif node.ends:
            ends = hashlib.sha256(",".join(map(str, node.ends)).encode()).hexdigest()
        for depth, saved in node.savings(above):
            lowest, highest = depth == node.depth, depth == above + 1
            self._put(NODE, conv_id=node.conv, depth=depth, parent_conv_id=parent if highest else node.conv,
                      n_convs=node.n, n_children=node.kids if lowest else 1, n_leaves=node.leaves or 1,
                      saved_tokens=saved, ends=ends if lowest else NO_ENDS, ends_key=ends_key if lowest else None,
                      node_key=node.key() if lowest and node.carried else None,
                      parent_key=parent_key if highest else None)

    def _send_ends(self, node: _Node) -> None:
        if node.ends:
            self._put(ENDS, ends=",".join(map(str, node.ends)), ends_key=node.key())
            node.ends, node.sent = [], True

    def _carry(self, nodes: list[_Node]) -> list[_Node]:
        carried = []
        for node in sorted((n for n in nodes if n.n), key=lambda n: n.at):
            self._send_ends(node)
            key = node.key() if node.below else None
            for child in node.below:
                self._write(child, node.depth, None, key)
            node.below, node.path, node.carried = [], node.path[:node.depth * RECORD], True
            carried.append(node)
        return carried


def _find(parent: list[int], i: int) -> int:
    while parent[i] != i:
        parent[i] = parent[parent[i]]
        i = parent[i]
    return i


def _digest_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Arrow map from ordered pieces of a node's list of ends to its digest."""
    key, digest, done = None, None, []
    schema = pa.schema([("ends_key", pa.binary()), ("digest", pa.string())])
    for batch in batches:
        for ends_key, ends in zip(batch.column("ends_key").to_pylist(), batch.column("ends").to_pylist()):
            if ends_key == key:
                digest.update(b"," + ends.encode())
                continue
            done += [{"ends_key": key, "digest": digest.hexdigest()}] if digest else []
            key, digest = ends_key, hashlib.sha256(ends.encode())
        yield pa.RecordBatch.from_pylist(done, schema)
        done = []
    yield pa.RecordBatch.from_pylist([{"ends_key": key, "digest": digest.hexdigest()}] if digest else [], schema)


def turn_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id`` and ``path`` of every conversation: a record of :data:`RECORD` bytes for each turn, in order."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))
    record = F.concat(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)),
                      F.lpad(F.hex(words), 8, "0"))
    rows = turns.select("conv_id", F.struct(F.col("turn").isNotNull().alias("known"), "turn", record.alias("record")).alias("of"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id").distinct(), allowMissingColumns=True)
    ordered = F.transform(F.sort_array(F.collect_list("of")), lambda turn: turn["record"])
    return (rows.where("conv_id IS NOT NULL").groupBy("conv_id")
            .agg(F.unhex(F.array_join(ordered, "")).alias("path")))


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of conversations, from the root, which has no turn and every member.

    ``turns`` has ``conv_id, turn, role, text``; other columns are not read. ``conversations`` may list further
    ``conv_id``, so that those without turns count as members of the root. Turns go by ``turn``, nulls first; turns with
    the same number go by a digest of role and text, and repeated rows are repeated turns. A null role or text is
    an empty one. Rows without ``conv_id`` belong to no conversation. Empty tables give an empty result.

    ``conv_id``: smallest member; with ``depth`` it names the node. ``parent_conv_id``: that of the parent. ``n_convs``:
    members. ``n_children``, ``n_leaves``: children, and nodes without children in the subtree. ``saved_tokens``: words
    that all members but one need not have read again, summed over the subtree. ``ends_sha256``: digest of the members
    that end here. A task holds a path (20 bytes a turn), never a text, whole.
    """
    start(turns.sparkSession)
    paths = stash(turn_paths(turns, conversations), "turn_paths")
    ordered = paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    parts = stash(ordered.mapInArrow(_Merge(closed=False), _SCHEMA), "prefix_tree")
    items = parts.where(F.col("kind") == ITEM).repartition(1).sortWithinPartitions("part", "nth")  # a few for each partition
    joined = stash(items.mapInArrow(_Merge(closed=True), _SCHEMA), "prefix_tree")
    nodes = parts.where(F.col("kind") == NODE).unionByName(joined.where(F.col("kind") == NODE))
    digests = (parts.where(F.col("kind") == ENDS).select("ends_key", "part", "nth", "ends").repartition("ends_key")
               .sortWithinPartitions("ends_key", "part", "nth").mapInArrow(_digest_ends, "ends_key binary, digest string"))
    parents = nodes.where("node_key IS NOT NULL").select(F.col("node_key").alias("parent_key"),
                                                         F.col("conv_id").alias("found"))
    waiting = F.col("parent_key").isNotNull() | F.col("ends_key").isNotNull()
    complete = nodes.where(~waiting).withColumnRenamed("ends", "ends_sha256").select(*_RESULT)
    completed = (nodes.where(waiting).join(parents, "parent_key", "left").join(digests, "ends_key", "left")
                 .withColumn("parent_conv_id", F.coalesce("found", "parent_conv_id"))
                 .withColumn("ends_sha256", F.coalesce("digest", "ends")).select(*_RESULT))
    return complete.unionByName(completed)
