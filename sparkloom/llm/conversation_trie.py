"""Prefix trie of conversations, built as adaptive radix trees.

Every turn has an id of fixed width, most significant byte first, so a
conversation is a path of bytes and conversations that begin alike are
neighbours in byte order. Equal conversations are counted first; the distinct
paths are then dealt by range, so that a beginning which very many share is
spread over many tasks. Each task builds trees of bounded size. A tree branches
at any byte, but only places between turns are nodes of the result.

Neighbouring trees share the nodes on the common beginning of the last path of
one and the first of the next. All counts are sums, so what those nodes have
too much is subtracted when the parts of each node are added up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkloom.llm.common import store, text_or_empty

WIDTH = 20  # bytes of a turn's id: the MD5 digest of role and text, then the length of the text
_NODE = pa.schema([("node", pa.binary()), ("parent", pa.binary()), ("depth", pa.int64()), ("conv_id", pa.int64()),
                   *((n, pa.int64()) for n in ("n_convs", "n_children", "n_leaves", "saved"))])
_NODE_SQL = "node binary, parent binary, depth long, conv_id long, n_convs long, n_children long, n_leaves long, saved long"
_PART = _NODE.append(pa.field("tree", pa.int64())).append(pa.field("first", pa.binary())).append(pa.field("last", pa.binary()))


class Few:
    """Up to 16 children, in lists that follow the order of their bytes."""

    room = 16

    def __init__(self) -> None:
        self.bytes, self.nodes = bytearray(), []

    def get(self, byte: int):
        at = self.bytes.find(byte)
        return self.nodes[at] if at >= 0 else None

    def put(self, byte: int, node: Node) -> None:
        at = self.bytes.find(byte)
        if at >= 0:
            self.nodes[at] = node
        else:
            self.bytes.append(byte)
            self.nodes.append(node)

    def items(self) -> list[tuple[int, Node]]:
        return list(zip(self.bytes, self.nodes))


class Some(Few):
    """Up to 48 children, found through an index of all bytes."""

    room = 48

    def __init__(self) -> None:
        super().__init__()
        self.index = bytearray(b"\xff" * 256)

    def get(self, byte: int):
        at = self.index[byte]
        return self.nodes[at] if at != 255 else None

    def put(self, byte: int, node: Node) -> None:
        at = self.index[byte]
        if at != 255:
            self.nodes[at] = node
        else:
            self.index[byte] = len(self.nodes)
            self.bytes.append(byte)
            self.nodes.append(node)


class Many:
    """A place for each byte."""

    room = 256

    def __init__(self) -> None:
        self.nodes: list = [None] * 256

    def get(self, byte: int):
        return self.nodes[byte]

    def put(self, byte: int, node: Node) -> None:
        self.nodes[byte] = node

    def items(self) -> list[tuple[int, Node]]:
        return [(i, n) for i, n in enumerate(self.nodes) if n is not None]


class Node:
    """The bytes that lead here from the node above, the conversations that end here, and what follows."""

    __slots__ = ("edge", "n", "conv_id", "children")

    def __init__(self, edge: bytes, n: int = 0, conv_id: int | None = None) -> None:
        self.edge, self.n, self.conv_id, self.children = edge, n, conv_id, None

    def add(self, node: Node) -> None:
        """Hang ``node`` under its first byte, in a larger layout if this one is full."""
        byte = node.edge[0]
        if self.children is None:
            self.children = Few()
        elif self.children.get(byte) is None and len(self.children.items()) == self.children.room:
            larger = Some() if self.children.room == Few.room else Many()
            for key, child in self.children.items():
                larger.put(key, child)
            self.children = larger
        self.children.put(byte, node)


def insert(root: Node, path: bytes, n: int, conv_id: int) -> None:
    """Add a path on which ``n`` conversations end, the smallest of them ``conv_id``."""
    node, at = root, 0
    while at < len(path):
        child = node.children.get(path[at]) if node.children else None
        if child is None:
            node.add(Node(path[at:], n, conv_id))
            return
        edge = child.edge
        if not path.startswith(edge, at):  # part the edge where the paths differ
            same = shared(edge, path[at:at + len(edge)])
            fork = Node(edge[:same])
            child.edge = edge[same:]
            fork.add(child)
            node.add(fork)
            child = fork
        node, at = child, at + len(child.edge)
    node.n, node.conv_id = n, conv_id


def shared(a: bytes, b: bytes) -> int:
    """How many bytes two paths have in common from their start."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def turn_bytes(turn: bytes) -> int:
    return int.from_bytes(turn[16:], "big")


def turn_nodes(root: Node) -> Iterator[tuple]:
    """The nodes between turns, as rows of ``_NODE``; ``saved`` counts each text less one of its uses."""
    stack = [(root, hashlib.md5(), b"", 0, [], None)]  # a node, the digest above, unfinished turn, depth, sums of the node above
    while stack:
        node, digest, rest, depth, above, own = stack.pop()
        if own is None:
            path, here = rest + node.edge, []
            if not depth and not above:
                here.append((digest.digest(), None, 0, 0))
            digest = digest.copy()
            whole = len(path) - len(path) % WIDTH
            for i in range(0, whole, WIDTH):
                parent = digest.digest()
                digest.update(path[i:i + WIDTH])
                depth += 1
                here.append((digest.digest(), parent, depth, turn_bytes(path[i:i + WIDTH])))
            sums = [node.n, node.conv_id, 0, 0, 0]  # conversations, the smallest, children, leaves, saved bytes
            stack.append((node, digest, path[whole:], depth, above, (here, sums)))
            if node.children:
                stack.extend((child, digest, path[whole:], depth, sums, None) for _, child in node.children.items())
            continue
        here, (n, conv_id, children, leaves, saved) = own
        for name, parent, level, size in reversed(here):
            leaves += children == 0
            saved += (n - 1) * size
            yield name, parent, level, conv_id, n, children, leaves, saved
            children = 1
        if above:
            above[0] += n
            above[1] = conv_id if above[1] is None else min(above[1], conv_id)
            for k, x in enumerate((children, leaves, saved), 2):
                above[k] += x


def _grow(tree_bytes: int):
    """Trees over sorted distinct paths; the last row of each names the tree with its first and last path."""

    def rows_of(number: int, root: Node, first: bytes, last: bytes) -> Iterator[pa.RecordBatch]:
        rows = ((*row, None, None, None) for row in turn_nodes(root))
        end = [(None,) * len(_NODE) + (number, first, last)]
        while part := list(islice(rows, 50_000)) or end:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part), _PART)], schema=_PART)
            if part is end:
                return

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, root, size, first, last = TaskContext.get().partitionId() << 32, Node(b""), 0, None, None
        for b in batches:
            for path, n, conv_id in zip(*(c.to_pylist() for c in b.columns)):
                if first is not None and size + len(path) > tree_bytes:
                    yield from rows_of(number, root, first, last)
                    number, root, size, first = number + 1, Node(b""), 0, None
                first = path if first is None else first
                last = path
                size += len(path) + WIDTH
                insert(root, path, n, conv_id)
        if first is not None:
            yield from rows_of(number, root, first, last)

    return run


def _counted_twice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What two neighbouring trees both counted on the beginning they share, with the sign turned."""
    for b in batches:
        rows = []
        for last, first in zip(*(c.to_pylist() for c in b.columns)):
            turns = shared(last, first) // WIDTH
            digest, names = hashlib.md5(), []
            for i in range(turns + 1):
                names.append(digest.digest())
                digest.update(first[i * WIDTH:(i + 1) * WIDTH])
            saved, leaf = 0, int(len(last) == turns * WIDTH)  # the last path goes on in the next tree, so its end is no leaf
            for depth in range(turns, -1, -1):
                saved += turn_bytes(first[(depth - 1) * WIDTH:depth * WIDTH]) if depth else 0
                rows.append((names[depth], names[depth - 1] if depth else None, depth, None, 0, -int(depth < turns), -leaf, saved))
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _NODE)], schema=_NODE)


def _digest_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the comma-joined ids of each node, which come sorted; no list of them is held."""
    node, digest = None, None
    for b in batches:
        nodes, hashes = [], []
        for name, conv_id in zip(b.column(0).to_pylist(), b.column(1).to_pylist()):
            if name != node:
                if digest:
                    nodes.append(node)
                    hashes.append(digest.hexdigest())
                node, digest = name, hashlib.sha256(str(conv_id).encode())
            else:
                digest.update(f",{conv_id}".encode())
        yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.binary()), pa.array(hashes, pa.string())], ["node", "ends_sha256"])
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([digest.hexdigest()])], ["node", "ends_sha256"])


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``(conv_id, path)``: each conversation's turn ids, joined in the order of its turns."""
    role, text = text_or_empty("role"), text_or_empty("text")
    name = F.concat(F.md5(F.concat(F.length(role), F.lit(":"), role, text).cast("binary")), F.lpad(F.hex(F.octet_length(text)), 8, "0"))
    rows = turns.select("conv_id", F.struct(F.col("turn").isNotNull().alias("placed"), "turn", F.unhex(name).alias("name")).alias("at"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id", F.lit(None).cast(rows.schema["at"].dataType).alias("at")))
    ordered = F.array_sort(F.collect_list("at"))
    return (rows.where("conv_id is not null").groupBy("conv_id").agg(ordered.alias("turns"))
            .select("conv_id", F.unhex(F.array_join(F.transform("turns", lambda t: F.hex(t["name"])), "")).alias("path")))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, tree_bytes: int = 32_000_000) -> DataFrame:
    """One row for every distinct beginning of conversations, from the empty one on.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``conversations``
    may add ids without any turn. Turns are ordered by ``turn``, NULL first,
    and are equal if role and text are; there NULL is the same as empty. Turns
    with one number are ordered by content, repeated rows are repeated turns,
    and rows without a ``conv_id`` are left out. Further columns are ignored.
    No conversations have no nodes.

    The columns are ``conv_id`` (the smallest of the conversations that begin so),
    ``depth`` in turns, ``parent_conv_id``, ``n_convs``, ``n_children``,
    ``n_leaves`` (nodes below without children, or the node itself),
    ``saved_tokens`` (bytes of text that need no second reading if every node at
    or below this one is read once) and ``ends_sha256``, of the ids of the
    conversations that end here, in order and joined by commas.

    A tree holds paths of ``tree_bytes`` in all, or one longer path.
    """
    paths = store(conversation_paths(turns, conversations), "conversation-paths")
    distinct = paths.groupBy("path").agg(F.count(F.lit(1)).alias("n"), F.min("conv_id").alias("conv_id"))
    parts = store(distinct.repartitionByRange("path").sortWithinPartitions("path")
                  .mapInArrow(_grow(tree_bytes), _NODE_SQL + ", tree long, first binary, last binary"), "trie-parts")
    # One row for each tree, so this window stays small.
    seams = (parts.where("tree is not null").select(F.lag("last").over(Window.orderBy("tree")).alias("last"), "first").where("last is not null"))
    parts = parts.where("tree is null").select(*_NODE.names).unionByName(seams.mapInArrow(_counted_twice, _NODE_SQL))
    nodes = store(parts.groupBy("node").agg(F.first("parent").alias("parent"), F.first("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
                                            *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved")]), "trie-nodes")
    ends = (paths.select(F.unhex(F.md5("path")).alias("node"), "conv_id").repartition("node").sortWithinPartitions("node", "conv_id")
            .mapInArrow(_digest_ends, "node binary, ends_sha256 string"))
    above = nodes.where("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(ends, "node", "left").join(above, "parent", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved").alias("saved_tokens"),
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
