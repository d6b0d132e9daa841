"""Which conversations share their first turns: a prefix trie over whole conversations.

Tasks build z-fast tries of the conversations they read. Such a trie keeps one node for each
stretch of turns without a branch, and finds it by a hash of the prefix at one depth, its handle: of all depths on the
node's edge, the one divisible by the highest power of two. A binary search over such depths thus meets every node on a
conversation's path with few lookups. The tries' edges are then expanded to one row for each turn, and equal
prefixes of different tasks are added up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logloom.operators.sequences import number_rows
from logloom.session import checkpointed

Key = tuple[int, int]
#: Longer conversations are inserted in parts of so many turns.
PART_TURNS = 1024
#: A task's trie is written out and begun anew at so many turns.
TRIE_TURNS = 200_000
#: Characters of a list of ids that are joined before its digest is made.
BLOCK_CHARS = 65_536


class Node:
    """An edge of the trie and its lower end: the prefixes deeper than ``low``, down to ``high``. ``keys`` and ``sizes``
    belong to a conversation that runs along it, from depth ``start`` on."""

    __slots__ = ("low", "high", "start", "keys", "sizes", "parent", "conv", "x", "y")

    def __init__(self, low: int, high: int, start: int, keys: list[Key], sizes: list[int], parent: Node | None):
        self.low, self.high, self.start, self.keys, self.sizes, self.parent = low, high, start, keys, sizes, parent
        self.conv, self.x, self.y = None, 0, 0

    def key(self, depth: int) -> Key:
        return self.keys[depth - self.start]

    def add(self, conv: int | None, x: int, y: int) -> None:
        self.conv = conv if self.conv is None else self.conv if conv is None else min(self.conv, conv)
        self.x, self.y = self.x + x, self.y + y


def fattest(low: int, high: int) -> int:
    """The number above ``low`` and up to ``high`` that is divisible by the highest power of two."""
    return high & -(1 << ((low ^ high).bit_length() - 1))


class ZFastTrie:
    def __init__(self) -> None:
        self.tops: dict[Key, Node] = {}
        self.handles: dict[Key, Node] = {}
        self.edges: dict[Key, Node] = {}  # by the first prefix on the edge
        self.turns = 0

    def exit_node(self, start: int, keys: list[Key]) -> Node:
        """The node at which a conversation leaves the trie or ends."""
        low, high = start, start + len(keys) - 1
        node = self.tops[keys[0]]
        while low < high:
            depth = fattest(low, high)
            if (found := self.handles.get(keys[depth - start])) is None:
                high = depth - 1
            else:
                node, low = found, found.high
        after = node.high + 1 - start
        if after < len(keys) and node.key(node.high) == keys[after - 1]:
            return self.edges.get(keys[after], node)
        return node

    def insert(self, start: int, keys: list[Key], sizes: list[int], conv: int, x: int, y: int) -> None:
        """Add ``x`` and ``y`` to every prefix of a conversation. ``keys`` are its prefixes from depth ``start`` on."""
        if keys[0] not in self.tops:
            self.tops[keys[0]] = Node(start, start, start, keys[:1], sizes[:1], None)
        node, end = self.exit_node(start, keys), start + len(keys) - 1
        same, different = node.low, min(node.high, end) + 1
        while different - same > 1:
            middle = (same + different) // 2
            same, different = (middle, different) if node.key(middle) == keys[middle - start] else (same, middle)
        if same < node.high:
            node = self._split(node, same)
        if same < end:
            node = self._place(Node(same, end, start, keys, sizes, node))
            self.turns += end - same
        node.add(conv, x, y)

    def _place(self, node: Node) -> Node:
        self.edges[node.key(node.low + 1)] = self.handles[node.key(fattest(node.low, node.high))] = node
        return node

    def _split(self, node: Node, depth: int) -> Node:
        del self.handles[node.key(fattest(node.low, node.high))]
        upper = self._place(Node(node.low, depth, node.start, node.keys, node.sizes, node.parent))
        node.low, node.parent = depth, upper
        self._place(node)
        return upper

    def rows(self) -> Iterator[tuple]:
        """One row for each prefix: its key, its parent's, depth, last turn's size, smallest conversation and sums."""
        nodes = sorted({id(node): node for node in self.edges.values()}.values(), key=lambda node: -node.low)
        for node in nodes:
            node.parent.add(node.conv, node.x, node.y)
        for node in nodes:
            for depth in range(node.low + 1, node.high + 1):
                yield *node.key(depth), *node.key(depth - 1), depth, node.sizes[depth - node.start], node.conv, node.x, node.y
        for key, node in self.tops.items():
            if node.low == 0:
                yield *key, None, None, 0, 0, node.conv, node.x, node.y


NODES = "k1 long, k2 long, p1 long, p2 long, depth long, size long, conv_id long, x long, y long"


def _prefix_sums(parts: DataFrame) -> DataFrame:
    """For every prefix, the smallest conversation that begins with it and the sums of ``x`` and ``y`` over all that do."""
    names = [field.split()[0] for field in NODES.split(", ")]

    def table(trie: ZFastTrie) -> Iterator[pa.RecordBatch]:
        columns = list(zip(*trie.rows())) or [()] * len(names)
        yield from pa.table({name: pa.array(column, pa.int64()) for name, column in zip(names, columns)}).to_batches(100_000)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = ZFastTrie()
        for batch in batches:
            own = {name: batch[name].to_pylist() for name in ("start", "s1", "s2", "conv_id", "x", "y")}
            for i, turns in enumerate(batch["turns"]):
                one, two, sizes = (turns.values.field(name).to_numpy() for name in ("h1", "h2", "size"))
                keys = zip(*(np.bitwise_xor.accumulate(np.r_[first, hashes]).tolist() for first, hashes in ((own["s1"][i], one), (own["s2"][i], two))))
                trie.insert(own["start"][i], list(keys), [0, *sizes.tolist()], own["conv_id"][i], own["x"][i], own["y"][i])
                if trie.turns >= TRIE_TURNS:
                    yield from table(trie)
                    trie = ZFastTrie()
        yield from table(trie)

    found = parts.select("conv_id", "start", "s1", "s2", "turns", "x", "y").mapInArrow(run, NODES)
    return found.groupBy("k1", "k2").agg(*[F.first(c).alias(c) for c in ("p1", "p2", "depth", "size")], F.min("conv_id").alias("conv_id"),
                                         F.sum("x").alias("x"), F.sum("y").alias("y"))


def _parts(turns: DataFrame, conversations: DataFrame, part_turns: int) -> DataFrame:
    """Conversations in parts of ``part_turns``. A prefix's key is the exclusive or of its turns' hashes, so the key before
    each part (``s1``, ``s2``) comes from sums over the parts before it."""
    empty = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
    rows = number_rows(turns.where("conv_id is not null").select("conv_id", "turn", empty("role"), empty("text")),
                       [F.asc_nulls_first("turn"), F.asc("role"), F.asc("text")], ["conv_id"], "place")
    hashed = rows.select("conv_id", F.floor(F.col("place") / part_turns).alias("part"), F.struct(
        "place", F.xxhash64("place", "role", "text").alias("h1"), F.xxhash64("text", "role", "place").alias("h2"), F.length("text").cast("long").alias("size")).alias("t"))
    whole = hashed.groupBy("conv_id", "part").agg(F.array_sort(F.collect_list("t")).alias("turns"), F.bit_xor("t.h1").alias("x1"), F.bit_xor("t.h2").alias("x2"))
    every = conversations.where("conv_id is not null").select("conv_id").distinct()
    none = every.join(turns.select("conv_id"), "conv_id", "left_anti").select(
        "conv_id", F.lit(0).cast("long").alias("part"), F.array().cast(whole.schema["turns"].dataType).alias("turns"), F.lit(0).cast("long").alias("x1"), F.lit(0).cast("long").alias("x2"))
    by_part = Window.partitionBy("conv_id").orderBy("part")
    before = lambda x: F.coalesce(F.bit_xor(x).over(by_part.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return whole.union(none).select("conv_id", "part", (F.col("part") * part_turns).alias("start"), "turns", before("x1").alias("s1"), before("x2").alias("s2"),
                                    "x1", "x2", F.lead("part").over(by_part).isNull().alias("last"))


def list_digests(rows: DataFrame, keys: list[str], value: str, name: str) -> DataFrame:
    """The SHA-256 of each group's ``value`` numbers, ascending and joined by commas.

    A digest reads its list from start to end, so a group ends in one task. That task only reads
    blocks that others have sorted and joined, one at a time.
    """
    kinds = ", ".join(f"{k} long" for k in keys)

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch[c].to_numpy() for c in (*keys, value)]
            cuts = np.flatnonzero(np.any([np.diff(c) != 0 for c in columns[:-1]], axis=0)) + 1
            groups = [(*(int(c[a]) for c in columns), ",".join(map(str, columns[-1][a:b].tolist()))) for a, b in zip([0, *cuts], [*cuts, len(batch)]) if a < b]
            yield pa.RecordBatch.from_pydict({c: pa.array(x) for c, x in zip((*keys, "first", "ids"), zip(*groups))}) if groups else pa.RecordBatch.from_pylist(
                [], pa.schema([(k, pa.int64()) for k in (*keys, "first")] + [("ids", pa.string())]))

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, digest, done = None, None, []
        for batch in batches:
            for *key, ids in zip(*(batch[c].to_pylist() for c in (*keys, "ids"))):
                if key != held:
                    done += [(*held, digest.hexdigest())] if held else []
                    held, digest = key, hashlib.sha256(ids.encode())
                else:
                    digest.update(f",{ids}".encode())
            yield from pack(done)
            done = []
        yield from pack([(*held, digest.hexdigest())] if held else [])

    def pack(done: list[tuple]) -> Iterator[pa.RecordBatch]:
        if done:
            yield pa.RecordBatch.from_pydict({c: pa.array(x) for c, x in zip((*keys, name), zip(*done))})

    blocks = rows.select(*keys, value).repartitionByRange(*keys, value).sortWithinPartitions(*keys, value).mapInArrow(joined, f"{kinds}, first long, ids string")
    return blocks.repartition(*keys).sortWithinPartitions(*keys, "first").mapInArrow(digests, f"{kinds}, {name} string")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, part_turns: int = PART_TURNS) -> DataFrame:
    """One row for each distinct beginning of a conversation, the empty one included.

    ``turns`` has ``conv_id`` (whole numbers), ``turn``, ``role`` and ``text``; ``conversations`` lists ids that may have no
    turns. Turns follow their number, nulls first; equal numbers follow role and text. Null roles and texts are empty, and rows
    without a ``conv_id`` take no part. Texts of any length count as one turn. No conversations give no rows.

    Returns ``conv_id`` (the smallest that begins so), ``depth``, ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves``
    (beginnings below or here that none continues), ``saved_tokens`` (over the subtree, the characters of last texts
    that a cache of prefixes saves) and ``ends_sha256``, the digest of the conversations that end here.
    """
    parts = checkpointed(_parts(turns, turns if conversations is None else conversations, part_turns))
    nodes = checkpointed(_prefix_sums(parts.withColumns({"x": F.lit(1).cast("long"), "y": F.lit(0).cast("long")}))
                         .select("k1", "k2", "p1", "p2", "depth", "conv_id", F.col("x").alias("n_convs"), ((F.col("x") - 1) * F.col("size")).alias("saved")))
    children = nodes.where("depth > 0").groupBy(F.col("p1").alias("k1"), F.col("p2").alias("k2")).agg(F.count(F.lit(1)).alias("n_children"))
    # The beginnings whose smallest conversation is the same lie on one path, from some depth to its end. So each
    # conversation passes the sum of its path to all its beginnings, and a beginning takes off what lies above it on its own path.
    own = nodes.join(children, ["k1", "k2"], "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))).withColumn("part", F.floor(F.col("depth") / part_turns))
    own = checkpointed(own)
    paths = own.groupBy("conv_id").agg(F.sum("saved").alias("y"), F.sum((F.col("n_children") == 0).cast("long")).alias("x"))
    sums = _prefix_sums(parts.join(paths, "conv_id")).select("k1", "k2", F.col("x").alias("n_leaves"), F.col("y").alias("below"))
    earlier = lambda value, *group: F.coalesce(F.sum(value).over(Window.partitionBy("conv_id", *group[:-1]).orderBy(group[-1]).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    stretches = own.groupBy("conv_id", "part").agg(F.sum("saved").alias("saved"), F.count(F.lit(1)).alias("n"))
    stretches = stretches.select("conv_id", "part", earlier("saved", "part").alias("above"), earlier("n", "part").alias("n_above"))
    placed = (own.withColumn("within", earlier("saved", "part", "depth")).withColumn("n_within", earlier(F.lit(1), "part", "depth")).join(stretches, ["conv_id", "part"])
              .withColumn("above", F.col("above") + F.col("within")).withColumn("top", F.col("n_above") + F.col("n_within") == 0))
    # Only the first beginning of a path has another parent's conversation; at depth one it is the smallest of all.
    tops = placed.where("top and depth > 1").join(nodes.select(F.col("k1").alias("p1"), F.col("k2").alias("p2"), F.col("conv_id").alias("parent_conv_id")), ["p1", "p2"])
    smallest = nodes.where("depth = 0").select("conv_id").first()
    others = placed.where("not (top and depth > 1)").withColumn("parent_conv_id", F.when(F.col("depth") == 1, F.lit(smallest and smallest.conv_id)).when(F.col("depth") > 1, F.col("conv_id")).cast("long"))
    ends = list_digests(parts.where("last").select(F.col("s1").bitwiseXOR(F.col("x1")).alias("k1"), F.col("s2").bitwiseXOR(F.col("x2")).alias("k2"), F.col("conv_id").cast("long").alias("conv_id")),
                        ["k1", "k2"], "conv_id", "ends_sha256")
    return (tops.unionByName(others, allowMissingColumns=True).join(sums, ["k1", "k2"]).join(ends, ["k1", "k2"], "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", (F.col("below") - F.col("above")).alias("saved_tokens"),
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
