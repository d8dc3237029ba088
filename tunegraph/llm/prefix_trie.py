"""The prefix trie of all conversations: which beginnings they share, and what storing each once would save.

Conversations are sorted by their turns and dealt into shards by range. The members of a node then stand side by
side, so a shard finishes every node that lies inside it. Only nodes on the path to a shard's first
conversation can reach over a border. These *splitter paths*, one per shard, are sent to all tasks; each shard adds up
its part of such a node, and one small aggregation joins the parts.

Equal conversations are sorted by id, so that a conversation held by a third of all ids is spread over many shards
too. Turns are compared by a 128-bit digest of role and text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import md5, sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunegraph.llm.mixing import word_count
from tunegraph.session import stored

TURN_BYTES = 16
SHARD_CONVERSATIONS = 50_000
#: Ids of one node that travel together to be hashed.
ID_BLOCK = 1000
NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
PART = f"key binary, parent_key binary, {NODE}, shard int, place int, ids string"


def conversation_paths(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                       text_col: str = "text") -> DataFrame:
    """(conv_id, path): each conversation's turns in order, as structs of a digest and the text's number of words.

    A null turn comes first, null roles and texts count as empty; turns of one number are ordered by their
    digests. Repeated rows are turns of their own. Rows without an id are left out, other columns ignored.
    The digests of one conversation must fit in a task's memory.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role_col, text_col))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    turn = F.struct(F.col(turn_col).alias("turn"), digest.alias("digest"), word_count(text_col).alias("words"))
    return (turns.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("conv_id"), turn.alias("t"))
            .groupBy("conv_id").agg(F.transform(
                F.sort_array(F.collect_list("t")), lambda t: F.struct(t["digest"].alias("digest"), t["words"].alias("words"))).alias("path")))


def common_turns(one: bytes, other: bytes) -> int:
    """Number of turns with which both paths begin."""
    most = min(len(one), len(other)) // TURN_BYTES
    if one[:most * TURN_BYTES] == other[:most * TURN_BYTES]:
        return most
    low, high = 0, most - 1
    while low < high:
        middle = (low + high + 1) // 2
        if one[:middle * TURN_BYTES] == other[:middle * TURN_BYTES]:
            low = middle
        else:
            high = middle - 1
    return low


@dataclass
class Node:
    """A node whose members are being read."""

    words: int
    conv_id: int | None = None
    members: int = 0
    children: int = 0
    leaves: int = 0
    saved: int = 0
    extended: bool = False
    ends: list[int] = field(default_factory=list)
    waiting: list[int] = field(default_factory=list)  # rows of finished children, which need this node's id


def _keys(path: bytes) -> list[bytes]:
    """A short name for each node on a path, the root first."""
    found, so_far = [md5().digest()], md5()
    for start in range(0, len(path), TURN_BYTES):
        so_far.update(path[start:start + TURN_BYTES])
        found.append(so_far.copy().digest())
    return found


def _digest(ids: list[int]) -> str:
    return sha256(",".join(map(str, ids)).encode()).hexdigest()


class Shard:
    """Reads the sorted conversations of one shard and closes each node once its last member is read."""

    def __init__(self, number: int, first: bytes | None, next_first: bytes | None):
        """first: path of the shard's first conversation, null if no shard comes before; next_first: the next shard's."""
        self.number = number
        self._borders = (first, next_first)
        self._keys = [_keys(b) if b is not None else [] for b in self._borders]
        self._shared = [-1, -1]  # depth to which the current path follows each border's
        self._path, self._open = b"", [Node(0)]
        self.rows: list[list] = []

    def read(self, conv_id: int, path: bytes, words: list[int]) -> None:
        kept = common_turns(self._path, path)
        while len(self._open) > kept + 1:
            self._close()
        for count in words[kept:]:
            self._open[-1].extended = True
            self._open.append(Node(count))
        self._open[-1].ends.append(conv_id)
        self._path = path
        self._shared = [-1 if b is None else common_turns(b, path) for b in self._borders]

    def finish(self) -> None:
        while self._open:
            self._close()

    def _close(self) -> None:
        node, depth = self._open.pop(), len(self._open)
        members = node.members + len(node.ends)
        conv_id = min([i for i in (node.conv_id, *node.ends[:1]) if i is not None])
        from_before, goes_on = (depth <= s for s in self._shared)
        # A node counts once: in the last shard that it reaches.
        leaves = node.leaves + (not node.extended and not goes_on)
        saved = node.saved + members * node.words - (0 if goes_on else node.words)
        row = [None, None, conv_id, depth, None, members, node.children, leaves, saved, _digest(node.ends), self.number, None, None]
        if from_before or goes_on:
            keys = self._keys[0 if from_before else 1]
            row[0], row[1] = keys[depth], keys[depth - 1] if depth else None
            for child in node.waiting:
                self.rows[child][1] = keys[depth]
            if any(b is not None and len(b) == depth * TURN_BYTES for b, s in zip(self._borders, self._shared, strict=True) if depth <= s):
                for place, start in enumerate(range(0, len(node.ends), ID_BLOCK)):
                    ids = ",".join(map(str, node.ends[start:start + ID_BLOCK]))
                    self.rows.append([keys[depth], *[None] * 9, self.number, place, ids])
                row[9] = None
            elif not node.ends:
                row[9] = None
        else:
            for child in node.waiting:
                self.rows[child][4] = conv_id
        if self._open:
            parent = self._open[-1]
            parent.conv_id = conv_id if parent.conv_id is None else min(parent.conv_id, conv_id)
            parent.members += members
            parent.children += not goes_on
            parent.leaves += leaves
            parent.saved += saved
            if row[0] is None:
                parent.waiting.append(len(self.rows))
        self.rows.append(row)


def _read_shard(firsts: dict[int, bytes]):
    """Tasks that give the finished nodes of a shard, and its parts of those that reach over a border."""
    order = sorted(firsts)
    next_first = {shard: firsts[after] for shard, after in zip(order, order[1:], strict=False)}
    schema = pa.schema([(name, {"binary": pa.binary(), "long": pa.int64(), "string": pa.string(), "int": pa.int32()}[kind])
                        for name, kind in (column.split() for column in PART.split(","))])

    def read(table: pa.Table) -> pa.Table:
        number = table["shard"][0].as_py()
        shard = Shard(number, firsts[number] if number != order[0] else None, next_first.get(number))
        for path, conv_id, words in sorted(zip(*(table[c].to_pylist() for c in ("path", "conv_id", "words")), strict=True)):
            shard.read(conv_id, path, words)
        shard.finish()
        return pa.table([pa.array(c, f.type) for c, f in zip(zip(*shard.rows, strict=True), schema, strict=True)], schema)

    return read


def _hash_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The digest of each node's ids, which arrive in order and in blocks."""
    key, so_far = None, sha256()

    def found() -> pa.RecordBatch:
        return pa.record_batch([pa.array([key], pa.binary()), pa.array([so_far.hexdigest()])], ["key", "all_ends"])

    for batch in batches:
        for new_key, ids in zip(batch["key"].to_pylist(), batch["ids"].to_pylist(), strict=True):
            if new_key != key:
                if key is not None:
                    yield found()
                key, so_far = new_key, sha256(ids.encode())
            else:
                so_far.update(b"," + ids.encode())
    if key is not None:
        yield found()


def prefix_trie(paths: DataFrame) -> DataFrame:
    """One row per distinct beginning of the conversations in `paths` (conv_id, path), the empty one included.

    conv_id: smallest member, that is, conversation that begins so; depth: turns; parent_conv_id: the same of the
    beginning one turn shorter; n_convs: members; n_children: beginnings one turn longer; n_leaves: longest
    beginnings among those that continue this one, itself included; saved_tokens: words that storing each turn of
    these once would save; ends_sha256: digest of the ids that end here, ascending and comma-joined.
    A conversation without turns is a member of the empty beginning. An empty table gives an empty result.
    """
    spark = paths.sparkSession
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-paths.count() // SHARD_CONVERSATIONS))
    rows = paths.select("conv_id", F.unhex(F.array_join("path.digest", "")).alias("path"), F.col("path.words").alias("words"))
    dealt = stored(rows.repartitionByRange(shards, "path", "conv_id").withColumn("shard", F.spark_partition_id()), "sorted-conversations")
    # One path per shard: what is sent to the tasks grows with their number, not with their rows.
    firsts = {r["shard"]: bytes(r["path"]) for r in dealt.groupBy("shard").agg(F.min("path").alias("path")).collect()}
    parts = stored(dealt.groupBy("shard").applyInArrow(_read_shard(firsts), PART), "trie-parts")

    total = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    shared = stored(parts.where("key is not null and ids is null").groupBy("key").agg(
        F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.max("parent_key").alias("parent_key"), *total,
        F.max("ends_sha256").alias("ends_sha256")), "shared-nodes")
    ends = (parts.where("ids is not null").select("key", "shard", "place", "ids").repartition("key")
            .sortWithinPartitions("key", "shard", "place").mapInArrow(_hash_ids, "key binary, all_ends string"))
    whole = shared.join(ends, "key", "left").withColumn(
        "ends_sha256", F.coalesce("all_ends", "ends_sha256", F.sha2(F.lit("").cast("binary"), 256))).drop("key", "all_ends")
    # As many rows as the splitter paths have turns.
    parents = F.broadcast(shared.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("shared_parent")))
    return (parts.where("key is null").drop("key", "shard", "place", "ids").unionByName(whole, allowMissingColumns=True)
            .join(parents, "parent_key", "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "shared_parent"))
            .select(*[column.split()[0] for column in NODE.split(", ")]))
