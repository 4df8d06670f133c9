"""The trie of conversation openings: which conversations begin with the same turns.

A conversation is a path of turns, each known by a digest. Paths are dealt out to
shards by range, so conversations with the same opening stand together. Only the
openings of the few paths at which shards begin can reach over several shards.
They form the skeleton, which every task knows. A task finishes all other nodes
of its shard by itself, and hands on what it has for the skeleton's nodes; these
parts are added up, and then along the skeleton from the leaves to the root.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.llm.common import stored

#: Hexadecimal digits of a turn's digest.
DIGITS = 32
#: Conversations of a shard, about, and rows that are looked at to cut one off.
SHARD_ROWS, SAMPLE_ROWS = 50_000, 20
NODE = "conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint"


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None, key: str = "conv_id") -> DataFrame:
    """One row per conversation: ``key``, ``path`` (its turns' digests in order) and ``words`` of each turn.

    Null numbers come first; turns with the same number stand in an order that
    depends on what they say.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    said = F.md5(F.concat(F.length(role).cast("string"), F.lit(" "), role, text).cast("binary"))
    words = F.size(F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), ""))
    rows = turns.select(F.col(key).cast("bigint").alias("conv"), F.struct(F.col("turn"), said.alias("said"), words.alias("words")).alias("t"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col(key).cast("bigint").alias("conv")), allowMissingColumns=True)
    rows = rows.where("conv is not null").groupBy("conv").agg(F.sort_array(F.collect_list("t")).alias("t"))
    return rows.select("conv", F.array_join("t.said", "").alias("path"), F.col("t.words").alias("words"))


def _shared(a: str, b: str) -> int:
    """How many turns two paths share from the start."""
    if a == b:
        return len(a) // DIGITS
    turn = 0
    while a[turn * DIGITS : (turn + 1) * DIGITS] == b[turn * DIGITS : (turn + 1) * DIGITS]:
        turn += 1
    return turn


class Skeleton:
    """The trie of the paths at which shards begin.

    A node is the first of these paths that has it, and its depth.
    """

    def __init__(self, cuts: list[tuple[str, int]]):
        self.cuts = sorted(set(cuts))
        self.nodes: list[list[int]] = []
        for i, (path, _) in enumerate(self.cuts):
            shared = self.nodes[-1][: _shared(self.cuts[i - 1][0], path) + 1] if i else []
            self.nodes.append(shared + [i] * (len(path) // DIGITS + 1 - len(shared)))

    def shard(self, path: str, conv: int) -> int:
        return bisect_right(self.cuts, (path, conv))

    def along(self, path: str, shard: int) -> list[int]:
        """The skeleton's nodes on a path of a shard, from the root on. The cuts next to it share the most with it."""
        found = [self.nodes[i][: _shared(self.cuts[i][0], path) + 1] for i in (shard - 1, shard) if 0 <= i < len(self.cuts)]
        return max(found, key=len, default=[])

    def parent(self, node: int, depth: int) -> int | None:
        return self.nodes[node][depth - 1] if depth else None


def shard_nodes(rows: Iterator[tuple[int, str, list[int]]], shard: int, skeleton: Skeleton) -> pd.DataFrame:
    """The nodes of a shard's conversations, which stand in ascending order of path and key.

    Nodes of the ``skeleton`` have its ``node``; their counts are only those of
    this shard, without what other nodes of the skeleton below them have. Of the
    other nodes only the parent's key may be missing, if that is in the skeleton.
    """
    depth, parent, words, node, ends = [], [], [], [], []
    stack: list[int] = []
    before = ""
    for conv, path, sizes in rows:
        stack = stack[: _shared(before, path) + 1]
        known = skeleton.along(path, shard) if len(stack) <= len(sizes) else []
        for at in range(len(stack), len(sizes) + 1):
            depth.append(at)
            parent.append(stack[-1] if at else None)
            words.append(sizes[at - 1] if at else 0)
            node.append(known[at] if at < len(known) else None)
            ends.append([])
            stack.append(len(depth) - 1)
        ends[stack[-1]].append(conv)
        before = path
    size = len(depth)
    low = [min(e, default=None) for e in ends]
    convs, children, leaves, saved = [len(e) for e in ends], [0] * size, [0] * size, [0] * size
    for i in reversed(range(size)):  # a node's children were added after it
        up = parent[i]
        if node[i] is None:
            leaves[i] = leaves[i] or 1
            saved[i] += (convs[i] - 1) * words[i]
        if up is not None:
            convs[up] += convs[i]
            low[up] = low[i] if low[up] is None else min(low[up], low[i])
            if node[i] is None:
                children[up] += 1
                leaves[up] += leaves[i]
                saved[up] += saved[i]
    listed = [",".join(map(str, e)) for e in ends]
    out = pd.DataFrame({"conv_id": low, "depth": depth, "n_convs": convs, "n_children": children, "n_leaves": leaves, "saved_tokens": saved, "words": words})
    out["parent_conv_id"] = pd.array([None if p is None or node[p] is not None else low[p] for p in parent], "Int64")
    out["parent_node"] = pd.array([None if p is None else node[p] for p in parent], "Int64")
    out["node"] = pd.array(node, "Int64")
    out["ends_sha256"] = [hashlib.sha256(e.encode()).hexdigest() if n is None else None for e, n in zip(listed, node)]
    out["ends"] = [None if n is None else e for e, n in zip(listed, node)]
    return out.assign(shard=shard)


def _finish_skeleton(skeleton: Skeleton):
    """Add up the skeleton's nodes from the deepest to the root."""

    def run(parts: pd.DataFrame) -> pd.DataFrame:
        at = {(r.node, r.depth): r._asdict() for r in parts.sort_values("depth", ascending=False).itertuples(index=False)}
        for (node, depth), own in at.items():
            own["n_leaves"] = own["n_leaves"] or 1
            own["saved_tokens"] += (own["n_convs"] - 1) * own["words"]
            up = at.get((skeleton.parent(node, depth), depth - 1))
            own["parent_conv_id"] = up and up["conv_id"]
            if up:
                up["n_children"] += 1
                up["n_leaves"] += own["n_leaves"]
                up["saved_tokens"] += own["saved_tokens"]
        above = pd.array([n.pop("parent_conv_id") for n in at.values()], "Int64")
        return pd.DataFrame(list(at.values())).drop(columns="words").assign(parent_conv_id=above)

    return run


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One digest per node of the keys that its ``ends`` list, row after row."""
    of, sha, first = None, None, True
    for batch in batches:
        done = []
        for node, depth, ends in zip(batch["node"], batch["depth"], batch["ends"]):
            if of != (node, depth):
                done += [(*of, sha.hexdigest())] if of else []
                of, sha, first = (node, depth), hashlib.sha256(), True
            if ends:
                sha.update(ends.encode() if first else f",{ends}".encode())
                first = False
        yield pd.DataFrame(done, columns=["node", "depth", "ends_sha256"])
    if of:
        yield pd.DataFrame([(*of, sha.hexdigest())], columns=["node", "depth", "ends_sha256"])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, key: str = "conv_id", shards: int | None = None) -> DataFrame:
    """Every distinct opening of the conversations in ``turns`` (``key``, ``turn``, ``role``, ``text``); one row per opening.

    An opening of ``depth`` turns is named by the least key among its
    ``n_convs`` conversations, and so is its parent, which is one turn shorter; the
    root has no turns. Returns also ``n_children``; ``n_leaves`` and
    ``saved_tokens`` of the whole subtree, the words that need not be read again
    if each node's last turn is read once; and a digest of the keys that end here.
    ``conversations`` may list further keys, which have no turns. Null roles and
    texts are empty; rows without a key belong to no conversation. Without any
    conversation there is no root either.

    There are ``shards`` parts, by default as many as the session's shuffle
    partitions, and more for a large table. A shard's beginning is taken from a
    sample, which decides how even the shards are but not what is found. A
    conversation's digests and word counts must fit into one row.
    """
    spark = turns.sparkSession
    paths = stored(conversation_paths(turns, conversations, key), "paths")
    total = paths.count()
    shards = shards or max(int(spark.conf.get("spark.sql.shuffle.partitions")), total // SHARD_ROWS)
    share = min(1.0, shards * SAMPLE_ROWS / max(1, total))
    sample = sorted((r["path"], r["conv"]) for r in paths.sample(share, seed=1).select("path", "conv").collect())  # about SAMPLE_ROWS a shard
    skeleton = Skeleton([sample[len(sample) * i // shards] for i in range(1, shards)] if sample else [])
    known = spark.sparkContext.broadcast(skeleton)  # one path per shard

    @F.pandas_udf("int")
    def shard_of(path: pd.Series, conv: pd.Series) -> pd.Series:
        return pd.Series([known.value.shard(p, c) for p, c in zip(path, conv)], dtype="int32")

    def finish(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["path", "conv"])
        return shard_nodes(zip(rows["conv"].tolist(), rows["path"], rows["words"]), key[0], known.value)

    schema = f"{NODE}, words bigint, parent_node int, node int, ends_sha256 string, ends string, shard int"
    nodes = stored(paths.withColumn("shard", shard_of("path", "conv")).groupBy("shard").applyInPandas(finish, schema), "trie")
    parts = nodes.where("node is not null")
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    parts_of = parts.groupBy("node", "depth").agg(F.min("conv_id").alias("conv_id"), F.max("words").alias("words"), *sums)
    # One group, whose rows are bounded by the number of shards and the length of their first paths.
    top = parts_of.groupBy().applyInPandas(_finish_skeleton(skeleton), f"{NODE}, node int")
    ends = parts.select("node", "depth", "shard", "ends").repartition("node", "depth").sortWithinPartitions("node", "depth", "shard")
    top = stored(top.join(ends.mapInPandas(_digests, "node int, depth bigint, ends_sha256 string"), ["node", "depth"]), "trie-top")
    columns = [c.split()[0] for c in NODE.split(", ")] + ["ends_sha256"]
    above = top.select(F.col("node").alias("parent_node"), (F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("_above"))
    own = nodes.where("node is null").join(F.broadcast(above), ["parent_node", "depth"], "left")
    own = own.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "_above"))
    return own.select(columns).unionByName(top.select(columns)).withColumnsRenamed({"conv_id": key, "parent_conv_id": f"parent_{key}"})
