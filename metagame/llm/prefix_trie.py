"""The trie of conversations: which openings they share, and how much text a shared opening saves.

Conversations are dealt into shards of neighbouring ids. A shard keeps one
bitmap for each turn at each position, with a bit for every conversation that
has it there. The members of a node are a bitmap too; cut with the bitmaps of
the next position, it falls into the node's children. Nodes of different shards
are the same when their paths are, and are added up by the path's digest, so no
task ever holds more than one shard, however many conversations begin alike.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metagame.session import scratch_folder

#: Most conversations of a shard, which is the width of its bitmaps, and the turns after which it is closed.
SHARD_CONVERSATIONS, SHARD_TURNS = 4096, 100_000

_NODE = "shard long, place int, parent int, size int, path binary, depth int, conv_id long, n long, n_bytes long, ends string"
_SHARE = "path binary, shard long, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved long, ends string"
_RESULT = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_bytes long, ends_sha256 string"


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return chain.from_iterable(batch.to_pylist() for batch in batches)


def _batches(rows: Iterator[dict], schema: pa.Schema, size: int = 20_000) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_pylist(held, schema)
            held = []
    yield pa.RecordBatch.from_pylist(held, schema)


def _arrow(schema: str) -> pa.Schema:
    types = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary(), "string": pa.string()}
    return pa.schema([(name, types[kind]) for name, kind in map(str.split, schema.split(", "))])


def _bits(bitmap: int) -> Iterator[int]:
    while bitmap:
        yield (bitmap & -bitmap).bit_length() - 1
        bitmap &= bitmap - 1


def shard_nodes(shard: int, conversations: list[dict]) -> list[dict]:
    """All nodes of a shard, each before its children, from conversations(conv_id, turns) in ascending order of id."""
    turns = [c["turns"] for c in conversations]
    postings, ended = defaultdict(int), defaultdict(int)
    for i, told in enumerate(turns):
        for depth, turn in enumerate(told):
            postings[depth, turn["digest"]] |= 1 << i
        ended[len(told)] |= 1 << i
    nodes, waiting = [], [((1 << len(turns)) - 1, -1, b"", 0, 0)]
    while waiting:
        members, parent, path, depth, n_bytes = waiting.pop()
        ends, place = members & ended[depth], len(nodes)
        nodes.append({
            "shard": shard, "place": place, "parent": parent, "size": 1, "path": path, "depth": depth,
            "conv_id": conversations[next(_bits(members))]["conv_id"], "n": members.bit_count(), "n_bytes": n_bytes,
            "ends": ",".join(str(conversations[i]["conv_id"]) for i in _bits(ends)) if ends else None,
        })
        rest = members & ~ends
        while rest:
            turn = turns[next(_bits(rest))][depth]
            child = rest & postings[depth, turn["digest"]]
            below = hashlib.blake2b(path + turn["digest"], digest_size=16).digest()
            waiting.append((child, place, below, depth + 1, turn["n_bytes"]))
            rest &= ~child
    for node in reversed(nodes[1:]):
        nodes[node["parent"]]["size"] += node["size"]
    return nodes


def _build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def nodes() -> Iterator[dict]:
        shard, held, n_turns = TaskContext.get().partitionId() << 32, [], 0
        for row in _rows(batches):
            if len(held) == SHARD_CONVERSATIONS or n_turns > SHARD_TURNS:
                yield from shard_nodes(shard, held)
                shard, held, n_turns = shard + 1, [], 0
            held.append(row)
            n_turns += len(row["turns"])
        if held:
            yield from shard_nodes(shard, held)

    return _batches(nodes(), _arrow(_NODE))


def _sum_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What a shard adds to each of its nodes. A node counts in one shard only, the one that has its first conversation."""

    def shares() -> Iterator[dict]:
        for _, rows in groupby(_rows(batches), itemgetter("shard")):
            nodes = list(rows)
            owned = np.array([x["owned"] for x in nodes])
            sums = {"n_leaves": [x["leaf"] for x in nodes], "saved": [(x["n_convs"] - 1) * x["n_bytes"] for x in nodes]}
            starts = np.arange(len(nodes))
            ends = starts + [x["size"] for x in nodes]
            for name, values in sums.items():
                total = np.append(0, np.cumsum(np.where(owned, np.array(values, np.int64), 0)))
                sums[name] = (total[ends] - total[starts]).tolist()
            parents = np.array([x["parent"] for x in nodes])
            children = np.bincount(parents[owned & (parents >= 0)], minlength=len(nodes)).tolist()
            for i, x in enumerate(nodes):
                yield {
                    "path": x["path"], "shard": x["shard"], "conv_id": x["first_id"], "depth": x["depth"], "n_convs": x["n_convs"], "ends": x["ends"],
                    "parent_conv_id": nodes[x["parent"]]["first_id"] if x["parent"] >= 0 else None,
                    "n_children": children[i], "n_leaves": sums["n_leaves"][i], "saved": sums["saved"][i],
                }

    return _batches(shares(), _arrow(_SHARE))


def _add_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row a path. Shards come in order of their ids, so the digest of all ends is taken as they pass by."""

    def nodes() -> Iterator[dict]:
        for _, rows in groupby(_rows(batches), itemgetter("path")):
            digest, between, node = hashlib.sha256(), b"", None
            for x in rows:
                if node is None:
                    node = {k: x[k] for k in ("conv_id", "depth", "parent_conv_id", "n_convs")} | {"n_children": 0, "n_leaves": 0, "saved_bytes": 0}
                node["n_children"] += x["n_children"]
                node["n_leaves"] += x["n_leaves"]
                node["saved_bytes"] += x["saved"]
                if x["ends"]:
                    digest.update(between + x["ends"].encode())
                    between = b","
            yield node | {"ends_sha256": digest.hexdigest()}

    return _batches(nodes(), _arrow(_RESULT))


def conversation_trie(conversations: DataFrame) -> DataFrame:
    """One row for each different opening of conversations(conv_id, turns), where turns is an array of (role, text).

    An opening is a node, named by the smallest conv_id that begins with it and
    by its number of turns, `depth`. `n_convs` conversations begin with it;
    `n_children` openings are one turn longer. Over the node and all below it,
    `n_leaves` are nodes without children, and `saved_bytes` is the text that is
    stored once instead of n_convs times. `ends_sha256` is the digest of the
    conv_ids that end there, ascending and joined by commas.

    A null role or text counts as empty, null turns as no turns. A conversation
    without turns ends at the root. Rows that repeat a conv_id are conversations
    of their own; those without one are left out. No rows give no root.
    Other columns are not read.
    """
    spark = conversations.sparkSession
    text = {k: lambda t, k=k: F.coalesce(t[k], F.lit("")) for k in ("role", "text")}
    digest = F.transform(
        F.coalesce("turns", F.array().cast("array<struct<role:string,text:string>>")),
        lambda t: F.struct(
            F.unhex(F.md5(F.concat(F.length(text["role"](t)).cast("string"), F.lit(":"), text["role"](t), text["text"](t)))).alias("digest"),
            F.octet_length(text["text"](t)).alias("n_bytes"),
        ),
    )
    table = scratch_folder(spark, "conversation-digests")
    conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), digest.alias("turns")).write.parquet(table)
    nodes = spark.read.parquet(table).repartitionByRange("conv_id").sortWithinPartitions("conv_id", "turns").mapInArrow(_build_shards, _NODE)
    same = Window.partitionBy("path")
    merged = nodes.select(
        "*",
        F.min("conv_id").over(same).alias("first_id"),
        F.sum("n").over(same).alias("n_convs"),
        (F.struct("conv_id", "shard") == F.min(F.struct("conv_id", "shard")).over(same)).alias("owned"),
        (F.max("size").over(same) == 1).alias("leaf"),
    )
    shares = merged.repartition("shard").sortWithinPartitions("shard", "place").mapInArrow(_sum_subtrees, _SHARE)
    return shares.repartition("path").sortWithinPartitions("path", "shard").mapInArrow(_add_shards, _RESULT)
