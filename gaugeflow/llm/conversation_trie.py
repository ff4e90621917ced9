"""The prefix trie of many conversations: which openings they share, and how much text that saves.

It is built as a burst trie. Conversations start in containers of suffixes. A
container that is too large is burst: its prefix becomes a *head*, and each next
turn gets a container of its own. So no container, and no task, holds more than
about :data:`CONTAINER_TURNS` turns, however many conversations begin alike or
however long they stay so. Shards of containers are then sorted and swept once,
which gives their nodes. The few heads are put together from their containers.

Which prefixes burst follows from the number of turns below each, and these are
counted for all prefixes at once instead of one burst after another.

A turn is known by a 128-bit hash of all turns up to it, so equal hashes mean
equal prefixes. Equal conversations are swept as one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.llm.common import staged

CONTAINER_TURNS = 200_000
#: Heads that are sent to every task; more are joined by a shuffle.
MOST_BROADCAST = 500_000
ROWS_AT_A_TIME = 256
ROOT = b""
_NODE = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
    "saved_bytes long, ends_sha256 string"
)
_COLUMNS = [field.split()[0] for field in _NODE.split(", ")]
_NO_ENDS = hashlib.sha256(b"").hexdigest()


def _hashed_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per conversation, the hash of each of its prefixes and the size of each text."""
    for batch in batches:
        for start in range(0, len(batch), ROWS_AT_A_TIME):
            rows = batch.slice(start, ROWS_AT_A_TIME)
            turns = rows["turns"].flatten()
            # A null turn has neither role nor text.
            said = zip(turns.field("role").to_pylist(), turns.field("text").to_pylist(), turns.is_valid().to_pylist())
            paths, sizes = [], []
            for length in pc.fill_null(pc.list_value_length(rows["turns"]), 0).to_pylist():
                path, bytes_, before = [], [], ROOT
                for _ in range(length):
                    role, text, valid = next(said)
                    role = (role if valid and role else "").encode()
                    text = (text if valid and text else "").encode()
                    before = hashlib.blake2b(b"%b%d:%b%b" % (before, len(role), role, text), digest_size=16).digest()
                    path.append(before)
                    bytes_.append(len(text))
                paths.append(path)
                sizes.append(bytes_)
            columns = [rows["conv_id"], pa.array(paths, pa.list_(pa.binary())), pa.array(sizes, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, names=["conv_id", "path", "sizes"])


def _digests_of_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest per end from its blocks of ids, which arrive in order."""
    end, digest = None, None
    for batch in batches:
        ends, digests = [], []
        for next_end, ids in zip(batch["end"].to_pylist(), batch["ids"].to_pylist()):
            if next_end == end:
                digest.update(b"," + ids.encode())
                continue
            if digest is not None:
                ends.append(end)
                digests.append(digest.hexdigest())
            end, digest = next_end, hashlib.sha256(ids.encode())
        yield pa.RecordBatch.from_arrays([pa.array(ends, pa.binary()), pa.array(digests, pa.string())], names=["end", "digest"])
    if digest is not None:
        yield pa.RecordBatch.from_arrays([pa.array([end], pa.binary()), pa.array([digest.hexdigest()])], names=["end", "digest"])


def _digests(paths: DataFrame) -> DataFrame:
    """SHA-256 of the ascending, comma-joined ids of the conversations with each end.

    Ids are joined in blocks before they meet, and the blocks are hashed as they
    pass, so an end with very many conversations needs no more memory than others.
    """
    blocks = paths.groupBy("end", F.shiftright("conv_id", 16).alias("block")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")
    )
    ordered = blocks.repartition("end").sortWithinPartitions("end", "block")
    return ordered.mapInArrow(_digests_of_ends, "end binary, digest string")


def _sweep(table: pa.Table) -> pa.Table:
    """Nodes of the containers in a shard, from their conversations in sorted order."""
    conv, depth, parent, n, children, leaves, saved, ends, above, lines, size = ([] for _ in range(11))
    open_, ids = [], []

    def close(keep: int) -> None:
        while len(open_) > keep:
            node = open_.pop()
            ids.pop()
            leaves[node] = leaves[node] or 1
            saved[node] += (n[node] - 1) * size[node]
            up = parent[node]
            if up >= 0:
                conv[up] = min(conv[up], conv[node])
                n[up] += n[node]
                children[up] += 1
                leaves[up] += leaves[node]
                saved[up] += saved[node]

    names = ("path", "sizes", "n", "least", "digest", "n_heads", "head_conv")
    for path, sizes, count, least, digest, n_heads, head_conv in sorted(
        zip(*(table[name].to_pylist() for name in names)), key=lambda row: row[0]
    ):
        first = n_heads - 1  # the root is a head, but not in the path
        keep = 0
        while keep < len(ids) and first + keep < len(path) and ids[keep] == path[first + keep]:
            keep += 1
        close(keep)
        for place in range(first + keep, len(path)):
            parent.append(open_[-1] if open_ else -1)
            above.append(head_conv)
            lines.append(None if open_ else [ROOT, *path[:first]])
            open_.append(len(conv))
            ids.append(path[place])
            conv.append(least)
            depth.append(place + 1)
            size.append(sizes[place])
            ends.append(_NO_ENDS)
            for column in (n, children, leaves, saved):
                column.append(0)
        node = open_[-1]
        conv[node] = min(conv[node], least)
        n[node] += count
        ends[node] = digest
    close(0)
    parents = [conv[up] if up >= 0 else head for up, head in zip(parent, above)]
    columns = [pa.array(c, pa.int64()) for c in (conv, depth, parents, n, children, leaves, saved)]
    return pa.table([*columns, pa.array(ends, pa.string()), pa.array(lines, pa.list_(pa.binary()))], names=[*_COLUMNS, "line"])


def _head_nodes(heads: DataFrame, tops: DataFrame) -> DataFrame:
    """Nodes of the burst prefixes, from those of the containers right below them.

    ``line`` holds the heads above a container, from the root down.
    """
    below = tops.select("n_leaves", "saved_bytes", "line", F.posexplode("line").alias("depth", "node"))
    direct = F.count_if(F.col("depth") == F.size("line") - 1)
    gathered = below.groupBy("node").agg(
        F.sum("n_leaves").alias("n_leaves"),
        F.sum("saved_bytes").alias("below"),
        direct.alias("n_tops"),
        F.any_value(F.slice("line", F.lit(1), F.col("depth") + 1)).alias("line"),
    )
    known = heads.join(gathered, "node", "left").withColumn("line", F.coalesce("line", F.array(F.lit(ROOT))))
    known = known.withColumn("own", (F.col("n_convs") - 1) * F.col("bytes")).withColumn(
        "parent", F.when(F.size("line") > 1, F.element_at("line", F.greatest(F.size("line") - 1, F.lit(1))))
    )
    own = known.select("own", F.explode("line").alias("node")).groupBy("node").agg(F.sum("own").alias("own_below"))
    child_heads = known.groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_child_heads"))
    parents = heads.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (
        known.join(own, "node")
        .join(child_heads, "node", "left")
        .join(parents, "parent", "left")
        .select(
            "conv_id",
            F.col("depth").cast("long").alias("depth"),
            "parent_conv_id",
            "n_convs",
            (F.coalesce("n_tops", F.lit(0)) + F.coalesce("n_child_heads", F.lit(0))).alias("n_children"),
            F.coalesce("n_leaves", F.lit(1)).alias("n_leaves"),
            (F.coalesce("below", F.lit(0)) + F.col("own_below")).alias("saved_bytes"),
            F.coalesce("digest", F.lit(_NO_ENDS)).alias("ends_sha256"),
        )
    )


def shared_prefixes(conversations: DataFrame, container_turns: int = CONTAINER_TURNS) -> DataFrame:
    """The nodes of the trie: every distinct opening of the conversations, the empty one included.

    ``conversations`` has a whole number ``conv_id`` and ``turns``, an array of
    ``role`` and ``text``. Null roles and texts are empty; null ``turns`` are
    none; rows without an id take no part. Rows with one id are several
    conversations. A node is known by its depth and its smallest conversation:

    * ``conv_id``, ``depth``, and ``parent_conv_id``, null for the root;
    * ``n_convs``: conversations that start so; ``ends_sha256``: digest of the ids of those that end there;
    * ``n_children``; ``n_leaves``: childless nodes at or below it;
    * ``saved_bytes``: text at or below it that need not be stored or computed again.

    No conversations give no rows.
    """
    rows = conversations.where(F.col("conv_id").isNotNull()).select(F.col("conv_id").cast("long").alias("conv_id"), "turns")
    paths = rows.mapInArrow(_hashed_paths, "conv_id long, path array<binary>, sizes array<long>")
    end = F.coalesce(F.try_element_at("path", F.lit(-1)), F.lit(ROOT))
    paths = staged(paths.withColumn("end", end), "conversation-paths")
    whole = F.any_value(F.struct("path", "sizes"))
    sequences = paths.groupBy("end").agg(F.count(F.lit(1)).alias("n"), F.min("conv_id").alias("least"), whole.alias("w"))
    sequences = sequences.select("end", "n", "least", "w.*").join(_digests(paths), "end")
    sequences = staged(sequences, "conversation-sequences")

    root = F.array(F.struct(F.lit(ROOT).alias("path"), F.lit(0).cast("long").alias("sizes")))
    steps = sequences.select(
        "end", "n", "least", "digest", F.size("path").alias("length"),
        F.posexplode(F.concat(root, F.arrays_zip("path", "sizes"))).alias("depth", "at"),
    ).select("*", F.col("at.path").alias("node"), F.col("at.sizes").alias("bytes"))
    prefixes = steps.groupBy("node").agg(
        F.sum(F.col("length") - F.col("depth")).alias("turns_below"),
        F.min("depth").alias("depth"),
        F.min("bytes").alias("bytes"),
        F.sum("n").alias("n_convs"),
        F.min("least").alias("conv_id"),
        F.max(F.when(F.col("end") == F.col("node"), F.col("digest"))).alias("digest"),
    )
    heads = staged(prefixes.where((F.col("turns_below") > container_turns) | (F.col("depth") == 0)), "conversation-heads")
    n_heads, turns = heads.agg(F.count(F.lit(1)), F.max("turns_below")).first()

    named = heads.select("node", F.col("conv_id").alias("head_conv"))
    named = F.broadcast(named) if n_heads <= MOST_BROADCAST else named
    reached = steps.select("end", "depth", "node").join(named, "node").groupBy("end").agg(
        F.count(F.lit(1)).alias("n_heads"), F.max_by("head_conv", "depth").alias("head_conv")
    )
    # Those that end at a head have no suffix left, and are counted with the head.
    suffixes = sequences.join(reached, "end").where(F.size("path") >= F.col("n_heads"))
    n_shards = max(1, -(-(turns or 0) // container_turns))
    top = F.element_at("path", F.col("n_heads").cast("int"))
    nodes = (
        suffixes.withColumn("shard", F.pmod(F.xxhash64(top), F.lit(n_shards)))
        .groupBy("shard")
        .applyInArrow(_sweep, f"{_NODE}, line array<binary>")
    )
    nodes = staged(nodes, "conversation-nodes")
    return nodes.drop("line").unionByName(_head_nodes(heads, nodes.where(F.col("line").isNotNull())))
