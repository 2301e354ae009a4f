"""A prefix tree of conversations, built as a distributed burst trie.

Conversations that begin with the same turns share a path from the root, so each shared turn needs to be
processed once. A conversation is kept as the digests of its turns. All start in one container; a container
that is too large for one task is burst: its common opening becomes a chain of nodes, and its conversations
are dealt to smaller containers by their next turn. The containers left are sorted and swept into nodes in
one pass each. Sums over subtrees are then carried up through the burst openings.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepath.llm.tables import shuffle_partitions, written

CONTAINER_TURNS = 20_000  # larger containers of several sequences are burst
TURN = 20  # bytes of a turn: the MD5 digest of role and text, and the number of words of the text
WORDS = r"[^\x20\x09-\x0D]+"
NOBODY = hashlib.sha256(b"").hexdigest()
_BUCKET = 1024  # conversation ids joined in one piece before they are hashed
_NODE = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
         "saved_tokens long, ends_sha256 string, above string")
_ARROW = pa.schema([(c.split()[0], pa.string() if c.endswith("string") else pa.int64()) for c in _NODE.split(", ")])


def _batches(rows: Iterable[tuple], schema: pa.Schema, most: int = 10_000) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) >= most:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, batch.num_rows, 1000):
            yield from batch.slice(start, 1000).to_pylist()


def words_of(path: bytes, depth: int) -> int:
    """Words of the text of turn number ``depth``, counted from one; the root has none."""
    return int.from_bytes(path[depth * TURN - 4:depth * TURN]) if depth else 0


def shared_turns(a: bytes, b: bytes, known: int = 0) -> int:
    """Number of first turns that two paths share, at least ``known``."""
    most = min(len(a), len(b)) // TURN
    while known < most and a[known * TURN:(known + 1) * TURN] == b[known * TURN:(known + 1) * TURN]:
        known += 1
    return known


def distinct_paths(turns: DataFrame, everyone: DataFrame | None = None) -> DataFrame:
    """Each distinct sequence of turns once: ``path``, ``n``, the smallest ``conv_id`` and ``ends_sha256``.

    The last is the digest of all ids with this sequence, which a single task reads in order but never holds.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    digest = F.concat(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)),
                      F.lpad(F.hex(F.regexp_count(text, F.lit(WORDS))), 8, "0"))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"),
                        F.struct("turn", role.alias("role"), digest.alias("digest")).alias("turn"))
    if everyone is not None:
        rows = rows.unionByName(everyone.select(F.col("conv_id").cast("long").alias("conv_id")), allowMissingColumns=True)
    path = F.unhex(F.array_join(F.transform(F.array_sort(F.collect_list("turn")), lambda t: t["digest"]), ""))
    pieces = (rows.where("conv_id IS NOT NULL").groupBy("conv_id").agg(path.alias("path"))
              .groupBy(F.md5("path").alias("sequence"), F.floor(F.col("conv_id") / _BUCKET).alias("bucket"))
              .agg(F.sort_array(F.collect_list("conv_id")).alias("ids"), F.first("path").alias("path")))
    schema = pa.schema([("path", pa.binary()), ("n", pa.int64()), ("conv_id", pa.int64()), ("ends_sha256", pa.string())])

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def named() -> Iterator[tuple]:
            last, held = None, None
            for row in _rows(batches):
                ids = ",".join(map(str, row["ids"])).encode()
                if row["sequence"] == last:
                    held[1] += len(row["ids"])
                    held[3].update(b"," + ids)
                    continue
                if held:
                    yield *held[:3], held[3].hexdigest()
                last, held = row["sequence"], [row["path"], len(row["ids"]), row["ids"][0], hashlib.sha256(ids)]
            if held:
                yield *held[:3], held[3].hexdigest()

        yield from _batches(named(), schema)

    parts = shuffle_partitions(turns.sparkSession)
    return (pieces.repartition(parts, "sequence").sortWithinPartitions("sequence", "bucket")
            .mapInArrow(name, "path binary, n long, conv_id long, ends_sha256 string"))


@dataclass
class _Open:
    """A node whose subtree is still being read."""

    words: int
    n: int = 0
    conv_id: int | None = None
    leaves: int = 0
    saved: int = 0
    ends: str = NOBODY
    children: list[list] = field(default_factory=list)


def sweep(rows: Iterable[dict]) -> Iterator[list]:
    """Nodes of all containers, whose paths come in order. A node's children wait for its smallest id.

    Rows have ``container``, ``depth`` (turns that the whole container shares), ``parent``, ``above`` and a
    distinct path. Only the top node of a container gets ``above``.
    """
    stack: list[_Open] = []
    container, last = None, b""

    def close(top: dict) -> Iterator[list]:
        node = stack.pop()
        node.leaves = node.leaves or 1
        node.saved += (node.n - 1) * node.words
        for child in node.children:
            child[2] = node.conv_id
            yield child
        own = [node.conv_id, top["depth"] + len(stack), top["parent"], node.n, len(node.children), node.leaves,
               node.saved, node.ends, None]
        if stack:
            up = stack[-1]
            up.n += node.n
            up.conv_id = node.conv_id if up.conv_id is None else min(up.conv_id, node.conv_id)
            up.leaves += node.leaves
            up.saved += node.saved
            up.children.append(own)
        else:
            own[-1] = top["above"]
            yield own

    for row in rows:
        path, base = row["path"], row["depth"]
        if container is None or row["container"] != container["container"]:
            while stack:
                yield from close(container)
            container, keep = row, 0
        else:
            keep = shared_turns(last, path, base) - base + 1
        while len(stack) > keep:
            yield from close(container)
        stack.extend(_Open(words_of(path, d)) for d in range(base + len(stack), len(path) // TURN + 1))
        end = stack[-1]
        end.n, end.conv_id, end.ends, last = row["n"], row["conv_id"], row["ends_sha256"], path
    while stack:
        yield from close(container)


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds to each large container the number of turns that all its paths share, and cuts ``low`` to them."""
    for batch in batches:
        rows = batch.to_pylist()
        for row in rows:
            row["shared"] = shared_turns(row["low"], row.pop("high"), row["depth"])
            if len(row["low"]) > row["shared"] * TURN:
                row["ends_sha256"] = NOBODY
            row["low"] = row["low"][:row["shared"] * TURN]
        yield pa.RecordBatch.from_pylist(rows, pa.schema(
            [f for f in batch.schema if f.name != "high"] + [pa.field("shared", pa.int64())]))


def _unroll(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The chain of nodes that a burst container's common opening stands for, the deepest first."""
    def nodes() -> Iterator[tuple]:
        for row in _rows(batches):
            saved = row["saved"]
            for depth in range(row["shared"], row["depth"] - 1, -1):
                saved += (row["n"] - 1) * words_of(row["low"], depth)
                deepest, top = depth == row["shared"], depth == row["depth"]
                yield (row["conv_id"], depth, row["parent"] if top else row["conv_id"], row["n"],
                       row["children"] if deepest else 1, row["leaves"], saved,
                       row["ends_sha256"] if deepest else NOBODY, row["above"] if top else None)

    yield from _batches(nodes(), _ARROW)


def conversation_trie(turns: DataFrame, everyone: DataFrame | None = None,
                      container_turns: int = CONTAINER_TURNS) -> DataFrame:
    """One row for every distinct opening of the conversations in ``turns``, the empty one included.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; turns come in order of their number, missing
    numbers first and ties by role and then by a digest of the text. Null role and text count as empty, and
    rows without ``conv_id`` are left out. ``everyone`` may name further conversations that have no turns.
    Columns: ``conv_id``, the smallest conversation that begins so; ``depth``; ``parent_conv_id``, that of
    the opening one turn shorter; ``n_convs`` conversations that begin so; ``n_children``; ``n_leaves`` and
    ``saved_tokens`` over all openings that continue this one, itself included, the latter being words that
    need no second processing; and ``ends_sha256``, the digest of the conversations that end here.

    An empty table gives no rows. A conversation's turn digests, 20 bytes each, must fit into a task.
    """
    live = written(distinct_paths(turns, everyone), "paths").select(
        "*", F.lit("").alias("container"), F.lit(0).cast("long").alias("depth"), F.lit(None).cast("long").alias("parent"),
        F.lit(None).cast("string").alias("above"))
    columns, small, burst = live.columns, [], []
    while True:
        large = live.groupBy("container").agg(
            F.sum(F.octet_length("path") / TURN - F.col("depth") + 1).alias("turns"), F.count("*").alias("sequences"),
            F.min(F.struct("path", "ends_sha256")).alias("first"), F.max("path").alias("high"), F.sum("n").alias("n"),
            F.min("conv_id").alias("conv_id"), *(F.first(c).alias(c) for c in ("depth", "parent", "above")))
        large = large.where((F.col("turns") > container_turns) & (F.col("sequences") > 1)).select(
            "container", "depth", "parent", "above", "n", "conv_id", F.col("first.ends_sha256").alias("ends_sha256"),
            F.col("first.path").alias("low"), "high")
        large = written(large.mapInArrow(_measure, large.drop("high").schema.add("shared", "long")), "burst-containers")
        if large.isEmpty():
            break
        burst.append(large)
        small.append(live.join(large.select("container"), "container", "left_anti").select(*columns))
        opened = large.select("container", "shared", F.col("conv_id").alias("opener"))
        next_path = F.expr(f"substring(path, 1, cast((shared + 1) * {TURN} as int))")
        live = written(live.join(opened, "container").where(F.octet_length("path") > F.col("shared") * TURN).select(
            "path", "n", "conv_id", "ends_sha256", F.md5(next_path).alias("container"), (F.col("shared") + 1).alias("depth"),
            F.col("opener").alias("parent"), F.col("container").alias("above")), "containers")
    small.append(live)
    rest = small[0]
    for more in small[1:]:
        rest = rest.unionByName(more)

    def swept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batches(sweep(_rows(batches)), _ARROW)

    parts = shuffle_partitions(turns.sparkSession)
    nodes = written(rest.repartition(parts, "container").sortWithinPartitions("container", "path")
                    .mapInArrow(swept, _NODE), "nodes")
    # The deepest openings first, as each adds to the one above it.
    for large in reversed(burst):
        below = nodes.where("above IS NOT NULL").groupBy("above").agg(
            F.count("*").alias("children"), F.sum("n_leaves").alias("leaves"), F.sum("saved_tokens").alias("saved"))
        chains = large.join(below.withColumnRenamed("above", "container"), "container")
        nodes = nodes.unionByName(written(chains.mapInArrow(_unroll, _NODE), "opening-nodes"))
    return nodes.drop("above")
