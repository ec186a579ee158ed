"""Conversations as training tokens in a prefix tree: turns that conversations share come once.

Every turn is written as ``<|im_start|>role``, a line end, the text, ``<|im_end|>`` and a line end.  Control
strings inside roles and texts get a backslash (``<|`` becomes ``<\\|``, ``<\\|`` becomes ``<\\\\|``), so that no text can
open or close a turn and reading back restores it.  Line ends in roles are escaped too.

A turn is a node of the tree, named by a digest of all turns up to it.  It belongs to the smallest
conversation that passes through it, so each conversation owns the last part of its path, its segment.
Segments are laid out depth first in one token stream.  A conversation sees its own segment and the
beginnings of those of its ancestors; these are its attention intervals, and its positions count on from
them.  Assistant texts carry the loss.

Rows are ordered by turn (nulls first), then role and text; repeated rows are turns of their own.  Null roles and
texts count as empty.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import md5

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..session import materialize
from .bpe import read_vocabulary, worker_bpe

START, END = "<|im_start|>", "<|im_end|>"
TURN = re.compile(re.escape(START) + r"(.*?)\n(.*?)" + re.escape(END) + r"\n", re.S)


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def escape_role(role: str) -> str:
    return escape(role).replace("%", "%25").replace("\n", "%0A")


def unescape_role(role: str) -> str:
    return unescape(role.replace("%0A", "\n").replace("%25", "%"))


def path_nodes(conversations: DataFrame) -> DataFrame:
    """Each turn with its depth and the digest of all turns up to it; one conversation streams through one task."""

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, depth, so_far = None, 0, md5()
        for batch in batches:
            nodes, depths = [], []
            for conv_id, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if conv_id != current:
                    current, depth, so_far = conv_id, 0, md5()
                role, text, depth = role.encode(), text.encode(), depth + 1
                so_far.update(b"%d %d " % (len(role), len(text)) + role + text)
                nodes.append(so_far.hexdigest())
                depths.append(depth)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(depths, pa.int32()), pa.array(nodes, pa.string())], names=["conv_id", "role", "text", "depth", "node"])

    blank = F.lit("")
    rows = conversations.select(F.col("conv_id").cast("long"), F.col("turn").alias("turn"), F.coalesce("role", blank).alias("role"), F.coalesce("text", blank).alias("text"))
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").select("conv_id", "role", "text")
    return ordered.mapInArrow(chain, "conv_id long, role string, text string, depth int, node string")


def node_tokens(nodes: DataFrame, vocabulary: str) -> DataFrame:
    """Token ids of each node's turn, and which of them carry the loss."""
    shared = nodes.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary))

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = worker_bpe(shared.value)
        for batch in batches:
            columns: list[list] = [[], [], [], []]
            for role, text in zip(batch.column(3).to_pylist(), batch.column(4).to_pylist()):
                head, body, tail = (bpe.encode(t) for t in (f"{START}{escape_role(role)}\n", escape(text), f"{END}\n"))
                first = len(head) // 4
                last = first + len(body) // 4 if role == "assistant" else first
                for column, value in zip(columns, (head + body + tail, (len(head) + len(body) + len(tail)) // 4, first, last)):
                    column.append(value)
            kinds = (pa.binary(), pa.int64(), pa.int32(), pa.int32())
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], *[pa.array(c, k) for c, k in zip(columns, kinds)]], names=["node", "owner", "depth", "ids", "n", "loss_first", "loss_end"])

    return nodes.select("node", "owner", "depth", "role", "text").mapInArrow(code, "node string, owner long, depth int, ids binary, n long, loss_first int, loss_end int")


def stream_starts(segments: DataFrame) -> DataFrame:
    """First token of each segment in the depth-first stream, from sorted partitions and their totals."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start = TaskContext.get().partitionId(), 0
        for batch in batches:
            starts = []
            for n in batch.column(1).to_pylist():
                starts.append(start)
                start += n
            yield pa.RecordBatch.from_arrays([pa.array([part] * len(starts), pa.int32()), *batch.columns, pa.array(starts, pa.int64())], names=["part", "owner", "own", "start"])

    ordered = segments.repartitionByRange("key").sortWithinPartitions("key").select("owner", "own")
    placed = materialize(ordered.mapInArrow(place, "part int, owner long, own long, start long"), "chat-order")
    totals = placed.groupBy("part").agg(F.sum("own").alias("total"))  # one row for each partition
    before = totals.select("part", (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("before"))
    return placed.join(F.broadcast(before), "part").select("owner", (F.col("start") + F.col("before")).alias("start"))


def chat_tokens(conversations: DataFrame, vocabulary: str) -> DataFrame:
    """One row per conversation of ``conversations`` (``conv_id``, ``turn``, ``role``, ``text``).

    ``turns`` holds the tokens of its own segment by turn, with the range under the loss; ``start`` is their
    place in the stream (without own turns, that of the last segment it sees) and ``position`` that of their first
    token in the conversation.  ``attention`` lists,
    in order, the stream ranges it sees, each with its ``owner`` and the ``depth`` it is seen up to.
    """
    paths = materialize(path_nodes(conversations), "chat-paths")
    merged = paths.groupBy("node").agg(F.min("conv_id").alias("owner"), *[F.min(c).alias(c) for c in ("depth", "role", "text")])
    nodes = materialize(node_tokens(merged, vocabulary), "chat-nodes")
    pieces = paths.select("conv_id", "node", "depth").join(nodes.select("node", "owner", "n"), "node").groupBy("conv_id", "owner").agg(
        F.min("depth").alias("first_depth"), F.max("depth").alias("depth"), F.sum("n").alias("n")
    )
    pieces = materialize(pieces, "chat-pieces")
    # Depth first: branches that leave a segment late come before those that leave it early.
    step = F.struct("first_depth", (-F.col("first_depth")).alias("late"), "owner")
    keys = pieces.groupBy("conv_id").agg(
        F.transform(F.sort_array(F.collect_list(step)), lambda s: F.struct(s["late"], s["owner"])).alias("key"),
        F.sum(F.when(F.col("owner") == F.col("conv_id"), F.col("n")).otherwise(0)).alias("own"),
    )
    # Only owners of a segment have a place of their own, so copies of a conversation don't meet at one key.
    starts = stream_starts(keys.where("own > 0").withColumnRenamed("conv_id", "owner"))
    seen = pieces.join(starts, "owner").groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("first_depth", "owner", "depth", "start", (F.col("start") + F.col("n")).alias("end")))).alias("attention"),
        F.sum(F.when(F.col("owner") == F.col("conv_id"), 0).otherwise(F.col("n"))).alias("position"),
    )
    turns = nodes.groupBy(F.col("owner").alias("conv_id")).agg(F.sort_array(F.collect_list(F.struct("depth", "ids", "loss_first", "loss_end"))).alias("turns"))
    return seen.withColumn("start", F.element_at("attention", -1)["start"]).join(turns, "conv_id", "left")


def read_back(tokens: DataFrame, vocabulary: str) -> DataFrame:
    """Each conversation as its tokens show it, following its attention intervals.

    Returns ``conv_id``, ``formatted`` (the whole marked text), ``turns`` (role and text, unescaped) and ``loss``
    (the texts under the loss, unescaped).
    """
    shared = tokens.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary))
    seen = tokens.select("conv_id", F.explode("attention").alias("a")).select("conv_id", "a.owner", "a.depth")
    own = tokens.where("turns is not null").select(F.col("conv_id").alias("owner"), "turns")
    parts = seen.join(own, "owner").select("conv_id", F.filter("turns", lambda t: t["depth"] <= F.col("depth")).alias("turns"))
    whole = parts.groupBy("conv_id").agg(F.sort_array(F.flatten(F.collect_list("turns"))).alias("turns"))
    kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = worker_bpe(shared.value)
        for batch in batches:
            texts, turns, losses = [], [], []
            for row in batch.column(1).to_pylist():
                ids = [memoryview(t["ids"]).cast("I").tolist() for t in row]
                texts.append(bpe.decode([i for turn in ids for i in turn]))
                turns.append([{"role": unescape_role(role), "text": unescape(text)} for role, text in TURN.findall(texts[-1])])
                losses.append([unescape(bpe.decode(i[t["loss_first"] : t["loss_end"]])) for i, t in zip(ids, row) if t["loss_end"] > t["loss_first"]])
            columns = [pa.array(texts, pa.string()), pa.array(turns, kind), pa.array(losses, pa.list_(pa.string()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["conv_id", "formatted", "turns", "loss"])

    return whole.mapInArrow(decode, "conv_id long, formatted string, turns array<struct<role:string,text:string>>, loss array<string>")


def digests(read: DataFrame) -> DataFrame:
    """Counts and digests of what :func:`read_back` returns, one row per conversation."""
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    loss = F.array_join("loss", "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines.cast("binary"), 256).alias("turns_sha256"),
        F.char_length(loss).cast("long").alias("loss_chars"),
        F.sha2(loss.cast("binary"), 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
