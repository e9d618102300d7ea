"""Conversations from reply trees, formatted for training.

Messages point at the message they answer. Joining the reply table with itself
doubles the reach of every step, so a branch of n messages is complete after
log2(n) joins. Branches are ranked by their score, and each chosen path from
the root to a leaf becomes one formatted conversation.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starlens.llm.batches import map_frames
from starlens.session import cut_lineage

# A turn is written as <turn ROLE>TEXT</turn> and a line end. In texts and
# roles a backslash quotes the character after it, and one is put into every
# "<turn" and "</turn", so neither can be mistaken for markup.
_MARK = re.compile(r"<(?=/?turn)")
_QUOTED = re.compile(r"\\(.)", re.S)
_TURN = re.compile(r"<turn ((?:[^\\>]|\\.)*+)>(.*?)</turn>\n", re.S)

LEARNED_ROLE = "assistant"
MOST_DOUBLINGS = 40


def escape(text: str) -> str:
    return _MARK.sub(r"<\\", text.replace("\\", "\\\\"))


def unescape(text: str) -> str:
    return _QUOTED.sub(r"\1", text)


def format_turns(turns: Sequence[tuple[str | None, str | None]]) -> tuple[str, list[tuple[int, int]]]:
    """The formatted conversation and its loss mask: (start, end) of every
    text that the model learns to write. Null roles and texts count as empty."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head = f"<turn {escape(role or '').replace('>', chr(92) + '>')}>"
        body = escape(text or "")
        if role == LEARNED_ROLE:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, "</turn>\n"]
        at += len(head) + len(body) + len("</turn>\n")
    return "".join(parts), spans


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a formatted conversation."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def branches(messages: DataFrame, keep: int | None = None) -> DataFrame:
    """(tree, leaf, depth, node) for each message on a chosen path; depth
    counts from the leaf.

    ``messages`` has tree, node, parent and score, with node unique in its
    tree. A message whose parent is null or unknown is a root. Per root, the
    ``keep`` branches of the highest mean score are chosen (all if None); of
    equal ones, the one with the lower leaf. Replies that form a circle are an
    error.
    """
    known = messages.select("tree", F.col("node").alias("up"))
    step = cut_lineage(messages.select("tree", "node", F.col("parent").alias("up"))
                       .join(known, ["tree", "up"], "left_semi"))
    leaves = messages.select("tree", "node").join(
        step.select("tree", F.col("up").alias("node")), ["tree", "node"], "left_anti")
    path = leaves.select("tree", F.col("node").alias("leaf"), F.lit(0).cast("long").alias("depth"), "node")
    reach = 1
    for _ in range(MOST_DOUBLINGS):
        if step.isEmpty():
            break
        further = (path.join(step, ["tree", "node"])
                   .select("tree", "leaf", (F.col("depth") + reach).alias("depth"), F.col("up").alias("node")))
        path = cut_lineage(path.unionByName(further))
        onward = step.select("tree", F.col("node").alias("up"), F.col("up").alias("top"))
        step = cut_lineage(step.join(onward, ["tree", "up"]).select("tree", "node", F.col("top").alias("up")))
        reach *= 2
    else:
        raise ValueError("replies form a circle")
    if keep is None:
        return path
    scores = (path.join(messages.select("tree", "node", "score"), ["tree", "node"])
              .groupBy("tree", "leaf")
              .agg(F.avg("score").alias("score"), F.max_by("node", "depth").alias("root")))
    best = Window.partitionBy("tree", "root").orderBy(F.desc_nulls_last("score"), "leaf")
    chosen = scores.withColumn("place", F.row_number().over(best)).where(F.col("place") <= keep)
    return path.join(chosen.select("tree", "leaf"), ["tree", "leaf"], "left_semi")


def format_branches(messages: DataFrame, keep: int | None = None) -> DataFrame:
    """(tree, leaf, text, loss) of each chosen branch of ``messages``, which
    also has role and text; loss holds the mask's (start, end) spans."""
    rows = (branches(messages, keep)
            .join(messages.select("tree", "node", "role", "text"), ["tree", "node"])
            .groupBy("tree", "leaf")
            .agg(F.sort_array(F.collect_list(F.struct("depth", "role", "text")), asc=False).alias("turns")))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            done = [format_turns([(t["role"], t["text"]) for t in turns]) for turns in pdf["turns"]]
            yield pdf[["tree", "leaf"]].assign(
                text=[text for text, _ in done],
                loss=[[{"start": a, "end": b} for a, b in spans] for _, spans in done])
    return map_frames(rows, run, f"tree {rows.schema['tree'].dataType.simpleString()}, leaf long, text string, "
                                 "loss array<struct<start:long,end:long>>")


def format_conversations(turns: DataFrame, keep: int = 1) -> DataFrame:
    """(conv_id, text, loss) from rows of conv_id, turn, role and text.

    Each row answers the one before it in order of turn; rows of one turn
    follow each other by role and text, and repeated rows all stay. Null texts
    count as empty. Rows without a conv_id are one conversation. An empty table
    gives no conversation.
    """
    # As text, a missing id has a value of its own that joins can match.
    tree = F.coalesce(F.col("conv_id").cast("long").cast("string"), F.lit(""))
    order = Window.partitionBy("tree").orderBy("turn", "role", "text")
    messages = (turns.select(tree.alias("tree"), "turn",
                             F.col("role").cast("string").alias("role"), F.col("text").cast("string").alias("text"))
                .withColumn("node", F.row_number().over(order).cast("long"))
                .select("tree", "node", F.when(F.col("node") > 1, F.col("node") - 1).alias("parent"),
                        F.lit(0.0).alias("score"), "role", "text"))
    return (format_branches(cut_lineage(messages), keep)
            .select(F.nullif("tree", F.lit("")).cast("long").alias("conv_id"), "text", "loss"))


def digest_conversations(formatted: DataFrame) -> DataFrame:
    """Counts and checksums of formatted conversations, read back from their
    text and loss mask."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sha = lambda text: hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest()
        for pdf in batches:
            rows = []
            for conv_id, text, loss in zip(pdf["conv_id"], pdf["text"], pdf["loss"]):
                turns = read_turns(text)
                learned = "".join(unescape(text[s["start"]:s["end"]]) for s in loss)
                rows.append((conv_id, len(turns), sha("".join(f"{r}\n{t}\n" for r, t in turns)),
                             len(learned), sha(learned), len(text)))
            yield pd.DataFrame(rows, columns=["conv_id", "n_turns", "turns_sha256", "loss_chars",
                                              "loss_sha256", "formatted_chars"])
    return map_frames(formatted, run, "conv_id long, n_turns long, turns_sha256 string, "
                                      "loss_chars long, loss_sha256 string, formatted_chars long")
