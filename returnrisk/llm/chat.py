"""Formatting reply trees as chat training texts with a loss mask over the assistant's words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from returnrisk.llm.frames import store

START, END = "<|im_start|>", "<|im_end|>\n"
LEARNED_ROLE = "assistant"

# What is replaced inside roles and texts, and by what. Control strings begin with <|,
# a line feed ends the role.
_AMP, _OPEN, _LINE = ("&", "&amp;"), ("<|", "&lt;|"), ("\n", "&#10;")


def escape(text: Column, *more: tuple[str, str]) -> Column:
    """Replace what could be read as a control string; ``unescape`` restores the text exactly."""
    for plain, safe in (_AMP, _OPEN, *more):
        text = F.replace(text, F.lit(plain), F.lit(safe))
    return text


def unescape(text: Column) -> Column:
    for plain, safe in (_LINE, _OPEN, _AMP):
        text = F.replace(text, F.lit(safe), F.lit(plain))
    return text


def reply_chains(conversations: DataFrame) -> DataFrame:
    """Flat conversations (``conv_id``, ``turn``, ``role``, ``text``) as reply trees without branches.

    Each row answers the one before it; rows of one turn follow each other by role and text.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    message = F.row_number().over(order)
    return conversations.select(
        F.struct("conv_id").alias("tree"), message.alias("message"),
        F.when(message > 1, message - 1).alias("reply_to"), "role", "text", F.lit(0.0).alias("score"),
    )


def branch_paths(messages: DataFrame) -> DataFrame:
    """Every root-to-leaf path: ``tree``, ``leaf`` and its messages with their distance ``above`` the leaf.

    Self-joins double the distance in each step: from the links over 1, 2, 4 ...
    messages follow all ancestors, so a tree n messages deep takes log2(n)
    steps. A reply to a missing message starts a path of its own. Messages that
    answer each other in a circle are an error.
    """
    parents = messages.select("tree", F.col("message").alias("up"))
    links = messages.select("tree", "message", F.col("reply_to").alias("up")).join(parents, ["tree", "up"], "left_semi")
    links = store(links.select("tree", "message", "up"), "links")
    answered = links.select("tree", F.col("up").alias("message"))
    leaves = messages.select("tree", "message").join(answered, ["tree", "message"], "left_anti")
    paths = leaves.select("tree", F.col("message").alias("leaf"), "message", F.lit(0).alias("above"))
    step = 1
    # No path is longer than its tree has messages.
    largest = messages.groupBy("tree").count().agg(F.max("count")).first()[0]
    while not links.isEmpty():
        if step >= largest:
            raise ValueError("messages answer each other in a circle")
        further = paths.join(links, ["tree", "message"]).select(
            "tree", "leaf", F.col("up").alias("message"), (F.col("above") + step).alias("above")
        )
        paths = store(paths.unionByName(further), "paths")
        onward = links.select("tree", F.col("message").alias("up"), F.col("up").alias("_next"))
        links = links.join(onward, ["tree", "up"]).select("tree", "message", F.col("_next").alias("up"))
        links = store(links, "links")
        step *= 2
    return paths


def format_branches(messages: DataFrame, branches: int | None = None) -> DataFrame:
    """Each tree's best branches as one training text each.

    ``messages`` has ``tree``, ``message``, ``reply_to``, ``role``, ``text`` and
    ``score``. Branches rank by mean score, then by leaf; ``branches`` keeps
    that many per tree, by default all. Returns ``tree``, ``rank`` (from 1),
    ``formatted`` and ``loss``: the spans (``start``, ``end`` in code points) of
    the assistant texts in ``formatted``. Null roles and texts are empty; empty
    assistant texts have no span.
    """
    told = messages.select(
        "tree", "message", "score", (F.col("role") == LEARNED_ROLE).alias("learned"),
        escape(F.coalesce("role", F.lit("")), _LINE).alias("role"), escape(F.coalesce("text", F.lit(""))).alias("text"),
    )
    paths = branch_paths(messages)
    ranks = paths.join(messages.select("tree", "message", "score"), ["tree", "message"]).groupBy("tree", "leaf")
    best = Window.partitionBy("tree").orderBy(F.desc("score"), "leaf")
    ranks = ranks.agg(F.avg("score").alias("score")).select("tree", "leaf", F.row_number().over(best).alias("rank"))
    if branches is not None:
        ranks = ranks.where(F.col("rank") <= branches)

    head = F.concat(F.lit(START), "role", F.lit("\n"))
    turns = paths.join(told, ["tree", "message"]).join(ranks, ["tree", "leaf"])
    turns = turns.withColumn("_turn", F.concat(head, "text", F.lit(END)))
    so_far = Window.partitionBy("tree", "leaf").orderBy(F.desc("above"))
    end = F.sum(F.length("_turn")).over(so_far) - len(END)
    turns = turns.withColumns({"_end": end, "_start": end - F.length("text")})
    span = F.when(F.col("learned") & (F.col("text") != ""), F.struct(F.col("_start").alias("start"), F.col("_end").alias("end")))
    collected = turns.groupBy("tree", "rank").agg(
        F.sort_array(F.collect_list(F.struct((-F.col("above")).alias("at"), "_turn"))).alias("_turns"),
        F.sort_array(F.collect_list(span)).alias("loss"),
    )
    return collected.select("tree", "rank", F.array_join("_turns._turn", "").alias("formatted"), "loss")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text as an array of ``role`` and ``text``, exactly as they went in."""
    parts = F.split(formatted, END.replace("|", r"\|"))
    role_end = lambda part: F.instr(part, "\n")
    turn = lambda part: F.struct(
        unescape(F.substring(part, F.lit(len(START) + 1), role_end(part) - len(START) - 1)).alias("role"),
        unescape(F.substring(part, role_end(part) + 1, F.length(part))).alias("text"),
    )
    return F.transform(F.slice(parts, 1, F.size(parts) - 1), turn)


def read_learned(formatted: Column, loss: Column) -> Column:
    """The texts under the loss mask, joined."""
    text = lambda span: unescape(F.substring(formatted, (span["start"] + 1).cast("int"), (span["end"] - span["start"]).cast("int")))
    return F.array_join(F.transform(loss, text), "")
