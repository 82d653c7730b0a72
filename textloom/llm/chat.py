"""Format reply trees as chat transcripts for training.

Every message names the message that it answers. At each branching the
best-scored replies are kept. Joining the messages with themselves doubles
the distance that they see towards the root, so all root-to-leaf paths are
known after log2(depth) joins. Each path becomes one conversation with turn
marks, and with the spans of assistant text that carry the training loss.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textloom.session import materialize

START, END = "<|im_start|>", "<|im_end|>"
LEARNT_ROLE = "assistant"


def escape(text: Column) -> Column:
    r"""Put one more backslash into every ``<|``, ``<\|``, ``<\\|`` ..., so that none of them reads as a mark."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def escape_role(role: Column) -> Column:
    """A role stands on one line, so its line ends are escaped as well."""
    return escape(F.replace(F.replace(role, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n")))


def unescape_role(role: Column) -> Column:
    whole = F.replace(unescape(role), F.lit("\\\\"), F.lit("\\\0"))
    return F.replace(F.replace(whole, F.lit("\\n"), F.lit("\n")), F.lit("\\\0"), F.lit("\\"))


def reply_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """``tree``, ``leaf``, ``node``, ``above`` (steps from the leaf) for every root-to-leaf path that is kept.

    ``messages`` has ``tree``, ``node``, ``parent`` and ``score``; node ids
    are unique in a tree and not null. Only the ``branches`` best replies to
    each message are followed: highest score first, null last, then the
    smallest id. A message whose parent is null or missing starts a tree.
    Messages in a circle have no leaf and no path.
    """
    nodes = messages.select("tree", "node", "parent", "score")
    known = nodes.select(F.col("tree").alias("t"), F.col("node").alias("n"))
    rooted = nodes.join(known, nodes.tree.eqNullSafe(known.t) & (nodes.parent == known.n), "left").select("tree", "node", F.col("n").alias("up"), "score")
    best = Window.partitionBy("tree", "up").orderBy(F.col("score").desc_nulls_last(), "node")
    kept = materialize(rooted.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= branches).select("tree", "node", "up"), "reply_links")

    # jumps[k] leads from each message to the one 2**k steps above it.
    jumps, limit = [kept.filter("up is not null")], max(1, kept.groupBy("tree").count().agg(F.max("count")).first()[0] or 1)
    while 1 << len(jumps) < limit:
        last = jumps[-1]
        upper = last.select(F.col("tree").alias("t"), F.col("node").alias("n"), F.col("up").alias("top"))
        jumps.append(materialize(last.join(upper, last.tree.eqNullSafe(upper.t) & (last.up == upper.n)).select("tree", "node", F.col("top").alias("up")), "reply_links"))

    answered = jumps[0].select(F.col("tree").alias("t"), F.col("up").alias("n")).distinct()
    leaves = kept.join(answered, kept.tree.eqNullSafe(answered.t) & (kept.node == answered.n), "left_anti")
    paths = leaves.select("tree", F.col("node").alias("leaf"), "node", F.lit(0).alias("above"))
    for k in range(len(jumps) - 1, -1, -1):
        upper = jumps[k].select(F.col("tree").alias("t"), F.col("node").alias("n"), "up")
        here, there = F.struct("node", "above"), F.struct(F.col("up").alias("node"), (F.col("above") + (1 << k)).alias("above"))
        both = F.when(F.col("up").isNull(), F.array(here)).otherwise(F.array(here, there))
        paths = paths.join(upper, paths.tree.eqNullSafe(upper.t) & (paths.node == upper.n), "left").select("tree", "leaf", F.inline(both))
    # A path that runs into a reply left out above ends there, and is left out too.
    paths = materialize(paths, "reply_paths")
    known = kept.select(F.col("tree").alias("t"), F.col("node").alias("n"))
    broken = paths.join(known, paths.tree.eqNullSafe(known.t) & (paths.node == known.n), "left_anti").select(F.col("tree").alias("t"), F.col("leaf").alias("l")).distinct()
    return paths.join(broken, paths.tree.eqNullSafe(broken.t) & (paths.leaf == broken.l), "left_anti")


def format_reply_trees(messages: DataFrame, branches: int = 1) -> DataFrame:
    """One conversation for every path that is kept: ``tree``, ``leaf``, ``formatted``, ``loss_spans``.

    ``messages`` has ``tree``, ``node``, ``parent``, ``score``, ``role`` and
    ``text``. ``loss_spans`` lists the start and length, in characters of
    ``formatted``, of each assistant text. Null roles and texts are empty.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    head = F.concat(F.lit(START), escape_role(role), F.lit("\n"))
    turns = messages.select(
        F.col("tree").alias("t"), F.col("node").alias("n"), (role == LEARNT_ROLE).alias("learnt"), F.char_length(head).alias("head"), F.concat(head, escape(text), F.lit(END + "\n")).alias("turn")
    )
    paths = reply_paths(messages, branches)
    told = paths.join(turns, paths.tree.eqNullSafe(turns.t) & (paths.node == turns.n))
    before = Window.partitionBy("tree", "leaf").orderBy(F.col("above").desc()).rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.char_length("turn")).over(before), F.lit(0)) + F.col("head")
    length = F.char_length("turn") - F.col("head") - len(END) - 1
    placed = told.select("tree", "leaf", F.struct((-F.col("above")).alias("at"), "turn", "learnt", start.alias("start"), length.cast("long").alias("length")).alias("turn"))
    whole = placed.groupBy("tree", "leaf").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    learnt = F.transform(F.filter("turns", lambda x: x.learnt), lambda x: F.struct(x.start.alias("start"), x.length.alias("length")))
    return whole.select("tree", "leaf", F.array_join(F.transform("turns", lambda x: x.turn), "").alias("formatted"), learnt.alias("loss_spans"))


def as_reply_trees(conversations: DataFrame) -> DataFrame:
    """Messages of plain conversations (``conv_id``, ``turn``, ``role``, ``text``), where each turn answers the one before.

    Rows of equal turn follow each other by role and text; a null turn
    comes first.
    """
    node = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text"))
    numbered = conversations.select(F.col("conv_id").alias("tree"), node.alias("node"), "role", "text")
    return numbered.withColumn("parent", F.nullif(F.col("node") - 1, F.lit(0))).withColumn("score", F.lit(None).cast("double"))


def read_turns(formatted: str = "formatted") -> Column:
    """The (role, text) pairs of a formatted conversation."""
    parts = F.filter(F.split(formatted, r"<\|im_start\|>"), lambda t: t != "")
    role = lambda t: F.substring_index(t, "\n", 1)
    body = lambda t: F.substring(t, F.char_length(role(t)) + 2, F.char_length(t) - F.char_length(role(t)) - 2 - len(END))
    return F.transform(parts, lambda t: F.struct(unescape_role(role(t)).alias("role"), unescape(body(t)).alias("text")))


def read_learnt(formatted: str = "formatted", spans: str = "loss_spans") -> Column:
    """All text under the loss mask, unescaped."""
    text = F.transform(spans, lambda s: unescape(F.substring(F.col(formatted), (s.start + 1).cast("int"), s.length.cast("int"))))
    return F.array_join(text, "")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format all conversations and read back turns and learnt text, as digests that show that nothing got lost."""
    whole = format_reply_trees(as_reply_trees(conversations)).withColumn("turns", read_turns()).withColumn("learnt", read_learnt())
    told = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return whole.select(
        F.col("tree").alias("conv_id"),
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(told, 256).alias("turns_sha256"),
        F.char_length("learnt").cast("long").alias("loss_chars"),
        F.sha2("learnt", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
