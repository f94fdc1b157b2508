"""Reply trees formatted as training conversations, with DataFrame functions only.

A node's jump table holds its ancestor 1, 2, 4, ... replies up; each table is the self-join of the one before. Joining the
leaves with the tables from the longest jump down lists every node on every root-to-leaf path after as many joins as the
largest tree's size has binary digits. Paths of a tree are ranked by the sum of their scores, and each chosen path is one conversation.

The template writes a turn as ``<|turn|>role<|text|>text<|end|>`` and a line break. In roles and texts each ``<|`` gets a
backslash between its two characters, and one more if it has some already, so no text can forge a marker and
:func:`read_turns` gives back exactly what went in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from enerlytics.llm.rows import written

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>\n"
SPANS = "array<struct<start:long,length:long>>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def reply_paths(nodes: DataFrame) -> DataFrame:
    """(tree, leaf, place, up, score): every node on the path from each leaf to its root, ``up`` replies above the leaf.

    ``nodes`` has tree, node, parent and score; ``place`` counts a tree's nodes from 1 in the order of ``node``. A reply whose
    parent is missing starts a path of its own. Replies that answer each other in a circle, and all replies to them, have no
    first turn and are on no path.
    """
    ids = nodes.groupBy("tree", "node").agg(F.min("parent").alias("parent"), F.min("score").alias("score"))
    ids = written(ids.withColumn("place", F.row_number().over(Window.partitionBy("tree").orderBy("node"))), "replies")
    most = ids.groupBy("tree").count().agg(F.max("count")).first()[0] or 0
    above = ids.select("tree", F.col("node").alias("parent"), F.col("place").alias("above"))
    jumps = [written(ids.join(above, ["tree", "parent"]).select("tree", "place", "above"), "jumps")]
    answered = jumps[0].select("tree", F.col("above").alias("place")).distinct()
    paths = ids.join(answered, ["tree", "place"], "left_anti")
    while 2 ** (len(jumps) - 1) < most:
        upper = jumps[-1].select("tree", F.col("place").alias("above"), F.col("above").alias("further"))
        longer = jumps[-1].join(upper, ["tree", "above"]).select("tree", "place", F.col("further").alias("above"))
        jumps.append(written(longer, "jumps"))
    # No path is as long as its tree has nodes, unless it runs in a circle.
    circular = jumps.pop()
    paths = paths.join(circular, ["tree", "place"], "left_anti").select("tree", F.col("node").alias("leaf"), "place", F.lit(0).alias("up"))
    for k in reversed(range(len(jumps))):
        further = F.when(F.col("above").isNotNull(), F.struct(F.col("above").alias("place"), (F.col("up") + 2**k).alias("up")))
        both = F.array_compact(F.array(F.struct("place", "up"), further))
        paths = paths.join(jumps[k], ["tree", "place"], "left").select("tree", "leaf", F.inline(both))
    return paths.join(ids.select("tree", "place", "score"), ["tree", "place"])


def format_trees(nodes: DataFrame, branches: int | None = None) -> DataFrame:
    """One conversation per chosen path: tree, leaf, score, formatted text and loss spans, and its rank if ``branches`` is set.

    ``nodes`` has tree, node, parent, role, text and score. ``branches`` keeps the best paths of each tree (None: all);
    equal scores go to the smaller leaf. ``loss_spans`` lists start (from 0) and length, in characters of the formatted
    text, of every assistant text. Null roles and texts count as empty, null scores as 0. Nodes without a tree take no part.
    A node given more than once counts once, with the smallest of its parents, scores, and roles with their texts.

    The texts are shuffled once, by tree; paths are found, scored and chosen on identifiers alone.
    """
    nodes = nodes.where(F.col("tree").isNotNull()).withColumn("score", F.coalesce("score", F.lit(0.0)))
    order = F.sort_array(F.collect_list(F.struct((-F.col("up")).alias("order"), "place")))
    paths = reply_paths(nodes).groupBy("tree", "leaf").agg(F.sum("score").alias("score"), order["place"].alias("path"))
    if branches is not None:
        best = Window.partitionBy("tree").orderBy(F.desc("score"), "leaf")
        paths = paths.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= branches)
    said = nodes.select("tree", "node", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    said = said.groupBy("tree").agg(F.sort_array(F.collect_list(F.struct("node", "role", "text"))).alias("said"))
    said = said.select("tree", F.filter("said", lambda x, i: (i == 0) | ~x["node"].eqNullSafe(F.get("said", i - 1)["node"])).alias("said"))

    def turn(place: Column) -> Column:
        own = F.get("said", place - 1)
        return F.struct(
            F.concat(F.lit(TURN), escape(own["role"]), F.lit(TEXT)).alias("head"), escape(own["text"]).alias("text"),
            (own["role"] == "assistant").alias("learned"),
        )

    def add_turn(done: Column, t: Column) -> Column:
        start, length = done["end"] + F.length(t["head"]), F.length(t["text"]).cast("long")
        span = F.when(t["learned"], F.array(F.struct(start.alias("start"), length.alias("length")))).otherwise(F.array().cast(SPANS))
        return F.struct((start + length + len(END)).alias("end"), F.concat(done["spans"], span).alias("spans"))

    turns = paths.join(said, "tree").withColumn("turns", F.transform("path", turn))
    nothing = F.struct(F.lit(0).cast("long").alias("end"), F.array().cast(SPANS).alias("spans"))
    return turns.select(
        *[c for c in paths.columns if c != "path"],
        F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["text"], F.lit(END))), "").alias("formatted"),
        F.aggregate("turns", nothing, add_turn, lambda done: done["spans"]).alias("loss_spans"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of (role, text)."""
    turns = F.filter(F.split(formatted, r"<\|end\|>\n"), lambda t: t != "")
    return F.transform(turns, lambda t: F.struct(
        unescape(F.regexp_extract(t, r"(?s)^<\|turn\|>(.*?)<\|text\|>", 1)).alias("role"),
        unescape(F.regexp_extract(t, r"(?s)<\|text\|>(.*)$", 1)).alias("text"),
    ))


def thread_nodes(rows: DataFrame) -> DataFrame:
    """Conversation rows (conv_id, turn, role, text) as reply trees: each row answers the one before it.

    Rows with the same turn follow each other by role and a hash of the text; repeated rows stay. ``tree`` is a struct around
    conv_id, so that rows with a null conv_id are a conversation too.
    """
    marked = rows.select(F.struct("conv_id").alias("tree"), "turn", "role", "text", F.xxhash64("text").alias("mark"))
    place = F.row_number().over(Window.partitionBy("tree").orderBy("turn", "role", "mark")).cast("long")
    return marked.select("tree", place.alias("node"), (place - 1).alias("parent"), "role", "text", F.lit(0.0).alias("score"))


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Format every conversation and read it back: turns and the text under the loss mask, as counts and digests."""
    done = format_trees(thread_nodes(rows))
    learned = F.array_join(F.transform("loss_spans", lambda s: unescape(F.substring(F.col("formatted"), s["start"] + 1, s["length"]))), "")
    read = done.select("tree.conv_id", read_turns(F.col("formatted")).alias("turns"), learned.alias("learned"), "formatted")
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(spoken.cast("binary"), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
