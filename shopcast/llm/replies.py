"""Rebuild conversations from messages that quote what they answer.

Lines that begin with ``>`` are quoted, once for each mark.  A quoted line is
looked up by a hash of its normalised words among the lines that earlier
messages of the conversation wrote themselves; the message that wrote most of
the lines quoted at the outermost level is the one answered, and of equals the
latest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopcast.plans.workspace import shared_root

MARKS = r"^((?:[ \t]*>)+)[ \t]?"
#: A line that more messages of a conversation wrote is scored once for all messages that quote it.
FEW_AUTHORS = 64
#: Turns whose best authors are found together.
BLOCK = 1000


def link_replies(messages: DataFrame) -> DataFrame:
    """Order messages by what they answer and take the quotations out.

    ``messages`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Returns for
    every row ``conv_id``, ``thread`` (the turn that began it), ``turn``,
    ``depth`` (answers since then), ``reply_to`` (a turn, null if it quotes
    nothing known), ``role``, ``content`` (the text without quotations) and
    ``formatted`` (content under a role mark).  Sorted by ``conv_id``, ``thread``
    and ``turn``, every message follows the one it answers.

    A null text is empty.  Rows that share a turn, repeated ones included, count
    as one message when links are made.  Rows without ``conv_id`` or ``turn``
    are linked with nothing.
    """
    shared_root(messages.sparkSession)
    rows = messages.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.col("role").cast("string"),
        F.split(F.coalesce(F.col("text").cast("string"), F.lit("")), "\r?\n").alias("lines"),
    )
    line = F.col("line")
    marks = F.regexp_extract(line, MARKS, 1)
    words = F.trim(F.lower(F.regexp_replace(F.regexp_replace(line, MARKS, ""), r"\s+", " ")))
    lines = (
        rows.select("conv_id", "turn", F.explode("lines").alias("line"))
        .select("conv_id", "turn", (F.length(marks) - F.length(F.replace(marks, F.lit(">"), F.lit("")))).alias("level"), words.alias("words"))
        .where("words != '' and conv_id is not null and turn is not null")
        .select("conv_id", "turn", "level", F.xxhash64("words").alias("a"), F.hash("words").alias("b"))
    )
    links = _threads(rows.select("conv_id", "turn").distinct().join(_answered(lines), ["conv_id", "turn"], "left"))
    own = F.filter("lines", lambda x: ~x.rlike(MARKS))
    content = F.regexp_replace(F.array_join(own, "\n"), r"^\s+|\s+$", "")
    named = F.concat(F.lit("<|"), F.coalesce("role", F.lit("user")), F.lit("|>\n"), F.col("content"), F.lit("\n"))
    links = links.withColumnsRenamed({"conv_id": "_conv", "turn": "_turn"})
    same = F.col("conv_id").eqNullSafe(F.col("_conv")) & F.col("turn").eqNullSafe(F.col("_turn"))
    return (
        rows.join(links, same, "left")
        .withColumn("content", content)
        .select("conv_id", "thread", "turn", "depth", "reply_to", "role", "content", named.alias("formatted"))
    )


def _answered(lines: DataFrame) -> DataFrame:
    """The message that each quoting message answers.

    A line with few authors is joined to each of them.  Lines with more are
    not: messages of a conversation that quote the same set of them share one
    score for every author, and each takes the best author before it.
    """
    key = ["conv_id", "a", "b"]
    uses = (
        lines.where("level < 2")
        .groupBy(*key, "turn")
        .agg(F.max((F.col("level") == 0).cast("long")).alias("wrote"), F.sum("level").alias("n"))
    )
    authors = F.sum("wrote").alias("authors")
    known = uses.groupBy(*key).agg(authors, F.sum("n").alias("quoted")).where("authors > 0 and quoted > 0")
    used = uses.join(known.select(*key, (F.col("authors") > FEW_AUTHORS).alias("is_common")), key)
    wrote = used.where("wrote = 1").select(*key, "is_common", F.col("turn").alias("source"))
    quoted = used.where("n > 0").select(*key, "is_common", "turn", "n")

    rare = (
        quoted.where("not is_common").drop("is_common")
        .join(wrote.where("not is_common").drop("is_common"), key)
        .where("source < turn")
        .groupBy("conv_id", "turn", "source")
        .agg(F.sum("n").alias("n"))
    )
    line_set = F.sort_array(F.collect_list(F.struct("a", "b", "n")))
    sets = quoted.where("is_common").groupBy("conv_id", "turn").agg(line_set.alias("lines")).withColumn("line_set", F.xxhash64("lines"))
    scores = (
        sets.groupBy("conv_id", "line_set").agg(F.first("lines").alias("lines"))
        .select("conv_id", "line_set", F.inline("lines"))
        .join(wrote.where("is_common").drop("is_common"), key)
        .groupBy("conv_id", "line_set", "source")
        .agg(F.sum("n").alias("common"))
    )
    sets = sets.drop("lines")
    both = (
        rare.join(sets, ["conv_id", "turn"], "left")
        .join(scores, ["conv_id", "line_set", "source"], "left")
        .select("conv_id", "turn", F.struct((F.col("n") + F.coalesce("common", F.lit(0))).alias("n"), "source").alias("best"))
    )
    return (
        both.union(_best_before(sets, scores))
        .groupBy("conv_id", "turn")
        .agg(F.max("best").source.alias("reply_to"))
    )


def _best_before(sets: DataFrame, scores: DataFrame) -> DataFrame:
    """For each message's set of lines, the best score among earlier turns.

    The running maximum is taken in blocks of turns, as one set can fill a long
    conversation.
    """
    own = ["conv_id", "line_set"]
    block = F.floor(F.col("turn") / BLOCK).alias("block")
    score = F.struct(F.col("common").alias("n"), "source")
    events = sets.select(*own, "turn", F.lit(None).cast("struct<n:long,source:long>").alias("score"), F.lit(True).alias("asks")).union(
        scores.select(*own, F.col("source").alias("turn"), score.alias("score"), F.lit(False).alias("asks"))
    ).select("*", block)
    earlier = Window.partitionBy(*own).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = events.groupBy(*own, "block").agg(F.max("score").alias("top")).select(*own, "block", F.max("top").over(earlier).alias("top"))
    within = Window.partitionBy(*own, "block").orderBy("turn").rangeBetween(Window.unboundedPreceding, -1)
    return (
        events.withColumn("near", F.max("score").over(within))
        .where("asks")
        .join(blocks, [*own, "block"])
        .select("conv_id", "turn", F.greatest("near", "top").alias("best"))
        .where("best is not null")
    )


def _threads(messages: DataFrame) -> DataFrame:
    """Add each message's first ancestor and its distance.

    Every round doubles the steps, and only messages that have not reached
    their first ancestor take part in the next one.
    """
    state = messages.select(
        "conv_id", "turn", "reply_to", F.coalesce("reply_to", "turn").alias("thread"),
        F.col("reply_to").isNotNull().cast("long").alias("depth"), F.col("reply_to").isNotNull().alias("is_open"),
    ).checkpoint()
    settled, climbing = state.where("not is_open"), state.where("is_open")
    while not climbing.isEmpty():
        above = settled.union(climbing).select(
            "conv_id", F.col("turn").alias("thread"), F.col("thread").alias("higher"), F.col("depth").alias("more"),
            F.col("is_open").alias("goes_on"),
        )
        moved = climbing.join(above, ["conv_id", "thread"]).select(
            "conv_id", "turn", "reply_to", F.col("higher").alias("thread"), (F.col("depth") + F.col("more")).alias("depth"),
            F.col("goes_on").alias("is_open"),
        ).checkpoint()
        settled, climbing = settled.union(moved.where("not is_open")), moved.where("is_open")
    return settled.drop("is_open")
