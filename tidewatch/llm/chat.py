"""Chat transcripts as training windows of a limited size.

A turn is written as ``<|start|>role<|message|>text<|end|>``. In roles and texts
``&`` and ``<`` become ``&amp;`` and ``&lt;``, so no text can look like a mark, and
unescaping gives back exactly what was there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.llm.common import whole, words

START, MESSAGE, END = "<|start|>", "<|message|>", "<|end|>"


def escape(text: Column) -> Column:
    """Text without any ``<``."""
    return F.replace(F.replace(text, F.lit("&"), F.lit("&amp;")), F.lit("<"), F.lit("&lt;"))


def unescape(text: Column) -> Column:
    """What ``escape`` was given."""
    return F.replace(F.replace(text, F.lit("&lt;"), F.lit("<")), F.lit("&amp;"), F.lit("&"))


def format_windows(turns: DataFrame, budget: int = 1024, history: int = 256, tokens: Column | None = None) -> DataFrame:
    """Training windows of conversations (``conv_id, turn, role, text``).

    Returns ``conv_id, window, formatted, fresh_from, loss``: the first character
    that no earlier window had, and the spans of characters (``start``, ``end``
    exclusive) to learn from, which are the assistant's texts where they first occur.

    Running sums of tokens (default: words and three marks) cut a conversation
    between turns. A window repeats a system turn that opens the conversation, then
    as many of the turns just before as fit ``history``, and then has new turns for
    the rest of ``budget``. Only a system turn or single turns too long for their
    share, which get a window of their own, can make it larger.

    Null roles and texts count as empty. Rows of the same turn all count, in order of
    role and text; a null id is a conversation like any other; an empty table gives
    an empty result. One conversation is ordered in one task, which can spill.
    """
    size = F.size(words(F.col("text"))) + 3 if tokens is None else tokens
    talk = Window.partitionBy("conv_id")
    by_turn = talk.orderBy("turn", "role", "text")
    slab = (budget - history) * 2 // 3
    long = F.col("size") > slab // 2
    rows = (turns.select("conv_id", "turn", whole(F.col("role")).alias("role"), whole(F.col("text")).alias("text"),
                         size.cast("long").alias("size"))
            .withColumn("at", F.row_number().over(by_turn))
            .withColumn("system", (F.col("at") == 1) & (F.col("role") == "system"))
            .withColumn("size", F.when(F.col("system"), 0).otherwise(F.col("size")))
            .withColumn("end", F.sum("size").over(talk.orderBy("at")))
            .withColumn("cut", F.struct(F.floor((F.col("end") - 1) / slab), F.count_if(long).over(talk.orderBy("at")), long)))
    new = ~F.col("system") & (F.lag("system").over(talk.orderBy("at")) == F.lit(False)) & (
        F.col("cut") != F.lag("cut").over(talk.orderBy("at")))
    rows = (rows.withColumn("window", F.count_if(new).over(talk.orderBy("at")))
            .withColumn("last", F.max("window").over(talk))
            .withColumn("left", F.max("end").over(Window.partitionBy("conv_id", "window")) - F.col("end") + F.col("size")))
    again = F.when(F.col("system"), F.sequence(F.lit(0).cast("long"), "last")).when(
        (F.col("window") < F.col("last")) & (F.col("left") <= history), F.array("window", F.col("window") + 1)).otherwise(
        F.array("window"))
    part = F.struct("at", F.concat(F.lit(START), escape(F.col("role")), F.lit(MESSAGE)).alias("head"),
                    escape(F.col("text")).alias("body"), (F.col("target") == F.col("window")).alias("fresh"),
                    (F.col("role") == "assistant").alias("learn"))
    windows = (rows.withColumn("target", F.explode(again)).select("conv_id", "target", part.alias("part"))
               .groupBy("conv_id", F.col("target").alias("window")).agg(F.sort_array(F.collect_list("part")).alias("parts")))

    def step(done: Column, p: Column) -> Column:
        start = done["at"] + F.length(p["head"])
        end = start + F.length(p["body"])
        span = F.struct(start.alias("start"), end.alias("end"))
        return F.struct(
            (end + len(END)).alias("at"), F.when(p["fresh"], done["old"]).otherwise(end + len(END)).alias("old"),
            F.when(p["fresh"] & p["learn"], F.array_append(done["loss"], span)).otherwise(done["loss"]).alias("loss"))

    none = F.array().cast("array<struct<start:int,end:int>>")
    begin = F.struct(F.lit(0).alias("at"), F.lit(0).alias("old"), none.alias("loss"))
    text = F.array_join(F.transform("parts", lambda p: F.concat(p["head"], p["body"], F.lit(END))), "")
    return (windows.select("conv_id", "window", text.alias("formatted"), F.aggregate("parts", begin, step).alias("walked"))
            .select("conv_id", "window", "formatted", F.col("walked.old").alias("fresh_from"), F.col("walked.loss").alias("loss")))


def read_windows(windows: DataFrame) -> DataFrame:
    """The new turns of each window (``turns``: role and text) and the texts under its loss mask (``learned``)."""
    fresh = F.substring(F.col("formatted"), F.col("fresh_from") + 1, F.length("formatted"))
    pieces = F.slice(F.split(fresh, r"\Q" + START + r"\E", -1), 2, 1 << 30)

    def turn(piece: Column) -> Column:
        both = F.split(piece, r"\Q" + MESSAGE + r"\E", 2)
        text = F.substring(both[1], F.lit(1), F.length(both[1]) - len(END))
        return F.struct(unescape(both[0]).alias("role"), unescape(text).alias("text"))

    learned = F.transform("loss", lambda s: unescape(F.substring(F.col("formatted"), s["start"] + 1, s["end"] - s["start"])))
    return windows.select("conv_id", "window", F.transform(pieces, turn).alias("turns"), learned.alias("learned"),
                          F.length("formatted").alias("chars"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, read the windows back, and give checksums of what each conversation says."""
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    read = read_windows(format_windows(turns)).select(
        "conv_id", F.struct("window", said.alias("said"), F.array_join("learned", "").alias("learned")).alias("w"),
        F.size("turns").alias("n"), "chars")
    whole_talks = read.groupBy("conv_id").agg(F.sum("n").alias("n_turns"), F.sum("chars").alias("formatted_chars"),
                                              F.sort_array(F.collect_list("w")).alias("w"))
    said, learned = F.array_join("w.said", ""), F.array_join("w.learned", "")
    return whole_talks.select("conv_id", "n_turns", F.sha2(said, 256).alias("turns_sha256"),
                              F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"),
                              "formatted_chars")
