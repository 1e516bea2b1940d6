"""Chat formatting for training, in windows with a token budget.

Prefix sums of turn tokens choose which turns a window covers, so windows begin and end between
turns.  Every window starts with the conversation's system turn and repeats a limited history from
before it; only assistant turns that it covers itself count for the loss.  Control strings inside
texts are escaped with a backslash and come back unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BEGIN, TEXT, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
#: Openings of control strings in common chat templates, this one's included.
CONTROL = r"(<|\[)(?=\||/?s>|</?SYS>>|/?INST\])"
TOKENS_PER_MARK = 4


def escape(text: Column) -> Column:
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), CONTROL, r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def approximate_tokens(text: Column) -> Column:
    """Words and marks of a text, plus what its turn's own marks take."""
    return F.regexp_count(text, F.lit(r"\w+|[^\w\s]")) + TOKENS_PER_MARK


def chat_windows(turns: DataFrame, budget: int = 1024, history: int = 128, reserve: int = 256) -> DataFrame:
    """Training windows of all conversations.

    ``turns`` has ``conv_id, turn, role, text``; null roles and texts are empty.  Turns stand by
    ``turn``, ties by role and text, and rows that repeat one are turns of their own.  Returns
    ``conv_id, window, text, loss`` (spans of ``start`` and ``length`` in characters), ``repeated``
    (leading turns that other windows cover), ``tokens`` and ``over_budget``.  A window keeps to the
    budget unless a turn is longer than ``reserve`` or the system turn takes too much; texts are
    never cut.
    """
    conversation = Window.partitionBy("conv_id")
    order = conversation.orderBy("turn", "role", "text")
    plain = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    counted = plain.withColumn("n", F.row_number().over(order)).withColumn("tokens", approximate_tokens(F.col("text")).cast("long")).withColumn(
        "of", F.count("*").over(conversation))
    system = (F.col("n") == 1) & (F.col("role") == "system") & (F.col("of") > 1)
    counted = counted.withColumn("system", system).withColumn(
        "system_tokens", F.max(F.when(system, F.col("tokens")).otherwise(0)).over(conversation))
    body = counted.where("not system").withColumn(
        "before", F.sum("tokens").over(conversation.orderBy("n")) - F.col("tokens")).withColumn(
        "stride", F.greatest(F.lit(budget - history - reserve) - F.col("system_tokens"), F.lit(budget // 8)))
    own = F.floor(F.col("before") / F.col("stride"))
    near_end = F.col("before") >= (own + 1) * F.col("stride") - history
    uses = F.array(F.struct(own.alias("window"), F.lit(False).alias("again")),
                   F.when(near_end, F.struct((own + 1).alias("window"), F.lit(True).alias("again"))))
    used = body.withColumn("use", F.explode(uses)).where("use is not null").groupBy("conv_id", F.col("use.window").alias("slot")).agg(
        F.array_sort(F.collect_list(F.struct("n", "before", "tokens", F.col("use.again").alias("again"), "role", "text"))).alias("turns"),
        F.min(F.when(~F.col("use.again"), F.col("before"))).alias("begins")).where("begins is not null")
    heads = counted.where("system").select("conv_id", F.struct(
        "n", F.lit(0).cast("long").alias("before"), "tokens", F.lit(False).alias("again"), "role", "text").alias("head"))
    framed = used.join(heads, "conv_id", "left").withColumn(
        "turns", F.filter("turns", lambda t: ~t["again"] | (F.col("begins") - t["before"] <= history))).withColumn(
        "turns", F.when(F.col("head").isNull(), F.col("turns")).otherwise(
            F.concat(F.array(F.col("head").withField("again", F.col("slot") > 0)), F.col("turns"))))
    written = F.transform("turns", lambda t: F.struct(
        F.concat(F.lit(BEGIN), escape(t["role"]), F.lit(TEXT)).alias("mark"), escape(t["text"]).alias("text"),
        ((t["role"] == "assistant") & ~t["again"]).alias("learn")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))
    loss = F.aggregate("written", start, lambda done, t: F.struct(
        (done["at"] + F.length(t["mark"]) + F.length(t["text"]) + len(END)).alias("at"),
        F.when(t["learn"], F.concat(done["spans"], F.array(F.struct(
            (done["at"] + F.length(t["mark"])).alias("start"), F.length(t["text"]).alias("length"))))).otherwise(done["spans"]).alias("spans")),
        lambda done: done["spans"])
    tokens = F.aggregate("turns", F.lit(0).cast("long"), lambda done, t: done + t["tokens"])
    return framed.withColumn("written", written).select(
        "conv_id", F.col("slot").alias("window"),
        F.array_join(F.transform("written", lambda t: F.concat(t["mark"], t["text"], F.lit(END))), "").alias("text"),
        loss.alias("loss"), F.size(F.filter("turns", lambda t: t["again"])).alias("repeated"),
        tokens.alias("tokens"), (tokens > budget).alias("over_budget"))


def read_windows(windows: DataFrame) -> DataFrame:
    """Conversations read back from their windows.

    ``conv_id, turns`` (role and text, each once), ``learned`` (all text under the loss) and
    ``formatted_chars``.
    """
    parts = F.filter(F.split("text", r"<\|im_end\|>"), lambda x: x != "")
    fresh = F.slice(parts, F.col("repeated") + 1, F.greatest(F.size(parts) - F.col("repeated"), F.lit(0)))
    turn = lambda x: F.struct(unescape(F.substring_index(F.substr(x, F.lit(len(BEGIN) + 1)), TEXT, 1)).alias("role"),
                              unescape(F.substring_index(x, TEXT, -1)).alias("text"))
    learned = F.array_join(F.transform("loss", lambda s: unescape(F.substr("text", s["start"] + 1, s["length"]))), "")
    read = windows.select("conv_id", "window", F.transform(fresh, turn).alias("turns"), learned.alias("learned"), F.length("text").alias("chars"))
    whole = read.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("window", "turns", "learned"))).alias("all"),
                                        F.sum("chars").alias("formatted_chars"))
    return whole.select("conv_id", F.flatten("all.turns").alias("turns"), F.array_join("all.learned", "").alias("learned"), "formatted_chars")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, read them back, and describe what came back by counts and digests."""
    read = read_windows(chat_windows(turns))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                       F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                       F.col("formatted_chars").cast("long"))
