"""Chat conversations as training texts of bounded length.

Each turn is written as ``<|im_start|>role``, a line end, its text, ``<|im_end|>`` and a line
end. Strings that control a model are escaped inside texts: each gets a backslash after its
first character, and loses one when it is read back, so any text survives.

A conversation over the token budget becomes several windows. Running sums of turn tokens say
where each turn lies, turns are never cut, and every window starts with the leading system
turn and the end of the window before it. These repeats carry no loss.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from vitalflow.llm.shared import written

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
#: Control strings of common chat templates, without their first character.
CONTROL = r"(\|[a-z_]+\|>|/?s>|/?INST\]|</?SYS>>)"
#: A token is taken for up to four letters, one digit, or one other sign.
TOKEN = r"\p{L}{1,4}|[^\s\p{L}]"
TURNS_AT_ONCE = 1024


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + CONTROL, "$1$2$3")


def escape_role(role: Column) -> Column:
    """As ``escape``, and a line end becomes ``%0A``, since one ends the role."""
    return escape(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def unescape_role(role: Column) -> Column:
    return F.replace(F.replace(unescape(role), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def format_chats(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                 text_col: str = "text", budget: int = 2048, history: int = 256) -> DataFrame:
    """One row per window: ``conv_id``, ``window`` (ascending), ``text``, ``n_turns``, ``n_repeated``
    (turns at its start that an earlier window has too) and ``loss``, an array of ``start`` and
    ``end`` offsets of the assistant texts to train on, each in one window only.

    A window holds at most ``budget`` tokens, unless the system turn or one turn alone is longer.
    ``history`` bounds the repeated tokens. Turns go by ``turn``, NULLs first, then role and text;
    repeated rows are turns of their own. NULL roles and texts count as empty. Rows with a NULL
    conversation form one conversation.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role_col, text_col))
    head = F.concat(F.lit(OPEN), escape_role(role), F.lit("\n"))
    rows = turns.select(
        F.struct(F.col(conv_col)).alias("conv"),  # a struct with a NULL inside is a key like any other
        F.coalesce(F.floor(F.col(turn_col) / TURNS_AT_ONCE), F.lit(-(1 << 60))).alias("stretch"),
        F.col(turn_col).alias("turn"), role.alias("role"), F.length(head).alias("head"),
        F.concat(head, escape(text), F.lit(CLOSE + "\n")).alias("segment"),
    ).withColumn("tokens", F.regexp_count("segment", F.lit(TOKEN)).cast("bigint"))

    # Where each turn begins, in tokens: first by stretches of turns, then within each stretch.
    leading = F.min(F.struct("turn", "segment", "role", "tokens"))
    earlier = W.partitionBy("conv").orderBy("stretch")
    stretches = (rows.groupBy("conv", "stretch").agg(F.sum("tokens").alias("sum"), leading.alias("first"))
                 .withColumns({"begin": F.sum("sum").over(earlier) - F.col("sum"),
                               "first": F.first("first").over(earlier)}))
    system = F.when(F.col("first.role") == "system", F.col("first.tokens")).otherwise(0)
    stretches = stretches.withColumn("system", system)
    in_stretch = W.partitionBy("conv", "stretch").orderBy("turn", "segment").rowsBetween(W.unboundedPreceding, 0)
    placed = (rows.withColumn("upto", F.sum("tokens").over(in_stretch))
              .join(stretches.select("conv", "stretch", "begin", "system"), ["conv", "stretch"])
              .withColumn("at", F.col("begin") + F.col("upto") - F.col("tokens") - F.col("system")))  # system turn: below 0
    # Read twice below, once without the texts.
    placed = written(placed.select("conv", "at", "tokens", "system", "role", "head", "segment"), "placed-turns")

    # Turns go by where they begin; one that would overfill its window gets the next for itself.
    room = F.greatest(F.lit(budget - history) - F.col("system"), F.lit(1))
    placed = placed.withColumns({"room": room, "block": F.greatest(F.floor(F.col("at") / room), F.lit(0))})
    begin = F.min(F.greatest("at", F.lit(0))).over(W.partitionBy("conv", "block"))
    alone = (F.col("at") > begin) & (F.col("at") + F.col("tokens") - begin > F.col("room"))
    placed = placed.withColumn("window", 2 * F.col("block") + alone.cast("int"))
    following = W.partitionBy("conv").orderBy("window")
    windows = (placed.groupBy("conv", "window").agg(F.min("at").alias("window_at"))
               .select("conv", "window", F.lead("window").over(following).alias("next"),
                       F.lead("window_at").over(following).alias("next_at")))
    again = (F.col("at") >= 0) & (F.col("next_at") - F.col("at") <= history)
    copies = F.array(F.struct("window", F.lit(0).alias("repeated")),
                     F.when(again, F.struct(F.col("next").alias("window"), F.lit(1).alias("repeated"))))
    dealt = (placed.join(windows, ["conv", "window"])
             .select("conv", "at", "role", "head", "segment", F.inline(F.filter(copies, lambda c: c.isNotNull()))))

    upto = F.sum(F.length("segment")).over(W.partitionBy("conv", "window").orderBy("at"))
    dealt = dealt.withColumn("offset", upto - F.length("segment"))
    loss = F.when((F.col("role") == "assistant") & (F.col("repeated") == 0), F.struct(
        (F.col("offset") + F.col("head")).alias("start"),
        (F.col("offset") + F.length("segment") - len(CLOSE) - 1).alias("end")))
    texts = dealt.groupBy("conv", "window").agg(
        F.array_sort(F.collect_list(F.struct("at", "segment"))).alias("segments"), F.array_sort(F.collect_list(loss)).alias("loss"),
        F.sum("repeated").alias("repeated"), F.min("at").alias("first_at"))
    systems = (stretches.where("system > 0").groupBy("conv").agg(F.first("first.segment").alias("system")))
    texts = texts.join(systems, "conv", "left")
    prefix = F.when((F.col("first_at") >= 0) & F.col("system").isNotNull(), F.col("system")).otherwise("")
    more = (F.length(prefix) > 0).cast("int")
    return texts.select(
        F.col("conv").getField(conv_col).alias(conv_col), "window",
        F.concat(prefix, F.array_join(F.col("segments.segment"), "")).alias("text"),
        (F.size("segments") + more).alias("n_turns"), (F.col("repeated") + more).alias("n_repeated"),
        F.transform("loss", lambda x: F.struct((x["start"] + F.length(prefix)).alias("start"),
                                               (x["end"] + F.length(prefix)).alias("end"))).alias("loss"))


def chat_digests(windows: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """What the windows of each conversation hold, read back from their texts: turns without
    repeats, and all text under the loss, with digests of both.

    Joins a conversation's turns into one string, so it is a check, not a way to store them.
    """
    turns = F.slice(F.split("text", r"<\|im_end\|>\n"), F.col("n_repeated") + 1, F.col("n_turns") - F.col("n_repeated"))
    read = F.transform(turns, lambda t: F.concat(
        unescape_role(F.substr(F.substring_index(t, "\n", 1), F.lit(len(OPEN) + 1))), F.lit("\n"),
        unescape(F.substr(t, F.position(F.lit("\n"), t) + 1)), F.lit("\n")))
    trained = F.transform("loss", lambda x: unescape(F.substr("text", x["start"] + 1, x["end"] - x["start"])))
    parts = windows.select(F.struct(F.col(conv_col)).alias("conv"), F.length("text").alias("n"), F.size(turns).alias("turns"),
                           F.struct("window", F.array_join(read, "").alias("read"),
                                    F.array_join(trained, "").alias("trained")).alias("part"))
    whole = parts.groupBy("conv").agg(F.sum("turns").alias("n_turns"), F.sum("n").alias("formatted_chars"),
                                      F.array_sort(F.collect_list("part")).alias("parts"))
    loss = F.array_join("parts.trained", "")
    return whole.select(F.col("conv").getField(conv_col).alias(conv_col), "n_turns",
                        F.sha2(F.array_join("parts.read", ""), 256).alias("turns_sha256"),
                        F.length(loss).cast("bigint").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"),
                        "formatted_chars")
