"""Chat training texts from dialogues of any number of speakers, one per speaker's perspective."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURNS_PER_PART = 512
OPEN, CLOSE = "<|im_start|>", "<|im_end|>"


def _plain(text: Column) -> Column:
    """Text whose own template markers can't be taken for real ones."""
    return F.replace(text, F.lit("<|im_"), F.lit("<| im_"))


def rotate_perspectives(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", speaker: str = "role",
                        text: str = "text", system: str = "system", turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """Each dialogue once for every participant, who speaks as the assistant.

    Returns the conversation, ``part``, ``perspective``, ``n_turns``, ``n_own`` (turns of the
    perspective), the chat ``text`` and ``loss_spans``, the character spans to learn: what the
    perspective says, with its end marker.  Other participants are users with a name; turns of
    ``system`` keep that role and have no perspective.

    Dialogues longer than ``turns_per_part`` turn numbers continue in further parts, so no row
    grows with a dialogue's length.  Each part is rendered for all participants of the dialogue and
    begins with the system turns of the first part.  Exact
    repeats of a turn count once; different texts under one turn number follow each other in text
    order.  A turn without conversation or number stands alone (part null).  A null speaker is
    called ``unknown``, a null text is empty.
    """
    name = F.regexp_replace(F.coalesce(F.col(speaker), F.lit("unknown")), r"[^\p{L}\p{N}_.-]+", "_")
    placed = turns.select(F.col(conversation).alias("_conversation"), F.col(turn).alias("turn"), name.alias("who"),
                          F.coalesce(text, F.lit("")).alias("text")).distinct()
    placed = placed.withColumns({
        "part": F.when(F.col("_conversation").isNotNull(), F.floor(F.col("turn") / turns_per_part)),
        "_alone": F.when(F.col("_conversation").isNull() | F.col("turn").isNull(), F.md5(F.concat_ws("\n", "turn", "who", "text")))})
    parts = (placed.groupBy("_conversation", "part", "_alone")
             .agg(F.sort_array(F.collect_list(F.struct("turn", "who", "text"))).alias("turns")))
    long = placed.where(F.col("part") > 0).select("_conversation").distinct()
    opening = F.when((F.col("part") == 0) & (F.col("who") == system), F.struct("turn", "who", "text"))
    shared = placed.where("part is not null").join(long, "_conversation", "left_semi").groupBy("_conversation").agg(
        F.sort_array(F.collect_list(opening)).alias("_opening"), F.collect_set(F.when(F.col("who") != system, F.col("who"))).alias("_speakers"))
    parts = parts.join(shared, "_conversation", "left")
    speakers = F.array_distinct(F.transform(F.filter("turns", lambda t: t.who != system), lambda t: t.who))
    speakers = F.when(F.col("part").isNotNull(), F.coalesce("_speakers", speakers)).otherwise(speakers)
    turns = F.when((F.col("part") > 0) & F.col("_opening").isNotNull(), F.concat("_opening", "turns")).otherwise(F.col("turns"))
    each = parts.select("_conversation", "part", turns.alias("turns"), F.explode(speakers).alias("perspective"))

    own = lambda t: t.who == F.col("perspective")
    head = lambda t: F.concat(F.lit(OPEN), F.when(own(t), "assistant").when(t.who == system, "system")
                              .otherwise(F.concat(F.lit("user name="), t.who)), F.lit("\n"))
    messages = F.transform("turns", lambda t: F.struct(own(t).alias("own"), head(t).alias("head"),
                                                       F.concat(_plain(t.text), F.lit(CLOSE)).alias("body")))
    each = each.withColumn("messages", messages)
    none = F.array().cast("array<struct<start:int,end:int>>")

    def add(state: Column, m: Column) -> Column:
        start = state.at + F.length(m.head)
        end = start + F.length(m.body)
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct((end + 1).alias("at"), F.when(m.own, F.concat(state.spans, span)).otherwise(state.spans).alias("spans"))

    spans = F.aggregate("messages", F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda state: state.spans)
    return each.select(F.col("_conversation").alias(conversation), "part", "perspective", F.size("turns").alias("n_turns"),
                       F.size(F.filter("messages", lambda m: m.own)).alias("n_own"),
                       F.concat(F.array_join(F.transform("messages", lambda m: F.concat(m.head, m.body)), "\n"), F.lit("\n")).alias("text"),
                       spans.alias("loss_spans"))
