"""Formats conversations as training texts of a limited number of tokens.

The running sum of token counts places each turn on a line. New turns are taken in stretches
of that line, so that where a window starts and ends follows from the sums alone and turns are
never cut. A window repeats the conversation's system turn and, before its new turns, the last
``history`` tokens in front of them. Only new assistant turns are training targets: the loss
mask names each exactly once over all windows.

A turn reads ``<|im_start|>role``, a line break, the text, ``<|im_end|>`` and a line break.
Inside texts a backslash is put between ``<`` and ``|``; where backslashes are there already,
one is added. No control string thus remains in a text, and ``unescape`` gives back the original.
Roles are URL-encoded, which leaves plain names as they are.

Turns are ordered by turn number, role and text, nulls first. Repeated turns are kept. A null
role or text counts as empty, and null ids form one conversation. A turn that alone exceeds the
limit is kept whole in a window of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, STOP = "<|im_start|>", "<|im_end|>\n"
# Tokens that the template adds to a turn.
MARKUP = 5


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def estimated_tokens(text: Column) -> Column:
    """Words, numbers and signs of a text, one for each six characters of long ones."""
    return F.regexp_count(text, F.lit(r"\p{L}{1,6}|\p{N}{1,3}|[^\s\p{L}\p{N}]"))


def place_turns(turns: DataFrame, budget: int, history: int, tokens: Column | None) -> DataFrame:
    """Adds to each turn its ``window`` and ``before``, the tokens of its conversation in front of it."""
    conversation = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    so_far = conversation.rowsBetween(Window.unboundedPreceding, -1)
    # Half of what the system turn and the history leave: the turns that begin within such a
    # stretch, and are no longer than it, end within two.
    stretch = F.greatest(F.lit(1), F.floor((F.lit(budget - history) - F.col("system_size")) / 2))
    text = F.coalesce("text", F.lit(""))
    sized = (turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), text.alias("text"),
                          ((estimated_tokens(text) if tokens is None else tokens) + MARKUP).cast("long").alias("size"))
             .withColumn("place", F.row_number().over(conversation))
             .withColumn("system", (F.col("place") == 1) & (F.col("role") == "system"))
             .withColumn("system_size", F.first(F.when(F.col("system"), F.col("size")).otherwise(0)).over(
                 conversation.rowsBetween(Window.unboundedPreceding, 0)))
             .withColumn("before", F.coalesce(F.sum(F.when(~F.col("system"), F.col("size"))).over(so_far), F.lit(0)))
             .withColumn("stretch", F.floor(F.col("before") / stretch))
             .withColumn("alone", ~F.col("system") & (F.col("size") > stretch)))
    follows = F.lag("stretch").over(conversation)
    opens = (F.col("alone") | F.lag("alone").over(conversation) | (F.col("stretch") != follows)) \
        & ~F.lag("system").over(conversation)
    return sized.withColumn("window", F.sum(F.when(opens, 1).otherwise(0)).over(
        conversation.rowsBetween(Window.unboundedPreceding, 0)))


def format_conversations(turns: DataFrame, budget: int = 2048, history: int = 512,
                         tokens: Column | None = None) -> DataFrame:
    """``conv_id``, ``window``, ``text``, ``n_repeated`` and ``loss`` for each training text.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. ``n_repeated`` turns at the start
    of the text were in an earlier window. ``loss`` is an array of ``start`` and ``stop`` (exclusive)
    in characters. ``tokens`` counts the tokens of a turn, the template's not included; the default
    is an estimate. Windows keep to the ``budget`` unless one turn and the system turn exceed it.
    """
    if not 0 <= history < budget:
        raise ValueError("history must be less than the budget")
    placed = place_turns(turns, budget, history, tokens)
    written = placed.withColumn("head", F.concat(F.lit(START), F.url_encode("role"), F.lit("\n"))).withColumn(
        "body", escape(F.col("text")))
    turn = F.struct("head", "body", (F.col("role") == "assistant").alias("target"))
    in_order = Window.partitionBy("conv_id").orderBy("before")
    opening = Window.partitionBy("conv_id").orderBy("place")
    ready = (written.withColumn("piece", turn)
             .withColumn("system_piece", F.first(F.when(F.col("system"), F.col("piece"))).over(
                 opening.rowsBetween(Window.unboundedPreceding, 0)))
             .withColumn("earlier", F.collect_list(F.when(~F.col("system"), F.col("piece"))).over(
                 in_order.rangeBetween(-history, -1)) if history else F.array().cast(
                     "array<struct<head:string,body:string,target:boolean>>")))
    windows = ready.groupBy("conv_id", "window").agg(
        F.array_sort(F.collect_list(F.struct("place", "piece")))["piece"].alias("new"),
        F.min_by(F.struct("system_piece", "earlier"), "place").alias("_context"))
    system = F.when((F.col("window") > 0) & F.col("_context.system_piece").isNotNull(),
                    F.array("_context.system_piece"))
    repeated = F.transform(F.concat(F.coalesce(system, F.array()), F.col("_context.earlier")),
                           lambda x: x.withField("target", F.lit(False)))
    return (windows.withColumn("_repeated", repeated)
            .withColumn("_pieces", F.concat("_repeated", "new"))
            .select("conv_id", "window",
                    F.array_join(F.transform("_pieces", lambda x: F.concat(x["head"], x["body"], F.lit(STOP))),
                                 "").alias("text"),
                    F.size("_repeated").alias("n_repeated"), loss_mask(F.col("_pieces")).alias("loss")))


def loss_mask(pieces: Column) -> Column:
    """Where the bodies of the targets lie in the text that joins all ``pieces``."""
    def step(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["head"])
        stop = start + F.length(piece["body"])
        span = F.struct(start.alias("start"), stop.alias("stop"))
        return F.struct((stop + len(STOP)).alias("at"),
                        F.when(piece["target"], F.concat(state["spans"], F.array(span)))
                        .otherwise(state["spans"]).alias("spans"))

    nothing = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,stop:int>>").alias("spans"))
    return F.aggregate(pieces, nothing, step, lambda state: state["spans"])


def parse_turns(text: Column) -> Column:
    """The turns of a formatted text as an array of ``role`` and ``text``."""
    parts = F.filter(F.split(text, r"<\|im_start\|>"), lambda _, at: at > 0)
    return F.transform(parts, lambda part: F.struct(
        F.url_decode(F.substring_index(part, "\n", 1)).alias("role"),
        unescape(F.substr(part, F.locate("\n", part) + 1,
                          F.length(part) - F.locate("\n", part) - len(STOP))).alias("text")))


def read_back(windows: DataFrame) -> DataFrame:
    """Per conversation its ``turns`` and the ``targets``, read from formatted windows.

    ``n_chars`` is the length of all windows together.
    """
    new = F.filter(parse_turns(F.col("text")), lambda _, at: at >= F.col("n_repeated"))
    targets = F.transform("loss", lambda span: unescape(
        F.substr("text", span["start"] + 1, span["stop"] - span["start"])))
    parts = windows.select("conv_id", F.struct("window", new.alias("turns"), targets.alias("targets")).alias("part"),
                           F.length("text").alias("size"))
    joined = parts.groupBy("conv_id").agg(F.array_sort(F.collect_list("part")).alias("parts"),
                                          F.sum("size").alias("n_chars"))
    return joined.select("conv_id", F.flatten("parts.turns").alias("turns"),
                         F.flatten("parts.targets").alias("targets"), "n_chars")


def formatting_report(turns: DataFrame) -> DataFrame:
    """Per conversation: turns, training targets and digests of both, read back from its windows."""
    found = read_back(format_conversations(turns))
    said = F.array_join(F.transform("turns", lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n"))), "")
    targets = F.array_join("targets", "")
    return found.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                        F.sha2(said.cast("binary"), 256).alias("turns_sha256"),
                        F.length(targets).cast("long").alias("loss_chars"),
                        F.sha2(targets.cast("binary"), 256).alias("loss_sha256"),
                        F.col("n_chars").cast("long").alias("formatted_chars"))
