"""Conversations as training windows of bounded size, with DataFrame functions only.

The template writes a turn as ``<s>role``, a line end, the text and ``</s>``.
Control strings inside roles and texts get a backslash after their ``<``, which
reading back removes, so no text can end a turn or start one.

A conversation is cut between turns: prefix sums of the turns' tokens tell
where the next window starts.  Every later window first repeats the system turn
and the last few turns before it.  The loss mask covers the assistant texts a
window holds for the first time, so each is learned exactly once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Tokens in a window; only a turn that alone has more makes a longer one.
WINDOW_TOKENS = 1024
#: Tokens and turns of history repeated at the start of a window.
HISTORY_TOKENS = 256
HISTORY_TURNS = 8

_TOKEN = r"\w+|[^\w\s]"
_TURN_TOKENS = 3


def _escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)(/?s>|n>)", r"<\\$1$2")


def _unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)(/?s>|n>)", r"<$1$2")


def _turn_rows(turns: DataFrame) -> DataFrame:
    """Turns with escaped role and text, their place and the running sum of tokens."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    rows = turns.select(
        "conv_id",
        "turn",
        F.replace(_escape(role), F.lit("\n"), F.lit("<n>")).alias("role"),
        _escape(text).alias("text"),
        (F.regexp_count(text, F.lit(_TOKEN)) + _TURN_TOKENS).cast("long").alias("tokens"),
    )
    return rows.withColumns(
        {
            "at": F.row_number().over(in_order),
            "end": F.sum("tokens").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
        }
    )


def _window_starts(turns: Column, room: Column) -> Column:
    """Places where windows start: a turn that would end beyond ``room`` tokens starts the next."""
    start = F.struct(F.array(F.lit(1)).alias("starts"), F.lit(0).cast("long").alias("before"))

    def follow(state: Column, turn: Column) -> Column:
        over = (turn["end"] - state["before"] > room) & (turn["at"] > F.element_at(state["starts"], -1))
        return F.struct(
            F.when(over, F.concat(state["starts"], F.array(turn["at"]))).otherwise(state["starts"]).alias("starts"),
            F.when(over, turn["end"] - turn["tokens"]).otherwise(state["before"]).alias("before"),
        )

    return F.aggregate(turns, start, follow, lambda state: state["starts"])


def format_conversations(
    turns: DataFrame,
    window_tokens: int = WINDOW_TOKENS,
    history_tokens: int = HISTORY_TOKENS,
    history_turns: int = HISTORY_TURNS,
) -> DataFrame:
    """(conv_id, window, text, repeated, loss) for the turns (conv_id, turn, role, text).

    ``repeated`` is the number of leading turns that earlier windows hold too,
    and ``loss`` lists start (from 0) and length of each stretch of ``text`` to
    learn.  Turns come by ``turn``, nulls first, ties by role and text; a
    repeated row is a turn of its own.  Null roles and texts are empty.
    """
    rows = _turn_rows(turns)
    all_turns = F.array_sort(F.collect_list(F.struct("at", "role", "text", "tokens", "end")))
    talks = rows.groupBy("conv_id").agg(all_turns.alias("turns"))
    system = F.when(F.col("turns")[0]["role"] == "system", F.slice("turns", 1, 1)).otherwise(F.slice("turns", 1, 0))
    talks = talks.withColumn("system", system)
    used = F.aggregate("system", F.lit(0).cast("long"), lambda n, t: n + t["tokens"])
    room = F.greatest(F.lit(1), F.lit(window_tokens - history_tokens) - used)
    talks = talks.withColumn("starts", _window_starts(F.col("turns"), room))

    def content(start: Column, number: Column) -> Column:
        after = F.coalesce(F.get("starts", number + 1), F.size("turns") + 1)
        before = F.element_at("turns", F.greatest(start - 1, F.lit(1)))["end"]
        first = F.greatest(F.lit(1), start - history_turns)
        history = F.filter(
            F.slice("turns", first, start - first),
            lambda turn: (before - turn["end"] + turn["tokens"] <= history_tokens) & (turn["at"] > F.size("system")),
        )
        context = F.concat(F.when(start > 1, F.col("system")).otherwise(F.slice("system", 1, 0)), history)
        return F.struct(
            number.alias("window"), F.size(context).alias("repeated"), F.concat(context, F.slice("turns", start, after - start)).alias("turns")
        )

    windows = talks.select("conv_id", F.inline(F.transform("starts", content)))
    written = F.transform("turns", lambda turn: F.concat(F.lit("<s>"), turn["role"], F.lit("\n"), turn["text"], F.lit("</s>")))

    def mark(state: Column, turn: Column) -> Column:
        """Move past a turn; note where its text stands if it is to be learned."""
        text_at = state["at"] + F.length(turn["role"]) + 4
        span = F.struct(text_at.alias("start"), F.length(turn["text"]).alias("length"))
        learned = (turn["role"] == "assistant") & (state["turn"] >= F.col("repeated"))
        return F.struct(
            (text_at + F.length(turn["text"]) + 4).alias("at"),
            (state["turn"] + 1).alias("turn"),
            F.when(learned, F.concat(state["loss"], F.array(span))).otherwise(state["loss"]).alias("loss"),
        )

    start = F.struct(F.lit(0).alias("at"), F.lit(0).alias("turn"), F.array().cast("array<struct<start:int,length:int>>").alias("loss"))
    loss = F.aggregate("turns", start, mark, lambda state: state["loss"])
    return windows.select("conv_id", "window", F.array_join(written, "").alias("text"), "repeated", loss.alias("loss"))


def read_turns(text: Column, repeated: Column) -> Column:
    """The turns (role, text) that a window holds for the first time, as they were before formatting."""
    parts = F.split(text, "</s>", -1)
    fresh = F.slice(parts, repeated + 1, F.size(parts) - 1 - repeated)

    def read(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        return F.struct(
            _unescape(F.replace(role.substr(F.lit(4), F.length(role)), F.lit("<n>"), F.lit("\n"))).alias("role"),
            _unescape(part.substr(F.length(role) + 2, F.length(part))).alias("text"),
        )

    return F.transform(fresh, read)


def read_loss(text: Column, loss: Column) -> Column:
    """The texts under a window's loss mask, as they were before formatting."""
    return F.transform(loss, lambda span: _unescape(text.substr(span["start"] + 1, span["length"])))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and read the windows back: turns and loss texts by count and digest."""
    windows = format_conversations(turns).select(
        "conv_id",
        F.struct(
            "window",
            read_turns(F.col("text"), F.col("repeated")).alias("turns"),
            F.array_join(read_loss(F.col("text"), F.col("loss")), "").alias("loss"),
            F.length("text").alias("chars"),
        ).alias("window"),
    )
    talks = windows.groupBy("conv_id").agg(F.array_sort(F.collect_list("window")).alias("windows"))
    said = F.transform(F.flatten("windows.turns"), lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")))
    talks = talks.select("conv_id", said.alias("said"), F.array_join("windows.loss", "").alias("loss"), "windows.chars")
    return talks.select(
        "conv_id",
        F.size("said").cast("long").alias("n_turns"),
        F.sha2(F.array_join("said", ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.aggregate("chars", F.lit(0).cast("long"), lambda total, chars: total + chars).alias("formatted_chars"),
    )
