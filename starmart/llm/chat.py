"""Chat transcripts as training text, proved to read back as the turns they were made from.

A formatted conversation is a row of turns, each written as::

    ### assistant:
    the text
    </turn>

``### `` and ``</turn>`` are control strings.  A backslash before one makes it
plain text, and reading removes that backslash.  Every turn is first written
as it is and parsed again.  Only where the parser does not give back the same
role and text, because the text holds a control string itself, is the text
escaped, and the escaped turn must pass the same comparison.  So texts without control
strings keep every character, and any text survives the round trip.

The loss mask lists the stretches of the formatted text that a model should
learn to write: the texts of the chosen roles, without their markers.

All of this is column expressions; no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "### ", "</turn>"
_NAMED = ":\n"


def escape(text: Column) -> Column:
    """Put a backslash before every control string."""
    return F.regexp_replace(text, f"({OPEN}|{CLOSE})", r"\\$1")


def unescape(text: Column) -> Column:
    """Remove the backslash that stands before a control string."""
    return F.regexp_replace(text, rf"\\({OPEN}|{CLOSE})", "$1")


def _header(role: Column) -> Column:
    return F.concat(F.lit(OPEN), role, F.lit(_NAMED))


def _written(role: Column, text: Column) -> Column:
    return F.concat(_header(role), text, F.lit(f"\n{CLOSE}\n"))


def parse_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of ``role`` and ``text``."""
    opened = F.split(formatted, rf"(?<!\\){OPEN}")

    def turn(part: Column) -> Column:
        named = F.split(part, _NAMED, 2)
        body = F.split(F.get(named, F.lit(1)), rf"(?<!\\){CLOSE}", 2)[0]
        return F.struct(F.try_url_decode(named[0]).alias("role"), unescape(F.left(body, F.length(body) - 1)).alias("text"))

    return F.transform(F.slice(opened, F.lit(2), F.size(opened)), turn)


def _safe_text(role: Column, text: Column) -> Column:
    """``text`` as it is, or escaped if only then the parser gives the turn back."""
    turn = F.array(F.struct(F.url_decode(role).alias("role"), text.alias("text")))
    tries = [F.when(parse_turns(_written(role, t)) == turn, t) for t in (text, escape(text))]
    return F.coalesce(*tries, F.raise_error(F.lit("a turn does not survive formatting")).cast("string"))


def format_conversations(turns: DataFrame, learn: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """One formatted text per conversation, with its loss mask.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Returns
    ``conv_id``, ``formatted`` and ``loss``, an array of ``start`` (from 0) and ``length``
    in characters, one for each turn whose role is in ``learn``.  A conversation is one
    row, so it must fit into one.

    Turns stand in order of ``turn``, those without a number first; ties are
    ordered by role, then text, and repeated rows are repeated turns.  NULL texts
    and roles count as empty.  A NULL ``conv_id`` is a conversation of its own.
    No rows give no conversations.  Further columns are left out.
    """
    role = F.url_encode(F.coalesce("role", F.lit("")))  # one word on the header line, whatever the role holds
    safe = turns.select("conv_id", "turn", role.alias("role"), F.coalesce("text", F.lit("")).alias("text")).select(
        "conv_id", F.struct("turn", "role", "text", _safe_text(F.col("role"), F.col("text")).alias("safe")).alias("said")
    )
    whole = safe.groupBy("conv_id").agg(F.array_sort(F.collect_list("said")).alias("said"))

    encoded = [F.url_encode(F.lit(r)) for r in learn]
    nothing = F.array().cast("array<struct<start:int,length:int>>")

    def mark(state: Column, turn: Column) -> Column:
        start, length = state["at"] + F.length(_header(turn["role"])), F.length(turn["safe"])
        span = F.array(F.struct(start.alias("start"), length.alias("length")))
        return F.struct(
            (start + length + len(f"\n{CLOSE}\n")).alias("at"),
            F.concat(state["spans"], F.when(turn["role"].isin(*encoded), span).otherwise(nothing)).alias("spans"),
        )

    begin = F.struct(F.lit(0).alias("at"), nothing.alias("spans"))
    return whole.select(
        "conv_id",
        F.array_join(F.transform("said", lambda t: _written(t["role"], t["safe"])), "").alias("formatted"),
        F.aggregate("said", begin, mark, lambda state: state["spans"]).alias("loss"),
    )


def learned_texts(formatted: Column, loss: Column) -> Column:
    """The texts under the loss mask in order, without escapes."""
    return F.transform(loss, lambda span: unescape(F.substr(formatted, span["start"] + 1, span["length"])))


def read_conversations(conversations: DataFrame) -> DataFrame:
    """The turns and the learned texts of formatted conversations: ``conv_id``, ``turns``, ``learned``, ``formatted_chars``."""
    return conversations.select(
        "conv_id",
        parse_turns(F.col("formatted")).alias("turns"),
        learned_texts(F.col("formatted"), F.col("loss")).alias("learned"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
