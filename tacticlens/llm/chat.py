"""Conversations as single training texts that a small grammar reads back turn by turn."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A turn is written <s>[INST]role[/INST]text</s>.
OPEN, MIDDLE, CLOSE = "<s>[INST]", "[/INST]", "</s>"
_CONTROL = r"</?s>|\[/?INST\]"
_INSIDE = r"(?=/?(?:s>|INST\]))"


def escaped(text: Column) -> Column:
    """Put one more backslash behind the first character of each control string."""
    return F.regexp_replace(text, r"([<\[]\\*)" + _INSIDE, r"$1\\")


def unescaped(text: Column) -> Column:
    """Undo ``escaped``: take one backslash from each such place."""
    return F.regexp_replace(text, r"([<\[]\\*)\\" + _INSIDE, "$1")


def _rendered(turns: Column, write) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(
        F.lit(OPEN), write(t["role"]), F.lit(MIDDLE), write(t["text"]), F.lit(CLOSE))), "")


def parsed_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of (role, text); null if it breaks the grammar."""
    pieces = F.split(formatted, CLOSE)
    pieces = F.slice(pieces, 1, F.greatest(F.size(pieces) - 1, F.lit(0)))

    def turn(piece: Column) -> Column:
        at = F.instr(piece, MIDDLE)
        return F.struct(unescaped(F.substring(piece, F.lit(len(OPEN) + 1), at - len(OPEN) - 1)).alias("role"),
                        unescaped(F.substring(piece, at + len(MIDDLE), F.length(piece))).alias("text"))

    well_formed = F.regexp_count(formatted, F.lit(_CONTROL)) == 4 * F.size(pieces)
    return F.when(well_formed, F.transform(pieces, turn))


def format_conversations(turns: DataFrame, trained_roles: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """Write each conversation as one text, and the parts of it that training learns from.

    ``turns`` has conv_id, turn, role and text, one row per turn.  A
    conversation is first written as it is and parsed again.  If the parser
    does not find exactly the source's turns, because a text holds control
    strings, it is written with those strings escaped, which always reads back.

    Returns conv_id, formatted, escaped (whether the second form was needed)
    and trained_turns (positions, from 0, of the turns whose texts are under
    the loss mask).  Null roles and texts count as empty.  Turns of equal
    number are ordered by role and text, repeated rows stay, and a null
    conv_id is a conversation of its own.  Other columns are ignored.
    """
    filled = turns.select("conv_id", F.struct("turn", F.coalesce("role", F.lit("")).alias("role"),
                                              F.coalesce("text", F.lit("")).alias("text")).alias("t"))
    sources = filled.groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("turns"))
    source = F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    return (sources.withColumn("plain", _rendered(F.col("turns"), lambda text: text))
            .withColumn("escaped", ~F.coalesce(parsed_turns(F.col("plain")) == source, F.lit(False)))
            .select("conv_id",
                    F.when(F.col("escaped"), _rendered(F.col("turns"), escaped)).otherwise(F.col("plain")).alias("formatted"),
                    "escaped",
                    F.filter(F.transform("turns", lambda t, i: F.when(t["role"].isin(*trained_roles), i)),
                             lambda i: i.isNotNull()).alias("trained_turns")))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, read them back, and digest what was read, to compare with other copies.

    Returns conv_id, n_turns, turns_sha256 (role, line feed, text, line feed
    per turn), loss_chars and loss_sha256 (the texts under the loss mask end to
    end) and formatted_chars.
    """
    read = format_conversations(turns).withColumn("read", parsed_turns(F.col("formatted")))
    learned = F.array_join(F.transform("trained_turns", lambda i: F.get(F.col("read"), i)["text"]), "")
    return (read.withColumn("learned", learned)
            .select("conv_id", F.size("read").cast("long").alias("n_turns"),
                    F.sha2(F.array_join(F.transform("read", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""),
                           256).alias("turns_sha256"),
                    F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars")))
