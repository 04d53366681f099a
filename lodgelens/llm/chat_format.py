"""Chat conversations as training text, with typed content parts and a loss mask.

A message is a list of typed parts.  Text is escaped and kept; images, audio
and documents leave an ordered placeholder in the text, a reference in the
attachment list and their token count in the total.  Everything is built with
Spark SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgelens.llm.tables import let

PART = "struct<kind:string,text:string,ref:string,units:bigint>"
#: Marks that begin a turn, divide role from content, and end a turn.
TURN, CONTENT, END = "<|turn|>", "<|content|>", "<|end|>"
#: Tokens that one unit of an attachment expands to: an image tile, a second of audio, a page.
TOKENS_PER_UNIT = {"image": 256, "audio": 25, "document": 800}
LEARNED_ROLE = "assistant"

# Control strings of common chat templates, with any backslashes that escaping put inside them.
_CONTROL = r"(<|\[)(\\*)(\||/?s>|/?INST\]|<SYS>>|</SYS>>)"
_ESCAPED = r"(<|\[)\\(\\*)(\||/?s>|/?INST\]|<SYS>>|</SYS>>)"


def escape(text: Column) -> Column:
    """Put one backslash inside every control string, so that none is left in the text."""
    return F.regexp_replace(text, _CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """Exact inverse of ``escape``."""
    return F.regexp_replace(text, _ESCAPED, "$1$2$3")


def text_part(text: Column) -> Column:
    """A message content of one text part; NULL counts as empty."""
    none = F.lit(None)
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"), none.alias("ref"), none.alias("units")).cast(PART))


def _attached(part: Column) -> Column:
    return F.coalesce(part["kind"].isin(*TOKENS_PER_UNIT), F.lit(False))


def _visit(content: Column) -> Column:
    """The text of a message: its text parts, with a placeholder for each attachment.

    Text parts without an attachment between them are escaped as one, so that
    no control string can arise where they meet.
    """
    def between(cuts: Column) -> Column:
        plain = F.transform(F.slice(cuts, F.lit(2), F.size(cuts)), lambda cut, k: escape(F.array_join(F.transform(
            F.slice(content, F.get(cuts, k) + 1, cut - F.get(cuts, k) - 1), lambda p: F.coalesce(p["text"], F.lit(""))), "")))
        marks = F.transform(F.filter(content, _attached), lambda p: F.concat(F.lit("<|"), p["kind"], F.lit("|>")))
        return F.array_join(F.zip_with(plain, F.concat(marks, F.array(F.lit(""))), lambda text, mark: F.concat(text, mark)), "")

    places = F.filter(F.transform(content, lambda p, i: F.when(_attached(p), i + 1)), F.isnotnull)
    return let(F.concat(F.array(F.lit(0)), places, F.array(F.size(content) + 1)), between)


def _tokens(part: Column) -> Column:
    """Tokens that replace the placeholder; an attachment has one unit at least."""
    units = F.greatest(F.coalesce(part["units"], F.lit(1)), F.lit(1))
    count = F.lit(0)
    for kind, each in TOKENS_PER_UNIT.items():
        count = F.when(part["kind"] == kind, units * each).otherwise(count)
    return count.cast("long")


def format_conversations(messages: DataFrame, conversation: str, turn: str, role: str, parts: str) -> DataFrame:
    """One row per conversation: ``(conversation, segments, attachments, attachment_tokens)``.

    ``parts`` is an array of ``PART`` structs.  Joining ``segments.text`` gives
    the training text; ``segments.learned`` is its loss mask, true for exactly
    the contents of assistant turns.  ``attachments`` lists ``(kind, ref)`` in
    the order of the placeholders.  Messages are ordered by turn, then role and
    content, so repeated turns have one order and NULL turns come first; NULL
    roles and contents are empty.  A message without a conversation id is a
    conversation of its own.  Parts of an unknown kind count as text.  Messages are
    escaped before they are gathered; other columns are ignored.
    """
    content = F.coalesce(F.col(parts), F.array().cast(f"array<{PART}>"))
    attached = F.filter(content, _attached)
    who = F.coalesce(F.col(role), F.lit(""))
    lone = F.when(F.col(conversation).isNull(), F.monotonically_increasing_id())
    flat = messages.select(
        lone.alias("lone"), F.col(conversation).alias("conversation"), F.col(turn).alias("turn"), escape(who).alias("role"),
        _visit(content).alias("content"), (who == LEARNED_ROLE).alias("learned"),
        F.transform(attached, lambda p: F.struct(p["kind"].alias("kind"), p["ref"].alias("ref"))).alias("attached"),
        F.aggregate(attached, F.lit(0).cast("long"), lambda total, p: total + _tokens(p)).alias("tokens"),
    )
    gathered = flat.groupBy("conversation", "lone").agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "content", "learned", "attached"))).alias("turns"),
        F.sum("tokens").alias("attachment_tokens"),
    )

    def segment(text: Column, learned: Column) -> Column:
        return F.struct(text.alias("text"), learned.alias("learned"))

    segments = F.flatten(F.transform("turns", lambda t: F.array(
        segment(F.concat(F.lit(TURN), t["role"], F.lit(CONTENT)), F.lit(False)),
        segment(t["content"], t["learned"]), segment(F.lit(END), F.lit(False)))))
    return gathered.select("conversation", segments.alias("segments"), F.flatten("turns.attached").alias("attachments"), "attachment_tokens")


def read_back(formatted: DataFrame) -> DataFrame:
    """What training texts say: ``(conversation, turns, learned_text, formatted_chars)``.

    ``turns`` is parsed from the joined text alone; ``learned_text`` is the
    unescaped text under the loss mask.
    """
    whole = formatted.select(
        "conversation", F.array_join("segments.text", "").alias("whole"),
        F.array_join(F.transform(F.filter("segments", lambda s: s["learned"]), lambda s: unescape(s["text"])), "").alias("learned_text"))
    turns = F.transform(F.slice(F.split("whole", r"<\|turn\|>"), F.lit(2), F.size(F.split("whole", r"<\|turn\|>"))), lambda t: F.struct(
        unescape(F.substring_index(t, CONTENT, 1)).alias("role"),
        unescape(F.substring_index(F.substring_index(t, CONTENT, -1), END, 1)).alias("text")))
    return whole.select("conversation", turns.alias("turns"), "learned_text", F.length("whole").cast("long").alias("formatted_chars"))
