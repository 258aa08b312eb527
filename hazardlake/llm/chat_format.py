"""Chat formatting of conversations whose messages have typed content parts.

Every message is an array of parts: text, image, audio or document. A visitor turns each part into text for
the model - the escaped words of a text part, or a numbered placeholder for an attachment - and records the
attachment's reference, its place and how many tokens the placeholder expands to. A template marks the turns.

Control strings inside texts are escaped with a backslash, so that a message can neither end its own turn nor
start another; ``unescape`` restores the text exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazardlake.llm.words import bind, running

# Tokens that one unit of an attachment expands to: an image tile, a second of audio, a document page.
UNIT_TOKENS = {"image": 256, "audio": 25, "document": 512}

PART = "struct<kind:string,text:string,ref:string,units:bigint>"

TURN_START, TURN_END = "<|turn|>", "<|end|>\n"

# Where a control string of this or another common chat template starts: <| <s> </s> [INST] [/INST] <<SYS>> <</SYS>>
_CONTROL = r"([<\[])(?=\||/?s>|/?INST\]|</?SYS>>)"


def escape(text: Column) -> Column:
    """The text with no control string in it."""
    return F.regexp_replace(F.regexp_replace(text, r"\\", r"\\\\"), _CONTROL, r"$1\\")


def escape_role(role: Column) -> Column:
    """The role on one line: a line end in it would end the role and begin the text."""
    return F.replace(escape(role), F.lit("\n"), F.lit("\\n"))


def unescape_role(role: Column) -> Column:
    """The inverse of ``escape_role``: of the strings that begin with a backslash, only a line end is an ``n``."""
    tokens = F.regexp_extract_all(role, F.lit(r"(?s)(\\n|\\\\|\\|[^\\]+)"), F.lit(1))
    return F.array_join(F.transform(tokens, lambda t: F.when(t == "\\n", F.lit("\n")).otherwise(unescape(t))), "")


def unescape(text: Column) -> Column:
    """The inverse of ``escape``: of each backslash and the one that may follow, the second stays."""
    return F.regexp_replace(text, r"\\(\\?)", "$1")


def text_part(text: Column) -> Column:
    """A message of one text part."""
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"), F.lit(None).cast("string").alias("ref"),
                            F.lit(None).cast("long").alias("units")))


def visit_parts(parts: Column, unit_tokens: dict[str, int] = UNIT_TOKENS) -> tuple[Column, Column]:
    """A message's text for the model, and its attachments (``kind``, ``ref``, ``place``, ``tokens``) in order.

    A part of a kind that ``unit_tokens`` does not name is text. A null text is empty, missing units are one.
    """
    rates = F.create_map(*[F.lit(x) for pair in unit_tokens.items() for x in pair])
    attached = lambda p: F.coalesce(p["kind"].isin(list(unit_tokens)), F.lit(False))

    def visit(parts: Column, edges: Column) -> Column:
        # The texts between two attachments are one text: a control string may begin in one part and end in another.
        def run(i: Column) -> Column:
            start, stop = F.get(edges, i), F.get(edges, i + 1)
            texts = F.transform(F.slice(parts, start + 2, stop - start - 1), lambda p: F.coalesce(p["text"], F.lit("")))
            placeholder = F.concat(F.lit("<|"), F.get(parts, stop)["kind"], F.lit("_"), stop.cast("string"), F.lit("|>"))
            return F.concat(escape(F.array_join(texts, "")), F.coalesce(placeholder, F.lit("")))

        return F.array_join(F.transform(F.sequence(F.lit(0), F.size(edges) - 2), run), "")

    def record(part: Column, i: Column) -> Column:
        tokens = F.element_at(rates, part["kind"]) * F.coalesce(part["units"], F.lit(1))
        return F.when(attached(part), F.struct(part["kind"].alias("kind"), part["ref"].alias("ref"), i.alias("place"),
                                               tokens.cast("long").alias("tokens")))

    places = F.array_compact(F.transform(parts, lambda p, i: F.when(attached(p), i)))
    text = bind(F.struct(parts.alias("parts"), F.concat(F.array(F.lit(-1)), places, F.array(F.size(parts))).alias("edges")),
                lambda message: visit(message["parts"], message["edges"]))
    return text, F.array_compact(F.transform(parts, record))


def format_chats(messages: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One training text per conversation.

    ``messages`` needs ``conv_id``, ``turn``, ``role`` and ``parts`` (an array of kind, text, ref, units).
    Returns ``conv_id``, ``formatted``, ``loss_spans`` (``start`` and ``length``, in code points, of what the
    ``trained_role`` says) and ``attachments``. Messages go by turn, a null turn first and ties by role and
    text. A null role is empty; messages without a ``conv_id`` form one conversation. A conversation is one
    training text, so it has to fit in a row.
    """
    body, attachments = visit_parts(F.coalesce(F.col("parts"), F.array().cast(f"array<{PART}>")))
    role = F.coalesce(F.col("role"), F.lit(""))
    head = F.concat(F.lit(TURN_START), escape_role(role), F.lit("\n"))
    turn = F.struct(F.col("turn"), role.alias("role"), body.alias("body"), head.alias("head"), attachments.alias("attachments"))
    chats = messages.select("conv_id", turn.alias("turn")).groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))

    sizes = F.transform("turns", lambda t: F.length(t["head"]) + F.length(t["body"]) + len(TURN_END))

    def spans(starts: Column) -> Column:
        said = F.transform("turns", lambda t, i: F.when(t["role"] == trained_role, F.struct(
            (F.get(starts, i) + F.length(t["head"])).cast("int").alias("start"), F.length(t["body"]).alias("length"))))
        return F.array_compact(said)

    return chats.select(
        "conv_id",
        F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit(TURN_END))), "").alias("formatted"),
        bind(running(sizes), spans).alias("loss_spans"),
        F.flatten(F.transform("turns", lambda t: t["attachments"])).alias("attachments"))


def read_turns(formatted: Column) -> Column:
    """The turns (``role``, ``text``) read back from a formatted conversation, texts unescaped."""
    marked = F.filter(F.split(formatted, r"<\|turn\|>"), lambda t: t != "")
    bare = F.transform(marked, lambda t: F.left(t, F.length(t) - len(TURN_END)))
    return F.transform(bare, lambda t: F.struct(
        unescape_role(F.substring_index(t, "\n", 1)).alias("role"),
        unescape(F.substring(t, F.length(F.substring_index(t, "\n", 1)) + 2, F.length(t))).alias("text")))


def read_trained(formatted: Column, loss_spans: Column) -> Column:
    """The texts under the loss mask, unescaped, in order."""
    return F.transform(loss_spans, lambda s: unescape(F.substring(formatted, s["start"] + 1, s["length"])))
