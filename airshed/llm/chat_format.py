"""Format conversations of typed content parts for training.

A turn's content is a list of parts: text, images, audio and documents. Each
kind has its own rule for what it shows in the text and how many tokens a
model puts in its place, so a new kind is one more entry in ``media_kinds``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
PART = ("struct<kind: string, text: string, uri: string, width: int, height: int, "
        "seconds: double, pages: int>")

# Strings that a model or template reads as control: <|name|>, <s>, </s>,
# [INST] and [/INST]. Group 2 takes the backslashes that escaping adds.
CONTROL = r"([<\[])(\\*)(\|\w+\|>|/?s>|/?INST\])"
ESCAPED = r"([<\[])\\(\\*)(\|\w+\|>|/?s>|/?INST\])"


def escape(text: str | Column) -> Column:
    """Break control strings by a backslash after their first character."""
    return F.regexp_replace(text, CONTROL, r"$1\\$2$3")


def unescape(text: str | Column) -> Column:
    """Undo ``escape`` exactly, also for texts that held backslashes before."""
    return F.regexp_replace(text, ESCAPED, "$1$2$3")


def media_kinds(patch: int = 28, audio_rate: float = 25.0, page_tokens: int = 512) -> dict:
    """Tokens that one part of each kind expands to.

    An image has one for each square patch of pixels, audio ``audio_rate`` a
    second, a document ``page_tokens`` a page.
    """
    return {
        "image": lambda p: F.ceil(p["width"] / patch) * F.ceil(p["height"] / patch),
        "audio": lambda p: F.ceil(p["seconds"] * audio_rate),
        "document": lambda p: p["pages"] * page_tokens,
    }


def text_part(text: str | Column) -> Column:
    """Content of one text part."""
    null = {name: F.lit(None).cast(kind).alias(name) for name, kind in
            (field.split(": ") for field in PART[7:-1].split(", "))}
    return F.array(F.struct(*(null | {"kind": F.lit("text").alias("kind"),
                                      "text": F.col(text).alias("text")}).values()))


def format_chats(turns: DataFrame, kinds: dict | None = None, id_col: str = "conv_id",
                 turn_col: str = "turn", role_col: str = "role", parts_col: str = "parts") -> DataFrame:
    """One formatted text per conversation, with its loss mask and attachments.

    ``turns`` has one row per turn; ``parts`` is an array of ``PART``. Returns
    the id, ``n_turns``, ``formatted``, ``loss_spans`` (start and length in
    code points of what assistants say) and ``attachments`` (turn number, kind,
    uri and expanded tokens). The n-th attachment belongs to the n-th
    placeholder ``<|image|>``, ``<|audio|>`` or ``<|document|>``.

    Turns come in order of their number, NULL first; ties by role, then by
    content, and repeated rows all stay. NULL roles, texts and parts are empty.
    A part of an unknown kind shows its text. Media without a size expand to
    one token. A conversation becomes one string, so it must fit in one.
    """
    kinds = kinds or media_kinds()
    parts = F.coalesce(F.col(parts_col), F.array().cast(f"array<{PART}>"))

    media = F.filter(F.transform(parts, lambda p, i: F.when(p["kind"].isin(*kinds), i)), lambda i: i.isNotNull())

    def stretch(n: Column) -> Column:
        """The text between two media parts, escaped as a whole, and the placeholder after it.

        Control strings that lie across text parts are broken too.
        """
        start, stop = F.coalesce(F.get(media, n - 1) + 1, F.lit(0)), F.coalesce(F.get(media, n), F.size(parts))
        texts = F.transform(F.slice(parts, start + 1, stop - start), lambda p: F.coalesce(p["text"], F.lit("")))
        place = F.concat(F.lit("<|"), F.get(parts, stop)["kind"], F.lit("|>"))
        return F.concat(escape(F.array_join(texts, "")), F.coalesce(place, F.lit("")))

    def tokens(part: Column) -> Column:
        count = F.coalesce(*[F.when(part["kind"] == kind, size(part)) for kind, size in kinds.items()])
        return F.greatest(count, F.lit(1)).cast("long")

    head = F.concat(F.lit(TURN), escape(F.coalesce(F.col(role_col), F.lit(""))), F.lit(TEXT))
    pieces = turns.select(
        F.col(id_col).alias("id"), F.col(turn_col).alias("turn"), F.col(role_col).alias("role"),
        head.alias("head"),
        F.array_join(F.transform(F.sequence(F.lit(0), F.size(media)), stretch), "").alias("body"),
        F.transform(F.filter(parts, lambda p: p["kind"].isin(*kinds)), lambda p: F.struct(
            F.col(turn_col).alias("turn"), p["kind"].alias("kind"), p["uri"].alias("uri"),
            tokens(p).alias("tokens"))).alias("media"))
    length = F.char_length("head") + F.char_length("body") + len(END)
    order = Window.partitionBy("id").orderBy("turn", "role", "body")
    start = F.coalesce(F.sum(length).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = pieces.withColumn("place", F.row_number().over(order)).withColumn("start", start)
    whole = placed.groupBy("id").agg(
        F.count("*").alias("n_turns"),
        F.array_sort(F.collect_list(F.struct(
            "place", F.concat("head", "body", F.lit(END)).alias("piece"), "media",
            F.when(F.col("role") == "assistant", F.struct(
                (F.col("start") + F.char_length("head")).alias("start"),
                F.char_length("body").alias("length"))).alias("loss")))).alias("turns"))
    return whole.select(
        F.col("id").alias(id_col), "n_turns", F.array_join("turns.piece", "").alias("formatted"),
        F.filter("turns.loss", lambda x: x.isNotNull()).alias("loss_spans"),
        F.flatten("turns.media").alias("attachments"))


def read_turns(formatted: str | Column) -> Column:
    """The roles and texts of a formatted conversation, unescaped."""
    turns = F.filter(F.split(formatted, r"<\|turn\|>"), lambda _, i: i > 0)

    def read(turn: Column) -> Column:
        halves = F.split(F.substring_index(turn, END, 1), r"<\|text\|>")
        return F.struct(unescape(halves[0]).alias("role"), unescape(halves[1]).alias("text"))
    return F.transform(turns, read)


def loss_text(formatted: str | Column, spans: str | Column) -> Column:
    """All text under the loss mask, unescaped."""
    return F.array_join(F.transform(
        spans, lambda s: unescape(F.substring(formatted, s["start"].cast("int") + 1, s["length"]))), "")


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format text-only conversations and digest what reads back from them."""
    chats = format_chats(conversations.withColumn("parts", text_part("text")))
    read = chats.select("conv_id", "formatted", read_turns("formatted").alias("turns"),
                        loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"))
