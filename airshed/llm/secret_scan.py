"""Find secrets in texts: known patterns, and strings that look random."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.sources.tables import read_table

# Kinds of known secrets, in the order in which spans at one place are listed:
# pattern, group to measure and its least length.
ASSIGNED = (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12)
# The next two take a whole run of characters, so the least length can be part
# of the pattern: no shorter match could hide a longer one.
PATTERNS = {
    "assign": ASSIGNED,
    "access": (r"AKIA[A-Z0-9]{14,}", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
}
# A cheap test for each kind that no text with a match fails.
HINTS = {"assign": ("passw", "secret", "token", "apikey", "api_key"), "access": ("akia",), "hex": ()}

# Strings that may be random keys, the window that slides over them, and the
# least entropy of a window in bits a character, by the characters used.
CANDIDATE = r"[A-Za-z0-9+/_-]{20,}"
WINDOW = 20
# Matches whose positions are summed up together.
BLOCK = 128
LEAST_ENTROPY = {r"^[0-9a-fA-F]+$": 3.0, r"^([0-9a-z_-]+|[0-9A-Z_-]+)$": 3.6, r"": 3.9}
# Harmless look-alikes: UUIDs, alphabets and digits in order, documented samples
# (access keys of 40 characters among them). Only the match itself is harmless,
# not what stands beside it.
ALLOWED = (r"(?i)[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}"
           r"|abcdefghij(?:klmnopqrstuvwxyz(?:234567)?)?|0123456789|1234567890"
           r"|[a-z0-9+/]{29}[a-z0-9]examplekey|example|placeholder")


def match_spans(text: Column, pattern: str) -> Column:
    """Start, end (exclusive, in code points) and text of each match.

    Positions are summed up within blocks of matches, then over the blocks, so that
    a text with very many matches takes little more than its length.
    """
    gaps = F.split(text, pattern, -1)
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    empty = F.array().cast("array<struct<start: int, end: int, match: string>>")

    def step(state: Column, x: Column) -> Column:
        start = state["at"] + x["gap"]
        end = start + F.char_length(x["match"])
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(F.struct(
            start.alias("start"), end.alias("end"), x["match"].alias("match")))).alias("spans"))

    def placed(pairs: Column) -> Column:
        """Each block's length and spans from its own start."""
        return F.transform(F.sequence(F.lit(0), F.floor((F.size(pairs) - 1) / BLOCK).cast("int")), lambda b: F.aggregate(
            F.slice(pairs, b * BLOCK + 1, BLOCK), F.struct(F.lit(0).alias("at"), empty.alias("spans")), step))

    def shifted(blocks: Column) -> Column:
        starts = F.aggregate(blocks, F.array(F.lit(0)), lambda s, b: F.concat(s, F.array(F.element_at(s, -1) + b["at"])))
        return _given(starts, lambda at: F.flatten(F.transform(blocks, lambda b, i: F.transform(
            b["spans"], lambda x: F.struct((x["start"] + at[i]).alias("start"), (x["end"] + at[i]).alias("end"),
                                           x["match"].alias("match"))))))
    pairs = F.zip_with(F.transform(F.slice(gaps, 1, F.size(found)), lambda g: F.char_length(g)), found,
                       lambda gap, match: F.struct(gap.alias("gap"), match.alias("match")))
    spans = _given(pairs, lambda p: _given(placed(p), shifted))
    return F.when(F.size(found) > 0, spans).otherwise(empty)


def _given(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is read."""
    return F.transform(F.array(value), use)[0]


def _blanked(text: Column, kind: str) -> Column:
    """The text with spaces in place of each secret of a known kind, as many as it has characters."""
    pattern, group, least = PATTERNS[kind]
    gaps, found = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))

    def blank(match: Column) -> Column:
        spaces = F.repeat(F.lit(" "), F.char_length(match))
        return F.when(F.char_length(F.regexp_extract(match, pattern, group)) >= least, spaces).otherwise(match)
    joined = F.array_join(F.zip_with(gaps, found, lambda gap, match: F.concat(
        gap, F.coalesce(blank(match), F.lit("")))), "")
    return F.when(text.rlike(pattern), joined).otherwise(text)


def highest_entropy(string: Column, window: int = WINDOW) -> Column:
    """Highest Shannon entropy, in bits a character, of any window of a string.

    With counts n of each character, a window's entropy is log2(w) less the
    sum of n log2(n) over w. When the window moves on, only the counts of the
    character that leaves and of the one that enters change.
    """
    chars = F.split(string, "")

    def weigh(n: Column) -> Column:
        return F.when(n > 1, n * F.log2(n)).otherwise(F.lit(0.0))

    def count(of: Column, char: Column) -> Column:
        return F.size(F.filter(of, lambda c: c == char))
    first = F.slice(chars, 1, window)
    total = F.aggregate(F.array_distinct(first), F.lit(0.0), lambda s, c: s + weigh(count(first, c)))

    def step(state: Column, i: Column) -> Column:
        stay, out, new = F.slice(chars, i + 1, window - 1), chars[i - 1], chars[i + window - 1]
        left, gained = count(stay, out), count(stay, new)
        total = state["sum"] - weigh(left + 1) + weigh(left) + weigh(gained + 1) - weigh(gained)
        return F.struct(total.alias("sum"), F.least(state["least"], total).alias("least"))
    moves = F.filter(F.sequence(F.lit(0), F.size(chars) - window), lambda i: i > 0)
    least = F.aggregate(moves, F.struct(total.alias("sum"), total.alias("least")), step, lambda s: s["least"])
    return F.log2(F.lit(float(window))) - least / window


def _known(text: Column, lower: Column, kind: str, place: int) -> Column:
    pattern, group, least = PATTERNS[kind]
    spans = match_spans(text, pattern)
    if group:
        spans = F.filter(spans, lambda s: F.char_length(F.regexp_extract(s["match"], pattern, group)) >= least)
    hinted = reduce(Column.__or__, [F.contains(lower, F.lit(h)) for h in HINTS[kind]], F.lit(False))
    return _labelled(F.when(hinted if HINTS[kind] else text.rlike(pattern), spans), kind, place)


def _labelled(spans: Column, kind: str, place: int) -> Column:
    none = F.array().cast("array<struct<start: int, place: int, end: int, kind: string>>")
    return F.coalesce(F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), F.lit(place).alias("place"), s["end"].alias("end"),
        F.lit(kind).alias("kind"))), none)


def _mixed(string: Column) -> Column:
    return string.rlike("[0-9]") & string.rlike("[A-Za-z]")


def _parts(run: Column) -> Column:
    """What allowed look-alikes leave of a candidate string."""
    def span(start: Column, end: Column) -> Column:
        return F.struct(start.alias("start"), end.alias("end"))
    cuts = F.array_sort(F.concat(
        F.transform(match_spans(run["match"], ALLOWED), lambda a: span(run["start"] + a["start"], run["start"] + a["end"])),
        F.array(span(run["end"], run["end"]))))
    empty = F.array().cast("array<struct<start: int, end: int, match: string>>")

    def step(state: Column, cut: Column) -> Column:
        at, length = state["at"], cut["start"] - state["at"]
        part = F.struct(at.alias("start"), cut["start"].alias("end"),
                        F.substring(run["match"], at - run["start"] + 1, length).alias("match"))
        parts = F.when(length >= WINDOW, F.concat(state["parts"], F.array(part))).otherwise(state["parts"])
        return F.struct(F.greatest(at, cut["end"]).alias("at"), parts.alias("parts"))
    return F.aggregate(cuts, F.struct(run["start"].alias("at"), empty.alias("parts")), step, lambda s: s["parts"])


def _random(text: Column, place: int) -> Column:
    """Spans with a window of high entropy in the parts of candidate strings.

    ``text`` has its known secrets blanked out, so they end a candidate.
    """
    def suspicious(s: Column) -> Column:
        m = s["match"]
        limit = F.coalesce(*[F.when(m.rlike(chars), F.lit(least)) for chars, least in LEAST_ENTROPY.items()])
        return F.when(_mixed(m), highest_entropy(m) >= limit).otherwise(F.lit(False))
    # The look-ahead skips words of letters alone, the bulk of long strings.
    likely = text.rlike(r"[0-9][A-Za-z+/_-]|[A-Za-z+/_-][0-9]")
    runs = F.filter(match_spans(text, CANDIDATE), lambda s: _mixed(s["match"]))
    parts = F.flatten(F.transform(runs, _parts))
    return _labelled(F.when(likely, F.filter(parts, suspicious)), "entropy", place)


def find_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``known_secrets`` and ``random_strings``.

    Both are arrays of (start, place, end, kind), in order, with positions in
    code points and the end exclusive. Known secrets follow ``PATTERNS``. Random
    strings are those of 20 or more key characters, with letters and digits,
    whose highest window entropy reaches the limit for the characters they use.
    Known secrets and allowed look-alikes end a string; what stands on each side
    is judged by itself.
    A NULL or empty text has neither. Rows and columns stay as they are.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    lower = F.lower(text)
    known = F.array_sort(F.concat(*[_known(text, lower, kind, i) for i, kind in enumerate(PATTERNS)]))
    found = docs.withColumn("known_secrets", known)
    blanked = reduce(lambda left, kind: _given(left, lambda t: _blanked(t, kind)), PATTERNS, text)
    return found.withColumn("random_strings", _given(blanked, lambda t: _random(t, len(PATTERNS))))


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def document_secrets(spark, root: str) -> DataFrame:
    """Secrets in each document: counts by kind, a digest and all spans."""
    found = find_secrets(read_table(spark, root, "documents").select("doc_id", "text"))
    known = F.col("known_secrets")
    return found.select(
        "doc_id", *[_count(known, kind).alias(f"n_{kind}") for kind in PATTERNS],
        F.sha2(_joined(known), 256).alias("base_sha256"),
        _joined(F.array_sort(F.concat(known, F.col("random_strings")))).alias("spans"))
