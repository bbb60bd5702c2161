"""Finding secrets in texts: known forms, and strings too random to be words.

Positions are characters (code points), end exclusive.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.common import whole

ASSIGNED = (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8)
ACCESS_KEY = (r"AKIA[A-Z0-9]+", 0, 16)
HEX = (r"[0-9a-f]{32,}", 0, 32)
#: Kind to its pattern, and the group that must have at least so many characters.
KNOWN_FORMS = {"assign": ASSIGNED, "access": ACCESS_KEY, "hex": HEX}

#: Strings that may be random, and the window over which their entropy is taken.
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
CHARACTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
WINDOW = 20
#: The known forms where they are long enough, or else a candidate (the last group).
KNOWN_OR_CANDIDATE = (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]{8,}"""
                      rf"|AKIA[A-Z0-9]{{12,}}|[0-9a-f]{{32,}}|({CANDIDATE})")
#: Character class to the bits per character from which a window counts as random; the first that matches holds.
ENTROPY = {r"^[0-9a-fA-F]+$": 3.1, r"^([a-z]+|[A-Z]+)$": 3.7, r"^[A-Za-z]+$": 4.0, r"^[A-Za-z_/=+-]+$": 4.1, r"": 3.6}
#: Harmless strings: numbers, ruled lines and UUIDs.
ALLOWED = r"^([0-9_/=+-]+|[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12})$"
#: Marked examples and alphabets; they excuse only the part between separators that they stand in.
ALLOWED_PART = r"(?i)example|placeholder|abcdefghij|0123456789"


SPANS = "array<struct<start:int,end:int,found:string>>"


def matches(text: Column, pattern: str, group: int = 0, least: int = 1) -> Column:
    """Non-overlapping matches from the left, as an array of (start, end, found); short groups are dropped.

    The pieces between matches and the matches themselves make up the text, so
    their running length gives the positions. They are walked in blocks, about as
    many as a block has matches, because an array is copied whenever it grows.
    """
    regex = F.lit(pattern)
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, regex, F.lit(0)).alias("hit"),
                         F.regexp_extract_all(text, regex, F.lit(group)).alias("key"))

    def length(part: Column) -> Column:
        return F.length(part["gap"]) + F.coalesce(F.length(part["hit"]), F.lit(0))

    def in_blocks(parts: Column) -> Column:
        side = F.ceil(F.sqrt(F.size(parts))).cast("int")
        return F.transform(F.sequence(F.lit(1), F.size(parts), side), lambda first: F.slice(parts, first, side))

    def place(done: Column, block: Column) -> Column:
        total = F.aggregate(block, done["at"], lambda at, part: at + length(part))
        return F.struct(total.alias("at"), F.array_append(done["blocks"], F.struct(done["at"], block.alias("parts"))).alias("blocks"))

    def step(done: Column, part: Column) -> Column:
        end = done["at"] + length(part)
        span = F.struct((done["at"] + F.length(part["gap"])).alias("start"), end.alias("end"), part["hit"].alias("found"))
        return F.struct(end.alias("at"), F.when(F.length(part["key"]) >= least, F.array_append(done["spans"], span))
                        .otherwise(done["spans"]).alias("spans"))

    none = F.array().cast(SPANS)
    no_blocks = F.array().cast("array<struct<at:int,parts:array<struct<gap:string,hit:string,key:string>>>>")
    # A one-element array names the parts, so that they are found once.
    blocks = F.flatten(F.transform(F.array(parts), in_blocks))
    placed = F.aggregate(blocks, F.struct(F.lit(0).alias("at"), no_blocks.alias("blocks")), place)["blocks"]
    walked = F.flatten(F.transform(placed, lambda b: F.aggregate(
        b["parts"], F.struct(b["at"].alias("at"), none.alias("spans")), step)["spans"]))
    return F.when(text.rlike(pattern), walked).otherwise(none)


def peak_entropy(text: Column, window: int) -> Column:
    """The highest Shannon entropy, in bits per character, of any window of a text of ``CHARACTERS``.

    With counts n of a window's characters it is log2(window) - sum(n * log2(n)) / window.
    The counts are carried along as a string with one character for each count. Each step counts one
    character more (a positive position) or less (a negative one), and corrects the sum.
    """
    def part(n: Column) -> Column:
        return F.when(n > 1, n * F.log2(n)).otherwise(F.lit(0.0))

    def step(state: Column, at: Column) -> Column:
        slot = F.position(F.substring(text, F.abs(at), F.lit(1)), F.lit(CHARACTERS))
        before = F.ascii(F.substring(state["counts"], slot, F.lit(1))) - 64
        after = before + F.signum(at).cast("int")
        total = state["total"] + part(after) - part(before)
        return F.struct(F.overlay(state["counts"], F.char(after + 64), slot, F.lit(1)).alias("counts"), total.alias("total"),
                        F.when(at <= 0, F.least(state["least"], total)).otherwise(state["least"]).alias("least"))

    moves = F.when(F.length(text) > window, F.flatten(F.transform(
        F.sequence(F.lit(window + 1), F.length(text)), lambda at: F.array(at, window - at)))).otherwise(F.array().cast("array<int>"))
    steps = F.concat(F.sequence(F.lit(1), F.lit(window)), F.array(F.lit(0)), moves)  # 0: the first window is full
    start = F.struct(F.lit("@" * len(CHARACTERS)).alias("counts"), F.lit(0.0).alias("total"), F.lit(float("inf")).alias("least"))
    return F.log2(F.lit(float(window))) - F.aggregate(steps, start, step)["least"] / window


def looks_random(found: Column, window: int = WINDOW) -> Column:
    """Whether a candidate is outside the allow-list and random enough for its character class.

    Long strings are cut into pieces that overlap by a window less one, so every window is seen.
    """
    parts = F.filter(F.split(found, "[+/_=-]"), lambda part: ~part.rlike(ALLOWED_PART))
    found = F.when(found.rlike(ALLOWED_PART), F.array_join(parts, "-")).otherwise(found)
    limit = reduce(lambda rest, c: F.when(found.rlike(c[0]), c[1]).otherwise(rest), reversed(ENTROPY.items()),
                   F.lit(99.0))
    pieces = F.transform(F.sequence(F.lit(1), F.greatest(F.lit(1), F.length(found) - window + 1), F.lit(200)),
                         lambda at: F.substring(found, at, F.lit(199 + window)))
    return (F.length(found) >= window) & ~found.rlike(ALLOWED) & F.exists(
        pieces, lambda piece: peak_entropy(piece, window) >= limit)


def listed(spans: Column, order: Callable[[Column], Column]) -> Column:
    """Spans as kind:start:end, comma-joined, by start and then by kind."""
    ranked = F.sort_array(F.transform(spans, lambda s: F.struct(s["start"], order(s["kind"]), s["end"], s["kind"])))
    return F.array_join(F.transform(ranked, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def scan_secrets(docs: DataFrame) -> DataFrame:
    """The spans of every document that look like secrets.

    Returns ``doc_id``, the number of spans of each known form (``n_assign,
    n_access, n_hex``) and of random strings (``n_random``), and ``known_spans``
    and ``spans`` as text, ``kind:start:end`` joined by commas. What a known form
    has taken is not examined for randomness. Null and empty texts have
    no spans; repeated rows are scanned each; an empty table gives an empty result.
    Other columns are ignored, whatever their names.
    """
    kinds = [*KNOWN_FORMS, "random"]

    def order(kind: Column) -> Column:
        return F.array_position(F.array(*map(F.lit, kinds)), kind)

    def of_kind(kind: str, spans: Column) -> Column:
        return F.transform(spans, lambda s: F.struct(F.lit(kind).alias("kind"), s["start"], s["end"]))

    text = F.col("text")
    found = docs.select("doc_id", whole(F.col("text")).alias("text"))
    found = found.select("doc_id", *[matches(text, *form).alias(kind) for kind, form in KNOWN_FORMS.items()],
                         matches(text, KNOWN_OR_CANDIDATE, 1).alias("candidates"))
    known = F.concat(*[of_kind(kind, F.col(kind)) for kind in KNOWN_FORMS])
    found = found.withColumn("known", known).withColumn("random", F.filter("candidates", lambda c: looks_random(c["found"])))
    return found.select("doc_id", *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in kinds],
                        listed(F.col("known"), order).alias("known_spans"),
                        listed(F.concat("known", of_kind("random", F.col("random"))), order).alias("spans"))
