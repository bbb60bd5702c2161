"""Finding personal data: known forms, and identifiers that stand where personal data usually stand.

Addresses, phone and card numbers have forms of their own. Other identifiers are
recognised by the words before them. Which words give personal data away is learned
from the corpus itself: seeds of known form induce patterns (the one or two words before
them), patterns are scored by how often personal data follow, other identifiers gain
trust from the patterns they occur with, and so bring in further patterns. Spark keeps
patterns and identifiers as a graph, and scores it in a few rounds of joins.

Positions are characters (code points), end exclusive.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewatch.llm.common import stage, whole
from tidewatch.llm.word_keys import pairs, tokens

KINDS = ("email", "ip", "card", "phone")
OTHER = "other"
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: Runs of digits are taken whole, so no start within one is tried again.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: What may be an identifier of another form: four digits or more, with single letters and separators between them.
IDENTIFIER = re.compile(r"(?<![A-Za-z0-9])[A-Za-z]{0,4}[0-9](?:[\x20./-]?[A-Za-z]?[0-9]){3,}+[A-Za-z]{0,2}")
WORD = re.compile(r"[^\x20\x09-\x0D]+")
CONTEXT = 100

#: A pattern needs so many different identifiers, and so large a share of personal data among all that follows it.
SUPPORT = 3
TRUSTED = 0.5
ROUNDS = 3
#: Patterns counted in one pass over the texts.
PASS = 1 << 20

MENTIONS = T.ArrayType(T.StructType([*[T.StructField(c, T.LongType()) for c in ("near", "wide", "value")],
                                     T.StructField("known", T.BooleanType()),
                                     *[T.StructField(c, T.IntegerType()) for c in ("start", "end")]]))


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses, each from the first character that may belong to it."""
    end = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL_PART:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield start, end
        at = text.find("@", max(end, at + 1))


def luhn(digits: str) -> bool:
    """Whether the last digit of a card number checks the others."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def known_spans(text: str) -> list[tuple[str, int, int]]:
    """Personal data of known form, by kind and then by position."""
    found = [("email", *span) for span in emails(text)]
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) < 4 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and luhn(digits):
            found.append(("card", *m.span()))
    for m in PHONE.finditer(text):
        if 9 <= sum(c in "0123456789" for c in m[0]) <= 15:
            found.append(("phone", *m.span()))
    return found


def words_before(text: str, start: int) -> str:
    """The last two words before a position, if it starts a word itself; brackets and quotes may come between."""
    low = max(0, start - CONTEXT)
    left = text[low:start].rstrip("([{<\"'")
    if not left or WORD.match(left[-1]):
        return ""
    found = WORD.findall(left)
    return " ".join((found[1:] if low else found)[-2:])


def written(spans: list[tuple[str, int, int]]) -> str:
    """Spans as kind:start:end, comma-joined."""
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def context_keys(contexts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the last word, and of the last two words, of each context; 0 where there are none."""
    keys, sizes = tokens(pa.array(contexts, pa.string()))
    last = np.cumsum(sizes) - 2  # the last key of each text marks its end
    near, wide = np.zeros(len(sizes), np.uint64), np.zeros(len(sizes), np.uint64)
    one, two = sizes > 1, sizes > 2
    near[one] = keys[last[one]]
    wide[two] = pairs(keys[last[two] - 1], keys[last[two]])
    return near.view(np.int64), wide.view(np.int64)


def scan(docs: DataFrame) -> DataFrame:
    """The known spans of every document, and where identifiers stand: with the keys of the words before them."""
    schema = T.StructType([T.StructField("row", T.LongType()), docs.schema["doc_id"], T.StructField("known", T.StringType()),
                           T.StructField("mentions", MENTIONS)])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            known, owners, places = [], [], []
            for i, text in enumerate(batch["text"]):
                text = text.as_py()
                spans = known_spans(text)
                known.append(written(spans))
                taken = sorted((start, end) for _, start, end in spans)
                starts = np.array([s for s, _ in taken], int)
                reach = np.maximum.accumulate([e for _, e in taken]) if taken else starts
                for m in IDENTIFIER.finditer(text):
                    before = np.searchsorted(starts, m.end())
                    if not before or reach[before - 1] <= m.start():
                        taken.append(m.span())
                for n, (start, end) in enumerate(taken):
                    context = words_before(text, start)
                    if context:
                        owners.append(i)
                        places.append((context, text[start:end].lower(), n < len(spans), start, end))
            contexts, values, seeds, starts, ends = zip(*places) if places else ([],) * 5
            near, wide = context_keys(list(contexts))
            value = context_value(list(values))
            fields = [pa.array(near), pa.array(wide), pa.array(value), pa.array(seeds, pa.bool_()), pa.array(starts, pa.int32()),
                      pa.array(ends, pa.int32())]
            offsets = np.searchsorted(owners, np.arange(len(known) + 1)).astype(np.int32)
            mentions = pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(fields, names=MENTIONS.elementType.names))
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(row, row + len(known))), batch["doc_id"], pa.array(known, pa.string()),
                                              mentions], names=schema.names)
            row += len(known)

    def context_value(values: list[str]) -> np.ndarray:
        """A key for each identifier, whatever spaces it has."""
        keys, sizes = tokens(pa.array(["".join(v.split()) for v in values], pa.string()))
        return keys[np.cumsum(sizes) - 2].view(np.int64) if values else np.zeros(0, np.int64)

    return stage(docs.select("doc_id", whole(F.col("text")).alias("text")).mapInArrow(read, schema), "personal-data")


def occurrences(docs: DataFrame, patterns: DataFrame) -> DataFrame:
    """``pattern, total``: how often each pattern's words occur in the corpus.

    The texts are read once for every PASS patterns, whose keys go to all tasks.
    """
    numbered = patterns.withColumn("block", F.pmod(F.xxhash64("pattern"), F.lit(patterns.count() // PASS + 1)))
    total = None
    for block in range(numbered.agg(F.max("block")).first()[0] + 1):
        keys = np.sort(np.array([r.pattern for r in numbered.filter(F.col("block") == block).select("pattern").collect()], np.int64))

        def count(batches: Iterator[pa.RecordBatch], keys: np.ndarray = keys) -> Iterator[pa.RecordBatch]:
            n = np.zeros(len(keys) + 1, np.int64)
            for batch in batches:
                for start in range(0, len(batch), 1000):
                    now, _ = tokens(batch["text"][start:start + 1000])
                    for found in (now, pairs(now[:-1], now[1:])):
                        found = found.view(np.int64)
                        at = np.searchsorted(keys, found)
                        n += np.bincount(np.where(keys[np.minimum(at, len(keys) - 1)] == found, at, len(keys)), minlength=len(n))
            seen = np.flatnonzero(n[:-1])
            yield pa.RecordBatch.from_arrays([pa.array(keys[seen]), pa.array(n[seen])], names=["pattern", "n"])

        if len(keys):
            part = docs.select(whole(F.col("text")).alias("text")).mapInArrow(count, "pattern long, n long")
            total = part if total is None else total.unionByName(part)
    return stage(total.groupBy("pattern").agg(F.sum("n").alias("total")), "pattern-totals")


def trusted_patterns(docs: DataFrame, mentions: DataFrame) -> DataFrame | None:
    """``pattern, trust`` of the patterns after which personal data stand, or None if none has enough identifiers.

    A pattern's trust is the share of personal data among everything that follows its
    words; each identifier counts as far as it is trusted itself. One that is not of
    known form is trusted as far as at least one of its patterns is right.
    """
    graph = stage(mentions.select(F.explode(F.array("near", "wide")).alias("pattern"), "value", "known").filter("pattern != 0")
                  .groupBy("pattern", "value").agg(F.count("*").alias("n"), F.max("known").cast("int").alias("known")), "patterns")
    supported = stage(graph.groupBy("pattern").count().filter(F.col("count") >= SUPPORT).select("pattern"), "supported")
    if supported.isEmpty():
        return None
    graph = stage(graph.join(occurrences(docs, supported), "pattern"), "pattern-graph")
    values = graph.groupBy("value").agg(F.max("known").cast("double").alias("sure"))
    for number in range(ROUNDS):
        scored = (graph.join(values, "value").groupBy("pattern")
                  .agg(F.sum("sure").alias("support"), (F.sum(F.col("n") * F.col("sure")) / F.max("total")).alias("trust")))
        scored = stage(scored.filter((F.col("support") >= SUPPORT) & (F.col("trust") >= TRUSTED)).select("pattern", "trust"), "trusted")
        doubt = F.sum(F.log(F.greatest(1 - F.coalesce("trust", F.lit(0.0)), F.lit(1e-9))))
        values = graph.join(scored, "pattern", "left").groupBy("value").agg(
            F.when(F.max("known") == 1, 1.0).otherwise(1 - F.exp(doubt)).alias("sure"))
    return scored


def find_personal_data(docs: DataFrame) -> DataFrame:
    """The spans of every document that look like personal data.

    Returns ``doc_id``, the number of spans of each known form (``n_email, n_ip,
    n_card, n_phone``) and of identifiers found by their context (``n_other``), and
    ``known_spans`` and ``spans`` as text, ``kind:start:end`` joined by commas, by kind
    and then by position. Null and empty texts have no spans; repeated rows are scanned
    each; other columns are left out; an empty table gives an empty result. Texts of any length are read
    whole.
    """
    scanned = scan(docs)
    mentions = scanned.select("row", F.inline("mentions"))
    patterns = trusted_patterns(docs, mentions)
    counts = [F.size(F.expr(f"filter(split(known, ','), s -> startswith(s, '{kind}'))")).cast("long").alias(f"n_{kind}")
              for kind in KINDS]
    if patterns is None:
        return scanned.select("doc_id", *counts, F.lit(0).cast("long").alias("n_other"), F.col("known").alias("known_spans"),
                              F.col("known").alias("spans"))
    unknown = mentions.filter("NOT known").select("row", "start", "end", F.explode(F.array("near", "wide")).alias("pattern"))
    span = F.struct("start", "end")
    others = (unknown.join(patterns, "pattern").groupBy(F.col("row").alias("found_row"))
              .agg(F.sort_array(F.collect_set(span)).alias("others")))
    listed = F.transform("others", lambda s: F.concat_ws(":", F.lit(OTHER), s["start"], s["end"]))
    return scanned.join(others, F.col("row") == F.col("found_row"), "left").select(
        "doc_id", *counts, F.coalesce(F.size("others"), F.lit(0)).cast("long").alias("n_other"), F.col("known").alias("known_spans"),
        F.array_join(F.concat(F.filter(F.array("known"), lambda k: k != ""), F.coalesce(listed, F.array())), ",").alias("spans"))
