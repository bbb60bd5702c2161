"""Quality rules: plain counts, and how much a text reads like trusted ones.

Words and word pairs are hashed to BUCKETS buckets. One multinomial over the
buckets comes from trusted texts and one from the whole corpus; a text's score is
the logarithm of their likelihood ratio, divided by its number of terms.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.common import SPACES, stage, whole, words

BUCKETS = 1 << 20
SYMBOLS = "#*$%&|<>"
WINDOW = 8
FEWEST_WORDS = 20
MOST_REPEATED = 30  # percent of the words
#: Ids of trusted texts that are sent to all tasks at most.
MOST_SENT = 1_000_000


def pair_hashes(hashes: Column) -> Column:
    """A hash for each pair of neighbouring words, from the words' hashes."""
    pairs = F.transform(F.sequence(F.lit(2), F.size(hashes)), lambda i: F.xxhash64(F.get(hashes, i - 2), F.get(hashes, i - 1)))
    return F.when(F.size(hashes) > 1, pairs).otherwise(F.array().cast("array<long>"))


def terms(hashes: Column, pairs: Column) -> Column:
    """The buckets of a text's words and word pairs."""
    return F.transform(F.concat(hashes, pairs), lambda h: F.pmod(h, F.lit(BUCKETS)).cast("int"))


def word_hashes(text: Column) -> Column:
    """A hash for each word of a text, in order."""
    return F.transform(words(text), lambda w: F.xxhash64(w))


def likelihood_ratios(docs: DataFrame, trusted: DataFrame, smoothing: float = 4.0) -> DataFrame:
    """``bucket, ratio`` for every bucket seen: the logarithm of its share in trusted texts over that in all.

    ``trusted`` lists the ids of trusted texts. Every bucket counts as seen
    ``smoothing`` times more, as often in trusted texts as the average term, so a
    rare term says little about a text. Without trusted texts all ratios are 0.
    """
    ids = trusted.select(F.col("doc_id").alias("trusted_id")).distinct()
    if ids.count() <= MOST_SENT:  # beyond that, the texts are sorted by id to meet them
        ids = F.broadcast(ids)
    seen = (docs.select("doc_id", "text").join(ids, F.col("doc_id") == F.col("trusted_id"), "left")
            .select(F.col("trusted_id").isNotNull().alias("good"), word_hashes(F.col("text")).alias("hashes"))
            .select("good", F.explode(terms(F.col("hashes"), pair_hashes(F.col("hashes")))).alias("bucket"))
            .groupBy("bucket").agg(F.count("*").alias("n"), F.count_if("good").alias("n_good")))
    counts = stage(seen, "term-counts")
    total, good = counts.agg(F.sum("n"), F.sum("n_good")).first()
    share = good / total if good else 1.0
    ratio = F.log((F.col("n_good") + smoothing * share) / ((F.col("n") + smoothing) * share)) if good else F.lit(0.0)
    return counts.select("bucket", ratio.alias("ratio"))


def by_position(ratios: DataFrame) -> DataFrame:
    """One row with the ratios of all BUCKETS buckets as an array."""
    every = ratios.sparkSession.range(BUCKETS).join(ratios, F.col("id") == F.col("bucket"), "left")
    placed = F.sort_array(F.collect_list(F.struct("id", F.coalesce("ratio", F.lit(0.0)).alias("ratio"))))
    return every.agg(placed.alias("placed")).select(F.col("placed.ratio").alias("ratios"))


def repeated_words(pairs: Column) -> tuple[Column, Column]:
    """For two steps: hashes of all WINDOW-word windows, and from column ``windows`` the words in repeated ones.

    Windows are sorted by hash, so equal ones are neighbours; the words they cover
    are counted by walking through their positions.
    """
    windows = F.when(F.size(pairs) >= WINDOW, F.transform(
        F.sequence(F.lit(0), F.size(pairs) - WINDOW + 1), lambda i: F.xxhash64(*[F.get(pairs, i + k) for k in range(0, WINDOW, 2)])))
    placed = F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    return windows, F.when(F.size(F.array_distinct("windows")) < F.size("windows"), placed)


def covered(placed: Column) -> Column:
    """The number of words in windows that occur more than once."""
    def same(at: Column, row: Column) -> Column:
        return F.coalesce(F.get(placed, at)["hash"] == row["hash"], F.lit(False))

    twice = F.sort_array(F.transform(F.filter(placed, lambda r, i: same(i - 1, r) | same(i + 1, r)), lambda r: r["at"]))
    start = F.struct(F.lit(0).alias("words"), F.lit(-WINDOW).alias("last"))
    walked = F.aggregate(twice, start, lambda s, at: F.struct(
        (s["words"] + F.least(F.lit(WINDOW), at - s["last"])).alias("words"), at.alias("last")))
    return F.coalesce(walked["words"], F.lit(0)).cast("long")


def judge_quality(docs: DataFrame, ratios: DataFrame, least_score: float) -> DataFrame:
    """Counts, score and verdict of every document.

    Returns ``doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, score, kept``. A text fails the plain rules with fewer than
    FEWEST_WORDS words, or with more than MOST_REPEATED percent of its words in
    repeated windows; it is kept if it passes them and scores ``least_score`` or
    more. ``ratios`` comes from ``likelihood_ratios``. Null and empty texts have no
    words, score 0 and fail; repeated rows are each judged; an empty table gives an
    empty result.
    """
    text = whole(F.col("text"))
    lines = F.filter(F.split(text, "\n", -1), lambda line: F.translate(line, " " + SPACES, "") != "")
    counted = docs.select(
        "doc_id", word_hashes(F.col("text")).alias("hashes"),
        F.length(F.translate(text, " " + SPACES, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"), lines.alias("lines"))
    windows, placed = repeated_words(F.col("pairs"))
    counted = counted.withColumn("pairs", pair_hashes(F.col("hashes"))).select(
        "doc_id", F.size("hashes").cast("long").alias("n_words"),
        "word_chars", "n_symbols", terms(F.col("hashes"), F.col("pairs")).alias("terms"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"), windows.alias("windows"))
    counted = counted.withColumn("placed", placed).withColumn("n_repeat_words", covered(F.col("placed")))
    results = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    table = stage(by_position(ratios), "term-ratios").scalar()
    total = F.aggregate("terms", F.lit(0.0), lambda s, t: s + F.get("ratios", t))
    counted = counted.withColumn("ratios", table).select(
        *results, F.when(F.size("terms") > 0, total / F.size("terms")).otherwise(0.0).alias("score"))
    failed = (F.col("n_words") < FEWEST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    return counted.withColumn("base_failed", failed).select(
        *results, "base_failed", "score", (~F.col("base_failed") & (F.col("score") >= least_score)).alias("kept"))
