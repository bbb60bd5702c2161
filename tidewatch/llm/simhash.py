"""Near duplicates by SimHash.

A document's 64-bit fingerprint is the majority vote of its shingles' hashes.
Documents whose fingerprints differ in few bits are linked, and everything that
links lead to is one group.

Fingerprints within ``radius`` bits agree on at least one of ``radius + 1`` equal
parts, so only those with a part in common are compared: in tiles, every row of
one with every row of the other, by exclusive-or and bit counts. Tiles are sorted
by the number of set bits, and pairs of tiles whose numbers differ by more than
the radius are skipped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.llm.common import stage, whole
from tidewatch.llm.components import connected_components

SEED = 42
#: Rows of a part value that go to one task; larger sets are compared as pairs of tiles.
TILE = 4096
#: Rows compared at once within a task.
BLOCK = 512
BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: bytes, width: int) -> int:
    """The SimHash of a UTF-8 text's ``width``-word shingles, repeats counted; 0 without words."""
    from xxhash import xxh64_intdigest

    words = text.lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(width))) if len(words) >= width else [words]
    hashes = np.array([xxh64_intdigest(b" ".join(s), SEED) for s in shingles], "<u8")
    votes = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 100_000):
        cells = hashes[i:i + 100_000].view(np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)
        votes += (np.bincount(cells.ravel(), minlength=2048).reshape(8, 256) @ BITS).ravel()
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, width: int = 3) -> DataFrame:
    """``doc_id, fingerprint`` (as a signed long) of every document."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), width) for t in batch["text"]], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(prints.view(np.int64))],
                                             names=["doc_id", "fingerprint"])

    texts = docs.select("doc_id", whole(F.col("text")).cast("binary").alias("text"))
    return texts.mapInArrow(hashed, "doc_id long, fingerprint long")


def linked(left: np.ndarray, right: np.ndarray | None, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that join what is within the radius: from each row to the first row of its group in this block.

    ``right`` is None to compare a tile with itself. Both are sorted by bit count.
    """
    def cut(rows: np.ndarray) -> list[tuple[np.ndarray, int, int]]:
        parts = [rows[i:i + BLOCK] for i in range(0, len(rows), BLOCK)]
        return [(p, int(np.bitwise_count(p[0])), int(np.bitwise_count(p[-1]))) for p in parts]

    lefts = cut(left)
    rights = lefts if right is None else cut(right)
    for i, (a, a_least, a_most) in enumerate(lefts):
        for b, b_least, b_most in rights[i if right is None else 0:]:
            if b_least - a_most > radius or a_least - b_most > radius:
                continue
            near = np.bitwise_count(a[:, None] ^ b[None, :]) <= radius
            if a is b and near.sum() == len(a):
                continue
            if not near.any():
                continue
            group_a, group_b, far = np.arange(len(a)), np.arange(len(b)) + len(a), len(a) + len(b)
            while True:
                new_a = np.minimum(group_a, np.where(near, group_b, far).min(axis=1))
                new_b = np.minimum(group_b, np.where(near, new_a[:, None], far).min(axis=0))
                if (new_a == group_a).all() and (new_b == group_b).all():
                    break
                group_a, group_b = new_a, new_b
            every, group = np.concatenate([a, b]), np.concatenate([group_a, group_b])
            moved = group != np.arange(len(group))
            yield every[moved], every[group[moved]]


def tile_links(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Compare the rows of each group; rows come sorted by group, side and bit count."""
    held: list[np.ndarray] = []

    def compare(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
        ends = np.flatnonzero(np.append((rows[1:, 0] != rows[:-1, 0]) | (rows[1:, 1] != rows[:-1, 1]), True)) + 1
        starts = np.append(0, ends[:-1])
        links = []
        for start, end in zip(starts[ends - starts > 1].tolist(), ends[ends - starts > 1].tolist()):
            prints, side = rows[start:end, 3].view(np.uint64), rows[start:end, 2]
            middle = int(np.searchsorted(side, 1))
            pair = rows[start, 1] >> 32 != rows[start, 1] & 0xFFFFFFFF
            links += linked(prints[:middle], prints[middle:] if pair else None, radius)
        if links:
            a, b = (np.concatenate(x).view(np.int64) for x in zip(*links))
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    for batch in batches:
        rows = np.stack([batch[c].to_numpy(zero_copy_only=False) for c in ("part", "tiles", "side", "fingerprint")], axis=1)
        if not len(rows):
            continue
        rows = np.concatenate([*held, rows])
        last = (rows[:, 0] == rows[-1, 0]) & (rows[:, 1] == rows[-1, 1])
        held = [rows[last]]
        yield from compare(rows[~last])
    if held:
        yield from compare(held[0])


def part_values(radius: int) -> Column:
    """The ``radius + 1`` parts of a fingerprint, each with its number in the lowest bits."""
    cuts = [round(64 * i / (radius + 1)) for i in range(radius + 2)]
    return F.array(*[F.shiftleft(F.shiftrightunsigned(F.shiftleft("fingerprint", 64 - high), 64 - high + low), 8)
                     .bitwiseOR(F.lit(i)) if radius else F.col("fingerprint")
                     for i, (low, high) in enumerate(zip(cuts, cuts[1:]))])


def near_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links ``a, b`` that connect all different fingerprints (column ``fingerprint``) within the radius."""
    parts = prints.select("fingerprint", F.bit_count("fingerprint").alias("ones"), F.explode(part_values(radius)).alias("part"))
    # Part values with more rows than a tile: spread over tiles by bit count, and by hash within a count.
    inside = Window.partitionBy("part")
    counts = parts.groupBy("part", "ones").agg(F.count("*").alias("n")).withColumn("all", F.sum("n").over(inside))
    crowded = stage(counts.filter(F.col("all") > TILE).withColumn(
        "before", F.sum("n").over(inside.orderBy("ones")) - F.col("n")), "crowded-parts")
    share = F.pmod(F.xxhash64("fingerprint"), F.lit(1 << 20)) / F.lit(float(1 << 20))
    dealt = (parts.join(crowded.select(F.col("part").alias("p"), F.col("ones").alias("o"), "n", "before"),
                        (F.col("part") == F.col("p")) & (F.col("ones") == F.col("o")), "left")
             .withColumn("tile", F.coalesce(F.floor((F.col("before") + F.col("n") * share) / TILE), F.lit(0)).cast("long")))
    tiles = crowded.select("part", "ones", F.explode(F.sequence(F.floor(F.col("before") / TILE).cast("long"),
                                                                F.floor((F.col("before") + F.col("n") - 1) / TILE).cast("long")))
                           .alias("tile")).groupBy("part", "tile").agg(F.min("ones").alias("low"), F.max("ones").alias("high"))
    pairs = (tiles.alias("l").join(tiles.alias("r"), "part")
             .filter((F.col("l.tile") <= F.col("r.tile")) & (F.col("r.low") - F.col("l.high") <= radius))
             .select("part", F.shiftleft(F.col("l.tile"), 32).bitwiseOR(F.col("r.tile")).alias("tiles"),
                     F.explode(F.array_distinct(F.array(F.struct(F.col("l.tile").alias("tile"), F.lit(0).alias("side")),
                                                        F.struct(F.col("r.tile").alias("tile"), F.when(
                                                            F.col("l.tile") == F.col("r.tile"), 0).otherwise(1).alias("side")))))
                     .alias("x")).select(F.col("part").alias("p2"), "tiles", "x.tile", "x.side"))
    columns = ("part", "tiles", "side", "fingerprint", "ones")
    alone = dealt.filter("p IS NULL").withColumns({"tiles": F.lit(0).cast("long"), "side": F.lit(0)})
    many = (dealt.filter("p IS NOT NULL").withColumnRenamed("tile", "t")
            .join(pairs, (F.col("part") == F.col("p2")) & (F.col("t") == F.col("tile"))))
    work = (alone.select(*columns).unionByName(many.select(*columns)).withColumn("side", F.col("side").cast("long"))
            .repartition("part", "tiles").sortWithinPartitions("part", "tiles", "side", "ones"))
    return work.mapInArrow(lambda batches: tile_links(batches, radius), "a long, b long")


def near_duplicates(docs: DataFrame, width: int = 3, radius: int = 2) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every document.

    Fingerprints (16 hexadecimal digits) are linked when they differ in at most
    ``radius`` bits. ``component_id`` is the smallest id that links lead to, the
    document's own included. Null and empty texts have fingerprint 0 and are
    linked like any other; a null id is never the smallest unless its group has no
    other; repeated rows are each returned; an empty table gives an empty result.
    """
    printed = stage(fingerprints(docs, width), "fingerprints")
    # Documents with the same fingerprint count once from here on.
    unique = stage(printed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "unique-fingerprints")
    roots = connected_components(near_links(unique, radius))
    rooted = stage(unique.join(roots, F.col("fingerprint") == F.col("node"), "left")
                   .select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")), "rooted")
    groups = rooted.groupBy(F.col("root").alias("group")).agg(F.min("first_id").alias("component_id"))
    named = rooted.join(groups, F.col("root") == F.col("group")).select(F.col("fingerprint").alias("print"), "component_id")
    return (printed.join(named, F.col("fingerprint") == F.col("print"))
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"))
