"""Best-fit packing of documents into training sequences, with conflicts.

Documents are placed from the largest to the smallest, each in the fullest
sequence that has room for it and holds nothing it conflicts with: no other
document of its duplicate cluster, and none of its source's lane. The rule on
sources gives way before a new sequence is begun, so it leaves none of them empty.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.common import stage, words

PLACED = "doc_id long, known boolean, source string, piece int, start long, size long, bin_id long, bin_start long"


class OpenBins:
    """Bins by free room; those with the same room and the same bitmap are alike."""

    def __init__(self, capacity: int) -> None:
        self.capacity = capacity
        self.rooms = 0  # bit r is set if a bin has room r
        self.by_room: dict[int, dict[int, list[int]]] = defaultdict(dict)
        self.count = 0

    def put(self, number: int, room: int, held: int) -> None:
        self.by_room[room].setdefault(held, []).append(number)
        self.rooms |= 1 << room

    def tightest(self, size: int, marks: int) -> tuple[int, int] | None:
        """The least room, of at least ``size``, whose bins have one without the marks, and that one's bitmap."""
        rooms = self.rooms >> size << size
        while rooms:
            room = (rooms & -rooms).bit_length() - 1
            held = next((h for h in self.by_room[room] if not h & marks), None)
            if held is not None:
                return room, held
            rooms &= rooms - 1
        return None

    def take(self, size: int, source: int, cluster: int) -> tuple[int, int, int]:
        """The tightest compatible bin, or a new one: its number, its room and its bitmap."""
        found = self.tightest(size, source | cluster) or self.tightest(size, cluster)
        if found is None:
            self.count += 1
            return self.count - 1, self.capacity, 0
        room, held = found
        alike = self.by_room[room]
        number = alike[held].pop()
        if not alike[held]:
            del alike[held]
        if not alike:
            self.rooms ^= 1 << room
        return number, room, held


def place(sizes: np.ndarray, marks: list[tuple[int, int]], capacity: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Bin number and position for documents that come largest first, and the number of bins.

    ``marks`` are each document's bits for its source and its cluster. Documents without words conflict with nothing.
    """
    bins = OpenBins(capacity)
    number, start = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    for i, (size, (source, cluster)) in enumerate(zip(sizes.tolist(), marks)):
        source, cluster = (source, cluster) if size else (0, 0)
        number[i], room, held = bins.take(size, source, cluster)
        start[i] = capacity - room
        bins.put(int(number[i]), room - size, held | source | cluster)
    return number, start, bins.count


def bitmaps(source: pd.Series, cluster: pd.Series, lanes: int) -> list[tuple[int, int]]:
    """A bit for each document's source and lane, and one for its cluster if that has more documents here."""
    lane = source.groupby(source, sort=False).cumcount() % lanes
    codes, n_sources = pd.factorize(source)[0], source.nunique()
    repeated = cluster.where(cluster.duplicated(keep=False))
    groups = pd.factorize(repeated)[0]  # -1: alone, or without a cluster
    base = n_sources * lanes
    return [(1 << (int(c) * lanes + int(k)), 1 << (base + int(g)) if g >= 0 else 0)
            for c, k, g in zip(codes, lane, groups)]


def pack_group(rows: pd.DataFrame, capacity: int, lanes: int) -> pd.DataFrame:
    """Pack one group of documents; full pieces of long ones get bins of their own."""
    rows = rows.assign(full=rows["size"] // capacity, left=rows["size"] % capacity)
    rest = rows[(rows["left"] > 0) | (rows["full"] == 0)].sort_values(["left", "doc_id"], ascending=[False, True],
                                                                      kind="stable")
    number, start, used = place(rest["left"].to_numpy(), bitmaps(rest["source"].fillna("\0"), rest["cluster"], lanes),
                                capacity)
    tail = pd.DataFrame({"doc_id": rest["doc_id"], "known": rest["known"], "source": rest["source"], "piece": rest["full"],
                         "start": rest["full"] * capacity, "size": rest["left"], "bin_id": number, "bin_start": start})
    long = rows.loc[rows.index.repeat(rows["full"])]
    piece = long.groupby(level=0).cumcount()
    whole = pd.DataFrame({"doc_id": long["doc_id"], "known": long["known"], "source": long["source"], "piece": piece,
                          "start": piece * capacity, "size": capacity, "bin_id": used + np.arange(len(long)),
                          "bin_start": 0})
    out = pd.concat([tail, whole], ignore_index=True)
    return out.assign(bin_id=out["bin_id"] + (int(rows["part"].iloc[0]) << 32))


def pack_documents(docs: DataFrame, capacity: int, cluster: Column | None = None, size: Column | None = None,
                   lanes: int = 8, group_rows: int = 50_000) -> DataFrame:
    """Which sequence holds each document, or each piece of one longer than a sequence.

    Returns ``doc_id, source, piece, start, size, bin_id, bin_start``: words
    ``start`` to ``start + size`` of the document stand at ``bin_start`` of the
    sequence. ``size`` defaults to the number of words. ``cluster`` marks
    duplicates that must not meet in one sequence (null: none). A source's
    documents take turns in ``lanes`` lanes, and a sequence takes a second document of
    a lane only where it would otherwise need a new sequence.

    Documents are dealt by a hash of the id to groups of about ``group_rows``, and
    each group is packed on its own.
    Null and empty texts are placed with size 0 beside others, a null source is a source of its
    own, repeated rows are placed each, and an empty table gives an empty result. Other
    columns are ignored, whatever their names.
    """
    size = F.size(words(F.col("text"))) if size is None else size
    cluster = F.lit(None) if cluster is None else cluster
    sized = stage(docs.select(F.coalesce("doc_id", F.lit(0)).alias("doc_id"), F.col("doc_id").isNotNull().alias("known"),
                              F.col("source").cast("string").alias("source"),
                              cluster.cast("string").alias("cluster"), size.cast("long").alias("size")), "pack-sizes")
    groups = sized.count() // group_rows + 1
    dealt = sized.withColumn("part", F.pmod(F.xxhash64("doc_id", "size"), F.lit(groups)))
    packed = dealt.groupBy("part").applyInPandas(lambda rows: pack_group(rows, capacity, lanes), PLACED)
    return packed.withColumn("doc_id", F.when(F.col("known"), F.col("doc_id"))).drop("known")
