"""Hard negatives: vectors of another class that are nearly as similar to an anchor as one of its own.

Similarity is the inner product. One more component, sqrt(M² - |x|²) for the longest
length M, puts all candidates x at the same distance from the origin, so the largest
product is the smallest distance, and a cover tree can search for it: each level's
nodes cover their points within half the radius of the level above. Node radii bound
the products of everything below. The search opens the most promising node first,
passes by nodes whose products all lie outside the wanted windows or below what is
already found, and multiplies the points at the leaves exactly.

Candidates are dealt to trees of about TREE rows, and anchors to blocks of BLOCK. Every
block meets every tree in a task of its own, and the best of all trees are merged.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.llm.common import stage

#: Rows of a tree, anchors of a block, anchors searched for at once, and points below which a node is not divided.
TREE = 8192
BLOCK = 4096
ANCHORS = 256
LEAF = 64

TREE_COLUMNS = ("part long, ids array<long>, labels array<long>, points binary, parents array<int>, centres array<int>, "
                "radii array<double>, starts array<int>, ends array<int>")
FOUND_COLUMNS = "anchor_id long, number int, vec_id long, score long"


def matrix(vectors: pa.ListArray) -> np.ndarray:
    """The vectors as rows; shorter ones end in zeros."""
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(sizes), int(sizes.max(initial=0))))
    out[np.arange(out.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def lifted(points: np.ndarray) -> np.ndarray:
    """The points with the component that makes all of them equally long."""
    squares = (points ** 2).sum(axis=1)
    return np.column_stack([points, np.sqrt(squares.max(initial=0) - squares)])


def grow(points: np.ndarray) -> tuple[np.ndarray, list[tuple[int, int, float, int, int]]]:
    """A cover tree: an order of the points, and for each node its parent, centre, radius and own part of that order.

    Points of a node that no child covers stay with the node itself.
    """
    order, nodes, waiting = [], [], [(-1, 0, np.arange(len(points)))]
    while waiting:
        parent, centre, members = waiting.pop()
        far = np.linalg.norm(points[members] - points[centre], axis=1)
        radius, own = far.max(), [members]
        if len(members) > LEAF and radius > 0:
            own, number = [], len(nodes)
            while len(members):  # the first point left covers all others within half the radius
                near = np.linalg.norm(points[members] - points[members[0]], axis=1) <= radius / 2
                if near.sum() > LEAF // 4:
                    waiting.append((number, members[0], members[near]))
                else:
                    own.append(members[near])
                members = members[~near]
        kept = np.sort(np.concatenate([*own, np.zeros(0, int)]))
        nodes.append((parent, centre, float(radius), len(order), len(order) + len(kept)))
        order += kept.tolist()
    return np.array(order, int), nodes


def plant(rows: pa.Table) -> pa.Table:
    """The tree of one part of the candidates, its points in the tree's order."""
    rows = rows.combine_chunks().sort_by("vec_id")
    points = matrix(rows["vector"].combine_chunks())
    order, nodes = grow(lifted(points))
    place = np.argsort(order)
    parents, centres, radii, starts, ends = zip(*nodes)
    columns = [rows["part"][:1].to_pylist(), [rows["vec_id"].to_numpy()[order]], [rows["label"].to_numpy()[order]],
               [points[order].tobytes()], [parents], [place[list(centres)]], [radii], [starts], [ends]]
    kinds = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary(), pa.list_(pa.int32()), pa.list_(pa.int32()),
             pa.list_(pa.float64()), pa.list_(pa.int32()), pa.list_(pa.int32())]
    return pa.table([pa.array(c, k) for c, k in zip(columns, kinds)], names=[c.split()[0] for c in TREE_COLUMNS.split(", ")])


class Best:
    """The highest scores so far for every anchor and window, ties to the smaller id."""

    def __init__(self, lows: np.ndarray, highs: np.ndarray, most: int) -> None:
        self.lows, self.highs = lows, highs
        self.scores = np.full((*lows.shape, most), -np.inf)
        self.ids = np.full((*lows.shape, most), np.iinfo(np.int64).max)

    def wanted(self, who: np.ndarray, least: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Whether scores between these bounds could still matter to the anchors."""
        floor = np.maximum(self.lows[who], self.scores[who, :, -1])
        return ((most[:, None] >= floor) & (least[:, None] <= self.highs[who])).any(axis=1)

    def add(self, who: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Take in each anchor's scores (-inf: not allowed) for rows whose ids rise."""
        order = np.argsort(-scores, axis=1, kind="stable")
        falling = np.take_along_axis(scores, order, axis=1)
        size = self.scores.shape[2]
        for window in range(self.lows.shape[1]):
            first = (falling > self.highs[who, window, None]).sum(axis=1)
            at = first[:, None] + np.arange(size)
            inside = at < scores.shape[1]
            at = np.minimum(at, scores.shape[1] - 1)
            new = np.take_along_axis(falling, at, axis=1)
            new = np.where(inside & (new >= self.lows[who, window, None]), new, -np.inf)
            both = np.concatenate([self.scores[who, window], new], axis=1)
            names = np.concatenate([self.ids[who, window], ids[np.take_along_axis(order, at, axis=1)]], axis=1)
            top = np.lexsort((names, -both), axis=1)[:, :size]
            self.scores[who, window] = np.take_along_axis(both, top, axis=1)
            self.ids[who, window] = np.take_along_axis(names, top, axis=1)


def search(tree: dict[str, np.ndarray], anchors: dict[str, np.ndarray], best: Best, same: bool) -> int:
    """Fill ``best`` with rows of the anchors' own (``same``) or another label; returns how many nodes were opened."""
    points, queries = tree["points"], anchors["points"]
    total = (points ** 2).sum(axis=1).max() + (queries ** 2).sum(axis=1)  # squared distance plus twice the product
    slack = 1e-9 * total

    def bounds(who: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The least and the highest product of each anchor with anything below each node."""
        far = np.sqrt(np.maximum(total[who, None] - 2 * queries[who] @ points[tree["centres"][nodes]].T, 0))
        radii = tree["radii"][nodes]
        limits = [(total[who, None] - d ** 2) / 2 for d in (far + radii, np.maximum(far - radii, 0))]
        return limits[0] - slack[who, None], limits[1] + slack[who, None]

    everyone = np.arange(len(queries))
    least, most = bounds(everyone, np.array([0]))
    waiting, opened = [(-most.max(), 0, everyone, least[:, 0], most[:, 0])], 0
    while waiting:
        _, node, who, least, most = heappop(waiting)
        who = who[best.wanted(who, least, most)]
        if not len(who):
            continue
        opened += 1
        own = slice(tree["starts"][node], tree["ends"][node])
        if own.stop > own.start:
            scores = queries[who] @ points[own].T
            allowed = (anchors["labels"][who, None] == tree["labels"][own]) == same
            allowed &= anchors["ids"][who, None] != tree["ids"][own]
            best.add(who, np.where(allowed, scores, -np.inf), tree["ids"][own])
        children = np.flatnonzero(tree["parents"] == node)
        if len(children):
            least, most = bounds(who, children)
            for i, child in enumerate(children.tolist()):
                heappush(waiting, (-most[:, i].max(), child, who, least[:, i], most[:, i]))
    return opened


def best_rows(trees: DataFrame, anchors: DataFrame, parts: int, blocks: int, most: int, same: bool) -> DataFrame:
    """For each anchor and window, the ``most`` best rows with their rank.

    ``anchors`` has ``vec_id, label, vector, lows, highs``: the least and the highest score of each window.
    """
    def meet(planted: pa.Table, block: pa.Table) -> pa.Table:
        found = [np.zeros((4, 0), np.int64)]
        if len(planted) and len(block):
            row = planted.to_pydict()
            tree = {c: np.array(row[c][0]) for c in ("ids", "labels", "parents", "centres", "radii", "starts", "ends")}
            points = np.frombuffer(row["points"][0]).reshape(len(row["ids"][0]), -1)
            found += [best_of(tree, points, block.slice(start, ANCHORS).combine_chunks()) for start in range(0, len(block), ANCHORS)]
        ids, numbers, names, scores = np.concatenate(found, axis=1)
        return pa.table({"anchor_id": ids, "number": numbers.astype(np.int32), "vec_id": names, "score": scores})

    def best_of(tree: dict[str, np.ndarray], points: np.ndarray, chosen: pa.Table) -> np.ndarray:
        """Anchor, window, row and score of the best rows of one tree."""
        queries = matrix(chosen["vector"].combine_chunks())
        wide = max(points.shape[1], queries.shape[1])
        points, queries = (np.pad(x, ((0, 0), (0, wide - x.shape[1]))) for x in (points, queries))
        ids, labels = (chosen[c].to_numpy() for c in ("vec_id", "label"))
        best = Best(*(np.array(chosen[c].to_pylist(), float) for c in ("lows", "highs")), most)
        search(tree | {"points": points}, {"ids": ids, "labels": labels, "points": queries}, best, same)
        who, number, _ = at = np.nonzero(best.scores > -np.inf)
        return np.stack([ids[who], number, best.ids[at], best.scores[at].astype(np.int64)])

    def numbers(count: int) -> Column:
        """A row for each number below the count. Both sides' keys are of one type, or equal ones would part."""
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))

    # Both sides are shuffled as they are. In a join, Spark takes the anchors for small before they are
    # repeated for every tree, and would broadcast all the copies.
    trees = trees.withColumn("block", numbers(blocks))
    dealt = anchors.select("vec_id", "label", "vector", "lows", "highs", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block"),
                           numbers(parts).alias("part"))
    found = trees.groupBy("part", "block").cogroup(dealt.groupBy("part", "block")).applyInArrow(meet, FOUND_COLUMNS)
    ranked = Window.partitionBy("anchor_id", "number").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= most)


def mine_hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10,
                        window: tuple[int, int] = (30, 90), scale: int = 256) -> DataFrame:
    """For each anchor and each of its best ``positives``, the best ``negatives`` within a window of the positive's score.

    ``vectors`` has ``vec_id, label, embedding``; ``anchors`` marks the rows to search
    for. Components are multiplied by ``scale`` and rounded down, so scores (inner
    products) are whole numbers; they are exact below 2**53. Positives are the other
    rows of the anchor's label, negatives those of other labels whose score is between
    ``window`` percent of the positive's. Higher scores come first, then smaller ids.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``. Rows with a null id, label, vector or component, or with one that is not
    finite, take no part; of rows that repeat an id, the least counts; shorter
    vectors end in zeros. An anchor without positives, a positive without negatives,
    and an empty table give no rows.
    """
    whole_numbers = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = stage(vectors.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable)
                 .select(F.col("vec_id").cast("long").alias("vec_id"), F.struct(
                     F.col("label").cast("long").alias("label"), whole_numbers.alias("vector"), anchors.alias("anchor")).alias("row"))
                 .groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*"), "vectors")
    total, searched = rows.agg(F.count("*"), F.count_if("anchor")).first()
    parts, blocks = total // TREE + 1, searched // BLOCK + 1
    trees = stage(rows.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(parts))).select("part", "vec_id", "label", "vector")
                  .groupBy("part").applyInArrow(plant, TREE_COLUMNS), "cover-trees")
    chosen = rows.filter("anchor")
    every = chosen.withColumns({"lows": F.array(F.lit(float("-inf"))), "highs": F.array(F.lit(float("inf")))})
    own = stage(best_rows(trees, every, parts, blocks, positives, same=True), "positives")
    # One window for each positive; anchors with fewer have windows that nothing fits.
    scores = own.groupBy("anchor_id").agg(F.map_from_entries(F.collect_list(F.struct("rank", "score"))).alias("scores"))
    numbers = F.sequence(F.lit(1), F.lit(positives))

    def edge(percent: int, none: float) -> Column:
        return F.transform(numbers, lambda i: F.coalesce(F.element_at("scores", i) * F.lit(percent) / 100, F.lit(none)))

    windows = (chosen.join(scores, F.col("vec_id") == F.col("anchor_id")).drop("anchor_id")
               .withColumns({"lows": edge(window[0], float("inf")), "highs": edge(window[1], float("-inf"))}))
    other = best_rows(trees, windows, parts, blocks, negatives, same=False)
    other = other.select("anchor_id", (F.col("number") + 1).alias("positive_rank"), F.col("vec_id").alias("negative_id"),
                         F.col("score").alias("negative_score"), "rank")
    own = own.select("anchor_id", F.col("rank").alias("positive_rank"), F.col("vec_id").alias("positive_id"),
                     F.col("score").alias("positive_score"))
    return other.join(own, ["anchor_id", "positive_rank"]).select("anchor_id", "positive_id", "rank", "negative_id",
                                                                  "positive_score", "negative_score")
