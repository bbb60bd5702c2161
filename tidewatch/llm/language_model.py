"""A word model of the corpus by deleted interpolation.

A word's probability is a mixture of maximum-likelihood estimates: of the word after
the word before it, of the word alone, of any known word, and of an unknown one.
Mixture weights depend on how frequent the word before is. They are learned by
expectation-maximisation on the counts of a part of the training texts that is taken
out of the estimates for that purpose.

Texts are cut into chunks. Each chunk asks for the corpus-wide counts of its different
words and word pairs: these travel as packed 64-bit keys in SLICES slices of the key
range, so every slice is added up by itself and no table of all pairs has to be joined
to single tokens.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewatch.llm.common import stage, whole
from tidewatch.llm.word_keys import END, pairs, tokens

CHUNK_BYTES = 3 << 20
PIECE_BYTES = 1 << 20
SLICES = 512
TRAINING, TUNING, OTHER = range(3)


def pack(values: np.ndarray) -> bytes:
    """The numbers' first bytes, then their second ones and so on, which compresses well."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(len(values), -1).T.tobytes()


def unpack(data: bytes, kind: type) -> np.ndarray:
    """The numbers that ``pack`` was given."""
    planes = np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def pieces(batch: pa.RecordBatch) -> Iterator[tuple[pa.Array, pa.Array, int]]:
    """Runs of rows with about PIECE_BYTES of text: ids, texts and bytes."""
    sizes = np.cumsum(pc.binary_length(batch["text"]).to_numpy(zero_copy_only=False).astype(np.int64))
    cuts = np.flatnonzero(np.diff(sizes // PIECE_BYTES, append=-1)) + 1
    for start, stop in zip([0, *cuts[:-1]], cuts):
        yield (batch["doc_id"][start:stop], batch["text"][start:stop],
               int(sizes[stop - 1] - (sizes[start - 1] if start else 0)))


def chunks(docs: DataFrame, training: Column, tuning: Column) -> DataFrame:
    """Texts of one ``part`` of the corpus each: their ids and sizes, different words, and for each token its word."""
    part = F.when(training & tuning, TUNING).when(training, TRAINING).otherwise(OTHER)
    id_type = docs.schema["doc_id"].dataType
    schema = T.StructType([T.StructField("chunk", T.LongType()), T.StructField("part", T.IntegerType()),
                           T.StructField("doc_ids", T.ArrayType(id_type)), T.StructField("size", T.LongType()),
                           *[T.StructField(c, T.BinaryType()) for c in ("sizes", "words", "codes")]])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        held = {part: [] for part in (TRAINING, TUNING, OTHER)}

        def packed(part: int) -> pa.RecordBatch:
            nonlocal number
            number += 1
            ids = pa.concat_arrays([h[0] for h in held[part]])
            keys, sizes = (np.concatenate([h[i] for h in held[part]]) for i in (1, 2))
            held[part] = []
            words, codes, n = np.unique(keys, return_inverse=True, return_counts=True)
            order = np.argsort(-n, kind="stable")  # frequent words get small numbers
            rank = np.empty(len(order), np.uint32)
            rank[order] = np.arange(len(order))
            return pa.RecordBatch.from_arrays(
                [pa.array([number], pa.int64()), pa.array([part], pa.int32()),
                 pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids), pa.array([len(keys)], pa.int64()),
                 *[pa.array([pack(a)], pa.binary()) for a in (sizes.astype(np.int64), words[order], rank[codes])]],
                schema.names)

        for batch in batches:
            for part in held:
                for ids, texts, size in pieces(batch.filter(pc.equal(batch["part"], part))):
                    held[part].append((ids, *tokens(texts), size))
                    if sum(h[3] for h in held[part]) >= CHUNK_BYTES:
                        yield packed(part)
        yield from (packed(part) for part in held if held[part])

    texts = docs.select("doc_id", whole(F.col("text")).alias("text"), part.alias("part"))
    return stage(texts.mapInArrow(cut, schema), "text-chunks")


def different_keys(words: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The keys of a chunk's words and word pairs in order, and where each word, then each token's pair, is among them."""
    now = words[codes]
    before = np.concatenate([[END], now[:-1]])  # the end of a text also stands before the next one
    return numbered(np.concatenate([words, pairs(before, now)]))


def numbered(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different keys in order, and the number of each key among them, in half the memory of ``np.unique``."""
    order = keys.argsort().astype(np.int32)
    keys = keys[order]
    new = np.append(True, keys[1:] != keys[:-1])[:len(keys)]
    place = np.empty(len(keys), np.int32)
    place[order] = np.cumsum(new, dtype=np.int32) - np.int32(1)
    return keys[new], place


def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each chunk and slice of the key range, the chunk's keys and how often it has them."""
    for batch in batches:
        for row in range(len(batch)):
            words, codes = (unpack(batch[c][row].as_py(), k) for c, k in (("words", np.uint64), ("codes", np.uint32)))
            keys, place = different_keys(words, codes)
            n = np.bincount(place[len(words):], minlength=len(keys))
            n[place[:len(words)]] = np.bincount(codes, minlength=len(words))
            slices, starts = np.unique(keys // np.uint64((1 << 64) // SLICES), return_index=True)
            stops = [*starts[1:], len(keys)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(slices), batch["chunk"][row].as_py())), pa.array(np.full(len(slices), batch["part"][row].as_py(), np.int32)),
                 pa.array(slices.astype(np.int32)),
                 *[pa.array([pack(a[i:j]) for i, j in zip(starts, stops)], pa.binary()) for a in (keys, n.astype(np.int64))]],
                ["chunk", "part", "slice", "keys", "n"])


def answer(asked: pa.Table) -> pa.Table:
    """Corpus-wide counts for all keys that were asked for in one slice; the first row also has the numbers of words."""
    parts = asked["part"].to_numpy()
    keys, n = ([unpack(x.as_py(), k) for x in asked[c]] for c, k in (("keys", np.uint64), ("n", np.int64)))
    cuts = np.cumsum([len(k) for k in keys])[:-1]
    different, place = numbered(np.concatenate(keys))
    total, held = (np.bincount(place, np.concatenate([x * (p in which) for x, p in zip(n, parts)]), len(different)).astype(np.int64)
                   for which in ((TRAINING, TUNING), (TUNING,)))
    word = different % np.uint64(2) == 0
    once = np.arange(len(parts)) == 0
    return pa.table({
        "chunk": asked["chunk"], "part": asked["part"], "slice": asked["slice"],
        "total": pa.array([pack(total[p]) for p in np.split(place, cuts)], pa.binary()),
        "held": pa.array([pack(held[p]) if part == TUNING else None for p, part in zip(np.split(place, cuts), parts)], pa.binary()),
        "distinct": once * np.count_nonzero(word & (total > 0)), "lasting": once * np.count_nonzero(word & (total > held))})


def token_counts(chunk: pa.Table, answers: pa.Table, *columns: str) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """By answered column, the counts for each token of a chunk: of its pair, of the word before, and of the word."""
    words, codes = (unpack(chunk[c][0].as_py(), k) for c, k in (("words", np.uint64), ("codes", np.uint32)))
    place = different_keys(words, codes)[1]
    answers = answers.sort_by("slice")
    end = np.flatnonzero(words == END)[0]
    found = []
    for column in columns:
        counts = np.concatenate([unpack(x.as_py(), np.int64) for x in answers[column]])
        own = counts[place[:len(words)]]
        now = own[codes]
        found.append((counts[place[len(words):]], np.concatenate([[own[end]], now[:-1]]), now))
    return found


def estimates(pair: np.ndarray, before: np.ndarray, word: np.ndarray, total: int, distinct: int) -> list[np.ndarray]:
    """The four parts of the mixture for each token. After a word that was never seen, the word alone counts twice."""
    alone = word / max(total, 1)
    return [np.where(before > 0, pair / np.maximum(before, 1), alone), alone, np.full(len(word), 1 / (distinct + 1)), word == 0]


def frequency(before: np.ndarray) -> np.ndarray:
    """Which mixture weights hold after a word of this count."""
    return np.log2(np.maximum(before, 1)).astype(np.int32)


def learn_weights(parts: np.ndarray, times: np.ndarray, rounds: int = 30) -> np.ndarray:
    """Mixture weights that make the held-out tokens likeliest; ``parts`` has a row of estimates per kind of token."""
    weights = np.full(parts.shape[1], 1 / parts.shape[1])
    for _ in range(rounds):
        shares = parts * weights
        shares *= (times / np.maximum(shares.sum(axis=1), 1e-300))[:, None]
        weights = (shares.sum(axis=0) + 1e-3) / (shares.sum() + 1e-3 * len(weights))
    return weights


def score_texts(docs: DataFrame, training: Column, tuning: Column) -> DataFrame:
    """The log10 probability of every text under a model of the ``training`` texts.

    ``tuning`` marks the training texts whose counts are held out to fit the mixture.
    Returns ``doc_id, n_tokens, n_known, train_tokens, base_score, score``: the tokens
    with the end, those seen in training, all tokens of training, and the probability
    under counts plus one and under the model. Null and empty texts have just the end;
    repeated rows are each scored; an empty table gives an empty result.
    """
    texts = chunks(docs, training, tuning)
    asked = texts.select("chunk", "part", "words", "codes").mapInArrow(ask, "chunk long, part int, slice int, keys binary, n binary")
    answers = stage(asked.groupBy("slice").applyInArrow(
        answer, "chunk long, part int, slice int, total binary, held binary, distinct long, lasting long"), "word-pair-counts")
    distinct, lasting = (x or 0 for x in answers.agg(F.sum("distinct"), F.sum("lasting")).first())
    sizes = {r.part: r.n for r in texts.groupBy("part").agg(F.sum("size").alias("n")).collect()}
    left = sizes.get(TRAINING, 0)
    total = left + sizes.get(TUNING, 0)

    def kinds(chunk: pa.Table, answers: pa.Table) -> pa.Table:
        """How many tokens have about the same estimates, in steps of a fifth."""
        full, held = token_counts(chunk, answers, "total", "held")
        parts = estimates(*[a - b for a, b in zip(full, held)], left, lasting)
        after, alone = (np.where(p > 0, np.round(4 * np.log2(np.maximum(p, 1e-300))), 1).astype(np.int32) for p in parts[:2])
        return (pa.table({"frequency": frequency(full[1]), "after": after, "alone": alone})
                .group_by(["frequency", "after", "alone"]).aggregate([([], "count_all")])
                .rename_columns(["frequency", "after", "alone", "n"]))

    tuned = (texts.filter(F.col("part") == TUNING).select("chunk", "words", "codes").groupBy("chunk")
             .cogroup(answers.filter(F.col("part") == TUNING).select("chunk", "slice", "total", "held").groupBy("chunk"))
             .applyInArrow(kinds, "frequency int, after int, alone int, n long")
             .groupBy("frequency", "after", "alone").agg(F.sum("n").alias("n")).collect())
    seen = np.array(tuned, dtype=float).reshape(-1, 4)
    after, alone = (np.where(s <= 0, 2 ** (s / 4), 0) for s in (seen[:, 1], seen[:, 2]))
    parts = np.stack([after, alone, np.full(len(seen), 1 / (lasting + 1)), alone == 0], axis=1)
    weights = np.stack([learn_weights(parts[seen[:, 0] == f], seen[seen[:, 0] == f, 3]) for f in range(64)])

    def score(chunk: pa.Table, answers: pa.Table) -> pa.Table:
        (pair, before, word), = token_counts(chunk, answers, "total")
        kind = frequency(before)
        likely = sum(p * w[kind] for p, w in zip(estimates(pair, before, word, total, distinct), weights.T))
        n = unpack(chunk["sizes"][0].as_py(), np.int64)
        starts = np.cumsum(n) - n
        base = np.log10(word + 1) - np.log10(total + distinct + 1)
        return pa.table({"doc_id": chunk["doc_ids"].combine_chunks().flatten(), "n_tokens": n,
                         "n_known": np.add.reduceat((word > 0).astype(np.int64), starts),
                         "train_tokens": np.full(len(n), total, np.int64),
                         "base_score": np.add.reduceat(base, starts), "score": np.add.reduceat(np.log10(likely), starts)})

    result = T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType),
                           *[T.StructField(c, T.LongType()) for c in ("n_tokens", "n_known", "train_tokens")],
                           *[T.StructField(c, T.DoubleType()) for c in ("base_score", "score")]])
    return (texts.drop("part", "size").groupBy("chunk")
            .cogroup(answers.select("chunk", "slice", "total").groupBy("chunk")).applyInArrow(score, result))
