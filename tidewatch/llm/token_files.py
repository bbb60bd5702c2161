"""Token ids in files of 64-bit words.

Simple-8b coding: the top four bits of a word select how many ids it holds and
how wide they are, from 60 ids of one bit to one of 60 bits. An id that needs
more than 60 bits follows its escape word in full. A document's ids are cut into
blocks of BLOCK ids that start at a new word; the first word of every block is
listed, so blocks can be decoded side by side or one at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewatch.llm.common import whole

BLOCK = 1024
#: Selector to (ids in a word, bits of each); the last selector marks an escape.
PACKINGS = [(1, 60), (2, 30), (3, 20), (4, 15), (5, 12), (6, 10), (7, 8), (8, 7), (10, 6), (12, 5), (15, 4), (20, 3),
            (30, 2), (60, 1)]
ESCAPE = 15
HELD = np.array([n for n, _ in PACKINGS] + [0] * (ESCAPE - len(PACKINGS)) + [1])
#: Distinct pieces of words whose ids a Python worker remembers.
REMEMBERED = 600_000

FILE_COLUMNS = "shard int, doc_id long, shard_start long, n_tokens long, words binary, blocks binary"


def encode(ids: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code the ids (unsigned 64-bit) of consecutive blocks: all words, and the first word of each block."""
    ends = np.cumsum(sizes)
    end_of = np.repeat(ends, sizes)
    choice = np.full(len(ids), ESCAPE, np.int8)
    fits = np.arange(len(ids))  # the ids that are no wider than a packing's; later packings are denser and narrower
    widest = int(ids.max(initial=0)).bit_length()
    for selector, (n, bits) in enumerate(PACKINGS):
        if bits >= widest:
            choice[:] = selector
            continue
        fits = fits[ids[fits] >> np.uint64(bits) == 0]
        run_ends = np.flatnonzero(np.diff(fits, append=-1) != 1)
        behind = np.repeat(fits[run_ends] + 1, np.diff(run_ends, prepend=-1))  # the first id behind that is too wide
        choice[fits[behind >= np.minimum(fits + n, end_of[fits])]] = selector
    at, limit, taken = ends - sizes, ends, []
    while len(at):  # one word of every unfinished block
        going = at < limit
        at, limit = at[going], limit[going]
        taken.append(at)
        at = at + HELD[choice[at]]
    first = np.sort(np.concatenate([np.zeros(0, np.int64), *taken]))  # the first id of each word
    selectors = choice[first]
    place = np.cumsum(1 + (selectors == ESCAPE)) - 1 - (selectors == ESCAPE)
    words = np.zeros(len(first) + int((selectors == ESCAPE).sum()), np.uint64)
    for selector, (n, bits) in enumerate(PACKINGS):
        which = np.flatnonzero(selectors == selector)
        if len(which):
            cell = first[which, None] + np.arange(n)
            inside = cell < end_of[first[which], None]
            values = np.where(inside, ids[np.minimum(cell, len(ids) - 1)], np.uint64(0))
            shifts = (np.arange(n) * bits).astype(np.uint64)
            words[place[which]] = np.bitwise_or.reduce(values << shifts, axis=1) | np.uint64(selector << 60)
    escaped = np.flatnonzero(selectors == ESCAPE)
    words[place[escaped]] = np.uint64(ESCAPE << 60)
    words[place[escaped] + 1] = ids[first[escaped]]
    return words, place[np.searchsorted(first, ends - sizes)] if len(ids) else np.zeros(len(sizes), np.int64)


def decode(words: np.ndarray, blocks: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The ids of consecutive blocks, from all their words, the first word of each block, and their numbers of ids."""
    marked = words >> np.uint64(60) == ESCAPE
    here = np.arange(len(words))
    run_start = np.maximum.accumulate(np.where(marked, 0, here + 1))
    escape = marked & ((here - run_start) % 2 == 0)  # a full id may look like an escape itself
    full = np.concatenate([[False], escape[:-1]])
    held = np.where(full, 0, HELD[(words >> np.uint64(60)).astype(np.int64)])
    slot = np.cumsum(held) - held
    block = np.repeat(np.arange(len(blocks)), np.diff(np.append(blocks, len(words))))
    starts = np.cumsum(sizes) - sizes
    to = slot - slot[blocks][block] + starts[block]
    limit = (starts + sizes)[block]
    ids = np.zeros(int(sizes.sum()), np.uint64)
    for selector, (n, bits) in enumerate(PACKINGS):
        which = np.flatnonzero((words >> np.uint64(60) == selector) & ~full)
        cell = to[which, None] + np.arange(n)
        values = words[which, None] >> (np.arange(n) * bits).astype(np.uint64) & np.uint64((1 << bits) - 1)
        inside = cell < limit[which, None]
        ids[cell[inside]] = values[inside]
    which = np.flatnonzero(escape)
    ids[to[which]] = words[which + 1]
    return ids


def block_sizes(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sizes of all blocks of documents with so many ids, and each document's number of blocks."""
    counts = -(-lengths // BLOCK)
    sizes = np.full(int(counts.sum()), BLOCK)
    last = np.cumsum(counts)[counts > 0] - 1
    sizes[last] = (lengths - (counts - 1) * BLOCK)[counts > 0]
    return sizes, counts


def gather(values: np.ndarray, first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The runs of values with these starts and sizes, one after another."""
    behind = np.cumsum(sizes)
    return values[np.repeat(first - behind + sizes, sizes) + np.arange(behind[-1] if len(behind) else 0)]


class WordTokenizer:
    """Token ids of texts, from a tokenizer that never joins what white space parts.

    Texts repeat their words, so each distinct piece is tokenised once and its ids are
    remembered. Runs of letters, in any case, and the marks behind them are pieces of
    their own to the tokenizer. So many of them go through it as one text and are told
    apart by the tokens that end a piece. All other words go alone.
    """

    END = "</w>"
    MARKS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"
    SPLIT_WHEN_LOWERED = "\u0130"  # a capital letter that becomes a letter and a mark

    def __init__(self, tokenizer_file: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        vocabulary = self.tokenizer.get_vocab()
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for token, i in vocabulary.items() if token.endswith(self.END)]] = True
        self.forget()

    def forget(self) -> None:
        """Remember nothing but the empty piece."""
        self.known = {"": 0}
        self.ids, self.starts = np.zeros(0, np.uint32), np.zeros(2, np.int64)

    def tokenise(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as little-endian 32-bit integers."""
        coded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(c.ids, "<u4").tobytes() for c in coded]

    def learn(self, new: list[str]) -> None:
        """Remember the ids of the pieces."""
        alike = [p for p in new if p.isalpha() and self.SPLIT_WHEN_LOWERED not in p or not p.strip(self.MARKS)]
        found: dict[str, bytes] = {}
        for i in range(0, len(alike), 50_000):
            part = alike[i:i + 50_000]
            raw = self.tokenise([" ".join(part)])[0]
            cuts = [0, *((np.flatnonzero(self.ends[np.frombuffer(raw, "<u4")]) + 1) * 4).tolist()]
            if len(cuts) == len(part) + 1:
                found.update(zip(part, (raw[a:b] for a, b in zip(cuts, cuts[1:]))))
        alone = [p for p in new if p not in found]
        found.update(zip(alone, self.tokenise(alone)))
        self.known.update(zip(found, range(len(self.known), len(self.known) + len(found))))
        self.ids = np.concatenate([self.ids, np.frombuffer(b"".join(found.values()), "<u4")])
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum([len(i) // 4 for i in found.values()], dtype=np.int64)])

    def numbers(self, pieces: pa.Array) -> np.ndarray:
        """The number of each piece, learned if it is new."""
        coded = pieces.dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        new = [p for p in distinct if p not in self.known]
        if new:
            self.learn(new)
        return np.array([self.known[p] for p in distinct], np.int64)[coded.indices.to_numpy(zero_copy_only=False)]

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each with ``end_id`` behind it, and the number of ids of each text."""
        if len(self.known) > REMEMBERED:
            self.forget()
        split = pc.ascii_split_whitespace(texts)
        coded, cuts = split.flatten().dictionary_encode(), split.offsets.to_numpy()
        words = pc.ascii_lower(coded.dictionary)
        letters = pc.utf8_rtrim(words, self.MARKS)
        plain = pc.and_(pc.or_(pc.utf8_is_alpha(letters), pc.equal(letters, "")), pc.invert(pc.match_substring(letters, self.SPLIT_WHEN_LOWERED)))
        body = self.numbers(pc.if_else(plain, letters, words))
        marked = pc.and_(plain, pc.not_equal(letters, words))
        marks = np.zeros(len(words), np.int64)
        marks[marked.to_numpy(zero_copy_only=False)] = self.numbers(pa.array([w[len(c):] for w, c in zip(
            *(x.filter(marked).to_numpy(zero_copy_only=False) for x in (words, letters)))], pa.string()))
        pieces = np.stack([body, marks], axis=1)
        sizes = self.starts[pieces + 1] - self.starts[pieces]
        ids = np.append(gather(self.ids, self.starts[pieces].ravel(), sizes.ravel()), np.uint32(end_id))
        sizes = np.append(sizes.sum(axis=1), 1)
        order = np.insert(coded.indices.to_numpy(zero_copy_only=False), cuts[1:] - cuts[0], len(words))
        lengths = np.diff(np.cumsum(sizes[order])[cuts[1:] - cuts[0] + np.arange(len(texts))], prepend=0)
        return gather(ids, (np.cumsum(sizes) - sizes)[order], sizes[order]), lengths


@cache
def tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for each Python worker."""
    return WordTokenizer(path)


def slices(batch: pa.RecordBatch, most: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """The batch in parts of about so many bytes, a row at least."""
    ends = np.cumsum(pc.binary_length(batch["text"]).to_numpy(zero_copy_only=False).astype(np.int64))
    begin = 0
    while begin < len(ends):
        done = ends[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(ends, done + most, "right")))
        yield batch.slice(begin, end - begin)
        begin = end


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Tokenise all documents and write their ids below ``path``, in ascending order of ``doc_id``.

    ``end_id`` ends every document, so a null or empty text has just that id. A
    null ``doc_id`` comes first, and rows that repeat an id are all written. Files
    are shards of the order: Parquet with a row per document that holds its coded
    words, the first word of each block, and its start within the shard.
    """
    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, start = TaskContext.get().partitionId(), 0
        for batch in (part for b in batches for part in slices(b)):
            ids, lengths = tokenizer(tokenizer_file).encode(batch["text"], end_id)
            sizes, counts = block_sizes(lengths)
            words, first = encode(ids.astype(np.uint64), sizes)
            last = np.cumsum(counts)
            cuts = np.append(first, len(words))[np.append(0, last)]
            starts = start + np.cumsum(lengths) - lengths
            start += int(lengths.sum())
            yield pa.RecordBatch.from_arrays([
                pa.array(np.full(len(batch), shard), pa.int32()), batch["doc_id"], pa.array(starts), pa.array(lengths),
                pa.array([words[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary()),
                pa.array([(first[b - n:b] - a).astype("<u4").tobytes() for a, b, n in zip(cuts, last, counts)],
                         pa.binary())],
                names=["shard", "doc_id", "shard_start", "n_tokens", "words", "blocks"])

    ordered = (docs.select("doc_id", whole(F.col("text")).alias("text"))
               .repartitionByRange(F.col("doc_id").asc_nulls_first()).sortWithinPartitions(F.col("doc_id").asc_nulls_first()))
    ordered.mapInArrow(code, FILE_COLUMNS).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of token files: ``doc_id, start, n_tokens, ids``.

    ``start`` counts the ids of all documents before, and ``ids`` holds the ids as
    little-endian unsigned 32-bit integers.
    """
    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(0, batch.num_rows, 500):
                part = batch.slice(row, 500)
                lengths = part["n_tokens"].to_numpy(zero_copy_only=False)
                sizes, counts = block_sizes(lengths)
                coded = part["words"].to_pylist()
                before = np.cumsum([0, *(len(c) // 8 for c in coded)])[:-1]
                first = np.frombuffer(b"".join(part["blocks"].to_pylist()), "<u4") + np.repeat(before, counts)
                raw = decode(np.frombuffer(b"".join(coded), np.uint64), first, sizes).astype("<u4").tobytes()
                ends = np.cumsum(lengths) * 4
                ids = pa.array([raw[e - 4 * n:e] for e, n in zip(ends, lengths)], pa.binary())
                yield pa.RecordBatch.from_arrays([*(part[c] for c in ("shard", "doc_id", "shard_start", "n_tokens")), ids],
                                                 names=["shard", "doc_id", "shard_start", "n_tokens", "ids"])

    files = spark.read.schema(FILE_COLUMNS).parquet(path)
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = files.groupBy("shard").agg(F.sum("n_tokens").alias("n"))  # a row per file
    shards = shards.select("shard", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    ids = files.mapInArrow(expand, "shard int, doc_id long, shard_start long, n_tokens long, ids binary")
    return ids.join(F.broadcast(shards), "shard").select("doc_id", (F.col("before") + F.col("shard_start")).alias("start"),
                                                         "n_tokens", "ids")
