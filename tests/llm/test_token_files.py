from __future__ import annotations

import os
import tempfile

import numpy as np
import pytest

from rows import documents, nothing
from tidewatch.llm.token_files import block_sizes, decode, encode, read_token_files, write_token_files


@pytest.mark.parametrize("top", [2, 50_000, 2**30, 2**64 - 1])
def test_coding_is_an_exact_round_trip(top):
    rng = np.random.default_rng(top % 1000)
    for n in (0, 1, 5, 1023, 1024, 1025, 9000):
        lengths = np.array([n, 3, 0, n // 2])
        wide = rng.integers(0, top, int(lengths.sum()), dtype=np.uint64, endpoint=True)
        ids = np.where(rng.random(len(wide)) < 0.5, wide, wide % np.uint64(7))
        sizes, counts = block_sizes(lengths)
        words, first = encode(ids, sizes)
        assert decode(words, first, sizes).tolist() == ids.tolist()
        if n == 9000:  # a block in the middle can be read alone
            end = first[4] if len(first) > 4 else len(words)
            assert decode(words[first[3]:end], np.array([0]), sizes[3:4]).tolist() == ids[3 * 1024:4 * 1024].tolist()


def test_small_ids_share_words():
    words, _ = encode(np.ones(600, np.uint64), np.array([600]))
    assert len(words) == 10


@pytest.mark.parametrize("vocabulary", ["word_bpe_49k.json"])
def test_files_hold_what_the_tokenizer_gives_for_whole_texts(spark, vocabulary):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], vocabulary)
    library = Tokenizer.from_file(file)
    extra = ["don't  stop it　now é ́x \x01 a\x01b \x1c\x1d <|endoftext|> x<|endoftext|>y", "1234 İstanbul ΣΑΣ"]
    docs = documents(spark, [*[r.text for r in documents(spark).filter("doc_id IS NOT NULL").collect()], *extra])
    path = tempfile.mkdtemp() + "/tokens"
    write_token_files(docs, path, file, end_id=1)
    got = read_token_files(spark, path).collect()
    want = sorted(((r.doc_id is not None, r.doc_id or 0), r.text or "") for r in docs.collect())
    got.sort(key=lambda r: r.start)
    at = 0
    for row, (key, text) in zip(got, want, strict=True):
        ids = library.encode(text, add_special_tokens=False).ids + [1]
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        assert (row.doc_id is not None, row.doc_id or 0) == key and row.start == at and row.n_tokens == len(ids)
        at += len(ids)


def test_no_rows(spark):
    path = tempfile.mkdtemp() + "/tokens"
    write_token_files(nothing(spark), path, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), 1)
    assert read_token_files(spark, path).collect() == []
