"""Token operators against the tokenizer libraries themselves. All texts are made up."""

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitwatch.llm import packing, token_files
from pitwatch.llm.token_units import UnitEncoder, tokenizer_json

PIECES = ["aa", "b", "é", "1", "'s", "Σ", "\n", "\t", " ", "  ", "\x1c", "\x85", "\xa0", "\u3000", "!", "?", "中", "'ll", "<|endoftext|>", "the", "▁"]


def odd_texts(n, seed=1):
    rng = random.Random(seed)
    return ["".join(rng.choices(PIECES, k=rng.randint(0, 12))) for _ in range(n)]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_units_give_the_ids_of_whole_texts(name):
    encoder = UnitEncoder(tokenizer_json(name))
    for text in odd_texts(5000):
        whole = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == whole, repr(text)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_new_words_are_encoded_together(name):
    class Counting:
        def __init__(self, tokenizer):
            self.tokenizer, self.normalizer, self.texts = tokenizer, tokenizer.normalizer, 0

        def encode_batch_fast(self, texts, **options):
            self.texts += len(texts)
            return self.tokenizer.encode_batch_fast(texts, **options)

    rng = random.Random(5)
    letters = ["a", "B", "é", "e\u0301", "İ", "Σ", "ß", "ﬁ", "中", "1", "'s", "-", "\x01", "\u0120"]
    texts = ["".join(rng.choices(letters, k=4)) + "".join(rng.choice(" \n") + "".join(rng.choices(letters, k=rng.randint(1, 9))) for _ in range(50))
             for _ in range(300)]
    encoder = UnitEncoder(tokenizer_json(name))
    whole = [x.ids for x in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]
    encoder.tokenizer = Counting(encoder.tokenizer)
    assert [np.frombuffer(x, "<u4").tolist() for x in encoder.encode_all(texts)] == whole
    assert encoder.tokenizer.texts < 500  # the first word of each text and a few runs of the others, of 15,000 words


def test_best_fit_takes_the_tightest_room():
    rng = np.random.default_rng(3)
    lengths = rng.integers(1, 65, 2000)
    sequence, offset = packing.best_fit(lengths, 64)
    rooms = []
    for i in np.argsort(-lengths, kind="stable"):
        fits = [(r, s) for s, r in enumerate(rooms) if r >= lengths[i]]
        if not fits:
            rooms.append(64)
            fits = [(64, len(rooms) - 1)]
        assert 64 - offset[i] == min(fits)[0] == rooms[sequence[i]]
        rooms[sequence[i]] -= lengths[i]
    assert sum(rooms) < 0.01 * lengths.sum()  # padding


def test_packing_places_every_id_once(spark):
    texts = [*odd_texts(60), None, "", "word " * 5000]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string").withColumn("start", F.lit(0))
    rows = packing.pack_documents(docs).collect()
    encoder = UnitEncoder(tokenizer_json("word_bpe_49k.json"))
    for i, text in enumerate(texts):
        ids, at = np.append(np.frombuffer(encoder.encode(text), "<u4"), 1).astype("<u4"), 0
        for r in sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start):
            assert (r.start, r.doc_tokens, r.ids_crc32) == (at, len(ids), zlib.crc32(ids[at:at + r.length].tobytes()))
            at += r.length
        assert at == len(ids)
    for s in {r.sequence_id for r in rows}:
        ends = sorted((r.offset, r.offset + r.length) for r in rows if r.sequence_id == s)
        assert ends[0][0] == 0 and ends[-1][1] <= packing.SEQUENCE and all(a[1] == b[0] for a, b in zip(ends, ends[1:]))
    assert packing.pack_documents(docs.limit(0)).count() == 0


def test_token_files_round_trip(spark, tmp_path):
    texts = [*odd_texts(300), None, "", "many words here " * 400_000]  # the last fills several record batches
    docs = spark.createDataFrame([(1000 - i, t) for i, t in enumerate(texts)], "doc_id long, text string").repartition(4)
    tokenizer = tokenizer_json("byte_bpe_50k.json")
    index = token_files.write_token_files(docs, tokenizer, f"file://{tmp_path}/tokens")
    encoder, start = UnitEncoder(tokenizer), 0
    for r in token_files.read_documents(index).orderBy("doc_id").collect():
        expected = encoder.encode(texts[1000 - r.doc_id]) + np.array([2], "<u4").tobytes()
        assert (r.start, r.n_tokens, bytes(r.ids) == expected) == (start, len(expected) // 4, True)
        start += r.n_tokens
