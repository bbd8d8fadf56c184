"""Spelling variants against a comparison of all words with each other. All words are made up."""

import random
import re
import zlib
from collections import Counter

from pitwatch.llm import spelling_variants as variants


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_neighbours_equal_all_pairs(spark):
    rng = random.Random(2)
    words = {"".join(rng.choices("abé", k=rng.randint(2, 8))) for _ in range(500)} | {"x" * n for n in range(1, 30)}
    words |= {"y" * 40, "z" + "y" * 39, "q" * 5000, "q" * 2400 + "s" * 2600}
    got = [tuple(r) for r in variants.neighbours(spark.createDataFrame([(w,) for w in sorted(words)], "word string")).collect()]
    assert sorted(got) == sorted((a, b) for a in words for b in words if one_edit(a, b))


def test_counts_and_planted_slips(spark):
    texts = ["Abcdefg ABCDEFG-abcdefg É" * 3, None, "", "ÀBCDEFGH×÷ short abcdefghi", "abcdefg" * 2000] * 40
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    want = Counter()
    for i, text in enumerate(texts):
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]+", lambda m: m[0].lower(), run)
            mark = zlib.crc32(f"{i}:{run}".encode())
            want[run if mark % 199 else run[:mark % len(run)] + run[mark % len(run) + 1:]] += 1
    assert dict(variants.word_counts(docs).collect()) == {w: n for w, n in want.items() if len(w) >= 6 and n >= 5}


def test_forms_and_roots(spark):
    counts = {"weather": 1000, "weathr": 100, "wethr": 20, "wether": 30, "wethers": 6, "smokers": 50, "smokerz": 50, "alone": 9}
    got = {r.word: r for r in variants.variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()}
    assert {w: r.form for w, r in got.items()} == {
        "weather": None, "weathr": "weather", "wethr": "weathr", "wether": "weather", "wethers": "wether", "smokers": None, "smokerz": None, "alone": None}
    assert {got[w].root for w in ("weather", "weathr", "wethr", "wethers")} == {"weather"}
    assert (got["smokers"].n_near, got["alone"].n_near, got["alone"].root, got["wethr"].form_n) == (1, 0, "alone", 100)
    assert variants.variants(spark.createDataFrame([], "word string, n long")).count() == 0
