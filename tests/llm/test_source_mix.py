"""Mixing sources: targets against a plain calculation, and what documents give. All texts are made up."""

import random

import pytest
from pyspark.sql import functions as F

from pitwatch.llm.source_mix import mix, repetitions


def plain_targets(sizes, share, most):
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    total, capped = share * sum(sizes.values()), set()
    while True:
        free = [s for s in names if s not in capped]
        rest = total - sum(most * sizes[s] for s in capped)
        target = {s: most * sizes[s] if s in capped else rest * weights[s] / sum(weights[f] for f in free) for s in names}
        above = {s for s in free if target[s] > most * sizes[s]}
        if not above:
            return target
        capped |= above


def made_up(n, seed=1):
    rng = random.Random(seed)
    sources = ["web", "books", "Books", "ärzte", None, "code", "", "x"]
    return [(i, "w " * int(rng.paretovariate(0.7)) if rng.random() < 0.95 else None, rng.choices(sources, [40, 9, 5, 5, 5, 5, 2, 1])[0], 7) for i in range(n)]


def test_sources_meet_their_targets(spark):
    rows = made_up(3000)
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    got = mix(docs).collect()
    sizes, taken = {}, {}
    for r in got:
        sizes[r.source] = sizes.get(r.source, 0) + r.size
        taken[r.source] = taken.get(r.source, 0) + r.taken
        assert 0 <= r.taken <= 2 * r.size and r.size == len((r.text or "").split())
    assert len(got) == len(rows) and all(r.source_size == sizes[r.source] for r in got)
    want = plain_targets(sizes, 1.5, 2.0)
    assert {r.source: r.target for r in got} == pytest.approx(want)
    assert all(abs(taken[s] - want[s]) <= 0.5 + 1e-6 for s in sizes)
    assert sorted(got, key=lambda r: r.doc_id) == sorted(mix(docs.repartition(5)).collect(), key=lambda r: r.doc_id)


def test_texts_are_repeated_as_often_as_they_are_taken(spark):
    docs = spark.createDataFrame(made_up(300, 4), "doc_id long, text string, source string, size int")
    mixed = mix(docs)
    want = {r.doc_id: r.taken for r in mixed.collect() if r.taken}
    words = F.size(F.array_remove(F.split("text", " "), ""))
    assert dict(repetitions(mixed).groupBy("doc_id").agg(F.sum(words)).collect()) == want


def test_empty_tables_and_texts(spark):
    docs = spark.createDataFrame([(1, None, "a"), (2, "", None)], "doc_id long, text string, source string")
    assert [(r.size, r.target, r.taken) for r in mix(docs).collect()] == [(0, 0.0, 0)] * 2
    assert mix(docs.limit(0)).count() == 0
