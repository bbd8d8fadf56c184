"""Near duplicates, repeated strings and repeated line chunks against brute force. All texts are made up."""

import collections
import hashlib
import random
import re
import tracemalloc

import numpy as np
from pyspark.sql import functions as F

from pitwatch.llm import line_chunks, ngram_join, repeated_spans
from pitwatch.llm.components import connected_components


def frame(spark, rows, parts=6):
    return spark.createDataFrame(rows, "doc_id long, text string").repartition(parts)


def word_sets(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def roots(n, links):
    parent = list(range(n))

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        parent[max(find(a), find(b))] = min(find(a), find(b))
    return [find(x) for x in range(n)]


def expected_groups(rows):
    sets = [word_sets(t) for _, t in rows]
    links = [(a, b) for a in range(len(rows)) for b in range(a)
             if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    found = roots(len(rows), links)
    lowest = collections.defaultdict(lambda: 1 << 60)
    for i, r in enumerate(found):
        lowest[r] = min(lowest[r], rows[i][0])
    return {rows[i][0]: (len(sets[i]), lowest[r]) for i, r in enumerate(found)}


def edited_copies(seed):
    rng, rows = random.Random(seed), []
    words = [f"w{i}" for i in range(2000)]
    for _ in range(40):
        base = rng.choices(words, k=rng.randint(1, 120))
        for _ in range(rng.randint(1, 12)):
            copy = list(base)
            for _ in range(rng.randint(0, 5)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            rows.append((len(rows) * 7 % 1009, " ".join(copy[rng.choice([0, 0, len(copy) // 8]):])))
    return rows


def test_near_duplicates_equal_brute_force(spark):
    passage = " ".join(f"p{i}" for i in range(40))
    rows = edited_copies(2) + [(2000 + i, f"{passage} " + " ".join(f"u{i}x{j}" for j in range(30))) for i in range(30)]
    rows += [(5000, None), (5001, ""), (5002, " \n"), (5003, "One two"), (5004, "one TWO"), (5005, "É a b c d"), (5006, "é a b c d")]
    found = ngram_join.near_duplicates(frame(spark, rows)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == expected_groups(rows)


def test_near_duplicates_of_repeated_null_and_no_rows(spark):
    docs = frame(spark, [(1, "a b c d e f"), (1, "a b c d e f"), (None, "x y"), (None, "z")]).withColumn("node", F.lit(1))
    assert sorted(map(str, ngram_join.near_duplicates(docs).select("doc_id", "component_id").collect())) == sorted(
        ["Row(doc_id=1, component_id=1)"] * 2 + ["Row(doc_id=None, component_id=None)"] * 2)
    assert ngram_join.keep_one_of_each(docs).count() == 3  # of the two equal rows one stays
    assert ngram_join.near_duplicates(docs.limit(0)).count() == 0


def test_prefix_tree_finds_all_similar_sets():
    rng = random.Random(5)
    sets = [np.unique(np.array(rng.sample(range(30), rng.randint(1, 20)), np.uint64)) for _ in range(300)]
    tree = ngram_join.PrefixTree()
    for i, s in enumerate(sets):
        tree.add(s, i)
    for s in sets:
        likes = [i for i, t in enumerate(sets) if ngram_join.similar(len(np.intersect1d(s, t)), len(s), len(t))]
        assert sorted(tree.like(s)) == likes


def test_connected_components(spark):
    rng = random.Random(8)
    links = [(i, i + 1) for i in range(60)] + [(rng.randrange(100, 300), rng.randrange(100, 300)) for _ in range(110)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    expected = roots(300, links)
    assert found == {x: expected[x] for a, b in links if a != b for x in (a, b)}


def without_repeats(rows, width=400):
    texts = [(i, (t or "").encode()) for i, t in rows]
    seen = collections.Counter(b[p:p + width] for _, b in texts for p in range(len(b) - width + 1))
    out = {}
    for i, b in texts:
        gone = np.zeros(len(b) + 2, bool)
        for p in range(len(b) - width + 1):
            if seen[b[p:p + width]] > 1:
                gone[p + 1:p + 1 + width] = True
        kept = bytes(x for x, g in zip(b, gone[1:]) if not g)
        out[i] = (int(np.count_nonzero(gone[1:] & ~gone[:-1])), hashlib.sha256(kept).hexdigest())
    return out


def passages(seed, docs=160):
    rng = random.Random(seed)
    letters = lambda n: "".join(rng.choices("abcdeé fgh", k=n))
    shared, rows = [letters(rng.randint(380, 1500)) for _ in range(9)], []
    for i in range(docs):
        text = letters(rng.randint(0, 700))
        for _ in range(rng.randint(0, 3)):
            passage = rng.choice(shared)
            text += passage[rng.randint(0, 60):len(passage) - rng.randint(0, 60)] + letters(rng.randint(0, 300))
        rows.append((i, text))
    return rows + [(900, "a" * 3000), (901, "ab" * 900), (902, None), (903, ""), (904, "a" * 399), (905, letters(1500) * 2)]


def test_repeated_spans_equal_brute_force(spark):
    rows = passages(4)
    for shard in (repeated_spans.SHARD, 3):  # also when the stretches of one anchor fill many shards
        done = repeated_spans.remove_repeated_spans(frame(spark, rows), shard)
        assert {r.doc_id: (r.n_spans, r.digest) for r in done.select(
            "doc_id", "n_spans", F.sha2("kept", 256).alias("digest")).collect()} == without_repeats(rows)


def without_later_places(rows, width=400):
    texts = {i: (t or "").encode() for i, t in rows}
    places = collections.defaultdict(list)
    for i in sorted(texts):
        for p in range(len(texts[i]) - width + 1):
            places[texts[i][p:p + width]].append((i, p))
    gone = {i: np.zeros(len(b), bool) for i, b in texts.items()}
    for found in places.values():
        for i, p in found[1:]:
            gone[i][p:p + width] = True
    for (i, p), *others in places.values():
        if others:
            gone[i][p:p + width] = False
    left = {}
    for i, t in rows:
        ends = np.cumsum([len(c.encode()) for c in t or ""]).tolist()
        left[i] = t and "".join(c for c, a, b in zip(t, [0, *ends], ends) if not gone[i][a:b].all())
    return left


def test_first_places_of_repeated_strings_stay(spark):
    rows = passages(4)
    for shard, window in ((repeated_spans.SHARD, 400), (3, 400), (3, 200)):
        done = repeated_spans.texts_without_repeats(frame(spark, rows), first_stays=True, shard=shard, window=window)
        assert {r.doc_id: r.text for r in done.collect()} == without_later_places(rows, window)


def test_pipeline_leaves_a_shared_string_in_one_document(spark):
    import corpus_pipeline

    quoted = " ".join(f"word{i}" for i in range(90))
    docs = frame(spark, [(1, quoted), (2, f"before {quoted}, after"), (3, f"{quoted}. End")]).withColumn("n_chars", F.length("text"))
    found = {r.doc_id: r.text for r in corpus_pipeline.span_dedup(spark, docs, "").collect()}
    assert found == {1: quoted, 2: "before , after", 3: ". End"}


def test_sorting_stretches_takes_little_memory():
    rng = np.random.default_rng(7)
    texts = [rng.integers(97, 110, 400, dtype=np.uint8).tobytes() for _ in range(repeated_spans.SORTED // 1600)] * 4  # made up
    tracemalloc.start()
    again, _ = repeated_spans.repeated_windows(texts, [201] * len(texts), 200)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert again.all() and most < 100_000_000


def test_repeated_spans_keep_columns_and_whole_characters(spark):
    shared = "é" + "b" * 500
    docs = frame(spark, [(1, "x" + shared), (2, "yé"[0] + "é"[:0] + shared[1:]), (None, None)]).withColumn("first", F.lit("z"))
    found = {r.doc_id: (r.text, r.first) for r in repeated_spans.texts_without_repeats(docs).collect()}
    assert found == {1: ("xé", "z"), 2: ("y", "z"), None: (None, "z")}
    assert repeated_spans.texts_without_repeats(docs.limit(0)).count() == 0


def test_line_chunks_shift_with_their_lines():
    lines = [f"line {i}" for i in range(200)]
    ends = set(line_chunks.chunk_ends(lines))
    moved = {e - 1 for e in line_chunks.chunk_ends(["new", *lines])}
    assert len(ends & moved) > 0.9 * len(ends)


def test_repeated_line_chunks_go_but_for_the_first(spark):
    shared = [f"shared line {i}" for i in range(60)]
    rows = [(i, "\n".join([f"own {i} {j}" for j in range(i + 3)] + shared + [f"end {i}"])) for i in range(5)]
    rows += [(50, "alone"), (51, "alone"), (52, None), (53, ""), (54, "\n\n")]
    found = {r.doc_id: r for r in line_chunks.remove_repeated_chunks(frame(spark, rows).withColumn("digest", F.lit(1))).collect()}
    texts = dict(rows)
    assert all(found[i].text == texts[i] for i in (0, 50, 51, 52, 53, 54))
    for i in range(1, 5):
        left = found[i].text.split("\n")
        assert [x for x in left if not x.startswith("shared")] == [x for x in texts[i].split("\n") if not x.startswith("shared")]
        assert found[i].removed_lines > 40 and found[i].removed_lines + len(left) == len(texts[i].split("\n"))


def test_shared_passages_of_few_lines_go_whole(spark):
    rows = []
    for n in range(2, 11):
        for copy in range(4):
            own = [f"own {n} {copy} {j}" for j in range(6)]
            rows.append((10 * n + copy, "\n".join(own[:copy + 1] + [f"shared {n} {j}" for j in range(n)] + own[copy + 1:])))
    rows += [(200, "a\n\nb\nx"), (201, "y\na\n\nb"), (202, "one line\n\nz"), (203, "one line\n\nw"), (204, "q\nq\nq\nq")]
    found = {r.doc_id: (r.text, r.removed_lines) for r in line_chunks.remove_repeated_chunks(frame(spark, rows)).collect()}
    for i, text in rows[:36]:
        left = [x for x in text.split("\n") if i % 10 == 0 or x.startswith("own")]
        assert found[i] == ("\n".join(left), 0 if i % 10 == 0 else i // 10)
    assert {i: found[i] for i in range(200, 205)} == {
        200: (rows[36][1], 0), 201: ("y", 3), 202: (rows[38][1], 0), 203: (rows[39][1], 0), 204: ("q\nq", 2)}


def pairs_of_lines(text):
    lines = (text or "").split("\n")
    filled = [i for i, x in enumerate(lines) if x.strip()]
    return [(a, b + 1, "\n".join(lines[a:b + 1])) for a, b in zip(filled, filled[1:])]


def test_every_repeated_chunk_stays_whole_in_its_first_place(spark):
    rng = random.Random(3)
    rows = [(0, "L2\nL3"), (1, "L1\nL2\nL3"), (2, "L1\nL2"), (3, None)]
    rows += [(i, "\n".join(rng.choices(["a", "b", "c", "d", "e", "", " "] + [f"x{i}{j}" for j in range(4)], k=rng.randint(0, 14)))) for i in range(4, 90)]
    places = collections.defaultdict(list)
    for i, text in rows:
        for first, end, chunk in pairs_of_lines(text):
            places[chunk].append((i, first, end))
    places = {chunk: found for chunk, found in places.items() if len(found) > 1}
    kept, later = collections.defaultdict(set), collections.defaultdict(set)
    for found in places.values():
        for n, (i, first, end) in enumerate(sorted(found)):
            (later if n else kept)[i].update(range(first, end))
    docs = frame(spark, rows).withColumn("removed_lines", F.lit("mine"))
    found = {r.doc_id: r for r in line_chunks.remove_repeated_chunks(docs, count=None).collect()}
    assert found[1].text == "L1\nL2" and found[2].text == "" and {r.removed_lines for r in found.values()} == {"mine"}
    for i, text in rows:
        gone = later[i] - kept[i]
        assert found[i].text == (text if text is None else "\n".join(x for n, x in enumerate(text.split("\n")) if n not in gone))
    left = {chunk for r in found.values() for *_, chunk in pairs_of_lines(r.text)}
    assert set(places) <= left


def test_characters_that_were_cut_in_half_go_too(spark):
    from pitwatch.llm.repeated_spans import texts_without_repeats

    # Made-up texts: the shared passage ends with a byte that both "é" and "è" begin with.
    passage = "".join(f"{i} bridge, " for i in range(60))
    rows = [(1, f"A {passage}é one", "x"), (2, f"B {passage}è two", "y"), (3, None, "z"), (4, "", None)]
    got = texts_without_repeats(spark.createDataFrame(rows, "doc_id long, text string, kept string"))
    assert sorted(got.collect()) == [(1, "A one", "x"), (2, "B two", "y"), (3, None, "z"), (4, "", None)]
