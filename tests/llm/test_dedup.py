"""Near copies, repeated passages and graph components against brute force."""

import hashlib
import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from carelake.llm.components import connected_components
from carelake.llm.jaccard_join import link_documents, meet_in_segments
from carelake.llm.repeats import INDEX_BYTES, cut_repeats, removal_digests, repeated_spans, repeated_windows, without_first

SCHEMA = "doc_id long, text string, component string, low int"


def copies_with_edits(seed: int = 1) -> list[tuple]:
    """Invented word lists with exact, near and far copies, shared passages and odd rows."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}é" for i in range(300)]
    texts = [None, "", " \n\t", "One", "one", "one two", "ONE TWO", "a " * 900, "ab" * 700, "x\x1cy z q"]
    passage = " ".join(rng.choices(vocabulary, k=90))
    for _ in range(25):
        words = rng.choices(vocabulary, k=rng.choice([12, 40, 150, 600]))
        texts.append(" ".join(words))
        for edits in (0, 1, 2, 4, 8):
            changed = list(words)
            for _ in range(edits):
                changed[rng.randrange(len(changed))] = rng.choice(vocabulary)
            texts.append(" ".join(changed))
        texts.append(" ".join(words[:20]) + " " + passage + " " + " ".join(words[20:]))
    return [(3 * i, text, "clash", 7) for i, text in enumerate(texts)]


def roots(ids, pairs) -> dict[int, int]:
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in pairs:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {i: find(i) for i in root}


def shingles(text: str | None, width: int) -> set:
    text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = text.encode().split()
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


@pytest.mark.parametrize(("width", "percent", "block_sets"), [(3, 90, 4000), (5, 80, 5)])
def test_links_match_all_pairs(spark, width, percent, block_sets):
    rows = copies_with_edits()
    found = {r["doc_id"]: r for r in link_documents(spark.createDataFrame(rows, SCHEMA), width, percent, block_sets).collect()}
    sets = {i: shingles(text, width) for i, text, *_ in rows}
    pairs = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    root, degree = roots(sets, pairs), Counter(i for pair in pairs for i in pair)
    assert {i: tuple(r)[1:] for i, r in found.items()} == {i: (len(s), root[i], degree[i]) for i, s in sets.items()}


def uncovered(texts: dict[int, bytes], least: int) -> dict[int, tuple]:
    times = Counter(text[i:i + least] for text in texts.values() for i in range(len(text) - least + 1))
    out = {}
    for key, text in texts.items():
        gone = bytearray(len(text))
        for i in range(len(text) - least + 1):
            if times[text[i:i + least]] > 1:
                gone[i:i + least] = b"\1" * least
        kept = bytes(c for c, g in zip(text, gone, strict=True) if not g)
        out[key] = len(text), sum(gone), len([x for x in bytes(gone).split(b"\0") if x]), hashlib.sha256(kept).hexdigest()
    return out


def test_repeated_bytes_match_brute_force(spark):
    rows = copies_with_edits(2)
    found = removal_digests(spark.createDataFrame(rows, SCHEMA), 120).collect()
    assert {r[0]: tuple(r)[1:] for r in found} == uncovered({i: (text or "").encode() for i, text, *_ in rows}, 120)


def test_first_copies_stay(spark):
    rows = copies_with_edits(2) + [(9000, "abc" * 200, "a", 1)]
    least, texts = 120, {i: (text or "").encode() for i, text, *_ in rows}
    places: dict[bytes, list[tuple[int, int]]] = {}
    for key in sorted(texts):
        for i in range(len(texts[key]) - least + 1):
            places.setdefault(texts[key][i:i + least], []).append((key, i))
    want = {key: np.zeros(len(text), bool) for key, text in texts.items()}
    for found in places.values():
        for key, i in found[1:]:
            want[key][i:i + least] = True
    for found in places.values():
        if len(found) > 1:
            want[found[0][0]][found[0][1]:found[0][1] + least] = False
    for block in (2, 1000):
        spans = {r["doc_id"]: [s.asDict() for s in r["spans"]] for r in repeated_spans(spark.createDataFrame(rows, SCHEMA), least, block).collect()}
        for key, gone in want.items():
            got = np.zeros(len(gone), bool)
            for begin, end in without_first(spans.get(key), least):
                got[begin:end] = True
            assert (got == gone).all()
    cut = {r["doc_id"]: r["text"] for r in cut_repeats(spark.createDataFrame(rows, SCHEMA), least, keep_first=True).collect()}
    assert cut[9000] == ("abc" * 41)[:least + 2]


def test_cutting_keeps_other_columns_and_whole_characters(spark):
    shared = "é" * 100
    rows = [(1, "start " + shared + " end", "a", 1), (2, shared + "ü", "b", 2), (3, None, "c", 3), (4, "", "d", 4), (5, "x" * 300, "e", 5)]
    found = {r["doc_id"]: tuple(r)[1:] for r in cut_repeats(spark.createDataFrame(rows, SCHEMA), 150).collect()}
    assert found == {1: ("start  end", "a", 1), 2: ("ü", "b", 2), 3: (None, "c", 3), 4: ("", "d", 4)}


def test_components_of_chains_and_stars(spark):
    rng = random.Random(3)
    pairs = [(i, i + 1) for i in range(0, 60)] + [(100, i) for i in range(101, 160)] + [(200, 200), (7, 3)]
    rng.shuffle(pairs)
    found = connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()
    want = roots({i for p in pairs if p[0] != p[1] for i in p}, pairs[:0] + [p for p in pairs if p[0] != p[1]])
    assert {tuple(r) for r in found} == set(want.items()) and len(found) == len(want)


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert link_documents(empty).count() == removal_digests(empty).count() == cut_repeats(empty).count() == 0


def test_segments_are_shuffled_once(spark):
    def cut(batches):
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            yield pa.RecordBatch.from_arrays([pa.array(ids // 3), pa.array(ids)], ["segment", "set_id"])

    near = meet_in_segments(spark.range(8).withColumnRenamed("id", "doc_id"), cut).filter("a <> b")
    assert sorted(near.collect()) == [(1, 0), (2, 0), (4, 3), (5, 3), (7, 6)]
    final = near._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert final.count("MapInArrow") == final.count("ReusedExchange") == 1


def test_an_index_takes_little_of_a_task_s_memory():
    text = np.random.default_rng(4).integers(97, 123, INDEX_BYTES // 2).astype(np.uint8).tobytes()
    tracemalloc.start()
    found, later = repeated_windows([text, text], 200)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found.sum() == 2 * (len(text) - 199) and later.sum() == len(text) - 199
    assert peak < 50_000_000
