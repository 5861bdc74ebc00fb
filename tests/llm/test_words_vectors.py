"""Toxic passages, whitened embeddings and spelling variants."""

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from carelake.llm import spelling, toxicity, whitening

DOCS = "doc_id long, text string, word string, n int"


def segments_by_halves(scores: list[float], start: int = 0) -> list[tuple[int, int]]:
    """The best segment, then the same to its left and right."""
    best = max(((sum(scores[a:b]), a - b, a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)), default=(0,))
    if best[0] <= 0:
        return []
    _, _, a, b = best
    return segments_by_halves(scores[:a], start) + [(start + a, start + b - 1)] + segments_by_halves(scores[b:], start + b)


def test_maximal_segments_match_brute_force():
    rng = random.Random(1)
    for _ in range(300):
        scores = [rng.choice([-1, 1]) * rng.random() for _ in range(rng.randint(0, 14))]
        total = np.append(0, np.cumsum(scores)).tolist()
        up = [i for i, s in enumerate(scores) if s > 0]
        found = toxicity.maximal_segments([total[i] for i in up], [total[i + 1] for i in up])
        assert [(up[a], up[b]) for a, b in found] == segments_by_halves(scores)


def test_toxic_texts_are_found_in_held_out_rows(spark):
    # Made-up insults stand for toxic words; "crab" alone is harmless.
    rng = random.Random(3)
    plain = ["".join(rng.choices("abcdeé", k=rng.randint(2, 7))) for _ in range(400)]
    text = lambda n: rng.choices(plain, k=n)
    docs, labels = [], []
    for i in range(500):
        words, bad = text(rng.choice([8, 60, 500])), i % 5 == 0
        if bad:
            at = rng.randrange(len(words))
            words[at:at] = ["Zorkhead,", rng.choice(["grumblo", "grumbling"]), "ZORKHEAD!"]
        docs.append((i, " ".join(words), "clash", 1))
        labels.append((i, int(bad)))
    copies = [(1000 + i, " ".join(["xylo", *docs[0][1].split()]), "clash", 1) for i in range(40)]
    odd = [(2000, None, None, 1), (2001, "", None, 1), (2002, " ".join(text(50_000)), None, 1), (None, "grumbler zorkhead zorkhead", None, 1), (2003, "12 !", None, 1)]
    table = spark.createDataFrame(docs + copies + odd + docs[:1], DOCS)
    known = spark.createDataFrame(labels[:400] + [(1000 + i, 1) for i in range(40)] + [(7, None)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(table, known)
    found = toxicity.find_toxic_passages(table, model).collect()
    assert len(found) == len(docs) + len(copies) + len(odd) + 1
    by_id = {r["doc_id"]: r for r in found}
    assert [by_id[i]["predicted"] for i, _ in labels[400:]] == [y for _, y in labels[400:]]
    assert [by_id[i]["predicted"] for i in (2000, 2001, 2002, None, 2003)] == [0, 0, 0, 1, 0]
    passage = by_id[405]["passages"][0]
    assert docs[405][1][passage["start"]:passage["end"]].startswith("Zorkhead, grumbl") and passage["chance"] < 0.01
    assert toxicity.fit_toxicity(table, known.filter("toxic = 1")) is None
    assert {r["score"] for r in toxicity.find_toxic_passages(table, None).collect()} == {0.0}
    assert toxicity.find_toxic_passages(table.limit(0), model).count() == 0


def test_toxic_labels_of_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = toxicity.fit_toxicity(docs, labels.filter(~held_out))
    # Texts of low quality have often lost the very words that they were labelled for.
    known = labels.filter("toxic = 0 or quality = 1")
    rated = toxicity.find_toxic_passages(docs.filter(held_out), model).join(known, "doc_id").groupBy("toxic").agg(F.avg("predicted").alias("share"))
    share = {r["toxic"]: r["share"] for r in rated.collect()}
    assert share[1] > 0.95 and share[0] < 0.01


def test_solver_finds_leading_eigenvectors():
    rng = np.random.default_rng(2)
    for values in (1 + rng.random(90), 0.8 ** np.arange(120), np.repeat([5.0, 1.0], [20, 60]), np.array([3.0, 2.0]), np.r_[4.0, np.zeros(40)]):
        basis = np.linalg.qr(rng.standard_normal((len(values), len(values))))[0]
        matrix = basis * values @ basis.T
        found, vectors = whitening.leading_eigenvectors(lambda x, a=matrix: a @ x, len(values), 16)
        want = np.sort(values)[::-1][:16]
        assert np.abs(found - want).max() < 1e-12 * values.max()
        assert np.linalg.norm(matrix @ vectors - vectors * found, axis=0).max() < 1e-11 * values.max()


def test_whitening_matches_a_dense_calculation(spark):
    rng = np.random.default_rng(4)
    vectors = (rng.standard_normal((300, 20)) * np.linspace(0.2, 3, 20)).tolist()
    rows = [(i, v, "clash", 5) for i, v in enumerate(vectors + vectors[:1] * 50)]
    odd = [(900, None), (901, []), (902, [None] * 20), (903, [float("nan")] * 20), (904, [1e300] * 20), (905, [1.0, 2.0]), (None, vectors[0])]
    table = spark.createDataFrame(rows + [(*r, None, None) for r in odd], "vec_id long, embedding array<double>, component string, n int")
    found = whitening.whiten(table).toPandas()
    x = np.floor(64 * np.array(vectors)).astype(int) + 1_000_000
    n, sums = len(x), x.sum(0)
    assert len(found) == 16 * 351 and set(found["n"]) == {n} and found["identity_error"].max() < 1e-9
    values, basis = np.linalg.eigh(np.cov(x.T, bias=True))
    values, basis = values[::-1], basis[:, ::-1]
    want = (x - sums / n) @ basis[:, :16] / np.sqrt(values[:16])
    own = found[found["vec_id"] < 300].sort_values(["vec_id", "component"])
    got = own["whitened"].to_numpy().reshape(300, 16)
    got *= np.sign((got * want).sum(0))
    assert np.abs(got - want).max() < 1e-8
    assert np.allclose(own["explained"][:16], values[:16] / values.sum(), rtol=1e-9)
    assert own["deviation"].to_numpy()[::16].tolist() == ((n * x - sums) ** 2).sum(1).tolist()
    assert whitening.whiten(table.limit(0)).count() == whitening.whiten(table.filter("vec_id > 899")).count() == 0
    same = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 3.0])], "vec_id long, embedding array<double>")
    assert [tuple(r)[:3] for r in whitening.whiten(same).orderBy("vec_id").collect()] == [(1, 1, 2), (2, 1, 2)]


def variants(rows: list[tuple], slip: int, least: int, often: int, ratio: int) -> set[tuple]:
    counts: Counter = Counter()
    for doc_id, text, *_ in rows:
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = "".join(c.lower() if "A" <= c <= "Z" else c for c in word)
            crc = zlib.crc32(f"{doc_id}:{word}".encode())
            counts[word[:crc % len(word)] + word[crc % len(word) + 1:] if crc % slip == 0 else word] += 1
    words = {w: n for w, n in counts.items() if len(w) >= least and n >= often}

    def edits(a: str, b: str) -> bool:
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b, strict=True)) == 1
        a, b = sorted((a, b), key=len)
        return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))

    near = {w: [v for v in words if edits(w, v)] for w in words}
    best = {w: min(v, key=lambda x: (-words[x], x)) for w, v in near.items() if v}
    form = {w: b for w, b in best.items() if words[b] >= ratio * words[w]}

    def root(w: str) -> str:
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n, len(near[w]), words.get(form.get(w))) for w, n in words.items()}


def test_spelling_variants_match_brute_force(spark, monkeypatch):
    rng = random.Random(5)
    base = ["".join(rng.choices("abÀéz", k=rng.randint(5, 9))) for _ in range(60)]
    weights = [1.4 ** -i for i in range(60)]
    pool = base + [w[:i] + rng.choice("abé") + w[i + k:] for w in base for i in (0, len(w) // 2, len(w)) for k in (0, 1)]
    pool_weights = weights + [weights[i // 6] / 9 for i in range(6 * 60)]
    rows = [(i, " ".join(rng.choices(pool, pool_weights, k=300)).replace("a", "A", 50), "clash", 1) for i in range(60)]
    rows += [(100, None, None, 1), (101, "", None, 1), (102, "ab" * 600 + " " + ("x" + "ab" * 600 + " ") * 6, None, 1), (103, "ß1ß_straße-Straße ×÷Āabcdef", None, 1), rows[0]]
    rows += [(104, ("ab" * 600 + ".") * 40, None, 1)]
    want = variants(rows, 7, 6, 5, 5)
    assert any(r[1] and r[2] != r[1] for r in want)
    for block in (512, 4):
        monkeypatch.setattr(spelling, "BLOCK_WORDS", block)
        found = spelling.group_variants(spark.createDataFrame(rows, DOCS), slip=7).collect()
        assert {tuple(r) for r in found} == want and len(found) == len(want)
    assert spelling.group_variants(spark.createDataFrame([], DOCS)).count() == 0
