"""Toxic passages by maximum-scoring segments of word log-odds.

Words and word beginnings that labelled toxic texts prefer have a positive score: the lower bound of
their log-odds under a Dirichlet prior. Every other word costs a little. One linear scan finds all
segments whose sum can't be raised by growing or shrinking them. How high a sum clean text reaches by chance
follows an extreme-value distribution, which makes sums of short and long texts comparable.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.llm import texthash
from carelake.llm.rows import limit_batches
from carelake.session import cut_lineage

#: Lengths in bytes of the word beginnings that are scored next to whole words.
STEM_BYTES = (4, 5, 6, 7, 8)
#: Lower-cased ASCII letters and all bytes of other characters; what is left separates words.
_LETTERS = np.full(256, 32, np.uint8)
_LETTERS[97:123] = _LETTERS[65:91] = np.arange(97, 123)
_LETTERS[128:] = np.arange(128, 256)
_FILTER_BITS = 22


@dataclass
class ToxicModel:
    """``scores[i]`` belongs to the word or beginning with hash ``hashes[i]`` (sorted).

    ``decay`` and ``size`` are the extreme-value parameters: a clean text of n words has about
    ``size * n * exp(-decay * sum)`` segments that reach a sum. ``slope`` and ``shift`` turn the evidence into a probability.
    """

    hashes: np.ndarray
    scores: np.ndarray
    cost: float = 0.1
    decay: float = 1.0
    size: float = 1.0
    slope: float = 0.0
    shift: float = -20.0


def word_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """One row of hashes for each word (itself, then its beginnings; 0 where it is shorter), word starts and ends, and each text's first word."""
    data = _LETTERS[data]
    prefix = texthash.prefix_hash(data)
    whole, start, end, first = texthash.words(data, offsets, prefix)
    stems = [np.where(end - start >= n, texthash.substring_hash(prefix, start, np.minimum(start + n, end)), 0) for n in STEM_BYTES]
    return np.stack([texthash.mix(whole), *stems], 1), start, end, first


def maximal_segments(low: list[float], high: list[float]) -> list[tuple[int, int]]:
    """First and last item of every maximal segment, in order.

    ``low[i]`` and ``high[i]`` are the running totals before and after the i-th item with a positive score. A
    segment is maximal if no other one that overlaps it has a higher sum without holding a better part. Each
    segment remembers the nearest earlier one that starts lower, so the scan takes linear time.
    """
    found: list[tuple[int, int, float, float, int]] = []
    for i, (start, top) in enumerate(zip(low, high, strict=True)):
        first, j = i, len(found) - 1
        while True:
            while j >= 0 and found[j][2] >= start:
                j = found[j][4]
            if j < 0 or found[j][3] >= top:
                break
            first, _, start, _, lower = found[j]
            del found[j:]
            j = lower
        found.append((first, i, start, top, j))
    return [(a, b) for a, b, *_ in found]


_MEASURED = "doc_id long, n_words long, hits array<double>, segments array<struct<start:long,end:long,total:double>>"


def measure_segments(docs: DataFrame, model: ToxicModel) -> DataFrame:
    """``doc_id, n_words``, the positive word scores of each text, and its maximal segments (character positions and sum)."""
    limit_batches(docs)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        known = np.zeros(1 << _FILTER_BITS, bool)
        known[model.hashes >> np.uint64(64 - _FILTER_BITS)] = True
        values = np.append(model.scores, 0.0)

        def score(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            """Words with a positive score, and that score: the best of the word and its beginnings."""
            word, part = np.nonzero(known[hashes >> np.uint64(64 - _FILTER_BITS)])
            asked = hashes[word, part]
            at = np.searchsorted(model.hashes, asked)
            found = np.where(np.append(model.hashes, 0)[at] == asked, values[at], 0.0)
            best = np.zeros(len(hashes))
            np.maximum.at(best, word, found)
            hit = np.flatnonzero(best)
            return hit, best[hit]

        for batch in batches:
            n_words, hits, segments = np.zeros(batch.num_rows, np.int64), [[]] * batch.num_rows, [[]] * batch.num_rows
            for row, last, data, offsets in texthash.text_chunks(batch.column("text")):
                hashes, start, end, first = word_features(data, offsets)
                n_words[row:last] = np.diff(first)
                hit, scores = score(hashes)
                bounds = np.searchsorted(hit, first)
                character = None
                for i in np.flatnonzero(np.diff(bounds)):
                    own = slice(bounds[i], bounds[i + 1])
                    total = np.cumsum(scores[own])
                    low = total - scores[own] - model.cost * (hit[own] - first[i] - np.arange(len(total)))
                    if character is None:
                        character = np.append(0, np.cumsum((data & 0xC0) != 0x80))
                    begin = character[offsets[i]]
                    high = low + scores[own]
                    hits[row + i] = scores[own].tolist()
                    segments[row + i] = [
                        {"start": int(character[start[hit[own][a]]] - begin), "end": int(character[end[hit[own][b]]] - begin), "total": high[b] - low[a]}
                        for a, b in maximal_segments(low.tolist(), high.tolist())]
            segment = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("total", pa.float64())])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(n_words), pa.array(hits, pa.list_(pa.float64())),
                                              pa.array(segments, pa.list_(segment))], ["doc_id", "n_words", "hits", "segments"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, _MEASURED)


def _surplus(model: ToxicModel) -> Column:
    """For each segment by how much, on the log scale, it is less likely than one in a clean text of that length."""
    chance = F.log(F.lit(model.size) * F.greatest("n_words", F.lit(1)))
    return F.transform("segments", lambda s: F.lit(model.decay) * s["total"] - chance)


def _evidence(model: ToxicModel) -> Column:
    return F.log1p(F.aggregate(_surplus(model), F.lit(0.0), lambda total, x: total + F.greatest(x, F.lit(0.0))))


def _describe(texts: DataFrame, asked: np.ndarray | None) -> DataFrame:
    """``toxic, family, n, words``: distinct hashes of each text (only those ``asked`` for, if given), and n of all.

    ``family`` is the least hash of the text's five-word windows; near copies mostly share it.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for _, _, data, offsets in texthash.text_chunks(batch.column("text")):
                hashes, _, _, first = word_features(data, offsets)
                windows, inside = texthash.word_windows(hashes[:, 0], first, 5)
                none = ~np.uint64(0)
                windows = np.append(np.where(inside, windows, none), np.full(len(hashes) - len(windows), none))
                for a, b in zip(first[:-1], first[1:], strict=True):
                    own = np.sort(hashes[a:b], axis=None)
                    own = own[(own != 0) & (own != np.append(own[1:], 0))]
                    kept = own if asked is None else own[np.append(asked, 0)[np.searchsorted(asked, own)] == own]
                    family = min(windows[a:b].min(), hashes[a:b, 0].min() if b - a < 5 else none) if a < b else none
                    rows.append((int(family.view(np.int64)), len(own), kept.view(np.int64)))
            family, n, words = zip(*rows, strict=True) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(family, pa.int64()), pa.array(n, pa.int64()),
                                              pa.array(words, pa.list_(pa.int64()))], ["toxic", "family", "n", "words"])

    found = texts.select("toxic", "text").mapInArrow(run, "toxic int, family long, n long, words array<long>")
    return found.groupBy("toxic", "family").agg(F.max_by(F.struct("n", "words"), F.struct("n", F.hash("words"))).alias("text")).select("toxic", "text.*")


def learn_words(texts: DataFrame, least_texts: int, prior: float, deviations: float) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and positive scores of words and beginnings from labelled texts (``toxic, text``). Near copies count once."""
    toxic = cut_lineage(_describe(texts.filter("toxic = 1"), None))
    common = (toxic.select(F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("toxic_texts"))
              .filter(F.col("toxic_texts") >= least_texts).toArrow())
    words, y1 = common["word"].to_numpy(), common["toxic_texts"].to_numpy().astype(float)
    order = np.argsort(words.view(np.uint64))
    words, y1 = words[order].view(np.uint64), y1[order]
    clean = cut_lineage(_describe(texts.filter("toxic = 0"), words))
    n1, n0 = (float(x.agg(F.sum("n")).first()[0] or 0) for x in (toxic, clean))
    seen = clean.select(F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("n")).toArrow()
    y0 = np.zeros(len(words))
    y0[np.searchsorted(words, seen["word"].to_numpy().view(np.uint64))] = seen["n"].to_numpy()
    # The prior adds texts of either kind in which words are as usual as in both together.
    a, total = prior * (y1 + y0), prior * (n1 + n0)
    odds = np.log((y1 + a) / (n1 + total)) - np.log((y0 + a) / (n0 + total))
    scores = odds - deviations * np.sqrt(1 / (y1 + a) + 1 / (y0 + a))
    return words[scores > 0], scores[scores > 0]


def decay_rate(scores: np.ndarray, counts: np.ndarray, n_words: float, cost: float) -> float:
    """The positive x for which the mean of exp(x * score) over all words of clean text is 1."""
    # One more word with the best score, so that there is a solution for text without any.
    scores, counts = np.append(scores, scores.max(initial=1.0)), np.append(counts, 1.0)
    others = max(n_words - counts.sum(), 1.0)
    low, high = 1e-6, 50.0 / scores.max()
    for _ in range(60):
        x = (low + high) / 2
        above = counts @ np.exp(x * scores) + others * np.exp(-x * cost) > counts.sum() + others
        low, high = (low, x) if above else (x, high)
    return low


def fit_curve(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 1e-3) -> tuple[float, float]:
    """Slope and shift of the logistic curve through weighted points, by Newton's method; ``ridge`` keeps the slope finite."""
    points, found = np.stack([x, np.ones(len(x))], 1), np.zeros(2)
    penalty = np.array([ridge * weight.sum(), 1e-9])
    for _ in range(50):
        p = 1 / (1 + np.exp(-points @ found))
        slope = points.T @ (weight * (y - p)) - penalty * found
        step = np.linalg.solve((points.T * (weight * p * (1 - p))) @ points + np.diag(penalty), slope)
        found += step * min(1, 2 / np.abs(step).max(initial=1e-300))
        if np.abs(step).max() < 1e-9:
            break
    return float(found[0]), float(found[1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, most_texts: int = 5000, least_texts: int = 4, prior: float = 0.1,
                 deviations: float = 3.0, cost: float = 0.1) -> ToxicModel | None:
    """Learn toxic words, chance sums and the final probability from labelled texts.

    ``docs`` has ``doc_id, text`` and ``labels`` has ``doc_id, toxic`` (0 or 1; of contradicting labels 1 counts). Fits on a sample of about
    ``most_texts`` texts of each kind, the same in every run. A word must be in ``least_texts`` toxic ones;
    its score is ``deviations`` standard deviations below its log-odds. Returns None without labelled texts of both kinds.
    """
    limit_batches(docs)
    usable = labels.filter("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    sizes = {r["toxic"]: r["count"] for r in usable.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return None
    share = {k: min(1.0, most_texts / n) for k, n in sizes.items()}
    of_kind = F.when(F.col("toxic") == 1, share[1]).otherwise(share[0])
    picked = usable.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < of_kind * (1 << 30))
    texts = cut_lineage(docs.select("doc_id", "text").filter("text is not null").join(F.broadcast(picked), "doc_id"))
    model = ToxicModel(*learn_words(texts, least_texts, prior, deviations), cost)
    measured = cut_lineage(measure_segments(texts, model).join(F.broadcast(picked), "doc_id"))
    clean = measured.filter("toxic = 0")
    hits = clean.select(F.explode("hits").alias("score")).groupBy("score").count().toArrow()
    n_words = clean.agg(F.sum("n_words")).first()[0] or 0
    model = replace(model, decay=decay_rate(hits["score"].to_numpy(), hits["count"].to_numpy().astype(float), n_words, cost))
    best = F.coalesce(F.array_max("segments.total"), F.lit(0.0))
    expected = clean.agg(F.avg(F.greatest("n_words", F.lit(1)) * F.exp(-model.decay * best))).first()[0]
    model = replace(model, size=1 / expected if expected else 1.0)
    rows = measured.groupBy(F.round(_evidence(model), 2).alias("x"), "toxic").agg((F.count("*") / F.first(of_kind)).alias("weight")).toArrow()
    slope, shift = fit_curve(*(rows[c].to_numpy().astype(float) for c in ("x", "toxic", "weight")))
    return replace(model, slope=slope, shift=shift)


def find_toxic_passages(docs: DataFrame, model: ToxicModel | None, most_chance: float = 0.01) -> DataFrame:
    """``doc_id, score, predicted, passages`` of every whole text (``doc_id, text``).

    ``score`` is the probability that the text is toxic, ``predicted`` is 1 from 0.5 on. ``passages`` has ``start, end``
    (characters, end excluded) and ``chance``, the number of such segments expected in a clean text of that length, where it is at most
    ``most_chance``. NULL and empty texts have no passage and the score of clean ones. Without a model every score is 0.
    Repeated rows are rated each; other columns are ignored.
    """
    usable = model or ToxicModel(np.zeros(0, np.uint64), np.zeros(0))
    score = F.lit(1.0) / (1 + F.exp(-(usable.slope * _evidence(usable) + usable.shift))) if model else F.lit(0.0)
    rated = F.zip_with("segments", _surplus(usable), lambda s, x: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.exp(-x).alias("chance")))
    return (measure_segments(docs, usable).select("doc_id", score.alias("score"), F.filter(rated, lambda p: p["chance"] <= most_chance).alias("passages"))
            .select("doc_id", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "passages"))
