"""Language identification with one filter that answers for all languages at once.

The n-grams of each language go into a Bloom filter. All languages share the hash functions,
and the filters are stored side by side: each slot holds one bit for every language. Looking up an n-gram
is then an AND over a few slots that returns all languages containing it. A text's language
is the one that contains most of its n-grams, after taking off expected false hits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelake.llm import texthash
from carelake.llm.rows import limit_batches

UNKNOWN = "und"
GRAM_BYTES = 5
#: Used for texts that are too short for ``GRAM_BYTES``, which leaves those of one or two bytes.
SHORT_GRAM_BYTES = 3
_HASHES = 3


@dataclass
class LanguageFilter:
    """Bit j % 64 of ``slots[i, j // 64]`` is set if an n-gram of ``languages[j]`` hashes to slot i."""

    languages: list[str]
    slots: np.ndarray

    def masks(self, grams: np.ndarray) -> np.ndarray:
        """For each n-gram hash the set of languages that (probably) contain it, as a row of 64-bit words."""
        found = self.slots[slot(grams, 0, len(self.slots))]
        for k in range(1, _HASHES):
            found &= self.slots[slot(grams, k, len(self.slots))]
        return found

    def false_hits(self) -> np.ndarray:
        """Chance of each language to claim an n-gram that it doesn't contain."""
        return np.array([np.mean(has_language(self.slots, j)) ** _HASHES for j in range(len(self.languages))])


def has_language(masks: np.ndarray, j: int) -> np.ndarray:
    return masks[:, j // 64] >> np.uint64(j % 64) & np.uint64(1)


def slot(grams: np.ndarray, k: int, size: int) -> np.ndarray:
    """k-th slot of each n-gram hash; ``size`` is a power of two up to 2**32."""
    return ((grams + np.uint64(k) * (grams >> np.uint64(32) | np.uint64(1))) & np.uint64(size - 1)).astype(np.int64)


def between_spaces(texts: pa.Array) -> pa.Array:
    """Each text with a space on both sides, so that its first and last word have ends; NULL is empty."""
    return pc.binary_join_element_wise("", texts.fill_null(""), "", " ")


def gram_hashes(data: np.ndarray, offsets: np.ndarray, width: int = GRAM_BYTES) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all n-grams of texts with A-Z folded, and each text's first and last one."""
    prefix = texthash.prefix_hash(data, fold_case=True)
    n = max(len(data) - width + 1, 0)
    start = np.arange(n)
    hashes = texthash.substring_hash(prefix, start, start + width)
    low = np.minimum(offsets[:-1], n)
    return hashes, np.c_[low, np.maximum(np.minimum(offsets[1:] - width + 1, n), low)]


def fit_language_filter(docs: DataFrame, docs_per_language: int = 2000) -> LanguageFilter:
    """Learn the n-grams of every language from labelled documents (``doc_id, text, lang``).

    Fits on a sample of at most ``docs_per_language`` documents, the same in every run. An n-gram of a single document is
    left out unless the language has fewer than 20. The filter has as many slots as the n-grams need, and 8 bytes in each
    for every 64 languages. Rows without text or language are ignored.
    """
    limit_batches(docs)
    labelled = docs.filter("text is not null and lang is not null")
    # A common language is ranked in 64 parts first, so that no task sorts all of its documents.
    ranked = labelled.select("doc_id", "lang", F.xxhash64("doc_id").alias("h")).withColumn("part", F.pmod("h", F.lit(64)))
    for keys in (["lang", "part"], ["lang"]):
        ranked = ranked.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy("h", "doc_id"))).filter(F.col("rank") <= docs_per_language)
    sample = labelled.join(F.broadcast(ranked.select("doc_id")), "doc_id", "left_semi").select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = np.array(batch.column("lang").to_pylist(), object)
            for first, last, data, offsets in texthash.text_chunks(between_spaces(batch.column("text"))):
                found: dict[str, list[np.ndarray]] = {lang: [] for lang in langs[first:last]}
                for width in (GRAM_BYTES, SHORT_GRAM_BYTES):
                    hashes, spans = gram_hashes(data, offsets, width)
                    for lang, (a, b) in zip(langs[first:last], spans, strict=True):
                        found[lang].append(np.unique(hashes[a:b]))
                for lang, parts in found.items():
                    grams, n = np.unique(np.concatenate(parts), return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams)), pa.array(grams.view(np.int64)), pa.array(n)],
                                                     ["lang", "gram", "n"])

    sizes = sample.groupBy("lang").agg(F.count("*").alias("docs"))
    kept = (sample.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
            .join(F.broadcast(sizes), "lang").filter("n > 1 or docs < 20").select("lang", "gram").toArrow())
    names = kept.column("lang").combine_chunks().dictionary_encode()
    if isinstance(names, pa.ChunkedArray):
        names = names.combine_chunks()
    grams, lang = kept.column("gram").to_numpy().view(np.uint64), names.indices.to_numpy()
    found = names.dictionary.to_pylist()
    most = int(np.bincount(lang).max()) if len(lang) else 1
    table = np.zeros((1 << (8 * most - 1).bit_length(), max(1, -(-len(found) // 64))), np.uint64)
    languages = sorted(found)
    for j, name in enumerate(languages):
        for k in range(_HASHES):
            table[slot(grams[lang == found.index(name)], k, len(table)), j // 64] |= np.uint64(1 << j % 64)
    return LanguageFilter(languages, table)


def identify_languages(docs: DataFrame, model: LanguageFilter) -> DataFrame:
    """``doc_id, lang_pred, score`` of every document's whole text.

    The score is the corrected share of n-grams that the language contains, 0 to 1. Texts that are NULL
    or have no letter get ``und`` and 0. Equal languages: the first by name. With a filter
    that learned no language everything is ``und``. Other columns are ignored.
    """
    limit_batches(docs)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        false = np.minimum(model.false_hits(), 0.99)
        for batch in batches:
            texts = batch.column("text")
            names, scores = np.full(batch.num_rows, UNKNOWN, object), np.zeros(batch.num_rows)
            for first, last, data, offsets in texthash.text_chunks(between_spaces(texts)):
                hashes, spans = gram_hashes(data, offsets)
                short = np.flatnonzero(np.diff(offsets) < GRAM_BYTES)
                if len(short):
                    short_hashes, short_spans = gram_hashes(data, offsets, SHORT_GRAM_BYTES)
                    spans[short] = short_spans[short] + len(hashes)
                    hashes = np.concatenate([hashes, short_hashes])
                masks = model.masks(hashes)
                grams = np.maximum(spans[:, 1] - spans[:, 0], 1)
                shares = np.zeros((len(model.languages), last - first))
                for j in range(len(model.languages)):
                    hits = np.zeros(len(masks) + 1, np.int64)
                    np.cumsum(has_language(masks, j), out=hits[1:])
                    shares[j] = ((hits[spans[:, 1]] - hits[spans[:, 0]]) / grams - false[j]) / (1 - false[j])
                folded = np.zeros(len(data) + 1, np.int64)
                np.cumsum((data | 32) - 97 < 26, out=folded[1:])
                has_letter = folded[offsets[1:]] > folded[offsets[:-1]]
                for i in np.flatnonzero(~has_letter):
                    has_letter[i] = any(map(str.isalpha, texts[int(first + i)].as_py() or ""))
                if model.languages:
                    rows = first + np.flatnonzero(has_letter)
                    names[rows] = np.array(model.languages, object)[shares.argmax(0)[has_letter]]
                    scores[rows] = np.clip(shares.max(0)[has_letter], 0, 1)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names, pa.string()), pa.array(scores)],
                                             ["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, lang_pred string, score double")
