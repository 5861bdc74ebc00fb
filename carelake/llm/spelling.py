"""Spelling variants: words that differ by one character, and the common form that each rare one stands for.

Two words differ by a single edit exactly if their common beginning and common end together reach the
longer word's length less one. At least half of that is then in one of the two, so such words share their
first or their last half. Words are grouped by these halves; inside a group, padded matrices of
characters are compared block by block.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.llm import texthash
from carelake.llm.rows import limit_batches
from carelake.session import cut_lineage

#: Words of one half that are compared in one block; groups with more are split.
BLOCK_WORDS = 512
#: Words that a task compares at once, about.
TASK_WORDS = 100_000
#: Longer words are hashed one by one.
_LONG_BYTES = 64
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_ASCII_LETTER = np.zeros(256, bool)
_ASCII_LETTER[65:91] = _ASCII_LETTER[97:123] = True
#: What a byte does to a CRC-32, by the checksum's last byte combined with it.
_CRC = np.array([zlib.crc32(bytes([255 - i])) ^ 0xFF000000 for i in range(256)], np.uint32)


def letter_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of A-Z, a-z and U+00C0 to U+00FF with A-Z lower-cased: the bytes, then hash, start, end, characters and text of each run."""
    lead = data == 0xC3  # the first of the two bytes of U+00C0 to U+00FF
    letter = _ASCII_LETTER[data] | lead
    letter[1:] |= lead[:-1]
    data = np.where(letter, _LOWER[data], 32)
    hashes, start, end, first = texthash.words(data, offsets, texthash.prefix_hash(data))
    pairs = np.append(0, np.cumsum(lead))
    return data, hashes, start, end, end - start - (pairs[end] - pairs[start]), np.repeat(np.arange(len(first) - 1), np.diff(first))


def checksums(data: np.ndarray, start: np.ndarray, end: np.ndarray, before: np.ndarray) -> np.ndarray:
    """CRC-32 of each piece of ``data`` behind a text whose own CRC-32 is ``before``."""
    size = end - start
    order = np.argsort(-np.minimum(size, _LONG_BYTES + 1), kind="stable")
    n_long = int((size > _LONG_BYTES).sum())
    state, begin = ~before[order], start[order]
    longest_first = -size[order]
    for k in range(int(min(size.max(initial=0), _LONG_BYTES))):
        n = np.searchsorted(longest_first[n_long:], -k) + n_long
        part = state[n_long:n]
        state[n_long:n] = _CRC[(part ^ data[begin[n_long:n] + k]) & 0xFF] ^ part >> 8
    out = np.empty(len(size), np.uint32)
    out[order] = ~state
    for i in order[:n_long]:
        out[i] = zlib.crc32(data[start[i]:end[i]].tobytes(), int(before[i]))
    return out


def cut_strings(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """The given pieces of UTF-8 bytes as an Arrow array."""
    bounds = np.append(0, np.cumsum(end - start))
    at = np.repeat(start - bounds[:-1], end - start) + np.arange(bounds[-1])
    return pa.Array.from_buffers(pa.string(), len(start), [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data[at])])


def count_words(docs: DataFrame, least_characters: int, slip: int | None) -> DataFrame:
    """``word, n`` of all letter runs of at least ``least_characters``.

    With ``slip``, a run whose checksum with its document's id is divisible by it loses one character first.
    """
    limit_batches(docs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = np.array([zlib.crc32(f"{'' if i is None else i}:".encode()) for i in batch.column("doc_id").to_pylist()], np.uint32)
            for row, _, data, offsets in texthash.text_chunks(batch.column("text")):
                data, hashes, start, end, characters, text = letter_runs(data, offsets)
                fits = characters >= least_characters
                hashes, start, end, characters, text = (x[fits] for x in (hashes, start, end, characters, text))
                changed: list[str] = []
                if slip:
                    crc = checksums(data, start, end, ids[row + text])
                    hit = crc % slip == 0
                    for i in np.flatnonzero(hit & (characters > least_characters)):
                        word, at = data[start[i]:end[i]].tobytes().decode(), int(crc[i] % characters[i])
                        changed.append(word[:at] + word[at + 1:])
                    hashes, start, end = hashes[~hit], start[~hit], end[~hit]
                _, first, n = np.unique(hashes, return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays([cut_strings(data, start[first], end[first]), pa.array(n)], ["word", "n"])
                yield pa.RecordBatch.from_arrays([pa.array(changed, pa.string()), pa.array(np.ones(len(changed), np.int64))], ["word", "n"])

    return docs.select("doc_id", "text").mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _compare(table: pa.Table) -> pa.Table:
    """For each word its near words in the same group and block pair: how many, and the most frequent one.

    ``longer`` is one length for all rows. Row i is compared with row i + step for all steps at once that stay in a group.
    """
    table = table.sort_by([("side", "ascending"), ("half", "ascending"), ("low", "ascending"), ("high", "ascending"), ("word", "ascending")])
    words, longer = table["word"].to_pylist(), table["longer"][0].as_py()
    size, n = np.array([len(w) for w in words]), table["n"].to_numpy()
    left = np.frombuffer("".join(w.ljust(longer, "\0") for w in words).encode("latin-1"), np.uint8).reshape(-1, longer)
    right = np.frombuffer("".join(w.rjust(longer, "\0") for w in words).encode("latin-1"), np.uint8).reshape(-1, longer)[:, ::-1]
    columns = [table[c].combine_chunks().dictionary_encode().indices.to_numpy() for c in ("side", "half", "low", "high")]
    group = np.append(0, np.cumsum(np.any([np.diff(c) != 0 for c in columns], axis=0)))
    last = np.searchsorted(group, group, "right")
    block, split = table["block"].to_numpy(), table["low"].to_numpy() != table["high"].to_numpy()
    by_end = table["side"].to_numpy() == 1
    better = np.empty(len(words), np.int64)
    better[np.lexsort((words, -n))] = np.arange(len(words))
    best, count = np.full(len(words), len(words)), np.zeros(len(words), np.int64)
    rows = np.arange(len(words))
    for step in range(1, len(words)):
        rows = rows[rows + step < last[rows]]
        if not len(rows):
            break
        a = rows[((size[rows] == longer) | (size[rows + step] == longer)) & ~(split[rows] & (block[rows] == block[rows + step]))]
        for first in range(0, len(a), 1 << 18):
            i = a[first:first + (1 << 18)]
            j = i + step
            # Different words differ somewhere, so the first difference is where the common part ends.
            begins, ends = (left[i] != left[j]).argmax(1), (right[i] != right[j]).argmax(1)
            # Words that share their first half too have met there already.
            near = (begins + ends >= longer - 1) & ~(by_end[i] & (begins >= longer // 2))
            i, j = i[near], j[near]
            for x, y in ((i, j), (j, i)):
                np.add.at(count, x, 1)
                np.minimum.at(best, x, better[y])
    found = np.flatnonzero(count)
    chosen = np.argsort(better)[best[found]]
    return pa.table({"word": pa.array([words[i] for i in found], pa.string()), "n_near": count[found],
                     "form": pa.array([words[i] for i in chosen], pa.string()), "form_n": n[chosen]})


def near_words(words: DataFrame) -> DataFrame:
    """``word, n_near, form, form_n`` of all words (``word, n``, each once) that have near words; ``form`` is the most frequent of these.

    Characters must be below U+0100.
    """
    half = (F.col("longer") / 2).cast("int")
    keyed = (words.select("word", "n", F.explode(F.array(F.length("word"), F.length("word") + 1)).alias("longer"))
             .select("*", F.explode(F.array(F.lit(0), F.lit(1))).alias("side"))
             .withColumn("half", F.when(F.col("side") == 0, F.left("word", half)).otherwise(F.right("word", half))))
    keys = ["longer", "side", "half"]
    large = keyed.groupBy(*keys).count().filter(F.col("count") > BLOCK_WORDS).select(*keys, F.ceil(F.col("count") / BLOCK_WORDS).cast("int").alias("blocks"))
    # Block b of a large group meets every block once, itself included.
    placed = (keyed.join(large, keys, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
              .withColumn("block", F.pmod(F.xxhash64("word"), F.col("blocks")).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select(*keys, "word", "n", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")))
    tasks = max(1, 4 * words.count() // TASK_WORDS)
    dealt = placed.withColumn("task", F.pmod(F.xxhash64("side", "half", "low", "high"), F.lit(tasks)))
    found = dealt.groupBy("longer", "task").applyInArrow(_compare, "word string, n_near long, form string, form_n long")
    best = F.min(F.struct((-F.col("form_n")).alias("rank"), "form")).alias("best")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select(
        "word", "n_near", F.col("best.form").alias("form"), (-F.col("best.rank")).alias("form_n"))


def _follow(forms: DataFrame, most: int, ratio: int) -> DataFrame:
    """``word, root``: where each word's chain of forms ends. As counts grow by ``ratio`` in each link, chains are short; each round doubles the links followed."""
    links = max(1.0, math.log(max(most, ratio), ratio))
    roots = forms.select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(links + 1))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    return roots


def group_variants(docs: DataFrame, least_characters: int = 6, least_count: int = 5, ratio: int = 5, slip: int | None = None) -> DataFrame:
    """Frequent words of whole texts (``doc_id, text``) and the form that each one is probably a variant of.

    Words are runs of A-Z, a-z and U+00C0 to U+00FF with A-Z lower-cased, of ``least_characters`` or more, that
    occur ``least_count`` times. Two are near if one inserted, deleted or replaced character turns one into the other.
    ``form`` is the near word that occurs most (of equals the first in code-point order), if it occurs ``ratio`` times as often as the word.
    ``root`` is the end of the chain of forms, or the word itself. ``slip`` adds misspellings to measure the grouping, see :func:`count_words`.

    Returns ``word, form, root, n, n_near, form_n``. NULL and empty texts have no words. Repeated rows count each. Other columns are ignored.
    """
    words = cut_lineage(count_words(docs, least_characters, slip).filter(F.col("n") >= least_count))
    near = near_words(words).withColumnRenamed("form", "best").withColumnRenamed("form_n", "best_n")
    usual: Column = F.col("best_n") >= ratio * F.col("n")
    joined = cut_lineage(words.join(near, "word", "left").select(
        "word", F.when(usual, F.col("best")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, F.col("best_n")).alias("form_n")))
    most = joined.agg(F.max("n")).first()[0] or 0
    roots = _follow(joined.filter("form is not null"), most, ratio)
    return joined.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
