"""Quality rules: counts of words, symbols and repetitions, then language-model perplexity.

The model is a modified Kneser-Ney model of word pairs, and grows with the corpus. A pair counts by how
many different words precede it, so copies of a passage add nothing. Words are hashed to a fixed number of slots, so what is
known of single words fits into every task. Pairs are kept in sorted arrays of hashes, in shards: texts are grouped in blocks, each
block sends its distinct pairs to the shards once and gets their counts back.
Each language gets its own band of usual perplexities. Texts outside it are lists, noise or words with symbols.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm import texthash
from carelake.llm.rows import limit_batches
from carelake.session import cut_lineage
from carelake.sources.store import new_run_id, table_location

SYMBOLS = b"#*$%&|<>"
#: Words of a block of texts, and words for which there is a shard of the model, about.
BLOCK_WORDS = 2_200_000
SHARD_WORDS = 4_000_000
#: Slots of words. Slot 0 stands for what precedes a text's first word.
SLOT_BITS = 18
SLOTS = 1 << SLOT_BITS
#: So many frequent words are told apart where they precede a pair; all others share as many marks.
KNOWN_WORDS = 4096
_MARK_BITS = 16


def discounts(levels: np.ndarray) -> np.ndarray:
    """What to take off counts of 1, 2 and 3 or more (index 0 is unused), if ``levels[k]`` n-grams have count k."""
    n = levels.astype(float)
    if not n[1:5].all():
        return np.array([0, 0.5, 0.75, 0.9])
    y = n[1] / (n[1] + 2 * n[2])
    found = [0, *(k - (k + 1) * y * n[k + 1] / n[k] for k in (1, 2, 3))]
    return np.clip(found, [0, 0.01, 0.01, 0.01], [0, 0.99, 1.99, 2.99])


def _pack(values: np.ndarray, width: int) -> bytes:
    """Compressed numbers of up to ``width`` bytes: first the lowest byte of all, then the next one, so that small numbers take little."""
    planes = np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T)
    return pa.compress(planes.tobytes(), "zstd", asbytes=True)


def _unpack(data: bytes, width: int, n: int) -> np.ndarray:
    out = np.zeros((n, 8), np.uint8)
    if n:
        out[:, :width] = np.frombuffer(pa.decompress(data, n * width, "zstd", asbytes=True), np.uint8).reshape(width, n).T
    return out.view("<i8").ravel()


def _runs(ordered: np.ndarray) -> np.ndarray:
    """Where runs of equal values begin, and the length of all."""
    return np.append(np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])[:len(ordered)]), len(ordered))


def _pairs_of(row: dict, n_words: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every word of a block its pair with the word before (both as ranks, the latter first), and the rank of the one before that."""
    word = ranks[_unpack(row["slots"], 3, row["n_slots"])][_unpack(row["places"], 3, int(n_words.sum()))]
    first = (np.cumsum(n_words) - n_words)[n_words > 0]
    before = np.roll(word, 1)
    before[first] = ranks[0]
    earlier = np.roll(before, 1)
    earlier[first] = ranks[0]
    return before.astype(np.uint64) << np.uint64(SLOT_BITS) | word, earlier


def rank_words(blocks: DataFrame) -> np.ndarray:
    """Rank of each slot, about by frequency. Sorted pairs of ranks lie close together, so lists of them take little."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight = np.zeros(SLOTS)
        for batch in batches:
            for n_words, n, slots in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                # Slots are sorted by frequency, which falls about as the place grows.
                weight[_unpack(slots, 3, n)] += n_words / np.arange(1, n + 1)
        yield pa.RecordBatch.from_arrays([pa.array([weight.tobytes()], pa.binary())], ["weight"])

    parts = blocks.select("n_words", "n_slots", "slots").coalesce(8).mapInArrow(run, "weight binary").collect()
    ranks = np.empty(SLOTS, np.uint32)
    ranks[np.argsort(-sum((np.frombuffer(r["weight"]) for r in parts), np.zeros(SLOTS)), kind="stable")] = np.arange(SLOTS)
    return ranks


def shard_edges(blocks: DataFrame, ranks: np.ndarray, shards: int, most_blocks: int = 8) -> np.ndarray:
    """Where shards begin, so that they hold equally many pairs; judged by a few blocks, which decides the balance only."""
    some = [r["block"] for r in blocks.select("block").orderBy(F.xxhash64("block")).limit(most_blocks).collect()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, _, n_words in _each(batches):
            pairs = np.sort(_pairs_of(row, n_words, ranks)[0])
            pairs = pairs[_runs(pairs)[:-1]]
            yield pa.RecordBatch.from_arrays([pa.array(pairs[::max(1, len(pairs) // (50 * shards))].view(np.int64))], ["pair"])

    found = np.sort(blocks.filter(F.col("block").isin(some)).mapInArrow(run, "pair long").toArrow()["pair"].to_numpy()).astype(np.uint64)
    inner = found[np.arange(1, shards) * len(found) // shards] if len(found) else np.zeros(shards - 1, np.uint64)
    return np.concatenate([[np.uint64(0)], inner, [np.uint64(1 << 2 * SLOT_BITS)]])


def _each(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, pa.StructArray, np.ndarray]]:
    """Blocks one by one: their values, their texts and the words of each text."""
    for batch in batches:
        for i in range(batch.num_rows):
            texts = batch.column("texts")[i].values
            yield {c: batch.column(c)[i].as_py() for c in batch.schema.names if c != "texts"}, texts, texts.field("n_words").to_numpy()


def _asks(row: dict, n_words: np.ndarray, ranks: np.ndarray, edges: np.ndarray) -> pa.RecordBatch:
    """Distinct pairs of a block with the marks of the words before them, one row for each shard."""
    seen, earlier = _pairs_of(row, n_words, ranks)
    seen <<= np.uint64(_MARK_BITS)
    seen |= np.where(earlier < KNOWN_WORDS, earlier, KNOWN_WORDS + earlier % KNOWN_WORDS).astype(np.uint64)
    seen.sort()
    seen = seen[_runs(seen)[:-1]]
    starts = _runs(seen >> np.uint64(_MARK_BITS))
    pairs = seen[starts[:-1]] >> np.uint64(_MARK_BITS)
    bounds = np.searchsorted(pairs, edges)
    used = np.flatnonzero(np.diff(bounds))
    parts = [slice(bounds[s], bounds[s + 1]) for s in used]
    return pa.RecordBatch.from_arrays(
        [pa.array(used, pa.int32()), pa.array([row["block"]] * len(used), pa.int64()), pa.array([p.stop - p.start for p in parts], pa.int64()),
         pa.array([_pack(np.diff(pairs[p], prepend=np.uint64(0)), 5) for p in parts], pa.binary()),
         pa.array([_pack(np.diff(starts[p.start:p.stop + 1]), 3) for p in parts], pa.binary()),
         pa.array([_pack(seen[starts[p.start]:starts[p.stop]] & np.uint64((1 << _MARK_BITS) - 1), _MARK_BITS // 8) for p in parts], pa.binary())],
        ["shard", "block", "n", "pairs", "sizes", "marks"])


def _merge(table: pa.Table) -> pa.Table:
    """Counts of the pairs of one shard for each block that sent some, and once the sums for single words."""
    sent, seen = [], []
    for row in table.select(["n", "pairs", "sizes", "marks"]).to_pylist():
        pairs, sizes = np.cumsum(_unpack(row["pairs"], 5, row["n"])).astype(np.uint64), _unpack(row["sizes"], 3, row["n"])
        sent.append(pairs)
        seen.append(np.repeat(pairs, sizes) << np.uint64(_MARK_BITS) | _unpack(row["marks"], _MARK_BITS // 8, int(sizes.sum())).astype(np.uint64))
    merged = np.concatenate(seen)
    merged.sort()
    merged = merged[_runs(merged)[:-1]] >> np.uint64(_MARK_BITS)
    starts = _runs(merged)
    pairs, counts = merged[starts[:-1]], np.diff(starts)
    before, word = (pairs >> np.uint64(SLOT_BITS)).astype(np.int64), (pairs & np.uint64(SLOTS - 1)).astype(np.int64)
    sums = [np.bincount(before[np.minimum(counts, 3) == k], minlength=SLOTS) for k in (1, 2, 3)]
    sums += [np.bincount(before, counts, SLOTS), np.bincount(word, minlength=SLOTS), np.bincount(np.minimum(counts, 5), minlength=6)]
    return pa.table({"block": table["block"], "shard": table["shard"],
                     "counts": pa.array([_pack(counts[np.searchsorted(pairs, x)], 4) for x in sent], pa.binary()),
                     "sums": pa.array([_pack(np.concatenate(sums), 6), *[None] * (len(sent) - 1)], pa.binary())})


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(5 * SLOTS + 6, np.int64)
    for batch in batches:
        for sums in batch.column("sums"):
            total += _unpack(sums.as_py(), 6, len(total))
    yield pa.RecordBatch.from_arrays([pa.array([_pack(total, 6)], pa.binary())], ["sums"])


class PairModel:
    """Probability of a word after another one, from the pair's count and sums over all pairs."""

    def __init__(self, sums: np.ndarray):
        levels = sums[5 * SLOTS:]
        *kinds, total, followed = sums[:5 * SLOTS].reshape(5, SLOTS).astype(float)
        word_levels = np.bincount(np.minimum(followed[followed > 0], 5).astype(int), minlength=6)
        self.off, word_off = discounts(levels), discounts(word_levels)
        pairs, words = max(levels.sum(), 1), max(word_levels.sum(), 1)
        # Of the words with count 3 or more all lose the same.
        spare = word_off[1:] @ [word_levels[1], word_levels[2], word_levels[3:].sum()] / pairs
        self.single = (followed - word_off[np.minimum(followed, 3).astype(int)]) / pairs + spare / words
        self.total = np.maximum(total, 1)
        self.left = self.off[1:] @ kinds

    def probability(self, count: np.ndarray, before: np.ndarray, word: np.ndarray) -> np.ndarray:
        return (count - self.off[np.minimum(count, 3)] + self.left[before] * self.single[word]) / self.total[before]


def _repeated_words(hashes: np.ndarray, first: np.ndarray, width: int = 5) -> np.ndarray:
    """Words of each text that lie in a window of words that the text has twice or more."""
    windows, inside = texthash.word_windows(hashes, first, width)
    text = np.repeat(np.arange(len(first) - 1, dtype=np.uint64), np.diff(first))[:len(windows)]
    at = np.flatnonzero(inside)
    keys = texthash.mix(windows[at] + texthash.mix(text[at]))
    ordered = np.sort(keys)
    twice = np.append(ordered[1:][ordered[1:] == ordered[:-1]], ~np.uint64(0))
    at = at[twice[np.searchsorted(twice, keys)] == keys]
    cover = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(cover, at, 1)
    np.add.at(cover, at + width, -1)
    return _sums(np.cumsum(cover[:-1]) > 0, first)


def _sums(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=total[1:])
    return np.diff(total[bounds])


def _repeated_lines(data: np.ndarray, offsets: np.ndarray, prefix: np.ndarray, word_starts: np.ndarray) -> np.ndarray:
    """Lines of each text that hold a word and equal an earlier line."""
    breaks = np.flatnonzero(data == 10)
    start = np.concatenate([offsets[:-1], breaks + 1])
    end = np.concatenate([breaks, offsets[1:]])
    start.sort()
    # The line that starts a text sorts before one that starts behind a break at the same place.
    end.sort()
    text = np.searchsorted(offsets, start, "right") - 1
    has_word = np.searchsorted(word_starts, end) > np.searchsorted(word_starts, start)
    start, end, text = start[has_word], end[has_word], text[has_word]
    keys = texthash.mix(texthash.substring_hash(prefix, start, end) + texthash.mix(text.astype(np.uint64)))
    _, first = np.unique(keys, return_index=True)
    n = len(offsets) - 1
    return np.bincount(text, minlength=n) - np.bincount(text[first], minlength=n)


_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_TEXT = "doc_id long, lang string, " + ", ".join(f"{c} long" for c in _COUNTS)


def text_blocks(docs: DataFrame, block_words: int) -> DataFrame:
    """Blocks of texts: ``block``, ``n_words``, ``texts`` with the counts of the base rules, distinct ``slots`` and the ``places`` of all words in them."""
    is_symbol = np.zeros(256, bool)
    is_symbol[list(SYMBOLS)] = True

    def block(number: int, texts: list[pa.StructArray], held: list[np.ndarray]) -> pa.RecordBatch:
        words, rows = np.concatenate(held), pa.concat_arrays(texts)
        times = np.bincount(words, minlength=SLOTS)
        # The most frequent word first, so that most places are small numbers.
        slots = np.argsort(-times, kind="stable")[:np.count_nonzero(times)]
        place = np.zeros(SLOTS, np.int64)
        place[slots] = np.arange(len(slots))
        return pa.RecordBatch.from_arrays(
            [pa.array([number], pa.int64()), pa.array([len(words)], pa.int64()), pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows),
             pa.array([len(slots)], pa.int64()), pa.array([_pack(slots, 3)], pa.binary()), pa.array([_pack(place[words], 3)], pa.binary())],
            ["block", "n_words", "texts", "n_slots", "slots", "places"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        texts: list[pa.StructArray] = []
        held: list[np.ndarray] = [np.zeros(0, np.int64)]
        for batch in batches:
            found: list[list[np.ndarray]] = []
            for _, _, data, offsets in texthash.text_chunks(batch.column("text")):
                prefix = texthash.prefix_hash(data)
                hashes, start, _, first = texthash.words(data, offsets, prefix)
                first_bytes = (data & 0xC0) != 0x80
                found.append([np.diff(first), _sums(first_bytes & ~texthash.is_space(data), offsets),
                              _sums(is_symbol[data], offsets), _repeated_lines(data, offsets, prefix, start),
                              _repeated_words(hashes, first)])
                held.append((hashes % np.uint64(SLOTS - 1)).astype(np.int64) + 1)
            if found:
                counts = [pa.array(np.concatenate(c).astype(np.int64)) for c in zip(*found, strict=True)]
                texts.append(pa.StructArray.from_arrays([batch.column("doc_id"), batch.column("lang"), *counts], ["doc_id", "lang", *_COUNTS]))
            if sum(map(len, held)) >= block_words:
                yield block(number, texts, held)
                number, texts, held = number + 1, [], held[:1]
        if texts:
            yield block(number, texts, held)

    return docs.select(F.col("doc_id").cast("long"), "lang", "text").mapInArrow(
        run, f"block long, n_words long, texts array<struct<{_TEXT}>>, n_slots long, slots binary, places binary")


def measure_texts(docs: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``doc_id, lang``, the counts of the base rules, and ``log_perplexity`` for each word (NULL for texts without words)."""
    spark = docs.sparkSession
    partitions, name = int(spark.conf.get("spark.sql.shuffle.partitions")), f"text_blocks_{uuid.uuid4().hex}"
    # Stored by block, so that the counts can join them without moving them again.
    (text_blocks(docs, block_words).write.bucketBy(partitions, "block")
     .option("path", f"{table_location(spark, 'text_blocks')}/v={new_run_id()}").saveAsTable(name))
    blocks = spark.table(name)
    shards = max(partitions, (blocks.agg(F.sum("n_words")).first()[0] or 0) // SHARD_WORDS)

    ranks = rank_words(blocks)
    shared = spark.sparkContext.broadcast((ranks, shard_edges(blocks, ranks, shards)))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, _, n_words in _each(batches):
            yield _asks(row, n_words, *shared.value)

    asks = blocks.filter("n_words > 0").mapInArrow(ask, "shard int, block long, n long, pairs binary, sizes binary, marks binary")
    found = cut_lineage(asks.groupBy("shard").applyInArrow(_merge, "block long, shard int, counts binary, sums binary"))
    parts = found.select("sums").filter("sums is not null").coalesce(8).mapInArrow(_add_up, "sums binary").collect()
    model = spark.sparkContext.broadcast(PairModel(sum((_unpack(bytes(r["sums"]), 6, 5 * SLOTS + 6) for r in parts), np.zeros(5 * SLOTS + 6, np.int64))))

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks, edges = shared.value
        for row, texts, n in _each(batches):
            pairs = _pairs_of(row, n, ranks)[0]
            order = np.argsort(pairs)
            pairs = pairs[order]
            starts = _runs(pairs)
            pairs = pairs[starts[:-1]]
            # Shards are ranges of pairs, so their answers follow each other in the order of pairs.
            counts, sizes = [np.zeros(0, np.int64)], np.diff(np.searchsorted(pairs, edges))
            counts += [_unpack(a["counts"], 4, int(sizes[a["shard"]])) for a in row["answers"] or []]
            logs = np.log(model.value.probability(np.concatenate(counts), (pairs >> np.uint64(SLOT_BITS)).astype(np.int64), (pairs & np.uint64(SLOTS - 1)).astype(np.int64)))
            of_word = np.empty(len(order))
            of_word[order] = np.repeat(logs, np.diff(starts))
            sums, ends = np.append(0, np.cumsum(of_word)), np.cumsum(n)
            mean = (sums[ends - n] - sums[ends]) / np.maximum(n, 1)
            yield pa.RecordBatch.from_arrays([*texts.flatten(), pa.array(mean, pa.float64(), mask=n == 0)], ["doc_id", "lang", *_COUNTS, "log_perplexity"])

    answers = found.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("shard", "counts"))).alias("answers"))
    rated = cut_lineage(blocks.join(answers, "block", "left").mapInArrow(rate, f"{_TEXT}, log_perplexity double"))
    spark.sql(f"DROP TABLE {name}")
    return rated


def rate_quality(docs: DataFrame, width: float = 4.0, chance: float = 2.0, least_spread: float = 0.05) -> DataFrame:
    """Counts and verdict of every document (``doc_id, text, lang``).

    Returns ``doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept,
    log_perplexity, low, high``. A text fails the base rules with under 10 words, or if over a fifth of
    them lie in repeated windows of five. Of the others, those are kept whose perplexity is inside the band of
    their language: from ``width`` quartile distances below the lower quartile to as many above the upper one, on
    the log scale. As the mean over few words varies by chance, short texts get a wider band, by
    ``chance`` over the root of their words. Documents without language share a band. NULL texts count as empty. Repeated rows are rated each.
    """
    limit_batches(docs)
    rated = measure_texts(docs).withColumn("base_failed", (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")))
    lang = F.coalesce("lang", F.lit(""))
    quartiles = F.percentile_approx("log_perplexity", [0.25, 0.75], 10_000)
    spread = width * F.greatest(F.col("q")[1] - F.col("q")[0], F.lit(least_spread))
    bands = (rated.filter("not base_failed").groupBy(lang.alias("lang")).agg(quartiles.alias("q"))
             .select("lang", (F.col("q")[0] - spread).alias("low"), (F.col("q")[1] + spread).alias("high")))
    more = chance / F.sqrt(F.greatest("n_words", F.lit(1)))
    fits = F.coalesce(F.col("log_perplexity").between(F.col("low") - more, F.col("high") + more), F.lit(True))
    return (rated.withColumn("lang", lang).join(bands, "lang", "left")
            .select("doc_id", *_COUNTS, "base_failed", (~F.col("base_failed") & fits).alias("kept"), "log_perplexity", "low", "high"))
