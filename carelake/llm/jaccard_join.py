"""Join all documents whose sets of word n-grams are nearly equal, with prefix trees.

1. Documents with the same set are one class from the start; the steps below see one set for each.
2. The range of n-gram hashes is cut into segments, more of them than two linked sets can have
   differences. So linked sets agree on a whole segment. Sets that do are put into one cluster. Frequent n-grams,
   as of a line that many documents share, would bring unrelated sets together. Leaving them out can't add
   differences, so they are left out here, except for sets that hold little else.
3. In a cluster, the sets are stored in a prefix tree, in one order of n-grams. One walk over the tree
   adds up the overlaps with all sets; sets with a common start share that work. A subtree is left when
   the n-grams still to come can't lift any overlap to the threshold. Large clusters are dealt out as
   pairs of blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from math import ceil, exp, lgamma, log, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from carelake.llm import texthash
from carelake.llm.components import connected_components
from carelake.llm.rows import limit_batches, pick
from carelake.session import cut_lineage


def gram_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of each text's windows of ``width`` words, A-Z folded.

    A text with fewer words has its whole word sequence as its only n-gram; one without words has none.
    """
    for first, last, data, offsets in texthash.text_chunks(column):
        hashes, _, _, begin = texthash.words(data, offsets, texthash.prefix_hash(data, fold_case=True))
        windows, _ = texthash.word_windows(hashes, begin, width)
        for low, high in zip(begin[:-1], begin[1:], strict=True):
            if high - low >= width:
                yield np.unique(windows[low:high - width + 1])
            elif high > low:
                yield texthash.word_windows(hashes[low:high], np.array([0, high - low]), int(high - low))[0] + np.uint64(high - low)
            else:
                yield np.zeros(0, np.uint64)


def more_than(k: int, mean: float) -> float:
    """Chance that a Poisson count exceeds ``k``."""
    return max(0.0, 1 - sum(exp(i * log(mean) - mean - lgamma(i + 1)) for i in range(k + 1)))


def frequent_grams(texts: DataFrame, width: int, least: int = 16, most: int = 500_000) -> np.ndarray:
    """Sorted hashes of n-grams that many documents share, ``most`` of them at most.

    Which ones are found only decides how well sets are told apart before they are compared, never
    the result. So tasks report only those that they see three times.
    """

    def report(sets: list[np.ndarray]) -> pa.RecordBatch:
        grams, n = np.unique(np.concatenate(sets), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(grams[n > 2].view(np.int64)), pa.array(n[n > 2])], ["gram", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets, held = [], 0
        for batch in batches:
            for grams in gram_sets(batch.column("text"), width):
                sets.append(grams)
                held += len(grams)
                if held > 1 << 21:
                    yield report(sets)
                    sets, held = [], 0
        if sets:
            yield report(sets)

    found = (texts.select("text").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
             .filter(F.col("n") >= least).orderBy(F.desc("n"), "gram").limit(most).select("gram").toArrow())
    return np.sort(found["gram"].to_numpy().view(np.uint64))


class Segments:
    """How many segments to cut sets into, by their size.

    Sizes form bands, each half as large again as the one before. A set is cut for its own band, and for the next
    one too if that has sets it can link with. Segments without n-grams say nothing, so there are
    some more than needed, and only sets with many empty ones file those too.
    """

    def __init__(self, percent: int):
        self.percent = percent
        self.starts = [1]
        while self.starts[-1] < 1 << 31:
            self.starts.append(max(self.starts[-1] + 1, self.starts[-1] * 3 // 2))

    def band(self, size: int) -> int:
        return int(np.searchsorted(self.starts, size, "right")) - 1

    @lru_cache(maxsize=None)
    def cut(self, band: int) -> tuple[int, int]:
        """Number of segments, and how many may be empty."""
        largest, least = self.starts[band + 1] - 1, ceil(self.starts[band] * self.percent / 100)
        differences = 2 * largest * (100 - self.percent) // (100 + self.percent)
        expected = (differences + 1) * exp(-least / (differences + 1))
        options = []
        for spare in range(int(expected), int(expected + 8 * sqrt(expected)) + 14):
            n = differences + 1 + spare
            options.append((more_than(spare, n * exp(-least / n)) + spare * 1e-4, n, spare))
        return min(options)[1:] if differences else (0, 0)

    def keys(self, grams: np.ndarray, frequent: np.ndarray) -> np.ndarray:
        """One hash for each segment of a set and band, with frequent n-grams left out.

        Sets with over two fifths of frequent n-grams file all of them, and only those with over four
        fifths do nothing else. The shares of linked sets differ by less, so they always meet.
        """
        if not len(grams):
            return grams
        at = np.minimum(np.searchsorted(frequent, grams), max(len(frequent) - 1, 0))
        common = frequent[at] == grams if len(frequent) else np.zeros(len(grams), bool)
        found = []
        if common.mean() <= 0.8:
            found.append(self._file(grams[~common], len(grams), 0))
        if common.mean() >= 0.4:
            found.append(self._file(grams, len(grams), 1))
        return np.concatenate(found)

    def _file(self, grams: np.ndarray, size: int, kind: int) -> np.ndarray:
        """Segment hashes of some n-grams of a set; sets that can only link with equal ones have none."""
        found = []
        for b in {self.band(size), self.band(size * 100 // self.percent)}:
            n, spare = self.cut(b)
            if not n:
                continue
            # A sum over the n-grams of a segment identifies it, whatever their number.
            total = np.zeros(len(grams) + 1, np.uint64)
            np.cumsum(texthash.mix(grams), out=total[1:])
            limits = np.searchsorted(grams, (np.arange(n + 1) * ((1 << 64) // n)).astype(np.uint64)[1:-1]) if n > 1 else np.zeros(0, int)
            limits = np.concatenate([[0], limits, [len(grams)]])
            empty = np.diff(limits) == 0
            names = texthash.mix(np.arange(n, dtype=np.uint64) + np.uint64(b << 32 | kind << 40))
            keys = texthash.mix(total[limits[1:]] - total[limits[:-1]] + names)
            found.append(keys if empty.sum() > spare else keys[~empty])
        return np.concatenate(found) if found else grams[:0]


def linked_sets(tree: list[np.ndarray], others: list[np.ndarray], percent: int, same: bool) -> Iterator[tuple[int, np.ndarray]]:
    """For each set of ``tree`` those of ``others`` that it links with (``same``: they are one list; leave out itself)."""
    values, places = np.unique(np.concatenate([*others, *tree]), return_inverse=True)
    sizes = np.array([len(x) for x in others], np.int64)
    used = np.bincount(places[:sizes.sum()], minlength=len(values))
    # Frequent n-grams come first, so that sets share long paths; those of no other set come last.
    rank = np.empty(len(values), np.int64)
    rank[np.argsort(-used, kind="stable")] = np.arange(len(values))
    owner = np.repeat(np.arange(len(others)), sizes)
    order = np.argsort(rank[places[:sizes.sum()]], kind="stable")
    owner = owner[order]
    begin = np.concatenate([[0], np.cumsum(np.sort(used)[::-1])])
    cuts = np.cumsum([len(x) for x in tree])[:-1]
    paths = [np.sort(x) for x in np.split(rank[places[sizes.sum():]], cuts)]
    by_path = sorted(range(len(tree)), key=lambda i: paths[i].astype(">u4").tobytes())
    paths = [paths[i] for i in by_path]
    lengths = np.array([len(x) for x in paths])
    shared = np.zeros(len(paths), np.int64)
    for i in range(1, len(paths)):
        n = min(lengths[i - 1], lengths[i])
        differ = np.flatnonzero(paths[i - 1][:n] != paths[i][:n])
        shared[i] = differ[0] if len(differ) else n

    def overlap(grams: np.ndarray) -> np.ndarray:
        """How many of some n-grams each other set has."""
        count = begin[grams + 1] - begin[grams]
        at = np.arange(count.sum()) + np.repeat(begin[grams] - np.cumsum(count) + count, count)
        return np.bincount(owner[at], minlength=len(others))

    # A node is a run of sets with a common start, its depth, and the overlaps up to there.
    nodes = [(0, len(paths), 0, np.zeros(len(others), np.int64))]
    while nodes:
        low, high, depth, overlaps = nodes.pop()
        least, most = lengths[low:high].min(), lengths[low:high].max()
        below = shared[low + 1:high].min() if high > low + 1 else lengths[low]
        alive = True
        while alive and depth < below:
            step = min(int(below), depth + 48)
            overlaps = overlaps + overlap(paths[low][depth:step])
            depth = step
            reach = ((100 + percent) * (overlaps + np.minimum(most - depth, sizes - overlaps)) >= percent * (sizes + least)) \
                & ((100 + percent) * (overlaps + most - depth) >= percent * (sizes + most))
            if same and high == low + 1:
                reach[by_path[low]] = False
            alive = reach.any()
        if not alive:
            continue
        if high == low + 1:
            linked = (100 + percent) * overlaps >= percent * (sizes + lengths[low])
            if same:
                linked[by_path[low]] = False
            if linked.any():
                yield by_path[low], np.flatnonzero(linked)
            continue
        parts = [low, *(low + 1 + np.flatnonzero(shared[low + 1:high] == depth)), high]
        nodes += [(int(a), int(b), depth, overlaps) for a, b in zip(parts, parts[1:], strict=False)]


def _join_block(block: pa.Table, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each set of a block pair: its id, the least id it is linked with, and its number of linked documents."""
    ids, copies = block["set_id"].to_numpy(), block["copies"].to_numpy()
    sets = [np.frombuffer(x, np.uint64) for x in block["grams"].to_pylist()]
    right = block["side"].to_numpy() == 1
    one, two = np.flatnonzero(~right), np.flatnonzero(right)
    same = not len(two) and block["row"][0].as_py() == block["col"][0].as_py()
    two = one if same else two
    label, links = np.arange(len(ids)), np.zeros(len(ids), np.int64)

    def root(i: int) -> int:
        while label[i] != i:
            label[i] = label[label[i]]
            i = int(label[i])
        return i

    if len(one) and len(two):
        for i, found in linked_sets([sets[k] for k in one], [sets[k] for k in two], percent, same):
            i, found = int(one[i]), two[found]
            links[i] += copies[found].sum()
            if not same:
                links[found] += copies[i]
            for k in found:
                a, b = root(i), root(int(k))
                low, high = (a, b) if ids[a] < ids[b] else (b, a)
                label[high] = low
    return ids, ids[[root(i) for i in range(len(ids))]], links


def _groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Tables of rows with equal keys from sorted batches."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        values = np.stack([batch.column(k).to_numpy(zero_copy_only=False) for k in keys], 1)
        starts = [0, *(1 + np.flatnonzero((values[1:] != values[:-1]).any(1))), batch.num_rows]
        for a, b in zip(starts, starts[1:], strict=False):
            if held and tuple(values[a]) != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
            last = tuple(values[a])
    if held:
        yield pa.Table.from_batches(held)


def meet_in_segments(texts: DataFrame, cut: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> DataFrame:
    """``a, b``: each set with the smallest one that has an equal segment; ``cut`` gives ``segment, set_id`` of batches of texts."""
    # The segments are shuffled once for both sides of the join. If they could be NULL, one side would get a filter and a shuffle of its own.
    keyed = texts.mapInArrow(cut, StructType([StructField(c, LongType(), False) for c in ("segment", "set_id")])).repartition("segment")
    hubs = keyed.groupBy("segment").agg(F.min("set_id").alias("hub"), F.max("set_id").alias("last")).filter("hub <> last")
    return keyed.join(hubs.select("segment", "hub").hint("shuffle_hash"), "segment").select(F.col("set_id").alias("a"), F.col("hub").alias("b"))


def link_documents(docs: DataFrame, width: int = 5, percent: int = 80, block_sets: int = 4000) -> DataFrame:
    """``doc_id, n_shingles, component_id, n_links`` of every document (unique ``doc_id``, ``text``).

    Two documents link when their sets of ``width``-word n-grams have a Jaccard similarity of at least
    ``percent`` (80 to 100). ``component_id`` is the smallest ``doc_id`` that links reach, and ``n_links`` the number of
    documents linked directly. Texts that are NULL or without words have an empty set and link with nothing.
    Other columns are ignored.
    """
    if not 80 <= percent <= 100:
        raise ValueError("percent must be from 80 to 100")
    limit_batches(docs)
    segments = Segments(percent)
    shared = docs.sparkSession.sparkContext.broadcast(frequent_grams(docs, width))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ids = [], []
            for grams in gram_sets(batch.column("text"), width):
                sizes.append(len(grams))
                ids.append(texthash.mix(texthash.mix(grams).sum(keepdims=True) + np.uint64(len(grams)))[0])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()),
                                              pa.array(np.array(ids, np.uint64).view(np.int64))], ["doc_id", "n_shingles", "set_id"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, ids, held = [], [], 0
            for grams in gram_sets(batch.column("text"), width):
                keys.append(segments.keys(grams, shared.value))
                ids.append(np.full(len(keys[-1]), texthash.mix(texthash.mix(grams).sum(keepdims=True) + np.uint64(len(grams)))[0]))
                held += len(keys[-1])
                if held > 1 << 17:
                    yield _pairs(keys, ids)
                    keys, ids, held = [], [], 0
            if held:
                yield _pairs(keys, ids)

    texts = docs.select("doc_id", "text")
    described = cut_lineage(texts.mapInArrow(describe, "doc_id long, n_shingles long, set_id long"))
    classes = described.filter("n_shingles > 0").groupBy("set_id").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("copies"))

    near = meet_in_segments(texts, cut)
    clusters = connected_components(near)

    members = cut_lineage(clusters.join(classes, F.col("node") == F.col("set_id")).select("set_id", "component", "first", "copies"))
    blocks = members.groupBy("component").agg(F.ceil(F.count("*") / block_sets).alias("blocks"))
    placed = members.join(blocks, "component").withColumn("own", F.pmod(F.xxhash64("set_id"), F.col("blocks")))
    every = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    paired = (placed.withColumn("other", F.explode(every))
              .select("component", "set_id", "copies", F.col("first").alias("doc_id"), F.least("own", "other").alias("row"),
                      F.greatest("own", "other").alias("col"), (F.col("own") > F.col("other")).cast("int").alias("side")))

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                grams = [x.tobytes() for x in gram_sets(part.column("text"), width)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(grams, pa.binary())], ["doc_id", "grams"])

    wanted = members.select(F.col("first").alias("doc_id"))
    spelled = pick(texts, wanted).mapInArrow(spell, "doc_id long, grams binary")
    tasks = (paired.join(spelled, "doc_id").select("component", "row", "col", "side", "set_id", "copies", "grams")
             .repartition("component", "row", "col").sortWithinPartitions("component", "row", "col"))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _groups(batches, ["component", "row", "col"]):
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in _join_block(block, percent)], ["set_id", "linked", "n"])

    links = cut_lineage(tasks.mapInArrow(join, "set_id long, linked long, n long"))
    joined = connected_components(links.select(F.col("set_id").alias("a"), F.col("linked").alias("b")))
    grouped = (classes.join(joined, F.col("set_id") == F.col("node"), "left").withColumn("group", F.coalesce("component", "set_id"))
               .select("set_id", "first", "copies", "group"))
    least = grouped.groupBy("group").agg(F.min("first").alias("component_id"))
    degree = links.groupBy("set_id").agg(F.sum("n").alias("n"))
    known = grouped.join(least, "group").join(degree, "set_id", "left").select(
        "set_id", "component_id", (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"))
    full = F.col("n_shingles") > 0
    return described.join(known, "set_id", "left").select(
        "doc_id", "n_shingles", F.when(full, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
        F.when(full, F.col("n_links")).otherwise(0).alias("n_links"))


def _pairs(keys: list[np.ndarray], ids: list[np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x).view(np.int64)) for x in (keys, ids)], ["segment", "set_id"])
