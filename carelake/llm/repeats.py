"""Find and cut long passages that occur more than once in a corpus, byte for byte.

1. Every window of ``least`` bytes has an anchor: of the short byte strings inside it the one with the smallest hash,
   the first if it occurs again. Equal windows have equal anchors at the same place, so only windows with equal
   anchors need comparing. Neighbouring windows mostly share their anchor and travel together as a region of text.
2. Regions that are equal altogether are repeated; one of them is enough for the next step.
3. The different regions with equal anchors are indexed together. The index is a run-compressed
   Burrows-Wheeler transform: it knows, for the first suffix of each run only, the suffix sorted before it and the length that both share.
   Both values follow from there for every other position, so one pass over the text gives all
   matching statistics, and with them the windows that occur elsewhere.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm import texthash
from carelake.llm.rows import limit_batches, pick
from carelake.session import cut_lineage

#: Bytes of text indexed at once; sorting takes over 100 bytes for each, in every task.
INDEX_BYTES = 250_000


def suffix_array(text: np.ndarray, end: np.ndarray, part: np.ndarray) -> np.ndarray:
    """Sorted suffixes of several parts of a text.

    ``end`` and ``part`` give for each position its part's end and number. A suffix ends with its
    part; equal ones are in the order of their parts. Sorts by 7 bytes, then by twice as many each time.
    """
    n, parts = len(text), int(part[-1]) + 1
    position, key = np.arange(n), np.zeros(n, np.uint64)
    padded = np.concatenate([text.astype(np.uint64) + np.uint64(1), np.zeros(7, np.uint64)])
    for k in range(7):
        key = key << np.uint64(9) | np.where(position + k < end, padded[k:k + n], np.uint64(0))
    order = np.argsort(key)
    slots, sorted_keys, rank, known = position, key[order], np.empty(n, np.int64), 7
    suffixes = order.copy()
    while True:
        new = np.concatenate([[True], sorted_keys[1:] != sorted_keys[:-1]])
        rank[suffixes[slots]] = slots[np.maximum.accumulate(np.where(new, np.arange(len(slots)), 0))]
        slots = slots[~(new & np.concatenate([new[1:], [True]]))]
        if not len(slots):
            return suffixes
        open_ = suffixes[slots]
        behind = open_ + known
        second = np.where(behind < end[open_], rank[np.minimum(behind, n - 1)] + parts, part[open_])
        key = rank[open_] * (n + parts) + second
        order = np.argsort(key)
        suffixes[slots], sorted_keys = open_[order], key[order]
        known *= 2


@dataclass
class RunLengthIndex:
    """Run ends of a Burrows-Wheeler transform, in text order.

    ``position`` starts a run, ``neighbour`` is the suffix sorted before it, and ``shared`` the number of bytes both have in
    common (0 if under the least length of interest).
    """

    position: np.ndarray
    neighbour: np.ndarray
    shared: np.ndarray

    def matching_statistics(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """For each text position, the suffix sorted before its own and how many bytes they share.

        Inside a run both suffixes move on together, by one byte with each position.
        """
        run = np.zeros(n, np.int64)
        run[self.position] = 1
        run = np.cumsum(run) - 1
        moved = np.arange(n) - self.position[run]
        return self.neighbour[run] + moved, self.shared[run] - moved


def build_index(text: np.ndarray, end: np.ndarray, part: np.ndarray, least: int) -> RunLengthIndex:
    suffixes = suffix_array(text, end, part)
    starts_part = np.concatenate([[True], part[1:] != part[:-1]])
    before = np.where(starts_part, -1, np.concatenate([[0], text[:-1].astype(np.int64)]))[suffixes]
    ends_run = np.concatenate([[True], (before[1:] != before[:-1]) | (before[1:] < 0)])
    at = np.flatnonzero(ends_run)
    position, neighbour = suffixes[at], suffixes[np.maximum(at - 1, 0)]
    prefix = texthash.prefix_hash(text)
    low = np.zeros(len(at), np.int64)
    high = np.minimum(end[position] - position, end[neighbour] - neighbour)
    long = np.flatnonzero((high >= least) & (at > 0))

    def equal(i: np.ndarray, n: int | np.ndarray) -> np.ndarray:
        """Are the ``n`` bytes from these run ends and from their neighbours the same?"""
        own = texthash.substring_hash(prefix, position[i], position[i] + n)
        return own == texthash.substring_hash(prefix, neighbour[i], neighbour[i] + n)

    long = long[equal(long, least)]
    low[long] = least
    while len(long := long[low[long] < high[long]]):
        middle = (low[long] + high[long] + 1) // 2
        same = equal(long, middle)
        low[long[same]] = middle[same]
        high[long[~same]] = middle[~same] - 1
    order = np.argsort(position)
    return RunLengthIndex(position[order], neighbour[order], low[order])


def repeated_windows(texts: list[bytes], least: int) -> tuple[np.ndarray, np.ndarray]:
    """For each position of the joined texts: do the ``least`` bytes from there occur elsewhere in them, and before it?"""
    text = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.array([len(x) for x in texts])
    part = np.repeat(np.arange(len(texts)), sizes)
    neighbour, shared = build_index(text, np.cumsum(sizes)[part], part, least).matching_statistics(len(text))
    found = shared >= least
    # Equal windows are sorted side by side; each follows the neighbours before it to the first in sorted order.
    head = np.where(found, neighbour, np.arange(len(text)))
    while not np.array_equal(further := head[head], head):
        head = further
    first = np.arange(len(text))
    np.minimum.at(first, head, np.arange(len(text)))
    found[neighbour[found]] = True
    return found, first[head] < np.arange(len(text))


def smallest_in_windows(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every run of ``width`` values."""
    n = len(values) - width + 1
    if n <= 0:
        return values[:0]
    full = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    full[:len(values)] = values
    blocks = full.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, 1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1:width - 1 + n])


_REGION = "anchor long, content long, doc_id long, start int, windows int"


def find_regions(docs: DataFrame, least: int) -> DataFrame:
    """Regions of windows with one anchor: hashes of the anchor and of the content, place and number of windows."""
    short = min(64, least // 4)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            for first, last, data, offsets in texthash.text_chunks(batch.column("text")):
                hashes = texthash.window_hash(data, short)
                # Half of each value is the place, so that the first of equal hashes is the smallest.
                placed = hashes & np.uint64(0xFFFFFFFF00000000) | np.arange(len(hashes), dtype=np.uint64)
                anchors = (smallest_in_windows(placed, least - short + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
                n = len(anchors)
                low = np.minimum(offsets[:-1], n)
                high = np.maximum(np.minimum(offsets[1:] - least + 1, n), low)
                begins = np.zeros(n + 1, bool)
                begins[1:n] = anchors[1:] != anchors[:-1]
                begins[low] = begins[high] = True
                start = np.flatnonzero(begins[:n])
                size = np.diff(np.append(start, n))
                text = np.searchsorted(offsets, start, "right") - 1
                inside = start < high[text]
                start, size, text = start[inside], size[inside], text[inside]
                content = texthash.substring_hash(texthash.prefix_hash(data), start, start + size + least - 1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes[anchors[start]].view(np.int64)), pa.array((content + size.astype(np.uint64)).view(np.int64)),
                     pa.array(ids[first:last][text]), pa.array((start - offsets[text]).astype(np.int32)),
                     pa.array(size.astype(np.int32))], ["anchor", "content", "doc_id", "start", "windows"])

    return docs.select("doc_id", "text").mapInArrow(run, _REGION)


def _index_group(rows: list[pa.RecordBatch], least: int) -> pa.RecordBatch:
    """Repeated stretches of the given regions; of regions with copies only what occurs before the first copy."""
    table = pa.Table.from_batches(rows).sort_by([("doc_id", "ascending"), ("start", "ascending")])
    # A region comes with each pair of blocks that it is in, and must not count as a copy of itself.
    place = np.stack([table["doc_id"].to_numpy(), table["start"].to_numpy()], 1)
    table = table.filter(pa.array(np.append(True, (place[1:] != place[:-1]).any(1))))
    texts = table["region"].to_pylist()
    found, later = repeated_windows(texts, least)
    sizes = np.array([len(x) for x in texts])
    first = np.cumsum(sizes) - sizes
    # No window starts in a region's last bytes, so runs end with their region.
    kind = np.append(found.astype(np.int8) + later, 0)
    edge = np.flatnonzero(np.diff(kind, prepend=0))
    begin, end = edge[:-1], edge[1:]
    region = np.searchsorted(first, begin, "right") - 1
    wanted = kind[begin] > (table["n"].to_numpy()[region] > 1)
    begin, end, region = begin[wanted], end[wanted], region[wanted]
    offset = table["start"].to_numpy()[region] - first[region]
    return pa.RecordBatch.from_arrays([pa.array(table["doc_id"].to_numpy()[region]), pa.array((begin + offset).astype(np.int32)),
                                       pa.array((end - 1 + least + offset).astype(np.int32)), pa.array(kind[begin] == 2)], ["doc_id", "low", "high", "later"])


def repeated_spans(docs: DataFrame, least: int = 400, block_regions: int = 1000) -> DataFrame:
    """``doc_id, spans``: the bytes of each text covered by strings of ``least`` bytes that start elsewhere too.

    Spans are structs of the first byte (``low``), the one behind the last (``high``) and whether an equal string starts
    before each of those in the span (``later``): in a document with a smaller id, or further up. They can overlap; a string is the first of
    its kind if no span says otherwise. ``docs`` has
    unique ``doc_id`` and ``text``; other columns are ignored. The same document counts as elsewhere, and strings don't cross documents.
    Documents without such bytes, NULL and short texts have no row. An anchor with many different
    regions is dealt out as pairs of blocks of ``block_regions``.
    """
    limit_batches(docs)
    regions = cut_lineage(find_regions(docs, least))
    kinds = regions.groupBy("anchor", "content", "windows").agg(
        F.count("*").alias("n"), F.min(F.struct("doc_id", "start")).alias("at"))
    shared = kinds.groupBy("anchor").agg(F.count("*").alias("kinds"), F.sum("n").alias("total")).filter("total > 1")
    kinds = cut_lineage(kinds.join(shared.drop("total"), "anchor").select("anchor", "content", "windows", "n", "at.*", "kinds"))

    equal = kinds.filter("n > 1").select("anchor", "content", F.struct("doc_id", "start").alias("first"))
    whole = regions.join(equal, ["anchor", "content"]).select(
        "doc_id", F.col("start").alias("low"), (F.col("start") + F.col("windows") + least - 1).alias("high"),
        (F.struct("doc_id", "start") != F.col("first")).alias("later"))

    blocks = F.ceil(F.col("kinds") / block_regions)
    own = F.pmod(F.xxhash64("content"), "blocks")
    others = F.when(F.col("blocks") == 1, F.array("own")).otherwise(
        F.filter(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda x: x != F.col("own")))
    wanted = cut_lineage(kinds.filter("kinds > 1").withColumn("blocks", blocks).withColumn("own", own).withColumn("others", others)
              .groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "own", "others", "start", "windows", "n")).alias("regions")))

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 64):
                part, rows = batch.slice(first, 64), []
                for doc_id, text, found in zip(*(part.column(c).to_pylist() for c in ("doc_id", "text", "regions")), strict=True):
                    text = text.encode()
                    for r in found:
                        region = text[r["start"]:r["start"] + r["windows"] + least - 1]
                        rows += [(r["anchor"], min(r["own"], x), max(r["own"], x), doc_id, r["start"], r["n"], region) for x in r["others"]]
                kinds = [pa.int64()] * 4 + [pa.int32(), pa.int64(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)],
                                                 ["anchor", "row", "col", "doc_id", "start", "n", "region"])

    keys = ["anchor", "row", "col"]
    spelled = (pick(docs.select("doc_id", "text"), wanted.select("doc_id")).join(wanted, "doc_id")
               .mapInArrow(spell, "anchor long, row long, col long, doc_id long, start int, n long, region binary")
               .repartition(*keys).sortWithinPartitions(*keys))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, last = [], 0, None
        for batch in batches:
            if not batch.num_rows:
                continue
            values = np.stack([batch.column(k).to_numpy() for k in keys], 1)
            starts = [0, *(1 + np.flatnonzero((values[1:] != values[:-1]).any(1))), batch.num_rows]
            for a, b in zip(starts, starts[1:], strict=False):
                if size > INDEX_BYTES and tuple(values[a]) != last:
                    yield _index_group(held, least)
                    held, size = [], 0
                held.append(batch.slice(a, b - a))
                size += (b - a) * (least + least // 2)
                last = tuple(values[a])
        if held:
            yield _index_group(held, least)

    partly = spelled.mapInArrow(index, "doc_id long, low int, high int, later boolean")
    return whole.union(partly).groupBy("doc_id").agg(F.collect_list(F.struct("low", "high", "later")).alias("spans"))


def merge_spans(spans: list[dict] | None) -> list[tuple[int, int]]:
    """Maximal runs covered by spans, in order."""
    merged: list[tuple[int, int]] = []
    for low, high in sorted((s["low"], s["high"]) for s in spans or []):
        if merged and low <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(high, merged[-1][1])
        else:
            merged.append((low, high))
    return merged


def without_first(spans: list[dict] | None, least: int) -> list[tuple[int, int]]:
    """What :func:`merge_spans` gives, but for the bytes of strings that are the first of their kind."""
    # In terms of where strings start, spans of later strings and of all strings; the rest of the latter are first ones.
    starts = [dict(s, high=s["high"] - least + 1) for s in spans or []]
    later = merge_spans([s for s in starts if s["later"]])

    def outside(runs: list[tuple[int, int]], holes: list[tuple[int, int]]) -> list[tuple[int, int]]:
        left, at = [], 0
        for low, high in runs:
            while at < len(holes) and holes[at][1] <= low:
                at += 1
            while at < len(holes) and holes[at][0] < high:
                left.append((low, holes[at][0]))
                low = holes[at][1]
                at += 1
            at -= low > high  # a hole can reach into the next run
            left.append((low, high))
        return [(a, b) for a, b in left if a < b]

    def covered(runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
        return merge_spans([{"low": a, "high": b + least - 1} for a, b in runs])

    return outside(covered(later), covered(outside(merge_spans(starts), later)))


def cut_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """What is left of a text without merged spans."""
    edges = [0, *(x for span in spans for x in span), len(text)]
    return b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))


def whole_characters(text: bytes, span: tuple[int, int]) -> tuple[int, int]:
    """A span without the parts of characters at its ends."""
    low, high = span
    while low < high and text[low] & 0xC0 == 0x80:
        low += 1
    while high < len(text) and high > low and text[high] & 0xC0 == 0x80:
        high -= 1
    return low, high


def with_spans(docs: DataFrame, least: int) -> DataFrame:
    """The documents with their :func:`repeated_spans` as last column ``_spans``, NULL if they have none."""
    spans = cut_lineage(repeated_spans(docs, least).withColumnRenamed("spans", "_spans"))
    ids = spans.select("doc_id")
    return pick(docs, ids).join(spans, "doc_id").select(*docs.columns, "_spans").union(
        pick(docs, ids, without=True).select(*docs.columns, F.lit(None).cast(spans.schema["_spans"].dataType).alias("_spans")))


def removal_digests(docs: DataFrame, least: int = 400) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256`` of every document after cutting its repeated bytes.

    NULL texts count as empty. ``n_spans`` counts maximal removed runs.
    """
    import hashlib

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column("text"), batch.column("_spans"), strict=True):
                text, spans = (text.as_py() or "").encode(), merge_spans(spans.as_py())
                kept = cut_spans(text, spans)
                rows.append((len(text), len(text) - len(kept), len(spans), hashlib.sha256(kept).hexdigest()))
            types = [pa.int64()] * 3 + [pa.string()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(zip(*rows, strict=True) if rows else [()] * 4, types, strict=True))],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    return with_spans(docs.select("doc_id", "text"), least).mapInArrow(
        run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def cut_repeats(docs: DataFrame, least: int = 400, keep_first: bool = False) -> DataFrame:
    """The documents with repeated passages cut from their texts, to whole characters.

    With ``keep_first`` the first copy of each passage stays where it is, so that nothing is lost from the corpus.
    All columns stay as they are but for ``text``. Documents of which nothing but white space is left
    go; those that had no more before stay.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for text, spans in zip(batch.column("text"), batch.column("_spans"), strict=True):
                text, spans = text.as_py(), without_first(spans.as_py(), least) if keep_first else merge_spans(spans.as_py())
                if spans:
                    data = text.encode()
                    text = cut_spans(data, [whole_characters(data, s) for s in spans]).decode()
                    text = text if text.strip() else None
                texts.append(text)
            at = batch.schema.get_field_index("text")
            batch = batch.set_column(at, "text", pa.array(texts, pa.string()))
            gone = [t is None and s.is_valid for t, s in zip(texts, batch.column("_spans"), strict=True)]
            yield batch.filter(pa.array([not g for g in gone], pa.bool_())).drop_columns(["_spans"])

    return with_spans(docs, least).mapInArrow(run, docs.schema)
