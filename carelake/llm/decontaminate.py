"""Find benchmark items in documents, also with small edits.

An item with at most k edits still holds one of any k + 1 pieces unchanged. One pass of an
automaton over a text finds all pieces of all items; around each hit the edit distance decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.rows import limit_batches


def normalise(text: str) -> str:
    """Lower case with single spaces."""
    return " ".join(text.lower().split())


def pieces(item: str, errors: int) -> list[tuple[int, str]]:
    """``errors`` + 1 pieces of nearly equal length and their starts."""
    cuts = [len(item) * k // (errors + 1) for k in range(errors + 2)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]


def best_match(item: str, text: str, errors: int) -> tuple[int, int] | None:
    """Least edit distance of ``item`` to any part of ``text`` and that part's end, if at most ``errors``.

    Bit-parallel: bit i of the two masks tells whether the distance column grows or falls
    from row i to the next, so one step handles a whole column.
    """
    rows = (1 << len(item)) - 1
    top = 1 << (len(item) - 1)
    equal: dict[str, int] = {}
    for i, c in enumerate(item):
        equal[c] = equal.get(c, 0) | 1 << i
    grows, falls, distance, best = rows, 0, len(item), None
    for end, c in enumerate(text, 1):
        same = equal.get(c, 0)
        diagonal = (((same & grows) + grows) ^ grows) | same | falls
        right_grows = falls | (rows & ~(diagonal | grows))
        right_falls = grows & diagonal
        distance += bool(right_grows & top) - bool(right_falls & top)
        right_grows, right_falls = right_grows << 1 & rows, right_falls << 1 & rows
        grows = right_falls | (rows & ~(diagonal | right_grows))
        falls = right_grows & diagonal
        if distance <= errors and (best is None or distance < best[0]):
            best = distance, end
    return best


def stands_alone(text: str, start: int, end: int) -> bool:
    """Whether no letter or digit touches this part of a text from outside."""
    return not (text[max(start - 1, 0):start].isalnum() or text[end:end + 1].isalnum())


def item_blocks(benchmark: DataFrame, block_chars: int) -> Iterator[list[tuple[int, str]]]:
    """Normalised items in blocks of bounded size."""
    block, size = [], 0
    rows = benchmark.select("item_id", "text").filter("item_id is not null and text is not null").distinct()
    for row in rows.toLocalIterator():
        item = normalise(row["text"])
        if item:
            block.append((row["item_id"], item))
            size += len(item)
        if size >= block_chars:
            yield block
            block, size = [], 0
    if block:
        yield block


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, error_rate: float = 0.08, least_chars: int = 40,
                         block_chars: int = 4_000_000) -> DataFrame:
    """``doc_id, item_id, distance, n_chars``: every item that a document contains, once.

    Texts are compared in lower case with single spaces. An item may have up to ``error_rate``
    edits for each of its characters; ``distance`` is their least number. Items of under ``least_chars``
    characters must be there unchanged and as whole words. NULL and blank texts and NULL item ids match nothing. The items are sent to the
    tasks in blocks of about ``block_chars`` characters, each with a pass over all documents.
    """
    limit_batches(docs)
    spark = docs.sparkSession
    schema = "doc_id long, item_id long, distance int, n_chars int"

    def allowed(item: str) -> int:
        return int(len(item) * error_rate) if len(item) >= least_chars else 0

    def search(items: list[tuple[int, str]]) -> DataFrame:
        shared = spark.sparkContext.broadcast(items)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            import ahocorasick

            items, automaton = shared.value, ahocorasick.Automaton()
            starts: dict[str, list[tuple[int, int]]] = {}
            for i, (_, item) in enumerate(items):
                for start, piece in pieces(item, allowed(item)):
                    starts.setdefault(piece, []).append((i, start))
            for piece, places in starts.items():
                automaton.add_word(piece, (len(piece), places))
            automaton.make_automaton()
            for batch in batches:
                found = []
                for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                    best: dict[int, int] = {}
                    text = normalise(text or "")
                    seen = set()
                    for end, (length, places) in automaton.iter(text):
                        for i, start in places:
                            item = items[i][1]
                            errors = allowed(item)
                            at = end + 1 - length - start
                            if best.get(i, 1) == 0 or (i, at) in seen or len(item) < least_chars and not stands_alone(text, at, end + 1):
                                continue
                            seen.add((i, at))
                            part = text[max(0, at - errors):at + len(item) + errors]
                            match = (0, 0) if text.startswith(item, max(at, 0)) else best_match(item, part, errors)
                            if match:
                                best[i] = min(match[0], best.get(i, match[0]))
                    found += [(doc_id, items[i][0], distance, len(items[i][1])) for i, distance in best.items()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*found, strict=True) if found else ((),) * 4,
                                                    (pa.int64(), pa.int64(), pa.int32(), pa.int32()), strict=True)],
                    ["doc_id", "item_id", "distance", "n_chars"])

        return docs.select("doc_id", "text").mapInArrow(run, schema)

    found = spark.createDataFrame([], schema)
    for block in item_blocks(benchmark, block_chars):
        found = found.union(search(block))
    return found.groupBy("doc_id", "item_id").agg(F.min("distance").alias("distance"), F.min("n_chars").alias("n_chars"))
