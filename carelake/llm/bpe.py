"""Byte-level BPE encoding and decoding of texts of any length.

A split pattern cuts a text into pre-tokens, and each of these is encoded by itself. The
pattern never looks back, so what follows a pre-token boundary is cut alike wherever the cutting
began. Long texts are therefore dealt out as overlapping chunks that are cut at the same time
in different tasks. Where the boundaries of two neighbours meet inside their overlap, the
chunks are stitched, and the pieces between the stitches are encoded in different tasks too.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.rows import limit_batches

#: How the rank files split a text before encoding.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a rank file (base64 token and id on each line)."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=2)
def _encoding(file_name: str, pattern: str):
    """The encoder of a task's Python process, from the rank file that Spark has sent it."""
    import tiktoken

    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=read_ranks(SparkFiles.get(file_name)),
                             special_tokens={})


def encode_column(docs: DataFrame, text: str, file_name: str, pattern: str) -> DataFrame:
    """Replace a text column by ``ids`` (array of int) and ``decoded`` (bytes of these ids)."""
    kept = [c for c in docs.columns if c != text]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(file_name, pattern)
        for batch in batches:
            for first in range(0, batch.num_rows, 512):
                part = batch.slice(first, 512)
                ids = [encoding.encode_ordinary(x or "") for x in part.column(text).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in kept), pa.array(ids, pa.list_(pa.int32())),
                     pa.array([encoding.decode_bytes(x) for x in ids], pa.binary())], [*kept, "ids", "decoded"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name != text)
    return docs.select(*kept, text).mapInArrow(run, f"{schema}, ids array<int>, decoded binary")


def boundaries(text: str, pattern: str, low: int, high: int) -> list[int]:
    """Starts of pre-tokens of ``text`` from position ``low`` to before ``high``.

    The end of ``text`` counts as one only by its first character, as what follows isn't seen.
    """
    import regex

    return [m.start() for m in regex.finditer(pattern, text) if low <= m.start() < high]


def stitches(heads: list[list[int]], tails: list[list[int]]) -> list[int]:
    """Where chunks of one text can be parted, given boundaries of each overlap from both sides.

    ``tails[k]`` comes from the chunk before the overlap and ``heads[k]`` from the one after it. A boundary
    that both have is right if the earlier chunk was right there. Stitching ends at the first
    overlap without such a boundary; the rest of the text then is one piece.
    """
    found: list[int] = []
    for head, tail in zip(heads, tails, strict=True):
        common = np.intersect1d(head, tail)
        if not len(common):
            break
        found.append(int(common[0]))
    return found


def long_text_pieces(docs: DataFrame, pattern: str, chunk_chars: int, overlap: int) -> DataFrame:
    """Pieces (``doc_id, piece, text``) of long texts that can be encoded separately."""
    sized = docs.select("doc_id", "text", F.length("text").alias("n"))
    last = F.floor((F.col("n") - 1) / chunk_chars)
    chunks = (sized.select("doc_id", "text", F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("k"))
              .select("doc_id", "k", F.substring(F.col("text"), (F.col("k") * chunk_chars + 1).cast("int"),
                                                 F.lit(chunk_chars + overlap)).alias("text"))
              .repartition("doc_id", "k"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            heads, tails = [], []
            for k, text in zip(batch.column("k").to_pylist(), batch.column("text").to_pylist(), strict=True):
                # Pre-tokens that touch the chunk's end may go on behind it.
                found = boundaries(text, pattern, 0, len(text))
                found = found[:-1] if len(text) == chunk_chars + overlap else found
                heads.append([k * chunk_chars + x for x in found if x < overlap])
                tails.append([k * chunk_chars + x for x in found if x >= chunk_chars])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("k"), pa.array(heads, pa.list_(pa.int64())),
                 pa.array(tails, pa.list_(pa.int64()))], ["doc_id", "k", "head", "tail"])

    cuts = (chunks.mapInArrow(cut, "doc_id long, k long, head array<long>, tail array<long>")
            .groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("k", "head", "tail"))).alias("chunks")))

    def stitch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts = [[0, *stitches([c["head"] for c in chunks[1:]], [c["tail"] for c in chunks[:-1]])]
                      for chunks in batch.column("chunks").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(starts, pa.list_(pa.int64()))],
                                             ["doc_id", "starts"])

    starts = cuts.mapInArrow(stitch, "doc_id long, starts array<long>")
    end = F.coalesce(F.get("starts", F.col("piece") + 1), F.col("n"))
    return (sized.join(starts, "doc_id").select("doc_id", "text", "n", "starts", F.posexplode("starts").alias("piece", "start"))
            .select("doc_id", "piece", F.substring(F.col("text"), (F.col("start") + 1).cast("int"),
                                                   (end - F.col("start")).cast("int")).alias("text"))
            .repartition("doc_id", "piece"))


def _encoded(docs: DataFrame, ranks_path: str, pattern: str, chunk_chars: int, overlap: int) -> tuple[DataFrame, DataFrame]:
    """Encoded short texts, and encoded pieces of long ones."""
    limit_batches(docs)
    docs.sparkSession.sparkContext.addFile(ranks_path)
    file_name = ranks_path.rstrip("/").rsplit("/", 1)[-1]
    is_long = F.coalesce(F.length("text") > chunk_chars, F.lit(False))
    short = docs.filter(~is_long).select("doc_id", F.lit(0).alias("piece"), "text")
    pieces = long_text_pieces(docs.filter(is_long), pattern, chunk_chars, overlap)
    return encode_column(short, "text", file_name, pattern), encode_column(pieces, "text", file_name, pattern)


def encode_texts(docs: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN, chunk_chars: int = 1 << 15,
                 overlap: int = 1 << 10) -> DataFrame:
    """Token ids of every document's whole text, and the bytes they stand for.

    ``docs`` has unique ``doc_id`` and ``text``; other columns are ignored. Returns ``doc_id,
    piece, ids, decoded``: one row for each document, or several for a text of over ``chunk_chars``
    characters. Its ids are those of its pieces in order. NULL and empty texts have no ids.
    """
    short, pieces = _encoded(docs, ranks_path, pattern, chunk_chars, overlap)
    return short.union(pieces)


def encoding_digests(docs: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN, chunk_chars: int = 1 << 15,
                     overlap: int = 1 << 10) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256`` of every document.

    The digests are those of the decimal ids joined by commas and of the decoded bytes. Only
    the pieces of long texts are brought together again for them.
    """
    short, pieces = _encoded(docs, ranks_path, pattern, chunk_chars, overlap)
    n_tokens, ids = F.size("ids").cast("long"), F.array_join(F.col("ids").cast("array<string>"), ",")
    parts = F.sort_array(F.collect_list(F.struct("piece", n_tokens.alias("n"), ids.alias("ids"), F.hex("decoded").alias("bytes"))))
    joined = pieces.groupBy("doc_id").agg(parts.alias("parts")).select(
        "doc_id", F.aggregate("parts.n", F.lit(0).cast("long"), lambda a, b: a + b), F.sha2(F.array_join("parts.ids", ","), 256),
        F.sha2(F.unhex(F.array_join("parts.bytes", "")), 256))
    return short.select("doc_id", n_tokens.alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256")).union(joined)
