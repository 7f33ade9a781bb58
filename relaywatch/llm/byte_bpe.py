"""Byte-level BPE: encode texts to token ids by a public rank file, and decode them.

A text is cut into pieces by the split pattern and each piece is encoded on
its own.  A piece that is a token of the vocabulary is that token; any other
starts as single bytes, and the neighbouring pair with the lowest rank is
merged, the leftmost first among equals, until no neighbours form a token.

A segment tree over the byte positions of a piece keeps the leftmost minimum
pair rank at its root.  A merge changes the pairs of the merged token and of
its live left neighbour only, so it costs a few updates of logarithmic depth,
and a piece of any length takes O(n log n) time.

Token ids are returned as packed little-endian unsigned 32-bit integers
(``numpy.frombuffer(ids, "<u4")`` reads them).
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
#: Contractions, words, numbers and signs with their leading blank, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Bytes of memory for each of the two halves of what a Python worker remembers.
REMEMBERED_BYTES = 48_000_000
#: What an entry takes besides its characters and ids.
_ENTRY_BYTES = 200
#: Longer pieces are encoded each time.
REMEMBERED_CHARS = 64


class _Remembered(dict):
    """Packed ids by piece, encoded when first asked for.

    When full it becomes the older half, whose entries return when they are
    asked for again; those that were not asked for since are forgotten.
    """

    def __init__(self, encode_piece: Callable[[bytes], bytes]):
        super().__init__()
        self.encode_piece, self.older, self.free = encode_piece, {}, REMEMBERED_BYTES

    def __missing__(self, piece: str) -> bytes:
        ids = self.older.get(piece)
        if ids is None:
            ids = self.encode_piece(piece.encode())
        if len(piece) <= REMEMBERED_CHARS:
            self[piece] = ids
            self.free -= _ENTRY_BYTES + len(piece) + len(ids)
            if self.free < 0:
                self.older, self.free = dict(self), REMEMBERED_BYTES
                self.clear()
        return ids


class ByteBPE:
    """Encoder and decoder for one rank file and split pattern, which must cover every text."""

    def __init__(self, rank_lines: bytes, pattern: str = SPLIT_PATTERN):
        pairs = (line.split() for line in rank_lines.splitlines() if line.strip())
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.packed = {token: rank.to_bytes(4, "little") for token, rank in self.ranks.items()}
        self.pieces = regex.compile(pattern).findall
        self.ids_of = _Remembered(self.encode_piece)

    def encode(self, text: str) -> bytes:
        """Packed token ids of ``text``."""
        return b"".join(map(self.ids_of.__getitem__, self.pieces(text)))

    def decode(self, ids: bytes) -> bytes:
        """The bytes that packed token ids stand for."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))

    def encode_piece(self, piece: bytes) -> bytes:
        """Packed ids of one piece, merged by a segment tree of pair ranks."""
        packed, rank_of = self.packed, self.ranks.get
        if piece in packed:
            return packed[piece]
        n = len(piece)
        bits = (n - 1).bit_length()
        leaves = 1 << bits
        none = 1 << 62
        # A node holds rank * leaves + position: its minimum is the lowest rank, leftmost.
        tree = [none] * (2 * leaves)
        for i in range(n - 1):
            rank = rank_of(piece[i : i + 2])
            if rank is not None:
                tree[leaves + i] = rank << bits | i
        for node in range(leaves - 1, 0, -1):
            left, right = tree[2 * node], tree[2 * node + 1]
            tree[node] = left if left < right else right

        def put(position: int, start: int, end: int) -> None:
            """Set the pair at ``position`` to the token of piece[start:end], if there is one."""
            rank = rank_of(piece[start:end]) if end else None
            value = none if rank is None else rank << bits | position
            node = leaves + position
            tree[node] = value
            while node > 1:
                other = tree[node ^ 1]
                if other < value:
                    value = other
                node >>= 1
                if tree[node] == value:
                    return
                tree[node] = value

        after = list(range(1, n + 1))  # where the token that starts here ends
        before = list(range(-1, n))  # where the token before this one starts
        while tree[1] < none:
            start = tree[1] & (leaves - 1)
            middle = after[start]
            end = after[start] = after[middle]
            before[end] = start
            put(middle, 0, 0)
            put(start, start, after[end] if end < n else 0)
            if start:
                put(before[start], before[start], end)
        ids, start = [], 0
        while start < n:
            ids.append(packed[piece[start : after[start]]])
            start = after[start]
        return b"".join(ids)


@lru_cache(maxsize=2)
def _codec(rank_lines: bytes, pattern: str) -> ByteBPE:
    return ByteBPE(rank_lines, pattern)


def read_ranks(path: str | None = None) -> bytes:
    """The rank file at ``path``, by default the multilingual one in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as lines:
        return lines.read()


def _with_columns(df: DataFrame, source: str, targets: list[str], convert: Callable[[], Callable]) -> DataFrame:
    """``df`` with binary columns ``targets`` made from ``source``, batch by batch.

    ``convert()`` gives the function from a value to the new columns' values.
    """
    df = df.drop(*targets)
    at = df.columns.index(source)

    def batches(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        each = convert()
        for batch in stream:
            rows = [each(value.as_py()) for value in batch.column(at)]
            made = [pa.array([row[i] for row in rows], pa.binary()) for i in range(len(targets))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *made], [*batch.schema.names, *targets])

    return df.mapInArrow(batches, StructType([*df.schema, *(StructField(name, BinaryType()) for name in targets)]))


def encode_texts(
    df: DataFrame,
    text: str = "text",
    ids: str = "token_ids",
    decoded: str | None = None,
    ranks: str | None = None,
    pattern: str = SPLIT_PATTERN,
) -> DataFrame:
    """``df`` with the packed token ids of column ``text`` in column ``ids``.

    If ``decoded`` is named, it gets the bytes that the ids decode to.  A null
    or empty text has no tokens (empty ids).  Existing columns of these names
    are replaced; all other columns are kept.
    """
    lines = read_ranks(ranks)

    def convert():
        codec = _codec(lines, pattern)

        def both(value: str | None) -> tuple[bytes, ...]:
            packed = codec.encode(value or "")
            return (packed, codec.decode(packed)) if decoded else (packed,)

        return both

    return _with_columns(df, text, [ids, decoded] if decoded else [ids], convert)


def decode_ids(
    df: DataFrame, ids: str = "token_ids", decoded: str = "decoded", ranks: str | None = None
) -> DataFrame:
    """``df`` with the bytes that packed ``ids`` stand for in column ``decoded`` (null: empty)."""
    lines = read_ranks(ranks)

    def convert():
        decode = _codec(lines, SPLIT_PATTERN).decode
        return lambda value: (decode(value or b""),)

    return _with_columns(df, ids, [decoded], convert)


def encode_corpus(docs: DataFrame) -> DataFrame:
    """Per document its token ids, their number, and digests of the ids and of the decoded bytes."""
    encoded = encode_texts(docs.select("doc_id", "text"), decoded="decoded")
    return encoded.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode every document and decode it again: token count and digests of ids and bytes."""
    return encode_corpus(spark.read.parquet(f"{sf_dir}/documents.parquet")).drop("token_ids")
