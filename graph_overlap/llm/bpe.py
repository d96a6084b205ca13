"""Byte-level BPE encoding and decoding as a tree reduction.

The token sequences of two neighbouring stretches of text join into that of
both: only tokens around the seam can differ. A stretch is therefore encoded
by halves down to short leaves, and each join encodes a window around the seam
anew, growing it until the tokens on either side provably stay: a sequence is
the BPE encoding of its bytes exactly when every two neighbours in it are the
encoding of theirs. Decoding concatenates the tokens' bytes.

Defined results for odd input: a null text is empty and has no tokens; every
row is encoded by itself.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame

#: Splits text into the pieces that are encoded separately.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Longest piece in bytes that is encoded without halving, and text in characters that is split without halving.
LEAF_BYTES, LEAF_CHARS = 8, 1 << 16
#: Pieces remembered per task with their tokens, and their greatest length in characters.
REMEMBERED, REMEMBERED_CHARS = 200_000, 64

# No piece reaches from a non-space into a following space, so text may be cut there.
_SEAM = regex.compile(r"(?<=\S) ")


class _Pieces(dict):
    """Token ids of pieces as packed 32-bit integers, computed when first asked for."""

    def __init__(self, encode: Callable[[bytes], list[int]]):
        self.encode = encode

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        packed = array("i", self.encode(piece.encode())).tobytes()
        if len(piece) <= REMEMBERED_CHARS:
            self[piece] = packed
        return packed


class Tokenizer:
    """Encodes and decodes by the ranks in a ``.tiktoken`` file."""

    def __init__(self, path: str, split: str = SPLIT):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._ranks = ranks
        self._leaf = tiktoken.Encoding("ranks", pat_str=split, mergeable_ranks=ranks, special_tokens={})._encode_single_piece
        self._bytes = {rank: token for token, rank in ranks.items()}
        self._split = regex.compile(split)
        self._pieces = _Pieces(self.encode_piece)

    def _stays(self, left: int, right: int) -> bool:
        return self._leaf(self._bytes[left] + self._bytes[right]) == [left, right]

    def _join(self, left: list[int], right: list[int]) -> list[int]:
        reach = 1
        while True:
            a, b = max(0, len(left) - reach), min(len(right), reach)
            window = self._leaf(self.decode(left[a:] + right[:b]))
            if (a == 0 or self._stays(left[a - 1], window[0])) and (b == len(right) or self._stays(window[-1], right[b])):
                return left[:a] + window + right[b:]
            reach *= 2

    def encode_piece(self, piece: bytes) -> list[int]:
        """Tokens of one piece of the split."""
        if len(piece) <= LEAF_BYTES or piece in self._ranks:
            return self._leaf(piece)
        half = len(piece) // 2
        return self._join(self.encode_piece(piece[:half]), self.encode_piece(piece[half:]))

    def _packed(self, text: str) -> bytes:
        if len(text) > LEAF_CHARS and (seam := _SEAM.search(text, len(text) // 2)):
            return self._packed(text[: seam.start()]) + self._packed(text[seam.start() :])
        return b"".join(map(self._pieces.__getitem__, self._split.findall(text)))

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a whole text."""
        return np.frombuffer(self._packed(text), np.int32)

    def forget(self) -> None:
        """Free the remembered pieces, for a process that goes on to other work."""
        self._pieces.clear()

    def decode(self, ids: list[int]) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self._bytes.__getitem__, ids))


@cache
def tokenizer(path: str) -> Tokenizer:
    """One tokenizer per file and Python process."""
    return Tokenizer(path)


Batches = Iterator[pa.RecordBatch]


def _encoder(path: str) -> Callable[[Batches], Batches]:
    def encode(batches: Batches) -> Batches:
        own = tokenizer(path)
        for batch in batches:
            ids = [own.encode(text.as_py() or "") for text in batch["text"]]
            ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            flat = np.concatenate(ids) if ids else np.empty(0, np.int32)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))], ["doc_id", "ids"])
        own.forget()

    return encode


def _decoder(path: str) -> Callable[[Batches], Batches]:
    def decode(batches: Batches) -> Batches:
        own = tokenizer(path)
        for batch in batches:
            decoded = [own.decode(ids.values.to_numpy().tolist()) for ids in batch["ids"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["ids"], pa.array(decoded, pa.binary())], ["doc_id", "ids", "decoded"])

    return decode


def encode_documents(docs: DataFrame, path: str) -> DataFrame:
    """``doc_id, ids`` for every row of ``docs(doc_id, text)``; other columns are ignored.

    ``path`` names the file of ranks, which every machine can open.
    """
    return docs.selectExpr("CAST(doc_id AS long) AS doc_id", "text").mapInArrow(_encoder(path), "doc_id long, ids array<int>")


def decode_documents(encoded: DataFrame, path: str) -> DataFrame:
    """``doc_id, ids, decoded`` with the UTF-8 bytes of each row's ids."""
    return encoded.select("doc_id", "ids").mapInArrow(_decoder(path), "doc_id long, ids array<int>, decoded binary")


def encode_and_decode(docs: DataFrame, path: str) -> DataFrame:
    """``doc_id, ids, decoded``: both of the above by one Python process for each task instead of two."""
    encode, decode = _encoder(path), _decoder(path)
    columns = docs.selectExpr("CAST(doc_id AS long) AS doc_id", "text")
    return columns.mapInArrow(lambda batches: decode(encode(batches)), "doc_id long, ids array<int>, decoded binary")
