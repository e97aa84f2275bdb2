"""Byte-level byte-pair encoding and decoding by a file of token ranks."""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cratedig.llm.arrays import HashIndex, bound_batches, row_slices, slice_bounds
from cratedig.llm.pieces import PieceEncoder

NO_PAIR = np.int32(2**31 - 1)
# Pieces longer than this merge every occurrence of a pair at once where that gives the same result.
LONG_PIECE = 512


class BytePairs:
    """Merge tables of one rank file (a base64 token and its rank per line)."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.tokens = [b""] * (max(self.ranks.values()) + 1)
        keys, merged = [], []
        for token, rank in self.ranks.items():
            self.tokens[rank] = token
            for cut in range(1, len(token)):
                left, right = self.ranks.get(token[:cut]), self.ranks.get(token[cut:])
                if left is not None and right is not None:
                    keys.append(left << 32 | right)
                    merged.append(rank)
        keys, merged = np.array(keys, np.uint64), np.array(merged, np.int32)
        self._pairs = HashIndex()
        self._pairs.add(keys)
        self._merged = np.append(merged, NO_PAIR)
        self._bytes = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        left, right = (keys >> np.uint64(32)).astype(np.int64), (keys & np.uint64(0xFFFFFFFF)).astype(np.int64)
        self._early = np.zeros(len(self.tokens), bool)
        self._early[left[merged < left]] = self._early[right[merged < right]] = True

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of the token that each pair merges into, or NO_PAIR."""
        return self._merged[self._pairs.find(left.astype(np.uint64) << np.uint64(32) | right.astype(np.uint64))]

    def encode_pieces(self, pieces: list[str]) -> list[list[int]]:
        """Token ids of each piece.  Pieces of one length form a matrix."""
        raw = [p.encode() for p in pieces]
        out: list = [None] * len(raw)
        buckets: dict[int, list[int]] = {}
        for i, piece in enumerate(raw):
            if piece in self.ranks:
                out[i] = [self.ranks[piece]]
            elif len(piece) > LONG_PIECE:
                out[i] = self._encode_long(piece)
            else:
                buckets.setdefault(-(-len(piece) // 4) * 4, []).append(i)
        for width, rows in buckets.items():
            step = max(1, (1 << 20) // width)
            for k in range(0, len(rows), step):
                self._encode_bucket([raw[i] for i in rows[k : k + step]], width, rows[k : k + step], out)
        return out

    def _encode_bucket(self, pieces: list[bytes], width: int, rows: list[int], out: list) -> None:
        """Every row merges its leftmost pair of least rank each round and so
        loses one column; rows without a pair left are done."""
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        padded = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), np.uint8).reshape(-1, width)
        ids, row = self._bytes[padded], np.array(rows)
        ranks = self.pair_ranks(ids[:, :-1].ravel(), ids[:, 1:].ravel()).reshape(len(ids), -1)
        ranks[np.arange(1, width) >= lengths[:, None]] = NO_PAIR
        while len(ids):
            at = ranks.argmin(axis=1)
            line = np.arange(len(ids))
            best = ranks[line, at]
            done = best == NO_PAIR
            for i, tokens, length in zip(row[done].tolist(), ids[done].tolist(), lengths[done].tolist()):
                out[i] = tokens[:length]
            going = ~done
            ids, ranks, row, at, best = ids[going], ranks[going], row[going], at[going], best[going]
            lengths = lengths[going] - 1
            if not len(ids):
                break
            line, size = np.arange(len(ids)), ids.shape[1] - 1
            ids[line, at] = best
            keep = np.arange(size + 1) != (at + 1)[:, None]
            ids = ids[keep].reshape(-1, size)
            ranks = ranks[np.arange(size) != at[:, None]].reshape(-1, size - 1)
            for side, ok in ((at - 1, at > 0), (at, at + 1 < lengths)):
                ranks[line[ok], side[ok]] = self.pair_ranks(ids[line[ok], side[ok]], ids[line[ok], side[ok] + 1])

    def _encode_long(self, piece: bytes) -> list[int]:
        ids = self._bytes[np.frombuffer(piece, np.uint8)]
        while len(ids) > 1:
            ranks = self.pair_ranks(ids[:-1], ids[1:])
            best = ranks.min()
            if best == NO_PAIR:
                break
            at = np.flatnonzero(ranks == best)
            if self._early[best]:
                at = at[:1]  # a merge of this token may bring up an earlier one
            else:
                run = np.append(True, np.diff(at) > 1)
                at = at[(np.arange(len(at)) - np.flatnonzero(run)[np.cumsum(run) - 1]) % 2 == 0]
            ids[at] = best
            ids = np.delete(ids, at + 1)
        return ids.tolist()


@lru_cache(maxsize=2)
def _tables(path: str) -> tuple[BytePairs, PieceEncoder]:
    pairs = BytePairs(path)
    return pairs, PieceEncoder(pairs.encode_pieces)


def _token_ids(texts: pa.Array, ranks_path: str) -> pa.Array:
    ids, offsets = _tables(ranks_path)[1](texts)
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()))


def _token_bytes(lists: pa.Array, ranks_path: str) -> pa.Array:
    tokens = _tables(ranks_path)[0].tokens
    texts = (None if x is None else b"".join(map(tokens.__getitem__, x.values.to_numpy().tolist())) for x in lists)
    return pa.array(texts, pa.binary())


def encode(text: Column | str, ranks_path: str) -> Column:
    """Token ids (array of int) of a text column, without special tokens.  A
    null text counts as empty and has no ids."""

    @F.arrow_udf("array<int>")
    def token_ids(texts: pa.Array) -> pa.Array:
        parts = [_token_ids(texts.slice(first, length), ranks_path) for first, length in slice_bounds(texts)]
        return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))

    return token_ids(text)


def decode(ids: Column | str, ranks_path: str) -> Column:
    """The bytes that token ids stand for; null for null.  An id outside the
    rank file is an error."""

    @F.arrow_udf("binary")
    def token_bytes(lists: pa.Array) -> pa.Array:
        return _token_bytes(lists, ranks_path)

    return token_bytes(ids)


def encode_documents(docs: DataFrame, ranks_path: str) -> DataFrame:
    """doc_id, the token ids of each whole text, and the bytes decoded from them.

    A null text counts as empty.  Tasks pass on the ids slice by slice, so they
    hold those of few texts at a time.
    """

    def coded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_slices(batches, "text"):
            ids = _token_ids(batch.column("text"), ranks_path)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids, _token_bytes(ids, ranks_path)], ["doc_id", "ids", "decoded"])

    bound_batches(docs.sparkSession)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(coded, f"doc_id {kind}, ids array<int>, decoded binary")
