"""Near-duplicate documents by circulant MinHash over word shingles."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cratedig.config import checkpoint_root
from cratedig.llm.arrays import bound_batches, mix64, ranges, row_slices, shingle_sets, utf8_view, whole_groups
from cratedig.operators.graph import connected_components

BANDS, BAND_ROWS = 30, 5
# Shingles that one tile of a large bucket may hold on each side.
TILE_SHINGLES = 300_000


def _permuted(x: np.ndarray, odd_a: int, odd_b: int) -> np.ndarray:
    """A fixed permutation of the 32-bit integers."""
    x = x ^ (x >> np.uint32(16))
    x *= np.uint32(odd_a)
    x ^= x >> np.uint32(13)
    x *= np.uint32(odd_b)
    return x


def minhash_signatures(shingles: np.ndarray, limits: np.ndarray, coordinates: int) -> np.ndarray:
    """One byte per coordinate and row.

    Circulant MinHash: the first permutation scatters the shingles over a ring
    of 2^32 places; coordinate k is the least value that the second permutation
    gives to the places shifted by k.  Rows without shingles get zeros.
    """
    filled = np.flatnonzero(np.diff(limits))
    signature = np.zeros((len(limits) - 1, coordinates), np.uint8)
    if not len(filled):
        return signature
    ring = _permuted(shingles.astype(np.uint32), 0x85EBCA6B, 0xC2B2AE35)
    ring ^= ring >> np.uint32(16)
    for k in range(coordinates):
        least = np.minimum.reduceat(_permuted(ring + np.uint32(k), 0x7FEB352D, 0x846CA68B), limits[filled])
        signature[filled, k] = mix64(least.astype(np.uint64) + np.uint64(1)).astype(np.uint8)
    return signature


def _sketch(words: int):
    def sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_slices(batches, "text"):
            shingles, limits = shingle_sets(*utf8_view(batch.column("text")), words)
            sizes = np.diff(limits)
            signature = minhash_signatures(shingles, limits, BANDS * BAND_ROWS)
            sums = [np.append(np.uint64(0), np.cumsum(mix64(shingles + np.uint64(salt << 52)))) for salt in (1, 2)]
            set_key = np.stack([s[limits[1:]] - s[limits[:-1]] for s in sums], axis=1)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(sizes, pa.int64()),
                    pa.array([k.tobytes() if n else None for k, n in zip(set_key, sizes)], pa.binary()),
                    pa.array([s.tobytes() for s in signature], pa.binary()),
                ],
                ["doc_id", "n_shingles", "set_key", "signature"],
            )

    return sketch


TILE = ["band", "key", "tile_a", "tile_b"]


def _tiles(sets: DataFrame) -> DataFrame:
    """Each set once per band bucket that it shares with another set.  A large
    bucket is cut into blocks; every pair of blocks becomes a tile."""
    keyed = sets.select(
        "doc_id",
        "n_shingles",
        F.posexplode(
            F.transform(
                F.sequence(F.lit(0), F.lit(BANDS - 1)),
                lambda b: F.substring(F.col("signature"), b * BAND_ROWS + 1, F.lit(BAND_ROWS)),
            )
        ).alias("band", "key"),
    )
    shared = (
        keyed.groupBy("band", "key")
        .agg(F.count(F.lit(1)).alias("members"), F.sum("n_shingles").alias("volume"))
        .filter("members > 1")
        .select("band", "key", F.ceil(F.col("volume") / TILE_SHINGLES).cast("int").alias("blocks"))
    )
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    return (
        keyed.join(shared, ["band", "key"])
        .select("band", "key", "doc_id", block.alias("block"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
        .select(
            "band", "key", "doc_id", "block",
            F.least("block", "other").alias("tile_a"), F.greatest("block", "other").alias("tile_b"),
        )
    )


def _screen(similarity: float):
    """Keep the members of a tile whose signature comes near that of another
    member, each pair only in the first band that it shares."""
    size = BANDS * BAND_ROWS
    needed = size * similarity - 5 * math.sqrt(size * similarity * (1 - similarity))

    def screen(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, groups in whole_groups(batches, TILE):
            signature = np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint8).reshape(-1, size)
            band, block, a, b = (table.column(c).to_numpy() for c in ("band", "block", "tile_a", "tile_b"))
            group_end = np.repeat(groups[1:], np.diff(groups))
            near = np.zeros(len(signature), bool)
            step, left = 1, np.arange(len(signature))
            while len(left := left[left + step < group_end[left]]):
                right = left + step
                pair = (a[left] == b[left]) | (block[left] != block[right])
                i, j = left[pair], right[pair]
                same = signature[i] == signature[j]
                close = same.sum(axis=1) >= needed
                i, j = i[close], j[close]
                first = same[close].reshape(-1, BANDS, BAND_ROWS).all(axis=2).argmax(axis=1) == band[i]
                near[i[first]] = near[j[first]] = True
                step += 1
            yield from table.filter(pa.array(near)).select([*TILE, "block", "doc_id"]).to_batches()

    return screen


def _linked(ids, codes, limits, apart, percent) -> Iterator[tuple[int, int]]:
    """Links that join the members of one tile as all its pairs of similar
    sets would; pairs already joined are passed over."""
    sizes = np.diff(limits)
    _, codes = np.unique(codes, return_inverse=True)
    mark = np.zeros(codes.max() + 1 if len(codes) else 0, np.int64)
    label = np.arange(len(ids))
    for i in range(len(ids) - 1):
        size = sizes[i]
        others = np.arange(i + 1, len(ids))
        fits = (label[others] != label[i]) & (100 * np.minimum(sizes[others], size) >= percent * np.maximum(sizes[others], size))
        if apart is not None:
            fits &= apart[others] != apart[i]
        others = others[fits & (sizes[others] > 0)]
        if not len(others):
            continue
        own = codes[limits[i] : limits[i + 1]]
        mark[own] = 1
        shared = np.add.reduceat(mark[codes[ranges(limits[others], sizes[others])]], np.cumsum(sizes[others]) - sizes[others])
        mark[own] = 0
        for j in others[100 * shared >= percent * (size + sizes[others] - shared)]:
            if label[j] != label[i]:
                label[label == label[j]] = label[i]
                yield ids[i], ids[j]


def _verify(words: int, percent: int):
    def verify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, groups in whole_groups(batches, TILE, min_rows=1):
            found: list[tuple[int, int]] = []
            ids, block, a, b = (table.column(c).to_numpy() for c in ("doc_id", "block", "tile_a", "tile_b"))
            parts = [shingle_sets(*utf8_view(s.column("text")), words) for s in row_slices(table.to_batches(), "text")]
            sizes = np.concatenate([np.diff(limits) for _, limits in parts])
            codes, limits = np.concatenate([c for c, _ in parts]), np.append(0, np.cumsum(sizes))
            for first, last in zip(groups[:-1], groups[1:]):
                own = codes[limits[first] : limits[last]]
                apart = None if a[first] == b[first] else block[first:last]
                found += _linked(ids[first:last], own, limits[first : last + 1] - limits[first], apart, percent)
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], ["src", "dst"])

    return verify


def near_duplicates(docs: DataFrame, words: int = 5, similarity: float = 0.8) -> DataFrame:
    """Group documents whose sets of ``words``-word shingles have a Jaccard
    similarity of at least ``similarity`` (in whole percent), directly or over
    other documents.

    ``docs`` needs doc_id (integer) and text; other columns are ignored.
    Returns one row per input row: doc_id, n_shingles (distinct shingles),
    component_id (smallest doc_id of the group) and kept (it is that document).

    Equal sets are joined first, by key; only one document of each goes on to
    the band buckets.  Signatures pick the members worth comparing, whole texts
    decide.  Buckets of any size are compared in tiles of bounded size.

    A null, empty or blank text has no shingles and is linked with nothing.
    Rows that repeat a doc_id are one document.  A row without doc_id is kept,
    has no component_id and links nothing.
    """
    checkpoint_root(docs.sparkSession)
    bound_batches(docs.sparkSession)
    percent = round(100 * similarity)
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    rows = texts.mapInArrow(
        _sketch(words), "doc_id long, n_shingles long, set_key binary, signature binary"
    ).checkpoint()
    named = rows.filter("doc_id is not null and set_key is not null")
    sets = named.groupBy("set_key").agg(
        F.min_by(F.struct("doc_id", "n_shingles", "signature"), "doc_id").alias("least")
    ).select("set_key", "least.*").checkpoint()

    tiles = _tiles(sets)
    screened = (
        tiles.join(sets.select("doc_id", "signature"), "doc_id")
        .repartition(*TILE).sortWithinPartitions(*TILE)
        .select(*TILE, "block", "doc_id", "signature")
        .mapInArrow(_screen(percent / 100), "band int, key binary, tile_a int, tile_b int, block int, doc_id long")
    )
    links = (
        screened.join(texts, "doc_id")
        .repartition(*TILE).sortWithinPartitions(*TILE)
        .select(*TILE, "block", "doc_id", "text")
        .mapInArrow(_verify(words, percent), "src long, dst long")
    )
    own_set = sets.select("set_key", F.col("doc_id").alias("first_id"))
    several = (
        named.select("doc_id", "set_key").join(own_set, "set_key")
        .groupBy("doc_id").agg(F.min("first_id").alias("src"), F.max("first_id").alias("dst"))
        .filter("src != dst").select("src", "dst")
    )
    groups = connected_components(links.unionByName(several))
    component = (
        own_set.join(groups, own_set.first_id == groups.node, "left")
        .select("set_key", F.coalesce("component", "first_id").alias("component_id"))
    )
    found = rows.drop("signature").join(component, "set_key", "left")
    component_id = F.coalesce("component_id", "doc_id")
    return found.select(
        "doc_id",
        "n_shingles",
        F.when(F.col("doc_id").isNotNull(), component_id).alias("component_id"),
        F.coalesce(F.col("doc_id") == component_id, F.lit(True)).alias("kept"),
    )
