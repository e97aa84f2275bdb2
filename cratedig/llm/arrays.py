"""Numpy views of Arrow text columns, word hashing and a vectorised hash index."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

# ASCII white space separates words: tab, line feed, vertical tab, form feed, carriage return, space.
WHITE_SPACE = (9, 10, 11, 12, 13, 32)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX_A, _MIX_B = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


# Rows that Spark hands to Python at once; whole texts are long, and both sides hold a batch in memory.
BATCH_ROWS = 2000
BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def bound_batches(spark: SparkSession) -> None:
    """Lower the session's Arrow batches to ``BATCH_ROWS`` rows; a smaller setting stays.

    Spark reads the setting when a job starts, so it remains for the session.
    """
    if not 0 < int(spark.conf.get(BATCH_SETTING)) <= BATCH_ROWS:
        spark.conf.set(BATCH_SETTING, BATCH_ROWS)


def slice_bounds(column: pa.Array, max_bytes: int = 1_000_000, max_rows: int = 4000) -> Iterator[tuple[int, int]]:
    """First row and length of slices whose texts hold at most ``max_bytes``
    together (a single longer text gets a slice of its own), which bounds the
    arrays derived from them."""
    lengths = pc.fill_null(pc.binary_length(column), 0)
    ends = np.cumsum(lengths.to_numpy(zero_copy_only=False).astype(np.int64))
    first = 0
    while first < len(ends):
        before = ends[first - 1] if first else 0
        last = int(np.searchsorted(ends, before + max_bytes, side="right"))
        last = min(max(last, first + 1), first + max_rows, len(ends))
        yield first, last - first
        first = last


def row_slices(batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = 1_000_000) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, length in slice_bounds(batch.column(column), max_bytes):
            yield batch.slice(first, length)


def utf8_view(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes end to end, and the n + 1 row offsets into
    them.  A null counts as an empty text."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[bounds[0] : bounds[-1]], bounds - bounds[0]


def mix64(x: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit integers that spreads every bit."""
    x = x ^ (x >> np.uint64(30))
    x *= _MIX_A
    x ^= x >> np.uint64(27)
    x *= _MIX_B
    x ^= x >> np.uint64(31)
    return x


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
    both = []
    for base in (_BASE, inverse):
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        both.append(np.cumprod(steps))
    return both[0], both[1]


def powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to ``length`` (at least) of the hash base and of its inverse modulo 2^64."""
    return _powers(1 << max(20, int(length + 1).bit_length()))


@lru_cache(maxsize=4)
def _letters(size: int, fold_case: bool) -> np.ndarray:
    table = mix64(np.arange(1, size + 1, dtype=np.uint64) * _BASE)
    if fold_case:
        table[ord("A") : ord("Z") + 1] = table[ord("a") : ord("z") + 1]
    return table


def span_hashes(symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = False, alphabet: int = 256) -> np.ndarray:
    """A 64-bit hash of each span ``symbols[start:end]``, from one running
    polynomial sum: equal spans hash alike wherever they stand."""
    power, inverse = powers(len(symbols))
    total = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum(_letters(alphabet, fold_case)[symbols] * power[: len(symbols)], out=total[1:])
    return mix64((total[ends] - total[starts]) * inverse[starts])


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word (a run without ASCII white space, never
    across rows), and the n + 1 offsets of the rows in the list of words."""
    solid = np.ones(256, bool)
    solid[list(WHITE_SPACE)] = False
    solid = np.append(solid[data], False)
    after = np.empty(len(solid), bool)
    after[0], after[1:] = False, solid[:-1]
    edge = np.zeros(len(solid), bool)
    edge[offsets] = True
    starts = np.flatnonzero(solid & (~after | edge))
    ends = np.flatnonzero(after & (~solid | edge))
    return starts, ends, np.searchsorted(starts, offsets)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Each row's distinct word shingles as sorted 52-bit hashes, and the row
    offsets into them.  A-Z count as a-z.  A row of fewer than ``width`` words
    has its whole word sequence as its only shingle; one without words has none.
    At most 4095 rows."""
    rows = len(offsets) - 1
    starts, ends, bounds = word_spans(data, offsets)
    words = span_hashes(data, starts, ends, fold_case=True)
    counts = np.diff(bounds)
    sums = np.zeros(len(words), np.uint64)
    for step in range(width):
        weight = mix64(np.array([step + 1], np.uint64))[0] | np.uint64(1)
        sums[: len(words) - step] += words[step:] * weight
    row = np.repeat(np.arange(rows, dtype=np.uint64), counts)
    place = np.arange(len(words)) - np.repeat(bounds[:-1], counts)
    whole = place <= np.repeat(counts, counts) - width
    short = np.flatnonzero((counts > 0) & (counts < width))
    for i in short:
        part = words[bounds[i] : bounds[i + 1]]
        sums[bounds[i]] = (part * powers(width)[0][1 : len(part) + 1]).sum(dtype=np.uint64) + np.uint64(len(part))
    whole[bounds[short]] = True
    keys = (row[whole] << np.uint64(52)) | (mix64(sums[whole]) >> np.uint64(12))
    keys.sort()
    keys = keys[np.append(True, keys[1:] != keys[:-1])] if len(keys) else keys
    limits = np.searchsorted(keys >> np.uint64(52), np.arange(rows + 1, dtype=np.uint64))
    return keys & np.uint64((1 << 52) - 1), limits


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, … of every range, end to end."""
    before = np.cumsum(lengths) - lengths
    return np.arange(lengths.sum()) + np.repeat(starts - before, lengths)


class HashIndex:
    """Open-addressing table from distinct 64-bit keys to their row numbers,
    probed for whole arrays at once."""

    def __init__(self, room: int = 1 << 12):
        self.size = 0
        self._clear(room)

    def _clear(self, room: int) -> None:
        self._mask = room - 1
        self._keys = np.zeros(room, np.uint64)
        self._rows = np.full(room, -1, np.int32)

    def add(self, keys: np.ndarray) -> None:
        """Number new distinct keys on from the ones already held."""
        rows = np.arange(self.size, self.size + len(keys), dtype=np.int32)
        self.size += len(keys)
        if 2 * self.size > len(self._keys):
            held = self._rows >= 0
            keys, rows = np.append(self._keys[held], keys), np.append(self._rows[held], rows)
            self._clear(1 << int(4 * self.size).bit_length())
        slots = self._slots(keys)
        while len(keys):
            free = self._rows[slots] < 0
            self._rows[slots[free]] = rows[free]
            placed = self._rows[slots] == rows
            self._keys[slots[placed]] = keys[placed]
            keys, rows, slots = keys[~placed], rows[~placed], (slots[~placed] + 1) & self._mask

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The row number of each key, -1 where it is not held."""
        slots = self._slots(keys)
        found = self._rows[slots]
        open_ = np.flatnonzero((found >= 0) & (self._keys[slots] != keys))
        slots = slots[open_]
        while len(open_):
            slots = (slots + 1) & self._mask
            rows = self._rows[slots]
            found[open_] = rows
            on = (rows >= 0) & (self._keys[slots] != keys[open_])
            open_, slots = open_[on], slots[on]
        return found

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * _BASE) >> np.uint64(32)).astype(np.int64) & self._mask


def whole_groups(batches: Iterable[pa.RecordBatch], keys: list[str], min_rows: int = 2000) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Regroup batches sorted by ``keys`` into tables that end where a group
    ends, each with the n + 1 offsets of its groups."""
    held: list[pa.RecordBatch] = []

    def cut(table: pa.Table) -> np.ndarray:
        change = np.zeros(table.num_rows, bool)
        change[:1] = True
        for key in keys:
            column = table.column(key).combine_chunks()
            differs = pc.not_equal(column[1:], column[:-1]).fill_null(True)
            change[1:] |= differs.to_numpy(zero_copy_only=False)
        return np.flatnonzero(change)

    for batch in batches:
        if batch.num_rows:
            held.append(batch)
        if sum(b.num_rows for b in held) < min_rows:
            continue
        table = pa.Table.from_batches(held)
        starts = cut(table)
        if len(starts) > 1:
            yield table.slice(0, starts[-1]), starts
            held = table.slice(starts[-1]).to_batches()
        min_rows = max(min_rows, 2 * sum(b.num_rows for b in held))
    if held:
        table = pa.Table.from_batches(held)
        yield table, np.append(cut(table), table.num_rows)
