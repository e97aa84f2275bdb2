"""Removing byte spans that repeat an earlier document, by a bounded suffix array."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cratedig.llm.arrays import bound_batches, mix64, ranges, row_slices, span_hashes, utf8_view, whole_groups

SPAN = 50
# Bytes of the short strings that stand for the longer ones they lie in: long
# enough to be rare by chance, short enough to leave few anchors per text.
ANCHOR = 20
# Strings (of about 70 bytes) whose suffixes are sorted together.
BLOCK_STRINGS = 8_000
# Strings of one anchor that are sorted together at most; those of a more
# crowded one are compared piece by piece.
CROWDED = 30_000


def _anchor_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the ANCHOR bytes from each position; shorter at the end."""
    padded = np.concatenate([data, np.zeros(ANCHOR + 7, np.uint8)])
    eight = np.ndarray(len(padded) - 7, "<u8", padded.tobytes(), strides=(1,))
    hashes = np.zeros(len(data), np.uint64)
    for at in (*range(0, ANCHOR - 8, 8), ANCHOR - 8):
        hashes = mix64(hashes ^ eight[at : at + len(data)])
    return hashes


def anchored_runs(data: np.ndarray, offsets: np.ndarray, span: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, number and anchor of runs of ``span``-byte strings.

    A string's anchor is the least hash among the ANCHOR-byte strings in it,
    so equal strings have equal anchors.  A run is a stretch of starting
    positions of one text whose strings share an anchor.
    """
    size = len(data)
    if size < span:
        empty = np.zeros(0, np.int64)
        return empty, empty, empty
    least, width, left = _anchor_hashes(data), 1, span - ANCHOR + 1
    while width < left:
        step = min(width, left - width)
        least[: size - step] = np.minimum(least[: size - step], least[step:])
        width += step
    usable = np.zeros(size + 1, np.int64)
    lengths = np.diff(offsets)
    long = lengths >= span
    usable[offsets[:-1][long]] += 1
    np.subtract.at(usable, offsets[1:][long] - span + 1, 1)
    usable = np.cumsum(usable[:-1]) > 0
    begins = usable.copy()
    begins[1:] &= (least[1:] != least[:-1]) | ~usable[:-1]
    begins[offsets[:-1][long]] = True
    ends = usable.copy()
    ends[:-1] &= begins[1:] | ~usable[1:]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1 - starts, (least[starts] >> np.uint64(16)).view(np.int64)


def _text_anchors(span: int):
    def anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_slices(batches, "text"):
            data, offsets = utf8_view(batch.column("text"))
            starts, _, found = anchored_runs(data, offsets, span)
            row = np.searchsorted(offsets, starts, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(found), batch.column("text_key").take(pa.array(row))], ["anchor", "text_key"]
            )

    return anchors


def _runs_at_shared_anchors(span: int):
    """Where a text's strings with a shared anchor lie, and a key of the
    stretch that each run of them covers."""

    def runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_slices(batches, "text"):
            data, offsets = utf8_view(batch.column("text"))
            starts, counts, found = anchored_runs(data, offsets, span)
            row = np.searchsorted(offsets, starts, side="right") - 1
            shared = batch.column("anchors")
            held = np.repeat(np.arange(len(shared)), np.diff(shared.offsets.to_numpy()))
            wanted = mix64(shared.flatten().to_numpy().view(np.uint64)) + held.astype(np.uint64)
            keep = np.isin(mix64(found.view(np.uint64)) + row.astype(np.uint64), wanted)
            starts, lengths, found, row = starts[keep], counts[keep] + span - 1, found[keep], row[keep]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(found),
                    pa.array(span_hashes(data, starts, starts + lengths).view(np.int64)),
                    batch.column("doc_id").take(pa.array(row)),
                    batch.column("text_key").take(pa.array(row)),
                    pa.array(starts - offsets[row], pa.int64()),
                    pa.array(lengths, pa.int64()),
                ],
                ["anchor", "string_key", "doc_id", "text_key", "start", "length"],
            )

    return runs


def _strings(span: int):
    """The bytes of the stretches listed for a text; at crowded anchors a hash
    of every ``span`` bytes in them instead."""

    def strings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_slices(batches, "text"):
            data, offsets = utf8_view(batch.column("text"))
            stretches = batch.column("stretches")
            row = np.repeat(np.arange(len(stretches)), np.diff(stretches.offsets.to_numpy()))
            flat, raw = stretches.flatten(), data.tobytes()
            starts, lengths, anchors = (flat.field(name).to_numpy() for name in ("start", "length", "anchor"))
            starts = starts + offsets[row]
            crowded = flat.field("crowded").to_numpy(zero_copy_only=False)
            whole, pieces = np.flatnonzero(~crowded), np.flatnonzero(crowded)
            windows = ranges(starts[pieces], lengths[pieces] - span + 1)
            pieces = np.repeat(pieces, lengths[pieces] - span + 1)
            texts = [raw[a:b] for a, b in zip(starts[whole].tolist(), (starts + lengths)[whole].tolist())]
            hashes = span_hashes(data, windows, windows + span).view(np.int64) if len(windows) else windows
            for held, at, string, piece in (
                (whole, starts[whole], pa.array(texts, pa.binary()), pa.nulls(len(whole), pa.int64())),
                (pieces, windows, pa.nulls(len(pieces), pa.binary()), pa.array(hashes, pa.int64())),
            ):
                rows = pa.array(row[held])
                columns = [pa.array(anchors[held]), string, piece, batch.column("doc_id").take(rows), batch.column("text_key").take(rows)]
                yield pa.RecordBatch.from_arrays(
                    [*columns, pa.array(at - offsets[row[held]], pa.int64())], ["anchor", "string", "piece", "doc_id", "text_key", "start"]
                )

    return strings


def bounded_suffix_order(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Positions of the ring of bytes ``symbols`` ordered by the ``depth``
    bytes (at least) from each, by prefix doubling from eight bytes on."""
    ring = np.concatenate([symbols, np.resize(symbols, 7)])
    keys = np.ndarray(len(symbols), ">u8", ring.tobytes(), strides=(1,)).astype(np.uint64)
    width = 8
    while True:
        order = np.argsort(keys)
        if width >= depth:
            return order
        keys = keys[order]
        rank = np.empty(len(order), np.uint64)
        rank[order] = np.cumsum(np.append(False, keys[1:] != keys[:-1])).astype(np.uint64)
        keys = (rank << np.uint64(32)) | np.roll(rank, -width)
        width *= 2


def common_prefix_classes(symbols: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """The suffix order of a ring of bytes, and where in it begins each class of
    suffixes that agree in their first ``depth`` bytes.

    Threshold-bounded interval expansion on the Burrows-Wheeler transform: an
    interval of the order holds the suffixes that begin with one string.  All
    intervals are extended backward by one byte, breadth first.  Where an
    extended interval is the first to end at a place, the suffixes that meet
    there have a common prefix as long as the string before the extension.
    Other ends were found from a shorter string, and so will be all that follow
    from them; only intervals with new ends go on, and none beyond ``depth``.
    """
    size = len(symbols)
    order = bounded_suffix_order(symbols, depth)
    transform = symbols[order - 1].astype(np.int64)
    place = np.empty(size, np.int64)
    place[order] = np.arange(size)
    previous = place[order - 1]
    known = np.zeros(size + 1, bool)
    known[size] = True
    label = np.empty(size, np.int64)
    first, last = np.array([0]), np.array([size])
    for _ in range(depth):
        if not len(first):
            break
        inside = ranges(first, last - first)
        reached = previous[inside]
        label[reached] = np.repeat(np.arange(len(first)), last - first) << 8 | transform[inside]
        reached = np.sort(reached)
        head = np.append(True, (label[reached[1:]] != label[reached[:-1]]) | (np.diff(reached) > 1))
        begin, end = reached[head], reached[np.append(head[1:], True)] + 1
        new = ~known[end]
        known[end] = True
        first, last = begin[new], end[new]
    known[0] = True
    return order, np.flatnonzero(known[:-1])


def _later_pieces(batches: Iterable[pa.RecordBatch], span: int) -> Iterator[pa.RecordBatch]:
    """The pieces, sorted by anchor, hash and doc_id, that are not of the first document with them."""
    last = None
    for batch in batches:
        anchor, piece, document = (batch.column(name).to_numpy() for name in ("anchor", "piece", "doc_id"))
        if not len(anchor):
            continue
        head = np.append(True, (anchor[1:] != anchor[:-1]) | (piece[1:] != piece[:-1]))
        least = document[np.maximum.accumulate(np.where(head, np.arange(len(head)), 0))]
        if last is not None and last[:2] == (anchor[0], piece[0]):
            least[: np.append(np.flatnonzero(head)[1:], len(head))[0]] = last[2]
        last = anchor[-1], piece[-1], least[-1]
        later = batch.filter(pa.array(document > least)).select(["doc_id", "text_key", "start"])
        yield later.append_column("length", pa.array(np.full(later.num_rows, span, np.int64)))


def _earlier_spans(span: int):
    """The parts of each string that occur in a smaller document."""

    def spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches, pieces = iter(batches), []

        def strings() -> Iterator[pa.RecordBatch]:
            for batch in batches:  # all strings come before the first piece
                count = batch.column("piece").null_count
                yield batch.slice(0, count)
                if count < batch.num_rows:
                    pieces.append(batch.slice(count))
                    return

        for table, _ in whole_groups(strings(), ["anchor"], min_rows=BLOCK_STRINGS):
            raw = table.column("string").to_pylist()
            lengths = np.fromiter(map(len, raw), np.int64, len(raw))
            # The byte between strings is never part of UTF-8.
            symbols = np.frombuffer(b"\xff".join(raw) + b"\xff", np.uint8)
            document = np.repeat(table.column("doc_id").to_numpy(), lengths + 1)
            starts = np.cumsum(lengths + 1) - lengths - 1
            usable = np.zeros(len(symbols), bool)
            usable[ranges(starts, lengths - span + 1)] = True
            order, classes = common_prefix_classes(symbols, span)
            owner = np.where(usable, document, np.iinfo(np.int64).max)[order]
            least = np.empty(len(symbols), np.int64)
            least[order] = np.repeat(np.minimum.reduceat(owner, classes), np.diff(np.append(classes, len(order))))
            covered = np.concatenate([[False], usable & (least < document), [False]])
            begin, end = (np.flatnonzero(x) for x in (covered[1:] & ~covered[:-1], covered[:-1] & ~covered[1:]))
            row = np.searchsorted(starts, begin, side="right") - 1
            found = table.select(["doc_id", "text_key", "start"]).take(pa.array(row)).combine_chunks()
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(found.column("doc_id").to_numpy()),
                    pa.array(found.column("text_key").to_numpy()),
                    pa.array(found.column("start").to_numpy() + begin - starts[row]),
                    pa.array(end - begin + span - 1, pa.int64()),
                ],
                ["doc_id", "text_key", "start", "length"],
            )
        yield from _later_pieces(chain(pieces, batches), span)

    return spans


def _cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge each text's spans and take them out."""
    for batch in row_slices(batches, "text"):
        data, offsets = utf8_view(batch.column("text"))
        spans = batch.column("spans")
        counts = np.diff(spans.offsets.to_numpy())
        flat = spans.flatten()
        change = np.zeros(len(data) + 1, np.int64)
        if len(flat):
            start = flat.field("start").to_numpy() + np.repeat(offsets[:-1], counts)
            np.add.at(change, start, 1)
            np.subtract.at(change, start + flat.field("length").to_numpy(), 1)
        gone = np.cumsum(change[:-1]) > 0
        begins = gone.copy()
        begins[1:] &= ~gone[:-1]
        begins[offsets[:-1][np.diff(offsets) > 0]] |= gone[offsets[:-1][np.diff(offsets) > 0]]
        removed, runs, kept = (np.append(0, np.cumsum(x))[offsets] for x in (gone, begins, ~gone))
        rest = data[~gone].tobytes()
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                batch.column("text_key"),
                pa.array(np.diff(offsets), pa.int64()),
                pa.array(np.diff(removed), pa.int64()),
                pa.array(np.diff(runs), pa.int64()),
                pa.array([rest[a:b] for a, b in zip(kept.tolist(), kept[1:].tolist())], pa.binary()),
            ],
            ["doc_id", "text_key", "n_bytes", "n_removed", "n_spans", "kept"],
        )


def remove_repeated_spans(docs: DataFrame, span: int = SPAN) -> DataFrame:
    """Take out every byte covered by a ``span``-byte string that also starts in
    a document with a smaller doc_id.

    ``docs`` needs doc_id (integer) and text.  Strings are judged on the texts
    as given, so a string stays where it stands first, and repeats inside one
    document stay.  Returns doc_id, text_key (xxhash64 of the text), n_bytes, n_removed, n_spans (maximal
    removed runs) and kept (the remaining bytes; cuts may fall inside a character).

    Copies of a whole text are found by key.  Other texts are compared around
    anchors that they share: equal stretches by key, and where the stretches
    at one anchor differ, the first of each kind by their sorted suffixes.  An
    anchor with more than ``CROWDED`` of these has its strings compared by hash.

    A null text counts as empty.  Rows without doc_id are returned whole and
    make nothing a repeat.  Rows that repeat a doc_id don't repeat each other.
    """
    bound_batches(docs.sparkSession)
    if dict(docs.dtypes)["doc_id"] != "bigint":  # a cast that does nothing would keep the shuffle below from being shared
        docs = docs.withColumn("doc_id", F.col("doc_id").cast("long"))
    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    texts = texts.withColumn("text_key", F.xxhash64("text"))
    nameless = texts.filter("doc_id is null")
    # All joins with the texts take the same rows, so that they are shuffled once.
    texts = texts.filter("doc_id is not null")
    named = texts.filter(F.octet_length("text") >= span)
    keys = named.select("doc_id", "text_key", F.octet_length("text").cast("long").alias("length"))
    firsts = keys.groupBy("text_key", "length").agg(F.min("doc_id").alias("first_id"))
    copies = keys.join(firsts, ["text_key", "length"]).filter("doc_id > first_id").select(
        "doc_id", "text_key", F.lit(0).cast("long").alias("start"), "length"
    )

    anchors = named.select("text", "text_key").mapInArrow(_text_anchors(span), "anchor long, text_key long")
    everyone = Window.partitionBy("anchor")
    shared = (
        anchors.select("anchor", "text_key", F.min("text_key").over(everyone).alias("a"), F.max("text_key").over(everyone).alias("b"))
        .filter("a != b")
        .groupBy("text_key").agg(F.collect_set("anchor").alias("anchors"))
    )
    wanted = firsts.join(shared, "text_key").select(F.col("first_id").alias("doc_id"), "text_key", "anchors")
    row = ["doc_id", "text_key"]
    runs = (
        texts.join(wanted, row).select(*row, "text", "anchors")
        .mapInArrow(_runs_at_shared_anchors(span), "anchor long, string_key long, doc_id long, text_key long, start long, length long")
        .repartition("anchor")
        .withColumn("first_id", F.min("doc_id").over(Window.partitionBy("anchor", "string_key")))
        .withColumns({
            "several": F.min("string_key").over(everyone) != F.max("string_key").over(everyone),
            "crowded": F.count(F.when(F.col("doc_id") == F.col("first_id"), 1)).over(everyone) > CROWDED,
        })
    )
    equal = runs.filter("doc_id > first_id").select(*row, "start", "length")
    unequal = (
        runs.filter("doc_id = first_id and several")
        .groupBy(*row).agg(F.collect_list(F.struct("anchor", "start", "length", "crowded")).alias("stretches"))
    )
    partly = (
        texts.join(unequal, row).select(*row, "text", "stretches")
        .mapInArrow(_strings(span), "anchor long, string binary, piece long, doc_id long, text_key long, start long")
        .repartition("anchor").sortWithinPartitions(F.col("piece").isNotNull(), "anchor", "piece", "doc_id")
        .mapInArrow(_earlier_spans(span), "doc_id long, text_key long, start long, length long")
    )
    spans = (
        equal.unionByName(partly).unionByName(copies)
        .groupBy(*row).agg(F.collect_list(F.struct("start", "length")).alias("spans"))
    )
    none = F.array().cast("array<struct<start: long, length: long>>")
    return (
        texts.join(spans, row, "left").select("doc_id", "text_key", "text", F.coalesce("spans", none).alias("spans"))
        .unionByName(nameless.select("doc_id", "text_key", "text", none.alias("spans")))
        .mapInArrow(_cut, "doc_id long, text_key long, n_bytes long, n_removed long, n_spans long, kept binary")
    )
