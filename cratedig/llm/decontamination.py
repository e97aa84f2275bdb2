"""Benchmark passages in documents, found in a latent semantic space and then checked word by word."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cratedig.llm.arrays import HashIndex, bound_batches, mix64, ranges, row_slices, slice_bounds, span_hashes, utf8_view, word_spans

# A passage is two neighbouring strides of words.
STRIDE = 16
# Words in a row that make an item a candidate wherever a text shares them.
RUN = 8
# Weight of a word that every document has; rarer ones weigh more.
WEIGHT_OF_ALL = 0.1
DIMENSIONS, OVERSAMPLING = 128, 16
MIN_COSINE = 0.5
# Share of an item's words found in order: enough alone, or enough together with its answer.
VERBATIM, PARAPHRASE = 0.8, 0.6
ITEMS_AT_ONCE = 5000
# Values of a matrix that are added up in one row.
BLOCK_VALUES = 1 << 16
# Marks of which words stand around which passage that are held at once.
MARKS = 8_000_000
# Text that is projected into the latent space at once: each telling word takes a row of the basis.
PROJECTED_BYTES = 150_000


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = utf8_view(texts)
    starts, ends, bounds = word_spans(data, offsets)
    return span_hashes(data, starts, ends, fold_case=True), bounds


def _group_sums(values: np.ndarray, rows: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """The sum of ``values[rows]`` over each group of rows, by whole vectors:
    ``np.add.reduceat`` is several times slower on short groups."""
    sizes = np.diff(limits)
    total = np.zeros((len(sizes), *values.shape[1:]), values.dtype)
    for step in range(min(STRIDE, sizes.max(initial=0))):
        some = np.flatnonzero(sizes > step)
        total[some] += values[rows[limits[some] + step]]
    for group in np.flatnonzero(sizes > STRIDE):
        total[group] += values[rows[limits[group] + STRIDE : limits[group + 1]]].sum(axis=0)
    return total


@dataclass
class Passages:
    """The passages of some texts that hold benchmark words.

    A passage is the sum of its two strides, so each word is looked at once.
    ``left`` and ``right`` number its strides; -1 is one without benchmark words.
    """

    row: np.ndarray  # text of each stride
    stride: np.ndarray  # place of each stride in its text
    limits: np.ndarray  # offsets of the strides in terms
    terms: np.ndarray
    left: np.ndarray
    right: np.ndarray

    @classmethod
    def of(cls, terms: np.ndarray, bounds: np.ndarray) -> Passages:
        at = np.flatnonzero(terms >= 0)
        row = np.searchsorted(bounds, at, side="right") - 1
        stride = (at - bounds[row]) // STRIDE
        head = np.flatnonzero(np.append(True, (np.diff(row) != 0) | (np.diff(stride) != 0))[: len(at)])
        row, stride, number = row[head], stride[head], np.arange(len(head))
        follows = np.append(False, (np.diff(row) == 0) & (np.diff(stride) == 1))[: len(head)]
        right = np.where(np.append(follows[1:], False)[: len(head)], number + 1, -1)
        alone = number[~follows]
        return cls(row, stride, np.append(head, len(at)), terms[at], np.append(number, np.full(len(alone), -1)), np.append(right, alone))

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Per passage, the sum of ``values`` over its words."""
        strides = _group_sums(values, self.terms, np.append(self.limits, self.limits[-1]))
        return strides[self.left] + strides[self.right]

    def spread(self, values: np.ndarray) -> np.ndarray:
        """Per stride, the sum of ``values`` over the two passages it is part of."""
        strides = np.zeros((len(self.row) + 1, *values.shape[1:]), values.dtype)
        for side in (self.left, self.right):
            strides[side] += values
        return strides[:-1]

    def places(self) -> tuple[np.ndarray, np.ndarray]:
        """Text and first word of each passage."""
        some = np.maximum(self.left, self.right * (self.left < 0))
        return self.row[some], (self.stride[some] - (self.left < 0)) * STRIDE


def _runs(words: np.ndarray, width: int) -> np.ndarray:
    """A hash of the ``width`` words from each position that has as many after it."""
    hashes = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for step in range(width if len(hashes) else 0):
        hashes = mix64(hashes ^ words[step : len(words) - width + 1 + step])
    return hashes


def _vectors(limits: np.ndarray, terms: np.ndarray, weights: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """TF-IDF vectors of unit length, times ``basis``."""
    if len(limits) < 2:
        return np.zeros((0, basis.shape[1]))
    norms = np.maximum(np.sqrt(np.add.reduceat(weights[terms] ** 2, limits[:-1])), 1e-12)
    return np.add.reduceat(weights[terms, None] * basis[terms], limits[:-1], axis=0) / norms[:, None]


def common_subsequence(item: np.ndarray, text: np.ndarray) -> int:
    """Length of the longest common subsequence of two word lists."""
    places: dict[int, int] = {}
    for i, word in enumerate(item.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    full = (1 << len(item)) - 1
    row = full
    for word in text.tolist():
        match = row & places.get(word, 0)
        row = (row + match | row - match) & full
    return len(item) - row.bit_count()


@dataclass
class BenchmarkIndex:
    """Benchmark items as word lists and as vectors of the latent space."""

    ids: list
    words: np.ndarray
    bounds: np.ndarray
    answers: np.ndarray  # first word of each item's last sentence
    vocabulary: np.ndarray
    weights: np.ndarray
    basis: np.ndarray

    def __post_init__(self):
        self.table = HashIndex()
        self.table.add(self.vocabulary)
        self.terms = self.table.find(self.words)
        self.runs = self._item_runs()

    def _item_runs(self) -> list[tuple[int, HashIndex, np.ndarray, np.ndarray, np.ndarray]]:
        """Per width, the word runs that point to items: an index of them, and
        the offsets of each run's items and of its places in these.

        An item is listed under those of its runs that the fewest items share,
        so wording that many items have in common doesn't bring up all of them.
        """
        sizes = np.diff(self.bounds)
        found = []
        for width in np.unique(np.minimum(sizes, RUN)).tolist():
            hashes = _runs(self.words, width)
            place = np.arange(len(hashes))
            item = np.searchsorted(self.bounds, place, side="right") - 1
            inside = (place + width <= self.bounds[item + 1]) & (np.minimum(sizes[item], RUN) == width)
            hashes, item, place = hashes[inside], item[inside], (place - self.bounds[item])[inside]
            # One place a run and item is enough to align a copy.
            _, once = np.unique(np.stack([hashes, item.astype(np.uint64)]), axis=1, return_index=True)
            hashes, item, place = hashes[once], item[once], place[once]
            _, inverse, shared = np.unique(hashes, return_inverse=True, return_counts=True)
            least = np.full(len(sizes), len(sizes))
            np.minimum.at(least, item, shared[inverse])
            keep = shared[inverse] == least[item]
            order = np.argsort(hashes[keep], kind="stable")
            keys, first = np.unique(hashes[keep][order], return_index=True)
            index = HashIndex()
            index.add(keys)
            found.append((width, index, np.append(first, len(order)), item[keep][order], place[keep][order]))
        return found

    def _shared_runs(self, words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Text, item and the word where the item would begin, for every shared run."""
        found = [np.zeros((0, 3), np.int64)]
        for width, index, limits, items, places in self.runs:
            run = index.find(_runs(words, width))
            at = np.flatnonzero(run >= 0)
            text = np.searchsorted(bounds, at, side="right") - 1
            inside = at + width <= bounds[text + 1]
            at, text, run = at[inside], text[inside], run[at[inside]]
            counts = limits[run + 1] - limits[run]
            listed = ranges(limits[run], counts)
            found.append(np.stack([np.repeat(text, counts), items[listed], np.repeat(at, counts) - places[listed]], axis=1))
        return np.unique(np.concatenate(found), axis=0)

    def item_vectors(self) -> np.ndarray:
        """The items in the latent space, at unit length."""
        found = _vectors(self.bounds, self.table.find(self.words), self.weights, self.basis)
        return found / np.maximum(np.linalg.norm(found, axis=1), 1e-12)[:, None]

    def search(self, texts: pa.Array, items: np.ndarray) -> list[list[dict]]:
        words, bounds = _words(texts)
        terms = self.table.find(words)
        parts = Passages.of(terms, bounds)
        row, first = parts.places()
        passages = parts.sums(self.weights[:, None] * self.basis)
        passages /= np.maximum(np.linalg.norm(passages, axis=1), 1e-12)[:, None]
        found: list[dict] = [{} for _ in range(len(texts))]
        reach = int(np.diff(self.bounds).max())
        begins = np.maximum(bounds[row], bounds[row] + first - reach)
        sizes = np.minimum(bounds[row + 1], bounds[row] + first + 2 * STRIDE + reach) - begins
        at_once = min(2000, max(1, MARKS // len(self.vocabulary)))
        for k in range(0, len(passages), at_once):
            cosines = passages[k : k + at_once] @ items.T
            near = slice(k, k + at_once)
            held = np.zeros((len(cosines), len(self.vocabulary) + 1), bool)
            held[np.repeat(np.arange(len(cosines)), sizes[near]), terms[ranges(begins[near], sizes[near])]] = True
            for p, i in self._possible(held, *np.nonzero(cosines >= MIN_COSINE)):
                text, item = row[k + p], self.words[self.bounds[i] : self.bounds[i + 1]]
                begin = max(bounds[text], bounds[text] + first[k + p] - len(item))
                end = min(bounds[text + 1], bounds[text] + first[k + p] + 2 * STRIDE + len(item))
                share = self._share(i, item, words[begin:end])
                if share > found[text].get(i, (0, 0))[0]:
                    found[text][i] = (share, cosines[p, i])
        # Other text around a short or widespread item can outweigh it in a passage.
        for text, i, begin in self._shared_runs(words, bounds).tolist():
            item = self.words[self.bounds[i] : self.bounds[i + 1]]
            if found[text].get(i, (0, 0))[0] < 1:
                share = self._share(i, item, words[max(bounds[text], begin - STRIDE) : min(bounds[text + 1], begin + len(item) + STRIDE)])
                if share > found[text].get(i, (0, 0))[0]:
                    near = (row == text) & (first < begin - bounds[text] + len(item)) & (first + 2 * STRIDE > begin - bounds[text])
                    found[text][i] = (share, (passages[near] @ items[i]).max())
        return [
            [{"item_id": self.ids[i], "share": float(s), "cosine": float(c)} for i, (s, c) in sorted(hits.items())] for hits in found
        ]

    def _possible(self, held: np.ndarray, passage: np.ndarray, item: np.ndarray) -> Iterator[tuple[int, int]]:
        """The pairs whose passage has enough of the item's words around it, in
        whatever order, for ``_share`` to be above 0."""
        sizes = np.diff(self.bounds)
        ends = np.cumsum(sizes[item])
        first = 0
        while first < len(item):
            before = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, before + MARKS // 8, side="right")))
            p, i = passage[first:last], item[first:last]
            there = held[np.repeat(p, sizes[i]), self.terms[ranges(self.bounds[i], sizes[i])]]
            count = np.append(0, np.cumsum(there, dtype=np.int32))
            tail = np.cumsum(sizes[i])
            whole = (count[tail] - count[tail - sizes[i]]) / sizes[i]
            answer = count[tail] - count[tail - sizes[i] + self.answers[i]]
            enough = (whole >= VERBATIM) | (whole >= PARAPHRASE) & (answer >= VERBATIM * (sizes[i] - self.answers[i]))
            yield from zip(p[enough].tolist(), i[enough].tolist())
            first = last

    def _share(self, i: int, item: np.ndarray, text: np.ndarray) -> float:
        """Share of the item that the text holds in order; 0 if it isn't the item."""
        if len(item) < RUN:  # a few words stand in order by chance in any longer text
            parts = [text[k : k + len(item) + 1] for k in range(max(1, len(text) - len(item)))]
            text = max(parts, key=lambda part: common_subsequence(item, part))
        share = common_subsequence(item, text) / len(item)
        if share >= VERBATIM:
            return share
        answer = item[self.answers[i] :]
        if share >= PARAPHRASE and common_subsequence(answer, text) >= VERBATIM * len(answer):
            return share
        return 0.0


def _document_counts(vocabulary: np.ndarray):
    def counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = HashIndex()
        table.add(vocabulary)
        total = np.zeros(len(vocabulary), np.int64)
        for batch in row_slices(batches, "text"):
            words, bounds = _words(batch.column("text"))
            terms = table.find(words)
            row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
            pairs = np.unique(row[terms >= 0] * len(vocabulary) + terms[terms >= 0])
            total += np.bincount(pairs % len(vocabulary), minlength=len(vocabulary))
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held, pa.int64()), pa.array(total[held], pa.int64())], ["term", "documents"])

    return counts


def _sketch(index: BenchmarkIndex, probe: np.ndarray):
    """The task's share of (A'A) probe, where the rows of A are its passages."""

    def sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, weighted = np.zeros(probe.shape), index.weights[:, None] * probe
        for batch in row_slices(batches, "text", PROJECTED_BYTES):
            words, bounds = _words(batch.column("text"))
            parts = Passages.of(index.table.find(words), bounds)
            if len(parts.terms):
                projected = parts.sums(weighted) / parts.sums(index.weights**2)[:, None]
                by_word = np.repeat(np.arange(len(parts.row)), np.diff(parts.limits))
                order = np.argsort(parts.terms, kind="stable")
                head = np.flatnonzero(np.append(True, np.diff(parts.terms[order]) > 0))
                total[parts.terms[order][head]] += _group_sums(parts.spread(projected), by_word[order], np.append(head, len(order)))
        total *= index.weights[:, None]
        yield from _blocks({n: total.ravel()[n * BLOCK_VALUES :][:BLOCK_VALUES] for n in range(math.ceil(total.size / BLOCK_VALUES))})

    return sketch


def _blocks(values: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    for number, part in values.items():
        yield pa.RecordBatch.from_arrays([pa.array([number]), pa.array([part.tobytes()], pa.binary())], ["block", "part"])


def _add_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sum of each numbered block of a matrix."""
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for number, part in zip(batch.column(0).to_pylist(), batch.column(1)):
            values = np.frombuffer(part.as_buffer(), np.float64)
            if number in total:
                total[number] += values
            else:
                total[number] = values.copy()
    yield from _blocks(total)


def build_index(docs: DataFrame, items: list[tuple]) -> BenchmarkIndex | None:
    """Weigh the items' words by all documents and fit the latent space.

    The space is spanned by the leading right singular vectors of the TF-IDF
    matrix of all passages over the items' words, from one randomised pass.
    """
    items = [(i, text) for i, text in items if text and text.split()]
    if not items:
        return None
    words, bounds = _words(pa.array([text for _, text in items], pa.string()))
    heads = [text.rstrip().rstrip(".?!") for _, text in items]
    answers = np.array([len(h[: max(h.rfind(". "), h.rfind("? "), h.rfind("\n"), -1) + 1].split()) for h in heads])
    vocabulary = np.unique(words)
    texts = docs.select(F.col("text").cast("string"))
    counts = texts.mapInArrow(_document_counts(vocabulary), "term long, documents long").groupBy("term").agg(F.sum("documents").alias("n"))
    seen = np.zeros(len(vocabulary))
    for row in counts.collect():
        seen[row.term] = row.n
    total = max(1, docs.count())
    # Words of all documents still count a little, so that every item has a vector.
    weights = (np.log((1 + total) / (1 + seen)) + WEIGHT_OF_ALL).astype(np.float32)
    width = min(DIMENSIONS + OVERSAMPLING, len(vocabulary))
    probe = np.linalg.qr(np.random.default_rng(5).standard_normal((len(vocabulary), width)))[0].astype(np.float32)
    index = BenchmarkIndex([i for i, _ in items], words, bounds, answers, vocabulary, weights, probe)
    kind = "block long, part binary"
    partial = texts.mapInArrow(_sketch(index, probe), kind)
    # Added up in two steps, so that no task reads the parts of all others and one matrix arrives here.
    merged = partial.repartition(max(1, math.isqrt(partial.rdd.getNumPartitions()))).mapInArrow(_add_blocks, kind)
    image = np.zeros(probe.shape)
    for row in merged.repartition("block").mapInArrow(_add_blocks, kind).collect():
        image.ravel()[row.block * BLOCK_VALUES :][:BLOCK_VALUES] = np.frombuffer(row.part, np.float64)
    terms = index.table.find(words)
    projected = np.repeat(_vectors(bounds, terms, weights, probe), np.diff(bounds), axis=0)
    np.add.at(image, terms, weights[terms, None] * projected)  # the items count as passages too
    # Nystrom form of the randomised decomposition of the symmetric matrix A'A.
    core = probe.T @ image
    values, vectors = np.linalg.eigh((core + core.T) / 2)
    good = values > values.max() * 1e-10
    left, _, _ = np.linalg.svd(image @ (vectors[:, good] / np.sqrt(values[good])), full_matrices=False)
    index.basis = left[:, :DIMENSIONS].astype(np.float32)
    return index


def benchmark_matches(text: Column | str, index: BenchmarkIndex) -> Column:
    """The benchmark items in a text: item_id, share of its words found in order, and cosine."""
    vectors = index.item_vectors()

    def match(texts: pa.Array) -> pa.Array:
        rows = [hits for first, length in slice_bounds(texts, PROJECTED_BYTES) for hits in index.search(texts.slice(first, length), vectors)]
        kind = pa.struct([("item_id", pa.int64()), ("share", pa.float64()), ("cosine", pa.float64())])
        return pa.array(rows, pa.list_(kind))

    return F.arrow_udf(match, "array<struct<item_id: long, share: double, cosine: double>>")(text)


def all_matches(docs: DataFrame, benchmark: DataFrame) -> Column:
    """A column of ``docs`` with every benchmark item that its text holds.

    ``benchmark`` needs item_id and text.  It is searched in blocks of about
    ``ITEMS_AT_ONCE`` items, so that a task never holds more.  Null and blank
    items match nothing, nor do null texts.
    """
    bound_batches(docs.sparkSession)
    rows = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string"))
    blocks = max(1, math.ceil(rows.count() / ITEMS_AT_ONCE))
    found = []
    for block in range(blocks):
        part = rows.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).orderBy("item_id", "text")
        index = build_index(docs, [tuple(row) for row in part.collect()])
        if index is not None:
            found.append(benchmark_matches(F.col("text").cast("string"), index))
    none = F.array().cast("array<struct<item_id: long, share: double, cosine: double>>")
    return F.concat(*found) if found else none


def leaked_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item that it holds: doc_id, item_id, share, cosine."""
    found = docs.select("doc_id", all_matches(docs, benchmark).alias("hits"))
    return found.select("doc_id", F.explode("hits").alias("hit")).select("doc_id", "hit.*")
