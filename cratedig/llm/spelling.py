"""Group words with their misspelt and variant forms, by letter counts."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cratedig.config import checkpoint_root
from cratedig.llm.arrays import bound_batches, mix64, row_slices, whole_groups

# A word is a run of the letters A-Z, a-z and U+00C0 to U+00FF; here as UTF-8 bytes.
RUN = re.compile(rb"(?:[A-Za-z]|\xc3[\x80-\xbf])+")
SMALL = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
# Classes of frequent letters.  Words of one length with the same number of letters in each class form a block.
CLASSES = ("e", "n", "at", "io", "hrs")
# Fixed numbers below 2^35 for the length and for each class.  Their sum, each as often as it counts, names a block.
_WEIGHTS = tuple(int(w) for w in mix64(np.arange(1, len(CLASSES) + 2, dtype=np.uint64)) >> np.uint64(29))
# Words of a block that one task compares with at most so many others, about; more are dealt over several tasks.
BLOCK_WORDS, OTHER_WORDS = 4000, 40_000
# How many times as frequent as a variant its usual form is.
USUAL = 10
TILE = ["block", "part", "slot"]
# Numbers in the largest array that a task builds.
_CELLS = 2_000_000


def _count_words(min_length: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def count(batches):
        for batch in batches:
            found: Counter[bytes] = Counter()
            for part in row_slices([batch], "text"):
                for text in part.column("text").drop_null():
                    found.update(RUN.findall(text.as_buffer().to_pybytes().translate(SMALL)))
            words = [w for w in found if len(w) >= min_length and (w.isascii() or len(w.decode()) >= min_length)]
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.binary()).cast(pa.string()), pa.array([found[w] for w in words], pa.int64())], ["word", "n"])

    return count


def word_counts(docs: DataFrame, min_length: int, min_count: int) -> DataFrame:
    """(word, n) of all words of whole texts, A-Z in lower case; counted first within batches."""
    counted = docs.select(F.col("text").cast("string")).mapInArrow(_count_words(min_length), "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count)


def _block() -> Column:
    """The block of a word: its length and its letters of each class."""
    length = F.length("word").cast("long")
    counts = [length, *[length - F.length(F.translate("word", letters, "")) for letters in CLASSES]]
    return reduce(add, [count * weight for count, weight in zip(counts, _WEIGHTS)])


def _steps() -> list[int]:
    """From a block to itself and to the blocks that may hold words one edit
    away: one letter of another class instead, in one of both directions, or
    one letter more."""
    longer, *classes = _WEIGHTS
    kinds = [*classes, 0]  # the last: letters of no class
    return [0, *[come - gone for k, gone in enumerate(kinds) for come in kinds[k + 1 :]], *[longer + come for come in kinds]]


def _tiles(words: DataFrame, block_words: int, other_words: int) -> DataFrame:
    """Bring words that may be near together in tiles.

    A tile has some words of one block as hosts, and as guests the words of
    that block (``kin``) and of the blocks from which a step leads there.
    """
    words = words.withColumn("home", _block())
    visits = words.select("word", "n", "home", F.explode(F.array(*[F.col("home") + step for step in _steps()])).alias("block"))
    kin = F.col("block") == F.col("home")
    cuts = visits.groupBy("block").agg(F.count_if(kin).alias("hosts"), F.count(F.lit(1)).alias("guests"))
    cuts = cuts.filter("hosts > 0 and guests > 1").select(
        "block", F.ceil(F.col("hosts") / block_words).cast("int").alias("parts"), F.ceil(F.col("guests") / other_words).cast("int").alias("slots")
    ).hint("shuffle_hash")
    part, slot = (F.pmod(F.xxhash64("word", F.lit(salt)), cut).cast("int") for salt, cut in enumerate(("parts", "slots")))
    every_part, every_slot = (F.explode(F.sequence(F.lit(0), F.col(cut) - 1)) for cut in ("parts", "slots"))
    guests = visits.join(cuts, "block").select("block", every_part.alias("part"), slot.alias("slot"), "word", "n", F.lit(False).alias("host"), kin.alias("kin"))
    hosts = words.withColumnRenamed("home", "block").join(cuts, "block").select("block", part.alias("part"), every_slot.alias("slot"), "word", "n", F.lit(True).alias("host"), F.lit(True).alias("kin"))
    return guests.unionByName(hosts)


def _one_edit(letters: np.ndarray, starts: np.ndarray, lengths: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether one replaced letter, or one letter more in ``b``, turns word a into word b."""
    shorter, longer = lengths[a], lengths[b]
    at = np.arange(longer.max() if len(b) else 0)[:, None]
    left = letters[np.minimum(starts[a] + at, len(letters) - 1)]
    right = letters[np.minimum(starts[b] + at, len(letters) - 1)]
    differs = (left != right) | (at >= shorter) & (at < longer)
    differs &= at < longer
    first = differs.argmax(axis=0)
    shifted = letters[np.maximum(starts[a] + at - 1, 0)]
    moved = ((shifted != right) & (at > first) & (at < longer)).any(axis=0)
    return np.where(shorter == longer, differs.sum(axis=0) == 1, ~moved)


def _near_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words one edit apart, each pair in both directions.

    The product of the letter counts of hosts and guests gives all squared
    distances at once.  One letter more makes a distance of 1, one letter
    replaced makes 2; only pairs within that are compared letter by letter.
    """
    for table, groups in whole_groups(batches, TILE):
        words, n = table.column("word").combine_chunks(), table.column("n").combine_chunks()
        host, kin = (table.column(c).to_numpy() for c in ("host", "kin"))
        letters = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32)
        lengths = pc.utf8_length(words).to_numpy().astype(np.int64)
        starts = np.cumsum(lengths) - lengths
        kinds, kind = np.unique(letters, return_inverse=True)
        counts = np.bincount(np.repeat(np.arange(len(words)), lengths) * len(kinds) + kind, minlength=len(words) * len(kinds))
        counts = counts.reshape(-1, len(kinds)).astype(np.float32 if lengths.max() < 2000 else np.float64)
        norms, one = (counts * counts).sum(axis=1, keepdims=True), np.ones((len(counts), 1), counts.dtype)
        # Products of these rows are squared distances less 1.5.
        as_host, as_guest = np.hstack([-2 * counts, norms - 1.5, one]), np.hstack([counts, one, norms])
        found = [np.zeros((2, 0), np.int64)]
        for a, b in zip(groups[:-1], groups[1:]):
            hosts, guests = a + np.flatnonzero(host[a:b]), a + np.flatnonzero(~host[a:b])
            step = max(1, _CELLS // max(len(guests), 1))
            for k in range(0, len(hosts) if len(guests) else 0, step):
                some = hosts[k : k + step]
                apart = as_host[some] @ as_guest[guests].T
                i, j = np.divmod(np.flatnonzero(np.abs(apart, out=apart) < 1), len(guests))
                pairs = np.stack([some[i], guests[j]])
                pairs = pairs[:, np.isin(lengths[pairs[0]] - lengths[pairs[1]], (0, 1))]
                block = max(1, _CELLS // int(lengths[hosts].max()))
                for m in range(0, pairs.shape[1], block):
                    part = pairs[:, m : m + block]
                    found.append(part[:, _one_edit(letters, starts, lengths, part[1], part[0])])
        pairs = np.concatenate(found, axis=1)
        back = pairs[::-1, ~kin[pairs[1]]]
        i, j = (pa.array(x) for x in np.concatenate([pairs, back], axis=1))
        yield pa.RecordBatch.from_arrays([words.take(i), n.take(i), words.take(j), n.take(j)], ["word", "n", "near", "near_n"])


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): the last form that forms lead to.

    Each step to a form multiplies the count, so chains are short; every round
    doubles the part of a chain that is followed.
    """
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        if roots.filter("moved").isEmpty():
            return roots.drop("moved")
        roots = roots.drop("moved")


def spelling_variants(
    docs: DataFrame, min_length: int = 7, min_count: int = 2, usual: int = USUAL, block_words: int = BLOCK_WORDS, other_words: int = OTHER_WORDS
) -> DataFrame:
    """Find the usual form of rare words that are one letter away from it.

    ``docs`` needs text; other columns are ignored.  Words are runs of the
    letters A-Z, a-z and U+00C0 to U+00FF, A-Z in lower case, with at least
    ``min_length`` letters and ``min_count`` occurrences.  A null or empty text
    has none; repeated rows count each time.  Two words are near if one letter
    inserted, deleted or replaced turns one into the other.

    Returns word, n (occurrences), n_near (near words), form (the most frequent
    near word, the smallest of equal ones, if it is at least ``usual`` times as
    frequent, else null), form_n (its occurrences) and root (the last word that
    forms lead to; the word itself without a form).
    """
    checkpoint_root(docs.sparkSession)
    bound_batches(docs.sparkSession)
    words = word_counts(docs, min_length, min_count).checkpoint()
    near = (
        _tiles(words, block_words, other_words)
        .repartition(*TILE).sortWithinPartitions(*TILE)
        .mapInArrow(_near_words, "word string, n long, near string, near_n long")
        .groupBy("word", "n").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    )
    fits = -F.col("best.less") >= usual * F.col("n")
    near = near.select("word", "n_near", F.when(fits, F.col("best.near")).alias("form"), F.when(fits, -F.col("best.less")).alias("form_n")).checkpoint()
    roots = _roots(near.filter("form is not null"))
    return words.join(near, "word", "left").join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n"
    )
