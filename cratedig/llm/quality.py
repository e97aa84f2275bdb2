"""Quality rules whose thresholds follow each language and source."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cratedig.config import checkpoint_root
from cratedig.llm.arrays import bound_batches, slice_bounds, span_hashes, utf8_view, word_spans

SYMBOLS = b"#*$%&|<>"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _repeats(rows: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Per entry, how often its hash occurs in its row; an entry's row is below 4096."""
    keys = (rows.astype(np.uint64) << np.uint64(52)) | (hashes >> np.uint64(12))
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    return counts[inverse]


def _measure(texts: pa.Array) -> list[np.ndarray]:
    data, offsets = utf8_view(texts)
    rows = len(offsets) - 1
    starts, ends, bounds = word_spans(data, offsets)

    def per_text(marks: np.ndarray) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum(marks))[offsets])

    space = np.isin(np.arange(256), (9, 10, 11, 12, 13, 32))
    symbol = np.isin(np.arange(256), list(SYMBOLS))
    word_chars = per_text(((data & 0xC0) != 0x80) & ~space[data])

    breaks = np.flatnonzero(data == ord("\n"))
    line_starts = np.unique(np.concatenate([offsets[:-1], breaks + 1]))
    line_ends = np.append(line_starts[1:], len(data))
    line_rows = np.searchsorted(offsets, line_starts, side="right") - 1
    line_ends -= np.isin(line_ends - 1, breaks)
    filled = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    filled &= line_rows < rows
    lines = span_hashes(data, line_starts[filled], line_ends[filled])
    weights = 1 / _repeats(line_rows[filled], lines)
    kinds = np.rint(np.bincount(line_rows[filled], weights, rows)).astype(np.int64)
    dup_lines = np.bincount(line_rows[filled], minlength=rows) - kinds

    counts = np.diff(bounds)
    words = span_hashes(data, starts, ends)
    word_rows = np.repeat(np.arange(rows), counts)
    windows = np.zeros(max(0, len(words) - WINDOW + 1), np.uint64)
    for step in range(WINDOW):
        windows = windows * np.uint64(0x9E3779B97F4A7C15) + words[step : len(words) - WINDOW + 1 + step]
    within = np.flatnonzero(word_rows[: len(windows)] == word_rows[len(words) - len(windows) :])
    twice = within[_repeats(word_rows[within], windows[within] * np.uint64(0xBF58476D1CE4E5B9)) > 1]
    change = np.zeros(len(words) + 1, np.int64)
    change[twice] += 1
    change[twice + WINDOW] -= 1
    repeated = np.bincount(word_rows[np.cumsum(change)[:-1] > 0], minlength=rows)
    return [counts, word_chars, per_text(symbol[data]), dup_lines, repeated]


def _measures(texts: pa.Array) -> pa.Array:
    parts = [_measure(texts.slice(first, length)) for first, length in slice_bounds(texts)]
    columns = [np.concatenate([p[k] for p in parts]) if parts else np.zeros(0, np.int64) for k in range(len(MEASURES))]
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], list(MEASURES))


def measures(text: Column | str) -> Column:
    """Counts over a whole text, as a struct:

    - n_words: runs without ASCII white space;
    - word_chars: code points in words;
    - n_symbols: characters of ``#*$%&|<>``;
    - n_dup_lines: lines with a word that equal an earlier line;
    - n_repeat_words: words inside eight-word windows that occur more than once.

    A null text counts as empty: all are 0.
    """
    return F.arrow_udf(_measures, ", ".join(f"{name} long" for name in MEASURES))(text)


def base_failed(m: Column) -> Column:
    """Too few words, or too large a part of them repeated."""
    return (m.n_words < MIN_WORDS) | (100 * m.n_repeat_words > MAX_REPEATED_PERCENT * m.n_words)


def rates(m: Column) -> dict[str, Column]:
    """What the adaptive thresholds bound from above."""
    return {
        "symbols": m.n_symbols / m.word_chars,
        "dup_lines": m.n_dup_lines / m.n_words,
        "word_length": m.word_chars / m.n_words,
    }


# A rate is too high beyond the median plus SPREAD times the distance from there to the
# upper quartile, plus a margin that lets texts of a very uniform source differ a little.
SPREAD = 4.0
MARGINS = {"symbols": 0.03, "dup_lines": 0.05, "word_length": 4.0}
# A group's median counts as much as that of the wider group when it has so many texts.
TRUSTED_TEXTS = 20
# Scripts without spaces have very long words, so languages aren't compared by these.
WITHIN_LANGUAGE = ("word_length",)


def adaptive_thresholds(measured: DataFrame) -> DataFrame:
    """One row per (lang, source) with the highest accepted value of each rate,
    from mergeable quantile sketches of all its texts that pass the fixed rules.

    A source is held against its language, and a language against all texts:
    the median of a small group is drawn towards the wider one's and never
    counts beyond the wider limit, and the spread is at most the wider one's.
    So a group that is small or full of junk doesn't set its own standard.
    """
    checkpoint_root(measured.sparkSession)
    values = rates(F.col("m"))
    sketches = (
        measured.filter(~base_failed(F.col("m")))
        .groupBy("lang", "source")
        .agg(*[F.kll_sketch_agg_double(value).alias(name) for name, value in values.items()])
        .checkpoint()
    )
    merged = [F.kll_merge_agg_double(name).alias(name) for name in values]

    def figures(name: str) -> Column:
        middle, upper = (F.kll_sketch_get_quantile_double(name, F.lit(q)) for q in (0.5, 0.75))
        return F.struct(F.kll_sketch_get_n_double(name).alias("n"), middle.alias("middle"), (upper - middle).alias("spread")).alias(name)

    def limit(name: str, group: Column) -> Column:
        return group.middle + SPREAD * group.spread + MARGINS[name]

    def held(name: str, group: Column, wider: Column) -> Column:
        drawn = wider.middle + (group.middle - wider.middle) * group.n / (group.n + TRUSTED_TEXTS)
        return F.struct(F.least(drawn, limit(name, wider)).alias("middle"), F.least(group.spread, wider.spread).alias("spread"))

    everything = sketches.groupBy(F.lit(True)).agg(*merged).select(*[figures(name) for name in values]).first()
    languages = sketches.groupBy("lang").agg(*merged).select(F.col("lang").alias("wider_lang"), *[figures(name) for name in values])
    for name in values:
        if name not in WITHIN_LANGUAGE:
            total = F.struct(*[F.lit(everything and everything[name][k]).cast("double").alias(k) for k in ("middle", "spread")])
            languages = languages.withColumn(name, held(name, F.col(name), total))
    languages = languages.withColumnsRenamed({name: f"wider_{name}" for name in values})
    sources = sketches.select("lang", "source", *[figures(name) for name in values])
    joined = sources.join(languages, F.col("lang").eqNullSafe(F.col("wider_lang")))
    return joined.select("lang", "source", *[limit(name, held(name, F.col(name), F.col(f"wider_{name}"))).alias(f"max_{name}") for name in values])


def judge(measured: DataFrame, thresholds: DataFrame) -> DataFrame:
    """``measured`` with base_failed and kept.  Null languages and sources form groups of their own."""
    limits = thresholds.withColumnsRenamed({"lang": "limit_lang", "source": "limit_source"})
    joined = measured.join(
        limits, F.col("lang").eqNullSafe(F.col("limit_lang")) & F.col("source").eqNullSafe(F.col("limit_source")), "left"
    )
    failed = base_failed(F.col("m"))
    fits = [F.coalesce(value <= F.col(f"max_{name}"), F.lit(True)) for name, value in rates(F.col("m")).items()]
    kept = ~failed
    for fit in fits:
        kept &= fit
    return joined.withColumns({"base_failed": failed, "kept": kept}).drop(*limits.columns)


def quality_decisions(docs: DataFrame) -> DataFrame:
    """doc_id, the measures of each whole text, base_failed and kept.

    ``docs`` needs doc_id, text, lang and source.  An empty, blank or null text
    fails for its lack of words.  Rows that repeat a doc_id are judged each.
    """
    checkpoint_root(docs.sparkSession)
    bound_batches(docs.sparkSession)
    measured = docs.select("doc_id", "lang", "source", measures(F.col("text").cast("string")).alias("m")).checkpoint()
    return judge(measured, adaptive_thresholds(measured)).select("doc_id", "m.*", "base_failed", "kept")
