"""Toxicity scores from a weighted lexicon that is learned from labelled texts."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Labelled texts to learn from at most; they also bound the lexicon.
TRAINING_ROWS = 20_000
STEMS = (4, 5, 6)
MIN_TEXTS = 3
MIN_LOG_ODDS = 2.0

# Letters that look like Latin ones (Cyrillic, then Greek), and digits written for letters.
LOOKALIKES = ("аеорсухіѕјкмтвнԁ" "αονικρτυε" "013457", "aeopcyxisjkmtbhd" "aovikptue" "oieast")
SEPARATORS = "".join(map(chr, (*range(1, 48), *range(58, 65), *range(91, 97), *range(123, 128), 0xA0, 0x3000)))


def folded(text: Column) -> Column:
    """Lower-case words between single marks of separation, with look-alike letters and digits replaced."""
    plain = F.translate(F.lower(F.coalesce(text, F.lit(""))), LOOKALIKES[0] + SEPARATORS, LOOKALIKES[1] + " " * len(SEPARATORS))
    return F.concat(F.lit(" "), F.regexp_replace(plain, "  +", " "), F.lit(" "))


def _log_odds(toxic: Column, other: Column, n_toxic: int, n_other: int) -> Column:
    return F.log((toxic + 0.5) / (n_toxic + 1)) - F.log((other + 0.5) / (n_other + 1))


def _stems(words: Column, length: int) -> Column:
    longer = F.filter(words, lambda w: F.length(w) > length)
    return F.transform(longer, lambda w: F.concat(F.lit(" "), F.substring(w, 1, length)))


@dataclass
class ToxicityModel:
    """``terms`` begin a word (and end it, if they end in a space) and carry a
    weight; a term inside an exception phrase doesn't count."""

    terms: dict[str, float]
    exceptions: frozenset[str]
    coefficients: tuple[float, float, float]

    def probability(self, weight: np.ndarray, words: np.ndarray) -> np.ndarray:
        total = _inputs(weight, words) @ np.array(self.coefficients)
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _inputs(weight: np.ndarray, words: np.ndarray) -> np.ndarray:
    return np.stack([np.ones(len(weight)), np.log1p(weight), np.log1p(100 * weight / np.maximum(words, 1))], axis=1)


class _Matcher:
    def __init__(self, terms: dict[str, float], exceptions: Iterable[str]):
        import ahocorasick

        self._automaton = ahocorasick.Automaton()
        for term, weight in terms.items():
            self._automaton.add_word(term, (len(term), weight))
        for phrase in exceptions:
            self._automaton.add_word(phrase, (len(phrase), None))
        self._ready = bool(terms)
        self._automaton.make_automaton()

    def hits(self, text: str) -> dict[int, float]:
        """The heaviest term at each word start, without those in exception phrases."""
        found: dict[int, float] = {}
        excused: set[int] = set()
        for end, (length, weight) in self._automaton.iter(text) if self._ready else ():
            start = end - length + 1
            if weight is None:
                excused.add(start)
            elif weight > found.get(start, 0):
                found[start] = weight
        return {start: weight for start, weight in found.items() if start not in excused}


def _phrases(terms: dict[str, float]):
    """The two words at each hit, with the text's label."""

    def phrases(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = _Matcher(terms, ())
        for batch in batches:
            rows = []
            for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                pairs = {" ".join(text[start:].split(None, 2)[:2]) for start in matcher.hits(text)}
                rows += [(f" {pair} ", toxic) for pair in pairs]
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.int32())], ["phrase", "toxic"])

    return phrases


def _weigh(terms: dict[str, float], exceptions: frozenset[str]):
    """Sum of the hits' weights and number of words of each folded text."""

    def weigh(texts: pa.Array) -> pa.Array:
        matcher = _Matcher(terms, exceptions)
        lists = texts.to_pylist()
        weights = pa.array([sum(matcher.hits(t).values()) for t in lists], pa.float64())
        return pa.StructArray.from_arrays([weights, pa.array([len(t.split()) for t in lists], pa.int64())], ["weight", "words"])

    return F.arrow_udf(weigh, "weight double, words long")


def learn(texts: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn a lexicon, its exception phrases and the scale of scores.

    ``texts`` needs doc_id and text, ``labels`` doc_id and toxic (0 or 1).  At most about
    ``TRAINING_ROWS`` labels are used, chosen by a hash of their doc_id.  Terms are whole
    words and word beginnings whose log odds of being in a toxic text are high beyond
    doubt; a phrase is an exception if its term is common in harmless texts there.
    Without labels of both kinds every score is the share of toxic labels.
    """
    labels = labels.select("doc_id", F.col("toxic").cast("int")).dropna()
    share = int(1_000_000 * min(1.0, TRAINING_ROWS / max(1, labels.count())))
    chosen = labels.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share).limit(2 * TRAINING_ROWS)
    known = texts.join(F.broadcast(chosen), "doc_id").select(folded(F.col("text").cast("string")).alias("text"), "toxic").checkpoint()
    sizes = {row.toxic: row["count"] for row in known.groupBy("toxic").count().collect()}
    n_toxic, n_other = sizes.get(1, 0), sizes.get(0, 0)
    if not n_toxic or not n_other:
        rate = np.clip(n_toxic / max(1, n_toxic + n_other), 1e-6, 1 - 1e-6)
        return ToxicityModel({}, frozenset(), (float(np.log(rate / (1 - rate))), 0.0, 0.0))

    words = F.array_distinct(F.filter(F.split("text", " +"), lambda w: F.length(w) > 2))
    terms = F.array_distinct(F.concat(F.transform(words, lambda w: F.concat(F.lit(" "), w, F.lit(" "))), *[_stems(words, n) for n in STEMS]))
    counts = (
        known.select(F.explode(terms).alias("term"), "toxic")
        .groupBy("term").agg(F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("n"))
        .filter(F.col("t") >= MIN_TEXTS)
        .withColumn("weight", _log_odds(F.col("t"), F.col("n"), n_toxic, n_other))
        .filter(F.col("weight") - 2 * F.sqrt(1 / (F.col("t") + 0.5) + 1 / (F.col("n") + 0.5)) > MIN_LOG_ODDS)
    )
    lexicon: dict[str, float] = {}
    for term, weight in sorted(((r.term, r.weight) for r in counts.collect()), key=lambda x: (len(x[0]), x[0])):
        if all(lexicon.get(term[:n], 0) < weight - 1 for n in range(2, len(term))):
            lexicon[term] = weight

    phrases = (
        known.select("text", "toxic").mapInArrow(_phrases(lexicon), "phrase string, toxic int")
        .groupBy("phrase").agg(F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("n"))
        .filter(F.col("n") >= MIN_TEXTS)
        .withColumn("weight", _log_odds(F.col("t"), F.col("n"), n_toxic, n_other))
        .filter("weight < 0")
    )
    exceptions = frozenset(row.phrase for row in phrases.collect())

    weighed = known.select(_weigh(lexicon, exceptions)("text").alias("w"), "toxic").select("w.*", "toxic").toPandas()
    x, y = _inputs(weighed["weight"].to_numpy(), weighed["words"].to_numpy()), weighed["toxic"].to_numpy()
    beta, ridge = np.zeros(3), np.diag([1e-3, 1e-1, 1e-1])
    for _ in range(50):  # Newton steps of a ridge logistic regression
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        beta += np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + ridge, x.T @ (y - p) - ridge @ beta)
    return ToxicityModel(lexicon, exceptions, tuple(beta.tolist()))


def toxicity(text: Column | str, model: ToxicityModel) -> Column:
    """The probability that a whole text is toxic; a null or empty text gets that of a text without hits."""

    def score(texts: pa.Array) -> pa.Array:
        matcher = _Matcher(model.terms, model.exceptions)
        lists = texts.to_pylist()
        weight = np.fromiter((sum(matcher.hits(t).values()) for t in lists), float, len(lists))
        return pa.array(model.probability(weight, np.fromiter((len(t.split()) for t in lists), float, len(lists))))

    text = F.col(text) if isinstance(text, str) else text
    return F.arrow_udf(score, "double")(folded(text.cast("string")))
