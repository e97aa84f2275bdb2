"""How far the sources of one language differ in the words they use."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import CountVectorizer, CountVectorizerModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cratedig.config import checkpoint_root, fresh_output_dir
from cratedig.llm.arrays import bound_batches, ranges, row_slices, span_hashes, utf8_view, whole_groups

# Bytes of a term in UTF-8: ASCII letters, and all bytes of characters beyond ASCII.
_IN_TERM = np.arange(256) >= 128
_IN_TERM[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = True
_SMALL = np.arange(256, dtype=np.uint8)
_SMALL[ord("A") : ord("Z") + 1] += 32
# Largest vocabulary that a vectorizer accepts.
ALL_TERMS = 2**31 - 1
# Distinct terms that one vectorizer holds, about; more are spread over several.
MODEL_TERMS = 4_000_000
# Shares that the terms are dealt into by their hash.
SHARES = 16
# Rates are counted in billionths.
UNIT = 1_000_000_000
# Rates (terms times sources) that one task compares at once.
BLOCK_RATES = 1_000_000
# Entries of sparse vectors that one task adds up at once.
BLOCK_ENTRIES = 3_000_000
# Terms of groups in slices of text that one task puts together at once.
HELD_TERMS = 500_000
# Terms in one row for a vectorizer.
BAG_TERMS = 1000
# Terms listed for each source.
TOP_TERMS = 200
_BETWEEN = "\u0000"


def _term_spans(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of the texts with A-Z in lower case, start and end of each term, and the row offsets into the terms."""
    data, offsets = utf8_view(batch.column("text"))
    data = _SMALL[data]
    inside = np.append(_IN_TERM[data], False)
    before = np.append(False, inside[:-1])
    edge = np.zeros(len(inside), bool)
    edge[offsets] = True
    starts, ends = np.flatnonzero(inside & (~before | edge)), np.flatnonzero(before & (~inside | edge))
    return data, starts, ends, np.searchsorted(starts, offsets)


def _slice_terms(batch: pa.RecordBatch, groups: dict[tuple[str, str], int]) -> tuple[pa.DictionaryArray, np.ndarray, np.ndarray, np.ndarray]:
    """The terms of each language and source in a slice: term, group, occurrences and documents.

    ``groups`` numbers the pairs of language and source and takes in new ones."""
    data, starts, ends, limits = _term_spans(batch)
    lengths = ends - starts
    places = np.append(0, np.cumsum(lengths)).astype(np.int32)
    terms = pa.StringArray.from_buffers(len(starts), pa.py_buffer(places), pa.py_buffer(data[ranges(starts, lengths)])).dictionary_encode()
    different = max(len(terms.dictionary), 1)
    in_doc = np.repeat(np.arange(batch.num_rows), np.diff(limits)) * different + terms.indices.to_numpy()
    in_doc, times = np.unique(in_doc, return_counts=True)
    doc, term = np.divmod(in_doc, different)
    names = zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist())
    group = np.array([groups.setdefault(name, len(groups)) for name in names], np.int64)
    keys, (times, docs) = _summed(group[doc] * different + term, times, np.ones(len(doc), np.int64))
    group, term = np.divmod(keys, different)
    return pa.DictionaryArray.from_arrays(pa.array(term.astype(np.int32)), terms.dictionary), group, times, docs


def _summed(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The different keys in ascending order, with the sums of their values."""
    if not len(keys):
        return keys, list(values)
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[first], [np.add.reduceat(v[order], first) for v in values]


def _bags(owner: np.ndarray, langs: pa.Array, sources: pa.Array, terms: pa.Array, weight: int) -> pa.RecordBatch:
    """Rows of up to ``BAG_TERMS`` terms, separated by spaces, each after the code of
    its language: one vocabulary then holds that of every language.  ``owner`` ascends: group times ``SHARES`` plus share."""
    changes = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
    place = np.arange(len(owner)) - np.repeat(changes, np.diff(np.append(changes, len(owner))))
    first = np.flatnonzero(place % BAG_TERMS == 0)
    codes = pa.array([lang.encode().hex() for lang in langs.to_pylist()], pa.string())
    named = pc.binary_join_element_wise(codes.take(pa.array(owner // SHARES)), terms, _BETWEEN)
    group, share = np.divmod(owner[first], SHARES)
    columns = [
        pa.array(share.astype(np.int32)), pa.array(np.full(len(first), weight)), langs.take(pa.array(group)), sources.take(pa.array(group)),
        pc.binary_join(pa.ListArray.from_arrays(pa.array(np.append(first, len(owner)).astype(np.int32)), named), " "),
    ]
    return pa.RecordBatch.from_arrays(columns, ["share", "weight", "lang", "source", "terms"])


def _term_bags(min_docs: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Terms of many documents at once, in place of every single occurrence.

    Rows of weight 0 tell in how many documents a term is: of the documents put
    together, row k of ``min_docs`` has the terms that at least k of them hold.
    A term is in ``min_docs`` documents or more exactly if it is in as many of
    these rows.  The other rows tell how often a term occurs in a language and
    source: its weights, powers of two, add up to the count.
    """

    def bags(held: list, groups: dict[tuple[str, str], int]) -> Iterator[pa.RecordBatch]:
        terms = pa.chunked_array([h[0] for h in held]).unify_dictionaries().combine_chunks()
        terms = terms.combine_chunks() if isinstance(terms, pa.ChunkedArray) else terms
        names, index = terms.dictionary, terms.indices.to_numpy().astype(np.int64)
        if not len(index):
            return
        data, offsets = utf8_view(names)
        share = (span_hashes(data, offsets[:-1], offsets[1:]) % np.uint64(SHARES)).astype(np.int64)
        langs, sources = (pa.array([g[k] for g in groups], pa.string()) for k in (0, 1))
        group, times, docs = (np.concatenate([h[k] for h in held]) for k in (1, 2, 3))
        keys, (times, docs) = _summed((group * SHARES + share[index]) * len(names) + index, times, docs)
        owner, index = np.divmod(keys, len(names))
        for bit in range(int(times.max()).bit_length()):
            some = times >> bit & 1 == 1
            if some.any():
                yield _bags(owner[some], langs, sources, names.take(pa.array(index[some])), 1 << bit)
        # The first group of a language stands for all of them.
        lang = langs.dictionary_encode().indices.to_numpy()
        first = np.unique(lang, return_index=True)[1][lang]
        keys, (docs,) = _summed((first[owner // SHARES] * SHARES + owner % SHARES) * len(names) + index, docs)
        owner, index = np.divmod(keys, len(names))
        for least in range(1, min(min_docs, int(docs.max())) + 1):
            some = docs >= least
            yield _bags(owner[some], langs, sources, names.take(pa.array(index[some])), 0)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, groups, entries = [], {}, 0
        for batch in row_slices(batches, "text"):
            held.append(_slice_terms(batch, groups))
            entries += len(held[-1][1])
            if entries >= HELD_TERMS:
                yield from bags(held, groups)
                held, groups, entries = [], {}, 0
        if held:
            yield from bags(held, groups)

    return run


def _joined(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches put together until they hold ``BLOCK_ENTRIES`` entries."""
    held, entries = [], 0
    for batch in batches:
        held.append(batch)
        entries += len(batch.column("places").flatten())
        if entries >= BLOCK_ENTRIES:
            yield pa.concat_batches(held)
            held, entries = [], 0
    if held:
        yield pa.concat_batches(held)


def _add_vectors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of the sparse vectors of each language and source within some batches."""
    for batch in _joined(batches):
        lang, source = (batch.column(c).dictionary_encode() for c in ("lang", "source"))
        group = lang.indices.to_numpy().astype(np.int64) * len(source.dictionary) + source.indices.to_numpy()
        places, times = batch.column("places"), batch.column("times")
        lengths = pc.list_value_length(places).to_numpy()
        weights = np.repeat(batch.column("weight").to_numpy(), lengths)
        keys, (sums,) = _summed(np.repeat(group, lengths) << 31 | places.flatten().to_numpy(), times.flatten().to_numpy().astype(np.int64) * weights)
        at_lang, at_source = np.divmod(keys >> 31, max(len(source.dictionary), 1))
        yield pa.RecordBatch.from_arrays(
            [lang.dictionary.take(pa.array(at_lang)), source.dictionary.take(pa.array(at_source)), pa.array((keys & (2**31 - 1)).astype(np.int32)), pa.array(sums)],
            ["lang", "source", "place", "count"],
        )


def _fit(words: DataFrame, min_docs: int) -> CountVectorizerModel:
    """Fit on the rows that tell in how many documents a term is.  An empty word in ``min_docs`` rows of its own
    keeps the vocabulary from being empty, which a vectorizer refuses."""
    spark = words.sparkSession
    own = spark.range(min_docs).select(F.array(F.lit("")).alias("terms"))
    return CountVectorizer(inputCol="terms", outputCol="vector", minDF=min_docs, vocabSize=ALL_TERMS).fit(words.select("terms").unionByName(own))


def term_counts(docs: DataFrame, min_docs: int = 3, model_terms: int = MODEL_TERMS) -> DataFrame:
    """(lang, source, term, count) of the terms in at least ``min_docs``
    documents of their language.

    The texts are read once into rows of terms (see :func:`_term_bags`), kept by
    shares of the terms.  The rows become sparse vectors of exact counts, added up
    by language and source.  The vocabulary is spread over as many vectorizers as
    keep each near ``model_terms`` terms; each reads only the shares of its terms.
    """
    spark = docs.sparkSession
    folder = fresh_output_dir(spark, "terms")
    columns = "share int, weight long, lang string, source string, terms {}"
    dealt = docs.select("lang", "source", "text").mapInArrow(_term_bags(min_docs), columns.format("string")).hint("rebalance", F.col("share"))
    dealt.withColumn("terms", F.split("terms", " ")).write.partitionBy("share").parquet(folder)
    bags = spark.read.schema(columns.format("array<string>")).parquet(folder)
    in_share = bags.filter("share = 0 and weight = 0").select(F.explode("terms").alias("term")).distinct().count()
    parts = min(max(-(-in_share * SHARES // model_terms), 1), SHARES)
    counted = None
    for part in range(parts):
        some = bags.filter(F.col("share") % parts == part)
        model = _fit(some.filter("weight = 0"), min_docs)
        vector = F.unwrap_udt(F.col("vector"))
        sums = (
            model.transform(some.filter("weight > 0")).select("lang", "source", "weight", vector["indices"].alias("places"), vector["values"].alias("times"))
            .mapInArrow(_add_vectors, "lang string, source string, place int, count long")
            .groupBy("lang", "source", "place").agg(F.sum("count").alias("count"))
        )
        # The vocabulary goes from the saved model to the join, not through Python on the driver.
        saved = f"{fresh_output_dir(spark, 'vocabulary')}/{part}"
        model.save(saved)
        named = spark.read.parquet(f"{saved}/data").select(F.posexplode("vocabulary").alias("place", "term"))
        named = named.filter("term != ''").select("place", F.substring_index("term", _BETWEEN, -1).alias("term"))
        found = sums.join(named, "place").select("lang", "source", "term", "count")
        counted = found if counted is None else counted.unionByName(found)
    return counted


def _rate(count: Column, total: Column, terms: Column) -> Column:
    """A term's share of all occurrences, each term counted once more than it occurs: billionths, rounded down, plus one."""
    exact = F.call_function("div", (count.cast("decimal(20,0)") + 1) * F.lit(UNIT).cast("decimal(10,0)"), (total + terms).cast("decimal(20,0)"))
    return F.when(count < UNIT, F.call_function("div", (count.cast("long") + 1) * F.lit(UNIT), total + terms)).otherwise(exact) + 1


def _pair_sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums over one block of terms for every ordered pair of its sources.
    The row without a term has the rate of all terms that a source lacks."""
    for table, groups in whole_groups(batches, ["lang", "block"], min_rows=1):
        for a, b in zip(groups[:-1], groups[1:]):
            part = table.slice(a, b - a)
            sources = part.column("source").combine_chunks().dictionary_encode()
            terms = part.column("term").combine_chunks().dictionary_encode()
            names, at = sources.dictionary, sources.indices.to_numpy()
            present = terms.is_valid().to_numpy(zero_copy_only=False)
            rate = part.column("rate").to_numpy()
            base = np.zeros(len(names), np.int64)
            base[at[~present]] = rate[~present]
            rates = np.repeat(base[:, None], len(terms.dictionary), axis=1)
            rates[at[present], terms.indices.drop_null().to_numpy()] = rate[present]
            lang = part.column("lang")[0]
            for k, source in enumerate(names):
                gap = rates[k] - rates
                value = (gap * gap // rates).sum(axis=1)
                columns = [pa.repeat(lang, len(names)), pa.repeat(source, len(names)), names, pa.array(value)]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "item", "value"]).filter(pa.array(np.arange(len(names)) != k))


def source_divergence(docs: DataFrame, min_docs: int = 3, top_terms: int = TOP_TERMS, model_terms: int = MODEL_TERMS) -> DataFrame:
    """Compare the words of every source with those of the other sources of its
    language, and list the terms that set it apart from the whole language.

    ``docs`` needs text, lang and source; other columns are ignored.  Null
    counts as '' in each of them; an empty text has no terms; repeated rows
    count each time.  Terms are runs of ASCII letters and characters beyond
    ASCII, A-Z in lower case, kept if at least ``min_docs`` documents of the
    language have them.

    Returns lang, source, part, item, value and rank (from 1, greatest value
    first, equal values by item).  Part ``pair`` has a row for each other
    source: the sum of (p - q)^2 / q over all kept terms, p and q being a
    term's rates in both.  Part ``term`` has up to ``top_terms`` terms more
    frequent in the source than in its language.
    """
    checkpoint_root(docs.sparkSession)
    bound_batches(docs.sparkSession)
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counts = term_counts(docs, min_docs, model_terms).checkpoint()
    in_lang = counts.groupBy("lang", "term").agg(F.sum("count").alias("lang_count"))
    langs = in_lang.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("lang_count").alias("lang_total"))
    totals = counts.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    groups = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left").fillna(0, ["total", "terms", "lang_total"])
    sizes = groups.groupBy("lang").agg(F.ceil(F.count(F.lit(1)) * F.first("terms") / BLOCK_RATES).cast("int").alias("blocks"))
    groups = groups.join(sizes.withColumn("blocks", F.greatest("blocks", F.lit(1))), "lang").checkpoint()

    rated = counts.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", "blocks", "terms", "lang_total", _rate(F.col("count"), F.col("total"), F.col("terms")).alias("rate")
    ).checkpoint()
    lacking = F.when(F.col("terms") > 0, _rate(F.lit(0), F.col("total"), F.col("terms"))).otherwise(1)
    bases = groups.select("lang", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), "source", F.lit(None).cast("string").alias("term"), lacking.alias("rate"))
    pairs = (
        rated.select("lang", F.pmod(F.xxhash64("term"), "blocks").cast("int").alias("block"), "source", "term", "rate")
        .unionByName(bases)
        .repartition("lang", "block").sortWithinPartitions("lang", "block")
        .mapInArrow(_pair_sums, "lang string, source string, item string, value long")
        .groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    )
    usual = _rate(F.col("lang_count"), F.col("lang_total"), F.col("terms"))
    gap = F.col("rate") - F.col("usual")
    terms = (
        rated.join(in_lang, ["lang", "term"]).select("*", F.inline(F.array(F.struct(usual.alias("usual"))))).filter(gap > 0)
        .select("lang", "source", F.col("term").alias("item"), F.call_function("div", gap * gap, F.col("usual")).alias("value"))
    )
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = [
        part.withColumn("rank", F.row_number().over(order)).select("lang", "source", F.lit(name).alias("part"), "item", "value", "rank")
        for name, part in (("pair", pairs), ("term", terms))
    ]
    return ranked[0].unionByName(ranked[1].filter(F.col("rank") <= top_terms))
