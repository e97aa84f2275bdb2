"""Spelling variants, the exact similarity join and the source comparison
against plain versions, on made-up rows with nulls, empty texts, ties and repeats."""

import collections
import random
import re

import pytest

from cratedig.llm.divergence import source_divergence
from cratedig.llm.similarity_join import similar_documents
from cratedig.llm.spelling import spelling_variants

SMALL = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def made_texts(seed=3):
    """Nonsense texts: some alone, some in chains of altered copies, one group of many copies."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choice("abdeilnorstÉüø") for _ in range(rng.randint(2, 9))) for _ in range(300)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(1, 90))) for _ in range(40)]
    for start in range(4):
        words = rng.choices(vocabulary, k=70)
        for _ in range(25):
            words[rng.randrange(70)] = rng.choice(vocabulary)
            texts.append(" ".join(words).replace("a", "A") if rng.random() < 0.3 else " ".join(words))
    common = rng.choices(vocabulary, k=60)
    texts += [" ".join(common[:k] + ["other"] + common[k:]) for k in range(60)]
    return texts + [texts[0], texts[0], None, "", " \n\t", "two words", "Two  words", "1 2 3 ?"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, ("en", "de", None)[i % 3], ("x", "y", "", None, "z")[i % 5], 1, "clash") for i, t in enumerate(made_texts(), 5)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, region int, term string").repartition(5)


def groups_of_similar(texts, words, percent):
    sets = {}
    for i, text in texts:
        found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(SMALL))
        sets[i] = {tuple(found[k : k + words]) for k in range(len(found) - words + 1)} or {tuple(found)} - {()}
    label = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((label[a], label[b]))
                label = {i: low if x == high else x for i, x in label.items()}
    return {i: (len(s), label[i]) for i, s in sets.items()}


@pytest.mark.parametrize("region_shingles", [2_000_000, 1500, 100])
@pytest.mark.parametrize("words, similarity", [(3, 0.9), (5, 0.8)])
def test_similar_documents_match_all_pairs(docs, words, similarity, region_shingles):
    found = similar_documents(docs, words, similarity, region_shingles)
    expected = groups_of_similar(enumerate(made_texts(), 5), words, round(100 * similarity))
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()} == expected


def test_similar_documents_with_missing_and_repeated_ids(spark):
    long = " ".join(f"w{k}" for k in range(50))
    rows = [(1, "a b c d"), (7, "a b c d"), (7, "e f g h"), (7, "i j k l"), (8, "i j k l"), (None, "a b c d"), (9, long), (10, long + " end")]
    found = similar_documents(spark.createDataFrame(rows, "doc_id long, text string"), 3, 0.9).collect()
    assert sorted((r.doc_id or 0, r.component_id) for r in found) == [(0, None), (1, 1), (7, 1), (7, 1), (7, 1), (8, 1), (9, 9), (10, 9)]


def test_comparisons_of_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    assert similar_documents(empty).count() == spelling_variants(empty).count() == source_divergence(empty).count() == 0


def variants(texts, least, usual):
    counts = collections.Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").translate(SMALL)) if len(w) >= least)
    counts = {w: n for w, n in counts.items() if n >= 2}

    def one_apart(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        a, b = sorted((a, b), key=len)
        return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))

    near = {w: [x for x in counts if one_apart(w, x)] for w in counts}
    best = {w: min(found, key=lambda x: (-counts[x], x)) for w, found in near.items() if found}
    form = {w: x for w, x in best.items() if counts[x] >= usual * counts[w]}
    root = {w: w for w in counts}
    for w in root:
        while root[w] in form:
            root[w] = form[root[w]]
    return {(w, form.get(w), root[w], n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


@pytest.mark.parametrize("sizes", [{}, {"block_words": 3, "other_words": 10}])
def test_spelling_variants_match_all_pairs(spark, sizes):
    """Made-up words with misspelt forms; some forms have usual forms themselves."""
    rng = random.Random(5)
    texts = [None, "", "x" * 30_000, "x" * 30_000 + " " + "x" * 29_999, "x" * 29_999]
    for _ in range(40):
        word = "".join(rng.choice("aeinorstÉß") for _ in range(rng.randint(4, 9)))
        for times in (27, 9, 3, 2):
            texts += [word.upper().lower() if times == 3 else word] * times
            at = rng.randrange(len(word))
            word = word[:at] + rng.choice(["", "e", "éa"]) + word[at + rng.randint(0, 1) :]
    docs = spark.createDataFrame([(t, 1, 2) for t in texts], "text string, n int, word int").repartition(4)
    found = spelling_variants(docs, min_length=4, usual=3, **sizes)
    assert {tuple(r) for r in found.collect()} == variants(texts, 4, 3)
    assert found.filter("root != word and root != form").count() > 0


def compared(rows, top):
    held, counts = collections.defaultdict(collections.Counter), collections.defaultdict(collections.Counter)
    for text, lang, source in rows:
        terms = [t.translate(SMALL) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        held[lang or ""].update(set(terms))
        counts[lang or "", source or ""].update(terms)
    found = set()
    for lang, documents in held.items():
        kept = sorted(t for t, n in documents.items() if n >= 3)
        groups = {g[1]: c for g, c in counts.items() if g[0] == lang}

        def rates(count):
            total = sum(count[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (count[t] + 1) // total for t in kept}

        usual = rates(sum(groups.values(), collections.Counter()))
        rate = {source: rates(c) for source, c in groups.items()}
        for a in groups:
            pairs = [(-sum((rate[a][t] - rate[b][t]) ** 2 // rate[b][t] for t in kept), b) for b in groups if a != b]
            terms = [(-((rate[a][t] - usual[t]) ** 2 // usual[t]), t) for t in kept if groups[a][t] and rate[a][t] > usual[t]]
            for part, values in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                found |= {(lang, a, part, item, -value, rank) for rank, (value, item) in enumerate(values, 1)}
    return found


@pytest.mark.parametrize("model_terms", [4_000_000, 100])
def test_source_divergence_matches_plain_counts(docs, model_terms):
    rows = [(r.text, r.lang, r.source) for r in docs.collect()]
    found = source_divergence(docs, top_terms=7, model_terms=model_terms)
    assert {tuple(r) for r in found.collect()} == compared(rows, 7)


def test_source_divergence_reads_texts_once_for_all_vocabularies(spark):
    """Made-up texts of 400 words, spread over several vocabularies."""
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            if "text" in batch.schema.names:
                read.add(batch.num_rows)
            yield batch

    words = ["".join(chr(97 + k // 26**p % 26) for p in range(3)) for k in range(400)]
    docs = spark.createDataFrame([(" ".join(words), "en", "xy"[i % 2]) for i in range(8)], "text string, lang string, source string")
    docs = docs.mapInArrow(counted, docs.schema)
    assert source_divergence(docs, model_terms=100).filter("part = 'pair'").count() == 2
    # Once for the terms, once for the groups of language and source.
    assert read.value == 2 * 8


def test_source_divergence_without_kept_terms(spark):
    docs = spark.createDataFrame([("a b", None, "x"), (None, None, None)], "text string, lang string, source string")
    assert {tuple(r) for r in source_divergence(docs).collect()} == {("", "", "pair", "x", 0, 1), ("", "x", "pair", "", 0, 1)}
