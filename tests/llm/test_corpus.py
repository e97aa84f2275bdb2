"""Corpus operators against plain versions, on small made-up rows with nulls, empty texts and repeats."""

import os
import random
import re

import pytest
from pyspark.sql import functions as F

from cratedig.llm import byte_pairs, chat, decontamination, near_duplicates, page_text, quality, repeated_spans, stages, token_files, toxicity, url_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def texts(seed=1, n=60):
    """Made-up documents: nonsense words, near copies, exact copies, shared passages."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choice("abdeilnorst") for _ in range(rng.randint(2, 7))) for _ in range(400)]
    made = [" ".join(rng.choices(vocabulary, k=rng.randint(25, 120))) for _ in range(n)]
    for i in range(0, n - 3, 6):
        words = made[i].split()
        words[rng.randrange(len(words))] = "altered"
        made[i + 1] = " ".join(words)
        made[i + 2] = made[i]
        made[i + 3] += "\n" + made[i][:90]
    return [*enumerate(made, 10), (1, None), (2, ""), (3, " \n"), (4, "two words"), (5, "two words"), (None, "no id é")]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", "s", "clash") for i, t in texts()]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, signature string")


def test_near_duplicates_match_all_pairs(docs):
    sets = {}
    for i, text in texts():
        words = WORD.findall((text or "").lower())
        shingles = {tuple(words[k : k + 3]) for k in range(len(words) - 2)} if len(words) > 2 else {tuple(words)} - {()}
        if i is not None:
            sets[i] = shingles
    label = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((label[a], label[b]))
                label = {i: low if x == high else x for i, x in label.items()}
    found = near_duplicates.near_duplicates(docs, 3, 0.85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found if r.doc_id is not None} == {i: (len(s), label[i]) for i, s in sets.items()}
    assert [r.kept for r in found if r.doc_id is None] == [True]


@pytest.mark.parametrize("crowded", [0, 3, repeated_spans.CROWDED])
def test_repeated_spans_match_a_plain_search(docs, monkeypatch, crowded):
    monkeypatch.setattr(repeated_spans, "CROWDED", crowded)
    seen, expected = {}, {}
    for i, text in sorted((i, (t or "").encode()) for i, t in texts() if i is not None):
        gone = bytearray(len(text))
        for k in range(len(text) - 49):
            if seen.setdefault(text[k : k + 50], i) < i:
                gone[k : k + 50] = b"\1" * 50
        expected[i] = bytes(c for c, g in zip(text, gone) if not g)
    found = {r.doc_id: bytes(r.kept) for r in repeated_spans.remove_repeated_spans(docs).collect()}
    assert found.pop(None) == "no id é".encode()
    assert found == expected


def test_byte_pairs_and_token_files_match_the_libraries(spark, docs, scratch):
    folder = os.environ["TOKENIZER_DIR"]
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    tokenizer.encode_special_tokens = True
    odd = [(100, "x's're 'll  's\n\n a"), (101, "é" * 900 + " " * 700 + "aaaa" * 300), (102, "<|endoftext|> １２ ½")]
    rows = docs.select("doc_id", "text").unionByName(spark.createDataFrame(odd, "doc_id long, text string"))
    expected = {i: tokenizer.encode(t or "", add_special_tokens=False).ids for i, t in [*texts(), *odd]}
    for row in byte_pairs.encode_documents(rows, f"{folder}/byte_bpe_50k.tiktoken").collect():
        assert row.ids == expected[row.doc_id]
        assert bytes(row.decoded).decode() == (dict([*texts(), *odd])[row.doc_id] or "")
    token_files.write_token_files(rows, f"{folder}/byte_bpe_50k.json", f"{scratch}/tokens", shards=3)
    start = 0
    for row in sorted(token_files.read_token_files(spark, f"{scratch}/tokens").collect(), key=lambda r: r.start):
        ids = [*expected[row.doc_id], 0]
        assert (row.start, row.n_tokens, bytes(row.ids)) == (start, len(ids), b"".join(i.to_bytes(4, "little") for i in ids))
        start += len(ids)


def test_quality_counts_and_rules(spark):
    clean, junk = "one two three four five six seven. " * 1, "a### b*** "
    rng = random.Random(2)
    rows = [(i, " ".join(rng.choices(clean.split(), k=40)), None, "s") for i in range(30)]
    rows += [(100, " ".join(f"w{k}###" for k in range(40)), None, "s"), (101, junk + "\n" + junk, None, "s"), (102, None, None, None)]
    found = {r.doc_id: r for r in quality.quality_decisions(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert all(found[i].kept for i in range(30))
    assert not found[100].kept and not found[100].base_failed
    assert tuple(found[101])[1:] == (4, 16, 12, 1, 0, True, False)
    assert found[102].base_failed and found[102].n_words == 0


def test_a_bad_or_tiny_source_does_not_set_its_own_standard(spark):
    def text(i, mark=""):
        return " ".join(f"word{i}x{k}{mark}" for k in range(40))

    # Made-up junk: every word ends in symbols.
    rows = [(i, text(i), "en", "good") for i in range(200)]
    rows += [(1000 + i, text(i, "##" if i % 5 < 2 else ""), "en", "bad") for i in range(50)]
    rows += [(2000, text(0, "##"), "en", "tiny"), (2001, text(1, "##"), None, None), (2002, text(2), "fr", "tiny")]
    found = quality.quality_decisions(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()
    assert {r.doc_id for r in found if not r.kept} == {i for i, t, *_ in rows if "#" in t}


def test_toxicity_learns_words_and_sees_through_disguise(spark):
    rng = random.Random(3)
    plain = ["river", "table", "window", "green", "paper", "music"]
    rows = [(i, " ".join(rng.choices(plain, k=20)) + (" grumble" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(200)]
    made = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.learn(made.drop("toxic"), made.select("doc_id", "toxic"))
    # "grumble" stands for an insult; the third text writes it with a Cyrillic letter.
    cases = spark.createDataFrame([(1, "river grumble green"), (2, "GRUM8LE grumbl3"), (3, "grumblе"), (4, "river green"), (5, None)], "n int, text string")
    found = {r.n: r.score for r in cases.select("n", toxicity.toxicity("text", model).alias("score")).collect()}
    assert min(found[1], found[2], found[3]) > 0.5 > max(found[4], found[5])


def test_leaks_are_found_and_clean_documents_left(spark, docs):
    items = [(1, texts(9)[0][1][:200]), (2, texts(9)[4][1][:150]), (3, None), (4, " ")]
    leaked = [(900, texts()[20][1] + " " + items[0][1] + " end"), (901, items[1][1])]
    rows = docs.select("doc_id", "text").unionByName(spark.createDataFrame(leaked, "doc_id long, text string"))
    found = decontamination.leaked_passages(rows, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(900, 1), (901, 2)}


def test_widespread_and_short_leaks_are_found(spark):
    rng = random.Random(8)
    words = ["".join(rng.choices("abdeilnorst", k=6)) for _ in range(300)]
    # Made-up items: two of full length, of which one is in a third of the documents, and one of four words.
    items = [(1, " ".join(words[:20])), (2, " ".join(words[20:45])), (3, " ".join(words[50:54]))]
    rows = []
    for i in range(240):
        around = rng.choices(words[60:], k=60)
        held = items[0][1] if i % 3 == 0 else items[2][1] if i % 3 == 1 else " ".join(words[53:49:-1])
        rows.append((i, " ".join([*around[:25], held, *around[25:]])))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = decontamination.leaked_passages(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(i, 1 if i % 3 == 0 else 3) for i in range(240) if i % 3 < 2}


def test_chats_read_back(spark):
    # Made-up turns that hold the template's own marks.
    said = [("user", "\\### a: </turn> \\h"), ("assistant", "</turn>\\\\e"), ("user", None), ("assistant", "ok"), ("user", "bye")]
    turns = spark.createDataFrame([(1, i, r, t) for i, (r, t) in enumerate(said)] + [(2, 0, "user", "x")], "conv_id long, turn int, role string, text string")
    examples = chat.format_chats(turns)
    assert examples.count() == 4
    found = {r.conv_id: r for r in chat.read_chats(examples).collect()}
    assert [(t.role, t.text) for t in found[1].turns] == [(r, t or "") for r, t in said]
    assert found[1].replies == ["</turn>\\\\e", "ok"] and found[2].replies == []


def test_the_longest_url_rule_wins(spark):
    rules = spark.createDataFrame([("net", "/", "block"), ("b.net", "/x/", "allow")], "host string, path string, verdict string")
    urls = [(1, "http://a.B.net/x/1?q"), (2, "https://b.net/y"), (3, "http://ab.net/x/"), (4, None), (5, "b.net/x/"), (6, "http://c.org/")]
    found = {r.page_id: (r.rule, r.verdict) for r in url_rules.judge_urls(spark.createDataFrame(urls, "page_id long, url string"), rules, 3).collect()}
    none = (None, "allow")
    assert found == {1: ("b.net/x/", "allow"), 2: ("net/", "block"), 3: ("net/", "block"), 4: none, 5: none, 6: none}


def test_page_text_is_the_article(spark):
    page = '<nav><a>menu</a></nav><div class="ad">buy</div><article><h1>T&amp;x</h1><p>one <b>t</b>wo<br>three<div class="comments">me</div></article><footer>f'
    rows = spark.createDataFrame([(1, "http://a/1", page), (2, "http://a/2", None), (3, None, "<p>only")], "page_id long, url string, html string")
    found = {r.page_id: r.text for r in page_text.main_texts(rows).collect()}
    assert found == {1: "T&x one two three", 2: "", 3: "only"}


def test_pages_without_an_article_element_keep_their_text(spark):
    rows = [(1, "http://a/1", "<article><p>marked</article><p>beside"), (2, "http://a/2", "<div><p>plain</div>"), (3, None, "<main>m</main>"), (4, None, "<p>free")]
    found = {r.page_id: r.text for r in page_text.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {1: "marked", 2: "plain", 3: "m", 4: "free"}


def test_what_repeats_on_a_host_is_not_main_text(spark):
    page = "<div>Home</div><div><p>story {0}<p>more {0}</div><p>All rights kept"
    rows = [(i, f"http://a/{i}", page.format(i)) for i in range(4)] + [(9, "http://a/9", "<div>alone"), (10, "http://b/", page.format(10))]
    rows.append((11, "http://a/copy", page.format(1)))
    found = {r.page_id: r.text for r in page_text.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    whole = {9: "alone", 10: "Home story 10 more 10 All rights kept", 11: "story 1 more 1"}
    assert found == {i: f"story {i} more {i}" for i in range(4)} | whole


def test_wrappers_find_the_article_among_plain_boxes(spark):
    rng = random.Random(5)

    def said(n):
        return " ".join("".join(rng.choices("aeinorst", k=6)) for _ in range(n))

    rows, expected = [], {}
    for i in range(60):
        # Made-up pages whose menu, advert and footer differ from page to page, and that name nothing.
        title, parts = said(5), [said(rng.randint(5, 40)) for _ in range(rng.randint(1, 6))]
        menu = "".join(f"<li><a>{said(1)}</a>" for _ in range(rng.randint(2, 6)))
        advert = f"<div>{said(6)}</div>" * (i % 3 > 0)
        inside = "".join(f"<p>{x}</p>" if k % 4 else f"<p>{x}<ul><li>{said(0)}</ul>" for k, x in enumerate(parts))
        rows.append((i, f"http://a/{i}", f"<div><ul>{menu}</ul></div>{advert}<div><h1>{title}</h1>{inside}</div><div>{said(8)}</div>"))
        expected[i] = " ".join([title, *parts])
    deep = "<div>" * 3000 + "inside"
    rows += [(100, "http://deep/", deep), (101, "http://long/", "<p>word" * 50_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("host", F.lit("clash")).withColumn("wrapper", F.lit(1))
    found = {r.page_id: r.text for r in page_text.main_texts(pages.repartition(5)).collect()}
    assert found == expected | {100: "inside", 101: " ".join(["word"] * 50_000)}


def test_an_exception_phrase_counts_across_punctuation(spark):
    model = toxicity.ToxicityModel({" bad ": 3.0}, frozenset([" bad apple "]), (-2.0, 3.0, 1.0))
    cases = spark.createDataFrame([(1, "a bad apple"), (2, "a bad,\n apple"), (3, "a bad pear")], "n int, text string")
    found = {r.n: r.score for r in cases.select("n", toxicity.toxicity("text", model).alias("score")).collect()}
    assert found[1] == found[2] < 0.5 < found[3]


def test_stages_keep_clean_documents_with_all_columns(spark):
    rng = random.Random(11)
    words = ["".join(rng.choices("abdeilnorst", k=6)) for _ in range(900)]

    def said(n):
        return " ".join(rng.choices(words, k=n))

    # Made-up documents: clean ones, a near copy, a shared passage, a benchmark item, junk, and a repeated doc_id.
    shared, item, clean = said(60), said(25), [said(80) for _ in range(40)]
    rows = [(i, text) for i, text in enumerate(clean)]
    rows += [(100, clean[3] + " more"), (101, f"{said(50)} {shared}"), (102, f"{said(50)} {shared}"), (103, f"{said(40)} {item} {said(40)}"), (104, "a# " * 9)]
    rows += [(39, said(70)), (None, said(70))]
    columns = "doc_id long, text string, lang string, source string, n_chars long, text_key string, kept string, hits string, row string"
    docs = spark.createDataFrame([(i, t, "en", f"of {i} {t[:9]}", len(t), "a", "b", "c", "d") for i, t in rows], columns)

    def after(stage):
        assert stage.columns == docs.columns
        found = stage.collect()
        assert all(r.n_chars == len(r.text) and (r.text_key, r.kept, r.hits, r.row) == ("a", "b", "c", "d") for r in found)
        return {(r.doc_id, r.source): r.text for r in found}

    whole = {(i, f"of {i} {t[:9]}"): t for i, t in rows}

    def without(*gone):
        return {key: t for key, t in whole.items() if key[0] not in gone}

    assert after(stages.good_documents(docs)) == without(104)
    assert after(stages.distinct_documents(docs)) == without(100)
    benchmark = spark.createDataFrame([(1, item), (2, None)], "item_id long, text string")
    assert after(stages.clean_documents(docs, benchmark)) == without(103)
    cut = after(stages.without_repeated_spans(docs))
    changed = {key[0] for key in whole if cut.get(key) != whole[key]}
    assert changed == {100, 102} and len([key for key in cut if key[0] == 39]) == 2
    assert [shared in t for (i, _), t in cut.items() if i in (101, 102)] in ([True, False], [False, True])


def test_empty_tables_stay_empty(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    assert near_duplicates.near_duplicates(empty).count() == 0
    assert repeated_spans.remove_repeated_spans(empty).count() == 0
    assert quality.quality_decisions(empty).count() == 0
    assert page_text.main_texts(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
