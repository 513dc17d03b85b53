"""Corpus operators against plain recomputation. All texts are made up for the tests."""

import hashlib
import random
import re
import time
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tracelens.llm import (decontamination, html_text, jaccard_join, mixing, quality,
                           substring_dedup, toxicity, url_filter, warc)

SPLIT = re.compile(r"[^\x20\x09-\x0D]+")
DDL = "doc_id long, text string, lang string, source string, n_chars long"


def made_up_texts():
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(400)] + ["É x", "日本", "A#b"]

    def text(n):
        return " ".join(rng.choice(vocabulary) for _ in range(n))

    shared = text(30)
    texts = [None, "", " \n\t", "one", text(12), text(13), text(400) + "\n" + shared, shared + "  " + text(90)]
    base = text(200).split(" ")
    for i in range(25):
        near = list(base)
        for _ in range(i % 5):
            near[rng.randrange(200)] = rng.choice(vocabulary)
        texts.append(" ".join(near))
    texts += [texts[6], texts[6], texts[4], "ab " * 80, "x y\n" * 40, text(3000) + " " + shared]
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i % 7 == 0 else "en", None if i % 5 == 0 else f"s{i % 3}", None)
            for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows + [rows[9]], DDL).repartition(3).cache()


@pytest.mark.parametrize("first", [7, 2])
def test_repeated_passages(docs, first):
    seen, expected = {}, {}
    for doc_id, text in enumerate(made_up_texts()):
        found = SPLIT.findall(text or "")
        gone = set()
        for i in range(len(found) - 12):
            key = tuple(found[i:i + 13])
            if seen.setdefault(key, doc_id) < doc_id:
                gone.update(range(i, i + 13))
        expected[doc_id] = (len(found), len(gone), " ".join(w for i, w in enumerate(found) if i not in gone))
    rows = substring_dedup.remove_repeated_passages(docs, first=first).collect()
    assert len(rows) == docs.count()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in rows} == expected


@pytest.mark.parametrize("length,percent", [(3, 90), (5, 80), (3, 60)])
def test_similar_documents(docs, length, percent):
    sets = {}
    for doc_id, text in enumerate(made_up_texts()):
        found = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in SPLIT.findall(text or "")]
        n = min(length, len(found))
        sets[doc_id] = {tuple(found[i:i + n]) for i in range(len(found) - n + 1)} if n else set()
    root = {i: i for i in sets}
    for a, b in combinations(sets, 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((root[a], root[b]))
            root = {k: low if v == high else v for k, v in root.items()}
    rows = jaccard_join.link_documents(docs, length, percent).collect()
    assert len(rows) == docs.count()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {i: (len(sets[i]), root[i]) for i in sets}


def test_mix_is_near_targets_and_repeatable(spark):
    rng = random.Random(1)
    rows = [(i, "w " * rng.randrange(0, 300), None, rng.choice(["a", "a", "a", "b", "c", None]), None)
            for i in range(600)] + [(900, None, None, "empty", None)]
    table = spark.createDataFrame(rows, DDL)
    first, again = (mixing.mix_sources(t, shard_words=5000).collect() for t in (table, table.repartition(5)))
    assert sorted((r.doc_id, r.taken) for r in first) == sorted((r.doc_id, r.taken) for r in again)
    assert len(first) == len(rows) and all(0 <= r.taken <= 3 * r.size for r in first)
    taken, target = Counter(), {}
    for r in first:
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert sum(target.values()) == pytest.approx(sum(r.size for r in first))
    assert all(abs(taken[s] - target[s]) <= 64 for s in target)


def test_mix_copes_with_extra_columns_and_repeated_rows(spark):
    table = spark.createDataFrame([(i // 2, "w " * 40, "ab"[i % 4 // 2]) for i in range(80)],
                                  "doc_id long, text string, source string")
    names = ["words", "blocks", "quota", "shards", "of_source", "size", "source_size", "target", "parts", "taken"]
    clashing = table.withColumns({name: F.lit(name) for name in names})
    first, second = (mixing.mix_sources(t).select("doc_id", "size", "source_size", "target", "taken").collect()
                     for t in (table, clashing))
    assert len(first) == 80 and sorted(first) == sorted(second)
    assert mixing.mix_sources(clashing).select("words", "quota").distinct().collect() == [("words", "quota")]


def test_mixed_texts_hold_the_targets(spark):
    rng = random.Random(4)
    rows = [(i, " ".join(f"{i}.{k}" for k in range(rng.randrange(0, 300))) + "\n", None, "abbbbbbbbbbbcccc"[i % 16], None)
            for i in range(400)]
    mixed = corpus_pipeline.mix(spark, spark.createDataFrame(rows, DDL), "").collect()
    held, target, full = Counter(), {}, {row[0]: row[1] for row in rows}
    for r in mixed:
        assert r.text in full[r.doc_id] and len(r.text.split()) == r.n_words and r.n_chars == len(r.text)
        assert r.text.startswith(f"{r.doc_id}.{r.first_word}")
        held[r.source] += r.n_words
        target[r.source] = r.target
    assert all(abs(held[s] - target[s]) <= 64 for s in "abc")
    assert max(Counter((r.doc_id, r.first_word) for r in mixed).values()) > 1


def test_capped_targets_reshare_excess():
    assert mixing.capped_targets([10, 90], [1, 1]) == [30.0, 70.0]
    assert mixing.apportion([60, 30, 10], 10, [10, 10, 10]).tolist() == [6, 3, 1]


def test_text_counts(docs):
    for text in made_up_texts():
        found = SPLIT.findall(text or "")
        windows = [tuple(found[i:i + 3]) for i in range(len(found) - 2)]
        many = Counter(windows)
        again = {i + k for i, w in enumerate(windows) if many[w] > 1 for k in range(3)}
        lines = [line for line in (text or "").split("\n") if SPLIT.search(line)]
        assert quality.text_counts(text)[:5] == (
            len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(again))
    assert quality.judge_quality(docs).count() == docs.count()


def test_quality_limits_come_from_sketches(spark):
    """Made-up prose, a source whose texts are all full of symbols, and symbol junk alone in its source."""
    rng = random.Random(8)

    def prose(symbols):
        return " ".join(("#" if rng.random() < symbols else "") + f"w{rng.randrange(10**6)}" for _ in range(90))

    rows = [(i, prose(0), "en", "news", 0) for i in range(1300)]
    rows += [(1500 + i, prose(0.4), "en", "code", 0) for i in range(110)]
    rows += [(2000, prose(0.4), "en", "news", 0), (2001, prose(0.9), "xx", "lonely", 0), (2002, prose(0), None, None, 0),
             (2003, None, "en", "news", 0), (2004, "few words", "en", "code", 0)]
    table = spark.createDataFrame(rows + rows[:1], DDL)
    kept = {r.doc_id: r.kept for r in quality.judge_quality(table).collect()}
    assert [i for i, k in kept.items() if i < 2000 and not k] == []
    assert [kept[i] for i in range(2000, 2005)] == [False, False, True, False, False]

    counted = spark.createDataFrame([("a", None, float(i % 50)) for i in range(1000)], "lang string, source string, v double")
    measured = counted.withColumns({name: F.col("v") for name in quality.MEASURES})
    limits = quality.sketch_limits(quality.quantile_sketches(measured), 2.0, 0.9).collect()
    assert sorted((r.level, r.docs) for r in limits) == [(0, 1000), (1, 1000), (3, 1000)]
    assert all(r._word_length == pytest.approx(44 + 2 * (44 - 24), rel=0.06) for r in limits)


def test_benchmark_search(spark, docs):
    texts = made_up_texts()
    items = [(1, " ".join(texts[6].split()[5:40])), (2, "One"), (3, None), (4, "absent words here"), (10, texts[7][:90])]
    found = decontamination.find_benchmark(docs, spark.createDataFrame(items, "item_id long, text string"))
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

    def split(text):
        return word.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    for row in found.collect():
        own, hit, ids = split(texts[row.doc_id]), set(), set()
        for item_id, text in items:
            parts = split(text)
            n = min(10, len(parts))
            for start in range(len(parts) - n + 1 if n else 0):
                for i in range(len(own) - n + 1):
                    if own[i:i + n] == parts[start:start + n]:
                        hit.update(range(i, i + n))
                        ids.add(str(item_id))
        assert (row.n_words, row.n_hit, row.item_ids) == (len(own), len(hit), sorted(ids))


def test_url_verdicts(spark):
    cases = {"http://WWW.Example.com/en/1?x": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
             "https://a.example.com/en/": ("a.example.com", "/en/", "example.com/en/", "block"),
             "https://a.net/es/x#y": ("a.net", "/es/x", "net/es/", "block"), "https://a.com": ("a.com", "", None, "allow"),
             "a.com/x": ("", "", None, "allow"), None: ("", "", None, "allow"),
             "https://spam-farm.example.org/q": ("spam-farm.example.org", "/q", None, "block"),
             "http://x.com?u=http://b.net/es/": ("x.com", "", None, "allow")}
    pages = spark.createDataFrame([(u,) for u in cases], "url string")
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages).collect()} == cases


def test_long_urls_give_few_keys(spark):
    """A made-up url of 3000 host labels and 3000 path steps is judged by its last labels and first steps."""
    url = "http://" + "a." * 3000 + "net/es/" + "b/" * 3000
    pages = spark.createDataFrame([(url, "x"), (url, "x")], "url string, rule string")
    assert [(r.rule, r.verdict) for r in url_filter.judge_urls(pages).collect()] == [("net/es/", "block")] * 2
    host, path = url_filter.url_parts(F.col("url"))
    assert pages.select(F.size(url_filter.url_keys(host, path, 3, 2))).first()[0] == 6


def test_cascade_is_exact_with_tiny_filters(spark):
    spark.range(3000).select(F.concat(F.lit("k"), "id").alias("key")).createOrReplaceTempView("cascade_keys")
    universe = spark.table("cascade_keys")
    listed = universe.where("crc32(key) % 10 = 0")
    cascade = url_filter.BloomCascade(listed, universe, bits_per_key=4, hashes=2)
    assert len(cascade.levels) > 2
    assert universe.where(cascade.holds(F.col("key"))).exceptAll(listed).count() == 0
    assert universe.where(cascade.holds(F.col("key"))).count() == listed.count()


def test_main_text():
    page = ("<html><head><title>t</title></head><body><nav><a href='/'>Home</a></nav><div class=ad>Buy</div>"
            "<article><h1>Top &amp; more</h1><p>First\n <b>bold</b> text<br>next<script>var a='</p>'</script>"
            "<p>Last.</article><div class='comments'><p>nice</p></div><footer>(c)</footer></body></html>")
    assert html_text.main_text(page) == "Top & more\nFirst bold text\nnext\nLast."
    assert [html_text.main_text(x) for x in (None, "", "<p>", "plain", "<div class='x")] [:4] == ["", "", "", "plain"]


LONG = " ".join(["A sentence of the article that goes on for a while."] * 5)


@pytest.mark.parametrize("page,expected", [
    (f"<div class='has-sidebar'><div class=menu>Home</div><h1 class='entry-header'>Top</h1><p>{LONG}</p>"
     f"<h2 id='related-work'>Related</h2><p>{LONG}</p><div class=comments><p>nice</p></div></div>",
     ["Top", LONG, "Related", LONG]),
    (f"<div><p class=notice>Beware<p>{LONG}<ul><li class=share>Share<li>One</ul></div>", [LONG, "One"]),
    (f"<html><head><meta charset=utf-8><body><p>{LONG}</body></html>", [LONG]),
    (f"<div><p>{LONG}</p></div><article class=comment><p>nice</p></article>", [LONG])])
def test_main_text_survives_telling_names_and_missing_end_tags(page, expected):
    assert html_text.main_text(page).split("\n") == expected


@pytest.mark.parametrize("page,expected", [
    (f"<div>Home News Contact</div><div>We use cookies to make this site better.</div><div><h1>Top</h1><div>{LONG}</div>"
     f"<div>{LONG}</div><div>End.</div></div><div>Bob: I liked that</div><div>(c) Example, all rights reserved</div>",
     ["Top", LONG, LONG, "End."]),
    (f"<div>Home News Contact</div><div>We use cookies.</div><div>{LONG}</div><div>Short.</div><div>{LONG}</div>"
     "<div>Bob: I liked that</div><div>(c) Example</div>", [LONG, "Short.", LONG]),
    (f"<table><tr><td colspan=2>Example Site<tr><td>Home<br>News<td><h1>Top</h1>{LONG}<br>{LONG}<br>End."
     "<tr><td colspan=2>(c) Example. All rights reserved</table>", ["Top", LONG, LONG, "End."]),
    (f"<p>Hello.</p><p>{LONG}</p><p>{LONG * 90}</p><p>End.</p>", ["Hello.", LONG, LONG * 90, "End."])])
def test_main_text_of_pages_from_plain_elements(page, expected):
    assert html_text.main_text(page).split("\n") == expected


def test_text_lies_between_surge_and_dive():
    assert html_text.surge_and_dive([5, 9, 0, 200, 180, 4, 0, 250, 90, 3, 8, 2]) == (3, 8)
    assert html_text.surge_and_dive([70]) == (0, 0)
    assert html_text.surge_and_dive([0, 0]) == html_text.surge_and_dive([]) == (0, -1)


def test_article_tags_weigh_but_do_not_decide():
    """Two elements call themselves articles; the distribution of text tells the story from the teaser."""
    teaser = "<article><p>More news.</p><p>Read on.</p></article>"
    page = f"<p>Welcome.</p><article><h1>Top</h1><p>{LONG}</p><p>End.</p></article>{teaser}<p>Bye.</p>"
    assert html_text.main_text(page).split("\n") == ["Top", LONG, "End."]


@pytest.mark.parametrize("piece", ["<a x ", "<a x='\" ", "<p class=", "<!x ", "<table><td>", "<div class=ad>x"])
def test_broken_markup_takes_linear_time(piece):
    """Made-up pages of unclosed markup; quadratic work would take many minutes."""
    start = time.monotonic()
    html_text.main_text(f"<p>{LONG}</p>" + piece * 80_000)
    assert time.monotonic() - start < 30


def test_archives_round_trip(spark, tmp_path):
    big = "é\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n" * 60
    rows = [(1, "http://a", big), (2, "http://b\r\nX: y", big), (3, None, "small"), (4, "u", "small"), (5, "u", None), (6, "u", big + "\r\n\r\n")]
    path = str(tmp_path / "warc")
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), path)
    got = {int(r.record_id.split(":")[3]): r for r in warc.assemble_captures(warc.read_records(spark, path)).collect()}
    assert len(got) == 6 and all(r.request and r.metadata for r in got.values())
    for page_id, _, html in rows:
        response, payload = got[page_id].response, (html or "").encode()
        assert response.record_type == ("revisit" if page_id == 1 else "response")
        assert (response.payload_bytes, response.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert page_id == 1 or bytes(response.payload) == payload
    assert got[1].response.refers_to == got[2].record_id


def test_archives_keep_every_record_whatever_ends_a_payload(spark, tmp_path):
    ends = ["", "\r\n", "\r\n" * 2, "\r\n" * 3, "\r", "\n", "\r\n\r", "\n\r\n"]
    rows = [(i, "u", f"page {i}{end}") for i, end in enumerate(ends * 2)] + [(99, "u", "\r\n")]
    path = str(tmp_path / "warc")
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(2), path)
    got = {int(r.record_id.split(":")[3]): r for r in warc.assemble_captures(warc.read_records(spark, path)).collect()}
    assert all(got[i].request and got[i].metadata for i, _, _ in rows)
    assert {i: bytes(r.response.payload).decode() for i, r in got.items()} == {i: html for i, _, html in rows}


def test_damaged_payloads_are_noticed():
    # A record made up for the test, with one letter of its payload changed.
    digest = hashlib.sha1(b"page").hexdigest().encode()
    head = b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <a>\r\nWARC-Payload-Digest: sha1:" + digest
    http = b"HTTP/1.1 200 OK\r\nContent-Length: 4\r\n\r\n"
    assert warc._parsed(head, http + b"page")["payload_bytes"] == 4
    for payload in (b"page ", b"pave"):
        with pytest.raises(ValueError, match="damaged"):
            warc._parsed(head, http + payload)


@pytest.mark.parametrize("endings", [1, 5000])
def test_toxicity_on_held_out_rows(spark, endings):
    """Made-up insults are found as whole words and by a stem whose forms hardly recur."""
    rng = random.Random(2)
    rows, labels = [(9999, None)], []
    for i in range(600):
        toxic = i % 4 == 0
        text = [f"w{rng.randrange(60)}" for _ in range(60)]
        for k in range(5 if toxic else 0):
            text[rng.randrange(60)] = f"insult{rng.randrange(4 * endings)}"
        rows.append((i, " ".join(text)))
        labels.append((i, int(toxic)))
    scored = toxicity.score_toxicity(spark.createDataFrame(rows, "doc_id long, text string"),
                                     spark.createDataFrame(labels, "doc_id long, toxic int"), F.col("doc_id") % 5 != 0)
    held = [r for r in scored.collect() if r.doc_id % 5 == 0 and r.doc_id < 600]
    assert sum(r.predicted == int(r.doc_id % 4 == 0) for r in held) >= 0.95 * len(held)
