"""Corpus operators against plain-Python versions of their definitions, on small invented texts."""

from __future__ import annotations

import hashlib
import random
import re
import textwrap
from collections import Counter, defaultdict

import pandas as pd
import pytest
import xxhash

from meterline.llm import components, contamination, licences, line_rules, mixing, passages, simhash, site_spread, url_rules

SCHEMA = "doc_id long, text string, source string, n_words string, doc string"
WORD = r"[^\x20\x09-\x0D]+"


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Invented word salad: null, blank and very long texts, copies, shared passages and odd characters."""
    rng = random.Random(5)
    words = ["the", "Of", "tree", "É", "naïve", "x\u00a0y", "#1", "a|b", "end.", "\u2028", "K", "KEY-word", "ß", "<b>"]
    words += [f"w{i}" for i in range(40)]
    make = lambda n: rng.choice([" ", "\t", "  "]).join(rng.choice(words) + rng.choice(["", "", "", "\n"]) for _ in range(n))
    passage = make(70)
    found = [None, "", " \n\t ", "one", "two words", "three little words", make(20_000)]
    for _ in range(40):
        found.append(make(rng.randrange(1, 200)))
        found.append(found[-1])
        found.append(make(rng.randrange(0, 60)) + " " + passage + " " + make(rng.randrange(0, 60)))
    return found


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Columns besides id, text and source have names that the operators use themselves."""
    rows = [(i, text, f"site{i % 12}" if i % 13 else None, "other", "other") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture()
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df) -> dict:
    rows = df.collect()
    found = {row["doc_id"]: row for row in rows}
    assert len(found) == len(rows)
    return found


def test_line_rules_count_like_the_definition(docs, texts, nothing):
    rows = by_id(line_rules.clean_lines(docs))
    assert set(rows) == set(range(len(texts)))
    for i, text in enumerate(texts):
        text, row = text or "", rows[i]
        words = re.findall(WORD, text)
        triples = list(zip(words, words[1:], words[2:]))
        often = Counter(triples)
        repeated = {at + k for at, t in enumerate(triples) if often[t] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if re.search(WORD, x)]
        assert row["n_words"] == len(words)
        assert row["word_chars"] == sum(map(len, words))
        assert row["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text))
        assert row["n_dup_lines"] == len(lines) - len(set(lines))
        assert row["n_repeat_words"] == len(repeated)
        assert row["base_failed"] == (len(words) < 50 or 2 * len(repeated) > len(words))
        assert not (row["base_failed"] and row["kept"])
    assert line_rules.clean_lines(nothing).count() == 0


def test_line_rules_drop_bad_lines_and_documents_made_of_them(spark):
    prose = "\n".join("Here " + " ".join(f"word{9 * i + k}" for k in range(9)) + "." for i in range(9))
    menu = "Home | News | Sport | Weather | About us | Contact"
    rows = by_id(line_rules.clean_lines(spark.createDataFrame(
        [(1, prose + "\n" + menu), (2, "\n".join([prose.split("\n")[0]] + [f"{menu} {i} | {i + 1} | more" for i in range(9)]))],
        "doc_id long, text string")))
    assert rows[1]["kept"] and rows[1]["clean_text"] == prose
    assert not rows[2]["kept"]


def test_repeated_passages_match_brute_force(docs, texts, nothing):
    size, words = 50, [re.findall(WORD, text or "") for text in texts]
    first = {}
    for i, found in enumerate(words):
        for at in range(len(found) - size + 1):
            first.setdefault(tuple(found[at:at + size]), i)
    rows = by_id(passages.remove_repeated_passages(docs, size))
    removed = 0
    for i, found in enumerate(words):
        cut = {at + k for at in range(len(found) - size + 1) if first[tuple(found[at:at + size])] < i for k in range(size)}
        assert (rows[i]["n_words"], rows[i]["n_removed"]) == (len(found), len(cut))
        assert rows[i]["kept_text"] == " ".join(w for at, w in enumerate(found) if at not in cut)
        removed += len(cut)
    assert removed > 1000
    assert passages.remove_repeated_passages(nothing).count() == 0


def test_short_texts_are_hashed_together_and_share_no_window(monkeypatch):
    texts = pd.Series(["a b c d", None, "d", "", "b c d e f", "a b"])
    hashed = []
    monkeypatch.setattr(passages, "word_hashes", lambda words, plain=passages.word_hashes: hashed.append(words) or plain(words))

    def windows():
        return [(text, place, anchor) for _, *found in passages._windows(texts, 3)
                for text, _, place, anchor in zip(*(column.tolist() for column in found))]

    together = windows()
    assert len(hashed) == 1
    assert [(text, place) for text, place, _ in together] == [(0, 0), (0, 1), (4, 0), (4, 1), (4, 2)]
    monkeypatch.setattr(passages, "WORDS_AT_ONCE", 1)
    assert windows() == together


def test_contamination_matches_brute_force(spark, docs, texts, nothing):
    split = lambda text: [w for w in re.split(r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    rng = random.Random(3)
    items = [(None, "of tree"), (2, None), (3, "?!"), (4, "three LITTLE words"), (5, "never occurs anywhere in these texts at all, not once")]
    for i in range(10, 30):
        found = split(rng.choice([t for t in texts if t and len(t) > 300]))
        at = rng.randrange(len(found) - 14)
        items.append((i, " ".join(found[at:at + rng.choice([10, 12, 14])])))
    windows = defaultdict(set)
    for item, text in items:
        found = split(text)
        for at in range(max(1, len(found) - 9) if found else 0):
            windows[tuple(found[at:at + 10])].add(item)
    table = spark.createDataFrame(items, "item_id long, text string")
    rows = by_id(contamination.find_contamination(docs, table))
    for i, text in enumerate(texts):
        found, hit, owners = split(text), set(), set()
        for at in range(len(found)):
            for size in {len(w) for w in windows}:
                if at + size <= len(found) and (window := tuple(found[at:at + size])) in windows:
                    hit |= set(range(at, at + size))
                    owners |= windows[window]
        assert (rows[i]["n_terms"], rows[i]["n_hit"]) == (len(found), len(hit)), i
        assert rows[i]["items"] == sorted(str(x) for x in owners if x is not None)
        assert rows[i]["n_words"] == "other"
    assert contamination.find_contamination(nothing, table).count() == 0
    assert sum(r["n_hit"] for r in by_id(contamination.find_contamination(docs, table.limit(0))).values()) == 0


def test_proximity_matches_allow_for_inserted_words(spark):
    docs = spark.createDataFrame([(1, "alpha beta gamma"), (2, "alpha so beta gamma"), (3, "beta alpha")], "doc_id long, text string")
    windows = contamination.item_windows(spark.createDataFrame([(1, "alpha beta gamma")], "item_id long, text string"))
    assert {r["doc_id"] for r in contamination.find_windows(docs, windows).collect()} == {1}
    assert {r["doc_id"] for r in contamination.find_windows(docs, windows, slop=1).collect()} >= {1, 2}


def test_items_with_an_inserted_word_are_near(spark):
    words = [f"word{i}" for i in range(10)]
    texts = [words, words[:4] + ["so"] + words[4:], words[:4] + ["so", "very"] + words[4:], words[:1] + ["x"] * 8 + words[9:], words[:9]]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    items = spark.createDataFrame([(7, " ".join(words))], "item_id long, text string")
    found = by_id(contamination.find_contamination(docs, items, slop=1))
    assert [found[i]["near_items"] for i in range(5)] == [["7"], ["7"], [], [], []]
    assert [found[i]["n_hit"] for i in range(5)] == [10, 0, 0, 0, 0]


def plain_simhash(text: str | None) -> int:
    words = re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def grouped(values: list[int], radius: int) -> list[int]:
    """Smallest index that each value reaches by steps of at most ``radius`` bits."""
    names = list(range(len(values)))
    while True:
        new = [min(names[j] for j, b in enumerate(values) if (a ^ b).bit_count() <= radius) for a in values]
        if new == names:
            return names
        names = new


def test_near_duplicates_match_brute_force(docs, texts, nothing):
    rows = by_id(simhash.near_duplicates(docs))
    prints = [plain_simhash(text) for text in texts]
    assert [rows[i]["fingerprint"] for i in range(len(texts))] == [f"{p:016x}" for p in prints]
    assert [rows[i]["component_id"] for i in range(len(texts))] == grouped(prints, 3)
    assert simhash.near_duplicates(nothing).count() == 0


def test_crowded_buckets_lose_no_link(spark):
    """Hundreds of values around two centres overflow buckets of 16 and are split again and again."""
    rng = random.Random(8)
    flip = lambda value, n: value ^ sum(1 << bit for bit in rng.sample(range(64), n))
    values = sorted({flip(centre, rng.randrange(6)) for centre in (0, 2 ** 64 - 1 - 2 ** 20) for _ in range(250)})
    signed = {v - (v >> 63 << 64): i for i, v in enumerate(values)}
    links = simhash.near_links(spark.createDataFrame([(v,) for v in signed], "value long"), 3, bucket=16)
    found = {signed[r["node"]]: signed[r["component"]] for r in components.connected_components(links).collect()}
    expected, mine = grouped(values, 3), defaultdict(set)
    for i in range(len(values)):
        mine[found.get(i, i)].add(expected[i])
    assert all(len(names) == 1 for names in mine.values())
    assert len(mine) == len(set(expected))


def test_components_of_long_chains(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(1, 300)] + [(500, 501), (7, 7), (2, 1)], "a long, b long")
    found = {r["node"]: r["component"] for r in components.connected_components(chain).collect()}
    assert found == {i: 1 for i in range(2, 301)} | {501: 500}


def test_lines_on_many_sites_go_and_copies_stay_whole(spark, nothing):
    notice = "Subscribe to the paper and read all of it."
    rows = [(i, f"Story {i} has its own words in it.\n{notice}\nAnd it also ends in its own way, number {i}.", f"s{i % 9}", i, None)
            for i in range(30)]
    rows += [(100 + i, "A whole copied text that many sites show.\nIts second line is copied along.", f"s{i}", i, None) for i in range(9)]
    rows += [(200 + i, f"Text {i} ends like the others do.\nOnly two sites ever show this line.", f"s{i % 2}", i, None) for i in range(9)]
    rows += [(300, None, "s1", 0, None), (301, "", None, 0, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lines_removed long, keys string")
    found = by_id(site_spread.remove_boilerplate(docs, min_sites=8))
    for doc_id, text, _, own, _ in rows:
        assert found[doc_id]["text"] == (text.replace(notice + "\n", "") if doc_id < 100 else text)
        assert found[doc_id]["lines_removed_"] == (doc_id < 100) and found[doc_id]["lines_removed"] == own
    assert site_spread.remove_boilerplate(nothing).count() == 0


def test_short_lines_on_many_sites_go(spark):
    story = "Story {0} has its own words, and they are most of what page {0} shows."
    docs = spark.createDataFrame([(i, story.format(i) + "\nAll rights reserved.", f"s{i}") for i in range(8)], "doc_id long, text string, source string")
    assert {r["text"] for r in site_spread.remove_boilerplate(docs).collect()} == {story.format(i) for i in range(8)}


def test_prevailing_boilerplate_goes_while_own_lines_remain(spark):
    menu = "Home of the paper, news of the day, sport, weather, about us, contact and help for readers"
    rows = [(i, f"{menu}\nStory {i}.\n\nAll rights  reserved.", f"s{i}") for i in range(8)] + [(8, f"{menu}\n\nAll rights reserved.", "s8")]
    found = by_id(site_spread.remove_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string")))
    assert [found[i]["text"] for i in range(9)] == [f"Story {i}.\n" for i in range(8)] + [rows[8][1]]
    assert [found[i]["lines_removed"] for i in range(9)] == [2] * 8 + [0]


def test_site_counts_near_the_threshold_are_exact(spark):
    rows = [(key, f"site{(key + i) % 40}") for key in range(1, 25) for i in range(key) for _ in range(2)]
    lines = spark.createDataFrame(rows + [(1, None)], "key long, site string")
    assert {r["key"] for r in site_spread.boilerplate_lines(lines, 8).collect()} == set(range(8, 25))


def test_url_rules_match_the_longest_site_rule(spark):
    sites = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/de/", "block"), ("/x", "block")]
    rules = [url_rules.site_rule(*s) for s in sites[:4]] + [url_rules.word_rule("casino")]
    urls = [None, "", "no scheme", "http://EXAMPLE.org/es/a?q=casino", "https://a.example.org/en/12", "http://example.org/en/2",
            "http://badexample.org/es/", "http://x.com/de/1#top", "http://x.com/DE/", "http://x.com/Casino-1", "ftp://a.org",
            "http://x.com/casinos", "a://b.org/x://c.com/de/", "http://example.org/en/1"]
    pages = spark.createDataFrame([(i, u, "other") for i, u in enumerate(urls + urls)], "page_id long, url string, token string")
    rows = {r["page_id"]: r for r in url_rules.judge_urls(pages, rules).collect()}
    assert len(rows) == 2 * len(urls)
    for i, url in enumerate(urls):
        host, path = "", ""
        if url and "://" in url:
            host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups()
            host = host.lower()
        fits = [s for s in sites[:4] if (host == (h := s[0].split("/", 1)[0]) or host.endswith("." + h)) and path.startswith(s[0][len(h):])]
        rule, verdict = max(fits, key=lambda s: len(s[0])) if fits else (None, "block" if path == "/Casino-1" else "allow")
        for row in (rows[i], rows[i + len(urls)]):
            assert (row["host"], row["path"], row["rule"], row["verdict"]) == (host, path, rule, verdict), url
    assert url_rules.judge_urls(pages.limit(0), rules).count() == 0


def test_words_of_hosts_spare_paths(spark):
    urls = ["http://My-ADULT.example/a", "http://a.example/adult-education", "http://adults.example/", "http://a.example/casino"]
    rules = [url_rules.word_rule("adult", in_host=True), url_rules.word_rule("casino")]
    found = url_rules.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).collect()
    assert [r["verdict"] for r in sorted(found)] == ["block", "allow", "allow", "block"]


def test_a_table_of_thousands_of_wildcard_rules(spark):
    rules = [(f"shop{i}.example.com/offers/", "block") for i in range(4000)] + [
        ("Tracker.example", "block"), ("news.example/*/print", "block"), ("news.example/Archive/*.pdf", "block"),
        ("shop7.example.com/offers/guides", "allow"), ("*.ads.*", "block"), (None, "block"), (" ", "block"), ("a+b.example/(x)", "block")]
    expected = {
        "http://shop3999.example.com/offers/1": "shop3999.example.com/offers/", "http://shop3999.example.com/offer/1": None,
        "http://m.shop7.example.com/offers/guides/2": "shop7.example.com/offers/guides", "http://shop7.example.com/offers/": "shop7.example.com/offers/",
        "http://tracker.example": "tracker.example", "https://x.TRACKER.example/p": "tracker.example", "http://tracker.examples/": None,
        "http://mytracker.example/": None, "http://news.example/2024/a/print?x": "news.example/*/print", "http://news.example/print": None,
        "http://news.example/Archive/1.pdf": "news.example/Archive/*.pdf", "http://news.example/archive/1.pdf": None,
        "http://eu.ads.example/": "*.ads.*", "http://a+b.example/(x)y": "a+b.example/(x)", "http://aab.example/x": None, None: None}
    pages = spark.createDataFrame(list(enumerate(expected)), "page_id long, url string")
    table = url_rules.wildcard_rules(spark.createDataFrame(rules, "pattern string, verdict string"))
    found = {r["page_id"]: (r["rule"], r["verdict"]) for r in url_rules.judge_urls(pages, table).collect()}
    for i, (url, rule) in enumerate(expected.items()):
        assert found[i] == (rule, "allow" if rule is None or "guides" in rule else "block"), url


def test_licence_texts_are_found_in_any_spelling(spark, nothing):
    mit = next(text for name, text in licences.KNOWN_TEXTS if name == "MIT" and len(text) > 500)
    changed = "The MIT Licence\n\nCopyright (c) 2020 Somebody\n\n" + mit.upper().replace(",", " ,").replace("\n", "\n * ")
    rows = [(1, changed), (2, mit + " And more."), (3, "Some text.\nLicensed under the  Apache Licence, version 2.0"), (4, None), (5, " ")]
    found = by_id(licences.scan_licences(spark.createDataFrame(rows, "doc_id long, text string")))
    assert [found[i]["text_licence"] for i in range(1, 6)] == ["MIT", None, None, None, None]
    assert [found[i]["notices"] for i in range(1, 6)] == [[], [], ["Apache-2.0"], [], []]
    assert found[4]["digest"] is None and found[5]["digest"] is None
    assert licences.scan_licences(nothing).count() == 0


def test_licence_scan_knows_its_small_tables_before_it_reads_texts(spark, capsys):
    docs = spark.range(10).selectExpr("id as doc_id", "'Released under the MIT License.' as text")
    found = licences.scan_licences(docs)
    capsys.readouterr()
    found.explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan and "hashpartitioning" not in plan
    assert {tuple(r["notices"]) for r in found.collect()} == {("MIT",)}


def test_mit_text_is_found_however_its_lines_are_wrapped(spark):
    mit = " ".join(next(text for name, text in licences.KNOWN_TEXTS if name == "MIT" and len(text) > 500).split())
    heads = ["", "MIT License\n\nCopyright (c) 2020 Somebody\n\n", "The MIT License (MIT) Copyright 2020 Somebody. ",
             "Copyright Somebody and others.\nAll rights reserved.\n"]
    texts = [head + textwrap.fill(mit, width) for head in heads for width in (10_000, *range(60, 90))]
    assert any("\nCOPYRIGHT HOLDERS" in text for text in texts) and any("OR COPYRIGHT HOLDERS" in text for text in texts)
    found = licences.scan_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r["text_licence"] for r in found.collect()} == {"MIT"}


def test_full_licence_texts_are_found(spark):
    full = {(name, text) for name, text in licences.known_texts() if len(text) > 500}
    assert {"Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0"} <= dict(full).keys()
    wrap = lambda text: "\n\n".join(textwrap.fill(part, 100) for part in text.split("\n\n"))
    rows = [(name, text) for name, text in full]
    rows += [(name, wrap(text)) for name, text in full if name in ("Apache-2.0", "BSD-3-Clause", "GPL-3.0", "MPL-2.0")]
    found = licences.scan_licences(spark.createDataFrame(
        [(i, name, text) for i, (name, text) in enumerate(rows)], "doc_id long, name string, text string")).collect()
    assert {r["doc_id"]: r["text_licence"] for r in found} == {i: name for i, (name, _) in enumerate(rows)}


def test_mixture_respects_the_repetition_limit():
    tokens = {"a": 1_000_000, "b": 10_000, None: 100, "empty": 0}
    mixture = mixing.find_mixture(tokens, 1_010_100, max_passes=4)
    passes = {k: w * 1_010_100 / tokens[k] for k, w in mixture.weights.items()}
    assert max(passes.values()) == pytest.approx(4, abs=1e-6) and sum(mixture.weights.values()) == pytest.approx(1)
    assert mixing.entropy(mixing.find_mixture(tokens, 1e6, 1e9, target_entropy=0.5).weights) == pytest.approx(0.5)
    with pytest.raises(ValueError):
        mixing.find_mixture(tokens, 1e9)


def test_mixing_draws_each_source_to_its_budget(spark, nothing):
    rows = [(i, "word " * (1 + i % 7), "big" if i % 10 else "small" if i % 20 else None, "p", i) for i in range(4000)]
    rows += [(9000, None, "big", "p", 1), (9001, "", "blank", "p", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, cell string, draw long")
    drawn = mixing.mix_sources(docs, max_passes=3, block_tokens=1000).collect()
    tokens, used, times = Counter(), Counter(), defaultdict(set)
    for doc_id, text, source, *_ in rows:
        tokens[source] += len((text or "").split())
    for row in drawn:
        used[row["source"]] += len((row["text"] or "").split())
        times[row["doc_id"]].add(row["pass"])
    budget = sum(tokens.values())
    weights = mixing.find_mixture(tokens, budget, 3).weights
    for source in ("big", "small", None):
        assert abs(used[source] - weights[source] * budget) <= 8
    assert len(drawn) == sum(map(len, times.values())) and all(max(t) < 3 and len(t) == max(t) + 1 for t in times.values())
    assert 9001 in times
    assert mixing.mix_sources(nothing).count() == 0


def test_kept_text_digest_of_an_empty_document(spark):
    row = passages.remove_repeated_passages(spark.createDataFrame([(1, None)], "doc_id long, text string")).first()
    assert hashlib.sha256(row["kept_text"].encode()).hexdigest() == hashlib.sha256(b"").hexdigest()


def test_repeated_rows_and_null_ids_get_the_results_of_their_texts(spark):
    passage = " ".join(f"word{i}" for i in range(60))
    big = 2 ** 62 + 1
    rows = [(big, "before " + passage), (big, "before " + passage), (big + 1, passage), (None, passage), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    items = spark.createDataFrame([(1, " ".join(f"word{i}" for i in range(5, 17)))], "item_id long, text string")
    found = contamination.find_contamination(docs, items).collect()
    assert sorted((r["doc_id"] or 0, r["n_hit"]) for r in found) == [(0, 0), (0, 12), (big, 12), (big, 12), (big + 1, 12)]
    cut = passages.remove_repeated_passages(docs).collect()
    assert sorted((r["doc_id"] or 0, r["n_words"], r["n_removed"]) for r in cut) == [
        (0, 0, 0), (0, 60, 0), (big, 61, 0), (big, 61, 0), (big + 1, 60, 60)]
    groups = simhash.near_duplicates(docs).collect()
    assert len(groups) == 5 and {r["component_id"] for r in groups if r["doc_id"] == big} == {big}
    assert site_spread.remove_boilerplate(docs.withColumn("source", docs["text"])).count() == 5
    assert len(mixing.mix_sources(docs.selectExpr("*", "'site' as source")).collect()) == 5
