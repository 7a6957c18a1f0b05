"""Operators that compare rows with one another."""

import numpy as np
from pyspark.sql import functions as F

from changeflow.llm import components, decontaminate, hot_keys, language, simhash, url_filter


def test_components_of_chains_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 120)] + [(200, 200), (7, None), (301, 300), (300, 301)]
    rows = components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    expected = {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 120), 100), 300: 300, 301: 300}
    assert {r.node: r.component for r in rows} == expected
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_components_of_a_hub_among_many_small_groups(spark):
    edges = [(5000, i) for i in range(2000, 2900)] + [(10_000 + 2 * i, 10_001 + 2 * i) for i in range(900)]  # both kinds of keys
    found = {r.node: r.component for r in components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {n: 2000 if n <= 5000 else n - n % 2 for edge in edges for n in edge}


def test_rows_of_a_frequent_key_are_spread(spark):
    rows = spark.range(20_000).selectExpr("if(id % 3 > 0, 7, id) as k", "id as v").union(spark.createDataFrame([(None, 1), (-1, 1)], "k long, v long"))
    groups = rows.where("k >= 0").groupBy("k").agg(F.min("v").alias("least"), F.count("*").alias("size"))
    joined = hot_keys.join_groups(rows, groups, "k", "size", 20_002)
    assert joined.columns == ["k", "v", "least"]
    assert sorted(map(tuple, joined.collect())) == sorted((7, i, 1) if i % 3 else (i, i, i) for i in range(20_000))


def test_fingerprint_groups_equal_all_comparisons(spark, monkeypatch):
    monkeypatch.setattr(simhash, "SPLIT_ABOVE", 20)  # so that top nodes are dealt to several tasks
    rng = np.random.default_rng(0)
    base = rng.integers(0, 2**63, 60, dtype=np.uint64)
    near = [b ^ np.uint64(sum(1 << int(k) for k in rng.choice(64, n, replace=False))) for b in base for n in (1, 3, 4, 5, 6)]
    ball = [base[0] ^ np.uint64(1 << i) for i in range(64)]
    prints = np.unique(np.array([*base, *near, *ball], np.uint64))
    label = np.arange(len(prints))
    linked = np.bitwise_count(prints[:, None] ^ prints) <= 4
    while (new := np.where(linked, label, len(prints)).min(axis=1)).tolist() != label.tolist():
        label = new
    frame = spark.createDataFrame([(int(v),) for v in prints.view(np.int64)], "print long")
    found = {r.node: r.component for r in components.connected_components(simhash.fingerprint_links(frame)).collect()}
    groups = lambda names: {frozenset(np.flatnonzero(np.array(names) == n).tolist()) for n in set(names)}
    assert groups([found.get(int(v), int(v)) for v in prints.view(np.int64)]) == groups(label.tolist())


def test_near_copies_leave_one_document(spark):
    text = " ".join(f"word{i}" for i in range(400))
    rows = [(5, text), (3, text), (4, text + " end"), (8, "other words entirely here"), (9, None), (10, ""), (None, "alone in the world")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, fingerprint string")
    kept = simhash.one_per_group(docs)
    assert sorted((r.doc_id for r in kept.collect()), key=str) == [3, 8, 9, None]
    assert kept.columns == docs.columns
    assert simhash.one_per_group(docs.limit(0)).count() == 0


def test_near_copies_with_repeated_and_missing_keys(spark):
    texts = [" ".join(f"{name}{i}" for i in range(300)) for name in "abc"]
    rows = [(1, texts[0]), (1, texts[0]), (1, texts[1]), (0, texts[1]), (None, texts[2]), (None, texts[2] + " end"), (None, texts[0])]
    kept = simhash.one_per_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r.doc_id), r.text[0]) for r in kept) == [("0", "b"), ("1", "a"), ("None", "c")]


def test_benchmark_items_with_new_slots(spark):
    item = "A train leaves Boston at 60 km per hour and meets Alice after 3 hours near the old bridge by the river"
    changed = item.replace("Boston", "Denver").replace("60", "80").replace("Alice", "Bob").replace("3 hours", "5 hours")
    mixed = "They count 4 red apples and 4 green pears and then they put 4 blue plums on the table for lunch"
    benchmark = spark.createDataFrame([(1, item), (2, mixed), (3, None), (4, "too short"), (None, item)], "item_id long, text string")
    docs = [
        (1, f"Some words first. {item} And some after."),
        (2, f"Some words first. {changed} And some after."),
        (3, mixed.replace("4", "7")),
        (4, mixed.replace("4 red", "5 red").replace("4 green", "6 green")),  # a part is copied as it stands
        (8, mixed.replace("4 red", "5 red").replace("4 green", "6 green").replace("4 blue", "7 blue")),  # one value became three
        (5, None),
        (6, ""),
        (7, "nothing of the kind is said in this text, which has words enough for several windows"),
    ]
    frame = spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, item_id int")
    found = {(r.doc_id, r.item_id, r.reworded) for r in decontaminate.contaminated(frame, benchmark).collect()}
    assert found == {(1, 1, False), (2, 1, True), (3, 2, True), (4, 2, False)}
    assert decontaminate.contaminated(frame, benchmark.limit(0)).count() == 0


def test_benchmark_items_that_are_short_or_full_of_numbers(spark):
    train = "A train covers 90 km in 2 hours and 60 km in 1 hour."
    benchmark = spark.createDataFrame([(1, train), (2, "What is the capital of France?")], "item_id long, text string")
    docs = [
        (1, f"Some words first. {train} And some after."),
        (2, "They ask: what is the capital of France? Nobody knows."),
        (3, "What is the name of the capital? Nobody in France knows, and a train leaves in 2 hours."),
    ]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    assert {(r.doc_id, r.item_id, r.reworded) for r in decontaminate.contaminated(frame, benchmark).collect()} == {(1, 1, False), (2, 2, False)}


def test_benchmark_items_with_new_names_at_the_start_of_sentences(spark):
    item = "Tom has 5 apples. Mary gives him 3 more. How many apples does Tom have now?"
    renamed = "Ben has 7 apples. Lucy gives him 4 more. How many apples does Ben have now?"
    docs = [(1, renamed), (2, renamed.replace("Lucy", "Lucy Ann")), (3, renamed.replace("does Ben", "does Carl"))]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    assert {(r.doc_id, r.reworded) for r in decontaminate.contaminated(frame, benchmark).collect()} == {(1, True), (2, True)}


def test_blocks_reach_aliases_but_not_allowed_pages(spark):
    pages = [
        (1, "http://A.com/x", '<link rel="canonical" href="https://b.net/y">'),
        (2, "http://c.com/z#part", "<LINK href=//a.com/x rel=canonical>"),
        (3, "http://good.org/", '<meta http-equiv="refresh" content="0; url=http://b.net/y">'),
        (4, "http://d.com/a/b", '<link rel=canonical href="c">'),
        (5, None, None),
        (6, "no address", ""),
    ]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    verdicts = lambda rules: {r.page_id: r.verdict for r in url_filter.judge_pages(frame, rules).collect()}
    assert verdicts({"net/": "block"}) == {1: "block", 2: "block", 3: "block", 4: "allow", 5: "allow", 6: "allow"}
    assert verdicts({"net/": "block", "good.org/": "allow"})[3] == "allow"
    assert verdicts({"com/": "block", "d.com/a/": "allow"})[4] == "allow"


def test_host_decides_for_pages_with_little_text(spark):
    texts = {"en": "the thing that they think with", "de": "der schöne und große garten ist dort"}
    docs = spark.createDataFrame([(i, texts[lang], lang) for i, lang in enumerate(["en", "de"] * 20)], "doc_id long, text string, lang string")
    model = language.train_languages(docs)
    pages = [(i, f"http://h{i % 2}.example.org/{i}", f"<html><p>{texts['de' if i % 2 else 'en']}</p>") for i in range(40)]
    pages += [(100, "http://h1.example.org/empty", ""), (101, None, None)]
    found = {r.page_id: r.language for r in language.identify_languages(spark.createDataFrame(pages, "page_id long, url string, html string"), model).collect()}
    assert all(found[i] == ("de" if i % 2 else "en") for i in range(40))
    assert found[100] == "de"
    assert len(found) == 42


def test_short_items_and_stock_phrases_do_not_cost_documents(spark):
    stock = "on the other side of the river and"
    long = f"The miller keeps his grain {stock} " + " ".join(f"carries{i} sacks{i} over{i}" for i in range(12))
    items = [(1, "Paris"), (2, "5 apples"), (3, long)]
    docs = [(1, "She lived in Paris for years."), (2, "He ate 12 apples."), (3, f"They camped {stock} slept."), (4, f"So it goes. {long}"), (5, " ".join(long.split()[:14]))]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.words for r in decontaminate.contaminated(frame, benchmark).collect()}
    assert found == {(1, 1): 1, (2, 2): 2, (4, 3): len(long.split()), (5, 3): 14}
    assert sorted(r.doc_id for r in decontaminate.without_contaminated(frame, benchmark).collect()) == [1, 2, 3]


def test_equal_addresses_are_one_page(spark):
    links = [("http://r.org", "/"), ("http://r.org/a/b/../c/./d", "/a/c/d"), ("http://r.org/../x/..", "/"), ("http://r.org/a/b/..", "/a/"), ("http://r.org/a//b?q=1#f", "/a//b?q=1")]
    frame = spark.createDataFrame(links, "url string, expected string")
    assert all(r.found == "r.org" + r.expected for r in frame.withColumn("found", url_filter.address_of(frame.url)).collect())
    pages = [(1, "http://bad.net", '<link rel=canonical href="http://r.org">'), (2, "http://r.org/", ""), (3, "http://s.org/a/b", '<link rel=canonical href="../../../t">'), (4, "http://s.org/t", '<link rel=canonical href="http://bad.net/">')]
    verdicts = url_filter.judge_pages(spark.createDataFrame(pages, "page_id long, url string, html string"), {"net/": "block"})
    assert {r.verdict for r in verdicts.collect()} == {"block"}
