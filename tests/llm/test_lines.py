"""Line dedup and line quality against plain Python versions."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from thali.llm import line_dedup, line_quality

SCHEMA = "doc_id long, text string, source string, lines string, host string, n_chars long"


def _docs(spark, rows):
    return spark.createDataFrame([(i, t, s, "l", "h", len(t or "")) for i, t, s in rows], SCHEMA)


def _plain_clean(rows, ratio):
    pages = defaultdict(set)
    for _, text, host in rows:
        if text is not None:
            pages[host].add(text)
    bad = {}
    for host, texts in pages.items():
        counts = Counter(x for t in texts for x in {y.strip() for y in t.split("\n")} - {""})
        bad[host] = {x for x, n in counts.items() if n > max(1, ratio * len(texts)) and (n >= 5 or 2 * n > len(texts))}
    out = {}
    for i, text, host in rows:
        if text is not None:
            text = "\n".join(x for x in text.split("\n") if x.strip() not in bad[host])
        out[i] = text
    return out


def test_site_lines_match_plain_version(spark):
    rng = random.Random(2)
    rows = []
    for i in range(300):
        body = [f"line {rng.randrange(10**6)} of page {i}" * 2 for _ in range(rng.randint(0, 6))]
        body += rng.sample(["Menu", " Menu ", "All pages say this.", "", "Rare note"], rng.randint(0, 3))
        rng.shuffle(body)
        rows.append((i, "\n".join(body), rng.choice(["a", "a", "b", None])))
    rows += [(900 + i, rows[0][1], "a") for i in range(40)] + [(990, None, "a"), (991, None, None), (992, "x" * 10**6, "b")]
    got = line_dedup.drop_site_boilerplate(_docs(spark, rows), ratio=0.1).select("doc.doc_id", "text", "n_dropped")
    found = {r["doc_id"]: r["text"] for r in got.collect()}
    assert found == _plain_clean(rows, 0.1)
    assert sum(r["n_dropped"] for r in got.collect()) > 100


def test_short_pages_lose_the_frame_and_near_copies_keep_their_text(spark):
    frame = "Home and news and sport and weather for everyone who lives near the harbour"
    short = [(i, f"{frame}\nferry{i} leaves{i} at{i} noon{i} from{i} pier{i}", "a") for i in range(60)]
    article = [[f"w{n}x{k}" for k in range(12)] for n in range(10)]
    copies = []
    for i in range(60):
        lines = [list(line) for line in article]
        lines[i % 10][i % 12] = f"edit{i}"
        copies.append((100 + i, "\n".join([frame, *map(" ".join, lines)]), "a"))
    done = line_dedup.drop_site_boilerplate(_docs(spark, short + copies)).select("doc.doc_id", "text").collect()
    assert {r["doc_id"]: r["text"] for r in done} == {i: t.split("\n", 1)[1] for i, t, _ in short + copies}


def _cleaned(spark, rows):
    done = line_dedup.drop_site_boilerplate(_docs(spark, rows)).select("doc.doc_id", "text").collect()
    return {r["doc_id"]: r["text"] for r in done}


@pytest.mark.parametrize("own_words", [3, 6, 12, 40])
def test_pages_that_are_mostly_menu_lose_it(spark, own_words):
    menu = "\n".join(" ".join(f"entry{k}x{j}" for j in range(6)) for k in range(10))
    rng = random.Random(own_words)
    own = [" ".join(rng.choices(["the", "and", "of", *(f"w{k}" for k in range(900))], k=own_words)) for _ in range(200)]
    found = _cleaned(spark, [(i, f"{menu}\n{text}", "a") for i, text in enumerate(own)])
    assert found == dict(enumerate(own))


def test_small_hosts_lose_what_most_pages_have(spark):
    rows = [(4 * host + i, f"Page {i} of {host} tells {i * host} things\nFooter {host}", f"h{host}") for host in range(10) for i in range(4)]
    rows += [(100, "Alone\nFooter", "single"), (101, "One\nshared", "b"), (102, "Two\nshared", "b"), *((103 + i, f"No {i}", "b") for i in range(3))]
    want = {i: text.split("\n")[0] if i < 40 else text for i, text, _ in rows}
    assert _cleaned(spark, rows) == want


def test_long_near_copies_keep_their_text(spark):
    rng = random.Random(9)
    rows = [(i, " ".join(f"o{i}x{k}" for k in range(30)), "a") for i in range(100)]
    for article in range(4):
        lines = [[f"a{article}w{rng.randrange(5000)}" for _ in range(12)] for _ in range(150)]
        for copy in range(20):
            changed = [list(line) for line in lines]
            for _ in range(10):
                changed[rng.randrange(150)][rng.randrange(12)] = f"edit{rng.randrange(10**6)}"
            rows.append((1000 + 20 * article + copy, "\n".join(map(" ".join, changed)), "a"))
    story = "\n".join(" ".join(f"r{line}x{k}" for k in range(10)) for line in range(8))
    rows += [(2000, f"A title\n{story} rest", "pair"), (2001, f"A title\n{story} end", "pair")]
    assert _cleaned(spark, rows) == {i: text for i, text, _ in rows}


def test_cleaned_documents_keep_their_columns(spark):
    rows = [(i, f"own text of page {i}, long enough\nMenu", "a") for i in range(9)]
    done = line_dedup.without_site_boilerplate(_docs(spark, rows))
    assert done.columns == _docs(spark, rows).columns
    assert all("Menu" not in r["text"] and r["n_chars"] == len(r["text"]) for r in done.collect())
    assert line_dedup.without_site_boilerplate(_docs(spark, rows).where(F.lit(False))).count() == 0


def _plain_measures(text):
    text = text or ""
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    counts = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(covered))


def test_measures_match_plain_version(spark):
    rng = random.Random(4)
    words = ["a", "b", "é", "😀x", "c#", " ", "|"]
    texts = [None, "", " \n\t", "one", "\none two\n\none two\n", "a b c d e f g h " * 3, "x\x0by\x0cz\r\nw"]
    texts += ["".join(rng.choice(words) + rng.choice([" ", "\n", "  "]) for _ in range(rng.randint(5, 90)))
              for _ in range(80)] + [" ".join(map(str, range(60000)))]
    got = line_quality.judge_lines(_docs(spark, [(i, t, None) for i, t in enumerate(texts)])).collect()
    assert len(got) == len(texts)
    for r in got:
        want = _plain_measures(texts[r["doc_id"]])
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == want
        assert r["base_failed"] == (want[0] < 20 or 100 * want[4] > 30 * want[0])
        assert not (r["kept"] and r["base_failed"])


def test_lines_decide_the_verdict(spark):
    prose = "\n".join(f"Sentence {i} tells of {i}a and of {i}b, and then it ends." for i in range(6))
    bad = ["Home | News | Sport | Shop | Help | About | Jobs | Login", "BUY!! NOW!! CHEAP!! PILLS!!",
           "All rights reserved.", "spam " * 30]
    rows = [(i, f"{prose}\n{line}", None) for i, line in enumerate(bad)]
    rows += [(8, prose, None), (9, "\n".join(f"a{i} | b{i} | c{i} | d{i} |" for i in range(9)), None)]
    found = {r["doc_id"]: r for r in line_quality.judge_lines(_docs(spark, rows)).collect()}
    assert all(found[i]["text"] == prose for i in (0, 1, 2, 3, 8))
    assert found[8]["kept"] and not found[9]["kept"]
    assert found[9]["lost"] == 1.0


def test_prose_that_mentions_a_phrase_stays(spark):
    prose = ("The museum shows furniture and design in seven rooms, lists each catalog in print, ate a cookie with "
             "visitors, and explains how a guest should sign in at the front desk before the tour begins.")
    lines = [prose, "Good design in wood.", "She ate a cookie.", "Sign in", "This site uses cookies.",
             "Privacy policy, terms of use, " * 6]
    rows = [(i, line, None) for i, line in enumerate(lines)]
    found = {r["doc_id"]: r for r in line_quality.judge_lines(_docs(spark, rows)).collect()}
    assert [found[i]["lost"] for i in range(6)] == [0, 0, 0, 1, 1, 1]
    assert found[0]["kept"]


def test_menus_of_any_shape_go(spark):
    entries = ["Home", "World news", "Sport", "Shop", "Help", "About us", "Jobs"]
    prose = "\n".join(f"Sentence {i} tells of {i}a and/or of {i}b, and then it ends." for i in range(6))
    between = ["\n", "\n\n", " · ", " • ", " / ", "/", "   ", "\t", " » "]
    rows = [(i, f"{prose}\n{mark.join(entries)}\n{prose[:-1]}!", None) for i, mark in enumerate(between)]
    rows += [(20 + i, mark.join(entries * 4), None) for i, mark in enumerate(between)]
    rows += [(40, f"A heading\n{prose}\nBy the sea\nOn 12/05/2020", None)]
    found = {r["doc_id"]: r for r in line_quality.judge_lines(_docs(spark, rows)).collect()}
    assert all(found[i]["text"] == f"{prose}\n{prose[:-1]}!" for i in range(len(between)))
    assert all(found[20 + i]["lost"] == 1 and not found[20 + i]["kept"] for i in range(len(between)))
    assert found[40]["lost"] == 0


def test_verse_and_recipes_stay(spark):
    # both written for this test
    verse = "The tide comes in\nover grey stones\nand takes the marks\nof small feet\nand dogs\nout to where\nnobody walks\nor waits"
    recipe = ("Flat bread for four\n400 g flour\n1 tsp salt\n250 ml water\n2 tbsp oil\n1 pinch sugar\n"
              "Mix it all, let it rest for an hour, and bake it in a hot pan until it has brown spots.")
    found = {r["doc_id"]: r for r in line_quality.judge_lines(_docs(spark, [(0, verse, None), (1, recipe, None)])).collect()}
    assert all(found[i]["lost"] == 0 and found[i]["kept"] for i in (0, 1))


def test_verdict_agrees_with_labels(spark, data_root):
    source = f"{data_root}/sf0.01"
    labels = spark.read.parquet(f"{source}/labels.parquet")
    found = line_quality.document_line_quality(spark, source).join(labels, "doc_id").where("n_words >= 20")
    rates = {r["quality"]: r["kept"] for r in found.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert rates[1] > 0.97 and rates[0] < 0.1
