"""SimHash groups against a brute-force comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from thali.llm import links, simhash

SCHEMA = "doc_id long, text string, rep string, component string"


def _plain_fingerprint(text):
    words = []
    for ch in "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""):
        if ch in " \t\n\x0b\x0c\r":
            words.append("")
        else:
            words = words or [""]
            words[-1] += ch
    words = [w for w in words if w]
    if not words:
        return 0
    runs = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64(r.encode(), seed=42).intdigest() for r in runs]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def _plain_groups(rows):
    ids = sorted({i for i, _ in rows})
    mark = dict(rows)
    group = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a in ids:
            for b in ids:
                if bin(mark[a] ^ mark[b]).count("1") <= 4 and group[b] < group[a]:
                    group[a] = group[b]
                    changed = True
    return group


def _texts():
    rng = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    base = [rng.choices(words, k=rng.randint(60, 200)) for _ in range(12)]
    texts = []
    for text in base:
        texts.append(" ".join(text))
        for _ in range(3):
            copy = list(text)
            copy[rng.randrange(len(copy))] = "changed"
            texts.append("\n".join(copy))
    return texts + ["", None, " \t\n", "One", "one", "a b c", "A\tB c", "naïve ÉCOLE x", "é" * 5000,
                    texts[0], texts[0].upper(), "x y " * 40000]


def test_fingerprint_matches_plain_definition():
    for text in _texts()[:-1]:
        assert simhash.fingerprint(text) == _plain_fingerprint(text)


@pytest.mark.parametrize("tile_rows", [simhash.TILE_ROWS, 3])
def test_groups_match_brute_force(spark, tile_rows):
    texts = _texts()
    docs = spark.createDataFrame([(i * 7 % 101, t, "r", "c") for i, t in enumerate(texts)], SCHEMA)
    got = simhash.near_duplicates(docs, tile_rows=tile_rows).collect()
    want = _plain_groups([(i * 7 % 101, simhash.fingerprint(t)) for i, t in enumerate(texts)])
    assert {r["doc_id"]: r["component_id"] for r in got} == want
    assert len(got) == len(texts)
    assert all(len(r["fingerprint"]) == 16 for r in got)


def test_random_fingerprints_lose_no_link():
    rng = np.random.default_rng(3)
    bits = rng.integers(0, 2**63, 300, dtype=np.uint64)
    near = bits.copy()
    for i in range(300):
        for b in rng.choice(64, i % 7, replace=False):
            near[i] ^= np.uint64(1) << np.uint64(b)
    both = np.concatenate([bits, near])
    src, dst = simhash.linked_rows(both, np.arange(300), np.arange(300, 600), 4)
    assert {(a, b) for a, b in zip(src, dst)} == {(i, i + 300) for i in range(300) if i % 7 <= 4}


def test_one_row_stays_per_group(spark):
    long = " ".join(f"t{i}" for i in range(100))
    rows = [(5, long, "a", None), (3, long, "b", None), (9, "other words here now", None, None),
            (9, "other words here now", None, None), (None, long, None, None), (12, None, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] for r in kept.collect()), key=str) == [12, 3, 9, None]


def test_rows_that_share_an_id_are_judged_by_their_texts(spark):
    long, other, third = (" ".join(f"{c}{i}" for i in range(100)) for c in "tuv")
    rows = [(3, long), (7, long + " end"), (7, other), (3, long + " more"), (8, third), (8, third), (4, other + " too")]
    docs = spark.createDataFrame([(*r, "a", None) for r in rows], SCHEMA)
    kept = sorted((r["doc_id"], r["text"]) for r in simhash.keep_one_per_group(docs).collect())
    assert kept[1:] == [(4, other + " too"), (8, third)]
    assert kept[0] in [(3, long), (3, long + " more")]


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert simhash.near_duplicates(docs).count() == 0
    assert simhash.keep_one_per_group(docs).count() == 0


def test_components_of_long_chain_and_star(spark):
    order = list(range(60))
    random.Random(1).shuffle(order)
    edges = list(zip(order, order[1:])) + [(100, n) for n in range(101, 160)] + [(7, 7), (None, 3)]
    found = links.components(spark.createDataFrame(edges, "src long, dst long")).collect()
    assert {r["node"]: r["component"] for r in found} == {
        **dict.fromkeys(range(60), 0), **dict.fromkeys(range(100, 160), 100)}
