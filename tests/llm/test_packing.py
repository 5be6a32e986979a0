"""Packing places every word once, keeps the limits and fills bins."""

from __future__ import annotations

import random

from thali.llm import packing, simhash

SCHEMA = "doc_id long, source string, cluster string, length long, bin_id string, size string"


def test_everything_is_placed_within_limits(spark):
    rng = random.Random(6)
    rows = [(i, rng.choice(["hot"] * 5 + ["a", "b", "c", None]), f"c{i}", int(rng.lognormvariate(3, 1.3))) for i in range(3000)]
    rows += [(5000 + i, "hot", "copies", 30) for i in range(900)] + [(9000, "a", "long", 1055), (9001, "a", None, None), (9002, None, "z", 0)]
    rows += [(9100, "a", "same row", 12)] * 5
    items = spark.createDataFrame([(*r, "b", "s") for r in rows], SCHEMA)
    packed = packing.pack(items, capacity=200, per_source=6).toPandas()
    placed = packed[packed["length"] > 0]
    want = {}
    for i, _, _, n in rows:
        want[i] = want.get(i, 0) + (n or 0)
    assert packed.groupby("doc_id")["length"].sum().to_dict() == want
    assert placed.groupby("bin_id")["length"].sum().max() <= 200
    assert placed.groupby(["bin_id", "source"], dropna=False).size().max() <= 6
    cluster = {i: c for i, _, c, _ in rows}
    assert not placed.assign(c=placed["doc_id"].map(cluster)).duplicated(["bin_id", "c"]).any()
    assert packed[packed["length"] == 0]["bin_id"].isna().all()
    assert packing.pack(items.limit(0)).count() == 0


def test_tightest_compatible_bin_wins():
    # rooms left after the first three pieces: 3, 4 and 5
    lengths, none = [7, 6, 5, 3], [0, 0, 0, 0]
    assert packing.best_fit([8, 7, 6, 2], none, none, 10, 9) == [0, 1, 2, 0]
    assert packing.best_fit([8, 7, 6, 2], [1, 0, 0, 1], none, 10, 9) == [0, 1, 2, 1]
    assert packing.best_fit([8, 7, 6, 2], [1, 0, 0, 1], [0, 2, 0, 2], 10, 1) == [0, 1, 2, 2]
    assert packing.best_fit(lengths, [1] * 4, none, 10, 9) == [0, 1, 2, 3]


def test_every_piece_goes_to_a_tightest_bin():
    rng = random.Random(8)
    for _ in range(60):
        lengths = sorted(rng.choices(range(1, 40), k=80), reverse=True)
        clusters = [1 << rng.randrange(6) if rng.random() < 0.3 else 0 for _ in lengths]
        sources = [1 << rng.randrange(3) for _ in lengths]
        bins = []
        for piece, place in enumerate(packing.best_fit(lengths, clusters, sources, 40, 3)):
            room = {}
            for b, held in enumerate(bins):
                left = 40 - sum(lengths[p] for p in held)
                apart = not clusters[piece] or clusters[piece] not in [clusters[p] for p in held]
                if left >= lengths[piece] and apart and sum(sources[p] == sources[piece] for p in held) < 3:
                    room[b] = left
            if room:
                assert room[place] == min(room.values())
            else:
                assert place == len(bins)
                bins.append([])
            bins[place].append(piece)


def test_near_copies_are_kept_apart(spark):
    texts = {i: " ".join(f"t{i % 4}x{k}" for k in range(100)) + " end" * (i // 4) for i in range(12)}
    docs = spark.createDataFrame([(i, t, None) for i, t in texts.items()] + [(99, None, None), (None, texts[0], "s")],
                                 "doc_id long, text string, source string")
    packed = packing.pack_documents(docs, simhash.text_groups(docs), per_source=99).toPandas().dropna(subset=["bin_id"])
    assert len(packed) == 13
    assert not packed.assign(base=packed["doc_id"].fillna(0) % 4).duplicated(["bin_id", "base"]).any()


def test_documents_fill_their_bins(spark, data_root):
    packed = packing.document_packing(spark, f"{data_root}/sf0.01").toPandas().dropna(subset=["bin_id"])
    assert packed["length"].sum() / (packed["bin_id"].nunique() * packing.CAPACITY) > 0.9
