"""Near places, misspelled names, deliveries under way and sittings, on rows made up for these tests."""

from __future__ import annotations

import datetime as dt
import random

from tests.compare import assert_same_rows, duck_connection, normalized
from tests.test_streaming import _split
from thali.operators.baskets import peak_deliveries_under_way
from thali.operators.labels import misspelled_restaurant_names
from thali.operators.nearby import near_places
from thali.streaming import sessions


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_misspelled_names_match_all_pairs(spark):
    rng = random.Random(4)
    names = ["Taj", "TAJ", "Tja", "T", "AB", "é", "Café Mélange", "Cafe Melange", "Cafe Mélange 2", "long " * 60, "long " * 59 + "lung "]
    for _ in range(60):
        name = "".join(rng.choices("abcd e", k=rng.randint(1, 14)))
        names += [name]
        for _ in range(3):
            k = rng.randrange(len(name) + 1)
            name = name[:k] + rng.choice(["", "x", "a"]) + name[k + rng.randint(0, 1):]
            names += [name] * bool(name)
    counts = {}
    for name in names:
        counts[name.lower()] = counts.get(name.lower(), 0) + 1
    want = [(a, b, _edits(a, b), counts[a], counts[b]) for a in counts for b in counts if a < b and _edits(a, b) <= 2]
    lines = spark.createDataFrame([(n,) for n in names], "restaurant_name string")
    assert sorted(map(tuple, misspelled_restaurant_names(lines).collect())) == sorted(want)
    assert len(want) > 100


def test_places_meet_across_the_date_line_and_poles(spark):
    places = [(1, 0.0, 179.99), (2, 0.0, -179.99), (3, 90.0, 10.0), (4, 89.97, -170.0), (5, 12.0, 77.0), (6, 12.0, 77.0),
              (7, 12.04, 77.0), (8, 12.05, 77.0), (9, None, 77.0), (10, float("nan"), 77.0), (11, 91.0, 0.0)]
    found = near_places(spark.createDataFrame(places, "locality_id long, latitude double, longitude double")).collect()
    pairs = {(r.locality_id, r.near_id) for r in found if r.locality_id < r.near_id}
    assert pairs == {(1, 2), (3, 4), (5, 6), (5, 7), (6, 7), (7, 8)}
    assert {r.locality_id: r.distance_km for r in found if r.locality_id == r.near_id} == dict.fromkeys(range(1, 9), 0.0)


def test_deliveries_overlap_over_midnight_but_not_at_their_ends(spark):
    def at(day, hour):
        return dt.datetime(2025, 5, day, hour, tzinfo=dt.timezone.utc)
    rows = [(at(1, 22), at(2, 3)), (at(1, 23), at(2, 2)), (at(2, 1), at(2, 2)), (at(2, 2), at(2, 4)), (at(2, 2), at(2, 3)),
            (at(3, 1), at(3, 1)), (at(3, 5), at(3, 2)), (at(3, 5), None)]
    baskets = spark.createDataFrame([(1, *r) for r in rows], "locality_id long, placed_at timestamp, delivered_at timestamp")
    city = spark.createDataFrame([(1, "S", "C")], "locality_id long, state string, city string")
    assert normalized(peak_deliveries_under_way(baskets, city).collect()) == normalized([("S", "C", 3, at(2, 1))])


def test_sittings_survive_restarts_and_splits(spark, data_root, scratch):
    source = f"{data_root}/odd"
    for start, stop in ((0, 3), (3, None)):
        _split(f"{source}/baskets.parquet", f"{scratch}/in", 6, "placed_at", start=start, stop=stop)
        store = sessions.stream_sessions(spark, f"{scratch}/in", "*.parquet", f"{scratch}/store", max_files_per_trigger=1)
    assert_same_rows(sessions.all_sessions(store), duck_connection(source), sessions.STREAM_ORDERING_SESSIONS_SQL)
    still_open = store.read(store.latest(), sessions.OPEN, sessions.SESSIONS)
    assert still_open.count() < 0.2 * sessions.all_sessions(store).count()
