"""Quake sequences against taking the quakes one by one."""

import datetime
import math
import random

from hazardlake.operators import sequences
from hazardlake.operators.sequences import find_sequences
from tests.test_nearest import distance

START = datetime.datetime(2020, 1, 1)
DDL = "feature_id string, event_time timestamp, magnitude double, latitude double, longitude double"


def one_by_one(quakes):
    """Takes the quakes in turn, each with every free one inside its window."""
    main = {}
    for q in sorted(quakes, key=lambda q: (-q[2], q[1], q[0])):
        if q[0] in main:
            continue
        days = 10 ** (0.032 * q[2] + 2.7389) if q[2] >= 6.5 else 10 ** (0.5409 * q[2] - 0.547)
        for o in quakes:
            near = distance(q[3], q[4], o[3], o[4]) <= 1000 * 10 ** (0.1238 * q[2] + 0.983)
            if o[0] not in main and (o is q or near and abs((o[1] - q[1]).total_seconds()) / 86400 <= days):
                main[o[0]] = q
    return main


def check(spark, quakes):
    main = one_by_one(quakes)
    sizes = {}
    for m in main.values():
        sizes[m[0]] = sizes.get(m[0], 0) + 1
    expected = {(q[0], main[q[0]][0], "mainshock" if main[q[0]] is q else "foreshock" if q[1] < main[q[0]][1] else "aftershock",
                 sizes[main[q[0]][0]]) for q in quakes}
    got = find_sequences(spark.createDataFrame(quakes, DDL)).collect()
    assert len(got) == len(quakes) and {tuple(r) for r in got} == expected


def test_crowded_places_and_ties(spark):
    """Made-up quakes around a pole, the date line and one more place, many of equal magnitude or at one time."""
    rng, quakes = random.Random(3), []
    for i in range(900):
        lat, lon = rng.choice([(89.9, 0.0), (10.0, 179.9), (-35.0, -70.0)])
        lon = (lon + rng.uniform(-1, 1) * (180 if lat > 80 else 1) + 180) % 360 - 180
        when = START + datetime.timedelta(days=rng.randrange(3000), hours=rng.choice([0, 7]))
        quakes.append((f"q{i}", when, round(3 + rng.expovariate(1.2), 1), min(lat + rng.uniform(-1, 1), 90.0), lon))
    check(spark, quakes)


def test_odd_quakes(spark):
    """Absurd magnitudes end the search like others; quakes that lack a value are left out."""
    day = datetime.timedelta(days=1)
    check(spark, [("a", START, 2000.0, 0.0, 0.0), ("b", START + 9999 * day, 5.0, 80.0, 9.0)])
    check(spark, [("a", START, -900.0, 0.0, 0.0), ("b", START, 0.0, 0.0, 0.0), ("c", START + day, -0.0, 50.0, 0.0)])
    lacking = [("a", None, 5.0, 0.0, 0.0), ("b", START, None, 0.0, 0.0), ("c", START, math.nan, 0.0, 0.0), (None, START, 5.0, 0.0, 0.0)]
    assert find_sequences(spark.createDataFrame(lacking, DDL)).count() == 0


def test_settled_quakes_are_not_stored_again(spark, monkeypatch):
    """A made-up large quake with aftershocks, and ever smaller ones far away that take more rounds."""
    hour, stored = datetime.timedelta(hours=1), []
    quakes = [("main", START, 8.0, 0.0, 0.0), *[(f"after{i}", START + i * hour, 3.0, 0.0, 0.0) for i in range(1, 50)]]
    quakes += [(f"far{i}", START, 7.0 - i, 60.0, 20.0 * i) for i in range(6)]
    store = sequences._store
    monkeypatch.setattr(sequences, "_store", lambda *a: stored.append(store(*a)) or stored[-1])
    check(spark, quakes)
    rows = [quakes.count() for quakes, _ in stored]
    assert len(rows) > 4 and rows[0] == len(quakes) and max(rows[3:]) < 10
