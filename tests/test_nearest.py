"""The nearest place of made-up points, against all distances."""

import math
import random

from hazardlake.operators.nearest import nearest_place

PLACES = [("Pole", 90.0, 10.0, 0.1, "PO"), ("Date line", 10.0, 179.9, 0.2, "DL"), ("Far south", -60.0, -120.0, 0.3, None),
          ("Twin b", 45.0, 5.0, 0.5, "TB"), ("Twin a", 45.0, 5.0, 0.5, "TA"), ("Twin a", 45.0, 5.0, 0.5, None), ("Minor", 45.0, 5.0, 0.4, "AA")]


def distance(a, b, c, d):
    a, b, c, d = map(math.radians, (a, b, c, d))
    h = math.sin((c - a) / 2) ** 2 + math.cos(a) * math.cos(c) * math.sin((d - b) / 2) ** 2
    return 2 * 6_371_008.8 * math.asin(math.sqrt(min(h, 1)))


def test_nearest_places_equal_brute_force(spark):
    rng = random.Random(1)
    points = [(90.0, -170.0), (-90.0, 0.0), (10.0, -179.9), (0.0, 0.0), (45.0, 5.0), (45.0, 5.0)]
    points += [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(60)]
    off = [(None, 1.0), (91.0, 0.0), (0.0, math.inf), (math.nan, 0.0), (0.0, -180.1)]
    reports = spark.createDataFrame([(i, *p) for i, p in enumerate(points + off)], "staging_id long, latitude double, longitude double")
    places = spark.createDataFrame([(*p, p[4] and p[4] + "X") for p in PLACES],
                                   "name string, latitude double, longitude double, importance double, country_iso2 string, country_iso3 string")
    got = {r["staging_id"]: r for r in nearest_place(reports, places).collect()}
    assert set(got) == set(range(len(points)))
    for i, p in enumerate(points):
        far, _, name, _, code = min((distance(*p, q[1], q[2]), -q[3], q[0], q[4] is None, q[4] or "") for q in PLACES)
        assert (got[i]["name"], got[i]["country_iso3"]) == (name, code + "X" if code else None) and abs(got[i]["distance_m"] - far) < 0.01
    assert nearest_place(reports, places.limit(0)).count() == 0
