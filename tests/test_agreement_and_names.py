"""Weights of sources and approximate place names, on made-up rows, against plain versions."""

import random
from hazardlake.operators.fuzzy_places import match_names


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_approximate_names_equal_all_pairs(spark):
    rng = random.Random(3)
    known = ["Santa Rosa", "Santa Rita", "San", "Sao Tomé", "Lima", "Limas", " LIMA (old)", "", "Aachen, west", "aaaaaaaaaa"]
    places = [(n, float(i), 0.0, 0.5 if i % 2 else 0.7, None if i % 3 else "XX", None) for i, n in enumerate(known)]
    keys = [(n.split("(")[0].split(",")[0].strip().lower(), p) for n, p in zip(known, places)]
    names = {None, "", "san", "sa", "lim", "lima", "santa rota", "sao tome", "aaaaaaaa", "aaaaaaaaaaaa"}
    for key, _ in keys * 6:
        s = list(key)
        for _ in range(rng.randrange(4)):
            i = rng.randrange(len(s) + 1)
            s[i:i + rng.randrange(2)] = rng.choice(["", "a", "é", "s"])
        names.add("".join(s))
    expected = {}
    for n in filter(None, names):
        near = [(edits(n, k), -p[3], p[1], p[0]) for k, p in keys if k]
        near = [x for x in near if x[0] <= (0 if len(n) <= 3 else 1 if len(n) <= 7 else 2)]
        if near:
            expected[n] = min(near)[0], min(near)[3], "approximate" if min(near)[0] else "exact"
    found = match_names(spark.createDataFrame([(n,) for n in names], "lookup_name string"), spark.createDataFrame(
        places, "name string, latitude double, longitude double, importance double, country_iso2 string, country_iso3 string"))
    assert {r["lookup_name"]: (r["edits"], r["place"]["name"], r["geocode_confidence"]) for r in found.collect()} == expected
