"""Feed jobs against plain Python readings of the same landed rows."""

import datetime as dt
import json
import math
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd

from hazardlake.plans import jobs
from tests.compare import assert_same, duckdb_result

UTC = dt.timezone.utc


def features(data_dir):
    resp = duckdb_result(data_dir, "SELECT response_id, body FROM quake_responses")
    out = []
    for rid, body in zip(resp["response_id"], resp["body"]):
        try:
            doc = json.loads(body)
        except ValueError:
            continue
        feats = doc.get("features") if isinstance(doc, dict) else None
        if not isinstance(feats, list):
            continue
        for i, f in enumerate(feats):
            f = f if isinstance(f, dict) else {}
            props = f.get("properties") if isinstance(f.get("properties"), dict) else {}
            geom = f.get("geometry") if isinstance(f.get("geometry"), dict) else {}
            coords = geom.get("coordinates")
            out.append(dict(response_id=rid, position=i, id=f.get("id"), mag=props.get("mag"),
                            time=props.get("time"), place=props.get("place"), detail=props.get("detail"),
                            coordinates=[float(c) for c in coords] if isinstance(coords, list) else None,
                            properties_null="properties" in f and f["properties"] is None,
                            geometry_null="geometry" in f and f["geometry"] is None,
                            place_missing="place" not in props, updated=props.get("updated")))
    return out


def epoch(ms):
    if ms in (None, 0):
        return None
    return dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms)


def normalized(feats):
    rows = []
    for f in feats:
        if f["properties_null"] or f["geometry_null"]:
            continue
        c = f["coordinates"] or []
        rows.append(dict(response_id=f["response_id"], position=f["position"], source_event_id=f["id"],
                         event_time=epoch(f["time"]), location_text="" if f["place_missing"] else f["place"],
                         latitude=c[1] if len(c) > 1 else None, longitude=c[0] if len(c) > 0 else None,
                         magnitude_value=None if f["mag"] is None else float(f["mag"]), detail=f["detail"]))
    return rows


def test_scan_geojson_equals_json_module(spark, sf_small):
    cols = ["response_id", "position", "id", "mag", "time", "place", "detail", "coordinates", "properties_null",
            "geometry_null"]
    expected = pd.DataFrame([{k: f[k] for k in cols} for f in features(sf_small)], columns=cols)
    expected["mag"] = expected["mag"].astype(float)
    assert_same(jobs.scan_geojson(spark, sf_small).drop("feature_json"), expected)


def test_normalize_quakes_equals_json_module(spark, sf_small):
    rows = normalized(features(sf_small))
    cols = ["response_id", "position", "source_event_id", "event_time", "location_text", "latitude", "longitude",
            "magnitude_value"]
    expected = pd.DataFrame([{k: r[k] for k in cols} for r in rows], columns=cols)
    expected["disaster_type"] = "Earthquake"
    expected["magnitude_unit"] = "Richter"
    expected["source_name"] = "USGS-EARTHQUAKE"
    assert_same(jobs.normalize_quakes(spark, sf_small), expected)


def loss_lookup(data_dir):
    details = duckdb_result(data_dir, "SELECT url, properties FROM quake_details")
    addr = {}
    for url, props in zip(details["url"], details["properties"]):
        a = None
        try:
            a = props["products"]["losspager"][0]["contents"]
            a = dict(a) if not isinstance(a, dict) else a
            a = a.get("json/losses.json")
            a = a["url"] if a is not None else None
        except (TypeError, KeyError, IndexError):
            a = None
        if a is not None:
            addr[url] = a if url not in addr or addr[url] is None else min(addr[url], a)
        else:
            addr.setdefault(url, None)
    docs = duckdb_result(data_dir, "SELECT url, fatalities.estimated AS f, economic.estimated AS e FROM loss_documents")
    doc = {u: (f, e) for u, f, e in zip(docs["url"], docs["f"], docs["e"])}
    return addr, doc


def losses_for(detail, addr, doc):
    a = addr.get(detail)
    if a is None or a not in doc:
        return a, None, None
    f, e = doc[a]
    f = None if f is None or (isinstance(f, float) and math.isnan(f)) else int(f)
    e = None if e is None or (isinstance(e, float) and math.isnan(e)) or e == 0 else repr(float(e)) + "M"
    return a, f, e


def test_join_quake_losses_equals_lookup(spark, sf_small):
    addr, doc = loss_lookup(sf_small)
    rows = []
    for f in features(sf_small):
        a, fat, econ = losses_for(f["detail"], addr, doc)
        rows.append((f["response_id"], f["position"], f["id"], a, fat, econ))
    expected = pd.DataFrame(rows, columns=["response_id", "position", "source_event_id", "loss_url", "fatalities",
                                           "economic_loss"])
    assert_same(jobs.join_quake_losses(spark, sf_small), expected)


IDENTITY = ["source_event_id", "event_time", "location_text", "latitude", "longitude", "magnitude_value",
            "fatalities", "economic_loss"]


def test_ingest_quakes_appends_only_new_distinct_records(spark, sf_small):
    addr, doc = loss_lookup(sf_small)
    now = dt.datetime.now(UTC).replace(tzinfo=None)
    recs = set()
    for r in normalized(features(sf_small)):
        t, m = r["event_time"], r["magnitude_value"]
        if t is None or m is None or not (dt.datetime(2010, 1, 1) <= t <= now) or m < 4.0:
            continue
        _, fat, econ = losses_for(r["detail"], addr, doc)
        recs.add((r["source_event_id"], pd.Timestamp(t).isoformat(), r["location_text"], r["latitude"],
                  r["longitude"], m, fat, econ))
    raw = duckdb_result(sf_small, "SELECT * FROM raw_events WHERE source_name = 'USGS-EARTHQUAKE' "
                                  "AND disaster_type = 'Earthquake' AND magnitude_unit = 'Richter' AND affected IS NULL")
    staged = set()
    for r in raw.itertuples(index=False):
        t = None if pd.isna(r.event_time) else pd.Timestamp(r.event_time).tz_convert("UTC").tz_localize(None).isoformat()
        staged.add((r.source_event_id, t, r.location_text, None if pd.isna(r.latitude) else r.latitude,
                    None if pd.isna(r.longitude) else r.longitude,
                    None if pd.isna(r.magnitude_value) else r.magnitude_value,
                    None if pd.isna(r.fatalities) else int(r.fatalities),
                    None if r.economic_loss is None else r.economic_loss))
    fresh = sorted(recs - staged, key=repr)
    expected = pd.DataFrame(fresh, columns=IDENTITY)
    expected["event_time"] = pd.to_datetime(expected["event_time"], format="ISO8601")
    got = jobs.ingest_quake_responses(spark, sf_small).select(*IDENTITY)
    assert_same(got, expected)


def two_places(d: Decimal) -> str:
    return str(d.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


def number_text(s):
    import re
    if s is None:
        return None
    t = s.strip()
    if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", t):
        return None
    return Decimal(t)


def short_loss(adj, orig):
    a = number_text(adj)
    d = a if a is not None and a != 0 else number_text(orig)
    if d is None:
        return None
    for scale, suffix in ((Decimal(10) ** 9, "B"), (Decimal(10) ** 6, "M"), (Decimal(10) ** 3, "K")):
        if d >= scale:
            return two_places(d / scale) + suffix
    return two_places(d)


def test_format_loss_equals_decimal_arithmetic(spark, sf_small):
    p = duckdb_result(sf_small, "SELECT damage_adjusted_usd, damage_original_usd FROM country_profiles")
    p["economic_loss"] = [short_loss(a, o) for a, o in zip(p["damage_adjusted_usd"], p["damage_original_usd"])]
    assert_same(jobs.format_loss(spark, sf_small), p)


def test_feature_table_keeps_newest_revision(spark, sf_small):
    feats = [f for f in features(sf_small) if not f["properties_null"] and not f["geometry_null"] and f["id"]]
    fetched = duckdb_result(sf_small, "SELECT response_id, fetched_at FROM quake_responses")
    fa = dict(zip(fetched["response_id"], fetched["fetched_at"]))
    best, count = {}, {}
    for f in feats:
        key = (f["updated"] is not None, f["updated"] or 0, fa[f["response_id"]], f["response_id"])
        count[f["id"]] = count.get(f["id"], 0) + 1
        if f["id"] not in best or key > best[f["id"]][0]:
            best[f["id"]] = (key, f)
    rows = []
    for fid, (_, f) in best.items():
        c = f["coordinates"] or []
        rows.append((fid, epoch(f["time"]), epoch(f["updated"]), None if f["mag"] is None else float(f["mag"]),
                     f["place"], c[1] if len(c) > 1 else None, c[0] if len(c) > 0 else None, f["response_id"],
                     count[fid]))
    expected = pd.DataFrame(rows, columns=["feature_id", "event_time", "updated_at", "magnitude", "place", "latitude",
                                           "longitude", "response_id", "version_count"])
    assert_same(jobs.upsert_quake_features(spark, sf_small), expected)
