"""Named jobs over a data folder of landed tables.

Each job takes a SparkSession and the folder holding the ``<table>.parquet`` datasets, reads what it
needs and returns a DataFrame. Jobs that write (staging appends, the warehouse load, exports) write
into a fresh folder under the session's checkpoint root and return what they wrote, read back.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardlake.functions import classify as cls
from hazardlake.functions import dates, fields
from hazardlake.functions import loss as lossf
from hazardlake.operators import coverage, dedup, nearest, place_reports, sequences
from hazardlake.operators import gazetteer as gaz
from hazardlake.operators import locations as locs
from hazardlake.operators import web
from hazardlake.plans import analytics, dashboard
from hazardlake.plans import warehouse as wh
from hazardlake.plans.facts import report_facts
from hazardlake.sources import packets, profiles, quakes, staging
from hazardlake.session import cut_lineage, fresh_folder
from hazardlake.streaming import streams
from hazardlake.tables import read_table, table_path


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_events")


# ---------------------------------------------------------------- column jobs over staging rows

def parse_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir)
    return raw.select("staging_id", lossf.parse_loss(F.col("economic_loss")).alias("economic_loss_usd"))


def parse_loss_rounded(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir)
    return raw.select("staging_id", lossf.parse_loss_rounded(F.col("economic_loss")).alias("economic_loss_usd"))


def classify_disaster(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir)
    c = cls.classify_disaster(F.col("disaster_type"))
    return raw.select("staging_id", c["disaster_group"].alias("disaster_group"),
                      c["disaster_type"].alias("disaster_type"), c["disaster_subtype"].alias("disaster_subtype"))


def infer_magnitude_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir)
    c = cls.classify_disaster(F.col("disaster_type"))
    return raw.select("staging_id", "magnitude_value",
                      cls.infer_magnitude_unit(F.col("magnitude_value"), F.col("magnitude_unit"),
                                               c["disaster_type"]).alias("magnitude_unit"))


# ---------------------------------------------------------------- dashboard analytics

def filter_master_events(spark: SparkSession, data_dir: str, start_date=None, end_date=None,
                         disaster_group=None) -> DataFrame:
    facts = report_facts(_raw(spark, data_dir))
    return analytics.filter_master_events(facts, start_date, end_date, disaster_group).select(
        "event_id", "event_time", "event_month", "disaster_group")


def monthly_by_group(spark: SparkSession, data_dir: str, start_date=None, end_date=None,
                     disaster_group=None) -> DataFrame:
    facts = report_facts(_raw(spark, data_dir))
    masters = analytics.filter_master_events(facts, start_date, end_date, disaster_group)
    return analytics.monthly_by_group(masters)


def monthly_impact(spark: SparkSession, data_dir: str, start_date=None, end_date=None,
                   disaster_group=None) -> DataFrame:
    return analytics.monthly_impact(monthly_by_group(spark, data_dir, start_date, end_date, disaster_group))


def kpi_totals(spark: SparkSession, data_dir: str, start_date=None, end_date=None) -> DataFrame:
    return analytics.kpi_totals(report_facts(_raw(spark, data_dir)), start_date, end_date)


def kpi_cards(spark: SparkSession, data_dir: str, start_date=None, end_date=None) -> DataFrame:
    return analytics.kpi_cards(kpi_totals(spark, data_dir, start_date, end_date))


# ---------------------------------------------------------------- feeds

def _packets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "event_packets")


def _profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "country_profiles")


def normalize_type(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _packets(spark, data_dir)
    return p.select("packet_id", F.col("event.event_type").alias("raw_type"),
                    cls.normalize_type(F.col("event.event_type")).alias("disaster_type"))


def parse_event_date(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    p = _packets(spark, data_dir)
    return p.select("packet_id", F.col("temporal.start_date").alias("start_date"),
                    dates.parse_event_date(F.col("temporal.start_date"), dates.as_of_column(as_of)).alias("event_time"))


def impact_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _packets(spark, data_dir)
    return p.select("packet_id", fields.packet_fatalities(F.col("impact.deaths")).alias("fatalities"),
                    fields.packet_affected(F.col("impact.injured"), F.col("impact.displaced")).alias("affected"))


def pick_location(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _packets(spark, data_dir)
    return p.select("packet_id", fields.pick_location(F.col("spatial.primary_location"),
                                                      F.col("spatial.affected_locations")).alias("location_text"))


def filter_packets(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    p = packets.with_skip_reason(_packets(spark, data_dir), dates.as_of_column(as_of))
    return p.select("packet_id", "timestamp", "kept", "skip_reason")


def normalize_packets(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    recs = packets.normalize_packets(_packets(spark, data_dir), dates.as_of_column(as_of))
    return recs.select("source_event_id", "timestamp", "event_time", "disaster_type", "location_text",
                       "fatalities", "affected", "source_name")


def filter_profile_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.filter_profile_rows(_profiles(spark, data_dir)).select(
        "resource_name", "year", "country", "iso3", "type_name", "subtype_name", "total_deaths",
        "total_affected", "damage_adjusted_usd", "damage_original_usd", "year_num")


def filter_profile_dates(spark: SparkSession, data_dir: str, start_date=None, end_date=None) -> DataFrame:
    valid = profiles.filter_profile_rows(_profiles(spark, data_dir))
    return profiles.filter_profile_dates(valid, start_date, end_date).select(
        "resource_name", "country", "type_name", "year_num", "event_date")


def profile_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.profile_labels(profiles.filter_profile_rows(_profiles(spark, data_dir)))


def raw_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    valid = profiles.filter_profile_rows(_profiles(spark, data_dir))
    return profiles.raw_payload(valid).select(
        "resource_name", "year", "raw_json", F.size(F.json_object_keys("raw_json")).alias("member_count"))


def format_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _profiles(spark, data_dir)
    damage = lossf.profile_damage(F.col("damage_adjusted_usd"), F.col("damage_original_usd"))
    return p.select("damage_adjusted_usd", "damage_original_usd", lossf.format_loss(damage).alias("economic_loss"))


def normalize_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    valid = profiles.filter_profile_rows(_profiles(spark, data_dir))
    return profiles.normalize_profiles(valid).drop("raw_json")


def _responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "quake_responses")


def report_bad_bodies(spark: SparkSession, responses: DataFrame) -> None:
    """Lists the responses that yield no features, with the reason, in a folder of their own."""
    quakes.quarantined_bodies(responses).write.mode("errorifexists").parquet(fresh_folder(spark, "quake-quarantine"))


def scan_geojson(spark: SparkSession, data_dir: str) -> DataFrame:
    responses = _responses(spark, data_dir)
    report_bad_bodies(spark, responses)
    return quakes.scan_geojson(responses).select(*quakes.SCAN_COLUMNS)


def find_feed_gaps(spark: SparkSession, data_dir: str, start="2010-01-01", end="2027-01-01",
                   min_magnitude: float = quakes.DEFAULT_MIN_MAGNITUDE) -> DataFrame:
    """Stretches of time to request again, because no usable response of the quake feed covers them."""
    windows = quakes.request_windows(_responses(spark, data_dir), min_magnitude)
    at = lambda t: F.lit(str(t)).cast("timestamp")
    return coverage.find_gaps(windows, at(start), at(end)).withColumnRenamed("failed", "failed_responses")


def epoch_to_time(spark: SparkSession, data_dir: str) -> DataFrame:
    f = quakes.scan_geojson(_responses(spark, data_dir))
    return f.select("response_id", "position", "time", dates.epoch_to_time(F.col("time")).alias("event_time"))


def normalize_quakes(spark: SparkSession, data_dir: str) -> DataFrame:
    recs = quakes.normalize_quakes(quakes.scan_geojson(_responses(spark, data_dir)))
    return recs.select("response_id", "position", "source_event_id", "event_time", "location_text", "latitude",
                       "longitude", "magnitude_value", "disaster_type", "magnitude_unit", "source_name")


def filter_quakes(spark: SparkSession, data_dir: str, start=None, end=None, min_magnitude: float = 4.0,
                  as_of=None) -> DataFrame:
    recs = quakes.normalize_quakes(quakes.scan_geojson(_responses(spark, data_dir)))
    return quakes.filter_quakes(recs, start, end, min_magnitude, as_of).select(
        "response_id", "position", "source_event_id", "event_time", "magnitude_value")


def join_quake_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    f = quakes.scan_geojson(_responses(spark, data_dir))
    joined = quakes.join_quake_losses(f, read_table(spark, data_dir, "quake_details"),
                                      read_table(spark, data_dir, "loss_documents"))
    return joined.select("response_id", "position", F.col("id").alias("source_event_id"), "loss_url",
                         "fatalities", "economic_loss")


# ---------------------------------------------------------------- gazetteer lookups and locations

def _gazetteer(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "gazetteer")


def _codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "country_codes")


def geocode(spark: SparkSession, data_dir: str) -> DataFrame:
    return gaz.geocode(_raw(spark, data_dir), _gazetteer(spark, data_dir))


def resolve_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return gaz.resolve_country(_raw(spark, data_dir), _gazetteer(spark, data_dir), _codes(spark, data_dir))


def geo_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    return gaz.place_distance(_raw(spark, data_dir), _gazetteer(spark, data_dir))


def known_locations(gazetteer: DataFrame) -> DataFrame:
    """One known location per distinct gazetteer point, id = 0-based rank by (latitude, longitude)."""
    pts = gazetteer.select("latitude", "longitude").distinct()
    ranked = wh.global_positions(pts, [F.col("latitude").asc(), F.col("longitude").asc()])
    return ranked.select((F.col("position") - 1).cast("bigint").alias("location_id"), "latitude", "longitude")


def radius_join(spark: SparkSession, data_dir: str, radius_m: float = 1_000.0) -> DataFrame:
    gz = _gazetteer(spark, data_dir)
    probes = gaz.geocode(_raw(spark, data_dir), gz).where(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    return locs.nearest_known(probes, known_locations(gz), radius_m)


def reverse_geocode(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest known place of every report with coordinates, its country and how far away it is."""
    places = gaz.attach_country(_gazetteer(spark, data_dir).withColumn("g_country_iso2", F.col("country_iso2")), _codes(spark, data_dir))
    return nearest.nearest_place(_raw(spark, data_dir), places).withColumnRenamed("name", "place_name").select(
        "staging_id", "place_name", "country_iso3", "distance_m")


def _timed_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir).where(F.col("event_time").isNotNull())
    placed = gaz.fill_coordinates(gaz.attach_place(raw, _gazetteer(spark, data_dir)))
    return gaz.attach_country(placed, _codes(spark, data_dir))


def upsert_locations(spark: SparkSession, data_dir: str, radius_m: float = 1_000.0) -> DataFrame:
    reports = _timed_reports(spark, data_dir).select(
        "staging_id", "ingested_at", "latitude", "longitude", "location_text", "country_iso3")
    snapped = cut_lineage(locs.snap_locations(reports, radius_m))
    wh.append_new(wh.location_rows(snapped), os.path.join(fresh_folder(spark, "locations"), "location_dim"), ["location_id"])
    return snapped.select(*locs.SNAP_COLUMNS)


# ---------------------------------------------------------------- warehouse load

def _ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "load_ledger")


def scan_pending(spark: SparkSession, data_dir: str) -> DataFrame:
    return wh.pending(_raw(spark, data_dir), _ledger(spark, data_dir))


def oldest_pending(spark: SparkSession, data_dir: str, n: int = 1000) -> DataFrame:
    return wh.oldest_pending(wh.pending(_raw(spark, data_dir), _ledger(spark, data_dir)), n)


def transform_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    out = wh.transform_staging(_raw(spark, data_dir), _gazetteer(spark, data_dir), _codes(spark, data_dir))
    return out.select("staging_id", "economic_loss_usd", "latitude", "longitude", "country_iso3", "disaster_group",
                      F.col("class_type").alias("disaster_type"), "disaster_subtype", "magnitude_value",
                      F.col("magnitude_unit_inferred").alias("magnitude_unit"))


def validate_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    out = wh.validate(_raw(spark, data_dir))
    wh.set_rejected_aside(out, fresh_folder(spark, "rejected"))
    return out.select("staging_id", F.col("reject_reason").isNull().alias("valid"), "reject_reason")


def _load(spark: SparkSession, data_dir: str) -> tuple[DataFrame, str]:
    warehouse = fresh_folder(spark, "warehouse")
    results = wh.run_load(spark, _raw(spark, data_dir), _ledger(spark, data_dir), _gazetteer(spark, data_dir),
                          _codes(spark, data_dir), warehouse)
    return results, warehouse


def run_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load(spark, data_dir)[0]


def retry_failed_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load again the reports whose every earlier attempt failed; one row per retried report."""
    raw, ledger = _raw(spark, data_dir), _ledger(spark, data_dir)
    results = wh.run_load(spark, raw, ledger, _gazetteer(spark, data_dir), _codes(spark, data_dir),
                          fresh_folder(spark, "warehouse"), retry_failed=True)
    tried = wh.failed(raw.select("staging_id"), ledger)
    return tried.join(results, "staging_id").select(
        "staging_id", "attempts", "last_failed_at", "status", "reject_reason", "event_time", "disaster_group",
        "disaster_type", "disaster_subtype", "fatalities_total", "economic_loss_usd", "affected_total")


def refresh_dashboard(spark: SparkSession, data_dir: str, start_date=None, end_date=None, disaster_group=None,
                      n: int = 20) -> DataFrame:
    """Load every staged report into a new warehouse, then answer all dashboard panels from its tables."""
    warehouse = fresh_folder(spark, "warehouse")
    wh.run_load(spark, _raw(spark, data_dir), _ledger(spark, data_dir).limit(0), _gazetteer(spark, data_dir),
                _codes(spark, data_dir), warehouse)
    return dashboard.panels(spark, warehouse, start_date, end_date, disaster_group, n)


def _loaded_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    _, warehouse = _load(spark, data_dir)
    return spark.read.parquet(os.path.join(warehouse, name))


def load_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _loaded_table(spark, data_dir, "event_fact").drop("event_month")


def load_magnitudes(spark: SparkSession, data_dir: str) -> DataFrame:
    return _loaded_table(spark, data_dir, "magnitude_dim")


def load_source_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return _loaded_table(spark, data_dir, "source_audit_dim").drop("ingest_timestamp", "batch_id")


def load_junction(spark: SparkSession, data_dir: str) -> DataFrame:
    return _loaded_table(spark, data_dir, "event_source_junction")


def monthly_by_group_loaded(spark: SparkSession, data_dir: str, start_date=None, end_date=None,
                            disaster_group=None) -> DataFrame:
    """The dashboard series served from the star schema: load the pending reports, then read the
    month-partitioned fact table joined to the type dimension, pruning months by the date filter."""
    _, warehouse = _load(spark, data_dir)
    facts = spark.read.parquet(os.path.join(warehouse, "event_fact"))
    types = spark.read.parquet(os.path.join(warehouse, "event_type_dim"))
    masters = analytics.filter_master_events(analytics.loaded_masters(facts, types), start_date, end_date,
                                             disaster_group)
    return analytics.monthly_by_group(masters)


def mark_processed(spark: SparkSession, data_dir: str) -> DataFrame:
    _, warehouse = _load(spark, data_dir)
    before = _ledger(spark, data_dir)
    after = before.unionByName(spark.read.parquet(os.path.join(warehouse, "load_ledger")))
    return wh.ledger_status(_raw(spark, data_dir), before, after)


def etl_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return wh.etl_summary(_ledger(spark, data_dir))


def write_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    facts = report_facts(_raw(spark, data_dir))
    path = os.path.join(fresh_folder(spark, "event-fact"), "event_fact")
    wh.write_facts(facts, path)
    back = spark.read.parquet(path)
    return (back.groupBy("event_month").agg(F.count(F.lit(1)).alias("fact_count"),
                                            F.min("event_time").alias("min_event_time"),
                                            F.max("event_time").alias("max_event_time"))
            .orderBy("event_month"))


def upsert_event_types(spark: SparkSession, data_dir: str) -> DataFrame:
    c = cls.classify_disaster(F.col("disaster_type"))
    triples = _raw(spark, data_dir).select(c["disaster_group"].alias("disaster_group"),
                                           c["disaster_type"].alias("disaster_type"),
                                           c["disaster_subtype"].alias("disaster_subtype"))
    path = os.path.join(fresh_folder(spark, "event-types"), "event_type_dim")
    wh.append_new(wh.seed_event_types(spark), path, ["event_type_id"])
    wh.append_new(wh.upsert_event_types(spark.read.parquet(path), triples), path, ["event_type_id"])
    return spark.read.parquet(path)


def disaster_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.disaster_groups(upsert_event_types(spark, data_dir))


# ---------------------------------------------------------------- deduplication and the master view

def dedup_candidates(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """(nodes, candidates): every fact, and the facts that can match (not country-year aggregates,
    both coordinates after the gazetteer fill), typed by classification."""
    raw = _raw(spark, data_dir).where(F.col("event_time").isNotNull())
    c = cls.classify_disaster(F.col("disaster_type"))
    placed = gaz.fill_coordinates(gaz.attach_place(raw, _gazetteer(spark, data_dir)))
    nodes = placed.select(F.col("staging_id").alias("event_id"), "event_time", "source_name",
                          c["disaster_type"].alias("disaster_type"), "latitude", "longitude")
    candidates = nodes.where((F.col("source_name") != profiles.SOURCE_NAME) & F.col("latitude").isNotNull()
                             & F.col("longitude").isNotNull())
    return nodes, candidates


def duplicate_pairs(spark: SparkSession, data_dir: str, hours: float = 48.0, meters: float = 100_000.0) -> DataFrame:
    _, candidates = dedup_candidates(spark, data_dir)
    return dedup.duplicate_pairs(candidates, hours, meters)


def elect_masters(spark: SparkSession, data_dir: str, hours: float = 48.0, meters: float = 100_000.0) -> DataFrame:
    nodes, candidates = dedup_candidates(spark, data_dir)
    return dedup.elect_masters(nodes, candidates, hours, meters).drop("master_time")


def _clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return cut_lineage(elect_masters(spark, data_dir))


def dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    clusters = _clusters(spark, data_dir)
    facts = report_facts(_raw(spark, data_dir)).drop("is_master_event")
    folder = fresh_folder(spark, "dedup")
    snapshot = facts.join(clusters.select("event_id", "is_master_event", "master_event_id", "cluster_size"), "event_id")
    wh.write_facts(snapshot, os.path.join(folder, "event_fact"))
    junction = clusters.select("event_id", "master_event_id").join(
        facts.select("event_id", "event_time"), "event_id")
    (junction.select(F.coalesce("master_event_id", "event_id").alias("event_id"),
                     F.col("event_id").alias("source_record_id"), F.lit(1.0).alias("contribution_weight"))
     .write.mode("errorifexists").parquet(os.path.join(folder, "event_source_junction")))
    back = spark.read.parquet(os.path.join(folder, "event_fact"))
    return back.select("event_id", "is_master_event", "master_event_id", F.col("cluster_size").cast("bigint"))


def event_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    clusters = _clusters(spark, data_dir)
    src = _raw(spark, data_dir).select(F.col("staging_id").alias("event_id"), "source_name")
    members = clusters.join(src, "event_id").select(
        F.coalesce("master_event_id", "event_id").alias("master"), "source_name")
    per_master = members.groupBy("master").agg(F.array_sort(F.collect_set("source_name")).alias("sources"),
                                                F.count(F.lit(1)).alias("report_count"))
    return per_master.select(F.col("master").alias("event_id"), "sources", "report_count")


def monthly_by_group_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    clusters = _clusters(spark, data_dir).select("event_id", F.col("is_master_event").alias("is_master"))
    facts = report_facts(_raw(spark, data_dir)).join(clusters, "event_id").withColumn(
        "is_master_event", F.col("is_master"))
    return analytics.monthly_by_group(analytics.filter_master_events(facts))


def reconcile_country_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deaths per country, year and type: what the country profiles say beside the single events of other feeds."""
    raw = _raw(spark, data_dir).where(F.col("event_time").isNotNull())
    profile = F.coalesce(F.col("source_name") == profiles.SOURCE_NAME, F.lit(False))
    totals = raw.where(profile).dropDuplicates([c for c in raw.columns if c not in ("staging_id", "ingested_at", "raw_json")])
    singles = _clusters(spark, data_dir).where("is_master_event").select(F.col("event_id").alias("staging_id"))
    events = raw.where(~profile).join(singles, "staging_id")
    both = totals.withColumn("profile", F.lit(True)).unionByName(events.withColumn("profile", F.lit(False)))
    both = gaz.attach_country(gaz.attach_place(both, _gazetteer(spark, data_dir)), _codes(spark, data_dir))
    return analytics.reconcile_country_years(both.withColumn("disaster_type", cls.classify_disaster(F.col("disaster_type"))["disaster_type"]))


def _placed_facts(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """(facts, locations) from one scan of the staging rows: fact columns with the source name, and each
    report's location (first writer wins) after the gazetteer fill."""
    placed = _timed_reports(spark, data_dir)
    facts = report_facts(placed.select("staging_id", "event_time", "disaster_type", "fatalities", "economic_loss",
                                       "affected", "magnitude_value", "magnitude_unit", "source_name"),
                         keep=["source_name"])
    located = locs.snap_locations(placed.select("staging_id", "ingested_at", "latitude", "longitude",
                                                "location_text", "country_iso3"))
    return facts, located.select(F.col("staging_id").alias("event_id"), "location_name", "country_iso3",
                                 "latitude", "longitude")


def _master_columns(df: DataFrame) -> DataFrame:
    return df.select("event_id", "event_time", F.lit(None).cast("timestamp").alias("event_time_end"),
                     "fatalities_total", "economic_loss_usd", "affected_total", "disaster_group", "disaster_type",
                     "disaster_subtype", "location_name", F.lit(None).cast("string").alias("city"),
                     F.lit(None).cast("string").alias("state"), "country_iso3", "latitude", "longitude",
                     "magnitude", F.when(F.col("magnitude").isNotNull(), F.col("magnitude_unit")).alias("magnitude_unit"),
                     F.array("source_name").alias("sources"))


def master_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Master facts with type, location (first writer wins), magnitude and sources (one audit row each)."""
    facts, located = _placed_facts(spark, data_dir)
    return _master_columns(facts.join(located, "event_id", "left"))


def master_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return master_view(spark, data_dir)


def recent_events(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The newest n masters; facts and locations are both cut to the top n before they are joined."""
    facts, located = _placed_facts(spark, data_dir)
    top = cut_lineage(facts.orderBy(F.col("event_time").desc(), F.col("event_id").asc()).limit(n))
    # At most n ids. The planner moves this filter down to the reports, ahead of the joins that give them their locations.
    newest = located.join(F.broadcast(top.select("event_id")), "event_id", "left_semi")
    return analytics.recent_events(top.join(newest, "event_id", "left"), n)


def format_report(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    return analytics.format_report(recent_events(spark, data_dir, n))


# ---------------------------------------------------------------- web extraction

def _hits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "search_hits")


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "crawled_pages")


def _answers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_responses")


def unwrap_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    return web.resolve_hits(_hits(spark, data_dir)).select("request_id", "rank", "url", "domain")


def top_search_hits(spark: SparkSession, data_dir: str, max_urls: int = 5) -> DataFrame:
    return web.top_search_hits(_hits(spark, data_dir), max_urls)


def scan_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return web.scan_pages(_pages(spark, data_dir), _hits(spark, data_dir))


def extract_paragraphs(spark: SparkSession, data_dir: str) -> DataFrame:
    return web.extract_paragraphs(scan_pages(spark, data_dir))


def number_paragraphs(spark: SparkSession, data_dir: str) -> DataFrame:
    return web.number_paragraphs(extract_paragraphs(spark, data_dir))


def context_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return web.context_batches(extract_paragraphs(spark, data_dir))


def gather_place_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """What all crawled pages say about each place, every distinct text once."""
    paragraphs = extract_paragraphs(spark, data_dir).select("url", "domain", F.explode("paragraphs").alias("text"))
    return place_reports.gather_place_reports(paragraphs, _gazetteer(spark, data_dir))


def plan_model_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The contexts that still have to go to the extraction model."""
    fetched = _pages(spark, data_dir).select("request_id", "rank", "fetched_at")
    return web.plan_model_calls(extract_paragraphs(spark, data_dir), fetched, _answers(spark, data_dir))


def parse_model_output(spark: SparkSession, data_dir: str) -> DataFrame:
    return web.model_events(_answers(spark, data_dir)).select(*web.PARSED_COLUMNS)


def build_packets(spark: SparkSession, data_dir: str) -> DataFrame:
    packets_df = web.build_packets(web.model_events(_answers(spark, data_dir)), _hits(spark, data_dir))
    return packets_df.select("request_id", "attempt", "event_index", "packet_id", "event_type", "severity",
                             "confidence", "start_date", "is_ongoing", "primary_location", "num_locations", "deaths",
                             "injured", "displaced", "total_affected", "source_url", "source_domain", "priority",
                             "requires_time_normalization")


def extract_events(spark: SparkSession, data_dir: str, model=None) -> DataFrame:
    """The distinct events, twelve fields each, that a model finds in every request's context."""
    answers = _context_answers(spark, data_dir, context_batches(spark, data_dir), model)
    return web.model_events(answers).select(*web.EXTRACTED_COLUMNS)


def _context_answers(spark: SparkSession, data_dir: str, contexts: DataFrame, model) -> DataFrame:
    """A live ``model``'s answer to each context, asked once; without a model, the latest recorded answer."""
    if model is None:
        return web.latest_attempts(_answers(spark, data_dir)).join(contexts.select("request_id"), "request_id", "left_semi")
    topics = _hits(spark, data_dir).groupBy("request_id").agg(F.min("topic").alias("topic"))
    return cut_lineage(web.call_model(contexts.join(topics, "request_id", "left"), model))


def trace_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """The paragraphs that the events of each request's latest answer cite, and citations that lead nowhere."""
    events = web.model_events(web.latest_attempts(_answers(spark, data_dir)))
    return web.trace_evidence(events, number_paragraphs(spark, data_dir))


def extraction_funnel(spark: SparkSession, data_dir: str, max_urls: int = 5, as_of=None) -> DataFrame:
    hits = _hits(spark, data_dir)
    paragraphs = extract_paragraphs(spark, data_dir)
    events = web.model_events(_answers(spark, data_dir))
    return web.extraction_funnel(hits, web.top_search_hits(hits, max_urls), paragraphs,
                                 web.context_batches(paragraphs), _answers(spark, data_dir), events, web.build_packets(events, hits),
                                 dates.as_of_column(as_of))


def pages_to_packets(spark: SparkSession, data_dir: str, max_urls: int = 5, as_of=None, model=None) -> DataFrame:
    """The whole web chain per request: hits, pages, paragraphs, context, answer, events, packets.

    Only requests whose pages yielded context reach the model. Returns one row per request: how much each
    step found, and the packets of its latest answer in the event-packet message layout.
    """
    hits = _hits(spark, data_dir)
    top = web.top_search_hits(hits, max_urls)
    pages = _pages(spark, data_dir).join(top.select("request_id", "rank"), ["request_id", "rank"], "left_semi")
    paragraphs = web.extract_paragraphs(web.scan_pages(pages, hits))
    contexts = web.context_batches(paragraphs)
    answers = _context_answers(spark, data_dir, contexts, model)
    events, now = web.model_events(answers), dates.as_of_column(as_of)
    built = web.build_packets(events, hits)
    funnel = web.extraction_funnel(hits, top, paragraphs, contexts, answers, events, built, now)
    return web.run_reports(funnel, web.packet_messages(built, now))


# ---------------------------------------------------------------- ingestion into staging

def _staging_target(spark: SparkSession) -> str:
    return os.path.join(fresh_folder(spark, "staging"), "raw_events")


def _ingest(spark: SparkSession, data_dir: str, records: DataFrame) -> DataFrame:
    """Stage the distinct records that raw_events does not hold yet; returns the appended rows."""
    written, _ = staging.stage(staging.to_record_schema(records), _raw(spark, data_dir), _staging_target(spark))
    return written


def ingest_quake_responses(spark: SparkSession, data_dir: str, start=None, end=None, min_magnitude: float = 4.0,
                           as_of=None) -> DataFrame:
    responses = _responses(spark, data_dir)
    report_bad_bodies(spark, responses)
    recs = quakes.quake_records(responses, read_table(spark, data_dir, "quake_details"),
                                read_table(spark, data_dir, "loss_documents"), start, end, min_magnitude, as_of)
    written = _ingest(spark, data_dir, recs)
    return written.select("source_event_id", "event_time", "location_text", "latitude", "longitude",
                          "magnitude_value", "fatalities", "economic_loss", "staging_id", "raw_json")


def upsert_quake_features(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Merge every landed response into the feature table in folder ``table`` (by default a new one); its current rows."""
    return quakes.merge_features(_responses(spark, data_dir), table or fresh_folder(spark, "quake-features"))


def find_aftershocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current version of every quake as mainshock, foreshock or aftershock of its sequence."""
    return sequences.find_sequences(upsert_quake_features(spark, data_dir))


def ingest_country_profiles(spark: SparkSession, data_dir: str, start_date=None, end_date=None) -> DataFrame:
    recs = profiles.profile_records(_profiles(spark, data_dir), start_date, end_date)
    written = _ingest(spark, data_dir, recs)
    return written.select("source_event_id", "event_time", "location_text", "disaster_type", "fatalities",
                          "affected", "economic_loss", "staging_id", "raw_json")


def ingest_web_packets(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    recs = packets.normalize_packets(_packets(spark, data_dir), dates.as_of_column(as_of))
    written = _ingest(spark, data_dir, recs)
    return written.select("source_event_id", "event_time", "disaster_type", "location_text", "fatalities",
                          "affected", "staging_id", "raw_json")


def stage_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage every raw_events row as a new submission into an empty staging table."""
    submissions = staging.to_record_schema(_raw(spark, data_dir))
    target = _staging_target(spark)
    empty = spark.createDataFrame([], staging.STAGING_DDL)
    written, _ = staging.stage(submissions, empty, target, staging.FULL_FIELDS)
    return written.withColumn("processed", F.lit(False))


def feed_records(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """The distinct records of all three feeds in the shared schema, payloads included."""
    feeds = (quakes.quake_records(_responses(spark, data_dir), read_table(spark, data_dir, "quake_details"),
                                  read_table(spark, data_dir, "loss_documents"), as_of=as_of),
             profiles.profile_records(_profiles(spark, data_dir)),
             packets.normalize_packets(_packets(spark, data_dir), dates.as_of_column(as_of)))
    return reduce(DataFrame.unionByName, [staging.distinct_records(staging.to_record_schema(f)) for f in feeds])


def union_sources(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Records the three feeds would stage into an empty staging table, side by side in one schema."""
    return feed_records(spark, data_dir, as_of).drop("raw_json")


def export_json(spark: SparkSession, data_dir: str) -> DataFrame:
    out = os.path.join(fresh_folder(spark, "export"), "records")
    staging.export_json(_raw(spark, data_dir), out)
    return staging.read_export(spark, out)


# ---------------------------------------------------------------- streams

def stream_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = fresh_folder(spark, "stream-etl")
    path = streams.stream_etl(spark, table_path(data_dir, "raw_events"), _ledger(spark, data_dir),
                              _gazetteer(spark, data_dir), _codes(spark, data_dir), os.path.join(folder, "warehouse"),
                              os.path.join(folder, "checkpoint"))
    return spark.read.parquet(path)


def stream_packets(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    folder = fresh_folder(spark, "stream-packets")
    target = os.path.join(folder, "raw_events")
    streams.stream_packets(spark, table_path(data_dir, "event_packets"), _raw(spark, data_dir), target,
                           os.path.join(folder, "checkpoint"), dates.as_of_column(as_of))
    return spark.read.parquet(target).select("source_event_id", "event_time", "disaster_type", "location_text",
                                             "fatalities", "affected", "staging_id", "raw_json")


def stream_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = fresh_folder(spark, "stream-monthly")
    out = streams.stream_monthly(spark, table_path(data_dir, "raw_events"), os.path.join(folder, "series"),
                                 os.path.join(folder, "checkpoint"))
    return streams.latest_snapshot(spark, out).orderBy("time_bucket", "disaster_group")
