"""Web extraction as table operators: search hits, crawled pages, paragraphs, model answers, packets.

Pages are read by ``html_text`` with a stack of open elements: the text of each <p> is taken, lists and tables
inside it included, and script, style, nav, footer and header elements are left out. Model answers are parsed into
VARIANT values, which keep absent keys apart from explicit nulls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazardlake.functions.dates import parse_event_date
from hazardlake.functions.urls import unwrap_redirect, url_authority
from hazardlake.operators.html_text import decode_entities, paragraph_texts
from hazardlake.operators.topk import first_k_per_group
from hazardlake.session import ship_package

MIN_PARAGRAPH_CHARS = 50
CONTEXT_PARAGRAPHS = 50
DEFAULT_MAX_URLS = 5
# Domains whose hits are flagged as trusted news or agency sources.
TRUSTED_DOMAINS = [
    "thehindu.com", "ndtv.com", "indianexpress.com", "hindustantimes.com", "timesofindia.indiatimes.com",
    "ndma.gov.in", "bbc.com", "reuters.com", "aljazeera.com",
]


# ---------------------------------------------------------------- hits and pages

def resolve_hits(hits: DataFrame) -> DataFrame:
    """Adds address (href, else link), url (redirects unwrapped) and domain."""
    address = F.coalesce(F.col("href"), F.col("link"))
    url = unwrap_redirect(address)
    return hits.withColumns({"address": address, "url": url}).withColumn("domain", url_authority(F.col("url")))


def is_trusted(domain: Column) -> Column:
    return F.exists(F.array(*[F.lit(d) for d in TRUSTED_DOMAINS]), lambda d: domain.contains(d))


def top_search_hits(hits: DataFrame, max_urls: int = DEFAULT_MAX_URLS) -> DataFrame:
    """Per request, the ``max_urls`` lowest-ranked hits that have an address, numbered from 1."""
    resolved = resolve_hits(hits.dropDuplicates(["request_id", "rank"])).where(F.col("address").isNotNull())
    kept = first_k_per_group(resolved, ["request_id"], [F.col("rank").asc()], max_urls,
                             salt_by=F.col("rank"))
    return kept.select("request_id", "position", "rank", "url", "domain",
                       F.coalesce("title", F.lit("")).alias("title"), F.coalesce("body", F.lit("")).alias("snippet"),
                       is_trusted(F.col("domain")).alias("is_trusted"))


def scan_pages(pages: DataFrame, hits: DataFrame) -> DataFrame:
    """Successfully crawled pages with the hit's title (else the page's, else '') and snippet (else '')."""
    hit = hits.select("request_id", "rank", F.col("title").alias("hit_title"), F.col("body").alias("hit_body")) \
        .dropDuplicates(["request_id", "rank"])
    return (pages.where(F.col("html").isNotNull()).join(hit, ["request_id", "rank"], "left")
            .select("request_id", "rank", "url",
                    F.coalesce("hit_title", "title", F.lit("")).alias("title"),
                    F.coalesce("hit_body", F.lit("")).alias("snippet"), "domain", "html"))


def extract_paragraphs(scanned: DataFrame) -> DataFrame:
    """One row per page with at least one kept paragraph."""
    ship_package(scanned.sparkSession)
    found = scanned.select("request_id", "rank", "url", "title", "domain",
                           paragraph_texts(F.col("html"), MIN_PARAGRAPH_CHARS).alias("paragraphs"))
    return found.withColumn("total_paragraphs", F.size("paragraphs").cast("int")).where("total_paragraphs > 0")


def number_paragraphs(pages: DataFrame) -> DataFrame:
    """One row per paragraph: 0-based position and its id 'PARAGRAPH_<i>', restarting on every page."""
    return (pages.select("request_id", "rank", "url", F.posexplode("paragraphs").alias("position", "text"))
            .select("request_id", "rank", F.col("position").cast("int").alias("position"),
                    F.concat(F.lit("PARAGRAPH_"), F.col("position").cast("string")).alias("paragraph_id"),
                    "url", "text"))


def context_batches(pages: DataFrame, limit: int = CONTEXT_PARAGRAPHS) -> DataFrame:
    """Per request, the first ``limit`` paragraphs in (page rank, position) order, as structs and JSON."""
    return _contexts(pages, limit).drop("last_rank")


def _contexts(pages: DataFrame, limit: int) -> DataFrame:
    """``context_batches``, with the rank of the last page that gives a paragraph.

    Works on whole pages: only the first ``limit`` pages of a request can contribute, and each page's
    array is sliced to the request's remaining quota, so no request is exploded to paragraph rows.
    """
    pages = pages.withColumn("paragraphs", F.slice("paragraphs", 1, limit))
    first = first_k_per_group(pages, ["request_id"], [F.col("rank").asc()], limit, salt_by=F.col("rank"),
                              position="page_no")
    before = F.coalesce(F.sum("total_paragraphs").over(
        Window.partitionBy("request_id").orderBy("rank").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    quota = F.greatest(F.lit(limit) - before, F.lit(0))
    items = F.transform(F.col("paragraphs"), lambda t, i: F.struct(
        F.col("url").alias("url"), F.col("title").alias("title"), F.col("domain").alias("domain"),
        F.concat(F.lit("PARAGRAPH_"), i.cast("string")).alias("paragraph_id"), t.alias("text")))
    sliced = (first.withColumn("quota", quota).where(F.col("quota") > 0)
              .select("request_id", "rank", F.slice(items, 1, F.col("quota")).alias("items")))
    grouped = sliced.groupBy("request_id").agg(F.array_sort(F.collect_list(F.struct("rank", "items"))).alias("pages"))
    flat = grouped.select("request_id", F.flatten(F.transform("pages", lambda p: p["items"])).alias("items"),
                          F.element_at("pages", -1)["rank"].alias("last_rank"))
    return flat.select("request_id", F.size("items").cast("int").alias("paragraph_count"), "items",
                       F.to_json("items").alias("context_json"), "last_rank")


def plan_model_calls(pages: DataFrame, fetched: DataFrame, responses: DataFrame, limit: int = CONTEXT_PARAGRAPHS) -> DataFrame:
    """The requests whose context the model has yet to answer, why, and under which attempt number.

    ``pages`` are those of ``extract_paragraphs``, ``fetched`` tells when each page was (request_id, rank, fetched_at).
    Only the answer of the highest attempt counts. It is 'unusable' if it is no list of events, not even an empty one,
    and 'outdated' if a page of the context was fetched after it came.
    """
    contexts = _contexts(pages, limit)
    newest = (contexts.select("request_id", "last_rank").join(pages.select("request_id", "rank"), "request_id")
              .where(F.col("rank") <= F.col("last_rank")).join(fetched, ["request_id", "rank"])
              .groupBy("request_id").agg(F.max("fetched_at").alias("fetched_at")))
    last = F.max_by(F.struct("attempt", "responded_at", _event_array(F.col("response_text")).isNotNull().alias("usable")), F.col("attempt"))
    answers = responses.groupBy("request_id").agg(last.alias("answer"))
    reason = (F.when(F.col("answer").isNull(), "unanswered").when(~F.col("answer.usable"), "unusable")
              .when(F.col("fetched_at") > F.col("answer.responded_at"), "outdated"))
    return (contexts.join(newest, "request_id", "left").join(answers, "request_id", "left").withColumn("reason", reason)
            .where(F.col("reason").isNotNull())
            .select("request_id", "reason", (F.coalesce("answer.attempt", F.lit(0)) + 1).cast("int").alias("next_attempt"),
                    "paragraph_count", "context_json"))


def extract_search_hits(result_pages: DataFrame, max_urls: int = DEFAULT_MAX_URLS) -> DataFrame:
    """Parse result pages back into hits: blocks split on the result class, link, title and snippet.

    Blocks without a link or with an empty href are skipped; parsing stops after ``max_urls`` hits.
    """
    ship_package(result_pages.sparkSession)
    blocks = F.split(F.col("html"), r'''(?i)<div\b[^>]*\bclass=["']result[ "']''')
    parts = result_pages.select("request_id", F.posexplode(blocks).alias("block_no", "block")).where("block_no > 0")
    # Attributes come in any order and with either quote; tags inside titles and snippets are dropped.
    anchor = lambda kind: rf"""(?is)<a\b(?=[^>]*\bclass=["'][^"']*\b{kind}\b)[^>]*>"""
    inner = lambda kind: F.regexp_replace(F.regexp_extract("block", anchor(kind) + r"(.*?)</a>", 1), r"<[^>]*>", "")
    opened = F.regexp_extract("block", anchor("result__a"), 0)
    has_link = opened.rlike(r"""(?i)\bhref=["']""")
    link = F.regexp_extract(opened, r"""(?is)\bhref=(["'])(.*?)\1""", 2)
    title, snippet = inner("result__a"), inner("result__snippet")
    hits = parts.select("request_id", "block_no", has_link.alias("has_link"),
                        decode_entities(link).alias("href"), decode_entities(title).alias("title"),
                        decode_entities(snippet).alias("snippet")).where(F.col("has_link") & (F.col("href") != ""))
    url = unwrap_redirect(F.col("href"))
    ranked = first_k_per_group(hits, ["request_id"], [F.col("block_no").asc()], max_urls, salt_by=F.col("block_no"))
    return ranked.select("request_id", "position", url.alias("url"), "title", "snippet",
                         url_authority(url).alias("domain"))


# ---------------------------------------------------------------- model answers and packets

def clean_model_text(text: Column) -> Column:
    """Trim; if the text starts with a code fence, the first non-empty fenced chunk minus a 'json' tag."""
    t = F.trim(F.regexp_replace(text, r"(?U)^\s+|\s+$", ""))
    chunks = F.filter(F.transform(F.split(t, "```"), lambda c: F.regexp_replace(c, r"(?U)^\s+|\s+$", "")),
                      lambda c: c != "")
    first = F.get(chunks, 0)
    unwrapped = F.when(F.lower(first).startswith("json"),
                       F.regexp_replace(F.substring(first, 5, 1 << 30), r"(?U)^\s+|\s+$", "")).otherwise(first)
    return F.when(t.startswith("```"), F.coalesce(unwrapped, F.lit(""))).otherwise(F.coalesce(t, F.lit("")))


def _event_array(text: Column) -> Column:
    v = F.try_parse_json(clean_model_text(text))
    return F.coalesce(F.try_variant_get(v, "$", "array<variant>"),
                      F.when(F.schema_of_variant(v).startswith("OBJECT"),
                             F.try_variant_get(v, "$.events", "array<variant>")))


def _typed(e: Column, key: str, kind: str) -> Column:
    """A member read only when it has the expected JSON type: 'string', 'whole' or 'strings'."""
    member = F.try_variant_get(e, f"$.{key}", "variant")
    t = F.schema_of_variant(member)
    if kind == "string":
        return F.when(t == "STRING", F.try_variant_get(e, f"$.{key}", "string"))
    if kind == "whole":
        return F.when(t.isin("BIGINT", "INT", "SMALLINT", "TINYINT") | t.rlike(r"^DECIMAL\(\d+,0\)$"),
                      F.try_variant_get(e, f"$.{key}", "bigint"))
    return F.when(t.startswith("ARRAY"), F.try_variant_get(e, f"$.{key}", "array<string>"))


def _present(e: Column, key: str) -> Column:
    return F.try_variant_get(e, f"$.{key}", "variant").isNotNull()


EVENT_FIELDS = [("event_type", "string"), ("start_date", "string"), ("end_date", "string"),
                ("primary_location", "string"), ("affected_locations", "strings"), ("deaths", "whole"),
                ("injured", "whole"), ("displaced", "whole"), ("severity", "string"), ("source_urls", "strings")]
# What the model also says of an event: a short name, a summary and the paragraphs that describe it.
EVIDENCE_FIELDS = [("event_name", "string"), ("description", "string"), ("content_ids", "strings")]


def model_events(responses: DataFrame) -> DataFrame:
    """One row per extracted event: request_id, attempt, event_index, the typed fields, and the raw event."""
    exploded = responses.select("request_id", "attempt", F.posexplode(_event_array(F.col("response_text")))
                                .alias("event_index", "event"))
    e, fields = F.col("event"), EVENT_FIELDS + EVIDENCE_FIELDS
    return exploded.select("request_id", "attempt", F.col("event_index").cast("int").alias("event_index"),
                           *[_typed(e, k, kind).alias(k) for k, kind in fields],
                           *[_present(e, k).alias(f"has_{k}") for k, _ in fields], "event")


PARSED_COLUMNS = ["request_id", "attempt", "event_index"] + [k for k, _ in EVENT_FIELDS]
# The twelve fields that the model is asked for.
EXTRACTED_COLUMNS = ["request_id", "attempt", "event_index", "event_type", "event_name", "description", "start_date",
                     "primary_location", "affected_locations", "deaths", "injured", "displaced", "severity",
                     "source_urls", "content_ids"]


def build_packets(events: DataFrame, hits: DataFrame) -> DataFrame:
    """Shape each extracted event into a packet with defaults, impact totals and priority."""
    topics = hits.groupBy("request_id").agg(F.min("topic").alias("topic"))
    ev = events.join(topics, "request_id", "left")

    def default(k, value):
        return F.when(F.col(f"has_{k}"), F.col(k)).otherwise(value)

    # A count beyond 32 bits is a slip of the model; it stays the largest count instead of failing the job.
    count = lambda n: F.greatest(F.least(n, F.lit(2**31 - 1).cast("long")), F.lit(-(2**31)).cast("long")).cast("int")
    deaths, injured, displaced = (count(F.coalesce(c, F.lit(0).cast("long"))) for c in ("deaths", "injured", "displaced"))
    start = default("start_date", F.lit("RELATIVE:today"))
    severity = default("severity", F.lit("medium"))
    first_url = F.coalesce(F.get(F.col("source_urls"), 0), F.lit(""))
    return ev.select(
        "request_id", "attempt", "event_index",
        F.concat_ws("-", F.lit("pkt"), F.col("request_id"), F.col("attempt").cast("string"),
                    F.col("event_index").cast("string")).alias("packet_id"),
        default("event_type", F.col("topic")).alias("event_type"), severity.alias("severity"),
        severity.alias("confidence"), start.alias("start_date"), F.col("end_date").isNull().alias("is_ongoing"),
        default("primary_location", F.lit("Unknown")).alias("primary_location"),
        F.coalesce(F.size("affected_locations"), F.lit(0)).cast("int").alias("num_locations"),
        deaths.alias("deaths"), injured.alias("injured"), displaced.alias("displaced"),
        count(injured.cast("long") + displaced.cast("long")).alias("total_affected"), first_url.alias("source_url"),
        url_authority(first_url).alias("source_domain"),
        F.when(deaths > 10, F.lit("high")).otherwise(F.lit("normal")).alias("priority"),
        F.coalesce(start.contains("RELATIVE:"), F.lit(False)).alias("requires_time_normalization"),
        F.col("affected_locations"), F.col("end_date"), F.col("topic"),
        F.coalesce("event_name", F.lit("")).alias("event_name"), F.coalesce("description", F.lit("")).alias("description"),
        F.coalesce("content_ids", F.array().cast("array<string>")).alias("content_ids"))


def packet_messages(packets: DataFrame, as_of: Column) -> DataFrame:
    """Built packets in the event-packet message layout (schema version 2.1)."""
    return packets.select(
        "packet_id", F.lit("discrete_disaster_event").alias("packet_type"),
        F.lit("disaster-events-discrete").alias("kafka_topic"), F.date_format(as_of, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").alias("timestamp"),
        F.lit("2.1").alias("schema_version"),
        F.struct(F.col("packet_id").alias("event_id"), F.col("event_type"), F.col("event_name"),
                 F.col("description"), F.col("severity")).alias("event"),
        F.struct(F.col("start_date"), F.col("end_date"), F.array("start_date").alias("all_dates_mentioned"),
                 F.col("is_ongoing")).alias("temporal"),
        F.struct(F.col("primary_location"), F.coalesce("affected_locations", F.array().cast("array<string>"))
                 .alias("affected_locations"), F.col("num_locations")).alias("spatial"),
        F.struct("deaths", "injured", "displaced", "total_affected").alias("impact"),
        F.struct(F.col("source_url").alias("url"), F.col("source_domain").alias("domain"),
                 F.col("event_name").alias("title"),
                 F.date_format(as_of, "yyyy-MM-dd'T'HH:mm:ss").alias("collection_timestamp"),
                 F.col("content_ids")).alias("source"),
        F.struct(F.col("topic").alias("disaster_type"), F.lit(8).alias("relevance_score"),
                 F.col("confidence"), F.lit("llm_clustering").alias("extraction_method")).alias("metadata"),
        F.struct(F.col("priority"), F.lit(False).alias("requires_nlp"), F.lit(True).alias("requires_geo_coding"),
                 F.col("requires_time_normalization"), F.lit(365).alias("retention_days")).alias("processing_instructions"),
        "request_id")


def latest_attempts(responses: DataFrame) -> DataFrame:
    """Each request's answer of its highest attempt."""
    top = responses.groupBy("request_id").agg(F.max("attempt").alias("attempt"))
    return responses.join(top, ["request_id", "attempt"], "left_semi")


def extraction_funnel(hits: DataFrame, top_hits: DataFrame, pages: DataFrame, contexts: DataFrame,
                      responses: DataFrame, events: DataFrame, packets: DataFrame, as_of: Column) -> DataFrame:
    """Per search request: survivors of each stage, zero where a stage produced nothing.

    Events and packets are those of the request's highest attempt, also when that answer held none.
    """
    reqs = hits.select("request_id").distinct()
    searched = top_hits.groupBy("request_id").agg(F.count(F.lit(1)).alias("urls_searched"))
    crawled = (top_hits.join(pages.select("request_id", "rank"), ["request_id", "rank"], "left_semi")
               .groupBy("request_id").agg(F.count(F.lit(1)).alias("urls_crawled")))
    paras = contexts.select("request_id", F.col("paragraph_count").cast("bigint").alias("paragraphs"))
    top_attempt = responses.groupBy("request_id").agg(F.max("attempt").alias("attempt"))
    found = (events.join(top_attempt, ["request_id", "attempt"], "left_semi")
             .groupBy("request_id").agg(F.count(F.lit(1)).alias("events_found")))
    pk = packets.join(top_attempt, ["request_id", "attempt"], "left_semi")
    saved_rule = parse_event_date(F.col("start_date"), as_of).isNotNull()
    pk_stats = pk.groupBy("request_id").agg(F.count(F.lit(1)).alias("packets"),
                                            F.sum("num_locations").alias("total_locations"),
                                            F.count_if(saved_rule).alias("records_saved"))
    out = reqs
    for part in (searched, crawled, paras, found, pk_stats):
        out = out.join(part, "request_id", "left")
    zero = F.lit(0).cast("bigint")
    cols = ["urls_searched", "urls_crawled", "paragraphs", "events_found", "packets", "total_locations", "records_saved"]
    out = out.select("request_id", *[F.coalesce(F.col(c).cast("bigint"), zero).alias(c) for c in cols])
    return out.select("request_id", "urls_searched", "urls_crawled",
                      (F.col("urls_searched") - F.col("urls_crawled")).alias("crawl_errors"), "paragraphs",
                      "events_found", "packets", "total_locations", "records_saved",
                      (F.col("packets") - F.col("records_saved")).alias("records_skipped"))


def run_reports(funnel: DataFrame, messages: DataFrame) -> DataFrame:
    """One row per search request: its counts by stage (``summary``) and its packets, none included."""
    columns = [c for c in messages.columns if c != "request_id"]
    packets = messages.groupBy("request_id").agg(F.sort_array(F.collect_list(F.struct(*columns))).alias("final_packets"))
    counts = F.struct(*[c for c in funnel.columns if c != "request_id"])
    return funnel.select("request_id", counts.alias("summary")).join(packets, "request_id", "left").select(
        "request_id", "summary", F.coalesce("final_packets", F.array()).alias("final_packets"))


def trace_evidence(events: DataFrame, paragraphs: DataFrame) -> DataFrame:
    """Every paragraph that an event cites, or one row with ``found`` false where a citation leads nowhere.

    ``events`` as from ``model_events``, ``paragraphs`` as from ``number_paragraphs``. A citation counts only on
    pages that the event names as its sources.
    """
    cited = events.select("request_id", "attempt", "event_index", "event_name", "source_urls",
                          F.explode(F.array_distinct("content_ids")).alias("content_id")).where("content_id IS NOT NULL")
    told = paragraphs.withColumnRenamed("request_id", "page_request")
    same = ((cited["request_id"] == told["page_request"]) & (cited["content_id"] == told["paragraph_id"])
            & F.array_contains(cited["source_urls"], told["url"]))
    return cited.join(told, same, "left").select(
        "request_id", "attempt", "event_index", "event_name", "content_id", F.col("url").isNotNull().alias("found"),
        "rank", "url", "text")


def call_model(contexts: DataFrame, model, model_name: str = "caller-model") -> DataFrame:
    """Run a caller-supplied ``model(context_json, topic) -> str`` over every context, inside the tasks.

    Contexts are processed in Arrow batches with ``mapInPandas``; a failing call yields an empty answer
    for that request (no events), never a failed job.
    """
    import pandas as pd

    def run(batches):
        for pdf in batches:
            texts = []
            for ctx, topic in zip(pdf["context_json"], pdf["topic"]):
                try:
                    texts.append(str(model(ctx, topic)))
                except Exception:
                    texts.append("")
            yield pd.DataFrame({"request_id": pdf["request_id"], "attempt": 1, "model_name": model_name,
                                "response_text": texts, "responded_at": pd.Timestamp.now(tz="UTC")})

    schema = "request_id STRING, attempt INT, model_name STRING, response_text STRING, responded_at TIMESTAMP"
    return contexts.select("request_id", "context_json", "topic").mapInPandas(run, schema)
