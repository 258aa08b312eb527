"""What the paragraphs of many pages say about the same place.

Texts and names are cut into pieces: runs of letters and digits, and single other characters. A name then occurs where
its pieces follow each other, so candidates come from an equality join on the first piece.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazardlake.functions.loss import strip_space
from hazardlake.session import cut_lineage
from hazardlake.tables import bounded_broadcast, with_computed

WORD = r"[\p{L}\p{Nd}]"


def _pieces(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(WORD + r"+|[^\p{L}\p{Nd}]"), F.lit(0))


def named_places(texts: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """(text_id, place_name) for every place that a text names, once each.

    ``texts``: text_id (unique), text. Case does not matter, accents do. A name is no part of a longer word, and does not
    count where it is found inside a longer name. Null and blank names never occur.
    """
    names = gazetteer.select(F.lower(strip_space(F.col("name"))).alias("place_name")).where("place_name <> ''").distinct()
    names = cut_lineage(names.withColumn("name_pieces", _pieces(F.col("place_name"))))
    longest = names.agg(F.max(F.size("name_pieces"))).first()[0] or 0
    known = names.select("place_name", "name_pieces", F.get("name_pieces", F.lit(0)).alias("piece"))

    # Each piece takes along only as many of its followers as the longest name has, and one more.
    pieces = with_computed(texts, "pieces", _pieces(F.col("text")))
    starts = pieces.select("text_id", F.explode(F.filter(F.transform("pieces", lambda p, i: F.struct(
        i.alias("start"), p.alias("piece"), F.get("pieces", i - 1).alias("before"),
        F.slice("pieces", i + 1, longest + 1).alias("ahead"))), lambda s: F.trim(s["piece"]) != "")).alias("at")).select("text_id", "at.*")
    length = F.size("name_pieces")

    def in_word(outside: Column, inside: Column) -> Column:
        return F.coalesce(outside.rlike(WORD) & ~inside.rlike(WORD), F.lit(False))

    # Words are whole pieces. Only a name that begins or ends with another character can touch a word.
    touches = in_word(F.col("before"), F.col("piece")) | in_word(F.get("ahead", length), F.element_at("name_pieces", -1))
    found = (starts.join(bounded_broadcast(known), "piece").where((F.slice("ahead", 1, length) == F.col("name_pieces")) & ~touches)
             .select("text_id", "place_name", "start", (F.col("start") + length).alias("end")))
    earlier = Window.partitionBy("text_id").orderBy("start", F.desc("end")).rowsBetween(Window.unboundedPreceding, -1)
    inside = F.coalesce(F.max("end").over(earlier) >= F.col("end"), F.lit(False))
    return found.withColumn("inside", inside).where(~F.col("inside")).select("text_id", "place_name").distinct()


def gather_place_reports(paragraphs: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """One row per place and distinct text that names it, with the pages that carry the text and all pages on the place.

    ``paragraphs``: url, domain, text. A text that several pages share is there once, so whoever reads about a place
    reads each story once.
    """
    pages = paragraphs.select("text", "url", "domain").distinct()
    texts = cut_lineage(pages.groupBy("text").agg(F.count_distinct("url").alias("page_count"), F.sort_array(F.collect_set("domain")).alias("domains"),
                                                  F.collect_set("url").alias("urls")).withColumn("text_id", F.monotonically_increasing_id()))
    named = cut_lineage(texts.join(named_places(texts.select("text_id", "text"), gazetteer), "text_id"))
    texts_of = named.groupBy("place_name").agg(F.count(F.lit(1)).alias("place_texts"))
    pages_of = named.select("place_name", F.explode("urls").alias("url")).distinct().groupBy("place_name").agg(F.count("url").alias("place_pages"))
    # One row per place: never more than the gazetteer has.
    totals = bounded_broadcast(cut_lineage(texts_of.join(pages_of, "place_name")))
    return named.join(totals, "place_name").select("place_name", "text", "page_count", "domains", "place_texts", "place_pages")
