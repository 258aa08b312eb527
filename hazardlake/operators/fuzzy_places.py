"""Places for names that the exact lookup misses, within a few edits.

Two names within k edits have a string in common that is left of either after deleting at most k of its characters. Both
sides list these strings, so candidates come from a plain join and none is missed; the edit distance then decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazardlake.operators.gazetteer import place_key
from hazardlake.session import cut_lineage

MOST_EDITS = 2
EXACT, APPROXIMATE = "exact", "approximate"


def edits_allowed(name: Column) -> Column:
    """None for names of up to three characters, one up to seven, two from eight on."""
    return F.when(F.length(name) <= 3, 0).when(F.length(name) <= 7, 1).otherwise(MOST_EDITS)


def _shortened(name: Column, edits: Column) -> Column:
    """Hashes of the name and of what is left of it after deleting up to ``edits`` (at most two) characters."""
    def drop_one(s: Column) -> Column:
        places = F.when(F.length(s) > 0, F.sequence(F.lit(1), F.length(s))).otherwise(F.array().cast("array<int>"))
        return F.transform(places, lambda i: F.concat(F.substring(s, F.lit(1), i - 1), F.substring(s, i + 1, F.length(s))))

    none = F.array().cast("array<string>")
    one = F.when(edits >= 1, F.array_distinct(drop_one(name))).otherwise(none)
    two = F.when(edits >= 2, F.flatten(F.transform(one, drop_one))).otherwise(none)
    return F.transform(F.array_distinct(F.concat(F.array(name), one, two)), lambda s: F.xxhash64(s))


def match_names(names: DataFrame, places: DataFrame) -> DataFrame:
    """The best place for each ``lookup_name`` that has one: the place's columns as ``place``, ``edits`` and ``geocode_confidence``.

    ``places``: name, latitude, longitude, importance, country_iso2, country_iso3. Names are compared as the exact lookup
    does. Fewest edits win, then higher importance, smaller latitude, longitude, name and country_iso2, null last. Null
    and empty names match nothing.
    """
    order = F.struct((-F.col("importance")).alias("rank"), "latitude", "longitude", "name", F.col("country_iso2").isNull().alias("no_code"),
                     "country_iso2", "country_iso3")
    known = cut_lineage(places.withColumn("key", place_key(F.col("name"))).where("key <> ''").groupBy("key").agg(F.min(order).alias("place")))
    asked = cut_lineage(names.select("lookup_name").where("lookup_name <> ''").distinct())
    exact = asked.join(known, F.col("lookup_name") == F.col("key")).select("lookup_name", F.lit(0).alias("edits"), "place")

    missed = asked.join(exact.select("lookup_name"), "lookup_name", "left_anti").withColumn("allowed", edits_allowed(F.col("lookup_name")))
    left = missed.where("allowed > 0").select("*", F.explode(_shortened(F.col("lookup_name"), F.col("allowed"))).alias("piece"))
    right = known.select("*", F.explode(_shortened(F.col("key"), F.lit(MOST_EDITS))).alias("piece"))
    near = left.join(right, "piece").withColumn("edits", F.levenshtein("lookup_name", "key")).where(F.col("edits") <= F.col("allowed"))
    best = near.groupBy("lookup_name").agg(F.min(F.struct("edits", "place")).alias("best")).select("lookup_name", "best.edits", "best.place")
    return exact.unionByName(best).withColumn("geocode_confidence", F.when(F.col("edits") == 0, EXACT).otherwise(APPROXIMATE))
