"""Disaster classification: free text to (group, type, subtype), unit inference and type names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ordered substring rules on the lower-cased text; the first match wins.
# (keywords, group, type, subtype); the flood subtype is refined below.
CLASSIFICATION_RULES = [
    (("earthquake", "seismic", "tremor"), "Geophysical", "Earthquake", "Ground Shaking"),
    (("tsunami",), "Geophysical", "Earthquake", "Tsunami"),
    (("volcano", "volcanic", "eruption"), "Geophysical", "Volcano", "Volcanic Activity"),
    (("landslide", "mudslide"), "Geophysical", "Mass Movement", "Landslide"),
    (("cyclone", "hurricane", "typhoon"), "Meteorological", "Storm", "Tropical Cyclone"),
    (("tornado", "twister"), "Meteorological", "Storm", "Tornado"),
    (("storm",), "Meteorological", "Storm", "Severe Storm"),
    (("flood",), "Hydrological", "Flood", None),
    (("drought", "dry"), "Climatological", "Drought", None),
    (("fire",), "Climatological", "Wildfire", None),
    (("heat wave", "extreme heat"), "Meteorological", "Extreme Temperature", "Heat Wave"),
    (("cold wave", "extreme cold", "freeze"), "Meteorological", "Extreme Temperature", "Cold Wave"),
]

# The seeded event-type dimension: (group, type, subtype), 20 rows in 6 groups.
SEED_EVENT_TYPES = [
    ("Geophysical", "Earthquake", "Ground Shaking"),
    ("Geophysical", "Earthquake", "Tsunami"),
    ("Geophysical", "Volcano", "Volcanic Activity"),
    ("Geophysical", "Mass Movement", "Landslide"),
    ("Geophysical", "Mass Movement", "Avalanche"),
    ("Meteorological", "Storm", "Tropical Cyclone"),
    ("Meteorological", "Storm", "Tornado"),
    ("Meteorological", "Storm", "Severe Storm"),
    ("Meteorological", "Extreme Temperature", "Heat Wave"),
    ("Meteorological", "Extreme Temperature", "Cold Wave"),
    ("Meteorological", "Fog", None),
    ("Hydrological", "Flood", "Riverine Flood"),
    ("Hydrological", "Flood", "Flash Flood"),
    ("Hydrological", "Flood", "Coastal Flood"),
    ("Hydrological", "Mass Movement", "Mudslide"),
    ("Climatological", "Drought", None),
    ("Climatological", "Wildfire", None),
    ("Biological", "Epidemic", None),
    ("Biological", "Insect Infestation", None),
    ("Extraterrestrial", "Impact", "Meteor"),
]

# Exact lower-case synonyms of web packet disaster types.
TYPE_SYNONYMS = {
    "flood": "Flood",
    "floods": "Flood",
    "flooding": "Flood",
    "earthquake": "Earthquake",
    "quake": "Earthquake",
    "cyclone": "Cyclone",
    "tropical cyclone": "Tropical Cyclone",
    "hurricane": "Tropical Cyclone",
    "typhoon": "Tropical Cyclone",
    "storm": "Storm",
    "drought": "Drought",
    "landslide": "Landslide",
    "mudslide": "Landslide",
    "tsunami": "Tsunami",
}

_TRIPLE = "struct<disaster_group:string,disaster_type:string,disaster_subtype:string>"


def _triple(group, type_, subtype) -> Column:
    def lit(v):
        return v if isinstance(v, Column) else F.lit(v).cast("string")
    return F.struct(lit(group).alias("disaster_group"), lit(type_).alias("disaster_type"),
                    lit(subtype).alias("disaster_subtype"))


def classify_disaster(text: Column) -> Column:
    """Struct (disaster_group, disaster_type, disaster_subtype) by the ordered substring rules.

    Null or '' is Unknown / Unknown / null; text matching no rule keeps its original spelling as the type.
    """
    low = F.lower(text)
    expr = F.when(text.isNull() | (text == ""), _triple("Unknown", "Unknown", None))
    for keywords, group, type_, subtype in CLASSIFICATION_RULES:
        cond = None
        for k in keywords:
            cond = low.contains(k) if cond is None else cond | low.contains(k)
        if type_ == "Flood":
            subtype_col = (F.when(low.contains("flash"), F.lit("Flash Flood"))
                           .when(low.contains("coastal"), F.lit("Coastal Flood"))
                           .otherwise(F.lit("Riverine Flood")))
            expr = expr.when(cond, _triple(group, type_, subtype_col))
        else:
            expr = expr.when(cond, _triple(group, type_, subtype))
    return expr.otherwise(_triple("Unknown", text, None)).cast(_TRIPLE)


def infer_magnitude_unit(value: Column, unit: Column, classified_type: Column) -> Column:
    """The unit of a non-zero magnitude that has none, from the classified type; else the given unit."""
    t = F.lower(classified_type)
    inferred = (F.when(t.contains("earthquake"), F.lit("Richter"))
                .when(t.contains("storm") | t.contains("wind"), F.lit("km/h"))
                .when(t.contains("flood"), F.lit("m"))
                .otherwise(F.lit("unknown")))
    missing = unit.isNull() | (unit == "")
    return F.when(value.isNotNull() & (value != 0) & missing, inferred).otherwise(unit)


def title_case(text: Column) -> Column:
    """Upper-case the first letter of every run of letters and lower-case the rest ('flash-flood' -> 'Flash-Flood')."""
    pieces = F.regexp_extract_all(text, F.lit(r"(\p{L}+|[^\p{L}]+)"), F.lit(1))
    cased = F.transform(pieces, lambda p: F.when(
        p.rlike(r"^\p{L}"), F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 1 << 30))))
        .otherwise(p))
    return F.array_join(cased, "")


def normalize_type(text: Column) -> Column:
    """Packet disaster type through the synonym table, else title case; null or '' is 'Unknown'."""
    synonyms = F.create_map(*[F.lit(x) for kv in TYPE_SYNONYMS.items() for x in kv])
    return (F.when(text.isNull() | (text == ""), F.lit("Unknown"))
            .otherwise(F.coalesce(F.try_element_at(synonyms, F.lower(text)), title_case(text))))
