"""hazardlake: a Spark-native warehouse and analytics engine for natural-hazard events.

Landed quake-feed responses, country-year impact tables and crawled news pages are turned into one
report record, staged, cleaned (loss parsing, classification, geocoding), loaded into a month-partitioned
star schema with lineage, deduplicated across sources, and summarised for a dashboard: headline totals,
monthly series and recent events. Everything runs as DataFrame plans; Python runs inside tasks only to
read workbooks and to call a caller-supplied extraction model.

Layout:
    functions/   Column -> Column expressions (loss parsing, classification, dates, URLs, distances)
    sources/     readers and projections of the three feeds onto the shared report record
    operators/   table operators: gazetteer lookups, radius joins, location snapping, deduplication,
                 HTML paragraph extraction and model-answer parsing
    plans/       the warehouse load, the dashboard analytics and the named jobs over a data folder
    streaming/   Structured Streaming versions of the load, packet intake and monthly series
"""

__version__ = "0.1.0"
