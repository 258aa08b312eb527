"""The country-profile feed: country-year impact tables read from CSV files or workbooks.

Each row is a country-year-type aggregate, dated 15 June of its year. Rows are read as all-text
cells; the year, counts and damage are parsed with native expressions.
"""

from __future__ import annotations

import datetime as _dt

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardlake.functions.fields import (
    is_blank, json_payload, profile_event_id, profile_location, profile_type_label, profile_year,
    truncated_count,
)
from hazardlake.functions.loss import format_loss, profile_damage
from hazardlake.session import cut_lineage
from hazardlake.tables import bounded_broadcast

SOURCE_NAME = "EM-DAT-HDX"
# Cell columns of a profile row, in file order.
PROFILE_COLUMNS = ("year", "country", "iso3", "group_name", "subgroup_name", "type_name", "subtype_name",
                   "total_deaths", "total_affected", "damage_adjusted_usd", "damage_original_usd")
PROFILE_DDL = ", ".join(["resource_name STRING"] + [f"{c} STRING" for c in PROFILE_COLUMNS])


def filter_profile_rows(rows: DataFrame) -> DataFrame:
    """Rows with an integer year (tag rows and junk dropped) and a non-empty country, plus year_num."""
    return (rows.withColumn("year_num", profile_year(F.col("year")))
            .where(F.col("year_num").isNotNull() & F.col("country").isNotNull() & (F.col("country") != "")))


def event_date(year_num) -> F.Column:
    """15 June of a year; null for a year that no four-digit date can hold."""
    return F.make_date(F.when(year_num.between(1, 9999), year_num), F.lit(6), F.lit(15))


def filter_profile_dates(valid: DataFrame, start_date=None, end_date=None) -> DataFrame:
    """Valid rows whose 15 June date is within the optional inclusive bounds (each applied on its own)."""
    out = valid.withColumn("event_date", event_date(F.col("year_num")))
    if start_date is not None:
        out = out.where(F.col("event_date") >= F.lit(_dt.date.fromisoformat(str(start_date))))
    if end_date is not None:
        out = out.where(F.col("event_date") <= F.lit(_dt.date.fromisoformat(str(end_date))))
    return out


def profile_labels(valid: DataFrame) -> DataFrame:
    return valid.select("resource_name", "year_num",
                        profile_location(F.col("country"), F.col("iso3")).alias("location_text"),
                        profile_type_label(F.col("type_name"), F.col("subtype_name")).alias("type_label"),
                        profile_event_id(F.col("iso3"), F.col("year_num"), F.col("type_name")).alias("source_event_id"))


def raw_payload(rows: DataFrame, blank_as_null: bool = False) -> DataFrame:
    """The whole source row as JSON, every cell as written; lineage for the staged record."""
    keep = lambda c: ~is_blank(c) if blank_as_null else c.isNotNull()
    cells = [F.when(keep(F.col(c)), F.col(c)).alias(c) for c in PROFILE_COLUMNS]
    return rows.withColumn("raw_json", json_payload(*cells))


def normalize_profiles(valid: DataFrame) -> DataFrame:
    """Valid profile rows onto the shared record."""
    damage = profile_damage(F.col("damage_adjusted_usd"), F.col("damage_original_usd"))
    return raw_payload(valid, blank_as_null=True).select(
        "resource_name",
        profile_event_id(F.col("iso3"), F.col("year_num"), F.col("type_name")).alias("source_event_id"),
        event_date(F.col("year_num")).cast("timestamp").alias("event_time"),
        profile_location(F.col("country"), F.col("iso3")).alias("location_text"),
        profile_type_label(F.col("type_name"), F.col("subtype_name")).alias("disaster_type"),
        truncated_count(F.col("total_deaths")).alias("fatalities"),
        truncated_count(F.col("total_affected")).alias("affected"),
        format_loss(damage).alias("economic_loss"),
        F.lit(SOURCE_NAME).alias("source_name"), "raw_json")


# Commas outside double quotes separate header fields.
_HEADER_SPLIT = ',(?=(?:[^"]*"[^"]*")*[^"]*$)'
_CSV_OPTIONS = {"mode": "PERMISSIVE", "encoding": "UTF-8", "multiLine": True, "escape": '"',
                "ignoreCorruptFiles": False}


def _as_paths(paths: list[str] | str) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def _failed_file(error: Py4JJavaError) -> str | None:
    """The file that a job could not read, or None if it failed for another reason."""
    cause = error.java_exception
    while cause is not None:
        if cause.getClass().getName() == "org.apache.spark.SparkException" and (cause.getCondition() or "").startswith("FAILED_READ_FILE"):
            return cause.getMessageParameters().get("path")
        cause = cause.getCause()
    return None


def _outside(files: list[str]) -> Column:
    """Whether a row's file is none of ``files``; those are then not opened."""
    return ~F.col("_metadata.file_path").isin(files) if files else F.lit(True)


def unreadable_files(spark: SparkSession, paths: list[str] | str) -> list[str]:
    """The files that cannot be read to their end: truncated, damaged or failing in the middle.

    One parallel pass reads every file and fails on the first such file. That file is noted and the others are
    read again in two halves, so a sound folder costs one pass and each bad file at most two more jobs.
    """
    lines = spark.read.options(ignoreCorruptFiles=False).text(_as_paths(paths))
    failed, groups = [], [(1, 0)]
    while groups:
        n, group = groups.pop()
        members = F.pmod(F.xxhash64("_metadata.file_path"), F.lit(n)) == group
        try:
            lines.where(members & _outside(failed)).agg(F.count(F.lit(1))).collect()
        except Py4JJavaError as error:
            path = _failed_file(error)
            if path is None or path in failed:
                raise
            # Errors write file:///a where the metadata column has file:/a.
            failed += [path, path.replace(":///", ":/", 1)]
            groups += [(2 * n, group), (2 * n, group + n)]
    return failed


def csv_headers(spark: SparkSession, paths: list[str] | str, unreadable: list[str]) -> DataFrame:
    """file_path, resource_name and the header fields of every file not in ``unreadable`` (first non-empty line).

    The files are scanned as text in parallel; a line belongs to a file's first split when its block
    starts at byte 0, and the earliest such line (scan order) is the header. Quoted fields are unquoted.
    """
    lines = (spark.read.options(ignoreCorruptFiles=False).text(_as_paths(paths)).where(_outside(unreadable))
             .select("value", F.col("_metadata.file_path").alias("file_path"),
                     F.col("_metadata.file_name").alias("resource_name"),
                     F.col("_metadata.file_block_start").alias("block_start"),
                     F.monotonically_increasing_id().alias("line_id"))
             .where((F.col("block_start") == 0) & (F.trim(F.col("value")) != "")))
    first = lines.groupBy("file_path", "resource_name").agg(F.min_by("value", "line_id").alias("line"))
    fields = F.split(F.regexp_replace(F.col("line"), "^\ufeff", ""), _HEADER_SPLIT)
    unquoted = F.transform(fields, lambda f: F.when(
        f.rlike('^".*"$'), F.regexp_replace(F.regexp_extract(f, '^"(.*)"$', 1), '""', '"')).otherwise(f))
    return first.select("file_path", "resource_name", unquoted.alias("header"))


def scan_profile_csv(spark: SparkSession, paths: list[str] | str, keep_path: bool = False,
                     unreadable: list[str] | None = None) -> DataFrame:
    """Header CSV files, every column as text and selected by name; bad UTF-8 is replaced.

    All files are read at once by position, and each row finds its cells through its own file's header, so files
    whose headers order the columns differently, lack some (read as null) or add others all read right.
    Files that cannot be read to their end are skipped whole (``unreadable_files``, looked for unless given;
    see ``csv_file_report``); a read error after that check fails the job. resource_name is the file name
    (``keep_path`` adds the full file_path).
    """
    if unreadable is None:
        unreadable = unreadable_files(spark, paths)
    places = F.struct(*[F.array_position("header", F.lit(c)).cast("int").alias(c) for c in PROFILE_COLUMNS])
    headers = cut_lineage(csv_headers(spark, paths, unreadable).select(F.col("file_path").alias("of"), places.alias("at")))
    width = headers.agg(F.max(F.greatest(*[F.col("at")[c] for c in PROFILE_COLUMNS]))).first()[0] or 1
    rows = (spark.read.options(**_CSV_OPTIONS).option("header", True).option("enforceSchema", True)
            .schema(", ".join(f"_c{i} STRING" for i in range(width))).csv(_as_paths(paths)).where(_outside(unreadable))
            .select(F.array(*[f"_c{i}" for i in range(width)]).alias("cells"),
                    F.col("_metadata.file_name").alias("resource_name"), F.col("_metadata.file_path").alias("file_path")))
    cells = [F.get("cells", F.col("at")[c] - 1).alias(c) for c in PROFILE_COLUMNS]
    return (rows.join(bounded_broadcast(headers), F.col("file_path") == F.col("of"))
            .select("resource_name", *cells, *(["file_path"] if keep_path else [])))


def file_report(spark: SparkSession, path: str, parsed: DataFrame, glob: str | None = None) -> DataFrame:
    """Per file under ``path``: resource_name, file_path, rows read and whether the file was skipped.

    ``parsed`` holds (file_path, rows) for every file the reader could parse; listed files missing from
    it were skipped. File contents are not read for the listing.
    """
    reader = spark.read.format("binaryFile")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    listing = reader.load(path).select(F.col("path").alias("file_path"),
                                       F.regexp_extract("path", "([^/]*)$", 1).alias("resource_name"))
    return (listing.join(parsed.select("file_path", F.col("rows").alias("_rows")), "file_path", "left")
            .select("resource_name", "file_path", F.coalesce("_rows", F.lit(0)).cast("bigint").alias("rows"),
                    F.col("_rows").isNull().alias("skipped")))


def csv_file_report(spark: SparkSession, path: str) -> DataFrame:
    """Which CSV files under ``path`` were read, with their data-row counts, and which were skipped."""
    unreadable = unreadable_files(spark, path)
    counts = scan_profile_csv(spark, path, keep_path=True, unreadable=unreadable).groupBy("file_path").agg(F.count(F.lit(1)).alias("n"))
    parsed = (csv_headers(spark, path, unreadable).select("file_path").join(counts, "file_path", "left")
              .select("file_path", F.coalesce("n", F.lit(0)).alias("rows")))
    return file_report(spark, path, parsed)


def _workbook_reader(report: bool = False):
    """The per-batch workbook parser: first sheet of each workbook as header-named text cells.

    With ``report`` it yields (file_path, rows) for every workbook it could open instead. Built as a
    closure, so it is shipped to the executors by value and needs no installed package there; Python
    runs per file inside the task.
    """
    columns = PROFILE_COLUMNS

    def read(batches):
        import io
        import re
        import xml.etree.ElementTree as ET
        import zipfile

        import pandas as pd

        ns = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
              "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships"}

        def col_index(ref):
            letters = re.match(r"[A-Z]+", ref).group(0)
            n = 0
            for ch in letters:
                n = n * 26 + ord(ch) - 64
            return n - 1

        def cell_text(c, shared):
            t = c.get("t")
            if t == "inlineStr":
                return "".join(x.text or "" for x in c.iter(f"{{{ns['m']}}}t"))
            v = c.find("m:v", ns)
            if v is None or v.text is None:
                return None
            if t == "s":
                return shared[int(v.text)]
            return v.text

        for pdf in batches:
            out = []
            opened = []
            for path, content in zip(pdf["path"], pdf["content"]):
                try:
                    zf = zipfile.ZipFile(io.BytesIO(content))
                    shared = []
                    if "xl/sharedStrings.xml" in zf.namelist():
                        for si in ET.fromstring(zf.read("xl/sharedStrings.xml")).findall("m:si", ns):
                            shared.append("".join(x.text or "" for x in si.iter(f"{{{ns['m']}}}t")))
                    wb = ET.fromstring(zf.read("xl/workbook.xml"))
                    first = wb.find("m:sheets/m:sheet", ns)
                    rid = first.get(f"{{{ns['r']}}}id")
                    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
                    target = next(r.get("Target") for r in rels if r.get("Id") == rid)
                    target = target.lstrip("/")
                    sheet_path = target if target.startswith("xl/") else "xl/" + target
                    sheet = ET.fromstring(zf.read(sheet_path))
                    grid = []
                    for row in sheet.iter(f"{{{ns['m']}}}row"):
                        cells = {}
                        for c in row.findall("m:c", ns):
                            cells[col_index(c.get("r"))] = cell_text(c, shared)
                        grid.append(cells)
                except Exception:
                    continue
                opened.append({"file_path": path, "rows": max(len(grid) - 1, 0)})
                if not grid:
                    continue
                header = {i: v for i, v in grid[0].items() if v}
                position = {v: i for i, v in header.items()}
                name = path.rsplit("/", 1)[-1]
                for cells in grid[1:]:
                    rec = {"resource_name": name}
                    for c in columns:
                        v = cells.get(position.get(c, -1))
                        rec[c] = None if v in (None, "") else v
                    out.append(rec)
            if report:
                yield pd.DataFrame(opened, columns=["file_path", "rows"])
            else:
                yield pd.DataFrame(out, columns=["resource_name", *columns])

    return read


def scan_profile_xlsx(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """First sheet of every workbook under ``path`` (optionally only files matching ``glob``).

    Files are read as binary rows and parsed inside the tasks, one workbook at a time; files that are
    not readable workbooks are skipped.
    """
    reader = spark.read.format("binaryFile")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    files = reader.load(path)
    return files.select("path", "content").mapInPandas(_workbook_reader(), PROFILE_DDL)


def xlsx_file_report(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """Which workbooks under ``path`` were read, with their data-row counts, and which were skipped."""
    reader = spark.read.format("binaryFile")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    parsed = reader.load(path).select("path", "content").mapInPandas(
        _workbook_reader(report=True), "file_path STRING, rows BIGINT")
    return file_report(spark, path, parsed, glob)


def profile_records(rows: DataFrame, start_date=None, end_date=None) -> DataFrame:
    """Valid, date-filtered profile rows of a named country as records."""
    valid = filter_profile_dates(filter_profile_rows(rows), start_date, end_date)
    return normalize_profiles(valid.where(~is_blank(F.col("country"))))
