"""Profile file readers over small files built here: column layouts, quoting, bad bytes, skipped files."""

import gzip
import os
import zipfile
from xml.sax.saxutils import escape

import pytest
from pyspark.sql import DataFrameReader

from hazardlake.sources.profiles import (
    PROFILE_COLUMNS, csv_file_report, scan_profile_csv, scan_profile_xlsx, xlsx_file_report,
)

FULL = list(PROFILE_COLUMNS)


def _csv_cell(v):
    if v is None:
        return ""
    if any(ch in v for ch in ',"\n'):
        return '"' + v.replace('"', '""') + '"'
    return v


def _write_csv(path, header, rows, raw_tail=b""):
    text = "\n".join([",".join(_csv_cell(h) for h in header)] + [",".join(_csv_cell(v) for v in r) for r in rows])
    with open(path, "wb") as f:
        f.write(text.encode("utf-8") + b"\n" + raw_tail)


def _expected(name, header, rows):
    out = []
    for r in rows:
        cells = dict(zip(header, r))
        out.append(tuple([name] + [cells.get(c) or None for c in FULL]))
    return out


def _rows(df):
    return sorted(tuple(r) for r in df.select("resource_name", *FULL).collect())


@pytest.fixture()
def csv_folder(tmp_path):
    folder = tmp_path / "csv"
    folder.mkdir()
    files = {}
    a_rows = [["2001", "Chile", "CHL", "Natural", "Geophysical", "Earthquake", "Ground movement", "10", "20", "", "300"],
              ["#year", "#country", "", "", "", "", "", "", "", "", ""],
              ["2001", "Chile", "CHL", "Natural", "Geophysical", "Earthquake", "Ground movement", "10", "20", "", "300"],
              ["2002", "Côte d'Ivoire", "CIV", "Natural", "Hydrological", "Flood, riverine", "Line\nbreak",
               "3", "", "1.5", ""]]
    _write_csv(folder / "a.csv", FULL, a_rows)
    files["a.csv"] = (FULL, a_rows)
    reordered = FULL[::-1]
    b_rows = [[str(i) for i in range(len(reordered))]]
    _write_csv(folder / "b.csv", reordered, b_rows)
    files["b.csv"] = (reordered, b_rows)
    partial = ["country", "year", "extra", "iso3"]
    c_rows = [["Peru", "2003", "ignored", "PER"], ["Peru", "2004", "", ""]]
    _write_csv(folder / "c.csv", partial, c_rows)
    files["c.csv"] = (partial, c_rows)
    # Made up for the test: a data row whose country holds a byte that is not valid UTF-8.
    _write_csv(folder / "d.csv", ["year", "country"], [], raw_tail=b"2005,Bad\xff name\n")
    files["d.csv"] = (["year", "country"], [["2005", "Bad� name"]])
    # Made up for the test: a file named as gzip whose bytes are not a gzip stream.
    (folder / "e.csv.gz").write_bytes(b"not a gzip stream at all")
    return str(folder), files


def test_csv_columns_are_selected_by_name(spark, csv_folder):
    folder, files = csv_folder
    expected = sorted(row for name, (header, rows) in files.items() for row in _expected(name, header, rows))
    assert _rows(scan_profile_csv(spark, folder)) == expected


def test_csv_report_lists_read_and_skipped_files(spark, csv_folder):
    folder, files = csv_folder
    report = {r["resource_name"]: (r["rows"], r["skipped"]) for r in csv_file_report(spark, folder).collect()}
    expected = {name: (len(rows), False) for name, (_, rows) in files.items()}
    expected["e.csv.gz"] = (0, True)
    assert report == expected


def test_csv_files_that_break_off_are_skipped_whole(spark, tmp_path):
    rows = [[str(1900 + i % 100), f"country {i * 7919 % 100_003}"] for i in range(50_000)]
    _write_csv(tmp_path / "whole", ["year", "country"], rows[:3])
    _write_csv(tmp_path / "long", ["year", "country"], rows)
    packed = gzip.compress((tmp_path / "long").read_bytes())
    # Made up for the test: gzip files cut off in the middle.
    for i in range(3):
        (tmp_path / f"cut{i}.csv.gz").write_bytes(packed[:len(packed) // 2 + i])
    (tmp_path / "packed.csv.gz").write_bytes(packed)
    report = {r["resource_name"]: (r["rows"], r["skipped"]) for r in csv_file_report(spark, str(tmp_path)).collect()}
    assert report == {"whole": (3, False), "long": (50_000, False), "packed.csv.gz": (50_000, False),
                      **{f"cut{i}.csv.gz": (0, True) for i in range(3)}}
    assert scan_profile_csv(spark, str(tmp_path)).count() == 100_003


def test_csv_folder_may_hold_any_number_of_layouts(spark, tmp_path, monkeypatch):
    for i in range(40):
        _write_csv(tmp_path / f"f{i}", [f"other {i}"] * (i % 5) + ["year"], [["x"] * (i % 5) + [str(i)]])
    reads = []
    load = DataFrameReader.csv
    monkeypatch.setattr(DataFrameReader, "csv", lambda self, path, **kw: reads.append(path) or load(self, path, **kw))
    got = scan_profile_csv(spark, str(tmp_path))
    assert {r["resource_name"]: r["year"] for r in got.collect()} == {f"f{i}": str(i) for i in range(40)}
    assert reads == [[str(tmp_path)]]  # one read of the folder, not one per layout


def _sheet_xml(rows, shared):
    out = ['<?xml version="1.0" encoding="UTF-8" standalone="yes"?>',
           '<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>']
    for r, row in enumerate(rows, start=1):
        cells = []
        for c, v in enumerate(row):
            if v is None:
                continue
            ref = f"{chr(65 + c)}{r}"
            if v in shared:
                cells.append(f'<c r="{ref}" t="s"><v>{shared.index(v)}</v></c>')
            else:
                cells.append(f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{escape(v)}</t></is></c>')
        out.append(f'<row r="{r}">{"".join(cells)}</row>')
    return "".join(out) + "</sheetData></worksheet>"


def _write_workbook(path, header, rows, shared=()):
    shared = list(shared)
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/package/2006/relationships"
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml",
                   f'<workbook xmlns="{main}" xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/'
                   f'relationships"><sheets><sheet name="first" sheetId="1" r:id="rId7"/>'
                   f'<sheet name="second" sheetId="2" r:id="rId8"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   f'<Relationships xmlns="{rel}"><Relationship Id="rId8" Target="worksheets/sheet1.xml"/>'
                   f'<Relationship Id="rId7" Target="/xl/worksheets/sheet2.xml"/></Relationships>')
        z.writestr("xl/worksheets/sheet2.xml", _sheet_xml([header] + rows, shared))
        z.writestr("xl/worksheets/sheet1.xml", _sheet_xml([["year"], ["1999"]], []))
        if shared:
            items = "".join(f"<si><t>{escape(s)}</t></si>" for s in shared)
            z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{main}">{items}</sst>')


def test_workbooks_read_first_sheet_by_name_and_skip_unreadable(spark, tmp_path):
    folder = tmp_path / "xlsx"
    folder.mkdir()
    a_rows = [["2001", "Chile", "CHL", "Natural", "Geophysical", "Earthquake", None, "10", "20", None, "300"],
              ["2001", "Chile", "CHL", "Natural", "Geophysical", "Earthquake", None, "10", "20", None, "300"]]
    _write_workbook(folder / "a.xlsx", FULL, a_rows, shared=["Chile", "Natural"])
    partial = ["iso3", "year"]
    b_rows = [["PER", "2003"], [None, "2004"]]
    _write_workbook(folder / "b.xlsx", partial, b_rows)
    # Made up for the test: bytes that are not a zip archive.
    (folder / "c.xlsx").write_bytes(b"PK-but-not-really")
    expected = sorted(_expected("a.xlsx", FULL, a_rows) + _expected("b.xlsx", partial, b_rows))
    assert _rows(scan_profile_xlsx(spark, str(folder))) == expected
    report = {r["resource_name"]: (r["rows"], r["skipped"]) for r in xlsx_file_report(spark, str(folder)).collect()}
    assert report == {"a.xlsx": (2, False), "b.xlsx": (2, False), "c.xlsx": (0, True)}


def test_csv_and_workbook_readers_agree(spark, tmp_path):
    rows = [["1990", "Japan", "JPN", "Natural", "Geophysical", "Earthquake", "Tsunami", "5", "", "", "7.25"],
            ["1991", "Japan", None, "Natural", "Meteorological", "Storm", None, None, "100", "2", None]]
    csv_dir, xlsx_dir = tmp_path / "c", tmp_path / "x"
    csv_dir.mkdir()
    xlsx_dir.mkdir()
    _write_csv(csv_dir / "japan", FULL, [[v or "" for v in r] for r in rows])
    _write_workbook(xlsx_dir / "japan", FULL, rows)
    assert _rows(scan_profile_csv(spark, str(csv_dir))) == _rows(scan_profile_xlsx(spark, str(xlsx_dir)))
    assert os.listdir(csv_dir) == ["japan"]
