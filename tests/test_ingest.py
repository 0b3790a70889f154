import datetime as dt

from pyspark.sql import functions as F

from cellguard.plans import ingest
from cellguard.sources import csv_text, html_pages
from cellguard.spec import REGISTRY_COLUMNS

HEADER = ",".join(c.upper() for c in REGISTRY_COLUMNS)


def csv_files(spark, contents):
    rows = [(i + 1, f"f{i}.csv", dt.datetime(2026, 1, 1), c) for i, c in enumerate(contents)]
    return spark.createDataFrame(rows, "file_id long, file_name string, written_at timestamp, content binary")


def test_csv_parse_keeps_values_exactly(spark):
    # made-up extract rows for the test: quoted comma, doubled quote, line break, padding
    body = (HEADER + "\r\n"
            + '01-00-0001-01,01-001,"A, B","say ""hi""","two\nlines",  N/A ,,,,,,,,,,,\r\n'
            + "02,,,,,,,,,,,,,,,,\n")
    content = ("﻿" + body).encode("utf-8")
    rows = csv_text.load_csv_files(csv_files(spark, [content, HEADER.encode()]), REGISTRY_COLUMNS)
    got = rows.orderBy("file_id", "record_no").collect()
    assert len(got) == 2
    first = got[0]
    assert (first["record_no"], first["code"], first["province"], first["town"], first["name"]) == \
        (1, "01-00-0001-01", "A, B", 'say "hi"', "two\nlines")
    assert first["address"] == "  N/A " and first["phone"] == ""
    assert got[1]["code"] == "02" and got[1]["office"] == ""


def test_header_check_and_quarantine(spark):
    good = (HEADER + "\n1,2\n").encode()
    bad = ("﻿CODE,NAME\n1,2\n3,4\n").encode("utf-8")
    files = csv_files(spark, [good, bad])
    got = {r["file_id"]: (r["ok"], r["records"]) for r in csv_text.check_headers(files, REGISTRY_COLUMNS).collect()}
    assert got == {1: (True, 1), 2: (False, 2)}
    ok, quarantined = csv_text.split_by_header(files, REGISTRY_COLUMNS)
    assert [r["file_id"] for r in ok.collect()] == [1]
    assert [r["file_id"] for r in quarantined.collect()] == [2]


PAGE = (
    '<html><body><table id="grid">'
    '<tr><td>&nbsp;</td><td>CODE</td><td><b> NAME </b></td><td>TOWN</td></tr>'
    '<tr><td><input type="submit"></td><td><span> 01 </span></td><td>A&nbsp;B</td><td>X</td></tr>'
    '<tr><td></td><td> </td><td>&nbsp;</td><td></td></tr>'
    '<tr><td></td><td>02</td><td>C</td></tr>'
    '</table></body></html>'
)


def test_verbatim_and_stripped_grid_rows():
    assert html_pages.verbatim_records(PAGE) == [
        {"CODE": " 01 ", "NAME": "A B", "TOWN": "X"}, {"CODE": "02", "NAME": "C"}]
    assert html_pages.stripped_records(PAGE) == [
        {"": "", "CODE": "01", "NAME": "A B", "TOWN": "X"}, {"": "", "CODE": "02", "NAME": "C"}]
    assert html_pages.stripped_records("<html><p>no table</p></html>") is None
    assert html_pages.verbatim_records("<table id='grid'><tr><td>x</td><td>H</td></tr></table>") == []


def test_result_pages_are_parsed_one_at_a_time():
    read = []

    class Bodies(list):
        def __iter__(self):
            for x in super().__iter__():
                read.append(x)
                yield x
    body = PAGE.encode("cp1252")
    frames = html_pages.result_frames(iter([{"page_id": [1, 2, 3], "body": Bodies([body, b"no grid", body])}]))
    first = next(frames)
    assert set(first["page_id"]) == {1} and len(read) == 1
    assert [set(f["page_id"]) for f in frames] == [{3}]
    assert list(first["cells"]) == html_pages.verbatim_records(PAGE)


def test_import_pages_reports_errors(spark):
    pages = spark.createDataFrame(
        [(1, "a.xls", PAGE.encode("cp1252")), (2, "b.xls", b"<html>\x81 nothing</html>")],
        "page_id long, file_name string, body binary")
    got = html_pages.import_pages(pages).orderBy("page_id", "row_no").collect()
    assert [(r["page_id"], r["row_no"], r["error"]) for r in got] == [(1, 1, None), (1, 2, None), (2, 0, "no grid")]


def test_catalog_from_option_pages(spark):
    html = ('<select name="x$cmbProvincia"><option value="">-- Seleccione --</option>'
            '<option value="01"> PEÑA ROJA </option><option value="02">OTRA</option></select>'
            '<select name="x$cmbMunicipio"><option value="TODOS">TODOS</option>'
            '<option value="0101">\n  SAN JUAN </option><option>NO VALUE</option>'
            '<option value="0102">EL CERRO</option></select>')
    pages = spark.createDataFrame([(1, None, html), (2, "01", html), (3, "01", "<p/>")],
                                  "page_id long, province_value string, html string")
    got = sorted(tuple(r) for r in html_pages.town_catalog_from_pages(pages).collect())
    assert got == [("PEÑA ROJA", "EL CERRO"), ("PEÑA ROJA", "SAN JUAN")]


def test_export_round_trip_on_odd_rows(spark, data_dir, out_dir):
    from cellguard.sources.tables import registry_rows
    rows = registry_rows(spark, f"{data_dir}/odd")
    back = ingest.export_round_trip(rows, f"{out_dir}/csv")
    assert back.schema == rows.schema
    assert back.exceptAll(rows).count() == 0 and rows.exceptAll(back).count() == 0
    assert rows.filter(F.col("phone").isNull()).count() == back.filter(F.col("phone").isNull()).count()


def test_manifest_lists_every_province(spark):
    rows = spark.createDataFrame([("A", dt.datetime(2026, 1, 2)), ("A", dt.datetime(2026, 1, 3)),
                                  ("Z", dt.datetime(2026, 1, 1))], "source string, loaded_at timestamp")
    provinces = spark.createDataFrame([("A",), ("B",)], "province string")
    got = ingest.manifest(rows, provinces).collect()[0]
    assert got["rows_per_source"] == {"A": 2, "B": 0, "Z": 1}
    assert (got["sources"], got["rows"], got["columns"]) == (2, 3, 17)
    assert got["generated_at"] == dt.datetime(2026, 1, 3)


def test_partitions_by_source_replace_on_rerun(spark, small, out_dir):
    from cellguard.sources.tables import read_table
    rows = read_table(spark, small, "school_rows")
    first = {r["slug"]: r["rows"] for r in ingest.write_by_source(rows, f"{out_dir}/p").collect()}
    again = {r["slug"]: r["rows"] for r in ingest.write_by_source(rows, f"{out_dir}/p").collect()}
    assert first == again and sum(first.values()) == rows.count()
    assert all(" " not in s and s == s.lower() for s in first)


def test_consolidate_counts_every_input_row(spark, small):
    csv_rows = ingest.load_csv_extracts(spark, small).count()
    pages = ingest.import_saved_pages(spark, small).filter(F.col("error").isNull()).count()
    assert ingest.consolidate_extracts(spark, small).count() == csv_rows + pages


def test_csv_keeps_long_fields_and_lone_carriage_returns():
    from cellguard.sources.csv_text import records
    long = "x" * 140_000
    assert list(records(f'a,"{long}"\r\nb\rc,"d\r\ne\rf"\n')) == [["a", long], ["b\rc", "d\r\ne\rf"]]
