"""Jobs from files to tables; all files, broken ones included, are made up for the tests."""

import datetime as dt

import pytest
from cellguard.plans import ingest
from cellguard.sources.tables import registry_rows
from cellguard.spec import REGISTRY_COLUMNS

HEADER = ",".join(c.upper() for c in REGISTRY_COLUMNS)


def page(*rows):
    return f"<table id='grid'>{''.join('<tr>' + ''.join(f'<td>{c}</td>' for c in r) + '</tr>' for r in rows)}</table>".encode("cp1252")


@pytest.fixture
def extracts(spark):
    now = dt.datetime(2026, 1, 1)
    csv = f"{HEADER}\n{'01-01-0001-43,01-001,NORTE,SAN JOSE' + ',' * 13}\n{',' * 5}A,22334455-66778899{',' * 10}\n"
    files = spark.createDataFrame([(1, "a.csv", now, csv.encode()), (2, "b.csv", now, HEADER.encode())],
                                  "file_id long, file_name string, written_at timestamp, content binary")
    pages = [(1, page(["", "Code", "CODE", "Town"], ["x", "1", "2", "San José"], ["x", "", "", "SAN JOSÉ."])), (2, b"<p>gone</p>"), (3, b"")]
    return files, spark.createDataFrame([(i, f"{i}.xls", b) for i, b in pages], "page_id long, file_name string, body binary")


def test_files_become_one_clean_table(spark, extracts, tmp_path):
    for _ in range(2):
        clean = ingest.run_load_and_clean(*extracts, str(tmp_path))
        got = {(r["format"], r["origin_id"], r["record_no"]): r for r in clean.collect()}
    assert set(got) == {("csv", 1, 1), ("csv", 1, 2), ("html", 1, 1), ("html", 1, 2)}
    # two of three spellings, all from pages, have the accent: the CSV file's town follows them
    assert {r["town"] for r in got.values()} == {"SAN JOSÉ", None}
    assert (got["csv", 1, 2]["phone"], got["csv", 1, 2]["phone_2"]) == ("22334455", "66778899")
    assert got["html", 1, 1]["code"] == "1" and got["html", 1, 1]["area"] is None and got["html", 1, 1]["phone_2"] == ""
    assert {tuple(r) for r in spark.read.parquet(f"{tmp_path}/errors").collect()} == {(2, "2.xls", "no grid"), (3, "3.xls", "no grid")}
    assert spark.read.parquet(f"{tmp_path}/raw").count() == 4
    log = {(r["column"], r["transformation"]): r["cases"] for r in spark.read.parquet(f"{tmp_path}/change_log").collect()}
    assert log["town", "unify_variants"] == 1 and log["town", "uppercase"] == 1 and log["phone", "split_phones"] == 1


def test_a_broken_file_costs_an_error_row(spark, tmp_path):
    folder = tmp_path / "pages"
    folder.mkdir()
    for name, body in {"a b.xls": page(["CODE", "NAME"], ["1", "É"], ["1", "É"], ["", ""]), "empty.xls": b"", "broken.xls": b"\x81<table",
                       "header.xls": page(["CODE"]), "notes.txt": page(["CODE"], ["9"])}.items():
        (folder / name).write_bytes(body)
    for _ in range(2):
        got = ingest.import_page_folder(spark, str(folder), str(tmp_path / "out")).collect()
    assert sorted(((r["file_name"], r["row_no"], r["cells"], r["error"]) for r in got), key=str) == [
        ("a b.xls", 1, {"CODE": "1", "NAME": "É"}, None), ("a b.xls", 2, {"CODE": "1", "NAME": "É"}, None),
        ("broken.xls", 0, None, "no grid"), ("empty.xls", 0, None, "no grid")]
    assert spark.read.parquet(str(tmp_path / "out" / "files")).filter("file_name = 'a b.xls'").count() == 2
