"""The whole jobs over eleven made-up schools, with results worked out by hand."""

import pytest
from cellguard.operators.cells import cells
from cellguard.plans import profiling
from helpers import column

PLAIN = {"code": "01-01-0001-43", "district": "01-001", "province": "VILLA REAL", "town": "LA FLORESTA",
         "address": "CALLE 1", "phone": "22334455", "supervisor": "ANA LOPEZ", "director": "JUAN PEREZ",
         "level": "PRIMARIA", "sector": "OFICIAL", "area": "URBANA", "status": "ABIERTA", "modality": "MONOLINGUE",
         "shift": "MATUTINA", "plan": "DIARIO", "office": "CENTRO"}
SCHOOLS = [
    # equal once cleaned
    {"name": "ESCUELA LA FLORESTA ", "address": "3a. CALLE", "supervisor": "ANA\xa0LOPEZ", "sector": "oficial"},
    {"name": "ESCUELA LA FLORESTA", "address": "3a. CALLE"},
    # one letter apart
    {"name": "INSTITUTO MIXTO EL NARANJAL", "town": "SAN ZAPOTAL", "code": "01-02-0001-43"},
    {"name": "INSTITUTO MIXTO EL NARANJL", "town": "SAN ZAPOTAL", "code": "01-02-0002-43"},
    {"name": "COLEGIO BILINGUE", "code": "1-2-3", "phone": "22334455-66778899", "director": "---"},
    {"name": 'CENTRO "LA ESPERANZA"', "code": "01-01-0005-43"},
    # the code's prefix names another province
    {"name": "TALLER DE OFICIOS", "code": "02-01-0006-43"},
    # a town of another province
    {"name": "LICEO DEL SUR", "code": "04-01-0007-43", "province": "CERRO AZUL", "town": "EL PORTAL"},
    {"name": "PARVULARIO", "code": "99-01-0008-43", "province": "NORTE LEJANO", "town": "PUERTO"},
    {"name": "ACADEMIA DE MUSICA", "code": "01-01-0009-43", "phone": "", "supervisor": "\xa0", "director": "N/A"},
    {"name": "NUCLEO FAMILIAR", "code": "01-01-0010-43", "phone": "1234567A", "address": "CALLE 9."},
]
CATALOG = [("VILLA REAL", "LA FLORESTA"), ("VILLA REAL", "SAN ZAPOTAL"), ("ALTO MIRADOR", "EL PORTAL"),
           ("ALTO MIRADOR", "SAN ZAPOTAL"), ("CERRO AZUL", "LAS PALMAS"), ("CERRO AZUL", "EL MIRTO")]
PREFIXES = [("01", "VILLA REAL"), ("02", "ALTO MIRADOR"), ("04", "CERRO AZUL")]


def test_priority_and_codebook(spark):
    found = spark.createDataFrame([("name", "sentinel", 10), ("phone", "phone_format", 15), ("phone", "sentinel", 5)],
                                  "column string, problem string, cases long")
    specs = spark.createDataFrame([("phone", 1, "8 digits"), ("name", 3, "text"), ("area", 2, "3 values")],
                                  "column_name string, weight int, domain string")
    ranked = [(r["column"], r["score"], r["problems"]) for r in profiling.priority(found, specs).orderBy("rank").collect()]
    assert ranked == [("name", 30, 1), ("phone", 20, 2), ("area", 0, 0)]
    assert {r["column"]: r["problems"] for r in profiling.codebook_rows(found, specs).collect()} == {
        "name": "sentinel (10)", "phone": "phone_format (15); sentinel (5)", "area": "none"}
