"""Catalog and cross-column consistency jobs over the stored registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellguard.operators import consistency as J
from cellguard.session import scratch_path
from cellguard.sources import sinks
from cellguard.sources.tables import read_table, registry_rows
from cellguard.spec import REGISTRY

SPEC = REGISTRY


def _inputs(spark, folder):
    return registry_rows(spark, folder), read_table(spark, folder, "town_catalog")


def province_outside_catalog(spark: SparkSession, folder: str) -> DataFrame:
    rows, catalog = _inputs(spark, folder)
    return J.parent_outside_catalog_finding(rows, catalog, SPEC.parent, SPEC.row_id)


def town_outside_province(spark: SparkSession, folder: str) -> DataFrame:
    rows, catalog = _inputs(spark, folder)
    return J.child_outside_hierarchy_finding(rows, catalog, SPEC.parent, SPEC.child, SPEC.row_id)


def hierarchy_violations(spark: SparkSession, folder: str) -> DataFrame:
    rows, catalog = _inputs(spark, folder)
    return J.hierarchy_violations(rows, catalog, SPEC.parent, SPEC.child, SPEC.row_id)


def code_prefix_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    rows = registry_rows(spark, folder)
    prefixes = read_table(spark, folder, "province_prefixes")
    return J.code_prefix_mismatches(rows, prefixes, "code", SPEC.parent, SPEC.row_id)


def consistency_report(spark: SparkSession, folder: str) -> DataFrame:
    rows, catalog = _inputs(spark, folder)
    prefixes = read_table(spark, folder, "province_prefixes")
    return sinks.written(J.consistency_report(rows, catalog, prefixes, "code", SPEC.parent, SPEC.child, SPEC.row_id),
                         scratch_path(spark, "consistency"))


def catalog_coverage(spark: SparkSession, folder: str) -> DataFrame:
    rows, catalog = _inputs(spark, folder)
    return J.catalog_coverage(rows, catalog, SPEC.parent, SPEC.child)


def recode_to_catalog_spelling(spark: SparkSession, folder: str) -> DataFrame:
    rows, catalog = _inputs(spark, folder)
    return J.recode_to_catalog(rows, catalog, SPEC.parent, SPEC.row_id)


def catalog_correction_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Official pairs that each province and town pair outside the catalog may stand for."""
    return J.correction_candidates(registry_rows(spark, folder), read_table(spark, folder, "town_catalog"))
