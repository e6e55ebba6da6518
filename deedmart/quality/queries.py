"""Profiling and audit queries over the raw lines in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from deedmart.datasets import (
    build_derived_star,
    output_path,
    read_raw_lines,
    read_table,
    staged_lines,
)
from deedmart.quality import audits, profile, repair
from deedmart.storage.table import Table


def explore_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw source before any build: columns, volume, date range, types and natures."""
    return profile.profile_source(read_raw_lines(spark, data_dir))


def coverage_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report source coverage per department, including missing departments and unknown codes."""
    return profile.coverage_by_department(
        read_raw_lines(spark, data_dir), read_table(spark, data_dir, "departments")
    )


def approx_volume_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct transfer and parcel counts for a very large source in one pass."""
    return profile.approx_volume_profile(read_raw_lines(spark, data_dir))


def cast_failures(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count values that fail to cast, and write their lines to a quarantine table for repair."""
    raw = read_raw_lines(spark, data_dir)
    malformed = Table(spark, output_path(spark, output, "unreadable_lines")).replace(
        profile.unreadable_lines(raw)
    )
    return profile.cast_failures(raw, malformed)


def deduplication_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that deduplicating prices lowers the total for each commune and year."""
    return audits.deduplication_check(staged_lines(spark, data_dir))


def exclusion_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which cleaning rule, if any, excluded each transfer."""
    return audits.exclusion_reasons(staged_lines(spark, data_dir))


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count and value of transfers excluded by each cleaning rule per year."""
    return audits.cleaning_funnel(staged_lines(spark, data_dir))


def repair_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the sales that repairing unambiguous formatting errors would insert, update or delete."""
    return repair.repair_impact(read_raw_lines(spark, data_dir))


def repeated_dwelling_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinguish true multi-dwelling transfers from those with a single duplicated dwelling."""
    return audits.repeated_dwelling_ids(staged_lines(spark, data_dir))


def conflicting_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the transfers whose lines have conflicting prices, dates, natures or communes."""
    return audits.conflicting_transfers(staged_lines(spark, data_dir))


def unknown_commune_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the sales whose commune code is not in the official register."""
    register = read_table(spark, data_dir, "commune_register")
    return audits.unknown_commune_sales(
        build_derived_star(spark, data_dir).fact, register
    )


def unexpected_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the labels rejected by the cleaning rules, including misspellings."""
    return audits.unexpected_labels(staged_lines(spark, data_dir))


def unit_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the sales excluded for a null or out-of-bounds price per m²."""
    return audits.unit_price_outliers(staged_lines(spark, data_dir))
