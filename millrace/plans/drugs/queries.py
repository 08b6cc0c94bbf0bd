"""Query entry points for drug safety loads and reports."""

from pyspark.sql import DataFrame, SparkSession

from millrace.plans import run_in_scratch
from millrace.plans.drugs import jobs, reports, tables
from millrace.sinks.warehouse import Warehouse
from millrace.sources.lake import read_raw_table


def _read_reports(
    spark: SparkSession, data_dir: str, *nested_fields: str, keep_copies: bool = False
) -> DataFrame:
    return tables.adverse_events.read(
        spark, data_dir, nested_fields=nested_fields, keep_copies=keep_copies
    )


def drug_reports_day_load(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Load adverse event reports and return the typed, labelled table."""
    return run_in_scratch(jobs.load_drug_reports, spark, lake_dir)


def drug_directory_merge(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Merge all landed directory files and return the product directory."""
    files = read_raw_table(spark, lake_dir, "drug_files")
    return jobs.merge_files(files, Warehouse.scratch(spark), tables.DIRECTORY)[0]


def drug_recall_merge(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Merge all landed recall files and return the recall table."""
    files = read_raw_table(spark, lake_dir, "drug_files")
    return jobs.merge_files(files, Warehouse.scratch(spark), tables.RECALLS)[0]


def drug_exposure_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the ``drug_exposures`` view and return each reported drug with its directory entry and recalls."""
    return tables.exposures.as_view(tables.exposures.read(spark, data_dir)).select(
        *tables.MAIN_EXPOSURE_COLUMNS
    )


def drug_warehouse_refresh(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Load the report, directory and recall tables and return the full exposures view."""
    return run_in_scratch(jobs.refresh_drugs, spark, lake_dir)


def drug_top_makers_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three manufacturers by report count for each month."""
    events = _read_reports(spark, data_dir, "product_ndc", keep_copies=True)
    return reports.get_top_manufacturers_by_month(
        events, tables.directory.read(spark, data_dir)
    )


def drug_serious_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 demographic groups with the highest number of serious reports."""
    return reports.count_serious_by_demographic(
        _read_reports(spark, data_dir, "medicinalproduct", keep_copies=True)
    )


def drug_recalled_death_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Class I recalled products with the highest share of reports involving a death."""
    events = _read_reports(spark, data_dir, *tables.DRUG_USE, keep_copies=True)
    return reports.compute_recalled_death_rates(
        events, tables.recalls.read(spark, data_dir)
    )


def drug_top_reaction_per_indication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequently reported reaction for each drug indication."""
    return reports.get_top_reaction_per_indication(
        _read_reports(spark, data_dir, "drugindication", "reactionmeddrapt")
    )


def drug_off_label_serious(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count serious reports of off-label use by manufacturer, product and age group."""
    events = _read_reports(spark, data_dir, *tables.DRUG_USE, keep_copies=True)
    return reports.count_serious_off_label_use(
        events, tables.directory.read(spark, data_dir)
    )
