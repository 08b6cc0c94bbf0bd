"""Load jobs for the drug safety tables."""

from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.dates import in_date_range
from millrace.plans.drugs import tables
from millrace.session import run_together
from millrace.sinks.warehouse import Warehouse
from millrace.sources.documents import FILE_ORDER, compute_ingestion_counts
from millrace.sources.files import read_json_rows
from millrace.sources.lake import SCHEMAS, Lake
from millrace.storage import cached


def _record_skipped_files(skipped: DataFrame, warehouse: Warehouse) -> bool:
    """Append newly skipped files to the audit table and return whether this run skipped any files."""
    if skipped.isEmpty():
        return False
    audit_table = warehouse.table("drug_skipped_files")
    audit_table.append(
        skipped.join(audit_table.read(skipped.schema), "file_path", "left_anti")
    )
    return True


def load_drug_reports(
    lake: Lake,
    warehouse: Warehouse,
    *,
    first_day: date | None = None,
    last_day: date | None = None,
    json_files: str | None = None,
) -> DataFrame:
    """Load reports for all dates, for ``first_day`` only, or from ``first_day`` through ``last_day``.

    Only the partitions of the loaded dates are overwritten. Reports are read from the lake or, if ``json_files``
    is set, from API responses of the form ``{"results": [...]}``. Corrupt files are skipped and recorded in
    ``drug_skipped_files``. Partitions for requested dates that no longer have reports are cleared, unless a file
    was skipped, since it might contain those reports.
    """
    if json_files:
        raw, skipped = read_json_rows(
            lake.spark, json_files, SCHEMAS["drug_reports"], "results"
        )
    else:
        raw = lake.table("drug_reports", skip_corrupt_files=True)
        skipped = lake.corrupt_files("drug_reports")
    last_day = last_day or first_day
    # Raw date strings sort chronologically, so these filters can be pushed down to the scan.
    if first_day:
        raw = raw.filter(F.col("receivedate") >= f"{first_day:%Y%m%d}")
    if last_day:
        raw = raw.filter(F.col("receivedate") <= f"{last_day:%Y%m%d}")

    reports = tables.adverse_events(raw)
    table = tables.adverse_events.table(warehouse)
    tasks = partial(_record_skipped_files, skipped, warehouse), partial(
        table.replace_partitions, reports
    )
    any_skipped, _ = run_together(lake.spark, *tasks)
    if first_day and not any_skipped:
        requested_dates = {
            str(first_day + timedelta(offset))
            for offset in range((last_day - first_day).days + 1)
        }
        table.clear_partitions(
            reports.schema,
            requested_dates - set(table.partitions_of(tables.label_reports(raw))),
        )

    stored_reports = table.read(reports.schema)
    export_path = f"adverse_events/{first_day or 'start'}_to_{last_day or 'end'}"
    warehouse.export_json(
        export_path,
        stored_reports.filter(in_date_range("receivedate", first_day, last_day)),
    )
    return stored_reports


def merge_files(
    files: DataFrame, warehouse: Warehouse, *targets: tables.MergedTable
) -> list[DataFrame]:
    """Insert records with new keys into the target tables, routing by file path, and return those tables.

    ``drug_file_counts`` tracks read and skipped counts, with one row per file across all batches.
    """

    def merge_target(records: DataFrame, target: tables.MergedTable) -> DataFrame:
        target_records = records.filter(
            F.col("is_record") & (F.col("folder") == target.feed.name)
        )
        rows = target_records.select(*target.columns, *FILE_ORDER)
        table = warehouse.table(target.name)
        table.insert_absent(rows, target.keys, FILE_ORDER)
        return table.read(rows.schema).drop(*FILE_ORDER)

    with cached(tables.parse_file_records(files, *targets, keep_empty=True)) as records:
        counts = compute_ingestion_counts(records, ["folder", "file_id", "landed_at"])
        write_counts = partial(
            warehouse.table("drug_file_counts").insert_absent,
            counts,
            ["file_id"],
            ["landed_at"],
        )
        merge_tasks = [partial(merge_target, records, target) for target in targets]
        return run_together(warehouse.spark, write_counts, *merge_tasks)[1:]


def merge_drug_files(
    lake: Lake,
    warehouse: Warehouse,
    *,
    landed_from: datetime | None = None,
    landed_before: datetime | None = None,
) -> DataFrame:
    """Merge a batch of landed files into the directory and recall tables and return the directory.

    Run batches oldest first, since existing records are never updated.
    """
    files = lake.table("drug_files")
    if landed_from:
        files = files.filter(F.col("landed_at") >= landed_from.isoformat())
    if landed_before:
        files = files.filter(F.col("landed_at") < landed_before.isoformat())
    directory, _ = merge_files(files, warehouse, tables.DIRECTORY, tables.RECALLS)
    return directory


def refresh_drugs(
    lake: Lake,
    warehouse: Warehouse,
    *,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Load reports for the given dates (all by default), merge all files, and register the ``drug_exposures`` view."""
    reports, merged_tables = run_together(
        lake.spark,
        partial(
            load_drug_reports, lake, warehouse, first_day=first_day, last_day=last_day
        ),
        partial(
            merge_files,
            lake.table("drug_files"),
            warehouse,
            tables.DIRECTORY,
            tables.RECALLS,
        ),
    )
    return tables.exposures.as_view(tables.exposures(reports, *merged_tables))


ROUTINE = (load_drug_reports, merge_drug_files)
