"""Labelled adverse event reports, the product directory, recalls, and the view that joins them."""

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.datasets import dataset
from millrace.functions.labels import map_code_to_label
from millrace.functions.nested import or_no_items
from millrace.functions.parsing import parse_compact_date, parse_number, parse_whole
from millrace.operators.merges import deduplicate_keep_first
from millrace.operators.reshape import (
    drop_nulls,
    explode_with_index,
    flatten_structs,
    project,
)
from millrace.sources.documents import FILE_ORDER, Feed, read_records
from millrace.sources.fields import compact_date, each, text, map_field
from millrace.sources.files import with_path_parts

# Code-to-label mappings for report fields.
QUALIFICATIONS = {
    "1": "Physician",
    "2": "Pharmacist",
    "3": "Other Health Professional",
    "4": "Lawyer",
    "5": "Consumer or Non-Health Professional",
    "6": "Unknown",
}
SEXES = {"0": "Unknown", "1": "Male", "2": "Female"}
AGE_GROUPS = {
    "0": "Unknown",
    "1": "Neonate",
    "2": "Infant",
    "3": "Child",
    "4": "Adolescent",
    "5": "Adult",
    "6": "Elderly",
}
OUTCOMES = {
    "1": "Recovered/resolved",
    "2": "Recovering/resolving",
    "3": "Not recovered/not resolved",
    "4": "Recovered/resolved with sequelae",
    "5": "Fatal",
    "6": "Unknown",
}
DRUG_ROLES = {"0": "Unknown", "1": "Suspect", "2": "Concomitant", "3": "Interacting"}

# Flag columns, encoded as 1 = yes and 2 = no.
SERIOUSNESS = (
    "serious",
    "seriousnessdeath",
    "seriousnesslifethreatening",
    "seriousnesshospitalization",
    "seriousnessdisabling",
    "seriousnesscongenitalanomali",
)

# Expression builders that derive each reaction and drug field from the raw arrays.
_REACTION_FIELDS = {
    "reactionmeddrapt": lambda: F.col("reaction.reactionmeddrapt"),
    "reactionoutcome": lambda: F.transform("reaction.reactionoutcome", parse_whole),
    "reactionoutcomedesc": lambda: F.transform(
        "reaction.reactionoutcome", lambda code: map_code_to_label(code, OUTCOMES)
    ),
}
_DRUG_FIELDS = {
    "drugcharacterization": lambda: F.transform(
        "drug.drugcharacterization", parse_whole
    ),
    "drugcharacterizationdesc": lambda: F.transform(
        "drug.drugcharacterization", lambda code: map_code_to_label(code, DRUG_ROLES)
    ),
    "medicinalproduct": lambda: F.col("drug.medicinalproduct"),
    "product_ndc": lambda: F.transform(
        "drug.openfda.product_ndc", lambda codes: F.get(codes, 0)
    ),
    "drugindication": lambda: F.col("drug.drugindication"),
    "drugdosageform": lambda: F.col("drug.drugdosageform"),
    "activesubstancename": lambda: F.col("drug.activesubstance.activesubstancename"),
}

# Drug fields that identify the product and its indication.
DRUG_USE = ("product_ndc", "medicinalproduct", "drugindication")

# Columns of the exposures view, grouped by source: report, drug, directory and recall.
EXPOSURE_COLUMNS = """
    safetyreportid drug_position receivedate occurcountry reportercountry reporterqualification serious seriousnessdeath
    seriousnesslifethreatening seriousnesshospitalization seriousnessdisabling patientage patientsex patientagegroup
    medicinalproduct activesubstancename drugindication drugcharacterization drugcharacterizationdesc product_ndc
    generic_name brand_name labeler_name dosage_form route marketing_category marketing_start_date
    classification recall_status recall_state recall_country recall_initiation_date termination_date""".split()
MAIN_EXPOSURE_COLUMNS = """
    safetyreportid drug_position receivedate occurcountry serious seriousnessdeath patientsex patientagegroup
    medicinalproduct drugindication drugcharacterizationdesc product_ndc brand_name labeler_name
    classification recall_initiation_date termination_date""".split()

# Landed file paths have the form SCHEME://BUCKET/FOLDER/raw/yyyy/MM/dd/NAME.json.
PATH_PARTS = {
    "folder": r"\A\w+://[^/]*/([^/]+)/",
    "file_date": r"/raw/(\d{4}/\d\d/\d\d)/",
}


@dataclass(frozen=True)
class MergedTable:
    """An insert-only merge target that keeps the first record per key from one source folder."""

    name: str
    feed: Feed
    keys: tuple[str, ...]
    file_columns: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        """The table's output columns."""
        return [*self.feed.fields, *self.file_columns]


DIRECTORY = MergedTable(
    "drug_directory",
    Feed(
        "ndc-directory",
        records="",
        fields={
            "product_ndc": text("product_ndc"),
            "generic_name": text("generic_name"),
            "brand_name": text("brand_name"),
            "labeler_name": text("labeler_name"),
            "dosage_form": text("dosage_form"),
            "route": map_field(
                each("route", text()), lambda routes: F.array_join(routes, ",")
            ),
            "marketing_category": text("marketing_category"),
            "marketing_start_date": compact_date("marketing_start_date"),
        },
    ),
    keys=("product_ndc",),
    file_columns=("file_date",),
)

RECALLS = MergedTable(
    "drug_recalls",
    Feed(
        "recall-enforcements",
        records="",
        fields={
            "product_ndc": text("openfda.product_ndc[0]"),
            "recall_initiation_date": compact_date("recall_initiation_date"),
            "classification": text("classification"),
            "status": text("status"),
            "state": text("state"),
            "country": text("country"),
            "recalling_firm": text("recalling_firm"),
            "reason_for_recall": text("reason_for_recall"),
            "termination_date": compact_date("termination_date"),
        },
    ),
    keys=("product_ndc", "recall_initiation_date"),
)


def _zip_struct_array(
    fields: Mapping[str, Callable[[], Column]], selected: Collection[str] | None
) -> Column:
    """Zip per-field arrays into an array of structs, so that only the selected fields are read."""
    names = [name for name in fields if selected is None or name in selected] or list(
        fields
    )[:1]
    return or_no_items(F.arrays_zip(*[fields[name]().alias(name) for name in names]))


def label_reports(
    raw_reports: DataFrame, nested_fields: Collection[str] | None = None
) -> DataFrame:
    """Parse and label reports that have a valid receive date, keeping duplicates.

    Reactions and drugs are labelled within their arrays to avoid a shuffle. Spark cannot prune unused fields
    from a computed array, so use ``nested_fields`` to restrict both arrays to the required fields.
    """
    labelled = project(
        flatten_structs(raw_reports, "primarysource", "patient"),
        "safetyreportid",
        receivedate=parse_compact_date("receivedate"),
        occurcountry="occurcountry",
        reportercountry="reportercountry",
        reporterqualification=map_code_to_label("qualification", QUALIFICATIONS),
        **{name: parse_whole(name) for name in SERIOUSNESS},
        patientonsetage=parse_whole("patientonsetage"),
        patientagegroup=map_code_to_label("patientagegroup", AGE_GROUPS),
        patientsex=map_code_to_label("patientsex", SEXES),
        patientweight=parse_number("patientweight"),
        reaction=_zip_struct_array(_REACTION_FIELDS, nested_fields),
        drugsinfo=_zip_struct_array(_DRUG_FIELDS, nested_fields),
    )
    return drop_nulls(labelled, "receivedate")


@dataset("adverse_events", "drug_reports", partition_by="receivedate")
def adverse_events(
    raw_reports: DataFrame,
    nested_fields: Collection[str] | None = None,
    keep_copies: bool = False,
) -> DataFrame:
    """Return one typed, labelled row per adverse event report.

    Callers that already count distinct reports can set ``keep_copies`` to skip deduplication and avoid a shuffle.
    """
    reports = label_reports(raw_reports, nested_fields)
    return reports if keep_copies else reports.dropDuplicates(["safetyreportid"])


def parse_file_records(
    files: DataFrame, *targets: MergedTable, keep_empty: bool = False
) -> DataFrame:
    """Parse records from files in the targets' source folders, deriving ``file_date`` from the path."""
    with_parts = with_path_parts(files, PATH_PARTS).drop("file_path")
    with_date = with_parts.withColumn(
        "file_date", parse_compact_date(F.translate("file_date", "/", ""))
    )
    return read_records(
        with_date,
        *[target.feed for target in targets],
        route_by="folder",
        keep_empty=keep_empty,
    )


def _merge_files(files: DataFrame, target: MergedTable) -> DataFrame:
    """Return the first record per key, equivalent to an insert-only merge of all files in landing order."""
    records = parse_file_records(files, target).select(*target.columns, *FILE_ORDER)
    return deduplicate_keep_first(records, target.keys, FILE_ORDER)


@dataset(DIRECTORY.name, "drug_files")
def directory(files: DataFrame) -> DataFrame:
    """Return the first landed record for each product."""
    return _merge_files(files, DIRECTORY)


@dataset(RECALLS.name, "drug_files")
def recalls(files: DataFrame) -> DataFrame:
    """Return the first landed record for each product and recall initiation date."""
    return _merge_files(files, RECALLS)


def explode_drugs(reports: DataFrame) -> DataFrame:
    """Explode reports into one row per drug, with the report-level columns and a 1-based ``drug_position``."""
    drugs = explode_with_index(reports, "drugsinfo", "index")
    position = (F.col("index").cast("bigint") + 1).alias("drug_position")
    return drugs.select("*", position, "drugsinfo.*").drop(
        "index", "drugsinfo", "reaction"
    )


@dataset("drug_exposures", adverse_events, directory, recalls)
def exposures(reports: DataFrame, listed: DataFrame, recalled: DataFrame) -> DataFrame:
    """Left-join each reported drug to its directory entry and recalls: one row per recall, or one if it has none."""
    renames = {
        "patientonsetage": "patientage",
        **{name: f"recall_{name}" for name in ("status", "state", "country")},
    }
    joined = (
        explode_drugs(reports)
        .join(listed, "product_ndc", "left")
        .join(recalled, "product_ndc", "left")
    )
    return joined.withColumnsRenamed(renames).select(*EXPOSURE_COLUMNS)
