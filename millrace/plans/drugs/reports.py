"""Adverse event aggregations by manufacturer, product, indication and demographic group.

All counts are of distinct reports, so ``reports`` may contain duplicates unless a function states otherwise.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.aggregates import row_count
from millrace.functions.dates import year_month
from millrace.functions.numbers import percent
from millrace.operators.joins import join_null_safe, lookup_join
from millrace.operators.ranking import top_per_group
from millrace.operators.reshape import project
from millrace.plans.drugs.tables import explode_drugs
from millrace.storage import materialize

YES = 1
MOST_SEVERE_RECALL_CLASS = "Class I"
UNKNOWN_INDICATION = "Product used for unknown indication"


def _report_count(alias: str = "report_count") -> Column:
    return F.count_distinct("safetyreportid").alias(alias)


def _drugs_with_manufacturer(reports: DataFrame, directory: DataFrame) -> DataFrame:
    manufacturers = directory.select("product_ndc", "labeler_name").dropna()
    return explode_drugs(reports).join(manufacturers, "product_ndc")


def get_top_manufacturers_by_month(
    reports: DataFrame, directory: DataFrame, limit: int = 3
) -> DataFrame:
    """Return the top manufacturers by report count for each month, breaking ties by name."""
    counts = (
        _drugs_with_manufacturer(reports, directory)
        .groupBy(
            year_month("receivedate").alias("report_month"),
            F.col("labeler_name").alias("manufacturer"),
        )
        .agg(_report_count())
    )
    order_by = [F.desc("report_count"), "manufacturer"]
    top_manufacturers = top_per_group(
        counts, ["report_month"], order_by, limit, place="rank_in_month"
    )
    return top_manufacturers.select(
        "report_month", "rank_in_month", "manufacturer", "report_count"
    )


def count_serious_by_demographic(reports: DataFrame, limit: int = 50) -> DataFrame:
    """Return the top country, age and sex groups by number of serious reports listing at least one drug."""
    group_cols = ["occurcountry", "patientagegroup", "patientsex"]
    return (
        reports.filter((F.col("serious") == YES) & (F.size("drugsinfo") > 0))
        .dropna(subset=["occurcountry", "patientagegroup"])
        .groupBy(*group_cols)
        .agg(_report_count("serious_event_count"))
        .orderBy(F.desc("serious_event_count"), *group_cols)
        .limit(limit)
    )


def compute_recalled_death_rates(
    reports: DataFrame, recalls: DataFrame, min_deaths: int = 10, limit: int = 15
) -> DataFrame:
    """Return the top product-indication pairs with a Class I recall, ranked by share of reports involving a death.

    Reports and recall dates are aggregated separately, then joined on product and indication. A row-level join
    would fan out for products with many reports and many recalls.
    """
    group_cols = ["medicinalproduct", "drugindication"]
    severe_recalls = materialize(
        recalls.filter(F.col("classification") == MOST_SEVERE_RECALL_CLASS).select(
            "product_ndc", "termination_date"
        )
    )
    recalled = lookup_join(
        explode_drugs(reports),
        severe_recalls.select("product_ndc").distinct(),
        ["product_ndc"],
    )
    exposures = materialize(
        recalled.select(
            *group_cols, "product_ndc", "safetyreportid", "seriousnessdeath"
        )
    )
    event_counts = (
        exposures.drop("product_ndc")
        .distinct()
        .groupBy(*group_cols)
        .agg(
            row_count("total_events"),
            F.count_if(F.col("seriousnessdeath") == YES).alias("death_events"),
        )
    )
    terminated_recall_counts = (
        exposures.select(*group_cols, "product_ndc")
        .distinct()
        .join(severe_recalls.dropna().distinct(), "product_ndc")
        .groupBy(*group_cols)
        .agg(F.count_distinct("termination_date").alias("recall_events"))
    )
    return (
        join_null_safe(
            event_counts.filter(F.col("death_events") >= min_deaths),
            terminated_recall_counts,
            group_cols,
        )
        .withColumn(
            "death_event_rate", F.round(percent("death_events", "total_events"), 3)
        )
        .orderBy(F.desc("death_event_rate"), F.desc("death_events"), *group_cols)
        .limit(limit)
    )


def get_top_reaction_per_indication(reports: DataFrame) -> DataFrame:
    """Return the most frequently reported reaction for each known indication.

    ``reports`` must be deduplicated. This lets indication-reaction pairs be aggregated map-side, so the exploded
    rows are never shuffled.
    """
    report_terms = project(
        reports,
        indications=F.array_distinct("drugsinfo.drugindication"),
        reactions=F.array_distinct("reaction.reactionmeddrapt"),
    )
    counts = (
        report_terms.select(
            F.explode("indications").alias("drug_use_category"), "reactions"
        )
        .filter(F.col("drug_use_category") != UNKNOWN_INDICATION)
        .select("drug_use_category", F.explode("reactions").alias("reported_reaction"))
        .dropna(subset="reported_reaction")
        .groupBy("drug_use_category", "reported_reaction")
        .agg(row_count("report_count"))
    )
    return top_per_group(
        counts, ["drug_use_category"], [F.desc("report_count"), "reported_reaction"], 1
    )


def count_serious_off_label_use(reports: DataFrame, directory: DataFrame) -> DataFrame:
    """Count serious reports of off-label use by manufacturer, product, age group and indication.

    Only reports involving hospitalization, a life-threatening event or disability are included.
    """
    outcomes = F.array(
        "seriousnesshospitalization",
        "seriousnesslifethreatening",
        "seriousnessdisabling",
    )
    return (
        _drugs_with_manufacturer(
            reports.filter(F.array_contains(outcomes, YES)), directory
        )
        .filter(F.lower("drugindication").contains("off label use"))
        .withColumnRenamed("medicinalproduct", "drug_name")
        .groupBy("labeler_name", "drug_name", "patientagegroup", "drugindication")
        .agg(_report_count())
    )
