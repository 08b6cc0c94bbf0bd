"""Reports on creative output by creator, year and medium."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.aggregates import sum_if, time_of_peak
from millrace.functions.numbers import or_zero
from millrace.operators.ranking import top_n_combinations, top_per_group
from millrace.operators.reshape import drop_nulls, project
from millrace.operators.summaries import (
    count_by,
    with_group_aggregates,
    with_global_aggregates,
)
from millrace.plans.culture.tables import ARTWORK, BOOK, KINDS, MUSIC
from millrace.storage import materialize

NO_CREATOR = "N/A"

# Creator column name for each kind of work in the combinations report.
ROLES = {BOOK: "author", ARTWORK: "visual_artist", MUSIC: "music_artist"}

# Maps each cross-medium label to a pair of kinds. The output uses the name as spelled in the first kind.
PAIRINGS = {
    "Author & Musician": (BOOK, MUSIC),
    "Visual Artist & Musician": (ARTWORK, MUSIC),
    "Author & Visual Artist": (BOOK, ARTWORK),
}


def _is_kind(kind: str) -> Column:
    return F.col("kind") == kind


def get_top_combinations(works: DataFrame, year: int, limit: int = 10) -> DataFrame:
    """Return a year's top author, artist and musician combinations, ranked by the product of their work counts.

    A kind with no works that year is represented by a placeholder creator with a count of 1.
    """
    year_works = works.filter(F.col("year") == year).fillna({"creator": NO_CREATOR})
    creator_counts = count_by(year_works, ["kind", "creator"], "works")
    top_creators = materialize(
        top_per_group(creator_counts, ["kind"], [F.desc("works"), "creator"], limit)
    )

    def build_ranking_input(
        kind: str, role: str
    ) -> tuple[DataFrame, list[Column | str]]:
        missing_kind = top_creators.agg(
            (~F.bool_or(_is_kind(kind))).alias("absent")
        ).filter("absent")
        placeholder = project(missing_kind, creator=F.lit(NO_CREATOR), works=F.lit(1))
        candidates = (
            top_creators.filter(_is_kind(kind)).drop("kind").unionByName(placeholder)
        )
        return candidates.toDF(role, kind), [F.desc(kind), role]

    product = F.col(BOOK) * F.col(ARTWORK) * F.col(MUSIC)
    ranking_inputs = [build_ranking_input(kind, role) for kind, role in ROLES.items()]
    combinations = top_n_combinations(
        ranking_inputs, [product.desc(), *ROLES.values()], limit
    )
    return project(combinations, *ROLES.values(), works_released=product)


def find_cross_medium_names(works: DataFrame) -> DataFrame:
    """Return each spelling of a creator name that has a case-insensitive match in another medium."""
    spellings = (
        drop_nulls(works, "creator")
        .groupBy(F.col("creator").alias("name"))
        .agg(*[F.bool_or(_is_kind(kind)).alias(kind) for kind in ROLES])
        .withColumn("folded", F.lower("name"))
    )
    kind_flags = {f"any_{kind}": F.bool_or(kind) for kind in ROLES}
    names = with_group_aggregates(materialize(spellings), ["folded"], **kind_flags)
    labels = [
        F.when(F.col(kind) & F.col(f"any_{other}"), label)
        for label, (kind, other) in PAIRINGS.items()
    ]
    return names.select(
        "name", F.explode(F.array(*labels)).alias("cross_medium")
    ).dropna()


def summarize_output_by_year(works: DataFrame) -> DataFrame:
    """Return yearly work counts by kind, the most common art medium, and a flag for the earliest peak year."""
    medium_counts = count_by(
        drop_nulls(works, "year"), ["year", "kind", "medium"], "works"
    )
    medium_sort_key = F.struct((-F.col("works")).alias("rank"), "medium")
    yearly_counts = medium_counts.groupBy("year").agg(
        *[
            or_zero(sum_if(_is_kind(kind), "works")).alias(f"{kind}_count")
            for kind in KINDS
        ],
        F.sum("works").alias("total_works"),
        F.min(F.when(_is_kind(ARTWORK), medium_sort_key))["medium"].alias("top_medium"),
    )
    with_peak_year = with_global_aggregates(
        yearly_counts, is_peak=time_of_peak("total_works", "year")
    )
    return with_peak_year.withColumn("is_peak", F.col("is_peak") == F.col("year"))


def books_of_busy_years(works: DataFrame, limit: int = 10) -> DataFrame:
    """Return distinct books from the years with the most artworks and music, breaking ties by title (nulls last)."""
    all_works = materialize(works.select("kind", "title", "creator", "year"))
    yearly_counts = all_works.groupBy("year").agg(
        F.count_if(_is_kind(ARTWORK)).alias("artwork_count"),
        F.count_if(_is_kind(MUSIC)).alias("music_count"),
    )
    return (
        project(all_works.filter(_is_kind(BOOK)), "year", "title", author="creator")
        .distinct()
        .join(yearly_counts, "year")
        .withColumn("other_releases", F.col("artwork_count") + F.col("music_count"))
        .orderBy(
            F.desc("other_releases"),
            F.asc_nulls_last("title"),
            F.asc_nulls_last("author"),
            "year",
        )
        .limit(limit)
    )
