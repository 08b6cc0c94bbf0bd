"""Food and exercise reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.aggregates import row_count
from millrace.operators.ranking import desc_rounded, top_n_combinations, top_per_group
from millrace.operators.reshape import compute_once, drop_nulls, project
from millrace.operators.substrings import contains_join
from millrace.operators.summaries import most_frequent

# Grams of protein above which a logged food counts as high-protein.
HIGH_PROTEIN_THRESHOLD = 15


def _contains_ignore_case(column: str, substring: str) -> Column:
    return F.lower(column).contains(substring.lower())


def _join_catalogue_foods(food_names: DataFrame, foods: DataFrame) -> DataFrame:
    return contains_join(
        food_names, foods.select("description").distinct(), "food_name", "description"
    )


def _cross_join_first_n(left: DataFrame, right: DataFrame, limit: int) -> DataFrame:
    """Return the first ``limit`` rows of the cross join of the deduplicated inputs, ordered by all columns."""
    join_inputs = [(df.distinct(), df.columns) for df in (left, right)]
    return top_n_combinations(join_inputs, [*left.columns, *right.columns], limit)


def match_high_protein_logs(logs: DataFrame, foods: DataFrame) -> DataFrame:
    """Aggregate high-protein logs by food name and join each name to every catalogue description it contains."""
    high_protein_logs = compute_once(logs, "protein").filter(
        F.col("protein") > HIGH_PROTEIN_THRESHOLD
    )
    food_stats = high_protein_logs.groupBy("food_name").agg(
        row_count("log_count"), F.max("protein").alias("max_protein")
    )
    return _join_catalogue_foods(food_stats, foods).select(
        "food_name", "description", "log_count", "max_protein"
    )


def protein_per_calorie(logs: DataFrame, limit: int = 5) -> DataFrame:
    """Return the top logged foods by protein per calorie, using each food's highest-ratio log."""
    valid_logs = (
        compute_once(logs, "calories")
        .filter(F.col("calories") > 0)
        .dropna(subset="food_name")
    )
    logs_with_ratio = valid_logs.withColumn(
        "protein_per_calorie", F.try_divide("protein", "calories")
    )
    order = [desc_rounded("protein_per_calorie"), "food_name", "calories"]
    return (
        top_per_group(logs_with_ratio, ["food_name"], order, 1)
        .orderBy(*order)
        .limit(limit)
    )


def get_most_common_equipment(exercises: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top equipment sets by exercise count."""
    return most_frequent(exercises, ["equipment"], "exercise_count", limit)


def pair_exercises_with_foods(
    exercises: DataFrame,
    foods: DataFrame,
    category: str,
    ingredient: str,
    limit: int = 10,
) -> DataFrame:
    """Pair exercises in ``category`` with foods containing ``ingredient``; return the first pairs by name."""
    category_exercises = drop_nulls(
        exercises.filter(F.lower("category") == category.lower()), "name"
    )
    matching_foods = compute_once(foods, "description").filter(
        _contains_ignore_case("description", ingredient)
    )
    return _cross_join_first_n(
        project(category_exercises, exercise_name="name"),
        project(matching_foods, food="description"),
        limit,
    )


def pair_meals_with_workouts(
    logs: DataFrame,
    foods: DataFrame,
    exercises: DataFrame,
    equipment: str,
    limit: int = 10,
) -> DataFrame:
    """Pair logged catalogue foods with exercises that use ``equipment``; return the first pairs by name."""
    meals = _join_catalogue_foods(logs.select("food_name").distinct(), foods)
    workouts = drop_nulls(exercises, "name", "equipment").filter(
        _contains_ignore_case("equipment", equipment)
    )
    return _cross_join_first_n(
        meals, project(workouts, exercise_name="name", equipment="equipment"), limit
    )
