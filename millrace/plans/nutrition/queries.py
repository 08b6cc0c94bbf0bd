"""Query entry points for the nutrition load jobs and reports."""

from pyspark.sql import DataFrame, SparkSession

from millrace.plans import run_in_scratch
from millrace.plans.nutrition import jobs, reports
from millrace.plans.nutrition.tables import exercises, food_logs, foods


def foods_load(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Load and return catalogue foods with their main nutrients."""
    return run_in_scratch(jobs.append_foods, spark, lake_dir)


def exercises_load(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Load and return exercises with their equipment and muscles."""
    return run_in_scratch(jobs.append_exercises, spark, lake_dir)


def food_log_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match high-protein food logs to catalogue foods by substring."""
    return reports.match_high_protein_logs(
        food_logs.read(spark, data_dir), foods.read(spark, data_dir)
    )


def protein_per_calorie_foods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five logged foods by protein per calorie."""
    return reports.protein_per_calorie(food_logs.read(spark, data_dir))


def exercises_by_equipment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten equipment sets by exercise count."""
    return reports.get_most_common_equipment(exercises.read(spark, data_dir))


def exercise_food_pairs(
    spark: SparkSession,
    data_dir: str,
    *,
    category: str = "arms",
    ingredient: str = "chicken"
) -> DataFrame:
    """Return ten suggested exercise and food pairs."""
    input_dfs = [table.read(spark, data_dir) for table in (exercises, foods)]
    return reports.pair_exercises_with_foods(*input_dfs, category, ingredient)


def meal_workout_pairs(
    spark: SparkSession, data_dir: str, *, equipment: str = "dumbbell"
) -> DataFrame:
    """Return ten suggested pairs of a logged catalogue food and an exercise that uses ``equipment``."""
    input_dfs = [table.read(spark, data_dir) for table in (food_logs, foods, exercises)]
    return reports.pair_meals_with_workouts(*input_dfs, equipment)
