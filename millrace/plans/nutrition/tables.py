"""Food catalogue, food log and exercise datasets. Records are not deduplicated."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.datasets import dataset
from millrace.functions.nested import find_first, get_value_by_name
from millrace.functions.text import join_non_null, normalize_short_phrase
from millrace.operators.reshape import project
from millrace.sources.documents import Feed, read_fields_only
from millrace.sources.fields import each, number, record, text, map_field, whole
from millrace.sources.lake import FILES_TABLE

# Maps each output column to its nutrient name in the catalogue.
NUTRIENTS = {
    "protein": "Protein",
    "fat": "Total lipid (fat)",
    "carbs": "Carbohydrate, by difference",
    "calories": "Energy",
}

# Longer descriptions are too specific to match in a nutrition lookup.
LOOKUP_WORDS = 5

# Language ID for English in the exercise catalogue.
ENGLISH_LANGUAGE_ID = 2

FOODS = Feed(
    "foods",
    records="foods",
    fields={
        "fdc_id": whole("fdcId"),
        "description": text("description"),
        "category": text("foodCategory"),
        "nutrients": each(
            "foodNutrients", record(name=text("nutrientName"), value=number("value"))
        ),
    },
)

FOOD_LOGS = Feed(
    "food_logs",
    records="foods",
    fields={
        "food_name": text("food_name"),
        "calories": number("nf_calories"),
        "protein": number("nf_protein"),
    },
)

_TRANSLATION = record(
    language=whole("language"), name=text("name"), description=text("description")
)

EXERCISES = Feed(
    "exercises",
    records="results",
    fields={
        "exercise_id": whole("id"),
        "category": text("category.name"),
        "translations": each("translations", _TRANSLATION),
        "equipment": map_field(
            each("equipment", text("name")), lambda names: join_non_null(names, ", ")
        ),
        "primary_muscles": map_field(
            each("muscles", text("name")), lambda names: join_non_null(names, ", ")
        ),
    },
)


@dataset("foods", FILES_TABLE)
def foods(files: DataFrame) -> DataFrame:
    """Return foods with a lookup term and one column per nutrient, using the last value if a nutrient repeats."""
    return project(
        read_fields_only(files, FOODS),
        "fdc_id",
        "description",
        "category",
        **{
            column: get_value_by_name("nutrients", name)
            for column, name in NUTRIENTS.items()
        },
        lookup_term=normalize_short_phrase("description", LOOKUP_WORDS),
    )


@dataset("food_logs", FILES_TABLE)
def food_logs(files: DataFrame) -> DataFrame:
    """Return logged foods with their calories and protein."""
    return read_fields_only(files, FOOD_LOGS)


@dataset("exercises", FILES_TABLE)
def exercises(files: DataFrame, language: int = ENGLISH_LANGUAGE_ID) -> DataFrame:
    """Return exercises in the given language. The name falls back to the category if there is no translation."""
    matching_translation = find_first(
        "translations", lambda translation: translation["language"] == language
    )
    is_untranslated = F.col("wanted").isNull()
    return project(
        read_fields_only(files, EXERCISES).withColumn("wanted", matching_translation),
        "exercise_id",
        name=F.when(is_untranslated, F.col("category")).otherwise(F.col("wanted.name")),
        description=F.when(is_untranslated, "").otherwise(F.col("wanted.description")),
        category="category",
        equipment="equipment",
        primary_muscles="primary_muscles",
    )
