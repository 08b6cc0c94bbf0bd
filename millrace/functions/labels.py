"""Map values to labels using rules, thresholds, code lookups and keywords."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.functions import ColumnOrName, as_column, evaluate_once
from millrace.functions.text import contains_any


def first_match(
    rules: Iterable[tuple[Column, object]], default: object = None
) -> Column:
    """Return the result of the first matching ``(condition, result)`` rule, or ``default`` if none match."""
    (condition, result), *remaining_rules = rules
    case_expr = F.when(condition, result)
    for condition, result in remaining_rules:
        case_expr = case_expr.when(condition, result)
    return case_expr if default is None else case_expr.otherwise(default)


def bucket(
    value: ColumnOrName,
    bounds: Mapping[float, str],
    overflow_label: str,
    *,
    inclusive: bool = True,
    if_null: str | None = None,
) -> Column:
    """Return the label of the lowest upper bound that covers ``value``, or ``overflow_label`` if none does.

    A value equal to a bound falls in that bucket if ``inclusive``, and in the next bucket otherwise.
    """
    value = as_column(value)
    rules = [
        (value <= bound if inclusive else value < bound, bounds[bound])
        for bound in sorted(bounds)
    ]
    return first_match([(value.isNull(), if_null), *rules], overflow_label)


def map_code_to_label(
    code: ColumnOrName, labels: Mapping[object, object], default: object = None
) -> Column:
    """Look up a code in a small static mapping, returning ``default`` for unknown or null codes."""
    literals = [F.lit(item) for entry in labels.items() for item in entry]
    label = F.try_element_at(F.create_map(*literals), as_column(code))
    return label if default is None else F.coalesce(label, F.lit(default))


def classify_by_keywords(
    text: ColumnOrName, categories: Mapping[str, Sequence[str]], default: str
) -> Column:
    """Return the first category with a keyword contained in ``text``, ignoring case."""

    def classify(lower_text: Column) -> Column:
        return first_match(
            [
                (contains_any(lower_text, words), label)
                for label, words in categories.items()
            ],
            default,
        )

    return evaluate_once(F.lower(text), classify)


def format_flags(
    flags: Mapping[str, Column], separator: str = ";", *, trailing: bool = True
) -> Column:
    """Concatenate the names of the true flags as ``A;B;``, or as ``A;B`` if ``trailing`` is False."""
    suffix, delimiter = (separator, "") if trailing else ("", separator)
    return F.concat_ws(
        delimiter,
        *[F.when(condition, name + suffix) for name, condition in flags.items()],
    )


def indicator(condition: Column) -> Column:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0).cast("bigint")
