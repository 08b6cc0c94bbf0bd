"""Reports on hiring activity and salaries. Timestamp formats vary by board, but all start with the date."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.aggregates import row_count
from millrace.functions.dates import in_last_days
from millrace.functions.labels import first_match
from millrace.functions.parsing import parse_date, parse_first_amount, parse_money_range
from millrace.operators.ranking import top_per_group
from millrace.operators.reshape import compute_once, drop_nulls
from millrace.operators.summaries import count_by, most_frequent

# Regex patterns that identify the pay period in a salary string.
PAY_PERIODS = {
    "hour": "hour|hourly|hr",
    "day": "day|daily",
    "week": "week|weekly",
    "month": "month|monthly",
    "year": "year|yearly|yr|annum|annual|annually",
}
# Salaries with no explicit pay period are assumed to be yearly at or above this amount.
MIN_YEARLY_PAY = 15_000


def _filter_by_month(postings: DataFrame, month: str) -> DataFrame:
    return postings.filter(F.col("posted_date").startswith(month))


def compute_monthly_trend(postings: DataFrame) -> DataFrame:
    """Compute the posting count and mean salary midpoint per company, board, month and category."""
    min_salary, max_salary = parse_money_range("salary")
    return (
        drop_nulls(postings, "posted_date")
        .groupBy(
            "company_name",
            "source",
            F.substring("posted_date", 1, 7).alias("month"),
            "job_category",
        )
        .agg(
            row_count("job_count"),
            F.avg((min_salary + max_salary) / 2).alias("avg_salary"),
        )
    )


def get_top_companies(postings: DataFrame, month: str, limit: int = 10) -> DataFrame:
    """Return the companies with the most postings per category in ``month`` (``yyyy-MM``)."""
    counts = count_by(
        _filter_by_month(postings, month),
        ["job_category", "company_name", "source"],
        "total_postings",
    )
    order_by = [F.desc("total_postings"), "company_name", "source"]
    top_companies = top_per_group(
        counts, ["job_category"], order_by, limit, place="place"
    )
    return top_companies.select(
        "job_category", "place", "company_name", "source", "total_postings"
    )


def count_past_week_by_company(postings: DataFrame, today: date) -> DataFrame:
    """Count postings per company from seven days before ``today`` through ``today``, sorted by descending count."""
    parsed_postings = compute_once(
        postings, "posted", parse_date(F.substring("posted_date", 1, 10))
    )
    return most_frequent(
        parsed_postings.filter(in_last_days("posted", 7, today)),
        ["company_name"],
        "job_count",
    )


def count_month_by_board(postings: DataFrame, month: str) -> DataFrame:
    """Count postings per board in ``month`` (``yyyy-MM``), sorted by descending count."""
    return most_frequent(_filter_by_month(postings, month), ["source"], "job_count")


def _infer_pay_period() -> Column:
    salary = F.lower("salary")
    rules = [
        (salary.rlike(rf"(?<![a-z])({pattern})(?![a-z])"), period)
        for period, pattern in PAY_PERIODS.items()
    ]
    return first_match(
        [*rules, (F.col("starting") >= MIN_YEARLY_PAY, "year")], "unstated"
    )


def compute_salary_ranges(postings: DataFrame) -> DataFrame:
    """Compute the minimum, maximum and mean starting salary per category, job type and pay period."""
    parsed_postings = postings.withColumn("starting", parse_first_amount("salary"))
    return (
        drop_nulls(parsed_postings, "job_category", "job_type", "starting")
        .groupBy("job_category", "job_type", _infer_pay_period().alias("pay_period"))
        .agg(
            F.min("starting").alias("min_salary"),
            F.max("starting").alias("max_salary"),
            F.avg("starting").alias("avg_salary"),
        )
    )
