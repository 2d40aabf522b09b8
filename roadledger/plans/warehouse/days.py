"""The calendar dimension. Date keys are sequential, so they are computed rather than looked up."""

from pyspark.sql import DataFrame, SparkSession

from roadledger.domain import CALENDAR_START_DATE, CALENDAR_END_DATE
from roadledger.functions.sql import literal


def date_key(date_expr: str) -> str:
    """Return a SQL expression that converts a date to its date key."""
    return f"(datediff({date_expr}, {literal(CALENDAR_START_DATE)}) + 1)"


def date_from_key(key_expr: str) -> str:
    """Return a SQL expression that converts a date key to its date."""
    return f"date_add({literal(CALENDAR_START_DATE)}, {key_expr} - 1)"


def is_weekend(date_expr: str) -> str:
    """Return a SQL predicate that is true for Saturdays and Sundays."""
    return f"(weekday({date_expr}) >= 5)"


def calendar_days(spark: SparkSession) -> DataFrame:
    """Generate one row per calendar day, with English month and weekday names regardless of locale."""
    keys_df = spark.range(
        1, (CALENDAR_END_DATE - CALENDAR_START_DATE).days + 2, numPartitions=1
    )
    return keys_df.selectExpr(
        f"{date_from_key('int(id)')} AS calendar_date", "int(id) AS date_key"
    ).selectExpr(
        "*",
        "day(calendar_date) AS day_no",
        "month(calendar_date) AS month_no",
        "date_format(calendar_date, 'MMMM') AS month_name",
        "quarter(calendar_date) AS quarter_no",
        "year(calendar_date) AS year_no",
        "date_format(calendar_date, 'EEEE') AS weekday_name",
        f"{is_weekend('calendar_date')} AS is_weekend",
    )
