"""Clean and validate forecast requests. These steps support both streaming and batch DataFrames."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_join,
    col,
    count,
    count_if,
    lit,
    size,
    to_date,
)

from barcast.functions.logic import all_matches
from barcast.functions.parsing import LENIENT_DAY, parse_day, strip
from barcast.operators.bars import distinct_tickers
from barcast.partitioning import join_skewed_lookup

MIN_RANGE_DAYS = 30

# Conditions that make a request invalid, in the order their errors are reported.
ERROR_CONDITIONS = {
    "missing_ticker": "ticker = ''",
    "unsupported_ticker": "ticker != '' AND listed IS NULL",
    "bad_date_format": "start_date IS NULL OR end_date IS NULL",
    "start_not_before_end": "start_date >= end_date",
    "end_in_future": "start_date IS NOT NULL AND end_date > to_date(received_at)",
    "range_too_short": f"datediff(end_date, start_date) < {MIN_RANGE_DAYS}",
}


def validate_forecast_requests(requests: DataFrame, universe: DataFrame) -> DataFrame:
    """Deduplicate and clean the requests, then add the `errors`, `message` and `is_valid` columns."""
    cleaned = requests.dropDuplicates(["request_id"]).select(
        "request_id",
        strip(col("ticker")).alias("ticker"),
        *(
            parse_day(strip(col(name)), LENIENT_DAY).alias(name)
            for name in ("start_date", "end_date")
        ),
        "received_at",
    )
    return (
        join_skewed_lookup(
            cleaned,
            distinct_tickers(universe).withColumn("listed", lit(True)),
            ["ticker"],
        )
        .select(*cleaned.columns, all_matches(ERROR_CONDITIONS).alias("errors"))
        .withColumns(
            {"message": array_join("errors", ". "), "is_valid": size("errors") == 0}
        )
    )


def year_before(day: date) -> date:
    """Return the same date one year earlier; 29 February maps to 1 March."""
    return date(day.year - 1, day.month, 1) + timedelta(days=day.day - 1)


def build_default_requests(universe: DataFrame, today: date) -> DataFrame:
    """Build one valid request per listed ticker for the year ending `today`."""
    return distinct_tickers(universe).withColumns(
        {
            "start_date": lit(year_before(today)),
            "end_date": lit(today),
            "is_valid": lit(True),
        }
    )


def count_daily_requests(validated: DataFrame) -> DataFrame:
    """Count requests per day: total, valid, and by error code."""
    return validated.groupBy(to_date("received_at").alias("request_day")).agg(
        count("*").alias("requests"),
        count_if("is_valid").alias("valid_requests"),
        *(
            count_if(array_contains("errors", code)).alias(code)
            for code in ERROR_CONDITIONS
        ),
    )
