"""Data quality checks for raw values that cleaning would silently drop or replace with null or zero."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_remove, coalesce, col, lit, struct, when

from shelfscope.fields import CAMPAIGN_MEASURES, REQUIRED_CAMPAIGN_COLUMNS
from shelfscope.functions.numbers import (
    strip_install_formatting,
    dollars,
    number,
    price_tier,
    valid_rating_or_null,
)


def with_campaign_problems(campaigns: DataFrame) -> DataFrame:
    """Add ``problems``: an array of ``(column_name, problem, raw_value)`` structs, empty for valid rows."""

    def check_column(name: str) -> Column:
        null_check = when(
            col(name).isNull(),
            lit("missing" if name in REQUIRED_CAMPAIGN_COLUMNS else None),
        )
        if name not in CAMPAIGN_MEASURES:
            return null_check
        return null_check.when(col(f"_{name}").isNull(), "not_a_number").when(
            col(f"_{name}") < 0, "negative"
        )

    def build_problem_struct(name: str, problem_type: Column) -> Column:
        raw_value = col(name).cast("string").alias("raw_value")
        return struct(
            lit(name).alias("column_name"), problem_type.alias("problem"), raw_value
        )

    parsed_cols = {f"_{name}": number(name) for name in CAMPAIGN_MEASURES}
    checks = {name: check_column(name) for name in ("seo_category", *CAMPAIGN_MEASURES)}
    failed_checks = F.filter(
        array(*map(build_problem_struct, checks, checks.values())),
        lambda x: x.problem.isNotNull(),
    )
    # Most rows are valid and can skip building the array.
    problems = when(coalesce(*checks.values()).isNull(), array()).otherwise(
        failed_checks
    )
    return (
        campaigns.withColumns(parsed_cols)
        .withColumn("problems", problems)
        .drop(*parsed_cols)
    )


def with_listing_problems(listings: DataFrame) -> DataFrame:
    """Add ``problems``: an array with the names of the checks that each listing fails."""

    def is_invalid_amount(name: str, parsed: Column) -> Column:
        return col(name).isNotNull() & (coalesce(parsed, lit(-1)) < 0)

    parsed_cols = {"_rating": number("rating"), "_price": dollars("price")}
    price = col("_price")
    checks = {
        "no_app": col("app").isNull(),
        "no_category": col("category").isNull(),
        "shifted": number("category").isNotNull(),
        "bad_rating": (col("rating") != "NaN")
        & valid_rating_or_null("_rating").isNull(),
        "bad_reviews": is_invalid_amount("reviews", number("reviews")),
        "bad_installs": is_invalid_amount(
            "installs", number(strip_install_formatting("installs"))
        ),
        "bad_price": is_invalid_amount("price", price),
        "wrong_type": (price >= 0) & (col("app_type") != price_tier(price)),
    }
    problems = array_remove(
        array(*[when(failed, name).otherwise("") for name, failed in checks.items()]),
        "",
    )
    return (
        listings.withColumns(parsed_cols)
        .withColumn("problems", problems)
        .drop(*parsed_cols)
    )
