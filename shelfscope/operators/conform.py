"""Conform tables with differing headers to a common schema. Only schemas are inspected; no Spark job runs."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import NumericType

from shelfscope.functions.columns import column
from shelfscope.functions.numbers import finite_or_null, number, null_to_zero


def normalize_headers(df: DataFrame, strip: bool = True) -> DataFrame:
    """Lowercase and optionally strip the column names.

    If names collide, the leftmost column keeps the name and the others get trailing underscores.
    """
    names = []
    for header in df.columns:
        name = (header.strip() if strip else header).lower()
        while name in names:
            name += "_"
        names.append(name)
    return df.toDF(*names)


def resolve_aliases(df: DataFrame, aliases: Mapping[str, Sequence[str]]) -> DataFrame:
    """Rename the first matching alias of each missing canonical column. Other columns are unchanged."""
    existing_columns = set(df.columns)
    renames = {}
    for canonical_name, candidates in aliases.items():
        matched_alias = next(
            (alias for alias in candidates if alias in existing_columns), None
        )
        if matched_alias is not None and canonical_name not in existing_columns:
            renames[matched_alias] = canonical_name
    return df.withColumnsRenamed(renames)


def find_missing_columns(df: DataFrame, required: Iterable[str]) -> list[str]:
    """Return the required column names that are missing from ``df``."""
    existing_columns = set(df.columns)
    return [name for name in required if name not in existing_columns]


def ensure_columns(df: DataFrame, defaults: Mapping[str, Column]) -> DataFrame:
    """Add missing columns with their default values. Nulls in existing columns are not filled."""
    return df.withColumns(
        {name: defaults[name] for name in find_missing_columns(df, defaults)}
    )


def resolve_key(df: DataFrame, key: str, aliases: Sequence[str]) -> DataFrame:
    """Ensure the key column exists by renaming one of its aliases, falling back to a copy of the first column."""
    resolved = resolve_aliases(df, {key: aliases})
    return ensure_columns(resolved, {key: column(resolved.columns[0])})


def coerce_numeric(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Cast string or numeric columns to doubles. Unparseable and non-finite values become null."""
    numeric_columns = {
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    }
    return df.withColumns(
        {
            name: (
                finite_or_null(column(name).cast("double"))
                if name in numeric_columns
                else number(name)
            )
            for name in columns
        }
    )


def zero_fill(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Apply ``coerce_numeric`` and replace nulls with 0."""
    return coerce_numeric(df, columns).withColumns(
        {name: null_to_zero(column(name)) for name in columns}
    )


def union_by_name(*tables: DataFrame) -> DataFrame:
    """Union tables by case-insensitive column name, filling missing columns with null.

    A column that is a string in any table is cast to string in all of them, because Spark
    would otherwise cast the strings to numbers and fail on values such as '3.0M'.
    """
    tables = [normalize_headers(table, strip=False) for table in tables]
    string_columns = {
        name for table in tables for name, dtype in table.dtypes if dtype == "string"
    }
    aligned = [
        table.withColumns(
            {
                name: column(name).cast("string")
                for name in table.columns
                if name in string_columns
            }
        )
        for table in tables
    ]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), aligned
    )
