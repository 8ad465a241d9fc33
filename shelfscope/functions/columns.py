"""Helpers for building column expressions."""

from collections.abc import Callable
from functools import lru_cache, wraps

from pyspark.sql import Column
from pyspark.sql.functions import col

ColumnOrName = Column | str


def reusable(build: Callable) -> Callable:
    """Memoize the expressions that ``build`` returns for plain Python arguments such as column names.

    Each expression node costs several JVM calls, which adds up for wide
    projections that are rebuilt by every job and every streaming micro-batch.
    """
    cached_build = lru_cache(maxsize=256)(build)

    @wraps(build)
    def wrapper(*args):
        is_cacheable = all(isinstance(arg, str | bool | float | tuple) for arg in args)
        return (cached_build if is_cacheable else build)(*args)

    return wrapper


def column(value: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, treating dots and backticks as literal characters."""
    if isinstance(value, Column):
        return value
    return col("`" + value.replace("`", "``") + "`")
