"""Read directories whose files have different schemas.

Spark infers a directory's schema from one Parquet file and returns null for
columns that other files name differently. This module groups files by their
physical schema, or *layout*, and conforms each group separately.
"""

from collections import defaultdict
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, expr, lit, md5, when
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from shelfscope.functions.columns import column
from shelfscope.operators.conform import union_by_name
from shelfscope.storage import filesystem

Conform = Callable[[DataFrame], DataFrame]

# Each layout adds a union branch to the query plan.
MOST_LAYOUTS = 1_000

# Reading up to this many footers on the driver is faster than launching a Spark job.
_FEW_FOOTERS = 32
# Sentinel defaults that let a stream distinguish a column missing from a file from a null value.
_ABSENT = {
    StringType(): "'absent-column-6f1d0c9e52b84a37'",
    LongType(): "-9223372036854775808L",
    FloatType(): "CAST('-Infinity' AS FLOAT)",
    DoubleType(): "CAST('-Infinity' AS DOUBLE)",
}
# Integer types that a stream widens to bigint. Any other widening would change a value's string representation.
_WHOLE_NUMBERS = {"tinyint", "smallint", "int"}


def parquet_scan(
    spark: SparkSession, path: str, conform: Conform, files: Sequence[str] | None = None
) -> DataFrame:
    """Read a Parquet file or directory, apply ``conform`` to each layout, and union the results by name."""
    return union_layouts(
        [
            conform(df)
            for df in read_parquet_layouts(spark, path, files)
            or [spark.read.parquet(path)]
        ]
    )


def read_parquet_layouts(
    spark: SparkSession, path: str, files: Sequence[str] | None = None
) -> list[DataFrame]:
    """Return one DataFrame per layout at ``path``, optionally limited to ``files``; none for an empty directory."""
    if not filesystem.is_directory(spark, path):
        return [spark.read.parquet(path)]
    files_by_layout = defaultdict(list)
    for file, layout in _read_file_schemas(
        spark, list(files or filesystem.list_data_files(spark, path))
    ):
        files_by_layout[layout].append(filesystem.without_wildcards(file))
    check_layout_count(len(files_by_layout), path)
    if len(files_by_layout) == 1 and not files:
        return [spark.read.parquet(path)]
    return [
        spark.read.option("basePath", path).parquet(*layout_files)
        for layout_files in files_by_layout.values()
    ]


def union_layouts(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union the conformed layouts by column name."""
    return dfs[0] if len(dfs) == 1 else union_by_name(*dfs)


def check_layout_count(count: int, path: str) -> None:
    """Fail fast if there are too many layouts to union in one query plan."""
    if count > MOST_LAYOUTS:
        raise ValueError(
            f"The files at {path} have over {MOST_LAYOUTS} different headers"
        )


def build_merged_schema(
    layouts: Sequence[StructType],
    expected_schema: StructType,
    previous_schema: StructType,
) -> StructType:
    """Merge several layouts into one streaming read schema, for use with ``resolve_aliased_column``.

    A streaming query must keep the same sources across runs, so it cannot have a
    branch per layout. Only columns named in ``expected_schema``, ignoring case and
    surrounding whitespace, are read. Each column keeps its type from the last run's
    ``previous_schema``, or else from the first layout compatible with the earlier
    ones. This keeps each layout's ``is_schema_compatible`` result stable across runs.
    """
    column_types = {field.name: field.dataType for field in previous_schema}
    for layout in layouts:
        layout_types = _types_to_read(layout, expected_schema.names)
        if all(
            column_types.get(name, data_type) == data_type
            for name, data_type in layout_types.items()
        ):
            column_types |= layout_types
    column_types = {
        field.name: field.dataType for field in expected_schema
    } | column_types
    metadata_by_type = {
        data_type: {"EXISTS_DEFAULT": sentinel}
        for data_type, sentinel in _ABSENT.items()
    }
    return StructType(
        [
            StructField(name, data_type, metadata=metadata_by_type.get(data_type))
            for name, data_type in column_types.items()
        ]
    )


def is_schema_compatible(layout: StructType, merged_schema: StructType) -> bool:
    """Return whether files with this layout can be read with the merged schema."""
    column_types = {field.name: field.dataType for field in merged_schema}
    return all(
        column_types.get(name) == data_type
        for name, data_type in _types_to_read(layout, merged_schema.names).items()
    )


def resolve_aliased_column(
    merged_schema: StructType,
    aliases: Sequence[str],
    kind: DataType,
    default: str | None = None,
) -> Column:
    """Return the value of the first alias present in the row's source file, or ``default``, cast to ``kind``."""
    resolved = lit(default).cast(kind)
    for alias in reversed(aliases):
        for field in (field for field in merged_schema if field.name.strip() == alias):
            is_absent = column(field.name).eqNullSafe(
                expr(_ABSENT.get(field.dataType, "NULL"))
            )
            resolved = when(is_absent, resolved).otherwise(
                column(field.name).try_cast(kind)
            )
    return resolved


def _types_to_read(layout: StructType, headers: Sequence[str]) -> dict[str, DataType]:
    return {
        field.name.lower(): (
            LongType()
            if field.dataType.simpleString() in _WHOLE_NUMBERS
            else field.dataType
        )
        for field in layout
        if field.name.strip().lower() in headers
    }


def _read_file_schemas(spark: SparkSession, files: list[str]) -> list[tuple[str, str]]:
    """Return ``(file, schema fingerprint)`` pairs. Large file lists are read on executors if Arrow can open them."""
    if len(files) <= _FEW_FOOTERS or not filesystem.is_arrow_readable(files[0]):
        with ThreadPoolExecutor(8) as pool:
            return list(
                zip(files, pool.map(partial(filesystem.parquet_schema, spark), files))
            )

    @arrow_udf("string")
    def read_footer_schema(paths: pa.Array) -> pa.Array:
        schemas = (
            pq.read_schema(filesystem.to_arrow_uri(path)) for path in paths.to_pylist()
        )
        return pa.array(
            [
                repr([(field.name, str(field.type)) for field in schema])
                for schema in schemas
            ],
            pa.string(),
        )

    files_df = spark.createDataFrame(pa.table({"file": files})).repartition(
        spark.sparkContext.defaultParallelism
    )
    return sorted(files_df.select("file", md5(read_footer_schema("file"))).collect())
