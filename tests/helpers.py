"""Helpers for building small input tables and comparing results."""

import csv
import io
import math
import zipfile
from contextlib import contextmanager
from pathlib import Path
from unittest import mock
from xml.sax.saxutils import escape

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelfscope.sources.tables import FILE_TABLE_SCHEMAS, SCHEMAS
from shelfscope.storage.sinks import get_published_path

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}


def write_table(data_dir, name, rows, part=None):
    """Write dicts as a Parquet input table or one of its part files. IDs default to 1, 2, ... and missing values to null."""
    schema = pa.schema(
        {
            column: _ARROW_TYPES[dtype]
            for column, dtype in map(str.split, SCHEMAS[name].split(", "))
        }
    )
    rows = [{schema.names[0]: row_id} | row for row_id, row in enumerate(rows, start=1)]
    if name in FILE_TABLE_SCHEMAS:
        rows = [{"file_name": f"file_{row['file_id']}"} | row for row in rows]
    path = Path(data_dir) / f"{name}.parquet"
    if part is not None:
        path = path / f"{part}.parquet"
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)
    return str(data_dir)


def write_upload_table(data_dir, name, *contents):
    """Write a table of uploaded files with the given contents, one row per file."""
    return write_table(data_dir, name, [{"content": content} for content in contents])


def read_table_rows(data_dir, name):
    return pq.read_table(Path(data_dir) / f"{name}.parquet").to_pylist()


def collect_dicts(df):
    return [row.asDict(recursive=True) for row in df.collect()]


def collect_sorted_tuples(df, *columns):
    """Collect the rows as sorted tuples, optionally selecting only the given columns."""
    return sorted(
        map(tuple, (df.select(*columns) if columns else df).collect()), key=_sort_key
    )


def run_sql(sql, data_dir):
    """Run a DuckDB query over the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql:
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(path.stem)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def _sort_key(row):
    non_float_keys = [
        (value is None, value)
        for value in row
        if not isinstance(value, float) and value is not None
    ]
    return (
        [value is None for value in row],
        non_float_keys,
        [value for value in row if isinstance(value, float)],
    )


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, comparing floats with a tolerance."""
    actual = sorted(map(tuple, actual), key=_sort_key)
    expected = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _is_close(got, wanted):
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def list_published_files(spark, *path_parts):
    """List the data files of the currently published version at a path."""
    version_dir = Path(get_published_path(spark, "/".join(path_parts)))
    return sorted(
        file
        for file in version_dir.rglob("*")
        if file.is_file() and not file.name.startswith((".", "_"))
    )


def read_published_text(spark, *path_parts):
    return "".join(
        file.read_bytes().decode() for file in list_published_files(spark, *path_parts)
    )


def read_published_csv(spark, *path_parts):
    texts = [
        file.read_bytes().decode() for file in list_published_files(spark, *path_parts)
    ]
    return [
        row for text in texts for row in csv.DictReader(io.StringIO(text, newline=""))
    ]


def read_published_table(spark, *path_parts):
    return spark.read.parquet(get_published_path(spark, "/".join(path_parts)))


def make_failing_model():
    def model(requests):
        raise RuntimeError("out of service")

    return lambda: model


@contextmanager
def stop_at_call(owner, name, number, after=False):
    """Inject a failure just before (or after) the ``number``-th call to ``owner.name`` and expect the block to raise it."""
    original, calls = getattr(owner, name), []

    def wrapper(*args, **kwargs):
        calls.append(args)
        if len(calls) != number:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise RuntimeError("stopped by the test")

    with mock.patch.object(owner, name, wrapper), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session configuration values."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_executed_plan(df):
    """Run the query and return the text of its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


class RawCell(str):
    """Raw XML for a workbook cell: the attributes following the cell reference, then the inner XML."""


def build_workbook(sheets, shared_strings=()):
    """Build .xlsx bytes from a mapping of sheet names to rows; ``shared_strings`` holds the XML of each shared string."""
    main_ns = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel_ns = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"

    def render_relationships(targets):
        items = [
            f'<Relationship Id="r{i}" Type="{rel_ns}/{rel_type}" Target="{target}"/>'
            for i, (rel_type, target) in enumerate(targets)
        ]
        namespace = "http://schemas.openxmlformats.org/package/2006/relationships"
        return f'<Relationships xmlns="{namespace}">{"".join(items)}</Relationships>'

    def render_cell(cell_ref, value):
        if isinstance(value, RawCell):
            return f'<c r="{cell_ref}" {value}</c>'
        if isinstance(value, str):
            return (
                f'<c r="{cell_ref}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
            )
        return "" if value is None else f'<c r="{cell_ref}"><v>{value}</v></c>'

    def render_sheet(rows):
        row_elements = [
            f'<row r="{row_num}">{"".join(render_cell(f"{chr(65 + i)}{row_num}", value) for i, value in enumerate(row))}</row>'
            for row_num, row in enumerate(rows, start=1)
            if row
        ]
        return f'<worksheet xmlns="{main_ns}"><sheetData>{"".join(row_elements)}</sheetData></worksheet>'

    sheets_xml = "".join(
        f'<sheet name="{name}" sheetId="{i + 1}" r:id="r{i}"/>'
        for i, name in enumerate(sheets)
    )
    parts = [("worksheet", f"/xl/tabs/{i}.xml") for i in range(len(sheets))] + [
        ("sharedStrings", "strings.xml")
    ]
    workbook_xml = f'<workbook xmlns="{main_ns}" xmlns:r="{rel_ns}"><sheets>{sheets_xml}</sheets></workbook>'
    strings_xml = "".join(f"<si>{item}</si>" for item in shared_strings)
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr(
            "_rels/.rels", render_relationships([("officeDocument", "xl/workbook.xml")])
        )
        archive.writestr("xl/workbook.xml", workbook_xml)
        archive.writestr("xl/_rels/workbook.xml.rels", render_relationships(parts))
        archive.writestr(
            "xl/strings.xml", f'<sst xmlns="{main_ns}">{strings_xml}</sst>'
        )
        for i, rows in enumerate(sheets.values()):
            archive.writestr(f"xl/tabs/{i}.xml", render_sheet(rows))
    return buffer.getvalue()
