from collections import Counter, defaultdict

from shelfscope.llm.boilerplate import (
    extract_line_occurrences,
    remove_boilerplate,
    find_boilerplate_lines,
)
from shelfscope.llm.jobs import lines_deduplicated
from tests.llm.helpers import documents, make_edge_case_documents, read_rows


def cleaned(spark, rows, **options):
    result_df = remove_boilerplate(documents(spark, rows), min_sites=3, **options)
    return Counter(
        (row.doc_id, row.text, *row.removed_lines) for row in result_df.collect()
    )


def test_removes_only_lines_meeting_distinct_site_threshold(spark):
    rows = [
        (1, "menu\nfirst\n\nlocal\nlocal", "a"),
        (2, "second\r\n  menu \r\n\nlocal\n", "b"),
        (3, "menu\nmenu", None),
        (4, "local\n\nMenu", "a"),
        (5, "local\n\nlocal", "b"),
        (6, "\n".join(["menu", "own"] * 50_000), None),
    ]
    assert set(cleaned(spark, rows)) == {
        (1, "first\n\nlocal\nlocal", 0),
        (2, "second\r\n\nlocal\n", 1),
        (3, "", 0, 1),
        (4, "local\n\nMenu"),
        (5, "local\n\nlocal"),
        (6, "\n".join(["own"] * 50_000), *range(0, 100_000, 2)),
    }


def test_keep_first_retains_line_in_lowest_id_document(spark):
    rows = [(7, "story", "a"), (3, "story", "b"), (None, "story", "c")]
    assert set(cleaned(spark, rows, keep_first=True)) == {
        (3, "story"),
        (7, "", 0),
        (None, "", 0),
    }


def test_edge_case_rows_keep_their_own_text(spark):
    boilerplate_rows = [
        (51, "menu\nx", "a"),
        (51, "y\nmenu", "b"),
        (None, "z\nmenu", "c"),
        (None, "z\nmenu", "c"),
    ]
    expected = [
        *make_edge_case_documents(),
        (51, "x", 0),
        (51, "y", 1),
        (None, "z", 1),
        (None, "z", 1),
    ]
    assert cleaned(spark, make_edge_case_documents() + boilerplate_rows) == Counter(
        expected
    )


def test_low_precision_sketches_classify_all_lines_correctly(spark):
    site_counts = [*range(90, 111), 5, 400]
    texts = [
        "\n".join(f"on {n}" for n in site_counts if (site + 3 * n) % 400 < n)
        for site in range(400)
    ]
    rows = [(site, text, f"s{site}") for site, text in enumerate(texts)]
    lines = find_boilerplate_lines(
        extract_line_occurrences(documents(spark, rows)), min_sites=100, precision=6
    ).collect()
    assert sorted(row.sites for row in lines if row.exact) == list(range(100, 111))
    assert [row.occurrences for row in lines if not row.exact] == [400]


def test_preserves_other_columns_and_uses_no_python_udfs(spark):
    docs_df = documents(spark, [(1, "text")])
    result_df = remove_boilerplate(docs_df, report="line")
    assert result_df.first().asDict() == docs_df.first().asDict() | {"line": []}
    for df in (result_df, find_boilerplate_lines(extract_line_occurrences(docs_df))):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert not any(name in plan for name in ("Python", "Arrow", "Pandas"))


def test_empty_input(spark):
    assert cleaned(spark, []) == {}


def test_job_matches_reference_implementation(spark, sample_dir):
    rows = sorted(read_rows(sample_dir, "documents", "doc_id", "text", "source"))
    sites_by_line = defaultdict(set)
    first_doc_ids = {}
    for doc_id, text, source in rows:
        for line in filter(None, map(bytes.strip, text.encode().split(b"\n"))):
            sites_by_line[line].add(source)
            first_doc_ids.setdefault(line, doc_id)
    expected = []
    for doc_id, text, _ in rows:
        lines = text.encode().split(b"\n")
        retained_lines = [
            line
            for line in lines
            if len(sites_by_line[line.strip()]) < 5
            or first_doc_ids[line.strip()] == doc_id
        ]
        expected.append(
            (
                doc_id,
                b"\n".join(retained_lines).decode(),
                len(lines) - len(retained_lines),
            )
        )
    assert (
        sorted(map(tuple, lines_deduplicated(spark, sample_dir).collect())) == expected
    )
