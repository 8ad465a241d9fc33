"""Tests for the command-line interface."""

from pathlib import Path

import pytest

from shelfscope.cli import main
from shelfscope.registry import discover_jobs
from tests.helpers import read_published_table, collect_sorted_tuples


def test_job_parameters_are_exposed_as_cli_options(spark, awkward_dir, output, capsys):
    main(["category_campaign_lookup", awkward_dir, output, "--category", "no figures"])
    assert collect_sorted_tuples(
        read_published_table(spark, output, "result"), "seo_category"
    ) == [("no figures",)]
    assert "no figures" in capsys.readouterr().out
    main(["top_campaigns_per_category", awkward_dir, output, "--k", "1", "--show", "0"])
    assert set(
        collect_sorted_tuples(
            read_published_table(spark, output, "result"), "campaign_rank"
        )
    ) == {(1,)}


def test_missing_input_exits_with_error_message(spark, tmp_path, output):
    with pytest.raises(SystemExit, match="Input 'campaigns' is missing"):
        main(["seo_export", str(tmp_path), output])


def test_help_and_readme_list_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [
        name
        for name in discover_jobs()
        if name not in help_text or f"`{name}`" not in readme
    ] == []
