from pathlib import Path

import pytest

from plantshift.cli import discover_jobs, main
from plantshift.plans import reports_sql
from tests.compare import assert_matches_sql
from tests.tables import make_order_line, write_tables


def test_every_job_has_help_and_is_in_the_readme(capsys):
    readme = (Path(__file__).parent.parent / "README.md").read_text()
    for job_name in discover_jobs():
        with pytest.raises(SystemExit):
            main([job_name, "--help"])
        assert "data_dir" in capsys.readouterr().out
        assert f"`{job_name}`" in readme


def test_passes_options_to_job(spark, sample, capsys):
    assert main(["top_bottom_products", sample, "--count", "2"]) == 0
    assert capsys.readouterr().out.count("Top 2") == 2


def test_writes_result_to_parquet(spark, sample, tmp_path):
    assert main(["sales_by_region", sample, "--parquet", str(tmp_path / "sales")]) == 0
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "sales")), sample, reports_sql.SALES_BY_REGION
    )


def test_prints_reports_as_text(spark, tmp_path, capsys):
    assert (
        main(
            [
                "recommendation_reports",
                write_tables(tmp_path, order_lines=[make_order_line(1)]),
            ]
        )
        == 0
    )
    assert capsys.readouterr().out.startswith("== Bar\nCurrent Factory: West\n")


def test_invalid_input_exits_with_error_message(spark, sample, capsys):
    assert main(["rule_what_if", sample, "--products", "Nothing"]) == 1
    assert "Product 'Nothing' has no usable order lines" in capsys.readouterr().err
