import pandas as pd
import pytest

from tallyhouse.cli import main
from tallyhouse.sources.schemas import JOB_POSTINGS
from tests.support import write_parquet


@pytest.fixture(autouse=True)
def session(spark):
    """Ensure CLI commands reuse the test SparkSession."""


def test_prints_query_result(awkward_dir, capsys):
    main(["sales", "weekend_split", awkward_dir])
    assert "Weekend" in capsys.readouterr().out


def test_exports_stored_report(awkward_dir, output_dir, tmp_path):
    main(["run", "jobs-reports", awkward_dir, output_dir])
    report_path = f"{output_dir}/jobs/reports/jobs_top_skills"
    main(
        ["table", report_path, "--save-to", str(tmp_path / "export"), "--format", "csv"]
    )
    [export_path] = (tmp_path / "export").glob("*.csv")
    assert pd.read_csv(export_path).shape == (10, 2)


def test_refreshes_and_queries_single_domain(awkward_dir, output_dir, capsys):
    main(["refresh", awkward_dir, output_dir, "--domains", "jobs"])
    stdout = capsys.readouterr().out
    assert "jobs_clean" in stdout and "sales_clean" not in stdout
    main(["sql", output_dir, "SELECT max(applicants) FROM jobs_clean"])
    assert "2147483647" in capsys.readouterr().out


def test_stream_resumes_from_checkpoint(tmp_path, output_dir, capsys):
    for i in range(2):
        posting = {"required_skills": "SQL", "applicants": "2100"}
        write_parquet(
            tmp_path / "job_postings.parquet" / f"{i}.parquet", JOB_POSTINGS, [posting]
        )
        main(["stream", "skill-demand", str(tmp_path), output_dir])
    assert "4200" in capsys.readouterr().out


def test_accepts_plan_specific_arguments(awkward_dir, output_dir, tmp_path):
    export_path = str(tmp_path / "export")
    main(
        [
            "run",
            "sales-purge-year",
            awkward_dir,
            output_dir,
            "--year=2019",
            "--save-to",
            export_path,
        ]
    )
    years = set(pd.read_parquet(export_path).order_ts.dt.year)
    assert 2020 in years and 2019 not in years


def test_invalid_input_exits_with_error_message(awkward_dir, output_dir):
    with pytest.raises(SystemExit, match="Unreadable posting date"):
        main(["run", "jobs-clean", awkward_dir, output_dir, "--strict-dates"])
    with pytest.raises(SystemExit, match="holds neither job_postings.parquet"):
        main(["jobs", "top_skills", output_dir])


@pytest.mark.parametrize(
    ("command", "purpose"),
    [
        ([], "question about the hospital data"),
        (["run"], "Merge, stage, audit and clean"),
        (["stream"], "Feed a stream of raw postings"),
        (["sales"], "Which category earns most?"),
    ],
)
def test_help_includes_job_descriptions(command, purpose, capsys):
    with pytest.raises(SystemExit):
        main([*command, "--help"])
    assert purpose in " ".join(capsys.readouterr().out.split())
