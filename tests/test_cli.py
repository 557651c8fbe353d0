import zipfile

import pandas as pd

from seriescast.cli import main
from seriescast.plans.catalog import discover_jobs
from seriescast.plans.tables import restore_exports, table_path


def test_forecast_runs_on_exports_and_writes_figures(spark, data_dir, tmp_path, capsys):
    paths = restore_exports(spark, data_dir).paths
    input_args = ["--cases", paths["cases"], "--deaths", paths["deaths"]]
    main(
        [
            "forecast",
            *input_args,
            "--output",
            str(tmp_path),
            "--state",
            "AL",
            "--figures",
        ]
    )
    assert "|AL " in capsys.readouterr().out
    figure_names = sorted(path.name for path in (tmp_path / "figures").iterdir())
    assert figure_names == ["AL_forecast.png", "AL_metrics.png"]
    with zipfile.ZipFile(*(tmp_path / "archives").iterdir()) as archive:
        assert archive.namelist() == figure_names


def test_forecast_runs_on_wide_tables(spark, awkward_dir, tmp_path):
    input_args = [
        f"--{name}={table_path(awkward_dir, f'{name}_wide')}"
        for name in ("cases", "deaths")
    ]
    reader_args = ["--format=parquet", "--option=mergeSchema=false"]
    main(
        [
            "forecast",
            *input_args,
            *reader_args,
            f"--output={tmp_path}",
            "--below=AL",
            "--days=7",
        ]
    )
    chart = pd.read_parquet(tmp_path / "forecast_chart")
    assert chart[chart["deaths"].isna()].groupby("state").size().to_dict() == {
        "": 7,
        "AK": 7,
    }


def test_job_command_writes_output(spark, awkward_dir, tmp_path):
    main(
        [
            "job",
            "count_distinct_keys",
            f"--data={awkward_dir}",
            f"--output={tmp_path}/counts",
        ]
    )
    assert len(pd.read_parquet(tmp_path / "counts")) == 3


def test_jobs_command_lists_every_job_with_description(capsys):
    main(["jobs"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == discover_jobs().keys()
