"""End-to-end CLI tests that read and write files on disk."""

import os
from pathlib import Path

import pytest

from skyledger import cli
from skyledger.sources.downloads import table_fetcher
from tests.building import (
    timestamp_at,
    make_csv_text,
    make_row,
    make_dataframe,
    make_zip,
)
from tests.comparing import assert_dataframe_rows

STATION_CSV = make_csv_text(
    [make_row(timestamp_at(), dry=10, wind=3), make_row(timestamp_at(days=40), dry=20)]
)


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a CLI command, replacing ``@`` with the test's temporary directory."""
    return lambda command: cli.main(
        [arg.replace("@", str(tmp_path)) for arg in command.split()]
    )


@pytest.fixture
def read(spark, tmp_path):
    return lambda name: spark.read.parquet(str(tmp_path / name))


def test_list_and_query_commands(run, read, sample_dir, capsys):
    run("list")
    assert "monthly_averages " in capsys.readouterr().out
    run(f"query --name location_means --data-dir {sample_dir} --save-as @/means")
    assert read("means").count() > 0


def test_download_to_heatmap_pipeline(spark, run, read, tmp_path, monkeypatch):
    responses = [
        ("site/2004/", 200, None, "<a href=a.csv>"),
        ("site/2004/a.csv", 200, None, STATION_CSV),
    ]
    fetcher = table_fetcher(make_dataframe(spark, "station_files", responses))
    connection_counts = []
    monkeypatch.setattr(
        cli, "network_fetcher", lambda count: connection_counts.append(count) or fetcher
    )
    run(
        "acquire --url site --year 2004 --num-files 1 --archive-dir @/archives --connections 64"
    )
    assert connection_counts == [64]
    run(
        "analyze --archive-path @/archives/2004.zip --req-fields DryBulb --output-dir @/run"
    )
    assert (
        "DryBulbTemperature Heatmap"
        in (tmp_path / "run/plots/DryBulbTemperature_heatmap_plot.svg").read_text()
    )
    run("map-averages --run-dirs @/run --req-fields DryBulb --output-dir @/again")
    run(
        "yearly-maps --url site --years 2003 2004 --req-fields DryBulb --output-dir @/years"
    )
    for output_dir in ("run", "again", "years"):
        assert_dataframe_rows(read(f"{output_dir}/layers").select("value"), [(15.0,)])
    run("backfill --url site --years 2004 --output-dir @/mirror")
    assert_dataframe_rows(
        read("mirror/ledger").select("url", "outcome"), [("site/2004/a.csv", "ok")]
    )


def test_commands_on_station_files(run, read, tmp_path):
    (tmp_path / "a.csv").write_text(STATION_CSV)
    for command in ("export-readings", "export-averages", "load-store", "bundle"):
        run(f"{command} --csv-dir @/*.csv --output-dir @/out")
    run("watch --archive-dir @/out/zip/year=2004 --output-dir @/watched --once")
    assert {"result.txt", "averages.txt"} < {
        path.name for path in (tmp_path / "out").iterdir()
    }
    assert read("out/readings").count() == read("watched/readings").count() == 2


def test_watch_maps_reprocesses_overwritten_archive(run, read, tmp_path):
    archive = tmp_path / "in" / "2004 [a].zip"
    archive.parent.mkdir()
    watch_args = [
        "watch-maps",
        "--archive-path",
        str(archive),
        "--output-dir",
        str(tmp_path / "out"),
        "--once",
    ]
    cli.main(watch_args)
    for mtime, dry in [(1000, 10), (1000, 10), (999.5, 30)]:
        archive.write_bytes(make_zip({"a.csv": make_csv_text([make_row(dry=dry)])}))
        os.utime(archive, (mtime, mtime))
        cli.main(watch_args)
        assert_dataframe_rows(read("out/layers").select("value"), [(float(dry),)])
        (run_dir,) = tmp_path.glob("out/runs/run=*")
        for name, vector in [
            ("result.txt", f"['{dry}', '', '']"),
            ("averages.txt", f"[{dry}.0, nan, nan]"),
        ]:
            assert (
                "".join(map(Path.read_text, run_dir.glob(f"{name}/*.txt")))
                == f"('10.5', '20.5', [{vector}])\n"
            )
    assert read("out/landings").count() == 2
    run(f"map-averages --run-dirs {run_dir} --output-dir @/again")
    assert_dataframe_rows(read("again/layers").select("value"), [(30.0,)])
