"""End-to-end tests that run a full deployment through the CLI."""

import shlex
from pathlib import Path

import pytest

from bayflow.catalog import discover_queries
from bayflow.cli import main
from bayflow.schemas import AVAILABILITY, FREE, ID, SNAPSHOT_SCHEMA
from bayflow.sources.archive import Archive
from bayflow.sources.tables import StoredTable
from tests.builders import utc_time, make_df, make_record, make_snapshot
from tests.compare import collect_sorted_rows


@pytest.fixture(scope="module")
def site(spark, tmp_path_factory) -> dict[str, str]:
    """Publish, ingest and average three polls, and return the resulting dataset's paths keyed by CLI option."""
    root = tmp_path_factory.mktemp("site")
    table_names = {
        "responses": "api_snapshots",
        "feed": "feed_messages",
        "archive": "archive_readings",
        "live": "live_readings",
        "hourly": "hourly_means",
    }
    paths = {
        "data": str(root),
        **{
            option: str(root / f"{name}.parquet")
            for option, name in table_names.items()
        },
    }
    polls = [
        make_snapshot(
            n, [make_record(**{FREE: free, AVAILABILITY: free})], utc_time(5 * n)
        )
        for n, free in enumerate([45, 0, 15])
    ]
    make_df(spark, polls, SNAPSHOT_SCHEMA).write.parquet(paths["responses"])
    command(paths, "create-tables", "live hourly")
    command(paths, "publish", "responses feed")
    options = f"--progress {root}/progress --start earliest --drain --clock sending --monitor {root}/monitor"
    command(paths, f"ingest {options}", "feed live archive")
    command(paths, "average", "archive hourly")
    return paths


def command(paths: dict[str, str], command_line: str, folders: str = "") -> None:
    main(
        [
            *shlex.split(command_line),
            *[
                arg
                for option in folders.split()
                for arg in (f"--{option}", paths[option])
            ],
        ]
    )


def test_report_commands_output_stored_means(spark, site, capsys, tmp_path):
    command(site, "map-points --day 27 --hour 10", "hourly")
    assert "North - Places disponibles en moyenne à 10h:20" in capsys.readouterr().out
    command(
        site, f"day-profile --name North --day 27 --out {tmp_path}/profile", "hourly"
    )
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/profile")) == [
        (10, 7, 20.0, 1)
    ]
    command(site, f"map-layers --out {tmp_path}/layers", "hourly")
    assert Path(capsys.readouterr().out.strip(), "jour=27/heure=10").is_dir()


def test_named_queries_run_on_job_outputs(spark, site, tmp_path):
    command(site, f"run --query live_archive_audit --out {tmp_path}/audit", "data")
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/audit").drop("day")) == [
        ("007", 3, 0, 0, 0)
    ]
    with pytest.raises(SystemExit, match="no query named"):
        command(site, "run --query nonsense", "data")


def test_every_query_is_listed_with_description(capsys):
    main(["queries"])
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert (
        descriptions.keys() == discover_queries().keys()
        and "None" not in descriptions.values()
    )
    main(["queries", "--query", "full_episodes"])
    assert "cleared_at" in capsys.readouterr().out


@pytest.mark.parametrize(
    "line, folders, table, shown",
    [
        ("track --job alerts --out {out}", "feed", "alerts", "cleared"),
        ("track --job rapid-fill --out {out}", "feed", "", "007"),
        ("compare --out {out}", "feed hourly", "", "25.0"),
        ("reprocess --start 2025-03-27T10:10 --live {out}", "feed", "", "7.5"),
    ],
)
def test_streaming_commands_populate_output_tables(
    site, tmp_path, capsys, line, folders, table, shown
):
    command(
        site,
        f"{line.format(out=tmp_path / 'out')} --progress {tmp_path}/progress --drain",
        folders,
    )
    command(site, f"read-table --table {tmp_path}/out/{table}")
    assert f"|{shown}" in capsys.readouterr().out


def test_trained_model_forecasts_from_republished_archive(site, tmp_path, capsys):
    command(site, f"train --model {tmp_path}/model", "archive")
    command(site, f"republish --feed {tmp_path}/feed", "archive")
    paths = {
        option: str(tmp_path / option)
        for option in ("feed", "model", "out", "progress")
    }
    command(paths, "forecast --drain", "feed model out progress")
    command(site, f"read-table --table {tmp_path}/out")
    assert "|10.0" in capsys.readouterr().out


def test_chain_and_archive_only_commands_match_deployment_output(
    spark, site, tmp_path, capsys
):
    command(site, f"chain --out {tmp_path}/chain", "responses")
    assert "North - Places disponibles en moyenne à 10h:20" in capsys.readouterr().out
    assert StoredTable.open(spark, f"{tmp_path}/chain/points").read().count() == 1
    paths = {option: str(tmp_path / option) for option in ("archive", "progress")}
    command(
        paths,
        f"archive-only --feed {site['feed']}?maxFilesPerTrigger=1 --start earliest --drain",
        "archive progress",
    )
    assert spark.read.parquet(paths["archive"]).count() == 3


def test_maintenance_preserves_data_in_healthy_deployment(
    spark, site, tmp_path, capsys
):
    command(site, f"produce --progress {tmp_path}/progress --drain", "responses feed")
    command(site, f"refresh --messages {site['feed']}", "archive hourly")
    command(site, "backfill", "archive live")
    command(site, "compact-table --table " + site["hourly"])
    assert len(capsys.readouterr().out.splitlines()) == 2
    command(site, "retain", "archive")
    assert capsys.readouterr().out.splitlines() == [f"{site['archive']}/heure=10"]
    command(site, "compact-archive", "archive")
    command(site, f"consolidate --other {site['archive']}", "archive")
    command(site, f"refresh --messages {site['feed']}", "archive hourly")
    command(site, f"curate --out {tmp_path}/curated", "archive")
    command(
        site, f"read-table --table {tmp_path}/curated/series --out {tmp_path}/plain"
    )
    expected = [("007", 0), ("007", 15), ("007", 45)]
    assert (
        collect_sorted_rows(Archive(spark, site["archive"]).read().select(ID, FREE))
        == expected
    )
    assert (
        collect_sorted_rows(
            spark.read.parquet(f"{tmp_path}/plain").select("facility_id", "free")
        )
        == expected
    )


def test_database_uri_is_not_treated_as_directory(spark, site, tmp_path):
    # Dummy URIs. The connector isn't on the classpath, so no connection is attempted.
    uris = {
        name: f"cassandra://db.invalid/parking/{name}"
        for name in ("live", "hourly", "out")
    }
    with pytest.raises(
        SystemExit,
        match='(?s)IF NOT EXISTS "parking"."live".*IF NOT EXISTS "parking"."hourly"',
    ):
        command(uris, "create-tables", "live hourly")
    with pytest.raises(ValueError, match="must be a folder"):
        command(
            uris,
            f"track --job sliding --feed {site['feed']} --progress {tmp_path}",
            "out",
        )
