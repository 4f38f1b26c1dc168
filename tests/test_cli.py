"""End-to-end tests that invoke each CLI command with command-line arguments."""

import json
import re
import shutil

import pytest

from searchtrail.cli import main
from searchtrail.lake.purge import find_deleted_searches
from searchtrail.sources import schemas
from searchtrail.sources.tables import read_tables
from tests.support import collect_sorted_rows


@pytest.fixture
def run(spark, tmp_path, awkward_dir, capsys):
    """Provide a CLI runner that returns stdout. `@` expands to a temp directory with a subdirectory per table."""
    for name in schemas.TABLE_SCHEMAS:
        (tmp_path / name).mkdir()
        shutil.copy(f"{awkward_dir}/{name}.parquet", tmp_path / name)

    def run_command(command: str) -> str:
        main([arg.replace("@", str(tmp_path)) for arg in command.split()])
        return capsys.readouterr().out

    return run_command


def test_export_and_lake_maintenance_commands(run):
    assert "rows exported" in run(
        "export-full --source @/search_log --lake @/lake --run-date 2025-01-03"
    )
    assert "first_load" in run(
        "export-parquet --source @/search_log --lake @/parquet --control @/parquet_control"
    )
    assert "first_load" in run(
        "export-by-ingest-time --source @/search_log --lake @/all --control @/all_control"
    )
    run("export-csv --source @/search_log --lake @/lake --run-time 2024-10-01T03:00")
    assert "no_new_data" in run(
        "export-csv --source @/search_log --lake @/lake --run-time 2024-10-01T10:00+07:00"
    )
    run("migrate-lake --lake @/lake --output @/migrated")
    assert "dates repaired" in run(
        "backfill --source @/search_log --lake @/lake --table @/table --quarantine @/strays"
    )
    assert "rows removed" in run(
        "purge-deleted --table @/table --dump @/search_history --changes @/search_changes"
    )
    assert "files_after=1" in run("compact --table @/table")
    assert "event_date=" in run("superseded --table @/table")


def test_maintenance_commands_support_ingested_and_exported_tables(
    spark, tmp_path, folder, awkward_dir, run
):
    dump, changes = read_tables(spark, awkward_dir, "search_history", "search_changes")
    for name in ("first", "again"):
        shutil.copy(
            f"{awkward_dir}/search_changes.parquet",
            tmp_path / "search_changes" / f"{name}.parquet",
        )
        run(
            "publish --changes @/search_changes --topic text?path=@/topic --progress @/publishing"
        )
        run(
            "ingest --topic text?path=@/topic --events @/events --quarantine @/quarantine --progress @/ingesting"
        )
    run("export-csv --source @/events --lake @/lake")
    events = spark.read.parquet(f"{folder}/events")
    deleted_searches = find_deleted_searches(dump, changes)
    retained_rows = collect_sorted_rows(
        events.join(deleted_searches, list(schemas.SEARCH_KEY), "left_anti"),
        *schemas.EVENT_COLUMNS,
    )

    for table in ("@/events", "@/lake"):
        assert int(
            run(
                f"purge-deleted --table {table} --dump @/search_history --changes @/search_changes"
            ).split()[0]
        )
    assert re.search(
        r"files_before=([2-9]|\d\d+), files_after=1", run("compact --table @/events")
    )
    assert (
        collect_sorted_rows(
            spark.read.parquet(f"{folder}/events"), *schemas.EVENT_COLUMNS
        )
        == retained_rows
    )
    assert run(
        "expire --events @/events --archive @/archive --run-date 2030-01-01"
    ).startswith(f"{len(retained_rows)} ")
    assert "_superseded" in run("superseded --table @/events")


def test_history_and_account_commands(run):
    run(
        "migrate-accounts --source @/accounts --history @/history --account-table @/users"
    )
    run("validate-documents --dump @/search_history --history @/history")
    run("log-searches --responses @/search_responses --history @/history")
    assert (
        int(
            run(
                "remove-history --requests @/delete_requests --history @/history"
            ).split()[0]
        )
        > 0
    )
    assert "accepted" in run(
        "register --signups @/signups --account-table @/users --outcomes @/outcomes --batch-no 1"
    )


def test_user_data_export_and_erasure_commands(tmp_path, run):
    run("validate-documents --dump @/search_history --history @/history --buckets 2")
    run("build-timeline --source @/search_log --timeline @/timeline --buckets 2")
    run(
        "export-user-data --history @/history --timeline @/timeline --account-dump @/accounts --output @/out --user u1"
    )
    (recipient_dir,) = tmp_path.glob("out/recipient=*")
    assert {
        json.loads(line)["userid"]
        for path in recipient_dir.glob("*.json")
        for line in path.open()
    } == {"u1"}

    (tmp_path / "where.json").write_text(
        json.dumps({"search_log": [f"{tmp_path}/search_log", f"{tmp_path}/timeline"]})
    )
    assert "_superseded" in run(
        "erase --locations @/where.json --receipts @/receipts --requests @/erasure_requests"
    )


def test_streaming_and_incremental_commands(tmp_path, awkward_dir, run):
    run(
        "ingest --topic @/topic_messages --events @/events --quarantine @/quarantine --progress @/p0"
    )
    run(
        "follow-events --job hourly --source @/events --output @/out/hourly --progress @/p1"
    )
    run(
        f"enrich --source @/search_log --data {awkward_dir} --output @/out/enriched --progress @/p2"
    )
    run(
        "replicate --dump @/search_history --changes @/search_changes --output @/out/copy --progress @/p3"
    )
    run(
        "match-deliveries --changes @/search_changes --events @/search_log --output @/out/matched --progress @/p4"
    )
    run(
        "track-versions --changes @/search_changes --output @/out/versions --progress @/p5"
    )
    assert (
        int(
            run(
                "replay-quarantine --quarantine @/quarantine --events @/events"
            ).split()[0]
        )
        > 0
    )
    run("refresh-summary --source @/search_log --summary @/out/summary --batch-no 1")
    run("merge-user-snapshots --user-map @/user_map --history @/out/users")
    assert [
        any(output.rglob("*.parquet")) for output in (tmp_path / "out").iterdir()
    ] == [True] * 7


@pytest.mark.parametrize(
    "line, complaint",
    [
        (
            "report --year 2024 --month 13 --lake @ --maps @ --reports @/out",
            "not a month",
        ),
        (
            "report --year 2024 --month 9 --lake @/typo --maps @ --reports @/out",
            "does not exist",
        ),
        ("migrate-lake --lake @/typo --output @/out", "does not exist"),
        ("compact --table @/typo", "does not exist"),
    ],
)
def test_invalid_arguments_fail_before_writing_output(tmp_path, run, line, complaint):
    with pytest.raises((ValueError, FileNotFoundError), match=complaint):
        run(line)
    assert not (tmp_path / "out").exists()


def test_named_queries(spark, folder, awkward_dir, run):
    assert "user_lifecycle: New, retained" in run("list-queries")
    run(f"query --name user_lifecycle --data {awkward_dir} --output @/weeks")
    assert "lapsed" in spark.read.parquet(f"{folder}/weeks").columns
    with pytest.raises(SystemExit, match="unknown query"):
        run(f"query --name nothing --data {awkward_dir}")
