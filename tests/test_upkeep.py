"""Tests for daily partition restore and archival, crash recovery, and end-to-end CLI runs."""

from datetime import date

import pytest

from spendmap import cli
from spendmap.jobs.upkeep import PartitionArchive, PartitionRestorer
from spendmap.session import create_local_df, with_hive_support
from spendmap.sources.files import Files, unique_name
from spendmap.sources.landing import LandingZone
from spendmap.sources.line_files import TEXT
from spendmap.sources.purchase_table import PurchaseTable
from tests import awkward
from tests.support import (
    SimulatedCrash,
    to_multiset,
    create_single_column_df,
    line,
    inject_crash,
)

FEED = [
    ("2017-09-29", "a 2017-09-29"),
    ("2017-09-30", "b 2017-09-30"),
    ("2017-09-30", "b 2017-09-30"),
    ("2017-09-31", "c 2017-09-31"),
    ("2017-10-01", "d 2017-10-01"),
    (None, ""),
]
CRASH_POINTS = [None, "/pending/", "/retired/", "/done/"]


@pytest.fixture
def zone(spark, tmp_path):
    return LandingZone(spark, str(tmp_path / "events"), TEXT)


@pytest.fixture
def feed(spark):
    return create_single_column_df(spark, [text for _, text in FEED])


def run_until_crash(crash_point, job, monkeypatch):
    if crash_point:
        with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
            inject_crash(
                patch, Files, "move", lambda source, target: crash_point in target
            )
            job()


@pytest.mark.parametrize("stop", CRASH_POINTS)
def test_restore_rewrites_only_corrupted_partitions(
    spark, zone, feed, tmp_path, monkeypatch, stop
):
    # Simulate corruption: a missing partition, a line in the wrong partition, and a line stored three times.
    unexpected_rows = [("2017-01-10", FEED[1][1]), FEED[5], FEED[5]]
    zone.replace(
        create_local_df(spark, FEED[2:] + unexpected_rows, "dt string, line string")
    )
    intact_files = zone.files_of(["2017-09-31", "2017-10-01"])
    restorer = PartitionRestorer(zone, str(tmp_path / "changes"))

    run_until_crash(stop, lambda: restorer.restore(feed), monkeypatch)
    changes_df = restorer.restore(feed)
    if stop in (None, "/pending/"):
        expected = [
            (*FEED[0], 0, 1),
            (*FEED[1], 1, 2),
            (*unexpected_rows[0], 1, 0),
            (*FEED[5], 3, 1),
        ]
        assert to_multiset(changes_df) == to_multiset(expected)
    assert to_multiset(zone.read()) == to_multiset(FEED) and to_multiset(
        restorer.quarantine()
    ) == to_multiset(unexpected_rows)
    assert zone.files_of(["2017-09-31", "2017-10-01"]) == intact_files
    assert restorer.restore(feed).isEmpty()


@pytest.mark.parametrize("stop", CRASH_POINTS)
def test_old_partitions_and_late_arriving_lines_are_archived_exactly_once(
    zone, feed, tmp_path, monkeypatch, stop
):
    zone.backfill(feed)
    table = PurchaseTable(zone, f"shop_{unique_name()}")
    table.declare()
    table.attach(zone.days())
    archive = PartitionArchive(table, str(tmp_path / "archive"))
    cutoff = date(2017, 10, 1)

    run_until_crash(stop, lambda: archive.retire_before(cutoff), monkeypatch)
    archive.retire_before(cutoff)
    zone.append(feed.filter("line LIKE 'a%'"), "late")
    assert (archive.retire_before(cutoff), archive.retire_before(cutoff)) == (
        ["2017-09-29"],
        [],
    )
    assert to_multiset(archive.read()) == to_multiset(
        FEED[:3] + FEED[:1]
    ) and to_multiset(zone.read()) == to_multiset(FEED[3:])
    assert table.attached_days() == {"2017-09-31", "2017-10-01", None}


def test_cli_end_to_end_with_default_options(spark, database, tmp_path, capsys):
    def run_cli(*args):
        capsys.readouterr()
        cli.main(list(map(str, args)))
        return capsys.readouterr().out.splitlines()

    inbox_dir = tmp_path / "inbox"
    events_dir = tmp_path / "events"
    database_name = f"shop_{unique_name()}"
    inbox_dir.mkdir()
    (inbox_dir / "first.txt").write_text(
        f"{line(price=2.5)}\n{line(category='toys')}\n"
    )
    dimension_rows = {
        "networks": [("1.0.0.0/24", 7, None, None, 0, 0)],
        "countries": [(7, "en", None, None, None, "Alba")],
    }
    tables_dir = awkward.write_tables(tmp_path, dimension_rows)
    warehouse_args = [
        "--database",
        database_name,
        "--warehouse",
        tmp_path / "warehouse",
    ]

    run_cli("land", events_dir, "--inbox", inbox_dir, "--once")
    assert run_cli("attach", events_dir, "--database", database_name) == [
        "2017-10-02 added 2"
    ]
    run_cli(
        "publish",
        events_dir,
        "--inbox",
        inbox_dir,
        "--tables",
        tables_dir,
        *warehouse_args,
        "--url",
        database.url,
    )
    assert database.read("top_countries").collect() == [("Alba", 3.5)]

    (inbox_dir / "lost.txt").write_text(f"{line(price=4)}\n")
    assert run_cli("reconcile", events_dir, inbox_dir) == ["2017-10-02 3 2 1 0"]
    assert run_cli(
        "restore", events_dir, inbox_dir, "--changes", tmp_path / "changes"
    ) == ["2017-10-02 1"]

    for table, row in (
        ("networks", "1.0.0.0/8,9,,,0,0"),
        ("countries", "9,en,EU,Europe,BO,Bora"),
    ):
        (tmp_path / f"{table}.csv").write_text(f"header\n{row}\n")
        run_cli("load", table, tmp_path / f"{table}.csv", *warehouse_args)
    run_cli("ranges", *warehouse_args)
    run_cli("store", "top_countries", *warehouse_args)
    run_cli("export", "top_countries", *warehouse_args, "--url", database.url)
    assert to_multiset(database.read("top_countries")) == to_multiset(
        [("Alba", 3.5), ("Bora", 7.5)]
    )

    run_cli("functions", *warehouse_args)
    geo_lookup_query = f"SELECT DISTINCT {database_name}.ipToGeo(client_ip) FROM {database_name}.purchases"
    assert with_hive_support(spark).sql(geo_lookup_query).collect() == [(9,)]
    archive_args = [
        "--database",
        database_name,
        "--before",
        "2017-10-03",
        "--to",
        tmp_path / "archive",
    ]
    assert run_cli("archive", events_dir, *archive_args) == ["2017-10-02"]
