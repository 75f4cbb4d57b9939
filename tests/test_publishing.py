"""Tests for publishing reports to a database through the Python API and the CLI."""

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from spendmap import cli, schemas
from spendmap.jobs.warehouse import Warehouse, publish_feed
from spendmap.plans.sql import build_job_sql
from spendmap.session import create_local_df, using_settings
from spendmap.sources import delimited, jdbc
from spendmap.sources.files import unique_name
from spendmap.sources.landing import LandingZone
from spendmap.sources.line_files import TEXT
from spendmap.streaming.feeds import read_text_stream
from tests.awkward import COUNTRY_HEADER, NETWORK_HEADER
from tests.support import (
    SimulatedCrash,
    to_multiset,
    create_single_column_df,
    create_countries_df,
    connect_duckdb,
    line,
    create_networks_df,
    inject_crash,
)

REPORT_ROWS = {
    "top10categories": ("office", 2),
    "top10products": ("office", "pen", 2),
    "top10countries": ("Alba", 1.0),
}


@pytest.fixture(scope="module")
def files(spark, tmp_path_factory):
    """Land one valid line and one with an invalid price, and write both raw dimension files."""
    base_dir = tmp_path_factory.mktemp("published")
    zone = LandingZone(spark, str(base_dir / "events"))
    zone.backfill(create_single_column_df(spark, [line(), line(price="free")]))
    (base_dir / "blocks.csv").write_text(f"{NETWORK_HEADER}\n1.0.0.0/24,1,,,0,0\n")
    (base_dir / "locations.csv").write_text(
        f"{COUNTRY_HEADER}\n1,en,EU,Europe,AL,Alba\n"
    )
    return zone.pattern(), str(base_dir / "blocks.csv"), str(base_dir / "locations.csv")


def test_export_requires_target_table_and_appends_rows(spark, database, tmp_path):
    rows = [(None, 0), ("", 1), (' "x", ', 2)]
    schema = schemas.CATEGORY_REPORT
    report_dir = str(tmp_path / "report")
    delimited.write_folder(create_local_df(spark, rows, schema), report_dir)
    with pytest.raises((PySparkException, Py4JJavaError), match="does not exist"):
        database.export_folder(report_dir, schema, "categories")
    for _ in range(2):
        database.create_table("categories", schema)
        database.export_folder(report_dir, schema, "categories")
    assert to_multiset(database.read("categories")) == to_multiset(rows * 2)


def test_append_does_not_duplicate_rows_on_task_retry(spark, database, monkeypatch):
    existing_df = create_local_df(
        spark, [(1, "bath", "checked")], "CNT int, CATEGORY string, NOTE string"
    )
    writer = existing_df.write.option("createTableColumnTypes", "CATEGORY VARCHAR(20)")
    writer.jdbc(database.url, "categories")
    original_write = jdbc.Database._write
    copies = iter([2, 1])

    def write_with_task_retry(self, rows, table, mode, writers):
        original_write(
            self, rows.union(rows) if next(copies) == 2 else rows, table, mode, writers
        )

    monkeypatch.setattr(jdbc.Database, "_write", write_with_task_retry)
    database.append(
        create_local_df(spark, [(None, 2)], schemas.CATEGORY_REPORT), "categories"
    )
    assert to_multiset(database.read("categories")) == to_multiset(
        [(1, "bath", "checked"), (2, None, None)]
    )


def test_database_loads_config_and_hides_password_in_repr(spark, monkeypatch):
    # Dummy URL and credentials; no connection is opened.
    monkeypatch.setenv(jdbc.PASSWORD_VARIABLE, "made-up")
    with using_settings(
        spark, {jdbc.URL_SETTING: "jdbc:none:shop", jdbc.USER_SETTING: "tester"}
    ):
        configured_db = jdbc.Database.configured(spark)
    assert configured_db.url == "jdbc:none:shop"
    assert configured_db.properties == {"user": "tester", "password": "made-up"}
    assert "made-up" not in repr(configured_db)


def test_publish_pipeline_can_be_rerun_after_crash(
    spark, database, tmp_path, monkeypatch
):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    zone = LandingZone(spark, str(tmp_path / "events"), TEXT)
    warehouse = Warehouse(spark, f"shop_{unique_name()}", str(tmp_path / "warehouse"))
    networks_df = create_networks_df(spark, [("1.0.0.0/24", 1)])
    countries_df = create_countries_df(spark, {1: "Alba"})

    def publish():
        feed_df = read_text_stream(spark, str(inbox))
        tables = publish_feed(
            feed_df, zone, networks_df, countries_df, warehouse, database
        )
        return {name: table.collect() for name, table in tables.items()}

    (inbox / "1.txt").write_text(line() + "\n")
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        inject_crash(patch, Warehouse, "export", lambda name, _: name == "top_products")
        publish()
    (inbox / "2.txt").write_text("pen,2.5,undated,office,1.0.0.9\n")
    assert publish() == {
        "top_categories": [("office", 2)],
        "top_products": [("office", "pen", 2, 1)],
        "top_countries": [("Alba", 3.5)],
    }


def test_cli_builds_report_from_generated_lines(files, database, tmp_path):
    inbox, root, checkpoint = (
        str(tmp_path / name) for name in ("inbox", "events", "progress")
    )
    date_args = ["--start", "2017-10-01", "--end", "2017-10-03"]
    cli.main(["generate", "500", inbox, "--blocks", files[1], *date_args])
    cli.main(["land", root, "--inbox", inbox, "--progress", checkpoint, "--once"])
    cli.main(["compact", root])
    cli.main(
        ["report", "Top10Categories", f"{root}/2017/10/*/*", "--url", database.url]
    )
    assert LandingZone(database.spark, root).read().count() == 500
    assert database.read("top10categories").count() == 10


def test_cli_publishes_backfilled_and_new_lines(sample_dir, database, tmp_path):
    for dir_name, text in (("old", line(after=-86_400)), ("inbox", line())):
        (tmp_path / dir_name).mkdir()
        (tmp_path / dir_name / "lines.txt").write_text(text + "\n")
    zone_args = [f"{tmp_path}/events", "--format", "text"]
    source_args = ["--inbox", f"{tmp_path}/inbox", "--tables", sample_dir]
    catalog_args = [
        "--database",
        f"shop_{unique_name()}",
        "--warehouse",
        f"{tmp_path}/warehouse",
    ]
    cli.main(["backfill", *zone_args, f"{tmp_path}/old"])
    cli.main(
        ["publish", *zone_args, *source_args, *catalog_args, "--url", database.url]
    )
    assert database.read("top_categories").collect() == [("office", 2)]


def test_cli_runs_streaming_job(sample, tmp_path, capsys):
    sample.purchase_lines.write.parquet(f"{tmp_path}/inbox")
    options = ["--inbox", f"{tmp_path}/inbox", "--tables", sample.folder, "--once"]
    cli.main(["stream", "top-countries", f"{tmp_path}/job", *options])
    expected = (
        connect_duckdb(sample.folder)
        .execute(build_job_sql("stream_top_countries"))
        .fetchall()
    )
    stdout = capsys.readouterr().out
    assert all(f"{value}|" in stdout for _, _, value in expected)


def test_cli_lists_and_runs_builtin_jobs(spark, sample_dir, tmp_path, capsys):
    cli.main(["jobs"])
    assert "count_by_category" in capsys.readouterr().out
    cli.main(["run", "best_sellers", sample_dir, "--output", str(tmp_path / "result")])
    assert spark.read.parquet(str(tmp_path / "result")).count() == 10


def test_failed_replace_keeps_existing_rows_and_drops_staging_table(
    spark, database, monkeypatch
):
    def create_report_df(*rows):
        return create_local_df(spark, rows, schemas.CATEGORY_REPORT)

    database.replace(create_report_df(("old", 1)), "categories")
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        inject_crash(patch, jdbc.Database, "_write", after=True)
        database.replace(create_report_df(("new", 1)), "categories")
    database._execute('ALTER TABLE categories ADD CHECK ("cnt" > 0)')
    with pytest.raises(Py4JJavaError):
        database.replace(create_report_df(("new", 1), ("refused", 0)), "categories")
    assert database.read("categories").collect() == [("old", 1)]
    tables_df = database.read(
        "(SELECT tablename FROM sys.systables WHERE tabletype = 'T') t"
    )
    assert tables_df.collect() == [("CATEGORIES",)]
