"""Tests for the state of stored tables after reruns, partial updates and interrupted writes."""

from datetime import date

import pytest

from spendmap.jobs import daily_tables
from spendmap.jobs.block_history import BlockHistory
from spendmap.jobs.warehouse import Warehouse
from spendmap.operators import blocks, geolocation
from spendmap.session import create_local_df, using_settings
from spendmap.sources import dimension_files, ledger
from spendmap.sources.day_table import DayPartitionedTable
from spendmap.sources.files import Files, unique_name
from spendmap.sources.inputs import Inputs
from tests.awkward import COUNTRY_HEADER, EDGE_CASE_TEXTS
from tests.support import (
    SimulatedCrash,
    to_multiset,
    create_countries_df,
    create_networks_df,
    purchase,
    create_purchases_df,
    inject_crash,
)

SECONDS_PER_DAY = 86_400


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, f"shop_{unique_name()}", str(tmp_path))


def list_data_files(directory):
    return sorted(directory.glob("part-*"))


def test_report_table_round_trips_edge_case_strings(spark, warehouse):
    texts = [None, *EDGE_CASE_TEXTS, "two\nlines", "a\r\nb", "ends with \\", '"quoted"']
    rows = [(text, text, i) for i, text in enumerate(texts)]
    report_df = create_local_df(
        spark, rows, "category string, product string, cnt bigint"
    )
    assert to_multiset(warehouse.rebuild("report", report_df)) == to_multiset(rows)


def test_report_table_is_plain_text_and_overwritten_on_rerun(
    spark, warehouse, tmp_path
):
    for rows in ([("toys", 1), ("bath", 2)], [("pens", 3)]):
        warehouse.rebuild(
            "report", create_local_df(spark, rows, "category string, cnt bigint")
        )
    assert spark.table(warehouse.table("report")).collect() == [("pens", 3)]
    assert (
        "".join(file.read_text() for file in list_data_files(tmp_path / "report"))
        == "pens,3\n"
    )


def test_unmanaged_files_are_not_overwritten_or_deleted(spark, warehouse, tmp_path):
    (tmp_path / "report").mkdir()
    (tmp_path / "report/notes.txt").write_text("keep")
    with pytest.raises(FileExistsError, match="notes.txt"):
        warehouse.rebuild("report", spark.range(1))
    Files(spark, str(tmp_path)).discard_if_own(str(tmp_path / "report"))
    assert (tmp_path / "report/notes.txt").read_text() == "keep"


def test_dimension_load_appends_to_existing_rows(warehouse, tmp_path):
    csv_path = tmp_path / "locations.csv"
    csv_path.write_text(
        f'\ufeff{COUNTRY_HEADER}\r\n7,en,NA,,,"Isles, ""Free"""\r\n', encoding="utf-8"
    )
    warehouse.load_countries(str(csv_path))
    countries_df = warehouse.load_countries(str(csv_path))
    assert countries_df.collect() == [(7, "en", "NA", None, None, 'Isles, "Free"')] * 2


def test_header_is_skipped_in_file_with_multiple_splits(spark, tmp_path):
    csv_path = tmp_path / "locations.csv"
    csv_path.write_text(
        "\n".join([COUNTRY_HEADER, *[f"{i},en,EU,Europe,X,Land" for i in range(300)]])
    )
    with using_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        ids = [
            row.geoname_id
            for row in dimension_files.read_countries(spark, str(csv_path)).collect()
        ]
    assert sorted(ids) == list(range(300))


def test_range_table_is_sorted_within_each_file(sample, warehouse, tmp_path):
    warehouse.rebuild_ip_ranges(sample.networks.repartition(3))
    files = list_data_files(tmp_path / "ip_ranges")
    assert len(files) == 3
    for file in files:
        bounds = [
            list(map(int, line.split(",")[3:5]))
            for line in file.read_text().splitlines()
        ]
        assert bounds == sorted(bounds)


def test_range_file_is_globally_sorted_across_part_files(
    spark, sample, tmp_path, many_partitions
):
    output_dir = tmp_path / "ranges"
    dimension_files.write_range_file(blocks.ip_ranges(sample.networks), str(output_dir))
    parts = [file.read_text().splitlines() for file in list_data_files(output_dir)]
    assert len(parts) > 1
    assert {part[0] for part in parts} == {
        "network,low,high,low_num,high_num,geoname_id"
    }
    written_rows = [
        tuple(map(int, line.split(",")[3:])) for part in parts for line in part[1:]
    ]
    assert written_rows == sorted(written_rows)
    with using_settings(spark, {"spark.sql.files.maxPartitionBytes": "1500"}):
        loaded_rows = dimension_files.read_range_file(
            spark, str(output_dir), numbered=True
        ).collect()
    assert sorted(loaded_rows) == [
        (pos, *fields) for pos, fields in enumerate(written_rows, 1)
    ]


def test_read_range_file_trims_fields_and_raises_on_missing_file(spark, tmp_path):
    csv_path = tmp_path / "ranges.csv"
    with pytest.raises(FileNotFoundError, match="no range file"):
        dimension_files.read_range_file(spark, str(csv_path))
    csv_path.write_text(
        "network,low,high,low_num,high_num,geoname_id\n0.0.0.4/30,a,b, 4 , 7 , 9 \n"
    )
    assert dimension_files.read_range_file(spark, str(csv_path)).collect() == [
        (4, 7, 9)
    ]


def test_each_distinct_dt_value_gets_its_own_partition(spark, tmp_path):
    days = ["2017-10-01", "01", "", None, "_", "__HIVE_DEFAULT_PARTITION__", "a/b=c"]
    table = DayPartitionedTable(spark, str(tmp_path / "table"), "dt string, n int")
    table.replace_days(create_local_df(spark, [(day, 1) for day in days], table.schema))
    table.replace_days(create_local_df(spark, [("", 2)], table.schema))
    assert to_multiset(table.read()) == to_multiset(
        (day, 2 if day == "" else 1) for day in days
    )
    assert to_multiset(table.read([None, "01"])) == to_multiset([(None, 1), ("01", 1)])


def test_refreshing_one_day_does_not_rewrite_other_partitions(spark, tmp_path):
    geo_id_locator = geolocation.build_geo_id_locator(
        create_networks_df(spark, [("1.0.0.0/24", 1)])
    )
    countries_df = create_countries_df(spark, {1: "Alba"})
    output_dir = tmp_path / "report"

    def refresh(price, days=None):
        purchases_df = create_purchases_df(
            spark, [purchase(price=price), purchase(price=price, after=SECONDS_PER_DAY)]
        )
        return daily_tables.refresh_daily_top_countries(
            purchases_df, geo_id_locator, countries_df, str(output_dir), days
        )

    refresh(1.0)
    original_files = list_data_files(output_dir / "dt=2017-10-02")
    report_df = refresh(5.0, ["2017-10-03"]).select("dt", "spend")
    assert dict(report_df.collect()) == {"2017-10-02": 1.0, "2017-10-03": 5.0}
    assert list_data_files(output_dir / "dt=2017-10-02") == original_files


def test_batch_merge_is_idempotent_and_rewrites_only_affected_partitions(
    spark, tmp_path
):
    totals = daily_tables.DailyProductTotals(spark, str(tmp_path))
    totals.add(
        "history",
        create_purchases_df(
            spark, [purchase(product=None), purchase(after=SECONDS_PER_DAY)]
        ),
    )
    original_files = list_data_files(tmp_path / "totals/dt=2017-10-03")
    for _ in range(2):
        totals.add(
            "late",
            create_purchases_df(spark, [purchase(product=None), purchase(price=None)]),
        )
    assert to_multiset(totals.result().drop("category")) == to_multiset(
        [
            ("2017-10-02", None, 2, 2.0),
            ("2017-10-02", "pen", 1, None),
            ("2017-10-03", "pen", 1, 1.0),
        ]
    )
    assert list_data_files(tmp_path / "totals/dt=2017-10-03") == original_files


@pytest.mark.parametrize("days_were_replaced", [False, True])
def test_interrupted_merge_is_applied_exactly_once(
    spark, tmp_path, monkeypatch, days_were_replaced
):
    totals = daily_tables.DailyProductTotals(spark, str(tmp_path))
    batch = [purchase()]
    totals.add("history", create_purchases_df(spark, batch))
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        inject_crash(
            patch, DayPartitionedTable, "replace_days", after=days_were_replaced
        )
        totals.add("late", create_purchases_df(spark, batch))
    for batch_name in ("meanwhile", "late"):
        totals.add(batch_name, create_purchases_df(spark, batch))
    assert totals.result().select("cnt", "spend").collect() == [(3, 3.0)]


def test_transactional_store_hides_uncommitted_steps_and_prunes_only_own_snapshots(
    spark, tmp_path, monkeypatch
):
    def commit(store, step):
        store.commit(
            step, log=spark.range(step, step + 1), snapshot=spark.range(step, step + 1)
        )

    monkeypatch.setattr(ledger, "SNAPSHOTS_KEPT", 1)
    commit(ledger.TransactionalStore(spark, str(tmp_path)), 0)
    store = ledger.TransactionalStore(spark, str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        inject_crash(patch, Files, "write_note")
        commit(store, 1)
    assert (
        store.log("id bigint").collect()
        == store.snapshot("id bigint").collect()
        == [(0,)]
    )
    commit(store, 1)
    assert store.snapshot("id bigint").collect() == [(1,)]
    commit(store, 2)
    assert sorted(store.log("id bigint").collect()) == [(0,), (1,), (2,)]
    retained_snapshots_df = spark.read.parquet(*map(str, tmp_path.glob("snapshots/*")))
    assert sorted(retained_snapshots_df.collect()) == [(0,), (2,)]


def test_block_history_resumes_after_crash_and_is_idempotent(
    spark, awkward_dir, tmp_path, monkeypatch
):
    releases = Inputs(spark, awkward_dir).network_releases
    baseline_history, interrupted_history = (
        BlockHistory(spark, str(tmp_path / name)) for name in "ab"
    )
    baseline_history.catch_up(releases)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        inject_crash(
            patch, Files, "write_note", lambda path, _: path.endswith("20171004")
        )
        interrupted_history.catch_up(releases)
    for _ in range(2):
        interrupted_history.catch_up(releases)
    assert to_multiset(interrupted_history.read()) == to_multiset(
        baseline_history.read()
    )
    with pytest.raises(ValueError, match="older than the last"):
        interrupted_history.merge(create_networks_df(spark, []), date(2017, 10, 3))


@pytest.mark.parametrize("days", [["2017-10-02"], None])
def test_refresh_removes_stale_rows_for_day_with_no_matching_countries(
    spark, tmp_path, days
):
    purchases_df = create_purchases_df(
        spark, [purchase(), purchase("2.0.0.5", after=SECONDS_PER_DAY)]
    )

    def refresh(networks, days):
        geo_id_locator = geolocation.build_geo_id_locator(
            create_networks_df(spark, [(cidr, 1) for cidr in networks])
        )
        countries_df = create_countries_df(spark, {1: "Alba"})
        output_dir = str(tmp_path / "daily")
        report_df = daily_tables.refresh_daily_top_countries(
            purchases_df, geo_id_locator, countries_df, output_dir, days
        )
        return sorted(row.dt for row in report_df.collect())

    assert refresh(["1.0.0.0/8", "2.0.0.0/8"], None) == ["2017-10-02", "2017-10-03"]
    assert refresh(["2.0.0.0/8"], days) == ["2017-10-03"]


def test_report_preserves_bom_in_first_field(spark, warehouse):
    rows = [("\ufefftoys", 2), ("toys", 1)]
    report_df = create_local_df(spark, rows, "category string, cnt bigint").coalesce(1)
    assert to_multiset(warehouse.rebuild("top_categories", report_df)) == to_multiset(
        rows
    )


def test_dimension_file_lines_are_split_only_on_line_feed(spark, tmp_path):
    csv_path = tmp_path / "locations.csv"
    csv_path.write_bytes(
        b'header\r\n1,en,EU,Europe,AL,Al\rba\r\n2,en,EU,Europe,BO,"Bo\rra"\nheader\n'
    )
    countries_df = dimension_files.read_countries(spark, str(csv_path)).select(
        "geoname_id", "country_name"
    )
    assert to_multiset(countries_df) == to_multiset([(1, "Al\rba"), (2, "Bo\rra")])


def test_dimension_file_leading_bom_is_treated_as_part_of_header(spark, tmp_path):
    blocks_file = tmp_path / "blocks.csv"
    locations_file = tmp_path / "locations.csv"
    blocks_file.write_text("header\n1.0.0.0/24,id,,,0,0\n")
    locations_file.write_text(
        "\ufeffid,,,,,name\nid,,,,,name\n\ufeffid,,,,,name\n", "utf-8"
    )
    named_networks_df = dimension_files.read_named_networks(
        spark, str(blocks_file), str(locations_file)
    )
    assert named_networks_df.collect() == [("1.0.0.0/24", "name")]


def test_transactional_store_finds_latest_step_across_subdirectories(spark, tmp_path):
    store = ledger.TransactionalStore(spark, str(tmp_path))
    for step in (999, 2000, 10_000):
        store.commit(step)
        assert store.last_step() == step
