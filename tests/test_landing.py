"""Test the landing zone and its external purchase table, including crash recovery."""

import os
import subprocess
import sys
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from spendmap.operators import quality
from spendmap.plans import landing as jobs
from spendmap.plans.sql import build_job_sql
from spendmap.session import with_hive_support
from spendmap.sources.files import Files, unique_name
from spendmap.sources.landing import LandingZone
from spendmap.sources.line_files import (
    FORMATS,
    TEXT,
    SequenceFiles,
    TextFiles,
    read_pattern,
)
from spendmap.sources.purchase_table import PurchaseTable
from spendmap.streaming.feeds import read_text_stream
from tests import awkward
from tests.support import (
    NOON,
    SimulatedCrash,
    to_multiset,
    create_single_column_df,
    connect_duckdb,
    inject_crash,
)

DATED_LINES = [
    ("2017-10-01", " 茶 🌿 ,1,2017-10-01 10:00:00 "),
    ("2017-10-01", "2017-10-01\r"),
    ("2017-09-31", "x,2,2017-09-31"),
    (None, ""),
    (None, "no date"),
]


@pytest.fixture(params=FORMATS)
def zone(request, spark, tmp_path):
    return LandingZone(spark, str(tmp_path / "my events"), FORMATS[request.param])


@pytest.fixture
def text_zone(spark, tmp_path):
    return LandingZone(spark, str(tmp_path / "events"), TEXT)


@pytest.fixture
def lines(spark):
    return create_single_column_df(spark, [text for _, text in DATED_LINES])


def count_files_by_day(zone):
    return {day: len(files) for day, files in zone.files_by_day().items()}


def test_append_preserves_lines_partitions_by_day_and_is_idempotent(
    zone, lines, tmp_path
):
    zone.append(lines, "first")
    zone.append(lines, "first")
    assert to_multiset(zone.read()) == to_multiset(DATED_LINES)
    root = tmp_path / "my events"
    partition_dirs = {
        str(file.parent.relative_to(root)) for file in root.rglob("events-*")
    }
    assert partition_dirs == {"2017/10/01", "2017/09/31", "undated"}


def test_append_preserves_byte_order_marks(spark, zone):
    raw_lines = ["\ufeffmarked"] * 5 + ["\ufeff\ufefftwice", "plain", " \ufeff"]
    zone.append(create_single_column_df(spark, raw_lines), "first", lines_per_file=2)
    assert to_multiset(zone.read()) == to_multiset((None, line) for line in raw_lines)


def test_files_roll_at_line_limit_with_duplicate_lines(spark, zone):
    zone.append(
        create_single_column_df(spark, ["2017-10-01"] * 500 + ["2017-10-02"] * 50),
        "first",
        50,
    )
    line_counts = zone.read(with_path=True).groupBy("dt", "path").count().collect()
    assert sum(row["count"] for row in line_counts) == 550
    assert max(row["count"] for row in line_counts) <= 50
    assert count_files_by_day(zone) == {"2017-10-01": 10, "2017-10-02": 1}


def test_file_assignment_is_deterministic_across_task_retries(
    spark, tmp_path, monkeypatch
):
    """After an executor failure, output files may come from different attempts of the same task."""
    attempts, original_write = [], SequenceFiles.write

    def write_after_two_attempts(self, assigned_df, folder):
        attempts.extend(
            to_multiset(assigned_df.select("part", "line")) for _ in range(2)
        )
        original_write(self, assigned_df, folder)

    monkeypatch.setattr(SequenceFiles, "write", write_after_two_attempts)
    lines_df = create_single_column_df(spark, [f"2017-10-01 {i}" for i in range(100)])
    random_order_df = lines_df.sortWithinPartitions(
        F.expr("reflect('java.lang.Math', 'random')")
    )
    LandingZone(spark, str(tmp_path / "events")).append(
        random_order_df, "first", lines_per_file=30
    )
    assert attempts[0] == attempts[1] and len({part for part, _ in attempts[0]}) == 4


def test_append_reads_input_only_once(spark, zone, lines):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    zone.append(lines.mapInArrow(count_rows, lines.schema), "first")
    assert rows_read.value == len(DATED_LINES) and set(zone.days()) == {
        day for day, _ in DATED_LINES
    }


def test_backfill_overwrites_only_affected_partitions_and_archives_old_files(
    spark, text_zone, lines, tmp_path
):
    text_zone.backfill(lines)
    text_zone.backfill(create_single_column_df(spark, ["new 2017-10-01"]))
    assert to_multiset(text_zone.read()) == to_multiset(
        [("2017-10-01", "new 2017-10-01"), *DATED_LINES[2:]]
    )
    assert len(list(tmp_path.glob("events_work/retired/*/2017/10/01/events-*"))) == 1


def test_glob_pattern_reads_only_matching_files(spark, lines, tmp_path):
    zone = LandingZone(spark, str(tmp_path / "events"))
    zone.backfill(lines)
    # Add a corrupt file that raises an error if it is read.
    (tmp_path / "events/2017/09/31/broken").write_text("not a SequenceFile")
    assert to_multiset(zone.read("2017/10/*/*")) == to_multiset(DATED_LINES[:2])
    assert zone.read("2016/*/*/*").isEmpty()
    assert (
        next(tmp_path.glob("events/2017/10/01/events-*"))
        .read_bytes()
        .startswith(b"SEQ")
    )


def test_read_pattern_ignores_sequence_file_keys(spark, tmp_path):
    for name, key in (("numbers", 2**40), ("texts", "key")):
        pair_rdd = spark.sparkContext.parallelize(
            [(key, f"a long line of {name}"), (key, "short")], 1
        )
        pair_rdd.saveAsSequenceFile(str(tmp_path / name))
    actual = sorted(
        row.line for row in read_pattern(spark, f"{tmp_path}/*/*").collect()
    )
    assert actual == [
        "a long line of numbers",
        "a long line of texts",
        "short",
        "short",
    ]


@pytest.mark.parametrize("stop_at", ["/pending/", "/2017/10/01/", "/done/"])
def test_append_retry_after_crash_writes_exactly_once(
    text_zone, lines, monkeypatch, stop_at
):
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        inject_crash(patch, Files, "move", lambda source, target: stop_at in target)
        text_zone.append(lines, "first")
    text_zone.append(lines, "first")
    assert to_multiset(text_zone.read()) == to_multiset(DATED_LINES)


def test_compaction_preserves_lines_and_is_idempotent(zone, lines):
    for batch_id in "abc":
        zone.append(lines, batch_id)
    zone.compact()
    compacted_files = zone.files_by_day()
    assert set(count_files_by_day(zone).values()) == {1}
    assert to_multiset(zone.read()) == to_multiset(DATED_LINES * 3)
    zone.compact()
    assert zone.files_by_day() == compacted_files


def test_compaction_uses_target_file_size(spark, text_zone):
    text_zone.append(
        create_single_column_df(spark, [f"2017-10-01 {i:08d}" for i in range(300)]),
        "first",
        20,
    )
    text_zone.compact(target_bytes=2000)
    assert count_files_by_day(text_zone) == {"2017-10-01": 3}


@pytest.mark.parametrize(
    "stop_at", ["/pending/", "/retired/", "/events/2017/10/01/", "/done/"]
)
def test_compaction_recovers_from_crash_without_loss_or_duplicates(
    text_zone, lines, monkeypatch, stop_at
):
    for batch_id in "ab":
        text_zone.append(lines, batch_id)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        inject_crash(patch, Files, "move", lambda source, target: stop_at in target)
        text_zone.compact()
    text_zone.append(lines, "meanwhile")
    text_zone.compact()
    assert to_multiset(text_zone.read()) == to_multiset(DATED_LINES * 3)


def test_compaction_aborts_if_output_is_missing_lines(text_zone, lines, monkeypatch):
    for batch_id in "ab":
        text_zone.append(lines, batch_id)
    files_before = text_zone.files_by_day()
    original_write = TextFiles.write
    monkeypatch.setattr(
        TextFiles,
        "write",
        lambda self, df, folder: original_write(self, df.filter("line != ''"), folder),
    )
    with pytest.raises(RuntimeError, match="Compaction wrote"):
        text_zone.compact()
    assert text_zone.files_by_day() == files_before


def test_file_rolling_and_compaction_jobs_preserve_line_counts(spark, awkward_dir):
    line_counts, char_counts = Counter(), Counter()
    for day, text in (
        connect_duckdb(awkward_dir)
        .execute(build_job_sql("land_purchase_stream"))
        .fetchall()
    ):
        line_counts[day] += 1
        char_counts[day] += len(text)

    rolled_rows = jobs.stream_roll_files(spark, awkward_dir).collect()
    assert {row.dt: row.cnt for row in rolled_rows} == line_counts

    compacted_df = jobs.compact_landed_files(spark, awkward_dir)
    expected = [(day, line_counts[day], char_counts[day], 1) for day in line_counts]
    assert to_multiset(compacted_df.drop("files_before")) == to_multiset(expected)
    assert max(row.files_before for row in compacted_df.collect()) == 4


def test_stream_rolls_files_at_ten_thousand_lines(spark, tmp_path):
    feed_rows = [(i, NOON, "2017-10-01") for i in range(45_000)]
    data_dir = awkward.write_tables(tmp_path, {"purchase_lines": feed_rows})
    assert jobs.stream_roll_files(spark, data_dir).collect() == [
        ("2017-10-01", 45_000, 6, 10_000)
    ]


def test_text_stream_limits_files_per_micro_batch(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    for i in range(7):
        (tmp_path / "inbox" / f"{i}.txt").write_text("one\ntwo\n")
    batch_sizes = []
    writer = read_text_stream(
        spark, str(tmp_path / "inbox"), files_per_batch=3
    ).writeStream
    writer = writer.foreachBatch(
        lambda batch_df, _: batch_sizes.append(batch_df.count())
    )
    writer.trigger(availableNow=True).start().awaitTermination()
    assert batch_sizes == [6, 6, 2]


def test_reconciliation_detects_missing_duplicate_and_misplaced_lines(
    text_zone, lines, tmp_path
):
    text_zone.backfill(lines.filter("line NOT IN ('no date', 'x,2,2017-09-31')"))
    # Inject a duplicate empty line and a dated line in the wrong partition.
    (tmp_path / "events/undated/stray.txt").write_text("\nx,2,2017-09-31\n")
    assert to_multiset(
        quality.reconcile_landing(lines, text_zone.read())
    ) == to_multiset(
        [("2017-10-01", 2, 2, 0, 0), ("2017-09-31", 1, 0, 1, 0), (None, 2, 3, 1, 2)]
    )


def test_purchase_table_reads_attached_partitions_and_keeps_files_on_drop(
    spark, text_zone, lines
):
    text_zone.backfill(lines)
    files_before = text_zone.files_by_day()
    table = PurchaseTable(text_zone, f"shop_{unique_name()}")
    for _ in range(2):
        table.declare()
        table.attach(["2017-09-31", "2017-10-07", None])
    assert table.attached_days() == {"2017-09-31", "2017-10-07", None}
    result_df = spark.sql(f"SELECT product, price, dt FROM {table.name}")
    assert to_multiset(result_df) == to_multiset(
        [("x", 2.0, "2017-09-31"), ("", None, None), ("no date", None, None)]
    )
    table.drop()
    assert not spark.catalog.tableExists(table.name)
    assert text_zone.files_by_day() == files_before


def test_date_filter_prunes_partitions(text_zone, lines):
    text_zone.backfill(lines)
    table = PurchaseTable(text_zone, f"shop_{unique_name()}")
    table.declare()
    table.attach(text_zone.files_by_day())
    # Add a corrupt file that raises an error if it is read.
    Path(text_zone.folder(None).removeprefix("file:"), "broken.gz").write_text(
        "not compressed"
    )
    assert len(table.read().filter("dt = '2017-10-01'").collect()) == 2


def test_attach_new_days_adds_partitions_once_and_rejects_invalid_dates(
    text_zone, lines
):
    text_zone.backfill(lines)
    table = PurchaseTable(text_zone, f"shop_{unique_name()}")
    table.declare()
    rejected = ("2017-09-31", "rejected", 0)
    assert to_multiset(table.attach_new_days()) == to_multiset(
        [("2017-10-01", "added", 2), rejected]
    )
    text_zone.append(lines, "late")
    assert to_multiset(table.attach_new_days()) == to_multiset(
        [("2017-10-01", "known", 4), rejected]
    )


def test_attach_command_supports_sequence_files_by_default(spark, lines, tmp_path):
    """Run the command in a subprocess so that it creates its own SparkSession."""
    zone = LandingZone(spark, str(tmp_path / "events"))
    zone.backfill(lines)
    env = os.environ | {"PYTHONPATH": str(Path(__file__).parents[1])}
    command = [
        sys.executable,
        "-m",
        "spendmap",
        "attach",
        zone.root,
        "--database",
        "shop",
    ]
    result = subprocess.run(
        command, cwd=tmp_path, env=env, capture_output=True, timeout=300
    )
    assert result.stdout.decode().splitlines() == [
        "2017-09-31 rejected 0",
        "2017-10-01 added 2",
    ]


def test_sequence_file_table_reads_new_files_without_refresh(spark, tmp_path):
    hive_session = with_hive_support(spark)
    assert (
        SparkSession.builder.getOrCreate().conf.get("spark.sql.catalogImplementation")
        != "hive"
    )
    zone = LandingZone(hive_session, str(tmp_path / "events"))
    zone.append(create_single_column_df(hive_session, ["\\N", "a\x01b,2"]), "first")
    table = PurchaseTable(zone, f"shop_{unique_name()}")
    table.declare()
    table.attach(zone.days())
    zone.append(create_single_column_df(hive_session, ["late"]), "second")
    result_df = hive_session.sql(f"SELECT product, price, dt FROM {table.name}")
    assert to_multiset(result_df) == to_multiset(
        [("\\N", None, None), ("a\x01b", 2.0, None), ("late", None, None)]
    )


def test_sequence_file_table_requires_hive_support(spark, tmp_path):
    with pytest.raises(RuntimeError, match="Hive support"):
        PurchaseTable(LandingZone(spark, str(tmp_path / "events")), "shop").declare()
