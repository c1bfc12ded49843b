"""Test job outputs, idempotency and recovery from interruption. All rows are synthetic."""

import json
import math
import re
from collections import Counter, defaultdict
from datetime import datetime
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct

from tallyframe import cli
from tallyframe.jobs import accounts, daily_summary, kiosk_exports
from tallyframe.jobs.app_events import app_log_flatten
from tallyframe.jobs.chart_tables import chart_tables_publish
from tallyframe.jobs.clean_rides import rides_clean_publish
from tallyframe.jobs.consistency import consistency_audit
from tallyframe.jobs.exports import (
    SORTED_EXPORT_SQL,
    reviews_export_round_trip,
    sorted_export,
)
from tallyframe.jobs.poll_forms import pivot_answers_strict
from tallyframe.jobs.publishing import ReconciliationError, reconcile_row_counts
from tallyframe.jobs.review_files import read_review_files
from tallyframe.jobs.rider_overview import rider_overview_publish
from tallyframe.jobs.usage_map import usage_map_publish
from tallyframe.operators.reshaping import DuplicateCellError
from tallyframe.plans import sizing
from tallyframe.sources.folders import Folder
from tallyframe.sources.output import Output
from tallyframe.sources.store import Store
from tallyframe.sources.tables import SchemaError, read_table
from tests.odd_tables import generate_edge_case_rows, write_tables
from tests.payloads import reference_flatten
from tests.support import (
    assert_rows_equal,
    capture_executed_dataframes,
    get_physical_plan,
    collect_rows,
    run_sql,
    settings,
    interrupt_before_commit,
    table,
)

KIOSK_FILE = """ticket;started;station;minutes;fare;remark
K1;31.01.2024 18:05;S1;14;102,00;"late; fee waived"

K2;01.02.2024 09:00;nowhere;;;
K3;31.02.2024 09:00;S1;5;1,00;
K1;31.01.2024 18:05;S1;15;50,00;corrected
"""


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "published")


@pytest.fixture
def kiosk_files(tmp_path):
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "monday.csv").write_text(KIOSK_FILE)
    return str(tmp_path / "inbox")


def counts(target):
    return target.read("counts").first().asDict()


def test_export_ingest_is_idempotent(spark, odd_dir, kiosk_files, output):
    for _ in range(2):
        lines = kiosk_exports.export_ingest(spark, odd_dir, output, kiosk_files)
    target = Output(spark, output)
    assert_rows_equal(
        lines.select("line_id", "ticket"), [(2, "K1"), (4, "K2"), (5, None), (6, "K1")]
    )
    assert counts(target) == {"read": 6, "kept": 3, "rejected": 1, "skipped": 2}
    bad_line = KIOSK_FILE.splitlines()[4]
    assert_rows_equal(
        target.read("quarantine"), [(5, "monday.csv", bad_line, "started is not valid")]
    )
    partition_dirs = sorted(
        path.name for path in Path(output, "rentals").iterdir() if path.is_dir()
    )
    assert partition_dirs == ["start_month=2024-01-01", "start_month=2024-02-01"]


def test_city_report_writes_csv_and_reconciles_line_counts(
    spark, odd_dir, kiosk_files, output
):
    report = kiosk_exports.export_city_report(spark, odd_dir, output, kiosk_files)
    target = Output(spark, output)
    assert_rows_equal(report.select("priced", "median_fare"), [(1, 50.0), (0, None)])
    expected_counts = dict(
        skipped=2, invalid=1, superseded=1, without_station=1, with_station=1
    )
    assert counts(target) == {"read": 6, **expected_counts}
    (csv_path,) = Path(output, "report").glob("*.csv")
    assert csv_path.read_text().splitlines()[0] == ",".join(report.columns)


def test_row_count_mismatch_prevents_publishing(spark, output):
    with pytest.raises(ReconciliationError), Output(spark, output).run() as run:
        reconcile_row_counts(run, 5, kept=run.write("rows", spark.range(4)))
    with pytest.raises(FileNotFoundError):
        Output(spark, output).read("rows")


def read_with_native_readers(spark, location):
    """Read each table directory with Spark's built-in readers and return its rows as a multiset."""
    tables = {}
    for table_dir in Path(location).glob("[!_]*"):
        file_format = next(table_dir.rglob("part-*")).suffix[1:]
        df = spark.read.load(
            str(table_dir),
            file_format,
            header=True,
            multiLine=file_format == "csv",
            escape='"',
        )
        tables[table_dir.name] = Counter(map(repr, collect_rows(df)))
    return tables


@pytest.mark.parametrize(
    "job",
    [
        kiosk_exports.export_ingest,
        kiosk_exports.export_city_report,
        reviews_export_round_trip,
        chart_tables_publish,
        app_log_flatten,
        rides_clean_publish,
        sorted_export,
        pivot_answers_strict,
        rider_overview_publish,
        consistency_audit,
        usage_map_publish,
    ],
)
def test_native_readers_see_only_last_completed_run(
    spark, odd_dir, tmp_path, output, job
):
    subset_dir = write_tables(
        tmp_path, {name: rows[:40] for name, rows in generate_edge_case_rows().items()}
    )
    job(spark, odd_dir, output)
    first_run = read_with_native_readers(spark, output)
    with mock.patch.object(Folder, "move", side_effect=InterruptedError):
        with pytest.raises(InterruptedError):
            job(spark, subset_dir, output)
    assert read_with_native_readers(spark, output) == first_run
    (pending_dir,) = (
        run for run in Path(output).glob("_runs/*/pending") if any(run.iterdir())
    )

    job(spark, subset_dir, output)
    assert (
        read_with_native_readers(spark, output)
        == read_with_native_readers(spark, pending_dir)
        != first_run
    )


def test_ride_cleaning_reconciles_row_counts(spark, odd_dir, output):
    assert rides_clean_publish(spark, odd_dir, output).count() == 500
    target = Output(spark, output)
    n_valid = target.read("rides").count()
    n_rejected = target.read("quarantine").count()
    assert counts(target) == {
        "read": 550,
        "repeated": 50,
        "rejected": n_rejected,
        "kept": n_valid,
    }


def test_audit_stores_every_failure(spark, odd_dir, output):
    report = (
        consistency_audit(spark, odd_dir, output)
        .filter("n_failed > 0")
        .drop("n_checked")
    )
    failures = Output(spark, output).read("failures").groupBy("rule")
    assert_rows_equal(
        failures.agg(count_distinct("record_id"), F.min("record_id")), report
    )


def test_audit_scales_partitions_with_input_and_avoids_hash_aggregation(
    spark, odd_dir, output
):
    with mock.patch.object(sizing, "STORED_BYTES_PER_TASK", 1000):
        n_partitions = sizing.required_partitions(read_table(spark, odd_dir, "rides"))
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            failures, *_ = capture_executed_dataframes(
                lambda: consistency_audit(spark, odd_dir, output)
            )
    plan = get_physical_plan(failures)
    assert "HashAggregate" not in plan
    assert n_partitions > sizing.shuffle_partitions(spark)
    partition_keys = set(
        re.findall(rf"Exchange hashpartitioning\((\w+)#\w+, {n_partitions}\)", plan)
    )
    assert partition_keys >= {
        "rider_id",
        "station_id",
        "record_id",
        "ride_id",
        "vehicle_id",
    }


def reference_parse_position(payload):
    try:
        lat, lon = (json.loads(payload)["geo"][name] for name in ("lat", "lon"))
        return (lat, lon) if abs(lat) <= 85 and abs(lon) <= 180 else None
    except (TypeError, KeyError, ValueError):
        return None


def test_map_tiles_match_python_reference(spark, sample_dir, tmp_path, output):
    edge_cases = [
        (0, 0),
        (85, 180),
        (-85, -180),
        (85.1, 0),
        ('"1"', 1),
        ("null", 1),
        (1, 1e999),
    ]
    payloads = [
        f'{{"latency_ms":"x","geo":{{"lat":{lat},"lon":{lon}}}}}'
        for lat, lon in edge_cases
    ]
    log = collect_rows(run_sql(sample_dir, "FROM app_log"))
    log += [
        (-i, None, datetime(2024, 1, 1), "map", text)
        for i, text in enumerate(payloads, 1)
    ]
    tiles, n_no_position = defaultdict(list), 0
    for _, rider, _, _, payload in set(log):
        n_no_position += not (position := reference_parse_position(payload))
        for zoom in range(17) if position else ():
            x = 2**zoom * (position[1] + 180) / 360
            y = (
                2**zoom
                * (1 - math.asinh(math.tan(math.radians(position[0]))) / math.pi)
                / 2
            )
            tiles[zoom, min(int(x), 2**zoom - 1), int(y)].append(rider)
    max_by_zoom = {
        z: max(len(riders) for tile, riders in tiles.items() if tile[0] == z)
        for z in range(17)
    }
    expected = [
        (*t, len(riders), len(set(riders) - {None}), len(riders) / max_by_zoom[t[0]])
        for t, riders in tiles.items()
    ]
    assert_rows_equal(
        usage_map_publish(spark, write_tables(tmp_path, {"app_log": log}), output),
        expected,
    )
    assert counts(Output(spark, output)) == {
        "placed": max_by_zoom[0],
        "no_position": n_no_position,
    }
    assert Path(output, "tiles", "zoom=16").is_dir()


def test_invalid_review_record_error_includes_file_and_line(spark, tmp_path):
    (tmp_path / "a.csv").write_text("lang,review_id\nen,1\n")
    assert_rows_equal(
        read_review_files(spark, str(tmp_path)), [(1, None, None, "en", None)]
    )
    (tmp_path / "b.csv").write_text("review_id\n2\nthree\n")
    with pytest.raises(Exception, match="b.csv, line 3: review_id is not valid"):
        read_review_files(spark, str(tmp_path)).collect()


def test_chart_tables_publish_rejects_schema_mismatch(spark, tmp_path):
    invalid_df = table(spark, "ride_id bigint, fare double", [(1, 2.0)])
    invalid_df.write.parquet(f"{tmp_path}/rides.parquet")
    with pytest.raises(SchemaError, match="city is absent.*fare is double"):
        chart_tables_publish(spark, str(tmp_path))


@pytest.mark.parametrize("tables", ["odd_dir", "sample_dir"])
def test_app_log_flatten_matches_python_reference(spark, request, output, tables):
    data_dir = request.getfixturevalue(tables)
    payloads = dict(
        collect_rows(run_sql(data_dir, "SELECT log_id, payload FROM app_log"))
    )
    flattened = {
        log_id: reference_flatten(payload) for log_id, payload in payloads.items()
    }
    expected = [
        (log_id, bool(fields), *(fields or [None] * 7))
        for log_id, fields in flattened.items()
    ]
    assert_rows_equal(app_log_flatten(spark, data_dir, output).drop("reason"), expected)
    quarantine_df = Output(spark, output).read("quarantine").select("log_id", "payload")
    assert_rows_equal(
        quarantine_df,
        [(log_id, payloads[log_id]) for log_id in flattened if not flattened[log_id]],
    )


def test_sorted_export_file_names_follow_row_order(spark, odd_dir, output):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_rows = sorted(collect_rows(sorted_export(spark, odd_dir, output)))
    files = sorted(Path(output, "rides").glob("*.parquet"))
    stored_ids = [
        ride_id
        for path in files
        for ride_id in pq.ParquetFile(path).read()["ride_id"].to_pylist()
    ]
    assert len(files) > 1 and stored_ids == [
        ride_id for _, ride_id, _, _ in numbered_rows
    ]
    assert_rows_equal(numbered_rows, run_sql(odd_dir, SORTED_EXPORT_SQL))


def test_duplicate_poll_answers_are_quarantined_or_raise_in_strict_mode(
    spark, tmp_path, output
):
    early = datetime(2024, 1, 1)
    late = datetime(2024, 1, 2)
    duplicates = [(7, "helmet", "yes", early), (7, "helmet", "yes", late)]
    other_answers = [
        (7, "wish", "", early),
        (8, "wish", None, early),
        (8, "wish", None, early),
    ]
    data_dir = write_tables(tmp_path, {"poll_answers": duplicates + other_answers})
    with pytest.raises(DuplicateCellError, match="7.*helmet"):
        pivot_answers_strict(spark, data_dir, output, strict=True)
    forms = pivot_answers_strict(spark, data_dir, output)
    assert_rows_equal(forms.select("response_id", "refused"), [(7, True), (8, False)])
    assert_rows_equal(Output(spark, output).read("repeated_answers"), duplicates)


def test_upsert_resumes_and_ignores_replayed_batch(spark, odd_dir, output):
    store = Store(spark, output)
    expected = run_sql(odd_dir, accounts.RIDERS_UPSERT_SQL)
    with interrupt_before_commit(3), pytest.raises(InterruptedError):
        accounts.riders_upsert(spark, odd_dir, output)
    assert store.latest().progress["applied_up_to"] == 26
    assert_rows_equal(
        accounts.riders_upsert(spark, odd_dir, output, batches=2), expected
    )

    last_commit = store.latest()
    accounts.riders_upsert(spark, odd_dir, output)
    assert store.latest() == last_commit
    replayed_batch = read_table(spark, odd_dir, "rider_updates").filter(
        "update_id <= 26"
    )
    accounts.apply_updates(replayed_batch, store, 26)
    assert_rows_equal(accounts.read_accounts(store), expected)
    assert store.latest().progress == last_commit.progress


def test_small_update_batch_writes_only_affected_riders(spark, sample_dir, output):
    store = Store(spark, output)
    accounts.create_accounts(read_table(spark, sample_dir, "riders"), store)
    initial_paths = store.paths("accounts")
    batch = (
        read_table(spark, sample_dir, "rider_updates")
        .dropDuplicates(["rider_id"])
        .limit(3)
    )
    accounts.apply_updates(batch, store, 0)
    *existing_paths, new_path = store.paths("accounts")
    assert existing_paths == initial_paths and spark.read.parquet(new_path).count() == 3


def test_daily_summary_resumes_and_rewrites_only_affected_partitions(
    spark, odd_dir, output
):
    store = Store(spark, output)
    with interrupt_before_commit(2), pytest.raises(InterruptedError):
        daily_summary.daily_summary_refresh(spark, odd_dir, output)
    december_paths = [path for path in store.paths("summary") if "2023-12" in path]
    summary = daily_summary.daily_summary_refresh(spark, odd_dir, output, runs=2)
    assert_rows_equal(
        summary, run_sql(odd_dir, daily_summary.DAILY_SUMMARY_REFRESH_SQL)
    )
    assert december_paths and set(december_paths) < set(store.paths("summary"))

    last_commit = store.latest()
    daily_summary.refresh_summary(
        read_table(spark, odd_dir, "rides"), store, datetime(2030, 1, 1)
    )
    assert store.latest() == last_commit


@pytest.mark.parametrize(
    "job",
    [
        kiosk_exports.export_ingest,
        kiosk_exports.export_city_report,
        rides_clean_publish,
        rider_overview_publish,
        usage_map_publish,
        accounts.riders_upsert,
        daily_summary.daily_summary_refresh,
    ],
)
def test_job_returns_empty_result_for_empty_tables(spark, tmp_path, job):
    assert job(spark, write_tables(tmp_path, {})).count() == 0


def test_cli_lists_runs_and_publishes_queries(spark, odd_dir, output, capsys):
    cli.main(["list"])
    assert "box_plot" in capsys.readouterr().out
    cli.main(
        ["run", "stack_tables", "--data", odd_dir, "--output", output, "--show", "1"]
    )
    assert "party_name" in capsys.readouterr().out
    assert Output(spark, output).read("stack_tables").count() == 15
    with pytest.raises(SystemExit):
        cli.main(["run", "stack_tables", "--data", odd_dir, "--strict"])
