"""End-to-end job tests covering settings, reports, failure recovery and the CLI."""

import dataclasses
from pathlib import Path

import pytest

from tests.support import (
    column,
    get_file_mtimes,
    make_trip,
    collect_sorted_tuples,
    write_tables,
)
from tripmill import cli
from tripmill.errors import (
    RowCountMismatchError,
    MissingColumnError,
    SettingsError,
    TooFewRowsError,
)
from tripmill.operators.cleaning import CleaningConfig
from tripmill.operators.rules import Limits
from tripmill.plans import queries
from tripmill.plans.ingest import CsvSource, DeliverySource, FeedSource, TableSource
from tripmill.plans.job import Job
from tripmill.plans.settings import JobSettings, load_settings, parse_settings, variant
from tripmill.schema import COORDINATES, DROPOFF, PICKUP, TRIP_FIELDS
from tripmill.sources.feed import RetryPolicy
from tripmill.sources.tables import table_path
from tripmill.storage.database import DatabaseSettings, embedded_url

HEADER = ",".join(TRIP_FIELDS) + "\n"
VALID_LINE = "2019-01-07 08:00:00,2019-01-07 08:30:00,1,5,1,20\n"
EXPECTED_COUNTS = {
    "raw": 5,
    "clean": 4,
    "transformed": 3,
    "dim_time": 1,
    "dim_payment": 2,
    "fact_trips": 3,
}


@pytest.fixture
def settings(spark, tmp_path):
    trips = [
        make_trip(1),
        make_trip(2, fare_amount=0.0),
        make_trip(3, minutes=0),
        make_trip(4, payment_type=None),
        make_trip(5),
    ]
    source = TableSource(
        table_path(write_tables(tmp_path / "data", gps_trips=trips), "gps_trips")
    )
    return JobSettings(
        source, str(tmp_path / "star"), str(tmp_path / "work"), min_rows=5
    )


def make_failing_audit(failing_stage):
    def audit(name, df):
        if name == failing_stage:
            raise InterruptedError

    return audit


def test_run_stores_and_reports_every_stage(spark, settings):
    job = Job(
        spark,
        dataclasses.replace(
            settings, stage_format="csv", described_features=["speed_mph"], verify=True
        ),
    )
    job.run()
    assert (
        dict(collect_sorted_tuples(job.outputs(), "output_name", "row_count"))
        == EXPECTED_COUNTS
    )
    report = job.folder.read_note("report")
    assert (
        report["cleaning"]["removed_by_fare"],
        report["transforming"]["removed_by_plausible"],
    ) == (1, 1)
    assert (
        report["features"]["avg_speed_mph"]
        == report["statistics_of_speed_mph"]["p50"]
        == 10
    )
    assert (
        report["loaded"]
        == report["read_back"]
        == {"dim_time": 1, "dim_payment": 2, "fact_trips": 3}
    )


def test_runs_use_separate_work_folders(spark, settings):
    assert Job(spark, settings).folder.root != Job(spark, settings).folder.root


@pytest.mark.parametrize("stored_stages", [("raw", "clean"), ()])
def test_min_rows_check_fails_before_cleaning_on_every_attempt(
    spark, settings, stored_stages
):
    for _ in range(2):
        job = Job(
            spark,
            dataclasses.replace(settings, min_rows=6, stored_stages=stored_stages),
            "gated",
        )
        with pytest.raises(TooFewRowsError):
            job.run()
    assert not job.folder.exists("clean") and not job.folder.exists("transformed")
    assert not Path(settings.target).exists()


def test_missing_column_fails_the_run(spark, settings):
    for columns in (
        [*TRIP_FIELDS, "vendorid"],
        ["fare_amount", "trip_distance", PICKUP],
    ):
        with pytest.raises(MissingColumnError):
            Job(
                spark,
                dataclasses.replace(
                    settings, source=TableSource(settings.source.path, columns=columns)
                ),
            ).run()


def test_restart_skips_completed_stages_and_reruns_the_incomplete_stage(
    spark, settings
):
    interrupted_job = Job(spark, settings, audit=make_failing_audit("transformed"))
    with pytest.raises(InterruptedError):
        interrupted_job.run()
    assert not Path(settings.target).exists()
    # Simulate a failed write that leaves files that look committed but contain the wrong rows.
    interrupted_job.folder.replace("transformed", spark.range(99))
    stage_mtimes = [
        get_file_mtimes(interrupted_job.folder.path(stage))
        for stage in ("raw", "clean")
    ]

    resumed_job = Job(spark, settings, interrupted_job.run_id)
    facts = collect_sorted_tuples(resumed_job.run().facts)
    assert [
        get_file_mtimes(resumed_job.folder.path(stage)) for stage in ("raw", "clean")
    ] == stage_mtimes
    assert [row[1:] for row in collect_sorted_tuples(resumed_job.outputs())] == list(
        zip(EXPECTED_COUNTS, EXPECTED_COUNTS.values(), [1, 1, 2, 2, 2, 2])
    )
    assert {"cleaning", "transforming"} <= set(resumed_job.folder.read_note("report"))

    target_mtimes = get_file_mtimes(settings.target)
    assert (
        collect_sorted_tuples(Job(spark, settings, interrupted_job.run_id).run().facts)
        == facts
    )
    assert get_file_mtimes(settings.target) == target_mtimes
    assert collect_sorted_tuples(Job(spark, settings).run().facts) == facts


def test_truncated_progress_file_does_not_lose_completed_stages(spark, settings):
    interrupted_job = Job(spark, settings)
    interrupted_job.stage("clean")
    progress_dir = Path(interrupted_job.folder.path("progress"))
    # Simulate a partially written progress file.
    (progress_dir / f"{len(list(progress_dir.glob('*.json'))) + 1:09}.json").write_text(
        '{"settings": '
    )
    resumed_job = Job(spark, settings, interrupted_job.run_id)
    assert collect_sorted_tuples(
        resumed_job.outputs(), "output_name", "written_by_run"
    ) == [("clean", 1), ("raw", 1)]


def test_replace_reruns_every_stage_on_changed_source(spark, settings, tmp_path):
    Job(spark, settings, "daily").run()
    write_tables(tmp_path / "data", gps_trips=[make_trip(n) for n in range(9)])
    assert Job(spark, settings, "daily", replace=True).run().facts.count() == 9
    resumed_job = Job(spark, settings, "daily")
    assert [
        resumed_job.stage(name).count() for name in ("raw", "clean", "transformed")
    ] == [9, 9, 9]


def test_predefined_job_overwrites_its_stage_in_session_work_folder(
    spark, configure, tmp_path
):
    configure({"spark.tripmill.workFolder": tmp_path / "work"})
    for num_trips in (3, 9):
        queries.transform_trips(
            spark,
            write_tables(
                tmp_path / "data", trips=[make_trip(n) for n in range(num_trips)]
            ),
        )
        (stage_path,) = tmp_path.glob("work/*/transformed")
        assert spark.read.parquet(str(stage_path)).count() == num_trips


@pytest.mark.parametrize("names", ["ab", "ba"])
@pytest.mark.parametrize(
    "source",
    [CsvSource, lambda path: DeliverySource(path, "folder")],
    ids=["csv", "deliveries"],
)
def test_mixed_schema_files_are_validated_on_their_own_columns(
    spark, tmp_path, names, source
):
    in_bounds, out_of_bounds = (
        f"{VALID_LINE.strip()},{latitude},-74,40.7,-74\n" for latitude in (40.7, 0)
    )
    (tmp_path / f"{names[0]}.csv").write_text(
        ",".join(TRIP_FIELDS + COORDINATES) + "\n" + in_bounds * 10 + out_of_bounds * 5
    )
    (tmp_path / f"{names[1]}.csv").write_text(HEADER + VALID_LINE * 100)
    assert (
        Job(spark, JobSettings(source(str(tmp_path)), min_rows=0, stored_stages=()))
        .stage("clean")
        .count()
        == 110
    )


def test_column_present_only_in_later_file_is_preserved(spark, tmp_path, report):
    (tmp_path / "a.csv").write_text("fare_amount,Payment_Type\n7,1")
    (tmp_path / "b.csv").write_text("payment_type,fare_amount\n2,8")
    df = CsvSource(str(tmp_path)).read(spark, Limits(), report)
    assert collect_sorted_tuples(df, "fare_amount", "payment_type") == [
        ("7", None),
        ("8", "2"),
    ]


def test_timestamp_format_is_inferred_per_column_from_first_clean_value(
    spark, tmp_path
):
    # The malformed values are synthetic.
    lines = [
        "1/7/2019 8:00,1/7/2019 8:30,1,5,1,0",
        "2019-01-07T08:00:00,junk,1,5,1,20",
        VALID_LINE.strip(),
    ]
    lines += ["2019-01-07T08:00:00,1/7/2019 8:30,1,5,1,20"]
    responses = [(7, 1, 503, "busy"), (7, 2, 200, HEADER + "\n".join(lines))]
    source = FeedSource(
        table_path(write_tables(tmp_path, feed_pages=responses), "feed_pages"),
        RetryPolicy("any", 3),
    )
    job = Job(spark, variant("verified", source, traceable=True, described_features=()))
    assert column(job.run().facts, "line_no") == [5]
    assert job.report.sections["time_forms"] == {PICKUP: "iso_t", DROPOFF: "mixed"}
    assert job.report.sections["cleaning"]["final_rows"] == 3
    assert collect_sorted_tuples(job.folder.read("failed_attempts")) == [(7, 1, 503)]


def test_run_cannot_be_resumed_with_different_settings(spark, settings):
    with pytest.raises(SettingsError, match="other settings"):
        Job(
            spark,
            dataclasses.replace(settings, cleaning=CleaningConfig(Limits(max_fare=9))),
            Job(spark, settings).run_id,
        )


def test_verify_detects_target_row_count_mismatch(spark, settings, monkeypatch):
    job = Job(spark, dataclasses.replace(settings, stored_stages=(), verify=True))
    original_replace = job.target.replace
    monkeypatch.setattr(
        job.target, "replace", lambda name, df: original_replace(name, df.limit(2))
    )
    with pytest.raises(RowCountMismatchError):
        job.run()


def test_malformed_pickup_time_rejects_page_only_if_row_is_otherwise_kept(
    spark, tmp_path
):
    # The malformed values are synthetic.
    bodies = [
        HEADER + VALID_LINE,
        HEADER + VALID_LINE + "junk,,1,5,1,20",
        HEADER + VALID_LINE + "junk,,1,5,1,0\nNA,,1,5,1,20",
    ]
    data_dir = write_tables(
        tmp_path,
        feed_pages=[(page_no, 1, 200, body) for page_no, body in enumerate(bodies)],
    )
    job = Job(
        spark,
        variant(
            "feed",
            FeedSource(table_path(data_dir, "feed_pages")),
            min_rows=6,
            traceable=True,
        ),
    )
    assert column(job.run().facts, "page_no") == [0, 2]
    assert collect_sorted_tuples(job.folder.read("refused_batches")) == [(1, 1)]


def test_delivery_folder_is_loaded_into_database(spark, tmp_path):
    (tmp_path / "a.csv").write_text(HEADER + VALID_LINE * 2)
    (tmp_path / "b.csv").write_text(HEADER + VALID_LINE + ",,,,,,,")
    target = DatabaseSettings(embedded_url(spark, "deliveries"))
    job = Job(
        spark,
        variant(
            "strict",
            DeliverySource(str(tmp_path), "folder"),
            target=target,
            verify=True,
        ),
    )
    assert collect_sorted_tuples(job.run().summary()) == [
        (1, 1, 8, 0, False, 1, 2, 40, 10)
    ]
    assert collect_sorted_tuples(
        job.folder.read("refused_files"), "file_id", "verdict"
    ) == [(2, "long_record")]


def test_settings_inherit_variant_defaults(monkeypatch):
    # The URLs and password are dummy values.
    monkeypatch.setenv("WAREHOUSE_PASSWORD", "hunter2")
    settings = parse_settings(
        {
            "variant": "verified",
            "source": {
                "kind": "feed",
                "address": "https://example.org/{page}",
                "retry": {"attempts": 5},
            },
            "target": {
                "url": "jdbc:mysql://example.org/trips",
                "password_from": "WAREHOUSE_PASSWORD",
            },
            "limits": {"max_fare": 300},
            "layout": {"first_id": 7},
        }
    )
    assert settings.source.is_live and settings.source.retry == RetryPolicy(
        "connection", 5
    )
    assert (settings.cleaning.limits.max_fare, settings.cleaning.uniform_times) == (
        300,
        True,
    )
    assert (settings.layout.first_id, settings.layout.payment_ids) == (7, "positional")
    assert settings.target.password == "hunter2"


@pytest.mark.parametrize(
    "mistake",
    [
        {"variant": "best"},
        {"source": {"kind": "pigeon"}},
        {"source": {"kind": "table"}},
        {"min_row": 5},
        {"limits": {"max_fair": 1}},
        {"limits": {"max_fare": "plenty"}},
        {"cleaning": {"time_forms": ["roman"]}},
        {"layout": {"facts": "wide"}},
        {"target": {"url": "jdbc:none", "password_from": "NO_SUCH_VARIABLE"}},
    ],
)
def test_invalid_settings_are_rejected(mistake):
    with pytest.raises(SettingsError):
        parse_settings({"source": {"kind": "table", "path": "trips"}, **mistake})


def test_example_settings_load(monkeypatch):
    monkeypatch.setenv("WAREHOUSE_PASSWORD", "")
    examples = list((Path(__file__).parents[1] / "examples").glob("*.toml"))
    assert examples and all(load_settings(path) for path in examples)


def test_cli_loads_csv_files(spark, tmp_path, capsys):
    (tmp_path / "trips.csv").write_text(
        HEADER + VALID_LINE * 1000 + "an,over,long,line,is,not,counted\n"
    )
    config_text = f'target = "{tmp_path}/star"\n[source]\nkind = "csv"\npath = "{tmp_path}/trips.csv"\n'
    (tmp_path / "job.toml").write_text(config_text)
    (tmp_path / "gated.toml").write_text("min_rows = 1001\n" + config_text)
    assert cli.main(["load", str(tmp_path / "job.toml")]) == 0
    assert cli.main(["load", str(tmp_path / "gated.toml")]) == 1
    assert "has 1000 rows" in capsys.readouterr().err
    assert spark.read.parquet(f"{tmp_path}/star/fact_trips").count() == 1000


def test_cli_lists_and_runs_queries(spark, odd_dir, tmp_path, capsys):
    assert cli.main(["list"]) == 0 and "rule_funnel" in capsys.readouterr().out
    assert (
        cli.main(
            ["query", "rule_funnel", odd_dir, "--output", str(tmp_path / "funnel")]
        )
        == 0
    )
    assert column(spark.read.parquet(str(tmp_path / "funnel")), "step") == [
        1,
        2,
        3,
        4,
        5,
        6,
    ]


@pytest.mark.parametrize(
    ("command", "message"),
    [
        (["load", "absent.toml"], "cannot read absent.toml"),
        (["query", "rule_funel", "data"], "the nearest are rule_funnel"),
        (["query", "row_count", "/absent"], "Path does not exist"),
    ],
)
def test_cli_reports_errors_for_invalid_arguments(spark, capsys, command, message):
    assert cli.main(command) == 1 and message in capsys.readouterr().err
