"""Test CSV parsing from string columns and files. The ragged and corrupted lines are synthetic."""

import csv
import io
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import column, frame, collect_sorted_tuples
from tripmill.errors import MissingColumnError
from tripmill.functions import csv_text
from tripmill.schema import DROPOFF, PICKUP, TRIP_FIELDS
from tripmill.sources import csv_files, deliveries, delivery_checks

HEADER = ",".join(TRIP_FIELDS)
# Padding a few thousand records with this makes a document too large for a single task.
PADDING = " " * 500
VALID_LINE = "2019-01-07 08:00:00,2019-01-07 08:30:00,1,5,1,20"

edge_case_text = st.text(st.sampled_from('ab ,"\n\r\\é😀'), max_size=6)
tables = st.lists(st.lists(edge_case_text, min_size=2, max_size=4), max_size=5)
dialects = st.tuples(
    st.sampled_from(["\n", "\r\n"]), st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
)


def parse_csv_bodies(spark, bodies):
    fields_expr = csv_text.fields(csv_text.strip_carriage_return("record"))
    parse_expr = f"transform({csv_text.records('body')}, record -> transform({fields_expr}, f -> {csv_text.unescape_quotes('f')}))"
    return [
        row[0]
        for row in frame(spark, "body string", zip(bodies))
        .selectExpr(parse_expr)
        .collect()
    ]


def files(spark, *bodies):
    return frame(
        spark,
        "export_files",
        [(file_id, f"{file_id}.csv", body) for file_id, body in enumerate(bodies, 1)],
    )


@settings(max_examples=15)
@given(documents=st.lists(st.tuples(tables, dialects), min_size=5, max_size=15))
def test_round_trips_csv_writer_output(spark, documents):
    bodies = []
    for table, (line_ending, quoting) in documents:
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator=line_ending, quoting=quoting).writerows(table)
        bodies.append(buffer.getvalue())
    assert parse_csv_bodies(spark, bodies) == [table for table, _ in documents]


def test_handles_bom_blank_lines_and_unbalanced_quotes(spark):
    expected = {
        '\ufeff"a\nb",c\r\n \r\n\n1,2': [["a\nb", "c"], ["1", "2"]],
        'a,5" nail\nb,6" nail\n': [["a", '5" nail'], ["b", '6" nail']],
        'a,"cut off\nb,c\n': [["a", '"cut off'], ["b", "c"]],
        '""\n,\n  ': [[""], ["", ""]],
        "\ufeff": [],
    }
    assert parse_csv_bodies(spark, expected) == list(expected.values())


def test_large_field_is_not_truncated(spark):
    remark = 'line, "quoted"\n' * 100_000
    escaped = remark.replace('"', '""')
    assert parse_csv_bodies(spark, [f'1,"{escaped}"\n2,x']) == [
        [["1", remark], ["2", "x"]]
    ]


def test_record_numbers_are_preserved_across_chunks(spark, report):
    records = (
        f"{n},surplus\n" if n % 1000 == 0 else f"{n}\n{PADDING}\n"
        for n in range(1, 5001)
    )
    body = "fare_amount\n" + "".join(records)
    stored = report.store(
        "trips", deliveries.read_deliveries(files(spark, body), report)
    )
    assert collect_sorted_tuples(stored.frame, "record_no", "fare_amount") == [
        (n, n) for n in range(1, 5001) if n % 1000
    ]
    assert report.sections["reading"] == {"records": 5000, "skipped": 5}


def test_first_timestamp_sets_column_format_for_all_chunks(spark):
    timestamps = (
        ["NA"] * 3000
        + ["1/7/2019 8:00"]
        + ["2019-01-07 08:00:00"] * 2000
        + ["1/7/2019 9:00"]
    )
    result_df = deliveries.uniform_times(
        files(spark, f"\n{PADDING}".join([PICKUP, *timestamps]))
    )
    assert collect_sorted_tuples(
        result_df.groupBy("pickup_form", "dropoff_form", "departs").count()
    ) == [
        ("us_24", None, False, 3002),
        ("us_24", None, True, 2000),
    ]


def test_only_oversized_documents_are_repartitioned(spark, as_if_large):
    body_expr = f"'n' || repeat('\\n1{PADDING}', if(id = 0, 20000, 3))"
    docs_df = spark.range(0, 6, 1, 6).selectExpr(
        "id AS file_id", f"{body_expr} AS body"
    )
    partition_ids_df = deliveries.read_text_records(docs_df, ["n"]).selectExpr(
        "file_id", "spark_partition_id() AS task"
    )
    partition_counts = collect_sorted_tuples(
        partition_ids_df.groupBy("file_id", "task").count()
    )
    assert [row for row in partition_counts if row[0]] == [
        (file_id, file_id, 3) for file_id in range(1, 6)
    ]
    large_file_counts = [
        count for file_id, _, count in partition_counts if file_id == 0
    ]
    assert sum(large_file_counts) == 20000 and len(large_file_counts) > 3


def test_validate_files_classifies_each_error_type(spark):
    verdicts = {
        None: "empty",
        " \n": "empty",
        f"a,b\n{VALID_LINE}": "long_record",
        HEADER.upper(): "missing_column",
        f"{HEADER}\n{VALID_LINE}x": "bad_number",
        f"{HEADER}\n{VALID_LINE}\n{VALID_LINE.replace(' 08:30', 'T08:30')}": "bad_time",
        f"{HEADER}\njunk,,1,5,1,20": "bad_time",
        f"{HEADER}\njunk,,1,5,1,0\n,junk,1,5,1,20\n{VALID_LINE}\nNA": "ok",
        HEADER: "ok",
    }
    actual = collect_sorted_tuples(
        delivery_checks.validate_files(files(spark, *verdicts)), "file_id", "verdict"
    )
    assert [verdict for _, verdict in actual] == list(verdicts.values())


def test_files_missing_required_columns_are_rejected_and_reported(spark, report):
    df = deliveries.read_required_columns(
        files(spark, "a,b\n1,2,3", "a\n1", None), ["b", "a"], report
    )
    assert collect_sorted_tuples(df) == [(1, 1, "2", "1")]
    assert collect_sorted_tuples(
        report.folder.read("refused_files"), "file_id", "absent"
    ) == [(2, ["b"]), (3, ["b", "a"])]


def test_reads_deliveries_from_directory(spark, tmp_path, any_size):
    (tmp_path / "fleet b").mkdir()
    (tmp_path / "fleet b" / "1.csv").write_bytes(b"remark\nbroken \xff")
    (tmp_path / "a.csv").write_text('remark\n"two\nlines"')
    df = deliveries.read_deliveries(
        deliveries.read_delivery_folder(spark, str(tmp_path))
    )
    assert collect_sorted_tuples(df, "file_id", "remark") == [
        (1, "two\nlines"),
        (2, "broken \ufffd"),
    ]


def test_scan_parses_numbers_and_optionally_timestamps(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        f'{HEADER},remark\n\n1/7/2019 8:00,NA,2.0,abc,,7.5,"a ""b"", c\\"\n'
    )
    scanned_df = csv_files.scan_csv(spark, str(tmp_path))
    timestamps_df = csv_files.scan_csv_timestamps(spark, str(tmp_path))
    assert collect_sorted_tuples(scanned_df) == [
        ("1/7/2019 8:00", None, 2, None, None, 7.5, 'a "b", c\\')
    ]
    assert collect_sorted_tuples(timestamps_df, PICKUP, DROPOFF) == [
        (datetime(2019, 1, 7, 8), None)
    ]
    assert collect_sorted_tuples(
        csv_files.scan_csv(spark, str(tmp_path), ["fare_amount"])
    ) == [(7.5,)]
    with pytest.raises(MissingColumnError):
        csv_files.scan_csv(spark, str(tmp_path), ["fare_amount", "pickup_latitude"])


def test_scan_optionally_infers_types_of_other_columns(spark, tmp_path):
    (tmp_path / "a.csv").write_text("vendorid,extra,fare_amount\n1,0.5,1d\n2,,7\n")
    assert collect_sorted_tuples(
        csv_files.scan_csv(spark, str(tmp_path), infer_types=True)
    ) == [(1, 0.5, None), (2, None, 7)]


def test_skips_lines_with_extra_fields_and_pads_missing_fields(
    spark, tmp_path, any_size
):
    (tmp_path / "1.csv").write_text(
        '\ufeff\na,b\r\n1,2,3\r\n4\r\n\r\n"5,6",7\r\n8,9,\r\n'
    )
    (tmp_path / "2.csv").write_text("b,other,a\n10,x,11")
    df = csv_files.scan_csv_skip_bad_lines(spark, str(tmp_path))
    assert [row[3:] for row in collect_sorted_tuples(df)] == [
        ("4", None, None),
        ("5,6", "7", None),
        ("11", "10", "x"),
    ]
    assert df.count() == 3


def test_large_file_preserves_row_order_across_splits(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": 1000})
    (tmp_path / "big.csv").write_text("n\n" + "".join(f"{n}\n" for n in range(2000)))
    df = csv_files.scan_csv_skip_bad_lines(spark, str(tmp_path))
    assert len(set(column(df, "split_start"))) > 5
    assert [row[3] for row in collect_sorted_tuples(df)] == [
        str(n) for n in range(2000)
    ]
