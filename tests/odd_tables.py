"""Generate a small dataset of edge-case rows. All data, including the corrupted text, is synthetic."""

import math
import random
from datetime import datetime, timedelta

from tests.support import make_trip, write_tables
from tripmill.schema import COORDINATES, DROPOFF, PICKUP, TRIP_FIELDS

NAN, INF = math.nan, math.inf

DAYS = [
    *(datetime(2019, 1, day) for day in (5, 7, 12, 14, 31)),
    *(datetime(2019, 2, day) for day in (1, 7, 28)),
    *(datetime(2019, 3, day) for day in (1, 10, 24, 25, 31)),
    datetime(2019, 11, 3),
]
OUT_OF_RANGE_TIMESTAMPS = [
    datetime(1969, 12, 31, 23, 50),
    datetime(1899, 12, 30),
    datetime(1, 1, 2),
    datetime(9000, 1, 1),
]
EDGE_CASE_VALUES = {
    PICKUP: [None],
    DROPOFF: [None],
    "vendorid": [None, 2, 2**40],
    "passenger_count": [None, 0, 96, -1, 2**31 - 1],
    "trip_distance": [
        None,
        NAN,
        INF,
        0.0,
        -0.0,
        -1.0,
        1e-9,
        1.0,
        2.0,
        40.0,
        100.0,
        100.01,
        150.0,
    ],
    "fare_amount": [None, NAN, -INF, 0.0, -20.0, 0.01, 200.0, 500.0, 500.01],
    "payment_type": [None, 2, 2, 9, -5],
    "ratecodeid": [None, 5],
    "store_and_fwd_flag": [None, "Y", "y", ""],
    "pulocationid": [None, 999, -1],
    "dolocationid": [None, 2**50],
    "tip_amount": [None, NAN, -1.0, 0.0, -0.0],
    "total_amount": [None, NAN],
    "pickup_latitude": [None, NAN, INF, 0.0, 40.4, 41.0, 41.01],
    "pickup_longitude": [None, NAN, -INF, -74.3, -73.5, 40.7],
    "dropoff_latitude": [None, 40.39, 40.7],
}
EDGE_CASE_NUMBERS = [
    "",
    " ",
    " NA ",
    "nan",
    "NAN",
    "-1.#IND",
    "inf",
    "1e999",
    "1d",
    "0x10",
    "12,5",
    "$12.50",
]
EDGE_CASE_NUMBERS += [
    "１２",
    "7\t",
    ".",
    "+7.",
    ".5",
    " 1.2E+01 ",
    "02",
    "2.0",
    "-0",
    "0",
    "2147483648",
    "-2147483648",
    'a"b',
]
EDGE_CASE_TIMESTAMPS = [
    "",
    "None",
    "junk",
    "2019-01-07",
    "2019-02-30 10:15:00",
    "2019-01-07 24:00:00",
    "2019-1-7 08:00:00",
]
EDGE_CASE_TIMESTAMPS += [
    "13/01/2019 8:00",
    "1/7/2019 13:00:00 PM",
    "1/7/2019 0:10:00 AM",
    "2019-01-07 08:00:00.1234567",
]
REMARKS = [
    None,
    "",
    " ",
    "NA",
    "a, b",
    'say "hi"',
    '"',
    "back\\slash\\",
    "two\nlines",
    "cr\r\nlf",
]
REMARKS += ["\n\n", "ünï 😀", "x" * 20_000]
TIMESTAMP_FORMATTERS = [
    lambda ts: ts.isoformat(" "),
    lambda ts: ts.isoformat("T", "microseconds") + "Z",
    lambda ts: f" {ts.isoformat('t')}-05:00 ",
    lambda ts: f"{ts:%m/%d}/{ts.year:04} {ts:%I:%M:%S %p}".lower(),
    lambda ts: f"{ts.month}/{ts.day}/{ts.year:04} {ts.hour}:{ts:%M}",
]
COLUMN_LAYOUTS = [
    [*TRIP_FIELDS, *COORDINATES, "remark"],
    ["remark", *reversed(TRIP_FIELDS), *COORDINATES[:3]],
    [*TRIP_FIELDS, "fare_amount", "vendorid"],
    [*TRIP_FIELDS],
    ["fare_amount", "trip_distance", PICKUP, *COORDINATES[:2]],
    [name.title() for name in TRIP_FIELDS],
]


def write_edge_case_tables(data_dir, seed=7):
    rng = random.Random(seed)
    trips = _generate_trips(rng, 1500)
    return write_tables(
        data_dir,
        trips=trips,
        gps_trips=_generate_trips(rng, 1100),
        raw_trips=[
            {**_stringify_row(rng, row, 0.05), "trip_seq": row["trip_seq"]}
            for row in _generate_trips(rng, 500)
        ],
        feed_pages=_generate_feed_pages(rng),
        export_files=_generate_export_files(rng),
        trip_corrections=_generate_corrections(rng, trips),
        taxi_zones=_zones(),
        known_time_slots=[
            (9, 2, 6, True),
            (0, 1, 0, False),
            (4, 1, 0, False),
            (2, 23, 3, False),
            (7, 2, 5, False),
        ],
        known_payment_types=[(5, 1), (0, 1), (1, None), (3, None), (8, 77)],
    )


def _generate_trips(rng, count):
    """Generate trips where about a third duplicate or reverse the first trip, and a few a random earlier one."""
    rows = [make_trip(0)]
    for trip_seq in rng.sample(
        [*range(-50, 0), *range(1, 3 * count), *range(2**60, 2**60 + 50)], count - 1
    ):
        rand = rng.random()
        row = dict(
            rows[0]
            if rand < 1 / 3
            else rng.choice(rows) if rand < 0.4 else _generate_trip(rng)
        )
        if rand < 0.4 and row["fare_amount"] and rng.random() < 0.2:
            row["fare_amount"] *= -1
        end_time = (
            row[DROPOFF] if row[DROPOFF] and row[DROPOFF].year == 2019 else DAYS[0]
        )
        lag = timedelta(
            minutes=rng.choice([-5, 0, 3, 3, 7.5, 60, 61, 1440, 1441, 30_000])
        )
        rows.append({**row, "trip_seq": trip_seq, "received_at": end_time + lag})
    return rows


def _generate_trip(rng):
    time_of_day = timedelta(
        hours=rng.choice([1, 2, 2, 23]), minutes=rng.randrange(0, 60, 5)
    )
    time_of_day += timedelta(microseconds=rng.choice([0, 0, 1]))
    row = make_trip(
        0,
        rng.choice(OUT_OF_RANGE_TIMESTAMPS if rng.random() < 0.02 else DAYS)
        + time_of_day,
        rng.choice(
            [-10, 0, 0.5, 59 / 60, 1, 2, 180, 5000]
            if rng.random() < 0.1
            else [10, 15, 20, 30, 21.7531]
        ),
        trip_distance=round(rng.lognormvariate(1, 0.5), 2),
        fare_amount=rng.choice([10.0, 10.0, 10.0, 10.5, 12.0]),
        pulocationid=rng.choice([1, 1, 1, 2, 3, 4]),
        dolocationid=rng.choice([1, 2, 2, 3, 5, 6]),
        pickup_latitude=40.7
        + rng.randrange(-8, 8) / 2000
        + rng.choice([0, 0, 0.1])
        + 1e-6,
        pickup_longitude=-74 + rng.randrange(-8, 8) / 2000 + 3e-6,
    )
    return row | {
        name: rng.choice(EDGE_CASE_VALUES[name])
        for name in row
        if name in EDGE_CASE_VALUES and rng.random() < 0.06
    }


def _stringify_row(rng, row, edge_case_rate, format_timestamp=None):
    raw_row = {
        name: None if row[name] is None else str(row[name])
        for name in (*TRIP_FIELDS, *COORDINATES, "vendorid")
    }
    for name in raw_row:
        is_timestamp = name in (PICKUP, DROPOFF)
        if rng.random() < edge_case_rate:
            raw_row[name] = rng.choice(
                EDGE_CASE_TIMESTAMPS if is_timestamp else EDGE_CASE_NUMBERS
            )
        elif is_timestamp and row[name]:
            raw_row[name] = (
                format_timestamp
                or rng.choice(TIMESTAMP_FORMATTERS[:1] * 8 + TIMESTAMP_FORMATTERS)
            )(row[name])
    return {**raw_row, "remark": rng.choice(REMARKS)}


def _generate_csv(rng, rows, columns, error_rate, multi_line):
    quote_all = rng.random() < 0.2
    line_ending = rng.choice(["\n", "\r\n"])

    def format_record(values):
        cells = (
            (value or "") if multi_line else " ".join((value or "").splitlines())
            for value in values
        )
        return ",".join(
            (
                '"' + cell.replace('"', '""') + '"'
                if quote_all or set(cell) & set(',"\n')
                else cell
            )
            for cell in cells
        )

    lines = [""] * rng.choice([0, 0, 2]) + [format_record(columns)]
    for row in rows:
        values = [row.get(name.lower()) for name in columns]
        if rng.random() < error_rate:
            lines.append(
                rng.choice(
                    [
                        "",
                        "  ",
                        '""',
                        ",",
                        format_record(values[:3]),
                        format_record([*values, ""]),
                    ]
                )
            )
        lines.append(format_record(values))
    return (
        rng.choice(["", "\ufeff"])
        + line_ending.join(lines)
        + rng.choice(["", line_ending, line_ending * 2, line_ending + " "])
    )


def _generate_export_files(rng):
    bodies = [
        None,
        "",
        "\ufeff",
        " \n\r\n",
        ",".join(TRIP_FIELDS),
        '"a\nb",c\n1,2\n',
        '""\n1\n',
    ]
    for _ in range(60):
        error_rate, format_timestamp = rng.choice([0, 0, 0.03, 0.2]), rng.choice(
            [*TIMESTAMP_FORMATTERS, None]
        )
        rows = [
            _stringify_row(rng, _generate_trip(rng), error_rate, format_timestamp)
            for _ in range(rng.choice([1, 3, 8]))
        ]
        bodies.append(
            _generate_csv(rng, rows, rng.choice(COLUMN_LAYOUTS), error_rate, True)
        )
    valid_row = {
        **_stringify_row(rng, make_trip(0), 0, TIMESTAMP_FORMATTERS[0]),
        "remark": "line\nbreak",
    }
    bodies.append(_generate_csv(rng, [valid_row] * 4100, COLUMN_LAYOUTS[0], 0, True))
    return [(3 * i, f"fleet/{i % 9}.csv", body) for i, body in enumerate(bodies)]


def _generate_feed_pages(rng):
    status_sequences = [
        [200],
        [200],
        [200],
        [None, 200],
        [None, None, 304],
        [200, 200],
        [200, 500],
        [399],
        [400],
    ]
    status_sequences += [
        [None],
        [None, None, None, 200],
        [503, 200],
        [None, 429, 500, None, 200],
        [None] * 6 + [200],
    ]
    responses = [
        (page_no, 1, 200, body)
        for page_no, body in enumerate([None, "", "\n", "\ufeff \r\n", "only,header"])
    ]
    for page_no in range(10, 150, 2):
        first_attempt = rng.choice([0, 1, 1, 4])
        for i, status in enumerate(rng.choice(status_sequences)):
            rows = [_stringify_row(rng, _generate_trip(rng), 0.01) for _ in range(40)]
            body = _generate_csv(rng, rows, rng.choice(COLUMN_LAYOUTS[:5]), 0.1, False)
            responses.append(
                (page_no, first_attempt + 2 * i, status, body if status else None)
            )
    rng.shuffle(responses)
    return responses


def _generate_corrections(rng, trips):
    rows = []
    for correction_id in rng.sample(range(1000), 300):
        target_trip = rng.choice([trips[1], rng.choice(trips), rng.choice(trips[:60])])
        delay = timedelta(
            days=rng.choice([-1, 0, 0, 7]), microseconds=rng.choice([-1, 0, 0, 1])
        )
        rows.append(
            {
                **_generate_trip(rng),
                "correction_id": correction_id,
                "trip_seq": target_trip["trip_seq"] + rng.choice([0] * 9 + [10**15]),
                "issued_at": target_trip["received_at"] + delay,
                "is_void": rng.random() < 0.2,
            }
        )
    return rows + rng.choices(rows, k=40)


def _zones():
    def make_polygon(*vertices):
        return [
            {"latitude": latitude, "longitude": longitude}
            for latitude, longitude in vertices
        ]

    return [
        (
            1,
            "North",
            "Shared",
            make_polygon(
                (40.7, -74),
                (40.7, -73.9),
                (40.9, -73.9),
                (40.702, -73.998),
                (40.9, -74),
            ),
        ),
        (
            2,
            "north",
            "Shared",
            make_polygon(
                (40.69, -74.01), (40.71, -73.99), (40.69, -73.99), (40.71, -74.01)
            ),
        ),
        (3, None, None, make_polygon((40, -75), (42, -75), (42, None), (40, -73))),
        (4, "North", "Line", make_polygon((40, -75), (42, -73))),
        (5, "South", "Lost", make_polygon((40, -75), (42, -75), (NAN, -73), (40, -73))),
        (6, "South", "Unknown", None),
        (7, "South", "Empty", []),
        (8, "South", "Gap", [*make_polygon((40, -75), (42, -75), (41, -70)), None]),
        (
            90,
            "All",
            "World",
            make_polygon((-90, -180), (90, -180), (90, 180), (-90, 180)),
        ),
    ]
