"""Synthetic test data covering the edge cases that the table schemas allow."""

import datetime
import random

import pyarrow as pa
import pyarrow.parquet as pq

from milepost.road import REPORT_FIELDS
from milepost.sources.tables import TABLE_SCHEMAS

INT_MAX = 2**31 - 1
BIGINT_MAX = 2**63 - 1
SHARED_ID = 7

_SCHEMAS = {
    **TABLE_SCHEMAS,
    "events": "event_id bigint, ts timestamp, user_id bigint, event_type string, value double",
}
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us"),
}

# Synthetic templates for deliberately malformed or unusually formatted numeric fields.
_NUMBER_FORMATS = [
    " {} ",
    "+{}",
    "000{}",
    "{}.5",
    "{}.",
    ".{}",
    "\t{}",
    '"{}"',
    "{}e1",
    "{}\N{LINE SEPARATOR}",
    "\N{BYTE ORDER MARK}{}",
    "\N{FULLWIDTH DIGIT FOUR}",
    "",
    "-",
    "NULL",
    "2147483648",
    "9223372036854775808",
]


def write_rows(path, schema, rows):
    """Write dicts as one Parquet file with the given SQL schema."""
    fields = [column.split() for column in schema.split(", ")]
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[sql_type]) for name, sql_type in fields]
    )
    pq.write_table(pa.Table.from_pylist(rows, arrow_schema), path)


def write_dataset(folder, tables):
    for name, rows in tables.items():
        write_rows(folder / f"{name}.parquet", _SCHEMAS[name], rows)
    return str(folder)


def make_edge_case_tables(seed=1):
    rng = random.Random(seed)
    reports = _make_reports(rng)
    return {
        "position_reports": reports,
        "report_lines": _make_lines(rng, reports),
        "report_corrections": _make_corrections(rng, reports),
        "vehicles": _make_vehicles(rng, reports),
        "road_segments": [
            {
                "xway": xway,
                "dir": direction,
                "seg": seg,
                "speed_limit": rng.choice([0, 45, 55, None]),
            }
            for xway in (0, 1)
            for direction in (0, 1)
            for seg in range(46, 54)
        ],
        "speed_sections": _make_sections(),
        "events": _make_events(rng),
    }


def _make_trip(rng, time):
    """Yield a trip's reports, with coarse times around zero to hit ties and window boundaries."""
    vid = rng.choice(
        [SHARED_ID, rng.randrange(-2, 25), rng.randrange(-2, 25), BIGINT_MAX]
    )
    xway = rng.choice([0, 0, 1, -1, INT_MAX])
    direction = rng.choice([0, 0, 0, 1])
    base_speed = rng.choice([20, 39, 55, 56, 70, 99])
    lanes = [0, *rng.choices([1, 2, 3], k=rng.randrange(12)), *[4] * rng.randrange(3)]
    pos = rng.randrange(45 * 5280, 48 * 5280)
    for lane in lanes:
        yield [
            time,
            vid,
            base_speed + rng.randint(-1, 1),
            xway,
            lane,
            direction,
            pos // 5280,
            pos,
        ]
        time += rng.choice([30] * 12 + [0, 60, 90, 91])
        pos += rng.choice([3000, 4500, 4501])
        xway = rng.choice([xway] * 20 + [0, 1])


def _make_stop(rng, time):
    vid = rng.randrange(30, 35)
    lane = rng.choice([1, 1, 4])
    pos = rng.choice([264000, 264001])
    for _ in range(rng.randrange(3, 14)):
        yield [time, vid, 0, 0, lane, 0, 50, pos]
        time += rng.choice([30, 30, 30, 0, 1, 90, 91])


def _make_race(rng, time):
    """Yield reports for racing vehicles just inside or outside the proximity thresholds."""
    for vid in rng.sample([SHARED_ID, 40, 41, 42], 3):
        for step in range(9):
            time_offset = rng.choice([0] * 9 + [15, 16])
            pos_offset = rng.choice([0] * 9 + [2640, 2641])
            pos = 4300 * step + pos_offset
            yield [
                time + 30 * step + time_offset,
                vid,
                rng.choice([95, 100]),
                0,
                2,
                0,
                pos // 5280,
                pos,
            ]


def _make_reports(rng):
    rows = [
        row
        for _ in range(260)
        for row in _make_trip(rng, rng.randrange(-4200, 8000, 30))
    ]
    rows += [
        row for _ in range(60) for row in _make_stop(rng, rng.randrange(-900, 4500, 30))
    ]
    rows += [row for time in (-125, 700, 3500) for row in _make_race(rng, time)]
    reports = []
    for row in rows:
        report = dict(zip(REPORT_FIELDS, row, strict=True))
        if rng.random() < 0.1:
            field = rng.choice(REPORT_FIELDS)
            report[field] = (
                None if field == "time_s" else rng.choice([None, -1, 255, -INT_MAX - 1])
            )
        for _ in range(rng.choice([1] * 12 + [2, 3])):
            received_s = row[0] + rng.choice([0] * 10 + [-30, 30, 600, 4000, 9000])
            reports.append(
                {**report, "received_s": received_s, "delivery_no": received_s // 3000}
            )
            report = {**report, "speed": rng.choice([report["speed"], 60, None])}
    rng.shuffle(reports)
    return reports


def _make_lines(rng, reports):
    lines = []
    for line_id, report in enumerate(reports):
        fields = [
            "" if report[name] is None else str(report[name]) for name in REPORT_FIELDS
        ]
        while rng.random() < 0.2:
            index = rng.randrange(len(fields))
            fields[index] = rng.choice(_NUMBER_FORMATS).format(fields[index])
        fields = rng.choice(
            [fields] * 30 + [[], ["  "], fields[:5], fields[:7], [*fields, "x" * 5000]]
        )
        lines.append(
            {
                "line_id": line_id,
                "file_name": rng.choice(
                    ["a.csv", "A.csv", "a.csv ", "", "_b/c=d%20*.csv"]
                ),
                "delivery_no": report["delivery_no"],
                "raw_line": ",".join(fields),
            }
        )
    lines[0]["raw_line"] = "\N{BYTE ORDER MARK}5,1,100,3,4,0,50,264000"
    return lines


def _make_corrections(rng, reports):
    corrections = []
    for correction_id in range(500):
        target = rng.choice(reports[:400])
        retracted = rng.random() < 0.3
        payload = {} if retracted else rng.choice([target, rng.choice(reports)])
        correction = {
            **payload,
            "correction_id": correction_id,
            "issued_s": rng.randrange(3),
            "retracted": retracted,
            "vid": rng.choice([target["vid"]] * 9 + [999]),
            "time_s": rng.choice([target["time_s"]] * 19 + [90000]),
            "speed": rng.choice([10, 55, 100, None]),
        }
        corrections += [correction] * rng.choice([1, 1, 2])
    return corrections


def _make_vehicles(rng, reports):
    classes = [
        "car",
        " Van ",
        "TRUCK",
        "motorbike",
        "motorbi\N{KELVIN SIGN}e",
        "\tcar",
        "",
        None,
    ]
    dates = [datetime.date(2021, 12, 31), datetime.date(2022, 1, 1), None]
    reported_vids = sorted({report["vid"] for report in reports} - {None})
    return [
        {
            "vid": vid,
            "vehicle_class": rng.choice(classes),
            "registered_on": rng.choice(dates),
        }
        for vid in reported_vids[3:]
    ]


def _make_sections():
    columns = ["window_seconds", "start_segment", "end_segment", "speed_limit", "dir"]
    rows = [
        (600, 47, 52, 55, 0),
        (600, 47, 52, 55, 0),
        (7, 50, 50, 0, 1),
        (INT_MAX, -INT_MAX - 1, INT_MAX, -5, 0),
        (900, 101, 300, 20, 0),
        (600, 52, 47, 55, 0),
        (0, 47, 52, 55, 0),
        (-60, 47, 52, 55, 0),
        (600, 47, None, 55, 0),
    ]
    return [
        {"section_id": section_id, **dict(zip(columns, values, strict=True))}
        for section_id, values in enumerate(rows)
    ]


def _make_events(rng):
    # Cluster timestamps around the Unix epoch and a North American daylight saving time gap.
    base_times = [datetime.datetime(1970, 1, 1), datetime.datetime(2024, 3, 10, 2, 30)]
    events = []
    for event_id in rng.sample(range(400), 400):
        offset = datetime.timedelta(
            seconds=rng.randrange(-9000, 9000, 900) - rng.random()
        )
        event = {
            "event_id": event_id,
            "ts": rng.choice([rng.choice(base_times) + offset] * 19 + [None]),
            "user_id": rng.choice([*range(8, 12), None]),
            "event_type": rng.choice(["view", "View", "view ", None]),
            "value": rng.choice(
                [-1.0, 0.1, 2.5] * 9 + [None, float("nan"), float("inf")]
            ),
        }
        events += [event] * rng.choice([1, 1, 2])
    return events
