"""A small mission dataset of edge cases. All of the data, including the corrupt files, is synthetic."""

import io
import math
import random
import zipfile
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

# The second period spans the daylight saving time gap in the test session's time zone.
PERIOD_STARTS = [
    datetime(2011, 1, 3, 23, 30),
    datetime(2015, 3, 8, 1, 0),
    datetime(2024, 12, 20, 14, 30),
]
PERIOD_MINUTES = 260
MICRO, SECOND, MINUTE, HOUR = (
    timedelta(seconds=seconds) for seconds in (1e-6, 1, 60, 3600)
)
_BOUNDARY_OFFSETS = [(0 * MICRO, 0 * MICRO), (2 * MICRO, 0 * MICRO), (0 * MICRO, MICRO)]


def write_mission_tables(output_dir: Path, layers_from: str, seed: int = 7) -> None:
    """Write all mission tables as Parquet, reusing the schemas and model layers in the ``layers_from`` directory."""
    rng = random.Random(seed)
    tables = {
        "telemetry": _samples(rng),
        "anomaly_labels": _labels(rng),
        "anomaly_types": _CATALOGUE,
        "channels": _DATA_SHEETS,
        "extract_requests": _requests(rng),
        "detector_scores": _generate_scores(rng),
        "channel_archives": _generate_archives(rng),
        "side_files": _SIDE_FILES,
    }
    for name, rows in tables.items():
        schema = pq.read_schema(Path(layers_from, f"{name}.parquet"))
        records = [
            dict(zip(schema.names, row, strict=True))
            for row in rng.sample(rows, len(rows))
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    pq.write_table(
        pq.read_table(Path(layers_from, "model_layers.parquet")),
        output_dir / "model_layers.parquet",
    )


def build_zip(**members: str | bytes) -> bytes:
    """Build an in-memory zip archive with the members in the given order."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def _random_timestamp(rng: random.Random) -> datetime:
    start = rng.choice(PERIOD_STARTS) + rng.randrange(PERIOD_MINUTES) * MINUTE
    return (
        start
        + rng.choice([0, 0, 1, 30_000_000, 59_999_999, rng.randrange(60_000_000)])
        * MICRO
    )


def _samples(rng: random.Random) -> list[tuple]:
    rows = []

    def add_sample(channel: int, ts: datetime | None, reading: float | None) -> None:
        delay = rng.choices(
            [MINUTE, HOUR, HOUR + MICRO, -SECOND, 50_000 * HOUR], [90, 3, 3, 1, 3]
        )[0]
        rows.append((channel, ts, reading, (ts or PERIOD_STARTS[1]) + delay))

    for channel, count in {12: 1500, 15: 300, 16: 200, 46: 60, 75: 9, 101: 80}.items():
        for _ in range(count):
            reading = rng.gauss(channel, 1) + rng.choices([0, 6, -40], [90, 9, 1])[0]
            add_sample(
                channel,
                _random_timestamp(rng),
                rng.choices([reading, None, math.nan, math.inf], [94, 2, 2, 2])[0],
            )
    for channel, ts, reading, _ in rng.sample(rows, 120):
        add_sample(channel, ts, rng.choice([reading, rng.gauss(channel, 1)]))
    for i, micros in enumerate([-1, 0, 1, 2, 999_999, 1_000_000, 1_000_001, 1_000_002]):
        add_sample(41, PERIOD_STARTS[1] + micros * MICRO, 2.0**i)
    for step in range(200):
        add_sample(13, PERIOD_STARTS[1] + 45 * step * SECOND, math.sin(step / 9))
        add_sample(55, _random_timestamp(rng), 5.0)
    for channel, ts, reading in [
        (76, PERIOD_STARTS[0], 1.5),
        (20, PERIOD_STARTS[2], math.nan),
        (20, PERIOD_STARTS[2] + HOUR, -math.inf),
        (30, None, 2.0),
        (16, None, 16.0),
        (75, datetime(2011, 1, 4, 1), None),
        (40, datetime(2013, 5, 5, 5), math.nan),
        (40, datetime(2024, 12, 20, 18), 4.0),
    ]:
        add_sample(channel, ts, reading)
    return rows + rng.sample(rows, 60)


def _labels(rng: random.Random) -> list[tuple]:
    channel_names = [f"channel_{channel}" for channel in (12, 12, 12, 13, 15, 16, 99)]
    channel_names += [
        None,
        "",
        "Channel_12",
        "channel_012",
        "12",
        "all",
        "channel_13 ",
        "channel_channel_15",
    ]
    rows = []
    for _ in range(70):
        start = _random_timestamp(rng)
        duration = rng.choices(
            [0 * SECOND, 20 * SECOND, 3 * MINUTE, 50 * MINUTE, -5 * MINUTE],
            [3, 6, 6, 1, 2],
        )[0]
        anomaly_id = rng.choice([None, *(f"id_{i}" for i in range(14))])
        rows.append((anomaly_id, rng.choice(channel_names), start, start + duration))
    no_telemetry_ts = datetime(2019, 1, 1)
    rows += [
        ("id_1", "channel_12", None, PERIOD_STARTS[2] + 4 * HOUR),
        ("id_2", "channel_12", PERIOD_STARTS[0] + 10 * MINUTE, None),
        (
            "id_3",
            "channel_15",
            PERIOD_STARTS[0] + 4 * HOUR,
            PERIOD_STARTS[1] + 25 * MINUTE,
        ),
        (
            "id_4",
            "channel_16",
            PERIOD_STARTS[2] + 160 * MINUTE,
            PERIOD_STARTS[2] + 200 * MINUTE,
        ),
        ("touch_a", "channel_1", no_telemetry_ts, no_telemetry_ts + HOUR),
        ("touch_b", "channel_1", no_telemetry_ts + HOUR, no_telemetry_ts + 2 * HOUR),
        (
            "apart",
            "channel_1",
            no_telemetry_ts + 2 * HOUR + MICRO,
            no_telemetry_ts + 3 * HOUR,
        ),
    ]
    rows += rng.sample(rows, 6)
    return [(3 * i + 1, *row) for i, row in enumerate(rows)]


_CATALOGUE = [
    (i, *entry, None)
    for i, entry in enumerate(
        [
            ("id_0", "Bus sag", "Load step"),
            ("id_0", "Never first", "Never first"),
            ("id_1", "bus sag", None),
            ("id_2", "Bus sag ", "ΔT creep"),
            ("id_3", "Écart", "Load step"),
            ("id_4", None, "Orphan"),
            ("id_4", "Second", "Second"),
            ("id_5", "Unknown", "Unknown"),
            ("id_6", "\U0001f6f0 orbit", "\uff21 wide"),
            ("id_7", "\uff21 wide", "\U0001f6f0 orbit"),
            ("id_8", "", ""),
            (None, "Unfiled", "Unfiled"),
            ("unused", "Withdrawn", "Withdrawn"),
        ]
    )
]

_DATA_SHEETS = [
    (channel, None, None, nominal, spread)
    for channel, nominal, spread in [
        (12, 12.0, 1.0),
        (13, 0.0, 0.25),
        (15, 15.0, 2.0),
        (16, math.nan, 1.0),
        (20, 0.0, 1.0),
        (46, 46.0, math.inf),
        (55, 5.0, 0.0),
        (75, 75.0, None),
        (77, None, None),
        (101, 101.0, 1.0),
    ]
]


def _requests(rng: random.Random) -> list[tuple]:
    channel_lists = [
        "12",
        "12, 13,16",
        " 15,,012, 12 ,",
        "99,55",
        "",
        " , ",
        "12,bus",
        "12,-3",
        "1" * 19,
        None,
    ]
    resample_rules = [
        None,
        "",
        "10s",
        "1min",
        "7min",
        "013s",
        "7h",
        "0min",
        "5 minutes",
        "1d",
        "1min\n",
    ]
    rows = []
    for _ in range(90):
        start = _random_timestamp(rng)
        end = start + rng.choice([HOUR, HOUR, 0 * HOUR, -MINUTE, 50_000 * HOUR])
        channels = rng.choices(channel_lists, [6, 6, 6, 3, 1, 1, 1, 1, 1, 1])[0]
        rows.append(
            (
                channels,
                start,
                end,
                rng.choice(resample_rules),
                rng.choice([None, -1, 0, 1, 2, 7]),
            )
        )
    rows += [
        ("41", PERIOD_STARTS[1] + start, PERIOD_STARTS[1] + SECOND + end, "1min", None)
        for start, end in _BOUNDARY_OFFSETS
    ]
    rows += [
        ("12", None, PERIOD_STARTS[2], None, 1),
        ("12", PERIOD_STARTS[0], None, None, 1),
    ]
    return [(i, *row) for i, row in enumerate(rows)]


def _generate_scores(rng: random.Random) -> list[tuple]:
    starts = [_random_timestamp(rng) for _ in range(40)] + [
        PERIOD_STARTS[1] - 30 * MINUTE,
        PERIOD_STARTS[1] - 4 * MINUTE,
    ]
    epochs_by_run = {1: range(1, 15), 2: [-3, 1, 2, 63, 64, 130], 3: range(1, 9)}
    rows = [
        (
            run,
            epoch,
            start,
            rng.choice(
                [rng.random()] * 6 + [0.0, 1.0, 0.5, 7 / 199, None, math.nan, 1.5, -0.1]
            ),
        )
        for run, epochs in epochs_by_run.items()
        for epoch in epochs
        for start in rng.sample(starts, 30)
    ]
    rows += [(4, epoch, datetime(2020, 1, 1), 0.25) for epoch in range(1, 9)] + [
        (5, 1, starts[0], None)
    ]
    return rows + rng.sample(rows, 40)


def _generate_archives(rng: random.Random) -> list[tuple]:
    def generate_csv_rows(count: int, tz_suffix: str = "Z") -> str:
        timestamps = (
            PERIOD_STARTS[1] + rng.randrange(1_500_000) * 1000 * MICRO
            for _ in range(count)
        )
        return "".join(
            f"{ts.isoformat()}{tz_suffix},{rng.gauss(0, 1):.4f}\n" for ts in timestamps
        )

    edge_case_records = (
        "2015-03-08 01:00:00,1e2\r\n\r\n2015-03-08T03:00:00.1234567+02:00,-.5\r\n2015-03-08 01:00:00,7\r\n"
        "2015-02-30 01:00:00,1\r\n2015-03-08 24:00:00,1\r\n2015-03-08,1\r\n,1\r\n 2015-03-08 01:01:00,1\r\n"
        '2015-03-08 01:02:00,OVER\r\n2015-03-08 01:03:00,NaN\r\n2015-03-08 01:04:00\r\n2015-03-08 01:05:00,"1,5"\r\n'
        "2015-03-08 01:06:00,1e999\r\n2015-03-08 01:07:00, 3\r\n2015-03-08 01:08:00,3d\r\n2015-03-07T20:09:00-05:00,+4."
    )
    valid_zip = build_zip(a="time,value\n" + generate_csv_rows(30))
    return [
        (
            1,
            "channel_13.zip",
            build_zip(
                **{
                    "c.csv": "\ufefftime,value\r\n" + edge_case_records,
                    "notes/relevé.txt": "ok",
                }
            ),
        ),
        (1, "channel_1.zip", build_zip(a="timestamp,raw\n" + generate_csv_rows(150))),
        (
            1,
            "channel_2.zip",
            build_zip(a="date,time,channel_2\nx,2015-03-08 01:10:00,2.5\n"),
        ),
        (1, "channel_3.zip", build_zip(a="value,datetime\n8,2015-03-08 01:11:00\n")),
        (
            1,
            "channel_4.zip",
            build_zip(a="date,time,raw\n2015-03-08,2015-03-08 01:12:00,9\n"),
        ),
        (1, "channel_10.zip", build_zip(a="time,value\n")),
        (1, "channel_07.zip", valid_zip),
        (1, "CHANNEL_5.ZIP", valid_zip),
        (1, "../channel_6.zip", valid_zip),
        (
            2,
            "channel_13.zip",
            build_zip(
                a="time,value\n2015-03-08 01:00:00,11\n2015-03-08 01:00:45,12\nsoon,1\n"
            ),
        ),
        (2, "channel_2.zip", valid_zip[:-25]),
        (2, "channel_3.zip", b""),
        (2, "channel_4.zip", build_zip()),
        (2, "channel_5.zip", build_zip(a="tick,value\n1,2\n")),
        (2, "channel_6.zip", build_zip(a="time\n2015-03-08 01:00:00\n")),
        (2, "channel_7.zip", build_zip(a='time,value\n2015-03-08 01:00:00,"1\n')),
        (2, "channel_8.zip", build_zip(a="time,value\n2015-03-08 01:00:00,1,2\n")),
        (2, "channel_9.zip", build_zip(a="")),
        (3, "channel_21.zip", b"transfer aborted"),
        (3, "channel_3.zip", valid_zip),
        (
            4,
            "channel_12.zip",
            build_zip(a="time,channel_12\n" + generate_csv_rows(40, "+00:00")),
        ),
        (5, "channel_12.zip", build_zip(a="tick,value\n1,2\n")),
        (6, "readme.zip", valid_zip),
    ]


_LABEL_HEADER = "ID,Channel,StartTime,EndTime\n"
_SIDE_FILES = [
    (
        1,
        "labels.csv",
        "\ufeffEndTime,Note,ID,Channel,StartTime\r\n"
        '2015-03-08T01:04:00Z,"two\r\nlines, ""quoted""",id_1,channel_013 ,2015-03-08 01:02:00\r\n\r\n'
        "2015-03-08 01:00:00,,,Channel 7,2015-03-08 01:20:00\r\n2015-03-08 01:30:00,short\r\n",
    ),
    (2, "labels.csv", "StartTime,EndTime\n2015-03-08 01:00:00,2015-03-08 01:00:00"),
    (
        3,
        "labels.csv",
        _LABEL_HEADER
        + "a,1,2024-12-20 14:00:00,2024-12-20 16:00:00\nb,2,pending,\nc,3,,##:##\n",
    ),
    (5, "labels.csv", _LABEL_HEADER),
    (6, "labels.csv", ""),
    (7, "labels.csv", _LABEL_HEADER + 'x,"cut off'),
    (
        1,
        "anomaly_types.csv",
        "ID,Class,Subclass\nid_0,Old,Old\nnew_1,First,\nnew_1,Second,Second\n,None,None\n",
    ),
    (3, "anomaly_types.csv", 'Subclass,ID,Class,Remark\n,id_0,"New, improved"\n'),
    (4, "anomaly_types.csv", "ID,Class\nid_1,Incomplete\n"),
    (7, "anomaly_types.csv", "ID,Class,Subclass\nid_2,Too,Many,Fields\n"),
    (
        1,
        "channels.csv",
        "\n\nChannel,Unit\n" + "".join(f" channel_{i},µA\n" for i in range(8)),
    ),
    (2, "telecommands.csv", 'Command\n""\ncmd_1\n'),
    (8, "handover.txt", "nothing to report"),
]
