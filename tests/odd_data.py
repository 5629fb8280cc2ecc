"""Synthetic datasets that consist mostly of edge cases, including deliberately corrupted values.

Values are sampled from small pools, so that ties, duplicates and boundary values are common. The polls
span a daylight saving time transition in New York.
"""

import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from skyledger import schemas
from skyledger.sources.datasets import DATASETS
from tests.builders import INF, NAN, NOW, make_arrow_table

COUNTRY_NAMES = [
    "Arland",
    "arland",
    "Arlandia",
    "Arland ",
    "Ébor",
    "Жерия",
    'O"Quo, </script>',
    "\U0001d54fenia",
    "Ｚeta",
    "",
]
COUNTRIES = [
    *COUNTRY_NAMES,
    *COUNTRY_NAMES[:3] * 4,
    " Arland\t",
    "　Ébor\xa0",
    " Жерия\x85",
    "None",
    " None ",
    "\n",
    None,
]
ICAO24_ADDRESSES = [
    *["000000"] * 6,
    "00a001",
    "00A001",
    " 00a001",
    "1e5000",
    "",
    *(f"b{n:05}" for n in range(8)),
]
CALLSIGNS = [
    "TST1    ",
    "\tTST2",
    "None",
    "",
    None,
    'a,"b"\\',
    "x\r\ny",
    "x\ry\n",
    "#1",
    "007",
    " ",
    "\\",
    '"',
]
FEEDS = ["north", "north", "North", "süd/1 %41=", ""]
COORDINATES = [
    (50.0, 10.0),
    (50.0, 10.0),
    (-0.005, -0.005),
    (10.0, 179.99),
    (10.0, -179.99),
    (89.99, 0.0),
    (89.99, 140.0),
]

MALFORMED_BODIES = [
    None,
    "",
    "<html>503</html>",
    '{"time": 1, "states": [["a",',
    '{"time": 1, "states": []} trailing',
    "null",
    "[]",
    "42",
    '{"time": 1}',
    '{"time": 1, "States": [[1]]}',
    '{"time": 1, "states": null}',
    '{"time": "1.9", "states": []}',
    '{"time": 1, "states": "[[1]]"}',
    '{"time": 1, "states": {"a": 1}}',
    '{"time": 1, "states": [null, 5, "x", [], [{"a": 1}, [2], true]]}',
]

FIRST_POLL_TIME = datetime(2026, 3, 7, 17)
NUM_POLLS = 100


def _to_epoch(timestamp: datetime) -> int:
    return int(timestamp.replace(tzinfo=UTC).timestamp())


def _maybe_inject_edge_case(
    rng: random.Random, default: object, *edge_cases: object, rate: float = 0.2
) -> object:
    return rng.choice(edge_cases) if rng.random() < rate else default


def _generate_poll_times(rng: random.Random) -> list[datetime]:
    poll_times = (
        FIRST_POLL_TIME + timedelta(minutes=30 * poll)
        for poll in range(NUM_POLLS)
        if rng.random() < 0.8
    )
    return [
        poll_time + timedelta(seconds=rng.choice([0, 0, 7.25, 1799]))
        for poll_time in poll_times
    ]


def _generate_report(rng: random.Random, poll_epoch: int) -> dict:
    position_time = poll_epoch - _maybe_inject_edge_case(
        rng, rng.choice([0, 0, 60, 61]), 900, 1800, 1801, 3600, 3601, -3600, -3601
    )
    latitude, longitude = (
        coordinate + rng.choice([0, 0, 0.01, -0.01, -0.02])
        for coordinate in rng.choice(COORDINATES)
    )
    return {
        "icao24": _maybe_inject_edge_case(
            rng, rng.choice(ICAO24_ADDRESSES), None, rate=0.01
        ),
        "callsign": rng.choice(CALLSIGNS),
        "origin_country": rng.choice(COUNTRIES),
        "time_position": _maybe_inject_edge_case(
            rng, position_time, None, None, 0, -301, 10**15, rate=0.06
        ),
        "last_contact": _maybe_inject_edge_case(
            rng,
            position_time + _maybe_inject_edge_case(rng, 0, 600, 601, 900, 901),
            None,
            rate=0.1,
        ),
        "longitude": _maybe_inject_edge_case(
            rng, longitude, None, NAN, -180.0, 181.0, rate=0.06
        ),
        "latitude": _maybe_inject_edge_case(
            rng, latitude, None, NAN, -90.0, INF, rate=0.06
        ),
        "baro_altitude": _maybe_inject_edge_case(
            rng, rng.choice([9600.0, 9899.75, 9900.0]), None, NAN, 0.0, -0.0, 15000.25
        ),
        "on_ground": rng.choice([False, False, False, True, True, None]),
        "velocity": _maybe_inject_edge_case(
            rng,
            _maybe_inject_edge_case(
                rng, rng.randrange(2000) / 8, None, NAN, 350.0, 350.25
            ),
            -1.0,
            rate=0.01,
        ),
        "true_track": _maybe_inject_edge_case(rng, 90.0, None, INF, -INF),
        "vertical_rate": _maybe_inject_edge_case(
            rng, float(rng.randrange(-9, 9)), None, NAN
        ),
        "sensors": rng.choice([None, None, [], [1, -2]]),
        "geo_altitude": _maybe_inject_edge_case(rng, 9800.0, None, INF),
        "squawk": rng.choice(["0012", "7600", "7700", None]),
        "spi": rng.choice([False, True, None]),
        "position_source": rng.choice([0, 3, None]),
    }


def _generate_state_vector(rng: random.Random, poll_epoch: int) -> list:
    """Generate a raw state vector, randomly corrupted to simulate bad feed data."""
    state = []
    for name, value in _generate_report(rng, poll_epoch).items():
        if isinstance(value, float) and not abs(value) < INF:
            value = str(value)
        elif name in ("on_ground", "spi"):
            value = _maybe_inject_edge_case(
                rng, value, 0, 1, 0.0, -2.5, "", "false", [], rate=0.1
            )
        elif name == "sensors":
            value = _maybe_inject_edge_case(rng, value, "[1]", [1.5], ["1"], [2**40], 7)
        elif isinstance(value, int | float):
            value = _maybe_inject_edge_case(
                rng,
                value,
                str(value),
                float(value),
                "n/a",
                "",
                "12f",
                "1e999",
                True,
                [1],
                rate=0.08,
            )
        state.append(value)
    return state[: _maybe_inject_edge_case(rng, 17, 0, 8, 12, 16, rate=0.04)]


def _body(rng: random.Random, poll_epoch: int) -> str | None:
    states = [
        _generate_state_vector(rng, poll_epoch)
        for _ in range(rng.choice([1, 3, 12, 25]))
    ]
    states += _maybe_inject_edge_case(
        rng, [], [[*states[0], *[0] * 18]], [None], rate=0.06
    )
    body = {"states": states, "note": {"states": 1}, "time": poll_epoch}
    return _maybe_inject_edge_case(
        rng,
        json.dumps(
            body, indent=rng.choice([None, 1]), ensure_ascii=poll_epoch % 2 == 0
        ),
        *MALFORMED_BODIES,
    )


def _generate_bronze_rows(rng: random.Random) -> list[dict]:
    rows, body = [], None
    for index, poll_time in enumerate(
        sorted(_generate_poll_times(rng) + _generate_poll_times(rng))
    ):
        body = _maybe_inject_edge_case(
            rng, _body(rng, _to_epoch(poll_time)), body, rate=0.15
        )
        file_name = _maybe_inject_edge_case(
            rng,
            f"flights_{index}.json",
            "Flights_1.json",
            "flights_1.json.bak",
            "flightsX.json",
        )
        feed = rng.choice(FEEDS)
        rows.append(
            {
                "snapshot_id": index**3,
                "feed": feed,
                "file_name": file_name,
                "landed_at": poll_time,
                "payload": body,
            }
        )
    return rows


def _generate_archive_rows(rng: random.Random) -> list[dict]:
    return [
        {
            "snapshot_id": 2**60 + index,
            "pos": pos,
            "snapshot_time": _to_epoch(poll_time),
            **_generate_report(rng, _to_epoch(poll_time)),
        }
        for index, poll_time in enumerate(_generate_poll_times(rng))
        for pos in range(rng.choice([1, 15, 40]))
    ]


def _silver(rng: random.Random) -> tuple[list[dict], list[dict]]:
    files, rows = [], []
    for snapshot_id, poll_time in enumerate(_generate_poll_times(rng), -5):
        header = [
            name for name in reversed(schemas.SILVER_COLUMNS) if rng.random() > 0.02
        ]
        if rng.random() > 0.05:
            files.append(
                {
                    "snapshot_id": snapshot_id,
                    "feed": rng.choice(FEEDS),
                    "written_at": poll_time,
                    "column_names": header,
                }
            )
        reports = [
            {"snapshot_id": snapshot_id, **_generate_report(rng, _to_epoch(poll_time))}
            for _ in range(rng.choice([0, 1, 2, 9]))
        ]
        rows += reports * _maybe_inject_edge_case(rng, 1, 2, rate=0.1)
    return files, rows


def _generate_window_start(rng: random.Random) -> datetime:
    days = rng.choice([0, 0, 1, 1, rng.randrange(40)])
    return NOW - timedelta(days=days, minutes=rng.choice([0, 0, 5, -5, 930, 1080]))


def _generate_measures(rng: random.Random) -> dict:
    return {
        "total_flights": rng.choice([0, 1, 1, 2, 9]),
        "avg_velocity": _maybe_inject_edge_case(
            rng, 0.12, 0.13, 0.125, 1.015, -0.25, 0.0, None, NAN, INF, rate=0.5
        ),
        "max_velocity": _maybe_inject_edge_case(rng, 250.0, 0.0, None, NAN, INF),
        "avg_altitude": _maybe_inject_edge_case(rng, 9000.1, 9000.2, -0.1, None, NAN),
        "on_ground_count": _maybe_inject_edge_case(rng, 0, 1),
    }


def _staging(rng: random.Random) -> list[dict]:
    keys = sorted(
        {
            (
                _generate_window_start(rng),
                rng.choice([*COUNTRY_NAMES, *COUNTRY_NAMES[:2] * 4]),
            )
            for _ in range(900)
        }
    )
    delays = [timedelta(minutes=minutes) for minutes in (-10, 0, 0, 31.001, 1440, 1500)]
    return [
        {
            "window_start": start,
            "origin_country": country,
            "load_time": start + rng.choice(delays),
            **_generate_measures(rng),
        }
        for start, country in keys
        if country != "Arlandia" or start.date() != NOW.date()
    ]


def _generate_gold_rows(rng: random.Random) -> list[dict]:
    invalid_timestamps = [
        None,
        "",
        "NaT",
        " 2026-03-09",
        "2026-02-30",
        "2026-03-09T12:00:00",
        "2026-03-09 24:00:00",
    ]
    invalid_timestamps += [
        "2026-3-9",
        "17730576000",
        "-300",
        "2026-03-09\n",
        "１７７３",
    ]
    rows = []
    for batch_id in range(40):
        for line_no in range(1, rng.choice([2, 8, 30])):
            start = _generate_window_start(rng)
            raw_start = _maybe_inject_edge_case(
                rng,
                rng.choice([str(start), str(_to_epoch(start)), str(start.date())]),
                *invalid_timestamps,
                "7",
            )
            batch_metadata = {
                "batch_id": batch_id,
                "line_no": line_no,
                "produced_at": FIRST_POLL_TIME + timedelta(hours=batch_id),
            }
            country = _maybe_inject_edge_case(
                rng, rng.choice(COUNTRY_NAMES[:4]), None, "Newland"
            )
            rows.append(
                {
                    **batch_metadata,
                    "window_start": raw_start,
                    "origin_country": country,
                    **_generate_measures(rng),
                }
            )
    return rows + rows[::5]


def _generate_search_rows(rng: random.Random) -> list[dict]:
    search_terms = [
        *COUNTRIES,
        "A",
        "ARL",
        "arlandi",
        "ebor",
        "É",
        "ж",
        "%",
        "Ar_and",
        ".*",
        "\U0001d54f",
        "Arland" * 500,
    ]
    offsets = [
        timedelta(minutes=minutes) for minutes in (0, 0, 1e-6, -1e-6, 31.001, 60)
    ]
    return [
        {
            "search_id": n,
            "searched_at": _generate_window_start(rng) + rng.choice(offsets),
            "search_text": rng.choice(search_terms),
        }
        for n in range(400)
    ]


def generate_edge_case_datasets(seed: int = 1) -> dict[str, list[dict]]:
    """Generate the rows of every dataset in random order, keyed by dataset name."""
    rng = random.Random(seed)
    silver_files, silver_rows = _silver(rng)
    datasets = {
        "bronze_snapshots": _generate_bronze_rows(rng),
        "state_vectors": _generate_archive_rows(rng),
        "silver_files": silver_files,
        "silver_states": silver_rows,
        "gold_batches": _generate_gold_rows(rng),
        "staging_metrics": _staging(rng),
        "country_searches": _generate_search_rows(rng),
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in datasets.items()}


def write_datasets(output_dir: Path, datasets: dict[str, list[dict]]) -> str:
    """Write one Parquet file per dataset and return the directory. Omitted datasets are written with no rows."""
    for name, schema in DATASETS.items():
        pq.write_table(
            make_arrow_table(schema, datasets.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
