"""Builders for small test tables. All data is synthetic, including usernames and corrupted text."""

import csv
import io
import math
import random
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from eventlake.functions.clock import (
    SECONDS_PER_DAY,
    MIN_EPOCH_SECONDS,
    SECONDS_PER_HOUR,
    MAX_EPOCH_SECONDS,
)
from eventlake.schemas import SALE_SCHEMA

# 2023-10-20 00:00:00 UTC.
START_TS = 1_697_760_000

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_SALE_FIELDS = {name: pa.string() for name in SALE_SCHEMA.names} | {
    "price_paid": pa.int32(),
    "transaction_date": _TIMESTAMP_TYPE,
}
SCHEMAS = {
    "sensor_readings": pa.schema(
        {
            "asset_number": pa.string(),
            "ts": pa.int64(),
            "sensor_value": pa.float64(),
            "description": pa.string(),
            "folder_year": pa.int32(),
            "folder_month": pa.int32(),
            "folder_day": pa.int32(),
            "landed_at": _TIMESTAMP_TYPE,
        }
    ),
    "landing_files": pa.schema(
        {
            "file_path": pa.string(),
            "landed_at": _TIMESTAMP_TYPE,
            "csv_text": pa.string(),
        }
    ),
    "workspace_users": pa.schema({"user_id": pa.int64(), "user_name": pa.string()}),
    "sandbox_deletes": pa.schema(
        {
            "request_id": pa.int64(),
            "user_id": pa.int64(),
            "asset_number": pa.string(),
            "from_ts": pa.int64(),
            "to_ts": pa.int64(),
        }
    ),
    "property_sales": pa.schema(_SALE_FIELDS),
    "property_csv_lines": pa.schema({"line_no": pa.int64(), "csv_line": pa.string()}),
    "property_changes": pa.schema(
        {
            "change_id": pa.int64(),
            "published_at": _TIMESTAMP_TYPE,
            "record_status": pa.string(),
        }
        | _SALE_FIELDS
    ),
}

_COMMON_ASSETS = ["40117", "40117", "40117", "7", "12", "300"]
_EDGE_CASE_ASSETS = [
    None,
    "",
    " ",
    "040117",
    " 40117 ",
    "+40117",
    "40117.0",
    "40117\n",
    "07",
    "-0",
    "0",
    "09300",
    "9300",
]
_EDGE_CASE_ASSETS += ["#N/A", "1é", "1" * 30, str(2**63 - 1), str(-(2**63))]
_EDGE_CASE_TIMESTAMPS = [
    None,
    -1,
    0,
    -SECONDS_PER_DAY,
    2**63 - 1,
    -(2**63),
    MIN_EPOCH_SECONDS - 1,
    MAX_EPOCH_SECONDS + 1,
    START_TS * 1_000 + 999,
]
_EDGE_CASE_TIMESTAMPS += [
    MIN_EPOCH_SECONDS + 400 * SECONDS_PER_DAY,
    -12_219_724_800,
    MAX_EPOCH_SECONDS - 2 * SECONDS_PER_DAY,
]
_EDGE_CASE_VALUES = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    -1.0,
    0.0,
    1.0,
    0.9,
    0.95,
    5.5,
]
_NOTES = [
    "",
    "  ",
    "ok",
    " padded ",
    'said "no", twice',
    "back\\slash\\",
    "two\nlines",
    "cr\r\nlf\rcr",
]
_NOTES += ["点検 🔧", "\uffff"]
_ASSET_MENTIONS = {
    "7": "ASSET: 12 and asset: 0555",
    "12": "asset:  7",
    "07": "subasset: 9300x",
    "0": "aſset: 300",
}
_ASSET_MENTIONS |= {None: "asset: 77", "300": "x" * 20_000 + " asset: 88"}
_STREETS = [
    "HIGH STREET",
    "High Street ",
    "HIGH STRET",
    "HIHG STREET",
    "HIGH ST",
    "CAFÉ ROW",
    "CAFE ROW",
]
_STREETS += ["A", "ABC", "", None]
_POSTCODES = [
    "QX1 2AB",
    "QX1 2AB",
    "qx12ab",
    " QX12 3AB",
    "Q1A 3ZZ",
    "QX1",
    "QXX1 2AB",
    "",
    None,
]


def at(seconds: float) -> datetime:
    """Convert epoch seconds to a UTC datetime."""
    return datetime(1970, 1, 1, tzinfo=UTC) + timedelta(seconds=seconds)


def reading(asset, ts, value=0.5, note=None, landed: float | None = None) -> tuple:
    """Build a ``sensor_readings`` row in its landing-date partition. ``landed`` defaults to a minute after ``ts``."""
    landed_at = at(ts + 60 if landed is None else landed)
    return (
        asset,
        ts,
        value,
        note,
        landed_at.year,
        landed_at.month,
        landed_at.day,
        landed_at,
    )


def sale(sale_id, price, day: str | None, **columns) -> tuple:
    """Build a ``property_sales`` row."""
    date = day and datetime.fromisoformat(day).replace(tzinfo=UTC)
    row = {"id": sale_id, "price_paid": price, "transaction_date": date, **columns}
    return tuple(row.get(name) for name in SALE_SCHEMA.names)


def create_arrow_table(table_name: str, rows: Sequence[Sequence]) -> pa.Table:
    """Create an Arrow table from rows using the named table's schema."""
    schema = SCHEMAS[table_name]
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def create_dataframe(
    spark: SparkSession, table_name: str, rows: Sequence[Sequence]
) -> DataFrame:
    """Create a DataFrame from rows using the named table's schema."""
    return spark.createDataFrame(create_arrow_table(table_name, rows))


def write_tables(
    data_dir: Path, tables: Mapping[str, Sequence[Sequence]], num_files: int = 3
) -> str:
    """Write each table as ``num_files`` Parquet files under ``data_dir`` and return that directory's path."""
    for name, rows in tables.items():
        (data_dir / f"{name}.parquet").mkdir(parents=True)
        for part in range(num_files):
            pq.write_table(
                create_arrow_table(name, rows[part::num_files]),
                data_dir / f"{name}.parquet" / f"{part}.parquet",
            )
    return str(data_dir)


def write_landing_file(root: Path, name: str, text: str, day: int = 5) -> str:
    """Atomically write a file to the landing partition for a day in October 2023 and return its relative path."""
    path = root / f"year=2023/month=10/day={day:02}" / name
    path.parent.mkdir(parents=True, exist_ok=True)
    temp_path = path.with_name(".draft")
    temp_path.write_bytes(text.encode())
    temp_path.replace(path)
    return str(path.relative_to(root))


def csv_line(fields: Sequence, quoting: int = csv.QUOTE_MINIMAL) -> str:
    """Format fields as a CSV line without the line terminator."""
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerow(fields)
    return buffer.getvalue().removesuffix("\r\n")


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate all tables with frequent nulls, ties, duplicates and boundary values, plus one hot key."""
    rng = random.Random(seed)
    return {
        "sensor_readings": _readings(rng),
        "landing_files": _generate_landing_files(rng),
        "workspace_users": list(
            enumerate(
                ["a.b@x", "A_B.X", "é._a@b", "É._a@b", "é", "@@", "", " 漢字 ٣ "]
            )
        ),
        "sandbox_deletes": [
            _request(rng, request_id)
            for request_id in rng.sample(range(-50, 10**12), 120)
        ],
        "property_sales": _add_duplicates(
            rng, [_generate_sale(rng) for _ in range(700)]
        ),
        "property_csv_lines": [
            (7 * line_no, _generate_download_line(rng)) for line_no in range(400)
        ],
        "property_changes": _add_duplicates(
            rng, [_generate_change_record(rng, change_id) for change_id in range(200)]
        ),
    }


def _add_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    rows = rows + rng.choices(rows, k=len(rows) // 8)
    rng.shuffle(rows)
    return rows


def _maybe_edge_case(
    rng: random.Random, default, edge_cases: Sequence, probability: float = 0.15
):
    return rng.choice(edge_cases) if rng.random() < probability else default


def _generate_timestamp(rng: random.Random) -> int:
    """Generate a timestamp within a second of a half-hour boundary, so intervals often equal a threshold exactly."""
    return START_TS + 1_800 * rng.randrange(18 * 48) + rng.choice([-1, 0, 0, 0, 1])


def _readings(rng: random.Random) -> list[tuple]:
    rows = []
    for _ in range(4_000):
        ts = _generate_timestamp(rng)
        landed = (
            ts
            - ts % (12 * SECONDS_PER_HOUR)
            + rng.choice([3, 12, 12, 12, 36]) * SECONDS_PER_HOUR
            + rng.choice([0, 0, 0.25])
        )
        rows.append(
            reading(
                _maybe_edge_case(rng, rng.choice(_COMMON_ASSETS), _EDGE_CASE_ASSETS),
                _maybe_edge_case(rng, ts, _EDGE_CASE_TIMESTAMPS, 0.05),
                _maybe_edge_case(
                    rng, round(rng.gauss(0.5, 0.05), 2), _EDGE_CASE_VALUES
                ),
                _maybe_edge_case(rng, None, _NOTES, 0.3),
                landed,
            )
        )
    rows += [
        reading(asset, START_TS, note=note) for asset, note in _ASSET_MENTIONS.items()
    ]
    values = [
        value
        for value in rng.choices([0.1, 0.2, 0.3], k=60)
        for _ in range(rng.randint(1, 9))
    ]
    end_ts = START_TS + 18 * SECONDS_PER_DAY
    rows += [
        reading("55", START_TS + 9_000 * (step // 2), value, landed=end_ts)
        for step, value in enumerate(values)
    ]
    rows += [
        reading("56", START_TS + 5_000 * step, 0.25, landed=end_ts)
        for step in range(300)
    ]
    rows += [
        reading("57", end_ts - 30 * SECONDS_PER_DAY + offset, landed=end_ts)
        for offset in (-1, 0, 30 * SECONDS_PER_DAY, 30 * SECONDS_PER_DAY + 1)
    ]
    rows += [
        ("7", START_TS, 0.5, None, *partition, at(START_TS))
        for partition in [(2023, 2, 30), (2023, 13, 1), (0, 0, 0)]
    ]
    return _add_duplicates(rng, rows)


def _generate_landing_files(rng: random.Random) -> list[tuple]:
    files = {}
    for _ in range(40):
        start_ts = (
            START_TS + 11 * SECONDS_PER_DAY + SECONDS_PER_HOUR * rng.randrange(72)
        )
        header = _maybe_edge_case(
            rng,
            "asset,ts,value,comments",
            ["Unit,Epoch,Reading,Remark", "", "\nasset,ts,value,comments"],
        )
        newline = rng.choice(["\n", "\r\n"])
        lines = [
            header,
            *(_generate_landing_line(rng, start_ts) for _ in range(rng.randrange(30))),
        ]
        text = newline.join(lines) + _maybe_edge_case(
            rng, newline, ["", newline * 2], 0.3
        )
        earlier_texts = [text for _, text in files.values()][:4]
        text = _maybe_edge_case(
            rng, text, ["", "\r\n", "asset,ts,value,comments\n", *earlier_texts], 0.4
        )
        name_format = f"events-%Y%m%d_%H0000-s0000{rng.randrange(3)}{rng.choice(['', '', '-r1'])}.csv"
        landed_at = at(
            start_ts
            + rng.choice(
                [SECONDS_PER_HOUR - 0.5, SECONDS_PER_HOUR + 60.5, 30 * SECONDS_PER_HOUR]
            )
        )
        files[at(start_ts).strftime(f"year=%Y/month=%m/day=%d/{name_format}")] = (
            landed_at,
            text,
        )
    return [(path, *file) for path, file in files.items()]


def _generate_landing_line(rng: random.Random, start_ts: int) -> str:
    texts = [*_NOTES, *_ASSET_MENTIONS.values(), *_EDGE_CASE_ASSETS, '"', '""', "\\"]
    edge_case_timestamps = [
        *_EDGE_CASE_TIMESTAMPS,
        "+5",
        " 5",
        "5.0",
        "1e9",
        "x",
        2**63,
    ]
    one_line_texts = [text for text in texts if not set(text or "") & {"\r", "\n"}]
    fields = [
        _maybe_edge_case(rng, rng.choice(_COMMON_ASSETS), one_line_texts, 0.3),
        _maybe_edge_case(
            rng, start_ts + rng.choice([-1, 0, 77, 3_599, 3_600]), edge_case_timestamps
        ),
        _maybe_edge_case(
            rng,
            rng.random(),
            [None, "NaN", "ERR", "0,5", "1e-3", "-.5", "5.", "+1E2", "1e999"],
            0.3,
        ),
        _maybe_edge_case(rng, None, one_line_texts, 0.4),
        "extra",
    ]
    line = csv_line(
        fields[: _maybe_edge_case(rng, 4, [2, 3, 5])],
        rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
    )
    return _maybe_edge_case(
        rng,
        line,
        ["", "  ", ",,,", '""', "asset,ts,value,comments", "*** reset ***"],
        0.1,
    )


def _request(rng: random.Random, request_id: int) -> tuple:
    start_ts = _generate_timestamp(rng)
    end_ts = start_ts + 1_800 * rng.randint(-5, 60)
    bounds = [
        _maybe_edge_case(rng, ts, [None, None, None, *_EDGE_CASE_TIMESTAMPS], 0.1)
        for ts in (start_ts, end_ts)
    ]
    asset = _maybe_edge_case(
        rng, rng.choice(_COMMON_ASSETS), [*_EDGE_CASE_ASSETS, "unknown"], 0.3
    )
    return (
        request_id,
        rng.choice([0, 0, 0, 1, 2, 3, 99]),
        asset,
        *_maybe_edge_case(rng, bounds, [(None, None)], 0.05),
    )


def _generate_sale(rng: random.Random) -> tuple:
    day = f"{rng.randint(2019, 2023)}-{rng.choice(['01-01', '02-28', '03-01', '06-30', '12-31'])}"
    return sale(
        _maybe_edge_case(
            rng, f"{{{rng.randrange(300)}}}", [None, "{0}", "{0}", ""], 0.3
        ),
        _maybe_edge_case(rng, 50_000 * rng.randint(1, 6), [None, 0, -5, 1, 2**31 - 1]),
        _maybe_edge_case(rng, day, [None, f"{day}T23:59:59"]),
        postcode=rng.choice(_POSTCODES),
        property_type=rng.choice([*"DDDSTFO", "d", None]),
        new_build=rng.choice(["Y", "N", None]),
        estate_type=rng.choice(["F", "L", None]),
        paon=_maybe_edge_case(
            rng, rng.choice(["1", "2"]), [" 1 ", "rose café", "ROSE CAFÉ", " ", None]
        ),
        saon=_maybe_edge_case(rng, None, ["", "flat 1", "FLAT 1 "]),
        street=_maybe_edge_case(rng, _STREETS[0], _STREETS, 0.5),
        town_city=_maybe_edge_case(rng, "ULVE", ["ulve ", "MORVA", None], 0.4),
        district=rng.choice(["VALE", None]),
        county=_maybe_edge_case(rng, "WEXT", ["YARVA", "wext", None], 0.4),
    )


def _generate_download_line(rng: random.Random) -> str:
    fields = [*_generate_sale(rng), "A", 'say "A", or \\']
    fields[1] = _maybe_edge_case(
        rng, fields[1], ["+7", "007", "£1,000", "1.0", " 1", "WITHHELD", 2**31]
    )
    dates = [
        "2020-02-29",
        "2021-02-29",
        "2020-01-01 23:59:59",
        "2020-01-01 24:00",
        "2020-1-1",
        "01/02/2020",
        "2020",
    ]
    fields[2] = _maybe_edge_case(
        rng,
        "2020-09-27 02:50",
        [*dates, "1500-03-01", "2020-01-01T00:00", "2020-01-01 ", None],
        0.4,
    )
    line = csv_line(
        fields[: _maybe_edge_case(rng, 16, [2, 13, 14], 0.3)],
        rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
    )
    return _maybe_edge_case(rng, line, ["", " "], 0.03)


def _generate_change_record(rng: random.Random, change_id: int) -> tuple:
    published_at = datetime(2024, rng.randint(1, 3), 1, tzinfo=UTC)
    return (
        change_id,
        published_at,
        rng.choice([*"AACCDD", "a", "X", None]),
        *_generate_sale(rng),
    )
