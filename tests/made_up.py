"""Synthetic test data, including deliberately corrupted values."""

import csv
import io
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgersift.sources.tables import SCHEMAS

START = datetime(2024, 1, 1)
CSV_HEADER = "Booked,Ref,Account,Value,Payee,Kind,Town"
TSV_HEADER = "time\topen\thigh\tlow\tclose\tvolume"

INVALID_AMOUNTS = [
    None,
    "",
    " ",
    "n/a",
    "NaN",
    "-Infinity",
    "1e999",
    "$5.00",
    "5d",
    "0x1p3",
    "1.2.3",
    ".",
]
INVALID_TIMESTAMPS = [
    None,
    "junk",
    "30-02-2024 10:00",
    "2024-01-05T10:00",
    "01-01-2024 24:00",
    "01-01-2024 10:00 local",
]
# The Unix epoch placeholder, outlier timestamps, and a time in New York's daylight saving gap.
EDGE_CASE_TIMESTAMPS = [
    "01-01-1970 00:00",
    "31-12-1969 23:59",
    "1-1-2099 0:0",
    "10-03-2024 02:30",
]
EDGE_CASE_BAR_LINES = [
    "",
    "soon\t1\t1\tn/a\t1\t1",
    "2024-03-10 02:30:00\t1\t1\t1\t1\t1",
]
INVALID_PRICES = [None, math.nan, math.inf, 0.0, -1.0]


def table(rows: list[tuple], schema: str) -> pa.Table:
    """Build an Arrow table from tuples and a Spark DDL schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def frame(rows: list[tuple], schema: str) -> DataFrame:
    """Build a DataFrame from tuples using the active SparkSession."""
    return SparkSession.active().createDataFrame(
        table(rows, schema), StructType.fromDDL(schema)
    )


def write_warehouse(warehouse_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every warehouse table as Parquet and return the directory. Tables not in `tables` are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            table(tables.get(name, []), schema), warehouse_dir / f"{name}.parquet"
        )
    return str(warehouse_dir)


def write_lines(path: Path, *lines: str) -> str:
    """Write a text file, creating parent directories as needed, and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines))
    return str(path)


def amounts(amounts_by_account: dict[str | None, list[float]]) -> DataFrame:
    """Build a DataFrame of clean transactions with the given amounts, one minute apart."""
    pairs = [
        (account, float(amount))
        for account, values in amounts_by_account.items()
        for amount in values
    ]
    rows = [(i, START + timedelta(minutes=i), *pair) for i, pair in enumerate(pairs)]
    return frame(
        rows, "row_id bigint, txn_time timestamp_ntz, account_id string, amount double"
    )


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Generate tables with nulls, empty strings, duplicates, ties, outliers and a hot key with a third of the rows."""
    rng = random.Random(7)
    transactions = _generate_raw_transactions(rng)
    bars = _generate_bars(rng)
    tables = {
        "raw_txns": transactions,
        "txn_csv_lines": _generate_csv_lines(rng, transactions),
        "txn_corrections": _generate_corrections(rng, transactions),
        "txn_reviews": _generate_reviews(rng, transactions),
        "price_bars": bars,
        "bar_tsv_lines": _generate_tsv_lines(rng, bars),
        "bar_marks": _generate_marks(rng, bars),
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}


def _maybe_corrupt(
    rng: random.Random, value, replacements: list, probability: float = 0.02
):
    return rng.choice(replacements) if rng.random() < probability else value


def _generate_raw_transactions(rng: random.Random) -> list[tuple]:
    accounts = [None, "", "a1", "A1 ", *(f"A{i}" for i in range(60))]
    merchants = [
        None,
        "",
        "Café",
        "Café",
        'The "Shop", Ltd',
        "back\\slash",
        *(f"M{n}" for n in range(12)),
    ]
    events = []
    for _ in range(6000):
        account = "BUSY" if rng.random() < 0.35 else rng.choice(accounts)
        time = START + timedelta(minutes=5 * rng.randrange(180 * 288))
        log_mean = (
            9.3
            if account in ("A1", "A2")
            else 4 + 3 * (account in ("A3", "BUSY") and time.month > 4)
        )
        amount = round(rng.lognormvariate(log_mean, 0.8), 2) * _maybe_corrupt(
            rng, 1, [-1, 0]
        )
        events.append((time, account, amount, rng.choice(merchants)))
        if rng.random() < 0.03:
            events.append(
                (
                    time + timedelta(minutes=rng.choice([0, 10, 11, 60, 61, 1440])),
                    *events[-1][1:],
                )
            )
    edge_case_accounts = {
        "FLAT": [0.1] * 40,
        "ALMOST_FLAT": [9.99] * 20 + [10.0, 25_000_000.0],
        "TEN_ROWS": [100.1] * 9 + [777.7],
        "LIMIT": [50_000.0, 50_000.01, -60_000.0],
        "SOLO": [75_000.0],
        "TWIN": [75_000.0],
        "TINY": [1000.0] * 15 + [0.0005],
    }
    for account, values in edge_case_accounts.items():
        events += [
            (START + timedelta(days=4 * n), account, value, None)
            for n, value in enumerate(values)
        ]

    raw_rows = []
    for i, (time, account, amount, merchant) in enumerate(events):
        amount_text = _maybe_corrupt(
            rng,
            str(amount),
            [f"{amount:,}", f" {amount} ", f"{amount}e0", f"{amount:+}"],
            0.1,
        )
        unpadded_time = (
            f" {time.day}-{time.month}-{time.year} {time.hour}:{time.minute} "
        )
        fields = (
            _maybe_corrupt(
                rng,
                f"{time:%d-%m-%Y %H:%M}",
                [unpadded_time, *EDGE_CASE_TIMESTAMPS, *INVALID_TIMESTAMPS],
                0.06,
            ),
            _maybe_corrupt(rng, f"T{i}", [None, "", "T0"]),
            account,
            (
                amount_text
                if account in edge_case_accounts
                else _maybe_corrupt(rng, amount_text, INVALID_AMOUNTS)
            ),
            merchant,
            rng.choice(["Purchase", "Purchase", "Transfer", "purchase", None]),
            _maybe_corrupt(rng, "Home", [None, " ", "HOME ", "Away", "Ström"], 0.3),
        )
        arrival_date = time.date() + timedelta(
            days=_maybe_corrupt(rng, 0, [-1, 3, 4], 0.05)
        )
        raw_rows += [(arrival_date, *fields)] * (
            1 if account in edge_case_accounts else _maybe_corrupt(rng, 1, [2, 3])
        )
    raw_rows.sort(key=lambda row: row[0])
    return [
        ((row[0] - START.date()).days * 10**10 + 7 * i, *row)
        for i, row in enumerate(raw_rows)
    ]


def format_csv_line(fields: tuple) -> str:
    """Format fields as a single CSV line."""
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(fields)
    return buffer.getvalue()


def _generate_csv_lines(rng: random.Random, transactions: list[tuple]) -> list[tuple]:
    def make_valid_lines(num_lines: int) -> list[str]:
        charges = [
            (rng.choice(["K1", "K2", None]), round(rng.lognormvariate(8, 1.3), 2))
            for _ in range(num_lines)
        ]
        return [
            format_csv_line(("5-1-2024 8:30", "C1", *charge, "x,y", "", ""))
            for charge in charges
        ]

    dirty_lines = [format_csv_line(row[2:]) for row in rng.sample(transactions, 2500)]
    malformed_lines = [
        "",
        " ",
        ",,,,,,",
        "END OF BATCH",
        CSV_HEADER,
        "1-1-2024 0:00,S1,K1,70000",
        f"{make_valid_lines(1)[0]},,7",
    ]
    files = [
        [CSV_HEADER, *dirty_lines[:2000], *malformed_lines],
        ["short header", *malformed_lines, *dirty_lines[2000:]],
        [CSV_HEADER, *make_valid_lines(200), malformed_lines[-1]],
        [
            "1-1-2024 0:00,H1,K1,999999,a header,that reads,like data",
            *make_valid_lines(50),
        ],
        ["", "1-1-2024 0:00,B1,K2,88888,after,a blank,header"],
        [CSV_HEADER, *make_valid_lines(20), "", *make_valid_lines(20)],
        [CSV_HEADER],
    ]
    return [
        (file_id, line_no, line)
        for file_id, lines in enumerate(files)
        for line_no, line in enumerate(lines, 1)
    ]


def _generate_corrections(rng: random.Random, transactions: list[tuple]) -> list[tuple]:
    txn_ids = [
        None,
        "UNKNOWN",
        "NEW",
        *(row[3] for row in rng.sample(transactions, 200)),
    ]
    changes = []
    for change_id in range(500):
        fields = list(rng.choice(transactions)[2:])
        is_delete = rng.random() < 0.3
        fields = [None] * 7 if is_delete else fields
        fields[1] = rng.choice(txn_ids)
        changes.append(
            (change_id, START + timedelta(days=rng.randrange(4)), is_delete, *fields)
        )
    return changes + rng.sample(changes, 30)


def _generate_reviews(rng: random.Random, transactions: list[tuple]) -> list[tuple]:
    txn_ids = [
        "UNKNOWN",
        *(row[3] for row in rng.sample(transactions, 1500) if row[3] is not None),
    ]
    return [
        (
            rng.choice(txn_ids),
            START + timedelta(days=60 * rng.randrange(4)),
            rng.choice([True, False, False, None]),
        )
        for _ in range(2500)
    ]


def _generate_bars(rng: random.Random) -> list[tuple]:
    bar_counts = {"FX000000": 7000, "0700": 600, "a b/c": 300, "ONE": 1, "TWO": 2}
    feed = [(START + timedelta(minutes=30 * n), "FLAT") for n in range(60)]
    feed = [(time, symbol, time, 1.1, 1.1, 1.1, 1.1, 0) for time, symbol in feed]
    feed.append((START, "UNDATED", None, 1.0, 1.0, 1.0, 1.0, 1))
    for symbol, num_bars in bar_counts.items():
        time, close = datetime(2024, 3, 1, 0, 0, 7), 100.0
        for i in range(num_bars):
            time += timedelta(
                minutes=_maybe_corrupt(rng, 10, [30, 60, 90, 1440, 1470], 0.01)
            )
            open_price = close
            # Hold the price constant long enough for the fast and slow moving averages to converge.
            close = (
                close
                if 200 < i < 260
                else round(close + rng.gauss(0, 0.1) * _maybe_corrupt(rng, 1, [6]), 3)
            )
            prices = (
                open_price,
                round(max(open_price, close) + 0.02, 3),
                round(min(open_price, close) - 0.02, 3),
                close,
            )
            bar = (
                _maybe_corrupt(rng, time, [None], 0.01),
                *(_maybe_corrupt(rng, price, INVALID_PRICES, 0.01) for price in prices),
                _maybe_corrupt(rng, rng.randrange(1000), [None, -1, 2**31 - 1], 0.005),
            )
            feed.append(
                (time + timedelta(days=_maybe_corrupt(rng, 0, [1, 40])), symbol, *bar)
            )
            if rng.random() < 0.02:
                feed.append(
                    (
                        time + timedelta(days=rng.choice([0, 40])),
                        symbol,
                        *bar[:5],
                        rng.choice([bar[5], 5]),
                    )
                )
    feed.sort(key=lambda row: row[0])
    return [(3 * i - 10, *row[1:]) for i, row in enumerate(feed)]


def _generate_tsv_lines(rng: random.Random, bars: list[tuple]) -> list[tuple]:
    files = {}
    for _, symbol, *values in bars[:3000]:
        line = "\t".join("" if value is None else str(value) for value in values)
        edge_case_lines = [f"{line}\t3", line.rsplit("\t", 2)[0], *EDGE_CASE_BAR_LINES]
        files.setdefault((symbol, rng.randrange(2)), [TSV_HEADER]).append(
            _maybe_corrupt(rng, line, edge_case_lines, 0.03)
        )
    return [
        (file_id, line_no, symbol, line)
        for file_id, ((symbol, _), lines) in enumerate(files.items())
        for line_no, line in enumerate(lines, 1)
    ]


def _generate_marks(rng: random.Random, bars: list[tuple]) -> list[tuple]:
    label_lists = [None, [], ["Spike"], ["Spike", None, "Gap", "Spike"]]
    marks = [
        (
            _maybe_corrupt(rng, symbol, [None, symbol.lower()], 0.1),
            _maybe_corrupt(rng, tuple(values), [None]),
            rng.choice(label_lists),
        )
        for _, symbol, *values in rng.sample(bars, 600)
    ]
    return marks + marks[:40]
