"""Input tables for tests. All rows, including the corrupt messages, are synthetic."""

import json
import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from regulars.sources import schemas

SCHEMAS = {
    "bookings": schemas.LOADED_BOOKINGS,
    "merchants": schemas.MERCHANTS,
    "first_orders": schemas.FIRST_ORDERS,
    "booking_changes": schemas.BOOKING_CHANGES,
    "merchant_edits": schemas.MERCHANT_EDITS,
    "booking_feed": schemas.BOOKING_FEED,
    "cities": schemas.CITIES,
    "fx_rates": schemas.FX_RATES,
}
WEEK = date(2024, 3, 4)


def parse_day(text: str) -> date:
    """Parse 'MM-DD' as a date in 2024."""
    return date.fromisoformat(f"2024-{text}")


def booking(
    code, customer, merchant, month_day, gross=10.0, promo=0.0, rate=2.0, **overrides
) -> dict:
    """Build a completed booking in the default city, booked and loaded on 'MM-DD'."""
    city_id = overrides.get("city_id", 10)
    return {
        "booking_code": code,
        "customer_id": customer,
        "merchant_id": merchant,
        "booked_on": parse_day(month_day),
        "city_id": city_id,
        "city_name": f"CITY_{city_id}",
        "state": "COMPLETED",
        "gross_value": gross,
        "promo_value": promo,
        "fx_per_usd": rate,
        "loaded_at": datetime.fromisoformat(f"2024-{month_day} 23:00"),
        **overrides,
    }


def change(change_id: int, month_day: str, row: dict | str) -> dict:
    """Build a change record dated 'MM-DD': an upsert for a booking row, or a delete for a code."""
    is_deletion = isinstance(row, str)
    return {
        **({"booking_code": row} if is_deletion else row),
        "change_id": change_id,
        "change_kind": "DELETE" if is_deletion else "UPSERT",
        "changed_at": datetime.fromisoformat(f"2024-{month_day}"),
    }


def write_parquet_file(path: Path, table: str, rows) -> None:
    schema = SCHEMAS[table]
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(schema)), path)


def write_tables(folder: Path, **tables) -> str:
    """Write all input tables from tuples or dicts; omitted tables are written empty."""
    for table in SCHEMAS:
        write_parquet_file(folder / f"{table}.parquet", table, tables.get(table, []))
    return str(folder)


def make_worked_example() -> dict[str, list]:
    """Build tables with 20 hand-checked bookings around WEEK and gaps of 28, 29, 56 and 57 days."""
    return {
        "merchants": [
            (1, "Alpha", "Thai, Noodles"),
            (2, "Alpha", "Thai"),
            (3, "Beta", "Pizza"),
            (4, "Gamma", None),
        ],
        "bookings": [
            booking("b01", 1, 1, "03-05", 20, 4),
            booking("b02", 1, 3, "03-06", 40),
            booking("b03", 2, 1, "02-05", 10, 2),
            booking("b04", 2, 1, "03-04", 30, 6),
            booking("b05", 2, 2, "03-10", 40, 4, rate=4),
            booking("b06", 3, 2, "02-04", 10),
            booking("b07", 3, 1, "03-07", 50, 10),
            booking("b08", 4, 3, "01-07", 10),
            booking("b09", 4, 3, "03-08", 60, None),
            booking("b10", 5, 1, "02-05", 16, 2),
            booking("b11", 5, 2, "01-10", 8, 2),
            booking("b12", 6, 1, "02-04", 24, 4),
            booking("b13", 7, 3, "01-08", 14, 2),
            booking("b14", 6, 1, "03-05", 99, state="CANCELLED"),
            booking("b15", 7, 3, "03-05", 99, city_id=20),
            booking("b16", 8, 99, "02-26", 6),
            booking("b17", 8, 99, "03-05", 12),
            booking("b18", 9, 4, "03-06", 18, None),
            booking("b19", 5, 1, "03-11", 100),
            booking("b20", 2, 1, "03-06", 8, rate=4),
        ],
        "first_orders": list(
            enumerate("b01 b03 b06 b08 b11 b12 b13 b16".split(), start=1)
        ),
    }


def generate_edge_case_tables(seed: int = 1, bookings: int = 3000) -> dict[str, list]:
    """Generate random tables with nulls, duplicates, ties, NaN, outlier dates and skewed keys.

    The skew comes from one hot merchant and one hot customer.
    """
    return _EdgeCaseGenerator(random.Random(seed)).tables(bookings)


class _EdgeCaseGenerator:
    BRANDS = [
        "Ash",
        "ash",
        " Ash ",
        "Caf\xe9",
        "Cafe\u0301",
        "",
        "\uff21sh",
        "\U0001f600",
        "a,'\"",
    ]
    PIECES = [
        "Thai",
        " Thai",
        "thai\t",
        "Pizza",
        "\r\nSoup ",
        "",
        " ",
        "Ice Tea",
        "Ice\xa0Tea",
    ]
    ODD_NUMBERS = [None, None, None, 0.0, 0.0, -7.5, math.nan, math.inf, 1e18]
    ODD_DAYS = [
        None,
        date(1970, 1, 1),
        date(2023, 12, 27),
        date(2024, 7, 9),
        date(2099, 1, 1),
    ]

    def __init__(self, rng: random.Random):
        self.chance = rng

    def tables(self, size: int) -> dict[str, list]:
        choice = self.chance.choice
        randrange = self.chance.randrange
        rows = [self.booking(f"c{n}") for n in range(size)]
        rows += [dict(choice(rows)) for _ in range(size // 20)]
        rows += [self.resent(choice(rows)) for _ in range(size // 10)]
        self.chance.shuffle(rows)
        codes = [f"c{randrange(size + size // 10)}" for _ in range(size // 15)]
        changes = [self.change(n, choice(codes)) for n in range(size // 8)]
        week_rows = [
            r for r in rows if r["booked_on"] and 0 <= (r["booked_on"] - WEEK).days < 7
        ]
        sampled_rows = [choice(rows) for _ in range(90)] + [
            choice(week_rows) for _ in range(20)
        ]
        first_orders = [
            (
                self.mostly(r["customer_id"] or 1, [3]),
                self.mostly(r["booking_code"], [None, "x"]),
            )
            for r in sampled_rows
        ]
        merchants = [(n, self.brand(), self.tags()) for n in range(2, 40)]
        return {
            "bookings": rows,
            "merchants": merchants + [(1, "Ash", "Thai,Thai")],
            "first_orders": first_orders
            + first_orders[-10:]
            + [(900, None), (901, "gone")],
            "booking_changes": changes + changes[:15],
            "merchant_edits": [
                (
                    n,
                    randrange(1, 45),
                    WEEK + timedelta(20 * randrange(-3, 3)),
                    self.brand(),
                    self.tags(),
                )
                for n in range(70)
            ],
            "booking_feed": [
                (n, self.moment(), self.payload()) for n in range(size // 8)
            ],
            "cities": [
                (10, "Ten", "N", "AAA"),
                (20, "Ten", "S", "BBB"),
                (7, "Seven", "N", "CCC"),
            ],
            "fx_rates": [
                (
                    choice(["AAA", "BBB"]),
                    WEEK + timedelta(5 * randrange(-9, 20)),
                    rate,
                    self.moment(),
                )
                for rate in [2.0, 4.0, 8.0, 0.0, None, math.nan, math.inf, -1.0] * 15
            ],
        }

    def mostly(self, default, edge_cases: list, rate: float = 0.08):
        return (
            self.chance.choice(edge_cases) if self.chance.random() < rate else default
        )

    def moment(self) -> datetime:
        return datetime(2024, 2, 26) + timedelta(days=7 * self.chance.randrange(8))

    def brand(self) -> str | None:
        return self.mostly(self.chance.choice(self.BRANDS + list("KLMNOPQR")), [None])

    def tags(self) -> str | None:
        raw_tags = self.chance.choices(self.PIECES, k=self.chance.randrange(5))
        return self.mostly(",".join(raw_tags), [None])

    def booking(self, code: str) -> dict:
        randrange = self.chance.randrange
        return {
            "booking_code": code,
            "customer_id": self.mostly(
                self.mostly(randrange(2, 160), [1], 0.3), [None, -(2**62)]
            ),
            "merchant_id": self.mostly(
                self.mostly(randrange(2, 43), [1], 0.3), [None], 0.03
            ),
            "booked_on": self.mostly(
                parse_day("01-01") + timedelta(randrange(182)), self.ODD_DAYS, 0.03
            ),
            "city_id": self.mostly(10, [20, 20, 20, 99, None], 0.3),
            "city_name": self.mostly("Ten", ["TEN", None]),
            "state": self.mostly(
                "COMPLETED", ["CANCELLED", "completed", "COMPLETED ", None], 0.15
            ),
            "gross_value": self.mostly(randrange(1, 40) * 4.0, self.ODD_NUMBERS, 0.02),
            "promo_value": self.mostly(
                randrange(5) * 8.0, [None, 0.0] * 80 + [math.nan], 0.4
            ),
            "fx_per_usd": self.mostly(2.0 ** randrange(3), self.ODD_NUMBERS[:-1], 0.02),
            "loaded_at": self.moment(),
        }

    def resent(self, row: dict) -> dict:
        variant = self.booking(row["booking_code"])
        return {
            column: self.mostly(row[column], [variant[column]], 0.3) for column in row
        }

    def change(self, change_id: int, code: str) -> dict:
        record = change(
            change_id, "01-01", self.mostly(self.booking(code), [code], 0.25)
        )
        kind = self.mostly(record["change_kind"], ["delete"])
        return record | {"changed_at": self.moment(), "change_kind": kind}

    def payload(self) -> str | None:
        row = self.booking(self.mostly(f"f{self.chance.randrange(150)}", [None, ""]))
        row["customer_id"] = self.mostly(row["customer_id"], ["7", 7.0, 2**63, True])
        text = json.dumps(row | {"app": {"state": "idle"}}, default=str)
        return self.mostly(
            text, [None, " ", text[:40], f"[{text}]", f"{text}]", text * 2], 0.15
        )
