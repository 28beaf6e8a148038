"""Factories for raw test data. All users, orders, rates and countries are synthetic."""

import math
import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from roamledger.operators.reshape import create_literal_df
from roamledger.sources.raw import Sources
from roamledger.sources.schemas import SOURCE_COLUMNS, get_source_schema

at = datetime.fromisoformat

ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "bigint": pa.int64(),
    "timestamp_ntz": pa.timestamp("us"),
}

RATES = [("USD", 1.0), ("EUR", 0.92), ("YEN", 147.5), ("NIL", 0.0), ("low", 2.0)]
COUNTRIES = [
    ("AA", "Avalon"),
    ("BB", "Brigadoon"),
    ("CC", "Avalon"),
    ("NA", "Narnia, Realm of"),
]

# Dates on both sides of the jobs' window boundaries, cutoffs and intervals, plus a DST transition.
DAYS = """2024-03-10 2024-12-31 2025-01-01 2025-01-31 2025-02-01 2025-05-02 2025-07-03 2025-10-03
          2025-11-26 2025-11-27 2025-11-30 2025-12-01 2025-12-02 2025-12-29 2025-12-30 2025-12-31
          2026-01-01""".split()


def make_status_change(
    order_id, status="completed", created="2025-01-01", updated=None, **fields
):
    """Build an order status log row. The update time defaults to the order's creation time."""
    return {
        "order_id": order_id,
        "user_id": "1",
        "created_at": created and at(created),
        "updated_at": (updated or created) and at(updated or created),
        "amount": 10.0,
        "currency": "USD",
        "esim_package": "3GB - 30 Days",
        "payment_method": "Credit Card",
        "card_country": "AA",
        "destination_country": "BB",
        "status": status,
    } | fields


def user(user_id, created="2024-01-01 00:00:00", **fields):
    """Build a raw user row."""
    defaults = {
        "platform": "iOS",
        "acquisition_channel": "Paid Search",
        "ip_country": "AA",
    }
    return {"user_id": user_id, "created_at": created} | defaults | fields


def as_tuples(rows):
    return [tuple(row.values()) if isinstance(row, dict) else row for row in rows]


def source(spark, name, rows):
    """Create a DataFrame from rows using the named raw table's schema."""
    return create_literal_df(spark, as_tuples(rows), get_source_schema(name))


def make_sources(spark, status_changes, users=None):
    """Build Sources from the given status changes, with default users, rates and countries."""
    tables = {
        "raw_orders": status_changes,
        "raw_users": users or [user("1"), user("2")],
        "raw_exchange_rates": RATES,
        "country_names": COUNTRIES,
    }
    return Sources(
        spark, **{name: source(spark, name, rows) for name, rows in tables.items()}
    )


def write_source(path, name, rows):
    """Write rows of a raw table to a single Parquet file."""
    schema = pa.schema(
        {column: ARROW_TYPES[dtype] for column, dtype in SOURCE_COLUMNS[name].items()}
    )
    records = [dict(zip(schema.names, row, strict=True)) for row in as_tuples(rows)]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_edge_case_dataset(output_dir, seed=7):
    """Write a small dataset with many ties, nulls, duplicates, updates and boundary timestamps."""
    rng = random.Random(seed)
    users = [_random_user(rng, str(user_id)) for user_id in range(1, 61)]
    tables = {
        "raw_orders": _random_status_log(rng),
        "raw_users": users,
        "raw_exchange_rates": RATES,
        "country_names": COUNTRIES,
        "payment_groups": [
            ("credit_card", "card"),
            ("crédito", "card"),
            ("voucher", "credit"),
        ],
        "rate_extracts": _random_rate_extracts(rng),
        "user_extracts": _random_user_extracts(rng, users),
        "country_file_lines": list(enumerate(COUNTRY_LINES, start=1)),
    }
    tables["order_deliveries"] = [
        (
            index,
            row["order_id"],
            row["updated_at"],
            _random_timestamp(rng) + timedelta(hours=2),
        )
        for index, row in enumerate(tables["raw_orders"])
    ]
    for name, rows in tables.items():
        write_source(output_dir / f"{name}.parquet", name, rows)


# Lines of a synthetic, deliberately malformed CSV file.
COUNTRY_LINES = [
    "country_code,country_name\r",
    "AA,Old Avalon\r",
    'NA,"Narnia, Realm of"\r',
    'XX,"Unclosed\r',
    'BB,"Brigadoon (""The Mist"")"',
    "\r",
    "CC,\r",
    "DD\r",
    "EE,Erewhon,Extra\r",
    ",Nameless\r",
    "ff, Fënland \r",
    'GG,Gon"dal\r',
    "HH,Two\rParts\r",
    "AA,Avalon\r",
]


def _random_timestamp(rng):
    return at(rng.choice(DAYS)) + timedelta(
        minutes=rng.choice([0, 0, 30, 61, 150, 360, 1439])
    )


def _random_user(rng, user_id):
    ts = _random_timestamp(rng)
    signup_strings = [
        f"{ts}",
        f"{ts:%FT%T}Z",
        f" {ts:%F}",
        f"{ts}.25+05:30",
        "2025-02-30",
    ]
    return user(
        user_id,
        rng.choices(signup_strings, [6, 2, 2, 2, 1])[0],
        platform=rng.choice(["iOS", "android", " Web\t", None]),
        acquisition_channel=rng.choice(
            ["Paid Search", "paid_search", "Café Poster ", "", None]
        ),
        ip_country=rng.choice(["AA", " bb", "NA", "ZZ", "", None]),
    )


def _random_order_fields(rng):
    user_ids = ["1", "None", "99", str(rng.randint(2, 55))]
    packages = [
        "3GB - 30 Days",
        " 1GB - 7 Days",
        "Unlimited ",
        "1.5GB - 1 Days",
        "５GB - 0 Days",
        "",
    ]
    return {
        "user_id": rng.choices(user_ids, [10, 2, 1, 17])[0],
        "created_at": None if rng.random() < 0.04 else _random_timestamp(rng),
        "amount": rng.choice(
            [9.99, 20.0, 100.0, 0.1 + 0.2, 0.0, -5.0, None, math.inf, 1e7 / 3]
        ),
        "currency": rng.choice(
            ["USD", "USD", " eur\t", "YEN", "NIL", "low", "XXX", "", None]
        ),
        "esim_package": rng.choice([*packages, None, f"{10**20}GB - {10**15} Days"]),
        "payment_method": rng.choice(
            ["Credit Card", "credit_card", " A Pay", "CRÉDITO\xa0", None]
        ),
        "card_country": rng.choice(["AA", "bb ", "ZZ", "", None]),
        "destination_country": rng.choice(["AA", "BB", "BB", "cc", "NA", "ZZ", None]),
    }


def _random_status_log(rng):
    statuses = [
        "completed",
        " Completed",
        "completed",
        "REFUNDED\xa0",
        "failed",
        "pending",
        None,
    ]
    log = []
    for order_id in range(240):
        fields = _random_order_fields(rng)
        update_times = [_random_timestamp(rng) for _ in range(rng.choice([0, 0, 1, 2]))]
        for updated_at in dict.fromkeys([fields["created_at"], *update_times]):
            row = make_status_change(
                str(order_id), rng.choice(statuses), **fields, updated_at=updated_at
            )
            log += [row] * rng.choice([1, 1, 1, 2])
            fields = fields | dict(
                rng.sample(list(_random_order_fields(rng).items()), 2)
            )
    retry_times = ("10:00", "11:00", "12:01")
    log += [
        make_status_change(f"retry {time}", created=f"2025-05-02 {time}")
        for time in retry_times
    ]
    rng.shuffle(log)
    return log


def _random_rate_extracts(rng):
    rates = [0.9, 0.9, 0.92, 1 / 3, 0.0, None]
    rows = [
        (currency, 1.0 if currency == "USD" else rng.choice(rates), at(f"{day} 06:00"))
        for day in DAYS[1:]
        for currency in ("USD", "EUR", "YEN", "XXX", "low")
        if rng.random() < 0.8
    ]
    return rows + rng.sample(rows, 5)


def _random_user_extracts(rng, users):
    def maybe_update_user(row):
        return row if rng.random() < 0.7 else _random_user(rng, row["user_id"])

    rows = [
        maybe_update_user(row) | {"extracted_at": at(day)}
        for day in ("2025-01-01", "2025-05-02", "2025-11-30", "2025-12-30")
        for row in [*users[:50], user("99")]
        if rng.random() < 0.8
    ]
    return rows + rng.sample(rows, 10)
