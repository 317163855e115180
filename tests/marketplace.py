"""Builders for small staging datasets. All test data, including corrupt values, is synthetic."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from shipgauge.sources.staging import STAGING_COLUMNS

UPDATES_SCHEMA = pa.schema(
    [("update_id", pa.int64()), ("changed_at", pa.timestamp("us"))]
    + [(name, pa.string()) for name in STAGING_COLUMNS["orders"]]
)


def order(
    order_id,
    purchased="2018-03-01 10:00:00",
    *,
    customer="c1",
    status="delivered",
    approved="2018-03-01 11:00:00",
    carrier="2018-03-03 12:00:00",
    delivered="2018-03-10 09:00:00",
    promised="2018-03-15 00:00:00",
) -> tuple:
    """Build an order row, delivered on time by default."""
    return (
        order_id,
        customer,
        status,
        purchased,
        approved,
        carrier,
        delivered,
        promised,
    )


def item(
    order_id,
    seller="s1",
    price="10.00",
    *,
    position="1",
    product="p1",
    limit="2018-03-04 00:00:00",
    freight="1.00",
) -> tuple:
    """Build an order item row. With the item and order defaults, its handover is on time."""
    return (order_id, position, product, seller, limit, price, freight)


TOO_EARLY = "2000-01-01 00:00:00"  # Use as a shipping limit or promised date to force a late result


def review(order_id, score, review_id="r1") -> tuple:
    return (review_id, order_id, score, None, None, None, None)


def customer(
    customer_id, state="SP", *, city="town", zip_prefix="01000", buyer="b1"
) -> tuple:
    return (customer_id, buyer, zip_prefix, city, state)


def seller(seller_id, state="SP", city="town") -> tuple:
    return (seller_id, "02000", city, state)


def update(update_id: int, changed_at: str, order_row: tuple) -> tuple:
    return (update_id, datetime.fromisoformat(changed_at), *order_row)


def write_table(path: Path, table: str, rows: list[tuple]) -> None:
    """Write rows to a single Parquet file for a staging table or the change feed ('updates')."""
    string_fields = [(name, pa.string()) for name in STAGING_COLUMNS.get(table, ())]
    schema = UPDATES_SCHEMA if table == "updates" else pa.schema(string_fields)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def table_path(folder: Path, table: str) -> Path:
    return folder / (
        "order_updates.parquet" if table == "updates" else f"raw_{table}.parquet"
    )


def write_staging(folder: Path, **tables: list[tuple]) -> str:
    """Write a staging folder and return its path. Omitted tables are written empty."""
    assert set(tables) <= {*STAGING_COLUMNS, "updates"}
    for table in (*STAGING_COLUMNS, "updates"):
        write_table(table_path(folder, table), table, tables.get(table, []))
    return str(folder)


BAD_TIMES = [None, "", "n/a", "2018-03", "0000-00-00 00:00:00", "2018-02-30 10:00:00"]
EDGE_CASE_AMOUNTS = [
    None,
    "59,90",
    "1.2E+3",
    "0",
    "-20.5",
    " 7 ",
    "19.995",
    "12345678901",
    ".5",
]
STATES = ["SP", "SP", "SP", "sp", "SP ", "NA", "RJ", "all", "", None]


class _MarketplaceGenerator:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)

    def mostly(self, default, edge_cases, edge_case_rate=0.06):
        return (
            self.random.choice(edge_cases)
            if self.random.random() < edge_case_rate
            else default
        )

    def time(self, timestamp: datetime):
        edge_cases = [
            *BAD_TIMES,
            f" {timestamp} ",
            f"{timestamp:%F}",
            f"{timestamp:%F} 23:59:59.5",
        ]
        return self.mostly(str(timestamp), edge_cases)

    def later(self, timestamp: datetime, min_days: int, max_days: int) -> datetime:
        return timestamp + timedelta(
            hours=12 * self.random.randint(2 * min_days, 2 * max_days)
        )

    def degrees(self):
        edge_cases = [
            None,
            "0",
            "-23,5",
            "1e1",
            " -90 ",
            "90.000001",
            "179.5",
            "-180.1",
        ]
        return self.mostly(
            f"{self.random.gauss(-25, 5):.{self.random.choice([0, 8])}f}",
            edge_cases,
            0.2,
        )

    def order(self, order_id, purchased_at: datetime) -> tuple:
        statuses = [
            "canceled",
            "unavailable",
            "shipped",
            " Delivered ",
            "delivered\t",
            None,
        ]
        return order(
            order_id,
            self.time(purchased_at),
            customer=self.mostly(
                f"c{self.random.randrange(220)}", ["c0", "c0", None], 0.4
            ),
            status=self.mostly("delivered", statuses, 0.3),
            approved=self.time(self.later(purchased_at, 0, 1)),
            carrier=self.time(self.later(purchased_at, -1, 5)),
            delivered=self.mostly(
                self.time(self.later(purchased_at, -1, 20)), [None], 0.2
            ),
            promised=self.time(self.later(purchased_at, 12, 20)),
        )

    def item(self, order_id, purchased_at: datetime, seller_id=...) -> tuple:
        if seller_id is ...:
            default_id = f"s{int(self.random.expovariate(0.12))}"
            seller_id = self.mostly(
                default_id, ["s0", "s0", "s0", "s0", None, "é-unlisted"], 0.45
            )
        return item(
            self.mostly(order_id, [None, "unlisted"], 0.03),
            seller_id,
            self.mostly(self.random.choice(["10", "20.00", "50.0"]), EDGE_CASE_AMOUNTS),
            position=self.mostly("1", [None, "1.5", "x", "001", "+2"]),
            product=self.mostly(
                f"p{self.random.randrange(32)}", ["p0", "p0", None], 0.4
            ),
            limit=self.time(self.later(purchased_at, 3, 7)),
            freight=self.mostly("2.50", EDGE_CASE_AMOUNTS),
        )


def generate_dirty_marketplace(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate tables with nulls, duplicates, orphan rows, ties, invalid values and skewed keys."""
    gen = _MarketplaceGenerator(seed)
    choice = gen.random.choice
    purchase_times = {
        f"o{n}": gen.later(datetime(2016, 1, 1), 0, 1050) for n in range(600)
    }
    purchase_times |= {"ancient": datetime(1970, 1, 1), "leap": datetime(2016, 2, 29)}
    orders = [
        gen.order(gen.mostly(key, [None], 0.03), day)
        for key, day in purchase_times.items()
    ]
    orders += orders[:20] + [
        gen.order(f"o{n}", choice([*purchase_times.values()])) for n in range(20, 40)
    ]
    items = [
        gen.item(key, day)
        for key, day in purchase_times.items()
        for _ in range(choice([0, 1, 1, 4]))
    ]

    large_order_date = datetime(2017, 11, 24)
    for key, sellers in {"crowded": range(60), "crowded too": range(45, 90)}.items():
        orders.append(order(key, str(large_order_date)))
        items += [gen.item(key, large_order_date, f"t{n}") for n in sellers] * 4
    items += [
        item("crowded", "refunder", "-500"),
        item("crowded", "unpriced", None, limit=None),
    ]
    min_ts = "0001-01-01"
    max_ts = "9999-12-31 23:59:59.999"
    orders += [
        order("first", min_ts, delivered=max_ts),
        order("last", max_ts, promised=min_ts),
    ]
    orders.append(
        order(
            "endless",
            approved=min_ts,
            carrier=max_ts,
            delivered=max_ts,
            promised=max_ts,
        )
    )
    items += [
        item("first", "s2"),
        item("last", "s2"),
        item("endless", "s2", limit=max_ts),
    ]

    scores = ["1", "2", "3", "4", "5", "5", "5", None, "x", "4.5", "0", "100", "05"]
    reviews = [
        review(
            gen.mostly(key, ["o1", None], 0.3),
            choice(scores),
            gen.mostly(f"r{n}", ["r", None]),
        )
        for n, key in enumerate(
            [*purchase_times, *list(purchase_times)[:200], "unlisted"]
        )
    ]
    updated_order_ids = [
        choice(["o1", "o1", "unlisted", *list(purchase_times)[:80]]) for _ in range(240)
    ]
    updates = [
        (
            n,
            gen.later(datetime(2018, 6, 1), 0, 8),
            *gen.order(key, choice([*purchase_times.values()])),
        )
        for n, key in enumerate(updated_order_ids)
    ]
    updates += [updates[0]] * 100 + updates[:30]
    gen.random.shuffle(updates)

    categories = ["casa", "jogos", "CASA", "sem_nome", "pc_gamer", "outra", None]
    sellers = [
        seller(f"{prefix}{n}", choice(STATES)) for prefix in "st" for n in range(50)
    ]
    return {
        "orders": orders,
        "order_items": items,
        "order_reviews": reviews + reviews[:10],
        "customers": [
            customer(
                f"c{n}",
                choice(STATES),
                city=choice(["são", "sao", None]),
                zip_prefix=choice(["01000", "1000", f"{n:05d}", None]),
                buyer=choice([f"b{n // 2}", "", None]),
            )
            for n in range(200)
        ],
        "sellers": sellers + [sellers[0]] * 50,
        "products": [
            (
                f"p{n}",
                choice(categories),
                choice(["999", "1000", "250.5", "9999999999", None]),
            )
            for n in range(30)
        ],
        "category_translation": [
            ("casa", "home"),
            ("jogos", "home"),
            ("sem_nome", None),
        ],
        "order_payments": [
            (
                gen.mostly(key, ["o1", "paid only", None], 0.3),
                gen.mostly("22.50", EDGE_CASE_AMOUNTS),
            )
            for key in purchase_times
        ],
        "geolocation": [
            (
                choice(["01000", "02000", f"{n // 4:05d}", None]),
                gen.degrees(),
                gen.degrees(),
            )
            for n in range(800)
        ],
        "updates": updates,
    }
