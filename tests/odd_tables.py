"""Small random tables that conform to the schemas but ignore all other constraints.

All data is synthetic and deliberately malformed. It includes codes that are problematic in CSV,
JSON and directory names, extreme numbers, invalid dates and corrupt files.
"""

from __future__ import annotations

import json
from datetime import datetime, time, timedelta
from decimal import Decimal
from random import Random

from tests.builders import day, raw_file

EDGE_CASE_STRINGS = [
    *(
        "",
        " ",
        "a",
        " A",
        "A ",
        "Ａ",
        "\t",
        "null",
        "007",
        "#x",
        "\\N",
        '""',
        "%20",
        "x=y",
        "a/b",
    ),
    *(
        "a,b",
        'a"b',
        "a\\",
        "a\nb",
        "a\r\nb",
        "é",
        "É",
        "ß",
        "شاي",
        "\uffff",
        "\U0001d49c",
    ),
]
EDGE_CASE_DATES = [
    *(None, "", "2025-3-4", "2025-03-04 ", "2025-03-04\n", "2025-02-30", "04/03/2025"),
    *(
        "0000-01-01",
        "0001-01-01",
        "1582-10-10",
        "9999-12-31",
        "2025-03-04T10:00",
        "٢٠٢٥-٠٣-٠٤",
    ),
]
EDGE_CASE_QUANTITIES = [None, 0, -7, -900, 1500, 2**31 - 1, -(2**31)]
EDGE_CASE_PRICES = [
    None,
    0.0,
    -0.0,
    -3.5,
    4000.25,
    float("nan"),
    float("inf"),
    float("-inf"),
]
BAD_ORDER_FILES = [
    *(
        "",
        " ",
        "{}",
        "null",
        "7",
        '"[]"',
        "[1]",
        "[[]]",
        "[] []",
        "[]]",
        "[{}",
        "[{'a': 1}]",
    ),
    *(
        '{"order_id": "X"}',
        '[{"order_id": 5}]',
        '[{"store_id": true}]',
        '[{"items": {}}]',
    ),
    *(
        '[{"items": "x"}]',
        '[{"items": ""}]',
        '[{"items": [3]}]',
        '[{"items": [{"sku": 9}]}]',
    ),
    *(
        f'[{{"items": [{{"quantity": {bad}}}]}}]'
        for bad in ('"2"', '""', "1.5", "2147483648")
    ),
    *(f'[{{"items": [{{"unit_price": {bad}}}]}}]' for bad in ('"2.5"', '"NaN"', "[]")),
]
EDGE_CASE_STOCK_LINES = [
    *(
        "",
        " ",
        ",,,,",
        "a,b,c,1",
        "a,b,c,1,2,3",
        'a,"b,b",c,1,2',
        "a,b,c,007,-0",
        "a,b,c,+1,0",
    ),
    *(
        "a,b,c, 1,0",
        "a,b,c,1.0,0",
        "a,b,c,1,ten",
        "a,b,c,2147483648,0",
        "a,b,c,٣,0",
        "a,b\r,c,1,2",
    ),
]
STOCK_HEADER = "snapshot_date,warehouse_id,sku,available_qty,reserved_qty"

SKUS = [f"P{number}" for number in range(12)] + ["A"]
SUPPLIERS = [f"S{number}" for number in range(5)] + ["s/1 ", "007", "é", "è", ""]
WAREHOUSES = ["W1", "W2", "W3", "W4", "w1", ""]
CATEGORIES = ["EPICERIE", "BOISSONS", "boissons", "HYGIENE ", ""]
ORDER_DAYS = [0, 1, 2, 3, 7, 8, 31, 32]
STOCK_DAYS = [0, 1, 2, 3, 4, 8, 29, 31]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    gen = _EdgeCaseGenerator(seed)
    return {
        "store_orders": gen.with_repeats([gen.order() for _ in range(900)]),
        "stock_snapshots": gen.with_repeats([gen.stock_count() for _ in range(600)]),
        "order_files": gen.order_files(),
        "stock_files": gen.stock_files(),
        "products": [
            gen.product(sku)
            for sku in [*SKUS, "IDLE", *gen.sample(EDGE_CASE_STRINGS, 18)]
        ],
        "suppliers": [gen.supplier(supplier_id) for supplier_id in SUPPLIERS[1:]],
        "warehouses": [gen.warehouse(warehouse_id) for warehouse_id in WAREHOUSES[1:]],
        "safety_stocks": [
            gen.limits(sku, warehouse_id)
            for sku in [*SKUS, "x"]
            for warehouse_id in WAREHOUSES
        ],
        "product_feed": [gen.product_change(feed_id) for feed_id in range(300)],
        "supplier_feed": [gen.supplier_offer(feed_id) for feed_id in range(50)],
        "purchase_lines": [gen.purchase(line_id) for line_id in range(400)],
    }


class _EdgeCaseGenerator(Random):
    def mostly(self, default, edge_cases, edge_case_rate=0.12):
        return self.choice(edge_cases) if self.random() < edge_case_rate else default

    def code(self, choices, missing=(None,)):
        return self.mostly(self.choice(choices), [*EDGE_CASE_STRINGS, *missing * 4])

    def flag(self):
        return self.mostly(True, [False, None], 0.25)

    def price(self):
        typical_price = Decimal(self.choice([250, 1000, 1999, 30000])) / 100
        return self.mostly(
            typical_price, [Decimal(0), Decimal(-5), Decimal("99999999.99")]
        )

    def with_repeats(self, rows):
        rows += self.sample(rows, 40) + [rows[0]] * 15
        self.shuffle(rows)
        return rows

    def with_nulls(self, row):
        return {name: self.mostly(value, [None], 0.06) for name, value in row.items()}

    def item(self):
        return {
            "sku": self.mostly(self.code(SKUS + SKUS[:4] * 5), [None], 0.05),
            "product_id": self.mostly(None, SKUS + [""], 0.3),
            "quantity": self.mostly(self.randint(1, 20), EDGE_CASE_QUANTITIES, 0.02),
            "unit_price": self.mostly(
                self.choice([2.5, 5.0, 10.0, 19.99]), EDGE_CASE_PRICES, 0.01
            ),
        }

    def order(self, on=None):
        on = self.choice(ORDER_DAYS) if on is None else on
        items = [
            self.mostly(self.item(), [None], 0.02) for _ in range(self.randint(0, 12))
        ]
        nearby_dates = [str(day(on + offset)) for offset in (-3, -2, -1, -1, 1)]
        minutes = self.mostly(self.randrange(0, 1440, 20), [-30, 1440, 3000], 0.03)
        return {
            "order_id": self.mostly(
                f"O{self.randrange(2500)}", [None, "", "HOT", "HOT"]
            ),
            "store_id": self.code(["T1", "T1", "T1", "T2", "T3", "T4", "T5"]),
            "order_date": self.mostly(
                str(day(on)), EDGE_CASE_DATES + nearby_dates * 3, 0.2
            ),
            "items": self.mostly(items, [None], 0.02),
            "batch_date": day(on),
            "received_at": datetime.combine(day(on), time())
            + timedelta(minutes=minutes),
        }

    def stock_count(self, on=None):
        on = self.choice(STOCK_DAYS) if on is None else on
        return {
            "snapshot_date": self.mostly(str(day(on)), EDGE_CASE_DATES),
            "warehouse_id": self.mostly(self.choice(WAREHOUSES), [None, " "], 0.04),
            "sku": self.code([*SKUS, "IDLE"]),
            "available_qty": self.mostly(
                self.randint(-10, 60), EDGE_CASE_QUANTITIES, 0.06
            ),
            "reserved_qty": self.mostly(self.randint(0, 9), EDGE_CASE_QUANTITIES, 0.06),
            "batch_date": day(on),
        }

    def order_files(self):
        files = [
            raw_file("none.json", "[]", 31),
            raw_file("bare.json", "[{}, null]", 33),
        ]
        for i in range(20):
            day_offset = self.choice([32, 33, 34])
            orders = [
                self.order(day_offset) | {"note": {"a": [1]}}
                for _ in range(self.randint(1, 8))
            ]
            for line_item in (
                item for order in orders for item in order["items"] or [] if item
            ):
                line_item["unit_price"] = self.choice([None, 3, 2.5, 1e3])
            json_options = {
                "indent": self.choice([None, 2]),
                "ensure_ascii": self.random() < 0.5,
            }
            files.append(
                raw_file(
                    f"{i}.json",
                    json.dumps(orders, default=str, **json_options),
                    day_offset,
                )
            )
        malformed = enumerate([*BAD_ORDER_FILES, files[-1]["file_text"][:-9]])
        return files + [
            raw_file(f"bad-{n}.json", text, self.choice([8, 33]))
            for n, text in malformed
        ]

    def stock_files(self):
        files = [
            raw_file("empty.csv", "", 34),
            raw_file("header.csv", STOCK_HEADER, 34),
        ]
        for i in range(6):
            day_offset = [32, 33, 35][i % 3]
            rows = [list(self.stock_count(day_offset).values())[:5] for _ in range(15)]
            lines = [
                ",".join("" if cell is None else str(cell) for cell in row)
                for row in rows
            ]
            lines = self.sample([*lines, *EDGE_CASE_STOCK_LINES, STOCK_HEADER], 25)
            line_ending = self.choice(["\n", "\r\n"])
            text = line_ending.join([STOCK_HEADER, *lines]) + self.choice(
                ["", line_ending]
            )
            files.append(raw_file(f"{i}.csv", text, day_offset))
        return files

    def product(self, sku):
        return {
            "sku": sku,
            "product_name": self.mostly(f"Thé, {sku}", EDGE_CASE_STRINGS, 0.4),
            "category": self.choice(CATEGORIES),
            "supplier_id": self.choice(SUPPLIERS),
            "unit_price": self.price(),
            "pack_size": self.choice([6, 12, 1, 0, -2]),
            "moq": self.choice([1, 10, 60, 0, -5]),
            "unit_of_measure": self.choice(["kg", "", None]),
            "safety_stock_qty": self.choice([0, 101, 300, 900, -20]),
            "is_active": self.flag(),
        }

    def supplier(self, supplier_id):
        return {
            "supplier_id": supplier_id,
            "supplier_name": self.mostly("Huiles  & Thés S/A", EDGE_CASE_STRINGS, 0.4),
            "contact_email": self.choice(["buyer@example.com", "", None]),
            "contact_phone": self.mostly("555-0100", [None, "5" * 21]),
            "lead_time_days": self.choice([1, 2, 5, 0, -1]),
            "min_order_value": self.choice(
                [None, Decimal(0), Decimal(9000), Decimal(400000)]
            ),
            "is_active": self.flag(),
        }

    def warehouse(self, warehouse_id):
        names = {"warehouse_name": self.choice(EDGE_CASE_STRINGS), "city": "Fès"}
        region = self.choice(["Nord", None])
        return {
            "warehouse_id": warehouse_id,
            "region": region,
            "is_active": self.flag(),
        } | names

    def limits(self, sku, warehouse_id):
        levels = {
            "reorder_point": self.randint(-5, 40),
            "max_stock_qty": self.randint(10, 70),
        }
        row = {
            "sku": sku,
            "warehouse_id": warehouse_id,
            "safety_stock_qty": self.randint(0, 15),
        }
        return row | self.with_nulls(levels)

    def product_change(self, feed_id):
        change = self.product(self.code([*SKUS[:6], "NEW", "new", "N" * 51]))
        change["product_name"] = self.mostly(
            "Thé", ["é" * 200, "\U0001d49c" * 200, "x" * 201]
        )
        change["changed_at"] = datetime(2025, 3, 1) + timedelta(
            hours=5 * self.randrange(25)
        )
        return {"feed_id": feed_id} | self.with_nulls(change)

    def supplier_offer(self, feed_id):
        offer = self.supplier(self.code([*SUPPLIERS[:7], "S_1", "S" * 51]))
        return {"feed_id": feed_id} | self.with_nulls(offer)

    def purchase(self, line_id):
        day_offset = self.choice([*range(0, 34, 2), 1, 1, 1, 1])
        price = Decimal("2.50")
        quantity = self.mostly(self.choice([12, 60]), [0, -6, 7, 2**31 - 1])
        return {
            "line_id": line_id,
            "supplier_id": self.choice(SUPPLIERS[:4]),
            "order_date": day(day_offset),
            "warehouse_id": self.choice(["W2", "W9", None]),
            "sku": self.code(SKUS[:6], missing=()),
            "quantity_ordered": quantity,
            "unit_price": self.mostly(price, [self.price()]),
            "line_total": quantity * price,
            "received_date": self.mostly(
                day(day_offset + self.randint(-1, 6)), [None], 0.2
            ),
            "received_qty": self.mostly(quantity, EDGE_CASE_QUANTITIES, 0.3),
        }
