"""A small source feed and warehouse full of edge cases. All data, including the corrupt records, is synthetic.

The data is skewed: one customer, product, invoice and duplicate group each account for about a third of their table.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from tests.support import make_fact, make_line
from tillworks.schemas import CSV_HEADER

HEADER = ",".join(CSV_HEADER).encode()

_COUNTRIES = ["Norland", "Norland", "Norland", "NORLAND", "Île Basse", "Sudmark", None]
_NAMES = [
    "tin jug",
    "TIN JUG",
    "Oak Tray",
    "crème pot",
    "straße sign",
    "😀 mug",
    "ﬀ",
    "～ fan",
]
_PRICES = ["2.50"] * 12 + ["2.55", "3.00", "12.50", "12.51", "0.50", "0.49", "0", "-9"]
_EDGE_CASE_FIELDS = {
    "invoice_no": [None, "", "c5", " C5", "C", "9" * 50, "9" * 51, "😀" * 50],
    "stock_code": [None, "", "s1", "S1 ", "S" * 50, "S" * 51],
    "description": [
        None,
        "",
        " \t",
        " tin jug ",
        "tin  jug",
        "tin\njug\n",
        "​tin",
        "long " * 900,
    ],
    "quantity": [None, 0, -1, 10000, 10001, -10000, -10001, 2**31 - 1, -(2**31)],
    "invoice_date": [
        *(
            None,
            "",
            "2024-04-09 08:05",
            "13/1/2024 8:05",
            "2/30/2024 8:05",
            "2/29/2023 8:05",
            "2/29/2024 0:00",
        ),
        *(
            "4/9/2024 24:00",
            "4/9/2024 8:60",
            "4/9/2024 8:5",
            "4/9/24 8:05",
            "4/9/2024 8:05\n",
            " 4/9/2024 8:05",
        ),
        *(
            "04/09/2024 08:05",
            "3/10/2024 2:30",
            "12/30/2024 23:59",
            "1/1/0000 0:00",
            "1/1/0001 0:00",
            "٤/9/2024 8:05",
        ),
        *("10/10/1582 1:00", "12/31/9999 23:59"),
    ],
    "unit_price": [
        None,
        "0",
        "-1",
        "0.001",
        "0.005",
        "1.005",
        "99999999.994",
        "99999999.995",
        "99999999999999.9999",
    ],
    "customer_id": [
        None,
        "",
        "007",
        "7.0",
        "TMP-7",
        " 7",
        "7\n",
        "-7",
        "+7",
        "٧",
        "9" * 18,
        "9" * 19,
    ],
    "country": [None, "", " Norland ", "N" * 51, " " + "N" * 50 + " "],
}


def tables() -> dict[str, list[dict]]:
    rng = random.Random(5)
    days = [
        date(2021, 12, 20) + timedelta(days=n) for n in range(833) if not 380 < n < 440
    ]
    facts = _generate_facts(rng, days)
    return {
        "invoice_lines": _generate_lines(rng, facts),
        "invoice_files": [
            {
                "file_id": 10 * n,
                "file_name": f"day-{n % 7}.csv",
                "received_at": datetime(2024, 4, 1),
                "content": data,
            }
            for n, data in enumerate(exports(), start=1)
        ],
        "fact_transactions": facts,
        "dim_customers": _inject_nulls(
            rng, [_generate_customer(rng, n) for n in range(1, 31)], keep=1
        ),
        "dim_products": _inject_nulls(
            rng, [_generate_product(rng, n) for n in range(1, 41)], keep=2
        ),
        "dim_dates": _inject_nulls(rng, [_day(day) for day in days], keep=2),
        "categories": [
            {"category_id": n, "category_name": name}
            for n, name in enumerate(["Bath", "Art", "Bath", None, "Unused"], start=1)
        ],
        "query_performance_log": _inject_nulls(
            rng, [_generate_query_log(rng, n) for n in range(1, 200)], keep=1
        ),
    }


def exports() -> list[bytes]:
    """Return CSV files covering quoting, line endings, encodings, missing values and every rejection reason."""
    plain = b"1,S1,tin jug,2,4/9/2024 8:05,1.5,7,Norland"
    quoted = b'2,S2,"jug, ""big""\r\n\r\nand\nwide","3",4/10/2024 9:00,0.0049,007," Sudmark "'
    latin = "3,S3,crème £3,1,5/1/2024 0:00,2.005,8,Île Basse"
    missing = b'4,NA,"N/A",-1,#N/A N/A,,null," NA"'
    bad_bytes = b"6,S4,\xef\xbf\xbd \xe2\x82 \xed\xa0\x80,1,5/1/2024 0:00,1,8,\xa3"
    multiline = b"\n".join(
        b'%d,S%d,"line\n%d",1,6/2/2024 7:30,1,9,Norland' % (n, n % 5, n)
        for n in range(60)
    )
    bodies = [
        b"\n".join(
            [
                plain,
                plain,
                b"",
                quoted,
                missing,
                latin.encode(),
                b"#5,S1,back\\slash,1,x,1,7.0,",
            ]
        ),
        b"\r\n".join([latin.encode("latin-1"), b"", bad_bytes, b""]),
        b"7,S1,N\xffA,1\xa02,4/9/2024 8:05,1,7,Norland\nC8,S1,jug,-2,4/9/2024 8:05,1,7,Norland\n",
        multiline,
        multiline,
        b"",
        plain + b"\n9,S1,short\n" + plain + b",extra\n   \n" + plain,
        b"\n".join(
            [
                plain.replace(b",2,", b",two,"),
                plain.replace(b"1.5", b'"4,20"'),
                plain.replace(b",2,", b",,"),
            ]
        ),
        plain.replace(b",2,", b",1234567890,")
        + b"\n"
        + plain.replace(b"1.5", b"1.23456"),
    ]
    return [
        *(HEADER + b"\n" + body for body in bodies),
        b"\xef\xbb\xbf\r\n\n" + HEADER + b"\r\n" + plain.replace(b"tin", b"first"),
        HEADER,
        b"",
        b"",
        b"\n",
        plain + b"\n" + HEADER,
        HEADER.lower() + b"\n" + plain,
    ]


def _generate_lines(rng: random.Random, facts: list[dict]) -> list[dict]:
    def generate_record() -> dict:
        invoice = rng.randrange(150)
        sold_at = datetime(2024, 3, 1) + timedelta(
            hours=17 * invoice + rng.choice([0] * 20 + [1])
        )
        is_cancellation = rng.random() < 0.1
        code = rng.choice([1, rng.randrange(1, 50), rng.randrange(1, 50)])
        return {
            "received_at": sold_at
            + timedelta(
                seconds=rng.choice([-5400, 60, 60, 60, 86400, 86401, 40 * 86400])
            ),
            "invoice_no": f"{'C' * is_cancellation}{invoice}",
            "stock_code": f"S{code}",
            "description": (
                rng.choice(_NAMES[:6]) if rng.random() < 0.03 else f"item {code // 2}"
            ),
            "quantity": rng.randrange(1, 30) * (-1 if is_cancellation else 1),
            "invoice_date": _format_sale_time(sold_at),
            "unit_price": rng.choice(["1.5", "2.345", "12.5", "0.335"]),
            "customer_id": str(7 if invoice % 3 == 0 else invoice % 40),
            "country": rng.choice(_COUNTRIES),
        }

    records = [generate_record() for _ in range(700)]
    records += [
        generate_record() | {name: value}
        for name, values in _EDGE_CASE_FIELDS.items()
        for value in values
        for _ in range(2)
    ]
    records += [
        generate_record() | {"quantity": 10000, "unit_price": price}
        for price in ("999999.994", "999999.995") * 2
    ]
    records += [
        generate_record()
        | {
            "invoice_no": fact["invoice_no"],
            "stock_code": f"S{(fact['product_id'] or 0) // 2}",
            "quantity": fact["quantity"] + rng.choice([0, 0, 1]),
            "invoice_date": _format_sale_time(fact["invoice_date"]),
            "unit_price": str(fact["unit_price"] + Decimal("0.004")),
            "customer_id": f"0{fact['customer_id']}",
        }
        for fact in rng.sample(facts, 80)
    ]
    records += [
        record | {"received_at": record["received_at"] - timedelta(days=3)}
        for record in rng.sample(records, 90)
    ]
    records += [{"invoice_no": "flood"}] * 500
    rng.shuffle(records)
    lines = [
        make_line(3 * n - 30, batch_id=1 + 3 * n // len(records), **overrides)
        for n, overrides in enumerate(records)
    ]
    return [*lines, make_line(10**15, batch_id=9, customer_id=None)]


def _generate_facts(rng: random.Random, days: list[date]) -> list[dict]:
    boundary_times = [
        datetime(2023, 1, 1),
        datetime(2023, 12, 31),
        datetime(2023, 12, 31, 0, 1),
        datetime(2024, 3, 10, 2, 30),
    ]
    times = boundary_times + [
        datetime.fromordinal(day.toordinal()) + timedelta(hours=rng.randrange(24))
        for day in days[::4]
    ]
    sales = []
    for _ in range(1500):
        invoice = rng.randrange(len(times))
        product_id = rng.choice([2, 2 * rng.randrange(1, 8), 2 * rng.randrange(1, 44)])
        sales.append(
            {
                "invoice_no": rng.choice(["giant", f"F{invoice}", f"F{invoice}"]),
                "customer_id": rng.choice(
                    [7 if invoice % 3 == 0 else invoice // 6] * 12 + [None, 2]
                ),
                "product_id": rng.choice([product_id] * 20 + [None]),
                "date_id": rng.choice(
                    [_make_date_id(times[invoice])] * 20
                    + [None, -1, _make_date_id(days[0])]
                ),
                "invoice_date": times[invoice],
                "quantity": 4 if product_id == 4 else rng.choice([0, 1, 2, 3, 12, 48]),
                "unit_price": rng.choice(_PRICES),
                "created_at": rng.choice([datetime(2024, 4, 1)] * 9 + [None]),
            }
        )
    for created_at in (
        datetime(2024, 4, 1),
        datetime(2024, 3, 31),
        datetime(2024, 4, 2),
        None,
    ):
        sales += [sale | {"created_at": created_at} for sale in rng.sample(sales, 40)]
    sales[0] |= {"total_amount": Decimal("4321.00")}
    return [make_fact(2 * n + 1, **sale) for n, sale in enumerate(sales)]


def _generate_customer(rng: random.Random, customer_id: int) -> dict:
    return {
        "customer_id": customer_id,
        "country": "N" * 51 if customer_id == 30 else rng.choice(_COUNTRIES),
        "first_purchase_date": date(2022, 1, customer_id),
        "last_purchase_date": date(2025, 1, customer_id),
        "total_orders": customer_id,
        "lifetime_value": Decimal(
            rng.choice(
                ["-5", "0", "499.99", "500", "500.01", "2000", "5000", "5000.01"]
            )
        ),
        "created_at": datetime(2022, 2, 1),
        "updated_at": datetime(2023, 2, 1),
    }


def _generate_product(rng: random.Random, index: int) -> dict:
    return {
        "product_id": 2 * index,
        "stock_code": f"S{index}",
        "description": rng.choice(_NAMES),
        "unit_price": Decimal("2.50"),
        "category_id": rng.choice([1, 2, 3, 4, 1, 2, 99]),
        "created_at": datetime(2022, 2, 1),
    }


def _day(day: date) -> dict:
    return {
        "date_id": _make_date_id(day),
        "full_date": day,
        "year": day.year,
        "quarter": (day.month + 2) // 3,
        "month": day.month,
        "month_name": f"{day:%B}",
        "week": day.isocalendar().week,
        "day_of_month": day.day,
        "day_of_week": day.weekday(),
        "day_name": f"{day:%A}",
        "is_weekend": day.weekday() > 4,
        "created_at": datetime(2022, 2, 1),
    }


def _generate_query_log(rng: random.Random, index: int) -> dict:
    return {
        "log_id": 5 * index,
        "query_name": rng.choice(["Best Sellers", "best sellers", "Weekdays"]),
        "execution_time_ms": rng.choice(
            [0, 1999, 2000, 2**31 - 1, rng.randrange(9000), rng.randrange(9000)]
        ),
        "logged_at": datetime(2024, rng.randrange(1, 4), 1),
    }


def _inject_nulls(rng: random.Random, rows: list[dict], keep: int) -> list[dict]:
    """Return the rows with a few values randomly set to null, leaving the first ``keep`` columns intact."""
    return [
        row | {name: None for name in list(row)[keep:] if rng.random() < 0.07}
        for row in rows
    ]


def _make_date_id(day: date) -> int:
    return day.toordinal() * 7 % 9973


def _format_sale_time(time: datetime) -> str:
    return f"{time.month}/{time.day}/{time.year} {time.hour}:{time:%M}"
