"""Small input tables covering the edge cases their schemas allow.

All data here, including the malformed text, is synthetic. Nulls, duplicates and extreme values are
common, dates cluster around run window boundaries, and one hot key holds a third of the rows.
"""

import random
from datetime import date, datetime, time, timedelta

from tests.support import INT_MAX, money

EDGE_CASE_DATES = [
    date.fromisoformat(text)
    for text in (
        "1970-01-01 2023-02-27 2023-02-28 2023-03-01 2023-03-02 2023-04-20 2023-04-26 2023-04-27 "
        "2023-04-28 2023-04-29 2023-04-30 2023-05-01 2023-05-03 2023-05-04 2023-05-31 2023-06-01 "
        "2023-06-15 2023-06-16 2023-06-17 2023-06-29 2023-06-30 2023-07-01 2032-04-28"
    ).split()
]
NAMES = [
    *(
        None,
        "",
        " ",
        "Ann",
        "ann",
        "Ann ",
        "\\N",
        "a,b",
        'say "hi"',
        '"',
        '""',
        "back\\",
    ),
    *(
        "two\nlines",
        "cr\rlf\r\n",
        "é",
        "e\u0301",
        "\uff5e",
        "\U0001f600",
        "#x",
        "x" * 5000,
    ),
]
AMOUNTS = [
    None,
    *map(money, ("0", "0.01", "-0.01", "10.55", "-7", "9999999999999999.99")),
]
DATE_STRINGS = [
    *(
        "",
        "2023-4-1",
        "2023-02-30",
        "0000-01-01",
        "0001-01-01",
        "1582-10-10",
        "9999-12-31",
    ),
    *(
        " 2023-04-01",
        "2023-04-01\n",
        "2023-04-01 10:00",
        "2024-02-29",
        "２023-04-01",
        "\\N",
    ),
]
NUMBER_STRINGS = [
    *(
        "",
        " ",
        '""',
        '" 7 "',
        " 7 ",
        "+7",
        "-0",
        "007",
        "0" * 40 + "7",
        "7.0",
        "1e3",
        "0x7",
        "7L",
    ),
    *(
        "\t7",
        "٧",
        "-",
        "\\N",
        '"1,000"',
        ' "7"',
        "2147483647",
        "2147483648",
        "-2147483648",
    ),
    *("9223372036854775807", "9223372036854775808", "-9223372036854775808"),
]
CREDIT_FIELDS = [
    *("", '""', "\\N", '"\\N"', "actor", '"actor"', "Actor", " actor", '12" reel', "é"),
    *(
        "e\u0301",
        '"a,b"',
        '"two\nlines"',
        '"\n\n"',
        '"""said"""',
        '""""',
        '"' + '"",' * 3000 + '"',
    ),
]


def generate_edge_case_inputs(seed: int) -> dict[str, list[tuple]]:
    """Generate edge-case rows for every input table, keyed by table name."""
    rng = random.Random(seed)

    def skewed_key(max_key: int, null_rate: float = 0.08) -> int | None:
        if rng.random() < null_rate:
            return None
        return 1 if rng.random() < 1 / 3 else rng.randint(1, max_key)

    def maybe_replace(value, edge_cases: list, probability: float = 0.08):
        return rng.choice(edge_cases) if rng.random() < probability else value

    def make_date_and_arrival() -> tuple[date | None, datetime]:
        event_date = maybe_replace(rng.choice(EDGE_CASE_DATES), [None])
        arrival = maybe_replace(event_date, EDGE_CASE_DATES) or rng.choice(
            EDGE_CASE_DATES
        )
        arrival += timedelta(days=rng.choice([0, 0, 1, 2, 40]))
        return event_date, datetime.combine(
            arrival, rng.choice([time.min, time(12), time.max])
        )

    def add_duplicates(originals: list[tuple]) -> list[tuple]:
        resent = [
            (*row[:-1], make_date_and_arrival()[1])
            for row in rng.choices(originals, k=40)
        ]
        return originals + resent + rng.choices(originals, k=40)

    def make_order() -> tuple:
        order_date, arrival = make_date_and_arrival()
        return skewed_key(150), order_date, rng.choice(AMOUNTS), arrival

    def make_sale(sale_id: int) -> tuple:
        product_id = maybe_replace(
            skewed_key(20, null_rate=0.004), [99], probability=0.004
        )
        quantity = maybe_replace(rng.randint(-3, 9), [None, 0])
        return (
            sale_id,
            product_id,
            maybe_replace(quantity, [INT_MAX // 3, -INT_MAX // 3], 0.04),
            *make_date_and_arrival(),
        )

    def make_visit(visit_id: int) -> tuple:
        visit_date, arrival = make_date_and_arrival()
        count = maybe_replace(
            maybe_replace(rng.randint(0, 5), [None, -1]), [INT_MAX], probability=0.01
        )
        return visit_id, skewed_key(12, null_rate=0.01), visit_date, count, arrival

    def make_sale_insert(row_no: int) -> tuple:
        sale_id = maybe_replace(rng.randint(1000, 1150), [None, 1, 1000])
        quantity = maybe_replace(
            1, [None, INT_MAX, INT_MAX + 1, -INT_MAX - 1, -INT_MAX - 2]
        )
        sale_date = maybe_replace("2023-04-28", [None, *DATE_STRINGS])
        return row_no, rng.randint(1, 150), sale_id, skewed_key(26), quantity, sale_date

    def make_visit_line(line_no: int) -> tuple:
        fields = [
            maybe_replace(str(rng.randint(1, 250)), NUMBER_STRINGS),
            maybe_replace(str(skewed_key(5, null_rate=0)), NUMBER_STRINGS),
            maybe_replace(
                rng.choice(["2023-04-28", '"2023-05-29"', " 2023-04-30 "]), DATE_STRINGS
            ),
            maybe_replace(str(rng.randint(0, 99)), NUMBER_STRINGS, probability=0.2),
            "",
        ]
        return (
            line_no,
            f"{skewed_key(150, null_rate=0)}.csv",
            ",".join(fields[: maybe_replace(4, [0, 3, 5])]),
        )

    def make_credit(record_no: int) -> tuple:
        fields = rng.choices(CREDIT_FIELDS, k=8)
        fields[2] = maybe_replace(
            f"p{skewed_key(30, null_rate=0)}", CREDIT_FIELDS, probability=0.2
        )
        return record_no, ",".join(
            fields[: maybe_replace(6, [0, 1, 3, 4, 8], probability=0.3)]
        )

    prices = [None, *map(money, (0, 1, 1, "19.99", -2))]
    return {
        "customer_orders": add_duplicates([make_order() for _ in range(150)]),
        "rep_transactions": add_duplicates(
            [
                (
                    skewed_key(300),
                    skewed_key(45),
                    rng.choice(AMOUNTS),
                    *make_date_and_arrival(),
                )
                for _ in range(300)
            ]
        ),
        "sales_reps": [
            (skewed_key(50), rng.choice(NAMES), skewed_key(7)) for _ in range(70)
        ],
        "sales_regions": [(skewed_key(6), rng.choice(NAMES[:6])) for _ in range(12)],
        "account_trans": add_duplicates(
            [
                (
                    skewed_key(200),
                    skewed_key(60),
                    rng.choice(AMOUNTS),
                    *make_date_and_arrival(),
                )
                for _ in range(200)
            ]
        ),
        "products": [
            (n, NAMES[n % len(NAMES)], rng.choice(prices)) for n in range(1, 25)
        ],
        "product_sales": [make_sale(n) for n in rng.sample(range(1, 301), 300)],
        "product_sale_inserts": [
            make_sale_insert(n) for n in rng.sample(range(900), 300)
        ],
        "daily_visits": [make_visit(n) for n in range(300)],
        "visit_lines": [make_visit_line(n) for n in rng.sample(range(900), 400)],
        "title_principals": [make_credit(n) for n in rng.sample(range(900), 400)],
        "rep_region_history": [
            (
                n,
                skewed_key(55),
                skewed_key(8),
                *rng.choices([*EDGE_CASE_DATES, *[None] * 12], k=2),
            )
            for n in rng.sample(range(900), 200)
        ],
    }
