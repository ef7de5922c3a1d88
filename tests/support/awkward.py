"""A small dataset in which nearly every row is an edge case.

All data is synthetic, including the deliberately malformed CSV lines. Low-cardinality accounts, products
and dates produce identical, adjacent and overlapping terms, and every nullable column is sometimes null.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import accumulate
from random import Random

from termbook.settings import DEFAULT_RUN_DATE
from tests.support.data import Order, csv_lines, day, assign_contract_ids

BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"

_RUN_DATE_OFFSETS = [
    -1000,
    -366,
    -365,
    -61,
    -60,
    -31,
    -30,
    -9,
    -8,
    -7,
    -1,
    0,
    1,
    23,
    24,
    58,
    59,
    60,
    365,
]
_BOUNDARY_DATES = (
    "2023-02-28 2023-07-31 2024-01-31 2024-02-29 2024-03-01 2024-06-30 2024-07-31 2024-12-31 "
    "2025-01-01 2025-01-31 2025-02-28 2025-06-30 2025-07-01 2026-02-28 2026-07-31 2029-03-01"
)
DAYS = sorted(
    {DEFAULT_RUN_DATE + timedelta(days=offset) for offset in _RUN_DATE_OFFSETS}
    | set(map(day, _BOUNDARY_DATES.split()))
)
AMOUNTS = [
    None,
    None,
    *map(Decimal, "0 0.01 0.10 0.20 -0.30 1200 1200 -1200 999.99 87654321.09".split()),
]
SEATS = [None, 0, -3, 1, 1, 1, 2, 5, 9, 10, 11, 25, 26, 9999, 10000]

CSV_FILES = {
    "dim_customers_v2.csv": [
        f"{BOM}  ",
        "customer_id, customer_name ,\"country_id\",'Cust_Type_Id'",
        "1,Customer 1,1,1",
        "1,Customer 1,1,1",
        '2,"Comma, ""quote"" and back\\slash\\",2,',
        '" 3 ","  padded  "," 1",2 ',
        "4,first version,1,1",
        "",
        "4,Cafe\N{COMBINING ACUTE ACCENT},,",
        "4,rejected correction,x,1",
        "5",
        ",,,",
        ",,,,",
        "6,too,many,fields,here",
        "+7,plus sign,1,1",
        "8.0,fraction,1,1",
        "-9,negative,-1,-0",
        "1234567890123456789,nineteen digits,1,1",
        "\N{ARABIC-INDIC DIGIT FIVE},other digits,1,1",
        "\t10,tab,1,1",
        '11,inner "quotes" stay,1,1e3',
        '12,"",1,1',
        '13, "not quoted",1,1',
        '14,"""",1,1',
        '16,two ""inner"" quotes,1,1',
        f"{BOM}15,mark inside a file,1,1",
        "900," + "long " * 4000 + ",1,1",
        '901,"' + 'long, "" ' * 4000 + '",1,1',
        "\t",
    ],
    "dim_pricing.csv": [
        f"{BOM}prod_id,eff_date,min_qty,max_qty,unit_price",
        "1,1/1/2024,1,9,100",
        "1,01/01/2024,001,10,99.5",
        "1,1/1/2024,1,11,bad",
        ' 2 ,"2/29/2024", 1 ,9999,0.05',
        "2,2/29/2023,1,9999,10",
        "2,13/1/2024,1,9999,10",
        "2,2024-01-01,1,9999,10",
        "2,1/1/24,1,9999,10",
        "2,1/1/0000,1,9999,10",
        "2,10/10/1582,1,9999,10",
        "3,12/31/9999,999999999,999999999,9999999999999999.99",
        "3,1/1/2024,1,9999999999,10",
        '3,1/1/2024,1,9,"1,000"',
        "3,1/1/2024,1,9,10.",
        "3,1/1/2024,1,9,10.123",
        "-3,1/1/2024,1,9,10",
        "3,1/1/2024,1,9",
    ],
    "dim_products.csv": [
        "product_id,Intro_Date",
        "1,7/31/2024",
        "2,31/7/2024",
        "3,",
        "4,4/31/2024",
        "5, 1/2/2020 ",
    ],
    "types.csv": [
        "whole,wide,part,point,none,eff_date",
        "1,1234567890123456789,1,1.,,1/1/2024",
        " -2 ,1,-0.5,2, ,",
    ],
    "odd name+50%.csv": [
        'a.b,c d,`e`,"f,g",stra\N{LATIN SMALL LETTER SHARP S}e,line,fields',
        "1,2,3,4,5,6,7",
    ],
    "Types.csv": ["only", "x", "x"],
    "_hidden.csv": ["a", "1"],
    "header_only.csv": ["a,b"],
    "no_header.csv": [BOM, "   "],
    "empty_name.csv": ["a,' ',c", "1,2,3"],
    "repeated_name.csv": ["name, 'NAME'", "1,2"],
    "too_wide.csv": ["a,b", "1,2", "1,2,"],
    "shouting.CSV": ["a", "1"],
    "notes.txt": ["not, a, table"],
}


def _orders(rng: Random, count: int) -> list[Order]:
    rows = []
    for _ in range(count):
        start, end = sorted(rng.sample(DAYS, 2))
        if rng.random() < 0.35:
            end = start.replace(
                year=start.year + 1,
                day=min(start.day, 28) if start.month == 2 else start.day,
            )
        contract_date = min(
            start + timedelta(days=rng.choice([-70, -60, -59, -1, 0, 0, 1, 200])),
            DEFAULT_RUN_DATE,
        )
        start, end = rng.choice(
            [(start, end)] * 12
            + [(None, end), (start, None), (end, start), (start, start)]
        )
        account = rng.choice([None, -1, 7, 7, 7, 7, *rng.sample(range(1, 60), 7)])
        product = rng.choice([1, 1, 1, 2, 2, 3, 4, 5, 6, 7, 99])
        rows.append(
            Order(
                account,
                None,
                contract_date,
                rng.choice(AMOUNTS),
                product,
                rng.choice(SEATS),
                start,
                end,
            )
        )
    orders_with_reruns = assign_contract_ids(rows + rng.sample(rows, count // 10))
    return orders_with_reruns + rng.choices(orders_with_reruns, k=count // 10)


def _generate_pricing(rng: Random) -> list[tuple]:
    return [
        (
            product,
            eff_date,
            min_qty,
            rng.choice([None, 0, min_qty, min_qty + 4, 30, 9999, 9999, 2**31 - 1]),
            price,
        )
        for product in (1, 2, 3, 4, 5, 98)
        for eff_date in rng.sample([*DAYS, date(2026, 1, 1)], 3)
        for min_qty in rng.sample([-5, 0, 1, 5, 10, 26, 10000], 4)
        for price in [
            rng.choice([None, *map(Decimal, "0 -5 0.01 99.99 1200 1200 240".split())])
        ]
    ]


def _generate_curve(rng: Random, outcomes: list[int]) -> list[tuple]:
    """Return (outcome, percentage, cumulative percentage) rows with occasional null or invalid values."""
    probs = [100 / len(outcomes)] * len(outcomes)
    return [
        (
            outcome,
            rng.choice([prob] * 12 + [None, -1.0, 150.0]),
            rng.choice([total] * 12 + [None, 30.0]),
        )
        for outcome, prob, total in zip(outcomes, probs, accumulate(probs))
    ]


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    rng = Random(seed)
    launch_dates = [
        "2020-01-01",
        "2024-02-29",
        "2024-08-31",
        "2025-07-31",
        "2025-08-08",
        "2025-08-09",
        None,
        "2025-03-01",
    ]
    foreign_keys = [None, 1, 1, 2, 3, 9]
    return {
        "contract_orders": _orders(rng, 500),
        "dim_customers": [
            (
                row_id,
                rng.choice([None, f"Customer {row_id}", " padded "]),
                rng.choice(foreign_keys),
                rng.choice(foreign_keys),
            )
            for row_id in range(1, 70)
            if row_id % 9
        ],
        "dim_products": [
            (
                row_id,
                f"Product {row_id}",
                rng.choice(foreign_keys),
                rng.choice(foreign_keys),
                day(launch_date),
            )
            for row_id, launch_date in enumerate(launch_dates, 1)
        ],
        "dim_pricing": _generate_pricing(rng),
        "dim_country": [
            (1, "Aye", "AYE", "AY", 1, 1),
            (2, None, None, None, 2, 1),
            (3, "Cee", "CEE", "CE", None, 9),
        ],
        "dim_names": [
            (name, row_id, rng.choice([None, "Same", f"{name} {row_id}"]))
            for name in (
                "region",
                "subregion",
                "cust_type",
                "ptype",
                "pfamily",
                "channel",
            )
            for row_id in rng.sample([1, 2, 3, 9], 3)
        ],
        "quantity_curves": [
            (name, ptype, *row)
            for name in ("renewal_up", "renewal_down", "addon", "new", "recapture")
            for ptype in (1, 2, 3)
            for row in _generate_curve(
                rng, rng.choice([[1, 2, 3, 4], [1, 2, 3, 4], [0, 1, 3, 20], [-1, 2]])
            )
        ],
        "day_curves": [
            (name, *row)
            for name in ("renewal", "start")
            for row in _generate_curve(
                rng, [days for days in range(61, -1, -1) if days != 24]
            )
        ],
        "recap_bands": [
            (-5, 1, 20000),
            (1, 30, 2),
            (30, 60, None),
            (62, 1000, -1),
            (500, 400, 3),
            (1000, None, 1),
        ],
        "new_logos_curve": [
            (ptype, age, rng.choice([None, 0, 9, 40]))
            for ptype in (1, 2, 3)
            for age in (0, 1, 5, 12, 13)
        ],
        "run_marker": [
            (datetime(2025, 8, run_day), date(2025, 8, run_day), date(2025, 8, run_day))
            for run_day in (6, 1)
        ],
        "csv_lines": csv_lines(CSV_FILES),
    }
