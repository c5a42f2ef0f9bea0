"""Edge-case rows for every rule. All data is synthetic, including the corrupted text."""

from tests.support import line, make_sale
from tillroll.tables import (
    AUDIT,
    CATALOGUE,
    HISTORY,
    INVOICE_LINES,
    STAGED_ITEMS,
    STAGED_TOTALS,
    TOTALS,
    UPLOADS,
)

CSV_HEADER = (
    "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country"
)
CSV_RECORD = "600001,20001,OAK TRAY,6,05-01-2024 08:26,2.55,10001,Norland"
INT_MAX = 2**31 - 1

TEXTS = [
    "",
    " ",
    " two  spaces ",
    "a,b",
    '"',
    '""',
    'say "hi"',
    "back\\",
    '\\"',
    "two\nlines",
    "cr\r",
    "crlf\r\nx",
]
TEXTS += [
    "#hash",
    "null",
    "\\N",
    "straße",
    "\U0001f9fa",
    "\uff5e",
    "tab\t",
    "\ufeffmark",
    "x" * 5000,
]
INTEGERS = [
    "0",
    "-0",
    "+7",
    "007",
    "7.",
    "7.00",
    "7.5",
    ".5",
    "1e3",
    " 7\t",
    "7 7",
    "\u0667",
    "7\x00",
    "7\u00a0",
    "7x",
]
INTEGERS += [str(INT_MAX), str(INT_MAX + 1), str(-INT_MAX - 1), "9" * 30, "", None]
IDS = [
    "-2001",
    "+20001",
    "020001",
    "02001",
    "20001.0",
    "20001.9",
    " 20001 ",
    "2000 ",
    "2000A",
    "200.0",
    "",
    None,
]
PRICES = [
    "2.5",
    "2.50",
    ".5",
    "5.",
    "-0.00005",
    "0.00004999",
    "999999.99994",
    "999999.99995",
    "1e2",
    "1E-2",
    "1e",
]
PRICES += ["2,55", "NaN", "Infinity", "1.5d", "0x10", " 2.55\n", "", None]
DATES = [
    "31-03-2024 01:30",
    "27-10-2024 01:30",
    "29-02-2024 23:59",
    "29-02-2023 10:00",
    "05-01-2024 24:00",
]
DATES += [
    "10-10-1582 10:00",
    "5-1-2024 8:26",
    "2024-01-05 08:26",
    "05/01/2024 08:26",
    "05-01-2024 08:26:30",
]
DATES += ["05-01-2024 08:26 ", "05-01-2024", "", None]


def _history_rows():
    rows = [
        make_sale(description=text, stock_code=f"2000{i % 4}")
        for i, text in enumerate(TEXTS[:-1])
    ]
    rows += [
        make_sale(quantity=units, unit_price="999999.9999")
        for units in (INT_MAX, INT_MAX, -INT_MAX - 1, 0)
    ]
    rows += [
        make_sale(country=country)
        for country in (None, None, "", "norland", "Norland ")
    ]
    # A timestamp in the DST gap, then intervals of exactly and just over 30 minutes across a month boundary.
    timestamps = [
        "2023-03-26 01:30",
        "2023-04-30 23:45",
        "2023-05-01 00:15",
        "2023-05-01 00:45:00.000001",
    ]
    return rows + [
        make_sale(invoice_date=timestamp, customer_id="10002")
        for timestamp in timestamps
    ]


def _audit_rows():
    credit = {"invoice_no": "C1", "quantity": -2, "customer_id": "10002"}
    timestamps = [
        "2023-03-26 01:29:59",
        "2023-03-26 01:30",
        "2023-04-25 01:30",
        "2023-04-25 01:30:01",
        None,
    ]
    rows = [make_sale(**credit, invoice_date=timestamp) for timestamp in timestamps]
    rows += [
        make_sale(invoice_no="C2", quantity=-INT_MAX - 1),
        make_sale(invoice_no="c3", quantity=-1),
    ]
    return [*rows, dict.fromkeys(make_sale())]


def _invoice_line_rows():
    cases = {
        "quantity": INTEGERS,
        "stock_code": IDS,
        "unit_price": PRICES,
        "invoice_date": DATES,
    }
    cases |= {"description": [*TEXTS, None], "country": [*TEXTS, None]}
    rows = [
        line(**{column: value}) for column, values in cases.items() for value in values
    ]
    text_rows = [
        line(stock_code=str(21000 + i), description=text)
        for i, text in enumerate(TEXTS)
    ]
    return [
        *rows,
        *rows,
        *text_rows,
        *(row | {"batch_id": 2} for row in rows),
        dict.fromkeys(line()) | {"batch_id": 3},
    ]


def _upload_rows():
    quoted_record = CSV_RECORD.replace("OAK TRAY", '"A ""B"", C\\"')
    contents = [
        None,
        "",
        CSV_HEADER,
        f"\ufeff{CSV_HEADER}\r\n{quoted_record}\r\n\r\n{CSV_RECORD},\r\n{CSV_RECORD}",
    ]
    contents += [f'{CSV_HEADER}\n,,"",,,,,\nx\n']
    contents += [
        f'{CSV_HEADER}\r\n{CSV_RECORD.replace("Norland", "")}\r\n{CSV_RECORD.replace("Norland", '"A, B"')}\r\n'
    ]
    return [
        (900_000 + i, "till.csv", "2024-07-01 00:00", content)
        for i, content in enumerate(contents)
    ]


def build_edge_case_rows():
    """Return the edge-case rows to append to each table. Their ids and keys satisfy the table constraints."""
    prices = [
        1.0005,
        2.6745,
        -0.0005,
        9999999.9994,
        9999999.9995,
        float("nan"),
        float("inf"),
    ]
    return {
        INVOICE_LINES: _invoice_line_rows(),
        UPLOADS: _upload_rows(),
        HISTORY: [row | {"id": 900_000 + i} for i, row in enumerate(_history_rows())],
        AUDIT: [row | {"id": 900_000 + i} for i, row in enumerate(_audit_rows())],
        CATALOGUE: [(f"X{i}", text, "1.000", 1) for i, text in enumerate(TEXTS)],
        TOTALS: [("X", f"X{i}", text, INT_MAX) for i, text in enumerate(TEXTS)]
        + [("X", "X1 ", "", -1)],
        STAGED_TOTALS: [
            ("X", "X0", "", 2**40),
            ("X", "X1", " ", 0),
            ("X", "X1", None, 1),
            ("X", "new", "", 0),
        ]
        * 2,
        STAGED_ITEMS: [(f"X{i}", "abc", price, 1) for i, price in enumerate(prices)]
        * 2,
    }
