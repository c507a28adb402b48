"""Small edge-case tables. All rows, including the malformed ones, are synthetic test data."""

from __future__ import annotations

import json

from tests.support import utc

_YEAR_END = utc("2020-12-31T23:59:59")
_NEXT_YEAR_START = utc("2021-01-01T00:00:00")

REVIEWS = [
    (1, 10, "Book", "Great plot", "plot twist, plot!", 5, _YEAR_END),
    (2, 10, "Book", None, "The plot was slow", 1, _NEXT_YEAR_START),
    (3, 11, "Book", "Great author", None, 4, utc("2023-06-01T12:00:00")),
    (4, 20, "Tech", "Great battery", "USB3 cable", 5, _YEAR_END),
    (5, 20, "Tech", "", "slow battery", 2, _NEXT_YEAR_START),
    (6, 20, "Tech", "", "", 0, None),
    (7, 10, "Book", "Great plot", "plot twist, plot!", 5, _YEAR_END),
    (
        8,
        None,
        "book",
        "&quot;Nice&quot; &amp;quot; &copy2021",
        "caf&eacute; &zorq;",
        None,
        _NEXT_YEAR_START,
    ),
    (9, 12, "Book ", "one\ntwo", "ab٣cd 😀 ok x", 3, utc("1969-12-31T23:59:59")),
    (10, 12, " ", "plot", "battery", 4, _NEXT_YEAR_START),
    (11, 12, "", "plot", "twist", 4, _NEXT_YEAR_START),
    (12, 20, None, "battery", "cable cable", 9, _NEXT_YEAR_START),
    (13, 21, "Tech", "\n\n", "  ", 1, _NEXT_YEAR_START),
    (
        14,
        21,
        "Tech",
        "İSTANBUL ΟΔΟΣ",
        "“cable” one\ntwo 😀 " + "z" * 3000,
        1,
        _NEXT_YEAR_START,
    ),
    (15, 30, "Only\tstopwords", "the", "WAS the", 5, _NEXT_YEAR_START),
    (16, 30, "Two\nlines", "ｚｚ 𝐚𝐚", "ｚｚ 𝐚𝐚 a\rb", 5, _NEXT_YEAR_START),
    (-17, 30, "Ünï", "𝐚𝐚 ｚｚ", "?!", 2, _NEXT_YEAR_START),
    (18, None, None, None, None, None, None),
    (19, 30, None, "nothing known", " ", 3, None),
]

_MONDAY = utc("2024-01-08T00:00:00")
_SUNDAY = utc("2024-01-07T23:59:59")

FEED = [
    (1, 100, 10, "Book", "New plot", "a slow author", 4, _SUNDAY, _SUNDAY),
    (1, 100, 10, "Book", "New plot", "a slow author", 4, _SUNDAY, _SUNDAY),
    (2, 100, 10, "Tech", "Moved", "battery", 2, _MONDAY, utc("2024-01-09T00:00:00")),
    (
        3,
        100,
        10,
        "Book",
        "Late",
        "twist",
        1,
        _SUNDAY,
        utc("2024-01-08T23:59:59.000001"),
    ),
    (4, 3, None, None, None, None, None, None, _MONDAY),
    (5, 4, 20, "Toys", "Great toy", "no cable", 5, _MONDAY, utc("2024-01-31T23:59:59")),
    (6, 4, 20, "Tech", "Tie", "great cable", 5, _MONDAY, utc("2024-02-01T00:00:00")),
    (
        7,
        101,
        20,
        "Toys",
        "toy",
        "&lt;b&gt;toy",
        5,
        utc("2030-01-01"),
        utc("2024-02-01T00:00:00"),
    ),
    (8, 102, 20, " ", "plot", None, 3, _MONDAY, _MONDAY),
    (9, 103, 20, "", "\t", None, 3, None, _MONDAY),
    (10, 103, 20, "Tech", " ", " ", 3, None, _MONDAY),
]

EXPORT_LINES = [
    *(
        json.dumps({"category": r[2], "summary": r[3], "reviewText": r[4]})
        for r in REVIEWS
    ),
    "",
    " \t ",
    "{bad",
    "export stopped",
    '{"category":"Book","reviewText":"cut off',
    '{"category":"Book","reviewText":"plot"} trailing',
    '{"category":"Book"},{"category":"Tech"}',
    "{'category':'Book'}",
    "null",
    "[1,2]",
    '"plot"',
    "{}",
    ' {"category":"Book","reviewText":"padded plot"} \r',
    '{"category":7,"reviewText":"plot"}',
    '{"category":"7","summary":"true","reviewText":"[plot]"}',
    '{"category":"Tech","summary":true,"reviewText":5}',
    '{"category":"Tech","summary":["usb", "cable"],"reviewText":{"body": "battery"}}',
    '{"category":"Book","reviewText":"battery","category":"Tech"}',
    '{"category":"Book","reviewText":"plot","category":null}',
    '{"Category":"Book","variant":{"category":"Tech","size":{"a":1,"a":2}}}',
    '{"c\\u0061tegory":"Book","reviewText":"say \\"plot\\":\\\\","":1.5}',
]

CSV_LINES = [
    "label,text",
    "Book,The Plot thickens",
    'Book," The Plot, the. "',
    'Tech,"a \\"good\\" cable \\\\ plug"',
    "label,text",
    '"label","text"',
    "",
    " \t",
    "Tech",
    ",",
    '"",""',
    ",no label",
    " ,space label",
    "Tech, ",
    "7,cable,surplus,fields",
    "#Tech,cable  plug",
    "Book,The Plot thickens",
]

STOPWORD_LINES = [
    "the",
    " WAS\t",
    "",
    "the",
    "don't",
    "two words",
    " Unused",
    "a\\b",
    "x",
]


def _to_line_rows(lines: list[str], extension: str) -> list[tuple]:
    return [
        (n, f"file-{n % 2}.{extension}", n // 2 + 1, line)
        for n, line in enumerate(lines)
    ]


TABLES = {
    "reviews": REVIEWS,
    "review_feed": FEED,
    "review_lines": _to_line_rows(EXPORT_LINES, "jsonl"),
    "csv_lines": _to_line_rows(CSV_LINES, "csv"),
    "stopword_lines": list(enumerate(STOPWORD_LINES, 1)),
    "documents": [
        (1, "le chat", "fr"),
        (2, "the cat", "en"),
        (3, None, "en"),
        (4, "cat", None),
    ],
    "prediction_log": [
        (1, 1, "amber", "Book", "Book", _SUNDAY),
        (1, 1, "amber", "Book", "Book", _SUNDAY),
        (2, 1, "amber", "Book", "Tech", _SUNDAY),
        (3, 1, "amber", "Book", "Book", None),
        (4, 4, "amber", "Tech", "Tech", _MONDAY),
        (5, 1, "birch", "Book", "Book", _MONDAY),
        (6, 4, "birch", "Tech", "Toys", _MONDAY),
        (7, 999, "birch", "Tech", "tech", _MONDAY),
        (8, 5, "birch", " ", "Tech", _MONDAY),
        (9, 5, "cedar", "Tech", None, _MONDAY),
        (10, 4, "dune", "Tech", "Tech", _MONDAY),
    ],
    "model_terms": [
        ("plot", 1.5),
        ("battery", 2.0),
        ("cable", 2.0),
        ("the", 0.1),
        ("great", 0.5),
    ],
    "model_classes": [("Tech", -0.5), ("Book", -0.5), ("Retired", -2.0)],
    "model_weights": [
        ("Book", "plot", 2.0),
        ("Book", "great", 0.25),
        ("Book", "battery", 1.5),
        ("Tech", "battery", 1.25),
        ("Tech", "cable", 1.25),
        ("Tech", "great", -1.0),
        ("Tech", "unknown", 9.0),
        ("Unknown", "plot", 9.0),
    ],
}
