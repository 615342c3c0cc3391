"""Small test tables of edge-case rows. All data, including the corrupted text, is synthetic."""

import random
from collections.abc import Iterable
from datetime import datetime, timedelta
from xml.sax.saxutils import escape

_rng = random.Random(7)

NAMES = [
    *(
        "A",
        "a",
        "B",
        " B",
        "B\t",
        "B\u00a0",
        "b_c",
        "B c",
        "B|label",
        "B#part",
        "#top",
        "_",
        "é",
        "\uff21",
        "𐌰",
    ),
    *(
        "Category:A",
        "Category",
        "category:a",
        "Portal:P",
        "Help:",
        "File:x.png",
        "Template:T:U",
    ),
    *(
        'say "hi", twice',
        "it's",
        "a####b",
        "$$$$$",
        "tab\tinside",
        "back\\slash",
        "null",
        "{x}",
        "%s",
        "<&>",
    ),
]
EDGE_CASE_CATEGORIES = [
    "petty theft",
    " ARSON",
    "",
    'A,"B"',
    "𐌰",
    "\uff21",
    "a\r\nb",
    None,
]
CATEGORIES = ["PETTY THEFT"] * 4 + ["CAR BREAK-IN"] * 3 + EDGE_CASE_CATEGORIES
DISTRICTS = (
    ["ARVENMOOR"] * 3
    + ["SKELL'S REACH"] * 2
    + ["Arvenmoor", "", "Tuesday", "null", None]
)
WEEKDAYS = ["Tuesday"] * 3 + ["Saturday"] * 2 + ["Tue", "Monday ", "", None]
TIMES = [
    *(
        "2019-01-01 00:00:00",
        "2021-03-28 02:30:00",
        "2022-07-05 13:00:00",
        "2023-12-31 23:59:59",
    )
    * 3,
    *("2024-01-01 00:00:00", "2024-02-29 12:00:00", "2025-06-03 07:15:00") * 2,
    *(
        "2023-02-29 12:00:00",
        "2023-01-01 24:00:00",
        "2023-01-01 10:00:60",
        "2023-1-1 1:00:00",
        "2023-01-01",
    ),
    *(
        "2023-01-01T10:00:00",
        " 2023-01-01 10:00:00",
        "2023-01-01 10:00:00\n",
        "0000-01-01 00:00:00",
        "",
        None,
    ),
]
INVALID_NUMBERS = [
    *("", " ", "NaN", "Infinity", "-inf", "1e999"),
    *("1,5", "0x10", "1d", "1_0", "1 2", "--1", ".", "e5", "\t1", "1\n"),
]
POSTS = [
    (7, "seventh", 1.0, 1.0),
    (-2, None, 4.0, 0.5),
    (3, "third", 1.0, 1.0),
    (40, "far", 900.0, 900.0),
    (9, "", 2.5, 4.0),
]


def _random_wiki_text() -> str:
    fragments = [f"[[{name}]]" for name in NAMES]
    fragments += [
        "[[]]",
        "[[ ]]",
        "[[open\n",
        "[[x [[A]] y]]",
        "[[[A]]]",
        "[[a\u2028b]]",
        "word",
    ]
    prefix = _rng.choice([""] * 6 + ["#REDIRECT ", "#redirect", " #REDIRECT"])
    return prefix + " ".join(_rng.choices(fragments, k=_rng.randrange(6)))


def _make_wiki_lines() -> list[str]:
    pages = [
        f"<page><title>{escape(_rng.choice(NAMES))}</title><text>{escape(_random_wiki_text(), {'\n': '&#10;'})}</text></page>"
        for _ in range(60)
    ]
    return [
        *pages,
        *pages[:5],
        *("", " ", "<title>A</title>", "<text>[[A]]</text>"),
        *("<title> </title><text>[[A]]</text>", "<title>E</title><text/>"),
        *("<title>A & B</title><text/>", "<title>&nbsp;</title><text/>"),
        *("<title>A</title><text>[[B]]", "</line><line>"),
        "<title>two&#10;lines&#13;</title><text>&#91;&#x5B;A]]</text><text>[[second]]</text>",
        "<title>Alone</title><text>[[Alone]]</text>",
    ]


def _random_number_string() -> str | None:
    value = _rng.uniform(0, 5)
    valid_numbers = [
        f"{value:.7f}",
        f" {value:.9f} ",
        f"+{value:.8e}",
        "1",
        "1.",
        "1.0000004",
    ]
    return _rng.choice(
        valid_numbers if _rng.random() < 0.9 else [*INVALID_NUMBERS, None]
    )


def _random_report() -> tuple:
    choices = [
        TIMES,
        CATEGORIES,
        ["", "note", None],
        WEEKDAYS,
        DISTRICTS,
        ["OPEN", None],
        ["1 ROW", "2 ROW", "", None],
    ]
    return (
        *map(_rng.choice, choices),
        _random_number_string(),
        _random_number_string(),
    )


def _random_timestamp() -> datetime:
    return datetime(2025, 1, 1) + timedelta(hours=_rng.randrange(4))


def _simulate_feed(events: Iterable[tuple]) -> list[tuple]:
    rows = list(events)
    rows_with_duplicates = rows + _rng.choices(rows, k=len(rows) // 4)
    return _rng.sample(rows_with_duplicates, len(rows_with_duplicates))


def _make_line_rows(files: dict[str, list[str]]) -> list[tuple]:
    rows = [(file_name, line) for file_name, lines in files.items() for line in lines]
    return _rng.sample([(3 * i - 40, *row) for i, row in enumerate(rows)], len(rows))


def _make_numeric_file(n_rows: int, n_features: int) -> list[str]:
    rows = [[_rng.gauss(0, 2) for _ in range(n_features)] for _ in range(n_rows)]
    return [
        ",".join(f"{value:.3f}" for value in (sum(row) + _rng.gauss(0, 4), *row))
        for row in rows
    ]


def _build_tables() -> dict[str, list[tuple]]:
    reports = [_random_report() for _ in range(300)]
    valid_lines = _make_numeric_file(60, 3)
    malformed_lines = [f"1,2,3,{value}" for value in INVALID_NUMBERS[:-1]]
    names = [*NAMES, "", " ", None]
    alphas = ["1", "0", "-0", " .5", "1e-3", "10", "-1", None, *INVALID_NUMBERS[:6]]
    return {
        "wiki_lines": _make_line_rows({"dump": _make_wiki_lines()}),
        "wiki_edits": _simulate_feed(
            (
                i,
                _random_timestamp(),
                _rng.choice([*names[::2], "New"]),
                i % 5 == 0,
                _random_wiki_text() if i % 7 else None,
            )
            for i in range(40)
        ),
        "link_pairs": [
            *((_rng.choice(names[:20]), _rng.choice(names)) for _ in range(90)),
            *[
                ("ring 1", "ring 2"),
                ("ring 2", "ring 1"),
                ("A", "ring 1"),
                ("self", "self"),
                (None, "A"),
            ]
            * 2,
        ],
        "incidents": [
            (7 * i - 100, *report) for i, report in enumerate(reports + reports[:20])
        ],
        "incident_updates": _simulate_feed(
            (
                i,
                7 * _rng.randrange(-9, 30) - 100,
                _random_timestamp(),
                i % 4 == 0,
                *_random_report(),
            )
            for i in range(90)
        ),
        "incident_lines": _make_line_rows(
            {
                "plain": [
                    "Category,DayOfWeek,PdDistrict,X,Y",
                    *(
                        "A,Monday,N,1,2",
                        ' A ,"",,1e0," 2 "',
                        '"a,""b""",Monday,"""",NaN,1e999',
                        ",,,,",
                        "",
                        "  ",
                    ),
                    *(
                        'A,Mon"day,N,1,2',
                        '"A"x,Monday,N,1,2',
                        '"A,Monday,N,1,2',
                        "A,Monday,N,1",
                        "A,Monday,N,1,2,",
                    ),
                    *("Category,DayOfWeek,PdDistrict,X,Y", "A,Monday,N,1,2"),
                ],
                "quoted": [
                    '"Y","Details","category","X"',
                    '"2","back\\","A","1"',
                    "Y,Details,category,X",
                ],
                "header only": ["Category"],
                "one column": ["Category", "A", " ", '""'],
            }
        ),
        "forecast_requests": _simulate_feed(
            (
                i,
                _random_timestamp(),
                *map(_rng.choice, [[*DISTRICTS, "?"], WEEKDAYS, alphas]),
            )
            for i in range(80)
        ),
        "patrol_posts": POSTS,
        "yx_lines": _make_line_rows(
            {
                "yx_main.csv": [
                    "y,a,b,c,d",
                    "",
                    *valid_lines,
                    *valid_lines[:3],
                    "1,2",
                    "1,2,3,4,",
                    *malformed_lines,
                ],
                "yx_wide.csv": _make_numeric_file(40, 12),
                "doubled": [
                    "3,1,1",
                    "5,2,2",
                    " 7 , 3 ,+3e0",
                    "8,4,4",
                    ",".join("1" * 30_000),
                ],
                "constant": ["4,0.1", "6,0.1", "5,0.1"],
                "flat": ["0.1,1", "0.1,2", "0.1,4"],
                "short": _make_numeric_file(2, 4),
                "first line rules": ["1", "1,2", "3,4", "5,7", "2"],
                "zeros": ["0,0"],
                "nothing": ["NA", ""],
            }
        ),
        "x_lines": _make_line_rows(
            {
                "yx_main.csv": [
                    "1,2",
                    "1,2,3",
                    "1,2,3",
                    " +1e1 ,0,-.5",
                    "1,2,3,4",
                    "1,2,",
                    "",
                    "1,2,NaN",
                    "1,2,1e999",
                ],
                "doubled": ["1,5"],
                "first line rules": ["", "1"],
                **dict.fromkeys(["nothing", "YX_MAIN.CSV", None], ["1,2,3", "x"]),
            }
        ),
    }


EDGE_CASE_TABLES = _build_tables()
