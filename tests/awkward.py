"""Small edge-case input tables with many ties, nulls, boundary values and malformed records.

All data is synthetic, including the broken markup and corrupted files.
"""

import math
import random
from datetime import datetime, timedelta

from tests.support import build_workbook

START = datetime(2024, 3, 31, 1, 30)
PORTALS = [
    ("link.test", "link", 3),
    ("card.test", "card", 4),
    ("any.test", "generic", 2),
]
REGION_NAMES = [
    ("north", "North"),
    ("up", "North"),
    ("east", "Východ"),
    ("south", "South"),
]
DATASETS = ["wages_by_region", "wages_by_sector", "wages_timeseries", "wage_structure"]

REGIONS = ["North"] * 6 + [
    "South",
    "Východ",
    "north",
    "North ",
    "",
    "Neznamy",
    None,
    "Žluč",
]
TYPOS = [
    "warehouse  worker ",
    "Warehouse wörker",
    "Warehouse workers",
    "Warehouse wokers",
    "Warehouse wokerz",
]
SHORT_TITLES = [
    "Cook",
    "cook",
    "Cool",
    "Locksmith",
    "Locksmiths",
    "Locksmithy",
    "",
    " ",
    "NA",
    "null",
]
TITLES_NEEDING_QUOTES = [
    'Says "hi", twice',
    "Back\\slash\\",
    "Two\nlines",
    "Two\r\nlines",
    "Carriage\rreturn",
]
SPECIAL_CHAR_TITLES = ["Fitter \N{WRENCH}", "Line\N{LINE SEPARATOR}separator"]
TITLES = (
    ["Warehouse worker"] * 8
    + TYPOS
    + SHORT_TITLES
    + [None] * 3
    + TITLES_NEEDING_QUOTES
    + SPECIAL_CHAR_TITLES
)
SALARIES = [30_000] * 6 + [
    30_001,
    32_767,
    32_768,
    35_000,
    36_864,
    40_000,
    41_001,
    45_500,
    60_000,
]
SALARIES += [
    15_000,
    14_999,
    200_000,
    200_001,
    195_000,
    0,
    -1,
    180,
    1_200_000,
    None,
    None,
]
AMOUNTS = [30_000.0] * 3 + [
    30_000.004,
    30_000.005,
    1.005,
    -2.675,
    0.0,
    35_000.0,
    41_000.5,
]
AMOUNTS += [99_999_999.99, 99_999_999.995, None, math.nan, math.inf, -math.inf]
CARD_TAGS = [
    '<div class="job">',
    '<DIV CLASS="Search-Box">',
    "<article class=offer>",
    "<div>",
    '<div class="job"/>',
]
OTHER_TAGS = [
    "<li>",
    "</li>",
    "</li>",
    "<span>",
    "</span>",
    "</font>",
    "<br>",
    "</br>",
    "<img src=x>",
    "<p>",
]
LABELS = [
    '<a href="/nabidka/1">Cook</a>',
    "<a href=/nabidka/2/> Head <b>waiter</b>&nbsp;</a>",
    '<a href="/nabidka/3"> </a>',
    '<a href="/NABIDKA/4">Loud</a>',
    "<a title='a > b' href='/nabidka/5'>R&amp;D<!-- top --></a>",
    '<a class="name" href="/nabidka/6">',
    '<h2 class="title">Welder</h2>',
    '<h3 class="POSITION"></h3>',
    "<h2>Plain</h2>",
    f'<h2 class="title">{"long " * 60}</h2>',
]
SALARY_SNIPPETS = [
    " 35 000 Kč ",
    "<i>42&#160;500&nbsp;K&#269;</i>",
    "<i>30 000 – 45 000 czk</i>",
    "<i>50 000 - 40 000 Kč</i>",
]
INVALID_SALARY_SNIPPETS = [
    "<i>150 Kč/hod</i>",
    "<i>40\n000 Kč</i>",
    "<b>40 000</b> Kč",
    "<i>1 < 2, 99999999999999999999 Kč</i>",
]
HIDDEN_SALARY_SNIPPETS = [
    "<!-- 33 000 Kč -->",
    "<script>x = \"<div class='job'>34 000 Kč</div>\"</script>",
    '<p data-pay="31 000 Kč">',
]
MARKUP = (
    CARD_TAGS
    + ["</div>"] * 4
    + ["</article>"]
    + OTHER_TAGS
    + LABELS
    + SALARY_SNIPPETS * 2
    + INVALID_SALARY_SNIPPETS
    + HIDDEN_SALARY_SNIPPETS
)
INVALID_NUMBERS = ["45 000", "1,5", "12d", "NaN", "inf", "1e999", ""]
CELLS = [None] * 4 + ["North", "South", " North", "2024Q1", "9", "10"] + INVALID_NUMBERS
NUMBERS = ["30000", "30000", " 41000.5 ", "4.5e4", "-.5", "+7.", "0"]


def generate_tables(seed=7):
    rng = random.Random(seed)
    landing_pages, stat_files = _generate_downloads(rng)
    return {
        "portals": PORTALS,
        "region_names": REGION_NAMES,
        "job_listings": _generate_offers(rng),
        "listing_pages": _generate_listing_pages(rng),
        "landing_pages": landing_pages,
        "stat_files": stat_files,
        "raw_sheets": _generate_raw_sheets(rng),
        "wages_by_region": _generate_wages(rng, 40)
        + [("Unpaid", 31_000.0), ("Lonely", 0.0)],
        "wage_structure": _generate_wages(rng, 150),
        "wages_timeseries": [
            *[
                ("2023", 28_000.0),
                ("2024Q3", 29_000.0),
                ("2024Q3", 29_500.0),
                ("2024Q4 *", 1.0),
                ("2025Q1", None),
            ],
            *[
                ("2025Q2", 31_000.0),
                ("2025Q2", 32_000.0),
                ("2025Q3", math.nan),
                ("2025Q4", math.inf),
            ],
        ],
        "wage_uploads": _generate_uploads(rng),
        "handoff_files": _generate_handoff_files(rng),
        "sector_labels": _generate_sector_labels(rng),
    }


def _generate_sector_labels(rng):
    titles = [*TITLES, "Pilot"]
    sectors = ["North", "North", "North", "South", "", None]
    labels = [
        (n, rng.choice(titles), rng.choice(sectors), START + timedelta(days=9 * n))
        for n in range(70)
    ]
    return labels + labels[::7]


def _generate_offers(rng):
    day_offsets = [
        0,
        0,
        1,
        14,
        15,
        27,
        28,
        29,
        44,
        62,
        93,
        130,
        200,
        276,
        365,
        393,
        548,
        549,
        600,
    ]
    time_offsets = [timedelta(minutes=minutes) for minutes in (0, 60, 120, 200)] + [
        timedelta(hours=3, microseconds=1)
    ]
    rows = [
        (
            rng.choice(REGIONS),
            rng.choice(SALARIES),
            rng.choice(TITLES),
            rng.choice(["link.test", "link.test", "card.test", "any.test", "", None]),
            rng.choice([1, 2, None]),
            START + timedelta(days=rng.choice(day_offsets)) + rng.choice(time_offsets),
        )
        for _ in range(900)
    ]
    rows += rng.choices(rows, k=100)
    rows += [
        ("Unpaid", None, "Cook", "link.test", 1, START),
        ("Lonely", 50_000, "Lighthouse keeper", "far.test", 1, START),
        ("Rich", 2**31 - 1, None, "link.test", 1, START),
        ("Rich", 2**31 - 2, None, "link.test", 1, START),
        (None, None, None, None, None, START),
    ]
    rng.shuffle(rows)
    return rows


def _generate_listing_pages(rng):
    fetches = [
        (run_id, source, slug, page)
        for run_id in (5, 6, 8, 9)
        for source in ("link.test", "card.test", "any.test", "stranger/.test %41")
        for slug in ("north", "east", "no_region", "", None)
        for page in range(6)
        for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 2]))
    ]
    rng.shuffle(fetches)
    rows = []
    for page_id, (run_id, source, slug, page) in enumerate(fetches):
        html = "".join(rng.choices(MARKUP, k=rng.choice([0, 3, 8, 20, 20, 40, 40, 40])))
        failed = run_id == 8 or rng.random() < 0.05
        fetched_at = START + timedelta(days=run_id, hours=rng.randrange(100))
        status = None if failed else rng.choice([200, 200, 404])
        rows.append(
            (
                page_id,
                run_id,
                source,
                slug,
                page,
                fetched_at,
                status,
                None if failed else html,
            )
        )
    return rows


def _generate_sheet(rng):
    padding = [None] * rng.choice([0, 0, 1])
    labels = rng.choice(
        [
            CELLS,
            ["9", "10", "2"],
            ["North", "South", "Úhrn"],
            ["2024Q1", "2024Q2", "10"],
        ]
    )
    width = rng.choice([1, 2, 2, 3, 5])
    rows = []
    for _ in range(rng.choice([1, 2, 5, 14])):
        cells = [
            rng.choice(labels),
            rng.choice(NUMBERS + CELLS[2:]),
            *rng.choices(CELLS, k=3),
        ][:width]
        rows.append(padding + cells[: rng.choice([width] * 4 + [0, 2])])
    return rows


def _generate_raw_sheets(rng):
    rows = [
        (sheet_id, index * step, "wages_by_region", ["a", "b"], cells)
        for sheet_id, step in enumerate([1, 1, 5_000] * 20)
        for index, cells in enumerate(_generate_sheet(rng))
    ]
    rows += rng.choices(rows, k=30)
    rng.shuffle(rows)
    return rows


def _render_csv(rng, records):
    def format_field(text):
        needs_quotes = text and any(character in text for character in ',"\r\n')
        return (
            '"' + (text or "").replace('"', '""') + '"'
            if needs_quotes or rng.random() < 0.1
            else text or ""
        )

    line_end = rng.choice(["\n", "\r\n", "\n\n"])
    malformed_line = rng.choice([""] * 12 + ['"never closed', ",,,,,,,,,"])
    lines = [",".join(map(format_field, record)) for record in records] + [
        malformed_line
    ]
    return rng.choice(["", "", "\N{BYTE ORDER MARK}"]) + line_end.join(lines)


def _generate_downloads(rng):
    pages, files = [], []
    links = [
        "/a.csv",
        "/b.CSV?v=1&amp;w=2",
        "http://cdn.test/c.xlsx",
        "/d.xls",
        "/e.csv.html",
    ]
    urls = [
        (
            link.replace("&amp;", "&")
            if link.startswith("http")
            else f"https://stats.test{link}"
        )
        for link in links
    ]
    for run_id in (4, 5, 6, 7, 8, 9, 11):
        for dataset in DATASETS:
            anchors = "".join(
                f"<A HREF='{link}'>x</A>"
                for link in rng.choices([*links, "/about"], k=4)
            )
            html = rng.choice(
                [None] + [f'<!-- <a href="/a.csv"> --><a name=top>{anchors}'] * 5
            )
            if rng.random() < 0.9:
                pages.append((run_id, dataset, "https://stats.test", START, html))
            for tier in rng.choices([1, 2, 2, 3, 3, 3, 3], k=rng.choice([0, 4, 8, 8])):
                url = rng.choice(urls).replace("&amp;", "&")
                header = ["Kraj", rng.choice(["2023", "NA"]), "2023", None, "x", "y"]
                if tier < 3 or url.endswith((".csv", "w=2")):
                    content = _render_csv(rng, [header, *_generate_sheet(rng)]).encode(
                        rng.choice(["utf-8"] * 9 + ["utf-16"])
                    )
                else:
                    content = build_workbook(
                        [
                            *rng.choice([[], [["Title"], [], ["Unit"]]]),
                            header,
                            *_generate_sheet(rng),
                        ]
                    )
                content = rng.choice(
                    [content] * 12 + [content[: len(content) // 2], b"", None]
                )
                ordinal = rng.choice([1, 2, None]) if tier < 3 else None
                fetched_at = START + timedelta(days=rng.randrange(3))
                status = rng.choice([200] * 8 + [404, None])
                files.append(
                    (run_id, dataset, tier, ordinal, url, fetched_at, status, content)
                )
    rng.shuffle(files)
    return pages, [(file_id, *file) for file_id, file in enumerate(files)]


def _generate_wages(rng, count):
    return [
        (
            rng.choice(["North", "North ", "Východ", "Úhrn", "Zed", ""]),
            rng.choice(AMOUNTS),
        )
        for _ in range(count)
    ]


def _generate_uploads(rng):
    rows = [
        (
            upload_id,
            rng.choice(REGIONS),
            rng.choice(AMOUNTS),
            START + timedelta(hours=rng.randrange(60)),
        )
        for upload_id in range(300)
    ]
    rows += rng.choices(rows, k=40)
    rng.shuffle(rows)
    return rows


def _generate_handoff_files(rng):
    timestamps = ["2024-02-29 23:59:59", "2024-03-31 02:30:00.123456"]
    timestamps += ["2025-02-29 00:00:00", "2024-01-01", "2024-01-01 24:00:00"]
    values = {
        "region": [f"Region {number}" for number in range(25)] + ["NA"],
        "salary_offer": ["30000", "+45000", "-1", "007"] * 5
        + ["2147483648", "3e4", " 1", None],
        "value": NUMBERS * 3
        + [None, "99999999.994", "99999999.995", "45 000", "9223372036854775808"],
        "scraped_at": timestamps,
        "page": ["1", "2", "1.0", None],
    }
    values["avg_wage"] = values["value"]
    offer_headers = [
        ["region", "salary_offer", "job_title", "source", "page", "scraped_at"],
        ["scraped_at", "note", "salary_offer", "region", "region", None],
        ["region", "job_title"],
    ]
    wage_headers = [
        ["region", "value"],
        ["avg_wage", "region"],
        ["region", "avg_wage", "value"],
        ["value"],
    ]
    table_names = [
        "job_listings",
        "csu_wages",
        "csu_wages_by_sector",
        "csu_wages_timeseries",
        "csu_wage_structure",
    ]
    rows = [(99, "CSU_WAGES.csv", START, "region,value\nNorth,1\n")]
    for batch_id in range(40):
        for name in rng.sample(table_names, k=4):
            header = rng.choice(
                offer_headers if name == "job_listings" else wage_headers
            )
            records = [
                [rng.choice(values.get(column, TITLES)) for column in header]
                for _ in range(rng.randrange(5))
            ]
            rows.append(
                (
                    batch_id,
                    f"{name}.csv",
                    START,
                    rng.choice(
                        [_render_csv(rng, [header, *records])] * 15 + ["", None]
                    ),
                )
            )
    return rows
