"""Small edge-case tables with nulls, ties, duplicates, malformed values and corrupt files.

All names, metrics, model responses and corrupted texts are synthetic test data.
"""

import json
import random
from datetime import datetime, timedelta

from shelfscope.fields import CAMPAIGN_MEASURES, CAMPAIGN_COLUMN_ALIASES
from tests.helpers import build_workbook, write_upload_table, write_table

WIDE_SPACE = "\N{IDEOGRAPHIC SPACE}"
NUMERIC_STRINGS = [
    None,
    "0",
    "0",
    "1",
    "3",
    "-1",
    "-2.5",
    " 7 ",
    "1e2",
    ".5",
    "5.",
    "+4",
    "40",
    "12.25",
    "\t8\n",
]
MALFORMED_NUMBERS = [
    "",
    "N/A",
    "3%",
    "%2.5 %",
    "1,200",
    "$5",
    "1d",
    "1_000",
    "NaN",
    "inf",
    "1e999",
    "0x10",
    "٣",
    f"{WIDE_SPACE}5",
]
LABELS = [
    None,
    "",
    "Tea",
    "tea",
    "Tea ",
    'Say "hi", twice',
    "N/A",
    "Ünïcode",
    "Ｗide",
    "🌱",
    "two\nlines",
    "a\\",
    "#1",
]
NAMES = [
    *LABELS,
    " ",
    "Teas",
    "Te",
    "Sea",
    "Tae",
    "tee",
    "x",
    "y",
    "🌱a",
    "🌿a",
    f"{WIDE_SPACE}TEA",
    "É",
    "é",
    "a.b|c",
]
INSTALLS = [
    "10,000+",
    "1.5M",
    "-5",
    "over 9,000",
    "99999999999999999999",
    "5k",
    " 4.1M ",
    "500+",
    "500",
]
PRICES = ["0", "0", "$2.99", "2.990", "$ 1", "$1,000", "-1", "Free", None]
RATINGS = ["4.1", "4.10", "5", "1", "12", "-1", "NaN", "4,1", None, "3.25"]
TEXTS = [
    None,
    "",
    "- one\n\n***\n* two -\n\t\n-\t-\r\n",
    "\n".join(f"- {n}" for n in range(12)),
    '100% {facts} "x"\\',
]


def write_edge_case_tables(data_dir, seed=0):
    choice = random.Random(seed).choice

    def make_timestamp(nullable=True):
        # Cover the hours around a daylight saving time transition, and non-consecutive months.
        start = choice(
            [
                datetime(2025, 1, 31, 23, 55),
                datetime(2025, 3, 9, 1, 55),
                datetime(2025, 5, 9, 2, 55),
            ]
        )
        offset = choice(
            [timedelta(minutes=m) for m in (0, 0, 5, 10, 20)]
            + [timedelta(minutes=10, microseconds=1)]
        )
        return choice([start + offset] * 9 + [None if nullable else start])

    def make_store_record():
        fields = {
            "name": choice([*NAMES, "Teb", "Tear", "ea", "z", "🌲a", 7]),
            "category": choice([*LABELS[:5], 3.5, True]),
            "rating": choice([4.1, "4.1", 5, 12, None, "unrated"]),
            "reviews": choice([10, 3.7, "2.5M", "99999999999999999999"]),
            "installs": choice([500, "500", "10,000+", None, 1e7, "2.0E7"]),
            "price": choice([0.0, 2.99, "2.99", "$2.99", -1]),
            "description": choice(TEXTS),
            "developer": choice(
                [
                    {"name": "Dev", "site": {"ok": True, "none": {}}},
                    "Dev",
                    '{"name": "text"}',
                    {},
                    None,
                ]
            ),
            "languages": choice([[], ["en", "é"], [1, [2], {"a": None}]]),
        }
        return {
            key: value for key, value in fields.items() if choice([True] * 7 + [False])
        }

    def make_insight_file():
        def make_record():
            fields = {
                "insights": choice(
                    [
                        [],
                        ["a", "b\nc", ""],
                        ["a", 1, None, ["x"], "2"],
                        None,
                        '["text"]',
                    ]
                ),
                "confidence": choice([0.57, 0.99, None, "0.5", "high"]),
                "category": choice([*LABELS, 3.6]),
                "rating": choice([4.25, 4.35, 12, -1.0, "4.5", "unrated", None]),
                "reviews": choice(["4.1M", " 7k ", "1,234", 12.9, "N/A"]),
                "installs": choice([500.0, 10000.0, 1e7, "10,000+", "2B"]),
                "price": choice([0.0, 2.99, 2.675, "1234.5", "$1"]),
            }
            return json.dumps(
                {
                    key: value
                    for key, value in fields.items()
                    if choice([True] * 5 + [False])
                }
            )

        return (
            "{"
            + ",\n".join(
                f"{json.dumps(choice(NAMES[1:]))}: {make_record()}"
                for _ in range(choice([1, 4, 30]))
            )
            + "}"
        )

    def make_creative_file():
        lines = [
            "=== Category: Tea ===",
            "=== Category:  ===",
            "=== Category: Open",
            "=== Category:🌱===",
            "===",
            "",
            "a, b",
            'headlines: "A", "B", " A ", "C"',
            "HEADLINES: a, b,, c, d",
            f'  Headlines:"{"word " * 13}", "B", "C"',
            "meta : no",
            f'Meta:{WIDE_SPACE}"{"🌱" * 160}"',
            'meta: "',
            f"meta: {'x' * 161}",
            'pdp: ""',
            "pdp: fine",
        ]
        return "".join(choice(lines) + choice(["\n", "\r\n", "\r"]) for _ in range(40))

    def make_campaign_workbook():
        headers = [
            choice([str.upper, " {} ".format])(choice(aliases))
            for aliases in CAMPAIGN_COLUMN_ALIASES.values()
        ]
        headers = [header for header in headers if choice([True] * 9 + [False])]
        cells = [None, 0, 2, 3.5, "3%", "Tea", "N/A", "7"]
        return build_workbook(
            {
                "Sheet1": [
                    headers,
                    *[
                        [choice(cells) for _ in headers]
                        for _ in range(choice([0, 1, 20]))
                    ],
                ]
            }
        )

    invalid_payloads = [
        None,
        "",
        "[]",
        "{}",
        "null",
        "7",
        '"text"',
        '{"name": "cut',
        '[{"name": "cut"},',
        '{"name": "x"} y',
    ]
    campaigns = [
        {
            name: choice(NUMERIC_STRINGS * 3 + MALFORMED_NUMBERS)
            for name in CAMPAIGN_MEASURES
        }
        | {
            "reported_at": make_timestamp(),
            "campaign_id": choice(NAMES),
            "channel": choice(LABELS[:5]),
            "seo_category": choice(NAMES),
        }
        for _ in range(300)
    ]
    campaigns += campaigns[:10] + [
        {},
        {"seo_category": "no figures"},
        {"seo_category": "also none"},
    ]
    write_table(data_dir, "campaigns", campaigns)

    listings = [
        {
            "scraped_at": make_timestamp(),
            "app": choice(NAMES),
            "category": choice([*LABELS[:5], "3.6"]),
            "rating": choice(RATINGS),
            "reviews": choice(NUMERIC_STRINGS + MALFORMED_NUMBERS),
            "app_size": choice(
                ["31M", "640k", "5K", "M2M", "1,020k", "7 M", "kM", "Mixed", None]
            ),
            "installs": choice(INSTALLS + MALFORMED_NUMBERS + [None]),
            "app_type": choice(["Free", "Paid", "free", None]),
            "price": choice(PRICES),
            "audience": choice(LABELS),
            "description": choice(TEXTS),
        }
        for _ in range(200)
    ]
    duplicates = [
        listing | {"rating": choice(RATINGS), "scraped_at": make_timestamp()}
        for listing in listings[:60]
    ]
    write_table(data_dir, "play_listings", [*listings, *duplicates, {}])

    requests = [
        {
            "app_id": choice([None, *range(-1, 45)]),
            "requested_at": make_timestamp(False),
        }
        for _ in range(200)
    ]
    write_table(data_dir, "store_requests", requests)
    responses = [
        {
            "fetch_id": fetch_id,
            "app_id": choice(range(2, 50)),
            "fetched_at": make_timestamp(False),
            "http_status": choice([200] * 6 + [404, 429, 500, None]),
            "body": choice(
                [json.dumps(make_store_record())] * 4
                + [choice(invalid_payloads), json.dumps([make_store_record()])]
            ),
        }
        for fetch_id in range(200)
    ]
    write_table(data_dir, "store_responses", responses[::-1] + responses[:30])

    dumps = [
        [
            choice([make_store_record(), {}, 1, None, [{}], '{"name": "text"}'])
            for _ in range(9)
        ]
        for _ in range(12)
    ]
    write_upload_table(
        data_dir,
        "store_dumps",
        *[json.dumps(dump, indent=choice([None, 2])) for dump in dumps],
        *invalid_payloads,
    )
    write_upload_table(
        data_dir,
        "insight_files",
        *[make_insight_file() for _ in range(9)],
        *invalid_payloads,
        '{"a": {}, "b": null}',
    )
    write_upload_table(
        data_dir,
        "creative_files",
        *[make_creative_file() for _ in range(20)],
        None,
        "",
        "no blocks",
    )
    write_upload_table(
        data_dir,
        "campaign_workbooks",
        *[make_campaign_workbook() for _ in range(9)],
        None,
        b"",
        b"PK\x03\x04",
    )
    write_upload_table(
        data_dir,
        "listing_files",
        'App,Price\n"a,b",1\nc\nd,2,3\n',
        'App\n"open',
        "",
        None,
    )
    replies = [
        {
            "app": choice(LABELS),
            "prompt": prompt,
            "reply": reply and (prompt or "") * prompt_copies + reply,
            "failure": failure,
        }
        for prompt in (None, "", "🌱 Ask\n")
        for reply in [*TEXTS, WIDE_SPACE]
        for prompt_copies, failure in [(0, None), (1, None), (2, None), (1, "")]
    ]
    write_table(data_dir, "model_replies", replies)
