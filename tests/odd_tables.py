"""Small edge-case input tables: hot keys, ties, boundary values, huge and negative numbers, and malformed text.

All data is synthetic, including the deliberately corrupted values, files and responses.
"""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta
from random import Random

from nichescope.schemas import (
    COMPETITOR_FIELDS,
    CONTENT_FIELDS,
    DAILY_FIELDS,
    FEED_FIELDS,
)

KEYWORDS = {
    "own_attribute": ["Red", "50%", "élan", None],
    "mainstream_attribute": ["old", "a_b", "${x}"],
    "skill": ["ring", "it's", "壁", "RING"],
    "exclude": ["promo", "back\\slash", ""],
    "genre": ["best of"],
    "footage": ["desk"],
    "draft": ["plain"],
}

_EDGE_CASE_INTEGERS = [
    None,
    "",
    " ",
    " 7 ",
    "+7",
    "-3",
    "007",
    "1.5",
    "1e3",
    "１２",
    "7\n",
    "\t7",
    "9" * 19,
]
_EDGE_CASE_DATES = [
    None,
    "",
    "2025-02-30",
    "2024-02-29",
    "2024-7-1",
    " 2024-07-01",
    "2024-07-01\n",
    "2018-12-31",
]
_EDGE_CASE_DURATIONS = [
    None,
    "",
    "P",
    "PT",
    "P1M",
    "P1DT",
    "pt5s",
    "8:38",
    " PT5S ",
    "P1W2DT3H4M5.5S",
    "PT1.5M",
]
# Falls in the daylight saving gap (02:00 to 03:00) of some time zones.
_DST_GAP_TIMESTAMP = datetime(2026, 3, 8, 2, 30)


class _RandomValueGenerator(Random):
    def mostly(self, default, edge_cases: list, edge_case_rate: float = 0.04):
        return self.choice(edge_cases) if self.random() < edge_case_rate else default

    def counter(self) -> str | None:
        return self.mostly(
            str(self.choice([0, 1, 5, 5, 100, self.randrange(3000), 2**33])),
            _EDGE_CASE_INTEGERS,
        )

    def key(self, prefix: str, cardinality: int) -> str | None:
        """Return a random key, skewed so that about a third of calls return the same hot key."""
        default = (
            f"{prefix}-hot"
            if self.random() < 1 / 3
            else f"{prefix}{self.randrange(cardinality)}"
        )
        return self.mostly(
            default, [None, "", f"{prefix.upper()}1", f"{prefix}1 ", "😀", "～"]
        )

    def title(self) -> str | None:
        attribute = self.choice(
            [
                "RED",
                "50%",
                "ÉLAN",
                "cold",
                "a_b",
                "${x}",
                "red old",
                "red old",
                "50x",
                "axb",
            ]
        )
        skill = self.choice(["Ring", "it's", "壁", "ring 壁", "ｒｉｎｇ"])
        extra = self.choice(
            ["plain", "Best Of", "desk", 'a,"b"\r\nc', "x\u3000y\u00a0z", "😀 "]
        )
        excluded_suffix = self.mostly(
            "", [" promo", " back\\slash", " PROMO back\\slash"], 0.1
        )
        return self.mostly(
            f"Game {attribute} {skill} {extra}{excluded_suffix}", [None, "", "game"]
        )


def _generate_competitor_row(dice: _RandomValueGenerator) -> dict:
    collected_at = _DST_GAP_TIMESTAMP + timedelta(hours=12 * dice.randrange(-4, 5))
    segment = dice.choice(["own_strategy", "mainstream"])
    return {
        "video_id": dice.key("v", 400),
        "title": dice.title(),
        "published_at": dice.mostly(
            str(date(2024, 6, 30) + timedelta(dice.choice([-90, -40, 0, 1, 50]))),
            _EDGE_CASE_DATES,
        ),
        "channel_id": dice.key("c", 40),
        "channel_title": dice.choice(["One", "Two, etc.", None]),
        "channel_subscriber_count": dice.mostly(
            dice.choice(["0", "50", "100", "400", "401", "9000"]),
            _EDGE_CASE_INTEGERS,
            0.1,
        ),
        "view_count": dice.counter(),
        "like_count": dice.mostly(dice.counter(), ["9" * 18]),
        "comment_count": dice.counter(),
        "duration": dice.mostly(
            dice.choice(
                ["P0D", "PT1M", "PT60.4S", "PT60.5S", "PT5M", "PT10M", "PT10M1S"]
            ),
            _EDGE_CASE_DURATIONS,
            0.08,
        ),
        "strategy_segment": dice.mostly(
            segment, [None, "", "all", "Mainstream", "footage_search"], 0.1
        ),
        "has_footage": dice.choice([None, "True"]),
        "collected_at": dice.mostly(
            collected_at.isoformat(dice.choice("T ")),
            [None, "", "2026-03-08T24:00:00"],
            0.08,
        ),
    }


def _generate_daily_row(dice: _RandomValueGenerator) -> dict:
    day = date(2024, 12, 16) + timedelta(dice.randrange(45))
    return {name: dice.counter() for name in DAILY_FIELDS} | {
        "date_raw": dice.mostly(str(day), [*_EDGE_CASE_DATES, "合計"]),
        "watch_time_hours": dice.mostly(
            dice.choice(["1.23425", "-0.00025", "2", "9" * 12]), ["", ".5", "5.", "1e3"]
        ),
        "impression_ctr": dice.mostly("4.1234567891", [None, "4.12345678912"]),
    }


def _generate_content_row(dice: _RandomValueGenerator) -> dict:
    published_at = dice.choice(
        ["Dec 20, 2024", "JAN 1, 2025", "jan 07, 2025", " Feb 1, 2025 "]
    )
    return {name: dice.counter() for name in CONTENT_FIELDS} | {
        "video_id": dice.mostly(dice.key("v", 400), ["合計"]),
        "title": dice.title(),
        "published_at": dice.mostly(
            published_at, [None, "", "Sept 9, 2025", "Feb 30, 2025", "Foo 1, 2025"], 0.1
        ),
        "duration_seconds": dice.mostly(
            dice.choice(["0", "60", "61", "600", "601"]), _EDGE_CASE_INTEGERS
        ),
    }


def to_csv_text(
    fields: tuple[str, ...], rows: list[dict], line_terminator: str = "\n"
) -> str:
    """Serialize rows as CSV with a header, writing nulls as empty fields and quoting other values as needed."""

    def format_field(value: str | None) -> str:
        needs_quotes = value == "" or any(char in (value or "") for char in ',"\r\n')
        return '"' + value.replace('"', '""') + '"' if needs_quotes else value or ""

    records = [fields, *([row.get(name) for name in fields] for row in rows)]
    return "".join(
        ",".join(map(format_field, record)) + line_terminator for record in records
    )


def _generate_landed_files(dice: _RandomValueGenerator) -> list[dict]:
    layouts = [
        ("daily", DAILY_FIELDS, _generate_daily_row),
        ("content", CONTENT_FIELDS, _generate_content_row),
        ("competitor", COMPETITOR_FIELDS, _generate_competitor_row),
        ("competitor", FEED_FIELDS, _generate_competitor_row),
    ]
    mutations = [
        lambda body: "\ufeff" + body,
        lambda body: body.rstrip("\r\n"),
        lambda body: body + "\n",
        lambda body: body + '"cut off',
        lambda body: body.replace(",5,", ',5",', 2),
        lambda body: body.replace(",5,", ',"5"x,', 1),
        lambda body: body.replace(",5,", ",5\r5,", 1),
        lambda body: body.replace(",5,", ",", 1),
        lambda body: "extra," + body,
        lambda body: body.partition("\n")[0].rstrip("\r"),
        lambda body: "",
        lambda body: "\ufeff",
        lambda body: "\n",
    ]
    files = []
    for i in range(4 * len(mutations)):
        kind, fields, make_row = dice.choice(layouts)
        body = to_csv_text(
            fields, [make_row(dice) for _ in range(10)], dice.choice(["\n", "\r\n"])
        )
        body = mutations[i // 2 % len(mutations)](body) if i % 2 else body
        subject_id = None if kind == "competitor" else dice.choice([1, 2, -3, None])
        files.append(
            {
                "kind": dice.mostly(kind, ["Daily", "", "a/b=c"], 0.1),
                "subject_id": subject_id,
                "body": body,
            }
        )
    return [
        file | {"file_id": 7 * i - 20}
        for i, file in enumerate(files + files[:1] * 20 + files[1:6])
    ]


def _pages(dice: _RandomValueGenerator, plans: list[dict]) -> dict[str, list[dict]]:
    def drop_random_fields(**fields) -> dict:
        return {name: value for name, value in fields.items() if dice.random() > 0.05}

    item_factories = {
        "search": lambda: drop_random_fields(
            id={"videoId": dice.key("v", 12)},
            snippet=drop_random_fields(
                title=dice.title(),
                publishedAt="2024-06-30T23:59:59Z",
                channelId=dice.key("c", 4),
                channelTitle="",
            ),
        ),
        "video": lambda: drop_random_fields(
            id=dice.key("v", 12),
            statistics=drop_random_fields(
                viewCount=dice.counter(),
                likeCount=dice.counter(),
                commentCount=dice.counter(),
            ),
            contentDetails=drop_random_fields(duration="PT5S"),
        ),
        "channel": lambda: drop_random_fields(
            id=dice.key("c", 4),
            statistics=drop_random_fields(subscriberCount=dice.counter()),
        ),
    }
    edge_case_responses = [
        *(
            None,
            "",
            "<html>",
            '{"error":403}',
            '{"items":{}}',
            '{"items":null}',
            '{"items":[{"id":',
            "{'items':[]}",
        ),
        *(
            '[{"items":[]}]',
            '{"items":[]} x',
            '{"items":[]},{"items":[]}',
            '{"items":[]}]}',
        ),
        *('{"items":[]}],"x":[1', '{"items":[]}],"pages":[{},{"items":[]}'),
        *(' {"items":[]} ', '{"items":[1,null],"other":[{}]}'),
    ]
    pages = {endpoint: [] for endpoint in item_factories}
    for _ in range(120):
        segment, attribute = dice.choice(
            [("own_strategy", "a"), ("own_strategy", "a b"), ("mainstream", "m")]
        )
        attempt = {
            "plan_id": dice.choice([plans[0], *plans, {"plan_id": 99}])["plan_id"],
            "task_key": f"{segment}|Game {attribute} c|{dice.choice(['baseline', 'active'])}",
            "strategy_segment": segment,
            "run_at": _DST_GAP_TIMESTAMP + timedelta(days=dice.randrange(-2, 3)),
        }
        for endpoint, make_item in item_factories.items():
            for page_no in range(1, dice.choice([1, 2, 2, 3])):
                response = json.dumps(
                    {"items": [make_item() for _ in range(dice.randrange(9))]}
                )
                pages[endpoint].append(
                    attempt
                    | {
                        "response_id": len(pages[endpoint]),
                        "page_no": page_no,
                        "fetched_at": attempt["run_at"]
                        + timedelta(minutes=15 * page_no),
                        "response": (
                            edge_case_responses.pop()
                            if edge_case_responses and dice.random() < 0.1
                            else response
                        ),
                    }
                )
    return {
        f"{endpoint}_pages": rows + rows[:1] * 30 + dice.sample(rows, 10)
        for endpoint, rows in pages.items()
    }


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for all input tables. The output is deterministic for a given seed."""
    dice = _RandomValueGenerator(seed)

    def generate_raw_rows(make_row, count: int) -> list[dict]:
        rows = [
            make_row(dice)
            | {"subject_id": dice.choice([1, 1, 1, 2, 3, 4, 5, -6, 2**40])}
            for _ in range(count)
        ]
        rows += dice.sample(rows, count // 20)
        return [
            row | {"row_no": row_no}
            for row, row_no in zip(rows, dice.sample(range(-500, 5000), len(rows)))
        ]

    base_plan = {
        "topic": "Game",
        "own_attributes": "a, a b\u3000,,a",
        "skill_keywords": "c,\tb c",
        "title_keywords": "Game,",
    }
    plans = [
        base_plan
        | {
            "plan_id": 1,
            "mainstream_attributes": "m,M",
            "start_date": date(2026, 3, 1),
        },
        base_plan
        | {
            "plan_id": 2,
            "own_attributes": None,
            "mainstream_attributes": "m",
            "start_date": date(2026, 5, 1),
        },
        base_plan | {"plan_id": 3, "topic": None, "title_keywords": " , \u00a0Ring"},
        base_plan | {"plan_id": 4, "title_keywords": None},
    ]
    completed_keys = [
        "own_strategy|Game a c|active",
        "mainstream|Game m c|baseline",
        "gone",
    ]
    invalid_features = [
        None,
        [1.0] * 11,
        [None] * 12,
        [float("nan")] * 12,
        [float("-inf")] * 12,
    ]
    return {
        "competitor_raw": generate_raw_rows(_generate_competitor_row, 900),
        "self_daily_raw": generate_raw_rows(_generate_daily_row, 400)
        + [
            {"row_no": 9000, "subject_id": 7, "date_raw": "2025-01-01"},
            {
                "row_no": 9001,
                "subject_id": 8,
                "date_raw": "合計",
                "channel_subscribers": "-5",
            },
        ],
        "self_content_raw": generate_raw_rows(_generate_content_row, 250)
        + [{"row_no": 9000, "subject_id": 9, "video_id": "alone"}],
        "landed_files": _generate_landed_files(dice),
        **_pages(dice, plans),
        "collection_plans": plans,
        "task_ledger": [
            {"plan_id": plan_id, "task_key": key, "saved_at": _DST_GAP_TIMESTAMP}
            for plan_id in (1, 1, 2, 4)
            for key in completed_keys
        ],
        "thumbnails": [
            {
                "video_id": f"v{i}",
                "features": dice.mostly(
                    [dice.gauss(i % 2, 1) for _ in range(12)], invalid_features, 0.2
                ),
                "shows_footage": dice.mostly(i % 2 == 1, [None], 0.3),
            }
            for i in range(200)
        ],
        "keyword_rules": [
            {"list_name": name, "keyword": word}
            for name, words in KEYWORDS.items()
            for word in words
        ],
        "publish_periods": [
            {
                "period_name": "active",
                "first_day": date(2024, 7, 1),
                "last_day": date(2026, 2, 28),
            },
            {
                "period_name": "baseline",
                "first_day": date(2019, 1, 1),
                "last_day": date(2024, 6, 30),
            },
            {
                "period_name": "overlap",
                "first_day": date(2024, 6, 30),
                "last_day": date(2024, 7, 1),
            },
            {
                "period_name": "backwards",
                "first_day": date(2024, 7, 1),
                "last_day": date(2024, 1, 1),
            },
        ],
    }
