"""Test string parsing, exact decimal arithmetic, keyword matching and date functions."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from nichescope.config import KeywordRules
from nichescope.functions import dates, decimals, forms, text
from nichescope.functions.sql import text_array
from tests.support import make_df, session_settings

hypothesis_settings = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)


def evaluate(expression: str, schema: str, rows: list[tuple]) -> list:
    return [row[0] for row in make_df(schema, rows).selectExpr(expression).collect()]


FORM_CASES = [
    (
        forms.INTEGER,
        {"0": 0, " -12 ": -12, "+007": 7, "9" * 18: 10**18 - 1},
        [" ", "1.0", "1e3", "1,204", "１２", "7\n", "\t7", "9" * 19, "- 1", "7L"],
    ),
    (
        forms.DECIMAL,
        {"2": Decimal(2), " -1.25": Decimal("-1.25"), "0.0000000001": Decimal("1e-10")},
        [".5", "5.", "1e3", "NaN", "0.00000000001", "9" * 13],
    ),
    (
        forms.DATE,
        {"2024-02-29": date(2024, 2, 29), " 2025-01-01 ": date(2025, 1, 1)},
        [
            "2025-02-29",
            "2024-13-45",
            "2024-07",
            "2024-7-1",
            "0000-01-01",
            "2024-07-01T",
            "2024-07-01\n",
        ],
    ),
    (
        forms.TIMESTAMP,
        {
            "2026-03-08T02:30:00": datetime(2026, 3, 8, 2, 30),
            "2026-03-08 23:59:59": datetime(2026, 3, 8, 23, 59, 59),
        },
        [
            "2026-03-08",
            "2026-03-08T24:00:00",
            "2026-02-30T00:00:00",
            "2026-03-08T02:30:00Z",
            "1773300000",
        ],
    ),
    (
        forms.EXPORT_DATE,
        {
            "Sep 4, 2024": date(2024, 9, 4),
            " OCT 14, 2024 ": date(2024, 10, 14),
            "may 07, 2025": date(2025, 5, 7),
        },
        [
            "Sept 9, 2025",
            "Feb 30, 2025",
            "Foo 1, 2025",
            "11 Jun 2025",
            "Sep 4,2024",
            "Sep 0, 2024",
        ],
    ),
    (
        forms.DURATION,
        {
            "PT8M38S": 518,
            "P1DT2H3M4S": 93784,
            "P0D": 0,
            "PT60.5S": 61,
            "PT60.49S": 60,
            " P999999999W": 604799999395200,
        },
        [
            "P",
            "PT",
            "P1M",
            "P1Y",
            "P1DT",
            "PT5",
            "8:38",
            "pt45s",
            "PT1.5M",
            "PT1S1M",
            "PT.5S",
        ],
    ),
]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("form", "well_formed", "malformed"),
    FORM_CASES,
    ids=[case[0].name for case in FORM_CASES],
)
def test_parsing_distinguishes_missing_valid_and_malformed_values(
    spark, ansi, form, well_formed, malformed
):
    expected = {
        raw_text: (value, False)
        for raw_text, value in {None: None, "": None, **well_formed}.items()
    }
    expected |= {raw_text: (None, True) for raw_text in malformed}
    with session_settings({"spark.sql.ansi.enabled": ansi}):
        results = evaluate(
            f"struct({form.parse('t')}, {form.malformed('t')})",
            "t STRING",
            [(t,) for t in expected],
        )
    assert dict(zip(expected, map(tuple, results))) == expected


def test_strict_and_blank_safe_casts_differ_only_on_empty_strings(spark):
    blank_safe = forms.blank_safe_cast("t", forms.INTEGER)
    strict = forms.strict_cast("t", forms.INTEGER)
    assert evaluate(blank_safe, "t STRING", [("5",), ("",), (None,)]) == [5, None, None]
    assert evaluate(strict, "t STRING", [("5",), (None,)]) == [5, None]
    for cast, raw_text in [(blank_safe, "1.5"), (strict, "1.5"), (strict, "")]:
        with pytest.raises(Exception, match="malformed integer"):
            evaluate(cast, "t STRING", [(raw_text,)])


@hypothesis_settings
@given(
    st.lists(
        st.tuples(st.integers(-(10**17), 10**17), st.integers(-(10**12), 10**12)),
        max_size=50,
    )
)
def test_rounded_ratio_is_exact(spark, pairs):
    pairs = [
        (201, 200),
        (-201, 200),
        (1, 201),
        (49_999_999_996, 10**13),
        (5, 0),
        *pairs,
    ]

    def divide_half_up(dividend: int, divisor: int) -> Decimal:
        hundredths = Fraction(100 * dividend, divisor)
        return (
            Decimal(
                int(abs(hundredths) + Fraction(1, 2)) * (1 if hundredths > 0 else -1)
            )
            / 100
        )

    expected = [divide_half_up(*pair) if pair[1] else None for pair in pairs]
    assert (
        evaluate(decimals.rounded_ratio("a", "b"), "a LONG, b LONG", pairs) == expected
    )


@pytest.mark.parametrize(
    ("values", "mean"),
    [
        ([1] * 199 + [2], "1.01"),
        ([0] * 200 + [1], "0.00"),
        ([10**18 - 1] * 20, "9" * 18),
        ([3, None], "3"),
    ],
)
def test_rounded_mean_avoids_double_rounding_and_overflow(spark, values, mean):
    assert evaluate(
        decimals.rounded_mean("v"), "v LONG", [(value,) for value in values]
    ) == [Decimal(mean)]


def test_views_are_normalized_for_regular_videos_only(spark):
    rows = [
        (Decimal("39789.95"), Decimal("24978.00"), "regular"),
        (Decimal("22821.44"), Decimal("14357.91"), "regular"),
        (Decimal("700"), Decimal("0"), "regular"),
        (Decimal("700"), Decimal("7"), "shorts"),
    ]
    normalized_expr = decimals.size_normalized_views("v", "s", "201", "t")
    results = evaluate(
        normalized_expr, "v DECIMAL(20, 2), s DECIMAL(20, 2), t STRING", rows
    )
    assert results == [Decimal("320.19"), Decimal("319.48"), None, None]


@hypothesis_settings
@given(st.lists(st.text(), max_size=30))
def test_strings_round_trip_as_sql_literals(spark, texts):
    texts = [
        "it's",
        "\\",
        "\\u0041",
        "\\%",
        "${spark.app.name}",
        "a\nb",
        "'; --",
        "/*",
        *texts,
    ]
    assert spark.range(1).selectExpr(text_array(texts)).first()[0] == texts


@pytest.mark.parametrize("padding", [0, 500])
def test_keywords_match_literally_regardless_of_list_size(spark, padding):
    keywords = ["50%", "a_b", "Pad", *(f"filler{i}" for i in range(padding))]
    titles = [("50% off",), ("50x",), ("axb",), ("iPad",), ("PAD",), (None,)]
    assert evaluate(text.contains_any("t", keywords), "t STRING", titles) == [
        True,
        False,
        False,
        True,
        False,
        None,
    ]


def test_keyword_list_trims_whitespace_and_drops_empty_entries(spark):
    rows = [(" a b ,\t壁\u3000,,a,",), (" , ",), (None,)]
    assert evaluate(text.keyword_list("t"), "t STRING", rows) == [
        ["a b", "壁", "a"],
        [],
        [],
    ]


def test_keyword_rules_are_normalized_and_support_large_lists(spark):
    table = make_df(
        "keyword_rules",
        [
            ("skill", "Ring"),
            ("skill", "ring"),
            ("skill", ""),
            ("skill", None),
            ("x", "Y"),
        ],
    )
    assert KeywordRules.from_table(table) == KeywordRules(skill=["ring"], other=["y"])
    with pytest.raises(TypeError):
        KeywordRules(skill="ring")
    rules = KeywordRules.from_table(
        spark.range(10_001).selectExpr("'skill' list_name", "'<' || id || '>' keyword")
    )
    assert evaluate(
        text.contains_any("t", rules.skill), "t STRING", [("a<10000>",), ("<10001>",)]
    ) == [True, False]


@pytest.mark.parametrize(
    ("pattern", "fitting", "others"),
    [
        ("a_b", ["xa😀by", "a\nb"], ["ab", "a..b"]),
        ("a%b%😀", ["ab😀", "a\nbb.😀!"], ["b a 😀"]),
        (r"5\%\_\d.", ["5%_d."], ["5x_d.", "5%_1.", "5%_dx"]),
        ("5\\", ["5% of 5%"], ["5% off", "5\\", "5%\n"]),
        ("a%" * 30 + "b", ["a" * 30 + "b"], ["a" * 3000]),
    ],
)
def test_wildcard_patterns(spark, pattern, fitting, others):
    results = evaluate(
        text.fits_any("t", [pattern, "plain"]),
        "t STRING",
        [(t,) for t in ["plain", *fitting, *others]],
    )
    assert results == [True] * (1 + len(fitting)) + [False] * len(others)


def test_timestamps_ignore_dst_in_session_time_zone(spark):
    start = datetime(2026, 3, 8, 2, 30, 5, 999)
    end = datetime(2026, 3, 9, 14, 30, 5, 999)
    exprs = [
        dates.hour_start("a"),
        dates.iso_seconds("a"),
        dates.days_between("a", "b"),
        dates.week_start("date(a)"),
    ]
    [result] = evaluate(
        f"struct({', '.join(exprs)})",
        "a TIMESTAMP_NTZ, b TIMESTAMP_NTZ",
        [(start, end)],
    )
    assert tuple(result) == (
        datetime(2026, 3, 8, 2),
        "2026-03-08T02:30:05",
        1.5,
        date(2026, 3, 2),
    )
