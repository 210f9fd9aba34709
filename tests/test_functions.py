"""Test column expressions and naming rules."""

import csv
import math
import re
from datetime import date
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from epitally.functions import condition_names, formatting, labels, parsing, statistics
from epitally.functions.csv_fields import unescape_fields, split_raw_fields
from epitally.operators.csv_records import split_records
from tests.support import evaluate, approx_list, table

MUTATED_DATE_STRINGS = st.builds(
    lambda day, offset, n_deleted, inserted: day.isoformat()[:offset]
    + inserted
    + day.isoformat()[offset + n_deleted :],
    st.dates(),
    st.integers(0, 10),
    st.integers(0, 2),
    st.text("0123456789-+ T\n٣", max_size=2),
)


def parse_strict_iso_date(text: str) -> date | None:
    try:
        return (
            date.fromisoformat(text)
            if re.fullmatch("[0-9]{4}-[0-9]{2}-[0-9]{2}", text)
            else None
        )
    except ValueError:
        return None


@settings(max_examples=5, deadline=None)
@given(st.lists(MUTATED_DATE_STRINGS, min_size=150, max_size=200))
def test_parse_date_accepts_only_valid_dates_in_exact_format(spark, texts):
    assert evaluate(spark, parsing.parse_date("x"), "x string", texts) == [
        parse_strict_iso_date(text) for text in texts
    ]


@pytest.mark.parametrize(
    ("date_format", "readable", "unreadable"),
    [
        (
            "d-M-yyyy",
            ["7-3-2002", "07-03-2002"],
            ["2002-03-07", "7-3-02", "31-2-2002", "7-3-2002 ", "007-3-2002", ""],
        ),
        ("dd/MM/yyyy", ["07/03/2002"], ["7/3/2002", "07-03-2002", None]),
        ("d MMM yyyy", ["7 Mar 2002"], ["7 Mrz 2002"]),
        ("%Y%m%d", ["20020307"], ["2002037"]),
        ("%Y-%m-%d", ["2002-03-07", "2002-3-7"], ["2002-03-07 00:00:00"]),
    ],
)
def test_parse_date_supports_custom_formats(spark, date_format, readable, unreadable):
    parsed = evaluate(
        spark, parsing.parse_date("x", date_format), "x string", readable + unreadable
    )
    assert parsed == [date(2002, 3, 7)] * len(readable) + [None] * len(unreadable)


def test_parse_date_rejects_unsupported_format_token(spark):
    with pytest.raises(ValueError, match="date format"):
        parsing.parse_date("x", "yy-MM-dd")


def test_parse_integer_accepts_only_ascii_int32_values(spark):
    texts = [
        "07",
        "+18",
        "-1",
        "2147483647",
        "2147483648",
        "3.0",
        "90+",
        " 5",
        "5\n",
        "٣",
        "",
        None,
    ]
    assert (
        evaluate(spark, parsing.parse_integer("x"), "x string", texts)
        == [7, 18, -1, 2147483647] + [None] * 8
    )


def test_parse_finite_double_returns_null_for_nan_and_infinity(spark):
    values = [1.5, math.nan, math.inf, -math.inf, None]
    assert evaluate(spark, parsing.parse_finite_double("x"), "x double", values) == [
        1.5,
        None,
        None,
        None,
        None,
    ]


def test_poisson_limits_match_published_tables(spark):
    counts = [0, 1, 5, 9, 10, 100]
    lower = evaluate(spark, statistics.poisson_lower("x"), "x bigint", counts)
    upper = evaluate(spark, statistics.poisson_upper("x"), "x bigint", counts)
    assert lower[:4] == [
        None,
        *(
            pytest.approx(limit, abs=1e-8)
            for limit in (0.025317808, 1.623486390, 4.115373097)
        ),
    ]
    assert upper[:4] == pytest.approx(
        [3.688879454, 5.571643391, 11.668332079, 17.084803451], abs=1e-8
    )
    # Counts of 10 or more use Byar's approximation, which is close to the exact limits.
    assert lower[4:] == pytest.approx([4.7954, 81.364], rel=2e-3)
    assert upper[4:] == pytest.approx([18.3904, 121.627], rel=2e-3)


def test_poisson_limits_use_custom_alpha(spark):
    assert evaluate(
        spark, statistics.poisson_upper("x", 0.01), "x bigint", [0]
    ) == pytest.approx([-math.log(0.005)])
    assert evaluate(
        spark, statistics.poisson_lower("x", 0.01), "x bigint", [1]
    ) == pytest.approx([-math.log(0.995)])


def test_chi_square_p_value_matches_closed_forms(spark):
    cases = [
        (3.84, 1),
        (40.0, 1),
        (5.0, 2),
        (0.0, 3),
        (0.0, 0),
        (60.0, 1),
        (1e9, 2000),
        (None, 1),
    ]
    expected = [
        math.erfc(math.sqrt(1.92)),
        math.erfc(math.sqrt(20)),
        math.exp(-2.5),
        1,
        1,
        0,
        0,
        None,
    ]
    p_values = evaluate(
        spark, statistics.chi_square_p_value("x", "k"), "x double, k bigint", cases
    )
    assert p_values == approx_list(expected, 1e-10)


def test_student_t_p_value_matches_closed_forms_and_normal_limit(spark):
    cases = [
        (1.0, 1),
        (-3.0, 2),
        (0.0, 9),
        (6.0, 10**13),
        (50.0, 500),
        (None, 5),
        (1.0, None),
    ]
    expected = [
        0.5,
        1 - 3 / math.sqrt(11),
        1,
        math.erfc(6 / math.sqrt(2)),
        0,
        None,
        None,
    ]
    p_value = statistics.student_t_p_value("t", "k")
    assert evaluate(spark, p_value, "t double, k bigint", cases) == approx_list(
        expected, 1e-9
    )


@pytest.mark.parametrize("t", [1e-6, 0.5, 2.0, 6.0])
def test_student_t_p_value_is_accurate_across_degrees_of_freedom(spark, t):
    def compute_series_p_value(k: int) -> float:
        """Compute the p-value for even k from the finite series, summed with exact fractions."""
        ratio = Fraction(k) / (k + Fraction(t) ** 2)
        term = Fraction(1)
        total = Fraction(0)
        for n in range(k // 2):
            total = total + term
            term = term * ratio * (2 * n + 1) / (2 * n + 2)
        central_prob_squared = (1 - ratio) * total**2
        return float(1 - central_prob_squared) / (1 + math.sqrt(central_prob_squared))

    def approximate_p_value(k: int) -> float:
        """Approximate the p-value with the normal tail plus the first two asymptotic correction terms."""
        corrections = (t**3 + t) / (4 * k) + (
            3 * t**7 - 7 * t**5 - 5 * t**3 - 3 * t
        ) / (96 * k**2)
        return math.erfc(t / math.sqrt(2)) + corrections * math.exp(
            -t * t / 2
        ) * math.sqrt(2 / math.pi)

    expected = {k: compute_series_p_value(k) for k in (2, 4, 10, 100, 400)} | {
        10**n: approximate_p_value(10**n) for n in range(6, 14)
    }
    expected[1] = 2 * math.atan(1 / t) / math.pi
    p_values = evaluate(
        spark,
        statistics.student_t_p_value("t", "k"),
        "t double, k bigint",
        [(t, k) for k in expected],
    )
    assert p_values == approx_list(list(expected.values()), 1e-10)


def test_geometric_mean_ignores_null_and_non_positive_values(spark):
    df = table(spark, "x double", [2.0, 8.0, 0.0, -1.0, None])
    assert df.agg(statistics.geometric_mean("x")).first()[0] == pytest.approx(4)
    assert df.filter("x <= 0").agg(statistics.geometric_mean("x")).first()[0] is None


def test_number_formatting_rounds_half_up_and_trims_trailing_zeros(spark):
    values = [50.0, 7.2, 7.25, 2.345, 0.145, 99.999, -0.001, -1.005, 1e21, None]
    expected = [
        "50.0",
        "7.2",
        "7.25",
        "2.35",
        "0.15",
        "100.0",
        "0.0",
        "-1.01",
        "1" + "0" * 21 + ".0",
        None,
    ]
    assert (
        evaluate(spark, formatting.format_decimals("x"), "x double", values) == expected
    )
    count_with_percent = formatting.format_count_with_percent("n", "total")
    formatted_counts = evaluate(
        spark, count_with_percent, "n int, total int", [(1, 3), (57, 800), (0, 0)]
    )
    assert formatted_counts == ["1 (33.33%)", "57 (7.13%)", "0 (0.0%)"]


def test_publication_labels_are_cleaned_in_one_pass(spark):
    names = ["BD_MEDI:CPRD_A_B:4", "BD_A", "bd_heart_failure", "BD__MEDI"]
    expected = ["CPRDAB4", "BDA", "bdheartfailure", "BDMEDI"]
    assert evaluate(spark, labels.publication_label("x"), "x string", names) == expected


def extract_csv_fields(
    spark, lines: list[str], n_fields: int, indices: list[int]
) -> list[list | None]:
    """Return the fields at the given indices for each line, or None for a malformed line."""
    layout = {
        "_width": F.lit(n_fields),
        "_places": F.expr(f"array({', '.join(map(str, indices))})"),
    }
    parsed = split_records(
        table(spark, "line_text string", lines).coalesce(1).withColumns(layout),
        [1] * len(indices),
    )
    return [None if row.reason else list(row[2:]) for row in parsed.collect()]


@settings(max_examples=5, deadline=None)
@given(
    st.lists(
        st.lists(st.text('a", \\é', max_size=4), min_size=2, max_size=5),
        min_size=40,
        max_size=60,
    )
)
def test_csv_fields_round_trip(spark, records):
    class EchoBuffer:
        write = staticmethod(str)

    lines = [
        csv.writer(EchoBuffer, lineterminator="").writerow(record) for record in records
    ]
    expected = [[value or None for value in record] for record in records]
    assert (
        evaluate(spark, unescape_fields(split_raw_fields("x")), "x string", lines)
        == expected
    )
    selected_fields = extract_csv_fields(spark, lines, 4, [3, -1, 1, 1])
    assert selected_fields == [
        [row[3], None, row[1], row[1]] if len(row) == 4 else None for row in expected
    ]


def test_csv_parsing_rejects_malformed_quotes_and_accepts_long_lines(spark):
    lines = [
        'a"b,c',
        '"a"b,c',
        '"a,b',
        ' "a",b',
        '"' + 'x""' * 50_000 + '"' + ",y" * 50_000,
    ]
    assert evaluate(spark, F.array_size(split_raw_fields("x")), "x string", lines) == [
        None,
        None,
        None,
        None,
        50_001,
    ]
    assert extract_csv_fields(spark, lines, 2, [1]) == [None] * 5
    assert extract_csv_fields(spark, lines[-1:], 50_001, list(range(1, 2000, 2))) == [
        ["y"] * 1000
    ]


@pytest.mark.parametrize(
    "name",
    [
        "BD_MEDI:CPRD_HAY_FEVER:3",
        "BD_MEDI:CPRDAURUM_HayFever:11",
        "BD_MEDI:HAY_FEVER",
        "bd_medi__cprdaurum_hayfever__7",
        "bd_hay_fever",
    ],
)
def test_condition_name_variants_normalise_to_same_key(name):
    assert condition_names.parse_condition(name).key == "HAYFEVER"


@pytest.mark.parametrize(
    "name", ["B_MEDI:CPRD_ASTHMA:1", "B.SMOKER", "b_medi__cprd_asthma__1", "bmi"]
)
def test_parse_condition_returns_none_for_non_condition_columns(name):
    assert condition_names.parse_condition(name) is None
    assert condition_names.is_flag(name) == (name != "bmi")


def test_harmonised_name_prefers_gold_then_unprefixed_then_aurum():
    variants = condition_names.parse_conditions(
        ["BD_MEDI:CPRDAURUM_ABC", "BD_MEDI:A_BC", "BD_MEDI:CPRD_A_B_C"]
    )
    assert [condition_names.get_harmonised_name(variants[:n]) for n in (3, 2, 1)] == [
        "BD_A_B_C",
        "BD_A_BC",
        "BD_ABC",
    ]


def test_resolve_condition_column_prefers_exact_match_then_system_column():
    names = ["BD_MEDI:GOUT", "BD_MEDI:CPRDAURUM_GOUT", "BD_MEDI:HAY_FEVER"]
    requests = ["BD_MEDI:GOUT", "BD_GOUT", "bd_hayfever", "BD_FEVER"]
    assert [
        condition_names.resolve_condition_column(request, names) for request in requests
    ] == [*names, None]
