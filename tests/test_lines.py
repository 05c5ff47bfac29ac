"""Tests for raw line parsing and type conversion. The malformed lines are synthetic."""

import re
from decimal import ROUND_HALF_UP, Decimal, localcontext

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col

from routewarden.functions.conversion import to_decimal, to_integer
from routewarden.schemas import AIRPORTS, ROUTES
from routewarden.session import create_local_df
from routewarden.sources.lines import parse_raw_rows, split_lines, parse_typed_rows
from tests.rows import get_final_plan, make_lines, collect_dict

hypothesis_settings = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)


def apply_conversion(spark, texts, conversion) -> dict:
    df = create_local_df(spark, zip(set(texts)), "text string")
    return collect_dict(
        df.withColumn("value", conversion(col("text"))), "text", "value"
    )


def parse_leading_fields(spark, lines, count=2) -> dict:
    parsed_df = parse_raw_rows(make_lines(spark, list(lines)), ROUTES)
    fields = array(*ROUTES.delivered_columns[:count])
    return dict(parsed_df.select("raw_line", fields).collect())


def reference_parse_line(line: str) -> list | None:
    """Parse fields character by character; return None for a blank line or invalid quoting."""
    rest, fields = line.removesuffix("\r"), []
    if not rest.strip(" "):
        return None
    rest += ","
    while rest:
        if rest[0] == '"':
            text, rest = "", rest[1:]
            while rest and (rest[0] != '"' or rest[:2] == '""'):
                step = 2 if rest[:2] in ('""', '\\"') else 1
                text, rest = text + rest[step - 1], rest[step:]
            if rest[:2] != '",':
                return None
            rest = rest[2:]
        else:
            text, rest = rest.split(",", 1)
            if '"' in text:
                return None
        fields.append(None if text in ("", "\\N") else text)
    return fields


def reference_parse_decimal(text: str) -> Decimal | None:
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    return Decimal(text) if re.fullmatch(pattern, text) else None


def test_parses_quotes_nulls_and_whitespace(spark):
    expected = {
        '"a,b",c': ["a,b", "c"],
        '"a ""q"" b","a \\"q\\" b"': ['a "q" b', 'a "q" b'],
        '"a\\b",c\\': ["a\\b", "c\\"],
        '\\N,"\\N"': [None, None],
        ',""': [None, None],
        "NA,NULL": ["NA", "NULL"],
        " a , ": [" a ", " "],
        "short": ["short", None],
        "a,b\r": ["a", "b"],
        "a,b\r\r": ["a", "b\r"],
        'a,"b"\r': ["a", "b"],
        "\t": ["\t", None],
    }
    assert parse_leading_fields(spark, expected) == expected


def test_flags_blank_and_malformed_lines(spark):
    blank = ["", "   ", "\r", " \r"]
    malformed = [
        '"open',
        'a"b',
        '"a"b',
        ' "a"',
        '"a" ,b',
        '"a\\"',
        '1,2,3,4,5,6,7,8,9,ex"tra',
    ]
    defects = collect_dict(
        split_lines(make_lines(spark, blank + malformed)), "raw_line", "defect"
    )
    assert defects == dict.fromkeys(blank, "blank") | dict.fromkeys(
        malformed, "bad_quoting"
    )


def test_very_long_lines_do_not_cause_stack_overflow(spark):
    quotes = '"' + 'a""\\"' * 100_000 + '"'
    fields = '"a",' * 100_000
    parsed = parse_leading_fields(
        spark, [quotes, fields, fields + '"', quotes[:-1]], count=1
    )
    assert parsed == {quotes: ['a""' * 100_000], fields: ["a"]}


@hypothesis_settings
@given(st.lists(st.text('a"",,\\N \r😀', max_size=9), min_size=150, max_size=150))
def test_splitting_matches_reference_parser(spark, lines):
    expected = {
        line: (reference_parse_line(line) + [None] * 9)[:9]
        for line in lines
        if reference_parse_line(line)
    }
    assert parse_leading_fields(spark, lines, count=9) == expected


def test_integer_conversion(spark):
    expected = {
        **dict.fromkeys(
            ["12", " 12 ", "+12", "0012", "12.0", "12.", "1.2e1", "1200E-2"], 12
        ),
        **dict.fromkeys(
            ["12." + "0" * 60, "0" * 60 + "12", "0." + "0" * 50 + "12e52"], 12
        ),
        **dict.fromkeys(["0", "-0", "0.0", "0e999999999999", ".0"], 0),
        **dict.fromkeys(
            ["12abc", "12d", "12.5", "NaN", "\t12", "12\n", "١٢", "1 2", "."], None
        ),
        **dict.fromkeys(
            ["12." + "0" * 60 + "1", "1e-999999999", "1e999999999", "0x1"], None
        ),
        **dict.fromkeys(
            ["9223372036854775808", "9.223372036854775808e18", "1" * 21], None
        ),
        "9007199254740993.0": 2**53 + 1,
        "9.223372036854775807e18": 2**63 - 1,
        "-9223372036854775808.0": -(2**63),
    }
    assert apply_conversion(spark, expected, to_integer) == expected
    expected_int32 = {"2147483647": 2**31 - 1, "2147483648": None, "3e9": None}
    assert (
        apply_conversion(spark, expected_int32, lambda text: to_integer(text, "int"))
        == expected_int32
    )


def test_decimal_conversion(spark):
    texts = {
        "5.75": "5.8",
        "-5.75": "-5.8",
        " 1e1 ": "10",
        "0.04" + "9" * 50: "0",
        "0e99": "0",
    }
    expected = {text: Decimal(value) for text, value in texts.items()}
    expected |= {"1e-999999999": 0} | dict.fromkeys(
        ["999.95", "1e999999999", "5d", "NaN"]
    )
    assert (
        apply_conversion(spark, expected, lambda text: to_decimal(text, "decimal(4,1)"))
        == expected
    )


@hypothesis_settings
@given(st.lists(st.text("00159.e+- ", max_size=7), min_size=150, max_size=150))
def test_numeric_conversion_matches_exact_arithmetic(spark, texts):
    integers = dict.fromkeys(texts)
    decimals = dict.fromkeys(texts)
    with localcontext(prec=100):
        for text in texts:
            number = reference_parse_decimal(text)
            if number is not None and abs(number) < 2**63:
                integers[text] = int(number) if number == int(number) else None
                rounded = number.quantize(Decimal("0.1"), ROUND_HALF_UP)
                decimals[text] = rounded if abs(rounded) < 1000 else None
    assert apply_conversion(spark, texts, to_integer) == integers
    assert (
        apply_conversion(spark, texts, lambda text: to_decimal(text, "decimal(4,1)"))
        == decimals
    )


def test_truncates_by_code_point_and_trims_only_fixed_width_codes(spark):
    line = f"1,{'😀' * 151}, City ,,A  BCD, ,-6.081689834590001,,,5.75"
    row = parse_typed_rows(make_lines(spark, [line]), AIRPORTS).first()
    assert (row.airport_name, row.city, row.iata, row.icao) == (
        "😀" * 150,
        " City ",
        "A",
        "",
    )
    assert (row.latitude, row.timezone, row.dst) == (
        Decimal("-6.081690"),
        Decimal("5.8"),
        None,
    )


def test_filter_on_parsed_field_does_not_duplicate_split_expression(spark, data_dir):
    lines = spark.read.parquet(f"{data_dir}/route_lines.parquet")
    plan = get_final_plan(
        parse_typed_rows(lines, ROUTES).filter("airline_id = 1").select("stops")
    )
    assert plan.count("regexp_extract_all") == 1
