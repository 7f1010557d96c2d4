"""Edge case tests for column expressions. Malformed values and lines are synthetic."""

import random
from datetime import date
from xml.parsers import expat

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from answerpace.functions import dates, fields, records, text
from tests.sites import DAY, HOUR, frame, timestamp_at, collect_rows

START_MS = 1_577_836_800_000


def evaluate(spark, expression, values, data_type="string") -> dict:
    """Evaluate an expression over the ``value`` column and map each input to its result."""
    input_df = frame(spark, f"value {data_type}", [(value,) for value in values])
    return dict(collect_rows(input_df.select("value", expression)))


def assert_evaluates_to(spark, expression, expected: dict, data_type="string"):
    assert evaluate(spark, expression, expected, data_type) == expected


def test_date_parsing_requires_exact_format_and_valid_timestamp(spark):
    valid = {
        "2020-01-01T00:00:05.123": START_MS + 5123,
        "2020-01-01T00:00:05.12": START_MS + 5120,
        "2020-01-01T00:00:05.5": START_MS + 5500,
        "2020-02-29T00:00:00.000": START_MS + 59 * DAY * 1000,
        "1969-12-31T23:59:59.999": -1,
        "0001-01-01T00:00:00.000": -62_135_596_800_000,
        "9999-12-31T23:59:59.999": 253_402_300_799_999,
    }
    invalid = [
        *(
            None,
            "",
            "2020-01-01T00:00:05",
            "2020-01-01T00:00:05.",
            "2020-01-01T00:00:05.123456",
        ),
        *(
            "2020-01-01T00:00:05.900Z",
            "2020-01-01 00:00:05.900",
            "2020-01-01T00:00:05.900\n",
        ),
        *(
            "2020-02-30T00:00:00.000",
            "2021-02-29T00:00:00.000",
            "2020-13-01T00:00:00.000",
        ),
        *("2020-01-01T24:00:00.000", "2020-01-01T23:59:60.000", "2020-1-1T0:0:5.000"),
    ]
    assert_evaluates_to(
        spark, dates.epoch_millis("value"), valid | dict.fromkeys(invalid)
    )


def test_epoch_seconds_are_floored_or_default_to_zero(spark):
    post_epoch = "2020-01-01T00:00:05.900"
    pre_epoch = "1969-12-31T23:59:59.500"
    assert_evaluates_to(
        spark,
        dates.epoch_seconds("value"),
        {post_epoch: 1_577_836_805, pre_epoch: -1, "junk": None},
    )
    expected = {post_epoch: 1_577_836_805.9, pre_epoch: -0.5, "junk": 0.0, None: 0.0}
    assert_evaluates_to(spark, dates.epoch_seconds_or_zero("value"), expected)


def test_latency_is_unaffected_by_dst_in_session_time_zone(spark):
    asked_at = dates.parse_timestamp(F.lit("2020-03-08T01:59:00.000"))
    latency = dates.elapsed_ms(asked_at, dates.parse_timestamp("value"))
    assert_evaluates_to(
        spark,
        latency,
        {"2020-03-08T02:30:00.000": 1_860_000, "2020-03-08T03:01:00.000": 3_720_000},
    )


def test_calendar_fields_are_in_utc(spark):
    year_end = timestamp_at(-0.001)
    year_start = timestamp_at(0)
    assert_evaluates_to(
        spark,
        dates.utc_day("value"),
        {year_end: date(2019, 12, 31), year_start: date(2020, 1, 1)},
        "timestamp",
    )
    assert_evaluates_to(
        spark, dates.utc_month("value"), {year_end: date(2019, 12, 1)}, "timestamp"
    )
    assert_evaluates_to(
        spark, dates.utc_year("value"), {year_end: 2019, year_start: 2020}, "timestamp"
    )
    monday = 5 * DAY
    hours = {
        timestamp_at(monday): 0,
        timestamp_at(monday - 1): 167,
        timestamp_at(monday + 25 * HOUR): 25,
    }
    assert_evaluates_to(spark, dates.hour_of_week("value"), hours, "timestamp")


def test_integer_parsing_accepts_only_optional_sign_and_ascii_digits(spark):
    valid = {
        "7": 7,
        "+7": 7,
        "007": 7,
        "-1": -1,
        "0": 0,
        "-9223372036854775808": -(2**63),
    }
    invalid = [
        None,
        "",
        " 7 ",
        "7\n",
        "7.0",
        "1e3",
        "x",
        "+",
        "٧",
        "9223372036854775808",
    ]
    assert_evaluates_to(
        spark, text.parse_integer("value"), valid | dict.fromkeys(invalid)
    )
    assert_evaluates_to(
        spark, text.parse_long_or_default("value"), valid | dict.fromkeys(invalid, 0)
    )
    assert_evaluates_to(
        spark,
        text.is_valid_long("value"),
        dict.fromkeys(valid, True) | dict.fromkeys(invalid, False),
    )
    assert_evaluates_to(
        spark,
        text.parse_integer("value", "int"),
        {"2147483647": 2**31 - 1, "2147483648": None},
    )


def test_strict_parsing_error_includes_invalid_value(spark):
    assert_evaluates_to(spark, text.parse_long_strict("value"), {"+7": 7})
    with pytest.raises(SparkRuntimeException, match="' 7 '"):
        frame(spark, "value string", [(" 7 ",)]).select(
            text.parse_long_strict("value")
        ).collect()


def test_non_breaking_spaces_are_not_blank(spark):
    blank = [None, "", " ", "\t\r\n", " "]
    non_blank = ["\xa0", " x "]
    assert_evaluates_to(
        spark,
        text.is_blank("value"),
        dict.fromkeys(blank, True) | dict.fromkeys(non_blank, False),
    )


def test_doubles_use_report_format_and_round_trip_exactly(spark):
    expected = {
        5.0: "5.0",
        1e7: "1.0E7",
        9_999_999.5: "9999999.5",
        16 / 3: "5.333333333333333",
    }
    assert_evaluates_to(spark, text.format_double("value"), expected, "double")
    assert_evaluates_to(
        spark,
        text.parse_double("value"),
        {formatted: value for value, formatted in expected.items()},
    )


def test_tags_are_deduplicated_and_lowercased(spark):
    assert_evaluates_to(
        spark,
        text.question_tags("value"),
        {"<C++><a><c++>": ["c++", "a"], "<>x<<b>": ["b"], None: []},
    )
    assert_evaluates_to(
        spark, text.question_topic("value"), {"<><B><a>": "b", "loose": "", None: ""}
    )


def test_fields_split_on_either_delimiter(spark):
    assert_evaluates_to(
        spark,
        fields.split_fields("value"),
        {"a\tb\x01\x01c\x01": ["a", "b", "", "c", ""]},
    )
    assert_evaluates_to(
        spark,
        fields.count_fields("value"),
        {"a\tb\x01\x01c\x01": 4, "": 0, "\t\x01": 0, "\t ": 2},
    )


def test_join_fields_preserves_positions_with_nulls_and_embedded_delimiters(spark):
    joined = fields.join_fields(["value", F.lit(7)], trailing=True)
    assert_evaluates_to(
        spark, joined, {None: "\x017\x01", "a\tb\x01c\r\nd": "a b c  d\x017\x01"}
    )


def parsed_attributes(spark, lines) -> dict:
    attr_name = records.attribute_of_key
    attributes = F.map_filter(
        records.parse_xml_attributes("value"), lambda key, _: attr_name(key).isNotNull()
    )
    entries = evaluate(
        spark, F.transform_keys(attributes, lambda key, _: attr_name(key)), lines
    )
    return {
        line: None if attrs is None else dict(attrs) for line, attrs in entries.items()
    }


def test_attributes_are_unescaped_once_and_otherwise_preserved(spark):
    expected = {
        '\t<row Id="1" id="2" Name=" a&#x9;&amp;lt; " Empty="" /> ': {
            **{"Id": "1", "id": "2", "Name": " a\t&lt; ", "Empty": ""}
        },
        '<row Body=\'see Id="9"\' Name="null"></row>': {
            "Body": 'see Id="9"',
            "Name": "null",
        },
        '<row Name="😀&#x1F601;"/>': {"Name": "😀😁"},
        "<row/>": {},
    }
    assert parsed_attributes(spark, expected) == expected


def test_record_parsing_matches_expat_on_fuzzed_lines(spark):
    def parse_with_expat(line):
        elements, parser = [], expat.ParserCreate()
        parser.StartElementHandler = lambda name, attrs: elements.append((name, attrs))
        try:
            parser.Parse(line, True)
        except expat.ExpatError:
            return None
        name, attrs = elements[0]
        return attrs if name == "row" and not line.rstrip().endswith("-->") else None

    rng = random.Random(1)
    tokens = [
        ' Id="1"',
        " N='a\"b'",
        ' B="&amp; &#233;"',
        ' C="a>b/>"',
        ' D="&#1;"',
        "<row",
        "set",
    ]
    tokens += [
        "/>",
        ">",
        "</row>",
        "<a/>",
        "<a>",
        "</a>",
        " ",
        "text",
        "<!--c-->",
        "&",
        '"',
        "/",
    ]
    suffixes = ["/>", "</row>", "></row>", ""]
    lines = {
        "".join(
            ["<row", *rng.choices(tokens, k=rng.randrange(5)), rng.choice(suffixes)]
        )
        for _ in range(20_000)
    }
    expected = {line: parse_with_expat(line) for line in lines}
    assert sum(attrs is not None for attrs in expected.values()) > 100
    assert parsed_attributes(spark, lines) == expected


def test_detects_wrapper_lines(spark):
    wrappers = ["", " ", '\ufeff<?xml version="1.0"?>', "<posts>", "  </users> "]
    non_wrappers = ["<posts><row/>", "<comments>", "<?xml", '<row Id="1" />']
    assert_evaluates_to(
        spark,
        records.is_wrapper_line("value"),
        dict.fromkeys(wrappers, True) | dict.fromkeys(non_wrappers, False),
    )


def test_formatted_record_is_single_line_and_round_trips(spark):
    values = [None, "", "  pad ", "\t\r\n\x85 ", '<a href="x">&amp;\'</a>', "Юля 😀"]
    line = records.format_record({"Body": "value"})
    assert all(
        len(formatted.splitlines()) == 1
        for formatted in evaluate(spark, line, values).values()
    )
    parsed_body = records.attribute(records.parse_xml_attributes(line), "Body")
    assert_evaluates_to(
        spark,
        parsed_body,
        {value: value for value in values} | {"a\x00\x01\uffffb": "a   b"},
    )
