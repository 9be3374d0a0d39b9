"""Test column expressions against known examples and the standard library."""

import base64
import json
import uuid
from datetime import datetime, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import collect_by_key, create_df, make_uuid
from textmill.functions import labels, paths, replies
from textmill.functions.ids import derived_uuid, is_uuid
from textmill.functions.times import utc_date

spark_property_settings = settings(
    max_examples=6, deadline=None, database=None, derandomize=True
)


def evaluate(spark, function, values, data_type="string"):
    df = create_df(spark, f"place int, value {data_type}", list(enumerate(values)))
    results = collect_by_key(
        df.withColumn("result", function("value")), "place", "result"
    )
    return [results[index] for index in range(len(values))]


def check(spark, function, expected, data_type="string"):
    assert (
        dict(zip(expected, evaluate(spark, function, list(expected), data_type)))
        == expected
    )


def tree_text(tree):
    return replies.concat_element_text(
        replies.extract_elements(replies.parse_reply(tree))
    )


def test_file_extension(spark):
    expected = {
        "a.PDF": ".pdf",
        "a.tar.mp3": ".mp3",
        "..mp3": ".mp3",
        "a.pdf ": ".pdf ",
    }
    expected |= dict.fromkeys(
        ["a", "a.", ".mp3", "d.x/a", "in/.png", "a.pdf/", "", None], ""
    )
    check(spark, paths.file_extension, expected | {"a.pdf\n": ".pdf\n"})


def test_stored_filename_can_be_extension_only(spark):
    check(spark, paths.name_ending, {"/v/.MP3": ".mp3", "/v.mp3/a": "", "/v/mp3": ""})
    check(
        spark,
        paths.name_stem,
        {"/v/.mp3": "", "/v/a.b.mp3": "a.b", "/v.x/a%20b": "a%20b"},
    )


def test_plain_path_strips_only_one_leading_file_scheme(spark):
    expected = {
        "file:/v/a": "/v/a",
        "file:file:/a": "file:/a",
        "s3://b/file:a": "s3://b/file:a",
    }
    check(spark, paths.plain_path, expected | {None: None})


def test_is_descendant(spark):
    inside = dict.fromkeys(["/vol/a", "/vol/x/a", "/vol/..a", "/vol/a.."], True)
    outside = dict.fromkeys(
        ["/vol", "/vol_old/a", "/vol/../a", "/vol/x/..", "a", None], False
    )
    check(spark, lambda path: paths.is_descendant(path, "/vol"), inside | outside)


def test_routes_by_extension(spark):
    expected = {".mp3": "audio", ".webm": "video", ".MP3": "document", None: "document"}
    check(spark, paths.route_of, expected)


def test_uuid_formats(spark):
    canonical = make_uuid(0xABC)
    valid = [
        canonical,
        canonical.upper(),
        f"{{{canonical}}}",
        f"urn:uuid:{canonical}",
        canonical.replace("-", ""),
    ]
    invalid = [
        None,
        "",
        "meeting",
        f"{canonical} ",
        f"{canonical}\n",
        canonical[1:],
        f"g{canonical[1:]}",
    ]
    check(spark, is_uuid, dict.fromkeys(valid, True) | dict.fromkeys(invalid, False))


def test_derived_uuids_are_valid_and_deterministic(spark):
    first, other, repeated = evaluate(spark, derived_uuid, ["a", "b", "a"])
    assert first == repeated != other
    assert str(uuid.UUID(first)) == first
    assert uuid.UUID(first).version == 8


def test_size_labels(spark):
    expected = {
        0: "0 B",
        1023: "1023 B",
        1280: "1.3 KB",
        1048575: "1024.0 KB",
        2**20: "1.0 MB",
    }
    check(
        spark, labels.size_label, expected | {2**63 - 1: "8796093022208.0 MB"}, "long"
    )


def test_length_labels(spark):
    expected = {
        None: "—",
        0: "—",
        999: "999 chars",
        1149: "1.1k chars",
        1150: "1.2k chars",
    }
    check(spark, labels.length_label, expected, "int")
    expected = {
        None: "No content",
        " ": "1 characters",
        "🎧" * 1150: "1,150 characters",
    }
    check(spark, labels.content_label, expected)


def test_icons(spark):
    expected = {
        "pdf": "pdf",
        "a.b.TIFF": "image",
        ".mp3": "audio",
        "a.mp4": "other",
        None: "other",
    }
    check(spark, labels.icon_kind, expected)


@pytest.mark.parametrize(
    ("elements", "text"),
    [
        ('[{"content":"a"},{"content":null},{},7,{"content":"b"}]', "a\n\nb"),
        ('[{"content":"a"},{"content":""},{"content":7}]', "a\n\n\n\n7"),
        ('[{"content": {"x": [1, true]}}]', '{"x":[1,true]}'),
        ('[{"Content":"a"}]', ""),
        ('"x"', ""),
        (
            r'["{\"content\":\"no\"}", [{"content":"no"}], null, {"content":"{\"a\":1}"}]',
            '{"a":1}',
        ),
        ('[{"content":"a"}]}} trailing {{', ""),
    ],
)
def test_tree_text(spark, elements, text):
    tree = f'"document":{{"elements":{elements}}}}}'
    prefixes = ["{", '{"id":1,"id":1,', '{"predictions":5,"end":[],"id":1,"id":1,']
    check(spark, tree_text, {prefix + tree: text for prefix in prefixes})


def test_first_prediction(spark):
    expected = {
        '{"predictions":["a","b"]}': "a",
        '{"predictions":[{"t":"x"}]}': '{"t":"x"}',
    }
    unusable_replies = [
        '{"predictions":[]}',
        '{"predictions":[null,"b"]}',
        '{"predictions":["a"',
        None,
    ]
    unusable_replies += [
        '{"predictions":["a"]},"end of reply"',
        '{"predictions":["a"]},{}',
        "{'predictions':['a']}",
    ]
    expected |= dict.fromkeys(unusable_replies, "") | {
        '{"id":1,"id":1,"predictions":["hi"]}': "hi"
    }
    check(
        spark,
        lambda text: replies.first_prediction(replies.parse_reply(text)),
        expected,
    )


@spark_property_settings
@given(st.lists(st.lists(st.text()), min_size=20))
def test_arbitrary_text_round_trips_through_parse_tree(spark, contents):
    trees = [
        {"document": {"elements": [{"content": text} for text in row]}}
        for row in contents
    ]
    texts = evaluate(spark, tree_text, [json.dumps(tree) for tree in trees])
    assert texts == ["\n\n".join(row) for row in contents]


@spark_property_settings
@given(st.lists(st.binary(), min_size=20))
def test_payloads_are_single_line_base64(spark, chunks):
    contents = [chunk * 40 for chunk in chunks]
    payloads = evaluate(spark, replies.encode_payload, contents, "binary")
    assert payloads == [base64.b64encode(content).decode() for content in contents]


@spark_property_settings
@given(st.lists(st.datetimes(datetime(1950, 1, 1), datetime(2100, 1, 1)), min_size=20))
def test_dates_and_time_labels_use_utc(spark, naive_datetimes):
    dst_gap_datetime = datetime(2024, 3, 10, 2, 30)
    timestamps = [
        ts.replace(tzinfo=timezone.utc) for ts in [*naive_datetimes, dst_gap_datetime]
    ]
    assert evaluate(spark, utc_date, timestamps, "timestamp") == [
        ts.date() for ts in timestamps
    ]
    assert evaluate(spark, labels.time_label, timestamps, "timestamp") == [
        f"{ts:%b} {ts.day}, {ts:%Y, %I:%M %p}" for ts in timestamps
    ]
