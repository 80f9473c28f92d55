"""Compare the JSON parsers with Python's json module on synthetic, often malformed, input."""

from __future__ import annotations

import json
import random
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, to_json

from oddsmill import schemas
from oddsmill.operators import parsing
from oddsmill.operators.messages import decode_documents, decode_typed
from oddsmill.operators.pages import classify_pages
from tests import awkward
from tests.helpers import NOW, create_df, message, page, values

MALFORMED = object()

EDGE_TEXTS = [
    *awkward.NON_OBJECT_TEXTS,
    *[
        "{}",
        ' {"a":1}\n',
        '{"a":1,}',
        '{"a":NaN}',
        '{"a":[Infinity]}',
        '{"a":+1}',
        '{"a":.5}',
    ],
    *[
        '{"a":1}]',
        '{"a":1}]}',
        '{"a":1},"b":2',
        '{"a":1},{"b":2}]}',
        '{"a":1}],"b":[2',
        "{a:1}",
    ],
    *[
        '{"a":"\t"}',
        '{"b":{"c":"\\x"}}',
        '{"a":1}//',
        '﻿{"a":1}',
        '{"a":1}\x00',
        '""',
        "[[]]",
    ],
    *[
        '{"a":{"b":tru},"c":1}',
        '{"a":1,"a":2}',
        '{"damaged":"x","items":[]}',
        "[1,]",
        '["a"] 1',
    ],
]


def loads(text: str):
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        return json.loads(text, parse_constant=reject_constant, parse_float=Decimal)
    except ValueError:
        return MALFORMED


def generate_corrupted_texts(count: int) -> list[str]:
    rng = random.Random(7)
    valid_texts = [
        '{"a": [1, {"b": "x\\"y"}], "c": null, "d": -1.5e2}',
        '[{"a": true}, "s", [2], null]',
    ]
    texts = []
    for _ in range(count):
        text = rng.choice(valid_texts)
        start = rng.randrange(len(text))
        length = rng.choice([0, 1, 1, 9, 99])
        texts.append(
            text[:start] + rng.choice(["", *'{}[]",: \\a1']) + text[start + length :]
        )
    return texts


@pytest.fixture(scope="module")
def texts(spark):
    rows = [{"text": text} for text in {*EDGE_TEXTS, *generate_corrupted_texts(3000)}]
    return create_df(spark, "text string", rows)


def test_with_parsed_json_accepts_only_well_formed_values(texts):
    parsed = parsing.with_parsed_json(texts, "value", col("text")).select(
        "text", to_json("value")
    )
    for text, serialized in parsed.collect():
        assert (MALFORMED if serialized is None else loads(serialized)) == loads(
            text
        ), text


@pytest.mark.parametrize("keys", [{}, {"variants": ["a"], "texts": ["b", "c"]}])
def test_with_fields_accepts_only_well_formed_objects(texts, keys):
    parsed = parsing.with_fields(texts, col("text"), **keys).select(
        "text", parsing.is_object()
    )
    for text, is_object in parsed.collect():
        assert is_object == isinstance(loads(text), dict), text


def test_with_string_array_accepts_only_well_formed_arrays(texts):
    for text, elements in parsing.with_string_array(
        texts, "elements", col("text")
    ).collect():
        expected = loads(text)
        size = len(expected) if isinstance(expected, list) else None
        assert (None if elements is None else len(elements)) == size, text


def test_rejects_injected_end_marker(spark):
    texts = [
        f'{{"id":1}},{{"{marker}":""}}'
        for marker in ("end of text", parsing._END_MARKER)
    ]
    df = spark.createDataFrame([(text,) for text in texts], "doc string")
    parsed = parsing.with_fields(df, col("doc"), texts=["id"])
    assert parsed.filter(parsing.is_object()).isEmpty()


def test_keys_are_case_sensitive_and_last_duplicate_wins(spark):
    df = create_df(
        spark, "text string", [{"text": '{"a":1,"A":3,"\\u0061":2,"b":1,"b":null}'}]
    )
    fields_df = parsing.with_fields(df, col("text"), variants=["a"], texts=["b"])
    assert tuple(fields_df.select(to_json("fields.a"), "fields.b").first()) == (
        "2",
        None,
    )
    entries = (
        parsing.with_entries(df, col("text")).select(to_json("entries")).first()[0]
    )
    assert json.loads(entries) == {"a": 2, "A": 3, "b": None}


@pytest.mark.parametrize(
    "body",
    [
        '[{"n": 1.50, "big": 123456789012345678901234567890, "s": "\\ud83d\\ude00\\n", "z": null}]',
        '[{"volume": 9999999999999999.9999}, {"tiny": 0.10000000000000000001}]',
        '["{\\"id\\": 1}", {"id": 1}]',
        '["\\u007b}"]',
        '[null, 17, "text", true, [{}], {}]',
    ],
)
def test_page_parsing_preserves_element_values(spark, body):
    parsed_page = classify_pages(
        create_df(spark, schemas.FEED_PAGES, [page(1, body)])
    ).first()
    assert [loads(element) for element in parsed_page.elements] == loads(body)


def test_invalid_messages_get_reject_reason_and_keep_raw_payload(spark):
    payloads = [
        b' {"a": 1.50} ',
        None,
        b"",
        b"null",
        b"[1]",
        b" ",
        b'{"a"',
        b'{"a": "\xff"}',
    ]
    messages = create_df(
        spark, schemas.MESSAGES, [message(*item) for item in enumerate(payloads)]
    )
    decoded = decode_documents(messages, NOW).orderBy("msg_offset").collect()
    assert (decoded[0].doc, decoded[0].reason) == (' {"a": 1.50} ', None)
    assert [row.payload for row in decoded[1:]] == payloads[1:]
    assert [row.reason for row in decoded[1:]] == [
        *["empty_payload"] * 2,
        *["not_an_object"] * 2,
        *["malformed_json"] * 3,
    ]


def test_quoted_number_decodes_to_null_without_affecting_other_columns(spark):
    payloads = [{"active": True, "volume": "12.5", "liquidity": 3, "id": 7}, b"{bad"]
    messages = create_df(
        spark, schemas.MESSAGES, [message(*item) for item in enumerate(payloads)]
    )
    assert values(decode_typed(messages), "id", "active", "volume", "liquidity") == [
        (None, None, None, None),
        ("7", "true", None, 3.0),
    ]
