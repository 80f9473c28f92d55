"""A small test dataset sampled from edge cases and boundary values.

All data is synthetic, including the deliberately malformed JSON. Duplicate keys are common,
timestamps tie or fall exactly on a cutoff, and every nullable column contains some nulls.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal

from tests.helpers import NOW

TICK = timedelta(microseconds=1)

# Boundaries of the time-based rules, plus the US daylight saving time transition.
CUTOFFS = [
    NOW,
    NOW + timedelta(hours=24),
    *(
        NOW - timedelta(**span)
        for span in ({"seconds": 600}, {"hours": 1}, {"hours": 24})
    ),
    *(NOW - timedelta(days=days) for days in (7, 30)),
    *(datetime(2026, 3, day) for day in (1, 8, 9, 14, 15)),
    datetime(2026, 3, 8, 2, 30),
]
BOUNDARY_TIMES = [cutoff + step * TICK for cutoff in CUTOFFS for step in (-1, 0, 0, 1)]

CATEGORIES = [None, "", " ", "Chess", "chess", "Chess ", "É", "Z", "文化", "😀", "～"]
CATEGORIES += [f"rare {number}" for number in range(9)]
STAGES = ["producer", "consumer", "consumer", "Consumer"]

# JSON-encoded values for document fields. None omits the key.
EMPTY_VALUES = [None, "null", '""', "false", "0", "[]", "{}"]
IMAGE_VALUES = ['"a.png"'] * 12 + [
    *EMPTY_VALUES,
    '" "',
    '["a.png",""]',
    '["a.png"]',
    '[[""]]',
]
DATES = [
    *EMPTY_VALUES,
    *map(
        json.dumps,
        ["2026-03-08T02:30:00Z", "2026-3-1", "2026-3-1t4:5:6.7z", "0001-01-01"],
    ),
    *map(
        json.dumps,
        ["9999-12-31T23:59:59.999999Z", "0000-01-01", "2026-02-30", "1770000000"],
    ),
    *map(
        json.dumps,
        ["2026-03-01T24:00:00Z", "2026-03-01T00:00:00.1234567Z", " 2026-03-01"],
    ),
    *map(
        json.dumps, ["2026-03-01 00:00:00", "2026-03-01T00:00:00+00:00", "2026-03-01\n"]
    ),
    *[
        "1770000000",
        "1770000000.5",
        "-1.25",
        "1.77e9",
        "1773577800000",
        "253402300799",
        "true",
    ],
]
VALID_NUMBERS = [
    None,
    "null",
    "0",
    "1.005",
    '"-1.005"',
    "2.5",
    "-7.5",
    '"3"',
    "1.5e3",
    '"0.00005"',
]
INVALID_NUMBERS = [
    '""',
    '"n/a"',
    '"NaN"',
    '"1,5"',
    "true",
    "[1]",
    "1e19",
    "2147483647.5",
]
NUMBERS = (
    VALID_NUMBERS * 12
    + INVALID_NUMBERS
    + ['"9999999999999999.99995"', '"9999999999999999.9999"']
)
LISTS = [
    *['["0.25", "0.75"]', "[0.5,0.5]", "[1, 0]", '["0","1"]', '[0.4, null, "x", 0.4]']
    * 2,
    *[
        '"[\\"0.3\\", \\"0.7\\"]"',
        '["QuorVane", "No"]',
        '["quorvané", 7, [1], {"a":true}]',
    ],
    *[
        '"quorvane"',
        '"[0.1"',
        '{"a": 1}',
        "[-2]",
        '["1e-2"]',
        '["NaN", "Infinity", true]',
    ],
]
VALUES_BY_KEY = {
    "id": [
        None,
        "null",
        '""',
        "7",
        '"7"',
        "true",
        *(f'"{n}"' for n in range(40)),
        *['"hot"'] * 20,
    ],
    "slug": [None, '""', '"7"', json.dumps("é" * 255), json.dumps("x" * 256)]
    + [f'"slug-{n}"' for n in range(90)],
    "title": [None, "null", '""', "42", '"Caf\\u00e9"', *['" A title "'] * 8],
    "description": [None, "null", '"one\\ntwo"', '"{braces}"', *['"text"'] * 4],
    "category": [None, "42", json.dumps("😀" * 101), *map(json.dumps, CATEGORIES)],
    "conditionId": [*EMPTY_VALUES * 4, "5", *(f'"c{n}"' for n in range(12))],
    "condition_id": [*[None] * 8, "null", '""', "0", '"c1"', '"c20"'],
    "questionID": [*EMPTY_VALUES, '"q"'],
    "question_id": [None, '"fallback"'],
    "questionType": [None, json.dumps("b" * 50)] * 20 + [json.dumps("b" * 51)],
    **dict.fromkeys(["image", "icon", "seriesSlug", "resolutionSource"], IMAGE_VALUES),
    **dict.fromkeys(
        ["volume", "volumeNum", "secondsDelay", "secondsSinceStart"], NUMBERS
    ),
    **dict.fromkeys(["startDate", "endDate", "gameStartDatetime"], DATES),
    **dict.fromkeys(["outcomes", "outcomePrices"], [*EMPTY_VALUES, *LISTS]),
    "liquidity": [None, "2.5", '"12.5"', "3"],
    "closed": [None, "true", '"no"', "null"],
    "tags": [None, '[{"label":"x","tags":null}]'],
    **dict.fromkeys(
        ["Tags", "Image", "LiquidityAmm", "a.b", "\\u00e9", ""], [None, None, "1"]
    ),
}
NON_OBJECT_TEXTS = [
    "",
    " ",
    "null",
    "42",
    '"text"',
    "[]",
    '[{"id":"1"}]',
    '{"id":"1"',
    "{'id':1}",
]
NON_OBJECT_TEXTS += [
    '{"id":"1"} junk',
    '{"id":"1"}{"id":"2"}',
    '{"id":"1"},{"id":"2"}',
    '{"id":01}',
]


def tables(seed: int = 1) -> dict[str, list[dict]]:
    generator = RowGenerator(seed)
    table_specs = {
        "feed_pages": (generator.page, 60),
        "topic_messages": (generator.message, 300),
        "raw_docs": (generator.raw_doc, 300),
        "market_events": (generator.event, 400),
        "stage_runs": (generator.run, 300),
        "run_ends": (generator.run_end, 200),
        "offset_log": (generator.offset_note, 120),
        "batch_log": (generator.batch, 150),
        "error_log": (generator.error, 250),
        "size_snapshots": (generator.snapshot, 150),
    }
    dataset = {
        name: [make_row(n) for n in range(size)]
        for name, (make_row, size) in table_specs.items()
    }
    for name in ("topic_messages", "run_ends"):
        dataset[name] += (
            generator.choices(dataset[name], k=30) + dataset[name][:1] * 100
        )
    for rows in dataset.values():
        generator.shuffle(rows)
    return dataset | {"feed_answers": [generator.answer(n) for n in range(200)]}


class RowGenerator(random.Random):
    """Generates random rows for each table, given a row index ``n``."""

    def of(self, *options):
        return self.choice(options)

    def time(self) -> datetime:
        return self.choice(BOUNDARY_TIMES) + timedelta(
            seconds=self.of(0, 0, 0, 300, 600, -3600)
        )

    def document(self) -> str:
        sampled = {key: self.choice(options) for key, options in VALUES_BY_KEY.items()}
        members = [
            f'"{key}": {text}' for key, text in sampled.items() if text is not None
        ]
        return self.of("", " ") + "{" + ", ".join(members) + "}"

    def text(self) -> str:
        return self.choices(
            [self.document(), self.choice(NON_OBJECT_TEXTS), "{}"], [80, 18, 2]
        )[0]

    def page(self, n: int) -> dict:
        edge_cases = ["null", "17", '"{\\"id\\": 1}"', "[]", "{}"]
        elements = [
            self.of(*[self.document()] * 9, self.choice(edge_cases))
            for _ in range(n % 9)
        ]
        array = f"[{', '.join(elements)}]"
        return {
            "page_id": self.of(n + 1, -n - 1, n + 2**62),
            "fetched_at": self.time(),
            "http_status": self.of(*[200] * 12, 399, 400, 503, None),
            "body": self.of(
                *[array] * 14, array[:-1], array + "]", None, "", '{"data": []}'
            ),
        }

    def answer(self, n: int) -> dict:
        full_page = json.dumps(
            [self.of({}, "é", None)] * self.of(100, 100, 101), ensure_ascii=False
        )
        return {
            "answer_id": self.of(n, -n),
            "scan_id": self.randrange(-2, 12),
            "page_offset": self.of(-100, 0, 0, 50, 100, 100, 200, 300, 2**40),
            "http_status": self.of(*[200] * 6, 399, 404, 503, None),
            "body": self.of(
                *[full_page] * 9, full_page[:-1], "[1] 2", None, "{}", "[]", "[1]"
            ),
        }

    def message(self, n: int) -> dict:
        return {
            "topic": self.of("events", "events", "backfill"),
            "partition_id": self.of(0, 0, 1, 2**40),
            "msg_offset": n + n // 7 * 3 + (2**33 if n > 280 else 0),
            "sent_at": self.time(),
            "payload": self.of(*[self.text().encode()] * 20, None, b'{"id": "\xff"}'),
        }

    def raw_doc(self, n: int) -> dict:
        doc_id = f"doc{n}" if n else "d" * 51
        return {"doc_id": doc_id, "landed_at": self.choice(CUTOFFS), "doc": self.text()}

    def event(self, n: int) -> dict:
        volume = self.of(
            None, "0", "-1.005", "1.005", "1.0049", "2.5", "9999999999999999.9999"
        )
        return {
            "row_id": n * 3 - 20,
            "doc_id": f"doc{n + 200}",
            "condition_id": {0: "c1", 1: "", 2: "c2", 3: "c2"}.get(n),
            "slug": self.of(
                None, "", *["hot"] * 6, *[f"slug-{self.randrange(50)}"] * 9
            ),
            "title": self.of("", " A title ", "Café"),
            "description": self.of(None, "", "text"),
            "category": self.of(
                "Chess", self.choice(CATEGORIES), self.choice(CATEGORIES)
            ),
            "series_slug": self.of(None, "", " ", "a", "b", "B", "c"),
            "image": self.of(None, "", " ", *["a.png"] * 12),
            "icon": self.of(None, "", *["a.png"] * 12),
            "outcomes": self.of(None, "", "null", "quorvane [", *LISTS),
            "outcome_prices": self.of(
                None, "", "null", "[0.5", "[0.5] 1", "[]", *LISTS
            ),
            "volume": self.of(None, Decimal("1.01"), Decimal(0)),
            "volume_num": volume and Decimal(volume),
            "start_date": self.of(None, self.time()),
            "end_date": self.of(None, self.time(), self.time(), datetime(9999, 12, 31)),
            "inserted_at": self.of(None, *[self.time()] * 9),
            "updated_at": self.of(None, NOW),
        }

    def run(self, n: int) -> dict:
        start = self.time()
        duration = timedelta(
            microseconds=self.of(-5, 0, 1000, 1001, 1002, 1004, 1500, 10**10)
        )
        return {
            "run_id": n,
            "run_type": self.choice(STAGES),
            "start_time": start,
            "end_time": self.of(None, *[start + duration] * 4),
            "status": self.of("running", "Failed", *["success"] * 2, *["failed"] * 3),
            "records_processed": self.of(None, 0, 5),
            "error_message": self.of(None, "broke"),
        }

    def run_end(self, n: int) -> dict:
        return {
            "end_id": n,
            "run_id": self.randrange(-3, 40),
            "end_time": self.time(),
            "status": self.of("success", "failed"),
            "records_processed": self.of(None, n),
            "error_message": self.of(None, "late"),
        }

    def offset_note(self, n: int) -> dict:
        return {
            "metric_id": n,
            "logged_at": self.choice(CUTOFFS[:3]),
            "topic": self.of("events", "events", "backfill", "gone"),
            "partition_id": self.of(None, 0, 0, 1, 9),
            "msg_offset": self.of(None, -1, 63, 64, 127, self.randrange(400), 2**34),
            "messages_count": self.of(None, 100),
            "consumer_group": self.of(None, "raw-lander", "Raw-Lander", f"one-off-{n}"),
        }

    def batch(self, n: int) -> dict:
        return {
            "batch_id": n,
            "logged_at": self.choice(BOUNDARY_TIMES[-12:]),
            "collection_name": self.of(None, "raw", "raw", "Raw"),
            "row_count": self.of(None, 0, 100, 7),
            "duration_ms": self.of(
                None, 0, -1, self.randrange(1, 60), self.randrange(1, 60)
            ),
        }

    def error(self, n: int) -> dict:
        return {
            "error_id": n,
            "logged_at": self.time(),
            "source_stage": self.of(*STAGES, "unknown"),
            "error_type": self.of(None, "Timeout", "Timeout"),
            "error_message": self.of(None, "one\ntwo"),
        }

    def snapshot(self, n: int) -> dict:
        sizes = ["12", '"12"', "null", "[1,2]"]
        return {
            "snapshot_id": n,
            "taken_at": self.time(),
            "collection_name": self.of(None, "Raw", *["raw", "cleaned"] * 3),
            "document_count": self.of(None, 0, 100, 900 + n),
            "metadata": self.of(
                None,
                "{",
                '{"a": {"size_bytes": 1}}',
                *(f'{{"size_bytes": {s}}}' for s in sizes),
            ),
        }
