"""Generate a small edge-case export with frequent ties, nulls, duplicates and unusual formats.

All values are synthetic, including the corrupt bytes and malformed JSON. Values are
sampled from short lists to force collisions in every column.
"""

import json
import random
from datetime import timedelta

import pyarrow.parquet as pq

from tests.support import CORRUPT_CONTENT, NOW, create_arrow_table, make_uuid
from textmill.sources.export import TABLE_SCHEMAS

UUIDS = [make_uuid(0xABC0 + i) for i in range(14)]
EDGE_CASE_IDS = [
    *(
        "",
        "meeting",
        "a",
        "a b",
        "é",
        f"{UUIDS[0]} ",
        f"{UUIDS[1]}\n",
        UUIDS[2].upper(),
    ),
    *(
        f"{{{UUIDS[3]}}}",
        f"urn:uuid:{UUIDS[4]}",
        UUIDS[5].replace("-", ""),
        f"}}{UUIDS[6]}{{",
    ),
]
FILE_EXTENSIONS = [
    ".pdf",
    ".png",
    ".jpeg",
    ".tiff",
    ".mp3",
    ".mp3",
    ".mp3",
    ".mp4",
    ".webm",
    ".txt",
]
FILE_NAMES = [
    *(
        f"{name}{FILE_EXTENSIONS[i % len(FILE_EXTENSIONS)]}"
        for i, name in enumerate(UUIDS)
    ),
    *(
        "meeting.mp3",
        "meeting.MP3",
        "a.mp3",
        "a.Mp3",
        "a b.mp3",
        "a%20b.mp3",
        "é.mp3",
        "é.mp3",
    ),
    *(
        ".mp3",
        "..mp3",
        "_take.mp3",
        ".take.mp3",
        "mp3",
        "a.",
        "a.mp3.bak",
        "a.mp3 ",
        "a.mp3\n",
    ),
    *(
        "two\nlines.mp3",
        "it's\\#1.PDF",
        "🎧.avi",
        "￮.avi",
        "a.tar.gz",
        "[x]*.mp3",
        "a..b.bmp",
    ),
    *("old/a.mp3", "takes.mp3/b", "takes.mp3/.pdf"),
]
EDGE_CASE_PATHS = [
    *(
        None,
        "",
        "/vol",
        "/vol/",
        "/vol/old",
        "/vol/..",
        "/vol/../a.mp3",
        "/vol_old/a.mp3",
    ),
    *("/vol/gone.mp3", "/vol/a.mp3/x", "file:file:/vol/a.mp3", "s3://bucket/vol/a.mp3"),
]
TEXTS = [
    *(
        None,
        "",
        " ",
        "one",
        "One",
        "two\r\n\nlines\n",
        'it\'s \\ "quoted" 100%s',
        "🎧",
        "￮",
    ),
    *("x" * 999, "x" * 1000, "é" * 1150, "x" * 9950),
]
STATUSES = ["completed"] * 3 + ["processing"] * 2 + ["error", "failed", "Completed", ""]
ERROR_MESSAGES = [
    None,
    "",
    "\nlate",
    "page 12 of 345",
    "page 7 of 8\nat line 9",
    "Busy",
    "unknown",
]
RUN_STATES = ["SUCCEEDED"] * 3 + [
    "FAILED",
    "CANCELED",
    "CLOSED",
    "RUNNING",
    "succeeded",
    "",
    None,
]
SIZES = [0, 1, 1023, 1024, 1280, 1048575, 1048576, 209715200, 209715201, 3 * 2**30]
CONTENTS = [
    CORRUPT_CONTENT,
    b"\xed\xa0\x80",
    b"\xef\xbb\xbfmark",
    *(text.encode() for text in TEXTS[1:]),
]
JSON_VALUES = [
    "a",
    "",
    " é\n",
    'say "hi"',
    7,
    -1,
    True,
    None,
    [1, "é"],
    {"rows": [None]},
    "null",
]
MALFORMED_JSON = [
    None,
    "",
    "<p>",
    "[]",
    "7",
    '{"document":',
    '{"predictions":["a"]} and more',
]

MICROSECOND = timedelta(microseconds=1)
DEADLINE = timedelta(seconds=300)
DAY = timedelta(days=1)
TIMESTAMPS = [
    *(
        NOW,
        NOW - MICROSECOND,
        NOW - DEADLINE,
        NOW - DEADLINE + MICROSECOND,
        NOW - DAY,
        NOW - DAY + MICROSECOND,
    ),
    *(
        NOW - DAY - MICROSECOND,
        NOW - DAY - DEADLINE / 2,
        NOW - 7.5 * DAY,
        NOW - 17 * DAY,
        NOW - 40 * DAY,
    ),
]
DELAYS = [
    -MICROSECOND,
    0 * MICROSECOND,
    MICROSECOND,
    DEADLINE / 3,
    DEADLINE / 2,
    DEADLINE,
    DEADLINE + MICROSECOND,
    DAY,
]


def write_export(export_dir, tables):
    """Write every export table as Parquet. Tables missing from ``tables`` are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        table = create_arrow_table(schema, tables.get(name, []))
        pq.write_table(table, f"{export_dir}/{name}.parquet", row_group_size=25)
    return str(export_dir)


def generate_edge_case_tables(seed):
    """Return randomly generated edge-case rows, keyed by table name."""
    rng = random.Random(seed)
    pick = rng.choice

    def make_document_id():
        return pick([UUIDS[0], pick(UUIDS), pick(UUIDS), pick(EDGE_CASE_IDS)])

    def make_path():
        volume_path = f"{pick(['', 'file:'])}/vol/{pick(FILE_NAMES)}"
        return volume_path if rng.random() < 0.7 else pick(EDGE_CASE_PATHS)

    def make_log(count, row_factory):
        return [(i, *row_factory()) for i in range(count)]

    def simulate_redelivery(rows):
        with_duplicates = rows + rng.choices(rows, k=len(rows) // 5)
        return rng.sample(with_duplicates, len(with_duplicates))

    def make_payload(value):
        valid_json = json.dumps(value, ensure_ascii=pick([True, False]))
        return valid_json if rng.random() < 0.8 else pick(MALFORMED_JSON)

    def make_parser_response():
        entries = [
            {"type": pick(JSON_VALUES), "content": pick(JSON_VALUES)} for _ in range(3)
        ]
        elements = rng.sample(
            [*entries, {}, {"Content": "a"}, None, "a", [1]], pick(range(7))
        )
        return make_payload(
            {"document": {"elements": pick([elements] * 6 + [None, "[1]", entries[0]])}}
        )

    def make_speech_response():
        predictions = rng.sample(JSON_VALUES, pick(range(3)))
        return make_payload(
            {"predictions": pick([predictions] * 6 + [None, "ab", {"0": "a"}])}
        )

    def make_document_row():
        metadata = (
            make_document_id(),
            pick(FILE_NAMES),
            pick([*FILE_EXTENSIONS, ".MP3"]),
            pick(TIMESTAMPS),
            make_path(),
        )
        row = (*metadata, pick(TEXTS), pick(STATUSES), pick(ERROR_MESSAGES))
        return tuple(None if rng.random() < 0.1 else value for value in row)

    def make_run_event():
        run_id, _, submitted_at = pick([*runs, ("unknown run", None, NOW)])
        return (
            run_id,
            submitted_at + pick(DELAYS),
            pick(RUN_STATES),
            pick(TEXTS),
            pick(ERROR_MESSAGES),
        )

    def make_status_change():
        return (
            make_document_id(),
            pick(TIMESTAMPS),
            pick(STATUSES),
            pick(TEXTS),
            pick(ERROR_MESSAGES),
        )

    def make_batch_result():
        transcription = {
            "result": pick(TEXTS),
            "error_message": pick([None, pick(ERROR_MESSAGES)]),
        }
        return (
            pick(TIMESTAMPS[:5]),
            make_path() or "a.mp3",
            pick([transcription] * 9 + [None]),
        )

    def make_request():
        return (
            pick(TIMESTAMPS),
            pick(["get"] * 5 + ["delete"]),
            pick([make_document_id()] * 9 + [None]),
        )

    def make_upload():
        return (
            pick(TIMESTAMPS),
            pick([*FILE_NAMES, None, "", "../a.pdf"]),
            pick(SIZES),
            pick(CONTENTS),
        )

    runs = [(make_uuid(i), make_document_id(), pick(TIMESTAMPS)) for i in range(70)]
    files = [f"file:/vol/{name}" for name in FILE_NAMES] + [
        "file:/vol_old/a.mp3",
        "file:/a.mp3",
    ]
    return {
        "uploads": simulate_redelivery(make_log(90, make_upload)),
        "volume_files": [
            (file, pick(TIMESTAMPS), pick(SIZES), pick(CONTENTS)) for file in files
        ],
        "parsed_docs": simulate_redelivery([make_document_row() for _ in range(75)]),
        "parse_runs": runs,
        "run_events": simulate_redelivery(make_log(150, make_run_event)),
        "status_changes": simulate_redelivery(make_log(110, make_status_change)),
        "parser_replies": make_log(
            50, lambda: (make_document_id(), pick(TIMESTAMPS), make_parser_response())
        ),
        "speech_replies": make_log(
            50,
            lambda: (
                make_document_id(),
                pick(TIMESTAMPS),
                make_speech_response(),
                pick([None] * 9 + ERROR_MESSAGES),
            ),
        ),
        "batch_results": make_log(170, make_batch_result),
        "doc_requests": make_log(130, make_request),
    }
