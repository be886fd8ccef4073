"""A small edge-case dataset for tests. All data, including the malformed JSON, is synthetic."""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta

from tests.support import (
    make_api_response,
    make_envelope,
    fact,
    make_landed_file,
    record,
    run,
)

EDGE_CASE_PERIODS = [
    "2024-12-31",
    "2024-12-31",
    "2025-01-01",
    "2024-02-29",
    "1500-03-01",
    None,
]
BAD_PERIODS = [
    "2023-02-29",
    "2024-12",
    "2024-1-05",
    " 2024-12-31",
    "2024-12-31\n",
    "0000-01-01",
    "٢٠٢٤-١٢-٣١",
    "",
]
VALUES = [
    "7",
    7,
    "+7",
    "-0",
    "007",
    12.5,
    "12.5",
    "-12.5",
    "0.4999",
    "9" * 30,
    "3000000000",
    None,
]
BAD_VALUES = [
    "",
    "1e3",
    "1,000",
    " 7",
    "7\n",
    "7.",
    ".5",
    "9" * 31,
    "NaN",
    "７",
    True,
    [1],
    {"a": 1},
]
RESPONDENTS = ["NY", "NY", "ny", "NY ", "CA", "", "É", "É", "\U0001f50c", "￮", None]
FUELS = ["NG", "NG-1", "NG-1-2", "ng", "WAT", "SUN", "BAT", "OTH", "-X", "", None]
ZONES = ["Eastern", "Eastern", "Central", "Alaska", "eastern", "", None]
UNITS = [
    "megawatthours",
    "megawatthours",
    "kilowatthours",
    "MegaWattHours",
    "Kilowatthours",
    "joules",
    None,
]

MALFORMED_JSON = [
    "<html>Busy</html>",
    make_envelope(record())[:-20],
    make_envelope(record()) + " trailing",
    make_envelope(record()) + "]",
    make_envelope(record()) + "," + make_envelope(record()),
    make_envelope(record()) + make_envelope(record()),
    '{"response": {"total": 1, "data": [{"value": 1, "value": 2}]}}',
]
JSON_WITHOUT_RECORDS = [
    "null",
    "7",
    '"text"',
    "{}",
    '{"response": null}',
    '{"response": [{"total": 1, "data": [{}]}]}',
    '{"response": {"total": -1, "data": null}}',
    '{"response": {"total": "1.5", "data": {"period": "2024-12-31"}}}',
    '{"response": {"total": "1234567890123456789", "data": "[{}]"}}',
    '{"Response": {"total": 1, "data": [{}]}, "unread": "x"}',
]


def generate_edge_case_tables() -> dict[str, list[dict]]:
    rng = random.Random(7)
    runs, responses = _generate_runs_and_responses(rng)
    files = _files(rng)
    return {
        "extract_runs": runs,
        "api_responses": responses,
        "feed_records": _generate_feed_records(rng),
        "landed_files": files,
        "raw_documents": _generate_raw_documents(rng, files),
        "generation_facts": _generate_facts(rng),
    }


def _generate_record(rng: random.Random, bad_share: float = 0.15):
    row = record(
        period=rng.choice(
            BAD_PERIODS if rng.random() < bad_share else EDGE_CASE_PERIODS
        ),
        value=rng.choice(BAD_VALUES if rng.random() < bad_share else VALUES),
        fueltype=rng.choice(FUELS[:3] + [None]),
        respondent=rng.choice(RESPONDENTS),
        timezone=rng.choice(ZONES[:3] + [None]),
    )
    if rng.random() < 0.2:
        row[rng.choice(["quality", "Value", "note", "a.b"])] = rng.choice(
            ["estimated", 1.5, None, [], False]
        )
    if rng.random() < 0.1:
        del row[rng.choice(list(row))]
    return row


def _generate_envelope(rng: random.Random, bad_share: float = 0.15, **options) -> str:
    records = [_generate_record(rng, bad_share) for _ in range(rng.randrange(12))]
    if rng.random() < 0.3:
        records.insert(
            len(records) // 2,
            rng.choice([None, 5, "", "text", [record()], record(fueltype=2.5)]),
        )
    return make_envelope(*records, ensure_ascii=rng.random() < 0.5, **options)


def _generate_runs_and_responses(rng: random.Random) -> tuple[list[dict], list[dict]]:
    runs, responses = [], []
    # The runs start in an hour that daylight saving skips in much of North America.
    for run_id in range(60):
        started_at = datetime(2025, 3, 9, 2, 0) + timedelta(minutes=20 * run_id)
        date_range = (
            {"start_day": date(2024, 1, 1), "end_day": date(2024, 6, 1)}
            if run_id % 4 == 0
            else {}
        )
        runs.append(
            run(
                run_id,
                rng.choice(["NY", "a b+c", "É", "x_1", "50%"]),
                started_at,
                **date_range,
            )
        )
        for offset in (-5000, 0, 2500, 5000, 10000, 15000):
            for attempt in range(7):
                status = rng.choice(
                    [200] * 9 + [500, 503] * 3 + [204, 302, 404, 429, None]
                )
                total = rng.choice([0, "5000", 5001, "12001", 12001, "15001", "9" * 18])
                valid_body = _generate_envelope(
                    rng, total=total, indent=rng.choice([None, 1])
                )
                body = rng.choice(
                    [valid_body] * 150
                    + MALFORMED_JSON
                    + JSON_WITHOUT_RECORDS
                    + ["", None, f"[{valid_body}]"]
                )
                received_at = started_at + timedelta(
                    seconds=rng.choice([0, 300, 301, 602, 900, 900 + run_id % 2])
                )
                response = make_api_response(
                    run_id,
                    offset,
                    attempt,
                    status,
                    body,
                    received_at=received_at,
                    elapsed_ms=status,
                )
                responses += [response] * rng.choice([0] + [1] * 12 + [2] * 2)
    rng.shuffle(responses)
    return runs[1:] + [run(100)], responses


def _files(rng: random.Random) -> list[dict]:
    first = record(value="7")
    second = record(fueltype="WAT", timezone=None)
    same_as_first = record(value=7, quality="metered")
    same_as_second = {key: value for key, value in second.items() if value is not None}
    contents = {
        "_underscore_0.json": make_envelope(first, second, first),
        ".dot_0.json": make_envelope(same_as_second, same_as_first)
        + "\r\n\r\n"
        + make_envelope(first)
        + "\n",
        "a b+c (1) 100%20 #?[*]{x}.json": f"[{make_envelope(first)}, {make_envelope(second, first)}, null, 3, []]",
        "16:10:00_0.json": make_envelope(first, second, second),
        "é\U0001f50c.json.gz": make_envelope(None, 5),
        "all null.json": make_envelope({}, {"other": 1}),
        "_0.json": "[]",
        "blank_0.json": " \t\r\n\n",
        "paged_0.json": make_envelope(first, first, total=15001),
        "paged_00.json": MALFORMED_JSON[0],
        "paged_1.json": "",
        "paged_2.json": MALFORMED_JSON[1],
        "paged_7.json": make_envelope(same_as_first, total="10"),
        "one bad line_0.json": make_envelope(first) + "\n{\n" + make_envelope(second),
        "indented_0.json": make_envelope(first, indent=2),
        "indented array_0.json": json.dumps(
            [json.loads(make_envelope(first))] * 2, indent=2
        ),
    }
    contents |= {
        f"odd{index}_0.json": text
        for index, text in enumerate(MALFORMED_JSON + JSON_WITHOUT_RECORDS)
    }
    contents |= {
        f"run{index // 3}_{index % 3}.json": _generate_envelope(rng)
        for index in range(45)
    }
    timestamps = [
        datetime(1999, 1, 1),
        datetime(2025, 2, 28, 23, 59, 59, 999999),
        datetime(2025, 3, 1),
    ]
    return [
        make_landed_file(name, text, rng.choice(timestamps))
        for name, text in contents.items()
    ]


def _generate_raw_documents(rng: random.Random, files: list[dict]) -> list[dict]:
    payloads_by_load_time = {
        datetime(2025, 1, 1, 16, 25): [_generate_envelope(rng) for _ in range(12)],
        datetime(2025, 1, 18, 23, 59, 59): [
            _generate_envelope(rng, bad_share=0) for _ in range(8)
        ]
        * 2,
        datetime(2025, 1, 19): JSON_WITHOUT_RECORDS
        + MALFORMED_JSON
        + [f"[{make_envelope(record())}]", ""],
        datetime(2025, 1, 21): [_generate_envelope(rng) for _ in range(12)],
    }
    file_names = [file["file_name"] for file in files[-6:]] + ["gone.json"]
    return [
        {
            "file_name": rng.choice(file_names),
            "json_data": payload,
            "loaded_at": loaded_at,
        }
        for loaded_at, payloads in payloads_by_load_time.items()
        for payload in payloads
    ]


def _generate_feed_records(rng: random.Random) -> list[dict]:
    records = [_generate_record(rng) for _ in range(400)]
    return [
        {
            key.replace("-", "_"): value
            for key, value in row.items()
            if isinstance(value, str)
        }
        for row in records
    ]


def _generate_facts(rng: random.Random) -> list[dict]:
    load_times = [
        datetime(2024, 3, 1, 23, 59, 59),
        datetime(2024, 3, 2),
        datetime(2025, 1, 1, 16, 25),
        datetime(2025, 2, 1),
    ]
    days = [
        date(2023, 12, 31),
        date(2024, 2, 29),
        date(2024, 12, 24),
        date(2024, 12, 31),
        date(2025, 1, 1),
        None,
    ]
    rows = [
        fact(
            rng.choice(days),
            rng.choice(FUELS),
            rng.choice([0, 7, 7, 13, -13, 3_000_000_000, 10**29 + 1, None]),
            rng.choice(RESPONDENTS),
            rng.choice(ZONES),
            units=rng.choice(UNITS),
            loaded_at=rng.choice(load_times),
            respondent_name=rng.choice(["Region", "Region", " Region", "", None]),
        )
        for _ in range(1500)
    ]
    rows = [
        row
        for row in rows
        if (row["respondent_code"], row["period"]) != ("CA", date(2024, 12, 31))
    ]
    revised_rows = [
        row
        | {
            "amount_generated": rng.choice([7, 8, None]),
            "loaded_at": rng.choice(load_times),
        }
        for row in rows[:300] * 2
    ]

    daily_rows = []
    for respondent in ("LONG", None):
        for fuel in ("NG", "NG-2", "WAT", "NUC", "BAT", "", None):
            day, amount = date(2024, 9, 20), 100
            while day < date(2025, 1, 8):
                if fuel != "NUC" and rng.random() < 0.3:
                    amount = rng.choice(
                        [0, rng.randrange(-20, 200), rng.randrange(90, 110)]
                    )
                spike_factor = (
                    rng.choice([1] * 60 + [40, 10**4]) if fuel != "NUC" else 1
                )
                daily_rows.append(
                    fact(day, fuel, amount * spike_factor, respondent, "Pacific")
                )
                day += timedelta(days=rng.choice([1] * 60 + [2, 8, 9]))
    return rows + revised_rows + daily_rows + daily_rows[:50]
