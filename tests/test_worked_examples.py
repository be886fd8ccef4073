"""Tests for catalog queries using small synthetic datasets and hand-computed expected results."""

import hashlib
from collections import Counter
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from gridtally.queries.catalog import catalog
from tests.support import (
    make_envelope,
    fact,
    make_feed_row,
    make_landed_file,
    record,
    write_dataset,
)

LOAD_TIMESTAMPS = [datetime(2024, 2, day, 16, 25) for day in range(1, 8)]
JANUARY, FEBRUARY, MARCH = (date(2024, month, 1) for month in (1, 2, 3))


def day(day_number):
    """Return the date for a day number, where day 1 is 2024-01-01."""
    return JANUARY + timedelta(days=day_number - 1)


def daily(amounts_by_day, **overrides):
    return [
        fact(day(day_number), amount=amount, **overrides)
        for day_number, amount in amounts_by_day.items()
    ]


def raw(file_name, json_data="{}", loaded_at=LOAD_TIMESTAMPS[0]):
    return {"file_name": file_name, "json_data": json_data, "loaded_at": loaded_at}


@pytest.fixture
def answer(spark, tmp_path):
    """Return a function that runs a query on the given facts and files and collects the selected columns."""

    def run_query(query_name, columns, facts=(), files=None, **tables):
        staged_files = [
            make_landed_file(file_name, content)
            for file_name, content in (files or {}).items()
        ]
        dataset_dir = write_dataset(
            tmp_path, {"generation_facts": facts, "landed_files": staged_files} | tables
        )
        rows = (
            catalog()[query_name]
            .run(spark, str(dataset_dir))
            .select(columns.split())
            .collect()
        )
        return [
            tuple(
                round(value, 9) if isinstance(value, float) else value for value in row
            )
            for row in rows
        ]

    return run_query


def assert_rows_equal(actual, *expected):
    assert Counter(actual) == Counter(expected)


def test_ny_monthly_generation(answer):
    files = {
        "CA_0.json": make_envelope(
            record(value="1.5"),
            record(value="2.5", timezone="Central"),
            record(respondent="ny"),
        ),
        "array.json": f"[{make_envelope(record(fueltype='SUN', value=9), record('2023-12-31'), record(value='n/a'))}]",
        "cut.json": make_envelope(record()) + "\n{",
    }
    actual = answer(
        "ny_monthly_generation", "month fuel_type_code amount_generated", files=files
    )
    assert actual == [
        (date(2023, 12, 1), "NG", 100),
        (JANUARY, "SUN", 9),
        (JANUARY, "NG", 5),
    ]


def test_filter_facet(answer):
    feed = [
        make_feed_row(respondent=code, period="bad")
        for code in ("NY", "NY", "ny", "NY ", None)
    ]
    assert_rows_equal(
        answer("filter_facet", "respondent period", feed_records=feed),
        ("NY", "bad"),
        ("NY", "bad"),
    )


def test_file_lineage(answer):
    files = {
        "a": make_envelope(record(), record(), record(value="n/a")),
        "b": make_envelope(record(), record(None)),
        "c": "{",
    }
    actual = answer("file_lineage", "period file_name facts", files=files)
    assert_rows_equal(actual, (day(31), "a", 2), (day(31), "b", 1), (None, "b", 1))


def test_file_load_status(answer):
    staged_files = [
        make_landed_file(name, "", LOAD_TIMESTAMPS[1])
        for name in ("same", "changed", "reloaded", "new")
    ]
    documents = [raw("same", loaded_at=LOAD_TIMESTAMPS[1]), raw("changed"), raw("gone")]
    documents += [raw("reloaded"), raw("reloaded", "1", LOAD_TIMESTAMPS[2])]
    assert_rows_equal(
        answer(
            "file_load_status",
            "file_name status documents",
            landed_files=staged_files,
            raw_documents=documents,
        ),
        ("same", "loaded", 1),
        ("changed", "rewritten", 1),
        ("reloaded", "loaded", 2),
        ("gone", "left_stage", 1),
        ("new", "not_loaded", 0),
    )


def test_page_completeness_audit(answer):
    files = {
        "whole_0.json": make_envelope(record(), record()),
        "gappy_0.json": make_envelope(record(), total=15_000),
        "gappy_1.json": "{",
        "gappy_2.json": "",
        "gappy_4.json": make_envelope(record(), total="15001"),
        "vague_0.json": make_envelope(total="many"),
        "notes.json": make_envelope(record()),
    }
    columns = "run_name files malformed_files total expected_pages missing_pages records complete"
    assert_rows_equal(
        answer("page_completeness_audit", columns, files=files),
        ("whole", 1, 0, 2, 1, 0, 2, True),
        ("gappy", 4, 1, 15_001, 4, 2, 2, False),
        ("vague", 1, 0, None, 1, 0, 0, False),
    )


def test_find_page_overlaps(answer):
    files = {
        "a_0.json": make_envelope(
            record(),
            record(),
            record(fueltype="SUN"),
            record(fueltype="SUN"),
            record(None),
        ),
        "a_10.json": make_envelope(record(value="other"), record(None)),
        "b_1.json": make_envelope(record(fueltype="SUN")),
    }
    assert answer(
        "page_overlaps",
        "run_name fueltype first_page last_page occurrences",
        files=files,
    ) == [("a", "NG", 0, 10, 3)]


def test_find_duplicate_files(answer):
    files = {
        "b": make_envelope({"value": 7}, {"period": "x"}),
        "C": make_envelope({"period": "x", "value": None, "unknown": 1})
        + "\n"
        + make_envelope({"value": "7"}),
        "one more": make_envelope({"value": 7}, {"value": 7}, {"period": "x"}),
        "empty": make_envelope(),
        "empty too": make_envelope(),
    }
    actual = answer(
        "repeated_deliveries", "file_name first_file copies records", files=files
    )
    assert_rows_equal(actual, ("b", "C", 2, 2), ("C", "C", 2, 2))


def test_validate_stage(answer):
    records = [
        record("2023-02-29", value="x"),
        record(value=""),
        record(value=""),
        record(None, value=None),
        {},
    ]
    files = {"a": make_envelope(*records), "twice": '{"a":1,"a":1}', "blank": ""}
    assert_rows_equal(
        answer("validate_stage", "file_name reason bad_text occurrences", files=files),
        ("a", "bad_period", "2023-02-29", 1),
        ("a", "bad_value", "", 2),
        ("twice", "malformed_file", None, 1),
    )


def test_schema_drift_profile(answer):
    documents = [
        raw("a", make_envelope({"value": 1}, {"value": 2.5}, "no object")),
        raw(
            "b",
            make_envelope({"value": 3, "Value": {"nested": 1}}, {"value": None}),
            LOAD_TIMESTAMPS[2],
        ),
    ]
    columns = "json_key json_type records files first_loaded_at last_loaded_at mapped"
    assert_rows_equal(
        answer("schema_drift_profile", columns, raw_documents=documents),
        ("value", "number", 3, 2, LOAD_TIMESTAMPS[0], LOAD_TIMESTAMPS[2], True),
        ("value", "null", 1, 1, LOAD_TIMESTAMPS[2], LOAD_TIMESTAMPS[2], True),
        ("Value", "object", 1, 1, LOAD_TIMESTAMPS[2], LOAD_TIMESTAMPS[2], False),
    )


def test_source_fact_reconciliation(answer):
    feed = [
        make_feed_row(period=str(day(day_number)), value=value)
        for day_number, value in enumerate(["4.5", None, "7", "8"], 2)
    ]
    facts = (
        daily({1: 1, 2: 9, 3: None, 4: None, 6: 1})
        + daily({2: 5}, loaded_at=LOAD_TIMESTAMPS[1])
        + daily({3: 2}, fuel=None)
    )
    assert_rows_equal(
        answer(
            "source_fact_reconciliation",
            "period source_amount fact_amount status",
            facts,
            feed_records=feed,
        ),
        (day(3), None, 2, "missing_in_source"),
        (day(4), 7, None, "amount_differs"),
        (day(5), 8, None, "missing_in_facts"),
    )


def test_compute_arrival_lag(answer):
    facts = (
        daily({31: 1}) * 3
        + daily({30: 1})
        + daily({30: 1, 29: 1}, loaded_at=LOAD_TIMESTAMPS[3])
        + [fact(respondent=None)]
    )
    columns = "month days on_time_days mean_lag max_lag reloaded_days"
    assert answer("arrival_lag", columns, facts) == [(JANUARY, 3, 1, 3.0, 6, 1)]


def test_sample_spot_check_days(answer):
    days = [day(day_number) for day_number in range(1, 7)]
    sampled_days = sorted(
        days, key=lambda period: hashlib.sha256(f"NY|{period}".encode()).hexdigest()
    )[:3]
    actual = answer(
        "spot_check_sample",
        "period fact_rows weight",
        [*map(fact, days * 2), fact(FEBRUARY), fact(None)],
    )
    assert_rows_equal(
        actual, (FEBRUARY, 1, 1.0), *[(period, 2, 2.0) for period in sampled_days]
    )


def test_revision_history(answer):
    amounts_by_load = [[5], [5, 3], [None], [None], [5, None], [6]]
    facts = [
        fact(amount=amount, loaded_at=loaded_at)
        for loaded_at, amounts in zip(LOAD_TIMESTAMPS, amounts_by_load)
        for amount in amounts
    ]
    actual = answer(
        "revision_history", "revision loaded_at old_amount new_amount", facts
    )
    assert_rows_equal(
        actual,
        (1, LOAD_TIMESTAMPS[2], 5, None),
        (2, LOAD_TIMESTAMPS[4], None, 5),
        (3, LOAD_TIMESTAMPS[5], 5, 6),
    )


def test_label_history(answer):
    names_by_load = [["gas", "Gas"], ["Gas"], ["Gas", "gas", "gas"], [None], ["Gas"]]
    facts = [
        fact(respondent=None, fuel_type_name=name, loaded_at=loaded_at)
        for loaded_at, names in zip(LOAD_TIMESTAMPS, names_by_load)
        for name in names
    ]
    assert_rows_equal(
        answer("label_history", "kind version name valid_from valid_to", facts),
        ("fuel", 1, "Gas", LOAD_TIMESTAMPS[0], LOAD_TIMESTAMPS[2]),
        ("fuel", 2, "gas", LOAD_TIMESTAMPS[2], LOAD_TIMESTAMPS[4]),
        ("fuel", 3, "Gas", LOAD_TIMESTAMPS[4], None),
    )


def test_rollup_restatement(answer):
    month_close = datetime(2024, 2, 2)
    on_time_facts = [
        fact(fuel=fuel, amount=1, loaded_at=month_close - timedelta(microseconds=1))
        for fuel in ("NG", "WAT")
    ]
    late_facts = [
        fact(fuel=fuel, amount=10, loaded_at=month_close) for fuel in ("NG", "SUN")
    ]
    actual = answer(
        "rollup_restatement",
        "fuel_type_code late_rows amount_at_close amount_now",
        on_time_facts + late_facts,
    )
    assert_rows_equal(actual, ("NG", 1, 1, 11), ("SUN", 1, None, 10))


def test_rollup_overcount(answer):
    facts = [
        *daily({1: 1000}) * 2,
        *daily({1: 1}, loaded_at=LOAD_TIMESTAMPS[1]),
        *daily({1: 20, 2: 300}, timezone="Central"),
        *daily({2: 4000}, timezone=None),
    ]
    assert answer(
        "rollup_overcount", "fact_rows published without_repeats one_zone", facts
    ) == [(6, 6321, 4321, 301)]


def test_find_timezone_discrepancies(answer):
    facts = daily({1: 100, 2: 100, 3: 5, 4: 9}) + daily(
        {1: 75, 2: 74, 3: -5}, timezone="Central"
    )
    actual = answer(
        "zone_disagreements", "period low_zone low_amount high_amount", facts
    )
    assert_rows_equal(actual, (day(2), "Central", 74, 100), (day(3), "Central", -5, 5))


def test_find_mixed_units(answer):
    facts = (
        daily({1: 1, 2: 1, 32: 1})
        + daily({3: 1, 61: 1}, units="kilowatthours") * 5
        + daily({4: 1}, units=None)
    )
    actual = answer(
        "mixed_units", "month distinct_units main_units other_readings", facts
    )
    assert actual == [(JANUARY, 3, "megawatthours", 2)]


def test_fact_column_profile(answer):
    facts = [
        fact(day(31), *values)
        for values in [("ng", 9), ("NG ", 10), ("", -2), ("ng", 9), (None, 9)]
    ]
    columns = "column_name total_rows null_rows distinct_values min_value max_value untidy_rows"
    stats_by_column = {
        row[0]: row[1:] for row in answer("fact_column_profile", columns, facts)
    }
    assert len(stats_by_column) == 9
    assert stats_by_column["fuel_type_code"] == (5, 1, 3, "", "ng", 2)
    assert stats_by_column["amount_generated"] == (5, 0, 3, "-2", "10", 0)
    assert stats_by_column["period"] == (5, 0, 1, "2024-01-31", "2024-01-31", 0)


def test_corrected_monthly_rollup(answer):
    facts = [
        *daily({1: 10}) * 2,
        *daily({1: 999}, timezone="Central"),
        *daily(
            {2: 1500},
            timezone="Pacific",
            units="KilowattHours",
            fuel_type_name="Renamed",
        ),
        *daily({2: 999}, timezone=None),
        *daily({3: 999}, units="therms"),
    ]
    assert answer("corrected_monthly_rollup", "days megawatthours", facts) == [
        (2, Decimal("11.5"))
    ]


def test_top_respondents_per_fuel(answer):
    amounts = {"a": 5, "B": 5, "C": 3, "D": 0, "E": -1, "F": -1, None: 99}
    facts = [
        fact(respondent=code, amount=amount) for code, amount in amounts.items()
    ] + [fact(day(1), "NG-2", 4, "C")]
    actual = answer("top_respondents_per_fuel", "place respondent_code amount", facts)
    assert_rows_equal(
        actual, (1, "C", 7), (2, "B", 5), (3, "a", 5), (4, "D", 0), (5, "E", -1)
    )


def test_monthly_change(answer):
    amounts = {
        date(2023, 1, 1): -20,
        date(2023, 3, 1): 0,
        date(2023, 12, 1): 4,
        JANUARY: 10,
        MARCH: 7,
    }
    facts = [fact(month, amount=amount) for month, amount in amounts.items()]
    assert_rows_equal(
        answer(
            "monthly_change",
            "amount month_change year_change year_growth year_to_date",
            facts,
        ),
        (-20, None, None, None, -20),
        (0, None, None, None, -20),
        (4, None, None, None, -16),
        (10, 6, 30, 1.5, 10),
        (7, None, 7, None, 17),
    )


def test_calendar_subtotals(answer):
    facts = [
        fact(JANUARY, amount=1),
        fact(MARCH, amount=2, respondent=None),
        fact(day(92), amount=None),
        fact(None),
    ]
    columns = "all_respondents all_fuels time_level time_start respondent_code fact_rows amount_generated"
    actual = answer("calendar_subtotals", columns, facts)
    assert len(actual) == 34
    assert {
        (False, True, "all", None, None, 1, 2),
        (False, False, "year", JANUARY, "NY", 2, 1),
    } < set(actual)
    assert_rows_equal(
        [
            (row[2], row[3], *row[5:])
            for row in actual
            if row[0] and row[1] and row[2] != "month"
        ],
        ("quarter", JANUARY, 2, 3),
        ("quarter", day(92), 1, None),
        ("year", JANUARY, 3, 3),
        ("all", None, 3, 3),
    )


def test_daily_fuel_pivot(answer):
    amounts = {"NG": 1, "NG-2": 2, "SUN": 5, "WND": -4, "ng": 8, None: 4}
    facts = [fact(day(1), fuel, amount) for fuel, amount in amounts.items()] + daily(
        {2: -3}, fuel="BAT"
    )
    assert_rows_equal(
        answer(
            "daily_fuel_pivot",
            "gas solar wind coal battery other_fuels total renewable_share",
            facts,
        ),
        (3, 5, -4, None, None, 12, 16, 0.25),
        (None, None, None, None, -3, None, -3, None),
    )


def test_rolling_daily_stats(answer):
    facts = daily({1: 90, 7: 10, 8: 20, 9: None, 29: 30})
    assert_rows_equal(
        answer(
            "rolling_daily_stats", "amount days_7 mean_7 days_28 mean_28 max_28", facts
        ),
        (90, 1, 90, 1, 90, 90),
        (10, 2, 50, 2, 50, 90),
        (20, 2, 15, 3, 40, 90),
        (30, 1, 30, 3, 20, 30),
    )


def test_yearly_output_profile(answer):
    facts = daily({0: 25, 1: 10, 2: 20, 4: 70, 5: 70})
    actual = answer(
        "yearly_output_profile", "year days peak peak_day p10 p50 p90 max_ramp", facts
    )
    assert_rows_equal(
        actual,
        (2023, 1, 25, day(0), 25, 25, 25, None),
        (2024, 4, 70, day(4), 10, 20, 70, 15),
    )


def test_flat_output_spells(answer):
    amounts = [0] * 5 + [7] * 4 + [None] + [7] * 6 + [8]
    actual = answer(
        "flat_output_spells",
        "first_day last_day days amount kind",
        daily(dict(enumerate(amounts, -1))),
    )
    assert_rows_equal(
        actual, (day(-1), day(3), 5, 0, "zero_output"), (day(9), day(14), 6, 7, "stuck")
    )


def test_interpolate_short_gaps(answer):
    actual = answer(
        "fill_short_gaps",
        "period gap_days estimate",
        daily({1: 1, 3: 0, 11: 80, 20: 5}),
    )
    assert_rows_equal(
        actual,
        (day(2), 1, 0.5),
        *[(day(3 + offset), 7, 10 * offset) for offset in range(1, 8)],
    )


def test_smoothed_levels(answer):
    facts = daily({0: 100, 40: 999, 41: None, 42: 20}) + daily(
        {40: 200}, loaded_at=LOAD_TIMESTAMPS[1]
    )
    actual = answer("smoothed_levels", "amount level surprise", facts)
    assert_rows_equal(actual, (100, 100, None), (200, 120, 100), (20, 100, -100))
