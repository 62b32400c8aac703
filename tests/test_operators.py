"""Operator edge cases, each tested on a few synthetic rows with explicit expected results."""

from datetime import date
from decimal import Decimal

from lotledger.domain import AS_OF
from lotledger.operators import (
    addresses,
    arrears,
    certificates,
    comparables,
    history,
    quality,
)
from lotledger.operators.places import lookup_commune_code, match_first_containing
from lotledger.operators.roll import current_roll, parse_roll
from lotledger.sources.tables import KEY_SCHEMA, SCHEMAS
from tests.builders import (
    timestamp_at,
    build_line_rows,
    roll_line,
    format_assessment_line,
)
from tests.support import tuples


def create_lots_df(spark, columns: str, *rows):
    """Create a DataFrame of lots in one block. Each input row starts with its lot number."""
    return spark.createDataFrame(
        [(1, 1, *row) for row in rows], f"{KEY_SCHEMA}, {columns}"
    )


def create_instalments_df(spark, *instalments):
    rows = [
        (1, row_no, due, "CLP", balance)
        for row_no, (due, balance) in enumerate(instalments, 1)
    ]
    return create_lots_df(
        spark,
        "row_no int, due_text string, currency string, balance_text string",
        *rows,
    )


def test_field_widths_are_measured_in_code_points(spark):
    lines = build_line_rows(
        roll_line(9, 782, address="ÑUÑOA 🏠 1"), roll_line()[:59], "\t "
    )
    parsed_df = parse_roll(spark.createDataFrame(lines, SCHEMAS["roll_lines"]))
    assert tuples(parsed_df, "line_id", "address", "block", "lot", "use_code") == [
        (1, "ÑUÑOA 🏠 1", 782, 9, "H"),
        (2, "PRAT 10", 0, None, None),
    ]


def test_current_roll_ignores_late_line_from_older_period(spark):
    lines = build_line_rows(
        roll_line(total=1), roll_line(total=2), roll_line(period="20242", total=3)
    )
    roll_df = current_roll(spark.createDataFrame(lines, SCHEMAS["roll_lines"]))
    assert tuples(roll_df, "assessed_total") == [(2,)]


def test_duplicate_keys_are_sorted_lexicographically(spark):
    keys = ["9-1-1", "10-1-1", "2-1-1", "9-1-1", "10-1-1"]
    df = spark.createDataFrame(list(enumerate(keys)), "id int, key string")
    assert tuples(quality.key_audit(df, "key")) == [(5, 3)]
    duplicates_df = quality.number_duplicate_rows(df, "key", "id")
    assert tuples(duplicates_df, "sort_no", "id") == [(1, 1), (2, 4), (3, 0), (4, 3)]


def test_first_substring_match_takes_precedence_over_exact_match(spark):
    options_df = spark.createDataFrame(
        [(2, "PEÑÓN"), (1, "PEÑÓN (SUR)")], "ord int, label string"
    )
    queries_df = spark.createDataFrame(
        [("penon",), ("n (s",), ("p%n",), (" ",)], "typed string"
    )
    matches = dict(
        tuples(match_first_containing(queries_df, "typed", options_df, "label"))
    )
    assert matches == {
        "penon": "PEÑÓN (SUR)",
        "n (s": "PEÑÓN (SUR)",
        "p%n": None,
        " ": None,
    }


def test_commune_lookup_matches_exactly_without_duplicating_rows(spark):
    communes = [(2, "R", "VALLE", 8, None), (1, "R", "VALLE", 7, None)]
    names_df = spark.createDataFrame([("VALLE",), ("Valle",)], "commune_name string")
    result_df = lookup_commune_code(
        names_df, spark.createDataFrame(communes, SCHEMAS["communes"])
    )
    assert tuples(result_df) == [("VALLE", 7, "7"), ("Valle", None, "Desconocido")]


def test_street_matching_allows_two_edits_at_any_position(spark):
    edit_distances = {
        "LERCE": 1,
        "XXALERCE": 2,
        "ALEREC": 2,
        "BLERCA": 2,
        "AL🏠RC": 2,
        "LAEREC": None,
    }
    requests = [
        (n, timestamp_at(), "r", "c", street, "5 dp 2")
        for n, street in enumerate(edit_distances)
    ]
    suggestions_df = addresses.suggest_properties(
        spark.createDataFrame(requests, SCHEMAS["report_requests"]),
        spark.createDataFrame([(1, "R", "C", 1, None)], SCHEMAS["communes"]),
        create_lots_df(
            spark, "address string", (1, "Alerce 5 DP 2"), (2, "ALERCE 15 DP 2")
        ),
    )
    expected = [
        (n, distance, int(distance is not None))
        for n, distance in enumerate(edit_distances.values())
    ]
    assert tuples(suggestions_df, "request_id", "n_edits", "n_candidates") == expected


def test_due_today_is_overdue_and_only_literal_zero_is_settled(spark):
    instalments_df = create_instalments_df(
        spark,
        ("30-06-2025", "0,00"),
        ("01-07-2025", "-500"),
        ("29-06-2025", "EN CONVENIO"),
        ("29-06-2025", "0"),
        ("31-02-2025", "5"),
    )
    assert tuples(
        arrears.classify_instalments(instalments_df, AS_OF),
        "row_no",
        "status",
        "balance",
    ) == [
        (1, "overdue", Decimal(0)),
        (2, "upcoming", Decimal(-500)),
        (3, "overdue", None),
    ]


def test_unpaid_streak_is_broken_only_by_paid_due_date(spark):
    balances = {2018: "5", 2020: "5", 2021: "0", 2022: "5", 2023: "5", 2024: "0"}
    instalments_df = create_instalments_df(
        spark, *[(f"30-04-{year}", text) for year, text in balances.items()]
    )
    (streaks,) = tuples(arrears.unpaid_streaks(instalments_df, AS_OF))
    assert streaks[3:] == (2, 2, date(2022, 4, 30), date(2023, 4, 30), 0)


def test_extracts_only_first_well_formed_statement(spark):
    expected_amounts = {
        format_assessment_line(amount="120.500.000"): 120_500_000,
        "AVALUO TOTAL al segundo semestre de 2023:$1.234,56": 123_456,
        f"{format_assessment_line(amount='1')} {format_assessment_line(amount='2')}": 1,
        f"{format_assessment_line(amount='.')} {format_assessment_line(amount='2')}": None,
        format_assessment_line().replace(":$", ": $"): None,
        format_assessment_line().lower(): None,
    }
    texts_df = spark.createDataFrame(
        [(text, text) for text in expected_amounts], "id string, text string"
    )
    assert (
        dict(tuples(certificates.extract_assessments(texts_df), "id", "amount"))
        == expected_amounts
    )


def test_history_series_is_sorted_and_keeps_duplicates(spark):
    points = [(1, "ok", 2024, 2, 9), (1, "ok", 2023, 1, 10), (1, "ok", 2024, 2, 9)]
    assessments_df = create_lots_df(
        spark, "status string, tax_year int, semester int, amount bigint", *points
    )
    assert tuples(
        history.series_json(history.history_series(assessments_df)), "series_json"
    ) == [('{"labels":["2023 - 1","2024 - 2","2024 - 2"],"values":[10,9,9]}',)]


def test_nearest_peers_break_ties_by_lowest_lot(spark):
    totals = {1: 110, 2: 90, 3: 90, 4: 100, 5: 90, 6: 110, 7: 100, 8: 90}
    rows = [(lot, "H", total) for lot, total in totals.items()]
    block_df = create_lots_df(spark, "use_code string, assessed_total bigint", *rows)
    peers_df = comparables.nearest_in_value(block_df, n_peers=3).filter("lot = 4")
    assert tuples(peers_df, "peer_rank", "peer_lot") == [(1, 7), (2, 1), (3, 2)]


def test_street_neighbour_range_is_inclusive(spark):
    rows = [
        (1, "PRAT 1", 10),
        (2, "prat  101 DP 1", 20),
        (3, "PRAT 102", 40),
        (4, "PRAT S/N", 80),
    ]
    block_df = create_lots_df(spark, "address string, assessed_total bigint", *rows)
    stats_df = comparables.street_neighbour_stats(block_df, reach=100)
    assert tuples(stats_df, "lot", "neighbour_mean") == [(1, 20), (2, 25), (3, 20)]
