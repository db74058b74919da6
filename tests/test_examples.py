"""Small hand-built examples with known answers, including odd rows."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tableworks.functions.expressions import alpha_or_number, parse_number
from tableworks.operators.merge import assign_ids, insert_if_absent
from tableworks.operators.relational import ancestors, not_in, ordered_concat
from tableworks.plans import funds, lending, telemetry
from tableworks.plans.lending_model import BORROWERS, LOAN_OFFERS, LOAN_TXNS, USER_LOANS

D = dt.date
T = dt.datetime


def test_worked_balance_example(spark):
    # Six approved loans, each borrowed in full and repaid once; as of 2025-01-08.
    loans = [
        (201, 1, T(2023, 1, 20), 12, "55250.00", "4604.17"),
        (202, 2, T(2023, 2, 15), 18, "83475.00", "6956.25"),
        (203, 3, T(2023, 3, 10), 24, "112400.00", "9366.67"),
        (204, 4, T(2023, 4, 17), 6, "26250.00", "2187.50"),
        (205, 5, T(2023, 5, 22), 15, "66000.00", "5500.00"),
        (206, 6, T(2023, 6, 30), 20, "99000.00", "8250.00"),
    ]
    day = D(2025, 1, 8)
    user_loans = spark.createDataFrame(
        [(l, u, "Approved", a, a, day) for l, u, a, _, _, _ in loans], USER_LOANS.schema
    )
    offers = spark.createDataFrame(
        [(l, 1, t, 10.0, Decimal(total), "Active", day) for l, _, _, t, total, _ in loans], LOAN_OFFERS.schema
    )
    txns = spark.createDataFrame(
        [(l * 10, u, l, Decimal(total), "Borrow", T(2023, 1, 1), day) for l, u, _, _, total, _ in loans]
        + [(l * 10 + 1, u, l, Decimal(rep), "Repay", T(2025, 1, 8), day) for l, u, _, _, _, rep in loans],
        LOAN_TXNS.schema,
    )
    bal = lending.loan_balances(user_loans, offers, lending.ledger_totals(txns), day)
    got = {r.loan_id: (r.due_date, r.remaining_balance, r.days_past_due) for r in bal.collect()}
    assert got == {
        201: (D(2024, 1, 15), Decimal("50645.83"), 359),
        202: (D(2024, 8, 8), Decimal("76518.75"), 153),
        203: (D(2025, 2, 27), Decimal("103033.33"), 0),
        204: (D(2023, 10, 14), Decimal("24062.50"), 452),
        205: (D(2024, 8, 14), Decimal("60500.00"), 147),
        206: (D(2025, 2, 19), Decimal("90750.00"), 0),
    }
    assert sorted(r.loan_id for r in lending.defaulters(bal).collect()) == [201, 202, 204, 205]


def test_repaid_overpaid_and_missing_approval(spark):
    day = D(2025, 3, 31)
    # Loan 1 repaid exactly, loan 2 overpaid, loan 3 has no approval date, loan 4 no offer.
    user_loans = spark.createDataFrame(
        [
            (1, 1, "Active", None, T(2024, 1, 1), day),
            (2, 1, "Active", None, T(2024, 1, 1), day),
            (3, 2, "Approved", None, None, day),
            (4, 2, "Approved", None, T(2024, 1, 1), day),
        ],
        USER_LOANS.schema,
    )
    offers = spark.createDataFrame(
        [(i, 100, 1, 1.0, Decimal("100.00"), "Expired", day) for i in (1, 2, 3)], LOAN_OFFERS.schema
    )
    txns = spark.createDataFrame(
        [
            (1, 1, 1, Decimal("100.00"), "Repay", None, day),
            (2, 1, 2, Decimal("150.00"), "Repay", None, day),
        ],
        LOAN_TXNS.schema,
    )
    bal = {r.loan_id: r for r in lending.loan_balances(user_loans, offers, lending.ledger_totals(txns), day).collect()}
    assert set(bal) == {1, 2, 3}
    assert bal[1].remaining_balance == Decimal("0.00") and bal[1].days_past_due > 0
    assert bal[2].remaining_balance == Decimal("-50.00") and bal[2].days_past_due == 0
    assert bal[3].due_date is None and bal[3].days_past_due == 0
    assert lending.defaulters(lending.loan_balances(user_loans, offers, lending.ledger_totals(txns), day)).count() == 0


def test_drop_rules_repeats_conflicts_and_nulls(spark):
    rows = [
        # made-up borrowers for the test
        (1, "Ann", "a@x", None, None, None, None, None, D(2025, 1, 1)),
        (1, "Ann", "a@x", None, None, None, None, None, D(2025, 1, 1)),  # exact repeat
        (2, "Bob", "b@x", None, None, None, None, None, D(2025, 1, 1)),
        (2, "Bobby", "b@x", None, None, None, None, None, D(2025, 1, 2)),  # conflict on day 2
        (2, "Rob", "b@x", None, None, None, None, None, D(2025, 1, 2)),
        (1, None, None, None, None, None, None, T(2030, 1, 1), D(2025, 1, 3)),  # value set to null
        (None, "Nobody", None, None, None, None, None, None, D(2025, 1, 3)),  # invalid
    ]
    raw = spark.createDataFrame(rows, BORROWERS.schema)
    table, quarantine = lending.current_table(raw, BORROWERS, T(2025, 1, 3))
    got = {r.user_id: r for r in table.collect()}
    assert got[1].user_name is None and got[1].account_status == "Deleted"
    assert got[1].account_closed_date == D(2030, 1, 1)
    assert got[2].user_name == "Bob"
    reasons = sorted((r.row_key, tuple(r.rules)) for r in quarantine.collect())
    assert reasons == [("", ("not_null:user_id",)), ("2", ("conflict",)), ("2", ("conflict",))]


def test_telemetry_window_example(spark):
    rows = [
        (T(2024, 1, 1, 0, 0), "power", "9", "d1"),
        (T(2024, 1, 1, 0, 0), "power", "9", "d1"),
        (T(2024, 1, 1, 0, 5), "power", "100", "d1"),
        (T(2024, 1, 1, 0, 9, 59), "power", None, "d1"),
        (T(2024, 1, 1, 0, 10), "power", None, "d1"),
        (None, "power", "5", "d1"),
        (T(2024, 1, 1, 0, 12), "power", " 7.5 ", None),
        (T(2024, 1, 1, 0, 13), "power", "12,5", None),
    ]
    readings = spark.createDataFrame(rows, telemetry.LANDING_SCHEMA)
    with_nulls = {(r.device, r.timestamp): r for r in telemetry.rollup(readings).collect()}
    first = with_nulls[("d1", T(2024, 1, 1, 0, 0))]
    assert first.WTUR1_W_Avg == pytest.approx(54.5)
    assert (first.WTUR1_W_Min, first.WTUR1_W_Max, first.WTUR1_W_Last) == (9.0, 100.0, 100.0)
    assert first.WTUR1_W_Stddev == pytest.approx(91 / 2 ** 0.5)
    assert first.timestamp_z == T(2023, 12, 31, 16, 0)
    assert with_nulls[("d1", T(2024, 1, 1, 0, 10))].WTUR1_W_Avg is None
    assert with_nulls[(None, T(2024, 1, 1, 0, 10))].WTUR1_W_Avg == 7.5
    without = {(r.device, r.timestamp) for r in telemetry.rollup(readings, drop_nulls=True).collect()}
    assert without == {("d1", T(2024, 1, 1, 0, 0))}


def test_number_parsing_and_kinds(spark):
    values = [" 12.5 ", "9.99E5", "-.5", "1.", "", "NaN", "err", "12,5", "1e400", "Infinity", "1d", None]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(parse_number(F.col("v"))).collect()]
    assert got == [12.5, 999000.0, -0.5, 1.0, None, None, None, None, None, None, None, None]
    kinds = spark.createDataFrame([(v,) for v in ["d", "8", "T", "", "!", None, "9.99E5"]], "v string")
    assert [r[0] for r in kinds.select(alpha_or_number(F.col("v"))).collect()] == [
        "Alphabet", "Number", "Alphabet", "Number", "Number", "Alphabet", "Alphabet",
    ]


REPORT = (
    "<html><body><pre>Scheme Code;Scheme Name;ISIN Div Payout/ISIN Growth;ISIN Div Reinvestment;"
    "Net Asset Value;Repurchase Price;Sale Price;Date\r\n\r\n"
    "Open Ended Schemes ( Growth )\r\n"
    "Alder Mutual Fund\r\n"
    "1001;Alder Large &amp; Mid Cap;XX0000000001;;25.1234;;;07-Jan-2025\r\n"
    "1001;Alder Large &amp; Mid Cap;XX0000000001;;99.0000;;;07-Jan-2025\r\n"
    "Close Ended Schemes ( Income )\r\n"
    "1002;Alder Fixed Term;;;N.A.;10.5;10.6;not a date\r\n"
    "abc;short line\n"
    "</pre></body></html>"
)


def test_report_example(spark):
    # A made-up fund report in the landed layout.
    reports = spark.createDataFrame(
        [(1, D(2025, 1, 7), T(2025, 1, 8, 9, 0), REPORT)], "report_id long, report_date date, fetched_at timestamp_ntz, body string"
    )
    parsed = funds.parse_reports(funds.report_lines(reports))
    assert parsed.count() == 4
    records = funds.records_from_reports(reports)
    assert funds.rejected_records(records).count() == 1
    stage = {r.scheme_code: r for r in funds.stage_rows(spark.createDataFrame([], funds.STAGE_SCHEMA), records).collect()}
    assert set(stage) == {1001, 1002}
    assert stage[1001].net_asset_value == Decimal("25.1234")
    assert stage[1001].scheme_name == "Alder Large & Mid Cap"
    assert stage[1002].mutual_fund_name == "Alder Mutual Fund"
    assert stage[1002].net_asset_value == Decimal("-1.0000")
    assert stage[1002].repurchase_price == Decimal("10.5000")
    assert stage[1002].isin_div_payout_growth == "NA"
    assert stage[1002].record_date == D(1970, 1, 1)
    cats = {r.mutual_fund_category: r.category_id for r in funds.new_categories(
        spark.createDataFrame([], funds.CATEGORY_SCHEMA), spark.createDataFrame(list(stage.values()))
    ).collect()}
    assert cats == {"Close Ended Schemes ( Income )": 1, "Open Ended Schemes ( Growth )": 2}
    rejected = funds.parse_reports(funds.report_lines(reports)).filter(F.col("scheme_code_text") == "abc")
    assert rejected.count() == 1
    label = funds.label_reports(reports).first()
    assert (label.requested_label, label.label_matches) == ("07-Jan-2025", True)


def test_not_in_three_valued_logic(spark):
    runners = spark.createDataFrame([(i, f"r{i}") for i in range(1, 6)] + [(None, "nobody")], "id long, name string")
    races = spark.createDataFrame([(1, 2), (2, 3), (3, 2), (4, None)], "race long, winner_id long")
    assert not_in(runners, races, "id", "winner_id").count() == 0
    ids = sorted(r.id for r in not_in(runners, races, "id", "winner_id", ignore_nulls=True).collect())
    assert ids == [1, 4, 5]
    empty = spark.createDataFrame([], "race long, winner_id long")
    assert not_in(runners, empty, "id", "winner_id").count() == 6


def test_ordered_concat_and_ancestors_with_cycle(spark):
    names = spark.createDataFrame(
        [(1, 3, "Cy"), (1, 1, "Al"), (1, 2, None), (2, 5, None)], "g long, k long, v string"
    )
    got = {r.g: r._joined for r in ordered_concat(names, ["g"], "v", "k", " | ").collect()}
    assert got == {1: "Al | Cy"}
    edges = spark.createDataFrame(
        [(1, 2), (2, 3), (3, 1), (4, 1), (5, None), (6, 99)], "child long, parent long"
    )
    pairs = {(r.node, r.ancestor): r.depth for r in ancestors(spark, edges).collect()}
    cycle = {(a, b): d for a, b, d in [
        (1, 2, 1), (1, 3, 2), (1, 1, 3),
        (2, 3, 1), (2, 1, 2), (2, 2, 3),
        (3, 1, 1), (3, 2, 2), (3, 3, 3),
        (4, 1, 1), (4, 2, 2), (4, 3, 3),
    ]}
    assert pairs == cycle


def test_surrogate_ids_are_stable(spark):
    dim = spark.createDataFrame([(1, "A"), (2, "B")], "id long, k string")
    incoming = spark.createDataFrame([("C",), ("A",), ("D",), ("C",)], "k string")
    new = {r.k: r.id for r in assign_ids(dim, incoming, "k", "id").collect()}
    assert new == {"C": 3, "D": 4}


def test_insert_if_absent_keeps_stored_and_first(spark):
    target = spark.createDataFrame([(1, "old", 0)], "k long, v string, o long")
    incoming = spark.createDataFrame([(1, "new", 1), (2, "second", 2), (2, "first", 1)], "k long, v string, o long")
    got = sorted((r.k, r.v) for r in insert_if_absent(target, incoming, ["k"], ["o"]).collect())
    assert got == [(2, "first")]


def test_movie_answers_with_ties(spark):
    # The worked example: both answers are decided by the tie rule.
    movies = spark.createDataFrame([(1, "Avengers"), (2, "Frozen 2"), (3, "Joker")], "movie_id long, title string")
    users = spark.createDataFrame(
        [(1, "Daniel"), (2, "Monica"), (3, "Maria"), (4, "James")], "user_id long, name string"
    )
    ratings = spark.createDataFrame(
        [
            (1, 1, 3, D(2020, 1, 12)), (1, 2, 4, D(2020, 2, 11)), (1, 3, 2, D(2020, 2, 12)),
            (1, 4, 1, D(2020, 1, 1)), (2, 1, 5, D(2020, 2, 17)), (2, 2, 2, D(2020, 2, 1)),
            (2, 3, 2, D(2020, 3, 1)), (3, 1, 3, D(2020, 2, 22)), (3, 2, 4, D(2020, 2, 25)),
        ],
        "movie_id long, user_id long, rating int, created_at date",
    )
    from tableworks.plans import movies as mv

    assert sorted(r.results for r in mv.rating_results(ratings, users, movies, "2020-02").collect()) == [
        "Daniel", "Frozen 2",
    ]
    best = {r.month: (r.title, r.avg_rating, r.n_ratings) for r in mv.top_movie_each_month(ratings, movies).collect()}
    assert best == {"2020-01": ("Avengers", 2.0, 2), "2020-02": ("Frozen 2", 3.5, 2), "2020-03": ("Frozen 2", 2.0, 1)}
