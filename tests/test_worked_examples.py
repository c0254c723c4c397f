"""Boundary tests for each report, using small inputs and hand-calculated expected results."""

import json
from collections.abc import Iterable
from datetime import date
from decimal import Decimal
from itertools import count

import pytest

from cardsieve import schemas
from cardsieve.functions.times import DAY, HOUR
from cardsieve.reports import (
    audits,
    bursts,
    cards,
    detection,
    exposure,
    intake,
    networks,
)
from cardsieve.reports.case_queue import daily_case_queue
from tests.builders import (
    CARD,
    NOON,
    OTHER_CARD,
    TX_ID,
    timestamp_at,
    make_df,
    message,
    make_payload,
    make_silver_row,
    make_transaction,
    values,
)

TICK, MIDNIGHT = 1e-6, 12 * HOUR
TODAY = NOON.date()
TOMORROW = timestamp_at(DAY).date()
THIRD_CARD = "CARD-TEST0003"
FOURTH_CARD = "CARD-TEST0004"
HIGH = {"lat": 5.0, "lon": 105.0}
MEDIUM = {"lat": 40.0, "lon": 30.0}


class PaymentBuilder:
    """Builds test payments and their fraud reviews. The payment amount defaults to 10."""

    def __init__(self, spark):
        self._spark = spark
        self._numbers = count()
        self._payments = []
        self._reviews = []

    def pay(
        self, times: Iterable[float], fraud: Iterable[bool | None] = (), **overrides
    ) -> None:
        for seconds in times:
            index = next(self._numbers)
            row = make_transaction(
                index, seconds, **{"amount": 10, "tx_id": f"t{index}"} | overrides
            )
            self._payments.append(row)
            review = {
                "review_id": index,
                "tx_id": row["tx_id"],
                "reviewed_at": timestamp_at(2 * HOUR),
            }
            self._reviews += [review | {"is_fraud": label} for label in fraud]

    @property
    def payments(self):
        """Return the payments with every row duplicated to simulate message redelivery."""
        return make_df(self._spark, schemas.TRANSACTION, 2 * self._payments)

    @property
    def reviews(self):
        return make_df(self._spark, schemas.REVIEW, self._reviews)


@pytest.fixture
def ledger(spark):
    return PaymentBuilder(spark)


@pytest.fixture
def silver(spark):
    return lambda *rows: make_df(spark, schemas.SILVER_ROW, rows)


def test_burst_spanning_midnight_counts_on_both_days(ledger):
    ledger.pay([MIDNIGHT - TICK] * 2, **HIGH)
    ledger.pay([MIDNIGHT - TICK], amount="0.005")
    ledger.pay([MIDNIGHT] * 3, **MEDIUM)
    ledger.pay([MIDNIGHT] * 5, card_id=OTHER_CARD)
    assert values(exposure.daily_risk_summary(ledger.payments)) == [
        (TODAY, 3, 2, Decimal("20.01"), 20, 56.67, "HIGH_RISK", 1, 66.67),
        (TOMORROW, 8, 3, 80, 30, 25.0, "MEDIUM_RISK", 1, 37.5),
    ]


def test_episodes_merge_adjacent_alerts_and_split_on_one_minute_gap(ledger):
    ledger.pay([0] * 6 + [540] * 7 + [1_140] * 6)
    assert values(bursts.burst_episodes(ledger.payments)) == [
        (CARD, timestamp_at(-240), timestamp_at(840), 10, 7, 13, 130, 1),
        (CARD, timestamp_at(900), timestamp_at(1_440), 5, 6, 6, 60, 1),
    ]


def test_double_charge_requires_distinct_transaction_within_60_seconds(ledger):
    ledger.pay([0, 60, 120 + TICK])
    ledger.pay([1], tx_id="{T0}")
    ledger.pay([2], currency="USD")
    actual = values(detection.double_charges(ledger.payments))
    assert actual == [("m1", "m0", CARD, "SHOP-1", "CAD", 10, 60_000_000)]


def test_amount_spike_must_exceed_five_times_30_day_mean(ledger):
    ledger.pay([30 * DAY], amount=50)
    ledger.pay([30 * DAY, 30 * DAY + TICK], amount="50.000000001")
    ledger.pay([0] * 5)
    actual = values(detection.amount_spikes(ledger.payments))
    assert actual == [("m1", CARD, "CAD", Decimal("50.000000001"), 5, 10.0, 10)]


def test_fx_conversion_uses_as_of_rate_and_breaks_ties_by_highest_id(spark, ledger):
    ledger.pay([-TICK, 0, HOUR], currency="USD")
    ledger.pay([0], **HIGH)
    rates = (
        {
            "rate_id": n,
            "currency": "USD",
            "valid_from": timestamp_at(t),
            "cad_rate": rate and Decimal(rate),
        }
        for n, t, rate in [
            (2, 0, "1.5"),
            (1, 0, "9"),
            (3, HOUR, None),
            (4, HOUR + TICK, "7"),
        ]
    )
    result_df = exposure.exposure_in_one_currency(
        ledger.payments, make_df(spark, schemas.FX_RATE, rates)
    )
    assert values(result_df) == [(TODAY, 4, 1, 40, 10)]


def test_trailing_window_includes_simultaneous_payments_and_excludes_start(ledger):
    ledger.pay([0, 300, 300, HOUR, DAY])
    result_df = bursts.trailing_velocity(ledger.payments)
    assert values(
        result_df, "message_id", "count_5m", "count_1h", "count_24h", "amount_24h"
    ) == [
        ("m0", 1, 1, 1, 10),
        ("m1", 2, 3, 3, 30),
        ("m2", 2, 3, 3, 30),
        ("m3", 1, 3, 4, 40),
        ("m4", 1, 1, 4, 40),
    ]


def test_reports_bursts_missed_by_tumbling_and_sliding_windows(ledger):
    ledger.pay([0, 300 - TICK] * 3)
    ledger.pay([299, 300] * 3, card_id=OTHER_CARD)
    ledger.pay([30, 305] * 3, card_id=THIRD_CARD)
    ledger.pay([30, 330] * 3, card_id=FOURTH_CARD)
    assert values(bursts.window_blind_spots(ledger.payments)) == [
        (CARD, 6, 6, 6, "fixed"),
        (OTHER_CARD, 3, 6, 6, "sliding"),
        (THIRD_CARD, 3, 3, 6, "neither"),
    ]


def test_threshold_sweep_alerts_only_above_threshold(ledger):
    ledger.pay([0, 0, 60])
    actual = values(bursts.velocity_threshold_sweep(ledger.payments))
    expected_alerts = [(5, 2, 4, 1, 3), (15, 2, 14, 1, 3), (60, 2, 59, 1, 3)]
    assert (len(actual), [row for row in actual if row[2]]) == (44, expected_alerts)


def test_clock_disagreement_requires_burst_in_only_event_or_publish_time(ledger):
    ledger.pay(range(0, 6 * HOUR, HOUR), publish_time=timestamp_at(DAY))
    ledger.pay([0] * 6, card_id=OTHER_CARD)
    result_df = bursts.velocity_clock_disagreement(ledger.payments)
    assert values(result_df) == [(f"m{n}", CARD, 6, 1, "publish") for n in range(6)]


def test_merchant_burst_requires_two_distinct_cards(ledger):
    ledger.pay([0] * 3, card_id=OTHER_CARD)
    ledger.pay([240] * 3)
    ledger.pay([0] * 6, merchant_id="shop-1")
    actual = values(bursts.merchant_velocity_windows(ledger.payments))
    assert actual == [("SHOP-1", NOON, 6, 2, CARD, 3, 60)]


def test_card_block_lasts_one_day_from_end_of_first_alert(ledger):
    ledger.pay([0] * 6 + [60 - TICK, 60, 60 + DAY])
    ledger.pay([60 + DAY - TICK], fraud=[True, True, False], amount=7)
    result_df = bursts.spend_after_first_alert(ledger.payments, ledger.reviews)
    assert values(result_df) == [(CARD, timestamp_at(60), 2, 1, 17, 7)]


def test_impossible_travel_must_exceed_distance_and_speed_thresholds(ledger):
    for seconds, lon in [
        (0, 179.5),
        (444, -179.5),
        (889, -178.5),
        (889, -177.7),
        (889, -176.7),
    ]:
        ledger.pay([seconds], lat=0.0, lon=lon)
    km_per_degree = pytest.approx(111.195, abs=1e-3)
    assert values(detection.impossible_travel(ledger.payments)) == [
        ("m1", CARD, "m0", km_per_degree, 444, pytest.approx(901.58, abs=0.01)),
        ("m4", CARD, "m3", km_per_degree, 0, None),
    ]


def test_card_testing_flags_large_payment_after_three_probes_within_one_hour(ledger):
    ledger.pay([HOUR, HOUR + TICK], amount=100)
    ledger.pay([0, 1, 2], amount="4.99")
    ledger.pay([3], amount=5)
    ledger.pay([4], amount="99.99")
    result_df = detection.card_testing_probes(ledger.payments)
    assert values(result_df, "message_id", "probes", "last_probe_at") == [
        ("m0", 3, timestamp_at(2))
    ]


def test_common_purchase_points_use_30_day_lookback_from_first_fraud(ledger):
    purchase_times = {
        CARD: -30 * DAY,
        OTHER_CARD: -TICK,
        THIRD_CARD: -30 * DAY - TICK,
        FOURTH_CARD: 0,
    }
    for card, seconds in purchase_times.items():
        ledger.pay([seconds], card_id=card)
        ledger.pay([0], fraud=[True], card_id=card, merchant_id="fence")
    result_df = detection.common_purchase_points(ledger.payments, ledger.reviews)
    assert values(result_df) == [("SHOP-1", 3, 2, pytest.approx(2 / 3))]


def test_backtest_applies_rules_to_all_payments_but_evaluates_only_labelled_ones(
    ledger,
):
    ledger.pay([0] * 5, fraud=[None])
    ledger.pay([0], fraud=[False, True])
    ledger.pay([HOUR], fraud=[True], amount=2_000, **MEDIUM)
    ledger.pay([DAY], fraud=[False], amount=1_999, **MEDIUM)
    assert values(detection.backtest_rules(ledger.payments, ledger.reviews)) == [
        ("any", 2, 1, 0, 0, pytest.approx(2 / 3), 1.0, 2_010),
        ("score", 1, 0, 1, 1, 1.0, 0.5, 2_000),
        ("velocity", 1, 0, 1, 1, 1.0, 0.5, 10),
        ("zone", 1, 1, 1, 0, 0.5, 0.5, 2_000),
    ]


def test_turnaround_distinguishes_undecided_conflicting_and_backdated_reviews(ledger):
    ledger.pay([0], fraud=[None])
    ledger.pay([2 * HOUR], fraud=[True, False])
    ledger.pay([2 * HOUR + TICK], fraud=[True])
    ledger.pay([0])
    result_df = detection.review_turnaround(ledger.payments, ledger.reviews)
    assert values(result_df) == [(TODAY, "STANDARD", 4, 3, 1, 1, 1, 1.0)]


def test_cases_rank_by_signal_count_then_amount_then_card_id(ledger):
    ledger.pay([0, 30], card_id=FOURTH_CARD, **HIGH)
    ledger.pay([0], card_id=THIRD_CARD, amount=500, **MEDIUM)
    ledger.pay([0], card_id=OTHER_CARD, **MEDIUM)
    ledger.pay([0, 30, HOUR])
    assert values(daily_case_queue(ledger.payments).drop("case_date")) == [
        (CARD, 3, ["double_charge"], 1, 10, 10),
        (OTHER_CARD, 4, ["zone"], 1, 10, 50),
        (THIRD_CARD, 2, ["zone"], 1, 500, 55),
        (FOURTH_CARD, 1, ["double_charge", "zone"], 2, 20, 80),
    ]


def test_fraud_rings_transitively_link_bursts_by_merchant_and_clock_hour(ledger):
    events = [(CARD, "a", 0), (OTHER_CARD, "a", HOUR - TICK), (OTHER_CARD, "b", DAY)]
    for card, merchant, seconds in [
        *events,
        (THIRD_CARD, "b", DAY),
        (FOURTH_CARD, "a", HOUR),
    ]:
        ledger.pay([seconds] * 6, card_id=card, merchant_id=merchant)
    members = (CARD, OTHER_CARD, THIRD_CARD)
    assert values(networks.fraud_rings(ledger.payments)) == [
        (c, CARD, 3, 240) for c in members
    ]


def test_hotspots_require_10_percent_fraud_rate_and_merge_diagonal_cells(ledger):
    for degrees, non_fraud_count in [(-0.1, 0), (0.0, 18), (0.5, 19)]:
        ledger.pay([0] * 2, fraud=[True], lat=degrees, lon=degrees)
        ledger.pay([0] * non_fraud_count, lat=degrees, lon=degrees)
    result_df = networks.fraud_hotspots(ledger.payments, ledger.reviews)
    assert values(result_df) == [(-0.5, -0.5, 2, 22, 4, -0.5, 0.5, -0.5, 0.5, 4)]


def test_risk_propagates_through_shared_merchant(ledger):
    ledger.pay([0, 1], fraud=[True])
    ledger.pay([0], card_id=OTHER_CARD)
    assert values(
        networks.propagate_fraud_risk(ledger.payments, ledger.reviews, passes=2)
    ) == [
        ("card", CARD, 1, pytest.approx(0.575)),
        ("card", OTHER_CARD, 1, pytest.approx(0.425)),
        ("merchant", "SHOP-1", 2, pytest.approx(0.5)),
    ]


def test_top_merchants_break_ties_by_id_and_compute_share_over_all_merchants(ledger):
    for merchant in ("b", "a", "B", "c", "c"):
        ledger.pay([0], merchant_id=merchant, **HIGH)
    ledger.pay([0], merchant_id="unflagged", amount=999)
    actual = values(exposure.top_merchants_by_exposure(ledger.payments, places=2))
    assert actual == [(TODAY, 1, "c", 20, 2, 1, 0.4), (TODAY, 2, "B", 10, 1, 1, 0.2)]


def test_heatmap_floors_cell_coordinates(ledger):
    ledger.pay([0], lat=-0.25, lon=0.25)
    ledger.pay([0], lat=-0.26, lon=0.24)
    assert values(exposure.risk_heatmap(ledger.payments, levels=(1, 4))) == [
        (1, -1, 0, 2, 0, 1, 20, 10.0),
        (4, -2, 0, 1, 0, 1, 10, 10.0),
        (4, -1, 1, 1, 0, 1, 10, 10.0),
    ]


def test_zone_box_usage_reports_each_status(spark, ledger):
    ledger.pay([0], lat=1.0, lon=0.0)
    defaults = {"risk_zone": "HIGH_RISK", "base_score": 1, "lon_min": 0, "lon_max": 0}
    boxes = (
        {"box_id": n, "lat_min": lat_min, "lat_max": lat_max, **defaults}
        for n, (lat_min, lat_max) in enumerate([(0, 1), (1, 2), (1.01, 2), (2, 0)])
    )
    result_df = audits.zone_box_usage(
        ledger.payments, make_df(spark, schemas.ZONE_BOX, boxes)
    )
    assert values(result_df) == [
        (0, 1, 1, None, "active"),
        (1, 1, 0, 0, "shadowed"),
        (2, 0, 0, None, "unused"),
        (3, 0, 0, None, "inverted"),
    ]


def test_lag_percentiles_are_never_interpolated(ledger):
    for lag in (-1, 0, 2, DAY):
        ledger.pay([0], event_timestamp=timestamp_at(-lag))
    day_micros = DAY * 10**6
    assert values(intake.publish_lag_percentiles(ledger.payments)) == [
        (TODAY, 4, 0, day_micros, day_micros, day_micros, 1, 1)
    ]


def test_repeated_transactions_are_grouped_by_normalized_id(ledger):
    ledger.pay([1], tx_id=TX_ID, amount=3)
    ledger.pay([0, 0], tx_id=f"URN:uuid:{{{TX_ID.upper()}}}")
    ledger.pay([0])
    actual = values(intake.repeated_transaction_ids(ledger.payments))
    assert actual == [(TX_ID.replace("-", ""), 3, 2, "m1", True, 13)]


def test_merchant_id_variants_map_to_most_frequent_spelling(ledger):
    for merchant in ("café", "café", "café", " Café ", "CAFÉ"):
        ledger.pay([0], merchant_id=merchant)
    assert values(intake.merchant_id_variants(ledger.payments)) == [
        (" Café ", "café", 1, 0.25)
    ]


def test_lateness_is_measured_against_strictly_earlier_arrivals(spark):
    times = [(100, 0), (0, 0), (90, 1), (90 - TICK, 1), (39, HOUR)]
    rows = [
        message(n, published, received_at=timestamp_at(received))
        for n, (published, received) in enumerate(times)
    ]
    rows.append(message(9, -DAY, message_id="m0", received_at=timestamp_at(5)))
    result_df = intake.lateness_delay_sweep(
        make_df(spark, schemas.MESSAGE, rows), (0, 10, 60, 61)
    )
    assert values(result_df) == [
        (TODAY, delay, 5, late) for delay, late in [(0, 3), (10, 2), (60, 1), (61, 0)]
    ]


def test_reconciliation_assigns_one_outcome_per_delivery(spark):
    rows = [
        message(1),
        message(2, data=b"?"),
        message(3, HOUR, message_id="m2", data=b"?"),
    ]
    assert values(intake.reconcile_layers(make_df(spark, schemas.MESSAGE, rows))) == [
        (NOON, 0, 1, 1, 2, 1, 5, 120.5),
        (timestamp_at(HOUR), 1, 0, 0, 1, 1, 0, 0),
    ]


def test_schema_drift_counts_top_level_keys_of_well_formed_payloads(spark):
    events = [
        (0, b'{"lat":{"x":1}}'),
        (0, b"{}"),
        (0, b"["),
        (DAY, b'{"lat":{},"a.b":null}'),
    ]
    rows = (message(n, seconds, data=data) for n, (seconds, data) in enumerate(events))
    assert values(
        intake.payload_schema_drift(make_df(spark, schemas.MESSAGE, rows))
    ) == [
        (TODAY, "lat", "object", 1, 0.5, True, TODAY),
        (TOMORROW, "a.b", "null", 1, 1.0, False, TOMORROW),
        (TOMORROW, "lat", "object", 1, 1.0, True, TODAY),
    ]


def test_dead_letter_causes_count_duplicates_and_unreadable_lines(spark):
    dead_letters = [("", "b"), ("", "a"), (make_payload().decode(), None)]
    lines = [
        json.dumps(
            {"error_type": "E", "original_payload": payload, "error_message": reason}
        )
        for payload, reason in dead_letters
    ]
    rows = (
        {"line_id": n, "batch_start": timestamp_at(HOUR - TICK), "line": line}
        for n, line in enumerate([*lines, "", '{"error_type": 1}'])
    )
    result_df = intake.dead_letter_causes(
        make_df(spark, schemas.DEAD_LETTER_LINE, rows)
    )
    assert values(result_df) == [
        (NOON, "E", 3, 2, "a"),
        (NOON, "unreadable", 2, 0, None),
    ]


def test_card_history_uses_inclusive_date_range_and_exact_card_id(spark, silver):
    rows = [
        make_silver_row(n, t)
        for n, t in enumerate([-MIDNIGHT, MIDNIGHT - TICK, MIDNIGHT])
    ]
    requests = [
        (CARD, TODAY, TODAY),
        (CARD.lower(), TODAY, TODAY),
        (CARD, TOMORROW, TODAY),
    ]
    requests += [(CARD, None, TODAY), (CARD, TOMORROW, date.max)]
    columns = schemas.CARD_LOOKUP.names
    lookups = (
        dict(zip(columns, (n, *request), strict=True))
        for n, request in enumerate(requests)
    )
    silver_df = silver(*rows, rows[0] | {"window_tx_count": 4})
    result_df = cards.card_history(
        silver_df, make_df(spark, schemas.CARD_LOOKUP, lookups)
    )
    actual = values(result_df, "lookup_id", "message_id", "peak_window_count")
    assert actual == [(0, "m0", 4), (0, "m1", 1), (4, "m2", 1)]


def test_risk_profile_uses_lower_median_and_breaks_zone_ties_by_severity(silver):
    zones = ["STANDARD", "STANDARD", "MEDIUM_RISK", "HIGH_RISK"]
    rows = [
        make_silver_row(n, n * HOUR * 4, amount=n + 1, risk_zone=z)
        for n, z in enumerate(zones)
    ]
    result_df = cards.card_risk_profiles(
        silver(*rows, rows[0] | {"window_tx_count": 7})
    )
    assert values(result_df) == [
        (CARD, 4, 2, 10, 7, 2, 10.0, "HIGH_RISK", 7, 1, 2, timestamp_at(MIDNIGHT))
    ]


def test_score_rule_flags_scores_of_70_or_more(silver):
    zone_scores = [
        ("HIGH_RISK", 70),
        ("MEDIUM_RISK", 69),
        ("STANDARD", 70),
        ("STANDARD", 69),
    ]
    rows = [
        make_silver_row(n, amount=2**n, risk_zone=z, risk_score=s)
        for n, (z, s) in enumerate(zone_scores)
    ]
    assert values(exposure.compare_flag_rules(silver(*rows, *rows))) == [
        (TODAY, 1, 1, 1, 1, 3, 5)
    ]


def test_cube_distinct_card_counts_are_not_additive(silver):
    rows = [
        make_silver_row(0, window_tx_count=5),
        make_silver_row(1, currency="USD", window_tx_count=6),
    ]
    actual = values(exposure.exposure_cube(silver(*rows)))
    assert len(actual) == 12
    assert actual[:3] == [
        (None, None, None, 2, 1, 241, 10.0, 1),
        (None, None, "CAD", 1, 1, 120.5, 10.0, 0),
        (None, None, "USD", 1, 1, 120.5, 10.0, 1),
    ]


def test_exposure_trends_use_calendar_day_windows(silver):
    amounts = {-12: 16, -11: 8, -5: 4, -4: 2, 2: 1}
    silver_df = silver(
        *(
            make_silver_row(day, day * DAY, amount=amount)
            for day, amount in amounts.items()
        )
    )
    latest_row = values(exposure.zone_exposure_trends(silver_df))[-1]
    assert latest_row == ("STANDARD", date(2025, 7, 1), 1, 1, 3, 1, 0.25)


def test_score_drift_uses_28_day_baseline(silver):
    scores = [(-29, 0), (-28, 10), (-1, 50), (0, 50)]
    silver_df = silver(
        *(make_silver_row(day, day * DAY, risk_score=score) for day, score in scores)
    )
    actual = values(audits.score_drift(silver_df))
    assert (actual[0][1:], actual[-1]) == ((1, 0, None, None), (TODAY, 1, 2, 0.5, 10))


def test_window_audit_flags_duplicates_missing_rows_and_null_counts(silver):
    rows = [make_silver_row(0), make_silver_row(1, 60), make_silver_row(1, 60)]
    rows += [
        make_silver_row(2, 120, window_tx_count=2),
        make_silver_row(3, 180, window_tx_count=None),
    ]
    assert values(audits.audit_silver_windows(silver(*rows))) == [
        (CARD, timestamp_at(60), 2, 1, 1, 1, 0),
        (CARD, timestamp_at(120), 1, 1, 2, 2, 0),
        (CARD, timestamp_at(180), 1, 1, None, None, 1),
    ]


def test_gold_freshness_audit_reports_each_status(spark, silver):
    late_row = make_silver_row(0, ingestion_timestamp=timestamp_at(MIDNIGHT))
    silver_df = silver(
        late_row, late_row, make_silver_row(1, DAY), make_silver_row(2, 2 * DAY)
    )
    gold_rows = (
        {"summary_date": timestamp_at(day * DAY).date(), "total_transactions": 2}
        for day in (0, 1, 3)
    )
    gold_df = make_df(spark, "summary_date date, total_transactions long", gold_rows)
    assert [
        row[1:] for row in values(audits.audit_gold_freshness(silver_df, gold_df))
    ] == [
        (2, 2, 2, 241, "current"),
        (2, 1, 0, 0, "stale"),
        (None, 1, 0, 0, "missing"),
        (2, 0, 0, 0, "orphan"),
    ]


def test_score_audit_checks_stored_scores_against_current_rules(silver):
    silver_df = silver(
        make_silver_row(0, 9),
        make_silver_row(1, 1, risk_score=11),
        make_silver_row(2, **HIGH),
    )
    assert values(audits.audit_silver_scores(silver_df)) == [
        (TODAY, 3, 1, 1, 1, timestamp_at(301))
    ]
