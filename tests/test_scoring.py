"""Tests for risk zone assignment, scoring and flagging."""

from random import Random

import pytest

from cardsieve import schemas
from cardsieve.operators import keyed
from cardsieve.operators.geofences import assign_configured_zone
from cardsieve.operators.scoring import flag_transactions, score
from cardsieve.rules import ScoringRule, ZoneBox
from tests.builders import make_df, collect_records, make_transaction, values

SCORING_CASES = [
    ((49.25, -123.1, "120.5"), ("STANDARD", 10)),
    ((4, 107, "1"), ("HIGH_RISK", 80)),
    ((12, 41, "1"), ("HIGH_RISK", 75)),
    ((41, 29, "1"), ("MEDIUM_RISK", 50)),
    ((-26, 28, "1"), ("MEDIUM_RISK", 45)),
    ((1, 100, "1"), ("HIGH_RISK", 80)),
    ((10, 115, "1"), ("HIGH_RISK", 80)),
    ((0.999, 100, "1"), ("STANDARD", 10)),
    ((0, 0, "499.999999999"), ("STANDARD", 10)),
    ((0, 0, "500"), ("STANDARD", 15)),
    ((0, 0, "1999.99"), ("STANDARD", 25)),
    ((0, 0, "2000"), ("STANDARD", 30)),
    ((4, 107, "600"), ("HIGH_RISK", 85)),
    ((4, 107, "999999"), ("HIGH_RISK", 100)),
]


def payments(spark, points):
    rows = (
        make_transaction(n, lat=p[0], lon=p[1], amount=p[2])
        for n, p in enumerate(points)
    )
    return make_df(spark, schemas.TRANSACTION, rows)


@pytest.fixture(scope="module")
def scored(spark):
    return collect_records(
        score(payments(spark, [point for point, _ in SCORING_CASES]))
    )


@pytest.mark.parametrize("number", range(len(SCORING_CASES)))
def test_assigns_expected_zone_and_score(scored, number):
    row, (expected_zone, expected_score) = scored[number], SCORING_CASES[number][1]
    assert (row["risk_zone"], row["risk_score"]) == (expected_zone, expected_score)
    assert row["is_flagged"] == (expected_zone != "STANDARD")
    assert set(schemas.TRANSACTION.names) < set(row)


def test_first_matching_box_takes_precedence_and_score_is_capped(spark):
    rule = ScoringRule(
        boxes=(ZoneBox("INNER", 0, 1, 0, 1, 96), ZoneBox("OUTER", -5, 5, -5, 5, 20))
    )
    scored_df = score(
        payments(spark, [(1, 1, "500"), (2, 2, "500"), (9, 9, "500")]), rule
    )
    expected = [("INNER", 100), ("OUTER", 25), ("STANDARD", 15)]
    assert values(scored_df, "risk_zone", "risk_score") == expected


def test_flagging_by_score_applies_threshold_in_medium_risk_zones(spark):
    scored_df = score(payments(spark, [(41, 29, "1999"), (41, 29, "2000")]))
    flags = values(flag_transactions(scored_df, by="score"), "risk_score", "is_flagged")
    assert flags == [(65, False), (70, True)]
    with pytest.raises(ValueError, match="'zone' or 'score'"):
        flag_transactions(scored_df, by="amount")


@pytest.mark.parametrize("broadcast_limit", [0, keyed.MAX_BROADCAST_ROWS])
def test_configured_zone_assignment_matches_brute_force(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(keyed, "MAX_BROADCAST_ROWS", broadcast_limit)
    rng = Random(3)
    bound_cols = ("lat_min", "lat_max", "lon_min", "lon_max")
    boxes = [
        {"box_id": n, "risk_zone": "HIGH_RISK", "base_score": n}
        | {column: rng.randint(-12, 12) / 4 for column in bound_cols}
        for n in range(60)
    ]
    points = [
        (rng.randint(-13, 13) / 4, rng.randint(-13, 13) / 4, "1") for _ in range(500)
    ]
    zoned_df = assign_configured_zone(
        payments(spark, points), make_df(spark, schemas.ZONE_BOX, boxes)
    )
    rows = collect_records(zoned_df)
    assert len(rows) == len(points)
    for row in rows:
        matching_box_ids = (
            box["box_id"]
            for box in boxes
            if box["lat_min"] <= row["lat"] <= box["lat_max"]
            and box["lon_min"] <= row["lon"] <= box["lon_max"]
        )
        assert row["box_id"] == min(matching_box_ids, default=None)
