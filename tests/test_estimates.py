"""Tests that sketches and samples stay within their error bounds of the exact results."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import desc

from cardsieve.functions.times import DAY
from cardsieve.operators.scoring import score
from cardsieve.reports import estimates
from cardsieve.schemas import TRANSACTION
from cardsieve.sources.datasets import load
from tests.builders import make_df, collect_records, make_transaction, values


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def deduplicate_by_message_id(df):
    return {row["message_id"]: row for row in collect_records(df)}.values()


def test_active_card_counts_are_exact_at_low_cardinality(spark, data_dir):
    silver_df = load(spark, data_dir, "silver_rows")
    cards = defaultdict(set)
    for row in collect_records(silver_df):
        cards[row["risk_zone"], row["event_timestamp"].date()].add(row["card_id"])

    def count_active(zone, day, days):
        daily_cards = (
            cards[z, d] for z, d in cards if z == zone and 0 <= (day - d).days < days
        )
        return len(set().union(*daily_cards))

    expected = [
        (*key, *(count_active(*key, days) for days in (1, 7, 30)))
        for key in sorted(cards)
    ]
    assert values(estimates.approx_active_cards(silver_df)) == expected


def test_high_cardinality_active_card_estimates_are_close_and_ignore_duplicates(spark):
    silver_df = spark.range(300_000).selectExpr(
        "string(id % 250000) AS card_id",
        f"timestamp_seconds(id div 100000 * {DAY}) AS event_timestamp",
        "'STANDARD' AS risk_zone",
    )
    estimated = values(estimates.approx_active_cards(silver_df))
    assert [row[3] for row in estimated] == pytest.approx(
        [100_000, 200_000, 250_000], rel=0.03
    )
    duplicated_df = silver_df.union(silver_df.filter("card_id LIKE '%7'")).repartition(
        5
    )
    assert values(estimates.approx_active_cards(duplicated_df)) == estimated


def assert_quantiles_are_close(transactions_df):
    groups = defaultdict(list)
    for row in deduplicate_by_message_id(transactions_df):
        groups[row["merchant_id"], row["currency"]].append(row["amount"])
    actual = collect_records(estimates.approx_amount_quantiles(transactions_df))
    assert len(actual) == len(groups)
    for row in actual:
        amounts = groups[row["merchant_id"], row["currency"]]
        count = len(amounts)
        assert (row["transactions"], row["max_amount"]) == (count, max(amounts))
        for name, quantile in {"p50": 0.5, "p90": 0.9, "p99": 0.99}.items():
            assert row[name] in amounts
            assert sum(a < row[name] for a in amounts) <= math.ceil(
                (quantile + 0.002) * count
            )
            assert sum(a <= row[name] for a in amounts) >= math.floor(
                (quantile - 0.002) * count
            )


def test_quantiles_are_input_amounts_within_rank_error(spark, data_dir):
    assert_quantiles_are_close(load(spark, data_dir, "card_transactions"))


def test_large_group_quantiles_preserve_decimal_precision(spark):
    amount = "cast(pmod(xxhash64(id), 999999999999999) * 0.000000001 AS decimal(18, 9)) AS amount"
    columns = ("id AS message_id", "'shop' AS merchant_id", "'CAD' AS currency", amount)
    assert_quantiles_are_close(spark.range(60_000).selectExpr(*columns))


def assert_heavy_hitters_are_close(transactions_df):
    day_counts, key_counts = Counter(), Counter()
    for row in collect_records(transactions_df):
        day = row["publish_time"].date()
        day_counts[day] += 1
        key_counts.update(
            [(day, "card", row["card_id"]), (day, "merchant", row["merchant_id"])]
        )
    actual = {
        row[:3]: row[3:] for row in values(estimates.approx_heavy_keys(transactions_df))
    }
    assert {
        key for key, n in key_counts.items() if n >= 0.02 * day_counts[key[0]]
    } <= set(actual)
    for key, (estimate, day_rows) in actual.items():
        assert day_rows == day_counts[key[0]]
        assert key_counts[key] >= 0.01 * day_rows
        assert abs(estimate - key_counts[key]) <= 0.002 * day_rows


def test_heavy_hitters_include_frequent_keys_and_exclude_rare_keys(spark, data_dir):
    assert_heavy_hitters_are_close(load(spark, data_dir, "card_transactions"))


def test_heavy_hitters_are_detected_when_keys_exceed_sketch_capacity(spark):
    assert_heavy_hitters_are_close(
        spark.range(100_000).selectExpr(
            "string(if(id % 50 = 0, -1, id)) AS card_id",
            "string(if(id % 101 = 0, -1, id % 9000)) AS merchant_id",
            "timestamp_seconds(0) AS publish_time",
        )
    )


def test_sample_meets_stratum_quota_and_weights_sum_to_stratum_size(spark, data_dir):
    transactions_df = load(spark, data_dir, "card_transactions")
    strata = defaultdict(set)
    samples = defaultdict(list)
    for row in deduplicate_by_message_id(score(transactions_df)):
        strata[row["event_timestamp"].date(), row["risk_zone"]].add(row["message_id"])
    for row in collect_records(estimates.sample_for_review(transactions_df)):
        samples[row["event_date"], row["risk_zone"]].append(row)
    assert samples.keys() == strata.keys()
    for key, message_ids in strata.items():
        sample_size = min(len(message_ids), 20)
        assert sorted(row["draw"] for row in samples[key]) == list(
            range(1, sample_size + 1)
        )
        assert (
            len(message_ids & {row["message_id"] for row in samples[key]})
            == sample_size
        )
        assert sum(row["weight"] for row in samples[key]) == pytest.approx(
            len(message_ids)
        )


def test_sample_is_deterministic_and_unbiased_by_time_of_day(spark):
    transactions = (make_transaction(n, n // 100 * DAY + n % 100) for n in range(5_000))
    df = make_df(spark, TRANSACTION, transactions)
    sample = values(estimates.sample_for_review(df), "message_id", "draw")
    reordered_df = df.union(df.filter("message_id LIKE '%1'")).sort(desc("message_id"))
    assert (
        values(estimates.sample_for_review(reordered_df), "message_id", "draw")
        == sample
    )
    early_count = sum(int(message_id[1:]) % 100 < 50 for message_id, _ in sample)
    assert early_count == pytest.approx(
        len(sample) / 2, abs=3 * math.sqrt(len(sample) / 4)
    )
