"""Tests that evaluate the models on held-out data."""

import datetime as dt
import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter
from itertools import product
from statistics import fmean, median

import pytest
from pyspark.sql.functions import col, desc, when, xxhash64

from gapwright.models import reasons, request_failures, sectors
from gapwright.operators.cleaning import get_company_attribute, dated_changes
from gapwright.plans import estimates
from gapwright.plans.cleaning_sql import CLEAN_COMPANIES, CLEAN_PRICES
from gapwright.plans.data import MarketData
from gapwright.plans.gaps_sql import MISSING_SESSIONS
from gapwright.plans.vendor_sql import LATEST_VENDOR_BARS
from tests.support import (
    assert_same_rows,
    make_price_bar,
    day,
    collect_rows,
    read_input_rows,
    collect_sorted_rows,
    run_sql,
)

SESSIONS_IN_GAPS_SQL = f"""
    WITH closes AS (FROM ({CLEAN_PRICES}) WHERE close > 0)
    SELECT m.ticker, m.date, c.close, v.close AS vendor_close
    FROM ({MISSING_SESSIONS}) m
    ASOF JOIN closes c ON c.ticker = m.ticker AND m.date > c.date
    LEFT JOIN ({LATEST_VENDOR_BARS}) v ON v.ticker = m.ticker AND v.date = m.date AND v.close > 0
    WHERE NOT has_row AND EXISTS (FROM closes l WHERE l.ticker = m.ticker AND l.date > m.date)"""


@pytest.mark.parametrize("tables", ["sample", "large_sample"])
def test_imputed_closes_outperform_forward_fill(spark, request, tables):
    folder = request.getfixturevalue(tables)
    rows = collect_rows(estimates.impute_missing_closes(spark, folder))
    assert_same_rows([row[:4] for row in rows], run_sql(folder, SESSIONS_IN_GAPS_SQL))
    labelled = [row[2:] for row in rows if row[3] is not None]
    forward_fill_error = median(
        abs(forward_filled / actual - 1) for forward_filled, actual, _ in labelled
    )
    imputation_error = median(
        abs(imputed / actual - 1) for _, actual, imputed in labelled
    )
    assert imputation_error <= 0.8 * forward_fill_error


def test_imputed_closes_are_positive_and_finite_on_edge_cases(spark, awkward):
    rows = collect_rows(estimates.impute_missing_closes(spark, awkward))
    assert_same_rows([row[:4] for row in rows], run_sql(awkward, SESSIONS_IN_GAPS_SQL))
    assert all(0 < row[4] < math.inf for row in rows)


def test_outlier_at_gap_boundary_does_not_bias_imputation(spark, inputs):
    closes = {20: 10.0, 21: 1000.0, 24: 10.0, 27: 10.0}
    bars = [
        make_price_bar(n, "AAA", f"2025-10-{n}", close) for n, close in closes.items()
    ]
    folder = inputs(index_companies=[("AAA",)], stock_prices=bars)
    imputed_df = estimates.impute_missing_closes(spark, folder).select(
        "carried_close", "estimated_close"
    )
    assert_same_rows(imputed_df, [(1000.0, 10.0)] * 2)


def compute_auc(scores: list[tuple[bool, float]]) -> float:
    negative_scores = sorted(score for failed, score in scores if not failed)
    ranks = (
        bisect_left(negative_scores, s) + bisect_right(negative_scores, s)
        for failed, s in scores
        if failed
    )
    return fmean(ranks) / 2 / len(negative_scores)


@pytest.mark.parametrize("tables", ["sample", "large_sample"])
def test_failure_model_outperforms_request_size_baseline(spark, request, tables):
    folder = request.getfixturevalue(tables)
    fetch_requests = read_input_rows(folder, "fetch_requests")
    request_sizes = {
        row["request_id"]: len(row["tickers"] or [])
        for row in fetch_requests
        if row["requested_at"] >= dt.datetime(2024, 11, 1)
    }
    rows = collect_rows(estimates.request_failure_model(spark, folder))
    assert sorted(row[0] for row in rows) == sorted(request_sizes)
    assert all(0 <= row[2] <= 1 for row in rows)
    labelled = [row for row in rows if row[1] is not None]
    baseline_auc = compute_auc(
        [(failed, request_sizes[request_id]) for request_id, failed, _ in labelled]
    )
    assert compute_auc([row[1:] for row in labelled]) > baseline_auc + 0.1


def test_failure_scores_have_no_label_leakage(spark, sample):
    requests_df = MarketData(spark, sample).raw("fetch_requests")
    cutoff = day("2024-11-15")
    masked_outcome = when(col("requested_at") < cutoff, col("outcome")).otherwise(
        "no_data"
    )
    assert_same_rows(
        request_failures.score_requests(requests_df, cutoff).drop("failed"),
        request_failures.score_requests(
            requests_df.withColumn("outcome", masked_outcome), cutoff
        ).drop("failed"),
    )


@pytest.mark.parametrize("cutoff", ["2000-01-01", "2025-06-01"])
def test_edge_case_requests_are_scored_with_or_without_training_data(
    spark, awkward, cutoff
):
    requests_df = MarketData(spark, awkward).raw("fetch_requests")
    scores_df = request_failures.score_requests(requests_df, day(cutoff))
    valid_scores_df = scores_df.filter(col("failure_probability").between(0, 1))
    assert (
        valid_scores_df.count()
        == requests_df.filter(col("requested_at") >= day(cutoff)).count()
    )


def test_infers_sectors_of_held_out_tickers(spark, large_sample):
    data = MarketData(spark, large_sample)
    is_held_out = xxhash64("ticker") % 5 == 0
    labels_df = get_company_attribute(
        data.companies.filter(is_held_out), "sector"
    ).toDF("ticker", "truth")
    inferred_df = sectors.infer_sectors(
        data.prices, data.companies.filter(~is_held_out), data.calendar
    )
    rows = inferred_df.join(labels_df, "ticker").collect()
    confident_rows = [row for row in rows if (row.confidence or 0) > 0.9]
    assert fmean(row.sector == row.truth for row in rows) > 0.8
    assert (
        len(confident_rows) > 20
        and fmean(row.sector == row.truth for row in confident_rows) > 0.9
    )


def test_sector_inference_returns_one_row_per_unlisted_ticker(spark, awkward):
    unlisted_sql = f"SELECT ticker FROM ({CLEAN_PRICES}) EXCEPT SELECT ticker FROM ({CLEAN_COMPANIES})"
    inferred_df = estimates.former_member_sectors(spark, awkward)
    assert_same_rows(
        inferred_df.toArrow().select(["ticker"]), run_sql(awkward, unlisted_sql)
    )


def generate_random_walk(ticker, volatility, rng):
    close = 50.0
    for offset in range(200):
        open_ = close * math.exp(rng.gauss(0, volatility / 3))
        close = open_ * math.exp(rng.gauss(0, volatility))
        margin = 1 + volatility * rng.uniform(0.2, 0.8)
        yield {
            "ticker": ticker,
            "date": day("2024-01-01") + dt.timedelta(days=offset),
            "open": open_,
            "high": max(open_, close) * margin,
            "low": min(open_, close) / margin,
            "close": close,
            "volume": int(rng.lognormvariate(12, 0.3)),
        }


def test_injected_anomalies_rank_highest_against_per_ticker_baseline(spark, inputs):
    rng = random.Random(0)
    stable_bars, volatile_bars = (
        list(generate_random_walk(*params, rng))
        for params in [("CALM", 0.004), ("WILD", 0.06)]
    )
    # Inject synthetic anomalies; the same 8% move is normal for the volatile ticker.
    for bars in (stable_bars, volatile_bars):
        bars[50]["close"] = bars[50]["open"] * 1.08
    stable_bars[90]["volume"] *= 1000
    volatile_bars[120]["close"] *= 100
    folder = inputs(
        stock_prices=[
            {"id": n, **row} for n, row in enumerate(stable_bars + volatile_bars)
        ]
    )
    top_anomalies_df = (
        estimates.bar_anomaly_scores(spark, folder).orderBy(desc("score")).limit(3)
    )
    assert collect_sorted_rows(
        top_anomalies_df.select("ticker", "date", "main_measure")
    ) == [
        ("CALM", stable_bars[50]["date"], "day_move"),
        ("CALM", stable_bars[90]["date"], "turnover"),
        ("WILD", volatile_bars[120]["date"], "day_move"),
    ]


def test_every_edge_case_bar_has_finite_anomaly_score(spark, awkward):
    scored = estimates.bar_anomaly_scores(spark, awkward).toArrow()
    assert scored.num_rows == run_sql(awkward, CLEAN_PRICES).num_rows
    assert all(math.isfinite(score) for score in scored["score"].to_pylist())


def test_reasons_without_keywords_are_classified_by_model(spark, inputs):
    # Synthetic reason texts.
    expected_by_reason = {
        "Acme was acquired by Bolt in a cash offer.": ("takeover", "cue"),
        "Cog was spun off as a new company.[3]": ("spin_off", "cue"),
        "Size Corp. accepted a cash offer by Split Ltd.": ("takeover", "model"),
        "Liquidation of the company.": ("insolvency", "cue"),
        "Renamed to Acme.": ("ticker_change", "cue"),
        "Spinoff of Acme.": ("spin_off", "cue"),
        "MERGED WITH ACME": ("merger", "cue"),
        "Nobody recalls what happened.": ("other", None),
        " ": ("unstated", None),
        None: ("unstated", None),
    }
    name_fields = {
        "added_security": "Split Ltd.",
        "removed_security": " Size Corp.",
        "added_ticker": "(",
    }
    changes = [
        {"id": change_id, "reason": reason, **name_fields}
        for change_id, reason in enumerate(expected_by_reason)
    ]
    classified_df = estimates.change_reason_topics(spark, inputs(index_changes=changes))
    assert collect_rows(classified_df.orderBy("id").select("kind", "basis")) == list(
        expected_by_reason.values()
    )


def test_classifier_uses_rare_words_in_large_vocabulary(spark, inputs):
    # Synthetic reason texts.
    words = ["".join(letters) for letters in product("bcdfghjklm", repeat=4)]
    common_texts = [f"Merged {' '.join(words[start::100])}" for start in range(100)] * 3
    texts = [*common_texts, *["Liquidation: wound up quietly"] * 2, "Wound up quietly"]
    changes = [
        {"id": change_id, "reason": reason} for change_id, reason in enumerate(texts)
    ]
    last_row = (
        estimates.change_reason_topics(spark, inputs(index_changes=changes))
        .orderBy("id")
        .tail(1)[0]
    )
    assert (last_row.kind, last_row.basis) == ("insolvency", "model")


def test_same_company_ticker_swaps_are_classified_as_ticker_changes(
    spark, large_sample
):
    raw_df = MarketData(spark, large_sample).raw("index_changes")
    stated_df = reasons.classify_reasons(raw_df).filter(col("kind") != "unstated")
    swaps_df = dated_changes(raw_df).filter(
        "added_ticker <> removed_ticker AND added_security = removed_security"
    )
    kinds = stated_df.join(swaps_df, "id").toArrow()["kind"].to_pylist()
    assert fmean(kind == "ticker_change" for kind in kinds) > 0.95
    assert fmean(row.kind == "other" for row in stated_df.collect()) < 0.02


def test_themes_recover_kinds_with_held_out_keywords(spark, large_sample):
    raw_df = MarketData(spark, large_sample).raw("index_changes")
    held_out_kinds = ["spin_off", "insolvency", "ticker_change"]
    keywords = {
        kind: words
        for kind, words in reasons.KEYWORDS_BY_KIND.items()
        if kind not in held_out_kinds
    }
    labels_df = (
        reasons.classify_reasons(raw_df)
        .filter(col("kind").isin(held_out_kinds))
        .select("id", "kind")
    )
    themes_df = (
        reasons.classify_reasons(raw_df, keywords)
        .filter("kind = 'other'")
        .select("id", "theme")
    )
    top_pairs = Counter(
        collect_rows(labels_df.join(themes_df, "id").select("kind", "theme"))
    ).most_common(3)
    assert (
        len({kind for (kind, _), _ in top_pairs})
        == len({theme for (_, theme), _ in top_pairs})
        == 3
    )
    assert sum(count for _, count in top_pairs) > 0.95 * labels_df.count()
