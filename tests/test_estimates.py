"""Compare sketch estimates with exact results and evaluate models on held-out events."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from statistics import fmean

import pytest
from pyspark.sql.functions import coalesce, col, lit, when

from oddsmill import open_dataset, schemas
from oddsmill.models.category import predict_categories
from oddsmill.models.outcome import predict_outcomes
from oddsmill.models.volume import predict_volumes
from oddsmill.queries.estimates import CATEGORY_CUTOFF, SETTLEMENT_CUTOFF
from oddsmill.reports import estimates
from tests.helpers import NOW, create_df, message, values

# This cutoff leaves the training set empty, so models return every event with its true label.
DISTANT_PAST = datetime(1900, 1, 1)


@pytest.fixture(autouse=True)
def small_squads(monkeypatch):
    """Reduce the merge fan-in so that even a few tasks exercise both merge levels."""
    monkeypatch.setattr(estimates, "TASKS_PER_SQUAD", 2)


@pytest.fixture(scope="module")
def events(spark, data_root):
    return open_dataset(spark, str(data_root / "sf0.1")).read("market_events")


@pytest.fixture(scope="module")
def awkward_events(spark, awkward_dir):
    return open_dataset(spark, str(awkward_dir)).read("market_events")


def test_distinct_counts_are_within_tolerance_at_high_cardinality_and_ignore_refetches(
    spark,
):
    days = [0, 1, 6, 7, 20]
    events = spark.range(200_000).selectExpr(
        f"timestamp_ntz'2026-03-01' + make_dt_interval(array{tuple(days)}[id % 5]) AS inserted_at",
        "CASE id % 101 WHEN 0 THEN NULL WHEN 1 THEN '' ELSE string(id DIV 3) END AS slug",
    )
    slugs_by_date = defaultdict(set)
    for inserted_at, slug in events.filter("slug <> ''").collect():
        slugs_by_date[inserted_at.date()].add(slug)
    result_df = estimates.distinct_events(events)
    assert values(result_df, "insert_date") == sorted(slugs_by_date)
    for row in result_df.collect():
        week = [
            slugs_by_date.get(row.insert_date - timedelta(days=age), set())
            for age in range(7)
        ]
        assert row.events_day == pytest.approx(len(week[0]), rel=0.03)
        assert row.events_7d == pytest.approx(len(set().union(*week)), rel=0.03)

    refetched_df = estimates.distinct_events(
        events.union(events.limit(90_000)).repartition(3)
    )
    columns = ("insert_date", "events_day", "events_7d")
    assert values(refetched_df, *columns) == values(result_df, *columns)


@pytest.mark.parametrize("table", ["events", "awkward_events"])
def test_quantiles_are_observed_volumes_within_rank_error(request, table):
    events = request.getfixturevalue(table)
    volumes = defaultdict(list)
    for category, volume in values(
        events.dropna(subset="volume_num"), "category", "volume_num"
    ):
        volumes[category].append(volume)
    for row in estimates.volume_quantiles(events).collect():
        sorted_volumes = volumes.pop(row.category)
        for name, quantile in estimates.QUANTILES.items():
            assert row[name] in sorted_volumes
            assert (
                bisect_left(sorted_volumes, row[name]) <= (quantile + 0.001) * row.n + 1
            )
            assert (
                bisect_right(sorted_volumes, row[name])
                >= (quantile - 0.001) * row.n - 1
            )
    assert not volumes


def test_most_refetched_finds_heavy_hitters_when_ids_exceed_sketch_capacity(spark):
    deliveries = {"flood": 20_000, "edge": 300, 7: 200, "7": 200, "below": 149}
    ids = [event_id for event_id, count in deliveries.items() for _ in range(count)]
    ids += [f"single {n}" for n in range(60_000 - len(ids))]
    payloads = [{"id": event_id} for event_id in ids] + [
        {"id": ""},
        {},
        None,
        b"[]",
    ] * 400
    messages = create_df(
        spark, schemas.MESSAGES, [message(0, payload) for payload in payloads]
    )
    heavy_hitters = estimates.most_refetched(messages.repartition(4)).collect()
    assert {row.total_deliveries for row in heavy_hitters} == {60_000}
    assert {row.event_id: row.deliveries for row in heavy_hitters} == pytest.approx(
        {"flood": 20_000, "edge": 300, "7": 400}, abs=30
    )


def test_most_refetched_is_empty_for_empty_input(spark):
    assert estimates.most_refetched(create_df(spark, schemas.MESSAGES, [])).isEmpty()


def test_category_model_beats_majority_baseline_without_label_leakage(events):
    predictions = predict_categories(events, CATEGORY_CUTOFF)
    test_rows = predictions.dropna(subset="label").collect()
    baseline = Counter(row.label for row in test_rows).most_common(1)[0][1] / len(
        test_rows
    )
    assert fmean(row.predicted == row.label for row in test_rows) > baseline + 0.6
    assert all(0 <= confidence <= 1 for confidence in values(predictions, "confidence"))

    is_holdout = col("inserted_at") >= lit(CATEGORY_CUTOFF.isoformat()).cast(
        "timestamp_ntz"
    )
    masked_category = when(is_holdout, "decoy").otherwise(col("category"))
    masked_df = events.withColumn("category", masked_category)
    rerun_df = predict_categories(masked_df.repartition(5), CATEGORY_CUTOFF)
    columns = ("slug", "predicted", "confidence")
    assert values(rerun_df, *columns) == values(predictions, *columns)


def test_rare_label_can_be_predicted_from_title_or_description(spark):
    def to_word(number: int) -> str:
        return "".join(chr(ord("a") + int(digit)) for digit in f"{number:03d}")

    def make_event(
        slug: str, title: str, description: str, category: str | None = None
    ) -> dict:
        return {
            "slug": slug,
            "title": title,
            "description": description,
            "category": category,
        }

    common = [
        make_event(f"{n}-{s}", to_word(n), "rules", f"c{n}")
        for n in range(600)
        for s in "ab"
    ]
    unlabeled = [
        make_event("by title", "quoits", "rules"),
        make_event("by description", "who wins", "pegs"),
    ]
    rows = [*common, make_event("rare", "quoits", "pegs", "rare"), *unlabeled]
    predictions = predict_categories(
        create_df(spark, schemas.MARKET_EVENTS, rows), CATEGORY_CUTOFF
    )
    assert values(predictions, "predicted") == ["rare", "rare"]


def test_volume_model_beats_mean_baseline_without_target_leakage(events):
    predictions = predict_volumes(events, SETTLEMENT_CUTOFF)
    test_rows = predictions.dropna(subset="actual").collect()
    mean = fmean(row.actual for row in test_rows)
    rmse = math.sqrt(fmean((row.predicted - row.actual) ** 2 for row in test_rows))
    assert rmse < 0.75 * math.sqrt(fmean((mean - row.actual) ** 2 for row in test_rows))

    flagged_df = events.join(
        predictions.select("slug", lit(1).alias("decoy")), "slug", "left"
    )
    masked_df = flagged_df.withColumn("volume_num", coalesce("decoy", "volume_num"))
    rerun_df = predict_volumes(masked_df.repartition(5), SETTLEMENT_CUTOFF)
    assert values(rerun_df, "slug", "predicted") == values(
        predictions, "slug", "predicted"
    )


def test_outcome_model_beats_base_rate_and_is_comparable_to_market_prices(events):
    predictions = predict_outcomes(events, SETTLEMENT_CUTOFF)
    test_rows = predictions.dropna(subset="won").collect()
    base_rate = fmean(row.won for row in test_rows)
    brier_score = fmean((row.probability - row.won) ** 2 for row in test_rows)
    assert brier_score < base_rate * (1 - base_rate)
    assert (
        brier_score
        < fmean((row.first_price - row.won) ** 2 for row in test_rows) + 0.005
    )

    rerun_df = predict_outcomes(events.repartition(5), SETTLEMENT_CUTOFF)
    assert values(rerun_df, "slug", "probability") == values(
        predictions, "slug", "probability"
    )


def test_outcome_model_corrects_for_underpricing(spark):
    def make_event(slug, price, days_ago):
        time = NOW - timedelta(days=days_ago)
        return {
            "slug": slug,
            "doc_id": slug,
            "outcome_prices": f"[{price}]",
            "inserted_at": time,
        }

    rows = [
        make_event(str(n), price, age)
        for n in range(200)
        for price, age in [(0.2, 40), (1, 30)]
    ]
    events = create_df(
        spark, schemas.MARKET_EVENTS, [*rows, make_event("open", 0.2, 1)]
    )
    assert 0.8 < predict_outcomes(events, SETTLEMENT_CUTOFF).first().probability <= 1


def test_models_without_training_events(awkward_events):
    events = awkward_events.dropna(subset="inserted_at")
    categories = predict_categories(events, DISTANT_PAST)
    assert set(values(categories, "predicted", "confidence")) == {(None, None)}
    assert set(values(predict_volumes(events, DISTANT_PAST), "predicted")) == {None}
    outcomes = predict_outcomes(events, DISTANT_PAST)
    assert values(outcomes, "probability") == values(outcomes, "first_price")


def test_models_with_single_training_event(spark):
    early = {
        "end_date": datetime(2026, 1, 1),
        "inserted_at": datetime(2026, 1, 2),
        "volume_num": 1,
    }
    rows = [
        {"slug": "early", "title": "", "category": " Chess ", **early},
        {"slug": "late", "title": "12", "end_date": NOW, "inserted_at": NOW},
    ]
    events = create_df(spark, schemas.MARKET_EVENTS, rows)
    categories = predict_categories(events, CATEGORY_CUTOFF)
    assert values(categories, "predicted", "confidence") == [("chess", 1.0)]
    assert values(predict_volumes(events, SETTLEMENT_CUTOFF), "predicted") == [0.0]
