"""Model tests: accuracy on held-out time periods and absence of data leakage."""

import random
from datetime import date
from itertools import product
from math import exp

import pandas as pd
import pytest
from pyspark.sql import functions as F

from orderloom.catalog import JOBS
from orderloom.models.clusters import _fit_centroids, customer_clusters
from orderloom.models.customers import customer_value_forecast, lapse_risk
from orderloom.models.demand import demand_forecast
from orderloom.models.planning import contact_plan
from orderloom.models.regression import fit_glm
from orderloom.models.response import campaign_uplift, contact_response
from orderloom.models.shipping import shipment_forecast
from orderloom.models.tastes import (
    recommend_unpurchased_products,
    lookalike_accounts,
    product_recommendations,
)
from orderloom.operators.knapsack import choose_within_limits
from tests import scoring
from tests.compare import assert_matches_sql, assert_same_rows, connect_duckdb
from tests.odd_data import EdgeCaseDataGenerator, write_tables
from tests.tables import create_df, load_dataframes


def test_logistic_regression_handles_highly_skewed_weights(spark):
    def true_probability(x: int) -> float:
        return 1 / (1 + exp(1 - 0.5 * x))

    rows = [(x, True, 10.0 ** (2 * x + 4) * true_probability(x)) for x in range(5)]
    rows += [
        (x, False, 10.0 ** (2 * x + 4) * (1 - true_probability(x))) for x in range(5)
    ]
    train_df = create_df(spark, "x BIGINT, hit BOOLEAN, times DOUBLE", rows)
    prediction = fit_glm(
        train_df, [F.col("x")], "hit", "binomial", weight=F.col("times"), ridge=1e-6
    )
    for x, estimate in train_df.select("x", prediction).collect():
        assert estimate == pytest.approx(true_probability(x), abs=0.01)


def test_lapse_risk_beats_recency_baseline(spark, small):
    result = lapse_risk(spark, small).toPandas()
    model_auc, baseline_auc = scoring.churn_auc_scores(result, small, date(2025, 4, 1))
    assert model_auc > baseline_auc
    assert result.risk.mean() == pytest.approx(result.lapsed.mean(), abs=0.1)


def seeded_random_sql(*exprs: str):
    """Return a deterministic pseudo-random column in [0, 1) by hashing the SQL expressions."""
    return F.expr(f"pmod(xxhash64({', '.join(exprs)}), 100000) / 100000")


def test_lapse_risk_learns_effect_of_rarest_of_forty_segments(spark):
    segment = F.expr("if(account_id < 40, 'rare', concat('common ', account_id % 39))")
    accounts = spark.range(4000).toDF("account_id").withColumn("segment", segment)
    start, end = (
        F.lit(day).cast("timestamp_ntz") for day in ("2023-06-15", "2025-03-15")
    )
    months = F.sequence(start, end, F.expr("INTERVAL 1 MONTH"))
    headers = (
        accounts.withColumn("ordered_at", F.explode(months))
        .where(
            seeded_random_sql("account_id", "ordered_at")
            < F.when(segment == "rare", 0.6).otherwise(0.15)
        )
        .select("account_id", "ordered_at", F.expr("10.00 AS total"))
    )
    # Two new accounts with an identical single order differ only by segment.
    new_accounts = create_df(
        spark, "account_id BIGINT, segment STRING", [(-1, "rare"), (-2, "common 9")]
    )
    first_orders = new_accounts.selectExpr(
        "account_id", "TIMESTAMP_NTZ '2025-03-15'", "10.00"
    )
    tables = {
        "accounts": accounts.union(new_accounts),
        "order_headers": headers.union(first_orders),
    }
    risks = dict(
        lapse_risk(spark, tables).where("account_id < 0").drop("lapsed").collect()
    )
    assert risks[-1] < risks[-2] - 0.2


def test_value_forecast_beats_previous_half_year_baseline(spark, small):
    result = customer_value_forecast(spark, small).toPandas()
    model_error, baseline_error = scoring.value_forecast_errors(
        result, small, date(2024, 12, 31)
    )
    assert model_error < baseline_error
    assert result.predicted.sum() == pytest.approx(result.actual.sum(), rel=0.25)


def test_value_forecast_trains_on_multi_year_history(spark):
    # One segment ordered frequently and the other rarely. Both stopped ordering in mid-2022.
    accounts = spark.range(-2, 400).selectExpr(
        "id AS account_id", "string(pmod(id, 2)) AS segment"
    )
    start, end = (
        F.lit(day).cast("timestamp_ntz") for day in ("2020-01-15", "2022-06-15")
    )
    months = F.explode(F.sequence(start, end, F.expr("INTERVAL 1 MONTH")))
    orders = accounts.where("account_id >= 0").select(
        "account_id", months.alias("ordered_at")
    )
    orders = orders.where(
        seeded_random_sql("account_id", "ordered_at")
        < F.expr("0.05 + account_id % 2 * 0.5")
    )
    first_orders = accounts.where("account_id < 0").selectExpr(
        "account_id", "TIMESTAMP_NTZ '2024-12-15'"
    )
    headers = orders.union(first_orders).withColumn("total", F.expr("10.00"))
    forecast = customer_value_forecast(
        spark, {"accounts": accounts, "order_headers": headers}
    )
    predictions = dict(forecast.where("account_id < 0").drop("actual").collect())
    assert predictions[-1] > 1.5 * predictions[-2] > 0


def test_contact_response_beats_channel_average_baseline(spark, small):
    model_loss, baseline_loss = scoring.response_log_losses(
        contact_response(spark, small).toPandas(), small
    )
    assert model_loss < baseline_loss


def test_higher_predicted_uplift_has_higher_observed_lift(spark, medium):
    top_lift, bottom_lift = scoring.observed_lifts(
        campaign_uplift(spark, medium).toPandas()
    )
    assert top_lift > bottom_lift


def test_uplift_separates_top_and_bottom_halves_on_large_independent_sample(spark):
    # Targeting raises the 20% order probability by 0 to 9 percentage points, depending on segment.
    members = spark.range(120_000).selectExpr(
        "id AS account_id", "id % 2 AS campaign_id"
    )
    attributes = {
        "kind": F.expr("account_id DIV 2 % 4"),
        "holdout": seeded_random_sql("account_id") < 0.2,
    }
    members = members.withColumns(attributes)
    campaign_rows = [(0, "sms", date(2024, 9, 1)), (1, "sms", date(2025, 3, 1))]
    campaigns = create_df(
        spark, "campaign_id BIGINT, channel STRING, starts_on DATE", campaign_rows
    )
    buyers = members.where(
        seeded_random_sql("1", "account_id")
        < F.expr("0.2 + if(holdout, 0, kind * 0.03)")
    )
    tables = {
        "accounts": members.selectExpr("account_id", "string(kind) AS segment"),
        "campaigns": campaigns,
        "campaign_members": members.select("campaign_id", "account_id", "holdout"),
        "order_headers": buyers.join(campaigns, "campaign_id").selectExpr(
            "account_id",
            "CAST(starts_on AS TIMESTAMP_NTZ) AS ordered_at",
            "10.00 AS total",
        ),
    }
    result = campaign_uplift(spark, tables).toPandas()
    top_lift, bottom_lift = scoring.observed_lifts(result)
    assert len(result) == 60_000 and top_lift - bottom_lift >= 0.03


def test_demand_forecast_uses_long_history_and_stays_flat_on_short_history(spark):
    def run_forecast(num_weeks: int, quantity_sql: str) -> list[float]:
        orders = spark.range(1, num_weeks + 1).selectExpr(
            "id AS order_id",
            "TIMESTAMP_NTZ '2025-03-31' - id * INTERVAL 7 DAYS AS ordered_at",
        )
        constant_cols = [
            "1 line_no",
            "1 product_id",
            "1 amount",
            "0 discount",
            "'N' return_flag",
        ]
        tables = {
            "order_headers": orders,
            "order_lines": orders.selectExpr(
                "order_id", f"{quantity_sql} AS quantity", *constant_cols
            ),
            "products": create_df(
                spark, "product_id BIGINT, category STRING", [(1, "tools")]
            ),
        }
        return [
            row.forecast
            for row in demand_forecast(spark, tables).orderBy("week").collect()
        ]

    assert run_forecast(160, "if(order_id > 110, 10, 100)")[-1] > 102
    assert run_forecast(8, "140 - 10 * order_id") == pytest.approx([100] * 13, rel=0.1)


def test_shipment_forecast_beats_observed_ship_rates_by_age(spark, medium):
    ages = spark.read.parquet(f"{medium}/order_headers.parquet").selectExpr(
        "order_id", "least(datediff(DATE '2025-06-30', ordered_at) DIV 30, 3) AS age"
    )
    result = shipment_forecast(spark, medium).join(ages, "order_id").toPandas()
    ship_rates = result.groupby(["horizon_days", "age"]).shipped.transform("mean")
    brier_score = ((result.probability - result.shipped) ** 2).mean()
    assert brier_score < 0.9 * (ship_rates * (1 - ship_rates)).mean()
    probs = result.set_index(
        ["order_id", "line_no", "horizon_days"]
    ).probability.unstack()
    assert (
        len(probs) >= 2000 and ((probs[3] <= probs[7]) & (probs[7] <= probs[30])).all()
    )


def test_shipment_forecast_covers_unshipped_lines_without_leakage(spark, odd):
    unshipped_sql = """
        SELECT DISTINCT order_id, line_no, horizon_days,
               coalesce(shipped_on <= DATE '2025-06-30' + horizon_days, false) AS shipped
        FROM order_lines JOIN order_headers USING (order_id), unnest([3, 7, 30]) h (horizon_days)
        WHERE ordered_at < '2025-07-01' AND coalesce(shipped_on > '2025-06-30', true)"""
    tables = load_dataframes(spark, odd)
    full_result = shipment_forecast(spark, tables).where("probability BETWEEN 0 AND 1")
    assert assert_matches_sql(full_result.drop("probability"), unshipped_sql, odd) > 0
    masked_ship_date = F.expr("if(shipped_on <= '2025-06-30', shipped_on, NULL)")
    lines = tables["order_lines"].withColumns(
        {"shipped_on": masked_ship_date, "return_flag": F.lit("R")}
    )
    headers = tables["order_headers"].where("ordered_at < '2025-07-01'").drop("status")
    tables |= {"order_lines": lines.repartition(3), "order_headers": headers}
    masked_result = shipment_forecast(spark, tables)
    assert_same_rows(
        masked_result.drop("shipped").collect(), full_result.drop("shipped").collect()
    )


def test_demand_forecast_beats_previous_quarter_mean_baseline(spark, medium):
    result = demand_forecast(spark, medium).toPandas()
    model_error, baseline_error = scoring.demand_forecast_errors(
        result, medium, date(2025, 3, 31)
    )
    assert model_error < baseline_error
    assert set(result.groupby("category").week.nunique()) == {13}


def test_recommendations_beat_best_seller_baseline(spark, small):
    result = product_recommendations(spark, small).toPandas()
    model_hits, baseline_hits = scoring.recommendation_hits(result, small)
    assert model_hits >= 1.2 * baseline_hits


def test_recommendations_return_up_to_ten_unpurchased_products(spark, odd, spread):
    sql = """
        SELECT account_id, list(DISTINCT product_id)
        FROM order_lines JOIN order_headers USING (order_id) JOIN products USING (product_id)
        WHERE account_id IS NOT NULL AND ordered_at::DATE <= '2025-04-01'
        GROUP BY account_id"""
    purchases = dict(connect_duckdb(odd).sql(sql).fetchall())
    result = product_recommendations(spark, odd).toPandas().sort_values("rank")
    assert set(result.account_id) <= purchases.keys()
    for account, products in purchases.items():
        offers = result[result.account_id == account]
        unpurchased = set(range(1, 25)) - set(products)
        assert list(offers["rank"]) == list(range(1, min(10, len(unpurchased)) + 1))
        assert offers.product_id.is_unique and set(offers.product_id) <= unpurchased
        assert offers.score.is_monotonic_decreasing and offers.score.between(0, 1).all()


def test_top_recommendation_has_highest_expected_value_in_catalog(spark, tiny):
    sql = """
        WITH bought AS (
            SELECT DISTINCT order_id, line_no, account_id, product_id, {'is': category} AS shelf
            FROM order_lines JOIN order_headers USING (order_id) JOIN products USING (product_id)
            WHERE account_id IS NOT NULL AND ordered_at < '2025-07-01'
        ), stock AS (
            SELECT product_id, {'is': category} AS shelf, coalesce(list_price, 0) AS price,
                   1 + coalesce(uses, 0) AS sold,
                   sold / sum(sold) OVER (PARTITION BY category) AS of_shelf,
                   sold / sum(sold) OVER () AS of_all
            FROM products
            LEFT JOIN (SELECT product_id, count(*) AS uses FROM bought GROUP BY ALL)
                USING (product_id)
        ), tastes AS (
            SELECT account_id, shelf, count(*) AS own FROM bought GROUP BY ALL
        ), personal AS (
            SELECT sum(own * (own - 1)) / nullif(sum(own) * (sum(own) - 1), 0) AS agreement
            FROM tastes GROUP BY account_id
        ), pooled AS (
            SELECT sum(own * (own - 1)) / (sum(own) * (sum(own) - 1)) AS by_chance
            FROM (SELECT count(*) AS own FROM bought GROUP BY shelf)
        ), general AS (
            SELECT round((1 - avg(agreement)) / (avg(agreement) - max(by_chance)), 6) AS pull
            FROM personal, pooled
        )
        SELECT account_id,
               max(price * (coalesce(own, 0) * of_shelf + pull * of_all) / (lines + pull)) AS score
        FROM (SELECT account_id, count(*) AS lines FROM bought GROUP BY ALL)
        CROSS JOIN stock
        CROSS JOIN general
        LEFT JOIN tastes USING (account_id, shelf)
        ANTI JOIN bought USING (account_id, product_id)
        GROUP BY account_id"""
    offers = recommend_unpurchased_products(
        spark, tiny, date(2025, 6, 30), 1, F.expr("coalesce(list_price, 0)")
    )
    assert assert_matches_sql(offers.select("account_id", "score"), sql, tiny) > 100


@pytest.mark.parametrize("data, every", [("odd", 1), ("medium", 10)])
def test_lookalikes_approximate_exact_nearest_neighbours(spark, request, data, every):
    folder = request.getfixturevalue(data)
    result = lookalike_accounts(spark, folder).toPandas()
    assert scoring.lookalike_quality(result, folder, every) >= 0.95


def test_clusters_have_lower_inertia_than_any_quintile_split(spark, small):
    result = customer_clusters(spark, small).toPandas()
    nearest_centroid_rate, inertia, baseline_inertia = scoring.cluster_quality(result)
    assert set(result.cluster) == set(range(5))
    assert nearest_centroid_rate >= 0.9 and inertia < baseline_inertia


def test_centroids_equal_exact_cluster_means(spark):
    buyers = create_df(
        spark, "x DOUBLE", [(0.0011,)] * 3 + [(0.0051,), (9.0002,), (9.0006,)]
    )
    (low,), (high,) = _fit_centroids(buyers, [F.col("x")], clusters=2, seed=1)
    assert (low, high) == pytest.approx((0.0021, 9.0004), abs=1e-6)


@pytest.mark.parametrize(
    "name, known_until, outcomes, bounds",
    [
        ("lapse_risk", "2025-04-02", ["lapsed"], "risk BETWEEN 0 AND 1"),
        (
            "customer_value_forecast",
            "2025-01-01",
            ["actual"],
            "predicted BETWEEN 0 AND 1e9",
        ),
        ("demand_forecast", "2025-03-31", ["actual"], "forecast BETWEEN 0 AND 1e9"),
        ("product_recommendations", "2025-04-02", [], "score BETWEEN 0 AND 1"),
        ("customer_clusters", "2025-07-01", [], "cluster BETWEEN 0 AND 4"),
        (
            "campaign_uplift",
            "2025-06-01",
            ["holdout", "bought"],
            "uplift BETWEEN -1 AND 1",
        ),
        (
            "contact_response",
            "2025-06-20",
            ["reached"],
            "probability > 0 AND probability < 1",
        ),
    ],
)
def test_predictions_ignore_future_data_and_partitioning(
    spark, odd, name, known_until, outcomes, bounds
):
    tables = load_dataframes(spark, odd)
    masked_outcome = F.expr("if(started_at >= '2025-04-01', left(outcome, 0), outcome)")
    masked_tables = {
        **tables,
        "order_headers": tables["order_headers"]
        .where(F.col("ordered_at") < known_until)
        .withColumn("status", F.lit("?")),
        "contact_attempts": tables["contact_attempts"].withColumn(
            "outcome", masked_outcome
        ),
        "campaign_members": tables["campaign_members"].withColumn(
            "holdout", F.col("holdout") != (F.col("campaign_id") > 2)
        ),
    }
    masked_tables = {table: df.repartition(3) for table, df in masked_tables.items()}
    expected = JOBS[name](spark, tables).drop(*outcomes).collect()
    assert expected
    assert_same_rows(
        JOBS[name](spark, masked_tables).drop(*outcomes).where(bounds).collect(),
        expected,
    )


def find_constraint_violations(plan: pd.DataFrame, folder: str) -> list[tuple]:
    connection = connect_duckdb(folder)
    connection.register("plan", plan)
    return connection.sql(
        """
        SELECT 'refused', account_id FROM plan JOIN consent_log USING (account_id, channel)
        WHERE recorded_at::DATE <= '2025-06-30'
        GROUP BY account_id HAVING NOT first(allowed ORDER BY recorded_at DESC, allowed)
        UNION ALL
        SELECT 'resting', account_id FROM plan JOIN contact_attempts USING (account_id)
        WHERE started_at::DATE BETWEEN '2025-06-24' AND '2025-06-30'
        UNION ALL
        SELECT 'held out', account_id
        FROM plan JOIN campaign_members USING (account_id) JOIN campaigns USING (campaign_id)
        WHERE holdout AND starts_on <= '2025-06-30' AND (ends_on > '2025-06-30' OR ends_on IS NULL)
        UNION ALL
        SELECT 'no address', account_id FROM plan JOIN accounts USING (account_id)
        WHERE if(channel = 'email', email LIKE '%@%', regexp_matches(phone, '[1-9]')) IS NOT TRUE
        UNION ALL
        SELECT 'no seller', account_id FROM plan LEFT JOIN reps USING (rep_id)
        WHERE channel = 'phone' AND (rep_name IS NULL OR left_on <= '2025-06-30')
        UNION ALL
        SELECT 'no offer', account_id FROM plan ANTI JOIN products USING (product_id)"""
    ).fetchall()


def test_contact_plan_uses_budget_and_satisfies_constraints(spark, small):
    uncapped_plan = contact_plan(
        spark, small, budget=float("inf"), seller_minutes=10
    ).toPandas()
    budget = uncapped_plan.cost.sum().item() / 2
    plan = contact_plan(spark, small, budget=budget, seller_minutes=10).toPandas()
    assert set(uncapped_plan.channel) == {"phone", "email", "sms"}
    for contacts in (uncapped_plan, plan):
        assert find_constraint_violations(contacts, small) == []
        assert contacts.account_id.is_unique and (contacts.expected_gain > 0).all()
        assert (contacts.groupby("rep_id").minutes.sum() <= 10).all()
    assert budget - uncapped_plan.cost.max() < plan.cost.sum() <= budget
    assert plan.expected_gain.sum() > uncapped_plan.expected_gain.sum() / 2


def test_choose_within_limits_matches_brute_force(spark):
    # Each of the two reps has capacity for one call. The highest-gain calls cost by far the most.
    rng = random.Random(0)
    budget = 8
    option_groups = []
    for account in range(8):
        call = (20, 30.0) if account < 2 else (2, rng.uniform(14, 20))
        message = (1, rng.uniform(1, 3))
        options = [
            (account, "phone", account % 2, *call),
            (account, "sms", None, *message),
        ]
        option_groups.append([*options, None])

    def total_gain(plan) -> float:
        selected = [option for option in plan if option]
        rep_ids = [option[2] for option in selected if option[2] is not None]
        is_feasible = (
            len(rep_ids) == len(set(rep_ids))
            and sum(option[3] for option in selected) <= budget
        )
        return sum(option[4] for option in selected) if is_feasible else 0

    schema = "account BIGINT, channel STRING, rep BIGINT, cost BIGINT, gain DOUBLE"
    options = create_df(
        spark, schema, [option for group in option_groups for option in group if option]
    )
    chosen = choose_within_limits(
        options, "account", "channel", budget, "rep", 1
    ).collect()
    assert total_gain(chosen) == pytest.approx(
        max(map(total_gain, product(*option_groups)))
    )


def test_contact_plan_satisfies_constraints_on_edge_case_data(spark, tmp_path):
    rows = EdgeCaseDataGenerator(1).tables()
    # Hold out only accounts that never order, so targeting appears cost-effective. No campaign
    # here has an end date, so all of those accounts are still excluded from contact.
    for member in rows["campaign_members"]:
        member["holdout"] = member["account_id"] > 52
    folder = write_tables(tmp_path, **rows)
    tables = load_dataframes(spark, folder)
    plan = contact_plan(spark, tables, budget=3.0).toPandas()
    assert len(plan) > 0
    assert find_constraint_violations(plan, folder) == []
    assert plan.account_id.is_unique and plan.cost.sum() <= 3

    tables["products"] = tables["products"].withColumn(
        "list_price", F.col("list_price") * 0
    )
    zero_price_plan = contact_plan(spark, tables, budget=3.0).toPandas()
    assert zero_price_plan.expected_gain.sum() < plan.expected_gain.sum()
