"""Verify that task memory, broadcast sizes and pass counts stay bounded as the data grows."""

import re
from datetime import date, datetime
from math import log
from unittest import mock

import numpy as np
import pytest
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from orderloom.models import regression
from orderloom.models.shipping import shipment_forecast
from orderloom.models.tastes import product_recommendations
from orderloom.plans.accounts.matching import fuzzy_account_matching
from orderloom.plans.facts import deduplicate_lines
from orderloom.plans.offers.baskets import encode_categories, next_purchase_flows
from orderloom.plans.warehouse.quality import sales_audit
from orderloom.session import overridden
from tests.compare import assert_same_rows
from tests.tables import table

SMALL_TASKS_CONF = {
    "spark.orderloom.taskRows": "40",
    "spark.orderloom.minHotRows": "100",
}


@pytest.fixture
def run(spark, monkeypatch, capsys):
    """Provide a job runner that returns the rows and the plans of all writes and the result."""
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, path):
        writer._df.explain()
        original_write(writer, path)

    def run_and_capture_plans(job, tables: dict, settings: dict) -> tuple[list, str]:
        with overridden(spark, settings):
            result = job(spark, tables)
            result.explain()
            return result.collect(), capsys.readouterr().out

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    return run_and_capture_plans


def get_shuffle_task_counts(key: str, plans: str) -> list[int]:
    """Return the task count of each shuffle partitioned only by `key`, in top-down plan order."""
    return [
        int(tasks)
        for tasks in re.findall(rf"hashpartitioning\({key}#\w+, (\d+)\)", plans)
    ]


def test_fuzzy_matching_does_not_broadcast_accounts_or_keys(spark, run):
    # Synthetic test data.
    rows = [
        (account, f"Corner Store {account % 10}", date(2020, 1, 1))
        for account in range(20)
    ]
    tables = {
        "accounts": table(
            spark, "accounts", "account_id account_name created_on", *rows
        )
    }
    matches, plans = run(fuzzy_account_matching, tables, SMALL_TASKS_CONF)
    assert_same_rows(
        [row[:2] for row in matches],
        [(original + 10, original) for original in range(10)],
    )
    assert set(re.findall(r"BroadcastHashJoin \[(\w+)#", plans)) == {"area"}
    assert max(get_shuffle_task_counts("key", plans)) == 20 * 12 * 3 / 40


def create_sales_tables(spark, num_orders: int) -> dict:
    """Create valid sales tables; each order has its own account and two lines in one category."""
    ids = range(num_orders)
    lines = [
        (order, line, (order + 2 * line) % 30, 5) for order in ids for line in (1, 2)
    ]
    headers = [(order, order, datetime(2025, 1, 1), 10) for order in ids]
    table_specs = {
        "order_lines": ("order_id line_no product_id amount", *lines),
        "order_headers": ("order_id account_id ordered_at total", *headers),
        "products": (
            "product_id category",
            *[(item, f"C{item % 2}") for item in range(30)],
        ),
        "accounts": ("account_id", *zip(ids)),
        "reps": ("rep_id", (1,)),
    }
    return {name: table(spark, name, *spec) for name, spec in table_specs.items()}


@pytest.mark.parametrize("orders", [200, 400])
def test_line_deduplication_keeps_partition_sizes_bounded(spark, orders):
    lines = create_sales_tables(spark, orders)["order_lines"]
    with overridden(spark, SMALL_TASKS_CONF):
        partition_counts = (
            deduplicate_lines(lines.union(lines))
            .groupBy(F.spark_partition_id())
            .count()
        )
        sizes = [size for _, size in partition_counts.collect()]
    assert sum(sizes) == 2 * orders and max(sizes) <= 40


@pytest.mark.parametrize("broadcast", ["10m", "-1"])
def test_recommendation_scoring_tasks_scale_with_candidate_count(spark, run, broadcast):
    tables = create_sales_tables(spark, 40)
    expected, _ = run(product_recommendations, tables, {})
    settings = SMALL_TASKS_CONF | {"spark.sql.autoBroadcastJoinThreshold": broadcast}
    recommendations, plans = run(product_recommendations, tables, settings)
    assert len(recommendations) == 40 * 10
    assert_same_rows(recommendations, expected)
    scoring_plan = plans.rpartition("== Physical Plan ==")[2]
    assert set(get_shuffle_task_counts("account_id", scoring_plan)) == {
        40 * 2 * 10 / 40
    }


@pytest.mark.parametrize("family", ["binomial", "poisson"])
def test_warm_started_glm_matches_full_fit_in_fewer_passes(spark, monkeypatch, family):
    # Positive labels are very rare in old rows, which slows convergence, and sampling misses them.
    examples = spark.range(0, 4000, 1, 2).selectExpr(
        "id % 7 AS x",
        "id >= 3000 AS old",
        "1 + id % 3 AS times",
        "if(id >= 3000, id = 3500, pmod(hash(id), 10) <= id % 7) AS hit",
    )
    original_fit = GeneralizedLinearRegression.fit
    training_sizes = []

    def record_size_and_fit(estimator, df):
        training_sizes.append(df.count())
        return original_fit(estimator, df)

    def fit_and_predict() -> list[float]:
        features = [F.col("x"), F.col("old")]
        prediction = regression.fit_glm(
            examples, features, "hit", family, weight=F.col("times")
        )
        return [row[0] for row in examples.select(prediction).collect()]

    expected = fit_and_predict()
    monkeypatch.setattr(GeneralizedLinearRegression, "fit", record_size_and_fit)
    monkeypatch.setattr(regression, "MANY_EXAMPLES", 1000)
    monkeypatch.setattr(regression, "START_EXAMPLES", 400)
    with mock.patch.object(
        regression, "_loss_at", wraps=regression._loss_at
    ) as loss_spy:
        assert fit_and_predict() == pytest.approx(expected, abs=1e-5)
    assert max(training_sizes) < 500 and loss_spy.call_count <= 7


def test_newton_refinement_converges_from_poor_initial_guess(spark):
    examples = spark.range(0, 1000, 1, 1).selectExpr(
        "double(id % 2) AS x", "double(id % 10 < 3) AS label", "1d AS weight"
    )
    coefs = regression._refine_with_newton(
        examples, ["x"], "binomial", 1e-9, np.array([0.0, -9.0])
    )
    assert coefs == pytest.approx([log(2 / 3), log(1 / 4) - log(2 / 3)], abs=1e-6)


def test_backlog_plans_avoid_broadcast_and_sort_aggregation(spark, run):
    forecast, plans = run(shipment_forecast, create_sales_tables(spark, 10), {})
    assert len(forecast) == 10 * 2 * 3
    backlog_plans = [
        plan for plan in plans.split("== Physical Plan ==") if "max(order_id" in plan
    ]
    assert len(backlog_plans) == 2
    assert not re.search(
        r"SortAggregate|BroadcastHashJoin \[(order_id|state)", "".join(backlog_plans)
    )


@pytest.mark.parametrize("broadcast", ["10m", "-1"])
def test_sales_audit_aggregation_tasks_scale_with_line_count(spark, run, broadcast):
    tables = create_sales_tables(spark, 300)
    tables["order_lines"] = tables["order_lines"].union(tables["order_lines"])
    tables["products"] = tables["products"].filter("product_id > 0")
    settings = SMALL_TASKS_CONF | {"spark.sql.autoBroadcastJoinThreshold": broadcast}
    audit_rows, plans = run(sales_audit, tables, settings)
    failed_rules = {rule: violations for rule, violations in audit_rows if violations}
    assert failed_rules == {"surplus_line_rows": 600, "unknown_product": 20}
    assert set(get_shuffle_task_counts("order_id", plans)) == {1200 / 40}
    assert not re.search(r"hashpartitioning\(order_id#\w+, [a-z]", plans)


def test_purchase_flows_preaggregate_category_codes_before_account_shuffle(spark, run):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    _, plans = run(next_purchase_flows, create_sales_tables(spark, 10), settings)
    upstream_plan = plans.partition("Exchange hashpartitioning(account_id")[2]
    assert re.findall(r"partial_collect_set\((\w+)#", upstream_plan) == ["code"]
    assert "Broadcast" not in plans


@pytest.mark.parametrize(
    "count, kind",
    [
        (0, "tinyint"),
        (127, "tinyint"),
        (128, "smallint"),
        (32767, "smallint"),
        (32768, "int"),
    ],
)
def test_category_codes_use_smallest_integer_type(spark, count, kind):
    products = spark.range(2 * count).selectExpr(
        "id AS product_id", "string(id div 2) AS category"
    )
    encoded = encode_categories(products)
    assert dict(encoded.dtypes)["code"] == kind and encoded.count() == 2 * count
    codes = [
        code for _, code in encoded.select("category", "code").distinct().collect()
    ]
    assert sorted(codes) == list(range(1, count + 1))
