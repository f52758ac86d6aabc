"""Test physical plans, job parameters and the CLI."""

import inspect
import json
import re
from datetime import date, datetime, timedelta

import pytest

from orderloom.catalog import JOBS
from orderloom.cli import build_parser, main
from orderloom.session import overridden
from orderloom.sources.stored import StoredTable
from tests.tables import load_dataframes, table


@pytest.fixture
def plan_of(spark, tiny, capsys):
    def explain_job(name: str) -> str:
        settings = {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
        }
        with overridden(spark, settings):
            JOBS[name](spark, tiny).explain()
        return capsys.readouterr().out

    return explain_job


@pytest.mark.parametrize(
    "name",
    [
        "open_sales_summary",
        "monthly_backlog",
        "daily_open_book",
        "rolling_active_customers",
        "monthly_customer_flows",
        "next_purchase_flows",
        "campaign_lift",
        "sales_audit",
        "last_touch",
    ],
)
def test_plan_has_no_broadcast_cartesian_product_or_python_udf(plan_of, name):
    assert not re.search("Broadcast|CartesianProduct|Python", plan_of(name))


def test_filters_are_pushed_down_to_scan(plan_of):
    plan = plan_of("open_sales_summary")
    pushed_filters = " ".join(re.findall(r"PushedFilters: \[(.*?)\], ReadSchema", plan))
    for expected in (
        "GreaterThanOrEqual(o_orderdate",
        "LessThan(o_orderdate",
        "In(o_orderstatus",
    ):
        assert expected in pushed_filters


def test_top_products_prunes_columns_and_applies_top_n_before_shuffle(plan_of):
    plan = plan_of("top_products")
    assert not re.search("remark|description|shipped_on|email", plan)
    assert re.search("WindowGroupLimit.*Partial", plan)


def test_fact_build_shuffles_remarks_only_for_orphan_rows(plan_of, monkeypatch):
    original_replace = StoredTable.replace

    def explain_and_replace(table, rows):
        rows.explain()
        return original_replace(table, rows)

    monkeypatch.setattr(StoredTable, "replace", explain_and_replace)
    orphans_plan, facts_plan = plan_of("sales_fact_build").split("== Physical Plan ==")[
        1:3
    ]
    join_subtree = orphans_plan.partition("BroadcastHashJoin")[2]
    assert "remark" in join_subtree and "hashpartitioning" not in join_subtree
    assert "order_lines" in facts_plan and "remark" not in facts_plan


def test_open_sales_summary_accepts_filter_parameters(spark, odd):
    rows = [
        (1, 1, "X", 10.005, datetime(2020, 1, 9)),
        (2, 1, "X", None, datetime(2020, 1, 10, 23, 59)),
        (3, 1, "X", 7.0, datetime(2020, 1, 8, 23, 59)),
        (4, 1, "O", 7.0, datetime(2020, 1, 10)),
    ]
    columns = "o_orderkey o_custkey o_orderstatus o_totalprice o_orderdate"
    tables = {
        **load_dataframes(spark, odd),
        "orders": table(spark, "orders", columns, *rows),
        "customer": table(spark, "customer", "c_custkey c_nationkey", (1, 3)),
    }
    params = {"as_of": date(2020, 1, 10), "days": 2, "open_statuses": ["X"]}
    result = JOBS["open_sales_summary"](spark, tables, **params)
    assert result.collect() == [("ASIA", None, 2, 1, 10.01)]


def test_activity_reports_are_consistent_for_custom_date_and_window(spark, odd):
    params = {"as_of": date(2025, 3, 31), "days": 45}
    state_counts = (
        JOBS["customer_lifecycle"](spark, odd, **params).toPandas().state.value_counts()
    )
    active_by_date = dict(
        JOBS["rolling_active_customers"](spark, odd, **params).collect()
    )
    flows = JOBS["monthly_customer_flows"](spark, odd, months=1, **params).toPandas()
    assert (
        active_by_date[params["as_of"]]
        == state_counts[["retained", "reactivated", "new"]].sum()
    )
    assert flows.groupby("to_state").accounts.sum().to_dict() == state_counts.to_dict()


def test_cli_runs_open_sales_summary_by_default(spark, tiny, capsys):
    main([tiny, "--as-of", "2000-12-31", "--days", "30", "--open-statuses", "O"])
    assert "open_orders" in capsys.readouterr().out


def test_cli_saves_result(spark, tiny, tmp_path):
    main(
        [
            "order_aging",
            tiny,
            "--edges",
            "7",
            "--save",
            f"{tmp_path}/aging",
            "--format",
            "json",
        ]
    )
    text = "".join(path.read_text() for path in tmp_path.glob("aging/*.json"))
    assert {json.loads(line)["bucket"] for line in text.splitlines()} == {"0-6", "7+"}


def test_every_job_parameter_has_cli_option():
    parser = build_parser()
    for name, job in JOBS.items():
        options = vars(parser.parse_args([name, "folder"]))
        assert set(inspect.signature(job).parameters) - set(options) == {"spark"}
    assert parser.parse_args(
        ["last_touch", "folder", "--within", "36h"]
    ).within == timedelta(1.5)


def test_parameter_without_default_is_required_cli_option():
    def job(spark, data, *, manifest: str):
        """Stub job with a required parameter."""

    parser = build_parser({"job": job})
    assert parser.parse_args(["job", "folder", "--manifest", "kept"]).manifest == "kept"
    with pytest.raises(SystemExit):
        parser.parse_args(["job", "folder"])
