"""Explicit schemas for all input tables. No job uses schema inference."""

# Extracts from the order system, the outreach tools and the web shop.
SALES_SCHEMAS = {
    "accounts": """
        account_id BIGINT, account_name STRING, email STRING, phone STRING, segment STRING,
        region STRING, territory STRING, parent_id BIGINT, rep_id BIGINT, created_on DATE""",
    "products": """
        product_id BIGINT, product_name STRING, brand STRING, category STRING,
        list_price DECIMAL(15,2), description STRING""",
    "reps": "rep_id BIGINT, rep_name STRING, manager_id BIGINT, region STRING, left_on DATE",
    "order_headers": """
        order_id BIGINT, account_id BIGINT, rep_id BIGINT, channel STRING,
        ordered_at TIMESTAMP_NTZ, status STRING, total DECIMAL(15,2)""",
    "order_lines": """
        order_id BIGINT, line_no INT, product_id BIGINT, quantity INT, amount DECIMAL(15,2),
        discount DECIMAL(3,2), tax DECIMAL(3,2), return_flag STRING, shipped_on DATE,
        posted_on DATE, remark STRING""",
    "order_changes": """
        change_id BIGINT, order_id BIGINT, op STRING, changed_at TIMESTAMP_NTZ,
        received_at TIMESTAMP_NTZ, account_id BIGINT, rep_id BIGINT, channel STRING,
        ordered_at TIMESTAMP_NTZ, status STRING, total DECIMAL(15,2)""",
    "order_inbox": """
        record_id BIGINT, file_name STRING, line_no INT, file_format STRING, payload STRING,
        received_at TIMESTAMP_NTZ""",
    "shop_events": """
        event_id BIGINT, account_id BIGINT, event_type STRING, event_time TIMESTAMP_NTZ,
        received_at TIMESTAMP_NTZ, product_id BIGINT, source STRING, value DECIMAL(15,2),
        props STRING""",
    "campaigns": """
        campaign_id BIGINT, campaign_name STRING, channel STRING, starts_on DATE, ends_on DATE,
        attempt_cost DECIMAL(15,2)""",
    "campaign_members": "campaign_id BIGINT, account_id BIGINT, holdout BOOLEAN",
    "contact_attempts": """
        attempt_id BIGINT, account_id BIGINT, campaign_id BIGINT, rep_id BIGINT, channel STRING,
        started_at TIMESTAMP_NTZ, received_at TIMESTAMP_NTZ, duration_s INT, outcome STRING,
        callback_at TIMESTAMP_NTZ, note STRING""",
    "consent_log": "account_id BIGINT, channel STRING, allowed BOOLEAN, recorded_at TIMESTAMP_NTZ",
    "product_costs": "product_id BIGINT, valid_from DATE, unit_cost DECIMAL(15,2)",
    "rep_quotas": """
        quota_id BIGINT, rep_id BIGINT, month DATE, account_id BIGINT, amount DECIMAL(15,2)""",
}

# The wholesale ledger: a TPC-H-style star schema, with monetary values stored as doubles.
LEDGER_SCHEMAS = {
    "region": "r_regionkey INT, r_name STRING",
    "nation": "n_nationkey INT, n_name STRING, n_regionkey INT",
    "customer": """
        c_custkey BIGINT, c_name STRING, c_nationkey INT, c_acctbal DOUBLE, c_mktsegment STRING""",
    "orders": """
        o_orderkey BIGINT, o_custkey BIGINT, o_orderstatus STRING, o_totalprice DOUBLE,
        o_orderdate TIMESTAMP_NTZ, o_orderpriority STRING""",
    "lineitem": """
        l_orderkey BIGINT, l_partkey BIGINT, l_suppkey BIGINT, l_linenumber INT,
        l_quantity DOUBLE, l_extendedprice DOUBLE, l_discount DOUBLE, l_tax DOUBLE,
        l_returnflag STRING, l_linestatus STRING, l_shipdate TIMESTAMP_NTZ""",
}

SCHEMAS = {**SALES_SCHEMAS, **LEDGER_SCHEMAS}
