"""DuckDB reference queries that produce the expected results for the warehouse tests.

Surrogate key values are arbitrary, so these queries omit them.
"""

from tablewright.plans.duckdb_sql import entries


def _validity_periods(select_list: str, start: str = "1900-01-01") -> str:
    """Return SQL for customer versions, tracking the country and credit card in ``select_list``."""
    return f"""
        SELECT customerid, country, creditcard, edited_at AS valid_from,
            lead(edited_at) OVER (PARTITION BY customerid ORDER BY edited_at) AS valid_to
        FROM (
            SELECT * FROM (
                SELECT customerid, {select_list}, edited_at, op
                FROM ({entries("store_customers", "customerid", "country, creditcard", start)})
                QUALIFY row_number() OVER (
                    PARTITION BY customerid, edited_at ORDER BY edit_id DESC NULLS LAST) = 1)
            WINDOW w AS (PARTITION BY customerid ORDER BY edited_at)
            QUALIFY op = 'delete' OR lag(op, 1, 'delete') OVER w = 'delete'
                OR country IS DISTINCT FROM lag(country) OVER w
                OR creditcard IS DISTINCT FROM lag(creditcard) OVER w)
        QUALIFY op <> 'delete'"""


def _coalesce_unknown(*columns: str) -> str:
    return ", ".join(f"coalesce({name}, 'Unknown') AS {name}" for name in columns)


def _date_key(date_expr: str, alias: str = "date_key") -> str:
    return f"coalesce(strftime({date_expr}, '%Y%m%d')::INT, -1) AS {alias}"


def _audit_rule_query(rule_kind: str, column: str, violations_template: str) -> str:
    return f"""
        SELECT '{rule_kind}' AS rule_kind, '{column}' AS column_name, count(*) AS checked_rows,
            {violations_template.format(c=column)} AS violations, violations = 0 AS passed
        FROM {column.split(".")[0]}"""


def _orphan_count(parent_column: str) -> str:
    table = parent_column.split(".")[0]
    return f"count({{c}}) FILTER (NOT EXISTS (SELECT 1 FROM {table} WHERE {parent_column} = {{c}}))"


_NULL_COUNT = "count(*) - count({c})"
_DUPLICATE_COUNT = "count({c}) - count(DISTINCT {c})"

KEY_AUDIT = " UNION ALL ".join(
    [
        _audit_rule_query("not_null", "store_orders.orderdate", _NULL_COUNT),
        _audit_rule_query("not_null", "store_orders.customerid", _NULL_COUNT),
        _audit_rule_query("not_null", "store_customers.country", _NULL_COUNT),
        _audit_rule_query("not_null", "store_customers.creditcard", _NULL_COUNT),
        _audit_rule_query("unique", "store_orders.orderid", _DUPLICATE_COUNT),
        _audit_rule_query("unique", "store_customers.customerid", _DUPLICATE_COUNT),
        _audit_rule_query("unique", "phone_specs.id", _DUPLICATE_COUNT),
        _audit_rule_query("unique", "phone_listings.id", _DUPLICATE_COUNT),
        _audit_rule_query(
            "foreign_key",
            "store_orders.customerid",
            _orphan_count("store_customers.customerid"),
        ),
        _audit_rule_query(
            "foreign_key", "phone_specs.phone_id", _orphan_count("phone_listings.id")
        ),
        _audit_rule_query(
            "foreign_key",
            "phone_specs.price_range",
            _orphan_count("price_ranges.range_id"),
        ),
    ]
)

CALENDAR = f"""
    SELECT {_date_key("d")}, d::DATE AS calendar_date, year(d)::INT AS calendar_year,
        quarter(d)::INT AS calendar_quarter, month(d)::INT AS calendar_month,
        day(d)::INT AS day_of_month, isodow(d)::INT AS day_of_week, isodow(d) > 5 AS is_weekend,
        isoyear(d)::INT AS iso_year, week(d)::INT AS iso_week
    FROM (
        SELECT unnest(generate_series(min(orderdate), max(orderdate), INTERVAL 1 DAY)) AS d
        FROM store_orders)"""

CUSTOMER_MEMBERS = f"""
    SELECT customerid, {_coalesce_unknown("firstname", "lastname", "city", "country")} FROM store_customers"""

CUSTOMER_PERIODS = _validity_periods("country, creditcard")

_COALESCED_PERIODS = _validity_periods(_coalesce_unknown("country", "creditcard"))

CUSTOMER_VERSIONS = f"""
    SELECT * REPLACE (coalesce(valid_to, '2200-01-01') AS valid_to), valid_to IS NULL AS is_current
    FROM ({_COALESCED_PERIODS})"""

CUSTOMERS_FROM_ALL_SOURCES = """
    SELECT 'store' AS source_system, customerid AS source_id, lastname AS customer_name, country
    FROM store_customers
    UNION ALL
    SELECT 'partner', c_custkey, c_name, n_name
    FROM customer LEFT JOIN nation ON c_nationkey = n_nationkey"""

MULTI_SOURCE_MEMBERS = f"""
    SELECT source_system, source_id, {_coalesce_unknown("customer_name", "country")},
        IF(source_system = 'store', 1, 2) AS first_load
    FROM ({CUSTOMERS_FROM_ALL_SOURCES})"""

INFERRED_MEMBERS = f"""
    SELECT customerid, min(entered_at) AS inferred_at, count(*) AS early_order_count,
        edited_at IS NOT NULL AS is_resolved, {_coalesce_unknown("country")}
    FROM store_orders ANTI JOIN store_customers USING (customerid) LEFT JOIN (
        SELECT customerid, edited_at, country FROM source_edits WHERE op <> 'delete'
        QUALIFY row_number() OVER (PARTITION BY customerid ORDER BY edited_at, edit_id DESC) = 1
    ) USING (customerid)
    WHERE customerid IS NOT NULL AND entered_at < coalesce(edited_at, 'infinity')
    GROUP BY ALL"""

ORDER_FACTS = f"""
    SELECT orderid, {_date_key("orderdate")}, coalesce(c.customerid, -1) AS customerid,
        {_coalesce_unknown("country", "city")}, netamount, tax, totalamount
    FROM store_orders o LEFT JOIN store_customers c ON o.customerid = c.customerid"""

ORDER_LINE_FACTS = f"""
    SELECT l_orderkey AS orderid, l_linenumber AS line_number, {_date_key("o_orderdate")},
        coalesce(p_brand, 'Unknown') AS brand, coalesce(p_type, 'Unknown') AS category,
        coalesce(c_mktsegment, 'Unknown') AS segment, l_quantity AS quantity,
        l_extendedprice AS amount
    FROM lineitem
    LEFT JOIN orders ON l_orderkey = o_orderkey
    LEFT JOIN part ON l_partkey = p_partkey
    LEFT JOIN customer ON o_custkey = c_custkey"""

_BACKDATED_PERIODS = _validity_periods(
    _coalesce_unknown("country", "creditcard"), start="-infinity"
)

_ORDERS_WITH_VERSIONS = f"""
    SELECT orderid, orderdate, netamount, v.*
    FROM store_orders o LEFT JOIN ({_BACKDATED_PERIODS}) v ON o.customerid = v.customerid
        AND valid_from <= entered_at AND entered_at < coalesce(valid_to, 'infinity')"""

POINT_IN_TIME_FACTS = f"""
    SELECT orderid, {_date_key("orderdate")}, customerid IS NOT NULL AS is_known,
        {_coalesce_unknown("country", "creditcard")}, netamount
    FROM ({_ORDERS_WITH_VERSIONS})"""

SALES_BY_CUSTOMER_VERSION = f"""
    SELECT coalesce(customerid, -1) AS customerid, greatest(valid_from, '1900-01-01') AS valid_from,
        count(*) AS order_count, sum(netamount)::DECIMAL(22,2) AS netamount
    FROM ({_ORDERS_WITH_VERSIONS}) GROUP BY 1, 2"""

CUSTOMER_MONTHS = """
    WITH active AS (
        SELECT coalesce(c.customerid, -1) AS customerid, date_trunc('month', orderdate) AS month,
            count(*) AS orders, sum(netamount) AS amount
        FROM store_orders o LEFT JOIN store_customers c ON o.customerid = c.customerid
        WHERE orderdate IS NOT NULL GROUP BY 1, 2)
    SELECT customerid, month::DATE AS month_start, coalesce(orders, 0) AS order_count,
        coalesce(amount, 0)::DECIMAL(22,2) AS netamount,
        coalesce(sum(amount) OVER (PARTITION BY customerid ORDER BY month), 0)::DECIMAL(22,2)
            AS netamount_to_date
    FROM (
        SELECT customerid, unnest(generate_series(first, last, INTERVAL 1 MONTH)) AS month
        FROM (SELECT customerid, min(month) AS first FROM active GROUP BY customerid),
            (SELECT max(month) AS last FROM active)
    ) LEFT JOIN active USING (customerid, month)"""

ORDER_FULFILMENT = f"""
    SELECT o_orderkey AS orderid, {_date_key("o_orderdate", "order_date_key")},
        {_date_key("min(l_shipdate)", "first_ship_date_key")},
        {_date_key("max(l_shipdate)", "last_ship_date_key")},
        count(l_orderkey) AS line_count,
        sum(l_extendedprice) FILTER (l_extendedprice::VARCHAR NOT LIKE '%nan') AS amount,
        (min(l_shipdate)::DATE - o_orderdate::DATE)::INT AS days_to_first_ship,
        (max(l_shipdate)::DATE - o_orderdate::DATE)::INT AS days_to_last_ship
    FROM orders LEFT JOIN lineitem ON l_orderkey = o_orderkey
    GROUP BY o_orderkey, o_orderdate"""
