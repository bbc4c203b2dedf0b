"""DuckDB reference queries that produce the expected results for the shop tests."""

from tablewright.plans.duckdb_sql import (
    entries,
    aggregate_per_column_sql,
    percent_sql,
    snapshots_sql,
    strip_sql,
    times,
    exclude_duplicate_keys_sql,
    versions,
)

_IS_VALID_CARD = """
    CASE WHEN regexp_full_match(trim(creditcard, ' '), '[0-9]+') THEN list_sum(list_transform(
        list_transform(
            string_split(reverse(trim(creditcard, ' ')), ''),
            lambda digit, place: (ascii(digit) - 48) * (2 - place % 2)),
        lambda product: product // 10 + product % 10)) % 10 = 0 END"""

_TRACKED_COLUMNS = "country, creditcard"
_DAY_ID = "concat(strftime(orderdate, '%Y-%m-%d'), '|', country)"
_QUARTER_ENDS = times("2024-04-01", "2024-07-01", "2024-10-01", "2025-01-01")
_AUDIT_TIMESTAMPS = times("2024-03-01", "2024-08-15", "2024-10-01")
_CUSTOMER_COLUMNS = (
    "customerid firstname lastname city country email creditcard".split()
)
_CUSTOMERS_BY_QUARTER = snapshots_sql(
    "store_customers", "customerid", _TRACKED_COLUMNS, _QUARTER_ENDS
)
_FINAL_CUSTOMERS = snapshots_sql(
    "store_customers", "customerid", _TRACKED_COLUMNS, times("infinity")
)
_CUSTOMER_ENTRIES = entries("store_customers", "customerid", _TRACKED_COLUMNS)

VALIDATED_CARDS = (
    f"SELECT customerid, {_IS_VALID_CARD} AS is_valid FROM store_customers"
)

FRAUD_ORDERS = f"""
    SELECT orderid, orderdate, netamount, country, customerid, creditcard, is_valid
    FROM store_orders
    JOIN (SELECT *, {_IS_VALID_CARD} AS is_valid FROM store_customers) USING (customerid)"""

ORDERS_ON_INVALID_CARDS = f"SELECT * FROM ({FRAUD_ORDERS}) WHERE NOT is_valid"

FRAUD_LOSS = f"""
    SELECT {_DAY_ID} AS id, orderdate, country, sum(netamount)::DECIMAL(22,2) AS netamount
    FROM ({ORDERS_ON_INVALID_CARDS}) GROUP BY orderdate, country"""

FRAUD_LOSS_WITH_COUNTS = f"""
    SELECT orderdate, country, count(*) AS order_count, sum(netamount)::DECIMAL(22,2) AS netamount
    FROM ({ORDERS_ON_INVALID_CARDS}) GROUP BY ALL"""

SALES_BY_CARD_VALIDITY = f"""
    SELECT orderdate, country, is_valid, sum(netamount)::DECIMAL(22,2) AS netamount
    FROM ({FRAUD_ORDERS}) GROUP BY ALL"""

CARD_VALIDITY_BY_COUNTRY = f"""
    SELECT country, count(*) AS customer_count,
        count(*) FILTER (status = 'true') AS valid_cards,
        count(*) FILTER (status = 'false') AS invalid_cards,
        count(*) FILTER (status IS NULL) AS malformed_cards,
        count(*) FILTER (status = 'missing') AS missing_cards
    FROM (
        SELECT country, CASE WHEN creditcard IS NULL OR trim(creditcard, ' ') = '' THEN 'missing'
            ELSE ({_IS_VALID_CARD})::VARCHAR END AS status
        FROM store_customers)
    GROUP BY country"""

TOP_FRAUD_CUSTOMERS = f"""
    SELECT customerid, country, order_count, loss,
        rank() OVER (PARTITION BY country ORDER BY loss DESC) AS loss_rank,
        {percent_sql("loss", "sum(loss) OVER (PARTITION BY country)")} AS perc_of_country_loss
    FROM (
        SELECT customerid, country, count(*) AS order_count,
            coalesce(sum(netamount), 0)::DECIMAL(22,2) AS loss
        FROM ({ORDERS_ON_INVALID_CARDS}) GROUP BY ALL)
    QUALIFY loss_rank <= 10"""

FRAUD_LOSS_TREND = f"""
    SELECT country, orderdate, loss, lag(loss, 1, 0) OVER w AS previous_loss,
        IF(loss > lag(loss, 1, 0) OVER w, 'increasing', 'decreasing') AS direction,
        (sum(loss) OVER (w RANGE INTERVAL 6 DAYS PRECEDING))::DECIMAL(22,2) AS loss_7_days
    FROM (
        SELECT country, orderdate, coalesce(netamount, 0)::DECIMAL(22,2) AS loss
        FROM ({FRAUD_LOSS}) WHERE orderdate IS NOT NULL)
    WINDOW w AS (PARTITION BY country ORDER BY orderdate)"""

FRAUD_SHARE_ROLLUP = f"""
    SELECT *, {percent_sql("loss", "netamount")} AS loss_perc FROM (
        SELECT ['country_month', 'country', 'month', 'total'][grouping(country, month_start) + 1]
                AS grain,
            country, month_start, count(*) AS order_count,
            count(DISTINCT customerid) AS customer_count,
            coalesce(sum(netamount), 0)::DECIMAL(22,2) AS netamount,
            coalesce(sum(netamount) FILTER (NOT is_valid), 0)::DECIMAL(22,2) AS loss
        FROM (SELECT *, date_trunc('month', orderdate)::DATE AS month_start FROM ({FRAUD_ORDERS}))
        GROUP BY CUBE (country, month_start) HAVING count(*) > 0)"""

ORDER_AMOUNTS = (
    f"SELECT country, netamount FROM ({FRAUD_ORDERS}) WHERE netamount IS NOT NULL"
)

ORDER_AMOUNT_QUARTILES = f"""
    SELECT a.country, count(*) AS order_count, q1, median, q3,
        count(*) FILTER (netamount NOT BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1))
            AS outlier_count
    FROM ({ORDER_AMOUNTS}) a JOIN (
        SELECT country, quantile_cont(netamount::DECIMAL(14,4), 0.25) AS q1,
            quantile_cont(netamount::DECIMAL(14,4), 0.5) AS median,
            quantile_cont(netamount::DECIMAL(14,4), 0.75) AS q3
        FROM ({ORDER_AMOUNTS}) GROUP BY country) q ON a.country IS NOT DISTINCT FROM q.country
    GROUP BY a.country, q1, median, q3"""

EXACT_FRAUD_CUSTOMERS = f"""
    SELECT country, period, count(*) AS order_count, count(DISTINCT customerid) AS customer_count
    FROM (
        SELECT country, customerid, unnest([strftime(orderdate, '%Y-%m'), 'all']) AS period
        FROM ({ORDERS_ON_INVALID_CARDS}) WHERE orderdate IS NOT NULL)
    GROUP BY ALL"""

FRAUD_LOSS_AT_ORDER_TIME = f"""
    SELECT orderdate, country, count(*) AS order_count, sum(netamount)::DECIMAL(22,2) AS netamount
    FROM (
        SELECT orderdate, netamount, country, is_invalid
        FROM store_orders o ASOF LEFT JOIN (
            SELECT customerid, country, op <> 'delete' AND NOT ({_IS_VALID_CARD}) AS is_invalid,
                greatest(edited_at, TIMESTAMP '0001-01-01') AS since
            FROM ({_CUSTOMER_ENTRIES})
            QUALIFY row_number() OVER (PARTITION BY customerid, edited_at ORDER BY edit_id DESC) = 1
        ) e ON o.customerid = e.customerid AND entered_at >= since)
    WHERE is_invalid GROUP BY ALL"""

CARD_CORRECTIONS = f"""
    SELECT edit_id, c.customerid, edited_at, coalesce(orders, 0)::BIGINT AS cleared_orders,
        coalesce(amount, 0)::DECIMAL(22,2) AS cleared_amount
    FROM (
        SELECT * FROM (
            SELECT *, IF(op = 'delete', NULL, {_IS_VALID_CARD}) AS is_valid FROM ({_CUSTOMER_ENTRIES}))
        QUALIFY is_valid
            AND NOT lag(is_valid) OVER (PARTITION BY customerid ORDER BY edited_at, edit_id)
    ) c ASOF LEFT JOIN (
        SELECT customerid, entered_at, sum(count(*)) OVER w AS orders,
            sum(sum(netamount)) OVER w AS amount
        FROM store_orders GROUP BY customerid, entered_at
        WINDOW w AS (PARTITION BY customerid ORDER BY entered_at)
    ) o ON c.customerid = o.customerid AND edited_at > entered_at"""

_LOSS_SNAPSHOTS = f"""
    SELECT t, {_DAY_ID} AS id, orderdate, country, sum(netamount)::DECIMAL(22,2) AS netamount
    FROM store_orders JOIN ({_CUSTOMERS_BY_QUARTER}) USING (customerid)
    WHERE entered_at <= t AND NOT ({_IS_VALID_CARD})
    GROUP BY t, orderdate, country"""

FRAUD_LOSS_HISTORY = f"""
    SELECT id, orderdate, country, netamount, md5(concat(id, '|', valid_from)) AS version_id,
        updated_at, valid_from, valid_to
    FROM ({versions(_LOSS_SNAPSHOTS, "id", ["netamount"])})"""

FRAUD_LOSS_AS_OF = f"""
    SELECT t AS as_of, id, netamount, valid_from FROM ({FRAUD_LOSS_HISTORY})
    JOIN ({_AUDIT_TIMESTAMPS}) ON valid_from <= t AND t < coalesce(valid_to, 'infinity')"""

FRAUD_LOSS_HISTORY_WITH_DELETES = f"""
    WITH held AS (SELECT *, true AS present FROM ({exclude_duplicate_keys_sql(_LOSS_SNAPSHOTS, "id")})),
    turns AS (
        SELECT id, t, netamount, present
        FROM (SELECT id, t FROM (SELECT DISTINCT id FROM held), ({_QUARTER_ENDS}))
        LEFT JOIN held USING (id, t)
        WINDOW w AS (PARTITION BY id ORDER BY t)
        QUALIFY present IS DISTINCT FROM lag(present) OVER w
            OR netamount IS DISTINCT FROM lag(netamount) OVER w)
    SELECT id, netamount, t AS valid_from, lead(t) OVER w AS valid_to,
        CASE WHEN lead(present) OVER w THEN 'changed' WHEN lead(t) OVER w IS NOT NULL
            THEN 'vanished' END AS end_reason
    FROM turns WINDOW w AS (PARTITION BY id ORDER BY t) QUALIFY present"""

CARD_HISTORY = f"""
    SELECT * EXCLUDE (updated_at)
    FROM ({versions(_CUSTOMERS_BY_QUARTER, "customerid", ["creditcard"])})"""

CARDS_AS_OF = f"""
    SELECT t AS as_of, customerid, creditcard FROM ({CARD_HISTORY})
    JOIN ({_AUDIT_TIMESTAMPS}) ON valid_from <= t AND t < coalesce(valid_to, 'infinity')"""

FRAUD_LOSS_AFTER_ALL_EDITS = f"""
    SELECT orderdate, country, count(*) AS order_count, sum(netamount)::DECIMAL(22,2) AS netamount
    FROM store_orders JOIN ({_FINAL_CUSTOMERS}) USING (customerid)
    WHERE NOT ({_IS_VALID_CARD}) GROUP BY ALL"""

CUSTOMERS_AFTER_ALL_EDITS = f"""
    SELECT customerid, firstname, lastname, e.country, e.creditcard,
        nullif(edited_at, '-infinity') AS updated_at
    FROM ({_CUSTOMER_ENTRIES}) e LEFT JOIN store_customers USING (customerid)
    QUALIFY op <> 'delete'
        AND row_number() OVER (PARTITION BY customerid ORDER BY edited_at DESC, edit_id DESC) = 1"""

DATABASE_CUSTOMERS = (
    f"SELECT customerid, firstname, lastname, {_TRACKED_COLUMNS} FROM store_customers"
)

ORDERS = "SELECT * FROM store_orders"

ORDERS_BY_DATE = f"{ORDERS} ORDER BY orderdate NULLS LAST, orderid"

ORDER_TABLE_PROFILE = aggregate_per_column_sql(
    "store_orders",
    [
        "orderid",
        "orderdate",
        "customerid",
        "netamount",
        "tax",
        "totalamount",
        "entered_at",
    ],
    """replace(lower(typeof(min({c}))), 'timestamp', 'timestamp_ntz') AS data_type,
    count(*) AS row_count, count({c}) AS present_count""",
)

_CUSTOMER_COUNTS = aggregate_per_column_sql(
    "store_customers",
    _CUSTOMER_COLUMNS,
    "count(*) - count({c}) AS missing_count, count(DISTINCT {c}) AS present_values",
)

CUSTOMER_NULL_COUNTS = f"SELECT column_name, missing_count FROM ({_CUSTOMER_COUNTS})"

CUSTOMER_DISTINCT_COUNTS = f"""
    SELECT column_name, present_values + sign(missing_count) AS distinct_count,
        missing_count > 0 AS has_missing
    FROM ({_CUSTOMER_COUNTS})"""

CUSTOMER_COUNTRIES = f"""
    SELECT DISTINCT {strip_sql("country")} AS country
    FROM store_customers WHERE country IS NOT NULL"""

ORDERS_WITH_CUSTOMERS = """
    SELECT orderid, orderdate, totalamount, customerid, lastname, city, country
    FROM store_orders JOIN store_customers USING (customerid)"""

ORDER_ENTRY_NUMBERS = """
    SELECT orderid, entered_at, row_number() OVER (ORDER BY entered_at, orderid) AS entry_no
    FROM store_orders"""

LOWEST_ORDERS = """
    SELECT (row_number() OVER (ORDER BY netamount NULLS LAST, orderid))::INT AS place, *
    FROM store_orders QUALIFY place <= 20"""

LATEST_ORDER = f"{ORDERS} ORDER BY entered_at DESC, orderid DESC LIMIT 1"

PREVIOUS_ORDER_AMOUNTS = """
    SELECT orderid, customerid, entered_at, netamount,
        coalesce(IF(customerid IS NULL, NULL, lag(netamount) OVER w), 0) AS previous_amount
    FROM store_orders WINDOW w AS (PARTITION BY customerid ORDER BY entered_at, orderid)"""

DAILY_SALES_DIRECTION = """
    SELECT *, IF(sales > previous_sales, 'increasing', 'decreasing') AS direction FROM (
        SELECT *, lag(sales, 1, 0) OVER (ORDER BY orderdate) AS previous_sales FROM (
            SELECT orderdate, coalesce(sum(netamount), 0)::DECIMAL(22,2) AS sales
            FROM store_orders WHERE orderdate IS NOT NULL GROUP BY orderdate))"""
