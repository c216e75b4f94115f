"""The sales reports in DuckDB SQL."""

from shoplens.plans.events_sql import ACTIVITY_CTE

_REGION_AND_CATEGORY = """
coalesce(trim(c.country, ' '), 'unknown') AS region, coalesce(product_line, 'unknown') AS category"""

# Defines the ``sold`` CTE: order lines, excluding cancelled orders.
SOLD_CTE = f"""
sold AS (
    SELECT order_number, product_code, order_date, customer_number, {_REGION_AND_CATEGORY},
           quantity_ordered AS units, (quantity_ordered * price_each::DECIMAL(20, 2))::DECIMAL(28, 2) AS revenue
    FROM order_details JOIN order_headers USING (order_number)
    LEFT JOIN customers c USING (customer_number) LEFT JOIN products USING (product_code)
    WHERE status <> 'Cancelled'
)"""

# Defines the ``purchases`` CTE. Must follow ``ACTIVITY_CTE``.
PURCHASES_CTE = f"""
purchases AS (
    SELECT partition_id, msg_offset, arrived_at::TIMESTAMP AS arrived_at, arrival, product_code, product_name, msrp,
           quantity_in_stock, date_trunc('hour', event_ts) AS hour_start, {_REGION_AND_CATEGORY}
    FROM activity LEFT JOIN customers c ON c.customer_number = customer LEFT JOIN products USING (product_code)
    WHERE event_type = 'purchase' AND product_code <> ''
)"""

_DASHBOARD_MEASURES = """
category, region, sum(units)::BIGINT AS units, sum(revenue)::DECIMAL(28, 2) AS revenue,
count(DISTINCT order_number) AS order_count"""

DASHBOARD = f"""
WITH {SOLD_CTE},
recent AS (
    SELECT * FROM sold JOIN (SELECT max(order_date) - 29 AS first_date FROM order_headers) ON order_date >= first_date
)
SELECT 1 AS period_days, order_date AS period_start, {_DASHBOARD_MEASURES} FROM recent GROUP BY ALL
UNION ALL SELECT 30, first_date, {_DASHBOARD_MEASURES} FROM recent GROUP BY ALL
"""

DRILLDOWN = f"""
WITH {ACTIVITY_CTE}, {PURCHASES_CTE}
SELECT region, hour_start, product_code, coalesce(product_name, 'Unknown product') AS product_name,
       count(*) AS units, sum(msrp)::DECIMAL(28, 2) AS revenue
FROM purchases GROUP BY ALL
"""

DEMAND_SPIKES = f"""
WITH {ACTIVITY_CTE}, {PURCHASES_CTE},
hourly AS (SELECT region, product_code, hour_start, count(*) AS units FROM purchases GROUP BY ALL),
compared AS (
    SELECT h.*, p.units AS earlier, coalesce(h.units > p.units, false) AS rises
    FROM hourly h LEFT JOIN hourly p
    ON p.region = h.region AND p.product_code = h.product_code AND p.hour_start = h.hour_start - INTERVAL 1 HOUR
),
runs AS (
    SELECT *, count(*) FILTER (NOT rises) OVER (PARTITION BY region, product_code ORDER BY hour_start) AS run
    FROM compared
)
SELECT region, product_code, min(hour_start) AS first_hour, max(hour_start) AS peak_hour,
       count(*)::INT AS rising_hours, arg_min(earlier, hour_start) AS base_units,
       arg_max(units, hour_start) AS peak_units
FROM runs WHERE rises GROUP BY region, product_code, run HAVING count(*) >= 2
"""

WEEKLY_BEST_SELLERS = f"""
WITH {SOLD_CTE}
SELECT week_start, row_number() OVER (PARTITION BY week_start ORDER BY units DESC, product_code)::INT AS rank,
       product_code, coalesce(product_name, 'Unknown product') AS product_name, units, week_start + 7 AS serve_from
FROM (SELECT date_trunc('week', order_date)::DATE AS week_start, product_code, sum(units)::BIGINT AS units
      FROM sold GROUP BY ALL)
LEFT JOIN products USING (product_code) QUALIFY rank <= 5
"""

PRODUCT_AFFINITY = f"""
WITH {SOLD_CTE}
SELECT product_code, row_number() OVER (PARTITION BY product_code ORDER BY shared_orders DESC, other_code)::INT AS rank,
       other_code, shared_orders, shared_orders / line_count AS confidence
FROM (SELECT a.product_code, b.product_code AS other_code, count(*) AS shared_orders
      FROM sold a JOIN sold b ON a.order_number = b.order_number AND a.product_code <> b.product_code GROUP BY ALL)
JOIN (SELECT product_code, count(*) AS line_count FROM sold GROUP BY ALL) USING (product_code) QUALIFY rank <= 5
"""

PURCHASE_EVENTS = f"""
WITH {SOLD_CTE}
SELECT order_number || '-' || product_code AS event_id, customer_number::VARCHAR AS msg_key,
       customer_number AS customer_id, 'purchase' AS event_type, product_code,
       strftime(order_date, '%Y-%m-%dT00:00:00Z') AS event_time
FROM sold
"""

COHORT_RETENTION = f"""
WITH {SOLD_CTE},
dated AS (
    SELECT *, date_trunc('month', min(order_date) OVER (PARTITION BY customer_number))::DATE AS cohort_month,
           max(order_date) OVER () AS last_date
    FROM sold
),
cohorts AS (
    SELECT region, cohort_month, last_date, count(DISTINCT customer_number) AS cohort_size FROM dated GROUP BY ALL
),
calendar AS (SELECT *, unnest(range(date_diff('month', cohort_month, last_date) + 1))::INT AS months_later FROM cohorts)
SELECT region, cohort_month, months_later, cohort_size, count(DISTINCT customer_number) AS active_customers,
       active_customers / cohort_size AS retention, coalesce(sum(revenue), 0)::DECIMAL(28, 2) AS revenue
FROM calendar LEFT JOIN (SELECT *, date_diff('month', cohort_month, order_date)::INT AS months_later FROM dated)
USING (region, cohort_month, months_later) GROUP BY region, cohort_month, months_later, cohort_size
"""

CAMPAIGN_RESULTS = f"""
WITH {ACTIVITY_CTE},
kept AS (
    SELECT * FROM activity
    QUALIFY coalesce(event_id, '') = '' OR row_number() OVER (PARTITION BY event_id ORDER BY arrival) = 1
),
touched AS (
    SELECT doc ->> '$.campaign.code' AS campaign, customer, event_ts, arrival FROM kept
    WHERE customer IS NOT NULL AND json_type(doc, '$.campaign.code') = 'VARCHAR' AND campaign <> ''
),
credited AS (
    SELECT coalesce(t.campaign, '') AS campaign, p.customer, p.product_code
    FROM (SELECT * FROM kept WHERE event_type = 'purchase' AND product_code <> '') p
    LEFT JOIN touched t ON t.customer = p.customer AND t.event_ts BETWEEN p.event_ts - INTERVAL 24 HOUR AND p.event_ts
    QUALIFY row_number() OVER (PARTITION BY p.arrival ORDER BY t.event_ts DESC, t.arrival DESC) = 1
)
SELECT campaign, coalesce(trim(c.country, ' '), 'unknown') AS region,
       count(*) FILTER (is_touch) AS touches, count(DISTINCT customer) FILTER (is_touch) AS reached,
       count(*) FILTER (NOT is_touch) AS purchases, count(DISTINCT customer) FILTER (NOT is_touch) AS buyers,
       coalesce(sum(msrp), 0)::DECIMAL(28, 2) AS revenue
FROM (SELECT *, false AS is_touch FROM credited UNION ALL SELECT campaign, customer, NULL, true FROM touched)
LEFT JOIN customers c ON c.customer_number = customer LEFT JOIN products USING (product_code) GROUP BY ALL
"""
