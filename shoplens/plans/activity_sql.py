"""The activity metrics in DuckDB SQL."""

from shoplens.plans.events_sql import ACTIVITY_CTE

EVENT_MINUTE = "date_trunc('minute', event_ts)"
ARRIVAL_MINUTE = "date_trunc('minute', arrived_at::TIMESTAMP)"
ARRIVAL_MINUTE_SPINE = f"""
SELECT unnest(generate_series(min({ARRIVAL_MINUTE}), max({ARRIVAL_MINUTE}), INTERVAL 1 MINUTE)) AS window_start
FROM user_activity"""

_IS_VIEW = "event_type = 'product_view' AND product_code <> ''"
_ACTION_COUNTS = """
count(*) FILTER (event_type = 'product_view') AS product_view,
count(*) FILTER (event_type = 'add_to_cart') AS add_to_cart,
count(*) FILTER (event_type = 'purchase') AS purchase"""


def _ranking_sql(window_expr: str, group_col: str, condition: str) -> str:
    return f"""
    SELECT window_start, entry, n,
           row_number() OVER (PARTITION BY window_start ORDER BY n DESC, first_arrival)::INT AS rank
    FROM (SELECT {window_expr} AS window_start, {group_col} AS entry, count(*) AS n, min(arrival) AS first_arrival
          FROM activity WHERE {condition} GROUP BY ALL)"""


def window_metrics_sql(window_expr: str, minutes: int = 1) -> str:
    """Build the windowed metrics query over ``activity``, using ``window_expr`` as the window start."""
    return f"""
    SELECT window_start, window_start + INTERVAL {minutes} MINUTE AS window_end, total_events, product_view,
           add_to_cart, purchase, coalesce(leader, '') AS top_product, coalesce(leaders, '') AS top_5_products
    FROM (SELECT {window_expr} AS window_start, count(*) AS total_events, {_ACTION_COUNTS} FROM activity GROUP BY ALL)
    LEFT JOIN (SELECT window_start, arg_min(entry, rank) AS leader,
                      string_agg(entry || '(' || n || ')', '; ' ORDER BY rank) AS leaders
               FROM ({_ranking_sql(window_expr, "product_code", _IS_VIEW)}) WHERE rank <= 5 GROUP BY ALL) USING (window_start)"""


TYPE_COUNTS = f"""
WITH {ACTIVITY_CTE} SELECT {EVENT_MINUTE} AS window_start, event_type, count(*) AS event_count FROM activity GROUP BY ALL
"""

PRODUCT_VIEWS = f"""
WITH {ACTIVITY_CTE}
SELECT {EVENT_MINUTE} AS window_start, product_code, count(*) AS view_count,
       min(arrived_at)::TIMESTAMP AS first_arrived_at
FROM activity WHERE {_IS_VIEW} GROUP BY ALL
"""

TOP_PRODUCTS = f"""
WITH {ACTIVITY_CTE}
SELECT window_start, rank, entry AS product_code, n AS view_count
FROM ({_ranking_sql(EVENT_MINUTE, "product_code", _IS_VIEW)}) WHERE rank <= 5
"""

MINUTE_AND_HOUR_METRICS = f"""
WITH {ACTIVITY_CTE}
SELECT 1 AS window_minutes, * FROM ({window_metrics_sql(EVENT_MINUTE)})
UNION ALL SELECT 60, * FROM ({window_metrics_sql("date_trunc('hour', event_ts)", 60)})
"""

GAP_FILLED_MINUTES = f"""
WITH {ACTIVITY_CTE}
SELECT window_start, window_start + INTERVAL 1 MINUTE AS window_end, count(event_type) AS total_events, {_ACTION_COUNTS}
FROM ({ARRIVAL_MINUTE_SPINE}) LEFT JOIN activity ON {EVENT_MINUTE} = window_start GROUP BY window_start
"""

WINDOW_REPORT = f"""
WITH {ACTIVITY_CTE}
SELECT window_start,
       strftime(window_start, '%H:%M-') || strftime(window_start + INTERVAL 1 MINUTE, '%H:%M') AS window_label,
       total_events, section, rank, entry, n AS event_count
FROM (SELECT 'type' AS section, * FROM ({_ranking_sql(ARRIVAL_MINUTE, "event_type", "true")})
      UNION ALL SELECT 'product', * FROM ({_ranking_sql(ARRIVAL_MINUTE, "product_code", _IS_VIEW)}) WHERE rank <= 5)
JOIN (SELECT {ARRIVAL_MINUTE} AS window_start, count(*) AS total_events FROM activity GROUP BY ALL) USING (window_start)
"""

CONVERSION_RATES = f"""
WITH {ACTIVITY_CTE}
SELECT *, add_to_cart / nullif(product_view, 0) AS cart_rate, purchase / nullif(product_view, 0) AS purchase_rate
FROM (SELECT {EVENT_MINUTE} AS window_start, {_ACTION_COUNTS} FROM activity GROUP BY ALL)
"""

EXACT_ACTIVE_CUSTOMERS = f"""
WITH {ACTIVITY_CTE}
SELECT grain, date_trunc(grain, event_ts) AS window_start, count(*) AS event_count,
       count(DISTINCT customer) AS active_customers
FROM (SELECT unnest(['minute', 'hour', 'day']) AS grain, event_ts, customer FROM activity WHERE customer IS NOT NULL)
GROUP BY ALL
"""

HEAVY_HITTER_PRODUCTS = f"""
WITH {ACTIVITY_CTE}
SELECT *, (sum(estimated_views) OVER (PARTITION BY view_date))::BIGINT AS day_views
FROM (SELECT event_ts::DATE AS view_date, product_code, count(*) AS estimated_views
      FROM activity WHERE {_IS_VIEW} GROUP BY ALL)
QUALIFY estimated_views * 100 >= day_views
"""

SORTED_DELAYS = f"""
WITH {ACTIVITY_CTE}
SELECT date_trunc('hour', arrived_at::TIMESTAMP) AS hour_start,
       count(*) FILTER ({EVENT_MINUTE} <> {ARRIVAL_MINUTE}) AS other_minute,
       list_sort(list((epoch_us(arrived_at) - epoch_us(event_ts)) / 1e6)) AS delays
FROM activity WHERE stated_ts IS NOT NULL GROUP BY ALL
"""

FUNNEL = f"""
WITH {ACTIVITY_CTE},
viewed AS (
    SELECT product_code, customer, min(event_ts) AS viewed_at
    FROM activity WHERE {_IS_VIEW} AND customer IS NOT NULL GROUP BY ALL
),
carted AS (
    SELECT product_code, customer, min(event_ts) AS carted_at FROM viewed JOIN activity USING (product_code, customer)
    WHERE event_type = 'add_to_cart' AND event_ts >= viewed_at GROUP BY ALL
),
bought AS (
    SELECT product_code, customer, min(event_ts) AS bought_at FROM carted JOIN activity USING (product_code, customer)
    WHERE event_type = 'purchase' AND event_ts >= carted_at GROUP BY ALL
)
SELECT product_code, count(*) AS viewers, count(carted_at) AS carters, count(bought_at) AS buyers,
       count(carted_at) - count(bought_at) AS abandoned
FROM viewed LEFT JOIN carted USING (product_code, customer) LEFT JOIN bought USING (product_code, customer)
GROUP BY ALL
"""

SESSIONS = f"""
WITH {ACTIVITY_CTE},
marked AS (
    SELECT *, event_ts > lag(event_ts) OVER (PARTITION BY customer ORDER BY event_ts) + INTERVAL 30 MINUTE AS opens
    FROM activity WHERE customer IS NOT NULL
),
numbered AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY customer ORDER BY event_ts) AS visit FROM marked)
SELECT customer, min(event_ts) AS session_start, max(event_ts) AS session_end, count(*) AS event_count,
       count(*) FILTER ({_IS_VIEW}) AS view_count,
       count(*) FILTER (event_type = 'add_to_cart' AND product_code <> '') AS cart_count,
       count(*) FILTER (event_type = 'purchase' AND product_code <> '') AS purchase_count
FROM numbered GROUP BY customer, visit
"""

OUTAGES = f"""
WITH {ACTIVITY_CTE},
gaps AS (
    SELECT lag(arrived_at::TIMESTAMP) OVER (ORDER BY arrived_at) AS gap_start, arrived_at::TIMESTAMP AS gap_end
    FROM user_activity QUALIFY gap_end >= gap_start + INTERVAL 10 MINUTE
)
SELECT gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds,
       count(event_ts) AS backlog_events
FROM gaps LEFT JOIN activity ON event_ts > gap_start AND event_ts < gap_end AND arrived_at::TIMESTAMP >= gap_end
GROUP BY gap_start, gap_end
"""

SCHEMA_DRIFT = f"""
WITH {ACTIVITY_CTE},
fields AS (SELECT arrived_at, doc, unnest(json_keys(doc)) AS field_name FROM activity),
typed AS (
    SELECT arrived_at::TIMESTAMP AS arrived_at, field_name,
           CASE json_type(doc, '$."' || field_name || '"')
                WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'ARRAY' THEN 'array'
                WHEN 'OBJECT' THEN 'object' WHEN 'NULL' THEN 'null' ELSE 'number' END AS json_type,
           CASE WHEN field_name IN ('event_id', 'event_type', 'event_time', 'product_code', 'city', 'country')
                THEN 'string'
                WHEN field_name IN ('customer_id', 'customer_number', 'credit_limit') THEN 'number'
                WHEN field_name = 'browse_history' THEN 'array' END AS agreed
    FROM fields
)
SELECT field_name, json_type, count(*) AS event_count, min(arrived_at) AS first_seen, max(arrived_at) AS last_seen,
       CASE WHEN agreed IS NULL THEN 'new_field' WHEN json_type IN (agreed, 'null') THEN 'ok'
            ELSE 'wrong_type' END AS verdict
FROM typed GROUP BY field_name, json_type, agreed
"""
