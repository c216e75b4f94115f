"""Expected final output of the streaming jobs, as DuckDB SQL over the entire topic."""

from shoplens.plans.activity_sql import (
    ARRIVAL_MINUTE,
    EVENT_MINUTE,
    ARRIVAL_MINUTE_SPINE,
    window_metrics_sql,
)
from shoplens.plans.events_sql import ACTIVITY_CTE
from shoplens.plans.recommendations_sql import ENRICHED_CTE
from shoplens.plans.sales_sql import PURCHASES_CTE
from shoplens.plans.vectors_sql import (
    EXPORTS_CTE,
    ITEM_DISTANCES,
    nearest,
    neighbour_lists_sql,
)

_DEDUPLICATED_CTE = """
passing AS (
    SELECT partition_id, msg_offset, arrived_at::TIMESTAMP AS arrived_at, event_id, event_type
    FROM (SELECT *, lag(arrived_at) OVER (PARTITION BY event_id ORDER BY arrival) AS seen_at FROM activity)
    WHERE coalesce(event_id, '') = '' OR seen_at IS NULL OR arrived_at > seen_at + INTERVAL 3600 SECOND
)"""

_RECORDS_CTE = f"""
{ENRICHED_CTE},
records AS (SELECT * FROM accepted QUALIFY row_number() OVER (PARTITION BY object_key ORDER BY arrival DESC) = 1)"""

LANDED_MESSAGES = """
SELECT partition_id, msg_offset, arrived_at::TIMESTAMP AS arrived_at, msg_key, sha256(payload) AS payload_sha256
FROM user_activity
LEFT JOIN (SELECT partition_id, max(msg_offset) AS skipped FROM user_activity
           WHERE arrived_at < TIMESTAMPTZ '2025-12-31 00:00:00+00' GROUP BY ALL) USING (partition_id)
WHERE skipped IS NULL OR msg_offset > skipped
"""

CONSUMER_PROGRESS = f"""
WITH {ACTIVITY_CTE}
SELECT consumer, partition_id, count(*) AS messages,
       count(*) FILTER (problem IS NULL AND (consumer = 'metrics' OR len(history) > 0)) AS accepted,
       min(msg_offset) AS first_offset, max(msg_offset) + 1 AS next_offset
FROM (SELECT unnest(['metrics', 'recommendations']) AS consumer, * FROM decoded) GROUP BY consumer, partition_id
"""

ARRIVAL_METRICS = f"""
WITH {ACTIVITY_CTE}, busy AS ({window_metrics_sql(ARRIVAL_MINUTE)})
SELECT * FROM busy
UNION ALL SELECT window_start, window_start + INTERVAL 1 MINUTE, 0, 0, 0, 0, '', ''
FROM ({ARRIVAL_MINUTE_SPINE}) ANTI JOIN busy USING (window_start)
"""

OPEN_MINUTE_METRICS = f"""
WITH {ACTIVITY_CTE}
SELECT * FROM ({window_metrics_sql(ARRIVAL_MINUTE)}) WHERE window_start = (SELECT max({ARRIVAL_MINUTE}) FROM user_activity)
"""

EVENT_TIME_METRICS = f"WITH {ACTIVITY_CTE} {window_metrics_sql(EVENT_MINUTE)}"

DEDUPLICATED_STREAM_EVENTS = (
    f"WITH {ACTIVITY_CTE}, {_DEDUPLICATED_CTE} SELECT * FROM passing"
)

HOURLY_SALES = f"""
WITH {ACTIVITY_CTE}, {_DEDUPLICATED_CTE}, {PURCHASES_CTE}
SELECT hour_start, region, category, count(*) AS units, coalesce(sum(msrp), 0)::DECIMAL(28, 2) AS revenue
FROM purchases SEMI JOIN passing USING (partition_id, msg_offset) GROUP BY ALL
"""

DEMAND_ALERTS = f"""
WITH {ACTIVITY_CTE}, {PURCHASES_CTE},
hourly AS (
    SELECT region, category, date_trunc('hour', arrived_at) AS hour_start, count(*) AS units
    FROM purchases GROUP BY 1, 2, 3
)
SELECT region, category, d.hour_start, d.units, a.units AS base_units
FROM hourly a JOIN hourly b USING (region, category) JOIN hourly c USING (region, category)
JOIN hourly d USING (region, category)
WHERE b.hour_start = a.hour_start + INTERVAL 1 HOUR AND c.hour_start = a.hour_start + INTERVAL 2 HOUR
      AND d.hour_start = a.hour_start + INTERVAL 3 HOUR
      AND a.units < b.units AND b.units < c.units AND c.units < d.units
"""

STOCK_ALERTS = f"""
WITH {ACTIVITY_CTE}, {PURCHASES_CTE}
SELECT product_code, partition_id, msg_offset, arrived_at, remaining
FROM (SELECT *, quantity_in_stock - row_number() OVER (PARTITION BY product_code ORDER BY arrival) AS remaining
      FROM purchases)
WHERE remaining <= 10 QUALIFY remaining = max(remaining) OVER (PARTITION BY product_code)
"""

CART_RECOMMENDATIONS = f"""
WITH {ACTIVITY_CTE},
carts AS (
    SELECT customer, product_code AS query_id, count(*) OVER (PARTITION BY customer) AS cart_size FROM activity
    WHERE event_type IN ('add_to_cart', 'purchase') AND product_code <> '' AND customer IS NOT NULL
    GROUP BY customer, product_code HAVING last(event_type ORDER BY arrival) = 'add_to_cart'
),
closest AS (
    SELECT customer, cart_size, product_code, min(distance) AS distance
    FROM carts JOIN ({ITEM_DISTANCES}) USING (query_id) GROUP BY ALL
)
SELECT customer, cart_size, rank, product_code, score FROM ({nearest("FROM closest", "customer")})
"""

SIMILAR_ITEMS_BY_RELEASE = f"""
WITH {ACTIVITY_CTE}, {EXPORTS_CTE}
SELECT partition_id, msg_offset, e.model, selected_code, codes AS similar_codes
FROM (SELECT *, CASE WHEN arrived_at < TIMESTAMPTZ '2026-01-01 00:00:00+00' THEN 'old' ELSE 'new' END AS model
      FROM activity WHERE len(history) > 0) e
LEFT JOIN (SELECT 'old' AS model, id, codes FROM ({neighbour_lists_sql("item_emb")})
           UNION ALL SELECT 'new', id, codes FROM ({neighbour_lists_sql("exported_items")})) n
ON n.model = e.model AND id = selected_code
"""

LAKE_RECORDS = f"""
WITH {ACTIVITY_CTE}, {_RECORDS_CTE},
lists AS (
    SELECT partition_id, msg_offset, list(product_code ORDER BY rank) FILTER (section = 'recommended') AS for_user,
           list(product_code ORDER BY rank) FILTER (section = 'similar') AS for_item
    FROM shown GROUP BY ALL
)
SELECT object_key, partition_id, msg_offset, user_embedding_id, selected_code, history AS browsed,
       coalesce(for_user, []) AS recommended, coalesce(for_item, []) AS similar_codes
FROM records LEFT JOIN lists USING (partition_id, msg_offset)
"""

LAKE_HOURS = f"""
WITH {ACTIVITY_CTE}, {_RECORDS_CTE}
SELECT strftime(event_ts, 'year=%Y/month=%m/day=%d/hour=%H') AS folder, count(*) AS record_count,
       count(DISTINCT record_id) AS record_ids, sum(len(history))::BIGINT AS browsed_products
FROM records GROUP BY ALL
"""

MONITORED_MINUTES = f"""
WITH {ACTIVITY_CTE},
busy AS (
    SELECT date_trunc('minute', arrived_at::TIMESTAMP) AS window_start, count(*) AS messages,
           count(*) FILTER (problem IS NULL) AS total_events
    FROM decoded GROUP BY ALL
),
minutes AS (
    SELECT unnest(generate_series(min(window_start), max(window_start) + INTERVAL 10 MINUTE, INTERVAL 1 MINUTE))
           AS window_start
    FROM busy
),
counted AS (
    SELECT window_start, coalesce(messages, 0) AS messages, coalesce(total_events, 0) AS total_events,
           date_diff('minute', max(busy.window_start) OVER (ORDER BY window_start), window_start) AS idle_minutes
    FROM minutes LEFT JOIN busy USING (window_start)
)
SELECT *, CASE WHEN idle_minutes = 10 THEN 'down'
               WHEN idle_minutes = 0 AND lag(idle_minutes) OVER (ORDER BY window_start) >= 10 THEN 'up' END AS notice
FROM counted
"""
