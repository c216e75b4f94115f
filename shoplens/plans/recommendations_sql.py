"""The recommendation queries in DuckDB SQL."""

from shoplens.plans.events_sql import (
    ACTIVITY_CTE,
    BROWSED_CTE,
    CATALOG_COLUMNS,
    PRODUCT_STRUCT_FIELDS,
)
from shoplens.plans.sales_sql import SOLD_CTE, WEEKLY_BEST_SELLERS
from shoplens.plans.tables_sql import TRAINING_SET
from shoplens.plans.vectors_sql import (
    ITEM_DISTANCES,
    ITEM_NEIGHBOURS,
    USER_NEIGHBOURS,
    nearest,
)


def _resolve_users_sql(requests_sql: str) -> str:
    return f"""
    SELECT r.*, CASE WHEN is_cold_start THEN stand_in ELSE customer_number END AS user_embedding_id
    FROM (SELECT *, list_reduce([('0x' || digit)::BIGINT FOR digit IN string_split('0' || sha256(profile_key), '')],
                                lambda rest, digit: (rest * 16 + digit) % user_count) AS user_position
          FROM (SELECT *, concat(city, '|', country, '|', nullif(credit_limit::DOUBLE, 0)) AS profile_key,
                       NOT coalesce(customer_number IN (SELECT id FROM user_emb), false) AS is_cold_start,
                       (SELECT count(*) FROM user_emb) AS user_count
                FROM {requests_sql})) r
    JOIN (SELECT id AS stand_in, row_number() OVER (ORDER BY id) - 1 AS user_position FROM user_emb)
    USING (user_position)"""


def _scored_lists_sql(neighbours_sql: str) -> str:
    return f"""
    SELECT query_id, list({{{PRODUCT_STRUCT_FIELDS}, 'score': score, 'distance': distance}} ORDER BY rank) AS items
    FROM ({neighbours_sql}) LEFT JOIN products USING (product_code) GROUP BY ALL"""


# Defines ``accepted`` (events to enrich) and ``shown`` (their recommended and similar items).
# Must follow ``ACTIVITY_CTE``.
ENRICHED_CTE = f"""
accepted AS ({_resolve_users_sql("activity WHERE is_valid AND selected_code IN (SELECT id FROM item_emb)")}),
shown AS (
    SELECT partition_id, msg_offset, customer, 'recommended' AS section, rank, n.product_code, score
    FROM accepted JOIN ({USER_NEIGHBOURS}) n ON query_id = user_embedding_id
    UNION ALL
    SELECT partition_id, msg_offset, customer, 'similar', rank, n.product_code, score
    FROM accepted JOIN ({ITEM_NEIGHBOURS}) n ON query_id = selected_code
)"""

COLD_STARTS = f"""
SELECT customer_number, profile_key, user_position, user_embedding_id
FROM ({_resolve_users_sql("customers")}) WHERE is_cold_start
"""

RESOLVED_USERS = f"""
WITH {ACTIVITY_CTE}
SELECT partition_id, msg_offset, user_embedding_id, is_cold_start, embedding
FROM ({_resolve_users_sql("activity WHERE is_valid AND len(history) > 0")}) JOIN user_emb ON id = user_embedding_id
"""

CUSTOMER_RECOMMENDATIONS = f"""
SELECT customer_number, user_embedding_id, rank, product_code, {CATALOG_COLUMNS}, distance, score
FROM ({_resolve_users_sql("customers")}) JOIN ({USER_NEIGHBOURS}) ON query_id = user_embedding_id
LEFT JOIN products USING (product_code)
"""

ENRICHED_USER_LISTS = (
    f"SELECT query_id AS user_id, items FROM ({_scored_lists_sql(USER_NEIGHBOURS)})"
)

# Omits ``processed_at`` because it depends on when the job runs.
ENRICHED_EVENTS = f"""
WITH {ACTIVITY_CTE}, {BROWSED_CTE}, {ENRICHED_CTE},
histories AS (
    SELECT partition_id, msg_offset, list({{{PRODUCT_STRUCT_FIELDS}}} ORDER BY place) AS described
    FROM browsed LEFT JOIN products USING (product_code) GROUP BY ALL
)
SELECT partition_id, msg_offset, arrived_at::TIMESTAMP AS arrived_at, event_id, event_type, event_time,
       customer_number, city, country, credit_limit, payload, described AS browse_history_enriched, user_embedding_id,
       coalesce(u.items, []) AS recommended_items,
       {{'selected_product': described[pick_index + 1], 'items': coalesce(i.items, [])}} AS similar_items
FROM accepted JOIN histories USING (partition_id, msg_offset)
JOIN (SELECT partition_id, msg_offset, text AS payload FROM judged) USING (partition_id, msg_offset)
LEFT JOIN ({_scored_lists_sql(USER_NEIGHBOURS)}) u ON u.query_id = user_embedding_id
LEFT JOIN ({_scored_lists_sql(ITEM_NEIGHBOURS)}) i ON i.query_id = selected_code
"""

RECOMMENDATION_REPORT = f"""
WITH {ACTIVITY_CTE}, {BROWSED_CTE}, {ENRICHED_CTE}
SELECT partition_id, msg_offset, section, rank::INT AS rank, product_code,
       coalesce(product_name, 'Unknown product') AS product_name, product_line, printf('%.3f', score) AS score_text
FROM (SELECT * EXCLUDE (customer) FROM shown
      UNION ALL SELECT partition_id, msg_offset, 'selected', 1, selected_code, NULL FROM accepted
      UNION ALL SELECT partition_id, msg_offset, 'browsed', place, product_code, NULL
                FROM browsed SEMI JOIN accepted USING (partition_id, msg_offset))
LEFT JOIN products USING (product_code)
"""

HISTORY_RECOMMENDATIONS = f"""
WITH {ACTIVITY_CTE}, {BROWSED_CTE},
closest AS (
    SELECT partition_id, msg_offset, d.product_code, query_id AS because_of, distance
    FROM browsed b JOIN ({ITEM_DISTANCES}) d ON query_id = b.product_code
    QUALIFY row_number() OVER (PARTITION BY partition_id, msg_offset, d.product_code ORDER BY distance, query_id) = 1
)
SELECT partition_id, msg_offset, rank, product_code, because_of, distance, score
FROM ({nearest("FROM closest", "partition_id, msg_offset")})
"""

UNPURCHASED_RECOMMENDATIONS = f"""
WITH {SOLD_CTE},
bought AS (SELECT DISTINCT customer_number, product_code FROM sold),
closest AS (
    SELECT customer_number, d.product_code, min(distance) AS distance
    FROM bought b JOIN ({ITEM_DISTANCES}) d ON query_id = b.product_code GROUP BY ALL
)
SELECT customer_number, rank, product_code, distance, score
FROM ({nearest("FROM closest ANTI JOIN bought USING (customer_number, product_code)", "customer_number")})
"""

EXPOSURE = f"""
WITH {ACTIVITY_CTE}, {ENRICHED_CTE}
SELECT id AS product_code, count(*) FILTER (section = 'recommended') AS recommended_count,
       count(*) FILTER (section = 'similar') AS similar_count, count(DISTINCT customer) AS customers_reached
FROM item_emb LEFT JOIN shown ON shown.product_code = id GROUP BY id
"""

HIT_RATE = f"""
WITH {ACTIVITY_CTE}, {ENRICHED_CTE},
followed AS (
    SELECT DISTINCT a.partition_id, a.msg_offset, true AS is_hit
    FROM accepted a JOIN shown s USING (partition_id, msg_offset)
    JOIN activity p ON p.customer = a.customer AND p.product_code = s.product_code
    WHERE section = 'recommended' AND p.event_type = 'purchase'
          AND p.event_ts > a.event_ts AND p.event_ts <= a.event_ts + INTERVAL 24 HOUR
)
SELECT event_ts::DATE AS event_date, is_cold_start, count(*) AS event_count, count(is_hit) AS hits,
       count(is_hit) / count(*) AS hit_rate
FROM accepted LEFT JOIN followed USING (partition_id, msg_offset) WHERE customer IS NOT NULL GROUP BY ALL
"""

INPUT_DRIFT = f"""
WITH {ACTIVITY_CTE},
observed AS (
    SELECT arrived_at::DATE AS arrival_date, 'country' AS feature, coalesce(trim(country, ' '), 'unknown') AS value
    FROM activity WHERE len(history) > 0
    UNION ALL
    SELECT arrived_at::DATE, 'product_line', coalesce(product_line, 'unknown')
    FROM (SELECT arrived_at, unnest(history) AS product_code FROM activity) LEFT JOIN products USING (product_code)
),
learned AS (
    SELECT unnest(['country', 'product_line']) AS feature, unnest([trim(country, ' '), product_line]) AS value
    FROM ({TRAINING_SET})
),
sizes AS (SELECT arrival_date, feature, count(*) AS observations FROM observed GROUP BY ALL),
shares AS (
    SELECT arrival_date, feature, value, count(*) / any_value(observations) AS share
    FROM observed JOIN sizes USING (arrival_date, feature) GROUP BY ALL
    UNION ALL
    SELECT arrival_date, feature, value, -count(*) / (SELECT count(*) / 2 FROM learned)
    FROM learned JOIN sizes USING (feature) GROUP BY arrival_date, feature, value
)
SELECT arrival_date, feature, observations,
       CASE WHEN EXISTS (FROM learned) THEN sum(abs(difference)) / 2 END AS drift
FROM (SELECT arrival_date, feature, value, sum(share) AS difference FROM shares GROUP BY ALL)
JOIN sizes USING (arrival_date, feature) GROUP BY arrival_date, feature, observations
"""

RECOMMENDER_COMPARISON = f"""
WITH {SOLD_CTE},
baskets AS (
    SELECT date_trunc('week', order_date)::DATE AS week_start, customer_number, list(DISTINCT product_code) AS bought
    FROM sold SEMI JOIN customers USING (customer_number) GROUP BY ALL
),
popular AS (SELECT serve_from AS week_start, list(product_code) AS codes FROM ({WEEKLY_BEST_SELLERS}) GROUP BY 1),
personal AS (SELECT customer_number, list(product_code) AS codes FROM ({CUSTOMER_RECOMMENDATIONS}) GROUP BY 1),
offers AS (
    SELECT *, 'popular' AS recommender FROM baskets LEFT JOIN popular USING (week_start)
    UNION ALL SELECT *, 'personal' FROM baskets LEFT JOIN personal USING (customer_number)
)
SELECT week_start, recommender, count(*) AS buyers, count(*) FILTER (found > 0) AS buyers_hit,
       sum(found)::BIGINT AS hits, len(list_distinct(flatten(list(coalesce(codes, []))))) AS products_shown,
       avg(found) / 5 AS precision_at_5, avg(found / len(bought)) AS recall_at_5
FROM (SELECT *, len(list_intersect(bought, coalesce(codes, []))) AS found FROM offers) GROUP BY week_start, recommender
"""
