"""The per-event queries in DuckDB SQL.

DuckDB's JSON parser accepts trailing commas and keeps the first value for duplicate keys. Tests of
such payloads therefore compare the decoder with Python's parser instead.
"""


def parse_timestamp_sql(expr: str) -> str:
    """Build SQL that parses a string expression as a UTC timestamp, yielding null if it is invalid."""
    pattern = r"\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?)?"
    local_ts = (
        rf"TRY_CAST(regexp_replace({expr}, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)"
    )
    utc_offset = rf"coalesce(TRY_CAST(ltrim(regexp_extract({expr}, '[+-]\d\d:\d\d$'), '+') || ':00' AS INTERVAL), '0s')"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN {local_ts} - {utc_offset} END"


def _json_string_sql(field: str) -> str:
    return f"CASE WHEN json_type(doc, '$.{field}') = 'VARCHAR' THEN doc ->> '$.{field}' END"


def _json_integer_sql(field: str) -> str:
    return rf"""CASE WHEN regexp_full_match(doc ->> '$.{field}', '-?\d+')
                     THEN TRY_CAST(doc ->> '$.{field}' AS BIGINT) END"""


def _json_not_null_sql(value: str) -> str:
    return f"coalesce(json_type({value}), 'NULL') <> 'NULL'"


# Defines ``decoded``, one row per message, and ``activity``, one row per event.
ACTIVITY_CTE = rf"""
texts AS (SELECT *, try(decode(payload)) AS text FROM user_activity),
judged AS MATERIALIZED (
    SELECT partition_id, msg_offset, arrived_at, text,
           CASE WHEN payload IS NULL OR octet_length(payload) = 0 THEN 'empty'
                WHEN text IS NULL THEN 'bad_utf8'
                WHEN NOT json_valid(text) THEN 'bad_json'
                WHEN json_type(text) <> 'OBJECT' THEN 'not_object' END AS problem
    FROM texts
),
docs AS MATERIALIZED (SELECT * EXCLUDE (text), CASE WHEN problem IS NULL THEN text::JSON END AS doc FROM judged),
credits AS (
    SELECT *, CASE WHEN json_exists(doc, '$.credit_limit') THEN json_extract(doc, '$.credit_limit')
                   ELSE json_extract(doc, '$.creditlimit') END AS credit
    FROM docs
),
decoded AS MATERIALIZED (
    SELECT *, {_json_string_sql("event_id")} AS event_id, {_json_string_sql("event_time")} AS event_time,
           CASE WHEN problem IS NULL THEN coalesce({_json_string_sql("event_type")}, 'unknown') END AS event_type,
           CASE WHEN problem IS NULL THEN coalesce({_json_string_sql("product_code")}, '') END AS product_code,
           {_json_string_sql("city")} AS city, {_json_string_sql("country")} AS country,
           {_json_integer_sql("customer_number")} AS customer_number,
           coalesce({_json_integer_sql("customer_number")}, {_json_integer_sql("customer_id")}) AS customer,
           CASE WHEN json_type(credit) IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                     OR regexp_full_match(credit ->> '$', '-?\d+(\.\d+)?')
                THEN TRY_CAST(credit ->> '$' AS DOUBLE) END AS credit_limit,
           [json_extract_string(code, '$') FOR code IN json_extract(doc, '$.browse_history[*].product_code')
            IF json_type(code) = 'VARCHAR' AND json_extract_string(code, '$') <> ''] AS history
    FROM credits
),
timed AS (
    SELECT *, {parse_timestamp_sql("event_time")} AS stated_ts, (arrived_at, partition_id, msg_offset) AS arrival,
           coalesce(nullif(event_id, ''), partition_id || '-' || msg_offset) AS record_id,
           NOT (customer_number IS NULL AND {_json_not_null_sql("doc, '$.customer_number'")}
                OR city IS NULL AND {_json_not_null_sql("doc, '$.city'")}
                OR country IS NULL AND {_json_not_null_sql("doc, '$.country'")}
                OR credit_limit IS NULL AND {_json_not_null_sql("credit")}) AS is_valid
    FROM decoded WHERE problem IS NULL
),
activity AS MATERIALIZED (
    SELECT *, coalesce(stated_ts, arrived_at::TIMESTAMP) AS event_ts,
           strftime(event_ts, 'year=%Y/month=%m/day=%d/hour=%H/') || record_id || '.json' AS object_key,
           (('0x' || left(sha256('42:' || record_id), 8))::BIGINT % nullif(len(history), 0))::INT AS pick_index,
           history[pick_index + 1] AS selected_code
    FROM timed
)"""

# The catalog attributes of ``product_code``, for queries that left-join ``products``.
CATALOG_COLUMNS = """
coalesce(product_name, 'Unknown product') AS product_name, product_line, product_vendor, msrp::DOUBLE AS msrp"""
PRODUCT_STRUCT_FIELDS = """
'product_code': product_code, 'product_name': coalesce(product_name, 'Unknown product'),
'product_line': product_line, 'product_vendor': product_vendor, 'msrp': msrp::DOUBLE"""

# Defines ``browsed``, one row per browse history entry. Must follow ``ACTIVITY_CTE``.
BROWSED_CTE = """
browsed AS (
    SELECT partition_id, msg_offset, unnest(history) AS product_code, generate_subscripts(history, 1) AS place
    FROM activity
)"""

DECODED_MESSAGES = f"""
WITH {ACTIVITY_CTE}
SELECT partition_id, msg_offset, problem, event_id, event_type, event_time, customer, product_code, city, country,
       credit_limit, history
FROM decoded
"""

PARTITION_KEYS = f"""
WITH {ACTIVITY_CTE} SELECT partition_id, msg_offset, event_ts, stated_ts IS NULL AS used_arrival, object_key FROM activity
"""

SELECTED_PRODUCTS = f"""
WITH {ACTIVITY_CTE}
SELECT partition_id, msg_offset, len(history)::INT AS history_size, pick_index, selected_code
FROM activity WHERE len(history) > 0
"""

USER_FEATURES = f"""
WITH {ACTIVITY_CTE}
SELECT partition_id, msg_offset, customer_number, city, country, credit_limit, is_valid
FROM activity WHERE len(history) > 0
"""

REJECTS = f"""
WITH {ACTIVITY_CTE}
SELECT partition_id, msg_offset, 'bad_json' AS reason, NULL::VARCHAR AS selected_code
FROM decoded WHERE problem IS NOT NULL
UNION ALL SELECT partition_id, msg_offset, 'no_history', NULL FROM activity WHERE len(history) = 0
UNION ALL SELECT partition_id, msg_offset, 'bad_features', NULL FROM activity WHERE len(history) > 0 AND NOT is_valid
UNION ALL SELECT partition_id, msg_offset, 'unknown_item', selected_code
FROM activity WHERE len(history) > 0 AND is_valid AND selected_code NOT IN (SELECT id FROM item_emb)
"""

CUSTOMER_PROFILES = f"""
WITH {ACTIVITY_CTE}
SELECT partition_id, msg_offset, customer, c.customer_number IS NOT NULL AS is_found, c.city, c.country,
       c.credit_limit::DOUBLE AS credit_limit
FROM activity LEFT JOIN customers c ON c.customer_number = customer AND c.credit_limit IS NOT NULL
"""

PRODUCT_MENTIONS = f"""
WITH {ACTIVITY_CTE}, {BROWSED_CTE}
SELECT product_code, count(*) AS mentions, product_code IN (SELECT id FROM item_emb) AS has_embedding
FROM (SELECT product_code FROM activity UNION ALL SELECT product_code FROM browsed)
WHERE product_code <> '' GROUP BY product_code
"""

EVENTS_WITH_CATALOG = f"""
WITH {ACTIVITY_CTE}
SELECT partition_id, msg_offset, product_code, {CATALOG_COLUMNS}
FROM activity LEFT JOIN products USING (product_code) WHERE product_code <> ''
"""

ENRICHED_HISTORIES = f"""
WITH {ACTIVITY_CTE}, {BROWSED_CTE}
SELECT partition_id, msg_offset, list({{{PRODUCT_STRUCT_FIELDS}}} ORDER BY place) AS browse_history_enriched
FROM browsed LEFT JOIN products USING (product_code) GROUP BY ALL
"""

DEDUPLICATED_EVENTS = f"""
WITH {ACTIVITY_CTE}
SELECT partition_id, msg_offset, event_id, event_type, count(*) OVER (PARTITION BY event_id) AS copies
FROM activity WHERE event_id <> '' QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrival) = 1
UNION ALL SELECT partition_id, msg_offset, event_id, event_type, 1 FROM activity WHERE coalesce(event_id, '') = ''
"""
