"""The review queries in DuckDB SQL."""


def _normalize_label_sql(column: str) -> str:
    normalized = f"translate(trim({column}, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    return f"nullif({normalized}, '') AS {column}"


IS_LABELLED = "coalesce(sentiment IN ('positive', 'mixed', 'negative'), false)"

# Defines ``latest``, the latest version of each review with normalized labels.
CURRENT_REVIEWS_CTE = f"""
latest AS (
    SELECT * REPLACE ({_normalize_label_sql("sentiment")}, {_normalize_label_sql("main_topic")}, {_normalize_label_sql("urgency")})
    FROM (SELECT * FROM reviews WHERE review_id <> ''
          QUALIFY row_number() OVER (
              PARTITION BY review_id
              ORDER BY event_time DESC, product_code DESC, customer_id DESC, rating DESC, review_text DESC,
                       sentiment DESC, main_topic DESC, summary DESC, urgency DESC) = 1)
)"""

PRODUCT_SUMMARIES = f"""
WITH {CURRENT_REVIEWS_CTE},
topics AS (
    SELECT product_code, list(main_topic ORDER BY n DESC, main_topic)[:3] AS top_topics
    FROM (SELECT product_code, main_topic, count(*) AS n FROM latest WHERE main_topic IS NOT NULL GROUP BY ALL)
    GROUP BY ALL
)
SELECT product_code, count(*) AS review_count, count(*) FILTER (sentiment = 'positive') AS positive,
       count(*) FILTER (sentiment = 'mixed') AS mixed, count(*) FILTER (sentiment = 'negative') AS negative,
       count(*) FILTER (NOT {IS_LABELLED}) AS unlabelled, coalesce(any_value(top_topics), []) AS top_topics
FROM latest LEFT JOIN topics USING (product_code) WHERE product_code <> '' GROUP BY product_code
"""

TOPIC_SUMMARIES = f"""
WITH {CURRENT_REVIEWS_CTE}
SELECT main_topic AS topic, count(*) AS review_count, count(*) FILTER (sentiment = 'negative') AS negative_count,
       count(*) FILTER (urgency = 'high') AS urgent_count, count(DISTINCT nullif(product_code, '')) AS product_count
FROM latest WHERE main_topic IS NOT NULL GROUP BY ALL
"""

LOOKUP_ENTRIES = f"""
WITH {CURRENT_REVIEWS_CTE}
SELECT * FROM (
    SELECT unnest(['review', 'sentiment', 'product']) AS lookup_by,
           unnest([review_id, sentiment, product_code]) AS lookup_value,
           review_id, product_code, sentiment, main_topic, urgency, summary
    FROM latest WHERE {IS_LABELLED}
) WHERE lookup_value <> ''
"""
