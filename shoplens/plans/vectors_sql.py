"""The vector queries in DuckDB SQL, using brute-force pairwise comparison."""


def distance(left: str, right: str) -> str:
    return f"abs(round(1 - list_cosine_similarity({left}::DOUBLE[], {right}::DOUBLE[]), 9))"


def nonzero_vectors_sql(table: str) -> str:
    return f"(SELECT * FROM {table} WHERE list_max(embedding) <> 0 OR list_min(embedding) <> 0)"


def pairwise_distances_sql(
    query_table: str, item_table: str, join_condition: str = "true"
) -> str:
    """Build SQL for the cosine distance between each nonzero query vector ``q`` and nonzero item vector ``i``."""
    return f"""
    SELECT q.id AS query_id, i.id AS product_code, {distance("q.embedding", "i.embedding")} AS distance
    FROM {nonzero_vectors_sql(query_table)} q JOIN {nonzero_vectors_sql(item_table)} i ON {join_condition}"""


def nearest(candidates_sql: str, partition_by: str = "query_id", k: int = 5) -> str:
    """Build SQL for the ``k`` nearest candidates per ``partition_by`` key, with ``rank`` and ``score``."""
    return f"""
    SELECT *, row_number() OVER (PARTITION BY {partition_by} ORDER BY distance, product_code)::INT AS rank,
           1 / (1 + distance) AS score
    FROM ({candidates_sql}) QUALIFY rank <= {k}"""


def neighbour_lists_sql(table: str) -> str:
    """Build SQL that returns each item with its five nearest neighbours in ``codes``, excluding itself."""
    return f"""
    SELECT id, embedding, coalesce(codes, []) AS codes FROM {table}
    LEFT JOIN (SELECT query_id AS id, list(product_code ORDER BY rank) AS codes
               FROM ({nearest(pairwise_distances_sql(table, table, "q.id <> i.id"))}) GROUP BY ALL) USING (id)"""


ITEM_DISTANCES = pairwise_distances_sql("item_emb", "item_emb", "q.id <> i.id")
ITEM_NEIGHBOURS = nearest(ITEM_DISTANCES)
USER_NEIGHBOURS = nearest(pairwise_distances_sql("user_emb", "item_emb"))

# Defines the CTEs ``lines`` (export lines with validation results), ``exported`` (last valid line per id) and ``stored``.
EXPORTS_CTE = r"""
split AS (
    SELECT *, CASE WHEN regexp_full_match(embedding, '\[ *\]') THEN []
                   WHEN embedding LIKE '[%]' THEN string_split(embedding[2:-2], ',') END AS parts
    FROM embedding_exports
),
parsed AS (
    SELECT kind, line_no,
           CASE WHEN kind = 'item' THEN nullif(id, '')
                WHEN regexp_full_match(id, ' *[+-]?\d+ *') THEN TRY_CAST(id AS BIGINT)::VARCHAR END AS id,
           [CASE WHEN regexp_full_match(part, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                      AND isfinite(TRY_CAST(part AS FLOAT)) THEN TRY_CAST(part AS FLOAT) END
            FOR part IN parts] AS embedding
    FROM split
),
lines AS (
    SELECT *, CASE WHEN id IS NULL THEN 'bad_id'
                   WHEN embedding IS NULL OR list_count(embedding) < len(embedding) THEN 'bad_vector'
                   WHEN len(embedding) <> 32 THEN 'bad_dimension' END AS problem
    FROM parsed
),
exported AS (
    SELECT kind, id, embedding, line_no FROM lines WHERE problem IS NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY kind, id)
),
exported_items AS MATERIALIZED (SELECT id, embedding FROM exported WHERE kind = 'item'),
stored AS (
    SELECT 'item' AS kind, id, embedding FROM item_emb UNION ALL SELECT 'user', id::VARCHAR, embedding FROM user_emb
)"""

SIMILAR_ITEMS = f"""
SELECT query_id, rank, product_code, coalesce(product_name, 'Unknown product') AS product_name, distance, score
FROM ({ITEM_NEIGHBOURS}) LEFT JOIN products USING (product_code)
"""

ITEMS_FOR_USERS = f"SELECT query_id AS user_id, rank, product_code, distance, score FROM ({USER_NEIGHBOURS})"

ITEMS_FOR_TEXT_VECTORS = f"""
WITH {EXPORTS_CTE},
asked AS MATERIALIZED (
    SELECT line_no AS id, embedding FROM parsed
    WHERE kind = 'user' AND len(embedding) = 32 AND list_count(embedding) = 32
)
SELECT query_id AS line_no, rank, product_code, distance, score FROM ({nearest(pairwise_distances_sql("asked", "item_emb"), k=20)})
"""

LATEST_VALID_LINES = f"WITH {EXPORTS_CTE} SELECT * FROM exported"

MERGED_STORES = f"""
WITH {EXPORTS_CTE}
SELECT kind, id, coalesce(e.embedding, s.embedding) AS embedding,
       CASE WHEN line_no IS NULL THEN 'kept' WHEN s.embedding IS NULL THEN 'inserted' ELSE 'updated' END AS outcome,
       line_no
FROM stored s FULL JOIN exported e USING (kind, id)
"""

VERSION_STABILITY = f"""
WITH {EXPORTS_CTE},
compared AS (SELECT id FROM {nonzero_vectors_sql("item_emb")} INTERSECT SELECT id FROM {nonzero_vectors_sql("exported_items")})
SELECT id AS product_code,
       CASE WHEN n.codes IS NULL THEN 'old_only' WHEN o.codes IS NULL THEN 'new_only' ELSE 'both' END AS presence,
       CASE WHEN id IN (FROM compared) THEN {distance("o.embedding", "n.embedding")} END AS moved,
       CASE WHEN id IN (FROM compared) THEN len(list_intersect(o.codes, n.codes))::INT END AS shared_neighbours
FROM ({neighbour_lists_sql("item_emb")}) o FULL JOIN ({neighbour_lists_sql("exported_items")}) n USING (id)
"""
