"""Explicit schemas for the shop's tables. The library never uses schema inference."""

EMBEDDING_DIM = 32

CUSTOMERS = """
    customer_number bigint, customer_name string, contact_last_name string, contact_first_name string,
    phone string, address_line1 string, address_line2 string, city string, state string,
    postal_code string, country string, sales_rep_employee_number bigint, credit_limit decimal(10,2)
"""
PRODUCTS = """
    product_code string, product_name string, product_line string, product_scale string,
    product_vendor string, product_description string, quantity_in_stock smallint,
    buy_price decimal(10,2), msrp decimal(10,2)
"""
RATINGS = "customer_number bigint, product_code string, product_rating string"
ORDER_HEADERS = """
    order_number bigint, order_date date, required_date date, shipped_date date, status string,
    comments string, customer_number bigint
"""
ORDER_DETAILS = """
    order_number bigint, product_code string, quantity_ordered int, price_each decimal(10,2),
    order_line_number smallint
"""
ITEM_VECTORS = "id string, embedding array<float>"
USER_VECTORS = "id bigint, embedding array<float>"
EMBEDDING_EXPORTS = "line_no bigint, kind string, id string, embedding string"
MESSAGES = "partition_id bigint, msg_offset bigint, arrived_at timestamp, msg_key string, payload binary"
REVIEWS = """
    review_id string, product_code string, customer_id bigint, rating int, review_text string,
    event_time timestamp, sentiment string, main_topic string, summary string, urgency string
"""
VOTES = "vote_id bigint, city string, region string, candidate string, party string, event_time timestamp"
TRIPS = """
    trip_id bigint, city string, route_id string, start_time string, end_time string,
    passengers string, distance_km string
"""
PRODUCT_SEARCHES = (
    "search_id bigint, searched_at timestamp, phrase string, opened array<string>"
)
TRAINING_SET = """
    customer_number bigint, city string, state string, postal_code string, country string, credit_limit double,
    product_code string, product_line string, product_scale string, quantity_in_stock int, buy_price double,
    msrp double, product_rating int
"""

TABLES = {
    "customers": CUSTOMERS,
    "products": PRODUCTS,
    "ratings": RATINGS,
    "order_headers": ORDER_HEADERS,
    "order_details": ORDER_DETAILS,
    "item_emb": ITEM_VECTORS,
    "user_emb": USER_VECTORS,
    "embedding_exports": EMBEDDING_EXPORTS,
    "user_activity": MESSAGES,
    "reviews": REVIEWS,
    "votes": VOTES,
    "trips": TRIPS,
    "product_searches": PRODUCT_SEARCHES,
}
