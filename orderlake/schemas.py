"""Schemas of the tables shared between jobs, as DDL strings."""

ORDER_VALUE_COLUMNS = (
    "customer_name",
    "product_name",
    "quantity",
    "price",
    "order_date",
)
ORDER_COLUMNS = ("order_id", *ORDER_VALUE_COLUMNS)
GOLD_COLUMNS = ("product_name", "total_quantity", "avg_price", "total_orders")

PRICE_TYPE = "decimal(10,2)"

SOURCE_ORDERS = (
    "order_id bigint, customer_name string, product_name string, "
    f"quantity int, price {PRICE_TYPE}, order_date timestamp_ntz"
)

SNAPSHOTS = (
    "order_id bigint, customer_name string, product_name string, "
    "quantity bigint, price double, order_date timestamp_ntz, snapshot_at timestamp"
)

SNAPSHOT_TIMES = "snapshot_at timestamp"

SILVER_ORDERS = (
    "order_id bigint, customer_name string, product_name string, "
    "quantity int, price double, order_date timestamp"
)

GOLD = (
    "product_name string, total_quantity bigint, avg_price double, total_orders bigint"
)

TOPIC_MESSAGES = "msg_offset bigint, msg_partition int, msg_key binary, msg_value binary, broker_at timestamp"

BRONZE_LOG = "json_value string"

LANDED_LINES = "file_name string, line_no bigint, landed_at timestamp, json_line string"

SCORE_REQUESTS = (
    "request_id bigint, received_at timestamp, caller string, request_body string"
)

MODEL_VERSIONS = (
    "model_name string, model_version bigint, stage string, model_type string, feature string, "
    "slope double, intercept double, mse double, r2 double, "
    "created_at timestamp, promoted_at timestamp"
)

REGISTRY = f"{MODEL_VERSIONS}, run_id string, signature string, earlier_promotions array<timestamp>"
