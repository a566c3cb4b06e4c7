"""Declared schemas of the shop's twelve raw tables.

Columns are bound by name, never by position, and every table is read with exactly these
names and types.
"""

from __future__ import annotations

from pyspark.sql import types as T

L, D, S, DT = T.LongType(), T.DoubleType(), T.StringType(), T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "products": _schema(("product_id", L), ("product_name", S), ("category", S), ("segment", S),
                        ("price", D), ("cogs", D), ("launch_date", DT)),
    "customers": _schema(("customer_id", L), ("signup_date", DT), ("gender", S), ("age_group", S),
                         ("acquisition_channel", S)),
    "zip_regions": _schema(("zip", S), ("city", S), ("region", S), ("district", S)),
    "promotions": _schema(("promo_id", S), ("promo_name", S), ("promo_type", S), ("discount_value", D),
                          ("start_date", DT), ("end_date", DT), ("applicable_category", S),
                          ("promo_channel", S), ("stackable_flag", L), ("min_order_value", D)),
    "shop_orders": _schema(("order_id", L), ("order_date", DT), ("customer_id", L), ("order_status", S),
                           ("payment_method", S), ("device_type", S), ("order_source", S), ("zip", S)),
    "order_lines": _schema(("order_id", L), ("product_id", L), ("quantity", L), ("unit_price", D),
                           ("discount_amount", D), ("promo_id", S)),
    "payments": _schema(("order_id", L), ("payment_value", D), ("installments", L)),
    "shipments": _schema(("order_id", L), ("ship_date", DT), ("delivery_date", DT), ("shipping_fee", D)),
    "order_returns": _schema(("return_id", S), ("order_id", L), ("return_date", DT), ("return_reason", S),
                             ("return_quantity", L), ("refund_amount", D)),
    "reviews": _schema(("review_id", S), ("order_id", L), ("review_date", DT), ("rating", L)),
    "inventory": _schema(("snapshot_date", DT), ("product_id", L), ("category", S), ("segment", S),
                         ("stock_on_hand", L), ("units_received", L), ("units_sold", L),
                         ("stockout_days", L), ("days_of_supply", D), ("fill_rate", D),
                         ("stockout_flag", L), ("overstock_flag", L), ("reorder_flag", L),
                         ("sell_through_rate", D)),
    "web_traffic": _schema(("date", DT), ("traffic_source", S), ("sessions", L), ("unique_visitors", L),
                           ("page_views", L), ("bounce_rate", D), ("avg_session_duration_sec", D)),
}

TABLE_NAMES: tuple[str, ...] = tuple(SCHEMAS)

# Keys that must be unique on the "one" side of a many-to-one join.
ONE_SIDE_KEYS: tuple[tuple[str, str], ...] = (
    ("products", "product_id"),
    ("shop_orders", "order_id"),
    ("customers", "customer_id"),
    ("zip_regions", "zip"),
    ("promotions", "promo_id"),
)
