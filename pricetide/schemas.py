"""Declared schemas of the stored tables, the landed inputs and the command logs.

Nothing is ever inferred: every scan uses one of these ``StructType`` values.
Money is ``DECIMAL(10,2)`` rupees, times are ``TIMESTAMP_NTZ`` meant as UTC.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
TS = T.TimestampNTZType()

# Default evaluation time ("now") of the per-user questions and retention jobs.
DEFAULT_AS_OF = _dt.datetime(2026, 12, 1, 0, 0, 0)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


TABLE_SCHEMAS: dict[str, T.StructType] = {
    "store_source": _struct(
        ("source", T.StringType()), ("source_rank", T.IntegerType()), ("platform", T.StringType()),
        ("host_pattern", T.StringType()), ("base_url", T.StringType()), ("search_path", T.StringType()),
        ("sort_map", T.MapType(T.StringType(), T.StringType()))),
    "profile": _struct(
        ("user_id", T.LongType()), ("username", T.StringType()), ("full_name", T.StringType()),
        ("email", T.StringType()), ("phone_number", T.StringType()), ("photo_path", T.StringType()),
        ("created_at", TS)),
    "user_session": _struct(
        ("session_id", T.StringType()), ("username", T.StringType()), ("created_at", TS),
        ("expired_at", TS)),
    "account_event": _struct(
        ("seq", T.LongType()), ("action", T.StringType()), ("username", T.StringType()),
        ("session_id", T.StringType()), ("user_id", T.LongType()), ("full_name", T.StringType()),
        ("email", T.StringType()), ("phone_number", T.StringType()), ("event_at", TS)),
    "tracked_product": _struct(
        ("tracked_product_id", T.LongType()), ("product_link", T.StringType()),
        ("product_name", T.StringType()), ("latest_price", MONEY), ("created_at", TS)),
    "watchlist": _struct(
        ("user_id", T.LongType()), ("tracked_product_id", T.LongType()), ("target_price", MONEY),
        ("notify", T.BooleanType())),
    "price_history": _struct(
        ("price_history_id", T.LongType()), ("tracked_product_id", T.LongType()), ("price", MONEY),
        ("discount", MONEY), ("recorded_at", TS)),
    "watch_command": _struct(
        ("seq", T.LongType()), ("action", T.StringType()), ("user_id", T.LongType()),
        ("product_link", T.StringType()), ("product_name", T.StringType()),
        ("latest_price", T.StringType()), ("tracked_product_id", T.LongType()),
        ("target_price", MONEY), ("notify", T.BooleanType()), ("issued_at", TS)),
    "search_request": _struct(
        ("request_id", T.LongType()), ("user_id", T.LongType()), ("product_search", T.StringType()),
        ("category", T.StringType()), ("filters", T.StringType()), ("page_number", T.IntegerType()),
        ("requested_at", TS)),
    "product_search": _struct(
        ("product_search_id", T.LongType()), ("searched_product_name", T.StringType()),
        ("created_at", TS)),
    "scraped_product": _struct(
        ("scraped_product_id", T.LongType()), ("product_search_id", T.LongType()),
        ("page_number", T.IntegerType()), ("filters", T.StringType()), ("name", T.StringType()),
        ("rating", T.DoubleType()), ("price", MONEY), ("description", T.StringType()),
        ("link", T.StringType()), ("image", T.StringType()), ("source_rank", T.IntegerType()),
        ("position", T.IntegerType())),
    "raw_page": _struct(
        ("page_id", T.LongType()), ("kind", T.StringType()), ("source", T.StringType()),
        ("url", T.StringType()), ("term", T.StringType()), ("filters", T.StringType()),
        ("page_number", T.IntegerType()), ("status", T.IntegerType()), ("body", T.StringType()),
        ("fetched_at", TS)),
}

# The seven stored tables; the rest are landed inputs and command logs.
STORED_TABLES = ("profile", "user_session", "tracked_product", "watchlist", "price_history",
                 "product_search", "scraped_product")

# Columns that later schema versions added, with how an older snapshot fills them.
ADDED_COLUMNS: dict[str, tuple[str, ...]] = {
    "watchlist": ("target_price", "notify"),
    "user_session": ("expired_at",),
    "profile": ("full_name", "email", "phone_number", "photo_path"),
}

# Sort modes a search may ask for.
SORT_MODES = ("price-asc", "price-desc", "relevance", "rating-asc", "rating-desc")

# Offer record produced by every listing extractor.
OFFER_FIELDS = _struct(
    ("name", T.StringType()), ("rating", T.DoubleType()), ("price", MONEY),
    ("link", T.StringType()), ("image", T.StringType()), ("description", T.StringType()))
