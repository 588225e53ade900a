"""Column expressions shared by the jobs (all JVM-side, no Python UDFs)."""

from pricetide.functions.columns import (
    absolute_url, clean_price, day_label, discount_amount, history_order_asc, history_order_desc,
    history_order_key, indian_money, iso_timestamp, pct_one_decimal, site_of, strip_unicode,
)
