"""Price and discount of product pages, one reader per shop platform.

Pages are routed by URL to a platform.  Python reads only what needs a
document tree (the JSON-LD fold, the WooCommerce and Odoo price elements) and
returns raw texts; price cleaning and all arithmetic run as Spark
expressions, so one definition of price cleaning serves every extractor.
"""

from __future__ import annotations

import json
from decimal import Decimal, InvalidOperation
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricetide.functions.columns import clean_price, discount_amount, to_money
from pricetide.sources.html_tree import parse_html, tag_is
from pricetide.sources.pages import load_shops, route_url, spread_for_python, with_block_flags

RAW_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("platform", T.StringType()),
    T.StructField("has_block", T.BooleanType()),
    T.StructField("price_text", T.StringType()),
    T.StructField("list_text", T.StringType()),
    T.StructField("block_text", T.StringType()),
])

# ----------------------------------------------------------------- JSON-LD fold


def _falsy(value) -> bool:
    """JSON values that count as empty: null, false, '', 0, [] and {}."""
    if value is None or isinstance(value, bool):
        return not value
    if isinstance(value, (str, list, dict)):
        return not value
    if isinstance(value, (int, float, Decimal)):
        return value == 0
    return False


def _number(value) -> Decimal:
    """Read a JSON value as a finite number; raises ``ValueError`` when it is not one."""
    if isinstance(value, bool):
        return Decimal(int(value))
    if isinstance(value, (int, Decimal)):
        out = Decimal(value)
    elif isinstance(value, float):
        out = Decimal(repr(value))
    elif isinstance(value, str):
        try:
            out = Decimal(value.strip().replace("_", ""))
        except InvalidOperation as exc:
            raise ValueError(value) from exc
    else:
        raise ValueError(value)
    if not out.is_finite():
        raise ValueError(value)
    return out


class _Reading(NamedTuple):
    """What one script says; None where it says nothing.  ``complete``: no value in it was malformed."""

    price: Decimal | None = None
    discount: Decimal | None = None
    complete: bool = False


def _read_script(text: str | None) -> _Reading:
    """Price and discount of one JSON-LD script, which may hold the real object as text in ``children``."""
    try:
        product = json.loads(text or "", parse_float=Decimal)
        if isinstance(product, dict) and "children" in product:
            product = json.loads(product["children"], parse_float=Decimal)
    except (ValueError, TypeError):
        return _Reading()
    if not isinstance(product, dict):
        return _Reading()
    offer = product.get("offers")
    stated = [offer.get(k) for k in ("price", "lowPrice")] if isinstance(offer, dict) else []
    current = next((v for v in stated if not _falsy(v)), None)
    if current is None:
        return _Reading(complete=True)
    price = None
    try:
        price = _number(current)
        saved = Decimal(0) if _falsy(offer.get("highPrice")) else _number(offer["highPrice"]) - price
    except ValueError:
        return _Reading(price)
    return _Reading(price, saved if saved > 0 else None, True)


def jsonld_price(scripts: list[str | None]) -> tuple[Decimal, Decimal]:
    """Price and discount of a page: the last stated values up to the first complete script with a price.

    Both are 0 where no script states them.
    """
    prices, discounts = [Decimal(0)], [Decimal(0)]
    for reading in map(_read_script, scripts):
        prices += [] if reading.price is None else [reading.price]
        discounts += [] if reading.discount is None else [reading.discount]
        if reading.complete and prices[-1] > 0:
            break
    return prices[-1], discounts[-1]


# ----------------------------------------------------------------- page readers


def read_jsonld_page(body: str) -> dict:
    root = parse_html(body)
    scripts = [el.raw_text() for el in root.find_all(
        lambda el: el.tag == "script" and el.get("type") == "application/ld+json")]
    price, discount = jsonld_price(scripts)
    return {"has_block": True, "price_text": str(price), "list_text": str(discount), "block_text": None}


def read_woo_page(body: str) -> dict:
    root = parse_html(body)
    block = root.find(tag_is("p", "price")) or root.find(tag_is("span", "woocommerce-Price-amount"))
    if block is None:
        return {"has_block": False, "price_text": None, "list_text": None, "block_text": None}
    struck, sale = block.find(tag_is("del")), block.find(tag_is("ins"))
    if struck is not None and sale is not None:
        return {"has_block": True, "price_text": sale.text(), "list_text": struck.text(), "block_text": None}
    return {"has_block": True, "price_text": None, "list_text": None, "block_text": block.text()}


def read_odoo_page(body: str) -> dict:
    root = parse_html(body)
    shown = root.find(tag_is("span", "oe_price")) or root.find(tag_is("span", "product-price"))
    listed = root.find(tag_is("span", "oe_default_price"))
    list_text = None
    if listed is not None and not listed.has_class("d-none"):
        list_text = listed.text()
    return {"has_block": shown is not None, "price_text": shown.text() if shown is not None else None,
            "list_text": list_text, "block_text": None}


_READERS = {"json": read_jsonld_page, "woo": read_woo_page, "odoo": read_odoo_page}


def _page_reader(keep: tuple[str, ...]):
    names = [f.name for f in RAW_SCHEMA.fields]

    def read(batches):
        for pdf in batches:
            out = [dict(page_id=pid, platform=platform, **_READERS[platform](body))
                   for pid, platform, body in zip(pdf["page_id"], pdf["platform"], pdf["body"])]
            frame = pd.DataFrame(out, columns=names)
            for name in keep:
                frame[name] = pdf[name].values
            yield frame
    return read


def read_product_pages(pages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Raw price texts of pages carrying ``page_id``, ``platform`` and ``body``.

    A narrow map: no shuffle; only these columns (plus ``keep``, passed
    through unchanged) cross into Python.
    """
    schema = T.StructType(RAW_SCHEMA.fields + [pages.schema[name] for name in keep])
    narrow = spread_for_python(pages.select("page_id", "platform", "body", *keep))
    return narrow.mapInPandas(_page_reader(keep), schema)


# ----------------------------------------------------------------- Spark side


def finish_prices(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Turn raw texts into price, discount, parse_ok and reject_reason, per platform.

    JSON-LD: the folded price and discount.  WooCommerce: with both a struck
    and a sale price, the sale price and the non-negative difference, else the
    whole block; any empty or non-numeric text rejects the page.  Odoo: the
    shown price (empty reads as 0) and the list price minus it, which may be
    negative; non-numeric text rejects the page.  No price block gives 0.
    """
    zero = F.lit(0).cast("decimal(38,2)")
    platform, has_block = F.col("platform"), F.col("has_block")
    paired = F.col("price_text").isNotNull()
    # JSON-LD
    ld_price = F.round(F.col("price_text").try_cast("decimal(38,10)"), 2)
    ld_discount = F.round(F.col("list_text").try_cast("decimal(38,10)"), 2)
    # WooCommerce
    sale = clean_price("price_text", empty_as_zero=False)
    struck = clean_price("list_text", empty_as_zero=False)
    whole = clean_price("block_text", empty_as_zero=False)
    woo_price = F.when(~has_block, zero).when(paired, sale).otherwise(whole)
    woo_discount = F.when(has_block & paired, discount_amount(struck, sale)).otherwise(zero)
    woo_bad = has_block & F.when(paired, sale.isNull() | struck.isNull()).otherwise(whole.isNull())
    # Odoo
    shown = F.when(has_block, clean_price("price_text")).otherwise(zero)
    listed = clean_price("list_text")
    odoo_discount = F.when(F.col("list_text").isNotNull(),
                           discount_amount(listed, shown, clamp=False)).otherwise(zero)
    odoo_bad = shown.isNull() | (F.col("list_text").isNotNull() & listed.isNull())

    price = (F.when(platform == "json", ld_price).when(platform == "woo", woo_price)
             .otherwise(shown))
    discount = (F.when(platform == "json", ld_discount).when(platform == "woo", woo_discount)
                .otherwise(odoo_discount))
    bad = (F.when(platform == "json", F.lit(False)).when(platform == "woo", woo_bad)
           .otherwise(odoo_bad))
    staged = raw.select("page_id", "platform", *keep, to_money(price).alias("_p"),
                        to_money(discount).alias("_d"), bad.alias("_bad"))
    bad = F.col("_bad") | F.col("_p").isNull() | F.col("_d").isNull()
    return staged.select(
        "page_id", "platform", *keep,
        F.when(~bad, F.col("_p")).alias("price"),
        F.when(~bad, F.col("_d")).alias("discount"),
        F.when(~bad, F.col("_p") > 0).otherwise(F.lit(False)).alias("parse_ok"),
        F.when(bad, F.lit("unreadable_price")).alias("reject_reason"))


def usable_product_pages(raw_page: DataFrame, shops) -> DataFrame:
    """Usable product pages with the platform their URL routes to (copies still present)."""
    pages = with_block_flags(raw_page.filter(F.col("kind") == "product"))
    return pages.filter("usable").withColumn("platform", route_url(F.col("url"), shops))


def _extract_platform(raw_page: DataFrame, store_source: DataFrame, platform: str) -> DataFrame:
    """Distinct-page price rows of one platform.

    Pages are read where they lie and only the small result rows are
    de-duplicated, so page bodies never cross a shuffle.
    """
    shops = load_shops(store_source)
    pages = usable_product_pages(raw_page, shops).filter(F.col("platform") == platform)
    rows = finish_prices(read_product_pages(pages))
    return rows.dropDuplicates(["page_id"])


def extract_jsonld_price(raw_page: DataFrame, store_source: DataFrame) -> DataFrame:
    """Price and discount from the JSON-LD scripts of the JSON-API shop's product pages."""
    return _extract_platform(raw_page, store_source, "json").select(
        "page_id", "price", "discount", "parse_ok")


def extract_woo_price(raw_page: DataFrame, store_source: DataFrame) -> DataFrame:
    """Sale price and discount of WooCommerce product pages; unreadable price text is rejected."""
    return _extract_platform(raw_page, store_source, "woo").drop("platform")


def extract_odoo_price(raw_page: DataFrame, store_source: DataFrame) -> DataFrame:
    """Price and discount against a visible list price of Odoo product pages."""
    return _extract_platform(raw_page, store_source, "odoo").drop("platform")
