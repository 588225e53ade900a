"""Search-listing pages of the three shops turned into offer rows.

* JSON search API: parsed entirely by Spark (``from_json`` and higher-order
  functions over the ``data.rows`` array), no Python.
* WooCommerce and Odoo HTML: a narrow ``mapInArrow`` step reads raw field
  texts with the small HTML tree; price cleaning and URL completion are the
  shared Spark column functions.

Every extractor keeps the page copies until the (small) offer rows exist and
only then removes repeated deliveries, so page bodies never cross a shuffle.
Offer prices are carried wide (``DECIMAL(38,2)``) internally, so a price that
does not fit the stored precision can be reported instead of silently lost.  A
NULL price stands for one that is larger still.
"""

from __future__ import annotations

import re
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricetide.functions.columns import absolute_url, ascii_digits, clean_price, price_text, price_text_readable, to_cents, to_money
from pricetide.sources.html_tree import Element, parse_html
from pricetide.sources.pages import load_shops, shop_of, spread_for_python, with_block_flags

OFFER_COLUMNS = ("page_id", "position", "name", "rating", "price", "link", "image", "description")

_ROW_SCHEMA = "name STRING, slug STRING, averageRating STRING, defaultVariant STRING, image STRING"


def listing_pages(raw_page: DataFrame, shop: Row | None) -> DataFrame:
    """Usable listing pages of one shop (repeated deliveries still present); none without the shop."""
    of_shop = (F.col("source") == shop["source"]) if shop is not None else F.lit(False)
    pages = raw_page.filter((F.col("kind") == "listing") & of_shop)
    return with_block_flags(pages).filter("usable")


def _number_or_zero(raw: Column) -> tuple[Column, Column]:
    """(value, unreadable) of a JSON number that may come as a string; missing, '' or 0 give 0.

    A number above 36 whole digits is readable, but its value is NULL.
    """
    text = F.trim(ascii_digits(raw))
    empty = raw.isNull() | (raw == "")
    return (F.when(empty, F.lit(0)).otherwise(to_cents(text)),
            ~empty & ~text.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"))


def json_listing_offers(raw_page: DataFrame, store_source: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(offers, rejects)`` of the JSON search API's listing pages; offers keep a wide price."""
    shop = shop_of(load_shops(store_source), "json")
    # As the value of a field, a body with anything after its JSON is invalid as a whole.
    wrapped = F.concat(F.lit('{"page":'), F.col("body"), F.lit("}"))
    pages = listing_pages(raw_page, shop).select(
        "page_id", F.from_json(wrapped, "page STRUCT<data: STRUCT<rows: ARRAY<STRING>>>",
                               {"allowSingleQuotes": "false"})["page"].alias("j"))
    parsed = pages.select(
        "page_id",
        F.transform("j.data.rows", lambda e: F.from_json(e, _ROW_SCHEMA)).alias("rows"))

    def unreadable(o: Column) -> Column:
        rating_bad = _number_or_zero(o["averageRating"])[1]
        price_bad = _number_or_zero(F.from_json(o["defaultVariant"], "price STRING")["price"])[1]
        return F.coalesce(rating_bad | price_bad, F.lit(False))

    checked = parsed.select(
        "page_id", "rows",
        F.when(F.col("rows").isNull(), F.lit("invalid_json"))
        .when(F.exists("rows", unreadable), F.lit("unreadable_number")).alias("reason"))
    rejects = checked.filter(F.col("reason").isNotNull()).select("page_id", "reason") \
        .dropDuplicates(["page_id"])
    items = checked.filter(F.col("reason").isNull()).select(
        "page_id", F.posexplode("rows").alias("position", "o"))
    name = F.when(F.col("o.name").isNull() | (F.col("o.name") == ""), F.lit("")) \
        .otherwise(F.col("o.name"))
    rating = F.trim(ascii_digits(F.col("o.averageRating"))).try_cast("double")
    price = _number_or_zero(F.from_json(F.col("o.defaultVariant"), "price STRING")["price"])[0]
    slug = F.col("o.slug")
    base_url = shop["base_url"] if shop is not None else ""
    link = F.when(slug.isNotNull() & (slug != ""),
                  F.concat(F.lit(base_url), F.lit("/"), slug)).otherwise(F.lit(""))
    cdn = F.from_json(F.col("o.image"), "cdn STRING")["cdn"]
    image = F.when(cdn.isNotNull() & (cdn != ""), cdn).otherwise(F.lit(""))
    offers = items.select(
        "page_id", F.col("position").cast("int").alias("position"), name.alias("name"),
        F.coalesce(rating, F.lit(0.0)).alias("rating"), price.alias("price"),
        link.alias("link"), image.alias("image"), name.alias("description"))
    return offers.dropDuplicates(["page_id", "position"]), rejects


# ------------------------------------------------------------------ HTML shops

_RAW_ITEM = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("platform", T.StringType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("href", T.StringType()),
    T.StructField("price_text", T.StringType()),
    T.StructField("img", T.StringType()),
])


class Layout(NamedTuple):
    """Where a shop platform's listing pages hold their offers.

    Each field lists selectors in order of preference: ``tag.class``,
    ``tag[attribute=value]`` or ``tag[attribute*=part]``, with ``*`` for any tag.
    """

    cards: tuple[tuple[str, ...], ...]  # all matches of the first group that has any
    name: tuple[str, ...]
    link: tuple[str, ...]
    price: tuple[str, ...]
    image: tuple[str, ...]
    image_attributes: tuple[str, ...]
    title_holds_link: bool  # the link is the one inside the title, where there is a title


LAYOUTS = {
    "woo": Layout(
        cards=(("*[class~*=product-grid-item]", "*[class~*=type-product]"),),
        name=("*.wd-entities-title", "h3.product-title"), link=("a.product-image-link",),
        price=("span.woocommerce-Price-amount",), image=("img",),
        image_attributes=("data-lazy-src", "data-src", "src"), title_holds_link=True),
    "odoo": Layout(
        cards=(("form[action*=/shop/cart/update]",), ("*.oe_Product",), ("*.o_wsale_Product_grid_wrapper",)),
        name=("*.o_wsale_Products_item_title", "a[itemprop=name]", "h6"), link=("a[href*=/shop/Product/]",),
        price=("*[itemprop=price]", "*.oe_currency_value", "*.Product_price"),
        image=("img.img-fluid", "img[itemprop=image]", "img"),
        image_attributes=("data-src", "src"), title_holds_link=False),
}

_SELECTOR = re.compile(r"([\w*]+)(?:\.([\w-]+)|\[([\w-]+)(~?\*?=)(.+)\])?")


@lru_cache(maxsize=None)
def _selector(text: str):
    """The test that a selector stands for."""
    tag, cls, attribute, how, value = _SELECTOR.fullmatch(text).groups()
    holds = {
        None: lambda el: cls is None or el.has_class(cls),
        "=": lambda el: el.get(attribute) == value,
        "*=": lambda el: value in (el.get(attribute) or ""),
        "~*=": lambda el: any(value in word for word in el.classes),
    }[how]
    return lambda el: tag in ("*", el.tag) and holds(el)


def _first_matches(card: Element, selectors: tuple[str, ...]) -> dict[str, Element]:
    """The first descendant for each selector, all found in one walk over the card."""
    open_tests, found = {text: _selector(text) for text in selectors}, {}
    for el in card.descendants():
        for text in [text for text, test in open_tests.items() if test(el)]:
            found[text] = el
            del open_tests[text]
        if not open_tests:
            break
    return found


def read_cards(body: str, layout: Layout) -> list[tuple]:
    """Raw (name, href, price text, image) of every product card of a page, nested ones included."""
    matches = [[] for _ in layout.cards]
    for el in parse_html(body).descendants():
        for group, selectors in zip(matches, layout.cards):
            if any(_selector(text)(el) for text in selectors):
                group.append(el)
    rows = []
    for card in next(filter(None, matches), []):
        found = _first_matches(card, layout.name + layout.link + layout.price + layout.image)
        title, link, price, image = (next((found[text] for text in field if text in found), None)
                                     for field in (layout.name, layout.link, layout.price, layout.image))
        if title is not None and layout.title_holds_link:
            link = _first_matches(title, ("a",)).get("a")
        elif link is None and title is not None and title.tag == "a":
            link = title
        sources = [image.get(a) for a in layout.image_attributes] if image is not None else []
        rows.append(("Unknown Product" if title is None else title.stripped_text(),
                     (link.get("href") or "") if link is not None else "",
                     "" if price is None else price.stripped_text(), next(filter(None, sources), "")))
    return rows


#: Pages whose cards are held at once.
PAGES_AT_ONCE = 100


def _read_cards(batches):
    """Cards of every page, a few pages at a time: a batch may hold thousands of large pages."""
    texts = ("name", "href", "price_text", "img")
    schema = pa.schema([("page_id", pa.int64()), ("platform", pa.string()), ("position", pa.int32()), *((name, pa.string()) for name in texts)])
    for batch in batches:
        for start in range(0, batch.num_rows, PAGES_AT_ONCE):
            rows = []
            for page in batch.slice(start, PAGES_AT_ONCE).to_pylist():
                for pos, card in enumerate(read_cards(page["body"], LAYOUTS[page["platform"]])):
                    rows.append({"page_id": page["page_id"], "platform": page["platform"], "position": pos, **dict(zip(texts, card))})
            yield pa.RecordBatch.from_pylist(rows, schema=schema)


def html_listing_offers(raw_page: DataFrame, store_source: DataFrame,
                        platforms: tuple[str, ...] = ("woo", "odoo")) -> DataFrame:
    """Offers of the HTML shops' listing pages, all read in one pass; prices kept wide."""
    shops = [shop_of(load_shops(store_source), p) for p in platforms]
    shops = [s for s in shops if s is not None]
    known = F.col("source").isin(*[s["source"] for s in shops]) if shops else F.lit(False)
    pages = with_block_flags(raw_page.filter((F.col("kind") == "listing") & known)).filter("usable")
    platform, base = F.lit(None).cast("string"), F.lit(None).cast("string")
    for shop in shops:
        platform = F.when(F.col("source") == shop["source"], F.lit(shop["platform"])).otherwise(platform)
        base = F.when(F.col("platform") == shop["platform"], F.lit(shop["base_url"])).otherwise(base)
    raw = spread_for_python(pages.select("page_id", platform.alias("platform"), "body")) \
        .mapInArrow(_read_cards, _RAW_ITEM)
    price = F.when(price_text_readable(price_text("price_text")), clean_price("price_text")).otherwise(F.lit(0))
    offers = raw.select(
        "page_id", "platform", "position", "name", F.lit(0.0).alias("rating"), price.alias("price"),
        absolute_url("href", base).alias("link"), absolute_url("img", base).alias("image"),
        F.col("name").alias("description"))
    return offers.dropDuplicates(["page_id", "position"])


def narrowed(offers: DataFrame) -> DataFrame:
    """Offers as they can be stored; a price that doesn't fit is NULL."""
    return offers.select(*[to_money("price").alias("price") if c == "price" else c for c in OFFER_COLUMNS])


def extract_json_listing(raw_page: DataFrame, store_source: DataFrame) -> DataFrame:
    """One offer per element of ``data.rows`` of the JSON search API's usable listing pages."""
    return narrowed(json_listing_offers(raw_page, store_source)[0])


def extract_woo_listing(raw_page: DataFrame, store_source: DataFrame) -> DataFrame:
    """One offer per WooCommerce product card of the shop's usable listing pages."""
    return narrowed(html_listing_offers(raw_page, store_source, ("woo",)))


def extract_odoo_listing(raw_page: DataFrame, store_source: DataFrame) -> DataFrame:
    """One offer per Odoo product form (or fallback container) of usable listing pages."""
    return narrowed(html_listing_offers(raw_page, store_source, ("odoo",)))


def listing_offers(raw_page: DataFrame, store_source: DataFrame) -> DataFrame:
    """Offers of every shop's listing pages with ``platform``; prices kept wide."""
    json_offers = json_listing_offers(raw_page, store_source)[0].withColumn("platform", F.lit("json"))
    return json_offers.unionByName(html_listing_offers(raw_page, store_source))
