"""Landed pages: ingestion, blocking flags, shop configuration and URL routing."""

from __future__ import annotations

import os
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from pricetide.schemas import TABLE_SCHEMAS

# Shop rows already read, so that one job's several extractors read the
# configuration once; an entry goes with its DataFrame.
_SHOPS_READ: WeakKeyDictionary[DataFrame, list[Row]] = WeakKeyDictionary()


def load_shops(store_source: DataFrame) -> list[Row]:
    """The shop table, in pooling order: configuration with one row for each shop."""
    rows = _SHOPS_READ.get(store_source)
    if rows is None:
        rows = _SHOPS_READ[store_source] = store_source.orderBy("source_rank").collect()
    return rows


def shop_of(shops: list[Row], platform: str) -> Row | None:
    for row in shops:
        if row["platform"] == platform:
            return row
    return None


def route_url(url: Column, shops: list[Row]) -> Column:
    """Platform whose extractor reads a link: Odoo pattern first, then JSON, else WooCommerce.

    Patterns are matched anywhere in the link, case-sensitively, as stored.
    """
    odoo, json_shop = shop_of(shops, "odoo"), shop_of(shops, "json")
    routed = F.lit("woo")
    # Build the chain inside out so Odoo is tested first.
    if json_shop is not None:
        routed = F.when(F.regexp_like(url, F.lit(json_shop["host_pattern"])), F.lit("json")).otherwise(routed)
    if odoo is not None:
        routed = F.when(F.regexp_like(url, F.lit(odoo["host_pattern"])), F.lit("odoo")).otherwise(routed)
    return F.when(url.isNotNull(), routed)


def platform_source(platform: Column, shops: list[Row]) -> Column:
    """The shop name of a platform value."""
    out = F.lit(None).cast("string")
    for row in reversed(shops):
        out = F.when(platform == F.lit(row["platform"]), F.lit(row["source"])).otherwise(out)
    return out


def route_pages(products: DataFrame, store_source: DataFrame) -> DataFrame:
    """The platform (and shop) whose page extractor reads each tracked product's link."""
    shops = load_shops(store_source)
    routed = products.select("tracked_product_id",
                             route_url(F.col("product_link"), shops).alias("platform"))
    return routed.select("tracked_product_id", "platform",
                         platform_source(F.col("platform"), shops).alias("source"))


#: Session setting: the number of tasks that parse pages, where it isn't that of the scan.
PARSE_TASKS = "spark.pricetide.parseTasks"


def spread_for_python(df: DataFrame, tasks: int | None = None) -> DataFrame:
    """Deal rows to ``tasks`` tasks before a Python step; by default they stay where they were read.

    Without an argument, the setting ``PARSE_TASKS`` counts.

    Only useful where a few small files hold pages that take long to parse, since
    it sends every page body over the network.
    """
    tasks = tasks or int(df.sparkSession.conf.get(PARSE_TASKS, "0"))
    return df.repartition(tasks) if tasks else df


def block_reason(status: Column | str = "status", body: Column | str = "body") -> Column:
    """Why a page is unusable: ``status`` (not 2xx), ``no_body`` or ``captcha``; NULL when usable.

    Any lower-cased ``captcha`` (so reCAPTCHA and hCaptcha too) or
    ``cf-challenge`` in the body marks a challenge page, whatever its status.
    """
    s = F.col(status) if isinstance(status, str) else status
    b = F.col(body) if isinstance(body, str) else body
    lowered = F.lower(b)
    return (F.when(~s.between(200, 299), F.lit("status"))
            .when(b.isNull(), F.lit("no_body"))
            .when(lowered.contains("captcha") | lowered.contains("cf-challenge"), F.lit("captcha")))


def with_block_flags(pages: DataFrame) -> DataFrame:
    reason = block_reason()
    return pages.withColumn("reason", reason).withColumn("usable", F.col("reason").isNull())


def flag_blocked_pages(pages: DataFrame) -> DataFrame:
    """One row per distinct page id: usable or not, and why not."""
    flagged = pages.select("page_id", block_reason().alias("reason"))
    return flagged.dropDuplicates(["page_id"]).select(
        "page_id", F.col("reason").isNull().alias("usable"), "reason")


def ingest_raw_pages(pages: DataFrame) -> DataFrame:
    """Distinct landed pages with every column unchanged, plus ``usable`` and ``reason``.

    Repeated deliveries are identical rows; the partial aggregation of
    ``dropDuplicates`` collapses them before the shuffle.
    """
    cols = [f.name for f in TABLE_SCHEMAS["raw_page"].fields]
    distinct = pages.select(*cols).dropDuplicates(["page_id"])
    reason = block_reason()
    return distinct.select(*cols, reason.isNull().alias("usable"), reason.alias("reason"))


def write_ingested_pages(ingested: DataFrame, out_dir: str) -> dict[str, str]:
    """Write usable pages to a clean table and the others, with reason, to quarantine.

    One pass: the rows are written once, partitioned by ``usable``, so the
    de-duplication of page bodies is not repeated per destination.  The clean
    table is ``usable=true`` and the quarantine folder ``usable=false``.
    """
    root = os.path.join(out_dir, "raw_page_ingested")
    ingested.write.mode("overwrite").partitionBy("usable").parquet(root)
    return {"clean": os.path.join(root, "usable=true"), "quarantine": os.path.join(root, "usable=false")}
