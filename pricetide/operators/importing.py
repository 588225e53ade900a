"""Taking over a dump of the stored tables: rows that break a limit, repeat a unique text or lack their parent stay out."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The most characters of a text column, in any table that has it; ``name`` is limited in offers only.
LIMITS = {"username": 255, "full_name": 255, "email": 255, "searched_product_name": 255, "product_name": 255, "name": 255,
          "phone_number": 20, "photo_path": 500, "filters": 50}
#: Texts that no two rows may share, with the id by which the first one is found.
UNIQUE = {"profile": ("username", "user_id"), "tracked_product": ("product_link", "tracked_product_id")}
#: The tables in which a row's parents must be, by the id that both have.
PARENTS = {"scraped_product": {"product_search": "product_search_id"}, "price_history": {"tracked_product": "tracked_product_id"},
           "watchlist": {"profile": "user_id", "tracked_product": "tracked_product_id"}}
#: Parents come before their children.
ORDER = ("profile", "user_session", "product_search", "tracked_product", "scraped_product", "price_history", "watchlist")


def judged_tables(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Each table with ``refused``: why a row can't be taken over, NULL for one that can.

    Only rows within the limits compete for a unique text, of which the smallest id
    has it.  A row whose parent is refused is refused too.
    """
    judged: dict[str, DataFrame] = {}
    for name in ORDER:
        df = tables[name]
        too_long = [F.when(F.length(c) > LIMITS[c], F.lit(f"{c} too long")) for c in df.columns if c in LIMITS]
        df = df.withColumn("refused", F.coalesce(*too_long, F.lit(None).cast("string")))
        if name in UNIQUE:
            text, row_id = UNIQUE[name]
            first = df.where("refused IS NULL").groupBy(text).agg(F.min(row_id).alias("_first"))
            df = df.join(first, text, "left").withColumn(
                "refused", F.coalesce("refused", F.when(F.col(row_id) > F.col("_first"), F.lit(f"repeated {text}")))).drop("_first")
        for parent, key in PARENTS.get(name, {}).items():
            present = judged[parent].where("refused IS NULL").select(key, F.lit(True).alias("_present"))
            df = df.join(present, key, "left").withColumn(
                "refused", F.coalesce("refused", F.when(F.col("_present").isNull(), F.lit(f"no {parent}")))).drop("_present")
        judged[name] = df.select(*tables[name].columns, "refused")
    return judged


def import_report(judged: dict[str, DataFrame]) -> DataFrame:
    """Kept and refused rows of each table."""
    return reduce(DataFrame.unionByName, [df.agg(F.count_if(F.col("refused").isNull()).alias("kept"), F.count("refused").alias("refused"))
                                          .select(F.lit(name).alias("table_name"), "kept", "refused") for name, df in judged.items()])


def quarantined(judged: dict[str, DataFrame]) -> DataFrame:
    """All refused rows as JSON, with their table and the reason."""
    return reduce(DataFrame.unionByName, [df.where("refused IS NOT NULL").select(
        F.lit(name).alias("table_name"), F.col("refused").alias("reason"), F.to_json(F.struct(*[c for c in df.columns if c != "refused"])).alias("row"))
        for name, df in judged.items()])
