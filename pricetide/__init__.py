"""pricetide: multi-store price comparison and price tracking on Apache Spark.

The package turns tables of fetched store pages, cached search results,
watchlists and price observations into typed offers, ranked search answers,
price histories and per-user dashboards.  Every operator is a plain
``DataFrame -> DataFrame`` function; the ``plans`` package wires them to
stored tables, and ``streaming`` runs the incremental variants.
"""

__all__ = ["session", "schemas"]
