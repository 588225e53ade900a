"""Search answering over the result cache and freshly landed listing pages.

A search key is (term, sort mode, page).  The cache answers a key with every
stored offer of every search row holding that term, page and mode.  Offer
sets are ranked once per key and then joined to the requests for that key,
so a popular term is ranked once, not once per request.

Answers grow with requests times offers of a key.  So whatever can be worked
out once for equal searches is, and the join that repeats the offers for each
request comes last: nothing sorts, stores or shuffles its rows.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricetide.functions.columns import history_order_key, ntz, strip_unicode, to_money
from pricetide.operators.offers import KEY, display_columns, validated_offers
from pricetide.operators.ranking import row_number_within
from pricetide.schemas import DEFAULT_AS_OF, SORT_MODES
from pricetide.session import reliable_checkpoint

OFFER_FIELDS = ("name", "rating", "price", "description", "link", "image", "source_rank", "position")
ID_MASK = 0x7FFFFFFFFFFFFFFF
#: Ranks of an answer that are joined at a time, and about how many requests for it they are joined to.
PART_RANKS = 1_000
PART_REQUESTS = 10_000

# Shop categories a search may be narrowed to, and the words the keyword
# filter drops from the front of a query.
CATEGORY_WORDS = ("laptop", "phone", "watch")


# ------------------------------------------------------------------ requests

def normalize_requests(requests: DataFrame) -> DataFrame:
    """Lower-cased, trimmed term; default sort mode and page; unknown sort modes invalid."""
    mode = F.col("filters")
    return requests.select(
        "request_id", "user_id",
        F.lower(strip_unicode("product_search")).alias("term"),
        F.coalesce(mode, F.lit("relevance")).alias("filters"),
        F.coalesce(F.col("page_number"), F.lit(1)).cast("int").alias("page_number"),
        (mode.isNull() | mode.isin(*SORT_MODES)).alias("valid"))


def expand_category(requests: DataFrame) -> DataFrame:
    """Drop queries under two characters; prefix the category when the query lacks it."""
    q = strip_unicode("product_search")
    category = F.coalesce(F.col("category"), F.lit("all"))
    query = F.when((category != "all") & ~F.lower(q).contains(category),
                   F.concat(category, F.lit(" "), q)).otherwise(q)
    return requests.filter(F.length(q) >= 2).select("request_id", query.alias("query"))


def rejected_requests(requests: DataFrame) -> DataFrame:
    """Requests that get no answer, with the reason."""
    return normalize_requests(requests).filter(~F.col("valid")).select("request_id", "filters", F.lit("unknown_sort_mode").alias("reason"))


def _valid_requests(requests: DataFrame) -> DataFrame:
    return normalize_requests(requests).filter("valid").drop("valid")


# ------------------------------------------------------------------ equal searches

def first_of_equal(requests: DataFrame, columns: list[str]) -> DataFrame:
    """Each ``request_id`` with ``first_id``, the smallest id of the requests that are equal in ``columns``."""
    firsts = requests.groupBy(*[F.col(c).alias(f"_{c}") for c in columns]).agg(F.min("request_id").alias("first_id"))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in columns]
    return requests.join(firsts, same).select("request_id", "first_id")


def only_first(requests: DataFrame, equal: DataFrame) -> DataFrame:
    """One request for each search in ``equal`` (see :func:`first_of_equal`)."""
    return requests.join(equal.select(F.col("first_id").alias("request_id")).distinct(), "request_id", "left_semi")


def answer_sizes(answers: DataFrame, key: list[str]) -> DataFrame:
    """The highest rank of each ``key``."""
    return answers.groupBy(*key).agg(F.max("rank").alias("_last"))


def _part(rank: Column | str) -> Column:
    return F.floor((F.col(rank) - 1) / PART_RANKS).cast("int")


def in_parts(requests: DataFrame, sizes: DataFrame, key: list[str]) -> DataFrame:
    """``requests`` with a row for each ``_part`` of their answer, dealt to all tasks.

    Many requests for one answer are split into groups, numbered by ``_group``.
    """
    tasks = int(requests.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    groups = requests.groupBy(*key).agg(F.ceil(F.count(F.lit(1)) / PART_REQUESTS).alias("_groups"))
    return requests.join(sizes.join(groups, key), key) \
        .withColumn("_group", F.pmod(F.xxhash64("request_id"), "_groups")) \
        .withColumn("_part", F.explode(F.sequence(F.lit(0), _part("_last")))).drop("_last", "_groups") \
        .repartition(tasks, *key, "_part", "_group")


def with_answers(parts: DataFrame, answers: DataFrame, key: list[str]) -> DataFrame:
    """Every request of :func:`in_parts` with the rows of its answer.

    A popular search has many requests and a long answer.  A part of the answer
    meets a group of the requests at a time, so that one search keeps many tasks
    busy and the requests held in memory stay few.  Offers come first in the join:
    each is then repeated for all requests of the group in a row, and such runs of
    equal values are quick to write and small.
    """
    cells = parts.select(*key, "_part", "_group").distinct()
    return answers.withColumn("_part", _part("rank")).join(cells, [*key, "_part"]) \
        .join(parts, [*key, "_part", "_group"]).drop("_part", "_group")


# ------------------------------------------------------------------ ranking

def mode_order(mode: Column, tie_breakers: list[Column]) -> list[Column]:
    """Sort columns for a row's own sort mode; unknown modes and relevance have no key.

    Ascending modes put NULL last and descending ones NULL first.
    """
    return [
        F.when(mode == "price-asc", F.col("price")).asc_nulls_last(),
        F.when(mode == "price-desc", F.col("price")).desc_nulls_first(),
        F.when(mode == "rating-asc", F.col("rating")).asc_nulls_last(),
        F.when(mode == "rating-desc", F.col("rating")).desc_nulls_first(),
        *tie_breakers,
    ]


def rank_offers(offers: DataFrame) -> DataFrame:
    """Rank each cached result set (search row, page, mode) by its own sort mode."""
    w = Window.partitionBy("product_search_id", "page_number", "filters").orderBy(
        *mode_order(F.col("filters"), [F.col("source_rank"), F.col("position"),
                                       F.col("scraped_product_id")]))
    return offers.select("scraped_product_id", "product_search_id", "page_number", "filters",
                         F.row_number().over(w).cast("int").alias("rank"))


def latest_search(searches: DataFrame) -> DataFrame:
    """Newest search row of every term (by created_at, NULL last, then id) and the row count."""
    agg = searches.groupBy("searched_product_name").agg(
        F.max_by(F.struct("product_search_id", "created_at"),
                 history_order_key("created_at", "product_search_id")).alias("s"),
        F.count(F.lit(1)).alias("n_searches"))
    return agg.select("searched_product_name", "s.product_search_id", "s.created_at",
                      F.col("n_searches").cast("long").alias("n_searches"))


def key_offers(searches: DataFrame, offers: DataFrame) -> DataFrame:
    """Every cached offer with its search key, ranked within the key by the key's mode.

    A popular term gathers the offers of all its search rows under one key,
    so the ranking uses :func:`row_number_within`, which splits a large key
    over many tasks instead of one window partition.
    """
    keyed = offers.join(
        searches.select("product_search_id", F.col("searched_product_name").alias("term")),
        "product_search_id")
    order = mode_order(F.col("filters"), [F.col("source_rank"), F.col("position"),
                                          F.col("scraped_product_id")])
    return row_number_within(keyed, list(KEY), order, "rank")


def cached_keys(searches: DataFrame, offers: DataFrame) -> DataFrame:
    """The distinct search keys that have at least one cached offer."""
    keyed = offers.select("product_search_id", "page_number", "filters").join(
        searches.select("product_search_id", F.col("searched_product_name").alias("term")),
        "product_search_id")
    return keyed.select(*KEY).distinct()


def ranked_fetched_offers(raw_page: DataFrame, store_source: DataFrame) -> DataFrame:
    """Good pooled offers of the newest landed listing pages, ranked per key by the key's mode.

    A key pools at most one page per shop, so this window stays small.
    """
    good = validated_offers(raw_page, store_source).filter("good")
    w = Window.partitionBy(*KEY).orderBy(
        *mode_order(F.col("filters"), [F.col("source_rank"), F.col("position"), F.col("pool_rank")]))
    return good.withColumn("rank", F.row_number().over(w).cast("int"))


class SearchIndex:
    """The static side of search answering, built once and reused for any batch of requests.

    Holds the ranked cached offers per key, the newest search id per term,
    the keys present in the cache and (when pages are given) the ranked good
    offers of landed listing pages.  ``materialize`` checkpoints the parts a
    long-running stream reads again in every micro-batch.
    """

    def __init__(self, searches: DataFrame, offers: DataFrame, raw_page: DataFrame | None = None,
                 store_source: DataFrame | None = None, materialize: bool = False):
        self.searches, self.offers = searches, offers
        self.raw_page, self.store_source = raw_page, store_source
        self.materialize = materialize
        self._ranked = self._fetched = None

    def _keep(self, df: DataFrame) -> DataFrame:
        return reliable_checkpoint(df) if self.materialize else df

    @property
    def ranked(self) -> DataFrame:
        if self._ranked is None:
            self._ranked = self._keep(key_offers(self.searches, self.offers))
        return self._ranked

    @property
    def latest(self) -> DataFrame:
        return latest_search(self.searches).select(
            F.col("searched_product_name").alias("term"),
            F.col("product_search_id").alias("reported_search_id"))

    @property
    def present(self) -> DataFrame:
        return cached_keys(self.searches, self.offers)

    @property
    def fetched(self) -> DataFrame:
        if self._fetched is None:
            self._fetched = self._keep(ranked_fetched_offers(self.raw_page, self.store_source))
        return self._fetched


def cached_answers(requests: DataFrame, searches: DataFrame, offers: DataFrame,
                   index: SearchIndex | None = None) -> DataFrame:
    """Valid requests joined to their key's ranked cached offers (all offer columns kept)."""
    index = index or SearchIndex(searches, offers)
    return with_answers(_cached_parts(requests, index), index.ranked, list(KEY))


def _cached_parts(requests: DataFrame, index: SearchIndex) -> DataFrame:
    """Valid requests with the newest search id of their term, in the parts of their cached answer."""
    sizes = answer_sizes(index.ranked, list(KEY)).join(index.latest, "term", "left")
    return in_parts(_valid_requests(requests), sizes, list(KEY))


def cached_offers(requests: DataFrame, searches: DataFrame, offers: DataFrame) -> DataFrame:
    """For each valid request, the cached offers of its key, ranked, with the newest search id."""
    return cached_answers(requests, searches, offers).select(
        "request_id", "rank", "scraped_product_id", "reported_search_id")


def cache_misses(requests: DataFrame, searches: DataFrame, offers: DataFrame,
                 index: SearchIndex | None = None) -> DataFrame:
    """Valid requests whose key has no cached offer (each repeated request appears)."""
    present = index.present if index is not None else cached_keys(searches, offers)
    return _valid_requests(requests).join(present, list(KEY), "left_anti").select("request_id", *KEY)


# ------------------------------------------------------------------ keyword filter

def keyword_match(query: Column, name: Column, strip_category: bool = True) -> Column:
    """True when ``name`` contains a word (2+ characters) of ``query``, ignoring case.

    A query without such a word matches everything.  With ``strip_category``
    a leading category word followed by white space is dropped first.
    """
    q = query
    if strip_category:
        q = F.regexp_replace(q, "(?iU)^(" + "|".join(CATEGORY_WORDS) + r")\s+", "")
    words = F.filter(F.split(F.lower(q), r"(?U)\s+"), lambda w: F.length(w) >= 2)
    lowered = F.lower(F.coalesce(name, F.lit("")))
    return (F.size(words) == 0) | F.exists(words, lambda w: F.instr(lowered, w) > 0)


def filter_relevant(requests: DataFrame, searches: DataFrame, offers: DataFrame,
                    strip_category: bool = True) -> DataFrame:
    """Cached offers whose name holds a word of the request's category-expanded query."""
    equal = first_of_equal(requests, ["product_search", "category", "filters", "page_number"])
    firsts = only_first(requests, equal)
    answers = cached_answers(firsts, searches, offers)
    kept = answers.join(expand_category(firsts), "request_id").filter(
        keyword_match(F.col("query"), F.col("name"), strip_category))
    kept = reliable_checkpoint(kept.select(F.col("request_id").alias("first_id"), "scraped_product_id", "rank"))
    parts = in_parts(equal, answer_sizes(kept, ["first_id"]), ["first_id"])
    return with_answers(parts, kept, ["first_id"]).select("request_id", "scraped_product_id", "rank")


def mark_tracked(requests: DataFrame, searches: DataFrame, offers: DataFrame,
                 watchlist: DataFrame, products: DataFrame) -> DataFrame:
    """Flag cached results whose exact link the requesting user already tracks."""
    index = SearchIndex(searches, offers)
    parts = _cached_parts(requests, index)
    watched = watchlist.select("user_id", "tracked_product_id").join(
        products.select("tracked_product_id", F.col("product_link").alias("link")),
        "tracked_product_id").select("user_id", "link").distinct()
    # The ranks that a user tracks in an answer are few, so they are looked up before offers are repeated.
    asked = _valid_requests(requests).select("user_id", *KEY).distinct().join(watched, "user_id")
    hits = asked.join(index.ranked.select(*KEY, "link", "rank"), [*KEY, "link"]) \
        .groupBy("user_id", *KEY, _part("rank").alias("_part")).agg(F.collect_set("rank").alias("_hits"))
    flagged = with_answers(parts.join(hits, ["user_id", *KEY, "_part"], "left"),
                           index.ranked.select(*KEY, "rank", "scraped_product_id"), list(KEY))
    return flagged.select("request_id", "scraped_product_id",
                          F.coalesce(F.array_contains("_hits", F.col("rank")), F.lit(False)).alias("tracked"))


# ------------------------------------------------------------------ fetching

def plan_fetches(misses: DataFrame, shops) -> DataFrame:
    """One fetch instruction per distinct missed key and shop.

    The JSON API is asked by POST for ``20 x page`` rows from offset
    ``20 x (page - 1)`` (so pages overlap, as the shop expects); the HTML shops
    get a GET of their paged search path with query parameters.  Shops come
    from the bounded shop table, so the expansion is a narrow ``explode``.
    """
    keys = misses.select(*KEY).distinct()
    page = F.col("page_number")
    rows = []
    for shop in shops:
        tokens = shop["sort_map"] or {}
        token = F.lit(None).cast("string")
        for mode, value in tokens.items():
            token = F.when(F.col("filters") == F.lit(mode), F.lit(value)).otherwise(token)
        if shop["platform"] == "json":
            field = F.split(token, ":", 2)
            body = F.to_json(F.struct(
                F.col("term").alias("searchText"),
                F.struct((page * 20).alias("limit"), ((page - 1) * 20).alias("offset")).alias("pagination"),
                F.array(F.create_map(field[0], field[1].cast("long"))).alias("sort")))
            method, url = F.lit("POST"), F.lit(shop["search_path"])
            params = F.create_map().cast("map<string,string>")
        else:
            body = F.lit(None).cast("string")
            method = F.lit("GET")
            url = F.concat(F.lit(shop["base_url"]),
                           F.replace(F.lit(shop["search_path"]), F.lit("{page}"), page.cast("string")))
            if shop["platform"] == "woo":
                params = F.create_map(F.lit("s"), F.col("term"), F.lit("orderby"), token,
                                      F.lit("shop_view"), F.lit("list"), F.lit("post_type"), F.lit("Product"),
                                      F.lit("per_page"), F.lit("24"))
            else:
                params = F.create_map(F.lit("search"), F.col("term"), F.lit("order"), token)
        rows.append(F.struct(F.lit(shop["source"]).alias("source"), method.alias("method"),
                             url.alias("url"), params.alias("params"), body.alias("body")))
    if not rows:
        rows.append(F.struct(*[F.lit(None).cast(t).alias(n) for n, t in (
            ("source", "string"), ("method", "string"), ("url", "string"),
            ("params", "map<string,string>"), ("body", "string"))]))
        keys = keys.filter(F.lit(False))
    planned = keys.select(*KEY, F.explode(F.array(*rows)).alias("f"))
    return planned.select(*KEY, "f.source", "f.method", "f.url", "f.params", "f.body")


def new_search_id(term: Column, filters: Column, page: Column, as_of: _dt.datetime) -> Column:
    """Stable positive id of the search row a run stores for a missed key."""
    return F.xxhash64(F.lit("product_search"), term, filters, page,
                      F.lit(as_of.isoformat())).bitwiseAND(F.lit(ID_MASK))


def fetched_answers(requests: DataFrame, searches: DataFrame, offers: DataFrame,
                    raw_page: DataFrame, store_source: DataFrame,
                    as_of: _dt.datetime = DEFAULT_AS_OF, index: SearchIndex | None = None) -> DataFrame:
    """Missed requests answered from the good pooled offers of their key's landed pages."""
    index = index or SearchIndex(searches, offers, raw_page, store_source)
    answered = cache_misses(requests, searches, offers, index).join(index.fetched, list(KEY))
    return answered.withColumn(
        "product_search_id", new_search_id(F.col("term"), F.col("filters"), F.col("page_number"), as_of))


def search_offers(requests: DataFrame, searches: DataFrame, offers: DataFrame,
                  raw_page: DataFrame, store_source: DataFrame,
                  as_of: _dt.datetime = DEFAULT_AS_OF, index: SearchIndex | None = None) -> DataFrame:
    """Every valid request answered with ranked offers: from the cache on a hit, else fetched."""
    index = index or SearchIndex(searches, offers, raw_page, store_source)
    cols = ["request_id", "rank", "origin", "product_search_id", *OFFER_FIELDS]
    hits = cached_answers(requests, searches, offers, index).select(
        "request_id", "rank", F.lit("cache").alias("origin"),
        F.col("reported_search_id").alias("product_search_id"), *OFFER_FIELDS)
    fetched = fetched_answers(requests, searches, offers, raw_page, store_source, as_of, index).select(
        "request_id", "rank", F.lit("fetched").alias("origin"), "product_search_id",
        *[to_money("price").alias("price") if c == "price" else c for c in OFFER_FIELDS])
    return hits.select(*cols).unionByName(fetched.select(*cols))


def store_offers(requests: DataFrame, searches: DataFrame, offers: DataFrame,
                 raw_page: DataFrame, store_source: DataFrame,
                 as_of: _dt.datetime = DEFAULT_AS_OF,
                 index: SearchIndex | None = None) -> tuple[DataFrame, DataFrame]:
    """``(new_searches, new_offers)``: one search row per distinct missed key, and its good offers."""
    misses = cache_misses(requests, searches, offers, index).select(*KEY).distinct()
    new_searches = misses.select(
        new_search_id(F.col("term"), F.col("filters"), F.col("page_number"), as_of).alias("product_search_id"),
        F.col("term").alias("searched_product_name"),
        ntz(as_of).alias("created_at"), "filters", "page_number")
    good = index.fetched if index is not None else validated_offers(raw_page, store_source).filter("good")
    stored = new_searches.join(
        good.withColumnRenamed("term", "searched_product_name"),
        ["searched_product_name", "filters", "page_number"])
    new_offers = stored.select(
        "searched_product_name", "filters", "page_number", "source_rank", "position",
        "product_search_id", "name", "rating", to_money("price").alias("price"), "description",
        "link", "image")
    return new_searches, new_offers


def search_results_page(requests: DataFrame, searches: DataFrame, offers: DataFrame,
                        raw_page: DataFrame, store_source: DataFrame,
                        as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """What a user sees per typed search: expanded, searched, cleaned and keyword-filtered offers."""
    equal = first_of_equal(requests, ["product_search", "category", "filters", "page_number"])
    firsts = only_first(requests, equal)
    expanded = expand_category(firsts)
    as_typed = firsts.drop("product_search").join(
        expanded.withColumnRenamed("query", "product_search"), "request_id")
    answered = search_offers(as_typed, searches, offers, raw_page, store_source, as_of)
    view = answered.select("request_id", "rank", *display_columns())
    kept = view.join(expanded, "request_id").filter(
        keyword_match(F.col("query"), F.col("product_name"), True))
    # A search on a popular term keeps many offers: renumber and count them
    # without sending one search's rows through a single window task.
    renumbered = row_number_within(kept.drop("query").withColumnsRenamed({"rank": "_old_rank", "request_id": "first_id"}),
                                   ["first_id"], [F.col("_old_rank").asc()], "rank")
    sizes = answer_sizes(renumbered, ["first_id"]).withColumn("has_more", F.col("_last") >= 10)
    out = with_answers(in_parts(equal, sizes, ["first_id"]), renumbered, ["first_id"])
    return out.select("request_id", "rank", "product_name", "rating", "price", "product_link",
                      "image_url", "source_site", "description", "has_more")


def page_summary(requests: DataFrame, page: DataFrame) -> DataFrame:
    """Per request kept by the category rule: offers shown and the load-more flag."""
    counts = page.groupBy("request_id").agg(F.count(F.lit(1)).alias("offer_count"))
    kept = expand_category(requests).select("request_id")
    return kept.join(counts, "request_id", "left").select(
        "request_id", F.coalesce("offer_count", F.lit(0)).cast("long").alias("offer_count"),
        (F.coalesce("offer_count", F.lit(0)) >= 10).alias("has_more"))


def approx_term_reach(requests: DataFrame, log2_buckets: int = 14) -> DataFrame:
    """Per normalised term: exact request count and an approximate distinct-user count.

    HyperLogLog sketches merge map-side, so a hot term never gathers its
    users in one place.  They list the users of rare terms, whose counts are
    exact in practice.
    """
    valid = _valid_requests(requests)
    return valid.groupBy("term").agg(
        F.count(F.lit(1)).alias("requests"),
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", log2_buckets)).cast("double").alias("approx_users"))
