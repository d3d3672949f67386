"""Record linkage between sales and energy certificates, which share only a free-text address.

Both sides are normalized to a postcode and an address key. Fuzzy scores are computed between
distinct addresses only, and sale-certificate pairs are expanded only when the pairs themselves
are the output. Addresses with different house or flat numbers never match.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bool_or,
    coalesce,
    col,
    concat,
    count_distinct,
    count_if,
    explode,
    inline,
    least,
    lit,
    max_by,
    sequence,
    struct,
    try_divide,
    when,
)

from deedworks.analysis.market import sale_year, filter_sold_since
from deedworks.functions.text import address_key, has_address_key, house_numbers
from deedworks.operators.components import connected_components
from deedworks.operators.sequences import asof_join
from deedworks.operators.similarity import SimilarityJoin, meets_similarity_threshold
from deedworks.operators.skew import HotKeys, find_hot_keys, lookup_join, pair_join
from deedworks.sources.scratch import literal_table, materialize, materialize_if_large

ADDRESS_KEYS = ("postcode", "address_key")
# A sale's address may match a certificate address that is spelt differently.
MATCHED_ADDRESS_KEYS = ("postcode", "matched_key")
ADDRESS_LINES = ("address1", "address2", "address3")
MIN_FUZZY_PCT = 80
MIN_ANCHOR_PCT = 90
LINK_METHODS = ("exact", "fuzzy", "uprn")
FLAT_TYPES = ("Flat", "Maisonette")
# Upper bound on distinct sale dates per address. Affects skew handling only, never results.
MAX_SALE_DAYS = 50 * 365


def select_keyed_sales(sales: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``columns`` from sales, plus the ``postcode`` and ``address_key`` join keys."""
    key = address_key("saon", "paon", "street").alias("address_key")
    return sales.select(*columns, "postcode", key)


def select_keyed_certificates(
    certificates: DataFrame, *columns: Column | str
) -> DataFrame:
    """Select ``columns`` from certificates, plus the ``postcode`` and ``address_key`` join keys."""
    key = address_key(*ADDRESS_LINES).alias("address_key")
    return certificates.select(*columns, "postcode", key)


def select_matchable_certificates(
    certificates: DataFrame, *columns: Column | str
) -> DataFrame:
    """Filter to certificates with a usable address, then apply ``select_keyed_certificates``."""
    has_address = col("postcode").isNotNull() & has_address_key(*ADDRESS_LINES)
    return select_keyed_certificates(certificates.filter(has_address), *columns)


def addressed(df: DataFrame) -> DataFrame:
    """Filter to rows with a non-null postcode and a non-empty address key."""
    return df.filter(col("postcode").isNotNull() & (col("address_key") != ""))


def match_by_exact_address(sales: DataFrame, certificates: DataFrame) -> DataFrame:
    """Left-join each sale to all certificates with the same postcode and address key."""
    keyed_certs = select_matchable_certificates(
        certificates, "certificate_id"
    ).distinct()
    keyed_sales = select_keyed_sales(sales, "transaction_id")
    matches = pair_join(
        keyed_sales,
        materialize_if_large(keyed_certs),
        ADDRESS_KEYS,
        keep_unmatched=True,
    )
    return matches.select("transaction_id", "certificate_id", "address_key")


def with_certificate(
    keyed_sales: DataFrame, certificates: DataFrame, fields: Sequence = ()
) -> DataFrame:
    """Join ``select_keyed_sales`` output to each address's latest certificate as of the sale date.

    Adds ``certificate_id``, ``inspection_date`` and ``fields``, which are null for unmatched sales.
    """
    history = select_matchable_certificates(
        certificates, "certificate_id", "inspection_date", *fields
    )
    return _join_latest_certificate(keyed_sales, history, ADDRESS_KEYS)


def filter_since_first_inspection(
    sales: DataFrame, certificates: DataFrame
) -> DataFrame:
    """Drop sales before the earliest inspection to avoid shuffling rows that cannot match."""
    (min_date,) = certificates.agg(F.min("inspection_date")).first()
    return filter_sold_since(sales, min_date)


def _join_latest_certificate(
    sales: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    date_cols = "date_of_transfer", "inspection_date"
    return asof_join(sales, history, keys, *date_cols, "certificate_id", hot_keys)


class FuzzyLinker:
    """Links sales to certificates, materializing their normalized addresses once for reuse."""

    def __init__(self, sales: DataFrame, certificates: DataFrame):
        self._unstored_sales = select_keyed_sales(
            sales, "transaction_id", "date_of_transfer"
        )
        cert_cols = ("certificate_id", "uprn", "inspection_date")
        self._certificates = materialize(
            select_keyed_certificates(certificates, *cert_cols).distinct()
        )

    @cached_property
    def _sales(self) -> DataFrame:
        return materialize_if_large(self._unstored_sales)

    def _address_matches(self, sales: DataFrame, min_pct: int) -> DataFrame:
        """Return (sale address, certificate address) pairs that score at least ``min_pct``.

        Each pair includes its ``sales`` and ``certificates`` counts, and the minimum and maximum
        Unique Property Reference Number (UPRN) of those certificates.
        """
        numbers = house_numbers("address_key")
        sale_addresses = (
            addressed(sales).groupBy(*ADDRESS_KEYS).agg(F.count("*").alias("sales"))
        )
        cert_addresses = (
            addressed(self._certificates)
            .groupBy(*ADDRESS_KEYS)
            .agg(
                F.count("*").alias("certificates"),
                F.min("uprn").alias("lowest_uprn"),
                F.max("uprn").alias("highest_uprn"),
            )
        )
        return SimilarityJoin(
            ["postcode", "numbers"], "address_key", "matched_key", min_pct
        ).pairs(
            materialize_if_large(sale_addresses.withColumn("numbers", numbers)),
            materialize_if_large(
                _rename_to_matched_key(cert_addresses.withColumn("numbers", numbers))
            ),
        )

    def scored_pairs(self, min_pct: int = MIN_FUZZY_PCT) -> DataFrame:
        """Left-join each sale to all certificates whose address scores at least ``min_pct``."""
        matches = materialize_if_large(
            self._address_matches(self._sales, min_pct).select(
                *ADDRESS_KEYS, "matched_key", "score"
            )
        )
        keyed_certs = _rename_to_matched_key(
            self._certificates.select(*ADDRESS_KEYS, "certificate_id")
        )
        candidates = pair_join(matches, keyed_certs, MATCHED_ADDRESS_KEYS).drop(
            "matched_key"
        )
        pairs = pair_join(
            self._sales,
            materialize_if_large(candidates),
            ADDRESS_KEYS,
            keep_unmatched=True,
        )
        return pairs.select("transaction_id", "certificate_id", "score")

    def property_pairs(self, anchor_pct: int = MIN_ANCHOR_PCT) -> DataFrame:
        """Left-join each sale to all certificates that share the UPRN of its best address match."""
        anchors = _best_uprn_matches(self._address_matches(self._sales, anchor_pct))
        sale_uprns = lookup_join(self._sales, anchors, ADDRESS_KEYS)
        sale_uprns = materialize_if_large(
            sale_uprns.select("transaction_id", "uprn", "anchor_score")
        )
        cert_uprns = self._certificates.select("uprn", "certificate_id").dropna(
            subset="uprn"
        )
        pairs = pair_join(sale_uprns, cert_uprns, ["uprn"], keep_unmatched=True)
        return pairs.select("transaction_id", "certificate_id", "uprn", "anchor_score")

    def links(
        self, min_pct: int = MIN_FUZZY_PCT, anchor_pct: int = MIN_ANCHOR_PCT
    ) -> DataFrame:
        """Return each sale's latest certificate as of the sale date, with the best ``link_method``.

        Each sale address maps to a few source keys: similar addresses and one UPRN. The as-of
        join looks up each source key once per address and sale date, so the cost does not grow
        with the product of sales and certificates.
        """
        recent_sales = filter_since_first_inspection(self._sales, self._certificates)
        matches = materialize(
            self._address_matches(recent_sales, min(min_pct, anchor_pct))
        )
        method = (
            when(col("distance") == 0, "exact").otherwise("fuzzy").alias("link_method")
        )
        by_address = matches.filter(meets_similarity_threshold(min_pct)).select(
            *ADDRESS_KEYS, _address_source_key("matched_key"), method
        )
        by_uprn = _best_uprn_matches(
            matches.filter(meets_similarity_threshold(anchor_pct))
        ).select(
            *ADDRESS_KEYS, _uprn_source_key("uprn"), lit("uprn").alias("link_method")
        )
        cert_cols = ("certificate_id", "inspection_date")
        history = _explode_source_keys(
            self._certificates, "address_key", "uprn", *cert_cols
        )

        join_keys = [*ADDRESS_KEYS, "date_of_transfer"]
        address_dates = recent_sales.select(*join_keys).distinct()
        sources = by_address.unionByName(by_uprn)
        # An address has at most one row per date, so only its matches can make it a hot key.
        lookups = pair_join(
            address_dates,
            sources,
            ADDRESS_KEYS,
            only_hot=find_hot_keys(matches, ADDRESS_KEYS),
        )
        hot_keys = _find_hot_keys(matches, history)
        candidates = _join_latest_certificate(lookups, history, ["source"], hot_keys)
        method_priority = -array_position(lit(list(LINK_METHODS)), col("link_method"))
        sort_key = struct("inspection_date", "certificate_id", method_priority)
        link = max_by(struct(*cert_cols, "link_method"), sort_key)
        best_links = (
            candidates.dropna(subset="certificate_id")
            .groupBy(*join_keys)
            .agg(link.alias("link"))
        )
        return lookup_join(self._sales, best_links, join_keys).select(
            "transaction_id", "link.*"
        )

    def threshold_sweep(
        self, thresholds: Sequence[int] = range(60, 101, 5)
    ) -> DataFrame:
        """Count pairs, matched sales and ambiguous sales (multiple UPRNs) at each threshold."""

        def aggregate_at_threshold(pct: int) -> Column:
            """Aggregate an address's certificate count and ambiguity flag at one threshold."""
            count, lowest_uprn, highest_uprn = (
                when(meets_similarity_threshold(pct), col(name))
                for name in ("certificates", "lowest_uprn", "highest_uprn")
            )
            return struct(
                lit(pct).alias("threshold_pct"),
                F.sum(count).alias("certificates"),
                (F.min(lowest_uprn) < F.max(highest_uprn)).alias("is_ambiguous"),
            )

        per_address = (
            self._address_matches(self._unstored_sales, min(thresholds))
            .groupBy(*ADDRESS_KEYS, "numbers", "sales")
            .agg(array(*map(aggregate_at_threshold, thresholds)).alias("passing"))
            .select("sales", inline("passing"))
        )
        placeholders = literal_table(
            per_address.sparkSession, zip(thresholds), "threshold_pct int"
        )
        sale_count = col("sales")
        cert_count = col("certificates")
        return (
            per_address.unionByName(placeholders, allowMissingColumns=True)
            .groupBy("threshold_pct")
            .agg(
                F.sum(sale_count * cert_count).alias("pair_count"),
                F.sum(when(cert_count > 0, sale_count)).alias("matched_sales"),
                F.sum(when(col("is_ambiguous"), sale_count)).alias("ambiguous_sales"),
            )
            .fillna(0)
        )


def _rename_to_matched_key(certificates: DataFrame) -> DataFrame:
    return certificates.withColumnRenamed("address_key", "matched_key")


def _address_source_key(key_col: str) -> Column:
    """Build an address source key. Address keys and UPRNs contain no ``|``, so none can collide."""
    return concat(key_col, lit("|"), "postcode").alias("source")


def _uprn_source_key(uprn_col: str) -> Column:
    return col(uprn_col).cast("string").alias("source")


def _explode_source_keys(
    df: DataFrame, key_col: str, uprn_col: str, *columns: str
) -> DataFrame:
    """Emit each row's ``columns`` once per non-null source key (address and UPRN)."""
    source = explode(
        array(_address_source_key(key_col), _uprn_source_key(uprn_col))
    ).alias("source")
    return df.select(source, *columns).dropna(subset="source")


def _find_hot_keys(matches: DataFrame, history: DataFrame) -> HotKeys:
    """Find source keys with many potential lookups or many certificates, without running a join."""
    day_index = explode(sequence(lit(1), least("sales", lit(MAX_SALE_DAYS))))
    lookups = _explode_source_keys(
        matches, "matched_key", "highest_uprn", "sales"
    ).select("source", day_index)
    return find_hot_keys(lookups, ["source"], history.dropna(subset="inspection_date"))


def _best_uprn_matches(matches: DataFrame) -> DataFrame:
    """Return ``uprn`` and ``anchor_score`` for each sale address's best match that has a UPRN."""
    best_match = F.max(
        struct(col("score").alias("anchor_score"), col("highest_uprn").alias("uprn"))
    )
    uprn_matches = matches.dropna(subset="highest_uprn")
    return (
        uprn_matches.groupBy(*ADDRESS_KEYS)
        .agg(best_match.alias("best"))
        .select(*ADDRESS_KEYS, "best.*")
    )


def link_method_rates(links: DataFrame) -> DataFrame:
    """Return the count and share of all sales linked by each method."""
    per_method = [
        struct(
            lit(method).alias("link_method"),
            count_if(col("link_method") == method).alias("linked_sales"),
        )
        for method in LINK_METHODS
    ]
    totals = links.agg(
        F.count("*").alias("sale_count"), array(*per_method).alias("per_method")
    )
    rates = totals.select(inline("per_method"), "sale_count")
    return rates.withColumn("match_rate", try_divide("linked_sales", "sale_count"))


def direct_match_rates(sales: DataFrame, certificates: DataFrame) -> DataFrame:
    """Count the sales per year that match a certificate by postcode, address, type and date."""
    is_flat = col("property_type").isin(list(FLAT_TYPES))
    by_address = (
        select_matchable_certificates(certificates, "property_type", "inspection_date")
        .groupBy(*ADDRESS_KEYS)
        .agg(
            lit(True).alias("has_address"),
            bool_or(is_flat).alias("has_flat"),
            bool_or(~is_flat).alias("has_house"),
            F.min("inspection_date").alias("first_inspection"),
        )
    )
    by_postcode = certificates.groupBy("postcode").agg(lit(True).alias("has_postcode"))
    is_flat_sale = col("property_type") == "F"
    type_matches = when(is_flat_sale, col("has_flat")).otherwise(col("has_house"))
    postcode_years = (
        lookup_join(
            select_keyed_sales(sales, "date_of_transfer", "property_type"),
            by_address,
            ADDRESS_KEYS,
        )
        .groupBy("postcode", sale_year())
        .agg(
            F.count("*").alias("sales"),
            F.count("has_address").alias("addressed"),
            count_if(type_matches).alias("typed"),
            count_if(col("first_inspection") <= col("date_of_transfer")).alias("dated"),
        )
    )
    postcode_match_count = when(col("has_postcode"), col("sales")).otherwise(0)
    return (
        postcode_years.join(by_postcode, "postcode", "left")
        .groupBy("year")
        .agg(
            F.sum("sales").alias("sale_count"),
            F.sum(postcode_match_count).alias("postcode_matches"),
            F.sum("addressed").alias("address_matches"),
            F.sum("typed").alias("typed_matches"),
            F.sum("dated").alias("dated_matches"),
            (F.sum("dated") / F.sum("sales")).alias("match_rate"),
        )
    )


def cluster_certificates_by_property(certificates: DataFrame) -> DataFrame:
    """Cluster certificates into connected components by shared address or UPRN.

    Each address and UPRN is represented by its smallest certificate id, and each certificate is
    one edge between the two. This avoids pairwise expansion for clusters of any size, and a
    typical property, with one address and one UPRN, adds no edge at all.
    """
    keyed_certs = materialize(
        select_keyed_certificates(certificates, "certificate_id", "uprn").distinct()
    )
    min_id = F.min("certificate_id")
    by_address = addressed(keyed_certs).groupBy(*ADDRESS_KEYS).agg(min_id.alias("a"))
    by_uprn = keyed_certs.dropna(subset="uprn").groupBy("uprn").agg(min_id.alias("b"))
    edges = materialize_if_large(
        lookup_join(keyed_certs, by_address, ADDRESS_KEYS).drop(*ADDRESS_KEYS)
    )
    edges = lookup_join(edges, by_uprn, ["uprn"])
    edges = materialize(edges.withColumn("node", coalesce("a", "b", "certificate_id")))

    members = lookup_join(edges, connected_components(edges.select("a", "b")), ["node"])
    component = coalesce("component", "node").alias("component")
    members = materialize(members.select("certificate_id", "uprn", component))
    clusters = members.groupBy("component").agg(
        min_id.alias("cluster_id"),
        F.count("*").alias("cluster_size"),
        count_distinct("uprn").alias("uprn_count"),
    )
    return lookup_join(members.drop("uprn"), clusters, ["component"], "inner").drop(
        "component"
    )
