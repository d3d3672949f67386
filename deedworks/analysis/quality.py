"""Data quality checks for missing values, malformed values, duplicates and outliers in sales."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    call_function,
    coalesce,
    col,
    count,
    datediff,
    desc,
    explode,
    greatest,
    inline,
    least,
    length,
    lit,
    map_from_arrays,
    max_by,
    struct,
    try_divide,
    when,
    xxhash64,
)

from deedworks.functions.text import (
    ascii_upper,
    is_blank,
    postcode_status,
    tidy_postcode,
)
from deedworks.operators.ranks import with_group_median
from deedworks.operators.sequences import with_previous
from deedworks.operators.skew import lookup_join, with_group_values
from deedworks.sources.scratch import literal_table, materialize_if_large

ADDRESS_KEYS = ("postcode", "paon", "saon", "street")
BUILDING_KEYS = ("paon", "street", "town_city")
DEDUP_KEYS = ("price", "date_of_transfer", *ADDRESS_KEYS, "town_city")


def filter_null_postcodes(sales: DataFrame) -> DataFrame:
    """Return sales with a null postcode; empty and malformed postcodes are not included."""
    return sales.filter(col("postcode").isNull())


def get_latest_sales(sales: DataFrame, limit: int = 5) -> DataFrame:
    """Return the latest sales, newest first, breaking ties by ascending transaction ID."""
    return sales.orderBy(desc("date_of_transfer"), "transaction_id").limit(limit)


def audit_missing_postcodes(sales: DataFrame, limit: int = 5) -> DataFrame:
    """Return the latest null-postcode sales, with ``missing_total`` counting all such sales."""
    missing = filter_null_postcodes(sales)
    total = missing.agg(count("*")).scalar()
    return get_latest_sales(missing, limit).withColumn("missing_total", total)


def price_range(sales: DataFrame) -> DataFrame:
    """Return a single row with ``min_price`` and ``max_price``."""
    return sales.agg(
        F.min("price").alias("min_price"), F.max("price").alias("max_price")
    )


def get_max_price_sales(sales: DataFrame) -> DataFrame:
    """Return all sales at the maximum price."""
    return sales.filter(col("price") == sales.agg(F.max("price")).scalar())


def get_same_postcode_sales(sales: DataFrame, reference_sales: DataFrame) -> DataFrame:
    """Return sales whose postcode appears in ``reference_sales``."""
    postcodes = materialize_if_large(reference_sales.select("postcode").distinct())
    return lookup_join(sales, postcodes, ["postcode"], "left_semi").select(
        *sales.columns
    )


def audit_extreme_prices(sales: DataFrame) -> DataFrame:
    """Return max-price sales (``is_max``) and others in their postcodes, with the price range."""
    enriched = with_group_values(sales, materialize_if_large(price_range(sales)), [])
    enriched = enriched.withColumn("is_max", col("price") == col("max_price"))
    max_price_postcodes = (
        enriched.filter("is_max")
        .select("postcode", lit(True).alias("is_peer"))
        .distinct()
    )
    return (
        lookup_join(enriched, materialize_if_large(max_price_postcodes), ["postcode"])
        .filter(col("is_max") | col("is_peer"))
        .select(*sales.columns, "is_max", "min_price", "max_price")
    )


def unpivot_fields(df: DataFrame, key: str, fields: Sequence[str]) -> DataFrame:
    """Unpivot ``fields`` into ``field`` and ``value`` string columns, preserving nulls."""
    values = array(*(col(field).cast("string") for field in fields))
    field_map = map_from_arrays(lit(list(fields)), values)
    return df.select(key, explode(field_map).alias("field", "value"))


def with_postcode_status(sales: DataFrame) -> DataFrame:
    """Add the postcode's validation ``status`` and its normalized form, ``tidy_postcode``."""
    postcode = col("postcode")
    return sales.withColumns(
        {"status": postcode_status(postcode), "tidy_postcode": tidy_postcode(postcode)}
    )


def match_rates(
    sales: DataFrame, directory: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Compute the sales match rate for each candidate join key in a postcode directory."""
    postcode_counts = sales.groupBy("postcode").agg(count("*").alias("sales"))
    directory_keys = directory.unpivot(
        [], list(key_columns), "listed_in", "postcode"
    ).dropna()
    # Union and aggregate to avoid a join: one row per raw postcode, with its count and match flags.
    postcode_matches = (
        postcode_counts.unionByName(directory_keys, allowMissingColumns=True)
        .groupBy("postcode")
        .agg(
            F.sum("sales").alias("sales"),
            *(
                bool_or(col("listed_in") == key).alias(f"in_{key}")
                for key in key_columns
            ),
        )
    )

    def count_sales(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col("sales"))), lit(0))

    match_counts = [
        struct(
            lit(key).alias("key_column"), count_sales(col(f"in_{key}")).alias("matched")
        )
        for key in key_columns
    ]
    totals = postcode_matches.agg(
        count_sales(lit(True)).alias("sale_count"),
        count_sales(col("postcode").isNull()).alias("null_postcodes"),
        array(*match_counts).alias("per_key"),
    )
    return totals.select("*", inline("per_key")).select(
        "key_column",
        "sale_count",
        "matched",
        (col("sale_count") - col("matched")).alias("unmatched"),
        "null_postcodes",
        try_divide("matched", "sale_count").alias("match_rate"),
    )


def find_unmatched_districts(sales: DataFrame, boroughs: DataFrame) -> DataFrame:
    """Return districts, including null, with no matching ``borough`` (ASCII case-insensitive)."""
    districts = sales.groupBy("district").agg(
        count("*").alias("sale_count"),
        F.min("date_of_transfer").alias("first_sale"),
        F.max("date_of_transfer").alias("last_sale"),
    )
    return districts.join(
        boroughs, ascii_upper("district") == ascii_upper("borough"), "left_anti"
    )


def column_profile(df: DataFrame) -> DataFrame:
    """Profile each column in one scan: exact row, null, blank and distinct counts, max length."""
    string_df = df.select(*(col(name).cast("string") for name in df.columns))
    unpivoted = string_df.unpivot([], df.columns, "column_name", "value")
    value, row_count = col("value"), col("count")
    profile = (
        unpivoted.groupBy("column_name", "value")
        .count()
        .groupBy("column_name")
        .agg(
            F.sum(row_count).alias("row_count"),
            F.sum(when(value.isNull(), row_count)).alias("null_count"),
            F.sum(when(is_blank(value), row_count)).alias("blank_count"),
            count(value).alias("distinct_count"),
            F.max(length(value)).alias("max_length"),
        )
    )
    column_types = literal_table(
        df.sparkSession, df.dtypes, "column_name string, kind string"
    )
    return (
        column_types.join(profile, "column_name", "left")
        .fillna(0, ["row_count", "null_count", "blank_count", "distinct_count"])
        .withColumn("max_length", when(col("kind") == "string", col("max_length")))
        .drop("kind")
    )


def find_duplicate_sales(
    sales: DataFrame, keys: Sequence[str] = DEDUP_KEYS
) -> DataFrame:
    """Find duplicates on ``keys``, flagging all but the lowest ID per group as ``is_extra``.

    Nearly all sales are unique, so the first pass shuffles only 8-byte hashes. The few rows with
    a duplicate hash are then compared on the full key.
    """
    hashed = sales.select("transaction_id", *keys, xxhash64(*keys).alias("hash"))
    duplicate_hashes = (
        hashed.groupBy("hash").count().filter(col("count") > 1).select("hash")
    )
    candidates = lookup_join(
        hashed, materialize_if_large(duplicate_hashes), ["hash"], "left_semi"
    )
    candidates = materialize_if_large(candidates)
    groups = candidates.groupBy(*keys).agg(
        F.min("transaction_id").alias("first_id"), count("*").alias("group_size")
    )
    return with_group_values(
        candidates, groups.filter(col("group_size") > 1), keys
    ).select(
        "transaction_id",
        "first_id",
        "group_size",
        (col("transaction_id") != col("first_id")).alias("is_extra"),
    )


def find_postcode_price_outliers(
    sales: DataFrame, factor: int = 10, min_peers: int = 5
) -> DataFrame:
    """Return sales priced at least ``factor`` times above or below their postcode's median."""
    valid_sales = sales.filter((col("price") > 0) & ~is_blank("postcode"))
    valid_sales = valid_sales.select("transaction_id", "postcode", "price")
    price = col("price").cast("double")
    median = col("median")
    direction = when(price >= median * factor, "high").when(
        price * factor <= median, "low"
    )
    return (
        with_group_median(valid_sales, ["postcode"], "price")
        .filter((col("total") >= min_peers) & direction.isNotNull())
        .select(
            *valid_sales.columns,
            col("total").alias("peer_count"),
            median.alias("median_price"),
            (price / median).alias("price_ratio"),
            direction.alias("direction"),
        )
    )


def flag_resale_price_jumps(sales: DataFrame, factor: int = 10) -> DataFrame:
    """Compare each resale with the previous sale at the same address.

    ``is_suspect`` flags a price rise or fall by a factor of at least ``factor``.
    """
    order_by = ("date_of_transfer", "transaction_id", "price")
    valid_sales = sales.filter(col("price") > 0).dropna(subset=["postcode", "paon"])
    resales = with_previous(
        valid_sales.select(*ADDRESS_KEYS, *order_by), ADDRESS_KEYS, order_by
    )
    price = col("price")
    prev_price = col("previous.price")
    fold_change = call_function(
        "div", greatest(price, prev_price), least(price, prev_price)
    )
    return resales.filter(col("previous").isNotNull()).select(
        "transaction_id",
        "date_of_transfer",
        col("previous.transaction_id").alias("previous_id"),
        datediff("date_of_transfer", "previous.date_of_transfer").alias("days_between"),
        (price / prev_price).alias("price_ratio"),
        (fold_change >= factor).alias("is_suspect"),
    )


def recover_postcodes(sales: DataFrame, postcodes: DataFrame) -> DataFrame:
    """Impute null postcodes from other sales in the same building.

    A postcode is proposed only if exactly one of the building's postcodes is in ``postcodes``.
    """
    missing = materialize_if_large(
        filter_null_postcodes(sales).select("transaction_id", *BUILDING_KEYS)
    )
    buildings = missing.select(*BUILDING_KEYS).distinct()
    matches = lookup_join(
        sales.select(*BUILDING_KEYS, "postcode"), buildings, BUILDING_KEYS, "left_semi"
    )
    matches = materialize_if_large(matches.distinct())
    valid_matches = lookup_join(
        matches, postcodes.select("postcode"), ["postcode"], "left_semi"
    )
    candidates = valid_matches.groupBy(*BUILDING_KEYS).agg(
        count("*").alias("candidate_count"), F.min("postcode").alias("postcode")
    )
    return lookup_join(missing, candidates, BUILDING_KEYS).select(
        "transaction_id",
        coalesce("candidate_count", lit(0)).alias("candidate_count"),
        when(col("candidate_count") == 1, col("postcode")).alias("proposed_postcode"),
    )


def reconcile_districts(sales: DataFrame, district_codes: DataFrame) -> DataFrame:
    """Return sales whose district differs from the majority district for their district code.

    ``district_codes`` maps ``postcode`` to ``district_code``. ``support`` is the share of the
    code's non-null districts that equal ``expected_district``, and must exceed 0.5.
    """
    sale_districts = sales.select("transaction_id", "district", "postcode")
    enriched = lookup_join(
        sale_districts, district_codes.dropna(), ["postcode"], "inner"
    ).drop("postcode")
    enriched = materialize_if_large(enriched)
    counts = (
        enriched.dropna(subset="district").groupBy("district_code", "district").count()
    )
    top_districts = counts.groupBy("district_code").agg(
        max_by("district", "count").alias("expected_district"),
        (F.max("count") / F.sum("count")).alias("support"),
    )
    majority_districts = materialize_if_large(
        top_districts.filter(col("support") > 0.5)
    )
    return (
        lookup_join(enriched, majority_districts, ["district_code"], "inner")
        .filter(~col("district").eqNullSafe(col("expected_district")))
        .select("transaction_id", "district", *majority_districts.columns)
    )


def with_corrections(sales: DataFrame, postcodes: DataFrame) -> DataFrame:
    """Add ``best_postcode``, ``postcode_source`` and ``exclusion`` from the quality checks.

    No rows are dropped. Downstream models should exclude ``repeat`` and ``price_outlier`` rows.
    """
    key = "transaction_id"
    duplicates = find_duplicate_sales(sales).filter("is_extra").select(key, "is_extra")
    outliers = find_postcode_price_outliers(sales).select(
        key, lit(True).alias("is_outlier")
    )
    recovered = (
        recover_postcodes(sales, postcodes).select(key, "proposed_postcode").dropna()
    )
    audit_results = duplicates.join(outliers, key, "full").join(recovered, key, "full")

    normalized = tidy_postcode(col("postcode"))
    proposed = col("proposed_postcode")
    source = (
        when(normalized == col("postcode"), "as_written")
        .when(normalized.isNotNull(), "tidied")
        .when(proposed.isNotNull(), "recovered")
    )
    exclusion = when(col("is_extra"), "repeat").when(col("is_outlier"), "price_outlier")
    return sales.join(materialize_if_large(audit_results), key, "left").select(
        *sales.columns,
        coalesce(normalized, proposed).alias("best_postcode"),
        source.alias("postcode_source"),
        exclusion.alias("exclusion"),
    )
