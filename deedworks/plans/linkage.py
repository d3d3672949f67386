"""Reports that link sales to energy certificates by address."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from deedworks.analysis import linkage
from deedworks.sources.inputs import Folders, Inputs
from deedworks.sources.scratch import releasing_working_tables, create_scratch_dir
from deedworks.sources.tables import write_table

log = logging.getLogger(__name__)


def _build_linker(spark: SparkSession, data_dir: Folders) -> linkage.FuzzyLinker:
    inputs = Inputs(spark, data_dir)
    return linkage.FuzzyLinker(inputs.sales(), inputs.certificates())


def address_exact_join(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Join each sale to certificates with the same postcode and normalized address."""
    inputs = Inputs(spark, data_dir)
    return linkage.match_by_exact_address(inputs.sales(), inputs.certificates())


def address_fuzzy_join(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Join each sale to certificates with at least 80% address similarity, including the score."""
    return _build_linker(spark, data_dir).scored_pairs()


def asof_certificate(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Join each sale to the latest certificate for its address dated on or before the sale."""
    inputs = Inputs(spark, data_dir)
    sales_df = linkage.select_keyed_sales(
        inputs.sales(), "transaction_id", "date_of_transfer"
    )
    certificate_cols = ("current_energy_rating", "total_floor_area")
    joined_df = linkage.with_certificate(
        sales_df, inputs.certificates(), certificate_cols
    )
    return joined_df.select(
        "transaction_id", "certificate_id", "inspection_date", *certificate_cols
    )


def propagate_property_id(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Join each sale to all certificates that share the UPRN of a high-confidence address match."""
    return _build_linker(spark, data_dir).property_pairs()


@releasing_working_tables()
def link_sales_to_certificates(
    spark: SparkSession, data_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Link each sale to a certificate by exact address, fuzzy address or UPRN and save the links.

    The match rate of each method is written to ``certificate_link_rates`` and logged.
    """
    target_dir = output_dir or create_scratch_dir(spark)
    links_df = write_table(
        _build_linker(spark, data_dir).links(), f"{target_dir}/certificate_links"
    )
    for rate in write_table(
        linkage.link_method_rates(links_df), f"{target_dir}/certificate_link_rates"
    ).collect():
        log.info(
            "%s: %d of %d sales linked",
            rate.link_method,
            rate.linked_sales,
            rate.sale_count,
        )
    return links_df


def linkage_match_rates(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Compute yearly match rates for direct joins, to assess whether fuzzy matching is needed."""
    inputs = Inputs(spark, data_dir)
    return linkage.direct_match_rates(inputs.sales(), inputs.certificates())


def linkage_threshold_sweep(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Measure the coverage and ambiguity of fuzzy matching at thresholds from 60% to 100%."""
    return _build_linker(spark, data_dir).threshold_sweep()


def property_clusters(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Cluster certificates into properties by shared address or UPRN."""
    return linkage.cluster_certificates_by_property(
        Inputs(spark, data_dir).certificates()
    )
