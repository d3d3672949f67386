"""Tests for address linkage rules, using small synthetic datasets."""

import re
from datetime import date, timedelta

from deedworks.analysis import linkage
from tests.builders import certificates, rows, sales
from tests.work import counting_rows


def test_fuzzy_match_threshold_is_inclusive_and_house_numbers_must_match(spark):
    sales_df = sales(
        spark, {"street": "ABCDEFGH"}, {"paon": "-", "street": None}, {"postcode": None}
    )
    certificates_df = certificates(
        spark,
        {"address1": "1,", "address3": "abcdefgh"},
        {"address1": "1 ABCDEFxx"},
        {"address1": "1 ABCDExxx"},
        {"address1": "2 ABCDEFGH"},
        {"address1": "1 ABCDEFGH", "postcode": "ab1 2cd"},
        {"address1": "?"},
        {"postcode": None},
    )
    assert rows(
        linkage.FuzzyLinker(
            sales_df, certificates_df.union(certificates_df)
        ).scored_pairs()
    ) == [
        ("T0", 0, 1.0),
        ("T0", 1, 0.8),
        ("T1", None, None),
        ("T2", None, None),
    ]


def test_links_latest_certificate_as_of_sale_date_regardless_of_method(
    spark, either_size
):
    sales_df = sales(
        spark, *({"date_of_transfer": date(year, 1, 1)} for year in range(2009, 2014))
    )
    certificates_df = certificates(
        spark,
        {"inspection_date": date(2010, 1, 1), "uprn": 7},
        {"inspection_date": date(2011, 1, 1), "uprn": 7, "address1": "1 High Stret"},
        {
            "inspection_date": date(2012, 1, 1),
            "uprn": 7,
            "address1": "Bakery",
            "postcode": None,
        },
        {"inspection_date": date(2013, 1, 2)},
        {"inspection_date": None},
    )
    links_df = linkage.FuzzyLinker(sales_df, certificates_df).links()
    assert rows(links_df, "transaction_id", "certificate_id", "link_method") == [
        ("T0", None, None),
        ("T1", 0, "exact"),
        ("T2", 1, "fuzzy"),
        ("T3", 2, "uprn"),
        ("T4", 2, "uprn"),
    ]
    assert rows(linkage.link_method_rates(links_df), "link_method", "match_rate") == [
        ("exact", 0.2),
        ("fuzzy", 0.2),
        ("uprn", 0.4),
    ]


def test_linking_preserves_all_sale_rows_with_nulls_and_duplicates(spark, either_size):
    incomplete_sales = (
        {"postcode": None},
        {"paon": None, "street": "-"},
        {"date_of_transfer": None},
    )
    sales_df = sales(
        spark, {}, *incomplete_sales, {"transaction_id": "T0"}, {"transaction_id": None}
    )
    certificates_df = certificates(
        spark, {}, {"postcode": None}, {"address1": None}, {"address1": "?"}
    )
    links_df = linkage.FuzzyLinker(
        sales_df, certificates_df.union(certificates_df)
    ).links()
    assert rows(links_df, "transaction_id", "certificate_id") == [
        (None, 0),
        ("T0", 0),
        ("T0", 0),
        ("T1", None),
        ("T2", None),
        ("T3", None),
    ]
    unmatched_df = linkage.FuzzyLinker(sales_df, certificates(spark)).links()
    assert rows(unmatched_df, "certificate_id") == [(None,)] * 6
    assert rows(linkage.FuzzyLinker(sales(spark), certificates_df).links()) == []


def test_linking_writes_sales_once_and_reads_them_four_times(spark, as_large):
    sale_dates = [date(2021, 1, 1) + timedelta(n) for n in range(100)]
    house_numbers = range(20)
    sale_rows = [
        {"paon": str(number), "date_of_transfer": day}
        for number in house_numbers
        for day in sale_dates
    ]
    certificate_rows = [
        {"address1": f"{number} High Street", "uprn": number}
        for number in house_numbers
    ]
    with counting_rows(spark) as row_counts:
        links_df = linkage.FuzzyLinker(
            sales(spark, *sale_rows), certificates(spark, *certificate_rows)
        ).links()
        assert rows(links_df, "certificate_id") == [
            (number,) for number in house_numbers for _ in sale_dates
        ]
    assert (
        row_counts["written"] // len(sale_rows),
        row_counts["read"] // len(sale_rows),
    ) == (1, 4)


def test_skewed_uprn_join_key_is_salted(spark, as_large, capsys):
    sale_dates = [date(2021, 1, 1) + timedelta(n) for n in range(10)]
    sale_rows = [
        {"paon": str(number), "date_of_transfer": day}
        for number in range(20)
        for day in sale_dates
    ]
    # The first 20 addresses share a UPRN that is rare in the certificates but a hot key for the sales.
    certificate_rows = [
        {"address1": f"{number} High Street", "uprn": max(number, 19)}
        for number in range(400)
    ]
    links_df = linkage.FuzzyLinker(
        sales(spark, *sale_rows), certificates(spark, *certificate_rows)
    ).links()
    links_df.explain()
    assert re.search(r"hashpartitioning\(source#\d+, _salt", capsys.readouterr().out)
    actual = rows(links_df.groupBy("certificate_id", "link_method").count())
    assert actual == [(19, "exact", 10), (19, "uprn", 190)]


def test_property_pairs_use_best_match_with_non_null_uprn(spark):
    certificates_df = certificates(
        spark,
        {"uprn": None},
        {"uprn": 5, "address1": "1 High Streat"},
        {"uprn": 6, "address1": "1 Hugh Street"},
        {"uprn": 9, "address1": "1 Hugh Streat"},
        {"uprn": 6, "address1": "Elsewhere"},
    )
    pairs_df = linkage.FuzzyLinker(sales(spark, {}), certificates_df).property_pairs()
    assert rows(pairs_df) == [("T0", 2, 6, 12 / 13), ("T0", 4, 6, 12 / 13)]


def test_clustering_is_transitive_and_does_not_link_empty_addresses(spark, either_size):
    chained_rows = [
        {"address1": f"{i // 2} Mill Lane", "uprn": (i + 1) // 2} for i in range(40)
    ]
    singleton_rows = [
        {"address1": "-"},
        {"address1": "?"},
        {"postcode": None},
        {"postcode": None},
    ]
    clusters_df = linkage.cluster_certificates_by_property(
        certificates(spark, *chained_rows, *singleton_rows)
    )
    assert rows(clusters_df) == [(i, 0, 40, 21) for i in range(40)] + [
        (i, i, 1, 0) for i in range(40, 44)
    ]
