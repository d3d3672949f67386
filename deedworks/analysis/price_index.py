"""Yearly repeat-sales price index (Bailey, Muth and Nourse, 1963).

A linear trend cannot capture market reversals, and yearly means are biased by the mix of
properties sold. Comparing successive sales of the same property avoids both problems.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, date_sub, lit, log

from deedworks.analysis.market import sale_year
from deedworks.analysis.quality import flag_resale_price_jumps
from deedworks.operators import regression
from deedworks.sources.scratch import (
    literal_table,
    materialize,
    releasing_working_tables,
)

_SCHEMA = "year int, pair_count bigint, price_index double"


@releasing_working_tables()
def repeat_sales_index(sales: DataFrame) -> DataFrame:
    """Compute each year's ``price_index`` (first year = 100) and count the pairs involving it.

    The log price ratio is regressed on year dummies: +1 for the resale year and -1 for the
    purchase year. Suspect price jumps and resales in the same calendar year are excluded. The
    index is null for years that no chain of resale pairs connects to the first year.
    """
    purchase_year = F.year(date_sub("date_of_transfer", "days_between")).alias("bought")
    pairs = (
        flag_resale_price_jumps(sales)
        .filter(~col("is_suspect"))
        .select("*", purchase_year, sale_year())
    )
    pair_stats = materialize(
        pairs.filter(col("bought") < col("year"))
        .groupBy("bought", "year")
        .agg(count("*").alias("pairs"), avg(log("price_ratio")).alias("rise"))
    )
    edges = [set(row) for row in pair_stats.select("bought", "year").collect()]
    years = sorted(set().union(*edges))
    if not years:
        return literal_table(sales.sparkSession, [], _SCHEMA)
    connected = {years[0]}
    for _ in years:
        connected.update(*[edge for edge in edges if edge & connected])

    year_dummies = {
        f"in_{year}": (col("year") == year).cast("int")
        - (col("bought") == year).cast("int")
        for year in years
    }
    design = regression.DesignSpec(list(year_dummies), {})
    features = pair_stats.withColumns(year_dummies)
    products = regression.cross_products(features, design, "rise", lit(0), "pairs")[0]
    positions = design.positions(year_dummies)
    log_index = regression.least_squares(products, positions[1:])
    index_rows = (
        (
            year,
            round(products[i, i]),
            100 * math.exp(log_index[i]) if year in connected else None,
        )
        for year, i in zip(years, positions, strict=True)
    )
    return literal_table(sales.sparkSession, index_rows, _SCHEMA)
