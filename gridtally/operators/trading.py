"""Find trading groups: connected components of companies linked by metering points."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, zeroifnull

from gridtally.operators.components import symmetrize_edges, find_connected_components
from gridtally.operators.factors import get_usable_factors
from gridtally.operators.joins import attach
from gridtally.storage import materialize


def find_trading_groups(factors: DataFrame) -> DataFrame:
    """Return each company's trading group, group size and number of direct counterparties.

    The group ID is the smallest company code in the group.
    """
    # `greatest` and `least` skip nulls, so a company without a counterparty gets a self-loop.
    edges = materialize(
        get_usable_factors(factors)
        .selectExpr(
            "greatest(importer, exporter) AS high", "least(importer, exporter) AS low"
        )
        .dropna()
        .distinct(),
        "company-pairs",
    )
    roots = find_connected_components(edges.filter("high != low")).toDF(
        "company", "root"
    )
    companies = (
        symmetrize_edges(edges)
        .groupBy(col("node").alias("company"))
        .agg(count_if(col("node") != col("neighbour")).alias("counterparties"))
        .join(roots, "company", "left")
        .withColumn("group_id", coalesce("root", "company"))
    )
    non_root_counts = roots.groupBy(col("root").alias("group_id")).agg(
        count("*").alias("others")
    )
    return attach(companies, non_root_counts, ["group_id"], "left").select(
        "company",
        "group_id",
        (zeroifnull("others") + 1).alias("group_size"),
        "counterparties",
    )
