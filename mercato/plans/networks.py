"""Graph views of the marketplace: category co-purchase and seller-buyer reach."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.operators.graph import bipartite_components, weighted_pagerank
from mercato.plans.analyses import category_pair_counts


def category_pagerank(items: DataFrame, products_dim: DataFrame) -> DataFrame:
    """Centrality of categories in the co-purchase graph (weighted, undirected PageRank).

    Edges are the category pair counts of the affinity analysis without its
    top-n cut; the weight is the pair count.
    """
    pairs = category_pair_counts(items, products_dim)
    ranks = weighted_pagerank(pairs, "Category_A", "Category_B", "Times_Bought_Together")
    return ranks.select(F.col("node").alias("category_name"), "rank", "degree")


def seller_buyer_components(customers: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Connected groups of sellers and persons linked by purchases.

    A person and a seller are linked when an order of one of the person's
    accounts has an item of that seller.  Each component is named by its
    smallest seller id and reports its sellers, persons and item rows.
    """
    persons = orders.select("order_id", "customer_id").join(
        customers.where(F.col("customer_unique_id").isNotNull()).select("customer_id", "customer_unique_id"),
        "customer_id",
    )
    linked = (
        items.where(F.col("seller_id").isNotNull())
        .select("order_id", "seller_id")
        .join(persons.select("order_id", "customer_unique_id"), "order_id")
    )
    per_edge = linked.groupBy("seller_id", "customer_unique_id").agg(F.count(F.lit(1)).alias("__rows"))
    components = bipartite_components(per_edge, "seller_id", "customer_unique_id")
    labelled = per_edge.join(components, "seller_id")
    return labelled.groupBy(F.col("component").alias("component_id")).agg(
        F.countDistinct("seller_id").alias("sellers"),
        F.countDistinct("customer_unique_id").alias("persons"),
        F.sum("__rows").alias("item_rows"),
    )
