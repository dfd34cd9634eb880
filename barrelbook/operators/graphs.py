"""Graph traversals whose iteration count grows only logarithmically with path length."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barrelbook.operators.skew import skew_aware_join
from barrelbook.session import reliable_checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest node in its component. Roots are omitted.

    ``edges`` has two id columns. This alternates the large-star and small-star steps from Kiveris
    et al., "Connected Components in MapReduce and Beyond" (2014). Each step is an aggregation and a
    join, so a high-degree node's neighbours are never collected in a single task.
    """
    id_columns = edges.columns
    edges = edges.select(
        F.greatest(*id_columns).alias("node"), F.least(*id_columns).alias("root")
    )
    edges = reliable_checkpoint(edges.filter("node <> root").distinct())
    while not _is_star_forest(edges):
        edges = reliable_checkpoint(
            _small_star(reliable_checkpoint(_large_star(edges)))
        )
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has no other neighbour."""
    endpoints = edges.select(F.posexplode(F.array("node", "root")).alias("side", "id"))
    degrees = endpoints.groupBy("id").agg(
        F.min("side").alias("side"), F.count("*").alias("degree")
    )
    return degrees.filter("side = 0 AND degree > 1").isEmpty()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its smallest neighbour."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    joined = skew_aware_join(
        edges, min_neighbours, "root", spread_by=["node"], how="left"
    )
    return joined.select("node", F.coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's smaller neighbours to the smallest of them."""
    joined = skew_aware_join(edges, _min_neighbours(edges), "node", spread_by=["root"])
    node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return joined.select(node.alias("node"), F.col("least").alias("root")).distinct()


def resolve_rule_chains(rules: DataFrame) -> DataFrame:
    """Return every group reachable from a component, with its depth and the product of the factors.

    Each component has one rule, so its reachable groups form a chain, which stops before any label
    repeats. Each iteration doubles the length of the unresolved chains by pointer jumping.
    """
    chains = rules.select(
        "component_label",
        F.array("component_label", "target_label").alias("path"),
        F.array(F.lit(1.0), F.col("factor").cast("double")).alias("weights"),
        F.lit(True).alias("is_open"),
    )
    chains = _close_cyclic_chains(chains)
    while not chains.filter("is_open").isEmpty():
        chains = reliable_checkpoint(_close_cyclic_chains(_extend_chains(chains)))
    hops = chains.select("*", F.posexplode("path").alias("depth", "target_label"))
    return hops.filter("depth > 0").select(
        "component_label",
        "target_label",
        F.get("weights", "depth").alias("weight"),
        "depth",
    )


def _extend_chains(chains: DataFrame) -> DataFrame:
    def drop_first(column_name: str) -> Column:
        return F.slice(column_name, 2, F.size(column_name))

    suffixes = chains.select(
        F.col("component_label").alias("end"),
        drop_first("path").alias("more_path"),
        drop_first("weights").alias("more_weights"),
        F.col("is_open").alias("stays_open"),
    )
    joined = chains.withColumn("end", F.element_at("path", -1)).join(
        suffixes, "end", "left"
    )
    can_extend = F.col("is_open") & F.isnotnull("more_path")
    scaled_weights = F.transform(
        "more_weights", lambda weight: weight * F.element_at("weights", -1)
    )

    def append_suffix(column_name: str, suffix: Column) -> Column:
        return (
            F.when(can_extend, F.concat(column_name, suffix))
            .otherwise(F.col(column_name))
            .alias(column_name)
        )

    return joined.select(
        "component_label",
        append_suffix("path", F.col("more_path")),
        append_suffix("weights", scaled_weights),
        (can_extend & F.col("stays_open")).alias("is_open"),
    )


def _close_cyclic_chains(chains: DataFrame) -> DataFrame:
    """Truncate and close cyclic chains. After the first repeat, every label is a duplicate."""
    path = F.array_distinct("path")
    is_open = F.col("is_open") & (F.size(path) == F.size("path"))
    return chains.withColumns({"path": path, "is_open": is_open})
