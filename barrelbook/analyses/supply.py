"""Supply aggregations: net imports, product shares, subtotals, rollups and rankings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barrelbook.functions import labels
from barrelbook.functions.quantities import round_quantity
from barrelbook.functions.quarters import is_quarter_key
from barrelbook.operators.graphs import resolve_rule_chains
from barrelbook.operators.series import filter_valid_figures
from barrelbook.operators.skew import skew_aware_join
from barrelbook.operators.timeline import Timeline, group_total
from barrelbook.operators.versions import (
    FIGURE_KEY,
    VERSION_ORDER,
    with_initial_version,
    newest,
)
from barrelbook.sources.tables import read_table


def net_imports(balances: DataFrame) -> DataFrame:
    """Compute section totals, net imports, supply and import dependence per feed and quarter."""

    def get_section_total(section: str) -> Column:
        return F.max(F.when(F.col("sub_category") == section, F.col("quantity")))

    supply = F.col("supply")
    return (
        filter_valid_figures(balances.filter(labels.is_section_total()))
        .groupBy("feed_id", "quarter_key")
        .agg(
            get_section_total(labels.PRODUCTION).alias("production"),
            get_section_total(labels.IMPORTS).alias("imports"),
            get_section_total(labels.EXPORTS).alias("exports"),
        )
        .withColumn("net_imports", round_quantity(F.col("imports") - F.col("exports")))
        .withColumn(
            "supply", round_quantity(F.col("production") + F.col("net_imports"))
        )
        .withColumn(
            "import_dependence", F.when(supply > 0, F.try_divide("net_imports", supply))
        )
    )


def _get_section_members(balances: DataFrame) -> DataFrame:
    return filter_valid_figures(
        balances.filter(labels.is_section_member())
    ).withColumns(
        {"section_name": labels.extract_section(), "product": labels.product_of()}
    )


def _sum_by_year(members: DataFrame) -> DataFrame:
    return members.groupBy("feed_id", "section_name", "product", "data_year").agg(
        F.sum("quantity").alias("total"), F.count("*").alias("figure_count")
    )


def compute_product_shares(balances: DataFrame) -> DataFrame:
    """Compute each product's yearly total and its share of all products in its section."""
    members = _get_section_members(balances)
    return (
        Timeline(members, ["feed_id", "section_name", "data_year"], ["product"])
        .annotate(_sum_by_year(members), section_total=group_total("total"))
        .select(
            "feed_id",
            "section_name",
            "product",
            "data_year",
            round_quantity("total").alias("product_total"),
            round_quantity("section_total").alias("section_total"),
        )
        .withColumn("product_share", F.try_divide("product_total", "section_total"))
    )


def compute_subtotals(balances: DataFrame) -> DataFrame:
    """Sum each section across feeds at four grains: product and year, product, year and overall."""
    section = "section_name"
    product = "product"
    year = "data_year"
    grouping_sets = [
        [section, product, year],
        [section, product],
        [section, year],
        [section],
    ]
    grain = F.concat(
        F.when(F.grouping(product) == 0, "product").otherwise("section"),
        F.when(F.grouping(year) == 0, "_year").otherwise(""),
    )
    return (
        _sum_by_year(_get_section_members(balances))
        .groupingSets(grouping_sets, section, product, year)
        .agg(
            grain.alias("grain"),
            F.sum("total").alias("total"),
            F.sum("figure_count").alias("figure_count"),
            F.count_distinct("feed_id").alias("feed_count"),
        )
        .select("grain", section, product, year, "total", "figure_count", "feed_count")
    )


def roll_up_groups(balances: DataFrame, rules: DataFrame) -> DataFrame:
    """Compute the signed total of every group in the rollup hierarchy, per feed and quarter.

    The rules are resolved transitively first, so the figures are joined and aggregated only once,
    regardless of the depth of the hierarchy.
    """
    resolved_rules = resolve_rule_chains(rules).withColumnRenamed(
        "component_label", "sub_category"
    )
    figures = filter_valid_figures(balances)
    return (
        skew_aware_join(
            figures,
            resolved_rules,
            "sub_category",
            spread_by=["feed_id", "quarter_key"],
        )
        .groupBy("feed_id", "quarter_key", "target_label")
        .agg(
            round_quantity(F.sum(F.col("quantity") * F.col("weight"))).alias("total"),
            F.count("*").alias("figure_count"),
            F.max("depth").alias("max_depth"),
        )
    )


def rank_top_producers(
    balances: DataFrame, updates: DataFrame, top_n: int = 10
) -> DataFrame:
    """Rank each year's top producers among feeds with all four quarters after applying updates.

    Spark limits each task to its ``top_n`` rows per year before shuffling by year.
    """
    columns = [*FIGURE_KEY, *VERSION_ORDER, "quantity"]
    versions = (
        with_initial_version(balances)
        .select(*columns)
        .unionByName(updates.select(*columns))
    )
    production = versions.filter(
        (F.col("sub_category") == labels.PRODUCTION) & is_quarter_key()
    )
    feed_totals = (
        filter_valid_figures(
            newest(production, ["feed_id", "quarter_key"], VERSION_ORDER)
        )
        .groupBy("data_year", "feed_id")
        .agg(
            round_quantity(F.sum("quantity")).alias("total"),
            F.count("*").alias("quarter_count"),
        )
        .filter("quarter_count = 4")
    )
    rank_window = Window.partitionBy("data_year").orderBy(F.desc("total"), "feed_id")
    rank_no = F.row_number().over(rank_window)
    top_producers = feed_totals.withColumn("rank_no", rank_no).filter(
        F.col("rank_no") <= top_n
    )
    year_totals = feed_totals.groupBy("data_year").agg(
        F.sum("total").alias("year_total")
    )
    return top_producers.join(year_totals, "data_year").select(
        "data_year",
        "rank_no",
        "feed_id",
        "total",
        F.try_divide("total", round_quantity("year_total")).alias("year_share"),
    )


def net_imports_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarterly production, imports and exports, with net imports and import dependence."""
    return net_imports(read_table(spark, data_dir, "balances"))


def product_share_of_section(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's yearly share of its feed's production, imports or exports."""
    return compute_product_shares(read_table(spark, data_dir, "balances"))


def product_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute totals and subtotals across feeds by section, product and year."""
    return compute_subtotals(read_table(spark, data_dir, "balances"))


def nested_product_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up products through the group hierarchy to the overall balance."""
    balances = read_table(spark, data_dir, "balances")
    return roll_up_groups(balances, read_table(spark, data_dir, "rollup_rules"))


def top_producers_after_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten producers for each year, with staged revisions applied."""
    balances = read_table(spark, data_dir, "balances")
    return rank_top_producers(balances, read_table(spark, data_dir, "balance_updates"))
