"""Customers compared with their peers: which article groups an account lacks that others of its type buy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vocalyst.functions.sales import DEFAULT_CUSTOMER_TYPE, customer_type, parse_decimal_comma
from vocalyst.operators.joins import broadcast_if_small
from vocalyst.session import materialize
from vocalyst.sources.tables import read_table


def cross_sell_gaps(lines: DataFrame) -> DataFrame:
    """Per customer and lacking article group: the share of peers that have it and what they spend on it on average.

    Peers are the customers of the same type. A customer's type is the one its names give most often.
    """
    counted = lines.where("artikelgruppe is not null").select(
        "kundennr", F.col("artikelgruppe").alias("article"), parse_decimal_comma("gesamt").alias("revenue"),
        F.when(F.col("kunde").isNotNull(), customer_type("kunde")).alias("label"))
    # One row per customer, label and article, so a customer with very many lines shuffles few.
    sums = materialize(counted.groupBy("kundennr", "article", "label").agg(F.sum("revenue").alias("revenue"), F.count(F.lit(1)).alias("n")))
    labels = sums.groupBy("kundennr", "label").agg(F.sum("n").alias("n")).groupBy("kundennr").agg(
        F.min(F.when(F.col("label").isNotNull(), F.struct(-F.col("n"), "label")))["label"].alias("label"))
    types = materialize(labels.select("kundennr", F.coalesce("label", F.lit(DEFAULT_CUSTOMER_TYPE)).alias("customer_type")))
    bought = sums.groupBy("kundennr", "article").agg(F.sum("revenue").alias("revenue"))
    offers = bought.join(types, "kundennr").groupBy("customer_type", "article").agg(
        F.count(F.lit(1)).alias("n_having"), F.sum("revenue").cast("double").alias("revenue"))
    peers = types.groupBy("customer_type").agg(F.count(F.lit(1)).alias("n_peers"))
    # A row per customer type and article group, however many customers there are.
    ranked = broadcast_if_small(offers.join(peers, "customer_type").select(
        "customer_type", "article", (F.col("n_having") / F.col("n_peers")).alias("peer_share"),
        (F.col("revenue") / F.col("n_having")).alias("peer_revenue")))
    order = Window.partitionBy("kundennr").orderBy(F.col("peer_share").desc(), "article")
    return types.join(ranked, "customer_type").join(bought.select("kundennr", "article"), ["kundennr", "article"], "left_anti").select(
        "kundennr", "customer_type", "article", "peer_share", "peer_revenue", F.row_number().over(order).cast("long").alias("rank"))


def account_cross_sell_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article groups each customer lacks although its peers buy them, most common first."""
    return cross_sell_gaps(read_table(spark, tables_dir, "contract_lines"))
