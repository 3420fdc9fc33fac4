"""Which order-level measures move with order revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pryframe.operators import correlation
from pryframe.sources.parquet import load_table

ORDER_FACTORS = ["n_lines", "quantity", "discount"]


def order_facts(lineitem: DataFrame) -> DataFrame:
    """One row per order: line count, total quantity, mean discount and revenue."""
    return lineitem.groupBy("l_orderkey").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("l_quantity").alias("quantity"),
        F.avg("l_discount").alias("discount"),
        F.sum("l_extendedprice").alias("revenue"),
    )


def order_factor_correlates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order-level measures ranked by their correlation with order revenue."""
    facts = order_facts(load_table(spark, data_dir, "lineitem"))
    ranked = correlation.rank_correlates(facts, ORDER_FACTORS, "revenue")
    return ranked.select(F.col("rank").cast("int").alias("rank"), "factor", "n", "r", "t_stat")


ORDER_FACTOR_CORRELATES_SQL = """
WITH f AS (
  SELECT l_orderkey, count(*)::DOUBLE AS n_lines, sum(l_quantity) AS quantity, avg(l_discount) AS discount,
         sum(l_extendedprice) AS revenue
  FROM lineitem GROUP BY l_orderkey),
m AS (
  SELECT 'n_lines' AS factor, regr_count(revenue, n_lines) AS n, regr_sxx(revenue, n_lines) AS sxx,
         regr_syy(revenue, n_lines) AS syy, regr_sxy(revenue, n_lines) AS sxy FROM f
  UNION ALL SELECT 'quantity', regr_count(revenue, quantity), regr_sxx(revenue, quantity),
         regr_syy(revenue, quantity), regr_sxy(revenue, quantity) FROM f
  UNION ALL SELECT 'discount', regr_count(revenue, discount), regr_sxx(revenue, discount),
         regr_syy(revenue, discount), regr_sxy(revenue, discount) FROM f),
r AS (
  SELECT factor, n, CASE WHEN n >= 2 AND sxx > 0 AND syy > 0 THEN greatest(-1.0, least(1.0, sxy / sqrt(sxx * syy))) END AS r
  FROM m)
SELECT CAST(row_number() OVER (ORDER BY r DESC NULLS LAST, factor) AS INTEGER) AS rank, factor, n, r,
       CASE WHEN r IS NOT NULL AND n >= 3 AND abs(r) < 1 THEN r * sqrt((n - 2) / (1 - r * r)) END AS t_stat
FROM r
"""
