"""What makes customers buy: views that lead to orders, and discounts compared for the same customers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.labels import DISCOUNT_BANDS, discount_bucket
from marketlens.plans.analysis import utc_date
from marketlens.plans.currency import converted_sales
from marketlens.settings import DEFAULT_SETTINGS, RunSettings


def product_view_conversion(views: DataFrame, sales: DataFrame, window_days: int = 30) -> DataFrame:
    """Views that lead to an order of the product by the same customer, and orders that follow a view.

    Views and orders of a customer and product are first counted by day. Then each day needs to know only the
    next day with an order and the last one with a view, so they are never paired with each other.
    """
    pair = ["customer_id", "product_id"]
    viewed = (views.dropna(subset=pair).distinct().groupBy(*pair, utc_date("viewed_at").alias("day"))
              .agg(F.count("*").alias("views")))
    ordered = (sales.dropna(subset=[*pair, "order_date"]).groupBy(*pair, F.col("order_date").alias("day"))
               .agg(F.count("*").alias("orders")))
    days = viewed.unionByName(ordered, allowMissingColumns=True).groupBy(*pair, "day").agg(
        F.coalesce(F.sum("views"), F.lit(0)).alias("views"), F.coalesce(F.sum("orders"), F.lit(0)).alias("orders"))
    of_pair = Window.partitionBy(*pair).orderBy("day")
    order_day, view_day = (F.when(F.col(n) > 0, F.col("day")) for n in ("orders", "views"))
    next_order = F.first(order_day, ignorenulls=True).over(of_pair.rowsBetween(0, Window.unboundedFollowing))
    last_view = F.last(view_day, ignorenulls=True).over(of_pair.rowsBetween(Window.unboundedPreceding, 0))
    linked = days.withColumn("next_order", next_order).withColumn("last_view", last_view)
    totals = linked.groupBy("product_id", "customer_id").agg(
        F.sum("views").alias("views"), F.sum("orders").alias("orders"),
        F.sum(F.when(F.date_diff("next_order", "day") <= window_days, F.col("views")).otherwise(0)).alias("converted_views"),
        F.sum(F.when(F.date_diff("day", "last_view") <= window_days, F.col("orders")).otherwise(0)).alias("viewed_orders"))
    return totals.groupBy("product_id").agg(
        F.sum("views").alias("views"), F.count_if(F.col("views") > 0).alias("viewers"),
        F.sum("converted_views").alias("converted_views"), F.sum("orders").alias("orders"),
        F.sum("viewed_orders").alias("viewed_orders"),
        F.when(F.sum("views") > 0, F.sum("converted_views") / F.sum("views") * 100).alias("conversion_pct"))


def discount_effect_like_for_like(sales: DataFrame, rates: DataFrame,
                                  settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Order size and dollar profit at each discount, against the same customer's undiscounted sales in the category.

    Sales are first added up by customer, category and band, so a customer has a handful of rows.
    """
    same = ["customer_id", "product_category"]
    groups = (converted_sales(sales, rates).dropna(subset=[*same, "gross_profit_usd"])
              .groupBy(*same, discount_bucket("discount_pct", settings).alias("discount_bucket"))
              .agg(F.count("*").alias("n"), F.sum("quantity").alias("units"), F.sum("gross_profit_usd").alias("profit")))
    full_price = F.col("discount_bucket") == DISCOUNT_BANDS[0]
    matching = {f"usual_{name}": F.max(F.when(full_price, F.col(name) / F.col("n"))).over(Window.partitionBy(*same))
                for name in ("units", "profit")}
    matched = F.col("usual_units").isNotNull()
    compared = F.sum(F.when(matched, F.col("n")))

    def mean(total: str) -> Column:
        return F.sum(F.when(matched, F.expr(total))) / compared

    return groups.withColumns(matching).where(~full_price).groupBy("discount_bucket").agg(
        F.coalesce(compared, F.lit(0)).alias("sales_compared"),
        F.coalesce(F.sum(F.when(~matched, F.col("n"))), F.lit(0)).alias("sales_unmatched"),
        mean("units").alias("avg_units"), mean("n * usual_units").alias("matched_units"),
        mean("profit").alias("avg_profit_usd"), mean("n * usual_profit").alias("matched_profit_usd"))
