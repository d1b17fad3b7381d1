"""Sales in US dollars, and growth with and without currency movements.

Rates are published on working days only, and a sale takes the last rate on or before its day. Days and
currencies are few even when sales are many, so the last rate is looked up once per currency and order
day; sales then find it with a plain equality join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.operators.dedupe import first_per_key

USD_COLUMNS = ["order_id", "order_date", "customer_id", "product_id", "region", "currency_code",
               "rate_date", "usd_per_unit", "net_revenue_usd", "gross_profit_usd"]


def valid_rates(rates: DataFrame) -> DataFrame:
    """One positive, finite rate per currency and day: the latest published, then the highest."""
    rate = F.col("usd_per_unit")
    usable = rates.where("currency_code is not null and rate_date is not null").where(
        (rate > 0) & (rate < float("inf")) & ~F.isnan(rate))
    return first_per_key(usable.select("currency_code", "rate_date", "usd_per_unit", "published_at"),
                         ["currency_code", "rate_date"], [F.col("published_at").desc(), rate.desc()])


def rates_by_order_day(sales: DataFrame, rates: DataFrame) -> DataFrame:
    """The last rate on or before each day on which a currency was used."""
    published = valid_rates(rates).select(
        "currency_code", F.col("rate_date").alias("order_date"),
        F.struct("rate_date", "usd_per_unit").alias("rate"), F.lit(False).alias("used"))
    used = (sales.where("currency_code is not null and order_date is not null")
            .select("currency_code", "order_date").distinct()
            .select("*", F.lit(None).cast(published.schema["rate"].dataType).alias("rate"), F.lit(True).alias("used")))
    # The default frame takes in all rows of the same day, so a rate of the day itself counts.
    so_far = Window.partitionBy("currency_code").orderBy("order_date")
    return (published.unionByName(used).withColumn("rate", F.last("rate", ignorenulls=True).over(so_far))
            .where("used").select("currency_code", "order_date", "rate.*"))


def _net_local() -> Column:
    quantity = F.col("quantity").cast("decimal(10,0)")
    return quantity * F.col("unit_price_local") * (F.lit(1).cast("decimal(1,0)") - F.col("discount_pct"))


def converted_sales(sales: DataFrame, rates: DataFrame) -> DataFrame:
    """Clean sales with their rate, and revenue and profit in US dollars; NULL where no rate applies."""
    cost = F.col("quantity").cast("decimal(10,0)") * F.col("cost_per_unit_local")
    return sales.join(rates_by_order_day(sales, rates), ["currency_code", "order_date"], "left").withColumns({
        "net_revenue_local": _net_local(),
        "net_revenue_usd": _net_local().cast("double") * F.col("usd_per_unit"),
        "gross_profit_usd": (_net_local() - cost).cast("double") * F.col("usd_per_unit"),
    })


def sales_in_usd(sales: DataFrame, rates: DataFrame) -> DataFrame:
    """Every clean sale with its rate and its revenue and profit in US dollars; NULL where no rate applies."""
    return converted_sales(sales, rates).select(*USD_COLUMNS)


def sales_without_rate(converted: DataFrame) -> DataFrame:
    """Sales that found no rate, per currency."""
    return (converted.where("usd_per_unit is null").groupBy("currency_code")
            .agg(F.count("*").alias("sales_rows"), F.min("order_date").alias("first_order_date"),
                 F.max("order_date").alias("last_order_date")))


def constant_currency_growth(sales: DataFrame, rates: DataFrame) -> DataFrame:
    """Yearly dollar revenue per region and its growth, as reported and at last year's mean rates."""
    last_year = valid_rates(rates).groupBy("currency_code", (F.year("rate_date") + 1).alias("order_year")).agg(
        F.avg("usd_per_unit").alias("mean_rate"))
    by_currency = (converted_sales(sales, rates).where("net_revenue_usd is not null")
                   .groupBy("region", F.year("order_date").alias("order_year"), "currency_code")
                   .agg(F.sum("net_revenue_usd").alias("usd"), F.sum("net_revenue_local").cast("double").alias("local")))
    yearly = (by_currency.join(last_year, ["currency_code", "order_year"], "left")
              .groupBy("region", "order_year")
              .agg(F.sum("usd").alias("net_revenue_usd"),
                   F.sum(F.col("local") * F.col("mean_rate")).alias("constant_revenue_usd")))
    before = F.sum("net_revenue_usd").over(Window.partitionBy("region").orderBy("order_year").rangeBetween(-1, -1))

    def growth(revenue: str) -> Column:
        return F.when(F.col("before") > 0, (F.col(revenue) / F.col("before") - 1) * 100)

    return yearly.withColumn("before", before).select(
        "region", "order_year", "net_revenue_usd", "constant_revenue_usd",
        growth("net_revenue_usd").alias("reported_growth_pct"),
        growth("constant_revenue_usd").alias("constant_growth_pct"))
