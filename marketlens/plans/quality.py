"""Data-quality checks: header rows, defect audits, post-clean and grain checks.

Each check is one aggregation pass producing a small report; none of them
writes or changes a table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.functions.dates import DATE_FORMATS, date_format_of
from marketlens.functions.numbers import exact_sum, round_half_up
from marketlens.sources.landing import is_header_row


def _count_where(cond: Column) -> Column:
    """SUM(CASE WHEN cond THEN 1 ELSE 0 END): NULL on empty input, like SQL."""
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("bigint")


def union_labelled(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def detect_header_rows(sales: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Rows in which every text column holds its own name, per raw table."""
    def one(name: str, df: DataFrame) -> DataFrame:
        return df.agg(F.count_if(is_header_row(df)).cast("bigint").alias("header_rows")) \
                 .select(F.lit(name).alias("table_name"), "header_rows")
    return union_labelled([one("SALES_ORDERS", sales), one("CUSTOMERS", customers),
                           one("PRODUCTS", products)])


#: Defects that a staged sales row can have by itself.
DEFECTS: dict[str, Callable[[], Column]] = {
    "null_dates": lambda: F.col("order_date").isNull(),
    "null_customers": lambda: F.col("customer_id").isNull(),
    "null_products": lambda: F.col("product_id").isNull(),
    "null_quantities": lambda: F.col("quantity").isNull(),
    "null_discounts": lambda: F.col("discount_pct").isNull(),
    "null_prices": lambda: F.col("unit_price_local").isNull(),
    "negative_quantities": lambda: F.col("quantity") < 0,
    "zero_prices": lambda: F.col("unit_price_local") == 0,
}


def audit_staged_sales(staged: DataFrame) -> DataFrame:
    """Defect counts before cleaning; duplicates count every NULL id and extra copy."""
    return staged.agg(
        F.count(F.lit(1)).alias("total_records"),
        (F.count(F.lit(1)) - F.count_distinct("order_id")).alias("duplicate_order_ids"),
        *[_count_where(found()).alias(name) for name, found in DEFECTS.items()],
    )


def verify_clean_sales(clean: DataFrame) -> DataFrame:
    return clean.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_distinct("order_id").alias("unique_order_ids"),
        _count_where(F.col("quantity") < 0).alias("negative_quantities"),
        _count_where(F.col("discount_pct").isNull()).alias("null_discounts"),
        F.min("quantity").alias("min_quantity"),
        F.max("discount_pct").alias("max_discount"),
    )


def verify_fact_sales(fact: DataFrame) -> DataFrame:
    return fact.agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.count_distinct("customer_id").alias("unique_customers"),
        F.count_distinct("product_id").alias("unique_products"),
        _count_where(F.col("product_name").isNull()).alias("missing_product_info"),
        _count_where(F.col("customer_name").isNull()).alias("missing_customer_info"),
        round_half_up(exact_sum("net_revenue_local"), 2).alias("total_net_revenue"),
        round_half_up(exact_sum("gross_profit_local"), 2).alias("total_gross_profit"),
        round_half_up(F.avg("profit_margin_pct") * 100, 2).alias("avg_profit_margin_pct"),
    )


def verify_customer_segments(dim: DataFrame) -> DataFrame:
    seg, risk = F.col("customer_segment"), F.col("churn_risk")
    return dim.agg(
        F.count(F.lit(1)).alias("total_customers"),
        _count_where(seg == "Premium").alias("premium_customers"),
        _count_where(seg == "Regular").alias("regular_customers"),
        _count_where(seg == "Budget").alias("budget_customers"),
        _count_where(risk == "High Risk").alias("high_risk_churn"),
        _count_where(risk == "Medium Risk").alias("medium_risk_churn"),
        _count_where(risk == "Low Risk").alias("low_risk_churn"),
        round_half_up(exact_sum("customer_lifetime_value"), 2).alias("total_clv"),
        round_half_up(F.avg(F.col("customer_lifetime_value").cast("decimal(30,4)")), 2)
        .alias("avg_clv_per_customer"),
        round_half_up(F.avg("total_orders"), 1).alias("avg_orders_per_customer"),
    )


def duplicate_key_report(tables: dict[str, tuple[DataFrame, str]], k: int = 10) -> DataFrame:
    """The k most repeated key values of each table (keys seen once included)."""
    frames = []
    for name, (df, key) in tables.items():
        counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("times_appearing"))
        top = counts.orderBy(F.col("times_appearing").desc(), F.col(key).asc_nulls_last()).limit(k)
        frames.append(top.select(F.lit(name).alias("table_name"),
                                 F.col(key).cast("string").alias("key_value"), "times_appearing"))
    return union_labelled(frames)


def dimension_key_fanout(clean_sales: DataFrame, clean_customers: DataFrame,
                         clean_products: DataFrame) -> DataFrame:
    """Repeated dimension keys, with the extra fact rows each of them causes."""
    def one(name: str, dim: DataFrame, key: str) -> DataFrame:
        repeated = (dim.where(F.col(key).isNotNull()).groupBy(key)
                    .agg(F.count(F.lit(1)).alias("key_rows")).where(F.col("key_rows") > 1))
        sales = (clean_sales.where(F.col(key).isNotNull()).groupBy(key)
                 .agg(F.count(F.lit(1)).alias("sales_rows")))
        joined = repeated.join(sales, key, "left").fillna(0, ["sales_rows"])
        return joined.select(F.lit(name).alias("table_name"), F.col(key).alias("key_value"),
                             "key_rows", F.col("sales_rows").cast("bigint").alias("sales_rows"),
                             (F.col("sales_rows") * (F.col("key_rows") - 1)).cast("bigint")
                             .alias("extra_fact_rows"))
    return union_labelled([one("CUSTOMERS", clean_customers, "customer_id"),
                           one("PRODUCTS", clean_products, "product_id")])


def date_format_profile(columns: Sequence[tuple[str, DataFrame, str]]) -> DataFrame:
    """Row counts of each text-date spelling, six per profiled column, zeros included."""
    frames = []
    for table_name, df, col in columns:
        fmt = date_format_of(col)
        counts = df.agg(*[F.count_if(fmt == f).cast("bigint").alias(f) for f in DATE_FORMATS])
        frames.append(counts.select(
            F.lit(table_name).alias("table_name"), F.lit(col).alias("column_name"),
            F.explode(F.array(*[F.struct(F.lit(f).alias("format"), F.col(f).alias("row_count"))
                                for f in DATE_FORMATS])).alias("p"))
            .select("table_name", "column_name", "p.format", "p.row_count"))
    return union_labelled(frames)


def empty_count_row(spark, layer: str, name: str) -> DataFrame:
    schema = T.StructType([T.StructField("layer", T.StringType()), T.StructField("table_name", T.StringType()),
                           T.StructField("present", T.BooleanType()), T.StructField("row_count", T.LongType())])
    return spark.createDataFrame([(layer, name, False, None)], schema)
