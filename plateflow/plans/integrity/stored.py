"""Constraint checks for the stored tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plateflow.functions.rules import exceeds_width, is_disallowed
from plateflow.functions.text import text_key, text_length
from plateflow.operators.constraints import (
    count_keys,
    find_violations,
    find_duplicate_values,
)
from plateflow.operators.joins import anti_join, union_all
from plateflow.schema import (
    FEEDS,
    FOOD_ORDERS,
    ORDER_LINES,
    PAYMENTS,
    STORED_TABLES,
    Field,
)
from plateflow.sources.warehouse import read_tables

# Maps each value rule's name to the table and column it validates.
VALUE_RULES = {
    "order_status": (FOOD_ORDERS, "status"),
    "payment_method": (PAYMENTS, "payment_method"),
    "payment_status": (PAYMENTS, "payment_status"),
    "quantity": (ORDER_LINES, "quantity"),
}


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null and duplicate key counts and the maximum key for every table and feed."""
    tables = read_tables(spark, data_dir)
    keys = union_all(
        tables[name].select(
            F.lit(name).alias("table_name"), F.col(table.key).alias("key")
        )
        for name, table in (STORED_TABLES | FEEDS).items()
    )
    rows_per_key = F.when(F.col("key").isNotNull(), F.col("rows"))
    key_stats = (
        count_keys(keys, "key", "rows")
        .groupBy("table_name")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum(F.when(F.col("key").isNull(), F.col("rows"))).alias("null_keys"),
            F.count_if(rows_per_key > 1).alias("repeated_keys"),
            F.sum(rows_per_key - 1).alias("surplus_rows"),
            F.max("key").alias("last_key"),
        )
    )
    table_names = spark.tvf.explode(F.lit([*STORED_TABLES, *FEEDS])).toDF("table_name")
    count_columns = ["row_count", "null_keys", "repeated_keys", "surplus_rows"]
    return table_names.join(key_stats, "table_name", "left").fillna(0, count_columns)


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned rows for each of the five foreign key relationships."""
    tables = read_tables(spark, data_dir)
    return union_all(
        anti_join(tables[table.name], tables[field.parent.table], field.name).select(
            F.lit(table.name).alias("table_name"),
            F.lit(field.name).alias("column_name"),
            F.col(table.key).alias("row_key"),
            F.col(field.name).alias("missing_key"),
        )
        for table in STORED_TABLES.values()
        for field in table.foreign_keys
    )


def check_unique_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers with duplicate emails, ignoring case and trailing spaces."""
    customers = read_tables(spark, data_dir)["customers"].withColumn(
        "email_key", text_key("email")
    )
    return find_duplicate_values(
        customers, "customer_id", "email_key", "holders", "first_customer_id"
    )


def check_one_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all payments for orders with more than one payment."""
    payments = read_tables(spark, data_dir)["payments"]
    return find_duplicate_values(
        payments, "payment_id", "order_id", "payment_count", "first_payment_id"
    )


def check_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored strings that exceed their column's maximum length, ignoring trailing spaces."""

    def build_length_check(field: Field) -> Column:
        violation = F.struct(
            F.lit(field.name).alias("column_name"),
            text_length(field.name).alias("actual_length"),
            F.lit(field.width).alias("max_length"),
        )
        return F.when(exceeds_width(field), violation)

    tables = read_tables(spark, data_dir)
    violations = []
    for name, table in STORED_TABLES.items():
        if checks := [
            build_length_check(field) for field in table.fields if field.width
        ]:
            id_columns = [
                F.lit(name).alias("table_name"),
                F.col(table.key).alias("row_key"),
            ]
            violations.append(find_violations(tables[name], id_columns, checks))
    return union_all(violations).select(
        "table_name", "column_name", "row_key", "actual_length", "max_length"
    )


def check_allowed_values(
    spark: SparkSession, data_dir: str, *, rules: tuple[str, ...] = tuple(VALUE_RULES)
) -> DataFrame:
    """Find invalid statuses, payment methods and quantities."""
    tables = read_tables(spark, data_dir)

    def find_rule_violations(rule: str) -> DataFrame:
        table, column = VALUE_RULES[rule]
        return (
            tables[table.name]
            .filter(is_disallowed(table.field(column)))
            .select(
                F.lit(rule).alias("rule"),
                F.col(table.key).alias("row_key"),
                F.lit(table.name).alias("table_name"),
                F.col(column).cast("string").alias("bad_value"),
            )
        )

    return union_all(map(find_rule_violations, rules))


def check_order_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders with an invalid status."""
    return check_allowed_values(spark, data_dir, rules=("order_status",))


def check_payment_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments with an invalid method. A null method is allowed."""
    return check_allowed_values(spark, data_dir, rules=("payment_method",))


def check_payment_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments with an invalid status."""
    return check_allowed_values(spark, data_dir, rules=("payment_status",))


def check_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order lines with a quantity below 1."""
    return check_allowed_values(spark, data_dir, rules=("quantity",))
