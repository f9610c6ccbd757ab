"""Sales data mart: a star schema for analysts, built from the six normalized tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plateflow.functions.text import text_key
from plateflow.functions.times import truncate_to_day, truncate_to_month
from plateflow.operators.joins import broadcast_if_small, hint_hash_join_if_large
from plateflow.operators.views import get_first_payments
from plateflow.sources.scratch import stage
from plateflow.sources.warehouse import open_output, read_tables
from plateflow.tables import Change, Tables

FACTS = "sales_facts"
ORDERS = "order_dimension"
CUSTOMERS = "customer_dimension"
ITEMS = "item_dimension"
RESTAURANTS = "restaurant_dimension"

# Each task writes one file per month. Above this many months, rebalance the facts by month first.
MAX_FILES_PER_TASK = 24


def build_sales_mart(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export an order-line fact table, partitioned by month, and four dimension tables.

    Contact data is excluded, amounts are unchanged, and labels are normalized for comparison. The
    facts are reconciled with the source order lines before they replace a previous export.
    Returns the facts joined to their dimensions.
    """
    source_tables = read_tables(spark, data_dir)

    def build_facts(mart: Tables) -> Change:
        orders = hint_hash_join_if_large(
            mart[ORDERS].select("order_id", "customer_id", "order_month")
        )
        items = hint_hash_join_if_large(mart[ITEMS].select("item_id", "restaurant_id"))
        lines = source_tables["order_lines"]
        facts = lines.join(items, "item_id", "left").join(orders, "order_id", "left")
        if mart[ORDERS].select("order_month").distinct().count() > MAX_FILES_PER_TASK:
            facts = facts.hint("rebalance", "order_month")
        partition_columns = {FACTS: "order_month"}
        return Change(
            replaced={FACTS: facts}, partitioned_by=partition_columns, arranged=(FACTS,)
        )

    def reconcile_facts(mart: Tables) -> Change:
        control_totals = F.count("*"), F.sum("quantity"), F.sum("subtotal")
        if (
            mart[FACTS].agg(*control_totals).first()
            != source_tables["order_lines"].agg(*control_totals).first()
        ):
            raise RuntimeError("the written facts do not add up to the order lines")
        return Change()

    export = (
        Change(replaced=_build_dimensions(source_tables))
        .then(build_facts)
        .then(reconcile_facts)
    )
    return _join_facts_to_dimensions(
        open_output(spark, data_dir, out_dir).commit(export)
    )


def _build_dimensions(source_tables: Tables) -> dict[str, DataFrame]:
    def normalize_labels(*columns: str) -> list:
        return [text_key(column).alias(column) for column in columns]

    def build_dimension(table_name: str, entity: str, *extra_columns) -> DataFrame:
        return source_tables[table_name].select(
            f"{entity}_id", F.col("name").alias(f"{entity}_name"), *extra_columns
        )

    payments = get_first_payments(
        source_tables["payments"], "payment_method", "payment_status"
    )
    # Drop the time of day before the shuffle because it compresses poorly.
    orders = source_tables["food_orders"].select(
        "order_id",
        "customer_id",
        truncate_to_day("order_date").alias("order_day"),
        *normalize_labels("status"),
    )
    return {
        ORDERS: orders.join(payments, "order_id", "left").select(
            "order_id",
            "customer_id",
            "order_day",
            truncate_to_month("order_day").alias("order_month"),
            "status",
            *normalize_labels("payment_method", "payment_status"),
        ),
        CUSTOMERS: build_dimension("customers", "customer"),
        ITEMS: build_dimension(
            "menu_items", "item", *normalize_labels("category"), "restaurant_id"
        ),
        RESTAURANTS: build_dimension(
            "restaurants", "restaurant", *normalize_labels("location")
        ),
    }


def _join_facts_to_dimensions(mart: Tables) -> DataFrame:
    """Denormalize the mart by joining the facts to all four dimensions.

    Dimensions are joined to each other first, so the facts are shuffled twice instead of four
    times. Many orders share the same day and labels, so these attributes are dictionary-encoded
    as a single integer to reduce shuffle size.
    """
    attributes = F.struct(
        "order_day", "order_month", "status", "payment_method", "payment_status"
    )
    orders = mart[ORDERS].select("order_id", "customer_id", attributes.alias("traits"))
    attribute_codes = (
        orders.select("traits")
        .distinct()
        .withColumn("code", F.monotonically_increasing_id())
    )
    attribute_codes = broadcast_if_small(stage(attribute_codes))
    orders = orders.join(attribute_codes, "traits").drop("traits")
    orders = orders.join(
        hint_hash_join_if_large(mart[CUSTOMERS]), "customer_id", "left"
    )
    items = mart[ITEMS].join(
        hint_hash_join_if_large(mart[RESTAURANTS]), "restaurant_id", "left"
    )

    facts = mart[FACTS].drop("customer_id", "order_month", "restaurant_id")
    facts = facts.join(
        hint_hash_join_if_large(orders, like=mart[ORDERS]), "order_id", "left"
    )
    facts = facts.join(
        hint_hash_join_if_large(items, like=mart[ITEMS]), "item_id", "left"
    )
    facts = facts.join(attribute_codes, "code", "left").select("*", "traits.*")
    return facts.select(
        *("order_detail_id", "order_id", "order_day", "order_month", "status"),
        *("customer_id", "customer_name", "payment_method", "payment_status"),
        *(
            "item_id",
            "item_name",
            "category",
            "restaurant_id",
            "restaurant_name",
            "location",
        ),
        *("quantity", "subtotal"),
    )
