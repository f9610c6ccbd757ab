"""Full warehouse loads. A rerun overwrites everything previously published to the warehouse."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plateflow.functions.money import money_sum
from plateflow.functions.rules import first_failure_reason
from plateflow.operators import views
from plateflow.operators.constraints import QUARANTINE, quarantine_invalid_rows
from plateflow.operators.joins import lookup_join, union_all
from plateflow.operators.pricing import recompute_totals
from plateflow.operators.requests import accepted, is_accepted
from plateflow.schema import MONEY, MONEY_SUM, PAYMENTS, STORED_TABLES
from plateflow.sources.warehouse import open_output
from plateflow.tables import Change, Tables

QUARANTINED_PAYMENTS = "set_aside_payments"


def rebuild_database(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the six tables with recomputed subtotals, totals and payment amounts.

    A payment whose order is unknown or has no total is quarantined with its reason. Both views are
    then published, and the restaurant, menu, customer and order summary reports are written.
    Returns each table's control totals (row count and monetary sum), read back after the commit.
    """
    warehouse = open_output(spark, data_dir, out_dir, start_over=True)
    source_tables = warehouse.tables
    base_change = _copy_tables(
        source_tables, ["restaurants", "customers", "menu_items"]
    ) | recompute_totals(source_tables)
    rebuilt_tables = warehouse.commit(
        base_change.then(_recompute_payment_amounts).then(_build_reports)
    )
    for name, view in views.VIEWS.items():
        warehouse.publish_view(name, view)
    return _compute_control_totals(rebuilt_tables)


def reload_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the six tables unchanged into a warehouse, and return their control totals.

    With the same warehouse as input and output, this compacts incremental changes into full
    tables. Files are sorted by key to optimize them for streaming micro-batches.
    """
    warehouse = open_output(spark, data_dir, out_dir, start_over=True)
    warehouse.sorts_files = True
    return _compute_control_totals(
        warehouse.commit(_copy_tables(warehouse.tables, STORED_TABLES))
    )


def load_valid_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the rows that satisfy all constraints, and quarantine the rest with their dependents.

    Returns each row's outcome: `too_long`, `bad_value`, `orphan`, `duplicate` or `loaded`.
    """
    tables = open_output(spark, data_dir, out_dir, start_over=True).update(
        quarantine_invalid_rows
    )
    loaded_key_dfs = [
        tables[name].select(
            F.lit(name).alias("table_name"), F.col(table.key).alias("row_key")
        )
        for name, table in STORED_TABLES.items()
    ]
    outcome = F.coalesce("reason", F.lit("loaded")).alias("outcome")
    return union_all([*loaded_key_dfs, tables[QUARANTINE]]).select(
        "table_name", "row_key", outcome
    )


def _copy_tables(tables: Tables, table_names: Iterable[str]) -> Change:
    return Change(replaced={name: tables[name] for name in table_names})


def _build_reports(tables: Tables) -> Change:
    return Change(
        replaced={
            "restaurant_report": tables["restaurants"],
            "menu_report": views.full_menu(tables),
            "customer_report": views.customer_directory(tables),
            "order_summary_report": views.order_summary(tables),
        }
    )


def _recompute_payment_amounts(tables: Tables) -> Change:
    """Set each payment's amount to its order's total, or quarantine it if there is no total."""
    order_totals = tables["food_orders"].select(
        "order_id", "total_amount", F.lit(True).alias("found")
    )
    reason = first_failure_reason(
        ("no_such_order", F.col("found").isNull()),
        ("no_total", F.col("total_amount").isNull()),
    )
    validated_payments = lookup_join(
        tables["payments"], order_totals, "order_id", "left"
    ).withColumn("reason", reason)
    return Change(
        replaced={
            "payments": accepted(validated_payments).withColumn(
                "amount", F.col("total_amount")
            ),
            QUARANTINED_PAYMENTS: validated_payments.filter(~is_accepted()).select(
                *PAYMENTS.columns, "reason"
            ),
        }
    )


def _compute_control_totals(tables: Tables) -> DataFrame:
    """Return each stored table's row count, and the sum of its money column if it has one."""
    control_totals = []
    for name, table in STORED_TABLES.items():
        sum_exprs = (
            money_sum(field.name) for field in table.fields if field.type == MONEY
        )
        control_totals.append(
            tables[name].agg(
                F.lit(name).alias("table_name"),
                F.count("*").alias("row_count"),
                next(sum_exprs, F.lit(None).cast(MONEY_SUM)).alias("money_sum"),
            )
        )
    return union_all(control_totals)
