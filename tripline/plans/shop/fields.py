"""Parse the shop's activity and payment messages into typed columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.functions import messages as forms
from tripline.sources.datasets import read_table


def parse_activities(logs: DataFrame) -> DataFrame:
    """Return `log_ts`, `user_id`, `action` and `product_id` for timestamped activity messages."""
    return logs.where(F.col("log_ts").isNotNull() & forms.is_activity()).select(
        "log_ts",
        forms.user_id().alias("user_id"),
        forms.action().alias("action"),
        forms.product_id().alias("product_id"),
    )


def payments(logs: DataFrame) -> DataFrame:
    """Filter to payment messages and add `order_id`, `is_paid`, and `amount` or `reason`."""
    is_paid = forms.starts_like(forms.PAYMENT_SUCCESS_TEMPLATE)
    return logs.where(forms.is_paid() | forms.is_failed_payment()).withColumns(
        {
            "order_id": forms.order_id(),
            "is_paid": is_paid,
            "amount": F.when(is_paid, forms.amount()),
            "reason": F.when(~is_paid, forms.reason()),
        }
    )


def extract_fields(logs: DataFrame) -> DataFrame:
    """Extract typed fields from each activity, payment success or payment failure message."""
    # Once a message is known to match one of the templates, its prefix identifies which.
    is_activity, is_paid, is_failed = map(
        forms.starts_like,
        (
            forms.ACTIVITY_TEMPLATE,
            forms.PAYMENT_SUCCESS_TEMPLATE,
            forms.PAYMENT_FAILURE_TEMPLATE,
        ),
    )
    return logs.where(
        forms.is_activity() | forms.is_paid() | forms.is_failed_payment()
    ).select(
        "log_ts",
        F.when(is_activity, forms.action())
        .when(is_paid, "paid")
        .otherwise("failed")
        .alias("action"),
        F.when(is_activity, forms.user_id()).alias("user_id"),
        F.when(is_activity, forms.product_id()).alias("product_id"),
        F.when(~is_activity, forms.order_id()).alias("order_id"),
        F.when(is_paid, forms.amount()).alias("amount"),
        F.when(is_failed, forms.reason()).alias("reason"),
    )


def extract_message_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the stored activity and payment messages into typed columns.

    Returns `log_ts`, `action`, `user_id`, `product_id`, `order_id`, `amount` and `reason`, null
    where a field does not apply. Messages that do not fully match a template are dropped.
    """
    return extract_fields(read_table(spark, data_dir, "all_logs"))
