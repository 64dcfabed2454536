"""Batch jobs for campaign attribution over shoppers, products, messages, touches, purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nimbus.operators import attribution as attr
from nimbus.operators import journeys
from nimbus.operators import message_effects as effects
from nimbus.operators import settling
from nimbus.session import load_table


def _tables(spark: SparkSession, tables_dir: str):
    return (
        load_table(spark, tables_dir, "crm_touches"),
        load_table(spark, tables_dir, "purchases"),
        load_table(spark, tables_dir, "crm_messages"),
    )


def last_touch_attribution(spark: SparkSession, tables_dir: str, window_days: float = 7) -> DataFrame:
    """Each purchase line credited to the latest qualifying touch promoting its product."""
    return attr.credit(*_tables(spark, tables_dir), window_days, "last")


def first_touch_attribution(spark: SparkSession, tables_dir: str, window_days: float = 7) -> DataFrame:
    """Each purchase line credited to the earliest qualifying touch promoting its product."""
    return attr.credit(*_tables(spark, tables_dir), window_days, "first")


def purchasers_within_window(spark: SparkSession, tables_dir: str, window_days: float = 7) -> DataFrame:
    touches, purchases, _ = _tables(spark, tables_dir)
    return attr.purchasers_within_window(touches, purchases, window_days)


def channel_combination_report(spark: SparkSession, tables_dir: str, window_days: float = 7) -> DataFrame:
    """Which combinations of channels reach buyers before they buy, and what is bought without any."""
    return attr.channel_combinations(*_tables(spark, tables_dir), window_days)


def message_purchase_report(
    spark: SparkSession, tables_dir: str, model: str = "last", window_days: float = 7
) -> DataFrame:
    touches, purchases, messages = _tables(spark, tables_dir)
    return attr.message_report(attr.credit(touches, purchases, messages, window_days, model), messages)


def product_level_attribution(spark: SparkSession, tables_dir: str, window_days: float = 7) -> DataFrame:
    credited = attr.credit(*_tables(spark, tables_dir), window_days, "last", with_quantity=True)
    return attr.product_report(credited)


def order_level_attribution(spark: SparkSession, tables_dir: str, window_days: float = 7) -> DataFrame:
    touches, purchases, messages = _tables(spark, tables_dir)
    return attr.order_report(attr.credit(touches, purchases, messages, window_days), purchases)


def attribution_model_comparison(spark: SparkSession, tables_dir: str, window_days: float = 7) -> DataFrame:
    """Per message, credit under last-touch and under first-touch side by side."""
    return attr.model_comparison(*_tables(spark, tables_dir), window_days)


def attribution_window_sweep(
    spark: SparkSession, tables_dir: str, windows_days: tuple[int, ...] = (1, 3, 7, 14, 30)
) -> DataFrame:
    return attr.window_sweep(*_tables(spark, tables_dir), windows_days)


def attribution_by_channel(spark: SparkSession, tables_dir: str, window_days: float = 7) -> DataFrame:
    touches, purchases, messages = _tables(spark, tables_dir)
    return attr.channel_report(attr.credit(touches, purchases, messages, window_days), messages)


def attributed_revenue_by_country(spark: SparkSession, tables_dir: str, window_days: float = 7) -> DataFrame:
    credited = attr.credit(*_tables(spark, tables_dir), window_days)
    return attr.country_report(credited, load_table(spark, tables_dir, "shoppers"))


def message_funnel(spark: SparkSession, tables_dir: str, window_days: float = 7) -> DataFrame:
    return attr.funnel(*_tables(spark, tables_dir), window_days)


def mapping_validation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return attr.mapping_validation(
        load_table(spark, tables_dir, "crm_messages"), load_table(spark, tables_dir, "products")
    )


def message_product_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    return attr.product_map(
        load_table(spark, tables_dir, "crm_messages"), load_table(spark, tables_dir, "products")
    )


def touch_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    return attr.touches_once(load_table(spark, tables_dir, "crm_touches")).select(*attr.TOUCH_COLUMNS)


def touch_ingest_lag(spark: SparkSession, tables_dir: str, late_seconds: float = 3600.0) -> DataFrame:
    return attr.ingest_lag(load_table(spark, tables_dir, "crm_touches"), late_seconds)


def approx_reach_per_message(spark: SparkSession, tables_dir: str) -> DataFrame:
    return attr.approx_reach(load_table(spark, tables_dir, "crm_touches"))


def attribution_lag_distribution(spark: SparkSession, tables_dir: str, window_days: float = 30) -> DataFrame:
    """How long after the crediting touch purchases happen, to choose the attribution window by."""
    return effects.lag_distribution(*_tables(spark, tables_dir), window_days)


def message_purchase_lift(spark: SparkSession, tables_dir: str, window_days: float = 7) -> DataFrame:
    """Buyers of promoted products before and after each message, to tell caused purchases from others."""
    return effects.purchase_lift(*_tables(spark, tables_dir), window_days)


def suggest_message_products(
    spark: SparkSession, tables_dir: str, window_days: float = 7, least_buyers: int = 3, least_lift: float = 2.0
) -> DataFrame:
    """Products that a message seems to promote, to build or correct the message-to-product mapping."""
    return effects.suggested_products(*_tables(spark, tables_dir), window_days, least_buyers, least_lift)


def message_fatigue_report(spark: SparkSession, tables_dir: str, window_days: float = 7) -> DataFrame:
    """Whether people who got many messages lately still open, click and buy, to limit how many one person is sent."""
    return effects.message_fatigue(*_tables(spark, tables_dir), window_days)


def attribution_settling_report(
    spark: SparkSession, tables_dir: str, days_waited: tuple[int, ...] = settling.DAYS_WAITED, window_days: float = 7
) -> DataFrame:
    """How much a day's credited revenue still changes after the day is over, to decide how long to refresh results."""
    return settling.settling_report(*_tables(spark, tables_dir), days_waited, window_days)


def channel_removal_effect(spark: SparkSession, tables_dir: str, window_days: float = 7) -> DataFrame:
    """Purchases shared among all channels on the way to them, by how many would be lost without each."""
    return journeys.removal_effects(*_tables(spark, tables_dir), window_days)
