"""Streaming sales metrics and alerts computed from purchase events."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, struct, when

from shoplens.functions.timestamps import MINUTES_PER_HOUR
from shoplens.operators import sales
from shoplens.operators.events import (
    ARRIVAL_ORDER,
    PURCHASE,
    decode_messages,
    is_action,
    decode_product_actions,
    prefilter_payloads,
)
from shoplens.operators.ranking import with_row_number
from shoplens.sources.commits import CommitLog, UpsertTable
from shoplens.sources.tables import Shop
from shoplens.streaming.clock import ZERO_WATERMARK_DELAY, TumblingWindowJob
from shoplens.streaming.dedup import DeduplicatedEventsJob
from shoplens.streaming.job import StreamJob
from shoplens.workspace import materialize

SALES_KEY = ["hour_start", "region", "category"]


def _aggregate_category_sales(hourly_purchases: DataFrame, shop: Shop) -> DataFrame:
    return sales.aggregate_by_category(
        sales.aggregate_by_region(hourly_purchases, shop["customers"]), shop["products"]
    )


class HourlySalesJob(DeduplicatedEventsJob):
    """Maintains units and revenue per event-time hour, region and category, with no cutoff for old event times."""

    def __init__(self, shop: Shop, folder: str, disorder: str = ZERO_WATERMARK_DELAY):
        # Purchases are deduplicated against events of any type, but only purchases need their payload retained.
        purchase = when(
            is_action(PURCHASE), struct("event_ts", "customer", "product_code")
        )
        super().__init__(shop.spark, folder, disorder, purchase)
        self.shop = shop
        schema = f"hour_start timestamp, region string, category string, units bigint, revenue {sales.MONEY_TYPE}"
        self.dashboard = UpsertTable(
            shop.spark, f"{folder}/dashboard", schema, SALES_KEY
        )

    def write_events(self, events: DataFrame, batch_id: int) -> None:
        new_sales = materialize(
            _aggregate_category_sales(
                sales.aggregate_hourly_purchases(events), self.shop
            )
        )
        existing_sales = self.dashboard.read(
            before=batch_id, matching=new_sales.select(*SALES_KEY)
        )
        aggregates = F.sum("units").alias("units"), F.sum("revenue").cast(
            sales.MONEY_TYPE
        ).alias("revenue")
        self.dashboard.upsert(
            new_sales.unionByName(existing_sales).groupBy(*SALES_KEY).agg(*aggregates),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.dashboard.read()


class DemandAlertsJob(TumblingWindowJob):
    """Alerts when units sold for a region and category rise for ``rising_hours`` consecutive arrival-time hours.

    Windows are evaluated on close. The one still open at shutdown is evaluated as is and written to ``final``.
    """

    def __init__(
        self,
        shop: Shop,
        folder: str,
        disorder: str = ZERO_WATERMARK_DELAY,
        rising_hours: int = 3,
    ):
        schema_template = "region string, category string, {} timestamp, units bigint"
        super().__init__(
            shop.spark,
            folder,
            MINUTES_PER_HOUR,
            disorder,
            schema_template.format("window_start"),
        )
        self.shop = shop
        self.rising_hours = rising_hours
        self.recent = CommitLog(
            shop.spark, f"{folder}/recent", schema_template.format("hour_start")
        )
        self.alerts = CommitLog(
            shop.spark, f"{folder}/alerts", f"{self.recent.schema}, base_units bigint"
        )
        self.final = CommitLog(shop.spark, f"{folder}/final", self.alerts.schema)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        purchase = when(is_action(PURCHASE), struct("customer", "product_code")).alias(
            "purchase"
        )
        return decode_messages(prefilter_payloads(stream_df, PURCHASE)).select(
            *ARRIVAL_ORDER, purchase
        )

    def add_up(self, window_counts: DataFrame, messages: DataFrame) -> DataFrame:
        purchases = messages.filter(col("purchase").isNotNull()).select(
            "arrived_at", "purchase.*"
        )
        new_counts = _aggregate_category_sales(
            sales.aggregate_hourly_purchases(purchases, "arrived_at"), self.shop
        ).drop("revenue")
        combined_counts = window_counts.unionByName(
            new_counts.withColumnRenamed("hour_start", "window_start")
        )
        return combined_counts.groupBy("region", "category", "window_start").agg(
            F.sum("units").alias("units")
        )

    def close(
        self,
        window_counts: DataFrame,
        first_window: datetime,
        last_window: datetime,
        batch_id: int,
    ) -> None:
        counts, alerts = self._judge(
            window_counts, self.recent.read_latest(before=batch_id)
        )
        self.alerts.write(alerts, batch_id)
        self.recent.write(
            counts.filter(
                col("hour_start") > last_window - timedelta(hours=self.rising_hours)
            ),
            batch_id,
        )

    def flush(self, window_counts: DataFrame, batch_id: int) -> None:
        self.final.write(
            self._judge(window_counts, self.recent.read_latest(before=batch_id + 1))[1],
            batch_id,
        )

    def result(self) -> DataFrame:
        alerts = self.alerts.read_all()
        return alerts.unionByName(
            self.final.read_latest().join(alerts, SALES_KEY, "left_anti")
        )

    def _judge(
        self, window_counts: DataFrame, recent_counts: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Return the union of the recent and new hourly counts, and the alerts for the new hours."""
        new_counts = window_counts.withColumnRenamed("window_start", "hour_start")
        counts = recent_counts.unionByName(new_counts)
        alerts = sales.detect_sustained_growth(counts, self.rising_hours)
        return counts, alerts.join(
            new_counts.select("hour_start").distinct(), "hour_start"
        )


class StockAlertsJob(StreamJob):
    """Emits one alert per product, at the first purchase that leaves ``low_stock_threshold`` units or fewer."""

    def __init__(self, shop: Shop, folder: str, low_stock_threshold: int = 10):
        super().__init__(shop.spark, folder)
        self.shop = shop
        self.critical = low_stock_threshold
        stock_schema = "product_code string, remaining bigint"
        self.stock = UpsertTable(
            shop.spark, f"{folder}/stock", stock_schema, ["product_code"]
        )
        alert_schema = "product_code string, partition_id bigint, msg_offset bigint, arrived_at timestamp, remaining bigint"
        self.alerts = CommitLog(shop.spark, f"{folder}/alerts", alert_schema)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return decode_product_actions(stream_df, PURCHASE).select(
            "product_code", *ARRIVAL_ORDER
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        opening_stock = coalesce("remaining", "quantity_in_stock")
        # Products are tracked from their first purchase, so a tracked product with low stock has already alerted.
        not_yet_alerted = col("remaining").isNull() | (col("remaining") > self.critical)
        alert_position = when(
            not_yet_alerted, greatest(opening_stock - self.critical, lit(1))
        )
        product_sales = materialize(
            batch_df.groupBy("product_code")
            .count()
            .join(self.shop["products"], "product_code")
            .join(
                self.stock.read(
                    before=batch_id, matching=batch_df.select("product_code")
                ),
                "product_code",
                "left",
            )
            .select(
                "product_code",
                "count",
                opening_stock.alias("before"),
                alert_position.alias("critical_purchase"),
            )
        )
        # Only products that reach the threshold in this batch need their purchases sorted.
        low_stock_purchases = batch_df.join(
            product_sales.filter(col("critical_purchase") <= col("count")),
            "product_code",
        )
        ranked_purchases = with_row_number(
            low_stock_purchases, ARRIVAL_ORDER, within=["product_code"]
        )
        alerts = ranked_purchases.filter(col("position") == col("critical_purchase"))
        self.alerts.write(
            alerts.withColumn("remaining", col("before") - col("position")), batch_id
        )
        self.stock.upsert(
            product_sales.withColumn("remaining", col("before") - col("count")),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.alerts.read_all()
