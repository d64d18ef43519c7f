"""Order and deduplicate batch deliveries, and select their rows."""

from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlake.sources.control import collect_control_rows, control_table
from emberlake.sources.names import is_safe_name

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


class Delivery(NamedTuple):
    """A single batch submission. The same ``batch_id`` may be delivered several times."""

    delivery_id: int
    batch_id: str
    arrived_at: datetime | None = None


def sort_deliveries_by_arrival(deliveries_df: DataFrame) -> list[Delivery]:
    """Collect deliveries, sorted by arrival time and then by delivery ID."""
    rows = collect_control_rows(
        deliveries_df.select(F.unix_micros("arrived_at"), "delivery_id", "batch_id"),
        "deliveries",
    )
    return [
        Delivery(delivery_id, batch_id, _EPOCH + timedelta(microseconds=arrival_micros))
        for arrival_micros, delivery_id, batch_id in sorted(rows)
    ]


def select_applied_deliveries(deliveries: Iterable[Delivery]) -> list[Delivery]:
    """Return the first delivery of each batch, skipping unsafe batch IDs."""
    first_by_batch: dict[str, Delivery] = {}
    for delivery in deliveries:
        if is_safe_name(delivery.batch_id):
            first_by_batch.setdefault(delivery.batch_id, delivery)
    return list(first_by_batch.values())


def build_applied_batches(
    spark: SparkSession, deliveries: Sequence[Delivery]
) -> DataFrame:
    """Build a DataFrame of applied deliveries with a 1-based ``batch_no``."""
    return control_table(
        spark,
        [
            (batch_no, *delivery)
            for batch_no, delivery in enumerate(
                select_applied_deliveries(deliveries), start=1
            )
        ],
        "batch_no int, delivery_id long, batch_id string, arrived_at timestamp",
    )


def applied_only(rows: DataFrame, deliveries: Sequence[Delivery]) -> DataFrame:
    """Filter out rows from replayed, unsafe and unregistered deliveries."""
    applied_df = build_applied_batches(rows.sparkSession, deliveries)
    return rows.join(applied_df, "delivery_id", "left_semi").select(*rows.columns)


def select_applied_rows(rows: DataFrame, deliveries: Sequence[Delivery]) -> DataFrame:
    """Return rows from applied deliveries, adding ``batch_no``, ``batch_id`` and ``arrived_at``."""
    applied_df = build_applied_batches(rows.sparkSession, deliveries)
    return rows.join(applied_df, "delivery_id").drop("delivery_id")


def get_delivery_rows(rows: DataFrame, delivery: Delivery) -> DataFrame:
    """Return the rows of a single delivery, dropping ``delivery_id``."""
    return rows.filter(F.col("delivery_id") == delivery.delivery_id).drop("delivery_id")
