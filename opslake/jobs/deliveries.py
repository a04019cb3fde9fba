"""Delivers blob events to their subscriptions in batches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, explode, lit, octet_length

from opslake.execution import checkpoint
from opslake.operators.deliveries import DeliveryLimits, pack_deliveries
from opslake.operators.joins import join_lookup
from opslake.operators.routing import match_subscriptions
from opslake.sinks.tables import Table


def deliver_events(
    events_df: DataFrame,
    rules_df: DataFrame,
    outbox: Table,
    limits: DeliveryLimits = DeliveryLimits(),
) -> DataFrame:
    """Append one record per delivery to ``outbox`` and return the new records.

    Events already delivered to a subscription are skipped; numbering resumes from its last delivery.
    """
    event_bytes = octet_length(concat_ws("", "subject", "event_data")).cast("long")
    pending_df = match_subscriptions(events_df, rules_df, "received_at", "event_data")
    pending_df = pending_df.withColumn("event_bytes", event_bytes)
    if not outbox.exists():
        return outbox.append(pack_deliveries(checkpoint(pending_df), limits))
    outbox_df = outbox.read()
    delivered_df = outbox_df.select(
        "rule_name", explode("events.event_id").alias("event_id")
    )
    batches_df = pack_deliveries(
        checkpoint(pending_df.join(delivered_df, delivered_df.columns, "left_anti")),
        limits,
    )
    last_delivery_df = outbox_df.groupBy("rule_name").agg(
        F.max("delivery_no").alias("last")
    )
    delivery_no = col("delivery_no") + coalesce("last", lit(0))
    numbered_df = join_lookup(
        batches_df, last_delivery_df, ["rule_name"], "left"
    ).withColumn("delivery_no", delivery_no)
    return outbox.append(numbered_df.drop("last"))
