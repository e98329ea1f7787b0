"""Maintain the latest version of each transaction as redeliveries and corrections arrive."""

import logging
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators.versions import to_versions, latest_versions, filter_missing_id
from tillbook.sinks.keyed_table import KeyedTable

log = logging.getLogger(__name__)


def transaction_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table at `path` that stores the latest version of each transaction."""
    return KeyedTable(spark, path, "transaction_id", latest_versions)


def upsert_transactions(
    table: KeyedTable, delivery_id: str, delivery: DataFrame, unidentified_path: str
) -> bool:
    """Upsert a delivery by transaction id; `deliveries` counts how often each id was received.

    Rows without an id cannot be matched and are quarantined per delivery in `unidentified_path`.
    Returns False without making changes if `delivery_id` has already been upserted.
    """
    if delivery_id in table.deliveries():
        log.info("Delivery %s is already upserted", delivery_id)
        return False

    quarantine_path = f"{unidentified_path}/delivery={quote(delivery_id, safe='')}"
    filter_missing_id(delivery).write.mode("overwrite").parquet(quarantine_path)
    table.add(to_versions(delivery), delivery_id)
    return True
