"""Maintain the accounts table from partial, late-arriving and duplicate updates.

Every field is stored with the timestamp and ID of the update that set it. Merging keeps the latest
version of each field, so it is idempotent and independent of batch order. A batch writes one row
per changed rider and does not read the stored table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tallyframe.columns import alias_columns, record
from tallyframe.functions.missing import known
from tallyframe.jobs.publishing import open_store
from tallyframe.operators.inspection import value_ranges
from tallyframe.sources.store import Store
from tallyframe.sources.tables import read_validated_table

FIELDS = ("home_city", "tariff", "balance")


def riders_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None, batches: int = 3
) -> DataFrame:
    """Upsert pending rider updates into the accounts table in batches.

    The table is created from `riders` on the first run. Each batch is one commit, which records
    its last `update_id`, so an interrupted run resumes from the first uncommitted batch.
    """
    store = open_store(spark, output)
    if not store.latest().tables:
        create_accounts(
            read_validated_table(spark, data_dir, "riders", "rider_id", *FIELDS), store
        )
    updates = read_validated_table(spark, data_dir, "rider_updates")
    if id_range := value_ranges(
        _filter_pending_updates(updates, store), "update_id"
    ).get("update_id"):
        first, last = id_range
        for end_id in sorted(
            {first + (last - first) * k // batches for k in range(1, batches + 1)}
        ):
            batch = _filter_pending_updates(updates, store).filter(
                col("update_id") <= end_id
            )
            apply_updates(batch, store, end_id)
    return read_accounts(store)


def create_accounts(riders: DataFrame, store: Store) -> None:
    """Write the initial snapshot of the accounts table, before any updates."""
    null_version = {
        "changed_at": lit(None).cast("timestamp_ntz"),
        "update_id": lit(None).cast("long"),
    }
    with store.commit() as txn:
        txn.replace(
            "accounts",
            _to_versioned_fields(riders.withColumns(null_version), listed=True),
        )


def apply_updates(updates: DataFrame, store: Store, last_update_id: int) -> None:
    """Atomically upsert one batch, updating existing riders and inserting new ones."""
    watermark = max(
        last_update_id, store.latest().progress.get("applied_up_to", last_update_id)
    )
    with store.commit(applied_up_to=watermark) as txn:
        txn.upsert(
            "accounts",
            _to_versioned_fields(updates, listed=False),
            _merge_latest_versions,
        )


def read_accounts(store: Store) -> DataFrame:
    """Return the current accounts, each with its `outcome`: `kept`, `updated` or `inserted`."""
    outcome = (
        when(~col("listed"), "inserted")
        .when(col("last_changed_at").isNotNull(), "updated")
        .otherwise("kept")
    )
    values = {name: col(name)["value"] for name in FIELDS}
    return _merge_latest_versions(store.read("accounts")).select(
        "rider_id", *alias_columns(values), "last_changed_at", outcome.alias("outcome")
    )


RIDERS_UPSERT_SQL = """
WITH latest AS (
    SELECT rider_id, max(changed_at) AS last_changed_at,
           last(home_city ORDER BY changed_at, update_id) FILTER (home_city IS NOT NULL)
               AS home_city,
           last(tariff ORDER BY changed_at, update_id) FILTER (tariff IS NOT NULL) AS tariff,
           last(balance ORDER BY changed_at, update_id) FILTER (NOT isnan(balance)) AS balance
    FROM rider_updates GROUP BY rider_id
)
SELECT rider_id, coalesce(u.home_city, r.home_city) AS home_city,
       coalesce(u.tariff, r.tariff) AS tariff,
       coalesce(u.balance, if(isnan(r.balance), NULL, r.balance)) AS balance, last_changed_at,
       CASE WHEN r.rider_id IS NULL THEN 'inserted' WHEN u.rider_id IS NULL THEN 'kept'
            ELSE 'updated' END AS outcome
FROM riders r FULL JOIN latest u USING (rider_id)
"""


def _filter_pending_updates(updates: DataFrame, store: Store) -> DataFrame:
    watermark = store.latest().progress.get("applied_up_to")
    return (
        updates if watermark is None else updates.filter(col("update_id") > watermark)
    )


def _merge_latest_versions(versions: DataFrame) -> DataFrame:
    aggregates = {name: F.max(name) for name in (*FIELDS, "last_changed_at", "listed")}
    return versions.groupBy("rider_id").agg(*alias_columns(aggregates))


def _to_versioned_fields(df: DataFrame, listed: bool) -> DataFrame:
    def build_versioned_field(name: str) -> Column:
        value = known(df, name)
        return when(
            value.isNotNull(), record(at="changed_at", id="update_id", value=value)
        )

    return df.select(
        "rider_id",
        *(build_versioned_field(name).alias(name) for name in FIELDS),
        col("changed_at").alias("last_changed_at"),
        lit(listed).alias("listed"),
    )
