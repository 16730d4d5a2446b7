"""Streaming order feed that incrementally keeps each order document up to date."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    raise_error,
    struct,
    to_json,
    when,
    xxhash64,
)

from orderloom.operators import order_documents, order_lines
from orderloom.operators.joins import build_key_filter, anti_join
from orderloom.operators.versions import SNAPSHOT_PRECEDENCE, WALM_PRECEDENCE
from orderloom.session import checkpointed
from orderloom.sources.feed_log import FeedLog
from orderloom.sources.inputs import Inputs
from orderloom.sources.outboxes import get_order_outbox
from orderloom.sources.receivers import Sender
from orderloom.sources.schemas import (
    LONG,
    ORDER_DOCUMENT,
    SNAPSHOT,
    STRING,
    TIMESTAMP,
    WALM_ORDER,
    record,
)
from orderloom.sources.tables import KeyedTable, Table
from orderloom.streaming.runner import FeedStream
from orderloom.streaming.state import LatestVersionTracker

_SOURCE_KEY = ["log", "source_id"]
# A source is the latest version of an order in either log. ``order_id`` identifies its document.
_SOURCE_SCHEMA = record(
    log=STRING,
    source_id=STRING,
    order_id=STRING,
    version_at=TIMESTAMP,
    snapshot=record(**{name: SNAPSHOT[name].dataType for name in SNAPSHOT_PRECEDENCE}),
    walm=record(**{name: WALM_ORDER[name].dataType for name in WALM_PRECEDENCE}),
    digest=LONG,
    week=LONG,
)
_ASSEMBLED_DOCUMENT_SCHEMA = record(
    ORDER_DOCUMENT,
    marketplace=STRING,
    company_id=STRING,
    reason=STRING,
    line_count=LONG,
)


class OrderFeedStream(FeedStream):
    """Streams both order logs, tolerating out-of-order data, and emits each changed document.

    A document can span several source orders, such as a pack, and an order can move from one
    document to another. Each micro-batch therefore rebuilds both the current and the previous
    documents of its changed orders, from all their current sources. Changes are detected by
    comparing digests, so stored documents aren't read. Options are the same as for the batch job.
    """

    def __init__(
        self,
        inputs: Inputs,
        folder: str,
        *,
        walm_tenant: str | None,
        marketplaces: Sequence[str] | None = None,
        adapters: Mapping[str, order_lines.LineAdapter] | None = None,
        sender: Sender | None = None,
        log: FeedLog | None = None,
    ):
        super().__init__(inputs, folder, "orders", sender, log)
        spark = inputs.spark
        self.outbox = get_order_outbox(spark, folder)
        self.rejected_orders = Table(spark, f"{folder}/rejected_orders")
        self.unreadable_items = Table(spark, f"{folder}/unreadable_items")
        self._sources = KeyedTable(
            spark,
            f"{folder}/sources",
            _SOURCE_SCHEMA,
            _SOURCE_KEY,
            partition_by=["week"],
        )
        self._versions = LatestVersionTracker(
            self._sources, ["version_at", "snapshot", "walm"]
        )
        self._orders = KeyedTable(
            spark,
            f"{folder}/orders",
            record(_ASSEMBLED_DOCUMENT_SCHEMA, digest=LONG),
            ["order_id"],
        )
        self._walm_tenant = walm_tenant
        self._adapters = dict(adapters or {})
        self._chosen = order_lines.select_order_marketplaces(marketplaces, adapters)
        if adapters:
            # Fail fast on an invalid adapter, rather than in the middle of a micro-batch.
            self._items(
                spark.createDataFrame([], _SOURCE_SCHEMA), self._chosen, _SOURCE_KEY
            )

    def read(self) -> DataFrame:
        """Return the current document of every order."""
        return order_documents.documents(self._orders.read())

    def _changes(self) -> DataFrame:
        versions = self._inputs.stream("orders_enriched").select(
            lit("snapshots").alias("log"),
            col("marketplace_order_id").alias("source_id"),
            col("processed_at").alias("version_at"),
            struct(*SNAPSHOT_PRECEDENCE).alias("snapshot"),
            lit(None).cast(_SOURCE_SCHEMA["walm"].dataType).alias("walm"),
        )
        if "walm" in self._chosen:
            walm_versions = self._inputs.stream("walm_raw_orders").select(
                lit("walm").alias("log"),
                col("purchaseOrderId").alias("source_id"),
                col("created_at").alias("version_at"),
                struct(*WALM_PRECEDENCE).alias("walm"),
            )
            versions = versions.unionByName(walm_versions, allowMissingColumns=True)
        return self._versions.follow(versions)

    def _fill_outbox(self, batch_df: DataFrame, label: str) -> DataFrame:
        newer_versions = self._versions.newer(self._versions.reduce(batch_df), label)
        changed_sources = self._sources.append(
            self._with_order_ids(newer_versions), label
        )
        previous_sources = self._sources.read_among(changed_sources, without=label)
        affected_ids = checkpointed(
            changed_sources.union(previous_sources)
            .select("order_id")
            .dropna()
            .distinct()
        )

        sources = changed_sources.withColumn("is_new", lit(True)).union(
            self._unchanged_sources(affected_ids, changed_sources, label).withColumn(
                "is_new", lit(False)
            )
        )
        items = checkpointed(self._items(sources, self._chosen, ["is_new"]))
        self.unreadable_items.append(
            order_lines.unreadable_items(items.filter("is_new")), label
        )
        lines = order_lines.order_lines(items)
        rebuilt_orders = order_documents.assemble_orders(
            lines, marketplace_order=self._chosen
        )
        digest = xxhash64(to_json(struct(_ASSEMBLED_DOCUMENT_SCHEMA.names)))
        return self._publish(
            checkpointed(rebuilt_orders.withColumn("digest", digest)),
            affected_ids,
            label,
        )

    def _publish(
        self, rebuilt_orders: DataFrame, affected_ids: DataFrame, label: str
    ) -> DataFrame:
        """Upsert the rebuilt orders whose digest changed, and publish only those to the outbox."""
        version_key = ["order_id", "digest"]
        stored_digests = checkpointed(
            self._orders.read_among(affected_ids, without=label).select(version_key)
        )
        changed_orders = self._orders.append(
            anti_join(
                rebuilt_orders.filter("order_id IS NOT NULL"),
                stored_digests,
                version_key,
            ),
            label,
            removed=anti_join(stored_digests, rebuilt_orders, ["order_id"]),
        )
        # Lines with a null order id aren't stored as orders, so each micro-batch reports its own.
        orders_to_report = changed_orders.unionByName(
            rebuilt_orders.filter("order_id IS NULL")
        )
        self.rejected_orders.append(
            order_documents.rejected_orders(orders_to_report), label
        )
        payloads = order_documents.to_payloads(
            order_documents.documents(changed_orders)
        )
        return self.outbox.append(payloads, label)

    def _unchanged_sources(
        self, affected_ids: DataFrame, changed_sources: DataFrame, label: str
    ) -> DataFrame:
        """Return the unchanged sources of the affected documents. Their keys are looked up first,
        so that payloads are read only from the week partitions that contain them.
        """
        affected_sources = self._sources.read_among(
            affected_ids, ["order_id"], without=label
        )
        keys_df = checkpointed(
            anti_join(affected_sources, changed_sources, _SOURCE_KEY).select(
                *_SOURCE_KEY, "week"
            )
        )
        return self._sources.read_partitions_of(
            keys_df, build_key_filter(keys_df, _SOURCE_KEY), without=label
        )

    def _with_order_ids(self, versions: DataFrame) -> DataFrame:
        order_id = coalesce(
            "walm.customerOrderId", order_lines.get_snapshot_feed_order_id()
        )
        if adapter_marketplaces := [
            name for name in self._adapters if name in self._chosen
        ]:
            min_id = F.min("order_id")
            max_id = F.max("order_id")
            mismatch_error = raise_error(
                "An adapter gave one snapshot's lines different order ids"
            )
            grouped_lines = self._items(
                versions, adapter_marketplaces, _SOURCE_KEY
            ).groupBy(_SOURCE_KEY)
            ids_df = grouped_lines.agg(
                when(min_id != max_id, mismatch_error)
                .otherwise(min_id)
                .alias("adapted_id")
            )
            join_key = struct(_SOURCE_KEY).alias("source")
            ids_df = ids_df.select(join_key, "adapted_id")
            versions = versions.select("*", join_key).join(ids_df, "source", "left")
            order_id = coalesce("adapted_id", order_id)
        flattened_df = versions.select(
            "*", "snapshot.marketplace", "snapshot.custom_fields"
        )
        flattened_df = flattened_df.withColumn("marketplace_order_id", col("source_id"))
        return flattened_df.withColumn("order_id", order_id)

    def _items(
        self, sources: DataFrame, marketplaces: Sequence[str], keep_cols: Sequence[str]
    ) -> DataFrame:
        snapshots = sources.filter("log = 'snapshots'").selectExpr(
            *keep_cols, "source_id AS marketplace_order_id", "snapshot.*"
        )
        walm_orders = sources.filter("log = 'walm'").selectExpr(
            *keep_cols, "source_id AS purchaseOrderId", "walm.*"
        )
        options = {"walm_tenant": self._walm_tenant, "adapters": self._adapters}
        return order_lines.extract_items(
            snapshots, walm_orders, marketplaces, keep=keep_cols, **options
        )
