"""Export the tracking history partitioned by tenant, so each tenant gets only its own events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, count_distinct, lit, sha2, when

from orderloom.operators.history import filter_by_tenant
from orderloom.sources.published import PublishedTable
from orderloom.sources.schemas import HISTORY_ROW, STRING, record


class TenantExport:
    """A Parquet export with one stable ``tenant=...`` partition per tenant.

    Each export overwrites the previous one.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = PublishedTable(
            spark, path, record(HISTORY_ROW, tenant=STRING), "tenant"
        )

    def write(self, history: DataFrame) -> None:
        """Export ``history``. Large tenants are split across tasks; small tenants share a task."""
        self._table.replace(
            history.withColumn("tenant", _tenant_folder_name(col("company_id")))
        )

    def read(self, company_id: str) -> DataFrame:
        """Return one tenant's events, scanning only its partition."""
        tenant_partition = self._table.read().filter(
            col("tenant") == _tenant_folder_name(lit(company_id))
        )
        return filter_by_tenant(tenant_partition, company_id).drop("tenant")

    def manifest(self, tenants: DataFrame) -> DataFrame:
        """Read the export back and return each tenant's event count, order count and time range."""
        company_names = tenants.groupBy(col("company_uuid").alias("company_id")).agg(
            F.min("company_name").alias("company_name")
        )
        return (
            self._table.read()
            .groupBy("company_id")
            .agg(
                count("*").alias("events"),
                count_distinct("order_id").alias("orders"),
                F.min("event_timestamp").alias("first_event_at"),
                F.max("event_timestamp").alias("last_event_at"),
            )
            .join(company_names, "company_id", "left")
            .select(
                "company_id",
                "company_name",
                "events",
                "orders",
                "first_event_at",
                "last_event_at",
            )
        )


def _tenant_folder_name(company_id: Column) -> Column:
    """Return the id as a folder name, hashed if it could be invalid or collide on a file system."""
    is_safe = company_id.rlike(r"\A[0-9a-z-]{1,64}\z")
    return when(is_safe, company_id).otherwise(
        concat(lit("sha_"), sha2(company_id, 256))
    )
