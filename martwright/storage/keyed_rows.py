"""Hash-clustered storage for looking up a small set of keys without a full table scan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from martwright.storage.table import StoredTable

_NUM_HASH_BUCKETS = 1 << 20
# Beyond this many buckets, an IN filter matches most row groups of any table and saves nothing.
_MAX_FILTER_BUCKETS = 50_000


class HashClusteredTable:
    """A table sorted by the hash of `key` into small row groups to enable data skipping."""

    def __init__(
        self, spark: SparkSession, path: str, key: str, row_group_bytes: int = 4 << 20
    ) -> None:
        self._table = StoredTable(
            spark, path, sorted_by="_slot", row_group_bytes=row_group_bytes
        )
        self._slot = pmod(F.hash(key), lit(_NUM_HASH_BUCKETS))

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self._table.exists()

    def append(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Append `df`. The write is idempotent when a streaming `batch_id` is given."""
        self._table.append(df.withColumn("_slot", self._slot), batch_id)

    def near(self, keys_df: DataFrame) -> DataFrame:
        """Return a superset of the rows matching `keys_df`, pruned by hash bucket where useful."""
        buckets = (
            keys_df.select(self._slot)
            .distinct()
            .limit(_MAX_FILTER_BUCKETS + 1)
            .collect()
        )
        df = self._table.read()
        if len(buckets) <= _MAX_FILTER_BUCKETS:
            df = df.filter(
                f"_slot IN ({', '.join(str(bucket) for (bucket,) in buckets) or 'NULL'})"
            )
        return df.drop("_slot")
