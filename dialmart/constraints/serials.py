"""Generate serial ids for rows staged without a primary key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialmart.operators.ordered import with_running_aggregates
from dialmart.scratch import checkpoint


def with_serial_ids(
    digest_df: DataFrame, stored_df: DataFrame | None = None
) -> DataFrame:
    """Fill the omitted keys of a digest with consecutive ids, in `stage_id` order.

    Each table's sequence continues after its maximum staged or stored key, or starts from 1 if no
    key is positive. The ids are deterministic regardless of partitioning.
    """
    combined_df = digest_df if stored_df is None else digest_df.unionByName(stored_df)
    max_ids_df = combined_df.groupBy("table_name").agg(
        F.greatest(F.max("key"), F.lit(0)).alias("last_id")
    )
    numbered_df = with_running_aggregates(
        digest_df.filter("key_omitted"),
        ["table_name"],
        ["stage_id"],
        sums={"earlier": F.lit(1)},
    )
    # Safe to broadcast: `max_ids_df` has one row per declared table.
    filled_df = numbered_df.join(F.broadcast(max_ids_df), "table_name").withColumn(
        "key", F.col("last_id") + F.col("earlier") + 1
    )
    return digest_df.filter("NOT key_omitted").unionByName(
        checkpoint(filled_df.select(*digest_df.columns))
    )
