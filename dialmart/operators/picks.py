"""Select the latest row or the top N rows of each group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str] = ()
) -> DataFrame:
    """Per key, the whole row that is greatest by `order`, then by its other columns.

    An aggregate rather than a window: each task sends on one candidate per key.
    """
    other_cols = [name for name in df.columns if name not in (*keys, *order_cols)]
    latest = df.groupBy(*keys).agg(
        F.max(F.struct(*order_cols, *other_cols)).alias("_row")
    )
    return latest.select(*keys, "_row.*").select(*df.columns)


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `limit` rows of each group, numbered from 1 in `rank_col`.

    Spark applies the limit within each task before the shuffle, for limits up to
    `spark.sql.optimizer.windowGroupLimitThreshold`.
    """
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_cols))
    )
    return ranked.filter(F.col(rank_col) <= limit)
