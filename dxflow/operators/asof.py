"""Values of a keyed feed as they were known at the moment of each request."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def known_then(
    requests: DataFrame,
    feed: DataFrame,
    values: Sequence[str],
    key: str,
    asked: str,
    received: str,
    updated: str,
) -> DataFrame:
    """Add the ``values`` that the feed had for each request's ``key`` when it was
    ``asked``; columns of the same name are replaced.

    Of the rows ``received`` by then, that with the greatest ``updated`` counts, then
    the greatest ``received``, then the smallest values, nulls first. Requests without
    such a row, or without a key, get nulls.

    Both sides are sorted together once per key, and the row that counts is carried
    forward, so a request never meets all rows of its key.
    """
    request = F.struct(*[F.col(f"`{c}`") for c in requests.columns])
    # The smallest of these wins.
    row = F.struct(
        (-F.unix_micros(updated)).alias("updated"), (-F.unix_micros(received)).alias("received"), F.struct(*values).alias("values")
    )
    events = requests.select(F.col(key).alias("key"), F.col(asked).alias("moment"), request.alias("request")).unionByName(
        feed.where(F.col(key).isNotNull()).select(F.col(key).alias("key"), F.col(received).alias("moment"), row.alias("row")),
        allowMissingColumns=True,
    )
    # What is received at the moment of a request is known to it.
    order = Window.partitionBy("key").orderBy("moment", F.col("request").isNotNull())
    carried = events.withColumn("row", F.min("row").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    kept = [F.col(f"request.`{c}`") for c in requests.columns if c not in values]
    return carried.where(F.col("request").isNotNull()).select(*kept, *[F.col(f"row.values.{c}") for c in values])
