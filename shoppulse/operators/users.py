"""The user dimension: the latest version of every user."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoppulse import schemas
from shoppulse.session import pin

DIMENSION_COLUMNS = ["id", *[c for c in schemas.USER_FIELDS if c != "id"], "arrived_at"]


def usable_user(users: DataFrame):
    return F.col("id").isNotNull() & (F.col("id") != "")


def user_rejects(users: DataFrame) -> DataFrame:
    return users.where(~usable_user(users)).withColumn("reason", F.lit("no_id"))


def latest_users(users: DataFrame, as_of=None) -> DataFrame:
    """Per user id, the version with the greatest (arrived_at, partition, offset).

    Deletes are not modelled: a version is never removed. With ``as_of`` only
    versions that arrived at or before that instant count. The ``max`` over a
    struct led by the ordering columns is partially aggregated map-side, so a
    user with many versions does not pile up in one task.
    """
    rows = users.where(usable_user(users))
    if as_of is not None:
        rows = rows.where(F.col("arrived_at") <= F.lit(as_of).cast("timestamp"))
    rest = [c for c in schemas.USER_FIELDS if c != "id"]
    latest = F.max(F.struct("arrived_at", "topic_partition", "topic_offset", *rest)).alias("u")
    return (rows.groupBy("id").agg(latest)
            .select("id", *[F.col("u")[c].alias(c) for c in rest], F.col("u")["arrived_at"].alias("arrived_at")))


def users_as_of(versions: DataFrame, probes: DataFrame, how: str = "inner") -> DataFrame:
    """Each probe (a row with ``user_id`` and ``as_of``) with the user version current at that instant.

    A version holds from its arrival, ``since``, until the next one of the same user arrives; of
    versions that arrive at once, the greatest (partition, offset) holds. So a probe meets one
    version at most, and nothing has to be grouped after the join. With ``how="left"``, probes
    without a version stay, their ``since`` being null.
    """
    values = ["gender", "user_level", "birthday"]
    in_order = Window.partitionBy("id").orderBy("arrived_at", "topic_partition", "topic_offset", *values)
    # Pinned: a join can split a user with very many probes only if its inputs come straight from a shuffle.
    spans = pin(versions.where(usable_user(versions) & F.col("arrived_at").isNotNull())
                .select(F.col("id").alias("_id"), F.col("arrived_at").alias("since"),
                        F.lead("arrived_at").over(in_order).alias("_until"), *values))
    current = ((F.col("user_id") == F.col("_id")) & (F.col("since") <= F.col("as_of"))
               & (F.col("_until").isNull() | (F.col("as_of") < F.col("_until"))))
    return probes.join(spans, current, how).drop("_id", "_until")
