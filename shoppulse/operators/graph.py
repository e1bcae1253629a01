"""Device-user clusters: connected components of the shared-use graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoppulse import schemas
from shoppulse.functions.json import decoded, json_int, object_keys, parsed_once
from shoppulse.session import pin


def device_user_links(logs: DataFrame) -> DataFrame:
    """Distinct (mid, uid) named together in the ``common`` block of any log."""
    common = decoded("body", schemas.COMMON_BODY)["common"]
    links = parsed_once(logs.where(object_keys("body").isNotNull())
                        .select(common["mid"].alias("mid"), json_int(common["uid"]).alias("uid")))
    return links.where(F.col("mid").isNotNull() & (F.col("mid") != "") & F.col("uid").isNotNull()).distinct()


def device_clusters(links: DataFrame) -> DataFrame:
    """Label every device with the smallest device id of its connected component.

    Each round moves labels device -> user -> device (a user takes the smallest
    label of its devices, a device the smallest label of its users), then
    shortcuts them: a device also takes its label's own label, which lies in the
    same component. Propagation alone needs as many rounds as the graph is
    wide; the shortcut halves chains every round. Rounds stop when no label
    changes. All steps are joins plus partially aggregated ``min``; a device
    shared by many users, or a label shared by a large component, is a skewed
    key that the adaptive skew-join handling splits. Each round's labels are
    checkpointed to the shared folder so lineage stays short. ``links`` are read in
    every round and should be stored.
    """
    edges = links.select("mid", "uid")
    labels = edges.select("mid").distinct().withColumn("label", F.col("mid")).checkpoint(eager=True)
    while True:
        by_user = edges.join(labels, "mid").groupBy("uid").agg(F.min("label").alias("label"))
        spread = edges.join(by_user, "uid").groupBy("mid").agg(F.min("label").alias("label"))
        hop = spread.select(F.col("mid").alias("via"), F.col("label").alias("via_label"))
        shortcut = (spread.join(hop, spread["label"] == hop["via"], "left")
                    .select("mid", F.least("label", F.coalesce("via_label", "label")).alias("label")))
        relabeled = shortcut.checkpoint(eager=True)
        changed = (relabeled.join(labels.withColumnRenamed("label", "old"), "mid")
                   .where(F.col("label") != F.col("old")).limit(1).count())
        labels = relabeled
        if changed == 0:
            break
    return labels


def device_user_clusters(links: DataFrame) -> DataFrame:
    """Per device: its cluster (smallest device id) and the cluster's device and user counts."""
    links = pin(links)
    labels = device_clusters(links)
    users = (links.join(labels, "mid").select("uid", "label").distinct()
             .groupBy("label").agg(F.count(F.lit(1)).alias("cluster_users")))
    devices = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_devices"))
    # The two counts are joined first: one row per cluster meets the many devices of a large one.
    return (labels.join(devices.join(users, "label"), "label")
            .select("mid", F.col("label").alias("cluster"), "cluster_devices", "cluster_users"))
