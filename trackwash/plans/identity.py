"""Identity clusters: users linked through shared client devices.

The graph has a node per uid and per client id, with an edge for every
(uid, clt) pair seen in a decoded message.  A cluster is a connected component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackwash.operators.components import connected_components
from trackwash.operators.filters import require_client_id
from trackwash.plans.common import Inputs


def connected_users(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Labels of users and devices: the smallest uid (text order) of each component.

    ``edges`` has distinct ``uid, clt`` pairs.  Returns ``(user_labels,
    device_labels)`` with columns ``uid, label`` and ``clt, label``.
    """
    # The first character tells users from devices and lets a user's id be the least.
    nodes = edges.select(F.concat(F.lit("0"), "uid").alias("a"), F.concat(F.lit("1"), "clt").alias("b"))
    labels = connected_components(nodes).select("node", F.substr("label", F.lit(2)).alias("label"))

    def of(kind: str, name: str) -> DataFrame:
        return labels.where(F.col("node").startswith(kind)).select(F.substr("node", F.lit(2)).alias(name), "label")

    return of("0", "uid"), of("1", "clt")


def identity_clusters(edges: DataFrame) -> DataFrame:
    """uid, cluster_id, users and devices of the uid's component."""
    users, devices = connected_users(edges)
    n_users = users.groupBy("label").agg(F.count(F.lit(1)).alias("users"))
    n_devices = devices.groupBy("label").agg(F.count(F.lit(1)).alias("devices"))
    return (
        users.join(n_users, "label")
        .join(n_devices, "label")
        .select("uid", F.col("label").alias("cluster_id"), "users", "devices")
    )


def device_identity_clusters_job(spark: SparkSession, folder: str) -> DataFrame:
    rows = require_client_id(Inputs(spark, folder).app_accepted().select("uid", "clt"))
    edges = rows.where(F.col("uid").isNotNull()).distinct()
    return identity_clusters(edges)
