"""Guest identity resolution: records linked through a shared email or phone.

Connected components of the bipartite graph guest -- contact key (see
:mod:`stayledger.operators.components`); a group's id is its smallest
guest id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayledger.functions.expressions import coalesce_zero
from stayledger.operators.components import component_labels
from stayledger.operators.reports import counted_revenue
from stayledger.sources.tables import Tables


def contact_edges(guest: DataFrame) -> DataFrame:
    """(guest_id, contact) pairs: normalised email and phone number."""
    email = F.lower(F.regexp_replace(F.col("email"), r"(?U)^\s+|\s+$", ""))
    keys = F.array(
        F.when(F.col("email").isNotNull(), F.concat(F.lit("e:"), email)),
        F.when(F.col("phone").isNotNull(), F.concat(F.lit("p:"), F.col("phone").cast("string"))),
    )
    return (guest.select("guest_id", F.explode(keys).alias("contact"))
            .where(F.col("contact").isNotNull())
            .distinct())


def guest_identity_clusters(t: Tables) -> DataFrame:
    """Guests in a group of two or more, with the group's smallest id and size."""
    labels = component_labels(contact_edges(t.guest), "guest_id", "contact")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (labels.join(sizes, "label").where(F.col("cluster_size") >= 2)
            .select("guest_id", F.col("label").alias("cluster_id"), "cluster_size"))


def guest_clusters(t: Tables) -> DataFrame:
    """(guest_id, cluster_id) for every guest; a guest who shares no contact
    with another is a cluster of one."""
    labels = component_labels(contact_edges(t.guest), "guest_id", "contact")
    return (t.guest.select("guest_id").join(labels, "guest_id", "left")
            .select("guest_id", F.coalesce("label", "guest_id").alias("cluster_id")))


def guest_lifetime_value(t: Tables) -> DataFrame:
    """Stays, revenue and tenure per identity cluster, so that a person with
    several guest records is counted once.

    Stays and revenue are summed per guest id first (a guest holding a third
    of all stays is combined map-side), then the per-guest rows, one per
    guest, are joined to the cluster labels and summed again. Revenue counts
    closed stays whose bill has no NULL part, as the revenue reports do.
    """
    stays = (t.booking.where(F.col("guest_id").isNotNull())
             .groupBy("guest_id")
             .agg(F.count(F.lit(1)).alias("stays"),
                  F.count(F.when(F.col("check_out").isNull(), 1)).alias("open_stays"),
                  F.min("check_in").alias("first_check_in"),
                  F.max("check_in").alias("last_check_in")))
    revenue = (counted_revenue(t).groupBy("guest_id")
               .agg(F.count(F.lit(1)).alias("billed_stays"), F.sum("total_charges").alias("revenue")))
    per_guest = (guest_clusters(t).join(stays, "guest_id", "left").join(revenue, "guest_id", "left"))
    return (per_guest.groupBy("cluster_id")
            .agg(F.count(F.lit(1)).alias("guest_records"),
                 F.coalesce(F.sum("stays"), F.lit(0)).cast("bigint").alias("stays"),
                 F.coalesce(F.sum("open_stays"), F.lit(0)).cast("bigint").alias("open_stays"),
                 F.coalesce(F.sum("billed_stays"), F.lit(0)).cast("bigint").alias("billed_stays"),
                 coalesce_zero(F.sum("revenue")).alias("revenue"),
                 F.min("first_check_in").alias("first_check_in"),
                 F.max("last_check_in").alias("last_check_in")))


def merge_guests(guest: DataFrame, clusters: DataFrame) -> DataFrame:
    """The guest table with one record for each cluster, and ``merged_records``.

    The record with the smallest id stays. Where it has no value, it takes
    that of the next record that has one; an empty text is a value.
    """
    others = [c for c in guest.columns if c != "guest_id"]
    first = [F.min_by(c, F.when(F.col(c).isNotNull(), F.col("guest_id"))).alias(c) for c in others]
    return (guest.join(clusters, "guest_id").groupBy(F.col("cluster_id").alias("guest_id"))
            .agg(*first, F.count(F.lit(1)).alias("merged_records")))


def repoint_stays(booking: DataFrame, clusters: DataFrame) -> DataFrame:
    """Bookings of merged guests under the record that stays; bookings without
    a known guest keep what they name."""
    moved = clusters.where("guest_id <> cluster_id")
    return (booking.join(moved, "guest_id", "left")
            .withColumn("guest_id", F.coalesce("cluster_id", "guest_id")).select(booking.columns))
