"""Grouping supplier records that are the same business.

Two vendors are linked when their names match (outer spaces removed, case
ignored), their e-mails match (same), or their phones are equal. Entities
are the connected groups under these links, taken transitively.

The job never forms vendor pairs. Each vendor is joined to its match keys (at
most three), every key links its vendors to the smallest of them, and the
connected components of those links are the entities.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.functions.components import connected_components


def vendor_keys(vendor: DataFrame) -> DataFrame:
    """(Vendor_ID, key) edges: normalised name, normalised e-mail, phone."""
    v = vendor.select(F.col("ID").alias("Vendor_ID"), "Name", "Email", "Phone").where(F.col("Vendor_ID").isNotNull())
    keys = F.array_compact(
        F.array(
            F.when(F.col("Name").isNotNull(), F.concat(F.lit("n:"), F.lower(F.trim("Name")))),
            F.when(F.col("Email").isNotNull(), F.concat(F.lit("e:"), F.lower(F.trim("Email")))),
            F.when(F.col("Phone").isNotNull(), F.concat(F.lit("p:"), F.col("Phone"))),
        )
    )
    return v.select("Vendor_ID", F.explode(keys).alias("k")).distinct()


def connected_vendors(keys: DataFrame, vendors: DataFrame) -> DataFrame:
    """Smallest vendor ID of each vendor's group. ``keys`` has (Vendor_ID, k);
    ``vendors`` has every Vendor_ID (those without keys form groups of one)."""
    first = keys.groupBy("k").agg(F.min("Vendor_ID").alias("first"))
    groups = connected_components(keys.join(first, "k"), "Vendor_ID", "first")
    return vendors.select("Vendor_ID").distinct().join(groups, F.col("Vendor_ID") == F.col("id"), "left").select(
        "Vendor_ID", F.coalesce("component", "Vendor_ID").alias("label")
    )


def vendor_entity_resolution(vendor: DataFrame) -> DataFrame:
    """One row per vendor: the smallest vendor ID of its group and the group's size."""
    labels = connected_vendors(vendor_keys(vendor), vendor.select(F.col("ID").alias("Vendor_ID")).where(
        F.col("Vendor_ID").isNotNull()))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).cast("bigint").alias("Group_Size"))
    return labels.join(sizes, "label").select(
        "Vendor_ID", F.col("label").cast("bigint").alias("Entity_ID"), "Group_Size"
    )
