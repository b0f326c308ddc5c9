"""Flatten a parent-link hierarchy (such as product categories) into root, depth and name path.

Every node walks up its parent links in rounds of one join each.  A walk stops
at a node without a parent (``root_reached``), at a parent that does not
exist (``broken``) or on revisiting a node (``cycle``).  The nodes are computed once,
finished rows of each round are written to a work folder and the remaining walk is
checkpointed, so a round reads neither the nodes' source nor earlier rounds again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary import workspace

PATH_SEPARATOR = " > "


def flatten_paths(spark: SparkSession, nodes: DataFrame) -> DataFrame:
    """``nodes`` has ``id_text, parent_text, name``; returns ``id_text, status, depth, root_id, path``."""
    nodes = workspace.materialize(nodes)
    out = workspace.new_folder(spark, "hierarchy")
    parents = nodes.select(
        F.col("id_text").alias("p_id"), F.col("parent_text").alias("p_parent"),
        F.coalesce("name", F.lit("")).alias("p_name"),
    )
    walk = nodes.select(
        "id_text", F.col("id_text").alias("cur"), F.col("parent_text").alias("cur_parent"),
        F.lit(0).alias("depth"), F.array("id_text").alias("visited"),
        F.array(F.coalesce("name", F.lit(""))).alias("names"),
    ).checkpoint()
    while True:
        roots = walk.where(F.col("cur_parent").isNull()).select(
            "id_text", F.lit("root_reached").alias("status"), "depth", F.col("cur").alias("root_id"),
            F.array_join(F.reverse("names"), PATH_SEPARATOR).alias("path"),
        )
        step = walk.where(F.col("cur_parent").isNotNull()).join(parents, F.col("cur_parent") == F.col("p_id"), "left")
        broken = step.where(F.col("p_id").isNull()).select(
            "id_text", F.lit("broken").alias("status"), "depth",
            F.lit(None).cast("string").alias("root_id"), F.lit(None).cast("string").alias("path"),
        )
        seen = F.array_contains("visited", F.col("cur_parent"))
        cycle = step.where(F.col("p_id").isNotNull() & seen).select(
            "id_text", F.lit("cycle").alias("status"), F.lit(None).cast("int").alias("depth"),
            F.lit(None).cast("string").alias("root_id"), F.lit(None).cast("string").alias("path"),
        )
        roots.unionByName(broken).unionByName(cycle).write.mode("append").parquet(out)
        walk = step.where(F.col("p_id").isNotNull() & ~seen).select(
            "id_text", F.col("cur_parent").alias("cur"), F.col("p_parent").alias("cur_parent"),
            (F.col("depth") + 1).alias("depth"),
            F.concat("visited", F.array("cur_parent")).alias("visited"),
            F.concat("names", F.array("p_name")).alias("names"),
        ).checkpoint()
        if walk.isEmpty():
            break
    schema = "id_text STRING, status STRING, depth INT, root_id STRING, path STRING"
    return spark.read.schema(schema).parquet(out)
