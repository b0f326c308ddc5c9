"""Paths through parent links."""

from pyspark.sql import functions as F

from tributary.operators.hierarchy import flatten_paths


def test_a_deep_hierarchy_computes_its_nodes_once(spark):
    links = [("1", None), ("2", "1"), ("3", "2"), ("4", "3"), ("5", "4"), ("6", "gone"), ("7", "8"), ("8", "7")]
    computed = spark.sparkContext.accumulator(0)

    def name(node):
        computed.add(1)
        return "n" + node

    nodes = spark.createDataFrame(links, "id_text string, parent_text string").withColumn("name", F.udf(name)("id_text"))
    found = {r["id_text"]: tuple(r)[1:] for r in flatten_paths(spark, nodes).collect()}
    assert found["5"] == ("root_reached", 4, "1", "n1 > n2 > n3 > n4 > n5")
    assert (found["6"], found["7"]) == (("broken", 0, None, None), ("cycle", None, None, None))
    assert computed.value == len(links)
