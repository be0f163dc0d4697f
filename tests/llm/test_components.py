import random

import pytest
from pyspark.sql import functions as F

from lakecraft.llm.components import _least_neighbour, connected_components

SMALL = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
         "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5", "spark.sql.shuffle.partitions": "16"}


@pytest.fixture
def small_limits(spark):
    before = {name: spark.conf.get(name, None) for name in SMALL}
    for name, value in SMALL.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def test_a_node_with_very_many_links_is_split(spark, small_limits):
    links = spark.range(200_000).select(F.when(F.col("id") % 3 == 0, F.lit(-1)).otherwise(F.col("id")).alias("high"), (F.xxhash64("id")).alias("low"))
    joined = _least_neighbour(links.repartition(20).checkpoint())
    joined.collect()
    assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()


def test_components_match_a_plain_search(spark):
    rng = random.Random(0)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)] + [(1000, i) for i in range(1001, 1200)] + [(i, i + 1) for i in range(2000, 2060)] + [(7, 7), (None, 3)]
    least = {n: n for link in links if None not in link for n in link}
    for _ in least:
        for a, b in links:
            if a is not None:
                least[a] = least[b] = min(least[a], least[b])
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    linked = {n for a, b in links if a != b and a is not None for n in (a, b)}
    assert found == {n: least[n] for n in linked if least[n] != n} | {n: n for n in found if least[n] == n}
