"""Jobs against DuckDB SQL stating their results, on sf0.01 and the odd tables."""

import pytest

from facetry.jobs import facets, text


def test_result_repartition_has_four_partitions(spark, sf001):
    assert facets.result_repartition_job(spark, sf001).rdd.getNumPartitions() == 4
