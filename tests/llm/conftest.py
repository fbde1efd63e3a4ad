"""Use fewer shuffle partitions, since these tests run jobs with many stages on tiny corpora."""

import pytest


@pytest.fixture(scope="module", autouse=True)
def few_partitions(spark):
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 3)
    yield
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)
