"""Use fewer shuffle partitions for the corpus tests, since their tables are tiny."""

from __future__ import annotations

from collections.abc import Iterator

import pytest

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


@pytest.fixture(scope="package", autouse=True)
def few_partitions(spark) -> Iterator[None]:
    original_value = spark.conf.get(SHUFFLE_PARTITIONS_KEY)
    spark.conf.set(SHUFFLE_PARTITIONS_KEY, "3")
    yield
    spark.conf.set(SHUFFLE_PARTITIONS_KEY, original_value)
