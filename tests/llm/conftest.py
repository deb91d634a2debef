from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from voltspan.llm.slabs import SLAB_BYTES_SETTING


@pytest.fixture
def as_at_scale(spark: SparkSession) -> Iterator[None]:
    """Force a large-corpus query plan on a small corpus: many slabs and no broadcast joins."""
    settings = {
        SLAB_BYTES_SETTING: "3000",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)
