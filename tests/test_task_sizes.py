"""Tasks stay small: their number follows the rows, and popular movies are spread over many.

All rows are made up for the tests.
"""

from __future__ import annotations

import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from marquee.plans import audit
from marquee.sources.tables import ANALYTICAL_SCHEMAS

ROWS = 600


@pytest.fixture
def ratings(spark):
    rows = [(user, movie, Decimal(user * movie % 11) / 2, user + movie) for user in range(ROWS // 6) for movie in range(6)]
    return spark.createDataFrame(rows, ANALYTICAL_SCHEMAS["ratings"])


def fewest_partitions(df) -> int:
    """The least number of partitions among the shuffles that ask for one."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return min(int(n) for n in re.findall(r"hashpartitioning\(.*, (\d+)\), REPARTITION_BY_NUM", plan))


def test_sweep_reads_the_stored_layouts_once(spark):
    source = spark.range(50).select(F.col("id").alias("userid"), F.col("id").alias("movieid"),
                                    (F.col("id") % 6).cast("double").alias("rating"), F.col("id").alias("_k"))
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    stored = audit.sweep_assignments(source, [1, 3])
    report = audit.sweep_report(spark, source.drop("_k"), stored.mapInArrow(counted, stored.schema), [1, 3]).collect()
    assert seen.value == 50 * 4
    assert len(report) == 4 and all(r.complete and r.disjoint and r.reconstructs for r in report)
