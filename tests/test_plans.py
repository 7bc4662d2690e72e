"""Plan shape: no product where an equi-join will do, no Python in the hot path."""

from __future__ import annotations

import pytest

from marquee.plans import analytics_jobs as AJ
from marquee.plans import catalog_jobs as CJ


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [AJ.genre_avg_rating, AJ.title_avg_rating, AJ.movies_in_genre,
                                 AJ.avg_rating_in_both_genres, AJ.avg_rating_in_genre_except,
                                 CJ.check_foreign_key, CJ.resolve_rating_conflicts,
                                 CJ.integrity_report])
def test_no_products_and_no_python(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_ratings_are_folded_per_movie_before_the_join(spark, sf001):
    plan = AJ.genre_avg_rating(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Aggregate") >= 2


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(AJ.title_rating_counts(spark, sf001))
    assert "ReadSchema: struct<movieid:bigint,rating:decimal(2,1)>" in plan


def _single_partition_children(plan: str) -> list[str]:
    lines = plan.split("\n")
    return [lines[i + 1] for i, line in enumerate(lines) if "Exchange SinglePartition" in line]


def test_round_robin_numbering_moves_only_counts_to_one_task(spark):
    from pyspark.sql import functions as F

    from marquee.plans import layouts as L
    rows = spark.range(5000).select(F.lit("f").alias("file_name"), F.col("id").alias("line_no"))
    plan = _plan(L.assign_round_robin(rows, 5))
    children = _single_partition_children(plan)
    assert children and all("HashAggregate(keys=[_pid" in c for c in children)
    assert "Window [row_number()" not in plan


def test_sort_positions_move_only_counts_to_one_task(spark, sf001):
    from marquee.operators.relational import sort_table
    from marquee.sources.tables import read_table
    plan = _plan(sort_table(read_table(spark, sf001, "ratings"), "rating", position="position"))
    assert all("HashAggregate(keys=[_pid" in c for c in _single_partition_children(plan))
