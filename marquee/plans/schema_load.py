"""Loading the seven analytical tables under their declared rules, and the report.

Parents are loaded first and written; children are then checked against the
stored parents with semi joins (shuffled on the key, skewed keys split by
adaptive execution), filtered, and reduced to the latest row per key with a
grouped ``max`` over a struct.  Every rejected row is quarantined with the
first rule it broke.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions.joins import keyed_join, tasks_for
from marquee.operators import analytics as A
from marquee.operators import recommend as R
from marquee.operators.integrity import conform
from marquee.sources import store
from marquee.sources.tables import (ANALYTICAL_SCHEMAS, FOREIGN_KEYS, PARENT_TABLES, PRIMARY_KEYS,
                                    TABLE_ORDER)


def _first_broken(checks: list[tuple[str, object]]):
    rule = F.lit(None).cast("string")
    for name, ok in reversed(checks):
        rule = F.when(~ok, F.lit(name)).otherwise(rule)
    return rule


def _with_parent_flags(df: DataFrame, table: str, kept: dict[str, DataFrame]) -> DataFrame:
    """Add one boolean column per foreign key: the referenced parent row exists."""
    out = df
    for child, col, parent, pcol in FOREIGN_KEYS:
        if child != table:
            continue
        keys = kept[parent].select(F.col(pcol).alias(col)).distinct().withColumn(
            f"_has_{col}", F.lit(True))
        out = out.join(keys, col, "left").withColumn(
            f"_has_{col}", F.coalesce(F.col(f"_has_{col}"), F.lit(False)))
    return out


def _latest_per_key(df: DataFrame, table: str) -> DataFrame:
    key = PRIMARY_KEYS[table]
    rest = [c for c in ANALYTICAL_SCHEMAS[table].fieldNames() if c not in key]
    if not rest:
        return df.select(*key).distinct()
    # Rows tied on the greatest timestamp are identical, so max_by picks any of them.
    aggs = [F.max("timestamp").alias("timestamp")] + [
        F.max_by(c, "timestamp").alias(c) for c in rest if c != "timestamp"]
    return df.groupBy(*key).agg(*aggs).select(*ANALYTICAL_SCHEMAS[table].fieldNames())


def kept_ratings(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """``users``, ``movies`` and ``ratings`` as the schema load keeps them, without storing them."""
    kept = {}
    for name in ("users", "movies"):
        typed, _ = conform(tables[name], name)
        kept[name] = typed.dropna()
    ratings = conform(tables["ratings"], "ratings")[0].dropna().where("rating BETWEEN 0 AND 5")
    tasks = tasks_for(ratings.sparkSession, tables["ratings"].count())
    # One shuffle serves both the latest rating of a pair and the check of its user.
    latest = _latest_per_key(ratings.repartition(tasks, "userid"), "ratings").join(
        kept["users"].select("userid"), "userid", "left_semi")
    admitted = keyed_join(latest, kept["movies"].select("movieid"), "movieid", "userid", tasks, "left_semi")
    return kept | {"ratings": admitted.select(*ANALYTICAL_SCHEMAS["ratings"].fieldNames())}


def load_movie_schema(spark: SparkSession, tables: dict[str, DataFrame], out_root: str,
                      mode: str = "create") -> DataFrame:
    """Write the kept tables to ``out_root/<table>`` and rejects to ``out_root/_quarantine``.

    Returns (table_name, rows_in, rows_kept) for the seven tables.
    """
    kept: dict[str, DataFrame] = {}
    for name in PARENT_TABLES:
        typed, too_long = conform(tables[name], name)
        cols = ANALYTICAL_SCHEMAS[name].fieldNames()
        not_null = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
        good = typed.where(not_null)
        rejected = typed.where(~not_null).withColumn("rule", F.lit("not_null")).unionByName(
            too_long.withColumn("rule", F.lit("text_too_long")))
        store.write_table(good, f"{out_root}/{name}", mode)
        store.write_table(rejected, f"{out_root}/_quarantine/{name}", "replace")
        kept[name] = store.read_stored(spark, f"{out_root}/{name}", ANALYTICAL_SCHEMAS[name])
    for name in ["ratings", "tags", "hasagenre"]:
        schema = ANALYTICAL_SCHEMAS[name]
        typed = tables[name].select([F.col(f.name).cast(f.dataType).alias(f.name)
                                     for f in schema.fields])
        cols = schema.fieldNames()
        checks = [("not_null", reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols]))]
        if name == "ratings":
            checks.append(("value_range", (F.col("rating") >= 0) & (F.col("rating") <= 5)))
        flagged = _with_parent_flags(typed, name, kept)
        for child, col, _, _ in FOREIGN_KEYS:
            if child == name:
                checks.append(("foreign_key", F.col(f"_has_{col}")))
        staged = f"{out_root}/_staging/{name}"
        store.write_table(flagged.withColumn("rule", _first_broken(checks)).select(*cols, "rule"),
                          staged, "replace")
        ruled = spark.read.schema(T.StructType(schema.fields + [T.StructField("rule", T.StringType())])
                                  ).parquet(staged)
        admitted = ruled.where(F.col("rule").isNull()).select(*cols)
        winners = _latest_per_key(admitted, name)
        store.write_table(winners, f"{out_root}/{name}", mode)
        broken = ruled.where(F.col("rule").isNotNull()).select(*cols, "rule")
        superseded = admitted.exceptAll(winners).withColumn("rule", F.lit("primary_key"))
        store.write_table(broken.unionByName(superseded), f"{out_root}/_quarantine/{name}",
                          "replace")
        kept[name] = store.read_stored(spark, f"{out_root}/{name}", schema)
    counts = [tables[n].agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(n).alias("table_name"), F.lit("in").alias("side"), "rows") for n in TABLE_ORDER]
    counts += [kept[n].agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(n).alias("table_name"), F.lit("kept").alias("side"), "rows") for n in TABLE_ORDER]
    both = reduce(DataFrame.unionByName, counts)
    return both.groupBy("table_name").agg(
        F.sum(F.when(F.col("side") == "in", F.col("rows"))).alias("rows_in"),
        F.sum(F.when(F.col("side") == "kept", F.col("rows"))).alias("rows_kept"))


def read_kept(spark: SparkSession, out_root: str) -> dict[str, DataFrame]:
    return {n: store.read_stored(spark, f"{out_root}/{n}", ANALYTICAL_SCHEMAS[n])
            for n in TABLE_ORDER}


def analytics_results(t: dict[str, DataFrame], user: int = 1,
                      threshold: float = 3.9) -> dict[str, DataFrame]:
    """The nine queries and the recommender over one set of tables, by stored name."""
    return {
        "query1": A.genre_movie_counts(t["genres"], t["hasagenre"]),
        "query2": A.genre_avg_rating(t["genres"], t["ratings"], t["hasagenre"]),
        "temp1": A.title_rating_counts(t["movies"], t["ratings"]),
        "query3": A.popular_titles(t["movies"], t["ratings"]),
        "query4": A.movies_in_genre(t["movies"], t["hasagenre"], t["genres"]),
        "query5": A.title_avg_rating(t["movies"], t["ratings"]),
        "query6": A.avg_rating_in_genre(t["ratings"], t["hasagenre"], t["genres"]),
        "query7": A.avg_rating_in_both_genres(t["ratings"], t["hasagenre"], t["genres"]),
        "query8": A.avg_rating_in_genre_except(t["ratings"], t["hasagenre"], t["genres"]),
        "query9": A.user_ratings(t["ratings"], user),
        "similarity": R.item_similarity(t["ratings"], t["movies"], user),
        "recommendation": R.recommend(t["ratings"], t["movies"], user, threshold),
    }


def movie_analytics_report(spark: SparkSession, tables: dict[str, DataFrame], out_root: str,
                           user: int = 1, threshold: float = 3.9) -> DataFrame:
    """Store each result as ``out_root/<name>`` (replacing earlier ones); report row counts."""
    counts = []
    for name, df in analytics_results(tables, user, threshold).items():
        store.write_table(df, f"{out_root}/{name}", "replace")
        stored = spark.read.schema(df.schema).parquet(f"{out_root}/{name}")
        counts.append(stored.agg(F.count(F.lit(1)).alias("rows"))
                      .select(F.lit(name).alias("table_name"), "rows"))
    return reduce(DataFrame.unionByName, counts)
