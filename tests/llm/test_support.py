"""Tests for the helpers that handle skewed join keys and clean up temporary storage."""

from collections import Counter

from pyspark.sql.functions import col, spark_partition_id, when

from termbook.cluster import files
from termbook.llm.support.frames import join_spread, store, working_space
from tests.support.compare import collect_sorted


def test_salted_join_distributes_skewed_key_and_matches_plain_join(
    spark, settings_of_session
):
    settings_of_session(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    id_col = col("id")
    skewed_df = spark.range(9000).withColumn(
        "key", when(id_col % 3 == 0, 0).when(id_col % 100 > 0, id_col)
    )
    lookup_df = spark.range(0, 9000, 2).select(
        id_col.alias("key"), (-id_col).alias("fact")
    )
    joined_rows = collect_sorted(
        join_spread(skewed_df, lookup_df, "key", "id", "left").withColumn(
            "task", spark_partition_id()
        )
    )
    assert [row[:-1] for row in joined_rows] == collect_sorted(
        skewed_df.join(lookup_df, "key", "left")
    )
    assert max(Counter(row[-1] for row in joined_rows).values()) < 9000 / 5


def test_working_space_deletes_intermediate_files_and_keeps_result(spark):
    original_conf = dict(spark.conf.getAll)
    with working_space(spark) as save_result:
        intermediate_df = store(spark.range(3), "step")
        intermediate_paths = intermediate_df.inputFiles()
        result_df = save_result(intermediate_df, "result")
    assert result_df.count() == 3 and not any(
        files.exists(spark, path) for path in intermediate_paths
    )
    assert spark.conf.getAll == original_conf
