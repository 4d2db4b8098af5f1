"""Tests for extracting distinct words per author. The messages are synthetic."""

from pyspark.sql.functions import col, floor, format_string, spark_partition_id

from holdfast.ml import word_model


def test_partition_size_stays_bounded_as_single_author_volume_grows(spark, monkeypatch):
    monkeypatch.setattr(word_model, "TEXT_BYTES_PER_TASK", 2000)
    body = format_string("Fee fee w%05d w%05d", "id", "id").alias("body")
    for message_count in (1000, 4000):
        messages_df = spark.range(message_count).select(
            floor(col("id") / message_count).alias("writer"), body
        )
        words_df = word_model.explode_distinct_words(
            messages_df, "writer", "body", text_bytes=21 * message_count
        )
        partition_sizes = [
            size for _, size in words_df.groupBy(spark_partition_id()).count().collect()
        ]
        assert sum(partition_sizes) == message_count + 1 and max(partition_sizes) < 150
