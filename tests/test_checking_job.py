"""Test that ValidatingJob decodes each batch once, before any sink reads it."""

from pyspark.sql import functions as F

from moodwire.streaming.job import ValidatingJob


def test_batch_is_decoded_once_before_sinks_run(spark, folder):
    decode_count = spark.sparkContext.accumulator(0)
    observed_counts = []
    reason_udf = F.udf(
        lambda value: decode_count.add(1) or ("odd" if value % 2 else None)
    )

    class EvenIdJob(ValidatingJob):
        def check(self, batch_df):
            return batch_df.withColumn("reason", reason_udf("id"))

        def consume(self, valid_df, batch_id):
            observed_counts.append((decode_count.value, valid_df.count()))

    job = EvenIdJob(spark, folder, "id bigint, reason string")
    job.process(spark.range(11, numPartitions=3), 0)
    assert (
        observed_counts == [(11, 6)]
        and decode_count.value == 11
        and job.rejects.read().count() == 5
    )
