"""Load the raw labelled export and build the cleaned corpus."""

from pyspark.sql import DataFrame, SparkSession

from moodwire.operators.corpus import clean_corpus
from moodwire.operators.validation import accepted, rejected
from moodwire.session import cached, run_in_parallel
from moodwire.sources.corpus_csv import read_raw_files
from moodwire.sources.outputs import ValidationResult, write_output


def load_raw_files(
    spark: SparkSession, input_path: str, output_dir: str
) -> ValidationResult:
    """Load raw CSV files into the `records` table, with all 29 fields typed, and write invalid lines to `rejects`.

    Rerunning overwrites both tables.
    """
    with cached(read_raw_files(spark, input_path, keep=None)) as records_df:
        valid_df = accepted(records_df).drop("record_id", "file")
        rejected_df = rejected(records_df).select("file", "payload", "reason")
        write_tasks = [
            lambda: write_output(valid_df, f"{output_dir}/records"),
            lambda: write_output(rejected_df, f"{output_dir}/rejects"),
        ]
        return ValidationResult(*run_in_parallel(spark, write_tasks))


def write_clean_corpus(records_df: DataFrame, output_dir: str) -> ValidationResult:
    """Clean raw records read by `sources.corpus_csv` and write the `corpus` and `rejects` tables.

    The corpus has the columns required for training, with `record_id` renamed to `row_id`. Rerunning
    overwrites both tables.
    """
    with cached(records_df):
        corpus_df = clean_corpus(
            accepted(records_df).withColumnRenamed("record_id", "row_id")
        )
        rejected_df = rejected(records_df).select("record_id", "payload", "reason")
        write_tasks = [
            lambda: write_output(corpus_df, f"{output_dir}/corpus"),
            lambda: write_output(rejected_df, f"{output_dir}/rejects"),
        ]
        return ValidationResult(*run_in_parallel(records_df.sparkSession, write_tasks))
