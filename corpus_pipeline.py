"""Five-stage pipeline that turns raw documents into a training data mix.

Each stage takes a SparkSession, the output of the previous stage, and the input table directory. All stages except
the last preserve the input columns, regardless of their names. Every stage processes texts without truncation,
handles empty input, and can run independently of the earlier stages.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwire.llm.decontamination import Decontaminator
from moodwire.llm.frames import Checkpoints
from moodwire.llm.language import LanguageModel
from moodwire.llm.line_dedup import deduplicate_text
from moodwire.llm.near_dedup import MinHashDedup
from moodwire.llm.queries import STANDARD_MIX, read_table
from moodwire.sources.folders import scratch_scope


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Fit a language identifier on the `lang` labels and drop documents with no letters or no recognized language.

    Null and empty texts are therefore dropped. Rows with a null `lang` are excluded from training but are filtered
    like any other row, as are rows with a null id and duplicate rows. Texts tied between two languages are kept.
    """
    return LanguageModel.fit(docs).keep_recognized(docs)


def drop_repeated_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate similar lines, recompute `n_chars`, and drop documents whose words were all removed.

    The line with the lowest id and position is kept, with null ids sorted first. Texts that were already null or
    empty are kept. Rows with the same id and text are treated as one document and all get the same result.
    """
    return deduplicate_text(docs).withColumn("n_chars", F.length("text").cast("long"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep one document per connected component of near-duplicates (five-word shingles, similarity threshold 0.8).

    The document with the lowest id is kept. Rows with no words or a null id never match and are kept. Rows with
    the same id and text are deduplicated to one row.
    """
    return MinHashDedup().keep_first(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with an item in the `benchmark` table.

    Shorter benchmark items must match in full. Null and empty texts are kept. Each row is evaluated on its text
    alone, including duplicate rows.
    """
    return Decontaminator(read_table(spark, data_dir, "benchmark")).drop_documents(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Resample documents using the standard mix, numbering each document's copies from 1 in the `copy` column.

    A null source is treated as its own source. Null and empty texts are emitted once, and duplicate rows get the
    same number of copies. An existing `copy` column is overwritten.
    """
    return STANDARD_MIX.mix(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, checkpointing each result to Parquet for the next stage to read."""
    docs = read_table(spark, data_dir, "documents")
    checkpoints = Checkpoints(spark)
    for _, stage in STAGES:
        with scratch_scope(spark):
            docs = checkpoints.save(stage(spark, docs, data_dir))
    return docs
