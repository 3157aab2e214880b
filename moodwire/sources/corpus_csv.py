"""CSV I/O for labelled corpora: the raw 29-column export and the cleaned training corpus."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from moodwire import schemas
from moodwire.functions.sql import is_one_of
from moodwire.sources.csv_records import (
    get_malformed_reason,
    unquote_field,
    read_records,
    split_raw_fields,
)
from moodwire.sources.outputs import Versions

# Strings that represent null in the raw export.
NULL_TOKENS = ("", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null")
# Header rows are identified by this value in their second field.
HEADER_MARKER = "tweet_ID"
TEXT_AND_LABEL_COLUMNS = ("text", "sentiment_category")

_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def parse_raw_records(
    records_df: DataFrame,
    null_tokens: Iterable[str] = NULL_TOKENS,
    keep: Iterable[str] | None = TEXT_AND_LABEL_COLUMNS,
) -> DataFrame:
    """Parse each raw `csv_record` into the typed columns listed in `keep` (all if None), skipping headers.

    Unparseable numbers become null. A record that is null, malformed or does not have 29 fields gets null fields,
    a rejection `reason` and its raw text in `payload`.
    """
    schema, record, null_tokens = (
        StructType.fromDDL(schemas.RAW_CORPUS_SCHEMA),
        F.col("csv_record"),
        tuple(null_tokens),
    )
    columns = list(keep or schema.names)
    # Wrap in explode() so each regex is evaluated once, however often its result is referenced.
    validated_df = records_df.withColumn(
        "reason", F.explode(F.array(get_malformed_reason(record, len(schema))))
    )
    fields_df = validated_df.withColumn(
        "fields",
        F.explode(F.array(F.when(F.isnull("reason"), split_raw_fields(record)))),
    )
    field_exprs = {
        name: unquote_field(F.col("fields")[schema.names.index(name)])
        for name in columns
    }
    parsed_df = fields_df.filter(
        ~unquote_field(F.col("fields")[1]).eqNullSafe(HEADER_MARKER)
    ).withColumns(field_exprs)
    typed_columns = (
        F.when(~is_one_of(c, null_tokens), F.col(c))
        .try_cast(schema[c].dataType)
        .alias(c)
        for c in columns
    )
    payload = F.when(F.isnotnull("reason"), record).alias("payload")
    return parsed_df.select(
        *records_df.drop("csv_record").columns, *typed_columns, payload, "reason"
    )


def read_raw_files(
    spark: SparkSession,
    path: str,
    null_tokens: Iterable[str] = NULL_TOKENS,
    keep: Iterable[str] | None = TEXT_AND_LABEL_COLUMNS,
) -> DataFrame:
    """Read raw export files and parse them with `parse_raw_records`, including each record's source `file`.

    Only the first line of a malformed record is rejected. Row indexes repeat across exports, even within one file,
    so `record_id` is derived from the record's file and position.
    """
    records_df = read_records(
        spark, path, len(StructType.fromDDL(schemas.RAW_CORPUS_SCHEMA))
    )
    return parse_raw_records(records_df.drop("is_first"), null_tokens, keep)


def write_corpus_csv(corpus_df: DataFrame, path: str) -> str:
    """Write a new version of the CSV corpus at `path` and return that version's directory."""
    writer = corpus_df.select(*StructType.fromDDL(schemas.CORPUS).names).write
    return Versions(corpus_df.sparkSession, path).publish(
        writer.options(header=True, lineSep="\n", **_CSV_OPTIONS).csv
    )


def read_corpus_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read cleaned corpus CSV files, each with a header. An unquoted empty field is null and `""` an empty string.

    Blank lines are skipped. Malformed records raise an error, since the cleaning step never writes them.
    """
    schema = StructType.fromDDL(schemas.CORPUS)
    record = F.col("csv_record")
    records_df = read_records(spark, path, len(schema)).filter(
        "NOT is_first AND csv_record != ''"
    )
    reason = get_malformed_reason(record, len(schema))
    fields = F.when(reason.isNull(), split_raw_fields(record)).otherwise(
        F.raise_error(F.concat_ws(": ", "file", reason))
    )
    fields_df = records_df.select(F.explode(F.array(fields)).alias("fields"))
    typed_columns = (
        unquote_field(F.col("fields")[i]).try_cast(field.dataType)
        for i, field in enumerate(schema)
    )
    return fields_df.select(*typed_columns).toDF(*schema.names)
