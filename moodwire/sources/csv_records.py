"""Split CSV files into records and records into fields, without repairing malformed input.

Quoted fields may contain commas and line breaks, quotes are escaped by doubling, and backslashes are literal.
A record ends at the first LF or CRLF outside quotes. Spark's built-in reader processes a multiline file in a single
task, requires consistent line endings, and lets an unclosed quote consume subsequent records.
"""

from collections.abc import Sequence
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from moodwire.sources.folders import materialize

_QUOTED_TEXT_PATTERN = r'[^"]*+(?:""[^"]*+)*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_TEXT_PATTERN}"|(?!")[^,\r\n]*+)'
_UNCLOSED_QUOTE_PATTERN = rf'(?:{_FIELD_PATTERN},)*+"{_QUOTED_TEXT_PATTERN}'
# Lines that end inside a quoted field: a record's first line, and a continuation line that also starts inside one.
_MULTILINE_START_PATTERN = rf"\A{_UNCLOSED_QUOTE_PATTERN}\z"
_MULTILINE_CONTINUATION_PATTERN = (
    rf'\A{_QUOTED_TEXT_PATTERN}(?:",{_UNCLOSED_QUOTE_PATTERN})?\z'
)
# A line that starts inside a quoted field and ends the record.
_MULTILINE_END_PATTERN = rf'\A{_QUOTED_TEXT_PATTERN}"(?:,{_FIELD_PATTERN})*+\r?\z'
_POSITION_COLUMNS = ["file", "split", "position"]


def read_records(spark: SparkSession, path: str, num_fields: int) -> DataFrame:
    """Read one row per `csv_record`, with its `file`, a position-based `record_id` and a per-file `is_first` flag.

    A line that does not start a well-formed record of `num_fields` fields is returned as is, and parsing resumes
    on the next line. Files are read line by line in splits. Lines are only grouped if they belong to the same
    well-formed record, or to records that overlap on a line.
    """
    raw_df = spark.read.text(path, lineSep="\n").selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS n",
        "*",
    )
    split_window = Window.partitionBy("file", "split").orderBy("n")
    # A split of N bytes has at most N + 1 lines, so positions increase monotonically within a file.
    indexed_df = raw_df.withColumn(
        "position", 2 * F.col("split") + F.row_number().over(split_window)
    )
    lines_df = materialize(indexed_df.drop("n"))
    with_spans_df = lines_df.join(
        _find_multiline_spans(lines_df, num_fields), _POSITION_COLUMNS, "left"
    )
    filled_df = _with_running_aggregates(with_spans_df, highest=["stretch", "reach"])
    filled_df = filled_df.withColumn(
        "stretch", F.coalesce("stretch", "earlier_stretch")
    )
    is_in_span = F.expr("position <= greatest(reach, earlier_reach)")
    line_groups_df = (
        filled_df.filter(is_in_span)
        .groupBy("file", "stretch")
        .agg(
            F.min("position").alias("position"),
            F.expr(
                r"array_join(sort_array(collect_list(struct(position, value))).value, '\n') AS value"
            ),
        )
    )
    record_or_line_pattern = (
        rf"({_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{num_fields - 1}}}\r?|[^\n]*+)\n"
    )
    matches = F.regexp_extract_all(
        F.concat("value", F.lit("\n")), F.lit(record_or_line_pattern)
    )
    records_df = line_groups_df.select(
        "file", "position", F.posexplode(matches).alias("offset", "value")
    )
    return records_df.union(
        filled_df.filter(~is_in_span).selectExpr("file", "position", "0", "value")
    ).select(
        F.xxhash64("file", "position", "offset").alias("record_id"),
        F.regexp_replace("value", r"\r\z", "").alias("csv_record"),
        "file",
        F.expr("position = 1 AND offset = 0 AS is_first"),
    )


def get_malformed_reason(record: Column, num_fields: int) -> Column:
    """Return the reason a record is malformed, or null if it is valid CSV with `num_fields` fields."""
    return (
        F.when(
            record.rlike(
                rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{num_fields - 1}}}\r?\n?\z"
            ),
            None,
        )
        .when(record.isNull(), "the record is missing")
        .when(
            record.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\r?\n?\z"),
            f"the record doesn't have {num_fields} fields",
        )
        .otherwise("the record is not well-formed CSV")
    )


def split_raw_fields(record: Column) -> Column:
    """Split a well-formed record into raw fields, preserving quotes."""
    return F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_FIELD_PATTERN})")
    )


def unquote_field(raw_field: Column) -> Column:
    """Unquote and unescape a raw field. An unquoted empty field becomes null and `""` an empty string."""
    unquoted = F.replace(
        raw_field.substr(F.lit(2), F.length(raw_field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(raw_field.startswith('"'), unquoted).when(raw_field != "", raw_field)


def _find_multiline_spans(lines_df: DataFrame, num_fields: int) -> DataFrame:
    """Return the start position and end position (`reach`) of each well-formed multiline record.

    A multiline record ends at the next non-continuation line and has `num_fields - 1` delimiters.
    It starts a new line group (`stretch`) unless it begins on the last line of another record.
    """
    line = F.col("value")
    line_stats_df = lines_df.filter(line.contains('"')).select(
        *_POSITION_COLUMNS,
        F.when(
            line.rlike(_MULTILINE_START_PATTERN),
            num_fields - 1 - _count_delimiters(line),
        ).alias("missing"),
        _count_delimiters(F.concat(F.lit('"'), line)).alias("commas"),
        F.when(~line.rlike(_MULTILINE_CONTINUATION_PATTERN), F.col("position")).alias(
            "shut"
        ),
        line.rlike(_MULTILINE_END_PATTERN).alias("closes"),
    )
    cumulative_df = _with_running_aggregates(
        line_stats_df, highest=["shut"], summed=["commas"]
    )
    starts_df = cumulative_df.filter("missing >= 0").selectExpr(
        *_POSITION_COLUMNS,
        "coalesce(shut, earlier_shut) AS since",
        "earlier_commas + commas + missing AS total",
    )
    ends_df = cumulative_df.filter("closes").selectExpr(
        "file",
        "earlier_shut AS since",
        "earlier_commas + commas AS total",
        "position AS reach",
    )
    join_keys = ["file", "since", "total"]
    earliest_starts_df = starts_df.groupBy(*join_keys).agg(
        *(F.min(name).alias(name) for name in ("split", "position"))
    )
    spans_df = _with_running_aggregates(
        earliest_starts_df.join(ends_df, join_keys), highest=["reach"]
    )
    return spans_df.selectExpr(
        *_POSITION_COLUMNS,
        "reach",
        "if(position > earlier_reach, position, NULL) AS stretch",
    )


def _count_delimiters(line: Column) -> Column:
    return F.regexp_count(line, F.lit(rf"\G{_FIELD_PATTERN},"))


def _with_running_aggregates(
    df: DataFrame, highest: Sequence[str], summed: Sequence[str] = ()
) -> DataFrame:
    """Add `earlier_<name>`, a column's max or sum over the file's preceding rows (0 if none), computed per split."""
    aggregators = dict.fromkeys(highest, (F.max, F.greatest)) | dict.fromkeys(
        summed, (F.sum, add)
    )
    split_window = _preceding_rows(
        Window.partitionBy("file", "split").orderBy("position")
    )
    file_window = _preceding_rows(Window.partitionBy("file").orderBy("split"))

    def aggregate_over(name: str, window: WindowSpec) -> Column:
        return F.coalesce(aggregators[name][0](name).over(window), F.lit(0))

    partial_df = materialize(
        df.withColumns(
            {
                f"earlier_{name}": aggregate_over(name, split_window)
                for name in aggregators
            }
        )
    )
    split_aggs_df = partial_df.groupBy("file", "split").agg(
        *(agg_fn(name).alias(name) for name, (agg_fn, _) in aggregators.items())
    )
    prefix_aggs_df = split_aggs_df.select(
        "file",
        "split",
        *(
            aggregate_over(name, file_window).alias(f"carried_{name}")
            for name in aggregators
        ),
    )
    merged_columns = {
        f"earlier_{name}": merge_fn(F.col(f"earlier_{name}"), F.col(f"carried_{name}"))
        for name, (_, merge_fn) in aggregators.items()
    }
    return partial_df.join(prefix_aggs_df, ["file", "split"]).withColumns(
        merged_columns
    )


def _preceding_rows(window):
    return window.rowsBetween(Window.unboundedPreceding, -1)
