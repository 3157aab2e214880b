"""Row-level validation that flags invalid rows instead of failing the job.

A validated DataFrame has a `reason` column, which is null for valid rows and holds the rejection
reason for invalid ones. Jobs write the rejected rows alongside their output.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodwire.functions.sql import quoted


def check(df: DataFrame, rejection_rules: Mapping[str, str]) -> DataFrame:
    """Add a `reason` column with the first key in `rejection_rules` whose SQL condition matches the row."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN {quoted(reason)}"
        for reason, condition in rejection_rules.items()
    )
    return df.withColumn("reason", F.expr(f"CASE {when_clauses} END"))


def accepted(validated: DataFrame) -> DataFrame:
    """Return the rows that passed validation, without the `reason` and `payload` columns."""
    return validated.filter("reason IS NULL").drop("reason", "payload")


def rejected(validated: DataFrame) -> DataFrame:
    """Return the rows that failed validation."""
    return validated.filter("reason IS NOT NULL")
