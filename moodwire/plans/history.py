"""Queries that rebuild or audit state from stored posts and messages."""

from pyspark.sql import DataFrame, SparkSession

from moodwire.jobs.archive import DailyCounts, PostArchive, split_by_arrival_date
from moodwire.operators.envelopes import decode_envelopes, sum_counts, explode_envelopes
from moodwire.operators.leaderboards import (
    BOARD_SIZES,
    PolledBoards,
    build_hourly_tag_boards,
    audit_count_loss,
)
from moodwire.operators.validation import accepted
from moodwire.sources.folders import materialize, scratch_path
from moodwire.sources.tables import read_input


def upsert_post_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert daily batches into the archive, keeping the latest version of each post."""
    archive = PostArchive(spark, scratch_path(spark, "archive"))
    for arrival_date, batch_df in split_by_arrival_date(
        read_input(spark, data_dir, "posts")
    ):
        archive.load(arrival_date, batch_df)
    return archive.read()


def incremental_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily counts incrementally, updating earlier days with late-arriving posts."""
    daily_counts = DailyCounts(spark, scratch_path(spark, "history"))
    for arrival_date, batch_df in split_by_arrival_date(
        read_input(spark, data_dir, "posts")
    ):
        daily_counts.load(arrival_date, batch_df)
    return daily_counts.read()


def bounded_hashtag_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild hourly snapshots of a hashtag leaderboard that retains only 100 tags."""
    return build_hourly_tag_boards(read_input(spark, data_dir, "posts"))


def leaderboard_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the bounded leaderboards with exact totals to measure counts lost to truncation."""
    envelopes_df = materialize(
        accepted(decode_envelopes(read_input(spark, data_dir, "count_messages")))
    )
    return audit_count_loss(
        sum_counts(explode_envelopes(envelopes_df)),
        PolledBoards(BOARD_SIZES).after(envelopes_df),
    )
