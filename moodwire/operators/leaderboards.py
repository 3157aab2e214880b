"""Top-k leaderboards: exact boards computed from full totals, and bounded boards with eviction.

A bounded board is updated in steps. Each step adds its counts and truncates the board to its size
limit. An evicted item restarts from zero if it returns, so the counts are lower bounds.

Each step depends on the previous one, but on very little data: an item can enter a board of size k
only if it is in the top k of the step's own counts and reaches the board's minimum count.
A *span* of s steps therefore involves at most k * (s + 1) items. Spark aggregates all counts and
filters to those items, and one task per topic replays only their rows in order. The result is
identical to a full replay.
"""

from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodwire.functions.clock import HOUR, floor_time, to_micros
from moodwire.functions.sql import is_one_of
from moodwire.operators.counts import DEFAULT_EXCLUSIONS, CountExclusions, tags
from moodwire.operators.envelopes import sum_counts, explode_envelopes
from moodwire.operators.ranking import (
    NumberedRows,
    order_by_count,
    assign_row_numbers,
    top_k,
)
from moodwire.schemas import (
    HASHTAGS_TOPIC,
    LOCATIONS_TOPIC,
    SENTIMENTS_TOPIC,
    WORDS_TOPIC,
)
from moodwire.sources.folders import Folder, materialize, scratch_path
from moodwire.sources.tables import create_empty_df, create_small_df

BOARD_SIZES = {
    WORDS_TOPIC: 100,
    HASHTAGS_TOPIC: 100,
    LOCATIONS_TOPIC: 100,
    SENTIMENTS_TOPIC: 5,
}
POLL_SIZE = 50
STEPS_PER_SPAN = 200
_STRIDE_GROWTH_FACTOR = 8
_CONTINUATION_PREFIX = "later parts of "

BOARD_SCHEMA = "topic string, rank int, item string, n bigint"
POLL_STATE_SCHEMA = "part string, topic string, item string, n bigint"
_STEP_COUNTS_SCHEMA = "step bigint, topic string, item string, n bigint"
_HISTORY_SCHEMA = f"{BOARD_SCHEMA}, step bigint, is_last boolean"
_HISTORY_ARROW_FIELDS = {
    "topic": pa.string(),
    "rank": pa.int32(),
    "item": pa.string(),
    "n": pa.int64(),
    "step": pa.int64(),
    "is_last": pa.bool_(),
}


def build_exact_boards(
    totals: DataFrame, board_sizes: Mapping[str, int] = BOARD_SIZES
) -> DataFrame:
    """Return the ranked top `(topic, item, n)` rows for each topic in `board_sizes`."""
    top_items = top_k(
        totals.select("topic", "item", "n"),
        max(board_sizes.values()),
        order_by_count("item"),
        by=["topic"],
    )
    return top_items.filter(F.col("rank") <= _lookup_by_topic(board_sizes))


def build_board_history(
    counts: DataFrame,
    board_sizes: Mapping[str, int],
    steps_per_span: int = STEPS_PER_SPAN,
) -> DataFrame:
    """Return a snapshot of the bounded boards after each step of the `(step, topic, item, n)` rows.

    A row with `n` = 0 is a placeholder for a step without counts.
    """
    spark = counts.sparkSession
    history_dir = Folder(spark, scratch_path(spark, "boards"))
    history_dir.create()
    boards = create_empty_df(spark, BOARD_SCHEMA)
    for span_index, span_path in enumerate(
        _materialize_spans(counts, board_sizes, steps_per_span)
    ):
        output_path = history_dir.child(str(span_index))
        _replay_span(
            spark.read.schema(_STEP_COUNTS_SCHEMA).parquet(span_path),
            boards,
            board_sizes,
        ).write.parquet(output_path)
        boards = _get_latest_boards(
            spark.read.schema(_HISTORY_SCHEMA).parquet(output_path)
        )
    history = spark.read.schema(_HISTORY_SCHEMA).parquet(
        history_dir.path, recursiveFileLookup=True
    )
    return history.filter("step IS NOT NULL").drop("is_last")


def build_final_boards(
    counts: DataFrame,
    board_sizes: Mapping[str, int],
    start: DataFrame,
    steps_per_span: int = STEPS_PER_SPAN,
) -> DataFrame:
    """Apply all steps of the `(step, topic, item, n)` rows to the bounded boards in `start`.

    A board's minimum count never decreases, so soon no single step has enough counts to add a new item.
    Spans without new candidates reduce to plain sums and are processed in exponentially growing strides.
    """
    boards = start
    span_paths = _materialize_spans(counts, board_sizes, steps_per_span)
    stride = 1
    while span_paths:
        step_counts = counts.sparkSession.read.schema(_STEP_COUNTS_SCHEMA).parquet(
            *span_paths[:stride]
        )
        if stride == 1:
            boards = _get_latest_boards(_replay_span(step_counts, boards, board_sizes))
        elif _find_new_candidates(step_counts, boards, board_sizes).isEmpty():
            board_counts = _filter_by_keys(step_counts, boards).unionByName(
                boards, allowMissingColumns=True
            )
            boards = build_exact_boards(sum_counts(board_counts), board_sizes)
        else:
            stride //= _STRIDE_GROWTH_FACTOR
            continue
        span_paths = span_paths[stride:]
        stride = stride * _STRIDE_GROWTH_FACTOR
        boards = materialize(boards) if span_paths else boards
    return boards


def build_hourly_tag_boards(
    posts: DataFrame,
    board_size: int = 100,
    exclusions: CountExclusions = DEFAULT_EXCLUSIONS,
) -> DataFrame:
    """Return a snapshot of the bounded hashtag board after each hour in which any post arrived."""
    epoch_hour = (F.unix_micros(floor_time("arrived_at", HOUR)) / to_micros(HOUR)).cast(
        "bigint"
    )
    hourly_posts = posts.select(
        epoch_hour.alias("step"), F.lit(HASHTAGS_TOPIC).alias("topic"), "hashtags"
    )
    occurrences = tags(hourly_posts, "step", "topic", rules=exclusions).selectExpr(
        "step", "topic", "tag AS item", "1L AS n"
    )
    placeholders = hourly_posts.selectExpr(
        "step", "topic", "string(NULL) AS item", "0L AS n"
    )
    history = build_board_history(
        occurrences.unionByName(placeholders), {HASHTAGS_TOPIC: board_size}
    )
    return history.selectExpr(
        f"timestamp_micros(step * {to_micros(HOUR)}) AS hour_start",
        "rank",
        "item AS tag",
        "n",
    )


@dataclass(frozen=True)
class PolledBoards:
    """Bounded boards where each step is a poll of `poll_size` envelopes per topic, in arrival order.

    Polls are independent of batch boundaries, because the state between batches (`POLL_STATE_SCHEMA`)
    has three parts per topic: the `board` after its last complete poll, the summed counts of the `open`
    poll, and the number of envelopes `taken` into that poll.
    """

    sizes: Mapping[str, int]
    poll_size: int = POLL_SIZE

    def advance(self, state: DataFrame, envelopes: DataFrame) -> DataFrame:
        """Apply a batch of valid envelopes and return the updated state."""
        open_poll_sizes = Counter(
            {row.topic: row.n for row in state.filter("part = 'taken'").collect()}
        )
        queued = _with_queue_position(envelopes)
        pending_by_topic = open_poll_sizes + Counter(queued.sizes)

        poll_index = F.floor(
            (F.col("position") + _lookup_by_topic(open_poll_sizes)) / self.poll_size
        )
        counts = explode_envelopes(
            queued.rows.select(poll_index.alias("step"), "topic", "pairs")
        ).unionByName(
            state.filter("part = 'open'").selectExpr("0L AS step", "topic", "item", "n")
        )
        is_complete = F.col("step") < _lookup_by_topic(
            {topic: n // self.poll_size for topic, n in pending_by_topic.items()}
        )
        board = build_final_boards(
            counts.filter(is_complete), self.sizes, start=state.filter("part = 'board'")
        )
        remainder_rows = [
            ("taken", topic, None, n % self.poll_size)
            for topic, n in pending_by_topic.items()
        ]
        return (
            create_small_df(state.sparkSession, remainder_rows, POLL_STATE_SCHEMA)
            .union(board.selectExpr("'board'", "topic", "item", "n"))
            .union(
                sum_counts(counts.filter(~is_complete)).selectExpr(
                    "'open'", "topic", "item", "n"
                )
            )
        )

    def boards(self, state: DataFrame) -> DataFrame:
        """Return the current boards, treating the open poll as a final partial poll."""
        return build_exact_boards(
            sum_counts(state.filter("part != 'taken'")), self.sizes
        )

    def after(self, envelopes: DataFrame) -> DataFrame:
        """Compute the boards for a full table of valid envelopes, starting from empty state."""
        return self.boards(
            self.advance(
                create_empty_df(envelopes.sparkSession, POLL_STATE_SCHEMA), envelopes
            )
        )


def audit_count_loss(
    totals: DataFrame, boards: DataFrame, board_sizes: Mapping[str, int] = BOARD_SIZES
) -> DataFrame:
    """Return the exact total, exact rank and undercount (`lost`) of each item on a board or in the exact top k."""
    exact_ranks = assign_row_numbers(
        totals, order_by_count("item"), by="topic", name="exact_rank", start=1
    ).rows
    board_entries = boards.select(
        [F.col(name).alias(f"board_{name}") for name in boards.columns]
    )
    return (
        exact_ranks.join(
            F.broadcast(board_entries),
            F.expr("topic = board_topic AND item <=> board_item"),
            "left",
        )
        .filter(
            F.isnotnull("board_rank")
            | (F.col("exact_rank") <= _lookup_by_topic(board_sizes))
        )
        .selectExpr(
            "topic", "item", "exact_rank", "n AS exact_n", "board_rank", "board_n"
        )
        .withColumn("lost", F.expr("exact_n - nvl(board_n, 0)"))
    )


def _with_queue_position(envelopes: DataFrame) -> NumberedRows:
    """Number each topic's envelopes in arrival order. Continuation parts share the position of their first part."""
    order_cols = ["arrived_at", "message_id"]
    group_key = F.expr(f"if(continues, concat('{_CONTINUATION_PREFIX}', topic), topic)")
    numbered, group_sizes = assign_row_numbers(
        envelopes.withColumn("kind", group_key), order_cols, by="kind"
    )
    first_part_counts = {
        topic: size
        for topic, size in group_sizes.items()
        if not topic.startswith(_CONTINUATION_PREFIX)
    }
    if len(first_part_counts) < len(group_sizes):
        numbered_by_topic = assign_row_numbers(
            numbered, order_cols, by="topic", name="place"
        ).rows
        numbered = numbered_by_topic.withColumn(
            "position",
            F.expr("if(continues, greatest(place - position - 1, 0), position)"),
        )
    return NumberedRows(numbered, first_part_counts)


def _lookup_by_topic(values_by_topic: Mapping[str, int]) -> Column:
    """Look up the value for the row's topic, defaulting to 0."""
    return F.coalesce(
        *(
            F.when(F.col("topic") == topic, value)
            for topic, value in values_by_topic.items()
        ),
        F.lit(0),
    )


def _materialize_spans(
    counts: DataFrame, board_sizes: Mapping[str, int], steps_per_span: int
) -> list[str]:
    """Sum the counts per step, write them partitioned by span, and return the partition paths in order."""
    output_dir = Folder(counts.sparkSession, scratch_path(counts.sparkSession, "steps"))
    step_counts = sum_counts(counts.filter(is_one_of("topic", board_sizes)), "step")
    # Rebalancing keeps the file count per span low, while still splitting spans too large for one task.
    rebalanced = step_counts.selectExpr("*", f"step DIV {steps_per_span} AS span").hint(
        "rebalance", "span"
    )
    rebalanced.write.partitionBy("span").parquet(output_dir.path)
    return [
        output_dir.child(name)
        for name in sorted(
            output_dir.names(), key=lambda name: int(name.removeprefix("span="))
        )
    ]


def _filter_by_keys(
    step_counts: DataFrame, keys: DataFrame, how: str = "semi"
) -> DataFrame:
    """Semi-join or anti-join on topic and item. `keys` must be small enough to broadcast."""
    broadcast_keys = F.broadcast(
        keys.selectExpr("topic AS listed_topic", "item AS listed_item")
    )
    return step_counts.join(
        broadcast_keys, F.expr("topic = listed_topic AND item <=> listed_item"), how
    )


def _find_new_candidates(
    step_counts: DataFrame, boards: DataFrame, board_sizes: Mapping[str, int]
) -> DataFrame:
    """Return rows for items not yet on their board, where the board isn't full or they reach its minimum count."""
    thresholds = boards.groupBy("topic").agg(
        F.when(F.count("*") >= _lookup_by_topic(board_sizes), F.min("n")).alias(
            "lowest"
        )
    )
    return (
        _filter_by_keys(step_counts, boards, "anti")
        .join(F.broadcast(thresholds), "topic", "left")
        .filter("n >= nvl(lowest, 0)")
    )


def _get_latest_boards(history: DataFrame) -> DataFrame:
    return history.filter("is_last").drop("step", "is_last")


def _replay_span(
    step_counts: DataFrame, start: DataFrame, board_sizes: Mapping[str, int]
) -> DataFrame:
    initial_counts = start.selectExpr("bigint(NULL) AS step", "topic", "item", "n")
    candidates = _find_new_candidates(step_counts, start, board_sizes).drop("lowest")
    top_candidates = top_k(
        candidates,
        max(board_sizes.values()),
        order_by_count("item"),
        by=["step", "topic"],
    ).drop("rank")
    placeholders = step_counts.selectExpr(
        "step", "topic", "string(NULL) AS item", "0L AS n"
    ).distinct()
    relevant_counts = _filter_by_keys(
        step_counts, top_candidates.unionByName(initial_counts)
    ).unionByName(placeholders)

    def replay(table: pa.Table) -> pa.Table:
        return _replay_topic(table, board_sizes)

    return (
        relevant_counts.unionByName(initial_counts)
        .groupBy("topic")
        .applyInArrow(replay, _HISTORY_SCHEMA)
    )


def _replay_topic(table: pa.Table, board_sizes: Mapping[str, int]) -> pa.Table:
    """Return one topic's board after each step. Rows with a null step hold the initial board."""
    topic = table["topic"][0].as_py()
    last_step = pc.max(table["step"]).as_py()
    sorted_table = table.sort_by("step", null_placement="at_start")
    board, history = Counter(), []
    for step, counts in groupby(
        zip(*(sorted_table[name].to_pylist() for name in ("step", "item", "n"))),
        itemgetter(0),
    ):
        board += {item: n for _, item, n in counts if n}
        top_items = sorted(
            board.items(), key=lambda entry: (-entry[1], entry[0] is None, entry[0])
        )[: board_sizes[topic]]
        board = Counter(dict(top_items))
        history += [
            (topic, rank, item, n, step, step == last_step)
            for rank, (item, n) in enumerate(top_items, 1)
        ]
    return pa.Table.from_struct_array(
        pa.array(history, pa.struct(_HISTORY_ARROW_FIELDS))
    )
