"""Use shared n-grams to find all candidate pairs of word sequences for an edit similarity threshold.

A sequence of n words, padded at both ends, has n + q - 1 n-grams of length q. One edit affects at most q of
them (Ukkonen, 1992), so similar sequences share all the others. Both filters rely on this bound and have no
false negatives. N-grams are compared by hash, so collisions can only add candidates.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodwire.llm.frames import store
from moodwire.llm.grouping import filter_shared_buckets

# Words and n-grams are several times larger than their text, so they are shuffled one hash bucket at a time.
_WORD_SHARES, _GRAM_SHARES = 2, 4
# Longer n-grams are rarer, but filter poorly once the allowed edits can affect more than this fraction of them.
_MAX_AFFECTED_GRAM_RATIO = 0.7
_BITMAP_FIELDS = [f"bits{n}" for n in range(16)]
# Further repeats of a word map to the same bit, which only loosens the bound.
_MAX_TRACKED_REPEATS = 8


class NgramFilter:
    """Finds candidates for `min_similarity`. Rows need `words`, an array of 64-bit hashes, and its size `n_words`."""

    def __init__(self, min_similarity: float):
        self._edits_per_word = 1 - min_similarity
        self._width = next(
            (
                width
                for width in (3, 2)
                if width * self._edits_per_word <= _MAX_AFFECTED_GRAM_RATIO
            ),
            1,
        )

    def without_loners(self, df: DataFrame) -> DataFrame:
        """Return each `node` that has multiple `copies`, or few enough unique n-grams that it `may_resemble` another.

        `df` should be materialized. N-grams that occur only in copies of one node still count as unique.
        """
        counts_df = _process_in_hash_buckets(
            self._grams(df, "node"), "bucket", _GRAM_SHARES, _count_unique_ngrams
        )
        combined_df = df.select("node", "n_words").unionByName(
            counts_df, allowMissingColumns=True
        )
        agg_exprs = (
            "max(n_words) AS n_words",
            "count(n_words) AS copies",
            "nvl(sum(count), 0) AS n_unique",
        )
        nodes_df = combined_df.groupBy("node").agg(*map(F.expr, agg_exprs))
        flagged_df = nodes_df.withColumn(
            "may_resemble", F.col("n_unique") <= self._spare()
        )
        return store(flagged_df.filter("may_resemble OR copies > 1").drop("n_unique"))

    def rare_gram_members(
        self, distinct_df: DataFrame, *extra_columns: str
    ) -> DataFrame:
        """Assign each `node` to a `bucket` for each of its rarest n-grams (prefix filtering, Xiao et al., 2008).

        The prefix has one more n-gram than a similar node can lack, so similar nodes share the bucket of their rarest
        common n-gram. `shareable` counts a node's n-grams from that one onward, an upper bound on the overlap.
        """
        shared_df = filter_shared_buckets(
            self._grams(distinct_df, "node", "n_words", *extra_columns)
        )
        frequency_window = Window.partitionBy("node").orderBy(
            F.desc("bucket_size"), "bucket"
        )
        ranked_df = shared_df.withColumn(
            "shareable", F.row_number().over(frequency_window)
        )
        prefix_df = ranked_df.filter(
            F.col("shareable") >= self.n_grams(F.col("n_words")) - self._spare()
        )
        return prefix_df.groupBy("node", "n_words", *extra_columns, "bucket").agg(
            F.max("shareable").alias("shareable")
        )

    def n_grams(self, n_words: Column, n_edits: Column | int = 0) -> Column:
        """Return the minimum number of n-grams left intact after `n_edits` edits to `n_words` words."""
        return n_words + (self._width - 1) - self._width * n_edits

    def _spare(self) -> Column:
        """Return the maximum number of a row's n-grams that a similar row, shorter or longer, can lack."""
        return F.floor(self._width * (F.col("n_words") * self._edits_per_word + 1e-5))

    def _grams(self, df: DataFrame, *columns: str) -> DataFrame:
        starts_df = df.selectExpr(
            *columns,
            "words",
            f"explode(sequence({1 - self._width}, n_words - 1)) AS start",
        )
        hash_exprs = (
            f"shiftrightunsigned(coalesce(get(words, start + {n}), 0L), {n})"
            for n in range(self._width)
        )
        return starts_df.selectExpr(*columns, f"{' ^ '.join(hash_exprs)} AS bucket")


def with_words(nodes_df: DataFrame, words_df: DataFrame) -> DataFrame:
    """Join each node to the `words` of one matching row in the materialized `words_df`."""

    def join_bucket(bucket_df: DataFrame) -> DataFrame:
        return bucket_df.join(nodes_df.hint("shuffle_hash"), "node").dropDuplicates(
            ["node"]
        )

    return _process_in_hash_buckets(
        words_df.select("node", "words"), "node", _WORD_SHARES, join_bucket
    )


def build_word_bitmaps(distinct_df: DataFrame) -> DataFrame:
    """Build a 1,024-bit bitmap `bag` for each `node`, hashing every word and each of its repeats to a bit."""
    sorted_df = distinct_df.selectExpr(
        "node", "explode(array(sort_array(words))) AS words"
    )
    repeat_expr = " + ".join(
        f"int(get(words, place - {n + 1}) <=> word)"
        for n in range(_MAX_TRACKED_REPEATS)
    )
    bit_expr = f"pmod(hash(word, {repeat_expr}), {64 * len(_BITMAP_FIELDS)}) AS bit"
    bits_df = sorted_df.selectExpr(
        "*", "posexplode(words) AS (place, word)"
    ).selectExpr("node", bit_expr)
    fields = (
        f"bit_or(if(bit DIV 64 = {n}, shiftleft(1L, bit), 0L)) AS {name}"
        for n, name in enumerate(_BITMAP_FIELDS)
    )
    return bits_df.groupBy("node").agg(F.expr(f"struct({', '.join(fields)}) AS bag"))


def unmatched_words_lower_bound(bitmap: Column, other: Column) -> Column:
    """Return a lower bound on the words in `bitmap` but not `other`, one edit each. See `build_word_bitmaps`."""
    return sum(
        F.bit_count(bitmap[name].bitwiseAND(F.bitwise_not(other[name])))
        for name in _BITMAP_FIELDS
    )


def _process_in_hash_buckets(
    df: DataFrame,
    hash_column: str,
    n_buckets: int,
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    bucket_dfs = (
        df.filter(F.pmod(hash_column, F.lit(n_buckets)) == bucket_id)
        for bucket_id in range(n_buckets)
    )
    return reduce(
        DataFrame.union, (store(transform(bucket_df)) for bucket_df in bucket_dfs)
    )


def _count_unique_ngrams(grams: DataFrame) -> DataFrame:
    node_ranges_df = grams.groupBy("bucket").agg(
        F.min("node").alias("node"), F.max("node").alias("last_node")
    )
    return node_ranges_df.filter("node = last_node").groupBy("node").count()
