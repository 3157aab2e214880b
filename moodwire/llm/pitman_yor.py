"""A hierarchical Pitman-Yor word bigram language model (Teh, 2006) for scoring documents by perplexity.

In the Chinese restaurant franchise representation, each context word has a restaurant whose dishes are the words
that follow it. All contexts back off to a shared parent restaurant, whose base distribution is uniform over the
vocabulary plus one unknown token. Each Gibbs sweep resamples all seating arrangements in parallel, conditioned on
weights drawn from the previous state. A token's predictive probability is averaged over the retained samples.

Texts are split on ASCII whitespace, with A-Z lowercased and an end-of-text token appended. Tokens are compared by
64-bit hash. No unigrams or bigrams are pruned: the model is a set of sharded DataFrames that grow with the corpus,
and only a few totals and a bounded list of the most frequent bigrams are collected to the driver.
"""

import itertools
import math
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from moodwire.llm.frames import Checkpoints, store
from moodwire.llm.franchise import (
    ChineseRestaurantFranchise,
    ParentNormalizer,
    Scorer,
    heavy_dishes,
    sum_by_document,
)
from moodwire.llm.packets import (
    Arrays,
    build_packet_schema,
    select_packets,
    apply_per_shard,
)
from moodwire.llm.seating import RestaurantParams

# Record schemas. A dish's weight is its customer count minus the discount times its mean table count.
_DISH_SCHEMA = "context long, word long, customers long"
_SEATED_DISH_SCHEMA = f"{_DISH_SCHEMA}, weight double"
_WEIGHTED_DISH_SCHEMA = "context long, word long, weight double"
_SINGLETON_DISH_SCHEMA = "lone long"
_WORD_COUNT_SCHEMA = "key long, count long"
_SINGLETON_TABLES_SCHEMA = "lone_served long, lone_hosted long"
_SINGLE_OCCURRENCE_SCHEMA = "once long"
_REQUEST_SCHEMA = "asked long, asker long"
_REPORT_SCHEMA = f"{_REQUEST_SCHEMA}, served long, hosted long"
_RESPONSE_SCHEMA = "answered long, opening double, mass double"
_DOCUMENT_TOTALS_SCHEMA = "document long, n_tokens double, n_known double, n_ends double, unigram_score double, score double"
_MAX_HOT_DISHES = 2**16


@dataclass(frozen=True)
class PitmanYor:
    """Estimator for a `PitmanYorModel`. Runs `burn_in` Gibbs sweeps, then averages over `samples` more.

    Each task processes one shard of about `shard_bytes` of text, and there are at least `min_shards` shards.
    """

    contexts: RestaurantParams = RestaurantParams()
    parent: RestaurantParams = RestaurantParams()
    burn_in: int = 2
    samples: int = 3
    seed: int = 0
    shard_bytes: int = 6 * 2**20
    min_shards: int = 64

    def __post_init__(self):
        if self.samples < 1 or self.burn_in < 0:
            raise ValueError(
                "a model needs at least one sample, after a burn-in of 0 sweeps or more"
            )

    def fit(self, documents: DataFrame) -> "PitmanYorModel":
        """Fit deterministically on the `text` of every row, including duplicates. Null text is treated as empty."""
        texts = documents.select(F.lit(0).alias("document"), "text")
        num_shards = max(
            self.min_shards, math.ceil(_count_text_bytes(texts) / self.shard_bytes)
        )
        franchise = ChineseRestaurantFranchise(
            num_shards, self.contexts, self.parent, self.seed
        )
        dish_counts = texts.mapInArrow(
            franchise.count_dishes, build_packet_schema(_DISH_SCHEMA)
        )
        schemas = (
            _SEATED_DISH_SCHEMA,
            _SINGLETON_DISH_SCHEMA,
            _REPORT_SCHEMA,
            _WORD_COUNT_SCHEMA,
            _SINGLETON_TABLES_SCHEMA,
        )
        checkpoints = Checkpoints(documents.sparkSession)
        merged = checkpoints.save(
            apply_per_shard(
                franchise.merge_dishes, build_packet_schema(*schemas), dish_counts
            )
        )

        word_counts = select_packets(
            merged, _WORD_COUNT_SCHEMA, _SINGLETON_TABLES_SCHEMA
        )
        total_cols = "n_once", "n_words", "n_tokens"
        word_schema = build_packet_schema(
            _WORD_COUNT_SCHEMA,
            _SINGLETON_TABLES_SCHEMA,
            _SINGLE_OCCURRENCE_SCHEMA,
            totals=total_cols,
        )
        words = store(apply_per_shard(franchise.merge_words, word_schema, word_counts))
        n_singletons, vocab_size, n_tokens = _totals(words, *total_cols)

        dishes, sampled_words, samples = self._sample(
            franchise, merged, words, n_singletons, vocab_size
        )
        scorer = Scorer(
            franchise,
            samples,
            _select_hot_dishes(dishes, n_tokens / num_shards / 16),
            n_tokens,
            vocab_size,
        )
        singleton_dishes = checkpoints.save(
            select_packets(merged, _SINGLETON_DISH_SCHEMA)
        )
        singleton_words = select_packets(words, _SINGLE_OCCURRENCE_SCHEMA)
        return PitmanYorModel(
            self, scorer, dishes, singleton_dishes, sampled_words, singleton_words
        )

    def _sample(
        self,
        franchise: ChineseRestaurantFranchise,
        dishes: DataFrame,
        words: DataFrame,
        n_singletons: int,
        vocab_size: int,
    ) -> tuple[DataFrame, DataFrame, list[ParentNormalizer]]:
        """Alternately resample the parent and context levels. Intermediate states also carry messages between them."""
        dish_checkpoints = Checkpoints(dishes.sparkSession)
        word_checkpoints = Checkpoints(dishes.sparkSession)
        rng = np.random.default_rng(self.seed)
        n_tables = vocab_size
        samples = []
        sample_fields = []
        for sweep in itertools.count():
            word_state = select_packets(
                words, _WORD_COUNT_SCHEMA, _SINGLETON_TABLES_SCHEMA, *sample_fields
            )
            sample_index = len(samples) if sweep > self.burn_in else None
            sample_fields += (
                []
                if sample_index is None
                else [f"tables_{sample_index} long, mass_{sample_index} double"]
            )
            rate = self.parent.draw_opening_weight(n_tables, rng) / (vocab_size + 1)
            parent_schema = build_packet_schema(
                _WORD_COUNT_SCHEMA,
                _SINGLETON_TABLES_SCHEMA,
                *sample_fields,
                _RESPONSE_SCHEMA,
                totals=["n_customers", "n_tables"],
            )
            resample_parent = partial(franchise.seat_parent, sweep, rate, sample_index)
            words = word_checkpoints.save(
                apply_per_shard(
                    resample_parent,
                    parent_schema,
                    word_state,
                    select_packets(dishes, _REPORT_SCHEMA),
                )
            )

            n_customers, n_tables = (
                n_singletons + total
                for total in _totals(words, "n_customers", "n_tables")
            )
            base_mass = (self.parent.strength + self.parent.discount * n_tables) / (
                vocab_size + 1
            )
            normalizer = ParentNormalizer(base_mass, self.parent.strength + n_customers)
            samples += [] if sample_index is None else [normalizer]
            if len(samples) == self.samples:
                dishes, words = select_packets(
                    dishes, _WEIGHTED_DISH_SCHEMA
                ), select_packets(words, _WORD_COUNT_SCHEMA, *sample_fields)
                return (
                    dish_checkpoints.save(dishes),
                    word_checkpoints.save(words),
                    samples,
                )

            resample_contexts = partial(
                franchise.seat_contexts,
                sweep,
                normalizer,
                (sweep >= self.burn_in) / self.samples,
            )
            inputs = select_packets(dishes, _SEATED_DISH_SCHEMA), select_packets(
                words, _RESPONSE_SCHEMA
            )
            dishes = dish_checkpoints.save(
                apply_per_shard(
                    resample_contexts,
                    build_packet_schema(_SEATED_DISH_SCHEMA, _REPORT_SCHEMA),
                    *inputs,
                )
            )


@dataclass(frozen=True)
class PitmanYorModel:
    """A fitted model: materialized packets of bigrams (dishes) and words, with singletons stored separately."""

    settings: PitmanYor
    scorer: Scorer
    dishes: DataFrame
    lone_dishes: DataFrame
    words: DataFrame
    lone_words: DataFrame

    @property
    def training_tokens(self) -> int:
        """The number of tokens in the training data."""
        return self.scorer.n_tokens

    def score(self, documents: DataFrame, waves: int = 4) -> DataFrame:
        """Return `doc_id`, `n_tokens`, `n_known`, `unigram_score`, `score` and `perplexity` for each document.

        `score` is the text's log10 probability, and `unigram_score` is the same under a unigram baseline with
        add-0.5 smoothing. A null or empty text contains only the end-of-text token. A model fitted on no data
        maps every token to the unknown token, with probability 1. Rows with null or duplicate ids are scored
        normally, and other columns are ignored.

        Shards are processed in `waves` passes. More passes rescan the texts more often but use less shuffle disk.
        """
        texts = documents.select(
            "doc_id", F.xxhash64("doc_id", "text").alias("document"), "text"
        )
        # Replicate the shards so that a corpus much larger than the training set does not overload them.
        num_replicas = max(
            1,
            round(
                _count_text_bytes(texts)
                / (self.scorer.franchise.shards * self.settings.shard_bytes)
            ),
        )
        partial_sums = [
            store(self._sum_wave(texts.drop("doc_id"), num_replicas, wave, waves))
            for wave in range(waves)
        ]
        sum_exprs = (
            F.sum(name).alias(name) for name in partial_sums[0].drop("document").columns
        )
        doc_totals = (
            reduce(lambda a, b: a.union(b), partial_sums)
            .groupBy("document")
            .agg(*sum_exprs)
        )
        return (
            texts.drop("text")
            .join(doc_totals, "document")
            .selectExpr(
                "doc_id",
                "CAST(n_tokens / n_ends AS long) AS n_tokens",
                "CAST(n_known / n_ends AS long) AS n_known",
                "unigram_score / n_ends AS unigram_score",
                "score / n_ends AS score",
                "power(10, -score / n_tokens) AS perplexity",
            )
        )

    def _sum_wave(
        self, texts: DataFrame, num_replicas: int, wave: int, waves: int
    ) -> DataFrame:
        route_tokens = partial(self.scorer.send_tokens, num_replicas, wave, waves)
        tokens = texts.mapInArrow(
            route_tokens, build_packet_schema("document long, after long, token long")
        )
        requests = apply_per_shard(
            self.scorer.ask_words, build_packet_schema(_REQUEST_SCHEMA), tokens
        )
        words = apply_per_shard(
            self.scorer.answer, self.words.schema, self.words, self.lone_words, requests
        )
        num_shards = self.scorer.franchise.shards
        replica_shard = F.explode(
            F.sequence(
                "shard",
                F.lit(num_replicas * num_shards - 1),
                F.lit(num_shards).cast("long"),
            )
        )
        wave_dishes = (
            df.filter(F.col("shard") % waves == wave)
            for df in (self.dishes, self.lone_dishes)
        )
        dishes = [df.withColumn("shard", replica_shard) for df in wave_dishes]
        scores = apply_per_shard(
            self.scorer.score_tokens,
            build_packet_schema(_DOCUMENT_TOTALS_SCHEMA),
            tokens,
            words,
            *dishes,
        )
        return apply_per_shard(
            sum_by_document, StructType.fromDDL(_DOCUMENT_TOTALS_SCHEMA), scores
        )


def _count_text_bytes(texts: DataFrame) -> int:
    return texts.selectExpr("coalesce(sum(octet_length(text)), 0) + count(*)").first()[
        0
    ]


def _totals(df: DataFrame, *columns: str) -> list[int]:
    return [total or 0 for total in df.agg(*map(F.sum, columns)).first()]


def _select_hot_dishes(dishes: DataFrame, min_weight: float) -> Arrays:
    """Collect the hot bigrams to replicate to every shard. This affects where tokens are scored, not their scores."""
    candidates = apply_per_shard(
        partial(heavy_dishes, min_weight),
        StructType.fromDDL(_WEIGHTED_DISH_SCHEMA),
        dishes,
    )
    top_dishes = candidates.orderBy(F.desc("weight")).limit(_MAX_HOT_DISHES).toArrow()
    return {name: top_dishes[name].to_numpy() for name in top_dishes.column_names}
