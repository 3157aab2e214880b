"""Per-shard tasks for the Pitman-Yor language model, orchestrated by `pitman_yor`.

In Chinese restaurant terms, each context (the preceding word) is a restaurant, each bigram a dish and each
occurrence a customer. Bigrams are sharded by both words, so even the most frequent context is spread evenly.
A word's statistics, as a context and in the parent restaurant, are stored in that word's shard and sent only
to the bigram shards that request them.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from moodwire.llm.packets import Arrays, pack_by_shard
from moodwire.llm.seating import RestaurantParams
from moodwire.llm.textblocks import NON_SPACE, iter_text_blocks, combine

# End-of-text token, also the first word's context, so each token is a context exactly as often as it occurs.
END = 0
_TOKENS_PER_FLUSH = 2**19
Batches = Iterator[pa.RecordBatch]


class ParentNormalizer(NamedTuple):
    """Normalization terms for one seating: a word's parent probability is `(word mass + floor) / total`."""

    floor: float
    total: float


@dataclass(frozen=True)
class ChineseRestaurantFranchise:
    """The per-context restaurants and their shared parent, partitioned into `shards` shards."""

    shards: int
    contexts: RestaurantParams
    parent: RestaurantParams
    seed: int

    def count_dishes(self, batches: Batches) -> Batches:
        """Count the bigrams in batches of text and route each partial count to its bigram's shard."""
        for context, word in _coalesce_blocks(
            pairs for _, *pairs in iter_token_pairs(batches)
        ):
            keys, context, word, customers = _sum_by_context_word(context, word, None)
            yield pack_by_shard(
                _fast_mod(keys, self.shards),
                context=context,
                word=word,
                customers=customers,
            )

    def merge_dishes(self, shard: int, given: Arrays) -> Batches:
        """Sum partial counts and initialize each bigram with one table. Singletons never change, so keep only keys.

        Send each word's shard its local frequency and its singleton bigram counts as a word and as a context.
        """
        keys, context, word, customers = _sum_by_context_word(
            given["context"], given["word"], given["customers"]
        )
        singletons = np.flatnonzero(customers == 1)
        repeated = np.flatnonzero(customers > 1)
        bigrams = _sort_records(
            {
                "context": context[repeated],
                "word": word[repeated],
                "customers": customers[repeated],
            },
            keys[repeated],
        )
        yield pack_by_shard(shard, lone=keys[singletons])
        yield pack_by_shard(shard, **bigrams, weight=bigrams["customers"].astype(float))
        words, indices = _dictionary_encode(bigrams["word"], bigrams["context"])
        yield self._report_tables(shard, words, *indices, None)

        words, (word_idx, context_idx) = _dictionary_encode(word, context)
        count = _sum_by_index(word_idx, customers, len(words))
        word_singletons, context_singletons = (
            _sum_by_index(idx[singletons], None, len(words))
            for idx in (word_idx, context_idx)
        )
        yield pack_by_shard(
            _fast_mod(words, self.shards),
            key=words,
            count=count,
            lone_served=word_singletons,
            lone_hosted=context_singletons,
        )

    def merge_words(self, shard: int, given: Arrays) -> Batches:
        """Sum partial word counts. Singleton words always have one customer and one table, so store them separately."""
        words, (word_idx,) = _dictionary_encode(given.pop("key"))
        sums = {
            name: _sum_by_index(word_idx, values, len(words))
            for name, values in given.items()
        }
        is_singleton = sums["count"] == 1
        yield pack_by_shard(shard, once=words[is_singleton])
        yield pack_by_shard(
            shard,
            key=words[~is_singleton],
            **{name: values[~is_singleton] for name, values in sums.items()},
        )
        yield pa.record_batch(
            {
                "n_once": [is_singleton.sum()],
                "n_words": [len(words)],
                "n_tokens": [sums["count"].sum()],
            }
        )

    def seat_parent(
        self, sweep: int, rate: float, sample_id: int | None, shard: int, given: Arrays
    ) -> Batches:
        """Resample the parent's table counts, treating each context table as a customer of the parent.

        Save the counts if `sample_id` is set. Send each reporting shard the weights its next sweep is conditioned on.
        """
        rng = np.random.default_rng([self.seed, sweep, shard, 0])
        requested, requesters, partial_word_tables, partial_context_tables = (
            given.pop(name) for name in ("asked", "asker", "served", "hosted")
        )
        words = _sort_records(given, given["key"])
        word_idx = _lookup_indices(requested, words["key"])
        customers = words["lone_served"] + _sum_by_index(
            word_idx, partial_word_tables, len(words["key"])
        )
        context_tables = words["lone_hosted"] + _sum_by_index(
            word_idx, partial_context_tables, len(customers)
        )
        tables = self.parent.draw_tables(customers, np.full(len(customers), rate), rng)
        mass = customers - self.parent.discount * tables
        sample_stats = (
            {}
            if sample_id is None
            else {f"tables_{sample_id}": context_tables, f"mass_{sample_id}": mass}
        )
        new_table_weights = self.contexts.draw_opening_weight(context_tables, rng)
        yield pack_by_shard(shard, **words, **sample_stats)
        yield pack_by_shard(
            requesters,
            answered=requested,
            opening=new_table_weights[word_idx],
            mass=rng.gamma(mass)[word_idx],
        )
        yield pa.record_batch(
            {"n_customers": [customers.sum()], "n_tables": [tables.sum()]}
        )

    def seat_contexts(
        self,
        sweep: int,
        normalizer: ParentNormalizer,
        sample_weight: float,
        shard: int,
        given: Arrays,
    ) -> Batches:
        """Resample each bigram's table count and subtract its discount, scaled by `sample_weight`, from `weight`."""
        rng = np.random.default_rng([self.seed, sweep, shard, 1])
        words, new_table_weights, mass = (
            given.pop(name) for name in ("answered", "opening", "mass")
        )
        bigrams = _sort_records(
            given, hash_context_word_pairs(given["context"], given["word"])
        )
        context_idx, word_idx = np.split(
            _lookup_indices(
                np.concatenate([bigrams["context"], bigrams["word"]]), words
            ),
            2,
        )
        rate = (
            new_table_weights[context_idx]
            * (mass[word_idx] + normalizer.floor)
            / normalizer.total
        )
        tables = self.contexts.draw_tables(bigrams["customers"], rate, rng)
        bigrams["weight"] -= sample_weight * self.contexts.discount * tables
        yield pack_by_shard(shard, **bigrams)
        yield self._report_tables(shard, words, word_idx, context_idx, tables)

    def _report_tables(
        self,
        shard: int,
        words: np.ndarray,
        word_idx: np.ndarray,
        context_idx: np.ndarray,
        tables: np.ndarray | None,
    ) -> pa.RecordBatch:
        """Send each word's shard its local table counts as a word and as a context. Defaults to one per bigram."""
        word_tables, context_tables = (
            _sum_by_index(idx, tables, len(words)) for idx in (word_idx, context_idx)
        )
        requesters = np.full(len(words), shard)
        return pack_by_shard(
            _fast_mod(words, self.shards),
            asked=words,
            asker=requesters,
            served=word_tables,
            hosted=context_tables,
        )


@dataclass(frozen=True)
class Scorer:
    """Scores tokens using the sampled seatings of a `ChineseRestaurantFranchise`, and using its unigram counts alone.

    `spread` holds hot bigrams whose tokens would overload a single shard. They are replicated to every shard.
    """

    franchise: ChineseRestaurantFranchise
    samples: list[ParentNormalizer]
    spread: Arrays
    n_tokens: int
    n_words: int

    def send_tokens(
        self, n_cohorts: int, pass_id: int, n_passes: int, batches: Batches
    ) -> Batches:
        """Route tokens to their bigram's shard if it belongs to this pass. Each document cohort has its own shards."""
        n_shards = self.franchise.shards
        hot_keys = pd.Index(
            hash_context_word_pairs(self.spread["context"], self.spread["word"])
        )
        in_pass = np.arange(n_shards) % n_passes == pass_id

        def filter_to_pass(
            document: np.ndarray, context: np.ndarray, word: np.ndarray
        ) -> list[np.ndarray]:
            keys = hash_context_word_pairs(context, word)
            selected_idx = np.flatnonzero(in_pass[_fast_mod(keys, n_shards)])
            return [column[selected_idx] for column in (keys, document, context, word)]

        for keys, document, context, word in _coalesce_blocks(
            filter_to_pass(*block) for block in iter_token_pairs(batches)
        ):
            shard = _fast_mod(keys, n_shards)
            hot_idx = np.flatnonzero(hot_keys.get_indexer(keys) >= 0)
            shard[hot_idx] = pass_id + n_passes * _fast_mod(
                document[hot_idx], max(1, in_pass.sum())
            )
            shard += n_shards * _fast_mod(document >> 32, n_cohorts)
            yield pack_by_shard(shard, document=document, after=context, token=word)

    def ask_words(self, shard: int, given: Arrays) -> Batches:
        """Request statistics from the word shards for every token and context in this shard."""
        words, _ = _dictionary_encode(given["after"], given["token"])
        yield pack_by_shard(
            _fast_mod(words, self.franchise.shards),
            asked=words,
            asker=np.full(len(words), shard),
        )

    def answer(self, shard: int, given: Arrays) -> Batches:
        """Send word statistics to the requesting shards, skipping out-of-vocabulary words."""
        requested, requesters, singleton_words = (
            given.pop(name) for name in ("asked", "asker", "once")
        )
        repeated_words = given.pop("key")
        word_idx = np.minimum(
            _lookup_indices(
                requested, np.concatenate([repeated_words, singleton_words])
            ),
            len(repeated_words),
        )
        singleton_stats = {
            name: 1 - self.franchise.parent.discount if name.startswith("mass") else 1
            for name in given
        }
        word_stats = {
            name: np.append(values, singleton_stats[name])[word_idx[word_idx >= 0]]
            for name, values in given.items()
        }
        yield pack_by_shard(
            requesters[word_idx >= 0], key=requested[word_idx >= 0], **word_stats
        )

    def score_tokens(self, shard: int, given: Arrays) -> Batches:
        """Sum this shard's token scores by document. Unknown words and bigrams map to a zero appended to each column."""
        context_idx, word_idx = np.split(
            _lookup_indices(
                np.concatenate([given["after"], given["token"]]), given["key"]
            ),
            2,
        )
        params = self.franchise.contexts
        counts = np.append(given["count"], 0)
        new_table_weights, parent_probs = [], []
        for sample_id, normalizer in enumerate(self.samples):
            new_table_weights.append(
                params.strength
                + params.discount * np.append(given[f"tables_{sample_id}"], 0)
            )
            parent_probs.append(
                (np.append(given[f"mass_{sample_id}"], 0) + normalizer.floor)
                / normalizer.total
            )
        per_sample = np.column_stack(new_table_weights).take(
            context_idx, 0
        ), np.column_stack(parent_probs).take(word_idx, 0)
        weight = self._seated_weights(given) + np.einsum("ij,ij->i", *per_sample) / len(
            self.samples
        )
        documents, (document_idx,) = _dictionary_encode(given["document"])
        unigram_log_probs = np.log10(
            (counts + 0.5) / (self.n_tokens + 0.5 * (self.n_words + 1))
        )
        per_token = {
            "n_tokens": np.ones(len(weight)),
            "n_known": word_idx >= 0,
            "n_ends": given["token"] == END,
            "unigram_score": unigram_log_probs[word_idx],
            "score": np.log10(weight / (params.strength + counts[context_idx])),
        }
        sums = {
            name: np.bincount(document_idx, values).astype(float)
            for name, values in per_token.items()
        }
        n_shards = self.franchise.shards
        yield pack_by_shard(
            shard // n_shards * n_shards + documents % n_shards,
            document=documents,
            **sums,
        )

    def _seated_weights(self, given: Arrays) -> np.ndarray:
        """Return each token's bigram count minus the discount times that bigram's mean table count."""
        local_keys, hot_keys = (
            hash_context_word_pairs(bigrams["context"], bigrams["word"])
            for bigrams in (given, self.spread)
        )
        is_remote = _lookup_indices(hot_keys, local_keys) < 0
        known_keys = np.concatenate([hot_keys[is_remote], local_keys, given["lone"]])
        singleton_weights = np.full(
            len(given["lone"]), 1 - self.franchise.contexts.discount
        )
        weights = np.concatenate(
            [self.spread["weight"][is_remote], given["weight"], singleton_weights, [0]]
        )
        return weights[
            _lookup_indices(
                hash_context_word_pairs(given["after"], given["token"]), known_keys
            )
        ]


def heavy_dishes(min_weight: float, shard: int, given: Arrays) -> Batches:
    """Yield the bigrams whose weight exceeds `min_weight` as unpacked rows."""
    yield pa.record_batch(
        {name: values[given["weight"] > min_weight] for name, values in given.items()}
    )


def sum_by_document(shard: int, given: Arrays) -> Batches:
    """Sum the per-shard results for each document and yield them as unpacked rows."""
    documents, (document_idx,) = _dictionary_encode(given.pop("document"))
    yield pa.record_batch(
        {
            "document": documents,
            **{
                name: np.bincount(document_idx, values)
                for name, values in given.items()
            },
        }
    )


def hash_context_word_pairs(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Hash each (context, word) pair to a 64-bit bigram key."""
    return combine(context.view(np.uint64), word.view(np.uint64)).view(np.int64)


def iter_token_pairs(
    batches: Batches,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Tokenize (`document`, `text`) rows and yield each token's document, context and hash, one block at a time."""
    for batch in batches:
        for rows, block in iter_text_blocks(batch["text"]):
            words = block.lowered().words(NON_SPACE)
            tokens = np.insert(words.hashes().view(np.int64), words.bounds[1:], END)
            yield np.repeat(
                batch["document"][rows].to_numpy(), words.counts() + 1
            ), np.roll(tokens, 1), tokens


def _coalesce_blocks(blocks: Iterable[list[np.ndarray]]) -> Iterator[list[np.ndarray]]:
    """Concatenate consecutive blocks into batches that fill many packets but still fit in a task's memory."""
    pending, size = [], 0
    for columns in blocks:
        pending, size = [*pending, columns], size + len(columns[0])
        if size >= _TOKENS_PER_FLUSH:
            yield [np.concatenate(column) for column in zip(*pending)]
            pending, size = [], 0
    if size:
        yield [np.concatenate(column) for column in zip(*pending)]


def _fast_mod(values: np.ndarray, divisor: int) -> np.ndarray:
    """Compute `values % divisor` using floor division, which NumPy vectorizes."""
    return values - values // divisor * divisor


def _dictionary_encode(*arrays: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the distinct values across `arrays`, and each array encoded as indices into those values."""
    values = np.concatenate(arrays)
    codes, distinct = pd.factorize(values, size_hint=len(values) // 8)
    return distinct, np.split(
        codes, np.cumsum([len(array) for array in arrays[:-1]], dtype=np.int64)
    )


def _lookup_indices(keys: np.ndarray, known_keys: np.ndarray) -> np.ndarray:
    """Return the index of each key in `known_keys`, or -1 if absent. `known_keys` must be unique."""
    return pd.Index(known_keys).get_indexer(keys)


def _sum_by_index(
    indices: np.ndarray, values: np.ndarray | None, size: int
) -> np.ndarray:
    return np.bincount(indices, values, size).astype(np.int64)


def _sum_by_context_word(
    context: np.ndarray, word: np.ndarray, values: np.ndarray | None
) -> tuple[np.ndarray, ...]:
    """Return the key, context, word and sum of `values` for each distinct bigram."""
    codes, keys = pd.factorize(hash_context_word_pairs(context, word))
    representative_idx = np.empty(len(keys), np.intp)
    representative_idx[codes] = np.arange(len(codes))
    return (
        keys,
        context[representative_idx],
        word[representative_idx],
        _sum_by_index(codes, values, len(keys)),
    )


def _sort_records(records: Arrays, keys: np.ndarray) -> Arrays:
    """Sort records by key so random draws don't depend on arrival order, which can change after executor loss."""
    order = np.argsort(keys, kind="stable")
    return {name: values[order] for name, values in records.items()}
