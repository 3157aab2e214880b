"""Term lookups against a vocabulary that is too large to broadcast, without shuffling one row per token.

Texts are hashed into chunks. Each chunk joins only its distinct terms to the vocabulary, so no term is a hot key.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_TEXTS_PER_CHUNK = 25_000
_CHUNK_KEYS = ["task", "tokenizer", "piece"]
_ENTRIES_TYPE = "array<struct<index: bigint, n: bigint, idf: double>>"


def index_in_chunks(
    docs: DataFrame,
    vocab: DataFrame,
    suffixes: Sequence[str],
    num_texts: int,
    num_tasks: int,
) -> DataFrame:
    """Replace each text's `terms` with sorted `entries`, emitting one row per position (`place`) in `suffixes`.

    `docs` holds roughly `num_texts` texts, and also has `row_id`, `tokenizer` and `task`, one of `num_tasks` partition
    IDs. `vocab` has `tokenizer`, `term`, and an `index` and `idf` per suffix. Terms without an index are skipped.
    """

    def index_chunk(
        rows: pa.Table,
        chunk_vocab: pa.Table,
        row_idx: np.ndarray,
        vocab_idx: np.ndarray,
    ) -> pa.Table:
        tables = []
        for position, suffix in enumerate(suffixes):
            entries = _build_entries(
                len(rows),
                row_idx,
                vocab_idx,
                chunk_vocab[f"index{suffix}"],
                chunk_vocab[f"idf{suffix}"],
            )
            with_position = rows.append_column(
                "place", pa.array(np.full(len(rows), position, np.int32))
            )
            tables.append(with_position.append_column("entries", entries))
        return pa.concat_tables(tables)

    schema = (
        docs.drop("terms")
        .selectExpr("*", "0 AS place", f"cast(NULL AS {_ENTRIES_TYPE}) AS entries")
        .schema
    )
    return look_up_in_chunks(
        docs, vocab, num_texts, num_tasks, index_chunk, schema.toNullable()
    )


def look_up_in_chunks(
    docs: DataFrame,
    vocab: DataFrame,
    num_texts: int,
    num_tasks: int,
    func: Callable[..., pa.Table],
    schema: StructType,
) -> DataFrame:
    """Call `func` with each chunk's rows (without `terms`), its vocabulary, and each matched token's position in both.

    The tables are keyed as in `index_in_chunks`. Texts are tokenized and shuffled once: both consumers of the chunks
    read all columns, so Spark reuses the exchange. Terms contain no spaces, and are shuffled as one string per text.
    """
    chunk_id = F.pmod(
        F.xxhash64(F.lit("piece"), "row_id"),
        F.lit(num_texts // (num_tasks * _TEXTS_PER_CHUNK) + 1),
    )
    chunks = docs.withColumns(
        {"terms": F.array_join("terms", " "), "piece": chunk_id}
    ).repartitionById(num_tasks, "task")

    def get_distinct_terms(rows: pa.Table) -> pa.Table:
        terms = pc.unique(pc.list_flatten(pc.split_pattern(rows["terms"], " ")))
        return pa.table(
            {
                **{name: pa.repeat(rows[name][0], len(terms)) for name in _CHUNK_KEYS},
                "term": terms,
            }
        )

    def process_chunk(rows: pa.Table, chunk_vocab: pa.Table) -> pa.Table:
        terms = pc.split_pattern(rows["terms"], " ")
        row_idx = np.repeat(
            np.arange(len(rows)), pc.list_value_length(terms).to_numpy()
        )
        matches = (
            pc.index_in(pc.list_flatten(terms), chunk_vocab["term"].combine_chunks())
            .fill_null(-1)
            .to_numpy()
        )
        return func(
            rows.drop_columns(["terms", "piece"]),
            chunk_vocab,
            row_idx[matches >= 0],
            matches[matches >= 0],
        )

    terms_schema = chunks.selectExpr(*_CHUNK_KEYS, "terms AS term").schema.toNullable()
    chunk_terms = chunks.groupBy(*_CHUNK_KEYS).applyInArrow(
        get_distinct_terms, terms_schema
    )
    matched = chunk_terms.join(vocab, ["tokenizer", "term"]).repartitionById(
        num_tasks, "task"
    )
    return (
        chunks.groupBy(*_CHUNK_KEYS)
        .cogroup(matched.groupBy(*_CHUNK_KEYS))
        .applyInArrow(process_chunk, schema)
    )


def _build_entries(
    num_rows: int,
    row_idx: np.ndarray,
    vocab_idx: np.ndarray,
    index: pa.ChunkedArray,
    idf: pa.ChunkedArray,
) -> pa.Array:
    """Build each row's entries from every token's row (`row_idx`) and position in `index` and `idf` (`vocab_idx`)."""
    index = index.fill_null(-1).to_numpy()
    idf = idf.to_numpy()
    order = np.argsort(index)
    width = max(len(index), 1)
    cells, n = np.unique(
        (row_idx * width + np.argsort(order)[vocab_idx])[index[vocab_idx] >= 0],
        return_counts=True,
    )
    term = order[cells % width]
    entries = pa.StructArray.from_arrays(
        [index[term], n, idf[term]], ["index", "n", "idf"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(cells, np.arange(num_rows + 1) * width), entries
    )
