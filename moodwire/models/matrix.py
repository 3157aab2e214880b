"""Build document-term matrices for multiple training problems at once.

A *problem* pairs a tokenizer with a training set, such as all rows outside a fold. Each problem has
its own vocabulary, fitted on its training rows only. A grid search has dozens of problems, so they
share one DataFrame with a `problem` column and are all processed in each pass over the data.
"""

import math
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from moodwire.models.indexing import index_in_chunks, look_up_in_chunks
from moodwire.operators.lookup import LookupTable
from moodwire.operators.ranking import assign_row_numbers
from moodwire.operators.terms import LOWER_CASE, Tokenizer, inverse_document_frequency
from moodwire.session import run_in_parallel
from moodwire.sources.folders import materialize

Weighting = Literal["tfidf", "counts"]
WEIGHTINGS: tuple[Weighting, ...] = ("tfidf", "counts")

# Matrix rows per task: the minimum amortizes task overhead, and the maximum keeps a task within memory.
_MIN_TASK_ROWS, _MAX_TASK_ROWS = 4_000, 200_000

_VALUES = {
    "counts": "cast(entries.n AS array<double>)",
    "tfidf": """
        aggregate(entries, 0D, (squares, e) -> squares + e.n * e.idf * e.n * e.idf,
                  squares -> transform(entries, e -> e.n * e.idf / sqrt(squares)))
    """,
}


@dataclass(frozen=True)
class Features:
    """Text vectorization settings: a tokenizer, and either L2-normalized `tfidf` weights or raw term `counts`."""

    weighting: Weighting = "tfidf"
    tokenizer: Tokenizer = LOWER_CASE

    def __post_init__(self) -> None:
        if self.weighting not in WEIGHTINGS:
            raise ValueError(
                f"weighting must be one of {WEIGHTINGS}, not {self.weighting!r}"
            )


class MatrixShape(NamedTuple):
    """The number of training rows and feature columns in a problem."""

    rows: int
    width: int


@dataclass(frozen=True)
class Matrix:
    """Sparse rows `(problem, row_id, label, held_out, indices, values)`, and each problem's shape."""

    rows: DataFrame
    shapes: Mapping[int, MatrixShape]

    @property
    def training_rows(self) -> DataFrame:
        """The rows in the training set."""
        return self.rows.filter("NOT held_out")

    @property
    def held_out_rows(self) -> DataFrame:
        """The rows in the validation set."""
        return self.rows.filter("held_out")

    def only(self, problems: Collection[int]) -> "Matrix":
        """Filter the matrix to the given problems."""
        rows = self.rows.filter(f"problem IN ({', '.join(map(str, problems))})")
        return Matrix(rows, {problem: self.shapes[problem] for problem in problems})


@dataclass(frozen=True)
class TermMatrix:
    """The vocabularies `(problem, term, index, doc_freq, idf)` and the unweighted matrix rows."""

    vocabulary: DataFrame
    rows: DataFrame
    shapes: Mapping[int, MatrixShape]

    def weighted(self, weighting: Weighting) -> Matrix:
        """Return the matrix with the given term weighting applied."""
        return Matrix(_apply_weighting(self.rows, weighting), self.shapes)

    def stored(self) -> "TermMatrix":
        """Return a copy with its rows materialized to avoid recomputing them on each read."""
        return replace(self, rows=materialize(self.rows))


def build_term_matrix(
    examples: DataFrame, tokenizers: Sequence[Tokenizer], folds: int = 1
) -> TermMatrix:
    """Fit vocabularies on `(row_id, text, label)` examples and use them to index every document.

    If `folds` > 1, the examples need a `fold` column, and problem t * folds + f uses tokenizer t
    and holds out fold f. Otherwise, problem t trains on all rows.
    """
    spark = examples.sparkSession
    docs = examples.select(
        "row_id", "text", "label", "fold" if folds > 1 else F.lit(-1).alias("fold")
    )
    tokenized_dfs = [
        tokenizer.term_lists(docs, "row_id", "label", "fold")
        for tokenizer in tokenizers
    ]
    doc_freqs = reduce(
        DataFrame.unionByName,
        (
            _compute_doc_freqs(df, t * folds, folds)
            for t, df in enumerate(tokenized_dfs)
        ),
    )
    indexed, fold_sizes = run_in_parallel(
        spark,
        [
            lambda: assign_row_numbers(doc_freqs, ["term"], by="problem", name="index"),
            lambda: dict(docs.groupBy("fold").count().collect()),
        ],
    )
    num_docs = sum(fold_sizes.values())
    num_problems = len(tokenizers) * folds
    shapes = {
        p: MatrixShape(num_docs - fold_sizes.get(p % folds, 0), indexed.sizes.get(p, 0))
        for p in range(num_problems)
    }
    num_training_docs = look_up_by_problem(
        {problem: shape.rows for problem, shape in shapes.items()}
    )
    vocabulary = indexed.rows.withColumn(
        "idf", inverse_document_frequency(num_training_docs, F.col("doc_freq"))
    )

    # Look up and aggregate each document's terms once for all folds.
    lookup = LookupTable(_pivot_folds(vocabulary, folds), ["tokenizer", "term"])
    num_tasks = _task_count(
        num_docs * num_problems, spark.sparkContext.defaultParallelism
    )
    # Give each task an equal, contiguous slice of the tokenizers, so it processes many rows from few problems.
    task_id = F.expr(
        f"int((tokenizer * {num_tasks}L + pmod(xxhash64(row_id), {num_tasks})) DIV {len(tokenizers)})"
    )
    if not lookup.fits_broadcast:
        tokenized_df = _union_by_tokenizer(tokenized_dfs).withColumn("task", task_id)
        suffixes = list(map(str, range(folds))) if folds > 1 else [""]
        fold_entries = index_in_chunks(
            tokenized_df, lookup.table, suffixes, num_docs * len(tokenizers), num_tasks
        )
        return TermMatrix(vocabulary, _to_matrix_rows(fold_entries, folds), shapes)
    term_count_dfs = [
        tokenizer.term_counts(docs, "row_id", "label", "fold")
        for tokenizer in tokenizers
    ]
    matched_terms = lookup.attach(_union_by_tokenizer(term_count_dfs)).drop("term")
    placeholders = docs.drop("text").withColumn(
        "tokenizer", F.expr(f"explode(sequence(0, {len(tokenizers) - 1}))")
    )
    entries = matched_terms.unionByName(
        placeholders, allowMissingColumns=True
    ).withColumn("task", task_id)
    return TermMatrix(
        vocabulary,
        _expand_to_problems(entries.repartitionById(num_tasks, "task"), folds),
        shapes,
    )


def vectorize(docs: DataFrame, features: Features, vocabulary: DataFrame) -> DataFrame:
    """Convert `(row_id, text)` to matrix rows for a single problem, using a fitted vocabulary."""
    lookup = LookupTable(vocabulary.select("term", "index", "idf"), ["term"])
    if lookup.fits_broadcast:
        matched_terms = lookup.attach(features.tokenizer.term_counts(docs, "row_id"))
        rows = _collect_entries(
            matched_terms.unionByName(docs.select("row_id"), allowMissingColumns=True),
            ["row_id"],
        )
    else:
        tokenized_df, num_docs, num_tasks = _tokenize_and_assign_tasks(
            docs, features.tokenizer, "row_id"
        )
        rows = index_in_chunks(
            tokenized_df, _union_by_tokenizer([lookup.table]), [""], num_docs, num_tasks
        ).select("row_id", "entries")
    return _apply_weighting(rows, features.weighting).withColumn("problem", F.lit(0))


def look_up_texts(
    docs: DataFrame,
    tokenizer: Tokenizer,
    lookup_df: DataFrame,
    func: Callable,
    schema: StructType,
) -> DataFrame:
    """Run `look_up_in_chunks` on `(row_id, text)` rows with a lookup keyed by `term`. Extra columns pass to `func`."""
    tokenized_df, num_docs, num_tasks = _tokenize_and_assign_tasks(
        docs, tokenizer, *docs.drop("text").columns
    )
    return look_up_in_chunks(
        tokenized_df,
        _union_by_tokenizer([lookup_df]),
        num_docs,
        num_tasks,
        func,
        schema,
    )


def look_up_by_problem(values: Mapping[int, int]) -> Column:
    """Return a column that maps each row's `problem` to its entry in `values`."""
    return F.expr(
        f"map({', '.join(f'{problem}, {value}L' for problem, value in values.items())})[problem]"
    )


def group_problems_by_size(sizes: Mapping[int, int], limit: int) -> Iterator[list[int]]:
    """Yield groups of consecutive problems with total size at most `limit`. A larger problem gets its own group."""
    group, total = [], 0
    for problem, size in sizes.items():
        if group and total + size > limit:
            yield group
            group, total = [], 0
        group.append(problem)
        total += size
    yield group


def _compute_doc_freqs(
    tokenized_df: DataFrame, first_problem: int, folds: int
) -> DataFrame:
    """Compute each problem's document frequencies in one pass, as the total minus the held-out fold's count."""
    training_count_exprs = ", ".join(
        f"count(*) - count_if(fold = {fold})" for fold in range(folds)
    )
    doc_terms = tokenized_df.select(
        "fold", F.explode(F.array_distinct("terms")).alias("term")
    )
    doc_freqs = doc_terms.groupBy("term").agg(
        F.expr(f"array({training_count_exprs}) AS outside")
    )
    per_fold = doc_freqs.select("term", F.posexplode("outside"))
    return per_fold.selectExpr(
        f"{first_problem} + pos AS problem", "term", "col AS doc_freq"
    ).filter("doc_freq > 0")


def _pivot_folds(vocabulary: DataFrame, folds: int) -> DataFrame:
    """Pivot to one row per `tokenizer` and `term`. With multiple folds, each gets its own `index` and `idf` columns."""
    if folds == 1:
        return vocabulary.selectExpr("problem AS tokenizer", "term", "index", "idf")
    columns = (
        F.expr(f"max(if(problem % {folds} = {fold}, {name}, NULL)) AS {name}{fold}")
        for fold in range(folds)
        for name in ("index", "idf")
    )
    return materialize(
        vocabulary.groupBy(
            F.expr(f"int(problem DIV {folds}) AS tokenizer"), "term"
        ).agg(*columns)
    )


def _expand_to_problems(entries: DataFrame, folds: int) -> DataFrame:
    """Build one row per document and problem from entries that have the `_pivot_folds` columns."""
    group_cols = ["task", "tokenizer", "row_id", "label", "fold"]
    if folds == 1:
        return _to_matrix_rows(
            _collect_entries(entries, group_cols).withColumn("place", F.lit(0)), folds
        )
    fields = ", ".join(f"index{fold}, idf{fold}" for fold in range(folds))
    doc_terms = entries.groupBy(*group_cols).agg(
        F.expr(f"collect_list(struct(n, {fields})) AS terms")
    )
    fold_exprs = ", ".join(
        f"sort_array(transform(filter(terms, t -> t.index{fold} IS NOT NULL),"
        f" t -> struct(t.index{fold} AS index, t.n AS n, t.idf{fold} AS idf)))"
        for fold in range(folds)
    )
    fold_entries = doc_terms.selectExpr(
        *group_cols, f"posexplode(array({fold_exprs})) AS (place, entries)"
    )
    return _to_matrix_rows(fold_entries, folds)


def _to_matrix_rows(fold_entries: DataFrame, folds: int) -> DataFrame:
    """Build matrix rows from each document's `entries` per `tokenizer` and held-out fold (`place`)."""
    problem_expr = f"tokenizer * {folds} + place AS problem"
    rows = fold_entries.selectExpr(
        problem_expr, "row_id", "label", "fold = place AS held_out", "entries"
    )
    return rows.sortWithinPartitions("problem") if folds > 1 else rows


def _tokenize_and_assign_tasks(
    docs: DataFrame, tokenizer: Tokenizer, *keep_cols: str
) -> tuple[DataFrame, int, int]:
    """Return a DataFrame with each document's `terms` and `task`, plus the document and task counts."""
    num_docs = docs.count()
    num_tasks = _task_count(num_docs, docs.sparkSession.sparkContext.defaultParallelism)
    tokenized_df = tokenizer.term_lists(
        docs, *keep_cols, F.expr(f"int(pmod(xxhash64(row_id), {num_tasks})) AS task")
    )
    return _union_by_tokenizer([tokenized_df]), num_docs, num_tasks


def _union_by_tokenizer(dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(
        DataFrame.unionByName,
        (df.withColumn("tokenizer", F.lit(t)) for t, df in enumerate(dfs)),
    )


def _collect_entries(entries: DataFrame, group_cols: list[str]) -> DataFrame:
    """Aggregate to one row per document. Placeholders with a null `index` retain documents with no known terms."""
    sorted_entries = F.expr(
        "sort_array(collect_list(if(index IS NULL, NULL, struct(index, n, idf)))) AS entries"
    )
    return entries.groupBy(*group_cols).agg(sorted_entries)


def _apply_weighting(rows: DataFrame, weighting: Weighting) -> DataFrame:
    return rows.selectExpr(
        "*", "entries.index AS indices", f"{_VALUES[weighting]} AS `values`"
    ).drop("entries")


def _task_count(num_rows: int, num_cores: int) -> int:
    """Choose the task count. Above the core count, use a multiple of it so no cores sit idle in the last wave."""
    return max(
        1,
        min(
            num_rows // _MIN_TASK_ROWS,
            num_cores * math.ceil(num_rows / (num_cores * _MAX_TASK_ROWS)),
        ),
    )
