"""Term counts, vocabularies and TF-IDF weights in long format, with no limit on vocabulary size."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodwire.functions.clock import utc_date
from moodwire.functions.sql import ColumnOrName, is_one_of, quoted
from moodwire.functions.stemming import stem_tokens
from moodwire.functions.text import STOP_WORDS, split_on_white_space
from moodwire.operators.lookup import LookupTable
from moodwire.operators.ranking import assign_row_numbers
from moodwire.sources.folders import materialize

# Length of the run of equal tokens ending at index `place`. Search a short lookback window for the start
# of the run first, to avoid rescanning a long document from the beginning for every repeated term.
_NEARBY = 32
_RUN_LENGTH = f"""
    CASE WHEN NOT get(sorted, place - 1) <=> term THEN 1
         WHEN get(sorted, place - {_NEARBY}) != term
         THEN {_NEARBY} + 1 - array_position(slice(sorted, place + 2 - {_NEARBY}, {_NEARBY}), term)
         ELSE place + 2 - array_position(sorted, term) END
"""
# Number of most frequent terms used to prefilter posts. Few posts contain none of them.
_COMMON_TERMS = 256


@dataclass(frozen=True)
class Tokenizer:
    """A whitespace tokenizer with optional lowercasing, stemming and stop word removal.

    Stemming implies lowercasing. Stop words are removed after stemming, so `this` is kept as `thi`.
    """

    lowercase: bool = True
    drop_stop_words: bool = False
    stemmed: bool = False

    def term_lists(self, docs: DataFrame, *keep: ColumnOrName) -> DataFrame:
        """Return each document's `terms`, preserving order and duplicates. Null text yields an empty array."""
        tokenized = docs.select(*keep, self._tokens().alias("terms"))
        if not self.drop_stop_words:
            return tokenized
        stop_words = ", ".join(map(quoted, STOP_WORDS))
        return tokenized.withColumn(
            "terms", F.expr(f"filter(terms, term -> term NOT IN ({stop_words}))")
        )

    def term_counts(
        self, docs: DataFrame, *keep: ColumnOrName, with_blank: bool = False
    ) -> DataFrame:
        """Return one row per document and distinct `term`, with its term frequency `n`.

        `with_blank` adds one row per document for the empty term, which is never in a vocabulary.
        """
        tokens = F.array_append(self._tokens(), "") if with_blank else self._tokens()
        counts = explode_term_counts(docs.select(*keep, tokens.alias("tokens")))
        return (
            counts.filter(~is_one_of("term", STOP_WORDS))
            if self.drop_stop_words
            else counts
        )

    def _tokens(self) -> Column:
        text = F.coalesce("text", F.lit(""))
        tokens = split_on_white_space(
            F.lower(text) if self.lowercase or self.stemmed else text
        )
        return stem_tokens(tokens) if self.stemmed else tokens


LOWER_CASE = Tokenizer()


def explode_term_counts(rows: DataFrame) -> DataFrame:
    """Explode each `tokens` array into one row per distinct `term` with its count `n`, without a shuffle."""
    # Generators support codegen, unlike higher-order functions. The first explode ensures one sort per row.
    passthrough_cols = [name for name in rows.columns if name != "tokens"]
    return (
        rows.selectExpr(
            *passthrough_cols, "explode(array(sort_array(tokens))) AS sorted"
        )
        .selectExpr("*", "posexplode(sorted) AS (place, term)")
        .filter("NOT get(sorted, place + 1) <=> term")
        .selectExpr(*passthrough_cols, "term", f"{_RUN_LENGTH} AS n")
    )


def inverse_document_frequency(num_docs: Column, doc_freq: Column) -> Column:
    """Compute smoothed IDF. The minimum is 1, so a term found in every document still has nonzero weight."""
    return F.log((num_docs + 1) / (doc_freq + 1)) + 1


def fit_vocabulary(corpus: DataFrame, tokenizer: Tokenizer = LOWER_CASE) -> DataFrame:
    """Compute `occurrences`, `doc_freq` and `idf` for each term. Null and blank texts count as documents."""
    num_docs = corpus.select(F.count("*")).scalar()
    return (
        tokenizer.term_counts(corpus)
        .groupBy("term")
        .agg(F.sum("n").alias("occurrences"), F.count("*").alias("doc_freq"))
        .withColumn("idf", inverse_document_frequency(num_docs, F.col("doc_freq")))
    )


def with_term_index(vocabulary: DataFrame) -> DataFrame:
    """Add a 0-based `term_index`, assigned in code point order."""
    return assign_row_numbers(vocabulary, ["term"], name="term_index").rows


def tfidf(
    docs: DataFrame, key: str, vocabulary: DataFrame, tokenizer: Tokenizer = LOWER_CASE
) -> DataFrame:
    """Return `(key, term, weight)` rows, L2-normalized per document after dropping out-of-vocabulary terms."""
    idf_lookup = LookupTable(materialize(vocabulary.select("term", "idf")), ["term"])
    texts = docs.select(key, "text")
    if idf_lookup.fits_broadcast:
        # A broadcast join preserves this partitioning, so the shuffle moves one row per document instead of one per term.
        texts = texts.repartition(key)
    raw_weights = idf_lookup.attach(tokenizer.term_counts(texts, key)).select(
        key, "term", F.expr("n * idf AS raw")
    )
    l2_norm = F.sqrt(F.sum(F.expr("raw * raw")).over(Window.partitionBy(key)))
    return raw_weights.select(key, "term", (F.col("raw") / l2_norm).alias("weight"))


def compute_daily_coverage(
    posts: DataFrame, vocabulary: DataFrame, tokenizer: Tokenizer = LOWER_CASE
) -> DataFrame:
    """Compute daily out-of-vocabulary (OOV) statistics. `n_blind_posts` counts posts with no in-vocabulary term.

    Terms are aggregated by day before the vocabulary join. Only posts with none of the most frequent vocabulary
    terms can be fully OOV, so only those need a per-post lookup.
    """
    delivery_key = ["post_id", "arrived_at"]
    arrived_day = utc_date("arrived_at").alias("arrived_day")
    tokenized = tokenizer.term_lists(posts.filter("text IS NOT NULL"), *delivery_key)
    vocab_lookup = LookupTable(
        materialize(vocabulary.select("term", F.lit(True).alias("known"))), ["term"]
    )
    # Count each post once: it has exactly one row at position 0, or one null row if it has no terms.
    exploded_terms = F.posexplode_outer("terms").alias("place", "term")
    post_count = F.expr("count_if(nvl(place, 0) = 0)")
    grouped = (
        tokenized.select(arrived_day, "terms")
        .select("arrived_day", exploded_terms)
        .groupBy("arrived_day", "term")
    )
    counts = grouped.agg(post_count.alias("posts"), F.count("term").alias("n"))
    counts = materialize(counts.join(vocab_lookup.table, "term", "left"))

    ranked_terms = (
        counts.filter("known")
        .groupBy("term")
        .agg(F.sum("n").alias("n"))
        .orderBy(F.desc("n"), "term")
    )
    common_terms = [row.term for row in ranked_terms.take(_COMMON_TERMS)]
    oov_candidates = materialize(
        tokenized.filter(~F.exists("terms", lambda term: term.isin(common_terms)))
    )
    # Duplicate deliveries fall into the same group.
    by_delivery = vocab_lookup.attach(
        oov_candidates.select(*delivery_key, exploded_terms), "left"
    ).groupBy(*delivery_key)
    oov_post_counts = by_delivery.agg(
        F.when(F.count("known") == 0, post_count).alias("blind")
    ).select(arrived_day, "blind")

    oov_term_count_sql = "nvl(sum(n) FILTER (WHERE known IS NULL), 0)"
    return (
        counts.unionByName(oov_post_counts, allowMissingColumns=True)
        .groupBy("arrived_day")
        .agg(
            F.sum("posts").alias("n_posts"),
            F.sum("n").alias("n_terms"),
            F.expr(f"{oov_term_count_sql} AS n_unknown"),
            F.expr(f"try_divide({oov_term_count_sql}, sum(n)) AS unknown_share"),
            F.expr("nvl(sum(blind), 0) AS n_blind_posts"),
        )
    )
