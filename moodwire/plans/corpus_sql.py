"""DuckDB reference queries for `plans.corpus`, except those that depend on hashing or stemming."""

from moodwire.plans.shared_sql import CLEANED_FOR_TRAINING, STOP_LIST, terms, to_utc

_LABEL_SQL = "(sentiment_category IS NOT DISTINCT FROM 'negative')::INTEGER"
_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",\\r\\n][^,\\r\\n]*|)'


def _clean_corpus_sql(source: str, key: str) -> str:
    return f"""
        SELECT {key}, {CLEANED_FOR_TRAINING} AS text,
               CASE sentiment_category WHEN 'very positive' THEN 'positive' WHEN 'very negative' THEN 'negative'
                    ELSE sentiment_category END AS sentiment_category
        FROM {source} AS raw WHERE raw.text IS NOT NULL AND raw.sentiment_category IS DISTINCT FROM 'neutral'
    """


def _csv_field(position: int) -> str:
    field = f"regexp_extract_all(csv_record || ',', '{_FIELD_PATTERN},', 1)[{position}]"
    value = f"""CASE WHEN starts_with({field}, '"') THEN replace({field}[2:-2], '""', '"') ELSE {field} END"""
    return f"CASE WHEN {value} NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null') THEN {value} END"


def _tfidf_weights_sql(docs: str, key: str) -> str:
    return f"""
        SELECT {key}, term, n * idf / sqrt(sum((n * idf) ** 2) OVER (PARTITION BY {key})) AS weight
        FROM (SELECT {key}, term, count(*) AS n FROM {terms(docs)} GROUP BY ALL) JOIN ({VOCABULARY_IDF}) USING (term)
    """


_RECORDS = f"""(
    SELECT record_id, {_csv_field(24)} AS text, {_csv_field(19)} AS sentiment_category
    FROM corpus_records
    WHERE regexp_full_match(csv_record, '({_FIELD_PATTERN},){{28}}{_FIELD_PATTERN}') AND {_csv_field(2)} IS DISTINCT FROM 'tweet_ID'
)"""

CLEAN_CORPUS_JOB = _clean_corpus_sql(_RECORDS, "record_id")

PREPARE_LABELLED_POSTS = f"SELECT *, {_LABEL_SQL} AS label FROM ({_clean_corpus_sql('labelled_posts', 'row_id')})"

CORPUS_CSV_ROUND_TRIP = "SELECT row_id, text, sentiment_category FROM training_corpus"

CORPUS_PREVIEW = f"""
    SELECT row_id, text, sentiment_category, {_LABEL_SQL} AS label FROM training_corpus ORDER BY row_id LIMIT 5
"""

CLASS_BALANCE = f"""
    SELECT label, count(*) AS n, count(*) / sum(count(*)) OVER () AS share
    FROM (SELECT {_LABEL_SQL} AS label FROM training_corpus) GROUP BY label
"""

TERM_COUNTS = f"""
    SELECT row_id, term, count(*) AS n FROM {terms("training_corpus", text="text")}
    WHERE term NOT IN ({STOP_LIST}) GROUP BY ALL
"""

VOCABULARY_IDF = f"""
    SELECT term, row_number() OVER (ORDER BY term) - 1 AS term_index, occurrences, doc_freq,
           ln((1 + (SELECT count(*) FROM training_corpus)) / (1 + doc_freq)) + 1 AS idf
    FROM (
        SELECT term, count(*) AS occurrences, count(DISTINCT row_id) AS doc_freq
        FROM {terms("training_corpus")} GROUP BY term
    )
"""

TFIDF_WEIGHTS = _tfidf_weights_sql("training_corpus", "row_id")

TFIDF_FOR_NEW_POSTS = _tfidf_weights_sql(
    "(SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY arrived_at DESC) = 1)",
    "post_id",
)

VOCABULARY_COVERAGE = f"""
    WITH lines AS MATERIALIZED (
        SELECT row_number() OVER () AS line, {to_utc("arrived_at")}::DATE AS arrived_day, text
        FROM posts WHERE text IS NOT NULL
    ),
    per_line AS (
        SELECT line, count(*) AS used, count(*) FILTER (term IN (SELECT term FROM {terms("training_corpus")})) AS known
        FROM {terms("lines")} GROUP BY line
    )
    SELECT arrived_day, count(*) AS n_posts, coalesce(sum(used), 0)::BIGINT AS n_terms,
           coalesce(sum(used - known), 0)::BIGINT AS n_unknown, sum(used - known) / sum(used) AS unknown_share,
           count(*) FILTER (coalesce(known, 0) = 0) AS n_blind_posts
    FROM lines LEFT JOIN per_line USING (line)
    GROUP BY arrived_day
"""
