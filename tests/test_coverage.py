"""Test that vocabulary coverage is exact without looking up every term in every post."""

from datetime import UTC, datetime

from moodwire.operators import terms
from moodwire.operators.lookup import LookupTable
from tests.helpers import create_df, records


def test_looks_up_only_posts_without_a_common_vocabulary_term(spark, monkeypatch):
    lookup_counts = []
    original_attach = LookupTable.attach
    monkeypatch.setattr(
        LookupTable,
        "attach",
        lambda *args: lookup_counts.append(args[1].count()) or original_attach(*args),
    )
    monkeypatch.setattr(terms, "_COMMON_TERMS", 1)
    texts = ["the new word"] * 50 + ["rare new", "new", " ", None]
    arrived_at = datetime(2021, 3, 1, 12, tzinfo=UTC)
    rows = [
        {"post_id": n, "arrived_at": arrived_at, "text": text}
        for n, text in enumerate(texts)
    ]
    posts_df = create_df(
        spark, [*rows, rows[51]], "post_id bigint, arrived_at timestamp, text string"
    )
    (coverage,) = records(
        terms.compute_daily_coverage(
            posts_df,
            create_df(spark, [{"term": "the"}, {"term": "rare"}], "term string"),
        )
    )
    assert [
        coverage[name] for name in ("n_posts", "n_terms", "n_unknown", "n_blind_posts")
    ] == [54, 154, 103, 3]
    assert lookup_counts == [5]
