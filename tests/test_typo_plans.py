"""Tests for the shuffle behavior of typo matching."""

from tallymart.operators import typos
from tallymart.scratch import materialize
from tallymart.session import settings, create_local_df
from tests.support import to_multiset

TEXT_SCHEMA = "id bigint, block string, text string"


def test_texts_are_segmented_only_after_shuffle(spark, monkeypatch, capsys):
    rows = [(1, "7", "7 elm street"), (2, "7", "7 elm stret"), (3, "7", "7 oak avenue")]
    texts_df = materialize(create_local_df(spark, rows, TEXT_SCHEMA))
    monkeypatch.setattr(
        typos, "materialize", lambda df: df.explain() or materialize(df)
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert to_multiset(typos.find_typo_pairs(texts_df)) == {(1, 2, 1): 1}
    plans = capsys.readouterr().out
    assert (
        plans.count("Exchange") == 1 and "segment" not in plans.partition("Exchange")[2]
    )


def test_finds_all_pairs_in_oversized_buckets(spark, as_if_large):
    rows = [(n, "7", f"{n * 37 % 1000:03} elm street") for n in range(80)]
    rows += [(100, "7", "037 elm streets"), (101, "8", "oak"), (102, "8", "oaks")]
    texts_df = create_local_df(spark, rows, TEXT_SCHEMA)
    pairs_df = (
        texts_df.alias("a").join(texts_df.alias("b"), "block").filter("a.id < b.id")
    )
    distances_df = pairs_df.selectExpr(
        "a.id", "b.id AS other", "levenshtein(a.text, b.text) AS edits"
    )
    assert to_multiset(typos.find_typo_pairs(texts_df)) == to_multiset(
        distances_df.filter("edits <= 2")
    )
