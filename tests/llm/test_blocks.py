"""Which documents are compared with each other when near copies are sought."""

import pytest

from shoppulse.llm import jaccard


def test_only_documents_that_share_a_shingle_with_a_third_meet_the_others(spark):
    # Documents 2 and 3 each share something with 1, but nothing with each other; 4, 5 and 6 share one shingle.
    held = spark.createDataFrame([(1, 10), (2, 10), (1, 20), (3, 20), (4, 30), (5, 30), (6, 30), (4, 40), (5, 40), (7, 50)],
                                 "doc_id long, shingle long")
    assert sorted(map(tuple, jaccard._blocks(held).collect())) == [(1, 2, False), (1, 3, False), (4, 5, True), (4, 6, True)]


def test_members_without_another_of_like_size_stay_apart(spark):
    members = spark.createDataFrame([(1, 2, 100), (1, 3, 133), (1, 4, 178), (1, 5, 10), (1, 6, 10), (8, 9, 100)],
                                    "block long, doc_id long, n_shingles long")
    kept = jaccard._of_like_size(members, 75).select("doc_id").collect()
    assert sorted(r.doc_id for r in kept) == [2, 3, 5, 6]


@pytest.mark.parametrize("most, found", [(1, 0), (2, 1), (3, 3), (9, 3)])
def test_common_shingles_are_the_most_held_and_never_more_than_asked(spark, monkeypatch, most, found):
    monkeypatch.setattr(jaccard, "COMMON", most)
    texts = ["a b c d e"] * 3 + ["f g h i j"] * 2 + ["k l m n o"] * 2 + ["p q r s t"]
    if most == 1:
        texts += ["f g h i j", "k l m n o"]  # three shingles in three documents each: none is more common
    docs = spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1)
    assert len(jaccard._common_shingles(docs, 5)) == found


def test_ids_that_repeat_or_are_missing(spark):
    long, other = " ".join(f"w{i}" for i in range(40)), " ".join(f"v{i}" for i in range(40))
    rows = [(1, long), (2, long + " end"), (2, other), (3, other + " end"), (4, None), (4, " "), (None, long), (5, long), (5, long)]
    got = jaccard.similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, got)) == [(1, 36, 1), (2, 36, 1), (2, 37, 1), (3, 37, 1), (4, 0, 4), (4, 0, 4), (5, 36, 1), (5, 36, 1)]
