import pytest

from corpus_pipeline import exact_dedup, near_dedup

#: Texts made up for the test; they share no words, so they are no near copies.
A, B, C, D = (" ".join(f"{name}{i}" for i in range(60)) for name in ("ash", "birch", "cedar", "dogwood"))


@pytest.mark.parametrize("stage", [exact_dedup, near_dedup])
def test_one_row_stays_of_each_group_whatever_the_ids(spark, stage):
    rows = [
        (None, A, 1),                            # unique, without an id
        (5, B, 2), (5, B, 2), (4, B, 3),         # a row that occurs twice, and a smaller id
        (7, C, 4), (8, C, 5), (8, D, 6),         # a copy whose id is kept for another text
        (None, D, 7),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, extra long").repartition(3)
    kept = stage(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=lambda r: r[2]) == [(None, A, 1), (4, B, 3), (7, C, 4), (8, D, 6)]


@pytest.mark.parametrize("stage", [exact_dedup, near_dedup])
def test_a_source_loaded_twice_leaves_one_copy(spark, stage):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([A, B, C, D])], "doc_id long, text string")
    assert sorted(map(tuple, stage(spark, docs.unionAll(docs), "").collect())) == sorted(map(tuple, docs.collect()))
