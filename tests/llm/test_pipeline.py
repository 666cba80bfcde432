"""Which rows each stage of the corpus pipeline keeps; all texts are made up."""

from __future__ import annotations

import pytest

import corpus_pipeline as pipeline

PASSAGE = " ".join(f"question{i}" for i in range(20))
CLEAN = " ".join(f"clean{i}" for i in range(20))


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([("b1", PASSAGE)], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    labels = [(i, int(i < 40)) for i in range(80)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def _kept(rows):
    return sorted(((r.doc_id, r.text) for r in rows.collect()), key=str)


def test_contaminated_rows_go_whatever_their_id(spark, make_docs, data_dir):
    docs = make_docs([PASSAGE, PASSAGE, CLEAN, CLEAN, None], [None, 7, 7, None, 8])
    kept = pipeline.drop_contaminated(spark, docs, data_dir)
    assert kept.columns == docs.columns
    assert _kept(kept) == sorted([(7, CLEAN), (None, CLEAN), (8, None)], key=str)


def test_toxic_rows_go_whatever_their_id(spark, make_docs, data_dir):
    toxic = [f"you zorgle person number{i} zorgle" for i in range(40)]
    fine = [f"a quiet walk number{i} outside" for i in range(40)]
    docs = make_docs([*toxic, *fine, "you zorgle person number99 zorgle", CLEAN, None], [*range(80), None, None, 90])
    kept = _kept(pipeline.drop_toxic(spark, docs, data_dir))
    assert kept == sorted([*((40 + i, t) for i, t in enumerate(fine)), (None, CLEAN), (90, None)], key=str)


def test_one_row_of_each_group_stays(spark, make_docs, data_dir):
    # Two different texts share the id 3, and a copy without id comes last.
    docs = make_docs([CLEAN, CLEAN, CLEAN, PASSAGE, PASSAGE, "", None], [None, 5, 3, 3, 3, 6, 7])
    kept = pipeline.keep_one_of_similar(spark, docs, data_dir)
    assert _kept(kept) == sorted([(3, CLEAN), (3, PASSAGE), (6, ""), (7, None)], key=str)


def test_only_documents_emptied_by_line_dedup_go(spark, make_docs, data_dir):
    docs = make_docs([CLEAN, CLEAN, " \n", None, f"{CLEAN}\n{PASSAGE}"])
    kept = pipeline.drop_repeated_lines(spark, docs, data_dir)
    assert _kept(kept) == sorted([(0, CLEAN), (2, " \n"), (3, None), (4, PASSAGE)], key=str)
