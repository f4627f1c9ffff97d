"""The stages from raw documents to a corpus, on small rows made up for the tests."""

import corpus_pipeline
from playseg.llm import mixing

DOCUMENT = "doc_id long, text string"
LABEL = "doc_id long, quality int, toxic int"


def test_toxicity_stage_keeps_all_documents_when_labels_cannot_tell(spark, tmp_path):
    docs = spark.createDataFrame([(i, f"some words {i}") for i in range(30)], DOCUMENT)
    one_class = [(i, 1, 1) for i in range(30)]
    for n, rows in enumerate(([], [(99, 1, 1)], [(3, 1, 1)], [(3, 1, 0), (4, 1, 1)], one_class)):
        spark.createDataFrame(rows, LABEL).write.parquet(f"{tmp_path}/{n}/labels.parquet")
        assert corpus_pipeline.drop_toxic(spark, docs, f"{tmp_path}/{n}").count() == 30


def test_one_row_of_each_group_stays_with_and_without_ids(spark):
    a, b, c = (" ".join(f"{x}{i}" for i in range(20)) for x in "abc")
    rows = [(7, a), (7, a), (3, a), (None, a), (None, b), (None, b), (5, c), (5, c), (None, None), (9, "")]
    docs = spark.createDataFrame(rows, DOCUMENT)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(3, a), (None, b), (5, c), (None, None), (9, "")], key=str)


def test_mixing_takes_documents_without_ids(spark):
    docs = spark.createDataFrame([(None, f"word{i} " * 5, "s") for i in range(40)], f"{DOCUMENT}, source string")
    taken = mixing.mixed(docs, factor=0.5).collect()
    assert len(taken) == len({r.text for r in taken}) == 20
    assert all(r.doc_id is None for r in taken)


def test_the_whole_pipeline_runs_on_odd_tables(spark, tmp_path):
    """Column names that need quoting, null and repeated rows; the password is made up."""
    texts = [None, "", "one two three four five six", "ONE two three four five six", "password=abcdefgh stays out", "é日本 " * 50]
    rows = [(i, t, "en", "s", 1, "x") for i, t in enumerate(texts * 2)]
    columns = "doc_id long, text string, lang string, source string, n_chars long, `source url-a` string"
    spark.createDataFrame(rows, columns).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(0, 1, 0)], LABEL).write.parquet(f"{tmp_path}/labels.parquet")
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert found and found[0].asDict().keys() >= {"doc_id", "source url-a", "piece_ids"}
    assert all(r.lossless for r in found if r.text is not None)
    assert not any("abcdefgh" in (r.text or "") for r in found)
    assert {r.text for r in found} <= {None, "", texts[2], texts[3], "[secret] stays out", texts[5]}
