"""The corpus pipeline over a table with odd rows."""

import corpus_pipeline
from adlens.tables import read_table
from tests.conftest import tables_dir


def test_each_stage_keeps_columns_and_rows(spark):
    folder = tables_dir("odd")
    docs = read_table(spark, folder, "documents")
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, folder)
        if name != "SentencePiece":
            assert out.columns == docs.columns
        docs = corpus_pipeline.stage_table(out, "test")
        counts.append(docs.count())
        assert docs.select("doc_id").distinct().count() == counts[-1]
    assert counts[0] > counts[1] > counts[2] >= counts[3] == counts[4] == counts[5] > counts[0] / 2


def test_empty_table(spark):
    folder = tables_dir("odd")
    docs = read_table(spark, folder, "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0


def test_order_of_the_mix_outlasts_files(spark):
    folder = tables_dir("odd")
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "source")
    docs = docs.union(spark.createDataFrame([(None, "no id", "a"), (None, "none either", "b")], docs.schema))
    mixed = corpus_pipeline.mix(spark, docs, folder)
    order = [r["doc_id"] for r in mixed.collect()]
    files = corpus_pipeline.stage_table(mixed.repartition(5), "test")
    assert len(files.inputFiles()) == 5
    got = corpus_pipeline.stage_table(corpus_pipeline.tokenise(spark, files, folder), "test").collect()
    assert len({(r["slot"], r["place"]) for r in got}) == len(order) == docs.count()
    assert [r["doc_id"] for r in sorted(got, key=lambda r: (r["slot"], r["place"]))] == order


def test_filters_decide_on_rows_not_ids(spark):
    folder = tables_dir("odd")
    # made up for the test: ids that are missing or stand for several texts
    insult, clean = "You are a stupid idiot. " * 5, "The river runs past the old mill and under the stone bridge."
    other, near = "Bread needs flour, water, salt, yeast and a whole night of rest.", clean + " " + clean

    def left(stage, rows):
        docs = spark.createDataFrame(rows, "doc_id long, text string")
        return sorted(((r["doc_id"], r["text"]) for r in stage(spark, docs, folder).collect()), key=str)

    assert left(corpus_pipeline.drop_toxic, [(1, insult), (1, clean), (None, insult), (None, other)]) == [(1, clean), (None, other)]
    rows = [(1, clean), (2, clean), (2, other), (None, clean), (None, near), (None, near), (3, insult), (3, insult)]
    assert left(corpus_pipeline.drop_exact_copies, rows) == [(1, clean), (2, other), (3, insult), (None, near)]
    rows = [(1, clean), (2, clean.upper()), (2, other), (None, clean.lower())]
    assert left(corpus_pipeline.drop_near_copies, rows) == [(1, clean), (2, other)]
