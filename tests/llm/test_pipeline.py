"""The corpus pipeline from end to end, on small made-up tables."""

import os

import corpus_pipeline
from texts import documents, prose


def corpus(spark, folder, texts, labels, items):
    tables = {"documents": documents(spark, texts).drop("score", "id"),
              "labels": spark.createDataFrame(labels, "doc_id long, quality int, toxic int"),
              "benchmark": spark.createDataFrame(items, "item_id long, text string")}
    for name, table in tables.items():
        table.write.parquet(os.path.join(folder, f"{name}.parquet"))
    return tables["documents"].columns


def test_only_clean_documents_come_through(spark, scratch):
    good = [prose(n, 60 + n) for n in range(60)]
    junk = [text.replace(" ", "$$$ ") for text in good[:20]]
    passage = prose(999, 30)
    # The password is made up.
    texts = [*good, *junk, f"{good[0]} more", f"{prose(500, 60)} {passage}", f"{prose(501, 60)} password: hunter2hunter2"]
    labels = [(n, int(n < 60), 0) for n in range(80)]
    columns = corpus(spark, scratch, texts, labels, [(1, passage)])
    docs = spark.read.parquet(os.path.join(scratch, "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch)
    clean = {row.doc_id: row.text for row in docs.collect()}
    assert docs.columns == columns
    assert clean.keys() - {0, 80} == {*range(1, 60), 82} and len(clean.keys() & {0, 80}) == 1
    assert "hunter2" not in clean[82] and clean[82].startswith(prose(501, 60))
    out = corpus_pipeline.run(spark, scratch)
    assert out.columns == columns
    mixed = {row.doc_id: row.text for row in out.collect()}
    assert mixed and mixed.items() <= clean.items()


def test_without_labels_or_documents(spark, scratch):
    nothing = os.path.join(scratch, "nothing")
    corpus(spark, nothing, [], [], [])
    assert corpus_pipeline.run(spark, nothing).collect() == []
    unlabelled = os.path.join(scratch, "unlabelled")
    corpus(spark, unlabelled, [prose(n, 50) for n in range(9)], [], [])
    assert corpus_pipeline.run(spark, unlabelled).count() > 0
