import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline
from capsight.session import prepare

from .conftest import words


def test_stages_drop_what_they_should(spark, corpus, tmp_path):
    # A made-up benchmark item and a small made-up corpus.
    item = "How many apples does the tall farmer sell if every basket holds seven red apples and two pears"
    near = words(1, 80)
    rows = [(1, near), (2, near), (2, near), (3, near + " more"), (4, f"so {item} then"), (5, "123 !"), (6, words(2, 50))]
    docs = corpus(rows)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    left = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == corpus(rows).columns
        left.append(sorted(r.doc_id for r in docs.collect()))
    assert left == [[1, 2, 2, 3, 4, 6], [2, 3, 4, 6], [2, 4, 6], [2, 6]]
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == {2, 6}


def test_unlabelled_documents_stay(spark, corpus):
    docs = corpus([(1, words(1, 20)), (2, "123 !"), (3, None), (None, "é")]).withColumn("lang", F.lit(None).cast("string"))
    left = corpus_pipeline.in_known_language(spark, docs, "")
    assert {r.doc_id for r in left.collect()} == {1, None} and left.columns == docs.columns


def test_long_texts_reach_python_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"rows": [batch.num_rows], "size": [batch.nbytes]})

    prepare(spark)
    texts = spark.range(0, 300, 1, 1).select(F.repeat(F.lit("word "), 20_000).alias("text"))
    got = texts.mapInArrow(sizes, "rows long, size long").collect()
    assert sum(r.rows for r in got) == 300
    assert max(r.size for r in got) < 8_000_000
