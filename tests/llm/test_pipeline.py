"""The stages from raw documents to sequences, on documents with nulls, repeats and columns of their own."""

import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline
from chartlake.llm.tables import documents, in_parts
from chartlake.session import scratch_path


def test_stages_keep_columns_and_whole_rows(spark, odd_dir):
    docs = documents(spark, odd_dir).limit(300).drop("n_chars").withColumns({"row_number": F.concat(F.lit("mine "), "doc_id"), "place": F.lit("home")})
    docs = docs.unionByName(docs.where("doc_id % 7 = 0")).unionByName(docs.where("doc_id % 11 = 0").withColumn("text", F.lit(None).cast("string")))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs.write.parquet(path := scratch_path(spark, "stage"))
        before = spark.read.parquet(path)
        after = stage(spark, before, odd_dir)
        assert after.schema == before.schema, name
        assert after.where("row_number <> concat('mine ', doc_id) or place <> 'home'").count() == 0
        assert 0 < after.count() <= before.count()
        assert stage(spark, before.limit(0), odd_dir).count() == 0
        docs = after
    texts = docs.select(F.coalesce("text", F.lit("")).alias("text"))
    assert texts.distinct().count() == texts.count()


def test_sequences_hold_every_token_of_what_is_left(spark, odd_dir):
    pieces = corpus_pipeline.run(spark, odd_dir).groupBy("doc_id").agg(F.sum("length").alias("n"), F.max("doc_tokens").alias("all"))
    assert pieces.count() > 0 and pieces.where("n <> all").count() == 0


def test_parts_of_a_batch_hold_every_row_once():
    batch = pa.record_batch({"text": ["", None, "long " * 1000, "a", "b"] * 20})
    parts = list(in_parts(lambda part: part, part_bytes=5000)(batch))
    assert len(parts) > 1 and pa.Table.from_batches(parts).combine_chunks().equals(pa.Table.from_batches([batch]))
    assert list(in_parts(lambda part: part)(batch.slice(0, 0))) == []
