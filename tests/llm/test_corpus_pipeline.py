from pyspark.sql import functions as F

import corpus_pipeline
from citaflow.llm.near_duplicates import near_duplicates
from citaflow.sources.tables import read_table
from tests.helpers import scale_dir


def test_stages_take_effect_in_order(spark):
    documents = read_table(spark, scale_dir(), "documents")
    tokens = corpus_pipeline.run(spark, scale_dir()).cache()
    assert tokens.columns == [*documents.columns, "tokens", "exact"]
    assert 0 < tokens.select("doc_id").distinct().count() < documents.count()
    assert tokens.where("NOT exact OR size(tokens) = 0 OR n_chars <> char_length(text)").count() == 0
    assert tokens.where(F.col("text").rlike(r"[a-z0-9]@[a-z0-9]+\.[a-z0-9]")).count() == 0
    assert tokens.groupBy("doc_id").count().where("count > 3").count() == 0
    # Masked texts can only have come closer in what was masked.
    groups = near_duplicates(tokens.dropDuplicates(["doc_id"]).select("doc_id", "text"))
    assert groups.where("NOT kept").count() <= 1
