import os

import numpy as np
from pyspark.sql import functions as F

from landverdict.llm import quality


def test_held_out_documents_are_told_apart(spark, data_root):
    read = lambda name: spark.read.parquet(os.path.join(data_root, "sf0.1", f"{name}.parquet"))
    even = F.col("doc_id") % 2 == 0
    docs, labels = read("documents"), read("labels")
    model = quality.train(docs.where(even), labels.where(even), max_rows=1500)
    found = quality.score_quality(docs.where(~even), model).join(labels, "doc_id").select("score", "quality").toPandas()
    good, bad = found.score[found.quality == 1], found.score[found.quality == 0]
    assert (good >= 0.5).mean() > 0.97 and (bad < 0.5).mean() > 0.8
    assert np.mean([(g > bad).mean() for g in good[:300]]) > 0.97
    odd = spark.createDataFrame([(1, None, 0), (1, "", 0), (None, "!" * 200_000, 0)], "doc_id long, text string, score int")
    scores = sorted(quality.score_quality(odd, model).collect(), key=str)
    assert len(scores) == 3 and scores[0].score == scores[1].score and all(0 <= r.score <= 1 for r in scores)
    assert quality.score_quality(odd.where("false"), model).count() == 0


def test_nothing_to_learn_from(spark):
    docs, labels = (spark.createDataFrame([], schema) for schema in ("doc_id long, text string", "doc_id long, quality int"))
    some = spark.createDataFrame([(1, "a text"), (2, None)], "doc_id long, text string")
    marked = spark.createDataFrame([(7, 1), (8, 0)], "doc_id long, quality int")
    assert quality.score_quality(docs, quality.train(docs, labels)).collect() == []
    for known in (labels, marked):
        assert {r.score for r in quality.score_quality(some, quality.train(some, known)).collect()} == {0.5}
