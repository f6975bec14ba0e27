"""The language network's gradients, and the bounded sample it learns from."""

import numpy as np
from pyspark.sql import functions as F

from crease.llm import language_id
from crease.llm.language_id import Network, Training, training_sample


def test_gradients_equal_finite_differences():
    rng = np.random.default_rng(3)
    network = Network(["a", "b", "c"], 4, 1)
    windows, labels = rng.integers(0, 256, (20, 12)), rng.integers(0, 3, 20)
    windows[:5, 8:] = 256
    _, gradients = network.fit_step(windows, labels)
    for table, gradient in zip(network.tables(), gradients):
        size, kept, losses = np.linalg.norm(gradient), table.copy(), []
        for way in (0.02, -0.02):
            table[:] = kept + way * gradient / size
            losses.append(network.fit_step(windows, labels)[0])
        table[:] = kept
        assert abs((losses[0] - losses[1]) / 0.04 / size - 1) < 0.02


def test_sample_is_the_lowest_hashes_of_each_language(spark, monkeypatch):
    # Made-up texts: one language with most documents, a rare one, blank texts and missing labels.
    docs = spark.range(6000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 50 == 0, "xx").when(F.col("id") % 50 == 1, None).otherwise("yy").alias("lang"),
        F.when(F.col("id") % 7 == 0, " ").otherwise(F.concat(F.lit("text "), "id")).alias("text"))
    training = Training(documents_per_language=20)
    texts, labels = training_sample(docs, training)
    monkeypatch.setattr(language_id, "_hash_cuts", lambda counts, each: {})
    assert (texts, labels) == training_sample(docs, training)
    assert labels == ["xx"] * 20 + ["yy"] * 20
    assert training_sample(docs, Training(documents=6))[1] == ["xx"] * 3 + ["yy"] * 3


def test_documents_without_ids_are_learned_from(spark):
    docs = spark.range(3000).select(F.lit(None).cast("long").alias("doc_id"), F.lit("zz").alias("lang"), F.lit("words").alias("text"))
    assert training_sample(docs, Training(documents_per_language=5)) == (["words"] * 5, ["zz"] * 5)
