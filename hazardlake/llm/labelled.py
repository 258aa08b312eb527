"""Labelled training rows and scoring, shared by the text classifiers."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Most labelled documents that a classifier is fitted on.
SAMPLE_ROWS = 10_000


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, usable: Column | None = None,
                    rows: int = SAMPLE_ROWS) -> DataFrame:
    """Up to ``rows`` labelled documents: ``doc_id``, ``text`` and ``y``.

    ``labels`` has ``doc_id`` and the 0/1 column ``label``; null labels are left out, and a document with several
    labels counts as 1 if any is. ``usable`` restricts which documents may be learned from. The sample is the
    least hashes of the ids, so it is the same in every run.
    """
    chosen = (labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
              .where(F.lit(True) if usable is None else usable)
              .groupBy("doc_id").agg(F.max(F.col(label).cast("int")).alias("y"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    # At most ``rows`` ids and labels: small enough for every executor. A fixed number of partitions keeps all
    # cores at work on the few texts that are left.
    tasks = 2 * docs.sparkSession.sparkContext.defaultParallelism
    return (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .repartition(tasks, "doc_id").dropDuplicates(["doc_id"]))


def feature_rows(sample: DataFrame, prepare: Callable[[], Callable[[str, int], list[float]]],
                 n_features: int) -> tuple[np.ndarray, ...]:
    """Features, labels and ids of a labelled sample.

    ``prepare`` is called once in each task and gives the function from a text and its document's id to features.
    """
    def compute(batches):
        features = prepare()
        for b in batches:
            yield pd.DataFrame({"doc_id": b["doc_id"], "y": b["y"], "x": [features(t, i) for t, i in zip(b["text"], b["doc_id"])]})

    got = sample.mapInPandas(compute, "doc_id long, y int, x array<double>").toPandas().sort_values("doc_id")
    x = np.array(got["x"].tolist(), float).reshape(len(got), n_features)
    return x, got["y"].to_numpy(float), got["doc_id"].to_numpy(np.int64)


def score_texts(text: Column, prepare: Callable[[], Callable[[str], list[float]]],
                score: Callable[[np.ndarray], np.ndarray]) -> Column:
    """A score from 0 to 1 for every whole text; ``prepare`` is called once per batch and gives the features of a text."""
    @F.pandas_udf("double")
    def scores(texts: pd.Series) -> pd.Series:
        if not len(texts):
            return pd.Series([], dtype="float64")
        return pd.Series(np.clip(score(np.array(list(map(prepare(), texts)))), 0.0, 1.0))

    return scores(text)
