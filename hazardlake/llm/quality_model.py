"""A quality classifier: gradient-boosted trees over statistics of the document.

The statistics describe form, not words - lengths, repetition, kinds of characters, function words - so the
model carries over to vocabulary that it has not seen. Scoring walks the flattened trees in numpy.
"""

from __future__ import annotations

from functools import partial
from operator import eq

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazardlake.llm.boosting import Trees, fit_trees, sigmoid
from hazardlake.llm.labelled import SAMPLE_ROWS, feature_rows, labelled_sample, score_texts
from hazardlake.llm.quality_rules import STOP_WORDS
from hazardlake.llm.text_statistics import byte_shares

_STOP_WORDS = frozenset(w.encode() for w in STOP_WORDS)
N_FEATURES = 18


def document_statistics(text: str | None) -> list[float]:
    """The statistics of a whole text; a null text is an empty one."""
    data = (text or "").encode(errors="replace")
    words, lines = data.split(), [x for x in data.split(b"\n") if x.strip()]
    n = max(1, len(words))
    lengths = np.fromiter(map(len, words), np.int64, len(words)) if words else np.zeros(1, np.int64)
    distinct = set(words)
    pairs = len(set(zip(words, words[1:])))
    return [
        np.log1p(len(words)), np.log1p(len(lines)), lengths.mean(), lengths.std(), np.log1p(lengths.max()),
        len(distinct) / n, (len(words) - 1 - pairs) / n, sum(map(eq, words, words[1:])) / n,
        1 - len(set(lines)) / max(1, len(lines)), len(data) / n / max(1.0, lengths.mean()),
        sum(map(_STOP_WORDS.__contains__, words)) / n, *byte_shares(data).values(),
    ]


def fit_quality(docs: DataFrame, labels: DataFrame, usable: Column | None = None, rows: int = SAMPLE_ROWS) -> Trees:
    """Trees fitted on up to ``rows`` documents that ``labels`` (``doc_id``, ``quality``) covers."""
    sample = labelled_sample(docs, labels, "quality", usable, rows)
    x, y, _ = feature_rows(sample, lambda: lambda text, _: document_statistics(text), N_FEATURES)
    return fit_trees(x, y)


def _probability(trees: Trees, x: np.ndarray) -> np.ndarray:
    return sigmoid(trees.margin(x))


def quality_score(text: Column, trees: Trees) -> Column:
    """The probability, from 0 to 1, that a whole text is of good quality. Null and empty texts are scored too."""
    return score_texts(text, lambda: document_statistics, partial(_probability, trees))
