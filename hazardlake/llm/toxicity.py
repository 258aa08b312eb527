"""A toxicity classifier: gradient-boosted trees over a few dense features, with isotonic calibration.

The features are densities of insulting words, how close they stand to a second-person pronoun, and rates of
capitals, punctuation and obfuscated spellings. The lexicon of insults starts from a short list and grows by
the words, and the first letters of words, that labelled toxic documents use far more often than others; that
covers languages and inflections which no list has.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazardlake.llm.boosting import Isotonic, Trees, fit_isotonic, fit_trees
from hazardlake.llm.labelled import SAMPLE_ROWS, feature_rows, labelled_sample, score_texts
from hazardlake.llm.text_statistics import byte_shares
from hazardlake.session import cut_lineage

# Common insults in English, German, Spanish and French.
INSULTS = (
    "idiot stupid moron loser trash pathetic worthless disgusting scum clown dumb imbecile jerk bastard "
    "dummkopf arschloch trottel abschaum idiota imbécil estúpido basura connard imbécile crétin ordure"
).split()
SECOND_PERSON = frozenset("you your yours u ur du dich dir dein deine ihr euch tú tu ti te usted ustedes vosotros toi ton ta tes vous votre vos".split())

# Lengths of the beginnings of words that the lexicon may hold, and how many entries it learns.
STEMS = range(3, 10)
LEXICON_SIZE = 20_000
FOLDS = 2
NEAR = 3
CACHE_SIZE = 300_000
N_FEATURES = 15

_LOOKALIKES = str.maketrans("013457@$!", "oieastasi")
_NOT_LETTERS = re.compile(r"[\W\d_]+")


def _plain(word: str) -> tuple[str, bool]:
    """A word without marks around it or disguise within, in lower case, and whether it was disguised."""
    core = word.lower().strip("!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~«»“”„’…")
    if core.isalpha():
        return core, False
    plain = _NOT_LETTERS.sub("", core.translate(_LOOKALIKES))
    disguised = not core.replace("-", "").replace("'", "").isalpha() and any(map(str.isalpha, core))
    return plain, disguised


def _terms(word: str) -> list[str]:
    """A plain word and its beginnings, as lexicon entries."""
    return [word] + [word[:n] + "*" for n in STEMS if n <= len(word)]


def _count_terms(batches):
    """Documents per term, fold and label, summed within the task."""
    counts: Counter = Counter()

    def flush():
        out = pd.DataFrame([(*k, n) for k, n in counts.items()], columns=["term", "fold", "y", "n"])
        counts.clear()
        return out

    for batch in batches:
        for doc_id, y, text in zip(batch["doc_id"], batch["y"], batch["text"]):
            plain = {_plain(w)[0] for w in (text or "").split()}
            terms = {t for w in plain if w for t in _terms(w)}
            counts.update((t, doc_id % FOLDS, y) for t in terms)
            if len(counts) > 500_000:
                yield flush()
    yield flush()


def _learn_lexicons(sample: DataFrame) -> list[dict[str, float]]:
    """Log-odds of terms: one lexicon without each fold of the sample, then one from all of it."""
    counts = sample.mapInPandas(_count_terms, "term string, fold long, y int, n long")
    cells = [(fold, y) for fold in range(FOLDS) for y in (0, 1)]
    # Terms that toxic documents use at least twice, and more than their share; strongest first.
    table = (counts.groupBy("term").agg(*[
        F.sum(F.when((F.col("fold") == fold) & (F.col("y") == y), F.col("n")).otherwise(0)).alias(f"n{fold}{y}") for fold, y in cells]))
    sizes = {(r["fold"], r["y"]): r["count"] for r in sample.groupBy((F.pmod("doc_id", F.lit(FOLDS))).alias("fold"), "y").count().collect()}
    docs = [sum(sizes.get((fold, y), 0) for fold in range(FOLDS)) for y in (0, 1)]
    toxic, clean = (sum(F.col(f"n{fold}{y}") for fold in range(FOLDS)) for y in (1, 0))
    odds = F.log((toxic + 0.5) / (docs[1] + 1)) - F.log((clean + 0.5) / (docs[0] + 1))
    rows = (table.where((toxic >= 2) & (odds > 1)).orderBy((toxic * odds).desc(), "term").limit(LEXICON_SIZE).collect())

    lexicons = []
    for left_out in [*range(FOLDS), None]:
        used = [fold for fold in range(FOLDS) if fold != left_out]
        total = [sum(sizes.get((fold, y), 0) for fold in used) for y in (0, 1)]
        lexicon = {}
        for r in rows:
            a, b = (sum(r[f"n{fold}{y}"] for fold in used) for y in (1, 0))
            weight = np.log((a + 0.5) / (total[1] + 1)) - np.log((b + 0.5) / (total[0] + 1))
            if a >= 2 and weight > 1:
                # Few documents say little: a weight counts in full from about ten on.
                lexicon[r["term"]] = float(weight * a / (a + 3))
        lexicons.append(lexicon)
    return lexicons


class WordWeights(dict):
    """Word to (weight as an insult, whether second person, whether disguised); emptied when full."""

    def __init__(self, lexicon: dict[str, float]):
        super().__init__()
        self.lexicon = {word: 2.0 for word in INSULTS} | lexicon

    def __missing__(self, word: str) -> tuple[float, bool, bool]:
        plain, disguised = _plain(word)
        weight = max((self.lexicon.get(t, 0.0) for t in _terms(plain)), default=0.0) if plain else 0.0
        value = (weight, plain in SECOND_PERSON, disguised)
        if len(word) <= 64:
            if len(self) >= CACHE_SIZE:
                self.clear()
            self[word] = value
        return value


def toxic_features(text: str | None, weights: WordWeights) -> list[float]:
    """The dense features of a whole text; a null text is an empty one."""
    text = text or ""
    words = text.split()
    table = np.array(list(map(weights.__getitem__, words)), float).reshape(-1, 3)
    weight, second, disguised = table.T
    n, hits, strong = max(1, len(words)), np.flatnonzero(weight > 1), np.flatnonzero(weight > 2)
    top = np.sort(weight[hits])[::-1][:3]
    people = np.flatnonzero(second)
    after = np.searchsorted(people, hits)
    edge = np.concatenate([[-NEAR - 1], people, [len(words) + NEAR + 1]])
    close = np.minimum(hits - edge[after], edge[after + 1] - hits) <= NEAR
    shares = byte_shares(text.encode(errors="replace"))
    return [
        np.log1p(len(words)), len(hits) / n, len(strong) / n, np.log1p(len(hits)), np.log1p(len(strong)), weight.sum() / n,
        *np.pad(top, (0, 3 - len(top))), close.sum() / n, len(people) / n, disguised.sum() / n,
        shares["capitals"], shares["punctuation"], shares["exclamations"],
    ]


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, trees over the features it gives, and the calibration of their margins."""

    lexicon: tuple[tuple[str, float], ...]
    trees: Trees
    calibration: Isotonic

    def score(self, x: np.ndarray) -> np.ndarray:
        return self.calibration(self.trees.margin(x))


@lru_cache(maxsize=4)
def _weights(lexicon: tuple[tuple[str, float], ...]) -> WordWeights:
    return WordWeights(dict(lexicon))


def fit_toxicity(docs: DataFrame, labels: DataFrame, usable: Column | None = None, rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """A model fitted on up to ``rows`` documents that ``labels`` (``doc_id``, ``toxic``) covers.

    A document's features come from a lexicon learned without its fold. Trees fitted on one fold calibrate on the
    other; the final trees use both.
    """
    sample = cut_lineage(labelled_sample(docs, labels, "toxic", usable, rows))
    *without, lexicon = [tuple(sorted(x.items())) for x in _learn_lexicons(sample)]

    def prepare():
        weights = [WordWeights(dict(lexicon)) for lexicon in without]
        return lambda text, i: toxic_features(text, weights[i % FOLDS])

    x, y, ids = feature_rows(sample, prepare, N_FEATURES)
    fold = ids % FOLDS
    margins = np.zeros(len(y))
    for k in range(FOLDS):
        margins[fold == k] = fit_trees(x[fold != k], y[fold != k]).margin(x[fold == k])
    return ToxicityModel(lexicon, fit_trees(x, y), fit_isotonic(margins, y))


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """The calibrated probability, from 0 to 1, that a whole text is toxic. Null and empty texts are scored too."""
    return score_texts(text, lambda: partial(toxic_features, weights=_weights(model.lexicon)), model.score)
