"""Rule-based quality filter: one table of thresholds, compiled into one projection.

Each rule bounds one statistic of the text. The statistics are built-in column expressions, so Spark
evaluates the whole table in the scan's own stage: no shuffle and no user function.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazardlake.llm.words import words

# Frequent function words of English, German, Spanish and French.
STOP_WORDS = (
    "the of and to in is that for it was with as on be by this are from at or an not have "
    "der die und den von zu das mit sich des auf für ist im dem nicht ein eine als auch "
    "de la que el en y los del se las por un para con no una su al lo es "
    "le les et à des du est une dans qui pas au sur par plus pour ce ne"
).split()

WINDOW = 8

# (statistic, least, most): a text passes when every statistic lies within its bounds.
RULES = (
    ("n_words", 20, None),
    ("repeat_share", None, 0.30),
    ("mean_word_length", 2.0, 20.0),
    ("symbols_per_word", None, 0.30),
    ("stop_word_share", 0.01, None),
    ("duplicate_line_share", None, 0.50),
)


def repeated_words(ws: Column) -> Column:
    """Words that lie in a ``WINDOW``-word window which the text has at least twice, the first included.

    Windows are compared by 64-bit hash. Only a text that has equal windows pays for finding where they lie:
    hashes are sorted with their positions, and each repeated window adds the words up to the next one.
    """
    def covered(hashes: Column) -> Column:
        by_hash = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        same = lambda s, a, b: F.get(s, a)["h"] == F.get(s, b)["h"]
        # A one-element array binds the sorted pairs once for the lambdas below it.
        where = F.flatten(F.transform(F.array(by_hash), lambda s: F.sort_array(F.transform(
            F.filter(s, lambda x, j: F.coalesce(same(s, j, j - 1), F.lit(False)) | F.coalesce(same(s, j, j + 1), F.lit(False))),
            lambda x: x["i"]))))
        steps = F.flatten(F.transform(F.array(where), lambda p: F.transform(
            p, lambda x, j: F.least(F.lit(WINDOW), F.coalesce(F.get(p, j + 1) - x, F.lit(WINDOW))))))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda a, x: a + x)

    hashes = F.transform(F.sequence(F.lit(0), F.size(ws) - WINDOW),
                         lambda i: F.xxhash64(*[F.get(ws, i + k) for k in range(WINDOW)]))
    counted = F.transform(F.array(hashes), lambda h: F.when(
        F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(F.lit(0).cast("long")))
    return F.when(F.size(ws) > WINDOW, F.get(counted, F.lit(0))).otherwise(F.lit(0).cast("long"))


def _statistics(df: DataFrame, text: Column) -> DataFrame:
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    df = df.withColumns({"_words": words(text), "_lines": lines})
    counts = {
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": F.length(F.regexp_replace(text, r"[^#*$%&|<>]++", "")).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_repeat_words": repeated_words(F.col("_words")),
        "n_stop_words": F.size(F.filter("_words", lambda w: F.lower(w).isin(STOP_WORDS))).cast("long"),
        "n_lines": F.size("_lines").cast("long"),
    }
    return df.withColumns(counts).drop("_words", "_lines")


def _compile(rules) -> Column:
    """The rule table as one Boolean expression over the counts. Products replace quotients, so no text divides by 0."""
    over = {"n_words": ("n_words", None), "repeat_share": ("n_repeat_words", "n_words"),
            "mean_word_length": ("word_chars", "n_words"), "symbols_per_word": ("n_symbols", "n_words"),
            "stop_word_share": ("n_stop_words", "n_words"), "duplicate_line_share": ("n_dup_lines", "n_lines")}
    passes = F.lit(True)
    for name, least, most in rules:
        part, whole = over[name]
        # Shares are compared as whole numbers of hundredths, which no rounding can tip.
        value, unit = F.col(part) * 100, F.col(whole) if whole else F.lit(1)
        if least is not None:
            passes = passes & (value >= unit * round(least * 100))
        if most is not None:
            passes = passes & (value <= unit * round(most * 100))
    return passes


def apply_rules(df: DataFrame, text_col: str = "text", rules=RULES) -> DataFrame:
    """``df`` with the counts behind the rules, and ``kept``: whether the text passes all of them.

    A null or empty text has no words and fails. Input columns with the names of added ones are replaced.
    """
    return _statistics(df, F.col(text_col)).withColumn("kept", _compile(rules))
