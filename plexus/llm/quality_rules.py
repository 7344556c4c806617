"""Quality rules with an isolation forest over their statistics.

Plain limits reject texts that are too short or repeat themselves. Beyond them,
isolation forests tell unusual texts: they split the rule statistics at random
until a document stands alone, and few splits mean an anomaly. There is a forest
for each statistic and one for all together. Labelled rows set the score beyond
which a forest rejects a document, so a statistic that does not tell good from
bad documents rejects none.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable
from functools import reduce
from operator import and_, or_

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DoubleType, LongType, StructField, StructType

from plexus.llm.frames import stored, unused

SYMBOLS = re.compile(r"[#*$%&|<>]")
WINDOW_WORDS = 5
LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20
TREES, TREE_ROWS = 100, 256
SCORE_STEPS = 1000
GOOD_WEIGHT = 20
STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def text_statistics(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, their characters, symbols, repeated lines and repeated words of a text.

    Words are runs other than ASCII white space. A line with a word counts as
    repeated if an earlier line equals it. A word counts as repeated if it lies
    in a five-word window that occurs twice or more. A null text has no words.
    """
    text = text or ""
    words = text.encode().split()
    chars = len(text) - sum(map(text.count, " \t\n\v\f\r"))
    lines = [line for line in text.split("\n") if line.strip(" \t\n\v\f\r")]
    windows = list(zip(*(words[i:] for i in range(WINDOW_WORDS))))
    repeated = 0
    if len(seen := set(windows)) < len(windows):
        counts = dict.fromkeys(seen, 0)
        for w in windows:
            counts[w] += 1
        covered = 0
        for i, w in enumerate(windows):
            if counts[w] > 1:
                repeated += i + WINDOW_WORDS - max(i, covered)
                covered = i + WINDOW_WORDS
    return len(words), chars, len(SYMBOLS.findall(text)), len(lines) - len(set(lines)), repeated


@F.pandas_udf(StructType([StructField(name, LongType()) for name in STATISTICS]))
def statistics(text: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([text_statistics(t) for t in text], columns=STATISTICS, dtype="int64")


def base_failed(rules: Column | pd.DataFrame) -> Column | pd.Series:
    return ((rules["n_words"] < LEAST_WORDS)
            | (100 * rules["n_repeat_words"] > MOST_REPEATED_PERCENT * rules["n_words"]))


def features(rules: pd.DataFrame) -> np.ndarray:
    """The statistics in proportion to a text's words, so that length is no anomaly."""
    per_word = rules[["word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]].to_numpy(float)
    return per_word / np.maximum(rules["n_words"].to_numpy(float), 1)[:, None]


def usual_depth(rows: int) -> float:
    """The mean number of splits that an unsuccessful search takes among ``rows``."""
    return 0.0 if rows < 2 else 2 * (math.log(rows - 1) + np.euler_gamma if rows > 2 else 0.5) - 2 * (rows - 1) / rows


class IsolationForest:
    """Random trees over rows of features; each node is a row of ``nodes``.

    A node holds the feature it splits, the value, its two children and, in a
    leaf, the splits to get there plus those that its rows would still take.
    """

    def __init__(self, rows: np.ndarray, trees: int = TREES, tree_rows: int = TREE_ROWS, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.nodes: list[tuple[int, float, int, int, float]] = []
        self.tree_rows = min(tree_rows, len(rows))
        self.roots = [self._grow(rows[rng.choice(len(rows), self.tree_rows, replace=False)], 0, rng)
                      for _ in range(trees if len(rows) else 0)]

    def _grow(self, rows: np.ndarray, depth: int, rng: np.random.Generator) -> int:
        at = len(self.nodes)
        low, high = rows.min(axis=0), rows.max(axis=0)
        if len(rows) < 2 or depth >= math.ceil(math.log2(self.tree_rows)) or not (uneven := np.flatnonzero(low < high)).size:
            self.nodes.append((0, math.inf, at, at, depth + usual_depth(len(rows))))
            return at
        feature = int(rng.choice(uneven))
        value = rng.uniform(low[feature], high[feature])
        left = rows[:, feature] <= value
        self.nodes.append((feature, value, 0, 0, 0.0))
        children = self._grow(rows[left], depth + 1, rng), self._grow(rows[~left], depth + 1, rng)
        self.nodes[at] = (feature, value, *children, 0.0)
        return at

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """0 to 1 for each row; the shorter the paths, the higher."""
        if not self.roots:
            return np.zeros(len(rows))
        feature, value, left, right, length = map(np.array, zip(*self.nodes))
        depth, each = np.zeros(len(rows)), np.arange(len(rows))
        for root in self.roots:
            node = np.full(len(rows), root)
            for _ in range(math.ceil(math.log2(max(self.tree_rows, 2)))):
                node = np.where(rows[each, feature[node]] <= value[node], left[node], right[node])
            depth += length[node]
        return 2 ** (-depth / len(self.roots) / max(usual_depth(self.tree_rows), 1e-9))


class Forests:
    """One forest for each feature, and one for all of them."""

    def __init__(self, rows: np.ndarray, seed: int = 0):
        self.columns = [[i] for i in range(rows.shape[1])] + [list(range(rows.shape[1]))]
        self.forests = [IsolationForest(rows[:, c], seed=seed) for c in self.columns]

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """The anomaly scores of each row, a column for each forest."""
        return np.stack([f.scores(rows[:, c]) for f, c in zip(self.forests, self.columns)], axis=1)


def judge(forests: Forests, limits: list[float]) -> Callable[[Column], Column]:
    """A function of the text that gives the rule statistics and the verdict on it."""
    fields = [StructField(name, LongType()) for name in STATISTICS]
    fields += [StructField("base_failed", BooleanType()), StructField("anomaly", ArrayType(DoubleType())),
               StructField("kept", BooleanType())]

    @F.pandas_udf(StructType(fields))
    def verdict(text: pd.Series) -> pd.DataFrame:
        rules = pd.DataFrame([text_statistics(t) for t in text], columns=STATISTICS, dtype="int64")
        scores = forests.scores(features(rules))
        failed = base_failed(rules)
        return rules.assign(base_failed=failed, anomaly=list(scores), kept=~failed & (scores < np.array(limits)).all(axis=1))

    return verdict


def fit(docs: DataFrame, labels: DataFrame, seed: int = 0, good_weight: float = GOOD_WEIGHT) -> tuple[Forests, list[float]]:
    """The forests, and for each the score from which on a document is rejected.

    ``labels`` holds ``doc_id, quality`` (0: bad). The forests grow from at most
    ``TREES * TREE_ROWS`` labelled documents that pass the plain limits, chosen
    by a hash of the id. The limits are set from all labelled documents, one
    after the other: each rejects the largest further share of the bad ones,
    less ``good_weight`` times the share of good ones. A forest whose limit
    gains nothing rejects nothing.
    """
    known = (labels.where("doc_id IS NOT NULL AND quality IS NOT NULL")
             .groupBy("doc_id").agg(F.min("quality").alias("quality")))
    # Statistics come before the join, so that no text is shuffled.
    judged = stored(docs.select("doc_id", statistics("text").alias("rules")).where(~base_failed(F.col("rules")))
                    .join(known, "doc_id"), "labelled-statistics")
    # A slice of the hashes keeps what tasks send for the sample from growing with them.
    share = min(1.0, 2 * TREES * TREE_ROWS / max(judged.count(), 1))
    drawn = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1_000_000)) < share * 1_000_000
    sample = (judged.where(drawn).orderBy(F.xxhash64(F.lit(seed), "doc_id", "rules")).limit(TREES * TREE_ROWS)
              .select("rules.*").toPandas())
    forests = Forests(features(sample), seed)

    @F.pandas_udf(ArrayType(DoubleType()))
    def scores(rules: pd.DataFrame) -> pd.Series:
        return pd.Series(list(forests.scores(features(rules))))

    scored = stored(judged.select((F.col("quality") > 0).cast("int").alias("good"), scores("rules").alias("scores")),
                    "labelled-scores")
    limits = [math.inf] * len(forests.columns)
    shares, totals = np.zeros((len(limits), 2, SCORE_STEPS + 1)), None
    while True:
        # Each turn adds the limit that gains most among the documents still kept.
        kept = reduce(and_, (F.col("scores")[i] < limit for i, limit in enumerate(limits)))
        tallied = (scored.where(kept).select("good", F.posexplode("scores"))
                   .groupBy("pos", "good", F.floor(F.col("col") * SCORE_STEPS).cast("int").alias("step")).count())
        shares[:] = 0
        for row in tallied.collect():  # SCORE_STEPS rows a forest and label at most
            shares[row.pos, row.good, row.step] = row["count"]
        shares = shares[:, :, ::-1].cumsum(axis=2)[:, :, ::-1]
        totals = np.maximum(shares[0, :, 0], 1) if totals is None else totals
        gain = shares[:, 0] / totals[0] - good_weight * shares[:, 1] / totals[1]
        forest = int(gain.max(axis=1).argmax())
        if gain[forest].max() <= 0 or not shares[0, 1, 0]:
            return forests, limits
        best = np.flatnonzero(gain[forest] == gain[forest].max())
        limits[forest] = float(best[len(best) // 2]) / SCORE_STEPS


def judged(docs: DataFrame, labels: DataFrame, seed: int = 0) -> DataFrame:
    """``docs`` with the rule statistics, ``base_failed``, ``anomaly`` and ``kept``.

    Needs ``doc_id`` and ``text`` in ``docs``; new columns replace those of the
    same names. ``anomaly`` has a score from each forest. Every row is judged on
    its own, repeated or not; a null text has no words and fails.
    """
    new = [*STATISTICS, "base_failed", "anomaly", "kept"]
    rest = [c for c in docs.columns if c.lower() not in new]
    at = unused(docs, "verdict")
    return (docs.select(*rest, judge(*fit(docs, labels, seed))("text").alias(at))
            .select(*rest, *(F.col(at)[c].alias(c) for c in new)))


def kept_documents(docs: DataFrame, labels: DataFrame, seed: int = 0) -> DataFrame:
    """The rows of ``docs`` that the rules keep, with all their columns."""
    return docs.where(judge(*fit(docs, labels, seed))("text")["kept"])
