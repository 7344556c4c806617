"""Lexicon sentiment scoring of processed post text.

Rules, applied to each word of the processed text (split on single spaces):

1. A word equal to a lexicon token takes its valence ``v``; any other word
   scores 0 and no rule changes it.
2. For each booster one, two or three words earlier, ``v`` moves away from
   zero by ``BOOSTER_STEP`` times the distance weight.
3. If any of the three preceding words is a negator, ``v`` is multiplied by
   ``NEGATION_FACTOR`` once.
4. The valences add up to ``s`` exactly, and
   ``compound = round(s / sqrt(s*s + 15), 4)``.

Exactness: valences have three decimals, pushes five and the negation
factor two, so every word score is a whole number of 1e-7 units. Scores are
added as BIGINT units (the order of addition never matters) and turned into
a double once, giving the nearest double to the exact sum.

The context of rules 2 and 3 only needs the word lists, so it is computed
with array functions on the word array; the valences come from a join.
"""

from __future__ import annotations

from collections.abc import Iterable
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Constants of the booster and negation rules.
BOOSTER_STEP = Decimal("0.293")
BOOSTER_DISTANCE_WEIGHTS = (Decimal("1"), Decimal("0.95"), Decimal("0.9"))
NEGATION_FACTOR = Decimal("-0.74")
COMPOUND_ALPHA = 15

# Fixed-point units: valences and pushes in 1e-5, the factor in 1e-2.
VALENCE_UNITS = 10 ** 5
FACTOR_UNITS = 10 ** 2
SUM_UNITS = VALENCE_UNITS * FACTOR_UNITS
PUSH_UNITS = tuple(int(BOOSTER_STEP * w * VALENCE_UNITS) for w in BOOSTER_DISTANCE_WEIGHTS)
NEGATED_UNITS = int(NEGATION_FACTOR * FACTOR_UNITS)


def _member(col: Column, words: list[str]) -> Column:
    return F.coalesce(col.isin(words), F.lit(False)) if words else F.lit(False)


def valence_units(valence: Column) -> Column:
    """A DECIMAL valence as a BIGINT count of 1e-5 units (exact for 3 decimals)."""
    return (valence * F.lit(VALENCE_UNITS)).cast("bigint")


def word_context(words: Column, pos: Column, negators: list[str], boosters: list[str]):
    """Booster push (1e-5 units) and negation flag of the word at 1-based ``pos``."""
    push = F.lit(0).cast("bigint")
    negated = F.lit(False)
    for d, units in enumerate(PUSH_UNITS, start=1):
        prev = F.when(pos > d, F.try_element_at(words, pos - d))
        push = push + F.when(_member(prev, boosters), F.lit(units)).otherwise(F.lit(0))
        negated = negated | _member(prev, negators)
    return push, negated


def word_score(v_units: Column, push: Column, negated: Column) -> Column:
    """One word's adjusted valence in 1e-7 units."""
    v = F.coalesce(v_units, F.lit(0).cast("bigint"))
    moved = F.when(v > 0, v + push).when(v < 0, v - push).otherwise(F.lit(0).cast("bigint"))
    return moved * F.when(negated, F.lit(NEGATED_UNITS)).otherwise(F.lit(FACTOR_UNITS))


def word_contexts(words: Column, negators: Iterable[str], boosters: Iterable[str], row: Column) -> Column:
    """Per word: the word, its booster push (1e-5 units), its negation flag, and ``row`` at the first."""
    neg, boost = sorted(set(negators)), sorted(set(boosters))

    def context(w: Column, i: Column) -> Column:
        push, negated = word_context(words, i + 1, neg, boost)
        return F.struct(w.alias("word"), push.alias("push"), negated.alias("negated"),
                        F.when(i == 0, row).alias("row"))

    return F.transform(words, context)


def compound(s_units: Column) -> Column:
    """Normalize the valence sum into [-1, 1], rounded half away from zero."""
    sd = s_units.cast("double") / F.lit(float(SUM_UNITS))
    return F.round(sd / F.sqrt(sd * sd + F.lit(COMPOUND_ALPHA)), 4)


def label(compound_score: Column) -> Column:
    """positive above zero, negative below, neutral only at exactly zero."""
    return (F.when(compound_score > 0, F.lit("positive"))
            .when(compound_score < 0, F.lit("negative"))
            .otherwise(F.lit("neutral")))


def split_words(processed: Column) -> Column:
    return F.split(processed, " ", -1)
