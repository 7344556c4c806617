"""The three small lookups of the post jobs: gazetteer, lexicon and word lists.

The word lists hold closed classes of words (stop words, negators, boosters).
They are brought to the driver only behind a row-count check, and turned into
literal sets that every task evaluates locally. The gazetteer and the lexicon
can have any size; they are joined.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plexus.sources.tables import read_table

STOP, NEGATOR, BOOSTER = "stop", "negator", "booster"

# Largest word list turned into a literal hash set.
MAX_WORD_LIST = 50_000


class LookupTooLarge(ValueError):
    """A lookup table is larger than the bound for an in-task copy."""


def bounded_rows(df: DataFrame, limit: int, what: str) -> list:
    """Collect at most ``limit`` rows, refusing larger tables."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise LookupTooLarge(f"{what} has more than {limit} rows")
    return rows


def word_list(word_lists: DataFrame, name: str) -> list[str]:
    """The distinct words of one list, sorted."""
    rows = bounded_rows(
        word_lists.where((F.col("list_name") == name) & F.col("word").isNotNull())
        .select("word").distinct(), MAX_WORD_LIST, f"word list {name!r}")
    return sorted(r.word for r in rows)


@dataclass
class Lookups:
    """The lookup tables of the post jobs, read once per job."""

    gazetteer: DataFrame
    lexicon: DataFrame
    word_lists: DataFrame
    _cache: dict = field(default_factory=dict)

    def _lists(self) -> dict[str, list[str]]:
        """All three word lists, read in one bounded query."""
        if "lists" not in self._cache:
            names = (STOP, NEGATOR, BOOSTER)
            rows = bounded_rows(
                self.word_lists.where(F.col("list_name").isin(*names) & F.col("word").isNotNull())
                .select("list_name", "word").distinct(), len(names) * MAX_WORD_LIST, "word lists")
            self._cache["lists"] = {n: sorted(r.word for r in rows if r.list_name == n)
                                    for n in names}
        return self._cache["lists"]

    @property
    def stop_words(self) -> list[str]:
        return self._lists()[STOP]

    @property
    def negators(self) -> list[str]:
        return self._lists()[NEGATOR]

    @property
    def boosters(self) -> list[str]:
        return self._lists()[BOOSTER]

    def load(self) -> "Lookups":
        """Read the word lists now (before a stream starts)."""
        self._lists()
        return self


def read_lookups(spark: SparkSession, tables_dir: str) -> Lookups:
    return Lookups(gazetteer=read_table(spark, tables_dir, "gazetteer"),
                   lexicon=read_table(spark, tables_dir, "lexicon"),
                   word_lists=read_table(spark, tables_dir, "word_lists"))
