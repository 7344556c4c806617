"""Text cleaning of posts, as regular-expression column expressions.

The steps run in order, each reading the column the previous one made:
normalize (the stored tweet), scrub (mentions and URLs out), tokenize, and
filter tokens into the processed word string that is scored and searched.
Everything stays inside Spark's JVM expressions, so a batch job and a
streaming job share one code path and whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns of the post cleaning, in the order they are applied.
NON_ASCII = r"[^\x00-\x7F]"
SPACE_RUN = r"[ \t\n\x0B\f\r]+"
MENTION = r"@\w+"
URL = r"https?://[!$-_a-z]+"
TOKEN = (r"[<>]?[:;=8][-o*']?[()\[\]{}dDpP/:@|\\]|<3|#+\w+"
         r"|[A-Za-z][A-Za-z'_-]+[A-Za-z]|[+-]?\d+[,/.:-]\d+|\w+|\.{2,}|\S")

# Emoticons removed by the opt-in stripping, when they stand alone between
# whitespace: eyes first, mouth first (mirrored), or a heart.
EMOTICON_EYES_FIRST = r"[<>]?[:;=8][-o*']?[)\](\[dDpP/:}{@|\\]"
EMOTICON_MOUTH_FIRST = r"[)\](\[dDpP/:}{@|\\][-o*']?[:;=8][<>]?"
EMOTICON_HEART = r"<3"
STANDALONE_EMOTICON = (r"(?<=^|\s)(?:" + EMOTICON_EYES_FIRST + "|" + EMOTICON_MOUTH_FIRST
                       + "|" + EMOTICON_HEART + r")(?=\s|$)")

MIN_TOKEN_LENGTH = 3


def normalize(text: Column) -> Column:
    """The stored tweet: non-ASCII removed, whitespace runs collapsed, trimmed."""
    ascii_only = F.regexp_replace(text, NON_ASCII, "")
    return F.trim(F.regexp_replace(ascii_only, SPACE_RUN, " "))


def scrub(tweet: Column, strip_emoticons: bool = False) -> Column:
    """Remove @mentions, then URLs, and optionally standalone emoticons.

    URLs go before emoticons so that ``:/`` inside ``http://`` is never
    mistaken for one. The URL class stops at ``#``, so a fragment survives.
    """
    out = F.regexp_replace(F.regexp_replace(tweet, MENTION, ""), URL, "")
    if strip_emoticons:
        out = F.regexp_replace(out, STANDALONE_EMOTICON, "")
    return out


def tokenize(clean: Column) -> Column:
    """Leftmost non-overlapping TOKEN matches, keeping tags and emoticons whole."""
    return F.regexp_extract_all(clean, F.lit(TOKEN), 0)


def filter_tokens(tokens: Column, stop_words: Iterable[str]) -> Column:
    """Lowercase; drop short, all-digit and stop tokens; keep order and repeats.

    ``stop_words`` becomes an ``IN`` list, which Spark turns into a hash set
    once it has more than a handful of entries.
    """
    stops = sorted(set(stop_words))
    lowered = F.transform(tokens, lambda t: F.lower(t))

    def keep(t: Column) -> Column:
        cond = (F.length(t) >= MIN_TOKEN_LENGTH) & ~t.rlike(r"^[0-9]+$")
        if stops:
            cond = cond & ~t.isin(stops)
        return cond

    return F.filter(lowered, keep)


def processed_text(words: Column) -> Column:
    """The processed word string: kept tokens joined by single spaces."""
    return F.array_join(words, " ")


def contains_hashtag(processed: Column, hashtag: str) -> Column:
    """Substring test of the lowercased tag, so longer tags also match."""
    return F.coalesce(F.instr(processed, hashtag.lower()) > 0, F.lit(False))
