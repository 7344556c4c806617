"""Scoring texts with a log-bilinear neural language model.

The model predicts each word from the three words before it. Frequent words have
vectors of their own, and the larger the corpus, the more of them; the others
share vectors with the words of the same ending and, inside it, have a
probability by their counts in the corpus. A context is the sum of its words'
vectors, each weighted by its place, and the probability of a word grows with
the product of its vector and the context.

Words are dealt into groups by frequency, and the model predicts the group and
then the word in it. This takes two small matrix products instead of one with
all words, and the probabilities still add up to exactly one. The model learns
from every word of every training text: Spark tasks each train a copy on their
texts, and the copies are averaged several times on the way.
"""

from __future__ import annotations

import copy
import math
import zlib
from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plexus.llm.frames import stored

#: Words whose counts every task holds; the counts of all others are joined to
#: the texts. As many of them as the root of the corpus's tokens have own vectors.
HELD_WORDS = 100_000
#: Vectors for words by ending.
ENDINGS = 256
COUNTED_AT_ONCE = 300_000
PUNCTUATION = ".,;:!?)\"'"
CONTEXT, VECTOR, RATE, BATCH = 3, 32, 0.15, 1024
#: Times that learners average their vectors, and the root of the corpus's tokens for each learner.
ROUNDS, LEARNER = 4, 200
#: A corpus with fewer than so many tokens for each vector is read several times, up to a limit.
EXAMPLES, MOST_PASSES = 256, 10
#: Vectors in one row of a learner's result.
SENT_ROWS = 256
#: Neighbouring words that a learning step takes together, as they share most of their contexts.
RUN = 16
#: Texts split at once, tokens scored at once, and rows of one matrix product, which stays in a processor's cache.
TEXTS, BLOCK, PRODUCT = 500, 65_536, 1024


def split(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The different words of the texts, the number of each text's words in turn, and how many these are.

    Words are runs other than ASCII white space, with A-Z in lower case. Each
    text, null or not, ends with the empty word.
    """
    texts = pc.ascii_trim_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    last = pc.if_else(pc.equal(texts, ""), "", " ")  # splitting at a last space leaves an empty word
    found = pc.ascii_split_whitespace(pc.binary_join_element_wise(texts, last, ""))
    each = found.flatten().dictionary_encode()
    return each.dictionary, each.indices.to_numpy(), found.value_lengths().to_numpy()


def slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in slices of ``TEXTS`` rows, which bound the memory for their words."""
    for batch in batches:
        for start in range(0, batch.num_rows, TEXTS):
            yield batch.slice(start, TEXTS)


def endings(words: pa.Array) -> np.ndarray:
    """The number of each word's ending: its last two letters or bytes, hashed."""
    last = pc.binary_slice(pc.ascii_rtrim(words, PUNCTUATION).cast(pa.binary()), -2, None).dictionary_encode()
    return np.array([zlib.crc32(e) % ENDINGS for e in last.dictionary.to_pylist()], np.int64)[last.indices.to_numpy()]


class Vocabulary:
    """The most frequent words, in order, with their counts and kinds.

    A kind is what the model has a vector for: 0 is the end of a text, which is
    the empty word, 1 to ``own`` are the most frequent other words, and the last
    ``ENDINGS`` are the endings of all others.
    """

    def __init__(self, counted: list[tuple[bytes, int]], tokens: int):
        self.index = {word: i for i, (word, _) in enumerate(counted)}
        self.held = pa.array(self.index, pa.binary()).cast(pa.string())
        self.log_counts = np.log10([n + 1 for _, n in counted] + [1])
        others = [i for word, i in self.index.items() if word]
        self.own = min(len(others), math.isqrt(tokens))
        self.kinds = np.append(self.own + 1 + endings(self.held), 0)
        self.kinds[others[:self.own]] = np.arange(1, self.own + 1)
        if b"" in self.index:
            self.kinds[self.index[b""]] = 0
        self.size = 1 + self.own + ENDINGS

    def find(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The index of each word, -1 for a rare one, and its kind."""
        at = pc.fill_null(pc.index_in(words, self.held), -1).to_numpy()
        kinds, rare = self.kinds[at], np.flatnonzero(at < 0)
        kinds[rare] = self.own + 1 + endings(words.take(pa.array(rare)))
        return at, kinds


def word_counts(texts: DataFrame) -> DataFrame:
    """``word, n`` over all texts; the end of a text is the empty word."""
    def run(batches):
        found = pa.table({"word": pa.array([], pa.string()), "n": pa.array([], pa.int64())})
        for batch in slices(batches):
            words, each, _ = split(batch["text"])
            found = pa.concat_tables([found, pa.table({"word": words, "n": np.bincount(each, minlength=len(words))})])
            if len(found) > COUNTED_AT_ONCE:
                found = found.group_by("word", use_threads=False).aggregate([("n", "sum")]).rename_columns(["word", "n"])
                if len(found) > COUNTED_AT_ONCE // 2:
                    yield from found.to_batches()
                    found = found.slice(0, 0)
        yield from found.group_by("word", use_threads=False).aggregate([("n", "sum")]).rename_columns(["word", "n"]).to_batches()

    return texts.select("text").mapInArrow(run, "word STRING, n BIGINT").groupBy("word").agg(F.sum("n").alias("n"))


def frequent_words(counts: DataFrame) -> tuple[list[tuple[bytes, int]], int]:
    """Up to ``HELD_WORDS`` most frequent words with their counts, and the least of these.

    How many words have about each count sets the least; only then are words sent.
    """
    size = F.floor(F.log2("n") * 16)
    total, least = 0, None
    for row in sorted(counts.groupBy(size.alias("size")).agg(F.count(F.lit(1)).alias("words"), F.min("n").alias("n")).collect(),
                      reverse=True):
        total += row.words
        if total > HELD_WORDS:
            break
        least = row.n
    if least is None:
        return [], 1 << 62
    held = [(r.word.encode(), r.n) for r in counts.where(F.col("n") >= least).collect()]
    return sorted(held, key=lambda w: (-w[1], w[0])), least


def in_runs(kinds: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Texts of the given lengths, joined in ``kinds``, as rows of ``RUN`` kinds after the ``CONTEXT`` kinds before them.

    Every word is in one run. Places before a text and after the last are -1.
    """
    at = np.arange(len(kinds)) + np.repeat(CONTEXT * np.arange(1, len(lengths) + 1), lengths)
    places = len(kinds) + CONTEXT * (len(lengths) - 1)
    joined = np.full(CONTEXT + -(-places // RUN) * RUN, -1)
    joined[at] = kinds
    return np.lib.stride_tricks.sliding_window_view(joined, CONTEXT + RUN)[::RUN]


class Table:
    """Vectors that learn by Adagrad, so that rare words learn as fast as frequent ones.

    The last column of ``state`` sums the squared slopes of each vector.
    """

    def __init__(self, values: np.ndarray):
        self.state = np.column_stack([values, np.full(len(values), 1e-6)]).astype(np.float32)

    @property
    def values(self) -> np.ndarray:
        return self.state[:, :-1]

    def take(self, rows: np.ndarray) -> np.ndarray:
        """The vectors of ``rows``."""
        return self.state.take(rows, axis=0)[:, :-1]  # taking from ``values`` would copy all of them first

    def move(self, slopes: np.ndarray, rate: float, rows: np.ndarray | None = None) -> None:
        """Move all vectors, or those of different ``rows``, against their slopes."""
        state = self.state if rows is None else self.state.take(rows, axis=0)
        state[:, -1] += np.einsum("ij,ij->i", slopes, slopes) / slopes.shape[1]
        steps = np.zeros_like(state)  # taking off whole rows is faster
        np.multiply(slopes, rate / np.sqrt(state[:, -1:]), out=steps[:, :-1])
        state -= steps
        if rows is not None:
            self.state[rows] = state

    def learn(self, rows: np.ndarray, slopes: np.ndarray, rate: float) -> None:
        """Move ``rows``, which may repeat, against the sums of their slopes."""
        order = np.argsort(rows.astype(np.uint16) if len(self.state) <= 1 << 16 else rows, kind="stable")  # short ones sort faster
        ordered = rows[order]
        starts = np.flatnonzero(np.diff(ordered, prepend=-1))
        pairs = slopes.view(np.complex64).take(order, axis=0)  # adds two columns at once
        self.move(np.add.reduceat(pairs, starts, axis=0).view(np.float32), rate, ordered[starts])


def exponentials(scores: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray | float]:
    """Exponentials of the scores, their sum for each row, and what was first taken off the row's scores."""
    ones = np.ones(scores.shape[1], scores.dtype)
    with np.errstate(over="ignore"):
        found = np.exp(scores)
        sums = found @ ones
    if 1e-30 < sums.min(initial=1) and sums.max(initial=1) < 1e30:
        return found, sums, 0.0
    top = scores.max(axis=1, keepdims=True)  # the sums are too far from one for single precision
    found = np.exp(scores - top)
    return found, found @ ones, top[:, 0]


def surprise(scores: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Each row's probabilities by its scores, less one for the ``right`` column."""
    chances, sums, _ = exponentials(scores)
    chances *= (1 / sums)[:, None]
    chances[np.arange(len(right)), right] -= 1
    return chances


def log_sums(scores: np.ndarray) -> np.ndarray:
    """Logarithm of the summed exponentials of each row."""
    _, sums, top = exponentials(scores)
    return np.log(sums) + top


class Model:
    """Probabilities of kinds after contexts.

    ``counts`` says how often each kind occurs, and is never 0. The last column
    of the target vectors is a bias, met by a one in the context. The roots of the
    chances in a group add up to about one: with small groups of frequent kinds and
    large ones of rare kinds, the fewest scores are needed for each word.
    """

    def __init__(self, counts: np.ndarray, seed: int = 0):
        self.rng = np.random.default_rng(seed)
        self.batch = max(BATCH, 32 * (math.isqrt(len(counts) - 1) + 1))  # enough for every group
        chances = counts / counts.sum()
        roots = np.cumsum(np.sqrt(chances))
        self.groups_of = np.append((roots - roots[0]).astype(np.int16), np.int16(-1))  # at most the root of the number of kinds
        self.starts = np.flatnonzero(np.diff(self.groups_of[:-1], prepend=-1))
        self.members = [slice(*ends) for ends in zip(self.starts.tolist(), [*self.starts[1:].tolist(), len(counts)])]
        #: Rough sizes of the groups, each about four times the one before.
        self.sizes = np.array([(members.stop - members.start).bit_length() // 2 for members in self.members])
        in_groups = np.add.reduceat(chances, self.starts)
        self.words = Table(self.rng.normal(0, 0.1, (len(counts), VECTOR)))
        self.places = Table(np.ones((CONTEXT, VECTOR)))
        self.groups, self.targets = (Table(np.column_stack([self.rng.normal(0, 0.1, (len(c), VECTOR)), np.log(c)]))
                                     for c in (in_groups, chances / in_groups[self.group(np.arange(len(counts)))]))

    @property
    def tables(self) -> list[Table]:
        return [self.words, self.places, self.groups, self.targets]

    def group(self, kinds: np.ndarray) -> np.ndarray:
        """The group of each kind, -1 for -1."""
        return self.groups_of[kinds]

    def context(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The context of each kind in the runs of ``rows``, and the vectors of all kinds in them."""
        vectors = self.words.take(np.maximum(rows, 0).ravel()).reshape(*rows.shape, VECTOR)
        run = rows.shape[1] - CONTEXT
        out = np.ones((len(rows), run, VECTOR + 1), np.float32)
        out[:, :, :-1] = sum(vectors[:, j:j + run] * self.places.values[j] for j in range(CONTEXT))
        return out.reshape(-1, VECTOR + 1), vectors

    def by_group(self, kinds: np.ndarray) -> tuple[np.ndarray, list[tuple[slice, list[tuple[slice, slice]]]]]:
        """An order of all kinds but -1 by group, and small blocks of that order.

        For each group in a block, there are its kinds and its part of the block.
        The groups of a block have about the same size.
        """
        group, blocks = self.group(kinds), []
        order = np.argsort(group, kind="stable")[np.count_nonzero(kinds < 0):]
        group = group[order]
        cuts = np.union1d(np.flatnonzero(np.diff(self.sizes[group])) + 1, np.arange(0, len(order), PRODUCT)).tolist()
        for at, end in zip(cuts, [*cuts[1:], len(order)]):
            here = group[at:end]
            first = np.flatnonzero(np.diff(here, prepend=-1))
            parts = map(slice, first.tolist(), [*first[1:].tolist(), len(here)])
            blocks.append((slice(at, at + len(here)), [(self.members[g], part) for g, part in zip(here[first].tolist(), parts)]))
        return order, blocks

    def scores_inside(self, context: np.ndarray, parts: list[tuple[slice, slice]]) -> np.ndarray:
        """Scores of the kinds in each context's group; groups of fewer kinds than others have low scores after them."""
        targets, width = self.targets.values, max(members.stop - members.start for members, _ in parts)
        scores = np.full((len(context), width), -np.inf, np.float32)
        for members, part in parts:
            np.matmul(context[part], targets[members].T, out=scores[part, :members.stop - members.start])
        return scores

    def train(self, rows: np.ndarray, passes: int = 2, rate: float = RATE) -> Model:
        """Learn from runs of kinds, each in a row after the ``CONTEXT`` kinds before it."""
        batch = self.batch // (rows.shape[1] - CONTEXT)
        for _ in range(passes):
            rows = self.rng.permutation(rows)
            for at in range(0, len(rows), batch):
                self.learn(rows[at:at + batch], rate)
        return self

    def learn(self, rows: np.ndarray, rate: float) -> None:
        """One step towards higher probabilities of the kinds in the runs of ``rows``."""
        kinds, run = rows[:, CONTEXT:].ravel(), rows.shape[1] - CONTEXT
        everywhere, vectors = self.context(rows)
        order, blocks = self.by_group(kinds)
        context, kinds = everywhere.take(order, axis=0), kinds[order]
        group, slope = self.group(kinds), np.empty_like(context)
        inside = kinds - self.starts[group]
        groups, targets = self.groups.values, self.targets.values
        by_group, by_target = np.zeros_like(groups), np.zeros_like(targets)
        for block, parts in blocks:
            here, back = context[block], slope[block]
            wrong = surprise(here @ groups.T, group[block])
            np.matmul(wrong, groups, out=back)
            by_group += wrong.T @ here
            # Only the products go group by group; most groups have few rows.
            wrong = surprise(self.scores_inside(here, parts), inside[block])
            for members, part in parts:
                share = wrong[part, :members.stop - members.start]
                back[part] += share @ targets[members]
                by_target[members] += share.T @ here[part]
        self.groups.move(by_group, rate)
        self.targets.move(by_target, rate)
        back = np.zeros((len(rows) * run, VECTOR), np.float32)
        back[order] = slope[:, :-1]
        back = back.reshape(len(rows), run, VECTOR)
        by_place, by_word = np.empty((CONTEXT, VECTOR), np.float32), np.zeros_like(vectors)
        for j, place in enumerate(self.places.values):
            by_place[j] = np.einsum("ijk,ijk->k", back, vectors[:, j:j + run])
            by_word[:, j:j + run] += back * place
        self.words.learn(np.maximum(rows, 0).ravel(), by_word.reshape(-1, VECTOR), rate)
        self.places.move(by_place, rate / 10)

    def log_chances(self, before: np.ndarray, kinds: np.ndarray) -> np.ndarray:
        """Log10 probability of each kind after the kinds before it."""
        return self.log_chances_in(np.column_stack([before, kinds]))

    def log_chances_in(self, rows: np.ndarray) -> np.ndarray:
        """Log10 probability of each kind in the runs of ``rows``, without places that are -1."""
        kinds = rows[:, CONTEXT:].ravel()
        order, blocks = self.by_group(kinds)
        context, out = self.context(rows)[0].take(order, axis=0), np.empty(len(kinds), np.float32)
        for block, parts in blocks:
            here, right = context[block], kinds[order[block]]
            group, each = self.group(right), np.arange(len(right))
            groups, inside = here @ self.groups.values.T, self.scores_inside(here, parts)
            out[order[block]] = (groups[each, group] - log_sums(groups)
                                 + inside[each, right - self.starts[group]] - log_sums(inside))
        return out[kinds >= 0] / math.log(10)

    def score(self, texts: list[np.ndarray]) -> np.ndarray:
        """Log10 probability of each text, given as kinds that end with the end."""
        lengths = np.array([len(t) for t in texts])
        rows = in_runs(np.concatenate(texts), lengths)
        each = np.concatenate([self.log_chances_in(rows[i:i + BLOCK // RUN]) for i in range(0, len(rows), BLOCK // RUN)])
        return np.add.reduceat(each.astype(float), np.cumsum(lengths) - lengths)


def learned(texts: DataFrame, vocabulary: Vocabulary, model: Model, tokens: int) -> Model:
    """``model`` after it has learned from every word of every text.

    The texts are dealt into ``ROUNDS`` parts. In each round, many learners start
    from the same model, each reads its share of the part, and their vectors are
    averaged. The number of learners grows with the root of the corpus, as the
    model does, so that what they send grows no faster than the corpus. A small
    corpus is read several times.
    """
    spark = texts.sparkSession
    learners = max(1, math.isqrt(tokens) // LEARNER)
    passes = max(1, min(MOST_PASSES, EXAMPLES * vocabulary.size // max(tokens, 1)))

    def average(found: pa.Table) -> pa.Table:
        found = found.sort_by("learner")
        states = np.stack([np.frombuffer(s.as_py(), np.float32) for s in found["state"]])
        weights = found["words"].to_numpy()
        return pa.table({"part": found["part"][:1], "at": found["at"][:1],
                         "state": pa.array([np.average(states, axis=0, weights=weights).astype(np.float32).tobytes()], pa.binary())})

    for turn in range(ROUNDS):
        shared = spark.sparkContext.broadcast((vocabulary, model))
        rate = RATE * (1 - turn / ROUNDS)

        def run(batches, shared=shared, rate=rate, turn=turn):
            (known, model), seen = shared.value, 0
            model = copy.deepcopy(model)
            for batch in slices(batches):
                found, each, lengths = split(batch["text"])
                model.train(in_runs(known.find(found)[1][each], lengths), passes, rate)
                seen += len(each)
            if seen:
                learner = TaskContext.get().partitionId()
                for part, table in enumerate(model.tables):
                    for at in range(0, len(table.state), SENT_ROWS):
                        yield pa.record_batch({"part": [part], "at": [at], "learner": [learner], "words": [seen],
                                               "state": pa.array([table.state[at:at + SENT_ROWS].tobytes()], pa.binary())})

        share = texts.select("text").where(F.pmod(F.xxhash64("text"), F.lit(ROUNDS)) == turn)
        states = (share.repartition(learners).mapInArrow(run, "part BIGINT, at BIGINT, learner BIGINT, words BIGINT, state BINARY")
                  .groupBy("part", "at").applyInArrow(average, "part BIGINT, at BIGINT, state BINARY"))
        for row in states.collect():
            state = model.tables[row.part].state
            state[row.at:row.at + SENT_ROWS] = np.frombuffer(row.state, np.float32).reshape(-1, state.shape[1])
    return model


def ending_counts(counts: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """For each ending, its tokens plus one for each word and one unseen word."""
    own = vocabulary.held.filter(pa.array(vocabulary.kinds[:-1] <= vocabulary.own))

    def run(batches):
        totals = np.zeros(ENDINGS)
        for batch in batches:
            others = batch.filter(pc.invert(pc.is_in(batch["word"], own)))
            totals += np.bincount(endings(others["word"]), others["n"].to_numpy() + 1.0, ENDINGS)
        yield pa.record_batch({"ending": np.arange(ENDINGS), "n": totals.astype(np.int64)})

    found = counts.select("word", "n").mapInArrow(run, "ending BIGINT, n BIGINT").groupBy("ending").agg(F.sum("n").alias("n"))
    totals = np.ones(ENDINGS)
    for row in found.collect():
        totals[row.ending] += row.n
    return totals


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Log10 probabilities of whole texts, by the model and by plain word counts.

    ``docs`` has ``doc_id, text``, ``training`` a ``text``. A null text is
    empty: its one token is the end. Returns ``doc_id, n_tokens, n_known``
    (tokens that the training texts have), ``train_tokens``, ``base_score``
    (each word by its count plus one) and ``score`` (the model's), one row a
    document, repeated or not. A word that no training text has counts as one
    unseen word, in either score.
    """
    counts = stored(word_counts(training), "word-counts")
    size = counts.agg(F.count(F.lit(1)).alias("words"), F.sum("n").alias("tokens")).first()
    tokens = size.tokens or 0
    base_each = math.log10(tokens + size.words + 1)
    held, least = frequent_words(counts)
    vocabulary = Vocabulary(held, tokens)
    by_ending = ending_counts(counts, vocabulary)
    own = np.ones(vocabulary.own + 1)
    for i in np.flatnonzero(vocabulary.kinds[:-1] <= vocabulary.own):
        own[vocabulary.kinds[i]] += held[i][1]
    model = learned(training, vocabulary, Model(np.concatenate([own, by_ending])), tokens)
    in_kind = np.log10(np.concatenate([np.ones(len(own)), by_ending]))
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, model, in_kind))

    def run(batches):
        known, model, in_kind = shared.value
        for batch in slices(batches):
            found, each, lengths = split(batch["text"])
            at, kinds = known.find(found)
            logs = known.log_counts[at]  # 0 for rare words
            shares = np.where(kinds > known.own, logs, 0) - in_kind[kinds]
            starts = np.cumsum(lengths) - lengths
            rare = np.flatnonzero(at[each] < 0)
            text = np.repeat(np.arange(len(lengths)), lengths)[rare]
            pairs, times = np.unique(text * len(found) + each[rare], return_counts=True)
            ends = np.searchsorted(pairs, np.arange(len(lengths) + 1) * len(found))
            yield pa.record_batch({
                "doc_id": batch["doc_id"], "n_tokens": lengths.astype(np.int64),
                "n_held": np.add.reduceat((at >= 0).astype(np.int64)[each], starts),
                "count_logs": np.add.reduceat(logs[each], starts),
                "model": model.score(np.split(kinds[each], starts[1:])) + np.add.reduceat(shares[each], starts),
                "rare": pa.ListArray.from_arrays(ends.astype(np.int32), pa.StructArray.from_arrays(
                    [found.take(pa.array(pairs % len(found))), pa.array(times)], ["word", "times"]))})

    scored = stored(docs.select("doc_id", "text")
                    .mapInArrow(run, "doc_id BIGINT, n_tokens BIGINT, n_held BIGINT, count_logs DOUBLE, model DOUBLE, "
                                     "rare ARRAY<STRUCT<word: STRING, times: BIGINT>>")
                    .withColumn("row", F.monotonically_increasing_id()), "scored-texts")
    rare = (scored.select("row", F.explode("rare").alias("r")).select("row", "r.word", "r.times")
            .join(counts.where(F.col("n") < least), "word")
            .groupBy("row").agg(F.sum("times").alias("n_rare"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("rare_logs")))
    n_rare, rare_logs = F.coalesce("n_rare", F.lit(0)), F.coalesce("rare_logs", F.lit(0.0))
    return (scored.drop("rare").join(rare, "row", "left")
            .select("doc_id", "n_tokens", (F.col("n_held") + n_rare).alias("n_known"),
                    F.lit(tokens).cast("bigint").alias("train_tokens"),
                    (F.col("count_logs") + rare_logs - F.col("n_tokens") * F.lit(base_each)).alias("base_score"),
                    (F.col("model") + rare_logs).alias("score")))
