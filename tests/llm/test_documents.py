"""Corpus steps on documents, against brute force and exact round trips.

Texts are made up for these tests, unless read from a table.
"""

from __future__ import annotations

import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from plexus.llm import (language_model, line_dedup, packing, quality_rules, simhash, token_ids, token_records,
                        varied_pieces)
from plexus.llm.frames import text_key
from plexus.session import work_path
from tests.conftest import data_dir

SCHEMA = "doc_id BIGINT, text STRING"
LONG = " ".join(f"word{i % 977}" for i in range(60_000))
ODD = [None, "", " ", "\n\n", "one", "a b  c\td\r\n e", "x ▁ <|endoftext|> é😀", LONG]


def sentences(n: int, seed: int = 0) -> list[str]:
    draw = random.Random(seed)
    names = [a + b for a in ("al", "be", "cor", "dun", "el") for b in ("a", "or", "ith", "um", "en")]
    return [" ".join(draw.choice(names) for _ in range(draw.randint(20, 60))) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    texts = ODD + sentences(40)
    rows = [*enumerate(texts), (None, "no id"), (9, texts[9]), (9, "the same id")]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_words_encode_as_whole_texts():
    encoder = token_ids.WordEncoder(token_ids.tokenizer_path(), most_words=10)
    library = Tokenizer.from_file(token_ids.tokenizer_path())
    for text in ("x <|endoftext|> y", "a,. b, c. d.", "x_, y", "é, ü. ß", "..., a ., b", "²,  b", "we'll, 1, 2. 3", "\x01a, b.\nc, d"):
        assert encoder.encode(text) == np.array(library.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
    for text in [t or "" for t in ODD] + sentences(20) + ["don't 'll x12.5 a_b\nc d.", "a\n\nb", " x"]:
        assert encoder.encode(text) == np.array(library.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def test_packing_places_every_id_once(docs, empty):
    encoder = token_ids.encoder(token_ids.tokenizer_path())
    packed = packing.pack_documents(docs, token_ids.tokenizer_path(), capacity=64, group_documents=20).collect()
    whole = Counter((r.doc_id, encoder.encode(r.text or "") + bytes(4)) for r in docs.collect())
    by_start = sorted(packed, key=lambda r: (r.doc_id is None, r.doc_id or 0, r.start))
    for (doc_id, ids), n in whole.items():
        if doc_id != 9:
            assert b"".join(r.ids for r in by_start if r.doc_id == doc_id) == ids
    assert sum(r.length for r in packed) == sum(len(ids) // 4 * n for (_, ids), n in whole.items())
    assert all(r.length == 64 for r in packed if r.piece > 0)
    sequences = {}
    for r in packed:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 64
    assert packing.pack_documents(empty, token_ids.tokenizer_path()).count() == 0
    planned = packing.plan_sequences(docs, token_ids.tokenizer_path(), capacity=64).collect()
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in planned) == Counter(
        (r.doc_id, r.piece, r.start, r.length, zlib.crc32(r.ids)) for r in packed)
    assert len({r.sequence_id for r in planned}) <= len({r.sequence_id for r in packed})


def test_best_fit_takes_the_tightest_sequence():
    draw = random.Random(1)
    lengths = [draw.randint(1, 50) for _ in range(500)]
    rooms = []
    for length in sorted(lengths, reverse=True):
        fits = [(room, i) for i, room in enumerate(rooms) if room >= length]
        if fits:
            rooms[min(fits)[1]] -= length
        else:
            rooms.append(50 - length)
    place, _ = packing.best_fit(lengths, 50)
    assert len(set(place)) == len(rooms)


def test_token_records_hold_the_ids_in_order(spark, docs, empty):
    encoder = token_ids.encoder(token_ids.tokenizer_path())
    for table in docs, empty:
        folder, index = work_path(spark, "records"), work_path(spark, "index")
        token_records.write_tokens(table, folder, token_ids.tokenizer_path(), records_per_file=10)
        token_records.write_index(spark, folder, index)
        found = token_records.with_corpus_start(spark.read.parquet(index)).orderBy("start").collect()
        expected = Counter((r.doc_id, zlib.crc32(encoder.encode(r.text or "") + bytes(4))) for r in table.collect())
        assert Counter((r.doc_id, r.ids_crc32) for r in found) == expected
        ids = [-1 if r.doc_id is None else r.doc_id for r in found]
        assert ids == sorted(ids)
        assert [r.start for r in found] == [sum(r.n_tokens for r in found[:i]) for i in range(len(found))]
        shuffled = token_records.read_shuffled(spark, folder, index, seed=3)
        assert Counter((r.doc_id, zlib.crc32(r.ids)) for r in shuffled.collect()) == expected


def test_a_damaged_record_is_noticed():
    record = token_records.framed(b"payload") + b"\n"
    assert list(token_records.records(record + record)) == [(0, b"payload"), (len(record), b"payload")]
    for i in range(len(record)):
        with pytest.raises(ValueError):
            list(token_records.records(record[:i] + bytes([record[i] ^ 1]) + record[i + 1:]))


def test_pieces_without_dropout_are_the_models_own():
    import sentencepiece

    own = sentencepiece.SentencePieceProcessor(model_file=varied_pieces.model_path())
    plain = varied_pieces.PieceModel(varied_pieces.model_path(), dropout=0.0, seed=0)
    for text in [t for t in ODD if t and "▁" not in t] + sentences(50) + ["a-b. c.d, (e) 3.14m² x1y word12 12th m². x²y a_b"]:
        assert list(plain.encode(text, 5)) == own.encode(text)


def test_varied_pieces_decode_to_the_text(docs, empty):
    path, seen = varied_pieces.model_path(), []
    for seed in (1, 1, 2):
        pieces = varied_pieces.encode_pieces(docs, path, dropout=0.3, seed=seed)
        decoded = varied_pieces.decode_pieces(pieces, path).collect()
        assert Counter((r.doc_id, r.text) for r in decoded) == Counter((r.doc_id, r.text or "") for r in docs.collect())
        seen.append(sorted(map(repr, decoded)))
    assert seen[0] == seen[1] != seen[2]
    assert varied_pieces.encode_pieces(empty, path).count() == 0


def test_every_occurrence_of_a_word_is_cut_by_its_own_draws():
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=varied_pieces.model_path())
    drawn = Counter(tuple(library.encode("international", enable_sampling=True, alpha=0.1, nbest_size=-1)) for _ in range(20_000))
    model = varied_pieces.PieceModel(varied_pieces.model_path(), dropout=0.1, seed=0)
    cuts, size = Counter(), 500
    for document in range(40):
        ids, word = model.encode(" ".join(["international"] * size), document).tolist(), []
        for i in ids:
            if word and model.bytes[i].startswith(b" "):
                cuts[tuple(word)] += 1
                word = []
            word.append(i)
        cuts[tuple(word)] += 1
    assert cuts.total() == 40 * size and len(cuts) > 20
    for cut in cuts | drawn:
        assert cuts[cut] / cuts.total() == pytest.approx(drawn[cut] / drawn.total(), abs=0.03)
    bare = varied_pieces.PieceModel(varied_pieces.model_path(), dropout=1.0, seed=0)
    for word in "international", "international" * 30:
        assert len(bare.encode(word, 3)) == len(word) + 1
    long = model.encode("international" * 30, 3).tolist()
    assert model.decode(long) == "international" * 30 and long != model.cut(" " + "international" * 30)[0]


def test_words_cut_together_are_cut_as_one_by_one(monkeypatch):
    model = varied_pieces.PieceModel(varied_pieces.model_path(), dropout=0.3, seed=0)
    words = [" " + w for s in sentences(200) for w in s.split()] + [" aaaaaaa", " internationalization" * 5, "  ", "a"]
    draws = np.arange(len(words), dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    alone = [model.cut(w, model.all_skips(w, draws[i:i + 1]))[0] for i, w in enumerate(words)]
    own = [model.cut(w) for w in words]
    monkeypatch.setattr(model, "cut", None)
    assert [np.frombuffer(c[1:], "<i4").tolist() for c in model.cut_all(words, draws)] == alone
    assert [(np.frombuffer(c[1:], "<i4").tolist(), c[0]) for c in model.cut_all(words)] == own
    assert alone != [ids for ids, _ in own]


def plain_simhash(text):
    found = (text or "").encode().lower().split()
    shingles = [b" ".join(found[i:i + 3]) for i in range(max(1, len(found) - 2))] if found else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_links_all_close_fingerprints(spark, docs, empty):
    edited = [(100 + i, t.replace("alor", "belum", 1)) for i, t in enumerate(sentences(30, seed=4) * 2)]
    table = docs.unionByName(spark.createDataFrame(edited + [(500, "ONE")], SCHEMA)).withColumn("key", text_key())
    found = simhash.near_duplicates(table).collect()
    texts = Counter((r.doc_id, r.key, plain_simhash(r.text)) for r in table.collect())
    assert Counter((r.doc_id, r.key, r.fingerprint % (1 << 64)) for r in found) == texts
    prints = {r.fingerprint % (1 << 64): r.component for r in found}
    for a in prints:
        for b in prints:
            if (a ^ b).bit_count() <= 3:
                assert prints[a] == prints[b]
    for r in found:
        assert r.component_id == min((o.doc_id for o in found if o.component == r.component and o.doc_id is not None), default=None)
    kept = simhash.one_of_each(table).collect()
    assert len(kept) == len(set(prints.values()))
    assert simhash.near_duplicates(empty.withColumn("key", text_key())).count() == 0


def test_large_byte_lists_are_compared_in_blocks(spark, monkeypatch):
    # Fingerprints around one centre share most byte lists.
    draw = random.Random(2)
    near = sorted({sum(1 << b for b in draw.sample(range(64), 2)) for _ in range(150)} | {0, 1 << 63 | 1})
    near = [p - (1 << 64) if p >> 63 else p for p in near]
    monkeypatch.setattr(simhash, "MOST_IN_CELL", 16)
    df = spark.createDataFrame([(p,) for p in near], "fingerprint BIGINT")
    links = rows(simhash.near_links(df, 3))
    group = {p: p for p in near}

    def root(x):
        while group[x] != x:
            x = group[x]
        return x

    for a, b in links:
        assert ((a ^ b) % (1 << 64)).bit_count() <= 3
        group[root(a)] = root(b)
    for a in near:
        for b in near:
            if ((a ^ b) % (1 << 64)).bit_count() <= 3:
                assert root(a) == root(b)


@pytest.mark.parametrize("apart, linked", [(1 << 63 | 1, True), (0b1111 << 60, False)])
def test_the_sign_bit_counts_as_one_bit(apart, linked):
    prints = np.array([0, apart - (1 << 64)])
    assert len(simhash.close_pairs(prints, np.zeros(2, np.int64), 3)) == linked


def test_later_passages_of_three_lines_go(spark, docs, empty):
    table = spark.createDataFrame([
        (1, "a\nb\nc\nd", 7), (2, "x\na\nb\n\nc\ny", 7), (3, "a\nb", 7), (4, "b\nc\nd\nz", 7), (5, None, 7), (6, "", 7),
        (None, "q\nr\ns", 7), (8, "q\nr\ns", 7)], "doc_id BIGINT, text STRING, Lines_Removed INT")
    found = {r.doc_id: (r.text, r.lines_removed) for r in line_dedup.without_repeated_lines(table).collect()}
    assert found == {1: ("a\nb\nc\nd", 0), 2: ("x\n\ny", 3), 3: ("a\nb", 0), 4: ("z", 3), 5: (None, 0), 6: ("", 0),
                     None: ("q\nr\ns", 0), 8: ("", 3)}
    assert line_dedup.without_repeated_lines(docs).count() == docs.count()
    assert line_dedup.without_repeated_lines(empty).count() == 0


def test_long_passages_on_one_or_two_lines_go(spark):
    words = [f"w{i}" for i in range(51)]
    plain, ended = " ".join(words), "One two three. " * 2 + " ".join(words[:45]) + "."
    two = " ".join(words[::-1][:26]) + "\n" + " ".join(words[::-1][26:])
    table = spark.createDataFrame([(1, plain), (2, plain), (3, f"a\n{plain}\nb"), (4, two), (5, f"c\n{two}\nd"), (6, ended),
                                   (7, f"New here. {ended} New  there.")], SCHEMA)
    found = {r.doc_id: r.text for r in line_dedup.without_repeated_lines(table).collect()}
    assert found == {1: plain, 2: "", 3: "a\nb", 4: two, 5: "c\nd", 6: ended, 7: "New here. New  there."}


def plain_statistics(text):
    found = [w for w in "".join(" " if c in "\t\n\v\f\r" else c for c in text or "").split(" ") if w]
    windows = [tuple(found[i:i + 5]) for i in range(len(found) - 4)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\v\f\r")]
    return (len(found), sum(map(len, found)), sum(c in "#*$%&|<>" for c in text or ""),
            sum(line in lines[:i] for i, line in enumerate(lines)), len(covered))


def test_text_statistics():
    again = "a b c d e f a b c d e f g a b c d e\na b\na b\n \n \n#*"
    for text in [*ODD[:-1], again, *sentences(10), " ".join(sentences(3) * 2)]:
        assert quality_rules.text_statistics(text) == plain_statistics(text)


def test_quality_rules_keep_the_good_and_drop_the_odd(spark, docs, empty):
    good = sentences(300, seed=8)
    bad = [" | ".join(t.split()) for t in sentences(30, seed=9)]
    table = spark.createDataFrame(list(enumerate(good + bad)), SCHEMA).withColumn("KEPT", F.lit("x"))
    labels = table.select("doc_id", (F.col("doc_id") < 300).cast("int").alias("quality")).where("doc_id % 2 = 0")
    verdict = {r.doc_id: r.kept for r in quality_rules.judged(table, labels).collect()}
    assert all(verdict[i] for i in range(300)) and not any(verdict[i] for i in range(300, 330))
    assert quality_rules.kept_documents(table, labels).count() == 300
    nobody = labels.where("false")
    assert {r.doc_id for r in quality_rules.judged(docs, nobody).where("not kept").collect()} >= {0, 1, 2, 3, 4}
    assert quality_rules.judged(empty, labels).count() == 0


def test_language_model_counts_exactly_and_learns_order(spark, empty, monkeypatch):
    monkeypatch.setattr(language_model, "HELD_WORDS", 40)
    # Each made-up word is followed by one of two others, so order tells much.
    draw, texts = random.Random(3), []
    for _ in range(300):
        at = draw.randrange(60)
        texts.append(" ".join(f"w{(at := (2 * at + draw.randrange(2)) % 60)}" for _ in range(30)))
    train = spark.createDataFrame(list(enumerate(texts[:250])), SCHEMA)
    test = spark.createDataFrame([*enumerate(texts[250:]), (90, None), (91, "never seen"), (91, "never seen")], SCHEMA)
    counts = Counter(w for t in texts[:250] for w in t.split()) + Counter({"": 250})
    total = sum(counts.values())
    found = language_model.score_texts(test, train).collect()
    texts = {r.doc_id: r.text for r in test.collect()}
    assert len(found) == 53
    for r in found:
        tokens = [*(texts[r.doc_id] or "").split(), ""]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(t in counts for t in tokens), total)
        expected = sum(np.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in tokens)
        assert r.base_score == pytest.approx(expected)
    learned = [r for r in found if r.doc_id < 50]
    assert sum(r.score for r in learned) > 0.8 * sum(r.base_score for r in learned)
    assert language_model.score_texts(empty, train).count() == 0
    assert language_model.score_texts(test, empty).count() == 53


def test_language_model_learns_from_every_word_of_a_large_corpus(spark):
    # made-up texts: 200 words occur once each, among many repeats of two others
    texts = [("common text " * 500 + f"w{i}x{i}",) for i in range(200)]
    train = spark.createDataFrame(texts, "text STRING")
    counted, tokens = [(b"common", 100_000), (b"text", 100_000), (b"", 200), *((f"w{i}x{i}".encode(), 1) for i in range(200))], 200_400
    known = language_model.Vocabulary(counted, tokens)
    model = language_model.Model(np.ones(known.size))
    before = model.words.values.copy()
    after = language_model.learned(train, known, model, tokens)
    once = [known.kinds[known.index[word]] for word, n in counted if n == 1]
    assert len(set(once)) == 200
    assert (after.words.values[once] != before[once]).any(axis=1).all()  # a word's vector moves when it is read


@pytest.mark.parametrize("kinds", [2, 9, 150])
def test_language_model_gives_probabilities_that_add_up_to_one(kinds):
    rng = np.random.default_rng(kinds)
    rows = rng.integers(0, kinds, (3000, language_model.CONTEXT + 1))
    rows[:, -1] = (rows[:, -2] + rng.integers(0, 2, 3000)) % kinds  # one of two kinds follows each
    model = language_model.Model(np.bincount(rows[:, -1], minlength=kinds) + 1.0).train(rows)
    for before in rows[:20, :-1]:
        chances = 10 ** model.log_chances(np.tile(before, (kinds, 1)), np.arange(kinds))
        assert chances.sum() == pytest.approx(1, abs=1e-4)
    texts = [np.array([*t, 0]) for t in ([], [1], rng.integers(0, kinds, 40).tolist())]
    for text, score in zip(texts, model.score(texts)):
        padded = np.concatenate([np.zeros(language_model.CONTEXT, int), text])
        each = [model.log_chances(padded[None, i:i + language_model.CONTEXT], text[i:i + 1])[0] for i in range(len(text))]
        assert score == pytest.approx(sum(each), rel=1e-4, abs=1e-4)


def test_a_learning_step_moves_all_groups_at_once(monkeypatch):
    rng, moves = np.random.default_rng(3), []
    rows = rng.integers(0, 1000, (4000, language_model.CONTEXT + 1))
    model = language_model.Model(np.bincount(rows[:, -1], minlength=1000) + 1.0)
    before = model.log_chances(rows[:, :-1], rows[:, -1]).mean()
    old, move = model.targets.state.copy(), language_model.Table.move
    monkeypatch.setattr(language_model.Table, "move", lambda table, *rest: moves.append(table) or move(table, *rest))
    few = rows[rows[:, -1] < 500]
    model.learn(few, 0.1)
    assert sorted(map(id, moves)) == sorted(map(id, model.tables))
    untouched = model.group(np.arange(1000)) > model.group(few[:, -1]).max()
    assert untouched.any() and (model.targets.state == old).all(axis=1).tolist() == untouched.tolist()
    assert model.train(rows, passes=5).log_chances(rows[:, :-1], rows[:, -1]).mean() > before


def test_frequent_words_are_in_small_groups():
    counts = 1e6 / np.arange(1, 10_001)
    groups = language_model.Model(counts).group(np.arange(10_000))
    sizes = np.bincount(groups)
    scores = len(sizes) + np.average(sizes[groups], weights=counts)  # for one word, on average
    assert (np.diff(groups) >= 0).all() and sizes.min() > 0
    assert scores < 150  # equal groups take 200


def test_words_learned_in_runs_move_vectors_as_single_words_do():
    rng = np.random.default_rng(5)
    texts = [np.append(rng.integers(1, 300, n), 0) for n in (0, 1, 15, 16, 17, 400)]
    runs = language_model.in_runs(np.concatenate(texts), np.array([len(t) for t in texts]))
    padded = [np.concatenate([np.zeros(language_model.CONTEXT, int), t]) for t in texts]
    single = np.concatenate([np.lib.stride_tricks.sliding_window_view(p, language_model.CONTEXT + 1) for p in padded])
    one, other = (language_model.Model(np.ones(300)) for _ in range(2))
    one.learn(runs, 0.1)
    other.learn(single, 0.1)
    for a, b in zip(one.tables, other.tables):
        assert np.allclose(a.state, b.state, atol=1e-3)


def test_splitting_into_words_ends_every_text_with_the_empty_word():
    texts = [*ODD, " lead", "trail \t\r\n", "a\x0bB\x0cc\x1cd\x85e\u2003f\x00g", "É İ A"]
    found, each, lengths = language_model.split(pa.array(texts))
    expected = [[*(t or "").encode().lower().split(), b""] for t in texts]
    assert lengths.tolist() == [len(e) for e in expected]
    assert [w.encode() for w in found.take(pa.array(each)).to_pylist()] == [w for e in expected for w in e]


@pytest.mark.parametrize("size", [1, 200])
def test_surprise_holds_for_scores_of_any_size(size):
    scores = np.array([[1, 2, -np.inf], [-3, 0, 1], [5, 5, 5]], np.float32) * size
    exact = np.exp(scores.astype(float) - scores.max(axis=1, keepdims=True))
    exact /= exact.sum(axis=1, keepdims=True)
    assert np.allclose(language_model.surprise(scores, np.array([0, 1, 2])), exact - np.eye(3), atol=1e-6)


def test_language_model_beats_word_counts_on_documents_that_it_has_not_seen(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet").select("doc_id", "text")
    found = language_model.score_texts(docs.where("doc_id % 5 = 0"), docs.where("doc_id % 5 > 0"))
    total = found.agg({"score": "sum", "base_score": "sum", "n_tokens": "sum"}).first()
    assert total["sum(score)"] > total["sum(base_score)"] + 0.25 * total["sum(n_tokens)"]
