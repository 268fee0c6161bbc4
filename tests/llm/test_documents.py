"""Text operators against brute-force versions, over small rows made up here."""

import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from wattwise.llm import near_duplicates as near
from wattwise.llm import attention, packing, quality_rules, secret_links, source_mixing, text_scoring, token_counts
from wattwise.llm.packing import default_tokenizer

SCHEMA = "doc_id long, text string, source string, id string, row string, rate double"
ODD = [None, "", " \n\t", "one", "one two three four", "É ñ 北京 x", "a" * 5000, "x  y \n z", "<|endoftext|> <s>", "Σ don't We'll"]


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


@pytest.fixture(scope="module")
def texts():
    """Random words, near copies of them, exact copies, and odd texts; all made up."""
    draw = random.Random(4)
    vocabulary = ["".join(draw.choices("abcdefgh", k=draw.randint(1, 6))) for _ in range(400)]
    base = [draw.choices(vocabulary, k=draw.randint(3, 300)) for _ in range(60)]
    made = [" ".join(w) for w in base]
    for words in base[:20]:
        for changes in (1, 3, 8, 20):
            copy = list(words)
            for _ in range(changes):
                copy[draw.randrange(len(copy))] = draw.choice(vocabulary)
            made.append(" ".join(copy))
    return made + made[:5] + ODD


def frame(spark, texts):
    """Extra columns take names that the operators use inside."""
    rows = [(i, t, f"s{min(i % 9, 3)}", "x", "y", 1.0) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, texts[0], None, None, None, None)], SCHEMA)


def shingles(text):
    words = words_of(text)
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_match_all_pairs(spark, texts):
    sets = [shingles(t) for t in texts]
    group = list(range(len(texts)))
    for i, x in enumerate(sets):
        for j in range(i):
            if x and sets[j] and 100 * len(x & sets[j]) >= 75 * len(x | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    found = near.near_duplicates(frame(spark, texts)).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in found if r.doc_id is not None} == {
        (i, len(sets[i]), group[i], group[i] == i) for i in range(len(texts))
    }
    assert [(r.component_id, r.kept) for r in found if r.doc_id is None] == [(None, True)]
    kept = near.without_near_duplicates(frame(spark, texts))
    assert kept.columns == SCHEMA.replace(" long", "").replace(" string", "").replace(" double", "").split(", ")
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == sorted(set(group))


def test_copies_meet_an_original_with_the_largest_id(spark):
    """Made-up copies, each edited on its own: like the original, but not like each other."""
    draw = random.Random(6)
    original = [f"w{i}" for i in range(300)]
    copies = []
    for k in range(1200):
        copy = list(original)
        for place in range(4, 290, 36):
            copy[place + draw.randrange(32)] = f"edit{k}x{place}"
        copies.append(copy)
    texts = [" ".join(words) for words in [*copies, original]]
    whole, one, other = shingles(texts[-1]), shingles(texts[0]), shingles(texts[1])
    assert all(len(whole & s) >= 0.75 * len(whole | s) for s in map(shingles, texts)) and len(one & other) < 0.75 * len(one | other)
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.component_id for r in near.near_duplicates(df).collect()} == {0}


def test_token_counts_match_the_library(spark, texts):
    import sentencepiece

    path = default_tokenizer("piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    for r in token_counts.count_tokens(frame(spark, texts), path, limit=100).collect():
        text = texts[r.doc_id or 0] or ""
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len(text.encode()), n := len(model.encode(text)), n > 100)


def test_packing_keeps_every_token(spark, texts):
    from tokenizers import Tokenizer

    path = default_tokenizer("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    rows = packing.pack(packing.token_pieces(frame(spark, texts), path, 64), 64).where("doc_id is not null").toPandas()
    for key, pieces in rows.sort_values("piece").groupby("doc_id"):
        ids = np.frombuffer(b"".join(pieces["ids"]), "<u4").tolist()
        assert ids == [*library.encode(texts[int(key)] or "", add_special_tokens=False).ids, packing.END]
        assert pieces["start"].tolist() == [64 * k for k in range(len(pieces))]
    every = packing.pack(packing.token_pieces(frame(spark, texts), path, 64), 64).toPandas()
    for _, bin_ in every.sort_values("offset").groupby("sequence_id"):
        assert (bin_["offset"].to_numpy() == np.append(0, np.cumsum(bin_["length"])[:-1])).all() and bin_["length"].sum() <= 64
    assert every["sequence_id"].nunique() <= 1.05 * every["length"].sum() / 64 + 1


def test_the_corpus_ends_as_token_sequences(spark, texts):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(default_tokenizer("word_bpe_49k.json"))
    long = " ".join(texts[:60])
    rows = corpus_pipeline.pack(spark, frame(spark, [*texts, long]), "").toPandas()
    for key, pieces in rows.dropna(subset="doc_id").sort_values("piece").groupby("doc_id"):
        ids = np.frombuffer(b"".join(pieces["ids"]), "<u4").tolist()
        assert ids == [*library.encode([*texts, long][int(key)] or "", add_special_tokens=False).ids, packing.END]
    for _, sequence in rows.sort_values("offset").groupby("sequence_id"):
        assert sequence["offset"].tolist() == [0, *np.cumsum(sequence["length"])[:-1]] and sequence["length"].sum() <= packing.CAPACITY


def test_secrets_need_complementary_parts(spark):
    """All credentials here are made up for this test."""
    key = "AKIA" + "ABCD" * 4
    rows = {
        0: f'token = "abc123def" and {key}',
        1: "password: short secret=12",
        2: "user: ann met bob at the house",
        3: "host=db.example.net user: ann\npwd=hunter22",
        4: "user: ann\n\npwd=hunter22",
        5: "é " + "0123456789abcdef" * 2,
        6: None,
    }
    df = spark.createDataFrame(list(rows.items()), "doc_id long, text string")
    spans = {r.doc_id: [(s.kind, (rows[r.doc_id] or "")[s.start : s.end]) for s in r.spans] for r in secret_links.find_secrets(df).collect()}
    assert spans == {
        0: [("assign", 'token = "abc123def'), ("access", key)], 1: [], 2: [],
        3: [("endpoint", "host=db.example.net"), ("identifier", "ann"), ("secret", "hunter22")], 4: [], 5: [("hex", "0123456789abcdef" * 2)], 6: [],
    }
    masked = {r.doc_id: r.text for r in secret_links.redacted(df).collect()}
    assert masked[0] == '[secret]" and [secret]' and masked[2] == rows[2] and masked[6] is None


def test_secrets_pair_across_a_long_block():
    """The credential is made up for this test."""
    text = "user: ann\n" + "colour: green\n" * 100 + "pwd=hunter22"
    assert [text[start:end] for start, end, _ in secret_links.linked_spans(text, [])] == ["ann", "hunter22"]


def test_mixing_reaches_target_shares(spark):
    docs = spark.range(30_000).selectExpr("id as doc_id", "if(id % 10 < 8, 'big', if(id % 10 = 8, 'small', null)) source", "'x' copy", "1 rate")
    weights = spark.createDataFrame([("big", 1.0), ("small", 1.0), (None, 2.0), ("absent", 5.0)], "source string, weight double")
    mixed = source_mixing.mix_sources(docs, weights)
    counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert mixed.columns == docs.columns
    assert all(abs(counts[s] / 30_000 - share) < 0.02 for s, share in (("big", 0.25), ("small", 0.25), (None, 0.5)))
    assert source_mixing.mix_sources(docs.limit(0), weights).count() == 0


def test_quality_counts_and_rules(spark, texts):
    repeated = "a b c d e f a b c d e x\nline one\nline one\n \n \n" + " ".join(f"w{i}" for i in range(30)) + " # $%"
    rows = quality_rules.quality_verdicts(frame(spark, [*texts, repeated]), []).where("doc_id is not null").collect()
    for r in rows:
        text = [*texts, repeated][r.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        seen = Counter(runs)
        covered = {k for i, run in enumerate(runs) if seen[run] > 1 for k in range(i, i + 5)}
        lines = [x for x in text.split("\n") if x.split()]
        failed = len(words) < 10 or 100 * len(covered) > 20 * len(words)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed, r.kept) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered), failed, not failed
        )


def test_rules_separate_held_out_documents(spark):
    """Bad documents shout or are full of symbols; all texts are made up."""
    draw = random.Random(1)
    word = lambda: "".join(draw.choices("abcdefghij", k=5))
    kinds = [lambda w: w, lambda w: w.upper(), lambda w: w + "##"]
    rows = [(i, " ".join(kinds[i % 6 if i % 6 < 3 else 0](word()) for _ in range(40)), int(not 0 < i % 6 < 3)) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    rules = quality_rules.learn_rules(quality_rules.labelled_measures(docs.select("doc_id", "text"), docs.where("doc_id < 600").select("doc_id", "quality")))
    verdicts = quality_rules.quality_verdicts(docs, rules).where("doc_id >= 600").join(docs.select("doc_id", "quality"), "doc_id")
    assert rules and verdicts.where("kept <> (quality = 1)").count() == 0
    assert quality_rules.learn_rules(quality_rules.labelled_measures(docs, docs.limit(0))) == []


def test_scores_match_counts_and_beat_them_on_patterns(spark):
    """Made-up texts that repeat one order of words: only a model with context can use it."""
    draw = random.Random(2)
    cycle = ["red", "green", "blue", "black", "white", "brown", "pink", "grey"]
    texts = [" ".join(cycle[(s + k) % 8] for k in range(draw.randint(20, 90))) for s in (draw.randrange(8) for _ in range(300))] + ODD
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in text_scoring.score_texts(df, default_tokenizer("byte_bpe_50k.tiktoken")).collect()}
    held = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i in found}
    tokens = {i: [*words_of(texts[i]), None] for i in found}
    counts = Counter(w for i, words in tokens.items() if not held[i] for w in words)
    total, distinct = sum(counts.values()), len(counts)
    for i, r in found.items():
        base = sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in tokens[i])
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held[i], len(tokens[i]), sum(counts[w] > 0 for w in tokens[i]), total)
        assert r.base_score == pytest.approx(base, abs=1e-6) and r.score < 0
    tested = [found[i] for i in range(300) if held[i]]
    assert sum(r.score for r in tested) > 0.7 * sum(r.base_score for r in tested)


def test_long_texts_keep_their_context():
    places, scored, _ = attention.windows(np.array([1000]))
    before = np.broadcast_to(np.arange(places.shape[1]), places.shape)[scored]
    assert sorted(places[scored]) == list(range(1000))
    assert before[places[scored] >= 8].min() >= 8 and before.max() >= 63


def test_every_training_text_trains_the_weights(spark, monkeypatch):
    """Made-up texts with more tokens than one task trains on."""
    words, trained = [f"w{k % 10}" for k in range(1000)], []
    df = spark.createDataFrame([(i, " ".join(words)) for i in range(600)], "doc_id long, text string")
    monkeypatch.setattr(text_scoring, "_train", lambda texts, weights, *_: trained.append(texts.count()) or weights)
    found = text_scoring.score_texts(df, default_tokenizer("byte_bpe_50k.tiktoken"))
    assert trained == [found.where("not held_out").count()] * len(text_scoring.RATES)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert near.near_duplicates(empty).count() == 0
    assert packing.pack(packing.token_pieces(empty, default_tokenizer("word_bpe_49k.json"))).count() == 0
    assert token_counts.count_tokens(empty, default_tokenizer("piece_bpe_32k.model")).count() == 0
    assert text_scoring.score_texts(empty, default_tokenizer("byte_bpe_50k.tiktoken")).count() == 0
    assert secret_links.find_secrets(empty).count() == quality_rules.quality_verdicts(empty, []).count() == 0
    assert os.environ["TOKENIZER_DIR"]
