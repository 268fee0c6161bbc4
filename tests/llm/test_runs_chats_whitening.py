"""Periodic runs, chats from logs and whitened embeddings over small rows made up here."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from wattwise.llm import chat_format, embedding_whitening, jobs, periodic_runs


def all_runs(words):
    """Every run by trying all periods at all places."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = None
        for i in range(len(words) - period + 1):
            same = i + period < len(words) and words[i] == words[i + period]
            if same and start is None:
                start = i
            elif not same and start is not None:
                run = words[start : i + period]
                smaller = any(run[p:] == run[:-p] for p in range(1, period))
                if len(run) >= max(6, 4 * period) and not smaller:
                    found.append((start, len(run), period))
                start = None
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_runs_match_all_periods(spark):
    draw = random.Random(5)
    texts = [None, "", " \n", "a", "x " * 5, "x " * 6, "A a " * 9, "a b " * 8, "no run here at all, none", "word " * 4000]
    for _ in range(400):
        words = draw.choices(["É", "b", "c,", "北京"][: draw.randint(1, 4)], k=draw.randint(1, 60))
        texts.append(draw.choice([" ", "\n", " \t"]).join(words + words[-draw.randint(1, 9) :] * draw.randint(0, 5)))
    rows = [(i, t, "s", [0]) for i, t in enumerate(texts)] + [(None, texts[-1], None, None), (0, None, "s", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, id string, runs array<int>")
    found = periodic_runs.find_runs(df).collect()
    assert len(found) == len(rows)
    for r in found:
        text = texts[-1] if r.doc_id is None else texts[r.doc_id]
        words = (text or "").encode().split()
        runs = all_runs(words)
        assert [tuple(x) for x in r.runs] == runs, text
        repeated = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert r.collapsed.encode() == b" ".join(w for i, w in enumerate(words) if i not in repeated)
    assert periodic_runs.find_runs(df.limit(0)).count() == 0


def test_run_digests_name_the_longest_run(spark):
    df = spark.createDataFrame([(1, "a a a a a a x b c b c b c b c"), (2, "plain")], "doc_id long, text string")
    first, second = sorted(jobs.document_runs(df).collect())
    assert tuple(first)[:6] == (1, 2, 7, 8, 2, 4000)
    assert tuple(second)[:6] == (2, 0, None, None, None, None)


EVENTS = "conv_id long, seq long, event string, turn long, role string, text string, parts string, e int"


def fold(events):
    """The final turns of one conversation, one event after another."""
    turns = {}
    for _, _, event, turn, role, text, *_ in sorted(events, key=lambda e: e[1]):
        if event != "delta":
            turns = {t: v for t, v in turns.items() if t < turn}
        old = turns.get(turn, ("", ""))[1]
        turns[turn] = (role, old + (text or ""))
    return [turns[t] for t in sorted(turns)]


def test_logs_fold_into_final_turns(spark):
    """Made-up chats whose texts hold control strings of this template and of others."""
    draw = random.Random(8)
    bits = ["<|im_end|>", "<|im_sep|>", "<\\|", "<\\\\|im_start|>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "\\", "$1", "<", "[", "\n", "é", "北", "|", None, ""]
    log = []
    for conv in range(60):
        for seq in range(draw.randint(1, 25)):
            event = draw.choice(["delta"] * 5 + ["edit", "regenerate"])
            turn = draw.randint(0, 5)
            log.append((conv, seq, event, turn, ["user", "assistant"][turn % 2], draw.choice(bits), "x", 1))
    df = spark.createDataFrame(log + log[:40], EVENTS)
    chats = chat_format.render_chats(chat_format.final_turns(df))
    read = chats.select("conv_id", "segments", chat_format.formatted(F.col("segments")).alias("text"), chat_format.learned_text(F.col("segments")).alias("learned"))
    read = read.select("*", chat_format.read_back(F.col("text")).alias("turns")).collect()
    assert len(read) == 60
    for r in read:
        want = fold([e for e in log if e[0] == r.conv_id])
        assert [tuple(t) for t in r.turns] == want
        assert r.learned == "".join(text for role, text in want if role == "assistant")
        assert r.text.count("<|im_end|>") == len(want) and "[INST]" not in r.text and "</s>" not in r.text


def test_chats_with_nulls(spark):
    rows = [(None, 1, None, None, None, None, None, None), (1, None, "delta", 2, "user", "b", "", 0), (1, 1, "delta", None, "user", "a", "", 0), (2, 5, "edit", None, "user", "new", "", 0), (2, 4, "delta", 3, "user", "old", "", 0)]
    found = {r.conv_id: r.n_turns for r in jobs.formatted_chats(spark.createDataFrame(rows, EVENTS)).collect()}
    assert found == {None: 1, 1: 2, 2: 1}
    assert jobs.formatted_chats(spark.createDataFrame([], EVENTS)).count() == 0


def test_whitening_matches_numpy(spark, monkeypatch):
    monkeypatch.setattr(embedding_whitening, "ROWS", 16)
    draw = np.random.default_rng(2)
    vectors = draw.normal(size=(150, 6)) * [5, 4, 3, 2, 1, 0.1] + 3
    vectors = np.concatenate([vectors, vectors[:1].repeat(70, axis=0)])
    odd = [None, [], [float("nan")] * 6, [None] + [1.0] * 5, [float("inf")] * 6, [1.0, 2.0]]
    rows = [(i, v.tolist(), 0, "k") for i, v in enumerate(vectors)] + [(900 + k, v, 1, "k") for k, v in enumerate(odd)]
    found = embedding_whitening.whiten_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<double>, id int, key string")).collect()
    whole = np.floor(vectors * 256)
    distinct = np.unique(whole, axis=0)
    centred = distinct - distinct.mean(axis=0)
    variance, axes = np.linalg.eigh(centred.T @ centred / len(distinct))
    want = (whole - distinct.mean(axis=0)) @ axes[:, ::-1][:, :4] / np.sqrt(variance[::-1][:4])
    assert len(found) == 4 * len(vectors)
    got = np.zeros((len(vectors), 4))
    for r in found:
        got[r.vec_id, r.component - 1] = r.whitened
        exact = sum((len(distinct) * int(a) - int(s)) ** 2 for a, s in zip(whole[r.vec_id], distinct.sum(axis=0), strict=True))
        assert (r.n, r.deviation) == (len(distinct), exact)
        assert math.isclose(r.explained, variance[6 - r.component] / variance.sum()) and r.identity_error < 1e-9
    assert np.allclose(got * np.sign(got[1] * want[1]), want)


def test_whitening_without_variance_or_with_huge_numbers(spark):
    schema = "vec_id long, embedding array<double>"
    assert embedding_whitening.whiten_embeddings(spark.createDataFrame([], schema)).count() == 0
    assert embedding_whitening.whiten_embeddings(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema)).count() == 0
    huge = spark.createDataFrame([(1, [1e300, 0.0]), (2, [-1e300, 0.0]), (None, [0.0, 1e-300])], schema)
    found = embedding_whitening.whiten_embeddings(huge).collect()
    assert [r.vec_id for r in sorted(found, key=lambda r: r.whitened) if r.component == 1][1] is None
    assert {r.deviation for r in found if r.vec_id} == {None}
