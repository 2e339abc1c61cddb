"""Repeated passages, source mixing and BPE against plain Python versions on small made-up rows."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tessera.llm import bpe, mixing
from tessera.llm.repeats import remove_repeated_passages


def expected_kept(rows, window):
    """``{id: (words, removed, kept)}`` by looking every window up in a dictionary."""
    seen, out = set(), {}
    for doc, text in sorted(rows):
        words = (text or "").encode().split()
        gone = [False] * len(words)
        for i in range(len(words) - window + 1):
            key = tuple(words[i:i + window])
            if key in seen:
                gone[i:i + window] = [True] * window
            seen.add(key)
        kept = b" ".join(w for w, g in zip(words, gone) if not g).decode()
        out[doc] = (len(words), sum(gone), kept)
    return out


@pytest.mark.parametrize("window", [2, 5, 20])
def test_repeated_passages(spark, window):
    rng = random.Random(3)
    shared = [" ".join(f"w{rng.randrange(50)}" for _ in range(60)) for _ in range(3)]
    rows = [(1, None), (2, ""), (3, " \t\n"), (4, "a " * 500), (5, "a " * 30), (6, "é x\x0b y"),
            (7, "ab ab ac " * 40)]
    for d in range(10, 60):
        own = " ".join(f"v{rng.randrange(30)}" for _ in range(rng.randrange(80)))
        rows.append((d, f"{own}  {rng.choice(shared)}\n{own[:40]}"))
    rows += [(d, shared[0]) for d in range(100, 130)]
    df = spark.createDataFrame([(d, t, "x", 1) for d, t in rows], "doc_id bigint, text string, h string, pos int")
    got = {r[0]: tuple(r[1:]) for r in remove_repeated_passages(df.repartition(5), window).collect()}
    assert got == expected_kept(rows, window)


def test_repeated_passages_of_odd_rows(spark):
    text = " ".join(map(str, range(30)))
    df = spark.createDataFrame([(None, text), (None, text), (3, text), (3, text), (4, text)],
                               "doc_id bigint, text string")
    got = sorted((r.doc_id or 0, r.n_removed) for r in remove_repeated_passages(df).collect())
    assert got == [(0, 0), (0, 0), (3, 0), (3, 0), (4, 30)]
    assert remove_repeated_passages(df.limit(0)).count() == 0


def expected_targets(sizes, weights=(1, 2, 3), most=3):
    """Targets by handing the excess out again until none is above its cap."""
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[k % len(weights)] for k, s in enumerate(names)}
    capped, total = {}, sum(sizes.values())
    while True:
        left = {s: weight[s] for s in names if s not in capped}
        rest = total - sum(capped.values())
        target = capped | {s: rest * w / sum(left.values()) for s, w in left.items()}
        over = [s for s in left if target[s] > most * sizes[s]]
        if not over:
            return target
        capped |= {s: most * sizes[s] for s in over}


@pytest.mark.parametrize("docs_per_range", [7, 100_000])
def test_mix_reaches_targets(spark, docs_per_range):
    rng = random.Random(5)
    rows = [(d, rng.choice([None, "", "b", "ä", "hot", "hot", "hot", "hot"]), rng.randrange(200)) for d in range(600)]
    rows += [(1000, "tiny", 2), (1001, "none", 0), (1002, "none", None), (1003, "hot", 50_000)]
    df = spark.createDataFrame([(*r, 1.0) for r in rows], "doc_id bigint, source string, n int, target double")
    run = lambda: {r.doc_id: r for r in mixing.mix_sources(
        df.repartition(3), F.col("n"), docs_per_range=docs_per_range).collect()}
    got = run()
    sizes, taken = defaultdict(int), defaultdict(int)
    for d, s, n in rows:
        sizes[s] += n or 0
        taken[s] += got[d].taken
        assert 0 <= got[d].taken <= 3 * (n or 0)
    want = expected_targets(sizes)
    for d, s, _ in rows:
        assert got[d].target == pytest.approx(want[s]) and got[d].source_size == sizes[s]
    for s in sizes:
        assert abs(taken[s] - want[s]) <= 1
    assert run() == got
    assert mixing.mix_sources(df.limit(0), F.col("n")).count() == 0


def test_mixed_rows_repeat_and_cut_documents(spark):
    df = spark.createDataFrame([(1, "a b  c"), (2, "d"), (3, None), (4, "e f g h")], "doc_id bigint, text string")
    taken = F.element_at(F.array(F.lit(7), F.lit(0), F.lit(0), F.lit(2)), F.col("doc_id").cast("int"))
    mixed = df.withColumns({"size": mixing.word_count(F.col("text")), "taken": taken})
    got = sorted(tuple(r) for r in mixing.mixed_rows(mixed).collect())
    assert got == [(1, "a"), (1, "a b  c"), (1, "a b  c"), (4, "e f")]


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def test_bpe_equals_encoding_each_text_whole(spark, ranks):
    rng = random.Random(7)
    alphabet = "ab'slt é漢 1 2   \n\t.,! 😀"
    texts = [None, "", " ", "<|endoftext|>", "don't  stop\n\n", "x" * 700, " " * 700, "ab " * 400 + "y" * 500 + " c" * 300]
    texts += ["".join(rng.choice(alphabet) for _ in range(rng.randrange(900))) for _ in range(80)]
    rows = [(k // 2, t, "clash") for k, t in enumerate(texts + texts[-9:])]  # ids and texts repeat
    df = spark.createDataFrame(rows, "doc_id bigint, text string, ids string")
    got = bpe.decode(bpe.encode(df, ranks, chunk_chars=100, overlap_chars=20), ranks).collect()
    whole = bpe._codec(ranks, bpe.PATTERN)
    want = sorted((d, " ".join(map(str, whole.encode_ordinary(t or ""))), (t or "").encode()) for d, t, _ in rows)
    assert sorted((r.doc_id, r.ids_text, bytes(r.decoded)) for r in got) == want
    assert bpe.encode(df.limit(0), ranks).count() == 0


def test_bpe_of_very_long_white_space(spark, ranks):
    spaces = " " * 2_000_000
    texts = [f"a b{spaces}word", spaces, f"{'ab c ' * 30_000}\n{spaces[:400_000]}{'d, e ' * 30_000}"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r.doc_id: r for r in bpe.decode(bpe.encode(df, ranks), ranks).collect()}
    assert all(bytes(got[k].decoded) == t.encode() for k, t in enumerate(texts))
    # A run of spaces gives one space to the word behind it.
    whole = bpe._codec(ranks, bpe.PATTERN).encode_ordinary
    short = lambda t: " ".join(map(str, whole(t)))
    space = short(" ")
    assert got[0].ids_text == " ".join([short("a b"), *[space] * (len(spaces) - 1), short(" word")])
    assert got[1].ids_text == " ".join([space] * len(spaces))
    chunks = bpe._cut(df.where("doc_id = 2").select(F.lit("x").alias("row"), "text"), bpe.CHUNK_CHARS, bpe.OVERLAP_CHARS, bpe.PATTERN)
    assert chunks.count() >= 4
