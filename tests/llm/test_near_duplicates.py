"""Near-duplicate groups against a comparison of all pairs of small made-up texts."""

from __future__ import annotations

import random

from tessera.llm.near_duplicates import near_duplicates


def expected(rows, percent=75, size=5):
    """``{id: (shingles, component)}`` by comparing every pair of texts."""
    sets = {}
    for d, text in rows:
        words = bytes(text or "", "utf-8").lower().split()
        n = min(size, len(words))
        sets[d] = {tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if n else set()
    label = {d: d for d in sets}
    pairs = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return {d: (len(s), label[d], label[d] == d) for d, s in sets.items()}


def test_groups_equal_all_pairs(spark):
    rng = random.Random(11)
    word = lambda: f"w{rng.randrange(3000)}"
    rows = [(1, None), (2, ""), (3, " \n"), (4, "One two"), (5, "one TWO"), (6, "one two three"), (7, "É a b c d e")]
    for group in range(25):
        base = [word() for _ in range(rng.choice([6, 30, 120, 400]))]
        for _ in range(rng.choice([1, 2, 8, 30])):
            text = list(base)
            for _ in range(int(len(base) * rng.choice([0, 0.01, 0.02, 0.04, 0.06]))):
                text[rng.randrange(len(text))] = word()
            rows.append((100 + len(rows), " ".join(text)))
    common = " ".join(word() for _ in range(12))  # one line that many otherwise different texts hold
    rows += [(5000 + k, common + "\n" + " ".join(word() for _ in range(rng.randrange(40)))) for k in range(60)]
    rng.shuffle(rows)
    df = spark.createDataFrame([(d, t, 0) for d, t in rows], "doc_id bigint, text string, n int")
    got = {r[0]: tuple(r[1:]) for r in near_duplicates(df).collect()}
    assert got == expected(rows)


def test_odd_rows(spark):
    df = spark.createDataFrame([(None, "a b c d e f"), (2, "a b c d e f"), (2, "a b c d e f"), (3, "a b c d e f")],
                               "doc_id bigint, text string")
    got = sorted((r.doc_id or 0, r.component_id, r.kept) for r in near_duplicates(df).collect())
    assert got == [(0, None, True), (2, 2, True), (2, 2, True), (3, 2, False)]
    assert near_duplicates(df.limit(0)).count() == 0
