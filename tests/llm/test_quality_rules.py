"""Quality rules: exact counts by hand, monotonic trees, odd rows."""

import random
import re

import numpy as np

from riskwise.llm.quality_rules import COUNTS, boost, judge, statistics, train

WORD = re.compile("[^\\x20\\x09-\\x0D]+")


def by_hand(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return [len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(inside)]


def made_up_texts():
    rng = random.Random(8)
    texts = [None, "", " \n\t ", "a b   c\x1cd\x85e", "same\nsame\n same\n\n\nsame", "x " * 8, "x " * 9, "x " * 10,
             "É# *$ 𝒳𝒴 <a|b>&%\r\nÉ# *$"]
    for size in range(2, 90, 3):
        texts.append("".join(rng.choice(["a", "b", "ä"]) + rng.choice(" \n\x0b") for _ in range(size)))
        phrase = " ".join(f"w{rng.randrange(99)}" for _ in range(size))
        texts.append(f"{phrase} between {phrase[:len(phrase) // 2]}\n{phrase}")
    return texts


def test_counts_equal_those_by_hand():
    for text in made_up_texts():
        assert statistics(text)[:len(COUNTS)] == by_hand(text), repr(text)


def test_trees_learn_and_keep_their_directions():
    rng = np.random.default_rng(4)
    x = rng.random((3000, 3))
    y = ((x[:, 0] < 0.6) & (x[:, 1] > 0.3) ^ (rng.random(3000) < 0.05)).astype(float)
    trees = boost(x[:2000], y[:2000], [-1, 0, -1])
    assert ((trees.score(x[2000:]) >= 0.5) == y[2000:]).mean() > 0.9
    for feature in (0, 2):
        line = np.repeat(x[:50], 40, 0)
        line[:, feature] = np.tile(np.linspace(0, 1, 40), 50)
        assert (np.diff(trees.score(line).reshape(50, 40), axis=1) <= 1e-12).all()


def test_trees_without_a_choice():
    assert boost(np.zeros((0, 2)), np.zeros(0), [0, 0]).score(np.zeros((1, 2))) == 0.5
    assert boost(np.ones((9, 2)), np.ones(9), [0, -1]).score(np.ones((1, 2))) > 0.9


def test_verdicts_of_odd_rows(spark, documents):
    rows = [(i // 2, t) for i, t in enumerate(made_up_texts())] + [(None, "word " * 30)]
    docs = documents(rows).selectExpr("*", "'x' AS kept", "1 AS n_words")
    docs = docs.select("doc_id", "text", "kept")
    none = spark.createDataFrame([], "doc_id long, quality int")
    got = judge(docs, train(docs, none)).collect()
    assert sorted(tuple(r[c] for c in COUNTS) for r in got) == sorted(tuple(by_hand(t)) for _, t in rows)
    for r in got:
        assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)
        assert not (r.kept and r.base_failed)
    assert judge(documents([]), train(docs, none)).count() == 0
