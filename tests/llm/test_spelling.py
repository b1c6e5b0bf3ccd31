"""Spelling variants against a comparison of all words, on words made up for the tests."""

import random
import re
from collections import Counter

import pytest

from ledgerforge.llm import spelling
from ledgerforge.llm.spelling import count_words, spelling_variants


def one_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plainly(counts, times=5):
    near = {a: [b for b in counts if one_apart(a, b)] for a in counts}
    best = {a: min(found, key=lambda b: (-counts[b], b)) for a, found in near.items() if found}
    form = {a: b for a, b in best.items() if counts[b] >= times * counts[a]}

    def root(word):
        return root(form[word]) if word in form else word

    return {(a, form.get(a), root(a), n, len(near[a]), counts.get(form.get(a))) for a, n in counts.items()}


def made_up_words():
    draw = random.Random(5)
    words = ["".join(draw.choice("abcdeé") for _ in range(draw.randint(1, 7))) for _ in range(150)]
    for _ in range(250):
        word = list(draw.choice(words))
        place = draw.randrange(len(word))
        word[place : place + draw.randint(0, 1)] = draw.choice(["", "a", "ж", "漢", "ab"[:1]])
        words.append("".join(word))
    long = "ab" * 400
    chain = ["chains", "chainz", "chaixz", "chayxz"]
    counts = {word: draw.choice([1, 1, 2, 5, 10, 50, 250]) for word in words if word}
    return counts | {long: 9, long[1:]: 90, long + "c": 1} | {word: 10 ** (i + 1) for i, word in enumerate(chain)}


@pytest.mark.parametrize("small", [False, True])
def test_equals_comparison_of_all_pairs(spark, monkeypatch, small):
    if small:  # many shares, dealt in parts, from a sample
        monkeypatch.setattr(spelling, "SHARE", 40)
        monkeypatch.setattr(spelling, "SAMPLE", 100)
        monkeypatch.setattr(spelling, "LEAF", 2)
    counts = made_up_words()
    words = spark.createDataFrame([(word, n, "x", 1) for word, n in counts.items()], "word string, n long, root string, share int")
    assert {tuple(row) for row in spelling_variants(words).collect()} == plainly(counts)


def test_odd_rows(spark):
    rows = [("letter", 2), ("letter", 3), ("lettre", 1), (None, 4), ("", 7), ("lettar", None), ("leter", 1)]
    found = {tuple(row) for row in spelling_variants(spark.createDataFrame(rows, "word string, n int")).collect()}
    assert found == plainly({"letter": 5, "lettre": 1, "leter": 1})
    assert spelling_variants(spark.createDataFrame([], "word string, n int")).count() == 0


def test_counts_whole_words(spark, monkeypatch):
    monkeypatch.setattr(spelling, "HELD", 3)
    texts = ["Harbour HARBOUR harbours\nÉtoile étoile", None, "", "x" * 5000 + " harbour-harbour1", "harbour", "short漢longer " * 9, "harbour"]
    docs = spark.createDataFrame([(i, text, 1) for i, text in enumerate(texts)], "doc_id int, text string, n int")
    expected = Counter()
    for text in texts:
        lower = "".join(chr(ord(x) + 32) if "A" <= x <= "Z" else x for x in text or "")
        expected.update(word for word in re.findall("[a-zÀ-ÿ]+", lower) if len(word) >= 6)
    assert {row.word: row.n for row in count_words(docs, 6, 1).collect()} == expected
    assert {row.word for row in count_words(docs, 6, 5).collect()} == {"harbour", "longer"}
