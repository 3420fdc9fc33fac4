"""Benchmark passages against a comparison of every window, on made-up texts."""

from __future__ import annotations

import random
import re

import numpy as np
from pyspark.sql import functions as F

from pryframe.llm import decontamination as d


def test_index_finds_every_occurrence():
    rng = np.random.default_rng(3)
    for symbols, size in ((1, 40), (2, 300), (9, 700)):
        text = rng.integers(0, symbols + 1, size)
        text[-1] = 0
        index = d.FMIndex(text, symbols)
        for length in (1, 2, 5):
            phrases = rng.integers(1, symbols + 1, (60, length))
            for phrase, low, high in zip(phrases, *index.search(phrases)):
                want = [i for i in range(size - length + 1) if (text[i : i + length] == phrase).all()]
                assert sorted(index.locate(np.arange(low, high)).tolist()) == want


def _words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _plain(text, items, size):
    words, found, hit = _words(text), set(), set()
    for item, other in items:
        phrase = _words(other)
        length = min(size, len(phrase))
        for k in range(len(phrase) - length + 1 if length else 0):
            for i in range(len(words) - length + 1):
                if words[i : i + length] == phrase[k : k + length]:
                    hit.update(range(i, i + length))
                    found |= {str(item)} - {"None"}
    return len(words), len(hit), sorted(found), [w for i, w in enumerate(words) if i not in hit]


def test_passages_equal_a_comparison_of_every_window(spark, monkeypatch):
    rng = random.Random(6)
    glue = [" ", ", ", "\n", "-", "\x00", "  "]

    def text(most, words="a b C é ß 1 x̂ dd".split()):
        return "".join(rng.choice(words) + rng.choice(glue) for _ in range(rng.randint(0, most)))

    items = [(i, text(12)) for i in range(15)] + [(3, "a b c"), (None, "É dd dd é"), (40, None), (41, "?!"), (42, "dd dd dd dd a a")]
    docs = [(i, text(60), 0) for i in range(120)] + [(200, None, 0), (201, "", 0), (201, "", 0), (None, "a b c, d", 0)]
    docs.append((202, "Word " * 50_000 + items[0][1] + " " + "a b c", 0))
    table = spark.createDataFrame(docs, "doc_id long, text string, items long").repartition(3)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for block in (d.BLOCK_BYTES, 60):  # one pass and several
        monkeypatch.setattr(d, "BLOCK_BYTES", block)
        out = d.find_passages(table, benchmark, size=4).withColumn("rest", d.without_passages(F.coalesce("text", F.lit("")), F.col("spans"))).collect()
        assert len(out) == len(docs)
        for row in out:
            n_words, n_hit, found, rest = _plain(row["text"], items, 4)
            assert (row["n_words"], row["n_hit"], row["items"]) == (n_words, n_hit, found)
            assert "".join(_words(row["rest"])) == "".join(rest)  # a cut may join the words beside it


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert d.find_passages(docs.limit(0), items).count() == 0
    row = d.find_passages(docs, items.limit(0)).first()
    assert (row["n_words"], row["n_hit"], row["spans"], row["items"]) == (2, 0, [], [])
