"""Tokens, packing, sharding, mixing, languages and the pipeline, on small made-up documents and the test tables."""

from __future__ import annotations

import os
import random
import zlib
from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from pryframe.llm import language_id, mixing, packing, sharding, tokens

PARTS = [" ", "  ", "\n", " the", "ing", "'s", "'re", "12", " é", "<|endoftext|>", "!!", "a" * 70, "\t \n", "漢字", " word", "\xa0", "\x1c", "\u2003 ", "\x0b"]


def _text(rng: random.Random, most: int) -> str:
    return "".join(rng.choices(PARTS, k=rng.randint(0, most)))


def test_spliced_chunks_equal_one_pass():
    tok, rng = tokens.tokenizer(tokens.definition()), random.Random(3)
    for _ in range(300):
        text = _text(rng, 300)
        ids = [i for part in tokens.encode_long(tok, text, chunk=rng.choice([60, 300]), overlap=rng.choice([5, 40])) for i in part]
        assert ids == tok.encode(text, add_special_tokens=False).ids


def test_fast_encoder_gives_the_same_ids():
    vocabulary, rng = tokens.definition(), random.Random(8)
    tok = tokens.tokenizer(vocabulary)
    assert tokens._byte_pairs(vocabulary)
    letters = [chr(c) for c in range(0x3000) if c % 7 == 0] + PARTS
    texts = ["".join(rng.choices(letters, k=rng.randint(0, 400))) for _ in range(300)] + [" " * 90_000, "a" * 90_000, "\n" * 5000 + "x"]
    texts += ["", " ", "x", "x \n", " \u00a0\n b", "one two  three\n\nfour ", "one two", "<|endoftext|> a<|endoftext|>"]
    texts += [" ".join(rng.choices(["alpha", "beta's", "12,5", "é", "\n", "<|endoftext|>"], k=50)) for _ in range(200)]
    texts += [f"{a}{b} {a}" for a in ("sing", "the", "Uni", "'") for b in ("ing", "re", "versal", "s")]  # first words that would merge
    known = tokens.Encoder(vocabulary)
    for part in (texts[:100], texts[100:], texts):
        for text, ids in zip(part, known.encode([t.encode() for t in part]), strict=True):
            assert ids == np.array(tok.encode(text, add_special_tokens=False).ids, "<u4").tobytes(), text[:100]
    assert tokens._byte_pairs(vocabulary.replace('"add_prefix_space":false', '"add_prefix_space":true').replace('"add_prefix_space": false', '"add_prefix_space": true')) is None


def _documents(spark):
    rng = random.Random(4)
    rows = [(i, _text(rng, 900), 1) for i in range(60)] + [(60, None, 2), (61, "", 2), (61, "", 2), (None, "no id", 3), (63, " word" * 30_000, 4)]
    return spark.createDataFrame(rows, "doc_id long, text string, piece int").repartition(4), rows


def test_token_counts(spark):
    docs, rows = _documents(spark)
    tok = tokens.tokenizer(tokens.definition())
    out = tokens.count_tokens(docs, tokens.definition()).collect()
    want = [(d, len((t or "").encode()), len(tok.encode(t or "", add_special_tokens=False).ids)) for d, t, _ in rows]
    assert sorted(map(str, want)) == sorted(str((r["doc_id"], r["n_bytes"], r["n_tokens"])) for r in out)


def test_packing_places_every_token_once(spark):
    docs, rows = _documents(spark)
    out = packing.pack(docs.where("doc_id <> 61"), tokens.definition()).toPandas()
    tok = tokens.tokenizer(tokens.definition())
    for doc_id, text, _ in rows:
        if doc_id in (None, 61):
            continue
        ids = np.array([*tok.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        mine = out[out.doc_id == doc_id].sort_values("piece")
        assert list(mine.piece) == list(range(len(mine))) and mine.length.sum() == len(ids)
        assert (mine.length[1:] == 1024).all()
        assert [zlib.crc32(ids[s : s + n].tobytes()) for s, n in zip(mine.start, mine.length)] == list(mine.ids_crc32)
    for _, group in out.sort_values("offset").groupby("sequence_id"):
        assert list(group.offset) == [0, *group.length.cumsum()[:-1]] and group.length.sum() <= 1024
    at_once = len(packing.best_fit(out.length.to_numpy(), 1024)[2])  # all pieces packed in one place
    assert out.sequence_id.nunique() <= 1.03 * at_once


def test_packing_does_not_depend_on_the_order_of_documents(spark):
    # 700 and 320 tokens with the end mark; sorted by length, so each file holds only one kind.
    docs = spark.range(1500).select(F.col("id").alias("doc_id"), F.repeat(F.lit(" word"), 699).alias("text")).coalesce(1)
    docs = docs.union(spark.range(1500, 3000).select("id", F.repeat(F.lit(" word"), 319)).coalesce(1))
    out = packing.pack(docs, tokens.definition())
    assert out.select("sequence_id").distinct().count() <= 1.03 * 1500


def test_packing_an_empty_table(spark):
    assert packing.pack(spark.createDataFrame([], "doc_id long, text string"), tokens.definition()).count() == 0


def test_best_fit_prefers_the_fullest_bin():
    bins, offsets, fills = packing.best_fit(np.array([6, 5, 4, 5]), 10)
    assert list(bins) == [0, 1, 0, 1] and list(offsets) == [0, 0, 6, 5] and list(fills) == [10, 10]


def test_shards_are_even_gapless_and_repeatable(spark):
    for n in (0, 1, 2, 25, 1000):
        df = spark.range(n).select(F.col("id"), F.lit("x").alias("shard"))
        out = sharding.shard_rows(df, ["id"], shards=7, seed=1)
        rows = sorted(tuple(r) for r in out.select("shard", "slot", "id").collect())
        sizes = [sum(r[0] == k for r in rows) for k in range(7)]
        assert max(sizes) - min(sizes) <= 1 and [r[1] for r in rows] == [i for s in sizes for i in range(s)]
        again = sharding.shard_rows(df.repartition(3), ["id"], shards=7, seed=1)
        assert rows == sorted(tuple(r) for r in again.select("shard", "slot", "id").collect())


def test_every_row_count_has_an_end(spark):
    # Every row that leaves the table must come back within the steps, and the walk must end for all counts.
    def lost(rows):
        steps = sharding._steps(spark, rows, 0)
        walked = sharding._walked(sharding.permuted(F.col("id"), rows, 0).cast("long"), rows, 0, steps)
        return spark.range(rows).select(walked.alias("place")).where(F.col("place") < rows).distinct().count() - rows

    few = [*range(15), *range(26, 34), *range(65, 69), *range(145, 149), 197, 200, 205, 785, 800, 840, 1024]
    with ThreadPoolExecutor(8) as pool:
        assert not any(pool.map(lost, few))
        assert all(pool.map(lambda rows: sharding._steps(spark, rows, 0) >= 4, range(1025)))


def test_shards_keep_any_column(spark):
    df = spark.range(200).selectExpr("id", "id AS number", "id AS row", "id AS place", "CAST(NULL AS int) AS stretch", "'x' AS shard")
    out = sharding.shard_rows(df.union(df.limit(1)), ["stretch", "id"], shards=24).toPandas()
    assert list(out.columns) == ["id", "number", "row", "place", "stretch", "shard", "slot"] and (out.id == out.place).all()
    sizes = out.groupby("shard").slot.agg(["size", "nunique", "max"])
    assert set(sizes["size"]) == {8, 9} and (sizes["size"] == sizes["nunique"]).all() and (sizes["max"] + 1 == sizes["size"]).all()


def test_mixing_drops_toxic_and_keeps_clean(spark):
    rng = random.Random(9)
    words = [f"word{c}" for c in "abcdefghijklmnopqrstuvwxyz"]
    rows = []
    for i in range(600):
        kind = ("clean", "clean", "clean", "low", "toxic")[i % 5]
        extra = {"clean": [], "low": ["###", "$$$"], "toxic": ["insult", "slur"]}[kind]  # stand-ins for real signals
        rows.append((i, " ".join(rng.choices(words, k=40) + extra), kind))
    docs = spark.createDataFrame(rows, "doc_id long, text string, kind string")
    labels = docs.where("doc_id % 2 = 0").select("doc_id", (F.col("kind") != "low").cast("int").alias("quality"), (F.col("kind") == "toxic").cast("int").alias("toxic"))
    out = mixing.mix(docs, labels).toPandas()
    assert (out[out.kind == "clean"].copies == 1).all() and (out[out.kind == "toxic"].copies == 0).all()
    have = np.array([(out.tokens * out.rate * out.domains.str[k]).sum() for k in range(3)])
    assert np.allclose(have / have.sum(), mixing.WEIGHTS, atol=0.01)
    assert set(mixing.mix(docs, labels.limit(0)).select("copies").distinct().toPandas().copies) == {1}


def test_mixing_odd_tables(spark):
    rows = [(1, None, "x"), (1, "some text", "y"), (None, "more text", None), (2, "", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, domain string")
    labels = spark.createDataFrame([(1, 1, 0), (2, 0, None)], "doc_id long, quality int, toxic int")
    assert mixing.mix(docs, labels).count() == 4 and mixing.mix(docs.limit(0), labels).count() == 0


def test_mixing_thins_a_large_domain_to_its_weight(spark):
    rng = random.Random(10)
    words = [f"word{c}" for c in "abcdefghijklmnopqrstuvwxyz"]
    rows = [(i, " ".join(rng.choices(words, k=40) + ["###", "$$$"] * (i % 4 > 0)), int(i % 4 == 0)) for i in range(8000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    labels = docs.where("doc_id % 3 = 0").select("doc_id", "quality", F.lit(0).alias("toxic"))
    out = mixing.mix(docs, labels).toPandas()
    taken = (out.tokens * out.copies).groupby(out.quality).sum()
    assert (out[out.quality == 1].copies == 1).all()
    assert abs(taken[0] / taken.sum() - mixing.WEIGHTS[1]) < 0.015


def test_beginnings_that_a_text_repeats(spark):
    rows = [(0, "stemming stemmed other otherwise stem"), (1, "stemming " + "plain " * 300 + "stemmed"), (2, ""), (3, None)]
    found = mixing.terms(F.col("text"))
    df = spark.createDataFrame(rows, "id int, text string").select("id", mixing.beginnings(found), mixing.beginnings(found, ["stemm+"]), mixing.beginnings(found, ["other+"]))
    assert sorted(map(tuple, df.collect())) == [(0, ["stemm+"], ["stemm+"], []), (1, [], [], []), (2, [], [], []), (3, [], [], [])]


def test_language_of_held_out_documents(spark, small_dir):
    out = language_id.document_languages(spark, small_dir).toPandas()
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "lang").toPandas()
    held = out[out.held_out].merge(docs.dropna(), on="doc_id")
    assert (held.lang == held.lang_pred).mean() >= 0.95


def test_scores_of_many_words_equal_single_ones(spark):
    languages = language_id.Languages({("a", "▁ab"): 5, ("a", "c"): 3, ("b", "▁"): 4, ("b", "abc"): 2, ("b", "b"): 1})
    words = ["abc", "abcabc", "xyz", "b", "ab" * 19, "abc" * 200, "é"]
    assert np.allclose(languages.score(words), [languages.log_probabilities(w) for w in words])
    texts = spark.createDataFrame([(None,), ("",), ("12 !",), ("² ½ ③",)], "text string")
    assert {tuple(r) for r in language_id.identify(texts, languages).collect()} == {("und", 0.0)}


def test_scores_sum_all_segmentations():
    chances = {("a", "▁a"): 5, ("a", "b"): 3, ("a", "ab"): 2, ("a", "▁"): 4, ("a", "a"): 1, ("a", "ba"): 2}
    languages = language_id.Languages(chances)

    def summed(text):
        if not text:
            return 1.0
        cuts = range(1, len(text) + 1)
        return sum(languages.pieces.get(text[:k], (language_id.UNKNOWN if k == 1 else 0.0,))[0] * summed(text[k:]) for k in cuts)

    for word in ("a", "ab", "abab", "baba", "bxa", "aabba"):
        assert np.isclose(languages.log_probabilities(word)[0], np.log(summed("▁" + word)))


def test_languages_learn_from_documents_with_an_id(spark):
    rows = [(i, "x", "abc abc") for i in range(5)] + [(None, "y", "def"), (9, None, "ghi"), (10, "z", None)]
    model = open(f"{os.environ['TOKENIZER_DIR']}/{language_id.VOCABULARY}", "rb").read()
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    assert language_id.learn(docs, model).names == ["x"] and language_id.learn(docs.limit(0), model).names == []


def test_pipeline_stages_keep_the_columns(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.materialize(stage(spark, docs, small_dir), "stage")
        assert docs.columns == columns and 0 < docs.count() <= before, name
        before = docs.count()
    packed = corpus_pipeline.pack_sequences(spark, docs, small_dir)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
