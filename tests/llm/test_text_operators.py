"""Training-data operators against brute force, on small documents made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pytest

from pryframe.llm import near_dedup, page_text, phrase_fingerprint, quality_rules, substring_dedup

WORD = re.compile(r"[^\x20\x09-\x0D]+")
COLUMNS = "doc_id long, text string, lang string, n_words long"


def _documents() -> list[tuple]:
    """Random texts with copies, near copies, shared passages, nulls, empty and repeated rows."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)] + ["é", "漢字", "#tag", "A|B"]
    base = [" ".join(rng.choices(words, k=rng.randint(1, 300))) for _ in range(30)]
    near = base[0].split() + rng.choices(words, k=120)
    texts = [*base, base[3], base[3], " ".join(near), " ".join([*near[:-3], "x", "y", "z"])]
    passage = " ".join(rng.choices(words, k=14))
    texts += [f"{base[5]} {passage} end", f"start {passage}", " ".join(passage.split()[:12]), "same line\nsame line\n\n \nother"]
    texts += ["", None, " \t\n", "a b c a b c a b c", "x " * 40_000]
    rows = [(i * 3 + 1, t, "en", 7) for i, t in enumerate(texts)]
    return [*rows, rows[2], (None, base[7], None, None)]


@pytest.fixture(scope="module")
def rows():
    return _documents()


@pytest.fixture()
def documents(spark, rows):
    return spark.createDataFrame(rows, COLUMNS).repartition(5)


def _shingles(text: str | None) -> frozenset:
    words = WORD.findall((text or "").lower())
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def _groups(sets: dict[int, frozenset], percent: int) -> dict[int, int]:
    """The smallest id reachable over links, from a comparison of every pair."""
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and (100 + percent) * len(sets[a] & sets[b]) >= percent * (len(sets[a]) + len(sets[b]))]
    group = {d: d for d in sets}
    while any(group[a] != group[b] for a, b in links):
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    return group


def test_near_duplicates_match_all_pairs(documents, rows):
    sets = {d: _shingles(t) for d, t, *_ in rows if d is not None}
    group = _groups(sets, 85)
    found = near_dedup.near_duplicates(documents, percent=85).collect()
    assert len(found) == len(rows)
    for r in found:
        if r["doc_id"] is None:
            assert r["kept"] and r["component_id"] is None
        else:
            assert (r["n_shingles"], r["component_id"], r["kept"]) == (len(sets[r["doc_id"]]), group[r["doc_id"]], group[r["doc_id"]] == r["doc_id"])


def test_near_duplicates_among_many_variants_of_one_template(spark):
    """Each variant has new words in two of 20 places; only the two with the same places are alike, and their ids lie far apart."""
    places = [(p, q) for p in range(20) for q in range(p)]
    texts = []
    for i, pair in enumerate(places * 2):
        words = [f"t{k}" for k in range(400)]
        for p in pair:
            words[20 * p + 5 : 20 * p + 15] = [f"v{i}x{p}x{k}" for k in range(10)]
        texts.append(words)
    sets = {i: _shingles(" ".join(t)) for i, t in enumerate(texts)}
    group = _groups(sets, 85)
    assert group == {i: i % len(places) for i in sets}
    found = near_dedup.near_duplicates(spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string"), percent=85)
    assert {r["doc_id"]: r["component_id"] for r in found.collect()} == group


def test_only_documents_that_share_both_half_keys_reach_the_tables(spark):
    """1 and 2 share a half-key of each collection, 1 and 3 only one, 4 none."""
    keys = near_dedup._HALF_KEYS
    rows = [[d, *(100 * d + k for k in range(len(keys)))] for d in (1, 2, 3, 4)]
    p0, q2, p4 = (1 + keys.index(k) for k in ("p0", "q2", "p4"))
    rows[1][p0], rows[1][q2], rows[2][p4] = rows[0][p0], rows[0][q2], rows[0][p4]
    sizes = ", ".join(f"{k} long" for k in ["n_shingles", *near_dedup._PARITY, "group"])
    classes = spark.createDataFrame([(*r, 9, 0, 0, r[0]) for r in rows], "doc long, " + ", ".join(f"{k} long" for k in keys) + f", {sizes}")
    meeting = near_dedup._meeting(classes)
    assert {r["doc"]: set(r["shared"]) for r in meeting.collect()} == {1: {rows[0][p0], rows[0][q2], rows[0][p4]}, 2: {rows[0][p0], rows[0][q2]}}
    assert {d for pair in near_dedup._candidates(meeting, 85, 1, crowded=True).collect() for d in pair} == {1, 2}


def test_pairs_of_long_texts_that_differ_much_are_ruled_out_early(spark):
    """2 has one word of 1 changed; 3 shares half of its words, and 1 comes twice, once without text."""
    words = [f"w{i}" for i in range(900)]
    texts = [(1, " ".join(words)), (1, None), (2, " ".join([*words[:-1], "x"])), (3, " ".join(words[:450] + [f"v{i}" for i in range(450)]))]
    layout = "doc_id long, text string"
    judged = spark.createDataFrame(texts, layout).mapInArrow(near_dedup._with_parity, f"{layout}, size long, parity array<long>")
    pairs = spark.createDataFrame([(1, 2), (1, 3), (2, 3)], "a long, b long")
    assert [tuple(r) for r in near_dedup._possible(judged, pairs, 85).collect()] == [(1, 2)]


def test_repeated_passages_match_every_window(documents, rows):
    last = 2**63 - 1
    first: dict[tuple, int] = {}
    for d, t, *_ in rows:
        words = WORD.findall(t or "")
        for i in range(len(words) - 12):
            key = tuple(words[i : i + 13])
            first[key] = min(first.get(key, last), last if d is None else d)
    want = Counter()
    for d, t, *_ in rows:
        words = WORD.findall(t or "")
        removed = [False] * len(words)
        for i in range(len(words) - 12):
            if first[tuple(words[i : i + 13])] < (last if d is None else d):
                removed[i : i + 13] = [True] * 13
        want[(d, t, len(words), sum(removed), " ".join(w for w, r in zip(words, removed) if not r))] += 1
    out = substring_dedup.remove_repeated_passages(documents)
    assert out.columns == ["doc_id", "text", "lang", "n_words", "n_removed", "kept_text"]
    assert Counter((r["doc_id"], r["text"], r["n_words"], r["n_removed"], r["kept_text"]) for r in out.collect()) == want


def test_quality_signals_match_plain_counting(documents, rows):
    want = Counter()
    for d, t, *_ in rows:
        t = t or ""
        words = WORD.findall(t)
        runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        count, marked = Counter(runs), [False] * len(words)
        for i, run in enumerate(runs):
            if count[run] > 1:
                marked[i : i + 3] = [True] * 3
        lines = [x for x in t.split("\n") if WORD.search(x)]
        failed = len(words) < 50 or 2 * sum(marked) > len(words)
        want[(d, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", t)), len(lines) - len(set(lines)), sum(marked), failed)] += 1
    out = quality_rules.judge(documents, "lang")
    assert Counter(tuple(r) for r in out.select("doc_id", *quality_rules.SIGNALS, "base_failed").collect()) == want


def test_a_host_with_mostly_failing_pages_is_rejected(spark):
    good, bad = " ".join(f"word{i}" for i in range(80)), "too short"
    hosts = {"fine": (good, 40, bad, 2), "spam": (bad, 38, good, 4), "tiny": (good, 3, bad, 1)}
    rows = [(h, t) for h, (a, n, b, m) in hosts.items() for t in [a] * n + [b] * m] + [(None, good)]
    out = quality_rules.judge(spark.createDataFrame(rows, "host string, text string"), "host")
    assert Counter(r["host"] for r in out.where("kept").collect()) == {"fine": 40, "tiny": 3, None: 1}


def test_fingerprints_follow_the_order_of_ids(spark, rows):
    distinct = {d: t or "" for d, t, *_ in rows if d is not None and len(t or "") < 5000}
    ids = sorted(distinct, reverse=True)
    out = phrase_fingerprint.compare_with_next(spark.createDataFrame(list(distinct.items()), "doc_id long, text string").repartition(4))
    found = {r["doc_id"]: r for r in out.collect()}
    assert sorted(found, reverse=True) == ids
    for at, d in enumerate(ids):
        text, after = distinct[d], distinct[ids[(at + 1) % len(ids)]]
        third = len(text) // 3
        edited = text[: len(text) - third] + after[:third]
        prints = [phrase_fingerprint.fingerprint(phrase_fingerprint.phrases(t)) for t in (text, edited, after)]
        r = found[d]
        assert r["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest() and r["n_chars"] == len(text)
        assert r["near_edited"] == phrase_fingerprint.likeness(*prints[:2]) and r["near_next"] == phrase_fingerprint.likeness(prints[0], prints[2])


@pytest.mark.parametrize(
    ("html", "text"),
    [
        # Pages made up for the test.
        (None, ""),
        ("", ""),
        ("plain words", "plain words"),
        ("<body><nav><a href=x>Home</a></nav><article><h1>Title &amp; more</h1><p>One  two<br>three</p><p>Four</article><footer>Foot</footer>", "Title & more\nOne two three\nFour"),
        (
            "<body><div class='sidebar'>Side</div><div><p>A long first paragraph of the text.</p><p>A second one, just as long.</p></div><div id=comments><p>I disagree with all of this very much indeed.</p></div>",
            "A long first paragraph of the text.\nA second one, just as long.",
        ),
        ("<article><section><p>First part</p></section><script>var a='<p>no</p>'</script><section><p>Second</p></section></article>", "First part\nSecond"),
        # Layout wrappers named after the sidebar beside the text.
        ("<body><div class='content-sidebar-wrap'><article><p>The text of the page.</p></article><div class=sidebar>Side</div></div>", "The text of the page."),
        ("<body><div class='layout has-sidebar'><div><p>The text of the page.</p><p>More of it.</p></div><div id=sidebar>Side</div></div>", "The text of the page.\nMore of it."),
        # Text in several parts, without an article element.
        (
            f"<body><ul><li><a href=x>Home</a></ul><div>{'<p>A paragraph of the first part.</p>' * 5}</div><div>{'<p>A paragraph of the second part.</p>' * 6}</div>",
            "\n".join(["A paragraph of the first part."] * 5 + ["A paragraph of the second part."] * 6),
        ),
    ],
)
def test_main_text(html, text):
    assert page_text.main_text(html or "") == text


def test_empty_tables(spark):
    empty = spark.createDataFrame([], COLUMNS)
    assert near_dedup.near_duplicates(empty).count() == 0
    assert substring_dedup.remove_repeated_passages(empty).count() == 0
    assert quality_rules.judge(empty, "lang").count() == 0
    assert phrase_fingerprint.compare_with_next(empty).count() == 0
