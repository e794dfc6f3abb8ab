"""Fingerprints, SimHash groups, token pieces, quality rules and URL verdicts."""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash
from llm.conftest import invented_texts

import corpus_pipeline
from tuneflow.llm import chunk_fingerprints, jobs, quality_rules, simhash, tokens, url_filter


def test_fingerprints_survive_shifts():
    rng = random.Random(3)
    text = " ".join(f"{rng.randrange(10**6):x}" for _ in range(3000))
    shifted = "inserted " + text[:9000] + " more " + text[9000:]
    prints = [chunk_fingerprints.fingerprint(t) for t in (text, shifted, text[::-1])]
    assert chunk_fingerprints.likeness(prints[0], prints[1]) > 0.97
    assert chunk_fingerprints.likeness(prints[0], prints[2]) < 0.01
    assert chunk_fingerprints.fingerprint(None) == "" == chunk_fingerprints.fingerprint("")
    assert chunk_fingerprints.likeness("", prints[0]) == 0.0


def test_long_texts_are_cut_like_short_ones(monkeypatch):
    text = " ".join(f"{i * i:x}" for i in range(4000))
    whole = chunk_fingerprints.fingerprint(text)
    monkeypatch.setattr(chunk_fingerprints, "STRETCH", 1000)
    assert chunk_fingerprints.fingerprint(text) == whole


@pytest.mark.parametrize("task_bytes", [16 << 20, 2000])
def test_edits_take_the_next_document(corpus, monkeypatch, task_bytes):
    monkeypatch.setattr(chunk_fingerprints, "BYTES_PER_TASK", task_bytes)
    docs = corpus(invented_texts(5, 40, 90) + [None], odd=False)
    rows = sorted(((r.doc_id, r.text or "") for r in docs.collect()), reverse=True)
    got = {r.doc_id: r for r in chunk_fingerprints.compare_with_edits(docs).collect()}
    assert len(got) == len(rows)
    for (doc_id, text), (_, following) in zip(rows, rows[1:] + rows[:1]):
        changed = text[:len(text) - len(text) // 3] + following[:len(text) // 3]
        r = got[doc_id]
        assert r.n_chars == len(text)
        assert r.edited_sha256 == hashlib.sha256(changed.encode()).hexdigest()
        assert r.fingerprint == chunk_fingerprints.fingerprint(text)
        assert r.near_next == chunk_fingerprints.likeness(
            r.fingerprint, chunk_fingerprints.fingerprint(following))


def test_edits_of_odd_tables(corpus):
    docs = corpus(["some text"])
    assert chunk_fingerprints.compare_with_edits(docs).count() == docs.count()
    assert chunk_fingerprints.compare_with_edits(docs.limit(0)).count() == 0
    assert chunk_fingerprints.compare_with_edits(docs.limit(1)).count() == 1


def simhash_by_hand(text):
    table = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
    words = (text or "").encode().translate(table).split()
    grams = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    votes = Counter()
    for gram in grams:
        h = xxhash.xxh64_intdigest(gram, 42)
        votes.update(bit for bit in range(64) if h >> bit & 1)
    return sum(1 << bit for bit, n in votes.items() if 2 * n > len(grams))


def test_near_duplicates_match_all_pairs(corpus):
    texts = invented_texts(8, 60, 90)
    texts += [t + " w1" for t in texts[:20]] + [t.replace("w3 ", "w4 ", 1) for t in texts[:20]]
    docs = corpus(texts)
    rows = [(r.doc_id, simhash_by_hand(r.text)) for r in docs.collect()]
    parent = {p: p for _, p in rows}

    def root(p):
        while parent[p] != p:
            p = parent[p]
        return p

    for a, b in combinations(parent, 2):
        if (a ^ b).bit_count() <= 4:
            parent[root(a)] = root(b)
    lowest = {}
    for doc_id, p in rows:
        if doc_id is not None:
            lowest[root(p)] = min(lowest.get(root(p), doc_id), doc_id)
    expected = Counter((d, p, lowest.get(root(p))) for d, p in rows)
    got = simhash.near_duplicate_groups(docs, 4, 4).collect()
    assert Counter((r.doc_id, r.fingerprint % (1 << 64), r.component_id) for r in got) == expected
    assert len(lowest) < len(parent)


def test_one_of_each_group_stays_whatever_the_ids(spark):
    a, b, c = ("one two three four five", "red green blue black white", "do re mi fa so la")
    rows = [(4, a), (4, a), (7, a), (None, a), (None, b), (None, b), (4, c), (9, c)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = corpus_pipeline.keep_one_of_each(spark, docs, "").collect()
    assert Counter(map(tuple, kept)) == Counter([(4, a), (None, b), (4, c)])


def test_chains_connect_every_near_pair(spark):
    rng = np.random.default_rng(4)
    base = rng.integers(0, 1 << 63, 60, dtype=np.uint64)
    prints = set(base.tolist())
    for value in base.tolist():
        for bits in (1, 2, 3, 4, 5):
            for bit in rng.choice(64, bits, replace=False).tolist():
                value ^= 1 << bit
            prints.add(value)
    signed = [(p - (1 << 64) if p >> 63 else p,) for p in prints]
    links = simhash.fingerprint_links(spark.createDataFrame(signed, "fingerprint long"), 4).collect()
    group = {p: p for p in prints}

    def root(p):
        while group[p] != p:
            p = group[p]
        return p

    for a, b in links:
        assert (a % (1 << 64) ^ b % (1 << 64)).bit_count() <= 4
        group[root(a % (1 << 64))] = root(b % (1 << 64))
    assert all(root(a) == root(b) for a, b in combinations(prints, 2) if (a ^ b).bit_count() <= 4)


def test_token_pieces_match_the_tokenizer(corpus):
    from tokenizers import Tokenizer
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    path = os.path.join(folder, "word_bpe_49k.json")
    odd = ["Don't STOP, it's 12,5% <|endoftext|>now!", "e\u0301 \u0301x \u00a0y\x1cz \u2028q", "ΑΣ ΣΑΣ İI",
           "x" * 3000, "a\u0085b \ufeffc"]
    docs = corpus(invented_texts(2, 20, 60) + odd)
    tokenizer = Tokenizer.from_file(path)
    expected = Counter()
    for r in docs.collect():
        ids = [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 1]
        for i, at in enumerate(range(0, len(ids), 50)):
            part = np.array(ids[at:at + 50], "<u4").tobytes()
            expected[r.doc_id, i, at, len(part) // 4, zlib.crc32(part)] += 1
    assert Counter(map(tuple, tokens.token_pieces(docs, path, 50, 1).collect())) == expected


def test_quality_facts_by_hand(corpus):
    text = "a b c d e f g h x a b c d e f g h\na b\n \na b\n#tag é|"
    facts = quality_rules.TextFacts(text)
    assert (facts.n_words, facts.n_symbols, facts.n_dup_lines) == (23, 2, 1)
    assert facts.n_repeat_words == 16
    assert facts.word_chars == sum(len(w) for w in text.split())
    long = " ".join(f"word{i}" for i in range(50))
    docs = corpus([long, "too short", "same words here " * 30, long + " # $ % & | < > * #"],
                  odd=False)
    got = {r.doc_id: r.rejected_by for r in quality_rules.judge(docs).collect()}
    assert [got[0], got[3], got[9]] == [None, "too_short", "symbols"] and got[6]


def test_style_facts_by_hand():
    facts = quality_rules.TextFacts("- a a a\n  * b 12...\n\u2022 c\u2026 \r\nplain - line")
    assert (facts.n_bullet_lines, facts.n_open_lines, facts.n_stutters) == (3, 2, 2)
    assert quality_rules.TextFacts("ab 12 \u00e9 - w7 7").n_letter_words == 3
    for text in (None, "", " \n "):
        empty = quality_rules.TextFacts(text)
        assert (empty.n_stutters, empty.n_open_lines, empty.n_letter_words) == (0, 0, 0)


def test_rules_agree_with_quality_labels(spark, mid_dir):
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet")
    labels = spark.read.parquet(f"{mid_dir}/labels.parquet").select("doc_id", "quality")
    # Short texts are rejected whatever their label says.
    rules = [r for r in quality_rules.BASE_RULES + quality_rules.STYLE_RULES
             if r.name != "too_short"]
    judged = quality_rules.judge(docs.join(labels, "doc_id"), rules, ["n_words"]).where(
        "n_words >= 20").selectExpr("quality", "rejected_by is null as kept").collect()
    bad = [r.kept for r in judged if r.quality == 0]
    good = [r.kept for r in judged if r.quality == 1]
    assert len(bad) - sum(bad) >= 0.95 * len(bad)
    assert sum(good) >= 0.98 * len(good)


def test_cheap_and_strict_rules_go_first():
    slow = quality_rules.Rule("slow", lambda t: sum(range(20_000)) < 0)
    strict = quality_rules.Rule("strict", lambda t: True)
    assert quality_rules.cascade_order(["a"] * 5, [slow, strict])[0] is strict


def test_urls_follow_the_longest_rule(spark):
    rules = (("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"))
    cases = {"http://a.Example.ORG/es/2?x=/": ("a.example.org", "/es/2", "example.org/es/", "block"),
             "http://example.org/en/17#t": ("example.org", "/en/17", "example.org/en/1", "block"),
             "http://badexample.org/es/2": ("badexample.org", "/es/2", "org/", "allow"),
             "http://org": ("org", "", None, None), "no scheme/org/": ("", "", None, None),
             "//x://y.org?q=/a": ("y.org", "", None, None), None: ("", "", None, None)}
    urls = spark.createDataFrame([(u,) for u in cases], "url string")
    for r in url_filter.judge_urls(urls, rules).collect():
        host, path, rule, verdict = cases[r.url]
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict == verdict if verdict else r.verdict in ("allow", "block")


def test_page_rules_block_and_allow(spark, tmp_path):
    cases = {"http://example.org/en/17": "block", "http://a.example.org/en/1": "block",
             "http://example.org/en/2": "allow", "http://example.org/es/": "block",
             "http://a.org/es/": "allow", "http://a.com/fr/1": "allow", "http://a.com/de/1": "block"}
    rows = [(i, url) for i, url in enumerate(cases)]
    spark.createDataFrame(rows, "page_id long, url string").write.parquet(f"{tmp_path}/pages.parquet")
    found = {r.page_id: r.verdict for r in jobs.filter_urls(spark, str(tmp_path)).collect()}
    assert [found[i] for i, _ in rows] == list(cases.values())


def test_trees_recognise_held_out_urls(spark):
    rng = random.Random(5)
    rows = [(f"http://site{rng.randrange(99)}.example/{'news' if good else 'x9-8-7' * 3}/"
             f"{rng.randrange(10**4)}{'' if good else '?a=1&b=2'}", int(not good))
            for good in (True, False) for _ in range(200)]
    rng.shuffle(rows)  # made up: blocked URLs are long, with digits and parameters
    urls = url_filter.with_parts(spark.createDataFrame(rows, "url string, blocked int"))
    known, held = urls.randomSplit([0.7, 0.3], 1)
    judged = url_filter.fit_urls(known).predict(held.withColumnRenamed("blocked", "truth"))
    assert judged.where("truth = blocked").count() >= 0.95 * held.count()


def test_suffixes_are_counted_over_all_urls(spark):
    urls = [("http://a.com/", 1)] * 3 + [("http://b.com/", 0), ("http://c.org/", 0)]
    urls += [("http://d.net/", None)] * 5
    parts = url_filter.with_parts(spark.createDataFrame(urls, "url string, blocked int"))
    found = url_filter.fit_urls(parts, rows=4).suffixes.collect()
    assert {tuple(r) for r in found} == {("com", 0.75, 0.4), ("org", 0.0, 0.1), ("net", None, 0.5)}


def test_word_encoder_agrees_with_the_tokenizer():
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        encoder = tokens.WordEncoder(file.read())
    rng = random.Random(2)
    # Letters strewn at random, made up for the test, with characters of every odd kind.
    signs = (tokens.LETTERS + tokens.LETTERS.upper() + 2 * tokens.MARKS + 4 * " " + "\n\t×÷'’0１日Σςſ\u212a\u0301\x00\x85"
             + 20 * "estrnaio")
    texts = ["".join(rng.choices(signs, k=rng.randrange(40))) for _ in range(20_000)]
    texts += ["", " ", " a", "é", "ß", "it's", "a..b", "etaoin" * 20_000]
    for text, coded in zip(texts, tokenizer.encode_batch_fast(texts, add_special_tokens=False)):
        assert encoder.encode(text) == np.array(coded.ids, "<u4").tobytes(), text
