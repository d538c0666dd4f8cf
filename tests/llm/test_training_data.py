"""Operators on documents against plain definitions, with odd rows and clashing columns."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from postgraph.llm import (decontamination, language_model, quality_rules, secret_scan, shingle_join,
                           source_mixing, token_codes, token_counts, toxicity, url_filter)
from postgraph.llm.word_tokens import word_tokens
from tests.llm.brute_force import FILLER, ODD_TEXTS, components, words

SCHEMA = "doc_id long, text string, source string, size long, n_words long, row long, rule string"


def documents(spark, texts, sources=None):
    """Documents with extra columns whose names the operators also use."""
    rows = [(i, t, (sources or ["s"] * len(texts))[i], -1, -1, -1, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).coalesce(2)


@pytest.fixture(scope="module")
def odd(spark):
    return documents(spark, ODD_TEXTS)


@pytest.fixture(scope="module")
def none(spark):
    return documents(spark, [])


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_near_duplicates_equal_all_pairs(spark, odd, none):
    rng = random.Random(3)
    texts = list(ODD_TEXTS)
    for size in (3, 6, 12, 25, 60, 200):
        base = [f"t{rng.randrange(10**6)}" for _ in range(size)]
        for edits in (0, 0, 1, 1, 2, 3, size // 12):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(size)] = "edited"
            texts.append(" ".join(copy))
    got = shingle_join.near_duplicate_groups(documents(spark, texts)).collect()
    assert sorted(map(tuple, got)) == components(enumerate(texts))
    assert shingle_join.near_duplicate_groups(none).collect() == []


def test_long_lists_are_compared_in_slices(spark):
    """No member of a long list meets all others, yet every link is found."""
    rng = np.random.default_rng(2)
    base = np.unique(rng.integers(1, 1 << 48, 60).astype(np.uint64))
    sets = object.__new__(shingle_join.ShingleSets)
    copies = [np.sort(np.append(base[np.arange(len(base)) != i % 60], np.uint64(i + 1))) for i in range(200)]
    sets.hashes, sets.owners = np.concatenate(copies), np.repeat(np.arange(200), list(map(len, copies)))
    sets.offsets = np.searchsorted(sets.owners, np.arange(201))
    sketched = spark.createDataFrame([(i, int(n), bytearray(s)) for i, (n, s) in enumerate(
        zip(sets.sizes, sets.sketches()))], "set_id long, n_shingles long, sketch binary")
    lists = spark.range(200).selectExpr("7L AS list_id", "id AS set_id", "200L AS n", "true AS asks")
    pairs = shingle_join.meet_centres(lists, sketched, 4, most=10).collect()
    partners = Counter(i for pair in pairs for i in pair)
    assert len(partners) == 200 and max(partners.values()) < 60

    # All pairs between components 0 (the largest), 1 and 2 are left.
    groups = spark.range(200).selectExpr("id", "IF(id < 100, 0L, 1 + id % 2) AS component")
    apart = shingle_join._between_components(lists.drop("asks"), groups)
    pairs = [tuple(p) for p in shingle_join.meet_all(apart, sketched, 4, most=10).collect()]
    component = [0 if i < 100 else 1 + i % 2 for i in range(200)]
    assert sorted(pairs) == [(i, j) for i in range(200) for j in range(i, 200) if component[i] != component[j]]


def test_signatures_of_every_linked_pair_meet():
    """Sets at the similarity bound share a signature, with any shingles counted as frequent."""
    rng = np.random.default_rng(5)
    for size in list(range(1, 40)) + [90, 333]:
        a = np.unique(rng.integers(1, 1 << 48, size).astype(np.uint64))
        drop = len(a) // 4
        sets = object.__new__(shingle_join.ShingleSets)
        sets.hashes = np.concatenate([a, a[drop:]])
        sets.owners = np.repeat([0, 1], [len(a), len(a) - drop])
        sets.offsets = np.array([0, len(a), 2 * len(a) - drop])
        for frequent in (a[:0], a[::2], a):
            owner, found = shingle_join.signatures(sets, np.sort(frequent))
            assert set(found[owner == 0]) & set(found[owner == 1]), (size, len(frequent))


def test_one_document_of_each_group_stays(odd):
    kept = shingle_join.keep_one_of_each_group(odd)
    assert kept.columns == odd.columns
    ids = {r.doc_id for r in kept.collect()}
    assert {0, 1, 2, 3, 4} <= ids and not ids & {5, 6, 7}


def test_token_files_round_trip(spark, odd, none):
    file = tokenizer("word_bpe_49k.json")
    encode = word_tokens(file)._encode
    got = sorted(map(tuple, token_codes.tokenize_to_files(odd, file, 2).collect()))
    start = 0
    for (doc_id, at, n, crc), text in zip(got, ODD_TEXTS):
        ids = encode(text or "") + (2).to_bytes(4, "little")
        assert (at, n, crc) == (start, len(ids) // 4, zlib.crc32(ids)), doc_id
        start += n
    assert token_codes.tokenize_to_files(none, file, 2).collect() == []


def test_single_tokens_are_addressable():
    ids = np.random.default_rng(1).choice([3, 255, 256, 40_000, 70_000, 2**32 - 1], 5000).astype(np.uint32)
    block = token_codes.TokenBlock(token_codes.encode_ids(ids))
    assert (block.tokens() == ids).all() and all(block[i] == ids[i] for i in range(0, 5000, 7))
    assert len(token_codes.TokenBlock(token_codes.encode_ids(ids[:0]))) == 0


def test_edited_counts_equal_new_counts():
    count = token_counts.token_counter(tokenizer("byte_bpe_50k.tiktoken"))
    rng = random.Random(2)
    for text in filter(None, ODD_TEXTS):
        text = text[:2000]
        tree = token_counts.TokenTree(text, count, rng.choice([1, 8, 64]))
        for _ in range(15):
            a = rng.randint(0, len(text))
            b, new = min(len(text), a + rng.choice([0, 1, 9, 900])), rng.choice(["", " ", "\n", "ab", " x's ", "  "])
            tree.replace(a, b, new)
            text = text[:a] + new + text[b:]
            assert tree.text() == text and tree.tokens == count(text)


def test_many_edits_encode_a_text_about_once():
    """A long list of made-up addresses: close edits are joined, and edited segments are cut again."""
    count = token_counts.token_counter(tokenizer("byte_bpe_50k.tiktoken"))
    text = " ".join(f"person.{i}@mail{i % 7}.example" + " and so on" * (i % 50) for i in range(5000))
    patterns = [(re.compile(p), new) for p, new in token_counts.REDACTIONS.items()]
    found = token_counts.edits(text, patterns)
    tree = token_counts.TokenTree(text, count)
    for edit in token_counts.join_close_edits(text, found):
        tree.replace(*edit)
    expected = text
    for start, end, new in reversed(found):
        expected = expected[:start] + new + expected[end:]
    assert len(found) == 5000 and tree.text() == expected and tree.tokens == count(expected)
    assert tree.encoded < 3 * len(text) and max(map(len, tree.parts)) < 400


def test_benchmark_passages(spark, odd):
    items = spark.createDataFrame([(1, FILLER[:200]), (2, "One!"), (3, None), (1, FILLER[:200])],
                                  "item_id long, text string")
    got = {r.doc_id: r for r in decontamination.find_contamination(odd, items).collect()}
    assert len(got) == len(ODD_TEXTS)
    assert (got[0].n_words, got[0].n_hit, got[0].contaminated) == (0, 0, False)
    assert (got[3].n_hit, got[3].n_items, got[3].contaminated) == (1, 1, True)
    passage = got[6].spans[0]
    assert ODD_TEXTS[6][passage.start:passage.end].lower() == FILLER[:200].rsplit(" ", 1)[0]


@pytest.mark.parametrize("part_characters", [decontamination.PART_CHARACTERS, 60])
def test_benchmark_passages_equal_all_windows(spark, part_characters):
    """Few different words, so that items and documents share runs of every length."""
    draw = random.Random(5)

    def text(most):
        return " ".join(draw.choice("ab" if draw.random() < 0.9 else "abcdé") for _ in range(draw.randrange(most)))

    items = [(i, text(40)) for i in range(25)] + [(90, "a " * 50), (91, "b"), (92, None), (None, "c c"), (93, "a " * 50)]
    docs = [text(300) for _ in range(60)] + ["a " * 3000, "", None, "B-b", "c, c"]
    docs += [f"x {draw.choice(items[:25])[1]} x" for _ in range(30)]
    found = documents(spark, docs).select("doc_id", decontamination.contamination(
        "text", spark.createDataFrame(items, "item_id long, text string"), part_characters=part_characters).alias("f"))
    got = {r.doc_id: (r.f.n_words, r.f.n_hit, r.f.items_sha256) for r in found.collect()}
    for doc_id, doc in enumerate(docs):
        own = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (doc or "").lower())
        hit, ids = set(), set()
        for item_id, item in items:
            of_item = (item or "").split()
            size = min(13, len(of_item))
            windows = {tuple(of_item[i:i + size]) for i in range(len(of_item) - size + 1)} if size else set()
            at = [i for i in range(len(own) - size + 1) if tuple(own[i:i + size]) in windows]
            hit.update(i + n for i in at for n in range(size))
            ids.update([str(item_id)] if at and item_id is not None else [])
        assert got[doc_id] == (len(own), len(hit), hashlib.sha256(",".join(sorted(ids)).encode()).hexdigest()), doc_id


def test_language_model_counts(spark, odd, none):
    rows = language_model.score_texts(odd).collect()
    learned = [words(t) + ["<end>"] for i, t in enumerate(ODD_TEXTS) if zlib.crc32(str(i).encode()) % 10]
    counts = {}
    for word in (w for text in learned for w in text):
        counts[word] = counts.get(word, 0) + 1
    total = sum(counts.values())
    for row in rows:
        tokens = words(ODD_TEXTS[row.doc_id]) + ["<end>"]
        base = sum(math.log10((counts.get(w, 0) + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in tokens)
        assert (row.n_tokens, row.train_tokens) == (len(tokens), total)
        assert row.n_known == sum(w in counts for w in tokens)
        assert row.base_score == pytest.approx(base) and row.score < 0
    assert language_model.score_texts(none).collect() == []


def test_mixture_weights_favour_the_better_estimate():
    estimates = np.array([[100.0, 1.0, 1.0], [0.01, 1.0, 1.0]])
    weights = language_model.learn_weights(np.array([5, 1]), estimates, np.array([1e4, 1e4]))
    assert weights[5][0] > 0.9 and weights[1][0] < 0.1 and np.allclose(weights.sum(axis=1), 1)


def test_toxicity_tolerates_inserted_characters():
    # The insults are made up for the test.
    rng = random.Random(4)
    clean = [" ".join(rng.choice(FILLER.split()[:60]) for _ in range(30)) for _ in range(300)]
    texts = [t + " " + rng.choice(["grobblenit", "flumperdunk"]) if i % 3 == 0 else t for i, t in enumerate(clean)]
    toxic = np.array([i % 3 == 0 for i in range(300)])
    import pyarrow as pa
    model = toxicity.train(texts, toxic)
    found = model.probabilities(pa.array([clean[0] + " grob-blenit", clean[1], None, "", clean[2] + " flumperrdunk"]))
    assert (found[[0, 4]] > 0.5).all() and (found[[1, 2, 3]] < 0.5).all()
    assert toxicity.train(texts, ~toxic & toxic).probabilities(pa.array(["x"])) == [0.0]


def test_quality_rules_find_planted_thresholds(odd):
    rng = np.random.default_rng(1)
    table = {name: rng.random(900) for name in quality_rules.MEASURES}
    poor = (table["symbols_per_word"] > 0.8) | (table["capitals_share"] > 0.9)
    rules = quality_rules.learn_rules(table, poor)
    found = np.zeros(900, bool)
    for rule in rules:
        found |= quality_rules._covers(rule, table, 900)
    assert (found == poor).mean() > 0.95
    rows = {r.doc_id: r for r in quality_rules.judge_quality(odd, rules).collect()}
    assert rows[0].base_failed and not rows[0].kept and rows[14].n_repeat_words == 6 and rows[9].n_dup_lines == 1


def test_mix_meets_targets(spark, none):
    texts = [" ".join(["w"] * (1 + i % 40)) for i in range(1200)] + [None]
    sources = [["a", "b", "c", None][i % 4 if i % 7 else 0] for i in range(1201)]
    docs = documents(spark, texts, sources)
    rows = source_mixing.mix_sources(docs).collect()
    taken = {}
    for row in rows:
        assert row.taken <= 3 * row.size
        taken.setdefault((row.target, row.source_size), []).append(row.taken)
    assert sum(t for t, _ in taken) == pytest.approx(sum(r.size for r in rows))
    for (target, size), parts in taken.items():
        assert target <= 3 * size and sum(parts) == pytest.approx(target, rel=0.02)
    assert sorted(rows) == sorted(source_mixing.mix_sources(docs.repartition(5)).collect())
    assert source_mixing.take_mix(docs).columns == docs.columns
    assert source_mixing.mix_sources(none).collect() == []


def test_chances_follow_the_preference(spark):
    """Short texts are wanted half as often; where long ones are at their limit, short ones fill the rest."""
    texts = ["w " * (20 if i % 2 else 80) for i in range(3000)]
    docs = documents(spark, texts, ["large" if i % 9 else "small" for i in range(3000)])
    sized = docs.selectExpr("doc_id", "source", "IF(doc_id % 2 = 1, 20L, 80L) AS size")
    rows = source_mixing.mix_sources(docs.where("source = 'large'")).collect()
    assert all(r.taken <= 3 * r.size for r in rows)
    copies = {n: [r.taken / r.size for r in rows if r.size == n] for n in (20, 80)}
    mean = {n: sum(c) / len(c) for n, c in copies.items()}
    assert mean[20] == pytest.approx(mean[80] / 2, rel=0.1)
    assert sum(r.taken for r in rows) == pytest.approx(rows[0].target, rel=0.01)
    plan = source_mixing.plan_mix(sized, weights=(1, 1000))
    full = next(r for r in plan.collect() if r.source == "small")
    assert full.target == 3 * full.source_size and full.scale * 0.5 >= 3


def test_source_without_words_gets_nothing(spark):
    docs = documents(spark, ["a b c", "d e", None, "", " \n"], ["full", "full", "empty", "empty", "empty"])
    assert {r.doc_id: r.taken > 0 for r in source_mixing.mix_sources(docs).collect()} == {
        0: True, 1: True, 2: False, 3: False, 4: False}
    assert {r.doc_id for r in source_mixing.take_mix(docs).collect()} == {0, 1}


def test_url_rules(spark):
    urls = ["http://A.Example.net/en/1?q", "https://x.net/", "http://example.com/de/", "http://badexample.com/de/",
            "http://w.org/fr/x#y", "http://w.org/fr", None, "no scheme net/", "http://example.com?/de/"]
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate(urls)], "page_id long, url string, host string")
    rules = spark.createDataFrame(url_filter.LANGUAGE_SECTIONS, "rule string, verdict string")
    got = {r.page_id: (r.rule, r.verdict) for r in url_filter.judge_urls(pages, rules).collect()}
    assert got == {0: ("example.net/en/", "allow"), 1: ("net/", "block"), 2: ("example.com/de/", "block"),
                   3: (None, "allow"), 4: ("org/fr/", "allow"), 5: (None, "allow"), 6: (None, "allow"),
                   7: (None, "allow"), 8: (None, "allow")}
    assert {r.verdict for r in url_filter.judge_urls(pages, rules.limit(0)).collect()} == {"allow"}


def test_blocked_urls_decide_where_no_rule_does(spark):
    urls = ["http://WWW.free-bets.example.com:80/en/1/?utm_source=feed#top", "https://free-bets.example.com/en/1",
            "https://free-bets.example.com/en/2", "http://free-bets.example.com/en/1?b=2&gclid=x&a=1",
            "http://pills.example.net/en/1", "http://alphabets.example.com/", None]
    pages = spark.createDataFrame([(i, u, None) for i, u in enumerate(urls)], "page_id long, url string, html string")
    rules = spark.createDataFrame(url_filter.LANGUAGE_SECTIONS, "rule string, verdict string")

    def judged(rules, blocked):
        return [(r.rule, r.verdict) for r in sorted(url_filter.judge_urls(pages, rules, blocked).collect())]

    junk = url_filter.junk_urls(pages)
    assert {r.url for r in junk.collect()} == {
        "free-bets.example.com/en/1", "free-bets.example.com/en/2", "free-bets.example.com/en/1?a=1&b=2",
        "pills.example.net/en/1"}
    allow, block = (None, "allow"), (None, "block")
    assert judged(rules, junk) == [block] * 4 + [("example.net/en/", "allow"), allow, allow]
    one = spark.createDataFrame([("free-bets.example.com/en/1",)], "url string")
    assert judged(rules.limit(0), one) == [block, block, allow, allow, allow, allow, allow]


def test_pages_of_symbols_block_every_spelling_of_their_url(spark):
    noise, prose = "<p>Ab*** cd### ef &amp;&amp;&amp; gh</p>", "<script>'***'</script><p>Plain words of 3 $ &amp; more ***</p>" + "<p>word</p>" * 9
    pages = spark.createDataFrame([
        (1, "http://www.a.example.com/x/?utm_source=f", noise), (2, "https://a.example.com/x#top", prose),
        (3, "http://a.example.com/y", prose), (4, "http://b.example.com/", None), (5, None, noise), (6, "none", noise),
    ], "page_id long, url string, html string")
    junk = url_filter.junk_urls(pages)
    assert [r.url for r in junk.collect()] == ["a.example.com/x"]
    rules = spark.createDataFrame(url_filter.LANGUAGE_SECTIONS, "rule string, verdict string")
    got = {r.page_id: r.verdict for r in url_filter.judge_urls(pages, rules, junk).collect()}
    assert got == {1: "block", 2: "block", 3: "allow", 4: "allow", 5: "allow", 6: "allow"}


def test_weak_secrets_need_a_partner(spark):
    # These credentials are made up for the test.
    key, access = "aB3" * 12, "AKIA" + "Z9" * 8
    texts = [f"é {access} then {key}", key, f"{access} {'far ' * 200}{key}", "secret: token: abcdefgh",
             "PassWord = 'hunter22' at ssh://host/x", None]
    got = {r.doc_id: r for r in secret_scan.scan_secrets(documents(spark, texts)).collect()}
    assert got[0].spans == "access:2:22,key:28:64" and got[1].spans == "" and "key" not in got[2].spans
    assert got[3].n_assign == 0 and got[4].spans == "assign:0:20,endpoint:25:37" and got[5].spans == ""


def test_weak_secrets_are_linked_wherever_they_stand(spark):
    # These credentials are made up for the test.
    access, key, url = "AKIA" + "Z9" * 8, "aB3" * 13 + "a", "https://host/" + "x" * 587
    cases = [(weak, gap, first) for weak in (key, url) for gap in (1, 250, 256, 257) for first in (True, False)]
    texts = [" " * offset + (" " * gap).join((weak, access) if first else (access, weak))
             for weak, gap, first in cases for offset in range(0, 256)]
    got = {r.doc_id: r.spans.count(",") for r in secret_scan.scan_secrets(documents(spark, texts)).collect()}
    assert [got[i] for i in range(len(texts))] == [int(gap <= 256) for _, gap, _ in cases for _ in range(256)]


def test_copies_are_dropped_by_row_not_by_id(spark):
    """A text that shares its id with a copy stays; copies without an id go."""
    rows = [(1, FILLER), (2, FILLER), (2, "a text of its own"), (None, FILLER), (None, FILLER), (None, "no id, own text"),
            (3, None), (3, None), (4, ""), (2, FILLER + " more")]
    docs = spark.createDataFrame([(i, t, "row", -1) for i, t in rows], "doc_id long, text string, _text string, label int")
    kept = shingle_join.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(((r.doc_id or 0, r.text) for r in kept.collect()), key=str) == sorted(
        [(1, FILLER), (2, "a text of its own"), (0, "no id, own text"), (3, None), (4, "")], key=str)


def test_few_large_documents_still_come_near_their_target(spark):
    """No single document, taken or put back, would bring a source closer."""
    rng = random.Random(9)
    sizes = {source: [rng.choice([40, 300, 900, 2500]) + rng.randrange(40) for _ in range(9)] for source in "abcdef"}
    texts = [("w " * n, source) for source, own in sizes.items() for n in own]
    docs = documents(spark, [t for t, _ in texts], [s for _, s in texts])
    mixed = source_mixing.mix_sources(docs, preference="1.0").collect()
    for source, own in sizes.items():
        rows = [r for r in mixed if texts[r.doc_id][1] == source]
        target, taken = rows[0].target, sum(r.taken for r in rows)
        least = int(target / sum(own))
        assert abs(taken - target) <= 0.1 * target, source
        for row in rows:
            copies = row.taken // row.size
            assert row.taken == copies * row.size and copies in (least, least + 1)
            exchanged = taken + (row.size if copies == least else -row.size)
            assert abs(taken - target) <= abs(exchanged - target), source
