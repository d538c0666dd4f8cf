"""Merkle manifest, personal data and hard negatives against plain definitions, with odd rows."""

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from postgraph.llm import hard_negatives, merkle_manifest, personal_data
from tests.llm.brute_force import FILLER, ODD_TEXTS

DOCS = "doc_id long, text string, source string, row long, place long, label string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def documents(spark, rows):
    """Documents with extra columns whose names the operators also use."""
    return spark.createDataFrame([(*row, -1, -1, "x") for row in rows], DOCS).repartition(3)


def root_of(leaves, fanout):
    while len(leaves) > 1:
        leaves = [sha("".join(leaves[i:i + fanout])) for i in range(0, len(leaves), fanout)]
    return leaves[0]


@pytest.mark.parametrize("fanout,sizes", [(2, [5, 1, 2]), (3, [10, 1, 0, 9, 4]), (16, [17])])
def test_proofs_lead_to_the_root_of_plain_hashing(spark, fanout, sizes):
    rows = [(100 * s + i, f"text {i}", None if s == 0 else f"s{s}") for s, n in enumerate(sizes) for i in range(n)]
    leaf = merkle_manifest.record_digest(["doc_id", "source", "text"])
    proven = merkle_manifest.prove(documents(spark, rows).withColumn("leaf", leaf), fanout=fanout)
    got = proven.withColumn("folded", merkle_manifest.fold("leaf")).collect()

    def plain(row):
        return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (row[0], row[2], row[1])))

    subroots = {source: root_of([plain(r) for r in rows if r[2] == source], fanout)
                for source in dict.fromkeys(r[2] for r in rows)}
    root = root_of(list(subroots.values()), fanout)
    assert {(r.doc_id, r.leaf, r.subroot, r.root, r.folded, r.label) for r in got} == {
        (r[0], plain(r), subroots[r[2]], root, root, "x") for r in rows}


def test_a_changed_document_is_the_only_one_that_fails(spark):
    rows = [(i, t, "s") for i, t in enumerate(ODD_TEXTS)] + [(3, "one", "s"), (None, None, None)]
    leaf = merkle_manifest.record_digest(["doc_id", "source", "text"])
    changed = merkle_manifest.record_digest(["doc_id", "source", "text"], {"text": F.lit("other")})
    leaves = documents(spark, rows).withColumn("leaf", leaf).withColumn(
        "found", F.when(F.col("doc_id") == 5, changed).otherwise(leaf))
    got = merkle_manifest.verify_documents(leaves).collect()
    assert len(got) == len(rows) and [r.doc_id for r in got if not r.verified] == [5]
    assert merkle_manifest.verify_documents(leaves.where("false")).collect() == []


def test_null_and_text_are_told_apart(spark):
    rows = spark.createDataFrame([(None, "-"), ("-", None), ("", "1:-"), ("1:-", "")], "a string, b string")
    assert rows.select(merkle_manifest.record_digest(["a", "b"])).distinct().count() == 4


# ---------------------------------------------------------------------------

PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
         "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+",
         "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def passes(kind, match):
    digits = re.sub("[^0-9]", "", match)
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return {"email": True, "ip": kind != "ip" or all(int(p) < 256 for p in match.split(".")),
            "card": 13 <= len(digits) <= 19 and sum(d // 10 + d % 10 for d in doubled) % 10 == 0,
            "phone": 9 <= len(digits) <= 15}[kind]


# Made-up personal data: no address, card or phone number belongs to anyone.
PRIVATE_TEXTS = [
    "write to ann.b@mail.example.org, or a@b.c@d.e and _x@y.z.", "@a.b a@b .@c.d a@b.c.@d.e", "é" * 9 + " ü@x.de ü",
    "hosts 10.0.0.1 1.2.3.4.5.6.7.8 256.1.1.1 007.1.1.1 1.2.3", "card 4000 0000 0000 0002, 4000-0000-0000-0002!",
    "4000000000000003 is mistyped; 1 2 3 4 5 6 7 8 9 0 1 2 3", "+1 (555) 555-0100 and +49 30 5550100. +12 +1234567890123456",
    "+1 (555) 555-0100 4000000000000002 stand side by side", "a" * 50_000 + "@", "1" * 20_000, "+1" + " " * 20_000,
    "a@b" + ".c" * 20_000, "1.2.3." * 5_000]


def test_strict_spans_equal_plain_patterns(spark):
    texts = ODD_TEXTS + PRIVATE_TEXTS + [" ".join(PRIVATE_TEXTS[:8])] * 2
    got = personal_data.find_personal_data(documents(spark, [(i, t, "s") for i, t in enumerate(texts)])).collect()
    assert sorted(r.doc_id for r in got) == list(range(len(texts)))
    for row in got:
        spans = [(kind, m.start(), m.end()) for kind, pattern in PLAIN.items()
                 for m in re.finditer(pattern, texts[row.doc_id] or "") if passes(kind, m[0])]
        listed = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert row.base_sha256 == sha(",".join(listed)), texts[row.doc_id][:80]
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [sum(s[0] == k for s in spans) for k in PLAIN]
        assert set(listed) - {""} <= set(row.spans.split(","))
    none = documents(spark, [])
    assert personal_data.find_personal_data(none).collect() == []


def test_votes_find_what_strict_patterns_miss(spark):
    """A phone and a card number side by side read as one number that is neither."""
    # Made-up numbers and addresses.
    ordinary = [f"{FILLER} {x} {FILLER}" for i in range(30) for x in (
        f"+1 (555) 555-01{i:02}", "4000000000000002", f"user{i}@example.com", f"10.1.2.{i}")]
    hidden = f"{FILLER} +1 (555) 555-0123 4000000000000002 {FILLER}"
    clean = [f"{FILLER} 12 2024 33 {FILLER}", f"{FILLER} token=4000000000000002ab {FILLER}", "pages 12-14, 20-24 and 1999-2004"]
    texts = ordinary + [hidden] + clean
    got = {r.doc_id: r for r in personal_data.find_personal_data(
        documents(spark, [(i, t, "s") for i, t in enumerate(texts)])).collect()}
    start = len(FILLER) + 1
    assert got[len(ordinary)].spans == f"card:{start + 18}:{start + 34},phone:{start}:{start + 17}"
    assert got[len(ordinary)].n_card == got[len(ordinary)].n_phone == 0
    assert got[len(texts) - 1].spans == got[len(ordinary) + 1].spans == ""


# ---------------------------------------------------------------------------


def mined(rows, positives=5, negatives=10):
    """All rows of the search by comparing every anchor with every row."""
    def score(a, b):
        return sum(int(np.floor(256 * x)) * int(np.floor(256 * y)) for x, y in zip(a[1], b[1]))

    out = []
    for anchor in (r for r in rows if r[0] % 3 == 0):
        near = sorted(((-score(anchor, r), r[0], r[2] == anchor[2]) for r in rows if r[0] != anchor[0]))
        for s, positive, _ in [n for n in near if n[2]][:positives]:
            hard = [n for n in near if not n[2] and 30 * -s <= 100 * -n[0] <= 90 * -s][:negatives]
            out += [(anchor[0], positive, rank + 1, n[1], -s, -n[0]) for rank, n in enumerate(hard)]
    return sorted(out)


def vectors(spark, rows):
    return spark.createDataFrame([(*r, -1, -1) for r in rows],
                                 "vec_id long, embedding array<float>, label int, rank int, score long").repartition(3)


@pytest.mark.parametrize("clusters", [1, 6])
def test_hard_negatives_equal_all_pairs(spark, clusters, monkeypatch):
    monkeypatch.setattr(hard_negatives, "QUERY_BATCH", 7)
    monkeypatch.setattr(hard_negatives, "BLOCK_QUERIES", 40)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(clusters, 6))
    rows = [(i, (centres[i % clusters] + rng.normal(size=6) / clusters ** 2).astype(np.float32).tolist(),
             int(rng.integers(3))) for i in range(240)]
    rows += [(1000 + i, rows[0][1], i % 2) for i in range(25)]  # many equal vectors
    rows += [(2000, [0.0] * 6, 0), (2001, [-0.5], 1), (2002, [], 2), (2003, [900.0] * 6, 0), (2004, [1.0], 9)]
    odd = [(3000, None, 0), (3003, rows[0][1], None), (3006, [float("nan")] * 6, 0), (3009, [1.0, None], 0),
           (3012, [float("inf")], 1), rows[0]]
    got = hard_negatives.mine_hard_negatives(vectors(spark, rows + odd), F.col("vec_id") % 3 == 0)
    assert sorted(map(tuple, got.collect())) == mined(rows)


def test_no_vectors_and_no_anchors_give_no_rows(spark):
    rows = vectors(spark, [(1, [1.0, 2.0], 0), (2, [1.0, 2.0], 1)])
    for some, anchor in ((rows.where("false"), F.lit(True)), (rows, F.lit(False)), (rows, F.lit(True))):
        assert hard_negatives.mine_hard_negatives(some, anchor).collect() == []


def test_the_index_skips_cells_that_cannot_matter():
    """Cells come in descending order of their bounds, and no row exceeds its cell's bound."""
    rng = np.random.default_rng(1)
    rows = np.floor(256 * rng.normal(size=(500, 8)))
    index = hard_negatives.MultiIndex(rows, hard_negatives.fit_codebooks(rows, codewords=5))
    (_, high1), (_, high2) = index.half_bounds(rows[:1])
    cells = list(index.cells(high1[0], high2[0]))
    assert len(cells) == 25 and [c[0] for c in cells] == sorted((c[0] for c in cells), reverse=True)
    assert sorted(i for _, a, b in cells for i in index.rows(a, b)) == list(range(500))
    assert all((rows[index.rows(a, b)] @ rows[0] <= bound).all() for bound, a, b in cells)
