"""Ranked search, the audit of filters and fingerprints, each against a plain version on small rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest

from tarmac.llm import filter_audit, fingerprints, lexical_search, text_tries
from tests.llm.test_operators import PROSE, documents, none, odd


# Ranked search

ITEMS = "item_id bigint, text string, doc_id bigint, score string"


def ranked_by_hand(docs, items, k):
    """Score every document for every item, term by term."""
    terms = lambda text: [t.translate({c: c + 32 for c in range(65, 91)}) for t in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
    held = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    total, length = sum(bool(h) for _, h in held), sum(sum(h.values()) for _, h in held)
    rows = []
    for item_id, text in items:
        found = []
        for doc_id, have in held:
            m = 75 + 25 * have.total() * total // max(1, length)
            score = 0
            for term in terms(text):
                weight = math.floor(1000 * math.log((2 * total + 2) / (2 * sum(term in h for _, h in held) + 1)))
                score += weight * (10**9 * have[term] // (1000 * have[term] + 12 * m))
            if score > 0:
                found.append((-score, doc_id is None, doc_id))
        rows += [(item_id, rank, doc_id, -negative) for rank, (negative, _, doc_id) in enumerate(sorted(found)[:k], 1)]
    return rows


def test_search_ranks_as_scoring_every_document_does(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "CELLS", 3000)
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", 500)
    rng = random.Random(1)
    text = lambda n: " ".join(f"{rng.choice(('w', 'É', 'W'))}{int(rng.paretovariate(0.7)) % 150}{rng.choice(('', '.', '-x', ' 漢字'))}" for _ in range(n))
    docs = [(i, text(rng.choice((0, 1, 5, 40, 200)))) for i in range(400)]
    docs += [(1000 + i, docs[i][1]) for i in range(100)] + [(None, docs[3][1]), (2000, None), (2001, ""), (2002, "w1 " * 5000)]
    rng.shuffle(docs)
    items = [(i, text(rng.choice((1, 8, 30)))) for i in range(30)] + [(50, None), (51, "..."), (52, "unheard"), (None, "w1 w2 w1")]
    found = lexical_search.best_documents(documents(spark, docs), spark.createDataFrame([(i, t, 1, "x") for i, t in items], ITEMS), 7)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(ranked_by_hand(docs, items, 7), key=str)


def test_search_of_nothing_or_in_nothing_is_empty(spark, odd, none):
    no_items = spark.createDataFrame([], ITEMS)
    assert lexical_search.best_documents(odd, no_items).count() == 0
    assert lexical_search.best_documents(none, spark.createDataFrame([(1, "fox", 1, "x")], ITEMS)).count() == 0
    fox = lexical_search.best_documents(odd, spark.createDataFrame([(1, "Fox", 1, "x")], ITEMS)).collect()
    assert [r.doc_id for r in fox] == [4, 4, 5, None]


# Repeated texts and the audit of filters


def failed_by_hand(docs):
    rows = []
    for doc_id, text in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        order = lambda i: (i is None, i or 0)
        tests = (
            len(words) < 200,
            100 * len(set(words)) < 50 * len(words),
            100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            bool(re.search(r"[#$%&*|]", text)),
            any((t or "") == text and order(i) < order(doc_id) for i, t in docs),
        )
        rows.append((doc_id, sum(bool(t) << bit for bit, t in enumerate(tests))))
    return rows


def made_up_documents(rng):
    """Texts that share long beginnings, some copied many times."""
    bases = ["same beginning " * 30 + str(i % 7) for i in range(20)] + ["", "é", "éa", "A" * 50, "漢" * 300, "w " * 300 + "#"]
    bases += [" ".join(rng.choice(("Word", "w")) + str(rng.randrange(400)) for _ in range(rng.choice((150, 250)))) for _ in range(30)]
    docs = [(i, rng.choice(bases)) for i in range(300)] + [(1000 - i, bases[0]) for i in range(200)]
    docs += [(None, bases[0]), (None, bases[0]), (5, bases[1]), (5, bases[1]), (-3, None)]
    rng.shuffle(docs)
    return docs


@pytest.mark.parametrize("trie_bytes", [100, 1 << 25])
def test_failed_filters_are_those_of_checking_each_document(spark, monkeypatch, trie_bytes):
    monkeypatch.setattr(text_tries, "TRIE_BYTES", trie_bytes)
    docs = made_up_documents(random.Random(2))
    found = filter_audit.failed_filters(documents(spark, docs).repartition(5))
    assert found.columns == ["doc_id", "kept", "digest", "spans", "node", "failed"]
    assert Counter((r.doc_id, r.failed) for r in found.collect()) == Counter(failed_by_hand(docs))


def test_audit_is_that_of_applying_the_filters_in_every_order(spark, odd, none):
    rng = random.Random(3)
    docs = made_up_documents(rng)
    rows = [(i, text, rng.choice(("en", "de", None))) for i, text in docs]
    labels = [(i, rng.choice((0, 1, None)), rng.choice((0, 1))) for i in range(0, 300, 2)]
    good, toxic = {i for i, q, _ in labels if q == 1}, {i for i, _, t in labels if t == 1}
    label_rows = spark.createDataFrame([*labels, labels[0]], "doc_id bigint, quality int, toxic int")
    want = {}
    parts = defaultdict(list)
    for (doc_id, _, lang), (_, failed) in zip(rows, failed_by_hand(docs), strict=True):
        parts[lang or ""].append((doc_id, failed))
    for part, members in parts.items():
        shares = Counter()
        for order in permutations("ABCDE"):
            left = members
            for step, name in enumerate(order, 1):
                bit = 1 << "ABCDE".index(name)
                gone, stay = [m for m in left if m[1] & bit], [m for m in left if not m[1] & bit]
                redundant = sum(bool(f & bit) for _, f in members) - len(gone)
                shares[name] += len(gone)
                want[part, "".join(order), step] = [len(stay), len(gone), redundant, sum(f == bit for _, f in members), sum(i in good for i, _ in gone), sum(i in toxic for i, _ in gone)]
                left = stay
        for (p, order, step), values in want.items():
            if p == part:
                values.append(shares[order[step - 1]])
    found = filter_audit.audit_filters(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"), label_rows).collect()
    assert {(r.part, r.filter_order, r.step): list(r[3:]) for r in found} == want
    assert len(found) == len(want)
    assert filter_audit.audit_filters(none, label_rows, part="kept").count() == 0
    assert {r.kept for r in filter_audit.audit_filters(odd, label_rows, part="kept").where("step = 5").collect()} == {0}


# Fingerprints


def test_entropy_levels_are_those_of_each_window():
    rng = np.random.default_rng(1)
    data = rng.integers(97, 97 + rng.integers(1, 20), 400).astype(np.uint8)
    size = fingerprints.WINDOW
    for place, level in enumerate(fingerprints.entropy_levels(data)):
        shares = [n / size for n in Counter(data[place : place + size].tolist()).values()]
        assert abs(level - 1000 * sum(-p * math.log2(p) for p in shares) / math.log2(size)) < 1.01


def test_fingerprints_do_not_depend_on_batches(monkeypatch):
    rng = random.Random(4)
    texts = ["".join(rng.choice("abcdefgh  éABC") for _ in range(rng.choice((0, 3, 40, 900, 9000)))).encode() for _ in range(60)]
    ranks = fingerprints.rarity_ranks(fingerprints.count_levels(texts))
    together = [fingerprints.spelled(chain) for chain in fingerprints.filters_of(texts, ranks)]
    monkeypatch.setattr(fingerprints, "PART", 500)
    assert (fingerprints.rarity_ranks(fingerprints.count_levels(texts)) == ranks).all()
    assert together == [fingerprints.spelled(fingerprints.filters_of([text], ranks)[0]) for text in texts]
    assert all((spelled == "") == (text == b"") for spelled, text in zip(together, texts, strict=True))


def test_likeness_tells_edited_texts_from_others(spark, odd, none):
    rng = random.Random(5)
    docs = [(i, " ".join(f"{rng.choice('abcdefghij')}{rng.randrange(5000)}" for _ in range(rng.choice((30, 300, 3000))))) for i in range(0, 300, 3)]
    docs += [(1, None), (2, ""), (4, "short"), (None, "without id é")]
    rng.shuffle(docs)
    rows = documents(spark, docs).repartition(3)
    ranks = fingerprints.learn_rarity(rows)
    found = {r.doc_id: r for r in fingerprints.compare_with_edits(rows, ranks).collect()}
    in_order = sorted(docs, key=lambda d: (d[0] is None, -(d[0] or 0)))
    assert len(found) == len(docs)
    for (doc_id, text), (_, after) in zip(in_order, in_order[1:] + in_order[:1], strict=True):
        text, row = text or "", found[doc_id]
        edited = text[: len(text) - len(text) // 2] + (after or "")[: len(text) // 2]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        a, b = fingerprints.read_fingerprint(row.fingerprint), fingerprints.read_fingerprint(row.edited_fingerprint)
        assert row.near_edited == fingerprints.likeness(a, b) == fingerprints.likeness(b, a)
        if len(text) > 60:
            assert row.near_edited > 0.2 > row.near_next
    alone = {r.doc_id: r.fingerprint for r in fingerprints.fingerprint_documents(rows, ranks).collect()}
    assert alone == {doc_id: r.fingerprint for doc_id, r in found.items()}
    assert fingerprints.compare_with_edits(none, fingerprints.learn_rarity(none)).count() == 0
    repeated = fingerprints.compare_with_edits(odd, ranks).collect()
    assert len(repeated) == odd.count()
    assert len({r.fingerprint for r in repeated if r.n_chars == len(PROSE)}) == 1
    assert [r.near_next for r in fingerprints.compare_with_edits(documents(spark, [(1, PROSE)]), ranks).collect()] == [1.0]
