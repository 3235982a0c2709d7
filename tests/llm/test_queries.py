"""The corpus jobs over a folder of tables, each against a plain-Python version of what it returns."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from tarmac.llm import byte_bpe, packing, queries
from tests.llm.test_operators import jump, linked_groups, plain_counts

#: Made up: credentials, addresses and numbers in several forms, some of them not valid.
SNIPPETS = [
    'API_KEY: "abcdEFGH123"', "apikey=short", "Secret := x1234567", "passwd='a+b/c=d.e_f-g'", "AKIA" + "Q7" * 9, "AKIASHORT", "0123456789abcdef" * 2, "deadbeef" * 5,
    "ann.lee+x@mail.example.org", "a@b", "10.0.0.255", "1.2.3.4.5.6.7.8", "300.1.1.1", "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (017) 555-7713", "+12", "1234567890123456789012",
]


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: words of a small language with credentials and personal data among them, copies, and odd ones."""
    rng = random.Random(11)
    found = [None, "", " \n", "é", "one two three", "One  TWO\tthree", "word " * 9000, "漢字" * 50 + "\n" + "a\na\na\n"]
    for _ in range(150):
        words = [rng.choice(SNIPPETS) if rng.random() < 0.05 else f"{rng.choice('abCÉ')}{rng.randrange(300)}" for _ in range(rng.choice((5, 30, 120)))]
        found.append(" ".join(w + rng.choice(("", "", "\n", ",")) for w in words))
        if rng.random() < 0.3:
            found.append(found[-1].replace(" ", "  ") + rng.choice(("", " more", " #|#")))
    return found


@pytest.fixture(scope="module")
def folder(spark, scratch, texts):
    path = os.path.join(scratch, "corpus")
    ids = list(range(3, 3 + 7 * len(texts), 7))
    random.Random(1).shuffle(ids)
    rows = list(zip(ids, texts, strict=True))
    spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, int(len(text or "") > 300), 0) for i, text in rows], "doc_id bigint, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


@pytest.fixture(scope="module")
def docs(spark, folder):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}


def sha(text):
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()


def test_exact_copies(spark, folder, docs):
    evened = {i: re.sub(r"[\x20\x09-\x0D]+", " ", text) for i, text in docs.items()}
    groups = {text: sorted(i for i, other in evened.items() if other == text) for text in set(evened.values())}
    want = {(i, groups[text][0], len(groups[text]), groups[text][0] == i, sha(text)) for i, text in evened.items()}
    found = queries.exact_copies(spark, folder).select("doc_id", "keep_id", "group_size", "kept", "text_sha256").collect()
    assert len(found) == len(docs) and set(map(tuple, found)) == want


def test_near_copies(spark, folder, docs):
    ids = sorted(docs)
    sizes, roots = linked_groups([docs[i] for i in ids], 4, 80)
    want = {(i, size, ids[root], ids[root] == i) for i, size, root in zip(ids, sizes, roots, strict=True)}
    assert set(map(tuple, queries.near_copies(spark, folder).collect())) == want


def check_spans(rows, docs, kinds, find, by_kind):
    """Counts, digest and spans of ``rows`` against the (kind, start, end) that ``find`` gives for each text."""
    assert len(rows) == len(docs)
    for row in rows:
        found = find(docs[row.doc_id])
        found = sorted(found, key=lambda s: (kinds.index(s[0]), s[1]) if by_kind else (s[1], kinds.index(s[0])))
        listed = [":".join(map(str, span)) for span in found]
        assert [row[f"n_{kind}"] for kind in kinds] == [sum(s[0] == kind for s in found) for kind in kinds]
        assert row.base_sha256 == sha(",".join(listed))
        assert [s for s in row.spans.split(",") if s.split(":")[0] in kinds] == listed


def test_secrets(spark, folder, docs):
    assign = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A)

    def find(text):
        yield from (("assign", *m.span()) for m in assign.finditer(text) if len(m[2]) >= 8)
        yield from (("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16)
        yield from (("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32)

    check_spans(queries.secrets(spark, folder).collect(), docs, ["assign", "access", "hex"], find, by_kind=False)


def test_personal_spans(spark, folder, docs):
    def luhn(number):
        return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(number))) % 10 == 0

    def find(text):
        digits = lambda m: re.sub("[^0-9]", "", m[0])
        yield from (("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text))
        yield from (("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) <= 255 for p in m[0].split(".")))
        yield from (("card", *m.span()) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if 16 <= len(digits(m)) <= 19 and luhn(digits(m)))
        yield from (("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 8 <= len(digits(m)) <= 15)

    check_spans(queries.personal_spans(spark, folder).collect(), docs, ["email", "ip", "card", "phone"], find, by_kind=True)


def test_packed_pieces(spark, folder, docs):
    tokenizer = Tokenizer.from_file(packing.default_tokenizer())
    tokenizer.encode_special_tokens = True
    tokens = {i: [*tokenizer.encode(text, add_special_tokens=False).ids, 2] for i, text in docs.items()}
    rows = queries.packed_pieces(spark, folder).orderBy("doc_id", "start").collect()
    ends = Counter()
    for r in rows:
        ids = tokens[r.doc_id]
        assert (r.start, r.doc_tokens, r.offset) == (ends[r.doc_id], len(ids), 0)
        assert r.ids_crc32 == zlib.crc32(np.array(ids[r.start : r.start + r.length], "<u4").tobytes())
        ends[r.doc_id] += r.length
    assert ends == {i: len(ids) for i, ids in tokens.items()}


def test_shards(spark, folder, docs):
    rows = queries.shards(spark, folder).collect()
    want = {(i, len(text.encode()) + 1, zlib.crc32(text.encode()), "key", jump(i, 8), jump(i, 9)) for i, text in docs.items()}
    assert {(r.doc_id, r.size, r.text_crc32, r.law, r.shard, r.grown_shard) for r in rows} == want
    for shard in range(8):
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))


def test_byte_tokens(spark, folder, docs):
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    plain = tiktoken.Encoding("test", pat_str=pattern, mergeable_ranks=byte_bpe.vocabulary(byte_bpe.default_ranks()).ranks, special_tokens={})
    ids = {i: plain.encode_ordinary(text) for i, text in docs.items()}
    want = {(i, len(ids[i]), sha(np.array(ids[i], "<u4").tobytes()), sha(text)) for i, text in docs.items()}
    assert set(map(tuple, queries.byte_tokens(spark, folder).collect())) == want


def test_quality_verdicts(spark, folder, docs):
    rows = queries.quality_verdicts(spark, folder).collect()
    assert len(rows) == len(docs)
    for r in rows:
        n_words, word_chars, n_symbols, n_dup_lines, n_repeat = want = plain_counts(docs[r.doc_id])
        assert [r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words] == want
        assert r.base_failed == (n_words < 10 or 100 * n_repeat > 20 * n_words)
        assert not (r.base_failed and r.kept)


def test_formatted_chats(spark):
    rng = random.Random(12)
    marks = ["<|end|>", "<|turn|>", "[/INST]", "\\", "</s>", "é", "ok ", ""]
    chats = {c: [(rng.choice(("user", "assistant", "system")), rng.choice((None, "".join(rng.choice(marks) for _ in range(6))))) for _ in range(rng.randrange(1, 6))] for c in range(40)}
    turns = [(c, i, role, text) for c, said in chats.items() for i, (role, text) in enumerate(said)]
    rng.shuffle(turns)
    rows = queries.formatted_chats(spark.createDataFrame(turns, "conv_id bigint, turn int, role string, text string")).collect()
    assert len(rows) == len(chats)
    for r in rows:
        said = [(role, text or "") for role, text in chats[r.conv_id]]
        learned = "".join(text for role, text in said if role == "assistant")
        assert (r.n_turns, r.turns_sha256) == (len(said), sha("".join(f"{role}\n{text}\n" for role, text in said)))
        assert (r.loss_chars, r.loss_sha256) == (len(learned), sha(learned))
