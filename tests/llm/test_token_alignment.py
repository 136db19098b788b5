"""Aligned tokens against byte ranges compared pair by pair. All texts are made up."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

from orderlake.llm.token_alignment import (
    BYTE_TOKENIZER,
    PIECE_TOKENIZER,
    Aligner,
    ByteVocabulary,
    Rows,
    aligned_documents,
    product,
    token_groups,
    transposed,
)

DOCS = "doc_id long, text string, a string, chunk string"


def tokenizer_file(name: str, mode: str = "r"):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), mode) as file:
        return file.read()


def odd_text(rng: random.Random) -> str:
    parts = ["the ", "thing", "'s", "  ", "\n", "\t", "\r\n", "été", "\U0001f600", "12345", "....", "<|endoftext|>", "<s>", "a" * 30,
             "▁", "\x00", "\xa0", "　", "漢字", "é", "<0x0A>", " ", "\x85", "\x1c", "Straße"]
    return "".join(rng.choice(parts) if rng.random() < .8 else chr(rng.randint(1, 0xD7FF)) for _ in range(rng.randint(0, 25)))


def test_sparse_products():
    rng = np.random.default_rng(3)
    for _ in range(50):
        x, y = rng.random((6, 8)) < .3, rng.random((5, 8)) < .3
        rows = [Rows(np.append(0, np.cumsum(m.sum(1))), np.nonzero(m)[1]) for m in (x, y)]
        found = product(rows[0], transposed(rows[1], 8))
        expected = x.astype(int) @ y.T.astype(int) > 0
        assert found.first.tolist() == np.append(0, np.cumsum(expected.sum(1))).tolist()
        assert found.columns.tolist() == np.nonzero(expected)[1].tolist()


def test_ids_equal_the_tokenizers():
    content = tokenizer_file(BYTE_TOKENIZER)
    tokenizer = Tokenizer.from_str(content)
    tokenizer.encode_special_tokens = True
    rng = random.Random(11)
    texts = [odd_text(rng) for _ in range(3000)]
    found = [ids.tolist() for ids in ByteVocabulary(content).encode(texts)]
    assert found == [e.ids for e in tokenizer.encode_batch([" " + t for t in texts], add_special_tokens=False)]


def test_documents(spark):
    rng = random.Random(12)
    texts = [odd_text(rng) for _ in range(150)] + [None, "", " ", "the thing " * 3000, "the thing"]
    rows = [(None if n % 40 == 7 else n // 2, t, "x", "y") for n, t in enumerate(texts)]
    aligner = Aligner(tokenizer_file(BYTE_TOKENIZER), tokenizer_file(PIECE_TOKENIZER, "rb"))
    linked, documents = [], Counter()
    for _, text, *_ in rows:
        whole = (" " + text).encode() if text else b""
        sides = []
        for side in (aligner.a, aligner.b):
            ids = side.encode([text])[0].tolist() if text else []
            tokens = [side.joined(np.array([i])).tobytes() for i in ids]
            ends = np.cumsum([len(t) for t in tokens]).tolist()
            sides.append((ids, ends, b"".join(tokens)))
        if any(s[2] != whole for s in sides):
            sides = [([], [], b"")] * 2
        (a, a_ends, _), (b, b_ends, _) = sides
        links, j = [], 0
        for i, end in enumerate(a_ends):
            begin = a_ends[i - 1] if i else 0
            while b_ends[j] <= begin:
                j += 1
            k = j
            while k < len(b) and (b_ends[k - 1] if k else 0) < end:
                links.append((a[i], b[k]))
                k += 1
        cuts = sorted(set(a_ends) & set(b_ends))
        groups = [[[i for i, e in zip(ids, ends, strict=True) if low < e <= high] for ids, ends, _ in sides]
                  for low, high in zip([0, *cuts], cuts)] if len(a) < 1000 else None
        linked.append((a, b, links, groups, len(cuts)))
        documents.update(set(links))
    highest = defaultdict(int)
    for (a, _), count in documents.items():
        highest[a] = max(highest[a], count)
    expected, texts_of_groups = Counter(), Counter()
    for (doc_id, *_), (a, b, links, groups, n) in zip(rows, linked, strict=True):
        text = None if groups is None else ";".join(
            f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups)
        shared = None if groups is None else sum(len(x) * len(y) for x, y in groups)
        digest = None if text is None else hashlib.sha256(text.encode()).hexdigest() if text else ""
        texts_of_groups[doc_id, text] += 1
        expected[doc_id, len(a), len(b), n, len(links), shared, sum(documents[p] == highest[p[0]] for p in links),
                 sum(documents[p] for p in links), digest] += 1
    docs = spark.createDataFrame(rows, DOCS)
    brief = lambda r: tuple(None if r.n_a > 1000 and k in (5, 8) else v for k, v in enumerate(r))
    assert Counter(map(brief, aligned_documents(docs, chunk_bytes=700).collect())) == expected
    assert Counter((r.doc_id, None if len(r.groups) > 20_000 else r.groups) for r in token_groups(docs).collect()) == texts_of_groups
    assert aligned_documents(docs.limit(0)).count() == 0
