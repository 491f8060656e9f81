"""Aligned tokens against a plain version that walks through both sides."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ticketlens.llm import alignment
from ticketlens.llm.alignment import PieceTokens, align_tokens, merged_runs
from ticketlens.llm.pair_index import ByteVocabulary

BYTES, PIECES = (os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


def plain(texts):
    library, model = Tokenizer.from_file(BYTES), SentencePieceProcessor(model_file=PIECES)
    library.encode_special_tokens = True
    bytes_a, bytes_b = ByteVocabulary(BYTES).tokens, PieceTokens(PIECES).tokens
    documents, having = [], Counter()
    for text in texts:
        a, b = (library.encode(" " + text, add_special_tokens=False).ids, model.encode(text)) if text else ([], [])
        if b"".join(bytes_b[i] for i in b) != (" " + text if text else "").encode():
            a = b = []
        groups, i, j = [], 0, 0
        while i < len(a):
            left, right = [a[i]], [b[j]]
            while (gap := sum(len(bytes_a[t]) for t in left) - sum(len(bytes_b[t]) for t in right)) != 0:
                if gap < 0:
                    left.append(a[i + len(left)])
                else:
                    right.append(b[j + len(right)])
            groups.append((left, right))
            i, j = i + len(left), j + len(right)
        links = [(p, q) for left, right in groups for p in left for q in right]
        having.update(set(links))
        written = ";".join(",".join(map(str, left)) + "|" + ",".join(map(str, right)) for left, right in groups)
        documents.append((len(a), len(b), len(groups), links, hashlib.sha256(written.encode()).hexdigest() if a else ""))
    most = defaultdict(int)
    for (p, _), n in having.items():
        most[p] = max(most[p], n)
    return [(*d[:3], len(d[3]), sum(having[k] == most[k[0]] for k in d[3]), sum(having[k] for k in d[3]), d[4]) for d in documents]


@pytest.mark.parametrize("fan_in, run_bytes", [(64, 4_000_000), (2, 300)])
def test_alignment_matches_a_plain_version(spark, monkeypatch, fan_in, run_bytes):
    monkeypatch.setattr(alignment, "FAN_IN", fan_in)
    monkeypatch.setattr(alignment, "RUN_BYTES", run_bytes)
    rnd = random.Random(5)
    words = ["the", "antidisestablishment", "naïve", "x▁y", "日本語", "\t", "  ", "1234567", "</s>", "<|endoftext|>", "Straße", "aaaaaaaaaaa", "\x00"]
    texts = [None, "", " ", "▁", *(" ".join(rnd.choices(words, k=rnd.randint(1, 30))) for _ in range(60)), "the same", "the same"]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, place string")
    rows = align_tokens(docs, BYTES, PIECES).collect()
    assert {r["doc_id"]: tuple(r)[1:] for r in rows} == dict(enumerate(plain([t or "" for t in texts]))) and len(rows) == len(texts)


def test_alignment_of_an_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert align_tokens(docs, BYTES, PIECES).count() == 0


def test_runs_merge_one_first_id_after_the_other():
    runs = [([1 << 32 | 5, 1 << 32 | 7, 4 << 32], [1, 2, 3]), ([1 << 32 | 7, 3 << 32 | 1], [10, 20]), ([], [])]
    merged = merged_runs([(np.array(p, dtype=np.int64), np.array(c, dtype=np.int64)) for p, c in runs])
    assert [(p.tolist(), c.tolist()) for p, c in merged] == [([1 << 32 | 5, 1 << 32 | 7], [1, 12]), ([3 << 32 | 1], [20]), ([4 << 32], [3])]
