import math
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from ticketlens.llm import packing, token_shards
from ticketlens.llm.packing import pack
from ticketlens.llm.token_shards import WaveletMatrix, read_token_shards, write_token_shards

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
SCHEMA = "doc_id long, text string, n int, ids string"


def rows(seed=1):
    """Texts made up for the test, with odd ones among them."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("aeinrst", k=rng.randrange(1, 9))) for _ in range(300)] + ["École,", "<|endoftext|>", "ΑΣ", "don't", "é", "12,5", "İ.", "İ", "ǰ,"]
    texts = [" ".join(rng.choices(words, k=rng.choice([1, 20, 300]))) for _ in range(120)]
    texts += [None, "", " \n\t ", "long " * 20000, "x" * 5000, texts[0], texts[0]]
    return [(3 * i - 7, t, 1, "x") for i, t in enumerate(texts)]


def expected_ids(text):
    return [*Tokenizer.from_file(TOKENIZER).encode(text or "", add_special_tokens=False).ids, 2]


def test_wavelet_matrix_answers_like_the_plain_list():
    ids = np.random.default_rng(5).integers(0, 700, size=3000).astype(np.uint16) // 3
    matrix = WaveletMatrix.of(ids)
    assert (matrix.all() == ids).all()
    for place in (0, 1, 511, 512, 513, 2999):
        token = int(ids[place])
        assert matrix.at(place) == token
        assert matrix.count(token, 100, place + 1) == (ids[100:place + 1] == token).sum()
        assert [matrix.occurrence(token, n) for n in range(matrix.count(token))] == np.flatnonzero(ids == token).tolist()
    assert matrix.count(100_000) == 0
    with pytest.raises(IndexError):
        matrix.occurrence(int(ids[0]), 3000)


def test_shard_files_hold_every_document_in_order(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_shards, "SHARD_TOKENS", 2000)
    data = rows()
    shuffled = random.Random(2).sample(data, len(data))
    write_token_shards(spark.createDataFrame(shuffled, SCHEMA).repartition(4), str(tmp_path / "shards"), TOKENIZER, 2)
    got, start = read_token_shards(spark, str(tmp_path / "shards")).orderBy("doc_id").collect(), 0
    assert len(got) == len(data)
    for row, (doc_id, text, *_) in zip(got, data, strict=True):
        want = expected_ids(text)
        assert (row["doc_id"], row["start"], row["n_tokens"]) == (doc_id, start, len(want))
        assert np.frombuffer(row["ids"], dtype="<u4").tolist() == want
        start += len(want)


def test_packing_keeps_every_id_and_fills_sequences(spark, monkeypatch):
    monkeypatch.setattr(packing, "SHARD_TOKENS", 30_000)
    data = [*rows(3), (None, "no id", 1, "x")]
    pieces = pack(spark.createDataFrame(data, SCHEMA).repartition(4), TOKENIZER, 2, window=512).toPandas()
    for doc_id, text, *_ in data:
        own = pieces[pieces["doc_id"].isna() if doc_id is None else pieces["doc_id"] == doc_id].sort_values("start")
        ids = np.frombuffer(b"".join(own["ids"]), dtype="<u4").tolist()
        assert ids == expected_ids(text) and set(own["doc_tokens"]) == {len(ids)}
        assert own["start"].tolist() == [0, *own["length"].cumsum()[:-1]]
    sizes = []
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert sequence["offset"].tolist() == [0, *sequence["length"].cumsum()[:-1]]
        sizes.append(sequence["length"].sum())
    assert max(sizes) == 512 and sum(s < 512 for s in sizes) <= len(sizes) // 10


def test_sequences_fill_with_the_best_unused_neighbours():
    rng = random.Random(4)
    docs = [[rng.randrange(40) for _ in range(rng.randint(1, 60))] for _ in range(50)]
    have = [sum(term in d for d in docs) for term in range(40)]
    idf, mean = [math.log(1 + (50 - n + 0.5) / (n + 0.5)) for n in have], sum(map(len, docs)) / 50

    def score(seed, doc):
        often = {term: docs[doc].count(term) for term in set(docs[seed])}
        return sum(idf[t] * n * 2.2 / (n + 1.2 * (0.25 + 0.75 * len(docs[doc]) / mean)) for t, n in often.items())

    index = packing.Bm25Index([np.array(d) for d in docs], np.array(idf), mean)
    unused, seeds = set(range(50)), {}
    for doc, start, _, sequence, _ in packing.filled(index, [len(d) for d in docs], 200):
        if sequence in seeds and start == 0:
            assert score(seeds[sequence], doc) >= max(score(seeds[sequence], d) for d in unused) - 1e-9
        seeds.setdefault(sequence, doc)
        unused.discard(doc)
    assert not unused and len(seeds) == -(-sum(map(len, docs)) // 200)


def test_similar_documents_share_a_sequence(spark):
    """Two subjects, made up for the test, in turn: sequences should not mix them."""
    data = [(i, " ".join(f"{'river' if i % 2 else 'engine'}{(i + j) % 7} water" for j in range(30)), 1, "x") for i in range(40)]
    pieces = pack(spark.createDataFrame(data, SCHEMA), TOKENIZER, 2, window=512).toPandas()
    mixed = pieces.groupby("sequence_id")["doc_id"].agg(lambda ids: len({i % 2 for i in ids}) > 1)
    assert mixed.mean() <= 0.25


def test_copies_meet_though_all_documents_share_their_common_words(spark, monkeypatch):
    """40 texts made up for the test, 5 copies of each, dealt over many shards."""
    monkeypatch.setattr(packing, "SHARD_TOKENS", 10_000)
    rng = random.Random(4)
    common, rare = [["".join(rng.choices("aeinrst", k=n)) for _ in range(200)] for n in (3, 7)]
    texts = [" ".join([*common, *rng.sample(rare, 40)]) for _ in range(40)]
    data = [(i, texts[i % 40], 1, "x") for i in range(200)]
    pieces = pack(spark.createDataFrame(data, SCHEMA), TOKENIZER, 2, window=512).toPandas()
    shard = pieces.groupby("doc_id")["sequence_id"].first() // (1 << 32)
    assert shard.nunique() >= 5
    assert np.mean([shard[i] == shard[(i + 40) % 200] for i in range(200)]) >= 0.8


def test_empty_tables(spark, tmp_path):
    empty = spark.createDataFrame([], SCHEMA)
    write_token_shards(empty, str(tmp_path / "none"), TOKENIZER, 2)
    assert read_token_shards(spark, str(tmp_path / "none")).collect() == []
    assert pack(empty, TOKENIZER, 2).collect() == []
