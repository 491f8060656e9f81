"""Encoding by an index of pairs gives what the tokenizers library gives, and decodes to the same text."""

import os
import random

import pytest
from tokenizers import Tokenizer

from ticketlens.llm.pair_index import ByteVocabulary, PairIndexEncoder, decode_documents, encode_documents, small_batches

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
SCHEMA = "doc_id long, text string, ids string, decoded string"


def odd_texts():
    """Texts made up for these tests: random characters, long runs and added tokens within words."""
    rnd = random.Random(7)
    points = lambda: rnd.choice([rnd.randint(0, 300), rnd.randint(0, 0xD7FF), rnd.randint(0xE000, 0x1FFFF)])
    return ["", " ", "a" * 3000, "ab" * 2000, "x.<|endoftext|><|endoftext|> y", "\0<|endoftext|>", "\x1c a\x85b  c\n\n", "漢字" * 90, "İ. it's 'S",
            *("".join(chr(points()) for _ in range(40)) for _ in range(300))]


def test_ids_equal_those_of_the_library():
    texts, library = odd_texts(), Tokenizer.from_file(FILE)
    encoder = PairIndexEncoder(ByteVocabulary(FILE))
    for _ in range(2):  # the second time, most words are known
        assert [i.tolist() for i in encoder.ids(texts)] == [library.encode(t, add_special_tokens=False).ids for t in texts]
    library.encode_special_tokens = True
    plain = PairIndexEncoder(ByteVocabulary(FILE), added=False)
    assert [i.tolist() for i in plain.ids(texts)] == [library.encode(t, add_special_tokens=False).ids for t in texts]


def test_documents_decode_to_their_texts(spark):
    texts = [None, *odd_texts(), "again", "again"]
    docs = spark.createDataFrame([(None if i == 3 else i, t, "clash", "clash") for i, t in enumerate(texts)], SCHEMA)
    encoded = encode_documents(docs, FILE)
    assert encoded.columns == ["doc_id", "ids"]
    rows = decode_documents(encoded, FILE).collect()
    assert sorted(bytes(r["decoded"]) for r in rows) == sorted((t or "").encode() for t in texts)
    assert encode_documents(docs.where("false"), FILE).count() == 0


def test_a_tokenizer_of_another_kind_is_refused():
    with pytest.raises(ValueError):
        ByteVocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_batches_are_cut_by_size():
    import pyarrow as pa
    batch = pa.RecordBatch.from_pydict({"text": ["aaa", None, "b" * 50, "c", "", "dd"]})
    assert [len(part) for part in small_batches(batch, 5)] == [2, 1, 3]
