import os
import random

import tiktoken

from ticketlens.llm.byte_pairs import BytePairEncoder, decode_ids, encode_texts, merged_long, read_ranks

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def ranks():
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def texts():
    """Texts made up for the test: random letters of several alphabets, long runs and odd ones."""
    rng = random.Random(4)
    out = [None, "", " ", "\n\n  \t", "don't we'LL", "<|endoftext|>", "a" * 5000, "".join(rng.choices("abcdeé中", k=4000)), "🙂👍🏽" * 30, "\x00\x1c"]
    for letters in ("etaoin shrdlu", "aàéè, .üß", "0123456789 .,-", "中文字 の", " \n!#", "ABCabc' "):
        out += ["".join(rng.choices(letters, k=rng.randrange(1, 600))) for _ in range(40)]
    return out


def test_ids_equal_the_library_and_decode_to_the_text(spark):
    own, data = ranks(), list(enumerate(texts()))
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=own, special_tokens={})
    docs = spark.createDataFrame([(i, t, "x") for i, t in data], "doc_id long, text string, ids string")
    got = {r["doc_id"]: r for r in decode_ids(encode_texts(docs, own, PATTERN), own).collect()}
    for i, text in data:
        assert got[i]["ids"] == library.encode_ordinary(text or ""), text
        assert bytes(got[i]["decoded"]).decode() == (text or "")


def test_rows_and_heap_agree():
    own = ranks()
    encoder = BytePairEncoder(own, r"(?s).+")
    for text in texts()[10:]:
        piece = text[:60]
        if piece.encode() not in own:
            assert encoder.ids([piece])[0].tolist() == merged_long(piece.encode(), own)


def test_null_ids_decode_to_null(spark):
    rows = spark.createDataFrame([(1, [64, 65]), (2, None), (3, [])], "i int, ids array<int>").coalesce(1)
    assert [r["decoded"] for r in decode_ids(rows, ranks()).orderBy("i").collect()] == [b"ab", None, b""]


def test_empty_table(spark):
    assert encode_texts(spark.createDataFrame([], "doc_id long, text string"), ranks(), PATTERN).collect() == []
