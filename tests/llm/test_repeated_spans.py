import random

from ticketlens.llm.repeated_spans import remove_repeated_spans

SCHEMA = "doc_id long, text string, removed_sentences string, repeated int"


def sentence(rng):
    return " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(12)).capitalize() + rng.choice(".!?")


def cleaned(spark, rows):
    return {r["doc_id"]: r for r in remove_repeated_spans(spark.createDataFrame([(i, t, "x", 1) for i, t in rows], SCHEMA)).collect()}


def test_only_the_first_document_keeps_a_shared_passage(spark):
    rng = random.Random(2)
    own = [[sentence(rng) for _ in range(6)] for _ in range(9)]
    passage = [sentence(rng) for _ in range(4)]
    rows = [(i, " ".join([*s[:3], *(p.upper() if i % 2 else p for p in passage), *s[3:]])) for i, s in enumerate(own)]
    got = cleaned(spark, rows)
    assert got[0]["text"] == rows[0][1] and got[0]["removed_sentences"] == 0
    for i in range(1, 9):
        assert got[i]["text"] == " ".join(own[i]) and got[i]["removed_sentences"] == 4


def test_repeats_inside_a_text_and_short_ones(spark):
    rng = random.Random(5)
    a, b, c = (sentence(rng) for _ in range(3))
    got = cleaned(spark, [(1, " ".join([a, b, c, a, b])), (2, f"{c} Short one. Short one."), (3, "Short one. Short one. x")])
    assert got[1]["text"] == " ".join([a, b, c])
    assert got[2]["text"] == f"{c} Short one. Short one." and got[3]["text"] == "Short one. Short one. x"


def test_passages_without_sentence_marks(spark):
    """Texts made up for the test: whole copies, and a passage of 50 words amid others, none with a mark or line break."""
    rng = random.Random(7)
    own = [" ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(n)) for n in (300, 50, 40, 45, 60, 70)]
    passage, chant = own[1], "la " * 400
    rows = [(1, own[0]), (2, own[0].upper()), (3, f"{own[2]} {passage} {own[3]}"), (4, f"{own[4]} {passage} {own[5]}"), (5, chant), (6, chant)]
    got = cleaned(spark, rows)
    assert [got[i]["text"] for i in (1, 3, 5)] == [own[0], rows[2][1], chant]
    assert got[2]["text"] == got[6]["text"] == ""
    left = got[4]["text"]
    assert left.startswith(own[4]) and left.endswith(own[5]) and len(left.split()) <= 60 + 70 + 30


def test_odd_rows(spark):
    long = "word " * 50_000
    got = cleaned(spark, [(1, None), (2, ""), (3, " \n "), (4, long), (5, "é" * 9), (6, "a b\n" * 60), (7, "a b\n" * 60)])
    assert [got[i]["text"] for i in (1, 2, 3, 4, 5)] == [None, "", " \n ", long, "é" * 9]
    assert len(got[6]["text"]) < 60 and got[7]["text"] == ""
    assert remove_repeated_spans(spark.createDataFrame([], SCHEMA)).collect() == []
    twice = spark.createDataFrame([(None, "x"), (None, "x")], "doc_id long, text string")
    assert [r["text"] for r in remove_repeated_spans(twice).collect()] == ["x", "x"]


def without_repeats(texts, sentences=2, least_words=20):
    """The same by loops, for texts given as lists of short sentences."""
    seen, out = set(), []
    for text in texts:
        gone = set()
        for start in range(len(text)):
            end = start + sentences
            while end <= len(text) and len(" ".join(text[start:end]).split()) < least_words:
                end += 1
            if end <= len(text):
                run = tuple(text[start:end])
                gone.update(range(start, end) if run in seen else [])
                seen.add(run)
        out.append(" ".join(s for i, s in enumerate(text) if i not in gone))
    return out


def test_matches_a_plain_version(spark):
    rng = random.Random(11)
    pool = [" ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(rng.randint(1, 11))) + rng.choice(".!?,;") for _ in range(12)]
    passages = [pool[i:i + n] for i in range(12) for n in range(1, 6)]
    texts = [[s for passage in rng.choices(passages, k=rng.randint(0, 5)) for s in passage] for _ in range(60)]
    got = cleaned(spark, list(enumerate(map(" ".join, texts))))
    assert [got[i]["text"] for i in range(60)] == without_repeats(texts)
