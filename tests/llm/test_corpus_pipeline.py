import random

import pytest

from corpus_pipeline import STAGES, cut_repeated_spans, drop_near_copies, drop_toxic, mask_secrets, pack_sequences, run

#: Columns of documents, and others whose names the stages might use themselves.
SCHEMA = "doc_id long, text string, n_chars int, key int, score string, secrets string, repeated int, component_id string"


def article(seed, sentences=8):
    rng = random.Random(seed)
    return [" ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(10)).capitalize() + "." for _ in range(sentences)]


def documents(spark, rows):
    return spark.createDataFrame([(i, t, None if t is None else len(t), 1, "a", None, 2, "b") for i, t in rows], SCHEMA)


def texts(docs):
    assert all(r["n_chars"] == (None if r["text"] is None else len(r["text"])) for r in docs.collect())
    return sorted(((r["doc_id"], r["text"]) for r in docs.collect()), key=str)


@pytest.fixture
def folder(spark, tmp_path):
    """Labels for texts made up for the test: every fourth is toxic, so texts that tell nothing score a quarter."""
    spark.createDataFrame([(i, int(i % 4 == 1)) for i in range(40)], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    return str(tmp_path)


ODD = [(None, None), (None, "no id"), (50, None), (51, ""), (52, " \n"), (53, "twice"), (53, "twice"), (54, "word " * 20_000)]


def test_one_of_each_class_of_near_copies_stays(spark):
    text = " ".join(article(1, 40))
    rows = [(1, text), (2, text + " More."), (3, " ".join(article(2))), (None, text), *ODD]
    got = drop_near_copies(spark, documents(spark, rows), "")
    assert got.columns == documents(spark, []).columns
    assert texts(got) == sorted((r for r in rows if r[0] != 2), key=str)


def test_shared_passages_are_cut(spark):
    one, two = article(3), article(4)
    rows = [(1, " ".join(one)), (2, " ".join([*two[:4], *one[2:6], *two[4:]])), *ODD[:-1]]
    got = cut_repeated_spans(spark, documents(spark, rows), "")
    assert got.columns == documents(spark, []).columns
    assert texts(got) == sorted([rows[0], (2, " ".join(two)), *ODD[:-1]], key=str)


def test_secrets_are_masked(spark):
    """The password is made up for the test."""
    got = mask_secrets(spark, documents(spark, [(1, "my password: madeup-12345 is secret"), *ODD]), "")
    assert got.columns == documents(spark, []).columns
    (masked,) = (t for i, t in texts(got) if i == 1)
    assert "madeup" not in masked and masked.endswith(" is secret")
    assert [r for r in texts(got) if r[0] != 1] == sorted(ODD, key=str)


@pytest.mark.parametrize("name, stage", STAGES, ids=[name for name, _ in STAGES])
def test_stages_take_an_empty_table(spark, folder, name, stage):
    assert stage(spark, documents(spark, []), folder).collect() == []


def test_all_stages_together(spark, folder):
    """Texts made up for the test; "grumble" stands for toxic words."""
    rows = [(i, f"{'grumble' if i % 4 == 1 else 'meadow'} subject{i}") for i in range(40)]
    text = " ".join(article(5, 40))
    documents(spark, [*rows, *ODD, (60, text), (61, text)]).write.parquet(f"{folder}/documents.parquet")
    pieces = run(spark, folder).collect()
    assert {r["doc_id"] for r in pieces} == {*(i for i in range(40) if i % 4 != 1), None, 50, 51, 52, 53, 54, 60}
    firsts = [r for r in pieces if r["start"] == 0]
    assert len(firsts) == 30 + len(ODD) + 1
    assert sum(r["length"] for r in pieces) == sum(r["doc_tokens"] for r in firsts)


def test_documents_without_text_are_packed_too(spark):
    docs = spark.createDataFrame([(1, "some words"), (2, None), (3, ""), (4, "  ")], "doc_id long, text string")
    pieces = {r["doc_id"]: r["doc_tokens"] for r in pack_sequences(spark, docs, "").collect()}
    assert set(pieces) == {1, 2, 3, 4} and pieces[2] == pieces[3] == 1


def test_toxic_documents_without_doc_id_are_dropped(spark, tmp_path):
    """Texts made up for the test; "grumble" stands for toxic words."""
    bad = [i % 2 for i in range(40)]
    rows = [(i, f"{'grumble' if b else 'meadow'} subject{i}") for i, b in enumerate(bad)]
    spark.createDataFrame(list(enumerate(bad)), "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    docs = spark.createDataFrame([*rows, (None, "grumble again"), (None, "meadow again")], "doc_id long, text string")
    left = {tuple(r) for r in drop_toxic(spark, docs, str(tmp_path)).collect()}
    assert left == {r for r in rows if r[0] % 2 == 0} | {(None, "meadow again")}
