import string
import random
import re

from ticketlens.llm.secrets import find_secrets, redact_secrets

ASSIGN = re.compile(r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)


def known_formats(text):
    """The spans of known formats by plain regular expressions."""
    spans = [(m.start(), 0, m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    spans += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    spans += [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return [(kind, start, end) for start, _, end, kind in sorted(spans)]


def made_up_texts():
    """Texts with credentials, all made up for the test."""
    rng = random.Random(6)
    string = lambda letters, n: "".join(rng.choices(letters, k=n))
    hexes, base = "0123456789abcdef", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
    out = [None, "", "é🙂 Password = '" + string(base, 20) + "' und", "secret: token : abcdefghij", "token=short", "TOKEN=token=abcdefgh",
           string(hexes, 32), string(hexes, 31), "AKIA" + string("ABCDEF23", 12), "AKIA123", "x AKIAAKIA" + string("XYZ2", 16),
           " ".join("api_key=" + string(hexes, 40) for _ in range(300)), "pass" * 20000]
    return out + [f"{string('abc é', 30)} apikey: {string(hexes, rng.randrange(1, 40))} {string(hexes, rng.randrange(20, 50))}" for _ in range(50)]


def test_known_formats_match_plain_expressions_and_are_redacted(spark):
    texts = dict(enumerate(made_up_texts()))
    docs = spark.createDataFrame([(i, t, 5) for i, t in texts.items()], "doc_id int, text string, secrets int")
    for row in find_secrets(docs).collect():
        assert [tuple(s) for s in row["secrets"] if s["kind"] != "random"] == known_formats(texts[row["doc_id"]] or "")
    for row in redact_secrets(docs).collect():
        before = texts[row["doc_id"]]
        assert row["secrets"] == 5 and (row["text"] is None) == (before is None)
        assert not known_formats(row["text"] or "")
        if before is not None and not known_formats(before) and "[SECRET]" not in row["text"]:
            assert row["text"] == before


def test_random_strings_are_told_from_ordinary_ones(spark):
    rng = random.Random(9)
    base = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
    secret = ["".join(rng.choices(base[:62], k=rng.randrange(24, 60))) for _ in range(200)]
    words = "the report river engine station morning department history number letter people between".split()
    plain = ["_".join(rng.choices(words, k=5)) + "_2017" for _ in range(300)] + ["0000-0000-0000-0000-0000-a", "a1" * 20]
    docs = spark.createDataFrame([(i, f"see {s} there") for i, s in enumerate(secret + plain)], "doc_id int, text string")
    found = {r["doc_id"] for r in find_secrets(docs).collect() if r["secrets"]}
    assert len(found & set(range(200))) >= 190
    assert len(found - set(range(200))) <= 6


def test_empty_table(spark):
    assert find_secrets(spark.createDataFrame([], "doc_id int, text string")).collect() == []


def test_keys_of_letters_alone_are_found_among_words(spark):
    """The keys are drawn for this test."""
    rnd = random.Random(3)
    keys = ["".join(rnd.choices(string.ascii_letters, k=30)) for _ in range(20)]
    texts = [f"a {key} z" for key in keys] + ["Donaudampfschifffahrtsgesellschaft " * 3, "z" * 40, "=" * 40]
    found = find_secrets(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    assert [[(s["start"], s["end"]) for s in r["secrets"]] for r in found] == [[(2, 32)]] * 20 + [[]] * 3


def test_a_text_with_thousands_of_keys(spark):
    """The keys are drawn for this test."""
    rnd = random.Random(4)
    text = " ".join("".join(rnd.choices(string.ascii_letters + string.digits, k=24)) for _ in range(1000))
    spans = find_secrets(spark.createDataFrame([(text,)], "text string")).first()["secrets"]
    assert [(s["start"], s["end"]) for s in spans] == [(25 * i, 25 * i + 24) for i in range(1000)]
