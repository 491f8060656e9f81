"""Spelling variants against a comparison of every word with every other."""

import random

from ticketlens.llm.spelling_variants import WordFilters, count_words, spelling_variants


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain(words):
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    best = {w: min(near[w], key=lambda v: (-words[v], v)) for w in words if near[w]}
    form = {w: v for w, v in best.items() if words[v] >= 5 * words[w]}

    def root(word):
        while word in form:
            word = form[word]
        return word
    return {(w, form.get(w), root(w), n, len(near[w]), words.get(form.get(w))) for w, n in words.items()}


def test_variants_match_a_comparison_of_all_words(spark):
    rnd = random.Random(9)
    words = {"".join(rnd.choices("abé÷", k=rnd.randint(1, 5))): rnd.choice([5, 5, 25, 26, 125, 700, 4000]) for _ in range(400)}
    words |= {"q" * 200: 50, "q" * 199: 5, "q" * 199 + "z": 9, "lonely" * 3: 7}
    got = spelling_variants(spark.createDataFrame(list(words.items()), "word string, n long"))
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    rows = got.collect()
    assert len(rows) == len(words) and {tuple(r) for r in rows} == plain(words)


def test_words_are_runs_of_letters_in_lower_case(spark):
    texts = ["Straßen, STRASSEN straßen; É1straßenx", None, "", "ÉCOLES école", "a" * 7, "straßen"]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int")
    counted = {tuple(r) for r in count_words(docs, min_length=6, min_count=1).collect()}
    assert counted == {("straßen", 3), ("strassen", 1), ("straßenx", 1), ("Écoles", 1), ("aaaaaaa", 1)}
    assert {tuple(r) for r in count_words(docs, min_length=6, min_count=3).collect()} == {("straßen", 3)}
    assert spelling_variants(count_words(docs.where("false"))).count() == 0


def test_full_filters_lose_no_word():
    import numpy as np
    filters = WordFilters({3: 10, 64: 5})
    hashes = np.arange(1000, 1200, dtype=np.uint64)
    for place, mask in filters.places(hashes, 3):
        np.bitwise_or.at(filters.bits, place, mask)
    assert filters.may_hold(hashes, 3).all() and not filters.may_hold(hashes, 5).any()
