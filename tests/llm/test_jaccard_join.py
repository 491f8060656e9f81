import random
import re

import pandas as pd
import pytest

from ticketlens.llm.jaccard_join import banding, jaccard_classes


def brute_force(rows, length, percent):
    """Every pair compared, classes by repeated relabelling."""
    sets = {}
    for doc_id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        n = min(length, len(words))
        sets[doc_id] = {tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if n else set()
    label = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and label[a] > label[b]:
                    label[a], changed = label[b], True
    return sorted((i, len(sets[i]), label[i]) for i, _ in rows)


def edited_copies(seed):
    """Texts made up for the test: families of copies with ever more words replaced, and odd rows."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdefgh", k=5))
    rows = []
    for _ in range(6):
        base = [word() for _ in range(rng.choice([3, 8, 40, 120]))]
        for edits in range(12):
            copy = list(base)
            for _ in range(edits // 3):
                copy[rng.randrange(len(copy))] = word()
            rows.append(" ".join(copy))
    rows += [None, "", " \n ", "One", "one", "ONE ", "É b c", "é b c", rows[0].upper(), "long " * 30000]
    rng.shuffle(rows)
    return list(enumerate(rows))


@pytest.mark.parametrize(("length", "percent"), [(4, 85), (5, 80)])
def test_classes_match_comparing_every_pair(spark, length, percent):
    rows = edited_copies(length)
    docs = spark.createDataFrame(pd.DataFrame(rows, columns=["doc_id", "text"]).assign(component_id=7, family="x"))
    got = sorted(tuple(r) for r in jaccard_classes(docs, length, percent).collect())
    assert got == brute_force(rows, length, percent)


def test_families_over_many_blocks(spark, monkeypatch):
    monkeypatch.setattr("ticketlens.llm.jaccard_join.BLOCK_SETS", 5)
    rows = edited_copies(9)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(tuple(r) for r in jaccard_classes(docs, 4, 85).collect()) == brute_force(rows, 4, 85)


def test_empty_table_repeated_rows_and_missing_ids(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert jaccard_classes(empty).collect() == []
    docs = spark.createDataFrame([(3, "a b"), (3, "a b"), (1, "a b"), (None, "a b")], "doc_id long, text string")
    got = sorted((tuple(r) for r in jaccard_classes(docs).collect()), key=str)
    assert got == [(1, 1, 1), (3, 1, 1), (3, 1, 1), (None, 1, None)]


@pytest.mark.parametrize("percent", [30, 50, 80, 85, 99, 100])
def test_pairs_at_any_threshold_hardly_ever_miss_all_bands(percent):
    bands, rows = banding(percent)
    assert (1 - (percent / 100) ** rows) ** bands <= 1e-9
