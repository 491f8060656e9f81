"""Out-of-order flags against a brute-force comparison with every lower key."""

import random

from ticketlens.operators.ordering import flag_out_of_order


def _brute_force(rows):
    flags = {}
    for rid, key, t in rows:
        if key is None or not key.isdigit():
            flags[rid] = None
            continue
        lower = [t2 for _, k2, t2 in rows if k2 is not None and k2.isdigit() and int(k2) < int(key)]
        flags[rid] = bool(lower) and t < max(lower)
    return flags


def test_out_of_order_matches_brute_force(spark):
    rng = random.Random(7)
    rows = []
    for i in range(400):
        key = str(1000 + i * 3 + rng.randint(0, 2))
        rows.append((i, key, i + rng.choice([0, 0, 0, -50, 5])))
    # Odd rows: equal keys with different times, a leading zero, text and missing keys,
    # a key below all others issued last, and a very large key.
    rows += [(900, "1300", 10), (901, "1300", 500), (902, "01300", 1), (903, "abc", 3),
             (904, None, 4), (905, "5", 10_000), (906, "99999999999", 0), (907, "", 2)]
    df = spark.createDataFrame(rows, "rid int, key string, t int")
    for blocks in (1, 3, 4096):
        got = {r["rid"]: r["late"] for r in flag_out_of_order(df, "key", "t", blocks=blocks).collect()}
        assert got == _brute_force(rows), blocks
