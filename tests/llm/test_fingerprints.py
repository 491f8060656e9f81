import random
import re
import struct

import xxhash

from pyspark.sql import functions as F
from ticketlens.llm.fingerprints import fingerprint, likeness


def hashed(*values):
    """The hash that Spark gives several columns: each one's hash seeds the next."""
    seed = 42
    for v in values:
        if v is not None:
            seed = xxhash.xxh64_intdigest(v.encode() if isinstance(v, str) else struct.pack("<q", v), seed)
    return seed - (1 << 64) if seed >> 63 else seed


def plain_fingerprint(text):
    """The same fingerprint by dictionaries and loops."""
    words = re.split(r"\s+", re.sub(r"(?=(\S{8})\S{56})\S", r"\1 ", text or "", flags=re.ASCII), flags=re.ASCII)
    kmers = [hashed(a, b) for a, b in zip(words, [*words[1:], None], strict=True)]
    chosen, seen, slots = set(sorted(set(kmers))[:128]), {}, {}
    for place, k in enumerate(k for k in kmers if k in chosen):
        h = hashed(k, seen.get(k, -1))
        seen[k] = seen.get(k, -1) + 1
        slots.setdefault((h >> 59) + 16, []).append((h, place))
    out = ""
    for slot in sorted(slots):
        in_text = sorted(sorted(slots[slot])[:2], key=lambda e: e[1])
        out += f"{slot:02x}{(hashed(*(h for h, _ in in_text)) & (1 << 64) - 1) >> 40:06x}"
    return out


def test_fingerprints_match_a_plain_version(spark):
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdé", k=4)) for _ in range(400)]
    texts = [None, "", " ", "one", "one two", "a " * 30000, "x" * 1000, *(" ".join(rng.choices(words, k=n)) for n in (5, 50, 500, 3000))]
    got = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string").select("i", fingerprint(F.col("text")).alias("f"))
    assert {r["i"]: r["f"] for r in got.collect()} == {i: plain_fingerprint(t) for i, t in enumerate(texts)}


def test_likeness_falls_with_edits_and_with_moved_passages(spark):
    rng = random.Random(8)
    text = lambda n: ["".join(rng.choices("abcdefgh", k=5)) for _ in range(n)]
    base = text(600)
    few, half, moved = base[:550] + text(50), base[:300] + text(300), base[300:] + base[:300]
    rows = [(" ".join(base), " ".join(t)) for t in (base, few, moved, half, text(600))]
    near = [r[0] for r in spark.createDataFrame(rows, "a string, b string").coalesce(1).select(
        likeness(fingerprint(F.col("a")), fingerprint(F.col("b")))).collect()]
    assert near[0] == 1 and near[1] > near[3] > near[4] and near[2] < 1 and near[4] == 0


def test_an_insertion_in_unspaced_text_leaves_most_slots(spark):
    rng = random.Random(9)
    text, other = ("".join(rng.choices("的一是不了在人有我他这中大来上国个到说们", k=3000)) for _ in range(2))
    rows = [(text, "新" + text), (text, text[:1000] + "新" + text[1000:]), (text, other)]
    near = [r[0] for r in spark.createDataFrame(rows, "a string, b string").coalesce(1).select(
        likeness(fingerprint(F.col("a")), fingerprint(F.col("b")))).collect()]
    assert min(near[:2]) > 0.8 and near[2] == 0
