"""Secrets in texts: known formats, and any other string that passes for random.

Strings of 20 or more letters and digits are put to a battery of tests: how evenly they use
the alphabet of their likely encoding (chi-squared), how often they change between its halves
(runs), and whether neighbours go together (serial correlation). Most such strings in a
corpus are names, paths and numbers, which the tests tell from random ones the better the
longer they are. So a string is set aside as not random by false-discovery control among the
strings of its encoding and like length, and what is left counts as a secret.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketlens.llm.expressions import let

#: Kind of span -> its pattern, the group whose length counts, and the least length.
FORMATS = {
    "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"(?<![0-9a-f])[0-9a-f]{32,}", 0, 32),
}
KINDS = [*FORMATS, "random"]
CANDIDATE = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}"
#: Alphabets by the strings that they fit, narrowest first.
DIGITS, LOWER = "0123456789", "abcdefghijklmnopqrstuvwxyz"
ALPHABETS = {
    "^[0-9]+$": DIGITS, "^[A-Za-z]+$": LOWER.upper() + LOWER,
    "^[0-9a-f]+$": DIGITS + "abcdef", "^[0-9A-F]+$": DIGITS + "ABCDEF", "^[A-Z2-7]+$": LOWER.upper() + "234567",
    "^[0-9a-z]+$": DIGITS + LOWER, "^[0-9A-Z]+$": DIGITS + LOWER.upper(), "": LOWER.upper() + LOWER + DIGITS + "+/",
}
#: The share of truly random strings among those set aside that is put up with.
FALSE_SHARE = 0.01
#: Evidence against randomness, -log10 of a p-value, is counted in steps up to a highest one.
STEP, HIGHEST = 0.05, 20
NO_SPANS = "array<struct<kind:string,start:int,end:int>>"
#: Spans of a text that are gathered in one array before they join the rest.
BLOCK_SPANS = 256


def _spans(text: Column, kind: str, pattern: str, group: int, least: int) -> Column:
    """(kind, start, end) of the leftmost matches of ``pattern`` that do not overlap, without those too short."""
    found = lambda g: F.regexp_extract_all(text, F.lit(pattern), g)

    def placed(matches: Column, between: Column) -> Column:
        step = lambda at, i: let(at["next"] + F.length(F.get(between, i)), lambda start: let(
            start + F.length(F.get(matches, i)), lambda end: F.struct(
                end.alias("next"), F.concat(at["spans"], F.array(F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end")))).alias("spans"))))
        # Spans are gathered in blocks, since each one that joins an array copies it.
        block = lambda at, i: let(F.aggregate(
            F.sequence(i * BLOCK_SPANS, F.least((i + 1) * BLOCK_SPANS, F.size(matches)) - 1),
            F.struct(at["next"].alias("next"), F.array().cast(NO_SPANS).alias("spans")), step),
            lambda own: F.struct(own["next"].alias("next"), F.concat(at["blocks"], F.array(own["spans"])).alias("blocks")))
        none = F.struct(F.lit(0).alias("next"), F.array().cast(f"array<{NO_SPANS}>").alias("blocks"))
        return F.aggregate(F.sequence(F.lit(0), F.floor((F.size(matches) - 1) / BLOCK_SPANS).cast("int")), none, block, lambda at: F.flatten(at["blocks"]))

    spans = let(found(0), lambda m: let(F.split(text, pattern, -1), lambda between: placed(m, between)))
    if group:
        spans = let(found(group), lambda m: F.filter(spans, lambda s, i: F.length(F.get(m, i)) >= least))
    else:
        spans = F.filter(spans, lambda s: s["end"] - s["start"] >= least)
    return F.when(text.rlike(pattern), spans).otherwise(F.array().cast(NO_SPANS))


def _two_sided(z: Column) -> Column:
    """How likely a normal variable lies at least as far out as ``z`` (error below 2e-7)."""
    def tail(x: Column) -> Column:
        t = 1 / (1 + 0.3275911 * x)
        return t * (0.254829592 + t * (-0.284496736 + t * (1.421413741 + t * (-1.453152027 + t * 1.061405429)))) * F.exp(-x * x)
    return F.greatest(let(F.abs(z) / math.sqrt(2), tail), F.lit(1e-30))


def evidence(string: Column, alphabet: Column) -> Column:
    """-log10 of how likely a random string over ``alphabet`` looks no more random than ``string``."""
    def combined(v: Column) -> Column:
        n, k = F.size(v).cast("double"), F.length(alphabet).cast("double")
        total = lambda values: F.aggregate(values, F.lit(0.0), lambda a, x: a + x)
        neighbours = lambda f: F.zip_with(F.slice(v, F.lit(1), F.size(v) - 1), F.slice(v, F.lit(2), F.size(v) - 1), f)
        squares = total(F.transform(F.array_distinct(v), lambda d: F.pow(F.size(F.filter(v, lambda x: x == d)), F.lit(2.0))))
        chi = (F.pow((squares * k / n - n) / (k - 1), F.lit(1 / 3)) - (1 - 2 / (9 * (k - 1)))) / F.sqrt(2 / (9 * (k - 1)))
        high = F.size(F.filter(v, lambda x: x >= k / 2))
        runs = 1 + total(neighbours(lambda a, b: ((a >= k / 2) != (b >= k / 2)).cast("double")))
        expected = 1 + 2 * high * (n - high) / n
        runs_z = let(expected, lambda e: (runs - e) / F.sqrt(F.greatest((e - 1) * (e - 2) / (n - 1), F.lit(0.05))))
        mean = total(v) / n
        serial = let(mean, lambda m: total(neighbours(lambda a, b: (a - m) * (b - m))) / F.greatest(
            total(F.transform(v, lambda x: (x - m) * (x - m))), F.lit(1e-9))) * F.sqrt(n)
        uneven = F.when(chi > 0, _two_sided(chi) / 2).otherwise(1 - _two_sided(chi) / 2)
        half = -F.ln(uneven) - F.ln(_two_sided(runs_z)) - F.ln(_two_sided(serial))  # Fisher: twice this is chi-squared with 6 degrees
        return let(half, lambda h: (h - F.ln(1 + h + h * h / 2)) / math.log(10))

    values = F.transform(F.filter(F.split(string, ""), lambda c: c != ""), lambda c: (F.instr(alphabet, c) - 1).cast("double"))
    return let(values, combined)


def _candidates(text: Column) -> Column:
    """(start, end, class, evidence) of strings that may be random.

    Letters in one case with no digit are left out: keys hardly ever look like that, and long words do.
    """
    def judged(span: Column, match: Column) -> Column:
        def told(string: Column) -> Column:
            fits = F.coalesce(*(F.when(string.rlike(p), F.lit(a)) for p, a in ALPHABETS.items()))
            return F.when(string.rlike("[0-9]") & string.rlike("[A-Za-z]") | string.rlike("^([0-9]+|[A-Za-z]*([a-z][A-Z]|[A-Z][a-z])[A-Za-z]*)$"), let(fits, lambda a: F.struct(
                span["start"].alias("start"), span["end"].alias("end"),
                (F.length(a) * 100 + F.floor(F.log2(F.length(string)))).cast("int").alias("class"),
                F.least(evidence(string, a), F.lit(float(HIGHEST))).alias("evidence"))))
        return let(F.translate(match, "-_", "+/"), told)
    matches = F.regexp_extract_all(text, F.lit(CANDIDATE), 0)  # cutting them out of the text would read it from its start each time
    return F.filter(F.zip_with(_spans(text, "random", CANDIDATE, 0, 20), matches, judged), lambda c: c.isNotNull())


def least_evidence(docs: DataFrame) -> dict[int, float]:
    """Class of strings -> the evidence from which on they are set aside as not random.

    Benjamini and Hochberg's rule on all strings of a class in ``docs``, whose evidence is
    counted in steps, so the counts are as few for any number of documents.
    """
    found = docs.select(F.explode(_candidates(F.col("text"))).alias("c")).groupBy(
        "c.class", F.floor(F.col("c.evidence") / STEP).alias("step")).agg(F.count("*").alias("n"))
    stronger = Window.partitionBy("class").orderBy(F.desc("step"))
    allowed = F.pow(F.lit(10.0), -F.col("step") * STEP) * F.sum("n").over(Window.partitionBy("class")) <= FALSE_SHARE * F.sum("n").over(stronger)
    rows = found.withColumn("aside", allowed).groupBy("class").agg(F.min(F.when(F.col("aside"), F.col("step"))).alias("step"))
    return {r["class"]: r["step"] * STEP if r["step"] is not None else math.inf for r in rows.collect()}  # a few dozen classes


def _secrets(docs: DataFrame) -> Column:
    """The secrets in the column text of ``docs``, in order."""
    text, limits = F.coalesce("text", F.lit("")), least_evidence(docs)

    def with_random(spans: Column) -> Column:
        if not limits:
            return spans
        limit = F.create_map(*(F.lit(x) for item in limits.items() for x in item))
        new = F.filter(_candidates(text), lambda c: (c["evidence"] < F.element_at(limit, c["class"])) & ~F.exists(
            spans, lambda s: (s["start"] < c["end"]) & (c["start"] < s["end"])))
        return F.concat(spans, F.transform(new, lambda c: F.struct(
            F.lit("random").alias("kind"), c["start"].alias("start"), c["end"].alias("end"))))

    known = F.concat(*(_spans(text, kind, *how) for kind, how in FORMATS.items()))
    rank = lambda s: F.array_position(F.array(*map(F.lit, KINDS)), s["kind"]).alias("rank")
    by_place = let(known, lambda spans: F.sort_array(F.transform(with_random(spans), lambda s: F.struct(s["start"], rank(s), s["end"], s["kind"]))))
    return F.transform(by_place, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))


def find_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with the column secrets: (kind, start, end) of each secret in ``text``, by start, then kind.

    Places count code points, and end is the place behind the last one. The kinds are assign
    (a value given to a password, secret, token or key), access (a cloud access key), hex (32
    or more lower-case hexadecimal digits) and random (other strings that pass for random and
    overlap none of these). Null and empty texts have none. All other columns and all rows
    stay; a column named secrets is replaced.
    """
    return docs.withColumn("secrets", _secrets(docs))


def redact_secrets(docs: DataFrame, mask: str = "[SECRET]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask``; rows and other columns stay as they are.

    Secrets that overlap are replaced together. Null texts stay null.
    """
    def cut(at: Column, s: Column) -> Column:
        before = F.concat(at["text"], F.substring("text", at["next"] + 1, s["start"] - at["next"]), F.lit(mask))
        return F.struct(F.greatest(at["next"], s["end"]).alias("next"),
                        F.when(s["start"] >= at["next"], before).otherwise(at["text"]).alias("text"))

    start = F.struct(F.lit(0).alias("next"), F.lit("").alias("text"))
    rest = lambda at: F.concat(at["text"], F.substring("text", at["next"] + 1, F.length("text")))
    return docs.withColumn("text", let(_secrets(docs), lambda secrets: F.when(
        F.size(secrets) > 0, F.aggregate(secrets, start, cut, rest)).otherwise(F.col("text"))))
