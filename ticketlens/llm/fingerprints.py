"""Order MinHash fingerprints: equal slots tell how close two texts are in edit distance.

A text's k-mers are its pairs of neighbouring words. Those of least hash stand for the text;
each occurrence has its number, so repeats count, and falls by its hash into one of the
slots. A slot keeps its two least occurrences in the order in which the text has them, hashed
together. So a slot changes when words are replaced, and also when passages change places.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ticketlens.llm.expressions import let

#: Distinct k-mers that stand for a text, and bits of a hash that number the slots.
KMERS, SLOT_BITS = 128, 5
#: Hexadecimal digits of a slot in a fingerprint: two for its number, the rest for its hash.
DIGITS = 8


def fingerprint(text: Column) -> Column:
    """The fingerprint of ``text``: up to 32 slots of 8 hexadecimal digits; a null text counts as empty.

    White space parts words. Where it is missing for 64 or more characters, as in Chinese or
    encoded texts, every character begins a word of 8, so that an insertion only changes the
    words around it.
    """
    def chosen(kmers: Column) -> Column:
        """The k-mers of least hash, with all their occurrences, in the order of the text."""
        least = let(F.sort_array(F.array_distinct(kmers)), lambda d: F.element_at(d, F.least(F.size(d), F.lit(KMERS))))
        return let(least, lambda most: F.filter(kmers, lambda k: k <= most))

    def numbered(kmers: Column) -> Column:
        """A hash of each k-mer with the number of its occurrence."""
        def with_numbers(own: Column, firsts: Column, ordered: Column) -> Column:
            return F.transform(ordered, lambda k, i: F.xxhash64(
                k, (i - F.element_at(firsts, F.array_position(own, k).cast("int"))).cast("long")))

        by_hash = F.sort_array(F.transform(kmers, lambda k, i: F.struct(k.alias("kmer"), i.alias("place"))))
        return let(by_hash, lambda s: let(s["kmer"], lambda ordered: let(F.array_distinct(ordered), lambda own: let(
            F.transform(own, lambda k: F.array_position(ordered, k).cast("int")), lambda firsts: F.zip_with(
                with_numbers(own, firsts, ordered), s["place"], lambda h, place: F.struct(h.alias("hash"), place.alias("place")))))))

    def slots(found: Column) -> Column:
        slot = lambda e: F.shiftright(e["hash"], 64 - SLOT_BITS)

        def written(e: Column, i: Column) -> Column:
            following = F.get(found, i + 1)
            pair = F.when(slot(following) == slot(e), following)
            tied = F.when(pair["place"] < e["place"], F.xxhash64(pair["hash"], e["hash"])).otherwise(F.xxhash64(e["hash"], pair["hash"]))
            digits = lambda value, n: F.lpad(F.lower(F.hex(value)), n, "0")
            return F.concat(digits(slot(e) + (1 << SLOT_BITS - 1), 2), digits(F.shiftrightunsigned(tied, 64 - 4 * (DIGITS - 2)), DIGITS - 2))

        return F.array_join(F.filter(F.transform(found, lambda e, i: F.when(
            (i == 0) | (slot(F.get(found, i - 1)) != slot(e)), written(e, i))), lambda s: s.isNotNull()), "")

    cut = F.regexp_replace(F.coalesce(text, F.lit("")), r"(?=(\S{8})\S{56})\S", "$1 ")
    kmers = let(F.split(cut, r"\s+"), lambda w: F.zip_with(w, F.slice(w, 2, F.size(w)), lambda a, b: F.xxhash64(a, b)))
    return let(kmers, lambda k: let(chosen(k), lambda c: let(F.sort_array(numbered(c)), slots)))


def likeness(one: Column, other: Column) -> Column:
    """The share of slots that two fingerprints have in common, from 0 to 1."""
    cut = lambda f: F.regexp_extract_all(f, F.lit(f"(.{{{DIGITS}}})"), 1)
    return let(cut(one), lambda a: let(cut(other), lambda b: F.size(F.array_intersect(a, b)) / F.greatest(F.size(a), F.size(b))))
