"""Built-in column expressions; everything here stays inside whole-stage codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

Col = Column | str


def _c(col: Col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def outcome(queue: Col = "ticket_queue") -> Column:
    """Outcome class of a fine: 'Paid' and 'Dismissed' keep their queue name, everything
    else (other queues, other spellings, a missing queue) is 'Unpaid'."""
    q = _c(queue)
    return F.when(q == "Paid", F.lit("Paid")).when(q == "Dismissed", F.lit("Dismissed")).otherwise(F.lit("Unpaid"))


def is_bad_zip(zipcode: Col = "zipcode") -> Column:
    """True for a present zip that is all zeros in nine digits or holds no ASCII digit."""
    z = _c(zipcode)
    return z.isNotNull() & ((z == "000000000") | ~z.rlike("[0-9]"))


def cleaned_zip(zipcode: Col = "zipcode") -> Column:
    """The zip with unusable values blanked out to NULL; '00000' and 'K1A0B1' stay."""
    z = _c(zipcode)
    return F.when(is_bad_zip(z), F.lit(None).cast("string")).otherwise(z)


def keyed_unit_draw(key: Col, purpose: str, seed: int) -> Column:
    """A reproducible uniform draw in [0, 1) from a row key.

    The first 8 hex digits of md5('<purpose>:<seed>:<key>') read as an unsigned 32-bit
    integer, divided by 2^32. It depends only on the key, so samples and splits do not
    change with partitioning, row order or executor loss, and different purposes give
    independent draws.
    """
    digest = F.md5(F.concat(F.lit(f"{purpose}:{seed}:"), _c(key).cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(4294967296.0)


def count_where(cond: Column) -> Column:
    """Number of rows for which ``cond`` is true (NULL counts as false)."""
    return F.count_if(F.coalesce(cond, F.lit(False)))


def rate(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double, NULL when the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def share_or_null(part: Column, whole: Column) -> Column:
    """part / whole, NULL when the part is 0 (an absent class gives no share)."""
    return F.try_divide(F.nullif(part, F.lit(0)).cast("double"), whole.cast("double"))


def round_half_even(x: Col, decimals: int = 2) -> Column:
    """Scale, round half to even, scale back: 0.125 -> 0.12, 1.015 -> 1.02 when exact."""
    scale = float(10 ** decimals)
    return F.rint(_c(x) * F.lit(scale)) / F.lit(scale)


def micros(time: Col) -> Column:
    """A time without zone as microseconds since 1970, whatever the session's time zone."""
    since = (_c(time) - F.lit("1970-01-01").cast("timestamp_ntz")).cast("interval second")
    return (since.cast("decimal(20,6)") * 1_000_000).cast("long")


def folded(text: Col) -> Column:
    """The text without leading and trailing spaces, a-z in upper case; other characters stay."""
    return F.translate(F.trim(_c(text)), "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
