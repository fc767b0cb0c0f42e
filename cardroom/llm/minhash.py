"""Fingerprints of documents whose agreement estimates how alike their texts are.

**One-permutation MinHash**: every word shingle is hashed once, the hashes are dealt into bins by
their top bits, and each bin keeps its smallest. An empty bin takes the value of a filled one, the
first that a random order of its own comes to (optimal densification), so short texts stay comparable. Only
the low eight bits of each bin are stored; the chance that these agree by accident is taken out
of the likeness.

Everything runs as DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
BINS = 128
_BIN_SHIFT = 56  # of a 63-bit hash, the top 7 bits name its bin
_LOW_BITS = 0x0101010101010101
_PROBES = [(77, 41), (29, 102), (115, 7), (53, 68), (91, 23), (19, 89)]  # odd steps reach every bin


def _bound(value: Column, use) -> Column:
    """use(value), with the value worked out once however often it is used."""
    return F.get(F.transform(F.array(value), use), 0)


def _shift(value: Column, by: Column) -> Column:
    return F.call_function("shiftleft", value, by)


def _shingle_hashes(text: Column, width: int) -> Column:
    """Sorted 63-bit hashes of all word shingles; a text with fewer words is one shingle."""
    def runs(words: Column) -> Column:
        last = F.size(words) - width
        each = F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0))),
                           lambda i: F.shiftrightunsigned(F.xxhash64(*[F.get(words, i + k) for k in range(width)]), 1))
        return F.sort_array(each)

    return _bound(F.filter(F.split(F.lower(text), r"[\x20\x09-\x0D]+"), lambda w: w != ""), runs)


def _bin(value: Column) -> Column:
    return F.shiftrightunsigned(value, _BIN_SHIFT).cast("int")


def _densified(least: Column) -> Column:
    """One value per bin from the minima of the filled bins, which are in the order of the bins."""
    def half(high: int) -> Column:
        """A bit for each filled bin of the lower or upper 64."""
        own = F.filter(least, lambda v: _bin(v).bitwiseAND(64) == 64 * high)
        return F.aggregate(own, F.lit(0).cast("long"), lambda bits, v: bits.bitwiseOR(_shift(F.lit(1).cast("long"), _bin(v).bitwiseAND(63))))

    def fill(filled: Column) -> Column:
        low, high = filled["low"], filled["high"]

        def kept(b: Column) -> Column:
            """The minimum of bin b, null when it is empty; its place follows from the filled bins before it."""
            bits = F.when(b < 64, low).otherwise(high)
            below = F.bit_count(bits.bitwiseAND(F.bitwise_not(_shift(F.lit(-1).cast("long"), b.bitwiseAND(63)))))
            filled = bits.bitwiseAND(_shift(F.lit(1).cast("long"), b.bitwiseAND(63))) != 0
            return F.when(filled, F.get(least, below + F.when(b < 64, 0).otherwise(F.bit_count(low))))

        def value(b: Column) -> Column:
            tries = [kept((b * step + start).bitwiseAND(BINS - 1)) for step, start in _PROBES]
            last = F.array_min(F.transform(least, lambda v: F.struct(F.xxhash64(b, _bin(v)).alias("turn"), v.alias("v"))))["v"]
            return F.coalesce(kept(b), *tries, last)

        return F.transform(F.sequence(F.lit(0), F.lit(BINS - 1)), value)

    return F.when(F.size(least) == BINS, least).otherwise(_bound(F.struct(half(0).alias("low"), half(1).alias("high")), fill))


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of a text: 128 bytes packed into an array of 16 numbers.

    Words are what lies between ASCII white space, in lower case. Equal texts have equal
    fingerprints; a null text counts as empty, and all texts without words are alike.
    """
    column = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    first_of_bin = lambda hashes: F.filter(
        hashes, lambda v, i: (i == 0) | (_bin(v) != _bin(F.get(hashes, F.greatest(i - 1, F.lit(0))))))
    minima = _bound(_shingle_hashes(column, shingle_words), first_of_bin)

    def packed(values: Column) -> Column:
        def word(w: Column) -> Column:
            out = F.lit(0).cast("long")
            for k in range(8):
                out = out.bitwiseOR(F.shiftleft(F.get(values, w * 8 + k).bitwiseAND(255), 8 * k))
            return out

        return F.transform(F.sequence(F.lit(0), F.lit(BINS // 8 - 1)), word)

    return _bound(_bound(minima, _densified), packed)


def as_text(packed: Column | str) -> Column:
    """A fingerprint as 256 hexadecimal digits."""
    return F.array_join(F.transform(packed, lambda w: F.lower(F.lpad(F.hex(w), 16, "0"))), "")


def likeness(one: Column | str, other: Column | str) -> Column:
    """The estimated share of common shingles among all of both texts, from 0 to 1."""
    def differing(a: Column, b: Column) -> Column:
        bits = a.bitwiseXOR(b)
        for by in (4, 2, 1):  # gather each byte's bits in its lowest one
            bits = _bound(bits, lambda x: x.bitwiseOR(F.shiftrightunsigned(x, by)))
        return F.bit_count(bits.bitwiseAND(_LOW_BITS))

    apart = F.aggregate(F.zip_with(one, other, differing), F.lit(0), lambda total, n: total + n)
    by_chance = 1 / 256
    return F.greatest(F.lit(0.0), ((1 - apart / BINS) - by_chance) / (1 - by_chance))
