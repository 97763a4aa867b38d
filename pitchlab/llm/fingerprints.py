"""Short fingerprints of texts whose agreement estimates how alike the texts are."""

from __future__ import annotations

import json
import random

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlab.llm.expressions import let, words_of

SHINGLE = 5
BINS, BIN_BITS = 128, 7
#: Low-order bits kept of each bin: one hexadecimal digit.
KEPT_BITS = 4
FIRST_TRIES = 12
LOW = (1 << 64 - BIN_BITS) - 1


def bin_of(value: Column) -> Column:
    """The bin of a hash, from its upper bits; sorted hashes come bin by bin."""
    return F.shiftright(value, 64 - BIN_BITS) + BINS // 2


def shingle_hashes(words: Column) -> Column:
    """Hashes of all runs of five words; fewer words are one run."""
    def hashes(codes: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(codes) - SHINGLE, F.lit(0)))
        return F.transform(starts, lambda at: F.xxhash64(*[F.get(codes, at + place) for place in range(SHINGLE)]))

    return let(F.transform(words, lambda word: F.xxhash64(word)), hashes)


def least_by_bin(hashes: Column) -> Column:
    """The least hash of each bin, in the order of the bins; an empty bin holds the greatest value it can.

    These greatest values are added to the hashes, so after sorting every bin has a first entry.
    """
    greatest = F.transform(F.sequence(F.lit(-BINS // 2), F.lit(BINS // 2 - 1)), lambda at: F.shiftleft(at.cast("long"), 64 - BIN_BITS) + LOW)
    every = F.sort_array(F.concat(hashes, greatest))
    return let(every, lambda found: F.filter(found, lambda h, at: (at == 0) | (bin_of(h) != bin_of(F.get(found, at - 1)))))


def filled(least: Column) -> Column:
    """``least`` with each empty bin filled from another one.

    Every bin looks at the others in an order of its own, drawn at random once, and
    takes the first that holds a hash. Texts with the same hashes fill alike, and each
    empty bin draws anew, which keeps the estimate's variance low.
    """
    draw = random.Random(5)
    orders = F.from_json(F.lit(json.dumps([draw.sample(range(BINS), BINS) for _ in range(BINS)])), "array<array<int>>")

    def fill(known: Column) -> Column:
        def borrowed(order: Column) -> Column:
            """Most bins find a hash at once; only short texts need a search of the whole order."""
            found = F.filter(order, lambda at: F.get(known, at).isNotNull())
            return F.coalesce(*[F.get(known, F.get(order, F.lit(at))) for at in range(FIRST_TRIES)], F.get(known, found[0]))

        return F.transform(known, lambda value, at: F.coalesce(value, borrowed(F.get(orders, at))))

    known = F.transform(least, lambda value: F.when(value.bitwiseAND(F.lit(LOW)) != LOW, value))
    return let(known, fill)


def fingerprint(text: Column) -> Column:
    """A text's fingerprint: one hexadecimal digit for each of 128 bins. A null counts as an empty text.

    One-permutation MinHash over runs of five words, split at white space and without
    regard to case: each run is hashed once, every bin keeps the least of its hashes, and
    empty bins borrow one. Of each bin only four bits are stored, of a hash that also
    depends on the bin, so a hash that several bins share doesn't agree by chance in all.
    Equal texts have equal fingerprints, and so have all texts without a word.
    """
    values = filled(least_by_bin(shingle_hashes(words_of(F.lower(F.coalesce(text, F.lit("")))))))
    digits = F.transform(values, lambda value, at: F.hex(F.xxhash64(value, at).bitwiseAND(F.lit((1 << KEPT_BITS) - 1))))
    return F.lower(F.array_join(digits, ""))


def likeness(one: Column, other: Column) -> Column:
    """The estimated share of word runs that two texts have in common, 0 to 1, from their fingerprints.

    Unequal hashes agree in their kept bits by chance; that share is taken off.
    """
    same = F.size(F.filter(F.zip_with(F.split(one, ""), F.split(other, ""), lambda a, b: a == b), lambda agree: agree))
    chance = 2.0**-KEPT_BITS
    return F.greatest(F.lit(0.0), (same / BINS - chance) / (1 - chance))


def with_fingerprints(docs: DataFrame, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """``docs`` with the fingerprint of each text in the column ``name``, which is replaced if present.

    Rows are treated one by one: repeated ones get equal fingerprints, null texts that of an
    empty text, and an empty table stays empty.
    """
    return docs.withColumn(name, fingerprint(F.col(text)))
