"""Fingerprints of documents from closed syncmers, compared by position.

A k-mer (stretch of k characters) is an anchor when the smallest of its inner
s-mers, by hash, is its first or its last.  That depends on nothing outside the
k-mer, so an edit changes the anchors it touches and no other.  A fingerprint
holds the anchors with the smallest hashes and where they stand.  Two texts are
alike as far as they have the same anchors, shifted alike: common phrases, which
stand anywhere, don't count.

All of it is Spark SQL expressions over the characters of one text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Characters of an inner s-mer; a k-mer has twice as many, so its first and last s-mer make it up.
INNER = 4
#: Anchors in a fingerprint; estimates of likeness are off by about 0.06.
ANCHORS = 64

_POSITION_BITS = 32
#: The highest long that a double can hold.
_HIGHEST = 2.0**63 - 1024


def _let(value: Column, body) -> Column:
    """``body(value)`` with the value computed once."""
    return F.transform(F.array(value), body)[0]


def _hash(anchor: Column) -> Column:
    return F.shiftright(anchor, _POSITION_BITS)


def _position(anchor: Column) -> Column:
    return anchor.bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))


def _closed(kmer: Column) -> Column:
    smers = [F.xxhash64(F.substring(kmer, at + 1, INNER)) for at in range(INNER + 1)]
    return F.least(smers[0], smers[-1]) <= F.least(*smers[1:-1])


def _smallest(kmers: Column, hashed: Column, limit: Column) -> Column:
    """The first ``ANCHORS`` closed syncmers, repeated ones once, among the k-mers hashed up to ``limit``."""
    few = F.sort_array(F.filter(hashed, lambda x: x <= limit))
    closed = F.filter(few, lambda x: _closed(F.get(kmers, _position(x).cast("int"))))
    first = lambda found: F.filter(found, lambda x, at: (at == 0) | (_hash(F.get(found, at - 1)) != _hash(x)))
    return F.slice(_let(closed, first), 1, ANCHORS)


def anchors(text: Column) -> Column:
    """The fingerprint of each whole text as a sorted array of at most ``ANCHORS`` longs: half a hash, then a position.

    An anchor that a text repeats counts where it stands first.  A text without
    anchors, such as a very short one, has one for the whole text; null counts
    as empty.
    """
    text = F.coalesce(text, F.lit(""))
    high = lambda x: F.shiftleft(F.shiftright(x, _POSITION_BITS), _POSITION_BITS)
    hashed = lambda kmers: F.transform(kmers, lambda x, at: high(F.xxhash64(x)).bitwiseOR(at.cast("bigint")))

    def smallest(both: Column) -> Column:
        search = lambda limit: _smallest(both["kmers"], both["hashed"], limit)
        # Few k-mers can be among the smallest; where those repeat too much, all of them are looked at.
        share = F.least(F.lit(1.0), F.lit(8.0 * ANCHORS) / F.greatest(F.size(both["kmers"]), F.lit(1)))
        found = _let((share * _HIGHEST * 2 - _HIGHEST).cast("bigint"), search)
        return _let(found, lambda x: F.when((F.size(x) == ANCHORS) | (share == 1.0), x).otherwise(search(F.lit(2**63 - 1))))

    # The k-mer that begins at each character.
    kmers = F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{2 * INNER}}}))."))
    found = _let(_let(kmers, lambda x: F.struct(x.alias("kmers"), hashed(x).alias("hashed"))), smallest)
    return _let(found, lambda x: F.when(F.size(x) > 0, x).otherwise(F.array(high(F.xxhash64(text)))))


def as_text(fingerprint: Column) -> Column:
    """A fingerprint as hexadecimal digits, 16 for each anchor."""
    return F.lower(F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.hex(x), 16, "0")), ""))


def likeness(one: Column, other: Column) -> Column:
    """Estimated share of their anchors that two texts have in common at one shift: 1 for equal texts, 0 for unrelated ones."""
    hashes = lambda x: F.transform(x, _hash)
    # Among the smallest hashes of both texts together, either fingerprint has all that its text has.
    together = F.slice(F.sort_array(F.array_union(hashes(one), hashes(other))), 1, ANCHORS)
    places = F.map_from_arrays(hashes(other), F.transform(other, _position))

    def shared(sample: Column, places: Column) -> Column:
        inside = F.filter(one, lambda x: _hash(x) <= F.element_at(sample, -1))
        shifts = F.filter(F.transform(inside, lambda x: F.try_element_at(places, _hash(x)) - _position(x)), lambda x: x.isNotNull())
        votes = lambda shifts: F.array_max(F.transform(F.array_distinct(shifts), lambda s: F.size(F.filter(shifts, lambda x: x == s))))
        count = F.coalesce(_let(shifts, votes), F.lit(0))
        return 2 * count / (F.size(sample) + count)

    return _let(F.struct(together.alias("sample"), places.alias("places")), lambda x: shared(x["sample"], x["places"]))
