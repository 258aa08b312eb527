"""Order MinHash: document fingerprints that estimate edit similarity.

Plain MinHash sees a text as a set and misses moved or repeated passages. Here every k-mer of words carries
its occurrence number, so repeats count; each cell of the fingerprint selects its two k-mers with the least
hashes, puts them back into text order, and hashes that tuple. Two texts agree on a cell only if they share
those k-mers in the same order. One hash per k-mer serves all cells: its top bits choose the cell.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hazardlake.llm.words import bind, words

CELL_BITS = 6
KMER = 2

# A sortable number holds a hash above a position: 36 bits and 28 bits.
_PLACE_BITS = 28
_PLACE = (1 << _PLACE_BITS) - 1


def _pack(hashed: Column, place: Column) -> Column:
    return hashed.bitwiseAND(F.lit(~_PLACE)).bitwiseOR(place.cast("long"))


def _hash_part(packed: Column) -> Column:
    return F.shiftright(packed, _PLACE_BITS)


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text: up to 64 numbers, each a cell's number above a 32-bit hash.

    Equal texts have equal fingerprints. A cell into which no k-mer falls is left out; a text of fewer words than
    a k-mer is one k-mer; a text without words, or null, has the single k-mer of no words.
    """
    return bind(words(text), lambda ws: bind(F.sort_array(_kmers(ws)), lambda ks: bind(
        F.sort_array(_number(ks)), lambda numbered: bind(_least(numbered), _cells))))


def _kmers(ws: Column) -> Column:
    """The hash of every k-mer, above its place."""
    return F.transform(F.sequence(F.lit(0), F.greatest(F.size(ws) - KMER, F.lit(0))),
                       lambda i: _pack(F.xxhash64(*[F.get(ws, i + k) for k in range(KMER)]), i))


def _number(ks: Column) -> Column:
    """K-mers hashed with their occurrence number, above their place.

    In hash order equal k-mers are neighbours; the k-th member of a run is the k-th occurrence.
    """
    starts = F.filter(F.sequence(F.lit(0), F.size(ks) - 1),
                      lambda j: (j == 0) | (_hash_part(F.get(ks, j)) != _hash_part(F.get(ks, j - 1))))
    occurrences = bind(starts, lambda s: F.flatten(F.transform(s, lambda first, r: F.sequence(
        F.lit(0), F.coalesce(F.get(s, r + 1), F.size(ks)) - first - 1))))
    return bind(occurrences, lambda nth: F.transform(ks, lambda x, j: _pack(
        F.xxhash64(_hash_part(x), F.get(nth, j)), x.bitwiseAND(F.lit(_PLACE)))))


def _cell(x: Column) -> Column:
    return F.shiftright(x, 64 - CELL_BITS)


def _least(numbered: Column) -> Column:
    """The first two k-mers of each cell; sorted hashes have the cells in order."""
    return F.filter(numbered, lambda x, j: (j < 2) | (_cell(x) != _cell(F.get(numbered, j - 2))))


def _cells(selected: Column) -> Column:
    """Each cell's one or two selected k-mers in text order, hashed together, below the number of the cell."""
    place = lambda x: x.bitwiseAND(F.lit(_PLACE))
    firsts = F.filter(F.transform(selected, lambda x, j: F.struct(
        x.alias("a"), F.get(selected, j + 1).alias("b"), F.coalesce(_cell(F.get(selected, j - 1)) != _cell(x), F.lit(True)).alias("first"))),
        lambda p: p["first"])

    def tuple_hash(p: Column) -> Column:
        a, b = p["a"], F.when(_cell(p["a"]) == _cell(p["b"]), p["b"])
        pair = F.when(b.isNull(), F.xxhash64(_hash_part(a))).when(place(a) < place(b), F.xxhash64(_hash_part(a), _hash_part(b)))
        hashed = pair.otherwise(F.xxhash64(_hash_part(b), _hash_part(a)))
        number = _cell(a) + F.lit(1 << (CELL_BITS - 1)).cast("long")
        return F.shiftleft(number, 32).bitwiseOR(hashed.bitwiseAND(F.lit(0xFFFFFFFF)))

    return F.transform(firsts, tuple_hash)


def likeness(a: Column, b: Column) -> Column:
    """The share of cells, among those filled in either fingerprint, on which the two agree: 0 to 1."""
    numbers = lambda cells: F.transform(cells, lambda c: F.shiftright(c, 32))
    filled = F.size(F.array_union(numbers(a), numbers(b)))
    return F.when(filled > 0, F.size(F.array_intersect(a, b)) / filled).otherwise(F.lit(0.0))


def as_hex(cells: Column) -> Column:
    """The fingerprint as text: ten hexadecimal digits a cell, its number first."""
    return F.array_join(F.transform(cells, lambda c: F.lower(F.lpad(F.hex(c), 10, "0"))), "")
