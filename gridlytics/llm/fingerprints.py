"""Document fingerprints: bottom-k sketches of word shingles.

A sketch is the ``k`` least distinct hashes of a text's shingles. Sketches of parts
merge into the sketch of the whole, and two sketches estimate how far their texts
resemble or contain each other and how many distinct shingles they have. All functions
take and return columns and run inside Spark's own expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridlytics.llm.tables import let

K = 64
WORDS = 5
_SPAN = 2.0**64


def _least(hashes: Column, k: int) -> Column:
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, k)


def bottom_k(text: Column, k: int = K, words: int = WORDS) -> Column:
    """The ``k`` least distinct hashes of the text's runs of ``words`` words, ascending.

    Words are separated by white space. A text with fewer words is one shingle; a text
    without words, or null, has an empty sketch. Equal texts have equal sketches.
    """
    split = F.filter(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != "")

    def hashes(found: Column) -> Column:
        runs = F.transform(F.sequence(F.lit(0), F.size(found) - words),
                           lambda i: F.xxhash64(*[F.get(found, i + j) for j in range(words)]))
        short = F.when(F.size(found) > 0, F.array(F.xxhash64(found))).otherwise(F.array().cast("array<bigint>"))
        return F.when(F.size(found) >= words, runs).otherwise(short)

    return _least(let(split, hashes), k)


def merge(a: Column, b: Column, k: int = K) -> Column:
    """Sketch of two parts together, from the sketches of the parts."""
    return _least(F.concat(a, b), k)


def _common(a: Column, b: Column, union: Column) -> Column:
    return F.size(F.array_intersect(F.array_intersect(union, a), b))


def resemblance(a: Column, b: Column, k: int = K) -> Column:
    """Estimated share of the two texts' shingles that both have, from 0 to 1; 1 if neither has any."""
    return let(merge(a, b, k), lambda u: F.when(F.size(u) == 0, 1.0).otherwise(_common(a, b, u) / F.size(u)))


def distinct_shingles(a: Column, k: int = K) -> Column:
    """Estimated number of distinct shingles; exact below ``k``."""
    share = (F.element_at(a, -1).cast("double") + _SPAN / 2 + 1) / _SPAN
    return F.when(F.size(a) < k, F.size(a).cast("double")).otherwise((k - 1) / share)


def containment(a: Column, b: Column, k: int = K) -> Column:
    """Estimated share of the shingles of ``a`` that ``b`` has too, from 0 to 1; 1 if ``a`` has none."""
    both = resemblance(a, b, k) * distinct_shingles(merge(a, b, k), k)
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(F.lit(1.0), both / distinct_shingles(a, k)))


def to_text(sketch: Column) -> Column:
    """Sketch as text: 16 hexadecimal digits for each hash, in order."""
    return F.concat_ws("", F.transform(sketch, lambda h: F.lpad(F.hex(h), 16, "0")))
