"""Text fingerprints as bottom-k sketches of shingle hashes, in built-in functions only.

A sketch holds the ``SIZE`` smallest distinct hashes of a text's word shingles. The smallest
hashes of a union follow from the sketches of its parts, so sketches merge exactly, and two
sketches estimate how alike their texts are, how much of one lies in the other, and how many
distinct shingles each has. A sketch below its full size holds every hash, and its estimates
are exact.

Defined cases: a null text counts as empty; a text without words has an empty sketch; one
with fewer words than a shingle has a single hash of all its words; two empty sketches are
alike (1.0), and an empty one is contained in any other; equal texts have equal sketches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SIZE = 128
SHINGLE_WORDS = 5
WHITE_SPACE = " \t\n\x0b\f\r"


def with_sketch(df: DataFrame, text_col: str, name: str, size: int = SIZE,
                shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``df`` with the sketch of a text column, an ascending array of signed 64-bit hashes.

    The words are a column of their own first, so that they are split once and not once for
    each shingle.
    """
    words = f"_words_of_{name}"
    trimmed = F.btrim(F.coalesce(F.col(text_col), F.lit("")), F.lit(WHITE_SPACE))
    split = df.withColumn(words, F.when(trimmed != "", F.split(trimmed, r"[\x20\x09-\x0D]+"))
                          .otherwise(F.array().cast("array<string>")))
    later = [lambda i, n=n: F.get(F.col(words), i + n) for n in range(1, shingle_words)]
    hashes = F.transform(words, lambda w, i: F.xxhash64(w, *[at(i) for at in later]))
    whole = F.slice(hashes, F.lit(1), F.greatest(F.size(words) - (shingle_words - 1), F.lit(1)))
    return split.withColumn(name, bottom(whole, size)).drop(words)


def bottom(hashes: Column, size: int = SIZE) -> Column:
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, size)


def merged(a: Column, b: Column, size: int = SIZE) -> Column:
    """The sketch of two parts together."""
    return bottom(F.concat(a, b), size)


def merge_parts(parts: DataFrame, key_col: str, sketch_col: str, size: int = SIZE) -> DataFrame:
    """One sketch for each key, from any number of parts. Each task passes on at most
    ``size`` hashes of a key."""
    order = Window.partitionBy(key_col).orderBy("hash")
    hashes = parts.select(key_col, F.explode_outer(sketch_col).alias("hash")).distinct()
    smallest = hashes.withColumn("place", F.row_number().over(order)).where(F.col("place") <= size)
    return smallest.groupBy(key_col).agg(F.sort_array(F.collect_list("hash")).alias(sketch_col))


def distinct_shingles(sketch: Column, size: int = SIZE) -> Column:
    """The estimated number of distinct shingles."""
    largest = (F.element_at(sketch, -1).cast("double") + 2.0 ** 63) / 2.0 ** 64
    return F.when(F.size(sketch) < size, F.size(sketch).cast("double")).otherwise((size - 1) / largest)


def resemblance(a: Column, b: Column, size: int = SIZE) -> Column:
    """The estimated share of the shingles of both texts that they have in common."""
    union = merged(a, b, size)
    common = F.size(F.array_intersect(F.array_intersect(a, b), union))
    return F.when(F.size(union) == 0, 1.0).otherwise(common / F.size(union))


def containment(a: Column, b: Column, size: int = SIZE) -> Column:
    """The estimated share of the shingles of ``a`` that ``b`` has."""
    common = resemblance(a, b, size) * distinct_shingles(merged(a, b, size), size)
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(F.lit(1.0), common / distinct_shingles(a, size)))


def as_text(sketch: Column) -> Column:
    """The sketch in hexadecimal digits, 16 for each hash."""
    return F.lower(F.array_join(F.transform(sketch, lambda h: F.lpad(F.hex(h), 16, "0")), ""))
