"""Scalar column expressions.

Everything here returns a ``Column`` built from ``pyspark.sql.functions`` so that it
stays inside whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Raw class text of the label file, after trimming and lower-casing, and the integer
# label each stands for: '1' illicit, '2' licit, 'unknown' not yet labelled.
CLASS_CODES = {"1": 1, "2": 0, "unknown": 2}

# Readable names of the raw class text.
CLASS_NAMES = {"1": "illicit", "2": "licit", "unknown": "unknown"}

# ASCII white space trimmed around class text: space, tab, newline, vertical tab,
# form feed and carriage return (Java's ``\s``).
_EDGE_SPACE = r"^\s+|\s+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalized_class(c: Column | str) -> Column:
    """Class text trimmed of surrounding white space (tabs included) and lower-cased."""
    return F.lower(F.regexp_replace(_col(c), _EDGE_SPACE, ""))


def class_code(c: Column | str) -> Column:
    """Integer label of raw class text: 1 illicit, 0 licit, 2 unknown, null if invalid."""
    norm = normalized_class(c)
    expr = None
    for text, code in CLASS_CODES.items():
        expr = (F.when(norm == text, F.lit(code)) if expr is None
                else expr.when(norm == text, F.lit(code)))
    return expr.otherwise(F.lit(None).cast("int")).cast("int")


def class_name(c: Column | str) -> Column:
    """Readable class name of raw class text, null if the text is not a valid class."""
    norm = normalized_class(c)
    expr = None
    for text, name in CLASS_NAMES.items():
        expr = (F.when(norm == text, F.lit(name)) if expr is None
                else expr.when(norm == text, F.lit(name)))
    return expr.otherwise(F.lit(None).cast("string"))


def ratio(num: Column | str, den: Column | str, zero: float | None = 0.0) -> Column:
    """``num / den`` as a double; ``zero`` (default 0) when the denominator is 0.

    ``try_divide`` keeps ANSI mode from raising on a zero denominator.
    """
    q = F.try_divide(_col(num).cast("double"), _col(den).cast("double"))
    if zero is None:
        return q
    return F.when(_col(den) == 0, F.lit(zero)).otherwise(q)


def f1_expr(tp: Column | str, fp: Column | str, fn: Column | str) -> Column:
    """Harmonic mean of precision and recall as ``2tp / (2tp + fp + fn)``, 0 on 0/0."""
    return ratio(2 * _col(tp), 2 * _col(tp) + _col(fp) + _col(fn))


def ordered_key(x: Column | str) -> Column:
    """A BIGINT that never decreases as the double ``x`` grows, distinct for distinct
    finite doubles of magnitude at least 2^-1000.

    It is the binary exponent and the 52 mantissa bits of ``|x|``, packed the way IEEE
    754 lays them out, and negated for negative values. Keys are used to cut an ordered
    column into cells of at most 2^20 distinct values for two-level running totals.
    Values below 2^-1000 in magnitude share the key 0.
    """
    v = _col(x).cast("double")
    a = F.abs(v)
    e0 = F.floor(F.log2(a))
    # log2 may be off by one next to a power of two; correct it exactly.
    e1 = (F.when(F.pow(F.lit(2.0), e0) > a, e0 - 1)
          .when(F.pow(F.lit(2.0), e0 + 1) <= a, e0 + 1)
          .otherwise(e0))
    mant = F.floor((a / F.pow(F.lit(2.0), e1) - 1.0) * F.lit(float(2 ** 52)))
    packed = ((e1 + 1023).cast("long") * F.lit(2 ** 52) + mant.cast("long"))
    packed = F.when(a < F.lit(2.0 ** -1000), F.lit(0).cast("long")).otherwise(packed)
    return F.when(v < 0, -packed).otherwise(packed).cast("long")


def row_fingerprint(columns: list[str]) -> tuple[Column, Column]:
    """Two independent 64-bit hashes of a whole row, together a 128-bit fingerprint.

    Each column enters with its null flag, so a null in one position never hashes like
    a null in another; -0.0 hashes like 0.0, as equality treats them. Two different rows
    share a fingerprint with chance about 2^-128 per pair.
    """
    parts = []
    for c in columns:
        parts += [F.col(c).isNull(), F.col(c)]
    return F.xxhash64(*parts), F.xxhash64(F.lit(0x5BD1E995), *parts)
