"""Finding credentials in texts with built-in Spark functions only.

Three patterns find assignments such as ``password = ...``, access keys and long
hexadecimal strings. A battery of randomness tests adds strings that no pattern names. Each
run of encoding characters that mixes letters and digits is a candidate. Its encoding is
inferred from its characters, and its symbols are tested against uniform draws from that
alphabet: chi-squared counts, runs above and below the middle, and correlation of
neighbours. Keys look like uniform draws; identifiers, paths and words don't. A candidate that
a pattern covers in part is tested whole, and so is what the pattern leaves of it.

Candidates are dismissed as ordinary text under a false-discovery limit (Benjamini and
Hochberg): at most a share ``rate`` of what is dismissed should be truly random. Short
strings give weaker evidence than long ones, so every length class has its own cut-off,
taken from a histogram of p-values over all texts whose size doesn't depend on the data.

Spans are in code points with an exclusive end. Defined cases: a null text counts as empty
and has no spans; a null stays null when redacted; spans may overlap across kinds; equal
rows get equal spans; an empty table gives an empty result and dismisses nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Kind, pattern, the group whose length counts, and the least length that counts.
PATTERNS = [
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    ("access", r"AKIA[A-Z0-9]{14,}", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),
]
CANDIDATE = r"[A-Za-z0-9+/_-]{20,}"
# Encodings by the pattern that all of a string's characters fit, tried in order.
ENCODINGS = [
    (r"^([0-9a-f]+|[0-9A-F]+)$", "0123456789abcdef"),
    (r"^[A-Z2-7]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"),
    (r"", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"),
]
SPAN = "array<struct<start:int,end:int,kind:int,value:string>>"
P_BINS = 2000
BLOCK = 128  # spans handled together, so that long lists aren't copied for each of them


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _blocks(items: Column) -> Column:
    """An array cut into arrays of up to ``BLOCK`` items."""
    return F.when(F.size(items) > 0, F.transform(
        F.sequence(F.lit(1), F.size(items), F.lit(BLOCK)), lambda at: F.slice(items, at, F.lit(BLOCK)))).otherwise(F.array())


def _scanned(items: Column, first: Column, step: Callable[[Column, Column], tuple[Column, Column]],
             none: Column) -> Column:
    """Go through ``items`` in order with a state. ``step(state, item)`` gives the next state and
    an array, and the result is all those arrays joined; ``none`` is an empty one."""
    def one(s: Column, x: Column) -> Column:
        state, out = step(s["state"], x)
        return F.struct(state.alias("state"), F.concat(s["out"], out).alias("out"))

    def block(s: Column, xs: Column) -> Column:
        inner = F.aggregate(xs, F.struct(s["state"].alias("state"), none.alias("out")), one)
        return _once(inner, lambda r: F.struct(r["state"].alias("state"), F.concat(s["out"], F.array(r["out"])).alias("out")))

    start = F.struct(first.alias("state"), F.slice(F.array(none), 1, 0).alias("out"))
    return _once(items, lambda xs: F.aggregate(_blocks(xs), start, block, lambda s: F.flatten(s["out"])))


def _found(text: Column, pattern: str, group: int) -> Column:
    """The matches of a pattern, each with the text before it (``gap``) and a group; the last
    item is the text after them."""
    return F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
                        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"))


def _matches(text: Column, pattern: str, kind: int, group: int, least: int) -> Column:
    """The matches of a pattern as spans, leftmost first and not overlapping. Their places
    follow from the lengths of the matches and of what lies between them."""
    none = F.array().cast(SPAN)

    def step(at: Column, x: Column) -> tuple[Column, Column]:
        begin = at + F.length(x["gap"])
        end = begin + F.coalesce(F.length(x["match"]), F.lit(0))
        span = F.array(F.struct(begin.alias("start"), end.alias("end"), F.lit(kind).alias("kind"),
                                x["match"].alias("value"))).cast(SPAN)
        return end, F.when(F.length(x["value"]) >= least, span).otherwise(none)

    return F.when(text.rlike(pattern), _scanned(_found(text, pattern, group), F.lit(0), step, none)).otherwise(none)


def _without_patterns(text: Column) -> Column:
    """The text with spaces in place of what the patterns find."""
    for _, pattern, group, least in PATTERNS:
        def cleared(whole: Column) -> Column:
            hidden = lambda x: F.when(F.length(x["value"]) >= least, F.repeat(F.lit(" "), F.length(x["match"]))).otherwise(
                F.coalesce(x["match"], F.lit("")))
            return F.array_join(F.transform(_found(whole, pattern, group), lambda x: F.concat(x["gap"], hidden(x))), "")

        text = _once(text, cleared)
    return text


def pattern_spans(text: Column) -> Column:
    """The spans of ``PATTERNS``; ``kind`` is the position in that list."""
    text = F.coalesce(text, F.lit(""))
    return F.array_sort(F.concat(*[_matches(text, p, k, g, n) for k, (_, p, g, n) in enumerate(PATTERNS)]))


def _upper_tail(z: Column) -> Column:
    """The normal distribution's upper tail, by a logistic curve that is within 0.0002 of it."""
    z = F.greatest(F.lit(-9.0), F.least(F.lit(9.0), z))
    return 1 / (1 + F.exp(1.5976 * z + 0.07056 * z * z * z))


def _randomness(value: Column, alphabet: str) -> Column:
    """The p-value of ``value`` as uniform draws from an alphabet: three times the smallest
    of the three tests' p-values. Every step is linear in the length."""
    size, n = len(alphabet), F.length(value).cast("double")
    squares = F.aggregate(
        F.transform(F.array(*map(F.lit, alphabet)), lambda a: n - F.length(F.replace(value, a, F.lit("")))),
        F.lit(0.0), lambda total, count: total + count * count)
    free = size - 1.0
    chi = (squares * size / n - n) / free
    uniform = _upper_tail((F.pow(F.greatest(chi, F.lit(0.0)), F.lit(1 / 3)) - (1 - 2 / (9 * free)))
                          / (2 / (9 * free)) ** 0.5)

    halves = F.translate(value, alphabet, "l" * (size // 2) + "h" * (size // 2))
    runs = F.length(F.regexp_replace(halves, r"(.)\1+", "$1"))
    low = F.length(F.replace(halves, F.lit("h"), F.lit("")))
    mean = 2 * low * (n - low) / n + 1
    deviation = F.sqrt(F.greatest((mean - 1) * (mean - 2) / (n - 1), F.lit(0.25)))
    in_runs = 2 * _upper_tail(F.abs(runs - mean) / deviation)

    codes = F.transform(F.split(value, "(?!^)"), lambda c: F.instr(F.lit(alphabet), c) - (size + 1) / 2)
    pairs = F.zip_with(codes, F.slice(codes, 2, F.greatest(F.size(codes) - 1, F.lit(1))), lambda a, b: a * b)
    total = lambda xs: F.aggregate(xs, F.lit(0.0), lambda s, x: s + F.coalesce(x, F.lit(0.0)))
    variance = (size * size - 1) / 12
    serial = 2 * _upper_tail(F.abs(total(pairs)) / (variance * F.sqrt(n - 1)))
    return F.least(F.lit(1.0), 3 * F.least(uniform, in_runs, serial))


def candidates(text: Column) -> Column:
    """Strings that could be keys: ``start, end, p, length_class``."""
    text, kind = F.coalesce(text, F.lit("")), len(PATTERNS)
    named = F.lit(False)
    for _, pattern, *_ in PATTERNS:
        named = named | text.rlike(pattern)
    left_over = F.when(named, _matches(_without_patterns(text), CANDIDATE, kind, 0, 20)).otherwise(F.array().cast(SPAN))
    both = F.array_sort(F.concat(_matches(text, CANDIDATE, kind, 0, 20), left_over))
    spans = _once(both, lambda xs: F.filter(xs, lambda x, n: (n == 0) | (F.get(xs, n - 1) != x)))
    mixed = F.filter(spans, lambda s: s["value"].rlike("[0-9]") & s["value"].rlike("[A-Za-z]"))

    def tested(s: Column) -> Column:
        (hexadecimal, base16), (upper, base32), (_, base64) = ENCODINGS
        value = s["value"]
        p = (F.when(value.rlike(hexadecimal), _randomness(F.lower(value), base16))
             .when(value.rlike(upper), _randomness(value, base32))
             .otherwise(_randomness(F.translate(value, "-_", "+/"), base64)))
        return F.struct(s["start"].alias("start"), s["end"].alias("end"), p.alias("p"),
                        F.floor(F.log2(F.length(value).cast("double")) * 2).cast("int").alias("length_class"))

    return F.transform(mixed, tested)


def dismissal_limits(docs: DataFrame, text_col: str = "text", rate: float = 0.05) -> dict[int, float]:
    """By length class, the p-value up to which candidates are ordinary text, from the
    candidates of all texts."""
    found = docs.select(F.explode(candidates(F.col(text_col))).alias("c")).select("c.*")
    # Even steps of log p, so that small p-values are told apart.
    step = F.least(F.lit(P_BINS), F.ceil(-F.log(F.greatest("p", F.lit(1e-20))) * (P_BINS / 46.1))).cast("int")
    bins = found.groupBy("length_class", step.alias("bin")).agg(
        F.count(F.lit(1)).alias("n"), F.max("p").alias("p"))
    up = Window.partitionBy("length_class").orderBy(F.col("bin").desc())
    ranked = bins.select("length_class", "p", F.sum("n").over(up).alias("rank"),
                         F.sum("n").over(Window.partitionBy("length_class")).alias("all"))
    limits = ranked.where(F.col("p") <= F.col("rank") * rate / F.col("all"))
    return {r["length_class"]: r["p"] for r in limits.groupBy("length_class").agg(F.max("p").alias("p")).collect()}


def secret_spans(text: Column, limits: dict[int, float]) -> Column:
    """All spans as ``start, end, kind``, in that order; kind names are in ``kind_name``.
    Random strings inside a pattern's span or a longer random string are not repeated."""
    table = F.create_map(*[F.lit(x) for pair in limits.items() for x in pair]) if limits else None

    def ordinary(c: Column) -> Column:
        return F.lit(False) if table is None else F.coalesce(c["p"] <= table[c["length_class"]], F.lit(False))

    def kept(reach: Column, x: Column) -> tuple[Column, Column]:
        # Spans come by start, longer ones first, so one that ends within reach lies in another.
        span = F.array(F.struct(x["start"].alias("start"), x["end"].alias("end"), x["kind"].alias("kind")))
        inside = (x["kind"] == len(PATTERNS)) & (x["end"] <= reach)
        return F.greatest(reach, x["end"]), F.when(inside, none).otherwise(span)

    none = F.array().cast("array<struct<start:int,end:int,kind:int>>")
    random = F.filter(candidates(text), lambda c: ~ordinary(c))
    placed = lambda s, kind: F.struct(s["start"].alias("start"), (-s["end"]).alias("back"), kind.alias("kind"), s["end"].alias("end"))
    spans = F.array_sort(F.concat(F.transform(pattern_spans(text), lambda s: placed(s, s["kind"])),
                                  F.transform(random, lambda s: placed(s, F.lit(len(PATTERNS))))))
    return F.array_sort(_scanned(spans, F.lit(-1), kept, none))


def span_list(spans: Column) -> Column:
    """Spans as text: ``kind:start:end`` by start and then kind, joined by commas."""
    names = F.array(*[F.lit(k) for k, *_ in PATTERNS], F.lit("random"))
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["kind"], s["end"])))
    return F.array_join(F.transform(ordered, lambda s: F.concat_ws(
        ":", names[s["kind"]], s["start"].cast("string"), s["end"].cast("string"))), ",")


def redacted(text: Column, spans: Column, mark: str = "[SECRET]") -> Column:
    """The text with each stretch of overlapping spans replaced by a mark."""
    none = F.array().cast("array<struct<start:int,end:int,fresh:boolean>>")

    def fresh(reach: Column, s: Column) -> tuple[Column, Column]:
        # What a span adds to those before it; one that overlaps them gets no mark of its own.
        new = F.array(F.struct(F.greatest(s["start"], reach).alias("start"), s["end"].alias("end"),
                               (s["start"] >= reach).alias("fresh")))
        return F.greatest(reach, s["end"]), F.when(s["end"] > reach, new).otherwise(none)

    def replaced(parts: Column) -> Column:
        end_of = lambda n: F.coalesce(F.get(parts, n)["end"], F.lit(0))
        blocks = F.transform(_blocks(parts), lambda xs, n: F.struct(xs.alias("xs"), end_of(n * BLOCK - 1).alias("from")))

        def block(b: Column) -> Column:
            # Each block cuts its own stretch out of the text, as finding a place takes time.
            stretch = F.substring(text, b["from"] + 1, F.element_at(b["xs"], -1)["end"] - b["from"])
            return _once(stretch, lambda own: F.array_join(F.transform(b["xs"], lambda x, n: _once(
                F.coalesce(F.get(b["xs"], n - 1)["end"], b["from"]), lambda before: F.concat(
                    F.substring(own, before - b["from"] + 1, x["start"] - before),
                    F.when(x["fresh"], mark).otherwise("")))), ""))

        rest = F.substring(text, F.element_at(parts, -1)["end"] + 1, F.length(text))
        return F.concat(F.array_join(F.transform(blocks, block), ""), rest)

    return F.when(F.size(spans) > 0, _once(_scanned(spans, F.lit(0), fresh, none), replaced)).otherwise(text)
