"""Deduplication operators against brute force on small tables with odd rows."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from txrisk.llm import exact_dedup, near_dedup, repeated_passages

WORDS = [f"w{n}" for n in range(400)]


def _texts(seed: int = 5) -> list[tuple[int, str | None]]:
    """Made-up texts: copies, copies in capitals, small edits, shared passages and empty ones."""
    draw = random.Random(seed)
    base = [" ".join(draw.choices(WORDS, k=draw.choice([3, 12, 60, 300]))) for _ in range(40)]
    passage = " ".join(draw.choices(WORDS, k=30))
    rows = base + base[:8] + [t.upper() for t in base[4:9]] + [None, "", "  \n", "one", "É é", "é É"]
    rows += [t + " end" for t in base[10:20]] + [f"{t}\n{passage} {t[:40]}" for t in base[20:30]] + [passage] * 20
    draw.shuffle(rows)
    return [(n * 3 - 50, t) for n, t in enumerate(rows)]


def test_exact_dedup_keeps_the_largest_id_of_equal_texts(docs):
    rows = _texts()
    # Of bytes, lower() changes A-Z only.
    equal: dict[bytes, list[int]] = {}
    for n, t in rows:
        equal.setdefault((t or "").encode().lower(), []).append(n)
    got = {r["doc_id"]: r for r in exact_dedup.exact_duplicates(docs(rows)).collect()}
    assert len(got) == len(rows)
    for text, ids in equal.items():
        for n in ids:
            assert (got[n]["keep_id"], got[n]["group_size"], got[n]["kept"]) == (max(ids), len(ids), n == max(ids))
            assert got[n]["text_sha256"] == hashlib.sha256(text).hexdigest()


def test_cuckoo_index_grows_and_keeps_what_is_live():
    index, live, draw = exact_dedup.CuckooIndex(buckets=2), {}, random.Random(1)
    for n in range(5000):
        digest = hashlib.sha256(str(n).encode()).digest()
        index.insert(digest, (n,))
        live[digest] = (n,)
        if n % 3 == 0:
            gone = draw.choice(list(live)) if n % 300 == 0 else digest
            assert index.delete(gone) == live.pop(gone)
            assert index.delete(gone) is None
    assert dict(index.items()) == live and index.size == len(live) and index.buckets > 2
    assert all(index.get(d) == v for d, v in live.items())


def test_index_takes_insertions_and_deletions_later(docs):
    digests = lambda rows: exact_dedup.text_digests(docs(rows))
    index = exact_dedup.live_index(digests([(1, "a"), (2, "b"), (3, "a")]))
    after = exact_dedup.live_index(digests([(4, "b"), (5, "c")]), index, removed=digests([(0, "A")]))
    assert {(r["keep_id"], r["group_size"]) for r in after.collect()} == {(4, 2), (5, 1)}


def test_near_duplicate_groups_match_all_pairs(docs):
    rows = _texts()
    prints = {n: near_dedup.simhash((t or "").encode(), 4) for n, t in rows}
    group = {n: n for n in prints}
    while True:
        now = {n: min(group[m] for m in prints if (prints[n] ^ prints[m]).bit_count() <= 4) for n in prints}
        if now == group:
            break
        group = now
    got = near_dedup.near_duplicates(docs(rows)).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == group
    assert {r["doc_id"]: r["fingerprint"] % (1 << 64) for r in got} == prints


def test_links_connect_the_same_groups_when_buckets_are_tiled(spark):
    draw = random.Random(2)
    centres = [draw.getrandbits(63) for _ in range(4)]
    prints = {c ^ sum(1 << b for b in draw.sample(range(40), draw.randint(0, 5))) for c in centres for _ in range(150)}
    table = spark.createDataFrame([(p,) for p in prints], "fingerprint long")

    def groups(links):
        root = {p: p for p in prints}
        find = lambda p: p if root[p] == p else find(root[p])
        for a, b in links:
            assert (a ^ b).bit_count() >= 1
            root[find(a)] = find(b)
        return {frozenset(q for q in prints if find(q) == r) for r in {find(p) for p in prints}}

    every = [(a, b) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= 4]
    for tile in (8, 1024):
        assert groups(near_dedup.links(table, 4, tile=tile).collect()) == groups(every)


def _without_repeated_windows(rows):
    """By id: the number of words, how many of them go, and the rest, from a set of all windows."""
    seen, expected = set(), {}
    for n, t in sorted(rows):
        words = (t or "").encode().split()
        windows = [tuple(words[k:k + 13]) for k in range(len(words) - 12)]
        gone = {k + j for k, w in enumerate(windows) if w in seen for j in range(13)}
        seen.update(windows)
        expected[n] = (len(words), len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone).decode())
    return expected


def _found(table):
    return {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept"])
            for r in repeated_passages.without_repeats(table).collect()}


def test_repeated_passages_match_a_set_of_all_windows(docs):
    rows = _texts()
    assert _found(docs(rows)) == _without_repeated_windows(rows)


def test_short_copies_next_to_each_other_are_removed(docs):
    draw, texts = random.Random(3), []
    for length in range(13, 22):
        text = " ".join(f"{length}-{w}" for w in draw.choices(WORDS, k=length))
        texts += [text, text, f"{text} {' '.join(draw.choices(WORDS, k=5))}"]
    rows = list(enumerate(texts))
    expected = _without_repeated_windows(rows)
    assert all(expected[n][1] >= 13 for n in expected if n % 3)
    assert _found(docs(rows).coalesce(1)) == expected


def test_texts_may_have_more_distinct_words_than_there_are_characters(docs):
    long = " ".join(map(str, range(1_200_000)))
    got = _found(docs([(1, long), (2, f"{long} end")]))
    assert got[1] == (1_200_000, 0, long) and got[2] == (1_200_001, 1_200_000, "end")


def test_rows_that_share_an_id_are_dealt_over_shards(spark):
    rows = [(7, f"text {n}".encode()) for n in range(300)] + [(7, b"same")] * 300
    table = spark.createDataFrame(rows, "id long, text binary")
    shards = repeated_passages.in_shards(table, 10).groupBy("shard").agg(F.count("*").alias("rows"), F.sum("copies").alias("all"))
    got = shards.collect()
    assert len(got) == 10 and max(r["rows"] for r in got) < 60 and sum(r["all"] for r in got) == 600


def test_equal_rows_all_come_back_and_do_not_remove_each_other(docs):
    text = " ".join(WORDS[:20])
    got = repeated_passages.without_repeats(docs([(None, text)] * 3 + [(7, text)] * 2 + [(None, None)] * 2)).collect()
    assert sorted(((r["doc_id"], r["n_words"], r["n_removed"]) for r in got), key=str) == [
        (7, 20, 0)] * 2 + [(None, 0, 0)] * 2 + [(None, 20, 20)] * 3


def test_empty_tables_give_empty_results(docs):
    none = docs([])
    for job in (exact_dedup.exact_duplicates, near_dedup.near_duplicates, repeated_passages.without_repeats):
        assert job(none).collect() == []


def test_null_ids_and_repeated_rows_have_defined_results(docs):
    rows = [(None, "x y"), (None, None), (7, "X y"), (7, "X y")]
    got = exact_dedup.exact_duplicates(docs(rows)).collect()
    assert sorted(((r["doc_id"], r["keep_id"], r["kept"]) for r in got), key=str) == [
        (7, 7, True), (7, 7, True), (None, 7, False), (None, None, True)]
    assert near_dedup.near_duplicates(docs(rows)).count() == repeated_passages.without_repeats(docs(rows)).count() == 4
