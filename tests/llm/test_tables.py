"""Archives, shards, mixing, vector search and URL filter: small rows made up for the tests."""

import gzip
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from arbor.llm import mixing, sharding, url_filter, vector_search, warc


def record(number, payload, first=None):
    return warc.write_record(number, f"http://a.example/{number}", payload, warc.payload_digest(payload), len(payload), first)


def test_salvage_skips_damage_and_reports_gaps():
    # Deliberately damaged archive, made up for this test: a broken member, cut-off text, a wrong digest.
    good = [gzip.compress(record(i, b"page %d WARC/1.1\r\n" % i)) for i in range(4)]
    broken = bytearray(good[1])
    broken[40] ^= 255
    wrong = record(9, b"original").replace(b"original", b"0riginal")
    data = good[0] + bytes(broken) + good[2] + record(7, b"plain")[:-30] + record(8, b"plain") + wrong + good[3]
    rows = list(warc.salvage(data))
    assert [r["record_id"] for r in rows if "problem" not in r] == ["urn:page:0", "urn:page:2", "urn:page:8", "urn:page:3"]
    gaps = [r for r in rows if "problem" in r]
    assert len(gaps) == 3 and all(g["problem"] for g in gaps)
    covered = sorted((r["offset"], r["end"]) for r in rows)
    assert covered[0][0] == 0 and covered[-1][1] == len(data)
    assert all(a[1] == b[0] for a, b in zip(covered, covered[1:]))
    assert list(warc.salvage(b"")) == []


def test_archives_round_trip(spark, scratch):
    rows = [(1, "http://a/ b\r\n", "x"), (2, None, None), (3, "http://c", ""), (4, "http://d", "x"), (5, "http://e", "é" * 9)]
    rows.append((6, "http://f", "".join(random.Random(1).choices("abcdefghij", k=17 << 20))))
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    warc.write_archives(pages, f"{scratch}/out")
    found = {r.record_id: r for r in warc.read_archives(spark, f"{scratch}/out").collect()}
    assert len(found) == 6 and not any(r.problem for r in found.values())
    assert found["urn:page:4"].refers_to == "urn:page:1" and found["urn:page:3"].refers_to == "urn:page:2"
    assert found["urn:page:4"].payload_bytes == 1 and found["urn:page:1"].url == "http://a/%20b%0D%0A"
    assert bytes(found["urn:page:6"].payload).decode() == rows[5][2]
    assert {r.payload_digest for r in found.values()} == {warc.payload_digest((h or "").encode()) for _, _, h in rows}


def test_shards_fit_their_limit(spark):
    rows = [(i if i % 3 else None, "x" * (i % 40), "clash") for i in range(900)] + [(7, "y" * 5000, "clash"), (8, None, "clash")]
    table = spark.createDataFrame(rows, "key long, text string, shard string")
    sharded = sharding.assign_shards(table, "key", F.coalesce(F.octet_length("text"), F.lit(0)), 400).collect()
    assert len(sharded) == len(rows)
    sizes = {}
    for row in sharded:
        sizes.setdefault(row.shard, []).append(len(row.text or ""))
    assert all(sum(s) <= 400 or len([x for x in s if x]) == 1 for s in sizes.values())
    assert all(sum(sizes[r.shard]) == r.shard_bytes for r in sharded)
    names = sorted(sizes)
    assert not any(b.startswith(a) for a, b in zip(names, names[1:]))
    assert sharding.assign_shards(table.limit(0), "key", F.octet_length("text"), 400).count() == 0


def test_mix_meets_targets(spark):
    rng = random.Random(3)
    rows = [(i, rng.choice([None, "a", "a", "a", "b", "é"]), rng.choice([0, 5, 50, 400])) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long").withColumn("target", F.lit("clash"))
    taken = mixing.take_copies(docs, "doc_id", F.col("size")).collect()
    assert len(taken) == 3000
    sizes, words, targets = {}, {}, {}
    for row in taken:
        sizes[row.source] = sizes.get(row.source, 0) + row["size"]
        words[row.source] = words.get(row.source, 0) + row.copies * row["size"]
        targets[row.source] = row.target
        assert 0 <= row.copies <= 3
    order = ["a", "b", "é", None]
    weights, total, full = dict(zip(order, (5, 2, 1, 5))), sum(sizes.values()), set()
    while True:
        level = (total - sum(3 * sizes[s] for s in full)) / sum(weights[s] for s in order if s not in full)
        over = {s for s in order if s not in full and level * weights[s] > 3 * sizes[s]}
        if not over:
            break
        full |= over
    for source in order:
        assert targets[source] == pytest.approx(3 * sizes[source] if source in full else level * weights[source])
        assert words[source] == pytest.approx(targets[source], rel=0.02)
    again = mixing.take_copies(docs.repartition(7), "doc_id", F.col("size")).collect()
    assert sorted((r.doc_id, r.copies) for r in again) == sorted((r.doc_id, r.copies) for r in taken)


def test_copies_equal_a_plain_systematic_sample(spark):
    rng = random.Random(8)
    rows = [(i, rng.choice("ab"), rng.choice([0, 3, 40, 41, 900]), "kept") for i in range(500)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long, _size string")
    taken = {r["doc_id"]: r for r in mixing.take_copies(docs, "doc_id", F.col("size"), seed=3).collect()}
    hashes = {r[0]: r[1] for r in docs.select("doc_id", F.xxhash64("doc_id", F.lit(3))).collect()}
    for source in "ab":
        offset = spark.sql(f"SELECT pmod(xxhash64('+{source}', 3), {1 << 30}) / {float(1 << 30)}D").first()[0]
        own = [r for r in rows if r[1] == source]
        own.sort(key=lambda r: (int(np.floor(np.log2(r[2] + 1) * 8)), hashes[r[0]] % 1024, hashes[r[0]]))
        expected = taken[own[0][0]]["target"] / sum(r[2] for r in own)
        reached = [int(np.floor(i * expected + offset)) for i in range(len(own) + 1)]
        assert [taken[r[0]]["copies"] for r in own] == [b - a for a, b in zip(reached, reached[1:])]
    assert {r["_size"] for r in taken.values()} == {"kept"}


def test_mix_of_odd_rows(spark):
    schema = "doc_id long, text string, source string"
    rows = [(1, None, "a"), (1, None, "a"), (2, "", None), (None, "one two", "b")]
    assert mixing.mix(spark.createDataFrame(rows, schema)).where("text = 'one two'").count() == 1
    assert mixing.mix(spark.createDataFrame([], schema)).count() == 0


def test_vector_search_equals_full_scan(spark):
    rng = np.random.default_rng(2)
    vectors = rng.standard_normal((600, 24)).astype(np.float32) * rng.uniform(0.1, 3, (600, 1)).astype(np.float32)
    vectors[100:160] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1001, [0.0] * 24), (1002, [float("nan")] * 24), (1003, [float("inf")] + [1.0] * 23), (1004, [1.0, 2.0]), (5, rows[5][1])]
    odd.append((1020, [None] + [1.0] * 23))
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = {}
    for row in vector_search.nearest(table, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(row.query_id, []).append((row.vec_id, row.score))
    exact = vectors.astype(np.float64)
    assert set(found) == set(range(0, 600, 20))
    hits = 0
    for query, neighbours in found.items():
        scores = {i: float(exact[i] @ exact[query]) for i in range(600) if i != query}
        best = sorted(scores, key=lambda i: (-round(scores[i], 9), i))[:20]
        hits += len(set(best) & {i for i, _ in neighbours})
        assert all(score == pytest.approx(scores[i]) for i, score in neighbours)
    assert hits >= 0.99 * 20 * len(found)
    assert vector_search.nearest(table.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def test_url_rules_and_learned_verdicts(spark):
    # Labelled URLs made up for this test.
    labelled = [(f"http://{w}{i}.example.org/p", int(w == "pokerwin")) for w in ("pokerwin", "library", "garden") for i in range(9)]
    model = url_filter.train_url_model(spark.createDataFrame([*labelled, ("http://x", None)], "url string, label int"))
    cases = {
        "http://WWW.Example.NET/en/x?q": ("www.example.net", "/en/x", "example.net/en/", "allow"),
        "https://example.net/fr/": ("example.net", "/fr/", "net/", "block"),
        "http://notexample.com/de/": ("notexample.com", "/de/", None, "allow"),
        "http://example.com/de/#a": ("example.com", "/de/", "example.com/de/", "block"),
        "http://net": ("net", "", None, "allow"),
        "http://pokerwin77.example.org/q": ("pokerwin77.example.org", "/q", None, "block"),
        "no scheme/net/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        "": ("", "", None, "allow"),
    }
    urls = spark.createDataFrame([(u, "clash") for u in cases], "url string, host string")
    for row in url_filter.judge_urls(urls, model).collect():
        assert (row.host, row.path, row.rule, row.verdict) == cases[row.url]


def test_salvage_keeps_the_good_records_of_a_bad_member():
    # Deliberately damaged members, made up for this test: one wrong record, a cut, a flipped byte.
    rng = random.Random(5)
    records = [record(i, rng.randbytes(3000)) for i in range(6)]
    wrong = bytearray(records[2])
    wrong[-100] ^= 255
    whole = gzip.compress(b"".join([*records[:2], bytes(wrong), *records[3:]]))
    flipped = bytearray(gzip.compress(b"".join(records)))
    flipped[len(flipped) // 2] ^= 255
    last = gzip.compress(record(9, b"last"))

    def found(data):
        rows = list(warc.salvage(data))
        assert any(r.get("problem") for r in rows)
        return [int(r["record_id"].rpartition(":")[2]) for r in rows if "problem" not in r]

    assert found(whole + last) == [0, 1, 3, 4, 5, 9]
    assert found(whole[:len(whole) * 3 // 4]) == [0, 1, 3]
    assert found(whole[:len(whole) // 4] + last) == [0, 9]
    assert found(bytes(flipped) + last)[:2] == [0, 1] and found(bytes(flipped) + last)[-1] == 9
