"""Secret scans against the rules written out plainly; all credentials are random text made up for the test."""

import hashlib
import random
import re

from arbor.llm import secret_scan as S

RULES = {
    "assign": (re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A), 2, 6),
    "access": (re.compile("AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile("[0-9a-f]+"), 0, 24),
}


def plain_spans(text: str) -> list[str]:
    found = [(m.start(), i, f"{kind}:{m.start()}:{m.end()}") for i, (kind, (rule, group, least)) in enumerate(RULES.items())
             for m in rule.finditer(text) if len(m[group]) >= least]
    return [span for *_, span in sorted(found)]


def key(rng, letters="0123456789abcdef", n=40):
    return "".join(rng.choices(letters, k=n))


def test_rules_and_learned_formats(spark):
    rng = random.Random(2)
    texts = [f"The {w} = '{key(rng)}' and number {key(rng, '0123456789', 16)}." for w in ("token", "API_KEY", "paſswd") * 40]
    texts += [
        None, "", "token: short", "é é toKen=AKIA" + "A1" * 9 + " end", "AKIA" * 6, "secret" * 4000 + "  :  \"abcdef\"",
        "f" * 23, "f" * 24 + "g" + "0" * 30, "================================", "apikey" + " " * 5000,
        "see " + key(rng, "0123456789abcdef").upper(), "an ordinary-sentence_with/long.words-in.it",
        "password = " + "x" * 100_000,
    ]
    documents = spark.createDataFrame([(i, t, "") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    rows = {r["doc_id"]: r for r in S.scan_report(documents).collect()}
    assert len(rows) == len(texts)
    learned = {}
    for i, text in enumerate(texts):
        expected = plain_spans(text or "")
        spans = [s for s in rows[i]["spans"].split(",") if s]
        learned[i] = [s for s in spans if s.startswith(S.LEARNED)]
        assert [s for s in spans if s not in learned[i]] == expected
        assert rows[i]["base_sha256"] == hashlib.sha256(",".join(expected).encode()).hexdigest()
        assert [rows[i][f"n_{k}"] for k in RULES] == [sum(s.startswith(k) for s in expected) for k in RULES]
    del learned[texts.index("f" * 23)]  # too short for the rule, but close to its format
    assert not any(learned.values())  # capital letters were never labelled, numbers are no keys

    # A few labelled keys with capitals teach that format; ordinary runs stay alone.
    more = [(1000 + i, "token=" + key(rng).upper(), "") for i in range(30)]
    again = {r["doc_id"]: r["spans"] for r in S.scan_report(documents.unionAll(spark.createDataFrame(more, documents.schema))).collect()}
    at = next(i for i, t in enumerate(texts) if t and t.startswith("see "))
    assert again[at] == "format:4:44"
    assert [i for i in learned if S.LEARNED in again[i]] == [at]


def test_nothing_to_learn_from(spark):
    documents = spark.createDataFrame([(1, "long_words_only/in.this.text")], "doc_id long, text string")
    assert S.scan_report(documents).first()["spans"] == ""
    assert S.scan_report(documents.limit(0)).collect() == []


def test_automaton_tells_held_out_formats_apart():
    rng = random.Random(1)
    hexes, words = ([make() for _ in range(600)] for make in (
        lambda: key(rng), lambda: "".join(rng.choices(["ti", "on", "er", "the", "an"], k=20))[:40]))
    by_hex, by_words = S.FormatAutomaton(hexes[:300]), S.FormatAutomaton(words[:300])
    right = sum(by_hex.log_likelihood(v) > by_words.log_likelihood(v) for v in hexes[300:])
    right += sum(by_hex.log_likelihood(v) < by_words.log_likelihood(v) for v in words[300:])
    assert right == 600
