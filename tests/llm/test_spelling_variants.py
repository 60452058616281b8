"""Spelling variants against a comparison of all words."""

import random
import re
from collections import Counter

from arbor.llm import spelling_variants as V


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def brute_force(counts: dict) -> dict:
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    forms, out = {}, {}
    for w, n in words.items():
        near = sorted((-m, v) for v, m in words.items() if one_edit(w, v))
        form = near[0][1] if near and -near[0][0] >= 2 * n else None
        forms[w], out[w] = form, [form, None, n, len(near), words.get(form)]
    for w in words:
        root = w
        while forms[root]:
            root = forms[root]
        out[w][1] = root
    return {w: tuple(v) for w, v in out.items()}


def test_acceptor_finds_every_pair_once():
    rng = random.Random(3)
    for _ in range(300):
        words = list({"".join(rng.choices("abc", k=rng.randint(0, 5))) for _ in range(rng.randint(1, 40))})
        pairs = [tuple(sorted(p)) for p in V.Acceptor(words).one_edit_pairs()]
        expected = {tuple(sorted((a, b))) for a in words for b in words if a < b and one_edit(a, b)}
        assert len(pairs) == len(set(pairs)) and set(pairs) == expected


def test_acceptor_shares_endings():
    # start, after the first letter, and one state per letter of the shared ending
    assert len(V.Acceptor([a + "nding" for a in "abcdef"]).edges) == 7


def test_groups_equal_brute_force(spark):
    rng = random.Random(4)
    words = ["".join(rng.choices("abé", k=rng.randint(4, 8))) for _ in range(700)]
    words += ["x" * 30_000 + end for end in ("", "y", "z")]
    counts = {w: rng.choice((1, 2, 3, 5, 9, 20, 45, 100)) for w in words}
    # One word in two rows, a null one, and an extra column.
    rows = [(w, n - 1, "") for w, n in counts.items()] + [(w, 1, "") for w in counts] + [(None, 9, "")]
    found = V.group_variants(spark.createDataFrame(rows, "word string, n long, form string")).collect()
    assert {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in found} == brute_force(counts)
    assert any(r["root"] not in (r["form"], r["word"]) for r in found)


def test_words_of_texts(spark):
    texts = ["ÀB-cd É×éāx", None, "", "IT it It 5it_", "KK"]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = Counter()
    for row in V.count_words(documents).collect():
        found[row["word"]] += row["n"]
    assert found == Counter({"Àb": 1, "cd": 1, "É×é": 1, "x": 1, "it": 4, "k": 1})
    assert sum(found.values()) == sum(len(re.findall("[A-Za-zÀ-ÿ]+", t or "")) for t in texts)
    assert V.group_variants(V.count_words(documents.limit(0))).collect() == []
