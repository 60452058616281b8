"""BPE, language model, toxicity, sketches, near-duplicates: small rows made up for the tests."""

import base64
import hashlib
import math
import os
import random
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from arbor.llm import bpe, lattice_model, near_duplicates, paragraph_sketch, toxicity

TOKENIZERS = os.environ["TOKENIZER_DIR"]
# Odd texts: null, empty, white space only, one long run, other scripts, broken spacing.
ODD = [None, "", " \n\t ", "a" * 5000, "中文 字符 🙂", "it's  what they'll   say\n\n", "ab" * 3000 + " 12345678901234567890"]


@pytest.fixture(scope="module")
def reference():
    with open(os.path.join(TOKENIZERS, bpe.DEFAULT_RANKS), "rb") as f:
        ranks = bpe.read_ranks(f.read())
    return ranks, tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_encoding_equals_the_plain_tokenizer(spark, reference):
    rows = list(enumerate(ODD + [ODD[4]]))
    ranks = bpe.load_rank_file(spark)
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("ids", F.lit("clash"))
    done = docs.withColumn("ids", bpe.encode(F.col("text"), ranks)).withColumn("back", bpe.decode(F.col("ids"), ranks))
    for row in done.collect():
        text = row.text or ""
        assert row.ids == reference[1].encode_ordinary(text)
        assert bytes(row.back).decode() == text


def test_joined_halves_equal_direct_merging(reference):
    tokenizer, rng = bpe.TreeTokenizer(reference[0]), random.Random(3)
    for _ in range(300):
        piece = "".join(rng.choice(rng.choice(["ab", "aaaab", "éèê", "theand"])) for _ in range(rng.randint(1, 400))).encode()
        assert tokenizer.encode_piece(piece) == reference[1]._core_bpe.encode_single_piece(piece)
    assert tokenizer.decode(list(range(200)) * 1000) == b"".join(tokenizer.tokens[:200]) * 1000


def brute_force_spelling(word, pieces):
    text = "▁" + word

    def ways(at):
        if at == len(text):
            return 1.0
        total = math.exp(pieces[""] * len(text[at].encode())) * ways(at + 1)
        for end in range(at + 1, len(text) + 1):
            if text[at:end] in pieces:
                total += math.exp(pieces[text[at:end]]) * ways(end)
        return total

    return math.log(ways(0))


def test_spelling_sums_over_all_segmentations():
    pieces = lattice_model.read_pieces(os.path.join(TOKENIZERS, lattice_model.DEFAULT_VOCABULARY))
    for word in ("the", "station", "qzx", "é"):
        assert lattice_model.spell(word, pieces) == pytest.approx(brute_force_spelling(word, pieces))
        best = lattice_model.best_pieces(word, pieces)
        assert sum(pieces[p] for p in best) <= lattice_model.spell(word, pieces) + 1e-9


@pytest.mark.parametrize("shared", [0, 3, 400_000])
def test_language_model_scores(spark, monkeypatch, shared):
    monkeypatch.setattr(lattice_model, "SHARED_WORDS", shared)
    texts = ["the cat The dog", "the cat sat", "le chat", None, "", "unseen wordly\tcat", "x" * 3000, "the cat sat"]
    rows = [(i, t, "fr" if t == "le chat" else "en" if i else None, i not in (5, 6)) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, learn boolean")
    path = os.path.join(TOKENIZERS, lattice_model.DEFAULT_VOCABULARY)
    found = {r.doc_id: r for r in lattice_model.score_texts(docs, path).collect()}
    tokens = {i: lattice_model.words_of(t) for i, t in enumerate(texts)}
    counts = Counter(w for i, words in tokens.items() if rows[i][3] for w in words)
    total = sum(counts.values())
    assert len(found) == len(rows)
    for i, words in tokens.items():
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)
        assert found[i].base_score == pytest.approx(base)
        assert (found[i].n_tokens, found[i].n_known) == (len(words), sum(counts[w] > 0 for w in words))
        assert found[i].train_tokens == total
        assert -math.inf < found[i].score < 0
    assert found[1].score == pytest.approx(found[7].score)


def test_language_model_without_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, learn boolean")
    assert lattice_model.score_texts(docs, os.path.join(TOKENIZERS, lattice_model.DEFAULT_VOCABULARY)).count() == 0


def made_up_comments(count):
    """Harmless filler words; every fourth text also holds one of two made-up insults."""
    rng = random.Random(1)
    words = [f"w{chr(97 + i)}{chr(97 + j)}" for i in range(20) for j in range(20)]
    return [
        (i, " ".join(rng.choices(words, k=30) + (["blorf", "Snark!"][i // 4 % 2:][:1] if i % 4 == 0 else [])), int(i % 4 == 0))
        for i in range(count)
    ]


def test_toxicity_finds_held_out_insults(spark):
    rows = made_up_comments(400)
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(1000, None), (1001, ""), (0, rows[0][1])], "doc_id long, text string")
    labels = spark.createDataFrame([(i, toxic) for i, _, toxic in rows if i % 5] + [(1, None)], "doc_id long, toxic int")
    index = toxicity.build_index(docs, labels)
    judged = docs.select("doc_id", toxicity.score_toxicity(F.col("text"), index, spark).alias("j")).collect()
    assert len(judged) == 403
    for row in judged:
        assert (row.j.score >= 0.5) == (row.doc_id < 1000 and row.doc_id % 4 == 0)
    kept = toxicity.drop_toxic(docs.withColumn("score", F.lit(9)), labels)
    assert kept.columns == ["doc_id", "text", "score"] and kept.count() == 302


def test_nearest_examples_equal_a_full_scan():
    rng = random.Random(2)
    terms = [f"t{chr(97 + i)}" for i in range(20)]
    examples = [(i, " ".join(rng.choices(terms, k=rng.randint(1, 9))), i % 2) for i in range(500)]
    index = toxicity.ExampleIndex({t: 1 + i / 5 for i, t in enumerate(terms)}, examples)
    vectors = np.zeros((len(index.ids), len(terms)))
    text_of = {i: t for i, t, _ in examples}
    for row, doc_id in enumerate(index.ids):
        places, weights = index.vector(text_of[int(doc_id)])
        vectors[row, places] = weights
    for _, text, _ in examples[:60]:
        places, weights = index.vector(text)
        query = np.zeros(len(terms))
        query[places] = weights
        best = np.sort(vectors @ query)[::-1][:10]
        assert index.nearest(places, weights, 10)[1] == pytest.approx(best)


def test_toxicity_terms_of_latin_texts_need_no_pattern(monkeypatch):
    texts = ["".join(map(chr, range(256))), "Straße_7 ÉTÉ\u00a0l'an²x\x1cÿ", *filter(None, ODD), "ǅ ÿŸ été_2"]
    expected = [toxicity.TERM.findall(text.lower()) for text in texts]
    assert [toxicity.terms_of(text) for text in texts] == expected
    monkeypatch.setattr(toxicity, "TERM", None)
    assert toxicity.terms_of(texts[1]) == expected[1]


def test_toxicity_without_labels(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.drop_toxic(docs, labels).count() == 1


def test_differing_paragraphs_are_recovered():
    rng = np.random.default_rng(4)
    left = [np.unique(rng.integers(0, 1 << 62, n, dtype=np.uint64)) for n in (0, 1, 5, 40, 700)]
    right = [np.concatenate([a[: len(a) // 2], rng.integers(0, 1 << 62, n, dtype=np.uint64)]) for a, n in zip(left, (0, 0, 3, 9, 900))]
    for a, b, changed in zip(left, right, paragraph_sketch.differing_digests(left, right)):
        assert sorted(changed.tolist()) == sorted(np.setxor1d(a, b).tolist())


def test_fingerprints_pair_each_document_with_the_next(spark):
    texts = [f"Line {i}. Something {i * 7}, more {i * 3}.\nEnd {i}." for i in range(50)]
    texts[3], texts[4], texts[5], texts[20] = None, "", "é", texts[10]
    ids = [i * i - 5 for i in range(50)]
    docs = spark.createDataFrame(list(zip(ids, texts)), "doc_id long, text string")
    for size in (5, 4096):
        rows = paragraph_sketch.with_following(docs, size).mapInArrow(
            paragraph_sketch._walk, paragraph_sketch.RESULT_SCHEMA).orderBy("doc_id").collect()
        assert [r.doc_id for r in rows] == ids
        for i, row in enumerate(rows):
            text, following = texts[i] or "", texts[(i + 1) % 50] or ""
            quarter = len(text) // 4
            edited = text[:len(text) - quarter] + following[:quarter]
            assert row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
            assert 0 <= row.near_next <= 1 and row.n_chars == len(text)
        assert rows[10].fingerprint == rows[20].fingerprint != rows[11].fingerprint
        assert base64.b64decode(rows[0].fingerprint)


def test_signatures_estimate_weighted_similarity():
    weights = np.arange(1.0, 101.0)
    shared = [
        (near_duplicates.signature(e, weights) == near_duplicates.signature(e[10:], weights[10:])).mean()
        for e in (near_duplicates.mixed(np.arange(100, dtype=np.uint64) + np.uint64(1000 * k)) for k in range(60))
    ]
    assert np.mean(shared) == pytest.approx(weights[10:].sum() / weights.sum(), abs=0.02)


def brute_force_classes(texts):
    sets = {i: set(near_duplicates.shingles(t).tolist()) for i, t in texts.items()}
    root = {i: i for i in texts}
    for a in texts:
        for b in texts:
            both = len(sets[a] | sets[b])
            if a < b and root[a] != root[b] and (not both or len(sets[a] & sets[b]) >= 0.8 * both):
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    return root


def test_near_duplicate_classes_equal_brute_force(spark):
    rng, texts = random.Random(6), {}
    vocabulary = [f"v{i}" for i in range(3000)]
    for group in range(12):
        base = rng.choices(vocabulary, k=80)
        for _ in range(rng.choice([1, 2, 15])):
            copy = list(base)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(80)] = rng.choice(vocabulary)
            texts[len(texts)] = " ".join(copy)
    for text in (None, "", "two words", "two  words", "two words"):
        texts[len(texts)] = text
    docs = spark.createDataFrame([*texts.items(), (0, texts[0]), (None, "no id")], "doc_id long, text string")
    found = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert found == brute_force_classes(texts)
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.count() == len(set(found.values())) + 1


def test_near_duplicates_of_nothing(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, class_id long")
    assert near_duplicates.drop_near_duplicates(docs).count() == 0


def test_repeated_lines_do_not_hide_near_duplicates(spark):
    rng, texts = random.Random(8), {}
    for pair in range(8):
        body = " ".join(f"p{pair}w{i}" for i in range(304))
        line = " ".join(f"p{pair}line{rng.randrange(10**6)}" for _ in range(12))
        texts[2 * pair], texts[2 * pair + 1] = f"{body} {line} {line}", " ".join([body, *[line] * 100])
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert found == {i: i - i % 2 for i in texts}


@pytest.mark.parametrize("clauses", [1, 5, 7, 8, 9, 30])
def test_likeness_follows_the_unchanged_share_at_any_number_of_paragraphs(clauses):
    rng = random.Random(clauses)
    words = [f"w{rng.randrange(10**6)}" for _ in range(240)]
    ends = set(range(0, 180, 180 // clauses))
    text = " ".join(w + "." * (i in ends) for i, w in enumerate(words))
    edited = text[:len(text) * 3 // 4] + " ".join(f"x{i}" + "." * (i % 5 == 0) for i in range(60))
    near, = paragraph_sketch.likeness(*([paragraph_sketch.paragraph_digests(t)] for t in (text, edited)))
    assert 0.4 < near < 0.75


def test_copies_of_a_toxic_text_do_not_hide_other_insults(spark):
    # Made-up words only: one long text labelled toxic is copied often, other toxic texts hold an insult.
    rows = made_up_comments(400)
    rng = random.Random(4)
    long_text = " ".join("q" + "".join(rng.choices("abcdefgh", k=6)) for _ in range(900))
    copies = [(1000 + i, long_text, 1) for i in range(60)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows + copies], "doc_id long, text string")
    labels = spark.createDataFrame([(i, toxic) for i, _, toxic in rows + copies if i % 5], "doc_id long, toxic int")
    index = toxicity.build_index(docs, labels)
    assert (index.ids >= 1000).sum() <= 1
    judged = docs.where("doc_id < 1000").select("doc_id", toxicity.score_toxicity(F.col("text"), index, spark).alias("j"))
    assert all((r.j.score >= 0.5) == (r.doc_id % 4 == 0) for r in judged.collect())


def test_every_term_of_the_examples_has_a_weight(spark):
    rows = made_up_comments(100) + [(200, "onlyhere", 0), (201, None, 1)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, toxic) for i, _, toxic in rows], "doc_id long, toxic int")
    index = toxicity.build_index(docs, labels)
    assert set(index.places) == {t for _, text, _ in rows for t in toxicity.terms_of(text)}
    assert (index.weights > 0).all()
    # A text is likest to itself, by the full cosine over all of its terms.
    for doc_id, text, _ in rows[:20] + rows[-2:-1]:
        at, likeness = index.nearest(*index.vector(text), 1)
        assert index.ids[at[0]] == doc_id and likeness[0] == pytest.approx(1)
