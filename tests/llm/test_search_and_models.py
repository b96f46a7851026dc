"""Spelling variants, ranked search and text likelihoods against plain versions, on small made-up texts."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerloom.llm import key_sums, lexical_search, spelling, suffix_tree

SCHEMA = "doc_id bigint, text string, id string, word string, n int, row string"
TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
WORD = re.compile("[^\x20\x09-\x0d]+")


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def make(spark, texts):
    """Documents with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", "y", 1, "z") for i, t in texts], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(11)
    syllables = ["ka", "lo", "mi", "ré", "tu", "sen", "Éa", "×o"]
    words = ["".join(rng.choice(syllables) for _ in range(rng.randint(1, 5))) for _ in range(250)]
    weights = [1 / (i + 1) for i in range(len(words))]
    found = [" ".join(rng.choices(words, weights, k=rng.randint(1, 120))) + rng.choice([".", "!\n", ""]) for _ in range(150)]
    odd = [None, "", " \n\t", " ".join(rng.choices(words, weights, k=20_000)), "7", found[3], found[3], found[3].upper()]
    rows = list(enumerate(found + odd))
    return rows + [rows[3], rows[3], (None, found[5])]


def edits(word, words):
    return {x for x in words if x != word and abs(len(x) - len(word)) < 2 and one_edit(*sorted((x, word), key=len))}


def one_edit(short, long):
    start = next((i for i, (a, b) in enumerate(zip(short, long)) if a != b), len(short))
    return short[start:] == long[start + 1 :] or (len(short) == len(long) and short[start + 1 :] == long[start + 1 :])


@pytest.mark.parametrize("block", [4096, 8])
def test_spelling_variants(spark, texts, monkeypatch, block):
    monkeypatch.setattr(spelling, "BLOCK_WORDS", block)
    counts = Counter(w for _, t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", lower(t)))
    words = {w: n for w, n in counts.items() if len(w) >= 4 and n >= 2}
    form, near = {}, {}
    for word, n in words.items():
        near[word] = edits(word, words)
        best = min(near[word], key=lambda x: (-words[x], x), default=None)
        form[word] = best if best and words[best] >= 2 * n else None

    def root(word):
        return root(form[word]) if form[word] else word

    expected = {(w, form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items()}
    found = spelling.spelling_variants(make(spark, texts), least_length=4, least_count=2, ratio=2).collect()
    assert len(found) == len(words) and {tuple(r) for r in found} == expected
    assert any(form.values())


def test_no_words_no_variants(spark):
    assert spelling.spelling_variants(make(spark, [(1, None), (2, "")])).isEmpty()
    assert spelling.spelling_variants(make(spark, [])).isEmpty()


@pytest.mark.parametrize("postings", [300, 1_000_000])
def test_ranked_search(spark, texts, monkeypatch, postings):
    monkeypatch.setattr(lexical_search, "SHARD_POSTINGS", postings)
    rows = [r for r in texts if r[0] is not None]
    queries = [("a", texts[0][1]), ("b", texts[3][1]), ("c", "ka KA ka lo unheard"), ("d", None), ("e", ""), ("c", "mi")]
    bags = [(i, Counter(TERM.findall(lower(t)))) for i, t in rows]
    documents, words = sum(bool(b) for _, b in bags), sum(sum(b.values()) for _, b in bags)
    holding = Counter(w for _, b in bags for w in b)
    expected = Counter()
    for item, text in queries:
        scores = defaultdict(int)
        for term, times in Counter(TERM.findall(lower(text))).items():
            weight = math.floor(1000 * math.log((2 * documents + 2) / (2 * holding[term] + 1)))
            for place, (_, bag) in enumerate(bags):
                length = 75 + 25 * sum(bag.values()) * documents // words
                scores[place] += times * weight * (1_000_000_000 * bag[term] // (1000 * bag[term] + 12 * length))
        best = sorted((-s, rows[place][0]) for place, s in scores.items() if s)[:20]
        expected.update((item, rank, doc, -s) for rank, (s, doc) in enumerate(best, 1))
    asked = spark.createDataFrame(queries, "item_id string, text string")
    found = lexical_search.search(make(spark, rows).repartition(3), asked)
    assert Counter(tuple(r) for r in found.collect()) == expected


def test_search_without_rows(spark, texts):
    asked = spark.createDataFrame([("a", "ka")], "item_id string, text string")
    assert lexical_search.search(make(spark, []), asked).isEmpty()
    assert lexical_search.search(make(spark, texts), asked.limit(0)).isEmpty()


def tree_scores(training, texts, depth):
    """The suffix tree by its definition: every context tested, probabilities by recursion."""
    tokens = [[*WORD.findall(lower(t)), None] for t in training]
    words = Counter(w for x in tokens for w in x)
    whole = sum(words.values()) + len(words) + 1
    after = defaultdict(Counter)
    for x in tokens:
        for i in range(len(x)):
            for d in range(1, min(depth, i) + 1):
                after[tuple(x[i - d : i])][x[i]] += 1
    kept = {}

    def probability(context, word):
        if not context:
            return (words[word] + 1) / whole
        lower_one = probability(context[1:], word)
        if context not in kept:
            return lower_one
        total = sum(after[context].values())
        return (max(after[context][word] - 1, 0) + len(after[context]) * lower_one) / total

    for context in sorted(after, key=len):
        seen = after[context]
        others, gain = sum(seen.values()) - 1, 0.0
        if max(seen.values()) < 2:
            continue
        for word, n in seen.items():
            p = probability(context[1:], word)
            gain += n * (math.log((n - 2) / (others * p) + len(seen) / others) if n > 1 else math.log((len(seen) - 1) / others))
        if gain > 0:
            kept[context] = True
    for text in texts:
        x = [*WORD.findall(lower(text)), None]
        yield len(x), sum(w in words for w in x), sum(math.log10((words[w] + 1) / whole) for w in x), sum(math.log10(probability(tuple(x[max(0, i - depth) : i]), w)) for i, w in enumerate(x))


@pytest.mark.parametrize("frequent", [1 << 20, 3])
def test_text_likelihoods(spark, texts, monkeypatch, frequent):
    monkeypatch.setattr(key_sums, "FREQUENT", frequent)
    docs = make(spark, texts)
    found = suffix_tree.score_texts(docs, docs.where("doc_id % 3 != 0")).collect()
    training = [t for i, t in texts if i is not None and i % 3]
    expected = sorted((-1 if i is None else i, *x) for (i, _), x in zip(texts, tree_scores(training, [t for _, t in texts], 2), strict=True))
    got = sorted((-1 if r["doc_id"] is None else r["doc_id"], r["n_tokens"], r["n_known"], r["base_score"], r["score"]) for r in found)
    assert len(got) == len(expected)
    for a, b in zip(got, expected, strict=True):
        assert a[:3] == b[:3] and a[3:] == pytest.approx(b[3:], rel=1e-6)


def test_contexts_foretell_words_of_unseen_texts(spark):
    rng = random.Random(2)
    chain = {w: rng.choices("abcdefgh", k=2) for w in "abcdefgh"}

    def walk():
        word = rng.choice("abcdefgh")
        for _ in range(60):
            yield word
            word = rng.choice(chain[word])

    docs = make(spark, [(i, " ".join(walk())) for i in range(120)])
    unseen = suffix_tree.score_texts(docs.where("doc_id >= 100"), docs.where("doc_id < 100")).collect()
    assert all(r["score"] > 0.7 * r["base_score"] for r in unseen)


def test_likelihoods_without_training(spark):
    docs = make(spark, [(1, "a b"), (2, None)])
    found = {r["doc_id"]: r for r in suffix_tree.score_texts(docs, docs.where(F.lit(False))).collect()}
    assert (found[1]["n_tokens"], found[1]["n_known"], found[2]["n_tokens"], found[2]["train_tokens"]) == (3, 0, 1, 0)
    assert suffix_tree.score_texts(docs.limit(0), docs).isEmpty()
