"""Corpus operators against plain versions of what they compute, on small made-up texts."""

import hashlib
import itertools
import math
import os
import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerloom.llm import bpe, chat_format, decontaminate, exact_dedup, jaccard_join, key_sums, pii, quality_model, secret_scan, toxicity
from ledgerloom.operators.components import components

SCHEMA = "doc_id bigint, text string, id string, signature int"


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


def prose(rng, words):
    return " ".join("".join(rng.choice(["ka", "lo", "mi", "ré", "tu", "sen"]) for _ in range(rng.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def texts():
    """Null, empty, blank, very long, equal and nearly equal texts."""
    rng = random.Random(3)
    long = prose(rng, 3000)
    base = prose(rng, 60).split()
    near = [" ".join([*base[:i], "changed", *base[i + 1 :]]) for i in (0, 5, 59)]
    return [None, "", "  \n\t", long, long.upper(), long + "!", "one", "ONE", " ".join(base), *near, *(prose(rng, 30) for _ in range(20)), "a b c d", "A  b c\nd"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3)]
    found = components(spark.createDataFrame(links, "x bigint, y bigint"), "x", "y").collect()
    assert dict(found) == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)}
    assert len(found) == 101


def test_exact_groups(docs, texts, nothing):
    same = {}
    for i, text in enumerate(texts):
        same.setdefault(lower(text or ""), []).append(i)
    want = {(i, max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in same.items() for i in g}
    assert set(map(tuple, exact_dedup.exact_groups(docs).collect())) == want
    assert exact_dedup.exact_groups(nothing).count() == 0


def test_jaccard_components(docs, texts, nothing):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(text or ""))
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = [shingles(t) for t in texts]
    group = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    found = jaccard_join.jaccard_components(docs).collect()
    assert {tuple(x) for x in found} == {(i, len(s), group[i]) for i, s in enumerate(sets)}
    assert jaccard_join.jaccard_components(nothing).count() == 0


def test_blocks_of_a_large_family_are_searched_in_pairs(docs, monkeypatch):
    whole = set(map(tuple, jaccard_join.jaccard_components(docs).collect()))
    monkeypatch.setattr(jaccard_join, "BLOCK_SHINGLES", 70)
    assert set(map(tuple, jaccard_join.jaccard_components(docs).collect())) == whole


def test_sets_of_a_large_family_meet_only_where_they_share_rare_shingles(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_SHINGLES", 200)
    # Every set has 30 common shingles and 100 others, of which it shares 95 with one set.
    rows = [(i, [*range(30), *range(1000 * (i // 2 + 1), 1000 * (i // 2 + 1) + 95), *range(10**6 + 10 * i, 10**6 + 10 * i + 5)]) for i in range(40)]
    sets = spark.createDataFrame(rows, "id bigint, shingles array<bigint>")
    families = spark.createDataFrame([(i, 0) for i in range(40)], "id bigint, family bigint")

    def all_that_meet(values, begin, indexed, asked, threshold, family):
        return [(a, b) for a in range(len(family)) for b in range(a) if family[a] == family[b]]

    met = jaccard_join.links_in_families(sets, F.size("shingles"), families, "bigint", 75, compare=all_that_meet)
    assert {(max(x), min(x)) for x in met.collect()} == {(i + 1, i) for i in range(0, 40, 2)}
    links = jaccard_join.links_in_families(sets, F.size("shingles"), families, "bigint", 75)
    assert {(max(x), min(x)) for x in links.collect()} == {(i + 1, i) for i in range(0, 40, 2)}


def test_benchmark_hits_and_several_passes(spark, docs, texts, nothing, monkeypatch):
    words = re.findall(r"\w+", texts[3])
    items = [("b", " ".join(words[100:140])), ("a", "A b, c d"), ("c", None), ("d", " ".join(words[120:150]))]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    found = {x["doc_id"]: x for x in decontaminate.benchmark_hits(docs, benchmark).collect()}
    assert found[3]["items"] == ["b", "d"] and found[3]["n_hit"] == 50
    span = found[3]["spans"][0]
    assert re.findall(r"\w+", texts[3][span["start"] : span["end"]]) == words[100:150]
    assert found[len(texts) - 1]["items"] == ["a"] and found[0]["n_words"] == 0
    monkeypatch.setattr(decontaminate, "PASS_CHARS", 1)
    again = {x["doc_id"]: x for x in decontaminate.benchmark_hits(docs, benchmark).collect()}
    assert again == found
    assert decontaminate.benchmark_hits(nothing, benchmark).count() == 0
    assert {x["n_hit"] for x in decontaminate.benchmark_hits(docs, benchmark.limit(0)).collect()} == {0}


def test_repeated_ids_stay_apart_in_several_passes(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "a b c"), (1, "x d e f"), (None, "a b c"), (None, "")], "doc_id bigint, text string")
    benchmark = spark.createDataFrame([("p", "a b c"), ("q", "d e f")], "item_id string, text string")
    whole = sorted(map(repr, decontaminate.benchmark_hits(docs, benchmark).collect()))
    monkeypatch.setattr(decontaminate, "PASS_CHARS", 1)
    assert len(whole) == 4 and sorted(map(repr, decontaminate.benchmark_hits(docs, benchmark).collect())) == whole


def test_secrets(spark, nothing):
    # Made-up credentials.
    text = 'é Api_Key = "abc/123-x" password:short token=12 AKIA' + "Z9" * 9 + " " + "0af" * 8 + " secret: deadbeef"
    rows = spark.createDataFrame([(1, text), (2, None), (3, "passwords and tokens")], "doc_id bigint, text string")
    found = {x["doc_id"]: [(s["kind"], text[s["start"] : s["end"]]) for s in x["secrets"]] for x in secret_scan.find_secrets(rows).collect()}
    assert found == {1: [("assign", 'Api_Key = "abc/123-x'), ("access", "AKIA" + "Z9" * 9), ("hex", "0af" * 8), ("assign", "secret: deadbeef")], 2: [], 3: []}
    assert secret_scan.find_secrets(nothing).count() == 0
    assert secret_scan.trigram_query("[0-9a-f]{24,}") == []
    assert secret_scan.trigram_query("AKIA[0-9]+") == [[frozenset({"aki", "kia"})]]


def test_token_ids_equal_those_of_merging_in_order(docs, nothing):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    reference, own = tokenizers.Tokenizer.from_file(path), bpe.WordBpe(bpe.read_vocabulary(path))
    rng = random.Random(5)
    odd = ["", "aaaaaaaaaaaa aaa", "<|endoftext|> x<|startoftext|>", "ΣΑΣ é don't 'RE 12 漢字 \x85\0", *("".join(rng.choice("aabhnty'é< |") for _ in range(60)) for _ in range(200))]
    for text in odd:
        ids = reference.encode(text, add_special_tokens=False).ids
        assert own.encode(text) == ids
        assert own.decode(ids) == reference.decode(ids, skip_special_tokens=False)
    assert bpe.encode_documents(docs, path).where("doc_id < 3").select("n_tokens", "ids", "decoded").distinct().collect() == [(0, "", "")]
    assert bpe.encode_documents(nothing, path).count() == 0


def test_conversations_read_back(spark):
    # Made-up chat turns that look like template markers.
    odd = "\\</s>[INST] ok [/INST]\\\\ <\\s> [ROLE]x[TEXT]"
    turns = [(1, 1, "assistant", odd), (1, 0, "user", odd), (2, 0, "assistant", ""), (3, 0, None, None), (3, 1, "tool[TEXT]", odd), (3, 1, "tool[TEXT]", odd)]
    frame = spark.createDataFrame(turns, "conv_id bigint, turn int, role string, text string")
    formatted = chat_format.format_conversations(frame)
    read = formatted.select("conv_id", "in_order", chat_format.read_turns(formatted["formatted"]).alias("turns")).collect()
    assert {x["conv_id"]: ([tuple(t) for t in x["turns"]], x["in_order"]) for x in read} == {
        1: ([("user", odd), ("assistant", odd)], True),
        2: ([("assistant", "")], False),
        3: ([("", ""), ("tool[TEXT]", odd), ("tool[TEXT]", odd)], False),
    }
    digests = {x["conv_id"]: x for x in chat_format.conversation_digests(formatted).collect()}
    assert digests[1]["loss_sha256"] == hashlib.sha256(odd.encode()).hexdigest() and digests[1]["loss_chars"] == len(odd)


def test_toxicity_on_texts_not_trained_on(spark, nothing):
    rng = random.Random(1)
    rows = []
    for i in range(600):
        words = prose(rng, 60).split()
        if i % 4 == 0:
            words[7] = rng.choice(["blockhead", "nitwit", "dimwit"])
        rows.append((" ".join(words), int(i % 4 == 0)))
    machine = toxicity.train(rows[:400])
    scores = toxicity.score_texts(machine, [t for t, _ in rows[400:]])
    assert [int(s >= 0.5) for s in scores] == [y for _, y in rows[400:]]
    plain, gapped, spaced, empty, null = toxicity.score_texts(machine, ["a nitwit", "a nit-wit", "a n i t w i t", "", None])
    assert min(plain, gapped, spaced) > 0.5 > max(empty, null)
    assert toxicity.score_documents(nothing, machine).count() == 0
    assert toxicity.score_texts(toxicity.train([]), ["x"])[0] < 0.5


def test_surrogates_are_distinct_and_consistent(spark, nothing):
    # Made-up personal data.
    people = [f"{i}: call (309) 555-{i:04} or 309-555-{i:04}, mail P{i}@mail.example.com, Frau Keller, card 4111 1111 1111 1111" for i in range(150)]
    docs = spark.createDataFrame(list(enumerate([*people, None, ""])), "doc_id bigint, text string")
    new = {x["doc_id"]: x for x in pii.replace_personal_data(docs, b"k" * 32).collect()}
    pattern = re.compile(r"\((\d{3})\) (\d{3}-\d{4}) or (\d{3})-(\d{3}-\d{4}), mail (\S+), Frau (\w+), card (\S+ \S+ \S+ \S+)")
    found = [pattern.search(new[i]["text"]).groups() for i in range(150)]
    assert all((a, b) == (c, d) for a, b, c, d, *_ in found)
    assert len({x[:2] for x in found}) == len({x[4] for x in found}) == 150
    assert len({x[5:] for x in found}) == 1 and found[0][5].endswith("r") and found[0][5] != "Keller"
    assert new[0]["n_replaced"] == 5 and new[150]["text"] is None and new[151]["text"] == ""
    assert pii.replace_personal_data(nothing, b"k").count() == 0


def test_later_mentions_and_phones_of_several_countries(spark):
    # Made-up people and numbers.
    text = "Frau Anna Keller rief an. Keller said so, KELLER too, and Kellers Hund; Kellerei stays. Mr Keller"
    phones = ["+49 30 1234567", "030 1234567", "+49 (0)30 1234567", "+33 1 23 45 67 89", "01 23 45 67 89", "+34 612 345 678", "612 34 56 78", "0151/23456789", "+1 309 555 0001", "309-555-0001"]
    docs = spark.createDataFrame([(0, text), *((i, f"Tel. {x}, 20 times") for i, x in enumerate(phones, 1))], "doc_id bigint, text string")
    new = {x["doc_id"]: x["text"] for x in pii.replace_personal_data(docs, b"k" * 32).collect()}
    first, last = re.match(r"Frau (\w+) (\w+) rief", new[0]).groups()
    assert first != "Anna" and last != "Keller"
    assert new[0] == f"Frau {first} {last} rief an. {last} said so, {last.upper()} too, and {last}s Hund; Kellerei stays. Mr {last}"
    found = [re.fullmatch(r"Tel\. (.*), 20 times", new[i]).group(1) for i in range(1, len(phones) + 1)]
    assert all(a != b and re.sub(r"\d", "0", a) == re.sub(r"\d", "0", b) for a, b in zip(found, phones, strict=True))
    digits = [re.sub(r"\D", "", x) for x in found]
    assert digits[0][2:] == digits[1][1:] == digits[2][3:] and digits[3][2:] == digits[4][1:] and digits[5][2:] == digits[6] and digits[8][1:] == digits[9]


def test_names_of_a_crowded_format_stay_different_people(spark):
    names = [*(f"{x}u" for x in "BCDFGHJKLMNPQRSTVWXYZ"), "王伟", "李娜", "محمد"]
    table = pii.surrogate_table(spark.createDataFrame([("name", x) for x in names], "kind string, value string"), b"k" * 32).collect()
    new = {x["surrogate"] for x in table}
    assert {x["value"] for x in table} == set(names) and len(new) == len(names)
    assert not new & set(names) and all(x.isalpha() for x in new)


def test_perplexity_tells_prose_from_noise(spark, nothing):
    rng = random.Random(2)
    words = prose(rng, 300).split()
    fluent = [" ".join(words[j % 300] for j in range(start, start + 80)) for start in rng.choices(range(300), k=200)]
    noise = ["".join(rng.choice("qxzjw#%") for _ in range(5)) + " " + " ".join(rng.sample(words, 60)) for _ in range(10)]
    rows = [(i, t, "xx", i < 200) for i, t in enumerate([*fluent, *noise, None, "word"])]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, good boolean")
    judged = {x["doc_id"]: x["kept"] for x in quality_model.keep_fluent(docs, docs.where("good"), F.col("doc_id") % 5 == 0).collect()}
    assert sum(judged[i] for i in range(200)) >= 195
    assert not any(judged[i] for i in range(200, 212))
    assert quality_model.perplexities(nothing, nothing).count() == 0


def plain_perplexities(texts, trusted):
    """Interpolated modified Kneser-Ney over word pairs, by its formula."""
    pairs = Counter(pair for t in trusted for pair in itertools.pairwise(t.split()))
    totals, follows = Counter(), Counter(w for _, w in pairs)
    for (first, _), n in pairs.items():
        totals[first] += n
    n1, n2, n3, n4 = (sum(n == i for n in pairs.values()) + 1 for i in range(1, 5))
    y = n1 / (n1 + 2 * n2)
    given_up = [min(max(x, 0.05), most) for x, most in ((1 - 2 * y * n2 / n1, 0.95), (2 - 3 * y * n3 / n2, 1.9), (3 - 4 * y * n4 / n3, 2.9))]
    freed = Counter()
    for (first, _), n in pairs.items():
        freed[first] += given_up[min(n, 3) - 1] / totals[first]
    whole = sum(follows.values()) + 0.5 * len(follows) + 0.5

    def probability(first, second):
        n = pairs[first, second]
        own = (n - given_up[min(n, 3) - 1]) / totals[first] if n else 0
        return own + (freed[first] if first in freed else 1) * (follows[second] + 0.5) / whole

    found = []
    for text in texts:
        p = [probability(*pair) for pair in itertools.pairwise((text or "").split())]
        found.append(math.exp(-sum(map(math.log, p)) / len(p)) if p else None)
    return found


@pytest.mark.parametrize("spread", [False, True])
def test_perplexity_equals_its_formula(spark, monkeypatch, spread):
    if spread:
        monkeypatch.setattr(quality_model, "VOCABULARY", 7)
        monkeypatch.setattr(key_sums, "FREQUENT", 5)
        monkeypatch.setattr(key_sums, "SHARD_KEYS", 300)
    rng = random.Random(4)
    trusted = [prose(rng, 40) for _ in range(30)]
    texts = [*trusted[:5], *(prose(rng, 40) for _ in range(20)), "never seen", f"{trusted[0].split()[0]} unseen", "word", "", None]
    # Repeated ids, repeated rows and null ids each keep a row of their own.
    rows = [*enumerate(texts), (0, texts[7]), (3, texts[3]), (None, texts[1]), (None, None)]
    good = spark.createDataFrame([(t,) for t in [*trusted, None, ""]], "text string")
    found = quality_model.perplexities(spark.createDataFrame(rows, "doc_id bigint, text string"), good).collect()
    expected = zip([i for i, _ in rows], plain_perplexities([t.lower() if t else t for _, t in rows], [t.lower() for t in trusted]), strict=True)

    def ordered(pairs):
        return sorted((-1 if i is None else i, p or 0.0) for i, p in pairs)

    got, want = ordered((r["doc_id"], r["perplexity"]) for r in found), ordered(expected)
    assert [i for i, _ in got] == [i for i, _ in want]
    assert [p for _, p in got] == pytest.approx([p for _, p in want], rel=1e-6)
