"""The filter audit, the source divergence and the token counts against plain versions of themselves."""

import os
import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import pytest
from tokenizers import Tokenizer

from tillroll.llm import filter_audit, source_divergence, token_counts

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, count long, mask string"  # the last two only clash by name


def made_up_rows():
    """Invented texts with copies, capitals, symbols, nulls and letters beyond ASCII."""
    random.seed(4)
    pool = ["ant", "Bee", "CAT", "dog", "été", "Été", "#1", "x|y", "straße", "end."]
    texts = [" ".join(random.choices(pool[:random.randint(1, 10)], k=random.choice([3, 60, 260]))) for _ in range(60)]
    texts += random.choices(texts, k=40) + [None, "", "", " \n", None]
    rows = [(i, text, random.choice(["en", "en", "fr", None]), random.choice(["a", "b", "c", None]), 1, "m")
            for i, text in enumerate(texts)]
    return rows + [(None, texts[0], "en", "a", None, None), (None, "only here", "en", "a", None, None), rows[5], (7, texts[9], "de", "", 0, "")]


def audit_one_order_at_a_time(rows, labels):
    smallest = {}
    for doc_id, text, *_ in rows:
        if doc_id is not None:
            smallest[text or ""] = min(doc_id, smallest.get(text or "", doc_id))
    failing = []
    for doc_id, text, _, source, *_ in rows:
        text = text or ""
        words, first = WORD.findall(text), smallest.get(text)
        checks = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                  "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(set(text) & set("#$%&*|")),
                  "E": first is not None and (doc_id is None or doc_id > first)}
        failing.append((source or "", {c for c in checks if checks[c]}, labels.get(doc_id, (0, 0))))
    out, shapley = {}, Counter()
    for part in {f[0] for f in failing}:
        for order in map("".join, permutations("ABCDE")):
            left = [f for f in failing if f[0] == part]
            everyone = left
            for step, letter in enumerate(order, 1):
                gone = [f for f in left if letter in f[1]]
                left = [f for f in left if letter not in f[1]]
                shapley[part, letter] += len(gone)
                out[part, order, step] = [
                    len(left), len(gone), sum(letter in f[1] for f in everyone) - len(gone), sum(f[1] == {letter} for f in everyone),
                    sum(f[2][0] == 1 for f in gone), sum(f[2][1] == 1 for f in gone)]
    return {key: (*values, shapley[key[0], key[1][key[2] - 1]]) for key, values in out.items()}


def test_filter_audit_equals_running_every_order(spark):
    rows = made_up_rows()
    labels = {i: (i % 2, int(i % 5 == 0)) for i in range(0, 90, 3)}
    table = spark.createDataFrame([(i, *v) for i, v in labels.items()] + [(None, 1, 1), (3, 1, None)],
                                  "doc_id long, quality int, toxic int")
    found = filter_audit.audit(spark.createDataFrame(rows, SCHEMA), table).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found} == audit_one_order_at_a_time(rows, labels)
    assert len(found) == 120 * 5 * 4


def test_a_full_sketch_changes_nothing(spark, monkeypatch):
    rows = [(i, f"text {i % 40}", "en", "a", 0, "") for i in range(120)]
    docs = spark.createDataFrame(rows, SCHEMA)
    monkeypatch.setattr(filter_audit, "MAX_COUNTERS", 64)
    masks = filter_audit.failure_masks(docs, []).groupBy("mask").agg({"weight": "sum"}).collect()
    assert {tuple(r) for r in masks if r[1]} == {(0, 40), (1, 80)}


def test_the_sketch_clears_most_unique_texts_and_no_copy(spark):
    rows = [(i, f"text {i % 900}", "en", "a", 0, "") for i in range(1000)]
    hashes = spark.createDataFrame(rows, SCHEMA).selectExpr("doc_id", "xxhash64(text) AS text_hash")
    sketch = filter_audit.repeat_sketch(hashes.select("text_hash"))
    kept = {r[0] for r in hashes.where(filter_audit.maybe_repeated(hashes["text_hash"], sketch, spark)).collect()}
    assert {i for i in range(1000) if i % 900 < 100} <= kept and len(kept) < 300


def divergence_by_definition(rows, min_docs, top):
    words, docs, groups = defaultdict(Counter), defaultdict(Counter), set()
    for _, text, lang, source, *_ in rows:
        lang, source = lang or "", source or ""
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower)
        groups.add((lang, source))
        for group in ((lang, source), lang):
            words[group].update(found)
        docs[lang].update(set(found))
    out = set()
    ranked = lambda items: sorted(items, key=lambda item: (-item[1], item[0].encode()))
    for lang, source in groups:
        kept = [t for t, n in docs[lang].items() if n >= min_docs]

        def shares(group):
            size = sum(words[group][t] for t in kept) + 2 * len(kept)
            return {t: 1 + 1_000_000_000 * (words[group][t] + 2) // size for t in kept}
        mine, usual = shares((lang, source)), shares(lang)
        differ = lambda p, q: (p - q) ** 2 // (p + q)
        pairs = [(other, sum(differ(mine[t], theirs[t]) for t in kept)) for of, other in groups if of == lang and other != source
                 for theirs in [shares((lang, other))]]
        typical = [(t, differ(mine[t], usual[t])) for t in kept if words[lang, source][t] and mine[t] > usual[t]]
        out |= {(lang, source, "pair", item, value, rank) for rank, (item, value) in enumerate(ranked(pairs), 1)}
        out |= {(lang, source, "term", item, value, rank) for rank, (item, value) in enumerate(ranked(typical)[:top], 1)}
    return out


@pytest.mark.parametrize("held, block", [(400_000, 500_000), (3, 2)])
def test_divergence_equals_its_definition(spark, monkeypatch, held, block):
    monkeypatch.setattr(source_divergence, "BLOCK_COUNTS", block)
    monkeypatch.setattr(source_divergence, "HELD_TERMS", held)
    rows = made_up_rows()
    found = source_divergence.divergence(spark.createDataFrame(rows, SCHEMA), min_docs=4, top=3).collect()
    assert set(map(tuple, found)) == divergence_by_definition(rows, 4, 3) and len(found) == len(set(found))


@pytest.fixture(scope="module")
def byte_tokenizer():
    return token_counts.read_definition(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


@pytest.mark.parametrize("chunk, overlap", [(token_counts.CHUNK, token_counts.OVERLAP), (40, 4), (17, 16), (100, 1)])
def test_spliced_counts_equal_whole_texts(byte_tokenizer, chunk, overlap):
    pool = ["word", " ", "  ", "\n", "'s", "'ll", "<|endoftext|>", "<|endof", "text|>", "日本", "é", "\x1c", "\x85", "123", "!!", "a" * 40,
            " " * 30, "😀", "'"]
    random.seed(chunk)
    texts = ["", *("".join(random.choices(pool, k=random.randint(1, 60))) for _ in range(400))]
    whole = [len(e) for e in Tokenizer.from_str(byte_tokenizer).encode_batch(texts, add_special_tokens=False)]
    assert token_counts.TokenCounter(byte_tokenizer, chunk, overlap).counts(texts) == whole


def test_a_huge_text_without_any_boundary(byte_tokenizer):
    text = "ab" * 100_000
    assert token_counts.TokenCounter(byte_tokenizer).counts([text]) == [len(Tokenizer.from_str(byte_tokenizer).encode(text))]


def test_other_tokenizers_get_whole_texts():
    definition = token_counts.read_definition(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    counter = token_counts.TokenCounter(definition, chunk=10, overlap=2)
    texts = ["One  TWO three, four", " é "]
    assert counter.counts(texts) == [len(e) for e in Tokenizer.from_str(definition).encode_batch(texts, add_special_tokens=False)]


def test_token_counts_of_a_table(spark, byte_tokenizer):
    docs = spark.createDataFrame([(0, None), (1, ""), (2, "two words"), (None, "two words")], "doc_id long, text string")
    found = docs.select("doc_id", token_counts.token_count(docs["text"], byte_tokenizer).alias("n")).collect()
    assert sorted(map(tuple, found), key=str) == [(0, 0), (1, 0), (2, 2), (None, 2)]


def test_empty_tables(spark, byte_tokenizer):
    docs = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit(docs, labels).isEmpty() and source_divergence.divergence(docs).isEmpty()
    assert docs.select(token_counts.token_count(docs["text"], byte_tokenizer)).isEmpty()
