import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from tillroll.llm import backoff_lm, mixing, quality_classifier, url_filter
from tillroll.llm.words import lower_words


@pytest.mark.parametrize("common", [1_000, 3])
def test_language_scores_equal_the_recursion_and_sum_to_one(documents, monkeypatch, common):
    monkeypatch.setattr(backoff_lm, "COMMON_WORDS", common)
    monkeypatch.setattr(backoff_lm, "COMMON_PAIRS", common)
    monkeypatch.setattr(backoff_lm, "TOKENS_PER_BUCKET", common // 3)
    texts = ["the cat sat on the mat", "the cat ate the fish", "a dog sat on the mat", "", None, "new words on the mat"]
    docs = documents(texts)
    table, totals = backoff_lm.train(docs.where("doc_id < 5"))
    found = {r.doc_id: r for r in backoff_lm.score(docs, table, totals).collect()}

    lines = [[*lower_words(t), None] for t in texts]
    words, pairs = Counter(), Counter()
    for line in lines[:5]:
        words.update(line)
        pairs.update(zip([None, *line], line))
    size = sum(words.values())
    of_words, of_pairs = (backoff_lm.discounts(Counter(c.values())) for c in (words, pairs))
    cut = lambda n, factors: n * (factors[n] if n <= backoff_lm.DISCOUNTED else 1)
    removed = sum(n - cut(n, of_words) for n in words.values())
    unknown = max(removed, 1) / (size + 1)
    alone = defaultdict(lambda: unknown, {
        w: cut(n, of_words) * (1 - unknown) / (size - removed) for w, n in words.items()})
    after = defaultdict(dict)
    for (h, w), n in pairs.items():
        after[h][w] = cut(n, of_pairs) / (words[h] + 1)
    weight = {h: (1 - sum(s.values())) / (1 - sum(alone[w] for w in s)) for h, s in after.items()}

    def probability(h, w):
        return after[h][w] if w in after.get(h, {}) else weight.get(h, 1) * alone[w]

    for h in after:
        assert sum(probability(h, w) for w in words) + weight[h] * unknown == pytest.approx(1)
    for i, line in enumerate(lines):
        assert found[i].score == pytest.approx(sum(math.log10(probability(h, w)) for h, w in zip([None, *line], line)))
        assert found[i].n_tokens == len(line) and found[i].n_known == sum(w in words for w in line)
        assert found[i].base_score == pytest.approx(sum(math.log10((words[w] + 1) / (size + len(words) + 1)) for w in line))


def test_every_row_is_scored_whatever_its_id(spark):
    rows = [(None, "a b"), (None, "a b c"), (-7, "a"), (-7, "a"), (2**60 + 1, "b c d e"), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = backoff_lm.score(docs, *backoff_lm.train(docs)).collect()
    assert Counter((r.doc_id, r.n_tokens) for r in found) == Counter((i, len((t or "").split()) + 1) for i, t in rows)
    nothing = docs.limit(0)
    assert backoff_lm.score(nothing, *backoff_lm.train(nothing)).isEmpty()
    assert [r.n_known for r in backoff_lm.score(docs.where("doc_id = 4"), *backoff_lm.train(nothing)).collect()] == [0]


def test_targets_stop_at_three_passes_and_share_the_excess(documents):
    docs = documents(["w " * 10] * 30 + ["w " * 10] * 2 + ["w " * 10] * 8, ["a"] * 30 + ["b"] * 2 + [None] * 8)
    rows = mixing.mix(docs).collect()
    target = {r.source: r.target for r in rows}
    # 400 words: b stops at 60, null at 240, and a gets the rest.
    assert target == {"a": pytest.approx(100), "b": pytest.approx(60), None: pytest.approx(240)}
    taken = Counter()
    for r in rows:
        taken[r.source] += r.takes * r.size
        assert r.takes <= 3
    assert all(abs(taken[s] - target[s]) <= 10 for s in target)
    assert sorted(map(tuple, mixing.mix(docs).collect()), key=str) == sorted(map(tuple, rows), key=str)
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.takes for r in rows)


def test_null_and_shared_ids_come_out_as_often_as_taken(spark):
    rows = [(None, "a b c", "x"), (None, "d e f", "x"), (3, "g h i", "x"), (3, "j k l", "y"), (3, "j k l", "y"), (None, "m n o", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    taken = Counter()
    for r in mixing.mix(docs).collect():
        taken[r.doc_id, r.source, r.text_hash] += r.takes
    mixed = mixing.mixed_documents(docs)
    found = Counter((r.doc_id, r.source, r.h) for r in mixed.selectExpr("*", "xxhash64(text) AS h").collect())
    assert found == +taken and mixed.count() == 6 and mixed.columns == docs.columns


def test_mix_of_nothing_and_of_empty_texts(documents):
    assert mixing.mix(documents([])).isEmpty()
    assert [r.takes for r in mixing.mix(documents(["", None])).collect()] == [0, 0]


def test_classifier_tells_held_out_documents_apart(spark, documents):
    texts = [f"plain words number {i} of {i * 7} here" if i % 2 else f"{i} !! buy {i * 7} !! now !!" for i in range(200)]
    docs = documents([*texts, None])
    labels = spark.createDataFrame([(i, i % 2) for i in range(150)] + [(200, None)], "doc_id long, quality int")
    model = quality_classifier.fit(docs, labels)
    scores = {r[0]: r[1] for r in docs.select("doc_id", quality_classifier.score(docs["text"], model)).collect()}
    assert all((scores[i] > 0.5) == bool(i % 2) for i in range(150, 200)) and 0 <= scores[200] <= 1


def test_url_rules_and_parts(spark):
    urls = ["http://A.example.NET/en/1?q", "https://x.net", "https://x.net/", "ftp://example.com/de/a#b", "no url", None,
            "http://example.org/fr/", "http://notexample.com/de/", "//example.com/de/"]
    pages = spark.createDataFrame([(i, u, "<p>example org</p>") for i, u in enumerate(urls)],
                                  "page_id long, url string, html string")
    found = {r.page_id: r for r in url_filter.judge(pages).collect()}
    assert [found[i].rule for i in range(9)] == [
        "example.net/en/", None, "net/", "example.com/de/", None, None, "org/fr/", None, None]
    assert (found[0].host, found[0].path, found[0].verdict) == ("a.example.net", "/en/1", "allow")
    assert (found[1].host, found[1].path) == ("x.net", "") and (found[4].host, found[5].path) == ("", "")
    assert found[2].verdict == found[3].verdict == "block" and found[5].verdict == "allow"


def test_names_are_cut_into_known_words(spark):
    names = spark.createDataFrame([("cheapflights",), ("zz",), ("",)], "name string")
    counts = spark.createDataFrame([("cheap", 50), ("flights", 40), ("flight", 60), ("heap", 5)], "word string, count long")
    found = {r["name"]: r["words"] for r in url_filter.segment_names(names, counts).collect()}
    assert found == {"cheapflights": ["cheap", "flights"], "zz": ["z", "z"]}


def test_sums_without_a_value_take_little_room():
    import zlib
    rng = np.random.default_rng(1)
    sums = np.zeros((5000, 7))
    sums[:, 1] = rng.normal(size=5000)
    packed = backoff_lm._packed(sums)
    assert (backoff_lm._unpacked([packed, packed], np.float64, 7) == np.concatenate((sums, sums))).all()
    assert len(zlib.compress(packed, 1)) < 1.1 * len(zlib.compress(backoff_lm._packed(sums[:, 1]), 1))
