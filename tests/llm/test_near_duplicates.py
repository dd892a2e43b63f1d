import numpy as np
import pytest

from tillroll.llm import embedding_dedup, simhash_dedup
from tillroll.llm.components import connected_components


def groups_by_brute_force(n, linked):
    root = list(range(n))
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_components_of_a_long_chain_a_star_and_a_self_link(spark):
    chain = [(i, i + 1) for i in range(40)]
    star = [(100, 100 + i) for i in range(1, 30)]
    found = connected_components(spark.createDataFrame(chain + star + [(7, 7), (500, 500)], "a long, b long"))
    assert dict(map(tuple, found.collect())) == (
        {i: 0 for i in range(41)} | {100 + i: 100 for i in range(30)} | {500: 500})


def test_components_of_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).isEmpty()


@pytest.mark.parametrize("radius", [0, 1, 3, 6])
def test_bit_sliced_pairs_equal_brute_force(radius):
    random = np.random.default_rng(radius)
    centres = random.integers(0, 2 ** 63, 12, dtype=np.uint64)
    prints = np.repeat(centres, 25)
    for _ in range(4):
        prints ^= np.uint64(1) << random.integers(0, 64, len(prints), dtype=np.uint64)
    bucket = np.repeat([0, 1, 2, 3], [3, 1, 200, 96])
    found = {(int(a), int(b)) for i, j in simhash_dedup.close_pairs(prints, bucket, radius) for a, b in zip(i, j)}
    assert found == {(a, b) for a in range(300) for b in range(a + 1, 300)
                     if bucket[a] == bucket[b] and int(prints[a] ^ prints[b]).bit_count() <= radius}


def test_every_close_fingerprint_is_linked_also_in_split_buckets(spark, monkeypatch):
    monkeypatch.setattr(simhash_dedup, "BUCKET_ROWS", 16)
    random = np.random.default_rng(5)
    prints = [int(x) for x in np.repeat(random.integers(0, 2 ** 63, 8), 30)]
    prints = sorted({p ^ sum(1 << int(b) for b in random.integers(0, 63, 3)) for p in prints})
    linked = [(a, b) for a in range(len(prints)) for b in range(a) if (prints[a] ^ prints[b]).bit_count() <= 3]
    table = spark.createDataFrame(list(enumerate(prints)), "id long, fingerprint long")
    links = [tuple(r) for r in simhash_dedup.link_fingerprints(table).collect()]
    assert groups_by_brute_force(len(prints), links) == groups_by_brute_force(len(prints), linked)


def test_near_duplicate_documents(documents):
    long = " ".join(f"word{i}" for i in range(400))
    docs = documents([long, long + " more", "Other TEXT here", "other text here", None, "", " \n", long.upper()])
    found = {r.doc_id: r for r in simhash_dedup.near_duplicates(docs).collect()}
    assert [found[i].component_id for i in range(8)] == [0, 0, 2, 2, 4, 4, 4, 0]
    assert found[4].fingerprint == 0
    kept = simhash_dedup.keep_one_of_each(docs.union(docs))
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2, 4] and kept.columns == docs.columns


def test_documents_with_null_and_shared_ids(spark):
    texts = [" ".join(f"{name}{i}" for i in range(60)) for name in "abcd"]
    rows = [(None, texts[0]), (None, texts[1]), (7, texts[1]), (5, texts[2]), (5, texts[3]), (None, texts[0])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = simhash_dedup.keep_one_of_each(docs).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([rows[0], rows[2], rows[3], rows[4]], key=str)
    found = [(r.doc_id, r.component_id) for r in simhash_dedup.near_duplicates(docs).collect()]
    assert sorted(found, key=str) == sorted([(None, None), (None, 7), (7, 7), (5, 5), (5, 5), (None, None)], key=str)


def test_no_documents(documents):
    assert simhash_dedup.near_duplicates(documents([])).isEmpty()


def test_near_duplicate_vectors_equal_brute_force(spark):
    random = np.random.default_rng(3)
    centres = random.normal(size=(60, 16))
    vectors = np.concatenate([centres, centres[:30] + random.normal(size=(30, 16)) * 0.15, centres[:5], centres[:5] * 2])
    rows = [(i, v.astype(np.float32).tolist()) for i, v in enumerate(vectors)]
    odd = [(200, None), (201, []), (202, [0.0] * 16), (203, [float("nan")] * 16), (204, [None] + [1.0] * 15)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    units = np.array([r[1] for r in rows])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    close = units @ units.T >= 0.9
    root = groups_by_brute_force(len(rows), list(zip(*np.nonzero(close))))
    found = {r.vec_id: r for r in embedding_dedup.near_duplicates(table, recall=1.0).collect()}
    for i in range(len(rows)):
        assert (found[i].n_links, found[i].component_id, found[i].kept) == (close[i].sum() - 1, root[i], root[i] == i)
    assert all((found[i].n_links, found[i].component_id, found[i].kept) == (0, i, True) for i, _ in odd)


def test_rare_and_far_partners_are_all_found(spark):
    random = np.random.default_rng(0)
    units = lambda v: v / np.linalg.norm(v, axis=1, keepdims=True)
    vectors = units(random.normal(size=(3000, 16)))
    vectors = np.concatenate([vectors, vectors[:40] + 0.38 * units(random.normal(size=(40, 16)))])
    links = (units(vectors) @ units(vectors).T >= 0.9).sum() - len(vectors)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    assert embedding_dedup.near_duplicates(table).agg({"n_links": "sum"}).first()[0] == links
    # Forty pairs can't prove a recall of 0.99, so nothing is given up for it.
    assert embedding_dedup.near_duplicates(table, recall=0.99).agg({"n_links": "sum"}).first()[0] == links


def test_a_shorter_reach_needs_enough_partners():
    near = np.full(20, 3)
    assert embedding_dedup.proven_step(near, 0.95, 0.05) == embedding_dedup.STEPS
    assert embedding_dedup.proven_step(np.tile(near, 5), 0.95, 0.05) == 3
    assert embedding_dedup.proven_step(near[:0], 0.95, 0.05) == embedding_dedup.STEPS


def test_no_usable_vectors(spark):
    found = embedding_dedup.near_duplicates(spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>"))
    assert [tuple(r) for r in found.collect()] == [(1, 0, 1, True)]


def test_vectors_without_an_id_keep_their_links(spark):
    rows = [(None, [1.0, 0.0]), (None, [1.0, 0.1]), (7, [1.0, 0.2]), (None, [0.0, 1.0]), (None, [0.0, 1.0]), (8, [-1.0, 0.0])]
    found = embedding_dedup.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    assert sorted(map(tuple, found.collect()), key=str) == sorted(
        [(None, 2, 7, False)] * 2 + [(7, 2, 7, True)] + [(None, 1, None, True)] * 2 + [(8, 0, 8, True)], key=str)
