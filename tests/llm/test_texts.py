import os
import random

import numpy as np
import pytest

from tillroll.llm import html_text, pieces, pii, quality_rules


@pytest.fixture(scope="module")
def encoder():
    return pieces.PieceEncoder(pieces.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))


def test_pieces_cover_their_source_bytes(encoder):
    draw = random.Random(2)
    parts = ["a", "the", " ", "  ", "é", "漢", "😀", "\n", "▁", "\x00", "</s>"]
    for _ in range(500):
        text = "".join(draw.choices(parts, k=draw.randint(0, 12)))
        ids = np.array(encoder.library.encode(text), np.int64)
        starts, ends = encoder.spans(text, ids)
        assert b"".join(text.encode()[s:e] for s, e in zip(starts, ends)) == text.encode()


def test_character_map_takes_the_longest_entry_and_keeps_offsets():
    # Entries "a" -> "x" and "ab" -> "yz", laid out by hand as a double array with the root's children at 256.
    units = [0] * 1024
    units[0] = 256 << 10
    at_a = 256 ^ ord("a")
    units[at_a] = ord("a") | 1 << 8 | (at_a ^ 512) << 10
    units[512] = 1 << 31
    at_b = 512 ^ ord("b")
    units[at_b] = ord("b") | 1 << 8 | (at_b ^ 768) << 10
    units[768] = 1 << 31 | 2
    trie = np.array(units, "<u4").tobytes()
    compiled = len(trie).to_bytes(4, "little") + trie + b"x\0yz\0"
    spec = pieces.model_format.NormalizerSpec(precompiled_charsmap=compiled, add_dummy_prefix=True,
                                              remove_extra_whitespaces=True, escape_whitespaces=True)
    text, source = pieces.Normalizer(spec)(b"  ab  ca ")
    assert text == "▁yz▁cx".encode()
    assert source.tolist() == [2, 2, 2, 2, 2, 4, 4, 4, 6, 7, 9]


def test_encoding_handles_null_and_repeated_rows(documents, encoder):
    docs = documents([None, "", "so  it is "])
    model = pieces.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    rows = pieces.encode_texts(docs.union(docs), model).collect()
    assert sorted((r.doc_id, r.decoded) for r in rows) == [
        (0, ""), (0, ""), (1, ""), (1, ""), (2, "so  it is "), (2, "so  it is ")]


@pytest.mark.parametrize("text, found", [
    ("write to ann@example.com.", [("email", "ann@example.com")]),
    ("ann [at] example (dot) com", [("email", "ann [at] example (dot) com")]),
    ("ann at mail dot example dot com", [("email", "ann at mail dot example dot com")]),
    ("meet at noon. dot", []),
    ("ask jane.doe at example.com", [("email", "jane.doe at example.com")]),
    ("E-mail: jane at mail.example.com", [("email", "jane at mail.example.com")]),
    ("meet at example.com, contact us at example.com, since 1999 at example.com", []),
    ("host 10.0.0.1 and 10.0.0.256", [("ip", "10.0.0.1")]),
    ("card 4111 1111 1111 1111 x", [("card", "4111 1111 1111 1111")]),
    ("card 4111 1111 1111 1112 x", []),
    ("plus four four two zero seven nine four six zero nine five eight",
     [("phone", "plus four four two zero seven nine four six zero nine five eight")]),
    ("ａnn＠example.com", [("email", "ａnn＠example.com")]),
    ("a\u200bnn@exam\u200bple.com", [("email", "a\u200bnn@exam\u200bple.com")]),
    ("to j\u043ehn@example.com", [("email", "j\u043ehn@example.com"), ("email", "hn@example.com")]),
    ("jane [dot] doe@example.com", [("email", "jane [dot] doe@example.com"), ("email", "doe@example.com")]),
    ("", []),
])
def test_personal_data(text, found):
    spans = pii.all_spans(text, pii.plain_spans(text))
    assert [(kind, text[start:end]) for kind, start, end in spans] == found


def test_redaction_keeps_null_and_the_rest(documents):
    docs = documents([None, "", "ann@example.com or +44 20 7946 0958!"])
    found = [r[0] for r in docs.orderBy("doc_id").select(pii.redact(docs["text"])).collect()]
    assert found == [None, "", "[EMAIL] or [PHONE]!"]


def test_redaction_covers_an_address_that_is_disguised_in_part(documents):
    docs = documents(["to j\u043ehn@example.com!", "jane [dot] doe@example.com"])  # made-up addresses
    assert [r[0] for r in docs.orderBy("doc_id").select(pii.redact(docs["text"])).collect()] == ["to [EMAIL]!", "[EMAIL]"]


def test_page_layout():
    page = """<head><title>no</title></head><p>One<p>two <b>bo</b>ld<ul><li>a<li>b<ol><li>x</ol></ul>
      <table><tr><th>Name<th>Qty<tr><td>pie<td>3</table><div hidden>no</div><i style="display:none">no</i>
      <script>no</script>a<br>b &amp; c<pre>  as is</pre><a href="""
    assert html_text.visible_text(page) == (
        "One\n\ntwo bold\n\n- a\n- b\n  1. x\n\nName  Qty\npie   3\n\na\nb & c\n\n  as is")
    assert html_text.visible_text(None) == html_text.visible_text("") == ""
    assert html_text.visible_text("<div>" * 20_000 + "deep") == "deep"


def test_text_statistics():
    text = "a b c\na b c\n\n# D!\n \n \n"
    assert quality_rules.text_statistics(text) == (8, 9, 1, 1, 6, 3, 1, 2)
    assert quality_rules.text_statistics(None) == (0,) * 8


def test_cutoffs_need_proof():
    few, many = {0: 100}, {0: 5000, 3: 1}
    junk = {60: 200, 100: 50}
    assert quality_rules.certified_cutoff(few, junk, 0.002, 0.001) is None
    assert quality_rules.certified_cutoff(many, junk, 0.01, 0.001) == 60
    assert quality_rules.binomial_tail(1, 3, 0.5) == pytest.approx(0.5)


def test_quality_rules_on_documents(spark, documents):
    good = [" ".join(f"w{i}x{j}" for j in range(60)) for i in range(40)]
    docs = documents([*good, "too short", None, "same words here " * 30])
    labels = spark.createDataFrame([(i, 1) for i in range(40)] + [(41, None)], "doc_id long, quality int")
    judged = quality_rules.judge(docs, quality_rules.learn_cutoffs(docs, labels)).collect()
    assert {r.row.doc_id for r in judged if r.kept} == set(range(40)) and len(judged) == 43


def test_a_few_hundred_good_labels_prove_the_rules(spark, documents):
    good = [" ".join(f"w{i}x{j}" for j in range(60)) for i in range(320)]
    junk = [" ".join(f"w{i}x{j} $$" for j in range(60)) for i in range(20)]
    docs = documents([*good, *junk])
    labels = spark.createDataFrame([(i, int(i < 320)) for i in range(330)], "doc_id long, quality int")
    kept = quality_rules.judge(docs, quality_rules.learn_cutoffs(docs, labels)).where("kept").select("row.doc_id").collect()
    assert {r[0] for r in kept} == set(range(320))


def test_steps_reject_as_their_cutoffs_do(spark):
    draw = random.Random(4)
    levels = [{rule: draw.choice([0, draw.randint(0, 100)]) for rule in quality_rules.UNUSUAL} for _ in range(50)]
    table = spark.createDataFrame([(x,) for x in levels], "levels map<string,int>")
    for row in table.select("levels", quality_rules.rejecting_step(table["levels"]).alias("step")).collect():
        rejected = [any(row.levels[rule] >= cutoff for rule, cutoff in quality_rules.cutoffs_at(step).items())
                    for step in range(1, quality_rules.LEVELS + 1)]
        assert rejected == [step <= row.step for step in range(1, quality_rules.LEVELS + 1)]


def test_long_white_space_takes_no_long_time_and_hides_nothing():
    import time
    text = "dot" + " " * 1_000_000 + "jane [at]" + " " * 50_000 + "example [dot] com"  # made up
    began = time.process_time()
    assert [text[s:e].split()[0] for _, s, e in pii.all_spans(text, pii.plain_spans(text))] == ["jane"]
    assert time.process_time() - began < 10
