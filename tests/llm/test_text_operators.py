"""Operators on texts against brute force, on small rows made up for the tests."""

import hashlib
import os
import random
import re
import time
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerml.llm import bpe, language, line_quality, lines, mixing, page_text, repeats, simhash, toxicity
from ledgerml.llm.components import connected_components
from ledgerml.llm.golay import nearby_codewords

# Null, empty, blank, repeated and very long texts.
ODD_TEXTS = [None, "", " \n\t ", "a", "a", "x" * 700, "x" * 700, "é" * 300, "one two", "word " * 40_000]


def frame(spark, texts, extra=""):
    rows = [(i, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string").withColumn("start", F.lit(1)).withColumn("target", F.lit("t"))


def pieces(rnd, n, length, letters="abcé "):
    word = lambda m: "".join(rnd.choice(letters) for _ in range(m))
    shared = [word(rnd.randint(5, 2 * length)) for _ in range(10)]
    return ["".join(rnd.choice(shared) if rnd.random() < 0.5 else word(rnd.randint(1, length))
                    for _ in range(rnd.randint(0, 8))) for _ in range(n)]


@pytest.mark.parametrize("length, most", [(20, 20_000), (20, 3), (90, 20_000)])
def test_repeated_bytes_go(spark, length, most):
    texts = pieces(random.Random(length), 60, length) + [t for t in ODD_TEXTS if len(t or "") < 1000] + ["ab" * 150]
    data = [(t or "").encode() for t in texts]
    seen = Counter(t[p:p + length] for t in data for p in range(len(t) - length + 1))
    want = []
    for t in data:
        gone = bytearray(len(t))
        for p in range(len(t) - length + 1):
            if seen[t[p:p + length]] > 1:
                gone[p:p + length] = b"\1" * length
        kept = bytes(b for b, g in zip(t, gone) if not g)
        want.append((len(t), sum(gone), len(re.findall(rb"\x01+", bytes(gone))), hashlib.sha256(kept).hexdigest(), kept))
    found = repeats.remove_repeated_bytes(frame(spark, texts), length, max_surroundings=most).orderBy("doc_id").collect()
    assert [(r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256, bytes(r.kept)) for r in found] == want


def test_repeated_lines_go_but_for_the_first(spark):
    texts = ["a\nb\nc\nd", "x\na\nb\nc\nd\ny", "a\nb", None, "", "\n\n\n\n", "b\nc\nd", "q\nq\nq\nq\nq"]
    found = {r.doc_id: (r.text, r.n_removed_lines) for r in lines.drop_repeated_lines(frame(spark, texts)).collect()}
    assert found == {0: ("a\nb\nc\nd", 0), 1: ("x\ny", 4), 2: ("a\nb", 0), 3: (None, 0), 4: ("", 0), 5: ("\n\n\n\n", 0),
                     6: ("", 3), 7: ("q\nq\nq", 2)}


def test_words_one_bit_apart_share_a_near_codeword():
    words = np.random.default_rng(1).integers(0, 1 << 23, 3000)
    near = nearby_codewords(words)
    for bit in range(23):
        other = nearby_codewords(words ^ (1 << bit))[:, 0]
        assert (near == other[:, None]).any(axis=1).all()


def test_fingerprint_links_are_complete(spark):
    rng = np.random.default_rng(2)
    seeds = rng.integers(-2**63, 2**63 - 1, 60)
    prints = {0, -1, *map(int, seeds)}
    for value in map(int, seeds):
        for flips in (1, 2, 3, 4):
            for bit in rng.choice(64, flips, replace=False):
                value ^= -(1 << 63) if bit == 63 else 1 << int(bit)
            prints.add(value)
    want = {(a, b) for a in prints for b in prints if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= 3}
    found = simhash.fingerprint_links(spark.createDataFrame([(p,) for p in prints], "fp long"))
    assert {tuple(r) for r in found.collect()} == want


def test_near_duplicates_and_the_one_that_stays(spark):
    texts = [*ODD_TEXTS, "the cat sat on the mat", "The  CAT sat on\nthe mat"]
    docs = frame(spark, texts)
    found = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    assert found[0].fingerprint == "0" * 16 and found[1].component_id == found[2].component_id == 0
    assert found[4].component_id == 3 and found[11].component_id == 10
    kept = [r.doc_id for r in simhash.drop_near_duplicates(docs).orderBy("doc_id").collect()]
    assert kept == sorted({r.component_id for r in found.values()})
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_components_match_union_find(spark):
    rnd = random.Random(3)
    links = [(i, i + 1) for i in range(100, 160)] + [(rnd.randrange(80), rnd.randrange(80)) for _ in range(50)]
    root = {n: n for pair in links for n in pair if pair[0] != pair[1]}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        if a != b:
            a, b = find(a), find(b)
            root[max(a, b)] = min(a, b)
    found = connected_components(spark.createDataFrame(links, "a long, b long"))
    assert {r.node: r.component for r in found.collect()} == {n: find(n) for n in root}


def test_mix_follows_targets_and_partitioning_changes_nothing(spark):
    rows = [(i, "w " * (i % 37 + 1), f"s{i % 4}" if i % 50 else None) for i in range(4000)] + [(9000, None, "empty")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("size", mixing.word_count("text"))
    found = mixing.mix_sources(docs, "size").cache()
    by = {r.source: r for r in found.groupBy("source").agg(
        F.first("target").alias("target"), F.first("source_size").alias("size"),
        F.sum(F.col("size") * F.col("copies")).alias("taken"), F.max("copies").alias("most")).collect()}
    assert sum(r.target for r in by.values()) == pytest.approx(sum(r.size for r in by.values()))
    assert by["empty"].target == 0 and all(abs(r.taken - r.target) <= 3 * 38 and r.most <= 3 for r in by.values())
    again = mixing.mix_sources(docs.repartition(7), "size")
    assert found.select("doc_id", "copies").exceptAll(again.select("doc_id", "copies")).isEmpty()
    assert mixing.mix_sources(docs.limit(0), "size").count() == 0


def test_encoding_equals_the_tokenizers_library(spark):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rnd = random.Random(5)
    parts = [" ", "  ", "\n", "\t", "\x1c", "\x85", "\xa0", "a", "the", "ing", "'s", "12", "½", "é", "漢字", "😀", "<|endoftext|>", "!", "\x00"]
    texts = ODD_TEXTS + ["".join(rnd.choice(parts) for _ in range(rnd.randint(0, 20))) for _ in range(500)]
    plain = Tokenizer.from_file(path)
    for r in bpe.encode_texts(frame(spark, texts).coalesce(1), path).collect():
        ids = plain.encode(r.text or "", add_special_tokens=False).ids
        decoded = plain.decode(ids, skip_special_tokens=False)
        assert (r.token_ids, r.n_tokens) == (ids, len(ids))
        assert r.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()


def counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    triples = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + j for i in range(len(words) - 2) if triples[tuple(words[i:i + 3])] > 1 for j in range(3)}
    with_word = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(with_word) - len(set(with_word)), len(repeated))


def test_quality_counts(spark):
    texts = ODD_TEXTS + ["a b c\na b c\n\n x#| <é>\nd", "a a a a", "a b\nc a b\nc"] + pieces(random.Random(6), 40, 30, "ab \n#é")
    model = line_quality.LineModel(np.eye(len(line_quality.FEATURES))[0], 0.0)
    found = line_quality.judge_quality(frame(spark, texts), model).orderBy("doc_id").collect()
    assert [(r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in found] == [*map(counts, texts)]
    assert all(r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words) for r in found)


def test_viterbi_finds_the_best_labelling():
    rng = np.random.default_rng(7)
    for _ in range(30):
        n, stay = 7, float(rng.uniform(0, 3))
        gain, words = rng.normal(0, 2, n), rng.integers(1, 9, n)
        lines_ = line_quality.LineTable(np.zeros((1, 5)), np.zeros(n, int), words, gain[:, None])
        best = max(range(1 << n), key=lambda m: sum(gain[i] for i in range(n) if m >> i & 1)
                   + stay * sum((m >> i & 1) == (m >> i + 1 & 1) for i in range(n - 1)))
        got = line_quality.LineModel(np.ones(1), stay).content_words(lines_, 1)[0]
        assert got == sum(int(words[i]) for i in range(n) if best >> i & 1)


def test_page_text_leaves_the_template_out(spark):
    page = ('<html><head><title>T</title><script>var t="<p>no</p>";</script></head><body><nav><ul><li>Menu</ul></nav>'
            '<div class="cookie-notice">We use</div><article><h1>Head &amp; line</h1><p><b>bo</b>ld {0}<br>next<p>a < b&nbsp;c'
            '<div class="comments">first!</div></article><aside>more</aside><footer>&copy; x')
    rows = [(i, f"http://h{i % 2}.example/{i}", page.replace("{0}", str(i)), "old") for i in range(6)]
    rows += [(6, None, None, "old"), (None, "no host", "", None), (8, "http://a.example/", "just <i>te</i>xt", "old")]
    found = {r.page_id: r for r in page_text.extract_text(
        spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()}
    assert all(found[i].text == f"Head & line bold {i} next a < b c" for i in range(6))
    assert found[6].text == found[None].text == "" and found[8].text == "just text" and found[8].n_chars == 9


def test_page_text_reads_long_attributes_whole():
    long = "layout-block " * 7
    page = f'<div class="{long}cookie-banner">We use</div><div class="{long[:73]} adventure">A tale</div>'
    assert page_text.article_text(page, frozenset()) == "A tale"


def test_page_text_finds_template_and_slots_without_telling_names(spark):
    page = ('<html><body class="single-post right-sidebar"><div class="c1"><a>Home</a> <a>About us</a></div>'
            '<div class="c2 share-enabled"><h1>Title {0}</h1><p>Story number {0} goes on for a while</p>'
            '<div class="comments">reply {0}</div></div><div class="c3">All rights <b>reserved</b></div></body></html>')
    rows = [(i, f"http://h.example/{i}", page.replace("{0}", str(i))) for i in range(8)]
    rows += [(10 + i, f"http://copies.example/{i}", "<div>One text</div>") for i in range(8)]
    found = {r.page_id: r.text for r in page_text.extract_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(found[i] == f"Title {i} Story number {i} goes on for a while" for i in range(8))
    assert all(found[10 + i] == "One text" for i in range(8))


@pytest.mark.parametrize("pages", [4, 40])
def test_articles_keep_text_that_all_pages_share(spark, pages):
    page = ('<body><nav>Home</nav><article class="post"><header><h1>Cake {0}</h1></header><section class="related-work">Bakers</section>'
            '<h2>Ingredients</h2><ul><li>flour {0} g</ul><h2>Method</h2><p>Bake</p><p>Serve warm.</p><div class="social-history">Old'
            '</div><div class="comments-list">Yum {0}</div><aside>Ad</aside></article><div>Open daily</div></body>')
    rows = [(i, "http://h.example/", page.replace("{0}", str(i))) for i in range(pages)]
    found = page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert len(found) == pages
    assert all(r.text == f"Cake {r.page_id} Bakers Ingredients flour {r.page_id} g Method Bake Serve warm. Old" for r in found)


def test_main_slots_keep_text_that_all_pages_share(spark):
    page = ('<body><div class="c1">Home</div><div class="c2"><h1>Cake {0}</h1><h2>Ingredients</h2><ul><li>flour and {0} g of '
            'sugar</ul><h2>Method</h2><p>Serve warm.</p></div><div class="c3">Open daily</div></body>')
    rows = [(i, "http://h.example/", page.replace("{0}", str(i))) for i in range(9)]
    found = page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert all(r.text == f"Cake {r.page_id} Ingredients flour and {r.page_id} g of sugar Method Serve warm." for r in found)


@pytest.mark.parametrize("page, text", [
    ("<p data-x=it's>Hello</p><p>that's fine</p><p>more</p>", "Hello that's fine more"),
    ("<p title='a > b'>x</p><p title=\"it's\">y</p><p a=\"b>z</p>", "x y z"), ("<a " + "b=c" * 5000, "<a " + "b=c" * 5000),
])
def test_attributes_are_read_as_browsers_do(page, text):
    assert page_text.article_text(page, frozenset()) == text


def test_articles_are_never_aside():
    page = '<body class="right-sidebar"><article class="post share-enabled">A tale</article></body>'
    assert page_text.article_text(page, frozenset()) == "A tale"


def test_tags_of_single_pages_are_no_template(spark):
    rows = [(i, "h", f'<body><article id="post-{i}">text {i}</article></body>') for i in range(30)]
    templates = page_text.host_templates(spark.createDataFrame(rows, "page long, host string, html string"), "html", "host", "page")
    assert [len(r.template) for r in templates.collect()] == [3]


def test_toxic_words_are_learned(spark):
    rnd = random.Random(8)
    # Invented words; "grumbo" and "snirk" play the insults.
    common = ["lorem", "ipsum", "dolor", "sit", "amet", "elit", "sed", "magna", "erat", "nunc"]
    text = lambda bad: " ".join(rnd.choice(common + ["grumbo", "snirk"] * bad) for _ in range(120))
    docs = frame(spark, [text(i % 4 == 0) for i in range(400)] + ODD_TEXTS)
    labels = spark.range(300).select(F.col("id").alias("doc_id"), (F.col("id") % 4 == 0).cast("int").alias("toxic"))
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)).collect()}
    assert all((scores[i] >= 0.3) == (i % 4 == 0) for i in range(300, 400))
    assert all(0 <= s <= 1 for s in scores.values())
    lone = toxicity.fit_toxicity(docs, labels.where("toxic = 0"))
    assert toxicity.score_toxicity(docs, lone).where("score >= 0.3").isEmpty()


def test_languages_on_held_out_documents(spark, mid_dir):
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet")
    model = language.fit_language_model(docs.where("doc_id % 3 <> 1"))
    found = language.identify_language(docs.where("doc_id % 3 = 1"), model)
    right = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")).alias("r")).first().r
    assert right > 0.95
    odd = {r.doc_id: r for r in language.identify_language(frame(spark, [*ODD_TEXTS, "12 !"]), model).collect()}
    assert all(odd[i].lang_pred == "und" and odd[i].score == 0 for i in (0, 1, 2, 10))


def test_languages_without_anything_to_learn_from(spark):
    empty = frame(spark, ["some text"]).limit(0).withColumn("lang", F.lit("en"))
    model = language.fit_language_model(empty)
    assert language.identify_language(empty, model).count() == 0
    found = language.identify_language(frame(spark, ["some text", None]), model).collect()
    assert [(r.lang_pred, r.score, r.certain) for r in found] == [("und", 0.0, False)] * 2


def test_quality_model_learns_from_a_very_long_text(spark):
    rows = [(i, "A plain sentence of several words that ends well.\n" * 3 if i % 2 else "home | menu | login\n> # $ &\n" * 3) for i in range(40)]
    rows.append((50, "\n".join(f"The line {i} says one more thing about the matter." for i in range(100_000))))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = docs.select("doc_id", F.when(F.col("doc_id") == 50, 1).otherwise(F.col("doc_id") % 2).alias("quality"))
    start = time.perf_counter()
    model = line_quality.fit_line_model(docs, labels)
    assert time.perf_counter() - start < 60
    found = {r.doc_id: r.content_share for r in line_quality.judge_quality(docs, model).collect()}
    assert found[50] > 0.9 and found[0] < 0.1


def test_toxicity_hashes_little_text_at_a_time():
    texts = pa.array([f"text {i} made up for the test " * 40 for i in range(2000)])
    tracemalloc.start()
    marks = next(toxicity._mark([pa.RecordBatch.from_arrays([texts], names=["text"])]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert marks.num_rows > 100 and peak < 70e6
