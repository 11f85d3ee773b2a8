"""Archives, page text, near duplicates, mixing and the fitted models on small invented rows."""

import hashlib
import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tallyhire.llm import near_duplicates, page_text, quality_model, source_mix, toxicity, web_archive
from tests.llm.rows import ODD_TEXTS, documents, prose, write_tables


def test_archives_give_every_payload_back(spark, tmp_path):
    long, short = "<p>" + "é" * 80, "<p>short"
    html = [short, long, long, None, short, "", long, "<p>" + "x" * 200]
    urls = ["http://a.example/ä b\n", None, "http://b.example/", "x", "", "http://c.example", "http://d.example", None]
    pages = spark.createDataFrame([(i + 5, u, h) for i, (u, h) in enumerate(zip(urls, html))], "page_id long, url string, html string")
    rows = {r.page_id: r for r in web_archive.archive_pages(spark, write_tables(tmp_path, pages=pages)).collect()}
    assert len(rows) == len(html)
    for i, h in enumerate(html):
        data, r = (h or "").encode(), rows[i + 5]
        assert (r.payload_bytes, r.payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", 6) if i in (2, 6) else ("response", None))


PAGE = """<!DOCTYPE html><html><head><title>t</title><script>var a="</p>";</script></head><body><header class="top">Site</header>
<nav><ul><li><a href="/{i}">menu {i}</a></li></ul></nav><div class="cookie-notice">We use cookies {i}</div>
<article><h1>Title {i}</h1><p>First &amp; <b>bold</b>
 line {i}.<br><p>Second&nbsp;one {i}</p><p>Share this page</p></article><div id="comments"><p>Nice {i}</p></div>
<aside>more {i}</aside><footer>&copy; {i}</footer></body></html>"""


def test_page_text_leaves_template_and_boilerplate_out(spark, tmp_path):
    rows = [(i, f"http://h.example/{i}", PAGE.format(i=i)) for i in range(30)] + [(90, None, None), (91, "http://h.example/", ""), (92, "nowhere", "plain <i>text</i>")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r for r in page_text.page_main_text(spark, write_tables(tmp_path, pages=pages)).collect()}
    for i in range(30):
        assert got[i].text == f"Title {i}\nFirst & bold line {i}.\nSecond one {i}"
    assert [got[k].text for k in (90, 91, 92)] == ["", "", "plain text"] and got[92].n_chars == 10


def test_names_of_the_body_and_headlines_keep_an_article(spark):
    links = "".join(f"<li><a href='/{k}'>Source {k}</a></li>" for k in range(3))
    html = ["<body class='single right-sidebar'><article class='post no-sidebar'><div class='entry-header'><h1>Title</h1></div>"
            f"<p>Text {i}</p><ul>{links}</ul></article><div class='sidebar'>Other</div></body>" for i in range(3)]
    pages = spark.createDataFrame([(i, f"http://h{i}.example/", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    got = {r.page_id: r.main_text for r in page_text.extract_main_text(pages).collect()}
    assert got == {i: f"Title\nText {i}\nSource 0\nSource 1\nSource 2" for i in range(3)}


def test_copies_of_a_page_count_once_over_all_tasks(spark):
    rows = [(i, f"http://h.example/{i}", f"<article><h1>Title</h1><p>Text {i // 24}</p></article>") for i in range(25)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(12)
    got = {r.page_id: r.main_text for r in page_text.extract_main_text(pages).collect()}
    assert got == {i: f"Title\nText {i // 24}" for i in range(25)}


def test_constant_text_is_found_among_many_changing_paragraphs(spark):
    changing = [[f"Line {k} of {i}" for k in range(30)] for i in range(40)]
    rows = [(i, f"http://h.example/{i}", "<article><p>" + "<p>".join([*x[:15], "Join us today", *x[15:]]) + "</article>") for i, x in enumerate(changing)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.main_text for r in page_text.extract_main_text(pages).collect()}
    assert got == {i: "\n".join(x) for i, x in enumerate(changing)}


def test_pages_align_though_their_elements_have_ids_of_their_own(spark):
    rows = [(i, f"http://h.example/{i}", f"<article id='post-{i}' class='post post-{i}'><p>Text {i}</p><div id='{'abcdefghij'[i % 10]}{i}'><p>Join us today</p></div>"
             f"</article><div id='comment-{i}'>Nice {i}</div>", "own", "too") for i in range(40)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, host string, wrapper string")
    found = page_text.extract_main_text(pages)
    assert found.columns == [*pages.columns, "main_text"]
    assert {tuple(r)[3:] for r in found.collect()} == {("own", "too", f"Text {i}") for i in range(40)}
    assert page_text.extract_main_text(pages.limit(0)).count() == 0


def test_tree_matching_pairs_nodes_in_order():
    a, _ = page_text.parse("<div><h1>a</h1><ul><li>b</li></ul><section>c</section></div>")
    b, _ = page_text.parse("<div><ul><li>b</li></ul><h1>a</h1><section>c</section></div>")
    assert page_text.match(a, a)[0] == 6 and page_text.match(a, b)[0] == 5


def near_copy(text, k):
    words = text.split(" ")
    words[k * 7 % len(words)] = f"changed{k}"
    return " ".join(words)


def test_near_duplicates_equal_brute_force(spark, tmp_path):
    base = [prose(i, 200) for i in range(4)]
    texts = ODD_TEXTS + [prose(50 + i, 120) for i in range(20)] + base + [near_copy(b, k) for b in base for k in range(5)] + base[:2] * 3
    rows = near_duplicates.near_duplicate_classes(spark, write_tables(tmp_path, documents=documents(spark, texts))).collect()
    sets = [set(near_duplicates.shingles([t])[0].tolist()) for t in texts]
    label = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and sets[j] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
                label = [min(label[i], label[j]) if x in (label[i], label[j]) else x for x in label]
    assert {r.doc_id: r.class_id for r in rows} == dict(enumerate(label))
    assert {r.doc_id for r in rows if r.kept} == set(label)


@pytest.mark.parametrize("part", [near_duplicates.PART_SHINGLES, 900])
def test_all_texts_of_a_bucket_are_compared(spark, tmp_path, monkeypatch, part):
    monkeypatch.setattr(near_duplicates, "PART_SHINGLES", part)
    monkeypatch.setattr(near_duplicates, "_bands_column", lambda text: F.array(F.lit(1).cast("long")))
    shared = prose(1, 240)  # texts with this passage are 0.7 alike, the two of a pair 0.9
    texts = [f"{shared} {prose(100 + i // 2, 45)} {prose(200 + i, 5)}" for i in range(40)]
    rows = near_duplicates.near_duplicate_classes(spark, write_tables(tmp_path, documents=documents(spark, texts))).collect()
    assert {r.doc_id: r.class_id for r in rows} == {i: i - i % 2 for i in range(40)}


def test_signatures_estimate_probability_jaccard():
    rng = np.random.default_rng(1)
    names = rng.integers(0, 1 << 63, 300).astype(np.uint64)
    x, y = rng.integers(1, 6, 300) * (rng.random(300) < 0.8), rng.integers(1, 6, 300) * (rng.random(300) < 0.8)
    both = np.flatnonzero((x > 0) & (y > 0))
    exact = sum(1 / np.maximum(x / x[i], y / y[i]).sum() for i in both)
    sign = lambda w: near_duplicates.prob_min_hash(names[w > 0], w[w > 0].astype(float), np.zeros((w > 0).sum(), int), 1, 8000)[0]
    assert abs((sign(x) == sign(y)).mean() - exact) < 0.02


def highest_quotients(votes, seats, most):
    quota = [0] * len(votes)
    for _ in range(min(seats, sum(m for v, m in zip(votes, most) if v > 0))):
        best = max((i for i in range(len(votes)) if quota[i] < most[i] and votes[i] > 0), key=lambda i: (votes[i] / (2 * quota[i] + 1), -i))
        quota[best] += 1
    return quota


@pytest.mark.parametrize("votes, seats, most", [([53, 24, 23], 7, [9, 9, 9]), ([10, 10, 10], 4, [9, 9, 9]), ([100, 1, 0], 30, [12, 3, 5]), ([5], 0, [4])])
def test_apportionment_equals_one_seat_at_a_time(votes, seats, most):
    assert source_mix.sainte_lague(np.array(votes), seats, np.array(most)).tolist() == highest_quotients(votes, seats, most)


def test_mix_meets_its_targets(spark, tmp_path):
    texts = ODD_TEXTS + [prose(i, 50 + i) for i in range(120)]
    folder = write_tables(tmp_path, documents=documents(spark, texts))
    rows = source_mix.mix_documents(spark, folder).collect()
    assert sorted(rows) == sorted(source_mix.mix_documents(spark, folder).collect())
    by_source = {}
    for r in rows:
        assert 0 <= r.taken <= 3 * r.size and r.size == len(re.findall(r"[^\x20\x09-\x0D]+", texts[r.doc_id] or ""))
        source = f"src{r.doc_id % 3}" if r.doc_id % 5 else None
        by_source.setdefault(source, [r.target, 0])[1] += r.taken
    assert all(abs(taken - target) <= 2 * source_mix.BLOCK_WORDS for target, taken in by_source.values())
    assert source_mix.share_targets(np.array([10, 100, 0]), np.array([3, 1, 2])).tolist() == [30.0, 80.0, 0.0]


def test_a_text_that_repeats_a_paragraph_meets_its_source():
    texts = [prose(i, 300, 3000) for i in range(40)]
    pairs = [(t, t + " " + " ".join(t.split()[:50] * 20)) for t in texts]
    assert all(set(x) & set(y) for x, y in (near_duplicates.bands_of(list(p)) for p in pairs))


def test_toxicity_is_learnt_from_labels():
    slurs = ["grumbok", "zlatterix", "vorpnagel"]  # made up for the test
    texts = [prose(i, 80) + (f" {slurs[i % 3]} {slurs[(i + 1) % 3]}" if i % 4 == 0 else "") for i in range(400)]
    labels = [int(i % 4 == 0) for i in range(400)]
    model = toxicity.fit_toxicity(texts[:300], labels[:300])
    found = model.scores(texts[300:]) >= toxicity.THRESHOLD
    assert (found == np.array(labels[300:], bool)).mean() > 0.95
    odd = model.scores(ODD_TEXTS)
    assert ((odd >= 0) & (odd <= 1)).all() and len(toxicity.fit_toxicity([], []).scores(["a", None])) == 2


def test_quality_views_teach_each_other(spark, tmp_path):
    texts = [prose(i, 90) if i % 3 else "bad### text%%% " * 40 for i in range(400)] + ODD_TEXTS
    docs = documents(spark, texts).withColumn("source", F.when(F.col("doc_id") < 400, F.concat(F.lit("s"), (F.col("doc_id") % 3 == 0).cast("string"))))
    docs = docs.union(docs.where("doc_id in (1, 3)")).withColumn("quality", F.lit("own"))
    # documents 5 and 6 have null and double labels
    labels = spark.createDataFrame([(i, None if i == 5 else int(i % 3 > 0)) for i in [*range(120), 6]], "doc_id long, quality int")
    scored = quality_model.score_documents(spark, write_tables(tmp_path / "some", documents=docs, labels=labels)).collect()
    assert len(scored) == len(texts) + 2 and all(0 <= r.score <= 1 for r in scored)
    unseen = [r for r in scored if 120 <= r.doc_id < 400]
    assert np.mean([r.kept == (r.doc_id % 3 > 0) for r in unseen]) > 0.97

    views = quality_model.document_views(docs.drop("quality"), labels)
    own = F.when(~F.col("held"), F.col("quality"))
    taught = quality_model._teach(views.withColumns({"for_text": own, "for_metadata": own}))
    new = taught.where("quality is null and (for_text is not null or for_metadata is not null)").collect()
    assert any(r.for_text is not None for r in new) and any(r.for_metadata is not None for r in new)


def test_quality_without_labels_or_documents(spark, tmp_path):
    docs, labels = documents(spark, ODD_TEXTS), spark.createDataFrame([(1, 1)], "doc_id long, quality int")
    for name, some in (("unlabelled", docs), ("empty", docs.limit(0))):
        scored = quality_model.score_documents(spark, write_tables(tmp_path / name, documents=some, labels=labels)).collect()
        assert [r.score for r in scored] == [0.5] * some.count()


def test_pipeline_stages_on_odd_rows_and_an_empty_table(spark, tmp_path):
    texts = ODD_TEXTS + [prose(i, 100) for i in range(30)] * 2
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, i % 2, int(i % 7 == 0)) for i in range(40)], "doc_id long, quality int, toxic int")
    benchmark = spark.createDataFrame([(1, prose(3, 100)), (2, None)], "item_id long, text string")
    folder = write_tables(tmp_path, documents=docs, labels=labels, benchmark=benchmark)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, folder).columns == docs.columns
        assert stage(spark, docs.limit(0), folder).count() == 0, name
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, folder)
    assert kept.where("length(text) > 400").count() == len({t for t in texts if t and len(t) > 400})
    assert corpus_pipeline.run(spark, folder).count() > 0
