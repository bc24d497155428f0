"""Corpus operators against plain Python versions, exact round trips and held-out accuracy."""

import os
import re
import time
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from docshred.llm import (html_text, language, mixing, packing, quality_model, quality_rules, queries, shingle_join,
                          token_counts, toxicity, vector_links)
from docshred.operators import graph

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="session")
def labels(spark):
    return spark.createDataFrame([(1, 1, 0), (3, 0, 1), (6, None, None), (99, 1, 1)], "doc_id long, quality int, toxic int")


def test_every_operator_takes_odd_and_empty_tables(odd_docs, no_docs, labels):
    runs = {
        "rules": quality_rules.judge_quality, "pack": packing.pack_documents, "plan": mixing.plan_mix,
        "mix": mixing.mix_documents, "language": language.identify_language, "tokens": token_counts.count_tokens,
        "duplicates": shingle_join.near_duplicates, "toxic": lambda d: toxicity.score_toxicity(d, labels),
        "quality": lambda d: quality_model.score_quality(d, labels)}
    for name, run in runs.items():
        rows = run(odd_docs).collect()
        assert len(rows) >= 10 or name == "mix", name
        assert run(no_docs).count() == 0, name


def test_text_statistics_match_plain_python(odd_docs):
    texts = {r.doc_id: r.text for r in odd_docs.collect()}
    for r in quality_rules.judge_quality(odd_docs).collect():
        text = texts[r.doc_id] or ""
        words = WORD.findall(text)
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + j for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for j in range(3)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))


def test_packed_pieces_rebuild_every_document(odd_docs):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    docs = odd_docs.filter("doc_id != 2")
    ids = {r.doc_id: np.array([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 0], "<u4") for r in docs.collect()}
    pieces = packing.pack_documents(docs).collect()
    ends, filled = dict.fromkeys(ids, 0), Counter()
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert p.start == ends[p.doc_id] and p.doc_tokens == len(ids[p.doc_id])
        ends[p.doc_id] += p.length
        assert p.ids_crc32 == zlib.crc32(ids[p.doc_id][p.start:p.start + p.length].tobytes())
    assert ends == {k: len(v) for k, v in ids.items()}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == filled[p.sequence_id]
        filled[p.sequence_id] += p.length
    assert all(n <= 1024 for n in filled.values())


def test_long_space_and_special_tokens_get_the_ids_of_tokenizers():
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encode, tokenizer = packing.text_encoder(path), Tokenizer.from_file(path)
    for text in ("a" + " " * 1_000_000 + "b", "one<|endoftext|> two", " " * 9_999 + "\n\nx", "plain text, it's 12"):
        assert encode(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_texts_without_letters_have_no_language(spark, odd_docs):
    docs = odd_docs.unionByName(spark.createDataFrame([(50, "\u00bd \u00b2 12", "en", "a", "x"), (51, "\u00e9", "en", "a", "x")], odd_docs.schema))
    found = {r.doc_id: r.lang_pred for r in language.identify_language(docs).collect()}
    assert found[50] == "und" and found[51] != "und"


def test_mix_keeps_columns_named_like_its_own(odd_docs):
    names = ["source_size", "cut", "whole", "_source", "doc", "time"]
    docs = odd_docs.select("*", *[F.lit(n).alias(n) for n in names])
    rows = mixing.mix_documents(docs).collect()
    assert rows and all(r[n] == n for r in rows for n in names)


def test_targets_reshare_what_small_sources_cannot_take(spark):
    sizes = spark.createDataFrame([("a", 100), ("b", 5000), ("c", 900), (None, 10)], "source string, source_size long")
    weight, size = {"a": 5, "b": 2, "c": 1, None: 5}, {"a": 100, "b": 5000, "c": 900, None: 10}
    left, free, want = 1.5 * sum(size.values()), set(size), {}
    while True:  # share, stop the sources above twice their size, share again
        level = left / sum(weight[s] for s in free)
        over = {s for s in free if level * weight[s] > 2 * size[s]}
        if not over:
            break
        for s in over:
            want[s], left, free = 2 * size[s], left - 2 * size[s], free - {s}
    want |= {s: level * weight[s] for s in free}
    assert {r.source: r.target for r in mixing.targets(sizes).collect()} == pytest.approx(want)


def test_mix_takes_each_target_exactly_and_repeats(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    plan = mixing.plan_mix(docs)
    for r in plan.groupBy("source").agg(F.sum("taken").alias("taken"), F.max("target").alias("target")).collect():
        assert abs(r.taken - r.target) <= 1
    assert plan.exceptAll(mixing.plan_mix(docs.repartition(5))).count() == 0
    assert "Python" not in plan._jdf.queryExecution().executedPlan().toString()


def test_mixed_documents_meet_their_targets_over_many_buckets(spark):
    docs = spark.range(5 * mixing.BUCKET_ROWS).select(
        F.col("id").alias("doc_id"), F.lit("two words").alias("text"),
        F.when(F.col("id") % 10 < 2, "a").when(F.col("id") % 10 < 7, "b").otherwise("c").alias("source"))
    sizes = docs.groupBy("source").agg((2 * F.count("*")).alias("source_size"))
    want = {r.source: r.target for r in mixing.targets(sizes).collect()}
    found = {r["source"]: 2 * r["count"] for r in mixing.mix_documents(docs).groupBy("source").count().collect()}
    assert found == pytest.approx(want, abs=2)


def test_near_duplicates_meet_where_common_passages_fill_the_counted_part(spark):
    # Texts made up for the test: most of every one is a passage that all share.
    passage = [f"p{i}" for i in range(200)]
    rows = [(2 * i + j, " ".join(passage + [f"t{i}x{k}" for k in range(120)] + [f"end{j}"] * 3)) for i in range(20) for j in range(2)]
    found = shingle_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i // 2 * 2 for i, _ in rows}


def test_only_sets_that_may_be_similar_are_moved(spark, monkeypatch):
    # Long texts made up for the test: half of each is a passage that all share; 9 is an edited copy of 0.
    rows = [(i, " ".join([f"p{k}" for k in range(1500)] + [f"t{i}x{k}" for k in range(1500)])) for i in range(6)]
    rows.append((9, rows[0][1] + " the end"))
    moved, compare = set(), shingle_join.similar_pairs

    def watched(docs, names, pairs):
        moved.update(frozenset(r) for r in pairs.collect())
        return compare(docs, names, pairs)

    monkeypatch.setattr(shingle_join, "similar_pairs", watched)
    found = shingle_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i % 9 for i, _ in rows}
    assert moved == {frozenset(shingle_join.set_key(shingle_join.shingle_set(rows[i][1])) for i in (0, -1))}


def test_long_sketches_never_differ_more_than_their_sets():
    hashes = np.unique(np.random.default_rng(5).integers(0, 1 << 64, 6000, dtype=np.uint64))
    for one, other in ((hashes[:1000], hashes[50:1100]), (hashes[:600], hashes[:5000]), (hashes[:1000], hashes[:1000])):
        differ = shingle_join.differing_bits(shingle_join.long_sketch(one), shingle_join.long_sketch(other))
        assert differ <= len(np.setxor1d(one, other)) and (differ > 0) == (len(one) != len(other))
    assert shingle_join.long_sketch(hashes[:512]) is None and len(shingle_join.long_sketch(hashes[:513])) == 128


def test_counted_shingles_fill_all_fragments():
    counted = np.sort(np.random.default_rng(6).integers(0, 3 << 62, 20000, dtype=np.uint64) // np.uint64(3))
    sizes = [len(once) // 5 for _, once, _, _ in shingle_join.packed_counts([counted], 256)]
    assert len(sizes) == 256 and sum(sizes) == len(counted) and max(sizes) < 3 * len(counted) / 256


def test_finished_components_take_no_further_round(spark, monkeypatch):
    written = []
    monkeypatch.setattr(graph, "stage", lambda df, label: written.append(label) or df.localCheckpoint())
    star = spark.createDataFrame([(1, i) for i in range(2, 9)] + [(20, 21)], "a long, b long")
    found = {tuple(r) for r in graph.linked_components(star).collect()}
    assert found == {(i, 1) for i in range(1, 9)} | {(20, 20), (21, 20)}
    assert len(written) == 1
    chain = spark.createDataFrame([(i, i + 1) for i in range(12)], "a long, b long")
    assert {tuple(r) for r in graph.linked_components(chain).collect()} == {(i, 0) for i in range(13)}


def test_compared_sets_and_pairs_take_one_row_each(spark, monkeypatch):
    # Made up for the test: copies of one text, each edited at another place.
    rows = [(i, " ".join(f"x{i}" if k == 3 * i else f"w{k}" for k in range(150))) for i in range(40)]
    written, write = [], shingle_join.stage

    def watched(df, label):
        staged = write(df, label)
        if label == "fragments":
            written.append(staged.count())
        return staged

    monkeypatch.setattr(shingle_join, "stage", watched)
    found = shingle_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: 0 for i, _ in rows}
    assert written and max(written) <= len(rows)


def test_components_are_first_compared_where_they_are_nearest(spark):
    pairs = spark.createDataFrame([(1, 5, 9), (2, 5, 4), (2, 6, 7), (1, 2, 1), (6, 8, 3)], "a long, b long, differ int")
    parts = spark.createDataFrame([(1, 1), (2, 1), (5, 5), (6, 5)], "node long, component long")
    left = shingle_join.apart(pairs, parts)
    assert {(r.a, r.b) for r in left.collect()} == {(1, 5), (2, 5), (2, 6), (6, 8)}
    assert {tuple(r) for r in shingle_join.nearest_pairs(left).collect()} == {(2, 5), (6, 8)}


def test_near_duplicates_match_all_pairs(spark):
    base = [f"w{i}" for i in range(60)]
    rows = [(0, " ".join(base)), (1, " ".join(base).upper()), (2, " ".join(base[:30] + ["new"] + base[30:])),
            (3, " ".join(base[:10] + ["other"] + base[11:])), (4, " ".join(base[::-1])), (5, "a b"), (6, "A  b"), (7, None)]
    rows += [(10 + i, " ".join(base[:i] + [f"x{i}"] + base[i + 1:])) for i in range(60)]  # copies edited at every place
    sets = {}
    for i, text in rows:
        w = re.sub("[A-Z]", lambda m: m[0].lower(), text or "").split()
        sets[i] = {tuple(w[j:j + 5]) for j in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i, _ in rows}
    for a, b in combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {k: low if v == high else v for k, v in group.items()}
    found = shingle_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), group[i]) for i in sets}


def test_vector_links_match_all_pairs(spark):
    rng = np.random.default_rng(3)
    rows = rng.normal(size=(40, 8))
    rows = np.concatenate([rows, rows + rng.normal(size=rows.shape) * 0.25, rows[:5]]).astype(np.float32)
    data = [(i, v.tolist(), i % 2) for i, v in enumerate(rows)]
    data += [(900, None, 1), (901, [0.0] * 8, 1), (902, [float("nan")] * 8, 1), (903, rows[0].tolist(), None), (904, [None] * 8, 1)]
    found = {r.vec_id: r for r in vector_links.linked_vectors(
        spark.createDataFrame(data, "vec_id long, embedding array<float>, label int")).collect()}
    unit = rows.astype(float) / np.linalg.norm(rows.astype(float), axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.93) & (np.arange(len(rows))[:, None] % 2 == np.arange(len(rows)) % 2)
    assert [found[i].n_links for i in range(len(rows))] == (near.sum(axis=1) - 1).tolist()
    assert all(found[i].n_links == 0 and found[i].kept for i in range(900, 905))


def test_vector_search_reaches_its_recall(spark):
    rng = np.random.default_rng(5)
    rows = rng.normal(size=(1500, 64))
    rows = np.concatenate([rows, rows + rng.normal(size=rows.shape) * 0.37])  # cosines around the threshold
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    want = (unit @ unit.T >= 0.93).sum(axis=1) - 1
    data = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(rows)], "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: r.n_links for r in vector_links.linked_vectors(data.withColumn("embedding", F.col("embedding").cast("array<float>"))).collect()}
    have = np.array([found[i] for i in range(len(rows))])
    assert want.sum() > 1000 and have.sum() >= 0.99 * want.sum() and (have <= want).all()


def test_token_counts_equal_the_tokenizer(spark, sf001):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer, models
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    pieces, model = token_counts.read_vocabulary(path), SentencePieceProcessor(model_file=path)
    names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    unigram = Tokenizer(models.Unigram([(n if n in pieces or n.startswith("<0x") else f"￿{i}", pieces.get(n, 0.0))
                                        for i, n in enumerate(names)], unk_id=0, byte_fallback=True))
    counter = token_counts.PieceCounter(pieces)
    texts = [r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").limit(100).collect()]
    for text in [*texts, "日本語 ☃  two  spaces\n"]:
        marked = token_counts.MARK + text.replace(" ", token_counts.MARK)
        assert counter.count(text)[0] == len(unigram.encode(marked, add_special_tokens=False).ids)


def test_articles_lose_side_matter_and_template_texts(spark):
    page = ('<body><nav><a>Menu</a></nav><div class="cookie-notice">Cookies</div><article><header><h1>Title {0} &amp; more</h1>'
            '</header><p>First <b>{0}</b>\n line<p>Second {0}<br>line</p><p>Made by the same press office.</p>'
            '<div class="comments"><p>First!</p></div></article><footer>End</footer><script>"<p>no</p>"</script>')
    rows = [(i, f"https://news.example/{i}", page.format(i)) for i in range(8)] + [(8, None, None), (9, "x", "plain &lt; text")]
    found = {r.page_id: r.text for r in html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[3] == "Title 3 & more\n\nFirst 3 line\n\nSecond 3 line"
    assert found[8] == "" and found[9] == "plain < text"


def page_text(html):
    return [text for text, *_ in html_text.page_blocks(html)[0]]


def test_only_whole_names_mark_side_matter():
    for tag in ('article class="post comments-open"', 'div class="content no-sidebar"', 'main class="has-sidebar"',
                'article class="related"', 'p data-id="menu" title="a hidden menu"'):
        assert page_text(f"<body><{tag}>Text</{tag.split()[0]}>") == ["Text"], tag
    assert page_text('<article><h2 id="search">Search</h2><section id="related">Others</section>'
                     '<div class="box Comments">First!</div></article><div id="sidebar">Links</div>') == ["Search", "Others"]


def test_scripts_end_at_their_closing_tag():
    for code in ("for(var i=0;i<n;i++){f(i)}", "x = '<!--'", 'if (a<b) s = "'):
        assert page_text(f"<p>Before</p><script>{code}</script><p>After</p>") == ["Before", "After"], code
    assert page_text("<p>Before<canvas><p>After") == ["Before", "After"]
    assert page_text("<p>Before<script>f(") == ["Before"]


def test_deep_pages_keep_their_text_and_align(spark):
    page = ("<article><div><p>First {0}</p>" + "<div>" * 1500 + "<nav>Menu</nav><p>Deep {0}</p><p>Printed by us</p>" + "</div>" * 1500
            + "<p>Last {0}</p></div></article><p>Outside</p>")
    rows = [(i, "https://deep.example/", page.format(i)) for i in range(6)]
    found = html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {i: f"First {i}\n\nDeep {i}\n\nLast {i}" for i in range(6)}


def test_templates_are_told_from_copies_and_from_each_other(spark):
    words = lambda i: " ".join(f"w{i}x{j}" for j in range(12))
    page = lambda kind, texts: f'<div class="{kind}"><article>' + "".join(f"<p>{t}</p>" for t in texts) + "</article></div>"
    story = [words(f"s{k}") for k in range(6)]
    bodies, wanted = [], []
    for i in range(30):  # copies of one story, each with another paragraph edited
        texts = [f"{t} edit{i}" if k == i % 6 else t for k, t in enumerate(story)]
        bodies.append(("copies", page("news", texts)))
        wanted.append(texts)
    for i in range(20):  # two templates, each with a line of its own; one article quotes the other's
        kind, line = ("blog", "Written for the blog") if i % 5 < 3 else ("shop", "Sent within a day")
        texts = [words(f"a{i}"), words(f"b{i}")]
        quote = "<blockquote>Written for the blog</blockquote>" if i == 0 else ""
        bodies.append(("two", page(kind, [*texts, line]).replace("</article>", f"{quote}</article>")))
        wanted.append([*texts, "Written for the blog"] if quote else texts)
    rows = [(i, f"https://{host}.example/{i}", html) for i, (host, html) in enumerate(bodies)]
    found = html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text.split("\n\n") for r in found} == dict(enumerate(wanted))


def test_held_out_language_toxicity_and_quality(spark, sf001):
    folder = sf001.replace("sf0.01", "sf0.1")
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang").join(
        spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    hits = lambda found, test: found.filter("held_out").join(truth, "doc_id").agg(F.avg(F.expr(test).cast("double"))).first()[0]
    assert hits(queries.languages(spark, folder), "lang = lang_pred") > 0.98
    assert hits(queries.toxic_documents(spark, folder), "toxic = predicted") > 0.95
    assert hits(queries.modelled_quality(spark, folder), "quality = predicted") > 0.97


def test_toxicity_counts_tell_all_ngrams_apart(spark):
    letters = np.random.default_rng(7).integers(97, 123, size=(300, 2000), dtype=np.uint8)
    texts = [row.tobytes().decode() for row in letters]
    want = Counter(g for t in texts for g in {f" {t} "[j:j + 5] for j in range(len(t) - 2)})
    docs = spark.createDataFrame([(t, i % 2) for i, t in enumerate(texts)], "text string, label int")
    counts = toxicity.class_counts(docs).filter("gram IS NOT NULL").agg(F.count("*"), F.sum(F.col("toxic") + F.col("ordinary"))).first()
    assert tuple(counts) == (len(want), sum(want.values()))


def test_pipeline_packs_what_the_stages_keep(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    for name, apply in corpus_pipeline.STAGES[:-1]:
        kept = apply(spark, docs, sf001)
        assert kept.columns == docs.columns, name
        assert 0 < kept.count(), name
    assert corpus_pipeline.run(spark, sf001).count() > 0


def test_broken_tags_lose_no_text():
    texts = lambda html: [b[0] for b in html_text.page_blocks(html)[0]]
    assert texts("<p>One</p><a title='it's'>link</a><p>Two</p><p>don't</p><p>Three</p>") == ["One", "link", "Two", "don't", "Three"]
    assert texts('<p>a <img alt="5" tall"> b</p><p title="x > y">c</p>') == ["a b", "c"]
    assert texts('<article>Story</article><article class="comment">Me too</article><article class="post comments-open">Next</article>') == ["Story", "Next"]
    start = time.time()
    for part in ("<a ", "<a b=", '<a b="', "<p>x</p><h2>y</h2>", "<!", "<div>"):
        texts(part * 20_000)
    assert time.time() - start < 20


def test_long_trees_align_quickly():
    tree = lambda n, odd: "\n".join(["0 ", "1 div", *(f"2 {'p' if i % 2 else 'h2'}" for i in range(n)), "3 b", "1 ul"] if not odd else
                                    ["0 ", "1 div", *(f"2 {'p' if i % 2 else 'h2'}" for i in range(n)), "2 table", *(f"2 {'p' if i % 2 else 'h2'}" for i in range(n)), "1 ul"])
    start = time.time()
    found = html_text.aligned(tree(20_000, True), tree(20_000, False))
    assert found[0] == 0 and found[1] == 1 and found[2] == 2 and len(found) >= 20_000
    assert time.time() - start < 20
