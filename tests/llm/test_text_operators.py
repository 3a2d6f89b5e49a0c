"""The text operators against plain versions on small made-up rows, odd ones included."""

from __future__ import annotations

import os
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.llm import fixity, jaccard_join, vector_join
from tillroll.llm.bpe_automaton import decode_documents, encode_documents
from tillroll.llm.components import connected_components
from tillroll.llm.fertility import fails_base_rules, judge_documents, measure_texts
from tillroll.llm.jobs import quality_grades
from tillroll.llm.ordinal_quality import fit_quality, grade_documents
from tillroll.llm.packing import pack_documents
from tillroll.llm.sharding import number_in_shards, rendezvous_shard
from tillroll.llm.url_filter import LEXICON_BITS, HashedCounts, Segmenter, UrlRule, fit_urls, judge_urls
from tillroll.llm.wrappers import extract_pages

RANDOM = np.random.Generator(np.random.PCG64(7))
WORDS = ["sun", "moon", "river", "stone", "Über", "naïve", "it's", "12,5", "🙂", "word", "tree", "lamp"]


def sentence(n: int) -> str:
    return " ".join(RANDOM.choice(WORDS, n))


ODD_TEXTS = [None, "", " \n\t ", "one", "A b C d", "a b\x1fc", "<|endoftext|> x<|ENDOFTEXT|>", "é İ ẞ   x  ", "!!!???" * 50, "ab" * 3000, sentence(9000)]


def table(spark, texts):
    rows = [(k, x, "en", "clash", k, "clash") for k, x in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, ids string, start long, region string")


@pytest.fixture(scope="module")
def docs(spark):
    return table(spark, [*ODD_TEXTS, *(sentence(int(n)) for n in RANDOM.integers(1, 400, 60)), "same words here", "same words here"])


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_automaton_gives_the_ids_of_the_tokenizer_and_the_text_back(spark, docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    encoded = encode_documents(docs, vocabulary("byte_bpe_50k.json"))
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    assert {r.doc_id: r.ids for r in encoded.collect()} == {k: tokenizer.encode(x, add_special_tokens=False).ids for k, x in texts.items()}
    assert {r.doc_id: r.text for r in decode_documents(encoded, vocabulary("byte_bpe_50k.json")).collect()} == texts


def test_packing_lays_every_id_once_without_gaps(spark, docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    rows = pack_documents(docs, vocabulary("word_bpe_49k.json"), capacity=256).collect()
    parts, sequences = {}, {}
    for r in sorted(rows, key=lambda r: r.start):
        assert r.start == len(parts.setdefault(r.doc_id, []))
        parts[r.doc_id] += r.ids
    for r in sorted(rows, key=lambda r: r.offset):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + len(r.ids)
    assert parts == {r.doc_id: [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 2] for r in docs.collect()}
    padding = sum(0 if x & (x - 1) == 0 else 256 - x for x in sequences.values())
    assert max(sequences.values()) <= 256 and padding < 0.05 * sum(sequences.values())


def test_word_measures_equal_plain_counts(spark, docs):
    def plain(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(zip(words, words[1:], words[2:]))
        covered = {k + j for k in range(len(words) - 2) if windows[tuple(words[k : k + 3])] > 1 for j in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)

    measured = measure_texts(docs, vocabulary("piece_bpe_32k.model"))
    assert all(tuple(r.measures)[:5] == plain(r.text or "") for r in measured.collect())
    judged = judge_documents(measured).collect()
    assert len(judged) == docs.count() and not any(r.kept for r in judged if r.base_failed)
    assert judge_documents(measured.limit(0)).count() == 0 and measured.where(fails_base_rules()).count() > 0


def test_unusual_tokens_fall_out_of_their_language_band(spark):
    usual = [sentence(120) for _ in range(60)]
    noise = " ".join("".join(map(chr, RANDOM.integers(0x4E00, 0x9000, 6))) for _ in range(120))
    kept = {r.doc_id: r.kept for r in judge_documents(measure_texts(table(spark, [*usual, noise]), vocabulary("piece_bpe_32k.model"))).collect()}
    assert not kept[60] and sum(kept.values()) >= 58


def test_junk_from_one_source_does_not_widen_the_band(spark):
    noise = [" ".join("".join(map(chr, RANDOM.integers(0x4E00, 0x9000, int(n)))) for n in RANDOM.integers(2, 9, 120)) for _ in range(80)]
    rows = [(k, sentence(120), "en", f"s{k % 6}") for k in range(120)] + [(1000 + k, x, "en", "junk") for k, x in enumerate(noise)]
    docs = spark.createDataFrame([*rows, (2000, sentence(300), "en", None)], "doc_id long, text string, lang string, source string")
    kept = {r.doc_id: r.kept for r in judge_documents(measure_texts(docs, vocabulary("piece_bpe_32k.model"))).collect()}
    assert sum(kept[k] for k in range(120)) >= 116 and not any(kept[1000 + k] for k in range(80))


def test_grades_order_held_out_texts(spark):
    marks = (["junk", "spam"], ["rude", "nasty"], ["calm", "clear"])
    texts = [(k % 3, sentence(40) + " " + " ".join(RANDOM.choice(marks[k % 3], 4))) for k in range(240)]
    docs = table(spark, [x for _, x in texts] + [None, ""])
    ratings = spark.createDataFrame([(k, g) for k, (g, _) in enumerate(texts[:180])] + [(180, None)], "doc_id long, grade int")
    model = fit_quality(docs, ratings, 3)
    assert (np.diff(model.thresholds) > 0).all()
    rows = {r.doc_id: r for r in grade_documents(docs, model).collect()}
    assert np.mean([round(rows[k].expected_grade) == texts[k][0] for k in range(180, 240)]) > 0.9
    assert rows[240].grade_tails == rows[241].grade_tails and fit_quality(docs, ratings.limit(0), 3) is None
    assert grade_documents(docs, None).where("expected_grade is null").count() == 242


def test_a_long_clean_text_does_not_outweigh_abuse(spark, tmp_path):
    marks = ("junk spam", "rude nasty", "calm clear")
    texts = [f"{sentence(40)} {marks[k % 3]}" for k in range(600)]
    clean = f"{sentence(900)} calm clear " * 2
    texts += [clean, f"{clean} {sentence(400)} rude nasty {sentence(400)}"]
    table(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(k, int(k % 3 > 0), int(k % 3 == 1)) for k in range(600)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    kept = {r.doc_id: r.kept for r in quality_grades(spark, str(tmp_path)).collect()}
    assert not kept[601] and sum(kept[k] for k in range(2, 600, 3)) > 190 and not any(kept[k] for k in range(1, 600, 3))


def test_a_new_shard_takes_rows_only_into_itself(spark):
    keys = spark.range(3000).withColumn("key", F.when(F.col("id") > 0, F.col("id")))
    rows = keys.select("key", rendezvous_shard(F.col("key"), [1, 1, 2]).alias("shard"), rendezvous_shard(F.col("key"), [1, 1, 2, 1]).alias("grown"))
    found = number_in_shards(rows, "key").collect()
    assert all(r.shard == r.grown or r.grown == 3 for r in found)
    sizes = Counter(r.shard for r in found)
    assert abs(sizes[2] - 1500) < 150 and all(sorted(r.slot for r in found if r.shard == k) == list(range(n)) for k, n in sizes.items())


@pytest.mark.parametrize("part_size", [3, 256])
def test_text_classes_equal_all_pairs(spark, monkeypatch, part_size):
    monkeypatch.setattr(jaccard_join, "PART_SIZE", part_size)
    base = [f"w{k}" for k in RANDOM.integers(0, 10_000, 80)]
    near = [" ".join([*base[:k], f"x{k}", *base[k + 1 :]]) for k in range(0, 80, 4)]
    mixed = [" ".join([*base[:60], *(f"y{k}-{j}" for j in range(40))]) for k in range(12)]
    texts = [None, "", "a b", "A  b", "a b c", *near, *near[:3], *mixed, " ".join(base).upper()]
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    root = list(range(len(texts)))
    for _ in texts:
        for a, b in combinations(range(len(texts)), 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                root[a] = root[b] = min(root[a], root[b])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.jaccard_classes(table(spark, texts)).collect()}
    assert found == {k: (len(x), root[k]) for k, x in enumerate(sets)}


@pytest.mark.parametrize("percent", [40, 75, 100])
def test_sketches_rule_out_no_linked_sets(percent):
    base = RANDOM.integers(0, 1 << 63, 3000, np.uint64)
    sets = [np.unique(base[a : a + n]) for n in (1, 2, 63, 64, 65, 128, 129, 700, 1024, 1025) for a in (0, n // 10, n // 4, 1500)]
    sizes = np.array([len(x) for x in sets])
    sketches = [jaccard_join._sketch(x) for x in sets]
    for a, b in combinations(range(len(sets)), 2):
        shared = len(np.intersect1d(sets[a], sets[b]))
        if 100 * shared >= percent * (sizes[a] + sizes[b] - shared):
            assert jaccard_join.may_link(sizes[[a, b]], [sketches[a], sketches[b]], percent).all()
    far = [2, 7, 31]
    assert not jaccard_join.may_link(sizes[far], [sketches[k] for k in far], 75).any()


@pytest.mark.parametrize("tile_size", [10, 2048])
def test_vector_links_equal_all_pairs(spark, monkeypatch, tile_size):
    monkeypatch.setattr(vector_join, "TILE_SIZE", tile_size)
    centre = RANDOM.standard_normal(16)
    vectors = [centre + 0.28 * RANDOM.standard_normal(16) for _ in range(60)] + [RANDOM.standard_normal(16) for _ in range(60)]
    vectors += [vectors[0], vectors[0], 3 * vectors[1]]
    rows = [(k, [float(x) for x in v], k % 2) for k, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 16, [None, *[1.0] * 15], [float("nan")] * 16, [float("inf")] * 16, [1.0, 2.0]]
    rows += [(len(rows) + k, v, 0) for k, v in enumerate(odd)] + [(999, rows[0][1], None)]
    unit = np.stack([v / np.linalg.norm(v) for v in vectors])
    links = (unit @ unit.T >= 0.93) & (np.arange(len(unit))[:, None] % 2 == np.arange(len(unit)) % 2)
    np.fill_diagonal(links, False)
    found = {r.vec_id: r for r in vector_join.vector_classes(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    assert len(found) == len(rows) and [found[k].n_links for k in range(len(unit))] == links.sum(1).tolist() and links.sum() > 100
    root = np.arange(len(unit))
    for _ in root:
        root = np.minimum(root, np.where(links, root, len(unit)).min(1))
    assert [found[k].component_id for k in range(len(unit))] == root.tolist()
    assert all(r.n_links == 0 and r.kept for k, r in found.items() if k >= len(unit))


def test_components_of_a_chain_and_a_star(spark):
    edges = [(k, k + 1) for k in range(100, 140)] + [(7, k) for k in range(8, 60)] + [(5, 5)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long"), "a", "b").collect()}
    assert found == {k: 100 for k in range(100, 141)} | {k: 7 for k in range(7, 60)}


def test_urls_follow_the_longest_rule_then_their_words(spark):
    urls = [f"https://www.news{k}.example.net/a/{k}" for k in range(30)] + [f"http://free-casino.site{k}.net/x" for k in range(5)]
    urls += ["http://A.Shop.org/es/1?q", "http://shop.org", "http://bestcasino.net/", None, "no scheme", ""]
    rules = [UrlRule("allow", "org", "/"), UrlRule("block", "shop.org", "/es/")]
    rows = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).collect()
    found = [(r.host, r.path, r.rule, r.verdict) for r in sorted(rows, key=lambda r: r.page_id)]
    assert {x[3] for x in found[:30]} == {"allow"} and {x[3] for x in found[30:35]} == {"block"}
    assert found[35:37] == [("a.shop.org", "/es/1", "shop.org/es/", "block"), ("shop.org", "", None, "allow")]
    assert found[37][3] == "block" and found[38:] == [("", "", None, "allow")] * 3
    assert Segmenter({"cheap": 5, "pills": 5}).split("cheappills") == ("cheap", "pills")


def test_page_texts_leave_out_what_surrounds_the_article(spark):
    page = (
        "<html><head><title>T</title></head><body><nav><ul><li>Home<li>About</ul></nav><div class='ad'>Buy</div>{open}<h1>Head &amp; line</h1>"
        "<p>First <b>bo</b>ld\n line<br>next<p>Second<script>var a='</p>';</script>{more}{close}<div id=comments><p>Nice</p></div><footer>F</footer></body></html>"
    )
    rows = [(k, f"http://a.net/{k}", page.format(open="<article>", close="</article>", more="<p>x</p>" * k)) for k in range(4)]
    rows += [(10 + k, f"http://b.net/{k}", page.format(open="<div class=story>", close="</div>", more="")) for k in range(3)]
    rows += [(20, None, None), (21, "http://a.net/e", ""), (22, "http://c.net", "<p>cut <b>off")]
    found = {r.page_id: r.text for r in extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    text = "Head & line First bold line next Second"
    assert found == {k: " ".join([text, *["x"] * k]) for k in range(4)} | {10: text, 11: text, 12: text, 20: "", 21: "", 22: "cut off"}


def test_names_are_split_by_all_words_however_many(spark):
    letters = "bcdfghjklm"
    words = ["".join(letters[int(x)] for x in f"{k:06}") for k in range(101_000)]
    rows = [(f"h{host}.net", "/".join(words[k : k + 1000])) for host in range(3) for k in range(0, len(words), 1000)]
    rows += [(f"h{host}.net", "es") for host in range(5)] + [(f"h{host}.net", "essex") for host in range(2)]
    split = Segmenter(fit_urls(spark.createDataFrame(rows, "host string, path string")).lexicon).split
    assert split("essex") == ("essex",) and split(words[-1] + "essex") == (words[-1], "essex")


def test_names_are_split_among_twenty_million_words():
    rows = np.stack([np.bincount(RANDOM.integers(0, 1 << LEXICON_BITS, 20_000_000), minlength=1 << LEXICON_BITS) * 2 for _ in range(3)])
    lexicon = HashedCounts(rows)
    for word in ("cheap", "pills", "best", "casino", "essex"):
        lexicon.add(word, 20_000)
    split = Segmenter(lexicon).split
    assert [split(x) for x in ("cheappills", "bestcasino", "essex")] == [("cheap", "pills"), ("best", "casino"), ("essex",)]


def page_texts(spark, htmls):
    rows = [(k, f"http://site.net/{k}", x) for k, x in enumerate(htmls)]
    return [r.text for r in extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).orderBy("page_id").collect()]


def test_page_texts_keep_what_all_articles_share(spark):
    texts = [[sentence(30), sentence(30)] for _ in range(5)]
    page = "<body><div>All rights reserved</div><main><p>{}<p>Read more every day<p>{}<article class=card>{}</article></main></body>"
    assert page_texts(spark, [page.format(*x, sentence(4)) for x in texts]) == [f"{a} Read more every day {b}" for a, b in texts]
    recipe = "<body><div>All rights reserved</div>{}<h1>{}</h1><h2>Ingredients</h2><p>{}</p><h2>Method</h2><p>{}</p>{}<div>Back to top</div>"
    for opening, closing in (("<div class=recipe>", "</div>"), ("", "")):
        pages = [recipe.format(opening, a[:20].strip(), a, b, closing) for a, b in texts]
        assert page_texts(spark, pages) == [f"{' '.join(a[:20].split())} Ingredients {a} Method {b}" for a, b in texts]


def test_page_texts_leave_out_named_parts_beside_the_article(spark):
    texts = [sentence(60) for _ in range(4)]
    page = "<body><article><div class=entry-header><h1>{}</h1></div><p>{}</p><ul class=related-posts><li>{}</ul><div class=comment-list><p>{}</div></article><div class=cookie-banner>{}</div>"
    made = [page.format(f"Title {k}", x, sentence(5), sentence(9), sentence(5)) for k, x in enumerate(texts)]
    assert page_texts(spark, made) == [f"Title {k} {x}" for k, x in enumerate(texts)]


@pytest.mark.parametrize("opening", ["<body class=no-sidebar><div>", "<body><div class='content with-sidebar'>", "<body><article class='post share'>", "<body><div class=sidebar>"])
def test_page_texts_survive_classes_that_only_sound_like_asides(spark, opening):
    texts = [[sentence(20), sentence(20)] for _ in range(3)]
    assert page_texts(spark, [opening + "<p>{}<p>{}".format(*x) for x in texts]) == [" ".join(x) for x in texts]


def test_page_texts_know_rare_templates_and_long_menus(spark):
    usual, rare = [sentence(30) for _ in range(40)], [sentence(30) for _ in range(4)]
    menu = "".join(f"<div class=m{chr(97 + k % 26)}><i>{k}</i></div>" for k in range(3000))
    pages = [f"<body><article><p>{x}</article>" for x in usual]
    pages += [f"<body><div class=top>Only here: our offers</div><div class=links>{menu}</div><div class=story><h1>{x[:20]}</h1><p>{x}</div>" for x in rare]
    found = page_texts(spark, pages)
    assert found[:40] == usual and found[40:] == [f"{' '.join(x[:20].split())} {x}" for x in rare]


def test_audit_finds_lost_added_and_altered_records(spark):
    records = [(f"f{k % 3}", 50_000 * k, f"record {k}") for k in range(90)] + [("f0", 7, None)]
    other = [x for x in records if x[1] != 150_000]
    other[5] = (*other[5][:2], "changed")
    frames = [spark.createDataFrame(x, "file string, offset long, payload string") for x in (records, [*other, ("f9", 1, "new")])]
    found = {(r.file, r.offset, r.fault) for r in fixity.audit_replicas(*frames).collect()}
    assert found == {("f0", 150_000, "missing"), (*other[5][:2], "altered"), ("f9", 1, "extra")}
    assert fixity.audit_replicas(frames[0], frames[0]).count() == 0 and fixity.audit_replicas(*[x.limit(0) for x in frames]).count() == 0
