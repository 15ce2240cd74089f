"""The training-data operators against brute force, on small made-up rows that include odd ones."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import time
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from marketlens.llm import exact_dedup, main_text, mixing, quality, repeats, secret_scan, segmentation, shingle_join, url_rules, vector_search
from pyspark.sql import functions as F

DOCS = "doc_id long, text string, source string, copy string, text_digest string"  # the last two clash with working names


def documents(spark, texts, ids=None):
    rows = [(i, text, "a" if n % 3 else None, "x", "y") for n, (i, text) in enumerate(zip(ids or range(len(texts)), texts, strict=True))]
    return spark.createDataFrame(rows, DOCS)


def sentence(rng, words):
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 6))) for _ in range(words))


def test_exact_dedup(spark):
    docs = documents(spark, ["One", "oNE", "Ä", "ä", None, "", "One"], [1, 5, 2, 3, 4, 4, 5])
    rows = exact_dedup.copy_groups(docs).collect()
    assert sorted((r.doc_id, r.keep_id, r.group_size, r.kept) for r in rows) == [
        (1, 5, 3, False), (2, 2, 1, True), (3, 3, 1, True), (4, 4, 2, False), (4, 4, 2, True), (5, 5, 3, False), (5, 5, 3, True)]
    assert {r.text_sha256 for r in rows if r.doc_id == 1} == {hashlib.sha256(b"one").hexdigest()}
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [2, 3, 4, 5]
    assert exact_dedup.copy_groups(docs.limit(0)).count() == 0


def test_cuckoo_filter_grows_and_forgets():
    shard, keys = exact_dedup.DigestShard(), [hashlib.sha256(str(i).encode()).digest() for i in range(5000)]
    for i, key in enumerate(keys):
        shard.insert(key, i, 1)
    assert len(shard.filter.slots) > 256 and all(key in shard.filter for key in keys)
    for key in keys[:4000]:
        shard.delete(key)
    assert all(key in shard.filter for key in keys[4000:]) and sum(key in shard.filter for key in keys[:4000]) < 40
    shard.insert(keys[0], 9, 2)
    assert shard.live[keys[0]] == (9, 2)


def test_sets_that_differ_as_far_as_links_allow_share_a_digest():
    draw, parts = np.random.default_rng(5), shingle_join.PartDigests(85)
    for size in np.exp(draw.uniform(0, 8, 2000)).astype(int):
        both = draw.integers(0, 2**64, size, dtype=np.uint64)
        differ = size * 15 // 100
        left_out = draw.integers(0, differ + 1)
        one, two = np.unique(both[left_out:]), np.unique(np.append(both[:left_out], both[differ:]))
        assert len(np.intersect1d(parts.of(one), parts.of(two)))


def test_similar_groups_equal_brute_force(spark):
    rng = random.Random(3)
    texts = [None, "", "one", "ONE", "a b c", "a b c"]
    for size in (6, 12, 30, 80, 200):
        base = sentence(rng, size).split()
        for edits in (0, 0, 1, 1, 2, 3, 4, 8):
            words = base.copy()
            for _ in range(edits):
                words[rng.randrange(size)] = sentence(rng, 1)
            texts.append(" ".join(words))
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(words[i : i + 4]) for i in range(max(len(words) - 3, 1))} if words else set())
    root = list(range(len(texts)))
    for _ in texts:
        for i, one in enumerate(sets):
            for j, two in enumerate(sets):
                if one and two and 100 * len(one & two) >= 85 * len(one | two):
                    root[i] = root[j] = min(root[i], root[j])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.similar_groups(documents(spark, texts)).collect()}
    assert found == {i: (len(s), r) for i, (s, r) in enumerate(zip(sets, root, strict=True))}


def test_recursive_set_join_equals_all_pairs():
    rng = np.random.default_rng(5)
    base = rng.integers(0, 2**63, (4, 100)).astype(np.uint64)
    sets = [np.unique(np.where(rng.random(100) < rng.choice([0.02, 0.05, 0.1]), rng.integers(0, 2**63, 100).astype(np.uint64), base[i % 4])) for i in range(400)]
    root, want = shingle_join.join_sets(sets, 85), np.arange(400)
    for i in range(400):
        for j in range(i):
            shared = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            if 100 * shared >= 85 * (len(sets[i]) + len(sets[j]) - shared) and want[i] != want[j]:
                want[np.isin(want, [want[i], want[j]])] = min(want[i], want[j])
    assert (root == want).all()


def most_memory(work):
    """The result of ``work`` and the most bytes that were held meanwhile."""
    tracemalloc.start()
    try:
        return work(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_linking_a_block_takes_little_more_memory_than_its_digests():
    draw, packed, drawn = np.random.default_rng(6), [], 0
    common = draw.integers(0, 2**64, 3, dtype=np.uint64)
    for task in range(4):
        digests = {task * 1000 + i: draw.integers(0, 2**64, 500, dtype=np.uint64) for i in range(500)}
        for i in range(3):
            digests[task * 1000 + i][0] = common[i]
        drawn += 500 * 500
        packed += [b for b in shingle_join.pack_digests(digests, 2) if b.column("digests").null_count == 0 and b.num_rows]
    packed.sort(key=lambda b: b.column("block")[0].as_py())
    links, most = most_memory(lambda: pa.Table.from_batches(shingle_join.link_blocks(iter(packed))))
    assert most < 45 * drawn / 2
    found = {(a, b) for a, b in zip(links["set_key"].to_pylist(), links["pivot"].to_pylist(), strict=True)}
    # shortened digests may agree by chance, which only costs a comparison
    assert {(task * 1000 + i, i) for task in range(1, 4) for i in range(3)} <= found and len(found) < 15


def test_memory_of_a_set_join_does_not_grow_with_different_shingles():
    draw, sets = np.random.default_rng(7), []
    for _ in range(200):
        both = draw.integers(0, 2**64, 600, dtype=np.uint64)
        sets += [np.unique(both[:580]), np.unique(both[20:])]
    root, most = most_memory(lambda: shingle_join.join_sets(sets, 85))
    assert (root == np.arange(400) // 2 * 2).all() and most < 60_000_000


def test_shared_shingles_are_the_same_in_parts(monkeypatch):
    draw = np.random.default_rng(8)
    known = draw.integers(0, 2**64, 60, dtype=np.uint64)
    sets = [np.unique(draw.choice(known, size)) for size in draw.integers(1, 50, 30)]
    want = [[len(np.intersect1d(one, two)) for two in sets] for one in sets]
    monkeypatch.setattr(shingle_join, "HELD_SHINGLES", 70)
    monkeypatch.setattr(shingle_join, "HELD_CELLS", 90)
    pairs = ~np.eye(len(sets), dtype=bool)
    assert (shingle_join.shared_by_pairs(sets)[pairs] == np.array(want)[pairs]).all()
    assert (shingle_join.shared_with_each(sets[0], sets) == [len(np.intersect1d(sets[0], s)) for s in sets]).all()


def test_repeated_strings_equal_brute_force(spark):
    rng = random.Random(4)
    shared, length = sentence(rng, 40), 64
    texts = [None, "", "short", sentence(rng, 60), "ab" * 100, "é" * 50]
    texts += [sentence(rng, 9) + shared + sentence(rng, 9) for _ in range(4)] + [sentence(rng, 50)] * 2 + [shared[30:110]]
    data = [(t or "").encode() for t in texts]
    count = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    want = {}
    for i, d in enumerate(data):
        gone = {k for j in range(len(d) - length + 1) if count[d[j : j + length]] > 1 for k in range(j, j + length)}
        want[i] = (len(gone), bytes(b for k, b in enumerate(d) if k not in gone))
    found = repeats.remove_repeats(documents(spark, texts), length).collect()
    assert {r.doc_id: (r.n_removed, bytes(r.kept)) for r in found} == want


def test_poisson_counts_follow_the_distribution(spark):
    for rate in (0.3, 2.5, 450.0):
        counts = spark.range(4000).select(mixing.poisson_count(F.lit(rate), F.col("id").cast("string"), 7).alias("n"))
        mean, spread = counts.agg(F.avg("n"), F.variance("n")).first()
        assert abs(mean - rate) < 5 * math.sqrt(rate / 4000) and 0.85 * rate < spread < 1.15 * rate
    docs = documents(spark, ["x"] * 300)
    mixed = mixing.mix_sources(docs, {"a": 1.0, None: 3.0})
    shares = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert 170 < shares[None] < 280 and 45 < shares["a"] < 110 and mixed.columns == [*docs.columns, "copy_"]
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_every_source_has_its_own_rate(spark, monkeypatch):
    # 1,500 sources of four rows weigh 3,000 together, and one of 10,000 rows weighs 100
    docs = spark.range(16_000).selectExpr("id as doc_id", "if(id < 6000, concat('s', id % 1500), null) as source")
    sizes = lambda mixed: {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    want = sizes(mixing.mix_sources(docs))
    scale = 16_000 / 3_100
    assert abs(want.pop(None) - 100 * scale) < 5 * math.sqrt(100 * scale)
    assert len(want) == 1500 and abs(sum(want.values()) - 3_000 * scale) < 5 * math.sqrt(3_000 * scale)
    monkeypatch.setattr(mixing, "COMMON", 10)  # now the small sources are joined by a shuffle
    found = sizes(mixing.mix_sources(docs))
    assert found.pop(None) and found == want


def test_vector_search_equals_brute_force(spark):
    rng = np.random.default_rng(2)
    data = rng.normal(size=(700, 8))
    data[5] = data[6]
    odd = [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [None] * 8), (None, [1.0] * 8), (904, [1.0])]
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(data)] + odd, "vec_id long, embedding array<double>")
    found = vector_search.nearest(vectors, vectors.where("vec_id % 20 = 0"), k=5).orderBy("query_id", "rank").collect()
    want = []
    for q in range(0, 700, 20):
        scores = data @ data[q]
        order = [i for i in np.lexsort((np.arange(700), -scores.round(12))) if i != q][:5]
        want += [(q, i) for i in order]
    assert [(r.query_id, r.vec_id) for r in found if r.query_id < 700] == want


def test_segmentations_are_distinct_decode_and_follow_the_lattice(spark):
    path = segmentation.model_path()
    texts = [None, "", "hello", "  two  spaces ", "tab\tline\n漢字 \U0001f600", "x" * 200, "zero\0byte"]
    found = segmentation.sample_segmentations(documents(spark, texts), path, samples=3).withColumn("back", segmentation.decoded(F.col("ids"), path)).collect()
    assert all(r.back == (texts[r.doc_id] or "") and 0 <= r.inclusion <= 1 for r in found)
    assert len({(r.doc_id, tuple(r.ids)) for r in found}) == len(found) == 2 + 3 * 5
    lattice = segmentation.Lattice(segmentation.Pieces.load(path))
    every = segmentation.sample_texts([0], ["hello"], lattice, 100, 1).to_pylist()
    chance = {tuple(r["ids"]): math.exp(r["log_prob"]) for r in every}
    assert sum(chance.values()) == pytest.approx(1)
    first = Counter(tuple(segmentation.sample_texts([i], ["hello"], lattice, 1, 1).to_pylist()[0]["ids"]) for i in range(1500))
    assert all(abs(first[ids] / 1500 - p) < 0.06 for ids, p in chance.items())


def test_quality_classifier_on_held_out_labels(spark):
    folder = os.environ["TEST_DATA_DIR"] + "/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("doc_id is not null")
    held = quality.document_quality(spark, folder).where("held_out").join(labels, "doc_id")
    assert held.agg(F.avg((F.col("predicted") == F.col("quality")).cast("double"))).first()[0] > 0.95


def test_url_rules(spark):
    judge = lambda url: url_rules.listed_rule(*url_rules.url_parts(F.lit(url)), url_rules.LISTED_RULES)
    urls = {
        "http://A.Example.ORG/es/1?x": "example.org/es/", "https://example.org/en/12": "example.org/en/1", "http://x.org/": "org/", "http://x.org": None,
        "http://myexample.org/es/": "org/", "http://a.com/de/": "com/de/", "http://a.com/en/": None, "no scheme": None, None: None,
    }
    assert list(spark.range(1).select(*[judge(url) for url in urls]).first()) == list(urls.values())
    pages = [(i, f"http://h{i % 7}.{'com' if i % 2 else 'net'}/{'de' if i % 3 else 'fr'}/{i}") for i in range(300)] + [(None, None)]
    found = url_rules.judge_urls(spark.createDataFrame(pages, "page_id long, url string"), url_rules.LISTED_RULES)
    assert found.count() == 301 and found.where("rule is null and verdict = 'block' and path like '/fr/%'").count() == 0


def test_main_text():
    page = """<html><head><title>t</title><style>p{}</style></head><body><nav><a href=x>Menu, menu</a></nav><div class="ad">Buy, now</div>
    <article><h1>Title &amp; more</h1><p>First,  long&nbsp;line<br>goes on<p><b>Second</b> one, with commas, and words.<ul><li>item</ul>
    <script>var a = "<p>no</p>";</script><div class="comments"><p>Nice, post, really</p></div></article><footer>&copy; x</footer></body></html>"""
    assert main_text.main_text(page) == "Title & more\nFirst, long line goes on\nSecond one, with commas, and words.\nitem"
    assert [main_text.main_text(x) for x in (None, "", "<![odd", "<p>only")] == ["", "", "", "only"]


def test_furniture_names_keep_the_article():
    text = "<p>A long, plain line of text, with commas.</p>"
    for opening in ('article class="post tag-social"', 'div class="content no-sidebar"', 'main class="has-header"', 'main class="header"', 'div class="sidebar"'):
        page = f'<body><{opening}>{text * 3}</{opening.split()[0]}><div class="site-footer"><p>Imprint, terms</p></div></body>'
        assert main_text.main_text(page) == "\n".join(["A long, plain line of text, with commas."] * 3)
    comments = f'<div class="comments">{text * 9}</div>'
    assert main_text.main_text(f"<body><div><p>Short, but the article.</p></div>{comments}</body>") == "Short, but the article."


@pytest.mark.parametrize("name", ["reader-comments", "user-comments", "discussion", "sponsored-content", "google-ads", "cookie-policy-notice"])
def test_furniture_under_longer_names_goes(name):
    text, other = "<p>A long, plain line of text, with commas.</p>" * 4, f'<div class="{name}"><p>Something else, said by others.</p></div>'
    want = "\n".join(["A long, plain line of text, with commas."] * 4)
    for page in (f"<article>{text}{other}</article>", f"<article>{text}</article>{other}", f"<div>{text}</div>{other}"):
        assert main_text.main_text(page) == want


def test_pages_in_a_form_and_formulas_keep_their_text():
    text = "<p>Where <math><mi>x</mi><mo>=</mo><mn>2</mn><annotation>x=2</annotation></math> holds, the line goes on.</p>"
    search = "<form><p>Search this site</p></form>"
    line = "Where x=2 holds, the line goes on."
    assert main_text.main_text(f"<body><form action=x><div>{text * 3}</div></form></body>") == "\n".join([line] * 3)
    assert main_text.main_text(f"<body>{search}<div>{text * 3}{search}</div></body>") == "\n".join([line] * 3)


def test_deeply_nested_pages_take_linear_time():
    for tag in ("b", "div", "span", "li"):
        began = time.process_time()
        assert main_text.main_text(f"<{tag}>word " * 50_000).split() == ["word"] * 50_000
        assert time.process_time() - began < 10


def test_text_beside_the_best_container_is_kept():
    lines = [f"Line {i} has words, more words, and commas, for its score." for i in range(5)]
    body = "".join(f"<p>{line}</p>" for line in lines)
    page = f"""<div><h1><a href=x>Title</a></h1><p>Lead</p><ul><li><a href=y>Other page</a></ul><div><div>{body}</div></div>
    <div class="share-buttons">Send</div><div><p>Short ending.</p></div></div>"""
    assert main_text.main_text(page).split("\n") == ["Title", "Lead", *lines, "Short ending."]


def test_secret_scan(spark):
    # made-up credentials
    texts = [None, "é token: 'abcDEF123456' x", "token: password: abcdefghijkl", "AKIAABCDEFGHIJKLMN AKIASHORT", "0123456789abcdef", "key q7Rz2LmX9vKp4TnB8sWd3HyG end", "Ordinary words only"]
    found = {r.doc_id: r.spans for r in secret_scan.scan_texts(documents(spark, texts)).collect()}
    assert found == {0: "", 1: "assign:2:22", 2: "", 3: "access:0:18", 4: "hex:0:16", 5: "entropy:4:28", 6: ""}


def test_secret_scan_measures_keys_of_every_character_class(spark):
    # made-up credentials
    keys = [
        "JBSWY3DPEHPK3PXPQ5TKLM2ZNR7A", "9F3A07C1D5E8B2446AF0", "k3v9x0q7m2z8w4t6r1pyhd", "one/long/path/of/words/that/goes/on/and/on/until/it/ends/with/a/key/q7Rz2LmX9vKp4TnB8sWd3HyG",
        "files/backup/k3v9x0q7m2z8w4t6r1pyhd",
    ]
    plain = ["2024/06/17/some-title-of-an-article-12345", "Donaudampfschifffahrtsgesellschaft", "=" * 5_000, "-" * 5_000, "a-" * 5_000 + "7", "123E4567-E89B-12D3-A456-426614174000"]
    found = {r.doc_id: r.spans for r in secret_scan.scan_texts(documents(spark, [f"x {t} y" for t in keys + plain])).collect()}
    assert found == {i: f"entropy:2:{2 + len(key)}" if i < len(keys) else "" for i, key in enumerate(keys + plain)}


def test_strings_under_a_common_core_are_refiled(spark, monkeypatch):
    monkeypatch.setattr(repeats, "CORE_RECORDS", 2)
    test_repeated_strings_equal_brute_force(spark)


def test_copies_of_a_row_get_samples_of_their_own(spark):
    docs = documents(spark, ["several longer words to cut into pieces " * 9] * 6 + [None], [1] * 5 + [2, None])
    path = segmentation.model_path()
    found = segmentation.sample_segmentations(docs, path, samples=1, number_copies=True).collect()
    assert len(found) == 7 and len({tuple(r.ids) for r in found if r.doc_id == 1}) == 5
    assert len({tuple(r.ids) for r in segmentation.sample_segmentations(docs, path, samples=1).where("doc_id = 1").collect()}) == 1


def test_signatures_miss_no_link_and_part_what_only_shares_a_passage():
    draw = np.random.default_rng(8)
    passage = draw.integers(0, 2**64, 200, dtype=np.uint64)
    sets = []
    for size in draw.integers(150, 250, 60):
        one = np.unique(np.append(passage, draw.integers(0, 2**64, size, dtype=np.uint64)))
        sets += [one, one[len(one) * 14 // 100 :]]
    sets.sort(key=len)
    sizes = np.array([len(s) for s in sets])
    odd = [np.bincount((s % np.uint64(2048)).astype(int), minlength=2048) % 2 for s in sets]
    signatures = np.packbits(np.array(odd, bool), axis=1).view(np.uint64)
    found = shingle_join.near_signatures(np.arange(120), sizes, signatures, 85)
    assert (found == shingle_join.join_sets(sets, 85)).all() and len(set(found)) == 60


def test_large_regions_are_divided_by_rare_shingles(spark, monkeypatch):
    monkeypatch.setattr(shingle_join, "CELL", 3)
    monkeypatch.setattr(shingle_join, "SIGNED_CELL", 2)
    test_similar_groups_equal_brute_force(spark)
    # texts with one long passage in common are no near copies of each other
    rng, passage = random.Random(9), sentence(random.Random(1), 60)
    texts = [f"{passage} {sentence(rng, 40)}" for _ in range(40)]
    texts += [text + " end" for text in texts[:5]]
    found = {r.doc_id: r.component_id for r in shingle_join.similar_groups(documents(spark, texts)).collect()}
    assert found == {i: i % 40 for i in range(45)}
    members = spark.createDataFrame([(shingle_join.set_key(shingle_join.shingles(t, 4, shingle_join.WordHashes())), t) for t in texts], "set_key long, text string")
    assert [r["size"] for r in shingle_join.rare_regions(members, 4, 85).collect()] == [2] * 10
