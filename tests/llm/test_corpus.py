"""The training-data operators against plain versions, on small made-up rows."""

import hashlib
import os
import time
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyguard.llm import (
    contamination,
    extraction,
    jobs,
    language_model,
    near_copies,
    neighbours,
    packing,
    quality,
    sharding,
    urls,
    warc,
)
from tallyguard.workspace import new_run_dir

WORDS = "the of and river stone bright walking ñandú über café lamp table green seven quiet".split()


def sentence(seed: int, words: int) -> str:
    rng = np.random.default_rng(seed)
    return " ".join(f"{rng.choice(WORDS)}{rng.integers(50)}" for _ in range(words))


def odd_documents():
    long = sentence(1, 3000)
    near = sentence(2, 80)
    return [
        (1, None), (2, ""), (3, " \n\t"), (4, "one two"), (5, "One TWO"), (6, long), (7, long),
        (8, near), (9, near + " extra words"), (10, sentence(3, 80)), (10, sentence(4, 9)), (None, near),
    ]


@pytest.fixture(scope="module")
def documents(spark):
    # Columns whose names an operator might use itself.
    rows = [(*row, "x", 1) for row in odd_documents()]
    return spark.createDataFrame(rows, "doc_id long, text string, shingle string, sequence_id int")


def test_url_rules(spark):
    pages = spark.createDataFrame(
        [(1, "http://A.Example.org/en/12?x"), (2, "https://example.org/es/"), (3, "http://x.net/"), (4, None),
         (5, "no scheme"), (3, "http://x.net/"), (None, "http://org"), (7, "ftp://myexample.org/en/1#a")],
        "page_id long, url string",
    )
    rules = spark.createDataFrame(
        [("org", "/", "allow"), ("example.org", "/en/1", "block"), ("example.org", "/es/", "block"), (None, "/", "block")],
        "host string, path string, verdict string",
    )
    got = sorted(map(tuple, urls.judge_urls(pages, rules).collect()), key=str)
    assert got == sorted([
        (1, "a.example.org", "/en/12", "example.org/en/1", "block"), (2, "example.org", "/es/", "example.org/es/", "block"),
        (3, "x.net", "/", None, "allow"), (3, "x.net", "/", None, "allow"), (4, "", "", None, "allow"),
        (5, "", "", None, "allow"), (None, "org", "", None, "allow"), (7, "myexample.org", "/en/1", "org/", "allow"),
    ], key=str)
    assert urls.judge_urls(pages, rules.limit(0)).where("rule IS NOT NULL").count() == 0


def test_shards_are_even_and_gapless(spark):
    rows = [(i, 7 if i % 3 else i, 10 + i % 50) for i in range(3000)] + [(None, None, None)] * 2
    records = spark.createDataFrame(rows, "id long, kind long, size long")
    placed = sharding.shard_by_size(records, 6, id_column="id", group_column="kind", size_column="size").collect()
    sizes, slots = defaultdict(int), defaultdict(list)
    for r in placed:
        sizes[r.shard] += r["size"] or 0
        slots[r.shard].append(r.slot)
    assert len(placed) == len(rows) and len(sizes) == 6
    assert max(sizes.values()) - min(sizes.values()) <= 2 * 59
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    empty = sharding.shard_by_size(records.limit(0), 6, id_column="id", group_column="kind", size_column="size")
    assert empty.count() == 0


def test_packing_loses_no_token(spark, documents):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.pack_documents(documents, file, end_id=1, sequence_length=256).collect()
    tokenizer = Tokenizer.from_file(file)
    want = sorted(
        np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4").tobytes()
        for doc_id, text in odd_documents() if doc_id != 10
    )
    parts, sequences = defaultdict(dict), defaultdict(list)
    for p in pieces:
        parts[p.doc_id][p.start] = bytes(p.ids)
        sequences[p.sequence_id].append((p.offset, p.length))
    got = sorted(b"".join(b for _, b in sorted(v.items())) for k, v in parts.items() if k != 10)
    assert got == want
    for places in sequences.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
    fills = sorted(sum(n for _, n in places) for places in sequences.values())
    assert fills[-1] <= 256 and all(n >= 256 - packing.MOST_PADDING for n in fills[1:])


def test_archive_round_trip(spark):
    big = "<p>é</p>" * 300
    rows = [(1, "http://a/ b\r\nX: y", big), (2, None, big), (5, "u", big), (3, "u", "x"), (4, "u", "x"), (6, "u", None), (None, "u", big)]
    folder = new_run_dir(spark, "test-archive")
    warc.write_warc(spark.createDataFrame(rows, "page_id long, url string, html string"), folder, file_bytes=1)
    got = {r.page_id: r for r in warc.read_warc(spark, folder).collect()}
    assert len(got) == len(rows)
    assert {k: r.refers_to for k, r in got.items()} == {1: 5, 2: 5, 5: None, 3: None, 4: None, 6: None, None: None}
    for page_id, _, html in rows:
        payload = (html or "").encode()
        assert got[page_id].payload_digest == hashlib.sha1(payload).hexdigest()
        assert got[page_id].payload_bytes == len(payload)
        assert page_id in (1, 2) or bytes(got[page_id].payload) == payload


def test_equal_pages_give_equal_archives(spark, monkeypatch):
    monkeypatch.setattr(warc, "SMALL_RANGE_BYTES", 2000)
    pages = spark.range(60).selectExpr("id AS page_id", "'u' AS url", "repeat(concat('<p>', id), 100) AS html")
    listed = []
    for tasks in (2, 5):
        folder = new_run_dir(spark, "test-archive")
        warc.write_warc(pages.repartition(tasks), folder)
        listed.append(sorted(map(tuple, spark.read.parquet(f"{folder}/manifest").collect())))
    assert listed[0] == listed[1] and len(listed[0]) > 5


@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), ("plain &amp; simple", "plain & simple"),
    ("<body><nav><a>Menu</a></nav><article><h1>A</h1><p>b<b>c</b>\n d<br>e</article><div id='comments'>no</div>", "A bc d e"),
    ("<body><div class=ad>Buy now, buy more</div><div><p>One long paragraph.<p>Two</div><footer>f</footer>", "One long paragraph. Two"),
])
def test_main_text(html, text):
    assert extraction.main_text(html) == text


def test_main_text_takes_all_sections_of_the_body():
    parts = [[sentence(10 * part + i, 45) for i in range(5)] for part in range(2)]
    sections = "".join(f"<section>{''.join(f'<p>{p}</p>' for p in part)}</section>" for part in parts)
    links = "<ul>" + "<li><a href=x>Elsewhere</a></li>" * 5 + "</ul>"
    got = extraction.main_text(f"<body>{links}<h1>The title</h1>{sections}{links}</body>")
    assert got == " ".join(["The title", *parts[0], *parts[1]])


@pytest.mark.parametrize("wrapper", ["div class='layout with-sidebar'", "div class=no-sidebar", "form id=aspnetForm"])
@pytest.mark.parametrize("inner", ["article", "div"])
def test_main_text_looks_into_wrappers(wrapper, inner):
    text = sentence(1, 60)
    page = f"<{wrapper}><{inner}><p>{text}</p></{inner}><div class=sidebar>Read this too</div></{wrapper.split()[0]}>"
    assert extraction.main_text(f"<body>{page}<form>Your name</form></body>") == text


def test_long_reader_comments_stay_out():
    # The comments are made up for the test.
    comments = "".join(f"<article class=comment><p>{sentence(i, 40)}</p></article>" for i in range(5))
    page = f"<body><article><p>{sentence(9, 30)}</p></article><div class=comments>{comments}</div></body>"
    assert extraction.main_text(page) == sentence(9, 30)


def test_near_copies_match_brute_force(spark, documents):
    got = {(r.doc_id, r.n_shingles): r.component_id for r in near_copies.group_near_copies(documents).collect()}
    assert got[1, 0] == 1 and got[2, 0] == 2 and got[3, 0] == 3
    assert got[4, 1] == got[5, 1] == 4
    assert {got[k] for k in got if k[0] in (6, 7)} == {6}
    assert {got[k] for k in got if k[0] in (8, 9)} == {8}
    assert {got[k] for k in got if k[0] is None} == {None}
    assert near_copies.group_near_copies(documents.limit(0)).count() == 0


def test_near_copies_agree_when_texts_are_shuffled(spark, documents, monkeypatch):
    want = sorted(map(str, near_copies.group_near_copies(documents).collect()))
    monkeypatch.setattr(near_copies, "SENT_ROWS", 0)
    assert sorted(map(str, near_copies.group_near_copies(documents).collect())) == want


def linked_by_hand(rows):
    sets = {k: {tuple(t.lower().split()[i : i + 5]) for i in range(len(t.split()) - 4)} for k, t in rows}
    want = {k: k for k in sets}
    for a in sets:
        for b in sets:
            if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and want[a] != want[b]:
                low, high = sorted((want[a], want[b]))
                want = {k: low if v == high else v for k, v in want.items()}
    return want


def test_large_regions_are_split(spark, monkeypatch):
    base = sentence(20, 120).split()
    rows = [(i, " ".join([*base[: 120 - i % 60], *sentence(i, i % 60 // 2).split()])) for i in range(1, 150)]
    rows += [(200 + i, " ".join(base)) for i in range(20)]
    want = linked_by_hand(rows)
    group_sizes = []
    monkeypatch.setattr(near_copies, "GROUP_SHINGLES", 4000)
    split = near_copies._split
    monkeypatch.setattr(near_copies, "_split", lambda *a: group_sizes.append(split(*a)) or group_sizes[-1])
    got = near_copies.group_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == want
    sizes = group_sizes[0][1].groupBy("region", "cell", "x", "y").count().collect()
    assert max(r["count"] for r in sizes) < 120


def test_large_cells_are_split_again(spark, monkeypatch):
    kinds = [sentence(60 + k, 100).split() for k in range(6)]
    texts = [[*kind[: 100 - 2 * i], *sentence(100 * k + i, 2 * i).split()] for k, kind in enumerate(kinds) for i in range(25)]
    # Texts made of halves tie the kinds to each other.
    texts += [[*a[:50], *b[50:]] for a, b in zip(kinds, kinds[1:])]
    rows = [(i, " ".join(words)) for i, words in enumerate(texts)]
    levels = []
    monkeypatch.setattr(near_copies, "GROUP_SHINGLES", 1500)
    split = near_copies._split
    monkeypatch.setattr(near_copies, "_split", lambda *a: levels.append(a) or split(*a))
    got = near_copies.group_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == linked_by_hand(rows)
    assert len(levels) > 1


def test_rows_that_share_an_id_share_its_links(spark):
    short = sentence(31, 9)
    rows = [(10, sentence(30, 404)), (10, short), (11, short)]
    got = near_copies.group_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [r.component_id for r in got] == [10, 10, 10]


def test_passages_with_edits_are_found(spark):
    item = sentence(5, 20)
    changed = item.upper().replace(" ", "\n", 3)[:50] + "??" + item[52:]
    docs = spark.createDataFrame(
        [(1, f"é {item} end"), (2, f"start {changed}"), (3, sentence(6, 500)), (4, None), (5, "")], "doc_id long, text string"
    )
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "short")], "item_id long, text string")
    found = {r.doc_id: r for r in contamination.find_passages(docs, benchmark).collect()}
    assert set(found) == {1, 2} and (found[1].start, found[1].end, found[1].edits) == (2, 2 + len(item), 0)
    assert 0 < found[2].edits <= 2
    assert {r.doc_id for r in contamination.without_passages(docs, benchmark).collect()} == {3, 4, 5}


def test_parts_of_long_items_and_short_items_are_found(spark):
    item = sentence(40, 120)
    part = item[100:600]
    docs = [(1, f"before it {part}"), (2, f"so {item} end"), (3, "Is it Blue42?"), (4, "blue421"), (5, sentence(41, 300))]
    benchmark = spark.createDataFrame([(7, item), (8, "blue42"), (9, " ")], "item_id long, text string")
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    found = sorted(map(tuple, contamination.find_passages(docs, benchmark).collect()))
    assert [f[:2] for f in found] == [(1, 7), (2, 7), (3, 8)]
    assert found[0][4] == 0 and found[0][3] - found[0][2] >= len(part) - 2
    assert found[1][2:] == (3, 3 + len(item), 0) and found[2][2:] == (6, 12, 0)
    assert {r.doc_id for r in contamination.without_passages(docs, benchmark).collect()} == {4, 5}


def test_products_match_brute_force(spark):
    rng = np.random.default_rng(0)
    vectors = (rng.normal(size=(500, 6)) * np.exp(rng.normal(size=(500, 1))) * 9).round().astype(int)
    vectors[10] = vectors[20]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [1, 2])]
    df = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    got = sorted(map(tuple, neighbours.largest_products(df, df.where("vec_id % 25 = 0"), 5).collect()))
    want = []
    for q in range(0, 500, 25):
        scores = sorted((-int(vectors[q] @ v), i) for i, v in enumerate(vectors) if i != q)[:5]
        want += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)]
    assert got == sorted(want)


def test_language_model_prefers_known_text(spark):
    rows = [(i, sentence(i % 5, 60), False) for i in range(20)] + [(50, sentence(1, 60), True), (51, None, True)]
    got = {r.doc_id: r for r in language_model.score_texts(spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")).collect()}
    assert got[50].score > got[50].base_score and got[50].n_known == got[50].n_tokens == 61
    assert got[51].n_tokens == 1 and got[51].train_tokens == 20 * 61


def test_every_training_pair_counts(spark, monkeypatch):
    rows = [(i, sentence(i, 40), i % 7 == 2) for i in range(60)] + [(60, sentence(3, 40), True), (None, "New words", True)]
    tokens = {i: [w.lower() for w in text.split()] + ["\n"] for i, (_, text, _) in enumerate(rows)}
    words, pairs = Counter(), Counter()
    for i, (_, _, held_out) in enumerate(rows):
        if not held_out:
            words.update(tokens[i])
            pairs.update(zip(["\n", *tokens[i]], tokens[i]))
    total = sum(words.values()) + len(words) + 1
    want = []
    for i, (doc_id, _, _) in enumerate(rows):
        score = 0
        for a, b in zip(["\n", *tokens[i]], tokens[i]):
            weight = language_model.PAIR_WEIGHT if words[a] else 0
            score += np.log10((1 - weight) * (words[b] + 1) / total + weight * pairs[a, b] / max(1, words[a]))
        want.append((doc_id or -1, round(score, 6)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")
    for size in (1 << 21, 100):  # one part, and many
        monkeypatch.setattr(language_model, "PART_KEYS", size)
        got = language_model.score_texts(docs).collect()
        assert sorted((r.doc_id or -1, round(r.score, 6)) for r in got) == sorted((k or -1, s) for k, s in want)


def test_quality_separates_held_out_texts(spark):
    good = [(i, sentence(i, 30 + i), 1) for i in range(60)]
    poor = [(100 + i, "!! ".join(sentence(i, 30 + i).upper().split()), 0) for i in range(60)]
    df = spark.createDataFrame(good + poor + [(999, None, None)], "id long, text string, label int")
    known = quality.statistics(df).join(df.select("id", "label"), "id")
    model = quality.fit(known.where("id % 3 > 0"))
    scored = df.withColumn("score", quality.score_texts(model, df.text)).collect()
    assert all((r.score >= 0.5) == bool(r.label) for r in scored if r.label is not None)
    assert all(0 <= r.score <= 1 for r in scored)


def test_pipeline_packs_documents(spark, data_root):
    import corpus_pipeline

    pieces = corpus_pipeline.run(spark, os.path.join(data_root, "sf0.001"))
    assert pieces.count() > 0
    assert pieces.where("length <> octet_length(ids) / 4").count() == 0


@pytest.fixture
def corpus(spark, tmp_path):
    """Documents with nulls, repeated rows, a repeated id and columns that stages might use themselves."""
    good = [sentence(i, 60) for i in range(40)]
    poor = ["!! ".join(sentence(100 + i, 60).upper().split()) for i in range(40)]
    rows = [(i, text) for i, text in enumerate(good + poor)]
    rows += [(0, good[0]), (0, sentence(900, 60)), (500, good[1] + " more"), (None, good[2]), (501, None), (502, "")]
    rows += [(503, f"{sentence(901, 30)} {sentence(902, 20)} {sentence(903, 30)}")]
    docs = spark.createDataFrame([(*row, "x", 7) for row in rows], "doc_id long, text string, label string, node int")
    labels = spark.createDataFrame([(i, int(i < 40)) for i in range(80)], "doc_id long, quality int")
    items = spark.createDataFrame([(1, sentence(902, 20)), (2, None)], "item_id long, text string")
    for name, table in (("documents", docs), ("labels", labels), ("benchmark", items)):
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def test_each_stage_on_odd_documents(spark, corpus):
    import corpus_pipeline

    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, corpus)
        assert left.schema == docs.schema
        kept[name] = Counter((r.doc_id, r.text) for r in left.collect())
    everything = Counter((r.doc_id, r.text) for r in docs.collect())
    assert {i for i, _ in everything - kept["quality"] if i is not None} >= set(range(40, 80))
    assert all((i, sentence(i, 60)) in kept["quality"] for i in range(40))

    # One of each group of copies stays, and no text is lost for sharing an id.
    gone = everything - kept["near copies"]
    assert sum(gone.values()) == 3
    left = {text for _, text in kept["near copies"]}
    assert {sentence(0, 60), sentence(2, 60), sentence(900, 60), None, ""} <= left
    assert len({sentence(1, 60), sentence(1, 60) + " more"} & left) == 1

    assert {i for i, _ in everything - kept["benchmark leaks"]} == {503}


def test_stages_on_empty_tables(spark, corpus, tmp_path):
    import corpus_pipeline

    empty = f"{tmp_path}/empty"
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{corpus}/{name}.parquet").limit(0).write.parquet(f"{empty}/{name}.parquet")
    assert corpus_pipeline.run(spark, empty).count() == 0
    assert jobs.document_quality(spark, empty).count() == 0


def test_half_of_an_item_of_any_length_is_found(spark):
    items = {size: sentence(size, 200)[:size] for size in (100, 150, 300, 900)}
    docs = []
    for size, item in items.items():
        half = max(size // 2, 72)
        docs += [(size + at % 50, size, f"{sentence(at, 30)} {item[at : at + half]} {sentence(at + 1, 30)}")
                 for at in range(0, size - half, 7)]
    docs = spark.createDataFrame([(i, *row[1:]) for i, row in enumerate(docs)], "doc_id long, size long, text string")
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    found = contamination.find_passages(docs, benchmark).select("doc_id", F.col("item_id").alias("size")).distinct()
    assert sorted(map(tuple, found.collect())) == sorted((r.doc_id, r.size) for r in docs.collect())


@pytest.mark.parametrize("size, edits", [(20, 1), (60, 6), (150, 15)])
def test_edited_items_are_found_like_by_a_plain_edit_distance(spark, size, edits):
    draw = np.random.default_rng(size)
    item, docs = sentence(size, 40)[:size], []
    for i in range(40):
        text = list(item)
        for at in draw.choice(size, draw.integers(0, 2 * edits), replace=False):
            text[at] = draw.choice(["", "#", text[at] + "#"])
        docs.append((i, "".join(text)))
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    whole = {r.doc_id for r in docs.where(F.levenshtein("text", F.lit(item)) <= min(edits, (size - 8) // 8)).collect()}
    found = {r.doc_id for r in contamination.find_passages(docs, benchmark).collect()}
    assert whole <= found and whole


def test_copies_side_by_side_are_all_found(spark):
    item = sentence(50, 14)
    short = item[:30] + item[34:]
    docs = spark.createDataFrame([(1, " ".join([short] * 3)), (2, " ".join([item] * 2))], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, item)], "item_id long, text string")
    found = Counter(r.doc_id for r in contamination.find_passages(docs, benchmark).collect())
    assert found == {1: 3, 2: 2}


@pytest.mark.parametrize("part, kept", [
    ("<section id=related-work><p>{}</p></section>", True),
    ("<h2 id=search>{}</h2>", True),
    ("<p class=notice-period>{}</p>", True),
    ("<div class=ad-box><p>{}</p></div>", False),
    ("<div id=comments><p>{}</p></div>", False),
])
def test_names_that_say_what_a_text_is_about_drop_nothing(part, kept):
    before, part_text, after = sentence(1, 60), sentence(2, 20), sentence(3, 60)
    page = f"<body><article><p>{before}</p>{part.format(part_text)}<p>{after}</p></article></body>"
    assert extraction.main_text(page) == " ".join([before, *[part_text] * kept, after])


def test_deeply_nested_pages_take_time_in_proportion():
    text = sentence(1, 60)
    started = time.process_time()
    assert extraction.main_text(f"<body>{'<div>' * 30_000}{text}{'</div>' * 30_000}</body>") == text
    assert time.process_time() - started < 5


def _most_memory(work) -> float:
    """MB that Python and numpy take at once."""
    tracemalloc.start()
    try:
        work()
        return tracemalloc.get_traced_memory()[1] / 1e6
    finally:
        tracemalloc.stop()


def _large_batch():
    texts = [sentence(seed, 300) for seed in range(20)] * 100
    ids = pa.array(range(len(texts)), pa.int64())
    return pa.record_batch([ids, pa.array(texts), ids], ["doc_id", "text", "text_hash"])


def test_the_search_for_leaks_needs_little_memory_at_once():
    item = type("Item", (), {"item_id": 1, "text": sentence(99, 40)})
    index, batch = contamination.GramIndex.build([item], 0.1, 16), _large_batch()
    assert _most_memory(lambda: list(contamination._search(iter([batch]), index))) < 50


def test_shingling_needs_little_memory_at_once():
    batch = _large_batch()
    assert _most_memory(lambda: list(near_copies._sizes(iter([batch])))) < 30


def test_shingles_of_short_and_long_texts_side_by_side():
    texts = [None, "a b", "", "A b", "a b c d e", "b a", "a b c d e f a b c d e f", "a b c d", " a", "b c d e f"]
    shingles, sizes = near_copies.shingle_sets(pa.array(texts))
    assert sizes.tolist() == [0, 1, 0, 1, 1, 1, 6, 1, 1, 1]
    sets = [set(part.tolist()) for part in np.split(shingles, np.cumsum(sizes)[:-1])]
    assert sets[1] == sets[3] != sets[5] and sets[4] < sets[6] > sets[9]
    assert len(set().union(*sets)) == 10


def test_texts_with_little_in_common_are_not_all_compared(monkeypatch):
    read, spans = [], near_copies.spans
    monkeypatch.setattr(near_copies, "spans", lambda a, n: read.append(int(n.sum())) or spans(a, n))
    # Made-up texts: each shares one run of words with the next, and the last two are near copies.
    texts = [" ".join(f"w{20 * i + j}" for j in range(25)) for i in range(400)]
    texts.append(texts[-1] + " end")
    links = near_copies._linked(np.arange(401), pa.array(texts), 75)
    assert links.to_pylist() == [{"a": 400, "b": 399}]
    assert sum(read) < 20 * 401 * 25
