"""Corpus operators on small made-up texts, against brute force, round trips and held-out rows."""

import base64
import hashlib
import itertools
import random
import re
import string
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from connlens.llm import (archives, contamination, extraction, language, mixing, quality, secrets, sharding,
                          similar, toxicity, training)
from connlens.llm.session import prepare_text_session

DOCS = "doc_id long, text string, lang string, row string, key string"
FOLD = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def prose(seed, n, vocabulary=2000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


def edited(text, seed, share):
    """``text`` with some words replaced."""
    rng = random.Random(seed)
    return " ".join(f"x{rng.random()}" if rng.random() < share else w for w in text.split())


def made_texts():
    base = prose(1, 300)
    return ([None, "", " \t\n", "Two words", "two  WORDS", "a b c d e", "é ß\x0bü 漢字 \x00 end", base, base, base.upper()]
            + [edited(base, k, 0.01 * (k % 6)) for k in range(60)] + [prose(k, 40 + k) for k in range(2, 20)]
            + [prose(99, 30) + " " + prose(k, 20) for k in range(100, 130)] + ["ha " * 5000])


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows too: repeated rows, an id with two texts, a null id, columns named like inner ones."""
    prepare_text_session(spark)
    rows = [(k, text, "en", "r", "k") for k, text in enumerate(made_texts())]
    rows += [rows[8], (3, prose(7, 50), "en", None, None), (None, prose(8, 50), None, None, None)]
    return spark.createDataFrame(rows, DOCS).repartition(3).cache()


@pytest.fixture(scope="module")
def no_docs(spark):
    prepare_text_session(spark)
    return spark.createDataFrame([], DOCS)


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(FOLD))
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def linked_groups(rows):
    """Brute force: all pairs."""
    sets, root = [shingles(r.text) for r in rows], list(range(len(rows)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in itertools.combinations(range(len(rows)), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= 75 * len(sets[a] | sets[b]):
            root[find(a)] = find(b)
    groups = [find(k) for k in range(len(rows))]
    ids = {g: min((r.doc_id for r, h in zip(rows, groups) if h == g and r.doc_id is not None), default=None)
           for g in groups}
    return [len(s) for s in sets], groups, [ids[g] for g in groups]


def test_near_duplicates_equal_brute_force(docs):
    rows = docs.collect()
    sizes, groups, component = linked_groups(rows)
    order = lambda found: sorted(found, key=str)
    got = similar.near_duplicates(docs).collect()
    assert order(map(tuple, got)) == order((r.doc_id, n, c) for r, n, c in zip(rows, sizes, component))
    kept = similar.keep_one_per_group(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(groups))


def test_sketches_never_overstate_the_difference():
    rng = np.random.default_rng(4)
    hashes = rng.integers(0, 1 << 64, 3000, dtype=np.uint64)
    for size_a, size_b, common in [(0, 0, 0), (1, 1, 1), (1, 1, 0), (64, 65, 60), (500, 520, 450), (500, 900, 100),
                                   (900, 900, 900), (1, 1025, 1)]:
        a, b = np.unique(hashes[:size_a]), np.unique(hashes[size_a - common:size_a - common + size_b])
        bound = similar.least_difference(similar.parity_sketch(a), similar.parity_sketch(b))
        differing = len(np.setxor1d(a, b))
        assert bound == similar.least_difference(similar.parity_sketch(b), similar.parity_sketch(a))
        assert bound <= differing and (bound > 0) == (differing > 0)


def test_quality_counts_equal_brute_force(docs):
    got = {(r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed)
           for r in quality.quality_report(docs).collect()}
    want = set()
    for row in docs.collect():
        text = row.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
        counts = {w: windows.count(w) for w in set(windows)} if len(set(windows)) > 1 else dict.fromkeys(windows, len(windows))
        hit = {k + j for k, w in enumerate(windows) if counts[w] > 1 for j in range(8)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        want.add((row.doc_id, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                  len(lines) - len(set(lines)), len(hit), len(words) < 20 or 100 * len(hit) > 30 * len(words)))
    assert got == want


def test_compression_bands_refuse_repetition_and_noise():
    compressor = quality.zstandard.ZstdCompressor(level=3)
    judge = lambda raw: quality.within_bands(len(raw), *quality.compression(raw, compressor))
    assert judge(prose(5, 2000).encode()) and judge(b"short")
    assert not judge(b"buy now and save big " * 400)
    assert not judge(random.Random(1).randbytes(5000))


def test_compression_limits_refuse_encoded_data_of_any_length():
    """The base64 is made up from random bytes."""
    compressor = quality.zstandard.ZstdCompressor(level=3)
    judge = lambda text: quality.within_bands(len(text), *quality.compression(text.encode(), compressor))
    encoded = lambda seed, n: base64.b64encode(random.Random(seed).randbytes(n)).decode()[:n]
    for size in (200, 300, 450, 599, 600, 900, 1500, 2499, 4000, 5000, 9000):
        for seed in range(20):
            text = encoded(seed, size)
            assert not judge(" ".join(text[k:k + size // 25 - 1] for k in range(0, size, size // 25)))
    clean = prose(5, 1700)
    assert judge(clean) and judge(clean[:4096 + 3000])
    assert not judge(clean + encoded(1, 4 * len(clean)))  # long text, mostly encoded
    assert not judge(clean[:4096] + encoded(2, 3500))  # encoded data in the last chunk only


@pytest.mark.parametrize("block_bytes", [1 << 20, 200])
def test_benchmark_hits_equal_brute_force_and_map_back(spark, docs, block_bytes):
    items = [(1, prose(5, 44)), (2, "Two-words!"), (2, "two words"), (3, None), (4, ""), (None, prose(6, 20)),
             (10, prose(99, 30)[10:])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(FOLD))
    hits = docs.select("text", contamination.benchmark_hits(docs, "text", benchmark, max_pattern_bytes=block_bytes)
                       .alias("h")).collect()
    for row in hits:
        words, hit, found = split(row.text), set(), set()
        for item, text in items:
            own = split(text)
            for k in range(max(1, len(own) - 12) if own else 0):
                window = own[k:k + 13]
                for at in range(len(words) - len(window) + 1):
                    if words[at:at + len(window)] == window:
                        hit.update(range(at, at + len(window)))
                        found.add(item)
        assert (row.h["n_words"], sum(r["n_words"] for r in row.h["runs"])) == (len(words), len(hit))
        assert row.h["items"] == sorted(str(i) for i in found if i is not None)
        for run in row.h["runs"]:
            assert split(row.text[run["start"]:run["end"]]) == words[run["first_word"]:run["first_word"] + run["n_words"]]


def test_shards_are_even_and_move_little(docs):
    report = sharding.shard_report(docs, 4).collect()
    assert len(report) == docs.count()
    for shard in range(4):
        own = sorted(r.slot for r in report if r.shard == shard)
        assert own == list(range(len(own)))
    loads = {cell: 100 for cell in range(0, sharding.CELLS, 16)}
    few, more = sharding.place_cells(loads, 24), sharding.place_cells(loads, 25)
    held = np.bincount(list(few.values()))
    assert held.max() <= held.mean() + 1 and held.min() >= 0.95 * held.mean()
    moved = sum(few[c] != more[c] for c in loads) / len(loads)
    assert moved < 0.6  # a fresh hash would move 96 %
    shifted = sharding.with_shard(docs.withColumn("Shard", F.lit("x")), 4)
    assert shifted.columns == [*docs.columns, "shard"] and shifted.count() == docs.count()


def test_toxicity_learns_sentences_from_document_labels():
    rng = random.Random(3)
    rows = []
    for k in range(600):
        sentences = [prose(1000 * k + j, 12, 300) for j in range(6)]
        if k % 4 == 0:
            sentences[rng.randrange(6)] += f" you {rng.choice(['fool', 'clod', 'oafish'])} there"  # made-up insults
        rows.append((". ".join(sentences) + ".", int(k % 4 == 0)))
    model = toxicity.fit(rows[:400])
    found = toxicity.score_texts([text for text, _ in rows[400:]] + [None, ""], model)
    right = sum((f["score"] >= 0.5) == bool(label) for f, (_, label) in zip(found, rows[400:]))
    assert right >= 0.97 * 200 and found[-1]["score"] == found[-2]["score"] == 0
    for result, (text, label) in zip(found, rows[400:]):
        for place in result["sentences"] if label else ():
            assert re.search("fool|clod|oafish", text[place["start"]:place["end"]])


def test_held_out_documents_follow_their_id(spark):
    rows = spark.range(100).select("id", toxicity.held_out("id").alias("h")).collect()
    assert all(r.h == (zlib.crc32(str(r.id).encode()) % 5 == 0) for r in rows)


def test_rates_meet_targets(spark):
    rng = np.random.default_rng(1)
    chances = rng.dirichlet([0.3, 0.3, 0.3], 500)
    members = spark.createDataFrame([(int(n), list(map(float, p))) for n, p in zip(rng.integers(1, 900, 500), chances)],
                                    "n_words long, domains array<double>").cache()
    targets = np.array([30_000.0, 90_000.0, 60_000.0])
    steps = mixing.fit_rates(members, targets)
    rated = members.withColumn("rate", mixing.document_rate("domains", steps))
    met = [rated.agg(F.sum(F.expr(f"n_words * rate * domains[{k}]"))).first()[0] for k in range(3)]
    assert np.allclose(met, targets, rtol=1e-4) and rated.where("rate < 0").count() == 0


def test_mix_of_mostly_prose_keeps_all_prose(spark):
    prepare_text_session(spark)
    kinds = ["prose"] * 380 + ["noise"] * 10 + ["toxic"] * 10
    rows = [(k, " ".join(f"{kind}{random.Random(k * 100 + j).randrange(40)}" for j in range(100)), kind)
            for k, kind in enumerate(kinds)]
    table = spark.createDataFrame(rows, "doc_id long, text string, domain string")
    got = mixing.mixing_report(table.select("doc_id", "text"), table.select("doc_id", "domain")).collect()
    assert len(got) == 400 and all(r.copies >= 1 for r in got if kinds[r.doc_id] == "prose")
    total = sum(r.rate * r.n_words for r in got)
    assert abs(sum(r.rate * r.n_words * r.p_prose for r in got) / total - mixing.TARGET_SHARES["prose"]) < 1e-3


def test_domains_are_learnt_from_every_labelled_document(spark):
    """Six of 20,000 labelled documents tell what a word means."""
    prepare_text_session(spark)
    table = spark.range(20_000).selectExpr(
        "id AS doc_id", "concat('w', id % 50, ' v', id % 7, if(id % 3500 = 9, ' rare', '')) AS text",
        "CASE WHEN id % 3500 = 9 THEN 'toxic' WHEN id % 10 = 0 THEN 'noise' ELSE 'prose' END AS domain").cache()
    got = mixing.mixing_report(table.select("doc_id", "text"), table.select("doc_id", "domain"))
    assert sorted(r.doc_id for r in got.where("p_toxic > 0.5").collect()) == [9 + 3500 * k for k in range(6)]


def test_domain_fit_takes_no_more_tasks_for_more_files(spark, monkeypatch):
    """Each task of the fit returns sums for all words, so tasks must not multiply with the files."""
    prepare_text_session(spark)
    tasks = []

    class Watched(mixing.LogisticRegression):
        def fit(self, dataset):
            tasks.append(dataset.rdd.getNumPartitions())
            return super().fit(dataset)

    monkeypatch.setattr(mixing, "LogisticRegression", Watched)
    table = spark.range(0, 640, 1, 40).selectExpr(
        "id AS doc_id", "if(id % 2 = 0, 'fine words', 'odd noise') AS text", "if(id % 2 = 0, 'prose', 'noise') AS domain")
    settings = {"spark.sql.files.maxPartitionBytes": "1k", "spark.sql.files.openCostInBytes": "1k"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        mixing.fit_domains(table.select("doc_id", "text"), table.select("doc_id", "domain"), ["noise", "prose", "toxic"])
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert len(tasks) == 1 and tasks[0] <= spark.sparkContext.defaultParallelism


def test_few_labels_name_the_domains_they_have(spark):
    prepare_text_session(spark)
    docs = spark.createDataFrame([(1, "a b"), (2, None), (3, ""), (None, "a c")], "doc_id long, text string")
    none, one = (mixing.mixing_report(docs, docs.selectExpr("doc_id", f"{label} AS domain")).collect()
                 for label in ("CAST(NULL AS string)", "'prose'"))
    assert len(none) == len(one) == 4
    assert all(abs(r.p_prose - 1 / 3) < 1e-6 for r in none) and all(r.p_prose > 0.999 for r in one)


def test_secrets_equal_plain_search(docs):
    # made-up credentials
    texts = ["password = 'abcdefghijkl'", "API_KEY:aaaaaaaaaaaa/b ü token=short", "AKIAABCDEFGHIJKLMN AKIA12",
             "secret=token:abcdefghijklmnop", "ﬀ deadbeefdeadbeef0", None, "", "apikey\"= \"0123456789abcdef\"", "passwd"]
    for text, spans in zip(texts, secrets.find_secrets(texts)):
        plain = sorted((a, n, b) for n, rule in enumerate(secrets.RULES) for a, b in rule.spans(text or ""))
        assert [(s["start"], s["kind"], s["end"]) for s in spans] == [(a, secrets.RULES[n].kind, b) for a, n, b in plain]
    assert secrets.trigram_query("ab[0-9]+") is None
    assert secrets.trigram_query("(abcd|xyz)+q*") == ("or", [
        ("and", [("gram", "abc"), ("gram", "bcd")]), ("gram", "xyz")])
    assert secrets.secrets_report(docs).count() == docs.count()


def test_archives_round_trip(spark):
    prepare_text_session(spark)
    big = "<p>ü" + "x" * 1200
    rows = [(1, "http://a/", big), (5, "http://b/", big), (5, "http://b/", big), (2, None, None), (3, "u", "s"), (4, "u", "s"),
            (None, "n", big)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    written = archives.write_archives(archives.with_revisits(pages), archives.fresh_folder(spark, "warc"))
    got = archives.read_archives(written).collect()
    assert sorted((str(r.page_id), r.record_type, r.refers_to) for r in got) == sorted([
        ("1", "revisit", 5), ("5", "response", None), ("5", "response", None), ("2", "response", None),
        ("3", "response", None), ("4", "response", None), ("None", "revisit", 5)], key=str)
    html = {page_id: (text or "").encode() for page_id, _, text in rows}
    for r in got:
        assert (r.payload_bytes, r.payload_digest) == (len(html[r.page_id]), hashlib.sha1(html[r.page_id]).hexdigest())
        assert r.payload is None if r.refers_to else bytes(r.payload) == html[r.page_id]


def test_members_are_found_through_the_zip64_directory(tmp_path):
    path = tmp_path / "many.zip"
    with archives.zipfile.ZipFile(path, "w") as packed:
        for k in range(66_000):
            packed.writestr(f"m{k}", b"")
        packed.writestr("last", b"payload")
    store, name = archives.open_store(str(path))
    with store.open_input_file(name) as file:
        members = archives.zip_members(file)
        header, size = members["last"]
        assert len(members) == 66_001 and archives._read(file, archives.member_start(file, header), size) == b"payload"


def test_best_chain_equals_enumeration():
    rng = np.random.default_rng(4)
    model = extraction.ChainModel([f"f{k}" for k in range(6)])
    model.weights = rng.normal(size=model.weights.shape)
    for _ in range(20):
        features = [[f"f{rng.integers(6)}"] for _ in range(7)]
        scores = model.scores(features)
        value = lambda y: sum(scores[k][y[k]] for k in range(7)) + sum(model.weights[-2 + a][b] for a, b in zip(y, y[1:]))
        assert tuple(model.decode(features)) == max(itertools.product((0, 1), repeat=7), key=value)


def test_main_text_of_unseen_layouts():
    model = extraction.learn([])
    page = """<html><head><title>T</title><script>var a="<p>no";</script></head><body><ul class="nav"><li><a href=/>Home</a></ul>
    <div class="story"><h1>Bees &amp; trees</h1><p>Bees visit  the old\n trees<br>every morning, all summer long.<p>Short one.
    <div class="comments"><p>First! I have seen these bees too, near the river.</div></div><footer>&copy; 2020</footer>"""
    assert extraction.main_text(page, model) == "Bees & trees\n\nBees visit the old trees every morning, all summer long.\n\nShort one."
    assert extraction.main_text(None, model) == extraction.main_text("<p", model) == ""


def test_training_pages_of_a_huge_table_are_not_empty(spark):
    pages = spark.range(12_000_000).select(F.col("id").cast("string").alias("html"))
    assert 0 < len(extraction.training_pages(pages, 10)) <= 20


def test_page_language_uses_text_then_host(spark):
    prepare_text_session(spark)
    words = {"en": "the cat and a dog went home early".split(), "de": "die katze und ein hund gingen heim".split()}
    said = lambda lang, k: " ".join(random.Random(k).choices(words[lang], k=30))
    known = spark.createDataFrame([(said(lang, k), lang) for lang in words for k in range(50)], "text string, lang string")
    rows = [(k, f"http://www.{lang}.example/x", f"<html lang=en><p>{said(lang, k)}</p>")
            for lang in words for k in range(20)]
    rows += [(90, "http://www.de.example/y", "<p></p>"), (91, None, None)]
    got = language.page_languages(spark.createDataFrame(rows, "page_id long, url string, html string"), known).collect()
    assert len(got) == len(rows)
    assert all(r.lang == r.url.split(".")[1] for r in got if r.url)


def test_pages_of_a_rare_language_are_identified(spark):
    prepare_text_session(spark)
    words = {"en": "the cat and a dog went home early".split(), "de": "die katze und ein hund gingen heim".split()}
    said = lambda lang, k: " ".join(random.Random(k).choices(words[lang], k=30))
    known = spark.createDataFrame([(said("en", k), "en") for k in range(3000)] + [(said("de", k), "de") for k in range(3)],
                                  "text string, lang string")
    pages = spark.createDataFrame([(k, f"http://{lang}.example/{k}", f"<p>{said(lang, k + 5000)}</p>")
                                   for lang in words for k in range(20)], "page_id long, url string, html string")
    got = language.page_languages(pages, known, max_training_docs=60).collect()
    assert len(got) == 40 and all(r.lang == r.url[7:9] for r in got)
    assert len(language.training_texts(known, 60)) < 120


def test_labelled_sample_of_a_huge_table_is_not_empty(spark):
    ids = spark.range(12_000_000).withColumnRenamed("id", "doc_id")
    rows = training.labelled_sample(ids.withColumn("text", F.col("doc_id").cast("string")), ids, F.lit(1), 10)
    assert 0 < len(rows) <= 20


def test_empty_tables_give_empty_results(spark, no_docs):
    labels = spark.createDataFrame([], "doc_id long, toxic int, domain string")
    items = spark.createDataFrame([], "item_id long, text string")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    for result in (similar.near_duplicates(no_docs), similar.keep_one_per_group(no_docs), quality.quality_report(no_docs),
                   contamination.contamination_report(no_docs, items), sharding.shard_report(no_docs),
                   toxicity.toxicity_report(no_docs, labels), mixing.mixing_report(no_docs, labels),
                   secrets.secrets_report(no_docs), extraction.extraction_report(pages),
                   language.page_languages(pages, no_docs),
                   archives.read_archives(archives.write_archives(archives.with_revisits(pages),
                                                                  archives.fresh_folder(spark, "warc")))):
        assert result.count() == 0


def test_pipeline_keeps_clean_documents_whole(spark, odd_dir):
    import corpus_pipeline

    out = corpus_pipeline.run(spark, odd_dir)
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    assert out.columns == [*docs.columns, "shard"] and out.count() > 0
    assert out.select(docs.columns).distinct().exceptAll(docs.distinct()).count() == 0
