"""The corpus jobs against plain versions, round trips and made-up texts with known answers."""

from __future__ import annotations

import gzip
import hashlib
import random
import time
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from procurelake.llm import boilerplate, decontaminate, licenses, mixing, secrets, sharding, toxicity, warc
from procurelake.llm.words import WordHashes, shingles
from procurelake.session import StageTables

from .brute import words

DOCS = "doc_id long, text string, source string, size string"


def made_up_docs(spark, seed=1, n=300):
    """Invented documents of three words' alphabet, with nulls, empty and long texts and copies."""
    rng = random.Random(seed)
    texts = [" ".join(rng.choices(["Ab", "cé", "d1"], k=rng.randint(0, 60))) for _ in range(n)]
    texts += [None, "", " \n", "x y z", "long text " * 20_000, texts[0], texts[0]]
    rows = [(i, t, rng.choice(["a", "é", "Z", "a", None]), "clash") for i, t in enumerate(texts)]
    return rows, spark.createDataFrame(rows, DOCS).repartition(4)


@pytest.mark.parametrize("per_pass", [10_000, 30, 2])
def test_contamination_matches_scanning_every_window(spark, monkeypatch, per_pass):
    monkeypatch.setattr(decontaminate, "_PIECE", 2)
    rows, docs = made_up_docs(spark, n=120)
    items = [(9, "cé d1 ab Ab cé, d1 ab ab CÉ d1 ab cé"), (10, "d1 d1 d1 d1"), (2, "x"), (2, "x"), (3, None), (4, "ab " * 11), (None, "cé cé cé")]
    windows = {}
    for item, text in items:
        found = words(text)
        for i in range(max(1, len(found) - 9) if found else 0):
            windows.setdefault(tuple(found[i : i + 10]), set()).update(() if item is None else {str(item)})
    expected = {}
    for doc_id, text, _, _ in rows:
        found, hit, names = words(text), set(), set()
        for window, ids in windows.items():
            for i in range(len(found) - len(window) + 1):
                if tuple(found[i : i + len(window)]) == window:
                    hit.update(range(i, i + len(window)))
                    names |= ids
        sha = hashlib.sha256(",".join(sorted(names)).encode()).hexdigest()
        expected[doc_id] = (len(found), len(hit), len(names), sha, bool(hit))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = decontaminate.mark_contamination(docs, benchmark, words_per_pass=per_pass)
    assert got.columns == [*docs.columns, "contamination"]
    assert {r.doc_id: tuple(r.contamination) for r in got.collect()} == expected
    assert decontaminate.mark_contamination(docs, benchmark.limit(0)).where("contamination.contaminated").count() == 0


def test_document_shards_tell_what_was_shuffled(spark, medium):
    table = {r.doc_id: (r.text or "").encode() for r in spark.read.parquet(f"{medium}/documents.parquet").collect()}
    got = sharding.document_shards(spark, medium).collect()
    assert {r.doc_id: (r["size"], r.text_crc32 or 0) for r in got} == {i: (len(t) + 16, zlib.crc32(t)) for i, t in table.items()}
    assert len(got) == len(table) and {r.shard for r in got} == set(range(40)) and {r.law for r in got} == {"key"}
    slots = sorted((r.shard, r.slot) for r in got)
    assert all(b == (a[0], a[1] + 1) or b == (a[0] + 1, 0) for a, b in zip(slots, slots[1:]))
    assert all(r.grown_shard in (r.shard, 40) for r in got) and any(r.grown_shard == 40 for r in got)


def plain_words(text):
    # Other white space than ASCII's belongs to words.
    return len([w for w in (text or "").translate(dict.fromkeys(range(9, 14), " ")).split(" ") if w])


def plain_targets(sizes):
    """Words to take from each source: shared by weight, again and again among those with room."""
    weights = {s: (3, 1, 2)[i % 3] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    targets, open_sources, rest = {}, set(sizes), 1.5 * sum(sizes.values())
    while open_sources:
        level = rest / sum(weights[s] for s in open_sources)
        full = {s for s in open_sources if level * weights[s] > 2 * sizes[s]}
        for s in full or open_sources:
            targets[s] = min(2.0 * sizes[s], level * weights[s])
            rest -= targets[s]
        open_sources -= full or set(open_sources)
    return targets


def test_mix_takes_whole_documents_near_every_target(spark, medium):
    table = spark.read.parquet(f"{medium}/documents.parquet")
    rows = {r.doc_id: r for r in table.collect()}
    sizes = {i: plain_words(r.text) for i, r in rows.items()}
    of_source = Counter()
    for i, r in rows.items():
        of_source[r.source] += sizes[i]
    targets = plain_targets(of_source)
    docs = table.selectExpr("*", "1 as _source", "map('a', 1) as block", "2 as shard")
    mixed = mixing.draw_mix(docs)
    drawn = mixed.collect()
    assert mixed.columns == [*docs.columns, "mix"]
    copies, words, shards = Counter(), Counter(), Counter()
    for r in drawn:
        assert (r.text, r.lang, r.n_chars, r.shard) == (*rows[r.doc_id][1:3], rows[r.doc_id].n_chars, 2)
        copies[r.doc_id] += 1
        words[r.source] += sizes[r.doc_id]
        shards[r.mix.shard] += 1
        assert r.mix.target == pytest.approx(targets[r.source]) and r.mix.source_size == of_source[r.source]
    assert max(copies.values()) == 2 and len(shards) == 32
    for source, target in targets.items():
        # Documents are taken whole, so half of the largest block may be missing or too much.
        assert abs(words[source] - target) <= max(n for i, n in sizes.items() if rows[i].source == source)
    assert sorted(mixing.draw_mix(docs.repartition(7)).select("doc_id", "mix.shard").collect()) == sorted((r.doc_id, r.mix.shard) for r in drawn)
    report = {r.doc_id: r for r in mixing.document_mix(spark, medium).collect()}
    assert report.keys() == rows.keys()
    for i, r in report.items():
        assert (r.size, r.taken) == (sizes[i], copies[i] * sizes[i]) and r.source_size == of_source[rows[i].source]


def test_quotas_are_split_evenly_and_filled_exactly(spark):
    draws = spark.createDataFrame([(s, d % 50, d) for s, n in (("a", 90), ("b", 30), ("c", 9)) for d in range(1, n + 1)], "source string, block int, draw int")
    quotas = mixing.split_quotas(draws, 3, 1)
    split = quotas.collect()
    per_shard, per_source = Counter(), Counter()
    for r in split:
        per_shard[r.shard] += r.quota
        per_source[r.source] += r.quota
    assert per_source == {"a": 90, "b": 30, "c": 9}
    assert len(per_shard) == 8 and set(per_shard.values()) <= {16, 17}
    filled = Counter((r.source, shard) for r in mixing.fill_quotas(draws, quotas).collect() for shard in r.shards)
    assert filled == {(r.source, r.shard): r.quota for r in split}


def test_mix_of_odd_documents(spark):
    rows = [(None, None, None), (None, "a b", None), (1, "", "empty"), (1, "c", "x"), (1, "c", "x"), (2, "d " * 10_000, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.draw_mix(docs).collect()
    assert {(r.doc_id, r.text, r.source) for r in mixed} <= set(rows)
    assert sum(r.source == "empty" for r in mixed) == 1  # without words, taken once
    assert mixing.draw_mix(docs.limit(0)).count() == 0
    assert mixing.tree_depth(0) == mixing.tree_depth(1 << 35) == 5 and mixing.tree_depth(1 << 46) == 16


def test_shards_are_numbered_without_gaps_and_grow_into_the_new_one(spark):
    rows, docs = made_up_docs(spark)
    docs = docs.withColumn("_row", F.create_map(F.lit("a"), F.col("doc_id")))
    placed = sharding.shuffle_into_shards(docs, shards=7, bucket_bytes=1000).collect()
    assert all(r["_row"] == {"a": r.doc_id} for r in placed)
    assert sorted((r.doc_id, r.text or "") for r in placed) == sorted((r[0], r[1] or "") for r in rows)
    for shard in range(7):
        slots = sorted(r.place.slot for r in placed if r.place.shard == shard)
        assert slots == list(range(len(slots))) and slots
    ids = spark.range(20_000).select(*[sharding.shard_of(F.col("id"), n).alias(f"s{n}") for n in (7, 8)])
    assert ids.where("s7 != s8 and s8 != 7").count() == 0
    counts = [r["count"] for r in ids.groupBy("s8").count().collect()]
    assert len(counts) == 8 and max(counts) < 1.1 * min(counts)
    assert sharding.shuffle_into_shards(docs.limit(0)).count() == 0


def test_archives_survive_damage(spark, tmp_path):
    pages = [(1, "http://a/", "same"), (2, None, "same"), (3, " ", None), (4, "http://b/ c", ""), (5, "u", "é" * 9_000_000), (6, "u", "WARC/1.1\r\n")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1)
    with StageTables(spark) as stages:
        warc.write_archives(table, str(tmp_path / "out"), stages)
    read = {r.record_id: r for r in warc.read_archives(spark, str(tmp_path / "out")).collect()}
    assert len(read) == 6 and not any(r.problem for r in read.values())
    for page, _, html in pages:
        record, payload = read[f"<urn:page:{page}>"], (html or "").encode()
        assert (record.payload_bytes, record.payload_digest) == (len(payload), warc.sha1_base32(payload))
        assert record.record_type == ("revisit" if page in (1, 3) else "response")
        assert record.record_type == "revisit" or bytes(record.payload) == payload
    assert read["<urn:page:1>"].refers_to == "<urn:page:2>"
    # Deliberately damaged archives, packed and plain.
    members = [warc.make_record({"WARC-Type": "resource", "WARC-Record-ID": str(i)}, bytes([65 + i]) * 500) for i in range(5)]
    for make in (bytes, gzip.decompress):
        parts = [make(m) for m in members]
        middle = len(parts[1]) // 2
        parts[1] = parts[1][:middle] + b"\xff\xff\xff" + parts[1][middle + 3 :]
        data = b"junk" + b"".join(parts[:4]) + parts[4][:-20]
        found = list(warc.salvage(data))
        assert [r.headers["warc-record-id"] for r in found if not r.problem] == ["0", "2", "3"]
        assert [r.start for r in found] == [0, *[r.end for r in found[:-1]]] and found[-1].end == len(data)
        assert sum(r.problem is not None for r in found) == 3
    assert list(warc.salvage(b"")) == []
    # An archive packed as one member, with a damaged record in the middle.
    plain = [gzip.decompress(member) for member in members]
    packed = gzip.compress(plain[0] + b"junk" + plain[1] + plain[2][:-30] + plain[3])
    found = list(warc.salvage(packed + members[4]))
    assert [r.headers.get("warc-record-id") for r in found] == ["0", None, "1", None, "3", "4"]
    assert {(r.start, r.end) for r in found[:5]} == {(0, len(packed))}


def test_large_pages_are_archived_apart(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "RECORDS_PER_FILE", 4)
    monkeypatch.setattr(warc, "FILE_BYTES", 400)
    pages = spark.createDataFrame([(i, "u", f"{i} " * (10 if i % 3 else 100)) for i in range(12)], "page_id long, url string, html string")
    with StageTables(spark) as stages:
        warc.write_archives(pages.coalesce(1), str(tmp_path / "out"), stages)
    records = warc.read_archives(spark, str(tmp_path / "out")).collect()
    per_file = Counter(r.path for r in records)
    assert len(records) == 12 and not any(r.problem for r in records)
    assert sorted(per_file.values()) == [2, 2, 4, 4]  # large pages have 200 bytes


def test_boilerplate_is_relative_to_its_site(spark):
    pages = [(i, "http://A.com/x", f"Menu\nonly {i}\n\nMenu\n footer ") for i in range(10)]
    pages += [(20, "https://b.org", "Menu\nfooter"), (21, "https://b.org:80/", None), (22, None, "Menu"), (23, "x", "")]
    table = spark.createDataFrame([(*p, 1) for p in pages], "page_id long, url string, text string, host int")
    got = {r.page_id: r for r in boilerplate.drop_boilerplate(table).collect()}
    assert all((got[i].text, got[i].n_lines, got[i].n_dropped) == (f"only {i}", 4, 3) for i in range(10))
    assert (got[20].text, got[20].host, got[21].text, got[22].text, got[23].n_lines) == ("Menu\nfooter", "b.org", "", "Menu", 0)
    assert boilerplate.drop_boilerplate(table.limit(0)).count() == 0
    two = spark.createDataFrame([(1, "http://a/", "x\ny"), (2, "http://a/", "x"), (3, "http://b/", "x")], "page_id long, url string, text string")
    assert {r.page_id: r.text for r in boilerplate.drop_boilerplate(two).collect()} == {1: "y", 2: "", 3: "x"}
    # A broken page is read once, however many tags it leaves open.
    for tag in ("<script ", "<!-- ", "<p ", "<b "):
        page = spark.range(1).select(F.concat(F.lit("seen<br>"), F.repeat(F.lit(tag), 200_000)).alias("t"))
        started = time.monotonic()
        assert page.select(boilerplate.text_of_html(F.col("t")).alias("t")).first().t.startswith("seen\n")
        assert time.monotonic() - started < 10
    html = spark.range(1).select(boilerplate.text_of_html(F.lit("<p>a<b>b</b><!-- x --></p><script>no</script>c &lt;")).alias("t"))
    assert [w for w in html.first().t.split("\n") if w.strip()] == ["ab ", " c <"]


def test_licences_are_found_inside_long_texts(spark):
    filler = " ".join(f"word{i}" for i in range(3000))
    rows = [(1, f"{filler} {licenses.TEMPLATES['MIT'][2]} {filler}"), (2, f"{filler}\nLicensed under CC BY-NC 4.0.\n"), (3, filler), (4, None), (5, "")]
    rows += [(6, f"{filler} {licenses.TEMPLATES['GPL-3.0'][0].upper()}"), (7, licenses.TEMPLATES["ISC"][0].replace("purpose", "aim"))]
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.license) for r in found) == [(1, "MIT"), (2, "CC-BY-NC-4.0"), (6, "GPL-3.0"), (7, "ISC")]


@pytest.mark.parametrize("name", licenses.TEMPLATES)
def test_licences_are_told_from_their_relatives(name):
    index = licenses.TemplateIndex(licenses.TEMPLATES, licenses.CONTAINMENT, licenses.RETRIEVAL)
    hashes = WordHashes()
    for text in licenses.TEMPLATES[name]:
        assert index.search(shingles(hashes.of(f"Some words first. {text} Some words after.".encode()))).keys() == {name}


def test_licences_that_stand_close_together_are_all_found(spark):
    text = {name: max(texts, key=len) for name, texts in licenses.TEMPLATES.items()}
    stated = [["MIT", "Apache-2.0"], ["MIT", "BSD"], ["ISC", "MIT", "GPL-2.0"], ["GPL-3.0", "GPL-2.0"], ["GPL-3.0", "GPL-3.0"], [*text]]
    rows = [(i, "Some words first. " + "\n".join(text[name] for name in names)) for i, names in enumerate(stated)]
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.license) for r in found) == sorted((i, name) for i, names in enumerate(stated) for name in set(names))
    assert {r.word for r in found if (r.doc_id, r.license) in {(0, "MIT"), (1, "MIT"), (2, "ISC")}} == {3}


def test_toxicity_is_learnt_from_positive_examples(spark):
    rng = random.Random(3)
    rows = []
    for i in range(1500):  # invented texts; "grumbleface" stands for an insult
        text = rng.choices([f"plain{k}" for k in range(300)], k=40)
        rows.append((i, " ".join(text + ["Grumbleface!"] * (i % 8 == 0)), int(i % 8 == 0)))
    table = spark.createDataFrame(rows + [(9001, None, None), (9002, "", None)], "doc_id long, text string, toxic int")
    model = toxicity.train_toxicity(table, table.select("doc_id", "toxic"))
    scored = table.withColumn("score", toxicity.toxicity_score(model, F.col("text"))).where(toxicity.is_held_out(F.col("doc_id")))
    wrong = [r.doc_id for r in scored.collect() if r.toxic is not None and (r.score >= toxicity.CUT_OFF) != bool(r.toxic)]
    assert len(wrong) <= 2
    assert 0 <= model.score(None) == model.score(b"") < toxicity.CUT_OFF
    assert toxicity.train_toxicity(table, table.select("doc_id", "toxic").limit(0)).score(b"x") == 0


def test_secrets_are_told_from_checksums(spark):
    rng = random.Random(4)
    rows = []
    for i in range(200):  # made-up credentials and checksums
        value = "".join(rng.choices("0123456789abcdef", k=40))
        rows.append((i, f"some words {'api_token =' if i % 2 else 'commit'} \"{value}\" and more", "src/a.py", i % 2))
    docs = spark.createDataFrame([*rows, (900, None, None, None), (901, "", None, None)], "doc_id long, text string, source string, label int")
    found = secrets.find_candidates(docs)
    assert found.count() == 200
    labelled = found.join(docs.select("doc_id", "label"), "doc_id")
    model = secrets.train_filter(labelled.where("doc_id < 120"))
    judged = secrets.judge_findings(found.where("doc_id >= 120"), model).collect()
    assert len(judged) == 80 and all(r.is_secret == bool(r.doc_id % 2) for r in judged)


def test_without_labels_no_finding_is_a_secret(spark):
    docs = spark.createDataFrame([(1, "a = 0123456789abcdef0123", "x")], "doc_id long, text string, source string")
    for rows in (docs, docs.limit(0)):
        found = secrets.find_candidates(rows)
        for label in ("null", "1"):
            model = secrets.train_filter(found.selectExpr("*", f"cast({label} as int) as label"))
            judged = secrets.judge_findings(found, model).collect()
            assert model is None and [(r.score, r.is_secret) for r in judged] == [(0.0, False)] * rows.count()


def test_every_secret_of_an_unspaced_word_is_found(spark):
    # Made-up credentials.
    one, two, padded = "0123456789abcdef0123", "Zx81Zx82Zx83Zx84Zx85", "abcdefghijk123=="
    texts = [
        f'{{"aws_secret_access_key":"{one}","note":"{two}"}}',
        f"see https://a.example/?token={one}&other={two} there",
        f"then AWS_SECRET_ACCESS_KEY={one}\nS3_SECRET_ACCESS_KEY={padded} end",
        "no_digits_in_this_name=short1 " + "é" * 200_000 + "a" * 200_000,
    ]
    docs = spark.createDataFrame([(i, text, "a") for i, text in enumerate(texts)], "doc_id long, text string, source string")
    found = {(r.doc_id, r.value): r for r in secrets.find_candidates(docs).collect()}
    assert set(found) == {(0, one), (0, two), (1, one), (1, two), (2, one), (2, "S3_SECRET_ACCESS_KEY"), (2, padded)}
    assert found[0, one].before.endswith('"aws_secret_access_key":"') and found[0, two].before == '","note":"'
    assert found[1, one].before == "see https://a.example/?token=" and found[1, two].before == "&other="
    assert found[2, one].before == "then AWS_SECRET_ACCESS_KEY=" and found[2, padded].before == "S3_SECRET_ACCESS_KEY="
    assert (found[1, one].after, found[1, two].after, found[2, padded].after) == ("", "there", "end")
