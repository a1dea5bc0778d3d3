"""Each operator against a brute-force version or an exact round trip, odd rows included.

All texts, addresses, numbers and keys are made up for the tests.
"""

from __future__ import annotations

import hashlib
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from webdelta.llm import (
    benchmark_overlap, host_rules, html_text, license_scan, personal_data, repeated_passages, simhash,
    source_mix, toxicity, web_archive,
)

DOCS = "doc_id long, text string, source string, lang string, verdict string, n_words long, value string"
WORDS = [f"w{i}" for i in range(400)]


def documents(spark, texts, source="a"):
    """Documents with extra columns whose names the operators also use."""
    return spark.createDataFrame(
        [(i, t, source if isinstance(source, str) else source[i], "en", "x", 7, "y") for i, t in enumerate(texts)], DOCS)


def prose(seed, n):
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


ODD = [None, "", " \n\t", "a", "a", prose(1, 30_000), "\U0001f600 é b"]


@pytest.fixture(params=["odd", "empty"])
def odd_docs(request, spark):
    texts = ODD if request.param == "odd" else []
    return documents(spark, texts)


def test_odd_rows_give_a_result_for_each_document(spark, odd_docs):
    n = odd_docs.count()
    classifier = personal_data.train_secret_classifier(odd_docs)
    counted = odd_docs.withColumn("_counts", host_rules.count_text("text"))
    nothing = spark.createDataFrame([], "doc_id long, toxic int")
    for result in (
        simhash.near_duplicate_groups(odd_docs), repeated_passages.remove_repeated_passages(odd_docs),
        personal_data.with_spans(odd_docs, classifier, "_spans"), host_rules.judge(counted),
        odd_docs.select(toxicity.toxicity_scorer(odd_docs, nothing)(F.col("text"))),
    ):
        assert len(result.collect()) == n
    assert license_scan.license_matches(odd_docs).count() == 0
    no_items = spark.createDataFrame([(1, None), (None, "x" * 50)], "item_id long, text string")
    assert benchmark_overlap.benchmark_matches(odd_docs, no_items).count() == 0
    assert source_mix.mix_sources(odd_docs, source_mix.mixing_plan(odd_docs)).count() == n


def test_licenses_are_found_anywhere_in_long_texts(spark):
    mit = license_scan.NOTICES["MIT"]
    texts = [prose(1, 900) + "\n" + mit.upper() + prose(2, 50), mit[:200], "Released under the MIT License", prose(3, 500)]
    rows = {(r["doc_id"], r["license"]) for r in license_scan.license_matches(documents(spark, texts)).collect()}
    assert rows == {(0, "MIT"), (2, "MIT-line")}
    with pytest.raises(ValueError):
        license_scan.license_matches(documents(spark, texts), {"short": "too short"})


def test_licenses_of_one_family_are_told_apart(spark):
    notices = license_scan.NOTICES
    names = ["GPL-2.0-or-later", "GPL-3.0-or-later", "AGPL-3.0-or-later", "LGPL-2.1-or-later", "GPL-2.0-line", "ISC", "0BSD",
             "CC0-1.0", "Unlicense", "CC-BY-NC-SA-4.0"]
    texts = [prose(i, 60) + " " + notices[name] + " " + prose(i + 50, 60) for i, name in enumerate(names)]
    texts += [notices["GPL-2.0-line"].replace("2", "1"), notices["GPL-2.0-line"] + " " + notices["GPL-3.0-line"]]
    rows = sorted((r["doc_id"], r["license"]) for r in license_scan.license_matches(documents(spark, texts)).collect())
    assert rows == [*enumerate(names), (len(names) + 1, "GPL-2.0-line"), (len(names) + 1, "GPL-3.0-line")]


def test_archive_round_trip(spark, tmp_path):
    same = "é" * 500
    pages = [(1, "http://a.example.org/x?y", same), (2, "http://b.example.org/", same), (3, None, None), (-4, "no url", ""),
             (5, "http://a.example.org/x?y#z", "small\r\n\r\n"), (6, "http://a.example.org/x?y", same[:-1])]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    index = web_archive.build_index(web_archive.write_archive(table, f"file://{tmp_path}/archive"))
    keys = table.select(web_archive.url_key(F.col("url")).alias("key"))
    rows = {r["page_id"]: r for r in web_archive.read_records(
        web_archive.find_captures(index, keys), f"file://{tmp_path}/archive").collect()}
    assert set(rows) == {p[0] for p in pages}
    for page_id, url, html in pages:
        data, row = (html or "").encode(), rows[page_id]
        assert (row["url"], row["payload_bytes"], row["payload_digest"]) == (url, len(data), hashlib.sha1(data).hexdigest())
        assert row["payload"] == (None if page_id == 1 else data)
    assert {i: r["refers_to"] for i, r in rows.items() if r["record_type"] == "revisit"} == {1: 2}
    one = keys.where("key like 'org,example,a%'").limit(1)
    assert {r["page_id"] for r in web_archive.find_captures(index, one).collect()} == {1, 5, 6}


def test_archive_keeps_rows_without_or_with_repeated_ids(spark, tmp_path):
    one, other, big = "a" * 1500, "b" * 1500, 2**62 + 1
    pages = [(None, "http://a.example.org/", one), (None, "http://a.example.org/", None), (big, "http://a.example.org/", one),
             (big, "http://a.example.org/", other), (big + 2, "http://b.example.org/", one)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    folder = f"file://{tmp_path}/archive"
    index = web_archive.build_index(web_archive.write_archive(table, folder))
    keys = table.select(web_archive.url_key(F.col("url")).alias("key"))
    rows = web_archive.read_records(web_archive.find_captures(index, keys), folder).collect()
    got = {(r["page_id"], None if r["payload"] is None else r["payload"].decode(), r["refers_to"]) for r in rows}
    assert len(rows) == 5 and got == {
        (None, one, None), (None, "", None), (big, None, big + 2), (big, other, None), (big + 2, one, None)}


PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def test_personal_data_equals_plain_patterns(spark):
    def valid(kind, text):
        digits = re.sub("[^0-9]", "", text)
        luhn = sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(digits[::-1])) % 10 == 0
        return {"email": True, "ip": kind != "ip" or all(int(p) <= 255 for p in text.split(".")),
                "card": 16 <= len(digits) <= 19 and luhn, "phone": 8 <= len(digits) <= 15}[kind]

    rng = np.random.default_rng(5)
    pieces = list("ab@.+-( )é\U0001f600 ") + ["1.2.3.4", "x@y.zz", "4111 1111 1111 1111", "+1 (20) 555-0100", "0", "25", "%"]
    texts = ["".join(rng.choice(pieces, 60)) for _ in range(200)] + ["1 " * 20_000, "a" * 50_000 + "@", "a@b.c+d@e.f"]
    docs = documents(spark, texts)
    found = personal_data.with_spans(docs, personal_data.train_secret_classifier(docs), "_spans").collect()
    for row in found:
        want = [(k, m.start(), m.end()) for k, p in PLAIN.items() for m in re.finditer(p, row["text"]) if valid(k, m[0])]
        assert [tuple(s) for s in row["_spans"] if s["kind"] in PLAIN] == want


def test_secrets_are_found_and_redacted(spark):
    key = "9f" * 20
    docs = documents(spark, [f'é token = "{key}" and me@x.example.org.', "see section-2024-overview", "commit 12ab34cd56ef78ab90"])
    spans = personal_data.with_spans(docs, personal_data.train_secret_classifier(docs), "_spans")
    texts = [r[0] for r in spans.select(personal_data.redacted(F.col("text"), F.col("_spans"))).collect()]
    assert texts[0] == 'é token = "<secret>" and <email>.' and texts[1] == "see section-2024-overview"


def test_secrets_at_sentence_ends_in_assignments_and_with_dots(spark):
    # The keys and the web token are made up for the test.
    key, aws, web = "9f" * 20, "AKIA" + "Q7" * 8, "eyJhbGciOiJIUzI1NiJ9.eyJzdWIiOiIxMjM0In0.c2lnbmF0dXJl0Zm9yX3Rlc3Rz"
    texts = [f"The password: {key}. Next", f"export API_KEY={aws}", f"token = {web}.", "at cdn-2024-node7a.example.org now"]
    docs = documents(spark, texts * 10)
    tokens = docs.limit(4).select(personal_data._tokens(F.col("text")).alias("t")).collect()
    assert [[(t["value"], t["before"]) for t in row["t"]] for row in tokens] == [
        [(key, "The password: ")], [(aws, "export API_KEY=")], [(web, "token = ")], []]
    spans = personal_data.with_spans(docs, personal_data.train_secret_classifier(docs), "_spans").limit(4)
    assert [r[0] for r in spans.select(personal_data.redacted(F.col("text"), F.col("_spans"))).collect()] == [
        "The password: <secret>. Next", "export API_KEY=<secret>", "token = <secret>.", texts[3]]


def test_mix_meets_weights_and_repeats(spark):
    sources = ["big"] * 1800 + ["small"] * 200
    docs = documents(spark, [prose(i, 20) for i in range(2000)], sources)
    plan = source_mix.mixing_plan(docs, entropy_share=1.0, most_repeats=3.0)
    use = {r["source"]: r["use"] for r in plan.collect()}
    assert use["small"] == pytest.approx(3.0, abs=0.01)
    mixed = source_mix.mix_sources(docs, plan)
    counts = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert counts["small"] == pytest.approx(600, abs=3) and counts["big"] == pytest.approx(1400, rel=0.05)
    assert mixed.groupBy("doc_id", "mix_epoch").count().where("count > 1").isEmpty()


def test_toxicity_on_texts_it_has_not_seen(spark):
    rng = np.random.default_rng(3)
    toxic = rng.random(500) < 0.3
    texts = [prose(i, 80) + (" vilewort " + prose(i + 999, 40) + " badterm" if t else "") for i, t in enumerate(toxic)]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, int(t)) for i, t in enumerate(toxic) if i < 300], "doc_id long, toxic int")
    score = toxicity.toxicity_scorer(docs, labels)
    got = np.array([r["s"] for r in docs.select("doc_id", score(F.col("text")).alias("s")).orderBy("doc_id").collect()])
    assert ((got[300:] >= toxicity.THRESHOLD) == toxic[300:]).mean() > 0.97


def test_benchmark_passages_with_edits(spark):
    items = [prose(i, 40) for i in range(5)]
    edited = items[1].replace("w1", "v1", 9)[5:]
    texts = [prose(90, 300) + " " + items[0].upper().replace(" ", "\n") + " end", edited + " " + prose(91, 50), prose(92, 500), items[2][:-8]]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    rows = {(r["doc_id"], r["item_id"]): r for r in benchmark_overlap.benchmark_matches(documents(spark, texts), bench).collect()}
    assert set(rows) == {(0, 0), (1, 1), (3, 2)}
    assert rows[1, 1]["edits"] == 5 + edited.count("v1")
    first = rows[0, 0]
    assert benchmark_overlap.normalised(texts[0])[first["start"]:first["end"]] == items[0] and first["edits"] == 0
    assert rows[3, 2]["edits"] == 8


def test_partly_quoted_items_are_found():
    item = prose(7, 90)[:400]
    texts = [prose(93, 60) + " " + item[at:at + 200] + " " + prose(94, 60) for at in range(0, 201, 20)]
    found = benchmark_overlap.PassageIndex([(5, item)]).matches([*texts, prose(95, 200), "x " + item])
    assert [(number, item_id) for number, item_id, *_ in found] == [(number, 5) for number in [*range(len(texts)), len(texts) + 1]]
    assert all(texts[number][start:end] in item for number, _, start, end, edits in found[:-1] if not edits)
    assert found[-1][2:] == (2, 402, 0)


def test_short_items_are_found_as_whole_words(spark):
    items = ["Who wrote Emma?", "2 + 2", "no", "\u4ec0\u4e48\u662f", " ", "Emma"]
    texts = [prose(96, 40_000) + " who  wrote\nemma? she", "12 + 2 or 2 + 25", "2 + 2", "nothing, No.", "\u8bf7\u95ee\u4ec0\u4e48\u662f\u6c34", "", "emmas"]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    rows = benchmark_overlap.benchmark_matches(documents(spark, texts), bench).collect()
    assert {(r["doc_id"], r["item_id"]) for r in rows} == {(0, 0), (0, 5), (2, 1), (3, 2), (4, 3)}
    for row in rows:
        text = benchmark_overlap.normalised(texts[row["doc_id"]])
        assert text[row["start"]:row["end"]] == items[row["item_id"]].lower() and row["edits"] == 0


def test_passages_in_long_texts_equal_plain_alignment():
    def fewest_edits(item, text):
        row = [0] * (len(text) + 1)
        for i, a in enumerate(item, 1):
            new = [i]
            for j, b in enumerate(text, 1):
                new.append(min(row[j - 1] + (a != b), row[j] + 1, new[-1] + 1))
            row = new
        return min(row)

    rng = np.random.default_rng(8)
    items = [prose(i, 12 + 9 * i) for i in range(4)]
    index = benchmark_overlap.PassageIndex(list(enumerate(items)))
    texts, places = [], {}
    for number in range(12):
        item = list(items[number % 4])
        for at in rng.choice(len(item), number // 2, replace=False):
            item[at] = rng.choice(["", "z", item[at] + "z"])
        before = prose(100 + number, 25_000 * (number % 3 == 0) + rng.integers(30)) + " "
        places[number] = "".join(item)
        texts.append(before + places[number] + " " + prose(200 + number, 9))
    found = {(number, item_id): (start, end, edits) for number, item_id, start, end, edits in index.matches(texts)}
    for number, passage in places.items():
        edits = fewest_edits(items[number % 4], passage + " ")
        if edits <= index.budgets[number % 4]:
            start, end, got = found.pop((number, number % 4))
            assert got == edits and fewest_edits(items[number % 4], texts[number][start:end]) == edits
    assert not found


def test_main_text_leaves_out_page_furniture():
    page = ("<html><head><title>T</title><script>'<p>'</script></head><body class=menu><nav><a href=/>Home</a></nav>"
            "<div class='ad'>Buy</div><article><header><h1>A &amp; B</h1></header><p>One<b>two</b>\n three<p>.<br>Four"
            "<div class='cookie notice'>OK?</div><section id=comments><p>First!</section></article><footer>(c)</footer>")
    assert html_text.main_text(page) == "A & B Onetwo three . Four"
    body = "Plain words without any marks. " * 5
    assert html_text.main_text(f"<ul><li><a>x</a><li><a>y</a></ul><div><p>{body}</p></div><ul><li><a>z</a></ul>") == body.strip()
    assert [html_text.main_text(p) for p in (None, "", "<p", "<div class='", "a<b")] == ["", "", "", "", ""]


def test_main_text_survives_names_around_it():
    article = "<article><header class='entry-header'><h1>Title</h1></header><p>Some text.</article>"
    side = "<aside><article><h1>Other</h1></article></aside>"
    for name in ("has-sidebar", "sidebar", "widget social"):
        assert html_text.main_text(f"<div class='{name}'>{article}</div>{side}") == "Title Some text."
    assert html_text.main_text(f"<div id=search>{side}</div>{article.replace('entry-header', 'header')}") == "Title Some text."
    assert html_text.main_text("<ul><li><a>x</a></ul><p>A short note.</p><div class=footer>Imprint and more</div>") == "A short note."


def test_host_with_many_failures_is_distrusted(spark):
    noisy = " ".join(f"{w}#" for w in WORDS[:100])
    texts = [prose(i, 100) for i in range(40)] + [noisy, prose(50, 100)] + ["too short"] * 40 + [noisy]
    docs = documents(spark, texts, ["good"] * 41 + ["bad"] * 42)
    judged = host_rules.judge(docs.withColumn("_counts", host_rules.count_text("text")))
    kept = {r["doc_id"] for r in judged.where("_verdict.kept").collect()}
    assert kept == set(range(42))  # noise passes on the good host only, clean text on both


def test_long_prose_is_not_taken_for_repetition(spark):
    rng = np.random.default_rng(6)
    long = [" ".join(rng.choice(WORDS[:60], 24_000)) for _ in range(6)]
    assert all(host_rules.text_counts(text)[4] > 0.2 * 24_000 for text in long)
    looped = prose(1, 300) + " " + " ".join(["over and over again"] * 40)
    judged = host_rules.judge(documents(spark, [*long, looped]).withColumn("_counts", host_rules.count_text("text")))
    broken = {r["doc_id"]: r["n"] for r in judged.select("doc_id", host_rules.soft_failures(F.col("_counts")).alias("n")).collect()}
    assert broken == {**dict.fromkeys(range(6), 0), 6: 1}


def test_counts_of_a_text():
    assert host_rules.text_counts("a b c\na b c\n\n \nx# a b c") == (10, 11, 1, 1, 9, 3)


def test_groups_equal_brute_force(spark):
    base = prose(1, 300).split()
    texts = [" ".join(base[:i] + ["new"] + base[i:]) for i in range(0, 300, 10)] + [prose(i, 60) for i in range(60)] + ["", None, "a b", "A  B"]
    rows = simhash.near_duplicate_groups(documents(spark, texts)).collect()
    prints = {}
    for i, text in enumerate(texts):
        words = (text or "").lower().split()
        hashes = [xxh64_intdigest(" ".join(words[k:k + 3]), 42) for k in range(max(1, len(words) - 2))] if words else []
        prints[i] = sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))
    group = {i: i for i in prints}
    for _ in prints:
        for i, a in prints.items():
            group[i] = min(group[j] for j, b in prints.items() if (a ^ b).bit_count() <= 3)
    assert {r["doc_id"]: (r["fingerprint"] % 2**64, r["component_id"]) for r in rows} == {i: (prints[i], group[i]) for i in prints}


def test_large_shards_lose_no_link(spark):
    rng = np.random.default_rng(2)
    values = np.unique([int(np.bitwise_or.reduce(1 << rng.choice(20, 3))) for _ in range(300)]).tolist()
    nodes = spark.createDataFrame(list(enumerate(values)), "node long, value long")
    whole, dealt = (simhash.component_labels(simhash.linked_nodes(nodes, 1, 4, size)).collect() for size in (4096, 20))
    assert sorted(map(tuple, whole)) == sorted(map(tuple, dealt))


def test_repeats_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    shared = [prose(i, 37).split() for i in range(6)]
    texts = [" ".join(sum(([*shared[rng.integers(6)][rng.integers(9):], *prose(9 * i + k, rng.integers(12)).split()]
                           for k in range(4)), [])) for i in range(40)] + ["same " * 50, None]
    seen, want = set(), {}
    for i, text in enumerate(texts):
        words = (text or "").split()
        gone = set()
        for k in range(len(words) - 19):
            window = tuple(words[k:k + 20])
            gone |= set(range(k, k + 20)) if window in seen else set()
            seen.add(window)
        want[i] = " ".join(w for k, w in enumerate(words) if k not in gone)
    assert {r["doc_id"]: r["kept_text"] for r in repeated_passages.remove_repeated_passages(documents(spark, texts)).collect()} == want


def test_large_ids_stay_exact_beside_nulls(spark):
    big, passage = 2**60 + 1, prose(70, 30)
    docs = spark.createDataFrame(
        [(big, prose(71, 9) + " " + passage), (None, passage), (big + 2, passage + " end"), (big + 1, "short")], "doc_id long, text string"
    ).coalesce(1)
    rows = {(r["doc_id"], r["n_removed"]) for r in repeated_passages.remove_repeated_passages(docs).collect()}
    assert rows == {(big, 0), (None, 0), (big + 2, 30), (big + 1, 0)}
    bench = spark.createDataFrame([(1, passage)], "item_id long, text string")
    found = {r["doc_id"] for r in benchmark_overlap.benchmark_matches(docs, bench).collect()}
    assert found == {big, None, big + 2}


@pytest.mark.parametrize("commits,tokens", [(90, 10), (50, 50), (10, 90)])
def test_secrets_are_told_by_the_name_before_them(spark, commits, tokens):
    rng = np.random.default_rng(commits)
    digest = lambda: "".join(rng.choice(list("0123456789abcdef"), 40))  # made up, no real keys or commits
    texts = [f"see commit {digest()} for more" for _ in range(commits)] + [f"set token = {digest()} here" for _ in range(tokens)]
    docs = documents(spark, texts)
    found = personal_data.with_spans(docs, personal_data.train_secret_classifier(docs), "_spans")
    flagged = [r["doc_id"] for r in found.where("exists(_spans, s -> s.kind = 'secret')").collect()]
    assert sum(i >= commits for i in flagged) >= 0.9 * tokens and sum(i < commits for i in flagged) <= 0.05 * commits


def test_many_matches_in_one_text_take_seconds(spark):
    text = " ".join(f"10.{i % 250}.{i // 250 % 250}.7" for i in range(100_000))
    started = time.monotonic()
    spans = documents(spark, [text]).select(personal_data.pattern_spans(F.col("text"), "ip").alias("s")).first()["s"]
    assert len(spans) == 100_000 and time.monotonic() - started < 40
    assert all(text[s["start"]:s["end"]] == s["value"] for s in spans[::997])


@pytest.mark.parametrize("inside,text", [
    ("<p>Then <math><mi>x</mi><mo>=</mo><mn>2</mn></math> holds</p>", "Then x=2 holds"), ('<p class="related">Related work</p>', "Related work"),
    ("<script src=/a/>track(0)</script><p>End</p>", "End"), ("<svg width=2 /><p>End</p>", "End")])
def test_articles_keep_formulas_and_named_paragraphs(spark, inside, text):
    page = f"<html><body><article><p>{prose(1, 60)}</p>{inside}</article></body></html>"
    row = spark.createDataFrame([(page,)], "html string").select(html_text.extract_main_text("html").alias("t")).first()
    assert row["t"] == f"{prose(1, 60)} {text}"


def test_near_duplicate_shards_stay_small_as_tables_grow(spark):
    for count in (0, 10**6, 10**9, 10**11, 10**13):
        parts = simhash.parts_for(count, 3, 4096)
        kept_bits = min((mask % (1 << 64)).bit_count() for mask in simhash._shard_masks(parts, 3))
        assert count / 2**kept_bits <= 4097 and parts <= 7
    values = np.random.default_rng(8).integers(0, 1 << 62, 300)
    values = np.unique(np.concatenate([values, values ^ 0b111, values ^ (1 << 40)])).tolist()
    nodes = spark.createDataFrame(list(enumerate(values)), "node long, value long")
    few, many = ({tuple(r) for r in simhash.component_labels(simhash.linked_nodes(nodes, 3, parts)).collect()} for parts in (None, 6))
    assert few == many and len(few) >= 600


def test_archive_folders_on_object_stores():
    assert web_archive.archive_uri("s3a://bucket/a/s3a://b") == "s3://bucket/a/s3a://b"
    assert web_archive.archive_uri("file:///srv/archive") == "file:///srv/archive"


def test_toxicity_learns_from_long_texts(spark):
    docs = spark.createDataFrame([(1, "word " * 60_000), (2, None), (None, "a"), (3, "b")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, 0), (None, 1), (3, None)], "doc_id long, toxic int")
    assert {(r["doc_id"], len(r["ids"])) for r in toxicity.training_sample(docs, labels).collect()} == {(1, 60_000), (2, 0)}


def test_toxicity_learns_from_every_labelled_text(spark):
    n = 5000
    docs = spark.range(n).select(F.col("id").alias("doc_id"), F.concat(F.lit("word w"), F.translate(
        F.col("id").cast("string"), "0123456789", "abcdefghij")).alias("text"))
    labels = docs.select("doc_id", F.lit(0).alias("toxic"))
    assert toxicity.training_sample(docs, labels).count() == n
    assert docs.select(toxicity.toxicity_scorer(docs, labels)(F.col("text")).alias("s")).first()["s"] == 0.5 / (n + 1)
