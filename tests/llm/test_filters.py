"""Host reputation, quality rules, languages, licences and benchmark leaks."""

import random
import re
import textwrap
from collections import Counter
from pathlib import Path

import numpy as np
from pyspark.sql import functions as F

from carelake.llm import decontaminate, langid, licences, perplexity, reputation

DOCS = "doc_id long, text string, lang string, host string, n long"


def test_urls_rules_and_reputation(spark):
    rules = [("allow", "com/"), ("block", "bad.com/en/")]
    urls = {1: "HTTP://WWW.Bad.com/en/1?q", 2: "http://a.com/x", 3: None, 4: "no-scheme/x", 5: "http://evilbad.com/en/",
            6: "https://b.org", 7: "http://c.org/?u=http://x/y", 8: "http://bad.com#/en/"}
    rows = [(i, u, None) for i, u in urls.items()]
    rows += [(100 + i, f"http://spam.net/{i}", 1) for i in range(60)] + [(200 + i, f"http://fine.net/{i}", 0) for i in range(60)]
    found = {r["page_id"]: r for r in reputation.judge_urls(spark.createDataFrame(rows, "page_id long, url string, bad int"), rules).collect()}
    assert len(found) == len(rows)
    assert [tuple(found[i])[1:5] for i in (1, 2, 3, 5)] == [
        ("www.bad.com", "/en/1", "bad.com/en/", "block"), ("a.com", "/x", "com/", "allow"), ("", "", None, "allow"),
        ("evilbad.com", "/en/", "com/", "allow")]
    assert (found[6]["host"], found[6]["path"], found[7]["path"], found[8]["rule"]) == ("b.org", "", "/", None)
    assert {found[100 + i]["verdict"] for i in range(60)} == {"block"} and {found[200 + i]["verdict"] for i in range(60)} == {"allow"}
    assert reputation.judge_urls(spark.createDataFrame([], "page_id long, url string, bad int"), rules).count() == 0


def test_names_ports_and_addresses(spark):
    hosts = {"a.b.co.in": ("b.co.in", "co.in"), "www.x.com:8080": ("x.com", "com"), "me@x.org.": ("x.org", "org"), "10.0.0.1:80": ("10.0.0.1", ""),
             "[::1]:443": ("[::1]", ""), "": ("", ""), "co.uk": ("co.uk", "co.uk"), "disco.uk": ("disco.uk", "uk")}
    name = reputation.site_name(F.col("host"))
    found = spark.createDataFrame([(h,) for h in hosts], "host string").select("host", reputation.registered_domain(name), reputation.public_suffix(name))
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == hosts


def test_reputation_blocks_unseen_pages_of_bad_hosts(spark):
    # Made-up labels: a tenth of the pages are bad, and two fifths on each fifth host. Half of the labels are held out.
    rng = random.Random(9)
    rows = [(i, f"http://host{i % 50}.org/{i}", int(rng.random() < (0.4 if i % 5 == 0 else 0.02)), "x") for i in range(6000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, bad int, _extra string")
    found = reputation.judge_urls(pages.withColumn("bad", F.when(F.col("page_id") % 4 < 2, F.col("bad"))), []).collect()
    assert {r["page_id"] for r in found if r["verdict"] == "block"} == {i for i in range(6000) if i % 5 == 0}
    assert reputation.judge_urls(pages.union(pages), []).count() == 12000


def counts(text: str | None) -> tuple:
    text = text or ""
    words = re.findall("[^\x20\x09-\x0d]+", text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    times = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if re.search("[^\x20\x09-\x0d]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_quality_counts_and_bands(spark):
    rng = random.Random(5)
    syllables = ["ra", "to", "mi", "lé", "su", "ne"]
    word = lambda: "".join(rng.choices(syllables, k=rng.randint(1, 4)))
    texts = [" ".join(word() for _ in range(rng.randint(12, 200))) for _ in range(150)]
    odd = [None, "", "\n", "a b c d \x1c", "x y\nx y\n\n x y\nx y", "one two three four five " * 4, "# * $ %&|<>", "word\n" * 30]
    noise = "".join(chr(rng.randint(33, 126)) + " " * (k % 5 == 0) for k in range(2000))
    rows = [(i, t, None if i % 2 else "xx", "h", 1) for i, t in enumerate([*texts, *odd, noise])]
    found = {r["doc_id"]: r for r in perplexity.rate_quality(spark.createDataFrame(rows, DOCS)).collect()}
    assert {i: tuple(r)[1:6] for i, r in found.items()} == {i: counts(t) for i, t, *_ in rows}
    assert all(r["base_failed"] == (r["n_words"] < 10 or 100 * r["n_repeat_words"] > 20 * r["n_words"]) for r in found.values())
    assert all(found[i]["kept"] for i in range(150)) and not found[len(rows) - 1]["kept"]
    assert perplexity.rate_quality(spark.createDataFrame([], DOCS)).count() == 0


def pair_model(texts: list[list[str]]):
    """Plain Kneser-Ney model of word pairs: a function of two words, and all words."""
    triples = {(a, b, c) for t in texts for a, b, c in zip(["", "", *t], ["", *t], t)}
    pairs = Counter((b, c) for _, b, c in triples)
    words = Counter(c for _, c in pairs)
    levels = [np.array([sum(min(n, 5) == k for n in x.values()) for k in range(6)]) for x in (pairs, words)]
    off, word_off = map(perplexity.discounts, levels)

    def probability(a: str, b: str) -> float:
        single = (max(words[b] - word_off[min(words[b], 3)], 0) + sum(word_off[min(n, 3)] for n in words.values()) / len(words)) / len(pairs)
        after = [n for (x, _), n in pairs.items() if x == a]
        return (pairs[a, b] - off[min(pairs[a, b], 3)] + sum(off[min(n, 3)] for n in after) * single) / sum(after)

    return probability, list(words)


def test_perplexity_equals_that_of_a_plain_word_model(spark):
    rng = random.Random(2)
    texts = [[rng.choice("abcdefgh") * min(int(rng.expovariate(0.7)) + 1, 9) for _ in range(rng.randint(0, 40))] for _ in range(60)]
    probability, words = pair_model(texts)
    assert all(abs(sum(probability(a, b) for b in words) - 1) < 1e-9 for a in ["", *words[:5]])
    docs = spark.createDataFrame([(i, " ".join(t), "xx", "h", 1) for i, t in enumerate(texts)], DOCS).repartition(3)
    for block_words in (1, 10**6):
        found = {r["doc_id"]: r["log_perplexity"] for r in perplexity.measure_texts(docs, block_words).collect()}
        for i, t in enumerate(texts):
            want = -np.mean([np.log(probability(a, b)) for a, b in zip(["", *t], t)]) if t else None
            assert found[i] == want if want is None else abs(found[i] - want) < 1e-9


def test_labelled_junk_is_rejected_and_good_texts_stay(spark, small):
    labels = spark.read.parquet(f"{small}/labels.parquet").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    rated = perplexity.rate_quality(spark.read.parquet(f"{small}/documents.parquet")).filter("not base_failed").join(labels, "doc_id")
    kept = {r["quality"]: r["share"] for r in rated.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("share")).collect()}
    assert kept[0] < 0.1 and kept[1] > 0.98


def test_languages_of_held_out_documents(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = langid.fit_language_filter(docs.filter(~held_out))
    right = langid.identify_languages(docs.filter(held_out), model).join(docs, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")))
    assert right.first()[0] > 0.97
    odd = spark.createDataFrame([(1, None, "en", "h", 1), (2, "", None, "h", 1), (3, "12 !?", None, "h", 1), (4, "é", None, "h", 1)], DOCS)
    assert [r["lang_pred"] == "und" for r in langid.identify_languages(odd, model).orderBy("doc_id").collect()] == [True, True, True, False]
    nothing = langid.fit_language_filter(docs.limit(0))
    assert {r["lang_pred"] for r in langid.identify_languages(docs.limit(5), nothing).collect()} == {"und"}


def test_more_languages_than_bits_in_a_word(spark):
    rng = random.Random(1)
    words = [["".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(30)] for _ in range(130)]  # made-up languages
    rows = [(130 * k + j, " ".join(rng.choices(w, k=40)), f"l{j:03}", "h", 1) for k in range(3) for j, w in enumerate(words)]
    docs = spark.createDataFrame(rows, DOCS)
    model = langid.fit_language_filter(docs.filter("doc_id < 260"))
    found = {r["doc_id"]: r["lang_pred"] for r in langid.identify_languages(docs, model).collect()}
    assert found == {r[0]: r[2] for r in rows}
    long = spark.createDataFrame([(1, rows[5][1] * 5000, None, "h", 1), (1, rows[5][1], None, "h", 1)], DOCS)
    assert [r["lang_pred"] for r in langid.identify_languages(long, model).collect()] == ["l005", "l005"]


def test_short_texts_have_a_language(spark):
    words = {"aa": ["we", "the", "a"], "bb": ["il", "les", "y"]}
    docs = spark.createDataFrame([(i, " ".join(w * 9), lang, "h", 1) for i, (lang, w) in enumerate(words.items())], DOCS)
    short = spark.createDataFrame([(i, w.upper(), lang, "h", 1) for i, (lang, w) in enumerate((x, w) for x, ws in words.items() for w in ws)], DOCS)
    found = langid.identify_languages(short, langid.fit_language_filter(docs)).join(short, "doc_id")
    assert found.filter("lang = lang_pred and score > 0.9").count() == 6


def test_licences_in_other_spelling(spark):
    mit = dict(licences.KNOWN_LICENCES)["MPL-2.0"].upper().replace(" ", "\n", 9).replace("LICENSE", "Licence")
    rows = [(1, "Copyright (c) 2020 Made Up\n\n" + mit, None, "h", 1), (2, "text\n  Released under the MIT licence!\nmore", None, "h", 1),
            (3, "Released under the MIT License, maybe", None, "h", 1), (4, None, None, "h", 1), (5, "", None, "h", 1),
            (6, "Released under the MIT License.", None, "h", 1)]
    found = licences.find_licences(spark.createDataFrame(rows, DOCS), licences.known_licences(spark)).collect()
    assert {tuple(r)[:3] for r in found} == {(1, "text", "MPL-2.0"), (2, "line", "MIT"), (6, "text", "MIT")}


def test_licence_phrases_on_a_line(spark):
    notice = "Free to use, as the copyright owner grants, with non-infringement."  # made up for this test
    mit = dict(licences.KNOWN_LICENCES[:1])["MIT"].replace("\n", " ").replace("NONINFRINGEMENT", "NON-INFRINGEMENT").replace("HOLDERS", "OWNERS")
    known = licences.known_licences(spark).union(spark.createDataFrame([("own", notice)], "licence string, text string"))
    rows = [(1, f"text\n{notice}\nmore", None, "h", 1), (2, f"text\n{mit}\nmore", None, "h", 1)]
    found = licences.find_licences(spark.createDataFrame(rows, DOCS), known).collect()
    assert {tuple(r)[:3] for r in found} == {(1, "line", "own"), (2, "line", "MIT")}


def test_full_licence_texts_however_their_lines_break(spark):
    files = {f.stem: f.read_text() for f in (Path(licences.__file__).parent / "licence_texts").iterdir()}
    assert {"BSD-2-Clause", "BSD-3-Clause", "Apache-2.0", "GPL-3.0-only", "LGPL-2.1-only", "MPL-2.0"} <= set(files)
    rows, want = [], {}
    for name, text in files.items():
        has_owner = re.compile(r"Copyright [(\[]").search  # copyright lines stay whole
        paragraphs = [x if has_owner(x) else re.sub(r"\s+", " ", x) for x in re.split(r"\n\s*\n", text)]
        for width in (30, 77, 10**6):
            lines = [y for x in paragraphs for y in ([x] if has_owner(x) else textwrap.wrap(x, width, break_long_words=False, break_on_hyphens=False))]
            want[len(rows)] = name
            rows.append((len(rows), "Copyright 2020 Made Up\nAll rights reserved.\n\n" + "\n".join(lines), None, "h", 1))
    found = licences.find_licences(spark.createDataFrame(rows, DOCS), licences.known_licences(spark)).filter("scope = 'text'").collect()
    assert {r["doc_id"]: r["licence"] for r in found} == want and len(found) == len(want)


def distance_to_part(item: str, text: str) -> int:
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        last, row[0] = row[:], i
        for j, b in enumerate(text, 1):
            row[j] = min(last[j] + 1, row[j - 1] + 1, last[j - 1] + (a != b))
    return min(row)


def test_edit_distance_matches_the_plain_table():
    rng = random.Random(4)
    for _ in range(200):
        item, text = ("".join(rng.choices("abc", k=rng.randint(1, n))) for n in (90, 60))
        want, got = distance_to_part(item, text), decontaminate.best_match(item, text, 30)
        assert (got and got[0]) == (want if want <= 30 and want < len(item) or got else None)


def test_edited_leaks_are_found(spark):
    rng = random.Random(6)
    text = lambda n: " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(n))
    items = [text(20) for _ in range(5)]
    edited = list(items[1])
    for i in range(5, 105, 14):
        edited[i] = "z"
    docs = [(1, text(50) + "\n" + items[0].upper() + text(9), None, "h", 1), (2, "".join(edited), None, "h", 1), (3, text(300), None, "h", 1),
            (4, items[2][:60], None, "h", 1), (5, None, None, "h", 1), (6, items[3] + " " + items[3], None, "h", 1)]
    benchmark = spark.createDataFrame([*enumerate(items), (9, None), (10, "short"), (0, items[0])], "item_id long, text string")
    found = decontaminate.find_benchmark_items(spark.createDataFrame(docs, DOCS), benchmark, block_chars=200)
    assert {tuple(r)[:3] for r in found.collect()} == {(1, 0, 0), (2, 1, sum(a != b for a, b in zip(edited, items[1], strict=True))), (6, 3, 0)}
    assert decontaminate.find_benchmark_items(spark.createDataFrame(docs, DOCS), benchmark.limit(0)).count() == 0


def test_short_items_must_stand_alone(spark):
    benchmark = spark.createDataFrame([(1, "What is 2 + 2 then?"), (2, "a cat"), (3, " ")], "item_id long, text string")
    docs = [(1, "So: what IS 2 + 2  then? Four", None, "h", 1), (2, "beta cat", None, "h", 1), (3, "a cat", None, "h", 1), (4, "a cats", None, "h", 1),
            (5, "extra cat, a cats; (a cat)", None, "h", 1), (6, "What is 2 + 3 then?", None, "h", 1)]
    found = decontaminate.find_benchmark_items(spark.createDataFrame(docs, DOCS), benchmark).collect()
    assert {tuple(r)[:3] for r in found} == {(1, 1, 0), (3, 2, 0), (5, 2, 0)}
