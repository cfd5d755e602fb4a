"""Corpus operators against plain Python readings of the same rule, on small invented texts with odd rows."""

import io
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from strata.llm import decontaminate, language_id, line_dedup, main_text, near_duplicates, packing, quality, sharding
from strata.llm import token_counts, tokens, warc

# Columns named like internal ones must pass through untouched.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, id int, shard int, h1 string"
WORDS = "amber basin copper delta ember fjord garnet harbor island jungle kettle lantern meadow nectar orchid".split()


def prose(seed: int, n: int) -> str:
    """Invented sentences."""
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(WORDS) for _ in range(n))


def table(spark, texts, first=0):
    rows = [(None if t == "no id" else i + first, t, "en", "web", len(t or ""), "r", 7, 3, "h") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


ODD = [None, "", " \n\t", "one", "x" * 50_000, "no id", "é ü  \U0001F600\r\n"]


def fold(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def test_lines_stay_in_the_first_document_only(spark):
    texts = [*ODD, "Shared line here\nown a\nShared line here", " shared LINE here\t\nshort\nb", "short\nshared line here\n", "Ümlaut lines stay\nümlaut lines stay"]
    docs = table(spark, texts).union(table(spark, texts[7:8], first=7)).repartition(3)
    holders = defaultdict(set)
    key = lambda line: fold(line.strip(line_dedup.WHITE_SPACE))
    rows = docs.select("doc_id", "text").collect()
    rank = lambda i: (i is None, i or 0)
    for i, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(rank(i))
    expected = Counter()
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or min(holders[key(x)]) == rank(i)]
        expected[i, text if kept == lines else "\n".join(kept)] += 1
    result = line_dedup.drop_repeated_lines(docs)
    assert result.columns == docs.columns
    assert Counter(tuple(r) for r in result.select("doc_id", "text").collect()) == expected


def test_line_found_in_every_task_has_one_owner(spark):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.concat(F.lit("the very same line\nown line of "), F.col("id")).alias("text"))
    kept = line_dedup.drop_repeated_lines(docs.repartition(16)).where(F.col("text").contains("very same")).collect()
    assert [r.doc_id for r in kept] == [0]


def shingle_components(rows, width, percent):
    sets, parent = [], {i: i for i, _ in rows}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", fold(text or ""))
        own = {tuple(words[k:k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()
        for j, other in sets:
            both = len(own & other)
            if both and 100 * both >= percent * (len(own) + len(other) - both):
                parent[max(root(i), root(j))] = min(root(i), root(j))
        sets.append((i, own))
    return {(i, len(own), root(i)) for i, own in sets}


def test_near_duplicates_equal_all_pairs_comparison(spark):
    texts = [t for t in ODD if t != "no id"] + ["a b", "A  b", "a b c", prose(1, 400)]
    rng = random.Random(5)
    for base in range(3):  # clusters whose members differ in a few words, some beyond the threshold
        words = prose(base, 120).split()
        for _ in range(25):
            changed = list(words)
            for _ in range(rng.randrange(6)):
                changed[rng.randrange(len(words))] = rng.choice(WORDS)
            texts.append(" ".join(changed))
    docs = table(spark, texts)
    for width, percent in ((3, 90), (5, 80)):
        expected = shingle_components([(r.doc_id, r.text) for r in docs.collect()], width, percent)
        for block_groups in (near_duplicates.BLOCK_GROUPS, 4):  # with 4, most shared shingles are split
            found = near_duplicates.near_duplicate_components(docs, width=width, percent=percent, block_groups=block_groups).collect()
            assert {tuple(r) for r in found} == expected
    kept = near_duplicates.one_of_each_group(docs.union(table(spark, texts[-1:], first=len(texts) - 1)))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.select("doc_id").collect()) == sorted(i for i, _, c in expected if i == c)


def test_ids_equal_the_tokenizer_library():
    coder, rng = tokens.encoder(tokens.default_vocabulary()), random.Random(2)
    parts = ["a", "b c", " ", "\n", "\t", " ", "é", "12", "'s", "!", " ", "<|endoftext|>", "\x1c", "word"]
    texts = ["".join(rng.choice(parts) for _ in range(25)) for _ in range(2000)] + [t for t in ODD if t]
    for text, ids in zip(texts, coder.encode_column(pa.array(texts)), strict=True):
        assert ids.tolist() == coder.whole.encode(text, add_special_tokens=False).ids
        assert coder.byte_lengths[ids].sum() == len(text.encode())


def test_packing_keeps_every_token_once_without_padding(spark):
    docs = table(spark, [*ODD, *[prose(i, 300) for i in range(40)]])
    pieces = packing.pack_documents(docs, size=256).collect()
    coder = tokens.encoder(tokens.default_vocabulary())
    joined, sequences = defaultdict(bytes), defaultdict(list)
    for p in sorted(pieces, key=lambda p: p.start):
        assert p.length * 4 == len(p.ids) and len(joined[p.doc_id]) == 4 * p.start
        joined[p.doc_id] += p.ids
        sequences[p.sequence_id].append((p.offset, p.length))
    for doc, text in docs.select("doc_id", "text").collect():
        assert np.frombuffer(joined[doc], "<u4").tolist() == [*coder.encode(text or "").tolist(), 1]
    for places in sequences.values():
        ends = np.cumsum([n for _, n in sorted(places)])
        assert [o for o, _ in sorted(places)] == [0, *ends[:-1]] and int(ends[-1]).bit_count() == 1


def test_hilbert_curve_visits_neighbours():
    points = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), -1).reshape(-1, 3)
    keys = packing.hilbert_keys(points, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(points[np.argsort(keys)], axis=0)).sum(1) == 1).all()


@pytest.mark.parametrize("rule", ["first", "last", "middle"])
def test_line_tokens_add_up(spark, rule):
    docs = table(spark, [*ODD, "a line\n\nand another\n"]).withColumn("lines", token_counts.line_sections("text"))
    counted = token_counts.count_section_tokens(docs, "lines", rule=rule)
    sums = {r.doc_id: r.n for r in counted.groupBy("row.doc_id").agg(F.sum("n_tokens").alias("n")).collect()}
    coder = tokens.encoder(tokens.default_vocabulary())
    assert sums == {r.doc_id: len(coder.encode(r.text or "")) for r in docs.collect()}


@pytest.mark.parametrize("rule", ["first", "last", "middle"])
def test_each_section_holds_the_tokens_whose_anchor_lies_in_it(spark, rule):
    rng, coder = random.Random(4), tokens.encoder(tokens.default_vocabulary())
    texts = ["".join(rng.choice(["harbor", " isl", "and", "\n", "é", "\U0001F600", "漢字", " "]) for _ in range(60)) for _ in range(20)]
    cuts = [[sorted(rng.sample(range(len(t) + 1), 2)) for _ in range(6)] for t in texts]  # sections overlap and leave gaps
    docs = spark.createDataFrame(list(zip(texts, cuts, strict=True)), "text string, cuts array<array<long>>")
    docs = docs.withColumn("parts", F.transform("cuts", lambda c: F.struct(c[0].alias("start"), c[1].alias("end"))))
    expected = Counter()
    for text, spans in zip(texts, cuts, strict=True):
        holder = [i for i, character in enumerate(text) for _ in character.encode()]  # the character of each byte
        at, anchors = 0, []
        for token in coder.whole.encode(text, add_special_tokens=False).ids:
            held = holder[at:at + int(coder.byte_lengths[token])]
            anchors.append({"first": held[0], "last": held[-1], "middle": held[(len(held) - 1) // 2]}[rule])
            at += len(held)
        expected.update((text, i, a, b, sum(a <= x < b for x in anchors)) for i, (a, b) in enumerate(spans))
    counted = token_counts.count_section_tokens(docs, "parts", rule=rule)
    assert Counter(tuple(r) for r in counted.select("row.text", "section", "start", "end", "n_tokens").collect()) == expected
    assert token_counts.count_section_tokens(docs.limit(0), "parts", rule=rule).count() == 0


def test_shards_are_even_and_keep_copies_together(spark):
    copies = [t for i in range(30) for t in [prose(i, 5)] * (i % 4 + 1)] + ["large group"] * 60 + [None, ""]
    shards = sharding.balanced_shards(table(spark, copies), F.coalesce("text", F.lit("")), n_shards=5).collect()
    sizes = Counter(r.shard for r in shards)
    assert len(shards) == len(copies) and max(sizes.values()) - min(sizes.values()) <= 1
    assert {(r.shard, r.slot) for r in shards} == {(s, i) for s, n in sizes.items() for i in range(n)}
    spread = defaultdict(set)
    for r in shards:
        spread[r.row.text or ""].add(r.shard)
    assert sum(len(s) > 1 for text, s in spread.items() if text != "large group") <= 4


def test_reworded_questions_are_found(spark):
    question = "A farmer named Alice sold 12 kg of apples and Alice kept 5 baskets for the village fair on Sunday morning"
    reworded = question.replace("Alice", "Robert").replace("12 kg", "40 lbs").replace("5", "9")
    mixed_up = question.replace("named Alice", "named Robert").replace("and Alice", "and Peter").replace("Sunday", "Monday").replace("12", "1")
    texts = [*ODD, prose(1, 80), f"{prose(2, 20)}.\n{question}. {prose(3, 20)}", f"{prose(4, 10)}. {reworded}", question[:40], mixed_up]
    items = spark.createDataFrame([(1, question), (2, None), (3, ""), (4, prose(99, 40))], "item_id long, text string")
    docs = table(spark, texts)
    leaks = {(r.id, r.item): r.reworded for r in decontaminate.find_leaks(docs, items, min_consistent=1.0).collect()}
    assert leaks == {(8, 1): False, (9, 1): True}
    clean = decontaminate.drop_leaking_documents(docs, items, min_consistent=1.0)
    assert clean.columns == docs.columns and clean.count() == len(texts) - 2


def test_questions_with_marks_inside_words_are_found(spark):
    questions = ["which of the old towns kept a long-standing rule on the sale of salt",
                 "which of the old towns kept the shopkeeper's-association rule on the sale of salt",
                 "which of the old towns had a cafe\u0301-concerto\u0301s and a rule on the sale of salt",
                 "\u0915\u093f\u0938 \u0928\u0926\u0940 \u0915\u0947 \u0915\u093f\u0928\u093e\u0930\u0947 \u092a\u0941\u0930\u093e\u0928\u0940 \u0930\u093e\u091c\u0927\u093e\u0928\u0940 \u0925\u0940 \u0914\u0930 \u0915\u094d\u092f\u094b\u0902"]
    items = spark.createDataFrame(list(enumerate(questions)), "item_id long, text string")
    docs = table(spark, [f"{prose(i, 20)}. {q}. {prose(i + 9, 20)}" for i, q in enumerate(questions)])
    assert {(r.id, r.item) for r in decontaminate.find_leaks(docs, items).collect() if r.share == 1} >= {(i, i) for i in range(4)}


def test_short_questions_are_found_inside_documents(spark):
    items = spark.createDataFrame([(1, "What is 12 times 7?"), (2, "who painted the ceiling")], "item_id long, text string")
    texts = [f"{prose(1, 20)}. What is 12 times 7? {prose(2, 20)}", f"{prose(3, 20)}. What is 13 times 7? {prose(4, 20)}",
             "what is 13 times 7", f"{prose(5, 9)}, who painted the ceiling", "the ceiling, who painted"]
    leaks = {(r.id, r.item, r.reworded) for r in decontaminate.find_leaks(table(spark, texts), items).collect()}
    assert leaks == {(0, 1, False), (2, 1, True), (3, 2, False)}


def test_changed_names_at_the_start_of_sentences_are_found(spark):
    question = "Tom has 5 apples. Tom buys 3 more apples. Tom gives 2 away. How many apples has Tom left?"
    docs = table(spark, [f"{prose(1, 20)}.\n{question.replace('Tom', 'Anna')} {prose(2, 20)}", question.lower()])
    leaks = decontaminate.find_leaks(docs, spark.createDataFrame([(1, question)], "item_id long, text string")).collect()
    assert (0, True) in {(r.id, r.reworded) for r in leaks}


def test_archives_round_trip(spark, scratch):
    big = "<p>" + "same page " * 30
    rows = [(3, "u3", big), (1, "u1", big), (2, None, None), (4, "u4", "tiny"), (5, "u5", "tiny"), (None, "x\ny", big), (6, "é", "é" * 90)]
    files = warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), scratch, file_bytes=200)
    found = {r.page_id: r for r in warc.read_archives(files).collect()}
    assert len(found) == len(rows) and files.agg(F.sum("n_records")).first()[0] == len(rows)
    for page, _, html in rows:
        revisit = page == 3
        assert found[page].record_type == ("revisit" if revisit else "response") and found[page].refers_to == (1 if revisit else None)
        assert found[page].payload_bytes == len((html or "").encode())
        assert found[page].payload is None if revisit else found[page].payload.decode() == (html or "")


def test_damaged_archives_are_refused():
    record = warc.record_bytes(1, "u", b"some payload", "00", None)
    good = warc._gzip_member(record)
    assert len(list(warc.read_records(io.BytesIO(good * 3)))) == 3
    for bad in (good[:-9], warc._gzip_member(record.replace(b"some", b"sore")), warc._gzip_member(record[:-6])):
        with pytest.raises(ValueError):
            list(warc.read_records(io.BytesIO(good + bad)))


def test_main_text_leaves_out_boilerplate():
    page = """<html><head><title>T</title><script>if (a < b) "</p>"</script></head><body><header>Site, name.</header>
      <nav><ul><li><a>Home</a><li><a>News</a></ul></nav><div class="cookie-notice">We use cookies, as all do.</div>
      <article><h1>Tea &amp; toast</h1><p>First, a <b>par</b>agraph.<br>It goes on, at length, with some more words.
      <p>Short.<ul><li>one<li>two</ul><form>Sign up</form><div id="comments"><p>Great, I liked it, really.</p></div></article>
      <aside>Related, maybe.</aside><footer>&copy; us</footer></body></html>"""
    expected = ["Tea & toast", "First, a paragraph. It goes on, at length, with some more words.", "Short.", "one", "two"]
    assert main_text.main_text(page) == "\n\n".join(expected)
    for broken in ("", "<", "<p", "<!-- ", "</p></div>", "<nav>only a menu</nav>"):
        assert main_text.main_text(broken) == ""
    assert main_text.main_text(page[:page.index("Short")]).startswith("Tea & toast")


LONG = "It goes on, at length, with some more words, and then it ends. "


def test_main_text_keeps_article_parts_with_boilerplate_names():
    parts = f"""<h1>Title</h1><p>{LONG * 3}</p><h2 class="section-header">Earlier</h2><section id="related-work"><p>{LONG * 2}</p></section>
      <section id="notification-settings"><p>{LONG * 3}</p></section>"""
    extra = f'<div class="share">Share</div><div class="related-posts"><a>More</a> <a>Old</a></div><div id="comments"><p>{LONG}</p></div>'
    expected = ["Title", (LONG * 3).strip(), "Earlier", (LONG * 2).strip(), (LONG * 3).strip()]
    for page in (f"<article>{parts}{extra}</article>", f'<form id="aspnetForm"><nav>Menu</nav><div>{parts}{extra}</div></form>'):
        assert main_text.main_text(f"<html><body>{page}</body></html>").split("\n\n") == expected


def test_main_text_without_article_tag_is_whole():
    page = f"<body><nav>Menu</nav><div class=post><h1>Title</h1><p>An intro.</p><div class=body><p>{LONG * 9}</p></div></div></body>"
    assert main_text.main_text(page).split("\n\n") == ["Title", "An intro.", (LONG * 9).strip()]
    page = f"<body><section><p>{LONG * 6}</p></section><section><p>{LONG * 2}</p></section></body>"
    assert main_text.main_text(page).split("\n\n") == [(LONG * 6).strip(), (LONG * 2).strip()]


def test_languages_by_held_out_accuracy(spark):
    letters = {"aa": "abcde", "bb": "cdefg", "cc": "efgab"}
    rng = random.Random(3)
    make = lambda lang: " ".join("".join(rng.choice(letters[lang]) for _ in range(5)) for _ in range(12))
    rows = [(lang, make(lang)) for lang in letters for _ in range(60)]
    trees = language_id.learn_languages(spark.createDataFrame(rows, "lang string, text string"))
    tests = [(lang, make(lang)) for lang in letters for _ in range(40)] + [("und", t) for t in (None, "", "12 !?")]
    found = spark.createDataFrame(tests, "lang string, text string").select("lang", language_id.language_of(trees)("text").alias("f")).collect()
    assert np.mean([r.lang == r.f.lang for r in found]) > 0.95 and all(0 <= r.f.score <= 1 for r in found)
    assert all(r.f.lang == "und" and r.f.score == 0 for r in found if r.lang == "und")


def test_code_lengths_are_those_of_the_context_trees():
    trees = language_id.ContextTrees({"x": ["abab"]}, order=1)
    part = next(iter(language_id.text_scan.slices(pa.array(["ab", "b"]))))
    # After a space "a" was seen once of one (1/2); after "a", "b" twice of two (2/3).  "b" after a space escapes
    # (1/2) to order 0, where it was seen twice among four bytes of two kinds (2/6).
    assert np.allclose(trees.code_lengths(part)[:, 0], [-np.log2(1 / 2 * 2 / 3), -np.log2(1 / 2 * 2 / 6)], atol=1e-5)


def test_quality_rules_reject_junk_only(spark):
    clean = [prose(i, 60 + i % 50) + "." for i in range(400)]
    junk = [" ".join(w + "%%$" for w in prose(1, 60).split()), (prose(2, 60) + "!! ").upper().replace(" ", "!! "), "few words", None, (prose(3, 10) + " ") * 9]
    docs = table(spark, clean + junk)
    kept = quality.keep_good_documents(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(range(len(clean)))


def test_junk_filling_much_of_a_source_is_rejected(spark):
    clean = [prose(i, 60 + i % 50) + "." for i in range(300)]
    # Made up for the test: many slightly different junk texts, and one of them copied more often than all others.
    junk = [" ".join(w + "%%$" for w in prose(1000 + i, 60).split()) for i in range(200)]
    kept = quality.keep_good_documents(table(spark, clean + junk + junk[:1] * 600))
    assert {r.doc_id for r in kept.select("doc_id").collect()} == set(range(len(clean)))


def test_small_sources_are_judged_too(spark):
    clean = [prose(i, 60 + i % 50) + "." for i in range(60)]
    # Made up for the test: one junk text in each of four sources of 16 texts.
    junk = [" ".join(w + "%%$" for w in prose(1000 + i, 60).split()) for i in range(4)]
    docs = table(spark, clean + junk).withColumn("source", (F.col("doc_id") % 4).cast("string"))
    assert {r.doc_id for r in quality.keep_good_documents(docs).select("doc_id").collect()} == set(range(len(clean)))


def test_pipeline_stages_take_empty_tables(spark, scratch):
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, table(spark, ODD).where("false"), scratch)
        assert result.count() == 0, name
        assert name == "packing" or result.columns == table(spark, ODD).columns


def test_sums_and_unspaced_scripts_are_found_inside_documents(spark):
    # Invented questions, one of numbers only and one each in Chinese and Thai.
    questions = ["12 + 30 = 42 - 7 * 3 + 5 / 2 - 19", "小明有五个苹果他又买了三个现在他一共有几个苹果", "แม่มีส้มเจ็ดผลให้ลูกสามผลเหลือกี่ผล", "1 + 2 = 3"]
    items = spark.createDataFrame(list(enumerate(questions)), "item_id long, text string")
    texts = [f"{prose(i, 30)} {q} {prose(i + 9, 30)}" for i, q in enumerate(questions)]
    texts += ["昨天" + questions[1] + "请回答。", "before 12km " + questions[0], prose(77, 200), "小明 和 苹果 12 30 42", *ODD]
    found = {(r.id, r.item) for r in decontaminate.find_leaks(table(spark, texts), items).collect()}
    assert found == {(0, 0), (1, 1), (2, 2), (3, 3), (4, 1), (5, 0)}


def test_common_words_far_apart_make_no_document_suspect(spark):
    """Documents of the items' own words in another order share no start of an item."""
    questions = [prose(i, 25) for i in range(30)]
    words = " ".join(questions).split()
    shuffled = [" ".join(random.Random(i).sample(words, 400)) for i in range(20)]
    items = spark.createDataFrame(list(enumerate(questions)), "item_id long, text string")
    assert decontaminate.find_leaks(table(spark, shuffled), items).count() == 0
    copied = [" ".join([*text.split()[:50 + i], questions[i], *text.split()[50 + i:]]) for i, text in enumerate(shuffled)]
    assert {(r.id, r.item, r.share) for r in decontaminate.find_leaks(table(spark, copied), items).collect()} == {(i, i, 1.0) for i in range(20)}


def test_quality_counts_equal_a_plain_reading(spark, scratch):
    texts = [*ODD, prose(1, 40), f"{prose(2, 12)}\n" * 3 + "own line #1\n \n" + prose(2, 12), "a b " * 30, "$5 & <b> " + prose(3, 30), "same\nsame\n\n\nsame \n"]
    table(spark, texts).write.parquet(f"{scratch}/documents.parquet")
    for row in quality.quality_rules(spark, scratch).collect():
        text = "no id" if row.doc_id is None else texts[row.doc_id]
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = defaultdict(list)
        for i in range(len(words) - 7):
            windows[tuple(words[i:i + 8])].append(i)
        repeated = {i + k for at in windows.values() if len(at) > 1 for i in at for k in range(8)}
        lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words, row.base_failed) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated), failed), text
        assert not (failed and row.kept)


def test_titles_in_article_headers_and_formulas_stay():
    page = ("<body><header>Site name</header><article><header><h1>On energy</h1></header><p>Mass and energy are one, as "
            "<math><semantics><mrow><mi>E</mi><mo>=</mo><mi>m</mi></mrow><annotation>E = m</annotation></semantics></math> tells, with some factor.</p></article></body>")
    assert main_text.main_text(page) == "On energy\n\nMass and energy are one, as E=m tells, with some factor."


def test_unclosed_tags_take_linear_time():
    text = main_text.main_text("<p>Some words. " + "<font>word, " * 20_000)
    assert text.count("word,") == 20_000


def test_fractions_and_numerals_are_no_letters(spark):
    trees = language_id.ContextTrees({"x": ["abab"], "y": ["cdcd"]}, order=1)
    texts = spark.createDataFrame([("\u00bd \u00b2 \u2167 12",), ("",), (None,), ("\u00bd a",)], "text string")
    assert [r.f.lang for r in texts.coalesce(1).select(language_id.language_of(trees)("text").alias("f")).collect()] == ["und", "und", "und", "x"]


def test_good_documents_are_kept_without_moving_their_texts(spark):
    words = "plain words of an ordinary text that says a little about something and then goes on for a while until it ends".split()
    texts = [" ".join(words[i % 7:] + words[:i % 7]) for i in range(60)] + ["too short", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'en' AS lang", "'web' AS source")
    kept = quality.keep_good_documents(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == list(range(60))
    assert "LeftAnti" not in kept._jdf.queryExecution().optimizedPlan().toString()
