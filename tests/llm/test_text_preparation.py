"""Each text operator against a plain brute-force version, on small invented texts with odd rows."""

from __future__ import annotations

import collections
import random
import re

import pytest
from pyspark.sql import functions as F

from tallyfold.llm import (
    decontamination,
    fingerprints,
    language,
    licenses,
    line_chunks,
    main_text,
    near_duplicates,
    packing,
    repeated_bytes,
    sharding,
)

ROWS = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"


def invented(seed: int = 1, n: int = 40) -> list[tuple]:
    """Made-up documents: plain, copied, edited, null, empty, accented and one long text."""
    r = random.Random(seed)
    words = ["".join(r.choice("abcdeéß") for _ in range(r.randint(2, 6))) for _ in range(300)]
    texts = ["\n".join(" ".join(r.choice(words) for _ in range(r.randint(3, 25))) for _ in range(r.randint(1, 12))) for _ in range(n)]
    edited = texts[3].split(" ")
    edited[len(edited) // 2] = "Edited"
    texts += [texts[0], texts[0], " ".join(edited), None, "", "  \n ", "one", "one two", texts[5] + "\n" + texts[6], "?!", " ".join(r.choice(words) for _ in range(20_000))]
    return [(i * 3, t, "en", "src0", len(t or "")) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(invented(), ROWS).withColumn("size", F.lit("clash")).withColumn("group", F.lit(1)).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], ROWS)


def plain_words(text):
    lowered = (text or "").translate({c: c + 32 for c in range(65, 91)})
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def test_level_bins_keep_capacity():
    r = random.Random(4)
    sizes = [r.randint(1, 1000) for _ in range(3000)]
    loads = collections.Counter()
    for s, b in zip(sizes, sharding.level_bins(sizes, 7)):
        loads[b] += s
    assert set(loads) == set(range(7)) and max(loads.values()) - min(loads.values()) < 0.01 * sum(sizes) / 7
    assert sharding.best_fit_decreasing([5, 5, 3, 2, 4, 1], 10) == [0, 0, 1, 1, 1, 1]


def test_shards_keep_groups_and_number_slots(spark, nothing):
    rows = spark.createDataFrame([(i, i % 50, 10 + i % 7) for i in range(2000)], "doc_id BIGINT, group BIGINT, size BIGINT")
    out = sharding.number_within(sharding.shard_groups(rows, 4), "shard", ["doc_id"], "slot").collect()
    assert len(out) == 2000 and len({(r["group"], r["shard"]) for r in out}) == 50
    for s in range(4):
        assert sorted(r["slot"] for r in out if r["shard"] == s) == list(range(sum(r["shard"] == s for r in out)))


def test_packing_round_trip(spark, docs, nothing, tmp_path):
    import os

    import numpy as np
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    got = collections.defaultdict(list)
    for r in packing.pack_documents(docs, path, longest=64).collect():
        assert r["length"] & (r["length"] - 1) == 0 and r["length"] <= 64
        got[r["doc_id"]].append((r["start"], np.frombuffer(r["ids"], "<u4").tolist()))
    for doc_id, text, *_ in invented():
        ids = [i for _, part in sorted(got[doc_id]) for i in part]
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
    assert packing.pack_documents(nothing, path).count() == 0


def test_ids_of_added_tokens_and_long_white_space():
    import os

    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer, encode = Tokenizer.from_file(path), packing.load_encoder(path)
    for text in ("one<|endoftext|>two", "<|endoftext|>", *(f"one{space * 1_000_000}two" for space in " \t\n\u3000")):
        assert encode(text) == tokenizer.encode(text, add_special_tokens=False).ids
    assert encode("<|endoftext|>") == [50256]


def test_benchmark_windows(spark, docs, nothing):
    source = plain_words(invented()[2][1])
    items = [(1, " ".join(source[2:14]).upper()), (2, "one two"), (3, None), (4, "..."), (5, " ".join(source[:5]) + " other words that are nowhere else at all here")]
    bench = spark.createDataFrame(items, "item_id BIGINT, text STRING")
    windows = {i: [tuple(w[j:j + 10]) for j in range(max(1, len(w) - 9))] for i, t in items if (w := plain_words(t))}
    got = {r["doc_id"]: r for r in decontamination.benchmark_overlap(docs, bench).collect()}
    for doc_id, text, *_ in invented():
        words, hit, found = plain_words(text), set(), set()
        for item, own in windows.items():
            for w in own:
                for j in range(len(words) - len(w) + 1):
                    if tuple(words[j:j + len(w)]) == w:
                        hit |= set(range(j, j + len(w)))
                        found.add(str(item))
        r = got[doc_id]
        assert (r["n_words"], r["n_hit"], set(r["item_ids"] or [])) == (len(words), len(hit), found)
    assert decontamination.benchmark_overlap(docs, bench.limit(0)).filter("n_hit > 0").count() == 0
    assert decontamination.without_benchmark(nothing, bench).count() == 0


def test_license_places(spark):
    rows = [(1, "Released UNDER the\nMIT-License. again under the mit license"), (2, "mit license the under"), (3, None), (4, "CC BY-NC 4.0"), (4, "plain words"), (5, "Apache License, Version 2.0")]
    found = {(r["doc_id"], tuple(sorted(s["at"] for s in r["starts"])), tuple(r["labels"])) for r in licenses.find_notices(spark.createDataFrame(rows, "doc_id BIGINT, text STRING")).collect()}
    assert found == {(1, (1, 6), ("mit",)), (4, (0,), ("cc-by-nc",)), (5, (0,), ("apache-2",))}


def test_repeated_bytes_against_counting(spark, docs, nothing):
    texts = {d: (t or "").encode() for d, t, *_ in invented()}
    seen = collections.Counter(t[i:i + 200] for t in texts.values() for i in range(len(t) - 199))
    got = {r["doc_id"]: r for r in repeated_bytes.without_repeated_bytes(docs).collect()}
    for d, t in texts.items():
        gone = bytearray(len(t))
        for i in range(len(t) - 199):
            if seen[t[i:i + 200]] > 1:
                gone[i:i + 200] = b"\1" * 200
        assert got[d]["kept"] == bytes(b for b, g in zip(t, gone) if not g) and got[d]["n_removed"] == sum(gone)
        assert got[d]["n_spans"] == len(re.findall(b"\1+", bytes(gone)))
    assert repeated_bytes.without_repeated_bytes(nothing).count() == 0


def shingles(text):
    w = (text or "").encode().lower().split()
    return {tuple(w[i:i + 5]) for i in range(len(w) - 4)} or ({tuple(w)} if w else set())


def test_near_duplicate_groups_against_all_pairs(spark, docs, nothing):
    sets = {d: shingles(t) for d, t, *_ in invented()}
    group = {d: d for d in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert got == {d: (len(s), group[d], group[d] == d) for d, s in sets.items()}
    assert near_duplicates.near_duplicate_groups(nothing).count() == 0


def test_fingerprints_and_ring(spark):
    rows = spark.createDataFrame([(i, f"{i}", i) for i in range(300)], "doc_id BIGINT, text STRING, tie BIGINT")
    ring = fingerprints.in_ring_blocks(rows, "doc_id", "tie", rows_per_block=20).orderBy("_block", "_guest", "doc_id").collect()
    follows = {a["doc_id"]: b["doc_id"] for a, b in zip(ring, ring[1:]) if not a["_guest"]}
    assert follows == {i: (i + 1) % 300 for i in range(300)}
    a, b = "x" * 100 + "\nsecond\n\nthird", "x" * 100 + "\nSecond\n\nthird"
    t = spark.createDataFrame([(a, b)], "a STRING, b STRING").select(fingerprints.tree_fingerprint(F.col("a")).alias("a"), fingerprints.tree_fingerprint(F.col("b")).alias("b"))
    r = t.select("a", "b", fingerprints.likeness(F.col("a"), F.col("b")), fingerprints.changed_paragraphs(F.col("a"), F.col("b"))).first()
    assert r[0] != r[1] and 0.5 < r[2] < 1 and r[3] == [1]


def test_repeated_line_chunks(spark, docs, nothing):
    out = {r["doc_id"]: r for r in line_chunks.without_repeated_lines(docs).collect()}
    before = {d: t for d, t, *_ in invented()}
    assert out.keys() == before.keys() and out[0]["text"] == before[0] and out[0]["size"] == "clash"
    assert sum(r["removed_lines"] for r in out.values()) > 0
    everything = "\n".join(r["text"] or "" for r in out.values()).split("\n")
    assert set(everything) >= {line for t in before.values() for line in (t or "").split("\n")}
    assert line_chunks.without_repeated_lines(nothing).count() == 0


def test_repeated_passages_go_whole(spark):
    """Against looking up every run of lines in all earlier ones, on made-up texts with planted passages."""
    r = random.Random(3)
    line = lambda n: " ".join("".join(r.choice("abcdefgh") for _ in range(5)) for _ in range(n))
    pair, long, run = [line(4), line(6)], line(51), [line(r.randint(2, 30)) for _ in range(9)]
    edge = [[line(25), line(25)], [line(25), line(26)]]
    texts = [[line(5) for _ in range(r.randint(1, 8))] for _ in range(30)]
    texts += [[line(3), *p, line(3)] for p in (pair, [long], run, ["x" * 501], *edge) for _ in range(4)]
    texts += [run[1:8], ["one line"], ["one line"], ["one line", line(3)], [run[0], line(3), run[1]], *texts[:12]]
    size = lambda lines: (sum(len(x.split()) for x in lines), sum(map(len, lines)))
    seen, expected = set(), []
    for t in texts:
        gone = set()
        for i in range(len(t)):
            for j in range(i + 1, len(t) + 1):
                words, chars = size(t[i:j])
                if words > 50 or chars > 500 or j - i == len(t):
                    whole = words <= 50 and chars <= 500
                    gone |= set(range(i, j)) if (whole, *t[i:j]) in seen else set()
                    seen.add((whole, *t[i:j]))
        expected.append(("\n".join(x for i, x in enumerate(t) if i not in gone), len(gone)))
    docs = spark.createDataFrame([(i, "\n".join(t)) for i, t in enumerate(texts)], "doc_id BIGINT, text STRING").repartition(3)
    out = line_chunks.without_repeated_lines(docs).orderBy("doc_id").collect()
    assert [(x["text"], x["removed_lines"]) for x in out] == expected
    assert all(x["text"] == "" for x in out[-12:])
    assert "\n".join(x["text"] for x in out).count(pair[1]) == 4
    later = "\n".join(x["text"] for x in out[35:38] + out[39:42])
    assert not any(x in later for x in (long, *run))


def test_short_runs_stay_and_a_repeating_text_keeps_its_first_passage(spark):
    """Two made-up functions that end alike, a dialogue, and one line 30 times over."""
    ends = "        }\n    }\n    return 0;\n}"
    rows = [(1, f"int a() {{\n{ends}"), (2, f"int b() {{\n{ends}"), (3, "So?\nYes.\nNo."), (4, "Why?\nYes.\nNo."), (5, "\n".join(["ten words " * 5] * 30))]
    out = line_chunks.without_repeated_lines(spark.createDataFrame(rows, "doc_id BIGINT, text STRING")).orderBy("doc_id").collect()
    assert [x["text"] for x in out[:4]] == [t for _, t in rows[:4]]
    assert out[4]["text"].split("\n") == ["ten words " * 5] * 6


def test_blank_lines_go_with_the_line_above(spark):
    """On made-up lines of 30 words."""
    first, second = "first " * 30, "second " * 30
    rows = [(1, f"Heading\n\n{first}\n\n\n{second}"), (2, "\nHeading\n\nother text"), (3, f"new\n{first}\n{second}\n\nend"), (4, " \n"), (5, " \n")]
    out = line_chunks.without_repeated_lines(spark.createDataFrame(rows, "doc_id BIGINT, text STRING")).orderBy("doc_id").collect()
    assert [(x["text"], x["removed_lines"]) for x in out] == [(rows[0][1], 0), (rows[1][1], 0), ("new\nend", 3), (" \n", 0), (" \n", 0)]


def test_page_text():
    page = '<html><head><title>T</title></head><body><nav><a href="/x">Menu one two</a></nav><div class="ad">Buy this now</div><article><h1>The  title</h1><p>First &amp; best<br>line <b>bold</b>.<p>Next words here<script>no("</p>")</script></article><footer>Foot words</footer>'
    weights = {"article": 1.0, "nav": -2.0, "footer": -2.0, "div ad": -2.0, "head": -2.0}
    assert main_text.main_text(page, weights) == "The title\nFirst & best line bold.\nNext words here"
    assert main_text.main_text("", weights) == "" and main_text.main_text("<p", {}) == "<p"


@pytest.mark.parametrize("page", [
    '<html><head><title>T</title></head><body class="no-sidebar">{nav}<article>{text}</article>{end}',
    '<html><head><title>T</title></head><body><div class="site has-sidebar">{nav}<article>{text}</article><div class="comments"><article>So it is</article></div>{end}</div>',
    '<html><head><title>T</title></head><body><form id="menu-form">{nav}<main class="with-menu"><div class="has-share"><h1>{text}</h1></div></main>{end}</form>',
    '<html><head><title>T</title></head><body><div class="site has-sidebar">{nav}<div><h1>{text}</h1></div>{end}</div>',
    '<html><head><title>T</title><body>{nav}<article>{text}</article>{end}',
    '<html><head><title>T</title>{nav}<article>{text}</article>{end}',
])
def test_page_wrappers_keep_the_article(page):
    nav, end = "<nav>Menu one two</nav>", '<div class="comments">A reader says so</div><footer>Foot</footer>'
    text = "Words of the article that the page is about"
    assert main_text.main_text(page.format(nav=nav, text=text, end=end), {}) == text


@pytest.mark.parametrize("kind", ["article", "main"])
def test_article_goes_on_after_a_box(kind):
    long, box, last = ("word " * n for n in (300, 40, 30))
    for side in ("<aside>{}</aside>", '<div class="ad"><p>{}</p></div>', "<form>{}</form>"):
        for first, second in ((long, last), (last, long)):
            page = f"<body><nav>Menu</nav><{kind}><p>{first}</p>{side.format(box + '<a>x</a>' * 40)}<p>{second}</p></{kind}><footer>{box}</footer>"
            assert main_text.main_text(page, {}) == f"{first.strip()}\n{second.strip()}"


def test_language_of_unseen_texts():
    r = random.Random(2)
    make = lambda letters: " ".join("".join(r.choice(letters) for _ in range(5)) for _ in range(30))
    model = language.train([(make("abcde"), "aa") for _ in range(40)] + [(make("vwxyz"), "zz") for _ in range(40)])
    tagger = language.Tagger(model)
    got = [x[0] for x in tagger.label([make("abcde"), make("vwxyz"), None, "", "12 ?!", make("abcde") + " " + make("vwxyz") * 3])]
    assert got == ["aa", "zz", "und", "und", "und", "zz"]


def test_repeated_texts_leave_room_in_the_sample(spark, nothing):
    rows = [("copied words", "aa")] * 500 + [(f"zulu {'xyz'[i % 3] * (i + 1)}", "zz") for i in range(5)] + [(None, "bb"), ("text", None)]
    model = language.learn_languages(spark.createDataFrame(rows, "text STRING, lang STRING"), documents=6)
    assert model["labels"] == ["aa", "zz"]
    assert language.learn_languages(nothing)["labels"] == []


def test_rare_languages_are_learned(spark):
    """Three texts of one made-up language among 2,000 of another."""
    rows = [(f"ab {'abcdefghij'[i % 10] * (i % 200 + 1)} {'klmnopqrst'[i // 200]}", "aa") for i in range(2000)]
    rows += [(f"zulu {'xyz'[i]}", "zz") for i in range(3)]
    model = language.learn_languages(spark.createDataFrame(rows, "text STRING, lang STRING"), documents=5)
    assert model["labels"] == ["aa", "zz"]
    assert [x[0] for x in language.Tagger(model).label(["zulu zulu", "ab ab"])] == ["zz", "aa"]
