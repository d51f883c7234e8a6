"""Copies, repeated passages, page text, archives and subwords, against brute force or exact round trips."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
import time
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from sharecast.llm import warc
from sharecast.llm.html_text import main_text
from sharecast.llm.near_duplicates import find_near_duplicates
from sharecast.llm.repeated_text import find_repeated_text, maximal_repeats
from sharecast.llm.subwords import compile_model, default_model
from sharecast.llm.warc import assemble_captures, page_archive, read_records, write_archive
from sharecast.session import fresh_dir


def near_copies() -> list[str | None]:
    rng = random.Random(11)
    texts: list[str | None] = [None, "", " \n", "one", "ONE", "one two"]
    for _ in range(12):
        base = [f"v{rng.randrange(3000)}" for _ in range(rng.choice([8, 60, 200]))]
        for _ in range(8):
            copy = list(base)
            for _ in range(rng.randrange(0, max(2, len(base) // 8))):
                copy[rng.randrange(len(copy))] = f"n{rng.randrange(10**6)}"
            texts.append(" ".join(copy))
    return texts + texts[-3:]


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicate_groups_match_all_pairs(spark, size):
    texts = near_copies()
    sets = []
    for text in texts:
        own = (text or "").lower().split()
        sets.append({tuple(own[i : i + size]) for i in range(max(1, len(own) - size + 1))} if own else set())
    group = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    docs = spark.createDataFrame(list(enumerate(texts)) + [(7, texts[7]), (None, "no id")], "doc_id long, text string")
    got = {r.doc_id: r for r in find_near_duplicates(docs, shingle_words=size).collect()}
    assert [got[i].component_id for i in range(len(texts))] == group
    assert [got[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]


def test_repeated_text_matches_all_windows(spark):
    rng = random.Random(4)
    letters = lambda n: "".join(rng.choice("abcdeé ") for _ in range(n))
    passage = letters(260)
    texts = [letters(500), None, "", "ab" * 400, letters(90) + passage + letters(40), passage, letters(30) + passage[20:180] + letters(200)]
    texts += [letters(50) + passage[a : a + 130] + letters(50) for a in range(0, 120, 7)] + [texts[0], passage[:99]]
    seen, expected = set(), {}
    for i, text in enumerate(texts):
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for at in range(len(raw) - 99):
            if raw[at : at + 100] in seen:
                gone[at : at + 100] = b"x" * 100
            seen.add(raw[at : at + 100])
        spans = [m.span() for m in re.finditer(b"x+", bytes(gone))]
        expected[i] = (spans, hashlib.sha256(bytes(b for b, g in zip(raw, gone) if not g)).hexdigest())
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: ([tuple(s) for s in r.spans], r.kept_sha256) for r in find_repeated_text(docs).collect()}
    assert got == expected


def test_crowded_anchors_give_the_same_result(spark, monkeypatch):
    monkeypatch.setattr("sharecast.llm.repeated_text.CROWDED", 1)
    test_repeated_text_matches_all_windows(spark)


def test_maximal_repeats_list_all_occurrences():
    groups = {length: sorted(found) for length, found in maximal_repeats([b"xabcdey", b"zabcdew", b"qbcdq"], min_length=3, longest=8)}
    assert groups == {5: [(0, 1), (1, 1)], 3: [(0, 2), (1, 2), (2, 1)]}


def test_main_text_keeps_the_article_only():
    story = "<p>Long, winding, careful sentence number one &amp; more.</p>" * 4
    page = f"""<html><head><title>t</title><style>p{{}}</style></head><body class="has-sidebar"><header><p>Site, name</p></header>
      <nav><ul><li><a href=/>Home</a></ul></nav><div class="cookie-notice">We, use, cookies</div>
      <div id=story><h1>Head  line</h1>{story}<div class="ad">Buy, now</div><ul><li>first<li>sec<b>ond</b></ul></div>
      <section class="comments"><p>{'I, too, think, so. ' * 50}</p></section><form>Mail <input></form><footer>&copy; x</footer><p>cut <a hre"""
    sentence = "Long, winding, careful sentence number one & more."
    assert main_text(page) == "\n".join(["Head line", *[sentence] * 4, "first", "second"])
    assert main_text(None) == main_text("") == main_text("<nav>x</nav>") == ""


def test_main_text_keeps_what_lies_beside_the_body():
    body = "<p>Long, winding, careful sentence of the body.</p>" * 9
    page = f"""<body><div><p>Far lead</p></div><div id=content><p>Lead</p><div>Short <b>intro</b></div>Bare text<div class=body>{body}</div>
      <div><a href=/1>One story</a> <a href=/2>Another story</a></div><p>Ending, see <a href=/>here</a></p></div><footer>x</footer></body>"""
    lines = ["Far lead", "Lead", "Short intro", "Bare text", *["Long, winding, careful sentence of the body."] * 9, "Ending, see here"]
    assert main_text(page) == "\n".join(lines)


@pytest.mark.parametrize("wrapper", ["div class='content has-sidebar'", "div class=no-sidebar", "div class='page with-nav'", "form id=page", "div class=sidebar-left"])
@pytest.mark.parametrize("mark", ["article", "main", "div"])
def test_no_wrapper_silences_the_article(wrapper, mark):
    noise = "<div class=sidebar><p>Aside</p></div><form>Mail <input></form><div class=related><article><p>Other story</p></article></div>"
    story = f"<{mark}><p>First, longer line of a story.</p><p>Second, last line of it.</p></{mark}>"
    comments = f"<div class=comments><p>{'I, too, think so. ' * 40}</p></div>"
    page = f"<body><{wrapper}>{story}{noise}{comments}</{wrapper.split()[0]}><div class=cookie-notice><p>{'We, use, cookies. ' * 40}</p></div></body>"
    assert main_text(page) == "First, longer line of a story.\nSecond, last line of it."


def test_furniture_longer_than_the_article_stays_out():
    for mark in ("article", "div"):
        assert main_text(f"<div class=ad><p>{'Buy, now. ' * 20}</p></div><{mark}><p>Short story.</p></{mark}>") == "Short story."
    assert main_text(f"<div class=menu-text>{'Our, many, offers. ' * 20}</div><article><p>Short story.</p></article>") == "Short story."


def test_names_inside_the_article_silence_only_furniture():
    kept = {"h2 id=social-media-use": "Social media use", "section id=related-work": "What others did.", "div class=share-price": "12.50",
            "h3 class=notice": "Notice", "p class=commentary": "A view."}
    gone = ["div class=share-buttons", "div class='related-posts'", "ul id=socialLinks", "div class='ad ad-2'", "section class=newsletter"]
    for mark in ("article", "main", "div"):
        story = "<p>First, longer line of a story that goes on.</p>" + "".join(f"<{n}>{text}</{n.split()[0]}>" for n, text in kept.items())
        furniture = "".join(f"<{n}>Look here</{n.split()[0]}>" for n in gone)
        assert main_text(f"<body><{mark}>{story}{furniture}</{mark}>").split("\n")[1:] == list(kept.values())


def test_time_grows_with_the_page_and_not_with_its_nesting():
    def seconds(size):
        start = time.process_time()
        main_text("<body>" + "<div class=note>x, y<b>" * size)
        return time.process_time() - start

    seconds(100)
    assert seconds(20_000) < 30 * seconds(2_000) + 0.1


def test_archives_give_every_capture_back(spark):
    nested = "a\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\nx"
    rows = [(1, "http://a/\r\nX: y", "same"), (2, None, "same"), (3, "u", None), (4, "u", ""), (5, "u", nested), (6, "u", "\r\n\r\n"), (7, "u", "é" * 9000)]
    path = fresh_dir(spark, "tests", "archive")
    write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), path)
    got = {int(re.search(r"captureKey: (\d+)", r.metadata[0])[1]): r for r in assemble_captures(read_records(spark, path)).collect()}
    assert {k: r.type for k, r in got.items()} == {1: "revisit", 2: "response", 3: "revisit", 4: "response", 5: "response", 6: "response", 7: "response"}
    assert all(got[i].payload == (html or "") for i, _, html in rows if got[i].type == "response")
    assert got[1].digest == got[2].digest and got[1].url == "http://a/%0D%0AX: y" and len(got[1].requests) == 1


def test_page_archive_measures_what_it_reads_back(spark, tmp_path, monkeypatch):
    rows = [(1, "u", "same é"), (2, "u", "same é"), (3, "http://a/WARC/1.1", "ends in WARC/1.1"), (4, None, None), (5, "u", "WARC/1.1\r\n")]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    sha1 = lambda text: base64.b32encode(hashlib.sha1(text.encode()).digest()).decode()
    expected = {i: (len((html or "").encode()), sha1(html or "")) for i, _, html in rows}
    got = lambda: {r.page_id: (r.payload_bytes, r.payload_digest) for r in page_archive(spark, str(tmp_path)).collect()}
    assert got() == expected
    # A payload that loses its last character on the way must show, in its revisits too.
    whole = warc._http_response
    monkeypatch.setattr(warc, "_http_response", lambda payload: whole(F.expr("left(payload, length(payload) - 1)")))
    cut = got()
    assert cut[1] == cut[2] == (5, sha1("same "))


def test_subwords_equal_the_library_and_decode_exactly():
    sentencepiece = pytest.importorskip("sentencepiece")
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    model, rng = compile_model(default_model()), random.Random(2)
    texts = ["", " ", "  two  blanks ", "Straße №5\n\t😀 ab\0c", "12345,67", "x" * 300, "你好，世界"]
    texts += ["".join(rng.choice("the réading of 12 \n.,'Wk") for _ in range(80)) for _ in range(300)]
    for text in texts:
        assert model.encode(text) == library.encode(text)
        assert model.decode(model.encode(text)) == text
