"""Quality rules, secrets, decontamination, language and quality models, on small rows built here."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import known_language
from sharecast.llm import decontamination
from sharecast.llm.decontamination import find_contamination, is_contaminated
from sharecast.llm.language import identify_languages, train_on_documents
from sharecast.llm.quality_model import fit_quality_model, score_quality
from sharecast.llm.quality_rules import quality_rules
from sharecast.llm.secrets import find_secrets, redact, update_ledger

DOCS = "doc_id long, text string, lang string"


def by_id(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def words(seed: int, n: int, start: int = 0) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(10_000)}x{start + i}" for i in range(n))


def test_quality_rules_measure_and_judge(spark):
    clean = "the cat sat on the mat and it was warm in the sun"
    loop = "one two three four five six " * 4
    docs = spark.createDataFrame(
        [(1, clean, 0), (2, None, 0), (3, "", 0), (4, "too short", 0), (5, loop, 0), (6, clean + " #$%" * 9, 0), (7, "a\n \na\nb c", 0)],
        "doc_id long, text string, words int",
    )
    got = by_id(quality_rules(docs))
    assert [i for i, r in got.items() if r.kept] == [1]
    assert (got[5].n_words, got[5].n_repeat_words, got[5].base_failed) == (24, 24, True)
    assert (got[6].n_symbols, got[6].base_failed) == (27, True)
    assert (got[7].n_words, got[7].word_chars, got[7].n_dup_lines) == (3, 5, 1)
    assert (got[2].n_words, got[3].n_words) == (0, 0)
    assert quality_rules(docs.limit(0)).isEmpty()


def test_marks_and_windows_are_counted_without_copies(spark):
    """Translating goes through a text letter by letter, and slicing copies every window of words."""
    docs = spark.createDataFrame([(1, "é!\v#ü\f$ <b>\r!! 😀|*"), (2, "a b c d e " * 2), (3, "a b c d e"), (3, None)], "doc_id long, text string")
    found = quality_rules(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_shouts", "n_repeat_words")
    assert sorted(map(tuple, found.collect())) == [(1, 6, 13, 6, 3, 0), (2, 10, 10, 0, 0, 10), (3, 0, 0, 0, 0, 0), (3, 5, 5, 0, 0, 0)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "translate(" not in plan and "slice(" not in plan


# The credentials below are made up for this test.
KEY = "AKIA" + "ABCDEFGH12345678"


def test_secrets_have_exact_spans_and_are_masked(spark):
    hexes = "0123456789abcdef" * 2
    texts = ["é password = 'hunter2hunter2' " + KEY, "token:secret:abcdefgh1", None, "", "x" + hexes, f"API-KEY api_key:{hexes}"]
    docs = spark.createDataFrame([(i, t, "a") for i, t in enumerate(texts + texts[:1])], "doc_id long, text string, blob_id string")
    found = find_secrets(docs).withColumn("masked", redact())
    spans = {r.doc_id: [(s.kind, s.start, s.end) for s in r.secret_spans] for r in found.collect()}
    assert spans[0] == spans[6] == [("assign", 2, 28), ("access", 30, 50)]
    assert spans[1] == spans[2] == spans[3] == []
    assert spans[4] == [("hex", 1, 33)]
    assert spans[5] == [("assign", 8, 48), ("hex", 16, 48)]
    masked = {r.doc_id: r.masked for r in found.collect()}
    assert masked[0] == "é [secret]' [secret]" and masked[5] == "API-KEY [secret]" and masked[2] is None


def test_ledger_scans_only_new_content(spark):
    old = spark.createDataFrame([("a " + KEY,), ("b",)], "text string")
    ledger = update_ledger(old)
    assert ledger.count() == 2
    grown = old.unionByName(old).unionByName(spark.createDataFrame([("new",)], "text string"))
    assert update_ledger(grown, ledger=ledger).count() == 1
    assert update_ledger(grown, ledger=ledger, rule_version="next").count() == 3


def test_a_ledger_folder_keeps_findings_between_calls(spark, tmp_path):
    ledger = str(tmp_path / "ledger")
    old = spark.createDataFrame([(1, "a " + KEY), (2, "b")], "doc_id long, text string")
    grown = old.unionByName(spark.createDataFrame([(3, "new " + KEY), (4, "a " + KEY), (5, None)], "doc_id long, text string"))
    for docs, n_blobs in ((old, 2), (grown, 3), (grown, 3)):
        found = {r.doc_id: r.secret_spans for r in find_secrets(docs, ledger=ledger).collect()}
        assert found == {r.doc_id: r.secret_spans for r in find_secrets(docs).collect()}
        assert spark.read.parquet(ledger).count() == n_blobs


def test_contamination_finds_every_shared_window(spark):
    item, short = words(1, 40), "only five words in here"
    docs = [
        (1, words(2, 30) + " " + " ".join(item.split()[7:20]).upper() + " " + words(3, 30)),  # exactly one window
        (2, words(2, 30) + " " + " ".join(item.split()[7:19]) + " " + words(3, 30)),  # one word less
        (3, "so: ONLY five-words in here!"), (4, None), (5, "..."), (6, item), (7, words(5, 2000) + " " + item),
    ]
    items = spark.createDataFrame([(10, item), (9, item), (11, short), (12, None), (13, "")], "item_id long, text string")
    got = by_id(find_contamination(spark.createDataFrame(docs, "doc_id long, text string"), items).withColumn("bad", is_contaminated()))
    assert {i: r.n_hit for i, r in got.items()} == {1: 13, 2: 0, 3: 5, 4: 0, 5: 0, 6: 40, 7: 40}
    assert got[1]["items"] == ["10", "9"] and got[3]["items"] == ["11"]
    assert [i for i, r in sorted(got.items()) if r.bad] == [1, 3, 6]


@pytest.mark.parametrize("broadcast_rows", [decontamination.BROADCAST_ROWS, 0])
def test_only_texts_that_share_fingerprints_are_moved(spark, monkeypatch, broadcast_rows):
    """Rows that repeat an id are judged by their own text; those without an id or a text are only counted."""
    monkeypatch.setattr(decontamination, "BROADCAST_ROWS", broadcast_rows)
    item = words(1, 40)
    docs = [(1, item), (1, item), (2, item + " more"), (2, "x " + words(2, 30)), (3, "Other TEXT"), (None, item), (4, None)]
    items = spark.createDataFrame([(10, item)], "item_id long, text string")
    found = find_contamination(spark.createDataFrame(docs, "doc_id long, text string"), items)
    got = sorted(((r.doc_id or 0, r.n_words, r.n_hit, r["items"], len(r.hits)) for r in found.collect()))
    assert got == [(0, 40, 0, [], 0), *[(1, 40, 40, ["10"], 1)] * 2, (2, 31, 0, [], 0), (2, 41, 40, ["10"], 1), (3, 2, 0, [], 0), (4, 0, 0, [], 0)]
    plan = found._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() != "Join":
        plan = plan.children().head()
    moved = plan.left().output()
    assert "text" not in [moved.apply(i).name() for i in range(moved.size())]


def test_languages_are_told_apart_even_within_a_text(spark):
    sample = {
        "en": "the weather was good and they walked through the old town with their friends".split(),
        "de": "das wetter war schön und sie gingen mit ihren freunden durch die alte stadt".split(),
    }
    rng = random.Random(3)
    text = lambda lang, n: " ".join(rng.choice(sample[lang]) for _ in range(n))
    known = spark.createDataFrame([(i, text(lang, 60), lang) for i, lang in enumerate(["en", "de"] * 20)] + [(99, None, "fr"), (98, "x", None)], DOCS)
    model = train_on_documents(known)
    mixed = text("en", 300) + " " + text("de", 700)
    docs = spark.createDataFrame([(1, text("en", 5).upper(), None), (2, text("de", 5), None), (3, mixed, None), (4, None, None), (5, "12 — 3", None)], DOCS)
    got = by_id(identify_languages(docs, model))
    assert [got[i].lang_pred for i in (1, 2, 3, 4, 5)] == ["en", "de", "de", "und", "und"]
    assert got[3].score == pytest.approx(0.7, abs=0.05) and got[4].score == 0


def test_texts_in_several_languages_stay_in_the_corpus(spark):
    sample = {
        "en": "the weather was good and they walked through the old town with their friends".split(),
        "de": "das wetter war schön und sie gingen mit ihren freunden durch die alte stadt".split(),
        "es": "el tiempo era bueno y ellos caminaron por la ciudad vieja con sus amigos".split(),
    }
    rng = random.Random(8)
    text = lambda lang, n: " ".join(rng.choice(sample[lang]) for _ in range(n))
    rows = [(i, text(lang, 60), lang) for i, lang in enumerate(["en", "de", "es"] * 15)]
    mixed = " ".join([text("en", 90), text("de", 60), text("es", 50)])
    docs = spark.createDataFrame(rows + [(100, mixed, "en"), (101, "12 — 3", "en"), (102, None, None)], DOCS)
    kept = {r.doc_id: r for r in known_language(spark, docs.withColumn("n_chars", F.lit(1)), "").collect()}
    assert set(kept) == {*range(45), 100} and kept[100].text == mixed and kept[100].n_chars == 1
    assert [kept[i].lang for i in range(45)] == ["en", "de", "es"] * 15
    none = docs.withColumn("lang", F.lit(None).cast("string"))
    assert known_language(spark, none, "").count() == docs.count() and known_language(spark, docs.limit(0), "").isEmpty()


def test_quality_model_learns_a_planted_signal(spark):
    rng = random.Random(5)
    plain = lambda: " ".join(rng.choice(["alpha", "beta", "the", "of", "gamma"]) + str(rng.randrange(99)) for _ in range(50))
    rows = [(i, plain() if i % 2 else plain().replace(" ", " ### "), i % 2) for i in range(400)]
    docs = spark.createDataFrame([r[:2] for r in rows] + [(1000, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows if i < 300] + [(301, None)], "doc_id long, quality int")
    got = by_id(score_quality(docs, fit_quality_model(docs, labels)))
    assert all((got[i].score >= 0.5) == bool(q) for i, _, q in rows if i >= 300)
    assert 0 <= got[1000].score <= 1
    assert all(r.score > 0.9 for r in score_quality(docs, fit_quality_model(docs, labels.where("quality = 1"))).collect())
    unlearned = fit_quality_model(docs, labels.limit(0))
    assert {r.score for r in score_quality(docs, unlearned).collect()} == {0.5} and score_quality(docs.limit(0), unlearned).isEmpty()
