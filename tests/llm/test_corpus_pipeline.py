"""Every stage of the corpus pipeline over small, odd documents."""

import math
from collections import Counter

import pytest

import corpus_pipeline
from essflow.llm import simhash

PASSAGE = "the ferry leaves the old harbour at nine and comes back with the evening tide on most days of the week"
# Documents made up for the tests: ids that are null, repeated or shared by different texts, and copies of all kinds.
ROWS = [(1, PASSAGE), (2, PASSAGE.upper()), (3, PASSAGE + " or so"), (4, None), (5, ""), (6, "12 34 --"), (7, "A short note"), (7, "A short note"),
        (7, "another text under the same number"), (8, "a short note"), (8, "A Short Note"), (None, "Nobody numbered this one"),
        (None, "nobody numbered this one"), (None, "nor this"), (None, PASSAGE), (9, "Alone"), (10, "mail me at someone@example.com today")]


@pytest.fixture(scope="module")
def docs(spark):
    """The rows with the columns of stored documents, and some whose names the operators use themselves."""
    rows = [(i, text, "en", None, len(text or ""), 0, "x", None) for i, text in ROWS]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, id int, component string, text_key string").repartition(4)


def plain(text):
    return (text or "").lower()


def test_only_documents_without_letters_go(spark, docs):
    got = corpus_pipeline.known_language(spark, docs, "")
    assert got.columns == docs.columns
    assert Counter((r["doc_id"], r["text"]) for r in got.collect()) == Counter(row for row in ROWS if any(c.isalpha() for c in row[1] or ""))


@pytest.mark.parametrize("labels,expected", [
    (lambda i, text: None, lambda i: None),
    (lambda i, text: ("fr" if i % 2 else "en") if i < 60 else None, lambda i: "fr" if i % 2 else "en"),
    (lambda i, text: None if text else "en", lambda i: None),
], ids=["none", "some", "only without letters"])
def test_missing_languages_are_filled_in_and_nothing_else_is_lost(spark, labels, expected):
    # Made-up French and English sentences.
    lines = ("the weather in the north was cold and the wind would not rest", "le temps dans le nord est froid et le vent ne veut pas se reposer")
    rows = [(i, f"{lines[i % 2]} {'abcdefghij'[i % 10] * 3}") for i in range(100)] + [(200, ""), (201, None)]
    table = spark.createDataFrame([(i, text, labels(i, text), "s", len(text or "")) for i, text in rows], "doc_id long, text string, lang string, source string, n_chars long")
    got = {r["doc_id"]: r["lang"] for r in corpus_pipeline.known_language(spark, table, "").collect()}
    assert got == {i: expected(i) for i in range(100)}


def test_one_of_each_group_of_equal_texts_stays(spark, docs):
    got = corpus_pipeline.exact_copies(spark, docs, "")
    assert got.columns == docs.columns
    greatest = {}
    for i, text in ROWS:
        greatest[plain(text)] = max(greatest.get(plain(text), -math.inf), -math.inf if i is None else i)
    kept = [(plain(r["text"]), -math.inf if r["doc_id"] is None else r["doc_id"]) for r in got.collect()]
    assert Counter(kept) == Counter(greatest.items())


def test_one_of_each_group_of_near_copies_stays(spark, docs):
    got = corpus_pipeline.near_copies(spark, docs, "")
    assert got.columns == docs.columns
    marks = {simhash.fingerprint((text or "").encode()) for _, text in ROWS}
    group = {m: m for m in marks}
    for _ in marks:
        group = {m: min(group[o] for o in marks if (m ^ o).bit_count() <= 2 or m == o) for m in marks}
    kept = [(group[simhash.fingerprint((r["text"] or "").encode())], r["doc_id"]) for r in got.collect()]
    least = {g: min((i for i, t in ROWS if i is not None and group[simhash.fingerprint((t or "").encode())] == g), default=None) for g in set(group.values())}
    assert Counter(kept) == Counter(least.items())


def test_personal_data_is_masked_and_nothing_dropped(spark, docs):
    got = corpus_pipeline.personal_data(spark, docs, "")
    assert got.columns == docs.columns
    assert Counter((r["doc_id"], r["text"]) for r in got.collect()) == Counter(
        (i, text and text.replace("someone@example.com", "[EMAIL]")) for i, text in ROWS)


def test_sequences_hold_every_token_once(spark, docs):
    rows = corpus_pipeline.sequences(spark, docs, "").collect()
    assert Counter(r["doc_id"] for r in rows if r["piece"] == 0) == Counter(i for i, _ in ROWS)
    places = sorted((r["sequence_id"], r["offset"], r["length"]) for r in rows)
    for before, after in zip(places, places[1:]):
        assert after[1] == (before[1] + before[2] if before[0] == after[0] else 0)
    assert places[0][1] == 0 and all(offset + length <= 2048 for _, offset, length in places)


# Made-up French and English sentences.
LINES = ("the weather in the north was cold and the wind would not rest", "le temps dans le nord est froid et le vent ne veut pas se reposer")


def test_a_label_that_the_text_refutes_gives_way(spark):
    rows = [(i, f"{LINES[i % 2]} {'abcdefghij'[i // 2 % 10] * 3} {'klmnopqrst'[i // 20] * 3}", "fr" if i % 2 or i == 40 else "en") for i in range(200)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r["doc_id"]: r["lang"] for r in corpus_pipeline.known_language(spark, table, "").collect()} == {i: "fr" if i % 2 else "en" for i in range(200)}


def test_sequences_follow_the_languages_found(spark, tmp_path):
    # Only some documents have a label; the words at the end keep them from being near copies.
    rows = [(i, f"{LINES[i % 2]} " + " ".join(f"{chr(97 + (i * k) % 26) * 3}{chr(97 + i % 26)}" for k in range(1, 30)), ("en", "fr")[i % 2] if i < 40 else None) for i in range(60)]
    spark.createDataFrame([(*row, "s", len(row[1])) for row in rows], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        str(tmp_path / "documents.parquet"))
    together = {}
    for r in corpus_pipeline.run(spark, str(tmp_path)).collect():
        together.setdefault(r["sequence_id"], set()).add(r["doc_id"] % 2)
    assert sorted(map(sorted, together.values()))[0] == [0] and all(len(kinds) == 1 for kinds in together.values())
    assert {1} in together.values()


def test_run_keeps_one_document_of_each_kind(spark, docs, tmp_path):
    docs.select("doc_id", "text", "lang", "source", "n_chars").write.parquet(str(tmp_path / "documents.parquet"))
    kept = {r["doc_id"] for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert {2, 7, 8, 9, 10} <= kept and not kept & {1, 4, 5, 6}


def test_stages_take_an_empty_table(spark, docs):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), "").count() == 0
