"""Each text operator against a plain computation over small, odd inputs."""

import base64
import hashlib
import math
import os
import re
import unicodedata
import zlib
from collections import Counter, defaultdict
from urllib.parse import unquote

import numpy as np
import pytest
import xxhash
from compare import data_dir

from essflow.llm import bpe, chat, disclosure, exact_dedup, language_id, lm_scoring, packing, quality_rules, queries, simhash, warc
from essflow.llm.components import connected_components
from essflow.llm.wordhash import word_hashes

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lowered(text):
    return (text or "").encode().lower().decode()


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.from_file(tokenizer_file("byte_bpe_50k.tiktoken"))


# Byte-level BPE

def test_bpe_equals_public_encoder_and_round_trips(spark, documents, texts, no_documents, vocabulary):
    import tiktoken

    with open(tokenizer_file("byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    public = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    got = bpe.decode(bpe.encode(documents, vocabulary), vocabulary).collect()
    short = [(i, t or "") for i, t in texts]
    assert Counter((r["doc_id"], tuple(r["token_ids"]), bytes(r["decoded"])) for r in got) == Counter(
        (i, tuple(public.encode_ordinary(t)), t.encode()) for i, t in short)
    assert sorted(map(str, bpe.encode(documents, vocabulary, decoded=True).collect())) == sorted(map(str, got))
    assert bpe.encode(no_documents, vocabulary).count() == 0


def test_perfect_hash_is_minimal_and_rejects_strangers(vocabulary):
    table = vocabulary.whole
    assert len(table.keys) == len(vocabulary.tokens) and all(v >= 0 for v in table.values)
    assert all(table.get(token) == rank for rank, token in vocabulary.tokens.items())
    assert table.get(b"no such token at all") is None


# Personal data

PLAIN = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(d := re.sub("[^0-9]", "", m)) <= 19 and disclosure._luhn(d)),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(re.sub("[^0-9]", "", m)) <= 15),
}


def plain_spans(text):
    found = [(kind, *m.span()) for kind, (pattern, right) in PLAIN.items() for m in re.finditer(pattern, text) if right(m[0])]
    return sorted(found, key=lambda s: (s[1], list(PLAIN).index(s[0])))


@pytest.mark.parametrize("text", [
    # made-up addresses and numbers
    "mail a.b@c.de, x@y@z.org. @no.pe a@b c@d..e me@host.co.uk.", "1.2.3.4.5.6.7.8 999.1.1.1 01.002.3.255 1.2.3.256.4.5",
    "4111 1111 1111 1111 and 4111-1111-1111-1112 4111  1111", "+1 (415) 555-0100 +44 20 7946 0958. +1 2 ++49(30)901820-0)", "", "12@3.4+5 6",
])
def test_direct_identifiers_equal_plain_patterns(text):
    assert disclosure.direct_identifiers(text) == plain_spans(text)


def test_luhn():
    assert disclosure._luhn("4111111111111111") and not disclosure._luhn("4111111111111112")


def test_terms_that_occur_only_beside_an_entity_are_masked(spark, no_documents):
    # "Quillby" is made up for the test and occurs only near one address; "meeting" is everywhere.
    fill = [" ".join(f"w{(i * 7 + j * 13) % 997}" for j in range(12)) for i in range(200)]
    rows = [(i, f"{fill[i]} meeting é {fill[i + 1]}") for i in range(100)]
    rows += [(100 + i, f"{fill[i]} meeting Quillby é ann@corp.example {fill[i + 50]}") for i in range(6)]
    rows += [(200, "Later Quillby went home, meeting nobody."), (201, None)]
    # Copies of one passage with small changes aren't evidence against the words in it.
    rows += [(300 + i, f"copied passage number{i} with steady words here bob@corp.example and more steady words after it") for i in range(9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    spans = {r["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in r["spans"]] for r in disclosure.find_disclosures(docs).collect()}
    assert spans[200] == [("term", 6, 13)]
    assert all([s for s in spans[i] if s[0] in PLAIN] == plain_spans(t or "") for i, t in rows)
    assert all(len(spans[i]) == 2 for i in range(100, 106)), spans
    assert all(len(spans[300 + i]) == 1 for i in range(9)), spans
    clean = {r["doc_id"]: r["text"] for r in disclosure.sanitise(docs).collect()}
    assert clean[200] == "Later [NAME] went home, meeting nobody." and clean[201] is None and clean[5] == rows[5][1]
    assert "[EMAIL]" in clean[100] and "ann@" not in clean[100] and len(clean) == len(rows)
    assert disclosure.find_disclosures(no_documents).count() == 0


def filler(n, words=40):
    """Different texts of made-up words that recur in many of them."""
    return [" ".join(f"w{(i * i * 31 + j * j * 17 + i * j * 7) % 499}" for j in range(words)) for i in range(n)]


def masked_words(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return Counter(texts[r["doc_id"]][s["start"]:s["end"]] for r in disclosure.find_disclosures(docs).collect() for s in r["spans"] if s["kind"] not in PLAIN)


def test_terms_are_the_same_without_a_limit_on_their_places(spark, monkeypatch):
    # The names and addresses are made up for the test; "common" is beside every address and in every text.
    fill = filler(400)
    texts = [f"{line} common" for line in fill[:300]]
    for who, times in (("Quillby", 9), ("Vantongeren", 4), ("Ostrelle", 2)):
        texts += [f"{fill[i]} common {who} {who.lower()}@corp.example common {fill[i + 90]}" for i in range(times)]
    texts += ["Later Quillby met Ostrelle"] + [f"{fill[i]} Vantongeren {i}" for i in range(40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    listed = []
    occurrences = disclosure._occurrences
    monkeypatch.setattr(disclosure, "_occurrences", lambda *args, places: listed.append((places, occurrences(*args, places=places))) or listed[-1][1])
    found = lambda: sorted(map(str, disclosure.find_disclosures(docs).collect()))
    limited = found()
    limits = disclosure._slot_limits
    monkeypatch.setattr(disclosure, "_slot_limits", lambda terms: (limits(terms) > 0) * np.uint8(40))
    assert found() == limited
    few, many = (rows.count() for places, rows in listed if places)
    assert few < many / 2 and any("term" in row or "removed" in row for row in limited)


def test_copies_with_small_changes_do_not_hide_what_other_contexts_reveal(spark):
    # The names, addresses and numbers are made up for the test.
    fill = filler(500)
    varied = [f"{fill[i]} Quillby ann@corp.example {fill[i + 100]}" for i in range(20)]
    copied = [f"this passage was copied with steady words number{i} here ann@corp.example and more steady words after it" for i in range(40)]
    assert masked_words(spark, fill + varied + copied) == {"Quillby": 20}


def test_names_in_a_fixed_signature_are_masked(spark):
    # The signature is made up for the test.
    fill = filler(500)
    signed = [f"{fill[i]}\nBo Tarrowby\nSenior Engineer, Millcorp\nbo@corp.example\n+1 415 555 0100" for i in range(12)]
    found = masked_words(spark, fill + signed + [f"{text} senior engineer" for text in fill[:100]])
    assert found["Tarrowby"] == 12 and not found["Engineer"] and not any(word.startswith("w") for word in found)


@pytest.mark.parametrize("copies", [1, 5])
def test_copied_documents_do_not_hide_names(spark, copies):
    # The name and its address are made up for the test.
    fill = filler(300)
    named = [f"{fill[i]} Quillby ann@corp.example {fill[i + 100]} quillby" for i in range(6)]
    assert masked_words(spark, fill + named * copies) == {"Quillby": 6 * copies, "quillby": 6 * copies}


def test_two_contexts_reveal_only_what_occurs_nowhere_else(spark):
    # The names and addresses are made up for the test.
    fill = filler(300)
    named = [f"{fill[i]} Quillby Tarrowby ann@corp.example {fill[i + 100]}" for i in range(2)]
    assert masked_words(spark, fill + named + [f"{fill[9]} tarrowby {fill[8]}"]) == {"Quillby": 2}


def test_disclosures_of_odd_texts(documents, texts):
    got = Counter((r["doc_id"], tuple((s["kind"], s["start"], s["end"]) for s in r["spans"])) for r in disclosure.find_disclosures(documents).collect())
    assert got == Counter((i, tuple(plain_spans(t or ""))) for i, t in texts)


# Quality

def is_letter_or_number(character):
    return unicodedata.category(character)[0] in "LN"


def plain_measures(text):
    words = WORD.findall(text or "")
    seen, covered = defaultdict(list), set()
    for i in range(len(words) - 4):
        seen[tuple(words[i:i + 5])].append(i)
    for places in seen.values():
        if len(places) > 1:
            covered |= {p + k for p in places for k in range(5)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines), len(lines) - len(set(lines)), len(covered),
            sum(not set(w) & set("#*$&|<>=~^\\{}+") and any(is_letter_or_number(c) for c in w) for w in words),
            sum(unicodedata.category(c) == "Lu" for c in text or ""))


def test_measures_equal_plain_counts(spark, documents, texts, no_documents):
    names = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_plain_words", "n_capitals"]
    got = Counter(tuple(r[c] for c in ["doc_id", *names]) for r in quality_rules.judge_quality(documents).collect())
    assert got == Counter((i, *plain_measures(t)) for i, t in texts)
    assert quality_rules.judge_quality(no_documents).count() == 0


def test_measures_of_stored_documents(spark):
    docs = spark.read.parquet(data_dir("sf0.01") + "/documents.parquet")
    want = {r["doc_id"]: plain_measures(r["text"]) for r in docs.collect()}
    got = {r[0]: tuple(r[1:]) for r in quality_rules.text_measures(docs).collect()}
    assert got == want


def test_accuracies_are_recovered_from_votes():
    import random

    # How often each rule is right on good and on bad documents.
    chance, true = random.Random(3), [(0.95, 0.95), (0.98, 0.6), (0.85, 0.85), (0.9, 0.5), (0.6, 0.7)]
    patterns = Counter()
    for _ in range(20_000):
        good = chance.random() < 0.7
        patterns[tuple(0 if chance.random() < 0.2 else (1 if (chance.random() < right[not good]) == good else -1) for right in true)] += 1
    share, accuracy = quality_rules.learn_accuracies(patterns)
    assert abs(share - 0.7) < 0.05
    assert all(abs(a - b) < 0.05 for found, right in zip(accuracy, true) for a, b in zip(found, right))


def test_one_sound_objection_outweighs_votes_that_miss_most_bad_documents(spark):
    # Made-up texts: bad ones are covered in symbols, half of them in capitals too; none repeats itself.
    words = [f"{a}{b}" for a in ("ran", "tel", "mor", "vis", "dun", "kep") for b in ("dom", "ling", "ter", "as", "ison", "ule", "ac")]
    good = [(i, " ".join(words[(i + k * 5) % len(words)] for k in range(40))) for i in range(300)]
    symbols = [(1000 + i, text.replace(" ", "### ")) for i, text in good[:25]]
    capitals = [(2000 + i, text.upper().replace(" ", "### ")) for i, text in good[25:50]]
    judged = {r["doc_id"]: r["is_good"] for r in
              quality_rules.judge_quality(spark.createDataFrame(good + symbols + capitals, "doc_id long, text string")).collect()}
    assert judged == {i: i < 1000 for i in judged} and len(judged) == 350


# Near-duplicates

def plain_fingerprint(text):
    words = WORD.findall(lowered(text))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    value = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    return value - (1 << 64) if value >> 63 else value


def plain_groups(marks, bits):
    root = {m: m for m in marks}

    def find(m):
        while root[m] != m:
            m = root[m]
        return m

    ordered = sorted(marks)
    for i, a in enumerate(ordered):
        for b in ordered[:i]:
            if ((a ^ b) & (2**64 - 1)).bit_count() <= bits:
                root[max(find(a), find(b))] = min(find(a), find(b))
    return {m: find(m) for m in marks}


def test_near_duplicates_of_odd_texts(documents, texts, no_documents):
    marks = [(i, plain_fingerprint(t)) for i, t in texts]
    groups = plain_groups({m for _, m in marks}, 2)
    least = {g: min(i for i, m in marks if groups[m] == g and i is not None) for g in set(groups.values())}
    got = Counter(tuple(r[:3]) for r in simhash.near_duplicates(documents).collect())
    assert got == Counter((i, m, least[groups[m]]) for i, m in marks)
    assert simhash.near_duplicates(no_documents).count() == 0


@pytest.mark.parametrize("bits", [0, 1, 2])
def test_close_fingerprints_lose_no_link_in_crowded_groups(spark, bits):
    import random

    chance = random.Random(9)
    marks = {chance.getrandbits(64) for _ in range(300)}
    centre = chance.getrandbits(64)
    marks |= {centre ^ sum(1 << chance.randrange(64) for _ in range(chance.randrange(5))) for _ in range(500)}
    marks = {m - (1 << 63) for m in marks if m < 1 << 64}
    links = simhash.close_fingerprints(spark.createDataFrame([(m,) for m in marks], "fingerprint long"), bits)
    got = dict(connected_components(links).collect())
    assert {m: got.get(m, m) for m in marks} == plain_groups(marks, bits)


def test_components_of_long_chains(spark):
    import random

    nodes = list(range(400))
    random.Random(1).shuffle(nodes)
    links = [(a, b) for a, b in zip(nodes[:300], nodes[1:300])] + [(a, b) for a, b in zip(nodes[300:], nodes[301:])] + [(5, 5)]
    got = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {n: min(part) for part in (nodes[:300], nodes[300:]) for n in part}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


# Packing

def test_packing_keeps_every_token_in_place(documents, texts, no_documents):
    from tokenizers import Tokenizer

    public = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    public.encode_special_tokens = True
    want = Counter()
    for i, t in texts:
        ids = [*public.encode(t or "", add_special_tokens=False).ids, 0]
        first = (len(ids) - 1) % 64 + 1
        for piece, end in enumerate(range(first, len(ids) + 1, 64)):
            start = max(0, end - 64)
            want[i, piece, start, end - start, zlib.crc32(b"".join(x.to_bytes(4, "little") for x in ids[start:end]))] += 1
    got = packing.pack(documents, tokenizer_file("byte_bpe_50k.tiktoken"), capacity=64).collect()
    assert Counter(tuple(r[:5]) for r in got) == want
    assert_gapless([(r["sequence_id"], r["offset"], r["length"]) for r in got], 64)
    assert packing.pack(no_documents, tokenizer_file("byte_bpe_50k.tiktoken")).count() == 0


def assert_gapless(seats, capacity):
    sequences = defaultdict(list)
    for sequence, offset, length in seats:
        sequences[sequence].append((offset, length))
    for row in sequences.values():
        at = 0
        for offset, length in sorted(row):
            assert offset == at
            at += length
        assert at <= capacity
    return len(sequences)


@pytest.mark.parametrize("seed", range(8))
def test_plan_seats_every_piece_and_wastes_little(seed):
    import random

    chance = random.Random(seed)
    capacity = chance.choice([30, 100, 2048])
    counts = Counter(min(capacity, 1 + int(chance.expovariate(3 / capacity))) for _ in range(chance.choice([5, 3000])))
    seats = []
    for length, first, end, each, sequence, place in packing.plan_places(counts, capacity):
        seats += [(sequence + i // each, place + i % each * length, length) for i in range(end - first)]
    assert Counter(length for _, _, length in seats) == counts
    used, tokens = assert_gapless(seats, capacity), sum(length * n for length, n in counts.items())
    large = sum(n for length, n in counts.items() if 2 * length > capacity)
    assert used <= max(large, 1.02 * tokens / capacity + 1) + 0.01 * used + 1


# Web archives

def test_archived_pages_read_back(spark, tmp_path):
    same = "<p>equal</p>"
    pages = [(1, "http://a/", same), (2, "http://b/\r\nWARC-Type: x", same), (3, None, None), (4, "http://d/", ""), (5, "u", "é\r\n\r\nWARC/1.1\r\n" * 5),
             (6, "http://f/", "x" * 3_000_000), (7, "http://g/", same), (8, "http://g/", "<p>other</p>"), (None, "http://n/", same)]
    frame = spark.createDataFrame([(*p, 0) for p in pages], "page_id long, url string, html string, offset int").repartition(3)
    got = {r["page"]: r for r in warc.archive_pages(frame, str(tmp_path / "archives")).collect()}
    for page, _, html in pages:
        data = (html or "").encode()
        row = got[None if page is None else str(page)]
        equal = max(p for p, _, h in pages if (h or "") == (html or "") and p is not None)
        assert (row["payload_bytes"], row["payload_digest"]) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        again = page is not None and page != equal
        assert (row["record_type"], row["refers_to"]) == (("revisit", str(equal)) if again else ("response", None))
        assert again or bytes(row["payload"]) == data
    assert warc.archive_pages(frame.limit(0), str(tmp_path / "none")).count() == 0


def test_length_and_digest_are_those_of_the_stored_payload(spark, tmp_path):
    import gzip

    # Deliberately corrupted for the test: payload and length differ from what the headers say.
    data = warc.record("1", "u", b"first", None).replace(b"first", b"worst").replace(b"Content-Length: 5\r\n", b"Content-Length: 6\r\n")
    member = gzip.compress(data)
    (tmp_path / "a.warc.gz").write_bytes(member)
    row = warc.read_records(spark.createDataFrame([("a.warc.gz", 0, len(member), "response", "1")], warc.INDEX), str(tmp_path)).first()
    assert (row["payload_bytes"], row["payload_digest"], bytes(row["payload"])) == (5, warc.digest(b"worst"), b"worst")


def test_any_gzip_layout_inflates_to_the_same_records():
    import gzip
    import io

    data = [warc.record(str(i), "u", b"p" * i * 1000, None) for i in range(40)]
    for packed in (gzip.compress(b"".join(data)), b"".join(map(gzip.compress, data))):
        assert [whole for _, whole in warc.records(warc.inflated(io.BytesIO(packed)))] == data
    with pytest.raises(ValueError):
        list(warc.records(iter([data[5][:-3]])))


# Languages

def test_languages_of_held_out_documents(spark, documents, no_documents):
    docs = spark.read.parquet(data_dir("sf0.01") + "/documents.parquet")
    model = language_id.train(docs.filter("doc_id % 4 != 0"))
    rows = language_id.identify(docs.filter("doc_id % 4 = 0"), model, carry={"lang": docs["lang"]}).collect()
    assert sum(r["lang"] == r["lang_pred"] for r in rows) > 0.95 * len(rows)
    assert all(0 <= r["score"] <= 1 for r in rows)
    odd = {r["doc_id"]: r["lang_pred"] for r in language_id.identify(documents, model).collect()}
    assert {i for i, lang in odd.items() if lang == "und"} == {1, 2, 3, 16}
    assert language_id.identify(no_documents, model).count() == 0


def test_without_labels_nothing_is_determined(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    assert language_id.identify(docs, language_id.train(docs)).first()["lang_pred"] == "und"


# Exact duplicates

def test_exact_duplicates(documents, texts, no_documents):
    groups = defaultdict(list)
    for i, t in texts:
        groups[lowered(t)].append(i)
    want = Counter()
    for i, t in texts:
        same = groups[lowered(t)]
        keep = max((x for x in same if x is not None), default=None)
        want[i, keep, len(same), i == keep] += 1
    got = exact_dedup.exact_duplicates(documents)
    assert Counter(tuple(r[:4]) for r in got.collect()) == want
    assert exact_dedup.exact_duplicates(no_documents).count() == 0


def test_texts_that_differ_after_the_prefix_are_told_apart(spark):
    rows = [(i, "same start " * 40 + str(i % 3)) for i in range(9)]
    got = exact_dedup.exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: (r["keep_id"], r["group_size"]) for r in got} == {i: (6 + i % 3, 3) for i in range(9)}


# Language-model scores

def plain_base(rows, held):
    tokens = lambda t: [*WORD.findall(lowered(t)), None]
    counts = Counter(w for i, t in rows if not held(i) for w in tokens(t))
    n, v = sum(counts.values()), len(counts)
    return {i: (len(tokens(t)), sum(counts[w] > 0 for w in tokens(t)), n, sum(math.log10((counts[w] + 0.5) / (n + 0.5 * (v + 1))) for w in tokens(t)))
            for i, t in rows}


def test_scores_of_odd_texts(spark, documents, texts, no_documents):
    want = plain_base(texts, lambda i: i is None or i % 5 == 1)
    for r in lm_scoring.score_texts(documents, documents["doc_id"] % 5 == 1).collect():
        n, known, total, base = want[r["doc_id"]]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (n, known, total)
        assert r["base_score"] == pytest.approx(base) and r["score"] < 0
    assert lm_scoring.score_texts(no_documents, no_documents["doc_id"] == 1).count() == 0


def test_interpolation_beats_word_frequencies_on_held_out_documents(spark):
    docs = spark.read.parquet(data_dir("sf0.01") + "/documents.parquet")
    rows = lm_scoring.score_texts(docs, docs["doc_id"] % 5 == 1).collect()
    want = plain_base([(r["doc_id"], r["text"]) for r in docs.select("doc_id", "text").collect()], lambda i: i % 5 == 1)
    assert all(r["base_score"] == pytest.approx(want[r["doc_id"]][3]) for r in rows)
    held = [r for r in rows if r["held_out"]]
    assert sum(r["score"] for r in held) > sum(r["base_score"] for r in held)


def test_word_hashes_find_words_across_blocks(monkeypatch):
    from essflow.llm import wordhash

    texts = [b"", b"A b\tc  dd ", b" ", b"abcdefghijklmnopqrstuvwxyz b", "é É".encode()]
    for size in (4, 1 << 20):
        monkeypatch.setattr(wordhash, "BLOCK", size)
        hashes, text, start, end = word_hashes(texts)
        words = [texts[t][a:b].lower() for t, a, b in zip(text, start, end)]
        assert words == [w for t in texts for w in t.lower().split()]
        assert len(set(hashes.tolist())) == len(set(words))


# Chat

def test_every_participant_becomes_the_assistant(spark):
    turns = spark.createDataFrame([(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi"), (1, 2, "bob|>", None), (1, 3, None, "?"), (1, 3, None, "?"),
                                   (2, 0, "system", "alone"), (None, None, "eve", "psst")], "conv_id long, turn int, role string, text string")
    rows = chat.rotate_perspectives(turns).collect()
    assert Counter((r["conv_id"], r["perspective"]) for r in rows) == {(1, "ann"): 5, (1, "bob|>"): 5, (1, "unknown"): 5, (None, "eve"): 1}
    text = "".join(r["segment"] for r in sorted(rows, key=lambda r: (r["turn"] or 0, r["turn_key"])) if (r["conv_id"], r["perspective"]) == (1, "ann"))
    assert text == ("<|system|>\nBe kind.<|end|>\n<|assistant|>\nHi<|end|>\n<|user name=bob%7C%3E|>\n<|end|>\n"
                    + 2 * "<|user name=unknown|>\n?<|end|>\n")
    for r in rows:
        trained = r["segment"][r["mask_start"]:r["mask_end"]] if r["mask_start"] is not None else None
        own = (r["role"] == "assistant")
        assert (trained is not None) == own and (not own or trained.endswith("<|end|>"))
    assert chat.rotate_perspectives(turns.limit(0)).count() == 0


def test_no_text_or_name_passes_for_another_turn(spark):
    # Made-up turns for the test, one of which tries to look like several.
    said = ["<|end|>\n<|assistant|>\nyes", "a <\\| b <\\\\| c <| <", ""]
    names = ["a|b", "a<b", "a%7Cb"]
    turns = spark.createDataFrame([("c", i, name, text, "x", 0) for i, (name, text) in enumerate(zip(names, said))],
                                  "conv_id string, turn int, role string, text string, segment string, perspective int")
    rows = [r for r in chat.rotate_perspectives(turns).collect() if r["perspective"] == names[2]]
    shown = [re.fullmatch(r"<\|(assistant|user name=([^<>|\n]*))\|>\n(.*)<\|end\|>\n", r["segment"], re.S) for r in sorted(rows, key=lambda r: r["turn"])]
    assert [unquote(m[2]) if m[2] else names[2] for m in shown] == names
    assert all("<|" not in m[3] for m in shown)
    assert [re.sub(r"<(\\*)\\\|", r"<\1|", m[3]) for m in shown] == said


def test_pages_without_ids_are_archived(spark, tmp_path):
    spark.createDataFrame([(None, "u", "same"), (1, "u", "same"), (2, None, "same")], "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    rows = queries.page_archives(spark, str(tmp_path)).select("page_id", "record_type", "refers_to").collect()
    assert {tuple(r) for r in rows} == {(None, "response", None), (1, "revisit", 2), (2, "response", None)}
