"""The jobs over stored tables against plain computations, column by column, on small odd tables made up for the tests."""

import hashlib
import math
import os
import re
import zlib
from collections import Counter
from itertools import combinations

import pytest
import xxhash

from essflow.llm import bpe, queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PERSONAL = [  # made-up addresses and numbers
    "write to ann.b@mail.example.org, or 10.0.0.255 and 10.0.0.256", "card 4111 1111 1111 1111 or 4111-1111-1111-1112, call +49 (30) 123-4567 89.",
    "+1 2 +44 20 7946 0958 a@b a@b.c.d 1.2.3.4.5.6.7.8 é@x.de", "4111 1111 1111 1111 4111 1111 1111 1111",
]


def sha256(text):
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


def lower(text):
    return text.encode().lower().decode()


@pytest.fixture(scope="module")
def table(texts):
    """Texts by id, numbered from 1."""
    given = [text if text is None or len(text) < 100_000 else text[:3000] for _, text in texts] + PERSONAL
    lines = ["one two three four five six seven eight nine ten eleven twelve"] * 2 + ["| a # b\n\n# b |"]
    return dict(enumerate([*given, "\n".join(lines), *lines], 1))


@pytest.fixture(scope="module")
def folder(spark, table, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, text, ["de", "en", None][i % 3], "s", len(text or "")) for i, text in table.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").repartition(4).write.parquet(f"{path}/documents.parquet")
    return path


def found(job, spark, folder):
    rows = job(spark, folder).collect()
    by_id = {r["doc_id"]: r for r in rows}
    assert len(rows) == len(by_id)
    return by_id


def test_token_ids(spark, folder, table):
    import base64

    import tiktoken

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    public = tiktoken.Encoding("public", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    got = found(queries.byte_pair_encoding, spark, folder)
    for i, text in table.items():
        ids = public.encode_ordinary(text or "")
        assert tuple(got[i])[1:4] == (len(ids), sha256(" ".join(map(str, ids))), sha256(text or ""))


def _luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def _base_spans(text):
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    kinds = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
             ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and _luhn(digits(m))),
             ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15)]
    spans = [(m.start(), n, kind, m.end()) for n, (kind, pattern, check) in enumerate(kinds) for m in re.finditer(pattern, text) if check(m)]
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


def test_personal_data(spark, folder, table):
    got = found(queries.personal_data, spark, folder)
    seen = Counter()
    for i, text in table.items():
        spans = _base_spans(text or "")
        kinds = Counter(kind for kind, _, _ in spans)
        seen += kinds
        assert [got[i][f"n_{kind}"] for kind in ("email", "ip", "card", "phone")] == [kinds[kind] for kind in ("email", "ip", "card", "phone")]
        listed = ["%s:%d:%d" % span for span in spans]
        assert got[i]["base_sha256"] == sha256(",".join(listed)) and set(listed) <= set(got[i]["spans"].split(",")) | {""}
    assert len(seen) == 4


def test_quality_measures(spark, folder, table):
    got = found(queries.document_quality, spark, folder)
    for i, text in table.items():
        words, lines = WORD.findall(text or ""), (text or "").split("\n")
        windows = Counter(tuple(words[at:at + 5]) for at in range(len(words) - 4))
        repeated = {at + k for at in range(len(words) - 4) if windows[tuple(words[at:at + 5])] > 1 for k in range(5)}
        twice = sum(bool(WORD.search(line)) and line in lines[:at] for at, line in enumerate(lines))
        failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
        assert tuple(got[i])[:7] == (i, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), twice, len(repeated), failed)
        assert not (failed and got[i]["kept"])


def test_fingerprints_and_their_groups(spark, folder, table):
    got, prints = found(queries.near_duplicate_groups, spark, folder), {}
    for i, text in table.items():
        words = WORD.findall(lower(text or ""))
        shingles = [" ".join(words[at:at + 3]) for at in range(len(words) - 2)] or ([" ".join(words)] if words else [])
        hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
        prints[i] = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    group = {i: i for i in table}
    for _ in table:
        for a, b in combinations(table, 2):
            if (prints[a] ^ prints[b]).bit_count() <= 2:
                group[a] = group[b] = min(group[a], group[b])
    assert {i: (r["fingerprint"], r["component_id"]) for i, r in got.items()} == {i: (f"{prints[i]:016x}", group[i]) for i in table}


def test_packed_pieces(spark, folder, table):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    pieces, places = {}, {}
    for r in queries.packed_sequences(spark, folder).collect():
        pieces.setdefault(r["doc_id"], []).append(r)
        places.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    assert pieces.keys() == table.keys()
    total = 0
    for i, text in table.items():
        ids, at = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], 0
        total += len(ids)
        for n, r in enumerate(sorted(pieces[i], key=lambda r: r["piece"])):
            data = b"".join(t.to_bytes(4, "little") for t in ids[at:at + r["length"]])
            assert (r["piece"], r["start"], r["ids_crc32"]) == (n, at, zlib.crc32(data))
            assert len(ids) <= 2048 or n == 0 or r["length"] == 2048
            at += r["length"]
        assert at == len(ids) and (len(ids) > 2048 or len(pieces[i]) == 1)
    for parts in places.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 2048
    assert len(places) == math.ceil(total / 2048)


def test_equal_texts(spark, folder, table):
    groups = {}
    for i, text in table.items():
        groups.setdefault(lower(text or ""), []).append(i)
    want = {i: (i, max(ids), len(ids), i == max(ids), sha256(text)) for text, ids in groups.items() for i in ids}
    assert {i: tuple(r)[:5] for i, r in found(queries.exact_duplicate_groups, spark, folder).items()} == want


def test_base_scores_and_folds(spark, folder, table):
    tokens = {i: [*WORD.findall(lower(text or "")), None] for i, text in table.items()}
    held = {i: zlib.crc32(str(i).encode()) % 5 == 1 for i in table}
    counts = Counter(t for i in table if not held[i] for t in tokens[i])
    n, v = counts.total(), len(counts)
    for i, r in found(queries.language_model_scores, spark, folder).items():
        assert (r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"]) == (held[i], len(tokens[i]), sum(t in counts for t in tokens[i]), n)
        assert r["base_score"] == pytest.approx(sum(math.log10((counts[t] + 0.5) / (n + 0.5 * (v + 1))) for t in tokens[i]), rel=1e-9)
        assert r["score"] < 0


def test_language_folds(spark, folder, table):
    for i, r in found(queries.document_languages, spark, folder).items():
        letters = any(c.isalpha() for c in table[i] or "")
        assert r["held_out"] == (zlib.crc32(str(i).encode()) % 4 == 2) and 0 <= r["score"] <= 1
        assert r["lang_pred"] in (("de", "en") if letters else ("und",))
