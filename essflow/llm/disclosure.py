"""Personal data: direct identifiers, and the terms that give them away.

Addresses, numbers and cards are found by pattern. Other words can reveal them too: a name that
occurs only beside one e-mail address stands for it. How much a term discloses of an entity is
their pointwise mutual information over the entity's own information, both estimated from how
often they occur together in the whole corpus: 1 means the term occurs nowhere else. Terms above a
threshold are generalised to their kind, and above a second one removed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from essflow.llm.common import fixed, text_of, with_workers
from essflow.llm.wordhash import PUNCTUATION, mix, word_hashes

KINDS = ("email", "ip", "card", "phone", "term", "removed")
MASKS = {"email": "[EMAIL]", "ip": "[IP]", "card": "[CARD]", "phone": "[PHONE]", "removed": ""}
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")
WINDOW = 6  # words on either side of an entity that count as its context
SURROUNDINGS = 30  # words on either side that tell a copied passage from a signature below different texts
# Two surroundings are copies with small changes if so many of their least hashes agree; pairs of them find such copies.
SKETCH, ALIKE = 32, 20
_SEEDS = np.random.default_rng(6).integers(1, 1 << 63, (SKETCH, 1), np.uint64) * np.uint64(2) + np.uint64(1)
SLOT_BITS = 25  # at most so many slots tell terms from other words

SPANS = "array<struct<kind:string,start:int,end:int>>"


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Each at sign with a domain after it and a local part before it; linear in the text."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            done = domain.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def direct_identifiers(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end (in characters) of all e-mail addresses, IP addresses, card and phone numbers."""
    found = [("email", start, end) for start, end in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m.groups()):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14 and 14 <= len(digits := _NOT_DIGIT.sub("", m[0])) <= 19 and _luhn(digits):
            found.append(("card", *m.span()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 10 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
                found.append(("phone", *m.span()))
    return sorted(found, key=lambda span: (span[1], KINDS.index(span[0])))


def _sketch(words: np.ndarray) -> np.ndarray:
    """The least hash of the words by each of several hash functions; equal in about the share of words two sets have in common."""
    return (mix(words * _SEEDS).min(axis=1, initial=(1 << 64) - 1) >> np.uint64(32)).astype(np.uint32).view(np.int32)


def _places(words: np.ndarray, text: np.ndarray) -> np.ndarray:
    """For every word a number for the words around it in its text, equal wherever the text is copied."""
    sums, at = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(words), dtype=np.uint64))), np.arange(len(words))
    first, last = np.searchsorted(text, text), np.searchsorted(text, text, "right")
    return mix(sums[np.minimum(at + SURROUNDINGS + 1, last)] - sums[np.maximum(at - SURROUNDINGS, first)])


def _identifiers(docs: DataFrame) -> DataFrame:
    """Direct identifiers of every row, and for each the hashes of the words beside it, where the text first has these, and a sketch of its surroundings."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, contexts = [], []
            for text in batch.column(2).to_pylist():
                found = direct_identifiers(text)
                near = []
                if found:
                    data = text.encode()
                    words, number, begins, ends = word_hashes([data], PUNCTUATION)
                    distinct, first = np.unique(words, return_index=True)
                    places = _places(words, number)[first].view(np.int64)
                    byte = np.append(np.flatnonzero((np.frombuffer(data, np.uint8) & 0xC0) != 0x80), len(data))
                for kind, start, end in found:
                    before, after = np.searchsorted(ends, byte[start], "right"), np.searchsorted(begins, byte[end])
                    beside, around = (np.unique(np.concatenate((words[max(0, before - n):before], words[after:after + n]))) for n in (WINDOW, SURROUNDINGS))
                    near.append({"entity": f"{kind}:{text[start:end].lower()}", "terms": beside.view(np.int64),
                                 "places": places[np.searchsorted(distinct, beside)], "sketch": _sketch(around)})
                spans.append([{"kind": kind, "start": start, "end": end} for kind, start, end in found])
                contexts.append(near)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(spans, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))),
                                              pa.array(contexts, pa.list_(pa.struct([("entity", pa.string()), ("terms", pa.list_(pa.int64())), ("places", pa.list_(pa.int64())), ("sketch", pa.list_(pa.int32()))])))],
                                             names=["id", "text_key", "spans", "contexts"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.select("id", "text_key", "text").mapInArrow(
        run, f"id {kind}, text_key long, spans {SPANS}, contexts array<struct<entity:string,terms:array<bigint>,places:array<bigint>,sketch:array<int>>>")


def _slot_limits(terms: DataFrame) -> np.ndarray:
    """For every slot of hashes the greatest ``most`` of the terms in it, rounded up to powers of two, as bit lengths; 0 without terms.

    There are at least 16 slots for each term, up to 32 MB of them, so few other words pass. Spark packs the slots of a range into one row.
    """
    size = 1 << min(max(16, (16 * terms.count()).bit_length()), SLOT_BITS)
    spark, width = terms.sparkSession, 1 << 16

    def packed(key: tuple, rows: pa.Table) -> pa.Table:
        part = np.zeros(width, np.uint8)
        part[rows.column("slot").to_numpy() % width] = rows.column("bits").to_numpy()
        return pa.table({"range": [key[0].as_py()], "part": [part.tobytes()]})

    with_workers(spark)
    bits = F.least(F.length(F.bin("most")), F.lit(63)).cast("int")
    rows = (terms.groupBy(F.pmod("term", F.lit(size)).alias("slot")).agg(F.max(bits).alias("bits")).withColumn("range", F.floor(F.col("slot") / width))
            .groupBy("range").applyInArrow(packed, "range long, part binary").collect())
    limits = np.zeros(size, np.uint8)
    for at, part in rows:
        limits[at * width:(at + 1) * width] = np.frombuffer(part, np.uint8)
    return limits


def _occurrences(docs: DataFrame, terms: DataFrame, places: bool) -> DataFrame:
    """Where ``terms`` (hashes, and ``most`` for each) occur in the texts, or with ``places`` the surroundings of each one's first occurrence in every text.

    A task stops listing places of a term once it has listed over ``most`` different ones.
    """
    limits = _slot_limits(terms)
    shared = docs.sparkSession.sparkContext.broadcast(limits if limits.any() else None)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        limits, listed = shared.value, {}
        for whole in batches:
            for at in range(0, whole.num_rows, 512):
                batch = whole.slice(at, 512)
                texts = batch.column(2).cast(pa.binary()).to_pylist()
                hashes, text, start, end = word_hashes(texts, PUNCTUATION)
                hit = np.flatnonzero(limits[hashes.view(np.int64) % len(limits)])
                if places:
                    hit = hit[np.lexsort((hashes[hit], text[hit]))]
                    hit = hit[np.flatnonzero(np.diff(text[hit], prepend=-1) | (np.diff(hashes[hit], prepend=np.uint64(0)) != 0))]
                    found = _new_places(hashes[hit].view(np.int64), _places(hashes, text)[hit].view(np.int64), limits, listed)
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, found)), names=["term", "place"])
                    continue
                begins, ends = start[hit].copy(), end[hit].copy()
                for number in np.unique(text[hit]):  # bytes to characters
                    mine = text[hit] == number
                    characters = np.concatenate(([0], np.cumsum((np.frombuffer(texts[number], np.uint8) & 0xC0) != 0x80)))
                    begins[mine], ends[mine] = characters[begins[mine]], characters[ends[mine]]
                source = pa.array(text[hit])
                yield pa.RecordBatch.from_arrays([batch.column(0).take(source), batch.column(1).take(source), pa.array(hashes[hit].view(np.int64)),
                                                  pa.array(begins.astype(np.int32)), pa.array(ends.astype(np.int32))],
                                                 names=["id", "text_key", "term", "start", "end"])

    kind = docs.schema["id"].dataType.simpleString()
    schema = "term long, place long" if places else f"id {kind}, text_key long, term long, start int, end int"
    # Without any term there is nothing to read.
    return docs.select("id", "text_key", "text").filter(F.lit(bool(limits.any()))).mapInArrow(run, schema)


def _new_places(terms: np.ndarray, places: np.ndarray, limits: np.ndarray, listed: dict[int, set[int] | None]) -> tuple[np.ndarray, np.ndarray]:
    """The pairs not in ``listed`` yet, which then holds them. Of a term beyond its limit no more are needed, as nothing can bring it back."""
    order = np.argsort(terms, kind="stable")
    terms, places = terms[order], places[order]
    first = np.flatnonzero(np.diff(terms, prepend=terms[:1] - 1))
    new_terms, new_places = [], []
    for term, mine in zip(terms[first].tolist(), np.split(places, first[1:])):
        seen = listed.setdefault(term, set())
        if seen is None:
            continue
        enough = 1 << int(limits[term % len(limits)])
        fresh = list(set(mine.tolist()) - seen)[:enough - len(seen)]
        new_terms += [term] * len(fresh)
        new_places += fresh
        seen.update(fresh)
        if len(seen) == enough:
            listed[term] = None
    return np.array(new_terms, np.int64), np.array(new_places, np.int64)


def _different_contexts(contexts: DataFrame, least: int) -> DataFrame:
    """entity and terms of each entity's different contexts, for entities with at least so many.

    Of contexts that are copies of one passage, with small changes or none, one stays: that without a like one before it.
    """
    rows = contexts.groupBy("entity", "sketch").agg(F.min("terms").alias("terms"))
    recurring = rows.groupBy("entity").agg(F.count("*").alias("n")).filter(F.col("n") >= least).select("entity")
    rows = fixed(rows.join(recurring, "entity", "left_semi").withColumn("context", F.xxhash64("entity", "sketch")))
    pairs = F.transform(F.sequence(F.lit(1), F.lit(SKETCH - 1), F.lit(2)), lambda i: F.xxhash64("entity", i, F.slice("sketch", i, 2)))
    shared = rows.select("context", F.explode(pairs).alias("pair"))
    first = shared.groupBy("pair").agg(F.min("context").alias("earlier"), F.count("*").alias("n")).filter("n > 1").select("pair", "earlier")
    links = shared.join(first, "pair").filter("context != earlier").select("context", "earlier").distinct()
    agreeing = F.size(F.filter(F.zip_with("sketch", "earlier_sketch", lambda a, b: a == b), lambda same: same))
    copies = (links.join(rows.select("context", "sketch"), "context")
              .join(rows.select(F.col("context").alias("earlier"), F.col("sketch").alias("earlier_sketch")), "earlier")
              .filter(agreeing >= ALIKE).select("context").distinct())
    return fixed(rows.join(copies, "context", "left_anti").select("entity", "terms"))


def revealing_terms(found: DataFrame, docs: DataFrame, min_contexts: int, generalise_at: float, remove_at: float) -> DataFrame:
    """Hashes of terms that disclose an entity, and whether to remove them.

    Only different contexts count, so copies of a passage, also with small changes, are one piece of evidence.
    What share of a term's occurrences is beside the entity is counted over different surroundings too, one for each text.
    Terms beside the entity in fewer than ``min_contexts``, but in two at least, count only if they occur nowhere else.
    """
    fewest = min(2, min_contexts)
    total = max(2, found.select("text_key").distinct().count())
    every = found.select(F.explode("contexts").alias("c")).select("c.*")
    contexts = _different_contexts(every, fewest)
    sizes = contexts.groupBy("entity").agg(F.count("*").alias("entity_n")).filter(F.col("entity_n") >= fewest)
    candidates = (contexts.select("entity", F.explode("terms").alias("term")).groupBy("entity", "term").agg(F.count("*").alias("both_n"))
                       .filter(F.col("both_n") >= fewest).join(sizes, "entity"))
    beside = (every.join(sizes, "entity", "left_semi").select("entity", F.explode(F.arrays_zip("terms", "places")).alias("at"))
              .select("entity", "at.terms", "at.places").distinct().groupBy("entity", F.col("terms").alias("term")).agg(F.count("*").alias("beside_n")))
    # A term that occurs in more surroundings than these can't disclose so much, however many there are.
    most = F.when(F.col("both_n") >= min_contexts, F.col("beside_n") * (total / F.col("entity_n")) ** (1 - generalise_at)).otherwise(F.col("beside_n"))
    rivals = fixed(candidates.join(beside, ["entity", "term"]).withColumn("most", F.ceil(most)))
    anywhere = (_occurrences(docs, rivals.groupBy("term").agg(F.max("most").alias("most")), places=True)
                .distinct().groupBy("term").agg(F.count("*").alias("term_n")))
    information = F.log(F.lit(float(total)) / F.col("entity_n"))
    mutual = F.log(F.col("beside_n") / F.col("term_n") * total / F.col("entity_n"))
    return (rivals.join(anywhere, "term")
            .filter((F.col("both_n") >= min_contexts) | (F.col("beside_n") == F.col("term_n")))
            .withColumn("disclosed", F.when(information > 0, mutual / information).otherwise(0.0))
            .groupBy("term").agg(F.max("disclosed").alias("disclosed")).filter(F.col("disclosed") >= generalise_at)
            .select("term", F.when(F.col("disclosed") >= remove_at, "removed").otherwise("term").alias("kind")))


def find_disclosures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_contexts: int = 3,
                     generalise_at: float = 0.9, remove_at: float = 0.98) -> DataFrame:
    """id, text_key and all spans (kind, start, end in characters) of every row, by start and then kind.

    Null texts count as empty and have no spans. Repeated rows have the same spans. Terms that overlap
    a direct identifier are left out, as it is masked anyway. Other columns of ``docs`` are
    ignored. An empty table gives an empty result.
    """
    with_workers(docs.sparkSession)
    text = text_of(text_col)
    given = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("text_key"), text.alias("text"))
    found = fixed(_identifiers(given))
    terms = fixed(revealing_terms(found, given, min_contexts, generalise_at, remove_at))
    added = (_occurrences(given, terms.select("term", F.lit(1).alias("most")), places=False).join(terms, "term")
             .groupBy("id", "text_key").agg(F.collect_set(F.struct("kind", "start", "end")).alias("added")))
    rows = found.alias("f").join(added.alias("a"), F.col("f.id").eqNullSafe(F.col("a.id")) & (F.col("f.text_key") == F.col("a.text_key")), "left")
    merged = F.expr("concat(f.spans, filter(coalesce(added, array()), x -> not exists(f.spans, s -> s.start < x.end and x.start < s.end)))")
    order = F.array(*map(F.lit, KINDS))
    ordered = F.array_sort(F.transform(merged, lambda s: F.struct(s["start"].alias("start"), F.array_position(order, s["kind"]).alias("rank"),
                                                                  s["end"].alias("end"), s["kind"].alias("kind"))))
    return rows.select(F.col("f.id").alias(id_col), F.col("f.text_key").alias("text_key"),
                       F.transform(ordered, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))).alias("spans"))


def masked(text: str, spans: list[dict]) -> str:
    """The text with each span replaced by its kind. Of overlapping spans the first names all."""
    out, at = [], 0
    for span in spans:
        kind, start, end = span["kind"], span["start"], span["end"]
        if start >= at:
            word = text[start:end]
            generic = "[NUMBER]" if word.isdigit() else "[NAME]" if word[:1].isupper() else "[TERM]"
            out += [text[at:start], MASKS.get(kind, generic)]
        at = max(at, end)
    return "".join([*out, text[at:]])


def sanitise(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **thresholds: float) -> DataFrame:
    """``docs`` with personal data and revealing terms masked in the text column; all else stays as it is."""
    with_workers(docs.sparkSession)
    spans = (find_disclosures(docs, id_col, text_col, **thresholds).filter(F.size("spans") > 0)
             .select(F.col(id_col).alias("masked_id"), F.col("text_key").alias("masked_key"), F.col("spans").alias("masked_spans"))
             .dropDuplicates(["masked_id", "masked_key"]))

    @F.arrow_udf("string")
    def clean(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array([masked(t, s) if s else t for t, s in zip(texts.to_pylist(), spans.to_pylist())], pa.string())

    joined = docs.join(spans, docs[id_col].eqNullSafe(F.col("masked_id")) & (F.xxhash64(text_of(text_col)) == F.col("masked_key")), "left")
    return joined.withColumn(text_col, clean(F.col(text_col), "masked_spans")).select(*docs.columns)
