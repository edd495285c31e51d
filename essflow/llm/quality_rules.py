"""Document quality by weak supervision, with built-in functions only.

Simple rules vote that a document is good, vote that it is bad, or abstain. Expectation-
maximisation over the counts of vote patterns estimates how accurate each rule is on good and on
bad documents, and the posterior probability of good quality replaces a filter that every rule
must pass.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from essflow.llm.common import fixed, text_of

SPACE = r"[\x20\x09-\x0D]+"
# Letters, digits and usual punctuation, at least one letter or digit among them.
PLAIN_WORD = r"""^[^\p{L}\p{N}#*$&|<>=~^\\{}+]*+[\p{L}\p{N}][^#*$&|<>=~^\\{}+]*+$"""
# Each rule: name, condition for a vote of good, condition for a vote of bad; neither is to abstain.
RULES = (
    ("length", "n_words >= 30", "n_words < 10"),
    ("word_length", "word_chars between 3 * n_words and 10 * n_words", "word_chars < 2 * n_words or word_chars > 20 * n_words"),
    ("symbols", "20 * n_symbols <= n_words", "4 * n_symbols > n_words"),
    ("repeated_lines", "n_lines > 1 and 20 * n_dup_lines <= n_lines", "3 * n_dup_lines > n_lines"),
    ("repeated_passages", "20 * n_repeat_words <= n_words", "5 * n_repeat_words > n_words"),
    ("plain_words", "10 * n_plain_words >= 9 * n_words", "10 * n_plain_words < 7 * n_words"),
    ("capitals", "10 * n_capitals <= word_chars", "3 * n_capitals > word_chars"),
)


def _characters(text: Column, pattern: str) -> Column:
    """How many characters of the text belong to matches of the pattern."""
    return (F.char_length(text) - F.char_length(F.regexp_replace(text, pattern, ""))).cast("long")


def text_measures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts of words, characters in words, symbols, lines, repeats, plain words and capitals of every whole text.

    A repeat is a five-word window found twice or more in its text. Window hashes are sorted with
    their positions to find the few windows that may repeat; those are then compared as text.
    """
    text = text_of(text_col)
    base = docs.select(
        F.col(id_col), F.array_remove(F.split(text, SPACE), "").alias("words"),
        _characters(text, r"[#*$%&|<>]+").alias("n_symbols"), _characters(text, r"\p{Lu}+").alias("n_capitals"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"))
    counted = base.select(
        id_col, "words", "n_symbols", "n_capitals", F.size("words").cast("long").alias("n_words"),
        F.size(F.filter("words", lambda word: word.rlike(PLAIN_WORD))).cast("long").alias("n_plain_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"), F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform("words", lambda word: F.xxhash64(word)).alias("hashes"))
    # The upper half of each number is the window's hash, the lower half its position.
    packed = counted.withColumn("packed", F.expr("""
        sort_array(transform(slice(hashes, 1, greatest(size(hashes) - 4, 0)), (h, i) ->
            (xxhash64(h, hashes[i + 1], hashes[i + 2], hashes[i + 3], hashes[i + 4]) & -4294967296L) | i))""")).drop("hashes")
    likely = packed.withColumn("likely", F.expr("""
        filter(packed, (x, k) -> (k > 0 and shiftright(x, 32) = shiftright(packed[k - 1], 32))
            or (k < size(packed) - 1 and shiftright(x, 32) = shiftright(packed[k + 1], 32)))""")).drop("packed")
    windows = likely.withColumn("windows", F.expr("""
        array_sort(transform(likely, x -> named_struct('window', array_join(slice(words, int(x & 4294967295L) + 1, 5), ' '),
                                                       'at', int(x & 4294967295L))))""")).drop("likely", "words")
    repeats = windows.withColumn("repeats", F.expr("""
        array_sort(transform(filter(windows, (x, k) -> (k > 0 and x.window = windows[k - 1].window)
            or (k < size(windows) - 1 and x.window = windows[k + 1].window)), x -> x.at))""")).drop("windows")
    covered = F.expr("""aggregate(transform(repeats, (at, k) -> if(k = 0, 5, least(5, at - repeats[k - 1]))),
                                  0L, (total, words) -> total + words)""")
    return repeats.select(id_col, "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", covered.alias("n_repeat_words"),
                          "n_plain_words", "n_capitals")


def vote_columns() -> list[Column]:
    """One column per rule: 1 for good, -1 for bad, 0 to abstain."""
    return [F.when(F.expr(bad), -1).when(F.expr(good), 1).otherwise(0).alias(f"vote_{name}") for name, good, bad in RULES]


def learn_accuracies(patterns: dict[tuple[int, ...], int], rounds: int = 200) -> tuple[float, list[tuple[float, float]]]:
    """Share of good documents, and how often each rule's votes are right on good and on bad ones.

    ``patterns`` tells how often each combination of votes occurs; it holds at most 3 to the number of
    rules entries. A rule may miss most bad documents and still be trusted when it does object. No
    rule is worse than chance or certain. Priors worth 20 good and 10 bad documents steady rules
    that rarely vote, and are returned where no rule votes.
    """
    width = len(next(iter(patterns), RULES))
    share, accuracy = 0.8, [(0.95, 0.4)] * width
    if not any(any(votes) for votes in patterns):
        return share, accuracy
    for _ in range(rounds):
        good_mass, mass = 1.6, 2.0
        passed, good_votes, caught, bad_votes = [19.0] * width, [20.0] * width, [4.0] * width, [10.0] * width
        weights = vote_weights(accuracy)
        for votes, n in patterns.items():
            good = n * posterior(votes, share, weights)
            good_mass, mass = good_mass + good, mass + n
            for j, vote in enumerate(votes):
                if vote:
                    good_votes[j] += good
                    bad_votes[j] += n - good
                    if vote > 0:
                        passed[j] += good
                    else:
                        caught[j] += n - good
        share = min(0.99, max(0.01, good_mass / mass))
        on_good = [min(0.999, max(0.5, p / v)) for p, v in zip(passed, good_votes)]
        accuracy = [(g, min(0.999, max(1 - g, c / v))) for g, c, v in zip(on_good, caught, bad_votes)]
    return share, accuracy


def vote_weights(accuracy: list[tuple[float, float]]) -> list[dict[int, float]]:
    """What each vote of each rule adds to the log odds of good quality."""
    return [{1: math.log(on_good / (1 - on_bad)), 0: 0.0, -1: math.log((1 - on_good) / on_bad)} for on_good, on_bad in accuracy]


def posterior(votes: tuple[int, ...], share: float, weights: list[dict[int, float]]) -> float:
    """Probability that a document with these votes is good."""
    odds = math.log(share / (1 - share)) + sum(weight[vote] for vote, weight in zip(votes, weights))
    return 1 / (1 + math.exp(-odds))


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Measures, votes, ``quality`` (posterior probability) and ``is_good`` for every row of ``docs``.

    Null and empty texts have no words and are voted bad. Repeated rows are judged alike, each on its
    own. Other columns of ``docs`` are ignored. An empty table gives an empty result.
    """
    names = [f"vote_{name}" for name, _, _ in RULES]
    voted = fixed(text_measures(docs, id_col, text_col).select("*", *vote_columns()))
    patterns = {tuple(row[name] for name in names): row["n"]
                for row in voted.groupBy(*names).agg(F.count("*").alias("n")).collect()}
    share, accuracy = learn_accuracies(patterns)
    odds = F.lit(math.log(share / (1 - share)))
    for name, weight in zip(names, vote_weights(accuracy)):
        odds = odds + F.when(F.col(name) > 0, weight[1]).when(F.col(name) < 0, weight[-1]).otherwise(0.0)
    return voted.withColumn("quality", 1 / (1 + F.exp(-odds))).withColumn("is_good", F.col("quality") >= 0.5)
