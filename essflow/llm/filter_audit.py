"""How filters of a corpus interact: what each removes in every possible order.

One pass over the texts gives every document a failure mask, and aggregation leaves, for each part of
the corpus, how many documents have which mask. These counts form a decision diagram with one level
per filter, whose edges tell passing from failing documents. Exchanging neighbouring levels turns the
diagram of one order of filters into that of the next, and along the path of passing edges lies
what is left after each filter. The texts are never read again for another order.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from essflow.llm.common import text_of, with_workers

SPACE = r"[\x20\x09-\x0D]+"
FILTERS = "ABCDE"
# What is counted of the documents with a mask: all, those labelled good, those labelled toxic.
WEIGHTS = ("n", "good", "toxic")


def failures(text: Column) -> Column:
    """Failure mask of the first four filters: A under 200 words, B mostly repeated words, C over 3 % capitals, D symbols."""
    words = F.array_remove(F.split(text, SPACE), "")
    n_words, n_distinct = F.size(words), F.size(F.array_distinct(words))
    capitals = F.char_length(F.regexp_replace(text, "[^A-Z]+", ""))
    checks = (n_words < 200, 100 * n_distinct < 50 * n_words, 100 * capitals > 3 * F.char_length(text), text.rlike("[#$%&*|]"))
    mask = F.lit(0)
    for bit, failed in enumerate(checks):
        mask = mask + F.when(failed, 1 << bit).otherwise(0)
    return mask


def mask_counts(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, part_col: str) -> DataFrame:
    """part, mask, and how many documents have them: all, labelled good and labelled toxic.

    The fifth filter, E, fails a text that a smaller id has too. Equal texts fail A to D alike, so their rows are counted
    together before they meet, and only one row of counts is left of a frequent text for each part and label.
    """
    text, label = text_of(text_col), F.col
    judged = labels.filter(F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("id")).agg(
        F.max(F.coalesce(label("quality") == 1, F.lit(False))).alias("good"), F.max(F.coalesce(label("toxic") == 1, F.lit(False))).alias("toxic"))
    masked = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
                         failures(text).alias("mask"), F.sha2(text, 256).alias("digest"))
    kind = ["digest", "mask", "part", "good", "toxic"]
    rows = masked.join(judged, "id", "left").fillna(False, ["good", "toxic"]).groupBy("id", *kind).agg(F.count("*").alias("n"))
    alike = rows.groupBy(*kind).agg(F.sum("n").alias("n"), F.min(F.struct("id", "n")).alias("first"))
    # Of equal texts the rows with the least id pass E. A null id is less than any other.
    least = F.min("first").over(Window.partitionBy("digest"))["id"]
    each = alike.withColumn("passing", F.when(F.col("first.id").eqNullSafe(least), F.col("first.n")).otherwise(0))
    halves = F.array(F.struct("mask", F.col("passing").alias("n")), F.struct((F.col("mask") + (1 << 4)).alias("mask"), (F.col("n") - F.col("passing")).alias("n")))
    return each.select("part", "good", "toxic", F.explode(halves).alias("half")).groupBy("part", "half.mask").agg(
        F.sum("half.n").alias("n"), *[F.sum(F.when(F.col(name), F.col("half.n")).otherwise(0)).alias(name) for name in ("good", "toxic")])


def _numbered(items: Iterable) -> tuple[list[int], list]:
    """The number of each item among the different ones, and these in order."""
    places: dict = {}
    return [places.setdefault(item, len(places)) for item in items], list(places)


class FailureDiagram:
    """How many documents fail which filters, as a decision diagram with one level per filter.

    A node is a pair of nodes one level down: where documents go that pass, and that fail. Nodes that
    count the same are one node. Below the last level are the counts themselves.
    """

    def __init__(self, counts: dict[int, tuple[int, ...]], filters: int):
        self.order = list(reversed(range(filters)))
        none = (0,) * len(next(iter(counts.values())))
        numbers, ends = _numbered(counts.get(mask, none) for mask in range(1 << filters))
        self.levels: list[list[tuple[int, int]]] = []
        self.totals = [ends]
        for _ in self.order:
            numbers, nodes = _numbered(zip(numbers[::2], numbers[1::2]))
            self.levels.insert(0, nodes)
            self.totals.insert(0, self._added(nodes, self.totals[0]))

    @staticmethod
    def _added(nodes: list[tuple[int, int]], below: list[tuple[int, ...]]) -> list[tuple[int, ...]]:
        return [tuple(map(sum, zip(below[passing], below[failing]))) for passing, failing in nodes]

    def exchange(self, level: int) -> None:
        """Exchange the filters of a level and the next one. No other level changes."""
        below = self.levels[level + 1]
        numbers, nodes = _numbered(pair for passing, failing in self.levels[level] for pair in zip(below[passing], below[failing]))
        self.levels[level:level + 2] = list(zip(numbers[::2], numbers[1::2])), nodes
        self.totals[level + 1] = self._added(nodes, self.totals[level + 2])
        self.order[level:level + 2] = reversed(self.order[level:level + 2])

    def steps(self) -> Iterator[tuple[int, tuple[int, ...], tuple[int, ...]]]:
        """Along the path of passing edges: the filter, the counts of what it keeps, and of what it removes."""
        node = 0
        for level, place in enumerate(self.order):
            passing, failing = self.levels[level][node]
            yield place, self.totals[level + 1][passing], self.totals[level + 1][failing]
            node = passing


def neighbour_swaps(n: int) -> list[int]:
    """Swaps of neighbours (the place of the first) that lead through all orders of ``n`` things, each once."""
    swaps: list[int] = []
    if n > 1:
        for at, inner in enumerate([*neighbour_swaps(n - 1), None]):
            # The last thing wanders to the other end; then two of the rest change places.
            swaps += range(n - 1) if at % 2 else range(n - 2, -1, -1)
            if inner is not None:
                swaps.append(inner + 1 - at % 2)
    return swaps


def all_orders(counts: dict[int, tuple[int, int, int]]) -> list[tuple]:
    """One row per order of the filters and step, from the counts (all, good, toxic) of each failure mask."""
    diagram, rows = FailureDiagram(counts, len(FILTERS)), []
    shapley = [0] * len(FILTERS)
    failing = [sum(n for mask, (n, _, _) in counts.items() if mask >> bit & 1) for bit in range(len(FILTERS))]
    for swap in [None, *neighbour_swaps(len(FILTERS))]:
        if swap is not None:
            diagram.exchange(swap)
        order = "".join(FILTERS[bit] for bit in diagram.order)
        for step, (bit, kept, removed) in enumerate(diagram.steps(), 1):
            shapley[bit] += removed[0]
            rows.append((bit, order, step, kept[0], removed[0], failing[bit] - removed[0], counts.get(1 << bit, (0,))[0], removed[1], removed[2]))
    return [(*row[1:], shapley[row[0]]) for row in rows]


def audit_filters(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "lang") -> DataFrame:
    """What each filter removes in every order: one row per part of the corpus, order and step, zeros included.

    Columns: part, filter_order, step (from 1), and as document counts kept (after the step), removed (by it), redundant (fail
    its filter but went earlier), unique_fails (fail its filter only), good_lost and toxic_lost (removed, by their labels in
    ``quality`` and ``toxic``), and shapley (removed by its filter, summed over all orders).

    Null texts count as empty, a null part as ''. Documents without a label are neither good nor toxic; of several labels for an
    id, one that says so is enough. Repeated rows count each; of equal texts only rows with the least id pass the filter for
    copies. Other columns are ignored. An empty table gives an empty result.
    """
    with_workers(docs.sparkSession)
    parts = mask_counts(docs, labels, id_col, text_col, part_col).groupBy("part").agg(F.collect_list(F.struct("mask", *WEIGHTS)).alias("counts"))
    names = ["filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, counts in zip(*map(pa.Array.to_pylist, batch.columns)):
                rows = all_orders({row["mask"]: tuple(row[name] for name in WEIGHTS) for row in counts})
                columns = dict(zip(names, map(list, zip(*rows))))
                yield pa.RecordBatch.from_pydict({"part": [part] * len(rows)} | columns | {"step": pa.array(columns["step"], pa.int32())})

    return parts.mapInArrow(run, "part string, filter_order string, step int, " + ", ".join(f"{name} long" for name in names[2:]))
