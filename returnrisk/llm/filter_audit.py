"""Auditing document filters: what each one removes in every order of application."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from returnrisk.llm.frames import ROW_KEY, ship_with_tasks, store, with_row_key, words

ship_with_tasks(__name__)

Sums = tuple[int, ...]


class FailureDiagram:
    """A decision diagram over the filters that rows fail.

    Each level tests one filter: a node leads to the rows that pass it and to
    those that fail it, and knows the sums over all rows below. Equal parts of
    the diagram are one node. ``totals`` maps each failure mask (bit i for
    filter i) to the sums of its rows.
    """

    def __init__(self, filters: int, totals: Mapping[int, Sums]) -> None:
        self.order = list(range(filters))
        self.levels: list[dict[int, tuple[int, int]]] = [{} for _ in self.order]
        self.sums: dict[int, Sums] = {}
        self._leaves: dict[Sums, int] = {}
        none = (0,) * len(next(iter(totals.values()), ()))
        below = [self._leaf(totals.get(mask, none)) for mask in range(1 << filters)]
        # The last filter is the highest bit: its two halves of the masks are paired first.
        for level in reversed(range(filters)):
            half = len(below) // 2
            known: dict[tuple[int, int], int] = {}
            below = [self._node(level, pair, known) for pair in zip(below[:half], below[half:], strict=True)]
        self.root = below[0]

    def _leaf(self, sums: Sums) -> int:
        if sums not in self._leaves:
            self._leaves[sums] = len(self.sums)
            self.sums[len(self.sums)] = sums
        return self._leaves[sums]

    def _node(self, level: int, pair: tuple[int, int], known: dict[tuple[int, int], int]) -> int:
        if pair not in known:
            node = known[pair] = len(self.sums)
            self.levels[level][node] = pair
            self.sums[node] = tuple(a + b for a, b in zip(self.sums[pair[0]], self.sums[pair[1]], strict=True))
        return known[pair]

    def swap(self, level: int) -> None:
        """Exchange the filters of ``level`` and the next one; all other levels stay as they are."""
        lower, self.levels[level + 1] = self.levels[level + 1], {}
        known: dict[tuple[int, int], int] = {}
        for node, (passed, failed) in self.levels[level].items():
            first = self._node(level + 1, (lower[passed][0], lower[failed][0]), known)
            second = self._node(level + 1, (lower[passed][1], lower[failed][1]), known)
            self.levels[level][node] = (first, second)
        self.order[level : level + 2] = self.order[level + 1], self.order[level]

    def steps(self) -> list[tuple[int, Sums, Sums]]:
        """Along the path of the rows that pass everything: each filter with the sums it keeps and removes."""
        node, found = self.root, []
        for level, item in enumerate(self.order):
            node, failed = self.levels[level][node]
            found.append((item, self.sums[node], self.sums[failed]))
        return found


def neighbour_swaps(count: int) -> list[int]:
    """Positions to exchange with the next one, so that every order of ``count`` items occurs exactly once."""
    if count < 2:
        return []
    # The last item travels through each order of the others, to the front and back in turn.
    swaps, at_front = [], False
    for inner in [*neighbour_swaps(count - 1), None]:
        swaps += range(count - 1) if at_front else range(count - 2, -1, -1)
        at_front = not at_front
        if inner is not None:
            swaps.append(inner + at_front)
    return swaps


def order_report(names: Sequence[str], totals: Mapping[int, Sums]) -> list[tuple]:
    """All orders of the filters, step by step.

    Rows hold the order, the step (from 1), the rows kept and removed, those
    that fail the filter but were removed earlier, those that fail no other
    filter, the further sums of the removed rows, and what the filter removes
    in all orders together.
    """
    diagram = FailureDiagram(len(names), totals)
    runs = [(tuple(diagram.order), diagram.steps())]
    for level in neighbour_swaps(len(names)):
        diagram.swap(level)
        runs.append((tuple(diagram.order), diagram.steps()))
    fails, alone, shared = {}, {}, dict.fromkeys(range(len(names)), 0)
    for _, steps in runs:
        fails[steps[0][0]] = steps[0][2][0]
        alone[steps[-1][0]] = steps[-1][2][0]
        for item, _, removed in steps:
            shared[item] += removed[0]
    return [
        ("".join(names[i] for i in order), step, kept[0], removed[0], fails[item] - removed[0], alone[item], *removed[1:], shared[item])
        for order, steps in runs
        for step, (item, kept, removed) in enumerate(steps, 1)
    ]


def audit_filters(flagged: DataFrame, filters: Mapping[str, str], part: str, counted: Sequence[str] = ()) -> DataFrame:
    """What each filter removes at each step of every order, for each value of ``part``.

    ``filters`` maps the short name of a filter to the boolean column that says
    whether a row fails it; ``counted`` names boolean columns whose rows are
    also counted among the removed. Null flags are false and a null part is
    the empty string. The result has n! x n rows per part for n filters, so it
    is meant for a handful of them: ``part``, ``filter_order``, ``step``,
    ``kept``, ``removed``, ``redundant``, ``unique_fails``, ``<counted>_lost``
    and ``shapley``, the rows removed in all orders together.
    """
    names = list(filters)
    bit = lambda i, column: F.when(F.col(column), 1 << i).otherwise(0)
    mask = sum((bit(i, c) for i, c in enumerate(filters.values())), F.lit(0))
    per_mask = flagged.groupBy(F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), mask.alias("mask")).agg(
        F.array(F.count("*"), *[F.count_if(c) for c in counted]).alias("sums")
    )
    # At most one entry per failure mask.
    parts = per_mask.groupBy("part").agg(F.collect_list(F.struct("mask", "sums")).alias("masks"))
    numbers = ["kept", "removed", "redundant", "unique_fails", *[f"{c}_lost" for c in counted], "shapley"]

    def report(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, masks in zip(batch["part"], batch["masks"], strict=True):
                rows = order_report(names, {m["mask"]: tuple(int(n) for n in m["sums"]) for m in masks})
                table = pd.DataFrame(rows, columns=["filter_order", "step", *numbers])
                table.insert(0, "part", name)
                yield table

    return parts.mapInPandas(report, f"part string, filter_order string, step int, {', '.join(f'`{n}` long' for n in numbers)}")


def document_failures(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", keep: Sequence[str] = ()) -> DataFrame:
    """Which of five common filters each document fails, with ``doc_id`` and the columns ``keep``.

    ``few_words``: under 200 words. ``few_different``: under half of the words
    differ. ``capitals``: over 3 % of the characters are A to Z. ``symbols``:
    one of #$%&*| occurs. ``copy``: a document with a smaller id has the same
    text. A null text is empty; a row without id is no copy, nor is it the
    original of one.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    listed = docs.select(F.col(doc_id).alias("_id"), *keep, body.alias("_text")).withColumn("_words", words(F.col("_text")))
    count = F.size("_words")
    capitals = F.length("_text") - F.length(F.translate("_text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    flags = {
        "few_words": count < 200,
        "few_different": F.size(F.array_distinct("_words")) * 100 < count * 50,
        "capitals": capitals * 100 > F.length("_text") * 3,
        "symbols": F.col("_text").rlike(r"[#$%&*|]"),
    }
    # One pass over the texts; the rest reads this narrow table.
    narrow = store(listed.withColumns(flags).transform(with_row_key, ["_text"]).drop("_text", "_words"), "failures")
    # Joined by text and id, so that many copies of one text spread over all tasks.
    first = narrow.groupBy(*ROW_KEY).agg(F.min("_id").alias("_id")).withColumn("_first", F.lit(True))
    copy = F.col("_first").isNull() & F.col("_id").isNotNull()
    return narrow.join(first, [*ROW_KEY, "_id"], "left").select(
        F.col("_id").alias(doc_id), *keep, *flags, copy.alias("copy")
    )
