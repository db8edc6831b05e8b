"""Quality rules for documents: text statistics and boilerplate lines shared across a host's documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from returnrisk.llm.frames import ROW_KEY, broadcast_if_small, let, store, with_row_key, words

WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

# A line is boilerplate when more than this many different documents of one host have it.
MAX_DOCUMENTS_PER_HOST = 30
# Copies of one document carry the same lines. Two documents with a line differ if at
# least this share of their other words does.
MIN_DIFFERENT_SHARE = 0.1
# A document is depleted when boilerplate makes up more than this share of its words.
MAX_BOILERPLATE_SHARE = 0.8


def repeated_window_words(tokens: Column, width: int = WINDOW) -> Column:
    """Number of words inside ``width``-word windows that occur twice or more in the text."""
    # Every window as one string: a look-ahead at each word lets them overlap.
    window = rf"(?=((?:[^ ]++ ){{{width}}}))[^ ]++ "
    windows = F.regexp_extract_all(F.concat(F.array_join(tokens, " "), F.lit(" ")), F.lit(window), F.lit(1))

    def covered(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda w, i: F.struct(F.xxhash64(w).alias("h"), i.alias("i"))))

        def repeated(rows: Column) -> Column:
            twin = lambda row, j: (F.get(rows, j - 1)["h"] == row["h"]) | (F.get(rows, j + 1)["h"] == row["h"])
            return F.sort_array(F.transform(F.filter(rows, twin), lambda row: row["i"]))

        start = F.struct(F.lit(0).alias("n"), F.lit(-width).alias("last"))
        step = lambda acc, i: F.struct(
            (acc["n"] + F.least(F.lit(width), i - acc["last"])).alias("n"), i.alias("last")
        )
        union = F.aggregate(let(placed, repeated), start, step, lambda acc: acc["n"])
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(union)

    return let(windows, covered).cast("long")


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``.

    A null text counts as empty. ``n_dup_lines`` counts lines with a word that
    equal an earlier line.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    first = docs.withColumns({"_words": words(F.col(text)), "_lines": lines})
    return first.withColumns(
        {
            "n_words": F.size("_words").cast("long"),
            "word_chars": F.length(F.array_join("_words", "")).cast("long"),
            "n_symbols": F.length(F.regexp_replace(body, r"[^#*$%&|<>]+", "")).cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "n_repeat_words": repeated_window_words(F.col("_words")),
        }
    ).drop("_words", "_lines")


def line_entries(text: Column, host: Column) -> Column:
    """The lines of a text as (hash of host and normalised line, number of words); null for lines without words.

    Case, digits and the amount of white space make no difference, so variants
    of a boilerplate line get one hash.
    """
    digits = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), "[0-9]+", "0")
    flat = F.regexp_replace(digits, r"[\x20\x09\x0B-\x0D]{2,}|[\x09\x0B-\x0D]", " ")
    entry = lambda line: F.when(
        line != "",
        F.struct(
            F.xxhash64(F.coalesce(host.cast("string"), F.lit("")), line).alias("line"),
            (F.length(line) - F.length(F.replace(line, F.lit(" "))) + 1).alias("words"),
        ),
    )
    return F.transform(F.split(flat, "\n"), lambda line: let(F.btrim(line), entry))


def boilerplate_lines(
    lines: DataFrame,
    max_documents: int = MAX_DOCUMENTS_PER_HOST,
    min_different_share: float = MIN_DIFFERENT_SHARE,
) -> DataFrame:
    """Hashes (``line``) of the lines that too many different documents of one host share.

    ``lines`` has one row per document with its ``line_entries`` in ``_lines``.
    A line counts once for each document. Copies and near copies of a document
    would make each of its lines look like boilerplate, so a document whose
    other lines stand in n documents counts as one n-th. Lines with up to
    ``min_different_share`` of its other words may be rarer. So copies neither
    make boilerplate nor hide that of the other documents.
    """
    own = lines.select(
        F.monotonically_increasing_id().alias("_doc"), F.array_distinct(F.array_compact("_lines")).alias("_own")
    )
    total = F.aggregate("_own", F.lit(0).cast("long"), lambda n, entry: n + entry["words"])
    seen = own.select("_doc", total.alias("_total"), F.explode("_own").alias("_own")).select("_doc", "_total", "_own.*")
    shared = store(seen.groupBy("line").agg(F.count("*").alias("documents")).where("documents > 1"), "shared-lines")

    # The shared lines of each document, the most frequent first; equally frequent ones make one step.
    steps = (
        seen.join(broadcast_if_small(shared), "line").repartition("_doc")
        .groupBy("_doc", "_total", "documents")
        .agg(F.sum("words").alias("words"), F.collect_list(F.struct("line", "words")).alias("lines"))
        .groupBy("_doc", "_total")
        .agg(F.sort_array(F.collect_list(F.struct("documents", "words", "lines")), asc=False).alias("_steps"))
    )

    def weight(line: Column, documents: Column) -> Column:
        """One over the number of documents that have the rest of this one."""
        rest = F.col("_total") - line["words"]
        start = F.struct(F.lit(0).cast("long").alias("words"), F.lit(0).cast("long").alias("copies"))

        def add(acc: Column, step: Column) -> Column:
            words = acc["words"] + step["words"] - F.when(step["documents"] == documents, line["words"]).otherwise(0)
            reached = (acc["copies"] == 0) & (words > rest * (1 - min_different_share))
            return F.struct(words.alias("words"), F.when(reached, step["documents"]).otherwise(acc["copies"]).alias("copies"))

        copies = F.aggregate("_steps", start, add, lambda acc: acc["copies"])
        return 1 / F.when(rest == 0, documents).otherwise(F.greatest(copies, F.lit(1)))

    weighed = lambda step: F.transform(
        step["lines"],
        lambda line: F.struct(line["line"].alias("line"), weight(line, step["documents"]).alias("weight")),
    )
    often = F.filter("_steps", lambda step: step["documents"] > max_documents)
    counted = steps.select(F.explode(F.flatten(F.transform(often, weighed))).alias("_line")).select("_line.*")
    per_line = counted.groupBy("line").agg(F.round(F.sum("weight"), 6).alias("different"))
    return per_line.where(F.col("different") > max_documents).select("line")


def line_removals(lines: DataFrame, boilerplate: DataFrame) -> DataFrame:
    """For each row key with boilerplate: the positions of those lines and how many words they hold."""
    placed = lines.select(*ROW_KEY, F.posexplode("_lines").alias("at", "entry"))
    placed = placed.select(*ROW_KEY, "at", "entry.line", "entry.words").where(F.col("line").isNotNull())
    hits = placed.join(boilerplate, "line", "left_semi")
    # Equal rows have equal keys and lines: each line position counts once.
    once = hits.groupBy(*ROW_KEY, "at").agg(F.max("words").alias("words"))
    return once.groupBy(*ROW_KEY).agg(F.collect_list("at").alias("_removed"), F.sum("words").alias("_removed_words"))


def quality_verdicts(docs: DataFrame, text: str = "text", host: str = "source") -> DataFrame:
    """The rows of ``docs`` without the text, with their statistics and verdict.

    ``base_failed``: under 20 words, or over 30 % of the words lie in repeated
    8-word windows. ``removed_lines`` lists the positions (from 0) of the
    boilerplate lines, which hold ``n_boilerplate_words``. A document is
    ``kept`` unless it failed or is depleted: boilerplate makes up over 80 % of
    its words, or leaves fewer than 20. A null text is empty and fails; a null
    host is a host of its own; equal rows get equal verdicts. The row key of
    ``with_row_key`` over host and text stays for joins back to the text.
    """
    profile = docs.transform(with_row_key, [host, text]).transform(text_statistics, text)
    # One pass over the texts; all later steps read this narrow table.
    profile = store(profile.withColumn("_lines", line_entries(F.col(text), F.col(host))).drop(text), "profile")
    boilerplate = broadcast_if_small(store(boilerplate_lines(profile), "boilerplate"))
    removals = line_removals(profile, boilerplate)
    left = F.col("n_words") - F.col("n_boilerplate_words")
    failed = (F.col("n_words") < MIN_WORDS) | (
        F.col("n_repeat_words") * 100 > F.col("n_words") * MAX_REPEATED_PERCENT
    )
    depleted = (left < MIN_WORDS) | (F.col("n_boilerplate_words") > F.col("n_words") * MAX_BOILERPLATE_SHARE)
    return (
        profile.drop("_lines").join(removals, ROW_KEY, "left")
        .withColumn("n_boilerplate_words", F.coalesce("_removed_words", F.lit(0)).cast("long"))
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & ~depleted)
        .drop("_removed_words")
        .withColumnRenamed("_removed", "removed_lines")
    )


def filter_documents(docs: DataFrame, text: str = "text", host: str = "source") -> DataFrame:
    """Keep the documents that pass, without their boilerplate lines; the columns stay as they are."""
    passed = quality_verdicts(docs.select(text, host), text, host).where("kept")
    passed = passed.select(*ROW_KEY, F.col("removed_lines").alias("_removed"))
    kept = docs.transform(with_row_key, [host, text]).join(passed.dropDuplicates(ROW_KEY), ROW_KEY)
    rest = F.filter(F.split(text, "\n"), lambda line, i: ~F.array_contains("_removed", i))
    untouched = F.col("_removed").isNull()
    cleaned = {text: F.when(untouched, F.col(text)).otherwise(F.array_join(rest, "\n"))}
    kept = kept.withColumns(cleaned)
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.when(untouched, F.col("n_chars")).otherwise(F.length(text)))
    return kept.select(*docs.columns)
