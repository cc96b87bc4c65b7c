"""How filters overlap: what each removes, at every step of every order.

Every document is reduced to the set of filters that it fails. From the number
of documents per set follows how many any coalition of filters removes, and
from the 32 coalitions of five filters everything else: a filter's step in an
order is the difference of two coalitions, and its Shapley value, the mean over
all orders, solves a constrained least-squares problem, which is solved in
rational numbers.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import permutations
from math import comb, factorial

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from longshot.llm.common import written
from longshot.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
REPORT = ("part string, filter_order string, step int, kept long, removed long, redundant long, "
          "unique_fails long, good_lost long, toxic_lost long, shapley long")


def text_failures(text: Column) -> dict[str, Column]:
    """The filters that look at one text alone: true where it fails."""
    words = F.regexp_extract_all(text, F.lit(WORD), 0)
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * capitals.cast("long") > 3 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def failed_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, failed, good, toxic) per document: ``failed`` has bit i set where
    the document fails filter i of ABCDE.

    E fails a document whose text a smaller doc_id has too, wherever that
    stands. A row without a doc_id has no smaller one; rows that share a doc_id
    are no copies of each other. A null text counts as empty, a null language
    as the empty string. Repeated labels count if any of them is set.
    """
    text = F.coalesce("text", F.lit(""))
    bits = [F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(text_failures(text).values())]
    rows = written(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("part"),
        F.unhex(F.sha2(text.cast("binary"), 256)).alias("digest"), sum(bits[1:], bits[0]).alias("failed")), "failures")
    # A text's smallest doc_id is part of the key, so that a text with very
    # many copies is spread like any other rows.
    first = rows.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    marked = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    copy = F.col("doc_id").isNotNull() & F.col("first").isNull()
    return rows.join(first, ["digest", "doc_id"], "left").join(marked, "doc_id", "left").select(
        "part", (F.col("failed") + F.when(copy, 1 << 4).otherwise(0)).alias("failed"),
        F.coalesce("good", F.lit(0)).alias("good"), F.coalesce("toxic", F.lit(0)).alias("toxic"))


def solve(matrix: list[list[Fraction]], right: list[Fraction]) -> list[Fraction]:
    """The solution of a regular system of linear equations, exactly."""
    rows = [[*row, value] for row, value in zip(matrix, right)]
    for i in range(len(rows)):
        pivot = next(r for r in range(i, len(rows)) if rows[r][i])
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [x / rows[i][i] for x in rows[i]]
        for r in range(len(rows)):
            if r != i and rows[r][i]:
                rows[r] = [x - rows[r][i] * y for x, y in zip(rows[r], rows[i])]
    return [row[-1] for row in rows]


def shapley_values(worth: list[int], n: int) -> list[Fraction]:
    """Shapley values of n players from the worth of every coalition.

    They are the additive values closest to the worth of all coalitions under
    the Shapley kernel, among those that sum to the worth of all players.
    """
    if n == 1:
        return [Fraction(worth[1])]
    full = (1 << n) - 1
    kernel = {s: Fraction(n - 1, comb(n, s.bit_count()) * s.bit_count() * (n - s.bit_count())) for s in range(1, full)}
    matrix = [[sum(k for s, k in kernel.items() if s >> i & 1 and s >> j & 1) for j in range(n)] + [Fraction(1)]
              for i in range(n)]
    right = [sum(k * worth[s] for s, k in kernel.items() if s >> i & 1) for i in range(n)]
    return solve([*matrix, [Fraction(1)] * n + [Fraction(0)]], [*right, Fraction(worth[full])])[:n]


def audit_part(rows: pd.DataFrame, names: str) -> pd.DataFrame:
    """The report of one part, from its number of documents per set of failed
    filters."""
    n, sets = len(names), rows["failed"].to_numpy()

    def removed_by(column: str) -> list[int]:
        counts = rows[column].to_numpy()
        return [int(counts[(sets & coalition) != 0].sum()) for coalition in range(1 << n)]

    docs, good, toxic = map(removed_by, ("docs", "good", "toxic"))
    total, full = int(rows["docs"].sum()), (1 << n) - 1
    shares = [int(factorial(n) * value) for value in shapley_values(docs, n)]
    report = []
    for order in permutations(range(n)):
        before = 0
        for step, i in enumerate(order, 1):
            after = before | 1 << i
            removed = docs[after] - docs[before]
            report.append((rows["part"].iloc[0], "".join(names[j] for j in order), step, total - docs[after], removed,
                           docs[1 << i] - removed, docs[full] - docs[full ^ 1 << i], good[after] - good[before],
                           toxic[after] - toxic[before], shares[i]))
            before = after
    return pd.DataFrame(report, columns=[c.split()[0] for c in REPORT.split(", ")])


def audit_filters(failures: DataFrame, names: str = "ABCDE") -> DataFrame:
    """What each filter removes at every step of every order, per part.

    ``failures`` has the columns part, failed, good and toxic; bit i of
    ``failed`` belongs to filter i of ``names``. One row per part, order and
    step: the documents kept after the step and removed by it, those that fail
    its filter but were removed earlier, those that fail no other filter, good
    and toxic ones removed, and the filter's removals summed over all orders.
    A table without rows has no parts.
    """
    counted = failures.groupBy("part", "failed").agg(
        F.count("*").alias("docs"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic"))
    # At most 32 rows per part are left by now.
    return counted.groupBy("part").applyInPandas(lambda rows: audit_part(rows, names), REPORT)


def run_filter_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audit of all documents, per language."""
    return audit_filters(failed_filters(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")))
