"""Nearest spellings between two sets of terms, without comparing all of them.

Two terms are at most ``k`` edits apart only if deleting up to ``k`` letters
from each can make them equal. The same holds for their first letters alone,
so deletions from a short prefix find all candidates, at a bounded number of
keys for each term however long it is. The candidates' edits are then counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PREFIX = 10
# Terms under 3 letters allow no edit, those of 3 to 5 one, longer ones two.
ALLOWED = "CASE WHEN length(term) < 3 THEN 0 WHEN length(term) < 6 THEN 1 ELSE 2 END"

_WHOLE = f"array(left(term, {PREFIX}))"


def _with_deletions(texts: str) -> str:
    """SQL: the array ``texts`` and every text with one letter of it deleted."""
    one_less = "transform(sequence(1, greatest(length(s), 1)), i -> concat(left(s, i - 1), substr(s, i + 1)))"
    return f"array_distinct(concat({texts}, flatten(transform({texts}, s -> {one_less}))))"


_ONE = _with_deletions(_WHOLE)
_TWO = _with_deletions(_ONE)


def nearest_terms(unknown: DataFrame, known: DataFrame) -> DataFrame:
    """``term, suggestion, edits`` for each ``unknown`` term with a ``known`` one near enough.

    Both have distinct values of ``term``. Of equally near terms the one with
    the greatest ``weight`` wins, then the smallest by UTF-8 bytes.
    """
    asked = unknown.selectExpr("term", f"{ALLOWED} AS allowed").where("allowed > 0").selectExpr(
        "term", "allowed", f"explode(IF(allowed = 1, {_ONE}, {_TWO})) AS part")
    # A known term meets unknown ones of about its own length only.
    offered = known.where("length(term) BETWEEN 2 AND 6").selectExpr(
        "term AS suggestion", "weight", "1 AS allowed", f"explode({_ONE}) AS part").unionByName(
        known.where("length(term) >= 4").selectExpr(
            "term AS suggestion", "weight", "2 AS allowed", f"explode({_TWO}) AS part"))
    near = (asked.join(offered, ["allowed", "part"]).where("abs(length(term) - length(suggestion)) <= allowed")
            .selectExpr("term", "suggestion", "weight", "levenshtein(term, suggestion) AS edits", "allowed")
            .where("edits <= allowed"))
    best = near.groupBy("term").agg(F.min(F.struct("edits", (-F.col("weight")).alias("order"), "suggestion")).alias("best"))
    return best.select("term", "best.suggestion", "best.edits")
