"""Paper and roster quality rules: splits that give each rejected row one reason, and audits.

A split never drops a row: it adds a ``reason`` column, null for clean rows, so clean
rows plus rejects always equal the input. Each rule is a native expression evaluated in
the same stage as the parse.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from copiste.functions import numbers_equal, strip
from copiste.functions.text import CANONICAL_WHOLE, DIGITS_ONLY

# Text the marking tool writes in A:Code when it could not read the code off the paper.
UNREADABLE = "NONE"


def is_unidentified(read_code: Column, sentinel: str = UNREADABLE) -> Column:
    """Exact, case-sensitive, untrimmed equality with the sentinel; null is not unidentified."""
    return read_code.eqNullSafe(F.lit(sentinel))


def unidentified_reason(sentinel: str = UNREADABLE) -> Column:
    return F.when(is_unidentified(F.col("read_code"), sentinel), F.lit("unidentified"))


def incomplete_reason(sentinel: str = UNREADABLE) -> Column:
    bad = is_unidentified(F.col("read_code"), sentinel) | F.col("read_code").isNull() | F.col("grade").isNull()
    return F.when(bad, F.lit("incomplete"))


def mismatch_reason(sentinel: str = UNREADABLE) -> Column:
    """'unidentified', else 'mismatch' unless read code and code are equal numbers."""
    return F.when(is_unidentified(F.col("read_code"), sentinel), F.lit("unidentified")).when(
        ~numbers_equal(F.col("read_code"), F.col("code")), F.lit("mismatch")
    )


def with_reason(papers: DataFrame, reason: Column) -> DataFrame:
    return papers.withColumn("reason", reason)


def split_unidentified(papers: DataFrame, sentinel: str = UNREADABLE) -> DataFrame:
    return with_reason(papers, unidentified_reason(sentinel))


def split_incomplete(papers: DataFrame, sentinel: str = UNREADABLE) -> DataFrame:
    return with_reason(papers, incomplete_reason(sentinel))


def split_code_mismatch(papers: DataFrame, sentinel: str = UNREADABLE) -> DataFrame:
    return with_reason(papers, mismatch_reason(sentinel))


def strict_cleaning(papers: DataFrame, sentinel: str = UNREADABLE) -> DataFrame:
    """Incomplete papers, then read codes that are not the canonical text of a whole number.

    Clean rows take their code from the read code; rejected rows keep the parsed code.
    """
    reason = incomplete_reason(sentinel)
    reason = F.when(reason.isNotNull(), reason).when(
        ~F.col("read_code").rlike(CANONICAL_WHOLE), F.lit("noncanonical")
    )
    return papers.withColumn("reason", reason).withColumn(
        "code", F.when(F.col("reason").isNull(), F.col("read_code")).otherwise(F.col("code"))
    )


# The rules staff may choose from: what each sets aside, from the most lenient to the strictest.
CLEANING_RULES = {
    "unidentified": split_unidentified,
    "mismatch": split_code_mismatch,
    "strict": strict_cleaning,
}


def papers_by_rule(papers: DataFrame, rules: list[str] | None = None) -> DataFrame:
    """The papers once per cleaning rule, with ``rule`` and the rule's ``reason`` (null when clean)."""
    chosen = rules or list(CLEANING_RULES)
    return reduce(DataFrame.unionByName, [CLEANING_RULES[r](papers).withColumn("rule", F.lit(r)) for r in chosen])


def anomalies_by_reason(papers: DataFrame, sentinel: str = UNREADABLE) -> DataFrame:
    """Unidentified and mismatched papers, one row per paper and reason."""
    return split_code_mismatch(papers, sentinel).filter(F.col("reason").isNotNull())


def roster_null_audit(rows: DataFrame) -> DataFrame:
    """Per roster file: body rows missing a code, last name or first name, and bad codes."""
    code, last, first = F.col("code"), F.col("last_name"), F.col("first_name")
    stripped = strip(code)
    bad_code = code.isNotNull() & ~F.coalesce(stripped.rlike(DIGITS_ONLY), F.lit(False))
    return rows.groupBy("exam_id", "file_id").agg(
        F.count("*").alias("n_rows"),
        F.count_if(code.isNull()).alias("n_null_code"),
        F.count_if(last.isNull()).alias("n_null_last_name"),
        F.count_if(first.isNull()).alias("n_null_first_name"),
        F.count_if(code.isNull() | last.isNull() | first.isNull()).alias("n_incomplete"),
        F.count_if(bad_code).alias("n_bad_code"),
    )


def results_null_audit(papers: DataFrame) -> DataFrame:
    """Per result file: missing values, unparsed grades, short lines and grades above 20."""
    g = F.col("grade")
    unparsed = F.col("grade_text").isNotNull() & g.isNull()
    return papers.groupBy("exam_id", "file_id").agg(
        F.count("*").alias("n_papers"),
        F.count_if(F.col("read_code").isNull()).alias("n_null_read_code"),
        F.count_if(F.col("code").isNull()).alias("n_null_code"),
        F.count_if(g.isNull()).alias("n_null_grade"),
        F.count_if(unparsed).alias("n_unparsed_grade"),
        F.count_if(F.col("malformed")).alias("n_malformed"),
        F.count_if(g > 20).alias("n_over_20"),
    )
