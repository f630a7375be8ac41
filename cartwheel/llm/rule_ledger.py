"""Rule-based quality filtering: scan the texts once, then apply and compare policies using bitmasks.

The ledger has one narrow row per document, with its metrics and one bit set for each failed rule.
A policy is a versioned set of rules applied as a bitmask, so every ablation can be computed from
document counts per bit pattern. This module uses only built-in Spark functions.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    bit_and,
    coalesce,
    col,
    concat_ws,
    count,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    regexp_count,
    shiftleft,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from cartwheel.llm.frames import with_columns_evaluated_once

WINDOW_WORDS = 5

_SPACE = r"[\x20\x09-\x0D]+"
_WORD_CHARACTER = r"[^\x20\x09-\x0D]"
_SYMBOL = "[#*$%&|<>]"
_BULLET = r"^\s*[-*•‣◦]\s"
_ELLIPSIS = r"(\.\.\.|…)\s*$"


class Rule(NamedTuple):
    """A quality rule. A document fails it when the SQL predicate ``fails`` is true for its metrics."""

    bit: int
    name: str
    fails: str


# Persisted ledgers depend on these bit positions: assign a new bit to any new or changed rule.
RULES = (
    Rule(0, "too_few_words", "n_words < 10"),
    Rule(1, "repeated_passages", "100 * n_repeat_words > 20 * n_words"),
    Rule(2, "symbol_heavy", "100 * n_symbols > 10 * n_words"),
    Rule(3, "repeated_lines", "100 * n_dup_lines > 30 * n_lines AND n_dup_lines > 2"),
    Rule(4, "odd_word_length", "word_chars < 2 * n_words OR word_chars > 15 * n_words"),
    Rule(
        5,
        "few_letters",
        "100 * n_letterless_words > 30 * n_words AND n_letterless_words > 10",
    ),
    Rule(6, "bullet_list", "100 * n_bullet_lines > 90 * n_lines AND n_lines > 2"),
    Rule(7, "cut_off_lines", "100 * n_ellipsis_lines > 30 * n_lines AND n_lines > 2"),
    Rule(8, "tiny_vocabulary", "n_distinct_words * n_distinct_words < 2 * n_words"),
    Rule(9, "short_document", "n_words < 50"),
    Rule(10, "shouting", "100 * n_capital_runs > 60 * n_words"),
)


class Policy(NamedTuple):
    """A versioned set of rules. A document must pass all of them to be kept."""

    name: str
    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        """The bitmask of the policy's rules."""
        rule_masks = {rule.name: 1 << rule.bit for rule in RULES}
        if unknown_rules := set(self.rules) - set(rule_masks):
            raise ValueError(f"unknown rules: {', '.join(sorted(unknown_rules))}")
        return sum(rule_masks[name] for name in set(self.rules))

    def keeps(self) -> Column:
        """Return a predicate that is true for ledger rows that pass this policy."""
        return col("failures").bitwiseAND(self.mask) == 0


BASE = Policy("base", 1, ("too_few_words", "repeated_passages"))
_STANDARD_V1 = Policy(
    "standard", 1, tuple(rule.name for rule in RULES if rule.bit <= 8)
)
STANDARD = Policy("standard", 2, (*_STANDARD_V1.rules, "shouting"))
STRICT = Policy("strict", 1, (*STANDARD.rules, "short_document"))
POLICIES = (BASE, _STANDARD_V1, STANDARD, STRICT)


def build_ledger(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, metrics for the full text and the ``failures`` bitmask for each row.

    Words are delimited by ASCII whitespace, and blank lines are not counted. Null or empty text has
    0 for every metric and fails for having too few words. Rows are evaluated independently, so null
    and duplicate ids are preserved. Other columns are ignored.
    """
    return _evaluate_rules(
        docs.select(col("doc_id").alias("carried"), "text")
    ).withColumnRenamed("carried", "doc_id")


def with_failures(metrics_df: DataFrame) -> DataFrame:
    """Compute ``failures`` from the metrics, so new rules can be backfilled into a ledger without its texts."""
    failure_bits = [
        shiftleft(F.expr(rule.fails).cast("long"), rule.bit) for rule in RULES
    ]
    return metrics_df.withColumn("failures", reduce(operator.add, failure_bits))


def filter_by_policy(docs: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Return the rows that pass ``policy``, preserving all columns. Does not shuffle."""
    return (
        _evaluate_rules(docs.select(struct("*").alias("carried"), "text"))
        .filter(policy.keeps())
        .select("carried.*")
    )


def compute_ablations(
    ledger: DataFrame, policies: Sequence[Policy] = POLICIES
) -> DataFrame:
    """For each policy and rule, count the documents that fail the rule and those kept with and without it.

    ``implied_by_failing`` is the bitwise AND of ``failures`` over all documents that fail the rule;
    any other set bit identifies a rule that makes this one redundant. The ledger is pre-aggregated
    by bit pattern. An empty ledger produces no rows.
    """
    pattern_counts = ledger.groupBy("failures").agg(
        count("*").alias("documents"), F.sum("n_words").alias("words")
    )
    ablations = [
        struct(
            lit(policy.name).alias("policy"),
            lit(policy.version).alias("version"),
            lit(rule.name).alias("rule"),
            lit(rule.name in policy.rules).alias("in_policy"),
            lit(1 << rule.bit).cast("long").alias("own"),
            lit(policy.mask & ~(1 << rule.bit)).cast("long").alias("others"),
        )
        for policy in policies
        for rule in RULES
    ]
    fails_rule = col("failures").bitwiseAND(col("own")) != 0
    passes_others = col("failures").bitwiseAND(col("others")) == 0

    def sum_if(col_name: str, condition: Column) -> Column:
        return F.sum(when(condition, col(col_name)).otherwise(0))

    return (
        pattern_counts.select("*", inline(array(*ablations)))
        .groupBy("policy", "version", "rule", "in_policy")
        .agg(
            sum_if("documents", fails_rule).alias("failing"),
            sum_if("documents", passes_others & ~fails_rule).alias("kept_with_rule"),
            sum_if("documents", passes_others).alias("kept_without_rule"),
            sum_if("words", passes_others & fails_rule).alias("words_at_stake"),
            bit_and(when(fails_rule, col("failures"))).alias("implied_by_failing"),
        )
    )


def _evaluate_rules(df: DataFrame) -> DataFrame:
    text = coalesce("text", lit(""))
    words, lines = col("words"), col("lines")
    df = with_columns_evaluated_once(
        df,
        words=array_remove(split(text, _SPACE), ""),
        lines=F.filter(split(text, "\n"), lambda line: line.rlike(_WORD_CHARACTER)),
    )
    df = with_columns_evaluated_once(df, windows=_window_hashes(words))
    df = with_columns_evaluated_once(df, ranked=_sort_if_duplicates(col("windows")))
    df = with_columns_evaluated_once(df, repeats=_duplicate_positions(col("ranked")))
    metrics = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count(text, lit(_SYMBOL)),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_covered_words(col("repeats")),
        "n_lines": size(lines),
        "n_distinct_words": size(array_distinct(words)),
        "n_letterless_words": size(F.filter(words, lambda word: ~word.rlike(r"\p{L}"))),
        "n_bullet_lines": size(F.filter(lines, lambda line: line.rlike(_BULLET))),
        "n_ellipsis_lines": size(F.filter(lines, lambda line: line.rlike(_ELLIPSIS))),
        "n_capital_runs": regexp_count(text, lit(r"\p{Lu}\p{Lu}+")),
    }
    df = with_columns_evaluated_once(
        df, **{name: expr.cast("long") for name, expr in metrics.items()}
    )
    return with_failures(df.select("carried", *metrics))


def _window_hashes(words: Column) -> Column:
    num_windows = greatest(size(words) - WINDOW_WORDS + 1, lit(0))
    return transform(
        F.slice(words, 1, num_windows),
        lambda _, pos: xxhash64(*(words[pos + i] for i in range(WINDOW_WORDS))),
    )


def _sort_if_duplicates(windows: Column) -> Column:
    """Return sorted (hash, position) structs, or null if there are no duplicates, so most texts skip the sort."""
    indexed_windows = transform(
        windows, lambda window, pos: struct(window.alias("window"), pos.alias("place"))
    )
    return when(
        size(array_distinct(windows)) < size(windows), sort_array(indexed_windows)
    )


def _duplicate_positions(sorted_windows: Column) -> Column:
    def is_duplicate(entry: Column, i: Column) -> Column:
        return entry["window"].isin(
            get(sorted_windows, i - 1)["window"], get(sorted_windows, i + 1)["window"]
        )

    return sort_array(F.filter(sorted_windows, is_duplicate)["place"])


def _count_covered_words(positions: Column) -> Column:
    """Count the words covered by windows starting at the sorted ``positions``, counting overlaps once."""
    increments = transform(
        positions, lambda pos, i: least(pos - get(positions, i - 1), lit(WINDOW_WORDS))
    )
    return coalesce(aggregate(increments, lit(0), lambda acc, x: acc + x), lit(0))
