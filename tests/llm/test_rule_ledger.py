"""Test the rule ledger against Python and SQL reference implementations."""

from __future__ import annotations

import random
from collections import Counter
from functools import reduce
from operator import and_

import duckdb
import pytest
from pyspark.sql.functions import col

from cartwheel.catalog import get_reference_sql
from cartwheel.llm.jobs import quality_rule_ablations, quality_rule_ledger
from cartwheel.llm.rule_ledger import (
    POLICIES,
    RULES,
    STANDARD,
    Policy,
    compute_ablations,
    build_ledger,
    filter_by_policy,
)
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_rows_equal, physical_plan, collect_sorted_rows

RULE_VIOLATING_TEXTS = {
    "too_few_words": generate_text(1, 9),
    "repeated_passages": f"{generate_text(2, 11)} {generate_text(3, 78)} {generate_text(2, 11)}",
    "symbol_heavy": generate_text(4, 60) + " a|b" * 7,
    "repeated_lines": "\n".join(f"{generate_text(n, 20)}\nhome" for n in range(4)),
    "odd_word_length": " ".join(
        generate_text(n, 6).replace(" ", "") for n in range(60)
    ),
    "few_letters": generate_text(5, 40) + "".join(f" {n}" for n in range(20)),
    "bullet_list": "\n".join(f"- {generate_text(n, 20)}" for n in range(3)),
    "cut_off_lines": "\n".join(f"{generate_text(n, 20)}..." for n in range(3)),
    "tiny_vocabulary": " ".join(
        random.Random(6).choices(generate_text(6, 12).split(), k=150)
    ),
    "short_document": generate_text(7, 49),
    "shouting": generate_text(8, 60).upper(),
}


def compute_text_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[n : n + 5]) for n in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        n + offset
        for n, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_reference_for_edge_case_and_typical_rows(spark):
    rows = [
        *make_edge_case_rows(),
        *enumerate(RULE_VIOLATING_TEXTS.values()),
        (50, "a b c d e f a b c d e F"),
        (51, "a a a a a a"),
    ]
    ledger_df = build_ledger(with_conflicting_columns(make_documents_df(spark, rows)))
    actual_df = ledger_df.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    )
    assert_rows_equal(
        actual_df, [(doc_id, *compute_text_metrics(text)) for doc_id, text in rows]
    )


def test_each_rule_sets_its_own_bit(spark):
    text_at_threshold = (
        f"{generate_text(2, 10)} {generate_text(3, 80)} {generate_text(2, 10)}"
    )
    rows = [(rule.bit, RULE_VIOLATING_TEXTS[rule.name]) for rule in RULES] + [
        (-1, text_at_threshold)
    ]
    expected = [
        (rule.bit, 1 << rule.bit | (rule.name == "too_few_words") << 9)
        for rule in RULES
    ] + [(-1, 0)]
    assert_rows_equal(
        build_ledger(make_documents_df(spark, rows)).select("doc_id", "failures"),
        expected,
    )


def test_ablations_match_applying_each_modified_policy(spark):
    ledger_df = build_ledger(
        make_documents_df(
            spark, [*make_edge_case_rows(), *enumerate(RULE_VIOLATING_TEXTS.values())]
        )
    )
    entries = collect_sorted_rows(ledger_df.select("failures", "n_words"))
    expected = []
    for policy in POLICIES:
        for rule in RULES:
            ablated_mask = policy._replace(
                rules=tuple(set(policy.rules) - {rule.name})
            ).mask
            passing = [
                (bits >> rule.bit & 1, n_words)
                for bits, n_words in entries
                if not bits & ablated_mask
            ]
            affected_word_counts = [
                n_words for fails_rule, n_words in passing if fails_rule
            ]
            failing = [bits for bits, _ in entries if bits >> rule.bit & 1]
            metrics = (
                len(failing),
                len(passing) - len(affected_word_counts),
                len(passing),
                sum(affected_word_counts),
                reduce(and_, failing),
            )
            expected.append(
                (*policy[:2], rule.name, rule.name in policy.rules, *metrics)
            )
    assert_rows_equal(compute_ablations(ledger_df), expected)


def test_stored_ledger_supports_new_rules_without_source_text(spark, tmp_path):
    ledger_df = build_ledger(
        make_documents_df(spark, enumerate(RULE_VIOLATING_TEXTS.values()))
    )
    ledger_df.withColumn("failures", col("failures").bitwiseAND(0b11)).write.parquet(
        str(tmp_path / "older")
    )
    actual_df = quality_rule_ablations(
        spark, str(tmp_path / "absent"), ledger_dir=str(tmp_path / "older")
    )
    assert_rows_equal(actual_df, compute_ablations(ledger_df))


def test_filtering_keeps_all_columns_and_splits_each_text_once(spark, tmp_path):
    make_documents_df(
        spark,
        [(1, generate_text(1, 20)), (1, generate_text(1, 20)), (2, None), (3, "short")],
    ).write.parquet(str(tmp_path / "d"))
    docs_df = with_conflicting_columns(spark.read.parquet(str(tmp_path / "d")))
    filtered_df = filter_by_policy(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert_rows_equal(filtered_df, docs_df.filter("doc_id = 1"))
    plan = physical_plan(filtered_df)
    assert (
        plan.count("array_remove(split(") == 1
        and "Exchange" not in plan
        and "Python" not in plan
    )


def test_handles_empty_input_and_rejects_unknown_rule(spark):
    assert_rows_equal(compute_ablations(build_ledger(make_documents_df(spark, []))), [])
    with pytest.raises(ValueError, match="unknown rules: typo"):
        Policy("mine", 1, (*STANDARD.rules, "typo")).keeps()


def test_job_matches_reference_sql(spark, data_root):
    data_dir = data_root / "sf0.01"
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'")
        expected = conn.sql(get_reference_sql(quality_rule_ledger)).to_arrow_table()
    actual_df = quality_rule_ledger(spark, str(data_dir))
    assert actual_df.columns == expected.column_names
    assert_rows_equal(actual_df, expected)
