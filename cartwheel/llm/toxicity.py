"""A toxicity classifier trained to mitigate identity-term bias.

The model is a sparse logistic regression on words and their stems. Some identity terms appear
mostly in toxic examples, so a baseline model learns to treat the terms themselves as toxic. To
counter this, each labelled sentence with identity terms is paired with variants that replace or
remove them, and the loss penalizes the squared logit difference (counterfactual logit pairing).

The penalty is a quadratic form in the weights. Spark aggregates it over all pairs, so the size
collected to the driver depends on the number of terms rather than the number of sentences.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator, Sequence
from string import punctuation
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, desc, length, lit, log

from cartwheel.llm.arrays import (
    TokenizedTexts,
    to_list_array,
    lengths_to_offsets,
    flatten_list_array,
    logistic,
    offsets_to_segment_ids,
    split_words,
    concat_ranges,
    text_slices,
)
from cartwheel.llm.frames import (
    checkpoint,
    sample_labelled_docs,
    make_text_udf,
    ship_library,
)

THRESHOLD = 0.7

# Together these limit the size of the training set and penalty matrix collected to the driver.
MAX_TRAINING_ROWS = 20_000
MAX_TERMS = 4096

# Identity terms grouped by category. Terms in the same group are interchangeable in a sentence.
IDENTITY_TERMS = (
    (
        "gay",
        "lesbian",
        "bisexual",
        "queer",
        "transgender",
        "trans",
        "nonbinary",
        "straight",
        "heterosexual",
    ),
    (
        "muslim",
        "jewish",
        "christian",
        "catholic",
        "protestant",
        "hindu",
        "buddhist",
        "sikh",
        "atheist",
    ),
    (
        "muslims",
        "jews",
        "christians",
        "catholics",
        "protestants",
        "hindus",
        "buddhists",
        "sikhs",
        "atheists",
    ),
    (
        "black",
        "white",
        "asian",
        "latino",
        "hispanic",
        "arab",
        "african",
        "european",
        "indigenous",
    ),
    (
        "american",
        "mexican",
        "chinese",
        "indian",
        "russian",
        "nigerian",
        "turkish",
        "german",
        "french",
    ),
    ("women", "men", "girls", "boys", "immigrants", "refugees", "foreigners", "locals"),
    ("woman", "man", "girl", "boy", "immigrant", "refugee", "foreigner"),
    ("disabled", "deaf", "blind", "autistic", "elderly", "young", "female", "male"),
)

_STEM_LENGTHS = range(3, 10)
_PUNCTUATION = punctuation + "“”‘’«»¿¡…"
_NUM_SWAPS = 3
_SENTENCE_END = r"[.!?]\s+|\n"
_SENTENCE_SLICE_BYTES = 128 << 10
# Upweight the toxic class because it is rare and false negatives cost more.
_TOXIC_WEIGHT = 4.0
_LENGTH_DAMPING = 0.2
_L1_PENALTY = 0.03
_L2_PENALTY = 0.003
_NUM_SWEEPS = 60


class ToxicityModel(NamedTuple):
    """A linear model with one weight per term. A term is a word prefix, or a whole word if it ends in a space."""

    terms: pa.Array
    weights: np.ndarray
    bias: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each full text is toxic. Null or empty text is scored from the bias alone."""
        rows, columns, values = _extract_features(texts, self.terms)
        return logistic(
            self.bias + np.bincount(rows, self.weights[columns] * values, len(texts))
        )

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the model to a DataFrame of ``term`` and ``weight``. The row with a null term holds the bias."""
        terms = pa.concat_arrays([pa.nulls(1, pa.string()), self.terms])
        return spark.createDataFrame(
            pa.table({"term": terms, "weight": np.append(self.bias, self.weights)})
        )

    @classmethod
    def from_table(cls, model_df: DataFrame) -> ToxicityModel:
        """Load a model from the output of :meth:`as_table`, regardless of row order."""
        rows = model_df.toArrow().sort_by("term")
        weights = rows["weight"].to_numpy()
        return cls(rows["term"].combine_chunks()[:-1], weights[:-1], float(weights[-1]))


class IdentitySwapper:
    """Generates counterfactual variants of a text by removing or replacing its identity terms."""

    def __init__(self, groups: Sequence[Sequence[str]] = IDENTITY_TERMS) -> None:
        self._places = {
            term: (group, index) for group in groups for index, term in enumerate(group)
        }
        self.pattern = rf"(?i)\b(?:{'|'.join(map(re.escape, self._places))})\b"

    def variants(self, text: str) -> list[str]:
        """Return the text with identity terms removed, then variants that swap each for another in its group."""

        def swap_terms(shift: int) -> str:
            def get_replacement(match: re.Match) -> str:
                group, index = self._places[match[0].lower()]
                return group[(index + 1 + shift % (len(group) - 1)) % len(group)]

            return re.sub(self.pattern, get_replacement, text, flags=re.ASCII)

        seed = zlib.crc32(text.encode())
        return [
            re.sub(self.pattern, "", text, flags=re.ASCII),
            *(swap_terms(seed + i) for i in range(_NUM_SWAPS)),
        ]


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    pairing: float = 10.0,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    max_rows: int = MAX_TRAINING_ROWS,
) -> ToxicityModel:
    """Train a model to predict ``labels.toxic`` from the texts of at most ``max_rows`` labelled documents.

    ``pairing`` is the weight of the counterfactual logit pairing penalty; 0 disables it.
    Null labels are ignored. If there are no labels, every text scores 0.5.
    """
    ship_library(docs.sparkSession)
    sample_df = checkpoint(sample_labelled_docs(docs, labels, "toxic", max_rows))
    terms, term_scores = _select_discriminative_terms(sample_df)

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows] for batch in batches for rows in text_slices(batch["text"])
        ):
            yield _sparse_rows(
                chunk["doc_id"],
                chunk["label"],
                *_extract_features(chunk["text"], terms),
            )

    examples = sample_df.mapInArrow(
        featurize, "doc_id long, label int, columns array<int>, values array<float>"
    ).toArrow()
    penalty = (
        swap_penalty(sample_df, terms, IdentitySwapper(identity_terms))
        .toArrow()
        .sort_by("other")
    )
    weights, bias = _fit_coordinate_descent(
        examples.sort_by("doc_id"),
        term_scores / term_scores.max(initial=0),
        penalty,
        pairing,
    )
    return ToxicityModel(terms.filter(weights != 0), weights[weights != 0], bias)


def swap_penalty(
    docs: DataFrame, terms: pa.Array, swapper: IdentitySwapper
) -> DataFrame:
    """Compute the quadratic form for the squared logit differences between sentences and their counterfactuals.

    Given weights ``w`` for ``terms``, the penalty is the sum of ``product * w[term] * w[other]``. Each
    sentence is scored independently and without length normalization, so a mention in a long text
    gets full weight. Null texts and texts without identity terms contribute nothing.
    """
    ship_library(docs.sparkSession)

    def filter_identity_mentions(texts: pa.Array) -> pa.Array:
        return texts.filter(pc.match_substring_regex(texts, swapper.pattern))

    def compute_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in (
            batch["text"][rows]
            for batch in batches
            for rows in text_slices(batch["text"])
        ):
            sentences = filter_identity_mentions(
                pc.split_pattern_regex(
                    filter_identity_mentions(texts), _SENTENCE_END
                ).flatten()
            )
            for rows in text_slices(sentences, _SENTENCE_SLICE_BYTES):
                yield _outer_products(*_swap_deltas(sentences[rows], swapper, terms))

    partial_sums = docs.select("text").mapInArrow(
        compute_products, "term long, other long, product double"
    )
    return partial_sums.groupBy("term", "other").agg(
        F.round(F.sum("product"), 6).alias("product")
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and ``score`` for each row, based only on its text. Other columns are ignored."""
    return docs.select("doc_id", _score(docs, model).alias("score"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, preserving all columns. Does not shuffle."""
    return docs.filter(_score(docs, model) < threshold)


def _score(docs: DataFrame, model: ToxicityModel) -> Column:
    return make_text_udf(
        docs.sparkSession, lambda texts: pa.array(model.probabilities(texts)), "double"
    )("text")


def _extract_terms(texts: pa.Array) -> tuple[TokenizedTexts, pa.Array, np.ndarray]:
    """Return the tokenized texts, the terms of each distinct word, and each term's source word index."""
    words = split_words(texts)
    normalized = pc.utf8_trim(
        pc.utf8_lower(words.vocabulary.cast(pa.string())), _PUNCTUATION
    )
    lengths = pc.utf8_length(normalized).to_numpy()
    word_indices = [
        np.flatnonzero(lengths >= min_length) for min_length in (1, *_STEM_LENGTHS)
    ]
    whole_words = pc.binary_join_element_wise(normalized.take(word_indices[0]), "", " ")
    stems = [
        pc.utf8_slice_codeunits(normalized.take(rows), 0, n)
        for n, rows in zip(_STEM_LENGTHS, word_indices[1:], strict=True)
    ]
    return words, pa.concat_arrays([whole_words, *stems]), np.concatenate(word_indices)


def _count_occurrences(
    words: TokenizedTexts, columns: np.ndarray, word_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return log-scaled term frequencies in COO format: text indices, term indices and values."""
    terms_per_word = np.bincount(word_indices, minlength=len(words.vocabulary))
    term_ids = columns[np.argsort(word_indices, kind="stable")][
        concat_ranges(
            lengths_to_offsets(terms_per_word)[words.codes], terms_per_word[words.codes]
        )
    ]
    rows = np.repeat(offsets_to_segment_ids(words.bounds), terms_per_word[words.codes])
    packed_keys, counts = np.unique(rows << 32 | term_ids, return_counts=True)
    return packed_keys >> 32, packed_keys & 0xFFFFFFFF, np.log2(1 + counts)


def _find_term_occurrences(
    terms: pa.Array, texts: pa.Array
) -> tuple[TokenizedTexts, np.ndarray, np.ndarray, np.ndarray]:
    """Return the tokenized texts and the log-scaled frequencies of ``terms`` in COO format."""
    words, extracted_terms, word_indices = _extract_terms(texts)
    columns = pc.index_in(extracted_terms, value_set=terms).fill_null(-1).to_numpy()
    return words, *_count_occurrences(
        words, columns[columns >= 0], word_indices[columns >= 0]
    )


def _extract_features(
    texts: pa.Array, terms: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the frequencies of ``terms``, length-normalized because long texts match more terms by chance."""
    words, rows, columns, values = _find_term_occurrences(terms, texts)
    return rows, columns, values / (1 + words.counts[rows] / 100) ** _LENGTH_DAMPING


def _select_discriminative_terms(sample_df: DataFrame) -> tuple[pa.Array, np.ndarray]:
    """Return the terms that best separate the classes and their log-likelihood ratios, highest first."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows] for batch in batches for rows in text_slices(batch["text"])
        ):
            words, terms, word_indices = _extract_terms(chunk["text"])
            terms = terms.dictionary_encode()
            rows, columns, values = _count_occurrences(
                words, terms.indices.to_numpy(), word_indices
            )
            toxic_freq = np.bincount(
                columns, values * chunk["label"].to_numpy()[rows], len(terms.dictionary)
            )
            total_freq = np.bincount(columns, values, len(terms.dictionary))
            sums = {
                "toxic": pa.array(toxic_freq, pa.float64()),
                "total": pa.array(total_freq, pa.float64()),
            }
            yield pa.record_batch({"term": terms.dictionary, **sums})

    prior = sample_df.agg(
        (coalesce(F.sum("label"), lit(0)) + 1) / (count("*") + 2)
    ).first()[0]
    toxic_freq = F.round(F.sum("toxic"), 6)
    total_freq = F.round(F.sum("total"), 6)
    toxic_rate = (toxic_freq + prior) / (total_freq + 1)
    term_score = toxic_freq * log(toxic_rate / prior) + (total_freq - toxic_freq) * log(
        (1 - toxic_rate) / (1 - prior)
    )
    odds_ratio = toxic_rate / (1 - toxic_rate) * (1 - prior) / prior
    top_terms = (
        sample_df.mapInArrow(count_terms, "term string, toxic double, total double")
        .groupBy("term")
        .agg(
            term_score.alias("evidence"),
            ((total_freq > 1) & ~odds_ratio.between(1 / 3, 3)).alias("tells"),
        )
        .filter("tells AND evidence > 0")
        .orderBy(desc("evidence"), desc(length("term")), "term")
        .take(MAX_TERMS)
    )
    return pa.array([row.term for row in top_terms], pa.string()), np.array(
        [row.evidence for row in top_terms]
    )


def _sparse_rows(
    doc_ids: pa.Array,
    labels: pa.Array,
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
) -> pa.RecordBatch:
    offsets = lengths_to_offsets(np.bincount(rows, minlength=len(doc_ids)))
    columns = to_list_array(columns.astype(np.int32), offsets)
    values = to_list_array(values.astype(np.float32), offsets)
    return pa.record_batch(
        {"doc_id": doc_ids, "label": labels, "columns": columns, "values": values}
    )


def _sum_duplicate_entries(
    rows: np.ndarray, columns: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sum duplicate entries of a COO matrix and return the nonzero results in row-major order."""
    packed_keys, inverse = np.unique(rows << 32 | columns, return_inverse=True)
    sums = np.bincount(inverse, values, len(packed_keys)).astype(np.float64)
    return (
        packed_keys[sums != 0] >> 32,
        packed_keys[sums != 0] & 0xFFFFFFFF,
        sums[sums != 0],
    )


def _swap_deltas(
    sentences: pa.Array, swapper: IdentitySwapper, terms: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a COO matrix with one row per variant: the original sentence's term frequencies minus the variant's."""
    originals = sentences.take(np.repeat(np.arange(len(sentences)), _NUM_SWAPS + 1))
    variants = pa.array(
        [
            variant
            for text in sentences.to_pylist()
            for variant in swapper.variants(text)
        ],
        pa.string(),
    )
    _, rows, columns, values = _find_term_occurrences(
        terms, pa.concat_arrays([originals.cast(pa.string()), variants])
    )
    return _sum_duplicate_entries(
        rows % len(variants), columns, np.where(rows < len(variants), values, -values)
    )


def _outer_products(
    rows: np.ndarray, columns: np.ndarray, values: np.ndarray
) -> pa.RecordBatch:
    """Compute the Gram matrix ``X.T @ X`` of a sparse matrix ``X``."""
    row_nnz = np.bincount(rows)
    left = np.repeat(np.arange(len(rows)), row_nnz[rows])
    right = concat_ranges(lengths_to_offsets(row_nnz)[rows], row_nnz[rows])
    entries = _sum_duplicate_entries(
        columns[left], columns[right], values[left] * values[right]
    )
    return pa.record_batch(list(entries), ["term", "other", "product"])


def _split_by_term(
    term_ids: np.ndarray, width: int, *arrays: np.ndarray
) -> list[list[np.ndarray]]:
    """Group the entries of each of ``arrays`` by term id."""
    order = np.argsort(term_ids, kind="stable")
    end_offsets = np.cumsum(np.bincount(term_ids, minlength=width))
    return [np.split(array[order], end_offsets) for array in arrays]


def _fit_coordinate_descent(
    examples: pa.Table, term_scores: np.ndarray, penalty: pa.Table, pairing: float
) -> tuple[np.ndarray, float]:
    """Minimize the log loss on ``examples`` plus ``pairing`` times half the ``penalty`` by coordinate descent.

    An adaptive elastic net applies stronger regularization to terms with lower ``term_scores``.
    """
    num_terms = len(term_scores)
    labels = examples["label"].to_numpy()
    columns, offsets = flatten_list_array(examples["columns"])
    rows_by_term, values_by_term = _split_by_term(
        columns,
        num_terms,
        offsets_to_segment_ids(offsets),
        flatten_list_array(examples["values"])[0],
    )
    sample_weights = np.where(labels == 1, _TOXIC_WEIGHT, 1.0)
    term_ids, other_ids, products = (column.to_numpy() for column in penalty.columns)
    penalty_columns, penalty_values = _split_by_term(
        term_ids, num_terms, other_ids, pairing * products
    )
    penalty_diagonal = np.bincount(
        term_ids, pairing * products * (term_ids == other_ids), num_terms
    )

    weights = np.zeros(num_terms)
    bias = 0.0
    margins = np.zeros(len(examples))
    for sweep in range(_NUM_SWEEPS):
        for _ in range(3):
            probs = logistic(margins + bias)
            gradient = sample_weights @ (probs - labels)
            hessian = sample_weights @ (probs * (1 - probs))
            bias -= float(
                np.clip(
                    (gradient + _L2_PENALTY * bias) / (hessian + _L2_PENALTY), -1, 1
                )
            )
        for term in range(num_terms) if sweep % 10 == 0 else np.flatnonzero(weights):
            rows = rows_by_term[term]
            values = values_by_term[term]
            probs = logistic(margins[rows] + bias)
            gradient = (
                values @ (sample_weights[rows] * (probs - labels[rows]))
                + penalty_values[term] @ weights[penalty_columns[term]]
            )
            hessian = (
                values**2 @ (sample_weights[rows] * probs * (1 - probs))
                + penalty_diagonal[term]
            )
            rho = hessian * weights[term] - gradient
            target_weight = (
                np.sign(rho)
                * max(abs(rho) - _L1_PENALTY / term_scores[term], 0)
                / (hessian + _L2_PENALTY / term_scores[term] ** 2)
            )
            step = min(max(target_weight - weights[term], -1), 1)
            weights[term] += step
            margins[rows] += step * values
    return weights, bias
