"""Score texts by their code length in bits under a context-mixing model trained on the corpus.

A text is encoded as its lowercased words plus an end token, each followed by a space, and every bit
is predicted as described in :mod:`cartwheel.llm.bit_mixer`. Five predictors use fixed-size hashed
counters. The sixth conditions on the full word prefix; its counts are exact, grow with the corpus and
stay distributed. The mixer is trained online on each bucket of contexts, and the parameters are averaged.

Identical (context, byte) events are deduplicated. A word's *head* (its first three bytes) depends on
the previous word. Its *tail* does not, so tails are scored once per vocabulary entry.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    pmod,
    shiftright,
    struct,
    xxhash64,
    zeroifnull,
)

from cartwheel.llm.arrays import (
    TokenizedTexts,
    to_list_array,
    lengths_to_offsets,
    hash_strings,
    offsets_to_segment_ids,
    raw_bytes,
    segment_sums,
    mix_hashes,
    split_words,
    text_slices,
)
from cartwheel.llm.bit_mixer import (
    NUM_GATES,
    HEAD_BYTES,
    HISTORY_BYTES,
    MAX_DEPTH,
    PARAMETERS_PER_GATE,
    TABLE_SIZE,
    Events,
    Mixer,
    context_slots,
    subtree_counts,
)
from cartwheel.llm.frames import checkpoint, ship_library
from cartwheel.operators.joins import lookup

# Maximum number of frequent words to broadcast. The rest are too rare to be hot keys and are joined instead.
COMMON_WORDS = 1 << 19
BUCKET_EVENTS = 1 << 17

_END_TOKEN = "\n"
_BASE_PRIOR = 0.1
_SLICE_BYTES = 6 << 20
_HISTORY_MASK = 256**HISTORY_BYTES - 1
_EVENT_SCHEMA = "context long, history long, depth long, byte long, count long"


def score_texts(
    docs: DataFrame, is_training: Column, *, common_words: int = COMMON_WORDS
) -> DataFrame:
    """Train on the rows where ``is_training`` is true and score the full text of every row.

    Text is split on ASCII whitespace, A-Z is lowercased and an end token is appended; a null or empty
    text yields only the end token. Returns ``doc_id``, ``is_training``, ``n_tokens``, ``n_known``
    (tokens seen in training), ``train_tokens``, ``base_score`` (log10 probability under a unigram model
    with add-0.1 smoothing), ``score`` (the same under the trained model), ``n_bytes`` and ``bits_per_byte``.

    Every row is counted and scored separately, regardless of its id. Without training data, each
    byte costs eight bits. Other columns are ignored.
    """
    spark = docs.sparkSession
    ship_library(spark)
    texts = docs.select(
        col("doc_id").cast("long"),
        is_training.eqNullSafe(True).alias("is_training"),
        "text",
    )
    counts = texts.mapInArrow(
        _count_words_and_heads, "word string, head long, count long"
    )
    counts = counts.groupBy("word", "head").agg(F.sum("count").alias("count"))
    # Sort so that words with a common prefix get consecutive ids and can share the events for that prefix.
    counts = checkpoint(
        counts.orderBy("word", "head").withColumn(
            "number", monotonically_increasing_id()
        )
    )
    vocab = counts.filter(col("word").isNotNull()).drop("head")
    num_tokens, vocab_size = vocab.agg(
        coalesce(F.sum("count"), lit(0)), count_if(col("count") > 0)
    ).first()

    tails = vocab.mapInArrow(
        _emit_tail_events, f"{_EVENT_SCHEMA}, first_word long, words long"
    )
    heads = counts.filter(col("head").isNotNull()).mapInArrow(
        _emit_head_events, _EVENT_SCHEMA
    )
    heads = heads.groupBy("context", "history", "depth", "byte").agg(
        F.sum("count").alias("count")
    )
    events = checkpoint(tails.unionByName(heads, allowMissingColumns=True))
    counters = spark.sparkContext.broadcast(_count_bits(events))
    parameters = _train(_bucket_events(events.drop("first_word", "words")), counters)
    lexicon = checkpoint(
        _score_words(
            vocab, events.filter(col("depth") >= HEAD_BYTES), counters, parameters
        )
    )

    log_normalizer = math.log10(num_tokens + _BASE_PRIOR * (vocab_size + 1))
    totals = _aggregate_text_scores(texts, lexicon, counters, parameters, common_words)
    return totals.select(
        *("doc_id", "is_training", "n_tokens", "n_known"),
        lit(num_tokens).cast("long").alias("train_tokens"),
        (col("log_counts") - col("n_tokens") * log_normalizer).alias("base_score"),
        (-col("bits") * math.log10(2)).alias("score"),
        "n_bytes",
        (col("bits") / col("n_bytes")).alias("bits_per_byte"),
    )


def _count_bits(events: DataFrame) -> np.ndarray:
    """Build the hashed predictors' counter table, collecting at most ``TABLE_SIZE`` rows to the driver."""
    total = F.sum("count").alias("count")
    base_slots = explode(array(*context_slots(col("history"), col("depth"))))
    slots = explode(
        array(
            *(col("start") + shiftright(col("byte") + 256, shift) for shift in range(8))
        )
    )
    slot_counts = (
        events.filter(col("count") > 0)
        .select(base_slots.alias("start"), "byte", "count")
        .groupBy("start", "byte")
        .agg(total)
        .select(slots.alias("slot"), "count")
        .groupBy(col("slot").cast("int").alias("slot"))
        .agg(total.cast("float").alias("count"))
    )
    counters = np.zeros(TABLE_SIZE, np.float32)
    slot_counts = checkpoint(slot_counts).toArrow()
    counters[slot_counts["slot"].to_numpy()] = slot_counts["count"].to_numpy()
    return counters


def _bucket_events(events: DataFrame) -> GroupedData:
    """Group events by context hash into buckets of about ``BUCKET_EVENTS`` rows.

    A context is never split across buckets. An event shared by thousands of words takes a single row.
    """
    return events.groupBy(
        pmod(xxhash64("context"), lit(events.count() // BUCKET_EVENTS + 1))
    )


def _unpack_bucket(bucket: pa.Table) -> tuple[Events, np.ndarray, np.ndarray]:
    """Return a bucket's distinct events, their counts and the event index of each row."""
    contexts, history, depth, byte, counts = (
        column.to_numpy() for column in bucket.columns[:5]
    )
    keys = np.unique(contexts, return_inverse=True)[1] << 8 | byte
    keys, first_indices, event_ids = np.unique(
        keys, return_index=True, return_inverse=True
    )
    counts = np.bincount(event_ids, counts)
    depth = depth[first_indices]
    word_counts = subtree_counts(keys >> 8, keys & 255, counts * (depth >= HEAD_BYTES))
    return (
        Events(history[first_indices], depth, keys & 255, word_counts),
        counts,
        event_ids,
    )


def _train(buckets: GroupedData, counters: Broadcast) -> np.ndarray:
    def train_bucket(bucket: pa.Table) -> pa.Table:
        (events, counts, _), mixer = _unpack_bucket(bucket), Mixer(counters.value)
        n_seen = np.repeat(mixer.learn(events, counts), PARAMETERS_PER_GATE)
        return pa.table(
            {
                "place": np.arange(NUM_GATES * PARAMETERS_PER_GATE),
                "value": mixer.parameters.ravel(),
                "seen": n_seen,
            }
        )

    bucket_parameters = buckets.applyInArrow(
        train_bucket, "place long, value float, seen double"
    ).filter("seen > 0")
    weighted_mean = F.sum(col("value") * col("seen")) / F.sum("seen")
    parameters = Mixer(counters.value).parameters
    for index, value in checkpoint(
        bucket_parameters.groupBy("place").agg(weighted_mean.alias("value"))
    ).collect():
        parameters.flat[index] = value
    return parameters


def _score_words(
    vocab: DataFrame, tails: DataFrame, counters: Broadcast, parameters: np.ndarray
) -> DataFrame:
    """Return each hashed ``word`` with its training ``count`` and the code length of its tail in ``bits``."""

    def score_bucket(bucket: pa.Table) -> pa.Table:
        events, _, event_ids = _unpack_bucket(bucket)
        bits = Mixer(counters.value, parameters).bits(events)
        return bucket.select(["first_word", "words"]).append_column(
            "bits", [bits[event_ids]]
        )

    tail_scores = (
        _bucket_events(tails)
        .applyInArrow(score_bucket, "first_word long, words long, bits double")
        .selectExpr(
            "explode(sequence(first_word, first_word + words - 1)) AS number", "bits"
        )
        .groupBy("number")
        .agg(F.sum("bits").alias("bits"))
    )
    scored_words = vocab.withColumn("word", xxhash64("word")).join(
        tail_scores, "number", "left"
    )
    return scored_words.select("word", "count", zeroifnull("bits").alias("bits"))


def _aggregate_text_scores(
    texts: DataFrame,
    lexicon: DataFrame,
    counters: Broadcast,
    parameters: np.ndarray,
    common_words: int,
) -> DataFrame:
    """Sum token scores per text. Heads and common words are scored map-side; rare words are looked up by a join."""
    common_lexicon = texts.sparkSession.sparkContext.broadcast(
        _collect_common_words(lexicon, common_words)
    )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mixer = Mixer(counters.value, parameters)
        for chunk in (
            batch[rows]
            for batch in batches
            for rows in text_slices(batch["text"], _SLICE_BYTES)
        ):
            sums = _sum_tokens(_tokenize(chunk["text"]), mixer, *common_lexicon.value)
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "is_training": chunk["is_training"], **sums}
            )

    sums_schema = "n_tokens long, n_bytes long, n_known long, log_counts double, bits double, rare array<long>"
    partial_sums = texts.mapInArrow(
        score_batches, f"doc_id long, is_training boolean, {sums_schema}"
    )
    partial_sums = checkpoint(
        partial_sums.withColumn("row", monotonically_increasing_id())
    )
    metrics = {
        "n_known": (col("count") > 0).cast("long"),
        "log_counts": log10(col("count") + _BASE_PRIOR),
        "bits": col("bits"),
    }
    rare_word_sums = (
        lookup(
            partial_sums.select("row", explode("rare").alias("word")),
            lexicon,
            "word",
            "inner",
        )
        .groupBy("row")
        .agg(
            struct(*(F.sum(expr).alias(name) for name, expr in metrics.items())).alias(
                "rest"
            )
        )
    )
    totals = {name: col(name) + coalesce(col("rest")[name], lit(0)) for name in metrics}
    return (
        partial_sums.drop("rare")
        .join(rare_word_sums, "row", "left")
        .withColumns(totals)
    )


def _collect_common_words(lexicon: DataFrame, limit: int) -> tuple[np.ndarray, ...]:
    """Collect the hashes, counts and tail bits of the most frequent words.

    The count threshold is the lowest power of two that leaves at most ``limit`` words.
    """
    magnitude = ceil(log2(col("count") + 1))
    histogram = dict(lexicon.groupBy(magnitude).count().collect())
    cutoff = next(
        n
        for n in range(65)
        if sum(size for level, size in histogram.items() if level >= n) <= limit
    )
    return tuple(
        column.to_numpy()
        for column in lexicon.filter(magnitude >= cutoff)
        .toArrow()
        .sort_by("word")
        .columns
    )


def _sum_tokens(
    tokens: TokenizedTexts,
    mixer: Mixer,
    words: np.ndarray,
    counts: np.ndarray,
    bits: np.ndarray,
) -> dict:
    hashes = hash_strings(tokens.vocabulary).view(np.int64)
    _, common_codes, lexicon_indices = np.intersect1d(
        hashes, words, assume_unique=True, return_indices=True
    )

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        per_word = np.zeros(len(hashes), values.dtype)
        per_word[common_codes] = values
        return segment_sums(per_word[tokens.codes], tokens.bounds)

    heads = pa.array(_encode_heads(tokens)).dictionary_encode()
    events, head_ids, event_ids = _head_events(heads.dictionary.to_numpy())
    head_bits = np.bincount(head_ids, mixer.bits(events)[event_ids])[
        heads.indices.to_numpy()
    ]
    is_rare = np.isin(tokens.codes, common_codes, invert=True, kind="table")
    return {
        "n_tokens": tokens.counts,
        "n_bytes": segment_sums(
            np.diff(raw_bytes(tokens.vocabulary)[1])[tokens.codes] + 1, tokens.bounds
        ),
        "n_known": sum_per_text(counts[lexicon_indices] > 0),
        "log_counts": sum_per_text(np.log10(counts[lexicon_indices] + _BASE_PRIOR)),
        "bits": sum_per_text(bits[lexicon_indices])
        + segment_sums(head_bits, tokens.bounds),
        "rare": to_list_array(
            hashes[tokens.codes[is_rare]], lengths_to_offsets(is_rare)[tokens.bounds]
        ),
    }


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    words = split_words(pc.ascii_lower(texts))
    vocab = pa.concat_arrays(
        [words.vocabulary.cast(pa.string()), pa.array([_END_TOKEN])]
    )
    codes = np.insert(words.codes, words.bounds[1:], len(words.vocabulary))
    return TokenizedTexts(vocab, codes, lengths_to_offsets(words.counts + 1))


def _padded_word_bytes(vocab: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return word bytes and offsets, with one trailing space and enough leading spaces to fill the history window."""
    return raw_bytes(
        pc.binary_join_element_wise(" " * HEAD_BYTES, vocab.cast(pa.string()), " ", "")
    )


def _pack_bytes(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    return sum(
        data.take(starts + n, mode="clip").astype(np.int64) << 8 * (length - 1 - n)
        for n in range(length)
    )


def _encode_heads(tokens: TokenizedTexts) -> np.ndarray:
    """Encode each token as a seven-byte integer: the previous token's last bytes followed by its own head.

    Every text ends with the end token, so it also serves as the context for each text's first token.
    """
    data, offsets = _padded_word_bytes(tokens.vocabulary)
    suffixes = _pack_bytes(data, offsets[1:] - HISTORY_BYTES, HISTORY_BYTES)
    prefixes = _pack_bytes(data, offsets[:-1] + HEAD_BYTES, HEAD_BYTES)
    return suffixes[np.roll(tokens.codes, 1)] << 8 * HEAD_BYTES | prefixes[tokens.codes]


def _head_events(heads: np.ndarray) -> tuple[Events, np.ndarray, np.ndarray]:
    """Return the distinct events in ``heads``, plus the head index and event index of each head byte."""
    depths = np.arange(HEAD_BYTES)
    windows = heads[:, None] >> 8 * (HEAD_BYTES - 1 - depths) & (
        _HISTORY_MASK << 8 | 255
    )
    in_word = (depths == 0) | (windows >> 8 & 255 != ord(" "))
    encoded = pa.array((windows * HEAD_BYTES + depths)[in_word]).dictionary_encode()
    windows, depths = np.divmod(encoded.dictionary.to_numpy(), HEAD_BYTES)
    events = Events(
        windows >> 8,
        depths,
        windows & 255,
        np.broadcast_to(np.float32(0), (len(windows), 9)),
    )
    return events, np.nonzero(in_word)[0], encoded.indices.to_numpy()


def _count_words_and_heads(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count words and heads in training rows. Words seen only in held-out rows get count 0 so they are still scored."""
    for chunk in (
        batch[rows]
        for batch in batches
        for rows in text_slices(batch["text"], _SLICE_BYTES)
    ):
        tokens = _tokenize(chunk["text"])
        train_mask = np.repeat(
            chunk["is_training"].to_numpy(zero_copy_only=False), tokens.counts
        )
        counts = np.bincount(tokens.codes[train_mask], minlength=len(tokens.vocabulary))
        yield pa.record_batch(
            {
                "word": tokens.vocabulary,
                "head": pa.nulls(len(counts), pa.int64()),
                "count": counts,
            }
        )
        heads, counts = np.unique(_encode_heads(tokens)[train_mask], return_counts=True)
        yield pa.record_batch(
            {"word": pa.nulls(len(counts), pa.string()), "head": heads, "count": counts}
        )


def _emit_head_events(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        (history, depth, byte, _), head_ids, event_ids = _head_events(
            batch["head"].to_numpy()
        )
        counts = np.bincount(event_ids, batch["count"].to_numpy()[head_ids]).astype(
            np.int64
        )
        context = history * HEAD_BYTES + depth
        yield pa.record_batch(
            {
                "context": context,
                "history": history,
                "depth": depth,
                "byte": byte,
                "count": counts,
            }
        )


def _emit_tail_events(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the events for word tails, each with the range of consecutive word ids that share it."""
    for chunk in (
        batch[rows]
        for batch in batches
        for rows in text_slices(batch["word"], _SLICE_BYTES // 16)
    ):
        data, offsets = _padded_word_bytes(chunk["word"])
        row_indices = offsets_to_segment_ids(offsets)
        depths = np.arange(len(data)) - offsets[row_indices] - HEAD_BYTES
        # A cumulative sum of (depth, byte) hashes gives the hash of every word prefix in one pass.
        byte_hashes = mix_hashes(mix_hashes((depths << 8 | data).view(np.uint64))).view(
            np.int64
        )
        prefix_sums = lengths_to_offsets(byte_hashes)
        contexts = prefix_sums[:-1] - prefix_sums[offsets[row_indices]]
        positions = np.flatnonzero(depths >= HEAD_BYTES)
        positions = positions[
            np.argsort((contexts + byte_hashes)[positions], kind="stable")
        ]
        word_ids = chunk["number"].to_numpy()[row_indices[positions]]
        same_run = (np.diff((contexts + byte_hashes)[positions], prepend=0) == 0) & (
            np.diff(word_ids, prepend=-2) == 1
        )
        run_offsets = np.append(np.flatnonzero(~same_run), len(positions))
        event_positions = positions[run_offsets[:-1]]
        columns = {
            "context": contexts[event_positions],
            "history": _pack_bytes(
                data, event_positions - HISTORY_BYTES, HISTORY_BYTES
            ),
            "depth": np.minimum(depths[event_positions], MAX_DEPTH),
            "byte": data[event_positions].astype(np.int64),
            "count": segment_sums(
                chunk["count"].to_numpy()[row_indices[positions]], run_offsets
            ),
            "first_word": word_ids[run_offsets[:-1]],
            "words": np.diff(run_offsets),
        }
        yield pa.record_batch(columns)
