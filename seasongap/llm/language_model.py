"""Score texts with prediction by partial matching (PPM) and a word unigram baseline.

The model is a trie of byte contexts with next-byte counts. A byte is encoded in the longest context
in which it was observed. Each longer context incurs an escape, estimated with method C, and
excludes its own symbols from all shorter contexts (Cleary and Witten 1984; Moffat 1990).

The trie and vocabulary grow with the corpus, so they are kept as DataFrames and never loaded into a
single task. Texts are hash-partitioned into blocks. Each block collects its distinct byte n-grams
and words, a join looks up their log scores, and the block then sums those scores for each text.
Texts are ASCII-lowercased first.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seasongap.folders import materialize, materialize_with_metrics
from seasongap.llm.arrays import factorize, find_sorted, segment_sum
from seasongap.llm.columns import string_or_empty
from seasongap.llm.texts import WHITESPACE, Texts, iter_text_slices, split_words

ORDER = 4
BLOCK_BYTES = 32 << 20

# Start and end markers for each text. These bytes never occur in valid UTF-8.
BEFORE_TEXT, END_OF_TEXT = 0xFE, 0xFF

# Byte n-grams and words share one key space. An n-gram (a context plus the next byte) is keyed by
# its bytes packed into an integer. A word is keyed by its 63-bit hash with the sign bit set.
_END_OF_WORDS = -1
_SIGN_BIT = np.uint64(1 << 63)

# Each input byte expands to several 64-bit values, so text slices are smaller here than elsewhere.
_SLICE_BYTES = 512 << 10


class Corpus(NamedTuple):
    """Texts partitioned into blocks, and each block's distinct keys with a training ``count``."""

    rows: DataFrame
    keys: DataFrame
    blocks: int
    order: int


class LanguageModel(NamedTuple):
    """Trained PPM and unigram counts.

    ``trie`` has one row per context ``node``, and ``words`` has the ``count`` per word ``key``.
    """

    trie: DataFrame
    words: DataFrame
    order: int
    tokens: int
    distinct_tokens: int


def build_corpus(
    docs: DataFrame,
    held_out: Column | None = None,
    order: int = ORDER,
    block_bytes: int = BLOCK_BYTES,
) -> Corpus:
    """Partition ``doc_id`` and ``text`` into blocks of about ``block_bytes`` and count their keys.

    Rows where ``held_out`` is true are scored but excluded from training. Contexts have up to
    ``order`` bytes. Other columns are ignored.
    """
    if not 0 <= order <= 6:
        raise ValueError("the order must be from 0 to 6")
    total_bytes = (
        docs.agg(F.sum(F.octet_length(string_or_empty("text")) + 1)).first()[0] or 0
    )
    num_blocks = max(
        math.ceil(total_bytes / block_bytes),
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    block_docs = docs.select(
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(num_blocks))
        .cast("int")
        .alias("block"),
        "doc_id",
        F.coalesce(F.lit(held_out), F.lit(False)).alias("held_out"),
        string_or_empty("text").alias("text"),
    )

    def count_block_keys(
        block: tuple[pa.Scalar], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        keys, counts = _count_keys(batches, order)
        yield pa.record_batch(
            {"block": pa.repeat(*block, len(keys)), "key": keys, "count": counts}
        )

    by_block = block_docs.repartitionById(num_blocks, "block").groupBy("block")
    keys = by_block.applyInArrow(
        count_block_keys, "block INT, key BIGINT, count BIGINT"
    )
    return Corpus(block_docs, materialize(keys), num_blocks, order)


def train_language_model(corpus: Corpus) -> LanguageModel:
    """Aggregate counts over all texts that are not held out. Duplicate rows each contribute."""
    is_word = F.col("key") < 0
    counts, totals = materialize_with_metrics(
        corpus.keys.filter("count > 0")
        .groupBy("key")
        .agg(F.sum("count").alias("count")),
        tokens=F.zeroifnull(F.sum(F.when(is_word, F.col("count")))),
        distinct_tokens=F.count_if(is_word),
    )
    context = F.shiftright("key", 8)
    nodes = F.explode(
        F.array(*(_trie_node(context, depth) for depth in range(corpus.order + 1)))
    )
    trie = (
        counts.filter(~is_word)
        .select(nodes.alias("node"), _last_symbol(F.col("key")), "count")
        .groupBy("node", "symbol")
        .agg(F.sum("count").alias("count"))
        .groupBy("node")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("symbol", "count"))).alias(
                "counts"
            )
        )
    )
    return LanguageModel(
        materialize(trie), counts.filter(is_word), corpus.order, **totals
    )


def score_texts(corpus: Corpus, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``held_out`` and log10 probabilities under ``model`` for each text.

    ``score`` is the PPM log probability of the text's bytes and end marker, and ``bits_per_byte``
    is their mean code length. ``word_score`` is the add-one smoothed unigram log probability of its
    ``n_tokens`` tokens (words plus end marker), of which ``n_known`` were seen in training. Words
    are split on ASCII whitespace.

    A null or empty text consists of only the end marker. Null IDs and duplicate rows are scored
    normally, and empty input produces empty output. A model trained on no texts assigns uniform
    probability to all bytes.
    """
    if corpus.order != model.order:
        raise ValueError("the corpus was prepared for another order than the model has")
    ngram_scores = _score_ngrams(corpus.keys.filter("key >= 0"), model)
    word_scores = model.words.select("key", F.log10(F.col("count") + 1).alias("price"))
    key_scores = corpus.keys.drop("count").join(
        materialize(ngram_scores).unionByName(word_scores), "key"
    )
    id_type = corpus.rows.schema["doc_id"].dataType.simpleString()
    doc_scores = (
        corpus.rows.unionByName(key_scores, allowMissingColumns=True)
        .repartitionById(corpus.blocks, "block")
        .drop("block")
        .sortWithinPartitions(F.asc_nulls_last("key"))
        .mapInArrow(
            partial(_score_block, order=model.order),
            f"""doc_id {id_type}, held_out BOOLEAN, n_symbols BIGINT, n_tokens BIGINT,
                n_known BIGINT, word_total DOUBLE, score DOUBLE""",
        )
    )
    log_normalizer = math.log10(model.tokens + model.distinct_tokens + 1)
    return doc_scores.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        (F.col("word_total") - F.col("n_tokens") * log_normalizer).alias("word_score"),
        "score",
        (-F.col("score") * math.log2(10) / F.col("n_symbols")).alias("bits_per_byte"),
    )


def _trie_node(context: Column, depth: int) -> Column:
    """Return the trie node ID: the context's last ``depth`` bytes, prefixed with a 1 bit."""
    leading_bit = F.lit(1 << 8 * depth).cast("bigint")
    return context % leading_bit + leading_bit


def _last_symbol(ngram: Column) -> Column:
    return (ngram % 256).cast("smallint").alias("symbol")


def _score_ngrams(ngrams: DataFrame, model: LanguageModel) -> DataFrame:
    """Return the log10 probability of each n-gram's last byte in the ``price`` column.

    Each working row holds a context and up to 256 symbols to score. It backs off from the full
    context to the trie root, scoring the pending symbols observed at each node.
    """
    pending = F.col("waiting")
    excluded = F.col("excluded")
    escapes = F.col("escapes")
    counts = F.col("counts")
    new_symbols = F.col("fresh")
    total = F.col("total")

    def symbol_probability(symbol: Column) -> Column:
        return counts[symbol] / total

    def append_scores(
        symbols: Column, probability: Callable[[Column], Column]
    ) -> Column:
        def score_symbol(symbol: Column) -> Column:
            log_prob = escapes + F.log10(probability(symbol))
            return F.struct(
                (F.col("context") * 256 + symbol).alias("key"), log_prob.alias("price")
            )

        return F.concat("coded", F.transform(symbols, score_symbol))

    contexts = ngrams.groupBy(F.shiftright("key", 8).alias("context")).agg(
        F.collect_set(_last_symbol(F.col("key"))).alias("waiting"),
        F.array().cast("array<smallint>").alias("excluded"),
        F.lit(0.0).alias("escapes"),
        F.array().cast("array<struct<key: bigint, price: double>>").alias("coded"),
    )
    for depth in range(model.order, -1, -1):
        level = model.trie.filter(
            F.col("node").between(1 << 8 * depth, (2 << 8 * depth) - 1)
        )
        # Broadcast the root and its children (at most 256), since all contexts share them.
        level = F.broadcast(level) if depth <= 1 else level
        seen_symbols = F.when(F.size(pending) > 0, F.map_keys(counts))
        escape_log_prob = F.zeroifnull(
            F.log10(F.try_divide(F.size(new_symbols), total))
        )
        contexts = (
            contexts.withColumn("node", _trie_node(F.col("context"), depth))
            .join(level, "node", "left")
            .withColumn(
                "fresh", F.coalesce(F.array_except(seen_symbols, excluded), F.array())
            )
            .withColumn(
                "total",
                F.aggregate(
                    new_symbols, F.lit(0.0), lambda acc, s: acc + counts[s] + 1
                ),
            )
            .withColumn(
                "coded",
                append_scores(
                    F.array_intersect(pending, new_symbols), symbol_probability
                ),
            )
            .select(
                "context",
                "coded",
                F.array_except(pending, new_symbols).alias("waiting"),
                F.concat(excluded, new_symbols).alias("excluded"),
                (escapes + escape_log_prob).alias("escapes"),
            )
        )
    return contexts.select(
        F.inline(append_scores(pending, lambda _: 1 / (256 - F.size(excluded))))
    )


def _ngram_keys(texts: Texts, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram key for every byte and end marker, along with per-text offsets."""
    separator = bytes([END_OF_TEXT, *[BEFORE_TEXT] * order])
    text_bytes = (
        texts.data[start:end] for start, end in pairwise(texts.bounds.tolist())
    )
    padded = separator[1:] + separator.join(text_bytes) + separator + bytes(8)
    size = len(texts.data) + texts.size * len(separator)
    # Use a zero-copy strided view to read the eight bytes at each offset as one integer.
    ngrams = np.ndarray(size, ">u8", padded, strides=1) >> np.uint64(8 * (7 - order))
    is_valid = np.ones(size, bool)
    ends = texts.bounds[1:] + np.arange(texts.size) * len(separator)
    is_valid[ends[:, None] + np.arange(1, len(separator))] = False
    return ngrams[is_valid].view(np.int64), texts.bounds + np.arange(texts.size + 1)


def _word_keys(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(texts, WHITESPACE)
    keys = (words.vocabulary.hashes() | _SIGN_BIT).view(np.int64)[words.ids]
    terminated_keys = np.insert(keys, words.bounds[1:], _END_OF_WORDS)
    return terminated_keys, words.bounds + np.arange(texts.size + 1)


def _count_keys(
    batches: Iterator[pa.RecordBatch], order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys of all texts and their counts in the training texts."""
    keys = np.empty(0, np.int64)
    counts = np.empty(0, np.int64)
    for batch in batches:
        is_training = ~batch["held_out"].to_numpy(zero_copy_only=False)
        for rows, texts in iter_text_slices(batch["text"], _SLICE_BYTES):
            lowercased = texts.lower()
            for text_keys, bounds in (
                _ngram_keys(lowercased, order),
                _word_keys(lowercased),
            ):
                slice_keys, slice_counts = _sum_counts_by_key(
                    text_keys, np.repeat(is_training[rows], np.diff(bounds))
                )
                positions = find_sorted(keys, slice_keys)
                is_new = positions < 0
                counts[positions[~is_new]] += slice_counts[~is_new]
                insert_idx = np.searchsorted(keys, slice_keys[is_new])
                keys = np.insert(keys, insert_idx, slice_keys[is_new])
                counts = np.insert(counts, insert_idx, slice_counts[is_new])
    return keys, counts


def _sum_counts_by_key(
    keys: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    ids, unique_keys = factorize(keys)
    sort_idx = np.argsort(unique_keys)
    return unique_keys[sort_idx], np.bincount(ids, counts).astype(np.int64)[sort_idx]


def _score_block(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    """Score the texts of one block as a stream.

    The partition must contain the block's score lookup rows in key order, followed by its texts.
    """
    key_chunks = []
    score_chunks = []
    score_lookup = None
    for batch in batches:
        num_lookup_rows = len(batch) - batch["key"].null_count
        key_chunks.append(np.array(batch["key"][:num_lookup_rows]))
        score_chunks.append(np.array(batch["price"][:num_lookup_rows]))
        docs = batch[num_lookup_rows:]
        for rows, texts in iter_text_slices(docs["text"], _SLICE_BYTES):
            # The trailing 0 is the score for out-of-vocabulary words.
            score_lookup = score_lookup or (
                np.concatenate(key_chunks),
                np.concatenate([*score_chunks, [0]]),
            )
            passthrough = {name: docs[name][rows] for name in ("doc_id", "held_out")}
            yield pa.record_batch(
                passthrough | _sum_text_scores(texts.lower(), *score_lookup, order)
            )


def _sum_text_scores(
    texts: Texts, keys: np.ndarray, scores: np.ndarray, order: int
) -> dict:
    def look_up_scores(text_keys: np.ndarray) -> np.ndarray:
        ids, unique_keys = factorize(text_keys)
        # Look up keys in sorted order for CPU cache locality.
        sort_idx = np.argsort(unique_keys)
        key_scores = np.empty(len(unique_keys))
        key_scores[sort_idx] = scores[find_sorted(keys, unique_keys[sort_idx])]
        return key_scores[ids]

    (ngrams, ngram_bounds), (words, word_bounds) = _ngram_keys(
        texts, order
    ), _word_keys(texts)
    word_scores = look_up_scores(words)
    return {
        "n_symbols": np.diff(ngram_bounds),
        "n_tokens": np.diff(word_bounds),
        "n_known": segment_sum(word_scores > 0, word_bounds),
        "word_total": segment_sum(word_scores, word_bounds),
        "score": segment_sum(look_up_scores(ngrams), ngram_bounds),
    }
