"""Detect license names and notices using a positional index of their rarest words.

The first pass computes the document frequency of each template word. Only the words with the
highest inverse document frequency (IDF) in each template are indexed, along with their positions.
The second pass looks up those words in every document. When two postings of a template agree on a
start position, that candidate is verified against all of the template's words and key phrases.

Each template indexes two more words than a match is allowed to miss, so the index has no false
negatives: document frequencies affect how many candidates are verified, but never the results.
"""

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seasongap.llm.arrays import (
    group_into_lists,
    parent_indices,
    parent_indices_at,
    ranges,
    run_starts,
    make_struct_array,
)
from seasongap.llm.license_templates import TEMPLATES, Template
from seasongap.llm.texts import (
    NOT_ALPHANUMERIC,
    Texts,
    Words,
    apply_text_udf,
    iter_text_slices,
    split_words,
)

_MATCH_RESULT_SCHEMA = """
    n_words BIGINT,
    matches ARRAY<STRUCT<start: BIGINT, template: BIGINT, label: STRING, score: DOUBLE>>
"""


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and ``matches`` (in text order) for each row of ``docs``.

    Each match has a zero-based ``start`` word offset, the ``template`` index and its ``label``, and
    a ``score`` giving the fraction of template words matched. Words are runs of letters, digits
    and non-ASCII characters, with ASCII letters lowercased.

    Null and empty texts have no words or matches. Null IDs and duplicate rows are processed
    normally, empty input produces empty output, and other columns are ignored.
    """
    vocabulary = _tokenize(
        [template.text for template in templates]
    ).vocabulary.to_arrow()
    idf = _inverse_document_frequencies(docs, vocabulary)
    index = [_Entry.of(template, vocabulary, idf) for template in templates]
    scan_col = apply_text_udf(
        lambda texts: _scan(texts, vocabulary, index), _MATCH_RESULT_SCHEMA
    )
    scan_df = docs.select("doc_id", scan_col.alias("found"))
    return scan_df.select(
        "doc_id", "found.n_words", F.sort_array("found.matches").alias("matches")
    )


class _Entry(NamedTuple):
    """Index entry for a template. ``postings`` and ``key_phrases`` hold positions in ``words``."""

    label: str
    words: np.ndarray
    postings: np.ndarray
    key_phrases: list[np.ndarray]
    needed: int
    slack: int

    @classmethod
    def of(cls, template: Template, vocabulary: pa.Array, idf: np.ndarray) -> "_Entry":
        word_ids = _lookup_word_ids(_tokenize([template.text]), vocabulary)
        min_matches = math.ceil(round(template.coverage * len(word_ids), 9))
        if not 2 <= min_matches <= len(word_ids):
            raise ValueError(
                f"a template of {template.label} must require two of its words or more"
            )
        key_phrases = []
        for phrase in template.key_phrases:
            phrase_ids = _lookup_word_ids(_tokenize([phrase]), vocabulary)
            starts = np.flatnonzero(
                (sliding_window_view(word_ids, len(phrase_ids)) == phrase_ids).all(
                    axis=1
                )
            )
            if not len(starts):
                raise ValueError(
                    f"a template of {template.label} lacks its key phrase {phrase!r}"
                )
            key_phrases.append(starts[0] + np.arange(len(phrase_ids)))
        postings = np.argsort(-idf[word_ids], kind="stable")[
            : len(word_ids) - min_matches + 2
        ]
        return cls(
            template.label, word_ids, postings, key_phrases, min_matches, template.slack
        )

    def candidates(self, positions_by_word: list[np.ndarray]) -> np.ndarray:
        """Return the start positions within ``slack`` of the starts implied by two postings."""
        starts = np.sort(
            np.concatenate(
                [positions_by_word[self.words[i]] - i for i in self.postings]
            )
        )
        overlap_lengths = np.maximum(2 * self.slack + 1 - np.diff(starts), 0)
        return np.unique(ranges(starts[1:] - self.slack, overlap_lengths))

    def verify(
        self, word_ids: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return matching starts and their scores, keeping the best aligned of adjacent starts."""

        def matches_at(positions: Sequence[int], shift: int) -> np.ndarray:
            return np.all(
                [word_ids[starts + i + shift] == self.words[i] for i in positions],
                axis=0,
            )

        def matches_within_slack(positions: Sequence[int]) -> np.ndarray:
            shifts = range(-self.slack, self.slack + 1)
            return np.any([matches_at(positions, shift) for shift in shifts], axis=0)

        for phrase in self.key_phrases:
            starts = starts[matches_within_slack(phrase)]
        n_matched = sum(matches_within_slack([i]) for i in range(len(self.words)))
        starts, n_matched = (
            starts[n_matched >= self.needed],
            n_matched[n_matched >= self.needed],
        )
        if self.slack:
            n_exact = sum(matches_at([i], 0) for i in range(len(self.words)))
            run_ids = starts - np.arange(len(starts))
            order = np.lexsort((-n_exact, -n_matched, run_ids))
            best = order[run_starts(run_ids[order])]
            starts, n_matched = starts[best], n_matched[best]
        return starts, n_matched / len(self.words)


def _tokenize(strings: list[str]) -> Words:
    return split_words(
        Texts.of(pa.array(strings, pa.string())).lower(), NOT_ALPHANUMERIC
    )


def _lookup_word_ids(words: Words, vocabulary: pa.Array) -> np.ndarray:
    """Return each word's index in the template vocabulary, or -1 if it is out of vocabulary."""
    return (
        pc.index_in(words.vocabulary.to_arrow(), vocabulary)
        .fill_null(-1)
        .to_numpy()[words.ids]
    )


def _inverse_document_frequencies(docs: DataFrame, vocabulary: pa.Array) -> np.ndarray:
    """Compute IDF over all documents, collecting one row per vocabulary word to the driver."""
    vocab_size = len(vocabulary)

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(vocab_size, np.int64)
        n_docs = 0
        for _, texts in (
            part for batch in batches for part in iter_text_slices(batch["text"])
        ):
            words = split_words(texts.lower(), NOT_ALPHANUMERIC)
            ids = _lookup_word_ids(words, vocabulary)
            positions = np.flatnonzero(ids >= 0)
            pairs = np.unique(
                parent_indices_at(words.bounds, positions) * vocab_size + ids[positions]
            )
            doc_freqs += np.bincount(pairs % vocab_size, minlength=vocab_size)
            n_docs += texts.size
        yield pa.record_batch(
            {
                "word": np.arange(vocab_size),
                "docs": doc_freqs,
                "total": np.full(vocab_size, n_docs),
            }
        )

    text_df = docs.select(F.col("text").cast("string"))
    counts = text_df.mapInArrow(
        count_doc_freqs, "word BIGINT, docs BIGINT, total BIGINT"
    ).groupBy("word")
    idf_by_word = dict(
        counts.agg(F.log((F.sum("total") + 1) / (F.sum("docs") + 1))).collect()
    )
    return np.array([idf_by_word.get(word_id, 0.0) for word_id in range(vocab_size)])


def _scan(texts: Texts, vocabulary: pa.Array, index: list[_Entry]) -> pa.Array:
    words = split_words(texts.lower(), NOT_ALPHANUMERIC)
    # Pad each text on both sides so that a match cannot cross a document boundary.
    padding = max(len(entry.words) + 2 * entry.slack for entry in index)
    padded_bounds = words.bounds + 2 * padding * np.arange(texts.size + 1)
    word_ids = np.full(padded_bounds[-1], -1, np.int32)
    positions = np.arange(len(words.ids)) + padding * (
        2 * parent_indices(words.bounds) + 1
    )
    word_ids[positions] = _lookup_word_ids(words, vocabulary)

    is_indexed = np.zeros(len(vocabulary) + 1, bool)
    is_indexed[np.concatenate([entry.words[entry.postings] for entry in index])] = True
    hits = np.flatnonzero(is_indexed[word_ids])
    hits = hits[np.argsort(word_ids[hits], kind="stable")]
    positions_by_word = np.split(
        hits, np.searchsorted(word_ids[hits], np.arange(1, len(vocabulary)))
    )

    results = [(np.empty(0, np.int64), np.empty(0))] * len(index)
    for template_id, entry in enumerate(index):
        if len(candidates := entry.candidates(positions_by_word)):
            results[template_id] = entry.verify(word_ids, candidates)
    template_ids = np.repeat(
        np.arange(len(index)), [len(starts) for starts, _ in results]
    )
    starts, scores = map(np.concatenate, zip(*results))
    text_indices = parent_indices_at(padded_bounds, starts)
    matches = make_struct_array(
        start=np.maximum(starts - padded_bounds[text_indices] - padding, 0),
        template=template_ids,
        label=pa.array([entry.label for entry in index]).take(template_ids),
        score=scores,
    )
    return make_struct_array(
        n_words=np.diff(words.bounds),
        matches=group_into_lists(matches, text_indices, texts.size),
    )
