"""Flat array representations of texts and words, for vectorized batch processing in a task."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from seasongap.llm.arrays import lengths_to_offsets, splitmix64, ranges, segment_sum

# Tasks process rows in slices of this many bytes of text to bound memory usage.
SLICE_BYTES = 1 << 20

# By default Spark sends Python batches of up to 64 MB, and both the JVM and Python hold copies.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_SIZE = "8m"

# Word separator bytes. All are ASCII, so splitting never breaks a multi-byte character.
WHITESPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())


class Texts(NamedTuple):
    """A batch of strings stored as a contiguous UTF-8 buffer with offsets."""

    data: bytes
    bounds: np.ndarray

    @classmethod
    def of(cls, strings: pa.Array | pa.ChunkedArray) -> "Texts":
        """Build a batch from an Arrow array, treating nulls as empty strings."""
        filled = strings.cast(pa.large_binary()).fill_null(b"")
        if isinstance(filled, pa.ChunkedArray):
            filled = filled.combine_chunks()
        if not len(filled):
            return cls(b"", np.zeros(1, np.int64))
        _, offsets_buffer, data = filled.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(filled) + 1, filled.offset * 8
        )
        return cls(data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0])

    @property
    def size(self) -> int:
        return len(self.bounds) - 1

    @property
    def codes(self) -> np.ndarray:
        return np.frombuffer(self.data, np.uint8)

    def lower(self) -> "Texts":
        """Lowercase ASCII letters, leaving all other characters unchanged."""
        return self._replace(data=self.data.lower())

    def among(self, byte_values: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that are in ``byte_values``."""
        return np.frombuffer(
            self.data.translate(bytes(b in byte_values for b in range(256))), bool
        )

    def to_arrow(self) -> pa.LargeBinaryArray:
        buffers = [None, pa.py_buffer(self.bounds), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), self.size, buffers)

    def factorize(self) -> tuple[np.ndarray, "Texts"]:
        """Dictionary-encode the texts, returning the indices and the distinct values."""
        encoded = self.to_arrow().dictionary_encode()
        return encoded.indices.to_numpy().astype(np.int64), self.of(encoded.dictionary)

    def byte_hashes(self) -> np.ndarray:
        """Hash each byte with its offset in its text. Sum the results to hash a text or prefix."""
        return splitmix64(ranges(0, np.diff(self.bounds)) << 8 | self.codes)

    def hashes(self) -> np.ndarray:
        return segment_sum(self.byte_hashes(), self.bounds)


class Words(NamedTuple):
    """Tokenized texts, stored as word ``ids`` into ``vocabulary`` with starting byte offsets."""

    ids: np.ndarray
    bounds: np.ndarray
    vocabulary: Texts
    starts: np.ndarray


def split_words(texts: Texts, separators: bytes) -> Words:
    is_word_byte = ~texts.among(separators)
    continues_word = np.zeros(len(is_word_byte) + 1, bool)
    np.logical_and(is_word_byte[1:], is_word_byte[:-1], out=continues_word[1:-1])
    continues_word[texts.bounds] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
    words = Texts(
        texts.data.translate(None, separators), lengths_to_offsets(ends - starts)
    )
    ids, vocabulary = words.factorize()
    return Words(ids, np.searchsorted(starts, texts.bounds), vocabulary, starts)


def iter_text_slices(
    strings: pa.Array, max_bytes: int = SLICE_BYTES
) -> Iterator[tuple[slice, Texts]]:
    """Yield row slices with at most ``max_bytes`` of text. An oversized text gets its own slice."""
    offsets = lengths_to_offsets(pc.binary_length(strings).fill_null(0).to_numpy() + 1)
    start = 0
    while start < len(strings):
        end = max(
            start + 1, np.searchsorted(offsets, offsets[start] + max_bytes, "right") - 1
        )
        yield slice(start, end), Texts.of(strings[start:end])
        start = end
    # Workers are reused across tasks and would otherwise retain each pool's peak allocation.
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the session's Arrow batch size unless already configured. Does not affect results."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_SIZE)


def apply_text_udf(
    func: Callable[[Texts], pa.Array], result_type: str, max_bytes: int = SLICE_BYTES
) -> Column:
    """Apply ``func`` to the ``text`` column as an Arrow UDF.

    Only the text is serialized to Python. The UDF is marked nondeterministic solely to stop the
    optimizer from evaluating it again for a filter on its result.
    """

    def compute_slices(strings: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts) for _, texts in iter_text_slices(strings, max_bytes)]
        )

    configure_arrow_batch_size(SparkSession.active())
    text_udf = F.arrow_udf(compute_slices, result_type).asNondeterministic()
    return text_udf(F.col("text").cast("string"))
