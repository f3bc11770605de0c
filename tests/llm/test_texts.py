import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from seasongap.llm.columns import running, running_total, substrings
from seasongap.llm.texts import (
    NOT_ALPHANUMERIC,
    WHITESPACE,
    Texts,
    iter_text_slices,
    split_words,
    configure_arrow_batch_size,
)
from tests.llm.corpus import alphanumeric_words, spaced_words

text_lists = st.lists(st.none() | st.text("aB é\n\t.1😀_", max_size=12), max_size=8)


def listed(words) -> list[list[str]]:
    flat_words = [
        word.decode()
        for word in words.vocabulary.to_arrow().take(words.ids).to_pylist()
    ]
    return [flat_words[start:end] for start, end in zip(words.bounds, words.bounds[1:])]


@settings(deadline=None)
@given(text_lists)
def test_split_words_matches_regex_reference(strings):
    texts = Texts.of(pa.array(strings, pa.string()))

    assert listed(split_words(texts, WHITESPACE)) == list(map(spaced_words, strings))
    alphanumeric = split_words(texts.lower(), NOT_ALPHANUMERIC)
    assert listed(alphanumeric) == list(map(alphanumeric_words, strings))


@settings(deadline=None)
@given(text_lists, st.integers(1, 30))
def test_slices_respect_max_bytes_and_preserve_all_texts(strings, max_bytes):
    slices = [
        texts
        for _, texts in iter_text_slices(pa.array(strings, pa.string()), max_bytes)
    ]

    assert all(len(texts.data) <= max_bytes or texts.size == 1 for texts in slices)
    reassembled = [
        text.decode() for texts in slices for text in texts.to_arrow().to_pylist()
    ]
    assert reassembled == [string or "" for string in strings]


def test_running_aggregates_over_arrays(spark):
    df = spark.createDataFrame([([],), ([4],), ([3, 1, 4, 1, 5],)], "n ARRAY<INT>")

    result = df.select(
        running_total(F.col("n")), running(F.col("n"), F.greatest)
    ).collect()

    assert list(map(tuple, result)) == [
        ([], []),
        ([4], [4]),
        ([3, 4, 8, 9, 14], [3, 3, 4, 4, 5]),
    ]


def test_substrings_use_code_point_offsets_across_page_boundaries(spark):
    text = "".join(f"😀{n}\n" for n in range(900))[:4096]
    spans = [(0, 0), (0, 3), (1020, 1030), (1024, 2048), (5, 4096), (4096, 4096)]
    df = spark.createDataFrame(
        [(text, spans)], "t STRING, s ARRAY<STRUCT<start: INT, end: INT>>"
    )

    (result,) = df.select(substrings(F.col("t"), F.col("s"))).first()

    assert result == [text[start:end] for start, end in spans]


def test_arrow_batch_size_is_lowered_only_when_unset(spark, configure):
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    configure({config_key: "100m"})

    configure_arrow_batch_size(spark)
    assert spark.conf.get(config_key) == "100m"

    spark.conf.unset(config_key)
    configure_arrow_batch_size(spark)
    assert spark.conf.get(config_key) == "8m"
