"""Word tokenisation on ASCII whitespace."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from catalogspark.functions.basic import ColumnOrName, to_column
from catalogspark.llm.arrays import blocks, chunk_batches, start_offsets

WHITESPACE = " \t\n\v\f\r"

PHRASE_BATCH_SIZE = 1 << 16


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened words of all texts and the word count of each text."""
    trimmed = pc.ascii_trim_whitespace(texts)
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    return word_lists.flatten(), word_lists.value_lengths().fill_null(
        0
    ).to_numpy().astype(np.int64)


def iter_phrases(
    words: pa.Array, starts: np.ndarray, lengths: np.ndarray | int
) -> Iterator[bytes]:
    """Iterate over the space-joined UTF-8 phrases of `lengths` words that begin at `starts`."""
    all_words = pa.ListArray.from_arrays([0, len(words)], words.cast(pa.binary()))
    joined = pc.binary_join(all_words, b" ")[0].as_py()
    offsets = start_offsets(np.append(pc.binary_length(words).to_numpy() + 1, 0))
    spans = np.stack([offsets[starts], offsets[starts + lengths] - 1], axis=1)
    batches = (zip(*batch.T.tolist()) for batch in blocks(spans, PHRASE_BATCH_SIZE))
    return chain.from_iterable(
        [joined[start:end] for start, end in batch] for batch in batches
    )


def word_spans(text: str, separators: str = WHITESPACE) -> np.ndarray:
    """Return the start and end code point offsets of each token delimited by ASCII `separators`."""
    is_word_char = np.ones(129, bool)
    is_word_char[list(separators.encode())] = False
    in_word = is_word_char.take(
        np.frombuffer(text.encode("utf-32-le"), "<u4"), mode="clip"
    )
    return np.flatnonzero(np.diff(in_word, prepend=False, append=False)).reshape(-1, 2)


def word_count(text: ColumnOrName) -> Column:
    """Count the words in a text, returning 0 for null. Many times faster than `regexp_count`."""

    def count(texts: pa.Array) -> pa.Array:
        batches = chunk_batches([pa.record_batch({"text": texts})])
        return pa.array(
            np.concatenate([split_words(batch["text"])[1] for batch in batches])
        )

    return F.arrow_udf(count, "long")(
        F.coalesce(to_column(text).cast("string"), F.lit(""))
    )
