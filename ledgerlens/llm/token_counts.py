"""Count the tokens of whole texts, however long, with a tokenizer of the ``tokenizers`` library.

A long text is encoded in overlapping chunks. Pre-tokenizers read from left
to right and remember nothing from before a word, so once two chunks start a
word at the same character, and agree on that word and the next, they agree until the first one ends. The
chunks are spliced at such a word. Where an overlap has none, it is widened.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Encoding, Tokenizer

from ledgerlens.llm.words import pieces

CHUNK_CHARS = 1 << 16
OVERLAP_CHARS = 1 << 9
WORDS_IN_OVERLAP = 8
BATCH_BYTES = 2 << 20


def count_tokens(
    documents: DataFrame,
    tokenizer_path: str,
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """``n_bytes`` (UTF-8) and ``n_tokens`` of each row's text, with its id.

    ``tokenizer_path`` is a ``tokenizer.json`` that the driver program reads; its
    content travels with the tasks. No begin, end or padding tokens are
    added and nothing is truncated. Special strings inside a text are handled as the library does by default.
    A null text counts as empty. Other columns are not read.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use all cores
        tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        for batch in pieces(batches, "text", BATCH_BYTES):
            texts = pc.fill_null(batch.column("text"), "")
            counts = np.zeros(len(texts), np.int64)
            long = pc.greater(pc.utf8_length(texts), chunk_chars).to_numpy(zero_copy_only=False)
            short = texts.filter(pa.array(~long)).to_pylist()
            counts[~long] = [len(x) for x in tokenizer.encode_batch_fast(short, add_special_tokens=False)]
            for i in np.flatnonzero(long):
                counts[i] = len(encode_long(tokenizer, texts[int(i)].as_py(), chunk_chars, overlap_chars))
            columns = [batch.column("id"), pc.binary_length(texts).cast(pa.int64()), pa.array(counts)]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "n_bytes", "n_tokens"])

    schema = T.StructType(
        [
            T.StructField(id_column, documents.schema[id_column].dataType),
            T.StructField("n_bytes", T.LongType()),
            T.StructField("n_tokens", T.LongType()),
        ]
    )
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    return texts.mapInArrow(count, schema)


def encode_long(tokenizer: Tokenizer, text: str, chunk_chars: int, overlap_chars: int) -> list[int]:
    """The token ids of ``text``, encoded in chunks of about ``chunk_chars`` characters."""
    begin, end, step = 0, chunk_chars, chunk_chars
    ids: list[int] = []
    own = tokenizer.encode(text[:end], add_special_tokens=False)
    skip = 0
    while end < len(text):
        words = _words(own, begin, skip)
        # The overlap holds some whole words of the first chunk, even where the last ones are very long.
        starts = [word[0] for word in [*words][-WORDS_IN_OVERLAP:]]
        overlap = max(overlap_chars, end - (starts[0] if len(starts) == WORDS_IN_OVERLAP else begin))
        while True:
            next_begin = max(begin, end - overlap)
            following = tokenizer.encode(text[next_begin : end + step], add_special_tokens=False)
            splice = _common_word(words, following, next_begin)
            if splice or next_begin == begin:
                break
            overlap *= 2
        end += step
        if splice:
            ids += own.ids[skip : splice[0]]
            skip, begin, step = splice[1], next_begin, chunk_chars
        else:
            # The overlap covers the whole chunk: the new encoding replaces it, and the next one reaches twice as far.
            step = end - begin
        own = following
    return ids + own.ids[skip:]


def _words(encoding: Encoding, begin: int, skip: int = 0) -> dict[tuple, int]:
    """The first token of each word by the word's characters and token ids."""
    spans, ids, words = encoding.offsets, encoding.ids, encoding.word_ids
    firsts = [i for i in range(skip, len(ids)) if i == 0 or words[i] != words[i - 1] or words[i] is None]
    ends = [*firsts[1:], len(ids)]
    return {(begin + spans[a][0], begin + spans[b - 1][1], *ids[a:b]): a for a, b in zip(firsts, ends)}


def _common_word(first: dict[tuple, int], following: Encoding, next_begin: int) -> tuple[int, int] | None:
    """Where the words of the first chunk and the second encoding start alike: the token's place in each.

    The first word of the second chunk and the last word of the first one may be
    cut, so they don't count, and the word after the splice must agree as well.
    """
    second = [*_words(following, next_begin).items()]
    last = max(first.values(), default=0)
    for (word, place), (after, _) in zip(second[1:], second[2:]):
        if word in first and after in first and first[after] < last and first[word] < first[after]:
            return first[word], place
    return None
