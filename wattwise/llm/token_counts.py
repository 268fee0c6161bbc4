"""Count the tokens of texts without merging most of their words.

The pieces of the vocabulary carry white space only in front, so a text can be
cut before every run of blanks and around every line feed, and its count is
the sum over the parts.  For every vocabulary string that is a whole part, the
library proves once per worker that it is encoded as a single token.  Parts
with such a proof count as one without being merged; only the rest are merged,
each distinct one once while it is remembered.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattwise.llm.texts import slices
from wattwise.llm.word_ids import KnownWords

BLANK = "\u2581"
_INNER_BLANK = re.compile(f"[^{BLANK}]{BLANK}")


def whole_tokens(model) -> dict[str, int]:
    """The parts that are one token each, proved by encoding every vocabulary string that can be a whole part.

    Fails for a vocabulary with a piece that crosses a place where texts are cut.
    """
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    if any(_INNER_BLANK.search(p) or (len(p) > 1 and "\n" in p) for p in pieces):
        raise ValueError("a piece of this vocabulary crosses a word boundary")
    words = [p[1:] for p in pieces if len(p) > 1 and p[0] == BLANK and p[1] != BLANK]
    return {word: 1 for word, ids in zip(words, model.encode(words, num_threads=1), strict=True) if len(ids) == 1}


@lru_cache(maxsize=2)
def token_counter(path: str) -> Callable[[list[str]], list[int]]:
    """A function from texts to their numbers of tokens, for a SentencePiece model that keeps white space."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    lengths = lambda parts: [len(ids) for ids in model.encode(parts, num_threads=1)]
    start = len(model.encode("a\n"))

    def counted(parts: list[str]) -> list[int]:
        """A part that begins with a line feed stands in a line of its own, without the blank that starts a text."""
        behind = lengths([f"a{p}" if p[:1] == "\n" else p for p in parts])
        return [n - start + 1 if p[:1] == "\n" else n for p, n in zip(parts, behind, strict=True)]

    known = KnownWords(counted, whole_tokens(model))

    def count(texts: list[str]) -> list[int]:
        odd = [BLANK in t or "  " in t or " \n" in t or t[:1] in (" ", "\n") or t[-1:] == " " for t in texts]
        parts = [[] if o or not t else t.replace("\n", " \n").split(" ") for t, o in zip(texts, odd, strict=True)]
        return [lengths([t])[0] if o else sum(n) for t, o, n in zip(texts, odd, known.of(parts), strict=True)]

    return count


def count_tokens(docs: DataFrame, model: str, limit: int = 4096, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``.

    Counts are those of the library for the whole text, without tokens for its
    begin and end.  A null or empty text has none.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = token_counter(model)
        for batch in batches:
            for part in slices(batch, "text"):
                text = pc.fill_null(part.column("text"), "")
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pc.binary_length(text).cast(pa.int64()), pa.array(count(text.to_pylist()), pa.int64())], names=["id", "n_bytes", "n_tokens"]
                )

    kind = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    counts = rows.mapInArrow(counted, f"id {kind}, n_bytes long, n_tokens long")
    return counts.select(F.col("id").alias(id_column), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
