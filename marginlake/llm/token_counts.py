"""Token counts of whole texts, without producing token ids per text."""

from __future__ import annotations

import os
import re
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from marginlake.llm.text_blocks import slices

# str.split() also splits at these four control characters, which tokenizers don't count as white space.
NOT_WHITE = re.compile("[\x1c-\x1f]")
WHITE = re.compile("[^\\S\x1c-\x1f]+")


def _bpe_counter(model: str) -> Callable[[Sequence[str]], list[int]]:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(model)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda pieces: [len(e.ids) for e in tokenizer.encode_batch(pieces, add_special_tokens=False)]


def count_tokens(docs: DataFrame, tokenizer_json: str, limit: int = 2048, id_column: str = "doc_id",
                 text_column: str = "text", distinct_at_once: int = 300_000) -> DataFrame:
    """Count each text's tokens under a tokenizer that drops white space.

    ``tokenizer_json`` is the path of a ``tokenizers`` file whose pieces never span
    white space.  A task collects the distinct white-space-delimited pre-tokens of its
    texts, has the library count the pieces of each one once, joins the counts to the
    documents' pre-token occurrences by number and sums them.  Token ids and texts are
    never shuffled.  After ``distinct_at_once`` distinct pre-tokens a task starts a new
    collection, which bounds its memory and changes no count.

    Returns one row per document: its id, ``n_bytes`` (UTF-8), ``n_tokens`` and
    ``over_limit`` (more than ``limit`` tokens).  Null texts count as empty, with no
    tokens; repeated rows each get their row; further columns are ignored.
    """
    with open(tokenizer_json, encoding="utf-8") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _bpe_counter(model.value)
        number: defaultdict[str, int] = defaultdict()
        number.default_factory = number.__len__
        pieces = np.zeros(0, np.int64)
        for batch in slices(batches, "text", 8 << 20):
            if len(number) > distinct_at_once:
                number.clear()
                pieces = pieces[:0]
            ids, n_words, n_bytes = [], [], []
            for text in batch.column("text").to_pylist():
                text = text or ""
                found = WHITE.split(text) if NOT_WHITE.search(text) else text.split()
                ids.append(np.fromiter(map(number.__getitem__, found), np.int32, len(found)))
                n_words.append(len(found))
                n_bytes.append(len(text) if text.isascii() else len(text.encode()))
            new = list(number)[len(pieces):]
            for i in range(0, len(new), 20_000):
                pieces = np.concatenate([pieces, np.array(counter(new[i:i + 20_000]), np.int64)])
            summed = np.concatenate([[0], np.cumsum(pieces[np.concatenate(ids)])])
            ends = np.cumsum(n_words)
            n_tokens = summed[ends] - summed[ends - n_words]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(n_bytes, pa.int64()), pa.array(n_tokens, pa.int64()),
                 pa.array(n_tokens > limit)], ["id", "n_bytes", "n_tokens", "over_limit"])

    rows = docs.selectExpr(f"`{id_column}` AS id", f"`{text_column}` AS text")
    return rows.mapInArrow(count, "id long, n_bytes long, n_tokens long, over_limit boolean").withColumnRenamed(
        "id", id_column)
