"""Token ids of documents by the forced-boundary byte-pair encoder, and their texts again."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from emporium.llm.arrow_text import text_slices
from emporium.llm.forced_bpe import forced_boundary_bpe


def id_lists(encoded: list[bytes]) -> pa.ListArray:
    """Arrow lists of ids from their bytes."""
    offsets = np.cumsum([0, *map(len, encoded)]) // 4
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(encoded), np.int32))
    )


def encode_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Each document's token ids and the text that they decode to: doc_id, ids, decoded.

    Every row of `docs` (doc_id, text; other columns are ignored) gives one row. A null or empty
    text has no ids and decodes to the empty text. Repeated rows each give their own row, and an
    empty table gives an empty one. Special tokens spelled out in a text become their single ids.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = forced_boundary_bpe(tokenizer_path)
        for batch in text_slices(batches):
            encoded = bpe.encode(batch.column("text").to_pylist())
            ids = id_lists(encoded)
            decoded = [bpe.decode(np.frombuffer(data, np.uint32).tolist()) for data in encoded]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), ids, pa.array(decoded, pa.string())], ["doc_id", "ids", "decoded"]
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {id_type}, ids array<int>, decoded string")
