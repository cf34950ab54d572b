"""Encode documents as token ids and decode token ids back to bytes."""

from __future__ import annotations

import os
from functools import partial
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factlake.errors import MissingInputError
from factlake.llm.arrays import iter_chunk_slices, to_list_array
from factlake.llm.batches import CHUNK_BYTES, annotate, prepare_workers
from factlake.llm.bpe import Tokenizer
from factlake.llm.pieces import SPLIT_PATTERN

DEFAULT_RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def load_tokenizer(
    path: str | Path | None = None, pattern: str = SPLIT_PATTERN
) -> Tokenizer:
    """Load a ``.tiktoken`` rank file, defaulting to the multilingual one in ``$TOKENIZER_DIR``.

    Only the driver needs access to the file.
    """
    rank_file = Path(
        path or Path(os.environ.get("TOKENIZER_DIR", ""), DEFAULT_RANK_FILE)
    )
    if not rank_file.is_file():
        raise MissingInputError(
            f"rank file {rank_file} not found; give its path or set TOKENIZER_DIR"
        )
    return Tokenizer.parse(rank_file.read_text(encoding="ascii"), pattern)


def encode(documents: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add ``token_ids`` for each document's full text, without a shuffle.

    Special token strings are encoded as ordinary text. Null and empty texts produce no ids, and
    duplicate rows get identical ids.
    """
    return annotate(
        documents, partial(_encode_batch, tokenizer), "token_ids array<int>"
    )


def encode_verified(documents: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Like ``encode``, but also add ``round_trips``: whether the ids decode back to the input text.

    The comparison treats null as empty text and invalid UTF-8 bytes as replacement characters.
    Both steps run in the same worker to avoid a second transfer of the ids to Python.
    """
    schema = "token_ids array<int>, round_trips boolean"
    return annotate(documents, partial(_encode_and_verify_batch, tokenizer), schema)


def decode(df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode the ``token_ids`` column into a new binary column, ``decoded``.

    The result is binary because a token sequence may end partway through a character. It is null
    if the list is null or contains a null or unknown id.
    """
    prepare_workers(df.sparkSession)
    broadcast_tokenizer = df.sparkSession.sparkContext.broadcast(tokenizer)

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        sizes = id_lists.value_lengths().fill_null(0).to_numpy()
        decoded_chunks = [
            broadcast_tokenizer.value.decode(id_lists[chunk])
            for chunk in iter_chunk_slices(sizes, CHUNK_BYTES)
        ]
        return pa.concat_arrays([pa.array([], pa.binary()), *decoded_chunks])

    return df.withColumn("decoded", F.arrow_udf(decode_batch, "binary")("token_ids"))


def _encode_batch(tokenizer: Tokenizer, texts: list[str]) -> dict:
    return {"token_ids": to_list_array(*tokenizer.encode(texts))}


def _encode_and_verify_batch(tokenizer: Tokenizer, texts: list[str]) -> dict:
    encoded = _encode_batch(tokenizer, texts)
    decoded = tokenizer.decode(encoded["token_ids"])
    return encoded | {"round_trips": pc.equal(decoded, pa.array(texts, pa.binary()))}
