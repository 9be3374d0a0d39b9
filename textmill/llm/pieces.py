"""Single-pass SentencePiece encoding and decoding without a shuffle.

Each task collects the distinct uncached words from a chunk of normalized texts and segments them
as one batch (see :class:`textmill.llm.piece_model.Lattice`).
"""

from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textmill.llm.batches import SLICE_BYTES, map_texts, cache_per_worker, chunk_by_size
from textmill.llm.piece_model import PieceModel
from textmill.llm.rows import text_or_empty, with_struct_fields


def encode_pieces(docs: DataFrame, model_file: str) -> DataFrame:
    """Add ``ids``, ``n_tokens`` and ``round_trip`` (whether the IDs decode to the exact input text).

    Token IDs match the ``sentencepiece`` library. Null or empty text produces no tokens. A round trip
    fails only when the model itself is lossy, such as when it treats a literal ``▁`` as a space.
    """
    get_model = _make_cached_model_loader(docs.sparkSession, model_file)

    def encode(texts: pa.Array) -> pa.Array:
        ids = get_model().encode(texts)
        fields = [
            ids,
            ids.value_lengths().cast(pa.int64()),
            pc.equal(get_model().decode(ids), texts),
        ]
        return pa.StructArray.from_arrays(fields, ["ids", "n_tokens", "round_trip"])

    output_schema = "ids array<int>, n_tokens long, round_trip boolean"
    return with_struct_fields(
        docs, map_texts(F.make_valid_utf8(text_or_empty()), encode, output_schema)
    )


def decode_pieces(df: DataFrame, model_file: str) -> DataFrame:
    """Decode ``ids`` into a ``text`` column.

    A null list decodes to an empty string, and out-of-vocabulary IDs decode as the unknown token.
    """
    get_model = _make_cached_model_loader(df.sparkSession, model_file)

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            for start, end in chunk_by_size(
                id_lists.value_lengths().to_numpy(), SLICE_BYTES // 4
            ):
                yield get_model().decode(id_lists[start:end])

    ids = F.coalesce(F.col("ids").cast("array<long>"), F.array())
    return df.withColumn("text", F.arrow_udf(decode, "string")(ids))


def _make_cached_model_loader(
    spark: SparkSession, model_file: str
) -> Callable[[], PieceModel]:
    return cache_per_worker(spark, partial(PieceModel, Path(model_file).read_bytes()))
