"""SentencePiece encoding and decoding, using a parallel max-plus scan to encode very long documents.

A long text is split into chunks at arbitrary positions, even mid-word. Each chunk yields a transfer
matrix between the states at its two boundaries (see ``lattice``). An up-sweep multiplies the matrices in
a tree, a down-sweep propagates the best states, and each chunk then backtraces its own tokens. The ids
are identical to those from encoding the whole text at once.
"""

import os
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count,
    expr,
    flatten,
    length,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    posexplode,
    sha2,
    size,
    sort_array,
    struct,
    zeroifnull,
)
from sentencepiece import SentencePieceProcessor

from tastemap.llm.corpus import or_empty, stage
from tastemap.llm.lattice import Chunk, Vocabulary, best_states, max_plus_product

MODEL_FILE = "piece_bpe_32k.model"
MAX_MODEL_BYTES = 64 << 20
CHUNK_CHARS = 1 << 14
FAN_IN = 64

_ROW_BATCH_SIZE = 256
_MIN_CHUNKS = 4
_CHUNK_TYPE = pa.struct(
    [("text", pa.string()), ("first", pa.int32()), ("stop", pa.int32())]
)
_BOUNDARY_STATES_TYPE = pa.struct([("entry", pa.int32()), ("exit", pa.int32())])
_MATRIX_TYPE = pa.list_(pa.list_(pa.float64()))


def read_model(path: str | None = None) -> bytes:
    """Read a model file as bytes. Defaults to ``MODEL_FILE`` in the directory set by TOKENIZER_DIR."""
    model = Path(path or Path(os.environ["TOKENIZER_DIR"], MODEL_FILE)).read_bytes()
    if len(model) > MAX_MODEL_BYTES:
        raise ValueError(
            f"A SentencePiece model may have at most {MAX_MODEL_BYTES} bytes"
        )
    return model


def broadcast_model(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast the model loaded by ``read_model`` to the executors."""
    return spark.sparkContext.broadcast(read_model(path))


def encode(
    documents: DataFrame,
    model: Broadcast,
    verify: bool = False,
    chunk_chars: int = CHUNK_CHARS,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Encode each row's text as token ids, without BOS or EOS tokens.

    Expects doc_id and text. Returns doc_id, token_ids and n_tokens. With ``verify``, also returns
    round_trips: whether decoding the ids reproduces the text exactly.

    Null and empty texts produce no ids. Each input row produces one output row, even if its id is null or
    duplicated, and other columns are ignored. Texts longer than ``chunk_chars`` characters use the parallel
    scan, whose tasks combine ``fan_in`` matrices at a time; neither setting affects the result.
    """
    if chunk_chars < 1 or fan_in < 2:
        raise ValueError("chunk_chars must be positive and fan_in at least 2")

    def encode_short_texts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(model.value)
        processor = vocabulary.processor
        for batch in batches:
            for offset in range(0, len(batch), _ROW_BATCH_SIZE):
                rows = batch.slice(offset, _ROW_BATCH_SIZE)
                texts = rows["text"].to_pylist()
                ids = [vocabulary.encode(processor.normalize(text)) for text in texts]
                is_lossless = [
                    verify and processor.decode(row_ids.tolist()) == text
                    for row_ids, text in zip(ids, texts)
                ]
                yield pa.record_batch(
                    {
                        "doc_id": rows["doc_id"],
                        "token_ids": _to_token_id_array(ids),
                        "round_trips": is_lossless,
                    }
                )

    is_long = length(or_empty("text")) > chunk_chars
    text = make_valid_utf8(or_empty("text")).alias("text")
    schema = f"{documents.select('doc_id').schema.toDDL()}, token_ids ARRAY<INT>, round_trips BOOLEAN"
    short_docs = (
        documents.where(~is_long)
        .select("doc_id", text)
        .mapInArrow(encode_short_texts, schema)
    )
    long_docs = _scan(
        documents.where(is_long).select("doc_id", text), model, chunk_chars, fan_in
    )
    round_trips = sha2(decode("token_ids", model), 256) == col("digest")
    encoded = short_docs.unionByName(
        long_docs.select("doc_id", "token_ids", round_trips.alias("round_trips"))
    )
    n_tokens = size("token_ids").cast("long").alias("n_tokens")
    return encoded.select(
        "doc_id", "token_ids", n_tokens, *(["round_trips"] if verify else [])
    )


def decode(token_ids_col: str, model: Broadcast) -> Column:
    """Decode a column of token ids to the model-normalized text, with U+2581 replaced by a space.

    An empty list decodes to an empty string. A null list, a null id or an out-of-vocabulary id returns null.
    """

    @arrow_udf("string")
    def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        processor = SentencePieceProcessor(model_proto=model.value)

        def decode_row(row: pa.ListScalar) -> str | None:
            if not row.is_valid or row.values.null_count:
                return None
            ids = row.values.to_numpy()
            if not len(ids):
                return ""
            return (
                processor.decode(ids.tolist())
                if 0 <= ids.min() and ids.max() < len(processor)
                else None
            )

        for rows in batches:
            yield pa.array(map(decode_row, rows), pa.string())

    return decode_ids(token_ids_col)


def _scan(
    long_docs: DataFrame, model: Broadcast, chunk_chars: int, fan_in: int
) -> DataFrame:
    """Encode long documents in chunks, returning doc_id, the text's ``digest`` and token_ids."""

    @arrow_udf("array<struct<text: string, first: int, stop: int>>")
    def split_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = Vocabulary(model.value)
        for texts in batches:
            yield pa.array(
                (
                    _split_into_chunks(text.as_py(), vocabulary, chunk_chars)
                    for text in texts
                ),
                pa.list_(_CHUNK_TYPE),
            )

    @arrow_udf("array<array<double>>")
    def compute_matrices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = Vocabulary(model.value)
        for chunks in batches:
            yield pa.array(
                (
                    Chunk(**chunk.as_py()).transfer_matrix(vocabulary).tolist()
                    for chunk in chunks
                ),
                _MATRIX_TYPE,
            )

    @arrow_udf("array<int>")
    def backtrace(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        vocabulary = Vocabulary(model.value)
        for columns in batches:
            rows = zip(*(column.to_pylist() for column in columns))
            yield _to_token_id_array(
                Chunk(**chunk).backtrace(vocabulary, *states) for chunk, *states in rows
            )

    # Materialize the chunks to keep the generated row ids stable; they distinguish rows with the same doc_id.
    with_row_ids = long_docs.withColumns(
        {"row": monotonically_increasing_id(), "digest": sha2("text", 256)}
    )
    chunks = stage(
        with_row_ids.select(
            "row",
            "doc_id",
            "digest",
            posexplode(split_texts("text")).alias("place", "chunk"),
        )
    )
    n_chunks, max_doc_chunks = chunks.select(
        count("*"), zeroifnull(F.max("place")) + 1
    ).first()
    # A run of one character compresses well but is the slowest to encode, so Spark must not coalesce by size.
    n_tasks = min(
        int(long_docs.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        n_chunks // _MIN_CHUNKS + 1,
    )
    partitioned = chunks.repartition(n_tasks, "row", "place")
    states = _resolve_boundary_states(
        stage(
            partitioned.select(
                "row", "place", compute_matrices("chunk").alias("matrix")
            )
        ),
        max_doc_chunks,
        fan_in,
    )
    return (
        partitioned.join(stage(states), ["row", "place"])
        .withColumn("ids", backtrace("chunk", "entry", "exit"))
        .groupBy("row", "doc_id", "digest")
        .agg(
            flatten(sort_array(collect_list(struct("place", "ids"))).ids).alias(
                "token_ids"
            )
        )
        .drop("row")
    )


def _resolve_boundary_states(
    transfer_matrices: DataFrame, n_positions: int, fan_in: int
) -> DataFrame:
    """Given a transfer matrix per (row, place), return its entry and exit states on the row's best path."""

    @arrow_udf("array<array<double>>")
    def multiply_matrices(groups: pa.Array) -> pa.Array:
        return pa.array(
            (max_plus_product(_matrices(group)).tolist() for group in groups),
            _MATRIX_TYPE,
        )

    @arrow_udf("array<struct<entry: int, exit: int>>")
    def propagate_states(
        groups: pa.Array, entries: pa.Array, exits: pa.Array
    ) -> pa.Array:
        paths = map(
            best_states, map(_matrices, groups), entries.to_pylist(), exits.to_pylist()
        )
        return pa.array(
            (list(zip(states, states[1:])) for states in paths),
            pa.list_(_BOUNDARY_STATES_TYPE),
        )

    sorted_matrices = sort_array(collect_list(struct("place", "matrix"))).matrix
    groups = transfer_matrices.groupBy(
        "row", expr(f"int(place div {fan_in}) AS parent")
    ).agg(sorted_matrices.alias("matrices"))
    groups = groups.withColumnRenamed("parent", "place")
    if n_positions <= fan_in:
        with_states = groups.withColumns(
            {"entry": lit(0), "exit": lit(None).cast("int")}
        )
    else:
        products = stage(
            groups.select("row", "place", multiply_matrices("matrices").alias("matrix"))
        )
        with_states = groups.join(
            _resolve_boundary_states(products, -(-n_positions // fan_in), fan_in),
            ["row", "place"],
        )
    children = with_states.select(
        "row", "place", posexplode(propagate_states("matrices", "entry", "exit"))
    )
    return children.select(
        "row", (col("place") * fan_in + col("pos")).alias("place"), "col.*"
    )


def _split_into_chunks(
    text: str, vocabulary: Vocabulary, chunk_chars: int
) -> list[Chunk]:
    normalized = vocabulary.processor.normalize(text)
    chunks = []
    for start in range(0, max(len(normalized), 1), chunk_chars):
        context_start = max(start - vocabulary.longest, 0)
        stop = min(start + chunk_chars, len(normalized))
        chunks.append(
            Chunk(
                normalized[context_start : stop + vocabulary.longest],
                start - context_start,
                stop - context_start,
            )
        )
    return chunks


def _matrices(group: pa.ListScalar) -> list[np.ndarray]:
    return [np.array(matrix) for matrix in group.as_py()]


def _to_token_id_array(rows: Iterable[np.ndarray]) -> pa.Array:
    return pa.array(list(rows), pa.list_(pa.int32()))
