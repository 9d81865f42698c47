"""Train a quality classifier on labelled documents, and score a corpus using only its text."""

from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, col, isnotnull, octet_length, xxhash64

from tallyroom.llm import byte_cnn
from tallyroom.llm.columns import text_or_empty
from tallyroom.llm.tasks import with_arrow_columns

MAX_TRAINING_ROWS = 8000
MAX_TRAINING_BYTES = 32 << 20


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    max_bytes: int = MAX_TRAINING_BYTES,
) -> byte_cnn.Network:
    """Train on a sample of untruncated labelled texts, capped at ``max_rows`` rows and ``max_bytes`` in total.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1). Sampling uses a hash of the text, so it does not depend on
    partitioning. Rows with a null id or label are ignored. A text labelled more than once becomes a single example
    with the mean of its labels. With no training examples, the network scores every text 0.5.
    """
    text = text_or_empty().cast("binary")
    text_hash = xxhash64(text).alias("lot")
    doc_labels = (
        labels.filter(isnotnull("quality"))
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
    )
    doc_sizes = (
        docs.select("doc_id", text_hash, octet_length(text).alias("size"))
        .filter(col("size") <= max_bytes)
        .distinct()
    )
    examples = (
        doc_sizes.join(doc_labels, "doc_id")
        .groupBy("lot", "size")
        .agg(avg("label").alias("label"))
    )
    sampled_rows = examples.orderBy("lot").limit(max_rows).collect()
    cumulative_bytes = accumulate(row.size for row in sampled_rows)
    label_by_hash = {
        row.lot: row.label
        for row, total in zip(sampled_rows, cumulative_bytes)
        if total <= max_bytes
    }

    sampled_hashes = docs.sparkSession.createDataFrame(
        pa.table({"lot": pa.array(list(label_by_hash), pa.int64())})
    )
    sampled_docs = docs.select(text_hash, text.alias("text")).join(
        broadcast(sampled_hashes), "lot", "semi"
    )
    sample = sampled_docs.distinct().toArrow().sort_by("lot")
    return byte_cnn.train(
        sample["text"].to_pylist(),
        [label_by_hash[key] for key in sample["lot"].to_pylist()],
    )


def score_quality(docs: DataFrame, network: byte_cnn.Network) -> DataFrame:
    """Add ``score``, the predicted probability that the full text is high quality.

    Identical texts and duplicate rows get the same score. A null text is scored as empty text, i.e. a chunk of padding.
    Texts may be of any length, and empty input gives empty output. Other columns pass through unless they share a
    name with an output column.
    """

    def score_batch(texts: pa.Array) -> list:
        return [list(map(network.probability, texts.to_pylist()))]

    return with_arrow_columns(
        docs, score_batch, "score double", text_or_empty().cast("binary")
    )
