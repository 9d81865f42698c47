from unittest.mock import patch

import numpy as np
import pytest

from tallyroom.llm import byte_cnn
from tallyroom.llm.byte_cnn import CHUNK_BYTES, KERNEL_BYTES, Network, chunk_text
from tallyroom.llm.quality_model import fit_quality_model
from tallyroom.llm.queries import quality_scores
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    numbered,
    generate_text,
    read_table_rows,
    write_corpus,
)
from tests.support import make_dataframe


@pytest.mark.parametrize(
    "size", [5, CHUNK_BYTES - 1, CHUNK_BYTES, CHUNK_BYTES + 1, 3000]
)
def test_chunks_cover_every_kernel_window(size):
    def get_windows(symbols: list[int]) -> set[tuple]:
        return set(zip(*(symbols[offset:] for offset in range(KERNEL_BYTES))))

    text = np.random.default_rng(size).bytes(size)
    assert get_windows(list(text)) <= set().union(
        *map(get_windows, chunk_text(text).tolist())
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = Network(
        *(rng.normal(0, 0.2, weights.shape) for weights in Network.untrained(rng))
    )
    texts = [generate_text(1, 100).encode(), b"short"]
    labels = np.array([1, 0])
    gradients = network.gradient([chunk_text(text) for text in texts], labels)

    def compute_loss(model: Network) -> float:
        return -np.mean(
            np.log(np.abs(1 - labels - [model.probability(text) for text in texts]))
        )

    for name, weights, gradient in zip(Network._fields, network, gradients):
        perturbation = rng.normal(0, 1e-7, weights.shape)
        loss_delta = compute_loss(
            network._replace(**{name: weights + perturbation})
        ) - compute_loss(network)
        assert loss_delta == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3, abs=0
        )


def test_held_out_recall_is_high_for_both_classes(spark, sample_dir):
    labels = dict(read_table_rows(sample_dir, "labels", "doc_id", "quality"))
    held_out = quality_scores(spark, sample_dir).filter("held_out").collect()
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in held_out
                    if labels.get(row.doc_id) == label
                ]
            )
            >= 0.9
        )


def test_held_out_documents_are_excluded_from_training(spark, tmp_path):
    corpus = write_corpus(
        tmp_path,
        [(n, str(n)) for n in range(30)],
        labels=[(n, n % 2) for n in range(30)],
    )
    with patch.object(
        byte_cnn, "train", return_value=byte_cnn.train([], [])
    ) as mock_train:
        training_texts = {
            str(row.doc_id).encode()
            for row in quality_scores(spark, corpus).collect()
            if not row.held_out
        }
    assert (
        set(mock_train.call_args.args[0]) == training_texts and len(training_texts) < 30
    )


@pytest.mark.parametrize(
    ("bounds", "examples"), [({"max_rows": 7}, 7), ({"max_bytes": 45}, 4)]
)
def test_training_sample_respects_limits_without_truncating_texts(
    spark, bounds, examples
):
    docs = numbered(spark, [f"text {n:05}" for n in range(30)])
    with patch.object(byte_cnn, "train") as mock_train:
        fit_quality_model(
            docs,
            make_dataframe(
                spark, "doc_id bigint, quality int", [(n, 1) for n in range(30)]
            ),
            **bounds,
        )
    assert list(map(len, mock_train.call_args.args[0])) == [10] * examples


def test_every_edge_case_row_gets_a_valid_probability(
    spark, awkward_corpus, empty_corpus
):
    rows = quality_scores(spark, awkward_corpus).collect()
    assert len(rows) == len(EDGE_CASE_DOCUMENTS)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    assert len({row.score for row in rows if row.doc_id in (1, 2)}) == 1
    assert quality_scores(spark, empty_corpus).isEmpty()
