"""Tests that a training step avoids work that cannot affect the weights."""

import numpy as np

from wakeline.learning.network import forward, gradients, initial_weights

WEIGHTS = initial_weights(inputs=3, lstm_units=[4, 3], dense_units=5, outputs=2, seed=0)


def test_gradients_can_be_written_to_preallocated_buffers():
    outputs, tape = forward(WEIGHTS, np.ones((6, 2, 3), np.float32))
    buffers = {name: np.zeros_like(values) for name, values in WEIGHTS.items()}
    gradients(WEIGHTS, tape, outputs, buffers)
    np.testing.assert_equal(buffers, gradients(WEIGHTS, tape, outputs))
