"""NumPy forward and backward passes of a recurrent network, run by each task on its partition.

The network consists of stacked LSTM layers, a ReLU hidden layer and a linear output layer, stored
as a dict of arrays. The four LSTM gates are concatenated in the order input (``_ENTER``), output
(``_LEAVE``), forget (``_KEEP``), candidate (``_CANDIDATE``).
"""

from collections.abc import Callable, Sequence

import numpy as np

Weights = dict[str, np.ndarray]
# Takes a layer's output gradient, accumulates its weight gradients and returns its input gradient.
# The first layer returns None, since there are no earlier weights to backpropagate to.
Backward = Callable[[np.ndarray, Weights], np.ndarray | None]

_ENTER, _LEAVE, _KEEP, _CANDIDATE = range(4)


def initial_weights(
    inputs: int, lstm_units: Sequence[int], dense_units: int, outputs: int, seed: int
) -> Weights:
    """Initialise the network with Glorot-uniform weights and zero biases."""
    rng = np.random.default_rng(seed)
    lstm_sizes = {f"lstm{i}": units for i, units in enumerate(lstm_units)}
    weights = {}
    for layer, units in (
        lstm_sizes | {"hidden": dense_units, "output": outputs}
    ).items():
        fan_out = 4 * units if layer in lstm_sizes else units
        fan_ins = {"kernel": inputs} | (
            {"recurrent": units} if layer in lstm_sizes else {}
        )
        for name, fan_in in fan_ins.items():
            limit = np.sqrt(6 / (fan_in + fan_out))
            weights[f"{layer}.{name}"] = rng.uniform(-limit, limit, (fan_in, fan_out))
        weights[f"{layer}.bias"] = np.zeros(fan_out)
        inputs = units
    return {name: values.astype(np.float32) for name, values in weights.items()}


def lstm_layers(weights: Weights) -> list[str]:
    """Return the LSTM layer names, ordered from input to output."""
    return sorted(
        name.removesuffix(".recurrent") for name in weights if "recurrent" in name
    )


def sigmoid(values: np.ndarray) -> np.ndarray:
    result = np.multiply(values, 0.5, order="C")
    np.tanh(result, out=result)
    result *= 0.5
    result += 0.5
    return result


def forward(
    weights: Weights,
    windows: np.ndarray,
    dropout: float = 0.0,
    rng: np.random.Generator | None = None,
) -> tuple[np.ndarray, list[Backward]]:
    """Return outputs for ``windows[sequence, step, feature]`` and the tape for ``gradients``."""
    tape, activations = [], windows.swapaxes(0, 1)
    for layer in lstm_layers(weights):
        activations = _lstm(weights, layer, activations, tape)
        if dropout:
            keep_mask = rng.random(activations.shape, dtype=np.float32) >= dropout
            activations = _apply_mask(
                activations, keep_mask / np.float32(1 - dropout), tape
            )
    hidden = _dense(weights, "hidden", _last_step(activations, tape), tape)
    return _dense(weights, "output", _apply_mask(hidden, hidden > 0, tape), tape), tape


def gradients(
    weights: Weights,
    tape: list[Backward],
    grad_output: np.ndarray,
    grads: Weights | None = None,
) -> Weights:
    """Backpropagate ``grad_output`` and return weight gradients, added to ``grads`` if given."""
    grads = grads or {name: np.zeros_like(values) for name, values in weights.items()}
    for backward in reversed(tape):
        grad_output = backward(grad_output, grads)
    return grads


def _apply_mask(
    values: np.ndarray, mask: np.ndarray, tape: list[Backward]
) -> np.ndarray:
    tape.append(lambda grad_output, _: grad_output * mask)
    return values * mask


def _last_step(inputs: np.ndarray, tape: list[Backward]) -> np.ndarray:
    def backward(grad_output: np.ndarray, _: Weights) -> np.ndarray:
        grad_input = np.zeros(inputs.shape, grad_output.dtype)
        grad_input[-1] = grad_output
        return grad_input

    tape.append(backward)
    return inputs[-1]


def _dense(
    weights: Weights, layer: str, inputs: np.ndarray, tape: list[Backward]
) -> np.ndarray:
    kernel = weights[f"{layer}.kernel"]
    is_first_layer = not tape

    def backward(grad_output: np.ndarray, grads: Weights) -> np.ndarray | None:
        grad_flat = grad_output.reshape(-1, kernel.shape[1])
        grads[f"{layer}.kernel"] += inputs.reshape(-1, kernel.shape[0]).T @ grad_flat
        grads[f"{layer}.bias"] += grad_flat.sum(axis=0)
        return None if is_first_layer else grad_output @ kernel.T

    tape.append(backward)
    result = inputs @ kernel
    result += weights[f"{layer}.bias"]
    return result


def _reshape_by_gate(values: np.ndarray) -> np.ndarray:
    """Return a ``[gate, sequence, unit]`` view of a ``[sequence, gate * unit]`` array."""
    return values.reshape(len(values), 4, values.shape[1] // 4).swapaxes(0, 1)


def _lstm(
    weights: Weights, layer: str, inputs: np.ndarray, tape: list[Backward]
) -> np.ndarray:
    """Run an LSTM layer and record its backward pass on the tape.

    The first time step has no previous cell state, so both passes skip its forget gate.
    """
    recurrent = weights[f"{layer}.recurrent"]
    logits = _dense(weights, layer, inputs, tape)
    outputs = np.empty((*logits.shape[:2], len(recurrent)), logits.dtype)
    step_cache, cell = [], None
    for step in range(len(logits)):
        if step:
            logits[step] += outputs[step - 1] @ recurrent
        gate_logits, prev_cell = _reshape_by_gate(logits[step]), cell
        gates = sigmoid(gate_logits[: _CANDIDATE if step else _KEEP])
        candidate = np.tanh(gate_logits[_CANDIDATE])
        cell = gates[_ENTER] * candidate
        if step:
            cell += gates[_KEEP] * prev_cell
        tanh_cell = np.tanh(cell)
        np.multiply(gates[_LEAVE], tanh_cell, out=outputs[step])
        step_cache.append((gates, candidate, prev_cell, tanh_cell))

    def backward(grad_output: np.ndarray, grads: Weights) -> np.ndarray:
        grad_logits = np.zeros(logits.shape, logits.dtype)
        grad_hidden = grad_output[-1]
        grad_from_next_cell = None
        for step in reversed(range(len(step_cache))):
            gates, candidate, prev_cell, tanh_cell = step_cache[step]
            grad_cell = grad_hidden * gates[_LEAVE]
            grad_cell *= 1 - tanh_cell * tanh_cell
            if grad_from_next_cell is not None:
                grad_cell += grad_from_next_cell
            grad_gates = np.empty(gates.shape, gates.dtype)
            np.multiply(grad_cell, candidate, out=grad_gates[_ENTER])
            np.multiply(grad_hidden, tanh_cell, out=grad_gates[_LEAVE])
            if step:
                np.multiply(grad_cell, prev_cell, out=grad_gates[_KEEP])
            grad_gates *= gates
            grad_gates *= 1 - gates
            grad_gate_logits = _reshape_by_gate(grad_logits[step])
            grad_gate_logits[: len(gates)] = grad_gates
            grad_gate_logits[_CANDIDATE] = (
                grad_cell * gates[_ENTER] * (1 - candidate * candidate)
            )
            if step:
                grads[f"{layer}.recurrent"] += outputs[step - 1].T @ grad_logits[step]
                grad_hidden = grad_logits[step] @ recurrent.T + grad_output[step - 1]
                grad_from_next_cell = grad_cell * gates[_KEEP]
        return grad_logits

    tape.append(backward)
    return outputs
