"""A character-level bidirectional LSTM with CRF transitions, in numpy.

The tagger reads fixed-length windows of characters, reduced to a few dozen
character classes, and gives every character a tag: outside, or the beginning
or inside of one of several kinds of span.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

WINDOW = 64
HIDDEN = 16
PASSES = 10
BATCH = 64
RATE = 0.02

_MARKS = "@.+-_%() ,:=/'\""
CLASSES = 7 + len(_MARKS)


def character_classes(text: str) -> np.ndarray:
    """Class of each character: padding 0, other 1, white space, digit, lower, upper, letter, marks."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    table = np.ones(128, dtype=np.int8)
    table[9:14] = 2
    for kind, letters in ((3, "0123456789"), (4, "abcdefghijklmnopqrstuvwxyz"), (5, "ABCDEFGHIJKLMNOPQRSTUVWXYZ")):
        table[[ord(letter) for letter in letters]] = kind
    for place, mark in enumerate(_MARKS):
        table[ord(mark)] = 7 + place
    return np.where(codes < 128, table[np.minimum(codes, 127)], 6).astype(np.int8)


class Tagger(NamedTuple):
    """Weights: per direction the input and recurrent ones, then output, bias, transitions."""

    inputs: np.ndarray  # (2, classes, 4 * hidden); biases are part of it
    recurrent: np.ndarray  # (2, hidden, 4 * hidden)
    output: np.ndarray  # (2 * hidden, tags)
    bias: np.ndarray  # (tags,)
    moves: np.ndarray  # (tags, tags)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * values))


def _read(codes: np.ndarray, inputs: np.ndarray, recurrent: np.ndarray) -> tuple[np.ndarray, list]:
    """Hidden states of one direction, and what the backward pass needs."""
    size = recurrent.shape[0]
    hidden = cell = np.zeros((len(codes), size))
    states, trace = np.empty((len(codes), codes.shape[1], size)), []
    for step in range(codes.shape[1]):
        gates = inputs[codes[:, step]] + hidden @ recurrent
        opened, new = _sigmoid(gates[:, : 3 * size]), np.tanh(gates[:, 3 * size :])
        enter, keep, leave = opened[:, :size], opened[:, size : 2 * size], opened[:, 2 * size :]
        before, cell = cell, keep * cell + enter * new
        bent = np.tanh(cell)
        trace.append((hidden, before, opened, new, bent))
        hidden = leave * bent
        states[:, step] = hidden
    return states, trace


def _learn(codes, recurrent, trace, slopes, inputs_shape) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of one direction's weights from those of its hidden states."""
    size = recurrent.shape[0]
    inputs, weights = np.zeros(inputs_shape), np.zeros_like(recurrent)
    hidden = cell = np.zeros((len(codes), size))
    for step in reversed(range(codes.shape[1])):
        earlier, before, opened, new, bent = trace[step]
        enter, keep, leave = opened[:, :size], opened[:, size : 2 * size], opened[:, 2 * size :]
        hidden = hidden + slopes[:, step]
        cell = cell + hidden * leave * (1 - bent * bent)
        doors = np.concatenate([cell * new, cell * before, hidden * bent], axis=1) * opened * (1 - opened)
        gates = np.concatenate([doors, cell * enter * (1 - new * new)], axis=1)
        np.add.at(inputs, codes[:, step], gates)
        weights += earlier.T @ gates
        hidden, cell = gates @ recurrent.T, cell * keep
    return inputs, weights


def _scores(tagger: Tagger, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, list]:
    ahead, trace = _read(codes, tagger.inputs[0], tagger.recurrent[0])
    back, other = _read(codes[:, ::-1], tagger.inputs[1], tagger.recurrent[1])
    states = np.concatenate([ahead, back[:, ::-1]], axis=2)
    return states @ tagger.output + tagger.bias, states, [trace, other]


def _marginals(scores: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each tag at each place, and expected number of each transition."""
    local = np.exp(scores - scores.max(axis=2, keepdims=True))
    steps, chance = scores.shape[1], np.exp(moves)
    forward, sums = np.empty_like(local), np.empty((*local.shape[:2], 1))
    state = local[:, 0]
    for step in range(steps):
        state = state if step == 0 else (state @ chance) * local[:, step]
        sums[:, step] = state.sum(axis=1, keepdims=True)
        state = forward[:, step] = state / sums[:, step]
    tags, expected = forward.copy(), np.zeros_like(moves)
    behind = np.ones_like(state)
    for step in reversed(range(1, steps)):
        behind = local[:, step] * behind / sums[:, step]
        expected += chance * (forward[:, step - 1].T @ behind)
        behind = behind @ chance.T
        tags[:, step - 1] *= behind
    return tags, expected


def train_tagger(codes: np.ndarray, tags: np.ndarray, tag_count: int, seed: int = 1) -> Tagger:
    """Fit a tagger to windows of character classes and their tags, both (windows, length)."""
    rng = np.random.default_rng(seed)
    shapes = [(2, CLASSES, 4 * HIDDEN), (2, HIDDEN, 4 * HIDDEN), (2 * HIDDEN, tag_count), (tag_count,), (tag_count, tag_count)]
    weights = [rng.normal(0, 0.2, shape) for shape in shapes]
    weights[0][:, :, HIDDEN : 2 * HIDDEN] += 1  # remember at first
    means, squares = [np.zeros(shape) for shape in shapes], [np.zeros(shape) for shape in shapes]
    turn = 0
    for _ in range(PASSES):
        order = rng.permutation(len(codes))
        for first in range(0, len(order), BATCH):
            rows, turn = order[first : first + BATCH], turn + 1
            for place, slope in enumerate(_gradients(Tagger(*weights), codes[rows], tags[rows])):
                means[place] = 0.9 * means[place] + 0.1 * slope
                squares[place] = 0.99 * squares[place] + 0.01 * slope * slope
                size = np.sqrt(squares[place] / (1 - 0.99**turn)) + 1e-8
                weights[place] = weights[place] - RATE * means[place] / (1 - 0.9**turn) / size
    return Tagger(*weights)


def _gradients(tagger: Tagger, codes: np.ndarray, tags: np.ndarray) -> list[np.ndarray]:
    """Gradients of the mean negative log likelihood of the tags."""
    scores, states, traces = _scores(tagger, codes)
    slopes, moves = _marginals(scores, tagger.moves)
    every = np.arange(len(codes))[:, None]
    slopes[every, np.arange(codes.shape[1]), tags] -= 1
    np.subtract.at(moves, (tags[:, :-1], tags[:, 1:]), 1)
    slopes, moves = slopes / len(codes), moves / len(codes)
    below = slopes @ tagger.output.T
    shape = tagger.inputs.shape[1:]
    ahead = _learn(codes, tagger.recurrent[0], traces[0], below[:, :, :HIDDEN], shape)
    back = _learn(codes[:, ::-1], tagger.recurrent[1], traces[1], below[:, ::-1, HIDDEN:], shape)
    return [
        np.stack([ahead[0], back[0]]), np.stack([ahead[1], back[1]]),
        np.einsum("nlh,nlt->ht", states, slopes), slopes.sum(axis=(0, 1)), moves,
    ]


def best_tags(tagger: Tagger, codes: np.ndarray) -> np.ndarray:
    """Most likely tag sequence of each window."""
    scores = _scores(tagger, codes)[0]
    state, came_from = scores[:, 0], []
    for step in range(1, codes.shape[1]):
        ways = state[:, :, None] + tagger.moves
        came_from.append(ways.argmax(axis=1))
        state = ways.max(axis=1) + scores[:, step]
    tags = np.empty(codes.shape, dtype=np.int64)
    tags[:, -1] = state.argmax(axis=1)
    for step in reversed(range(codes.shape[1] - 1)):
        tags[:, step] = came_from[step][np.arange(len(codes)), tags[:, step + 1]]
    return tags
