"""A linear-chain conditional random field over the lines of documents, with two labels.

``fit`` maximises the labels' conditional likelihood; ``viterbi`` finds each document's
likeliest labels. Both work on all documents at once, one line position after another.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Weights:
    """Line scores are features times ``emit`` (features, 2); ``move`` scores neighbouring labels."""

    emit: np.ndarray
    move: np.ndarray


def by_position(offsets: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Documents with the longest first, and for each line position the rows that have it."""
    lengths = np.diff(offsets)
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = offsets[:-1][order], lengths[order]
    have = np.searchsorted(-lengths, -np.arange(int(lengths[0]) if len(lengths) else 0), side="left")
    return order, [starts[:n] + t for t, n in enumerate(have)]


def viterbi(features: np.ndarray, offsets: np.ndarray, weights: Weights) -> np.ndarray:
    """Likeliest label of every line; documents lie between neighbouring offsets."""
    scores, labels = features @ weights.emit, np.zeros(len(features), np.int8)
    _, steps = by_position(offsets)
    if not steps:
        return labels
    came = np.zeros((len(features), 2), np.int8)
    best = scores[steps[0]]
    final = best.copy()
    for at in steps[1:]:
        ways = best[: len(at), :, None] + weights.move
        came[at] = ways.argmax(axis=1)
        best = ways.max(axis=1) + scores[at]
        final[: len(at)] = best
    label = final.argmax(axis=1).astype(np.int8)
    for t in reversed(range(len(steps))):
        labels[steps[t]] = label[: len(steps[t])]
        if t:
            label[: len(steps[t])] = came[steps[t], label[: len(steps[t])]]
    return labels


def fit(features: np.ndarray, labels: np.ndarray, offsets: np.ndarray, rounds: int = 150,
        rate: float = 0.1, shrink: float = 1e-5) -> Weights:
    """Weights by gradient ascent on the mean log-likelihood of the given labels."""
    _, steps = by_position(offsets)
    n, k = features.shape
    theta = np.zeros(2 * k + 4)
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    truth = np.eye(2)[labels]
    follows = np.ones(n, bool)
    follows[offsets[:-1][np.diff(offsets) > 0]] = False
    follows = np.flatnonzero(follows)
    seen = np.concatenate([(features.T @ truth).ravel(),
                           np.einsum("ni,nj->ij", truth[follows - 1], truth[follows]).ravel()])
    for turn in range(1, rounds + 1):
        emit, move = theta[: 2 * k].reshape(k, 2), theta[2 * k:].reshape(2, 2)
        scores = features @ emit
        ahead, behind = np.zeros((n, 2)), np.zeros((n, 2))
        for before, at in zip([None, *steps], steps):
            came = 0 if before is None else np.logaddexp.reduce(ahead[before[: len(at)], :, None] + move, axis=1)
            ahead[at] = scores[at] + came
        for at, after in zip(reversed(steps[:-1]), reversed(steps[1:])):
            behind[at[: len(after)]] = np.logaddexp.reduce(
                move + (scores[after] + behind[after])[:, None, :], axis=2)
        total = np.logaddexp.reduce(ahead + behind, axis=1)
        single = np.exp(ahead + behind - total[:, None])
        pairs = np.exp(ahead[follows - 1, :, None] + move + (scores + behind)[follows][:, None, :]
                       - total[follows][:, None, None])
        slope = (seen - np.concatenate([(features.T @ single).ravel(), pairs.sum(axis=0).ravel()])) / max(n, 1)
        slope -= shrink * theta
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        theta = theta + rate * (mean / (1 - 0.9**turn)) / (np.sqrt(square / (1 - 0.999**turn)) + 1e-8)
    return Weights(theta[: 2 * k].reshape(k, 2), theta[2 * k:].reshape(2, 2))


def line_labels(features: np.ndarray, labels: np.ndarray, trust: float = 1.0) -> np.ndarray:
    """Labels of single lines, where only those of their documents are known.

    Each line starts with its document's label. A model of single lines then tells which lines
    look like the other kind, and they change sides unless the evidence is weaker than
    ``trust`` (in log-odds), so a good document may hold boilerplate and a bad one content.
    """
    alone = fit(features, labels, np.arange(len(features) + 1)).emit
    return (features @ (alone[:, 1] - alone[:, 0]) + trust * (2 * labels - 1) > 0).astype(labels.dtype)
