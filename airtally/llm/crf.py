"""A linear-chain conditional random field (CRF) with binary labels: good and bad.

A label sequence's score is the sum of the emissions at good positions, plus `coupling` per pair of equal adjacent labels.
With binary labels, each forward or backward message is a single log-odds value, so long chains cannot overflow.
"""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

import numpy as np

from airtally.llm.arrays import lengths_to_offsets

_MAX_STEPS = 150
_TOLERANCE = 1e-6


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


class ChainBatch:
    """A batch of concatenated chains, processed with one vectorized operation per position."""

    def __init__(self, lengths: np.ndarray):
        longest_first = np.argsort(-lengths, kind="stable")
        offsets = lengths_to_offsets(lengths)
        self._ends = {
            1: offsets[:-1][longest_first],
            -1: offsets[1:][longest_first] - 1,
        }
        # Number of chains still active at each step, starting from the second position.
        self._running = np.searchsorted(
            -lengths[longest_first], -np.arange(1, lengths.max(initial=0))
        ).tolist()

    def messages(
        self, emissions: np.ndarray, coupling: float, direction: int
    ) -> np.ndarray:
        """Compute the forward (direction 1) or backward (-1) message at each position, as log-odds of the good label."""
        messages = np.zeros(len(emissions))
        for step, n_active in enumerate(self._running):
            idx = self._ends[direction][:n_active] + step * direction
            belief = emissions[idx] + messages[idx]
            messages[idx + direction] = np.logaddexp(
                belief + coupling, 0
            ) - np.logaddexp(belief, coupling)
        return messages

    def pull_back(
        self,
        grad_messages: np.ndarray,
        beliefs: np.ndarray,
        coupling: float,
        direction: int,
    ) -> tuple[np.ndarray, float]:
        """Backpropagate the loss gradient from the messages to the emissions and the coupling.

        `beliefs` is the sum of the emissions and the messages for `direction`.
        """
        prob_given_good = _sigmoid(beliefs + coupling)
        prob_given_bad = _sigmoid(beliefs - coupling)
        local_grad = prob_given_good - prob_given_bad
        grad_outgoing = np.zeros(len(grad_messages))
        for step, n_active in reversed(list(enumerate(self._running))):
            idx = self._ends[direction][:n_active] + (step + 1) * direction
            grad_outgoing[idx - direction] = (
                grad_messages[idx] + grad_outgoing[idx] * local_grad[idx]
            )
        return grad_outgoing * local_grad, grad_outgoing @ (
            prob_given_good + prob_given_bad - 1
        )


@dataclass(frozen=True)
class ChainCrf:
    """A linear-chain CRF whose emission scores are `features @ weights`."""

    weights: np.ndarray
    coupling: float

    def marginals(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Compute the marginal probability of the good label at each position using the forward-backward algorithm."""
        chains = ChainBatch(lengths)
        emissions = features @ self.weights
        return _sigmoid(
            emissions
            + sum(
                chains.messages(emissions, self.coupling, direction)
                for direction in (1, -1)
            )
        )

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        lengths: np.ndarray,
        labels: np.ndarray,
        sample_weight: np.ndarray,
        penalty: float,
    ) -> Self:
        """Fit the model by maximizing the weighted marginal log-likelihood of `labels`, where true means good."""
        parameters = _minimize_lbfgs(
            make_marginal_loss(features, lengths, labels, sample_weight, penalty),
            features.shape[1] + 1,
        )
        return cls(parameters[:-1], float(parameters[-1]))


def make_marginal_loss(
    features: np.ndarray,
    lengths: np.ndarray,
    labels: np.ndarray,
    sample_weight: np.ndarray,
    penalty: float,
) -> Callable[[np.ndarray], tuple[float, np.ndarray]]:
    """Return a function that maps `[*weights, coupling]` to the loss and its gradient, with an L2 `penalty`.

    The loss is from Kakade, Teh and Roweis, "An alternate objective function for Markovian fields" (2002). Unlike the
    full-sequence likelihood, it does not push the coupling to infinity when every chain has a constant label.
    """
    chains = ChainBatch(lengths)

    def loss_and_grad(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        emissions = features @ parameters[:-1]
        coupling = parameters[-1]
        messages = {
            direction: chains.messages(emissions, coupling, direction)
            for direction in (1, -1)
        }
        log_odds = emissions + sum(messages.values())
        grad_log_odds = sample_weight * (_sigmoid(log_odds) - labels)
        grads = [
            chains.pull_back(
                grad_log_odds, emissions + messages[direction], coupling, direction
            )
            for direction in messages
        ]
        grad_emissions, grad_coupling = map(sum, zip(*grads))
        loss = (
            sample_weight @ (np.logaddexp(log_odds, 0) - labels * log_odds)
            + penalty / 2 * parameters @ parameters
        )
        return (
            loss,
            np.append((grad_log_odds + grad_emissions) @ features, grad_coupling)
            + penalty * parameters,
        )

    return loss_and_grad


def _minimize_lbfgs(
    loss_and_grad: Callable[[np.ndarray], tuple[float, np.ndarray]], n_params: int
) -> np.ndarray:
    """Minimize the loss with L-BFGS and a backtracking (Armijo) line search, starting from zero."""
    parameters = np.zeros(n_params)
    history = deque(maxlen=20)
    loss, gradient = loss_and_grad(parameters)
    for _ in range(_MAX_STEPS):
        step, alphas = -gradient, []
        for param_delta, grad_delta in reversed(history):
            alphas.append(param_delta @ step / (param_delta @ grad_delta))
            step = step - alphas[-1] * grad_delta
        if history:
            param_delta, grad_delta = history[-1]
            step = step * (param_delta @ grad_delta) / (grad_delta @ grad_delta)
        else:
            step = step / max(np.linalg.norm(gradient), 1)
        for (param_delta, grad_delta), alpha in zip(history, reversed(alphas)):
            step = (
                step
                + (alpha - grad_delta @ step / (param_delta @ grad_delta)) * param_delta
            )

        while (trial := loss_and_grad(parameters + step))[
            0
        ] > loss + 1e-4 * gradient @ step + 1e-12:
            step = step / 2
        if step @ (trial[1] - gradient) > 1e-12:
            history.append((step, trial[1] - gradient))
        parameters, improvement, (loss, gradient) = (
            parameters + step,
            loss - trial[0],
            trial,
        )
        if improvement <= _TOLERANCE * loss:
            break
    return parameters
