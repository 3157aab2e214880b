"""The training objective and weight table layout for linear models."""

from typing import Literal, NamedTuple

INTERCEPT_INDEX = -1


class Objective(NamedTuple):
    """Regularized loss: `c` times the summed loss, plus the sum of |w| (`l1`) or half the sum of w^2 (`l2`).

    The intercept, stored at `INTERCEPT_INDEX`, is not penalized.
    """

    loss: Literal["logistic", "hinge"]
    penalty: Literal["l1", "l2"]
    c: float
