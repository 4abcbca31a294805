"""The sentiment model and its training hyperparameters."""

from dataclasses import dataclass

import numpy as np

DEFAULT_NUM_FEATURES = 10_000

# Models are serialised with the tasks that use them. At 24 bytes per bucket, this caps a model at about 100 MB.
MAX_BUCKETS = 2**22


@dataclass(frozen=True, order=True)
class Hyperparameters:
    """Logistic regression hyperparameters, ordered by feature count and then by regularisation strength."""

    num_features: int = DEFAULT_NUM_FEATURES
    reg_param: float = 0.0
    elastic_net: float = 0.0
    max_iter: int = 20
    tolerance: float = 1e-6
    balanced: bool = False

    def __post_init__(self) -> None:
        validate_num_features(self.num_features)


@dataclass(frozen=True, eq=False)
class SentimentModel:
    """A linear classifier over hashed term counts, with all of its fitted parameters.

    A class's margin is its intercept plus the sum of count x ``idf`` x weight over all buckets.
    ``weights`` has one row per class. A class that can never be predicted has intercept -inf.
    ``stop_words`` are removed before hashing and default to the English list.
    Model size depends only on the feature count and stop words, not on the amount of training data.
    """

    name: str
    intercepts: np.ndarray
    idf: np.ndarray
    weights: np.ndarray
    reg_param: float = 0.0
    elastic_net: float = 0.0
    stop_words: tuple[str, ...] | None = None

    def __post_init__(self) -> None:
        validate_num_features(self.num_features)

    @property
    def num_features(self) -> int:
        """The number of hash buckets."""
        return len(self.idf)

    @property
    def is_blank(self) -> bool:
        """Whether all intercepts and weights are zero, e.g. after fitting on an empty dataset."""
        return not (self.intercepts.any() or self.weights.any())

    @property
    def effects(self) -> np.ndarray:
        """The margin contribution of a single term occurrence, per class and bucket."""
        return self.weights * self.idf


def validate_num_features(num_features: int) -> None:
    """Raise ``ValueError`` if ``num_features`` is not positive or makes the model too large to send to tasks."""
    if not 0 < num_features <= MAX_BUCKETS:
        raise ValueError(
            f"num_features must lie between 1 and {MAX_BUCKETS}, not {num_features}."
        )


BASELINE = Hyperparameters(reg_param=0.0)
TUNED = Hyperparameters(reg_param=1.0)
PRESETS = {"baseline": BASELINE, "tuned": TUNED}
