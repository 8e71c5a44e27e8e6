"""Win probabilities and their evaluation metrics."""

# Probabilities are clipped to this minimum to keep the log loss finite.
PROBABILITY_FLOOR = 1e-15

# The probability that ``pred`` assigned to the actual outcome, ``result``.
TRUE_OUTCOME_PROBABILITY = "if(result = 1, pred, 1 - pred)"

# 1 if the prediction is correct, else 0. A ``pred`` above 0.5 predicts a win.
IS_CORRECT_PREDICTION = "int((pred > 0.5) = (result = 1))"


def logistic(log_odds: str) -> str:
    """Return SQL that converts log odds to a probability."""
    return f"(1 / (1 + exp(-({log_odds}))))"


def log_loss(probability: str = TRUE_OUTCOME_PROBABILITY) -> str:
    """Return SQL for a row's log loss, given the probability of the true outcome. Nulls propagate."""
    return f"-ln(if({probability} < {PROBABILITY_FLOOR}, {PROBABILITY_FLOOR}, {probability}))"


def brier_score(probability: str = TRUE_OUTCOME_PROBABILITY) -> str:
    """Return SQL for a row's squared error, given the probability of the true outcome."""
    return f"pow(1 - {probability}, 2)"


def strict_mean(value: str) -> str:
    """Return SQL for a mean that is null if any value is null, so unscored rows are never hidden."""
    return f"if(count({value}) = count(*), avg({value}), NULL)"
