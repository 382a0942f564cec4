"""Sample per-dish table counts in a Pitman-Yor Chinese restaurant process.

Predictions depend on a seating arrangement only through its table counts. The arrangements of a dish's ``c``
customers at ``t`` tables have total weight ``S(c, t) * x**t``, where ``S`` is the generalised Stirling number
for the discount and ``x`` is the new-table weight (Buntine and Hutter, "A Bayesian view of the
Poisson-Dirichlet process", 2010). Sampling ``t`` by this weight reseats all the dish's customers in one Gibbs step.
"""

from itertools import pairwise

import numpy as np

from dealflow.llm.batches import find_run_boundaries

# Sampling is exact up to this many customers. Larger counts use a binomial with the same mean and variance.
EXACT_CUSTOMERS = 1024


def sample_table_counts(
    customers: np.ndarray,
    weights: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample a table count between 1 and ``customers`` for each dish, given the new-table ``weights``."""
    weights = np.maximum(weights, np.finfo(float).tiny)
    table_counts = np.ones_like(customers)
    use_approx = customers > EXACT_CUSTOMERS
    table_counts[use_approx] = _sample_by_moments(
        customers[use_approx], weights[use_approx], discount, rng
    )

    dishes = np.flatnonzero((customers > 1) & ~use_approx)
    dishes = dishes[np.argsort(customers[dishes].astype(np.uint16), kind="stable")]
    log_stirling = np.zeros(1)
    for start, stop in pairwise(find_run_boundaries(customers[dishes])):
        group = dishes[start:stop]
        while len(log_stirling) < customers[group[0]]:
            log_stirling = _next_log_stirling_row(log_stirling, discount)
        log_mass = log_stirling[:, None] + np.outer(
            np.arange(len(log_stirling)), np.log(weights[group])
        )
        cumulative_mass = np.exp(log_mass - log_mass.max(axis=0)).cumsum(axis=0)
        table_counts[group] += (
            cumulative_mass < cumulative_mass[-1] * rng.random(len(group))
        ).sum(axis=0)
    return table_counts


def _next_log_stirling_row(log_stirling: np.ndarray, discount: float) -> np.ndarray:
    """Compute ``log S(c + 1, 1..c + 1)`` from ``log S(c, 1..c)``: the next customer joins a table or opens one."""
    n_customers = len(log_stirling)
    log_join_mass = log_stirling + np.log(
        n_customers - discount * np.arange(1, n_customers + 1)
    )
    return np.logaddexp(
        np.append(log_join_mass, -np.inf), np.append(-np.inf, log_stirling)
    )


def _sample_by_moments(
    customers: np.ndarray,
    weights: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample table counts from a moment-matched binomial, in constant time per dish.

    The total weight of all seatings is the coefficient of ``z**(c - 1)`` in ``(1 - z)**(d - 1) * exp(rate(z))``,
    with ``rate(z) = x * (1 - (1 - z)**d) / d``. Under that Cauchy integral, the number of tables beyond the first
    is Poisson with mean ``rate(z)``, so its moments are also integrals, which converge quickly from the saddle point.
    """
    other_customers = customers[:, None] - 1
    weights = weights[:, None]
    log_saddle, width = _find_saddle_point(other_customers, weights, discount)
    ray = np.exp(0.6j * np.pi + np.linspace(-12, 7, 256))
    log_z = log_saddle - width * ray
    log_1mz = np.log(-np.expm1(log_z))
    rate = -np.expm1(discount * log_1mz) * weights / discount
    exponent = np.where(
        log_z.imag > -np.pi,
        (discount - 1) * log_1mz + rate - other_customers * log_z,
        -np.inf,
    )
    density = ray * np.exp(exponent - exponent[:, :1].real)

    def expectation(values: np.ndarray) -> np.ndarray:
        return (density * values).imag.sum(axis=1) / density.imag.sum(axis=1)

    mean = np.maximum(expectation(rate), np.finfo(float).tiny)
    success_prob = np.clip(-expectation((rate - mean[:, None]) ** 2) / mean, 1e-9, 1)
    trials = np.clip(np.rint(mean / success_prob), 1, 2**53).astype(np.int64)
    return np.minimum(1 + rng.binomial(trials, np.minimum(mean / trials, 1)), customers)


def _find_saddle_point(
    other_customers: np.ndarray, weights: np.ndarray, discount: float
) -> tuple[np.ndarray, np.ndarray]:
    """Bisect for the ``log z`` where the expected count is ``other_customers``; return it and the peak width there."""
    low = np.full(other_customers.shape, -700.0)
    high = np.zeros(other_customers.shape)
    for _ in range(64):
        mid = (low + high) / 2
        one_minus_z, z = np.exp(mid), -np.expm1(mid)
        at_first_table = (1 - discount) * z / one_minus_z
        at_other_tables = weights * z * one_minus_z ** (discount - 1)
        exceeds_target = at_first_table + at_other_tables > other_customers
        low = np.where(exceeds_target, mid, low)
        high = np.where(exceeds_target, high, mid)
    return (
        np.log(z),
        (
            other_customers
            + z / one_minus_z * (at_first_table + (1 - discount) * at_other_tables)
        )
        ** -0.5,
    )
