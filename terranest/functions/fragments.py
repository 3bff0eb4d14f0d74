"""Reusable SQL fragments for composing geometry expressions."""


def let(name: str, value: str, body: str) -> str:
    """Return SQL for ``body`` with ``name`` bound to ``value``, which is evaluated once.

    Spark does not eliminate common subexpressions inside a lambda, so an array computed there
    would otherwise be recomputed for each element.
    """
    return f"transform(array({value}), {name} -> {body})[0]"


def evaluate_once(value: str) -> str:
    """Wrap ``value`` in a generator so that Spark does not inline it into every filter that references it."""
    return f"explode(array({value}))"


def map_segments(vertices: str, body: str) -> str:
    """Return SQL that maps ``body`` over each pair of consecutive vertices ``a`` and ``b``."""
    n_segments = f"greatest(size({vertices}) - 1, 0)"
    return f"zip_with(slice({vertices}, 1, {n_segments}), slice({vertices}, 2, {n_segments}), (a, b) -> {body})"


def total(numbers: str) -> str:
    """Return SQL that sums an array of doubles."""
    return f"aggregate({numbers}, 0d, (so_far, term) -> so_far + term)"


def remove_nulls(values: str) -> str:
    """Return SQL that removes the null elements from an array."""
    return f"filter({values}, element -> element IS NOT NULL)"


def remove_consecutive_duplicates(structs: str, *fields: str) -> str:
    """Return SQL that keeps only the first of each run of consecutive structs with equal ``fields``."""
    differs_from_previous = " OR ".join(
        f"this.{field} != {structs}[i - 1].{field}" for field in fields
    )
    return f"filter({structs}, (this, i) -> i = 0 OR {differs_from_previous})"


def clamp(value: str, low: str = "0d", high: str = "1d") -> str:
    """Return SQL that clamps ``value`` to the range from ``low`` to ``high``."""
    return f"greatest({low}, least({high}, {value}))"
