"""Brute-force reference implementations used to check the library's results."""

import json
import math
import re
from fractions import Fraction

import numpy as np


def _reject_constant(constant):
    raise ValueError(constant)


def _replace_lone_surrogates(value):
    """Replace lone surrogates with question marks. Python strings allow them, but UTF-8 does not."""
    if isinstance(value, dict):
        return {
            _replace_lone_surrogates(key): _replace_lone_surrogates(item)
            for key, item in value.items()
        }
    if isinstance(value, list):
        return [_replace_lone_surrogates(item) for item in value]
    return value.encode(errors="replace").decode() if isinstance(value, str) else value


def parse_strict_json(text: str):
    """Parse strict JSON, representing each number as a one-element tuple of its source text."""
    return _replace_lone_surrogates(
        json.loads(
            text,
            parse_int=lambda n: (n,),
            parse_float=lambda n: (n,),
            parse_constant=_reject_constant,
        )
    )


def is_json(text: str) -> bool:
    try:
        parse_strict_json(text)
    except ValueError:
        return False
    return True


def field(payload: str | None, path: str):
    """Return the field at ``path``: text for a scalar, or the parsed value for an object or array."""
    value = parse_strict_json(payload) if payload and is_json(payload) else None
    for key in path.split("."):
        value = value.get(key) if isinstance(value, dict) else None
    if isinstance(value, bool):
        return json.dumps(value)
    return value[0] if isinstance(value, tuple) else value


def number(text) -> float | None:
    is_number = isinstance(text, str) and re.fullmatch(
        r"-?(0|[1-9]\d*)(\.\d+)?([eE][-+]?\d+)?", text
    )
    return float(text) if is_number and math.isfinite(float(text)) else None


def canonicalize_json(payload: str | None) -> str | None:
    """Serialize JSON in canonical form so that equivalent payloads compare equal."""
    value = None if payload is None else json.loads(payload)
    return None if value is None else json.dumps(value, sort_keys=True)


def find_components(edges) -> list[set]:
    components = []
    for edge in map(set, edges):
        components = [c for c in components if not c & edge] + [
            edge.union(*(c for c in components if c & edge))
        ]
    return components


def sigma_clip(values: list[float]) -> tuple[int, int, float, float]:
    """Apply 3-sigma clipping with exact arithmetic. Return (inlier count, passes, mean, standard deviation)."""
    remaining, passes = [Fraction(str(value)) for value in values], 0
    while True:
        mean = sum(remaining) / len(remaining)
        variance = sum((value - mean) ** 2 for value in remaining) / len(remaining)
        inliers = [value for value in remaining if (value - mean) ** 2 <= 9 * variance]
        if inliers == remaining:
            return len(remaining), passes, float(mean), math.sqrt(variance)
        remaining, passes = inliers, passes + 1


def logistic_fit(groups: list[tuple[float, int, int]]):
    """Return the logistic function fitted to (predictor, trials, successes) groups by Newton's method."""
    predictor, trials, successes = np.array(groups, float).T
    design, weights = np.column_stack([np.ones_like(predictor), predictor]), np.zeros(2)
    for _ in range(50):
        probability = 1 / (1 + np.exp(-design @ weights))
        hessian = design.T @ (
            design * (trials * probability * (1 - probability))[:, None]
        )
        weights += np.linalg.solve(
            hessian, design.T @ (successes - trials * probability)
        )
    return lambda value: 1 / (1 + math.exp(-weights[0] - weights[1] * value))


def is_stable_clustering(rows: list[tuple]) -> bool:
    """Return whether each (x, y, z, weight, cluster) row is closest to its own cluster's centroid in log space."""
    data = np.array(rows, float)
    points = np.log10(data[:, :3])
    weights = data[:, 3]
    labels = data[:, 4].astype(int)
    centroids = np.array(
        [
            np.average(points[labels == c], 0, weights[labels == c])
            for c in range(labels.max() + 1)
        ]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    return bool(
        np.all(
            distances[np.arange(len(points)), labels] <= distances.min(axis=1) + 1e-6
        )
    )
