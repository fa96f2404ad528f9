"""Fit many logistic regressions jointly, keeping their gradients on the executors.

MLlib collects a full gradient to the driver for every step of every model. Here all models share
each pass over the training data. Gradients are reduced by model, and the optimizer step runs in the
task that holds them. Scaling, initialization and optimizer steps match MLlib, so the weights are
the same. Only the final weights are collected.
"""

import math
from collections.abc import Generator, Iterable, Iterator, Mapping
from functools import reduce
from itertools import chain, islice
from operator import add, itemgetter
from typing import NamedTuple

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from threadmood.functions.descent import minimise, dot

# Target sizes: examples per task, examples per block, and total model weights per task.
_ROWS_PER_TASK = 250_000
_ROWS_PER_PIECE = 20_000
_WEIGHTS_PER_TASK = 1 << 20


class RegressionSpec(NamedTuple):
    """Settings for one model. ``signed_weight`` is SQL for the sample weight, negated for label 0."""

    signed_weight: str
    examples: int
    positives: int
    variance_divisor: float
    strength: float
    max_iterations: int
    tolerance: float
    term_mask: np.ndarray | None


class _ExampleBlock(NamedTuple):
    """Sparse examples. ``places`` holds each example's term indices, then the intercept index."""

    places: np.ndarray
    lengths: np.ndarray
    signed_weights: dict[str, np.ndarray]


def fit_jointly(
    features_df: DataFrame, specs: Mapping[int, RegressionSpec], terms: int
) -> dict[int, np.ndarray]:
    """Fit each regression on the binary ``features`` and return its weights, intercept last."""
    sc = features_df.sparkSession.sparkContext
    persisted_rdds = []
    broadcast_specs = sc.broadcast(dict(specs))
    min_partitions = math.ceil(len(specs) * terms / _WEIGHTS_PER_TASK)
    num_partitions = min(len(specs), max(min_partitions, sc.defaultParallelism))

    def persist(rdd: RDD) -> RDD:
        persisted_rdds.append(rdd.persist(StorageLevel.MEMORY_AND_DISK))
        return rdd

    def evaluate_block(
        pair: tuple[list, _ExampleBlock],
    ) -> Iterator[tuple[int, np.ndarray]]:
        model_states, block = pair
        indices = block.places.astype(np.intp)
        for key, weights, is_final in model_states:
            if not is_final:
                signed_weights = block.signed_weights[
                    broadcast_specs.value[key].signed_weight
                ]
                yield key, _compute_gradient_and_loss(
                    indices, block.lengths, signed_weights, weights, terms
                )

    def step_optimizers(models: Iterable[tuple[int, Iterable]]) -> list[list]:
        histories = (
            (key, sorted(history, key=itemgetter(0))) for key, history in models
        )
        return [
            [
                (key, *_replay_optimizer(broadcast_specs.value[key], history))
                for key, history in histories
            ]
        ]

    try:
        blocks = persist(_build_example_blocks(features_df, specs.values(), terms))
        passes = []
        states = sc.parallelize(
            [(key, None, False) for key in specs], num_partitions
        ).glom()
        while not passes or not all(states.flatMap(iter).map(itemgetter(2)).collect()):
            sums = (
                states.cartesian(blocks)
                .flatMap(evaluate_block)
                .reduceByKey(add, num_partitions)
            )
            passes.append(
                persist(sums.mapValues(lambda total, index=len(passes): (index, total)))
            )
            # All passes are co-partitioned, so earlier gradients are not shuffled again.
            states = persist(
                reduce(RDD.union, passes)
                .groupByKey(num_partitions)
                .mapPartitions(step_optimizers)
            )
        return {
            key: weights
            for partition in states.collect()
            for key, weights, _ in partition
        }
    finally:
        for resource in [*persisted_rdds, broadcast_specs]:
            resource.unpersist()


def _build_example_blocks(
    features_df: DataFrame, specs: Iterable[RegressionSpec], terms: int
) -> RDD:
    weight_exprs = sorted({spec.signed_weight for spec in specs})

    def to_blocks(rows: Iterator[Row]) -> Iterator[_ExampleBlock]:
        while chunk := list(islice(rows, _ROWS_PER_PIECE)):
            indices, *signed_weights = zip(*chunk)
            yield _ExampleBlock(
                np.fromiter(chain.from_iterable(indices), np.int32),
                np.fromiter(map(len, indices), np.int64),
                dict(zip(weight_exprs, np.array(signed_weights, float))),
            )

    indices_col = F.array_append(F.unwrap_udt("features")["indices"], terms)
    df = features_df.select(indices_col, *map(F.expr, weight_exprs))
    return df.repartition(
        math.ceil(features_df.count() / _ROWS_PER_TASK)
    ).rdd.mapPartitions(to_blocks)


def _compute_gradient_and_loss(
    indices: np.ndarray,
    lengths: np.ndarray,
    signed_weights: np.ndarray,
    weights: np.ndarray | None,
    terms: int,
) -> np.ndarray:
    """Return the log loss gradient with the loss appended, or term counts if ``weights`` is None."""
    if weights is None:
        return np.bincount(
            indices, np.repeat(np.abs(signed_weights), lengths), terms + 1
        )
    margins = np.sign(signed_weights) * np.add.reduceat(
        weights[indices], np.cumsum(lengths) - lengths
    )
    errors = -signed_weights * np.exp(-np.logaddexp(0, margins))
    sums = np.bincount(indices, np.repeat(errors, lengths), terms + 2)
    sums[-1] = dot(np.abs(signed_weights), np.logaddexp(0, -margins))
    return sums


def _replay_optimizer(
    spec: RegressionSpec, history: list[tuple[int, np.ndarray]]
) -> tuple[np.ndarray, bool]:
    """Replay the optimizer over the sums from all passes so far. Return ``(weights, is_final)``."""
    optimizer = _optimize_weights(spec)
    next(optimizer)
    try:
        for _, sums in history:
            weights = optimizer.send(sums)
    except StopIteration as stop:
        return stop.value, True
    return weights, False


def _optimize_weights(spec: RegressionSpec) -> Generator:
    """Minimize the loss on standardized features.

    The generator first yields None and receives the term counts. It then yields weights on the
    original feature scale and receives the summed gradient and loss at those weights.
    """
    counts = (yield None)[:-1]
    means = counts / spec.examples
    std_devs = np.sqrt(means * (spec.examples - counts) / spec.variance_divisor)
    active_mask = (std_devs > 0) & (True if spec.term_mask is None else spec.term_mask)
    scales = np.divide(1, std_devs, np.zeros_like(means), where=active_mask)

    def to_original_scale(params: np.ndarray) -> np.ndarray:
        weights = params[:-1] * scales
        return np.append(weights, params[-1] - dot(weights, means))

    log_odds = math.log(spec.positives / (spec.examples - spec.positives))
    optimizer = minimise(
        np.append(np.zeros_like(means), log_odds), spec.max_iterations, spec.tolerance
    )
    params = next(optimizer)
    try:
        while True:
            averages, scaled_weights = (
                yield to_original_scale(params)
            ) / spec.examples, params[:-1]
            gradient = (
                averages[:-2] - averages[-2] * means
            ) * scales + spec.strength * scaled_weights
            loss = averages[-1] + spec.strength / 2 * dot(
                scaled_weights, scaled_weights
            )
            params = optimizer.send((loss, np.append(gradient, averages[-2])))
    except StopIteration as stop:
        return to_original_scale(stop.value)
