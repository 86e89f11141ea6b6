"""A feed-forward network, trained in one Spark job by tasks that exchange their weights.

The training stage is a barrier stage: its tasks run at the same time, each on its own share of
the rows.  After every pass over their rows they gather each other's weights and go on from the
mean.  Rows never leave their task, and the driver receives only the final weights and the loss
of each iteration.  When an executor is lost, Spark starts all tasks of the stage again.
"""

from __future__ import annotations

import base64
import tempfile
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import BarrierTaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK = 65_536


@dataclass(frozen=True)
class Training:
    """Settings of a training run; ``rows_per_task`` and ``most_tasks`` decide how many tasks share the rows."""

    hidden: tuple[int, ...] = (64, 32, 16)
    penalty: float = 0.001
    learning_rate: float = 0.001
    batch: int = 128
    max_epochs: int = 300
    patience: int = 10
    held_out_percent: int = 15
    seed: int = 42
    rows_per_task: int = 16_384
    most_tasks: int = 64


class Weights:
    """All weights in one flat array, with a view of each layer's matrix and offsets."""

    def __init__(self, sizes: list[int], flat: np.ndarray | None = None):
        self.sizes = sizes
        shapes = list(zip(sizes[:-1], sizes[1:]))
        self.flat = np.zeros(sum((a + 1) * b for a, b in shapes)) if flat is None else flat
        self.layers, at = [], 0
        for a, b in shapes:
            self.layers.append((self.flat[at:at + a * b].reshape(a, b), self.flat[at + a * b:at + (a + 1) * b]))
            at += (a + 1) * b

    @classmethod
    def random(cls, sizes: list[int], seed: int) -> Weights:
        made, rng = cls(sizes), np.random.default_rng(seed)
        for matrix, _ in made.layers:
            matrix[:] = rng.normal(0.0, np.sqrt(2.0 / len(matrix)), matrix.shape)
        return made

    def outputs(self, x: np.ndarray) -> list[np.ndarray]:
        """The input and what each layer makes of it; the last one is the prediction."""
        values = [x]
        for number, (matrix, offsets) in enumerate(self.layers, 1):
            x = x @ matrix + offsets
            if number < len(self.layers):
                x = np.maximum(x, 0.0)
            values.append(x)
        return values

    def gradient(self, x: np.ndarray, y: np.ndarray, penalty: float) -> np.ndarray:
        """Slope of the mean squared error plus ``penalty`` times the squares of the matrices."""
        values, slope = self.outputs(x), Weights(self.sizes)
        back = 2.0 * (values[-1] - y[:, None]) / len(y)
        for (matrix, _), (by_matrix, by_offsets), seen in reversed(list(zip(self.layers, slope.layers, values))):
            by_matrix[:] = seen.T @ back + 2.0 * penalty * matrix
            by_offsets[:] = back.sum(axis=0)
            back = (back @ matrix.T) * (seen > 0)
        return slope.flat


def rows_on_disk(batches: Iterator[pd.DataFrame], width: int) -> np.ndarray:
    """The rows of a task as one matrix over a temporary file, so that they needn't fit in memory."""
    with tempfile.TemporaryFile() as file:
        for batch in batches:
            file.write(batch.to_numpy(dtype=np.float64).tobytes())
        file.flush()
        rows = file.tell() // (8 * width)
        return np.memmap(file, np.float64, "r", shape=(rows, width)) if rows else np.empty((0, width))


def squared_errors(weights: Weights, rows: np.ndarray) -> np.ndarray:
    """Sum of squared errors and number of rows, of the rows to fit and of those held out."""
    sums = np.zeros(4)
    for start in range(0, len(rows), CHUNK):
        part = rows[start:start + CHUNK]
        held = part[:, -1].astype(int)
        errors = (weights.outputs(part[:, :-2])[-1][:, 0] - part[:, -2]) ** 2
        sums += np.concatenate([np.bincount(held, errors, 2), np.bincount(held, minlength=2)])
    return sums


def fit_network(train: DataFrame, features: list[str], target: str, keys: list[str],
                settings: Training = Training()) -> tuple[Weights, list[float]]:
    """Train on all rows of ``train``; returns the weights and the mean loss over all rows after each iteration.

    A share of the rows, chosen by a hash of ``keys``, is held out.  Training ends when their loss
    has not improved for ``patience`` iterations, and the weights of the best one are returned.
    Without rows the curve is empty.  The session needs a free core for each task; Spark
    refuses barrier stages under dynamic allocation.
    """
    sizes = [len(features), *settings.hidden, 1]
    held = (F.pmod(F.xxhash64(*keys, F.lit(settings.seed)), F.lit(100)) < settings.held_out_percent).cast("double")
    columns = [*(F.col(f"`{name}`").cast("double").alias(f"x{i}") for i, name in enumerate(features)),
               F.col(target).cast("double").alias("y"), held.alias("held")]
    total = train.count()
    if not total:
        return Weights.random(sizes, settings.seed), []
    tasks = max(1, min(train.sparkSession.sparkContext.defaultParallelism, settings.most_tasks,
                       total // settings.rows_per_task))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        context = BarrierTaskContext.get()
        gather = context.allGather if tasks > 1 else lambda message: [message]
        rows = rows_on_disk(batches, len(features) + 2)
        fitted = np.flatnonzero(rows[:, -1] == 0)
        rng = np.random.default_rng([settings.seed, context.partitionId()])
        weights = Weights.random(sizes, settings.seed)
        mean, square, step = np.zeros_like(weights.flat), np.zeros_like(weights.flat), 0
        best, least, waited, curve = weights.flat, np.inf, 0, []
        for epoch in range(settings.max_epochs + 1):
            errors, own = squared_errors(weights, rows), Weights(sizes, weights.flat.copy())
            order = rng.permutation(fitted) if epoch < settings.max_epochs else fitted[:0]
            for start in range(0, len(order), settings.batch):
                some = rows[np.sort(order[start:start + settings.batch])]
                slope = own.gradient(some[:, :-2], some[:, -2], settings.penalty * len(some) / total)
                step += 1
                mean = 0.9 * mean + 0.1 * slope
                square = 0.999 * square + 0.001 * slope ** 2
                own.flat -= settings.learning_rate * (mean / (1 - 0.9 ** step)) / (
                    np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
            message = np.concatenate([errors, own.flat * len(fitted)])
            everyone = sum(np.frombuffer(base64.b64decode(m)) for m in gather(
                base64.b64encode(message.tobytes()).decode()))
            fit_error, held_error, n_fit, n_held = everyone[:4]
            if not n_fit:
                break
            if epoch:
                curve.append((fit_error + held_error) / (n_fit + n_held))
                loss = held_error / n_held if n_held else curve[-1]
                if loss < least - 1e-9:
                    best, least, waited = weights.flat, loss, 0
                else:
                    waited += 1
                if waited == settings.patience:
                    break
            weights = Weights(sizes, everyone[4:] / n_fit)
        if context.partitionId() == 0:
            yield pd.DataFrame({"weights": [best], "curve": [curve]})

    shares = train.select(*keys, *columns).repartition(tasks, *keys).sortWithinPartitions(*keys).drop(*keys)
    found = shares.mapInPandas(run, "weights array<double>, curve array<double>", barrier=True).collect()[0]
    return Weights(sizes, np.array(found["weights"])), found["curve"]


def predict(rows: DataFrame, features: list[str], weights: Weights, name: str = "prediction") -> DataFrame:
    """Add the network's prediction to each row."""
    sizes, flat = weights.sizes, weights.flat

    @F.pandas_udf("double")
    def score(x: pd.DataFrame) -> pd.Series:
        return pd.Series(Weights(sizes, flat).outputs(x.to_numpy(dtype=np.float64))[-1][:, 0])

    inputs = F.struct(*(F.col(f"`{f}`").cast("double").alias(f"x{i}") for i, f in enumerate(features)))
    return rows.withColumn(name, score(inputs))
