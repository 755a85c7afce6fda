"""Shared utilities for binary classifiers: stratified sampling of labelled texts and probability calibration."""

from __future__ import annotations

import operator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonepress.session import stage


@dataclass(frozen=True)
class LabelledSample:
    """A training sample whose ``rows`` have ``doc_id``, ``label`` and ``text`` columns.

    ``sizes`` and ``population`` are the per-label counts in the sample and in the full dataset, respectively.
    """

    rows: DataFrame
    sizes: tuple[int, int]
    population: tuple[float, float]

    @property
    def prior(self) -> float:
        """The fraction of label 1 in the full dataset, Laplace-smoothed so that it is 0.5 for an empty dataset."""
        return (self.population[1] + 1) / (sum(self.population) + 2)

    def narrowed_to(self, subset: DataFrame) -> LabelledSample:
        """Restrict the sample to ``subset``, scaling each label's population count by the fraction retained."""
        subset = stage(subset.select(self.rows.columns))
        sizes = _count_labels(subset)
        fractions = (
            size / max(original_size, 1)
            for size, original_size in zip(sizes, self.sizes, strict=True)
        )
        return LabelledSample(
            subset, sizes, tuple(map(operator.mul, self.population, fractions))
        )


def _count_labels(df: DataFrame) -> tuple[int, int]:
    counts = dict(df.groupBy("label").count().collect())
    return counts.get(0, 0), counts.get(1, 0)


def sample_by_label(
    documents: DataFrame, labels: DataFrame, label_col: str, per_class: int
) -> LabelledSample:
    """Sample up to ``per_class`` full documents for each of labels 0 and 1, selected by a hash of ``doc_id``.

    Null labels, conflicting labels and labels with no matching document are ignored. Rows with the same ID are
    deduplicated by keeping the lexicographically smallest text. Only IDs are shuffled to select the sample.
    """
    valid_labels = stage(
        labels.select("doc_id", F.col(label_col).cast("int").alias("label"))
        .filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter("label = highest")
        .join(documents.select("doc_id").distinct(), "doc_id")
        .select("doc_id", "label")
    )
    population = _count_labels(valid_labels)
    negatives, positives = (
        valid_labels.filter(f"label = {n}")
        .orderBy(F.xxhash64("doc_id"))
        .limit(per_class)
        for n in (0, 1)
    )
    sample = (
        documents.select(
            "doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
        )
        .join(F.broadcast(negatives.union(positives)), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
    )
    return LabelledSample(
        stage(sample),
        (min(population[0], per_class), min(population[1], per_class)),
        population,
    )


@dataclass(frozen=True)
class Calibration:
    """Platt scaling: a sigmoid that maps a classifier's margin to the probability of label 1."""

    slope: float
    offset: float

    def __call__(self, margins: np.ndarray) -> np.ndarray:
        return 0.5 + 0.5 * np.tanh((self.slope * margins + self.offset) / 2)

    @classmethod
    def constant(cls, prior: float) -> Calibration:
        return cls(0.0, float(np.log(prior / (1 - prior))))

    @classmethod
    def fit(cls, margins: np.ndarray, labels: np.ndarray, prior: float) -> Calibration:
        """Fit to margins from both classes, then adjust the offset from the sample's class balance to ``prior``."""
        n_negative, n_positive = np.bincount(labels, minlength=2)
        targets = np.where(
            labels == 1, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
        )
        features = np.column_stack([margins, np.ones(len(margins))])
        params = np.zeros(2)
        for _ in range(100):
            probs = cls(*params)(margins)
            hessian = features.T * (probs * (1 - probs)) @ features + 1e-6 * np.eye(2)
            params -= 0.5 * np.linalg.solve(hessian, features.T @ (probs - targets))
        return cls(
            float(params[0]),
            float(
                params[1] + cls.constant(prior).offset - np.log(n_positive / n_negative)
            ),
        )
