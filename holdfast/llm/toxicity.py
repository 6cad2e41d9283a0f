"""Toxicity scoring with a classifier chain (Read et al., 2011).

Each category has a logistic regression model whose features are word stem densities and the probabilities of all
earlier categories. Training uses out-of-fold probabilities: each document is held out of both feature selection and
fitting. Later models therefore weight earlier ones by their performance on unseen text.

Spark counts and selects the stems. The small models are then fitted on a bounded sample. Scoring is a single pass over
the full text of each document and needs no shuffle.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    coalesce,
    col,
    desc,
    floor,
    greatest,
    inline,
    lit,
    sequence,
    size,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from holdfast.functions.draws import uniform_draw
from holdfast.functions.text import named
from holdfast.llm.arrays import GOLDEN_RATIO_64, SPACE, fold
from holdfast.llm.documents import doc_id, text_or_empty
from holdfast.llm.runtime import Columns, map_partitions, slice_batches, make_text_udf
from holdfast.operators.joins import LookupTable
from holdfast.operators.ordering import top_n_per_group
from holdfast.sources.scratch import materialize

MAX_EXAMPLES = 10_000
N_FOLDS = 4
N_STEMS = 256
THRESHOLD = 0.5

_STEM_LENGTHS = range(3, 13)
_HASH_BITS = 22
# Smoothing term added to the word count in densities, so that one word cannot dominate a very short text.
_PRIOR_WORDS = 50
_MIN_CHI_SQUARE = 15.0
_RIDGE_PENALTY = 0.1
_FAMILY_WORDS = 5


class StemTable:
    """A vocabulary of hashed stems, indexed in ascending order."""

    def __init__(self, stems: np.ndarray) -> None:
        self.stems = stems

    @cached_property
    def _numbers(self) -> np.ndarray:
        stem_ids = np.zeros(1 << _HASH_BITS, np.min_scalar_type(len(self.stems)))
        stem_ids[self.stems] = np.arange(1, len(self.stems) + 1)
        return stem_ids

    def densities(self, texts: pa.Array) -> np.ndarray:
        """Return log(1 + occurrences per 100 words) for each text and stem."""
        rows, stems, n_words = _extract_stems(texts)
        stem_ids = self._numbers[stems]
        in_vocab = np.flatnonzero(stem_ids)
        shape = len(texts), len(self.stems)
        counts = np.bincount(
            rows[in_vocab] * shape[1] + stem_ids[in_vocab] - 1,
            minlength=shape[0] * shape[1],
        )
        return np.log1p(
            100 * counts.reshape(shape) / (n_words[:, None] + _PRIOR_WORDS),
            dtype=np.float32,
        )


@dataclass(frozen=True)
class ChainStage:
    """A logistic model with weights for the selected stem columns, earlier stages' probabilities and an intercept."""

    columns: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        columns: np.ndarray,
        densities: np.ndarray,
        prev_probs: np.ndarray,
        labels: np.ndarray,
    ) -> ChainStage:
        """Fit ridge logistic regression by Newton's method with step halving. With no positive labels it predicts 0."""
        inputs = _build_design_matrix(columns, densities, prev_probs)
        weights = np.zeros(inputs.shape[1])
        if not labels.any():
            return cls(columns, np.append(weights[:-1], -np.inf))
        ridge = np.append(
            np.full(len(weights) - 1, _RIDGE_PENALTY), _RIDGE_PENALTY / 100
        )

        def loss(trial_weights: np.ndarray) -> float:
            logits = inputs @ trial_weights
            return (
                np.sum(np.logaddexp(0, logits) - labels * logits)
                + ridge @ trial_weights**2 / 2
            )

        for _ in range(50):
            probs = _sigmoid(inputs @ weights)
            gradient = inputs.T @ (probs - labels) + ridge * weights
            scaled = inputs * np.sqrt(probs * (1 - probs))[:, None]
            step = np.linalg.solve(scaled.T @ scaled + np.diag(ridge), gradient)
            if gradient @ step < 1e-6:
                break
            current_loss = loss(weights)
            while loss(weights - step) > current_loss:
                step /= 2
            weights = weights - step
        return cls(columns, weights)

    def predict(self, densities: np.ndarray, prev_probs: np.ndarray) -> np.ndarray:
        """Return the probability of this stage's category for each text."""
        return _sigmoid(
            _build_design_matrix(self.columns, densities, prev_probs) @ self.weights
        )


@dataclass(frozen=True)
class ClassifierChain:
    """A fitted classifier chain. The last category is the overall toxicity label. Null text is scored as empty."""

    categories: tuple[str, ...]
    table: StemTable
    links: tuple[ChainStage, ...]

    def probabilities(self, texts: pa.Array) -> list[list[float]]:
        """Return the per-category probabilities for each text."""
        densities = self.table.densities(texts)
        probs = np.zeros((len(texts), 0))
        for stage in self.links:
            probs = np.column_stack((probs, stage.predict(densities, probs)))
        return probs.tolist()

    def score(self, documents: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return doc_id, ``toxic`` (the last category reaches the threshold) and each ``p_<category>`` per row.

        Scores depend only on the text, which is never truncated; null is treated as empty. Rows with null or duplicate
        ids are scored independently. Empty input gives an empty result.
        """
        scored = documents.select(doc_id(), self._scores(documents).alias("scores"))
        scores = [
            col("scores")[i].alias(f"p_{category}")
            for i, category in enumerate(self.categories)
        ]
        return scored.select(
            "doc_id", (scores[-1] >= threshold).alias("toxic"), *reversed(scores)
        )

    def drop_toxic(
        self, documents: DataFrame, threshold: float = THRESHOLD
    ) -> DataFrame:
        """Filter out the documents that ``score`` flags as toxic, preserving all columns."""
        return documents.filter(
            self._scores(documents)[len(self.links) - 1] < threshold
        )

    def _scores(self, documents: DataFrame) -> Column:
        return make_text_udf(
            documents.sparkSession, self.probabilities, "array<double>"
        )("text")


def fit_chain(
    documents: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    max_examples: int = MAX_EXAMPLES,
    n_folds: int = N_FOLDS,
    n_stems: int = N_STEMS,
) -> ClassifierChain:
    """Fit a chain over ``categories`` in the order given. ``labels`` holds doc_id and a 0/1 column per category.

    Uses at most ``max_examples`` labelled documents, sampled by id hash, and at most ``n_stems`` stems per model.
    A null label excludes the document from that category only. Duplicate labels for an id resolve to the maximum.
    Documents are deduplicated by id and by text, and null ids never match. A category with no positive examples, as
    with empty input, always has probability 0.
    """
    if not categories or n_folds < 2:
        raise ValueError("a chain needs a category and at least two folds")
    examples = _sample_training_examples(
        documents, labels, categories, max_examples, n_folds
    )
    selected_stems = _select_stems(examples, len(categories), n_folds, n_stems)
    table = StemTable(
        np.array(
            sorted({stem for stems in selected_stems.values() for stem in stems}),
            np.int64,
        )
    )

    features = map_partitions(
        examples,
        partial(_extract_features, table),
        "doc_id long, fold int, labels array<int>, densities array<float>",
    )
    sample = features.toArrow().sort_by("doc_id")
    folds = sample["fold"].to_numpy()
    targets, densities = (
        sample[name].combine_chunks().flatten().to_numpy().reshape(len(sample), width)
        for name, width in (
            ("labels", len(categories)),
            ("densities", len(table.stems)),
        )
    )

    stages = []
    prev_probs = np.zeros((len(sample), 0))
    for category, target in enumerate(targets.T):
        out_of_fold = np.zeros(len(sample))
        # Fold ``n_folds`` is empty, so holding it out fits the final model. The last stage needs no out-of-fold scores.
        for holdout_fold in range(
            0 if category + 1 < len(categories) else n_folds, n_folds + 1
        ):
            columns = np.searchsorted(
                table.stems, sorted(selected_stems[category, holdout_fold])
            )
            holdout_mask = folds == holdout_fold
            train_mask = ~holdout_mask & (target >= 0)
            stage = ChainStage.fit(
                columns,
                densities[train_mask],
                prev_probs[train_mask],
                target[train_mask],
            )
            out_of_fold[holdout_mask] = stage.predict(
                densities[holdout_mask], prev_probs[holdout_mask]
            )
        stages.append(stage)
        prev_probs = np.column_stack((prev_probs, out_of_fold))
    return ClassifierChain(tuple(categories), table, tuple(stages))


def _sample_training_examples(
    documents: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    max_examples: int,
    n_folds: int,
) -> DataFrame:
    """Return the training sample with columns doc_id, text, fold and labels (-1 for missing)."""
    label_cols = [
        coalesce(F.max((named(name).cast("double") >= 0.5).cast("int")), lit(-1))
        for name in categories
    ]
    labelled = (
        labels.groupBy(doc_id())
        .agg(array(*label_cols).alias("labels"))
        .filter(array_max("labels") >= 0)
    )
    matched = labelled.join(
        documents.select(doc_id()).distinct(), "doc_id", "left_semi"
    )
    sampled = matched.orderBy(
        uniform_draw("toxicity sample", "doc_id"), "doc_id"
    ).limit(max_examples)
    texts = LookupTable(sampled, ["doc_id"]).join(
        documents.select(doc_id(), text_or_empty())
    )
    unique_docs = texts.groupBy("doc_id", "labels").agg(F.min("text").alias("text"))

    # Deduplicate by minimum shingle hash, which exact and most near duplicates share. Otherwise a large duplicate
    # cluster would dominate stem selection and leak across folds.
    starts = sequence(lit(1), greatest(size("words") - _FAMILY_WORDS + 1, lit(1)))
    min_hash = array_min(
        transform(
            starts, lambda start: xxhash64(F.slice("words", start, _FAMILY_WORDS))
        )
    )
    deduplicated = (
        unique_docs.withColumn("words", split("text", r"\s+"))
        .groupBy(min_hash.alias("family"))
        .agg(F.min(struct("doc_id", "labels", "text")).alias("example"))
    )
    fold_no = floor(uniform_draw("toxicity fold", "family") * n_folds).cast("int")
    return materialize(deduplicated.select("example.*", fold_no.alias("fold")))


def _select_stems(
    examples: DataFrame, n_categories: int, n_folds: int, n_stems: int
) -> dict[tuple, list[int]]:
    """Select the top stems by chi-square score for each category and holdout fold."""
    counts = map_partitions(
        examples, _count_stems, "stem long, fold int, labels array<int>, n long"
    )
    models = [
        (category, holdout_fold)
        for category in range(n_categories)
        for holdout_fold in range(n_folds + 1)
    ]
    sums = [
        F.sum(
            when(
                (col("labels")[category] == label) & (col("fold") != holdout_fold),
                col("n"),
            ).otherwise(0)
        )
        .cast("double")
        .alias(f"n_{category}_{holdout_fold}_{label}")
        for category, holdout_fold in models
        for label in (0, 1)
    ]
    totals = examples.withColumn("n", lit(1)).agg(*sums).fillna(0).collect()[0]

    def score_stem(category: int, holdout_fold: int) -> Column:
        names = [f"n_{category}_{holdout_fold}_{label}" for label in (0, 1)]
        (neg_with_stem, pos_with_stem), (n_neg, n_pos) = map(col, names), (
            totals[name] for name in names
        )
        n_with_stem = neg_with_stem + pos_with_stem
        n_total = n_neg + n_pos
        excess = greatest(pos_with_stem * n_neg - neg_with_stem * n_pos, lit(0))
        chi_square = try_divide(
            excess**2 * n_total, n_with_stem * (n_total - n_with_stem) * n_neg * n_pos
        )
        score = when(pos_with_stem > 1, chi_square).alias("chi_square")
        return struct(
            lit(category).alias("category"), lit(holdout_fold).alias("left_out"), score
        )

    scored = (
        counts.groupBy("stem")
        .agg(*sums)
        .select("stem", inline(array(*[score_stem(*m) for m in models])))
    )
    significant = scored.filter(col("chi_square") >= _MIN_CHI_SQUARE)
    selected_stems = defaultdict(list)
    for row in top_n_per_group(
        significant, ["category", "left_out"], [desc("chi_square"), "stem"], n_stems
    ).collect():
        selected_stems[row.category, row.left_out].append(row.stem)
    return selected_stems


def _extract_stems(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index and hash of every stem, and the word count of each text.

    Stems are word prefixes. The trailing space counts as a character, so the whole word is also a stem.
    """
    codes, offsets = fold(texts.to_pylist())
    starts = np.flatnonzero(np.append(True, codes == SPACE))
    n_words = np.diff(np.searchsorted(starts, offsets))
    # Sort by descending length, so that words of at least a given length form a leading slice.
    lengths = np.minimum(np.diff(starts), _STEM_LENGTHS[-1]).astype(np.int8)
    order = np.argsort(-lengths, kind="stable")
    starts = starts[order]
    rows = np.repeat(np.arange(len(texts)), n_words)[order]

    hashes = np.zeros(len(order), np.uint64)
    stem_chunks = []
    for length in range(1, _STEM_LENGTHS.stop):
        n = np.count_nonzero(lengths >= length)
        hashes = (hashes[:n] + codes[length - 1 :].take(starts[:n])) * GOLDEN_RATIO_64
        if length in _STEM_LENGTHS:
            stem_chunks.append(
                (rows[:n], (hashes >> np.uint64(64 - _HASH_BITS)).view(np.int64))
            )
    return *map(np.concatenate, zip(*stem_chunks)), n_words


def _count_stems(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Count the documents containing each stem, by fold and label combination."""
    for batch in slice_batches(batches, "text", 2 * 1024 * 1024):
        labels = batch["labels"].flatten().to_numpy().reshape(len(batch), -1)
        _, first_rows, group_ids = np.unique(
            np.column_stack((batch["fold"].to_numpy(), labels)),
            axis=0,
            return_index=True,
            return_inverse=True,
        )
        rows, stems, _ = _extract_stems(batch["text"])
        rows, stems = np.divmod(
            np.unique(rows << _HASH_BITS | stems, return_counts=True)[0],
            1 << _HASH_BITS,
        )
        packed_keys, counts = np.unique(
            first_rows[group_ids][rows] << _HASH_BITS | stems, return_counts=True
        )
        rows, stems = np.divmod(packed_keys, 1 << _HASH_BITS)
        yield stems, batch["fold"].take(rows), batch["labels"].take(rows), counts


def _extract_features(
    table: StemTable, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in slice_batches(batches, "text"):
        yield batch["doc_id"], batch["fold"], batch["labels"], list(
            table.densities(batch["text"])
        )


def _build_design_matrix(
    columns: np.ndarray, densities: np.ndarray, prev_probs: np.ndarray
) -> np.ndarray:
    return np.column_stack((densities[:, columns], prev_probs, np.ones(len(densities))))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
