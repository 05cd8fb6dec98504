"""Language identification by hierarchical discrimination.

A text's language family is predicted first. Within that family, one-versus-one linear support
vector machines then separate the closely related languages, each trained on just its two.
Where there are many families, the family itself is found in steps, down the tree of ``families``.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import broadcast, coalesce, col, lit, xxhash64
from pyspark.sql.types import StructType

from shelfcast.llm.batches import (
    add_kernel_columns,
    column,
    group_bounds,
    map_groups,
    broadcast_model,
)
from shelfcast.llm.families import (
    LANGUAGE_FAMILIES,
    MAX_CLASSES,
    LanguageNode,
    build_language_tree,
    expand_to_classes,
    group_by_family,
)
from shelfcast.llm.fitting import MAX_LABELS, PlattCalibrator, sample_per_label
from shelfcast.llm.words import concat_utf8
from shelfcast.operators.ranking import top_k
from shelfcast.operators.rows import repartition_for_parallelism
from shelfcast.sources.outputs import create_single_partition_df

UNDETERMINED = "und"

NGRAM_BYTES = (2, 3, 4)
FEATURE_BITS = 12
LETTER = r"\p{L}"

# Never part of UTF-8, so it can pad the start of a text.
PADDING = 0xFF

# The languages on either side of a machine.
ClassPair = tuple[tuple[str, ...], tuple[str, ...]]


@dataclass(frozen=True)
class OneVsOneClassifier:
    """Chooses among classes by a calibrated linear machine for every pair of them."""

    classes: tuple[str, ...]
    weights: tuple[np.ndarray, ...]
    sigmoids: tuple[PlattCalibrator, ...]

    def decide(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each row's class with the most wins, and its probability against its closest rival."""
        wins = np.zeros((len(self.classes), len(features)))
        closest = np.ones_like(wins)
        pairs = combinations(range(len(self.classes)), 2)
        for pair, weights, sigmoid in zip(pairs, self.weights, self.sigmoids):
            first = sigmoid(np.einsum("ij,j->i", features, weights).astype(np.float64))
            for side, probability in zip(pair, (first, 1 - first)):
                wins[side] += probability > 0.5
                closest[side] = np.minimum(closest[side], probability)
        winners = (wins + closest / 2).argmax(axis=0)
        return winners, closest[winners, np.arange(len(features))]


@dataclass(frozen=True)
class LanguageModel:
    """A tournament among the families, and for each family one among its languages.

    In the place of a family there may be a group of them, which has a model of its own.
    """

    families: OneVsOneClassifier
    languages: tuple[OneVsOneClassifier | LanguageModel, ...]

    def predict(self, texts: pa.Array, has_letter: np.ndarray) -> list[np.ndarray]:
        """The family, language and score of each text."""
        families, languages = np.full((2, len(texts)), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            found = self._descend(
                _extract_features(texts), np.flatnonzero(has_letter), 1.0
            )
            for rows, *verdicts in found:
                families[rows], languages[rows], scores[rows] = verdicts
        return [families, languages, scores]

    def _descend(
        self, features: np.ndarray, rows: np.ndarray, so_far: np.ndarray | float
    ) -> Iterator[tuple]:
        """For each family that is chosen: its rows, its name, and their languages and scores."""
        chosen, scores = self.families.decide(features[rows])
        for place in np.unique(chosen):
            own = rows[chosen == place]
            below = self.languages[place]
            reached = (so_far * scores)[chosen == place]
            if isinstance(below, LanguageModel):
                yield from below._descend(features, own, reached)
            else:
                winners, within = below.decide(features[own])
                languages = np.array(below.classes, object)[winners]
                yield own, self.families.classes[place], languages, reached * within


def train_language_model(
    docs: DataFrame,
    *,
    sample_size: int = 1000,
    cost: float = 10.0,
    families: Mapping[str, Sequence[str]] = LANGUAGE_FAMILIES,
    max_labels: int = MAX_LABELS,
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageModel:
    """Fit every machine in a task, on at most ``sample_size`` whole texts of each side.

    A label that ``families`` does not list is a family of its own if that makes four at most.
    Otherwise such labels are clustered into families, and the families into groups. More than
    ``max_labels`` labels raise a ``ValueError``, as the column then hardly holds languages.

    Rows with a null or 'und' language or without a letter are ignored, and repeated texts count
    once. With nothing to learn from, the model answers 'und' for every text.
    """
    labelled = docs.select(
        column(lang_col).alias("label"), column(text_col).alias("text")
    ).filter((col("label") != UNDETERMINED) & col("text").rlike(LETTER))
    sample, counts = sample_per_label(labelled, sample_size, max_labels=max_labels)

    def featurize(texts: pa.Array) -> list:
        return [[row.tobytes() for row in _extract_features(texts).astype(np.float16)]]

    examples = add_kernel_columns(
        sample, [col("text")], featurize, "features binary"
    ).drop("text")
    branches = group_by_family(list(counts), families)
    if len(branches) > MAX_CLASSES:
        branches = [
            build_language_tree(branches, _compute_centroids(examples, len(counts)))
        ]
    duels = list(_required_class_pairs(branches))
    machines = _fit_pairwise_svms(examples, duels, sample_size, cost) if duels else []
    return _assemble_model(branches, dict(zip(duels, machines)))


def identify_language(
    docs: DataFrame, model: LanguageModel, *, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_family``, ``lang_pred`` and ``lang_score``, from the whole text and nothing else.

    The score is the family's probability times the language's within it. A text that is null or
    has no letter is 'und' with score 0. Equal votes go to the class with the safer closest duel,
    and then to the first in alphabetical order. Texts of any length count in full, repeated rows
    are judged alike, input columns of the three names are replaced, and no rows give none.
    """
    shared = broadcast_model(docs, model)

    def predict_language(texts: pa.Array, has_letter: pa.Array) -> list:
        return shared.value.predict(texts, has_letter.to_numpy(zero_copy_only=False))

    text = column(text_col)
    inputs = [text, coalesce(text.rlike(LETTER), lit(False))]
    schema = "lang_family string, lang_pred string, lang_score double"
    return add_kernel_columns(
        repartition_for_parallelism(docs), inputs, predict_language, schema
    )


def _extract_features(texts: pa.Array) -> np.ndarray:
    """The square roots of each text's shares of hashed byte n-grams: a vector of length one."""
    data, bounds = concat_utf8(pc.utf8_lower(texts), lead=bytes([PADDING] * 3) + b" ")
    blanking = bytes(
        n if n >= 128 or chr(n).isalpha() else ord(" ") for n in range(256)
    )
    symbols = np.frombuffer(data.translate(blanking), np.uint8)
    blank = symbols == ord(" ")
    kept = np.append(True, ~(blank[1:] & blank[:-1]))
    sizes = np.add.reduceat(kept, bounds[:-1], dtype=np.int64) - 3
    symbols = symbols[kept]

    last_four = np.ndarray(len(symbols) - 3, "<u4", symbols, strides=(1,))[
        symbols[3:] != PADDING
    ]
    row_starts = np.repeat(np.arange(len(texts)) << FEATURE_BITS, sizes)
    counts = np.zeros(len(texts) << FEATURE_BITS, np.float32)
    for n in NGRAM_BYTES:
        hashed = (last_four >> 8 * (4 - n)) * np.uint32(0x9E3779B1) >> 32 - FEATURE_BITS
        counts += np.bincount(row_starts + hashed, minlength=len(counts))
    return np.sqrt(counts.reshape(len(texts), -1) / sizes[:, None].astype(np.float32))


def _compute_centroids(examples: DataFrame, n_labels: int) -> dict[str, np.ndarray]:
    """The mean features of each label's sample."""

    def average(keys: pa.Array, labels: pa.Array, features: pa.Array) -> Iterator[list]:
        for first, end in pairwise(group_bounds(keys.to_numpy())):
            centre = _unpack_features(features, range(first, end)).mean(
                axis=0, dtype=np.float64
            )
            yield [labels.take([first]), [centre.tobytes()]]

    keyed = examples.select(xxhash64("label").alias("key"), "label", "features")
    rows = map_groups(
        keyed, ["key"], average, "label string, centre binary", n_labels
    ).collect()
    return {label: np.frombuffer(centre) for label, centre in rows}


def _leaf_nodes(family: LanguageNode) -> list[LanguageNode]:
    return [LanguageNode((language,)) for language in family.languages]


def _class_pairs(classes: Sequence[LanguageNode]) -> Iterator[ClassPair]:
    return combinations([own.languages for own in classes], 2)


def _required_class_pairs(branches: Sequence[LanguageNode]) -> Iterator[ClassPair]:
    """The two sides of every machine that it takes to choose a language of the branches."""
    yield from _class_pairs(classes := expand_to_classes(branches))
    for own in classes:
        yield from (
            _required_class_pairs([own])
            if own.parts
            else _class_pairs(_leaf_nodes(own))
        )


def _assemble_model(
    branches: Sequence[LanguageNode], machines: Mapping[ClassPair, Row]
) -> LanguageModel:
    def tournament(classes: Sequence[LanguageNode]) -> OneVsOneClassifier:
        own = [machines[duel] for duel in _class_pairs(classes)]
        weights = tuple(np.frombuffer(row.weights, np.float32) for row in own)
        sigmoids = tuple(PlattCalibrator((row.slope,), row.intercept) for row in own)
        return OneVsOneClassifier(
            tuple(each.name for each in classes), weights, sigmoids
        )

    def below(branch: LanguageNode) -> OneVsOneClassifier | LanguageModel:
        return (
            _assemble_model([branch], machines)
            if branch.parts
            else tournament(_leaf_nodes(branch))
        )

    classes = expand_to_classes(branches)
    return LanguageModel(tournament(classes), tuple(map(below, classes)))


def _fit_pairwise_svms(
    examples: DataFrame, duels: Sequence[ClassPair], size: int, cost: float
) -> list[Row]:
    """For each duel of two sets of languages, a machine that is positive for the first set."""

    def fit_machines(*columns: pa.Array) -> Iterator[list]:
        numbers, sides, positions = (
            own.to_numpy(zero_copy_only=False) for own in columns[:-1]
        )
        for first, end in pairwise(group_bounds(numbers)):
            rows = first + np.lexsort((positions[first:end], sides[first:end]))
            features = _unpack_features(columns[-1], rows)
            positive = sides[rows]
            weights = _fit_svm(features, np.where(positive, 1.0, -1.0), cost)
            sigmoid = PlattCalibrator.fit([features @ weights], positive)
            yield [
                [numbers[first]],
                [weights.tobytes()],
                sigmoid.slopes,
                [sigmoid.intercept],
            ]

    sides = [
        (number, side == 0, language)
        for number, duel in enumerate(duels)
        for side, languages in enumerate(duel)
        for language in languages
    ]
    schema = StructType.fromDDL("duel int, positive boolean, label string")
    roles = create_single_partition_df(examples.sparkSession, sides, schema)
    entered = examples.withColumnRenamed("position", "draw").join(
        broadcast(roles), "label"
    )
    drawn = top_k(entered, ["duel", "positive"], ["draw", "label"], size)
    machines = map_groups(
        drawn.select("duel", "positive", "position", "features"),
        ["duel"],
        fit_machines,
        "duel int, weights binary, slope double, intercept double",
        len(duels),
    )
    return sorted(machines.collect(), key=lambda row: row.duel)


def _unpack_features(packed: pa.Array, rows: Sequence[int]) -> np.ndarray:
    """Some rows' features as a matrix, without any other copy of that size."""
    features = np.empty((len(rows), 1 << FEATURE_BITS), np.float32)
    for place, row in enumerate(rows):
        features[place] = np.frombuffer(packed[row].as_buffer(), np.float16)
    return features


def _fit_svm(features: np.ndarray, signs: np.ndarray, cost: float) -> np.ndarray:
    """A linear SVM with squared hinge loss, by dual coordinate descent (Hsieh et al., 2008)."""
    weights = np.zeros(features.shape[1], np.float32)
    duals = np.zeros(len(signs))
    ridge = 1 / (2 * cost)
    curvatures = np.einsum("ij,ij->i", features, features) + ridge
    random = np.random.default_rng(0)
    for _ in range(100):
        largest_step = 0.0
        for row in random.permutation(len(signs)):
            gradient = signs[row] * (features[row] @ weights) - 1 + ridge * duals[row]
            step = max(-gradient / curvatures[row], -duals[row])
            if step:
                duals[row] += step
                weights += np.float32(step * signs[row]) * features[row]
                largest_step = max(largest_step, abs(step))
        if largest_step < 1e-2:
            break
    return weights
