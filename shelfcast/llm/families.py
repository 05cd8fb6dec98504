"""Build a hierarchy of languages, language families and groups of families.

Languages with no known family are clustered on their text features (Ward, 1963). Each decision
node in the resulting tree has only a few classes, unless a known family has more. As a result, n
languages need at most 2n pairwise classifiers, versus n^2 / 2 for a flat one-vs-one model.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np

# ISO 639-1 codes by language family.
LANGUAGE_FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "finnic": ("et", "fi"),
    "turkic": ("az", "kk", "tr", "uz"),
    "malayic": ("id", "ms"),
    "indo-aryan": ("bn", "hi", "mr", "ne", "ur"),
}

MAX_CLASSES = 4


@dataclass(frozen=True)
class LanguageNode:
    """A node in the language tree: a family if ``parts`` is empty, otherwise a group of families."""

    languages: tuple[str, ...]
    known_name: str | None = None
    parts: tuple[LanguageNode, ...] = ()

    @property
    def name(self) -> str:
        """The family name if known, otherwise the language codes joined with ``+``."""
        return self.known_name or "+".join(self.languages)


def group_by_family(
    languages: Sequence[str], families: Mapping[str, Sequence[str]]
) -> list[LanguageNode]:
    """Return one node per known family, plus a singleton node for each remaining language."""
    family_by_language = {
        language: name for name, codes in families.items() for language in codes
    }
    members: dict[str | None, list[str]] = {}
    for language in sorted(languages):
        members.setdefault(family_by_language.get(language), []).append(language)
    singletons = [LanguageNode((language,)) for language in members.pop(None, ())]
    return [
        LanguageNode(tuple(codes), name) for name, codes in members.items()
    ] + singletons


def build_language_tree(
    nodes: Sequence[LanguageNode], centroids: Mapping[str, np.ndarray]
) -> LanguageNode:
    """Cluster ``nodes`` into a single tree with Ward linkage and return its root.

    ``centroids`` maps each language to its mean feature vector. Languages with no known family are
    merged into a flat family as long as it has at most ``MAX_CLASSES`` languages.
    """
    clusters = list(nodes)
    points = np.array(
        [
            np.mean([centroids[lang] for lang in node.languages], axis=0)
            for node in clusters
        ]
    )
    gram = points @ points.T
    sizes = np.ones(len(clusters))
    distances = gram.diagonal() + gram.diagonal()[:, None] - 2 * gram
    np.fill_diagonal(distances, np.inf)
    for _ in nodes[1:]:
        i, j = sorted(np.unravel_index(distances.argmin(), distances.shape))
        weighted = (sizes + sizes[i]) * distances[i] + (sizes + sizes[j]) * distances[j]
        distances[i] = distances[:, i] = (weighted - sizes * distances[i, j]) / (
            sizes + sizes[i] + sizes[j]
        )
        distances[j] = distances[:, j] = np.inf
        clusters[i], sizes[i] = (
            _merge_nodes(clusters[i], clusters[j]),
            sizes[i] + sizes[j],
        )
    return clusters[0]


def expand_to_classes(nodes: Sequence[LanguageNode]) -> list[LanguageNode]:
    """Return the classes of one decision node, expanding the largest groups up to ``MAX_CLASSES``."""
    classes = list(nodes)
    while len(classes) < MAX_CLASSES and (
        groups := [node for node in classes if node.parts]
    ):
        largest = max(groups, key=lambda group: len(group.languages))
        classes = [node for node in classes if node is not largest] + list(
            largest.parts
        )
    return sorted(classes, key=lambda node: node.languages)


def _merge_nodes(*pair: LanguageNode) -> LanguageNode:
    languages = tuple(sorted(pair[0].languages + pair[1].languages))
    is_group = len(languages) > MAX_CLASSES or any(
        node.known_name or node.parts for node in pair
    )
    return LanguageNode(languages, parts=pair if is_group else ())
