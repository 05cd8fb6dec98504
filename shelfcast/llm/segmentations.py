"""Sample distinct SentencePiece segmentations with the Gumbel top-k trick, and decode them.

If each segmentation's log probability is perturbed by Gumbel noise, the top k are a sample without
replacement. A* search finds them without enumerating the rest: it keeps sets of paths in a priority
queue, each keyed by the exact maximum of its perturbed scores, which is sampled top-down
(Maddison et al., 2014; Kool et al., 2019). The next best score gives the inclusion probabilities.

A long text is split at segment boundaries into *runs*, and only one run's lattice is in memory at a
time. The search still covers the whole text: a full path consists of one *subpath* per run.
"""

from __future__ import annotations

import heapq
import math
import random
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, xxhash64

from shelfcast.llm.batches import (
    add_kernel_columns,
    to_list_array,
    sizes_to_bounds,
    column,
    list_bounds,
    map_chunks,
    split_at_bounds,
    broadcast_model,
    column_type_ddl,
)
from shelfcast.llm.lattice import Lattice, PieceVocabulary
from shelfcast.llm.words import mix64, concat_utf8
from shelfcast.operators.rows import repartition_for_parallelism

SAMPLE_SCHEMA = (
    "rank int, piece_ids array<int>, n_pieces int, log_prob double, log_inclusion double, "
    "round_trip boolean"
)

# A lattice uses up to 60x the memory of its text.
RUN_BYTES = 1 << 18


def sample_segmentations(
    docs: DataFrame,
    vocabulary: PieceVocabulary | None = None,
    *,
    k: int = 3,
    alpha: float = 0.5,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    run_bytes: int = RUN_BYTES,
) -> DataFrame:
    """Sample ``k`` distinct segmentations of each full text (all, if it has fewer), one per row.

    A segmentation is sampled in proportion to its unigram probability to the power ``alpha``.
    Each row has ``doc_id``, ``rank`` (sampling order), ``piece_ids``, ``n_pieces``, ``log_prob``
    (normalized over the text's segmentations), ``log_inclusion`` (log probability of being among
    the k samples) and ``round_trip`` (whether the ids decode to the text). Weighting the rows by
    exp(log_prob - log_inclusion) gives unbiased estimates over all segmentations.

    Sampling is deterministic given ``seed``, the id and the text, so task retries and duplicate
    rows produce the same samples; a null id is treated like any other. An empty text has one
    segmentation with no pieces, and a null text gives one row with null ``piece_ids``. Other
    columns are ignored, and empty input gives empty output.

    Texts longer than ``run_bytes`` are processed in runs of that size, which changes the samples
    but not their distribution. Such a text needs about 10x its size in memory, mostly for the ids.
    The only spans that cannot be split are those where a piece could cross every byte boundary,
    such as a single repeated letter.
    """
    if min(k, run_bytes) < 1 or not 0 <= alpha <= 1:
        raise ValueError(
            "k and run_bytes must be at least 1, and alpha between 0 and 1"
        )
    broadcast_vocab = broadcast_model(docs, vocabulary or PieceVocabulary())

    def sample_pieces(
        ids: pa.Array, seeds: pa.Array, texts: pa.Array
    ) -> Iterator[list]:
        sampler = _SegmentationSampler(broadcast_vocab.value, k, alpha)
        seeds = seeds.to_numpy().view(np.uint64)
        is_long = pc.binary_length(texts).fill_null(0).to_numpy() > run_bytes
        if len(short_rows := np.flatnonzero(~is_long)):
            rows, *fields = sampler.sample_short(
                texts.take(short_rows), seeds[short_rows]
            )
            yield [ids.take(short_rows[rows]), *fields]
        for row in np.flatnonzero(is_long).tolist():
            runs = _split_runs(
                broadcast_vocab.value, b" " + texts[row].as_buffer(), run_bytes
            )
            for fields in sampler.sample_long(runs, seeds[row : row + 1]):
                yield [ids.take([row]), *fields]

    input_df = repartition_for_parallelism(docs).select(
        column(id_col).alias("id"),
        xxhash64(lit(seed), column(id_col).cast("string")).alias("seed"),
        column(text_col).alias("text"),
    )
    return map_chunks(
        input_df,
        sample_pieces,
        f"doc_id {column_type_ddl(input_df, 'id')}, {SAMPLE_SCHEMA}",
    )


def decode_pieces(
    encoded: DataFrame,
    vocabulary: PieceVocabulary | None = None,
    *,
    ids_col: str = "piece_ids",
    output_col: str = "text",
) -> DataFrame:
    """Add a column with the decoded text of each array of piece ids, or null for a null array.

    Control pieces decode to the empty string, null and out-of-range ids decode to the unknown
    piece, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    broadcast_vocab = broadcast_model(encoded, vocabulary or PieceVocabulary())

    def decode_chunk(id_lists: pa.ListArray) -> list:
        texts = broadcast_vocab.value.decode(
            id_lists.flatten().fill_null(-1).to_numpy(), list_bounds(id_lists)
        )
        return [pc.if_else(id_lists.is_valid(), pa.array(texts, pa.string()), None)]

    return add_kernel_columns(
        encoded, [column(ids_col)], decode_chunk, f"`{output_col}` string"
    )


def _split_runs(
    vocabulary: PieceVocabulary, data: bytes, run_bytes: int
) -> list[bytes]:
    """Split ``data`` into runs of whole segments; all but the last are at least ``run_bytes``."""
    is_boundary = vocabulary.segment_edges(data)
    bounds = [0]
    while bounds[-1] < len(data):
        min_end = min(bounds[-1] + run_bytes, len(data))
        bounds.append(min_end + int(is_boundary[min_end:].argmax()))
    return split_at_bounds(data, np.array(bounds))


class _RunPath(NamedTuple):
    """A subpath through one run. ``walk`` indexes the random walk that supplies its suffix."""

    piece_ids: np.ndarray
    log_prob: float
    walk: int


class _LatticeRun(NamedTuple):
    """One text in a lattice, with an independent random walk through the lattice per sample."""

    lattice: Lattice
    walks: Sequence[tuple[np.ndarray, np.ndarray]]
    text: int = 0

    def follow(self, walk_idx: int, n_skipped: int = 0) -> np.ndarray:
        """Return a walk's edges, skipping the run's first ``n_skipped`` segments."""
        edges, bounds = self.walks[walk_idx]
        first, end = self.lattice.text_bounds[self.text : self.text + 2].tolist()
        return edges[bounds[first + n_skipped] : bounds[end]]

    def onward(self, path: np.ndarray) -> np.ndarray:
        """Return the log probability of each suffix of ``path``."""
        return _suffix_sums(self.lattice.log_prob.take(path))


class _SegmentationSampler(NamedTuple):
    """Samples ``k`` segmentations per text and returns the columns of ``SAMPLE_SCHEMA``."""

    vocabulary: PieceVocabulary
    k: int
    alpha: float

    def sample_short(self, texts: pa.Array, seeds: np.ndarray) -> list:
        """Sample a batch of texts on a shared lattice. The first column is the input row index."""
        has_text = pc.binary_length(texts).fill_null(0).to_numpy() > 0
        samples = [
            (row, 1, np.zeros(0, np.int32), 0.0, 0.0)
            for row in np.flatnonzero(~has_text)
        ]
        if len(rows := np.flatnonzero(has_text)):
            batch_run = self._walk(
                *concat_utf8(texts.take(rows), lead=b" "), seeds[rows]
            )
            for text_idx, row in enumerate(rows.tolist()):
                runs = [batch_run._replace(text=text_idx)]
                search = _AStarSearch(runs.__getitem__, [()] * self.k, int(seeds[row]))
                samples += [
                    (row, rank, subpath.piece_ids, *scores)
                    for rank, (subpath,), *scores in search.run()
                ]
        rows, ranks, paths, *scores = map(list, zip(*samples))
        piece_ids = np.concatenate(paths)
        bounds = sizes_to_bounds(list(map(len, paths)))
        originals = texts.take(rows)
        id_lists = pa.ListArray.from_arrays(bounds, piece_ids, mask=originals.is_null())
        decoded = pa.array(self.vocabulary.decode(piece_ids, bounds), originals.type)
        round_trip = pc.equal(decoded, originals.fill_null(""))
        return [rows, ranks, id_lists, np.diff(bounds), *scores, round_trip]

    def sample_long(self, runs: Sequence[bytes], seed: np.ndarray) -> Iterator[list]:
        """Yield the samples of a single long text, one at a time."""
        id_type = np.min_scalar_type(len(self.vocabulary.spellings))

        @lru_cache(maxsize=1)
        def get_run(run_idx: int) -> _LatticeRun:
            data = runs[run_idx]
            return self._walk(
                data, sizes_to_bounds([len(data)]), seed + np.uint64(run_idx << 32)
            )

        def build_subpath(run_idx: int, walk_idx: int) -> _RunPath:
            run = get_run(run_idx)
            path = run.follow(walk_idx)
            return _RunPath(
                run.lattice.piece.take(path).astype(id_type),
                run.onward(path)[0],
                walk_idx,
            )

        subpaths_by_run = [
            [build_subpath(n, walk_idx) for walk_idx in range(self.k)]
            for n in range(1, len(runs))
        ]
        tail_subpaths = [
            tuple(subpaths[walk_idx] for subpaths in subpaths_by_run)
            for walk_idx in range(self.k)
        ]
        for rank, subpaths, *scores in _AStarSearch(
            get_run, tail_subpaths, int(seed[0])
        ).run():
            ids_by_run = [subpath.piece_ids for subpath in subpaths]
            decoded = (
                self.vocabulary.spell(ids, [0, len(ids)])[0] for ids in ids_by_run
            )
            round_trip, n_pieces = all(map(bytes.__eq__, decoded, runs)), sum(
                map(len, ids_by_run)
            )
            id_lists = to_list_array(
                np.concatenate(ids_by_run, dtype=np.int32), sizes_to_bounds([n_pieces])
            )
            yield [
                [rank],
                id_lists,
                *([value] for value in (n_pieces, *scores, round_trip)),
            ]

    def _walk(self, data: bytes, bounds: np.ndarray, seeds: np.ndarray) -> _LatticeRun:
        lattice = Lattice(self.vocabulary, data, bounds, self.alpha)
        return _LatticeRun(
            lattice, [lattice.walk(mix64(seeds + np.uint64(n))) for n in range(self.k)]
        )


class _PrefixPathSet(NamedTuple):
    """All paths whose prefix is the subpaths ``before`` followed by the edges ``start``."""

    before: tuple[_RunPath, ...]
    start: np.ndarray


class _DeviationPathSet(NamedTuple):
    """All paths that first deviate from a sampled ``path`` at a step in ``[first, end)``.

    ``path`` is either the edges in the run following the subpaths ``before``, or a tuple of all
    subpaths. ``onward[n]`` is the log probability of the path's suffix starting at step ``n``.
    """

    before: tuple[_RunPath, ...]
    path: np.ndarray | tuple[_RunPath, ...]
    onward: np.ndarray
    first: int
    end: int

    @property
    def log_staying(self) -> float:
        """The log probability of not deviating from the path at any step in the range."""
        return self.onward[self.first] - self.onward[self.end]

    @property
    def log_mass(self) -> float:
        """The log of the total probability of all paths in the set."""
        prefix_log_prob = _log_prob(self.before) + (
            self.onward[0] - self.onward[self.first]
        )
        return prefix_log_prob + _log_complement(self.log_staying)


class _AStarSearch:
    """Gumbel-perturbed A* search over one text, with a queue of prefix sets and deviation sets.

    The best path in a prefix set is an ordinary random sample, because edge probabilities already
    account for all continuations. The rest of the set is the deviations from that path. A deviation
    set is split only when it is popped, and only at the step where its best path deviates, so queue
    size is independent of text length. ``later`` holds each walk's subpaths after the first run.
    """

    def __init__(
        self,
        runs: Callable[[int], _LatticeRun],
        later: Sequence[tuple[_RunPath, ...]],
        seed: int,
    ):
        self.runs, self.later = runs, later
        self.random = random.Random(seed)
        self.arrivals = count()
        self.queue = []

    def run(self) -> Iterator[tuple[int, tuple[_RunPath, ...], float, float]]:
        """Yield (rank, subpaths, log probability, log inclusion) for up to one path per walk."""
        samples = []
        self._push(self._gumbel(), _PrefixPathSet((), np.zeros(0, np.int64)))
        while self.queue and len(samples) < len(self.later):
            neg_score, _, path_set = heapq.heappop(self.queue)
            if isinstance(path_set, _DeviationPathSet):
                self._split(-neg_score, path_set)
            else:
                samples.append(self._dive(-neg_score, path_set, len(samples)))
        threshold = -self.queue[0][0] if self.queue else -math.inf
        for rank, subpaths in enumerate(samples, 1):
            gap = _log_prob(subpaths) - threshold
            log_inclusion = (
                gap if gap < -40 else _log_complement(-math.exp(min(gap, 40)))
            )
            yield rank, subpaths, _log_prob(subpaths), log_inclusion

    def _dive(
        self, score: float, prefix: _PrefixPathSet, walk_idx: int
    ) -> tuple[_RunPath, ...]:
        """Complete the prefix's last segment, extend with an unused walk and enqueue deviations."""
        before = prefix.before
        run = self.runs(len(prefix.before))
        edges = prefix.start.tolist()
        lattice = run.lattice
        while edges and (node := lattice.target[edges[-1]]) >= lattice.n_ends:
            edges.append(lattice.choose(node, self.random.random()))
        head = np.array(edges, np.int64)
        n_completed = np.count_nonzero(lattice.target.take(head) < lattice.n_ends)
        path = np.concatenate([head, run.follow(walk_idx, n_completed)])
        suffix_log_probs = run.onward(path)
        tail = self.later[walk_idx][len(before) :]
        subpaths = (
            *before,
            _RunPath(lattice.piece.take(path), float(suffix_log_probs[0]), walk_idx),
            *tail,
        )
        self._push_below(
            score,
            _DeviationPathSet(
                before, path, suffix_log_probs, len(prefix.start), len(path)
            ),
        )
        if tail:
            run_suffix_log_probs = _suffix_sums(
                np.array([subpath.log_prob for subpath in subpaths])
            )
            self._push_below(
                score,
                _DeviationPathSet(
                    (), subpaths, run_suffix_log_probs, len(before) + 1, len(subpaths)
                ),
            )
        return subpaths

    def _split(self, score: float, deviations: _DeviationPathSet) -> None:
        """Sample the best deviation's step and enqueue the deviations before, at and after it."""
        before, path, suffix_log_probs, first, end = deviations
        cutoff = suffix_log_probs[first] - math.log1p(
            self.random.random() * math.expm1(deviations.log_staying)
        )
        step = (
            min(
                suffix_log_probs.searchsorted(cutoff, "right"),
                suffix_log_probs.searchsorted(suffix_log_probs[end]),
            )
            - 1
        )
        self._push_below(score, deviations._replace(end=step))
        self._push_below(score, deviations._replace(first=step + 1))
        if isinstance(path, tuple):
            run = self.runs(int(step))
            edges = run.follow(path[step].walk)
            self._push(
                score,
                _DeviationPathSet(path[:step], edges, run.onward(edges), 0, len(edges)),
            )
            return

        lattice = self.runs(len(before)).lattice
        path_edge = path[step]
        sibling_edges = [
            edge
            for edge in lattice.edges_of(lattice.source[path_edge])
            if edge != path_edge
        ]
        draws = [lattice.log_prob[edge] + self._gumbel() for edge in sibling_edges]
        for edge, draw in zip(sibling_edges, draws):
            # Shift the draws so that their maximum equals the parent set's score.
            shifted = -np.logaddexp(-score, _log_complement(draw - max(draws)) - draw)
            self._push(
                shifted, _PrefixPathSet(before, np.concatenate([path[:step], [edge]]))
            )

    def _push_below(self, bound: float, deviations: _DeviationPathSet) -> None:
        """Enqueue a non-empty deviation set, scored by a Gumbel draw truncated at ``bound``."""
        if deviations.log_staying < 0:
            self._push(
                -np.logaddexp(-bound, -deviations.log_mass - self._gumbel()), deviations
            )

    def _push(self, score: float, path_set: _PrefixPathSet | _DeviationPathSet) -> None:
        heapq.heappush(self.queue, (-float(score), next(self.arrivals), path_set))

    def _gumbel(self) -> float:
        return -math.log(self.random.expovariate() or math.ulp(0))


def _log_prob(subpaths: Sequence[_RunPath]) -> float:
    return float(sum(subpath.log_prob for subpath in subpaths))


def _suffix_sums(values: np.ndarray) -> np.ndarray:
    """Return the suffix sums of ``values``, with a trailing 0."""
    totals = np.zeros(len(values) + 1)
    values[::-1].cumsum(out=totals[-2::-1])
    return totals


def _log_complement(log_prob: float) -> float:
    """Compute log(1 - p) from log(p)."""
    return math.log(-math.expm1(log_prob)) if log_prob < 0 else -math.inf
