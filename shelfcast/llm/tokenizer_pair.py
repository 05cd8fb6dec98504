"""Encode the same bytes with a byte-level BPE tokenizer (A) and a SentencePiece model (B).

In both, a single space that starts a word is a token boundary, and the text on either side is
tokenized independently. Text is therefore split into *words* at those spaces, and each distinct
word is encoded only once.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from shelfcast.llm.batches import to_list_array, sizes_to_bounds, split_at_bounds
from shelfcast.llm.lattice import SPACE_SYMBOL
from shelfcast.llm.vocabularies import BytePairTokenizer, read_vocabulary
from shelfcast.llm.words import binary_array, concat_utf8

SPACE = ord(" ")

# UTF-8 lead bytes of the non-ASCII whitespace characters.
WHITE_SPACE_LEADS = (0xC2, 0xE1, 0xE2, 0xE3)

# Size limit of a worker's word cache across chunks. Above it, the less-used half is evicted.
CACHE_BYTES = 16 << 20

_ENCODED_WORDS = pa.schema(
    {
        "word": pa.binary(),
        **dict.fromkeys("ab", pa.list_(pa.int32())),
        "is_lossy": pa.bool_(),
    }
)


def find_word_starts(data: bytes) -> np.ndarray:
    """Return the offsets of spaces not preceded by a space or followed by possible whitespace."""
    byte_values = np.frombuffer(data, np.uint8)
    spaces = np.flatnonzero(byte_values[1:-1] == SPACE) + 1
    before = byte_values[spaces - 1]
    after = byte_values[spaces + 1]
    return spaces[
        (before != SPACE) & (after > SPACE) & ~np.isin(after, WHITE_SPACE_LEADS)
    ]


class TokenizerPair:
    """A ``BytePairTokenizer`` paired with a SentencePiece model that adds a leading space.

    ``token_sizes`` holds the byte length of each token ID, for A and for B.
    """

    def __init__(self, a_path: str | None = None, b_path: str | None = None):
        self._a = BytePairTokenizer(a_path, default_name="byte_bpe_50k.json")
        self._b_proto = read_vocabulary(b_path, "piece_bpe_32k.model")
        self._b_spellings = pa.array(_pieces_to_bytes(self._b_proto), pa.binary())
        self.token_sizes = (
            self._a.token_sizes,
            pc.binary_length(self._b_spellings).to_numpy(),
        )
        self._known = pa.RecordBatch.from_pylist([], _ENCODED_WORDS)
        self._n_seen = np.zeros(0, np.int64)

    def encode(
        self, data: bytes, bounds: np.ndarray
    ) -> tuple[list[np.ndarray], np.ndarray]:
        """Return A's and B's token IDs for concatenated texts, and a mask of the lossless texts.

        Each text must start with a space. A text is lossless if it round-trips byte for byte
        through both tokenizers. Lossy texts produce no IDs.
        """
        is_boundary = np.zeros(len(data) + 1, np.bool_)
        is_boundary[find_word_starts(data)] = is_boundary[bounds] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = binary_array(data, word_offsets).dictionary_encode()
        word_bounds = word_offsets.searchsorted(bounds)
        encoded, codes = self._look_up(words.dictionary), words.indices.to_numpy()
        is_lossy = encoded["is_lossy"].to_numpy(zero_copy_only=False)
        is_lossless = ~np.logical_or.reduceat(is_lossy[codes], word_bounds[:-1])
        codes = codes[is_lossless.repeat(np.diff(word_bounds))]
        return [
            encoded[side].take(codes).flatten().to_numpy() for side in "ab"
        ], is_lossless

    def _look_up(self, words: pa.Array) -> pa.RecordBatch:
        """Return the ``_ENCODED_WORDS`` rows for distinct words, using an LFU cache."""
        if self._known.nbytes > CACHE_BYTES:
            most_frequent = np.argsort(-self._n_seen, kind="stable")[
                : len(self._known) // 2
            ]
            self._known, self._n_seen = (
                self._known.take(most_frequent),
                self._n_seen[most_frequent],
            )
        word_indices = pc.index_in(self._known["word"], words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(word_indices >= 0)
        cache_rows = np.full(len(words), -1)
        cache_rows[word_indices[hits]] = hits
        self._n_seen[hits] += 1
        if len(misses := np.flatnonzero(cache_rows < 0)):
            cache_rows[misses] = len(self._known) + np.arange(len(misses))
            self._known = pa.concat_batches(
                [self._known, self._encode_words(words.take(misses))]
            )
            self._n_seen = np.append(self._n_seen, np.ones_like(misses))
        return self._known.take(cache_rows)

    def _encode_words(self, words: pa.Array) -> pa.RecordBatch:
        # A is much faster on one text than on many, so concatenate words it would split anyway.
        data, bounds = concat_utf8(words)
        segments = split_at_bounds(
            data, np.setdiff1d(bounds, find_word_starts(data), assume_unique=True)
        )
        a_ids = np.concatenate(
            [self._a.encode(segment.decode()) for segment in segments], dtype=np.int32
        )
        a_tokens = to_list_array(
            a_ids, sizes_to_bounds(self.token_sizes[0][a_ids]).searchsorted(bounds)
        )

        texts = [
            word[1:] for word in words.view(pa.string()).to_numpy(zero_copy_only=False)
        ]
        b_tokens = pa.array(self._b.encode(texts, num_threads=1), a_tokens.type)
        decoded = pc.binary_join(
            to_list_array(self._b_spellings.take(b_tokens.values), b_tokens.offsets),
            b"",
        )
        return pa.record_batch(
            [words, a_tokens, b_tokens, pc.not_equal(decoded, words)],
            _ENCODED_WORDS.names,
        )

    @cached_property
    def _b(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self._b_proto)


def _pieces_to_bytes(proto: bytes) -> list[bytes]:
    model = sentencepiece.SentencePieceProcessor(model_proto=proto)
    piece_bytes = [
        (
            bytes.fromhex(piece[3:5])
            if model.is_byte(piece_id)
            else piece.replace(SPACE_SYMBOL, " ").encode()
        )
        for piece_id, piece in enumerate(
            map(model.id_to_piece, range(model.get_piece_size()))
        )
    ]
    if any(SPACE in piece.lstrip(b" ") for piece in piece_bytes):
        raise ValueError("the pieces of model B must not span words")
    return piece_bytes
