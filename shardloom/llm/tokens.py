"""Token ids of whole texts, by the ``tokenizers`` and ``sentencepiece`` libraries.

With byte-level BPE, a text splits into chunks that always tokenise alone exactly as they do inside the text: byte-level
pre-tokenisation attaches a single space to the word that follows it, so a token boundary lies
before every space that a non-space character follows, and between a word and the punctuation or
digits after it. Each distinct chunk is therefore encoded once per worker and its ids are looked up
for every other occurrence, which saves most of the work on natural text, where words repeat.
Sentence pieces work likewise: where no piece of the vocabulary has a space after another character,
no token reaches across such a place.
"""

from __future__ import annotations

import re
from itertools import chain
from string import ascii_letters, digits, punctuation

import numpy as np
import pyarrow as pa

from shardloom.llm.textscan import SLICE_BYTES, segment_hashes, text_slices

# Ids kept per worker; once more distinct chunks than this were seen, only the latest stay.
CACHED_CHUNKS = 1_200_000

# First bytes of the UTF-8 characters that include non-ASCII white space; no chunk starts there.
_WIDE_SPACE_LEADS = (0xC2, 0xE1, 0xE2, 0xE3)

# How sentence pieces write a space.
_SPACE_MARK = "\u2581"

# Bytes of ASCII letters and digits, and of ASCII signs with the line break.
_ALPHANUMERIC = np.frombuffer((ascii_letters + digits).encode(), np.uint8)
_SIGNS = np.frombuffer((punctuation + "\n").encode(), np.uint8)

# A chunk that is one word: it needs no pre-tokenisation, only merges.
_ONE_WORD = re.compile(" ?[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]+")


def _chunk_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Positions where a text can be cut without changing its tokens."""
    borders = offsets[:-1][offsets[:-1] < len(data)]
    before, after = data[:-1], data[1:].copy()
    # No rule may look at the next text; a text's end acts like a space.
    after[borders[borders > 0] - 1] = 32
    letter = ((before | 32) >= 97) & ((before | 32) <= 122)
    # The second byte of a Latin-1 letter; 0xC3 0x97 and 0xC3 0xB7 are signs.
    letter[1:] |= (data[:-2] == 0xC3) & (before[1:] >= 0x80) & (before[1:] != 0x97) & (before[1:] != 0xB7)
    mark = (after < 128) & ~(((after | 32) >= 97) & ((after | 32) <= 122))
    # White space beyond ASCII may belong to the white space before it, so no cut relies on its first byte.
    visible = after > 32
    for lead in _WIDE_SPACE_LEADS:
        visible &= after != lead
    cut = np.zeros(len(data), bool)
    cut[1:] = letter & mark
    # A line's first word, where a single line break follows a visible ASCII character.
    cut[2:] |= (data[:-2] > 32) & (data[:-2] < 127) & (data[1:-1] == 10) & visible[1:]
    # Where a space follows a letter, the cut holds only if the space belongs to the next word.
    cut[:-1] = (cut[:-1] & (before != 32)) | ((before == 32) & visible)
    cut[borders] = True
    return np.flatnonzero(cut)


class ChunkEncoder:
    """Encodes texts chunk by chunk and keeps the ids of every distinct chunk.

    A subclass says where texts may be cut (``chunk_starts``) and encodes chunks (``_encode_chunks``).
    """

    cached_chunks = CACHED_CHUNKS

    def __init__(self) -> None:
        self.markers: list[bytes] = []
        self._forget()

    def _forget(self) -> None:
        self.hashes = np.zeros(0, np.uint64)
        self.starts = np.zeros(0, np.int32)
        self.lengths = np.zeros(0, np.int32)
        self.ids = np.zeros(0, np.uint32)

    def chunk_starts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Positions where a text can be cut without changing its tokens."""
        raise NotImplementedError

    def _encode_chunks(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all chunks in a row, and each chunk's count."""
        raise NotImplementedError

    def encode(self, column: pa.Array):
        """Yields (first row, ids, offsets): text i of the run has ids[offsets[i]:offsets[i + 1]]."""
        for row, data, offsets in text_slices(column, 2 * SLICE_BYTES):
            yield row, *self.encode_slice(data, offsets)

    def encode_slice(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the texts data[offsets[i]:offsets[i + 1]], and where each text's ids start."""
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        raw = data.tobytes()
        if any(marker in raw for marker in self.markers):
            texts = [raw[a:b].decode("utf-8") for a, b in zip(offsets[:-1], offsets[1:])]
            found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
            ids = np.fromiter(chain.from_iterable(found), np.uint32)
            return ids, np.concatenate(([0], np.cumsum([len(f) for f in found], dtype=np.int64)))
        starts = self.chunk_starts(data, offsets)
        ends = np.append(starts[1:], len(data))
        hashes = segment_hashes(data, starts, ends)
        unique, first, inverse = np.unique(hashes, return_index=True, return_inverse=True)
        where = self._find(unique, raw, starts[first], ends[first])
        lengths = self.lengths[where][inverse].astype(np.int64)
        sources = self.starts[where][inverse].astype(np.int64)
        before = np.concatenate(([0], np.cumsum(lengths)))
        ids = self.ids[np.repeat(sources - before[:-1], lengths) + np.arange(before[-1])]
        return ids, before[np.searchsorted(starts, offsets)]

    def _find(self, unique, raw, starts, ends) -> np.ndarray:
        """Positions of the given chunks in the cache, after encoding those that it lacks."""
        at = np.minimum(np.searchsorted(self.hashes, unique), max(len(self.hashes) - 1, 0))
        known = self.hashes[at] == unique if len(self.hashes) else np.zeros(len(unique), bool)
        if not known.all():
            if len(self.hashes) + np.count_nonzero(~known) > self.cached_chunks:
                self._forget()
                known[:] = False
            new = ~known
            ids, lengths = self._encode_chunks([raw[a:b].decode("utf-8") for a, b in zip(starts[new].tolist(), ends[new].tolist())])
            begins = len(self.ids) + np.cumsum(lengths) - lengths
            places = np.searchsorted(self.hashes, unique[new])
            self.hashes = np.insert(self.hashes, places, unique[new])
            self.starts = np.insert(self.starts, places, begins)
            self.lengths = np.insert(self.lengths, places, lengths)
            self.ids = np.concatenate((self.ids, ids))
            at = np.searchsorted(self.hashes, unique)
        return at


class TextEncoder(ChunkEncoder):
    """Encodes Arrow string columns to token ids with one byte-level BPE tokenizer file.

    ``encode`` gives the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``; null
    texts read as empty. With ``plain_markers``, marker strings such as <|endoftext|> are ordinary text.
    """

    def __init__(self, tokenizer_file: str, plain_markers: bool = False):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        super().__init__()
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.encode_special_tokens = plain_markers
        self.alphabet = ByteLevel(add_prefix_space=False, use_regex=False)
        self.line_break = self.alphabet.pre_tokenize_str("\n")[0][0]
        # Marker strings are found before any other rule applies; texts that hold one are encoded whole.
        if not plain_markers:
            self.markers = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]

    def chunk_starts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return _chunk_starts(data, offsets)

    def token_bytes(self) -> list[bytes]:
        """The bytes that each id stands for."""
        # Visible characters stand for their own byte, all other bytes for the characters from 256 on.
        visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte_of = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)).difference(visible)))}
        markers = self.tokenizer.get_added_tokens_decoder()
        return [
            markers[i].content.encode() if i in markers else bytes(byte_of[c] for c in self.tokenizer.id_to_token(i))
            for i in range(self.tokenizer.get_vocab_size())
        ]

    def _encode_chunks(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids: list[list[int]] = [[]] * len(chunks)
        words = [i for i, c in enumerate(chunks) if _ONE_WORD.fullmatch(c)]
        merge = self.tokenizer.model.tokenize
        for k in range(0, len(words), 8192):
            some = words[k : k + 8192]
            # One call maps the bytes of many words to the model's alphabet; a line break parts them.
            mapped = self.alphabet.pre_tokenize_str("\n".join([chunks[i] for i in some]))[0][0]
            for i, word in zip(some, mapped.split(self.line_break)):
                ids[i] = [t.id for t in merge(word)]
        rest = sorted(set(range(len(chunks))).difference(words))
        for k in range(0, len(rest), 8192):
            some = rest[k : k + 8192]
            for i, found in zip(some, self.tokenizer.encode_batch_fast([chunks[i] for i in some], add_special_tokens=False)):
                ids[i] = found.ids
        lengths = np.fromiter(map(len, ids), np.int64, len(ids))
        return np.fromiter(chain.from_iterable(ids), np.uint32, int(lengths.sum())), lengths


class PieceEncoder(ChunkEncoder):
    """Encodes texts to sentence pieces. Every text must start with a space, which stands for the one
    that the model itself puts before a text."""

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        super().__init__()
        self.model = SentencePieceProcessor(model_file=model_file)
        self.pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        # Only where no piece has a space after another character can a text be cut before its spaces.
        self.cuts_before_spaces = not any(_SPACE_MARK in p.lstrip(_SPACE_MARK) for p in self.pieces)
        # Likewise for a sign after a letter or digit; no piece holds a line break, which leads such a chunk.
        self.joined = np.ones((256, 256), bool)
        if not any("\n" in p for p in self.pieces):
            self.joined[np.ix_(_ALPHANUMERIC, _SIGNS)] = False
            for piece in self.pieces:
                raw = np.frombuffer(piece.encode(), np.uint8)
                self.joined[raw[:-1], raw[1:]] = True

    def chunk_starts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        cut = np.zeros(len(data), bool)
        cut[1:] = ~self.joined[data[:-1], data[1:]]
        if self.cuts_before_spaces:
            cut[1:] |= (data[1:] == 32) & (data[:-1] != 32)
            # A space mark in the text reads as a space, so a space after one must stay with it.
            cut[np.flatnonzero((data[:-3] == 0xE2) & (data[1:-2] == 0x96) & (data[2:-1] == 0x81)) + 3] = False
        cut[offsets[:-1][offsets[:-1] < len(data)]] = True
        return np.flatnonzero(cut)

    def token_bytes(self) -> list[bytes]:
        """The bytes that each id stands for."""
        return [
            bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace(_SPACE_MARK, " ").encode()
            for i, p in enumerate(self.pieces)
        ]

    def _encode_chunks(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        # The model puts a space before every text; a chunk without one follows a line break, left out again.
        ids = self.model.encode([c[1:] if c[0] == " " else "\n" + c for c in chunks], num_threads=1)
        # An empty text has no pieces, but here it stands for a single space.
        lone = [self.model.piece_to_id(_SPACE_MARK)]
        ids = [(found or lone) if c[0] == " " else found[2:] for c, found in zip(chunks, ids)]
        lengths = np.fromiter(map(len, ids), np.int64, len(ids))
        return np.fromiter(chain.from_iterable(ids), np.uint32, int(lengths.sum())), lengths


_encoders: dict[str, TextEncoder] = {}


def encoder(tokenizer_file: str) -> TextEncoder:
    """This worker's encoder for the file; its cache serves all tasks that the worker runs."""
    if tokenizer_file not in _encoders:
        _encoders[tokenizer_file] = TextEncoder(tokenizer_file)
    return _encoders[tokenizer_file]


def with_end_ids(ids: np.ndarray, offsets: np.ndarray, end_id: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """The same texts, each followed by one ``end_id``."""
    return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))
