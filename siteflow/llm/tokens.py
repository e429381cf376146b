"""Token ids of whole texts with a tokenizers vocabulary file.

Byte-pair vocabularies split a text into words before they merge, so each
distinct word is encoded once per Python worker and its ids are looked up for
every further use.  New words go to the library many at a time, in one text
with a mark between them, as a call for each word costs more than its merges.
Texts are cut only where the split patterns of the
supported files always cut: before a single white-space character between two
characters that are not white space.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa

from siteflow.llm.words import BYTE_BASE, mix, powers, row_slices, text_bytes

#: Distinct words a worker remembers before it starts anew.
REMEMBERED_WORDS = 1_000_000
#: Stands between words that are encoded in one call: always a word of its own.
MARK = b" \x01"

_encoders: dict[tuple, "Encoder"] = {}


def encoder(content: bytes, end_id: int | None) -> "Encoder":
    """The worker's encoder for a vocabulary file's content."""
    key = (hash(content), end_id)
    if key not in _encoders:
        _encoders[key] = Encoder(content, end_id)
    return _encoders[key]


def read_vocabulary(name: str, folder: str | None = None) -> bytes:
    """Content of a vocabulary file; ``folder`` defaults to TOKENIZER_DIR.

    Read where the job is submitted and sent along with it (a few MB), so that
    executors need no copy of the file.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def cuts(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte positions where pieces that can be encoded alone begin, and which bytes are white space.

    Every text begins a piece.  Inside texts a piece begins at an ASCII space
    or line feed that stands alone between other characters.
    """
    n = len(data)
    space = np.zeros(n + 2, dtype=bool)
    plain = (data == 32) | ((data >= 9) & (data <= 13))
    space[1:-1] = plain | ((data >= 0x1C) & (data <= 0x1F))
    # White space beyond ASCII: mark all bytes of U+0085, U+00A0, U+1680, U+2000-206F and U+3000-303F.
    for at in np.flatnonzero((data == 0xC2) | ((data >= 0xE1) & (data <= 0xE3))):
        lead = data[at:at + 2].tobytes()
        if lead in (b"\xc2\x85", b"\xc2\xa0", b"\xe1\x9a", b"\xe2\x80", b"\xe2\x81", b"\xe3\x80"):
            space[at + 1:at + (3 if lead[0] == 0xC2 else 4)] = True
    begin = np.zeros(n + 1, dtype=bool)
    begin[:n] = ((data == 32) | (data == 10)) & ~space[:-2] & ~space[2:]
    begin[bounds] = True
    return np.flatnonzero(begin[:n]), space[1:-1]


class Encoder:
    """Encodes Arrow text arrays into one flat array of ids."""

    def __init__(self, content: bytes, end_id: int | None):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(content.decode("utf-8"))
        self.end_id = end_id
        self.mark = self.tokenizer.encode(MARK.decode(), add_special_tokens=False).ids
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(0, dtype=np.uint64)
        self.place = np.zeros(0, dtype=np.int64)
        self.length = np.zeros(0, dtype=np.int32)
        self.ids = np.zeros(0, dtype=np.uint32)

    def _learn(self, hashes: np.ndarray, words: list[bytes], joined: np.ndarray) -> None:
        """Remember the ids of ``words``; those marked in ``joined`` can stand in one text with others."""
        order = np.argsort(~joined, kind="stable")
        hashes, words, n = hashes[order], [words[i] for i in order], int(joined.sum())
        found = [self._split(words[start:min(start + 400, n)]) for start in range(0, n, 400)]
        found += [self._single(words[start:start + 400]) for start in range(n, len(words), 400)]
        flat, length = (np.concatenate(x) for x in zip(*found))
        known = np.concatenate([self.known, hashes])
        order = np.argsort(known, kind="stable")
        self.known = known[order]
        self.place = np.concatenate([self.place, len(self.ids) + np.cumsum(length) - length])[order]
        self.length = np.concatenate([self.length, length])[order]
        self.ids = np.concatenate([self.ids, flat])

    def _single(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of ``words`` in a row and how many each has."""
        found = [x.ids for x in self.tokenizer.encode_batch_fast([x.decode("utf-8") for x in words], add_special_tokens=False)]
        return np.array([i for ids in found for i in ids], dtype=np.uint32), np.array([len(ids) for ids in found], dtype=np.int32)

    def _split(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """As ``_single``, by one call for all words, with a mark between them that none of them holds."""
        text = MARK.join([*words, b""]).decode("utf-8")
        ids = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype=np.uint32)
        end = np.flatnonzero(ids == self.mark[-1])
        if len(end) != len(words):
            return self._single(words)
        keep = np.ones(len(ids), dtype=bool)
        for back in range(len(self.mark)):
            keep[end - back] = False
        return ids[keep], (np.diff(end, prepend=-1) - len(self.mark)).astype(np.int32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text's ids begin (one entry more than texts)."""
        flats, counts = [], [np.zeros(1, dtype=np.int64)]
        for start, stop in row_slices(texts, 1 << 20):
            flat, count = self._encode(texts[start:stop])
            flats.append(flat)
            counts.append(count)
        return np.concatenate(flats) if flats else np.zeros(0, np.uint32), np.cumsum(np.concatenate(counts))

    def _encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, bounds = text_bytes(texts)
        begin, space = cuts(data, bounds)
        end = np.append(begin[1:], len(data))[:len(begin)]
        total = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(BYTE_BASE, len(data)), out=total[1:])
        inverse = powers(np.uint64(pow(int(BYTE_BASE), -1, 1 << 64)), len(data) + 1)
        hashes = mix((total[end] - total[begin]) * inverse[begin])
        distinct, first, at = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.known) > REMEMBERED_WORDS:
            self._forget()
        where = np.minimum(np.searchsorted(self.known, distinct), max(0, len(self.known) - 1))
        new = self.known[where] != distinct if len(self.known) else np.ones(len(distinct), dtype=bool)
        if new.any():
            raw = data.tobytes()
            a, b = begin[first[new]], end[first[new]]
            marks = np.concatenate([[0], np.cumsum(data == MARK[-1])])
            joined = ((data[a] == 32) | (data[a] == 10)) & ~space[b - 1] & (marks[a] == marks[b])
            self._learn(distinct[new], [raw[x:y] for x, y in zip(a.tolist(), b.tolist())], joined)
            where = np.searchsorted(self.known, distinct)
        place, length = self.place[where][at], self.length[where][at]
        rows = np.searchsorted(begin, bounds)
        if self.end_id is not None:  # one more piece after each text
            begin_end = len(self.ids)
            self.ids = np.append(self.ids, np.uint32(self.end_id))
            place, length = np.insert(place, rows[1:], begin_end), np.insert(length, rows[1:], 1)
            rows = rows + np.arange(len(rows))
        offset = np.cumsum(length) - length
        flat = self.ids[np.repeat(place - offset, length) + np.arange(int(length.sum()))]
        per_text = np.diff(np.append(offset, len(flat))[rows])
        return flat, per_text
