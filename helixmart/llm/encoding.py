"""Token ids of whole texts, with a memory of chunks that were encoded before.

A subword tokenizer never merges across the start of a run of white space, so
a text's ids are the ids of its chunks, one after the other.  Natural text
repeats its chunks: those of many texts are cut and counted as columns, each
different one is looked up once, and only new ones go to the tokenizers library.
"""

from __future__ import annotations

import os
from array import array
from codecs import charmap_decode

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from helixmart.llm.workers import kept_between_tasks

#: Chunks that a worker remembers; beyond that it forgets all but those it met last.
REMEMBERED_CHUNKS = 1_000_000

#: Bytes of text that are cut at a time (more only if one text is longer), which bounds a worker's memory.
STRETCH_BYTES = 16_000_000


#: The last byte but one of all white space outside ASCII (and of other characters).
WIDE_BLANKS = (0xC2, 0x80, 0x81, 0x9A)

#: Letters below this lower-case one by one and are in composed form.
PLAIN_LETTERS = "\u0130"
#: Signs that end a word; none is part of a special token.
CLOSING_SIGNS = ",.!?:;#$%&*"
#: Byte-level tokenizers write each byte as a visible character: itself, or the next one from 256 on.
_HIDDEN = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or 174 <= b)]
BYTE_CHARACTERS = "".join(chr(256 + _HIDDEN.index(b) if b in _HIDDEN else b) for b in range(256))


def chunk_starts(data: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Where chunks start in the UTF-8 bytes of texts that follow each other.

    That is at the start of a text, where white space begins, and at a comma or stop after a plain letter.
    Not every such place is found next to characters outside ASCII; the chunks are longer then.
    """
    blank = (data - np.uint8(9) < 5) | (data == 32)
    starts = np.zeros(len(data), bool)
    starts[1:] = blank[1:] & ~blank[:-1]
    after_wide = np.flatnonzero(starts[2:] & (data[1:-1] >= 0x80)) + 2
    starts[after_wide[np.isin(data[after_wide - 2], WIDE_BLANKS)]] = False
    letter = (data | 32) - np.uint8(97) < 26
    starts[1:] |= ((data[1:] == ord(",")) | (data[1:] == ord("."))) & letter[:-1]
    starts[text_starts[text_starts < len(data)]] = True
    return np.flatnonzero(starts)


class TextEncoder:
    """Encodes texts with one tokenizer file; ``add_special_tokens`` is off.

    Ids come as little-endian unsigned integers of ``id_bytes`` bytes each: two if
    the vocabulary fits, else four.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one core for each task
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.id_bytes = 2 if self.tokenizer.get_vocab_size(with_added_tokens=True) <= 1 << 16 else 4
        self.code = "H" if self.id_bytes == 2 else "I"
        self.model = self.tokenizer.model
        self.known: dict[bytes, bytes] = {}
        # Plain words need no other step than these before the merges.
        probe = self.tokenizer.normalizer.normalize_str(" A") if self.tokenizer.normalizer else " A"
        self.lower = probe.endswith("a")
        self.space = "".join(x for x, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(probe)).removesuffix(probe[-1])

    def encode(self, text: str | None) -> bytes:
        """The ids of ``text``; a null text has none."""
        return self.encode_all(pa.array([text], pa.string()))[0].tobytes()

    def encode_all(self, texts: pa.Array, end: int | None = None) -> list[np.ndarray]:
        """The ids of each text, with ``end`` after them if it is given; a null text has no others."""
        bounds = np.concatenate([[0], np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False))])
        encoded: list[np.ndarray] = []
        while (at := len(encoded)) < len(texts):
            until = int(np.searchsorted(bounds, bounds[at] + STRETCH_BYTES, "right")) - 1
            encoded += self._encode_stretch(texts[at:max(until, at + 1)], end)
        return encoded

    def _encode_stretch(self, texts: pa.Array, end: int | None) -> list[np.ndarray]:
        texts = texts.fill_null("").cast(pa.large_binary())
        _, bounds, data = texts.buffers()
        bounds = np.frombuffer(bounds, np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(data or b"", np.uint8)[bounds[0]:bounds[-1]]
        bounds = bounds - bounds[0]
        starts = chunk_starts(data, bounds[:-1])
        chunks = pa.Array.from_buffers(pa.large_binary(), len(starts), [
            None, pa.py_buffer(np.append(starts, len(data))), pa.py_buffer(data)]).dictionary_encode()
        _, id_bounds, ids = self._look_up(chunks.dictionary).take(chunks.indices).buffers()
        ids = np.frombuffer(ids or b"", f"<u{self.id_bytes}")
        ends = np.frombuffer(id_bounds, np.int64)[np.searchsorted(starts, bounds[1:])] // self.id_bytes
        ids = ids[:ends[-1]]
        if end is not None:
            ids, ends = np.insert(ids, ends, end), ends + np.arange(1, len(ends) + 1)
        return np.split(ids, ends[:-1])

    def _look_up(self, chunks: pa.Array) -> pa.Array:
        """The ids of different chunks."""
        names = chunks.to_numpy(zero_copy_only=False).tolist()
        found = [self._learn(name) if ids is None else ids
                 for name, ids in zip(names, map(self.known.get, names), strict=True)]
        if len(self.known) > REMEMBERED_CHUNKS:
            self.known = dict(zip(names, found, strict=True))
        return pa.array(found, pa.large_binary())

    def _learn(self, name: bytes) -> bytes:
        """The ids of a new chunk; a line's end before a word and signs after it are tokens of their own."""
        chunk = name.decode()
        word = chunk.rstrip(CLOSING_SIGNS)
        if word != chunk and word[-1:].isalpha() and word[-1] < PLAIN_LETTERS:
            cut = len(word.encode())
            ids = b"".join(self.known.get(part) or self._learn(part) for part in (name[:cut], name[cut:]))
        elif chunk[0] == "\n" and chunk[1:2].isalpha() and chunk[1] < PLAIN_LETTERS:
            ids = b"".join(self.known.get(part) or self._learn(part) for part in (name[:1], name[1:]))
        elif (letters := word.removeprefix(" ")).isalpha() and (letters.isascii() or max(letters) < PLAIN_LETTERS):
            letters = letters.lower() if self.lower else letters
            if not letters.isascii():
                letters = charmap_decode(letters.encode(), "strict", BYTE_CHARACTERS)[0]
            start = self.space if word[0] == " " else ""
            ids = array(self.code, [token.id for token in self.model.tokenize(start + letters)]).tobytes()
        else:
            ids = array(self.code, self.tokenizer.encode(chunk, add_special_tokens=False).ids).tobytes()
        self.known[name] = ids
        return ids


@kept_between_tasks
def text_encoder(path: str) -> TextEncoder:
    """The worker's encoder for a tokenizer file, loaded once for tasks that follow each other."""
    return TextEncoder(path)
