"""Count a text's subword tokens by merging all new words at once in numpy arrays.

Pieces of the vocabulary never run past the start of a run of spaces, so a text
has as many tokens as its words have together.  Words that a worker has not met
are laid end to end in one array of symbols.  In each round every word merges
its pair of lowest rank (the leftmost of equals); a word without any such pair
is done, and its surviving symbols are its tokens.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TOKEN_LIMIT = 4096
#: Words that a worker remembers; beyond that it forgets all and starts anew.
REMEMBERED_WORDS = 1_000_000
#: Longer runs without a space would take as many rounds; the library counts such texts.
LONGEST_WORD = 400

NEVER = np.iinfo(np.int32).max


class TokenCounter:
    """Counts tokens as the sentencepiece library does with one model file, without begin or end."""

    def __init__(self, path: str):
        import sentencepiece

        self.model = model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = [i for i in range(model.get_piece_size())
               if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        pieces = {model.id_to_piece(i): i for i in ids}
        symbols = dict(pieces)
        for char in {char for piece in pieces for char in piece}:
            symbols.setdefault(char, len(symbols) + model.get_piece_size())
        by_score = sorted(pieces, key=lambda piece: -model.get_score(pieces[piece]))
        pairs = [(symbols[piece[:cut]] << 32 | symbols[piece[cut:]], rank, symbols[piece])
                 for rank, piece in enumerate(by_score) for cut in range(1, len(piece))
                 if piece[:cut] in symbols and piece[cut:] in symbols]
        keys, ranks, merged = np.array(sorted(pairs)).T
        self.keys, self.ranks, self.merged = keys.copy(), ranks.astype(np.int32), merged.astype(np.int32)
        # A character outside the vocabulary counts as its UTF-8 bytes; no pair holds it.
        self.of_char = np.full(0x110000, -1, np.int32)
        for char in (c for c in symbols if len(c) == 1):
            self.of_char[ord(char)] = symbols[char]
        self.size = np.ones(0x110000, np.int8)
        for width, first in ((2, 0x80), (3, 0x800), (4, 0x10000)):
            self.size[first:] = width
        self.size[[ord(c) for c in pieces if len(c) == 1]] = 1
        newline = "" if any("\n" in piece for piece in pieces) else "\n"
        self.words = re.compile(f" *[^ {newline}]+| +|\n")
        self.long_word = re.compile(f"[^ {newline}]{{{LONGEST_WORD}}}| {{{LONGEST_WORD}}}")
        self.known: dict[str, int] = {}

    def count(self, texts: list[str | None]) -> list[int]:
        """Tokens of each text; a null or empty text has none."""
        split = [[] if not text or self.long_word.search(text) else
                 self.words.findall(" " + text.replace("▁", " ")) for text in texts]
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        new = list(set().union(*split).difference(self.known))
        self.known.update(zip(new, self.merge(new).tolist(), strict=True))
        return [sum(map(self.known.__getitem__, words)) if words or not text else len(self.model.encode(text))
                for text, words in zip(texts, split, strict=True)]

    def _ranked(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged symbol of each pair of neighbours."""
        key = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        found = (self.keys[at] == key) & (left >= 0) & (right >= 0)
        return np.where(found, self.ranks[at], NEVER), self.merged[at]

    def merge(self, words: list[str]) -> np.ndarray:
        """Tokens of each word, all merged in step."""
        chars = np.frombuffer("".join(words).replace(" ", "▁").encode("utf-32-le"), np.uint32)
        word = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), np.int64, len(words)))
        counts = np.bincount(word, self.size[chars], len(words)).astype(np.int64)
        symbol = self.of_char[chars]
        rank, merged = np.full(len(symbol), NEVER, np.int32), np.zeros(len(symbol), np.int32)
        if len(symbol) > 1:
            rank[:-1], merged[:-1] = self._ranked(symbol[:-1], symbol[1:])
            rank[:-1][word[:-1] != word[1:]] = NEVER
        while len(symbol):
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            lengths = np.diff(starts, append=len(word))
            lowest = np.minimum.reduceat(rank, starts)
            live = np.repeat(lowest != NEVER, lengths)
            if not live.all():
                word, symbol, rank, merged = word[live], symbol[live], rank[live], merged[live]
                lowest, lengths = lowest[lowest != NEVER], lengths[lowest != NEVER]
                if not len(word):
                    break
            at = np.flatnonzero(rank == np.repeat(lowest, lengths))
            at = at[np.diff(word[at], prepend=-1) != 0]
            # A merged pair is one token; its characters had counted for two.
            counts[word[at]] -= 1
            symbol[at] = merged[at]
            rank[at] = rank[at + 1]
            keep = np.ones(len(word), bool)
            keep[at + 1] = False
            at = at - np.arange(len(at))
            word, symbol, rank, merged = word[keep], symbol[keep], rank[keep], merged[keep]
            near = np.concatenate([at, at[at > 0] - 1])
            near = near[near < len(word) - 1]
            rank[near], merged[near] = self._ranked(symbol[near], symbol[near + 1])
            rank[near[word[near] != word[near + 1]]] = NEVER
            rank[-1] = NEVER
        return counts


@cache
def token_counter(path: str) -> TokenCounter:
    """The worker's counter for a model file, loaded once."""
    return TokenCounter(path)


def count_tokens(docs: DataFrame, model_path: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """Tokens of every text of ``docs`` (doc_id, text; other columns are ignored).

    Returns one row for each: doc_id, n_bytes (UTF-8), n_tokens, over_limit.  A
    null text counts as empty and has none of either.
    """
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = token_counter(model_path)
        for batch in batches:
            counts = pa.array(counter.count(batch["text"].to_pylist()), pa.int64())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["n_bytes"], counts],
                                             names=["doc_id", "n_bytes", "n_tokens"])

    rows = docs.select(F.col("doc_id").cast("long"), "text",
                       F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    return (rows.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts of all documents, and which pass 4096 tokens."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return count_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
