"""Token counts by a byte-level BPE tokenizer, in bounded memory whatever a text's length.

Byte-level BPE first splits a text into words, from left to right and looking
one character ahead at most, and then merges inside each word.  So if two
overlapping chunks of a text both begin a word at the same place, they agree
from there on, and their tokens can be spliced at that place.  Huge texts are
encoded in such chunks.  In other texts every space after a printable ASCII
character begins a word: they are cut there, and a piece that was met before
isn't encoded again.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

CHUNK = 32_768
OVERLAP = 512
REMEMBERED_CHARACTERS = 8_000_000
CUT = re.compile(r"(?<=[!-~])(?= )")


class Words:
    """Where the words of ``text[begin:end]`` start, and the number of tokens before each."""

    def __init__(self, tokenizer: Tokenizer, text: str, begin: int, end: int):
        self.end = min(end, len(text))
        encoding = tokenizer.encode(text[begin:self.end], add_special_tokens=False)
        words = np.array(encoding.word_ids)
        first = np.flatnonzero(np.concatenate(([True], words[1:] != words[:-1])))
        self.starts = np.array(encoding.offsets)[first, 0] + begin
        self.before, self.tokens = first, len(words)

    def tokens_before(self, place: int) -> int:
        return int(self.before[np.searchsorted(self.starts, place)])


class TokenCounter:
    """Counts the tokens of whole texts exactly as the tokenizer does.

    Special tokens written out in a text count as the tokenizer treats them by
    default.  Tokenizers other than plain byte-level BPE get each text whole.
    """

    def __init__(self, definition: str, chunk: int = CHUNK, overlap: int = OVERLAP):
        self.tokenizer, self.chunk, self.overlap = Tokenizer.from_str(definition), chunk, overlap
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        added = self.tokenizer.get_added_tokens_decoder().values()
        self.longest_added = max([len(t.content) for t in added], default=0)
        split = self.tokenizer.pre_tokenizer
        self.divisible = (self.tokenizer.normalizer is None and isinstance(split, ByteLevel) and not split.add_prefix_space
                          and not any(t.lstrip or t.rstrip or t.single_word or " " in t.content for t in added))
        self.known: dict[str, int] = {}
        self.remembered = 0

    def _spliced(self, text: str) -> int:
        """Tokens of a huge text, from overlapping chunks."""
        total, start = 0, 0  # tokens before ``start``, where a word of the whole text begins
        here = Words(self.tokenizer, text, 0, self.chunk + self.overlap)
        while here.end < len(text):
            overlap, common = self.overlap, []
            while not len(common):
                begin = max(start, here.end - overlap)
                following = Words(self.tokenizer, text, begin, here.end + max(self.chunk, overlap))
                # What lies closer to the chunk's end might look different with the text beyond it.
                sure = (here.starts == start) | (here.starts > start) & (here.starts < here.end - self.longest_added - 1)
                common = np.intersect1d(here.starts[sure], following.starts)
                overlap *= 2
            total += here.tokens_before(common[-1]) - here.tokens_before(start)
            start, here = common[-1], following
        return total + here.tokens - here.tokens_before(start)

    def counts(self, texts: list[str]) -> list[int]:
        if not self.divisible:
            return [len(e) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        if self.remembered > REMEMBERED_CHARACTERS:
            self.known, self.remembered = {}, 0
        pieces = [CUT.split(text) if len(text) <= self.chunk else None for text in texts]
        new = list({piece for parts in pieces if parts for piece in parts if piece not in self.known})
        self.known.update(zip(new, map(len, self.tokenizer.encode_batch_fast(new, add_special_tokens=False))))
        self.remembered += sum(map(len, new))
        return [self._spliced(text) if parts is None else sum(map(self.known.__getitem__, parts))
                for text, parts in zip(texts, pieces)]


@lru_cache(maxsize=2)
def _counter(definition: str) -> TokenCounter:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a worker for each core
    return TokenCounter(definition)


def read_definition(path: str) -> str:
    """The tokenizer's JSON file; its size is that of a vocabulary, whatever the corpus."""
    with open(os.path.expanduser(path), encoding="utf-8") as file:
        return file.read()


def token_count(text: Column, definition: str) -> Column:
    """Number of tokens of a text column as a long; null and empty texts have none."""
    @F.pandas_udf("long")
    def counted(texts: pd.Series) -> pd.Series:
        return pd.Series(_counter(definition).counts(texts.fillna("").tolist()), dtype="int64")
    return counted(text)
