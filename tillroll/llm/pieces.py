"""SentencePiece encoding that keeps, for every piece, its bytes in the source text.

The model's normaliser rewrites a text before pieces are formed: at each
position the longest entry of its compiled character map is replaced, white
space is marked, and a marker is put in front.  ``Normalizer`` does this while
recording where every output byte came from.  Pieces tile the normalised text,
so their lengths give normalised offsets, and the record turns these into
source offsets.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_format

MARK = "▁".encode()
ROWS_PER_BATCH = 500


class CharacterMap:
    """Longest-prefix lookup in a compiled character map.

    The map is a four-byte length, a double-array trie of 32-bit units and the
    replacement strings, each ended by a zero byte.  A unit holds a label (low
    8 bits), a has-value flag (bit 8) and an offset to its children (bits 10
    and up, in steps of 256 when bit 9 is set); a value unit has bit 31 set.
    """

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled, "<u4", size // 4, 4).tolist() if compiled else []
        self.replacements = compiled[4 + size:]

    @staticmethod
    def _children(unit: int) -> int:
        return (unit >> 10) << ((unit & (1 << 9)) >> 6)

    def longest(self, text: bytes, at: int) -> tuple[int, bytes] | None:
        """(bytes matched, replacement) of the longest entry that starts at ``at``, if any."""
        found, node = None, self._children(self.units[0])
        for n in range(at, len(text)):
            node ^= text[n]
            unit = self.units[node] if node < len(self.units) else 0
            if unit & 0x800000FF != text[n]:
                break
            node ^= self._children(unit)
            if unit >> 8 & 1:
                found = n + 1 - at, self.units[node] & 0x7FFFFFFF
        if found is None:
            return None
        start = found[1]
        return found[0], self.replacements[start:self.replacements.index(b"\0", start)]


class Normalizer:
    """Normalised bytes of a text with the source offset of each."""

    def __init__(self, spec):
        self.characters = CharacterMap(spec.precompiled_charsmap) if spec.precompiled_charsmap else None
        self.mark = MARK if spec.escape_whitespaces else b" "
        self.front = spec.add_dummy_prefix
        self.trim = spec.remove_extra_whitespaces

    def _mapped(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Text after the character map, and source offsets (one more than bytes)."""
        if self.characters is None:
            return np.frombuffer(text, np.uint8), np.arange(len(text) + 1)
        out, source, at = bytearray(), [], 0
        while at < len(text):
            step = 1 if text[at] < 0x80 else 2 if text[at] < 0xE0 else 3 if text[at] < 0xF0 else 4
            taken, new = self.characters.longest(text, at) or (step, text[at:at + step])
            out += new
            source += [at] * len(new)
            at += taken
        return np.frombuffer(bytes(out), np.uint8), np.array([*source, len(text)])

    def __call__(self, text: bytes) -> tuple[bytes, np.ndarray]:
        chars, source = self._mapped(text)
        if self.trim and len(chars):
            space = chars == 0x20
            keep = ~(space & np.concatenate(([True], space[:-1])))
            if keep.any() and space[np.flatnonzero(keep)[-1]]:
                keep[np.flatnonzero(keep)[-1]] = False
            chars, source = chars[keep], np.append(source[:-1][keep], source[-1])
        if not len(chars):
            return b"", source[-1:]
        width = np.where(chars == 0x20, len(self.mark), 1)
        offsets = np.repeat(source[:-1], width)
        marked = chars.tobytes().replace(b" ", self.mark)
        if self.front:
            marked, offsets = self.mark + marked, np.concatenate(([source[0]] * len(self.mark), offsets))
        return marked, np.append(offsets, source[-1])


class PieceEncoder:
    """Encoder and decoder of one model file, given as bytes."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        proto = model_format.ModelProto.FromString(model)
        self.normalize = Normalizer(proto.normalizer_spec)
        byte = model_format.ModelProto.SentencePiece.BYTE
        self.lengths = np.array([1 if p.type == byte else len(p.piece.encode()) for p in proto.pieces])
        self.unknown = self.library.unk_id()

    def spans(self, text: str, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and end source byte of each piece."""
        normalized, source = self.normalize(text.encode())
        lengths = self.lengths[ids]
        if (ids == self.unknown).any():
            lengths = np.array([len(p.encode()) for p in self.library.encode(text, out_type=str)])
        ends = np.cumsum(lengths)
        if len(ids) and ends[-1] != len(normalized):
            raise ValueError("pieces do not tile the normalised text")
        return source[ends - lengths].astype(np.int32), source[ends].astype(np.int32)


@lru_cache(maxsize=2)
def _encoder(model: bytes) -> PieceEncoder:
    return PieceEncoder(model)


def read_model(path: str) -> bytes:
    """The model file's bytes; its size is that of a vocabulary, whatever the corpus."""
    with open(os.path.expanduser(path), "rb") as file:
        return file.read()


def encode_texts(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, ids, starts, ends, decoded) per document: piece ids, the first and end byte of each in the
    source text, and the text decoded from them.

    Whole texts are encoded, without begin or end ids.  Null texts count as
    empty: no pieces, decoded to the empty text.  The marker put in front of a
    text covers no source byte, so a piece that is only this marker has an
    empty span.  Repeated rows stay; other columns are ignored.
    """
    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_PER_BATCH):
                part = batch.slice(at, ROWS_PER_BATCH)
                texts = [text or "" for text in part.column(1).to_pylist()]
                found = encoder.library.encode(texts, num_threads=1)
                decoded = encoder.library.decode(found, num_threads=1)
                ids = [np.array(i, np.int32) for i in found]
                starts, ends = zip(*[encoder.spans(text, i) for text, i in zip(texts, ids)])
                numbers = [pa.array(column, pa.list_(pa.int32())) for column in (ids, starts, ends)]
                yield pa.RecordBatch.from_arrays([part.column(0), *numbers, pa.array(decoded, pa.string())],
                                                 ["id", "ids", "starts", "ends", "decoded"])

    chosen = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return chosen.mapInArrow(encoded, "id long, ids array<int>, starts array<int>, ends array<int>, decoded string"
                             ).withColumnRenamed("id", id_col)
