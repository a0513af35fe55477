"""Token ids of whole texts from a tokenizer file, fast enough for large tables.

Texts are cut at blanks and newlines and each distinct piece is encoded once
per task, which gives the same ids for tokenizers that drop white space and
never merge across it.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from countyflow.llm.texts import keyed_texts

END_OF_TEXT = 1
PIECE_COLUMNS = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "ids"]
CACHED_PIECES = 3 << 18
_PLAIN_PIECE = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,!?;:]*)")
# Byte-level vocabularies write bytes that can't be printed as the characters from 256 on.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_CHARACTERS = {b: 256 + n for n, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}


def tokenizer_path(path: str | None = None) -> str:
    """The given tokenizer file, or the word tokenizer in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def id_bytes(tokenizer) -> int:
    """Bytes that an id of this tokenizer takes in packed pieces."""
    return 2 if tokenizer.get_vocab_size() <= 1 << 16 else 4


def piece_bytes(most: int, path: str | None = None) -> int:
    """Bytes of a piece of ``most`` ids."""
    from tokenizers import Tokenizer

    return most * id_bytes(Tokenizer.from_file(tokenizer_path(path)))


class PieceEncoder(dict):
    """Packed ids by piece of text: pieces are encoded when first asked for, and a fixed number is remembered.

    Latin letters with marks after them go straight to the tokenizer's model.
    This skips the preparation of text, which does nothing to such pieces but
    lower their case, split off the marks and spell letters as bytes.  Whether
    that is so is tried out when the tokenizer is opened.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        super().__init__({"": b""})
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        samples = ("The", "aLone,", "Xqzjk", "don", "Streets.!", "i", "Éçàß", "über,")
        self.lowers_words = all(self._general(piece) == self._plain(*_PLAIN_PIECE.fullmatch(piece).groups()) for piece in samples)

    def _general(self, piece: str) -> bytes:
        return array("I", self.tokenizer.encode(piece, add_special_tokens=False).ids).tobytes()

    def _plain(self, word: str, marks: str) -> bytes:
        word = word.lower()
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(BYTE_CHARACTERS)
        return array("I", [token.id for token in self.model.tokenize(word)]).tobytes() + (self._general(marks) if marks else b"")

    def __missing__(self, piece: str) -> bytes:
        match = _PLAIN_PIECE.fullmatch(piece) if self.lowers_words else None
        packed = self._plain(match[1], "") + (self[match[2]] if match[2] else b"") if match else self._general(piece)
        self[piece] = packed
        return packed

    def encode(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """The ids of each text, as 32-bit numbers; NULL counts as empty."""
        for text in texts:
            if len(self) > CACHED_PIECES:
                self.clear()
                self[""] = b""
            yield np.frombuffer(b"".join(map(self.__getitem__, (text or "").replace("\n", " ").split(" "))), "<u4")


def token_pieces(docs: DataFrame, most: int, path: str | None = None, with_ids: bool = True, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Whole texts as token ids, cut into pieces of at most ``most`` ids.

    Returns doc_id, start (the document's ids before the piece), length,
    ids_crc32 (checksum of the ids as little-endian 32-bit numbers),
    doc_tokens and, if wanted, ids (the same ids as little-endian 16-bit
    numbers, or 32-bit ones for a tokenizer of more than 65,536 ids).  Each
    text ends with id 1, which makes NULL and empty texts one id long.  Rows
    without a doc_id are left out; repeated rows are cut once each.
    """
    path = tokenizer_path(path)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(path)
        width = f"<u{id_bytes(encoder.tokenizer)}"
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoder.encode(map(str_or_none, batch.column(1)))):
                ids = np.append(ids, np.array([END_OF_TEXT], "<u4"))
                for start in range(0, len(ids), most):
                    piece = ids[start : start + most]
                    rows.append((doc_id, start, len(piece), zlib.crc32(piece.tobytes()), len(ids), piece.astype(width).tobytes() if with_ids else None))
            columns = list(zip(*rows)) or [[]] * 6
            arrays = [pa.array(c, pa.int64()) for c in columns[:5]] + [pa.array(columns[5], pa.binary())] * with_ids
            yield pa.RecordBatch.from_arrays(arrays, names=PIECE_COLUMNS[: len(arrays)])

    schema = ", ".join(f"{c} {'binary' if c == 'ids' else 'long'}" for c in PIECE_COLUMNS[: 5 + with_ids])
    return keyed_texts(docs, id_col, text_col).mapInArrow(cut, schema)


def str_or_none(value: pa.Scalar) -> str | None:
    """A text out of an Arrow column, one at a time so that a batch isn't held twice."""
    return value.as_py()
