"""BPE encoding of texts of any length: halves are encoded in parallel and joined exactly.

The tokenizer cuts a text into pieces (words, numbers, runs of signs or white
space) and merges bytes within each piece, so a long text can be cut between
pieces and encoded part by part. Text without such borders, like a language
written without spaces or encoded data, is one long piece. It is halved until
the parts are short. Where two encoded halves meet, merges may cross the
border: a window around it is encoded anew and grows until it begins and ends
with the same tokens as the halves have there. Since each pair of neighbouring
tokens is then one that the tokenizer makes, the whole is what it makes of the
whole text.

Parts of long texts are dealt over all tasks; short texts are encoded where
they are read. Ids are stored as little-endian unsigned 32-bit integers.

A null text counts as empty and has no ids. Repeated rows are encoded alike.
Columns of the input keep their names and values, but for one called like the
result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from txsentry.llm.byte_bpe import SPLIT_PATTERN, WHITE_SPACE, byte_characters, token_bytes

# Characters up to which a text is encoded in one go.
PART_CHARS = 16_384

# Tokens on each side of a join that are encoded anew at first.
FIRST_WINDOW = 4

# What a part of a text is.
TEXT, PIECE, REST_OF_PIECE = range(3)
PARTS = "array<struct<kind: int, text: string>>"

# White space and the word after it. Each match begins where a new piece begins.
WORD = re.compile(f"[{WHITE_SPACE}]*[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+")


class Codec:
    """Encodes and decodes with a byte-level vocabulary whose ids follow the order of its merges."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.added = {token.content: i for i, token in self.tokenizer.get_added_tokens_decoder().items()}
        self.added_pattern = re.compile("|".join(map(re.escape, self.added)) or r"(?!)")
        self.bytes_of = token_bytes(path)
        added_ids = set(self.added.values())
        self.texts = tiktoken.Encoding(
            path, pat_str=SPLIT_PATTERN, special_tokens=self.added,
            mergeable_ranks={token: i for i, token in enumerate(self.bytes_of) if i not in added_ids},
        )
        self.characters = dict(enumerate(byte_characters()))

    def encode_text(self, text: str) -> np.ndarray:
        return self.texts.encode_to_numpy(text, allowed_special="all")

    def encode_piece(self, data: bytes) -> np.ndarray:
        """The ids of bytes that the tokenizer doesn't split before merging."""
        merged = self.tokenizer.model.tokenize(data.decode("latin-1").translate(self.characters))
        return np.array([token.id for token in merged], dtype=np.uint32)

    def to_bytes(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, ids.tolist()))

    def parts(self, text: str) -> Iterator[tuple[int, str]]:
        """``(kind, text)`` of parts of at most about ``PART_CHARS`` characters that can be encoded apart."""
        start = 0
        for word in WORD.finditer(text):
            begin, end = word.span()
            if end - start > PART_CHARS and begin > start:
                yield TEXT, text[start:begin]
                start = begin
            if end - begin > PART_CHARS:
                yield from self._parts_of_word(word.group())
                start = end
        if start < len(text) or not text:
            yield TEXT, text[start:]

    def _parts_of_word(self, word: str) -> Iterator[tuple[int, str]]:
        at = 0
        for token in self.added_pattern.finditer(word):
            yield from self._parts_of_pieces(word[at : token.start()])
            yield TEXT, token.group()
            at = token.end()
        yield from self._parts_of_pieces(word[at:])

    def _parts_of_pieces(self, text: str) -> Iterator[tuple[int, str]]:
        """Short pieces together; white space (which the split judges by what follows) and long pieces by themselves."""
        start = end = 0
        for _, (begin, end) in self.tokenizer.pre_tokenizer.pre_tokenize_str(text):
            alone = end - begin > PART_CHARS or text[end - 1] in WHITE_SPACE_CHARACTERS
            if begin > start and (alone or end - start > PART_CHARS):
                yield TEXT, text[start:begin]
                start = begin
            if alone:
                halves = 1 << max(0, (end - begin - 1) // PART_CHARS).bit_length()
                cuts = np.linspace(begin, end, halves + 1).astype(int).tolist()
                for number, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    yield REST_OF_PIECE if number else PIECE, text[a:b]
                start = end
        if end > start:
            yield TEXT, text[start:end]

    def join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The ids of a piece from those of its two halves."""
        reach = FIRST_WINDOW
        while True:
            before, after = left[-reach:], right[:reach]
            window = self.encode_piece(self.to_bytes(before) + self.to_bytes(after))
            begins = len(before) == len(left) or window[0] == before[0]
            ends = len(after) == len(right) or window[-1] == after[-1]
            if begins and ends:
                return np.concatenate([left[: len(left) - len(before)], window, right[len(after) :]])
            reach *= 2

    def join_all(self, parts: list[np.ndarray]) -> np.ndarray:
        """The ids of a piece from those of its parts, joined in pairs, then in pairs of pairs."""
        while len(parts) > 1:
            odd = parts[len(parts) & ~1 :]
            parts = [*map(self.join, parts[::2], parts[1::2]), *odd]
        return parts[0]


WHITE_SPACE_CHARACTERS = frozenset(filter(re.compile(f"[{WHITE_SPACE}]").match, map(chr, range(0x3001))))


@lru_cache(maxsize=2)
def codec(path: str) -> Codec:
    """The Python worker's codec for a tokenizer file."""
    return Codec(path)


def _pack(ids: np.ndarray) -> bytes:
    return ids.astype("<u4").tobytes()


def _unpack(data: bytes) -> np.ndarray:
    return np.frombuffer(data, dtype="<u4")


def encode_texts(docs: DataFrame, tokenizer_path: str, text_col: str = "text", name: str = "token_bytes") -> DataFrame:
    """``docs`` with the ids of each text in the binary column ``name``.

    ``tokenizer_path`` is a ``.json`` file of the tokenizers library with a
    byte-level split. Strings of its added tokens become those tokens, as the
    library has it by default.
    """

    @F.pandas_udf("binary")
    def encoded(texts: pd.Series) -> pd.Series:
        encode = codec(tokenizer_path).encode_text
        return texts.map(lambda text: _pack(encode(text)))

    @F.pandas_udf(PARTS)
    def cut(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: [{"kind": kind, "text": part} for kind, part in codec(tokenizer_path).parts(text)])

    @F.pandas_udf("binary")
    def encoded_part(kinds: pd.Series, texts: pd.Series) -> pd.Series:
        coder = codec(tokenizer_path)
        ids = [coder.encode_text(text) if kind == TEXT else coder.encode_piece(text.encode()) for kind, text in zip(kinds, texts)]
        return pd.Series(map(_pack, ids))

    @F.pandas_udf("binary")
    def joined(parts: pd.Series) -> pd.Series:
        return parts.map(lambda rows: _joined(codec(tokenizer_path), rows))

    docs = docs.drop(name)
    columns = docs.columns
    text: Column = F.coalesce(F.col(text_col), F.lit(""))
    is_long = F.char_length(text) > PART_CHARS
    short = docs.filter(~is_long).withColumn(name, encoded(text))

    row = F.struct(*columns)
    numbered = docs.filter(is_long).select(row.alias("row"), F.monotonically_increasing_id().alias("key"), cut(text).alias("parts"))
    parts = numbered.select("key", F.posexplode("parts").alias("place", "part"), "row").select(
        "key", "place", "part", F.when(F.col("place") == 0, F.col("row")).alias("row")
    )
    done = parts.repartition("key", "place").select(
        "key", "row", F.struct("place", "part.kind", encoded_part("part.kind", "part.text").alias("ids")).alias("part")
    )
    whole = done.groupBy("key").agg(F.first("row", ignorenulls=True).alias("row"), F.sort_array(F.collect_list("part")).alias("parts"))
    return short.unionByName(whole.select("row.*", joined("parts").alias(name)))


def _joined(coder: Codec, parts: list[dict]) -> bytes:
    """The ids of a text from those of its parts, in order."""
    pieces: list[list[np.ndarray]] = []
    for part in parts:
        if part["kind"] != REST_OF_PIECE:
            pieces.append([])
        pieces[-1].append(_unpack(part["ids"]))
    return b"".join(_pack(coder.join_all(piece)) for piece in pieces)


def decoded_text(ids: Column, tokenizer_path: str) -> Column:
    """The text that packed ids stand for (null: empty). Bytes that are no UTF-8 become U+FFFD, as in the library."""

    @F.pandas_udf("string")
    def decode(packed: pd.Series) -> pd.Series:
        coder = codec(tokenizer_path)
        return packed.map(lambda data: coder.to_bytes(_unpack(data or b"")).decode("utf-8", "replace"))

    return decode(ids)
