"""Byte-level BPE encoding and decoding with the tokenizers library.

Byte-level vocabularies write each of the 256 bytes as one printable
character. Encoding maps the UTF-8 bytes of a piece of text to those
characters and lets the library's BPE model merge them; decoding maps the
tokens' characters back to bytes. A character may be split over several
tokens, so decoding joins all bytes first and never decodes token by token.

Documents go through Python in Arrow batches. Most words recur, so each
different word of a batch is encoded once, and the words of recent batches are
remembered (a bounded number of them).

A null text encodes as an empty one. Repeated rows are encoded alike.
"""

from __future__ import annotations

import base64
import re
import string
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

# How byte-level vocabularies cut a text into pieces before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Unicode's white space, which \s means in the pattern.
WHITE_SPACE = "\t-\r \x85\xa0  -     　"

# New words after which a Python worker forgets older ones before it goes on, and the length of those worth remembering.
REMEMBERED_WORDS = 50_000
REMEMBERED_LENGTH = 40

# Bytes of text that a task encodes together, and texts that it then passes on at once.
BYTES_AT_ONCE = 6 << 20
TEXTS_AT_ONCE = 256


def byte_characters() -> list[str]:
    """The character of each byte: itself where printable, else the next free one from U+0100."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    free = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(free)) for b in range(256)]


def _from_ranks(path: str) -> Tokenizer:
    """A tokenizer from a file of ``<base64 bytes> <rank>`` lines.

    The file has no merge list. Every way to cut a token into two other tokens
    is a merge, and merges apply in the order of the tokens they make. A piece
    that is a token itself is taken whole.
    """
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    chars = byte_characters()
    name = {token: "".join(chars[b] for b in token) for token in ranks}
    merges = []
    for token in sorted(ranks, key=ranks.get):
        cuts = [(token[:i], token[i:]) for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks]
        merges += [(name[a], name[b]) for a, b in cuts]
    model = models.BPE(vocab={name[t]: r for t, r in ranks.items()}, merges=merges, ignore_merges=True)
    tokenizer = Tokenizer(model)
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
        [pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated"), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
    )
    return tokenizer


def load_tokenizer(path: str) -> Tokenizer:
    """A byte-level tokenizer from a ``.json`` file or from a ``.tiktoken`` file of ranks."""
    tokenizer = Tokenizer.from_file(path) if path.endswith(".json") else _from_ranks(path)
    tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
    return tokenizer


class _Recent(dict):
    """Ids of recent words, encoded when first asked for.

    ``forget`` drops the words that nobody asked for since it was last called.
    """

    def __init__(self, encode: Callable[[str], bytes]):
        self.encode = encode
        self.older: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            ids = self.encode(word)
        if len(word) <= REMEMBERED_LENGTH:
            self[word] = ids
        return ids

    def forget(self) -> None:
        self.older = dict(self)
        self.clear()


class Encoder:
    """Encodes texts to little-endian unsigned 32-bit ids, as the tokenizer does for whole texts.

    A space before a word always starts a new piece, so words encode
    independently of each other and can be remembered.
    """

    def __init__(self, path: str):
        self.tokenizer = load_tokenizer(path)
        self.pieces = regex.compile(SPLIT_PATTERN)
        self.words = re.compile(f"[{WHITE_SPACE}]*[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+")
        self.characters = dict(enumerate(byte_characters()))
        self.merge = self.tokenizer.model.tokenize
        self.known = _Recent(lambda piece: self._merged(self._mapped(piece)))
        self.spaced = _Recent(self._after_space)  # by the word without its space

    def _mapped(self, piece: str) -> str:
        return piece.encode().decode("latin-1").translate(self.characters)

    def _merged(self, mapped: str) -> bytes:
        return array("I", [token.id for token in self.merge(mapped)]).tobytes()

    def _after_space(self, word: str) -> bytes:
        if word.isascii() and word.isalpha():  # these letters stand for themselves
            return self._merged(self.characters[0x20] + word)
        line, _, next_line = word.partition("\n")
        if next_line and not line[-1].isspace() and not next_line[0].isspace():  # a single line end is a piece of its own
            return self.spaced[line] + self.known["\n"] + self._word(next_line)
        letters = word.rstrip(string.punctuation)
        if not letters.isalpha() or max(letters) >= "ɐ":
            return self._word(" " + word)
        if len(letters) < len(word):  # the marks after the letters are a piece of their own
            return self.spaced[letters] + self.known[word[len(letters) :]]
        return self._merged(self._mapped(" " + word))

    def _word(self, word: str) -> bytes:
        if max(word) < "ɐ":  # letters and digits that every Unicode version agrees on
            return b"".join(map(self.known.__getitem__, self.pieces.findall(word)))
        return array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()

    def _spaced_word(self, word: str) -> bytes:
        """The ids of a word with all white space before it."""
        if word[0] == " " and not word[1:2].isspace() and len(word) > 1:
            return self.spaced[word[1:]]
        return self._word(word)

    def encode(self, text: str) -> bytes:
        return self.encode_all(pa.array([text], pa.string()))[0]

    def encode_all(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text; every different word is looked up once."""
        if len(self.known) + len(self.spaced) > REMEMBERED_WORDS:
            self.known.forget()
            self.spaced.forget()
        split = pc.split_pattern(texts.fill_null(""), " ")
        ends = np.cumsum(pc.list_value_length(split).to_numpy()).tolist()
        coded = split.flatten().dictionary_encode()
        words = coded.dictionary.to_pylist()
        ids = [None if not word or word[0].isspace() else self.spaced[word] for word in words]
        found, at = [], 0
        for n, end in enumerate(ends):
            first, *rest = coded.indices[at:end].to_numpy().tolist()
            at = end
            try:
                after = b"".join(map(ids.__getitem__, rest))
            except TypeError:  # white space right after a space: words can't be cut at single spaces
                found.append(b"".join(map(self._spaced_word, self.words.findall(texts[n].as_py()))))
            else:
                found.append((self._word(words[first]) if words[first] else b"") + after)
        return found


@lru_cache(maxsize=4)
def encoder(path: str) -> Encoder:
    """The Python worker's encoder for a tokenizer file."""
    return Encoder(path)


def encoded_slices(batches: Iterator[pa.RecordBatch], text_at: int, path: str) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """The batches in slices, each with the ids of its texts (null: none)."""
    encode = encoder(path).encode_all
    for batch in batches:
        rows = max(1, len(batch) * BYTES_AT_ONCE // max(1, batch.column(text_at).nbytes))
        for at in range(0, len(batch), rows):
            part = batch.slice(at, rows)
            yield part, encode(part.column(text_at))


@lru_cache(maxsize=4)
def token_bytes(path: str) -> list[bytes]:
    """The bytes of each token id."""
    byte_of = {c: b for b, c in enumerate(byte_characters())}
    vocabulary = load_tokenizer(path).get_vocab()
    table = [b""] * (max(vocabulary.values()) + 1)
    for token, i in vocabulary.items():
        known = all(c in byte_of for c in token)
        table[i] = bytes(byte_of[c] for c in token) if known else token.encode()
    return table


def character_offsets(ids: np.ndarray, path: str) -> np.ndarray:
    """The text position at which each token starts, in code points.

    A token that starts inside a character has that character's position.
    """
    table = token_bytes(path)
    tokens = [table[i] for i in ids.tolist()]
    data = np.frombuffer(b"".join(tokens), dtype=np.uint8)
    begun = np.cumsum((data & 0xC0) != 0x80)  # characters begun up to each byte
    starts = np.cumsum([0, *map(len, tokens)])[:-1]
    return (begun[starts] - 1).astype(np.int32) if len(ids) else np.zeros(0, np.int32)


def _lists(parts: list[bytes]) -> pa.Array:
    """Arrow lists of ints from little-endian 32-bit values."""
    ends = np.cumsum([0, *(len(p) // 4 for p in parts)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(parts), dtype="<i4")))


def encode_documents(
    docs: DataFrame, tokenizer_path: str, text_col: str = "text", with_offsets: bool = False
) -> DataFrame:
    """``docs`` with ``token_ids`` (and ``token_starts``, each token's position in the text)."""
    names = ["token_ids", "token_starts"][: 1 + with_offsets]
    schema = T.StructType([f for f in docs.schema if f.name not in names] + [T.StructField(n, T.ArrayType(T.IntegerType())) for n in names])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, encoded in encoded_slices(batches, text_at, tokenizer_path):
            for at in range(0, len(part), TEXTS_AT_ONCE):
                ids = encoded[at : at + TEXTS_AT_ONCE]
                added = [_lists(ids)]
                if with_offsets:
                    starts = [character_offsets(np.frombuffer(x, dtype="<u4"), tokenizer_path) for x in ids]
                    added.append(_lists([x.tobytes() for x in starts]))
                yield pa.RecordBatch.from_arrays([*part.slice(at, TEXTS_AT_ONCE).columns, *added], names=schema.names)

    docs = docs.drop(*names)
    text_at = docs.columns.index(text_col)
    return docs.mapInArrow(run, schema)


def decode_documents(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """``encoded`` with ``decoded``: the bytes that ``token_ids`` stand for (null ids: no bytes)."""
    schema = T.StructType([*(f for f in encoded.schema if f.name != "decoded"), T.StructField("decoded", T.BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bytes_of = token_bytes(tokenizer_path).__getitem__
        for batch in batches:
            texts = [b"".join(map(bytes_of, ids or ())) for ids in _values(batch.column("token_ids"))]
            kept = [batch.column(f.name) for f in schema if f.name != "decoded"]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(texts, type=pa.binary())], names=schema.names)

    return encoded.drop("decoded").mapInArrow(run, schema)


def _values(lists: pa.Array) -> Iterator[list[int]]:
    """The lists one at a time, as Python ints."""
    return (item.values.to_numpy().tolist() if item.is_valid else [] for item in lists)
