"""Byte-pair encoding by forced boundaries, and decoding.

Merges only ever build tokens of the vocabulary. Where two neighbouring bytes stand together
in no token, no merge can join them, so the text may be cut there for certain. The fragments
between such cuts are encoded independently, each distinct one once per worker, and their ids
are concatenated: the result is what the tokenizer gives for the whole text, however long.
"""

from __future__ import annotations

import os
from array import array
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from starforge.llm.common import read_table
from starforge.session import ship_package

SPACES = b"\t\n\x0b\x0c\r "
# Last bytes of the white space characters beyond ASCII, which the split pattern also knows.
WIDE_SPACE_ENDS = [*range(0x80, 0x8B), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF]
# Letters before this one keep their length when lower-cased.
LATIN_END = "\u0130"
# Marks after a word. Special tokens end in none of them.
MARKS = b".,;:!?)%#$&*"
CONTRACTIONS = ("re", "ve", "ll")


@lru_cache(maxsize=4)
def load_tokenizer(path: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


def byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the other bytes for the characters
    from U+0100 on, in order.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {**{chr(b): b for b in printable}, **{chr(256 + i): b for i, b in enumerate(others)}}


@lru_cache(maxsize=4)
def token_bytes(path: str) -> list[bytes]:
    """The bytes of every token of a byte-level vocabulary, by id."""
    alphabet = byte_alphabet()
    vocabulary = load_tokenizer(path).get_vocab()
    tokens = [b""] * (max(vocabulary.values()) + 1)
    for token, number in vocabulary.items():
        tokens[number] = bytes(alphabet[c] for c in token)
    return tokens


def certain_cuts(tokens: list[bytes]) -> np.ndarray:
    """Table [left byte, right byte] of the places where a text may be cut.

    No token holds the pair, and the pattern that splits texts into words before any merge
    finds the same words in the parts: a cut never parts a character, white space from the
    word after it, or an apostrophe from its neighbours.
    """
    cut = np.ones((256, 256), bool)
    for token in tokens:
        for left, right in zip(token, token[1:]):
            cut[left, right] = False
    cut[:, 0x80:0xC0] = False
    cut[ord("'"), :] = cut[:, ord("'")] = False
    for left, right in CONTRACTIONS:
        cut[ord(left), ord(right)] = False
    spaces = np.isin(np.arange(256), list(SPACES))
    cut[np.ix_(spaces | np.isin(np.arange(256), WIDE_SPACE_ENDS), ~spaces)] = False
    return cut


class FragmentEncoder(dict):
    """Ids of text fragments as little-endian 32-bit integers, kept for `limit` fragments.

    Fragments beyond the limit, and long ones, are encoded again each time.
    """

    limit = 300_000
    longest = 64

    def __init__(self, path: str, split, lower: bool):
        super().__init__()
        self.tokenizer = load_tokenizer(path)
        self.model = self.tokenizer.model
        self.split = split
        self.lower = lower
        self.letters = str.maketrans({chr(b): c for c, b in byte_alphabet().items()})

    def __missing__(self, fragment: bytes) -> bytes:
        word = fragment.rstrip(MARKS)
        text = word.decode()
        if word != fragment and text[-1:].isalpha() and text[-1:] < LATIN_END:
            # The split pattern always parts letters from the marks after them.
            ids = self[word] + self[fragment[len(word):]]
        else:
            ids = array("I", self._merge(text if word == fragment else fragment.decode())).tobytes()
        if len(fragment) <= self.longest and len(self) < self.limit:
            self[fragment] = ids
        return ids

    def _merge(self, text: str) -> list[int]:
        # A plain Latin word is one piece for the merges: no pattern needs to split it.
        if text.isascii() and text.isalpha():
            # These letters stand for themselves in the vocabulary.
            symbols = text.lower() if self.lower else text
        elif text.removeprefix(" ").isalpha() and max(text) < LATIN_END:
            text = text.lower() if self.lower else text
            symbols = text.encode().decode("latin-1").translate(self.letters)
        else:
            return self.tokenizer.encode(text, add_special_tokens=False).ids
        return [token.id for token in self.model.tokenize(symbols)]

    def encode(self, text: str | None) -> bytes:
        """Ids of a whole text; a null text is empty."""
        return b"".join(map(self.__getitem__, self.split((text or "").encode())))


@lru_cache(maxsize=4)
def byte_level_encoder(path: str) -> FragmentEncoder:
    """Encoder for a byte-level vocabulary, which keeps white space."""
    cut = certain_cuts(token_bytes(path))

    def split(text: bytes) -> list[bytes]:
        data = np.frombuffer(text, np.uint8)
        places = (np.flatnonzero(cut[data[:-1], data[1:]]) + 1).tolist()
        return [text[i:j] for i, j in zip([0, *places], [*places, len(text)])]

    return FragmentEncoder(path, split, lower=False)


@lru_cache(maxsize=4)
def word_encoder(path: str) -> FragmentEncoder:
    """Encoder for a vocabulary of lower-case words, whose tokenizer drops all white space."""
    return FragmentEncoder(path, bytes.split, lower=True)


def encode_column(text, tokenizer_path: str):
    """Column of the token ids of `text`: 4 bytes each, little-endian; a null text has none."""
    @pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        return texts.map(byte_level_encoder(tokenizer_path).encode)

    return encode(text)


def decode_column(ids, tokenizer_path: str):
    """Column of the texts that token `ids` stand for; ids outside the vocabulary are left out.

    Bytes that are no valid UTF-8, as when a character was cut, become U+FFFD.
    """
    @pandas_udf("string")
    def decode(rows: pd.Series) -> pd.Series:
        tokens = token_bytes(tokenizer_path)

        def text(row: bytes | None) -> str:
            numbers = np.frombuffer(row or b"", "<u4")
            known = numbers[numbers < len(tokens)].tolist()
            return b"".join([tokens[i] for i in known]).decode("utf-8", "replace")

        return rows.map(text)

    return decode(ids)


def encode_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """`docs` with the token ids of each text in `ids`; all other columns and rows stay.

    Null and empty texts have no ids. Repeated rows are encoded like any other. Strings of
    special tokens inside a text become these tokens, as the tokenizer does by default.
    """
    ship_package(docs.sparkSession)
    return docs.withColumn("ids", encode_column(F.col("text"), tokenizer_path))


def decode_documents(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """`encoded` with the text of each row's `ids` in `decoded`."""
    ship_package(encoded.sparkSession)
    return encoded.withColumn("decoded", decode_column(F.col("ids"), tokenizer_path))


def document_round_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token count, digest of the ids and digest of the decoded text of every document."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoded = encode_documents(read_table(spark, base_dir, "documents"), path)
    return decode_documents(encoded, path).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
