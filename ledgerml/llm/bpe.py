"""Exact byte-pair encoding by dynamic programming over prefixes.

Every prefix of a word has exactly one last token in its byte-pair encoding. The one for
a longer prefix is the token that ends there, starts where a shorter prefix ends, and is
compatible with that prefix's last token: encoding the two side by side would leave both
as they are. So one pass over the prefixes finds the encoding, without merging anything.
"""

from __future__ import annotations

import gc
import hashlib
import json
import re
from array import array
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# How the byte-level vocabulary's own tokenizer parts a text into words.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

_SPACE_AFTER_SPACE = re.compile(r"\s ")

# Encoded words that a Python worker remembers; the memory starts anew when it is full.
REMEMBERED_WORDS = 160_000
# Tested pairs of tokens that it remembers likewise.
REMEMBERED_PAIRS = 250_000

# Texts whose ids are held in memory together before they go back to Spark.
TEXTS_AT_ONCE = 500


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the vocabulary file.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    characters from 256 on, in order.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class _Remembered(dict):
    """Ids of encoded strings, as little-endian unsigned 32-bit numbers; missing ones are encoded."""

    def __init__(self, encode):
        super().__init__()
        self._encode = encode

    def __missing__(self, text: str) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        ids = self[text] = self._encode(text)
        return ids


class _Follows(dict):
    """Whether each token may follow the token ``left`` in an encoding; pairs are tested when first met."""

    __slots__ = ("_encoder", "_left")

    def __init__(self, encoder: BytePairEncoder, left: int):
        super().__init__()
        self._encoder, self._left = encoder, left

    def __missing__(self, token: int) -> bool:
        self._encoder.pairs += 1
        fits = self[token] = self._encoder.compatible(self._left, token)
        return fits


class BytePairEncoder:
    """Encoder and decoder for a byte-level vocabulary in the ``tokenizers`` JSON format."""

    def __init__(self, vocabulary_json: str):
        spec = json.loads(vocabulary_json)
        letters = _byte_letters()
        ids = spec["model"]["vocab"]
        self._bytes = {i: bytes(letters[c] for c in token) for token, i in ids.items()}
        # Order in which merges apply, and the two parts each merged token was made of.
        self._rank: dict[tuple[int, int], int] = {}
        self._made = {i: (-1, i, i) for i, b in self._bytes.items() if len(b) == 1}
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            a, b = ids[left], ids[right]
            self._rank[a, b] = rank
            self._made.setdefault(ids[left + right], (rank, a, b))
        self._special = {t["content"]: t["id"] for t in spec.get("added_tokens") or []}
        self._bytes |= {i: t.encode("utf-8") for t, i in self._special.items()}
        self._table = [self._bytes.get(i, b"") for i in range(max(self._bytes) + 1)]
        self._special_split = regex.compile(
            "(" + "|".join(map(regex.escape, sorted(self._special, key=len, reverse=True))) + ")") if self._special else None
        self._split = regex.compile(SPLIT)
        self._endings = ahocorasick.Automaton()
        self._single = {self._bytes[i][0]: i for i in self._made if len(self._bytes[i]) == 1}
        for i in self._made:
            token = self._bytes[i]
            if len(token) > 1:
                self._endings.add_word(token.decode("latin-1"), (len(token), i))
        self._endings.make_automaton()
        self._after = [_Follows(self, i) for i in range(len(self._table))]
        self._length = [*map(len, self._table)]
        self.pairs = 0
        self._at_start = dict.fromkeys(self._made, True)
        self._words = _Remembered(lambda w: array("I", self.encode_word(w.encode("utf-8"))).tobytes())
        self._after_space = _Remembered(lambda piece: self._by_word(" " + piece))

    def compatible(self, left: int, right: int) -> bool:
        """Whether the encoding of the two tokens' joined bytes is these two tokens.

        It isn't if some merge across the border comes before the merges that hid its two
        parts. Merges are undone from the last one backwards; at equal rank the one
        further left was applied first.
        """
        x, y, hides_x, hides_y = left, right, len(self._rank), len(self._rank)
        while True:
            rank = self._rank.get((x, y))
            if rank is not None and rank < hides_x and rank <= hides_y:
                return False
            (made_x, _, x_right), (made_y, y_left, _) = self._made[x], self._made[y]
            if made_x < 0 and made_y < 0:
                return True
            if made_x > made_y:
                x, hides_x = x_right, made_x
            else:
                y, hides_y = y_left, made_y

    def encode_word(self, word: bytes) -> list[int]:
        """Token ids of one word (any bytes), by the last token of every prefix."""
        after = self._after
        if self.pairs >= REMEMBERED_PAIRS:
            for follows in after:
                follows.clear()
            self.pairs = 0
        # By last byte of a prefix: its last token, and what may follow that. It is the byte alone
        # unless a longer token fits. The empty prefix comes last, at -1.
        last = [*map(self._single.__getitem__, word)]
        follows = [*map(after.__getitem__, last), self._at_start]
        settled = -1
        for end, (length, token) in self._endings.iter(word.decode("latin-1")):
            if end != settled and follows[end - length][token]:
                last[end], follows[end], settled = token, after[token], end
        ids, at, length = [], len(word) - 1, self._length
        while at >= 0:
            ids.append(last[at])
            at -= length[last[at]]
        return ids[::-1]

    def _by_word(self, text: str) -> bytes:
        return b"".join(map(self._words.__getitem__, self._split.findall(text)))

    def _plain(self, text: str) -> bytes:
        """Encode a text without special tokens.

        Where a space follows a character that isn't white space, a new word starts, whatever
        else stands around it. So if all spaces are like that, the pieces between them can be
        looked up with no need to part the text by pattern.
        """
        if _SPACE_AFTER_SPACE.search(text):
            return self._by_word(text)
        first, *pieces = text.split(" ")
        return self._by_word(first) + b"".join(map(self._after_space.__getitem__, pieces))

    def encode(self, text: str) -> bytes:
        """Ids of a whole text as little-endian unsigned 32-bit numbers.

        The strings of special tokens become these tokens; no others are added.
        """
        parts = self._special_split.split(text) if self._special_split else [text]
        out = []
        for i, part in enumerate(parts):
            if i % 2:
                out.append(np.array([self._special[part]], dtype="<u4").tobytes())
            else:
                out.append(self._plain(part))
        return b"".join(out)

    def decode(self, ids: bytes) -> str:
        """Text of encoded ids; bytes that are no UTF-8 become replacement characters."""
        table = self._table
        return b"".join([table[i] for i in np.frombuffer(ids, dtype="<u4").tolist()]).decode("utf-8", "replace")


_encoders: dict[str, BytePairEncoder] = {}


def _encoder(vocabulary_json: str) -> BytePairEncoder:
    """One encoder per Python worker and vocabulary, kept between tasks."""
    key = hashlib.sha256(vocabulary_json.encode()).hexdigest()
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = BytePairEncoder(vocabulary_json)
        gc.freeze()  # the tables stay for good, so collections needn't walk them
    return _encoders[key]


def encode_texts(docs: DataFrame, vocabulary_file: str, text_col: str = "text", keep_ids: bool = True) -> DataFrame:
    """Encode and decode every whole text.

    Adds ``n_tokens``, ``token_ids`` (array of int, only with ``keep_ids``), ``ids_sha256``
    (of the ids as little-endian unsigned 32-bit numbers) and ``decoded_sha256`` (of the
    decoded text in UTF-8). Null and empty texts have no tokens. Rows are independent, so
    repeated rows and null ids are no special case. Existing columns named like the added
    ones are replaced. The vocabulary file is read by the caller's process only.
    """
    with open(vocabulary_file, encoding="utf-8") as f:
        vocabulary = docs.sparkSession.sparkContext.broadcast(f.read())
    fields = "n_tokens: bigint, ids_sha256: string, decoded_sha256: string" + ", token_ids: array<int>" * keep_ids

    @F.arrow_udf(f"struct<{fields}>")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(vocabulary.value)
        for texts in (batch.slice(at, TEXTS_AT_ONCE) for batch in batches for at in range(0, len(batch), TEXTS_AT_ONCE)):
            n_tokens, hashes, decoded, kept = [], [], [], []
            for text in texts:
                ids = encoder.encode(text.as_py() or "")
                n_tokens.append(len(ids) // 4)
                hashes.append(hashlib.sha256(ids).hexdigest())
                decoded.append(hashlib.sha256(encoder.decode(ids).encode("utf-8")).hexdigest())
                if keep_ids:
                    kept.append(ids)
            columns = [pa.array(n_tokens, pa.int64()), pa.array(hashes, pa.string()), pa.array(decoded, pa.string())]
            if keep_ids:
                ends = np.concatenate([[0], np.cumsum(n_tokens)]).astype(np.int32)
                columns.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(kept), "<i4"))))
            yield pa.StructArray.from_arrays(columns, names=[f.split(":")[0] for f in fields.split(", ")])

    added = ["n_tokens", *["token_ids"] * keep_ids, "ids_sha256", "decoded_sha256"]
    data = docs.drop("n_tokens", "token_ids", "ids_sha256", "decoded_sha256")
    return data.withColumn("__encoded", encoded(F.col(text_col))).select(
        *data.columns, *[F.col(f"__encoded.{c}").alias(c) for c in added])
