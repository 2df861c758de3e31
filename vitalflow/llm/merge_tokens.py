"""Exact SentencePiece encoding and decoding for merge-type (BPE) models.

Merging bottom-up and matching top-down give the same tokens if every pair of neighbours is
what merging makes of the two tokens' joint text. So the encoder walks the text by longest
match (Aho-Corasick), checks each new token against the one before it by re-merging the
two, takes the next shorter match when they clash, and steps back when none is left. A bit
for each position from which no encoding can go on keeps the walk linear.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

SPACE = "▁"  # stands for a space in pieces
NORMAL, CONTROL, BYTE = 1, 3, 6  # piece types of the model format
BPE = 2  # model type of the model format
LATIN = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f"
CACHED_CHUNKS = 1 << 19
CACHED_CHARS = 48
KEPT_PAIRS = 1 << 20
NEVER = float("-inf")


@dataclass(frozen=True)
class Vocabulary:
    """What encoding and decoding need of a model."""

    ids: dict[str, int]
    scores: dict[str, float]
    bytes_at: int
    surfaces: list[bytes]
    begin: int
    end: int
    dummy_prefix: bool


def read_vocabulary(model_bytes: bytes) -> Vocabulary:
    """The vocabulary in the bytes of a SentencePiece model file.

    Raises ``ValueError`` for models that this encoder does not cover: other types than BPE,
    text normalisation, user-defined symbols, or no byte pieces for unknown characters.
    """
    from sentencepiece import sentencepiece_model_pb2

    model = sentencepiece_model_pb2.ModelProto()
    model.ParseFromString(model_bytes)
    kinds = [p.type for p in model.pieces]
    rules = model.normalizer_spec
    first_byte = kinds.index(BYTE) if BYTE in kinds else -1
    if model.trainer_spec.model_type != BPE or set(kinds) - {NORMAL, 2, CONTROL, BYTE}:
        raise ValueError("only BPE models without user-defined symbols are supported")
    if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.escape_whitespaces:
        raise ValueError("only models that leave the text as it is are supported")
    if kinds[first_byte:first_byte + 256] != [BYTE] * 256:
        raise ValueError("only models with byte pieces are supported")
    surfaces = [
        b"" if kind == CONTROL else bytes([i - first_byte]) if kind == BYTE
        else p.piece.replace(SPACE, " ").encode()
        for i, (p, kind) in enumerate(zip(model.pieces, kinds))
    ]
    normal = [(i, p) for i, p in enumerate(model.pieces) if p.type == NORMAL]
    return Vocabulary({p.piece: i for i, p in normal}, {p.piece: p.score for _, p in normal}, first_byte,
                      surfaces, model.trainer_spec.bos_id, model.trainer_spec.eos_id, rules.add_dummy_prefix)


class MergeTokenizer:
    """Encodes to packed little-endian unsigned 32-bit ids, and decodes them.

    Inside, a character that the vocabulary lacks is a token too: its code point, counted on
    from the last id. It leaves as the ids of its UTF-8 bytes.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.v = vocabulary
        self.first_unknown = len(vocabulary.surfaces)
        self.piece_of = {i: piece for piece, i in vocabulary.ids.items()}
        self.size = [len(self.piece_of.get(i, "?")) for i in range(self.first_unknown)]
        self.matcher = ahocorasick.Automaton()
        for piece, i in vocabulary.ids.items():
            self.matcher.add_word(piece, i)
        self.matcher.make_automaton()
        # Most vocabularies have no piece that goes on from a word into the space behind it, over
        # a line end, or from Latin letters to other signs: what lies between is encoded apart.
        inner = [piece.lstrip(SPACE) for piece in vocabulary.ids]
        apart = f"\n|{SPACE}*[{LATIN}]+|{SPACE}*[^{LATIN}{SPACE}\n]+|{SPACE}+"
        whole = all(re.fullmatch(apart, piece) for piece in inner if piece)
        self.chunks = re.compile(apart if whole else ".+", re.S).findall
        self.merges_of = lru_cache(None)(self._merges_of)
        self.shorter = lru_cache(1 << 17)(self._shorter)
        self.fitting: dict[int, bool] = {}
        self.packed_short = lru_cache(CACHED_CHUNKS)(self.packed)

    def _piece(self, token: int) -> str:
        return self.piece_of.get(token) or chr(token - self.first_unknown)

    def _merges_of(self, token: int) -> tuple[bool, list[tuple[float, str, str]]]:
        """Whether merging the token's characters gives the token, and its merges in order:
        score, and the first and last part after it. The best score goes first, then the left."""
        scores, parts, merges = self.v.scores, list(self._piece(token)), []
        while len(parts) > 1:
            joined = [scores.get(a + b, NEVER) for a, b in zip(parts, parts[1:])]
            best = max(joined)
            if best == NEVER:
                return False, []
            at = joined.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            merges.append((best, parts[0], parts[-1]))
        return True, merges

    def fits(self, left: int, right: int) -> bool:
        """Whether merging the joint text of two tokens gives these two again (``left`` -1: none).

        Both sides merge as they do alone, best score first, until a merge across the border
        would come before the next of either side.
        """
        sound, after = self.merges_of(right)
        if left < 0 or not sound:
            return sound
        sound, before = self.merges_of(left)
        scores, i, j = self.v.scores, 0, 0
        last, first = self._piece(left)[-1], self._piece(right)[0]
        while sound:
            next_left = before[i][0] if i < len(before) else NEVER
            next_right = after[j][0] if j < len(after) else NEVER
            across = scores.get(last + first, NEVER)
            if across > next_left and across >= next_right:
                return False
            if next_left == next_right == NEVER:
                return True
            if next_left >= next_right:
                last = before[i][2]
                i += 1
            else:
                first = after[j][1]
                j += 1
        return False

    def _shorter(self, token: int) -> int:
        """The longest token that ``token`` begins with, itself excluded; -1 if there is none."""
        piece = self._piece(token)
        for n in range(len(piece) - 1, 0, -1):
            if piece[:n] in self.v.ids:
                return self.v.ids[piece[:n]]
        return self.first_unknown + ord(piece[0]) if len(piece) > 1 else -1

    def tokens(self, text: str) -> list[int]:
        size, fitting, unknown = self.size, self.fitting, self.first_unknown
        n = len(text)
        longest = [0] * n
        for last, token in self.matcher.iter(text):
            longest[last - size[token] + 1] = token
        failed, any_failed = bytearray(n // 8 + 1), False
        found: list[int] = []
        at, before, token = 0, -1, -1
        while at < n:
            if token < 0:
                token = longest[at] or unknown + ord(text[at])
            while token >= 0:
                pair = (before + 1) << 21 | token
                fits = fitting.get(pair)
                if fits is None:
                    if len(fitting) >= KEPT_PAIRS:
                        fitting.clear()
                    fits = fitting[pair] = self.fits(before, token)
                if fits:
                    end = at + (size[token] if token < unknown else 1)
                    if not any_failed or not failed[end >> 3] >> (end & 7) & 1:
                        break
                token = self.shorter(token)
            if token >= 0:
                found.append(token)
                at, before, token = end, token, -1
            else:
                failed[at >> 3] |= 1 << (at & 7)
                any_failed = True
                last = found.pop()
                at -= size[last] if last < unknown else 1
                before, token = found[-1] if found else -1, self.shorter(last)
                while token < 0:  # nothing shorter here either: one more step back
                    failed[at >> 3] |= 1 << (at & 7)
                    last = found.pop()
                    at -= size[last] if last < unknown else 1
                    before, token = found[-1] if found else -1, self.shorter(last)
        return found

    def packed(self, text: str) -> bytes:
        ids = self.tokens(text)
        if max(ids) >= self.first_unknown:
            ids = [i for token in ids for i in (
                [token] if token < self.first_unknown
                else [self.v.bytes_at + b for b in self._piece(token).encode()])]
        return array("I", ids).tobytes()

    def encode(self, text: str) -> bytes:
        """All ids of ``text`` with the begin and end ids."""
        escaped = text.replace(" ", SPACE)
        if text and self.v.dummy_prefix:
            escaped = SPACE + escaped
        short, packed = self.packed_short, self.packed
        body = [short(c) if len(c) <= CACHED_CHARS else packed(c) for c in self.chunks(escaped)]
        return b"".join([array("I", [self.v.begin]).tobytes(), *body, array("I", [self.v.end]).tobytes()])

    def decode(self, packed: bytes) -> str:
        ids = memoryview(packed).cast("I")
        text = b"".join(map(self.v.surfaces.__getitem__, ids))
        first = next((i for i in ids if self.v.surfaces[i]), 0)
        is_byte = self.v.bytes_at <= first < self.v.bytes_at + 256
        return text[self.v.dummy_prefix and not is_byte and text[:1] == b" ":].decode(errors="replace")


@lru_cache(1)
def tokenizer_of(model_bytes: bytes) -> MergeTokenizer:
    """One tokenizer for each Python process, so that later tasks find the words it keeps."""
    return MergeTokenizer(read_vocabulary(model_bytes))


def encoded(text: Column, model_bytes: bytes) -> Column:
    """Struct of ``ids`` (binary, little-endian unsigned 32-bit) and the text ``decoded`` from them."""

    @arrow_udf("ids binary, decoded string")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = tokenizer_of(model_bytes)
        for batch in batches:
            ids = [tokenizer.encode(t.as_py()) for t in batch]
            yield pa.StructArray.from_arrays(
                [pa.array(ids, pa.binary()), pa.array([tokenizer.decode(i) for i in ids], pa.string())],
                ["ids", "decoded"])

    return encode(F.coalesce(text.cast("string"), F.lit("")))


def encode_documents(docs: DataFrame, model_file: str, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_tokens``, ``ids`` and ``decoded`` of every row, begin and end ids included.

    ``model_file`` is read once, by the caller's process. A NULL text counts as empty and has
    the begin and end ids only. Repeated rows are encoded each; an empty table gives an empty
    one. Texts are never cut, however long.
    """
    with open(model_file, "rb") as file:
        model_bytes = file.read()
    read_vocabulary(model_bytes)  # refuse an unsupported model before any task starts
    out = docs.select(F.col(id_col), encoded(F.col(text_col), model_bytes).alias("tokens"))
    return out.select(id_col, (F.octet_length("tokens.ids") / 4).cast("long").alias("n_tokens"),
                      "tokens.ids", "tokens.decoded")
