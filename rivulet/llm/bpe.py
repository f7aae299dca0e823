"""Byte-pair encoding and decoding with a word-level vocabulary.

Reads the JSON file of a public tokenizer whose words end in a marker. A word's parts and
the ranks of adjacent pairs lie in two plain lists: the lowest rank is searched, its boundary
deleted and the two neighbouring ranks renewed, until no pair has a rank. Words repeat, so
each worker remembers recent ones.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
from array import array
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.words import text_slices

NO_RANK = 1 << 60
#: Longer words keep their ranks in a heap, since searching a list again and again would take time in the square of the length.
LIST_BYTES = 200
REMEMBERED = 1_000_000
WORD_END = "</w>"
#: Characters that count as white space here but that the pattern's ``\s`` leaves out.
SEPARATORS = "\x1c\x1d\x1e\x1f"
#: Letters and numbers of Unicode 17 and later. Vocabularies cut words by Unicode 16, where these are symbols.
LATER_LETTERS = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959 10EC5-10EC7
    10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6
    187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24
    1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF
    2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
#: Capitals of Unicode 16 and 17 with their small letters, which ``str.lower`` may not know yet.
LATER_CAPITALS = {
    0x1C89: 0x1C8A, 0xA7CB: 0x264, 0xA7CC: 0xA7CD, 0xA7CE: 0xA7CF, 0xA7D2: 0xA7D3, 0xA7D4: 0xA7D5, 0xA7DA: 0xA7DB, 0xA7DC: 0x19B,
    **{c: c + 0x20 for c in range(0x10D50, 0x10D66)}, **{c: c + 0x1B for c in range(0x16EA0, 0x16EB9)},
}


def _byte_letters() -> list[str]:
    """The printable letter that stands for each byte: itself, or the next from code point 256."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


def _older(kind: str) -> str:
    """The characters of a Unicode class without ``LATER_LETTERS``, as a set of a pattern."""
    later = "".join("-".join(chr(int(end, 16)) for end in part.split("-")) for part in LATER_LETTERS.split())
    return f"[{kind}--[{later}]]"


class WordTokenizer:
    """Encode and decode texts by the vocabulary in a tokenizer's JSON file."""

    def __init__(self, content: str):
        data = json.loads(content)
        self.vocabulary: dict[str, int] = data["model"]["vocab"]
        letters = _byte_letters()
        self.inner = [self.vocabulary[c] for c in letters]
        self.final = [self.vocabulary[c + WORD_END] for c in letters]
        merges = data["model"]["merges"]
        self.ranks = {self.vocabulary[a] << 32 | self.vocabulary[b]: rank for rank, (a, b) in enumerate(merges)}
        self.merged = [self.vocabulary[a + b] for a, b in merges]
        self.special = {t["content"]: t["id"] for t in data["added_tokens"]}
        self.names = {i: t for t, i in [*self.vocabulary.items(), *self.special.items()]}
        pattern = data["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        for kind in (r"\p{L}", r"\p{N}"):
            pattern = pattern.replace(kind, _older(kind))
        self.words = regex.compile(pattern.replace(r"^\s", r"^\p{White_Space}"), regex.V1)
        self.markers = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self.known: dict[str, bytes] = {}

    def parts(self, word: bytes) -> list[int]:
        """Token ids of one word."""
        ids = [self.inner[b] for b in word[:-1]] + [self.final[word[-1]]]
        return self._with_list(ids) if len(ids) <= LIST_BYTES else self._with_heap(ids)

    def _with_list(self, ids: list[int]) -> list[int]:
        rank, merged = self.ranks.get, self.merged
        ranks = [rank(a << 32 | b, NO_RANK) for a, b in zip(ids, ids[1:])]
        while ranks and (low := min(ranks)) < NO_RANK:
            i = ranks.index(low)
            ids[i] = merged[low]
            del ids[i + 1], ranks[i]
            if i:
                ranks[i - 1] = rank(ids[i - 1] << 32 | ids[i], NO_RANK)
            if i < len(ranks):
                ranks[i] = rank(ids[i] << 32 | ids[i + 1], NO_RANK)
        return ids

    def _with_heap(self, ids: list[int]) -> list[int]:
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        rank = lambda a, b: self.ranks.get(a << 32 | b, NO_RANK)
        heap = [(rank(a, b), i, a, b) for i, (a, b) in enumerate(zip(ids, ids[1:]))]
        heap = [x for x in heap if x[0] < NO_RANK]
        heapq.heapify(heap)
        while heap:
            low, i, a, b = heapq.heappop(heap)
            j = after[i]
            if ids[i] != a or j >= len(ids) or ids[j] != b:
                continue  # a neighbour has merged since
            ids[i], ids[j] = self.merged[low], -1
            after[i] = after[j]
            if after[i] < len(ids):
                before[after[i]] = i
            for x, y in ((before[i], i), (i, after[i])):
                if x >= 0 and y < len(ids) and (next_low := rank(ids[x], ids[y])) < NO_RANK:
                    heapq.heappush(heap, (next_low, x, ids[x], ids[y]))
        return [i for i in ids if i >= 0]

    def _chunk(self, chunk: str) -> bytes:
        """Packed ids of a run of characters without white space."""
        ids = array("I")
        small = chunk if chunk.isascii() else chunk.translate(LATER_CAPITALS)
        for word in [small] if small.isalpha() and small.isascii() else self.words.findall(small):
            ids.extend(self.parts(word.encode()))
        if len(self.known) >= REMEMBERED:
            self.known.clear()
        self.known[chunk] = packed = ids.tobytes()
        return packed

    def _plain(self, text: str) -> bytes:
        if not text.isascii():
            # each character is lowered on its own, also a sigma that ends a word
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        text = text.lower()
        chunks = regex.split(r"\p{White_Space}+", text) if any(c in text for c in SEPARATORS) else text.split()
        known, chunk = self.known, self._chunk
        return b"".join([known.get(c) or chunk(c) for c in chunks if c])

    def encode(self, text: str | None) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers; a null text has none."""
        if not text:
            return b""
        if self.markers is None or "<|" not in text:
            return self._plain(text)
        return b"".join([array("I", [self.special[p]]).tobytes() if p in self.special else self._plain(p) for p in self.markers.split(text)])

    def decode(self, ids: bytes | None) -> str:
        """The tokens' names, joined by a space."""
        names = self.names
        return " ".join([names[i] for i in array("I", ids or b"")])


def _each(docs: DataFrame, path: str, column: str, keep: tuple[str, ...], into: str, kind: str, method: str) -> DataFrame:
    """Apply a tokenizer method to ``column``; the vocabulary goes to each worker once."""
    spark = docs.sparkSession
    content = "\n".join(r[0] for r in spark.read.text(path, wholetext=True).collect())
    shared = spark.sparkContext.broadcast(content)  # one vocabulary file
    chosen = docs.select(F.col(column).alias("text"), F.struct(*keep).alias("row"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apply = getattr(WordTokenizer(shared.value), method)
        for batch in batches:
            for part in text_slices(batch):
                yield pa.record_batch([part.column(1), pa.array([apply(x) for x in part.column(0).to_pylist()], kind)], ["row", into])

    schema = f"row {chosen.schema['row'].dataType.simpleString()}, {into} {kind}"
    return chosen.mapInArrow(run, schema).select("row.*", into)


def encode_texts(docs: DataFrame, tokenizer: str, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep`` columns and ``token_ids``: packed little-endian 32-bit ids of the whole text.

    Null and empty texts have an empty value. Special tokens' strings inside a text become
    those tokens; none are added. ``tokenizer`` is the path of the JSON file.
    """
    return _each(docs, tokenizer, text, keep, "token_ids", "binary", "encode")


def decode_tokens(encoded: DataFrame, tokenizer: str, token_ids: str = "token_ids", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep`` columns and ``decoded``: the text that packed ids stand for."""
    return _each(encoded, tokenizer, token_ids, keep, "decoded", "string", "decode")
