"""Token-id files compressed by Re-Pair grammars.

Documents are tokenized in key order and written in blocks.  In each block the
most frequent pairs of neighbouring ids are replaced by new symbols, again and
again; the rule of a symbol (its two parts) and the length of its expansion
are stored beside the symbols left.  Pairs never cross the end of a document,
so one document can be decoded from its own symbols and the rules.

A file is a Parquet table with one row per block:

    part, block     the range of keys it came from, and its place there
    keys            key of each document
    stops           end of each document in ``symbols``
    symbols         little-endian unsigned integers of ``width`` bytes
    rules           two such integers for each new symbol, in order
    lengths         ids that each new symbol stands for
    first_symbol    number of the first new symbol
    n_tokens        ids in the block
    before          ids in earlier blocks of the same part
"""

from __future__ import annotations

import json
import os
import re
from codecs import charmap_decode
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import Split

from martforge.llm.corpus import read_table, text_slices
from martforge.session import scratch_path

TOKENIZER = "byte_bpe_50k.json"
END_ID = 2
#: Ids in a block; a longer document makes a block of its own.
BLOCK_TOKENS = 1 << 20
#: Rounds of replacement, new symbols in each, and the least use of a pair.
ROUNDS, SYMBOLS_A_ROUND, LEAST_USE = 4, 2048, 16
HASH_BITS = 18
#: Pieces of text whose ids a worker remembers.
REMEMBERED = 1_000_000
#: Words with one space or line feed between them, and no other white space.
PLAIN = re.compile(r"\S++(?:[ \n]\S++)*+")
#: A word, maybe after a space, of letters that every version of Unicode has:
#: Latin, Greek, Cyrillic and the common Chinese characters.
LETTERS = re.compile(" ?[A-Za-zªµºÀ-ÖØ-öø-ʯΑ-ΡΣ-ώЀ-ҁҊ-ԯ一-龥]+")
#: The characters that a byte-level vocabulary writes the 256 bytes with: those
#: that are no printable Latin-1 characters are U+0100 and on, in order.  A line
#: feed stays, to part words.
_NEW = [b for b in range(256) if not (0x21 <= b <= 0x7E or 0xA1 <= b <= 0xAC or b >= 0xAE)]
ENTRIES = "".join(chr(256 + _NEW.index(b) if b in _NEW and b != 10 else b) for b in range(256))

BLOCK_SCHEMA = ("part int, block int, keys array<{key}>, stops array<long>, symbols binary, "
                "width int, rules binary, lengths binary, first_symbol long, n_tokens long, before long")
BLOCK_COLUMNS = [c.split()[0] for c in BLOCK_SCHEMA.split(", ")]


class _Numbered(dict):
    """Numbers its keys as they are first looked up; ``new`` has the latest."""

    def __init__(self) -> None:
        self.new: list[str] = []

    def __missing__(self, key: str) -> int:
        self[key] = number = len(self)
        self.new.append(key)
        return number


class TextEncoder:
    """Ids of texts; a word's ids are looked up once for all its uses.

    No token of a byte-level tokenizer crosses from a word to the white space
    after it, so a text whose only white space is one space or line feed
    between words is the sum of its words, each with the character before it.
    Other texts are encoded whole.

    Splitting takes the tokenizer longer than merging does, and a word of
    letters is never split, nor does a comma or full stop after it join it.  So
    the letters of new words go to the tokenizer's own merges, many at once.
    """

    def __init__(self, tokenizer: str, special_tokens: bool = False):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.encode_special_tokens = not special_tokens
        self.vocabulary = self.tokenizer.get_vocab_size()
        model = json.loads(tokenizer)["model"]
        pairs = [tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
        options = {k: v for k, v in model.items() if v is not None and k not in ("type", "vocab", "merges")}
        # only new words come here, so the model need not remember any
        self.merges = Tokenizer(BPE(model["vocab"], pairs, cache_capacity=0, **options))
        self.merges.pre_tokenizer = Split("\n", "removed")
        self.lengths = np.zeros(self.vocabulary, np.int64)
        for entry, i in self.tokenizer.get_vocab().items():
            self.lengths[i] = len(entry)
        self.marks = self._tokens(["", "\n", ",", "."])
        self._forget()

    def _forget(self) -> None:
        self.known = _Numbered()
        self.ids, self.stops = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def _tokens(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _merged(self, words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """``(ids, number of ids of each word)`` of words of letters, each with a
        space before it or not, a thousand at a time."""
        for i in range(0, len(words), 1000):
            text, _ = charmap_decode("\n".join(words[i:i + 1000]).encode(), "strict", ENTRIES)
            ids = np.array(self.merges.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.int32)
            ends = np.cumsum([*map(len, text.split("\n"))])
            yield ids, np.diff(np.searchsorted(np.cumsum(self.lengths[ids]), ends, side="right"), prepend=0)

    def _learn(self, pieces: list[str]) -> None:
        """A piece starts with a line feed, a carriage return (start of the
        text) or, if it has neither, follows a space."""
        words, others, parts = {}, {}, []
        for p in pieces:
            first = p[:1]
            text = p[1:] if first == "\n" or first == "\r" else f" {p}"
            last = text[-1:]
            word = text[:-1] if last == "," or last == "." else text
            # places of the marks and the word below; other pieces count from the end
            if LETTERS.fullmatch(word):
                parts += (first == "\n", 4 + words.setdefault(word, len(words)),
                          0 if word is text else 2 if last == "," else 3)
            else:
                parts += (0, -1 - others.setdefault(p if first == "\n" else text, len(others)), 0)
        listed = self.marks + self._tokens([*others])[::-1]
        merged = [*self._merged([*words])]
        sizes = np.array([*map(len, listed)], np.int64)
        sizes = np.concatenate([sizes[:4], *[n for _, n in merged], sizes[4:]])
        ids = [np.fromiter(chain.from_iterable(x), np.int32) for x in (listed[:4], listed[4:])]
        ids = np.concatenate([ids[0], *[x for x, _ in merged], ids[1]])
        at = np.array(parts, np.int64)
        self.ids = np.concatenate([self.ids, gathered(ids, (np.cumsum(sizes) - sizes)[at], sizes[at])])
        new = sizes[at].reshape(-1, 3).sum(axis=1)
        self.stops = np.concatenate([self.stops, self.stops[-1] + np.cumsum(new)])

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        if len(self.known) > REMEMBERED:
            self._forget()
        plain = [PLAIN.fullmatch(t) is not None for t in texts]
        started = pa.array([f"\r{t}" for t, p in zip(texts, plain, strict=True) if p], pa.large_string())
        split = pc.split_pattern(pc.replace_substring(started, "\n", " \n"), " ")
        # a word's number is looked up once for all texts
        words = split.flatten().dictionary_encode()
        at = np.fromiter(map(self.known.__getitem__, words.dictionary.to_pylist()), np.int64)
        at = at[words.indices.to_numpy()]
        if self.known.new:
            self._learn(self.known.new)
            self.known.new = []
        sizes = self.stops[at + 1] - self.stops[at]
        ends = np.concatenate([[0], np.cumsum(sizes)])[np.cumsum(pc.list_value_length(split).to_numpy())]
        whole = iter(self._tokens([t for t, p in zip(texts, plain, strict=True) if not p]))
        parts = iter(np.split(gathered(self.ids, self.stops[at], sizes), ends))
        return [next(parts) if p else np.array(next(whole), np.int32) for p in plain]


@lru_cache(maxsize=1)
def text_encoder(tokenizer: str, special_tokens: bool) -> TextEncoder:
    """One encoder for all tasks of a worker."""
    return TextEncoder(tokenizer, special_tokens)


def gathered(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The given stretches of ``values``, one after the other."""
    before = np.cumsum(lengths) - lengths
    return values[np.repeat(starts - before, lengths) + np.arange(lengths.sum())]


def re_pair(ids: np.ndarray, stops: np.ndarray, first_symbol: int, rounds: int = ROUNDS,
            symbols: int = SYMBOLS_A_ROUND, least: int = LEAST_USE,
            ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(symbols, stops, rules) of documents that end at ``stops`` in ``ids``."""
    narrow = first_symbol + rounds * symbols <= 1 << 16
    kind, half = (np.uint32, 16) if narrow else (np.uint64, 32)
    ids, last = ids.astype(kind), np.zeros(len(ids), bool)
    last[stops[stops > 0] - 1] = True
    rules: list[np.ndarray] = []
    symbol = first_symbol
    for _ in range(rounds):
        pairs = (ids[:-1] << kind(half)) | ids[1:]
        hashed = pairs * kind(0x9E3779B1)
        if not narrow:
            hashed &= kind(0xFFFFFFFF)
        hashed = (hashed >> kind(32 - HASH_BITS)).astype(np.int64)
        # of pairs that share a hash, one stands for it in this round
        shown = np.zeros(1 << HASH_BITS, kind)
        shown[hashed] = pairs
        usable = (np.take(shown, hashed) == pairs) & ~last[:-1]
        uses = np.bincount(hashed[usable], minlength=len(shown))
        chosen = np.argpartition(-uses, symbols)[:symbols]
        chosen = np.sort(chosen[uses[chosen] >= least])
        if not len(chosen):
            break
        number = np.full(len(shown), -1, np.int64)
        number[chosen] = np.arange(len(chosen))
        at = np.flatnonzero(usable & np.take(number >= 0, hashed))
        # in a row of overlapping matches, every other one is taken
        row = np.flatnonzero(np.diff(at, prepend=-2) > 1)
        offset = np.arange(len(at)) - np.repeat(row, np.diff(row, append=len(at)))
        taken = at[offset % 2 == 0]
        ids[taken] = (number[hashed[taken]] + symbol).astype(kind)
        last[taken] = last[taken + 1]
        keep = np.ones(len(ids), bool)
        keep[taken + 1] = False
        keep = np.flatnonzero(keep)
        ids, last = np.take(ids, keep), np.take(last, keep)
        rules.append(np.stack([shown[chosen] >> kind(half), shown[chosen] & kind((1 << half) - 1)],
                              axis=1))
        symbol += len(chosen)
    table = np.concatenate(rules) if rules else np.zeros((0, 2), kind)
    ends, new_stops = np.flatnonzero(last) + 1, np.zeros(len(stops), np.int64)
    new_stops[np.diff(stops, prepend=0) > 0] = ends
    return ids, np.maximum.accumulate(new_stops), table


def expansions(rules: np.ndarray, first_symbol: int) -> tuple[np.ndarray, np.ndarray]:
    """(lengths, ids) of all new symbols, ids one after the other."""
    lengths, ids = [], []
    for pair in rules.tolist():
        parts = [[s] if s < first_symbol else ids[s - first_symbol] for s in pair]
        ids.append(parts[0] + parts[1])
        lengths.append(len(ids[-1]))
    return (np.array(lengths, np.int64), np.fromiter(chain.from_iterable(ids), np.int64))


def decoded(symbols: np.ndarray, rules: np.ndarray, first_symbol: int,
            ) -> tuple[np.ndarray, np.ndarray]:
    """(ids, number of ids for each symbol) of any stretch of symbols."""
    lengths, flat = expansions(rules, first_symbol)
    values = np.concatenate([np.arange(first_symbol), flat])
    starts = np.concatenate([np.arange(first_symbol), first_symbol + np.cumsum(lengths) - lengths])
    sizes = np.concatenate([np.ones(first_symbol, np.int64), lengths])
    return gathered(values, starts[symbols], sizes[symbols]), sizes[symbols]


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, key: str = "doc_id",
                      text: str = "text", end_id: int = END_ID,
                      special_tokens: bool = False) -> None:
    """Tokenize ``docs`` in order of ``key`` and write blocks to ``folder``.

    ``tokenizer`` is the path of the tokenizers library's JSON file.  A null
    text is an empty one; every document gets ``end_id`` at its end.  Strings
    that name special tokens are ordinary text, or those tokens with
    ``special_tokens``.  Rows that repeat a key follow each other in any order.
    """
    with open(tokenizer, encoding="utf-8") as file:
        sent = docs.sparkSession.sparkContext.broadcast(file.read())
    kind = docs.schema[key].dataType.simpleString()

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = text_encoder(sent.value, special_tokens), TaskContext.get().partitionId()
        first, number, before, size = encoder.vocabulary, 0, 0, 0
        keys, texts = [], []

        def block() -> pa.RecordBatch:
            symbols, stops, rules = re_pair(np.concatenate(texts), np.cumsum([*map(len, texts)]), first)
            width = 2 if first + len(rules) <= 1 << 16 else 4
            packed = [x.astype(f"<u{width}").tobytes() for x in (symbols, rules)]
            lengths = expansions(rules, first)[0].astype("<u4").tobytes()
            row = [part, number, pa.concat_arrays(keys), stops, packed[0], width, packed[1], lengths,
                   first, size, before]
            kinds = [pa.int32(), pa.int32(), pa.list_(keys[0].type), pa.list_(pa.int64()), pa.binary(),
                     pa.int32(), pa.binary(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            return pa.RecordBatch.from_arrays(
                [pa.array([x], t) for x, t in zip(row, kinds, strict=True)], BLOCK_COLUMNS)

        for b in text_slices(rows, 1):
            found = encoder.encode([t or "" for t in b.column(1).to_pylist()])
            for i, ids in enumerate(found):
                ids = np.append(ids, end_id)
                if texts and size + len(ids) > BLOCK_TOKENS:
                    yield block()
                    number, before, size, keys, texts = number + 1, before + size, 0, [], []
                keys.append(b.column(0).slice(i, 1))
                texts.append(ids)
                size += len(ids)
        if texts:
            yield block()

    (docs.select(key, text).repartitionByRange(key).sortWithinPartitions(key)
     .mapInArrow(batches, BLOCK_SCHEMA.format(key=kind)).write.parquet(folder))


def _parts_before(blocks: DataFrame) -> dict[int, int]:
    """Ids in all earlier parts, for each part of the files."""
    sizes = sorted(tuple(r) for r in blocks.groupBy("part").agg(F.sum("n_tokens")).collect())
    return dict(zip([p for p, _ in sizes], np.cumsum([0, *[n for _, n in sizes]]).tolist(), strict=False))


def read_token_files(spark: SparkSession, folder: str, key: str = "doc_id",
                     only: list | None = None) -> DataFrame:
    """``(key, start, ids)`` of every document: how many ids come before its
    own in all files, and its ids as little-endian unsigned 32-bit integers.

    ``only`` names the keys of a few documents to read.  Just their blocks are
    opened; the lengths stored there give the places, and no other document's
    symbols are decoded.
    """
    blocks = spark.read.parquet(folder)
    parts = _parts_before(blocks)
    kind = blocks.schema["keys"].dataType.elementType.simpleString()
    if only is not None:
        wanted = F.array(*map(F.lit, only)).cast(f"array<{kind}>")
        blocks = blocks.where(F.arrays_overlap("keys", wanted))

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (b.slice(i, 1) for b in rows for i in range(b.num_rows)):
            part, width, first, before = (row.column(c)[0].as_py() for c in
                                          ("part", "width", "first_symbol", "before"))
            symbols, rules = (np.frombuffer(row.column(c)[0].as_py(), f"<u{width}").astype(np.int64)
                              for c in ("symbols", "rules"))
            keys, stops = row.column("keys").flatten(), row.column("stops").flatten().to_numpy()
            starts = np.concatenate([[0], stops[:-1]])
            lengths = np.frombuffer(row.column("lengths")[0].as_py(), "<u4").astype(np.int64)
            sizes = np.ones(len(symbols), np.int64)
            sizes[symbols >= first] = lengths[symbols[symbols >= first] - first]
            places = np.concatenate([[0], np.cumsum(sizes)])
            if only is not None:
                taken = np.flatnonzero([k in only for k in keys.to_pylist()])
                keys, starts, stops = keys.take(pa.array(taken)), starts[taken], stops[taken]
                symbols = gathered(symbols, starts, stops - starts)
            ids, _ = decoded(symbols, rules.reshape(-1, 2), first)
            bounds = np.concatenate([[0], 4 * np.cumsum(places[stops] - places[starts])])
            texts = pa.Array.from_buffers(pa.binary(), len(keys), [
                None, pa.py_buffer(bounds.astype("<i4")), pa.py_buffer(ids.astype("<u4"))])
            yield pa.RecordBatch.from_arrays(
                [keys, pa.array(parts[part] + before + places[starts], pa.int64()), texts],
                [key, "start", "ids"])

    return blocks.mapInArrow(batches, f"`{key}` {kind}, start long, ids binary")


def token_digests(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Write ``docs`` as token files, read them back and digest each document:
    doc_id, start, n_tokens and ids_crc32.  ``tokenizer`` is a path, by default
    that of ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names."""
    folder = scratch_path(docs.sparkSession, "token-files")
    write_token_files(docs, folder, tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER),
                      special_tokens=True)
    return read_token_files(docs.sparkSession, folder).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))


def document_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Place, length and checksum of every document in the token files."""
    return token_digests(read_table(spark, source_dir, "documents"))
