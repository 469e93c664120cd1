"""Which tokens of two tokenizers cover the same bytes of a text.

Tokenizer A is a byte-level one in the JSON format of the tokenizers library,
B a sentencepiece model.  Both see the text after one space.  Their tokens are
intervals of its bytes: all intervals are sorted by their start, a running
maximum of the ends is taken, and a group ends where the next start reaches it.
Inside a group every A token is linked to the B tokens that it overlaps.  A
link's count is how many links of the whole corpus join the same two ids.

Neither tokenizer has a token that goes on from a word into the white space
after it, so words are aligned once and remembered.  The counts of the most
frequent id pairs, a table of at most ``FREQUENT`` rows, are sent to all tasks;
documents with other pairs look those up in a join.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martforge.llm.corpus import read_table, text_slices
from martforge.session import stage

TOKENIZER_A, TOKENIZER_B = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: Id pairs whose counts every task holds, and words that a worker remembers.
FREQUENT, REMEMBERED = 1 << 20, 700_000
#: How the byte-level tokenizer splits a text before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words with one space or line feed between them, and no other white space.
PLAIN = re.compile(r"\S++(?:[ \n]\S++)*+")
#: Places where a word ends and a space or line feed leads to another word.
CUT = re.compile(r"(?<=\S)(?=[ \n]\s*\S)")


def token_bytes(vocabulary: dict[str, int]) -> dict[bytes, int]:
    """The bytes that each entry of a byte-level vocabulary stands for.

    Such a vocabulary writes printable Latin-1 characters as themselves and
    the other bytes, in order, as the characters from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
    return {bytes(byte[c] for c in entry): i for entry, i in vocabulary.items()
            if all(c in byte for c in entry)}


def coalesced(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Number of the group of overlapping intervals that each interval is in."""
    order = np.lexsort((ends, starts))
    reached = np.maximum.accumulate(ends[order])
    opens = np.ones(len(order), bool)
    opens[1:] = starts[order][1:] >= reached[:-1]
    groups = np.empty(len(order), np.int64)
    groups[order] = np.cumsum(opens) - 1
    return groups


def overlaps(a_starts, a_ends, b_starts, b_ends) -> tuple[np.ndarray, np.ndarray]:
    """All pairs (i, j) where interval i of A and j of B share a byte.  Each
    side is sorted and has no overlaps of its own."""
    first = np.searchsorted(b_ends, a_starts, side="right")
    many = np.searchsorted(b_starts, a_ends, side="left") - first
    i = np.repeat(np.arange(len(a_starts)), many)
    return i, np.arange(many.sum()) + np.repeat(first - (np.cumsum(many) - many), many)


def _stops(counts) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def _gathered(values: np.ndarray, stops: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The stretches number ``at`` of ``values``, one after the other."""
    lengths = stops[at + 1] - stops[at]
    shift = stops[at] - (np.cumsum(lengths) - lengths)
    return values[np.repeat(shift, lengths) + np.arange(lengths.sum())]


class Aligner:
    """Aligned words of both tokenizers.

    ``counts`` has a row for each known word: A tokens, B tokens, groups,
    links, and 1 if a tokenizer doesn't give the word's bytes back.  ``groups``
    has their groups as text and ``links`` their id pairs, A id * 2**32 + B id.
    """

    def __init__(self, a: str, b: bytes):
        ranks = token_bytes(json.loads(a)["model"]["vocab"])
        self.a = tiktoken.Encoding("a", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.a_lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        for piece, i in ranks.items():
            self.a_lengths[i] = len(piece)
        self.b = sentencepiece.SentencePieceProcessor(model_proto=b)
        self.b_bytes = [
            bytes([int(p[1:-1], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
            for i, p in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))]
        self.b_lengths = np.array([*map(len, self.b_bytes)])
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.groups: list[str] = []
        self.counts = np.zeros((0, 5), np.int64)
        self.links, self.stops = np.zeros(0, np.int64), np.zeros(1, np.int64)
        self.frequent, self.scores, self.scored = None, np.zeros((0, 3), np.int64), 0

    def _tokens(self, words: list[str]) -> tuple[list, list, np.ndarray]:
        """Ids of both tokenizers for each word, and where B loses its bytes."""
        # white space at the end of a text would join that before the next word
        inner = [w for w in words if not w[-1].isspace()]
        flat = self.a.encode_ordinary("".join(inner))
        ends = np.cumsum([len(w.encode()) for w in inner])
        cuts = np.searchsorted(np.cumsum(self.a_lengths[flat]), ends, side="right").tolist()
        parts = map(flat.__getitem__, map(slice, [0, *cuts[:-1]], cuts))
        a = [self.a.encode_ordinary(w) if w[-1].isspace() else next(parts) for w in words]
        # B puts a space before each text; a line feed never merges with it
        b = self.b.encode([w[w[0] == " ":] for w in words], num_threads=1)
        b = [ids[w[0] == "\n":] for w, ids in zip(words, b, strict=True)]
        lost = [b"".join(map(self.b_bytes.__getitem__, ids)) != w.encode()
                for w, ids in zip(words, b, strict=True)]
        return a, b, np.array(lost)

    def _learn(self, keys: list[str]) -> None:
        words = [k if k[:1] in (" ", "\n") else f" {k}" for k in keys]
        a, b, lost = self._tokens(words)
        sides, n = [], len(keys)
        starts = _stops([len(w.encode()) for w in words])
        for ids, lengths in ((a, self.a_lengths), (b, self.b_lengths)):
            sizes = np.array([0 if x else len(i) for i, x in zip(ids, lost, strict=True)])
            flat = np.fromiter(chain.from_iterable(
                i for i, x in zip(ids, lost, strict=True) if not x), np.int64, sizes.sum())
            word, steps = np.repeat(np.arange(n), sizes), _stops(lengths[flat])
            ends = steps[1:] - np.repeat(steps[_stops(sizes)[:-1]] - starts[:-1], sizes)
            sides.append((flat, word, ends - lengths[flat], ends, sizes))
        (a_ids, a_word, *a_span, a_sizes), (b_ids, b_word, *b_span, b_sizes) = sides
        group = coalesced(*(np.concatenate(x) for x in zip(a_span, b_span, strict=True)))
        i, j = overlaps(*a_span, *b_span)
        pairs = np.bincount(a_word[i], minlength=n)

        order = np.argsort(group, kind="stable")  # A tokens stand before B tokens
        group, side = group[order], order >= len(a_ids)
        word = np.concatenate([a_word, b_word])[order]
        mark = np.where(np.diff(word) > 0, 3, np.where(np.diff(group) > 0, 2, np.diff(side) * 1))
        marks = np.array([",", "|", ";", "\n"])[mark].tolist()
        ids = map(str, np.concatenate([a_ids, b_ids])[order].tolist())
        texts = iter("".join(chain.from_iterable(zip(ids, [*marks, ""]))).split("\n"))
        self.groups += ["" if x else next(texts) for x in lost]
        opened = np.bincount(word[np.diff(group, prepend=-1) > 0], minlength=n)

        self.known.update(zip(keys, range(len(self.known), len(self.known) + n), strict=True))
        self.counts = np.concatenate([self.counts, np.stack(
            [a_sizes, b_sizes, opened, pairs, lost], axis=1)])
        self.links = np.concatenate([self.links, a_ids[i] << 32 | b_ids[j]])
        self.stops = np.concatenate([self.stops, self.stops[-1] + np.cumsum(pairs)])

    def words(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(number of each word, where each text ends among them)."""
        keys = []
        for t in texts:
            if PLAIN.fullmatch(t):
                keys.append(t.replace("\n", " \n").split(" "))
            else:  # drop the space before a word, as above
                keys.append([w[1:] if w[0] == " " and not w[1].isspace() else w
                             for w in CUT.split(f" {t}")] if t else [])
        if new := {k for own in keys for k in own if k not in self.known}:
            self._learn(list(new))
        stops = _stops([*map(len, keys)])
        at = np.fromiter(map(self.known.__getitem__, chain.from_iterable(keys)), np.int64, stops[-1])
        lost = np.diff(_stops(self.counts[at, 4])[stops]) > 0
        if lost.any():  # such a text has no tokens at all
            at = at[np.repeat(~lost, np.diff(stops))]
            stops = _stops(np.where(lost, 0, np.diff(stops)))
        return at, stops

    def score(self, frequent: tuple[np.ndarray, np.ndarray, np.ndarray]) -> None:
        """Fill ``scores``, a row for each known word: links with the highest
        count of their B id, sum of counts, and links that ``frequent`` lacks."""
        if self.frequent is not frequent:
            self.frequent, self.scored, self.scores = frequent, 0, self.scores[:0]
        codes, counts, best = frequent
        links, first = self.links[self.stops[self.scored]:], self.stops[self.scored]
        at = np.minimum(np.searchsorted(codes, links), max(len(codes) - 1, 0))
        found = codes[at] == links if len(codes) else np.zeros(len(links), bool)
        columns = [np.where(found, x[at], 0) if len(codes) else np.zeros(len(links), np.int64)
                   for x in (best, counts)]
        sums = [np.diff(_stops(x)[self.stops[self.scored:] - first]) for x in (*columns, ~found)]
        self.scores = np.concatenate([self.scores, np.stack(sums, axis=1)])
        self.scored = len(self.known)


@lru_cache(maxsize=1)
def aligner(a: str, b: bytes) -> Aligner:
    """One aligner for all tasks of a worker."""
    return Aligner(a, b)


def _link_counts(texts: DataFrame, sent: Broadcast) -> DataFrame:
    """``(a, b, n, best)``: links of the corpus that join two ids, and whether
    no other A id has more with that B id."""
    schema = "a int, b int, n long"

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = aligner(*sent.value)
        used = np.zeros(0, np.int64)

        def counted() -> pa.RecordBatch:
            at = np.flatnonzero(used)
            links = _gathered(words.links, words.stops, at)
            links, place = np.unique(links, return_inverse=True)
            n = np.bincount(place, np.repeat(used[at], words.counts[at, 3]), len(links))
            return pa.RecordBatch.from_arrays(
                [pa.array(links >> 32, pa.int32()), pa.array(links & 0xFFFFFFFF, pa.int32()),
                 pa.array(n.astype(np.int64))], ["a", "b", "n"])

        for b in text_slices(rows, 0):
            if len(words.known) > REMEMBERED:
                yield counted()
                words.forget()
                used = used[:0]
            at, _ = words.words([t or "" for t in b.column(0).to_pylist()])
            now = np.bincount(at, minlength=len(words.known))
            now[:len(used)] += used
            used = now
        yield counted()

    n = texts.mapInArrow(batches, schema).groupBy("a", "b").agg(F.sum("n").alias("n"))
    most = F.max("n").over(Window.partitionBy("b"))
    return n.select("a", "b", "n", (F.col("n") == most).alias("best"))


def _files(a: str | None, b: str | None) -> tuple[str, bytes]:
    with open(a or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_A), encoding="utf-8") as file:
        text = file.read()
    with open(b or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_B), "rb") as file:
        return text, file.read()


def align_tokens(docs: DataFrame, key: str = "doc_id", text: str = "text", a: str | None = None,
                 b: str | None = None, frequent: int = FREQUENT) -> DataFrame:
    """Groups and links of the tokens of every text, one row for each of ``docs``.

    ``a`` and ``b`` are paths of tokenizer files, by default those in the
    folder that TOKENIZER_DIR names.  Columns: the key, ``n_a``, ``n_b``,
    ``n_groups``, ``n_links``, ``groups`` (ids of each group as
    ``a1,a2|b1;a3|b2``), ``count_sum`` (counts of the links, added up) and
    ``n_best`` (links whose count is the highest that their B id has).

    A text that is null, empty, or not given back by the tokens' bytes has no
    tokens: zeros and an empty string.  Repeated rows stay and count each time.
    Other columns of ``docs`` are not read.
    """
    spark, kind = docs.sparkSession, docs.schema[key].dataType.simpleString()
    sent = spark.sparkContext.broadcast(_files(a, b))
    counts = stage(_link_counts(docs.select(text), sent), "token-links")
    top = counts.orderBy(F.desc("n"), "a", "b").limit(frequent).toArrow()
    codes, n, best = (top.column(c).to_numpy().astype(np.int64) for c in ("a", "n", "best"))
    codes = codes << 32 | top.column("b").to_numpy().astype(np.int64)
    order = np.argsort(codes)
    table = spark.sparkContext.broadcast((codes[order], n[order], best[order]))
    names = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, row = aligner(*sent.value), TaskContext.get().partitionId() << 33
        for batch in text_slices(rows, 1):
            if len(words.known) > REMEMBERED:
                words.forget()
            at, stops = words.words([t or "" for t in batch.column(1).to_pylist()])
            words.score(table.value)
            sums = [np.diff(_stops(x)[stops]) for x in (*words.counts[at, :4].T, *words.scores[at, :2].T)]
            groups = [*map(words.groups.__getitem__, at.tolist())]
            texts = [";".join(groups[i:j]) for i, j in zip(stops[:-1], stops[1:], strict=True)]
            rare = np.flatnonzero(words.scores[at, 2])
            links = _gathered(words.links, words.stops, at[rare])
            size = np.zeros(len(at), np.int64)
            size[rare] = words.counts[at[rare], 3]
            bounds = _stops(size)[stops]
            known = np.isin(links, table.value[0])
            bounds = _stops(~known)[bounds]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(row, row + batch.num_rows)), batch.column(0), *map(pa.array, sums),
                 pa.array(texts, pa.string()),
                 pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(links[~known]))],
                ["row", key, *names, "groups", "rare"])
            row += batch.num_rows

    found = docs.select(key, text).mapInArrow(
        batches, f"row long, `{key}` {kind}, {', '.join(f'{c} long' for c in names)}, "
                 "groups string, rare array<long>")
    columns = [F.col(f"`{key}`"), *names, "groups"]
    if top.num_rows < frequent:  # no pair is left out of the table
        return found.select(*columns)
    found = stage(found, "token-groups")
    link = F.col("link")
    rest = (found.select("row", F.explode("rare").alias("link")).groupBy("row", "link")
            .agg(F.count(F.lit(1)).alias("times"))
            .select("row", "times", F.shiftright(link, 32).cast("int").alias("a"),
                    link.bitwiseAND(0xFFFFFFFF).cast("int").alias("b"))
            .join(counts, ["a", "b"]).groupBy("row")
            .agg(F.sum(F.col("times") * F.col("n")).alias("more_sum"),
                 F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("more_best")))
    more = {c: (F.col(c) + F.coalesce(x, F.lit(0))).alias(c)
            for c, x in (("count_sum", F.col("more_sum")), ("n_best", F.col("more_best")))}
    return found.join(rest, "row", "left").select(*[more.get(c, c) if isinstance(c, str) else c
                                                    for c in columns])


def document_alignments(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the tokens of every document align between both tokenizers, its
    groups as a checksum."""
    found = align_tokens(read_table(spark, source_dir, "documents"))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                        F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
                        .alias("groups_sha256"))
