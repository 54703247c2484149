"""SentencePiece encoding and decoding with Unigram Viterbi search.

A text becomes the sequence of vocabulary pieces with the highest sum of log
scores. Pieces are found through a double-array trie, walked from all
positions of many words at once; the best paths of those words are then
extended together, one position after the other. A character that no piece
covers is spelled with byte pieces, so decoding gives back exactly the text.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tidemark.llm.work import documents, slices

MARKER = "▁"
MODEL = "piece_bpe_32k.model"
# Words remembered per task, bytes of text encoded at once, and bytes of new
# words searched together.
REMEMBERED = 300_000
CHUNK = 1 << 20
TOGETHER = 1 << 17
# Longer words are searched one by one, so many bytes at a time.
LONG, SPAN = 64, 1 << 16
# Below the worst piece by this much: the score of an uncovered character.
UNCOVERED = 10.0


def read_pieces(path: str) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Pieces, log scores and kinds of a SentencePiece model file.

    A BPE model stores merge ranks in place of scores; a piece of rank r then
    gets the log of its Zipf probability, 1 / (r + 1) over their sum.
    """
    from sentencepiece import sentencepiece_model_pb2 as proto
    model = proto.ModelProto()
    with open(path, "rb") as f:
        model.ParseFromString(f.read())
    kinds = np.array([p.type for p in model.pieces])
    scores = np.array([p.score for p in model.pieces])
    if model.trainer_spec.model_type != proto.TrainerSpec.UNIGRAM:
        plain = kinds == proto.ModelProto.SentencePiece.NORMAL
        ranks = scores[plain].max() - scores[plain] + 1
        scores[plain] = -np.log(ranks) - np.log((1 / ranks).sum())
    return [p.piece for p in model.pieces], scores, kinds


class DoubleArray:
    """Double-array trie over bytes: from state s, byte c leads to
    ``base[s] + c`` if ``check`` there is s. ``value`` is the id of the entry
    that ends in a state, or -1."""

    def __init__(self, entries: dict[bytes, int]):
        size = 1 << 16
        self.base, self.check = np.zeros(size, np.int32), np.full(size, -1, np.int32)
        self.value = np.full(size, -1, np.int32)
        self.check[0] = 0
        words, free = sorted(entries), 1
        todo = [(0, 0, 0, len(words))]
        while todo:
            state, depth, low, high = todo.pop()
            if low < high and len(words[low]) == depth:
                self.value[state] = entries[words[low]]
                low += 1
            starts = [i for i in range(low, high) if i == low or words[i][depth] != words[i - 1][depth]]
            if not starts:
                continue
            labels = np.array([words[i][depth] for i in starts])
            at = self._room(free, labels)
            # Skip what is nearly full from now on.
            reached = at + int(labels[0])
            if reached > free and (self.check[free:reached] >= 0).mean() > 0.9:
                free = reached
            self.base[state] = at
            self.check[at + labels] = state
            todo += [(at + int(c), depth + 1, a, b) for c, a, b in zip(labels, starts, starts[1:] + [high])]

    def _room(self, free: int, labels: np.ndarray) -> int:
        """The first base from slot ``free`` on at which all ``labels`` fit."""
        low, width = max(free, int(labels[0]) + 1), 2048
        if len(labels) == 1:
            width = 64
        while True:
            if low + width + 512 >= len(self.check):
                grow = len(self.check)
                self.base = np.r_[self.base, np.zeros(grow, np.int32)]
                self.check = np.r_[self.check, np.full(grow, -1, np.int32)]
                self.value = np.r_[self.value, np.full(grow, -1, np.int32)]
            empty = self.check[low:low + width + 256] < 0
            fits = np.logical_and.reduce([empty[c:c + width] for c in labels - labels[0]])
            first = int(np.argmax(fits))
            if fits[first]:
                return low + first - int(labels[0])
            low += width


class Encoder:
    """Encodes and decodes texts with one vocabulary. A space stands for the
    marker; texts are encoded with one space put before them."""

    def __init__(self, pieces: list[str], scores: np.ndarray, kinds: np.ndarray):
        normal, byte = 1, 6
        spelled = [p.replace(MARKER, " ").encode() for p in pieces]
        entries = {spelled[i]: i for i in np.flatnonzero(kinds == normal)[::-1]}
        self.trie = DoubleArray(entries)
        self.longest = max(4, *map(len, entries))
        self.scores = np.asarray(scores, np.float64)
        self.uncovered = self.scores[kinds == normal].min() - UNCOVERED
        self.bytes = np.full(256, int(np.flatnonzero(kinds == 2)[0]) if (kinds == 2).any() else 0, np.int32)
        for i in np.flatnonzero(kinds == byte):
            self.bytes[int(pieces[i][3:5], 16)] = i
            spelled[i] = bytes([int(pieces[i][3:5], 16)])
        self.spelled = [b"" if k in (3, 5) else s for s, k in zip(spelled, kinds)]
        # Words can be encoded one by one if a space only ever starts a piece.
        self.by_word = not any(b" " in s.lstrip(b" ") for s in entries)
        self.known: dict[bytes, bytes] = {}

    def pieces_at(self, flat: np.ndarray, left: np.ndarray) -> list[np.ndarray]:
        """For piece lengths 1, 2, ...: the id of the piece of that length at
        each byte, -1 for none and -2 for a character that no piece covers.
        ``left`` counts the bytes from there to the word's end."""
        wide = 1 + (flat >= 0xC0) + (flat >= 0xE0) + (flat >= 0xF0)
        # Pieces by length and start, from all starts at once.
        found: list[np.ndarray] = []
        at, state, depth = np.flatnonzero((flat & 0xC0) != 0x80), 0, 0
        state = np.zeros(len(at), np.int64)
        while len(at):
            to = self.trie.base[state] + flat[at + depth]
            open_ = self.trie.check[to] == state
            at, state = at[open_], to[open_]
            ids = np.full(len(flat), -1, np.int32)
            ids[at] = self.trie.value[state]
            found.append(ids)
            depth += 1
            more = left[at] > depth
            at, state = at[more], state[more]
        covered = np.zeros(len(flat), bool)
        for n, ids in enumerate(found, 1):
            covered |= (ids >= 0) & (wide == n)
        for n in range(1, 5):  # an uncovered character is a step of its own
            bare = ~covered & (wide == n) & ((flat & 0xC0) != 0x80)
            if bare.any():
                while len(found) < n:
                    found.append(np.full(len(flat), -1, np.int32))
                found[n - 1][bare] = -2
        return found

    def encode_words(self, words: list[bytes]) -> list[np.ndarray]:
        """Best piece ids of each word (not empty)."""
        lengths = np.array([len(w) for w in words])
        order = np.argsort(-lengths, kind="stable")  # so those still open come first
        lengths = lengths[order]
        flat = np.frombuffer(b"".join(words[i] for i in order), np.uint8)
        start = np.r_[0, np.cumsum(lengths)[:-1]]
        found = self.pieces_at(flat, np.repeat(start + lengths, lengths) - np.arange(len(flat)))
        # best[i] is the best score of a path that ends before byte i of a word.
        width = int(lengths[0]) + 1
        slot = start + np.arange(len(words))  # each word has one more end than bytes
        best = np.full(len(flat) + len(words), -np.inf)
        step, piece = np.zeros(len(best), np.int32), np.zeros(len(best), np.int32)
        best[slot] = 0
        cost = np.r_[self.scores, self.uncovered, -np.inf]  # -2: uncovered, -1: none
        for i in range(width - 1):
            alive = int(np.searchsorted(-lengths, -i, side="left"))  # words longer than i
            here, byte = slot[:alive] + i, start[:alive] + i
            base = best[here]
            for n, ids in enumerate(found, 1):
                some = np.flatnonzero(ids[byte] != -1)
                if not len(some):
                    continue
                new = base[some] + cost[ids[byte[some]]]
                to = here[some] + n
                better = new > best[to]
                to = to[better]
                best[to], step[to], piece[to] = new[better], n, ids[byte[some[better]]]
        # Walk all words back from their ends.
        out_at, out_id, out_n = [], [], []
        at, word = slot + lengths, np.arange(len(words))
        while len(at):
            out_at.append(at), out_id.append(piece[at]), out_n.append(word)
            at = at - step[at]
            more = at > slot[word]
            at, word = at[more], word[more]
        result: list = [None] * len(words)
        ends, ids, owner = np.concatenate(out_at), np.concatenate(out_id), np.concatenate(out_n)
        sort = np.argsort(ends, kind="stable")
        ends, ids, owner = ends[sort], ids[sort], owner[sort]
        cuts = np.searchsorted(owner, np.arange(len(words) + 1))
        has_bare = np.zeros(len(words), bool)
        has_bare[owner[ids == -2]] = True
        for w in range(len(words)):
            own = ids[cuts[w]:cuts[w + 1]]
            if has_bare[w]:
                text, stop = words[order[w]], ends[cuts[w]:cuts[w + 1]] - slot[w]
                own = np.concatenate([self.bytes[list(text[e - step[slot[w] + e]:e])] if i == -2 else [i]
                                      for i, e in zip(own, stop)])
            result[order[w]] = own.astype(np.int32)
        return result

    def encode_long(self, word: bytes) -> np.ndarray:
        """:meth:`encode_words` for one long word, such as a text without
        spaces. It is searched ``SPAN`` bytes at a time, so memory grows by a
        few bytes for each of its own."""
        step, piece, best = np.zeros(len(word) + 1, np.uint8), np.zeros(len(word) + 1, np.int32), [0.0]
        cost = np.r_[self.scores, self.uncovered, -np.inf]  # -2: uncovered, -1: none
        for low in range(0, len(word), SPAN):
            flat = np.frombuffer(word[low:low + SPAN + self.longest], np.uint8)
            found = [ids[:SPAN] for ids in self.pieces_at(flat, len(flat) - np.arange(len(flat)))]
            if not found:  # the rest of a character
                break
            at = [np.flatnonzero(ids != -1) for ids in found]
            ids, sizes = np.concatenate([f[a] for f, a in zip(found, at)]), np.repeat(np.arange(1, len(at) + 1), [len(a) for a in at])
            at = np.concatenate(at)
            order = np.argsort(at, kind="stable")
            at, sizes, ids = at[order], sizes[order], ids[order]
            # Score, last size and last id of the best path that ends before each byte.
            best += [-np.inf] * (len(flat) + 1 - len(best))
            sizes_, ids_ = [0] * len(best), [0] * len(best)
            for start, size, i, worth in zip(at.tolist(), sizes.tolist(), ids.tolist(), cost[ids].tolist()):
                if (new := best[start] + worth) > best[start + size]:
                    best[start + size], sizes_[start + size], ids_[start + size] = new, size, i
            reached = np.flatnonzero(sizes_)
            step[low + reached], piece[low + reached] = np.array(sizes_)[reached], np.array(ids_)[reached]
            best = best[SPAN:]
        out, end, step, piece = [], len(word), step.tobytes(), piece.tolist()
        while end:
            i, size = piece[end], step[end]
            out += [i] if i != -2 else self.bytes[list(word[end - size:end])][::-1].tolist()
            end -= size
        return np.array(out[::-1], np.int32)

    def _words(self, text: str) -> list[bytes]:
        raw = text.encode()
        if not self.by_word:
            return [b" " + raw]
        if b"  " in raw or raw[:1] == b" " or raw[-1:] == b" ":
            return re.findall(rb" +[^ ]*", b" " + raw)
        return [b" " + w for w in raw.split(b" ")]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Piece ids of each text; an empty text has none."""
        split = [self._words(t) if t else [] for t in texts]
        new = list(set().union(*split).difference(self.known))
        if len(self.known) + len(new) > REMEMBERED:
            self.known = {}
            new = list(set().union(*split))
        long = [w for w in new if len(w) > LONG]
        self.known.update((w, self.encode_long(w).tobytes()) for w in long)
        size = 0
        part: list[bytes] = []
        for w in [*(w for w in new if len(w) <= LONG), None]:
            if part and (w is None or size > TOGETHER):
                self.known.update(zip(part, (x.tobytes() for x in self.encode_words(part))))
                part, size = [], 0
            if w is not None:
                part.append(w)
                size += len(w)
        ids = [np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.int32) for words in split]
        for w in long:  # they hardly come again, and would fill the memory
            del self.known[w]
        return ids

    def decode(self, ids: np.ndarray) -> str:
        """The text that ``ids`` spell, without the space put before it."""
        return b"".join(map(self.spelled.__getitem__, ids.tolist())).decode("utf-8", "replace")[1:]


def model_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL)


def _encoded(encoder: Encoder, part: pa.RecordBatch) -> pa.RecordBatch:
    texts = part.column("text").to_pylist()
    ids = encoder.encode([t or "" for t in texts])
    counts = np.array([len(x) for x in ids], np.int64)
    offsets = pa.array(np.r_[0, np.cumsum(counts)].astype(np.int32), mask=np.array([*(t is None for t in texts), False]))
    return pa.RecordBatch.from_arrays([
        part.column("doc_id"),
        pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(ids), pa.int32())),
        pa.array(counts),
        pa.array([None if t is None else encoder.decode(x) for t, x in zip(texts, ids)], pa.string()),
    ], names=["doc_id", "piece_ids", "n_pieces", "decoded"])


def encode_documents(docs: DataFrame, path: str | None = None) -> DataFrame:
    """``(doc_id, piece_ids, n_pieces, decoded)`` for every row of
    ``docs(doc_id, text)``, with the model file at ``path`` (by default the
    32,000-piece model in the folder TOKENIZER_DIR names).

    ``decoded`` is the text that the ids spell, equal to the input. A null
    text gives nulls and 0 pieces, an empty one no ids. Each row is encoded on
    its own, so repeated rows get equal results.
    """
    sent = docs.sparkSession.sparkContext.broadcast(Encoder(*read_pieces(path or model_path())))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = sent.value
        for batch in batches:
            for part in slices(batch, "text", CHUNK):
                yield _encoded(encoder, part)
        encoder.known = {}  # workers live on; the next task may need the memory

    return docs.select("doc_id", "text").mapInArrow(rows, "doc_id long, piece_ids array<int>, n_pieces long, decoded string")


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Piece ids of every document, and the text decoded from them."""
    return encode_documents(documents(spark, root))
