"""Byte-level BPE encoding by speculation, and decoding.

Merging a word's bytes step by step is slow, so it is the last resort:

1. Speculate: an automaton cuts each new word greedily into its longest tokens.
2. Verify: a cut is the BPE result exactly if no token border would have been
   merged over. All borders of all new words are tested together as arrays.
3. Words with a border that fails are merged exactly.

Finished words are remembered, so common words cost one look-up.
"""

from __future__ import annotations

import hashlib
import heapq
import json
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, filterfalse

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.llm.textbytes import text_slices

# Text is handled in runs of about this many bytes, and so many words are remembered per process.
RUN_BYTES = 1 << 20
REMEMBERED_WORDS = 500_000
# Failing words up to this many bytes are merged side by side, longer ones by a heap.
SHORT_WORD = 64
# A tokenizer file is broadcast, so its size is checked first.
MAX_FILE_BYTES = 64 << 20

# How byte-level tokenizers cut text into words before merging: contractions, then runs of
# letters, digits or other signs, each with one space before it, then white space.
WORDS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
_BETWEEN = "Ā"  # no byte, so no token reaches over it


def _byte_letters() -> dict[str, int]:
    """The vocabulary file's letter for each byte: itself if printable, else one from U+0100 on, in order."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteBpe:
    """Encodes and decodes as the tokenizer file ``content`` (JSON) says, without adding special tokens.

    Raises ValueError for files with other steps than a byte-level split and plain BPE merges.
    """

    def __init__(self, content: bytes):
        spec = json.loads(content)
        model, split = spec["model"], spec["pre_tokenizer"] or {}
        if (model["type"] != "BPE" or spec["normalizer"] or split.get("type") != "ByteLevel" or split.get("add_prefix_space")
                or not split.get("use_regex", True) or model.get("dropout") or model.get("ignore_merges")):
            raise ValueError("only byte-level BPE tokenizers without a normalizer or prefix space are supported")
        letters, vocab = _byte_letters(), model["vocab"]
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        size = max([*vocab.values(), *special.values()]) + 1
        self.token_bytes = [b""] * size
        for token, i in vocab.items():
            self.token_bytes[i] = bytes(letters[c] for c in token) if token not in special else token.encode()
        for token, i in special.items():
            self.token_bytes[i] = token.encode()
        self.special = special
        self._special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True)))) if special else None
        self.byte_ids = np.array([vocab[c] for c, _ in sorted(letters.items(), key=lambda x: x[1])])

        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self._size = size
        # A token's rank is when its merge is made; single bytes are there from the start.
        self._rank = np.full(size, -1)
        self._left, self._right = np.zeros(size, dtype=np.int64), np.zeros(size, dtype=np.int64)
        self._merge: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, (a, b) in enumerate(merges):
            left, right, whole = vocab[a], vocab[b], vocab[a + b]
            self._merge.setdefault((left, right), (rank, whole))
            if self._rank[whole] < 0:
                self._rank[whole], self._left[whole], self._right[whole] = rank, left, right
        keys = np.array([a * size + b for a, b in self._merge], dtype=np.int64)
        order = np.argsort(keys)
        self._pair_keys = np.append(keys[order], np.iinfo(np.int64).max)
        self._pair_ranks = np.append(np.array([r for r, _ in self._merge.values()], dtype=np.int64)[order], 0)
        self._pair_wholes = np.append(np.array([w for _, w in self._merge.values()], dtype=np.int64)[order], 0)

        # Propose only tokens that their own bytes merge into.
        made = np.flatnonzero(self._rank >= 0)
        sound = self._borders_hold(self._left[made], self._right[made], self._rank[made])
        self._automaton = ahocorasick.Automaton()
        for i in [*self.byte_ids.tolist(), *made[sound].tolist()]:
            self._automaton.add_word(self.token_bytes[i].decode("latin-1"), i)
        self._automaton.make_automaton()
        self._known: dict[str, bytes] = {}

    def _borders_hold(self, x: np.ndarray, y: np.ndarray, limit: np.ndarray | None = None) -> np.ndarray:
        """For each pair of neighbouring tokens: would merging leave the border between them alone?

        Goes back in time. While ``x`` and ``y`` stand at the border, they would merge
        if their pair comes before ``limit``, when the next merge takes one of them
        away. Then the younger one is taken apart, and its piece at the border stands
        there instead. Of equal merges the leftmost is made first.
        """
        x, y = x.astype(np.int64), y.astype(np.int64)
        limit = np.full(len(x), np.iinfo(np.int64).max) if limit is None else limit.astype(np.int64)
        holds, open_ = np.ones(len(x), dtype=bool), np.arange(len(x))
        while len(open_):
            key = x * self._size + y
            at = np.searchsorted(self._pair_keys, key)
            merged = (self._pair_keys[at] == key) & (self._pair_ranks[at] < limit)
            holds[open_[merged]] = False
            go = ~merged & ((self._rank[x] >= 0) | (self._rank[y] >= 0))
            open_, x, y = open_[go], x[go], y[go]
            from_left = self._rank[x] > self._rank[y]
            limit = np.where(from_left, self._rank[x], self._rank[y] + 1)
            x, y = np.where(from_left, self._right[x], x), np.where(from_left, y, self._left[y])
        return holds

    def merge(self, word: bytes) -> list[int]:
        """Exact BPE: make the earliest-ranked merge, leftmost first, until none is left."""
        ids = self.byte_ids[np.frombuffer(word, dtype=np.uint8)].tolist()
        after, before = [*range(1, len(ids)), -1], list(range(-1, len(ids) - 1))
        rank_of = lambda i: self._merge.get((ids[i], ids[after[i]])) if after[i] >= 0 else None
        heap = [(found[0], i, ids[i], ids[after[i]]) for i in range(len(ids)) if (found := rank_of(i))]
        heapq.heapify(heap)
        while heap:
            _, i, a, b = heapq.heappop(heap)
            j = after[i]
            if ids[i] != a or j < 0 or ids[j] != b:
                continue  # one of the two has been merged with another meanwhile
            ids[i], ids[j], after[i] = self._merge[a, b][1], -1, after[j]
            if after[i] >= 0:
                before[after[i]] = i
            for k in (before[i], i):
                if k >= 0 and (found := rank_of(k)):
                    heapq.heappush(heap, (found[0], k, ids[k], ids[after[k]]))
        return [i for i in ids if i >= 0]

    def merge_together(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """``merge`` for many short words side by side: each round makes every word's next merge.

        Returns all ids in order and the number of the word that each belongs to.
        """
        ids = self.byte_ids[np.frombuffer(b"".join(words), dtype=np.uint8)]
        owner = np.repeat(np.arange(len(words)), [len(w) for w in words])
        done_ids, done_owner = [], []
        while len(ids):
            key = ids[:-1] * self._size + ids[1:]
            at = np.searchsorted(self._pair_keys, key)
            can = np.flatnonzero((self._pair_keys[at] == key) & (owner[1:] == owner[:-1]))
            # The earliest rank first, then the leftmost place, of each word.
            order = can[np.lexsort((can, self._pair_ranks[at[can]], owner[can]))]
            first = order[np.flatnonzero(np.diff(owner[order], prepend=-1))]
            ids[first] = self._pair_wholes[at[first]]
            going = np.zeros(len(words), dtype=bool)
            going[owner[first]] = True
            stay = going[owner]
            done_ids.append(ids[~stay])
            done_owner.append(owner[~stay])
            stay[first + 1] = False
            ids, owner = ids[stay], owner[stay]
        ids, owner = np.concatenate(done_ids), np.concatenate(done_owner)
        order = np.argsort(owner, kind="stable")
        return ids[order], owner[order]

    def _remember(self, words: list[str], ids: np.ndarray, owner: np.ndarray) -> None:
        packed, cut = ids.astype(np.uint32).tobytes(), (4 * np.searchsorted(owner, np.arange(len(words) + 1))).tolist()
        self._known.update(zip(words, map(packed.__getitem__, map(slice, cut, cut[1:]))))

    def _learn(self, words: list[str]) -> None:
        raw = [w.encode() for w in words]
        found = self._automaton.iter_long(_BETWEEN.join(w.decode("latin-1") for w in raw))
        last, ids = np.fromiter(chain.from_iterable(found), dtype=np.int64).reshape(-1, 2).T
        starts = np.cumsum([0, *(len(w) + 1 for w in raw)])
        owner = np.searchsorted(starts, last, side="right") - 1
        inner = np.flatnonzero(owner[1:] == owner[:-1])
        failing = np.unique(owner[inner[~self._borders_hold(ids[inner], ids[inner + 1])]]).tolist()
        self._remember(words, ids, owner)
        short = [i for i in failing if len(raw[i]) <= SHORT_WORD]
        if short:
            self._remember([words[i] for i in short], *self.merge_together([raw[i] for i in short]))
        for i in failing:
            if len(raw[i]) > SHORT_WORD:
                self._known[words[i]] = np.array(self.merge(raw[i]), dtype=np.uint32).tobytes()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids (uint32) of each text."""
        # Cleared before the texts are cut, as that stores the ids of their special tokens.
        if len(self._known) > REMEMBERED_WORDS:
            self.forget()
        pieces = [self._pieces(text) for text in texts]
        fresh: set[str] = set()
        for words in pieces:
            fresh.update(filterfalse(self._known.__contains__, words))
        if fresh:
            self._learn(list(fresh))
        return [np.frombuffer(b"".join(map(self._known.__getitem__, words)), dtype=np.uint32) for words in pieces]

    def forget(self) -> None:
        """Free the memory of the words seen so far."""
        self._known.clear()

    def _pieces(self, text: str) -> list[str]:
        if not self._special or not self._special.search(text):
            return WORDS.findall(text)
        words, at = [], 0
        for found in self._special.finditer(text):
            words += [*WORDS.findall(text, at, found.start()), _BETWEEN + found[0]]
            self._known[words[-1]] = np.array([self.special[found[0]]], dtype=np.uint32).tobytes()
            at = found.end()
        return words + WORDS.findall(text, at)

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.token_bytes.__getitem__, ids.tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def tokenizer(content: bytes) -> ByteBpe:
    """The tokenizer for a file's content, built once per process."""
    return ByteBpe(content)


def read_tokenizer(path: str) -> bytes:
    """A tokenizer file's content, to be broadcast to the tasks."""
    with open(path, "rb") as f:
        content = f.read(MAX_FILE_BYTES + 1)
    if len(content) > MAX_FILE_BYTES:
        raise ValueError(f"{path} is larger than the {MAX_FILE_BYTES} bytes that are broadcast")
    return content


def encode_documents(documents: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                     keep_ids: bool = True) -> DataFrame:
    """Encode each whole text and decode it again.

    One row per input row: ``id_col``, n_tokens, ids_sha256 (hex digest of the decimal
    ids joined by commas), decoded_sha256 (of the decoded text in UTF-8) and, with
    ``keep_ids``, the ids. A null text counts as empty and has no tokens. Repeated
    rows stay; an empty table gives an empty result. Other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_file))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = tokenizer(shared.value)
        decimal = [str(i) for i in range(len(bpe.token_bytes))]
        sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
        for batch in batches:
            for rows, _, _ in text_slices(batch, "text", RUN_BYTES):
                ids = bpe.encode([text or "" for text in rows.column(1).to_pylist()])
                columns = {
                    "id": rows.column(0),
                    "n_tokens": pa.array(list(map(len, ids)), pa.int64()),
                    "ids_sha256": pa.array([sha(",".join(map(decimal.__getitem__, x.tolist()))) for x in ids], pa.string()),
                    "decoded_sha256": pa.array([sha(bpe.decode(x)) for x in ids], pa.string()),
                }
                if keep_ids:
                    columns["ids"] = pa.array([x.astype(np.int32) for x in ids], pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

    kind = documents.schema[id_col].dataType.simpleString()
    schema = f"id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * keep_ids
    columns = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return columns.mapInArrow(encode, schema).withColumnRenamed("id", id_col)
