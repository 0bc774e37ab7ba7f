"""Byte-pair encoding by speculation: propose tokens, verify, merge the rest.

Merging pairs step by step is slow, and often needless.  For each
new word a greedy longest match proposes tokens.  They are the word's true
encoding exactly if no merge rule would ever have joined text across one of the
borders between them, and that depends on two neighbours alone.  So every
adjacent pair of a whole batch is tested at once with array operations, and only
words with a failing pair are merged step by step, all of them at the same time.

Reads the JSON files of byte-level BPE tokenizers that mark word ends with a
suffix, lower-case their text and drop white space.

A null text is an empty one and has no ids.  Repeated rows are each returned; an
empty table gives an empty result.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from climalake.llm.batches import map_texts, slices
from climalake.llm.words import WordTokens
from climalake.llm.worker_memory import remembered

SLICE_IDS = 1 << 18
_NEVER = np.int64(1) << 60
#: Above the code points of all letters that stand for bytes.
_LETTERS = 512
#: Short pieces are worked on together, in rounds that pass over all of them; longer ones one by one.
_SHORT = 64


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in the vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


class PairMerger:
    """Encoder and decoder over one vocabulary with ranked merge rules."""

    def __init__(self, path: str):
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        model = spec["model"]
        self.end = model["end_of_word_suffix"]
        self.ids: dict[str, int] = model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        rules = [r if isinstance(r, list) else r.split(" ") for r in model["merges"]]
        pattern = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"]
                       if p["type"] == "Split")
        self._pieces = regex.compile(pattern)
        self._specials = regex.compile("({0})".format("|".join(
            regex.escape(s) for s in self.special) or r"(?!)"))
        self._letters = str.maketrans(dict(enumerate(byte_letters())))
        self._letter_ids, self._last_letter_ids = np.zeros((2, _LETTERS), np.int64)
        for letter in byte_letters():
            self._letter_ids[ord(letter)] = self.ids[letter]
            self._last_letter_ids[ord(letter)] = self.ids[letter + self.end]

        size = max(*self.ids.values(), *self.special.values()) + 1
        #: When a token arises (the rank of its rule; -1 for single letters), and from what.
        self._born = np.full(size, -1, np.int64)
        self._left, self._right = np.zeros(size, np.int64), np.zeros(size, np.int64)
        self._size = size
        self._rule: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, (a, b) in enumerate(rules):
            left, right, both = self.ids[a], self.ids[b], self.ids[a + b]
            if self._born[both] >= 0 or rank <= max(self._born[left], self._born[right]):
                raise ValueError("merge rules must make each token once, after its parts")
            self._rule[left, right] = rank, both
            self._born[both], self._left[both], self._right[both] = rank, left, right
        keys = np.array([a * size + b for a, b in self._rule], np.int64)
        order = np.argsort(keys)
        self._keys = np.append(keys[order], _NEVER)
        self._ranks = np.append(np.arange(len(keys))[order], _NEVER)
        self._made = np.append(np.array([both for _, both in self._rule.values()], np.int64)[order], 0)
        self._sound = self._sound_tokens()
        self._index_beginnings()

    def _rules_of(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rank of the rule for each pair, and the token it makes."""
        key = left * self._size + right
        at = np.searchsorted(self._keys, key)
        return np.where(self._keys[at] == key, self._ranks[at], _NEVER), self._made[at]

    def _border_holds(self, left: np.ndarray, right: np.ndarray, until: np.ndarray) -> np.ndarray:
        """Whether no rule ranked below ``until`` joins text across each border.

        Going back in time from the finished tokens, the younger of the two that
        touch the border is replaced by its part at the border.  A rule for two
        parts fires if both exist at its rank; of equal rules the left one goes
        first, so one that consumes the left part at that very rank wins.
        """
        left, right = left.copy(), right.copy()
        left_ends, right_ends = until.copy(), until.copy()
        holds = np.ones(len(left), bool)
        open_ = np.arange(len(left))
        while len(open_):
            a, b = left[open_], right[open_]
            rank = self._rules_of(a, b)[0]
            fires = (rank < until[open_]) & (rank < left_ends[open_]) & (rank <= right_ends[open_])
            holds[open_[fires]] = False
            born_a, born_b = self._born[a], self._born[b]
            go = ~fires & ((born_a >= 0) | (born_b >= 0))
            back_left = go & (born_a >= born_b)
            back_right = go & ~back_left
            rows = open_[back_left]
            left_ends[rows], left[rows] = born_a[back_left], self._right[a[back_left]]
            rows = open_[back_right]
            right_ends[rows], right[rows] = born_b[back_right], self._left[b[back_right]]
            open_ = open_[go]
        return holds

    def _sound_tokens(self) -> np.ndarray:
        """Whether each token's own text is encoded as that token."""
        made = np.flatnonzero(self._born >= 0)
        sound = np.ones(self._size, bool)
        sound[made] = self._border_holds(self._left[made], self._right[made], self._born[made])
        for token in made[np.argsort(self._born[made])]:
            sound[token] &= sound[self._left[token]] and sound[self._right[token]]
        return sound

    def _index_beginnings(self) -> None:
        """Number the beginnings of all tokens, so that a match can go on letter by letter."""
        begins = {"": 0}
        for token in self.ids:
            letters = token.removesuffix(self.end)
            for to in range(1, len(letters) + 1):
                begins.setdefault(letters[:to], len(begins))
        self._whole, self._whole_at_end = np.full((2, len(begins)), -1, np.int64)
        for letters, number in begins.items():
            self._whole[number] = self.ids.get(letters, -1)
            self._whole_at_end[number] = self.ids.get(letters + self.end, -1)
        keys = np.array([begins[b[:-1]] * _LETTERS + ord(b[-1]) for b in begins if b], np.int64)
        order = np.argsort(keys)
        self._steps = np.append(keys[order], _NEVER)
        self._step_to = np.append(np.arange(1, len(begins))[order], 0)

    def _proposals(self, letters: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Greedy longest match over the vocabulary: all tokens, and the piece of each."""
        end = np.cumsum(sizes)
        piece, at = np.arange(len(sizes)), end - sizes
        begun, token, to = np.zeros((3, len(sizes)), np.int64)
        owners, tokens = [piece[:0]], [token[:0]]
        while len(piece):
            key = begun * _LETTERS + letters[at]
            step = np.searchsorted(self._steps, key)
            goes_on = self._steps[step] == key
            begun = np.where(goes_on, self._step_to[step], 0)
            at = at + 1
            whole = np.where(at == end, self._whole_at_end[begun], self._whole[begun])
            longer = goes_on & (whole >= 0)
            token, to = np.where(longer, whole, token), np.where(longer, at, to)
            stops = ~goes_on | (at == end)
            owners.append(piece[stops])
            tokens.append(token[stops])
            at, begun = np.where(stops, to, at), np.where(stops, 0, begun)
            left = at < end
            if not left.all():
                piece, at, end, begun, token, to = (
                    x[left] for x in (piece, at, end, begun, token, to))
        owner = np.concatenate(owners)
        order = np.argsort(owner, kind="stable")
        return np.concatenate(tokens)[order], owner[order]

    def _merged(self, piece: str) -> list[int]:
        """Apply the merge rules one by one, lowest rank first, then leftmost."""
        tokens = [self.ids[c] for c in piece[:-1]] + [self.ids[piece[-1] + self.end]]
        n = len(tokens)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        queue = [(*self._rule[pair], at, pair) for at, pair in enumerate(zip(tokens, tokens[1:]))
                 if pair in self._rule]
        queue = [(rank, at, both, pair) for rank, both, at, pair in queue]
        heapq.heapify(queue)
        while queue:
            _, at, both, pair = heapq.heappop(queue)
            next_ = after[at]
            if next_ >= n or (tokens[at], tokens[next_]) != pair:
                continue
            tokens[at], tokens[next_], after[at] = both, None, after[next_]
            if after[at] < n:
                before[after[at]] = at
            for one in (before[at], at):
                if one >= 0 and after[one] < n:
                    pair = tokens[one], tokens[after[one]]
                    if pair in self._rule:
                        rank, both = self._rule[pair]
                        heapq.heappush(queue, (rank, one, both, pair))
        return [t for t in tokens if t is not None]

    def _merged_together(self, letters: np.ndarray, sizes: np.ndarray) -> list[list[int]]:
        """:meth:`_merged` for many short pieces, each round applying every piece's lowest rule.

        A rule makes a token that only later rules join, so all places of the
        lowest rule can be merged at once; where they overlap, the left one goes first.
        """
        done: list[list[int]] = [[]] * len(sizes)
        ends = np.cumsum(sizes) - 1
        tokens = self._letter_ids[letters]
        tokens[ends] = self._last_letter_ids[letters[ends]]
        which = np.arange(len(sizes))
        ranks, made = self._rules_of(tokens, np.append(tokens[1:], 0))
        ranks[ends] = _NEVER
        while len(which):
            starts = np.cumsum(sizes) - sizes
            lowest = np.minimum.reduceat(ranks, starts)
            ended = lowest == _NEVER
            if ended.any():
                flat = tokens.tolist()
                for piece, start, size in zip(which[ended].tolist(), starts[ended].tolist(),
                                              sizes[ended].tolist()):
                    done[piece] = flat[start:start + size]
                stay = np.repeat(~ended, sizes)
                tokens, ranks, made = tokens[stay], ranks[stay], made[stay]
                which, sizes, lowest = which[~ended], sizes[~ended], lowest[~ended]
                continue
            at = np.arange(len(tokens))
            fires = ranks == np.repeat(lowest, sizes)
            # Every other place of a run, as each takes its right neighbour away.
            fires &= (at - np.maximum.accumulate(np.where(fires, -1, at))) % 2 == 1
            stay = np.append(True, ~fires[:-1])
            sizes = np.add.reduceat(stay, starts, dtype=np.int64)
            tokens, fired = np.where(fires, made, tokens)[stay], fires[stay]
            ranks, made = ranks[stay], made[stay]
            again = np.flatnonzero(fired | np.append(fired[1:], False))
            ranks[again], made[again] = self._rules_of(
                tokens[again], np.append(tokens, 0)[again + 1])
            ranks[np.cumsum(sizes) - 1] = _NEVER
        return done

    def _lowered(self, text: str) -> str:
        text = unicodedata.normalize("NFC", text)
        return "".join(map(str.lower, text)) if "Σ" in text else text.lower()

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """Token ids of each word, white space being no part of any."""
        pieces: list[str] = []
        layout: list[int | list] = []  # per word: its place in ``pieces``, or such places and special ids
        for word in words:
            if word.isascii() and word.isalpha():
                layout.append(len(pieces))
                pieces.append(word.lower())
                continue
            parts = []
            for segment in self._specials.split(word) if "<" in word else (word,):
                if segment in self.special:
                    parts.append([self.special[segment]])
                    continue
                for piece in self._pieces.findall(self._lowered(segment)):
                    parts.append(len(pieces))
                    pieces.append(piece if piece.isascii() and piece.isprintable() else
                                  piece.encode().decode("latin-1").translate(self._letters))
            layout.append(parts)
        encoded = self._verified(pieces)
        return [encoded[parts] if isinstance(parts, int) else
                [i for part in parts for i in (encoded[part] if isinstance(part, int) else part)]
                for parts in layout]

    def _verified(self, pieces: list[str]) -> list[list[int]]:
        done = [self._merged(piece) if len(piece) > _SHORT else [] for piece in pieces]
        short = [at for at, tokens in enumerate(done) if not tokens]
        letters = np.frombuffer("".join([pieces[at] for at in short]).encode("utf-32-le"), np.uint32)
        sizes = np.array([len(pieces[at]) for at in short], np.int64)
        flat, owner = self._proposals(letters, sizes)
        inner = np.flatnonzero(owner[1:] == owner[:-1])
        pairs, which = np.unique(flat[inner] * self._size + flat[inner + 1], return_inverse=True)
        holds = self._border_holds(pairs // self._size, pairs % self._size,
                                   np.full(len(pairs), _NEVER))
        wrong = np.zeros(len(short), bool)
        wrong[owner[inner[~holds[which]]]] = wrong[owner[~self._sound[flat]]] = True
        merged = iter(self._merged_together(letters[np.repeat(wrong, sizes)], sizes[wrong]))
        ends, tokens = np.cumsum(np.bincount(owner, minlength=len(short))).tolist(), flat.tolist()
        for at, start, end, failed in zip(short, [0, *ends], ends, wrong.tolist()):
            done[at] = next(merged) if failed else tokens[start:end]
        return done


def merger(tokenizer_path: str) -> PairMerger:
    """The encoder of a tokenizer file, built once in each process."""
    return remembered(__name__, ("merger", tokenizer_path), lambda: PairMerger(tokenizer_path))


def token_strings(tokenizer_path: str) -> dict[int, str]:
    """The string of every token id, special ones included."""
    spec = json.loads(Path(tokenizer_path).read_text(encoding="utf-8"))
    return {i: s for s, i in spec["model"]["vocab"].items()} | {
        t["id"]: t["content"] for t in spec["added_tokens"]}


def _word_tokens(tokenizer_path: str) -> WordTokens:
    return remembered(__name__, ("words", tokenizer_path),
                      lambda: WordTokens(merger(tokenizer_path).encode_words))


def encode_texts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Columns doc_id and ids (array<int>) for every text of ``docs``."""
    def encode(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids = _word_tokens(tokenizer_path).of_texts(batch["text"].to_pylist())
        offsets = np.cumsum([0, *(len(x) // 4 for x in ids)]).astype(np.int32)
        values = pa.array(np.frombuffer(b"".join(ids), np.int32))
        return pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.ListArray.from_arrays(pa.array(offsets), values)],
            names=["doc_id", "ids"])
    return map_texts(docs.selectExpr("cast(doc_id as long) doc_id", "text"), encode,
                     "doc_id long, ids array<int>")


def decode_texts(tokens: DataFrame, tokenizer_path: str) -> DataFrame:
    """Columns doc_id, ids and decoded for every row of ids: token strings with a space between."""
    def decode(batches):
        find = remembered(__name__, ("strings", tokenizer_path),
                          lambda: token_strings(tokenizer_path)).__getitem__
        for whole in batches:
            for batch in slices(whole, "ids", SLICE_IDS):
                texts = [" ".join(map(find, x.values.to_pylist())) for x in batch["ids"]]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"], batch["ids"], pa.array(texts, pa.string())],
                    names=["doc_id", "ids", "decoded"])
    return tokens.select("doc_id", "ids").mapInArrow(
        decode, "doc_id long, ids array<int>, decoded string")
