"""Exact tokenization through the distinct pieces of a text.

Byte-pair encoding never merges across the places where a tokenizer's own
pattern splits a text.  Cutting there first leaves the ids unchanged, and most
pieces of a corpus repeat: each worker encodes a piece once and remembers the
result, which is several times faster than encoding whole texts.
"""

from __future__ import annotations

import os
import re
from itertools import chain, compress, repeat

import numpy as np

from tidemark.llm.storage import worker_state

# Pieces remembered by a worker before it starts afresh, which bounds its memory.
MAX_KNOWN = 1_000_000
# Pieces joined into one text for the tokenizer, by characters.
BATCH_CHARS = 200_000
_UNSAFE_SPACE = re.compile(r"\s ")
_SAFE_CUT = re.compile(r"(?<=\S)(?= )")
_MARK = "\x01"
# Words of letters whose case and bytes are simple, and the marks that may follow them.
_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
_PLAIN = re.compile(f"([{_LETTERS}]+)([.,;:!?]*)")


def load_tokenizer(path: str):
    """The tokenizer in ``path``, loaded once per worker, without truncation or padding."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use every core
    loaded = worker_state("tokenizers")
    if path not in loaded:
        from tokenizers import Tokenizer
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        loaded[path] = tokenizer
    return loaded[path]


def byte_batches(texts: list[str], limit: int = BATCH_CHARS):
    """Cut a list into runs of about ``limit`` characters; a longer text is a run of its own."""
    run, size = [], 0
    for text in texts:
        if run and size + len(text) > limit:
            yield run
            run, size = [], 0
        run.append(text)
        size += len(text)
    if run:
        yield run


class PieceCounts:
    """Token counts of texts under a byte-level tokenizer that keeps white space.

    Such a tokenizer starts a new token at a space that follows a visible
    character, so texts are cut there.
    """

    def __init__(self, path: str):
        self.tokenizer = load_tokenizer(path)
        state = worker_state(f"piece counts {path}")
        if not state:
            vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
            starts = np.zeros(max(vocabulary.values(), default=0) + 1, dtype=bool)
            starts[[i for token, i in vocabulary.items() if token.startswith("Ġ")]] = True
            state.update(starts=starts, counts={})
        self.starts, self.counts = state["starts"], state["counts"]

    def _encode(self, texts: list[str]) -> list:
        return self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)

    def _learn(self, pieces: set[str]) -> None:
        """Count the pieces, each with the space before it."""
        plain = [p for p in pieces if p and " " not in p]
        for run in byte_batches(plain):
            ids = np.array(self._encode(["".join(f" {p}" for p in run)])[0].ids, dtype=np.int64)
            starts = np.flatnonzero(self.starts[ids])
            if len(starts) == len(run) and starts[0] == 0:
                self.counts.update(zip(run, np.diff(starts, append=len(ids)).tolist()))
            else:
                self.counts.update(zip(run, map(len, self._encode([f" {p}" for p in run]))))
        rest = [p for p in pieces if not p or " " in p]
        for run in byte_batches(rest):
            self.counts.update(zip(run, map(len, self._encode([f" {p}" for p in run]))))

    def count(self, texts: list[str]) -> list[int]:
        """The number of tokens of each text."""
        cut = []
        for text in texts:
            if _UNSAFE_SPACE.search(text) is None:
                cut.append(text.split(" "))
            else:
                first, *more = _SAFE_CUT.split(text)
                cut.append([first, *(piece[1:] for piece in more)])
        firsts = [pieces[0] for pieces in cut]
        totals = [len(e) for run in byte_batches(firsts) for e in self._encode(run)]
        if len(self.counts) > MAX_KNOWN:
            self.counts.clear()
        unknown = set().union(*(pieces[1:] for pieces in cut)) - self.counts.keys()
        if unknown:
            self._learn(unknown)
        known = self.counts.__getitem__
        return [total + sum(map(known, pieces[1:])) for total, pieces in zip(totals, cut)]


def _places(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Indices of runs of ``sizes`` elements from ``starts`` on, one run after the other."""
    sizes = sizes.astype(np.int64)
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())


class WordIds:
    """Token ids of texts under a tokenizer that drops white space.

    Words between white space are encoded once each.  A tokenizer for which
    that would change the ids encodes whole texts instead.  Plain words go
    straight to the tokenizer's model, in the form that its normalizer and
    pattern would give them, if a trial shows that this form is right.
    """

    def __init__(self, path: str):
        self.tokenizer = load_tokenizer(path)
        self.model = self.tokenizer.model
        self.state = worker_state(f"word ids {path}")
        if not self.state:
            self._reset()
            probe = [self._ids(t) for t in ("one two", "one", "two", " one\n\ntwo ", _MARK)]
            self.state["by_word"] = probe[0] == probe[1] + probe[2] == probe[3] and len(probe[4]) == 1
            self.state["mark"] = probe[4][0] if probe[4] else -1
            from tokenizers.pre_tokenizers import ByteLevel
            letters = [c for c in map(chr, range(256)) if re.match(f"[{_LETTERS}]", c)]
            as_bytes = ByteLevel(add_prefix_space=False, use_regex=False)
            self.state["bytes"] = {ord(c): as_bytes.pre_tokenize_str(c)[0][0] for c in letters if not c.isascii()}
            trial = [f"{a}{b}{end}" for a in letters for b in "aZé" for end in ("", ".", ",", "?!", ";:")]
            self.state["plain"] = self._ids(" ".join(trial)) == [
                i for word in trial for part in _PLAIN.fullmatch(word).groups() for i in self._plain_ids(part.lower())]

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids  # without offsets

    def _plain_ids(self, part: str) -> list[int]:
        """The ids of the lower-case letters of a plain word, or of the marks after them."""
        if not part.isascii():
            part = part.translate(self.state["bytes"])
        return [token.id for token in self.model.tokenize(part)] if part else []

    def _learn_plain(self, words: set[str]) -> None:
        """Learn the plain ones among ``words`` from their letters and marks, of which most are known."""
        state, place = self.state, self.state["place"]
        parts = {w: (found[1].lower(), found[2]) for w in words if (found := _PLAIN.fullmatch(w))}
        new = list(set(chain.from_iterable(parts.values())) - place.keys())
        ids = [self._plain_ids(part) for part in new]
        self._add(new, np.fromiter(chain.from_iterable(ids), np.uint32), np.fromiter(map(len, ids), np.int64, len(ids)))
        made = [w for w in parts if w not in place]
        at = np.fromiter(map(place.__getitem__, chain.from_iterable(map(parts.__getitem__, made))), np.int64, 2 * len(made))
        sizes = state["size"][at]
        self._add(made, state["ids"][_places(state["start"][at], sizes)], sizes.reshape(-1, 2).sum(axis=1))

    def _reset(self) -> None:
        self.state.update(place={}, start=np.zeros(1024, np.int64), size=np.zeros(1024, np.int32),
                          again=np.zeros(1024, bool), ids=np.zeros(4096, np.uint32), used=0)

    def _forget(self) -> None:
        """Keep only words that came up again after they were learnt, if those are few enough."""
        state = self.state
        words, at = list(compress(state["place"], state["again"])), np.flatnonzero(state["again"])
        sizes = state["size"][at]
        ids = state["ids"][_places(state["start"][at], sizes)]
        self._reset()
        if len(words) <= MAX_KNOWN // 2:
            self._add(words, ids, sizes)

    def _add(self, words: list[str], ids: np.ndarray, sizes: np.ndarray) -> None:
        state, at = self.state, len(self.state["place"])
        state["place"].update(zip(words, range(at, at + len(words))))
        last = at + len(words)
        for name, need in (("start", last), ("size", last), ("again", last), ("ids", state["used"] + len(ids))):
            if need > len(state[name]):
                state[name] = np.concatenate([state[name], np.zeros(max(need, len(state[name])), state[name].dtype)])
        state["start"][at:at + len(words)] = state["used"] + np.cumsum(sizes) - sizes
        state["size"][at:at + len(words)] = sizes
        state["ids"][state["used"]:state["used"] + len(ids)] = ids
        state["used"] += len(ids)

    def _learn(self, words: set[str]) -> None:
        if self.state["plain"]:
            self._learn_plain(words)
            words = words - self.state["place"].keys()
        for run in byte_batches([w for w in words if _MARK not in w]):
            text = f" {_MARK} ".join(run) + f" {_MARK}"
            ids = np.array(self._ids(text), dtype=np.uint32)
            mark = ids == self.state["mark"]
            self._add(run, ids[~mark], np.diff(np.flatnonzero(mark), prepend=-1) - 1)
        for word in words:
            if _MARK in word:
                ids = np.array(self._ids(word), dtype=np.uint32)
                self._add([word], ids, np.array([len(ids)]))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        if not self.state["by_word"]:
            return [np.array(e.ids, dtype=np.uint32) for run in byte_batches(texts)
                    for e in self.tokenizer.encode_batch_fast(run, add_special_tokens=False)]
        if len(self.state["place"]) > MAX_KNOWN:
            self._forget()
        # Only spaces and line feeds cut a text: both are white space to every tokenizer.
        cut = [text.replace("\n", " ").split(" ") for text in texts]
        words = list(chain.from_iterable(cut))
        place = self.state["place"]
        at = np.fromiter(map(place.get, words, repeat(-1)), np.int64, len(words))
        new = np.flatnonzero(at < 0)
        self.state["again"][at[at >= 0]] = True
        if len(new):
            missing = [words[i] for i in new.tolist()]
            self._learn(set(missing))
            at[new] = np.fromiter(map(place.__getitem__, missing), np.int64, len(missing))
        sizes = self.state["size"][at]
        ids = self.state["ids"][_places(self.state["start"][at], sizes)]
        ends = np.append(0, np.cumsum(sizes, dtype=np.int64))[np.cumsum([len(c) for c in cut], dtype=np.int64)]
        return np.split(ids, ends[:-1]) if texts else []
