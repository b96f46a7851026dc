"""Byte-pair encoding by dynamic programming over the prefixes of each word.

For every prefix exactly one token can end the prefix's encoding.  It is found
from the tokens that end there (matches of a suffix automaton over the
vocabulary) by testing each against the last token of the prefix before it:
two tokens are compatible when merging would never cross their border.  The
stored tokens are back-pointers; following them from the end gives the ids
that merging pairs in rank order gives.

Words repeat, so each task keeps what it has encoded.
"""

from __future__ import annotations

import hashlib
import itertools
import json
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.byte_words import chunks

#: Words kept by a task before it starts again with none; only speed depends on it.
KEPT_WORDS = 100_000
#: Pairs of tokens whose compatibility is kept, as a power of two.
PAIR_BITS = 20
#: Stands for the end of a word, behind the codes of all bytes.
END_CODE = 256
#: 64-bit cells that hold a bit for every code.
CODE_CELLS = 5


def byte_letters() -> dict[int, str]:
    """The printable character that byte-level vocabularies write for each byte."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(other)}


class Suffixes:
    """Automaton over the suffixes of a vocabulary that reads many places of a text backwards at once.

    ``tokens`` gives a code string for each id.  A state's next states follow each other in the order of
    their codes, so a bitmap of the codes that lead on tells where each one is.
    """

    def __init__(self, tokens: dict[int, np.ndarray]):
        ids = np.array(list(tokens), np.int64)
        sizes = np.array(list(map(len, tokens.values())), np.int64)
        ends = np.cumsum(sizes)
        codes = np.concatenate(list(tokens.values())).astype(np.int64)
        states, total, depth = np.zeros(len(ids), np.int64), 1, 0
        steps, found = [], []
        while len(ids):
            depth += 1
            pairs, at = np.unique(states << 9 | codes[ends - depth], return_inverse=True)
            steps.append(pairs)
            states, total = total + at, total + len(pairs)
            done = sizes == depth
            found.append((states[done], ids[done]))
            ids, sizes, ends, states = ids[~done], sizes[~done], ends[~done], states[~done]
        pairs = np.concatenate(steps)
        cells = (pairs >> 9) * CODE_CELLS + (pairs >> 6 & 7)
        self.leads = np.zeros(total * CODE_CELLS, np.uint64)
        np.bitwise_or.at(self.leads, cells, np.uint64(1) << (pairs & 63).astype(np.uint64))
        self.before = np.concatenate([[1], 1 + np.cumsum(np.bitwise_count(self.leads), dtype=np.int64)[:-1]])
        self.token = np.full(total, -1, np.int64)
        for state, token in found:
            self.token[state] = token

    def matches(self, codes: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All tokens in a text as (start, stop, id); one that ends at place i starts at ``begins[i]`` or later."""
        stops = np.arange(1, len(codes) + 1)
        at, states, found = stops - 1, np.zeros(len(codes), np.int64), []
        while len(at):
            code = codes[at]
            cells = states * CODE_CELLS + (code >> 6)
            leads, bit = self.leads[cells], (code & 63).astype(np.uint64)
            on = np.flatnonzero(leads >> bit & np.uint64(1))
            states = self.before[cells[on]] + np.bitwise_count(leads[on] & ((np.uint64(1) << bit[on]) - np.uint64(1)))
            at, stops = at[on], stops[on]
            token = self.token[states]
            ended = token >= 0
            found.append((at[ended], stops[ended], token[ended]))
            more = at > begins[stops - 1]
            at, stops, states = at[more] - 1, stops[more], states[more]
        start, stop, token = map(np.concatenate, zip(*found, strict=True))
        return start, stop, token


class WordBpe:
    """Encoder for a vocabulary file of byte-level pieces with word-end marks.

    ``definition`` is the file's JSON text.  The file's own pattern splits normalised
    text into words; its special tokens are recognised in the raw text.
    """

    def __init__(self, definition: str):
        parsed = json.loads(definition)
        model = parsed["model"]
        self.end_mark = model["end_of_word_suffix"]
        self.ids: dict[str, int] = model["vocab"]
        self.names = {i: token for token, i in self.ids.items()}
        self.special = {x["content"]: x["id"] for x in parsed["added_tokens"]}
        self.special_split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        pattern = parsed["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.split = regex.compile(pattern.replace(r"\s", r"\p{White_Space}"))
        self.codes = {letter: byte for byte, letter in byte_letters().items()}
        pairs = [tuple(x.split(" ")) if isinstance(x, str) else tuple(x) for x in model["merges"]]
        self.merges = {(self.ids[a], self.ids[b]): rank for rank, (a, b) in enumerate(pairs)}
        self._spines(pairs)
        self.kept_pairs = np.full(1 << PAIR_BITS, -1, np.int64)
        self.kept_fits = np.zeros(1 << PAIR_BITS, bool)
        self._forget()

    def _spines(self, pairs: list[tuple[str, str]]) -> None:
        """For each token its outermost parts, as (part, when it came to be, when it was merged away)."""
        never = len(pairs) + 1
        self.left = {i: [(i, -1, never)] for i in self.ids.values()}
        self.right = {i: [(i, -1, never)] for i in self.ids.values()}
        self.sizes = np.zeros(max(self.ids.values()) + 1, np.int64)
        self.alive: dict[int, np.ndarray] = {}
        made = {a + b for a, b in pairs}
        for token, i in self.ids.items():
            if token not in made:
                self._add(token, i)
        for rank, (a, b) in enumerate(pairs):
            i, first, second = self.ids[a + b], self.ids[a], self.ids[b]
            # A token whose own text is merged another way never appears in an encoding.
            reachable = first in self.alive and second in self.alive and not self._crosses(first, second, rank)
            self.left[i] = [*self.left[first][:-1], (first, self.left[first][-1][1], rank), (i, rank, never)]
            self.right[i] = [*self.right[second][:-1], (second, self.right[second][-1][1], rank), (i, rank, never)]
            if reachable:
                self._add(a + b, i)
        self.suffixes = Suffixes(self.alive)

    def _add(self, token: str, i: int) -> None:
        marked = token.endswith(self.end_mark) and token != self.end_mark
        codes = [self.codes[x] for x in (token.removesuffix(self.end_mark) if marked else token)] + [END_CODE] * marked
        self.alive[i] = np.array(codes, np.int16)
        self.sizes[i] = len(codes)

    def _crosses(self, first: int, second: int, before: int) -> bool:
        """Whether merging joins parts of two neighbouring tokens before the given rank."""
        for part, born, gone in self.right[first]:
            for other, other_born, other_gone in self.left[second]:
                rank = self.merges.get((part, other))
                if rank is not None:
                    when = max(rank, born, other_born)
                    # Of equal merges the one further left comes first.
                    if when < gone and when <= other_gone and when < before:
                        return True
        return False

    def _fits(self, before: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Whether each token may follow the one before it; a table of fixed size keeps answers."""
        pairs = before << 32 | tokens
        slots = (pairs.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - PAIR_BITS)).view(np.int64)
        fits = self.kept_fits[slots]
        unknown = np.flatnonzero(self.kept_pairs[slots] != pairs)
        if len(unknown):
            new, at = np.unique(pairs[unknown], return_inverse=True)
            fits[unknown] = np.array([not self._crosses(x >> 32, x & 0xFFFFFFFF, len(self.merges) + 2) for x in new.tolist()])[at]
            # Of pairs that share a slot the last stays, with its own answer.
            self.kept_pairs[slots[unknown]] = pairs[unknown]
            self.kept_fits[slots[unknown]] = fits[unknown]
        return fits

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of words of normalised text, one word after the other, and where each word's ids end.

        The prefixes of all words are solved together, shorter ones first.
        """
        # Words hold no blanks, so the blank behind each can stand for its end.
        codes = np.frombuffer((" ".join(words) + " ").encode(), np.uint8).astype(np.int64)
        codes[codes == 0x20] = END_CODE
        ends = np.flatnonzero(codes == END_CODE) + 1
        begins = np.concatenate([[0], ends[:-1]])
        word_begin = np.repeat(begins, ends - begins)
        starts, stops, tokens = self.suffixes.matches(codes, word_begin)
        begin = word_begin[stops - 1]
        # The last token of each prefix; -1: none found yet.  A token that is a whole prefix is its encoding.
        last = np.full(len(codes) + 1, -1, np.int64)
        whole = starts == begin
        last[stops[whole]] = tokens[whole]
        rest = np.flatnonzero(last[stops] == -1)
        depths = (stops - begin)[rest]
        rest = rest[np.argsort(depths, kind="stable")]
        for a, b in itertools.pairwise(np.concatenate([[0], np.cumsum(np.bincount(depths))]).tolist()):
            before = last[starts[rest[a:b]]]
            near, before = rest[a:b][before != -1], before[before != -1]
            near = near[self._fits(before, tokens[near])]
            last[stops[near]] = tokens[near]
        # Follow the tokens back from the end of every word.
        used = np.zeros(len(codes) + 1, bool)
        at = ends
        while len(at):
            used[at] = True
            back = at - self.sizes[last[at]]
            at, begins = back[back > begins], begins[back > begins]
        return last[used], np.cumsum(used)[ends]

    def _learn(self, words: list[str]) -> None:
        """Keep the ids and the tokens of new words, as text."""
        tokens, ends = self.encode_words(words)
        tokens = tokens.tolist()
        ids, names = list(map(str, tokens)), list(map(self.names.__getitem__, tokens))
        for word, (a, b) in zip(words, itertools.pairwise([0, *ends.tolist()]), strict=True):
            self.word_ids[word] = " ".join(ids[a:b])
            self.word_names[word] = " ".join(names[a:b])

    def _forget(self) -> None:
        """Keep no words but the special tokens, which stand under their ids."""
        self.word_ids: dict[str | int, str] = {i: str(i) for i in self.special.values()}
        self.word_names: dict[str | int, str] = {i: token for token, i in self.special.items()}

    def words(self, text: str) -> list[str | int]:
        """The words of a text after normalisation, special tokens as their ids."""
        found: list[str | int] = []
        for i, part in enumerate(self.special_split.split(text) if self.special_split and "<" in text else [text]):
            if i % 2:
                found.append(self.special[part])
            elif part:
                if not part.isascii():
                    part = unicodedata.normalize("NFC", part).replace("Σ", "σ")
                found += self.split.findall(part.lower())
        return found

    def encode_texts(self, texts: list[str]) -> Iterator[tuple[str, list[str | int]]]:
        """For each text its ids, joined by spaces, and its words, whose tokens ``word_names`` holds until the next call."""
        split = list(map(self.words, texts))
        distinct = set(itertools.chain.from_iterable(split))
        if len(self.word_ids) + len(distinct) > KEPT_WORDS:
            self._forget()
        new = list(distinct.difference(self.word_ids))
        if new:
            self._learn(new)
        for words in split:
            yield " ".join(map(self.word_ids.__getitem__, words)), words

    def encode(self, text: str) -> list[int]:
        """Token ids of a whole text."""
        return [int(i) for ids, _ in self.encode_texts([text]) for i in ids.split()]

    def decode(self, ids: list[int]) -> str:
        """The tokens of a list of ids, joined by spaces as this vocabulary has no decoder."""
        special = {i: token for token, i in self.special.items()}
        return " ".join(special.get(i) or self.names[i] for i in ids)


_encoders: dict[str, WordBpe] = {}


def encoder(definition: str) -> WordBpe:
    """The encoder of a vocabulary, made once per Python process."""
    key = hashlib.sha256(definition.encode()).hexdigest()
    if key not in _encoders:
        _encoders[key] = WordBpe(definition)
    return _encoders[key]


def read_vocabulary(path: str) -> str:
    """The JSON text of a vocabulary file on the driver's machine."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode_documents(docs: DataFrame, vocabulary: str, id_column: str = "doc_id", text_column: str = "text", digests: bool = False, decode: bool = True) -> DataFrame:
    """Encode and decode every whole text with the vocabulary file at ``vocabulary``.

    Returns one row per input row: its id, ``n_tokens``, ``ids`` (space-separated
    decimal token ids) and ``decoded`` (the text that the ids decode to).  With
    ``digests`` the last two are SHA-256 hex digests; without ``decode`` the last is null.
    Null counts as empty; an empty text has no tokens.  The vocabulary (a few megabytes) is read by the driver and
    sent to the tasks.
    """
    sent = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary))
    schema = f"id {docs.schema[id_column].dataType.simpleString()}, n_tokens bigint, ids string, decoded string"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(sent.value)
        out = (lambda x: hashlib.sha256(x.encode("utf-8", "surrogatepass")).hexdigest()) if digests else str
        for chunk in chunks(batches, "text"):
            counts, ids, decoded = [], [], []
            for encoded, words in bpe.encode_texts([x or "" for x in chunk.column("text").to_pylist()]):
                counts.append(encoded.count(" ") + bool(encoded))
                ids.append(out(encoded))
                decoded.append(out(" ".join(map(bpe.word_names.__getitem__, words))) if decode else None)
            yield pa.RecordBatch.from_pydict({"id": chunk.column("id"), "n_tokens": pa.array(counts, pa.int64()), "ids": pa.array(ids, pa.string()), "decoded": pa.array(decoded, pa.string())})

    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return source.mapInArrow(run, schema).withColumnRenamed("id", id_column)
