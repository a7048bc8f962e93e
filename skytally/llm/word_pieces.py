"""Word-piece counts by a longest-match automaton, without building the pieces.

The vocabulary becomes a trie. Where a word leaves the trie, greedy longest
match would cut off the pieces found so far and go on with the rest; a failure
link leads straight to the node of that rest, and the number of pieces cut off
on the way is stored with it. Reading a word therefore takes time in proportion
to its length. All distinct words of a batch advance together, one character
per step.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from skytally.llm.text_arrays import row_blocks, utf8_column

WORD_END = "</w>"
_BLOCK_BYTES = 1 << 21
_NONE = -1


@dataclass(frozen=True)
class PieceAutomaton:
    """Arrays by node: 256 next nodes (row), failure link, pieces cut off when following it, and whole pieces at a node.

    Node 0 is the root. Words are read as UTF-8 bytes followed by a zero byte, which ends every
    word-final piece of the vocabulary.
    """

    following: np.ndarray
    failure: np.ndarray
    cut: np.ndarray

    def count(self, words: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Pieces of each word; rows of `words` hold bytes padded with zeros. -1 where no sequence of pieces fits."""
        node = np.zeros(len(words), np.int64)
        pieces = np.zeros(len(words), np.int64)
        lost = np.zeros(len(words), bool)
        for step in range(words.shape[1] + 1):
            at = np.flatnonzero((step <= lengths) & ~lost)
            byte = words[at, step] if step < words.shape[1] else np.zeros(len(at), np.uint8)
            while len(at):
                onward = self.following[node[at], byte]
                moved = onward != _NONE
                node[at[moved]] = onward[moved]
                at, byte = at[~moved], byte[~moved]
                back = self.failure[node[at]]
                lost[at[back == _NONE]] = True
                on = back != _NONE
                at, byte, back = at[on], byte[on], back[on]
                pieces[at] += self.cut[node[at]]
                node[at] = back
        # What is left at the end is one node that itself ends in a whole piece, or falls back to the root.
        at = np.flatnonzero(~lost & (node != 0))
        while len(at):
            back = self.failure[node[at]]
            lost[at[back == _NONE]] = True
            pieces[at] += np.where(back == _NONE, 0, self.cut[node[at]])
            node[at] = np.maximum(back, 0)
            at = at[node[at] != 0]
        return np.where(lost, -1, pieces)


def build_automaton(vocabulary: list[bytes]) -> PieceAutomaton:
    """The automaton of a list of pieces, each a byte string."""
    children: list[dict[int, int]] = [{}]
    whole = [False]
    for piece in vocabulary:
        node = 0
        for byte in piece:
            if byte not in children[node]:
                children[node][byte] = len(children)
                children.append({})
                whole.append(False)
            node = children[node][byte]
        whole[node] = node != 0
    failure, cut = np.full(len(children), _NONE, np.int64), np.zeros(len(children), np.int64)
    level = [(0, byte, child) for byte, child in children[0].items()]
    while level:
        after = []
        for parent, byte, node in level:
            if whole[node]:
                failure[node], cut[node] = 0, 1
            else:
                back, pieces = failure[parent], cut[parent]
                while back != _NONE and byte not in children[back]:
                    pieces += cut[back]
                    back = failure[back]
                if back != _NONE:
                    failure[node], cut[node] = children[back][byte], pieces
            after += [(node, b, c) for b, c in children[node].items()]
        level = after
    following = np.full((len(children), 256), _NONE, np.int32)
    for node, onward in enumerate(children):
        for byte, child in onward.items():
            following[node, byte] = child
    return PieceAutomaton(following, failure, cut)


def word_final_vocabulary(tokenizer_file: str) -> list[bytes]:
    """Pieces of a byte-level vocabulary whose word-final entries end in `</w>`, as bytes; a zero byte marks the word end."""
    with open(tokenizer_file, encoding="utf-8") as f:
        pieces = json.load(f)["model"]["vocab"]
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    of = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(sorted(set(range(256)) - set(printable)))}
    texts = ((p[: -len(WORD_END)], b"\0") if p.endswith(WORD_END) and p != WORD_END else (p, b"") for p in pieces)
    return [bytes(of[c] for c in text) + end for text, end in texts if all(c in of for c in text)]


@cache
def _automaton(tokenizer_file: str) -> PieceAutomaton:
    """Built once per Python worker."""
    return build_automaton(word_final_vocabulary(tokenizer_file))


def _counted(batches: Iterator[pa.RecordBatch], tokenizer_file: str) -> Iterator[pa.RecordBatch]:
    automaton = _automaton(tokenizer_file)
    for batch in batches:
        raw, offsets = utf8_column(batch.column("text"))
        words, pieces = np.zeros(len(batch), np.int64), np.zeros(len(batch), np.int64)
        for a, b in row_blocks(offsets, _BLOCK_BYTES):
            parts = [raw[offsets[i] : offsets[i + 1]].tobytes().replace(b"\0", b" ").split() for i in range(a, b)]
            index: dict[bytes, int] = {}
            at = np.array([index.setdefault(w, len(index)) for p in parts for w in p], np.int64)
            count = _lengths_apart(automaton, list(index))
            words[a:b] = [len(p) for p in parts]
            text = np.repeat(np.arange(a, b), words[a:b])
            np.add.at(pieces, text, count[at])
        kept = range(batch.num_columns - 1)
        yield pa.RecordBatch.from_arrays([*map(batch.column, kept), pa.array(words), pa.array(pieces)], [*(batch.schema.names[i] for i in kept), "n_words", "n_pieces"])


def _lengths_apart(automaton: PieceAutomaton, words: list[bytes]) -> np.ndarray:
    """Counts for words of any length; words of similar length advance together. A word that no pieces fit counts its bytes."""
    out, length = np.zeros(len(words), np.int64), np.array([len(w) for w in words], np.int64)
    order = np.argsort(length, kind="stable")
    for group in np.split(order, np.flatnonzero(np.diff(np.ceil(np.log2(length[order] + 1)))) + 1) if len(words) else ():
        width = int(length[group].max())
        table = np.array([words[i] for i in group], f"S{width}").view(np.uint8).reshape(len(group), width)
        count = automaton.count(table, length[group])
        out[group] = np.where(count < 0, length[group], count)
    return out


def count_word_pieces(docs: DataFrame, tokenizer_file: str, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """`keep` columns of every row with n_words and n_pieces of its lower-cased text.

    Words are separated by ASCII white space and zero characters. Pieces are
    the greedy longest matches from the vocabulary, of which the last must be
    word-final. Null texts have no words.
    """
    rows = docs.select(*keep, F.lower(F.coalesce("text", F.lit(""))).alias("text"))
    schema = StructType([*rows.schema.fields[:-1], StructField("n_words", LongType()), StructField("n_pieces", LongType())])
    return rows.mapInArrow(lambda it: _counted(it, tokenizer_file), schema)
