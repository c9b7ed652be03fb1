"""SentencePiece encoding and decoding with merge-type (BPE) vocabularies.

Symbols start as single characters.  An agenda holds the adjacent pairs whose
joined text is a vocabulary piece, best score first and leftmost on ties; each
step merges the top pair and offers the new neighbours.  No piece of such a
vocabulary continues past a space, so a text is cut before its spaces and each
distinct word is merged once per worker.  The new words of an Arrow batch run
side by side as rows of a matrix, whose agenda is a matrix of pair ranks; long
words use a heap.  All new words are compared with the sentencepiece library.
"""

from __future__ import annotations

import functools
import hashlib
import heapq
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from tessera.llm.arrow_text import slices
from tessera.sources.tables import read_table

SPACE = "▁"
BYTE = re.compile(r"<0x([0-9A-F]{2})>")
#: Memory for the distinct words that a worker remembers before it starts afresh, with an allowance for each word.
REMEMBERED_BYTES = 100_000_000
WORD_BYTES = 200
#: Text that is cut into words at once.
SLICE_BYTES = 1 << 20
#: Words of up to so many characters are merged side by side, in groups of similar length.
WIDTHS = (8, 12, 16, 24, 48)
NO_PAIR = np.int32(2**31 - 1)


class PieceModel:
    """A merge-type SentencePiece vocabulary with byte fallback."""

    def __init__(self, model: bytes) -> None:
        self.library = lib = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.ids: dict[str, int] = {}
        self.scores: dict[str, float] = {}
        self.bytes: dict[int, int] = {}
        self.surface: list[str | int] = []
        for i in range(lib.vocab_size()):
            piece = lib.id_to_piece(i)
            if lib.is_byte(i):
                self.bytes[int(BYTE.fullmatch(piece)[1], 16)] = i
                self.surface.append(int(BYTE.fullmatch(piece)[1], 16))
            elif lib.is_control(i):
                self.surface.append("")
            elif lib.is_unknown(i):
                self.surface.append(" ⁇ ")
            elif lib.is_unused(i):
                raise ValueError("vocabularies with unused pieces are not supported")
            else:
                self.ids[piece] = i
                self.scores[piece] = lib.get_score(i)
                self.surface.append(piece.replace(SPACE, " "))
        self.end = lib.eos_id()
        if len(self.bytes) != 256 or lib.encode("a  b ") != self.merge(f"{SPACE}a{SPACE}{SPACE}b{SPACE}"):
            raise ValueError("the vocabulary is not of the merge type with byte fallback and plain spaces")
        if any(SPACE in piece.lstrip(SPACE) for piece in self.ids):
            raise ValueError("pieces that continue past a space are not supported")
        self.pair_table()
        alone = "" if any("\n" in piece for piece in self.ids) else "\n"
        self.words = re.compile(f" +[^ {alone}]*|[^ {alone}]+" + "|\n" * bool(alone))

    def pair_table(self) -> None:
        """All pairs of symbols whose joined text is a piece: key, rank by score and resulting symbol.

        A symbol is a piece's id; characters that are no piece of their own follow after the last id.
        """
        self.symbols = dict(self.ids)
        for char in sorted(set("".join(self.ids)) - self.ids.keys()):
            self.symbols[char] = len(self.surface) + len(self.symbols)
        self.width = max(self.symbols.values()) + 2
        ranks = {score: k for k, score in enumerate(sorted(set(self.scores.values()), reverse=True))}
        pairs = sorted(
            (self.symbols[piece[:k]] * self.width + self.symbols[piece[k:]], ranks[self.scores[piece]], i)
            for piece, i in self.ids.items()
            for k in range(1, len(piece))
            if piece[:k] in self.symbols and piece[k:] in self.symbols
        )
        keys, ranks, joined = zip(*pairs, (2**62, NO_PAIR, 0))
        self.keys, self.ranks, self.joined = np.array(keys), np.array(ranks, np.int32), np.array(joined, np.int32)

    def pairs(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and resulting symbol of each pair of symbols; NO_PAIR where they don't join."""
        keys = left.astype(np.int64) * self.width + right
        at = np.searchsorted(self.keys, keys)
        return np.where(self.keys[at] == keys, self.ranks[at], NO_PAIR), self.joined[at]

    def merge_all(self, words: list[str]) -> list[list[int]]:
        """Ids of many words whose spaces are already marks."""
        out: list[list[int]] = [[]] * len(words)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        low = 0
        for width in WIDTHS:
            group = np.flatnonzero((lengths > low) & (lengths <= width))
            low = width
            if len(group):
                for k, ids in zip(group.tolist(), self.merge_matrix([words[k] for k in group], width)):
                    out[k] = ids
        for k in np.flatnonzero(lengths > low):
            out[k] = self.merge(words[k])
        return out

    def merge_matrix(self, words: list[str], width: int) -> list[list[int]]:
        nothing = self.width - 1  # pads rows and stands for characters that no piece holds
        symbols = np.full((len(words), width + 1), nothing, np.int32)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        held = np.arange(width + 1) < lengths[:, None]
        symbols[held] = [self.symbols.get(c, nothing) for c in "".join(words)]
        ranks, joined = self.pairs(symbols[:, :-1], symbols[:, 1:])
        result, rows, columns = symbols.copy(), np.arange(len(words)), np.arange(width + 1)
        sizes = lengths.copy()
        while len(rows):
            best = ranks.argmin(1)  # the leftmost of equal ranks
            at = np.arange(len(rows))
            going = ranks[at, best] != NO_PAIR
            if not going.all():
                result[rows[~going]] = symbols[~going]
                rows, symbols, ranks, joined, best = rows[going], symbols[going], ranks[going], joined[going], best[going]
                at = np.arange(len(rows))
                if not len(rows):
                    break
            sizes[rows] -= 1
            symbols[at, best] = joined[at, best]
            gone = columns[:-1] > best[:, None]
            symbols[:, :-1] = np.where(gone, symbols[:, 1:], symbols[:, :-1])
            symbols[:, -1] = nothing
            shift = gone[:, :-1]
            ranks[:, :-1] = np.where(shift, ranks[:, 1:], ranks[:, :-1])
            joined[:, :-1] = np.where(shift, joined[:, 1:], joined[:, :-1])
            ranks[:, -1] = NO_PAIR
            for left in (best, np.maximum(best - 1, 0)):
                ranks[at, left], joined[at, left] = self.pairs(symbols[at, left], symbols[at, left + 1])
        rare = ((result >= len(self.surface)) & (columns < sizes[:, None])).any(1)
        return [
            self.merge(word) if odd else row[:size]
            for word, odd, row, size in zip(words, rare.tolist(), result.tolist(), sizes.tolist())
        ]

    def merge(self, text: str) -> list[int]:
        """Ids of one stretch of text whose spaces are already marks."""
        symbols = list(text)
        after = list(range(1, len(symbols) + 1))
        before = list(range(-1, len(symbols) - 1))
        scores, agenda = self.scores, []

        def offer(left: int) -> None:
            right = after[left]
            if right < len(symbols):
                joined = symbols[left] + symbols[right]
                if joined in scores:
                    heapq.heappush(agenda, (-scores[joined], left, right, joined))

        for k in range(len(symbols) - 1):
            offer(k)
        while agenda:
            _, left, right, joined = heapq.heappop(agenda)
            # A pair is stale once either symbol has grown or gone.
            if not symbols[left] or after[left] != right or symbols[left] + symbols[right] != joined:
                continue
            symbols[left], symbols[right] = joined, ""
            after[left] = after[right]
            if after[left] < len(symbols):
                before[after[left]] = left
            offer(left)
            if before[left] >= 0:
                offer(before[left])
        ids: list[int] = []
        for symbol in filter(None, symbols):
            if symbol in self.ids:
                ids.append(self.ids[symbol])
            else:
                ids += [self.bytes[b] for b in symbol.encode()]
        return ids

    def split(self, text: str) -> list[str]:
        """The text, behind the space that every non-empty text gets, cut before spaces and around line ends."""
        return self.words.findall(" " + text.replace(SPACE, " ")) if text else []

    def encode(self, text: str | None) -> list[int]:
        """Ids of a whole text, without an end id."""
        return [i for word in self.split(text or "") for i in self.merge(word.replace(" ", SPACE))]

    def spell(self, ids: list[int]) -> str:
        """The text of ids, leading space included; bytes that are no UTF-8 become U+FFFD each."""
        parts = [self.surface[i] for i in ids]
        try:
            return "".join(parts)
        except TypeError:  # some are bytes
            pass
        out: list[str] = []
        run = bytearray()
        for i in [*ids, None]:
            part = "" if i is None else self.surface[i]
            if isinstance(part, int):
                run.append(part)
                continue
            if run:
                out.append(decode_bytes(bytes(run)))
                run.clear()
            out.append(part)
        return "".join(out)

    def decode(self, ids: list[int]) -> str:
        """The text of ids, without the space that encoding puts before every text."""
        text = self.spell(ids)
        return text if ids and isinstance(self.surface[ids[0]], int) else text.removeprefix(" ")


def decode_bytes(run: bytes) -> str:
    """UTF-8 text, with one U+FFFD for each byte that belongs to no character."""
    try:
        return run.decode()
    except UnicodeDecodeError as error:
        good = run[: error.start].decode()
        return good + "�" + decode_bytes(run[error.start + 1 :])


@functools.cache
def load(model: bytes) -> PieceModel:
    return PieceModel(model)


class Words:
    """The words a worker has merged: ids as text, their number and the decoded text of each."""

    def __init__(self, model: PieceModel) -> None:
        self.model, self.known, self.differing, self.size = model, {}, set(), 0

    def learn(self, words: set[str]) -> None:
        new = [w for w in words if w not in self.known]
        if self.size > REMEMBERED_BYTES:
            self.known, new, self.size = {}, list(words), 0
        self.size += sum(map(len, new)) * 4 + len(new) * WORD_BYTES
        merged = self.model.merge_all([w.replace(" ", SPACE) for w in new])
        # The library puts a space before every text; what follows a line end is checked behind one.
        theirs = self.model.library.encode([w[1:] if w[0] == " " else "\n" + w for w in new], num_threads=1)
        for word, ids, other in zip(new, merged, theirs):
            if ids != other and word != " " and (word[0] == " " or ids != other[-len(ids) :]):
                self.differing.add(word)
            text = self.model.spell(ids)
            self.known[word] = " ".join(map(str, ids)), len(ids), word if text == word else text


def encode_batches(batches: Iterator[pa.RecordBatch], model: bytes, id_col: str, text_col: str, keep_ids: bool):
    """One row per text: id, token count, ids and decoded text (or their digests) and the library's agreement."""
    model = load(model)
    words = Words(model)
    end = str(model.end)

    def digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    for batch in (part for whole in batches for part in slices(whole, text_col, SLICE_BYTES)):
        texts = [model.split(text or "") for text in batch.column(text_col).to_pylist()]
        words.learn({w for text in texts for w in text})
        rows = []
        for text in texts:
            found = [words.known[w] for w in text]
            ids = " ".join([*[f[0] for f in found], end])
            decoded = "".join([f[2] for f in found]).removeprefix(" ")
            same = not words.differing or words.differing.isdisjoint(text)
            kept = (np.fromstring(ids, np.int32, sep=" "), decoded) if keep_ids else (digest(ids), digest(decoded))
            rows.append((sum([f[1] for f in found]) + 1, *kept, same))
        columns = list(zip(*rows))
        kinds = (pa.int64(), pa.list_(pa.int32()) if keep_ids else pa.string(), pa.string(), pa.bool_())
        names = ("ids", "decoded") if keep_ids else ("ids_sha256", "decoded_sha256")
        yield pa.RecordBatch.from_arrays(
            [batch.column(id_col), *(pa.array(c, kind) for c, kind in zip(columns, kinds))],
            [id_col, "n_tokens", *names, "agrees"],
        )


def encode_pieces(
    docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text", keep_ids: bool = True
) -> DataFrame:
    """Encode each text with an end id, and decode the ids again.

    Returns ``id_col``, ``n_tokens`` (all ids), ``ids``, ``decoded`` and
    ``agrees`` (the sentencepiece library merges every word alike).  With
    ``keep_ids=False`` the ids (decimal, joined by spaces) and the decoded text
    come as SHA-256 digests in ``ids_sha256`` and ``decoded_sha256``.  A null
    or empty text has the end id alone and decodes to an empty text.  Repeated
    rows give repeated results; other columns are ignored.  ``model_file`` is
    read on the driver and travels with the tasks.
    """
    with open(model_file, "rb") as file:
        model = file.read()
    kind = docs.schema[id_col].dataType.simpleString()
    ids = "ids array<int>, decoded string" if keep_ids else "ids_sha256 string, decoded_sha256 string"
    return docs.select(id_col, text_col).mapInArrow(
        lambda batches: encode_batches(batches, model, id_col, text_col, keep_ids),
        f"`{id_col}` {kind}, n_tokens long, {ids}, agrees boolean",
    )


def default_model() -> str:
    """The merge-type vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def token_digests(spark: SparkSession, tables_dir: str, model_file: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded text, for every document."""
    return encode_pieces(read_table(spark, tables_dir, "documents"), model_file or default_model(), keep_ids=False)
