"""SentencePiece encoding and decoding of text columns, for merge-type vocabularies.

A text is normalised, cut into single characters, and the neighbouring pair that forms the
best-scored piece of the vocabulary is merged first, until no pair forms a piece; ties go to the
leftmost pair.  An agenda of pairs ordered by score says which is next.  Where no piece of the
vocabulary holds a space mark after another character, merges never cross the start of a word:
then each distinct word of an Arrow batch is encoded once, all words of one length side by side.
The results are checked against the sentencepiece library, which also decodes.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from starmart.llm.words import hash_ranges, slices, text_bytes
from starmart.sources.tables import read_table

MODEL = "piece_bpe_32k.model"
SPACE = "▁"
#: Bytes of text whose distinct words are encoded together.
BATCH_BYTES = 2 << 20
#: Words that the library encodes as one text when results are checked.
CHECKED_TOGETHER = 256
#: Longer words are merged one by one, with a heap.
SIDE_BY_SIDE = 32
NO_PAIR = np.iinfo(np.int32).max


class PieceEncoder:
    """Encodes text as a SentencePiece model of the merge type does."""

    def __init__(self, model: bytes):
        self.library = sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        n = sp.get_piece_size()
        self.of_byte = {int(sp.id_to_piece(i)[3:5], 16): i for i in range(n) if sp.is_byte(i)}
        self.ids = {sp.id_to_piece(i): i for i in range(n) if not (
            sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i) or sp.is_unused(i))}
        self.crossing = any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in self.ids)
        scores = np.array([sp.get_score(i) for i in range(n)])
        self.rank = np.unique(-scores, return_inverse=True)[1].astype(np.int32)
        self.of_char = np.full(0x110000, -1, np.int32)
        for piece, i in self.ids.items():
            if len(piece) == 1:
                self.of_char[ord(piece)] = i
        for byte, i in self.of_byte.items():
            if byte < 128 and self.of_char[byte] < 0:
                self.of_char[byte] = i
        pairs = sorted((self.ids[x[:k]] * n + self.ids[x[k:]], i) for x, i in self.ids.items()
                       for k in range(1, len(x)) if x[:k] in self.ids and x[k:] in self.ids)
        self.n_pieces = n
        self.pairs, self.merged = (np.array(x) for x in zip(*pairs, strict=True))

    def pieces(self, word: str) -> list[int]:
        """The ids of one word, with a heap as agenda."""
        symbols, rank, ids = list(word), self.rank, self.ids
        before, after = list(range(-1, len(word) - 1)), [*range(1, len(word)), -1]
        agenda = [(rank[ids[pair]], i, pair) for i in range(len(word) - 1) if (pair := word[i:i + 2]) in ids]
        heapq.heapify(agenda)
        while agenda:
            _, left, pair = heapq.heappop(agenda)
            right = after[left]
            if right < 0 or not symbols[left] or symbols[left] + symbols[right] != pair:
                continue
            symbols[left], symbols[right], after[left] = pair, "", after[right]
            if after[left] >= 0:
                before[after[left]] = left
            for i, j in ((before[left], left), (left, after[left])):
                if i >= 0 and j >= 0 and (new := symbols[i] + symbols[j]) in ids:
                    heapq.heappush(agenda, (rank[ids[new]], i, new))
        return [i for s in symbols if s for i in ([ids[s]] if s in ids else self.spelled(s))]

    def spelled(self, char: str) -> list[int]:
        """The ids of a character that has no piece: its bytes, if the model has pieces for bytes."""
        return [self.of_byte[b] for b in char.encode()] if self.of_byte else [self.library.unk_id()]

    def _merge(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(rank, piece) of neighbouring pieces merged; NO_PAIR where they form none."""
        key = left.astype(np.int64) * self.n_pieces + right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        piece = self.merged[at].astype(np.int32)
        return np.where((self.pairs[at] == key) & (left >= 0) & (right >= 0), self.rank[piece], NO_PAIR), piece

    def pieces_side_by_side(self, chars: np.ndarray) -> np.ndarray:
        """The ids of words of one length, given as rows of character ids; -1 fills shorter rows."""
        rows, size = chars.shape
        done = np.full((rows, size), -1, np.int32)
        symbols, who = np.pad(chars, ((0, 0), (0, 1)), constant_values=-1), np.arange(rows)
        agenda = np.full(symbols.shape, NO_PAIR, np.int32)
        agenda[:, :-1] = self._merge(symbols[:, :-1], symbols[:, 1:])[0]
        while len(who):
            left, row = agenda.argmin(axis=1), np.arange(len(who))
            more = agenda[row, left] < NO_PAIR
            done[who[~more]] = symbols[~more, :size]
            symbols, agenda, who, left, row = symbols[more], agenda[more], who[more], left[more], row[:more.sum()]
            symbols[row, left] = self._merge(symbols[row, left], symbols[row, left + 1])[1]
            rest = np.arange(size) > left[:, None]
            symbols[:, :-1] = np.where(rest, symbols[:, 1:], symbols[:, :-1])
            agenda[:, :-1] = np.where(rest, agenda[:, 1:], agenda[:, :-1])
            symbols[:, -1] = -1
            agenda[row, left] = self._merge(symbols[row, left], symbols[row, left + 1])[0]
            row, left = row[left > 0], left[left > 0]
            agenda[row, left - 1] = self._merge(symbols[row, left - 1], symbols[row, left])[0]
        return done

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of some words, one after another, and how many each has."""
        lengths = np.array([len(w) for w in words])
        chars = self.of_char[np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)]
        start = np.cumsum(lengths) - lengths
        spelled = np.zeros(len(words), bool)
        spelled[np.searchsorted(start, np.flatnonzero(chars < 0), side="right") - 1] = True
        alone = spelled | (lengths > SIDE_BY_SIDE)
        which, ids = [np.zeros(0, np.int64)], [np.zeros(0, np.int32)]
        for n in np.unique(lengths[~alone]):
            own = np.flatnonzero(~alone & (lengths == n))
            found = self.pieces_side_by_side(chars[start[own][:, None] + np.arange(n)])
            which.append(np.repeat(own, (found >= 0).sum(axis=1)))
            ids.append(found[found >= 0])
        for i in np.flatnonzero(alone):
            found = self.pieces(words[i])
            which.append(np.full(len(found), i))
            ids.append(np.array(found, np.int32))
        order = np.argsort(which := np.concatenate(which), kind="stable")
        return np.concatenate(ids)[order], np.bincount(which, minlength=len(words))

    def agrees(self, words: list[str], ids: np.ndarray) -> bool | None:
        """Whether the library encodes the words alike; None if its spaces can't be restored."""
        texts = ["".join(words[i:i + CHECKED_TOGETHER]) for i in range(0, len(words), CHECKED_TOGETHER)]
        plain = [x.replace(SPACE, " ").removeprefix(" ") for x in texts]
        if self.library.normalize(plain) != texts:
            return None
        return np.array_equal(ids, [i for x in self.library.encode(plain, num_threads=1) for i in x])

    def encode(self, texts: list[str]) -> pa.ListArray:
        """All ids of each text, the end id last."""
        raw, at = text_bytes(pa.array([self.library.normalize(x) for x in texts], pa.large_string()))
        begins = np.zeros(len(raw) + 1, bool)
        if not self.crossing and len(raw) > 2:
            mark = np.zeros(len(raw) + 3, bool)
            mark[3:-2] = (raw[:-2] == 0xE2) & (raw[1:-1] == 0x96) & (raw[2:] == 0x81)
            begins[:-1] = mark[3:] & ~mark[:-3]
        begins[at] = True
        begin = np.flatnonzero(begins[:-1])
        end = np.append(begin[1:], len(raw))[:len(begin)]
        _, first, word = np.unique(hash_ranges(raw, begin, end), return_index=True, return_inverse=True)
        words = [raw[b:e].tobytes().decode() for b, e in zip(begin[first], end[first], strict=True)]
        ids, size = self.encode_words(words) if words else (np.zeros(0, np.int32), np.zeros(0, np.int64))
        same = self.agrees(words, ids)
        ids, size = np.append(ids, np.int32(self.library.eos_id())), np.append(size, 1)
        ends = np.searchsorted(begin, at)
        word = np.insert(word, ends[1:], len(words))  # the end id closes each text
        n = size[word]
        total = np.cumsum(n)
        source = np.arange(total[-1] if len(n) else 0) + np.repeat((np.cumsum(size) - size)[word] - total + n, n)
        stop = np.concatenate([[0], total])[ends + np.arange(len(at))]
        found = pa.ListArray.from_arrays(pa.array(stop, pa.int32()), pa.array(ids[source]))
        if same is None:
            same = found.to_pylist() == self.library.encode(texts, add_eos=True, num_threads=1)
        if not same:
            raise ValueError("the sentencepiece library encodes some of these texts differently")
        return found


def read_model(folder: str | None = None, name: str = MODEL) -> bytes:
    """A model file from a folder of tokenizers, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def _encoded(encoder: PieceEncoder, texts: pa.Array) -> Iterator[pa.ListArray]:
    """The ids of a text column, some megabytes of text at a time."""
    for low, high in slices(text_bytes(texts)[1], BATCH_BYTES):
        yield encoder.encode(texts[low:high].fill_null("").to_pylist())


def _decoded(library: sentencepiece.SentencePieceProcessor, ids: pa.ListArray) -> pa.Array:
    flat, at = ids.values.to_numpy(), ids.offsets.to_numpy()
    return pa.array([library.decode(flat[a:b].tolist()) for a, b in zip(at[:-1], at[1:], strict=True)], pa.string())


def encode_pieces(text: Column, model: bytes) -> Column:
    """The ids of each text, as the library gives them, the end id last; null counts as empty."""
    @F.arrow_udf("array<int>")
    def encode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = PieceEncoder(model)
        for column in columns:
            yield from _encoded(encoder, column)

    return encode.asNondeterministic()(text)


def decode_pieces(ids: Column, model: bytes) -> Column:
    """The text of each list of ids; null and empty lists give an empty text."""
    @F.arrow_udf("string")
    def decode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        for column in columns:
            column = column.fill_null([]) if column.null_count else column
            for low, high in slices(column.offsets.to_numpy(), BATCH_BYTES):
                yield _decoded(library, column[low:high])

    return decode.asNondeterministic()(ids)


def encode_and_decode(text: Column, model: bytes) -> Column:
    """A struct of each text's ids and the text they decode to, made in one Python process per task."""
    @F.arrow_udf("ids: array<int>, decoded: string")
    def both(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = PieceEncoder(model)
        for column in columns:
            for ids in _encoded(encoder, column):
                yield pa.StructArray.from_arrays([ids, _decoded(encoder.library, ids)], ["ids", "decoded"])

    return both.asNondeterministic()(text)


def piece_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How many pieces every document has, with digests of its ids and of the text they decode to."""
    model = read_model(tokenizer_dir)
    ids = F.col("read.ids")
    return (read_table(spark, data_dir, "documents")
            .select("doc_id", encode_and_decode(F.col("text"), model).alias("read"))
            .select("doc_id", F.size(ids).cast("bigint").alias("n_tokens"),
                    F.sha2(F.concat_ws(" ", ids.cast("array<string>")), 256).alias("ids_sha256"),
                    F.sha2("read.decoded", 256).alias("decoded_sha256")))


def through_pieces(docs: DataFrame, model: bytes) -> DataFrame:
    """Documents as a model would read them back: each text encoded and decoded, n_chars to match.

    Null texts stay null; all other columns and rows stay as they are.
    """
    text = F.when(F.col("text").isNotNull(), encode_and_decode(F.col("text"), model)["decoded"])
    docs = docs.withColumn("text", text)
    return docs.withColumn("n_chars", F.length("text").cast("bigint")) if "n_chars" in docs.columns else docs
