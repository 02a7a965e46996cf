"""Encoding texts into the pieces of a SentencePiece vocabulary, and back.

Models trained as BPE are applied by their own merges, as the sentencepiece
library does. Two neighbouring characters that stand together in no piece are
never merged, so a giant document is cut between such characters, and each part
is encoded on its own. Word starts are such places; a long stretch without any
stays whole.

With a unigram model, a text's encoding is the segmentation with the highest sum
of piece scores. A giant document is cut into chunks that any executor can work
on:

1. A piece may cross a cut, so a cut has as many states as a piece has
   characters: how far the crossing piece reaches into the next chunk. Each
   chunk yields its transfer matrix, the best score from every entry state to
   every exit state. Words that lie between a chunk's first and last word start
   are on every path and add the same to all entries, so they are left out.
2. Such matrices combine associatively (sums of scores, maximum over states).
   A scan over a document's matrices gives the state at every cut.
3. With both its ends known, each chunk is segmented on its own.

No piece holds a blank after another character, so a word start is always a
boundary. That keeps matrices cheap, lets the sentencepiece library segment
single words, and lets a worker remember them.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from mobiflow.llm.tables import stored
from mobiflow.llm.words import slices, text_slices

BLANK = "▁"
# Stands for a literal BLANK character of the text; no valid text holds it.
_LITERAL = "\ud800"
_WORD = re.compile(f"{BLANK}+[^{BLANK}]*|[^{BLANK}]+")
UNKNOWN_PENALTY = 10.0
# Scores below this mark pieces of last resort; sums of clipped scores stay exact in the library's 32-bit floats.
LOWEST_SCORE = -1e6
# Longer words, whose sums could be rounded, are segmented here.
LIBRARY_CHARS = 256
# Words that a worker remembers before it starts afresh.
REMEMBERED_WORDS = 200_000
# Piece ids turned into text at a time, or those of one longer text.
DECODED_IDS = 1_000_000
IMPOSSIBLE = -np.inf


class Vocabulary:
    """Pieces and scores of one model, and the words segmented so far."""

    def __init__(self, model: bytes) -> None:
        pieces = self._library = SentencePieceProcessor(model_proto=model)
        self.merges = _merges(sentencepiece_model_pb2.ModelProto.FromString(model))
        # Neighbouring characters that a merge may bring together.
        self.pairs: set[str] = set()
        ids = range(pieces.vocab_size())
        self.bytes: list[bytes] = []
        self.scores: dict[str, tuple[float, bytes]] = {}
        byte_ids: dict[int, int] = {}
        for i in ids:
            piece = pieces.id_to_piece(i)
            # Unused pieces are steps of merges, too.
            if not (pieces.is_byte(i) or pieces.is_control(i) or pieces.is_unknown(i)):
                self.pairs.update(map("".join, zip(piece, piece[1:])))
            if pieces.is_byte(i):
                value = int(piece[3:-1], 16)
                byte_ids[value] = i
                self.bytes.append(bytes([value]))
            elif pieces.is_control(i) or pieces.is_unknown(i) or pieces.is_unused(i):
                self.bytes.append(b"")
            else:
                self.bytes.append(piece.replace(BLANK, " ").encode())
                self.scores[piece] = (pieces.get_score(i), np.int32(i).tobytes())
        if len(byte_ids) < 256:
            raise ValueError("the model has no byte pieces, so unknown characters would be lost")
        if any(BLANK in p.lstrip(BLANK) for p in (self.pairs if self.merges else self.scores)):
            raise ValueError("the model has pieces that cross a word start")
        self.longest = max(map(len, self.scores))
        # Nested by character; a node that ends a piece has its score under "".
        self.tree: dict = {}
        for piece, (score, _) in self.scores.items():
            node = self.tree
            for character in piece:
                node = node.setdefault(character, {})
            node[""] = score
        self.unknown = min(s for s, _ in self.scores.values()) - UNKNOWN_PENALTY
        self._byte_ids = [np.int32(byte_ids[b]).tobytes() for b in range(256)]
        self._words: dict[str, bytes] = {}
        self._spelled = pa.array(self.bytes, pa.binary())

    def best(self, text: str, start: int = 0) -> tuple[list[float], list[int]]:
        """Best score of ``text[start:end]`` for every end, and where its last piece begins."""
        score = [IMPOSSIBLE] * (len(text) + 1)
        back = [start] * (len(text) + 1)
        score[start] = 0.0
        for at in range(start, len(text)):
            here, node, end = score[at], self.tree, at
            if here + self.unknown > score[at + 1]:
                score[at + 1], back[at + 1] = here + self.unknown, at
            for character in text[at : at + self.longest]:
                node = node.get(character)
                if node is None:
                    break
                end += 1
                if "" in node and here + node[""] > score[end]:
                    score[end], back[end] = here + node[""], at
        return score, back

    def word(self, text: str) -> bytes:
        """Piece ids of one word, as 32-bit integers."""
        _, back = self.best(text)
        ids, end = [], len(text)
        while end:
            piece = text[back[end] : end]
            if piece in self.scores:
                ids.append(self.scores[piece][1])
            else:
                ids.append(b"".join(self._byte_ids[b] for b in piece.replace(_LITERAL, BLANK).encode()))
            end = back[end]
        return b"".join(reversed(ids))

    def merged(self, words: list[str]) -> list[bytes]:
        """Piece ids that the model's merges give each word."""
        literal = b"".join(self._byte_ids[b] for b in BLANK.encode())
        # A literal is in no piece, so what surrounds it is merged apart.
        parts = [w.split(_LITERAL) for w in words]
        found = iter(self._library.encode([x for p in parts for x in p], num_threads=1))
        return [literal.join([array("i", next(found)).tobytes() for _ in p]) for p in parts]

    def cuts(self, text: str, size: int) -> list[int]:
        """Where parts of a text begin that have at least ``size`` characters and are merged apart."""
        found, at = [0], size
        while at < len(text):
            if _spelled(text[at - 1 : at + 1]) in self.pairs:
                at += 1
            else:
                found.append(at)
                at += size
        return found

    def encode(self, texts: list[str]) -> list[bytes]:
        """Piece ids of marked texts."""
        if len(self._words) >= REMEMBERED_WORDS:
            self._words.clear()
        split = [_WORD.findall(text) for text in texts]
        known = self._words
        new = {w for words in split for w in words}.difference(known)
        if self.merges:
            words = list(new)
            known.update(zip(words, self.merged(words), strict=True))
        else:
            plain = [w for w in new if w[0] == BLANK and w[1:2] not in ("", BLANK) and len(w) <= LIBRARY_CHARS and _LITERAL not in w]
            for w, ids in zip(plain, self._library.encode([w[1:] for w in plain], num_threads=1), strict=True):
                known[w] = array("i", ids).tobytes()
            for w in new.difference(plain):
                known[w] = self.word(w)
        found = [b"".join(map(known.__getitem__, words)) for words in split]
        for w in new:
            if len(w) > LIBRARY_CHARS:
                del known[w]
        return found

    def decode(self, lists: pa.ListArray) -> pa.Array:
        """Texts that lists of piece ids spell, without the blank in front."""
        ends = lists.offsets
        first = ends[0].as_py()
        pieces = self._spelled.take(lists.values.slice(first, ends[-1].as_py() - first))
        spelled = pa.ListArray.from_arrays(pc.subtract(ends, first), pieces, mask=lists.is_null())
        texts = pc.binary_replace_slice(pc.binary_join(spelled, b""), 0, 1, b"")
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            # Ids from elsewhere may spell bytes that are no text.
            return pa.array([x and x.decode("utf-8", "replace") for x in texts.to_pylist()], pa.string())

    def score(self, text: str) -> float:
        """Score of a marked text's best segmentation."""
        return sum(self.best(word)[0][-1] for word in _WORD.findall(text))

    def transfer(self, text: str, size: int, last: bool) -> np.ndarray:
        """Best scores from each entry state to each exit state of a chunk, less what all paths share.

        ``text`` holds the chunk's ``size`` characters and those that a piece
        across its end may reach. The last chunk of a text can only end at 0.
        """
        states = self.longest
        matrix = np.full((states, states), IMPOSSIBLE)
        exits = range(1 if last else min(states, len(text) - size + 1))
        marks = [m.start() for m in re.finditer(f"(?<=[^{BLANK}]){BLANK}", text[:size])]
        if marks:
            head = [self.score(text[i : marks[0]]) for i in range(min(states - 1, marks[0]) + 1)]
            tail = [self.score(text[marks[-1] : size + j]) for j in exits]
            matrix[: len(head), : len(tail)] = np.add.outer(head, tail)
        else:
            for i in range(min(states, len(text) + 1)):
                score, _ = self.best(text, i)
                matrix[i, : len(exits)] = [score[size + j] if size + j >= i else IMPOSSIBLE for j in exits]
        return matrix


@lru_cache(maxsize=1)
def vocabulary(model: bytes) -> Vocabulary:
    return Vocabulary(model)


def _merges(model: sentencepiece_model_pb2.ModelProto) -> bool:
    return model.trainer_spec.model_type == sentencepiece_model_pb2.TrainerSpec.BPE


def read_model(path: str) -> bytes:
    """The model file, made ready for single words; a few hundred kilobytes that travel with the tasks."""
    model = sentencepiece_model_pb2.ModelProto()
    with open(path, "rb") as file:
        model.ParseFromString(file.read())
    if _merges(model):
        # Words come with their blank in front.
        model.normalizer_spec.add_dummy_prefix = False
        model.normalizer_spec.remove_extra_whitespaces = False
        return model.SerializeToString()
    model.trainer_spec.model_type = sentencepiece_model_pb2.TrainerSpec.UNIGRAM
    for piece in model.pieces:
        piece.score = max(piece.score, LOWEST_SCORE)
    return model.SerializeToString()


def marked(text: str) -> str:
    """The text as pieces spell it: blanks visible, and one in front."""
    return _spelled(" " + text) if text else ""


def combine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Max-plus products of two stacks of transfer matrices."""
    out = np.full(a.shape, IMPOSSIBLE)
    for k in range(a.shape[2]):
        np.maximum(out, a[:, :, k, None] + b[:, k, None, :], out=out)
    return out


def cut_states(matrices: np.ndarray) -> np.ndarray:
    """State at each cut of the best path, from 0 before the first chunk to 0 after the last."""
    upto, step = matrices.copy(), 1
    while step < len(upto):
        upto[step:] = combine(upto[:-step], upto[step:])
        step *= 2
    states = np.zeros(len(matrices) + 1, dtype=np.int32)
    for k in range(len(matrices) - 1, 0, -1):
        states[k] = np.argmax(upto[k - 1][0] + matrices[k][:, states[k + 1]])
    return states


def _id_lists(found: list[bytes]) -> pa.Array:
    ends = np.cumsum([0] + [len(x) // 4 for x in found], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(found), dtype=np.int32)))


def _encode(model: bytes, keys: list[str], spell: Callable[[str], str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = vocabulary(model).encode
        for batch in batches:
            for start, stop in text_slices(batch.column("text")):
                part = batch.slice(start, stop - start)
                ids = _id_lists(encode([spell(x) for x in part.column("text").to_pylist()]))
                yield pa.RecordBatch.from_arrays([*map(part.column, keys), ids], names=[*keys, "ids"])

    return run


def _cut_apart(model: bytes, size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cuts = vocabulary(model).cuts
        for batch in batches:
            for row, text in zip(batch.column("row"), batch.column("text"), strict=True):
                text = " " + text.as_py()
                at = cuts(text, size)
                parts = [text[a:b] for a, b in zip(at, [*at[1:], None], strict=True)]
                yield pa.RecordBatch.from_pydict(
                    {"row": [row.as_py()] * len(at), "place": pa.array(range(len(at)), pa.int32()), "text": parts}
                )

    return run


def _cut(longest: int, size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text in zip(batch.column("row").to_pylist(), batch.column("text").to_pylist(), strict=True):
                text = " " + text
                places = range(0, len(text), size)
                yield pa.RecordBatch.from_pydict(
                    {
                        "row": [row] * len(places),
                        "place": pa.array(range(len(places)), pa.int32()),
                        "last": [at + size >= len(text) for at in places],
                        "text": [text[at : at + size + longest - 1] for at in places],
                    }
                )

    return run


def _spelled(text: str) -> str:
    return text.replace(BLANK, _LITERAL).replace(" ", BLANK)


def _transfer(model: bytes, size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = vocabulary(model)
        for batch in batches:
            found = []
            for text, last in zip(batch.column("text"), batch.column("last"), strict=True):
                text = text.as_py()
                found.append(pieces.transfer(_spelled(text), min(size, len(text)), last.as_py()).ravel())
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("place"), pa.array(found, pa.list_(pa.float64()))], names=["row", "place", "matrix"]
            )

    return run


def _states(group: pa.Table) -> pa.Table:
    group = group.sort_by("place")
    matrices = np.stack(group.column("matrix").to_pylist())
    width = int(round(matrices.shape[1] ** 0.5))
    states = cut_states(matrices.reshape(-1, width, width))
    return pa.table({"row": group.column("row"), "place": group.column("place"), "enter": states[:-1], "leave": states[1:]})


def _encode_chunks(model: bytes, size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = vocabulary(model).encode
        for batch in batches:
            for start, stop in text_slices(batch.column("text")):
                part = batch.slice(start, stop - start)
                columns = (part.column(c).to_pylist() for c in ("text", "last", "enter", "leave"))
                ids = encode(
                    [_spelled(text)[enter : None if last else size + leave] for text, last, enter, leave in zip(*columns, strict=True)]
                )
                yield pa.RecordBatch.from_arrays([part.column("row"), part.column("place"), _id_lists(ids)], names=["row", "place", "ids"])

    return run


def _merged_parts(texts: DataFrame, model: bytes, size: int) -> DataFrame:
    """Piece ids of the parts of giant texts, by the model's merges."""
    return (
        texts.mapInArrow(_cut_apart(model, size), "row long, place int, text string")
        .repartition("row", "place")
        .mapInArrow(_encode(model, ["row", "place"], _spelled), "row long, place int, ids array<int>")
    )


def _best_parts(texts: DataFrame, model: bytes, size: int) -> DataFrame:
    """Piece ids of the chunks of giant texts, by the highest sum of scores."""
    chunks = stored(
        texts.mapInArrow(_cut(vocabulary(model).longest, size), "row long, place int, last boolean, text string")
        .repartition("row", "place"),
        "chunks",
    )
    states = (
        chunks.mapInArrow(_transfer(model, size), "row long, place int, matrix array<double>")
        .groupBy("row").applyInArrow(_states, "row long, place int, enter int, leave int")
    )
    return (
        chunks.join(states, ["row", "place"]).select("row", "place", "last", "text", "enter", "leave")
        .mapInArrow(_encode_chunks(model, size), "row long, place int, ids array<int>")
    )


def encode_pieces(docs: DataFrame, model_path: str, chunk_chars: int = 16_384) -> DataFrame:
    """Piece ids of every whole text.

    Takes ``doc_id`` and ``text`` and ignores other columns. Returns one row
    per document row with ``doc_id`` and ``ids``. Null and empty texts have no
    ids. Characters outside the vocabulary are spelled as bytes, so
    ``decode_pieces`` gives back every text exactly. With a BPE model the ids are
    those of the library's own ``encode``, except that a literal "▁" is spelled
    as bytes and stays what it is. With a unigram model the chunk length does not
    change the score of the result; only segmentations of equal score may differ.
    """
    model = read_model(model_path)
    rows = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    kind = dict(docs.dtypes)["doc_id"]
    whole = rows.where(F.char_length("text") < chunk_chars).mapInArrow(_encode(model, ["doc_id"], marked), f"doc_id {kind}, ids array<int>")
    # Written once, so that the row numbers hold for every later step.
    giant = stored(rows.where(F.char_length("text") >= chunk_chars).withColumn("row", F.monotonically_increasing_id()), "giants")
    texts = giant.select("row", "text")
    parts = _merged_parts(texts, model, chunk_chars) if vocabulary(model).merges else _best_parts(texts, model, chunk_chars)
    ids = (
        parts.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("place", "ids"))).alias("parts"))
        .select("row", F.flatten("parts.ids").alias("ids"))
    )
    return whole.union(giant.select("row", "doc_id").join(ids, "row").select("doc_id", "ids"))


def _decode(model: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = vocabulary(model).decode
        for batch in batches:
            for start, stop in slices(pc.fill_null(pc.list_value_length(batch.column("ids")), 0), DECODED_IDS):
                part = batch.slice(start, stop - start)
                yield part.append_column("text", decode(part.column("ids")))

    return run


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """Add the column ``text`` that the piece ids in ``ids`` spell.

    No ids give an empty text, null gives null. A column ``text`` that is there
    already is replaced.
    """
    encoded = encoded.drop("text")
    schema = StructType([*encoded.schema, StructField("text", StringType())])
    return encoded.mapInArrow(_decode(read_model(model_path)), schema)
